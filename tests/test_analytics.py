"""Hand-computed boundary cases for the analytics jobs that random data rarely covers."""

from decimal import Decimal

from fraudmart.plans import cards, investigations
from tests.support.bank import (
    client,
    day,
    make_transaction,
    make_history_row,
    write_bank_tables,
)
from tests.support.compare import collect_rows
from tests.support.plans import plan_of


def test_expiry_watchlist_counts_distinct_cards_across_client_accounts(spark, tmp_path):
    expiry_date = day("03-10")
    card_accounts = [
        ("K1", "A"),
        ("K1", "A"),
        ("K2", "B"),
        ("K3", "A"),
        ("K3", "B"),
        (None, "B"),
    ]
    bank = write_bank_tables(
        tmp_path,
        client_history=[make_history_row(*client("C", "P", expiry_date))],
        account_history=[
            make_history_row(account, expiry_date, "C")
            for account in ("A", "B", "no cards")
        ],
        card_history=[make_history_row(*pair) for pair in card_accounts],
    )
    counts = collect_rows(
        cards.expiry_watchlist(spark, bank), "document_num", "card_count"
    )
    assert dict(counts) == {"P": 3, "A": 2, "B": 2, "no cards": 0}


def test_exposure_window_covers_exactly_14_days_before_fraud(spark, tmp_path):
    terminal_times = {
        "too early": "01-01 11:59:59",
        "just inside": "01-01 12:00",
        "fraud": "01-15 12:00",
    }
    rows = [
        make_transaction("1", event_time, card, terminal, verdict=terminal == "fraud")
        for card in ("K1", "K2")
        for terminal, event_time in terminal_times.items()
    ]
    rows += [
        make_transaction("2", "01-05 10:00", card, "just inside")
        for card in ("K3", "K4")
    ]
    bank = write_bank_tables(tmp_path, stored_transactions=rows)
    purchase_points_df = investigations.common_purchase_points(spark, bank)
    assert collect_rows(purchase_points_df) == [("just inside", 2, 4, 0.5)]


def test_lookback_window_covers_30_full_days_before_blacklisting(spark, tmp_path):
    amounts = {
        "01-10 23:59:59": 1,
        "01-11 00:00": 10,
        "02-09 23:59:59": 100,
        "02-10 00:00": 1000,
    }
    bank = write_bank_tables(
        tmp_path,
        stored_transactions=[
            make_transaction("1", event_time, amt=amount)
            for event_time, amount in amounts.items()
        ],
        card_history=[make_history_row("K", "A")],
        account_history=[make_history_row("A", None, "C")],
        client_history=[make_history_row(*client("C", "P"))],
        blacklist_sheets=[
            ("P", entry_date, day("02-20")) for entry_date in (day("02-10"), None)
        ],
    )
    assert collect_rows(investigations.blacklist_lookback(spark, bank)) == [
        ("P", day("02-10"), 2, Decimal(110), 1, Decimal(1000))
    ]


def test_duplicate_clients_are_matched_without_broadcast_join(spark, tmp_path):
    clients = [
        ("1", "P", "Orlov"),
        ("2", "P", "orlova"),
        ("3", "Q", "Arlov"),
        ("4", "P", "Belkin"),
    ]
    history = [
        make_history_row(*client(key, passport, last=surname))
        for key, passport, surname in clients
    ]
    bank = write_bank_tables(tmp_path, client_history=history)
    matches_df = investigations.duplicate_client_matches(spark, bank)
    expected = [("1", "2", 1, True), ("1", "3", 1, False), ("2", "3", 2, False)]
    assert sorted(map(tuple, matches_df.collect())) == expected
    plan = plan_of(matches_df)
    assert "isFinalPlan=true" in plan and "Broadcast" not in plan

"""Tests for jobs that preview the effects of the next load."""

from fraudmart.plans import audits, cards
from tests.support.bank import (
    DEFAULT_START_DATE,
    client,
    day,
    make_history_row,
    write_bank_tables,
)
from tests.support.compare import collect_rows


def test_key_turnover_reports_snapshot_missing_half_its_keys(spark, tmp_path):
    history = [
        *(make_history_row(str(card), "A") for card in range(10)),
        make_history_row("gone", "A", deleted=True),
    ]
    extracts = [
        (card, "A", DEFAULT_START_DATE, day("02-29")) for card in [*"01234", "new"]
    ]
    bank_dir = write_bank_tables(tmp_path, card_history=history, card_extracts=extracts)
    turnover_df = audits.snapshot_key_turnover(spark, bank_dir)
    assert collect_rows(turnover_df) == [("cards", day("02-29"), 6, 1, 5, 0.5)]


def test_cards_to_block_reflects_next_run(spark, tmp_path):
    expired_date = day("02-28")
    future_date = day("12-31")
    # Contract end dates per cardholder: (stored value, value in the next day's snapshot).
    contract_end_dates = {
        "renewed": (expired_date, future_date),
        "lapsed": (expired_date, expired_date),
        "cut short": (future_date, expired_date),
        "listed": (future_date, future_date),
        "listed later": (future_date, future_date),
    }
    bank_dir = write_bank_tables(
        tmp_path,
        card_history=[make_history_row(name, name) for name in contract_end_dates],
        client_history=[
            make_history_row(*client(name, name)) for name in contract_end_dates
        ],
        account_history=[
            make_history_row(name, end_dates[0], name)
            for name, end_dates in contract_end_dates.items()
        ],
        account_extracts=[
            (name, end_dates[1], name, None, day("02-29"))
            for name, end_dates in contract_end_dates.items()
        ],
        blacklist_sheets=[
            ("listed", None, day("02-29")),
            ("listed later", None, day("03-01")),
        ],
    )
    assert dict(
        collect_rows(cards.cards_to_block(spark, bank_dir), "card_num", "reason")
    ) == {
        "lapsed": "expired_contract",
        "cut short": "expired_contract",
        "listed": "blacklisted_passport",
    }

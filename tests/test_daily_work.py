"""Tests that expensive daily steps process only relevant keys and cards, with unchanged results."""

from itertools import product
from unittest.mock import patch

import pytest

from fraudmart.fraud import master_data
from fraudmart.fraud.report import day_hits
from fraudmart.operators.history import change_set, find_change_candidate_keys
from fraudmart.operators.skew import MIN_PREFILTER_ROWS_SETTING, KEYS_PER_TASK_SETTING
from fraudmart.plans import histories, operations
from fraudmart.plans.catalog import load_reference_sql
from fraudmart.schemas import TERMINALS
from fraudmart.sources.tables import BankTables
from fraudmart.warehouse import daily, loads
from tests.support.bank import (
    HEADER,
    make_guessing_chain,
    client,
    day,
    make_file_lines,
    make_transaction,
    make_history_row,
    write_bank_tables,
)
from tests.support.compare import assert_matches_sql, collect_rows
from tests.support.session import settings


@pytest.fixture(params=["100", "1"], ids=["broadcast", "shuffled"])
def screened(spark, request):
    with settings(
        spark, {MIN_PREFILTER_ROWS_SETTING: "1", KEYS_PER_TASK_SETTING: request.param}
    ):
        yield


def values(rows, column: str) -> set:
    return {value for (value,) in collect_rows(rows, column)}


def test_change_detection_flags_values_moved_between_columns(spark, tmp_path):
    states = list(product([None, "", "a", "aa"], repeat=3))
    state_pairs = {
        str(index): pair for index, pair in enumerate(product(states, states))
    }
    bank = write_bank_tables(
        tmp_path,
        terminal_history=[
            make_history_row(key, *old) for key, (old, _) in state_pairs.items()
        ],
        terminal_sheets=[
            (key, *new, day("03-01")) for key, (_, new) in state_pairs.items()
        ],
    )
    tables = BankTables(spark, bank)
    candidates_df = find_change_candidate_keys(
        tables.history(TERMINALS), tables.snapshots(TERMINALS), TERMINALS
    )
    assert values(candidates_df, "terminal_id") == {
        key for key, (old, new) in state_pairs.items() if old != new
    }


def test_merge_fully_compares_only_change_candidate_keys(spark, screened, tmp_path):
    current_accounts = {
        "same": "A",
        "moved": "A",
        "gone": "A",
        "gone twice": "AA",
        "split": "AB",
    }
    incoming_accounts = {
        "same": "A",
        "moved": "B",
        "new": "A",
        "new twice": "AA",
        "split": "AB",
        "back": "A",
    }
    bank = write_bank_tables(
        tmp_path,
        card_history=[
            *(
                make_history_row(card, account)
                for card in current_accounts
                for account in current_accounts[card]
            ),
            make_history_row("back", "A", deleted=True),
        ],
        card_extracts=[
            (card, account, None, day("03-01"))
            for card in incoming_accounts
            for account in incoming_accounts[card]
        ],
    )
    with patch.object(loads, "change_set", wraps=change_set) as change_set_spy:
        merged_df = histories.cards_history_merge(spark, bank)
    assert (
        assert_matches_sql(merged_df, load_reference_sql("cards_history_merge"), bank)
        > 0
    )
    history_df, snapshot_df, _ = change_set_spy.call_args.args
    assert values(history_df, "card_num") | values(snapshot_df, "card_num") == {
        *current_accounts,
        *incoming_accounts,
    } - {"same"}


def test_report_builds_version_spans_only_for_fraud_candidates(
    spark, screened, tmp_path
):
    report_date = day("01-20")
    candidate_keys = ["expired", "blocked", "ended", "renewed", "guessed"]
    keys = [*candidate_keys, "sound"]
    passport_expiries = {"expired": report_date}
    contract_expiries = {"ended": day("01-19")}
    bank = write_bank_tables(
        tmp_path,
        stored_transactions=[
            *(make_transaction(key, "01-20 09:00", key) for key in keys),
            *make_guessing_chain(
                "guessed", [f"01-20 10:0{minute}" for minute in range(4)]
            ),
        ],
        card_history=[make_history_row(key, key) for key in keys],
        account_history=[
            make_history_row(key, contract_expiries.get(key), key) for key in keys
        ],
        client_history=[
            *(
                make_history_row(
                    *client(key, key, passport_expiries.get(key)), start=report_date
                )
                for key in keys
            ),
            make_history_row(*client("renewed", "old", day("01-05")), end=day("01-19")),
        ],
        blacklist_sheets=[("blocked", report_date, report_date)],
    )
    tables = BankTables(spark, bank)
    with patch.object(
        master_data, "version_spans", wraps=master_data.version_spans
    ) as version_spans_spy:
        hits_df = day_hits(tables.transactions(), tables, report_date)
    expected_hits = [
        ("blocked", "1"),
        ("ended", "2"),
        ("expired", "1"),
        ("guessed", "4"),
    ]
    assert sorted(collect_rows(hits_df, "passport_num", "event_type")) == expected_hits
    cardholder_call_args = [
        call.args[:2]
        for call in version_spans_spy.call_args_list
        if call.args[1] is not TERMINALS
    ]
    assert [values(df, dimension.key) for df, dimension in cardholder_call_args] == [
        set(candidate_keys)
    ] * 3


def test_carried_over_transactions_are_not_sorted_every_day(
    spark, tmp_path, monkeypatch
):
    lines_by_date = {
        "29022024": "1;2024-02-29 00:01:00;200;K;PAYMENT;REJECT;T",
        "01032024": "2;2024-02-29 00:02:00;150;K;PAYMENT;REJECT;T",
        "02032024": "3;2024-03-02 10:00:00;100;K;PAYMENT;SUCCESS;T",
    }
    bank = write_bank_tables(
        tmp_path,
        stored_transactions=make_guessing_chain("K", ["02-28 23:59"], [300], "R"),
        transaction_lines=[
            row
            for file_date, line in lines_by_date.items()
            for row in make_file_lines(
                "centre", f"transactions_{file_date}.txt", HEADER, line
            )
        ],
    )
    monkeypatch.setattr(daily, "CONTEXT_PARTS", 2)
    with patch.object(
        daily, "recent_operations", wraps=daily.recent_operations
    ) as recent_operations_spy:
        mart_df = operations.daily_backlog_run(spark, bank)
    assert recent_operations_spy.call_count == 2
    assert collect_rows(mart_df, "event_type", "report_dt") == [("4", day("03-02"))]

"""Boundary tests for each fraud rule with hand-computed results. Each case uses a separate card."""

import pytest
from pyspark.sql.functions import col

from fraudmart.fraud import report
from fraudmart.fraud.enrichment import AllVersionsEnricher, Enricher
from fraudmart.fraud.rules import Rules
from fraudmart.plans import reports
from fraudmart.operators.versions import DateRange
from fraudmart.runtime import collect_distinct_dates
from fraudmart.sources.tables import BankTables
from tests.support.bank import (
    make_guessing_chain,
    client,
    day,
    make_transaction,
    make_history_row,
    write_bank_tables,
)
from tests.support.compare import collect_multiset, collect_rows

RAPID_TIMESTAMPS = ["01-10 10:00", "01-10 10:05", "01-10 10:10", "01-10 10:15"]
OPERATIONS = [
    make_transaction("passport at midnight", "01-15 00:00:00", "expiring"),
    make_transaction("passport after midnight", "01-15 00:00:01", "expiring"),
    make_transaction("blocked later", "01-10 10:00", "blocked"),
    make_transaction("contract last second", "01-10 23:59:59", "ending"),
    make_transaction("contract over", "01-11 00:00:00", "ending"),
    make_transaction("all at once", "01-20 10:00", "worst", "A"),
    make_transaction("all at once, next", "01-20 10:01", "worst", "B"),
    make_transaction("3599 seconds", "01-10 10:00:00", "near", "A"),
    make_transaction("3599 seconds, next", "01-10 10:59:59", "near", "B"),
    make_transaction("3600 seconds", "01-10 10:00", "far", "A"),
    make_transaction("3600 seconds, next", "01-10 11:00", "far", "B"),
    *[
        make_transaction(f"via web {n}", f"01-10 10:0{n}", "web", terminal)
        for n, terminal in enumerate("AWB")
    ],
    make_transaction("no card 1", "01-10 10:00", None, "A"),
    make_transaction("no card 2", "01-10 10:01", None, "B"),
    make_transaction("before midnight", "01-10 23:50", "night", "A"),
    make_transaction("after midnight", "01-11 00:10", "night", "B"),
    make_transaction("at moved terminal", "01-10 10:00", "stays", "M"),
    *make_guessing_chain("quick", RAPID_TIMESTAMPS),
    *make_guessing_chain(
        "patient", ["01-10 10:00", "01-10 10:10", "01-10 10:20", "01-20 09:00"]
    ),
    *make_guessing_chain(
        "overnight", ["01-19 23:45", "01-20 00:00", "01-20 00:05", "01-20 00:05"]
    ),
    *make_guessing_chain(
        "slow", ["01-10 10:00", "01-10 10:10", "01-10 10:20:01", "01-10 10:21"]
    ),
    *make_guessing_chain("level", RAPID_TIMESTAMPS, amounts=(400, 300, 300, 100)),
    *make_guessing_chain("blank", RAPID_TIMESTAMPS, amounts=(400, None, 200, 100)),
    *make_guessing_chain("broken", RAPID_TIMESTAMPS, results="RSRS"),
    *make_guessing_chain(
        "delayed", RAPID_TIMESTAMPS[:3], (400, 300, 200), "RRR", loaded="01-12"
    ),
    make_transaction("after rejects loaded in time", "01-12 10:00", "delayed"),
    *make_guessing_chain(
        "overdue", RAPID_TIMESTAMPS[:3], (400, 300, 200), "RRR", loaded="01-13"
    ),
    make_transaction("after rejects loaded too late", "01-12 10:00", "overdue"),
    *make_guessing_chain("split", RAPID_TIMESTAMPS),
    make_transaction(
        "splits the chain", "01-10 10:12", "split", result="TIMEOUT", loaded="01-11"
    ),
]
RETROSPECTIVE_LABELS = {
    "passport after midnight": "1",
    "blocked later": "1",
    "contract over": "2",
    "all at once": "1",
    "all at once, next": "1",
    "3599 seconds": "3",
    "before midnight": "3",
    "quick 4": "4",
    "patient 4": "4",
    "overnight 4": "4",
    "after rejects loaded in time": "4",
    "after rejects loaded too late": "4",
}


@pytest.fixture(scope="module")
def bank(spark, tmp_path_factory):
    expiry_dates_by_holder = {
        "expiring": (day("01-15"), None),
        "blocked": (None, None),
        "ending": (None, day("01-10")),
        "worst": (day("01-01"), day("01-01")),
    }
    folder = write_bank_tables(
        tmp_path_factory.mktemp("rules"),
        stored_transactions=OPERATIONS,
        card_history=[make_history_row(name, name) for name in expiry_dates_by_holder],
        account_history=[
            make_history_row(name, expiry, name)
            for name, (_, expiry) in expiry_dates_by_holder.items()
        ],
        client_history=[
            make_history_row(
                *client(
                    name, name, expiry, patronymic=None if name == "ending" else "P"
                )
            )
            for name, (expiry, _) in expiry_dates_by_holder.items()
        ],
        terminal_history=[
            make_history_row("A", "POS", "Аск", None),
            make_history_row("B", "POS", "Бовск", None),
            make_history_row("W", "WEB", None, None),
            make_history_row("M", "POS", "Аск", None, end=day("01-04")),
            make_history_row("M", "POS", "Бовск", None, start=day("01-05")),
        ],
        blacklist_sheets=[
            ("blocked", day("01-20"), day("01-20")),
            ("blocked", day("01-20"), day("01-21")),
            (None, None, day("01-01")),
        ],
    )
    return BankTables(spark, folder)


def labels(hits_df) -> dict[str, str]:
    rows = collect_rows(hits_df, "trans_id", "event_type")
    assert len(rows) == len(dict(rows))
    return dict(rows)


def get_labels_excluding(*prefixes: str) -> dict[str, str]:
    return {
        trans_id: label
        for trans_id, label in RETROSPECTIVE_LABELS.items()
        if not trans_id.startswith(prefixes)
    }


def test_rule_boundaries_and_priority(bank):
    assert (
        labels(report.compute_all_hits(Enricher(bank.transactions(), bank)))
        == RETROSPECTIVE_LABELS
    )


@pytest.mark.parametrize(
    ("rules", "expected"),
    [
        (
            Rules(time_whole_chain=True),
            get_labels_excluding("patient", "after rejects"),
        ),
        (Rules(blacklist_from_entry=True), get_labels_excluding("blocked later")),
        (Rules(city_seconds=3601), {**RETROSPECTIVE_LABELS, "3600 seconds": "3"}),
        (Rules(guessing_seconds=1201), {**RETROSPECTIVE_LABELS, "slow 4": "4"}),
        (
            Rules(rejects=4),
            get_labels_excluding("quick", "patient", "overnight", "after rejects"),
        ),
    ],
)
def test_rule_settings_change_hits(bank, rules, expected):
    assert (
        labels(report.compute_all_hits(Enricher(bank.transactions(), bank), rules))
        == expected
    )


def test_built_in_rules_take_priority_over_extra_rules(bank):
    rules = Rules(extra=[("5", col("card_num") == "near")])
    hits_df = report.compute_all_hits(Enricher(bank.transactions(), bank), rules)
    assert labels(hits_df) == {**RETROSPECTIVE_LABELS, "3599 seconds, next": "5"}


def test_daily_replay_uses_only_data_loaded_by_each_day(bank):
    fact_df = bank.transactions()
    hits_df = report.replay_daily_hits(
        Enricher(fact_df, bank), collect_distinct_dates(fact_df)
    )
    undetected_ids = (
        "blocked later",
        "before midnight",
        "after rejects loaded too late",
    )
    assert labels(hits_df) == {**get_labels_excluding(*undetected_ids), "split 4": "4"}


def test_single_day_context_has_unbounded_lookback_but_few_rows(bank):
    context_df = report.select_days_with_context(
        bank.transactions(), DateRange(day("01-20"), day("01-20"))
    )
    assert context_df.count() == 10
    assert labels(report.day_hits(context_df, bank, day("01-20"))) == {
        "all at once": "1",
        "all at once, next": "1",
        "patient 4": "4",
        "overnight 4": "4",
    }


def test_all_versions_enricher_flags_relocated_terminal_as_city_change(bank):
    hits_df = report.compute_all_hits(AllVersionsEnricher(bank.transactions(), bank))
    assert labels(hits_df) == {**RETROSPECTIVE_LABELS, "at moved terminal": "3"}


def test_full_name_is_null_when_patronymic_is_missing(spark, bank):
    names_by_passport = dict(
        collect_rows(
            reports.fraud_report_all_days(spark, bank.folder), "passport", "fio"
        )
    )
    assert (names_by_passport["ending"], names_by_passport["worst"]) == (None, "L F P")


def test_rerunning_a_day_overwrites_only_that_day(spark, bank, empty_bank, tmp_path):
    for month_day in ("01-10", "01-20", "01-20"):
        reports.fraud_report_day(spark, bank.folder, str(tmp_path), day(month_day))
    reports.fraud_report_day(spark, empty_bank, str(tmp_path), day("01-10"))
    mart_df = spark.read.parquet(str(tmp_path / "fraud_mart"))
    assert collect_multiset(mart_df, "report_dt") == {(day("01-20"),): 4}


def test_mart_replay_is_idempotent(spark, bank, tmp_path):
    first_run_rows = collect_multiset(
        reports.fraud_mart_replay(spark, bank.folder, str(tmp_path))
    )
    assert (
        collect_multiset(reports.fraud_mart_replay(spark, bank.folder, str(tmp_path)))
        == first_run_rows
    )


def test_republishing_features_replaces_view(spark, bank, empty_bank):
    for folder, expected_count in [(bank.folder, len(OPERATIONS)), (empty_bank, 0)]:
        reports.fraud_features(spark, folder)
        assert (
            spark.sql("SELECT count(*) FROM fraud_features").first()[0]
            == expected_count
        )


def test_invalid_rule_settings_raise_error():
    with pytest.raises(ValueError):
        Rules(rejects=0)

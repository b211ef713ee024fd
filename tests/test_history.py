"""Tests for SCD Type 2 history: snapshot merges, workbook builds, repair and rollback."""

import json
from collections import Counter, defaultdict
from datetime import date, timedelta
from itertools import product

import pytest

from fraudmart.audit.histories import find_integrity_violations
from fraudmart.operators import history
from fraudmart.operators.frames import filter_by_update_date
from fraudmart.operators.versions import version_spans
from fraudmart.plans import histories, ingest
from fraudmart.runtime import collect_distinct_dates, materialize
from fraudmart.schemas import ACCOUNTS, CARDS, CLIENTS, DIMENSIONS, OPEN_END_DATE
from fraudmart.sources.tables import BankTables
from fraudmart.warehouse.store import Warehouse
from tests.support.bank import (
    DEFAULT_START_DATE,
    client,
    day,
    make_history_row,
    write_bank_tables,
)
from tests.support.compare import collect_multiset, collect_rows


def test_client_merge_tracks_changes_and_quarantines_invalid_keys(spark, tmp_path):
    original = client("C", phone="1")
    new_birth_date = (*original[:4], date(1970, 1, 1), *original[5:])
    new_phone = (*new_birth_date[:7], "2")
    other = client("other")
    snapshots = {
        "01-01": [original],
        "01-05": [new_birth_date],
        "01-11": [new_phone, new_phone],
        "01-12": [original, new_phone, client(None)],
        "01-15": [],
        "01-21": [new_phone],
    }
    extracts = [
        (*row, DEFAULT_START_DATE, day(dt))
        for dt, rows in snapshots.items()
        for row in [*rows, other]
    ]
    bank_dir = write_bank_tables(tmp_path / "bank", client_extracts=extracts)
    output_dir = str(tmp_path / "out")

    assert collect_multiset(
        histories.clients_history_merge(spark, bank_dir, output_dir)
    ) == Counter(
        [
            make_history_row(*other),
            make_history_row(*original, end=day("01-10")),
            make_history_row(*new_phone, start=day("01-11"), end=day("01-14")),
            make_history_row(
                *new_phone, start=day("01-15"), end=day("01-20"), deleted=True
            ),
            make_history_row(*new_phone, start=day("01-21")),
        ]
    )
    warehouse = Warehouse(spark, output_dir)
    assert warehouse.mark("clients") == day("01-21")
    quarantined = collect_rows(
        warehouse.quarantine("clients").read(), "reason", "record", "update_dt"
    )
    assert {
        (reason, json.loads(record).get("phone"), dt)
        for reason, record, dt in quarantined
    } == {
        ("conflicting_key", "1", day("01-12")),
        ("conflicting_key", "2", day("01-12")),
        ("missing_key", None, day("01-12")),
    }


@pytest.mark.parametrize("dimension", DIMENSIONS, ids=lambda dimension: dimension.name)
def test_snapshot_merge_is_idempotent(spark, hostile_bank, dimension):
    tables = BankTables(spark, hostile_bank)
    snapshot_date = collect_distinct_dates(tables.snapshots(dimension))[0]
    snapshot_df = filter_by_update_date(tables.snapshots(dimension), snapshot_date)

    def merge(history_df):
        changes_df = history.change_set(history_df, snapshot_df, dimension)
        return materialize(
            history.apply_changes(history_df, changes_df, dimension, snapshot_date)
        )

    merged_df = merge(tables.history(dimension))
    assert (
        collect_multiset(tables.history(dimension))
        != collect_multiset(merged_df)
        == collect_multiset(merge(merged_df))
    )


def test_any_sequence_of_clean_snapshots_produces_valid_history(spark, tmp_path):
    """Use one card per 4-day sequence of states: absent, null account, account A or account B."""
    days = [day("02-27"), day("02-28"), day("03-01"), day("03-02")]
    states_by_card = {
        str(states): states
        for states in product(["absent", None, "A", "B"], repeat=len(days))
    }
    extracts = [
        (card, account, None, snapshot_date)
        for card, states in states_by_card.items()
        for account, snapshot_date in zip(states, days)
        if account != "absent"
    ]
    merged_df = histories.cards_history_merge(
        spark, write_bank_tables(tmp_path, card_extracts=extracts)
    )
    assert find_integrity_violations({CARDS: merged_df}).isEmpty()
    assert collect_multiset(
        history.repair_version_chains(merged_df, CARDS)
    ) == collect_multiset(merged_df)
    assert Counter(extracts) == Counter(
        (card, account, None, snapshot_date)
        for card, account, start, end, deleted_flag in collect_rows(merged_df)
        for snapshot_date in days
        if start <= snapshot_date <= end and deleted_flag == "0"
    )


def test_version_spans_cover_all_dates_without_gaps_or_overlaps(spark, hostile_bank):
    spans_df = version_spans(BankTables(spark, hostile_bank).history(CARDS), CARDS)
    spans_by_card = defaultdict(list)
    for card, start, end in sorted(
        collect_rows(spans_df, "card_num", "from_dt", "to_dt")
    ):
        spans_by_card[card].append((start, end))
    for spans in spans_by_card.values():
        assert (spans[0][0], spans[-1][1]) == (date.min, date.max)
        assert all((b[0] - a[1]).days == 1 for a, b in zip(spans, spans[1:]))


def build_expected_history(sheet_rows) -> Counter:
    snapshots = defaultdict(lambda: defaultdict(set))
    for folder, snapshot_date, _, key, *values in sheet_rows:
        snapshots[folder, snapshot_date][key].add(tuple(values))
    versions = defaultdict(list)
    for (folder, snapshot_date), snapshot in sorted(snapshots.items()):
        for key in {key for key_folder, key in versions if key_folder == folder} | set(
            snapshot
        ) - {None}:
            chain = versions[folder, key]
            if len(snapshot[key]) == 1:
                state = (*snapshot[key], "0")
            elif chain and not snapshot[key]:
                state = (chain[-1][0][0], "1")
            else:
                continue
            if not chain or chain[-1][0] != state:
                chain.append((state, snapshot_date))
    return Counter(
        (
            *key,
            *values,
            start,
            next_version[1] - timedelta(days=1) if next_version else OPEN_END_DATE,
            deleted_flag,
        )
        for key, chain in versions.items()
        for ((values, deleted_flag), start), next_version in zip(
            chain, [*chain[1:], None]
        )
    )


@pytest.mark.parametrize("bank", ["sample_bank", "hostile_bank"])
def test_history_from_workbooks_matches_daily_replay(spark, request, tmp_path, bank):
    bank_dir = request.getfixturevalue(bank)
    expected = build_expected_history(
        collect_rows(ingest.terminals_workbook_ingest(spark, bank_dir))
    )
    assert {row[-1] for row in expected} == {"0", "1"}
    assert (
        collect_multiset(
            histories.terminal_history_from_workbooks(spark, bank_dir, str(tmp_path))
        )
        == expected
    )
    for name in ("branch_terminals", "branch_workbooks"):
        assert not spark.read.parquet(str(tmp_path / "quarantine" / name)).isEmpty()


def test_deletes_by_processing_date_is_idempotent(spark, hostile_bank, tmp_path):
    replaced = collect_multiset(
        histories.deletes_by_processing_date(spark, hostile_bank, str(tmp_path))
    )
    stored = collect_multiset(Warehouse(spark, str(tmp_path)).history(CARDS))
    assert replaced and replaced <= stored
    assert histories.deletes_by_processing_date(
        spark, hostile_bank, str(tmp_path)
    ).isEmpty()
    assert collect_multiset(Warehouse(spark, str(tmp_path)).history(CARDS)) == stored


def test_history_repair_is_idempotent(spark, hostile_bank, tmp_path):
    repaired = collect_multiset(
        histories.history_repair(spark, hostile_bank, str(tmp_path))
    )
    assert (
        collect_multiset(histories.history_repair(spark, hostile_bank, str(tmp_path)))
        == repaired
    )
    null_key_df = (
        BankTables(spark, hostile_bank).history(CLIENTS).filter("client_id IS NULL")
    )
    assert collect_multiset(
        spark.read.parquet(str(tmp_path / "quarantine/clients_history"))
    ) == collect_multiset(null_key_df)


def test_rewind_resets_watermark_so_later_snapshots_reload(spark, tmp_path):
    extracts = [
        ("A ", None, "1", None, day("01-20")),
        ("A ", None, "2", None, day("02-10")),
    ]
    bank_dir = write_bank_tables(tmp_path / "bank", account_extracts=extracts)
    output_dir = str(tmp_path / "out")
    merged = collect_multiset(
        histories.accounts_history_merge(spark, bank_dir, output_dir)
    )
    for _ in range(2):
        rewound_df = histories.history_rewind(spark, bank_dir, output_dir, day("01-31"))
        assert collect_rows(rewound_df) == [
            make_history_row("A", None, "1", start=day("01-20"))
        ]
    assert Warehouse(spark, output_dir).mark(ACCOUNTS.name) == day("01-31")
    assert (
        collect_multiset(histories.accounts_history_merge(spark, bank_dir, output_dir))
        == merged
    )

"""Tests that a branch's missing or corrupt workbook does not affect any branch's terminals."""

import pytest

from fraudmart import schemas
from fraudmart.plans import histories, ingest
from fraudmart.runtime import create_small_df
from fraudmart.schemas import SOURCE_TABLES, TERMINALS
from fraudmart.sources.deliveries import LandingFeedSource
from fraudmart.sources.landing import read_all_workbook_files
from fraudmart.sources.tables import DEFAULT_MARK, BankTables
from fraudmart.warehouse import branches
from fraudmart.warehouse.daily import DailyRun
from fraudmart.warehouse.opening import open_warehouse
from fraudmart.warehouse.store import Warehouse
from tests.support.bank import HEADER, day, make_history_row, write_bank_tables
from tests.support.compare import assert_same_rows, collect_multiset, collect_rows
from tests.support.database import create_source_database
from tests.support.workbook import build_workbook


def terminals(*ids: str) -> bytes:
    return build_workbook([TERMINALS.columns.names, *zip(ids)])


def write_landing_files(landing, date_suffix: str, **workbooks: bytes) -> None:
    for folder, content in workbooks.items():
        (landing / folder).mkdir(parents=True, exist_ok=True)
        (landing / folder / f"terminals_{date_suffix}.xlsx").write_bytes(content)
    (landing / f"transactions_{date_suffix}.txt").write_text(HEADER)


def test_daily_run_soft_deletes_only_in_folders_with_valid_snapshot(spark, tmp_path):
    bank = write_bank_tables(
        tmp_path / "bank",
        terminal_history=[make_history_row("stored", None, None, None)],
    )
    warehouse = open_warehouse(
        BankTables(spark, bank), str(tmp_path / "warehouse"), DEFAULT_MARK
    )
    database = create_source_database(spark, dict.fromkeys(SOURCE_TABLES, ()))
    landing = tmp_path / "in"

    def run_and_get_deleted_flags() -> dict[str, str]:
        DailyRun(warehouse, LandingFeedSource(spark, str(landing), database)).run()
        return dict(
            collect_rows(
                warehouse.open_versions(TERMINALS), "terminal_id", "deleted_flg"
            )
        )

    # b"cut" simulates a workbook corrupted in transit.
    branch_workbooks = {
        name: terminals(name) for name in ("broken", "missing", "empty")
    }
    write_landing_files(
        landing,
        "29022024",
        good=terminals("stays", "goes"),
        newcomer=b"cut",
        **branch_workbooks,
    )
    write_landing_files(
        landing,
        "01032024",
        good=terminals("stays", "new"),
        broken=b"cut",
        empty=terminals(),
    )
    expected = dict.fromkeys([*branch_workbooks, "stored", "stays", "new"], "0") | {
        "goes": "1"
    }
    assert run_and_get_deleted_flags() == expected

    branch_workbooks["missing"] = terminals("new")
    write_landing_files(
        landing,
        "02032024",
        good=terminals("stays"),
        newcomer=terminals("stays"),
        **branch_workbooks,
    )
    assert run_and_get_deleted_flags() == expected | {"missing": "1", "stored": "1"}


@pytest.mark.parametrize("bank", ["sample_bank", "hostile_bank"])
def test_incremental_load_matches_full_rebuild(spark, request, tmp_path, bank):
    folder = request.getfixturevalue(bank)
    tables = BankTables(spark, folder)
    result_df = ingest.branch_workbooks_load(spark, folder, str(tmp_path))
    rebuilt_df = histories.terminal_history_from_workbooks(spark, folder)
    stored_rows = [(None, *row) for row in collect_rows(tables.history(TERMINALS))]
    assert_same_rows(
        collect_rows(result_df.filter("entity = 'terminals'"), *rebuilt_df.columns),
        collect_rows(rebuilt_df) + stored_rows,
    )

    columns = schemas.BLACKLIST.names
    stored_blacklist = [
        row
        for row in collect_rows(tables.blacklist(), *columns)
        if row[2] <= DEFAULT_MARK
    ]
    expected_blacklist = []
    for rows in (
        stored_blacklist,
        collect_rows(ingest.blacklist_workbook_ingest(spark, folder), *columns),
    ):
        for batch_date in sorted({row[2] for row in rows}):
            seen_passports = {passport for passport, _ in expected_blacklist} - {None}
            expected_blacklist += [
                row[:2]
                for row in rows
                if row[2] == batch_date and row[0] not in seen_passports
            ]
    assert_same_rows(
        collect_rows(result_df.filter("entity = 'passports'"), *columns[:2]),
        expected_blacklist,
    )
    assert collect_multiset(
        ingest.branch_workbooks_load(spark, folder, str(tmp_path))
    ) == collect_multiset(result_df)


def test_failed_day_is_retried_and_superseded_workbook_is_quarantined(
    spark, tmp_path, monkeypatch
):
    landing = tmp_path / "in"
    root = str(tmp_path / "warehouse")

    def run_load() -> Warehouse:
        branches.load_workbooks(
            Warehouse(spark, root), read_all_workbook_files(spark, str(landing))
        )
        return Warehouse(spark, root)

    conflicting_workbook = build_workbook(
        [TERMINALS.columns.names, ("T", "POS"), ("T", "ATM"), (None, "POS")]
    )
    write_landing_files(
        landing,
        "02032024",
        north=terminals("T"),
        west=conflicting_workbook,
        east=b"cut",
    )
    with monkeypatch.context() as patcher, pytest.raises(
        Exception, match="passport_num"
    ):
        patcher.setattr(
            Warehouse, "blacklist", lambda _: create_small_df(spark, [], schemas.FILE)
        )
        run_load()
    assert branches.terminal_history(Warehouse(spark, root)).isEmpty()
    run_load()
    write_landing_files(
        landing, "01032024", north=terminals("outdated"), south=terminals("T")
    )
    warehouse = run_load()
    assert sorted(collect_rows(branches.terminal_history(warehouse))) == [
        make_history_row(
            f"file:{landing}/north", "T", None, None, None, start=day("03-02")
        ),
        make_history_row(
            f"file:{landing}/south", "T", None, None, None, start=day("03-01")
        ),
    ]
    quarantined_files_df = warehouse.generation(
        branches.QUARANTINED_WORKBOOKS_TABLE, schemas.REJECTED_WORKBOOKS
    )
    quarantined_rows_df = warehouse.generation(
        branches.QUARANTINED_ROWS_TABLE, schemas.REJECTED_SNAPSHOT_ROWS
    )
    assert collect_multiset(quarantined_files_df, "reason") == {
        ("unreadable",): 1,
        ("superseded",): 1,
    }
    assert collect_multiset(quarantined_rows_df, "reason") == {
        ("conflicting_key",): 2,
        ("missing_key",): 1,
    }

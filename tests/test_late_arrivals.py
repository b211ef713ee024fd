"""Tests for late-arriving files and snapshots whose date has already been processed."""

import pytest

from fraudmart.plans import histories, operations
from fraudmart.schemas import ACCOUNTS, CARDS, CLIENTS, TERMINALS
from fraudmart.sources.deliveries import LandingFeedSource
from fraudmart.sources.tables import BankTables
from fraudmart.warehouse import late, loads
from fraudmart.warehouse.daily import DailyRun
from fraudmart.warehouse.store import Warehouse
from tests.support.bank import (
    HEADER,
    DEFAULT_START_DATE,
    client,
    day,
    time,
    make_history_row,
    write_bank_tables,
)
from tests.support.compare import collect_multiset, collect_rows
from tests.support.database import create_source_database
from tests.support.workbook import build_workbook
from tests.test_warehouse import contents, read_quarantined_rows


def fail(*_):
    raise OSError("storage is unavailable")


def test_late_files_are_loaded_once_and_used_by_later_runs(
    spark, tmp_path, monkeypatch
):
    warehouse_dir = str(tmp_path / "warehouse")
    landing_dir = tmp_path / "landing"
    database = create_source_database(
        spark,
        {
            CLIENTS: [(*client(name, name), DEFAULT_START_DATE) for name in "KL"],
            ACCOUNTS: [(name, None, name, DEFAULT_START_DATE) for name in "KL"],
            CARDS: [(name, name, DEFAULT_START_DATE) for name in "KL"],
        },
    )

    def write_landing_file(
        folder: str, file_date: str, *lines: str
    ) -> LandingFeedSource:
        (landing_dir / folder).mkdir(parents=True, exist_ok=True)
        (landing_dir / folder / f"transactions_{file_date}.txt").write_text(
            "\n".join([HEADER, *lines])
        )
        return LandingFeedSource(spark, str(landing_dir), database)

    write_landing_file("a", "29022024", "bad of a")
    feeds = write_landing_file("a", "01032024", "1;2024-03-01 10:00:00;1;L;;SUCCESS;T")
    DailyRun(Warehouse(spark, warehouse_dir), feeds).run()
    before = contents(spark, warehouse_dir)

    declined_lines = [
        f"r{n};2024-02-29 10:0{n}:00;{9 - n};K;;REJECT;T" for n in range(3)
    ]
    workbook = build_workbook([("date", "passport"), (45351, "L"), (45351, None)])
    (landing_dir / "passport_blacklist_29022024.xlsx").write_bytes(workbook)
    feeds = write_landing_file(
        "b", "29022024", *declined_lines, "1;;;;;;", ";;;;;;", "bad of b"
    )
    with monkeypatch.context() as patch, pytest.raises(OSError):
        patch.setattr(late, "mart_rows", fail)
        late.load_late_arrivals(Warehouse(spark, warehouse_dir), feeds)
    assert contents(spark, warehouse_dir) == before

    runs = [
        late.load_late_arrivals(Warehouse(spark, warehouse_dir), feeds)
        for _ in range(2)
    ]
    assert (
        runs == [[day("02-29")], []]
        and contents(spark, warehouse_dir)["marks"] == before["marks"]
    )

    warehouse = Warehouse(spark, warehouse_dir)
    feeds = write_landing_file(
        "a", "02032024", declined_lines[0], "2;2024-03-02 09:00:00;1;K;;SUCCESS;T"
    )
    DailyRun(warehouse, feeds).run()
    assert collect_multiset(warehouse.transactions(), "trans_id") == dict.fromkeys(
        zip(["1", "2", "r0", "r1", "r2", None]), 1
    )
    assert collect_multiset(warehouse.blacklist(), "passport_num") == {
        ("L",): 1,
        (None,): 1,
    }
    assert sorted(
        collect_rows(warehouse.quarantine("transactions").read(), "line_text")
    ) == [
        ("bad of a",),
        ("bad of b",),
    ]
    assert dict(collect_rows(warehouse.report(), "event_dt", "event_type")) == {
        time("03-01 10:00"): "1",
        time("03-02 09:00"): "4",
    }


def test_late_delivery_load_is_idempotent(spark, hostile_bank, tmp_path):
    def run():
        result = collect_multiset(
            operations.late_delivery_load(spark, hostile_bank, str(tmp_path))
        )
        return result, contents(spark, tmp_path), read_quarantined_rows(spark, tmp_path)

    assert run() == run()


def test_late_snapshot_backfill_is_atomic_and_idempotent(spark, tmp_path, monkeypatch):
    days = [day(f"03-0{n}") for n in range(1, 6)]
    sheets = [("T", "POS", city, None, dt) for city, dt in zip("ABACC", days)]
    bank_dir = write_bank_tables(tmp_path / "bank", terminal_sheets=sheets)
    warehouse_dir = str(tmp_path / "warehouse")
    snapshots_df = BankTables(spark, bank_dir).snapshots(TERMINALS)
    warehouse = Warehouse(spark, warehouse_dir)

    def select_snapshots(*day_indices):
        return snapshots_df.filter(
            snapshots_df.update_dt.isin([days[i] for i in day_indices])
        )

    loads.load_snapshots(warehouse, TERMINALS, select_snapshots(0, 2, 4))
    before = collect_multiset(warehouse.history(TERMINALS))
    with pytest.raises(ValueError, match="2024-03-05"):
        loads.backfill_snapshots(warehouse, TERMINALS, select_snapshots(1, 2), days[1])
    with monkeypatch.context() as patch, pytest.raises(OSError):
        patch.setattr(Warehouse, "_store_marks", fail)
        loads.backfill_snapshots(warehouse, TERMINALS, snapshots_df, days[1])
    assert (
        collect_multiset(Warehouse(spark, warehouse_dir).history(TERMINALS)) == before
    )

    loads.backfill_snapshots(warehouse, TERMINALS, select_snapshots(1, 2, 4), days[1])
    loads.backfill_snapshots(
        Warehouse(spark, warehouse_dir), TERMINALS, select_snapshots(3, 4), days[3]
    )
    assert histories.late_snapshot_backfill(
        spark, bank_dir, warehouse_dir, days[3]
    ).isEmpty()
    reopened_warehouse = Warehouse(spark, warehouse_dir)
    expected = [
        make_history_row("T", "POS", city, None, start=dt, end=dt)
        for city, dt in zip("ABA", days)
    ]
    expected.append(make_history_row("T", "POS", "C", None, start=days[3]))
    assert sorted(collect_rows(reopened_warehouse.history(TERMINALS))) == sorted(
        expected
    )
    assert reopened_warehouse.mark(TERMINALS.name) == days[-1]

"""Tests that streaming results do not depend on how rows are delivered or when jobs restart."""

from operator import methodcaller

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, expr, lit, pmod

from fraudmart import schemas
from fraudmart.plans.catalog import load_reference_sql
from fraudmart.runtime import create_small_df
from fraudmart.schemas import ACCOUNTS, MIN_DATE
from fraudmart.sources.landing import parse_file_date
from fraudmart.sources.tables import DEFAULT_MARK, BankTables
from fraudmart.sources.transaction_files import validate_lines, get_rejected_lines
from fraudmart.streaming.alerts import DocumentScreening, FraudReport, SequenceAlerts
from fraudmart.streaming.base import IncrementalRowState
from fraudmart.streaming.loading import FileIngest, HistoryMerge, TransactionLoad
from fraudmart.streaming.sources import (
    stream_transaction_files,
    stream_parquet_rows,
    stream_snapshot_markers,
)
from fraudmart.streaming.terminals import RejectBursts
from fraudmart.warehouse.opening import open_warehouse
from fraudmart.warehouse.store import Warehouse
from tests.support.bank import (
    HEADER,
    make_guessing_chain,
    day,
    make_transaction,
    make_history_row,
    write_bank_tables,
)
from tests.support.compare import assert_matches_sql, collect_multiset, collect_rows
from tests.support.plans import executed_plans, count_table_scans


def process_batch(job, rows):
    input_path = f"{job.folder}/inbox"
    rows.write.mode("append").parquet(input_path)
    query = job.start(stream_parquet_rows(job.spark, input_path, rows.schema))
    query.awaitTermination()
    return query


def create_job(name: str, tables: BankTables, folder: str):
    """Return a job built only from persisted state, its input DataFrame and the first-batch filter."""
    spark = tables.spark
    is_early_file = coalesce(
        parse_file_date("transactions") <= lit(day("02-29")), lit(True)
    )
    if name == "stream_file_ingest":
        return FileIngest(spark, folder), tables.transaction_lines(), ~is_early_file
    if name == "stream_transactions_load":
        job = TransactionLoad(
            open_warehouse(tables, folder, DEFAULT_MARK, ["transactions"]), DEFAULT_MARK
        )
        is_partial_day_file = expr(
            "folder = 'north' AND file_name = 'transactions_01032024.txt'"
        )
        return job, tables.transaction_lines(), is_early_file | is_partial_day_file
    if name == "stream_history_merge":
        job = HistoryMerge(
            open_warehouse(tables, folder, MIN_DATE, [ACCOUNTS.name]), ACCOUNTS
        )
        return job, tables.snapshots(ACCOUNTS), col("update_dt") <= lit(day("02-29"))
    job = {
        "stream_fraud_report": lambda: FraudReport(spark, folder, tables),
        "stream_sequence_alerts": lambda: SequenceAlerts(spark, folder, tables),
        "stream_document_screening": lambda: DocumentScreening(spark, folder, tables),
        "stream_terminal_rejects": lambda: RejectBursts(spark, folder),
    }[name]()
    return job, tables.transactions(), col("update_dt") <= lit(day("02-26"))


def transactions(spark, *rows):
    return create_small_df(spark, rows, schemas.TRANSACTIONS)


@pytest.fixture
def two_cities(spark, tmp_path):
    terminal_rows = [
        make_history_row("A", "POS", "Аск", None),
        make_history_row("B", "POS", "Бовск", None),
    ]
    return BankTables(
        spark, write_bank_tables(tmp_path / "bank", terminal_history=terminal_rows)
    )


@pytest.mark.parametrize("kind", [FraudReport, SequenceAlerts])
def test_state_retains_rejects_for_weeks(spark, two_cities, tmp_path, kind):
    *rejects, success = make_guessing_chain(
        "K", ["01-10 10:00", "01-10 10:05", "01-10 10:10", "02-20 10:00"]
    )
    for rows in (rejects, [make_transaction("1", "01-30 10:00", "other")], [success]):
        job = kind(spark, str(tmp_path / "job"), two_cities)
        process_batch(job, transactions(spark, *rows))
    assert collect_rows(job.result(), "event_type") == [("4",)]


def test_late_row_triggers_city_change_alert_across_midnight(
    spark, two_cities, tmp_path
):
    job = SequenceAlerts(spark, str(tmp_path / "job"), two_cities)
    watermark_row = make_transaction("clock", "01-13 10:00", "other")
    process_batch(
        job,
        transactions(
            spark, make_transaction("1", "01-10 23:50", terminal="A"), watermark_row
        ),
    )
    process_batch(
        job,
        transactions(
            spark, make_transaction("2", "01-11 00:10", terminal="B", loaded="01-13")
        ),
    )
    assert collect_rows(job.result(), "trans_id", "event_type") == [("1", "3")]


def test_alert_is_provisional_until_allowed_lateness_expires(
    spark, two_cities, tmp_path
):
    job = SequenceAlerts(spark, str(tmp_path / "job"), two_cities)
    city_change_rows = [
        make_transaction(f"{card} {terminal}", event_time, card, terminal)
        for card in ("stands", "falls")
        for event_time, terminal in [("01-10 10:00", "A"), ("01-10 10:30", "B")]
    ]
    process_batch(job, transactions(spark, *city_change_rows))
    assert sorted(collect_rows(job.provisional.read(), "trans_id")) == [
        ("falls A",),
        ("stands A",),
    ]

    accepted_late_row = make_transaction(
        "in time", "01-10 10:15", "falls", "web", loaded="01-12"
    )
    too_late_row = make_transaction(
        "too late", "01-10 10:15", "stands", "web", loaded="01-13"
    )
    process_batch(job, transactions(spark, accepted_late_row, too_late_row))
    assert collect_rows(job.settled.read(), "trans_id") == [("stands A",)]
    assert job.provisional.read().isEmpty()
    assert collect_rows(job.too_late.read(), "trans_id") == [("too late",)]


def test_hourly_windows_close_on_watermark_not_on_future_dated_rows(spark, tmp_path):
    job = RejectBursts(spark, str(tmp_path))
    reject = make_transaction("1", "01-10 00:00", result="REJECT")
    process_batch(
        job,
        transactions(
            spark, reject, reject, make_transaction("2", "12-31 10:00", loaded="01-10")
        ),
    )
    process_batch(job, transactions(spark, make_transaction("3", "01-12 23:59")))
    late_reject = make_transaction("4", "01-10 00:59", result="REJECT", loaded="01-12")
    process_batch(job, transactions(spark, late_reject))
    assert collect_rows(job.result(), "reject_count") == [(3,)]
    query = process_batch(
        job, transactions(spark, make_transaction("5", "02-01 10:00"))
    )
    assert query.lastProgress.stateOperators[0].numRowsTotal == 3


def test_landing_files_are_loaded_exactly_once_on_arrival(spark, tmp_path):
    landing_dir = tmp_path / "landing"
    warehouse = Warehouse(spark, str(tmp_path / "warehouse"))
    deliveries = [
        ("a", "29022024", "12"),
        ("b", "29022024", "2"),
        ("a", "01032024", "23"),
    ]
    deliveries += [("late", "29022024", "14"), ("a", "02032024", "4")]
    for folder, file_date, trans_ids in deliveries:
        (landing_dir / folder).mkdir(parents=True, exist_ok=True)
        lines = [HEADER, *[f"{trans_id};;;;;;" for trans_id in trans_ids]]
        (landing_dir / folder / f"transactions_{file_date}.txt").write_text(
            "\n".join(lines)
        )
        job = TransactionLoad(warehouse, DEFAULT_MARK)
        job.start(stream_transaction_files(spark, str(landing_dir))).awaitTermination()
    assert sorted(collect_rows(warehouse.transactions(), "trans_id")) == list(
        zip("12234")
    )


def test_files_over_max_files_are_deferred_to_next_trigger(spark, tmp_path):
    for i in range(3):
        (tmp_path / f"landing/{i}").mkdir(parents=True)
        path = tmp_path / f"landing/{i}/transactions_01032024.txt"
        path.write_text(f"{HEADER}\n{i};;;;;;")
    job = FileIngest(spark, str(tmp_path / "job"))
    query = job.start(
        stream_transaction_files(spark, str(tmp_path / "landing"), max_files=2)
    )
    query.awaitTermination()
    assert sorted(collect_rows(job.result(), "trans_id")) == list(zip("012"))
    assert len(query.recentProgress) == 2


@pytest.mark.parametrize("name", ["stream_file_ingest", "stream_transactions_load"])
def test_malformed_lines_are_quarantined(spark, hostile_bank, tmp_path, name):
    job, lines_df, _ = create_job(name, BankTables(spark, hostile_bank), str(tmp_path))
    process_batch(
        job, lines_df.filter(parse_file_date("transactions") > lit(DEFAULT_MARK))
    )
    rejected_df = get_rejected_lines(validate_lines(lines_df)).filter(
        col("update_dt") > lit(DEFAULT_MARK)
    )
    assert (
        collect_multiset(job.quarantine.read()) == collect_multiset(rejected_df) != {}
    )


def test_snapshots_split_across_batches_produce_same_history(
    spark, hostile_bank, tmp_path
):
    name = "stream_history_merge"
    job, snapshots_df, _ = create_job(
        name, BankTables(spark, hostile_bank), str(tmp_path)
    )
    for bucket in (0, 1):
        process_batch(
            job, snapshots_df.filter(pmod(F.hash("account_num"), lit(2)) == bucket)
        )
    assert_matches_sql(job.result(), load_reference_sql(name), hostile_bank)


def test_history_merge_waits_for_done_marker_and_quarantines_stale_snapshot(
    spark, tmp_path
):
    bank_folder = write_bank_tables(
        tmp_path / "bank",
        account_history=[make_history_row(key, None, "C") for key in "AB"],
    )
    warehouse = open_warehouse(
        BankTables(spark, bank_folder), str(tmp_path / "warehouse"), DEFAULT_MARK
    )
    job = HistoryMerge(warehouse, ACCOUNTS)
    landing_dir = tmp_path / "landing"
    for key, snapshot_date in [
        ("A", day("02-29")),
        ("B", day("02-29")),
        ("old", DEFAULT_MARK),
    ]:
        snapshot_df = create_small_df(
            spark, [(key, None, "C", None, snapshot_date)], ACCOUNTS.snapshot_schema
        )
        snapshot_df.write.mode("append").parquet(str(landing_dir / "snapshot"))
        job.start(stream_snapshot_markers(spark, str(landing_dir))).awaitTermination()
        assert warehouse.mark(ACCOUNTS.name) == DEFAULT_MARK
    (landing_dir / "snapshot.done").write_text("3 rows")
    job.start(stream_snapshot_markers(spark, str(landing_dir))).awaitTermination()
    assert warehouse.mark(ACCOUNTS.name) == day("02-29")
    assert sorted(collect_rows(job.result())) == [
        make_history_row(key, None, "C") for key in "AB"
    ]
    assert collect_rows(job.too_old.read(), "account_num") == [("old",)]


@pytest.mark.parametrize("kind", [FraudReport, SequenceAlerts, DocumentScreening])
def test_single_row_batch_writes_incremental_state_without_scanning_history(
    spark, hostile_bank, tmp_path, kind
):
    tables = BankTables(spark, hostile_bank)
    job = kind(spark, str(tmp_path), tables)
    job.process(tables.transactions(), 0)
    existing_state_files = set(tmp_path.glob("carried/**/*.parquet"))
    with executed_plans(spark) as plans:
        job.process(
            transactions(spark, make_transaction("new", "04-01 10:00", "K1", "T1")), 1
        )
    new_state_files = set(tmp_path.glob("carried/**/*.parquet")) - existing_state_files
    assert sum(pq.read_metadata(path).num_rows for path in new_state_files) == bool(
        existing_state_files
    )
    assert count_table_scans("_history", plans) == 0 < count_table_scans("spans", plans)


def test_row_state_is_compacted_and_batch_retries_are_idempotent(spark, tmp_path):
    state = IncrementalRowState(
        spark, str(tmp_path), schemas.schema(id=schemas.LONG), cycle=3
    )
    for batch_id in (0, 1, 2, 2, 3, 4, 4, 5, 5, 6):
        filter_recent = methodcaller("where", f"id > {batch_id} - 2")
        state.add(spark.range(batch_id, batch_id + 1), batch_id, filter_recent)
    assert sorted(collect_rows(state.read_before(7))) == [(4,), (5,), (6,)]

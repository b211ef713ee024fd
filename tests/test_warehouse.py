"""Tests that loads are idempotent and atomic: a failure at any step leaves no partial data visible."""

from datetime import timedelta

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import raise_error

from fraudmart import schemas
from fraudmart.fraud import report
from fraudmart.plans import audits, histories, ingest, operations, reports
from fraudmart.runtime import collect_distinct_dates, create_small_df
from fraudmart.schemas import ACCOUNTS, DIMENSIONS, ENTITY_KEYS, MIN_DATE
from fraudmart.sources.deliveries import TableFeedSource
from fraudmart.sources.tables import DEFAULT_MARK, BankTables
from fraudmart.warehouse import daily, loads
from fraudmart.warehouse.daily import DailyRun
from fraudmart.warehouse.id_index import IDS_PER_BUCKET_SETTING, IdIndex
from fraudmart.warehouse.opening import open_warehouse
from fraudmart.warehouse.store import QUARANTINE_SCHEMAS, STAGING_SCHEMAS, Warehouse
from fraudmart.warehouse.table import Table
from tests.support.bank import HEADER, day, make_file_lines
from tests.support.compare import collect_multiset, collect_rows
from tests.support.session import settings


def contents(spark, root) -> dict:
    warehouse = Warehouse(spark, str(root))
    return {
        **{
            dimension.name: collect_multiset(warehouse.history(dimension))
            for dimension in DIMENSIONS
        },
        "transactions": collect_multiset(warehouse.transactions()),
        "passports": collect_multiset(warehouse.blacklist()),
        "report": collect_multiset(warehouse.report()),
        "marks": {entity: warehouse.mark(entity) for entity in ENTITY_KEYS},
    }


def read_quarantined_rows(spark, root) -> dict:
    warehouse = Warehouse(spark, str(root))
    return {
        name: collect_multiset(warehouse.quarantine(name).read())
        for name in QUARANTINE_SCHEMAS
    }


@pytest.fixture(scope="module")
def undisturbed(spark, hostile_bank, tmp_path_factory):
    root = tmp_path_factory.mktemp("undisturbed")
    operations.daily_run(spark, hostile_bank, str(root))
    return contents(spark, root), read_quarantined_rows(spark, root)


@pytest.mark.parametrize(
    "step",
    [(loads, "append_passports"), (daily, "day_hits"), (Warehouse, "_store_marks")],
    ids=lambda step: step[1],
)
def test_failed_daily_run_commits_nothing_and_can_be_retried(
    spark, hostile_bank, undisturbed, tmp_path, monkeypatch, step
):
    tables = BankTables(spark, hostile_bank)
    daily_run = DailyRun(
        open_warehouse(tables, str(tmp_path), DEFAULT_MARK), TableFeedSource(tables)
    )
    contents_before = contents(spark, tmp_path)

    def raise_storage_error(*_):
        raise OSError("storage is unavailable")

    with monkeypatch.context() as patch, pytest.raises(OSError):
        patch.setattr(*step, raise_storage_error)
        daily_run.run(max_days=1)
    assert contents(spark, tmp_path) == contents_before
    assert daily_run.warehouse.mark("transactions") == DEFAULT_MARK

    DailyRun(Warehouse(spark, str(tmp_path)), daily_run.feeds).run(max_days=1)
    assert (
        contents(spark, tmp_path),
        read_quarantined_rows(spark, tmp_path),
    ) == undisturbed


def test_failed_day_stays_uncommitted_when_skipped(spark, hostile_bank, tmp_path):
    tables = BankTables(spark, hostile_bank)
    aborted_run = DailyRun(
        open_warehouse(tables, str(tmp_path), DEFAULT_MARK), TableFeedSource(tables)
    )
    aborted_run.load(day("02-29"), ["transactions", "passports"])
    warehouse = Warehouse(spark, str(tmp_path))
    DailyRun(warehouse, aborted_run.feeds).run_day(day("03-01"))
    assert collect_distinct_dates(warehouse.transactions())[-2:] == [
        DEFAULT_MARK,
        day("03-01"),
    ]
    assert day("02-29") not in collect_distinct_dates(warehouse.blacklist())


def test_run_day_rejects_already_loaded_day(spark, hostile_bank, tmp_path):
    tables = BankTables(spark, hostile_bank)
    daily_run = DailyRun(
        open_warehouse(tables, str(tmp_path), DEFAULT_MARK), TableFeedSource(tables)
    )
    with pytest.raises(ValueError):
        daily_run.run_day(DEFAULT_MARK)


def test_new_warehouse_has_empty_tables_with_declared_schemas(spark, tmp_path):
    Warehouse(spark, str(tmp_path)).create()
    warehouse = Warehouse(spark, str(tmp_path))
    assert {warehouse.mark(entity) for entity in ENTITY_KEYS} == {MIN_DATE}
    for name, expected_schema in STAGING_SCHEMAS.items():
        assert (
            spark.read.parquet(warehouse.staging(name).path).schema == expected_schema
        )
    assert spark.read.parquet(warehouse.mart.path).columns == schemas.FRAUD_MART.names
    files_before = set(tmp_path.rglob("*"))
    warehouse.create()
    assert set(tmp_path.rglob("*")) == files_before


@pytest.mark.parametrize(
    "job", [ingest.transactions_load, ingest.blacklist_load, operations.warehouse_init]
)
def test_load_is_idempotent(spark, hostile_bank, tmp_path, job):
    first_run_rows = collect_multiset(job(spark, hostile_bank, str(tmp_path)))
    assert collect_multiset(job(spark, hostile_bank, str(tmp_path))) == first_run_rows


def test_failed_write_preserves_stored_history(spark, hostile_bank, tmp_path):
    warehouse = open_warehouse(
        BankTables(spark, hostile_bank), str(tmp_path), MIN_DATE, [ACCOUNTS.name]
    )
    history_before = collect_multiset(warehouse.history(ACCOUNTS))
    failing_df = warehouse.history(ACCOUNTS).filter(raise_error("lost").isNull())
    with pytest.raises(Exception, match="lost"), warehouse.update():
        warehouse.replace(ACCOUNTS.name, failing_df)
    assert (
        collect_multiset(Warehouse(spark, str(tmp_path)).history(ACCOUNTS))
        == history_before
    )


def test_jobs_on_different_entities_preserve_each_others_watermarks(spark, tmp_path):
    cards_writer = Warehouse(spark, str(tmp_path))
    clients_writer = Warehouse(spark, str(tmp_path))
    for warehouse, entity, month_day in [
        (cards_writer, "cards", "03-01"),
        (clients_writer, "clients", "03-02"),
        (cards_writer, "cards", "03-03"),
        (cards_writer, "cards", "01-01"),
    ]:
        with warehouse.update():
            warehouse.advance(entity, day(month_day))
    reopened_warehouse = Warehouse(spark, str(tmp_path))
    assert (reopened_warehouse.mark("cards"), reopened_warehouse.mark("clients")) == (
        day("03-03"),
        day("03-02"),
    )


def test_replace_partitions_clears_partitions_without_new_rows(spark, tmp_path):
    table = Table(spark, str(tmp_path / "table"), schemas.BLACKLIST, ("update_dt",))
    day1 = day("03-01")
    day2 = day("03-02")
    day3 = day("03-03")
    table.append(
        create_small_df(
            spark, [("old", None, d) for d in (day1, day2, day3)], table.schema
        )
    )
    table.replace_partitions(
        [day2, day3], create_small_df(spark, [("new", None, day2)], table.schema)
    )
    assert sorted(collect_rows(table.read())) == [
        ("new", None, day2),
        ("old", None, day1),
    ]


def test_validation_counts_match_quarantined_rows(spark, hostile_bank, tmp_path):
    counts_df = audits.snapshot_validation(spark, hostile_bank, str(tmp_path))
    quarantined_df = spark.read.parquet(str(tmp_path / "quarantine/snapshots"))
    missing_key_count, conflict_count = counts_df.agg(
        F.sum("missing_key_rows"), F.sum("conflicting_keys")
    ).first()
    assert quarantined_df.filter("keyless").count() == missing_key_count > 0
    assert (
        len(
            collect_multiset(
                quarantined_df.filter("conflicting"), *quarantined_df.columns[:3]
            )
        )
        == conflict_count
        > 0
    )
    assert all(
        "x" * 45 in record
        for (record,) in collect_rows(quarantined_df.filter("overlong"), "record")
    )


@pytest.mark.parametrize("job", [reports.fraud_mart_replay, reports.fraud_report_day])
def test_failed_report_leaves_mart_unchanged(
    spark, hostile_bank, tmp_path, monkeypatch, job
):
    rows_before = collect_multiset(job(spark, hostile_bank, str(tmp_path)))
    original_mart_rows = report.mart_rows
    failing_predicate = raise_error("lost").isNull()
    monkeypatch.setattr(
        report,
        "mart_rows",
        lambda hits_df: original_mart_rows(hits_df).filter(failing_predicate),
    )
    with pytest.raises(Exception, match="lost"):
        job(spark, hostile_bank, str(tmp_path))
    assert (
        rows_before
        and collect_multiset(Warehouse(spark, str(tmp_path)).mart.read()) == rows_before
    )


def test_merge_does_not_rewrite_previously_closed_versions(
    spark, hostile_bank, tmp_path
):
    tables = BankTables(spark, hostile_bank)
    warehouse = open_warehouse(tables, str(tmp_path), MIN_DATE, [ACCOUNTS.name])
    loads.load_snapshots(warehouse, ACCOUNTS, tables.snapshots(ACCOUNTS))
    _, *merges = warehouse.lineage(ACCOUNTS.name)
    for watermark, parts in merges:
        written_df = spark.read.parquet(warehouse.path(parts[-1]))
        assert collect_distinct_dates(written_df, "end_dt") == [
            watermark - timedelta(days=1),
            schemas.OPEN_END_DATE,
        ]
    assert warehouse.obsolete_paths() == sorted(
        warehouse.path(f"{parts[-1]}/open=true") for _, parts in merges[:-1]
    )


def test_id_index_scales_with_fact_table_and_is_compacted(spark, tmp_path):
    warehouse = Warehouse(spark, str(tmp_path))
    bucket_counts = []
    row_counts_by_date = {
        "01012024": 30,
        "02012024": 35,
        "03012024": 38,
        "15022024": 39,
        "16022024": 900,
    }
    with settings(spark, {IDS_PER_BUCKET_SETTING: "20"}):
        for file_date, row_count in row_counts_by_date.items():
            raw_lines = [
                HEADER,
                *(f"{trans_id};;;;;;" for trans_id in range(row_count)),
            ]
            line_rows = make_file_lines(
                "a", f"transactions_{file_date}.txt", *raw_lines
            )
            loads.load_transactions(
                warehouse,
                create_small_df(spark, line_rows, schemas.LINES),
                indexed=True,
            )
            bucket_counts.append(IdIndex(warehouse).buckets)
    assert bucket_counts == [2, 2, 2, 4, 64]
    assert collect_multiset(warehouse.transactions(), "trans_id") == {
        (str(n),): 1 for n in range(900)
    }


@pytest.mark.parametrize(
    "job",
    [
        ingest.transactions_file_ingest,
        ingest.transactions_quarantine,
        ingest.terminals_workbook_ingest,
    ],
)
def test_reingesting_overwrites_staging(spark, hostile_bank, tmp_path, job):
    first_run_rows = collect_multiset(job(spark, hostile_bank, str(tmp_path)))
    assert collect_multiset(job(spark, hostile_bank, str(tmp_path))) == first_run_rows


def test_latest_feed_watermarks_are_persisted(spark, hostile_bank, tmp_path):
    progress_df = operations.load_marks_advance(spark, hostile_bank, str(tmp_path))
    latest_watermarks = dict(
        sorted(collect_rows(progress_df, "entity", "max_update_dt"))
    )
    assert (
        dict(collect_rows(spark.read.parquet(str(tmp_path / "feed_marks"))))
        == latest_watermarks
    )
    assert set(latest_watermarks) == set(ENTITY_KEYS)


def test_rewind_resets_watermark_to_target_date(spark, hostile_bank, tmp_path):
    histories.history_rewind(
        spark, hostile_bank, str(tmp_path), day("06-01"), mark=day("07-01")
    )
    assert Warehouse(spark, str(tmp_path)).mark(ACCOUNTS.name) == day("06-01")

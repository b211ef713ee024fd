"""Warehouse operations: initialisation, daily runs, recovery and load metadata."""

from __future__ import annotations

from dataclasses import dataclass
from datetime import date
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_distinct, lit

from fraudmart import schemas
from fraudmart.functions.times import transaction_day
from fraudmart.functions.values import total_amount
from fraudmart.operators.frames import filter_by_update_date, union_all
from fraudmart.operators.incremental import compute_load_mark_progress
from fraudmart.runtime import materialize, new_temp_path, create_small_df
from fraudmart.schemas import (
    DATE,
    DIMENSIONS,
    ENTITY_KEYS,
    LONG,
    MIN_DATE,
    TEXT,
    schema,
)
from fraudmart.sources.deliveries import TableFeedSource
from fraudmart.sources.landing import (
    format_file_name,
    filter_by_file_dates,
    filter_by_feed,
)
from fraudmart.sources.tables import DEFAULT_MARK, BankTables
from fraudmart.sources.transaction_files import get_valid_rows, validate_lines
from fraudmart.warehouse import late, staging
from fraudmart.warehouse.daily import DailyRun
from fraudmart.warehouse.opening import open_warehouse
from fraudmart.warehouse.store import Warehouse
from fraudmart.warehouse.table import Table, save


def _create_daily_run(
    spark: SparkSession, data_dir: str, out: str | None, mark: date
) -> DailyRun:
    tables = BankTables(spark, data_dir)
    warehouse = open_warehouse(tables, out or new_temp_path(spark, "warehouse"), mark)
    return DailyRun(warehouse, TableFeedSource(tables))


def warehouse_init(
    spark: SparkSession,
    data_dir: str,
    out: str | None = None,
    mark: date = DEFAULT_MARK,
) -> DataFrame:
    """Create a warehouse and seed it with the existing dimension histories and fact table.

    Creation is then repeated, as it would be on every deployment, and must be idempotent.
    Returns the stored row count and load watermark of each entity.
    """
    tables = BankTables(spark, data_dir)
    warehouse_dir = out or new_temp_path(spark, "warehouse")
    warehouse = Warehouse(spark, warehouse_dir)
    warehouse.create()
    histories = {dimension.name: tables.history(dimension) for dimension in DIMENSIONS}
    warehouse.take_over({**histories, "transactions": tables.transactions()}, mark)
    reopened = Warehouse(spark, warehouse_dir)
    reopened.create()
    return reopened.inventory().filter(col("entity") != "report").drop("key_count")


def daily_run(
    spark: SparkSession,
    data_dir: str,
    out: str | None = None,
    mark: date = DEFAULT_MARK,
) -> DataFrame:
    """Process the next pending business day and return the hits for that day.

    Selects the earliest day after the load watermark that has a transaction file, merges its
    snapshots, appends its transactions and passports, and advances all six watermarks. Returns an
    empty DataFrame if no day is pending.
    """
    runner = _create_daily_run(spark, data_dir, out, mark)
    processed_days = runner.run(max_days=1)
    return runner.warehouse.report().filter(col("report_dt").isin(processed_days))


def daily_backlog_run(
    spark: SparkSession,
    data_dir: str,
    out: str | None = None,
    mark: date = DEFAULT_MARK,
) -> DataFrame:
    """Backfill all pending days and return the full fraud mart.

    Each day's report uses only the data loaded up to that day, so the mart is the same as if every
    daily run had happened on schedule.
    """
    runner = _create_daily_run(spark, data_dir, out, mark)
    runner.run()
    return runner.warehouse.report()


def daily_run_restart(
    spark: SparkSession,
    data_dir: str,
    out: str | None = None,
    mark: date = DEFAULT_MARK,
) -> DataFrame:
    """Simulate a failure partway through the last pending day, then restart twice from storage.

    Returns each table's row count, key count and load watermark, which match an uninterrupted run.
    """
    runner = _create_daily_run(spark, data_dir, out, mark)
    pending_days = runner.pending_days()
    for day in pending_days[:-1]:
        runner.run_day(day)
    if pending_days:
        runner.load(
            pending_days[-1],
            [entity for entity in ENTITY_KEYS if entity != "passports"],
        )
    for _ in range(2):
        runner = DailyRun(Warehouse(spark, runner.warehouse.root), runner.feeds)
        runner.run()
    return runner.warehouse.inventory()


@dataclass(frozen=True)
class _OnTimeFeeds(BankTables):
    """Source tables with late-arriving data filtered out.

    For ``day``, excludes the blacklist sheet and all transaction files outside ``punctual_folder``.
    """

    day: date
    punctual_folder: str | None

    def transaction_lines(self) -> DataFrame:
        is_other_day = col("file_name") != format_file_name("transactions", self.day)
        is_on_time = col("folder") == self.punctual_folder
        return super().transaction_lines().filter(is_other_day | is_on_time)

    def blacklist(self) -> DataFrame:
        return super().blacklist().filter(col("update_dt") != lit(self.day))


def late_delivery_load(
    spark: SparkSession,
    data_dir: str,
    out: str | None = None,
    mark: date = DEFAULT_MARK,
    day: date = date(2024, 2, 29),
) -> DataFrame:
    """Process all pending days, then load late-arriving data for ``day`` and correct the mart.

    For ``day``, only the first folder's transaction file arrives on time. Returns the late
    transactions and passports and the updated reports from that day on, tagged by ``entity``.
    """
    tables = BankTables(spark, data_dir)
    warehouse_dir = out or new_temp_path(spark, "warehouse")
    day_lines_df = filter_by_file_dates(
        tables.transaction_lines(), "transactions", [day]
    )
    on_time_tables = _OnTimeFeeds(
        spark, data_dir, day, day_lines_df.agg(F.min("folder")).first()[0]
    )
    DailyRun(
        open_warehouse(on_time_tables, warehouse_dir, mark),
        TableFeedSource(on_time_tables),
    ).run()

    warehouse = Warehouse(spark, warehouse_dir)
    late.load_late_arrivals(warehouse, TableFeedSource(tables), days=[day])
    late_transactions_df = late.get_late_rows(warehouse, "transactions")
    late_passports_df = late.get_late_rows(warehouse, "passports").withColumnRenamed(
        "passport_num", "passport"
    )
    dfs_by_entity = {
        "transactions": late_transactions_df.drop(
            "oper_type", "oper_result", "terminal"
        ),
        "passports": late_passports_df.drop("update_dt"),
        "report": warehouse.report().filter(col("report_dt") >= lit(day)),
    }
    tagged_dfs = (
        df.select(lit(entity).alias("entity"), "*")
        for entity, df in dfs_by_entity.items()
    )
    return reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=True),
        tagged_dfs,
    )


def staging_refresh(
    spark: SparkSession,
    data_dir: str,
    out: str | None = None,
    mark: date = DEFAULT_MARK,
) -> DataFrame:
    """Stage each pending day in order and log the size of every staging table.

    Returns daily row and distinct key counts for the six feeds and four key tables. The counts
    show that no rows carry over from the previous day.
    """
    feeds = TableFeedSource(BankTables(spark, data_dir))
    warehouse = Warehouse(spark, out or new_temp_path(spark, "warehouse"))
    log_schema = schema(update_dt=DATE, table_name=TEXT, row_count=LONG, key_count=LONG)
    log_table = warehouse.table("staging_log", log_schema, "update_dt")
    for day in feeds.days():
        if day > mark:
            staging.stage_delivery(warehouse, feeds.delivery(day))
            staging.stage_keys(warehouse)
            log_table.partition(day).replace(staging.staged_counts(warehouse))
    return log_table.read()


def load_marks_advance(
    spark: SparkSession, data_dir: str, out: str | None = None
) -> DataFrame:
    """Compute each feed's load watermark per batch from its record dates and save the final values.

    Blacklist sheets use their latest entry date. A day of transaction files advances the watermark
    only if it contains at least one valid line.
    """
    tables = BankTables(spark, data_dir)
    lines_df = tables.transaction_lines()
    load_date = col("update_dt")
    files_df = filter_by_feed(lines_df.select("file_name").distinct(), "transactions")
    date_sources = [
        *[
            (dimension.name, tables.snapshots(dimension), load_date)
            for dimension in DIMENSIONS
        ],
        ("passports", tables.blacklist(), col("entry_dt")),
        ("transactions", get_valid_rows(validate_lines(lines_df)), load_date),
        ("transactions", files_df, lit(None)),
    ]
    dates_df = union_all(
        df.select(
            lit(entity).alias("entity"),
            load_date.alias("batch_dt"),
            record_date.alias("held"),
        )
        for entity, df, record_date in date_sources
    )
    batches_df = dates_df.groupBy("entity", "batch_dt").agg(
        F.max("held").alias("batch_max")
    )
    progress_df = materialize(compute_load_mark_progress(batches_df))
    initial_marks_df = create_small_df(
        spark, [(entity, MIN_DATE) for entity in ENTITY_KEYS], schemas.LOAD_MARKS
    )
    marks_df = initial_marks_df.unionByName(
        progress_df.select(*initial_marks_df.columns)
    )
    final_marks_df = marks_df.groupBy("entity").agg(
        F.max("max_update_dt").alias("max_update_dt")
    )
    save(final_marks_df, f"{out or new_temp_path(spark, 'marks')}/feed_marks")
    return progress_df


def fact_day_layout(
    spark: SparkSession, data_dir: str, out: str | None = None
) -> DataFrame:
    """Write the partitioned fact table, overwrite its latest load and return per-partition totals.

    Partitioning first by load date allows a single load to be overwritten. Subpartitioning by
    transaction date enables partition pruning on reads.
    """
    transactions_df = BankTables(spark, data_dir).labelled_transactions()
    transactions_df = transactions_df.withColumn("trans_day", transaction_day())
    partition_cols = ("update_dt", "trans_day")
    fact_schema = schema(schemas.LABELLED_TRANSACTIONS, trans_day=DATE)
    fact_table = Table(
        spark,
        f"{out or new_temp_path(spark, 'layout')}/transactions",
        fact_schema,
        partition_cols,
    )
    fact_table.write_once(transactions_df)
    (last_load_date,) = transactions_df.agg(F.max("update_dt")).first()
    if last_load_date:
        fact_table.partition(last_load_date).replace(
            filter_by_update_date(transactions_df, last_load_date)
        )
    return (
        fact_table.read()
        .groupBy(*partition_cols)
        .agg(
            count("*").alias("row_count"),
            total_amount().alias("amt_sum"),
            count_distinct("card_num").alias("card_count"),
        )
    )

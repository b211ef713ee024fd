"""Streaming jobs, backfilled from stored tables in batches with a restart between batches."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from fraudmart.runtime import new_temp_path
from fraudmart.schemas import ACCOUNTS, MIN_DATE
from fraudmart.sources.landing import parse_file_date
from fraudmart.sources.tables import DEFAULT_MARK, BankTables
from fraudmart.streaming.alerts import DocumentScreening, FraudReport, SequenceAlerts
from fraudmart.streaming.loading import FileIngest, HistoryMerge, TransactionLoad
from fraudmart.streaming.sources import replay
from fraudmart.streaming.terminals import RejectBursts
from fraudmart.warehouse.opening import open_warehouse


def stream_file_ingest(
    spark: SparkSession, data_dir: str, out: str | None = None, deliveries: int = 2
) -> DataFrame:
    """Run file ingestion as a stream and return all typed rows.

    The checkpoint tracks processed files, so the result is unaffected by arrival order or
    restarts.
    """
    lines_df = BankTables(spark, data_dir).transaction_lines()
    job = FileIngest(spark, out or new_temp_path(spark, "stream"))
    return replay(job, lines_df, parse_file_date("transactions"), deliveries)


def stream_transactions_load(
    spark: SparkSession,
    data_dir: str,
    out: str | None = None,
    deliveries: int = 2,
    mark: date = DEFAULT_MARK,
) -> DataFrame:
    """Run the transaction load as a stream and return the appended rows.

    IDs are deduplicated against the entire fact table with no expiry, so the result matches the
    batch load.
    """
    tables = BankTables(spark, data_dir)
    warehouse = open_warehouse(
        tables, out or new_temp_path(spark, "warehouse"), mark, ["transactions"]
    )
    job = TransactionLoad(warehouse, mark)
    return replay(
        job, tables.transaction_lines(), parse_file_date("transactions"), deliveries
    )


def stream_history_merge(
    spark: SparkSession, data_dir: str, out: str | None = None, deliveries: int = 2
) -> DataFrame:
    """Run the SCD Type 2 account merge as a stream and return the resulting history.

    A micro-batch may contain zero or more snapshots, which are merged and persisted in date order.
    """
    tables = BankTables(spark, data_dir)
    warehouse = open_warehouse(
        tables, out or new_temp_path(spark, "warehouse"), MIN_DATE, [ACCOUNTS.name]
    )
    job = HistoryMerge(warehouse, ACCOUNTS)
    return replay(job, tables.snapshots(ACCOUNTS), col("update_dt"), deliveries)


def stream_fraud_report(
    spark: SparkSession, data_dir: str, out: str | None = None, deliveries: int = 2
) -> DataFrame:
    """Run the daily report as a stream over load dates and return the mart.

    Only each card's latest transactions are kept as state between micro-batches. The result still
    matches the batch replay of the mart.
    """
    tables = BankTables(spark, data_dir)
    job = FraudReport(spark, out or new_temp_path(spark, "stream"), tables)
    return replay(job, tables.transactions(), col("update_dt"), deliveries)


def stream_sequence_alerts(
    spark: SparkSession, data_dir: str, out: str | None = None, deliveries: int = 2
) -> DataFrame:
    """Run the city change and amount-guessing rules as a stream with two days of allowed lateness.

    Returns one alert per transaction and matching rule. Rows that exceed the allowed lateness are
    stored separately and do not affect the alerts.
    """
    tables = BankTables(spark, data_dir)
    job = SequenceAlerts(spark, out or new_temp_path(spark, "stream"), tables)
    return replay(job, tables.transactions(), col("update_dt"), deliveries)


def stream_document_screening(
    spark: SparkSession, data_dir: str, out: str | None = None, deliveries: int = 2
) -> DataFrame:
    """Run the passport and contract rules as a stream, evaluating each row independently.

    Each transaction is checked against the blacklist as of its load date, so late-arriving rows
    also raise alerts.
    """
    tables = BankTables(spark, data_dir)
    job = DocumentScreening(spark, out or new_temp_path(spark, "stream"), tables)
    return replay(job, tables.transactions(), col("update_dt"), deliveries)


def stream_terminal_rejects(
    spark: SparkSession, data_dir: str, out: str | None = None, deliveries: int = 2
) -> DataFrame:
    """Stream hourly reject counts per terminal and return windows with at least three rejects.

    A burst of rejects may indicate testing of stolen cards or a faulty terminal.
    """
    transactions_df = BankTables(spark, data_dir).transactions()
    job = RejectBursts(spark, out or new_temp_path(spark, "stream"))
    return replay(job, transactions_df, col("update_dt"), deliveries)

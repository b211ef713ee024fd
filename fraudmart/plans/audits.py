"""Data quality checks for incoming feeds and warehouse tables."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from fraudmart.audit import facts, feeds, histories
from fraudmart.fraud.enrichment import Enricher
from fraudmart.runtime import new_temp_path
from fraudmart.schemas import CLIENTS, DIMENSIONS
from fraudmart.sources.landing import list_delivery_days, filter_by_file_dates
from fraudmart.sources.tables import DEFAULT_MARK, BankTables
from fraudmart.warehouse.table import save


def _get_pending_lines(tables: BankTables, mark: date) -> DataFrame:
    lines = tables.transaction_lines()
    pending_days = [
        day for day in list_delivery_days(lines, "transactions") if day > mark
    ]
    return filter_by_file_dates(lines, "transactions", pending_days)


def snapshot_validation(
    spark: SparkSession, data_dir: str, out: str | None = None
) -> DataFrame:
    """Check every snapshot for invalid keys and overlong values, and quarantine failing rows."""
    tables = BankTables(spark, data_dir)
    snapshots = {dimension: tables.snapshots(dimension) for dimension in DIMENSIONS}
    output_dir = out or new_temp_path(spark, "validation")
    invalid_df = save(
        feeds.find_invalid_snapshot_rows(snapshots),
        f"{output_dir}/quarantine/snapshots",
    )
    return feeds.count_snapshot_violations(snapshots, invalid_df)


def snapshot_key_turnover(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure key churn to detect a truncated snapshot before a merge deletes its missing keys.

    The earliest snapshot is compared with the history's live keys, and each later snapshot with the
    previous one.
    """
    tables = BankTables(spark, data_dir)
    return feeds.compute_key_churn(
        {dimension: tables.snapshots(dimension) for dimension in DIMENSIONS}, tables
    )


def load_reconciliation(
    spark: SparkSession, data_dir: str, mark: date = DEFAULT_MARK
) -> DataFrame:
    """Break down each pending file's line count into invalid, already loaded and appended lines.

    The three counts always sum to the total. Together with the appended amount, they can be
    reconciled against the source system's control totals.
    """
    tables = BankTables(spark, data_dir)
    return feeds.reconcile_files(
        _get_pending_lines(tables, mark), tables.transactions()
    )


def resent_transaction_conflicts(
    spark: SparkSession, data_dir: str, mark: date = DEFAULT_MARK
) -> DataFrame:
    """List pending lines that reuse a loaded id with different content.

    The load skips every id that is already loaded, so upstream corrections would otherwise be
    dropped silently.
    """
    tables = BankTables(spark, data_dir)
    return feeds.find_conflicting_resent_rows(
        _get_pending_lines(tables, mark), tables.transactions()
    )


def blacklist_feed_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the differences between consecutive blacklist sheets of the same month.

    Within a month the sheet should be append-only; removed or re-dated passports indicate edits at
    the source.
    """
    return feeds.diff_blacklist_sheets(BankTables(spark, data_dir).blacklist())


def history_integrity_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report integrity violations for each key whose versions do not form one contiguous chain.

    The violation types are ``open_count``, ``no_start``, ``inverted``, ``overlap`` and ``gap``. The
    result is empty for a consistent warehouse.
    """
    tables = BankTables(spark, data_dir)
    return histories.find_integrity_violations(
        {dimension: tables.history(dimension) for dimension in DIMENSIONS}
    )


def client_change_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """List every change to a client's data as field, old value and new value.

    A new phone or passport shortly before a fraud rule hit is a classic sign of account takeover.
    """
    return histories.build_change_log(
        BankTables(spark, data_dir).history(CLIENTS), CLIENTS
    )


def repeated_transaction_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """List duplicate transaction ids in the fact table.

    A load only deduplicates against earlier days, so same-day duplicates are loaded. A
    ``variant_count`` above 1 means that the duplicates differ in content.
    """
    return facts.find_duplicate_ids(BankTables(spark, data_dir).transactions())


def orphan_references(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the rows whose foreign key is missing from the referenced history.

    No owner or city can be resolved for them, so the fraud rules cannot evaluate them fully. Null
    foreign keys are reported as one row per relationship.
    """
    tables = BankTables(spark, data_dir)
    return facts.find_orphan_keys(tables.transactions(), tables)


def late_arrival_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Break each transaction day down by whether its rows were loaded early, on time or late.

    Late rows miss their daily report. ``delay_99`` is the 99th percentile load delay in days, which
    indicates when to rerun the report.
    """
    return facts.profile_load_latency(BankTables(spark, data_dir).transactions())


def deleted_entity_usage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate the transactions that referenced an entity while it was flagged as deleted.

    Returns one row per terminal, card, account or client. Each indicates a deletion that was either
    incorrect or never enforced.
    """
    tables = BankTables(spark, data_dir)
    return facts.find_activity_after_deletion(Enricher(tables.transactions(), tables))

"""Jobs that maintain, build and repair the four SCD Type 2 history tables."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from fraudmart.operators import history
from fraudmart.operators.frames import filter_by_update_date, union_all
from fraudmart.runtime import (
    run_concurrently,
    collect_distinct_dates,
    materialize,
    new_temp_path,
)
from fraudmart.schemas import (
    ACCOUNTS,
    CARDS,
    CLIENTS,
    DIMENSIONS,
    MIN_DATE,
    TERMINALS,
    Dimension,
)
from fraudmart.sources.tables import DEFAULT_MARK, BankTables
from fraudmart.sources.workbooks import read_terminal_workbooks
from fraudmart.warehouse import loads
from fraudmart.warehouse.opening import open_warehouse
from fraudmart.warehouse.store import Warehouse
from fraudmart.warehouse.table import save


def _open_dimension_warehouse(
    tables: BankTables, out: str | None, dimension: Dimension, mark: date = MIN_DATE
) -> Warehouse:
    return open_warehouse(
        tables, out or new_temp_path(tables.spark, "warehouse"), mark, [dimension.name]
    )


def _merge_dimension_history(
    tables: BankTables, out: str | None, dimension: Dimension
) -> DataFrame:
    warehouse = _open_dimension_warehouse(tables, out, dimension)
    loads.load_snapshots(warehouse, dimension, tables.snapshots(dimension))
    return warehouse.history(dimension)


def clients_history_merge(
    spark: SparkSession, data_dir: str, out: str | None = None
) -> DataFrame:
    """Merge the daily client snapshots into their history, ignoring birth-date-only changes."""
    return _merge_dimension_history(BankTables(spark, data_dir), out, CLIENTS)


def accounts_history_merge(
    spark: SparkSession, data_dir: str, out: str | None = None
) -> DataFrame:
    """Merge the daily account snapshots into their history, tracking owner and contract end."""
    return _merge_dimension_history(BankTables(spark, data_dir), out, ACCOUNTS)


def cards_history_merge(
    spark: SparkSession, data_dir: str, out: str | None = None
) -> DataFrame:
    """Merge the daily card snapshots into their history, tracking moves between accounts."""
    return _merge_dimension_history(BankTables(spark, data_dir), out, CARDS)


def terminals_history_merge(
    spark: SparkSession, data_dir: str, out: str | None = None
) -> DataFrame:
    """Merge the daily terminal snapshots into their history, tracking type, city and address."""
    return _merge_dimension_history(BankTables(spark, data_dir), out, TERMINALS)


def late_snapshot_backfill(
    spark: SparkSession,
    data_dir: str,
    out: str | None = None,
    day: date = date(2024, 3, 1),
) -> DataFrame:
    """Backfill a late-arriving terminal snapshot after later snapshots have been merged.

    The snapshot for ``day`` is treated as late. The resulting history is the same as if it had
    arrived on time. Returns the removed and added versions for downstream consumers.
    """
    tables = BankTables(spark, data_dir)
    warehouse = _open_dimension_warehouse(tables, out, TERMINALS)
    snapshots = tables.snapshots(TERMINALS)
    loads.load_snapshots(
        warehouse, TERMINALS, snapshots.filter(col("update_dt") != lit(day))
    )
    history_before = warehouse.history(TERMINALS)
    if not filter_by_update_date(snapshots, day).isEmpty():
        loads.backfill_snapshots(warehouse, TERMINALS, snapshots, day)
    return history.diff_rows(history_before, warehouse.history(TERMINALS))


def terminal_history_from_workbooks(
    spark: SparkSession, data_dir: str, out: str | None = None
) -> DataFrame:
    """Build each branch's terminal history from scratch using all of its workbooks."""
    output_dir = out or new_temp_path(spark, "branches")
    key = TERMINALS.key
    sheets = read_terminal_workbooks(BankTables(spark, data_dir).workbooks())
    daily_states = materialize(
        history.build_daily_states(sheets.rows, TERMINALS, "folder")
    )
    conflicts = daily_states.filter("conflicting").select("folder", "update_dt", key)
    versions = history.build_history_from_states(daily_states, TERMINALS, "folder")
    rejected_df = history.build_snapshot_rejects(sheets.rows, conflicts, key)
    saved_history, _, _ = run_concurrently(
        spark,
        [
            lambda: save(versions, f"{output_dir}/branch_terminal_history"),
            lambda: save(rejected_df, f"{output_dir}/quarantine/branch_terminals"),
            lambda: save(sheets.rejected, f"{output_dir}/quarantine/branch_workbooks"),
        ],
    )
    return saved_history


def deletes_by_processing_date(
    spark: SparkSession,
    data_dir: str,
    out: str | None = None,
    today: date = date(2024, 3, 5),
) -> DataFrame:
    """Soft-delete cards missing from the latest snapshot, effective on the processing date.

    Returns the closed versions and their deletion markers.
    """
    tables = BankTables(spark, data_dir)
    snapshots = tables.snapshots(CARDS)
    latest_snapshot = filter_by_update_date(
        snapshots, max(collect_distinct_dates(snapshots), default=MIN_DATE)
    )
    return loads.load_deletions(
        _open_dimension_warehouse(tables, out, CARDS), CARDS, latest_snapshot, today
    )


def snapshot_change_set(spark: SparkSession, data_dir: str) -> DataFrame:
    """Dry-run the earliest snapshot of each dimension against its history.

    Returns the keys that the merge would affect, classified as new, changed, returned or deleted.
    Nothing is written, so a suspect delivery can be inspected before loading.
    """
    tables = BankTables(spark, data_dir)

    def preview_changes(dimension: Dimension) -> DataFrame:
        snapshots = tables.snapshots(dimension)
        snapshot_dates = collect_distinct_dates(snapshots)
        earliest_snapshot = filter_by_update_date(
            snapshots, min(snapshot_dates, default=MIN_DATE)
        )
        changes = history.change_set(
            tables.history(dimension), earliest_snapshot, dimension
        )
        # A feed with no snapshots must not be interpreted as deleting every key.
        return changes.filter(
            (col("change_kind") != "conflicting") & lit(bool(snapshot_dates))
        ).select(
            lit(dimension.name).alias("entity"),
            col(dimension.key).alias("entity_key"),
            "change_kind",
        )

    return union_all(map(preview_changes, DIMENSIONS))


def history_repair(
    spark: SparkSession, data_dir: str, out: str | None = None
) -> DataFrame:
    """Rewrite the client history as contiguous versions per client, quarantining null-key rows."""
    warehouse = _open_dimension_warehouse(BankTables(spark, data_dir), out, CLIENTS)
    loads.repair_history(warehouse, CLIENTS)
    return warehouse.history(CLIENTS)


def history_rewind(
    spark: SparkSession,
    data_dir: str,
    out: str | None = None,
    day: date = date(2024, 1, 31),
    mark: date = DEFAULT_MARK,
) -> DataFrame:
    """Roll back the account history and its watermark to the end of ``day``.

    Later versions are removed and the ones they closed are reopened, so corrected snapshots can be
    merged again. The previous history, loaded up to ``mark``, stays on disk.
    """
    warehouse = _open_dimension_warehouse(
        BankTables(spark, data_dir), out, ACCOUNTS, mark
    )
    loads.rewind_history(warehouse, ACCOUNTS, day)
    return warehouse.history(ACCOUNTS)

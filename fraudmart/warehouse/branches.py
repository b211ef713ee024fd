"""Load terminal data from multiple branch folders, each with its own workbook.

A folder is authoritative only for its own terminals. If its workbook is missing, empty or
unreadable, those terminals are left unchanged and the other folders load as usual.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, isnotnull, isnull, lit, to_json, when

from fraudmart import schemas
from fraudmart.operators.frames import filter_by_update_date, having, union_all
from fraudmart.operators.history import (
    apply_changes,
    change_set,
    build_snapshot_rejects,
)
from fraudmart.operators.incremental import filter_new_rows
from fraudmart.operators.skew import broadcast_if_small
from fraudmart.runtime import (
    run_concurrently,
    collect_distinct_dates,
    materialize,
    work_scope,
)
from fraudmart.schemas import TERMINALS, TEXT, Dimension, schema
from fraudmart.sources.deliveries import DailyDelivery
from fraudmart.sources.landing import filter_by_file_dates, filter_by_feed
from fraudmart.sources.workbooks import (
    read_blacklist_workbooks,
    read_terminal_workbooks,
)
from fraudmart.warehouse.ledger import FileLedger
from fraudmart.warehouse.store import Warehouse

# Terminal IDs are only unique within a branch, so use a composite key of folder and ID.
BRANCH_TERMINALS = Dimension(
    "branch_terminals",
    schema(schema(branch_terminal=TEXT, folder=TEXT), TERMINALS.columns),
    has_create_dt=False,
)
QUARANTINED_ROWS_TABLE = "quarantined_branch_terminals"
QUARANTINED_WORKBOOKS_TABLE = "quarantined_branch_workbooks"

_FEEDS = ("terminals", "passport_blacklist")
_TERMINAL_FOLDERS_TABLE = "terminal_folders"
_TERMINAL_FOLDERS_SCHEMA = schema(terminal_id=TEXT, folder=TEXT)


def find_delete_exempt_terminals(
    warehouse: Warehouse, delivery: DailyDelivery
) -> DataFrame:
    """Return terminals a daily run must not delete because a folder that may own them sent no data.

    Also updates the stored terminal-to-folder mapping. An unmapped terminal may belong to any folder.
    """
    delivered_df = delivery.snapshots[TERMINALS].select(*_TERMINAL_FOLDERS_SCHEMA.names)
    mapping_df = warehouse.generation(_TERMINAL_FOLDERS_TABLE, _TERMINAL_FOLDERS_SCHEMA)
    undelivered_df = mapping_df.join(
        _distinct_folders(delivered_df), "folder", "left_anti"
    ).select(*_TERMINAL_FOLDERS_SCHEMA.names)
    warehouse.replace(
        _TERMINAL_FOLDERS_TABLE,
        having(delivered_df, TERMINALS.key).distinct().unionByName(undelivered_df),
    )
    if delivery.silent_folders.isEmpty():
        return undelivered_df
    unmapped_df = warehouse.open_versions(TERMINALS).join(
        mapping_df, TERMINALS.key, "left_anti"
    )
    return undelivered_df.select(TERMINALS.key).union(unmapped_df.select(TERMINALS.key))


def terminal_history(warehouse: Warehouse) -> DataFrame:
    """Return all terminal versions with their branch ``folder``, which is null for head office."""
    branch_history_df = warehouse.history(BRANCH_TERMINALS).drop(BRANCH_TERMINALS.key)
    return branch_history_df.unionByName(
        warehouse.history(TERMINALS), allowMissingColumns=True
    )


def load_workbooks(warehouse: Warehouse, files_df: DataFrame) -> None:
    """Load the branch workbooks in ``files_df`` that are not loaded yet, one day at a time.

    Each day's terminals, passports, quarantined rows and ledger entries are committed atomically. A
    terminal workbook older than the latest one from its branch is quarantined as superseded.
    """
    ledger = FileLedger(warehouse, "loaded_branch_files")
    file_metadata_df = files_df.select(*schemas.FILE.names)
    arrivals_df = union_all(
        filter_by_feed(file_metadata_df, feed).withColumn("feed", lit(feed))
        for feed in _FEEDS
    )
    latest_dates_df = (
        ledger.entries()
        .groupBy("feed", "folder")
        .agg(F.max("update_dt").alias("latest"))
    )
    is_superseded = (col("feed") == "terminals") & (col("update_dt") < col("latest"))
    pending_df = ledger.unloaded(arrivals_df).join(
        latest_dates_df, ["feed", "folder"], "left"
    )
    pending_df = materialize(
        pending_df.withColumn("reason", when(is_superseded, "superseded"))
    )
    for day in collect_distinct_dates(pending_df):
        with work_scope(warehouse.spark), warehouse.update():
            _load_day(warehouse, files_df, filter_by_update_date(pending_df, day), day)
            ledger.record(filter_by_update_date(pending_df, day))


def _load_day(
    warehouse: Warehouse, files_df: DataFrame, pending_df: DataFrame, day: date
) -> None:
    loadable_df = broadcast_if_small(
        pending_df.filter(isnull("reason")).select(*schemas.FILE.names)
    )

    def select_workbooks(feed: str) -> DataFrame:
        return filter_by_file_dates(files_df, feed, [day]).join(
            loadable_df, schemas.FILE.names, "left_semi"
        )

    def load_terminals() -> DataFrame:
        sheets = read_terminal_workbooks(select_workbooks("terminals"))
        _merge_terminals(warehouse, sheets.rows, day)
        return sheets.rejected

    def load_passports() -> DataFrame:
        sheets = read_blacklist_workbooks(select_workbooks("passport_blacklist"))
        staging_table = warehouse.table("staging/branch_passports", schemas.BLACKLIST)
        staging_table.replace(sheets.rows)
        new_passports_df = filter_new_rows(
            staging_table.read(), warehouse.blacklist(), "passport_num"
        )
        warehouse.extend("passports", new_passports_df)
        return sheets.rejected

    rejected_dfs = run_concurrently(warehouse.spark, [load_terminals, load_passports])
    superseded_df = having(pending_df, "reason").select(
        *schemas.REJECTED_WORKBOOKS.names
    )
    warehouse.extend(
        QUARANTINED_WORKBOOKS_TABLE,
        union_all([superseded_df, *rejected_dfs]).hint("rebalance"),
    )


def _merge_terminals(warehouse: Warehouse, rows: DataFrame, day: date) -> None:
    dimension = BRANCH_TERMINALS
    key = BRANCH_TERMINALS.key
    composite_key = when(
        isnotnull(TERMINALS.key), to_json(array("folder", TERMINALS.key))
    )
    staging_table = warehouse.table(
        f"staging/{dimension.name}", dimension.snapshot_schema
    )
    staging_table.replace(rows.withColumn(key, composite_key))
    snapshot_df = staging_table.read()
    current_df = warehouse.open_versions(dimension)

    in_scope_df = current_df.join(_distinct_folders(snapshot_df), "folder", "left_semi")
    changes_df = materialize(change_set(in_scope_df, snapshot_df, dimension))
    conflicts_df = changes_df.filter(col("change_kind") == "conflicting").select(key)
    warehouse.replace_open_versions(
        dimension, apply_changes(current_df, changes_df, dimension, day)
    )
    warehouse.extend(
        QUARANTINED_ROWS_TABLE, build_snapshot_rejects(snapshot_df, conflicts_df, key)
    )


def _distinct_folders(rows: DataFrame) -> DataFrame:
    return broadcast_if_small(rows.select("folder").distinct())

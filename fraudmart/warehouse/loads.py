"""Incremental loads per entity. Days up to its high-water mark are skipped, so loads are idempotent.

``merge_snapshot`` and the ``append_`` functions must be called inside ``Warehouse.update``. The
other load functions open and commit their own updates.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from datetime import date
from itertools import pairwise

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, isnull, lit

from fraudmart.functions.times import transaction_day
from fraudmart.operators.frames import filter_by_update_date
from fraudmart.operators.history import (
    apply_changes,
    change_set,
    repair_version_chains,
    rewind_to_day,
    build_snapshot_rejects,
    find_change_candidate_keys,
)
from fraudmart.operators.incremental import filter_new_rows
from fraudmart.operators.skew import prepare_semi_join_keys, should_prefilter
from fraudmart.operators.versions import is_live
from fraudmart.runtime import run_concurrently, collect_distinct_dates, materialize
from fraudmart.schemas import MIN_DATE, Dimension
from fraudmart.sources.landing import list_delivery_days
from fraudmart.warehouse.id_index import IdIndex
from fraudmart.warehouse.staging import stage_transactions
from fraudmart.warehouse.store import EntityState, Warehouse


def get_pending_days(
    warehouse: Warehouse, entity: str, days: Iterable[date]
) -> list[date]:
    """Return the ``days`` after the entity's high-water mark, in ascending order."""
    return sorted(day for day in days if day > warehouse.mark(entity))


def merge_snapshot(
    warehouse: Warehouse,
    dimension: Dimension,
    snapshot_df: DataFrame,
    day: date,
    delete_day: date | None = None,
    exempt_keys_df: DataFrame | None = None,
) -> None:
    """Merge a full snapshot into the history table, and quarantine null-key and conflicting rows.

    Keys in ``exempt_keys_df`` are not deleted even if they are missing from the snapshot.
    """
    changes_df = _compute_change_set(warehouse, dimension, snapshot_df)
    if exempt_keys_df is not None:
        exempt_keys_df = exempt_keys_df.select(col(dimension.key).alias("spared"))
        is_exempt_delete = (col(dimension.key) == col("spared")) & (
            col("change_kind") == "deleted"
        )
        changes_df = changes_df.join(exempt_keys_df, is_exempt_delete, "left_anti")
    changes_df = materialize(changes_df)
    merged_df = apply_changes(
        warehouse.open_versions(dimension), changes_df, dimension, day, delete_day
    )
    conflicts_df = changes_df.filter(col("change_kind") == "conflicting").select(
        dimension.key
    )
    quarantine = warehouse.quarantine(dimension.name).partition(day)
    run_concurrently(
        warehouse.spark,
        [
            lambda: warehouse.replace_open_versions(dimension, merged_df),
            lambda: quarantine.replace(
                build_snapshot_rejects(snapshot_df, conflicts_df, dimension.key)
            ),
        ],
    )
    warehouse.advance(dimension.name, day)


def _compute_change_set(
    warehouse: Warehouse, dimension: Dimension, snapshot_df: DataFrame
) -> DataFrame:
    """Compute the ``change_set``, prefiltering large snapshots to keys that may have changed."""
    input_dfs = [warehouse.history(dimension), snapshot_df]
    if should_prefilter(snapshot_df):
        candidate_keys_df = materialize(
            find_change_candidate_keys(
                warehouse.open_versions(dimension), snapshot_df, dimension
            )
        )
        join_keys_df = prepare_semi_join_keys(
            candidate_keys_df, candidate_keys_df.count()
        )
        input_dfs = [
            df.join(join_keys_df, dimension.key, "left_semi") for df in input_dfs
        ]
    return change_set(*input_dfs, dimension)


def append_transactions(
    warehouse: Warehouse,
    staged_df: DataFrame,
    days: Sequence[date],
    indexed: bool = True,
) -> None:
    """Append staged rows for the given pending days, skipping IDs loaded on an earlier day."""
    existing_df = (
        IdIndex(warehouse).known_ids(staged_df, days[0])
        if indexed
        else warehouse.transactions()
    )
    new_rows_df = filter_new_rows(staged_df, existing_df, "trans_id").withColumn(
        "trans_day", transaction_day()
    )
    warehouse.loaded_transactions.replace_after(
        warehouse.mark("transactions"), days, new_rows_df
    )
    warehouse.advance("transactions", max(days))


def append_passports(
    warehouse: Warehouse, sheets_df: DataFrame, days: Sequence[date]
) -> None:
    """Append rows from pending blacklist sheets, skipping passports listed in an earlier sheet."""
    new_rows_df = filter_new_rows(sheets_df, warehouse.blacklist(), "passport_num")
    warehouse.loaded_passports.replace_after(
        warehouse.mark("passports"), days, new_rows_df
    )
    warehouse.advance("passports", max(days))


def load_snapshots(
    warehouse: Warehouse, dimension: Dimension, snapshots_df: DataFrame
) -> None:
    """Merge all pending snapshots, committing the history and its high-water mark after each day."""
    for day in get_pending_days(
        warehouse, dimension.name, collect_distinct_dates(snapshots_df)
    ):
        with warehouse.update():
            merge_snapshot(
                warehouse, dimension, filter_by_update_date(snapshots_df, day), day
            )


def backfill_snapshots(
    warehouse: Warehouse, dimension: Dimension, snapshots_df: DataFrame, day: date
) -> None:
    """Reprocess snapshots from ``day`` onward after a late, partial or corrected delivery.

    The history is rolled back to its stored state before that day, so ``snapshots_df`` must contain
    every snapshot merged since. Repairs made in between are lost. Readers see the old history until
    the backfill commits, and the high-water mark never moves backward.
    """
    lineage = warehouse.lineage(dimension.name)
    original_mark = warehouse.mark(dimension.name)
    initial_state = EntityState(MIN_DATE, ())
    base_state = max(
        (state for state in lineage if state.mark < day), default=initial_state
    )
    days = [
        snapshot_day
        for snapshot_day in collect_distinct_dates(snapshots_df)
        if snapshot_day > base_state.mark
    ]
    merged_days = (
        curr.mark
        for prev, curr in pairwise([initial_state, *lineage])
        if curr.parts != prev.parts
    )
    if missing_days := [
        str(merged_day)
        for merged_day in merged_days
        if merged_day > base_state.mark and merged_day not in days
    ]:
        raise ValueError(
            f"the {dimension.name} snapshots of {', '.join(missing_days)} are needed too"
        )
    with warehouse.update() as log_state:
        warehouse.set_parts(dimension.name, base_state.parts)
        warehouse.set_mark(dimension.name, base_state.mark)
        for snapshot_day in days:
            merge_snapshot(
                warehouse,
                dimension,
                filter_by_update_date(snapshots_df, snapshot_day),
                snapshot_day,
            )
            log_state()
        warehouse.advance(dimension.name, original_mark)


def load_transactions(
    warehouse: Warehouse, lines_df: DataFrame, indexed: bool = False
) -> None:
    """Load all pending transaction files in one pass, however many days they span.

    Uses the ID index if it exists. Set ``indexed`` to create one for subsequent loads.
    """
    if days := get_pending_days(
        warehouse, "transactions", list_delivery_days(lines_df, "transactions")
    ):
        with warehouse.update():
            staged_df = stage_transactions(warehouse, lines_df, days)
            append_transactions(
                warehouse, staged_df, days, indexed or IdIndex(warehouse).exists()
            )


def load_blacklist(warehouse: Warehouse, sheets_df: DataFrame) -> None:
    """Load all pending blacklist sheets."""
    if days := get_pending_days(
        warehouse, "passports", collect_distinct_dates(sheets_df)
    ):
        with warehouse.update():
            append_passports(
                warehouse, sheets_df.filter(col("update_dt") >= lit(days[0])), days
            )


def load_deletions(
    warehouse: Warehouse, dimension: Dimension, snapshot_df: DataFrame, delete_day: date
) -> DataFrame:
    """Soft-delete keys missing from the snapshot as of ``delete_day``, ignoring other changes.

    Returns the rows that replaced those keys' live versions. An empty snapshot deletes nothing.
    """
    current_df = warehouse.open_versions(dimension)
    is_deleted = (col("change_kind") == "deleted") & lit(not snapshot_df.isEmpty())
    deletions_df = materialize(
        change_set(current_df, snapshot_df, dimension).filter(is_deleted)
    )
    with warehouse.update():
        updated_df = apply_changes(current_df, deletions_df, dimension, delete_day)
        warehouse.replace_open_versions(dimension, updated_df)
    replaced_df = materialize(
        current_df.filter(is_live()).join(deletions_df, dimension.key, "left_semi")
    )
    return apply_changes(replaced_df, deletions_df, dimension, delete_day)


def repair_history(warehouse: Warehouse, dimension: Dimension) -> None:
    """Rewrite a history table with repaired version chains, and quarantine its null-key rows."""
    history_df = warehouse.history(dimension)
    quarantine = warehouse.table(
        f"quarantine/{dimension.name}_history", dimension.history_schema
    )
    with warehouse.update():
        warehouse.replace(dimension.name, repair_version_chains(history_df, dimension))
        quarantine.append(history_df.filter(isnull(dimension.key)))


def rewind_history(warehouse: Warehouse, dimension: Dimension, day: date) -> None:
    """Roll back a history table and its high-water mark to the end of ``day``, so later days reload."""
    with warehouse.update():
        warehouse.replace(
            dimension.name, rewind_to_day(warehouse.history(dimension), day)
        )
        warehouse.set_mark(dimension.name, min(day, warehouse.mark(dimension.name)))

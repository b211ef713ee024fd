"""SCD Type 2 history maintenance: merge full snapshots, backfill, repair and roll back."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_repeat,
    bit_xor,
    coalesce,
    col,
    concat_ws,
    count,
    count_if,
    date_sub,
    explode,
    inline,
    isnull,
    last,
    lead,
    lit,
    struct,
    to_json,
    when,
    xxhash64,
)

from fraudmart.functions.values import all_of, any_of, first_match, has_value, is_true
from fraudmart.operators.frames import having
from fraudmart.operators.skew import salted_join
from fraudmart.operators.versions import (
    build_version_chain,
    is_live,
    is_open,
    version_sort_key,
)
from fraudmart.schemas import DELETED, MIN_DATE, OPEN_END_DATE, NOT_DELETED, Dimension


def change_set(
    history: DataFrame, snapshot: DataFrame, dimension: Dimension
) -> DataFrame:
    """Diff one day's full snapshot against the history; return one row per affected key.

    ``change_kind`` is ``new``, ``changed``, ``returned``, ``deleted``, or ``conflicting`` for a key
    whose snapshot rows differ. The ``delivered`` struct holds the snapshot's values. The comparison
    uses aggregations instead of a join, so a key's rows are never collected together or fanned out.
    """
    key = dimension.key
    tracked_cols = dimension.tracked
    untracked_cols = snapshot.drop(key, *tracked_cols, "update_dt").columns
    existing_df = history.select(
        key,
        *[when(is_live(), col(name)).alias(name) for name in tracked_cols],
        is_live().alias("live"),
    )
    snapshot_count = count_if(isnull("live"))
    untracked_conflicts = [
        (F.min(name) != F.max(name)) | count(name).between(1, snapshot_count - 1)
        for name in untracked_cols
    ]
    # One row per key and combination of tracked values, flagged with the sides it appears in.
    variants_df = (
        snapshot.unionByName(existing_df, allowMissingColumns=True)
        .filter(has_value(key))
        .groupBy(key, *tracked_cols)
        .agg(
            (snapshot_count > 0).alias("sent"),
            F.max("live").alias("live"),
            any_of([lit(False), *untracked_conflicts]).alias("mixed"),
            *[F.min(name).alias(name) for name in untracked_cols],
        )
    )
    matches_live = col("sent") & is_true(col("live"))
    key_summary_df = variants_df.groupBy(key).agg(
        count_if("sent").alias("variants"),
        F.max("mixed").alias("mixed"),
        F.max("live").alias("live"),
        F.max(matches_live).alias("unchanged"),
        F.max(
            when(col("sent") & ~matches_live, struct(*tracked_cols, *untracked_cols))
        ).alias("delivered"),
    )
    in_snapshot = col("variants") > 0
    has_live_version = col("live")
    change_kind = first_match(
        [
            ("conflicting", (col("variants") > 1) | col("mixed")),
            ("new", in_snapshot & has_live_version.isNull()),
            ("returned", in_snapshot & ~has_live_version),
            ("changed", in_snapshot & ~col("unchanged")),
            ("deleted", ~in_snapshot & has_live_version),
        ]
    )
    return having(
        key_summary_df.select(key, change_kind.alias("change_kind"), "delivered"),
        "change_kind",
    )


def find_change_candidate_keys(
    history: DataFrame, snapshot: DataFrame, dimension: Dimension
) -> DataFrame:
    """Return the keys that may appear in a ``change_set``.

    A key is excluded if it occurs once in the snapshot and matches its single live version. Only
    the key and two 64-bit hashes of its tracked values are shuffled, and no sort is needed.
    """
    key = dimension.key
    # xxhash64 skips nulls, so hash a null indicator for each column too.
    hash_inputs = [
        expr for name in dimension.tracked for expr in (isnull(name), col(name))
    ]
    hashes = {
        "forward": xxhash64(*hash_inputs),
        "backward": xxhash64(key, *hash_inputs[::-1]),
    }

    def hash_rows(df: DataFrame, is_snapshot: bool) -> DataFrame:
        return df.withColumns(hashes).select(
            key, *hashes, lit(is_snapshot).alias("sent")
        )

    one_row_per_side = (count("*") == 2) & (count_if("sent") == 1)
    hashes_match = all_of(bit_xor(name) == 0 for name in hashes)
    return (
        hash_rows(snapshot, True)
        .unionByName(hash_rows(history.filter(is_live()), False))
        .filter(has_value(key))
        .groupBy(key)
        .agg((one_row_per_side & hashes_match).alias("settled"))
        .filter(~col("settled"))
        .select(key)
    )


def apply_changes(
    history: DataFrame,
    changes_df: DataFrame,
    dimension: Dimension,
    day: date,
    delete_day: date | None = None,
) -> DataFrame:
    """Apply the ``change_set`` for ``day`` and return the full updated history.

    For a changed or returned key, open rows are closed on the previous day and a new live row is
    inserted. For a deleted key, each live row is closed and followed by a tombstone, dated
    ``delete_day`` if given. Rows that would end before they start are dropped.
    """
    key = dimension.key
    columns = dimension.columns.names
    change_kind = col("change_kind")
    delete_day = delete_day or day
    keys_to_close_df = changes_df.filter(
        change_kind.isin("changed", "returned", "deleted")
    ).select(key, "change_kind")

    needs_tombstone = (change_kind == "deleted") & is_live()
    superseded_dt = when(needs_tombstone, delete_day).when(
        (change_kind != "deleted") & is_open(), day
    )
    existing_version = struct(
        "start_dt",
        coalesce(date_sub(superseded_dt, 1), "end_dt").alias("end_dt"),
        "deleted_flg",
    )
    tombstone = struct(
        lit(delete_day).alias("start_dt"), "end_dt", lit(DELETED).alias("deleted_flg")
    )
    never_effective = col("start_dt") >= superseded_dt
    output_versions = array(
        when(never_effective, None).otherwise(existing_version),
        when(needs_tombstone, tombstone),
    )
    updated_history_df = (
        history.join(keys_to_close_df, key, "left")
        .select(*columns, inline(output_versions))
        .filter(col("end_dt").isNotNull())
    )

    create_dt = col("delivered.create_dt") if dimension.has_create_dt else lit(None)
    new_versions_df = changes_df.filter(
        change_kind.isin("new", "changed", "returned")
    ).select(
        key,
        *[f"delivered.{name}" for name in dimension.attributes],
        coalesce(when(change_kind == "new", create_dt), lit(day)).alias("start_dt"),
        lit(OPEN_END_DATE).alias("end_dt"),
        lit(NOT_DELETED).alias("deleted_flg"),
    )
    return updated_history_df.unionByName(new_versions_df)


def build_snapshot_rejects(
    snapshots_df: DataFrame, conflicts_df: DataFrame, key: str
) -> DataFrame:
    """Return the snapshot rows that a merge rejects, serialized as JSON, with the reason.

    ``conflicts_df`` has one row per conflicting key and only the columns that identify it.
    """
    flagged_df = snapshots_df.join(
        conflicts_df.withColumn("_conflicting", lit(True)), conflicts_df.columns, "left"
    )
    reason = first_match(
        [("missing_key", ~has_value(key)), ("conflicting_key", col("_conflicting"))]
    )
    return flagged_df.filter(reason.isNotNull()).select(
        col(key).alias("entity_key"),
        to_json(struct(*snapshots_df.columns)).alias("record"),
        reason.alias("reason"),
        "update_dt",
    )


def build_daily_states(
    snapshots_df: DataFrame, dimension: Dimension, source_col: str
) -> DataFrame:
    """Return one ``state`` per source, snapshot day and key, valid unless ``conflicting``."""
    state = struct(*dimension.attributes)
    return snapshots_df.groupBy(source_col, "update_dt", dimension.key).agg(
        F.min(state).alias("state"), (F.min(state) != F.max(state)).alias("conflicting")
    )


def build_history_from_states(
    states_df: DataFrame, dimension: Dimension, source_col: str
) -> DataFrame:
    """Build history from scratch for multiple sources in one pass over ``build_daily_states`` rows.

    Each source has its own snapshot days. A key is deleted on the first of those days that omits
    it, so a day with no snapshot from the source causes no deletions.
    """
    key_cols = [source_col, dimension.key]
    states_df = states_df.withColumn(
        "snapshot", concat_ws("/", source_col, "update_dt")
    )
    next_snapshot_dt = lead("update_dt").over(
        Window.partitionBy(source_col).orderBy("update_dt")
    )
    calendar_df = (
        states_df.select("snapshot", source_col, "update_dt")
        .distinct()
        .select("snapshot", next_snapshot_dt.alias("next_snapshot"))
    )
    key_window = Window.partitionBy(*key_cols).orderBy("update_dt")
    valid_state = when(~col("conflicting"), col("state"))
    filled_states_df = (
        salted_join(having(states_df, dimension.key), calendar_df, "snapshot", "inner")
        .withColumn("next_seen", lead("update_dt").over(key_window))
        .withColumn("state", last(valid_state, ignorenulls=True).over(key_window))
        .filter(col("state").isNotNull())
    )
    upsert_event = struct(
        col("update_dt").alias("start_dt"), lit(NOT_DELETED).alias("deleted_flg")
    )
    delete_event = struct(
        col("next_snapshot").alias("start_dt"), lit(DELETED).alias("deleted_flg")
    )
    missing_from_next = ~col("next_snapshot").eqNullSafe(col("next_seen"))
    events = array(
        when(~col("conflicting"), upsert_event), when(missing_from_next, delete_event)
    )
    events_df = having(
        filled_states_df.select(*key_cols, "state.*", inline(events)), "start_dt"
    )
    versions_df = build_version_chain(
        events_df, key_cols, [*dimension.attributes, "deleted_flg"]
    )
    return versions_df.select(source_col, *dimension.history_schema.names)


def repair_version_chains(history: DataFrame, dimension: Dimension) -> DataFrame:
    """Rebuild each key's versions as a contiguous chain with no consecutive duplicates.

    Rows sharing a ``start_dt`` are deduplicated to the last by ``version_sort_key``, and a null
    ``start_dt`` is treated as ``MIN_DATE``. Rows with a null key are dropped.
    """
    deduplicated_df = (
        having(history, dimension.key)
        .withColumn("start_dt", coalesce("start_dt", lit(MIN_DATE)))
        .groupBy(dimension.key, "start_dt")
        .agg(F.max(version_sort_key(dimension)).alias("version"))
        .select(dimension.key, "version.*")
    )
    versions_df = build_version_chain(
        deduplicated_df, [dimension.key], [*dimension.attributes, "deleted_flg"]
    )
    return versions_df.select(*dimension.history_schema.names)


def diff_rows(before: DataFrame, after: DataFrame) -> DataFrame:
    """Return the multiset diff, labelling each row ``removed`` or ``added`` in ``correction``."""
    signed_df = before.withColumn("gain", lit(-1)).unionByName(
        after.withColumn("gain", lit(1))
    )
    net_count = F.sum("gain")
    corrections = array_repeat(
        when(net_count > 0, "added").otherwise("removed"), F.abs(net_count).cast("int")
    )
    corrections_df = signed_df.groupBy(*before.columns).agg(corrections.alias("kinds"))
    return corrections_df.select(explode("kinds").alias("correction"), *before.columns)


def rewind_to_day(history: DataFrame, day: date) -> DataFrame:
    """Roll back to the end of ``day``: drop later versions and reopen those closed since."""
    has_started = col("start_dt").isNull() | (col("start_dt") <= lit(day))
    end_dt = when(col("end_dt") >= lit(day), OPEN_END_DATE).otherwise(col("end_dt"))
    return history.filter(has_started).withColumn("end_dt", end_dt)

"""Data quality checks on incoming feeds: snapshots, transaction files and blacklist sheets."""

from __future__ import annotations

from collections.abc import Mapping
from itertools import starmap

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    greatest,
    isnotnull,
    isnull,
    lag,
    lit,
    struct,
    to_json,
    trunc,
    try_divide,
    when,
    zeroifnull,
)

from fraudmart import schemas
from fraudmart.fraud.master_data import MasterData
from fraudmart.functions.values import (
    has_value,
    exceeds_max_length,
    is_true,
    total_amount,
)
from fraudmart.operators.frames import having, union_all
from fraudmart.operators.incremental import flag_existing_keys
from fraudmart.operators.skew import (
    prepare_semi_join_keys,
    salted_join,
    prepare_for_skew_join,
)
from fraudmart.operators.versions import get_live_rows
from fraudmart.runtime import materialize
from fraudmart.schemas import MIN_DATE, Dimension
from fraudmart.sources.landing import filter_by_feed
from fraudmart.sources.transaction_files import get_valid_rows, validate_lines

_SNAPSHOT_KEY = ["entity", "update_dt", "entity_key"]


def _union_snapshot_keys(snapshots: Mapping[Dimension, DataFrame]) -> DataFrame:
    return union_all(
        df.select(lit(dimension.name), "update_dt", dimension.key).toDF(*_SNAPSHOT_KEY)
        for dimension, df in snapshots.items()
    )


def find_invalid_snapshot_rows(snapshots: Mapping[Dimension, DataFrame]) -> DataFrame:
    """Return invalid snapshot rows as JSON in ``record``, with one flag per violation type.

    Only keys are shuffled to detect duplicates, and only rows with duplicate keys are compared.
    """
    grouped_keys = (
        _union_snapshot_keys(snapshots)
        .filter(has_value("entity_key"))
        .groupBy(*_SNAPSHOT_KEY)
    )
    duplicate_keys = materialize(
        grouped_keys.agg((count("*") > 1).alias("repeated")).filter("repeated")
    )

    def select_invalid_rows(dimension: Dimension, df: DataFrame) -> DataFrame:
        flags = {
            "keyless": ~has_value("entity_key"),
            "repeated": is_true(col("repeated")),
            "overlong": exceeds_max_length(df.columns),
        }
        return (
            df.withColumns(
                {"entity": lit(dimension.name), "entity_key": col(dimension.key)}
            )
            .join(duplicate_keys, _SNAPSHOT_KEY, "left")
            .withColumns(flags)
            .filter(greatest(*flags))
            .select(
                *_SNAPSHOT_KEY, to_json(struct(*df.columns)).alias("record"), *flags
            )
        )

    invalid_rows = materialize(
        union_all(starmap(select_invalid_rows, snapshots.items()))
    )
    has_conflict = (F.min("record") != F.max("record")).alias("conflicting")
    conflict_flags = (
        invalid_rows.filter("repeated").groupBy(*_SNAPSHOT_KEY).agg(has_conflict)
    )
    flagged = invalid_rows.join(
        prepare_for_skew_join(conflict_flags, "entity_key"), _SNAPSHOT_KEY, "left"
    )
    return flagged.fillna({"conflicting": False})


def count_snapshot_violations(
    snapshots: Mapping[Dimension, DataFrame], invalid_rows: DataFrame
) -> DataFrame:
    """Count total rows and violations by type for each entity and snapshot date.

    ``invalid_rows`` is the output of ``find_invalid_snapshot_rows``.
    """
    violations_per_key = invalid_rows.groupBy(*_SNAPSHOT_KEY).agg(
        count_if("keyless").alias("missing_key_rows"),
        F.max("repeated").cast("long").alias("repeated_keys"),
        F.max("conflicting").cast("long").alias("conflicting_keys"),
        count_if("overlong").alias("overlong_rows"),
    )
    violation_cols = violations_per_key.drop(*_SNAPSHOT_KEY).columns
    return (
        _union_snapshot_keys(snapshots)
        .withColumn("row_count", lit(1))
        .unionByName(violations_per_key, allowMissingColumns=True)
        .groupBy("entity", "update_dt")
        .agg(
            *[
                zeroifnull(F.sum(name)).alias(name)
                for name in ("row_count", *violation_cols)
            ]
        )
        .withColumn("passed", greatest(*violation_cols) == 0)
    )


def compute_key_churn(
    snapshots: Mapping[Dimension, DataFrame], master: MasterData
) -> DataFrame:
    """Count the keys added and dropped by each snapshot relative to the previous one.

    The earliest snapshot is compared with the active keys of the history it will be merged into.
    """
    baseline_date = {"update_dt": lit(MIN_DATE)}
    baselines = {
        dim: get_live_rows(master.history(dim), dim).withColumns(baseline_date)
        for dim in snapshots
    }
    keys = _union_snapshot_keys(snapshots).unionByName(_union_snapshot_keys(baselines))
    distinct_keys = keys.replace("", None, "entity_key").distinct()
    diff = _diff_consecutive_snapshots(
        distinct_keys, "entity", "entity_key", "entity_key"
    )
    return diff.filter(col("update_dt") > lit(MIN_DATE)).select(
        "entity",
        "update_dt",
        col("listed_count").alias("key_count"),
        "added_count",
        "dropped_count",
        try_divide("dropped_count", "previous_count").alias("dropped_share"),
    )


def reconcile_files(lines: DataFrame, fact: DataFrame) -> DataFrame:
    """Count each pending file's data lines by outcome: invalid, already loaded or appended."""
    is_valid = isnull("reason")
    validated = materialize(
        validate_lines(lines).select(
            "folder",
            "file_name",
            "update_dt",
            is_valid.alias("good"),
            when(is_valid, col("trans_id")).alias("trans_id"),
            "amt",
        )
    )
    files = filter_by_feed(
        lines.select("folder", "file_name").distinct(), "transactions"
    )
    is_appended = col("good") & ~col("known")
    return (
        flag_existing_keys(validated, fact, "trans_id")
        .unionByName(files, allowMissingColumns=True)
        .groupBy(*files.columns)
        .agg(
            count("good").alias("data_lines"),
            count_if(~col("good")).alias("bad_lines"),
            count_if("known").alias("known_lines"),
            count_if(is_appended).alias("appended_lines"),
            total_amount(when(is_appended, col("amt"))).alias("appended_amt"),
        )
    )


def find_conflicting_resent_rows(lines: DataFrame, fact: DataFrame) -> DataFrame:
    """Find pending lines that a load skips as duplicates but whose values match no stored row."""
    staged = materialize(get_valid_rows(validate_lines(lines)))
    flagged = materialize(
        flag_existing_keys(having(staged, "trans_id"), fact, "trans_id")
    )
    operation = struct(*schemas.OPERATION.names).alias("operation")
    resent = flagged.filter("known").withColumn("operation", operation)
    resent_ids = materialize(resent.select("trans_id").distinct())
    fact_after_load = fact.unionByName(
        flagged.filter(~col("known")).select(*fact.columns)
    )
    originals = (
        salted_join(
            fact_after_load,
            prepare_semi_join_keys(resent_ids, resent_ids.count()),
            "trans_id",
            "left_semi",
        )
        .groupBy(operation)
        .agg(F.min("update_dt").alias("update_dt"))
    )
    originals = materialize(originals)
    summary = originals.groupBy("operation.trans_id").agg(
        F.min("update_dt").alias("first_loaded_dt"),
        F.max("operation.amt").alias("stored_amt"),
    )
    return (
        resent.join(originals, "operation", "left_anti")
        .join(prepare_for_skew_join(summary, "trans_id"), "trans_id")
        .select(
            *schemas.LINE_LOCATION.names,
            "trans_id",
            "amt",
            "oper_result",
            *summary.columns[1:],
        )
    )


def diff_blacklist_sheets(sheets: DataFrame) -> DataFrame:
    """Compare each blacklist sheet with the previous one in the same month."""
    entries = (
        sheets.groupBy("passport_num", "update_dt")
        .agg(F.min("entry_dt").alias("entry_dt"))
        .withColumn("month", trunc("update_dt", "month"))
    )
    return _diff_consecutive_snapshots(
        entries, "month", "passport_num", "entry_dt"
    ).select(
        "update_dt",
        "listed_count",
        "added_count",
        "dropped_count",
        col("changed_count").alias("redated_count"),
    )


def _diff_consecutive_snapshots(
    entries: DataFrame, series_col: str, key_col: str, value_col: str
) -> DataFrame:
    """Count the keys added, dropped and changed by each snapshot in a series, without a self-join.

    ``entries`` has one row per series, ``update_dt`` and key; a null key only marks that the
    snapshot exists. ``lag`` gives the date on which each key last appeared. If a snapshot shares
    any key with the previous snapshot, the latest of those dates is the previous snapshot's date.
    """
    key_window = Window.partitionBy(series_col, key_col).orderBy("update_dt")
    lagged = entries.withColumns(
        {
            "last_listed": when(isnotnull(key_col), lag("update_dt").over(key_window)),
            "changed": ~col(value_col).eqNullSafe(lag(value_col).over(key_window)),
        }
    )
    snapshot_stats = (
        lagged.groupBy(series_col, "update_dt", "last_listed")
        .agg(count(key_col).alias("keys"), count_if("changed").alias("changed"))
        .groupBy(series_col, "update_dt")
        .agg(
            F.sum("keys").alias("listed_count"),
            F.max(struct("last_listed", "keys", "changed")).alias("latest"),
        )
    )
    series_window = Window.partitionBy(series_col).orderBy("update_dt")
    overlaps_previous = is_true(
        col("latest.last_listed") == lag("update_dt").over(series_window)
    )
    retained_count = when(overlaps_previous, col("latest.keys")).otherwise(0)
    previous_count = lag("listed_count", 1, 0).over(series_window)
    return snapshot_stats.select(
        series_col,
        "update_dt",
        "listed_count",
        previous_count.alias("previous_count"),
        (col("listed_count") - retained_count).alias("added_count"),
        (previous_count - retained_count).alias("dropped_count"),
        when(overlaps_previous, col("latest.changed"))
        .otherwise(0)
        .alias("changed_count"),
    )

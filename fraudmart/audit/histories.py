"""Integrity checks and change logs for SCD Type 2 history tables."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bool_or,
    col,
    count,
    count_if,
    datediff,
    explode,
    inline,
    lit,
    struct,
    when,
)

from fraudmart.functions.values import all_matches
from fraudmart.operators.frames import having, union_all
from fraudmart.operators.sequence import KeyedSequence
from fraudmart.operators.versions import is_open, version_sort_key
from fraudmart.schemas import Dimension


def find_integrity_violations(histories: Mapping[Dimension, DataFrame]) -> DataFrame:
    """Check that each key's versions form a contiguous timeline; one row per key and violation.

    No self-join is needed: with versions ordered by start date, the running maximum of earlier end
    dates is enough to detect overlaps and gaps.
    """
    intervals = union_all(
        having(history, dimension.key).select(
            lit(dimension.name).alias("entity"),
            col(dimension.key).alias("entity_key"),
            "start_dt",
            "end_dt",
        )
        for dimension, history in histories.items()
    )
    start, end = col("start_dt"), col("end_dt")
    stats_by_start = intervals.groupBy("entity", "entity_key", "start_dt").agg(
        count("*").alias("rows"),
        count_if(is_open()).alias("open"),
        count_if(end < start).alias("inverted"),
        count_if(start <= end).alias("proper"),
        F.max(when(start <= end, end)).alias("covered_to"),
    )
    preceding_window = (
        Window.partitionBy("entity", "entity_key")
        .orderBy("start_dt")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    days_since_prev_end = when(
        col("proper") > 0, datediff(start, F.max("covered_to").over(preceding_window))
    )
    violations = all_matches(
        [
            ("open_count", F.sum("open") != 1),
            ("no_start", bool_or(start.isNull())),
            ("inverted", F.sum("inverted") > 0),
            ("overlap", (F.max("proper") > 1) | (F.min("step") < 1)),
            ("gap", F.max("step") > 1),
        ]
    )
    return (
        stats_by_start.withColumn("step", days_since_prev_end)
        .groupBy("entity", "entity_key")
        .agg(violations.alias("faults"), F.sum("rows").alias("version_count"))
        .select(
            "entity", "entity_key", explode("faults").alias("fault"), "version_count"
        )
    )


def build_change_log(history: DataFrame, dimension: Dimension) -> DataFrame:
    """Return one row per column that changed between consecutive versions of a key."""
    key = dimension.key
    versions = having(history, key).select(
        key, version_sort_key(dimension).alias("version")
    )
    sequence = KeyedSequence.plan(versions, key, ["version"])
    with_previous = sequence.shift(
        versions, {"previous": ("version", -1)}, complete=True
    )
    numbered = sequence.running_sum(with_previous, version_no=lit(1))
    field_changes = [
        struct(
            lit(name).alias("field_name"),
            col("version.start_dt").alias("changed_on"),
            col(f"previous.{name}").cast("string").alias("old_value"),
            col(f"version.{name}").cast("string").alias("new_value"),
        )
        for name in (*dimension.attributes, "deleted_flg")
    ]
    return (
        numbered.filter(col("previous") != col("version"))
        .select(key, col("version_no").cast("int"), inline(array(*field_changes)))
        .filter(~col("old_value").eqNullSafe(col("new_value")))
    )

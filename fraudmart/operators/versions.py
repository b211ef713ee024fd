"""Read SCD Type 2 history: live rows, and the version in effect on a given date.

Stored history may contain overlaps, duplicates and gaps, so joining on ``start_dt`` and ``end_dt``
would duplicate or drop transactions. It is first normalized into *spans*: per-key date ranges from
``from_dt`` through ``to_dt`` that cover every date exactly once.
"""

from __future__ import annotations

from datetime import date
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    date_sub,
    greatest,
    inline,
    lag,
    lead,
    least,
    lit,
    row_number,
    struct,
    when,
)

from fraudmart.functions.times import any_day
from fraudmart.operators.skew import HotKeys
from fraudmart.schemas import OPEN_END_DATE, NOT_DELETED, Dimension


class DateRange(NamedTuple):
    """An inclusive range of dates."""

    first: date = date.min
    last: date = date.max


ALL_TIME = DateRange()


def is_open() -> Column:
    """Return whether a history row is open-ended."""
    return col("end_dt") == lit(OPEN_END_DATE)


def is_live() -> Column:
    """Return whether a history row is open-ended and not flagged as deleted."""
    return is_open() & (col("deleted_flg") == NOT_DELETED)


def get_live_rows(history: DataFrame, dimension: Dimension) -> DataFrame:
    """Return the key and attributes of a history's live rows."""
    return history.filter(is_live()).select(*dimension.columns.names)


def version_sort_key(dimension: Dimension) -> Column:
    """Return a struct that sorts a key's versions from earliest to latest."""
    return struct("start_dt", "end_dt", *dimension.attributes, "deleted_flg")


def version_spans(
    history: DataFrame,
    dimension: Dimension,
    period: DateRange = ALL_TIME,
    extend_back: bool = True,
) -> DataFrame:
    """Return each key's spans that overlap ``period``, with their attributes and ``deleted_flg``.

    The version in effect on a date is the latest one started by then, deleted or not. With
    ``extend_back``, a key's first version also covers the dates before its earliest start date.
    """
    key = dimension.key
    version = version_sort_key(dimension)
    # Aggregate to one row per start date first, so the number of dates bounds a window partition.
    starts_df = (
        history.filter(col(key).isNotNull())
        .groupBy(key, "start_dt")
        .agg(F.min(version).alias("first"), F.max(version).alias("last"))
    )
    window = Window.partitionBy(key).orderBy("start_dt")
    starts_df = starts_df.withColumns(
        {
            "extends": (row_number().over(window) == 1) & lit(extend_back),
            "next_start": lead("start_dt").over(window),
        }
    )

    def build_span(version_col: str, from_dt: Column, end_exclusive: Column) -> Column:
        to_dt = coalesce(date_sub(end_exclusive, 1), any_day(date.max))
        return struct(
            key,
            col(version_col).alias("version"),
            from_dt.alias("from_dt"),
            to_dt.alias("to_dt"),
        )

    start = col("start_dt")
    next_start = col("next_start")
    min_date = any_day(date.min)
    can_extend_in_place = (
        col("extends") & start.isNotNull() & (col("first") == col("last"))
    )
    backdated_span = build_span("first", min_date, coalesce(start, next_start))
    effective_span = build_span(
        "last", when(can_extend_in_place, min_date).otherwise(start), next_start
    )
    spans = array(
        when(col("extends") & ~can_extend_in_place, backdated_span),
        when(start.isNotNull(), effective_span),
    )
    value_cols = [f"version.{name}" for name in (*dimension.attributes, "deleted_flg")]
    return (
        starts_df.select(inline(spans))
        .filter(col("from_dt") <= any_day(period.last))
        .filter(col("to_dt") >= any_day(period.first))
        .select(key, *value_cols, "from_dt", "to_dt")
    )


def join_parent_spans(
    spans: DataFrame, key: str, parent_spans: DataFrame, parent_hot_keys: HotKeys
) -> DataFrame:
    """Split each ``key``'s ``spans`` wherever its parent changes, and add the parent's columns.

    A span with a null or unmatched parent key is not split and gets nulls in the parent's columns.
    The join is salted to spread the children of ``parent_hot_keys`` over many tasks.
    """
    parents_df = parent_spans.withColumnsRenamed(
        {"from_dt": "_parent_from", "to_dt": "_parent_to"}
    )
    overlaps = (col("_parent_from") <= col("to_dt")) & (
        col("_parent_to") >= col("from_dt")
    )
    overlap_bounds = {
        "from_dt": greatest("from_dt", "_parent_from"),
        "to_dt": least("to_dt", "_parent_to"),
    }
    return (
        parent_hot_keys.join(
            parent_hot_keys.salt(spans, key), parents_df, "left", overlaps
        )
        .withColumns(overlap_bounds)
        .drop("_parent_from", "_parent_to", parent_hot_keys.part)
    )


def build_version_chain(
    starts_df: DataFrame, keys: list[str], value_cols: list[str]
) -> DataFrame:
    """Build contiguous SCD2 versions from rows that are unique per key and ``start_dt``.

    Rows whose ``value_cols`` are unchanged from the previous row are dropped. Each remaining row
    ends the day before the next one starts, and the last stays open-ended.
    """
    window = Window.partitionBy(*keys).orderBy("start_dt")
    state = struct(*value_cols)
    end_dt = coalesce(date_sub(lead("start_dt").over(window), 1), lit(OPEN_END_DATE))
    return (
        starts_df.withColumn("_repeats", state.eqNullSafe(lag(state).over(window)))
        .filter(~col("_repeats"))
        .select(*keys, *value_cols, "start_dt", end_dt.alias("end_dt"))
    )

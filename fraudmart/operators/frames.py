"""General-purpose DataFrame helpers."""

from __future__ import annotations

from collections.abc import Iterable, Mapping
from datetime import date
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, col, inline, isnotnull, struct

from fraudmart.functions.times import any_day
from fraudmart.functions.values import all_of


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union one or more DataFrames by column name."""
    return reduce(lambda left, right: left.unionByName(right), dfs)


def having(rows: DataFrame, *columns: str) -> DataFrame:
    """Keep rows with no nulls in ``columns``. Unlike ``dropna``, this pushes down to the scan."""
    return rows.filter(all_of(isnotnull(name) for name in columns))


def with_columns_no_pushdown(
    rows: DataFrame, columns: Mapping[str, Column]
) -> DataFrame:
    """Add expensive columns so that a downstream filter on them does not recompute them.

    The optimizer inlines a projection's expressions into filters, but not those of a generator.
    """
    values = struct(*[value.alias(name) for name, value in columns.items()])
    return rows.select("*", inline(array(values)))


def filter_by_update_date(rows: DataFrame, day: date) -> DataFrame:
    """Return the rows whose ``update_dt`` is ``day``."""
    return rows.filter(col("update_dt") == any_day(day))

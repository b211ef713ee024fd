"""Sums over trailing periods of time, in time linear in the number of rows.

A sliding frame is summed afresh for every row, which is quadratic for a busy key. Both methods
here use running totals instead.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import array, coalesce, col, expr, inline, lit, struct

from fraudmart.functions.times import seconds_interval
from fraudmart.operators.sequence import KeyedSequence

_IS_ROW_COLUMN = "_is_row"


def add_trailing_sums(
    rows: DataFrame, key: str, time: str, sums: Mapping[str, tuple[Column, int]]
) -> DataFrame:
    """Give each row sums over its key's rows later than ``time - length`` and up to ``time``.

    Args:
        rows: a frame that is cheap to scan, without nulls in ``key`` and ``time``.
        sums: new column -> (a value that is never null, the period's length in seconds).
    """
    lengths = {name: length for name, (_, length) in sums.items()}
    rows = rows.withColumns(
        {
            _IS_ROW_COLUMN: lit(True),
            **{name: value for name, (value, _) in sums.items()},
        }
    )
    sequence = KeyedSequence.plan(rows, key, [time, _IS_ROW_COLUMN])
    if not sequence.hot.values:
        return _sums_by_cumulative_difference(rows, key, time, lengths).drop(
            _IS_ROW_COLUMN
        )
    hot = sequence.hot.is_hot()
    ordinary = _sums_by_cumulative_difference(rows.filter(~hot), key, time, lengths)
    return ordinary.unionByName(
        _sums_by_running_balance(rows.filter(hot), sequence, time, lengths)
    ).drop(_IS_ROW_COLUMN)


def _sums_by_cumulative_difference(
    rows: DataFrame, key: str, time: str, lengths: Mapping[str, int]
) -> DataFrame:
    """The total up to now minus the total up to the period's start, within one window."""
    up_to_now = Window.partitionBy(key).orderBy(time)

    def expired(name: str) -> Column:
        frame = f"RANGE BETWEEN UNBOUNDED PRECEDING AND INTERVAL {lengths[name]} SECONDS PRECEDING"
        total = expr(
            f"sum(`{name}`) OVER (PARTITION BY `{key}` ORDER BY `{time}` {frame})"
        )
        return coalesce(total, lit(0))

    return rows.withColumns(
        {name: F.sum(name).over(up_to_now) - expired(name) for name in lengths}
    )


def _sums_by_running_balance(
    rows: DataFrame, sequence: KeyedSequence, time: str, lengths: Mapping[str, int]
) -> DataFrame:
    """A running balance in which each value enters at its time and leaves when it expires.

    A balance can be carried from one part of a hot key to the next; a frame cannot.
    """
    key = sequence.hot.key
    entry = struct(time, *lengths)
    expiries = [
        struct(
            (col(time) + seconds_interval(length)).alias(time),
            *[
                (-col(name) if own_length == length else lit(0)).alias(name)
                for name, own_length in lengths.items()
            ],
        )
        for length in sorted(set(lengths.values()))
    ]
    movements = (
        rows.select(key, inline(array(entry, *expiries)))
        .groupBy(key, time)
        .agg(*[F.sum(name).alias(name) for name in lengths])
        .withColumn(_IS_ROW_COLUMN, lit(False))
    )
    readings = rows.withColumns({name: lit(0) for name in lengths})
    ledger = readings.unionByName(movements, allowMissingColumns=True)
    balances = sequence.running_sum(ledger, **{name: col(name) for name in lengths})
    return balances.filter(_IS_ROW_COLUMN).select(*rows.columns)

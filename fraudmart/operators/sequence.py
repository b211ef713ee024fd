"""Exact window functions over skewed keys that are too large for one task.

``Window.partitionBy(key)`` sorts all rows of a key in one task. Here a hot key is range-partitioned
into consecutive parts. Each part is its own window partition, and only the state needed across
boundaries is shared: boundary rows for ``lag`` and ``lead``, and one value for a running total.
Without hot keys, every method uses a single ordinary window.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_remove,
    asc_nulls_last,
    broadcast,
    coalesce,
    col,
    collect_set,
    desc_nulls_first,
    explode,
    greatest,
    lag,
    lead,
    least,
    lit,
    row_number,
    when,
)

from fraudmart.operators.cuts import MARGIN_ROWS, SplitPoints, position
from fraudmart.operators.skew import RowSample, HotKeys

_HOME_PART_COLUMN = "_home_part"


@dataclass(frozen=True)
class KeyedSequence:
    """Skew-aware window over each key, sorted ascending by the ``order`` columns with nulls last.

    Plan it once on a DataFrame that is cheap to scan, then apply it to any DataFrame with the same
    key and order columns. Results keep the helper column ``hot.part``, so that consecutive steps
    share one shuffle.
    """

    order: tuple[str, ...]
    cuts: SplitPoints

    @classmethod
    def plan(
        cls,
        rows: DataFrame,
        key: str,
        order: Sequence[str],
        sample: RowSample | None = None,
    ) -> KeyedSequence:
        """Detect the hot keys in ``rows`` and compute split points that divide them evenly.

        If provided, ``sample`` only needs the key and the leading order column.
        """
        sample = sample or RowSample.of(rows.select(key, order[0]))
        if not sample.rate:
            return cls(tuple(order), SplitPoints(HotKeys(key)))
        # The leading column nearly always suffices, and is much cheaper to read and compare.
        split_points = SplitPoints.among(sample.rows, key, order[:1])
        if split_points.has_mass_ties and len(order) > 1:
            split_points = SplitPoints.among(
                rows.select(key, *order).sample(sample.rate, seed=1), key, order
            )
        return cls(tuple(order), split_points)

    @property
    def hot(self) -> HotKeys:
        return self.cuts.hot

    def position(self) -> Column:
        """Return a row's position in the sequence as a single comparable sort key."""
        return position(self.hot.key, self.order)

    def shift(
        self,
        rows: DataFrame,
        columns: Mapping[str, tuple[str, int]],
        partition_cols: Sequence[str] = (),
        complete: bool = False,
    ) -> DataFrame:
        """Add lag and lead columns. They are null for rows with a null key.

        Args:
            columns: output column -> (source column, offset); -1 is the previous row, 1 the next.
            partition_cols: additional columns to partition the window by.
            complete: set only if ``rows`` still contains every planned row whose key and first
                order column are non-null. This allows overlapping parts, which saves one pass.
        """
        sort_order = [asc_nulls_last(name) for name in self.order]
        if self.hot.values:
            max_offset = max(abs(offset) for _, offset in columns.values())
            if (
                complete
                and not partition_cols
                and self.cuts.margins
                and max_offset <= MARGIN_ROWS
            ):
                rows = self.cuts.in_overlapping_parts(rows, _HOME_PART_COLUMN)
            else:
                rows = self.cuts.in_parts(rows)
                rows = self._with_borrowed_edges(
                    rows, sort_order, partition_cols, max_offset
                )
                sort_order = [col(_HOME_PART_COLUMN), *sort_order]
        if partition_cols:
            rows = rows.repartition(*self.hot.grouping)
        window = Window.partitionBy(*self.hot.grouping, *partition_cols).orderBy(
            *sort_order
        )
        has_key = col(self.hot.key).isNotNull()
        shifted = rows.withColumns(
            {
                name: when(has_key, lead(source, offset).over(window))
                for name, (source, offset) in columns.items()
            }
        )
        if self.hot.values:
            return shifted.filter(col(_HOME_PART_COLUMN) == col(self.hot.part)).drop(
                _HOME_PART_COLUMN
            )
        return shifted

    def running_sum(self, rows: DataFrame, **values: Column) -> DataFrame:
        """Add running sums of non-null values. Tied rows are accumulated one at a time."""
        return self._accumulate(
            rows,
            values,
            F.sum,
            lambda part_sum, carry: part_sum + coalesce(carry, lit(0)),
        )

    def greatest_so_far(self, rows: DataFrame, **values: Column) -> DataFrame:
        """Add the running maximum over the current row, its ties and all preceding rows."""
        return self._accumulate(rows, values, F.max, greatest, with_ties=True)

    def least_from_here(self, rows: DataFrame, **values: Column) -> DataFrame:
        """Add the minimum over the current row, its ties and all following rows."""
        return self._accumulate(
            rows, values, F.min, least, with_ties=True, backwards=True
        )

    def _accumulate(
        self,
        rows: DataFrame,
        values: Mapping[str, Column],
        aggregate: Callable[[Column], Column],
        combine: Callable[[Column, Column], Column],
        with_ties: bool = False,
        backwards: bool = False,
    ) -> DataFrame:
        direction = desc_nulls_first if backwards else asc_nulls_last
        ordered_window = Window.partitionBy(*self.hot.grouping).orderBy(
            *map(direction, self.order)
        )
        frame_between = (
            ordered_window.rangeBetween if with_ties else ordered_window.rowsBetween
        )
        running_window = frame_between(Window.unboundedPreceding, Window.currentRow)
        running_aggs = {
            name: aggregate(value).over(running_window)
            for name, value in values.items()
        }
        if not self.hot.values:
            return rows.withColumns(running_aggs)

        rows = self.cuts.in_parts(rows)
        carry_cols = {name: f"_carried_{name}" for name in values}
        preceding_parts_window = (
            Window.partitionBy(self.hot.key)
            .orderBy(direction(self.hot.part))
            .rowsBetween(Window.unboundedPreceding, -1)
        )
        carry_df = (
            rows.filter(self.hot.is_hot())
            .groupBy(*self.hot.grouping)
            .agg(
                *[
                    aggregate(value).alias(carry_cols[name])
                    for name, value in values.items()
                ]
            )
            .withColumns(
                {
                    name: aggregate(col(name)).over(preceding_parts_window)
                    for name in carry_cols.values()
                }
            )
        )
        # There is one carry-over row per part, so the number of split points bounds the broadcast.
        return (
            rows.withColumns(running_aggs)
            .join(broadcast(carry_df), self.hot.grouping, "left")
            .withColumns(
                {name: combine(col(name), col(carry_cols[name])) for name in values}
            )
            .drop(*carry_cols.values())
        )

    def _with_borrowed_edges(
        self,
        rows: DataFrame,
        sort_order: Sequence[Column],
        partition_cols: Sequence[str],
        max_offset: int,
    ) -> DataFrame:
        """Replicate into each part the ``max_offset`` rows before and after it.

        This also works when adjacent parts have fewer than ``max_offset`` rows.
        """
        rows = rows.withColumn(_HOME_PART_COLUMN, col(self.hot.part))
        part_window = Window.partitionBy(*self.hot.grouping, *partition_cols).orderBy(
            *sort_order
        )
        near_start = lag(_HOME_PART_COLUMN, max_offset).over(part_window).isNull()
        near_end = lead(_HOME_PART_COLUMN, max_offset).over(part_window).isNull()
        boundary_window = (
            Window.partitionBy(self.hot.key, *partition_cols)
            .orderBy(_HOME_PART_COLUMN, *sort_order)
            .rowsBetween(-max_offset, max_offset)
        )
        replicated_df = (
            rows.filter(self.hot.is_hot())
            .withColumn("_is_edge", near_start | near_end)
            .filter("_is_edge")
            .withColumn(
                "_nearby_parts", collect_set(_HOME_PART_COLUMN).over(boundary_window)
            )
            .withColumn(
                self.hot.part,
                explode(array_remove("_nearby_parts", col(_HOME_PART_COLUMN))),
            )
        )
        return rows.unionByName(replicated_df.select(*rows.columns))


def top_n_per_group(
    rows: DataFrame,
    keys: Sequence[str],
    order: Sequence[Column],
    count: int,
    rank_col: str,
) -> DataFrame:
    """Return the first ``count`` rows of each group, numbered from 1 in ``rank_col``.

    Spark applies the group limit in every task before the shuffle, so large groups are safe.
    """
    window = Window.partitionBy(*keys).orderBy(*order)
    return rows.withColumn(rank_col, row_number().over(window)).filter(
        col(rank_col) <= count
    )

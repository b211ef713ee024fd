"""Range partitioning of hot keys: choose split points and assign rows to partitions."""

from __future__ import annotations

import json
from collections.abc import Sequence
from dataclasses import dataclass
from itertools import groupby, pairwise

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    collect_list,
    explode,
    from_json,
    get,
    isnull,
    lit,
    rand,
    sort_array,
    struct,
    to_json,
    when,
)
from pyspark.sql.types import ArrayType

from fraudmart.operators.skew import SAMPLES_PER_HOT_KEY, SAMPLES_PER_PART, HotKeys
from fraudmart.runtime import materialize

# An overlap margin spans this many sampled rows, so it contains at least this many actual rows.
MARGIN_ROWS = 3
_LOSSLESS_JSON_OPTIONS = {"timestampNTZFormat": "yyyy-MM-dd HH:mm:ss.SSSSSS"}


def position(key: str, order_cols: Sequence[str]) -> Column:
    """Return a sort key struct that orders by ``key``, then by ``order_cols`` with nulls last."""
    fields = [col(key)]
    for name in order_cols:
        fields += [isnull(name).alias(f"{name}_is_null"), col(name)]
    return struct(*fields)


@dataclass(frozen=True)
class SplitPoints:
    """Sort keys that split each hot key into range partitions of similar size.

    Attributes:
        columns: the leading order columns that make up the sort keys.
        points: the lower bounds of the partitions, in ascending order.
        margins: three bounds per split point: one shortly before it, the point itself and one
            shortly after it. Empty if there are too many ties to find them.
    """

    hot: HotKeys
    columns: tuple[str, ...] = ()
    points: tuple[dict, ...] = ()
    margins: tuple[dict, ...] = ()

    @classmethod
    def among(
        cls, sample_df: DataFrame, key: str, columns: Sequence[str]
    ) -> SplitPoints:
        """Select evenly spaced split points from the rows of a ``RowSample``."""

        def select_evenly_spaced(sort_keys: Column | str, *offsets: int) -> Column:
            remainders = [SAMPLES_PER_PART // 2 + offset for offset in offsets]
            selected = F.filter(
                sort_keys, lambda _, index: (index % SAMPLES_PER_PART).isin(remainders)
            )
            return to_json(selected, _LOSSLESS_JSON_OPTIONS)

        distinct_samples = F.filter(
            "draws", lambda sample, index: ~sample.eqNullSafe(get("draws", index - 1))
        )
        hot_key_rows = (
            sample_df.groupBy(key)
            .agg(sort_array(collect_list(position(key, columns))).alias("draws"))
            .filter(F.size("draws") >= SAMPLES_PER_HOT_KEY)
            .select(
                key,
                select_evenly_spaced("draws", 0),
                select_evenly_spaced(distinct_samples, -MARGIN_ROWS, 0, MARGIN_ROWS),
            )
            .collect()
        )
        hot_key_rows.sort(key=lambda row: (row[key] is not None, row[key]))
        bounds_per_key = [
            (json.loads(points), json.loads(margins))
            for _, points, margins in hot_key_rows
        ]
        points, margins = [
            point for key_points, _ in bounds_per_key for point in key_points
        ], []
        if all(
            _all_distinct(key_points) and len(key_margins) >= 2 * len(key_points)
            for key_points, key_margins in bounds_per_key
        ):
            margins = [
                bound
                for _, key_margins in bounds_per_key
                for bound in key_margins[: len(key_margins) // 3 * 3]
            ]
            points = margins[1::3]
        hot_keys = HotKeys(
            key, tuple(row[key] for row in hot_key_rows), len(points) + 1
        )
        return cls(hot_keys, tuple(columns), tuple(points), tuple(margins))

    @property
    def has_mass_ties(self) -> bool:
        """Whether a single sort key would fill a partition, e.g. because of many duplicate rows."""
        return not _all_distinct(self.points)

    def in_parts(self, rows: DataFrame) -> DataFrame:
        """Add each row's partition ID as ``hot.part``, unless that column already exists.

        Tied rows are interchangeable, so large groups of them are distributed randomly. The random
        assignment is materialized immediately so that all readers and task retries agree on it.
        """
        if self.hot.part in rows.columns:
            return rows
        if self.has_mass_ties:
            return materialize(self._search(rows, self.points, rand(seed=1)))
        return self._search(rows, self.points, lit(0.0))

    def in_overlapping_parts(self, rows: DataFrame, owner_part_col: str) -> DataFrame:
        """Like ``in_parts``, but also replicate rows in a margin to the adjacent partition.

        ``owner_part_col`` names the output column holding the partition that owns each row.
        """
        bounds_reached = col(self.hot.part)
        owner_part = ((bounds_reached + 1) / 3).cast("int")
        target_parts = (
            when(bounds_reached % 3 == 1, array(owner_part, owner_part + 1))
            .when(bounds_reached % 3 == 2, array(owner_part, owner_part - 1))
            .otherwise(array(owner_part))
        )
        bucketed_df = self._search(rows, self.margins, lit(0.0))
        return bucketed_df.withColumn(owner_part_col, owner_part).withColumn(
            self.hot.part, explode(target_parts)
        )

    def _search(
        self, rows: DataFrame, split_points: Sequence[dict], tiebreaker: Column
    ) -> DataFrame:
        """Set ``hot.part`` to the number of ``split_points`` at or before each hot-key row.

        Uses binary search. ``tiebreaker``, between 0 and 1, places a row among equal split points.
        """
        runs = [(point, len(list(group))) for point, group in groupby(split_points)]
        bounds = [
            {**point, "_lot": (index + 1) / (size + 1)}
            for point, size in runs
            for index in range(size)
        ]
        sort_key = position(self.hot.key, self.columns).withField("_lot", tiebreaker)
        part_col = self.hot.part
        rows = rows.withColumns(
            {"_place": when(self.hot.is_hot(), sort_key), part_col: lit(0)}
        )
        bounds_type = ArrayType(rows.schema["_place"].dataType)
        # Use one projection per level of the search tree. A loop inside a higher-order function
        # would run in interpreted mode, where struct comparisons are very slow.
        for bit in reversed(range(len(bounds).bit_length())):
            stride = 1 << bit
            pivots_json = lit(json.dumps(bounds[stride - 1 :: 2 * stride]))
            pivot = get(
                from_json(pivots_json, bounds_type, _LOSSLESS_JSON_OPTIONS), part_col
            )
            branch = when(pivot <= col("_place"), 1).otherwise(0)
            rows = rows.withColumn(part_col, col(part_col) * 2 + branch)
        # The explode blocks predicate pushdown: a filter on the result pushed through these
        # projections would double in size at each level.
        return rows.drop("_place").withColumn(part_col, explode(array(part_col)))


def _all_distinct(sorted_points: Sequence[dict]) -> bool:
    return all(previous != current for previous, current in pairwise(sorted_points))

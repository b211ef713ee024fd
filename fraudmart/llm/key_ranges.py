"""Deterministic range partitioning with accessible partition bounds.

Spark's built-in range partitioner samples differently on every run and does not expose its bounds.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_sort,
    col,
    collect_set,
    from_json,
    get,
    lit,
    to_json,
    transform,
    when,
    xxhash64,
)
from pyspark.sql.types import ArrayType

from fraudmart.llm.samples import is_sampled

_SAMPLES_PER_RANGE = 32


@dataclass(frozen=True)
class RangePartitioner:
    """Zero-indexed key ranges. ``bounds`` holds the inclusive upper bound of all but the last."""

    bounds: Column
    count: int

    @classmethod
    def of(cls, rows: DataFrame, max_partitions: int) -> RangePartitioner:
        """Build a partitioner with up to ``max_partitions`` ranges of roughly equal weight.

        ``rows`` must have a struct ``key`` column and a ``weight`` column. Keys are sampled by
        hash, about 32 per range, and every bound is an existing key.
        """
        total_weight = rows.agg(F.sum("weight")).first()[0] or 1
        probability = col("weight") * (
            max_partitions * _SAMPLES_PER_RANGE / total_weight
        )
        sampled = rows.filter(is_sampled(xxhash64("key"), probability))
        sorted_json_keys = transform(
            array_sort(collect_set("key")), lambda key: to_json(key)
        )
        keys = sampled.agg(sorted_json_keys).first()[0]
        split_points = sorted(
            {len(keys) * i // max_partitions for i in range(max_partitions)} - {0}
        )
        bounds_json = "[" + ",".join(keys[point - 1] for point in split_points) + "]"
        bounds = from_json(lit(bounds_json), ArrayType(rows.schema["key"].dataType))
        return cls(bounds, len(split_points) + 1)

    def number(self, key: Column) -> Column:
        """Return the partition index of ``key`` using binary search over the bounds."""
        steps = [1 << bit for bit in reversed(range(self.count.bit_length()))]

        def advance(low: Column, step: Column) -> Column:
            return when(get(self.bounds, low + step - 1) < key, low + step).otherwise(
                low
            )

        return aggregate(lit(steps), lit(0), advance)

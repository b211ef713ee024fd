"""Deterministic hash-based sampling of training data, without sorting or collecting the full table."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import approx_count_distinct, col, lit, pmod, xxhash64

from fraudmart.llm.tasks import materialize_and_cleanup

_NUM_HASH_BUCKETS = 1 << 52


def is_sampled(hash_col: Column, fraction: Column | float) -> Column:
    """Return whether ``hash_col`` falls within the given ``fraction`` of the hash space."""
    return pmod(hash_col, lit(_NUM_HASH_BUCKETS)) < fraction * _NUM_HASH_BUCKETS


def sample_by_hash(rows: DataFrame, limit: int, *key_cols: str) -> DataFrame:
    """Return a materialized sample of up to ``limit`` rows, deduplicated on ``key_cols``.

    The hash of the key columns is added as the ``lot`` column.
    """
    rows = rows.withColumn("lot", xxhash64(*key_cols))
    (num_keys,) = rows.agg(approx_count_distinct("lot")).first()
    oversampled = rows.filter(
        is_sampled(col("lot"), 2 * limit / max(num_keys, 1))
    ).dropDuplicates(["lot"])
    return materialize_and_cleanup(oversampled.orderBy("lot").limit(limit))

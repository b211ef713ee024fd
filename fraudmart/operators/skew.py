"""Hot key detection and salting to spread skewed data over many tasks.

Hot keys are detected from a small random sample, the way a range partitioner finds its bounds. The
sample only affects partitioning. Every row is processed, and results never depend on the sample.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    col,
    explode,
    lit,
    pmod,
    sequence,
    spark_partition_id,
    when,
)

from fraudmart.runtime import materialize

# Session setting: a key with fewer rows than this is never worth splitting.
MIN_HOT_ROWS_SETTING = "spark.fraudmart.hotKey.minRows"
MIN_HOT_ROWS = 50_000
# Sampled rows needed for a key to count as hot, and sampled rows per part when it is split.
SAMPLES_PER_HOT_KEY = 128
SAMPLES_PER_PART = 32

MAX_BROADCAST_ROWS = 100_000

# Session setting: the number of keys one task may hold in memory when filtering a table by key.
KEYS_PER_TASK_SETTING = "spark.fraudmart.keyFilter.taskKeys"
KEYS_PER_TASK = 250_000

# Session setting: the minimum row count at which a prefilter pass is worth its cost.
MIN_PREFILTER_ROWS_SETTING = "spark.fraudmart.screening.minRows"
MIN_PREFILTER_ROWS = 50_000


def hot_key_sample_rate(rows: DataFrame, row_count: int | None = None) -> float:
    """Return the sampling fraction needed to detect hot keys, or 0 if no key can be hot.

    A key is hot if it exceeds both the configured minimum and the average shuffle partition size.
    The sample size therefore scales with the number of partitions, not with the row count.
    """
    conf = rows.sparkSession.conf
    row_count = rows.count() if row_count is None else row_count
    rows_per_task = row_count / int(conf.get("spark.sql.shuffle.partitions"))
    hot_threshold = max(
        int(conf.get(MIN_HOT_ROWS_SETTING, str(MIN_HOT_ROWS))), rows_per_task
    )
    return (
        min(1.0, SAMPLES_PER_HOT_KEY / hot_threshold)
        if row_count > hot_threshold
        else 0.0
    )


@dataclass(frozen=True)
class RowSample:
    """A random sample of a table, taken at its ``hot_key_sample_rate``."""

    rows: DataFrame
    rate: float

    @classmethod
    def of(cls, table: DataFrame, row_count: int | None = None) -> RowSample:
        rate = hot_key_sample_rate(table, row_count)
        return cls(table.sample(rate, seed=1), rate)

    def stored(self) -> RowSample:
        """Materialize the sample so that it can be reused without rescanning the table."""
        return RowSample(materialize(self.rows), self.rate) if self.rate else self


@dataclass(frozen=True)
class HotKeys:
    """The values of one column that are too frequent for one task. May include null."""

    key: str
    values: tuple[str | None, ...] = ()
    parts: int = 1

    @classmethod
    def find(cls, rows: DataFrame, key: str, row_count: int | None = None) -> HotKeys:
        """Detect hot keys by sampling ``rows``, which should be cheap to scan, such as a table."""
        return cls.among(RowSample.of(rows.select(key), row_count), key)

    @classmethod
    def among(cls, sample: RowSample, key: str) -> HotKeys:
        if not sample.rate:
            return cls(key)
        key_counts = sample.rows.groupBy(key).count()
        hot_counts = dict(
            key_counts.filter(col("count") >= SAMPLES_PER_HOT_KEY).collect()
        )
        return cls(
            key,
            tuple(hot_counts),
            max(hot_counts.values(), default=0) // SAMPLES_PER_PART + 1,
        )

    @property
    def part(self) -> str:
        """Name of the salt column that numbers a hot key's parts; other keys always use part 0."""
        return f"_{self.key}_part"

    @property
    def grouping(self) -> list[str]:
        """The columns to shuffle by."""
        return [self.key, self.part] if self.values else [self.key]

    def is_hot(self) -> Column:
        """Return a predicate that matches rows with a hot key and never evaluates to null."""
        key = col(self.key)
        is_hot_value = key.isin([value for value in self.values if value is not None])
        return (
            (key.isNull() | is_hot_value)
            if None in self.values
            else (key.isNotNull() & is_hot_value)
        )

    def salt(self, rows: DataFrame, *hash_cols: str) -> DataFrame:
        """Salt the rows of hot keys with a hash of ``hash_cols``.

        The input partition id is hashed too, which spreads exact duplicates and, unlike a random
        number, is stable across task retries. Rows that are already salted keep their salt, so a
        join after a window over the same key needs no further shuffle.
        """
        if not self.values or self.part in rows.columns:
            return rows
        salt_value = pmod(F.hash(spark_partition_id(), *hash_cols), lit(self.parts))
        return rows.withColumn(self.part, when(self.is_hot(), salt_value).otherwise(0))

    def join(
        self,
        rows: DataFrame,
        other: DataFrame,
        how: str,
        condition: Column | None = None,
    ) -> DataFrame:
        """Join salted ``rows`` on the key, replicating ``other``'s hot-key rows to every part.

        ``how`` is inner, left, semi or anti.
        """
        if self.values:
            max_salt = when(self.is_hot(), self.parts - 1).otherwise(0)
            other = other.withColumn(self.part, explode(sequence(lit(0), max_salt)))
        key_aliases = {name: f"_other_{name}" for name in self.grouping}
        join_conditions = [
            col(left) == col(right) for left, right in key_aliases.items()
        ]
        if condition is not None:
            join_conditions.append(condition)
        return rows.join(
            other.withColumnsRenamed(key_aliases), join_conditions, how
        ).drop(*key_aliases.values())


def salted_join(rows: DataFrame, other: DataFrame, key: str, how: str) -> DataFrame:
    """Join a stored table to ``other`` on ``key``, salting the table's hot keys."""
    hot_keys = HotKeys.find(rows, key)
    return hot_keys.join(hot_keys.salt(rows, *rows.columns), other, how).drop(
        hot_keys.part
    )


def prepare_for_skew_join(lookup: DataFrame, key: str) -> DataFrame:
    """Prepare an aggregate by ``key`` for a join on ``key`` whose other side may be skewed.

    Adaptive query execution splits a skewed join only if both sides come directly from a shuffle.
    An aggregate is already partitioned by its key, so the key is recomputed to force a shuffle.
    """
    return lookup.withColumn(key, explode(array(key)))


def broadcast_if_small(lookup: DataFrame) -> DataFrame:
    """Count a narrow DataFrame and add a broadcast hint if it is within ``MAX_BROADCAST_ROWS``."""
    return broadcast(lookup) if lookup.count() <= MAX_BROADCAST_ROWS else lookup


def prepare_semi_join_keys(keys: DataFrame, max_key_count: int) -> DataFrame:
    """Prepare up to ``max_key_count`` distinct keys for a semi join that streams the probe side.

    Small key sets are broadcast. Larger ones are repartitioned for a shuffle hash join with a
    bounded hash table per task. Neither strategy sorts or buffers the rows being filtered.
    """
    conf = keys.sparkSession.conf
    keys_per_task = int(conf.get(KEYS_PER_TASK_SETTING, str(KEYS_PER_TASK)))
    if max_key_count <= keys_per_task:
        return broadcast(keys)
    num_partitions = max(
        int(conf.get("spark.sql.shuffle.partitions")),
        max_key_count // keys_per_task + 1,
    )
    return keys.repartition(num_partitions, *keys.columns).hint("shuffle_hash")


def filter_by_keys(rows: DataFrame, keys: DataFrame) -> DataFrame:
    """Return the rows whose key is in ``keys``, which should be columns of a stored table."""
    distinct_keys = keys.distinct()
    matched_df = rows.join(
        prepare_semi_join_keys(distinct_keys, distinct_keys.count()),
        keys.columns,
        "left_semi",
    )
    return matched_df.select(*rows.columns)


def should_prefilter(rows: DataFrame) -> bool:
    """Return whether a table is large enough for a prefilter pass to save time."""
    min_rows = rows.sparkSession.conf.get(
        MIN_PREFILTER_ROWS_SETTING, str(MIN_PREFILTER_ROWS)
    )
    return rows.count() >= int(min_rows)

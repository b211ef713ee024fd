"""Tests that compare the array helpers with reference implementations."""

import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import col, floor, lit, sqrt, struct

from fraudmart.llm.arrays import RaggedArray, build_shingle_sets, hash_words
from fraudmart.llm.key_ranges import RangePartitioner
from fraudmart.llm.optimize import minimize
from fraudmart.llm.tasks import map_groups
from tests.llm import plain
from tests.support.compare import collect_multiset, collect_rows

TEXTS_STRATEGY = st.lists(
    st.none() | st.text("ab\x00é \n\x0b\x1c", max_size=40), max_size=6
)


@settings(deadline=None, database=None)
@given(TEXTS_STRATEGY, st.integers(1, 5))
def test_hashed_shingle_overlap_matches_reference(texts, width):
    array = pa.array(["sliced off", *texts], pa.string())[1:]
    hashed_sets = build_shingle_sets(hash_words(RaggedArray.of_bytes(array)), width)
    expected_sets = [plain.shingles(text, width) for text in texts]
    for i, left in enumerate(expected_sets):
        for j, right in enumerate(expected_sets):
            assert len(np.intersect1d(hashed_sets[i], hashed_sets[j])) == len(
                left & right
            )


def test_long_word_hashes_depend_on_every_byte_and_its_position():
    words = ["a" * position + "b" + "a" * (40 - position) for position in range(41)]
    hashes = hash_words(RaggedArray.of_bytes(pa.array([" ".join(words * 2)]))).values
    assert len(set(hashes)) == 41 and (hashes[:41] == hashes[41:]).all()


def test_minimize_solves_least_squares():
    rng = np.random.default_rng(0)
    inputs = rng.normal(size=(50, 5)) * [1, 2, 5, 10, 30]
    targets = rng.normal(size=50)

    def loss_and_gradient(weights):
        residuals = inputs @ weights - targets
        return residuals @ residuals / 2, residuals @ inputs

    assert np.allclose(
        minimize(loss_and_gradient, 5), np.linalg.lstsq(inputs, targets)[0], atol=1e-4
    )


def test_map_groups_does_not_split_groups_across_batches(spark):
    df = spark.range(3000).select(
        floor(sqrt("id")).alias("key"), lit("text").alias("text")
    )

    def count_by_key(batch):
        return np.unique(batch["key"].to_numpy(), return_counts=True)

    counts_df = map_groups(
        df, "key", "text", count_by_key, "key long, rows long", limit=2000
    )
    assert collect_multiset(counts_df) == collect_multiset(df.groupBy("key").count())


def test_key_ranges_are_ordered_balanced_and_independent_of_input_partitioning(spark):
    def assign_ranges(num_partitions):
        key = struct((col("id") * (1 << 50) + 1).alias("id")).alias("key")
        df = spark.range(-2000, 2000, 1, num_partitions).select(
            key, lit(1).alias("weight")
        )
        return sorted(
            collect_rows(
                df.select("key.id", RangePartitioner.of(df, 5).number(col("key")))
            )
        )

    range_ids = [range_id for _, range_id in assign_ranges(1)]
    assert (
        range_ids == sorted(range_ids)
        and np.bincount(range_ids).min() > 400
        and range_ids[-1] == 4
    )
    assert assign_ranges(7) == assign_ranges(1)

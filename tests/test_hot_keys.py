"""Tests that skew-aware operators split hot keys and match brute-force results."""

from collections import Counter, defaultdict
from datetime import datetime, timedelta
from itertools import accumulate
from random import Random

import pytest
from pyspark.sql.functions import col, isnotnull, lit, when, zeroifnull

from fraudmart.analytics.portfolio import get_active_cards
from fraudmart.fraud.report import classify
from fraudmart.operators.cuts import SplitPoints
from fraudmart.operators.sequence import KeyedSequence
from fraudmart.operators.skew import (
    SAMPLES_PER_HOT_KEY,
    HotKeys,
    hot_key_sample_rate,
    salted_join,
    prepare_for_skew_join,
)
from fraudmart.operators.trailing import add_trailing_sums
from fraudmart.plans.catalog import load_reference_sql
from fraudmart.runtime import materialize, create_small_df
from fraudmart.schemas import LONG, TEXT, TIMESTAMP, schema
from tests.support.bank import client, make_history_row
from tests.support.compare import collect_multiset, collect_rows
from tests.support.plans import plan_of
from tests.support.session import settings

pytestmark = pytest.mark.usefixtures("cluster_like")

ROW_SCHEMA = schema(key=TEXT, at=TIMESTAMP, value=LONG)
START_TIME = datetime(2024, 2, 29, 23)


def generate_random_rows(distribution: str) -> list[tuple]:
    rng = Random(distribution)
    keys = ["hot"] * 12 + ["warm"] * 6 + [None] * 6 + list("abcd")
    rows = [
        (rng.choice(keys), START_TIME + timedelta(seconds=rng.randrange(9000)), value)
        for value in rng.choices([None, *range(20)], k=1500)
    ]
    if distribution == "one instant":
        return [(key, START_TIME, i) for i, (key, _, _) in enumerate(rows)]
    return rows + [("hot", START_TIME + timedelta(hours=1), 7)] * (
        800 if distribution == "copies" else 0
    )


@pytest.fixture(params=["spread", "one instant", "copies"])
def data(request, spark):
    rows = generate_random_rows(request.param)
    return rows, materialize(create_small_df(spark, rows, ROW_SCHEMA))


def group_sorted_rows_by_key(rows) -> dict:
    rows_by_key = defaultdict(list)
    for row in sorted(rows, key=lambda row: (row[1], row[2] is None, row[2] or 0)):
        rows_by_key[row[0]].append(row)
    return rows_by_key


def assert_neighbor_rows(sequence, rows, df, complete=False):
    offsets = (-3, -1, 2, 3)
    columns = {f"at_{n + 3}": ("value", n) for n in offsets}
    shifted_df = sequence.shift(df, columns, complete=complete)
    expected = Counter(
        (
            *row,
            *[
                group[i + n][2] if key and 0 <= i + n < len(group) else None
                for n in offsets
            ],
        )
        for key, group in group_sorted_rows_by_key(rows).items()
        for i, row in enumerate(group)
    )
    assert collect_multiset(shifted_df.drop(sequence.hot.part)) == expected
    return shifted_df


@pytest.mark.parametrize("complete", [False, True])
def test_shift_crosses_split_points_and_bounds_partition_size(data, complete):
    rows, df = data
    sequence = KeyedSequence.plan(df, "key", ["at", "value"])
    assert "hot" in sequence.hot.values and "a" not in sequence.hot.values
    assert bool(sequence.cuts.margins) != sequence.cuts.has_mass_ties
    shifted_df = assert_neighbor_rows(sequence, rows, df, complete)
    assert (
        max(collect_multiset(shifted_df, *sequence.hot.grouping).values())
        < len(rows) / 6
    )


def test_shift_crosses_single_row_and_empty_partitions(spark):
    rows = generate_random_rows("spread")
    df = create_small_df(spark, rows, ROW_SCHEMA)
    split_points = [
        {
            "key": "hot",
            "at_is_null": False,
            "at": f"{START_TIME + timedelta(seconds=offset)}.000000",
        }
        for offset in range(0, 9000, 10)
    ]
    hot_keys = HotKeys("key", ("hot",), len(split_points) + 1)
    sequence = KeyedSequence(
        ("at", "value"), SplitPoints(hot_keys, ("at",), tuple(split_points))
    )
    shifted_df = assert_neighbor_rows(sequence, rows, df)
    assert len(collect_multiset(shifted_df, sequence.hot.part)) > 300


def test_partition_lookup_is_not_inlined_into_filters(spark):
    df = materialize(create_small_df(spark, generate_random_rows("spread"), ROW_SCHEMA))
    sequence = KeyedSequence.plan(df, "key", ["at", "value"])
    shifted_df = sequence.shift(df, {"next": ("value", 1)}, complete=True)
    plan = plan_of(sequence.running_sum(shifted_df, number=lit(1)))
    assert not [
        line for line in plan.splitlines() if "Filter" in line and "_lot" in line
    ]


def test_running_aggregates_carry_across_split_points(data):
    rows, df = data
    rows, df = [row for row in rows if row[0]], df.filter(isnotnull("key"))
    sequence = KeyedSequence.plan(df, "key", ["at", "value"])
    value = zeroifnull("value")
    result_df = sequence.running_sum(df, total=value)
    result_df = sequence.least_from_here(
        sequence.greatest_so_far(result_df, peak=value), floor=value
    )
    expected = Counter()
    for group in group_sorted_rows_by_key(rows).values():
        values = [row[2] or 0 for row in group]
        suffix_mins = list(accumulate(reversed(values), min))[::-1]
        for row, *aggregates in zip(
            group, accumulate(values), accumulate(values, max), suffix_mins
        ):
            expected[*row, *aggregates] += 1
    assert (
        collect_multiset(result_df, *ROW_SCHEMA.names, "total", "peak", "floor")
        == expected
    )


def test_trailing_sums_match_brute_force(data):
    rows, df = data
    rows, df = [row for row in rows if row[0]], df.filter(isnotnull("key"))
    sums = {"count": (lit(1), 60), "total": (zeroifnull("value"), 1800)}
    row_counts = Counter(rows)

    def get_window_values(row, window_seconds):
        start = row[1] - timedelta(seconds=window_seconds)
        return [
            (value or 0, count)
            for (key, timestamp, value), count in row_counts.items()
            if key == row[0] and start < timestamp <= row[1]
        ]

    expected = {
        (
            *row,
            sum(n for _, n in get_window_values(row, 60)),
            sum(v * n for v, n in get_window_values(row, 1800)),
        ): count
        for row, count in row_counts.items()
    }
    assert collect_multiset(add_trailing_sums(df, "key", "at", sums)) == expected


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_salted_join_matches_plain_join(spark, how):
    left_df = create_small_df(spark, generate_random_rows("copies"), ROW_SCHEMA)
    notes = [("hot", "x"), ("hot", "y"), ("a", "z"), (None, "never")]
    right_df = create_small_df(spark, notes, schema(key=TEXT, note=TEXT))
    assert collect_multiset(
        salted_join(left_df, right_df, "key", how)
    ) == collect_multiset(left_df.join(right_df, "key", how))


def test_salting_distributes_duplicate_rows(spark):
    df = spark.range(0, 4000, numPartitions=16).select(lit("hot").alias("key"))
    hot_keys = HotKeys.find(df, "key")
    assert max(collect_multiset(hot_keys.salt(df, "key")).values()) <= 1000


def test_aqe_splits_skewed_join_with_prepared_aggregate(spark):
    df = spark.range(0, 20_000, numPartitions=8).withColumn(
        "key", when(col("id") % 10 > 0, 0).otherwise(col("id"))
    )
    skew_conf = {
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "1k",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "1k",
    }
    with settings(spark, skew_conf):
        joined_df = df.join(
            prepare_for_skew_join(df.groupBy("key").count(), "key"), "key"
        )
        assert len(collect_rows(joined_df)) == 20_000
    assert "skew=true" in joined_df._jdf.queryExecution().executedPlan().toString()


def test_hot_key_threshold_matches_task_size_at_high_partition_counts(spark):
    with settings(spark, {"spark.sql.shuffle.partitions": "200000"}):
        rate = hot_key_sample_rate(spark.range(1), row_count=10**12)
    assert SAMPLES_PER_HOT_KEY / rate == pytest.approx(5_000_000)


def test_trailing_sums_scan_input_once_without_hot_keys(spark):
    df = materialize(
        create_small_df(
            spark, [(str(key), START_TIME, 1) for key in range(500)], ROW_SCHEMA
        )
    )
    assert (
        plan_of(add_trailing_sums(df, "key", "at", {"n": (lit(1), 60)})).count(
            "FileScan"
        )
        == 1
    )

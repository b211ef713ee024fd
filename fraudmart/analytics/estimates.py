"""Approximate aggregations using sketches whose size is bounded regardless of row count."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    inline,
    lit,
    percentile_approx,
    struct,
    try_divide,
    when,
    xxhash64,
)

from fraudmart.functions.times import transaction_day, week_start
from fraudmart.operators.frames import having

# 2**14 registers: a standard error of 0.8% in at most 16 KiB. Small sets stay nearly exact.
SKETCH_PRECISION = 14
# The rank error of a quantile is at most 1 / QUANTILE_ACCURACY of the group's row count.
QUANTILE_ACCURACY = 5000
QUANTILES = {"p50": 0.5, "p90": 0.9, "p99": 0.99}


def build_daily_card_sketches(transactions: DataFrame) -> DataFrame:
    """Compute the transaction count and a HyperLogLog sketch of cards per terminal and day."""
    return (
        having(transactions, "terminal", "card_num", "trans_date")
        .groupBy("terminal", transaction_day().alias("trans_day"))
        .agg(
            count("*").alias("transaction_count"),
            hll_sketch_agg(xxhash64("card_num"), SKETCH_PRECISION).alias("cards"),
        )
    )


def estimate_weekly_active_cards(sketches: DataFrame) -> DataFrame:
    """Estimate distinct cards per terminal and week by merging the daily sketches."""
    return sketches.groupBy(
        "terminal", week_start(col("trans_day")).alias("week_start")
    ).agg(
        F.sum("transaction_count").alias("transaction_count"),
        hll_sketch_estimate(hll_union_agg("cards")).alias("card_estimate"),
    )


def estimate_amount_quantiles(transactions: DataFrame) -> DataFrame:
    """Estimate the median and upper quantiles of the amount per operation type and result."""
    percentiles = percentile_approx("amt", list(QUANTILES.values()), QUANTILE_ACCURACY)
    return (
        having(transactions, "amt")
        .groupBy("oper_type", "oper_result")
        .agg(
            count("*").alias("row_count"),
            *[percentiles[index].alias(name) for index, name in enumerate(QUANTILES)],
        )
    )


def find_heavy_hitters(transactions: DataFrame, min_share: float = 0.005) -> DataFrame:
    """Find cards and terminals that account for at least ``min_share`` of all rows.

    A frequent-items sketch of a few hundred counters selects candidates with no false negatives.
    Only the candidates are then counted, so the long tail of keys is never shuffled.
    """
    key_columns = {"card": "card_num", "terminal": "terminal"}
    candidates = transactions.freqItems(
        list(key_columns.values()), support=0.8 * min_share
    ).first()
    key_structs = [
        struct(
            lit(kind).alias("key_kind"),
            when(col(column).isin(values), col(column)).alias("key_value"),
        )
        for (kind, column), values in zip(key_columns.items(), candidates)
    ]
    return (
        having(transactions.select(inline(array(*key_structs))), "key_value")
        .groupBy("key_kind", "key_value")
        .agg(count("*").alias("row_estimate"))
        .filter(try_divide("row_estimate", lit(transactions.count())) >= min_share)
    )

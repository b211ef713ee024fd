"""Card activity analytics: transaction sequences, velocity features and common purchase points."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, coalesce, col, count, count_if, lit

from fraudmart.fraud.enrichment import build_card_sequence
from fraudmart.functions.times import interval_to_minutes, seconds_interval
from fraudmart.functions.values import is_true
from fraudmart.operators.frames import having
from fraudmart.operators.skew import salted_join
from fraudmart.operators.trailing import add_trailing_sums
from fraudmart.schemas import AMOUNT_TOTAL, REJECT

MINUTE, HOUR, DAY = 60, 3600, 86400


def number_card_transactions(transactions: DataFrame) -> DataFrame:
    """Number each card's transactions in time order and add the minutes until the next one."""
    sequence = build_card_sequence(transactions)
    df = having(transactions, "card_num", "trans_date")
    df = sequence.shift(df, {"next_trans_date": ("trans_date", 1)}, complete=True)
    gap_minutes = interval_to_minutes(col("next_trans_date") - col("trans_date"))
    return sequence.running_sum(df, seq_no=lit(1)).select(
        "card_num",
        "seq_no",
        "trans_id",
        "trans_date",
        "amt",
        gap_minutes.alias("minutes_to_next"),
    )


def compute_velocity_features(transactions: DataFrame) -> DataFrame:
    """Compute trailing 20-minute, 1-hour and 24-hour card aggregates for each transaction."""
    one = lit(1)
    amount = coalesce("amt", lit(0))
    reject_flag = col("oper_result").eqNullSafe(REJECT).cast("int")
    feature_specs = {
        "rejects_20m": (reject_flag, 20 * MINUTE),
        "count_1h": (one, HOUR),
        "amt_1h": (amount, HOUR),
        "count_24h": (one, DAY),
        "amt_24h": (amount, DAY),
    }
    df = having(transactions, "card_num", "trans_date")
    return (
        add_trailing_sums(df, "card_num", "trans_date", feature_specs)
        .withColumns(
            {name: col(name).cast(AMOUNT_TOTAL) for name in ("amt_1h", "amt_24h")}
        )
        .select("trans_id", "card_num", "trans_date", *feature_specs)
    )


def find_common_purchase_points(
    labelled_df: DataFrame, lookback_days: int = 14, min_victims: int = 2
) -> DataFrame:
    """Find terminals that several cards used shortly before their first confirmed fraud."""
    df = having(labelled_df, "card_num", "trans_date")
    victims = (
        df.filter("fraud_verdict")
        .groupBy("card_num")
        .agg(F.min("trans_date").alias("fraud_at"))
    )
    visits = having(df, "terminal").select("card_num", "terminal", "trans_date")
    lead_time = col("fraud_at") - col("trans_date")
    is_exposed = is_true(
        (lead_time > seconds_interval(0))
        & (lead_time <= seconds_interval(lookback_days * DAY))
    )
    return (
        salted_join(visits, victims, "card_num", "left")
        .groupBy("terminal", "card_num")
        .agg(bool_or(is_exposed).alias("exposed"))
        .groupBy("terminal")
        .agg(count_if("exposed").alias("victim_cards"), count("*").alias("all_cards"))
        .filter(col("victim_cards") >= min_victims)
        .withColumn("victim_share", col("victim_cards") / col("all_cards"))
    )

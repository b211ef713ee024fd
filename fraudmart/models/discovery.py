"""Discover short, readable rules for confirmed fraud that the existing rules miss.

A candidate rule is a conjunction of up to three ``CANDIDATE_CONDITIONS``. Transactions are first
aggregated by *pattern*, the bitmask of the conditions they meet, and the search runs on the counts.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_count,
    col,
    count_if,
    desc,
    explode,
    expr,
    lit,
    try_divide,
    zeroifnull,
)

from fraudmart.fraud.enrichment import Enricher, get_lag_lead_columns
from fraudmart.fraud.rules import DEFAULT_RULES, Rules
from fraudmart.functions.times import start_of_day
from fraudmart.models.signals import OPERATION_TYPES, build_transaction_features
from fraudmart.runtime import materialize, create_small_df
from fraudmart.schemas import INT, LONG, TEXT, schema

# SQL predicates over transaction features and cardholder columns; at most 63, one per mask bit.
CANDIDATE_CONDITIONS = (
    *(f"oper_type = '{oper_type}'" for oper_type in OPERATION_TYPES),
    "oper_type IN ('WITHDRAW', 'TRANSFER')",
    "oper_result = 'SUCCESS'",
    "oper_result = 'REJECT'",
    *(
        f"terminal_type = '{terminal_type}'"
        for terminal_type in ("ATM", "KIOSK", "WEB")
    ),
    "hour < 6",
    "hour >= 22",
    *(f"amt < {limit}" for limit in (30, 100)),
    *(f"amt >= {limit}" for limit in (1000, 5000, 20000)),
    *(f"amount_ratio >= {ratio}" for ratio in (2, 5, 10)),
    "amount_ratio < 0.1",
    *(f"minutes_since_last < {limit}" for limit in (2, 10, 60)),
    *(f"recent_operations >= {count}" for count in (2, 3)),
    *(f"recent_rejects >= {count}" for count in (1, 2)),
    "city_changed",
    "amount_fell",
    "client_id IS NULL",
    "cards_deleted_flg = '1'",
)
# Minimum true positives minus false positives that a rule must reach on reviewed rows.
MIN_GAIN = 3


def get_unflagged_transactions(
    enricher: Enricher, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Return the transactions that no rule flags, with every column a candidate rule can use."""
    df = build_transaction_features(enricher, also=get_lag_lead_columns(rules.rejects))
    df = enricher.by_card(df, enricher.spans.holders(with_blacklist=True))
    return df.filter(rules.event_type().isNull())


def count_patterns(rows: DataFrame, cutoff: date) -> DataFrame:
    """Count unflagged rows per pattern, splitting verdicts into train and holdout at ``cutoff``."""
    pattern = " + ".join(
        f"IF({condition}, {1 << bit}L, 0L)"
        for bit, condition in enumerate(CANDIDATE_CONDITIONS)
    )
    is_train = col("trans_date") < start_of_day(cutoff)
    verdict = col("fraud_verdict")
    return materialize(
        rows.groupBy(expr(pattern).alias("pattern")).agg(
            F.count("*").alias("alert_count"),
            count_if(is_train & verdict.isNotNull()).alias("train_reviewed"),
            count_if(is_train & verdict).alias("train_confirmed"),
            count_if(~is_train & verdict.isNotNull()).alias("holdout_reviewed"),
            count_if(~is_train & verdict).alias("holdout_confirmed"),
        )
    )


def _matches_rule(rule: Column | int) -> Column:
    return col("pattern").bitwiseAND(rule) == rule


def _find_best_rule(uncovered_df: DataFrame) -> int | None:
    """Return the mask of the rule with the highest gain, preferring shorter rules on ties."""
    bits = expr(
        f"transform(sequence(0, {len(CANDIDATE_CONDITIONS) - 1}), bit -> shiftleft(1L, bit))"
    )
    candidates_df = uncovered_df.filter(col("train_reviewed") > 0).select(
        F.filter(bits, _matches_rule).alias("met"),
        (2 * col("train_confirmed") - col("train_reviewed")).alias("gain"),
    )
    candidates_df = candidates_df.withColumn("first", explode("met"))
    # Enumerate bits in ascending order; repeating the last bit encodes a shorter rule.
    for prev_col, next_col in [("first", "second"), ("second", "third")]:
        candidates_df = candidates_df.withColumn(next_col, explode("met")).filter(
            col(next_col) >= col(prev_col)
        )
    rule = col("first").bitwiseOR(col("second")).bitwiseOR(col("third"))
    best = (
        candidates_df.filter(
            (col("first") < col("second")) | (col("second") == col("third"))
        )
        .groupBy(rule.alias("rule"))
        .agg(F.sum("gain").alias("gain"))
        .filter(col("gain") >= MIN_GAIN)
        .orderBy(desc("gain"), bit_count("rule"), "rule")
        .first()
    )
    return best.rule if best else None


def discover_rules(pattern_counts_df: DataFrame, max_rules: int = 5) -> DataFrame:
    """Greedily select rules, each on the patterns that earlier rules leave uncovered.

    Selection uses only the training verdicts. Each rule is evaluated independently and reported
    with the number of alerts it would add and its precision and recall on the holdout verdicts.
    """
    masks: list[int] = []
    uncovered_df = pattern_counts_df
    while len(masks) < max_rules and (mask := _find_best_rule(uncovered_df)):
        masks.append(mask)
        uncovered_df = uncovered_df.filter(~_matches_rule(mask))

    def mask_to_sql(mask: int) -> str:
        return " AND ".join(
            condition
            for bit, condition in enumerate(CANDIDATE_CONDITIONS)
            if mask >> bit & 1
        )

    rules_df = create_small_df(
        pattern_counts_df.sparkSession,
        [(mask, rule_no, mask_to_sql(mask)) for rule_no, mask in enumerate(masks, 1)],
        schema(mask=LONG, rule_no=INT, rule=TEXT),
    )
    count_cols = pattern_counts_df.columns[1:]
    (missed_fraud_count,) = pattern_counts_df.agg(
        zeroifnull(F.sum("holdout_confirmed"))
    ).first()
    rule_counts_df = (
        pattern_counts_df.withColumn("mask", explode(lit(masks).cast("array<long>")))
        .filter(_matches_rule(col("mask")))
        .groupBy("mask")
        .agg(*[F.sum(name).alias(name) for name in count_cols])
    )
    return rules_df.join(rule_counts_df, "mask").select(
        "rule_no",
        "rule",
        *count_cols,
        try_divide("holdout_confirmed", "holdout_reviewed").alias("holdout_precision"),
        try_divide("holdout_confirmed", lit(missed_fraud_count)).alias(
            "holdout_recall"
        ),
    )

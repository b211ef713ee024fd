"""Backtest the fraud rules against investigators' verdicts. Requires a ``fraud_verdict`` column."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import replace

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    count,
    count_distinct,
    count_if,
    inline,
    isnotnull,
    lit,
    struct,
    try_divide,
    when,
)

from fraudmart.fraud.enrichment import Enricher, get_lag_lead_columns
from fraudmart.fraud.rules import DEFAULT_RULES, Rules
from fraudmart.functions.values import is_true
from fraudmart.operators.frames import having
from fraudmart.runtime import create_small_df
from fraudmart.schemas import INT, TEXT, schema

THRESHOLDS_MINUTES = (5, 10, 20, 30, 60, 120)


def _verdict_count_columns() -> list[Column]:
    return [
        count("fraud_verdict").alias("reviewed_count"),
        count_if("fraud_verdict").alias("confirmed_count"),
    ]


def compute_rule_overlap(enricher: Enricher, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Count transactions and verdicts for each combination of conditions, ignoring rule priority."""
    conditions = {
        "expired_passport": rules.expired_passport(),
        "blacklisted": rules.blacklisted(),
        "expired_contract": rules.expired_contract(),
        "city_change": rules.city_change(),
        "amount_guessing": rules.amount_guessing(),
    }
    return (
        enricher.features(enricher.dated(), rules.rejects, with_blacklist=True)
        .groupBy(
            *[is_true(condition).alias(name) for name, condition in conditions.items()]
        )
        .agg(count("*").alias("transaction_count"), *_verdict_count_columns())
        .withColumn("confirmed_share", try_divide("confirmed_count", "reviewed_count"))
    )


def sweep_thresholds(
    enricher: Enricher,
    thresholds: Sequence[int] = THRESHOLDS_MINUTES,
    rules: Rules = DEFAULT_RULES,
) -> DataFrame:
    """Count hits for both sequence rules at each threshold (in minutes), using a single sort."""

    def build_conditions(minutes: int) -> dict[str, Column]:
        variant = replace(
            rules, city_seconds=60 * minutes, guessing_seconds=60 * minutes
        )
        return {
            "city_change": variant.city_change(),
            "amount_guessing": variant.amount_guessing(),
        }

    param_grid = {
        (name, minutes): condition
        for minutes in thresholds
        for name, condition in build_conditions(minutes).items()
    }
    param_schema = schema(rule_name=TEXT, limit_minutes=INT)
    matched_params = [
        when(condition, struct(lit(name), lit(minutes)).cast(param_schema))
        for (name, minutes), condition in param_grid.items()
    ]
    widest_conditions = build_conditions(max(thresholds))
    with_city = enricher.with_terminal(having(enricher.dated(), "card_num"))
    counts = (
        enricher.cards.shift(
            with_city, get_lag_lead_columns(rules.rejects), complete=True
        )
        .filter(widest_conditions["city_change"] | widest_conditions["amount_guessing"])
        .select("card_num", "fraud_verdict", inline(array(*matched_params)))
        .filter(isnotnull("rule_name"))
        .groupBy(*param_schema.names)
        .agg(
            count("*").alias("hit_count"),
            count_distinct("card_num").alias("card_count"),
            *_verdict_count_columns(),
        )
    )
    param_grid_df = create_small_df(counts.sparkSession, param_grid, param_schema)
    return param_grid_df.join(counts, param_schema.names, "left").fillna(0)

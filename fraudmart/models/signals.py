"""Point-in-time transaction features, computed without lookahead."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    exp,
    hour,
    isnotnull,
    lit,
    log1p,
    try_divide,
    when,
)

from fraudmart.fraud.enrichment import Enricher, get_lag_columns
from fraudmart.functions.times import interval_to_minutes, seconds_interval
from fraudmart.functions.values import is_true
from fraudmart.schemas import REJECT

# Values of oper_type that the models use as categories.
OPERATION_TYPES = ("PAYMENT", "WITHDRAW", "DEPOSIT", "TRANSFER", "REFUND")
_LOOKBACK_ROWS = 3


def log_amount() -> Column:
    """Return ``log1p`` of the absolute amount, treating a null amount as 0."""
    return log1p(F.abs(coalesce("amt", lit(0))))


def log_amount_millis() -> Column:
    """Return ``log_amount`` in integer thousandths, so that sums do not depend on row order."""
    return (log_amount() * 1000).cast("long")


def build_transaction_features(
    enricher: Enricher, also: Mapping[str, tuple[str, int]] | None = None
) -> DataFrame:
    """Enrich each dated transaction with its terminal and features from the card's history.

    Adds ``hour``, ``minutes_since_last``, ``recent_operations`` and ``recent_rejects`` (counted
    over the previous three operations, within the last hour), ``city_changed``, ``amount_fell`` and
    ``amount_ratio`` (relative to the card's typical amount so far). ``also`` specifies extra
    lag/lead columns to compute in the same sort.
    """
    df = enricher.with_terminal(enricher.dated(), "terminal_type")
    lag_cols = {**get_lag_columns(_LOOKBACK_ROWS), "last_city": ("terminal_city", -1)}
    df = enricher.cards.shift(df, {**lag_cols, **(also or {})}, complete=True)
    df = enricher.cards.running_sum(
        df, count_so_far=lit(1), level_so_far=log_amount_millis()
    )

    trans_time = col("trans_date")
    lags = range(1, _LOOKBACK_ROWS + 1)
    is_recent = {
        n: trans_time - col(f"lag_time_{n}") < seconds_interval(3600) for n in lags
    }
    is_rejected = {n: col(f"lag_oper_res_{n}") == REJECT for n in lags}
    prior_log_mean = try_divide(
        col("level_so_far") - log_amount_millis(), col("count_so_far") - 1
    )
    ratio = when(
        isnotnull("card_num"), exp((log_amount_millis() - prior_log_mean) / 1000)
    )
    return df.withColumns(
        {
            "hour": hour(trans_time),
            "minutes_since_last": interval_to_minutes(trans_time - col("lag_time_1")),
            "recent_operations": sum(is_true(is_recent[n]).cast("int") for n in lags),
            "recent_rejects": sum(
                is_true(is_recent[n] & is_rejected[n]).cast("int") for n in lags
            ),
            "city_changed": is_true(col("terminal_city") != col("last_city")),
            "amount_fell": is_true(col("amt") < col("lag_amt_1")),
            "amount_ratio": coalesce(ratio, lit(1.0)),
        }
    )

"""Unsupervised anomaly scoring of transactions against each card's history.

Feature probabilities are estimated per card and smoothed toward a global prior, so a new card
starts from the behaviour of all cards. The score sums the features' negative log-likelihood terms.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_position,
    coalesce,
    col,
    count,
    count_if,
    greatest,
    hour,
    least,
    lit,
    log,
    zeroifnull,
)

from fraudmart.fraud.enrichment import Enricher
from fraudmart.models.signals import OPERATION_TYPES, log_amount_millis
from fraudmart.operators.frames import having
from fraudmart.operators.skew import HotKeys
from fraudmart.runtime import run_concurrently, materialize
from fraudmart.schemas import REJECT, SUCCESS

# Weight of the global prior, as a pseudo-count of transactions per card.
PRIOR_WEIGHT = 10
# Prior probability that a card transacts in a city it has not been used in before.
NEW_CITY_SHARE = 0.02
# Bounds that prevent a single outlier amount from dominating the score.
MIN_VARIANCE = 0.05
MAX_AMOUNT_SURPRISE = 8.0

# Number of categories per feature. For "kind" and "result", category 0 means "other".
FEATURE_CARDINALITIES = {
    "time_of_day": 4,
    "kind": len(OPERATION_TYPES) + 1,
    "result": 3,
}


def extract_behaviour_features(enricher: Enricher) -> DataFrame:
    """Return the model features for transactions that have a card number and a timestamp."""

    def encode_category(column: str, categories: tuple[str, ...]) -> Column:
        position = array_position(lit(list(categories)), col(column))
        return coalesce(position, lit(0)).cast("int")

    return materialize(
        enricher.with_terminal(having(enricher.dated(), "card_num")).select(
            "trans_id",
            "trans_date",
            "card_num",
            coalesce("terminal_city", lit("")).alias("city"),
            log_amount_millis().alias("level"),
            (hour("trans_date") / 6).cast("int").alias("time_of_day"),
            encode_category("oper_type", OPERATION_TYPES).alias("kind"),
            encode_category("oper_result", (SUCCESS, REJECT)).alias("result"),
        )
    )


@dataclass(frozen=True)
class BehaviourModel:
    """Card behaviour profiles, stored under ``path`` as aggregates by card and by card and city."""

    spark: SparkSession
    path: str

    def learn(self, features: DataFrame) -> None:
        """Fit the model by aggregating and saving the output of ``extract_behaviour_features``."""
        log_amount = col("level")
        card_stats = features.groupBy("card_num").agg(
            count("*").alias("operations"),
            (F.sum(log_amount) / 1e3).alias("level_sum"),
            (
                F.sum((log_amount * log_amount).cast("decimal(20,0)")).cast("double")
                / 1e6
            ).alias("square_sum"),
            *[
                count_if(col(feature) == value).alias(f"{feature}_{value}")
                for feature, cardinality in FEATURE_CARDINALITIES.items()
                for value in range(cardinality)
            ],
        )
        city_counts = features.groupBy("card_num", col("city").alias("visited")).agg(
            count("*").alias("visits")
        )
        run_concurrently(
            self.spark,
            [
                lambda: card_stats.write.parquet(f"{self.path}/cards"),
                lambda: city_counts.write.parquet(f"{self.path}/cities"),
            ],
        )

    def score(self, features: DataFrame) -> DataFrame:
        """Score the features of training or later transactions; unseen cards use the global prior."""
        card_stats = self.spark.read.parquet(f"{self.path}/cards")
        city_counts = self.spark.read.parquet(f"{self.path}/cities")
        stat_columns = card_stats.columns[1:]
        totals = card_stats.agg(
            *[zeroifnull(F.sum(name)).alias(name) for name in stat_columns]
        ).first()
        priors = {
            name: (totals[name] + 1) / (totals.operations + 1) for name in stat_columns
        }

        def smoothed_mean(column: str, prior: float) -> Column:
            transaction_count = zeroifnull("operations")
            return (zeroifnull(column) + PRIOR_WEIGHT * prior) / (
                transaction_count + PRIOR_WEIGHT
            )

        means = {name: smoothed_mean(name, priors[name]) for name in stat_columns}
        probabilities = [
            array(*[means[f"{feature}_{value}"] for value in range(cardinality)])[
                col(feature)
            ]
            for feature, cardinality in FEATURE_CARDINALITIES.items()
        ]
        probabilities.append(smoothed_mean("visits", NEW_CITY_SHARE))
        variance = greatest(
            means["square_sum"] - means["level_sum"] ** 2, lit(MIN_VARIANCE)
        )
        amount_score = (col("level") / 1e3 - means["level_sum"]) ** 2 / (2 * variance)
        anomaly_score = least(amount_score, lit(MAX_AMOUNT_SURPRISE)) - sum(
            map(log, probabilities)
        )

        hot_keys = HotKeys.find(features, "card_num")
        with_card_stats = hot_keys.join(
            hot_keys.salt(features, "trans_date"), card_stats, "left"
        )
        return hot_keys.join(
            with_card_stats, city_counts, "left", col("city") == col("visited")
        ).select(
            "trans_id",
            "trans_date",
            "card_num",
            F.round(anomaly_score, 6).alias("anomaly"),
        )

"""Fraud scoring with a logistic regression model trained on investigators' verdicts."""

from __future__ import annotations

import math
from datetime import date

from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import (
    GeneralizedLinearRegression,
    GeneralizedLinearRegressionModel,
)
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    cos,
    greatest,
    isnotnull,
    least,
    lit,
    log,
    log1p,
    sin,
    when,
)

from fraudmart.fraud.enrichment import Enricher
from fraudmart.fraud.master_data import MasterData
from fraudmart.functions.times import start_of_day
from fraudmart.models.signals import (
    OPERATION_TYPES,
    log_amount,
    build_transaction_features,
)
from fraudmart.operators.frames import having
from fraudmart.runtime import materialize
from fraudmart.schemas import REJECT

REG_PARAM = 0.005
DEFAULT_SCORE = 0.5
_MINUTES_PER_DAY = 1440.0


def _feature_array() -> Column:
    hour_angle = col("hour") * (2 * math.pi / 24)
    log_amount_ratio = log("amount_ratio")
    is_rejected = col("oper_result") == REJECT
    in_burst = col("recent_operations") > 0
    features = [
        log_amount(),
        greatest(log_amount_ratio, lit(0.0)),
        least(log_amount_ratio, lit(0.0)),
        sin(hour_angle),
        cos(hour_angle),
        col("hour") < 6,
        *[col("oper_type") == oper_type for oper_type in OPERATION_TYPES],
        is_rejected,
        col("terminal_type") == "WEB",
        log1p(least("minutes_since_last", lit(_MINUTES_PER_DAY))),
        col("recent_operations"),
        col("recent_rejects"),
        col("city_changed"),
        col("city_changed") & in_burst,
        col("amount_fell") & (col("recent_rejects") > 0),
        is_rejected & in_burst,
    ]
    return array(*[coalesce(feature.cast("double"), lit(0.0)) for feature in features])


def build_examples(
    labelled_df: DataFrame, master_data: MasterData, cutoff: date
) -> DataFrame:
    """Build ``features`` for the reviewed rows before ``cutoff`` and all rows on or after it.

    Verdicts on or after ``cutoff`` are masked first to prevent label leakage.
    """
    is_train = col("trans_date") < start_of_day(cutoff)
    masked_df = labelled_df.withColumn(
        "fraud_verdict", when(is_train, col("fraud_verdict"))
    )
    features_df = build_transaction_features(Enricher(masked_df, master_data)).filter(
        ~is_train | isnotnull("fraud_verdict")
    )
    return materialize(
        features_df.select(
            "trans_id",
            "trans_date",
            "card_num",
            "fraud_verdict",
            _feature_array().alias("features"),
        )
    )


def train(rows: DataFrame, path: str) -> bool:
    """Fit and save a model on the labelled examples; return False if either class is missing."""
    reviewed_df = having(rows, "fraud_verdict")
    if reviewed_df.select("fraud_verdict").distinct().count() < 2:
        return False
    training_df = reviewed_df.select(
        col("fraud_verdict").cast("double").alias("label"),
        array_to_vector(col("features")).alias("features"),
    )
    # Iteratively reweighted least squares (IRLS) converges in a few passes with so few features.
    estimator = GeneralizedLinearRegression(
        family="binomial", regParam=REG_PARAM, tol=1e-4
    )
    estimator.fit(training_df).save(path)
    return True


def score(rows: DataFrame, path: str | None) -> DataFrame:
    """Score examples with the saved model, or assign ``DEFAULT_SCORE`` if ``path`` is None."""
    if path is None:
        scored_df = rows.withColumn("prediction", lit(DEFAULT_SCORE))
    else:
        vectors_df = rows.withColumn("features", array_to_vector(col("features")))
        scored_df = GeneralizedLinearRegressionModel.load(path).transform(vectors_df)
    return scored_df.select(
        "trans_id", "trans_date", "card_num", F.round("prediction", 6).alias("score")
    )

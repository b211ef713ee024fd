"""ML jobs that complement the fixed rules. Models are persisted and reloaded for inference."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from fraudmart.fraud.enrichment import Enricher
from fraudmart.functions.times import start_of_day
from fraudmart.models import anomaly, discovery, score, segments
from fraudmart.runtime import materialize, new_temp_path
from fraudmart.sources.tables import BankTables

# Train/test split date: labels before it are used for training, the rest are held out.
DEFAULT_CUTOFF = date(2024, 2, 12)


def fraud_score_model(
    spark: SparkSession,
    data_dir: str,
    out: str | None = None,
    cutoff: date = DEFAULT_CUTOFF,
) -> DataFrame:
    """Train a fraud model on labels before ``cutoff`` and score transactions from that date on."""
    tables = BankTables(spark, data_dir)
    model_path = f"{out or new_temp_path(spark, 'model')}/fraud_score"
    examples_df = score.build_examples(tables.labelled_transactions(), tables, cutoff)
    is_trained = score.train(examples_df, model_path)
    holdout_df = examples_df.filter(col("trans_date") >= start_of_day(cutoff))
    return score.score(holdout_df, model_path if is_trained else None)


def transaction_anomaly_score(
    spark: SparkSession, data_dir: str, out: str | None = None
) -> DataFrame:
    """Compute an unsupervised anomaly score for each transaction relative to its card.

    Amount, time of day, type, result and city are compared with the card's behaviour profile,
    which is persisted for later runs. This can detect fraud patterns that have no labels yet.
    """
    tables = BankTables(spark, data_dir)
    features_df = anomaly.extract_behaviour_features(
        Enricher(tables.transactions(), tables)
    )
    model = anomaly.BehaviourModel(
        spark, f"{out or new_temp_path(spark, 'model')}/card_behaviour"
    )
    model.learn(features_df)
    return model.score(features_df)


def card_behaviour_segments(
    spark: SparkSession, data_dir: str, out: str | None = None
) -> DataFrame:
    """Cluster cards into five behavioural segments, used as peer groups for setting limits."""
    features_df = materialize(
        segments.compute_card_features(BankTables(spark, data_dir).transactions())
    )
    model = segments.SegmentationModel(
        spark, f"{out or new_temp_path(spark, 'model')}/card_segments"
    )
    model.learn(features_df)
    return model.assign(features_df)


def fraud_rule_discovery(
    spark: SparkSession, data_dir: str, cutoff: date = DEFAULT_CUTOFF
) -> DataFrame:
    """Propose short SQL rules for fraud the four rules miss, evaluated on held-out labels."""
    tables = BankTables(spark, data_dir)
    unflagged_df = discovery.get_unflagged_transactions(
        Enricher(tables.labelled_transactions(), tables)
    )
    return discovery.discover_rules(discovery.count_patterns(unflagged_df, cutoff))

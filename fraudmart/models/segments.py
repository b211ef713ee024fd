"""Card segmentation using k-means over four standardised behavioural features."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    array_min,
    array_position,
    avg,
    col,
    count,
    log,
    stddev_pop,
)
from pyspark.sql.types import ArrayType

from fraudmart.models.signals import log_amount
from fraudmart.operators.frames import having
from fraudmart.runtime import create_small_df
from fraudmart.schemas import DOUBLE, REJECT, TEXT, schema

SEGMENT_FEATURES = ("activity", "amount_level", "reject_share", "cash_share")
# A standard deviation below this is rounding error, so the feature is treated as constant.
MIN_STDDEV = 1e-9

_MODEL_SCHEMA = schema(
    measure=TEXT, mean=DOUBLE, factor=DOUBLE, centres=ArrayType(DOUBLE)
)


def compute_card_features(transactions_df: DataFrame) -> DataFrame:
    """Compute the four unscaled segmentation features for each card."""

    def fraction_matching(column: str, value: str) -> Column:
        return avg(col(column).eqNullSafe(value).cast("double"))

    return (
        having(transactions_df, "card_num")
        .groupBy("card_num")
        .agg(
            log(count("*")).alias("activity"),
            avg(log_amount()).alias("amount_level"),
            fraction_matching("oper_result", REJECT).alias("reject_share"),
            fraction_matching("oper_type", "WITHDRAW").alias("cash_share"),
        )
    )


def _fit_cluster_centres(points_df: DataFrame, max_clusters: int) -> list:
    """Fit k-means on standardised points and return the cluster centres.

    MLlib fails if initialisation finds fewer distinct points than clusters, so ``k`` is capped at
    the number of distinct points and ``initSteps`` is set to ``k``.
    """
    num_clusters = min(max_clusters, points_df.distinct().count())
    if num_clusters < 2:
        return [[0.0] * len(SEGMENT_FEATURES)]
    estimator = KMeans(
        k=num_clusters, initSteps=num_clusters, maxIter=50, tol=0.01, seed=1
    )
    vectors_df = points_df.select(array_to_vector(col("point")).alias("features"))
    return estimator.fit(vectors_df).clusterCenters()


@dataclass(frozen=True)
class SegmentationModel:
    """Scaling parameters and cluster centres, stored at ``path`` as one row per feature."""

    spark: SparkSession
    path: str

    def learn(self, cards_df: DataFrame, num_segments: int = 5) -> None:
        """Fit the model on materialized ``compute_card_features`` output and save it."""
        stats = cards_df.agg(
            *[array(avg(name), stddev_pop(name)) for name in SEGMENT_FEATURES]
        ).first()
        scaling = [
            (name, mean or 0.0, 1 / stddev if (stddev or 0) > MIN_STDDEV else 0.0)
            for name, (mean, stddev) in zip(SEGMENT_FEATURES, stats)
        ]
        scaled_features = array(
            *[(col(name) - mean) * factor for name, mean, factor in scaling]
        )
        centres = _fit_cluster_centres(
            cards_df.select(scaled_features.alias("point")), num_segments
        )
        model_rows = [
            (*scale, list(map(float, coords)))
            for scale, coords in zip(scaling, zip(*centres))
        ]
        create_small_df(self.spark, model_rows, _MODEL_SCHEMA).coalesce(
            1
        ).write.parquet(self.path)

    def assign(self, cards_df: DataFrame) -> DataFrame:
        """Add ``segment``, the index of the nearest saved cluster centre."""
        model_rows = self.spark.read.schema(_MODEL_SCHEMA).parquet(self.path).collect()
        squared_distances = array(
            *[
                sum(
                    ((col(row.measure) - row.mean) * row.factor - row.centres[segment])
                    ** 2
                    for row in model_rows
                )
                for segment in range(len(model_rows[0].centres))
            ]
        )
        nearest_index = (
            array_position(squared_distances, array_min(squared_distances)) - 1
        )
        return cards_df.withColumn("segment", nearest_index.cast("int"))

"""Streaming detection of bursts of rejected operations per terminal."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, struct, timestamp_seconds, when

from fraudmart.functions.times import epoch_seconds, hour_start, start_of_day
from fraudmart.functions.values import total_amount
from fraudmart.operators.frames import having
from fraudmart.schemas import AMOUNT_TOTAL, LONG, REJECT, TEXT, TIMESTAMP, schema
from fraudmart.streaming.alerts import MAX_DELAY_DAYS, is_too_late
from fraudmart.streaming.base import StreamingJob

_COUNTS_SCHEMA = schema(
    attempt_count=LONG, reject_count=LONG, rejected_amt=AMOUNT_TOTAL
)
BURSTS_SCHEMA = schema(schema(terminal=TEXT, hour_start=TIMESTAMP), _COUNTS_SCHEMA)


class RejectBursts(StreamingJob):
    """Counts operations per terminal and clock hour, and reports hours that reach ``min_rejects``.

    Counts are kept in Spark's state store until the watermark passes their hour. A burst is emitted
    as soon as it is detected, and again whenever a late row updates it.
    """

    output_mode = "update"

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        min_rejects: int = 3,
        max_delay_days: int = MAX_DELAY_DAYS,
    ) -> None:
        super().__init__(spark, folder)
        self.min_rejects = min_rejects
        self.max_delay_days = max_delay_days
        self.updates = self.sink("bursts", BURSTS_SCHEMA)

    def prepare(self, stream: DataFrame) -> DataFrame:
        eligible_df = having(stream, "terminal").filter(
            ~is_too_late(self.max_delay_days)
        )
        operations_df = eligible_df.withColumn(
            "hour_start", hour_start(col("trans_date"))
        )
        # Spark uses the minimum of the two watermarks. The second tracks the load date, so a
        # future-dated row cannot close hourly windows that are still receiving rows.
        watermarked_df = self._watermarked(
            operations_df, col("hour_start")
        ).unionByName(
            self._watermarked(
                stream.select("update_dt"), start_of_day(col("update_dt"))
            ),
            allowMissingColumns=True,
        )
        is_rejected = col("oper_result") == REJECT
        return (
            watermarked_df.groupBy("terminal", "hour_start", "event_time")
            .agg(
                count("*").alias("attempt_count"),
                count_if(is_rejected).alias("reject_count"),
                total_amount(when(is_rejected, col("amt"))).alias("rejected_amt"),
            )
            .filter(col("reject_count") >= max(self.min_rejects, 1))
        )

    def _watermarked(self, rows: DataFrame, time_col: Column) -> DataFrame:
        event_time = timestamp_seconds(epoch_seconds(time_col))
        return rows.withColumn("event_time", event_time).withWatermark(
            "event_time", f"{self.max_delay_days} days 1 hour"
        )

    def process(self, batch: DataFrame, batch_id: int) -> None:
        self.updates.write(batch, batch_id)

    def result(self) -> DataFrame:
        """Return the latest state of each burst, i.e. the update with the highest attempt count."""
        latest_counts = F.max(struct(*_COUNTS_SCHEMA.names)).alias("latest")
        bursts_df = (
            self.updates.read().groupBy("terminal", "hour_start").agg(latest_counts)
        )
        return bursts_df.select("terminal", "hour_start", "latest.*")

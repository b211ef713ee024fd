"""Streaming jobs that load data into the warehouse."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from fraudmart import schemas
from fraudmart.functions.times import transaction_day
from fraudmart.operators.incremental import filter_new_rows
from fraudmart.runtime import run_concurrently, collect_distinct_dates, materialize
from fraudmart.schemas import Dimension
from fraudmart.sources.transaction_files import (
    get_valid_rows,
    validate_lines,
    get_rejected_lines,
)
from fraudmart.streaming.base import StreamingJob
from fraudmart.streaming.sources import read_batch_lines, read_batch_snapshots
from fraudmart.warehouse.id_index import IdIndex
from fraudmart.warehouse.loads import backfill_snapshots, load_snapshots
from fraudmart.warehouse.store import Warehouse


class FileIngest(StreamingJob):
    """Parses each transaction file into typed rows exactly once, regardless of arrival order."""

    def __init__(self, spark: SparkSession, folder: str) -> None:
        super().__init__(spark, folder)
        self.typed = self.sink("transactions", schemas.STAGED_TRANSACTIONS)
        self.quarantine = self.sink("quarantine", schemas.REJECTED_LINES)

    def process(self, batch: DataFrame, batch_id: int) -> None:
        validated_df = validate_lines(read_batch_lines(batch))
        run_concurrently(
            self.spark,
            [
                lambda: self.typed.write(get_valid_rows(validated_df), batch_id),
                lambda: self.quarantine.write(
                    get_rejected_lines(validated_df), batch_id
                ),
            ],
        )

    def result(self) -> DataFrame:
        return self.typed.read()


class TransactionLoad(StreamingJob):
    """Appends transaction files dated after ``since`` to the fact table.

    Files are expected in date order. Deduplication uses the fact table's ID index, because a
    watermark would evict old IDs. Files for the same day are treated as one load even if they span
    micro-batches. A file that arrives after later days only adds IDs not found in any completed day.
    """

    def __init__(self, warehouse: Warehouse, since: date) -> None:
        super().__init__(warehouse.spark, f"{warehouse.root}/streams/transactions")
        self.warehouse = warehouse
        self.since = since
        self.quarantine = self.sink("quarantine", schemas.REJECTED_LINES)

    def process(self, batch: DataFrame, batch_id: int) -> None:
        validated_df = validate_lines(read_batch_lines(batch)).filter(
            col("update_dt") > lit(self.since)
        )
        # The previous batch can no longer be retried, so its late rows are now safe to index.
        previous_batch_df = self.warehouse.streamed_transactions.partition(
            batch_id - 1
        ).read()
        staged_df, *_ = run_concurrently(
            self.spark,
            [
                lambda: materialize(
                    get_valid_rows(validated_df).select(*schemas.TRANSACTIONS.names)
                ),
                lambda: self.quarantine.write(
                    get_rejected_lines(validated_df), batch_id
                ),
                lambda: IdIndex(self.warehouse).add_stragglers(previous_batch_df),
            ],
        )
        if days := collect_distinct_dates(staged_df):
            self._append(staged_df, days, batch_id)

    def _append(self, staged_df: DataFrame, days: list[date], batch_id: int) -> None:
        table = self.warehouse.streamed_transactions
        # Earlier batches of the first day are not indexed yet, but later days must be
        # deduplicated against them.
        is_unindexed = (col("update_dt") >= lit(days[0])) & (
            col("update_dt") < lit(days[-1])
        )
        unindexed_df = table.read().filter((col("batch_id") < batch_id) & is_unindexed)
        incoming_df = staged_df.withColumns(
            {"trans_day": transaction_day(), "batch_id": lit(batch_id)}
        )
        with self.warehouse.update():
            existing_ids_df = IdIndex(self.warehouse).known_ids(staged_df, days[0])
            new_rows_df = filter_new_rows(
                unindexed_df.unionByName(incoming_df), existing_ids_df, "trans_id"
            )
            table.partition(batch_id).replace(
                new_rows_df.filter(col("batch_id") == batch_id)
            )
            self.warehouse.advance("transactions", days[-1])

    def result(self) -> DataFrame:
        """Return the rows appended by the stream."""
        return self.warehouse.streamed_transactions.read().select(
            *schemas.TRANSACTIONS.names
        )


class HistoryMerge(StreamingJob):
    """Merges daily snapshots into a dimension's history table.

    Use ``stream_snapshot_markers`` as the source to avoid merging partially written snapshots. If
    more rows still arrive for a merged day, or a whole day arrives late, the history is backfilled
    from that day. Rows for days loaded before the stream started go to the ``too_old`` sink.
    """

    def __init__(self, warehouse: Warehouse, dimension: Dimension) -> None:
        super().__init__(warehouse.spark, f"{warehouse.root}/streams/{dimension.name}")
        self.warehouse = warehouse
        self.dimension = dimension
        self.received = self.sink("received", dimension.snapshot_schema)
        self.too_old = self.sink("too_old", dimension.snapshot_schema)

    def process(self, batch: DataFrame, batch_id: int) -> None:
        snapshots_df = read_batch_snapshots(batch, self.dimension.snapshot_schema)
        is_after_start = col("update_dt") > lit(self._starting_mark())
        run_concurrently(
            self.spark,
            [
                lambda: self.received.write(
                    snapshots_df.filter(is_after_start), batch_id
                ),
                lambda: self.too_old.write(
                    snapshots_df.filter(~is_after_start), batch_id
                ),
            ],
        )
        first_day = min(
            collect_distinct_dates(snapshots_df.filter(is_after_start)),
            default=date.max,
        )
        if first_day > self.warehouse.mark(self.dimension.name):
            load_snapshots(self.warehouse, self.dimension, snapshots_df)
        else:
            backfill_snapshots(
                self.warehouse, self.dimension, self.received.read(), first_day
            )

    def _starting_mark(self) -> date:
        warehouse = self.warehouse
        entity = f"{self.dimension.name}_before_stream"
        if entity not in warehouse.entities():
            with warehouse.update():
                warehouse.set_mark(entity, warehouse.mark(self.dimension.name))
        return warehouse.mark(entity)

    def result(self) -> DataFrame:
        return self.warehouse.history(self.dimension)

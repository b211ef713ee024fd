"""Shared streaming components: the job base class, idempotent sinks and cross-batch state."""

from __future__ import annotations

from abc import ABC, abstractmethod
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from fraudmart.operators.frames import union_all
from fraudmart.runtime import work_scope
from fraudmart.schemas import LONG, schema
from fraudmart.warehouse.table import Table


class StreamingJob(ABC):
    """Base class for streaming jobs that store their checkpoint, output and state in one folder."""

    output_mode = "append"

    def __init__(self, spark: SparkSession, folder: str) -> None:
        self.spark = spark
        self.folder = folder

    def start(
        self, stream_df: DataFrame, trigger_interval: str | None = None
    ) -> StreamingQuery:
        """Process the available data and stop, or run at a trigger interval like ``"1 minute"``."""
        trigger = (
            {"processingTime": trigger_interval}
            if trigger_interval
            else {"availableNow": True}
        )
        return (
            self.prepare(stream_df)
            .writeStream.outputMode(self.output_mode)
            .option("checkpointLocation", f"{self.folder}/checkpoint")
            .trigger(**trigger)
            .foreachBatch(self._process_and_tidy)
            .start()
        )

    def _process_and_tidy(self, batch_df: DataFrame, batch_id: int) -> None:
        # The batch is not cached: re-reading its files is no slower than building a cache.
        with work_scope(self.spark):
            self.process(batch_df, batch_id)

    def prepare(self, stream_df: DataFrame) -> DataFrame:
        """Apply streaming transformations before ``process``."""
        return stream_df

    @abstractmethod
    def process(self, batch_df: DataFrame, batch_id: int) -> None:
        """Process one micro-batch. Must be idempotent, as Spark replays it after a failure."""

    @abstractmethod
    def result(self) -> DataFrame:
        """Return the job's output so far."""

    def sink(self, name: str, table_schema: StructType) -> IdempotentBatchSink:
        return IdempotentBatchSink(self.spark, f"{self.folder}/{name}", table_schema)


class IdempotentBatchSink:
    """A table partitioned by ``batch_id``, so a replayed micro-batch overwrites its own output."""

    def __init__(
        self, spark: SparkSession, path: str, table_schema: StructType
    ) -> None:
        self._table = Table(
            spark, path, schema(table_schema, batch_id=LONG), ("batch_id",)
        )

    def write(self, rows: DataFrame, batch_id: int) -> None:
        self._table.partition(batch_id).replace(rows)

    def read(self) -> DataFrame:
        return self._table.read().drop("batch_id")


class DoubleBufferedState:
    """A small state table that each micro-batch rewrites in full for the next one.

    Writes alternate between two slots, so a replayed batch can still read the previous state.
    """

    def __init__(
        self, spark: SparkSession, path: str, table_schema: StructType
    ) -> None:
        self._slots = [
            Table(spark, f"{path}/{name}", table_schema) for name in ("even", "odd")
        ]

    def read_before(self, number: int) -> DataFrame:
        return self._slots[(number - 1) % 2].read()

    def write(self, rows: DataFrame, number: int) -> None:
        self._slots[number % 2].replace(rows)


class IncrementalRowState:
    """Rows retained across micro-batches, with a write cost proportional to each batch's size.

    Each batch writes only its own rows as a delta. Every ``cycle``-th batch instead compacts its
    rows and the deltas into the base state, evicting rows that are no longer needed. Tables are
    used because a per-key state store would send all pending rows of a hot card to a single task.
    """

    def __init__(
        self, spark: SparkSession, path: str, table_schema: StructType, cycle: int = 16
    ) -> None:
        self._cycle = cycle
        self._folded = DoubleBufferedState(spark, f"{path}/folded", table_schema)
        self._added = [
            Table(spark, f"{path}/added/{slot}", table_schema)
            for slot in range(cycle - 1)
        ]

    def read_before(self, batch_id: int) -> DataFrame:
        cycle_index, slot = divmod(batch_id, self._cycle)
        delta_dfs = [table.read() for table in self._added[:slot]]
        return union_all([self._folded.read_before(cycle_index), *delta_dfs])

    def add(
        self,
        rows: DataFrame,
        batch_id: int,
        retention_filter: Callable[[DataFrame], DataFrame],
    ) -> None:
        """Add ``rows`` to the state.

        For any input, ``retention_filter`` must keep at least the rows that later batches need.
        """
        cycle_index, slot = divmod(batch_id, self._cycle)
        if slot < len(self._added):
            self._added[slot].replace(retention_filter(rows))
        else:
            self._folded.write(
                retention_filter(self.read_before(batch_id).unionByName(rows)),
                cycle_index,
            )

"""Streaming sources: incoming files, or stored rows replayed in date order."""

from __future__ import annotations

from itertools import pairwise

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import lit
from pyspark.sql.types import StructType

from fraudmart.functions.times import any_day
from fraudmart.runtime import collect_distinct_dates
from fraudmart.sources import landing
from fraudmart.streaming.base import StreamingJob

_BINARY_FILE_SCHEMA = (
    "path string, modificationTime timestamp, length long, content binary"
)
_DONE_MARKER_SUFFIX = ".done"

# Maximum number of files per micro-batch; the rest are deferred to later batches.
MAX_FILES_PER_TRIGGER = 1000


def _stream_landing_files(
    spark: SparkSession, root: str, pattern: str, max_files: int
) -> DataFrame:
    files_df = (
        spark.readStream.format("binaryFile")
        .schema(_BINARY_FILE_SCHEMA)
        .options(
            recursiveFileLookup=True,
            pathGlobFilter=pattern,
            maxFilesPerTrigger=max_files,
        )
        .load(root)
    )
    return landing.select_file_paths(files_df)


def stream_transaction_files(
    spark: SparkSession, root: str, max_files: int = MAX_FILES_PER_TRIGGER
) -> DataFrame:
    """Stream the paths of transaction files as they arrive under ``root``, oldest first."""
    return _stream_landing_files(spark, root, "transactions_*.txt", max_files)


def stream_snapshot_markers(
    spark: SparkSession, root: str, max_files: int = MAX_FILES_PER_TRIGGER
) -> DataFrame:
    """Stream completion markers: a non-empty ``X.done`` file written after Parquet folder ``X``."""
    return _stream_landing_files(spark, root, f"*{_DONE_MARKER_SUFFIX}", max_files)


def read_batch_snapshots(batch: DataFrame, snapshot_schema: StructType) -> DataFrame:
    """Return snapshot rows from a micro-batch of rows or ``stream_snapshot_markers`` paths."""
    if "update_dt" in batch.columns:
        return batch
    folders = [
        marker.path.removesuffix(_DONE_MARKER_SUFFIX) for marker in batch.collect()
    ]
    return batch.sparkSession.read.schema(snapshot_schema).parquet(
        *landing.escape_glob_paths(folders)
    )


def read_batch_lines(batch: DataFrame) -> DataFrame:
    """Return lines from a micro-batch of whole files' lines or ``stream_transaction_files`` paths."""
    if "line_text" in batch.columns:
        return batch
    return landing.read_lines(
        batch.sparkSession, [file.path for file in batch.collect()]
    )


def stream_parquet_rows(
    spark: SparkSession, folder: str, row_schema: StructType
) -> DataFrame:
    """Stream rows from Parquet files as they arrive in ``folder``."""
    return spark.readStream.schema(row_schema).parquet(folder)


def replay(
    job: StreamingJob, rows: DataFrame, day_col: Column, num_batches: int = 2
) -> DataFrame:
    """Backfill a new job from stored rows and return its result.

    Rows are replayed unchanged in batches of whole days, ordered by ``day_col``, with null dates in
    the first batch. The job stops after each batch and resumes from its checkpoint for the next.
    """
    input_path = f"{job.folder}/inbox"
    days = [
        any_day(day)
        for day in collect_distinct_dates(rows.select(day_col.alias("day")), "day")
    ]
    bounds = [
        len(days) * batch_index // num_batches for batch_index in range(num_batches + 1)
    ]
    for batch_index, (start, end) in enumerate(pairwise(bounds)):
        is_in_batch = day_col.isin(days[start:end]) | (
            day_col.isNull() & lit(batch_index == 0)
        )
        rows.filter(is_in_batch).write.mode(
            "append" if batch_index else "errorifexists"
        ).parquet(input_path)
        job.start(
            stream_parquet_rows(job.spark, input_path, rows.schema)
        ).awaitTermination()
    return job.result()

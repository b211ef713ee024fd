"""Spark session configuration, shared temporary storage and common job utilities."""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Callable, Iterable, Iterator, Sequence
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from contextvars import ContextVar, copy_context
from datetime import date
from typing import Any, TypeVar

import pyarrow as pa
from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

Result = TypeVar("Result")

SESSION_SETTINGS = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # A daily run overflows the default codegen cache, and the next day reuses the same classes.
    "spark.sql.codegen.cache.maxEntries": "2000",
    # Capturing the call site of every column expression slows down plan construction.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    "spark.ui.enabled": "false",
}

_scoped_working_tables: ContextVar[list[str] | None] = ContextVar(
    "working_tables", default=None
)


def session_builder(name: str = "fraudmart") -> SparkSession.Builder:
    """Return a builder with the recommended settings. The caller sets the master and resources."""
    return SparkSession.builder.appName(name).config(map=SESSION_SETTINGS)


def get_shared_folder(spark: SparkSession) -> str:
    """The folder that all executors can reach, named by ``spark.checkpoint.dir``.

    Only a single-machine session may leave it unset; it then gets a temporary folder.
    """
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir.rstrip("/")
    if sc.master.partition("[")[0] != "local":
        raise RuntimeError(
            "set spark.checkpoint.dir to a folder that every executor can reach"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="fraudmart-"))
    return sc.getCheckpointDir()


def new_temp_path(spark: SparkSession, purpose: str) -> str:
    """Return a unique temporary path on shared storage."""
    return f"{get_shared_folder(spark)}/fraudmart-{purpose}-{uuid.uuid4().hex}"


def path_exists(spark: SparkSession, path: str) -> bool:
    """Return whether ``path`` exists on its Hadoop-compatible file system."""
    file_system, hadoop_path = _resolve_hadoop_path(spark, path)
    return file_system.exists(hadoop_path)


def absolute_path(spark: SparkSession, path: str) -> str:
    """Return ``path`` as a fully qualified URI that resolves identically across sessions."""
    file_system, hadoop_path = _resolve_hadoop_path(spark, path)
    return file_system.makeQualified(hadoop_path).toString()


def _resolve_hadoop_path(spark: SparkSession, path: str) -> tuple[Any, Any]:
    hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def materialize(rows: DataFrame) -> DataFrame:
    """Write ``rows`` to a temporary Parquet table on shared storage and read it back.

    This truncates lineage, survives executor loss and gives the planner accurate size statistics.
    Each call uses a new directory, deleted when the enclosing ``work_scope`` or application ends.
    """
    spark = rows.sparkSession
    path = new_temp_path(spark, "work")
    rows.write.parquet(path)
    temp_paths = _scoped_working_tables.get()
    if temp_paths is None:
        file_system, hadoop_path = _resolve_hadoop_path(spark, path)
        file_system.deleteOnExit(hadoop_path)
    else:
        temp_paths.append(path)
    return spark.read.schema(rows.schema).parquet(path)


@contextmanager
def work_scope(spark: SparkSession) -> Iterator[None]:
    """Delete temporary tables created in the block on exit. Required for long-running jobs."""
    temp_paths: list[str] = []
    token = _scoped_working_tables.set(temp_paths)
    try:
        yield
    finally:
        _scoped_working_tables.reset(token)
        for path in temp_paths:
            file_system, hadoop_path = _resolve_hadoop_path(spark, path)
            file_system.delete(hadoop_path, True)


def create_small_df(
    spark: SparkSession, rows: Iterable[Sequence], schema: StructType
) -> DataFrame:
    """Create a small DataFrame (e.g. load watermarks) via Arrow, avoiding a Python worker."""
    records = [dict(zip(schema.names, row)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(schema)), schema
    )


def collect_distinct_dates(rows: DataFrame, column: str = "update_dt") -> list[date]:
    """Return a column's distinct non-null dates in ascending order.

    Safe to collect because the result size depends on the date range, not the row count.
    """
    return sorted(
        day for (day,) in rows.select(column).distinct().collect() if day is not None
    )


def run_concurrently(
    spark: SparkSession, actions: Iterable[Callable[[], Result]]
) -> list[Result]:
    """Run independent Spark actions concurrently so that small jobs do not leave executors idle.

    Waits for all actions to finish before returning or raising.
    """
    actions = [inheritable_thread_target(spark)(action) for action in actions]
    with ThreadPoolExecutor(max_workers=max(len(actions), 1)) as pool:
        futures = [pool.submit(copy_context().run, action) for action in actions]
    return [future.result() for future in futures]

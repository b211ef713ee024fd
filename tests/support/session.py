"""SparkSession setup and configuration helpers for the tests."""

from __future__ import annotations

import os
import sys
import tempfile
from collections.abc import Iterator, Mapping
from contextlib import contextmanager
from pathlib import Path

import pytest
from pyspark.sql import SparkSession

from fraudmart.operators.skew import MIN_HOT_ROWS_SETTING, MIN_PREFILTER_ROWS_SETTING

# Trigger hot-key splitting and prefiltering on small data, and disable automatic broadcast joins.
# This time zone's UTC offset changed on 2024-03-01.
CLUSTER_LIKE_CONF = {
    MIN_HOT_ROWS_SETTING: "10",
    MIN_PREFILTER_ROWS_SETTING: "10",
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.session.timeZone": "Asia/Almaty",
}


def get_sample_data_dir() -> Path:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1",
            False,
        )
    return Path(os.environ["TEST_DATA_DIR"])


def create_local_session() -> SparkSession:
    """Create a session tuned for many small queries.

    Settings that affect query results keep their defaults.
    """
    # Without native libraries, Hadoop starts a process for every local file that it writes.
    vfork_option = (
        "-Djdk.lang.Process.launchMechanism=VFORK" if sys.platform == "linux" else ""
    )
    session = (
        SparkSession.builder.master("local[*]")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.driver.memory", "4g")
        .config("spark.driver.extraJavaOptions", f"-XX:+UseParallelGC {vfork_option}")
        .config("spark.sql.warehouse.dir", tempfile.mkdtemp(prefix="catalog-"))
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.sql.ui.retainedExecutions", "200")
        .config("spark.sql.ui.explainMode", "simple")
        .config("spark.sql.codegen.cache.maxEntries", "5000")
        .config("spark.python.sql.dataFrameDebugging.enabled", "false")
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("ERROR")
    return session


@contextmanager
def settings(spark: SparkSession, values: Mapping[str, str]) -> Iterator[None]:
    original_values = {name: spark.conf.get(name, None) for name in values}
    for name, value in values.items():
        spark.conf.set(name, value)
    try:
        yield
    finally:
        for name, value in original_values.items():
            if value is None:
                spark.conf.unset(name)
            else:
                spark.conf.set(name, value)

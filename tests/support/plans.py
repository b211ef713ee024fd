"""Helpers for inspecting the physical plans of the DataFrames a job writes or returns."""

from __future__ import annotations

import io
import re
from collections.abc import Iterator
from contextlib import contextmanager, redirect_stdout
from unittest.mock import patch

from pyspark.sql import DataFrame, DataFrameWriter, SparkSession

from tests.support.session import settings

# Cartesian and nested loop joins, row-at-a-time Python UDFs, and single-partition shuffles.
_UNSCALABLE_OPERATOR_PATTERN = (
    r"CartesianProduct|BroadcastNestedLoopJoin|BatchEvalPython|Exchange SinglePartition"
)
_VERBOSE_EXPLAIN_CONF = {
    "spark.sql.ui.explainMode": "formatted",
    "spark.sql.maxMetadataStringLength": "2000",
}


@contextmanager
def written_frames() -> Iterator[list[DataFrame]]:
    """Capture every DataFrame written as Parquet inside the block."""
    written_dfs: list[DataFrame] = []
    original_write = DataFrameWriter.parquet

    def capture_write(writer: DataFrameWriter, *args, **kwargs) -> None:
        written_dfs.append(writer._df)
        original_write(writer, *args, **kwargs)

    with patch.object(DataFrameWriter, "parquet", capture_write):
        yield written_dfs


def plan_of(frame: DataFrame) -> str:
    with redirect_stdout(io.StringIO()) as output:
        frame.explain()
    return output.getvalue()


def find_unscalable_operators(dfs: list[DataFrame]) -> list[str]:
    return [
        operator
        for df in dfs
        for operator in re.findall(_UNSCALABLE_OPERATOR_PATTERN, plan_of(df))
    ]


@contextmanager
def executed_plans(spark: SparkSession) -> Iterator[list[str]]:
    """Capture the operators in the final physical plan of every query run inside the block.

    The yielded list is only populated when the block exits.
    """
    status_store = spark._jsparkSession.sharedState().statusStore()
    plans = []

    def get_last_execution_id() -> int:
        spark.sparkContext._jsc.sc().listenerBus().waitUntilEmpty()
        return status_store.executionsList().last().executionId()

    spark.range(1).collect()
    baseline_id = get_last_execution_id()
    with settings(spark, _VERBOSE_EXPLAIN_CONF):
        yield plans
    for execution_id in range(baseline_id + 1, get_last_execution_id() + 1):
        tree, *details = (
            status_store.execution(execution_id)
            .get()
            .physicalPlanDescription()
            .split("\n\n")
        )
        operator_ids = set(
            re.findall(r"\(\d+\)", tree.partition("== Initial Plan ==")[0])
        )
        plans.append(
            "\n\n".join(
                detail
                for detail in details
                if detail.strip().partition(" ")[0] in operator_ids
            )
        )


def count_table_scans(table: str, plans: list[str]) -> int:
    return sum(len(re.findall(rf"Location: .*{table}", plan)) for plan in plans)

"""A Parquet table with an explicit schema."""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from dataclasses import dataclass
from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col
from pyspark.sql.types import StructType

from fraudmart.runtime import (
    collect_distinct_dates,
    materialize,
    path_exists,
    create_small_df,
)

_NULL_PARTITION = "__HIVE_DEFAULT_PARTITION__"


@dataclass(frozen=True)
class Table:
    """A Parquet table. Writes match columns by name, cast them to the schema and drop extras."""

    spark: SparkSession
    path: str
    schema: StructType
    partition_by: tuple[str, ...] = ()

    def exists(self) -> bool:
        return path_exists(self.spark, self.path)

    def read(self) -> DataFrame:
        """Read all rows, or return an empty DataFrame if the table does not exist."""
        if not self.exists():
            return self._no_rows()
        return (
            self.spark.read.schema(self.schema)
            .parquet(self.path)
            .select(*self.schema.names)
        )

    def create(self) -> None:
        """Create an empty table with the schema if it does not exist."""
        if self.exists():
            return
        if self.partition_by:
            self.partition(_NULL_PARTITION).create()
        else:
            self.append(self._no_rows())

    def append(self, rows: DataFrame) -> None:
        self._write(rows, "append")

    def replace(self, rows: DataFrame) -> None:
        """Overwrite the table. ``rows`` must not be read from this table."""
        self._write(rows, "overwrite")

    def write_once(self, rows: DataFrame) -> None:
        """Write the table, failing if it already exists."""
        self._write(rows, "errorifexists")

    def partition(self, value: date | int | str) -> Table:
        """Return a top-level partition as its own table, without the partition column."""
        partition_col, *subpartition_cols = self.partition_by
        fields = [field for field in self.schema if field.name != partition_col]
        return Table(
            self.spark,
            f"{self.path}/{partition_col}={value}",
            StructType(fields),
            tuple(subpartition_cols),
        )

    def replace_partitions(self, dates: Sequence[date], rows: DataFrame) -> None:
        """Overwrite the top-level partitions for ``dates`` with ``rows``, preserving all others.

        New rows are fully computed before any existing data is modified. Partitions that receive
        no new rows are truncated last, which Spark's dynamic overwrite alone would not do.
        """
        existing_dates = {day for day in dates if self.partition(day).exists()}
        if existing_dates:
            rows = materialize(rows)
        if len(self.partition_by) > 1:
            # Dynamic overwrite would leave stale data in subpartitions that receive no new rows.
            self._empty(existing_dates)
        if dates:
            self._write(rows, "overwrite", "dynamic")
        if existing_dates:
            self._empty(
                existing_dates.difference(
                    collect_distinct_dates(rows, self.partition_by[0])
                )
            )

    def replace_after(
        self, watermark: date, dates: Sequence[date], rows: DataFrame
    ) -> None:
        """Overwrite all partitions after ``watermark`` up to and including the latest of ``dates``.

        ``rows`` must belong to ``dates``. This also clears data left by a failed load for any date
        that is now being skipped.
        """
        partition_col = self.partition_by[0]
        start_date = watermark + timedelta(days=1)
        end_date = max(dates)
        if (end_date - watermark).days > len(dates) and self.exists():
            uncommitted_df = self.read().filter(
                col(partition_col).between(start_date, end_date)
            )
            dates = sorted(
                {*dates, *collect_distinct_dates(uncommitted_df, partition_col)}
            )
        self.replace_partitions(dates, rows)

    def _empty(self, dates: Iterable[date]) -> None:
        for day in dates:
            self.partition(day).replace(self._no_rows())

    def _no_rows(self) -> DataFrame:
        return create_small_df(self.spark, [], self.schema)

    def _write(
        self, rows: DataFrame, mode: str, overwrite_mode: str = "static"
    ) -> None:
        input_types = {field.name: field.dataType for field in rows.schema}
        typed_df = rows.select(
            *[
                (
                    field.name
                    if input_types.get(field.name) == field.dataType
                    else col(field.name).cast(field.dataType)
                )
                for field in self.schema
            ]
        )
        if self.partition_by:
            # Rebalance to avoid small files while still splitting large partitions across tasks.
            typed_df = typed_df.hint("rebalance", *self.partition_by)
        writer = typed_df.write.option("partitionOverwriteMode", overwrite_mode)
        writer.parquet(self.path, mode, list(self.partition_by))


def save(rows: DataFrame, path: str, replace: bool = False) -> DataFrame:
    """Write ``rows`` to ``path`` and read them back. Overwrite only if ``replace`` is set."""
    rows.write.parquet(path, "overwrite" if replace else "errorifexists")
    return rows.sparkSession.read.schema(rows.schema).parquet(path)

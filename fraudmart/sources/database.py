"""JDBC source for the bank's operational database, and JDBC sink for any SQL database."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass, field
from datetime import date

from pyspark.sql import DataFrame, DataFrameReader, SparkSession
from pyspark.sql.functions import col, lit, trim

from fraudmart.schemas import SOURCE_TABLES, Dimension

# Fixed-width columns, which the source pads with spaces.
PADDED_COLUMNS = ("card_num", "account_num")


def conform_extract(extract_df: DataFrame, dimension: Dimension) -> DataFrame:
    """Map a dated source extract to the warehouse column names and trim padded columns."""
    renamed_df = extract_df.withColumnRenamed("account", "account_num")
    return renamed_df.select(
        *[
            trim(name).alias(name) if name in PADDED_COLUMNS else name
            for name in dimension.snapshot_schema.names
        ]
    )


@dataclass(frozen=True)
class Database:
    """A SQL database accessed over JDBC.

    Attributes:
        options: additional Spark JDBC options, such as ``user`` and ``password``.
        namespace: the database schema containing the tables, if not the connection's default.
        connections: maximum number of concurrent connections used to read or write one table.
        split_column: a date or numeric column used to range-partition reads across connections.
        key_hash: a SQL expression template for an integer hash of ``{key}``, such as
            ``hashtext({key})``. If set, keyed reads are hash-partitioned instead, which avoids
            skew from unevenly distributed dates.
    """

    spark: SparkSession
    url: str = field(repr=False)
    options: Mapping[str, str] = field(default_factory=dict, repr=False)
    namespace: str | None = None
    connections: int = 8
    split_column: str = "create_dt"
    key_hash: str | None = None

    def snapshot(self, dimension: Dimension, day: date) -> DataFrame:
        """Read all of ``clients``, ``accounts`` or ``cards`` as the snapshot for ``day``."""
        source_schema = SOURCE_TABLES[dimension]
        typed_cols = [
            col(column.name).cast(column.dataType).alias(column.name)
            for column in source_schema
        ]
        source_df = self.read(dimension.name, key=source_schema.names[0])
        return conform_extract(
            source_df.select(*typed_cols, lit(day).alias("update_dt")), dimension
        )

    def read(self, table: str, key: str | None = None) -> DataFrame:
        """Read a full table in parallel. Rows with a null partition key go to the first partition."""
        table_name = self._qualified(table)
        column = self.split_column
        if key and self.key_hash:
            bucket_expr = f"COALESCE(ABS(MOD({self.key_hash.format(key=key)}, {self.connections})), 0)"
            predicates = [
                f"{bucket_expr} = {bucket}" for bucket in range(self.connections)
            ]
            return self._reader().jdbc(self.url, table_name, predicates=predicates)
        bounds_query = f"SELECT MIN({column}) AS lowest, MAX({column}) AS highest FROM {table_name}"
        lower_bound, upper_bound = (
            self._reader().option("query", bounds_query).load().first()
        )
        reader = self._reader().option("dbtable", table_name)
        if lower_bound != upper_bound:
            reader = reader.options(
                partitionColumn=column,
                lowerBound=str(lower_bound),
                upperBound=str(upper_bound),
                numPartitions=self.connections,
            )
        return reader.load()

    def append(self, rows: DataFrame, table: str) -> None:
        """Insert rows in batches by column name, creating the table if it does not exist."""
        options = {
            "batchsize": "10000",
            "numPartitions": str(self.connections),
            **self.options,
        }
        rows.write.jdbc(self.url, self._qualified(table), "append", options)

    def _reader(self) -> DataFrameReader:
        options = {"url": self.url, "fetchsize": "10000", **self.options}
        return self.spark.read.format("jdbc").options(**options)

    def _qualified(self, table: str) -> str:
        return f"{self.namespace}.{table}" if self.namespace else table

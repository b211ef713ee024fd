"""Readers for a bank's data stored as a folder of Parquet tables."""

from __future__ import annotations

from dataclasses import dataclass
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from fraudmart import schemas
from fraudmart.schemas import ACCOUNTS, CARDS, CLIENTS, TERMINALS, Dimension
from fraudmart.sources.database import conform_extract

# Default load watermark: the last day assumed to be loaded into the stored tables. Jobs can override it.
DEFAULT_MARK = date(2024, 2, 28)

HISTORY_TABLES = {
    CLIENTS: "client_history",
    ACCOUNTS: "account_history",
    CARDS: "card_history",
    TERMINALS: "terminal_history",
}
EXTRACT_TABLES = {
    CLIENTS: "client_extracts",
    ACCOUNTS: "account_extracts",
    CARDS: "card_extracts",
}


@dataclass(frozen=True)
class BankTables:
    """Stored warehouse tables and pending deliveries, each read from ``<folder>/<name>.parquet``."""

    spark: SparkSession
    folder: str

    def path(self, name: str) -> str:
        return f"{self.folder}/{name}.parquet"

    def stored_locations(self) -> dict[str, str]:
        """Return the paths of the history tables and the transaction fact table, keyed by entity."""
        history_paths = {
            dimension.name: self.path(name)
            for dimension, name in HISTORY_TABLES.items()
        }
        return {**history_paths, "transactions": self.path("stored_transactions")}

    def transactions(self) -> DataFrame:
        return self._read("stored_transactions", schemas.TRANSACTIONS)

    def labelled_transactions(self) -> DataFrame:
        """Read the transactions with the investigators' labels in ``fraud_verdict``."""
        return self._read("stored_transactions", schemas.LABELLED_TRANSACTIONS)

    def history(self, dimension: Dimension) -> DataFrame:
        return self._read(HISTORY_TABLES[dimension], dimension.history_schema)

    def extracts(self, dimension: Dimension) -> DataFrame:
        """Read all daily extracts of a source database table, with source column names and values."""
        extract_schema = schemas.schema(
            schemas.SOURCE_TABLES[dimension], update_dt=schemas.DATE
        )
        return self._read(EXTRACT_TABLES[dimension], extract_schema)

    def snapshots(self, dimension: Dimension) -> DataFrame:
        """Read all daily snapshots of a dimension, with warehouse column names and trimmed keys."""
        if dimension is TERMINALS:
            return self._read("terminal_sheets", dimension.snapshot_schema)
        return conform_extract(self.extracts(dimension), dimension)

    def blacklist(self) -> DataFrame:
        """Read the rows of all blacklist sheets."""
        sheets_df = self._read("blacklist_sheets", schemas.BLACKLIST_SHEETS)
        return sheets_df.withColumnRenamed("passport", "passport_num")

    def transaction_lines(self) -> DataFrame:
        return self._read("transaction_lines", schemas.LINES)

    def workbooks(self) -> DataFrame:
        return self._read("branch_workbooks", schemas.WORKBOOKS)

    def _read(self, name: str, table_schema: StructType) -> DataFrame:
        return self.spark.read.schema(table_schema).parquet(self.path(name))

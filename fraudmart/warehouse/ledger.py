"""Ledger of loaded files, needed because a high-water mark cannot detect late-arriving files."""

from __future__ import annotations

from dataclasses import dataclass
from datetime import date, timedelta

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit

from fraudmart.operators.frames import union_all
from fraudmart.runtime import collect_distinct_dates, create_small_df
from fraudmart.schemas import DATE, MIN_DATE, TEXT, schema
from fraudmart.sources.deliveries import DailyDelivery, get_file_arrivals
from fraudmart.warehouse.store import Warehouse

_LEDGER_SCHEMA = schema(feed=TEXT, folder=TEXT, update_dt=DATE)

# Sentinel feed values for entries that record a day reported or skipped by a daily run, not a file.
REPORTED_DAY = "reported day"
SKIPPED_DAY = "passed day"


@dataclass(frozen=True)
class FileLedger:
    """Tracks loaded files. Entries are committed in the same ``Warehouse.update`` as their data."""

    warehouse: Warehouse
    name: str = "loaded_files"

    def entries(self) -> DataFrame:
        return self.warehouse.generation(self.name, _LEDGER_SCHEMA)

    def days(self, *entry_types: str) -> list[date]:
        return collect_distinct_dates(
            self.entries().filter(col("feed").isin(*entry_types))
        )

    def unloaded(self, arrivals_df: DataFrame) -> DataFrame:
        """Return the rows with no ledger entry for their ``feed``, ``folder`` and ``update_dt``."""
        return arrivals_df.join(self.entries(), _LEDGER_SCHEMA.names, "left_anti")

    def record(self, *arrival_dfs: DataFrame) -> None:
        entries_df = union_all(df.select(*_LEDGER_SCHEMA.names) for df in arrival_dfs)
        self.warehouse.extend(self.name, entries_df.hint("rebalance"))

    def close_day(self, delivery: DailyDelivery, previous_mark: date) -> None:
        """Record the delivery's files, its day as reported, and days skipped since ``previous_mark``."""
        day = delivery.day
        skipped_offsets = range(
            1, (day - previous_mark).days if previous_mark > MIN_DATE else 0
        )
        day_entries = [
            (REPORTED_DAY, "", day),
            *((SKIPPED_DAY, "", day - timedelta(offset)) for offset in skipped_offsets),
        ]
        lines_df = delivery.transaction_lines.withColumn("update_dt", lit(day))
        self.record(
            create_small_df(self.warehouse.spark, day_entries, _LEDGER_SCHEMA),
            get_file_arrivals("transactions", lines_df),
            get_file_arrivals("passport_blacklist", delivery.blacklist),
        )

"""Read the six feeds of a business day from landing folders or from stored tables."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass
from datetime import date
from functools import cached_property
from typing import Protocol

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from fraudmart import schemas
from fraudmart.operators.frames import filter_by_update_date, union_all
from fraudmart.operators.skew import broadcast_if_small
from fraudmart.runtime import collect_distinct_dates
from fraudmart.schemas import DIMENSIONS, SOURCE_TABLES, TERMINALS, Dimension
from fraudmart.sources import landing
from fraudmart.sources.database import Database
from fraudmart.sources.tables import BankTables
from fraudmart.sources.workbooks import (
    read_blacklist_workbooks,
    read_terminal_workbooks,
)


@dataclass(frozen=True)
class DailyDelivery:
    """All input data for one day. A feed with no delivery is an empty DataFrame.

    Attributes:
        snapshots: dimension snapshots. Terminal rows read from workbooks include ``folder``.
        blacklist: blacklist rows with their source ``folder``, which is an empty string for rows
            read from stored tables.
        silent_folders: for workbook sources, the folders that contain terminal files but produced
            no terminal rows for this day.
    """

    day: date
    transaction_lines: DataFrame
    snapshots: Mapping[Dimension, DataFrame]
    blacklist: DataFrame
    rejected_workbooks: DataFrame | None = None
    silent_folders: DataFrame | None = None


class FeedSource(Protocol):
    """Interface for the source of a daily run's input data."""

    def days(self) -> list[date]:
        """Return the business days that have a transaction file, in ascending order."""

    def delivery(self, day: date) -> DailyDelivery:
        """Return the six feeds for one of the available days."""

    def arrivals(self) -> DataFrame:
        """Return ``feed``, ``folder`` and ``update_dt`` for each transaction and blacklist file."""

    def contents(self, arrivals_df: DataFrame) -> tuple[DataFrame, DataFrame]:
        """Return the transaction lines and blacklist rows of the files in ``arrivals_df``."""


def get_file_arrivals(feed: str, rows: DataFrame) -> DataFrame:
    """Return one row per source file of ``rows``, identified by ``folder`` and ``update_dt``."""
    return rows.select(lit(feed).alias("feed"), "folder", "update_dt").distinct()


def _filter_by_arrivals(
    feed: str, rows: DataFrame, arrivals_df: DataFrame
) -> DataFrame:
    files_df = broadcast_if_small(arrivals_df.filter(col("feed") == feed))
    return rows.join(files_df, ["folder", "update_dt"], "left_semi")


@dataclass(frozen=True)
class TableFeedSource:
    """Feed source backed by deliveries already stored in Parquet tables."""

    tables: BankTables

    def days(self) -> list[date]:
        return landing.list_delivery_days(
            self.tables.transaction_lines(), "transactions"
        )

    def delivery(self, day: date) -> DailyDelivery:
        return DailyDelivery(
            day,
            landing.filter_by_file_dates(
                self.tables.transaction_lines(), "transactions", [day]
            ),
            {
                dim: filter_by_update_date(self.tables.snapshots(dim), day)
                for dim in DIMENSIONS
            },
            filter_by_update_date(self._sheets(), day),
        )

    def arrivals(self) -> DataFrame:
        files_df = (
            self.tables.transaction_lines().select(*schemas.FILE.names).distinct()
        )
        sheets_df = get_file_arrivals("passport_blacklist", self._sheets())
        return get_file_arrivals(
            "transactions", landing.filter_by_feed(files_df, "transactions")
        ).union(sheets_df)

    def contents(self, arrivals_df: DataFrame) -> tuple[DataFrame, DataFrame]:
        days = collect_distinct_dates(arrivals_df)
        lines_df = landing.filter_by_file_dates(
            self.tables.transaction_lines(), "transactions", days
        )
        return (
            _filter_by_arrivals(
                "transactions",
                landing.filter_by_feed(lines_df, "transactions"),
                arrivals_df,
            ),
            _filter_by_arrivals("passport_blacklist", self._sheets(), arrivals_df),
        )

    def _sheets(self) -> DataFrame:
        return self.tables.blacklist().withColumn("folder", lit(""))


@dataclass(frozen=True)
class LandingFeedSource:
    """Feed source backed by landing folder text files and workbooks, plus the operational database.

    The folder is listed once, so files that arrive later are picked up by the next run. Files are
    never moved or renamed: only the warehouse prevents duplicate loads.
    """

    spark: SparkSession
    root: str
    database: Database

    def days(self) -> list[date]:
        return landing.list_delivery_days(self._listing, "transactions")

    def delivery(self, day: date) -> DailyDelivery:
        def get_feed_files(feed: str) -> DataFrame:
            return landing.filter_by_file_dates(self._listing, feed, [day])

        terminals = read_terminal_workbooks(
            self._workbooks(get_feed_files("terminals"))
        )
        blacklist = read_blacklist_workbooks(
            self._workbooks(get_feed_files("passport_blacklist"))
        )
        snapshots = {dim: self.database.snapshot(dim, day) for dim in SOURCE_TABLES}
        terminal_folders_df = landing.filter_by_feed(self._listing, "terminals").select(
            "folder"
        )
        return DailyDelivery(
            day,
            landing.read_lines(
                self.spark, _collect_paths(get_feed_files("transactions"))
            ),
            {**snapshots, TERMINALS: terminals.rows.drop("row_no")},
            blacklist.rows.drop("row_no"),
            terminals.rejected.unionByName(blacklist.rejected),
            terminal_folders_df.subtract(terminals.rows.select("folder")),
        )

    def arrivals(self) -> DataFrame:
        feeds = ("transactions", "passport_blacklist")
        return union_all(
            get_file_arrivals(feed, landing.filter_by_feed(self._listing, feed))
            for feed in feeds
        )

    def contents(self, arrivals_df: DataFrame) -> tuple[DataFrame, DataFrame]:
        def get_feed_files(feed: str) -> DataFrame:
            return _filter_by_arrivals(
                feed, landing.filter_by_feed(self._listing, feed), arrivals_df
            )

        blacklist = read_blacklist_workbooks(
            self._workbooks(get_feed_files("passport_blacklist"))
        )
        return (
            landing.read_lines(
                self.spark, _collect_paths(get_feed_files("transactions"))
            ),
            blacklist.rows,
        )

    @cached_property
    def _listing(self) -> DataFrame:
        return landing.list_files(self.spark, self.root)

    def _workbooks(self, files_df: DataFrame) -> DataFrame:
        return landing.read_workbook_files(self.spark, _collect_paths(files_df))


def _collect_paths(files_df: DataFrame) -> list[str]:
    """Collect file paths for Spark's readers. Each folder has at most one file per feed and day."""
    return [path for (path,) in files_df.select("path").collect()]

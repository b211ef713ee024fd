"""List landing folder files, match them to a feed and day, and read them into DataFrames."""

from __future__ import annotations

import re
from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    collect_set,
    count,
    lit,
    monotonically_increasing_id,
    regexp_extract,
    replace,
    substring_index,
    url_decode,
    when,
)

from fraudmart import schemas
from fraudmart.functions.parsing import parse_day_first_date
from fraudmart.functions.values import first_match
from fraudmart.operators.frames import having
from fraudmart.operators.skew import broadcast_if_small
from fraudmart.runtime import materialize, create_small_df

# Daily file name pattern for each feed.
FILE_NAME_PATTERNS = {
    "transactions": "transactions_DDMMYYYY.txt",
    "terminals": "terminals_DDMMYYYY.xlsx",
    "passport_blacklist": "passport_blacklist_DDMMYYYY.xlsx",
}


def parse_file_date(feed: str) -> Column:
    """Parse the business day from ``file_name``; null unless it fully matches the feed's pattern."""
    pattern = re.escape(FILE_NAME_PATTERNS[feed]).replace("DDMMYYYY", r"(\d{8})")
    return parse_day_first_date(regexp_extract("file_name", rf"\A{pattern}\z", 1))


def format_file_name(feed: str, day: date) -> str:
    """Return a feed's file name for the given day."""
    return FILE_NAME_PATTERNS[feed].replace(
        "DDMMYYYY", f"{day.day:02}{day.month:02}{day.year:04}"
    )


def filter_by_feed(rows: DataFrame, feed: str) -> DataFrame:
    """Keep rows whose ``file_name`` matches the feed, and add the file date as ``update_dt``."""
    return having(rows.withColumn("update_dt", parse_file_date(feed)), "update_dt")


def filter_by_file_dates(rows: DataFrame, feed: str, days: Sequence[date]) -> DataFrame:
    """Keep rows from the feed's files for ``days``, using a filter that supports predicate pushdown."""
    return rows.filter(
        col("file_name").isin([format_file_name(feed, day) for day in days])
    )


def list_delivery_days(rows: DataFrame, feed: str) -> list[date]:
    """Return the days for which a feed has a file, in ascending order."""
    file_names_df = rows.select("file_name").distinct()
    days_df = file_names_df.agg(collect_set(parse_file_date(feed)).alias("days"))
    return sorted(days_df.first().days)


def add_file_status(files_df: DataFrame, watermark: date) -> DataFrame:
    """Label each file as ``ignored``, ``loaded``, ``next`` or ``waiting``, given the load watermark."""
    date_by_feed = {feed: parse_file_date(feed) for feed in FILE_NAME_PATTERNS}
    listing_df = files_df.select("folder", "file_name").distinct()
    dated_df = listing_df.withColumns(
        {
            "feed": first_match(
                (feed, day.isNotNull()) for feed, day in date_by_feed.items()
            ),
            "file_dt": coalesce(*date_by_feed.values()),
        }
    )
    is_pending = col("file_dt") > lit(watermark)
    next_date_df = dated_df.groupBy("feed").agg(
        F.min(when(is_pending, col("file_dt"))).alias("next")
    )
    status = first_match(
        [
            ("ignored", col("feed").isNull()),
            ("loaded", ~is_pending),
            ("next", col("file_dt") == col("next")),
        ]
    ).otherwise("waiting")
    # Safe to broadcast: one row per feed.
    joined_df = dated_df.join(broadcast(next_date_df), "feed", "left")
    return joined_df.select(*dated_df.columns, status.alias("status"))


def _split_path(path: Column) -> list[Column]:
    return [
        regexp_extract(path, r"(.*)/", 1).alias("folder"),
        substring_index(path, "/", -1).alias("file_name"),
    ]


def escape_glob_paths(paths: Sequence[str]) -> list[str]:
    """Escape glob metacharacters so that Spark treats the paths literally."""
    return [re.sub(r"([\\*?\[\]{}])", r"\\\1", path) for path in paths]


def select_file_paths(files_df: DataFrame) -> DataFrame:
    """Select ``folder``, ``file_name`` and ``path`` from a ``binaryFile`` DataFrame or stream."""
    return files_df.select(*_split_path(col("path")), "path")


def list_files(spark: SparkSession, root: str) -> DataFrame:
    """Recursively list the files in a landing folder without reading their contents."""
    return select_file_paths(_read_binary_files(spark, root))


def read_all_workbook_files(spark: SparkSession, root: str) -> DataFrame:
    """Read every workbook under a landing folder, with the schema of ``read_workbook_files``."""
    return _select_file_contents(_read_binary_files(spark, root, "*.xlsx"))


def read_workbook_files(spark: SparkSession, paths: Sequence[str]) -> DataFrame:
    """Read raw workbook files as ``folder``, ``file_name`` and ``file_bytes``."""
    if not paths:
        return create_small_df(spark, [], schemas.WORKBOOKS)
    return _select_file_contents(
        spark.read.format("binaryFile").load(escape_glob_paths(paths))
    )


def _read_binary_files(spark: SparkSession, root: str, pattern: str = "*") -> DataFrame:
    return spark.read.load(
        root, "binaryFile", recursiveFileLookup=True, pathGlobFilter=pattern
    )


def _select_file_contents(files_df: DataFrame) -> DataFrame:
    """Select file contents, taking ``file_name`` from ``_metadata`` so filters on it prune files."""
    folder, _ = _split_path(col("path"))
    return files_df.select(
        folder, "_metadata.file_name", col("content").alias("file_bytes")
    )


def read_lines(spark: SparkSession, paths: Sequence[str]) -> DataFrame:
    """Read text files as ``folder``, ``file_name``, ``line_no`` and ``line_text``.

    Large files are read as parallel blocks. Lines are numbered within each block and offset by the
    line count of the preceding blocks, so no file has to be processed by a single task. The text is
    read once and the result is materialized, so filtering for header lines avoids a full scan.
    """
    if not paths:
        return create_small_df(spark, [], schemas.LINES)
    lines_df = spark.read.text(escape_glob_paths(paths)).select(
        col("_metadata.file_path").alias("uri"),
        col("_metadata.file_block_start").alias("block"),
        monotonically_increasing_id().alias("serial"),
        col("value").alias("line_text"),
    )
    lines_df = materialize(lines_df)
    cumulative_lines = F.sum("lines").over(Window.partitionBy("uri").orderBy("block"))
    path = url_decode(replace("uri", lit("+"), lit("%2B")))
    block_offsets_df = (
        lines_df.groupBy("uri", "block")
        .agg(F.max("serial").alias("last_serial"), count("*").alias("lines"))
        .select(
            "uri",
            "block",
            *_split_path(path),
            (cumulative_lines - col("last_serial")).alias("shift"),
        )
    )
    numbered_df = lines_df.join(
        broadcast_if_small(materialize(block_offsets_df)), ["uri", "block"]
    ).select(
        "folder",
        "file_name",
        (col("serial") + col("shift")).alias("line_no"),
        "line_text",
    )
    return materialize(numbered_df)

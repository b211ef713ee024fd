"""Approximate analytics based on sketches and other compact summaries."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, lit

from fraudmart.analytics import estimates
from fraudmart.operators.bloom import build_bloom_filter, probe_bloom_filter
from fraudmart.operators.frames import having
from fraudmart.runtime import new_temp_path
from fraudmart.sources.tables import DEFAULT_MARK, BankTables
from fraudmart.sources.transaction_files import get_valid_rows, validate_lines
from fraudmart.warehouse.table import save


def approx_active_cards(
    spark: SparkSession, data_dir: str, out: str | None = None
) -> DataFrame:
    """Save daily distinct-card sketches per terminal, and estimate weekly counts from them."""
    sketches = estimates.build_daily_card_sketches(
        BankTables(spark, data_dir).transactions()
    )
    saved_sketches = save(
        sketches, f"{out or new_temp_path(spark, 'summary')}/daily_card_sketches"
    )
    return estimates.estimate_weekly_active_cards(saved_sketches)


def approx_amount_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the median, 90th and 99th percentile amount for each type and result.

    Every value is an observed amount, with a rank error of at most 0.02%. The quantiles show how
    many transactions an amount limit would affect.
    """
    return estimates.estimate_amount_quantiles(
        BankTables(spark, data_dir).transactions()
    )


def approx_heavy_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the cards and terminals that account for at least 0.5% of transactions.

    These heavy hitters dominate any statistic and may need dedicated rules.
    """
    return estimates.find_heavy_hitters(BankTables(spark, data_dir).transactions())


def approx_known_id_screen(
    spark: SparkSession,
    data_dir: str,
    out: str | None = None,
    mark: date = DEFAULT_MARK,
) -> DataFrame:
    """Save a Bloom filter of the fact table's ids, and check pending ids using only the filter.

    ``maybe_known`` is true for every stored id, with a false positive rate of about 0.3%. Only
    those ids need to be looked up in the fact table.
    """
    tables = BankTables(spark, data_dir)
    path = f"{out or new_temp_path(spark, 'summary')}/transaction_id_filter"
    bloom_filter = save(build_bloom_filter(tables.transactions(), "trans_id"), path)
    staged_df = having(
        get_valid_rows(validate_lines(tables.transaction_lines())), "trans_id"
    )
    pending_df = staged_df.filter(col("update_dt") > lit(mark))
    id_counts = pending_df.groupBy("trans_id").agg(count("*").alias("line_count"))
    return probe_bloom_filter(id_counts, bloom_filter, "trans_id", "maybe_known")

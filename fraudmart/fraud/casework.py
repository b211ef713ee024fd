"""Aggregate fraud hits into management summaries, rankings, investigation cases and review samples."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    asc,
    col,
    collect_set,
    count,
    count_distinct,
    count_if,
    date_sub,
    desc,
    floor,
    lag,
    sha2,
    sort_array,
    when,
)

from fraudmart.fraud.enrichment import Enricher
from fraudmart.functions.times import epoch_seconds, seconds_interval, transaction_day
from fraudmart.functions.values import is_true, total_amount
from fraudmart.operators.frames import having
from fraudmart.operators.sequence import top_n_per_group
from fraudmart.runtime import materialize
from fraudmart.schemas import SUCCESS


def _amount_at_risk() -> Column:
    """Return an aggregate expression that sums the amounts of successful transactions."""
    return total_amount(when(col("oper_result") == SUCCESS, col("amt"))).alias(
        "amt_at_risk"
    )


def summarize_hits(hits: DataFrame) -> DataFrame:
    """Aggregate hit count, distinct passports and amount at risk by day and rule.

    A null day or rule marks a total across that dimension.
    """
    per_passport = hits.groupBy("report_dt", "event_type", "passport_num").agg(
        count("*").alias("hit_count"), _amount_at_risk()
    )
    return per_passport.cube("report_dt", "event_type").agg(
        F.sum("hit_count").alias("hit_count"),
        count_distinct("passport_num").alias("passport_count"),
        total_amount("amt_at_risk").alias("amt_at_risk"),
    )


def riskiest_terminals(classified: DataFrame, top_n: int = 5) -> DataFrame:
    """Return the top terminals by hit count in each city, breaking ties by fewest transactions."""
    terminal_stats = (
        having(classified, "terminal_city")
        .groupBy("terminal_city", "terminal")
        .agg(
            count("event_type").alias("hit_count"),
            count("*").alias("transaction_count"),
        )
        .filter(col("hit_count") > 0)
    )
    order_by = [desc("hit_count"), asc("transaction_count"), asc("terminal")]
    return top_n_per_group(
        terminal_stats, ["terminal_city"], order_by, top_n, "city_rank"
    ).select(
        "terminal_city",
        "city_rank",
        "terminal",
        "hit_count",
        "transaction_count",
        (col("hit_count") / col("transaction_count")).alias("hit_share"),
    )


def sessionize_hits(hits: DataFrame, gap_seconds: int = 86400) -> DataFrame:
    """Sessionize each client's hits into cases, splitting at gaps longer than ``gap_seconds``.

    Hits in the same time bucket of that length always belong to one case. The window therefore runs
    over buckets instead of individual hits, so its partition size is bounded by the date range.
    """
    time_bucket = floor(epoch_seconds(col("trans_date")) / gap_seconds).alias("slot")
    bucket_stats = materialize(
        having(hits, "client_id")
        .groupBy("client_id", time_bucket, "card_num", "event_type")
        .agg(
            F.min("trans_date").alias("first_at"),
            F.max("trans_date").alias("last_at"),
            count("*").alias("hit_count"),
            _amount_at_risk(),
        )
    )
    window = Window.partitionBy("client_id").orderBy("slot")
    is_same_case = is_true(
        col("first_at") - lag("last_at").over(window) <= seconds_interval(gap_seconds)
    )
    bucket_to_case = (
        bucket_stats.groupBy("client_id", "slot")
        .agg(F.min("first_at").alias("first_at"), F.max("last_at").alias("last_at"))
        .withColumn("opens_at", when(~is_same_case, col("first_at")))
        .select("client_id", "slot", F.max("opens_at").over(window).alias("case_start"))
    )
    return (
        bucket_stats.join(bucket_to_case, ["client_id", "slot"])
        .groupBy("client_id", "case_start")
        .agg(
            F.max("last_at").alias("case_end"),
            F.sum("hit_count").alias("hit_count"),
            count_distinct("card_num").alias("card_count"),
            array_join(sort_array(collect_set("event_type")), ",").alias("event_types"),
            total_amount("amt_at_risk").alias("amt_at_risk"),
        )
    )


def sample_hits_for_review(hits: DataFrame, per_stratum: int = 5) -> DataFrame:
    """Sample transaction ids, stratified by day and rule, in deterministic SHA-256 hash order."""
    strata_cols = ["report_dt", "event_type"]
    population = (
        having(hits, "trans_id", *strata_cols)
        .select(*strata_cols, "trans_id")
        .distinct()
    )
    stratum_sizes = population.groupBy(*strata_cols).agg(
        count("trans_id").alias("stratum_size")
    )
    sampled = top_n_per_group(
        population, strata_cols, [sha2("trans_id", 256)], per_stratum, "draw_no"
    )
    return sampled.join(stratum_sizes, strata_cols).select(
        *strata_cols, "draw_no", "trans_id", "stratum_size"
    )


def compute_blacklist_exposure(
    enricher: Enricher, lookback_days: int = 30
) -> DataFrame:
    """Count and sum successful transactions per blacklisted passport, before and since ``entry_dt``.

    The period before ``entry_dt`` is limited to ``lookback_days``.
    """
    blacklisted_holders = having(
        enricher.spans.holders(with_blacklist=True), "entry_dt"
    )
    successes = enricher.dated().filter(col("oper_result") == SUCCESS)
    is_before_entry = transaction_day() < col("entry_dt")
    return (
        enricher.by_card(successes, blacklisted_holders, "inner")
        .filter(transaction_day() >= date_sub("entry_dt", lookback_days))
        .groupBy("passport_num", "entry_dt")
        .agg(
            count_if(is_before_entry).alias("before_count"),
            total_amount(when(is_before_entry, col("amt"))).alias("before_amt"),
            count_if(~is_before_entry).alias("after_count"),
            total_amount(when(~is_before_entry, col("amt"))).alias("after_amt"),
        )
    )

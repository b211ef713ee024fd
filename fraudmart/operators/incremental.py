"""Insert-only incremental loading and high-water mark (load mark) tracking."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, greatest, lit

from fraudmart.functions.values import is_true
from fraudmart.operators.frames import having
from fraudmart.operators.skew import (
    prepare_semi_join_keys,
    salted_join,
    prepare_for_skew_join,
)
from fraudmart.schemas import MIN_DATE


def flag_existing_keys(
    batches_df: DataFrame, target_df: DataFrame, key: str
) -> DataFrame:
    """Add ``known``: whether a row's key exists in ``target_df`` or in an earlier batch.

    A batch is one ``update_dt``. Null keys and duplicates within a batch do not count as known.
    The target's key column is scanned once for any number of batches and is the streamed side of
    the join, so task memory does not depend on the target's size. ``batches_df`` should be
    materialized.
    """
    key_dates_df = (
        having(batches_df, key)
        .groupBy(key)
        .agg(
            F.min("update_dt").alias("_first_dt"), F.max("update_dt").alias("_last_dt")
        )
    )
    incoming_keys_df = prepare_semi_join_keys(
        key_dates_df.select(key), batches_df.count()
    )
    existing_keys_df = target_df.select(key).join(incoming_keys_df, key, "left_semi")
    multi_batch_keys_df = key_dates_df.filter(col("_first_dt") < col("_last_dt"))
    duplicate_keys_df = (
        existing_keys_df.withColumn("_stored", lit(True))
        .unionByName(multi_batch_keys_df, allowMissingColumns=True)
        .groupBy(key)
        .agg(F.max("_stored").alias("_stored"), F.min("_first_dt").alias("_first_dt"))
    )
    is_known = is_true(col("_stored") | (col("_first_dt") < col("update_dt")))
    return salted_join(
        batches_df, prepare_for_skew_join(duplicate_keys_df, key), key, "left"
    ).select(*batches_df.columns, is_known.alias("known"))


def filter_new_rows(batches_df: DataFrame, target_df: DataFrame, key: str) -> DataFrame:
    """Return the rows that a day-by-day load would append to the insert-only ``target_df``."""
    return (
        flag_existing_keys(batches_df, target_df, key)
        .filter(~col("known"))
        .drop("known")
    )


def compute_load_mark_progress(batches_df: DataFrame) -> DataFrame:
    """Compute each entity's high-water mark across its batches; the mark never decreases.

    ``batches_df`` has one row per ``entity`` and ``batch_dt``, with the batch's latest date in
    ``batch_max``. Adds the mark before (``previous_dt``) and after (``max_update_dt``) each batch.
    """
    prior_batches_window = (
        Window.partitionBy("entity")
        .orderBy("batch_dt")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    previous_mark = greatest(
        F.max("batch_max").over(prior_batches_window), lit(MIN_DATE)
    )
    marks_df = batches_df.select(
        "entity", "batch_dt", previous_mark.alias("previous_dt"), "batch_max"
    )
    return marks_df.withColumn("max_update_dt", greatest("previous_dt", "batch_max"))

"""Data quality checks on the transaction fact table and the dimensions it references."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bool_or,
    col,
    count,
    count_distinct,
    datediff,
    inline,
    lit,
    struct,
    when,
)

from fraudmart import schemas
from fraudmart.fraud.enrichment import Enricher
from fraudmart.fraud.master_data import MasterData
from fraudmart.functions.times import transaction_day
from fraudmart.functions.values import any_of, total_amount
from fraudmart.operators.frames import having, union_all
from fraudmart.operators.skew import salted_join
from fraudmart.runtime import materialize
from fraudmart.schemas import ACCOUNTS, CARDS, CLIENTS, DELETED, TERMINALS


def find_duplicate_ids(transactions: DataFrame) -> DataFrame:
    """Summarise duplicate transaction ids. Only the id column is shuffled to detect them."""
    rows_with_id = having(transactions, "trans_id")
    counts = rows_with_id.groupBy("trans_id").count()
    duplicate_ids = materialize(counts.filter(col("count") > 1).select("trans_id"))
    return (
        salted_join(rows_with_id, duplicate_ids, "trans_id", "left_semi")
        .groupBy("trans_id")
        .agg(
            count("*").alias("row_count"),
            count_distinct(struct(*schemas.OPERATION.names)).alias("variant_count"),
            F.min("amt").alias("min_amt"),
            F.max("amt").alias("max_amt"),
            F.min("update_dt").alias("first_loaded_dt"),
            F.max("update_dt").alias("last_loaded_dt"),
        )
    )


def find_orphan_keys(transactions: DataFrame, master: MasterData) -> DataFrame:
    """Find foreign keys missing from their dimension's history and count the referencing rows."""
    foreign_keys = {
        "transaction_card": (transactions, "card_num", CARDS),
        "transaction_terminal": (transactions, "terminal", TERMINALS),
        "card_account": (master.history(CARDS), "account_num", ACCOUNTS),
        "account_client": (master.history(ACCOUNTS), "client", CLIENTS),
    }

    def select_keys(
        fk_name: str, df: DataFrame, column: str, is_target: bool
    ) -> DataFrame:
        return df.select(
            lit(fk_name).alias("link_name"),
            col(column).alias("missing_key"),
            lit(is_target).alias("is_target"),
        )

    key_dfs = []
    for fk_name, (df, column, target) in foreign_keys.items():
        key_dfs.append(select_keys(fk_name, df, column, False))
        key_dfs.append(
            select_keys(
                fk_name, having(master.history(target), target.key), target.key, True
            )
        )
    return (
        union_all(key_dfs)
        .groupBy("link_name", "missing_key")
        .agg(count("*").alias("row_count"), bool_or("is_target").alias("known"))
        .filter(~col("known"))
        .drop("known")
    )


def profile_load_latency(transactions: DataFrame) -> DataFrame:
    """Profile load latency per transaction day, with an exact 99th percentile from a histogram."""
    delay = col("delay")
    histogram = (
        having(transactions, "trans_date")
        .groupBy(
            transaction_day().alias("trans_day"),
            datediff("update_dt", transaction_day()).alias("delay"),
        )
        .agg(count("*").alias("rows"), F.sum("amt").alias("amt"))
    )
    day_window = Window.partitionBy("trans_day")
    cumulative_rows = F.sum("rows").over(day_window.orderBy("delay"))
    total_rows = F.sum("rows").over(day_window)
    latency_buckets = {
        "early_rows": delay < 0,
        "on_time_rows": delay == 0,
        "late_rows": delay > 0,
    }
    return (
        histogram.withColumn(
            "nearly_complete", 100 * cumulative_rows >= 99 * total_rows
        )
        .groupBy("trans_day")
        .agg(
            F.sum("rows").alias("row_count"),
            *[
                F.sum(when(condition, col("rows")).otherwise(0)).alias(name)
                for name, condition in latency_buckets.items()
            ],
            total_amount(when(delay > 0, col("amt"))).alias("late_amt"),
            F.max(delay).alias("max_delay"),
            F.min(when(col("nearly_complete"), delay)).alias("delay_99"),
        )
    )


def find_activity_after_deletion(enricher: Enricher) -> DataFrame:
    """Summarise transactions per terminal, card, account and client while it was soft-deleted."""

    def get_deleted_spans(
        spans: DataFrame, join_key: str, entity_keys: dict[str, str]
    ) -> DataFrame:
        is_deleted = {
            entity: col(f"{entity}_deleted_flg") == DELETED for entity in entity_keys
        }
        entity_structs = [
            struct(
                lit(entity).alias("entity"),
                when(is_deleted[entity], col(key)).alias("entity_key"),
            )
            for entity, key in entity_keys.items()
        ]
        deleted_spans = spans.filter(any_of(is_deleted.values()))
        unpivoted = deleted_spans.select(
            join_key, "from_dt", "to_dt", inline(array(*entity_structs))
        )
        return having(unpivoted, "entity_key")

    cardholder_keys = {
        "cards": "card_num",
        "accounts": "account_num",
        "clients": "client_id",
    }
    card_spans = get_deleted_spans(
        enricher.spans.holders(), "card_num", cardholder_keys
    )
    terminal_spans = get_deleted_spans(
        enricher.spans.terminals(), "terminal", {"terminals": "terminal"}
    )
    return (
        enricher.by_card(enricher.dated(), card_spans, "inner")
        .unionByName(enricher.by_terminal(enricher.dated(), terminal_spans, "inner"))
        .groupBy("entity", "entity_key")
        .agg(
            count("*").alias("transaction_count"),
            total_amount().alias("amt_sum"),
            F.min("trans_date").alias("first_at"),
            F.max("trans_date").alias("last_at"),
        )
    )

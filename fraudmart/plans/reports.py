"""Jobs that build the fraud mart variants and their underlying enriched views."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from fraudmart import schemas
from fraudmart.fraud import report
from fraudmart.fraud.enrichment import AllVersionsEnricher, Enricher, build_feature_view
from fraudmart.fraud.rules import Rules
from fraudmart.operators.versions import DateRange
from fraudmart.runtime import new_temp_path
from fraudmart.sources.tables import DEFAULT_MARK, BankTables
from fraudmart.warehouse.table import Table


def _open_mart_table(spark: SparkSession, out: str | None) -> Table:
    path = f"{out or new_temp_path(spark, 'report')}/fraud_mart"
    return Table(spark, path, schemas.FRAUD_MART, ("report_dt",))


def fraud_report_all_days(
    spark: SparkSession, data_dir: str, out: str | None = None
) -> DataFrame:
    """Build the full fraud mart retrospectively from all stored rows and blacklist sheets.

    Returns one row per flagged transaction, labelled with the first matching rule. This finds more
    hits than the daily reports because it includes late-arriving rows and later blacklist entries.
    """
    tables = BankTables(spark, data_dir)
    mart = _open_mart_table(spark, out)
    mart.write_once(
        report.mart_rows(
            report.compute_all_hits(Enricher(tables.transactions(), tables))
        )
    )
    return mart.read()


def fraud_report_day(
    spark: SparkSession, data_dir: str, out: str | None = None, day: date = DEFAULT_MARK
) -> DataFrame:
    """Build the report for one business day and overwrite that day's partition in the mart."""
    tables = BankTables(spark, data_dir)
    mart = _open_mart_table(spark, out)
    context_df = report.select_days_with_context(
        tables.transactions(), DateRange(day, day)
    )
    mart.replace_partitions(
        [day], report.mart_rows(report.day_hits(context_df, tables, day))
    )
    return mart.read().filter(col("report_dt") == lit(day))


def fraud_mart_replay(
    spark: SparkSession, data_dir: str, out: str | None = None
) -> DataFrame:
    """Replay the daily reports to restore or audit the mart.

    Each day uses only transactions and sheets with an ``update_dt`` on or before that day. A
    late-arriving row is therefore never reported, but it does provide context for later days.
    """
    tables = BankTables(spark, data_dir)
    mart = _open_mart_table(spark, out)
    enricher = Enricher(tables.transactions(), tables)
    hits_df = report.replay_daily_hits(enricher, enricher.load_days)
    mart.replace_partitions(enricher.load_days, report.mart_rows(hits_df))
    return mart.read()


def fraud_report_strict(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the report using strict rule settings, for hits that must be defensible in a dispute.

    A passport is treated as blacklisted only from its entry date, and an amount-guessing chain must
    fit within the time limit including its successful transaction.
    """
    tables = BankTables(spark, data_dir)
    rules = Rules(time_whole_chain=True, blacklist_from_entry=True)
    return report.mart_rows(
        report.compute_all_hits(Enricher(tables.transactions(), tables), rules)
    )


def fraud_report_all_versions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply the rules while ignoring dimension validity dates, as a legacy mart may have done.

    Each combination of dimension versions is treated as a transaction. This join fan-out duplicates
    some hits and masks others, which makes the result useful for reconciling legacy figures.
    """
    tables = BankTables(spark, data_dir)
    # All stored columns are part of the sort order, because tied rows interleave their versions.
    enricher = AllVersionsEnricher(tables.labelled_transactions(), tables)
    return report.mart_rows(report.compute_all_hits(enricher))


def missed_fraud_hits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return transactions whose daily report label differs from their retrospective label.

    A null daily label indicates a missed hit. A null final label indicates a hit that should be
    retracted.
    """
    tables = BankTables(spark, data_dir)
    return report.find_label_corrections(tables.transactions(), tables)


def fraud_features(
    spark: SparkSession, data_dir: str, view: str = "fraud_features"
) -> DataFrame:
    """Register the rule input features as a temporary view for SQL analysis."""
    tables = BankTables(spark, data_dir)
    build_feature_view(tables.transactions(), tables).createOrReplaceTempView(view)
    return spark.table(view)


def as_of_enrichment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Enrich each transaction with its dimension attributes using point-in-time joins.

    Returns exactly one row per transaction, even if the dimension histories are inconsistent.
    Attributes are null where a join key is missing or unmatched.
    """
    tables = BankTables(spark, data_dir)
    enriched_df = Enricher(tables.transactions(), tables).enriched()
    return enriched_df.select(
        "trans_id",
        "trans_date",
        "amt",
        "card_num",
        "terminal",
        "terminal_type",
        "terminal_city",
        "account_num",
        "valid_to",
        "client_id",
        "passport_num",
        "passport_valid_to",
        "phone",
    )


def all_versions_enrichment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join transactions to all versions of their dimension records, ignoring validity dates.

    Returns one row per combination, with each version's start date. Use it to look up every past
    owner of a card or location of a terminal.
    """
    tables = BankTables(spark, data_dir)
    enriched_df = AllVersionsEnricher(tables.transactions(), tables).enriched()
    return enriched_df.select(
        "trans_id",
        "trans_date",
        "card_num",
        "terminal_city",
        col("terminals_version.start_dt").alias("terminal_start_dt"),
        "account_num",
        col("cards_version.start_dt").alias("card_start_dt"),
        "client_id",
        col("accounts_version.start_dt").alias("account_start_dt"),
        "passport_num",
        col("clients_version.start_dt").alias("client_start_dt"),
    )

"""Load transaction files and blacklist sheets that arrive after their business day was closed."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date, timedelta

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from fraudmart import schemas
from fraudmart.fraud.enrichment import Enricher
from fraudmart.fraud.report import compute_all_hits, mart_rows, get_lookahead_period
from fraudmart.fraud.rules import DEFAULT_RULES, Rules
from fraudmart.operators.incremental import filter_new_rows
from fraudmart.operators.versions import DateRange
from fraudmart.runtime import (
    run_concurrently,
    collect_distinct_dates,
    materialize,
    work_scope,
)
from fraudmart.sources.deliveries import FeedSource, get_file_arrivals
from fraudmart.sources.transaction_files import (
    get_valid_rows,
    validate_lines,
    get_rejected_lines,
)
from fraudmart.warehouse.daily import CONTEXT_SUFFIX, read_stored_context
from fraudmart.warehouse.id_index import UNINDEXED_TABLE, IdIndex
from fraudmart.warehouse.ledger import SKIPPED_DAY, REPORTED_DAY, FileLedger
from fraudmart.warehouse.staging import stage
from fraudmart.warehouse.store import LATE_ROW_TABLES, STORED_SCHEMAS, Warehouse


def load_late_arrivals(
    warehouse: Warehouse,
    feeds: FeedSource,
    rules: Rules = DEFAULT_RULES,
    days: Sequence[date] = (),
) -> list[date]:
    """Load files for closed days that are missing from the ledger, and return their dates.

    Rows are deduplicated against all stored keys, including those from later days. All reports from
    the earliest affected day onward are then recomputed using the data now available. The load is
    atomic and idempotent, and does not move any high-water mark. An unreadable blacklist workbook
    is not recorded as loaded, so it can be redelivered.

    Args:
        days: Check only these days, and recompute reports from the earliest of them even if no
            files are loaded. Defaults to checking every day closed by a daily run.
    """
    ledger = FileLedger(warehouse)
    is_closed_day = col("update_dt").isin(
        list(days) or ledger.days(REPORTED_DAY, SKIPPED_DAY)
    )
    with work_scope(warehouse.spark), warehouse.update():
        missing = materialize(ledger.unloaded(feeds.arrivals().filter(is_closed_day)))
        loaded_days = (
            [] if missing.isEmpty() else _load_missing_files(warehouse, feeds, missing)
        )
        earliest_day = min([*days, *loaded_days], default=date.max)
        if stale_days := [
            day for day in ledger.days(REPORTED_DAY) if day >= earliest_day
        ]:
            _recompute_reports(warehouse, stale_days, rules)
    return loaded_days


def get_late_rows(warehouse: Warehouse, entity: str) -> DataFrame:
    """Return all late-arriving rows appended to ``transactions`` or ``passports``."""
    return warehouse.generation(LATE_ROW_TABLES[entity], STORED_SCHEMAS[entity])


def _load_missing_files(
    warehouse: Warehouse, feeds: FeedSource, missing: DataFrame
) -> list[date]:
    lines_df, sheets_df = feeds.contents(missing)
    validated_df = materialize(validate_lines(lines_df.select(*schemas.LINES.names)))
    transaction_files_df = missing.filter(col("feed") == "transactions")
    loaded_files_df = transaction_files_df.unionByName(
        get_file_arrivals("passport_blacklist", sheets_df)
    )

    def append_transactions() -> None:
        staged_df = stage(warehouse, "transactions", get_valid_rows(validated_df))
        next_day = warehouse.mark("transactions") + timedelta(days=1)
        new_rows_df = filter_new_rows(
            staged_df, IdIndex(warehouse).known_ids(staged_df, next_day), "trans_id"
        )
        context_tables = [
            name for name in warehouse.entities() if name.endswith(CONTEXT_SUFFIX)
        ]
        new_rows_df = new_rows_df.select(*schemas.TRANSACTIONS.names)
        warehouse.extend(
            LATE_ROW_TABLES["transactions"],
            new_rows_df,
            also=[UNINDEXED_TABLE, *context_tables],
        )

    def append_passports() -> None:
        staged_df = stage(warehouse, "passports", sheets_df)
        new_rows_df = filter_new_rows(staged_df, warehouse.blacklist(), "passport_num")
        warehouse.extend(LATE_ROW_TABLES["passports"], new_rows_df)

    def quarantine_lines() -> None:
        # A failed attempt may have already quarantined these files' rejected lines, so replace them.
        quarantine = warehouse.quarantine("transactions")
        file_days = collect_distinct_dates(transaction_files_df)
        existing_df = quarantine.read().filter(col("update_dt").isin(file_days))
        retained_df = existing_df.join(
            transaction_files_df, ["folder", "update_dt"], "left_anti"
        )
        quarantine.replace_partitions(
            file_days, retained_df.unionByName(get_rejected_lines(validated_df))
        )

    if days := collect_distinct_dates(loaded_files_df):
        run_concurrently(
            warehouse.spark, [append_transactions, append_passports, quarantine_lines]
        )
        FileLedger(warehouse).record(loaded_files_df)
    return days


def _recompute_reports(warehouse: Warehouse, days: list[date], rules: Rules) -> None:
    period = DateRange(days[0], days[-1])
    context_df = read_stored_context(warehouse, period, rules)
    enricher = Enricher(context_df, warehouse, get_lookahead_period(period, rules))
    hits_df = compute_all_hits(enricher, rules).filter(col("report_dt").isin(days))
    warehouse.mart.replace_partitions(days, mart_rows(hits_df))

"""Daily batch pipeline: stage the six feeds, update the warehouse and build the fraud report."""

from __future__ import annotations

import logging
from collections.abc import Iterable
from dataclasses import dataclass
from datetime import date
from functools import partial

from pyspark.sql import DataFrame

from fraudmart import schemas
from fraudmart.fraud.report import (
    select_days_with_context,
    day_hits,
    mart_rows,
    get_lookahead_period,
    recent_operations,
)
from fraudmart.fraud.rules import DEFAULT_RULES, Rules
from fraudmart.functions.times import start_of_day
from fraudmart.operators.versions import DateRange
from fraudmart.runtime import run_concurrently, work_scope
from fraudmart.schemas import DIMENSIONS, ENTITY_KEYS, MIN_DATE, TERMINALS
from fraudmart.sources.deliveries import DailyDelivery, FeedSource
from fraudmart.warehouse import loads
from fraudmart.warehouse.branches import find_delete_exempt_terminals
from fraudmart.warehouse.id_index import IdIndex
from fraudmart.warehouse.ledger import FileLedger
from fraudmart.warehouse.staging import stage_delivery
from fraudmart.warehouse.store import Warehouse

log = logging.getLogger(__name__)

# Name suffix of the context tables, which hold each card's most recent operations.
CONTEXT_SUFFIX = "_operations"
# Each load appends a part to the context table, which is compacted at this many parts.
CONTEXT_PARTS = 7


@dataclass(frozen=True)
class DailyRun:
    """Loads business days into a warehouse. Safe to rerun after a failure.

    Attributes:
        delete_day: Effective date for deletions, typically today. Defaults to the business day.
    """

    warehouse: Warehouse
    feeds: FeedSource
    rules: Rules = DEFAULT_RULES
    delete_day: date | None = None

    def pending_days(self) -> list[date]:
        """Return the days after the high-water mark for which transactions were delivered."""
        return loads.get_pending_days(self.warehouse, "transactions", self.feeds.days())

    def run(self, max_days: int | None = None) -> list[date]:
        """Load and report pending days, up to ``max_days`` if set, and return the days processed."""
        days = self.pending_days()[:max_days]
        for day in days:
            self.run_day(day)
        return days

    def run_day(self, day: date) -> None:
        """Load and report one day. Changes commit only when the high-water marks are saved at the end."""
        previous = self.warehouse.mark("transactions")
        if day <= previous:
            raise ValueError(f"{day} is not after the transactions mark, {previous}")
        with work_scope(self.warehouse.spark), self.warehouse.update():
            delivery = self.load(day, ENTITY_KEYS)
            run_concurrently(
                self.warehouse.spark,
                [
                    partial(self._report, day, previous),
                    partial(FileLedger(self.warehouse).close_day, delivery, previous),
                ],
            )
        log.info("loaded and reported %s", day)

    def load(self, day: date, entities: Iterable[str]) -> DailyDelivery:
        """Stage the day's feeds and write the tables for ``entities``, without building the report."""
        warehouse = self.warehouse
        delivery = self.feeds.delivery(day)
        staging_task = partial(stage_delivery, warehouse, delivery)
        index = IdIndex(warehouse)
        run_concurrently(warehouse.spark, [staging_task, partial(index.prepare, day)])
        pending_entities = [
            entity for entity in entities if warehouse.mark(entity) < day
        ]
        run_concurrently(
            warehouse.spark,
            [
                partial(self._load_staged, entity, delivery)
                for entity in pending_entities
            ],
        )
        return delivery

    def _load_staged(self, entity: str, delivery: DailyDelivery) -> None:
        warehouse, day = self.warehouse, delivery.day
        staged_df = warehouse.staging(entity).read()
        if entity == "transactions":
            self._append_transactions(staged_df, day)
        elif entity == "passports":
            loads.append_passports(warehouse, staged_df, [day])
        elif staged_df.isEmpty():
            log.warning(
                "no %s were delivered for %s; their history stays as it is", entity, day
            )
            warehouse.advance(entity, day)
        else:
            dimension = next(dim for dim in DIMENSIONS if dim.name == entity)
            is_per_folder = (
                dimension is TERMINALS and delivery.silent_folders is not None
            )
            exempt_keys_df = (
                find_delete_exempt_terminals(warehouse, delivery)
                if is_per_folder
                else None
            )
            loads.merge_snapshot(
                warehouse, dimension, staged_df, day, self.delete_day, exempt_keys_df
            )

    def _report(self, day: date, previous: date) -> None:
        recent_operations_df = self.warehouse.generation(
            self._context_name, schemas.TRANSACTIONS
        )
        context_df = select_days_with_context(
            recent_operations_df, DateRange(day, day), self.rules
        )
        hits_df = day_hits(context_df, self.warehouse, day, self.rules)
        self.warehouse.mart.replace_after(previous, [day], mart_rows(hits_df))

    @property
    def _context_name(self) -> str:
        return f"last_{self.rules.rejects}{CONTEXT_SUFFIX}"

    def _append_transactions(self, staged_df: DataFrame, day: date) -> None:
        """Append the day's rows to the fact table and the context table of recent card operations.

        The report reads the context table instead of the fact table. It is rebuilt from the fact
        table only if the previous day was not loaded by a daily run. Stale operations do not affect
        the report, so they are pruned only once every ``CONTEXT_PARTS`` loads.
        """
        warehouse = self.warehouse
        context_name = self._context_name
        is_context_current = (
            MIN_DATE < warehouse.mark(context_name) == warehouse.mark("transactions")
        )
        if is_context_current:
            existing_df = warehouse.generation(context_name, schemas.TRANSACTIONS)
        else:
            existing_df = warehouse.transactions()
        loads.append_transactions(warehouse, staged_df, [day])
        loaded_df = warehouse.transactions_loaded_since(day)
        if is_context_current and len(warehouse.parts(context_name)) < CONTEXT_PARTS:
            warehouse.extend(context_name, loaded_df)
        else:
            combined_df = existing_df.unionByName(loaded_df)
            warehouse.replace(
                context_name,
                recent_operations(combined_df, start_of_day(day), self.rules),
            )
        warehouse.set_mark(context_name, day)


def rebuild_daily_report(
    warehouse: Warehouse, day: date, rules: Rules = DEFAULT_RULES
) -> None:
    """Rebuild one day of the mart from the full fact table, including late-arriving rows."""
    context_df = read_stored_context(warehouse, DateRange(day, day), rules)
    warehouse.mart.replace_partitions(
        [day], mart_rows(day_hits(context_df, warehouse, day, rules))
    )


def read_stored_context(
    warehouse: Warehouse, days: DateRange, rules: Rules
) -> DataFrame:
    """Run ``select_days_with_context`` on the fact table, pruning partitions for rows in ``days``."""
    period_df = warehouse.transactions(dated=get_lookahead_period(days, rules))
    return select_days_with_context(warehouse.transactions(), days, rules, period_df)

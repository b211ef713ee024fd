"""Streaming jobs that apply the fraud rules to transactions arriving in ``update_dt`` order."""

from __future__ import annotations

from collections.abc import Callable
from datetime import date, timedelta
from functools import cached_property, partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, datediff, explode, isnotnull, lit

from fraudmart import schemas
from fraudmart.fraud.enrichment import Enricher, get_lag_lead_columns
from fraudmart.fraud.master_data import (
    MasterData,
    ValidityIntervals,
    MaterializedIntervals,
)
from fraudmart.fraud.report import (
    mart_rows,
    filter_to_active_cards,
    get_lookahead_period,
    recent_operations,
    replay_daily_hits,
)
from fraudmart.fraud.rules import DEFAULT_RULES, Rules
from fraudmart.functions.times import start_of_day, seconds_interval, transaction_day
from fraudmart.functions.values import all_matches, first_match
from fraudmart.operators.frames import having
from fraudmart.operators.skew import broadcast_if_small
from fraudmart.operators.versions import DateRange
from fraudmart.runtime import (
    run_concurrently,
    collect_distinct_dates,
    materialize,
    create_small_df,
)
from fraudmart.schemas import DATE, MIN_DATE, TEXT, TIMESTAMP, schema
from fraudmart.streaming.base import (
    IncrementalRowState,
    DoubleBufferedState,
    StreamingJob,
)
from fraudmart.warehouse.table import Table, save

# Allowed lateness: rows loaded more than this many days after their transaction date are too late
# for live alerts.
MAX_DELAY_DAYS = 2

_CLOCK_SCHEMA = schema(update_dt=DATE)
_OPERATION_SCHEMA = schema(trans_id=TEXT, trans_date=TIMESTAMP, card_num=TEXT)
SEQUENCE_ALERTS_SCHEMA = schema(_OPERATION_SCHEMA, event_type=TEXT)
DOCUMENT_ALERTS_SCHEMA = schema(
    _OPERATION_SCHEMA, update_dt=DATE, passport=TEXT, phone=TEXT, event_type=TEXT
)


def is_too_late(max_delay_days: int) -> Column:
    return datediff("update_dt", transaction_day()) > max_delay_days


class _RuleJob(StreamingJob):
    """Base class for streaming fraud rule jobs.

    Master data is read once, in the first micro-batch. Start a new job to pick up later changes.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        master: MasterData,
        rules: Rules = DEFAULT_RULES,
    ) -> None:
        super().__init__(spark, folder)
        self.master = master
        self.rules = rules
        self._carried = IncrementalRowState(
            spark, f"{folder}/carried", schemas.TRANSACTIONS
        )
        self._stored: dict[str, DataFrame] = {}

    @cached_property
    def _spans(self) -> ValidityIntervals:
        return MaterializedIntervals(self.master, load=self._stored_spans)

    def _stored_spans(
        self, name: str, build_intervals: Callable[[], DataFrame]
    ) -> DataFrame:
        if name not in self._stored:
            self._stored[name] = save(
                build_intervals(), f"{self.folder}/spans/{name}", replace=True
            )
        return self._stored[name]


class DocumentScreening(_RuleJob):
    """Applies the passport and contract rules to each transaction on arrival, in any order."""

    def process(self, batch_df: DataFrame, batch_id: int) -> None:
        enricher = Enricher(batch_df, self._spans)
        event_type = first_match(self.rules.document_rules(known_by=col("update_dt")))
        holders_df = enricher.spans.holders(with_blacklist=True)
        candidates_df = holders_df.filter(
            isnotnull("listed_dt")
            | enricher.spans.may_expire("passport_valid_to")
            | enricher.spans.may_expire("valid_to")
        )
        screened_df = enricher.by_card(
            enricher.dated(), candidates_df, "inner"
        ).withColumns({"event_type": event_type, "passport": col("passport_num")})
        self.sink("alerts", DOCUMENT_ALERTS_SCHEMA).write(
            having(screened_df, "event_type"), batch_id
        )

    def result(self) -> DataFrame:
        return self.sink("alerts", DOCUMENT_ALERTS_SCHEMA).read()


class FraudReport(_RuleJob):
    """Writes each load day's report to a mart, using all earlier transactions as lookback context."""

    @cached_property
    def mart(self) -> Table:
        return Table(
            self.spark, f"{self.folder}/fraud_mart", schemas.FRAUD_MART, ("report_dt",)
        )

    def process(self, batch_df: DataFrame, batch_id: int) -> None:
        incoming_df = batch_df.select(*schemas.TRANSACTIONS.names)
        days = collect_distinct_dates(batch_df)
        combined_df = self._carried.read_before(batch_id).unionByName(incoming_df)
        since = start_of_day(max(days, default=MIN_DATE))

        def write_report() -> None:
            if days:
                period = DateRange(days[0], days[-1])
                context_df = filter_to_active_cards(combined_df, period, self.rules)
                enricher = Enricher(
                    context_df, self._spans, get_lookahead_period(period, self.rules)
                )
                hits_df = replay_daily_hits(enricher, days, self.rules)
                self.mart.replace_partitions(days, mart_rows(hits_df))

        retention_filter = partial(recent_operations, since=since, rules=self.rules)
        run_concurrently(
            self.spark,
            [
                write_report,
                lambda: self._carried.add(incoming_df, batch_id, retention_filter),
            ],
        )

    def result(self) -> DataFrame:
        return self.mart.read()


class SequenceAlerts(_RuleJob):
    """Emits city-change and amount-guessing alerts for transactions that may arrive out of order.

    An alert is emitted immediately as *provisional*. It becomes *settled* once no row within the
    allowed lateness can fall between the transaction and its adjacent ones; until then, a late row
    may retract it. Each micro-batch re-evaluates only the cards it contains; alerts for other cards
    settle as the watermark advances.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        master: MasterData,
        rules: Rules = DEFAULT_RULES,
        max_delay_days: int = MAX_DELAY_DAYS,
    ) -> None:
        super().__init__(spark, folder, master, rules)
        self.max_delay_days = max_delay_days
        self.settled = self.sink("settled_alerts", SEQUENCE_ALERTS_SCHEMA)
        self.provisional = Table(
            spark, f"{folder}/provisional_alerts", SEQUENCE_ALERTS_SCHEMA
        )
        self.too_late = self.sink("too_late", schemas.TRANSACTIONS)
        self._unsettled = DoubleBufferedState(
            spark, f"{folder}/unsettled", SEQUENCE_ALERTS_SCHEMA
        )
        self._clock = DoubleBufferedState(spark, f"{folder}/clock", _CLOCK_SCHEMA)

    def process(self, batch_df: DataFrame, batch_id: int) -> None:
        is_late = is_too_late(self.max_delay_days)
        incoming_df = (
            having(batch_df, "card_num")
            .filter(~is_late)
            .select(*schemas.TRANSACTIONS.names)
        )
        previous_day = max(
            collect_distinct_dates(self._clock.read_before(batch_id)), default=MIN_DATE
        )
        current_day = max([previous_day, *collect_distinct_dates(batch_df)])
        is_settled = col("trans_date") < self._horizon(current_day)

        def write_alerts() -> None:
            cards_df = broadcast_if_small(incoming_df.select("card_num").distinct())
            history_df = self._carried.read_before(batch_id).join(
                cards_df, "card_num", "left_semi"
            )
            was_settled = col("trans_date") < self._horizon(previous_day)
            combined_df = history_df.withColumn("settled", was_settled).unionByName(
                incoming_df.withColumn("settled", lit(False))
            )
            unchanged_alerts_df = self._unsettled.read_before(batch_id).join(
                cards_df, "card_num", "left_anti"
            )
            alerts_df = materialize(
                self._alerts(materialize(combined_df)).unionByName(unchanged_alerts_df)
            )
            self.settled.write(alerts_df.filter(is_settled), batch_id)
            self._unsettled.write(alerts_df.filter(~is_settled), batch_id)
            self.provisional.replace(alerts_df.filter(~is_settled))

        retention_filter = partial(
            recent_operations, since=self._horizon(current_day), rules=self.rules
        )
        run_concurrently(
            self.spark,
            [
                write_alerts,
                lambda: self.too_late.write(batch_df.filter(is_late), batch_id),
                lambda: self._carried.add(incoming_df, batch_id, retention_filter),
                lambda: self._clock.write(
                    create_small_df(self.spark, [(current_day,)], _CLOCK_SCHEMA),
                    batch_id,
                ),
            ],
        )

    def _horizon(self, load_day: date) -> Column:
        """Return the watermark for ``load_day``. Late rows cannot affect transactions before it."""
        earliest_accepted_time = start_of_day(
            load_day - timedelta(days=self.max_delay_days)
        )
        return earliest_accepted_time - seconds_interval(self.rules.city_seconds)

    def _alerts(self, transactions_df: DataFrame) -> DataFrame:
        enricher = Enricher(transactions_df, self._spans)
        event_type = explode(all_matches(self.rules.sequence_rules()))
        enriched_df = enricher.with_terminal(transactions_df)
        return (
            enricher.cards.shift(
                enriched_df, get_lag_lead_columns(self.rules.rejects), complete=True
            )
            .filter(~col("settled"))
            .select(*_OPERATION_SCHEMA.names, event_type.alias("event_type"))
        )

    def result(self) -> DataFrame:
        """Return settled and provisional alerts. All are final once the stream has ended."""
        return self.settled.read().unionByName(self.provisional.read())

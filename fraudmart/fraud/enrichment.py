"""Enrich transactions with the terminal, cardholder and lag/lead columns that the rules need."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass, replace
from datetime import date
from functools import cached_property

from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, collect_set, isnull, lit, zeroifnull

from fraudmart.fraud.master_data import (
    AllVersions,
    MasterData,
    RankedVersions,
    ValidityIntervals,
)
from fraudmart.functions.times import transaction_day
from fraudmart.operators.cuts import SplitPoints
from fraudmart.operators.frames import having
from fraudmart.operators.sequence import KeyedSequence
from fraudmart.operators.skew import (
    SAMPLES_PER_HOT_KEY,
    RowSample,
    HotKeys,
    hot_key_sample_rate,
)
from fraudmart.operators.versions import ALL_TIME, DateRange
from fraudmart.runtime import materialize
from fraudmart.schemas import ACCOUNTS, CARDS, CLIENTS, TERMINALS

LEAD_COLUMNS = {"next_trans_date": ("trans_date", 1), "next_city": ("terminal_city", 1)}

# Maximum number of version combinations that a single task should sort.
MAX_COMBINATIONS_PER_TASK = 500_000


def get_card_sort_columns(transactions: DataFrame) -> list[str]:
    """Return a deterministic sort order for a card's transactions: time, id, then other columns."""
    columns = [name for name in transactions.columns if name != "card_num"]
    return sorted(columns, key=lambda name: (name != "trans_date", name != "trans_id"))


def build_card_sequence(
    transactions: DataFrame, sample: RowSample | None = None
) -> KeyedSequence:
    """Build the per-card transaction ordering, splitting hot cards into sub-partitions."""
    return KeyedSequence.plan(
        transactions, "card_num", get_card_sort_columns(transactions), sample
    )


def get_lag_columns(count: int) -> dict[str, tuple[str, int]]:
    """Return lag column specs for the amount, time and result of the previous ``count`` transactions."""
    source_columns = {
        "lag_amt": "amt",
        "lag_time": "trans_date",
        "lag_oper_res": "oper_result",
    }
    return {
        f"{prefix}_{offset}": (source, -offset)
        for prefix, source in source_columns.items()
        for offset in range(count, 0, -1)
    }


def get_lag_lead_columns(num_lags: int) -> dict[str, tuple[str, int]]:
    """Return the specs of all lag and lead columns used by the sequence rules."""
    return {**LEAD_COLUMNS, **get_lag_columns(num_lags)}


@dataclass(frozen=True)
class Enricher:
    """Joins ``transactions``, or rows derived from them, to point-in-time dimension versions.

    Attributes:
        transactions: a DataFrame that is cheap to scan. One pass computes its row count and date
            range. If it is large, a second pass samples it to detect hot cards and terminals.
        master: the master data tables, or validity intervals prepared from them.
        only_period: restricts lookups to these dates, when other rows are only lag/lead context.
    """

    transactions: DataFrame
    master: MasterData | ValidityIntervals
    only_period: DateRange | None = None

    @cached_property
    def _extent(self) -> Row:
        return self.transactions.agg(
            F.count("*").alias("rows"),
            F.min("trans_date").cast("date").alias("first"),
            F.max("trans_date").cast("date").alias("last"),
            collect_set("update_dt").alias("load_days"),
        ).first()

    @cached_property
    def _draw(self) -> RowSample:
        keys = self.transactions.select("card_num", "trans_date", "terminal")
        return RowSample.of(keys, self._extent.rows).stored()

    @property
    def load_days(self) -> list[date]:
        return sorted(self._extent.load_days)

    @cached_property
    def spans(self) -> ValidityIntervals:
        """The validity intervals, limited to ``only_period`` or else the transactions' date range."""
        date_range = (
            DateRange(self._extent.first, self._extent.last)
            if self._extent.first
            else ALL_TIME
        )
        intervals = (
            self.master
            if isinstance(self.master, ValidityIntervals)
            else ValidityIntervals(self.master)
        )
        return replace(intervals, period=self.only_period or date_range)

    @cached_property
    def cards(self) -> KeyedSequence:
        return build_card_sequence(self.transactions, self._draw)

    @cached_property
    def hot_terminals(self) -> HotKeys:
        return HotKeys.among(self._draw, "terminal")

    def dated(self) -> DataFrame:
        """Return the transactions with a non-null ``trans_date``."""
        return having(self.transactions, "trans_date")

    def by_terminal(
        self, rows: DataFrame, intervals: DataFrame, how: str = "left"
    ) -> DataFrame:
        """Join each row to its terminal's validity interval; ``how="inner"`` drops unmatched rows."""
        return self._attach(rows, self.hot_terminals, intervals, how)

    def by_card(
        self, rows: DataFrame, intervals: DataFrame, how: str = "left"
    ) -> DataFrame:
        """Join each row to its card's validity interval; ``how="inner"`` drops unmatched rows."""
        return self._attach(rows, self.cards.hot, intervals, how)

    def with_terminal(self, rows: DataFrame, *extra_columns: str) -> DataFrame:
        """Add ``terminal_city`` and any extra terminal columns."""
        terminal_columns = [
            "terminal",
            "terminal_city",
            *extra_columns,
            "from_dt",
            "to_dt",
        ]
        return self.by_terminal(rows, self.spans.terminals().select(*terminal_columns))

    def enriched(self) -> DataFrame:
        """Return every transaction joined to its terminal, card, account and client."""
        with_city = self.by_terminal(self.transactions, self.spans.terminals())
        return self.by_card(with_city, self.spans.holders())

    def features(
        self,
        rows: DataFrame,
        num_lags: int,
        with_blacklist: bool,
        within: Sequence[str] = (),
    ) -> DataFrame:
        """Add the terminal city, per-card lag/lead columns and cardholder columns to ``rows``.

        ``rows`` holds either all dated transactions or subsets of them partitioned by ``within``.
        The cardholder is joined last, so the sort handles narrow rows and the join can reuse it.
        """
        with_lag_lead = self.with_neighbours(rows, num_lags, within)
        return self.by_card(with_lag_lead, self.spans.holders(with_blacklist))

    def with_neighbours(
        self, rows: DataFrame, num_lags: int, within: Sequence[str] = ()
    ) -> DataFrame:
        """Add the ``features`` that need no cardholder join: terminal city and lag/lead columns."""
        with_city = (
            rows if "terminal_city" in rows.columns else self.with_terminal(rows)
        )
        return self.cards.shift(
            with_city, get_lag_lead_columns(num_lags), within, complete=not within
        )

    def _attach(
        self, rows: DataFrame, hot_keys: HotKeys, intervals: DataFrame, how: str
    ) -> DataFrame:
        if how == "inner":
            # Inner joins use few intervals. Materializing gives Spark their actual size, so it can
            # avoid shuffling the fact table.
            intervals = materialize(intervals)
        is_effective = self.spans.covers(transaction_day())
        joined = hot_keys.join(
            hot_keys.salt(rows, "trans_date"), intervals, how, is_effective
        )
        return joined.drop("from_dt", "to_dt", hot_keys.part)


class AllVersionsEnricher(Enricher):
    """Joins each transaction to every stored dimension version, causing row fan-out.

    This reproduces a join that ignores validity dates, which helps to reconcile figures with a
    legacy mart.
    """

    @cached_property
    def spans(self) -> ValidityIntervals:
        return AllVersions(self.master)

    def features(
        self,
        rows: DataFrame,
        num_lags: int,
        with_blacklist: bool,
        within: Sequence[str] = (),
    ) -> DataFrame:
        """Build features, treating each version combination as a separate transaction on the card.

        The cardholder fan-out happens in the task that sorts the card, so the combinations are not
        materialized. The exception is hot cards, which are materialized to be split into
        sub-partitions. Any card with enough versions can become hot. Versions are distinguished by
        ``<entity>_rank``.
        """
        ranked_versions = RankedVersions(self.master)
        terminals = materialize(ranked_versions.terminals())
        # Force a sort-merge join: repeated versions compress so well that the materialized size
        # would trigger an oversized broadcast.
        holders = materialize(ranked_versions.holders(with_blacklist)).hint("merge")
        rank_columns = [
            f"{entity.name}_rank" for entity in (TERMINALS, CARDS, ACCOUNTS, CLIENTS)
        ]
        sort_columns = (*get_card_sort_columns(self.transactions), *rank_columns)
        hot_cards, num_partitions = self._weigh_cards(rows, terminals, holders)

        unsplit_sequence = KeyedSequence(sort_columns, SplitPoints(HotKeys("card_num")))
        with_city = self.by_terminal(rows.filter(~hot_cards.is_hot()), terminals)
        non_hot_df = self._attach(
            with_city.repartition(num_partitions, "card_num"),
            unsplit_sequence.hot,
            holders,
            "left",
        )
        features = unsplit_sequence.shift(
            non_hot_df, get_lag_lead_columns(num_lags), within
        )
        if not hot_cards.values:
            return features

        with_city = self.by_terminal(rows.filter(hot_cards.is_hot()), terminals)
        hot_df = materialize(
            self.by_card(with_city, holders.filter(hot_cards.is_hot()))
        )
        split_sequence = KeyedSequence.plan(hot_df, "card_num", sort_columns)
        hot_features = split_sequence.shift(
            hot_df, get_lag_lead_columns(num_lags), within, complete=not within
        )
        return features.unionByName(hot_features, allowMissingColumns=True)

    def _weigh_cards(
        self, rows: DataFrame, terminals: DataFrame, holders: DataFrame
    ) -> tuple[HotKeys, int]:
        """Return the hot cards and required partition count, sizing the fan-out without producing it."""
        terminal_version_counts = terminals.groupBy("terminal").agg(
            F.count("*").alias("places")
        )
        holder_version_counts = holders.groupBy("card_num").agg(
            F.count("*").alias("owners")
        )
        fanout = materialize(
            self.by_terminal(rows, terminal_version_counts)
            .groupBy("card_num")
            .agg(F.sum(coalesce("places", lit(1))).alias("visits"))
            .join(holder_version_counts, "card_num", "left")
            .select(
                "card_num", (col("visits") * coalesce("owners", lit(1))).alias("weight")
            )
        )
        (total_rows,) = fanout.agg(zeroifnull(F.sum("weight"))).first()
        hot_df = fanout.filter(
            col("weight") * hot_key_sample_rate(fanout, total_rows)
            >= SAMPLES_PER_HOT_KEY
        )
        shuffle_partitions = int(
            rows.sparkSession.conf.get("spark.sql.shuffle.partitions")
        )
        # Safe to collect: each hot card fills a partition, so the partition count bounds their number.
        hot_cards = HotKeys("card_num", tuple(row.card_num for row in hot_df.collect()))
        return hot_cards, max(
            shuffle_partitions, total_rows // MAX_COMBINATIONS_PER_TASK + 1
        )


def build_feature_view(
    transactions: DataFrame, master: MasterData, num_lags: int = 3
) -> DataFrame:
    """Build an analyst view of all transactions with cardholder, city and lag/lead columns.

    Missing lag/lead values default to the current row's value, so differences evaluate to zero
    instead of null.
    """
    enricher = Enricher(transactions, master)
    rows = enricher.features(
        enricher.dated(), num_lags, with_blacklist=False
    ).unionByName(transactions.filter(isnull("trans_date")), allowMissingColumns=True)
    return rows.select(
        "trans_date",
        "amt",
        "oper_result",
        "valid_to",
        "card_num",
        "passport_num",
        "passport_valid_to",
        "phone",
        "fio",
        "terminal_city",
        *[
            coalesce(name, source).alias(name)
            for name, (source, _) in get_lag_lead_columns(num_lags).items()
        ],
    )

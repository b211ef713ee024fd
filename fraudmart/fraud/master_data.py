"""Prepare cards, accounts, clients, terminals and the blacklist for transaction lookups.

The dimensions are small, so they are pre-joined here. The transactions then need only one join on
terminal and one on card.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping
from dataclasses import dataclass
from functools import cached_property
from typing import Protocol

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, dense_rank, least, lit

from fraudmart.functions.times import any_day
from fraudmart.functions.values import full_name
from fraudmart.operators.frames import having
from fraudmart.operators.skew import (
    RowSample,
    HotKeys,
    filter_by_keys,
    prepare_for_skew_join,
)
from fraudmart.operators.versions import (
    ALL_TIME,
    DateRange,
    join_parent_spans,
    version_sort_key,
    version_spans,
)
from fraudmart.runtime import materialize
from fraudmart.schemas import ACCOUNTS, CARDS, CLIENTS, TERMINALS, Dimension


class MasterData(Protocol):
    """Lookup tables for enriching transactions. Implemented by the warehouse and ``BankTables``."""

    def history(self, dimension: Dimension) -> DataFrame:
        """Return the SCD Type 2 history of a dimension."""

    def blacklist(self) -> DataFrame:
        """Return blacklisted passports: ``passport_num``, ``entry_dt`` and file date ``update_dt``."""


def get_blacklisted_passports(blacklist: DataFrame) -> DataFrame:
    """Return one row per passport, with its earliest ``entry_dt`` and first file date, ``listed_dt``."""
    passports = (
        having(blacklist, "passport_num")
        .groupBy("passport_num")
        .agg(F.min("entry_dt").alias("entry_dt"), F.min("update_dt").alias("listed_dt"))
    )
    return prepare_for_skew_join(passports, "passport_num")


def find_at_risk_cards(master: MasterData, day: date) -> DataFrame:
    """Return distinct cards linked to a blacklisted passport or a document expiring by ``day``.

    Links through any dimension version count, so no other card can violate a document rule on that
    day. The ``_doubtful`` column is always true.
    """

    def flag_distinct_keys(df: DataFrame, source_col: str, join_key: str) -> DataFrame:
        keys = having(df, source_col).select(col(source_col).alias(join_key)).distinct()
        return prepare_for_skew_join(keys, join_key).withColumn("_doubtful", lit(True))

    def get_at_risk_versions(
        dimension: Dimension, flagged_parents: DataFrame, valid_to: str
    ) -> DataFrame:
        versions = master.history(dimension).join(
            flagged_parents, flagged_parents.columns[0], "left"
        )
        return versions.filter(col("_doubtful") | (col(valid_to) <= any_day(day)))

    passports = flag_distinct_keys(master.blacklist(), "passport_num", "passport_num")
    clients = flag_distinct_keys(
        get_at_risk_versions(CLIENTS, passports, "passport_valid_to"),
        "client_id",
        "client",
    )
    accounts = flag_distinct_keys(
        get_at_risk_versions(ACCOUNTS, clients, "valid_to"),
        "account_num",
        "account_num",
    )
    cards = master.history(CARDS).join(accounts, "account_num", "left_semi")
    return flag_distinct_keys(cards, "card_num", "card_num")


@dataclass(frozen=True)
class FilteredMasterData:
    """Master data with some dimension histories pre-filtered to the keys that a lookup needs."""

    master: MasterData
    histories: Mapping[Dimension, DataFrame]

    @classmethod
    def for_cards(
        cls, master: MasterData, transactions: DataFrame
    ) -> FilteredMasterData:
        """Keep all versions of the cards in ``transactions`` and of their accounts and clients.

        ``transactions`` should already be materialized.
        """
        cards = materialize(
            filter_by_keys(master.history(CARDS), transactions.select("card_num"))
        )
        accounts = materialize(
            filter_by_keys(master.history(ACCOUNTS), cards.select("account_num"))
        )
        clients = filter_by_keys(
            master.history(CLIENTS), accounts.select("client").toDF("client_id")
        )
        return cls(master, {CARDS: cards, ACCOUNTS: accounts, CLIENTS: clients})

    def history(self, dimension: Dimension) -> DataFrame:
        if dimension in self.histories:
            return self.histories[dimension]
        return self.master.history(dimension)

    def blacklist(self) -> DataFrame:
        return self.master.blacklist()


@dataclass(frozen=True)
class SkewedOwners:
    """Detects hot account and client keys, including null, with too many cards for one task."""

    master: MasterData

    @cached_property
    def accounts(self) -> HotKeys:
        return HotKeys.among(self._cards, "account_num")

    @cached_property
    def clients(self) -> HotKeys:
        """Hot clients, measured by card count because a single large account can cause skew."""
        sampled_cards = self._cards.rows
        accounts = self.master.history(ACCOUNTS)
        matched_accounts = accounts.join(sampled_cards, "account_num", "left_semi")
        account_owners = matched_accounts.select(
            "account_num", col("client").alias("client_id")
        ).distinct()
        client_sample = RowSample(
            sampled_cards.join(account_owners, "account_num", "left"), self._cards.rate
        )
        return HotKeys.among(client_sample, "client_id")

    @cached_property
    def _cards(self) -> RowSample:
        return RowSample.of(self.master.history(CARDS).select("account_num"))


@dataclass(frozen=True)
class ValidityIntervals:
    """Dimension versions effective during ``period``, as inclusive ``from_dt``/``to_dt`` intervals.

    Each dimension's soft-delete flag is kept as ``<entity>_deleted_flg``.
    """

    master: MasterData
    period: DateRange = ALL_TIME

    def terminals(self) -> DataFrame:
        """Return validity intervals per ``terminal``."""
        return self._of(TERMINALS).withColumnRenamed("terminal_id", "terminal")

    def accounts(self) -> DataFrame:
        """Return validity intervals per card, with its account and the account's ``client_id``."""
        accounts = self._of(ACCOUNTS).withColumnRenamed("client", "client_id")
        return join_parent_spans(
            self._of(CARDS), "card_num", accounts, self._busy.accounts
        )

    def holders(self, with_blacklist: bool = False) -> DataFrame:
        """Return validity intervals per card, with account, client and optional blacklist columns."""
        clients = self._of(CLIENTS).withColumn("fio", full_name())
        if with_blacklist:
            blacklisted = get_blacklisted_passports(self.master.blacklist())
            clients = clients.join(blacklisted, "passport_num", "left")
        return join_parent_spans(
            self.accounts(), "card_num", clients, self._busy.clients
        )

    def covers(self, day: Column) -> Column:
        """Return a condition that is true when the interval contains ``day``."""
        return day.between(col("from_dt"), col("to_dt"))

    def may_expire(self, valid_to: str) -> Column:
        """Return a condition for documents that expire by the end of both the interval and ``period``."""
        return col(valid_to) <= least("to_dt", any_day(self.period.last))

    @cached_property
    def _busy(self) -> SkewedOwners:
        return SkewedOwners(self.master)

    def _of(self, dimension: Dimension) -> DataFrame:
        intervals = version_spans(
            self.master.history(dimension), dimension, self.period
        )
        return intervals.withColumnRenamed(
            "deleted_flg", f"{dimension.name}_deleted_flg"
        )


@dataclass(frozen=True, kw_only=True)
class MaterializedIntervals(ValidityIntervals):
    """Validity intervals filtered from materialized full-history tables, for reuse across batches.

    Attributes:
        load: takes a table name and a function that computes it, and returns the materialized table.
    """

    load: Callable[[str, Callable[[], DataFrame]], DataFrame]

    def terminals(self) -> DataFrame:
        return self._in_period(
            self.load("terminals", ValidityIntervals(self.master).terminals)
        )

    def holders(self, with_blacklist: bool = False) -> DataFrame:
        table_name = "screened_holders" if with_blacklist else "holders"
        return self._in_period(
            self.load(
                table_name,
                lambda: ValidityIntervals(self.master).holders(with_blacklist),
            )
        )

    def _in_period(self, intervals: DataFrame) -> DataFrame:
        period_start, period_end = map(any_day, self.period)
        return intervals.filter(
            (col("from_dt") <= period_end) & (col("to_dt") >= period_start)
        )


class AllVersions(ValidityIntervals):
    """Treats every stored version as always valid, keeping a full copy in ``<entity>_version``."""

    def covers(self, day: Column) -> Column:
        return lit(True)

    def _of(self, dimension: Dimension) -> DataFrame:
        return self.master.history(dimension).select(
            *dimension.columns.names,
            version_sort_key(dimension).alias(f"{dimension.name}_version"),
            any_day(ALL_TIME.first).alias("from_dt"),
            any_day(ALL_TIME.last).alias("to_dt"),
        )


class RankedVersions(AllVersions):
    """Like ``AllVersions``, but replaces the copy with a dense rank per key, ``<entity>_rank``.

    Identical versions share a rank, so sorting by rank is equivalent to sorting by version.
    """

    def _of(self, dimension: Dimension) -> DataFrame:
        version_col = f"{dimension.name}_version"
        rank = dense_rank().over(Window.partitionBy(dimension.key).orderBy(version_col))
        versions = having(super()._of(dimension), dimension.key)
        return versions.withColumn(f"{dimension.name}_rank", rank).drop(version_col)

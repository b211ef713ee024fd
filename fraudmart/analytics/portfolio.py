"""Who holds which card, now and over time."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    bool_or,
    col,
    concat,
    concat_ws,
    count,
    count_distinct,
    explode,
    lit,
    lower,
    trim,
    when,
    zeroifnull,
)

from fraudmart.fraud.master_data import SkewedOwners, MasterData, ValidityIntervals
from fraudmart.fraud.rules import DEFAULT_RULES, Rules
from fraudmart.functions.times import start_of_day, seconds_interval
from fraudmart.functions.values import all_matches, full_name
from fraudmart.operators.frames import having
from fraudmart.operators.similarity import find_similar_text_pairs
from fraudmart.operators.skew import salted_join, prepare_for_skew_join
from fraudmart.operators.versions import (
    DateRange,
    join_parent_spans,
    build_version_chain,
    get_live_rows,
    version_spans,
)
from fraudmart.runtime import materialize
from fraudmart.schemas import ACCOUNTS, CARDS, CLIENTS, OPEN_END_DATE, NOT_DELETED


def _get_active_dimensions(
    master: MasterData,
) -> tuple[DataFrame, DataFrame, DataFrame]:
    cards, accounts, clients = (
        get_live_rows(master.history(dimension), dimension)
        for dimension in (CARDS, ACCOUNTS, CLIENTS)
    )
    return cards, accounts, clients


def get_active_cards(master: MasterData) -> DataFrame:
    """Every live card with its live account and client."""
    cards, accounts, clients = _get_active_dimensions(master)
    busy = SkewedOwners(master)
    accounts = accounts.withColumnRenamed("client", "client_id")
    cards = busy.accounts.join(busy.accounts.salt(cards, "card_num"), accounts, "left")
    clients = clients.withColumns({"live_client": col("client_id"), "fio": full_name()})
    cards = busy.clients.join(busy.clients.salt(cards, "card_num"), clients, "left")
    client_id = col("live_client").alias("client_id")
    return cards.select(
        "card_num", "account_num", "valid_to", client_id, "fio", "passport_num", "phone"
    )


def find_cards_to_block(
    master: MasterData, day: date, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """The undeleted cards on which an operation during ``day`` would be a hit, once per reason."""
    holders = ValidityIntervals(master, DateRange(day, day)).holders(
        with_blacklist=True
    )
    reasons = [
        ("expired_passport", rules.expired_passport()),
        ("blacklisted_passport", rules.blacklisted(known_by=lit(day))),
        ("expired_contract", rules.expired_contract()),
    ]
    return (
        holders.filter(col("cards_deleted_flg") == NOT_DELETED)
        .withColumn("trans_date", start_of_day(day) + seconds_interval(1))
        .withColumn("reason", explode(all_matches(reasons)))
        .select("card_num", "reason", "account_num", "client_id", "fio", "phone")
    )


def compute_ownership_periods(master: MasterData) -> DataFrame:
    """The longest runs of days in which each card stayed with one account and client."""
    period = DateRange(last=OPEN_END_DATE)
    cards = version_spans(master.history(CARDS), CARDS, period, extend_back=False)
    accounts = version_spans(master.history(ACCOUNTS), ACCOUNTS, period)
    # Versions that keep the owner are merged first, or each would split every card on the account.
    owners = build_version_chain(
        accounts.withColumnRenamed("from_dt", "start_dt"), ["account_num"], ["client"]
    ).toDF("account_num", "client_id", "from_dt", "to_dt")
    spans = join_parent_spans(cards, "card_num", owners, SkewedOwners(master).accounts)
    starts = spans.withColumnRenamed("from_dt", "start_dt")
    periods = build_version_chain(starts, ["card_num"], ["account_num", "client_id"])
    return periods.select("card_num", "start_dt", "end_dt", "account_num", "client_id")


def find_expiring_documents(master: MasterData, first: date, last: date) -> DataFrame:
    """Live passports and contracts that end within a period, and the live cards behind each."""
    cards, accounts, clients = _get_active_dimensions(master)

    def expiring(
        rows: DataFrame, kind: str, client: str, number: str, end: str
    ) -> DataFrame:
        documents = rows.filter(col(end).between(first, last)).select(
            lit(kind).alias("document_kind"),
            col(client).alias("client_id"),
            col(number).alias("document_num"),
            col(end).alias("valid_to"),
        )
        return documents.distinct()

    def with_card_count(
        documents: DataFrame, holder: str, held: DataFrame
    ) -> DataFrame:
        distinct = held.select(holder, "bundle", "card_count").distinct()
        counts = distinct.groupBy(holder).agg(F.sum("card_count").alias("card_count"))
        counted = documents.join(prepare_for_skew_join(counts, holder), holder, "left")
        return counted.select(
            *documents.columns, zeroifnull("card_count").alias("card_count")
        )

    contracts = expiring(accounts, "contract", "client", "account_num", "valid_to")
    passports = expiring(
        clients, "passport", "client_id", "passport_num", "passport_valid_to"
    )
    bundles = _group_cards_by_account(cards)
    cards_by_contract = bundles.withColumnRenamed("account_num", "document_num")
    cards_by_client = (
        accounts.select(col("client").alias("client_id"), "account_num")
        .distinct()
        .join(passports, "client_id", "left_semi")
        .join(bundles, "account_num")
    )
    return with_card_count(contracts, "document_num", cards_by_contract).unionByName(
        with_card_count(passports, "client_id", cards_by_client)
    )


def _group_cards_by_account(cards: DataFrame) -> DataFrame:
    """Each account's distinct cards in counted bundles, so no owner is paired with every card.

    The cards that only one account has form one bundle. A card on several accounts is a bundle of
    its own under each, which lets an owner of more than one of them count it once.
    """
    links = having(cards, "card_num", "account_num").distinct()
    shared = (
        links.groupBy("card_num").agg((count("*") > 1).alias("shared")).filter("shared")
    )
    return materialize(
        links.join(prepare_for_skew_join(shared, "card_num"), "card_num", "left")
        .groupBy(
            "account_num", when(col("shared"), col("card_num")).alias("shared_card")
        )
        .agg(F.min("card_num").alias("bundle"), count("*").alias("card_count"))
    )


def find_duplicate_clients(client_history: DataFrame, edits: int = 2) -> DataFrame:
    """Pairs of live clients with one birth date and first name, and nearly the same surname."""
    block = ["date_of_birth", "first_name"]
    people = having(
        get_live_rows(client_history, CLIENTS), "client_id", "last_name", *block
    ).select(
        "date_of_birth",
        *[lower(trim(name)).alias(name) for name in ("first_name", "last_name")],
        "client_id",
        "passport_num",
    )
    people = people.withColumn("block", concat_ws("/", *block)).drop(*block)
    shared = people.groupBy("block").agg(count_distinct("client_id").alias("clients"))
    people = materialize(
        salted_join(
            people, shared.filter(col("clients") > 1), "block", "left_semi"
        ).distinct()
    )

    same_name = people.select(
        "block", "last_name", col("last_name").alias("other"), lit(0).alias("distance")
    )
    names = find_similar_text_pairs(people, ["block"], "last_name", edits).unionByName(
        same_name.distinct()
    )
    # Each client is listed once by name alone and once per passport, so that two clients meet once,
    # and once more for each passport they share, however many rows they have.
    proof = explode(array_compact(array(lit(""), concat(lit("#"), "passport_num"))))
    listed = people.select(
        "block", "last_name", "client_id", proof.alias("proof")
    ).distinct()
    first = listed.withColumnRenamed("client_id", "client_a")
    second = listed.withColumnsRenamed({"client_id": "client_b", "last_name": "other"})
    # Every side grows with the clients and is larger than its estimate, so none may be broadcast.
    return (
        first.join(names.hint("merge"), ["block", "last_name"])
        .join(
            prepare_for_skew_join(second, "block").hint("merge"),
            ["block", "other", "proof"],
        )
        .filter(col("client_a") < col("client_b"))
        .groupBy("client_a", "client_b")
        .agg(
            F.min("distance").alias("name_distance"),
            bool_or(col("proof") != "").alias("same_passport"),
        )
    )

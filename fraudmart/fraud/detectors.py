"""Per-rule detectors with supporting evidence, and generalized variants of the two sequence rules."""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, datediff, least, struct, when

from fraudmart.fraud.enrichment import (
    LEAD_COLUMNS,
    Enricher,
    build_card_sequence,
    get_lag_columns,
)
from fraudmart.fraud.rules import DEFAULT_RULES, Rules
from fraudmart.functions.times import seconds_interval, transaction_day
from fraudmart.functions.values import is_true
from fraudmart.operators.frames import having
from fraudmart.operators.sequence import KeyedSequence
from fraudmart.runtime import materialize
from fraudmart.schemas import REJECT, SUCCESS

TRANSACTION_COLUMNS = ("trans_id", "trans_date", "card_num")


def detect_expired_passports(
    enricher: Enricher, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Return transactions made with an expired passport."""
    expiring_holders = enricher.spans.holders().filter(
        enricher.spans.may_expire("passport_valid_to")
    )
    return (
        enricher.by_card(enricher.dated(), expiring_holders, "inner")
        .filter(rules.expired_passport())
        .select(*TRANSACTION_COLUMNS, "client_id", "passport_num", "passport_valid_to")
    )


def detect_blacklisted_passports(
    enricher: Enricher, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Return transactions made with a blacklisted passport.

    ``already_listed`` is true if the passport was blacklisted on or before the transaction date.
    """
    blacklisted_holders = having(
        enricher.spans.holders(with_blacklist=True), "listed_dt"
    )
    already_listed = is_true(col("entry_dt") <= transaction_day()).alias(
        "already_listed"
    )
    return (
        enricher.by_card(enricher.dated(), blacklisted_holders, "inner")
        .filter(rules.blacklisted())
        .select(
            *TRANSACTION_COLUMNS,
            "client_id",
            "passport_num",
            "entry_dt",
            already_listed,
        )
    )


def detect_expired_contracts(
    enricher: Enricher, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Return transactions made after the account's contract expired."""
    expiring_accounts = enricher.spans.accounts().filter(
        enricher.spans.may_expire("valid_to")
    )
    days_overdue = datediff(transaction_day(), "valid_to").alias("days_overdue")
    return (
        enricher.by_card(enricher.dated(), expiring_accounts, "inner")
        .filter(rules.expired_contract())
        .select(*TRANSACTION_COLUMNS, "account_num", "valid_to", days_overdue)
    )


def detect_city_changes(enricher: Enricher, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Return transactions where the card is next used in another city within the time limit."""
    with_city = enricher.with_terminal(having(enricher.dated(), "card_num"))
    lead_columns = {"next_trans_id": ("trans_id", 1), **LEAD_COLUMNS}
    return (
        enricher.cards.shift(with_city, lead_columns, complete=True)
        .filter(rules.city_change())
        .select(*TRANSACTION_COLUMNS, "terminal_city", *lead_columns)
    )


def detect_amount_guessing(
    transactions: DataFrame, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Return successful transactions that follow a run of rejects with decreasing amounts.

    Each row includes the time and amount of the first reject in the run.
    """
    df = having(transactions, "card_num", "trans_date")
    whole_chain_in_limit = replace(rules, time_whole_chain=True).amount_guessing()
    return (
        build_card_sequence(transactions)
        .shift(df, get_lag_columns(rules.rejects), complete=True)
        .filter(rules.amount_guessing())
        .select(
            *TRANSACTION_COLUMNS,
            "amt",
            col(f"lag_time_{rules.rejects}").alias("first_reject_at"),
            col(f"lag_amt_{rules.rejects}").alias("first_amt"),
            whole_chain_in_limit.alias("whole_chain_in_limit"),
        )
    )


def detect_guessing_chains(
    transactions: DataFrame, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Return variable-length chains of decreasing rejects that end in a success within the time limit.

    A *step* is a reject whose amount is greater than the next transaction's. The last step of a run
    records the transaction that ends the run, which is then backfilled to the earlier steps.
    """
    sequence = build_card_sequence(transactions)
    transaction_struct = struct("trans_date", "trans_id", "amt", "oper_result")
    df = having(transactions, "card_num", "trans_date").withColumn(
        "this", transaction_struct
    )
    df = sequence.shift(
        df, {"next": ("this", 1), "after_next": ("this", 2)}, complete=True
    )

    def is_step(current_col: str, next_col: str) -> Column:
        amount_decreases = col(f"{current_col}.amt") > col(f"{next_col}.amt")
        return is_true((col(f"{current_col}.oper_result") == REJECT) & amount_decreases)

    last_step = struct(
        sequence.position().alias("position"), col("next").alias("ending")
    )
    steps = sequence.least_from_here(
        df.filter(is_step("this", "next")),
        run=when(~is_step("next", "after_next"), last_step),
    )
    run_end = col("run.ending")
    within_limit = run_end["trans_date"] - col("trans_date") <= seconds_interval(
        rules.guessing_seconds
    )
    chains = (
        steps.filter((run_end["oper_result"] == SUCCESS) & within_limit)
        .groupBy("card_num", "run")
        .agg(
            count("*").cast("int").alias("reject_count"),
            F.min("trans_date").alias("first_reject_at"),
            F.max("amt").alias("first_amt"),
        )
    )
    return chains.filter(col("reject_count") >= rules.rejects).select(
        "run.ending.trans_id",
        "run.ending.trans_date",
        "card_num",
        "run.ending.amt",
        "reject_count",
        "first_reject_at",
        "first_amt",
    )


def detect_client_city_conflicts(
    enricher: Enricher, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Return transactions close in time to one by the same client in another city, on any card.

    This avoids a self-join: in time order, the nearest transaction in another city is the one
    immediately before or after the client's current run of transactions in the same city.
    """
    card_owners = having(enricher.spans.accounts(), "client_id")
    with_city = having(enricher.with_terminal(enricher.dated()), "terminal_city")
    client_txns = materialize(
        enricher.by_card(with_city, card_owners, "inner").select(
            *TRANSACTION_COLUMNS, "client_id", "terminal_city"
        )
    )
    sequence = KeyedSequence.plan(
        client_txns, "client_id", ["trans_date", "terminal_city"]
    )
    lag_columns = {
        "previous_trans_date": ("trans_date", -1),
        "previous_city": ("terminal_city", -1),
    }

    def time_if_city_differs(prefix: str) -> Column:
        return when(
            col(f"{prefix}_city") != col("terminal_city"), col(f"{prefix}_trans_date")
        )

    df = sequence.shift(client_txns, {**lag_columns, **LEAD_COLUMNS}, complete=True)
    df = sequence.greatest_so_far(df, before_stay=time_if_city_differs("previous"))
    df = sequence.least_from_here(df, after_stay=time_if_city_differs("next"))
    event_time = col("trans_date")
    gap = least(event_time - col("before_stay"), col("after_stay") - event_time)
    return df.filter(gap < seconds_interval(rules.city_seconds)).select(
        *client_txns.columns, gap.cast("long").alias("gap_seconds")
    )

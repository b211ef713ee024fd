"""Card portfolio and card activity jobs."""

from __future__ import annotations

from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession

from fraudmart.analytics import activity, portfolio
from fraudmart.sources.tables import DEFAULT_MARK, BankTables
from fraudmart.warehouse.opening import MasterDataPreview


def live_card_portfolio(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the currently active cards with their account contract and cardholder.

    Account or client columns are null where that record is deleted or unknown.
    """
    return portfolio.get_active_cards(BankTables(spark, data_dir))


def card_ownership_timeline(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ownership history of each card as contiguous periods.

    A period ends when the card moves to another account or the account moves to another client, so
    both the card and account histories are needed.
    """
    return portfolio.compute_ownership_periods(BankTables(spark, data_dir))


def expiry_watchlist(
    spark: SparkSession, data_dir: str, mark: date = DEFAULT_MARK, days_ahead: int = 30
) -> DataFrame:
    """List the passports and contracts that expire in the coming days.

    ``card_count`` is the number of active cards that depend on each, so reminders can be
    prioritized to prevent the most fraud rule hits.
    """
    start_date = mark + timedelta(days=1)
    end_date = mark + timedelta(days=days_ahead)
    return portfolio.find_expiring_documents(
        BankTables(spark, data_dir), start_date, end_date
    )


def cards_to_block(
    spark: SparkSession, data_dir: str, mark: date = DEFAULT_MARK
) -> DataFrame:
    """List the cards to block because any transaction tomorrow would trigger a fraud rule.

    Tomorrow's snapshots and blacklist sheet are included if already delivered, so the list is
    consistent with the next daily run. Nothing is loaded.
    """
    tomorrow = mark + timedelta(days=1)
    return portfolio.find_cards_to_block(
        MasterDataPreview(BankTables(spark, data_dir), tomorrow), tomorrow
    )


def card_sequence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Number each card's transactions in the order the fraud rules evaluate them.

    Returns each transaction's sequence number and the minutes until the next. Timestamp ties are
    broken by id and then by content, so the order is deterministic.
    """
    return activity.number_card_transactions(BankTables(spark, data_dir).transactions())


def card_velocity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute card velocity features as of each transaction.

    Returns declines in the last twenty minutes, and counts and amounts in the last hour and day,
    including the current transaction.
    """
    return activity.compute_velocity_features(
        BankTables(spark, data_dir).transactions()
    )

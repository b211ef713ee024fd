"""Jobs that run each fraud rule independently and backtest rule performance."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from fraudmart.fraud import backtest, detectors
from fraudmart.fraud.enrichment import Enricher
from fraudmart.sources.tables import BankTables


def rule_expired_passport(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return transactions whose cardholder's passport had expired, with the expiry date.

    A passport is invalid from the start of its expiry date. Rejected transactions are included.
    """
    tables = BankTables(spark, data_dir)
    return detectors.detect_expired_passports(Enricher(tables.transactions(), tables))


def rule_blacklisted_passport(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return transactions whose cardholder appears on any blacklist sheet.

    ``already_listed`` distinguishes transactions the bank could have blocked from those made
    before the passport was listed.
    """
    tables = BankTables(spark, data_dir)
    return detectors.detect_blacklisted_passports(
        Enricher(tables.transactions(), tables)
    )


def rule_expired_contract(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return transactions made after the account's contract end date, with the days overdue."""
    tables = BankTables(spark, data_dir)
    return detectors.detect_expired_contracts(Enricher(tables.transactions(), tables))


def rule_city_change(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return transactions where the card's next transaction is in another city within an hour.

    The output includes both transactions. A transaction with an unknown city is never flagged, but
    the transactions before and after it are not treated as consecutive.
    """
    tables = BankTables(spark, data_dir)
    return detectors.detect_city_changes(Enricher(tables.transactions(), tables))


def rule_amount_guessing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return successful transactions that match a card balance probing pattern.

    The success follows three rejects within 20 minutes, with strictly decreasing amounts. It may
    itself fall outside the time limit; ``whole_chain_in_limit`` is true if it falls within it.
    """
    return detectors.detect_amount_guessing(BankTables(spark, data_dir).transactions())


def amount_guessing_chains(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return full amount-guessing chains with the number of rejects preceding each success.

    Only rejects within 20 minutes of the success are counted, and at least three are required.
    """
    return detectors.detect_guessing_chains(BankTables(spark, data_dir).transactions())


def client_city_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply the city change rule per client instead of per card.

    Returns transactions where the same client has a transaction in another city less than an hour
    before or after, with the gap to the nearest one in seconds. The two transactions need not be
    consecutive or use the same card.
    """
    tables = BankTables(spark, data_dir)
    return detectors.detect_client_city_conflicts(
        Enricher(tables.transactions(), tables)
    )


def rule_overlap_review(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count transactions and fraud verdicts for each combination of the five rule conditions.

    The mart records only the first matching rule. This shows where rules overlap and which
    combinations have the highest precision.
    """
    tables = BankTables(spark, data_dir)
    return backtest.compute_rule_overlap(
        Enricher(tables.labelled_transactions(), tables)
    )


def rule_threshold_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backtest the city change and amount-guessing rules with thresholds from 5 to 120 minutes.

    Returns hit, card and verdict counts per rule and threshold, so that review workload can be
    weighed against detected fraud before changing a threshold.
    """
    tables = BankTables(spark, data_dir)
    return backtest.sweep_thresholds(Enricher(tables.labelled_transactions(), tables))

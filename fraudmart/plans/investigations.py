"""Investigation and management reporting jobs: fraud cases, terminal risk and link analysis."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from fraudmart.analytics import activity, networks, portfolio
from fraudmart.fraud import casework
from fraudmart.fraud.enrichment import Enricher
from fraudmart.fraud.report import compute_all_hits, classify
from fraudmart.schemas import CLIENTS
from fraudmart.sources.tables import BankTables


def _build_enricher(spark: SparkSession, data_dir: str) -> Enricher:
    tables = BankTables(spark, data_dir)
    return Enricher(tables.transactions(), tables)


def fraud_summary_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate hit counts, distinct passports and successful amounts by day and rule.

    A null day or rule marks a total across that column. Passports are counted once per total.
    """
    return casework.summarize_hits(compute_all_hits(_build_enricher(spark, data_dir)))


def riskiest_terminals(
    spark: SparkSession, data_dir: str, per_city: int = 5
) -> DataFrame:
    """Return the top terminals in each city by hit count, to prioritise inspections.

    On a tie, the terminal with fewer transactions ranks higher. A relocated terminal is counted
    separately in each city.
    """
    return casework.riskiest_terminals(
        classify(_build_enricher(spark, data_dir)), per_city
    )


def fraud_cases(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sessionize each client's hits into cases, starting a new case after a gap of over one day.

    An expired document flags every transaction, producing too many hits to review individually.
    Returns one row per case with its time range, cards, rules and amount.
    """
    return casework.sessionize_hits(compute_all_hits(_build_enricher(spark, data_dir)))


def fraud_review_sample(
    spark: SparkSession, data_dir: str, per_stratum: int = 5
) -> DataFrame:
    """Draw a sample of transaction IDs for manual review, stratified by day and rule.

    Selection depends only on a hash of the ID, so it is deterministic and cannot be hand-picked.
    Use ``stratum_size`` to extrapolate the findings.
    """
    return casework.sample_hits_for_review(
        compute_all_hits(_build_enricher(spark, data_dir)), per_stratum
    )


def blacklist_lookback(
    spark: SparkSession, data_dir: str, days_before: int = 30
) -> DataFrame:
    """Compare a blacklisted passport's successful transactions before and after its entry date.

    Activity shortly before the entry date may explain the listing. Activity after it shows that
    the blacklist is not being enforced.
    """
    return casework.compute_blacklist_exposure(
        _build_enricher(spark, data_dir), days_before
    )


def common_purchase_points(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find likely skimming terminals from victims' transactions in the two weeks before a fraud.

    Returns terminals used by at least two such victims. ``victim_share`` normalises the victim
    count by all cards seen at the terminal, to avoid bias against high-volume terminals.
    """
    return activity.find_common_purchase_points(
        BankTables(spark, data_dir).labelled_transactions()
    )


def terminal_risk_propagation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score cards and terminals by their graph proximity to cards with confirmed fraud.

    Scores are personalised PageRank values on the card-terminal graph and sum to 1. Risk also
    propagates to cards that have no hits yet.
    """
    return networks.propagate_risk(BankTables(spark, data_dir).labelled_transactions())


def linked_client_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group clients into connected components linked by a shared passport, phone or account.

    Links are transitive and include historical values. Placeholder values shared by more than 50
    clients are ignored. A large component may indicate a fraud ring.
    """
    return networks.find_client_components(BankTables(spark, data_dir))


def blacklist_link_distance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the shortest distance from blacklisted clients in the client link graph.

    Returns each reachable client with the hop count and the nearest blacklisted client, so that
    the closest associates can be reviewed first.
    """
    return networks.compute_distance_to_blacklist(BankTables(spark, data_dir))


def duplicate_client_matches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find likely duplicate pairs among active clients using fuzzy matching.

    A pair has the same birth date and first name, and last names within an edit distance of 2.
    Blacklisting one record does not cover the other unless ``same_passport`` is true.
    """
    return portfolio.find_duplicate_clients(
        BankTables(spark, data_dir).history(CLIENTS)
    )

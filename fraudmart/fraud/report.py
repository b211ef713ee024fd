"""Build the fraud report over the full history, for a single day, or as a point-in-time replay.

A *hit* is an enriched transaction with its ``event_type`` and ``report_dt``.
"""

from __future__ import annotations

from datetime import date, timedelta
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    broadcast,
    coalesce,
    col,
    date_add,
    date_sub,
    desc_nulls_first,
    explode,
    greatest,
    lit,
    sequence,
    struct,
    when,
    xxhash64,
)

from fraudmart.fraud.enrichment import Enricher, MasterData, get_card_sort_columns
from fraudmart.fraud.master_data import (
    FilteredMasterData,
    ValidityIntervals,
    find_at_risk_cards,
)
from fraudmart.fraud.rules import DEFAULT_RULES, Rules
from fraudmart.functions.times import start_of_day, seconds_interval, transaction_day
from fraudmart.functions.values import any_of
from fraudmart.operators.frames import having
from fraudmart.operators.sequence import top_n_per_group
from fraudmart.operators.skew import MAX_BROADCAST_ROWS, should_prefilter
from fraudmart.operators.versions import DateRange
from fraudmart.runtime import materialize
from fraudmart.schemas import REJECT


def mart_rows(hits: DataFrame) -> DataFrame:
    """Project hits to the fraud mart schema. It has no id, so duplicate rows are separate hits."""
    return hits.select(
        col("trans_date").alias("event_dt"),
        col("passport_num").alias("passport"),
        "fio",
        "phone",
        "event_type",
        "report_dt",
    )


def classify(enricher: Enricher, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Enrich and label every dated transaction using all available data."""
    features = enricher.features(enricher.dated(), rules.rejects, with_blacklist=True)
    return features.withColumns(
        {"event_type": rules.event_type(), "report_dt": transaction_day()}
    )


def compute_all_hits(enricher: Enricher, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Return the hits for all days using all available data."""
    return having(classify(enricher, rules), "event_type")


def last_operations(transactions: DataFrame, before: Column, count: int) -> DataFrame:
    """Return each card's latest ``count`` transactions before a timestamp, regardless of age."""
    prior = having(transactions, "card_num").filter(col("trans_date") < before)
    latest_first = [
        desc_nulls_first(name) for name in get_card_sort_columns(transactions)
    ]
    return top_n_per_group(prior, ["card_num"], latest_first, count, "_age").drop(
        "_age"
    )


def recent_operations(
    transactions: DataFrame, since: Column, rules: Rules
) -> DataFrame:
    """Return the rows that the rules need to label transactions from ``since`` onwards.

    The result scales with the number of cards, not the length of the history, and remains
    sufficient when late-arriving rows are appended. Daily and streaming jobs keep it as state
    instead of scanning the fact table.
    """
    current = transactions.filter(col("trans_date") >= since)
    return current.unionByName(last_operations(transactions, since, rules.rejects))


def get_lookahead_period(days: DateRange, rules: Rules) -> DateRange:
    """Extend ``days`` by the lookahead that the city-change rule needs."""
    lookahead = min(timedelta(days=1, seconds=rules.city_seconds), date.max - days.last)
    return DateRange(days.first, days.last + lookahead)


def _within_reach(days: DateRange, rules: Rules) -> Column:
    end = start_of_day(days.last) + seconds_interval(86400 + rules.city_seconds)
    return (col("trans_date") >= start_of_day(days.first)) & (col("trans_date") < end)


def filter_to_active_cards(
    recent: DataFrame, days: DateRange, rules: Rules
) -> DataFrame:
    """Filter ``recent_operations`` to the rows that can affect ``days``, dropping inactive cards."""
    current = recent.filter(_within_reach(days, rules))
    return _add_prior_transactions(
        current, recent, current.select("card_num").distinct(), days, rules
    )


def select_days_with_context(
    transactions: DataFrame,
    days: DateRange,
    rules: Rules = DEFAULT_RULES,
    pruned_source: DataFrame | None = None,
) -> DataFrame:
    """Filter the full fact table to the transactions in ``days`` and their lag/lead context.

    A success can follow its rejects after any delay, so no fixed lookback window is sufficient.
    However, only cards whose latest rejects were close together need their earlier transactions,
    and only those are sorted. ``pruned_source`` is an optional, cheaper source for the rows dated
    within ``get_lookahead_period(days, rules)``.
    """
    source = transactions if pruned_source is None else pruned_source
    current = materialize(source.filter(_within_reach(days, rules)))
    cards = current.select("card_num").distinct()
    if not rules.extra:
        candidate_cards = _find_cards_with_trailing_rejects(
            transactions, start_of_day(days.first), rules
        )
        cards = cards.join(candidate_cards, "card_num")
    return _add_prior_transactions(
        current, transactions, materialize(cards), days, rules
    )


def _add_prior_transactions(
    current: DataFrame,
    transactions: DataFrame,
    cards: DataFrame,
    days: DateRange,
    rules: Rules,
) -> DataFrame:
    """Union ``current`` with the latest transactions of ``cards`` before ``days``, and materialize."""
    get_latest_prior = partial(
        last_operations, before=start_of_day(days.first), count=rules.rejects
    )
    if cards.count() <= MAX_BROADCAST_ROWS:
        prior = get_latest_prior(
            transactions.join(broadcast(cards), "card_num", "left_semi")
        )
    else:
        # Take the top N first: each task shuffles only a few rows per card, and the join reuses
        # that shuffle.
        prior = get_latest_prior(transactions).join(cards, "card_num", "left_semi")
    return materialize(current.unionByName(prior))


def _find_cards_with_trailing_rejects(
    transactions: DataFrame, start: Column, rules: Rules
) -> DataFrame:
    """Find cards whose last rejects before ``start`` form, or may begin, a run within the time limit."""
    rejects = transactions.filter(col("oper_result") == REJECT).select(
        "card_num", "trans_date"
    )
    first_at = F.min("trans_date")
    last_at = F.max("trans_date")
    time_limit = seconds_interval(rules.guessing_seconds)
    is_complete_run = (F.count("*") == rules.rejects) & (
        last_at - first_at <= time_limit
    )
    return (
        last_operations(rejects, start, rules.rejects)
        .groupBy("card_num")
        .agg((is_complete_run | (last_at >= start - time_limit)).alias("suspect"))
        .filter("suspect")
        .select("card_num")
    )


def day_hits(
    context: DataFrame, master: MasterData, day: date, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Return the hits dated ``day``, using the blacklist as of that day.

    ``context`` holds the day's transactions and their lag/lead context: either the full fact table
    or, preferably, the output of ``select_days_with_context`` or ``filter_to_active_cards``.
    """
    enricher = Enricher(
        context, master, get_lookahead_period(DateRange(day, day), rules)
    )
    if not rules.extra and should_prefilter(context):
        features = _build_candidate_features(enricher, day, rules)
    else:
        features = enricher.features(
            enricher.dated(), rules.rejects, with_blacklist=True
        )
    return _get_report_day_hits(features.withColumn("report_dt", lit(day)), rules)


def _build_candidate_features(enricher: Enricher, day: date, rules: Rules) -> DataFrame:
    """Build features only for the transactions on ``day`` that a built-in rule could flag.

    This sorts and joins only their cardholders' versions, instead of the full dimensions.
    """
    rows = enricher.with_neighbours(enricher.dated(), rules.rejects)
    with_risk_flag = enricher.cards.hot.join(
        rows, find_at_risk_cards(enricher.master, day), "left"
    )
    is_candidate = any_of(
        [col("_doubtful"), *(condition for _, condition in rules.sequence_rules())]
    )
    candidates = materialize(
        with_risk_flag.filter((transaction_day() == day) & is_candidate).drop(
            "_doubtful"
        )
    )
    intervals = ValidityIntervals(
        FilteredMasterData.for_cards(enricher.master, candidates), enricher.only_period
    )
    return enricher.by_card(candidates, intervals.holders(with_blacklist=True))


def replay_daily_hits(
    enricher: Enricher, days: list[date], rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Reproduce the daily job's hits for each of ``days``, using only the rows loaded by that day.

    All days are processed in a single pass. Each row is exploded to the few report dates it can
    affect:

    * its transaction date, if it was loaded by then;
    * earlier dates within the city-change time limit, if it was loaded by then;
    * for a reject, the date on which a different result ends its run of rejects. That is the only
      later date on which it can be part of a guessing chain, however far in the future it is.
    """
    rows = _prepare_replay_input(enricher, rules)
    # Materialize if there are hot cards: sharing boundary rows between their sub-partitions needs
    # a second scan.
    return _replay_days(
        enricher, materialize(rows) if enricher.cards.hot.values else rows, days, rules
    )


def _first_lookback_day() -> Column:
    """Return the first report date on which a row is available as prior-day history."""
    return greatest(date_add(transaction_day(), 1), "update_dt")


def _prepare_replay_input(enricher: Enricher, rules: Rules) -> DataFrame:
    """Return card transactions with their city and the lookback day that ends their run of rejects."""
    if rules.extra:
        raise ValueError(
            "a replay knows the reach of the built-in rules only; use day_hits"
        )
    run_end_marker = when(~col("oper_result").eqNullSafe(REJECT), _first_lookback_day())
    card_txns = having(enricher.dated(), "card_num")
    return enricher.with_terminal(
        enricher.cards.least_from_here(card_txns, _run_ended_by=run_end_marker)
    )


def _replay_days(
    enricher: Enricher, rows: DataFrame, days: list[date], rules: Rules
) -> DataFrame:
    event_day = transaction_day()
    load_day = col("update_dt")
    is_reject = col("oper_result").eqNullSafe(REJECT)
    first_affected_day = greatest(
        load_day,
        (col("trans_date") - seconds_interval(rules.city_seconds)).cast("date"),
    )
    days_through_event = when(
        load_day <= event_day, sequence(first_affected_day, event_day)
    )
    run_end_day = date_sub("_run_ended_by", 1)
    later_day = when(is_reject & (_first_lookback_day() <= run_end_day), run_end_day)
    affected_days = array_append(coalesce(days_through_event, array()), later_day)
    exploded = (
        rows.withColumn("report_dt", explode(affected_days))
        .filter(col("report_dt").isin(days))
        .drop("_run_ended_by")
    )
    features = enricher.features(
        exploded, rules.rejects, with_blacklist=True, within=["report_dt"]
    )
    return _get_report_day_hits(features, rules)


def _get_report_day_hits(features: DataFrame, rules: Rules) -> DataFrame:
    report_day_rows = features.filter(transaction_day() == col("report_dt"))
    labelled = report_day_rows.withColumn(
        "event_type", rules.event_type(known_by=col("report_dt"))
    )
    return having(labelled, "event_type")


def find_label_corrections(
    fact: DataFrame, master: MasterData, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Return transactions whose full-history label differs from the one the daily job assigned.

    ``fact`` must be read directly from Parquet, because duplicate rows are distinguished by their
    file path and row index.
    """
    row_id = struct(
        xxhash64("_metadata.file_path").alias("file"), "_metadata.row_index"
    )
    enricher = Enricher(fact.withColumn("row_id", row_id), master)
    key_columns = ["row_id", "trans_id", "trans_date", "card_num", "update_dt"]
    rows = materialize(_prepare_replay_input(enricher, rules))
    daily_hits = _replay_days(enricher, rows, enricher.load_days, rules).select(
        *key_columns, col("event_type").alias("daily_event_type")
    )
    full_history_features = enricher.features(rows, rules.rejects, with_blacklist=True)
    labelled = full_history_features.select(
        *key_columns, rules.event_type().alias("event_type")
    )
    final_hits = having(labelled, "event_type")
    return (
        daily_hits.unionByName(final_hits, allowMissingColumns=True)
        .groupBy(*key_columns)
        .agg(
            *[F.max(label).alias(label) for label in ("daily_event_type", "event_type")]
        )
        .filter(~col("daily_event_type").eqNullSafe(col("event_type")))
        .drop("row_id")
    )

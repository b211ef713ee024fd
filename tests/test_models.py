"""Tests that evaluate models on held-out labels and check for data leakage."""

from datetime import datetime

import numpy as np
import pandas as pd
import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import array, count_if, expr

from fraudmart.fraud.enrichment import Enricher
from fraudmart.models import anomaly, discovery
from fraudmart.models.segments import SEGMENT_FEATURES
from fraudmart.plans import learning
from fraudmart.sources.tables import BankTables
from tests.support.bank import make_transaction, write_bank_tables
from tests.support.compare import (
    assert_same_rows,
    collect_multiset,
    collect_rows,
    connect_duckdb,
)

CUTOFF = datetime(2024, 2, 12)
IDENTIFIER_COLUMNS = ["trans_id", "trans_date", "card_num"]


def read_table_rows(bank_dir: str, table_name: str) -> list[tuple]:
    return [
        tuple(row.values())
        for row in pq.read_table(f"{bank_dir}/{table_name}.parquet").to_pylist()
    ]


def write_modified_bank(bank_dir: str, output_dir, transactions) -> str:
    terminals = read_table_rows(bank_dir, "terminal_history")
    return write_bank_tables(
        output_dir, stored_transactions=transactions, terminal_history=terminals
    )


def compute_roc_auc(scores_pdf: pd.DataFrame, score_col: str, bank_dir: str) -> float:
    """Return ROC AUC: the probability that fraud outscores a cleared row, with ties counting half."""
    labels_pdf = pd.read_parquet(f"{bank_dir}/stored_transactions.parquet").dropna(
        subset="fraud_verdict"
    )
    labelled_pdf = labels_pdf.merge(
        scores_pdf.drop_duplicates(IDENTIFIER_COLUMNS), on=IDENTIFIER_COLUMNS
    )
    is_fraud = labelled_pdf["fraud_verdict"].astype(bool)
    assert min(is_fraud.sum(), (~is_fraud).sum()) >= 50
    return (
        labelled_pdf[score_col].rank()[is_fraud].mean() - (is_fraud.sum() + 1) / 2
    ) / (~is_fraud).sum()


@pytest.fixture(scope="module")
def scores(spark, sample_bank):
    return learning.fraud_score_model(spark, sample_bank)


def test_fraud_score_meets_auc_threshold_on_holdout(scores, sample_bank):
    scores_pdf = scores.toArrow().to_pandas()
    rows = read_table_rows(sample_bank, "stored_transactions")
    assert len(scores_pdf) == sum(1 for row in rows if row[1] and row[1] >= CUTOFF)
    assert scores_pdf["score"].between(0, 1).all()
    assert compute_roc_auc(scores_pdf, "score", sample_bank) >= 0.8


def test_fraud_score_does_not_leak_future_labels_or_rows(
    spark, scores, sample_bank, tmp_path
):
    end = datetime(2024, 2, 20)
    rows = [
        (*row[:-1], not row[-1]) if row[1] >= CUTOFF else row
        for row in read_table_rows(sample_bank, "stored_transactions")
        if row[1] and row[1] < end
    ]
    rescored_df = learning.fraud_score_model(
        spark, write_modified_bank(sample_bank, tmp_path, rows)
    )
    assert_same_rows(
        collect_rows(rescored_df), [row for row in collect_rows(scores) if row[1] < end]
    )


def test_fraud_score_is_neutral_with_single_class_training_data(spark, tmp_path):
    rows = [
        make_transaction("1", "01-10 10:00", verdict=True),
        make_transaction("2", "01-10 11:00"),
    ]
    holdout_row = make_transaction(
        "3", "02-12 00:00", card=None, terminal=None, amt=None, verdict=False
    )
    single_class_dir = write_bank_tables(
        tmp_path / "one", stored_transactions=[*rows, holdout_row]
    )
    assert collect_rows(
        learning.fraud_score_model(spark, single_class_dir), "score"
    ) == [(0.5,)]

    cleared_row = make_transaction("4", "01-10 10:00", card="other", verdict=False)
    two_class_dir = write_bank_tables(
        tmp_path / "both", stored_transactions=[*rows, cleared_row, holdout_row]
    )
    ((score,),) = collect_rows(
        learning.fraud_score_model(spark, two_class_dir), "score"
    )
    assert 0 <= score <= 1


def test_anomaly_score_detects_fraud_without_labels(spark, sample_bank, tmp_path):
    result_df = learning.transaction_anomaly_score(spark, sample_bank)
    scores_pdf = result_df.toArrow().to_pandas()
    rows = read_table_rows(sample_bank, "stored_transactions")
    assert len(scores_pdf) == sum(1 for row in rows if row[1] and row[3] is not None)
    assert np.isfinite(scores_pdf["anomaly"]).all()
    assert compute_roc_auc(scores_pdf, "anomaly", sample_bank) >= 0.7
    unlabelled_dir = write_modified_bank(
        sample_bank, tmp_path, [(*row[:-1], None) for row in reversed(rows)]
    )
    assert collect_multiset(
        learning.transaction_anomaly_score(spark, unlabelled_dir)
    ) == collect_multiset(result_df)


def test_saved_behaviour_model_scores_later_days_and_new_cards(spark, tmp_path):
    def build_features(name, rows):
        tables = BankTables(
            spark, write_bank_tables(tmp_path / name, stored_transactions=rows)
        )
        return anomaly.extract_behaviour_features(
            Enricher(tables.transactions(), tables)
        )

    training_rows = [
        make_transaction(str(n), f"01-{n:02} 12:00", amt=100 + n) for n in range(1, 30)
    ]
    anomaly.BehaviourModel(spark, str(tmp_path / "model")).learn(
        build_features("january", training_rows)
    )
    holdout_rows = [
        make_transaction("usual", "02-01 12:00", amt=110),
        make_transaction("at night", "02-01 03:00", amt=110),
        make_transaction("huge, at night", "02-01 03:00", amt=90_000),
        make_transaction("new card", "02-01 12:00", "unknown", amt=110),
    ]
    scored_df = anomaly.BehaviourModel(spark, str(tmp_path / "model")).score(
        build_features("february", holdout_rows)
    )
    score_by_id = dict(collect_rows(scored_df, "trans_id", "anomaly"))
    assert (
        score_by_id["usual"] < score_by_id["at night"] < score_by_id["huge, at night"]
    )
    assert np.isfinite(score_by_id["new card"])


@pytest.mark.parametrize("scale", ["sf0.001", "sf0.01"])
def test_segments_are_compact_and_features_match_sql(spark, data_root, scale):
    bank_dir = str(data_root / scale)
    result_df = learning.card_behaviour_segments(spark, bank_dir)
    with connect_duckdb(bank_dir) as connection:
        expected_features = connection.sql(
            """SELECT card_num, ln(count(*)), avg(ln(1 + abs(ifnull(amt, 0)))),
                      count(*) FILTER (oper_result = 'REJECT') / count(*),
                      count(*) FILTER (oper_type = 'WITHDRAW') / count(*)
               FROM stored_transactions WHERE card_num IS NOT NULL GROUP BY card_num"""
        ).fetchall()
    assert_same_rows(collect_rows(result_df.drop("segment")), expected_features)

    cards_pdf = result_df.toArrow().to_pandas()
    points = cards_pdf[list(SEGMENT_FEATURES)].to_numpy()
    points = (points - points.mean(0)) / points.std(0)
    assert set(cards_pdf["segment"]) == set(range(5))
    centroids = np.array(
        [points[cards_pdf["segment"] == segment].mean(0) for segment in range(5)]
    )
    distances = ((points[:, None] - centroids) ** 2).sum(2)
    assert (distances.argmin(1) == cards_pdf["segment"]).mean() >= 0.95
    assert (
        distances[np.arange(len(cards_pdf)), cards_pdf["segment"]].sum()
        <= 0.65 * (points**2).sum()
    )


@pytest.mark.parametrize(("amounts", "segments"), [([5, 5, 5], 1), ([5, 5, 900], 2)])
def test_segment_count_is_capped_by_distinct_feature_vectors(
    spark, tmp_path, amounts, segments
):
    rows = [
        make_transaction("1", "01-10 10:00", f"K{n}", amt=amount)
        for n, amount in enumerate(amounts)
    ]
    result_df = learning.card_behaviour_segments(
        spark, write_bank_tables(tmp_path, stored_transactions=rows)
    )
    assert set(collect_rows(result_df, "segment")) == set(zip(range(segments)))


def test_discovered_rules_generalize_to_holdout_and_run_as_sql(spark, sample_bank):
    rules = learning.fraud_rule_discovery(spark, sample_bank).collect()
    tables = BankTables(spark, sample_bank)
    unflagged_df = discovery.get_unflagged_transactions(
        Enricher(tables.labelled_transactions(), tables)
    )
    is_holdout_fraud = expr(f"fraud_verdict AND trans_date >= TIMESTAMP_NTZ '{CUTOFF}'")
    recomputed_counts = unflagged_df.agg(
        *[
            array(
                count_if(expr(rule.rule)), count_if(expr(rule.rule) & is_holdout_fraud)
            )
            for rule in rules
        ]
    ).first()
    assert list(recomputed_counts) == [
        [rule.alert_count, rule.holdout_confirmed] for rule in rules
    ]
    assert all(rule.rule.count(" AND ") < 3 for rule in rules)
    confirmed_count = sum(rule.holdout_confirmed for rule in rules)
    assert (
        confirmed_count >= 20
        and confirmed_count / sum(rule.holdout_reviewed for rule in rules) >= 0.6
    )

"""Tests that the quality ranker generalizes to held-out documents and drops the requested fraction."""

from random import Random

import numpy as np
import pytest

from fraudmart.llm.quality import QualityRanker
from tests.llm.corpus import EDGE_CASE_TEXTS, make_documents, make_df, generate_prose
from tests.support.compare import collect_rows


def generate_noisy_prose(rng: Random, noise_rate: float) -> str:
    """Generate prose with junk symbols appended to each word with probability ``noise_rate``."""
    words = generate_prose(rng, 150).split()
    return " ".join(word + "$$$" * (rng.random() < noise_rate) for word in words)


def test_learns_ranking_from_noisy_pairwise_preferences(spark):
    rng = Random(1)
    noise_rates = [rng.random() for _ in range(300)]
    documents_df = make_documents(
        spark,
        [
            (doc_id, generate_noisy_prose(rng, noise_rate))
            for doc_id, noise_rate in enumerate(noise_rates)
        ],
    )
    pairs = [
        sorted(
            rng.sample(range(200), 2),
            key=lambda doc_id: noise_rates[doc_id] + rng.gauss(0, 0.1),
        )
        for _ in range(1000)
    ]
    preferences_df = make_df(
        spark, [*pairs, (None, 1), (1, 999)], "winner_id long, loser_id long"
    )
    ranked_df = QualityRanker.from_preferences(documents_df, preferences_df).classify(
        documents_df, drop_share=0.25
    )
    _, strengths, scores, is_kept = map(np.array, zip(*sorted(collect_rows(ranked_df))))
    assert np.corrcoef(strengths[200:], noise_rates[200:])[0, 1] < -0.93
    assert (~is_kept).sum() == 75 and strengths[~is_kept].max() < strengths[
        is_kept
    ].min()
    assert (is_kept == (scores >= 0.5)).all()


def test_learns_drop_fraction_from_labels_and_scores_full_text(spark):
    rng = Random(2)
    texts = [generate_noisy_prose(rng, doc_id % 4 == 0) for doc_id in range(200)]
    noisy_tail_text = generate_prose(rng, 2000) + generate_noisy_prose(rng, 1) * 300
    rows = [
        *enumerate([*texts, noisy_tail_text, *EDGE_CASE_TEXTS]),
        (None, texts[1]),
        (1, texts[1]),
    ]
    labels = [(doc_id, int(doc_id % 4 > 0), 0) for doc_id in range(100)]
    labels += [(None, 1, 0), (150, None, 0), (999, 0, 0), labels[0]]
    documents_df = make_documents(spark, rows)
    ranker = QualityRanker.from_labels(
        documents_df, make_df(spark, labels, "labels"), max_examples=80
    )
    actual = collect_rows(
        ranker.classify(documents_df, boundary=0.3), "doc_id", "score", "kept"
    )
    scores, is_kept = ({row[0]: row[column] for row in actual} for column in (1, 2))
    assert len(actual) == len(rows) and all(
        0 <= score <= 1 for score in scores.values()
    )
    assert [is_kept[doc_id] for doc_id in range(201)] == [
        doc_id % 4 > 0 for doc_id in range(201)
    ]
    assert scores[None] == scores[1] and scores[201] == scores[202]


@pytest.mark.parametrize(
    "qualities, kept", [([], True), ([1, 1], True), ([0, 0], False)]
)
def test_empty_or_single_class_labels_give_constant_prediction(spark, qualities, kept):
    documents_df = make_documents(spark, {0: "one text", 1: "another", 2: None})
    labels_df = make_df(
        spark,
        [(doc_id, quality, 0) for doc_id, quality in enumerate(qualities)],
        "labels",
    )
    assert set(
        collect_rows(
            QualityRanker.from_labels(documents_df, labels_df).classify(documents_df),
            "kept",
        )
    ) == {(kept,)}

"""Rank documents by quality with a Bradley-Terry model and apply a quantile threshold.

A document's *strength* is a linear function of features of its full text. The probability that one
document is preferred to another is the sigmoid of their difference in strength. Weights are fitted
on a bounded sample of preferences, while the quantile is computed over all documents.

Only the text is used for scoring. Null text is treated as empty, so every row gets a score.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    broadcast,
    col,
    exp,
    explode,
    floor,
    greatest,
    isnotnull,
    least,
    lit,
)

from fraudmart.llm.arrays import (
    IS_DIGIT,
    IS_LETTER,
    IS_NON_SPACE,
    RaggedArray,
    build_shingle_sets,
    hash_words,
)
from fraudmart.llm.optimize import minimize, sigmoid
from fraudmart.llm.samples import sample_by_hash
from fraudmart.llm.tasks import map_slices, materialize_and_cleanup, make_text_udf

MAX_EXAMPLES = 10_000

_PAIR_ID_COLUMNS = ("winner_id", "loser_id")
_WORD_BUCKETS = 256
_PAIRS_PER_EXAMPLE = 8
_L2_PENALTY = 1e-4
# Bin width and clipping limit for strengths, which together bound the size of the histogram.
_GRID_STEP, _GRID_LIMIT = 1e-3, 100.0
_IS_UPPER = np.array([bytes([value]).isupper() for value in range(256)])
_IS_PUNCTUATION = np.array([value in b".,;:?'\"()-" for value in range(256)])
_IS_SYMBOL = IS_NON_SPACE & ~(IS_LETTER | IS_DIGIT | _IS_PUNCTUATION)
_IS_NON_NEWLINE = np.arange(256) != ord("\n")


def extract_text_features(texts: pa.Array) -> np.ndarray:
    """Return one feature vector per text.

    Features cover byte and hashed word frequencies, character classes, repetition and length.
    """
    data = RaggedArray.of_bytes(texts)
    words = hash_words(data)
    lines = hash_words(data, _IS_NON_NEWLINE)
    n_words = np.maximum(words.sizes, 1)

    def compute_frequencies(symbols: RaggedArray, num_bins: int) -> np.ndarray:
        counts = [
            np.bincount(symbols[row], minlength=num_bins) for row in range(len(symbols))
        ]
        return (
            np.reshape(counts, (-1, num_bins)) / np.maximum(symbols.sizes, 1)[:, None]
        )

    byte_freqs = compute_frequencies(data, 256)
    buckets = (words.values % _WORD_BUCKETS).view(np.int64)
    word_freqs = compute_frequencies(words.having(buckets), _WORD_BUCKETS)
    vocabulary, counts = words.tally()
    ratios = [
        *(
            byte_freqs[:, mask].sum(axis=1)
            for mask in (_IS_UPPER, IS_DIGIT, _IS_PUNCTUATION, _IS_SYMBOL)
        ),
        (words.sizes - vocabulary.sizes) / n_words,
        (words.sizes - words.runs()[0].sizes) / n_words,
        vocabulary.having(counts * (counts - 1)).sums() / n_words**2,
        np.maximum(words.sizes - 2 - build_shingle_sets(words, 3).sizes, 0) / n_words,
        (lines.sizes - lines.tally()[0].sizes) / np.maximum(lines.sizes, 1),
    ]
    log_sizes = [np.log1p(size) / 10 for size in (data.sizes, words.sizes, lines.sizes)]
    return np.column_stack(
        [
            np.sqrt(byte_freqs),
            np.sqrt(word_freqs),
            *ratios,
            *np.sqrt(ratios),
            *log_sizes,
        ]
    )


@dataclass(frozen=True)
class QualityRanker:
    """Feature weights plus a linear calibration from strength to the log-odds of good quality."""

    weights: np.ndarray
    slope: float = 1.0
    intercept: float = 0.0

    @classmethod
    def from_preferences(
        cls,
        documents: DataFrame,
        preferences: DataFrame,
        max_pairs: int = MAX_EXAMPLES // 2,
    ) -> QualityRanker:
        """Fit on up to ``max_pairs`` hash-sampled rows of ``winner_id`` and ``loser_id``.

        Pairs with a null or unknown id are ignored. If no valid pairs remain, all documents get
        the same strength.
        """
        pairs = sample_by_hash(
            preferences.select(*_PAIR_ID_COLUMNS).dropna(), max_pairs, *_PAIR_ID_COLUMNS
        ).drop("lot")
        sampled_ids = pairs.select(explode(array(*_PAIR_ID_COLUMNS)).alias("doc_id"))
        doc_ids, features = _collect_features(documents, sampled_ids)
        pair_ids = np.array([column.to_numpy() for column in pairs.toArrow().columns])
        winners, losers = np.searchsorted(
            doc_ids, pair_ids[:, np.isin(pair_ids, doc_ids).all(axis=0)]
        )
        return cls(_fit_weights(features, winners, losers))

    @classmethod
    def from_labels(
        cls, documents: DataFrame, labels: DataFrame, max_examples: int = MAX_EXAMPLES
    ) -> QualityRanker:
        """Fit on up to ``max_examples`` hash-sampled rows of ``doc_id`` and ``quality``.

        Each document is paired with several from the other class, with quality 1 as the winner.
        Labels other than 0 and 1 are ignored, and conflicting labels resolve to the lower value.
        """
        valid_labels = labels.filter(col("quality").isin(0, 1) & isnotnull("doc_id"))
        matched_labels = valid_labels.join(
            documents.select("doc_id"), "doc_id", "left_semi"
        )
        deduped_labels = matched_labels.groupBy("doc_id").agg(
            F.min("quality").alias("good")
        )
        sample = sample_by_hash(deduped_labels, max_examples, "doc_id")
        _, features = _collect_features(documents, sample)
        is_good = sample.toArrow().sort_by("doc_id")["good"].to_numpy() == 1
        rng, num_pairs = np.random.default_rng(0), _PAIRS_PER_EXAMPLE * len(is_good)
        num_pairs = num_pairs if is_good.any() and not is_good.all() else 0
        winners, losers = (
            rng.permutation(np.resize(np.flatnonzero(mask), num_pairs))
            for mask in (is_good, ~is_good)
        )
        weights = _fit_weights(features, winners, losers)
        return cls(weights, *_fit_calibration(features @ weights, is_good))

    def strength(self, text: Column | str) -> Column:
        """Return the Bradley-Terry strength of a text column; higher is better."""
        return F.round(
            make_text_udf(partial(_compute_strengths, self.weights), "double")(text), 9
        )

    def classify(
        self,
        documents: DataFrame,
        drop_share: float | None = None,
        boundary: float = 0.5,
    ) -> DataFrame:
        """Return ``doc_id``, ``strength``, a ``score`` from 0 to 1 and a ``kept`` flag for each row.

        The lowest-ranked ``drop_share`` fraction of documents score below ``boundary`` and are not
        kept. Documents with equal strength get the same result. ``drop_share`` defaults to the
        model's estimate of the fraction of low-quality documents in this corpus.
        """
        strengths = materialize_and_cleanup(
            documents.select("doc_id", self.strength("text").alias("strength"))
        )
        strength = col("strength")
        if drop_share is None:
            low_quality_prob = _logistic(
                -(strength * self.slope + self.intercept)
            ).cast("decimal(10,9)")
            drop_share = float(strengths.agg(avg(low_quality_prob)).first()[0] or 0)
        margin = (
            strength - find_quantile_threshold(strengths, drop_share)
        ) * self.slope
        score = _logistic(margin + math.log(boundary / (1 - boundary)))
        return strengths.withColumns({"score": score, "kept": score >= boundary})


def find_quantile_threshold(strengths: DataFrame, quantile: float) -> float:
    """Return the ``strength`` threshold that is as close to ``quantile`` as ties allow."""
    clipped = greatest(lit(-_GRID_LIMIT), least("strength", lit(_GRID_LIMIT)))
    histogram = strengths.groupBy(floor(clipped / _GRID_STEP).alias("cell")).count()
    bins, counts = (
        column.to_numpy() for column in histogram.toArrow().sort_by("cell").columns
    )
    if not len(bins):
        return 0.0
    cum_counts = np.concatenate([[0], np.cumsum(counts)])
    thresholds = np.concatenate(
        [[bins[0] - 1], (bins[:-1] + 1 + bins[1:]) / 2, [bins[-1] + 2]]
    )
    return float(
        thresholds[np.abs(cum_counts - quantile * cum_counts[-1]).argmin()] * _GRID_STEP
    )


def _compute_strengths(weights: np.ndarray, texts: pa.Array) -> np.ndarray:
    return (extract_text_features(texts) * weights).sum(axis=1)


def _logistic(value: Column) -> Column:
    return 1 / (1 + exp(-value))


def _collect_features(
    documents: DataFrame, sample: DataFrame
) -> tuple[np.ndarray, np.ndarray]:
    """Collect the sorted ids and features of the documents in ``sample``, which must be small."""

    def featurize(batch: pa.RecordBatch) -> Sequence:
        features = extract_text_features(batch["text"]).astype("<f4")
        return batch["doc_id"], [row.tobytes() for row in features]

    sampled_ids = broadcast(sample.select("doc_id"))
    texts = documents.select("doc_id", "text").join(sampled_ids, "doc_id", "left_semi")
    features_df = map_slices(texts, "text", featurize, "doc_id long, features binary")
    table = (
        features_df.groupBy("doc_id").agg(F.min("features").alias("features")).toArrow()
    )
    table = table.sort_by("doc_id")
    flat_features = RaggedArray.of_bytes(
        table["features"].combine_chunks()
    ).values.view("<f4")
    num_features = extract_text_features(pa.array([""])).shape[1]
    return table["doc_id"].to_numpy(), flat_features.reshape(-1, num_features).astype(
        np.float64
    )


def _fit_weights(
    features: np.ndarray, winners: np.ndarray, losers: np.ndarray
) -> np.ndarray:
    """Fit weights by minimizing the pairwise logistic loss on winner-minus-loser features."""
    num_docs = len(features)
    num_pairs = max(len(winners), 1)

    def loss_fn(weights: np.ndarray) -> tuple[float, np.ndarray]:
        strengths = features @ weights
        margins = strengths[winners] - strengths[losers]
        residuals = sigmoid(-margins) / num_pairs
        strength_grad = np.bincount(losers, residuals, num_docs) - np.bincount(
            winners, residuals, num_docs
        )
        loss = (
            np.logaddexp(0, -margins).sum() / num_pairs
            + _L2_PENALTY / 2 * weights @ weights
        )
        return loss, strength_grad @ features + _L2_PENALTY * weights

    return minimize(loss_fn, features.shape[1])


def _fit_calibration(strengths: np.ndarray, is_good: np.ndarray) -> tuple[float, float]:
    """Fit a logistic regression of label on strength, weakly regularized to slope 1, intercept 0."""
    inputs = np.column_stack([strengths, np.ones(len(is_good))])
    signs = np.where(is_good, 1, -1)

    def loss_fn(delta: np.ndarray) -> tuple[float, np.ndarray]:
        margins = signs * (strengths + inputs @ delta)
        loss = np.logaddexp(0, -margins).sum() + 0.005 * delta @ delta
        return loss, -(signs * sigmoid(-margins)) @ inputs + 0.01 * delta

    slope_delta, intercept = minimize(loss_fn, 2)
    return max(1 + float(slope_delta), _GRID_STEP), float(intercept)

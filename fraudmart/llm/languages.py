"""Two-stage language identification: predict the family, then the language within it.

Each stage is a set of one-vs-one linear support vector machines (SVMs) over hashed byte trigrams
and words from the full text. An SVM that only separates two closely related languages can focus
entirely on their differences. Each SVM is trained in its own task on a bounded sample.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from functools import partial
from itertools import combinations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import (
    approx_count_distinct,
    broadcast,
    col,
    isnotnull,
    row_number,
    xxhash64,
)
from pyspark.sql.types import StructType

from fraudmart.llm.arrays import IS_LETTER, RaggedArray, hash_words
from fraudmart.llm.optimize import sigmoid
from fraudmart.llm.samples import is_sampled
from fraudmart.llm.tasks import (
    map_slices,
    materialize_and_cleanup,
    make_text_udf,
    valid_text,
)
from fraudmart.runtime import create_small_df

UNDETERMINED = "und"
MAX_EXAMPLES = 4000
MAX_LANGUAGES = 64

# ISO 639-1 codes by language family. An unlisted language is treated as its own family.
LANGUAGE_FAMILIES = {
    "baltic": ("lt", "lv"),
    "celtic": ("br", "cy", "ga", "gd"),
    "dravidian": ("kn", "ml", "ta", "te"),
    "germanic": ("af", "da", "de", "en", "is", "nb", "nl", "nn", "no", "sv"),
    "indo-aryan": ("bn", "gu", "hi", "mr", "ne", "pa", "ur"),
    "malayo-polynesian": ("id", "jv", "ms", "tl"),
    "romance": ("ca", "es", "fr", "gl", "it", "pt", "ro"),
    "semitic": ("am", "ar", "he", "mt"),
    "slavic": ("be", "bg", "bs", "cs", "hr", "mk", "pl", "ru", "sk", "sl", "sr", "uk"),
    "turkic": ("az", "kk", "ky", "tr", "uz"),
    "uralic": ("et", "fi", "hu"),
}

_FEATURE_BITS = 16
_NUM_FEATURES = 1 << _FEATURE_BITS
_SPARSE_ENTRY_DTYPE = np.dtype([("feature", "<u2"), ("value", "<f2")])
_BYTE_NORMALIZATION_TABLE = np.where(IS_LETTER, np.arange(256), ord(" ")).astype(
    np.uint32
)
# A prime close to 2^32 divided by the golden ratio, for multiplicative hashing.
_HASH_MULTIPLIER = np.uint32(2654435761)
_COST, _EPOCHS, _TOLERANCE = 4.0, 30, 0.05
# Log-odds assigned to a prediction on the SVM's margin boundary.
_LOG_ODDS_PER_MARGIN = 5.0


def vectorize_texts(texts: pa.Array) -> RaggedArray:
    """Return sparse unit vectors of the square-root frequencies of hashed trigrams and words."""
    text_bytes = RaggedArray.of_bytes(
        pc.binary_join_element_wise(" ", pc.utf8_lower(texts), "  ", "")
    )
    normalized = np.append(
        _BYTE_NORMALIZATION_TABLE.take(text_bytes.values), _BYTE_NORMALIZATION_TABLE[:2]
    )
    trigrams = (
        normalized[:-2] << 16 | normalized[1:-1] << 8 | normalized[2:]
    ) * _HASH_MULTIPLIER >> 32 - _FEATURE_BITS
    # The last two trigrams of each text overlap the next text, so map them to a constant feature.
    trigrams[text_bytes.offsets[1:] - 1] = trigrams[text_bytes.offsets[1:] - 2] = 0
    words = hash_words(text_bytes, IS_LETTER)
    row_prefixes = np.arange(len(text_bytes) + 1, dtype=np.uint32) << _FEATURE_BITS
    keys = np.concatenate(
        [
            np.repeat(row_prefixes[:-1], text_bytes.sizes) | trigrams,
            np.repeat(row_prefixes[:-1], words.sizes) | words.values.astype(np.uint16),
        ]
    )
    unique_keys, counts = RaggedArray(keys, np.array([0, len(keys)])).tally()
    vectors = RaggedArray(
        np.empty(len(counts), _SPARSE_ENTRY_DTYPE),
        np.searchsorted(unique_keys.values, row_prefixes),
    )
    vectors.values["feature"] = unique_keys.values
    vectors.values["value"] = np.sqrt(
        counts / np.repeat(text_bytes.sizes + words.sizes, vectors.sizes)
    )
    return vectors


@dataclass(frozen=True)
class OneVsOneClassifier:
    """One linear SVM (weights and bias) per pair of classes in ``names``, in combination order."""

    names: Sequence[str]
    machines: Sequence[np.ndarray]

    def play(self, vectors: RaggedArray) -> tuple[np.ndarray, np.ndarray]:
        """Return the index of the class with the most votes and its lowest pairwise confidence."""
        votes = np.zeros((len(self.names), len(vectors)))
        min_margins = np.full(votes.shape, np.inf)
        features = vectors.values["feature"]
        values = vectors.values["value"].astype(np.float64)
        for (positive, negative), svm in zip(
            combinations(range(len(self.names)), 2), self.machines
        ):
            margins = vectors.having(svm.take(features) * values).sums() + svm[-1]
            for class_index, class_margins in (
                (positive, margins),
                (negative, -margins),
            ):
                votes[class_index] += class_margins > 0
                min_margins[class_index] = np.minimum(
                    min_margins[class_index], class_margins
                )
        confidence = sigmoid(_LOG_ODDS_PER_MARGIN * min_margins)
        predictions = (votes + confidence / 2).argmax(axis=0)
        return predictions, confidence[predictions, np.arange(len(vectors))]


@dataclass(frozen=True)
class LanguageClassifier:
    """A hierarchical model with a family classifier and one language classifier per family."""

    families: OneVsOneClassifier
    languages: Sequence[OneVsOneClassifier]

    @classmethod
    def fit(
        cls,
        labelled: DataFrame,
        families: Mapping[str, Sequence[str]] = LANGUAGE_FAMILIES,
        max_examples: int = MAX_EXAMPLES,
        max_languages: int = MAX_LANGUAGES,
    ) -> LanguageClassifier:
        """Train on ``text`` and ``lang``, ignoring rows with a null language or no letters.

        Each SVM uses at most ``max_examples`` texts per class, sampled by hash. To bound the model
        size, raises ``ValueError`` if there are more than ``max_languages`` languages.
        """
        examples, language_codes = _sample_examples(
            labelled, max_examples, max_languages
        )
        code_to_family = {
            code: family for family, codes in families.items() for code in codes
        }
        codes_by_family: dict[str, list[str]] = {}
        for code in language_codes:
            codes_by_family.setdefault(code_to_family.get(code, code), []).append(code)

        class_sets = [
            list(codes_by_family.values()),
            *([[code] for code in codes] for codes in codes_by_family.values()),
        ]
        class_pairs = [list(combinations(classes, 2)) for classes in class_sets]
        svms = iter(_fit_pairwise_svms(examples, sum(class_pairs, []), max_examples))
        family_classifier, *language_classifiers = (
            OneVsOneClassifier(names, [next(svms) for _ in pairs])
            for names, pairs in zip(
                [list(codes_by_family), *codes_by_family.values()], class_pairs
            )
        )
        return cls(family_classifier, language_classifiers)

    def predict(self, text: Column | str) -> Column:
        """Return a struct of ``lang`` and ``score``, the combined confidence (0-1) of both stages.

        Returns ``und`` with score 0 if the text is null or has no letters, or the model is empty.
        """
        predict_batch = partial(_predict, self.families, self.languages)
        return make_text_udf(predict_batch, "lang string, score double")(text)


def _predict(
    families: OneVsOneClassifier,
    languages: Sequence[OneVsOneClassifier],
    texts: pa.Array,
) -> pa.Array:
    codes = np.full(len(texts), UNDETERMINED, object)
    scores = np.zeros(len(texts))
    if languages:
        vectors = vectorize_texts(texts)
        has_letters = pc.match_substring_regex(texts, r"\pL").to_numpy(
            zero_copy_only=False
        )
        family_predictions, family_confidence = families.play(vectors)
        for family_index in np.unique(family_predictions[has_letters]):
            rows = np.flatnonzero(has_letters & (family_predictions == family_index))
            predictions, confidence = languages[family_index].play(vectors.take(rows))
            codes[rows] = np.array(languages[family_index].names, object)[predictions]
            scores[rows] = family_confidence[rows] * confidence
    return pa.StructArray.from_arrays(
        [pa.array(codes, pa.string()), scores], ["lang", "score"]
    )


def _sample_examples(
    labelled: DataFrame, max_examples: int, max_languages: int
) -> tuple[DataFrame, list]:
    """Return vectors for about ``max_examples`` texts per language, and the languages found."""
    labelled = labelled.filter(isnotnull("lang")).select(
        "lang", valid_text("text").alias("text")
    )
    candidates = labelled.filter(col("text").rlike(r"\p{L}")).withColumn(
        "lot", xxhash64("text")
    )

    # Derive each language's sampling rate from an approximate distinct count to avoid shuffling text.
    sampling_rate = (max_examples / approx_count_distinct("lot")).alias("chance")
    rates_by_language = candidates.groupBy("lang").agg(sampling_rate)
    rate_rows = sorted(rates_by_language.take(max_languages + 1))
    if len(rate_rows) > max_languages:
        raise ValueError(f"lang has more than {max_languages} values")
    broadcast_rates = broadcast(
        create_small_df(labelled.sparkSession, rate_rows, rates_by_language.schema)
    )
    sampled = candidates.join(broadcast_rates, "lang").filter(
        is_sampled(col("lot"), col("chance"))
    )

    def vectorize_batch(batch: pa.RecordBatch) -> Sequence:
        return (
            batch["lang"],
            batch["lot"],
            vectorize_texts(batch["text"]).view(np.uint8).to_binary(),
        )

    examples = map_slices(
        sampled, "text", vectorize_batch, "lang string, lot long, vector binary"
    )
    return materialize_and_cleanup(examples.distinct()), [
        language for language, _ in rate_rows
    ]


def _fit_pairwise_svms(
    examples: DataFrame, class_pairs: Sequence[tuple], max_examples: int
) -> list[np.ndarray]:
    """Train one SVM per pair of language lists, with the first list as the positive class."""
    label_rows = [
        (pair_index, sign, language)
        for pair_index, pair in enumerate(class_pairs)
        for sign, languages in zip((1, -1), pair)
        for language in languages
    ]
    schema = StructType.fromDDL("duel int, sign int, lang string")
    pair_examples = examples.join(
        broadcast(create_small_df(examples.sparkSession, label_rows, schema)), "lang"
    )
    rank = row_number().over(Window.partitionBy("duel", "sign").orderBy("lot", "lang"))
    sampled = pair_examples.withColumn("rank", rank).filter(col("rank") <= max_examples)

    def fit_pair(table: pa.Table) -> pa.Table:
        table = table.sort_by([("rank", "ascending"), ("sign", "ascending")])
        vectors = RaggedArray.of_bytes(table["vector"].combine_chunks()).view(
            _SPARSE_ENTRY_DTYPE
        )
        svm = fit_svm(vectors, table["sign"].to_pylist())
        return pa.table(
            {"duel": table["duel"][:1], "machine": [svm.astype("<f2").tobytes()]}
        )

    by_pair = sampled.repartitionById(max(len(class_pairs), 1), "duel").groupBy("duel")
    fitted = by_pair.applyInArrow(fit_pair, "duel int, machine binary").collect()
    return [np.frombuffer(svm_bytes, "<f2") for _, svm_bytes in sorted(fitted)]


def fit_svm(vectors: RaggedArray, labels: Sequence[int]) -> np.ndarray:
    """Train a linear SVM by dual coordinate descent on the squared hinge loss (Hsieh et al., 2008).

    Returns the weights with the bias appended.
    """
    features = vectors.having(vectors.values["feature"].copy())
    values = vectors.having(vectors.values["value"].astype(np.float32))
    weights = np.zeros(_NUM_FEATURES, np.float32)
    bias = 0.0
    duals = [0.0] * len(labels)
    diagonal_term = 1 / (2 * _COST)
    rng = np.random.default_rng(0)
    for _ in range(_EPOCHS):
        max_delta = 0.0
        for row in rng.permutation(len(labels)).tolist():
            indices = features[row].astype(np.intp)
            row_values = values[row]
            label = labels[row]
            gradient = (
                label * (float(weights[indices] @ row_values) + bias)
                - 1
                + diagonal_term * duals[row]
            )
            # Including the constant bias feature, every vector has a squared norm of 2.
            delta = max(-gradient / (2 + diagonal_term), -duals[row])
            if delta:
                duals[row] += delta
                weights[indices] += label * delta * row_values
                bias += label * delta
                max_delta = max(max_delta, abs(delta))
        if max_delta < _TOLERANCE:
            break
    return np.append(weights, bias)

"""Benchmark contamination detection: find benchmark items inside documents.

The *similarity* of an item to a document window is its weighted containment: the weight of the
item's shingles found in the window divided by their total weight. Shingles are IDF-weighted across
items, so shared prompt boilerplate contributes little. A window can be up to about 1.25 times the
item's length, which allows for insertions.

The search is exact and uses prefix filtering. Each item is indexed by its *keys*: enough of its
highest-weight shingles that the rest cannot reach the similarity threshold on their own. Every
match therefore contains a key, and all windows around the keys found in a document are verified,
even if the document is shorter than the item.

Words are case-insensitive runs of letters and digits. Null texts and items shorter than one
shingle never match. The corpus is not shuffled: the benchmark is sent to the tasks in shards of
bounded size, with one corpus scan per shard.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_sort,
    collect_list,
    count,
    explode,
    inline_outer,
    isnotnull,
    lit,
    log1p,
    pmod,
    struct,
    xxhash64,
)

from fraudmart.llm.arrays import (
    IS_DIGIT,
    IS_LETTER,
    RaggedArray,
    mark_run_starts,
    hash_ngrams,
    concat_ranges,
    build_shingle_sets,
    hash_words,
)
from fraudmart.llm.tasks import (
    map_slices,
    split_by_size,
    materialize_and_cleanup,
    make_text_udf,
    valid_text,
)
from fraudmart.operators.frames import union_all
from fraudmart.operators.skew import prepare_for_skew_join

# Batch the lookups so that each index serves many shingles while its tables are in the CPU cache.
_BYTES_AT_ONCE = 1 << 20
_CANDIDATES_AT_ONCE = 1 << 18
_UPPER_BOUND_SLOTS = 1 << 20
# Must exceed the floating-point error of a cumulative sum of weights.
_ROUNDING_TOLERANCE = 1e-3
# Similarities are rounded so that floating-point error cannot drop a match exactly at the threshold.
_DECIMALS = 12


def hash_normalized_words(texts: pa.Array) -> RaggedArray:
    """Hash the lowercased words of each text, ignoring punctuation and whitespace."""
    normalized = pc.replace_substring_regex(
        pc.utf8_lower(texts), r"[^\x00-\x7F\pL\pM\pN]", " "
    )
    return hash_words(RaggedArray.of_bytes(normalized), IS_LETTER | IS_DIGIT)


@dataclass(frozen=True)
class ContaminationConfig:
    """Matching and sharding settings for contamination detection.

    Attributes:
        shingle_words: words per shingle.
        min_similarity: minimum similarity for a match.
        size_tolerance: relative length difference allowed between items that are searched
            together; 0 runs a separate pass for each length. Affects performance only.
        shard_words: benchmark words per shard, which bounds the data sent to the tasks.
    """

    shingle_words: int = 5
    min_similarity: float = 0.8
    size_tolerance: float = 0.15
    shard_words: int = 200_000

    def window_size(self, num_words: int) -> int:
        """Round ``num_words`` down to its length bucket. Buckets are spaced by ``size_tolerance``."""
        size = self.shingle_words
        while (next_size := int(size / (1 - self.size_tolerance)) + 1) <= num_words:
            size = next_size
        return size


def find_contamination(
    documents: DataFrame,
    benchmark: DataFrame,
    settings: ContaminationConfig = ContaminationConfig(),
) -> DataFrame:
    """Return ``doc_id``, ``item_id`` and the highest ``similarity`` for each item found in each row.

    ``benchmark`` must have ``item_id`` and ``text`` columns. Its rows are deduplicated.
    """
    return union_all(
        materialize_and_cleanup(
            documents.select("doc_id", inline_outer(shard.leaks_in("text")))
        )
        for shard in _iter_benchmark_shards(benchmark, settings)
    ).filter(isnotnull("similarity"))


def decontaminate(
    documents: DataFrame,
    benchmark: DataFrame,
    settings: ContaminationConfig = ContaminationConfig(),
) -> DataFrame:
    """Drop the rows of ``documents`` that contain a benchmark item. Rows are checked independently."""
    for shard_idx, shard in enumerate(_iter_benchmark_shards(benchmark, settings)):
        documents = materialize_and_cleanup(documents) if shard_idx else documents
        documents = documents.filter(F.size(shard.leaks_in("text")) == 0)
    return documents


def _iter_benchmark_shards(
    benchmark: DataFrame, settings: ContaminationConfig
) -> Iterator[_BenchmarkShard]:
    def hash_items(batch: pa.RecordBatch) -> Sequence:
        words = hash_normalized_words(batch["text"])
        hashes = (words, build_shingle_sets(words, settings.shingle_words))
        return (
            batch["key"],
            batch["item_id"],
            *(array.view(np.int64).to_lists() for array in hashes),
        )

    texts_df = benchmark.select("item_id", valid_text("text").alias("text")).distinct()
    keyed_df = texts_df.withColumn("key", xxhash64("item_id", "text"))
    schema = "key long, item_id long, words array<long>, shingles array<long>"
    hashed_df = map_slices(keyed_df, "text", hash_items, schema)
    items_df = materialize_and_cleanup(
        hashed_df.filter(F.size("words") >= settings.shingle_words)
    )
    num_items, total_words = items_df.agg(count("*"), F.sum(F.size("words"))).first()

    postings_df = items_df.select("key", explode("shingles").alias("shingle"))
    idf_df = postings_df.groupBy("shingle").agg(
        log1p(num_items / count("*")).alias("weight")
    )
    agg_expr = array_sort(collect_list(struct("shingle", "weight"))).alias("shingles")
    weights_df = (
        postings_df.join(prepare_for_skew_join(idf_df, "shingle"), "shingle")
        .groupBy("key")
        .agg(agg_expr)
    )
    items_df = materialize_and_cleanup(
        items_df.drop("shingles").join(weights_df, "key")
    )

    num_shards = (total_words or 0) // settings.shard_words + 1
    for shard_idx in range(num_shards):
        yield _BenchmarkShard(
            settings,
            items_df.filter(pmod("key", lit(num_shards)) == shard_idx).toArrow(),
        )


class _BenchmarkShard:
    """A subset of the benchmark items, indexed and searched within a Spark task."""

    def __init__(self, settings: ContaminationConfig, items: pa.Table):
        self.settings = settings
        self.ids = items["item_id"].to_pylist()
        shingles = items["shingles"].combine_chunks()
        self.words = RaggedArray.of_lists(items["words"].combine_chunks()).view(
            np.uint64
        )
        self.shingles = RaggedArray.of_lists(shingles, "shingle").view(np.uint64)
        self.weights = RaggedArray.of_lists(shingles, "weight")

    def leaks_in(self, text: Column | str) -> Column:
        return_type = "array<struct<item_id: long, similarity: double>>"
        return make_text_udf(self._search, return_type, _BYTES_AT_ONCE)(text)

    @cached_property
    def _needed(self) -> np.ndarray:
        """A lower bound on the shingle weight required to match each item."""
        return self.settings.min_similarity * self.weights.sums() - _ROUNDING_TOLERANCE

    @cached_property
    def _spans(self) -> np.ndarray:
        """The maximum window length for each item, in shingles."""
        lengths = self.words.sizes
        return lengths + 2 * (lengths // 8 + 1) - self.settings.shingle_words + 1

    @cached_property
    def _indexes(self) -> list[tuple[np.ndarray, np.ndarray]]:
        """One inverted index per length bucket: the sorted keys and the item index of each key."""
        item_indices = self.weights.owners
        totals = self.weights.sums()
        weight_order = np.lexsort((self.weights.values, item_indices))
        preceding_totals = np.cumsum(totals) - totals
        cumulative_weights = (
            np.cumsum(self.weights.values[weight_order])
            - preceding_totals[item_indices]
        )
        key_positions = weight_order[cumulative_weights >= self._needed[item_indices]]
        key_positions = key_positions[np.argsort(self.shingles.values[key_positions])]
        keys = self.shingles.values[key_positions]
        key_items = item_indices[key_positions]
        buckets = np.array(
            [
                self.settings.window_size(num_words)
                for num_words in self.words.sizes.tolist()
            ]
        )
        bucket_masks = (buckets[key_items] == bucket for bucket in np.unique(buckets))
        return [(keys[mask], key_items[mask]) for mask in bucket_masks]

    @cached_property
    def _weight_ceilings(self) -> np.ndarray:
        """Upper bounds on shingle weights, indexed by the low bits of the shingle hash."""
        max_weights = np.zeros(_UPPER_BOUND_SLOTS)
        np.maximum.at(
            max_weights, self.shingles.values % _UPPER_BOUND_SLOTS, self.weights.values
        )
        return max_weights

    def _search(self, texts: pa.Array) -> list[list[tuple]]:
        words = hash_normalized_words(texts)
        threshold = self.settings.min_similarity
        shingles = hash_ngrams(words.values, self.settings.shingle_words)
        best_scores: list[dict[int, float]] = [{} for _ in range(len(texts))]
        for spans in self._candidates(words, shingles):
            for row, item_idx, start, end in _merge_overlapping_spans(spans).tolist():
                best_score = best_scores[row].get(item_idx, 0)
                if best_score < 1:
                    similarity = self._similarity(item_idx, shingles[start:end])
                    if similarity >= max(best_score, threshold):
                        best_scores[row][item_idx] = similarity
        return [
            [(self.ids[item_idx], score) for item_idx, score in scores.items()]
            for scores in best_scores
        ]

    def _candidates(
        self, words: RaggedArray, shingles: np.ndarray
    ) -> Iterator[np.ndarray]:
        """Yield batches of ``(row, item, start, end)`` spans, each covering all windows around a key."""
        max_weights = self._weight_ceilings.take(
            (shingles % _UPPER_BOUND_SLOTS).view(np.int64)
        )
        prefix_sums = np.concatenate([[0], np.cumsum(max_weights)])
        text_ends = words.offsets[1:] - self.settings.shingle_words + 1
        hits = np.flatnonzero(max_weights)
        hits = hits[hits < text_ends[words.owner_of(hits)]]
        rows = words.owner_of(hits)
        for keys, key_items in self._indexes:
            max_window = self._spans[key_items].max()
            starts = np.maximum(hits - max_window + 1, words.offsets[rows])
            ends = np.minimum(hits + max_window, text_ends[rows])
            # Single shingles match by chance. Prefix sums prune most of these before the index lookup.
            upper_bounds = prefix_sums[ends] - prefix_sums[starts]
            viable_hits = np.flatnonzero(upper_bounds >= self._needed[key_items].min())
            posting_starts = np.searchsorted(keys, shingles[hits[viable_hits]])
            counts = (
                np.searchsorted(keys, shingles[hits[viable_hits]], "right")
                - posting_starts
            )
            for low, high in split_by_size(counts, _CANDIDATES_AT_ONCE):
                hit_idx = np.repeat(viable_hits[low:high], counts[low:high])
                item_indices = key_items[
                    concat_ranges(posting_starts[low:high], counts[low:high])
                ]
                spans = np.column_stack(
                    [rows[hit_idx], item_indices, starts[hit_idx], ends[hit_idx]]
                )
                yield spans[upper_bounds[hit_idx] >= self._needed[item_indices]]

    def _similarity(self, item_idx: int, shingles: np.ndarray) -> float:
        """Return the highest window similarity in a span, which must contain a shingle of the item."""
        item_shingles = self.shingles[item_idx]
        weights = self.weights[item_idx]
        window = self._spans[item_idx]
        # Spark sorted the item's shingles as signed integers.
        shingle_idx = np.searchsorted(
            item_shingles.view(np.int64), shingles.view(np.int64)
        )
        hits = np.flatnonzero(item_shingles.take(shingle_idx, mode="clip") == shingles)
        hits = hits[np.argsort(shingle_idx[hits], kind="stable")]
        shingle_idx = shingle_idx[hits]
        # A hit counts toward windows that contain it and start after the same shingle's previous hit.
        min_starts = np.maximum(
            hits - window + 1,
            np.where(mark_run_starts(shingle_idx), 0, np.roll(hits, 1) + 1),
        )
        weight_added = np.bincount(min_starts, weights[shingle_idx], len(shingles) + 1)
        weight_removed = np.bincount(hits + 1, weights[shingle_idx], len(shingles) + 1)
        best_start = np.cumsum(weight_added - weight_removed).argmax()
        matched_idx = shingle_idx[(min_starts <= best_start) & (best_start <= hits)]
        return round(float(weights[matched_idx].sum() / weights.sum()), _DECIMALS)


def _merge_overlapping_spans(spans: np.ndarray) -> np.ndarray:
    """Merge the overlapping ``(row, item, start, end)`` spans of each item."""
    spans = spans[np.lexsort((spans[:, 2], spans[:, 1]))]
    _, item_indices, starts, ends = spans.T
    group_starts = np.flatnonzero(
        mark_run_starts(item_indices) | (starts >= np.roll(ends, 1))
    )
    return np.column_stack(
        [spans[group_starts, :3], np.maximum.reduceat(ends, group_starts)]
    )

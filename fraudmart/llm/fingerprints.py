"""Document fingerprinting based on locally consistent parsing.

A text is parsed level by level, starting from its UTF-8 bytes. Symbols are run-length encoded,
deterministic coin tossing (Cole and Vishkin, 1986) selects phrase boundaries, and the hash of each
phrase becomes a symbol of the next level. A boundary depends only on a few neighbouring symbols,
so equal substrings produce the same interior phrase hashes regardless of their position.

A fingerprint consists of 16 hex digits for the root hash of the text, followed by 8 for each of
the smallest hashes of its sufficiently long phrases. These form a uniform sample (a bottom-k
sketch) that is used to estimate similarity.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_intersect,
    array_union,
    greatest,
    lit,
    regexp_extract_all,
    size,
    sort_array,
    substr,
    when,
)

from fraudmart.llm.arrays import GOLDEN_RATIO_64, RaggedArray, mix64, concat_ranges
from fraudmart.llm.tasks import (
    split_by_size,
    iter_slice_bounds,
    make_text_udf,
    valid_text,
)

FINGERPRINT_SAMPLE_SIZE = 64
# Shorter phrases are single words or word fragments, which also occur in unrelated texts.
MIN_PHRASE_BYTES = 12

# The first round reduces labels to below 128; the extra rounds reduce them to below 14, 8 and 6.
_EXTRA_COIN_TOSS_ROUNDS = 3
_PARSE_BATCH_SIZE = 1 << 16
# Bytes of text per deduplication batch. Identical texts within a batch are parsed once.
_MATCH_BATCH_SIZE = 1 << 23


def parse_levels(texts: RaggedArray) -> Iterator[tuple[RaggedArray, np.ndarray]]:
    """Yield the phrase hashes and byte lengths of each level, until every text is a single phrase."""
    symbols = texts
    byte_offsets = np.arange(len(texts.values) + 1)
    while True:
        runs, run_lengths = symbols.runs()
        starts = np.flatnonzero(_find_phrase_boundaries(runs))
        # Hash each run together with its length and its position in the phrase.
        positions = concat_ranges(0, np.diff(starts, append=len(run_lengths)))
        run_hashes = mix64(
            runs.values
            + ((run_lengths << 8) + positions).view(np.uint64) * GOLDEN_RATIO_64
        )
        symbols = runs.at(starts, np.add.reduceat(run_hashes, starts))

        # A text already reduced to one symbol keeps its hash while longer texts are parsed further.
        finished = runs.offsets[:-1][runs.sizes == 1]
        if runs.values.dtype == np.uint64:
            finished = finished[run_lengths[finished] == 1]
            symbols.values[np.searchsorted(starts, finished)] = runs.values[finished]

        byte_offsets = np.append(
            byte_offsets[(np.cumsum(run_lengths) - run_lengths)[starts]],
            byte_offsets[-1],
        )
        yield symbols, np.diff(byte_offsets)
        if symbols.sizes.max(initial=0) <= 1:
            return


def _find_phrase_boundaries(symbols: RaggedArray) -> np.ndarray:
    """Return a mask of phrase starts: each text's first symbol and local maxima of the coin-toss labels."""
    labels = symbols.values
    text_starts = symbols.heads
    for _ in range(1 + _EXTRA_COIN_TOSS_ROUNDS):
        # The new label encodes the index and value of the lowest bit differing from the previous symbol.
        diff_bits = labels ^ np.roll(labels, 1)
        diff_bits[text_starts] = 1
        lowest_bit = diff_bits & -diff_bits
        bit_idx = np.bitwise_count(lowest_bit - 1)
        labels = bit_idx + bit_idx + (labels & lowest_bit != 0)
    is_boundary = (labels > np.roll(labels, 1)) & (labels > np.roll(labels, -1))
    # Exclude the second and last symbols of each text, so that phrases have at least two symbols.
    is_boundary[text_starts - 1] = False
    is_boundary.put(text_starts + 1, False, mode="clip")
    is_boundary[text_starts] = True
    return is_boundary


def fingerprints_of(texts: pa.Array) -> list[str]:
    """Return the fingerprint of each text. An empty text has an all-zero root hash and no sample."""
    level_keys = []
    for hashes, lengths in parse_levels(RaggedArray.of_bytes(texts)):
        long_phrases = hashes.at(np.flatnonzero(lengths >= MIN_PHRASE_BYTES))
        level_keys.append(
            long_phrases.owners.view(np.uint64) << 32 | long_phrases.values >> 32
        )
    keys, _ = RaggedArray(
        np.concatenate(level_keys), np.array([0, sum(map(len, level_keys))])
    ).tally()
    offsets = np.searchsorted(
        keys.values >> 32, np.arange(len(texts) + 1, dtype=np.uint64)
    )
    samples = RaggedArray(keys.values.astype(">u4"), offsets)
    return [
        f"{root_hash:016x}{samples[text_idx][:FINGERPRINT_SAMPLE_SIZE].tobytes().hex()}"
        for text_idx, root_hash in enumerate(hashes.sums().tolist())
    ]


def fingerprint(text: Column | str) -> Column:
    """Fingerprint a text column, treating null as empty. Equal texts get equal fingerprints."""
    return make_text_udf(fingerprints_of, "string")(text)


def fingerprint_columns(rows: DataFrame, *columns: str) -> DataFrame:
    """Replace the given text ``columns``, such as a page's revisions, with their fingerprints.

    Nulls are treated as empty, and all other columns are unchanged. Texts are deduplicated across
    the given columns within each batch, so repeats are parsed once. No shuffle is required.
    """

    def fingerprint_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            row_sizes = sum(
                pc.binary_length(batch[name]).to_numpy() for name in columns
            )
            for start, end in split_by_size(row_sizes, _MATCH_BATCH_SIZE):
                yield _fingerprint_batch(batch[start:end], columns)

    sanitized_df = rows.withColumns({name: valid_text(name) for name in columns})
    return sanitized_df.mapInArrow(fingerprint_partition, sanitized_df.schema)


def _fingerprint_batch(
    batch: pa.RecordBatch, columns: tuple[str, ...]
) -> pa.RecordBatch:
    texts = pa.concat_arrays([batch[name] for name in columns]).dictionary_encode()
    distinct_texts = texts.dictionary
    distinct_fingerprints = []
    for start, end in iter_slice_bounds(distinct_texts, _PARSE_BATCH_SIZE):
        distinct_fingerprints += fingerprints_of(distinct_texts[start:end])
    all_fingerprints = pa.array(distinct_fingerprints, distinct_texts.type).take(
        texts.indices
    )
    for column_idx, name in enumerate(columns):
        column_fingerprints = all_fingerprints.slice(
            column_idx * len(batch), len(batch)
        )
        batch = batch.set_column(
            batch.schema.get_field_index(name), batch.field(name), column_fingerprints
        )
    return batch


def fingerprint_similarity(left: Column, right: Column) -> Column:
    """Estimate the Jaccard similarity of two texts' phrase sets from their fingerprints.

    Returns 1 for equal fingerprints, and 0 for different texts that are too short to have a sample.
    """
    left_sample, right_sample = (
        regexp_extract_all(substr(column, lit(17)), lit(".{8}"), 0)
        for column in (left, right)
    )
    bottom_k = F.slice(
        sort_array(array_union(left_sample, right_sample)), 1, FINGERPRINT_SAMPLE_SIZE
    )
    intersection = array_intersect(bottom_k, array_intersect(left_sample, right_sample))
    estimate = size(intersection) / greatest(size(bottom_k), lit(1))
    return when(left == right, 1.0).otherwise(estimate)

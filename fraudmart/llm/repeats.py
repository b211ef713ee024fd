"""Exact substring deduplication of a corpus using sharded suffix arrays.

A *window* is ``length`` consecutive bytes of one document. A byte is removed if it is in a window
that also occurs earlier, either in a document with a smaller ``doc_id`` or at a lower offset in the
same document.

1. Each window is keyed by its *anchor* (minimizer), the minimum hash of its fixed-length
   substrings. Identical windows have the same anchor. So do most adjacent windows, which are
   shuffled together as one *segment*.
2. Anchors that occur only once in the corpus have no duplicate windows and are skipped. The other
   segments are sharded by anchor, and each shard finds duplicates with a suffix array and its
   longest common prefix (LCP) array.
3. Skewed anchors with too many windows are salted across several shards. The first occurrences from
   each shard are compared again using longer anchors, and finally the hash of the whole window.

Hashes are used only for partitioning. Every removal is confirmed by a byte comparison, and no
duplicate is missed.

Null text is treated as empty. Rows with a null ``doc_id`` cannot be ordered, so they are left
unchanged and never matched against other rows. Rows with the same id and text count as one document
and get the same result; different texts with the same id are ordered by their hash.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from functools import partial
from itertools import chain, repeat, starmap

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    ceil,
    col,
    collect_list,
    collect_set,
    isnotnull,
    isnull,
    lit,
    pmod,
    struct,
    when,
    xxhash64,
)

from fraudmart.llm.arrays import (
    GOLDEN_RATIO_64,
    RaggedArray,
    mark_run_starts,
    mix64,
    sizes_to_offsets,
    concat_ranges,
)
from fraudmart.llm.suffix_sort import compute_lcp_array, sort_suffixes
from fraudmart.llm.tasks import (
    map_groups,
    map_partitions,
    map_slices,
    split_by_size,
    iter_slice_bounds,
    slice_batches,
    materialize_and_cleanup,
)
from fraudmart.operators.frames import union_all
from fraudmart.operators.skew import prepare_for_skew_join

MIN_LENGTH = 100
WINDOWS_PER_SHARD = 1 << 20

# Anchor widths for the initial passes, as fractions of the window length.
_ANCHOR_WIDTH_RATIOS = (0.32, 0.75)
_SCAN_BATCH_SIZE = 1 << 15
_SORT_BATCH_SIZE = 1 << 20
_DOCUMENT_KEY = ["doc_id", "variant"]


def find_duplicate_spans(
    documents: DataFrame,
    length: int = MIN_LENGTH,
    shard_windows: int = WINDOWS_PER_SHARD,
) -> DataFrame:
    """Return each row's ``doc_id``, ``n_bytes``, removed byte ``spans`` and ``kept`` bytes.

    Spans are maximal, sorted and end-exclusive. They may split a multi-byte character.
    ``shard_windows`` limits memory use per task and does not affect the result.
    """
    with_spans = _with_duplicate_spans(
        documents.select("doc_id", "text"), length, shard_windows
    )
    data = col("document.text").cast("binary")

    def apply_spans(batch: pa.RecordBatch) -> Sequence:
        texts = RaggedArray.of_bytes(batch["data"])
        starts, ends = _merge_spans(texts, batch["spans"])
        text_offsets = texts.offsets[texts.owner_of(starts)]
        spans = pa.StructArray.from_arrays(
            [starts - text_offsets, ends - text_offsets], ["start", "end"]
        )
        deduped_bytes = _remove_spans(texts, starts, ends)
        return (
            batch["doc_id"],
            texts.sizes,
            texts.at(starts, spans).to_lists(),
            deduped_bytes,
        )

    return map_slices(
        with_spans.select("document.doc_id", data.alias("data"), "spans"),
        "data",
        apply_spans,
        "doc_id long, n_bytes long, spans array<struct<start: long, end: long>>, kept binary",
    )


def remove_duplicate_spans(
    documents: DataFrame,
    length: int = MIN_LENGTH,
    shard_windows: int = WINDOWS_PER_SHARD,
) -> DataFrame:
    """Remove duplicate spans from ``text``, including any character a span only partly covers."""

    def strip_spans(data: pa.Array, spans: pa.Array) -> pa.Array:
        parts = []
        for start, stop in iter_slice_bounds(data):
            texts = RaggedArray.of_bytes(data[start:stop])
            starts, ends = _merge_spans(texts, spans[start:stop], whole_characters=True)
            parts.append(_remove_spans(texts, starts, ends).cast(pa.binary()))
        return pa.chunked_array(parts, pa.binary()).combine_chunks()

    text = col("document.text")
    deduped_text = arrow_udf(strip_spans, "binary")(text.cast("binary"), "spans").cast(
        "string"
    )
    deduped_document = col("document").withField(
        "text", when(text.isNotNull(), deduped_text)
    )
    with_spans = _with_duplicate_spans(documents, length, shard_windows)
    return with_spans.select(deduped_document.alias("document")).select("document.*")


def _with_duplicate_spans(
    documents: DataFrame, length: int, shard_windows: int
) -> DataFrame:
    """Return each row as a ``document`` struct with the ``spans`` to remove, which may overlap."""
    if length < 1 or shard_windows < 2:
        raise ValueError("length must be at least 1 and shard_windows at least 2")
    variant = F.hash("text").alias("variant")
    texts = documents.filter(isnotnull("doc_id")).select(
        "doc_id",
        variant,
        lit(0).alias("start"),
        col("text").cast("binary").alias("data"),
    )
    duplicate_dfs = []
    initial_widths = (max(1, round(length * ratio)) for ratio in _ANCHOR_WIDTH_RATIOS)
    for width in chain(initial_widths, repeat(length)):
        segments = _find_candidate_segments(texts, length, width, shard_windows)
        schema = "doc_id long, variant int, start int, end int, data binary"
        deduplicate = partial(_deduplicate_shards, length=length)
        results = materialize_and_cleanup(
            map_groups(segments, "shard", "data", deduplicate, schema, _SORT_BATCH_SIZE)
        )
        duplicate_dfs.append(results.filter(isnull("data")))
        texts = results.filter(isnotnull("data")).drop("end")
        if texts.isEmpty():
            break
    spans = collect_list(struct("start", "end")).alias("spans")
    spans_by_doc = (
        union_all(duplicate_dfs)
        .repartition(*_DOCUMENT_KEY)
        .groupBy(*_DOCUMENT_KEY)
        .agg(spans)
    )
    keyed_docs = documents.select("doc_id", variant, struct("*").alias("document"))
    return keyed_docs.join(spans_by_doc.hint("shuffle_hash"), _DOCUMENT_KEY, "left")


def _find_candidate_segments(
    texts: DataFrame, length: int, width: int, shard_windows: int
) -> DataFrame:
    """Extract the segments of ``texts`` whose ``width``-byte anchor occurs more than once."""
    join_keys = ["doc_id", "piece"]
    texts = texts.withColumn("piece", F.hash("variant", "start", F.length("data")))
    segments = map_slices(
        texts.select(*join_keys, "data"),
        "data",
        partial(_list_segments, length=length, width=width),
        "doc_id long, piece int, skip int, windows int, anchor long, recurs boolean",
    )
    repeated_anchors = (
        segments.groupBy("anchor")
        .agg(
            F.sum("windows").alias("load"),
            F.sum(col("recurs").cast("int") + 1).alias("seen"),
        )
        .filter(col("seen") > 1)
        .select("anchor", ceil(col("load") / shard_windows).alias("shards"))
    )
    salt = pmod(xxhash64(*join_keys, "skip"), col("shards"))
    shard = xxhash64("anchor", salt).alias("shard")
    is_split = (col("shards") > 1).alias("split")
    candidates = materialize_and_cleanup(
        segments.join(
            prepare_for_skew_join(repeated_anchors, "anchor").hint("shuffle_hash"),
            "anchor",
        )
        .select(*join_keys, "skip", "windows", shard, is_split)
        .repartition(*join_keys)
        .groupBy(*join_keys)
        .agg(collect_set(struct("skip", "windows", "shard", "split")).alias("segments"))
    )
    return map_partitions(
        texts.join(candidates.hint("shuffle_hash"), join_keys),
        partial(_extract_segments, length=length),
        "shard long, split boolean, doc_id long, variant int, start int, data binary",
    )


def _rolling_reduce(values: np.ndarray, width: int, combine) -> np.ndarray:
    """Reduce each sliding window of ``width`` values, doubling the covered span at each step."""
    covered = 1
    while covered < width:
        step = min(covered, width - covered)
        values = combine(values[:-step], values[step:])
        covered = covered + step
    return values


def _combine_hashes(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    combined = left * GOLDEN_RATIO_64
    combined ^= combined >> 29
    combined += right
    combined *= GOLDEN_RATIO_64
    return combined


def _list_segments(batch: pa.RecordBatch, length: int, width: int) -> Sequence:
    """Group consecutive windows with the same anchor into segments.

    ``recurs`` is true if the anchor may occur more than once within the segment.
    """
    texts = RaggedArray.of_bytes(batch["data"])
    # Exclusive upper bound on each text's window starts. Later windows cross into the next text.
    start_limits = np.maximum(texts.offsets[1:] - length + 1, texts.offsets[:-1])
    is_boundary = np.zeros(len(texts.values) + 1, bool)
    is_boundary[texts.offsets] = is_boundary[start_limits] = True
    results = [
        (np.zeros(0, np.int64),) * 2 + (np.zeros(0, np.uint64), np.zeros(0, bool))
    ]
    for block_start in range(0, len(texts.values) - length + 1, _SCAN_BATCH_SIZE):
        block = texts.values[block_start : block_start + _SCAN_BATCH_SIZE + length - 1]
        hashes = _rolling_reduce(block.astype(np.uint64), width, _combine_hashes)
        anchors = _rolling_reduce(hashes, length - width + 1, np.minimum)
        is_start = (
            mark_run_starts(anchors)
            | is_boundary[block_start : block_start + len(anchors)]
        )
        starts = np.flatnonzero(is_start)
        # If a segment has two identical windows, some window after its first ends with the anchor.
        anchor_repeats = (hashes[length - width :] == anchors) & ~is_start
        sizes = np.diff(starts, append=len(is_start))
        recurs = np.logical_or.reduceat(anchor_repeats, starts)
        results.append((block_start + starts, sizes, mix64(anchors[starts]), recurs))
    starts, sizes, anchors, recurs = map(np.concatenate, zip(*results))
    row_indices = texts.owner_of(starts)
    is_valid = starts < start_limits[row_indices]
    row_indices = row_indices[is_valid]
    return (
        batch["doc_id"].take(row_indices),
        batch["piece"].take(row_indices),
        starts[is_valid] - texts.offsets[row_indices],
        sizes[is_valid],
        anchors[is_valid].view(np.int64),
        recurs[is_valid],
    )


def _extract_segments(
    batches: Iterator[pa.RecordBatch], length: int
) -> Iterator[Sequence]:
    """Yield segments and their bytes in size-limited batches.

    Overlapping segments can total more bytes than their source text, so even a single text's
    segments may be split across batches.
    """
    for batch in slice_batches(batches, "data"):
        texts = RaggedArray.of_bytes(batch["data"])
        segment_offsets = RaggedArray.of_lists(batch["segments"], "skip")
        segments = batch["segments"].flatten()
        row_indices = segment_offsets.owners
        sizes = segments.field("windows").to_numpy() + length - 1
        for batch_slice in starmap(slice, split_by_size(sizes)):
            rows = row_indices[batch_slice]
            offsets = segment_offsets.values[batch_slice]
            yield (
                segments.field("shard")[batch_slice],
                segments.field("split")[batch_slice],
                batch["doc_id"].take(rows),
                batch["variant"].take(rows),
                batch["start"].to_numpy()[rows] + offsets,
                texts.cut(
                    texts.offsets[rows] + offsets, sizes[batch_slice]
                ).to_binary(),
            )


def _deduplicate_shards(batch: pa.RecordBatch, length: int) -> Sequence:
    """Return duplicate spans (null ``data``) and spans to recheck across shards (with ``data``)."""
    batch = batch.sort_by([(name, "ascending") for name in (*_DOCUMENT_KEY, "start")])
    # Dictionary-encode the segments so that each distinct one enters the suffix array only once.
    encoded = batch["data"].dictionary_encode()
    segments = RaggedArray.of_bytes(encoded.dictionary)
    segment_ids = encoded.indices.to_numpy()
    window_counts = segments.sizes[segment_ids] - length + 1
    positions = concat_ranges(segments.offsets[segment_ids], window_counts)
    window_ranks = _rank_windows(segments, length)[positions]

    # Encode each window's corpus position: document rank in the high bits, byte offset in the low.
    doc_ranks = np.cumsum(
        mark_run_starts(batch["doc_id"].to_numpy())
        | mark_run_starts(batch["variant"].to_numpy())
    )
    corpus_positions = concat_ranges(
        (doc_ranks << 32) + batch["start"].to_numpy(), window_counts
    )
    is_duplicate = (
        corpus_positions > _min_by_group(corpus_positions, window_ranks)[window_ranks]
    )
    row_indices = np.repeat(np.arange(len(batch), dtype=np.int32), window_counts)
    first_occurrences = _min_by_group(
        np.flatnonzero(~is_duplicate), window_ranks[~is_duplicate]
    )
    unresolved = first_occurrences[
        batch["split"].to_numpy(zero_copy_only=False)[row_indices[first_occurrences]]
    ]

    def merge_windows(indices: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the first window index and the byte length of each run of adjacent windows."""
        run_starts = np.flatnonzero(
            mark_run_starts(indices - np.arange(len(indices)))
            | mark_run_starts(row_indices[indices])
        )
        return (
            indices[run_starts],
            np.diff(run_starts, append=len(indices)) + length - 1,
        )

    duplicate_spans = merge_windows(np.flatnonzero(is_duplicate))
    unresolved_spans = merge_windows(np.sort(unresolved))
    first_windows, sizes = map(np.concatenate, zip(duplicate_spans, unresolved_spans))
    starts = corpus_positions[first_windows] & 0xFFFFFFFF
    unresolved_data = segments.cut(
        positions[unresolved_spans[0]], unresolved_spans[1]
    ).to_binary()
    return (
        batch["doc_id"].take(row_indices[first_windows]),
        batch["variant"].take(row_indices[first_windows]),
        starts,
        starts + sizes,
        pa.concat_arrays(
            [pa.nulls(len(duplicate_spans[0]), unresolved_data.type), unresolved_data]
        ),
    )


def _rank_windows(segments: RaggedArray, length: int) -> np.ndarray:
    """Return the dense rank of each window, indexed by its start position."""
    data = np.concatenate([segments.values, np.zeros(length + 1, np.uint8)])
    is_window_start = np.zeros(len(data), bool)
    is_window_start[
        concat_ranges(segments.offsets[:-1], segments.sizes - length + 1)
    ] = True
    suffixes = sort_suffixes(data, is_window_start, length)
    ranks = np.zeros(len(data), np.intp)
    ranks[suffixes] = np.cumsum(compute_lcp_array(data, suffixes, length) < length) - 1
    return ranks


def _min_by_group(values: np.ndarray, group_ids: np.ndarray) -> np.ndarray:
    minimums = np.full(group_ids.max() + 1, values.max())
    np.minimum.at(minimums, group_ids, values)
    return minimums


def _merge_spans(
    texts: RaggedArray, spans: pa.ListArray, whole_characters: bool = False
) -> tuple[np.ndarray, np.ndarray]:
    """Merge each text's spans and return sorted start and end offsets into the flat byte buffer."""
    starts = RaggedArray.of_lists(spans, "start")
    ends = RaggedArray.of_lists(spans, "end")
    text_offsets = texts.offsets[starts.owners]
    starts = text_offsets + starts.values
    ends = text_offsets + ends.values
    if whole_characters:
        is_continuation = np.append(texts.values & 0xC0 == 0x80, False)
        is_continuation[texts.offsets] = False
        for _ in range(3):
            starts = starts - is_continuation[starts]
            ends = ends + is_continuation[ends]
    starts, ends = np.sort(starts), np.sort(ends)
    is_start = mark_run_starts(text_offsets)
    is_start[1:] |= starts[1:] > ends[:-1]
    return starts[is_start], ends[np.roll(is_start, -1)]


def _remove_spans(texts: RaggedArray, starts: np.ndarray, ends: np.ndarray) -> pa.Array:
    boundaries = np.column_stack([starts, ends]).ravel()
    run_lengths = np.diff(boundaries, prepend=0, append=len(texts.values))
    keep_mask = np.repeat(np.arange(len(run_lengths)) % 2 == 0, run_lengths)
    sizes = texts.sizes - texts.at(starts, ends - starts).sums()
    return RaggedArray(texts.values[keep_mask], sizes_to_offsets(sizes)).to_binary()

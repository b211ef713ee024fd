"""Pack token chunks into fixed-size sequences using bulk-synchronous best-fit bin packing.

A *gap* is the unused capacity at the end of a sequence. Each iteration places many chunks at once:

1. Compute a lower bound on the sequences that the pending chunks need beyond the existing gaps,
   and open that many.
2. Range-partition and sort chunks and gaps together by descending size.
3. Match chunks to gaps. A sequential scan would push each gap onto a stack and pop the tightest
   fit for each chunk. The stack depth is a prefix sum, so each partition can compute it from a
   carry-in value. Chunks competing for a gap have different ranks and therefore different depths,
   and each takes the gap at its own depth.
4. Shrink each gap by the chunks assigned to it. Unmatched chunks are retried in the next iteration.

Only counts by length are collected to the driver. Each iteration is materialized, so losing an
executor costs one iteration.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_repeat,
    array_sort,
    broadcast,
    coalesce,
    col,
    collect_list,
    concat,
    desc,
    explode,
    floor,
    greatest,
    isnotnull,
    lag,
    least,
    lit,
    monotonically_increasing_id,
    sha1,
    spark_partition_id,
    struct,
    when,
    xxhash64,
)

from fraudmart.llm.tasks import materialize_and_cleanup
from fraudmart.llm.tokens import MAX_SEQUENCE_LENGTH
from fraudmart.operators.frames import union_all

# Each row's change to the stack depth: gaps push, chunks pop. Gaps sort first on equal sizes.
_GAP, _PIECE = 1, -1


def pack_chunks(chunks: DataFrame, capacity: int = MAX_SEQUENCE_LENGTH) -> DataFrame:
    """Assign each row a ``sequence_id`` and ``offset``, contiguous from 0, based on its ``length``.

    Every row, including duplicates, is placed exactly once, and the result is independent of input
    partitioning. Other columns are carried through every iteration, so keep them narrow. Existing
    ``sequence_id`` and ``offset`` columns are overwritten. Raises ``ValueError`` if a length is
    null or not between 1 and ``capacity``.
    """
    spark, size = chunks.sparkSession, col("size")
    is_chunk = col("kind") == _PIECE
    is_assigned = isnotnull("sequence_id")
    state = materialize_and_cleanup(
        chunks.drop("sequence_id", "offset").select(
            lit(_PIECE).alias("kind"),
            col("length").cast("long").alias("size"),
            lit(None).cast("long").alias("sequence_id"),
            struct("*").alias("row"),
        )
    )
    placed_dfs, num_sequences = [state.limit(0)], 0
    while True:
        chunk_counts, gap_counts = _compute_size_histograms(state, capacity)
        if not chunk_counts.any():
            break
        shortest, longest = np.flatnonzero(chunk_counts)[[0, -1]].tolist()
        # Place chunks over half the capacity first, so smaller chunks can use the gaps they leave.
        min_size = capacity // 2 + 1 if 2 * longest > capacity else shortest
        chunk_counts[:min_size] = 0
        num_new = _min_sequences_needed(chunk_counts, gap_counts)
        new_gaps = spark.range(num_sequences, num_sequences + num_new).toDF(
            "sequence_id"
        )
        new_gaps = new_gaps.withColumns({"kind": lit(_GAP), "size": lit(capacity)})
        num_sequences += num_new

        # Replicate a gap once per longest chunk it can hold, capped at the average chunks per gap.
        chunks_per_gap = -(
            -int(chunk_counts.sum()) // (int(gap_counts[longest:].sum()) + num_new)
        )
        num_copies = greatest(lit(1), least(floor(size / longest), lit(chunks_per_gap)))
        candidates = state.filter(size >= min_size).unionByName(
            new_gaps, allowMissingColumns=True
        )
        exploded_size = explode(array_repeat(size, num_copies.cast("int")))
        matched = _match(candidates.withColumn("size", exploded_size))

        placed_dfs.append(matched.filter(is_chunk & is_assigned))
        unplaced = matched.filter(~is_assigned).unionByName(
            state.filter(is_chunk & (size < min_size))
        )
        remaining = F.max(when(~is_chunk, size)) - F.sum(
            when(is_chunk, size).otherwise(0)
        )
        updated_gaps = (
            matched.filter(is_assigned)
            .groupBy("sequence_id")
            .agg(remaining.alias("size"))
        )
        usable_gaps = updated_gaps.filter(size >= shortest).withColumn(
            "kind", lit(_GAP)
        )
        state = materialize_and_cleanup(
            unplaced.unionByName(usable_gaps, allowMissingColumns=True)
        )

    sequence_window = Window.partitionBy("sequence_id").orderBy(
        size.desc(), xxhash64("row")
    )
    end = F.sum(size).over(
        sequence_window.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    return union_all(placed_dfs).select(
        "row.*", "sequence_id", (end - size).alias("offset")
    )


def build_training_sequences(
    chunks: DataFrame, capacity: int = MAX_SEQUENCE_LENGTH
) -> DataFrame:
    """Pack the output of ``tokenize_and_chunk`` and return each sequence's ``ids`` and ``doc_ids``.

    Token ids are materialized once and shuffled only after the chunks have been placed.
    """
    chunks = materialize_and_cleanup(
        chunks.select("doc_id", "length", "ids", sha1("ids").alias("digest"))
    )
    ids_by_digest = chunks.select("digest", "ids").dropDuplicates(["digest"])
    placed = pack_chunks(chunks.drop("ids"), capacity).join(ids_by_digest, "digest")
    parts = array_sort(collect_list(struct("offset", "doc_id", "ids"))).alias("parts")
    ids = aggregate("parts.ids", lit(b""), lambda acc, part: concat(acc, part))
    sequences = placed.groupBy("sequence_id").agg(parts)
    return sequences.select(
        "sequence_id", ids.alias("ids"), col("parts.doc_id").alias("doc_ids")
    )


def _compute_size_histograms(
    state: DataFrame, capacity: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the counts of pending chunks and of gaps, indexed by size."""
    size = when(col("size").between(1, capacity), col("size")).otherwise(0)
    counts = {kind: np.zeros(capacity + 1, np.int64) for kind in (_PIECE, _GAP)}
    for kind, size, count in state.groupBy("kind", size).count().collect():
        counts[kind][size] = count
    if counts[_PIECE][0]:
        raise ValueError(
            f"{counts[_PIECE][0]} pieces have no length from 1 to {capacity}"
        )
    return counts[_PIECE], counts[_GAP]


def _min_sequences_needed(chunk_counts: np.ndarray, gap_counts: np.ndarray) -> int:
    """Return a lower bound on the number of new sequences needed.

    For every size, the chunks at least that long must fit both by total length and by count.
    """

    def reverse_cumsum(values: np.ndarray) -> np.ndarray:
        return np.cumsum(values[::-1])[::-1]

    capacity = len(chunk_counts) - 1
    sizes = np.flatnonzero(chunk_counts)
    excess_length = reverse_cumsum(
        (chunk_counts - gap_counts) * np.arange(capacity + 1)
    )[sizes]
    gaps_at_least = reverse_cumsum(gap_counts)
    excess_count = reverse_cumsum(chunk_counts)[sizes] - [
        gaps_at_least[size::size].sum() for size in sizes
    ]
    return int(
        max(
            0,
            -(-excess_length // capacity).min(),
            -(-excess_count // (capacity // sizes)).min(),
        )
    )


def _match(offers: DataFrame) -> DataFrame:
    """Return all input gaps and chunks, setting each matched chunk's ``sequence_id`` to its gap's."""
    sort_keys = [desc("size"), desc("kind"), xxhash64("sequence_id", "row")]
    ranked = materialize_and_cleanup(
        offers.repartitionByRange(*sort_keys)
        .sortWithinPartitions(*sort_keys)
        .withColumns(
            {"part": spark_partition_id(), "rank": monotonically_increasing_id()}
        )
    )
    # Ranks are consecutive within a run. There are at most two runs per size, plus one per partition.
    run_keys = ["part", "size", "kind"]
    runs = ranked.groupBy(*run_keys).agg(
        F.min("rank").alias("first"), F.sum("kind").alias("rise")
    )
    runs = runs.toArrow().sort_by("first")
    depth_deltas = runs["rise"].to_numpy()
    carries = runs.append_column(
        "carry", pa.array(np.cumsum(depth_deltas) - depth_deltas)
    )
    with_carry = ranked.join(
        broadcast(offers.sparkSession.createDataFrame(carries)), run_keys
    )

    # Gaps and chunks alternate at each depth, so a window partition has at most two rows per size.
    kind = col("kind")
    is_chunk = col("kind") == _PIECE
    depth = col("carry") + kind * (col("rank") - col("first")) - is_chunk.cast("int")
    prev_sequence_id = lag("sequence_id").over(
        Window.partitionBy(depth).orderBy("rank")
    )
    sequence_id = coalesce("sequence_id", prev_sequence_id).alias("sequence_id")
    return materialize_and_cleanup(
        with_carry.select("kind", "size", sequence_id, "row")
    )

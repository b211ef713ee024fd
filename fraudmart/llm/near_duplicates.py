"""Cluster near-duplicates using sketches, LSH banding, exact verification and connected components.

Each document is hashed into one *bucket* per band of its sketch. Documents in the same bucket are
linked only after their full shingle sets are compared. Candidate pairs are never materialized:

1. Documents with identical shingle sets are reduced to one representative.
2. Each bucket's members are compared with its lowest-ID member, which connects most of any large
   cluster.
3. Buckets that still span multiple components are compared exhaustively, skipping pairs within
   their largest component. No edge that could change a component is lost.

Comparisons run in *tiles* of bounded size, each of which returns only a spanning forest.

Text is ASCII-lowercased and split on ASCII whitespace, and shingles are stored as 64-bit hashes.
Rows with a null ``doc_id``, null text or no words are never linked and are always kept. Rows that
share an ID count as one document: any of their texts can link it, and they are kept or dropped
together.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from functools import partial
from hashlib import sha1
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    count,
    count_if,
    explode,
    greatest,
    least,
    lit,
    pmod,
    sequence,
    struct,
    when,
    xxhash64,
)

from fraudmart.llm.arrays import (
    RaggedArray,
    mark_run_starts,
    build_shingle_sets,
    hash_words,
)
from fraudmart.llm.sketches import (
    compute_band_keys,
    choose_rows_per_band,
    compute_similarity_sketches,
)
from fraudmart.llm.tasks import map_groups, map_slices, materialize_and_cleanup
from fraudmart.operators.graph import connected_components
from fraudmart.operators.skew import prepare_for_skew_join

# Fixed weight added to each document's shingle count, so that documents per tile are bounded too.
_DOCUMENT_WEIGHT = 1000
_COLUMN_BATCH_SIZE = 1 << 13


@dataclass(frozen=True)
class NearDeduplicator:
    """Find and remove near-duplicate documents by the Jaccard similarity of their shingles.

    Attributes:
        shingle_words: words per shingle; a shorter text becomes a single shingle.
        percent: minimum Jaccard similarity for linking two documents, as a percentage.
        sketch_size: number of values per sketch.
        miss_chance: probability that a pair exactly at the threshold shares no band (the false
            negative rate). It drops quickly for more similar pairs.
        block_weight: shingles per block (half a tile). It bounds memory usage and never affects
            whether a pair is linked.
    """

    shingle_words: int = 5
    percent: int = 80
    sketch_size: int = 256
    miss_chance: float = 1e-5
    block_weight: int = 1 << 18

    def components(self, documents: DataFrame) -> DataFrame:
        """Return each row's ``doc_id``, ``n_shingles``, ``component_id`` (lowest ID) and ``kept``."""
        sketches = self._sketches(documents)
        clustered = _with_component(sketches, self._roots(documents, sketches))
        is_kept = col("component").eqNullSafe(col("doc_id")).alias("kept")
        return clustered.select(
            "doc_id", "n_shingles", col("component").alias("component_id"), is_kept
        )

    def deduplicate(self, documents: DataFrame) -> DataFrame:
        """Return the rows of ``documents`` that have the lowest ID in their component."""
        roots = self._roots(documents, self._sketches(documents))
        duplicate_ids = roots.select("node").hint("shuffle_hash")
        return documents.join(
            duplicate_ids, documents["doc_id"] == duplicate_ids["node"], "left_anti"
        )

    def _sketches(self, documents: DataFrame) -> DataFrame:
        rows_per_band = choose_rows_per_band(
            self.sketch_size, self.percent / 100, self.miss_chance
        )
        sketch_fn = partial(
            _sketch_batch,
            width=self.shingle_words,
            size=self.sketch_size,
            rows=rows_per_band,
        )
        schema = "doc_id long, n_shingles long, digest binary, buckets array<long>"
        return materialize_and_cleanup(
            map_slices(documents.select("doc_id", "text"), "text", sketch_fn, schema)
        )

    def _roots(self, documents: DataFrame, sketches: DataFrame) -> DataFrame:
        """Return ``node`` and ``root`` for every document except the lowest ID in each component."""
        doc_id = col("doc_id")
        valid_sketches = sketches.filter(doc_id.isNotNull() & (col("n_shingles") > 0))
        exact_duplicates = materialize_and_cleanup(
            _with_min_doc_id(valid_sketches.select("doc_id", "digest"), "digest")
            .filter(doc_id != col("least"))
            .select("doc_id", "digest", "least")
        )
        unique_sketches = valid_sketches.join(
            exact_duplicates.hint("shuffle_hash"), ["doc_id", "digest"], "left_anti"
        )
        bucket_entries = unique_sketches.select(
            "doc_id", "n_shingles", explode("buckets").alias("bucket")
        )
        bucket_members = materialize_and_cleanup(
            _with_min_doc_id(bucket_entries, "bucket")
        )
        candidate_ids = bucket_members.select("doc_id").distinct().hint("shuffle_hash")
        texts = documents.select("doc_id", "text").join(
            candidate_ids, "doc_id", "left_semi"
        )
        texts = materialize_and_cleanup(texts.distinct())

        star_groups = bucket_members.select(
            col("least").alias("group"),
            "doc_id",
            "n_shingles",
            doc_id.alias("component"),
            (doc_id != col("least")).alias("core"),
        )
        exact_edges = exact_duplicates.select(
            doc_id.alias("node"), col("least").alias("other")
        )
        roots = connected_components(
            self._links(star_groups, texts).unionByName(exact_edges)
        )

        remaining_members = _with_component(
            bucket_members.filter(doc_id != col("least")), roots
        )
        cross_component_edges = self._links(
            _find_unresolved_buckets(remaining_members), texts
        )
        if cross_component_edges.isEmpty():
            return roots
        return connected_components(
            cross_component_edges.unionByName(roots.withColumnRenamed("root", "other"))
        )

    def _links(self, groups: DataFrame, texts: DataFrame) -> DataFrame:
        """Return enough edges between components to connect all similar pairs in each ``group``.

        Pairs of two ``core`` members may be skipped. To cover the rest, each group is split into
        blocks, and every pair of blocks with at least one non-core block forms a tile.
        """
        groups = materialize_and_cleanup(groups.distinct())
        is_core = col("core")

        def count_blocks(condition: Column) -> Column:
            weight = F.sum(when(condition, col("n_shingles") + _DOCUMENT_WEIGHT))
            return least(ceil(weight / self.block_weight), count_if(condition))

        # Core blocks are numbered after the non-core blocks.
        block_counts = groups.groupBy("group").agg(
            count_blocks(~is_core).alias("outer"), count_blocks(is_core).alias("inner")
        )
        n_non_core = col("outer")
        n_core = col("inner")
        doc_hash = xxhash64("doc_id")
        block_id = when(is_core, n_non_core + pmod(doc_hash, n_core)).otherwise(
            pmod(doc_hash, n_non_core)
        )
        paired_block_ids = sequence(
            lit(0), when(is_core, n_non_core).otherwise(n_non_core + n_core) - 1
        )
        tile_id = xxhash64(
            "group", least("block", "partner"), greatest("block", "partner")
        )
        tile_assignments = (
            groups.join(prepare_for_skew_join(block_counts, "group"), "group")
            .select(
                "*", block_id.alias("block"), explode(paired_block_ids).alias("partner")
            )
            .filter(col("block") != col("partner"))
            .select(tile_id.alias("tile"), "doc_id", "component")
        )
        tiled_texts = texts.join(tile_assignments.hint("shuffle_hash"), "doc_id").drop(
            "doc_id"
        )
        find_edges = partial(
            _find_tile_edges, width=self.shingle_words, percent=self.percent
        )
        return materialize_and_cleanup(
            map_groups(tiled_texts, "tile", "text", find_edges, "node long, other long")
        )


def _with_min_doc_id(rows: DataFrame, key: str) -> DataFrame:
    """Keep rows whose ``key`` is shared by multiple documents, adding their lowest ID as ``least``."""
    id_ranges = rows.groupBy(key).agg(
        F.min("doc_id").alias("least"), F.max("doc_id").alias("last")
    )
    shared_keys = id_ranges.filter(col("least") < col("last")).drop("last")
    return rows.join(prepare_for_skew_join(shared_keys, key).hint("shuffle_hash"), key)


def _with_component(rows: DataFrame, roots: DataFrame) -> DataFrame:
    joined = rows.join(roots.withColumnRenamed("node", "doc_id"), "doc_id", "left")
    return joined.withColumn("component", coalesce("root", "doc_id"))


def _find_unresolved_buckets(bucket_members: DataFrame) -> DataFrame:
    """Return buckets that span multiple components as groups, marking the largest one as ``core``.

    The group ID is a hash of the members, so identical buckets from different bands are compared
    only once.
    """
    component_stats = bucket_members.groupBy("bucket", "component").agg(
        count("*").alias("size"),
        F.sum(xxhash64("doc_id").cast("decimal(20)")).alias("group"),
    )
    unresolved = (
        component_stats.groupBy("bucket")
        .agg(
            count("*").alias("parts"),
            F.max(struct("size", "component"))["component"].alias("largest"),
            F.sum("group").alias("group"),
        )
        .filter(col("parts") > 1)
    )
    is_core = (col("component") == col("largest")).alias("core")
    joined = bucket_members.join(prepare_for_skew_join(unresolved, "bucket"), "bucket")
    return joined.select("group", "doc_id", "n_shingles", "component", is_core)


def _shingle_texts(texts: pa.Array, width: int) -> RaggedArray:
    return build_shingle_sets(
        hash_words(RaggedArray.of_bytes(pc.ascii_lower(texts))), width
    )


def _sketch_batch(batch: pa.RecordBatch, width: int, size: int, rows: int) -> Sequence:
    shingle_sets = _shingle_texts(batch["text"], width)
    band_keys = compute_band_keys(compute_similarity_sketches(shingle_sets, size), rows)
    buckets = pa.FixedSizeListArray.from_arrays(band_keys.ravel(), band_keys.shape[1])
    digests = [sha1(shingle_sets[i]).digest() for i in range(len(shingle_sets))]
    return batch["doc_id"], shingle_sets.sizes, digests, buckets


def _find_tile_edges(batch: pa.RecordBatch, width: int, percent: int) -> Sequence:
    shingle_sets = _shingle_texts(batch["text"], width)
    components = batch["component"].to_numpy()
    tile_starts = np.flatnonzero(mark_run_starts(batch["tile"].to_numpy()))
    edges = set()
    for start, end in pairwise([*tile_starts, len(batch)]):
        tile = shingle_sets.take(np.arange(start, end))
        intersection_sizes = _count_intersections(tile)
        union_sizes = tile.sizes[:, None] + tile.sizes - intersection_sizes
        edges.update(
            _find_spanning_edges(
                100 * intersection_sizes >= percent * union_sizes, components[start:end]
            )
        )
    return [src for src, _ in edges], [dst for _, dst in edges]


def _count_intersections(sets: RaggedArray) -> np.ndarray:
    """Return pairwise intersection sizes via incidence matrix products (off-diagonal only)."""
    order = np.argsort(sets.values)
    is_run_start = mark_run_starts(sets.values[order])
    is_shared = ~(is_run_start & np.roll(is_run_start, -1))
    set_indices = sets.owners[order[is_shared]]
    columns = np.cumsum(is_run_start[is_shared]) - 1
    intersection_sizes = np.zeros((len(sets), len(sets)), np.int64)
    batch_starts = np.flatnonzero(mark_run_starts(columns // _COLUMN_BATCH_SIZE))
    for start, end in pairwise([*batch_starts, len(columns)]):
        batch_columns = columns[start:end] - columns[start]
        incidence = np.zeros((len(sets), batch_columns[-1] + 1), np.float32)
        incidence[set_indices[start:end], batch_columns] = 1
        intersection_sizes += (incidence @ incidence.T).astype(np.int64)
    return intersection_sizes


def _find_spanning_edges(
    adjacency: np.ndarray, components: np.ndarray
) -> list[tuple[int, int]]:
    """Link each component to the lowest one reachable in ``adjacency``, using label propagation."""
    labels = components
    while True:
        new_labels = np.minimum(
            labels, np.where(adjacency, labels, labels.max()).min(axis=1)
        )
        if (new_labels == labels).all():
            changed = labels != components
            return list(zip(components[changed].tolist(), labels[changed].tolist()))
        labels = new_labels

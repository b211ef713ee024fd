"""Tests for similarity sketches and near-duplicate clustering against an all-pairs reference."""

from random import Random

import numpy as np
import pytest

from fraudmart.llm import near_duplicates
from fraudmart.llm.arrays import RaggedArray, mix64, sizes_to_offsets
from fraudmart.llm.near_duplicates import NearDeduplicator
from fraudmart.llm.sketches import (
    EMPTY_BIN,
    choose_rows_per_band,
    compute_similarity_sketches,
)
from tests.llm import plain
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    make_documents,
    generate_prose,
    perturb_text,
)
from tests.support.compare import collect_multiset, collect_rows


def make_ragged_sets(*spans: range) -> RaggedArray:
    values = np.concatenate([np.array(span, np.uint64) for span in spans])
    return RaggedArray(
        mix64(values), sizes_to_offsets(np.array([len(span) for span in spans]))
    )


def test_sketches_fill_every_bin_and_are_independent_of_batch():
    spans = [
        range(start, start + size) for start in range(20) for size in (1, 2, 40, 3000)
    ]
    batch_sketches = compute_similarity_sketches(
        make_ragged_sets(*spans, range(0)), 128
    )
    assert (batch_sketches[:-1] != EMPTY_BIN).all() and (
        batch_sketches[-1] == EMPTY_BIN
    ).all()
    for span, sketch in zip(spans[:8], batch_sketches):
        assert (
            compute_similarity_sketches(make_ragged_sets(span), 128)[0] == sketch
        ).all()


@pytest.mark.parametrize("size", [9, 90, 900])
def test_jaccard_estimate_is_unbiased_and_within_minhash_variance(size):
    starts = [1000 * pair + shift for pair in range(400) for shift in (0, size // 9)]
    sketches = compute_similarity_sketches(
        make_ragged_sets(*(range(start, start + size) for start in starts)), 256
    )
    estimates = (sketches[::2] == sketches[1::2]).mean(axis=1)
    assert estimates.mean() == pytest.approx(0.8, abs=0.005)
    assert estimates.std() <= 1.05 * (0.8 * 0.2 / 256) ** 0.5


def test_maximizes_rows_per_band_within_false_negative_rate():
    assert [
        choose_rows_per_band(256, similarity, 1e-5) for similarity in (0.8, 0.85, 1)
    ] == [6, 7, 256]


def assert_matches_reference(spark, texts, deduplicator):
    shingle_size = deduplicator.shingle_words
    roots = plain.components(texts, shingle_size, deduplicator.percent)
    assert sorted(
        collect_rows(deduplicator.components(make_documents(spark, texts)))
    ) == [
        (
            doc_id,
            len(plain.shingles(text, shingle_size)),
            roots[doc_id],
            roots[doc_id] == doc_id,
        )
        for doc_id, text in sorted(texts.items())
    ]
    return roots


def test_handles_threshold_boundary_transitive_matches_and_edge_case_texts(spark):
    rng = Random(1)
    words = [f"w{i}" for i in range(400)]
    long_text = generate_prose(rng, 50_000)
    texts = [
        " ".join(words[:22]),
        " ".join(words[:19]),
        " ".join(words[30:53]),
        " ".join(words[30:49]),
        *(" ".join(words[start : start + 100]) for start in range(100, 300, 5)),
        *(
            "Two words",
            "two\tWORDS ",
            "É",
            long_text,
            perturb_text(rng, long_text, 100),
            *EDGE_CASE_TEXTS * 2,
        ),
    ]
    roots = assert_matches_reference(
        spark, dict(enumerate(texts)), NearDeduplicator(3, 85)
    )
    assert [roots[doc_id] for doc_id in (1, 3, 43)] == [0, 3, 4]


def test_splits_skewed_buckets_near_threshold_into_small_tiles(spark, monkeypatch):
    rng = Random(2)
    max_tile_sizes = []
    original_map_groups = near_duplicates.map_groups
    base_text = generate_prose(rng, 200)
    variants = [perturb_text(rng, base_text, rng.randint(1, 6)) for _ in range(120)]
    texts = [
        *variants,
        *(perturb_text(rng, text, 4) for text in variants[:60]),
        *variants[:1] * 50,
    ]
    rng.shuffle(texts)

    def map_groups_spy(tiled_df, *args):
        max_tile_sizes.append(max(collect_multiset(tiled_df, "tile").values()))
        return original_map_groups(tiled_df, *args)

    monkeypatch.setattr(near_duplicates, "map_groups", map_groups_spy)
    roots = assert_matches_reference(
        spark, dict(enumerate(texts)), NearDeduplicator(block_weight=10_000)
    )
    assert (
        5 < len(set(roots.values())) < 120
        and len(max_tile_sizes) == 2
        and max(max_tile_sizes) < 40
    )


def test_deduplicate_preserves_columns_repeated_rows_and_null_ids(spark):
    text = generate_prose(Random(3), 50)
    documents_df = make_documents(
        spark, [(1, text), (1, text), (2, text), (2, "own"), (None, text), (3, None)]
    )
    deduplicated_df = NearDeduplicator().deduplicate(documents_df)
    assert deduplicated_df.columns == documents_df.columns
    assert collect_multiset(deduplicated_df, "doc_id") == {(1,): 2, (None,): 1, (3,): 1}

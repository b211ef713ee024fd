"""Tests for suffix sorting and duplicate span removal against brute-force references."""

from os.path import commonprefix
from random import Random

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from fraudmart.llm import repeats
from fraudmart.llm.repeats import find_duplicate_spans, remove_duplicate_spans
from fraudmart.llm.suffix_sort import compute_lcp_array, sort_suffixes
from tests.llm import plain
from tests.llm.corpus import (
    CONFLICTING_COLUMNS,
    EDGE_CASE_TEXTS,
    make_documents,
    generate_prose,
)
from tests.support.compare import collect_multiset, collect_rows


@settings(deadline=None, database=None, max_examples=300)
@given(
    st.lists(st.tuples(st.sampled_from([0, 1, 2, 255]), st.booleans())),
    st.integers(1, 9),
)
def test_suffix_and_lcp_arrays_match_brute_force(flagged_bytes, depth):
    text = bytes(value for value, _ in flagged_bytes) + bytes(depth + 1)
    mask = np.array(
        [is_selected for _, is_selected in flagged_bytes] + [False] * (depth + 1)
    )
    data = np.frombuffer(text, np.uint8)
    suffix_array = sort_suffixes(data, mask, depth)
    prefixes = [text[start : start + depth] for start in suffix_array]
    assert sorted(suffix_array) == list(np.flatnonzero(mask)) and prefixes == sorted(
        prefixes
    )
    expected_lcp = [len(commonprefix(pair)) for pair in zip([b"", *prefixes], prefixes)]
    assert list(compute_lcp_array(data, suffix_array, depth)) == expected_lcp


@settings(deadline=None, database=None, max_examples=200)
@given(
    st.lists(st.text("ab", min_size=4, max_size=9), min_size=1, max_size=5),
    st.randoms(),
)
def test_split_shard_forwards_only_first_occurrence_of_each_window(base_texts, rng):
    texts = rng.choices(base_texts, k=12)
    rows = [
        {
            "doc_id": doc_id,
            "variant": 0,
            "start": 0,
            "split": True,
            "data": text.encode(),
        }
        for doc_id, text in enumerate(texts)
    ]
    rng.shuffle(rows)
    windows = {
        (doc_id, start): text[start : start + 4].encode()
        for doc_id, text in enumerate(texts)
        for start in range(len(text) - 3)
    }
    first_occurrences = {
        window: position for position, window in reversed(windows.items())
    }

    removed, forwarded = [], []
    result_columns = repeats._deduplicate_shards(pa.RecordBatch.from_pylist(rows), 4)
    for doc_id, _, start, end, data in zip(
        *(column.tolist() for column in result_columns)
    ):
        for offset in range(end - start - 3):
            if data is None:
                removed.append((doc_id, start + offset))
            else:
                forwarded.append((data[offset : offset + 4], (doc_id, start + offset)))
    assert sorted(forwarded) == sorted(first_occurrences.items())
    assert sorted(removed) == sorted(windows.keys() - first_occurrences.values())


def assert_matches_reference(spark, texts, length, **options):
    expected_spans = plain.find_repeated_spans(texts, length)
    actual = collect_rows(
        find_duplicate_spans(make_documents(spark, texts), length, **options)
    )
    assert len(actual) == len(texts) and any(expected_spans.values())
    for doc_id, n_bytes, removed_spans, remaining in actual:
        assert [
            (span["start"], span["end"]) for span in removed_spans
        ] == expected_spans[doc_id]
        assert remaining == plain.remove_spans(texts[doc_id], expected_spans[doc_id])
        assert n_bytes == len((texts[doc_id] or "").encode())


def test_handles_minimum_length_spans_overlaps_and_edge_case_texts(spark):
    rng = Random(1)
    passage = generate_prose(rng, 60)
    long_text = generate_prose(rng, 40_000, "de")
    texts = [
        *EDGE_CASE_TEXTS,
        passage,
        f"#{passage[:99]}#",
        f"${passage[:100]}$",
        passage[:60],
        passage[60:120],
        passage[200:300] + passage[:100],
        "abc" * 400,
        long_text + passage + long_text[5000:70_000],
        passage,
    ]
    assert_matches_reference(
        spark, {7 * i - 40: text for i, text in enumerate(texts)}, 100
    )


@pytest.mark.parametrize("length", [1, 7, 12])
def test_matches_reference_on_highly_repetitive_random_texts(spark, length):
    rng = Random(length)
    texts = {
        doc_id: "".join(rng.choices("ab", k=rng.randrange(90))) for doc_id in range(60)
    }
    assert_matches_reference(spark, texts, length)


def test_splits_hot_passage_across_bounded_shards(spark, monkeypatch):
    rng = Random(2)
    max_shard_sizes = []
    original_map_groups = repeats.map_groups
    passage = generate_prose(rng, 30)
    line = generate_prose(rng, 20)[:80]
    texts = {
        n: generate_prose(rng, 15)
        + (passage if n % 3 else line)
        + generate_prose(rng, 15)
        for n in range(300)
    }

    def map_groups_spy(segments_df, *args):
        window_count = F.sum(F.length("data") - 99).alias("windows")
        max_shard_sizes.append(
            segments_df.groupBy("shard")
            .agg(window_count)
            .agg(F.max("windows"))
            .first()[0]
            or 0
        )
        return original_map_groups(segments_df, *args)

    monkeypatch.setattr(repeats, "map_groups", map_groups_spy)
    assert_matches_reference(spark, texts, 100, shard_windows=500)
    assert len(max_shard_sizes) >= 3 and max(max_shard_sizes) < 1500


def test_handles_duplicate_rows_and_null_ids(spark):
    text = generate_prose(Random(3), 40)
    other_text = generate_prose(Random(4), 40)
    rows = [
        (None, text),
        (1, text),
        (1, text),
        (1, other_text),
        (2, text),
        (2, text),
        (None, other_text),
    ]
    remaining_lengths = collect_multiset(
        find_duplicate_spans(make_documents(spark, rows)), "doc_id", F.length("kept")
    )
    sizes = len(text), len(other_text)
    assert remaining_lengths == {(1, sizes[0]): 2, (1, sizes[1]): 1, (2, 0): 2} | {
        (None, n): 1 for n in sizes
    }


def test_span_removal_respects_utf8_boundaries_and_preserves_columns(spark):
    # The two accented characters share their first UTF-8 byte.
    documents_df = make_documents(spark, {1: "<abcdé>", 2: "[abcdè]", 3: None})
    deduplicated_df = remove_duplicate_spans(documents_df, length=4)
    assert deduplicated_df.columns == documents_df.columns
    expected = [(1, "<abcdé>"), (2, "[]"), (3, None)]
    assert sorted(collect_rows(deduplicated_df)) == [
        (*row, *CONFLICTING_COLUMNS) for row in expected
    ]

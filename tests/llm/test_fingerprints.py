"""Tests for locally consistent parsing and fingerprint-based document similarity."""

from collections import Counter
from random import Random

import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import lit, substring

from fraudmart.llm.arrays import RaggedArray
from fraudmart.llm.fingerprints import (
    fingerprint,
    fingerprint_columns,
    fingerprints_of,
    fingerprint_similarity,
    parse_levels,
)
from tests.llm.corpus import EDGE_CASE_TEXTS, make_documents, generate_prose
from tests.support.compare import collect_multiset, collect_rows


def extract_phrases(text: str, origin: int) -> list[set[tuple[int, int, int]]]:
    """Return each level's phrases as (start, end, ID), with offsets relative to ``origin``."""
    levels = []
    for phrase_ids, lengths in parse_levels(RaggedArray.of_bytes(pa.array([text]))):
        ends = np.cumsum(lengths) - origin
        levels.append(set(zip(ends - lengths, ends, phrase_ids.values)))
    return levels


def test_substring_interior_parses_identically_at_any_offset():
    rng = Random(1)
    passage = generate_prose(rng, 600) + "z" * 50 + "ab" * 40 + generate_prose(rng, 600)
    standalone = extract_phrases(passage, 0)
    for offset in (1, 2, 3, 17, 1000):
        prefix = generate_prose(rng, 400)[:offset]
        embedded = extract_phrases(prefix + passage + generate_prose(rng, 50), offset)
        for level in range(4):
            margin = 30 * 3**level
            interior = {
                phrase
                for phrase in standalone[level]
                if margin < phrase[0] < phrase[1] < 9000 - margin
            }
            assert interior and interior <= embedded[level]


def test_phrase_count_at_least_halves_per_level_and_first_level_phrases_are_short():
    text = "".join(Random(2).choice(pair) for pair in ["ab", "cd"] * 3000)
    levels = extract_phrases(text, 0)
    assert all(2 * len(upper) <= len(lower) for lower, upper in zip(levels, levels[1:]))
    assert (
        len(levels[-1]) == 1 and max(end - start for start, end, _ in levels[0]) <= 12
    )


@settings(deadline=None, database=None)
@given(st.lists(st.text("ab\x00é", max_size=60), min_size=1, max_size=6))
def test_fingerprints_are_unique_per_text_and_independent_of_batch(texts):
    batch_fingerprints = fingerprints_of(pa.array(texts))
    assert batch_fingerprints == [
        fingerprints_of(pa.array([text]))[0] for text in texts
    ]
    assert len(set(batch_fingerprints)) == len(set(texts))


def test_similarity_reflects_shared_text_regardless_of_position(spark):
    rng = Random(3)
    head, tail, other = (generate_prose(rng, 20_000) for _ in range(3))
    texts = [head + tail, "x" + tail + head, head + other, other + tail, other, None]
    reference = fingerprint(lit(texts[0]))
    scores_df = make_documents(spark, enumerate(texts)).select(
        "doc_id", fingerprint_similarity(reference, fingerprint("text"))
    )
    identical, reordered, *half_overlaps, unrelated, empty = [
        score for _, score in sorted(collect_rows(scores_df))
    ]
    assert identical == 1 and reordered > 0.9 and unrelated < 0.15 and empty == 0
    assert all(0.18 < score < 0.55 for score in half_overlaps)


def test_fingerprint_columns_replaces_text_in_place_with_duplicate_values(spark):
    rng = Random(4)
    texts = [
        *EDGE_CASE_TEXTS,
        generate_prose(rng, 30_000),
        *(generate_prose(rng, size, "es") for size in range(40)),
    ]
    rows = [(None, texts[-1]), *enumerate(texts)] * 2
    revisions_df = make_documents(spark, rows).withColumn(
        "draft", substring("text", 1, 100)
    )
    result_df = fingerprint_columns(revisions_df, "text", "draft")
    assert result_df.dtypes == revisions_df.dtypes
    assert collect_multiset(result_df, "doc_id", "key", "text", "draft") == Counter(
        (doc_id, "key", *fingerprints_of(pa.array([text or "", (text or "")[:100]])))
        for doc_id, text in rows
    )

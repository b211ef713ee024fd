"""Tests that chunks match the tokenizer's output and packing is lossless, valid and efficient."""

import os
from collections import Counter, defaultdict
from itertools import accumulate
from pathlib import Path
from random import Random

import numpy as np
import pytest
from tokenizers import Tokenizer

from fraudmart.llm import packing
from fraudmart.llm.packing import pack_chunks, build_training_sequences
from fraudmart.llm.tokens import tokenize_and_chunk
from tests.llm import plain
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    make_documents,
    make_df,
    generate_prose,
    with_conflicting_columns,
)
from tests.support.compare import collect_multiset, collect_rows


def tokenizer_path(name: str) -> str:
    return str(Path(os.environ["TOKENIZER_DIR"], name))


@pytest.mark.parametrize(
    "name, by_word", [("word_bpe_49k.json", True), ("byte_bpe_50k.json", False)]
)
def test_chunks_match_token_ids_of_full_text(spark, name, by_word):
    unicode_text = (
        "It's ΟΔΟΣ İ e\u0301 \u0301x\xa0y\x1cz\x0bw<|endoftext|>12 'll\u2003! é.,x!'s."
    )
    texts = [
        *EDGE_CASE_TEXTS,
        unicode_text,
        "a " * 63,
        "a " * 64,
        generate_prose(Random(1), 50_000, "fr"),
    ]
    rows = [*enumerate(texts), (None, "no id"), (3, "x")]
    tokenizer_file = tokenizer_path(name)
    expected = Counter()
    tokenizer = Tokenizer.from_file(tokenizer_file)
    for doc_id, text in rows:
        ids = np.array(
            [*tokenizer.encode(text or "", add_special_tokens=False).ids, 0], "<u4"
        )
        for chunk_index, start in enumerate(range(0, len(ids), 64)):
            chunk = ids[start : start + 64]
            expected[doc_id, chunk_index, start, len(chunk), chunk.tobytes()] += 1
    assert (
        collect_multiset(
            tokenize_and_chunk(
                make_documents(spark, rows), tokenizer_file, 64, by_word=by_word
            )
        )
        == expected
    )


def run_packing(spark, lengths, capacity, partitions=3) -> dict[int, list[int]]:
    chunks_df = with_conflicting_columns(
        make_df(spark, zip(lengths), "length long").repartition(partitions)
    )
    packed_df = pack_chunks(chunks_df, capacity)
    sequences = defaultdict(dict)
    assert packed_df.columns == [*chunks_df.columns, "sequence_id", "offset"]
    for sequence_id, offset, length in sorted(
        collect_rows(packed_df, "sequence_id", "offset", "length")
    ):
        sequences[sequence_id][offset] = length
    for length_by_offset in sequences.values():
        *starts, end = accumulate(length_by_offset.values(), initial=0)
        assert starts == list(length_by_offset) and end <= capacity
    packed_lengths = [
        length
        for length_by_offset in sequences.values()
        for length in length_by_offset.values()
    ]
    assert sorted(packed_lengths) == sorted(lengths)
    return {
        sequence_id: list(length_by_offset.values())
        for sequence_id, length_by_offset in sequences.items()
    }


def test_uses_best_fit_regardless_of_partitioning(spark):
    lengths = [70, 70, 60, 55, 44, 38, 30, 29]
    sequences = run_packing(spark, lengths, 100)
    assert sorted(sequences.values()) == [[55, 44], [60, 38], [70, 29], [70, 30]]
    assert run_packing(spark, lengths[::-1], 100, partitions=1) == sequences


@pytest.mark.parametrize("shape", ["documents", "thirds", "tiny"])
def test_approximates_sequential_best_fit_decreasing_in_few_iterations(
    spark, monkeypatch, shape
):
    rng = Random(2)
    match_calls = []
    original_match = packing._match
    lengths = {
        "documents": [
            int(rng.lognormvariate(6.4, 1.1)) % 2048 + 1 for _ in range(5000)
        ],
        "thirds": [700] * 999,
        "tiny": [2048, 1500, *[1] * 9000],
    }[shape]
    monkeypatch.setattr(
        packing,
        "_match",
        lambda candidates: match_calls.append(1) or original_match(candidates),
    )
    assert len(run_packing(spark, lengths, 2048)) <= 1.005 * plain.best_fit_decreasing(
        lengths, 2048
    )
    assert len(match_calls) <= 12


@pytest.mark.parametrize("length", [None, 0, 101])
def test_rejects_invalid_chunk_length(spark, length):
    with pytest.raises(ValueError, match="1 pieces"):
        pack_chunks(make_df(spark, [(5,), (length,)], "length long"), 100)


def test_sequences_concatenate_chunks_in_order(spark):
    rows = [
        (1, 3, b"aaaa" * 3),
        (2, 1, b"bbbb"),
        (3, 2, b"cccc" * 2),
        (3, 2, b"cccc" * 2),
    ]
    sequences_df = build_training_sequences(
        make_df(spark, rows, "doc_id long, length long, ids binary"), 4
    )
    assert sorted(collect_rows(sequences_df, "doc_ids", "ids")) == [
        ([1, 2], b"aaaa" * 3 + b"bbbb"),
        ([3, 3], b"cccc" * 4),
    ]

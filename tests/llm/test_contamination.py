"""Tests for SimHash, the Hamming index and benchmark contamination detection."""

from collections import Counter
from math import log1p
from random import Random

import numpy as np
import pytest

from fraudmart.llm.contamination import (
    ContaminationConfig,
    decontaminate,
    find_contamination,
)
from fraudmart.llm.simhash import HammingIndex, compute_window_simhashes
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    make_documents,
    make_df,
    generate_prose,
    perturb_text,
)
from tests.support.compare import collect_multiset, collect_rows


@pytest.mark.parametrize(
    ("count", "longest"), [(0, 401), (400, 401), (4096, 401), (5000, 2100)]
)
def test_window_simhashes_match_bitwise_majority(count, longest):
    word_hashes = np.random.default_rng(1).integers(0, 1 << 64, count, np.uint64)
    word_hashes[50:350] = np.iinfo(np.uint64).max
    bit_positions = np.arange(64, dtype=np.uint64)
    sizes = [1, 6, 255, 256, 400, longest]
    for size, actual in zip(sizes, compute_window_simhashes(word_hashes, sizes)):
        windows = (
            word_hashes[start : start + size, None]
            for start in range(len(word_hashes) - size + 1)
        )
        bit_counts = ((window >> bit_positions & 1).sum(axis=0) for window in windows)
        assert actual.tolist() == [
            int((1 << bit_positions[2 * counts > size]).sum()) for counts in bit_counts
        ]


@pytest.mark.parametrize("radius", [0, 3, 4, 11, 20])
@pytest.mark.parametrize("count", [1, 100])
def test_hamming_index_returns_exactly_the_fingerprints_within_radius(radius, count):
    rng = Random(radius)
    fingerprints = [rng.getrandbits(64) for _ in range(count)] * 2
    bit_flips = (rng.sample(range(64), rng.randint(0, radius + 1)) for _ in range(3000))
    queries = np.array(
        [
            rng.choice(fingerprints) ^ sum(1 << bit for bit in bits)
            for bits in bit_flips
        ],
        "u8",
    )
    fingerprints = np.array(fingerprints, np.uint64)
    actual = {
        pair
        for hits in HammingIndex(fingerprints, radius).search(queries)
        for pair in zip(*hits)
    }
    assert actual == set(
        zip(*np.nonzero(np.bitwise_count(queries[:, None] ^ fingerprints) <= radius))
    )


@pytest.mark.parametrize(
    "settings",
    [ContaminationConfig(), ContaminationConfig(size_tolerance=0, shard_words=900)],
)
def test_detects_copies_at_any_offset_without_false_positives(spark, settings):
    rng = Random(1)
    items = [
        generate_prose(rng, num_words, "fr")
        for num_words in (5, 14, 300, *range(40, 70))
    ]

    def pad_with_prose(text: str, prefix_words: int = 30) -> str:
        return f"{generate_prose(rng, prefix_words)} {text} {generate_prose(rng, 30)}"

    contaminated = [
        items[0],
        pad_with_prose("“" + items[1].upper().replace(" ", ",\n") + "”"),
        pad_with_prose(items[2], prefix_words=2**18 - 100),
        *(pad_with_prose(perturb_text(rng, item, 1)) for item in items[3:]),
    ]
    words = items[3].split()
    clean = [
        pad_with_prose(" ".join(rng.sample(words, len(words)))),
        " ".join(words[:20]),
        " ".join(words[20:]),
        pad_with_prose("too short"),
        *EDGE_CASE_TEXTS,
    ]
    edge_case_items = [(90, None), (91, ""), (92, "too short"), (0, items[0])]
    benchmark_df = make_df(spark, [*enumerate(items), *edge_case_items], "benchmark")
    leaks = sorted(
        collect_rows(
            find_contamination(
                make_documents(spark, enumerate(contaminated + clean)),
                benchmark_df,
                settings,
            )
        )
    )
    assert [row[:2] for row in leaks] == [
        (item_id, item_id) for item_id in range(len(items))
    ]
    assert [row[2] for row in leaks[:3]] == [1, 1, 1] and all(
        row[2] < 1 for row in leaks[3:]
    )


def test_prompt_shared_by_all_items_is_not_contamination(spark):
    rng = Random(2)
    prompt = generate_prose(rng, 40)
    items = [f"{prompt} {generate_prose(rng, 6)}" for _ in range(60)]
    rows = [
        (1, f"{prompt} {generate_prose(rng, 6)}"),
        (2, items[0]),
        (2, "other"),
        (None, items[1]),
        (3, None),
    ]
    corpus_df = make_documents(spark, rows * 2)
    clean_df = decontaminate(
        corpus_df, make_df(spark, [(None, item) for item in items], "benchmark")
    )
    assert clean_df.columns == corpus_df.columns
    assert collect_multiset(clean_df, "doc_id", "text") == dict.fromkeys(rows[::2], 2)


def find_leaks_brute_force(
    texts: list[str], items: list[str], min_similarity: float = 0.8
) -> dict:
    """Return the similarity of each matching (document, item) pair by checking every window."""

    def get_shingles(text: str) -> list[tuple]:
        return list(zip(*(text.split()[offset:] for offset in range(5))))

    item_counts = Counter(
        shingle for item in items for shingle in set(get_shingles(item))
    )
    shingled_docs = list(map(get_shingles, texts))
    leaks = {}
    for item_id, item in enumerate(items):
        weights = {
            shingle: log1p(len(items) / item_counts[shingle])
            for shingle in get_shingles(item)
        }
        window_size = len(get_shingles(item)) + 2 * (len(item.split()) // 8 + 1)
        for doc_id, shingles in enumerate(shingled_docs):
            overlaps = (
                weights.keys() & shingles[start : start + window_size]
                for start in range(len(shingles))
            )
            best_score = max(
                (sum(map(weights.get, overlap)) for overlap in overlaps), default=0
            )
            if (
                similarity := best_score / sum(weights.values())
            ) >= min_similarity - 1e-12:
                leaks[doc_id, item_id] = similarity
    return leaks


def run_leak_detection(
    spark, texts: list[str], items: list[str], config=ContaminationConfig()
) -> dict:
    benchmark_df = make_df(spark, enumerate(items), "benchmark")
    leaks = collect_rows(
        find_contamination(
            make_documents(spark, enumerate(texts)), benchmark_df, config
        )
    )
    assert len({row[:2] for row in leaks}) == len(leaks)
    return {row[:2]: row[2] for row in leaks}


def test_detects_items_with_insertions_or_truncation(spark):
    # The items and their modified copies are synthetic.
    rng = Random(3)
    items = [generate_prose(rng, length, "fr") for length in range(40, 60)]
    texts = []
    for words in map(str.split, items):
        for num_inserted in (8, 12):
            with_insertion = [
                *words[:20],
                generate_prose(rng, num_inserted),
                *words[20:],
            ]
            texts.append(
                " ".join(
                    [generate_prose(rng, 30), *with_insertion, generate_prose(rng, 30)]
                )
            )
        texts.append(
            " ".join([generate_prose(rng, 30), *words[: -((len(words) - 4) // 5)]])
        )
    expected = find_leaks_brute_force(texts, items)
    assert len(expected) == len(texts)
    assert run_leak_detection(spark, texts, items) == pytest.approx(expected)


@pytest.mark.parametrize("least", [0.5, 0.8, 1])
def test_matches_brute_force_with_repeated_and_shared_shingles(spark, least):
    rng = Random(4)
    items = [" ".join(rng.choices("ab", k=rng.randint(5, 40))) for _ in range(25)]
    texts = [" ".join(rng.choices("aaabbbc", k=rng.randint(0, 150))) for _ in range(60)]
    expected = find_leaks_brute_force(texts, items, least)
    actual = run_leak_detection(
        spark, texts, items, ContaminationConfig(min_similarity=least)
    )
    assert actual == pytest.approx(expected) and len(expected) > 20


def test_detects_document_shorter_than_benchmark_item(spark):
    # The items and their truncated copies are synthetic.
    rng = Random(5)
    lengths = (15, 18, 22, 26, 31, 37, 44, 52)
    items = [generate_prose(rng, length, "fr") for length in lengths]
    texts = [item.rsplit(" ", 1)[0] for item in items]
    expected = {(i, i): (length - 5) / (length - 4) for i, length in enumerate(lengths)}
    # 32 of 40 shingles meet the threshold. 31 do not, even if the next document contains the rest.
    words = items[6].split()
    texts += [" ".join(part) for part in (words[:36], words[:35], words[35:])]
    assert run_leak_detection(spark, texts, items) == pytest.approx(
        {**expected, (8, 6): 0.8}
    )

"""Tests that compare graph algorithms and the similarity join with brute-force results."""

from collections import Counter
from functools import cache
from itertools import permutations
from random import Random

from fraudmart.operators import graph
from fraudmart.operators.similarity import SHORT_TEXT_LENGTH, find_similar_text_pairs
from fraudmart.plans import investigations
from fraudmart.runtime import materialize, create_small_df
from fraudmart.schemas import LONG, TEXT, schema
from tests.support.bank import client, make_history_row, write_bank_tables
from tests.support.compare import collect_multiset, collect_rows


def test_connected_components_converges_quickly_on_chain_and_star(spark, monkeypatch):
    chain = Random(1).sample(range(1000), 1000)
    edges = [
        *zip(chain, chain[1:]),
        *[(5000, leaf) for leaf in range(2000, 3000)],
        (7000, 7000),
    ]
    call_counts = Counter()

    def materialize_spy(df):
        call_counts["writes"] += 1
        return materialize(df)

    monkeypatch.setattr(graph, "materialize", materialize_spy)
    roots_df = graph.connected_components(
        create_small_df(spark, edges * 2, schema(node=LONG, other=LONG))
    )
    expected = [(node, 0) for node in range(1, 1000)]
    expected += [(node, 2000) for node in [*range(2001, 3000), 5000]]
    assert sorted(collect_rows(roots_df)) == expected
    assert call_counts["writes"] <= 30


def test_nearest_source_breaks_ties_by_lowest_id(spark):
    groups = [(9, 10), (10, 11), (11, 12), (12, 1), (11, 13, 14), (14, 15), (20, 21)]
    members = [
        (node, group_id) for group_id, group in enumerate(groups) for node in group
    ]
    nearest_df = graph.find_nearest_sources(
        create_small_df(spark, members, schema(node=LONG, group=LONG)),
        create_small_df(spark, [(1,), (9,), (30,)], schema(node=LONG)),
    )
    assert {
        node: rest for node, *rest in collect_rows(nearest_df, "node", "hops", "source")
    } == {
        **{source: [0, source] for source in (1, 9, 30)},
        **{10: [1, 9], 12: [1, 1], 11: [2, 1], 13: [3, 1], 14: [3, 1], 15: [4, 1]},
    }


def test_nearest_source_search_traverses_long_chain_in_few_jobs(spark, cluster_like):
    members = [(node + offset, node) for node in range(40) for offset in (0, 1)]
    scheduler = spark.sparkContext._jsc.sc().dagScheduler()
    jobs_before = scheduler.numTotalJobs()
    nearest_df = graph.find_nearest_sources(
        create_small_df(spark, members, schema(node=LONG, group=LONG)),
        create_small_df(spark, [(0,)], schema(node=LONG)),
    )
    assert sorted(collect_rows(nearest_df, "node", "hops", "source")) == [
        (n, n, 0) for n in range(41)
    ]
    assert scheduler.numTotalJobs() - jobs_before <= 80


def test_values_shared_by_more_than_fifty_clients_do_not_link_them(spark, tmp_path):
    client_rows = [
        make_history_row(*client(f"{phone}{i:02}", phone=phone))
        for phone, count in [("family", 50), ("filler", 51), ("", 2)]
        for i in range(count)
    ]
    groups_df = investigations.linked_client_groups(
        spark, write_bank_tables(tmp_path, client_history=client_rows)
    )
    assert collect_multiset(groups_df, "group_size") == {(50,): 50, (1,): 53}


@cache
def distance(a: str, b: str) -> int:
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        previous, row = row, [i]
        for j, y in enumerate(b, 1):
            row.append(min(previous[j] + 1, row[-1] + 1, previous[j - 1] + (x != y)))
    return row[-1]


def test_similarity_join_finds_all_pairs_at_any_text_length(spark):
    rng, alphabet = Random(1), "абв🏧"

    def apply_random_edits(text: str) -> str:
        for _ in range(rng.randrange(3)):
            pos = rng.randint(0, len(text))
            text = (
                text[:pos]
                + rng.choice(["", *alphabet])
                + text[pos + rng.randrange(2) :]
            )
        return text

    lengths = [0, 1, 2, 5, 9, *range(SHORT_TEXT_LENGTH - 1, SHORT_TEXT_LENGTH + 6), 100]
    base_texts = ["".join(rng.choices(alphabet, k=length)) for length in lengths]
    blocks = {
        block_id: {apply_random_edits(base) for _ in range(14)}
        for block_id, base in enumerate(base_texts)
    }
    rows = [(block_id, text) for block_id, texts in blocks.items() for text in texts]
    df = create_small_df(spark, rows, schema(block=LONG, text=TEXT))
    pairs_df = find_similar_text_pairs(df, ["block"], "text", 2)
    assert collect_multiset(pairs_df) == Counter(
        (block_id, a, b, distance(a, b))
        for block_id, texts in blocks.items()
        for a, b in permutations(texts, 2)
        if distance(a, b) <= 2
    )

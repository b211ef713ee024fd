"""Tests for reading from and appending to a SQL database."""

from collections import Counter
from dataclasses import replace
from datetime import timedelta

import pytest

from fraudmart.runtime import create_small_df
from fraudmart.schemas import CARDS, DATE, TEXT, schema
from tests.support.bank import DEFAULT_START_DATE, client, day
from tests.support.compare import collect_multiset, collect_rows
from tests.support.database import create_source_database


@pytest.mark.parametrize("key_hash", [None, "-LENGTH({key})"])
def test_partitioned_read_returns_each_row_exactly_once(spark, key_hash):
    cards = [(f"K{n}", "A", DEFAULT_START_DATE + timedelta(days=n)) for n in range(40)]
    cards += [(None, None, None)] * 2
    database = replace(create_source_database(spark, {CARDS: cards}), key_hash=key_hash)
    cards_df = database.read("cards", key="card_num")
    assert cards_df.rdd.getNumPartitions() == 4
    assert collect_multiset(cards_df) == Counter(cards)


def test_append_matches_columns_by_name(spark):
    database = create_source_database(spark, {CARDS: [("K1", "A1", None)]})
    reordered_schema = schema(create_dt=DATE, account=TEXT, card_num=TEXT)
    database.append(
        create_small_df(spark, [(DEFAULT_START_DATE, "A2", "K2")], reordered_schema),
        "cards",
    )
    assert sorted(collect_rows(database.read("cards"))) == [
        ("K1", "A1", None),
        ("K2", "A2", DEFAULT_START_DATE),
    ]

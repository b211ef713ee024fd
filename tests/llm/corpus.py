"""Helpers for building small corpora. All texts, pages and addresses in these tests are synthetic."""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence
from random import Random

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit
from pyspark.sql.types import StructType

from fraudmart.runtime import create_small_df

TABLE_SCHEMAS = {
    "documents": "doc_id long, text string, lang string, source string, n_chars long",
    "labels": "doc_id long, quality int, toxic int",
    "benchmark": "item_id long, text string",
    "pages": "page_id long, url string, html string",
}
# Column names that the operators use internally.
CONFLICTING_COLUMNS = (
    "bucket component data digest doc document guess key kind lot node original page part payload "
    "rank root row shard size spans strength subject token variant winner"
).split()
SYLLABLES = {
    "en": "th er on an ing ed ly sh wh ou".split(),
    "de": "sch ung ein ver ge keit lich ü ß er".split(),
    "fr": "eau oi é ai que ment è ou elle on".split(),
    "es": "ción os as ll ñ do ue mente ó que".split(),
}
EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\n",
    "x",
    "é",
    "\x00",
    "1234 !!!",
    "語" * 300,
    "🙂 " * 40,
    "a" * 5000,
]


def make_df(spark: SparkSession, rows: Iterable[Sequence], schema: str) -> DataFrame:
    return create_small_df(
        spark, rows, StructType.fromDDL(TABLE_SCHEMAS.get(schema, schema))
    )


def make_documents(spark: SparkSession, texts: Mapping | Sequence[tuple]) -> DataFrame:
    """Build a three-partition DataFrame of ``doc_id``, ``text`` and the conflicting columns."""
    rows = texts.items() if isinstance(texts, Mapping) else texts
    return with_conflicting_columns(
        make_df(spark, rows, "doc_id long, text string").coalesce(3)
    )


def with_conflicting_columns(rows: DataFrame) -> DataFrame:
    return rows.withColumns({name: lit(name) for name in CONFLICTING_COLUMNS})


def generate_prose(rng: Random, num_words: int, lang: str = "en") -> str:
    return " ".join(
        "".join(rng.choices(SYLLABLES[lang], k=rng.randint(2, 5)))
        for _ in range(num_words)
    )


def perturb_text(rng: Random, text: str, num_changes: int) -> str:
    words = text.split()
    for index in rng.sample(range(len(words)), num_changes):
        words[index] = generate_prose(rng, 1)
    return " ".join(words)

"""Prebuilt corpus jobs over a directory of Parquet tables, each taking (spark, data_dir).

The tables are ``documents`` (doc_id, text, lang, source, n_chars), ``labels`` (doc_id, quality),
``benchmark`` (item_id, text) and ``pages`` (page_id, url, html).
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count_distinct,
    crc32,
    isnotnull,
    length,
    lit,
    sha2,
    size,
    struct,
    when,
)

from fraudmart.llm.contamination import find_contamination
from fraudmart.llm.fingerprints import fingerprint_columns
from fraudmart.llm.languages import LanguageClassifier
from fraudmart.llm.main_text import MainTextExtractor
from fraudmart.llm.near_duplicates import NearDeduplicator
from fraudmart.llm.packing import pack_chunks
from fraudmart.llm.quality import QualityRanker
from fraudmart.llm.repeats import find_duplicate_spans
from fraudmart.llm.tasks import materialize_and_cleanup
from fraudmart.llm.tokens import tokenize_and_chunk
from fraudmart.llm.url_rules import (
    apply_url_rules,
    compile_pattern_rules,
    compile_site_rules,
)
from fraudmart.llm.warc import read_archive, write_archive
from fraudmart.runtime import new_temp_path

TOKENIZER_FILE = "word_bpe_49k.json"
QUALITY_THRESHOLD = 0.3

# Crawl policy as (host, path, verdict) tuples.
SITE_RULES = (
    ("net", "/", "block"),
    ("example.net", "/en/", "allow"),
    ("example.com", "/de/", "block"),
    ("org", "/fr/", "allow"),
)
# URL keywords that indicate gambling, drug and adult sites.
BLOCKED_PATTERNS = (
    "bets",
    "betting",
    "casino",
    "pills",
    "poker",
    "porn",
    "viagra",
    "xxx",
)


def read_table(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{table_name}.parquet")


def held_out() -> Column:
    """Return a predicate for the 20% of IDs held out from training. Null IDs are also held out."""
    return coalesce(crc32(col("doc_id").cast("string")) % 5 == 0, lit(True))


def warc_round_trip(
    spark: SparkSession, data_dir: str, out: str | None = None
) -> DataFrame:
    """Write the pages to WARC files with deduplicated payloads and list the records read back."""
    out = out or new_temp_path(spark, "archive")
    write_archive(read_table(spark, data_dir, "pages"), out)
    payload_size = length("payload").cast("long")
    records = materialize_and_cleanup(
        read_archive(spark, out).withColumn("size", payload_size).drop("payload", "url")
    )
    responses = records.filter(col("record_type") == "response").select(
        col("record_id").alias("source"),
        col("page_id").alias("source_page"),
        col("size").alias("payload_bytes"),
    )
    records_with_source = records.withColumn(
        "source", coalesce("refers_to_record", "record_id")
    )
    return records_with_source.join(responses.distinct(), "source", "left").select(
        "page_id",
        "payload_bytes",
        "payload_digest",
        "record_type",
        when(col("record_type") == "revisit", col("source_page")).alias("refers_to"),
        "file",
    )


def quality_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document with a pairwise ranker trained on high- and low-quality examples."""
    documents = read_table(spark, data_dir, "documents")
    ranker = QualityRanker.from_labels(
        documents, read_table(spark, data_dir, "labels").filter(~held_out())
    )
    return ranker.classify(documents, boundary=QUALITY_THRESHOLD).select(
        "doc_id",
        held_out().alias("held_out"),
        "score",
        col("kept").cast("int").alias("predicted"),
        "strength",
    )


def suffix_array_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove repeats of earlier spans of at least 100 bytes and return per-document statistics."""
    return find_duplicate_spans(read_table(spark, data_dir, "documents")).select(
        "doc_id",
        "n_bytes",
        (col("n_bytes") - length("kept")).alias("n_removed"),
        size("spans").cast("long").alias("n_spans"),
        sha2("kept", 256).alias("kept_sha256"),
    )


def html_main_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract each page's main text, dropping menus, ads, comments and other boilerplate."""
    pages = read_table(spark, data_dir, "pages")
    text = MainTextExtractor.bootstrap(pages).main_text("html")
    extracted = pages.select("page_id", "url", text.alias("text"))
    return extracted.withColumn("n_chars", length("text").cast("long"))


def document_fingerprints(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fingerprint each document so that texts can be compared later without rereading them."""
    texts = read_table(spark, data_dir, "documents").select("doc_id", "text")
    return fingerprint_columns(texts, "text").withColumnRenamed("text", "fingerprint")


def minhash_near_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster documents at 85% Jaccard similarity of 3-word shingles, keeping each lowest ID."""
    documents = read_table(spark, data_dir, "documents")
    return NearDeduplicator(shingle_words=3, percent=85).components(documents)


def url_filter(spark: SparkSession, data_dir: str) -> DataFrame:
    """Allow or block each page's URL using the site rules, falling back to the blocked patterns."""
    rule_arrays = spark.tvf.explode(lit([list(rule) for rule in SITE_RULES]))
    site_rules = rule_arrays.select([col("col")[i] for i in range(3)]).toDF(
        "host", "path", "verdict"
    )
    keywords = spark.tvf.explode(lit(list(BLOCKED_PATTERNS))).toDF("pattern")
    pattern_rules = keywords.withColumn("verdict", lit("block"))
    pages = read_table(spark, data_dir, "pages").select("page_id", "url")
    verdicts = apply_url_rules(
        pages,
        compile_site_rules(site_rules).unionByName(
            compile_pattern_rules(pattern_rules)
        ),
    )
    return verdicts.select("page_id", "host", "path", "rule", "verdict", "pattern")


def benchmark_decontamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag documents containing benchmark items, with the item count and the closest match."""
    documents = read_table(spark, data_dir, "documents")
    matches = find_contamination(documents, read_table(spark, data_dir, "benchmark"))
    match_stats = matches.groupBy(col("doc_id").alias("leaking_id")).agg(
        count_distinct(struct("item_id")).alias("n_items"),
        F.max(struct("similarity", "item_id")).alias("closest"),
    )
    join_condition = col("doc_id").eqNullSafe(col("leaking_id"))
    joined = documents.select("doc_id").join(match_stats, join_condition, "left")
    return joined.select(
        "doc_id",
        isnotnull("closest").alias("contaminated"),
        coalesce("n_items", lit(0)).alias("n_items"),
        "closest.item_id",
        coalesce("closest.similarity", lit(0.0)).alias("similarity"),
    )


def best_fit_packing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bin-pack documents into 2048-token sequences, splitting only those that exceed that length."""
    return build_packing_plan(read_table(spark, data_dir, "documents"))


def build_packing_plan(
    documents: DataFrame, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return each chunk's placement and the checksum of its token IDs.

    ``tokenizer_dir`` defaults to the ``TOKENIZER_DIR`` environment variable.
    """
    tokenizer_path = os.path.join(
        tokenizer_dir or os.environ["TOKENIZER_DIR"], TOKENIZER_FILE
    )
    chunks = tokenize_and_chunk(documents, tokenizer_path, by_word=True)
    return pack_chunks(chunks.withColumn("ids_crc32", crc32("ids")).drop("ids"))


def language_id(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language from its text: first the family, then the language."""
    documents = read_table(spark, data_dir, "documents")
    prediction = LanguageClassifier.fit(documents.filter(~held_out())).predict("text")
    return documents.select(
        "doc_id",
        held_out().alias("held_out"),
        prediction["lang"].alias("lang_pred"),
        prediction["score"].alias("score"),
    )

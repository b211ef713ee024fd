"""Five-stage pipeline that turns raw documents into a packing plan for training sequences.

Every stage has the signature ``(spark, docs, sf_dir)``. All but the last preserve the input
columns, including any extra ones, and every stage returns an empty table for empty input.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array, coalesce, col, explode, inline, length, struct

from fraudmart.llm.contamination import decontaminate
from fraudmart.llm.jobs import held_out, build_packing_plan, read_table
from fraudmart.llm.languages import LanguageClassifier
from fraudmart.llm.near_duplicates import NearDeduplicator
from fraudmart.llm.repeats import remove_duplicate_spans
from fraudmart.runtime import new_temp_path, work_scope
from fraudmart.warehouse.table import save

# Below this score, the predicted language is more likely to be wrong than right.
MIN_LANGUAGE_SCORE = 0.5


def identify_language(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents whose text is null, has no letters or has a low language score.

    A null ``lang`` is filled with the prediction. Each row is classified on its own text.
    """
    prediction = LanguageClassifier.fit(docs.filter(~held_out())).predict("text")
    scored = docs.select(
        struct("*").alias("doc"), explode(array(prediction)).alias("guess")
    )
    accepted = scored.filter(col("guess.score") >= MIN_LANGUAGE_SCORE)
    doc_with_lang = col("doc").withField("lang", coalesce("doc.lang", "guess.lang"))
    return accepted.select(doc_with_lang.alias("doc")).select("doc.*")


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the lowest ``doc_id`` in each cluster linked by 80% overlap of five-word shingles.

    Rows with no id or no words are kept. Rows that share an id are kept or dropped together.
    """
    return NearDeduplicator().deduplicate(docs)


def cut_repeated_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove spans of 100 bytes or more that occurred earlier, and recompute ``n_chars``.

    Documents whose remaining text is null or blank are dropped.
    """
    deduped = remove_duplicate_spans(docs)
    non_blank = deduped.select(inline(array(struct("*")))).filter(
        col("text").rlike(r"\S")
    )
    return non_blank.withColumn("n_chars", length("text").cast("long"))


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop rows whose text contains an item from the ``benchmark`` table. Null texts are kept."""
    return decontaminate(docs, read_table(spark, sf_dir, "benchmark"))


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack documents into 2048-token sequences, one row per chunk. Null text counts as empty."""
    return build_packing_plan(docs)


STAGES = [
    ("language_id", identify_language),
    ("minhash_near_dedup", drop_near_duplicates),
    ("suffix_array_dedup", cut_repeated_passages),
    ("benchmark_decontamination", drop_contaminated),
    ("best_fit_packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str, out: str | None = None) -> DataFrame:
    """Run the stages on ``documents``, each reading the previous stage's Parquet output.

    Each output is kept in ``<out>/<stage name>``. ``out`` defaults to a path on shared storage.
    """
    out = out or new_temp_path(spark, "corpus")
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        with work_scope(spark):
            docs = save(stage(spark, docs, sf_dir), f"{out}/{name}")
    return docs

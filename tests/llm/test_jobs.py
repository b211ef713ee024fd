"""Tests for the built-in jobs and the pipeline on sample, synthetic and empty corpora."""

import re
from html import unescape
from random import Random

import pytest
from pyspark.sql.functions import avg, col, when

import corpus_pipeline
from fraudmart.llm import jobs, specifications
from fraudmart.llm.tasks import materialize_and_cleanup
from tests.llm import plain
from tests.llm.corpus import (
    SYLLABLES,
    TABLE_SCHEMAS,
    make_df,
    generate_prose,
    perturb_text,
    with_conflicting_columns,
)
from tests.support.compare import assert_matches_sql, collect_multiset, collect_rows
from tests.support.plans import find_unscalable_operators, written_frames

JOBS = [
    jobs.warc_round_trip,
    jobs.quality_ranking,
    jobs.suffix_array_dedup,
    jobs.html_main_text,
    jobs.document_fingerprints,
    jobs.minhash_near_dedup,
    jobs.url_filter,
    jobs.benchmark_decontamination,
    jobs.best_fit_packing,
    jobs.language_id,
    corpus_pipeline.run,
]


def write_corpus(spark, folder, **tables) -> str:
    for name in TABLE_SCHEMAS:
        df = tables.get(name) or make_df(spark, [], name)
        with_conflicting_columns(df).coalesce(2).write.parquet(
            f"{folder}/{name}.parquet"
        )
    return str(folder)


@pytest.fixture(scope="module")
def sample(data_root) -> str:
    return str(data_root / "sf0.01")


@pytest.fixture(scope="module")
def nothing(spark, tmp_path_factory) -> str:
    return write_corpus(spark, tmp_path_factory.mktemp("nothing"))


@pytest.mark.parametrize("job", JOBS, ids=lambda job: job.__name__)
def test_empty_input_returns_no_rows(spark, nothing, job):
    assert not collect_rows(job(spark, nothing))


@pytest.mark.parametrize(
    "job, sql",
    [
        (jobs.url_filter, specifications.URL_VERDICTS_SQL),
        (jobs.minhash_near_dedup, specifications.NEAR_DUPLICATE_COMPONENTS_SQL),
    ],
    ids=["urls", "near duplicates"],
)
def test_matches_reference_sql(spark, sample, job, sql):
    with written_frames() as written_dfs:
        result_df = job(spark, sample)
    assert not find_unscalable_operators([*written_dfs, result_df])
    assert assert_matches_sql(result_df, sql, sample) > 0


def test_html_main_text_extracts_article_content(spark, sample):
    expected = {}
    for page_id, html in collect_rows(
        jobs.read_table(spark, sample, "pages"), "page_id", "html"
    ):
        article = html.partition("<article>")[2].partition("</article>")[0]
        expected[page_id] = " ".join(unescape(re.sub("<.*?>", " ", article)).split())
    assert (
        dict(collect_rows(jobs.html_main_text(spark, sample), "page_id", "text"))
        == expected
    )


def test_flags_exactly_the_documents_containing_a_benchmark_item(spark, sample):
    items = [
        plain.normalize_text(row.text)
        for row in jobs.read_table(spark, sample, "benchmark").collect()
    ]
    texts = collect_rows(jobs.read_table(spark, sample, "documents"), "doc_id", "text")
    expected = {
        doc_id: any(map(plain.normalize_text(text).__contains__, items))
        for doc_id, text in texts
    }
    actual = dict(
        collect_rows(
            jobs.benchmark_decontamination(spark, sample), "doc_id", "contaminated"
        )
    )
    assert actual == expected and any(expected.values())


@pytest.mark.parametrize(
    "job, table, label, guess, wrong",
    [
        (jobs.quality_ranking, "labels", "quality", "predicted", 0),
        (jobs.language_id, "documents", "lang", "lang_pred", "xx"),
    ],
    ids=["quality", "language"],
)
def test_predicts_held_out_labels_without_label_leakage(
    spark, sample, tmp_path, job, table, label, guess, wrong
):
    tables = {
        name: jobs.read_table(spark, sample, name) for name in ("documents", "labels")
    }
    result_df = job(spark, sample)
    is_correct = (col(label) == col(guess)).cast("int")
    held_out_df = result_df.filter("held_out").join(tables[table], "doc_id")
    assert held_out_df.agg(avg(is_correct)).first()[0] > 0.97

    masked_label = when(jobs.held_out(), wrong).otherwise(col(label))
    tables[table] = tables[table].withColumn(label, masked_label)
    assert collect_multiset(
        job(spark, write_corpus(spark, tmp_path, **tables))
    ) == collect_multiset(result_df)


def test_each_stage_removes_only_its_target_documents(spark, tmp_path):
    rng = Random(1)
    clean_docs = [(generate_prose(rng, 200, lang), lang) for lang in [*SYLLABLES] * 10]
    item = generate_prose(rng, 30)
    unique_text = generate_prose(rng, 100)
    injected_docs = {
        100: (None, "en"),
        101: ("12 34 !!", None),
        102: clean_docs[0],
        103: (perturb_text(rng, clean_docs[4][0], 2), "en"),
        104: (f"{unique_text}#{clean_docs[8][0][100:600]}", None),
        105: (clean_docs[12][0][100:600], "en"),
        106: (f"{generate_prose(rng, 80)} {item} {generate_prose(rng, 80)}", "en"),
    }
    texts = dict(enumerate(clean_docs)) | injected_docs
    rows = [
        (doc_id, text, lang, None, text and len(text))
        for doc_id, (text, lang) in texts.items()
    ]
    tables = {"documents": rows + rows[1:2], "benchmark": [(1, item)]}
    folder = write_corpus(
        spark,
        tmp_path,
        **{
            name: make_df(spark, table_rows, name)
            for name, table_rows in tables.items()
        },
    )

    docs_df = jobs.read_table(spark, folder, "documents")
    remaining_ids = set(texts)
    for (_, stage), removed_ids in zip(
        corpus_pipeline.STAGES, [{100, 101}, {102, 103}, {105}, {106}]
    ):
        input_dtypes = docs_df.dtypes
        docs_df = materialize_and_cleanup(stage(spark, docs_df, folder))
        remaining_ids = remaining_ids - removed_ids
        assert docs_df.dtypes == input_dtypes and sorted(
            collect_rows(docs_df, "doc_id")
        ) == sorted(zip([*remaining_ids, 1]))
    trimmed_row = (104, f"{unique_text}#", "en", None, len(unique_text) + 1)
    assert set(collect_rows(docs_df, *docs_df.columns[:5])) == {
        *rows[: len(clean_docs)],
        trimmed_row,
    }
    assert collect_multiset(corpus_pipeline.run(spark, folder)) == collect_multiset(
        jobs.build_packing_plan(docs_df)
    )

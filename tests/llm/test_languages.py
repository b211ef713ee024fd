"""Tests for hierarchical language identification (family, then language) on held-out texts."""

from random import Random

import pytest

from fraudmart.llm.languages import LanguageClassifier
from tests.llm.corpus import (
    SYLLABLES,
    make_documents,
    make_df,
    generate_prose,
    with_conflicting_columns,
)
from tests.support.compare import collect_rows

# Synthetic dialects that differ from their base language by a single frequent word.
DIALECTS = {"nl": ("de", "het"), "af": ("de", "nie"), "qq": ("es", "zu")}


def sample(rng: Random, lang: str) -> str:
    base_lang, marker_word = DIALECTS.get(lang, (lang, ""))
    return f" {marker_word} ".join(generate_prose(rng, 6, base_lang) for _ in range(5))


def fit_model(spark, rows, **options) -> LanguageClassifier:
    return LanguageClassifier.fit(
        with_conflicting_columns(make_df(spark, rows, "text string, lang string")),
        **options,
    )


def predict_languages(spark, model, texts) -> list[tuple[str, float]]:
    predictions_df = make_documents(spark, enumerate(texts)).select(
        "doc_id", model.predict("text")
    )
    return [
        (prediction["lang"], prediction["score"])
        for _, prediction in sorted(collect_rows(predictions_df))
    ]


@pytest.fixture(scope="module")
def model(spark):
    rng = Random(1)
    rows = [
        (sample(rng, lang), lang)
        for lang in [*SYLLABLES, *DIALECTS] * 80 + ["en"] * 500
    ]
    edge_case_rows = [
        (None, "it"),
        ("123", "pt"),
        ("unlabelled", None),
        rows[0],
        rows[0],
    ]
    return fit_model(spark, rows + edge_case_rows, max_examples=150)


def test_groups_languages_by_family_with_one_classifier_per_pair(model):
    classifiers_by_family = dict(zip(model.families.names, model.languages))
    assert {
        family: classifier.names for family, classifier in classifiers_by_family.items()
    } == {
        "germanic": ["af", "de", "en", "nl"],
        "romance": ["es", "fr"],
        "qq": ["qq"],
    }
    assert [
        len(classifier.machines) for classifier in (model.families, *model.languages)
    ] == [3, 6, 1, 0]


def test_distinguishes_closely_related_languages(spark, model):
    rng = Random(2)
    langs = [*SYLLABLES, *DIALECTS] * 40
    predictions = predict_languages(spark, model, [sample(rng, lang) for lang in langs])
    assert sum(
        predicted == lang for (predicted, _), lang in zip(predictions, langs)
    ) >= 0.98 * len(langs)
    assert all(0 < score <= 1 for _, score in predictions)


def test_handles_edge_case_texts_and_reads_past_start_of_long_text(spark, model):
    rng = Random(3)
    french_text = generate_prose(rng, 30, "fr")
    long_text = generate_prose(rng, 3000) + generate_prose(rng, 60_000, "fr")
    predictions = predict_languages(
        spark,
        model,
        [None, "", "12 — ½ 🙂", "語", french_text, french_text.upper(), long_text],
    )
    assert predictions[:3] == [("und", 0)] * 3 and predictions[3][0] != "und"
    assert (
        predictions[4] == predictions[5]
        and predictions[4][0] == predictions[6][0] == "fr"
    )


def test_fit_with_one_zero_or_too_many_languages(spark):
    assert predict_languages(spark, fit_model(spark, [("a", "en")]), ["b", "1"]) == [
        ("en", 1),
        ("und", 0),
    ]
    assert predict_languages(spark, fit_model(spark, []), ["b"]) == [("und", 0)]
    with pytest.raises(ValueError, match="more than 1"):
        fit_model(spark, [("a", "en"), ("b", "de")], max_languages=1)

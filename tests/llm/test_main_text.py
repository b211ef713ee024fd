"""Tests for HTML block parsing, Viterbi decoding and main-text extraction on held-out pages."""

import time
from itertools import product
from operator import eq
from random import Random

import pytest

from fraudmart.llm.crf import LabelledSequence, LinearChainCRF
from fraudmart.llm.html_blocks import extract_block_features, extract_leaf_blocks
from fraudmart.llm.main_text import (
    MainTextExtractor,
    extract_page,
    build_labelled_sequence,
)
from fraudmart.llm.page_layouts import generate_layout_examples
from tests.llm.corpus import make_df, generate_prose, with_conflicting_columns
from tests.support.compare import collect_rows

ONE, TWO, ASIDE, REPLY = (
    generate_prose(Random(seed), size) + "."
    for seed, size in enumerate([60, 45, 25, 90])
)
LINKS = "".join(
    f'<li><a href="/{name}">{name}</a></li>' for name in ("Home", "News", "About us")
)
STORY = f"<h1>The title</h1><p>{ONE}</p><h2>Next</h2><p>Short.</p><ul><li>a point</ul><p>{TWO}</p>"
BOILERPLATE_HTML = '<div class="ad">Buy it now.</div><aside><p>Related reading on this and that.</p></aside>'
MAIN_TEXT = f"The title {ONE} Next Short. a point {TWO}"
PAGES = {
    "semantic": f"""<header><h1>Site</h1><nav><ul>{LINKS}</ul></nav></header><main><article>{STORY}
        </article><section id=comments><h3>2 comments</h3><article><p>{REPLY}</p></article>
        <article><p>{REPLY}</p></article></section></main><aside><p>{ASIDE}</aside>
        <footer>&copy; Site. {ASIDE}</footer>""",
    "named": f"""<div class="cookie-bar">{ASIDE}<button>OK</button></div><div id="topMenu">
        <ul>{LINKS}</ul></div><div class="wrap"><div class="entry-content">{STORY}</div>
        <div class="sidebar"><p>{ASIDE}</p></div></div><div class="comment"><p>{REPLY}</p></div>
        <div id="footer">{ASIDE}</div>""",
    "unnamed": f"""<div class="x1"><ul>{LINKS}</ul></div><div class="x2">{ASIDE}</div>
        <div class="x3">{STORY}</div><div class="x4"><div><b>ann</b><p>{REPLY}</p></div></div>
        <div class="x5">&copy; 2024 Site</div>""",
    "table": f"""<table><tr><td colspan=2><a href=/>Site</a><tr><td><ul>{LINKS}</ul><td>{STORY}
        <td><p>{ASIDE}<tr><td colspan=2>&copy; 2024 Site</table>""",
    "interrupted": f"""<nav><ul>{LINKS}</ul></nav><article>
        {STORY.replace("<h2>", BOILERPLATE_HTML + "<h2>")}
        <form><p>{ASIDE}</p><button>Send</button></form><div class="comments"><p>{REPLY}</p></div>
        </article>""",
    "in a form": f"""<form id="page"><div class="layout has-sidebar"><nav><ul>{LINKS}</ul></nav>
        <article>{STORY}</article><aside><p>{REPLY}</p></aside></div></form>""",
    "bare": STORY,
}


@pytest.fixture(scope="module")
def extractor(spark):
    return MainTextExtractor.bootstrap(make_df(spark, [(1, None, None)], "pages"))


@pytest.mark.parametrize(
    "html, texts",
    [
        (
            "<p>un<b>bro</b>ken<br>line &amp;lt;\n&#233;&nbsp;x<p>next",
            ["unbroken line &lt; é x", "next"],
        ),
        (
            '<title>t</title><SCRIPT>a="</p>"</script ><style>p{}</style>x<!-- <p> -->y',
            ["xy"],
        ),
        ('<div title="a>b">1 < 2<hr>3</div></div></p>4<![odd]>', ["1 < 2", "3", "4"]),
        ("seen<script>never closed", ["seen"]),
        ("&#" + "9" * 5000, ["\ufffd"]),
    ],
)
def test_extracts_leaf_blocks(html, texts):
    assert [block.text for block in extract_leaf_blocks(html)] == texts


@pytest.mark.parametrize(
    "piece", ["<a ", "<!--", "<div>x", "</p>", '<a b="', "<div a=  ", "&#", "<"]
)
def test_parses_malformed_html_in_linear_time(piece):
    start_time = time.process_time()
    extract_block_features(extract_leaf_blocks(piece * 30_000))
    assert time.process_time() - start_time < 5


def test_viterbi_matches_brute_force_search():
    rng = Random(1)
    for _ in range(50):
        scores, edge_types = [rng.gauss(0, 1) for _ in range(7)], rng.choices(
            [0, 1], k=7
        )
        transitions = [[[rng.gauss(0, 1) for _ in "01"] for _ in "01"] for _ in "01"]
        path_scores = {
            labels: sum(score * label for score, label in zip(scores, labels))
            + sum(
                transitions[edge_type][a][b]
                for edge_type, a, b in zip(edge_types[1:], labels, labels[1:])
            )
            for labels in product([False, True], repeat=7)
        }
        model = LinearChainCRF(dict(zip("abcdefg", scores)), transitions)
        assert tuple(model.decode(list("abcdefg"), edge_types)) == max(
            path_scores, key=path_scores.get
        )


def test_crf_propagates_labels_to_positions_without_features():
    sequences = [
        LabelledSequence([[feature], [], [], []], [0] * 4, [feature == "on"] * 4)
        for feature in ["on", "off"] * 20
    ]
    model = LinearChainCRF.fit(sequences, tie_kinds=1)
    assert [model.decode(*sequence[:2]) for sequence in sequences[:2]] == [
        [True] * 4,
        [False] * 4,
    ]


@pytest.mark.parametrize("layout", PAGES)
def test_extracts_main_text_from_handwritten_layouts(extractor, layout):
    assert extract_page(extractor.model, PAGES[layout]) == MAIN_TEXT


def test_block_accuracy_on_held_out_generated_layouts(extractor):
    is_correct = []
    for page in generate_layout_examples(300, seed=99):
        features, edge_types, labels = build_labelled_sequence(*page)
        is_correct += map(eq, extractor.model.decode(features, edge_types), labels)
    assert sum(is_correct) > 0.97 * len(is_correct)


def test_fit_learns_main_text_from_manual_labels(spark):
    rng = Random(2)
    texts = [(generate_prose(rng, 30), generate_prose(rng, 30)) for _ in range(40)]
    rows = [
        (f"<article>{article}</article><aside>{aside}</aside>", aside)
        for article, aside in texts
    ]
    labelled_df = make_df(
        spark, [*rows[1:], (None, "x"), ("x", None)], "html string, main_text string"
    )
    assert (
        extract_page(MainTextExtractor.fit(labelled_df).model, rows[0][0]) == rows[0][1]
    )


def test_handles_null_empty_duplicate_and_very_long_pages(spark, extractor):
    long_html = (
        f"<nav><ul>{LINKS}</ul></nav><article><h1>T</h1>{f'<p>{ONE}' * 5000}</article>"
    )
    rows = [
        (1, None, None),
        (2, "", ""),
        (3, "", "<p></p>"),
        (4, "", long_html),
        (4, "", long_html),
    ]
    pages_df = with_conflicting_columns(make_df(spark, rows, "pages"))
    texts = [
        text
        for _, text in sorted(
            collect_rows(pages_df.select("page_id", extractor.main_text("html")))
        )
    ]
    assert texts == ["", "", "", *["T" + f" {ONE}" * 5000] * 2]

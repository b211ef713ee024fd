"""Extract the main text of web pages with a conditional random field (CRF) over their leaf blocks.

Each block is labelled as main text or boilerplate based on its ancestors' tags and attributes, its
text, and its neighbours' labels. The model is trained on a bounded sample of labelled pages.
Extraction reads each full page once and requires no shuffle.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from difflib import SequenceMatcher
from functools import partial

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col

from fraudmart.llm.crf import LabelledSequence, LinearChainCRF
from fraudmart.llm.html_blocks import (
    extract_block_features,
    get_transition_types,
    extract_leaf_blocks,
)
from fraudmart.llm.page_layouts import generate_layout_examples
from fraudmart.llm.samples import sample_by_hash
from fraudmart.llm.tasks import (
    map_slices,
    materialize_and_cleanup,
    make_text_udf,
    valid_text,
)
from fraudmart.runtime import create_small_df

MAX_PAGES = 1000
MAX_TRAINING_BLOCKS = 300

_NUM_TRANSITION_TYPES = 3


@dataclass(frozen=True)
class MainTextExtractor:
    model: LinearChainCRF

    @classmethod
    def fit(
        cls,
        labelled: DataFrame,
        max_pages: int = MAX_PAGES,
        max_blocks: int = MAX_TRAINING_BLOCKS,
    ) -> MainTextExtractor:
        """Train on the ``html`` and ``main_text`` columns, where ``main_text`` has one block per line.

        Samples up to ``max_pages`` pages by hash, then skips those with more than ``max_blocks``
        blocks. Rows with a null in either column are ignored.
        """

        def featurize_batch(batch: pa.RecordBatch) -> Sequence:
            pages = zip(batch["html"].to_pylist(), batch["main_text"].to_pylist())
            return batch["lot"], *zip(
                *(build_labelled_sequence(*page, max_blocks) for page in pages)
            )

        columns = ("html", "main_text")
        valid_pages = (
            labelled.select(*columns)
            .dropna()
            .select(*map(valid_text, columns))
            .toDF(*columns)
        )
        sampled = sample_by_hash(valid_pages, max_pages, *columns)
        schema = "lot long, features array<array<string>>, ties array<int>, labels array<boolean>"
        table = (
            map_slices(sampled, "html", featurize_batch, schema)
            .toArrow()
            .sort_by("lot")
        )
        sequences = (
            LabelledSequence(**row) for row in table.drop_columns("lot").to_pylist()
        )
        return cls(LinearChainCRF.fit(sequences, _NUM_TRANSITION_TYPES))

    @classmethod
    def bootstrap(
        cls, pages: DataFrame, max_pages: int = 200, num_layouts: int = 600
    ) -> MainTextExtractor:
        """Train without manual labels.

        Uses ``num_layouts`` synthetic pages, plus up to ``max_pages`` rows of ``pages`` that are
        weakly labelled from the text in their ``article`` element.
        """

        def extract_weak_labels(html_batch: pa.Array) -> list[str | None]:
            return [
                "\n".join(_extract_article_blocks(html)) or None
                for html in html_batch.to_pylist()
            ]

        candidates = pages.select("html").filter(col("html").contains("<article"))
        weakly_labelled = sample_by_hash(candidates, max_pages, "html").select(
            "html",
            make_text_udf(extract_weak_labels, "string")("html").alias("main_text"),
        )
        synthetic = create_small_df(
            pages.sparkSession,
            generate_layout_examples(num_layouts),
            weakly_labelled.schema,
        )
        return cls.fit(
            materialize_and_cleanup(weakly_labelled.unionByName(synthetic)),
            max_pages + num_layouts,
        )

    def main_text(self, html: Column | str) -> Column:
        """Return the main-text blocks of an HTML column in document order, joined by single spaces.

        Null, empty and textless pages return an empty string. Malformed markup is parsed on a
        best-effort basis.
        """
        extract = partial(extract_page, self.model)
        return make_text_udf(
            lambda html_batch: [*map(extract, html_batch.to_pylist())], "string"
        )(html)


def extract_page(model: LinearChainCRF, html: str) -> str:
    blocks = extract_leaf_blocks(html)
    labels = model.decode(extract_block_features(blocks), get_transition_types(blocks))
    return " ".join(block.text for block, is_main in zip(blocks, labels) if is_main)


def build_labelled_sequence(
    html: str, main_text: str, max_blocks: int = MAX_TRAINING_BLOCKS
) -> LabelledSequence:
    """Build a training example by aligning a page's blocks with the lines of its main text."""
    blocks = extract_leaf_blocks(html)
    if len(blocks) > max_blocks:
        return LabelledSequence([], [], [])
    lines = [" ".join(line.split()) for line in main_text.split("\n")]
    matcher = SequenceMatcher(
        None, [block.text for block in blocks], lines, autojunk=False
    )
    labels = [False] * len(blocks)
    for start, _, size in matcher.get_matching_blocks():
        labels[start : start + size] = [True] * size
    return LabelledSequence(
        extract_block_features(blocks), get_transition_types(blocks), labels
    )


def _extract_article_blocks(html: str) -> list[str]:
    """Return the article's non-boilerplate block texts, or [] unless there is exactly one article."""
    if html.count("<article") != 1:
        return []
    article_blocks = (
        block for block in extract_leaf_blocks(html) if "article" in block.element.tags
    )
    return [block.text for block in article_blocks if not block.element.is_furniture]

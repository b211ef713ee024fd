"""An exact edit-distance self-join that does not compare all pairs."""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    col,
    concat,
    explode,
    flatten,
    floor,
    greatest,
    levenshtein,
    lit,
    overlay,
    sequence,
    substring,
    transform,
    when,
    xxhash64,
)

# Strings up to this length are matched by their deletion variants, longer ones by their segments.
SHORT_TEXT_LENGTH = 40


def _deletion_variants(text: Column, max_edits: int) -> Column:
    """Return all variants of ``text`` with up to ``max_edits`` characters deleted.

    Two strings within that edit distance share at least one variant.
    """

    def delete_one_char(variant: Column) -> Column:
        return transform(
            sequence(lit(1), F.length(variant) + 1),
            lambda pos: overlay(variant, lit(""), pos, 1),
        )

    variants = array(text)
    for _ in range(max_edits):
        variants = array_distinct(flatten(transform(variants, delete_one_char)))
    return variants


def _segments(text: Column, max_edits: int) -> Column:
    """Return substrings such that two strings within ``max_edits`` share at least one.

    If the shorter string is split into ``max_edits + 1`` equal segments, at least one is unaffected
    by the edits and appears in the other string, shifted by at most ``max_edits`` positions.
    """
    segments = []
    for length_diff in range(max_edits + 1):
        width = floor((F.length(text) - length_diff) / (max_edits + 1)).cast("int")
        segments += [
            transform(
                sequence(index * width + 1 - max_edits, index * width + 1 + max_edits),
                _substring_extractor(text, width),
            )
            for index in range(max_edits + 1)
        ]
    return array_distinct(concat(*segments))


def _substring_extractor(text: Column, width: Column) -> Callable[[Column], Column]:
    return lambda start: substring(text, greatest(start, lit(1)), width)


def find_similar_text_pairs(
    rows: DataFrame, blocking_cols: Sequence[str], column: str, max_edits: int
) -> DataFrame:
    """Find pairs of distinct ``column`` values in the same block within ``max_edits`` edits.

    Returns the blocking columns, ``column``, ``other`` and ``distance``, once in each direction.
    Strings are compared only if they share a signature, so even a very large block is spread over
    many small groups.
    """
    text = col(column)
    length = F.length(column)
    empty_array = array().cast("array<string>")
    signatures = concat(
        when(
            length <= SHORT_TEXT_LENGTH + max_edits, _deletion_variants(text, max_edits)
        ).otherwise(empty_array),
        when(length > SHORT_TEXT_LENGTH, _segments(text, max_edits)).otherwise(
            empty_array
        ),
    )
    signatures_df = (
        rows.select(*blocking_cols, column)
        .distinct()
        .withColumn("signature", explode(signatures))
    )
    # Hashes are compact and fast to sort. A collision only adds a candidate for the distance check.
    signatures_df = signatures_df.withColumn(
        "signature", xxhash64(*blocking_cols, "signature")
    )
    # Force a sort-merge join: the planner ignores the fan-out of explode and would broadcast.
    other_df = signatures_df.withColumnRenamed(column, "other").hint("merge")
    return (
        signatures_df.join(other_df, ["signature", *blocking_cols])
        .select(
            *blocking_cols,
            column,
            "other",
            levenshtein(text, "other", max_edits).alias("distance"),
        )
        .filter((text != col("other")) & (col("distance") > 0))
        .distinct()
    )

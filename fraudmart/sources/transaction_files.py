"""Parse the daily transaction files: semicolon-delimited text with a header and decimal commas.

Spark's CSV reader maps columns by position across all files, provides no line numbers and reads
``10,50`` as 1050. This module therefore splits the lines itself and maps each file's columns using
that file's own header.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array_contains,
    array_position,
    coalesce,
    col,
    get,
    isnotnull,
    isnull,
    size,
    struct,
    when,
)

from fraudmart import schemas
from fraudmart.functions.parsing import parse_amount, parse_time, split_fields
from fraudmart.functions.values import all_of, first_match, exceeds_max_length
from fraudmart.operators.frames import having, with_columns_no_pushdown
from fraudmart.operators.skew import broadcast_if_small
from fraudmart.sources.landing import parse_file_date

# Maps transaction file fields to warehouse column names.
FIELD_TO_COLUMN = {
    "transaction_id": "trans_id",
    "transaction_date": "trans_date",
    "amount": "amt",
    "card_num": "card_num",
    "oper_type": "oper_type",
    "oper_result": "oper_result",
    "terminal": "terminal",
}


def _parse_headers(lines_df: DataFrame) -> DataFrame:
    """Return the file date and 1-based field positions for each file with a valid header."""
    headers_df = lines_df.filter(col("line_no") == 1)
    names = col("names")
    has_all_fields = all_of(array_contains(names, field) for field in FIELD_TO_COLUMN)
    positions = [
        array_position(names, field).cast("int").alias(column)
        for field, column in FIELD_TO_COLUMN.items()
    ]
    return (
        with_columns_no_pushdown(headers_df, {"names": split_fields(col("line_text"))})
        .filter(has_all_fields & (size(names) == len(FIELD_TO_COLUMN)))
        .select(
            "folder",
            "file_name",
            parse_file_date("transactions").alias("file_dt"),
            struct(*positions).alias("places"),
        )
    )


def validate_lines(lines_df: DataFrame) -> DataFrame:
    """Parse and validate every non-empty data line of the transaction files in ``lines_df``.

    ``reason`` is null for valid lines. Otherwise it names the first failed check, in the order
    ``header``, ``field_count``, ``time``, ``amount`` and ``length``. Empty fields are valid nulls.
    """
    split_df = (
        lines_df.filter((col("line_no") > 1) & (col("line_text") != ""))
        .withColumn("fields", split_fields(col("line_text")))
        .join(
            broadcast_if_small(_parse_headers(lines_df)),
            ["folder", "file_name"],
            "left",
        )
    )
    mapped_df = with_columns_no_pushdown(
        split_df,
        {
            **{name: _extract_field(name) for name in FIELD_TO_COLUMN.values()},
            # The file name is parsed per line only for files without a valid header.
            "update_dt": coalesce("file_dt", parse_file_date("transactions")),
        },
    ).withColumnsRenamed({"trans_date": "time_text", "amt": "amount_text"})
    typed_df = with_columns_no_pushdown(
        mapped_df,
        {
            "trans_date": parse_time(col("time_text")),
            "amt": parse_amount(col("amount_text")),
        },
    )
    reason = first_match(
        [
            ("header", isnull("places")),
            ("field_count", size("fields") != len(FIELD_TO_COLUMN)),
            ("time", isnotnull("time_text") & isnull("trans_date")),
            ("amount", isnotnull("amount_text") & isnull("amt")),
            ("length", exceeds_max_length(FIELD_TO_COLUMN.values())),
        ]
    )
    return having(typed_df, "update_dt").select(
        *schemas.STAGED_TRANSACTIONS.names, "line_text", reason.alias("reason")
    )


def _extract_field(name: str) -> Column:
    text = get("fields", col(f"places.{name}") - 1)
    return when(text != "", text)


def get_valid_rows(validated_df: DataFrame) -> DataFrame:
    """Return the typed rows of the lines that passed ``validate_lines``."""
    return validated_df.filter(isnull("reason")).select(
        *schemas.STAGED_TRANSACTIONS.names
    )


def get_rejected_lines(validated_df: DataFrame) -> DataFrame:
    """Return the raw text, location and rejection reason of lines that failed ``validate_lines``."""
    return having(validated_df, "reason").select(*schemas.REJECTED_LINES.names)

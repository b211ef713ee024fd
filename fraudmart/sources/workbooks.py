"""Decode terminal and blacklist workbooks in parallel, then convert the cell types in Spark."""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from datetime import date
from typing import NamedTuple

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, date_add, datediff, when
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import ArrayType

from fraudmart import schemas
from fraudmart.functions.parsing import parse_date
from fraudmart.functions.times import any_day
from fraudmart.operators.frames import having
from fraudmart.runtime import materialize
from fraudmart.schemas import BOOLEAN, INT, TERMINALS, TEXT
from fraudmart.sources import xlsx
from fraudmart.sources.landing import filter_by_feed

cloudpickle.register_pickle_by_value(xlsx)

# Epochs (serial day 0) of Excel's 1900 and 1904 date systems.
EPOCH_1900 = date(1899, 12, 30)
EPOCH_1904 = date(1904, 1, 1)

_DECODED_SCHEMA = schemas.schema(
    schemas.REJECTED_WORKBOOKS,
    row_no=INT,
    cells=ArrayType(schemas.schema(value=TEXT, is_number=BOOLEAN)),
    dates_from_1904=BOOLEAN,
)


class ParsedSheets(NamedTuple):
    """Typed rows from valid workbooks, and rejected workbooks with their rejection reason."""

    rows: DataFrame
    rejected: DataFrame


def read_terminal_workbooks(files_df: DataFrame) -> ParsedSheets:
    """Read terminal snapshots from the ``terminals_DDMMYYYY.xlsx`` files in ``files_df``."""
    names = TERMINALS.columns.names
    decoded_df = _decode_workbooks(filter_by_feed(files_df, "terminals"), names)
    return _to_parsed_sheets(
        decoded_df,
        [col("cells")[i]["value"].alias(name) for i, name in enumerate(names)],
    )


def read_blacklist_workbooks(files_df: DataFrame) -> ParsedSheets:
    """Read blacklisted passports from the ``passport_blacklist_DDMMYYYY.xlsx`` files in ``files_df``."""
    decoded_df = _decode_workbooks(
        filter_by_feed(files_df, "passport_blacklist"), ["date", "passport"]
    )
    date_cell = col("cells")[0]
    passport_cell = col("cells")[1]
    return _to_parsed_sheets(
        decoded_df,
        [
            passport_cell["value"].alias("passport_num"),
            _parse_cell_date(date_cell).alias("entry_dt"),
        ],
    )


def _decode_workbooks(files_df: DataFrame, column_names: Sequence[str]) -> DataFrame:
    """Decode each workbook once, materializing both data rows and rejection reasons."""
    arrow_schema = to_arrow_schema(_DECODED_SCHEMA)

    def decode_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for index in range(batch.num_rows):
                (file,) = batch.slice(index, 1).to_pylist()
                records = xlsx.read_sheet(file.pop("file_bytes"), column_names)
                yield pa.RecordBatch.from_pylist(
                    [file | row for row in records], arrow_schema
                )

    # Repartition first: decoding costs far more than shuffling the compressed bytes.
    return materialize(
        files_df.repartition("folder", "file_name").mapInArrow(
            decode_batches, _DECODED_SCHEMA
        )
    )


def _to_parsed_sheets(decoded_df: DataFrame, columns: Sequence[Column]) -> ParsedSheets:
    return ParsedSheets(
        having(decoded_df, "row_no").select("folder", "update_dt", "row_no", *columns),
        having(decoded_df, "reason").select(*schemas.REJECTED_WORKBOOKS.names),
    )


def _parse_cell_date(cell: Column) -> Column:
    """Parse an Excel serial number or ISO string as a date; return null for anything else."""
    epoch = when(col("dates_from_1904"), EPOCH_1904).otherwise(EPOCH_1900)
    serial = cell["value"].try_cast("double").try_cast("int")
    is_in_range = serial.between(
        datediff(any_day(date.min), epoch), datediff(any_day(date.max), epoch)
    )
    serial_date = when(is_in_range, date_add(epoch, serial))
    return when(cell["is_number"], serial_date).otherwise(parse_date(cell["value"]))

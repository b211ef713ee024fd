"""Builders for small bank test datasets. All people, documents and numbers in the tests are fictitious."""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from datetime import date, datetime
from decimal import Decimal
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema

from fraudmart import schemas
from fraudmart.schemas import DATE, OPEN_END_DATE, schema
from fraudmart.sources.tables import EXTRACT_TABLES, HISTORY_TABLES

DEFAULT_START_DATE = date(2020, 1, 1)
HEADER = (
    "transaction_id;transaction_date;amount;card_num;oper_type;oper_result;terminal"
)

TABLE_SCHEMAS = {
    "stored_transactions": schemas.LABELLED_TRANSACTIONS,
    **{name: dimension.history_schema for dimension, name in HISTORY_TABLES.items()},
    **{
        name: schema(schemas.SOURCE_TABLES[dimension], update_dt=DATE)
        for dimension, name in EXTRACT_TABLES.items()
    },
    "terminal_sheets": schemas.TERMINALS.snapshot_schema,
    "blacklist_sheets": schemas.BLACKLIST_SHEETS,
    "transaction_lines": schemas.LINES,
    "branch_workbooks": schemas.WORKBOOKS,
}


def write_bank_tables(folder: Path, **tables: Iterable[Sequence]) -> str:
    """Write every bank table to ``folder`` as Parquet; omitted tables are written empty."""
    folder.mkdir(parents=True, exist_ok=True)
    for name, rows in {**dict.fromkeys(TABLE_SCHEMAS, ()), **tables}.items():
        table_schema = TABLE_SCHEMAS[name]
        records = [dict(zip(table_schema.names, row, strict=True)) for row in rows]
        table = pa.Table.from_pylist(records, to_arrow_schema(table_schema))
        pq.write_table(table, folder / f"{name}.parquet")
    return str(folder)


def day(text: str) -> date:
    """Parse ``MM-DD`` as a date in 2024."""
    return date.fromisoformat(f"2024-{text}")


def time(text: str) -> datetime:
    """Parse ``MM-DD HH:MM``, with optional seconds, as a timestamp in 2024."""
    return datetime.fromisoformat(f"2024-{text}")


def make_transaction(
    trans_id,
    timestamp,
    card="K",
    terminal="T",
    amt=100,
    result="SUCCESS",
    loaded=None,
    verdict=None,
) -> tuple:
    """Build a stored payment row. The load date defaults to the transaction date."""
    event_time = time(timestamp)
    amount = None if amt is None else Decimal(amt)
    update_dt = day(loaded) if loaded else event_time.date()
    return (
        trans_id,
        event_time,
        amount,
        card,
        "PAYMENT",
        result,
        terminal,
        update_dt,
        verdict,
    )


def make_guessing_chain(
    card, timestamps, amounts=(400, 300, 200, 100), results="RRRS", loaded=None
) -> list[tuple]:
    """Build consecutive card transactions, by default three rejects then a success, with decreasing amounts."""
    result_names = {"R": "REJECT", "S": "SUCCESS"}
    return [
        make_transaction(
            f"{card} {i}",
            timestamp,
            card,
            amt=amount,
            result=result_names[result],
            loaded=loaded,
        )
        for i, (timestamp, amount, result) in enumerate(
            zip(timestamps, amounts, results, strict=True), 1
        )
    ]


def make_history_row(
    *values, start=DEFAULT_START_DATE, end=OPEN_END_DATE, deleted=False
) -> tuple:
    """Build an SCD2 history row, by default active and open-ended from ``DEFAULT_START_DATE``."""
    return (*values, start, end, "1" if deleted else "0")


def client(
    client_id, passport=None, valid_to=None, phone=None, patronymic="P", last="L"
) -> tuple:
    """Build the key and attribute values of a client row."""
    return (
        client_id,
        last,
        "F",
        patronymic,
        date(1980, 1, 1),
        passport,
        valid_to,
        phone,
    )


def make_file_lines(folder: str, file_name: str, *lines: str) -> list[tuple]:
    return [
        (folder, file_name, line_number, line)
        for line_number, line in enumerate(lines, 1)
    ]

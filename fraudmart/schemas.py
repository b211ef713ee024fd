"""Schemas for all feeds and tables, and definitions of the four dimensions."""

from __future__ import annotations

from dataclasses import dataclass
from datetime import date

from pyspark.sql.types import (
    BinaryType,
    BooleanType,
    DataType,
    DateType,
    DecimalType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

# Sentinel end_dt for an open (current) version.
OPEN_END_DATE = date(2999, 12, 31)
# Initial load watermark for a feed that has never been loaded.
MIN_DATE = date(1800, 1, 1)

# Values of deleted_flg.
NOT_DELETED = "0"
DELETED = "1"

# Values of oper_result used by the fraud rules.
SUCCESS = "SUCCESS"
REJECT = "REJECT"

# Maximum length of each string column, in characters.
COLUMN_WIDTHS = {
    "client_id": 20,
    "last_name": 40,
    "first_name": 20,
    "patronymic": 20,
    "passport_num": 15,
    "phone": 20,
    "account_num": 40,
    "client": 20,
    "card_num": 25,
    "terminal_id": 10,
    "terminal_type": 10,
    "terminal_city": 30,
    "terminal_address": 100,
    "trans_id": 20,
    "oper_type": 20,
    "oper_result": 20,
    "terminal": 20,
}

TEXT = StringType()
DATE = DateType()
TIMESTAMP = TimestampNTZType()
INT = IntegerType()
LONG = LongType()
DOUBLE = DoubleType()
BOOLEAN = BooleanType()
BINARY = BinaryType()
AMOUNT = DecimalType(14, 2)
AMOUNT_TOTAL = DecimalType(24, 2)


def schema(*bases: StructType, **columns: DataType) -> StructType:
    """Build a schema from the fields of ``bases`` followed by ``columns`` as nullable fields."""
    base_fields = [field for base in bases for field in base.fields]
    return StructType(
        base_fields + [StructField(name, dtype) for name, dtype in columns.items()]
    )


OPERATION = schema(
    trans_id=TEXT,
    trans_date=TIMESTAMP,
    amt=AMOUNT,
    card_num=TEXT,
    oper_type=TEXT,
    oper_result=TEXT,
    terminal=TEXT,
)
TRANSACTIONS = schema(OPERATION, update_dt=DATE)
LABELLED_TRANSACTIONS = schema(TRANSACTIONS, fraud_verdict=BOOLEAN)

FILE = schema(folder=TEXT, file_name=TEXT)
WORKBOOKS = schema(FILE, file_bytes=BINARY)
LINE_LOCATION = schema(FILE, line_no=LONG)
LINES = schema(LINE_LOCATION, line_text=TEXT)
STAGED_TRANSACTIONS = schema(LINE_LOCATION, TRANSACTIONS)

BLACKLIST_SHEETS = schema(passport=TEXT, entry_dt=DATE, update_dt=DATE)
BLACKLIST = schema(passport_num=TEXT, entry_dt=DATE, update_dt=DATE)

REJECTED_LINES = schema(LINES, reason=TEXT, update_dt=DATE)
REJECTED_WORKBOOKS = schema(FILE, reason=TEXT, update_dt=DATE)
REJECTED_SNAPSHOT_ROWS = schema(
    entity_key=TEXT, record=TEXT, reason=TEXT, update_dt=DATE
)

FRAUD_MART = schema(
    event_dt=TIMESTAMP,
    passport=TEXT,
    fio=TEXT,
    phone=TEXT,
    event_type=TEXT,
    report_dt=DATE,
)
LOAD_MARKS = schema(entity=TEXT, max_update_dt=DATE)


@dataclass(frozen=True, eq=False)
class Dimension:
    """A dimension loaded from daily full snapshots and stored as SCD Type 2 history.

    Attributes:
        name: entity name used in load watermarks and audits.
        columns: schema with the business key first, followed by the attributes.
        untracked: attributes that are stored but excluded from change detection.
        has_create_dt: whether snapshots include each key's creation date in the source system.
    """

    name: str
    columns: StructType
    untracked: tuple[str, ...] = ()
    has_create_dt: bool = True

    @property
    def key(self) -> str:
        return self.columns.names[0]

    @property
    def attributes(self) -> list[str]:
        return self.columns.names[1:]

    @property
    def tracked(self) -> list[str]:
        return [name for name in self.attributes if name not in self.untracked]

    @property
    def history_schema(self) -> StructType:
        return schema(self.columns, start_dt=DATE, end_dt=DATE, deleted_flg=TEXT)

    @property
    def snapshot_schema(self) -> StructType:
        optional_columns = {"create_dt": DATE} if self.has_create_dt else {}
        return schema(self.columns, **optional_columns, update_dt=DATE)


CLIENTS = Dimension(
    "clients",
    schema(
        client_id=TEXT,
        last_name=TEXT,
        first_name=TEXT,
        patronymic=TEXT,
        date_of_birth=DATE,
        passport_num=TEXT,
        passport_valid_to=DATE,
        phone=TEXT,
    ),
    untracked=("date_of_birth",),
)
ACCOUNTS = Dimension("accounts", schema(account_num=TEXT, valid_to=DATE, client=TEXT))
CARDS = Dimension("cards", schema(card_num=TEXT, account_num=TEXT))
TERMINALS = Dimension(
    "terminals",
    schema(
        terminal_id=TEXT, terminal_type=TEXT, terminal_city=TEXT, terminal_address=TEXT
    ),
    has_create_dt=False,
)
DIMENSIONS = (CLIENTS, ACCOUNTS, CARDS, TERMINALS)

# Source schemas of the three dimensions extracted from the bank's operational database.
SOURCE_TABLES = {
    CLIENTS: schema(CLIENTS.columns, create_dt=DATE),
    ACCOUNTS: schema(account=TEXT, valid_to=DATE, client=TEXT, create_dt=DATE),
    CARDS: schema(card_num=TEXT, account=TEXT, create_dt=DATE),
}

# Key column for each of the six feeds. Each feed has its own load watermark.
ENTITY_KEYS = {
    **{dimension.name: dimension.key for dimension in DIMENSIONS},
    "transactions": "trans_id",
    "passports": "passport_num",
}

"""Jobs that ingest landed files into staging and load the two insert-only tables."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from fraudmart.runtime import run_concurrently, new_temp_path
from fraudmart.schemas import TERMINALS
from fraudmart.sources.landing import (
    list_delivery_days,
    add_file_status,
    filter_by_file_dates,
)
from fraudmart.sources.tables import DEFAULT_MARK, BankTables
from fraudmart.sources.transaction_files import (
    get_valid_rows,
    validate_lines,
    get_rejected_lines,
)
from fraudmart.sources.workbooks import (
    ParsedSheets,
    read_blacklist_workbooks,
    read_terminal_workbooks,
)
from fraudmart.warehouse import branches, loads
from fraudmart.warehouse.opening import open_warehouse
from fraudmart.warehouse.store import Warehouse
from fraudmart.warehouse.table import save


def pending_files(
    spark: SparkSession, data_dir: str, mark: date = DEFAULT_MARK
) -> DataFrame:
    """List landed files with their load status: ignored, loaded, next or waiting.

    Only file names are read. Use this to check why a file was skipped or what will be loaded next.
    """
    tables = BankTables(spark, data_dir)
    files_df = tables.transaction_lines().unionByName(
        tables.workbooks(), allowMissingColumns=True
    )
    return add_file_status(files_df, mark)


def transactions_file_ingest(
    spark: SparkSession, data_dir: str, out: str | None = None
) -> DataFrame:
    """Parse the valid lines of all transaction files into typed staging rows.

    Each row keeps its source folder, file name and line number, and ``update_dt`` is parsed from
    the file name. Text is not trimmed and lines are not deduplicated.
    """
    validated_df = validate_lines(BankTables(spark, data_dir).transaction_lines())
    output_dir = out or new_temp_path(spark, "ingest")
    return save(
        get_valid_rows(validated_df), f"{output_dir}/staging/transactions", replace=True
    )


def transactions_quarantine(
    spark: SparkSession, data_dir: str, out: str | None = None
) -> DataFrame:
    """Quarantine invalid transaction lines, unmodified and with their first validation error.

    Every non-empty data line is either ingested or quarantined, so no data is silently
    dropped.
    """
    validated_df = validate_lines(BankTables(spark, data_dir).transaction_lines())
    rejected_df = get_rejected_lines(validated_df).drop("update_dt")
    output_dir = out or new_temp_path(spark, "ingest")
    return save(rejected_df, f"{output_dir}/quarantine/transactions", replace=True)


def _stage_sheets(sheets: ParsedSheets, out: str | None, table_name: str) -> DataFrame:
    spark = sheets.rows.sparkSession
    output_dir = out or new_temp_path(spark, "ingest")
    staged_df, _ = run_concurrently(
        spark,
        [
            lambda: save(
                sheets.rows, f"{output_dir}/staging/{table_name}", replace=True
            ),
            lambda: save(
                sheets.rejected, f"{output_dir}/quarantine/{table_name}", replace=True
            ),
        ],
    )
    return staged_df


def terminals_workbook_ingest(
    spark: SparkSession, data_dir: str, out: str | None = None
) -> DataFrame:
    """Stage the rows of all terminal workbooks and quarantine unreadable workbooks."""
    sheets = read_terminal_workbooks(BankTables(spark, data_dir).workbooks())
    return _stage_sheets(sheets, out, "terminal_workbooks")


def blacklist_workbook_ingest(
    spark: SparkSession, data_dir: str, out: str | None = None
) -> DataFrame:
    """Stage all blacklist workbook rows with parsed dates and quarantine invalid workbooks."""
    sheets = read_blacklist_workbooks(BankTables(spark, data_dir).workbooks())
    return _stage_sheets(sheets, out, "blacklist_workbooks")


def transactions_load(
    spark: SparkSession,
    data_dir: str,
    out: str | None = None,
    mark: date = DEFAULT_MARK,
) -> DataFrame:
    """Append pending transactions whose ID is not yet loaded and return the appended rows."""
    tables = BankTables(spark, data_dir)
    warehouse = open_warehouse(
        tables, out or new_temp_path(spark, "warehouse"), mark, ["transactions"]
    )
    loads.load_transactions(warehouse, tables.transaction_lines())
    return warehouse.transactions_loaded_since(mark)


def transactions_indexed_load(
    spark: SparkSession,
    data_dir: str,
    out: str | None = None,
    mark: date = DEFAULT_MARK,
) -> DataFrame:
    """Index the fact table's IDs once, then load each pending day without shuffling stored IDs.

    Appends the same rows as ``transactions_load``. Prefer this job when loading one day at a time
    and a day's IDs are too large to broadcast.
    """
    tables = BankTables(spark, data_dir)
    lines_df = tables.transaction_lines()
    warehouse = open_warehouse(
        tables, out or new_temp_path(spark, "warehouse"), mark, ["transactions"]
    )
    for day in loads.get_pending_days(
        warehouse, "transactions", list_delivery_days(lines_df, "transactions")
    ):
        loads.load_transactions(
            warehouse,
            filter_by_file_dates(lines_df, "transactions", [day]),
            indexed=True,
        )
    return warehouse.transactions_loaded_since(mark)


def blacklist_load(
    spark: SparkSession, data_dir: str, out: str | None = None
) -> DataFrame:
    """Build a cumulative passport blacklist from source sheets that reset every month.

    The load is insert-only: each passport keeps the rows from the first sheet that lists it.
    """
    warehouse = Warehouse(spark, out or new_temp_path(spark, "warehouse"))
    loads.load_blacklist(warehouse, BankTables(spark, data_dir).blacklist())
    return warehouse.blacklist().select("passport_num", "entry_dt")


def branch_workbooks_load(
    spark: SparkSession,
    data_dir: str,
    out: str | None = None,
    mark: date = DEFAULT_MARK,
) -> DataFrame:
    """Load branch workbooks into the terminal history and blacklist, one day at a time.

    A workbook only updates its own branch's terminals, so a missing or corrupt workbook leaves
    existing data intact. Returns the union of both tables, tagged by ``entity``. Head office
    terminals have no folder.
    """
    tables = BankTables(spark, data_dir)
    warehouse_dir = out or new_temp_path(spark, "warehouse")
    warehouse = open_warehouse(
        tables, warehouse_dir, mark, [TERMINALS.name, "passports"]
    )
    branches.load_workbooks(warehouse, tables.workbooks())
    terminals_df = branches.terminal_history(warehouse).select(
        lit("terminals").alias("entity"), "*"
    )
    passports_df = (
        warehouse.blacklist().withColumn("entity", lit("passports")).drop("update_dt")
    )
    return terminals_df.unionByName(passports_df, allowMissingColumns=True)

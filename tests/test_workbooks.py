"""Tests that workbook values round-trip exactly, regardless of how the XLSX file encodes them."""

from collections import Counter
from datetime import date
from itertools import product

from fraudmart import schemas
from fraudmart.runtime import create_small_df
from fraudmart.sources.workbooks import (
    read_blacklist_workbooks,
    read_terminal_workbooks,
)
from tests.support.bank import day
from tests.support.compare import collect_multiset, collect_rows
from tests.support.workbook import RawCell, build_workbook

TERMINALS_FILENAME = "terminals_01032024.xlsx"
TERMINAL_COLUMNS = ("terminal_id", "terminal_type", "terminal_city", "terminal_address")


def test_terminal_workbook_round_trips_with_all_writer_options(spark):
    empty_cells = [None] * 25
    sheet = [
        (
            "terminal_city",
            "note",
            "terminal_id",
            "terminal_address",
            *empty_cells,
            "terminal_type",
        ),
        (" Аск ", "skipped", "007", 'ул. <А & "Б"> 🏧', *empty_cells, "POS"),
        (),
        (None, "only a note"),
        (None, None, 1234, "", *empty_cells, "ATM"),
        ("a_x000D_b _x005F_x0041_", None, RawCell("><v>1.2345E7</v>"), 1.5),
        ("Бовск", None, None, RawCell('t="e"><v>#N/A</v>')),
        (RawCell('t="str"><f>A7</f><v>Бовск</v>'),),
    ]
    expected = [
        (2, "007", "POS", " Аск ", 'ул. <А & "Б"> 🏧'),
        (5, "1234", "ATM", None, None),
        (6, "12345000", None, "a\rb _x0041_", "1.5"),
        (7, None, None, "Бовск", None),
        (8, None, None, "Бовск", None),
    ]
    writer_options = [
        dict(zip(["shared", "formatted", "addressed"], flags))
        for flags in product([True, False], repeat=3)
    ]
    files = [
        (str(options), TERMINALS_FILENAME, build_workbook(sheet, **options))
        for options in writer_options
    ]
    result = read_terminal_workbooks(create_small_df(spark, files, schemas.WORKBOOKS))
    assert collect_multiset(result.rows) == Counter(
        (str(options), day("03-01"), *row)
        for options in writer_options
        for row in expected
    )
    assert result.rejected.isEmpty()


def test_blacklist_dates_parse_in_1900_and_1904_date_systems(spark):
    date_cells = [
        45311,
        45311.99,
        "2024-01-20",
        "2024-02-30",
        "45311",
        "20.01.2024",
        1e12,
        None,
    ]
    sheet = [("passport", "date"), *enumerate(date_cells), (None, 1)]
    files = [
        (
            str(use_1904),
            "passport_blacklist_01032024.xlsx",
            build_workbook(sheet, dates_from_1904=use_1904),
        )
        for use_1904 in (False, True)
    ]
    blacklist_df = read_blacklist_workbooks(
        create_small_df(spark, files, schemas.WORKBOOKS)
    ).rows
    actual = sorted(
        collect_rows(blacklist_df, "folder", "row_no", "entry_dt", "passport_num")
    )
    null_dates = [None] * 5
    assert [row[2] for row in actual] == [
        *[day("01-20"), day("01-20"), day("01-20"), *null_dates, date(1899, 12, 31)],
        *[
            date(2028, 1, 21),
            date(2028, 1, 21),
            day("01-20"),
            *null_dates,
            date(1904, 1, 2),
        ],
    ]
    assert [row[3] for row in actual] == [*"01234567", None] * 2


def test_malformed_workbooks_are_rejected_without_failing_the_read(spark):
    # The malformed files below are corrupted intentionally.
    valid_workbook = build_workbook([TERMINAL_COLUMNS, ("T1",)])
    content_by_folder = {
        "good": valid_workbook,
        "header only": build_workbook([TERMINAL_COLUMNS]),
        "truncated": valid_workbook[: len(valid_workbook) // 2],
        "empty": b"",
        "broken halfway": build_workbook(
            [TERMINAL_COLUMNS, ("T1",), (RawCell("><v>1"),)]
        ),
        "unknown string": build_workbook(
            [TERMINAL_COLUMNS, ("T1",), (RawCell('t="s"><v>99</v>'),)]
        ),
        "column missing": build_workbook([TERMINAL_COLUMNS[:3], ("T1",)]),
        "header in row 2": build_workbook([(), TERMINAL_COLUMNS, ("T1",)]),
    }
    files = [
        (folder, TERMINALS_FILENAME, content)
        for folder, content in content_by_folder.items()
    ]
    files += [
        ("stray", name, valid_workbook)
        for name in (f"~${TERMINALS_FILENAME}", f"{TERMINALS_FILENAME}.backup")
    ]
    result = read_terminal_workbooks(create_small_df(spark, files, schemas.WORKBOOKS))
    assert collect_rows(result.rows, "folder", "terminal_id") == [("good", "T1")]
    assert dict(collect_rows(result.rejected, "folder", "reason")) == {
        **dict.fromkeys(
            ["truncated", "empty", "broken halfway", "unknown string"], "unreadable"
        ),
        **dict.fromkeys(["column missing", "header in row 2"], "header"),
    }

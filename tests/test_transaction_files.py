"""Tests for transaction files: value parsing, header-based column mapping and reading from disk."""

from collections import Counter
from datetime import date
from decimal import Decimal

import pytest
from pyspark.sql.functions import col, spark_partition_id

from fraudmart import schemas
from fraudmart.functions import parsing
from fraudmart.operators import skew
from fraudmart.runtime import create_small_df
from fraudmart.sources import landing
from fraudmart.sources.transaction_files import (
    get_valid_rows,
    validate_lines,
    get_rejected_lines,
)
from tests.support.bank import HEADER, day, make_file_lines, time
from tests.support.compare import collect_multiset, collect_rows
from tests.support.session import settings

# The malformed values in this file are synthetic test data.
PARSER_CASES = {
    parsing.parse_amount: {
        "10,50": Decimal("10.50"),
        "007.5": Decimal("7.50"),
        "-0,005": Decimal("-0.01"),
        "1,0049999999999999999999999999999999999999999": Decimal("1.00"),
        "999999999999,994": Decimal("999999999999.99"),
        **dict.fromkeys(
            ["999999999999,995", "9" * 50, "1,", ",5", "+1", "1e3", " 1", "1\n", "١"]
        ),
    },
    parsing.parse_time: {
        "2024-03-01 20:18:41": time("03-01 20:18:41"),
        "2024-03-01 20:18:41.4999999999": time("03-01 20:18:41"),
        "2024-02-29 23:59:59.5": time("03-01 00:00"),
        **dict.fromkeys(
            ["2024-02-30 10:00:00", "2024-03-01 24:00:00", "2024-03-01 10:00:60"]
        ),
        **dict.fromkeys(
            ["2024-03-01", "2024-03-01T10:00:00", "2024-03-01 10:00:00.", "2024-3-1"]
        ),
    },
    parsing.parse_day_first_date: {
        "29022024": date(2024, 2, 29),
        **dict.fromkeys(["29022023", "01132024", "01010000", "1032024", ""]),
    },
    parsing.split_fields: {
        '"a";b;"";': ["a", "b", "", ""],
        '"a;b"': ['"a', 'b"'],
        '";x"y";""z""': ['"', 'x"y"', '"z"'],
    },
}


@pytest.mark.parametrize("parse", PARSER_CASES, ids=lambda parse: parse.__name__)
def test_parsers_return_expected_values(spark, parse):
    input_df = create_small_df(
        spark, zip(PARSER_CASES[parse]), schemas.schema(text=schemas.TEXT)
    )
    assert (
        dict(collect_rows(input_df.select("text", parse(col("text")))))
        == PARSER_CASES[parse]
    )


@pytest.mark.parametrize("broadcast_limit", [skew.MAX_BROADCAST_ROWS, 0])
def test_columns_are_mapped_by_each_files_header(spark, monkeypatch, broadcast_limit):
    monkeypatch.setattr(skew, "MAX_BROADCAST_ROWS", broadcast_limit)
    file_name = "transactions_01032024.txt"
    valid_line = "007;2024-03-01 10:00:00;10,50;K ;;SUCCESS;T"

    def reverse_fields(line):
        return ";".join(reversed(line.split(";")))

    malformed_lines = [
        valid_line + ";",
        HEADER,
        valid_line.replace("10,50", "ten"),
        valid_line + "T" * 20,
    ]
    lines = [
        *make_file_lines("a", file_name, HEADER, valid_line, "", *malformed_lines),
        *make_file_lines(
            "b", file_name, reverse_fields(HEADER), reverse_fields(valid_line)
        ),
        *make_file_lines("c", file_name, HEADER.replace("amount", "sum"), valid_line),
        *make_file_lines("a", file_name + ".backup", HEADER, valid_line, "junk"),
    ]
    validated_df = validate_lines(create_small_df(spark, lines, schemas.LINES))
    expected_values = (
        "007",
        time("03-01 10:00"),
        Decimal("10.50"),
        "K ",
        None,
        "SUCCESS",
        "T",
        day("03-01"),
    )
    assert collect_multiset(get_valid_rows(validated_df)) == Counter(
        (folder, file_name, 2, *expected_values) for folder in "ab"
    )
    assert sorted(
        collect_rows(get_rejected_lines(validated_df), "folder", "line_no", "reason")
    ) == [
        ("a", 4, "field_count"),
        ("a", 5, "time"),
        ("a", 6, "amount"),
        ("a", 7, "length"),
        ("c", 2, "header"),
    ]


def test_line_numbers_are_preserved_when_file_spans_partitions(spark, tmp_path):
    lines = ["" if i % 50 == 7 else f"строка {i}" for i in range(2000)]
    expected = Counter()
    for folder, line_ending, bom in [
        ("plain", "\n", ""),
        ("odd [1] +%20", "\r\n", "﻿"),
    ]:
        (tmp_path / folder).mkdir()
        (tmp_path / folder / "file.txt").write_bytes(
            (bom + line_ending.join(lines)).encode()
        )
        expected.update(
            make_file_lines(f"file:{tmp_path / folder}", "file.txt", *lines)
        )
    paths = [file.path for file in landing.list_files(spark, str(tmp_path)).collect()]
    with settings(spark, {"spark.sql.files.maxPartitionBytes": "4k"}):
        lines_df = landing.read_lines(spark, paths)
        assert lines_df.select(spark_partition_id()).distinct().count() > 10
        assert collect_multiset(lines_df) == expected


def test_delivery_days_are_sorted_by_date_not_file_name(spark):
    file_rows = [
        ("a", f"transactions_{file_date}.txt")
        for file_date in ("01042024", "31032024", "30032024")
    ]
    files_df = create_small_df(spark, file_rows, schemas.FILE)
    delivery_days = landing.list_delivery_days(files_df, "transactions")
    assert delivery_days == [day("03-30"), day("03-31"), day("04-01")]
    assert dict(
        collect_rows(
            landing.add_file_status(files_df, day("03-30")), "file_dt", "status"
        )
    ) == {
        day("03-30"): "loaded",
        day("03-31"): "next",
        day("04-01"): "waiting",
    }

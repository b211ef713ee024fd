"""Strict parsers for raw input strings. Each returns null for an invalid value.

Spark's casts are too lenient for financial data: they trim whitespace and accept exponents and
partial dates. Each value must therefore also match the exact format specified for the feed.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import lit, regexp_replace, replace, split, substring, when

from fraudmart.functions.times import seconds_interval
from fraudmart.schemas import AMOUNT, DATE, TIMESTAMP

_DATE_PATTERN = r"(?!0000)\d{4}-\d\d-\d\d"
_TIMESTAMP_PATTERN = _DATE_PATTERN + r" \d\d:\d\d:\d\d(?:\.\d+)?"
_AMOUNT_PATTERN = r"-?\d+(?:[.,]\d+)?"
_WHOLE_SECONDS_LENGTH = len("yyyy-MM-dd HH:mm:ss")


def _matches_pattern(text: Column, pattern: str) -> Column:
    return text.rlike(rf"\A{pattern}\z")


def parse_date(text: Column) -> Column:
    """Parse a ``yyyy-MM-dd`` date."""
    return when(_matches_pattern(text, _DATE_PATTERN), text.try_cast(DATE))


def parse_day_first_date(digits: Column) -> Column:
    """Parse a ``DDMMYYYY`` date, the format used in file names."""
    iso_date = regexp_replace(digits, r"(\d\d)(\d\d)(\d{4})", "$3-$2-$1")
    return when(
        _matches_pattern(digits, r"\d{4}(?!0000)\d{4}"), iso_date.try_cast(DATE)
    )


def parse_time(text: Column) -> Column:
    """Parse a ``yyyy-MM-dd HH:mm:ss`` timestamp, rounding fractional seconds half up."""
    truncated = substring(text, 1, _WHOLE_SECONDS_LENGTH).try_cast(TIMESTAMP)
    tenths = substring(text, _WHOLE_SECONDS_LENGTH + 2, 1)
    rounded = when(tenths >= "5", truncated + seconds_interval(1)).otherwise(truncated)
    return when(_matches_pattern(text, _TIMESTAMP_PATTERN), rounded)


def parse_amount(text: Column) -> Column:
    """Parse an amount with a decimal comma or point, rounding half away from zero to cents."""
    return when(
        _matches_pattern(text, _AMOUNT_PATTERN),
        replace(text, lit(","), lit(".")).try_cast(AMOUNT),
    )


def split_fields(line: Column) -> Column:
    """Split a line on ``;``, stripping quotes that enclose an entire field."""
    unquoted = regexp_replace(line, r'(?<![^;])"([^;]*)"(?![^;])', "$1")
    return split(when(line.contains('"'), unquoted).otherwise(line), ";")

"""Column expressions for conditions, keys, names and monetary amounts."""

from __future__ import annotations

import operator
from collections.abc import Iterable
from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    coalesce,
    col,
    concat,
    length,
    lit,
    when,
)

from fraudmart.schemas import AMOUNT_TOTAL, COLUMN_WIDTHS


def all_of(conditions: Iterable[Column]) -> Column:
    """Combine one or more conditions with AND."""
    return reduce(operator.and_, conditions)


def any_of(conditions: Iterable[Column]) -> Column:
    """Combine one or more conditions with OR."""
    return reduce(operator.or_, conditions)


def is_true(condition: Column) -> Column:
    """Return the condition with null treated as false."""
    return coalesce(condition, lit(False))


def first_match(cases: Iterable[tuple[str, Column]]) -> Column:
    """Return the label of the first true condition, or null. Null conditions are skipped."""
    (label, condition), *remaining = cases
    result = when(condition, label)
    for label, condition in remaining:
        result = result.when(condition, label)
    return result


def all_matches(cases: Iterable[tuple[str, Column]]) -> Column:
    """Return an array of the labels of all true conditions."""
    return array_compact(array(*[when(condition, label) for label, condition in cases]))


def has_value(column: str) -> Column:
    """Check that a string column is neither null nor empty. The result is never null."""
    return col(column).isNotNull() & (col(column) != "")


def exceeds_max_length(columns: Iterable[str]) -> Column:
    """Check whether any of the string columns exceeds its warehouse column width."""
    return is_true(
        any_of(
            length(name) > COLUMN_WIDTHS[name]
            for name in columns
            if name in COLUMN_WIDTHS
        )
    )


def full_name() -> Column:
    """Concatenate last name, first name and patronymic. The result is null if any part is null."""
    return concat("last_name", lit(" "), "first_name", lit(" "), "patronymic")


def total_amount(amount: Column | str = "amt") -> Column:
    """Aggregate the exact sum of the non-null amounts, or 0 if there are none."""
    return coalesce(F.sum(amount), lit(0)).cast(AMOUNT_TOTAL)

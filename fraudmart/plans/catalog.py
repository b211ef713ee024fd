"""Registry of jobs by name, and the reference SQL that defines their expected results."""

from __future__ import annotations

import inspect
import re
from collections.abc import Callable
from importlib.resources import files

from pyspark.sql import DataFrame

from fraudmart.plans import (
    audits,
    cards,
    estimates,
    histories,
    ingest,
    investigations,
    learning,
    operations,
    reports,
    rules,
    streams,
)

_JOB_MODULES = (
    operations,
    ingest,
    histories,
    reports,
    rules,
    investigations,
    cards,
    audits,
    streams,
    estimates,
    learning,
)

JOBS: dict[str, Callable[..., DataFrame]] = {
    name: member
    for module in _JOB_MODULES
    for name, member in vars(module).items()
    if inspect.isfunction(member)
    and member.__module__ == module.__name__
    and name[0] != "_"
}

_SQL_DIR = files("fraudmart.plans") / "sql"


def has_reference_sql(name: str) -> bool:
    return (_SQL_DIR / f"{name}.sql").is_file()


def load_reference_sql(name: str) -> str:
    """Return a job's reference DuckDB query over the bank tables, written for clarity, not scale.

    In a SQL file, ``{{other}}`` expands to the query of another job or of ``shared/other.sql``, and
    ``{{other a b}}`` to that query with ``$1`` and ``$2`` replaced by ``a`` and ``b``.
    """
    return _expand_sql_template(name)


def _expand_sql_template(name: str, *arguments: str) -> str:
    sql_dir = _SQL_DIR if has_reference_sql(name) else _SQL_DIR / "shared"
    sql = (sql_dir / f"{name}.sql").read_text("utf-8")
    sql = re.sub(r"\$(\d)", lambda match: arguments[int(match[1]) - 1], sql)
    return re.sub(
        r"\{\{([^}]+)\}\}",
        lambda match: f"(\n{_expand_sql_template(*match[1].split())})",
        sql,
    )

"""Warehouse tables and the watermarks that control which rows are visible.

Parquet cannot be updated in place, so two conventions make every load idempotent:

* A mutable table consists of immutable *parts*. A new part is written alongside the existing ones
  and either replaces or extends them. The current list of parts is the table's *generation*.
* An append-only table gets one partition per load date. Partitions after its watermark are not read.

Watermarks and current generations are committed together in one small write at the end of an
update. A run that fails before the commit leaves the warehouse unchanged. Each entity supports
only one writer at a time.
"""

from __future__ import annotations

import posixpath
import uuid
from collections.abc import Callable, Iterator, Mapping, Sequence
from contextlib import contextmanager
from datetime import date
from functools import partial
from itertools import groupby, pairwise
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    create_map,
    explode,
    lit,
    split,
    struct,
)
from pyspark.sql.types import StructType

from fraudmart import schemas
from fraudmart.functions.times import any_day, transaction_day
from fraudmart.operators.frames import union_all
from fraudmart.operators.versions import ALL_TIME, DateRange, is_open
from fraudmart.runtime import (
    absolute_path,
    run_concurrently,
    path_exists,
    create_small_df,
)
from fraudmart.schemas import (
    DIMENSIONS,
    ENTITY_KEYS,
    LONG,
    MIN_DATE,
    TEXT,
    Dimension,
    schema,
)
from fraudmart.warehouse.table import Table

STORED_SCHEMAS = {
    **{dimension.name: dimension.history_schema for dimension in DIMENSIONS},
    "transactions": schemas.TRANSACTIONS,
    "passports": schemas.BLACKLIST,
}
STAGING_SCHEMAS = {
    **{dimension.name: dimension.snapshot_schema for dimension in DIMENSIONS},
    "transactions": schemas.STAGED_TRANSACTIONS,
    "passports": schemas.BLACKLIST,
    **{
        f"{dimension.name}_keys": schema(**{dimension.key: TEXT})
        for dimension in DIMENSIONS
    },
}
QUARANTINE_SCHEMAS = {
    **{dimension.name: schemas.REJECTED_SNAPSHOT_ROWS for dimension in DIMENSIONS},
    "transactions": schemas.REJECTED_LINES,
    "workbooks": schemas.REJECTED_WORKBOOKS,
}

# Late-arriving rows, appended after their day was closed. Watermarks do not filter them.
LATE_ROW_TABLES = {"transactions": "late_transactions", "passports": "late_passports"}

_PARTITIONED_FACT_SCHEMA = schema(schemas.TRANSACTIONS, trans_day=schemas.DATE)
_FACT_PARTITION_COLUMNS = ("update_dt", "trans_day")


class EntityState(NamedTuple):
    """An entity's watermark and generation at a point in time."""

    mark: date
    parts: tuple[str, ...]


class Warehouse:
    """A warehouse stored under ``root``, on any file system that Spark can write to."""

    def __init__(self, spark: SparkSession, root: str) -> None:
        self.spark = spark
        self.root = root
        self.loaded_transactions = self.table(
            "fact/transactions", _PARTITIONED_FACT_SCHEMA, *_FACT_PARTITION_COLUMNS
        )
        self.streamed_transactions = self.table(
            "fact/streamed_transactions",
            schema(_PARTITIONED_FACT_SCHEMA, batch_id=LONG),
            "batch_id",
            "trans_day",
        )
        self.loaded_passports = self.table(
            "fact/passports", schemas.BLACKLIST, "update_dt"
        )
        self.mart = self.table("fraud_mart", schemas.FRAUD_MART, "report_dt")
        self._log = self.table(
            "load_marks", schema(schemas.LOAD_MARKS, generation=TEXT, revision=LONG)
        )
        self._load_marks()

    def table(self, name: str, table_schema: StructType, *partition_by: str) -> Table:
        return Table(self.spark, f"{self.root}/{name}", table_schema, partition_by)

    def staging(self, name: str) -> Table:
        return self.table(f"staging/{name}", STAGING_SCHEMAS[name])

    def quarantine(self, name: str) -> Table:
        return self.table(f"quarantine/{name}", QUARANTINE_SCHEMAS[name], "update_dt")

    def mark(self, entity: str) -> date:
        """Return an entity's watermark, i.e. its latest load date."""
        return self._marks.get(entity, MIN_DATE)

    def entities(self) -> list[str]:
        """List the six feed tables and every auxiliary table with a watermark or a generation."""
        return sorted({*self._marks, *self._generations})

    def parts(self, entity: str) -> tuple[str, ...]:
        """Return the parts of an entity's current generation. Resolve them with ``path``."""
        return self._generations.get(entity, ())

    def path(self, part: str) -> str:
        """Resolve a part's path. Managed parts are relative to the root so the warehouse can move."""
        return part if _is_external_part(part) else posixpath.join(self.root, part)

    def has_started(self, entity: str) -> bool:
        """Return whether an entity has ever been created, attached or loaded."""
        return bool(self.parts(entity)) or self.mark(entity) > MIN_DATE

    def generation(self, entity: str, table_schema: StructType) -> DataFrame:
        """Read an entity's current generation, or return an empty DataFrame if it has none."""
        return self._read(self.parts(entity), table_schema)

    def history(self, dimension: Dimension) -> DataFrame:
        """Read the full history: all versions in the latest part and closed ones in earlier parts."""
        parts = self.parts(dimension.name)
        table_schema = dimension.history_schema
        closed_dfs = (
            [self._read(parts[:-1], table_schema).filter(~is_open())]
            if parts[:-1]
            else []
        )
        return union_all([self._read(parts[-1:], table_schema), *closed_dfs])

    def open_versions(self, dimension: Dimension) -> DataFrame:
        latest_parts = self.parts(dimension.name)[-1:]
        return self._read(latest_parts, dimension.history_schema).filter(is_open())

    def transactions(
        self, through: date = date.max, dated: DateRange = ALL_TIME
    ) -> DataFrame:
        """Read migrated and late-arriving transactions, plus those loaded up to the watermark.

        Args:
            through: Exclude regular loads after this date.
            dated: Transaction date range for partition pruning. Rows outside it may be returned.
        """
        migrated_df = self._read(self.parts("transactions"), _PARTITIONED_FACT_SCHEMA)
        late_dfs = self._late("transactions", _PARTITIONED_FACT_SCHEMA)
        df = union_all(
            [migrated_df, *late_dfs, *self._loads("transactions", MIN_DATE, through)]
        )
        if dated != ALL_TIME:
            trans_day = col("trans_day")
            df = df.filter(trans_day.isNull() | trans_day.between(*map(any_day, dated)))
        return df.drop("trans_day")

    def transactions_loaded_since(
        self, start_date: date, through: date = date.max
    ) -> DataFrame:
        """Read transactions from regular loads on or after ``start_date``."""
        loaded_dfs = self._loads("transactions", start_date, through)
        return union_all(
            loaded_dfs or [create_small_df(self.spark, [], _PARTITIONED_FACT_SCHEMA)]
        ).drop("trans_day")

    def blacklist(self) -> DataFrame:
        """Read migrated and late-arriving passports, plus those loaded up to the watermark."""
        migrated_df = self.generation("passports", schemas.BLACKLIST)
        late_dfs = self._late("passports", schemas.BLACKLIST)
        return union_all(
            [migrated_df, *late_dfs, *self._loads("passports", MIN_DATE, date.max)]
        )

    def report(self) -> DataFrame:
        """Read the fraud mart up to the transactions watermark."""
        return self.mart.read().filter(
            col("report_dt") <= lit(self.mark("transactions"))
        )

    def create(self) -> None:
        """Create missing tables as empty, typed tables. Existing rows and watermarks are preserved."""
        tables = [self.loaded_transactions, self.loaded_passports, self.mart]
        tables += [self.staging(name) for name in STAGING_SCHEMAS]
        missing_dims = [
            dimension
            for dimension in DIMENSIONS
            if not self.has_started(dimension.name)
        ]
        history_tasks = [
            partial(self.replace, dim.name, self.history(dim)) for dim in missing_dims
        ]
        with self.update():
            run_concurrently(
                self.spark, [table.create for table in tables] + history_tasks
            )
            for entity in ENTITY_KEYS:
                self.advance(entity, MIN_DATE)

    def take_over(self, source_dfs: Mapping[str, DataFrame], watermark: date) -> None:
        """Migrate another warehouse's rows by column name, treating them as loaded up to ``watermark``.

        The fact table is partitioned by date. Entities at or past ``watermark`` are skipped.
        """
        dimensions = {dimension.name: dimension for dimension in DIMENSIONS}

        def migrate_entity(entity: str) -> None:
            if entity in dimensions:
                existing_df = self.history(dimensions[entity])
            else:
                existing_df = self.generation(entity, STORED_SCHEMAS[entity])
            combined_df = existing_df.unionByName(
                source_dfs[entity].to(existing_df.schema)
            )
            if entity == "transactions":
                fact_df = combined_df.withColumn("trans_day", transaction_day())
                self.replace(
                    entity,
                    fact_df.hint("rebalance", *_FACT_PARTITION_COLUMNS),
                    *_FACT_PARTITION_COLUMNS,
                )
            else:
                self.replace(entity, combined_df)
            self.advance(entity, watermark)

        pending_entities = [
            entity for entity in source_dfs if self.mark(entity) < watermark
        ]
        with self.update():
            run_concurrently(
                self.spark,
                [partial(migrate_entity, entity) for entity in pending_entities],
            )

    def attach(self, entity: str, path: str) -> None:
        """Initialize an entity from an external Parquet table, which is never copied or modified."""
        self.set_parts(entity, [absolute_path(self.spark, path)])

    def new_part(self, entity: str) -> str:
        """Return a unique relative path for a new part."""
        return f"generations/{entity}/{self._revision + 1:06}-{uuid.uuid4().hex[:8]}"

    def set_parts(self, entity: str, parts: Sequence[str]) -> None:
        self._generations[entity] = tuple(parts)

    def replace(self, entity: str, rows: DataFrame, *partition_by: str) -> None:
        """Write an entity's next generation in full. ``rows`` may be read from the current one."""
        self.set_parts(entity, [self._write(entity, rows, *partition_by)])

    def extend(self, entity: str, rows: DataFrame, also: Sequence[str] = ()) -> None:
        """Write ``rows`` as a new part and append it to ``entity`` and each entity in ``also``."""
        part = self._write(entity, rows)
        for target_entity in (entity, *also):
            self.set_parts(target_entity, [*self.parts(target_entity), part])

    def replace_open_versions(self, dimension: Dimension, rows: DataFrame) -> None:
        """Replace a dimension's open versions with ``rows`` without rewriting its closed versions."""
        part = self._write(dimension.name, rows.withColumn("open", is_open()), "open")
        parts = self.parts(dimension.name)
        closed_parts = [
            closed for latest in parts[-1:] for closed in self._closed_within(latest)
        ]
        self.set_parts(dimension.name, [*parts[:-1], *closed_parts, part])

    def advance(self, entity: str, watermark: date) -> None:
        """Advance an entity's watermark, never moving it backward."""
        self._marks[entity] = max(self.mark(entity), watermark)

    def set_mark(self, entity: str, watermark: date) -> None:
        """Set an entity's watermark, even to an earlier date."""
        self._marks[entity] = watermark

    @contextmanager
    def update(self) -> Iterator[Callable[[], None]]:
        """Atomically commit the watermarks and generations set inside the block.

        Yields a function that records the current state as a savepoint. Savepoints are logged with
        the commit so they can be restored later.
        """
        rollback_state = (dict(self._marks), dict(self._generations))
        states = [self._states()]
        try:
            yield lambda: states.append(self._states())
            states.append(self._states())
            changesets = [
                current.items() - previous.items()
                for previous, current in pairwise(states)
            ]
            if any(changesets):
                self._store_marks(changesets)
        except BaseException:
            self._marks, self._generations = rollback_state
            raise

    def lineage(self, entity: str) -> list[EntityState]:
        """Return the committed states leading to an entity's current one, the latest per watermark."""
        log_entries = self._log.read().filter(col("entity") == entity).collect()
        states: list[EntityState] = []
        for entry in sorted(log_entries, key=lambda entry: -entry.revision):
            if not states or entry.max_update_dt < states[-1].mark:
                states.append(
                    EntityState(entry.max_update_dt, _parse_parts(entry.generation))
                )
        return states[::-1]

    def obsolete_paths(self) -> list[str]:
        """List managed directories that only earlier states need, for a retention policy to delete.

        Once they are deleted, late-arriving snapshots for those dates can no longer correct a history.
        """
        part_col = explode(split("generation", "\n"))
        logged_parts = {
            part for (part,) in self._log.read().select(part_col).distinct().collect()
        }
        current_parts = {part for parts in self._generations.values() for part in parts}
        partially_used = {posixpath.dirname(part) for part in current_parts}
        unused_parts = {
            part for part in logged_parts - current_parts if not _is_external_part(part)
        }
        directories = (
            self.path(f"{part}/open=true" if part in partially_used else part)
            for part in unused_parts
            if posixpath.dirname(part)
            not in (unused_parts | current_parts) - partially_used
        )
        return sorted(
            directory for directory in directories if path_exists(self.spark, directory)
        )

    def inventory(self) -> DataFrame:
        """Return row counts, distinct key counts and watermarks for the six entities and the mart.

        The mart is listed as ``report`` and has no watermark.
        """
        tables = {
            **{dimension.name: self.history(dimension) for dimension in DIMENSIONS},
            "transactions": self.transactions(),
            "passports": self.blacklist(),
        }
        key_dfs = {
            entity: df.select(ENTITY_KEYS[entity]) for entity, df in tables.items()
        }
        counts_df = count_rows_and_keys(
            {**key_dfs, "report": self.report().select("passport")}, "entity"
        )
        watermarks = create_map(
            *[lit(item) for name in tables for item in (name, self.mark(name))]
        )
        return counts_df.withColumn("max_update_dt", watermarks[col("entity")])

    def _read(self, parts: Sequence[str], table_schema: StructType) -> DataFrame:
        """Read parts, scanning external tables separately because their layout may differ."""
        scans = [
            self.spark.read.schema(table_schema)
            .parquet(*map(self.path, group))
            .select(*table_schema.names)
            for _, group in groupby(parts, _is_external_part)
        ]
        return union_all(scans or [create_small_df(self.spark, [], table_schema)])

    def _write(self, entity: str, rows: DataFrame, *partition_by: str) -> str:
        part = self.new_part(entity)
        rows.write.parquet(self.path(part), partitionBy=list(partition_by))
        return part

    def _closed_within(self, part: str) -> list[str]:
        """Return the minimal paths to read from a history part once its open versions are superseded."""
        partition_dirs = [f"{part}/open={flag}" for flag in ("false", "true")]
        has_closed, has_open = (
            path_exists(self.spark, self.path(subdir)) for subdir in partition_dirs
        )
        if has_closed:
            return partition_dirs[:1]
        return [] if has_open else [part]

    def _late(self, entity: str, table_schema: StructType) -> list[DataFrame]:
        parts = self.parts(LATE_ROW_TABLES[entity])
        return [self._read(parts, table_schema)] if parts else []

    def _loads(self, entity: str, start_date: date, end_date: date) -> list[DataFrame]:
        """Read the committed loads of an append-only entity within a range of load dates."""
        tables = {
            "transactions": [self.loaded_transactions, self.streamed_transactions],
            "passports": [self.loaded_passports],
        }
        in_range = col("update_dt").between(
            start_date, min(end_date, self.mark(entity))
        )
        existing_tables = filter(Table.exists, tables[entity])
        return [
            table.read().filter(in_range).drop("batch_id") for table in existing_tables
        ]

    def _states(self) -> dict[str, EntityState]:
        return {
            entity: EntityState(self.mark(entity), self.parts(entity))
            for entity in self.entities()
        }

    def _load_marks(self) -> None:
        """Load each entity's latest watermark and generation from the commit log."""
        latest = F.max(struct("revision", "max_update_dt", "generation")).alias(
            "latest"
        )
        latest_df = (
            self._log.read().groupBy("entity").agg(latest).select("entity", "latest.*")
        )
        entries = latest_df.collect() if self._log.exists() else []
        self._revision = max((entry.revision for entry in entries), default=0)
        self._marks = {entry.entity: entry.max_update_dt for entry in entries}
        self._generations = {
            entry.entity: _parse_parts(entry.generation) for entry in entries
        }

    def _store_marks(self, changesets: Sequence[set[tuple[str, EntityState]]]) -> None:
        """Append the changes to the commit log as a single file, so the write is atomic."""
        rows = [
            (entity, state.mark, "\n".join(state.parts) or None, revision)
            for revision, changeset in enumerate(changesets, self._revision + 1)
            for entity, state in changeset
        ]
        self._log.append(
            create_small_df(self.spark, rows, self._log.schema).coalesce(1)
        )
        self._revision += len(changesets)


def _parse_parts(serialized: str | None) -> tuple[str, ...]:
    return tuple(serialized.split("\n")) if serialized else ()


def _is_external_part(part: str) -> bool:
    return ":" in part


def count_rows_and_keys(key_dfs: Mapping[str, DataFrame], label_col: str) -> DataFrame:
    """Return ``row_count`` and ``key_count`` for each single-column DataFrame, including empty ones."""
    labeled_df = union_all(
        key_df.toDF("key").select(
            lit(name).alias(label_col), "key", lit(1).alias("row")
        )
        for name, key_df in key_dfs.items()
    )
    labels_df = create_small_df(
        labeled_df.sparkSession, zip(key_dfs), schema(**{label_col: TEXT})
    )
    return (
        labeled_df.unionByName(labels_df, allowMissingColumns=True)
        .groupBy(label_col)
        .agg(count("row").alias("row_count"), count_distinct("key").alias("key_count"))
    )

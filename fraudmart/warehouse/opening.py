"""Bootstrap a warehouse from existing tables without copying them."""

from __future__ import annotations

from collections.abc import Iterable
from dataclasses import dataclass
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit

from fraudmart.operators.frames import filter_by_update_date
from fraudmart.operators.history import apply_changes, change_set
from fraudmart.operators.incremental import filter_new_rows
from fraudmart.runtime import materialize
from fraudmart.schemas import ENTITY_KEYS, Dimension
from fraudmart.sources.tables import BankTables
from fraudmart.warehouse.store import Warehouse


def open_warehouse(
    tables: BankTables,
    root: str,
    initial_mark: date,
    entities: Iterable[str] = tuple(ENTITY_KEYS),
) -> Warehouse:
    """Open the warehouse at ``root``, initializing new entities from ``tables`` at ``initial_mark``.

    History tables and the fact table are attached in place. The blacklist is built from its sheets.
    """
    warehouse = Warehouse(tables.spark, root)
    with warehouse.update():
        for entity in entities:
            if warehouse.has_started(entity):
                continue
            if entity == "passports":
                sheets_df = tables.blacklist().filter(
                    col("update_dt") <= lit(initial_mark)
                )
                warehouse.replace(
                    entity,
                    filter_new_rows(sheets_df, warehouse.blacklist(), "passport_num"),
                )
            else:
                warehouse.attach(entity, tables.stored_locations()[entity])
            warehouse.advance(entity, initial_mark)
    return warehouse


@dataclass(frozen=True)
class MasterDataPreview:
    """A read-only preview of the stored master data with the next ``day`` applied."""

    tables: BankTables
    day: date

    def history(self, dimension: Dimension) -> DataFrame:
        history_df = self.tables.history(dimension)
        snapshot_df = filter_by_update_date(self.tables.snapshots(dimension), self.day)
        if snapshot_df.isEmpty():
            return history_df
        changes_df = materialize(change_set(history_df, snapshot_df, dimension))
        return apply_changes(history_df, changes_df, dimension, self.day)

    def blacklist(self) -> DataFrame:
        return self.tables.blacklist().filter(col("update_dt") <= lit(self.day))

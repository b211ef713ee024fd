"""An index of the fact table's IDs, bucketed so that loads never shuffle or sort the stored IDs.

A load must detect duplicate IDs of any age. Incoming IDs are repartitioned to match the buckets and
form the build side of a hash join, with the stored IDs on the streamed side. The index has set
semantics and only receives IDs from committed loads, so retried or interrupted appends are safe.
"""

from __future__ import annotations

import hashlib
from dataclasses import dataclass
from datetime import date, timedelta

from pyspark.sql import DataFrame

from fraudmart import schemas
from fraudmart.operators.frames import having
from fraudmart.runtime import absolute_path
from fraudmart.warehouse.store import Warehouse

# Session config for the target number of IDs per bucket, and therefore per task.
IDS_PER_BUCKET_SETTING = "spark.fraudmart.idIndex.bucketIds"
IDS_PER_BUCKET = 4_000_000
# Each load adds a file to every bucket. After this interval, files are compacted and buckets resized.
COMPACT_AFTER = timedelta(days=30)

# Auxiliary table of rows appended out of order whose IDs are not indexed yet.
UNINDEXED_TABLE = "unindexed_transactions"

_INDEX = "transaction_ids"
_COMPACTED = "transaction_ids_compacted"
_ONE_DAY = timedelta(days=1)


@dataclass(frozen=True)
class IdIndex:
    """A warehouse's transaction ID index, built lazily on first use."""

    warehouse: Warehouse

    def exists(self) -> bool:
        return self.warehouse.has_started(_INDEX)

    @property
    def buckets(self) -> int:
        return int(self.warehouse.parts(_INDEX)[0].rpartition("-")[2])

    def known_ids(self, batch: DataFrame, day: date) -> DataFrame:
        """Return the IDs in ``batch`` loaded before ``day``. Call inside ``Warehouse.update``."""
        self.prepare(day, batch.count())
        incoming_ids_df = having(batch, "trans_id").select("trans_id").distinct()
        build_side_df = incoming_ids_df.repartition(self.buckets, "trans_id").hint(
            "shuffle_hash"
        )
        return self.warehouse.spark.table(self._table()).join(
            build_side_df, "trans_id", "left_semi"
        )

    def add_stragglers(self, loaded_df: DataFrame) -> None:
        """Index the late rows of a committed load, i.e. those for days that are already indexed."""
        late_df = loaded_df.filter(
            loaded_df["update_dt"] <= self.warehouse.mark(_INDEX)
        )
        if not late_df.isEmpty():
            self._add(late_df)

    def prepare(self, day: date, incoming_count: int = 0) -> None:
        """Index all rows loaded before ``day``, with enough buckets for ``incoming_count`` new rows."""
        warehouse = self.warehouse
        last_day = day - _ONE_DAY
        indexed_through = warehouse.mark(_INDEX)
        if not self.exists():
            self._rebuild(
                warehouse.transactions(through=last_day), last_day, incoming_count
            )
        else:
            if indexed_through < last_day or warehouse.parts(UNINDEXED_TABLE):
                loaded_df = warehouse.transactions_loaded_since(
                    indexed_through + _ONE_DAY, last_day
                )
                self._add(
                    loaded_df.unionByName(
                        warehouse.generation(UNINDEXED_TABLE, schemas.TRANSACTIONS)
                    )
                )
            needs_compaction = last_day - warehouse.mark(_COMPACTED) >= COMPACT_AFTER
            if needs_compaction or self._buckets_for(incoming_count) > self.buckets:
                self._rebuild(
                    warehouse.spark.table(self._table()), last_day, incoming_count
                )
        warehouse.set_parts(UNINDEXED_TABLE, [])
        warehouse.advance(_INDEX, last_day)

    def _rebuild(self, rows: DataFrame, last_day: date, incoming_count: int) -> None:
        num_buckets = self._buckets_for(rows.count() + incoming_count)
        self.warehouse.set_parts(
            _INDEX, [f"{self.warehouse.new_part(_INDEX)}-{num_buckets}"]
        )
        self.warehouse.set_mark(_COMPACTED, last_day)
        self._add(rows)

    def _buckets_for(self, id_count: int) -> int:
        """Return a power-of-two bucket count, so it rarely changes and rebuilds rarely shuffle."""
        ids_per_bucket = int(
            self.warehouse.spark.conf.get(IDS_PER_BUCKET_SETTING, str(IDS_PER_BUCKET))
        )
        return max(2, 1 << (id_count // ids_per_bucket).bit_length())

    def _add(self, rows: DataFrame) -> None:
        ids_df = having(rows, "trans_id").select("trans_id")
        ids_df.repartition(self.buckets, "trans_id").write.insertInto(self._table())

    def _table(self) -> str:
        """Register the index in the catalog, where Spark reads bucketing metadata, and return its name."""
        spark = self.warehouse.spark
        path = absolute_path(spark, self.warehouse.path(*self.warehouse.parts(_INDEX)))
        name = f"fraudmart_ids_{hashlib.sha256(path.encode()).hexdigest()[:16]}"
        spark.sql(
            f"CREATE TABLE IF NOT EXISTS {name} (trans_id STRING) USING parquet "
            f"CLUSTERED BY (trans_id) INTO {self.buckets} BUCKETS LOCATION :path",
            args={"path": path},
        )
        spark.catalog.refreshTable(name)
        return name

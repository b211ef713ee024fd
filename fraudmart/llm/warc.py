"""Write pages to byte-reproducible, sharded WARC 1.1 archives and read them back.

Records are range-partitioned and sorted by ``page_id`` into shards of roughly equal size. One task
writes each shard as files of bounded compressed size. A file is renamed to its final name only when
complete, and an archive is valid only once its manifest is committed. Task retries are idempotent,
writing the same bytes to the same paths, so a lost executor leaves only hidden temporary files.

File I/O uses ``pyarrow.fs``, so the archive path or URI must be accessible through it from every
executor.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterable, Iterator, Sequence
from datetime import UTC, datetime
from hashlib import sha256
from itertools import groupby
from operator import itemgetter
from urllib.parse import quote

import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    isnull,
    length,
    lit,
    sha2,
    struct,
    unhex,
)

from fraudmart.llm.key_ranges import RangePartitioner
from fraudmart.llm.tasks import (
    SLICE_BYTES,
    map_partitions,
    get_shuffle_partitions,
    slice_batches,
    materialize_and_cleanup,
)
from fraudmart.llm.warc_records import (
    Page,
    build_warcinfo_record,
    build_page_record,
    read_records,
)
from fraudmart.operators.skew import prepare_for_skew_join
from fraudmart.runtime import absolute_path, path_exists

MAX_FILE_BYTES = 1_000_000_000
UNKNOWN_DATE = datetime(1970, 1, 1, tzinfo=UTC)

_MANIFEST_SCHEMA = "file string, shard int, records long, bytes long, sha256 string"
_RECORD_SCHEMA = (
    "file string, record_id string, record_type string, page_id long, url string, "
    "payload_digest string, refers_to_record string, payload binary"
)
# Approximate size of a record's headers, which is all that a revisit record adds to a shard.
_HEADER_BYTES = 400


def write_archive(
    pages: DataFrame,
    archive_dir: str,
    shards: int | None = None,
    max_file_bytes: int = MAX_FILE_BYTES,
    min_revisit_bytes: int = 0,
    date: datetime = UNKNOWN_DATE,
) -> DataFrame:
    """Write one record per row of ``page_id``, ``url`` and ``html``, and return the manifest.

    Identical payloads are deduplicated: the page with the highest ``page_id`` is written as the
    response and the others as revisit records. Null html becomes an empty payload, a null url
    becomes ``about:blank``, and null ids sort first. Duplicate rows each get their own record.
    Other columns are ignored.

    Args:
        archive_dir: must not contain a committed archive. A failed write is safe to retry.
        shards: maximum number of shards; defaults to the session's shuffle partition count.
        max_file_bytes: maximum file size, exceeded only by a file with a single oversized page.
        min_revisit_bytes: payloads smaller than this are always stored in full.
        date: the capture time written to every record.
    """
    spark = pages.sparkSession
    archive_dir = absolute_path(spark, archive_dir)
    if path_exists(spark, f"{archive_dir}/manifest/_SUCCESS"):
        raise FileExistsError(f"{archive_dir} already holds an archive")
    payload = coalesce(col("html").cast("binary"), lit(b""))
    key = struct("page_id", "url", unhex(sha2(payload, 256)).alias("digest")).alias(
        "key"
    )
    keyed_pages = pages.select(key, payload.alias("payload"))

    # Find revisits from metadata alone so that payloads are shuffled only once.
    page_metadata = materialize_and_cleanup(
        keyed_pages.select("key", length("payload").alias("size"))
    )
    weights = page_metadata.select("key", (col("size") + _HEADER_BYTES).alias("weight"))
    partitioner = RangePartitioner.of(weights, shards or get_shuffle_partitions(pages))
    revisit_markers = _find_revisits(
        page_metadata.filter(col("size") >= min_revisit_bytes)
    )
    sorted_df = (
        keyed_pages.unionByName(revisit_markers, allowMissingColumns=True)
        .withColumn("shard", partitioner.number(col("key")))
        .repartitionById(partitioner.count, "shard")
        .sortWithinPartitions("shard", "key", isnull("original"))
    )

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[Sequence]:
        rows = (
            row
            for batch in slice_batches(batches, "payload")
            for row in batch.to_pylist()
        )
        for shard, shard_rows in groupby(rows, itemgetter("shard")):
            for entry in _write_shard(
                archive_dir,
                shard,
                _serialize_pages(shard_rows, date),
                max_file_bytes,
                date,
            ):
                yield [[value] for value in entry]

    manifest = materialize_and_cleanup(
        map_partitions(sorted_df, write_partition, _MANIFEST_SCHEMA)
    )
    manifest.orderBy("file").write.mode("append").json(f"{archive_dir}/manifest")
    return read_manifest(spark, archive_dir)


def read_manifest(spark: SparkSession, archive_dir: str) -> DataFrame:
    """Return the name, shard, page record count, size and hash of each committed archive file."""
    if not path_exists(spark, f"{archive_dir}/manifest/_SUCCESS"):
        raise FileNotFoundError(f"{archive_dir} holds no committed archive")
    return (
        spark.read.schema(_MANIFEST_SCHEMA).json(f"{archive_dir}/manifest").distinct()
    )


def read_archive(spark: SparkSession, archive_dir: str) -> DataFrame:
    """Stream the page records of every file in the manifest, validating digests and record counts.

    A revisit has a null ``payload``; ``refers_to_record`` is the original response's ``record_id``.
    """
    archive_dir = absolute_path(spark, archive_dir)

    def read_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[Sequence]:
        fs, root = _resolve_filesystem(archive_dir)
        for entry in (entry for batch in batches for entry in batch.to_pylist()):
            buffer, buffered_bytes, count = [], 0, 0
            with fs.open_input_stream(
                f"{root}/{entry['file']}", compression="gzip"
            ) as stream:
                for count, record in enumerate(read_records(stream), 1):
                    buffer.append((entry["file"], *record))
                    buffered_bytes += len(record.payload or b"") + _HEADER_BYTES
                    if buffered_bytes >= 16 * SLICE_BYTES:
                        yield list(zip(*buffer))
                        buffer, buffered_bytes = [], 0
            if count != entry["records"]:
                raise ValueError(
                    f"{entry['file']} has {count} of {entry['records']} records"
                )
            if buffer:
                yield list(zip(*buffer))

    manifest = read_manifest(spark, archive_dir)
    return map_partitions(
        manifest.repartition(get_shuffle_partitions(manifest)),
        read_partition,
        _RECORD_SCHEMA,
    )


def _resolve_filesystem(path: str) -> tuple[FileSystem, str]:
    """Return the filesystem and its path for a Spark path, which is a URI without URL encoding."""
    return FileSystem.from_uri(quote(path, safe=":/@"))


def _find_revisits(page_metadata: DataFrame) -> DataFrame:
    """Return the ``key`` of each page with a duplicate payload and the key of its ``original``."""
    keys = page_metadata.select("key", "key.digest")
    digest_groups = keys.groupBy("digest").agg(
        F.max("key").alias("original"), F.count("*").alias("copies")
    )
    originals = prepare_for_skew_join(digest_groups.filter(col("copies") > 1), "digest")
    revisits = keys.join(originals, "digest").filter(col("key") != col("original"))
    return revisits.select("key", "original")


def _serialize_pages(rows: Iterable[dict], date: datetime) -> Iterator[bytes]:
    """Yield a compressed record per page. A revisit marker row must directly precede its page."""
    marker = None
    for row in rows:
        if row["original"]:
            marker = row
        else:
            original = (
                Page(**marker["original"])
                if marker and marker["key"] == row["key"]
                else None
            )
            yield build_page_record(Page(**row["key"]), row["payload"], original, date)


def _write_shard(
    archive_dir: str,
    shard: int,
    records: Iterator[bytes],
    max_file_bytes: int,
    date: datetime,
) -> Iterator[tuple]:
    """Write ``records`` to rolling files, yielding each manifest entry after the file is renamed."""
    fs, root = _resolve_filesystem(archive_dir)
    fs.create_dir(root)
    record, file_index = next(records, None), 0
    while record is not None:
        file_name = f"pages-{shard:06d}-{file_index:05d}.warc.gz"
        temp_path = f"{root}/.{file_name}.{uuid.uuid4().hex}.tmp"
        warcinfo = build_warcinfo_record(file_name, date)
        digest = sha256(warcinfo)
        size = len(warcinfo)
        count = 0
        with fs.open_output_stream(
            temp_path, compression=None, buffer_size=1 << 20
        ) as stream:
            stream.write(warcinfo)
            while record is not None and (
                not count or size + len(record) <= max_file_bytes
            ):
                stream.write(record)
                digest.update(record)
                size, count, record = size + len(record), count + 1, next(records, None)
        fs.move(temp_path, f"{root}/{file_name}")
        yield file_name, shard, count, size, digest.hexdigest()
        file_index += 1

"""Tests that WARC archives round-trip, are deterministic, and are readable only after commit."""

import gzip
import zlib
from base64 import b32encode
from collections import Counter
from hashlib import sha1, sha256
from random import Random

import pytest
from pyspark.errors import PythonException
from pyspark.sql import DataFrameWriter

from fraudmart.llm.warc import read_archive, write_archive
from tests.llm.corpus import make_df, generate_prose, with_conflicting_columns
from tests.support.compare import collect_multiset, collect_rows

# The second page deliberately mimics WARC record framing.
EDGE_CASE_PAGES = [
    (1, "http://example.com/a b\r\nWARC-Type: x", "<p>é🙂\x00</p>"),
    (2, None, "\r\n\r\nWARC/1.1\r\nContent-Length: 5\r\n\r\n"),
    (3, "", None),
    (4, "http://example.com/", ""),
    (5, "http://example.com/", "long " * 1_000_000),
    *[
        (page_id, f"http://example.com/{page_id}", "copy")
        for page_id in (None, 6, 6, 9, 9)
    ],
]


def make_pages_df(spark, num_partitions):
    rng = Random(1)
    rows = [
        (n, f"http://example.com/{n}", generate_prose(rng, 200) if n % 3 else "hot")
        for n in range(400)
    ]
    return make_df(spark, rows, "pages").repartition(num_partitions)


def read_warc_files(directory) -> dict[str, bytes]:
    return {
        path.name: path.read_bytes() for path in sorted(directory.glob("*.warc.gz"))
    }


@pytest.mark.parametrize(
    "min_bytes, revisits", [(0, {3: 4, None: 9, 6: 9}), (4, {None: 9, 6: 9})]
)
def test_edge_case_pages_round_trip_and_duplicates_revisit_max_page_id(
    spark, tmp_path, min_bytes, revisits
):
    pages_df = with_conflicting_columns(make_df(spark, EDGE_CASE_PAGES, "pages"))
    write_archive(pages_df, str(tmp_path), min_revisit_bytes=min_bytes)
    records = read_archive(spark, str(tmp_path)).collect()
    records_by_id = {record.record_id: record for record in records}
    sources = [
        records_by_id[record.refers_to_record or record.record_id] for record in records
    ]
    payloads = Counter(
        (record.page_id, bytes(source.payload))
        for record, source in zip(records, sources)
    )
    assert payloads == Counter(
        (page_id, (html or "").encode()) for page_id, _, html in EDGE_CASE_PAGES
    )
    for record, source in zip(records, sources):
        assert (
            record.payload_digest == b32encode(sha1(source.payload).digest()).decode()
        )
        assert source.page_id == revisits.get(record.page_id, record.page_id)
        assert record.record_type == (
            "revisit" if record.page_id in revisits else "response"
        )
    urls = {record.page_id: record.url for record in records}
    assert (
        urls[1] == "http://example.com/a%20b%0D%0AWARC-Type:%20x"
        and urls[2] == "about:blank"
    )


def test_files_are_sorted_size_bounded_deterministic_and_listed_in_manifest(
    spark, tmp_path
):
    first_dir = tmp_path / "first"
    second_dir = tmp_path / "second run, 100%"
    manifest_df = write_archive(
        make_pages_df(spark, 1), str(first_dir), shards=4, max_file_bytes=20_000
    )
    write_archive(
        make_pages_df(spark, 7), str(second_dir), shards=4, max_file_bytes=20_000
    )
    files = read_warc_files(first_dir)
    assert (
        files == read_warc_files(second_dir)
        and len(files) > 8
        and not list(first_dir.glob(".*.tmp"))
    )
    assert sorted(collect_rows(manifest_df, "file", "bytes", "sha256")) == [
        (name, len(data), sha256(data).hexdigest()) for name, data in files.items()
    ]
    assert (
        max(map(len, files.values())) <= 20_000
        and len(collect_multiset(manifest_df, "shard")) == 4
    )

    members, remaining = [], b"".join(files.values())
    while remaining:
        decompressor = zlib.decompressobj(31)
        members.append(decompressor.decompress(remaining))
        remaining = decompressor.unused_data
    assert all(
        member.startswith(b"WARC/1.1\r\n") and member.endswith(b"\r\n\r\n")
        for member in members
    )
    page_ids = [
        member.split(b"WARC-Page-ID: ")[1].split()[0]
        for member in members
        if b"Page-ID" in member
    ]
    assert list(map(int, page_ids)) == list(range(400)) and len(members) == 400 + len(
        files
    )


def test_failed_write_is_not_committed_and_can_be_retried(spark, tmp_path, monkeypatch):
    def raise_storage_error(*_):
        raise OSError("storage is unavailable")

    with monkeypatch.context() as patch, pytest.raises(OSError):
        patch.setattr(DataFrameWriter, "json", raise_storage_error)
        write_archive(make_pages_df(spark, 2), str(tmp_path), shards=6)
    with pytest.raises(FileNotFoundError):
        read_archive(spark, str(tmp_path))
    write_archive(make_pages_df(spark, 2), str(tmp_path), shards=2)
    assert sorted(collect_rows(read_archive(spark, str(tmp_path)), "page_id")) == list(
        zip(range(400))
    )
    with pytest.raises(FileExistsError):
        write_archive(make_pages_df(spark, 2), str(tmp_path))


def test_detects_corrupted_payload(spark, tmp_path):
    write_archive(
        make_df(spark, [(1, "http://example.com/", "intact")], "pages"), str(tmp_path)
    )
    (path,) = tmp_path.glob("*.warc.gz")
    # Deliberately corrupt the payload.
    path.write_bytes(
        gzip.compress(gzip.decompress(path.read_bytes()).replace(b"intact", b"broken"))
    )
    with pytest.raises(PythonException, match="damaged"):
        read_archive(spark, str(tmp_path)).collect()

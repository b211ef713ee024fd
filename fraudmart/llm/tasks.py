"""Helpers for running vectorized code on size-bounded Arrow batches and materializing results."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator, Sequence
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import arrow_udf, coalesce, lit, make_valid_utf8
from pyspark.sql.pandas.types import to_arrow_schema, to_arrow_type
from pyspark.sql.types import DataType

from fraudmart.llm.arrays import mark_run_starts, sizes_to_offsets
from fraudmart.runtime import materialize

# Vectorized code needs tens of bytes of memory per byte of text and is fastest in the CPU cache.
SLICE_BYTES = 1 << 18
# Fixed per-row overhead, so that a slice of empty strings is also bounded.
_ROW_BYTES = 64

_SHUFFLE_CLEANUP = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"

BatchFunction = Callable[[pa.RecordBatch], Sequence]


def split_by_size(
    sizes: np.ndarray, limit: int = SLICE_BYTES
) -> Iterator[tuple[int, int]]:
    """Split ``sizes`` into index ranges that each sum to at most ``limit`` before their last item."""
    starts = np.flatnonzero(mark_run_starts(sizes_to_offsets(sizes)[:-1] // limit))
    return pairwise([*starts.tolist(), len(sizes)])


def iter_slice_bounds(
    texts: pa.Array, limit: int = SLICE_BYTES
) -> Iterator[tuple[int, int]]:
    """Return ``(start, end)`` row ranges that each cover about ``limit`` bytes of ``texts``."""
    return split_by_size(
        pc.binary_length(texts).fill_null(0).to_numpy() + _ROW_BYTES, limit
    )


def slice_batches(
    batches: Iterable[pa.RecordBatch], column: str, limit: int = SLICE_BYTES
) -> Iterator[pa.RecordBatch]:
    """Split each batch into slices with about ``limit`` bytes of ``column``."""
    for batch in batches:
        for start, end in iter_slice_bounds(batch[column], limit):
            yield batch[start:end]


def _to_arrow_array(values: Sequence, arrow_type: pa.DataType) -> pa.Array:
    return (
        values.cast(arrow_type)
        if isinstance(values, pa.Array)
        else pa.array(values, arrow_type)
    )


def make_text_udf(
    function: Callable[[pa.Array], Sequence], return_type: str, limit: int = SLICE_BYTES
) -> Callable[[Column | str], Column]:
    """Create an Arrow UDF from a function that returns one value per string in an array.

    Each call receives about ``limit`` bytes of valid UTF-8, with nulls replaced by empty strings.
    """
    arrow_type = to_arrow_type(DataType.fromDDL(return_type))

    def apply(texts: pa.Array) -> pa.Array:
        bounds = iter_slice_bounds(texts, limit)
        chunks = [
            _to_arrow_array(function(texts[start:end]), arrow_type)
            for start, end in bounds
        ]
        return pa.chunked_array(chunks, arrow_type).combine_chunks()

    return lambda text: arrow_udf(apply, return_type)(valid_text(text))


def valid_text(text: Column | str) -> Column:
    """Replace nulls with empty strings and invalid UTF-8 bytes with U+FFFD."""
    return coalesce(make_valid_utf8(text), lit(""))


def map_partitions(
    rows: DataFrame,
    function: Callable[[Iterator[pa.RecordBatch]], Iterable[Sequence]],
    schema: str,
) -> DataFrame:
    """Run ``mapInArrow`` with a function that yields lists of columns in ``schema`` order."""
    arrow_schema = to_arrow_schema(DataType.fromDDL(schema))

    def apply(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for columns in function(batches):
            arrays = [
                _to_arrow_array(*pair)
                for pair in zip(columns, arrow_schema.types, strict=True)
            ]
            yield pa.record_batch(arrays, schema=arrow_schema)

    return rows.mapInArrow(apply, schema)


def map_slices(
    rows: DataFrame, column: str, function: BatchFunction, schema: str
) -> DataFrame:
    """Apply ``function`` to slices of ``rows``, bounded by the byte size of ``column``."""
    return map_partitions(
        rows, lambda batches: map(function, slice_batches(batches, column)), schema
    )


def map_groups(
    rows: DataFrame,
    key: str,
    column: str,
    function: BatchFunction,
    schema: str,
    limit: int = SLICE_BYTES,
) -> DataFrame:
    """Like ``map_slices``, but each slice contains complete groups, sorted by the integer ``key``.

    Small groups are batched into one call. The caller must bound the size of each group.
    """

    def apply(batches: Iterator[pa.RecordBatch]) -> Iterator[Sequence]:
        buffer: list[pa.RecordBatch] = []
        for batch in slice_batches(batches, column, limit):
            last_group_start = np.flatnonzero(mark_run_starts(batch[key].to_numpy()))[
                -1
            ]
            if last_group_start or (buffer and buffer[-1][key][0] != batch[key][0]):
                yield function(pa.concat_batches([*buffer, batch[:last_group_start]]))
                buffer = []
            buffer.append(batch[last_group_start:])
        if buffer:
            yield function(pa.concat_batches(buffer))

    return map_partitions(
        rows.repartition(key).sortWithinPartitions(key), apply, schema
    )


def materialize_and_cleanup(rows: DataFrame) -> DataFrame:
    """Materialize ``rows`` to shared storage and delete the shuffle files it no longer needs."""
    conf = rows.sparkSession.conf
    previous_value = conf.get(_SHUFFLE_CLEANUP)
    conf.set(_SHUFFLE_CLEANUP, "true")
    try:
        return materialize(rows)
    finally:
        conf.set(_SHUFFLE_CLEANUP, previous_value)


def get_shuffle_partitions(rows: DataFrame) -> int:
    return int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))

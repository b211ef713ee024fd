"""Ragged arrays and vectorized word and n-gram hashing."""

from __future__ import annotations

from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa

# The increment and the two multipliers of the SplitMix64 generator.
GOLDEN_RATIO_64 = np.uint64(0x9E3779B97F4A7C15)
_MIX_MULTIPLIERS = np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB)

_LOW_BYTE_MASKS = np.array([(1 << 8 * count) - 1 for count in range(9)], np.uint64)

# Lookup tables indexed by byte value. Bytes of multi-byte characters count as letters.
IS_NON_SPACE = np.array([not bytes([value]).isspace() for value in range(256)])
IS_LETTER = np.array([value > 127 or bytes([value]).isalpha() for value in range(256)])
IS_DIGIT = np.array([bytes([value]).isdigit() for value in range(256)])


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finalizer, a bijective hash of unsigned 64-bit integers."""
    values = values ^ (values >> 30)
    values *= _MIX_MULTIPLIERS[0]
    values ^= values >> 27
    values *= _MIX_MULTIPLIERS[1]
    values ^= values >> 31
    return values


def sizes_to_offsets(sizes: np.ndarray) -> np.ndarray:
    """Convert sequence lengths to start offsets, followed by the total length."""
    return np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)])


def concat_ranges(starts: np.ndarray | int, sizes: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges ``[start, start + size)``."""
    offsets = sizes_to_offsets(sizes)
    return np.arange(offsets[-1]) + np.repeat(starts - offsets[:-1], sizes)


def mark_run_starts(values: np.ndarray) -> np.ndarray:
    """Return a boolean mask that is true at the first element of each run of equal values."""
    mask = np.ones(len(values), bool)
    np.not_equal(values[1:], values[:-1], out=mask[1:])
    return mask


@dataclass(frozen=True)
class RaggedArray:
    """Variable-length sequences in a flat array: sequence ``i`` is ``values[offsets[i]:offsets[i + 1]]``."""

    values: np.ndarray
    offsets: np.ndarray

    @classmethod
    def of_bytes(cls, texts: pa.Array) -> RaggedArray:
        """Build from the bytes of a string or binary array. Nulls become empty sequences."""
        texts = texts.cast(pa.large_binary()).fill_null(b"")
        _, offsets, data = texts.buffers()
        offsets = np.frombuffer(offsets, np.int64, len(texts) + 1, 8 * texts.offset)
        return cls(
            np.frombuffer(data, np.uint8)[offsets[0] : offsets[-1]],
            offsets - offsets[0],
        )

    @classmethod
    def of_lists(cls, lists: pa.ListArray, field: str | None = None) -> RaggedArray:
        """Build from a numeric list array, or one ``field`` of its structs. Null lists become empty."""
        values = lists.flatten().field(field) if field else lists.flatten()
        return cls(
            values.to_numpy(),
            sizes_to_offsets(lists.value_lengths().fill_null(0).to_numpy()),
        )

    def __len__(self) -> int:
        return len(self.offsets) - 1

    def __getitem__(self, number: int) -> np.ndarray:
        return self.values[self.offsets[number] : self.offsets[number + 1]]

    @property
    def sizes(self) -> np.ndarray:
        return np.diff(self.offsets)

    @property
    def owners(self) -> np.ndarray:
        """The sequence index of each value."""
        return np.repeat(np.arange(len(self)), self.sizes)

    @property
    def heads(self) -> np.ndarray:
        """The start offset of each non-empty sequence."""
        return self.offsets[:-1][self.sizes > 0]

    def owner_of(self, positions: np.ndarray) -> np.ndarray:
        return np.searchsorted(self.offsets, positions, "right") - 1

    def having(self, values: np.ndarray) -> RaggedArray:
        """Return an array with the given values and the same offsets."""
        return RaggedArray(values, self.offsets)

    def view(self, dtype: np.dtype | type) -> RaggedArray:
        """Reinterpret the underlying bytes as ``dtype``."""
        values = self.values.view(dtype)
        return RaggedArray(
            values, self.offsets * self.values.itemsize // values.itemsize
        )

    def at(
        self, positions: np.ndarray, values: np.ndarray | None = None
    ) -> RaggedArray:
        """Select the elements at the sorted ``positions``, optionally replacing them with ``values``."""
        values = self.values[positions] if values is None else values
        return RaggedArray(values, np.searchsorted(positions, self.offsets))

    def cut(self, starts: np.ndarray, sizes: np.ndarray) -> RaggedArray:
        """Extract arbitrary slices of the flat values as new sequences."""
        return RaggedArray(
            self.values[concat_ranges(starts, sizes)], sizes_to_offsets(sizes)
        )

    def take(self, indices: np.ndarray) -> RaggedArray:
        return self.cut(self.offsets[indices], self.sizes[indices])

    def sums(self) -> np.ndarray:
        """Sum each sequence. Each result is independent of the other sequences."""
        non_empty_sums = np.add.reduceat(self.values, self.heads)
        totals = np.zeros(len(self), non_empty_sums.dtype)
        totals[self.sizes > 0] = non_empty_sums
        return totals

    def runs(self) -> tuple[RaggedArray, np.ndarray]:
        """Run-length encode each sequence, returning the run values and the run lengths."""
        is_run_start = mark_run_starts(self.values)
        is_run_start[self.heads] = True
        starts = np.flatnonzero(is_run_start)
        return self.at(starts), np.diff(starts, append=len(is_run_start))

    def tally(self) -> tuple[RaggedArray, np.ndarray]:
        """Return the sorted distinct values of each sequence and their counts."""
        sorted_values = self.values.copy()
        for start, end in pairwise(self.offsets.tolist()):
            sorted_values[start:end].sort()
        return self.having(sorted_values).runs()

    def to_binary(self) -> pa.Array:
        buffers = [None, pa.py_buffer(self.offsets), pa.py_buffer(self.values)]
        return pa.Array.from_buffers(pa.large_binary(), len(self), buffers)

    def to_lists(self) -> pa.ListArray:
        return pa.ListArray.from_arrays(self.offsets.astype(np.int32), self.values)


def hash_words(
    texts: RaggedArray, is_word_byte: np.ndarray = IS_NON_SPACE
) -> RaggedArray:
    """Hash each word to 64 bits. A word is a maximal run of bytes for which ``is_word_byte`` is true."""
    word_mask = is_word_byte.take(texts.values)
    continues_word = np.zeros(len(word_mask) + 1, bool)
    continues_word[1:-1] = word_mask[1:] & word_mask[:-1]
    continues_word[texts.offsets] = False
    starts = np.flatnonzero(word_mask & ~continues_word[:-1])
    sizes = np.flatnonzero(word_mask & ~continues_word[1:]) + 1 - starts

    # Words are hashed in 8-byte chunks; most fit in a single chunk.
    padded = np.concatenate([texts.values, np.zeros(8, np.uint8)])
    chunk_view = np.ndarray(len(word_mask), "<u8", padded, strides=(1,))

    def hash_chunks(positions: np.ndarray, remaining_bytes: np.ndarray) -> np.ndarray:
        chunks = chunk_view[positions] & _LOW_BYTE_MASKS.take(
            remaining_bytes, mode="clip"
        )
        return mix64(chunks + remaining_bytes.view(np.uint64) * GOLDEN_RATIO_64)

    hashes = hash_chunks(starts, sizes)
    long_words = np.flatnonzero(sizes > 8)
    extra_chunks = (sizes[long_words] - 1) // 8
    word_idx = np.repeat(long_words, extra_chunks)
    byte_offsets = 8 * concat_ranges(1, extra_chunks)
    np.add.at(
        hashes,
        word_idx,
        hash_chunks(starts[word_idx] + byte_offsets, sizes[word_idx] - byte_offsets),
    )
    return texts.at(starts, hashes)


def hash_ngrams(word_hashes: np.ndarray, width: int) -> np.ndarray:
    """Hash every n-gram of ``width`` consecutive word hashes in a single sequence."""
    num_ngrams = max(len(word_hashes) - width + 1, 0)
    hashes = np.zeros(num_ngrams, np.uint64)
    for offset in range(width):
        hashes *= GOLDEN_RATIO_64
        hashes += word_hashes[offset : offset + num_ngrams]
    return mix64(hashes)


def build_shingle_sets(word_hashes: RaggedArray, width: int) -> RaggedArray:
    """Return the sorted distinct shingle hashes of each text.

    A non-empty text with fewer than ``width`` words produces a single shingle.
    """
    sizes = word_hashes.sizes
    starts = sizes_to_offsets(sizes + width - 1)
    padded = np.zeros(starts[-1], np.uint64)
    padded[concat_ranges(starts[:-1], sizes)] = word_hashes.values
    shingle_counts = np.maximum(sizes - width + 1, sizes > 0)
    return (
        RaggedArray(hash_ngrams(padded, width), starts)
        .cut(starts[:-1], shingle_counts)
        .tally()[0]
    )

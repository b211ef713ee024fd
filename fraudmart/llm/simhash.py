"""Sliding-window SimHash fingerprints and exact search within a Hamming radius."""

from __future__ import annotations

from collections.abc import Collection, Iterator

import numpy as np

from fraudmart.llm.arrays import sizes_to_offsets, concat_ranges

_NUM_BLOCKS = 4
_BLOCK_BITS = 16
_BLOCK_VALUES = 1 << _BLOCK_BITS
# Each group of fingerprints uses one byte of a 64-bit word.
_NUM_GROUPS = 8
_BYTE_LSB_MASK = 0x0101010101010101
# Windows per batch, sized so that their bit counters fit in the CPU cache.
_VOTE_BATCH_SIZE = 1 << 11
_CANDIDATE_BATCH_SIZE = 1 << 20


def compute_window_simhashes(
    word_hashes: np.ndarray, window_sizes: Collection[int]
) -> Iterator[np.ndarray]:
    """For each window size, yield the bitwise majority of the 64-bit hashes in every window."""
    max_size = max(window_sizes, default=0)
    step = max(_VOTE_BATCH_SIZE, max_size)
    batches = (
        word_hashes[start : start + step + max_size]
        for start in range(0, len(word_hashes) + 1, step)
    )
    results = [
        list(_compute_bitwise_majorities(batch, window_sizes, step))
        for batch in batches
    ]
    return map(np.concatenate, zip(*results))


def _compute_bitwise_majorities(
    word_hashes: np.ndarray, window_sizes: Collection[int], count: int
) -> Iterator[np.ndarray]:
    """For each window size, yield the fingerprints of the first ``count`` windows."""
    bits = np.unpackbits(word_hashes.view(np.uint8)).reshape(-1, 64)
    prefix_sums = {}
    for size in window_sizes:
        # Pack several counters per 64-bit word. Carries cancel when prefix sums are subtracted.
        dtype = np.min_scalar_type(size)
        if dtype not in prefix_sums:
            lanes = bits.astype(dtype, copy=False).view(np.uint64)
            prefix_sums[dtype] = np.zeros(
                (len(word_hashes) + 1, lanes.shape[1]), np.uint64
            )
            np.cumsum(lanes, axis=0, out=prefix_sums[dtype][1:])
        bit_counts = (prefix_sums[dtype][size:] - prefix_sums[dtype][:-size]).view(
            dtype
        )
        yield np.packbits(bit_counts[:count] > size // 2).view(np.uint64)


class HammingIndex:
    """Multi-index hashing (Norouzi, Punjani and Fleet, 2012) over four 16-bit blocks.

    Fingerprints within ``radius`` of each other differ by at most ``radius // 4`` bits in at least
    one block. Each fingerprint is indexed under every block value within that distance of its own,
    so searches have no false negatives.

    The index also stores the minimum distance from each block value to each of several fingerprint
    groups. A query is pruned before the table lookups if its four block distances sum to more than
    the radius for every group.
    """

    def __init__(self, fingerprints: np.ndarray, radius: int):
        self.fingerprints = fingerprints
        self.radius = radius
        values = np.arange(_BLOCK_VALUES, dtype=np.uint16)
        flip_masks = values[np.bitwise_count(values) <= radius // _NUM_BLOCKS]
        self.floors = _compute_min_distances(fingerprints)
        self.tables = []
        for block in _split_into_blocks(fingerprints):
            keys = (block[:, None] ^ flip_masks).ravel()
            entries = (np.argsort(keys, kind="stable") // len(flip_masks)).astype(
                np.int32
            )
            counts = np.bincount(keys, minlength=_BLOCK_VALUES)
            self.tables.append((sizes_to_offsets(counts).astype(np.int32), entries))

    def search(self, queries: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield query and fingerprint indices for matches within the radius; pairs may repeat."""
        active_indices = self._within_reach(queries)
        for keys, (offsets, entries) in zip(
            _split_into_blocks(queries.take(active_indices)), self.tables
        ):
            starts = offsets.take(keys)
            counts = offsets[1:].take(keys) - starts
            batch_size = max(1, _CANDIDATE_BATCH_SIZE // counts.max(initial=1))
            for batch_start in range(0, len(active_indices), batch_size):
                batch_slice = slice(batch_start, batch_start + batch_size)
                query_indices = np.repeat(
                    active_indices[batch_slice], counts[batch_slice]
                )
                candidates = entries.take(
                    concat_ranges(starts[batch_slice], counts[batch_slice])
                )
                distances = np.bitwise_count(
                    queries.take(query_indices) ^ self.fingerprints.take(candidates)
                )
                matches = np.flatnonzero(distances <= self.radius)
                if len(matches):
                    yield query_indices[matches], candidates[matches]

    def _within_reach(self, queries: np.ndarray) -> np.ndarray:
        """Return the indices of queries whose lower-bound distance to some group is within the radius."""
        # Bias each byte so that its high bit is set exactly when its sum exceeds the radius.
        totals = np.full(
            len(queries), (127 - min(self.radius, 64)) * _BYTE_LSB_MASK, np.uint64
        )
        for keys, min_distances in zip(_split_into_blocks(queries), self.floors):
            totals += min_distances.take(keys)
        high_bit_mask = np.uint64(128 * _BYTE_LSB_MASK)
        return np.flatnonzero(totals & high_bit_mask != high_bit_mask)


def _split_into_blocks(fingerprints: np.ndarray) -> np.ndarray:
    return fingerprints.view(np.uint16).reshape(-1, _NUM_BLOCKS).T


def _compute_min_distances(fingerprints: np.ndarray) -> np.ndarray:
    """Return the minimum Hamming distance to each group of consecutive fingerprints.

    The result is indexed by block and block value, with one byte per group packed into each entry.
    """
    group_ids = np.arange(len(fingerprints)) * _NUM_GROUPS // max(len(fingerprints), 1)
    min_distances = np.full(
        (_BLOCK_VALUES, _NUM_BLOCKS, _NUM_GROUPS), _BLOCK_BITS, np.uint8
    )
    min_distances[
        _split_into_blocks(fingerprints), np.arange(_NUM_BLOCKS)[:, None], group_ids
    ] = 0
    for bit in range(_BLOCK_BITS):
        halves = min_distances.reshape(1 << bit, 2, -1)
        np.minimum(halves, halves[:, ::-1] + 1, out=halves)
    return np.ascontiguousarray(min_distances.view(np.uint64)[:, :, 0].T)

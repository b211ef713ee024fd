"""Fast similarity sketches (Dahlgaard, Knudsen and Thorup, 2017) and LSH banding."""

from __future__ import annotations

import numpy as np

from fraudmart.llm.arrays import GOLDEN_RATIO_64, RaggedArray, mix64

EMPTY_BIN = np.iinfo(np.uint64).max
# Each bin stores a random value in this many low bits and the pass that filled it in the high bits.
_VALUE_BITS = 40
_BINNING_BATCH_SIZE = 1 << 14


def compute_similarity_sketches(sets: RaggedArray, size: int) -> np.ndarray:
    """Return a sketch of ``size`` bins for each set.

    Two sketches match in any given bin with probability equal to the sets' Jaccard similarity.

    Each pass hashes every element to a bin and a value, and a bin keeps the minimum value from the
    earliest pass. The first ``size`` passes choose bins at random. Pass ``size + j`` assigns all
    elements to bin ``j``, so every bin of a non-empty set is filled, and the similarity estimate is
    at least as concentrated as with independent MinHashes. A set is skipped once its sketch is
    full, which takes O(``size`` log ``size``) bin updates in addition to one per element.
    """
    sketches = np.full((len(sets), size), EMPTY_BIN)
    elements = sets.values
    set_ids = sets.owners
    passes_done = 0
    while len(elements):
        num_passes = min(
            max(1, _BINNING_BATCH_SIZE // len(elements)), size - passes_done % size
        )
        passes = np.arange(passes_done, passes_done + num_passes, dtype=np.uint64)[
            :, None
        ]
        hashes = mix64(elements + passes * GOLDEN_RATIO_64)
        bins = (
            (hashes >> _VALUE_BITS) * size >> 64 - _VALUE_BITS
            if passes_done < size
            else passes - size
        )
        values = passes << _VALUE_BITS | hashes & (1 << _VALUE_BITS) - 1
        flat_indices = set_ids * size + bins.view(np.int64)
        np.minimum.at(sketches.ravel(), flat_indices.ravel(), values.ravel())
        unfilled = (sketches.max(axis=1) == EMPTY_BIN)[set_ids]
        elements = elements[unfilled]
        set_ids = set_ids[unfilled]
        passes_done = passes_done + num_passes
    return sketches


def choose_rows_per_band(
    size: int, similarity: float, max_false_negative_rate: float
) -> int:
    """Return the largest band size within the false negative limit at ``similarity``, or 1 if none."""
    band_sizes = range(1, size + 1)
    valid_sizes = (
        r
        for r in band_sizes
        if (1 - similarity**r) ** (size // r) <= max_false_negative_rate
    )
    return max(valid_sizes, default=1)


def compute_band_keys(sketches: np.ndarray, rows: int) -> np.ndarray:
    """Hash each band of ``rows`` bins to an LSH key that also depends on the band's position."""
    num_bins = sketches.shape[1] // rows * rows
    bin_hashes = mix64(
        sketches[:, :num_bins] + np.arange(num_bins, dtype=np.uint64) * GOLDEN_RATIO_64
    )
    return bin_hashes.reshape(len(sketches), -1, rows).sum(axis=2).view(np.int64)

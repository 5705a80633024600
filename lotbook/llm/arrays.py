"""Index arithmetic and hashing for ragged data stored in flat NumPy arrays."""

from collections.abc import Sequence

import numpy as np

# The odd 64-bit multipliers of the SplitMix64 generator.
GOLDEN_RATIO_64 = np.uint64(0x9E3779B97F4A7C15)
_MIX_MULTIPLIER = np.uint64(0xBF58476D1CE4E5B9)


def run_offsets(lengths: Sequence[int] | np.ndarray) -> np.ndarray:
    """Return the start offset of each consecutive run, followed by the final end offset."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def run_ids(lengths: np.ndarray) -> np.ndarray:
    """Return the run index of each element, given the lengths of consecutive runs."""
    return np.repeat(np.arange(len(lengths)), lengths)


def concat_ranges(starts: np.ndarray | int, lengths: np.ndarray) -> np.ndarray:
    """Concatenate ``arange(start, start + length)`` for each start and length."""
    offsets = run_offsets(lengths)
    return np.repeat(starts - offsets[:-1], lengths) + np.arange(offsets[-1])


def find_runs(sorted_values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the start offset and length of each run of equal values."""
    is_first = np.ones(len(sorted_values), bool)
    is_first[1:] = sorted_values[1:] != sorted_values[:-1]
    starts = np.flatnonzero(is_first)
    return starts, np.diff(starts, append=len(sorted_values))


def mix_hashes(values: np.ndarray) -> np.ndarray:
    """Mix unsigned 64-bit values in place so that any of their bits can be used for bucketing."""
    values ^= values >> 32
    values *= _MIX_MULTIPLIER
    values ^= values >> 29
    return values


def window_hashes(values: np.ndarray, width: int) -> np.ndarray:
    """Compute a 64-bit hash of each sliding window of ``width`` values, zero-padding the end."""
    padded = np.zeros(len(values) + width, np.uint64)
    padded[: len(values)] = values
    hashes = np.full(len(values), width << 56, np.uint64)
    for shift in range(width):
        hashes += padded[shift : shift + len(values)]
        hashes *= GOLDEN_RATIO_64
    return mix_hashes(hashes)


def buckets(hashes: np.ndarray, bits: int) -> np.ndarray:
    """Map hashes to bucket indices in a table of ``2 ** bits`` entries."""
    return (hashes >> (64 - bits)).view(np.int64)

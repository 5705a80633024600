"""Character-shingle similarity of lines: MinHash band keys to find pairs, Jaccard to verify them.

Signatures use one-permutation hashing, which hashes each shingle once instead of once per
signature value, with the densification of Shrivastava, "Optimal Densification for Fast and
Accurate Minwise Hashing" (2017).
"""

from collections.abc import Sequence
from dataclasses import dataclass
from functools import cache

import numpy as np

from lotbook.llm.arrays import (
    GOLDEN_RATIO_64,
    mix_hashes,
    run_offsets,
    run_ids,
    concat_ranges,
    window_hashes,
)
from lotbook.llm.words import code_points

# Odd 32-bit multipliers, from MurmurHash3.
_BASE = np.uint32(0xCC9E2D51)
_MIXER = np.uint32(0x85EBCA6B)
_EMPTY_BIN = np.uint32(0xFFFFFFFF)
_COLUMN_BATCH_SIZE = 2048


@cache
def _densification_indices(bins: int) -> np.ndarray:
    """Return the source bins to probe when filling an empty bin, indexed by [attempt, bin]."""
    sort_keys = mix_hashes(
        np.arange(1, bins * bins + 1, dtype=np.uint64) * GOLDEN_RATIO_64
    )
    return sort_keys.reshape(bins, bins).argsort(axis=0)


def _jaccard(intersection_sizes: np.ndarray, size_sums: np.ndarray) -> np.ndarray:
    return intersection_sizes / (size_sums - intersection_sizes)


@dataclass(frozen=True)
class LineSimilarity:
    """Near-duplicate criteria for lines, ignoring case and leading or trailing whitespace.

    A pair with Jaccard similarity J shares a band with probability 1 - (1 - J ** band_size) **
    bands: by default 0.9992 at the threshold and 0.99997 at 0.85.
    """

    threshold: float = 0.8
    shingle_chars: int = 8
    bands: int = 18
    band_size: int = 5

    def _spelled(self, lines: Sequence[str]) -> tuple[np.ndarray, np.ndarray]:
        """Return code points and lengths of the normalized lines, padded to at least one shingle."""
        padded = [
            line.strip().lower().ljust(self.shingle_chars, "\n") for line in lines
        ]
        return code_points("".join(padded)), np.fromiter(map(len, padded), np.int64)

    def signatures(self, lines: Sequence[str]) -> np.ndarray:
        """Compute MinHash signatures: the minimum shingle hash for each line and bin."""
        char_codes, lengths = self._spelled(lines)
        bins = self.bands * self.band_size
        overlap = self.shingle_chars - 1
        hashes = np.zeros(len(char_codes), np.uint32)
        for shift in range(self.shingle_chars):
            hashes[: len(char_codes) - shift] += char_codes[shift:]
            hashes *= _BASE
        hashes ^= hashes >> 15
        hashes *= _MIXER
        flat_indices = np.repeat(np.arange(len(lines)) * bins, lengths)
        flat_indices += ((hashes >> 16) * bins) >> 16
        hashes >>= 1
        # Exclude windows that cross a line boundary.
        hashes[
            concat_ranges(lengths.cumsum() - overlap, np.full(len(lines), overlap))
        ] = _EMPTY_BIN

        min_hashes = np.full(len(lines) * bins, _EMPTY_BIN)
        np.minimum.at(min_hashes, flat_indices, hashes)
        densified = min_hashes.copy()
        empty_indices = np.flatnonzero(min_hashes == _EMPTY_BIN)
        bin_ids = empty_indices % bins
        for probe_offsets in _densification_indices(bins) - np.arange(bins):
            densified[empty_indices] = probed_hashes = min_hashes[
                empty_indices + probe_offsets[bin_ids]
            ]
            still_empty = np.flatnonzero(probed_hashes == _EMPTY_BIN)
            empty_indices = empty_indices[still_empty]
            bin_ids = bin_ids[still_empty]
        return densified.reshape(len(lines), bins)

    def band_keys(self, lines: Sequence[str]) -> np.ndarray:
        """Return a 64-bit key per line and band, hashed from the band index and signature values."""
        banded = self.signatures(lines).reshape(len(lines), self.band_size, self.bands)
        keys = np.arange(1, self.bands + 1, dtype=np.uint64) * GOLDEN_RATIO_64
        for row in range(self.band_size):
            keys = mix_hashes((keys + banded[:, row]) * GOLDEN_RATIO_64)
        return keys.view(np.int64)

    def shingle_sets(self, lines: Sequence[str]) -> list[np.ndarray]:
        """Return the distinct shingles of each line as 64-bit hashes in ascending order."""
        char_codes, lengths = self._spelled(lines)
        hashes = window_hashes(char_codes, self.shingle_chars)
        sets = []
        for start, length in zip(run_offsets(lengths).tolist(), lengths.tolist()):
            shingles = np.sort(hashes[start : start + length - self.shingle_chars + 1])
            sets.append(
                np.concatenate(
                    [shingles[:1], shingles[1:][shingles[1:] != shingles[:-1]]]
                )
            )
        return sets

    def of_pairs(self, lines: Sequence[str], other_lines: Sequence[str]) -> np.ndarray:
        """Compute the element-wise Jaccard similarity of ``lines`` and ``other_lines``."""
        intersection_sizes, size_sums = [], []
        for pair in zip(self.shingle_sets(lines), self.shingle_sets(other_lines)):
            merged = np.sort(np.concatenate(pair), kind="stable")
            intersection_sizes.append(np.count_nonzero(merged[1:] == merged[:-1]))
            size_sums.append(len(merged))
        return _jaccard(np.array(intersection_sizes), np.array(size_sums))

    def matches_between(
        self, sets: Sequence[np.ndarray], left: np.ndarray, right: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the pairs of ``left`` and ``right`` indices into ``sets`` that meet the threshold.

        Intersection sizes come from a matrix product over the shingles found in at least two sets.
        """
        sizes = np.fromiter(map(len, sets), np.int64)
        _, shingle_ids, counts = np.unique(
            np.concatenate(sets), return_inverse=True, return_counts=True
        )
        is_shared = (counts > 1)[shingle_ids]
        column_offsets = run_offsets(counts > 1)
        rows = run_ids(sizes)[is_shared]
        columns = column_offsets[shingle_ids[is_shared]]
        can_match = np.bincount(rows, minlength=len(sets)) / sizes >= self.threshold
        left = left[can_match[left]]
        right = right[can_match[right]]

        intersection_sizes = np.zeros((len(left), len(right)))
        for start in range(
            0, column_offsets[-1] if intersection_sizes.size else 0, _COLUMN_BATCH_SIZE
        ):
            incidence = np.zeros(
                (len(sets), min(_COLUMN_BATCH_SIZE, column_offsets[-1] - start)),
                np.float32,
            )
            in_batch = (columns >= start) & (columns < start + _COLUMN_BATCH_SIZE)
            incidence[rows[in_batch], columns[in_batch] - start] = 1
            intersection_sizes += incidence[left] @ incidence[right].T
        matches = np.nonzero(
            _jaccard(intersection_sizes, sizes[left, None] + sizes[right])
            >= self.threshold
        )
        return left[matches[0]], right[matches[1]]

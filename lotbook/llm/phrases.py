"""Exact matching of fixed-length word n-grams against a set of target sequences."""

from collections.abc import Iterable

import numpy as np

from lotbook.llm.arrays import buckets, run_offsets, concat_ranges, window_hashes
from lotbook.llm.words import Words

_PREFILTER_BITS = 20


class PhraseIndex:
    """An index of all word n-grams in (target id, word hashes) pairs, keyed by 64-bit hash."""

    def __init__(self, sequences: Iterable[tuple[int, np.ndarray]], ngram_size: int):
        chunks = [
            (np.empty(0, np.uint64), np.empty(0, np.int64), np.empty(0, np.int64))
        ]
        for target_id, word_hashes in sequences:
            ngrams = window_hashes(word_hashes, ngram_size)[
                : max(len(word_hashes) - ngram_size + 1, 0)
            ]
            ngrams, starts = np.unique(ngrams, return_index=True)
            chunks.append((ngrams, np.full(len(ngrams), target_id), starts))
        hashes, target_ids, starts = map(np.concatenate, zip(*chunks))
        order = np.argsort(hashes)
        self._width = ngram_size
        self._hashes = hashes[order]
        self._targets = target_ids[order]
        self._starts = starts[order]
        self._screen = np.zeros(1 << _PREFILTER_BITS, bool)
        self._screen[buckets(hashes, _PREFILTER_BITS)] = True

    def search(self, words: Words) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return each match's text index, target id, and word offset where the target would start."""
        hashes = window_hashes(words.hashes, self._width)
        offsets = run_offsets(words.counts)
        positions = np.flatnonzero(self._screen.take(buckets(hashes, _PREFILTER_BITS)))
        text_indices = np.searchsorted(offsets, positions, "right") - 1
        starts, ends = (
            np.searchsorted(self._hashes, hashes[positions], side)
            for side in ("left", "right")
        )
        # Exclude windows that cross a text boundary.
        counts = (ends - starts) * (
            positions + self._width <= offsets[text_indices + 1]
        )
        text_indices, positions, entries = (
            text_indices.repeat(counts),
            positions.repeat(counts),
            concat_ranges(starts, counts),
        )
        return (
            text_indices,
            self._targets[entries],
            positions - offsets[text_indices] - self._starts[entries],
        )

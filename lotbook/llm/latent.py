"""Latent semantic retrieval of a bounded set of target passages across a corpus.

Passages are L2-normalized TF-IDF vectors over hashed terms. Only target terms contribute to the
dot product, so the matrix has columns only for those; other terms affect only a passage's norm.
"""

from dataclasses import dataclass
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from lotbook.llm.arrays import buckets, run_offsets, run_ids, concat_ranges, find_runs
from lotbook.llm.batches import decode_texts, aggregate_array
from lotbook.llm.words import Words, split_normalized_words

PASSAGE_WORDS = 24

_TERM_BITS = 20
_NO_TERM_SENTINEL = 1 << _TERM_BITS
_OVERSAMPLING = 8
_PASSAGE_BATCH_SIZE = 512


def hash_terms(words: Words) -> np.ndarray:
    """Map each word to its hashed term id."""
    return buckets(words.hashes, _TERM_BITS).astype(np.int32)


class Passages(NamedTuple):
    """Word windows covering a batch of texts. Each text's last window is aligned to its end."""

    texts: np.ndarray  # index of each passage's source text
    starts: np.ndarray  # word offset within that text
    sizes: np.ndarray
    terms: np.ndarray  # one sorted row per passage, padded for short texts

    @classmethod
    def of(cls, words: Words, stride: int = PASSAGE_WORDS) -> "Passages":
        """Split texts into passages that start every ``stride`` words."""
        last_start = np.maximum(words.counts - PASSAGE_WORDS, 0)
        counts = (-(-last_start // stride) + 1) * (words.counts > 0)
        text_idx = run_ids(counts)
        starts = np.minimum(concat_ranges(0, counts) * stride, last_start[text_idx])
        sizes = np.minimum(words.counts, PASSAGE_WORDS)[text_idx]
        windows = np.lib.stride_tricks.sliding_window_view(
            np.pad(hash_terms(words), (0, PASSAGE_WORDS)), PASSAGE_WORDS
        )
        terms = windows[run_offsets(words.counts)[text_idx] + starts]
        terms[np.arange(PASSAGE_WORDS) >= sizes[:, None]] = _NO_TERM_SENTINEL
        terms.sort(axis=1)
        return cls(text_idx, starts, sizes, terms)


def _count_passages(totals: np.ndarray, documents: pa.RecordBatch) -> None:
    """Add per-term passage counts to ``totals``. The last element holds the total passage count."""
    terms = Passages.of(split_normalized_words(decode_texts(documents["text"]))).terms
    np.add.at(
        totals,
        terms[(np.diff(terms, prepend=-1) > 0) & (terms != _NO_TERM_SENTINEL)],
        1.0,
    )
    totals[_NO_TERM_SENTINEL] += len(terms)


def compute_idf(documents: DataFrame) -> tuple[np.ndarray, int]:
    """Return the smoothed passage-level IDF of each hashed term and the total passage count."""
    counts = aggregate_array(
        documents.select("text"), _count_passages, (_NO_TERM_SENTINEL + 1,)
    )
    idf = 1 + np.log((1 + counts[_NO_TERM_SENTINEL]) / (1 + counts))
    idf[_NO_TERM_SENTINEL] = 0
    return idf.astype(np.float32), int(counts[_NO_TERM_SENTINEL])


class TermSpace:
    """Computes products with a passage TF-IDF matrix restricted to the target vocabulary."""

    def __init__(self, idf: np.ndarray, targets: Passages):
        target_terms = np.setdiff1d(targets.terms, [_NO_TERM_SENTINEL])
        self.size = len(target_terms)
        self._idf = idf
        # Out-of-vocabulary terms share one extra column with zero weight.
        self._weights = np.append(idf[target_terms], np.float32(0))[:, None]
        self._columns = np.full(len(idf), self.size, np.min_scalar_type(self.size))
        self._columns[target_terms] = np.arange(self.size)

    def weighted(self, matrix: np.ndarray) -> np.ndarray:
        """Scale each term's row by its IDF and append a zero row, as ``times`` expects."""
        return (
            np.pad(matrix, ((0, 1), (0, 0))).astype(np.float32, order="C")
            * self._weights
        )

    def _norms(self, terms: np.ndarray) -> np.ndarray:
        # The n-th occurrence of a term increases its squared frequency by 2n - 1.
        occurrences = np.ones(terms.shape[::-1], np.float32)
        for pos, is_repeat in enumerate((terms[:, 1:] == terms[:, :-1]).T, 1):
            occurrences[pos] += occurrences[pos - 1] * is_repeat
        return np.sqrt(
            ((2 * occurrences.T - 1) * self._idf.take(terms) ** 2).sum(
                axis=1, keepdims=True
            )
        )

    def _sums(self, columns: np.ndarray, weighted_matrix: np.ndarray) -> np.ndarray:
        sums = np.zeros((len(columns), weighted_matrix.shape[1]), np.float32)
        for batch_start in range(0, len(columns), _PASSAGE_BATCH_SIZE):
            batch = slice(batch_start, batch_start + _PASSAGE_BATCH_SIZE)
            for column_idx in columns[batch].T:
                sums[batch] += weighted_matrix.take(column_idx, axis=0)
        return sums

    def times(self, passages: Passages, weighted_matrix: np.ndarray) -> np.ndarray:
        """Compute A @ M, where A is the TF-IDF matrix of ``passages``."""
        sums = self._sums(self._columns.take(passages.terms), weighted_matrix)
        return sums / self._norms(passages.terms)

    def add_gram_product(
        self, total: np.ndarray, passages: Passages, weighted_matrix: np.ndarray
    ) -> None:
        """Add A.T @ A @ M to ``total``."""
        columns = self._columns.take(passages.terms)
        rows = self._sums(columns, weighted_matrix) / self._norms(passages.terms) ** 2
        order = np.argsort(columns, axis=None, kind="stable")[
            : np.sum(columns < self.size)
        ]
        column_idx = columns.ravel()[order]
        passage_idx = order // PASSAGE_WORDS
        run_starts, run_lengths = find_runs(column_idx)
        # Sum columns with the same occurrence count in one vectorized step.
        for count in np.unique(run_lengths):
            starts = run_starts[run_lengths == count]
            sums = rows.take(
                passage_idx[starts + np.arange(count)[:, None]], axis=0
            ).sum(axis=0)
            total[column_idx[starts]] += sums * self._weights[column_idx[starts]]


def _accumulate_sketch(
    total: np.ndarray, documents: pa.RecordBatch, space: TermSpace, probe: np.ndarray
) -> None:
    space.add_gram_product(
        total,
        Passages.of(split_normalized_words(decode_texts(documents["text"]))),
        probe,
    )


def right_singular_vectors(
    documents: DataFrame,
    corpus_weight: float,
    targets: Passages,
    space: TermSpace,
    rank: int,
    passes: int,
) -> np.ndarray:
    """Compute the top right singular vectors of the target and corpus passages by randomized SVD.

    Each pass multiplies a thin probe matrix by A.T @ A across the cluster; passes after the first are
    power iterations. The vectors come from the Nystrom form of the last product (Halko et al.,
    "Finding Structure with Randomness", 2011). Corpus rows are weighted by ``corpus_weight``.
    """
    sketch = np.random.default_rng(0).standard_normal(
        (space.size, rank + _OVERSAMPLING)
    )
    for _ in range(passes):
        probe, _ = np.linalg.qr(sketch)
        accumulate = partial(
            _accumulate_sketch, space=space, probe=space.weighted(probe)
        )
        sketch = corpus_weight * aggregate_array(
            documents.select("text"), accumulate, probe.shape
        )
        space.add_gram_product(sketch, targets, space.weighted(probe))
    eigenvalues, eigenvectors = np.linalg.eigh(probe.T @ sketch)
    is_significant = eigenvalues > 1e-5 * eigenvalues.max()
    factor = sketch @ (
        eigenvectors[:, is_significant] / np.sqrt(eigenvalues[is_significant])
    )
    return np.linalg.svd(factor, full_matrices=False).U[:, :rank]


@dataclass(frozen=True)
class LatentIndex:
    """A similarity search index of target passages embedded in the latent space."""

    space: TermSpace
    projection: np.ndarray
    targets: np.ndarray  # shape: (latent dimensions, targets)

    @classmethod
    def of(
        cls, targets: Passages, space: TermSpace, basis: np.ndarray
    ) -> "LatentIndex":
        """Build the index by projecting the targets onto ``basis``.

        Each target is rescaled so that a passage containing it scores about 1, regardless of how
        much of it the truncated basis retains and even if it is shorter than a passage.
        """
        projection = space.weighted(basis)
        embeddings = space.times(targets, projection)
        scale = (embeddings**2).sum(axis=1) * np.sqrt(
            targets.sizes / PASSAGE_WORDS, dtype=np.float32
        )
        return cls(space, projection, np.ascontiguousarray(embeddings.T / scale))

    def search(
        self, passages: Passages, min_cosine: float
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the passage and target indices of pairs with a latent cosine of at least ``min_cosine``."""
        embeddings = self.space.times(passages, self.projection)
        num_targets = self.targets.shape[1]
        matches = [np.empty(0, np.int64)]
        for batch_start in range(0, len(embeddings), _PASSAGE_BATCH_SIZE):
            cosines = (
                embeddings[batch_start : batch_start + _PASSAGE_BATCH_SIZE]
                @ self.targets
            )
            matches.append(
                batch_start * num_targets + np.flatnonzero(cosines >= min_cosine)
            )
        return np.divmod(np.concatenate(matches), num_targets)

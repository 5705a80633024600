"""Viterbi decoding of word sequences with a constant penalty for switching labels."""

import numpy as np

_BLOCK_SIZE = 128


def _compute_score_gaps(scores: np.ndarray, penalties: np.ndarray) -> np.ndarray:
    """Return the best path score for each label and word, relative to the best at that word.

    The recurrence is vectorized across blocks of words, each starting from a guessed state. Blocks
    with a wrong guess are recomputed until convergence, which exactly matches the sequential
    result. A score gap never persists past one label switch, so two passes almost always suffice
    (Maleki et al., "Parallelizing Dynamic Programming Through Rank Convergence", 2014).
    """
    num_labels, num_words = scores.shape
    padding = -num_words % _BLOCK_SIZE
    emissions = (
        np.pad(scores, ((0, 0), (0, padding)))
        .reshape(num_labels, -1, _BLOCK_SIZE)
        .transpose(2, 0, 1)
    )
    switch_scores = -np.pad(penalties, (0, padding)).reshape(-1, _BLOCK_SIZE).T
    gaps = np.empty(emissions.shape, scores.dtype)
    start_gaps = np.zeros(emissions.shape[1:], scores.dtype)
    stale_blocks = np.arange(emissions.shape[2])
    while len(stale_blocks):
        previous = start_gaps[:, stale_blocks]
        steps = emissions.take(stale_blocks, axis=2)
        for step, switch_score in zip(steps, switch_scores.take(stale_blocks, axis=1)):
            step += np.maximum(previous, switch_score)
            step -= step.max(axis=0)
            previous = step
        gaps[:, :, stale_blocks] = steps
        end_gaps = gaps[-1, :, :-1]
        stale_blocks = 1 + np.flatnonzero((end_gaps != start_gaps[:, 1:]).any(axis=0))
        start_gaps[:, 1:] = end_gaps
    return gaps.transpose(1, 2, 0).reshape(num_labels, -1)[:, :num_words]


def decode_spans(
    scores: np.ndarray, is_sequence_start: np.ndarray, penalty: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the start index and label of each span on the Viterbi paths, in order.

    ``scores`` holds integers indexed by label and word, and ``is_sequence_start`` marks the first
    word of each sequence. Ties prefer the current label, then the lowest one.
    """
    gaps = _compute_score_gaps(
        scores, np.where(is_sequence_start, 0, penalty).astype(scores.dtype)
    )
    is_span_start = is_sequence_start | (np.roll(gaps, 1, axis=1) < -penalty)
    backpointers = np.maximum.accumulate(
        is_span_start * np.arange(len(is_sequence_start), dtype=np.int32), axis=1
    )
    starts = []
    labels = []
    end = len(is_sequence_start)
    while end:
        label = gaps[:, end - 1].argmax()
        end = backpointers[label, end - 1]
        starts.append(end)
        labels.append(label)
    return np.array(starts[::-1], np.int64), np.array(labels[::-1], np.int64)

"""Detect documents that contain benchmark items, verbatim or paraphrased.

Latent semantic retrieval generates candidate items for every passage of every document. Each
candidate is verified using the longest common subsequence of the item's words and the text around
the passage. Words are IDF-weighted so that stop words alone cannot produce a match. A lower
overlap threshold applies if the item's answer is present.

A run of consecutive item words (an n-gram) counts as contamination however little of the item it
covers. It may be too small a part of any passage to reach the cosine threshold, so n-grams are
matched exactly at every word offset. Items short enough to overlap by chance are also matched
exactly, and only count when their answer is present.
"""

import warnings
from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass
from functools import partial, reduce
from itertools import compress
from math import ceil
from typing import NamedTuple

import numpy as np
from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F

from lotbook.llm.arrays import run_offsets
from lotbook.llm.batches import Columns, annotate_documents
from lotbook.llm.corpus import DOCUMENT_KEY, document_key_columns
from lotbook.llm.latent import (
    PASSAGE_WORDS,
    LatentIndex,
    Passages,
    TermSpace,
    compute_idf,
    right_singular_vectors,
    hash_terms,
)
from lotbook.llm.phrases import PhraseIndex
from lotbook.llm.words import Words, split_normalized_words
from lotbook.operators.groups import constant_rows, join_groups, aggregate_by
from lotbook.sources.scratch import materialize

_MATCH_FIELDS = {"item_id": "BIGINT", "overlap": "DOUBLE", "has_answer": "BOOLEAN"}
_FALLBACK_ANSWER_WORDS = 4
_LEAD_IN_WORDS = 3  # e.g. "the answer is"

# Each match is (text index, item id, overlap, has_answer).
_Matches = Iterator[tuple[int, int | None, float, bool]]


@dataclass(frozen=True)
class ContaminationConfig:
    """Settings for contamination detection."""

    rank: int = (
        248  # latent dimensions; a lower rank yields more false candidates to verify
    )
    svd_passes: int = 1
    min_cosine: float = (
        0.25  # a verbatim item split evenly across two passages scores about 0.5
    )
    min_overlap: float = 0.65
    min_overlap_with_answer: float = 0.5
    min_run_words: int = (
        8  # this many consecutive words are a match regardless of overlap
    )
    min_item_words: int = (
        6  # shorter items occur by chance, so their answer must also match
    )
    block_bytes: int = (
        1 << 19
    )  # size of the item block held in memory and searched at once


class _BenchmarkItem(NamedTuple):
    item_id: int | None
    words: list[int]
    shares: list[float]  # normalized IDF weight of each word
    answer: np.ndarray


def common_subsequence_weight(
    words: list[int], weights: list[float], text: np.ndarray
) -> float:
    """Return the maximum total weight of a common subsequence of ``words`` and ``text``."""
    best = np.zeros(len(text) + 1)
    for word, weight in zip(words, weights):
        best[1:] = np.maximum.accumulate(
            np.maximum(best[1:], best[:-1] + weight * (text == word))
        )
    return float(best[-1])


def _verify_candidate(
    item: _BenchmarkItem,
    text: np.ndarray,
    start: int,
    has_run: bool,
    search: ContaminationConfig,
) -> tuple[float, bool] | None:
    """Return ``(overlap, has_answer)`` if the item matches near word offset ``start``, else None.

    An exact n-gram match (``has_run``) bypasses the overlap thresholds.
    """
    margin = PASSAGE_WORDS + len(item.words) // 2
    window = text[
        max(start - margin, 0) : start + len(item.words) + len(item.answer) + margin
    ]
    window_words = set(window.tolist())
    shared_positions = [
        pos for pos, word in enumerate(item.words) if word in window_words
    ]
    weights = [item.shares[pos] for pos in shared_positions]
    if not has_run and sum(weights) < min(
        search.min_overlap, search.min_overlap_with_answer
    ):
        return None
    overlap = common_subsequence_weight(
        [item.words[pos] for pos in shared_positions], weights, window
    )
    has_answer = item.answer.tobytes() in window.tobytes()
    threshold = search.min_overlap_with_answer if has_answer else search.min_overlap
    return (
        (round(overlap, 6), has_answer)
        if has_run or round(overlap, 6) >= threshold
        else None
    )


def _deduplicate_candidates(
    texts: np.ndarray, items: np.ndarray, starts: np.ndarray
) -> set[tuple]:
    """Deduplicate candidates by text, item and start offset rounded to half a passage."""
    step = PASSAGE_WORDS // 2
    return set(
        zip(
            texts.tolist(),
            items.tolist(),
            ((starts + step // 2) // step * step).tolist(),
        )
    )


def _iter_verified_matches(
    words: Words,
    items: list[_BenchmarkItem],
    runs: PhraseIndex,
    search: ContaminationConfig,
    resembling: Iterable[tuple] = (),
) -> _Matches:
    """Yield the best match per text and item among n-gram hits and verified ``resembling`` candidates."""
    exact_candidates = _deduplicate_candidates(*runs.search(words))
    offsets = run_offsets(words.counts)
    best: dict[tuple[int, int], tuple[float, bool]] = {}
    for text_idx, item_idx, start in sorted(exact_candidates.union(resembling)):
        text_words = words.hashes[offsets[text_idx] : offsets[text_idx + 1]]
        has_run = (text_idx, item_idx, start) in exact_candidates
        if evidence := _verify_candidate(
            items[item_idx], text_words, start, has_run, search
        ):
            best[text_idx, item_idx] = max(
                evidence, best.get((text_idx, item_idx), evidence)
            )
    return (
        (text_idx, items[item_idx].item_id, *evidence)
        for (text_idx, item_idx), evidence in best.items()
    )


def _match_long_items(
    words: Words,
    items: list[_BenchmarkItem],
    targets: Passages,
    index: LatentIndex,
    runs: PhraseIndex,
    search: ContaminationConfig,
) -> _Matches:
    passages = Passages.of(words)
    passage_idx, target_idx = index.search(passages, search.min_cosine)
    starts = passages.starts[passage_idx] - targets.starts[target_idx]
    candidates = _deduplicate_candidates(
        passages.texts[passage_idx], targets.texts[target_idx], starts
    )
    return _iter_verified_matches(words, items, runs, search, candidates)


def _match_short_items(
    words: Words,
    items: list[_BenchmarkItem],
    questions: PhraseIndex,
    search: ContaminationConfig,
) -> _Matches:
    """Match short items that appear verbatim and are followed by their answer.

    The answer must start within one passage, or within ``_LEAD_IN_WORDS`` if the question and
    answer together have fewer than ``min_item_words`` words.
    """
    offsets = run_offsets(words.counts)
    matches = set()
    for text_idx, item_idx, start in zip(
        *(column.tolist() for column in questions.search(words))
    ):
        question_len = len(items[item_idx].words)
        answer = items[item_idx].answer
        max_gap = (
            PASSAGE_WORDS
            if question_len + len(answer) >= search.min_item_words
            else _LEAD_IN_WORDS
        )
        following_words = words.hashes[
            offsets[text_idx] + start + question_len : offsets[text_idx + 1]
        ]
        if answer.tobytes() in following_words[: max_gap + len(answer)].tobytes():
            matches.add((text_idx, item_idx))
    return (
        (text_idx, items[item_idx].item_id, 1.0, True)
        for text_idx, item_idx in sorted(matches)
    )


def _apply_matchers(
    texts: list[str], finders: list[Callable[[Words], _Matches]]
) -> Columns:
    words = split_normalized_words(texts)
    matches = [[] for _ in texts]
    for matcher in finders:
        for text_idx, *match in matcher(words):
            matches[text_idx].append(tuple(match))
    return [matches]


def _get_quote_variants(row: Row) -> list[np.ndarray]:
    """Return the word hashes of a quoted item plus its answer, before and after line deduplication.

    Line deduplication removes a quotation's inner lines. The first and last remain because they
    are part of the surrounding document's own lines.
    """
    lines = row.text.split("\n")
    lines = [
        line
        for line, count in zip(lines, split_normalized_words(lines).counts)
        if count
    ]
    variants = [lines, [lines[0], lines[-1]]] if len(lines) > 2 else [lines]
    return [
        split_normalized_words([*variant, row.answer or ""]).hashes
        for variant in variants
    ]


def _build_phrase_index(rows: list[Row], search: ContaminationConfig) -> PhraseIndex:
    variants = (
        (i, variant)
        for i, row in enumerate(rows)
        for variant in _get_quote_variants(row)
    )
    return PhraseIndex(variants, search.min_run_words)


def _build_benchmark_item(row: Row, idf: np.ndarray) -> _BenchmarkItem:
    words = split_normalized_words([row.text])
    answer = split_normalized_words([row.answer or ""]).hashes
    weights = idf[hash_terms(words)].astype(float)
    return _BenchmarkItem(
        row.item_id,
        words.hashes.tolist(),
        (weights / weights.sum()).tolist(),
        answer if len(answer) else words.hashes[-_FALLBACK_ANSWER_WORDS:],
    )


def _build_long_item_matcher(
    documents: DataFrame,
    rows: list[Row],
    idf: np.ndarray,
    num_passages: int,
    search: ContaminationConfig,
) -> Callable[[Words], _Matches]:
    targets = Passages.of(
        split_normalized_words([row.text for row in rows]), PASSAGE_WORDS // 2
    )
    space = TermSpace(idf, targets)
    # Give the corpus the same total weight as the items so that the SVD retains their rare terms.
    corpus_weight = len(targets.texts) / max(num_passages, 1)
    basis = right_singular_vectors(
        documents, corpus_weight, targets, space, search.rank, search.svd_passes
    )
    return partial(
        _match_long_items,
        items=[_build_benchmark_item(row, idf) for row in rows],
        targets=targets,
        index=LatentIndex.of(targets, space, basis),
        runs=_build_phrase_index(rows, search),
        search=search,
    )


def _build_short_item_matchers(
    rows: list[Row], idf: np.ndarray, search: ContaminationConfig
) -> Iterator[Callable[[Words], _Matches]]:
    items = [_build_benchmark_item(row, idf) for row in rows]
    for length in sorted({len(item.words) for item in items}):
        group = [item for item in items if len(item.words) == length]
        questions = PhraseIndex(
            enumerate(np.array(item.words, np.uint64) for item in group), length
        )
        yield partial(
            _match_short_items, items=group, questions=questions, search=search
        )
    if rows:
        yield partial(
            _iter_verified_matches,
            items=items,
            runs=_build_phrase_index(rows, search),
            search=search,
        )


def _find_block_contamination(
    documents: DataFrame, finders: list[Callable[[Words], _Matches]]
) -> DataFrame:
    fields = ", ".join(
        f"{name}: {data_type}" for name, data_type in _MATCH_FIELDS.items()
    )
    texts = documents.select("doc_id", *document_key_columns(), "text")
    annotated = annotate_documents(
        texts,
        partial(_apply_matchers, finders=finders),
        f"leaks ARRAY<STRUCT<{fields}>>",
    )
    return materialize(
        annotated.select("doc_id", *DOCUMENT_KEY, F.inline("leaks")), "leaks"
    )


def _split_searchable_items(
    rows: list[Row], search: ContaminationConfig
) -> tuple[list[Row], list[Row]]:
    """Split rows into long items and non-empty short items with an answer, dropping the rest."""
    lengths = split_normalized_words([row.text for row in rows]).counts
    has_answer = split_normalized_words([row.answer or "" for row in rows]).counts > 0
    is_long = lengths >= max(search.min_item_words, 1)
    is_short = ~is_long & (lengths > 0) & has_answer
    return list(compress(rows, is_long)), list(compress(rows, is_short))


def _find_contamination(
    documents: DataFrame, benchmark: DataFrame, search: ContaminationConfig
) -> DataFrame:
    """Return one row per document and matched item. Each block of items scans the corpus twice."""
    answer_expr = "answer" if "answer" in benchmark.columns else "NULL"
    items = benchmark.selectExpr(
        "bigint(item_id) AS item_id",
        "coalesce(text, '') AS text",
        f"string({answer_expr}) AS answer",
    )
    total_bytes = (
        items.agg(F.sum(F.octet_length(F.concat_ws("", "text", "answer")))).first()[0]
        or 0
    )
    num_blocks = max(ceil(total_bytes / search.block_bytes), 1)
    num_skipped = 0
    idf, num_passages = compute_idf(documents)

    key_fields = dict.fromkeys(("doc_id", *DOCUMENT_KEY), "BIGINT")
    match_dfs = [
        constant_rows(documents.sparkSession, [], **key_fields, **_MATCH_FIELDS)
    ]
    for block in range(num_blocks):
        in_block = F.pmod(F.xxhash64("item_id", "text"), F.lit(num_blocks)) == block
        rows = items.filter(in_block).distinct().collect()
        long_items, short_items = _split_searchable_items(rows, search)
        num_skipped += len(rows) - len(long_items) - len(short_items)
        matchers = list(_build_short_item_matchers(short_items, idf, search))
        if long_items:
            matchers.append(
                _build_long_item_matcher(
                    documents, long_items, idf, num_passages, search
                )
            )
        if matchers:
            match_dfs.append(_find_block_contamination(documents, matchers))
    if num_skipped:
        warnings.warn(
            f"{num_skipped} benchmark item(s) left unsearched: they have no words, "
            f"or fewer than {search.min_item_words} and no answer",
            stacklevel=3,
        )
    return reduce(DataFrame.union, match_dfs)


def contamination_report(
    documents: DataFrame,
    benchmark: DataFrame,
    search: ContaminationConfig = ContaminationConfig(),
) -> DataFrame:
    """Return the ``doc_id``, a ``contaminated`` flag and match details for each input row.

    The details are the matched ``item_ids``, the maximum ``overlap``, and ``has_answer``, which is
    true if any match includes its answer. ``benchmark`` has ``item_id``, ``text`` and optionally
    ``answer``. An item without an answer is treated as a completion task, with its last four words
    as the answer. ``min_run_words`` consecutive words of an item are a match regardless of overlap.

    Items shorter than ``min_item_words`` must appear verbatim, followed by their answer. Short
    items without an answer and items without words are skipped, and a warning reports the count.

    The full text is searched, ignoring case and punctuation. Null and empty texts are never
    flagged. Null ids and duplicate rows are preserved, and duplicate items are listed once. Other
    columns are ignored. An empty benchmark flags nothing, and empty input returns no rows.
    """
    match_summary = aggregate_by(
        _find_contamination(documents, benchmark, search),
        DOCUMENT_KEY,
        item_ids="sort_array(collect_set(item_id))",
        overlap="max(overlap)",
        has_answer="bool_or(has_answer)",
    )
    return join_groups(
        documents.select("doc_id", *document_key_columns()), match_summary, DOCUMENT_KEY
    ).selectExpr(
        "doc_id",
        "overlap IS NOT NULL AS contaminated",
        "coalesce(item_ids, array()) AS item_ids",
        "coalesce(overlap, 0) AS overlap",
        "coalesce(has_answer, false) AS has_answer",
    )


def drop_contaminated(
    documents: DataFrame,
    benchmark: DataFrame,
    search: ContaminationConfig = ContaminationConfig(),
) -> DataFrame:
    """Drop the rows that ``contamination_report`` would flag, leaving the rest unchanged."""
    contaminated_keys = _find_contamination(documents, benchmark, search).select(
        *DOCUMENT_KEY
    )
    keyed_documents = documents.select(
        *document_key_columns(), F.struct("*").alias("document")
    )
    return keyed_documents.join(
        contaminated_keys, list(DOCUMENT_KEY), "left_anti"
    ).select("document.*")

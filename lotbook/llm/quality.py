"""Score document quality with length and repetition rules and a calibrated n-gram classifier."""

from collections import Counter
from dataclasses import dataclass
from functools import partial
from itertools import islice

import numpy as np
import pyarrow as pa
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.linalg import VectorUDT
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from lotbook.llm.arrays import (
    GOLDEN_RATIO_64,
    buckets,
    run_offsets,
    run_ids,
    concat_ranges,
    find_runs,
    window_hashes,
)
from lotbook.llm.batches import (
    Batches,
    Columns,
    annotate_documents,
    decode_texts,
    configure_session,
    iter_slices,
)
from lotbook.llm.calibration import Calibration
from lotbook.llm.corpus import sample_labelled_documents
from lotbook.llm.words import Words, split_on_whitespace
from lotbook.sources.scratch import materialize

SYMBOLS = "#*$%&|<>"
MIN_WORDS = 20
REPEAT_WINDOW_WORDS = 8
MAX_REPEATED_PERCENT = 30

_WORD_ORDERS = (1, 2)
_CHARACTER_ORDERS = (3,)
_FEATURE_BITS = 17
_CALIBRATION_FOLDS = 5

_RESULT_SCHEMA = (
    "n_words BIGINT, word_chars BIGINT, n_symbols BIGINT, n_dup_lines BIGINT, "
    "n_repeat_words BIGINT, base_failed BOOLEAN, kept BOOLEAN, quality_score DOUBLE"
)


class _NgramFeatures:
    """Sparse matrix of hashed n-gram features for a batch of texts.

    Each value is the square root of the n-gram's relative frequency in its text. This gives rows
    unit L2 norm regardless of text length, and gives repetitive texts a lower total weight.
    """

    def __init__(self, words: Words):
        cell_keys = []
        for values, lengths, orders in (
            (words.hashes, words.counts, _WORD_ORDERS),
            (words.points, np.diff(words.text_starts), _CHARACTER_ORDERS),
        ):
            rows = np.repeat(
                np.arange(len(lengths), dtype=np.uint32) << _FEATURE_BITS, lengths
            )
            for order in orders:
                columns = buckets(window_hashes(values, order), _FEATURE_BITS)
                ngrams = rows | columns.astype(np.uint32)
                tail_lengths = np.minimum(lengths, order - 1)
                cell_keys.append(
                    np.delete(
                        ngrams,
                        concat_ranges(lengths.cumsum() - tail_lengths, tail_lengths),
                    )
                )
        sorted_keys = np.sort(np.concatenate(cell_keys))
        run_starts, counts = find_runs(sorted_keys)
        self.texts = len(words.counts)
        self.rows = (sorted_keys[run_starts] >> _FEATURE_BITS).astype(np.int64)
        self.columns = sorted_keys[run_starts] & ((1 << _FEATURE_BITS) - 1)
        self.values = np.sqrt(counts / np.bincount(self.rows, counts)[self.rows])


@dataclass(frozen=True)
class QualityModel:
    """A logistic regression on hashed word and character n-grams."""

    weights: np.ndarray
    intercept: float
    calibration: Calibration = Calibration()

    def margins(self, words: Words) -> np.ndarray:
        """Return the uncalibrated log-odds that each text is high quality."""
        features = _NgramFeatures(words)
        products = features.values * self.weights.take(features.columns)
        return self.intercept + np.bincount(features.rows, products, features.texts)


def _build_feature_vectors(examples_df: DataFrame) -> DataFrame:
    """Return the ``label`` and sparse ``features`` vector for each example."""
    schema = StructType().add("label", "integer").add("features", VectorUDT())
    arrow_schema = to_arrow_schema(schema)

    def vectorize(batches: Batches) -> Batches:
        for batch in batches:
            for rows in iter_slices(batch["text"]):
                features = _NgramFeatures(
                    split_on_whitespace(decode_texts(batch["text"][rows]))
                )
                offsets = run_offsets(
                    np.bincount(features.rows, minlength=features.texts)
                )
                vector_fields = {
                    "type": pa.repeat(0, features.texts),
                    "size": pa.repeat(1 << _FEATURE_BITS, features.texts),
                    "indices": pa.ListArray.from_arrays(offsets, features.columns),
                    "values": pa.ListArray.from_arrays(offsets, features.values),
                }
                vectors = pa.StructArray.from_arrays(
                    vector_fields.values(), list(vector_fields)
                )
                yield pa.record_batch(
                    [batch["label"][rows], vectors], arrow_schema.names
                ).cast(arrow_schema)

    return examples_df.select("label", "text").mapInArrow(vectorize, schema)


def train_quality_model(
    documents_df: DataFrame,
    labels_df: DataFrame,
    max_examples: int = 8000,
    penalty: float = 1e-4,
) -> QualityModel:
    """Train a classifier for ``labels_df.quality`` on up to roughly ``max_examples`` documents.

    The regression is fitted on 80% of the examples with the L2 ``penalty`` and calibrated on the
    rest. Null ids and labels are ignored. If either class is missing, the model predicts the
    smoothed positive rate for every text, which is 0.5 when there are no examples.
    """
    configure_session(documents_df.sparkSession)
    examples_df = materialize(
        sample_labelled_documents(documents_df, labels_df, "quality", max_examples),
        "examples",
    )
    is_holdout = F.pmod(F.xxhash64("text"), F.lit(_CALIBRATION_FOLDS)) == 0
    train_df = examples_df.where(~is_holdout)
    num_positive, num_negative = train_df.selectExpr(
        "count_if(label = 1)", "count_if(label = 0)"
    ).first()
    if not (num_positive and num_negative):
        return QualityModel(
            np.zeros(1 << _FEATURE_BITS),
            np.log((num_positive + 1) / (num_negative + 1)),
        )

    lr = LogisticRegression(regParam=penalty, standardization=False, maxIter=30)
    lr_model = lr.fit(_build_feature_vectors(train_df))
    raw_model = QualityModel(lr_model.coefficients.toArray(), lr_model.intercept)
    scored_df = annotate_documents(
        examples_df.where(is_holdout),
        lambda texts: [raw_model.margins(split_on_whitespace(texts))],
        "margin DOUBLE",
    )
    margins, holdout_labels = (
        np.array(scored_df.select("margin", "label").collect()).reshape(-1, 2).T
    )
    return QualityModel(
        raw_model.weights, raw_model.intercept, Calibration.fit(margins, holdout_labels)
    )


def _count_duplicate_lines(text: str) -> int:
    lines = [line for line in text.split("\n") if line.strip(" \t\v\f\r")]
    return len(lines) - len(set(lines))


def _count_repeated_words(text: str) -> int:
    words = text.encode().split()
    windows = list(
        zip(*(islice(words, offset, None) for offset in range(REPEAT_WINDOW_WORDS)))
    )
    window_counts = Counter(windows)
    starts = np.flatnonzero([window_counts[window] > 1 for window in windows])
    return int(
        np.minimum(np.diff(starts, append=len(words)), REPEAT_WINDOW_WORDS).sum()
    )


def _find_repetition_candidates(words: Words) -> np.ndarray:
    """Return the indices of texts with a duplicate window hash. Only these need an exact count."""
    text_ids = run_ids(words.counts)
    hashes = (
        window_hashes(words.hashes, REPEAT_WINDOW_WORDS)
        + text_ids.view(np.uint64) * GOLDEN_RATIO_64
    )
    order = np.argsort(hashes)
    run_starts, run_lengths = find_runs(hashes[order])
    return np.unique(text_ids[order[run_starts[run_lengths > 1]]])


def _assess_batch(texts: list[str], model: QualityModel, min_score: float) -> Columns:
    words = split_on_whitespace(texts)
    repeat_counts = np.zeros(len(texts), np.int64)
    for text_idx in _find_repetition_candidates(words):
        repeat_counts[text_idx] = _count_repeated_words(texts[text_idx])
    fails_rules = (words.counts < MIN_WORDS) | (
        100 * repeat_counts > MAX_REPEATED_PERCENT * words.counts
    )
    scores = model.calibration.probabilities(model.margins(words))
    return (
        words.counts,
        np.diff(run_offsets(words.ends - words.starts)[run_offsets(words.counts)]),
        [sum(map(text.count, SYMBOLS)) for text in texts],
        [_count_duplicate_lines(text) for text in texts],
        repeat_counts,
        fails_rules,
        ~fails_rules & (scores >= min_score),
        scores,
    )


def assess_quality(
    documents_df: DataFrame, model: QualityModel, min_score: float = 0.5
) -> DataFrame:
    """Add quality metrics, ``quality_score`` and a ``kept`` flag, computed on the full text.

    Words are split on ASCII whitespace. The metrics are ``n_words``, ``word_chars``,
    ``n_symbols``, ``n_dup_lines`` (non-blank lines that duplicate an earlier line) and
    ``n_repeat_words`` (words in 8-word windows that occur more than once). ``base_failed`` is true
    if a text has fewer than 20 words or more than 30% repeated words. Any other text is kept if
    its calibrated score is at least ``min_score``.

    Null text is treated as empty and therefore fails. Results depend only on each row's text, so
    null ids and duplicate rows pass through. Other columns are preserved unless they share a name
    with an output column.
    """
    return annotate_documents(
        documents_df,
        partial(_assess_batch, model=model, min_score=min_score),
        _RESULT_SCHEMA,
    )

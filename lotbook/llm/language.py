"""Language identification with span-level labels for mixed-language text.

A word's candidate languages are those seen with its script during training. Naive Bayes over
character n-grams scores each candidate. Viterbi decoding, with a penalty per language switch,
produces the spans, and the language with the most coverage is the text's primary language.
"""

from dataclasses import dataclass
from functools import cache, partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lotbook.llm.arrays import (
    buckets,
    run_offsets,
    run_ids,
    concat_ranges,
    window_hashes,
)
from lotbook.llm.batches import (
    Columns,
    annotate_documents,
    decode_texts,
    aggregate_array,
)
from lotbook.llm.corpus import in_sample
from lotbook.llm.viterbi import decode_spans
from lotbook.llm.words import Words, all_unicode_characters, split_normalized_words

UNDETERMINED = "und"
MAX_LANGUAGES = 256

# Inclusive Unicode ranges of the major scripts. All other letters map to one fallback script.
SCRIPT_RANGES = {
    "Latin": ((0x0041, 0x02AF), (0x1E00, 0x1EFF), (0xFF21, 0xFF5A)),
    "Greek": ((0x0370, 0x03FF), (0x1F00, 0x1FFF)),
    "Cyrillic": ((0x0400, 0x052F),),
    "Armenian": ((0x0530, 0x058F),),
    "Hebrew": ((0x0590, 0x05FF),),
    "Arabic": ((0x0600, 0x06FF), (0x0750, 0x077F), (0xFB50, 0xFDFF), (0xFE70, 0xFEFF)),
    "Devanagari": ((0x0900, 0x097F),),
    "Bengali": ((0x0980, 0x09FF),),
    "Tamil": ((0x0B80, 0x0BFF),),
    "Thai": ((0x0E00, 0x0E7F),),
    "Georgian": ((0x10A0, 0x10FF),),
    "Hangul": ((0x1100, 0x11FF), (0xAC00, 0xD7AF)),
    "Ethiopic": ((0x1200, 0x137F),),
    "Kana": ((0x3040, 0x30FF),),
    "Han": ((0x3400, 0x9FFF), (0x20000, 0x323AF)),
}

_NO_LETTER = 0
_OTHER_SCRIPT = 1
_SCRIPTS = len(SCRIPT_RANGES) + 2
_MIN_SCRIPT_SHARE = 0.02
_NGRAM_ORDERS = (1, 2, 3)
_FEATURE_BITS = 17
_SMOOTHING = 0.02
# Quantization steps per nat. Integer scores keep Viterbi decoding exact.
_STEPS = 64
# Maximum penalty, in nats, that one word can apply to a language that uses its script.
_MAX_WORD_PENALTY = 5.0

_RESULT_SCHEMA = "lang_pred STRING, score DOUBLE, spans ARRAY<STRUCT<start: BIGINT, end: BIGINT, lang: STRING>>"


@dataclass(frozen=True)
class LanguageModel:
    """Parameters fitted by ``train_language_model``. Size depends only on the number of languages."""

    languages: tuple[str, ...]  # in descending order of frequency
    log_likelihoods: np.ndarray  # shape: (languages, hashed features)
    uses_script: np.ndarray  # shape: (languages, scripts)


@cache
def _build_script_table() -> np.ndarray:
    is_letter = np.strings.isalpha(all_unicode_characters())
    table = np.full(len(is_letter), _OTHER_SCRIPT, np.uint8)
    for script, blocks in enumerate(SCRIPT_RANGES.values(), _OTHER_SCRIPT + 1):
        for first, last in blocks:
            table[first : last + 1] = script
    return table * is_letter


class _Vocabulary:
    """The distinct words in a batch, each with its script and hashed features."""

    def __init__(self, words: Words):
        encoded = pa.array(words.hashes).dictionary_encode()
        self.entry_of = encoded.indices.to_numpy()
        self.size = len(encoded.dictionary)
        word_idx = np.empty(self.size, np.int64)
        word_idx[self.entry_of] = np.arange(len(self.entry_of))

        # Gather each entry's code points, padded with a boundary marker on both sides.
        lengths = (words.ends - words.starts)[word_idx] + 2
        offsets = run_offsets(lengths)
        entry_idx = run_ids(lengths)
        code_points = words.points[concat_ranges(words.starts[word_idx] - 1, lengths)]
        code_points[offsets[:-1]] = code_points[offsets[1:] - 1] = 0
        self.scripts = np.maximum.reduceat(
            _build_script_table().take(code_points), offsets[:-1]
        )

        # One pair per feature type: (hash buckets in entry order, feature count per entry).
        self.features = [
            (buckets(words.hashes[word_idx], _FEATURE_BITS), np.ones_like(lengths))
        ]
        remaining_chars = offsets[1:][entry_idx] - np.arange(len(code_points))
        for order in _NGRAM_ORDERS:
            ngrams = window_hashes(code_points, order)[remaining_chars >= order]
            self.features.append((buckets(ngrams, _FEATURE_BITS), lengths - order + 1))


def _count_features(totals: np.ndarray, examples: pa.RecordBatch) -> None:
    """Update each language's row of ``totals``: word counts per script, then feature counts."""
    languages = examples["language"].to_numpy()
    for language in np.unique(languages):
        texts = decode_texts(examples["text"].filter(languages == language))
        vocabulary = _Vocabulary(split_normalized_words(texts))
        word_counts = np.bincount(vocabulary.entry_of) * (
            vocabulary.scripts != _NO_LETTER
        ).astype(float)
        np.add.at(totals[language], vocabulary.scripts, word_counts)
        for features, counts in vocabulary.features:
            np.add.at(totals[language], _SCRIPTS + features, word_counts.repeat(counts))


def train_language_model(
    documents: DataFrame, examples_per_language: int = 10_000
) -> LanguageModel:
    """Train on the ``text`` and ``lang`` of about ``examples_per_language`` documents per language.

    Rows with a null text, a null language or the language ``und`` are ignored. Ids are only used
    for sampling. With no training examples, the model has no languages.
    """
    labelled = documents.select("doc_id", "text", "lang").filter(
        F.col("lang") != UNDETERMINED
    )
    counts_df = labelled.groupBy("lang").count().orderBy(F.desc("count"), "lang")
    lang_counts = counts_df.take(MAX_LANGUAGES + 1)
    if len(lang_counts) > MAX_LANGUAGES:
        raise ValueError(f"lang has more than {MAX_LANGUAGES} values")
    names = F.lit([name for name, _ in lang_counts]).cast("array<string>")
    fractions = F.lit([examples_per_language / count for _, count in lang_counts]).cast(
        "array<double>"
    )
    examples = (
        labelled.withColumn(
            "language", F.array_position(names, F.col("lang")).cast("int") - 1
        )
        .filter(in_sample(F.get(fractions, "language")))
        .select("text", "language")
    )
    totals = aggregate_array(
        examples, _count_features, (len(lang_counts), _SCRIPTS + (1 << _FEATURE_BITS))
    )
    observed_languages = np.flatnonzero(totals.any(axis=1))
    script_probs, feature_probs = (
        counts / counts.sum(axis=1, keepdims=True)
        for counts in np.hsplit(totals[observed_languages], [_SCRIPTS])
    )
    # Smooth towards the mean over all languages so that unseen features are neutral.
    mean_probs = (
        feature_probs.sum(axis=0) / max(len(observed_languages), 1)
        + np.finfo(np.float32).tiny
    )
    return LanguageModel(
        tuple(lang_counts[language].lang for language in observed_languages),
        np.log(feature_probs / mean_probs + _SMOOTHING).astype(np.float32),
        script_probs >= _MIN_SCRIPT_SHARE,
    )


def _score_words(
    model: LanguageModel, vocabulary: _Vocabulary, penalty: int
) -> np.ndarray:
    """Return (language, vocabulary entry) scores: 0 for the most likely language, lower for others."""
    log_likelihoods = sum(
        np.add.reduceat(
            model.log_likelihoods.take(features, axis=1),
            run_offsets(counts)[:-1],
            axis=1,
        )
        for features, counts in vocabulary.features
    ) / len(vocabulary.features)
    is_candidate = model.uses_script[:, vocabulary.scripts]
    best = log_likelihoods.max(
        axis=0, where=is_candidate, initial=log_likelihoods.min(initial=0)
    )
    scores = np.rint(np.maximum(log_likelihoods - best, -_MAX_WORD_PENALTY) * _STEPS)
    # Make a script mismatch cost more than switching to another language and back.
    mismatch_scores = -(
        2 * penalty + _MAX_WORD_PENALTY * _STEPS + 1
    ) * is_candidate.any(axis=0)
    return np.where(is_candidate, scores, mismatch_scores).astype(np.int32)


def _identify_batch(texts: list[str], model: LanguageModel, penalty: int) -> Columns:
    spans: list[list[tuple]] = [[] for _ in texts]
    words = split_normalized_words(texts)
    vocabulary = _Vocabulary(words)
    alpha_idx = np.flatnonzero(vocabulary.scripts[vocabulary.entry_of] != _NO_LETTER)
    if not (len(alpha_idx) and model.languages):
        return [UNDETERMINED] * len(texts), np.zeros(len(texts)), spans

    entries = vocabulary.entry_of[alpha_idx]
    word_to_text = run_ids(words.counts)[alpha_idx]
    starts, ends = (
        pos[alpha_idx] - words.text_starts[word_to_text]
        for pos in (words.starts, words.ends)
    )
    scores = _score_words(model, vocabulary, penalty).take(entries, axis=1)
    first_words, labels = decode_spans(
        scores, np.diff(word_to_text, prepend=-1) > 0, penalty
    )
    last_words = np.append(first_words[1:], len(entries)) - 1
    span_to_text = word_to_text[first_words]
    for text_idx, start, end, label in zip(
        span_to_text, starts[first_words], ends[last_words], labels
    ):
        spans[text_idx].append((start, end, model.languages[label]))

    # Words in an unsupported script do not count towards any language's coverage.
    is_supported = model.uses_script.any(axis=0)[vocabulary.scripts[entries]]
    coverage = np.zeros((len(texts), len(model.languages)))
    np.add.at(
        coverage,
        (span_to_text, labels),
        np.add.reduceat((ends - starts) * is_supported, first_words),
    )
    primary = coverage.argmax(axis=1)
    char_counts = np.bincount(word_to_text, ends - starts, len(texts))

    logits = np.zeros_like(coverage)
    is_primary = labels == primary[span_to_text]
    span_scores = np.add.reduceat(scores, first_words, axis=1, dtype=np.int64).T
    np.add.at(logits, span_to_text[is_primary], span_scores[is_primary] / _STEPS)
    odds = np.exp(logits - logits.max(axis=1, keepdims=True))
    confidence = odds[np.arange(len(texts)), primary] / odds.sum(axis=1)
    return (
        [
            model.languages[label] if count else UNDETERMINED
            for label, count in zip(primary, char_counts)
        ],
        confidence * coverage.max(axis=1) / np.maximum(char_counts, 1),
        spans,
    )


def identify_languages(
    documents: DataFrame, model: LanguageModel, switch_penalty: float = 10.0
) -> DataFrame:
    """Add the primary language ``lang_pred``, its ``score`` and the ``spans`` of each full text.

    The score, from 0 to 1, is the fraction of the text assigned to that language times the
    probability that the assignment is correct. Span offsets are in code points, end exclusive. Each
    language switch costs ``switch_penalty`` nats; a single word contributes at most 5.

    Null texts and texts without letters get ``und``, a score of 0 and no spans, as do all texts if
    the model has no languages. Ties go to the language with the most examples, as do texts in an
    unsupported script, which score 0. Predictions depend only on the text, so null ids and duplicate
    rows are preserved. Input columns are kept unless an output column has the same name.
    """
    identify = partial(
        _identify_batch, model=model, penalty=round(switch_penalty * _STEPS)
    )
    return annotate_documents(documents, identify, _RESULT_SCHEMA)


def filter_by_language_score(
    documents: DataFrame, model: LanguageModel, min_score: float = 0.4
) -> DataFrame:
    """Return the unmodified rows whose language is identified with a score of at least ``min_score``.

    The default threshold keeps texts that are split evenly between two languages.
    """
    predictions = identify_languages(
        documents.select("text", F.struct("*").alias("document")), model
    )
    is_identified = (F.col("lang_pred") != UNDETERMINED) & (F.col("score") >= min_score)
    return predictions.filter(is_identified).select("document.*")

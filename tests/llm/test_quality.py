"""Tests for quality metrics (against brute force) and the classifier (on synthetic junk text)."""

import random
import re
from collections import Counter

import pytest

from lotbook.llm.quality import assess_quality, train_quality_model
from tests.llm.corpora import (
    make_corpus,
    make_df,
    generate_text,
    untouched,
    with_clashing_columns,
)

LABELS_SCHEMA = "doc_id BIGINT, quality INT"
TEXT_CORRUPTIONS = (
    lambda text: text.upper().replace(" ", "!! "),
    lambda text: text.replace(" ", " | "),
    lambda text: text.replace(" ", "$$$ "),
)


def make_labelled_examples(seeds):
    """Return (text, label) pairs. Seeds divisible by four yield corrupted text with label 0."""
    texts = {seed: generate_text(seed, 30 + seed % 50) for seed in seeds}
    return [
        (TEXT_CORRUPTIONS[n % 3](text), 0) if n % 4 == 0 else (text, 1)
        for n, text in texts.items()
    ]


def expected_metrics(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    lines = [line for line in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", line)]
    ngrams = [tuple(words[i : i + 8]) for i in range(len(words) - 7)]
    ngram_counts = Counter(ngrams)
    n_repeat_words = len(
        {
            i + offset
            for i, ngram in enumerate(ngrams)
            if ngram_counts[ngram] > 1
            for offset in range(8)
        }
    )
    return (
        len(words),
        sum(map(len, words)),
        len(re.findall("[#*$%&|<>]", text)),
        sum(line in lines[:i] for i, line in enumerate(lines)),
        n_repeat_words,
        len(words) < 20 or 100 * n_repeat_words > 30 * len(words),
    )


@pytest.fixture(scope="module")
def model(session):
    texts, labels = zip(*make_labelled_examples(range(400)))
    documents = with_clashing_columns(
        make_corpus(session, [*texts, None, "unlabelled"])
    )
    label_rows = [*enumerate(labels), (400, 0), (401, None), (None, 1), (0, 0)]
    return train_quality_model(documents, make_df(session, label_rows, LABELS_SCHEMA))


def test_metrics_match_brute_force(spark, model):
    rng = random.Random(1)
    phrase = generate_text("nine", 9)
    fragments = [
        "a ",
        "a ",
        "a ",
        "b ",
        "\n",
        "\n",
        "\r",
        "é\xa0",
        "😀\x0b",
        "#",
        "<|>",
    ]
    texts = [
        None,
        "",
        " \n \n",
        generate_text(1, 19),
        generate_text(1, 20),
        "a " * 8,
        "a " * 9,
        generate_text(2, 50_000),
    ]
    texts += [
        f"{phrase} {generate_text(3, filler_length)} {phrase}"
        for filler_length in (41, 42)
    ]
    texts += ["".join(rng.choices(fragments, k=rng.randrange(150))) for _ in range(300)]

    actual = (
        assess_quality(make_corpus(spark, texts), model).orderBy("doc_id").collect()
    )

    assert [row[2:8] for row in actual] == [
        expected_metrics(text or "") for text in texts
    ]
    assert [row.base_failed for row in actual[8:10]] == [True, False]
    assert not any(row.kept and row.base_failed for row in actual)


def test_rejects_unseen_low_quality_text_with_calibrated_scores(spark, model):
    texts, labels = zip(*make_labelled_examples(range(1000, 1200)))

    actual = (
        assess_quality(make_corpus(spark, texts), model).orderBy("doc_id").collect()
    )

    assert tuple(row.kept for row in actual) == labels
    assert sum(row.quality_score for row in actual) == pytest.approx(
        sum(labels), rel=0.05
    )


def test_preserves_null_ids_duplicate_rows_and_extra_columns(spark, model):
    documents = with_clashing_columns(
        make_df(spark, [(None, generate_text(1, 40))] * 2)
    )

    first, second = assess_quality(documents, model).collect()

    assert first == second and first.kept is True and untouched(first, "kept")


def test_falls_back_to_base_rules_without_labels(spark):
    model = train_quality_model(
        make_corpus(spark, []), make_df(spark, [], LABELS_SCHEMA)
    )

    actual = assess_quality(
        make_corpus(spark, [generate_text(1, 40), "short"]), model
    ).collect()

    assert [(row.kept, row.quality_score) for row in actual] == [
        (True, 0.5),
        (False, 0.5),
    ]
    assert assess_quality(make_corpus(spark, []), model).collect() == []

"""Tests for language identification on synthetic languages: two Latin-script, one Cyrillic."""

import numpy as np
import pytest

from lotbook.llm.language import (
    identify_languages,
    filter_by_language_score,
    train_language_model,
)
from lotbook.llm.viterbi import decode_spans
from tests.llm.corpora import (
    SYLLABLES,
    make_corpus,
    make_df,
    generate_text,
    untouched,
    with_clashing_columns,
)

LABELLED_SCHEMA = "doc_id BIGINT, text STRING, lang STRING"


@pytest.fixture(scope="module")
def model(session):
    languages = ["aa", *SYLLABLES] * 15
    rows = [
        (n, generate_text(n, 80, language), language)
        for n, language in enumerate(languages)
    ]
    rows += [
        (None, generate_text(0, 9), None),
        (100, None, "dd"),
        (101, generate_text(1, 9), "und"),
    ]
    return train_language_model(
        with_clashing_columns(make_df(session, rows, LABELLED_SCHEMA))
    )


def predict_languages(spark, model, texts):
    return (
        identify_languages(make_corpus(spark, texts), model).orderBy("doc_id").collect()
    )


@pytest.mark.parametrize("penalty", [0, 3, 40, 2000])
def test_blockwise_decoding_matches_standard_viterbi_score(penalty):
    rng = np.random.default_rng(penalty)
    scores = rng.integers(-9, 1, (3, 1500), dtype=np.int32)
    is_first = np.isin(np.arange(1500), [0, 1, 128, 400])
    best = np.zeros(3)
    for word in range(1500):
        best = (
            np.maximum(best, best.max() - (0 if is_first[word] else penalty))
            + scores[:, word]
        )

    starts, labels = decode_spans(scores, is_first, penalty)

    path = labels.repeat(np.diff(starts, append=1500))
    assert set(np.flatnonzero(is_first)) <= set(starts)
    assert (
        scores[path, np.arange(1500)].sum() - penalty * (len(starts) - 4) == best.max()
    )


def test_identifies_language_of_unseen_texts(spark, model):
    labels = list(SYLLABLES) * 20

    predictions = predict_languages(
        spark,
        model,
        [generate_text(f"new {n}", 6, lang) for n, lang in enumerate(labels)],
    )

    assert model.languages == ("aa", "bb", "cc")
    assert [row.lang_pred for row in predictions] == labels
    assert min(row.score for row in predictions) > 0.95


def test_spans_split_on_language_switch_but_not_on_single_same_script_word(
    spark, model
):
    first = generate_text("a", 30)
    middle = generate_text("b", 12, "bb")
    last = generate_text("c", 30)
    texts = [
        f"😀 {first}. {middle}, 42 {last}",
        f"{first} {generate_text('d', 1, 'bb')} {last}",
        f"{first} {generate_text('e', 1, 'cc')} {last}",
        f"{generate_text('f', 40_000)} {generate_text('g', 50_000, 'bb')}",
    ]

    mixed, same_script, other_script, long_doc = predict_languages(spark, model, texts)

    segments = [(span.lang, texts[0][span.start : span.end]) for span in mixed.spans]
    assert segments == [("aa", first), ("bb", middle), ("aa", last)]
    assert mixed.lang_pred == "aa" and 0.6 < mixed.score < 0.9
    assert [span.lang for span in same_script.spans] == ["aa"]
    assert [span.lang for span in other_script.spans] == ["aa", "cc", "aa"]
    assert long_doc.lang_pred == "bb" and long_doc.spans[-1].end == len(texts[3])


def test_texts_without_letters_are_undetermined_and_unknown_scripts_score_zero(
    spark, model
):
    predictions = predict_languages(
        spark, model, [None, "", "12 + 3 … ́", "λόγος 日本"]
    )

    assert [(row.lang_pred, row.score) for row in predictions] == [("und", 0)] * 3 + [
        ("aa", 0)
    ]


def test_score_filter_keeps_identified_rows_unchanged(spark, model):
    mixed_text = " ".join(
        generate_text(1, num_words, lang)
        for lang, num_words in (("aa", 60), ("bb", 40), ("cc", 60))
    )
    rows = [
        (None, generate_text(1, 20)),
        (1, generate_text(2, 20)),
        (1, generate_text(2, 20)),
        (2, None),
        (3, mixed_text),
    ]

    filtered_rows = filter_by_language_score(
        with_clashing_columns(make_df(spark, rows)), model
    ).collect()

    assert [(row.doc_id, row.text) for row in filtered_rows] == rows[:3]
    assert all(map(untouched, filtered_rows))


def test_overwrites_only_output_columns(spark, model):
    (row,) = identify_languages(
        with_clashing_columns(make_corpus(spark, [generate_text(1, 9)])), model
    ).collect()

    assert row.score > 0.9 and untouched(row, "score", "spans")


def test_model_trained_on_empty_input_predicts_undetermined(spark):
    empty_df = make_df(spark, [], LABELLED_SCHEMA)
    model = train_language_model(empty_df)

    assert identify_languages(empty_df, model).collect() == []
    assert predict_languages(spark, model, ["words"])[0].lang_pred == "und"

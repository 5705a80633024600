"""Tests for PII detection and redaction. All addresses, cards and phone numbers are synthetic."""

import random
import re

import numpy as np
import pytest

from lotbook.llm.pii import candidates
from lotbook.llm.pii.boosting import fit_trees, build_margin_sql, margins
from lotbook.llm.pii.examples import build_weakly_labeled_examples
from lotbook.llm.pii.model import train_pii_model
from lotbook.llm.pii.redaction import detect_pii, redact
from tests.llm.corpora import (
    make_corpus,
    make_df,
    get_physical_plan,
    untouched,
    with_clashing_columns,
)


def extract_digits(value):
    return [int(char) for char in re.findall("[0-9]", value)]


def passes_luhn(value):
    doubled = (
        sum(divmod(digit * (1 + i % 2), 10))
        for i, digit in enumerate(extract_digits(value)[::-1])
    )
    return sum(doubled) % 10 == 0


PII_VALIDATORS = {
    "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", lambda value: True),
    "ip": (
        r"[0-9]+(\.[0-9]+){3}",
        lambda value: max(map(int, value.split("."))) <= 255,
    ),
    "card": (
        r"[0-9]([ -]?[0-9])+",
        lambda v: 16 <= len(extract_digits(v)) <= 19 and passes_luhn(v),
    ),
    "phone": (
        r"\+[0-9][ ().0-9-]+[0-9]",
        lambda value: 8 <= len(extract_digits(value)) <= 15,
    ),
}


def base_spans(text):
    return sorted(
        (match.start(), match.end(), kind)
        for kind, (pattern, is_valid) in PII_VALIDATORS.items()
        for match in re.finditer(pattern, text or "")
        if is_valid(match[0])
    )


@pytest.fixture(scope="module")
def model(session):
    documents = with_clashing_columns(
        make_corpus(session, [None, "write to ann@example.org"])
    )
    return train_pii_model(build_weakly_labeled_examples(documents))


def redact_texts(spark, model, texts):
    redacted_df = redact(detect_pii(make_corpus(spark, texts), model))
    return [row.text for row in redacted_df.orderBy("doc_id").collect()]


def test_boosted_trees_learn_interaction_and_sql_margins_match_numpy(spark):
    features = np.random.default_rng(1).integers(0, 6, (600, 3))
    labels = (features[:, 0] > 1) ^ (features[:, 2] > 3)

    trees = fit_trees(features[:400], labels[:400], count=12, depth=3)

    holdout_df = make_df(
        spark, zip(features[400:].tolist()), "f ARRAY<INT>", partitions=1
    )
    sql_margins = [
        margin
        for (margin,) in holdout_df.selectExpr(build_margin_sql(trees, "f")).collect()
    ]
    assert np.allclose(sql_margins, margins(trees, features[400:]))
    assert ((np.array(sql_margins) > 0) == labels[400:]).all()


def test_base_spans_match_reference_regexes_and_added_spans_do_not_overlap(
    spark, model
):
    rng = random.Random(1)
    fragments = [
        *"..  --@+_(é😀\n017",
        "a",
        "b.c",
        "a@b.c",
        "255",
        "256",
        "1.2.3.4",
        "+1 555 0100 22",
    ]
    fragments += ["4111 1111 1111 1111", "4111111111111111"]
    texts = [
        None,
        "",
        "a@b.c_d@e.f",
        "0001.2.3.4.5.6.7.8",
        "+4111111111111111@example.org",
    ]
    texts += ["".join(rng.choices(fragments, k=rng.randrange(30))) for _ in range(600)]

    actual = detect_pii(make_corpus(spark, texts), model).orderBy("doc_id").collect()

    spans_per_doc = [row.pii_spans for row in actual]
    assert [[s[:3] for s in spans if s.is_base] for spans in spans_per_doc] == list(
        map(base_spans, texts)
    )
    for spans in spans_per_doc:
        for added in (span for span in spans if not span.is_base):
            assert [
                s for s in spans if s.start < added.end and added.start < s.end
            ] == [added]


def test_prefilters_do_not_drop_candidates(spark, monkeypatch):
    at_variants = [
        " at ",
        " AT ",
        " aT ",
        " @ ",
        "[at]",
        " [At] ",
        "(at)",
        " (aT) ",
        "[at)",
        "(at]",
    ]
    dot_variants = [".", " dot ", " Dot ", "[dot]", " [Dot] ", "(dot)", "(DOT]"]
    obfuscated = [
        f"john{at}example{dot}com" for at in at_variants for dot in dot_variants
    ]
    others = [
        "é@ü.de",
        "a@b.org",
        "10.0.0.1",
        "10[.]0[.]0[.]1",
        "fe80::1",
        "dead:beef::cafe",
    ]
    others += ["+1 202 555 0143", "(202) 555-0143", "4111 1111 1111 1111"]
    documents = make_corpus(spark, obfuscated + others).orderBy("doc_id")
    unfiltered = [
        generator._replace(screen="true") for generator in candidates.GENERATORS
    ]

    actual = documents.selectExpr(
        f"{candidates.build_candidates_sql()} AS found"
    ).collect()
    monkeypatch.setattr(candidates, "GENERATORS", unfiltered)
    expected = documents.selectExpr(
        f"{candidates.build_candidates_sql()} AS found"
    ).collect()

    assert all(row.found for row in expected)
    assert actual == expected


def test_redacts_obfuscated_emails_with_mixed_case_and_separators(spark, model):
    texts = [
        "john at example [dot] com",
        "john at example.com",
        "John [At] example [Dot] org",
    ]

    assert redact_texts(spark, model, texts) == ["[EMAIL]"] * 3


def test_added_spans_depend_on_format_and_context(spark, model):
    expected = {
        "ann [at] example [dot] org wrote": "[EMAIL] wrote",
        "from 2001:db8::8a2e:370:7334.": "from [IP].",
        "paid with 3782 822463 10005": "paid with [CARD]",
        "4111 1111 1111 1111 12 27": "[CARD] 12 27",
        "try (202) 555-0143 today": "try [PHONE] today",
        "phone: 2025550143": "phone: [PHONE]",
        "card 4111111111111112": "card [CARD]",
        **{
            non_pii: non_pii
            for non_pii in (
                "order 2025550143",
                "tracking no. 4111111111111112",
                "on 2025-03-14 at 12:30:05",
                "version 10.0.19041.300",
                "pi is 3.14159265358979",
                "Licensed under CC BY-NC 4.0.",
                "commit 9c8b45435718dcc700c184a7e303cdc64c6a8f7f",
            )
        },
    }

    assert dict(zip(expected, redact_texts(spark, model, expected))) == expected


def test_redaction_counts_code_points_merges_overlaps_and_handles_long_runs(
    spark, model
):
    expected = {
        None: None,
        "": "",
        "😀 a@b.org é 10.0.0.1 😀": "😀 [EMAIL] é [IP] 😀",
        "ann@10.0.0.1!": "[EMAIL]!",
        f"{'x' * 200_000} {'1 ' * 100_000}@ a@b.org": f"{'x' * 200_000} {'1 ' * 100_000}@ [EMAIL]",
        "a@b.org, " * 3000: "[EMAIL], " * 3000,
    }

    assert redact_texts(spark, model, expected) == list(expected.values())


def test_redaction_preserves_rows_without_python_udfs_or_shuffles(spark, model):
    documents = with_clashing_columns(make_df(spark, [(None, "a@b.org 10.0.0.1")] * 2))

    redacted_df = redact(detect_pii(documents, model))

    first, second = redacted_df.collect()
    assert first == second and first.text == "[EMAIL] [IP]" and untouched(first)
    assert not re.search("Python|Arrow|Pandas|Exchange", get_physical_plan(redacted_df))


def test_empty_input_has_no_spans_and_adds_no_examples(spark, model):
    assert detect_pii(make_corpus(spark, []), model).collect() == []
    assert build_weakly_labeled_examples(make_corpus(spark, []), size=50).count() == 50

"""Tests for tokenization and packing against the reference tokenizer and best-fit decreasing."""

import random
from collections import Counter, defaultdict
from pathlib import Path

import numpy as np
import pytest
from tokenizers import Tokenizer

from lotbook.llm.packing import (
    assemble_sequences,
    pack_pieces,
    plan_slots,
    tokenize_and_split,
)
from lotbook.llm.tokens import ID_TYPE, TextEncoder, default_vocabulary
from tests.llm.corpora import (
    make_corpus,
    make_df,
    generate_text,
    untouched,
    with_clashing_columns,
)

PIECES_SCHEMA = "doc_id BIGINT, piece INT, length BIGINT"


def best_fit_loads(lengths, capacity):
    loads = []
    for length in sorted(lengths, reverse=True):
        candidates = [load for load in loads if load + length <= capacity]
        if candidates:
            loads[loads.index(max(candidates))] += length
        else:
            loads.append(length)
    return sorted(loads)


def get_contiguous_loads(slots):
    """Return sorted sequence loads from (sequence, offset, length) slots, asserting no gaps."""
    loads = Counter()
    for sequence, offset, length in sorted(slots):
        assert offset == loads[sequence]
        loads[sequence] += length
    assert list(loads) == list(range(len(loads)))
    return sorted(loads.values())


@pytest.mark.parametrize("name", ["byte_bpe_50k.json", "word_bpe_49k.json"])
def test_encoder_with_word_cache_matches_tokenizer_ids(name):
    path = Path(default_vocabulary()).with_name(name)
    rng = random.Random(1)
    fragments = [
        *"    \n\t\r\x1c\x85\xa0 　 aZé…'1.😀",
        "'s",
        "'re",
        "the",
        "<|endoftext|>",
    ]
    texts = [
        "",
        *("".join(rng.choices(fragments, k=rng.randint(1, 25))) for _ in range(1500)),
    ]
    tokenizer = Tokenizer.from_file(str(path))
    encoder = TextEncoder(path.read_text("utf-8"))

    for batch in (texts[:1], texts, texts[::-1]):
        ids, bounds = encoder.encode([text.encode() for text in batch])

        expected = [
            tokenizer.encode(text, add_special_tokens=False).ids for text in batch
        ]
        assert [
            token_ids.tolist() for token_ids in np.split(ids, bounds[1:-1])
        ] == expected


@pytest.mark.parametrize("seed", range(6))
def test_plan_from_length_counts_matches_best_fit_decreasing(seed):
    rng = random.Random(seed)
    lengths = rng.choices(rng.sample(range(1, 65), 3 + 10 * seed), k=600)

    plan = plan_slots(Counter(lengths), 64)

    slots = [
        (
            run.first_sequence + sequence,
            run.first_offset + slot_index * run.length,
            run.length,
        )
        for run in plan
        for sequence, slot_index in (
            divmod(n, run.per_sequence) for n in range(run.pieces)
        )
    ]
    assert get_contiguous_loads(slots) == best_fit_loads(lengths, 64)


def test_plan_stays_small_for_a_trillion_pieces():
    rng = random.Random(1)

    assert (
        len(plan_slots({n: rng.randrange(2 * 10**9) for n in range(1, 1025)}, 1024))
        < 10_000
    )


def test_documents_round_trip_through_packed_sequences(spark, spread_out):
    tokenizer = Tokenizer.from_file(default_vocabulary())
    texts = [
        None,
        "",
        " a" * 31,
        " a" * 32,
        " a" * 63,
        *(generate_text(n, n) for n in range(40)),
    ]
    texts.append(generate_text(1, 5000))

    packed = pack_pieces(
        tokenize_and_split(
            with_clashing_columns(make_corpus(spark, texts)), capacity=32
        ),
        32,
    )

    pieces = packed.orderBy("doc_id", "piece").collect()
    restored = defaultdict(list)
    sequences = {
        row.sequence_id: row.ids for row in assemble_sequences(packed).collect()
    }
    for piece in pieces:
        assert piece.start == len(restored[piece.doc_id])
        assert piece.length == 32 or piece.piece == 0
        ids = np.frombuffer(sequences[piece.sequence_id], ID_TYPE)
        restored[piece.doc_id] += ids[
            piece.offset : piece.offset + piece.length
        ].tolist()
    assert list(restored.values()) == [
        [*tokenizer.encode(text or "").ids, 2] for text in texts
    ]
    loads = get_contiguous_loads(
        (piece.sequence_id, piece.offset, piece.length) for piece in pieces
    )
    assert loads == best_fit_loads([piece.length for piece in pieces], 32)


def test_packs_null_and_duplicate_ids_and_preserves_other_columns(spark):
    rows = [(None, 0, 3), (None, 0, 3), (1, 0, 5), (1, 0, 5)]
    pieces = with_clashing_columns(
        make_df(spark, rows, "doc_id BIGINT, at INT, tokens BIGINT")
    )
    pieces = pieces.drop("piece", "length").withColumnsRenamed(
        {"at": "piece", "tokens": "length"}
    )

    packed = pack_pieces(pieces, 8).collect()

    assert get_contiguous_loads(
        (row.sequence_id, row.offset, row.length) for row in packed
    ) == [8, 8]
    assert all(untouched(row, "piece", "length") for row in packed)


def test_rejects_pieces_with_invalid_lengths(spark):
    with pytest.raises(ValueError, match="3 pieces"):
        pack_pieces(
            make_df(
                spark, [(1, 0, 9), (2, 0, 0), (3, 0, None), (4, 0, 8)], PIECES_SCHEMA
            ),
            8,
        )


def test_empty_input_returns_no_sequences(spark):
    assert pack_pieces(tokenize_and_split(make_corpus(spark, []))).collect() == []

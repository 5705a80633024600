"""Best-fit packing of tokenized documents into training sequences.

Best-fit decreasing depends only on the number of pieces of each length, so packing is planned
from the length histogram, which has at most ``capacity`` entries for any corpus. The plan assigns
a slot to the n-th piece of each length, and pieces are joined to it on length and rank.
"""

from bisect import bisect_left, insort
from collections.abc import Iterator, Mapping
from pathlib import Path
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lotbook.llm.arrays import run_offsets, run_ids, concat_ranges
from lotbook.llm.batches import Batches, Columns, encode_texts, map_batches, iter_slices
from lotbook.llm.corpus import BULK_WRITE_OPTIONS, nested_literal
from lotbook.llm.ranking import with_rank
from lotbook.llm.tokens import ID_TYPE, default_vocabulary, encoder_for
from lotbook.operators.groups import constant_rows
from lotbook.sources.scratch import materialize

MAX_SEQUENCE_LENGTH = 1024
EOS_TOKEN_ID = 2


class SlotRun(NamedTuple):
    """A run of equal-length pieces packed into consecutive sequences with the same layout."""

    length: int
    first_rank: int
    pieces: int
    per_sequence: int
    first_sequence: int
    first_offset: int


def plan_slots(histogram: Mapping[int, int], capacity: int) -> list[SlotRun]:
    """Plan best-fit decreasing bin packing for ``histogram[length]`` pieces of each length.

    Sequences with the same layout are handled as one run. Each length splits at most two runs,
    so the size of the plan depends on ``capacity`` and not on the counts.
    """
    plan = []
    # Sorted (free tokens, first sequence, sequence count) tuples; starts with spare empty sequences.
    open_runs = [(capacity, 0, sum(histogram.values()))]
    for length, count in sorted(histogram.items(), reverse=True):
        rank = 0
        while rank < count:
            free_tokens, first_sequence, num_sequences = open_runs.pop(
                bisect_left(open_runs, (length,))
            )
            # The best-fit sequence remains the best fit until no more pieces of this length fit.
            per_sequence = min(free_tokens // length, count - rank)
            num_filled = min(num_sequences, (count - rank) // per_sequence)
            plan.append(
                SlotRun(
                    length,
                    rank,
                    per_sequence * num_filled,
                    per_sequence,
                    first_sequence,
                    capacity - free_tokens,
                )
            )
            rank += per_sequence * num_filled
            insort(
                open_runs,
                (free_tokens - per_sequence * length, first_sequence, num_filled),
            )
            if num_filled < num_sequences:
                insort(
                    open_runs,
                    (
                        free_tokens,
                        first_sequence + num_filled,
                        num_sequences - num_filled,
                    ),
                )
    return plan


def tokenize_and_split(
    documents: DataFrame,
    vocabulary_path: str | None = None,
    capacity: int = MAX_SEQUENCE_LENGTH,
    eos_token_id: int = EOS_TOKEN_ID,
) -> DataFrame:
    """Tokenize each full text, append EOS, and split it into pieces of up to ``capacity`` tokens.

    Each row has ``doc_id``, ``piece`` (zero-based), ``start`` (token offset in the document),
    ``length`` and ``ids`` (little-endian uint32). Only a document's first piece can be shorter than
    ``capacity``. ``vocabulary_path`` is a ``tokenizers`` file on the submitting machine.

    Null or empty text produces only ``eos_token_id``. Every input row produces its own pieces, even
    if its id is null or duplicated. Other columns are ignored.
    """
    tokenizer_json = Path(vocabulary_path or default_vocabulary()).read_text(
        encoding="utf-8"
    )

    def tokenize_and_split_batches(batches: Batches) -> Iterator[Columns]:
        for batch in batches:
            for rows in iter_slices(batch["text"]):
                token_ids, offsets = encoder_for(tokenizer_json).encode(
                    encode_texts(batch["text"][rows])
                )
                token_ids = np.insert(token_ids, offsets[1:], eos_token_id)
                token_counts = np.diff(offsets) + 1
                piece_counts = -(-token_counts // capacity)
                row_indices = run_ids(piece_counts)
                piece_indices = concat_ranges(0, piece_counts)
                ends = (
                    token_counts[row_indices]
                    - (piece_counts[row_indices] - 1 - piece_indices) * capacity
                )
                lengths = np.minimum(ends, capacity)
                buffers = [
                    None,
                    pa.py_buffer(run_offsets(lengths) * ID_TYPE.itemsize),
                    pa.py_buffer(token_ids),
                ]
                binary_ids = pa.Array.from_buffers(
                    pa.large_binary(), len(row_indices), buffers
                )
                yield batch["doc_id"][rows].take(
                    row_indices
                ), piece_indices, ends - lengths, lengths, binary_ids

    return map_batches(
        documents.selectExpr("bigint(doc_id) AS doc_id", "string(text) AS text"),
        tokenize_and_split_batches,
        "doc_id BIGINT, piece INT, start BIGINT, length BIGINT, ids BINARY",
    )


def pack_pieces(pieces: DataFrame, capacity: int = MAX_SEQUENCE_LENGTH) -> DataFrame:
    """Assign each piece a ``sequence_id`` and an ``offset`` in it, both zero-based and gapless.

    ``pieces`` must have ``doc_id``, ``piece`` and a ``length`` from 1 to ``capacity``; other lengths
    raise ``ValueError``. Equal-length pieces are ranked by a hash of id and piece number, so the
    result does not depend on partitioning. Duplicate rows each get a slot. Other columns are
    preserved unless the added columns overwrite them. Empty input produces an empty result.
    """
    wrapped = pieces.select("doc_id", "piece", "length", F.struct("*").alias("whole"))
    materialized = materialize(wrapped, "pieces", **BULK_WRITE_OPTIONS)
    valid_length = F.when(F.col("length").between(1, capacity), F.col("length"))
    histogram = dict(materialized.groupBy(valid_length).count().collect())
    if None in histogram:
        raise ValueError(
            f"{histogram[None]} pieces do not have from 1 to {capacity} tokens"
        )

    counts = nested_literal(
        [histogram.get(length, 0) for length in range(capacity + 1)], "ARRAY<BIGINT>"
    )
    ranked = with_rank(
        materialized, "length", counts[F.col("length")], ["doc_id", "piece"]
    )
    column_types = dict.fromkeys(SlotRun._fields, "BIGINT")
    plan = constant_rows(
        pieces.sparkSession, plan_slots(histogram, capacity), **column_types
    )
    piece_with_slot = (
        F.col("whole")
        .withField(
            "sequence_id",
            F.expr("first_sequence + (rank - first_rank) DIV per_sequence"),
        )
        .withField(
            "offset",
            F.expr("first_offset + (rank - first_rank) % per_sequence * length"),
        )
    )
    return (
        ranked.join(F.broadcast(plan), "length")
        .filter("rank >= first_rank AND rank < first_rank + pieces")
        .select(piece_with_slot.alias("placed"))
        .select("placed.*")
    )


def assemble_sequences(packed_pieces: DataFrame) -> DataFrame:
    """Return one row per sequence, with its ``ids`` and its pieces' ``doc_ids`` and ``offsets``."""
    sorted_pieces = F.array_sort(F.collect_list(F.struct("offset", "doc_id", "ids")))
    return (
        packed_pieces.groupBy("sequence_id")
        .agg(sorted_pieces.alias("pieces"))
        .selectExpr(
            "sequence_id",
            "aggregate(pieces.ids, X'', (so_far, ids) -> concat(so_far, ids)) AS ids",
            "pieces.doc_id AS doc_ids",
            "pieces.offset AS offsets",
        )
    )

"""Vectorized word tokenization and hashing for batches of texts."""

import sys
import unicodedata
from collections.abc import Sequence
from functools import cache, lru_cache
from typing import NamedTuple

import numpy as np

from lotbook.llm.arrays import GOLDEN_RATIO_64, mix_hashes, run_offsets

# Kana and Han are written without spaces, so each of their characters counts as a word.
_CJK_RANGE = range(0x3040, 0xA000)
_COMBINING_MARK_LIMIT = 0x20000
_MIN_POWER_BITS = 20


class Words(NamedTuple):
    """A tokenized batch of texts, concatenated with a newline after each text."""

    points: np.ndarray  # code points of the concatenated texts
    text_starts: (
        np.ndarray
    )  # start offset of each text, plus the end offset of the last
    starts: np.ndarray
    ends: np.ndarray
    hashes: np.ndarray  # word hashes, stable across batches
    counts: np.ndarray  # word count per text


def code_points(text: str) -> np.ndarray:
    """Return the Unicode code points of a text."""
    return np.frombuffer(text.encode("utf-32-le"), np.uint32)


def all_unicode_characters() -> np.ndarray:
    """Return all Unicode characters as one-character strings, indexed by code point."""
    return np.arange(sys.maxunicode + 1, dtype=np.uint32).view("U1")


@cache
def _case_folding_table() -> np.ndarray:
    """Map code points of letters, digits and combining marks to lowercase, and all others to 0."""
    characters = all_unicode_characters()
    is_word_char = np.strings.isalnum(characters)
    is_word_char[
        [
            p
            for p in range(_COMBINING_MARK_LIMIT)
            if unicodedata.category(chr(p))[0] == "M"
        ]
    ] = True
    table = characters.view(np.uint32) * is_word_char
    uppercase_points = np.flatnonzero(np.strings.isupper(characters) & is_word_char)
    table[uppercase_points] = [ord(chr(point).lower()[0]) for point in uppercase_points]
    return table


@lru_cache(maxsize=1)
def _hash_powers(bits: int) -> tuple[np.ndarray, ...]:
    """Return the powers of the hash base and of its inverse, modulo 2 ** 64."""
    bases = int(GOLDEN_RATIO_64), pow(int(GOLDEN_RATIO_64), -1, 1 << 64)
    return tuple(np.cumprod(np.full(1 << bits, base, np.uint64)) for base in bases)


def _split_words(
    texts: Sequence[str],
    points: np.ndarray,
    is_word_char: np.ndarray,
    is_joinable: np.ndarray,
) -> Words:
    """Tokenize runs of ``is_word_char``, joining adjacent characters only if both are joinable."""
    is_continuation = np.zeros(len(points) + 1, bool)
    is_continuation[1:-1] = is_joinable[1:] & is_joinable[:-1]
    starts = np.flatnonzero(is_word_char & ~is_continuation[:-1])
    ends = np.flatnonzero(is_word_char & ~is_continuation[1:]) + 1
    # Polynomial hash: sum each word's terms, then divide by its starting power to cancel the offset.
    powers, inverses = _hash_powers(max(len(points).bit_length(), _MIN_POWER_BITS))
    terms = powers[: len(points)] * ((points + 1) * is_word_char)
    hashes = mix_hashes(
        np.add.reduceat(terms, starts) * inverses[starts] * GOLDEN_RATIO_64
    )
    text_starts = run_offsets([len(text) + 1 for text in texts])
    counts = np.diff(np.searchsorted(starts, text_starts))
    return Words(points, text_starts, starts, ends, hashes, counts)


def split_normalized_words(texts: Sequence[str]) -> Words:
    """Split texts into lowercase alphanumeric words, mapping other characters to code point 0."""
    points = _case_folding_table().take(code_points("\n".join([*texts, ""])))
    is_word_char = points != 0
    is_non_cjk = (points < _CJK_RANGE.start) | (points >= _CJK_RANGE.stop)
    return _split_words(texts, points, is_word_char, is_word_char & is_non_cjk)


def split_on_whitespace(texts: Sequence[str]) -> Words:
    """Split texts on ASCII whitespace without normalizing them."""
    points = code_points("\n".join([*texts, ""]))
    is_word_char = (points != ord(" ")) & ((points < ord("\t")) | (points > ord("\r")))
    return _split_words(texts, points, is_word_char, is_word_char)

"""Encode full texts as token ids using a ``tokenizers`` vocabulary file."""

import os
from functools import lru_cache
from itertools import chain, pairwise

import numpy as np
import pyarrow as pa
from tokenizers import Tokenizer
from tokenizers.pre_tokenizers import ByteLevel

from lotbook.llm.arrays import run_offsets

ID_TYPE = np.dtype("<u4")

_WORD_CACHE_SIZE = 500_000
_MAX_CACHED_WORD_LENGTH = 64
# Every non-ASCII whitespace character has one of these as its second-to-last UTF-8 byte.
_WHITESPACE_PENULTIMATE_BYTES = (0x80, 0x81, 0x9A, 0xC2)


def default_vocabulary() -> str:
    """Return the path of the byte-level BPE vocabulary in ``TOKENIZER_DIR``."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def _splits_at_spaces(tokenizer: Tokenizer) -> bool:
    """Return True if no token can span a word and the space that follows it."""
    pre_tokenizer = tokenizer.pre_tokenizer
    added_tokens = tokenizer.get_added_tokens_decoder().values()
    return (
        tokenizer.normalizer is None
        and isinstance(pre_tokenizer, ByteLevel)
        and pre_tokenizer.use_regex
        and not pre_tokenizer.add_prefix_space
        and not any(" " in token.content or token.rstrip for token in added_tokens)
    )


def _find_word_ends(text_bytes: np.ndarray) -> np.ndarray:
    """Return the UTF-8 byte offsets of spaces guaranteed to follow a non-whitespace character."""
    space_offsets = np.flatnonzero(text_bytes[2:] == ord(" ")) + 2
    prev_bytes = text_bytes[space_offsets - 1]
    maybe_whitespace = (prev_bytes >= 0x80) & np.isin(
        text_bytes[space_offsets - 2], _WHITESPACE_PENULTIMATE_BYTES
    )
    return space_offsets[(prev_bytes > ord(" ")) & ~maybe_whitespace]


class TextEncoder:
    """Caching encoder that produces the same ids as the tokenizer, without adding special tokens.

    If the tokenizer encodes words independently, each distinct word is tokenized only once, which
    is several times faster. Otherwise, texts are passed to the tokenizer whole.
    """

    def __init__(self, definition: str):
        # Disable tokenizer parallelism by default, since each Spark task gets one core.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self._tokenizer = Tokenizer.from_str(definition)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._by_word = _splits_at_spaces(self._tokenizer)
        self._known: dict[bytes, bytes] = {}

    def _look_up(self, words: list[bytes]) -> list[bytes]:
        ids = list(map(self._known.get, words))
        cache_misses = [idx for idx, cached in enumerate(ids) if cached is None]
        uncached_words = [words[idx].decode(errors="replace") for idx in cache_misses]
        encodings = self._tokenizer.encode_batch_fast(
            uncached_words, add_special_tokens=False
        )
        id_lists = [encoding.ids for encoding in encodings]
        packed_ids = np.fromiter(chain.from_iterable(id_lists), ID_TYPE).tobytes()
        byte_offsets = (
            run_offsets(list(map(len, id_lists))) * ID_TYPE.itemsize
        ).tolist()
        has_capacity = len(self._known) < _WORD_CACHE_SIZE
        for idx, (start, end) in zip(cache_misses, pairwise(byte_offsets)):
            ids[idx] = packed_ids[start:end]
            if has_capacity and len(words[idx]) <= _MAX_CACHED_WORD_LENGTH:
                self._known[words[idx]] = ids[idx]
        return ids

    def encode(self, texts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids of UTF-8 texts and the offsets delimiting each text."""
        joined = b"".join(texts)
        text_offsets = run_offsets(list(map(len, texts)))
        is_boundary = np.zeros(len(joined) + 1, bool)
        is_boundary[text_offsets] = True
        if self._by_word:
            is_boundary[_find_word_ends(np.frombuffer(joined, np.uint8))] = True
        boundaries = np.flatnonzero(is_boundary)
        buffers = [None, pa.py_buffer(boundaries), pa.py_buffer(joined)]
        words = pa.Array.from_buffers(
            pa.large_binary(), len(boundaries) - 1, buffers
        ).dictionary_encode()

        encoded_words = self._look_up(
            words.dictionary.to_numpy(zero_copy_only=False).tolist()
        )
        _, word_offsets, ids = (
            pa.array(encoded_words, pa.large_binary()).take(words.indices).buffers()
        )
        token_offsets = np.frombuffer(word_offsets, np.int64)[
            np.searchsorted(boundaries, text_offsets)
        ]
        token_offsets //= ID_TYPE.itemsize
        return np.frombuffer(ids, ID_TYPE, token_offsets[-1]), token_offsets


@lru_cache(maxsize=1)
def encoder_for(definition: str) -> TextEncoder:
    """Return the encoder for a vocabulary file's contents, cached across tasks."""
    return TextEncoder(definition)

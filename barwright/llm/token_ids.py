"""Tokenize documents and split the token ids into pieces that fit a training sequence."""

import json
import os
import string
from collections.abc import Iterator
from itertools import pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import tokenizers
from pyspark.sql import DataFrame

from barwright.llm.corpus import TextMapper, map_texts
from barwright.llm.words import CHUNK_BYTES, SplitRule, WordMapper, byte_pairs

TOKEN_ID_DTYPE = np.dtype("<u4")

_MAX_WHITESPACE_CODE_POINT = 0x3000
_WORDS_PER_CALL = 100
_EMPTY_BYTES = pa.scalar(b"", pa.large_binary())


def _byte_level_split_rule() -> SplitRule:
    """Build a rule for positions where the standard byte-level pre-tokenizer always splits, regardless of context.

    These are before a space or newline not preceded by whitespace, and between an ASCII letter and a period or comma.
    """
    can_split, ends_multibyte_space = np.zeros((2, 256, 256), bool)
    can_split[:, list(b" \n")] = True
    can_split[np.ix_(list(string.ascii_letters.encode()), list(b".,"))] = True
    for *leading, last in (
        chr(code).encode()
        for code in range(_MAX_WHITESPACE_CODE_POINT + 1)
        if chr(code).isspace()
    ):
        if leading:
            ends_multibyte_space[leading[-1], last] = True
        else:
            can_split[last] = False

    def find_splits(pairs: np.ndarray) -> np.ndarray:
        is_split = can_split.ravel()[pairs]
        prev_indices = np.flatnonzero(is_split[1:])
        is_split[1:][
            prev_indices[ends_multibyte_space.ravel()[pairs[prev_indices]]]
        ] = False
        return is_split

    return find_splits


def _uses_standard_pretokenizer(definition: dict) -> bool:
    """Return whether :func:`_byte_level_split_rule` is valid for this tokenizer definition."""
    pre_tokenizer = definition["pre_tokenizer"] or {}
    is_standard = [
        pre_tokenizer.get(name) for name in ("type", "use_regex", "add_prefix_space")
    ] == ["ByteLevel", True, False]
    added_tokens_safe = all(
        token["content"].isascii()
        and not set(token["content"]) & set(" \n.,")
        and not (token["lstrip"] or token["rstrip"] or token["single_word"])
        for token in definition["added_tokens"]
    )
    return is_standard and added_tokens_safe and not definition["normalizer"]


class TokenEncoder:
    """Encodes texts as little-endian 32-bit token ids from a ``tokenizers`` definition, adding no special tokens.

    A standard byte-level tokenizer encodes each word independently of its context, so only uncached words are passed
    to it. Any other tokenizer receives the full texts.
    """

    def __init__(self, definition: str):
        # Each task has one core, so the library's thread pool would only compete with other tasks.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self._tokenizer = tokenizers.Tokenizer.from_str(definition)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._may_cut = (
            _byte_level_split_rule()
            if _uses_standard_pretokenizer(json.loads(definition))
            else None
        )
        self._by_word = (
            WordMapper(self._may_cut, pa.large_binary()) if self._may_cut else None
        )
        # Byte-level tokens use one character per byte, so string length equals byte length.
        vocabulary = self._tokenizer.get_vocab()
        self._token_bytes = np.zeros(max(vocabulary.values()) + 1, np.int64)
        self._token_bytes[list(vocabulary.values())] = list(map(len, vocabulary))

    def _ids(self, text: str) -> np.ndarray:
        return np.array(
            self._tokenizer.encode_batch_fast([text], add_special_tokens=False)[0].ids,
            TOKEN_ID_DTYPE,
        )

    def _encode_words(self, words: pa.Array) -> pa.Array:
        """Return the token ids of each word, batching words separated by a safe split point into one string."""
        joined = pc.binary_join(
            pa.LargeListArray.from_arrays(
                [0, len(words)], words.view(_EMPTY_BYTES.type)
            ),
            _EMPTY_BYTES,
        )
        data = joined[0].as_py()
        word_offsets = np.append(0, np.cumsum(pc.binary_length(words)))
        starts_batch = ~self._may_cut(byte_pairs(data))[word_offsets[1:-1] - 1]
        starts_batch[_WORDS_PER_CALL::_WORDS_PER_CALL] = True
        batch_ranges = pairwise(
            [0, *word_offsets[1:-1][starts_batch].tolist(), len(data)]
        )
        ids = np.concatenate(
            [self._ids(data[start:end].decode()) for start, end in batch_ranges]
        )
        offsets = (
            np.searchsorted(np.cumsum(self._token_bytes[ids]), word_offsets, "right")
            * TOKEN_ID_DTYPE.itemsize
        )
        return pa.Array.from_buffers(
            pa.large_binary(),
            len(words),
            [None, pa.py_buffer(offsets), pa.py_buffer(ids)],
        )

    def encode(self, texts: list[str]) -> list[bytes]:
        if self._by_word is None:
            return [self._ids(text).tobytes() for text in texts]
        return pc.binary_join(
            self._by_word(texts, self._encode_words), _EMPTY_BYTES
        ).to_pylist()


def token_pieces(
    docs: DataFrame, tokenizer_path: str, max_length: int, end_id: int
) -> DataFrame:
    """Tokenize each document, append ``end_id`` and split every ``max_length`` ids, in one shuffle-free pass.

    The output columns are ``doc_id``, ``start`` (the piece's token offset in the document), ``length``, ``ids``
    (little-endian 32-bit integers) and ``doc_tokens``. A null or empty text produces one piece containing only
    ``end_id``. Duplicate rows produce duplicate pieces, which is how a corpus upsamples a document.
    """
    broadcast_definition = docs.sparkSession.sparkContext.broadcast(
        Path(tokenizer_path).read_text(encoding="utf-8")
    )
    end_bytes = np.array([end_id], TOKEN_ID_DTYPE).tobytes()
    id_size = TOKEN_ID_DTYPE.itemsize

    def make_mapper() -> TextMapper:
        encoder = TokenEncoder(broadcast_definition.value)

        def tokenize_and_split(chunk: list[str]) -> Iterator[tuple]:
            for position, encoded in enumerate(encoder.encode(chunk)):
                ids = encoded + end_bytes
                n_tokens = len(ids) // id_size
                for start in range(0, n_tokens, max_length):
                    piece = ids[start * id_size : (start + max_length) * id_size]
                    yield position, start, len(piece) // id_size, piece, n_tokens

        return tokenize_and_split

    return map_texts(
        docs,
        make_mapper,
        "start long, length long, ids binary, doc_tokens long",
        chunk_bytes=CHUNK_BYTES,
    )

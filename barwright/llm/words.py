"""Per-word caching of tokenizer results, where a word is the text between split points that no token crosses."""

from collections.abc import Callable

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# Preferred batch size in bytes for splitting texts. Larger batches need fewer word lookups overall.
CHUNK_BYTES = 1 << 22

# Per-task word cache capacity in bytes. Each entry counts as the word's length plus a fixed overhead.
_REMEMBERED_BYTES = 1 << 24
_BYTES_PER_ENTRY = 16

# Maps the byte_pairs of UTF-8 data to a mask of the pairs whose two bytes can be split into separate words.
SplitRule = Callable[[np.ndarray], np.ndarray]


def byte_pairs(data: bytes) -> np.ndarray:
    """Encode each pair of adjacent bytes as ``256 * first + second``."""
    codes = np.frombuffer(data, np.uint8)
    return codes[:-1].astype(np.uint16) << 8 | codes[1:]


def _split_words(
    texts: list[str], split_rule: SplitRule
) -> tuple[pa.DictionaryArray, np.ndarray]:
    """Return the dictionary-encoded words of ``texts``, and each text's word offset followed by the total count."""
    encoded = [text.encode() for text in texts]
    text_offsets = np.cumsum([0, *map(len, encoded)])
    data = b"".join(encoded)
    is_boundary = np.zeros(len(data) + 1, bool)
    is_boundary[1:-1] = split_rule(byte_pairs(data))
    is_boundary[text_offsets] = True
    word_offsets = np.flatnonzero(is_boundary)
    words = pa.LargeStringArray.from_buffers(
        len(word_offsets) - 1, pa.py_buffer(word_offsets), pa.py_buffer(data)
    )
    return words.dictionary_encode(), np.searchsorted(word_offsets, text_offsets)


class WordMapper:
    """Maps each text to a list of per-word values, caching the values of frequently used words.

    Words and values are stored in Arrow arrays, so a cached word is never converted to a Python object.
    """

    def __init__(self, split_rule: SplitRule, kind: pa.DataType):
        self._may_cut = split_rule
        self._words = pa.array([], pa.large_string())
        self._values = pa.array([], kind)
        # Number of calls in which each cached word appeared.
        self._uses = np.zeros(0, np.int32)

    def __call__(
        self, texts: list[str], compute: Callable[[pa.Array], pa.Array]
    ) -> pa.LargeListArray:
        """Return the per-word values of each text, calling ``compute`` on the uncached words to get theirs."""
        words, offsets = _split_words(texts, self._may_cut)
        cache_indices = self._places(words.dictionary)
        if len(misses := np.flatnonzero(cache_indices < 0)):
            new_words = words.dictionary.take(misses)
            cache_indices[misses] = len(self._words) + np.arange(len(new_words))
            self._values = pa.concat_arrays([self._values, compute(new_words)])
            self._words = pa.concat_arrays([self._words, new_words])
            self._uses = np.pad(self._uses, (0, len(new_words)))
        self._uses[cache_indices] += 1
        values = self._values.take(cache_indices)
        self._make_room()
        return pa.LargeListArray.from_arrays(offsets, values.take(words.indices))

    def _places(self, distinct_words: pa.Array) -> np.ndarray:
        """Return each word's cache index, or -1 on a miss. The hash table is built on the input, the smaller side."""
        matches = pc.index_in(self._words, distinct_words)
        cache_indices = np.full(len(distinct_words), -1)
        cache_indices[matches.drop_null().to_numpy()] = np.flatnonzero(
            matches.is_valid()
        )
        return cache_indices

    def _make_room(self) -> None:
        """When over capacity, evict down to half by lowest uses per byte, and halve counts so old entries age out."""
        sizes = pc.binary_length(self._words).to_numpy() + _BYTES_PER_ENTRY
        if sizes.sum() > _REMEMBERED_BYTES:
            priority_order = np.argsort(-self._uses / sizes)
            retained = np.sort(
                priority_order[
                    np.cumsum(sizes[priority_order]) <= _REMEMBERED_BYTES // 2
                ]
            )
            self._words, self._values, self._uses = (
                self._words.take(retained),
                self._values.take(retained),
                self._uses[retained],
            )
            self._uses //= 2

"""Shingle sets and their MinHash LSH buckets.

Signatures use one-permutation hashing with optimal densification (Shrivastava, "Optimal Densification for Fast and
Accurate Minwise Hashing", 2017), so each shingle is hashed once regardless of the signature length.
"""

from collections.abc import Iterator

import numpy as np
import xxhash
from pyspark.sql import DataFrame

from barwright.llm.corpus import TextMapper, map_texts


def _splitmix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finalizer, a bijection on 64-bit values where every input bit affects every output bit."""
    values = (values ^ (values >> 30)) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> 27)) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> 31)


def rehash_shingles(shingles: np.ndarray, seed: int) -> np.ndarray:
    """Rehash a shingle set with the permutation selected by ``seed`` and return it sorted."""
    return np.sort(_splitmix64(shingles ^ _splitmix64(np.array([seed + 1], np.uint64))))


def shingle_set(text: str, shingle_words: int) -> np.ndarray:
    """Return the sorted 64-bit hashes of a text's distinct shingles.

    A text shorter than ``shingle_words`` yields one shingle, and a text without words yields none. Tokenization works
    on bytes, so only A-Z are lowercased and only ASCII whitespace separates words.
    """
    words = text.encode().lower().split()
    word_hashes = np.fromiter(
        map(xxhash.xxh3_64_intdigest, words), np.uint64, len(words)
    )
    shingle_size = min(shingle_words, len(words))
    num_shingles = len(words) - shingle_size + 1
    shingles = word_hashes[:num_shingles]
    for offset in range(1, shingle_size):
        shingles = _splitmix64(shingles) + word_hashes[offset : offset + num_shingles]
    shingles = np.sort(shingles)
    return np.append(shingles[:1], shingles[1:][shingles[1:] != shingles[:-1]])


class Banding:
    """LSH banding: two sets with similarity ``s`` share a bucket with probability ``1 - (1 - s ** rows) ** bands``."""

    def __init__(self, bands: int, rows: int):
        self._bands, self._bins = bands, bands * rows
        # Each bin has its own fixed pseudorandom order for probing the other bins during densification.
        self._asking_order = _splitmix64(
            np.arange(1, self._bins**2 + 1, dtype=np.uint64)
        ).reshape(self._bins, self._bins)

    def signature(self, shingles: np.ndarray) -> np.ndarray:
        """Return the minimum hash in each equal-width bin. An empty bin copies the first non-empty bin it probes."""
        bins = ((shingles >> 32) * np.uint64(self._bins) >> 32).astype(np.intp)
        bin_starts = np.flatnonzero(np.diff(bins, prepend=-1))
        filled_bins = bins[bin_starts]
        min_hashes = shingles[bin_starts]
        is_empty = np.ones(self._bins, bool)
        is_empty[filled_bins] = False
        signature = np.empty(self._bins, np.uint64)
        signature[filled_bins] = min_hashes
        signature[is_empty] = min_hashes[
            self._asking_order[is_empty].take(filled_bins, axis=1).argmin(axis=1)
        ]
        return signature

    def buckets(self, signatures: np.ndarray) -> np.ndarray:
        """Return one bucket per band for each row of ``signatures``, hashing the band's values and its position."""
        bin_hashes = _splitmix64(signatures ^ self._asking_order[0])
        return (
            bin_hashes.reshape(len(signatures), self._bands, self._bins // self._bands)
            .sum(axis=2)
            .view(np.int64)
        )


def minhash_sketches(
    docs: DataFrame, shingle_words: int, bands: int, rows: int
) -> DataFrame:
    """Return ``doc_id``, ``n_shingles``, ``set_digest`` and ``buckets``. The last two are null for an empty set."""

    def create_mapper() -> TextMapper:
        banding = Banding(bands, rows)

        def compute_sketches(chunk: list[str]) -> Iterator[tuple]:
            sets = [shingle_set(text, shingle_words) for text in chunk]
            signatures = np.array(
                [banding.signature(shingles) for shingles in sets if len(shingles)],
                np.uint64,
            )
            buckets = iter(banding.buckets(signatures.reshape(-1, bands * rows)))
            for position, shingles in enumerate(sets):
                if len(shingles):
                    yield position, len(shingles), xxhash.xxh3_128_digest(
                        shingles
                    ), next(buckets)
                else:
                    yield position, 0, None, None

        return compute_sketches

    return map_texts(
        docs, create_mapper, "n_shingles long, set_digest binary, buckets array<long>"
    )


def shingle_sets(docs: DataFrame, shingle_words: int) -> DataFrame:
    """Return each ``doc_id`` with its full set of hashed ``shingles``."""

    def hash_shingles(chunk: list[str]) -> Iterator[tuple]:
        return enumerate(
            shingle_set(text, shingle_words).view(np.int64) for text in chunk
        )

    return map_texts(docs, lambda: hash_shingles, "shingles array<long>")

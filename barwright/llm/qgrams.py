"""Q-gram filtering and banded alignment, run by each decontamination task on its texts.

By the q-gram lemma, a passage of ``m`` characters shares at least ``m - q + 1 - q * k`` q-grams with any text within
``k`` edits of it, all on ``k + 1`` adjacent diagonals (Rasmussen, Stoye and Myers, "Efficient q-gram filters for
finding all epsilon-matches over a given length", 2006). The filter therefore has no false negatives.
"""

import sys
from collections.abc import Iterator, Sequence
from typing import NamedTuple

import numpy as np

# Delimits the texts in a chunk. A lone surrogate cannot occur in valid text.
SEPARATOR = chr(0xD800)
_SPACE = ord(" ")

# Batch sizes for characters, q-gram hits and candidate bands, independent of the input texts.
_STRETCH = 1 << 19
_HITS = 1 << 21
_BANDS = 1 << 14


def _code_points(text: str) -> np.ndarray:
    return np.frombuffer(text.encode("utf-32-le", "surrogatepass"), "<u4")


def build_normalization_table() -> np.ndarray:
    """Build a code point lookup table that case-folds alphanumerics and maps other characters to a space."""
    characters = np.arange(sys.maxunicode + 1, dtype="<u4").view("<U1")
    table = np.full(len(characters), _SPACE, "<u4")
    alnum_codes = np.flatnonzero(np.strings.isalnum(characters))
    table[alnum_codes] = [ord(chr(code).casefold()[0]) for code in alnum_codes.tolist()]
    table[ord(SEPARATOR)] = 0
    return table


def _collapsed_space_indices(codes: np.ndarray) -> np.ndarray:
    """Return the indices that remain after collapsing each run of spaces into one."""
    is_space = codes == _SPACE
    return np.flatnonzero(~(is_space & np.append(True, is_space)[:-1]))


def normalize(text: str, normalization_table: np.ndarray) -> str:
    codes = normalization_table[_code_points(text)]
    return (
        codes[_collapsed_space_indices(codes)].tobytes().decode("utf-32-le").rstrip(" ")
    )


def _gram_hashes(codes: np.ndarray, q: int) -> np.ndarray:
    """Compute a 32-bit hash of each q-gram along the last axis. Collisions can add hits but never drop a match."""
    num_grams = max(codes.shape[-1] - q + 1, 0)
    hashes = np.zeros((*codes.shape[:-1], num_grams), np.uint32)
    for offset in range(q):
        hashes += codes[..., offset : offset + num_grams]
        hashes *= np.uint32(0x9E3779B1)
    return hashes


class PassageIndex(NamedTuple):
    """An inverted index from q-grams to their positions in a set of passages."""

    q: int
    # Per passage: padded code points, length, maximum edit distance and the minimum hit count that it implies.
    codes: np.ndarray
    lengths: np.ndarray
    budgets: np.ndarray
    thresholds: np.ndarray
    # A bitmap of hash prefixes, the sorted distinct hashes, and the start offset of each hash's posting list.
    present: np.ndarray
    hashes: np.ndarray
    first_posting: np.ndarray
    # Each posting is encoded as passage * padded length + offset.
    postings: np.ndarray


def max_qgram_length(length: int, error_percent: int) -> int:
    """Return the largest q for which a passage of this length shares a q-gram with any text within its edit budget."""
    return length // (length * error_percent // 100 + 1)


def build_index(passages: Sequence[str], q: int, error_percent: int) -> PassageIndex:
    """Index normalized passages whose :func:`max_qgram_length` is at least ``q``."""
    lengths = np.array(list(map(len, passages)))
    width = lengths.max()
    codes = np.array(passages, f"<U{width}").view("<u4").reshape(len(passages), width)
    budgets = lengths * error_percent // 100

    passage, offset = np.nonzero(np.arange(width - q + 1) <= lengths[:, None] - q)
    hashes = _gram_hashes(codes, q)[passage, offset]
    order = np.argsort(hashes, kind="stable")
    unique_hashes, starts = np.unique(hashes[order], return_index=True)
    prefix_bits = min(len(unique_hashes).bit_length() + 5, 26)
    present = np.zeros(1 << prefix_bits, bool)
    present[unique_hashes >> (32 - prefix_bits)] = True
    postings = (passage * width + offset).astype(np.int32)[order]
    thresholds = lengths - q + 1 - q * budgets
    first_posting = np.append(starts, len(order))
    return PassageIndex(
        q,
        codes,
        lengths,
        budgets,
        thresholds,
        present,
        unique_hashes,
        first_posting,
        postings,
    )


def _iter_qgram_hits(
    index: PassageIndex, codes: np.ndarray, overlap: int
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield the passage and diagonal of every shared q-gram, in batches that overlap by ``overlap`` characters."""
    hashes = _gram_hashes(codes, index.q)
    positions = np.flatnonzero(
        index.present.take(hashes >> (33 - len(index.present).bit_length()))
    )
    gram_ids = np.minimum(
        np.searchsorted(index.hashes, hashes[positions]), len(index.hashes) - 1
    )
    is_hit = index.hashes[gram_ids] == hashes[positions]
    positions = positions[is_hit]
    gram_ids = gram_ids[is_hit]
    posting_starts = index.first_posting[gram_ids]
    counts = index.first_posting[gram_ids + 1] - posting_starts
    hit_offsets = np.cumsum(counts) - counts

    start = 0
    while start < len(positions):
        next_start = np.searchsorted(hit_offsets, hit_offsets[start] + _HITS)
        batch = slice(
            start, np.searchsorted(positions, positions[next_start - 1] + overlap)
        )
        posting_indices = np.repeat(
            posting_starts[batch] - hit_offsets[batch], counts[batch]
        )
        posting_indices += hit_offsets[start] + np.arange(len(posting_indices))
        passage, offset = np.divmod(
            index.postings[posting_indices], index.codes.shape[1]
        )
        yield passage.astype(np.int64), np.repeat(
            positions[batch], counts[batch]
        ) - offset
        start = next_start


def _bands(
    index: PassageIndex, passage: np.ndarray, diagonal: np.ndarray, step: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the passage and lowest diagonal of each band (two adjacent bins of width ``step``) with enough hits."""
    min_diagonal = diagonal.min() - step
    num_bins = (diagonal.max() - min_diagonal) // step + 2
    keys = np.sort(passage * num_bins + (diagonal - min_diagonal) // step)
    min_hits = index.thresholds.min()
    start_keys = keys[: max(len(keys) - min_hits + 1, 0)]
    dense_bins = np.unique(start_keys[keys[min_hits - 1 :] - start_keys <= 1])
    bands = np.union1d(dense_bins - 1, dense_bins)
    counts = np.searchsorted(keys, bands + 2) - np.searchsorted(keys, bands)
    passage, bin_index = np.divmod(
        bands[counts >= index.thresholds[bands // num_bins]], num_bins
    )
    return passage, min_diagonal + bin_index * step


def _banded_align(
    index: PassageIndex,
    codes: np.ndarray,
    passage: np.ndarray,
    band_start: np.ndarray,
    width: int,
) -> np.ndarray:
    """Align each full passage within ``width`` diagonals and return matches as (passage, start, end, edits) rows.

    Only alignments within the edit budget are returned. Each DP cell encodes ``edits * width + starting diagonal``,
    so a single minimum selects both.
    """
    lengths = index.lengths[passage]
    passage_codes = index.codes[passage]
    diagonals = np.arange(width)
    positions = band_start[:, None] + np.arange(passage_codes.shape[1] + width)
    text_codes = np.where(
        (positions >= 0) & (positions < len(codes)),
        codes.take(positions, mode="clip"),
        0,
    )
    dp = np.tile(diagonals, (len(passage), 1))
    for row in range(lengths.max()):
        next_dp = dp + width * (
            text_codes[:, row : row + width] != passage_codes[:, row, None]
        )
        next_dp[:, :-1] = np.minimum(next_dp[:, :-1], dp[:, 1:] + width)
        next_dp = (
            np.minimum.accumulate(next_dp - diagonals * width, axis=1)
            + diagonals * width
        )
        dp = np.where(row < lengths[:, None], next_dp, dp)
    edits, start_diag = np.divmod(dp.min(axis=1), width)
    start = np.maximum(band_start + start_diag, 0)
    end = np.minimum(band_start + dp.argmin(axis=1) + lengths, len(codes))
    return np.column_stack([passage, start, end, edits])[
        edits <= index.budgets[passage]
    ]


def search(
    index: PassageIndex, texts: Sequence[str], normalization_table: np.ndarray
) -> Iterator[list[int]]:
    """Yield matches as (text, passage, start, end, edits), in code points of the original text. May yield duplicates."""
    step = index.budgets.max() + 1
    overlap = index.codes.shape[1] + step
    # Use more separators than any edit budget allows, so that no match spans two texts.
    joined = (SEPARATOR * step).join(texts)
    sizes = np.array(list(map(len, texts)))
    ends = np.cumsum(sizes + step) - step

    codes = np.empty(0, np.uint32)
    offsets = np.empty(0, np.int64)
    for batch_start in range(0, len(joined), _STRETCH):
        batch_codes = normalization_table.take(
            _code_points(joined[batch_start : batch_start + _STRETCH])
        )
        codes = np.append(codes[-overlap - 1 :], batch_codes)
        offsets = np.append(
            offsets[-overlap - 1 :],
            np.arange(batch_start, batch_start + len(batch_codes)),
        )
        keep_indices = _collapsed_space_indices(codes)
        codes = codes.take(keep_indices)
        offsets = offsets.take(keep_indices)
        for hits in _iter_qgram_hits(index, codes, overlap):
            passages, band_starts = _bands(index, *hits, step)
            for i in range(0, len(passages), _BANDS):
                matches = _banded_align(
                    index,
                    codes,
                    passages[i : i + _BANDS],
                    band_starts[i : i + _BANDS],
                    2 * step,
                )
                passage, start, end, edits = matches.T
                text = np.searchsorted(ends, offsets[(start + end) // 2], "right")
                start, end = np.clip(
                    [offsets[start], offsets[end - 1] + 1] - (ends - sizes)[text],
                    0,
                    sizes[text],
                )
                yield from np.column_stack([text, passage, start, end, edits]).tolist()

"""Byte-pair encoding (BPE) token counts, computed without materializing the tokens."""

from collections.abc import Iterable, Iterator, Mapping
from heapq import heapify, heappop, heappush
from pathlib import Path

import numpy as np
import pyarrow as pa
import sentencepiece
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from barwright.llm.corpus import TextMapper, map_texts
from barwright.llm.words import CHUNK_BYTES, WordMapper

_NO_PAIR = -1


def count_merges(word: str, ranks: Mapping[str, int]) -> int:
    """Count the BPE merges in ``word``, starting from characters and merging the lowest-rank pair (leftmost on ties).

    Symbols form a doubly linked list indexed by start offset. Heap entries are encoded as ``rank * size + start``;
    an entry is stale once the pair at that offset has a different rank.
    """
    size, get_rank = len(word), ranks.get
    next_start = list(range(1, size + 1))
    prev_start = list(range(-1, size))
    pair_rank = [
        get_rank(word[start : start + 2], _NO_PAIR) for start in range(size - 1)
    ] + [_NO_PAIR]
    heap = [
        rank * size + start for start, rank in enumerate(pair_rank) if rank != _NO_PAIR
    ]
    heapify(heap)
    merges = 0
    while heap:
        rank, left = divmod(heappop(heap), size)
        if pair_rank[left] != rank:
            continue
        merges += 1
        right = next_start[left]
        after = next_start[left] = next_start[right]
        before, prev_start[after] = prev_start[left], left
        pair_rank[right] = _NO_PAIR
        rank = pair_rank[left] = (
            get_rank(word[left : next_start[after]], _NO_PAIR)
            if after < size
            else _NO_PAIR
        )
        if rank != _NO_PAIR:
            heappush(heap, rank * size + left)
        if before >= 0:
            rank = pair_rank[before] = get_rank(word[before:after], _NO_PAIR)
            if rank != _NO_PAIR:
                heappush(heap, rank * size + before)
    return merges


def count_word_tokens(word: str, ranks: Mapping[str, int]) -> int:
    """Count tokens as initial symbols minus merges. Out-of-vocabulary characters count as one token per UTF-8 byte."""
    extra_bytes = sum(
        len(character.encode()) - 1 for character in word if character not in ranks
    )
    return len(word) + extra_bytes - count_merges(word, ranks)


def merge_ranks(model: sentencepiece.SentencePieceProcessor) -> dict[str, int]:
    """Return the dense rank of each non-reserved piece by descending score, starting at 0."""
    ids = range(model.get_piece_size())
    reserved_checks = (
        model.is_control,
        model.is_unknown,
        model.is_byte,
        model.is_unused,
    )
    scores = {
        model.id_to_piece(i): model.get_score(i)
        for i in ids
        if not any(check(i) for check in reserved_checks)
    }
    if not any(map(model.is_byte, ids)) or not set("".join(scores)) <= scores.keys():
        raise ValueError(
            "Counting needs a model with byte fallback in which each character of a piece is a piece"
        )
    rank_by_score = {
        score: rank
        for rank, score in enumerate(sorted(set(scores.values()), reverse=True))
    }
    return {piece: rank_by_score[score] for piece, score in scores.items()}


def safe_split_table(pieces: Iterable[str]) -> np.ndarray:
    """Build a lookup table of safe split points: byte pairs at a character boundary that occur in no piece."""
    can_split = np.ones((256, 256), bool)
    can_split[:, 0x80:0xC0] = False
    for piece in pieces:
        encoded = list(piece.encode())
        can_split[encoded[:-1], encoded[1:]] = False
    return can_split


def count_tokens(docs: DataFrame, model_path: str) -> DataFrame:
    """Return ``doc_id``, ``n_bytes`` (UTF-8) and ``n_tokens`` for a SentencePiece BPE model, in one shuffle-free pass.

    BOS and EOS tokens are not counted, and a literal ``<s>`` is treated as ordinary text. Null and empty texts have
    zero tokens. Duplicate rows are counted separately. Each task caches word counts to avoid repeating merges.
    """
    model_bytes = Path(model_path).read_bytes()
    ranks = merge_ranks(sentencepiece.SentencePieceProcessor(model_proto=model_bytes))
    broadcast_model = docs.sparkSession.sparkContext.broadcast(
        (model_bytes, ranks, safe_split_table(ranks))
    )

    def make_mapper() -> TextMapper:
        proto, piece_ranks, can_split = broadcast_model.value
        normalize = sentencepiece.SentencePieceProcessor(model_proto=proto).normalize
        word_mapper = WordMapper(lambda pairs: can_split.ravel()[pairs], pa.int64())

        def count_tokens_per_word(words: pa.Array) -> pa.Array:
            return pa.array(
                [count_word_tokens(word, piece_ranks) for word in words.to_pylist()],
                pa.int64(),
            )

        def count_tokens_per_text(chunk: list[str]) -> Iterator[tuple]:
            counts = word_mapper(list(map(normalize, chunk)), count_tokens_per_word)
            prefix_sums = np.append(0, np.cumsum(counts.values.to_numpy()))
            return enumerate(np.diff(prefix_sums[counts.offsets.to_numpy()]).tolist())

        return count_tokens_per_text

    n_bytes = F.coalesce(F.octet_length("text"), F.lit(0)).cast("long")
    return map_texts(
        docs,
        make_mapper,
        "n_tokens long",
        n_bytes.alias("n_bytes"),
        chunk_bytes=CHUNK_BYTES,
    )

"""Pack document pieces into training sequences using shortest-pack-first histogram packing.

The plan is computed from the length histogram, whose size is independent of the corpus (Krell et al., "Efficient
Sequence Packing without Cross-contamination", 2021). Each piece is assigned a slot by its rank within its length.
Underfilled packs are concatenated and split at sequence boundaries, so they need no padding either.
"""

from collections import Counter
from collections.abc import Iterator, Mapping
from heapq import heappop, heappush
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from barwright.llm.corpus import literal_table
from barwright.llm.token_ids import TOKEN_ID_DTYPE
from barwright.runtime import scratch_table

# Approximate number of equal-sized shards used to rank pieces, plus one per length. Bounds the broadcast size.
RANK_SHARDS = 16_384

# Pad a pack if at most this fraction of the sequence is unused, which avoids splitting a document.
PADDED_SHARE = 0.01

_SLOT = "length long, first_rank long, end_rank long, repeats long, first_token long, stride long"


class PackingPattern(NamedTuple):
    """A combination of piece ``lengths`` totalling ``filled`` tokens, and the number of ``sequences`` that use it."""

    filled: int
    lengths: tuple[int, ...]
    sequences: int


def plan_patterns(histogram: Mapping[int, int], capacity: int) -> list[PackingPattern]:
    """Assign lengths in descending order to the shortest packs, opening new packs when a length no longer fits.

    Each length adds at most two patterns, regardless of its piece count. Patterns are returned fullest first.
    """
    pack_heap: list[PackingPattern] = []

    def push_pattern(lengths: tuple[int, ...], num_sequences: int) -> None:
        if lengths and num_sequences:
            heappush(pack_heap, PackingPattern(sum(lengths), lengths, num_sequences))

    for length, remaining in sorted(histogram.items(), reverse=True):
        while remaining and pack_heap and pack_heap[0].filled + length <= capacity:
            shortest = heappop(pack_heap)
            num_placed = min(remaining, shortest.sequences)
            push_pattern(shortest.lengths, shortest.sequences - num_placed)
            push_pattern((*shortest.lengths, length), num_placed)
            remaining -= num_placed
        pieces_per_pack = capacity // length
        push_pattern((length,) * pieces_per_pack, remaining // pieces_per_pack)
        push_pattern((length,) * (remaining % pieces_per_pack), 1)
    return sorted(pack_heap, reverse=True)


def _iter_slots(patterns: list[PackingPattern], capacity: int) -> Iterator[dict]:
    """Yield the piece rank range and target token position for each length in each pattern.

    Positions are global token offsets, including padding; a pattern's packs are ``stride`` tokens apart. Packs that
    are nearly full or a power of two in size come first and get a sequence each. The rest follow contiguously.
    """

    def has_own_sequence(pattern: PackingPattern) -> bool:
        return (
            capacity - pattern.filled <= PADDED_SHARE * capacity
            or pattern.filled.bit_count() == 1
        )

    next_rank, pattern_start = Counter(), 0
    for pattern in sorted(patterns, key=has_own_sequence, reverse=True):
        first_token = pattern_start
        stride = capacity if has_own_sequence(pattern) else pattern.filled
        for length, repeats in Counter(pattern.lengths).items():
            first_rank, next_rank[length] = (
                next_rank[length],
                next_rank[length] + repeats * pattern.sequences,
            )
            yield {
                "length": length,
                "first_rank": first_rank,
                "end_rank": next_rank[length],
                "repeats": repeats,
                "first_token": first_token,
                "stride": stride,
            }
            first_token += length * repeats
        pattern_start += stride * pattern.sequences


def _shard_offsets(sharded_df: DataFrame) -> DataFrame:
    """Return the number of pieces in the preceding shards of the same ``length``, for each ``shard``."""
    keys = ["length", "shard"]
    shards = (
        sharded_df.groupBy(keys)
        .count()
        .toArrow()
        .sort_by([(name, "ascending") for name in keys])
    )
    lengths = shards["length"].to_numpy()
    counts = shards["count"].to_numpy()
    prefix_sums = np.cumsum(counts) - counts
    offsets = pa.array(prefix_sums - prefix_sums[np.searchsorted(lengths, lengths)])
    return sharded_df.sparkSession.createDataFrame(
        shards.drop_columns("count").append_column("shift", offsets)
    )


def _rank_within_length(pieces: DataFrame, histogram: Mapping[int, int]) -> DataFrame:
    """Return each ``piece`` with its ``length`` and zero-based ``rank`` within that length, in deterministic hash order.

    Lengths can be heavily skewed, so each is sharded in proportion to its piece count. Ranks within a shard are then
    offset by the sizes of the preceding shards.
    """
    total = sum(histogram.values())
    rows = [
        {"length": length, "shards": 1 + count * RANK_SHARDS // total}
        for length, count in histogram.items()
    ]
    hashed_df = pieces.select(
        "length",
        F.xxhash64("doc_id", "start").alias("draw"),
        F.struct("*").alias("piece"),
    )
    shard_counts_df = literal_table(
        pieces.sparkSession, rows, "length long, shards long"
    )
    sharded_df = hashed_df.join(F.broadcast(shard_counts_df), "length").withColumn(
        "shard", F.pmod("draw", "shards")
    )

    shard_window = Window.partitionBy("length", "shard").orderBy("draw", "piece")
    joined_df = sharded_df.join(
        F.broadcast(_shard_offsets(sharded_df)), ["length", "shard"]
    )
    return joined_df.select(
        "piece",
        "length",
        (F.col("shift") + F.row_number().over(shard_window) - 1).alias("rank"),
    )


def _split_at_sequence_boundaries(placed_df: DataFrame, capacity: int) -> DataFrame:
    """Assign each ``piece`` to the sequence of its first ``token``, moving any overflow to the start of the next."""
    offset = F.col("token") % capacity
    length = F.col("length")
    skipped = F.col("skipped")
    size = F.col("size")
    head = F.least(length, capacity - offset)
    parts = F.arrays_zip(
        F.array(F.lit(0), head).alias("skipped"),
        F.array(head, length - head).alias("size"),
    )
    piece = (
        F.col("piece")
        .withField("start", F.col("piece.start") + skipped)
        .withField("length", size)
    )
    if "ids" in placed_df.schema["piece"].dataType.names:
        id_bytes = TOKEN_ID_DTYPE.itemsize
        piece = piece.withField(
            "ids", F.substring("piece.ids", skipped * id_bytes + 1, size * id_bytes)
        )
    token = F.col("token") + skipped
    split_df = (
        placed_df.select("*", F.inline(parts))
        .filter(size > 0)
        .select(piece.alias("piece"), token.alias("token"))
    )
    sequence_id = F.call_function("div", F.col("token"), F.lit(capacity))
    return split_df.select(
        "piece.*", sequence_id.alias("sequence_id"), offset.alias("offset")
    )


def pack_sequences(pieces: DataFrame, capacity: int) -> DataFrame:
    """Add ``sequence_id`` and ``offset`` to ``pieces``, which must have ``doc_id``, ``start`` and ``length`` columns.

    Sequences are numbered from 0, filled contiguously from offset 0, and hold at most ``capacity`` tokens. Only the
    last can need more padding than :data:`PADDED_SHARE`. To achieve this a piece may be split in two, along with its
    binary ``ids`` if present. The result is independent of row order and partitioning. Other columns pass through, and
    existing ``sequence_id`` and ``offset`` columns are overwritten. Duplicate rows are placed separately. Raises
    ``ValueError`` for a length outside 1 to ``capacity``.
    """
    pieces = scratch_table(pieces.drop("sequence_id", "offset"))
    length = F.col("length")
    histogram = dict(
        pieces.groupBy(F.when(length.between(1, capacity), length)).count().collect()
    )
    if None in histogram:
        raise ValueError(
            f"{histogram[None]} pieces have no length from 1 to {capacity}"
        )
    slots = literal_table(
        pieces.sparkSession,
        list(_iter_slots(plan_patterns(histogram, capacity), capacity)),
        _SLOT,
    )

    rank_in_slot = F.col("rank") - F.col("first_rank")
    pack_index = F.call_function("div", rank_in_slot, F.col("repeats"))
    token = (
        F.col("first_token")
        + pack_index * F.col("stride")
        + rank_in_slot % F.col("repeats") * length
    )
    candidates_df = _rank_within_length(pieces, histogram).join(
        F.broadcast(slots), "length"
    )
    placed_df = candidates_df.filter(
        (rank_in_slot >= 0) & (F.col("rank") < F.col("end_rank"))
    )
    return _split_at_sequence_boundaries(
        placed_df.select("piece", "length", token.alias("token")), capacity
    )


def assemble_sequences(packed_df: DataFrame, capacity: int, pad_id: int) -> DataFrame:
    """Return one row per sequence with ``n_tokens``, ``ids``, and the ``doc_ids`` and ``offsets`` for attention masks.

    The ids are padded to ``capacity`` unless the token count is a power of two, which batches well without padding.
    """
    sequences_df = packed_df.groupBy("sequence_id").agg(
        F.sum("length").alias("n_tokens"),
        F.array_sort(F.collect_list(F.struct("offset", "doc_id", "ids"))).alias(
            "pieces"
        ),
    )
    n_tokens = F.col("n_tokens")
    ids = F.aggregate(
        "pieces.ids", F.lit(b""), lambda acc, piece_ids: F.concat(acc, piece_ids)
    )
    padded_ids = F.rpad(
        ids,
        capacity * TOKEN_ID_DTYPE.itemsize,
        F.lit(np.array([pad_id], TOKEN_ID_DTYPE).tobytes()),
    )
    return sequences_df.select(
        "sequence_id",
        "n_tokens",
        F.when(F.bit_count(n_tokens) == 1, ids).otherwise(padded_ids).alias("ids"),
        F.col("pieces.doc_id").alias("doc_ids"),
        F.col("pieces.offset").alias("offsets"),
    )

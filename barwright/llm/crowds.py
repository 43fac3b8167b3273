"""Candidate pairs for dense groups: many sets, such as form letters, that share all their shingles with many others.

No single shingle distinguishes such sets, but combinations do. A dense group therefore gets a second round of LSH,
with bands long and numerous enough to keep buckets small at the same recall. Pairs within a bucket are not
materialized as rows up front: a task compares parity bitmaps, which give a lower bound on the difference between two
sets (Sandes et al., "Bitmap filter: Speeding up exact set similarity joins with bitwise operations", 2020), and emits
only the pairs that cannot be pruned.
"""

import math
from collections.abc import Iterator
from itertools import batched, groupby
from operator import itemgetter

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from barwright.llm.corpus import map_partitions
from barwright.llm.lookups import LookupTable
from barwright.llm.minhash import Banding, rehash_shingles
from barwright.runtime import scratch_table

# Number of MinHash bins per permutation; divisible by every candidate band length.
_BINS = 192
_BAND_LENGTHS = (6, 8, 12, 16, 24, 32)
_TRIAL_BANDS = 4

# Shuffling a set's bitmap to one more bucket costs about as much as this many bitmap comparisons.
_COMPARISONS_PER_ROW = 32

# Approximate limits on the sets per side of a tile and on the bitmap words compared in one vectorized step.
_TILE_SETS = 1_000
_STEP_WORDS = 1 << 20

_SETS_PER_BATCH = 256


def parity_bitmap(shingles: np.ndarray) -> bytes:
    """Build a bitmap in which a bit is set if an odd number of shingles hash to it.

    The number of bits is a power of two and at least twice the number of shingles.
    """
    num_bits = max(1 << (2 * len(shingles) - 1).bit_length(), 64)
    return np.packbits(
        np.bincount(
            (rehash_shingles(shingles, 0) % num_bits).astype(np.intp),
            minlength=num_bits,
        )
        % 2
    ).tobytes()


def required_bands(length: int, similarity: float, miss_rate: float) -> int:
    """Return the number of ``length``-row bands that caps the false negative rate at ``similarity`` to ``miss_rate``."""
    if similarity == 1:
        return 1
    return math.ceil(
        math.log(max(miss_rate, 1e-300)) / math.log1p(-(similarity**length))
    )


def _assign_lsh_buckets(
    dense_group: DataFrame, bands_by_length: dict[int, int]
) -> DataFrame:
    """Compute each node's ``size``, ``bitmap`` and LSH ``buckets``, one bucket per band in ``bands_by_length``."""

    def hash_partition(rows: Iterator[tuple]) -> Iterator[Iterator]:
        bandings = {
            length: Banding(_BINS // length, length) for length in bands_by_length
        }

        def hash_node(node: int, component: int, shingle_list: list[int]) -> tuple:
            shingles = np.array(shingle_list, np.int64).view(np.uint64)
            buckets = []
            for length, num_bands in bands_by_length.items():
                seeds = range(1, math.ceil(num_bands * length / _BINS) + 1)
                signatures = np.array(
                    [
                        bandings[length].signature(rehash_shingles(shingles, seed))
                        for seed in seeds
                    ]
                )
                buckets.append(bandings[length].buckets(signatures).ravel()[:num_bands])
            return (
                node,
                component,
                len(shingles),
                parity_bitmap(shingles),
                np.concatenate(buckets),
            )

        for batch in batched((hash_node(*row) for row in rows), _SETS_PER_BATCH):
            yield map(list, zip(*batch))

    schema = "node long, component long, size long, bitmap binary, buckets array<long>"
    return map_partitions(
        dense_group.select("node", "component", "shingles"), hash_partition, schema
    )


def _choose_band_length(dense_group: DataFrame, bands_by_length: dict[int, int]) -> int:
    """Return the band length with the lowest shuffle and comparison cost, estimated from a few trial bands."""
    trials = _assign_lsh_buckets(
        dense_group, dict.fromkeys(bands_by_length, _TRIAL_BANDS)
    ).select("component", F.posexplode("buckets"))
    member_count = F.col("count").cast("double")
    length_index = F.floor(F.col("pos") / _TRIAL_BANDS)
    cost = (
        F.sum(member_count) * _COMPARISONS_PER_ROW
        + (F.sum(member_count) ** 2 - F.sum(member_count**2)) / 2
    )
    bucket_costs = (
        trials.groupBy("pos", "col", "component")
        .count()
        .groupBy("pos", "col")
        .agg(cost.alias("cost"))
    )
    costs = dict(bucket_costs.groupBy(length_index).sum("cost").collect())
    return min(
        (costs[i] * num_bands, length)
        for i, (length, num_bands) in enumerate(bands_by_length.items())
    )[1]


def _assign_tiles(members: DataFrame) -> DataFrame:
    """Split each bucket's ``members`` into slices and replicate each ``slice`` to its tiles (``low``, ``high``).

    A tile is a pair of slices to compare. The largest component of a large bucket is isolated in the last slices,
    which are never compared with each other. The cost of a huge group of duplicates is therefore its size times the
    size of the rest of the bucket, rather than quadratic.
    """
    component_sizes = members.groupBy("bucket", "component").count().groupBy("bucket")
    bucket_stats = component_sizes.agg(
        F.sum("count").alias("count"),
        F.max(F.struct("count", "component")).alias("main"),
    )
    joined = LookupTable(bucket_stats.filter(F.col("count") > _TILE_SETS)).join(
        members, "bucket", spread_by="node", how="left"
    )
    is_main = F.col("component").eqNullSafe(F.col("main.component"))
    node_hash = F.xxhash64("node")
    other_slices = F.coalesce(
        F.ceil((F.col("count") - F.col("main.count")) / _TILE_SETS), F.lit(1)
    )
    main_slices = F.zeroifnull(F.ceil(F.col("main.count") / _TILE_SETS))
    slice_id = F.when(is_main, other_slices + F.pmod(node_hash, main_slices)).otherwise(
        F.pmod(node_hash, other_slices)
    )
    paired_slice_id = F.explode(
        F.when(
            other_slices > 0,
            F.sequence(
                F.lit(0),
                F.when(is_main, other_slices).otherwise(other_slices + main_slices) - 1,
            ),
        )
    )
    return (
        joined.withColumn("slice", slice_id)
        .withColumn("facing", paired_slice_id)
        .select(
            "bucket",
            F.least("slice", "facing").alias("low"),
            F.greatest("slice", "facing").alias("high"),
            *("slice", "node", "component", "size", "bitmap"),
        )
    )


def _filter_pairs_by_bitmap(
    members: list[tuple], across: bool, percent: int
) -> Iterator[tuple[int, int]]:
    """Yield the pairs from different components, and different slices if ``across``, that pass the bitmap filter.

    When two bitmaps differ in width, the wider one is XOR-folded to the narrower width before comparison.
    """
    slices, nodes, components, sizes = (
        np.array(column) for column in list(zip(*members))[:-1]
    )
    bitmaps = [np.frombuffer(member[-1], np.uint64) for member in members]
    widths = np.array(list(map(len, bitmaps)))
    for width in np.unique(widths):
        candidates = np.flatnonzero(
            (widths >= width) & (percent * sizes <= 100 * sizes[widths == width].max())
        )
        folded = np.array(
            [np.bitwise_xor.reduce(bitmaps[i].reshape(-1, width)) for i in candidates]
        )
        same_width = np.flatnonzero(widths[candidates] == width)
        for chunk in np.array_split(
            same_width,
            min(
                math.ceil(len(same_width) * folded.size / _STEP_WORDS), len(same_width)
            ),
        ):
            a = candidates[chunk, None]
            b = candidates[None, :]
            hamming_distance = np.bitwise_count(folded[chunk, None] ^ folded).sum(
                axis=2, dtype=np.int64
            )
            may_match = (100 + percent) * hamming_distance <= (100 - percent) * (
                sizes[a] + sizes[b]
            )
            may_match &= (components[a] != components[b]) & (
                (a < b) | (widths[b] > width)
            )
            left, right = np.nonzero(may_match & ((slices[a] != slices[b]) == across))
            yield from zip(
                nodes[candidates[chunk[left]]].tolist(),
                nodes[candidates[right]].tolist(),
            )


def dense_group_candidates(
    dense_group: DataFrame, percent: int, miss_rate: float
) -> DataFrame:
    """Return candidate pairs ``a`` and ``b`` among the sets in ``dense_group`` (``node``, ``component``, ``shingles``).

    The result may contain duplicates. It covers all similar pairs from different components, with a false negative
    rate of ``miss_rate`` for pairs exactly at the ``percent`` similarity threshold. Buckets that remain oversized are
    split into tiles rather than dropped.
    """
    bands_by_length = {
        length: required_bands(length, percent / 100, miss_rate)
        for length in _BAND_LENGTHS
    }
    length = _choose_band_length(dense_group, bands_by_length)
    members = scratch_table(
        _assign_lsh_buckets(dense_group, {length: bands_by_length[length]})
    ).withColumn("bucket", F.explode("buckets"))

    def iter_pairs(rows: Iterator[tuple]) -> Iterator[tuple[int, int]]:
        for (_, low, high), tile_rows in groupby(rows, itemgetter(0, 1, 2)):
            tile_members = [row[3:] for row in tile_rows]
            if len({component for _, _, component, _, _ in tile_members}) > 1:
                yield from _filter_pairs_by_bitmap(tile_members, low != high, percent)

    def batch_pairs(rows: Iterator[tuple]) -> Iterator[Iterator]:
        for batch in batched(iter_pairs(rows), 10_000):
            yield map(list, zip(*batch))

    tile_keys = ["bucket", "low", "high"]
    return map_partitions(
        _assign_tiles(members).repartition(*tile_keys).sortWithinPartitions(*tile_keys),
        batch_pairs,
        "a long, b long",
    )

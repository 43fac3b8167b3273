"""Pairwise correlations between the members of each group.

To avoid a self-join, each group is hash-partitioned by symbol into blocks, and each pair of blocks forms a tile: a
set of packed histories that one task multiplies in NumPy. A typical group fits in a single tile, a very large one is
distributed across the cluster, and no task holds more than about two blocks in memory.

Inputs have one row per member, with the group's ``keys`` and ``size``, plus ``symbol``, ``dates`` and ``returns``.
"""

from collections.abc import Callable, Iterator, Sequence
from itertools import chain, groupby, pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from barwright.functions.vectors import as_matrix, iter_chunks, standardize

BLOCK_SIZE = 64

# Number of pairs or windows a kernel processes at a time, which bounds the size of its temporary arrays.
_CHUNK_SIZE = 128

# Below this ratio of variance to mean square, a variance computed from raw sums loses too much precision.
_MIN_SPREAD = 1e-3

# A kernel takes a tile and its pairs as two arrays of row indices, and yields pairs with their result columns.
PairResults = Iterator[tuple[np.ndarray, np.ndarray, dict]]
Kernel = Callable[[pa.RecordBatch, np.ndarray, np.ndarray], PairResults]


def _regroup_by_tile(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Regroup sorted batches into one per ``tile``. Most tiles are tiny, so this avoids grouped UDF overhead."""

    def split_by_tile(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
        boundaries = np.flatnonzero(np.diff(batch["tile"].to_numpy())) + 1
        return (
            batch[start:stop]
            for start, stop in pairwise([0, *boundaries, batch.num_rows])
            if start < stop
        )

    for _, parts in groupby(
        chain.from_iterable(map(split_by_tile, batches)),
        key=lambda part: part["tile"][0],
    ):
        yield pa.concat_batches(list(parts))


def _tile_pair_indices(tile: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray]:
    """Return the row indices of a tile's pairs: all pairs for a single-block tile, otherwise only cross-block pairs."""
    block_ids = tile["block"].to_numpy()
    is_single_block = tile["low"][0] == tile["high"][0]
    return np.nonzero(np.triu((block_ids[:, None] != block_ids) | is_single_block))


def _map_tiles(
    members: DataFrame,
    keys: Sequence[str],
    kernel: Kernel,
    result_ddl: str,
    block_size: int,
) -> DataFrame:
    """Apply ``kernel`` to every pair within a group exactly once, with ``symbol_a <= symbol_b``."""
    num_blocks = F.ceil(F.col("size") / block_size)
    tile_key = [*keys, "low", "high"]
    tiled = (
        members.withColumn("block", F.pmod(F.xxhash64("symbol"), num_blocks))
        .withColumn("other", F.explode(F.sequence(F.lit(0), num_blocks - 1)))
        .withColumns(
            {"low": F.least("block", "other"), "high": F.greatest("block", "other")}
        )
        .select(
            *tile_key,
            F.xxhash64(*tile_key).alias("tile"),
            "block",
            "symbol",
            "dates",
            "returns",
        )
        .repartition(*tile_key)
        .sortWithinPartitions(*tile_key, "symbol")
    )

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for tile in _regroup_by_tile(batches):
            for a, b, results in kernel(tile, *_tile_pair_indices(tile)):
                group_keys = {key: tile[key].take(a) for key in keys}
                symbols = {
                    "symbol_a": tile["symbol"].take(a),
                    "symbol_b": tile["symbol"].take(b),
                }
                values = {
                    name: pa.array(result, from_pandas=True)
                    for name, result in results.items()
                }
                yield pa.record_batch(group_keys | symbols | values)

    pair_schema = StructType.fromDDL(f"symbol_a string, symbol_b string, {result_ddl}")
    return tiled.mapInArrow(
        process_partition, StructType([*members.select(*keys).schema, *pair_schema])
    )


def _clamp_correlations(
    correlations: np.ndarray, a: np.ndarray, b: np.ndarray
) -> np.ndarray:
    """Clamp correlations to [-1, 1], and to exactly 1 on the diagonal, to remove rounding error."""
    return np.clip(correlations, np.where(a == b, 1.0, -1.0), 1.0)


def aligned_correlations(
    aligned: DataFrame, keys: Sequence[str], block_size: int = BLOCK_SIZE
) -> DataFrame:
    """Compute Pearson ``correlation`` on common dates; null if either series is constant, even on the diagonal."""

    def kernel(tile: pa.RecordBatch, a: np.ndarray, b: np.ndarray) -> PairResults:
        standardized = standardize(as_matrix(tile["returns"]))
        correlations = (
            (standardized @ standardized.T)[a, b]
            if standardized.size
            else np.full(len(a), np.nan)
        )
        yield a, b, {"correlation": _clamp_correlations(correlations, a, b)}

    return _map_tiles(aligned, keys, kernel, "correlation double", block_size)


def rolling_correlations(
    aligned: DataFrame,
    keys: Sequence[str],
    window: int = 60,
    block_size: int = BLOCK_SIZE,
) -> DataFrame:
    """Compute ``correlation`` over the trailing ``window`` common dates, omitting self-pairs and undefined values."""

    def kernel(tile: pa.RecordBatch, a: np.ndarray, b: np.ndarray) -> PairResults:
        end_dates = tile["dates"][0].values.to_numpy(zero_copy_only=False)[window - 1 :]
        a, b = a[a != b], b[a != b]
        if not (len(end_dates) and len(a)):
            return
        windows = np.lib.stride_tricks.sliding_window_view(
            as_matrix(tile["returns"]), window, axis=1
        ).swapaxes(0, 1)
        for start in range(0, len(end_dates), _CHUNK_SIZE):
            standardized = standardize(
                np.ascontiguousarray(windows[start : start + _CHUNK_SIZE])
            )
            correlations = _clamp_correlations(
                (standardized @ standardized.swapaxes(1, 2))[:, a, b], a, b
            )
            date_idx, pair_idx = np.nonzero(~np.isnan(correlations))
            yield a[pair_idx], b[pair_idx], {
                "date": end_dates[start + date_idx],
                "correlation": correlations[date_idx, pair_idx],
            }

    return _map_tiles(
        aligned.where(F.size("dates") >= window),
        keys,
        kernel,
        "date date, correlation double",
        block_size,
    )


def _pivot_by_date(tile: pa.RecordBatch) -> np.ndarray:
    """Build a member-by-date matrix of returns over the union of all dates, with NaN for missing values."""
    unique_dates, col_idx = np.unique(
        tile["dates"].flatten().cast(pa.int32()).to_numpy(), return_inverse=True
    )
    row_idx = pc.list_parent_indices(tile["dates"]).to_numpy()
    matrix = np.full((tile.num_rows, len(unique_dates)), np.nan)
    matrix[row_idx, col_idx] = tile["returns"].flatten().to_numpy(zero_copy_only=False)
    return matrix


def _pairwise_complete_correlations(
    matrix: np.ndarray, a: np.ndarray, b: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """For each pair of rows, return the number of columns where both are non-NaN and the correlation over them.

    Sums over the shared columns are computed as matrix products with the validity mask. This suffers from
    catastrophic cancellation when a row is nearly constant on those columns, so such pairs are recomputed from
    centered values.
    """
    is_valid = ~np.isnan(matrix)
    values = np.where(is_valid, matrix, 0.0)
    mask = is_valid.astype(float)
    counts = mask @ mask.T
    sums = values @ mask.T
    sum_squares = values**2 @ mask.T
    means = sums / np.maximum(counts, 1)
    centered_ss = sum_squares - sums * means
    centered_ss[centered_ss <= sum_squares * _MIN_SPREAD] = np.nan
    correlations = (
        (values @ values.T - sums * means.T) / np.sqrt(centered_ss * centered_ss.T)
    )[a, b]
    for pair_idx in iter_chunks(
        np.flatnonzero(np.isnan(correlations) & (counts[a, b] > 1)), _CHUNK_SIZE
    ):
        shared_mask = is_valid[a[pair_idx]] & is_valid[b[pair_idx]]
        left = standardize(matrix[a[pair_idx]], shared_mask)
        right = standardize(matrix[b[pair_idx]], shared_mask)
        correlations[pair_idx] = (left * right).sum(axis=1)
    return counts[a, b].astype(np.int64), _clamp_correlations(correlations, a, b)


def shared_date_correlations(
    members: DataFrame,
    keys: Sequence[str],
    min_correlation: float | None = None,
    block_size: int = BLOCK_SIZE,
) -> DataFrame:
    """Compute each pair's ``correlation`` over the dates where both have a return, counted in ``shared_days``.

    If ``min_correlation`` is set, pairs with a lower or undefined correlation are filtered out inside the kernel.
    """

    def kernel(tile: pa.RecordBatch, a: np.ndarray, b: np.ndarray) -> PairResults:
        shared_days, correlations = _pairwise_complete_correlations(
            _pivot_by_date(tile), a, b
        )
        selected = (
            slice(None) if min_correlation is None else correlations >= min_correlation
        )
        yield a[selected], b[selected], {
            "shared_days": shared_days[selected],
            "correlation": correlations[selected],
        }

    return _map_tiles(
        members, keys, kernel, "shared_days long, correlation double", block_size
    )


def symmetrize_pairs(pairs: DataFrame) -> DataFrame:
    """Expand pairs to the full symmetric matrix by adding each off-diagonal pair with its symbols swapped."""
    orderings = F.array_distinct(
        F.array(F.array("symbol_a", "symbol_b"), F.array("symbol_b", "symbol_a"))
    )
    exploded = pairs.withColumn("_order", F.explode(orderings))
    return exploded.withColumns(
        {"symbol_a": F.col("_order")[0], "symbol_b": F.col("_order")[1]}
    ).drop("_order")

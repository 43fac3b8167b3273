"""Approximate nearest neighbor search for each symbol's most correlated peer, avoiding an all-pairs comparison.

As in an inverted file (IVF) index, the ``n`` symbols are partitioned into ``sqrt(n)`` cells around k-means centroids,
and each symbol probes its nearest cells. The number of probes needed depends on the data, so it is calibrated: a sample
is searched by brute force, and the probe count is set so that nearly all of the sample is matched within the tolerance.

Only that sample and the centroids are collected and sent to every task; the centroids for a billion symbols take 15 MB.
"""

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from barwright.functions.vectors import (
    as_matrix,
    iter_chunks,
    aggregate_batches,
    standardize,
)
from barwright.operators.joins import cogroup_by_key
from barwright.runtime import materialize

SHARD_SIZE = 4_096
RECALL_SAMPLE_SIZE = 1_000

_KMEANS_ITERATIONS = 2
_QUERIES_PER_CANDIDATE = 4
_CHUNK_SIZE = 512


def _standardize_returns(batch: pa.Table | pa.RecordBatch) -> np.ndarray:
    return standardize(as_matrix(batch["returns"]))


def _sample_rows(
    panel: DataFrame, row_count: int, sample_size: int, seed: int
) -> pa.Table:
    """Collect ``sample_size`` random rows out of ``row_count``. Downsampling first keeps the final sort small."""
    oversampled = panel.sample(min(1.0, (2 * sample_size + 50) / row_count), seed)
    return (
        oversampled.orderBy(F.xxhash64("symbol", F.lit(seed)))
        .limit(sample_size)
        .toArrow()
    )


def _find_nearest_centroids(
    vectors: np.ndarray, centroids: np.ndarray, k: int
) -> np.ndarray:
    """Return the indices of the ``k`` nearest centroids for each unit vector, in arbitrary order."""
    partitioned = (
        np.argpartition(-chunk @ centroids.T, k - 1) for chunk in iter_chunks(vectors)
    )
    return np.vstack([indices[:, :k].copy() for indices in partitioned])


def _nearest_cells(centroids: np.ndarray, cells: np.ndarray, k: int) -> Column:
    @F.arrow_udf("array<long>")
    def find_nearest_cells(returns: pa.Array) -> pa.Array:
        cell_ids = cells[
            _find_nearest_centroids(
                standardize(as_matrix(returns)), centroids[cells], k
            )
        ]
        return pa.ListArray.from_arrays(
            np.arange(len(cell_ids) + 1, dtype=np.int32) * k, cell_ids.ravel()
        )

    return find_nearest_cells("returns")


def _update_centroids(panel: DataFrame, centroids: np.ndarray) -> np.ndarray:
    """Run one iteration of spherical k-means. Centroids of empty cells are left unchanged."""

    def sum_by_cell(batch: pa.RecordBatch) -> np.ndarray:
        vectors = _standardize_returns(batch)
        sums = np.zeros_like(centroids)
        np.add.at(sums, _find_nearest_centroids(vectors, centroids, 1)[:, 0], vectors)
        return sums

    updated = standardize(
        aggregate_batches(panel, sum_by_cell).reshape(centroids.shape)
    )
    return np.where(np.isnan(updated), centroids, updated)


def _compute_correlations(
    queries: np.ndarray,
    query_ids: np.ndarray,
    candidates: np.ndarray,
    candidate_ids: np.ndarray,
) -> np.ndarray:
    """Return the query-by-candidate correlation matrix, with self-matches masked as ``-inf``."""
    correlations = queries @ candidates.T
    correlations[query_ids[:, None] == candidate_ids] = -np.inf
    return correlations


def _estimate_probe_count(
    candidates: DataFrame,
    sample: pa.Table,
    centroids: np.ndarray,
    cells: np.ndarray,
    tolerance: float,
    recall: float,
) -> int:
    """Estimate how many cells to probe so that a ``recall`` fraction of ``sample`` is matched within ``tolerance``."""
    queries = _standardize_returns(sample)
    query_ids = sample["id"].to_numpy()

    def correlate_batch(batch: pa.RecordBatch) -> np.ndarray:
        return _compute_correlations(
            queries, query_ids, _standardize_returns(batch), batch["id"].to_numpy()
        )

    thresholds = (
        aggregate_batches(
            candidates, lambda batch: correlate_batch(batch).max(axis=1), "max"
        )
        - tolerance
    )

    def max_matching_cell_similarity(batch: pa.RecordBatch) -> np.ndarray:
        similarities = queries @ centroids[batch["cell"].to_numpy()].T
        return similarities.max(
            axis=1, where=correlate_batch(batch) >= thresholds[:, None], initial=-np.inf
        )

    # Centroids that tie with the nearest matching cell's, up to rounding error, may be probed before it.
    cutoffs = aggregate_batches(candidates, max_matching_cell_similarity, "max") - 1e-12
    probe_counts = [
        np.count_nonzero(centroids[cells] @ query >= cutoff)
        for query, cutoff in zip(queries, cutoffs)
    ]
    required_probes = int(np.quantile(probe_counts, recall, method="higher"))
    # Probing two non-empty cells guarantees a candidate other than the query itself.
    return min(max(required_probes, 2), len(cells))


def _find_best_match_per_tile(
    queries: DataFrame, candidates: DataFrame, tile_keys: list[str]
) -> DataFrame:
    """Return the most correlated candidate in each query's tile, excluding self-matches."""

    def search_tile(query_table: pa.Table, candidate_table: pa.Table) -> pa.Table:
        if not (query_table.num_rows and candidate_table.num_rows):
            return pa.table({})
        candidate_vectors = _standardize_returns(candidate_table)
        candidate_ids = candidate_table["id"].to_numpy()
        matches = []
        for batch in query_table.to_batches(_CHUNK_SIZE):
            correlations = _compute_correlations(
                _standardize_returns(batch),
                batch["id"].to_numpy(),
                candidate_vectors,
                candidate_ids,
            )
            best_idx = correlations.argmax(axis=1)
            scores = correlations[np.arange(len(best_idx)), best_idx]
            peers = pa.table(
                {
                    "symbol": batch["symbol"],
                    "peer": candidate_table["symbol"].take(best_idx),
                    "correlation": scores.clip(-1, 1),
                }
            )
            matches.append(peers.filter(np.isfinite(scores)))
        return pa.concat_tables(matches)

    columns = [*tile_keys, "id", "symbol", "returns"]
    tiles = cogroup_by_key(
        queries.select(columns), candidates.select(columns), tile_keys
    )
    return tiles.applyInArrow(
        search_tile, "symbol string, peer string, correlation double"
    )


def _probe_cells(
    probes: DataFrame,
    candidates: DataFrame,
    shard_counts: DataFrame,
    queries_per_tile: int,
) -> DataFrame:
    """Search every shard of each probed cell. Queries to a hot cell are salted by ``queue`` to limit skew."""
    salt_counts = F.broadcast(
        probes.groupBy("cell").agg(
            F.ceil(F.count("*") / queries_per_tile).alias("queues")
        )
    )

    def explode_range(count_col: str) -> Column:
        return F.explode(F.sequence(F.lit(0), F.col(count_col) - 1))

    queries = (
        probes.join(shard_counts, "cell")
        .join(salt_counts, "cell")
        .withColumn("queue", F.pmod("id", "queues"))
    )
    replicated_candidates = candidates.join(salt_counts, "cell").withColumn(
        "queue", explode_range("queues")
    )
    return _find_best_match_per_tile(
        queries.withColumn("shard", explode_range("shards")),
        replicated_candidates,
        ["cell", "shard", "queue"],
    )


def find_closest_peers(
    panel: DataFrame,
    tolerance: float = 0.03,
    recall: float = 0.96,
    shard_size: int = SHARD_SIZE,
) -> DataFrame:
    """Return a ``peer`` and the pair's exact ``correlation`` for each symbol, or no rows if there is only one symbol.

    Roughly a ``recall`` fraction of the symbols get a peer whose correlation is within ``tolerance`` of their best.
    """
    panel = materialize(
        panel.select(F.xxhash64("symbol").alias("id"), "symbol", "returns")
    )
    symbol_count = panel.count()
    if symbol_count < 2:
        return panel.select(
            "symbol", F.col("symbol").alias("peer"), F.lit(1.0).alias("correlation")
        ).limit(0)

    centroids = _standardize_returns(
        _sample_rows(panel, symbol_count, math.isqrt(symbol_count), seed=1)
    )
    for _ in range(_KMEANS_ITERATIONS):
        centroids = _update_centroids(panel, centroids)
    assigned = materialize(
        panel.withColumn(
            "cell", _nearest_cells(centroids, np.arange(len(centroids)), 1)[0]
        )
    )
    # Split large cells into shards to bound the number of candidates a task holds in memory.
    shards_per_cell = assigned.groupBy("cell").agg(
        F.ceil(F.count("*") / shard_size).alias("shards")
    )
    shard_counts = F.broadcast(materialize(shards_per_cell))
    candidates = assigned.join(shard_counts, "cell").withColumn(
        "shard", F.pmod("id", "shards")
    )

    # Correlation cannot exceed 1, so a match within tolerance of 1 in a symbol's own shard needs no further search.
    # This resolves large groups of near-duplicates without an all-pairs comparison.
    local_matches = materialize(
        _find_best_match_per_tile(candidates, candidates, ["cell", "shard"])
    )
    unresolved = panel.join(
        local_matches.filter(F.col("correlation") >= 1 - tolerance),
        "symbol",
        "left_anti",
    )

    non_empty_cells = np.sort(shard_counts.toArrow()["cell"].to_numpy())
    probe_count = _estimate_probe_count(
        assigned,
        _sample_rows(panel, symbol_count, RECALL_SAMPLE_SIZE, seed=2),
        centroids,
        non_empty_cells,
        tolerance,
        recall,
    )
    queries = materialize(
        unresolved.withColumn(
            "cells", _nearest_cells(centroids, non_empty_cells, probe_count)
        )
    )
    probed_matches = _probe_cells(
        queries.withColumn("cell", F.explode("cells")),
        candidates,
        shard_counts,
        _QUERIES_PER_CANDIDATE * shard_size,
    )
    best_matches = (
        local_matches.unionByName(probed_matches)
        .groupBy("symbol")
        .agg(F.max(F.struct("correlation", "peer")).alias("best"))
    )
    return best_matches.select("symbol", "best.peer", "best.correlation")

"""Incremental connected components, updated as edges are added."""

import math
from collections.abc import Iterator
from functools import reduce
from itertools import batched

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from barwright.llm.corpus import map_partitions
from barwright.llm.lookups import IdMap, LookupTable

_PASSES_PER_ORDER = 3

# Maximum number of edges a task processes in one union-find batch.
LINKS_PER_TASK = 200_000


class ConnectedComponents:
    """Assigns the same label to connected ids. A label is an id in the component, not necessarily the smallest."""

    def __init__(self, ids: DataFrame):
        self.labels = IdMap(ids.toDF("id").select("id", F.col("id").alias("label")))

    def between(self, pairs: DataFrame) -> DataFrame:
        """Map pairs of ids to their component labels, ``a`` and ``b``, dropping pairs within one component."""
        return _relabel_edges(pairs, self.labels)

    def link(self, pairs: DataFrame) -> None:
        """Merge the components of ``a`` and ``b`` for all ``pairs``.

        Each pass replaces a label with the lowest-ranked one reachable within any single batch of edges. Labels are
        initially ranked by id, which resolves a star graph in one or two passes, and are then periodically re-ranked
        by hash, which shrinks a chain by a constant fraction each time. The per-pass mappings are composed starting
        from the last, which is the smallest, so the full label table is rewritten only once.
        """
        edges = LookupTable(self.between(pairs))
        label_maps = []
        while edges.size:
            seed = len(label_maps) // _PASSES_PER_ORDER
            rank_cols = (
                (F.xxhash64(F.lit(seed), end) if seed else F.col(end)).alias(
                    f"order_{end}"
                )
                for end in "ab"
            )
            ranked_edges = edges.table.coalesce(
                math.ceil(edges.size / LINKS_PER_TASK)
            ).select("a", "b", *rank_cols)
            local_labels = map_partitions(
                ranked_edges, _local_component_labels, "id long, order long, label long"
            )
            label_maps.append(
                IdMap(
                    local_labels.groupBy("id").agg(
                        F.min(F.struct("order", "label"))["label"]
                    )
                )
            )
            edges = LookupTable(_relabel_edges(edges.table, label_maps[-1]).distinct())
        self.labels = reduce(IdMap.after, [*reversed(label_maps), self.labels])

    def smallest_members(self) -> DataFrame:
        """Return each id with the smallest id in its component."""
        members = self.labels.table.toDF("id", "label")
        return IdMap(members.groupBy("label").agg(F.min("id"))).apply(
            members, "label", spread_by="id"
        )


def _local_component_labels(links: Iterator[tuple]) -> Iterator[tuple]:
    """Run union-find on bounded batches of ``(a, b, order_a, order_b)`` edges.

    For each batch, yield the ids with the rank and id of their root, the lowest-ranked node they can reach.
    """
    for batch in batched(links, LINKS_PER_TASK):
        endpoints = np.array(batch)[:, [2, 0, 3, 1]].reshape(-1, 2)
        ranked_nodes, node_indices = np.unique(endpoints, axis=0, return_inverse=True)
        root = np.arange(len(ranked_nodes))
        pairs = node_indices.reshape(-1, 2)
        while len(pairs := pairs[pairs[:, 0] != pairs[:, 1]]):
            np.minimum.at(root, pairs.max(axis=1), pairs.min(axis=1))
            while np.any(root != root[root]):
                root = root[root]
            pairs = root[pairs]
        yield ranked_nodes[:, 1], *ranked_nodes[root].T


def _relabel_edges(pairs: DataFrame, labels: IdMap) -> DataFrame:
    keyed_pairs = pairs.select("a", "b", F.xxhash64("a", "b").alias("pair"))
    relabeled = labels.apply(
        labels.apply(keyed_pairs, "a", spread_by="pair"), "b", spread_by="pair"
    )
    return (
        relabeled.filter(F.col("a") != F.col("b"))
        .select(F.least("a", "b"), F.greatest("a", "b"))
        .toDF(*"ab")
    )

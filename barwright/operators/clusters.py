"""Cluster symbols by the correlation of their returns."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from barwright.operators.correlation import symmetrize_pairs, shared_date_correlations
from barwright.operators.joins import find_skewed_keys, salted_join
from barwright.runtime import materialize, materialize_with_cleanup, scratch_table


def connected_components(edges: DataFrame) -> DataFrame:
    """Assign a ``component`` id to each ``node``. ``edges`` must list every (``node``, ``neighbor``) in both directions.

    Uses randomized contraction: each node merges into the node with the lowest hash among itself and its neighbors,
    with a new seed per iteration. Each iteration removes a constant fraction of the nodes regardless of topology, so
    even a long chain converges in a logarithmic number of iterations (Bögeholz, Brand and Todor, "In-database
    connected component analysis", 2020).
    """
    mappings = []
    while not edges.isEmpty():
        seed = F.lit(len(mappings))
        candidates = [
            F.struct(F.xxhash64(name, seed).alias("draw"), F.col(name).alias("target"))
            for name in ("node", "neighbor")
        ]
        mapping = scratch_table(
            edges.groupBy("node").agg(
                F.min(F.least(*candidates))["target"].alias("component")
            )
        )
        mappings.append(mapping)
        relabeled_edges = edges.join(mapping, "node").join(
            mapping.toDF("neighbor", "next_door"), "neighbor"
        )
        cross_edges = relabeled_edges.filter(
            F.col("component") != F.col("next_door")
        ).select("component", "next_door")
        edges = scratch_table(cross_edges.toDF("node", "neighbor").distinct())

    components = (
        mappings.pop()
        if mappings
        else edges.select("node", F.col("node").alias("component"))
    )
    for mapping in reversed(mappings):
        resolved = mapping.join(
            components.toDF("component", "merged_into"), "component", "left"
        )
        components = resolved.select(
            "node", F.coalesce("merged_into", "component").alias("component")
        )
    return components


def correlation_clusters(
    members: DataFrame,
    histories: DataFrame,
    group_col: str,
    min_correlation: float = 0.7,
    min_shared_days: int = 30,
) -> DataFrame:
    """Cluster the symbols in ``histories`` into the connected components of their correlation graph.

    Two symbols are linked if they share a group and meet both ``min_correlation`` and ``min_shared_days``. An
    unlinked symbol forms a singleton cluster. Each cluster is labeled with its lexicographically smallest symbol.
    """
    histories = materialize(histories.select("symbol", "dates", "returns"))
    members_with_history = members.join(
        histories.select("symbol"), "symbol", "left_semi"
    )
    group_sizes = (
        members_with_history.groupBy(group_col)
        .agg(F.count("*").alias("size"))
        .filter(F.col("size") > 1)
    )
    with_size = salted_join(members, group_sizes, [group_col], spread_by="symbol")
    member_histories = salted_join(
        with_size,
        histories,
        ["symbol"],
        spread_by=group_col,
        hot=find_skewed_keys(members, ["symbol"]),
    )
    pairs = shared_date_correlations(member_histories, [group_col], min_correlation)
    links = pairs.filter(
        (F.col("shared_days") >= min_shared_days)
        & (F.col("symbol_a") != F.col("symbol_b"))
    )
    edges = materialize(
        symmetrize_pairs(links)
        .select(F.col("symbol_a").alias("node"), F.col("symbol_b").alias("neighbor"))
        .distinct()
    )

    components = materialize_with_cleanup(lambda: connected_components(edges))
    with_degree = components.join(
        edges.groupBy("node").agg(F.count("*").alias("links")), "node"
    )
    labeled = materialize(
        histories.select("symbol")
        .join(with_degree.withColumnRenamed("node", "symbol"), "symbol", "left")
        .select(
            "symbol",
            F.coalesce("component", "symbol").alias("component"),
            F.coalesce("links", F.lit(0)).alias("links"),
        )
    )
    clusters = labeled.groupBy("component").agg(
        F.min("symbol").alias("cluster_symbol"), F.count("*").alias("cluster_size")
    )
    assignments = salted_join(labeled, clusters, ["component"], spread_by="symbol")
    return assignments.select("symbol", "cluster_symbol", "cluster_size", "links")

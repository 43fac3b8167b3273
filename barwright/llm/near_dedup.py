"""Near-duplicate detection using MinHash LSH buckets and star-shaped candidate edges.

1. Documents with identical shingle sets collapse into one *node*, identified by the smallest ``doc_id``.
2. Each bucket links its nodes to one hub, so a bucket of ``n`` nodes yields ``n - 1`` candidate pairs.
3. Candidates are verified against their full shingle sets and merged into connected components.
4. Two nodes in a bucket can be similar even if neither is similar to the hub. This only affects components with a
   rejected star edge between them, so prefix filtering on their rarest shingles finds the remaining links.
5. If even a node's rarest shingles are shared by a dense group, longer bands are used instead; see :mod:`crowds`.

Every step pairs a node with a bounded number of others per bucket or shingle, unless bitmaps of their full sets show
that they are close to matching. No pair is verified twice.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from barwright.llm.components import ConnectedComponents
from barwright.llm.corpus import texts
from barwright.llm.crowds import dense_group_candidates
from barwright.llm.lookups import IdMap, LookupTable, select_documents
from barwright.llm.minhash import shingle_sets, minhash_sketches
from barwright.operators.joins import find_skewed_keys, select_skewed_keys, salted_join
from barwright.runtime import materialize_with_cleanup, scratch_table

# A shingle with more than this many nodes outside its hub's component is handled by the dense-group search.
_CROWD = 16


@dataclass(frozen=True)
class SimilarityConfig:
    """Matching settings: documents are linked if their shingle sets have a Jaccard similarity of at least ``percent``.

    With the default banding, a pair at exactly 80 percent shares no bucket with a probability of about 1 in 17,000.
    """

    shingle_words: int = 5
    percent: int = 80
    bands: int = 32
    rows_per_band: int = 6

    @property
    def miss_rate(self) -> float:
        return (1 - (self.percent / 100) ** self.rows_per_band) ** self.bands

    def holds(self, overlap: Column, size_a: Column, size_b: Column) -> Column:
        overlap = overlap.cast("long")
        return 100 * overlap >= self.percent * (size_a - overlap + size_b)


def _star_edges(nodes: DataFrame) -> DataFrame:
    """Return edges from each node ``a`` to the hub ``b`` (the smallest node) of each of its buckets."""
    members = nodes.select(
        F.col("node").alias("a"), F.explode("buckets").alias("bucket")
    )
    hubs = members.groupBy("bucket").agg(
        F.min("a").alias("b"), F.count("*").alias("count")
    )
    edges = LookupTable(hubs.filter(F.col("count") > 1)).join(
        members, "bucket", spread_by="a"
    )
    return edges.filter(F.col("a") != F.col("b")).select("a", "b").distinct()


def _edge_endpoints(pairs: DataFrame, output_col: str) -> DataFrame:
    return pairs.select(F.explode(F.array("a", "b")).alias(output_col)).distinct()


def _confirm(pairs: DataFrame, sets: DataFrame, rule: SimilarityConfig) -> DataFrame:
    """Verify materialized ``pairs`` against their full shingle sets, and materialize them with an ``alike`` flag."""
    joined = pairs
    skewed_keys = find_skewed_keys(
        pairs.select(F.explode(F.array("a", "b")).alias("node")), ["node"]
    )
    for side, other_side in ("ab", "ba"):
        joined = salted_join(
            joined,
            sets.toDF(side, f"set_{side}"),
            [side],
            other_side,
            hot=skewed_keys.rename_columns({"node": side}),
        )
    is_similar = rule.holds(
        F.size(F.array_intersect("set_a", "set_b")), F.size("set_a"), F.size("set_b")
    )
    return scratch_table(joined.select("a", "b", is_similar.alias("alike")))


def _with_component(rows: DataFrame, components: ConnectedComponents) -> DataFrame:
    return components.labels.apply(
        rows.withColumn("component", F.col("node")), "component", spread_by="node"
    )


def _prefix_filter_shingles(sets: DataFrame, rule: SimilarityConfig) -> DataFrame:
    """Keep the shingles that could be the rarest one a ``node`` shares with a similar node in another ``component``.

    ``room`` is the maximum overlap if this shingle is the rarest shared one: the number of the node's shingles that
    are at least as frequent and also occur in another component. This prunes common passages and templates before any
    pairs are generated.
    """
    tokens = sets.select(
        "node",
        "component",
        F.size("shingles").alias("size"),
        F.explode("shingles").alias("shingle"),
    )
    shingle_stats = tokens.groupBy("shingle").agg(
        F.count("*").alias("count"),
        (F.min("component") < F.max("component")).alias("crosses"),
    )
    shared_tokens = LookupTable(shingle_stats.filter("crosses").drop("crosses")).join(
        tokens, "shingle", spread_by="node"
    )
    frequency_window = Window.partitionBy("node").orderBy(
        F.col("count").desc(), "shingle"
    )
    ranked = shared_tokens.select(
        "shingle", "node", "size", F.row_number().over(frequency_window).alias("room")
    )
    return ranked.filter(rule.holds(F.col("room"), F.col("size"), F.col("room")))


def _assign_hubs(
    postings: DataFrame, components: ConnectedComponents, rule: SimilarityConfig
) -> DataFrame:
    """Keep the (shingle, node) ``postings`` that can still produce a link, and attach each shingle's ``hub``.

    The hub is the node that could match the largest set, which in a group of edited copies is the original.
    """
    postings = _with_component(
        postings.select("shingle", "node", "size", "room"), components
    )
    slack = (100 + rule.percent) * F.col("room").cast(
        "long"
    ) - 2 * rule.percent * F.col("size").cast("long")
    hubs = postings.groupBy("shingle").agg(
        F.max(F.struct(slack, "node", "size", "room", "component")).alias("hub"),
        F.min("size").alias("least_size"),
        (F.min("component") < F.max("component")).alias("crosses"),
    )
    joined = LookupTable(hubs.filter("crosses")).join(
        postings, "shingle", spread_by="node"
    )
    eligible = joined.filter(
        rule.holds(F.col("room"), F.col("size"), F.col("least_size"))
    )
    return scratch_table(eligible.drop("least_size", "crosses"))


def _candidate_pairs(
    rows: DataFrame, other_col: str, rule: SimilarityConfig
) -> DataFrame:
    other = F.col(other_col)
    can_match = rule.holds(F.least("room", other["room"]), F.col("size"), other["size"])
    candidates = rows.filter(can_match & (F.col("component") != other["component"]))
    return candidates.select(F.col("node").alias("a"), other["node"].alias("b"))


def _exclude_checked_pairs(pairs: DataFrame, checked_pairs: DataFrame) -> DataFrame:
    """Materialize the distinct ``pairs`` not in ``checked_pairs``. Both it and the result have ``a`` > ``b``."""
    normalized = pairs.select(
        F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")
    )
    return scratch_table(
        normalized.distinct().join(checked_pairs, ["a", "b"], "left_anti")
    )


def _remaining_candidates(
    postings: DataFrame,
    outside_postings: DataFrame,
    sets: DataFrame,
    rule: SimilarityConfig,
) -> DataFrame:
    """Pair each shingle's ``outside_postings`` with its ``postings``, or use the dense-group search if too many."""
    outside_counts = outside_postings.groupBy("shingle").agg(
        F.count("*").alias("outsiders")
    )
    dense_shingles = LookupTable(outside_counts.filter(F.col("outsiders") > _CROWD))
    sparse_postings = dense_shingles.join(
        outside_postings, "shingle", spread_by="node", how="left"
    ).filter(F.isnull("outsiders"))
    sparse_lookup = LookupTable(
        sparse_postings.select(
            "shingle", F.struct("node", "size", "room", "component").alias("other")
        )
    )
    pairs = _candidate_pairs(
        sparse_lookup.join(postings, "shingle", spread_by="node"), "other", rule
    )
    if not dense_shingles.size:
        return pairs
    dense_nodes = (
        dense_shingles.join(postings, "shingle", spread_by="node")
        .select("node", "component")
        .distinct()
    )
    dense_sets = scratch_table(dense_nodes.join(sets.toDF("node", "shingles"), "node"))
    return pairs.union(dense_group_candidates(dense_sets, rule.percent, rule.miss_rate))


def _link_remaining_components(
    checked_pairs: DataFrame,
    sets: DataFrame,
    components: ConnectedComponents,
    rule: SimilarityConfig,
) -> None:
    """Add the missing links among components that have a rejected star edge between them in ``checked_pairs``.

    The nodes sharing each prefix shingle first form another star. Only nodes still outside the hub's component are
    then compared further, and only with nodes in other components that pass the overlap bound (``room``).
    """
    unresolved = LookupTable(
        _edge_endpoints(
            components.between(checked_pairs.filter(~F.col("alike"))), "component"
        )
    )
    if not unresolved.size:
        return
    members = unresolved.join(
        components.labels.table.toDF("doc_id", "component"),
        "component",
        spread_by="doc_id",
    )
    unresolved_sets = _with_component(
        select_documents(sets, members).toDF("node", "shingles"), components
    )
    is_outside_hub = F.col("component") != F.col("hub.component")

    postings = _assign_hubs(
        scratch_table(_prefix_filter_shingles(unresolved_sets, rule)), components, rule
    )
    if postings.filter(is_outside_hub).isEmpty():
        return
    hub_pairs = _confirm(
        _exclude_checked_pairs(_candidate_pairs(postings, "hub", rule), checked_pairs),
        sets,
        rule,
    )
    components.link(hub_pairs.filter("alike"))

    postings = _assign_hubs(postings, components, rule)
    if not postings.filter(is_outside_hub).isEmpty():
        pairs = _exclude_checked_pairs(
            _remaining_candidates(
                postings, postings.filter(is_outside_hub), sets, rule
            ),
            checked_pairs.union(hub_pairs),
        )
        components.link(_confirm(pairs, sets, rule).filter("alike"))


def _label_connected_nodes(
    docs: DataFrame, nodes: DataFrame, rule: SimilarityConfig
) -> DataFrame:
    """Label each node that shares a bucket with the smallest node in its connected component."""
    edges = scratch_table(_star_edges(nodes))
    candidate_ids = scratch_table(_edge_endpoints(edges, "doc_id"))
    sets = scratch_table(
        shingle_sets(select_documents(texts(docs), candidate_ids), rule.shingle_words)
    )
    checked_pairs = _confirm(edges, sets, rule)
    components = ConnectedComponents(candidate_ids)
    components.link(checked_pairs.filter("alike"))
    _link_remaining_components(checked_pairs, sets, components, rule)
    return components.smallest_members()


def find_near_duplicates(
    docs: DataFrame, rule: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Group near-duplicate documents into connected components.

    The output columns are ``doc_id``, ``n_shingles``, ``component_id`` (the smallest ID in the component) and ``kept``
    (whether ``doc_id`` equals ``component_id``).

    Words are split on ASCII whitespace and compared with A-Z lowercased. A text shorter than one shingle counts as a
    single shingle; a null or empty text has none and is never linked. Duplicate input rows produce duplicate output
    rows. Texts are read twice, and full shingle sets are materialized only for nodes that share a bucket.
    """
    sketches = scratch_table(
        minhash_sketches(docs, rule.shingle_words, rule.bands, rule.rows_per_band)
    )
    by_digest = sketches.filter(F.col("n_shingles") > 0).groupBy("set_digest")
    nodes = scratch_table(
        by_digest.agg(
            F.min("doc_id").alias("node"),
            F.count("*").alias("count"),
            F.first("buckets").alias("buckets"),
        )
    )
    component_map = IdMap(
        materialize_with_cleanup(lambda: _label_connected_nodes(docs, nodes, rule))
    )

    duplicate_sets = nodes.filter(F.col("count") > 1).select(
        "set_digest", "node", "count"
    )
    # Empty sets have a null digest. Use doc_id as their join key so they are not all shuffled to the same partition.
    keyed = sketches.withColumn(
        "set_digest", F.coalesce("set_digest", F.unhex(F.hex("doc_id")))
    )
    joined = salted_join(
        keyed,
        duplicate_sets,
        ["set_digest"],
        "doc_id",
        "left",
        select_skewed_keys(duplicate_sets, ["set_digest"]),
    )
    doc_nodes = joined.select(
        "doc_id", "n_shingles", F.coalesce("node", "doc_id").alias("component_id")
    )
    labeled = component_map.apply(doc_nodes, "component_id", spread_by="doc_id")
    return labeled.withColumn("kept", F.col("doc_id") == F.col("component_id"))

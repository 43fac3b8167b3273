"""Exact top-k search over a :class:`LexicalIndex`, accelerated by precomputed posting lists for term pairs.

Queries are broadcast in blocks of bounded size. Only the posting lists for a block's terms are shuffled, by segment.
Each task carries a query's score threshold across segments and emits at most ``k`` rows per query.
"""

from collections import defaultdict
from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence
from functools import reduce
from itertools import groupby, pairwise
from operator import itemgetter

import numpy as np
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from barwright.llm.corpus import map_partitions
from barwright.llm.lexical_index import (
    DOC_ENTRY_DTYPE,
    LOCAL_ID_DTYPE,
    POSTING_DTYPE,
    Bm25,
    LexicalIndex,
    terms,
)
from barwright.llm.maxscore import (
    TopKCollector,
    PairPostings,
    TermPostings,
    intersect_postings,
)
from barwright.operators.ranking import top_n_per_group, with_row_numbers
from barwright.runtime import scratch_table

# Target terms per query block; a query is never split across blocks. This bounds the data collected and broadcast.
BLOCK_TERMS = 100_000

# Salt buckets per query for the two-stage top-k merge. Only each bucket's top k rows reach the final per-query group.
_SEARCH_ROUNDS = 16

_PAIR_POSTINGS_SCHEMA = (
    "segment long, term string, partner string, joint_impact long, entries binary"
)
_RESULT_SCHEMA = "item_id long, doc_id long, score long"

# Maps each query ID to its terms, ordered from most to least frequent in the corpus.
Queries = Mapping[int, list[str]]


class Segment:
    """A decoded index segment: its document IDs and the posting lists for a subset of terms and term pairs."""

    def __init__(
        self,
        segment_id: int,
        rows: Iterator[tuple],
        scoring: Bm25,
        weights: Mapping[str, int],
    ):
        doc_entries = np.frombuffer(next(rows)[-1], DOC_ENTRY_DTYPE)
        length_norms = scoring.dampings(doc_entries["length"])
        self.number = segment_id
        self.doc_ids = doc_entries["doc_id"]
        self.lists: dict[str, TermPostings] = {}
        self.pairs: dict[str, dict[str, PairPostings]] = defaultdict(dict)
        for _, term, partner, joint_impact, entries in rows:
            if partner is None:
                postings = np.frombuffer(entries, POSTING_DTYPE)
                local_ids = postings["place"].astype(np.intp)
                impacts = scoring.impacts(
                    weights[term], postings["count"], length_norms[local_ids]
                )
                self.lists[term] = TermPostings(local_ids, impacts, int(impacts.max()))
            else:
                self.pairs[term][partner] = PairPostings(
                    np.frombuffer(entries, LOCAL_ID_DTYPE), joint_impact
                )

    def lists_of(
        self, query: list[str]
    ) -> tuple[list[TermPostings], list[dict[int, PairPostings]]]:
        """Return postings for the query terms in this segment, and each term's pair postings by partner position."""
        positions = {
            term: position
            for position, term in enumerate(filter(self.lists.__contains__, query))
        }
        term_partners = (self.pairs[term] for term in positions)
        pairs = [
            {
                positions[other]: partners[other]
                for other in partners.keys() & positions.keys()
            }
            for partners in term_partners
        ]
        return [self.lists[term] for term in positions], pairs


def build_query_blocks(
    index: LexicalIndex, queries: DataFrame, block_terms: int = BLOCK_TERMS
) -> list[DataFrame]:
    """Split ``queries`` (``item_id``, ``text``) into materialized blocks of ``item_id``, ``term`` and IDF ``weight``.

    Rows with the same ``item_id`` are merged into one query. Rows with a null ``item_id`` are dropped, as are terms
    that cannot contribute to any score.
    """
    valid_queries = queries.filter(F.isnotnull("item_id"))
    query_terms = valid_queries.select(
        F.col("item_id").cast("long"),
        F.explode(terms(F.col("text").cast("string"))).alias("term"),
    )
    first_row = F.min("row").over(Window.partitionBy("item_id"))
    numbered = with_row_numbers(query_terms.distinct(), ["item_id", "term"], "row")
    with_block_ids = scratch_table(
        numbered.withColumn("block", F.floor((first_row - 1) / block_terms))
    )

    def add_weights(block: DataFrame) -> DataFrame:
        postings = index.lists.join(F.broadcast(block), "term", "left_semi")
        weights = postings.groupBy("term").agg(
            index.scoring.weight(F.sum("documents")).alias("weight")
        )
        return scratch_table(
            weights.filter(F.col("weight") > 0).join(F.broadcast(block), "term")
        )

    block_ids = range((with_block_ids.select(F.max("block")).first()[0] or 0) + 1)
    return [
        add_weights(
            with_block_ids.filter(F.col("block") == i).select("item_id", "term")
        )
        for i in block_ids
    ]


def _map_segments(
    postings: DataFrame,
    scoring: Bm25,
    block: DataFrame,
    func: Callable[[Queries, Iterator[Segment]], Iterable[Sequence]],
    schema: str,
) -> DataFrame:
    """Apply ``func`` to the block's queries and each partition's segments, and materialize the result.

    Segments are filtered to the block's terms.
    """
    queries, weights = defaultdict(list), {}
    for weight, term, item_id in sorted(
        block.select("weight", "term", "item_id").collect()
    ):
        queries[item_id].append(term)
        weights[term] = weight
    query_broadcast = block.sparkSession.sparkContext.broadcast((queries, weights))

    def process_partition(rows: Iterator[tuple]) -> Iterable[Sequence]:
        block_queries, term_weights = query_broadcast.value
        return func(
            block_queries,
            (
                Segment(*group, scoring, term_weights)
                for group in groupby(rows, itemgetter(0))
            ),
        )

    # Terms are never empty, so "" is a safe join key for nulls: a document table's term, or an unpaired row's partner.
    join_keys = F.broadcast(
        block.select(F.explode(F.array("term", F.lit(""))).alias("wanted")).distinct()
    )
    for col_name in ("term", "partner"):
        postings = postings.join(
            join_keys, F.coalesce(col_name, F.lit("")) == F.col("wanted"), "left_semi"
        )
    sorted_postings = postings.repartition("segment").sortWithinPartitions(
        "segment", F.isnotnull("term")
    )
    result = scratch_table(map_partitions(sorted_postings, process_partition, schema))
    query_broadcast.unpersist()
    return result


def _term_postings(index: LexicalIndex) -> DataFrame:
    """Project the index's posting lists onto the pair postings schema."""
    return index.lists.to(StructType.fromDDL(_PAIR_POSTINGS_SCHEMA))


def build_pair_postings(index: LexicalIndex, blocks: Sequence[DataFrame]) -> DataFrame:
    """Precompute per-segment intersections of the term pairs that speed up ``blocks``, e.g. from a query log.

    MaxScore skips the most frequent terms first, so each ``term`` is paired with the preceding ``partner`` in that
    order, giving fewer pairs than terms. Each row holds the pair's maximum ``joint_impact`` and, as ``entries``, the
    local IDs of documents containing both terms. Any later query on this index with both terms can reuse the row while
    the index's ``scoring`` matches the recorded one. Adding documents or changing BM25 parameters changes the impacts.
    """

    def intersect_pairs(
        queries: Queries, segments: Iterator[Segment]
    ) -> Iterator[Iterable]:
        term_pairs = {pair for query in queries.values() for pair in pairwise(query)}
        for segment in segments:
            rows, postings = [], segment.lists
            for partner, term in term_pairs:
                if term in postings and partner in postings:
                    local_ids, max_impact = intersect_postings(
                        postings[term], postings[partner]
                    )
                    rows.append(
                        (
                            segment.number,
                            term,
                            partner,
                            max_impact,
                            local_ids.astype(LOCAL_ID_DTYPE).tobytes(),
                        )
                    )
            if rows:
                yield map(list, zip(*rows))

    results = (
        _map_segments(
            _term_postings(index),
            index.scoring,
            block,
            intersect_pairs,
            _PAIR_POSTINGS_SCHEMA,
        )
        for block in blocks
    )
    return reduce(DataFrame.union, results).withColumn(
        "scoring", F.lit(repr(index.scoring))
    )


def search(
    index: LexicalIndex, pairs: DataFrame, blocks: Sequence[DataFrame], k: int
) -> DataFrame:
    """Return the top ``k`` documents per query: ``item_id``, ``rank`` (1-based), ``doc_id`` and a positive ``score``.

    Results match exhaustive scoring, whichever :func:`build_pair_postings` output is passed as ``pairs``. Repeated
    query terms count once, and ties are broken by ascending ``doc_id``. A query that is null, empty or has no indexed
    terms returns no rows, as does an empty index.
    """
    if k < 1:
        raise ValueError(f"A search returns at least one document per query, not {k}")

    def search_segments(
        queries: Queries, segments: Iterator[Segment]
    ) -> Iterator[tuple]:
        collectors = defaultdict(lambda: TopKCollector(k))
        for segment in segments:
            for item_id, query in queries.items():
                collectors[item_id].search(segment.doc_ids, *segment.lists_of(query))
        if collectors:
            doc_ids, scores = zip(
                *(
                    (collector.doc_ids, collector.scores)
                    for collector in collectors.values()
                )
            )
            yield np.repeat(list(collectors), list(map(len, scores))), np.concatenate(
                doc_ids
            ), np.concatenate(scores)

    # Ignore pairs built with different scoring: a stale joint impact may be too low a bound and prune valid results.
    valid_pairs = pairs.filter(F.col("scoring") == repr(index.scoring)).drop("scoring")
    postings = _term_postings(index).unionByName(valid_pairs)
    candidates = reduce(
        DataFrame.union,
        (
            _map_segments(
                postings, index.scoring, block, search_segments, _RESULT_SCHEMA
            )
            for block in blocks
        ),
    )
    order = [F.desc("score"), F.asc("doc_id")]
    salted = candidates.withColumn(
        "heat", F.pmod(F.xxhash64("doc_id"), F.lit(_SEARCH_ROUNDS))
    )
    partial_top_k = top_n_per_group(salted, ["item_id", "heat"], order, k, "rank")
    return top_n_per_group(partial_top_k, ["item_id"], order, k, "rank").select(
        "item_id", "rank", "doc_id", "score"
    )

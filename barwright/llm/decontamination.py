"""Detect benchmark contamination in a corpus, including truncated, reformatted or slightly edited items."""

import math
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import reduce
from itertools import batched, groupby

from pyspark import Broadcast
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from barwright.llm import qgrams
from barwright.llm.corpus import CHUNK_BYTES, TextMapper, map_texts, texts
from barwright.operators.joins import salted_join
from barwright.runtime import scratch_table

# Blocks searched per corpus scan, about 160 MB of benchmark items. This bounds executor disk usage.
BLOCKS_PER_PASS = 100

# With many blocks, a task buffers up to this many text chunks before searching, to amortize loading each block.
_CHUNKS_PER_BLOCK_LOAD = 16

_MATCH_SCHEMA = "passage string, start long, end long, similarity double"


@dataclass(frozen=True)
class MatchConfig:
    """Fuzzy matching settings. Lengths are in characters, after normalizing case and punctuation.

    Each item is split into passages of ``passage_chars`` starting every ``stride`` characters; a shorter item is a
    single passage. A passage matches with up to ``error_percent`` of its characters edited, rounded down. Candidates
    are found using q-grams of length ``q``, or shorter ones if the allowed edits could alter every q-gram.

    By default, items of any length are searched. If a benchmark has items such as "yes", raise ``min_chars`` and use
    :func:`unsearchable_items` to see which items are excluded.
    """

    passage_chars: int = 64
    stride: int = 16
    min_chars: int = 1
    error_percent: int = 10
    q: int = 8

    def __post_init__(self) -> None:
        if (
            min(self.q, self.min_chars, self.stride) < 1
            or self.stride > self.passage_chars
        ):
            raise ValueError(
                "It takes a positive q and min_chars, and a stride within a passage"
            )
        if not 0 <= self.error_percent < 100:
            raise ValueError("A passage must keep some of its characters")


def benchmark_passages(benchmark: DataFrame, config: MatchConfig) -> DataFrame:
    """Return one row per ``item_id`` and distinct normalized ``passage``."""

    def make_mapper() -> TextMapper:
        normalization_table = qgrams.build_normalization_table()

        def split_passages(chunk: list[str]) -> Iterator[tuple]:
            for position, text in enumerate(chunk):
                if (
                    len(item := qgrams.normalize(text, normalization_table))
                    >= config.min_chars
                ):
                    last_start = max(len(item) - config.passage_chars, 0)
                    for start in (*range(0, last_start, config.stride), last_start):
                        yield position, item[start : start + config.passage_chars]

        return split_passages

    items = benchmark.select(F.lit(0).alias("doc_id"), "item_id", "text")
    return (
        map_texts(items, make_mapper, "passage string", F.col("item_id").cast("long"))
        .drop("doc_id")
        .distinct()
    )


def unsearchable_items(
    benchmark: DataFrame, config: MatchConfig = MatchConfig()
) -> DataFrame:
    """Return the ``item_id`` of items that can never match: those with no letters or digits, or below ``min_chars``."""
    searchable_ids = benchmark_passages(benchmark, config).select("item_id")
    return benchmark.select(F.col("item_id").cast("long")).subtract(searchable_ids)


def _broadcast_block_index(block: DataFrame, config: MatchConfig) -> Broadcast:
    """Index a block's passages and broadcast one (passages, index fields) pair per q-gram length."""

    def get_q(passage: str) -> int:
        return min(
            config.q, qgrams.max_qgram_length(len(passage), config.error_percent)
        )

    by_q = [
        (q, list(group))
        for q, group in groupby(
            sorted(block.toArrow()["passage"].to_pylist(), key=get_q), get_q
        )
    ]
    indexes = [
        (group, tuple(qgrams.build_index(group, q, config.error_percent)))
        for q, group in by_q
    ]
    return block.sparkSession.sparkContext.broadcast(indexes)


def _read_broadcast_uncached(broadcast: Broadcast) -> list:
    """Load a broadcast from its file, because ``value`` would cache it in the worker indefinitely.

    An encrypted broadcast has no file and is already in memory.
    """
    return (
        broadcast.load_from_path(broadcast._path)
        if getattr(broadcast, "_path", None)
        else broadcast.value
    )


def _merged(matches: Iterable[list[int]]) -> list[list[int]]:
    """Merge overlapping (text, passage, start, end, edits) matches per text and passage, keeping the minimum edits."""
    spans = []
    for text_idx, passage_idx, start, end, edits in sorted(matches):
        if spans and spans[-1][:2] == [text_idx, passage_idx] and start <= spans[-1][3]:
            spans[-1][3:] = max(spans[-1][3], end), min(spans[-1][4], edits)
        else:
            spans.append([text_idx, passage_idx, start, end, edits])
    return spans


def _search_blocks(
    docs: DataFrame, blocks: Iterable[DataFrame], config: MatchConfig
) -> DataFrame:
    """Search for ``blocks`` in one corpus scan and materialize the matches. Each task loads one block at a time."""
    index_broadcasts = [_broadcast_block_index(block, config) for block in blocks]
    normalization_broadcast = docs.sparkSession.sparkContext.broadcast(
        qgrams.build_normalization_table()
    )

    def find_matches(chunk: list[str]) -> Iterator[tuple]:
        for index_broadcast in index_broadcasts:
            for passages, fields in _read_broadcast_uncached(index_broadcast):
                matches = qgrams.search(
                    qgrams.PassageIndex(*fields), chunk, normalization_broadcast.value
                )
                for text_idx, passage_idx, start, end, edits in _merged(matches):
                    yield text_idx, passages[passage_idx], start, end, 1 - edits / len(
                        passages[passage_idx]
                    )

    chunk_bytes = CHUNK_BYTES * min(len(index_broadcasts), _CHUNKS_PER_BLOCK_LOAD)
    result = scratch_table(
        map_texts(docs, lambda: find_matches, _MATCH_SCHEMA, chunk_bytes=chunk_bytes)
    )
    for broadcast in (*index_broadcasts, normalization_broadcast):
        broadcast.unpersist()
    return result


def _merge_item_spans(matches: DataFrame) -> DataFrame:
    window = Window.partitionBy("doc_id", "item_id").orderBy("start")
    prev_max_end = F.max("end").over(window.rowsBetween(Window.unboundedPreceding, -1))
    with_gap_flags = matches.withColumn("apart", F.col("start") > prev_max_end)
    with_span_ids = with_gap_flags.withColumn("span", F.count_if("apart").over(window))
    spans = with_span_ids.groupBy("doc_id", "item_id", "span").agg(
        F.min("start").alias("start"),
        F.max("end").alias("end"),
        F.max("similarity").alias("similarity"),
    )
    return spans.drop("span")


def benchmark_matches(
    docs: DataFrame,
    benchmark: DataFrame,
    config: MatchConfig = MatchConfig(),
    block_passages: int = 100_000,
) -> DataFrame:
    """Find document spans that match a passage of ``benchmark`` (``item_id``, ``text``) within its edit budget.

    Returns ``doc_id``, ``item_id``, ``start`` and ``end`` (code points, end exclusive) and the ``similarity`` of the
    span's best-matching passage. Passages are indexed in blocks of about ``block_passages``, which bounds driver and
    task memory. The corpus is scanned once per :data:`BLOCKS_PER_PASS` blocks, and only matches are shuffled.

    Null or empty items and texts never match. A passage shared by several items is searched once and attributed to
    all of them; an item without an ID is reported with a null ``item_id``. Duplicate rows do not produce duplicate
    spans.
    """
    passages = scratch_table(benchmark_passages(benchmark, config))
    num_blocks = max(math.ceil(passages.count() / block_passages), 1)
    block_id = F.pmod(F.xxhash64("passage"), F.lit(num_blocks))
    blocks = (
        passages.filter(block_id == i).select("passage").distinct()
        for i in range(num_blocks)
    )
    matches = reduce(
        DataFrame.union,
        (
            _search_blocks(docs, batch, config)
            for batch in batched(blocks, BLOCKS_PER_PASS)
        ),
    )
    return _merge_item_spans(
        salted_join(matches, passages, ["passage"], spread_by="doc_id")
    )


def contamination_report(docs: DataFrame, matches: DataFrame) -> DataFrame:
    """Return one row per document with ``contaminated``, ``n_items`` matched, the best ``similarity`` and ``spans``.

    Spans are comma-separated ``item_id:start:end`` entries ordered by start. A clean document has similarity 0 and an
    empty ``spans`` string.
    """
    spans = F.array_sort(F.collect_set(F.struct("start", "end", "item_id")))
    doc_matches = matches.groupBy("doc_id").agg(
        spans.alias("spans"), F.max("similarity").alias("similarity")
    )
    formatted = F.transform(
        "spans",
        lambda span: F.format_string(
            "%d:%d:%d", span["item_id"], span["start"], span["end"]
        ),
    )
    return (
        texts(docs)
        .select("doc_id")
        .distinct()
        .join(doc_matches, "doc_id", "left")
        .select(
            "doc_id",
            F.col("spans").isNotNull().alias("contaminated"),
            F.coalesce(F.array_size(F.array_distinct("spans.item_id")), F.lit(0))
            .cast("long")
            .alias("n_items"),
            F.coalesce("similarity", F.lit(0.0)).alias("similarity"),
            F.concat_ws(",", formatted).alias("spans"),
        )
    )

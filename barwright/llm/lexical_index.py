"""A document-partitioned inverted index of all terms, with BM25 scoring.

Each task inverts its input documents into *segments* of bounded size. Building the index therefore shuffles no text,
and even the posting list of a term found in every document is distributed as evenly as the documents themselves.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from barwright.llm.corpus import (
    WORD_TRANSLATION_TABLE,
    ascii_lower,
    map_partitions,
    map_utf8,
    texts,
)
from barwright.llm.lookups import dedupe_texts, exclude_documents
from barwright.runtime import scratch_table

# A segment is flushed once it reaches this many bytes of text, or as many documents as a local ID can address.
SEGMENT_BYTES = 1 << 24
_SEGMENT_DOCS = 1 << 16

LOCAL_ID_DTYPE = np.dtype("<u2")
POSTING_DTYPE = np.dtype([("place", LOCAL_ID_DTYPE), ("count", "<u4")])
DOC_ENTRY_DTYPE = np.dtype([("doc_id", "<i8"), ("length", "<i8")])

_POSTINGS_SCHEMA = (
    "segment long, term string, documents long, occurrences long, entries binary"
)


def terms(text: Column) -> Column:
    """Tokenize into runs of digits, letters and non-ASCII characters, lowercasing only A-Z."""
    return F.regexp_extract_all(
        ascii_lower(F.make_valid_utf8(text)),
        F.lit(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"),
        0,
    )


@dataclass(frozen=True)
class Bm25:
    """BM25 scoring in integer arithmetic, so that summation order cannot affect ranking.

    ``documents`` is the number of documents with at least one term, and ``occurrences`` is their total token count.
    ``k1`` is in tenths and ``b`` in percent.
    """

    documents: int
    occurrences: int
    k1: int = 20
    b: int = 50

    def weight(self, doc_freq: Column) -> Column:
        """Return the IDF, scaled by 1000, of a term that occurs in ``doc_freq`` documents."""
        return F.floor(
            1000 * F.log(F.lit(2.0 * self.documents + 2) / (2 * doc_freq + 1))
        )

    def dampings(self, lengths: np.ndarray) -> np.ndarray:
        """Return each document's length normalization term for the denominator in :meth:`impacts`.

        Uses Python integers because the intermediate product can exceed 64 bits.
        """
        relative_lengths = [
            self.b * length * self.documents // max(self.occurrences, 1)
            for length in lengths.tolist()
        ]
        return self.k1 * (100 - self.b + np.array(relative_lengths, np.int64))

    @staticmethod
    def impacts(
        idf: int, term_freqs: np.ndarray, length_norms: np.ndarray
    ) -> np.ndarray:
        """Return a term's score contribution for each document that contains it."""
        term_freqs = term_freqs.astype(np.int64)
        return idf * (1_000_000_000 * term_freqs // (1000 * term_freqs + length_norms))


@dataclass(frozen=True)
class LexicalIndex:
    """A segmented inverted index and its BM25 parameters.

    ``lists`` has one posting list per ``segment`` and ``term``, whose ``entries`` are :data:`POSTING_DTYPE` records
    sorted by segment-local document ID (``place``). The row with a null term instead holds the segment's document
    table, as :data:`DOC_ENTRY_DTYPE` records.
    """

    lists: DataFrame
    scoring: Bm25

    @classmethod
    def of(cls, postings: DataFrame, **bm25_params: int) -> "LexicalIndex":
        """Create an index from stored ``postings``. ``bm25_params`` may override ``k1`` and ``b``."""
        totals = (
            postings.filter(F.isnull("term"))
            .select(F.sum("documents"), F.sum("occurrences"))
            .first()
        )
        return cls(postings, Bm25(*(total or 0 for total in totals), **bm25_params))

    def doc_ids(self) -> DataFrame:
        """Return the ``doc_id`` of every indexed document."""

        def decode_ids(rows: Iterator[tuple[bytes]]) -> Iterator[list]:
            return (
                [np.frombuffer(entries, DOC_ENTRY_DTYPE)["doc_id"]]
                for (entries,) in rows
            )

        return map_partitions(
            self.lists.filter(F.isnull("term")).select("entries"),
            decode_ids,
            "doc_id long",
        )


def _iter_segments(
    docs: Iterator[tuple[int, bytes]], segment_bytes: int
) -> Iterator[tuple[list[int], pa.Array]]:
    """Yield each segment's document IDs and per-document tokens, skipping documents with no tokens."""
    ids, normalized_texts, num_bytes = [], [], 0

    def tokenize() -> pa.Array:
        return pc.ascii_split_whitespace(
            pa.array(normalized_texts, pa.large_binary()).view(pa.large_string())
        )

    for doc_id, text in docs:
        if normalized := text.translate(WORD_TRANSLATION_TABLE).strip():
            ids.append(doc_id)
            normalized_texts.append(normalized)
            num_bytes += len(normalized)
        if num_bytes >= segment_bytes or len(ids) == _SEGMENT_DOCS:
            yield ids, tokenize()
            ids, normalized_texts, num_bytes = [], [], 0
    if ids:
        yield ids, tokenize()


def _invert_segment(
    segment_id: int, ids: list[int], tokens: pa.Array
) -> Iterator[list]:
    lengths = tokens.value_lengths().to_numpy()
    yield [segment_id], [None], [len(ids)], [lengths.sum()], [
        np.rec.fromarrays([ids, lengths], DOC_ENTRY_DTYPE).tobytes()
    ]

    encoded = tokens.flatten().dictionary_encode()
    term_ids = encoded.indices.to_numpy()
    keys = term_ids.astype(np.int64) * _SEGMENT_DOCS
    keys += np.repeat(np.arange(len(ids), dtype=LOCAL_ID_DTYPE), lengths)
    keys, term_freqs = np.unique(keys, return_counts=True)
    postings = np.rec.fromarrays(
        [keys.astype(LOCAL_ID_DTYPE), term_freqs], POSTING_DTYPE
    ).tobytes()
    doc_freqs = np.bincount(keys // _SEGMENT_DOCS)
    offsets = np.append(0, np.cumsum(doc_freqs)) * POSTING_DTYPE.itemsize
    entries = pa.Array.from_buffers(
        pa.large_binary(),
        len(doc_freqs),
        [None, *map(pa.py_buffer, (offsets, postings))],
    )
    yield np.full(
        len(doc_freqs), segment_id
    ), encoded.dictionary, doc_freqs, np.bincount(term_ids), entries


def _build_postings(
    docs: DataFrame, segment_bytes: int, first_segment: int = 0
) -> DataFrame:
    def invert_partition(rows: Iterator[tuple[int, bytes]]) -> Iterator[list]:
        base_segment_id = first_segment + (TaskContext.get().partitionId() << 32)
        for segment_id, (ids, tokens) in enumerate(
            _iter_segments(rows, segment_bytes), base_segment_id
        ):
            yield from _invert_segment(segment_id, ids, tokens)

    return scratch_table(
        map_utf8(dedupe_texts(docs), invert_partition, _POSTINGS_SCHEMA)
    )


def build_index(docs: DataFrame, segment_bytes: int = SEGMENT_BYTES) -> LexicalIndex:
    """Index every term of every document in one pass over the texts. Write its ``lists`` to Parquet to persist it.

    A null or empty text has no terms and does not count as a document. Duplicate rows count once.
    """
    return LexicalIndex.of(_build_postings(docs, segment_bytes))


def build_incremental_postings(
    index: LexicalIndex, docs: DataFrame, segment_bytes: int = SEGMENT_BYTES
) -> DataFrame:
    """Return the posting lists to append to ``index`` for ``docs``, without reading existing texts or term postings.

    Postings store counts rather than scores, so the combined index ranks the same as a full rebuild. An already
    indexed ``doc_id`` keeps its original text, so replaying a batch adds nothing.
    """
    indexed_ids = (
        texts(docs).select("doc_id").join(index.doc_ids(), "doc_id", "left_semi")
    )
    max_segment_id = (
        index.lists.filter(F.isnull("term")).select(F.max("segment")).first()[0]
    )
    return _build_postings(
        exclude_documents(texts(docs), indexed_ids),
        segment_bytes,
        (max_segment_id or 0) + 1,
    )

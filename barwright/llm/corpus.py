"""Shared helpers for processing documents with Spark expressions and Python workers."""

import json
import string
from collections.abc import Callable, Iterable, Iterator, Sequence
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

# Approximate amount of text a task holds as Python objects at a time. A single long document may exceed it.
CHUNK_BYTES = 1 << 19

# Spark's default Arrow batch limit suits narrow rows. A task keeps several copies of a batch, all off-heap.
_BATCH_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"
_BATCH_BYTES = 1 << 22

# Maps a list of texts to any number of rows, each starting with the index of its source text.
TextMapper = Callable[[list[str]], Iterable[tuple]]

# Maps a partition's (doc_id, UTF-8 text) rows to any number of batches, each a sequence of columns.
PartitionMapper = Callable[[Iterator[tuple[int, bytes]]], Iterable[Sequence]]

# Table for bytes.translate: lowercases A-Z and replaces non-alphanumeric ASCII with a space. Bytes of non-ASCII
# characters (128 and above) are unchanged.
WORD_TRANSLATION_TABLE = bytes(
    byte if byte >= 128 or chr(byte).isalnum() else ord(" ") for byte in range(256)
).lower()


def _text_or_empty() -> Column:
    return F.coalesce(F.col("text").cast("string"), F.lit(""))


def texts(docs: DataFrame, *passthrough_cols: Column) -> DataFrame:
    """Select ``doc_id``, the ``passthrough_cols`` and a non-null ``text``, dropping rows with a null ``doc_id``."""
    valid_docs = docs.where(F.col("doc_id").isNotNull())
    return valid_docs.select(
        F.col("doc_id").cast("long"), *passthrough_cols, _text_or_empty().alias("text")
    )


def ascii_lower(text: Column) -> Column:
    """Lowercase ASCII letters only."""
    return F.translate(text, string.ascii_uppercase, string.ascii_lowercase)


def literal_table(spark: SparkSession, rows: Sequence[dict], schema: str) -> DataFrame:
    """Build a small DataFrame of config rows as a literal in the query plan, so it needs no Python workers."""
    return spark.range(1, numPartitions=1).select(
        F.inline(F.from_json(F.lit(json.dumps(rows)), f"array<struct<{schema}>>"))
    )


def _limit_arrow_batch_size(spark: SparkSession) -> None:
    if spark.conf.get(_BATCH_SETTING, None) is None:
        spark.conf.set(_BATCH_SETTING, _BATCH_BYTES)


def _split_batch(batch: pa.RecordBatch, chunk_bytes: int) -> Iterator[pa.RecordBatch]:
    chunk_ids = (
        np.cumsum(pc.binary_length(batch["text"]).to_numpy(), dtype=np.int64)
        // chunk_bytes
    )
    for start, end in pairwise(
        [0, *(np.flatnonzero(np.diff(chunk_ids)) + 1), len(batch)]
    ):
        yield batch.slice(start, end - start)


def map_texts(
    docs: DataFrame,
    make_mapper: Callable[[], TextMapper],
    schema: str,
    *passthrough_cols: Column,
    chunk_bytes: int = CHUNK_BYTES,
) -> DataFrame:
    """Map over texts without a shuffle, returning ``doc_id``, the ``passthrough_cols`` and the ``schema`` columns.

    Each task calls ``make_mapper`` once and passes its texts to the returned function in chunks. Invalid UTF-8 bytes
    are replaced with U+FFFD. Sets the session's Arrow batch byte limit if it is not already configured.
    """
    _limit_arrow_batch_size(docs.sparkSession)
    df = texts(docs, *passthrough_cols).withColumn("text", F.make_valid_utf8("text"))
    mapper_schema = StructType.fromDDL(schema)
    arrow_schema = to_arrow_schema(mapper_schema)

    def process_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        mapper = make_mapper()
        for batch in batches:
            for chunk in _split_batch(batch, chunk_bytes):
                if output_rows := list(mapper(chunk["text"].to_pylist())):
                    indices, *columns = zip(*output_rows)
                    result = chunk.drop_columns("text").take(pa.array(indices))
                    for field, values in zip(arrow_schema, columns, strict=True):
                        result = result.append_column(
                            field, pa.array(values, field.type)
                        )
                    yield result
        pa.default_memory_pool().release_unused()

    return df.mapInArrow(
        process_batches,
        StructType(df.drop("text").schema.fields + mapper_schema.fields),
    )


def map_partitions(
    df: DataFrame, mapper: Callable[[Iterator[tuple]], Iterable[Sequence]], schema: str
) -> DataFrame:
    """Pass each partition's rows, in order, to ``mapper``, which yields ``schema`` batches as sequences of columns."""
    _limit_arrow_batch_size(df.sparkSession)
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))

    def process_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for columns in mapper(
            row for batch in batches for row in zip(*batch.to_pydict().values())
        ):
            yield pa.record_batch(list(columns), schema=arrow_schema)
        pa.default_memory_pool().release_unused()

    return df.mapInArrow(process_batches, schema)


def map_utf8(docs: DataFrame, mapper: PartitionMapper, schema: str) -> DataFrame:
    """Run :func:`map_partitions` over ``(doc_id, text)`` rows, with the text encoded as valid UTF-8 bytes."""
    return map_partitions(
        texts(docs).withColumn("text", F.make_valid_utf8("text").cast("binary")),
        mapper,
        schema,
    )


def filter_texts(
    docs: DataFrame, make_predicate: Callable[[], Callable[[str], bool]]
) -> DataFrame:
    """Filter documents by a predicate on their text, keeping all columns. Each task calls ``make_predicate`` once."""
    _limit_arrow_batch_size(docs.sparkSession)

    @F.arrow_udf("boolean")
    def passes_filter(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        predicate = make_predicate()
        for batch in batches:
            yield pa.array([predicate(text.as_py()) for text in batch], pa.bool_())

    return docs.where(F.col("doc_id").isNotNull()).where(
        passes_filter(F.make_valid_utf8(_text_or_empty()))
    )

"""Exact deduplication against a persistent digest index."""

import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from barwright.llm.corpus import texts
from barwright.llm.lookups import (
    COPIES_PER_SALT,
    select_documents,
    anti_join_groups,
    exclude_documents,
)
from barwright.operators.joins import find_skewed_keys, salted_join
from barwright.runtime import scratch_table
from barwright.sources.filesystem import Folder


class DigestIndex:
    """Persistent mapping from each indexed text's SHA-256 ``digest`` to the ``keep_id`` of its canonical document.

    Stored as a Parquet table under ``path``, bucketed and sorted by digest so that joins shuffle only the new data.
    The number of ``buckets`` defaults to the number of shuffle partitions. It is fixed when the index is created and
    recorded in the directory name. Any later session can reopen the index, but concurrent writers are not supported.
    """

    def __init__(self, spark: SparkSession, path: str, buckets: int | None = None):
        folder = Folder(spark, path)
        existing = [
            int(name.removeprefix("buckets-")) for name in folder.glob("buckets-*")
        ]
        self.spark = spark
        self.buckets = (
            existing[0]
            if existing
            else buckets or int(spark.conf.get("spark.sql.shuffle.partitions"))
        )
        self.location = folder.path(f"buckets-{self.buckets}")
        folder.make_folder(f"buckets-{self.buckets}")

    @contextmanager
    def _in_catalog(self) -> Iterator[str]:
        """Temporarily register the index as a table and yield its name.

        Bucketing can only be declared through the catalog. The table is external, so dropping it keeps the files.
        """
        table_name = f"digest_index_{uuid.uuid4().hex}"
        self.spark.sql(
            f"CREATE TABLE {table_name} (digest BINARY, keep_id BIGINT) USING parquet "
            f"CLUSTERED BY (digest) SORTED BY (digest) INTO {self.buckets} BUCKETS LOCATION :location",
            args={"location": self.location},
        )
        try:
            yield table_name
        finally:
            self.spark.sql(f"DROP TABLE {table_name}")

    def entries(self) -> DataFrame:
        """Return the current contents of the index."""
        with self._in_catalog() as table_name:
            return self.spark.table(table_name)

    def join(self, groups: DataFrame, how: str) -> DataFrame:
        """Join ``groups``, which has one row per ``digest``, to the index using a bucketed sort-merge join."""
        return groups.repartition(self.buckets, "digest").join(
            self.entries().hint("merge"), "digest", how
        )

    def admit(self, groups: DataFrame) -> None:
        """Append the (``digest``, ``keep_id``) rows with a new digest, writing at most one file per bucket."""
        new_entries = anti_join_groups(
            groups.repartition(self.buckets, "digest"),
            self.entries(),
            "digest",
            "keep_id",
        )
        with self._in_catalog() as table_name:
            new_entries.select("digest", "keep_id").write.insertInto(table_name)

    def compacted(self, path: str, buckets: int | None = None) -> "DigestIndex":
        """Write a compacted copy to ``path`` with one sorted file per bucket. ``buckets`` defaults to this index's.

        Each batch adds a file per bucket, and Spark must re-sort multi-file buckets on every join. This index is not
        modified, and an interrupted compaction is safe to retry.
        """
        compacted_index = DigestIndex(self.spark, path, buckets or self.buckets)
        compacted_index.admit(self.entries())
        return compacted_index


def find_exact_duplicates(docs: DataFrame, index: DigestIndex) -> DataFrame:
    """Add a batch of documents to ``index`` and map each one to the canonical document for its text.

    An already indexed text keeps its canonical document; for a new text, the largest ``doc_id`` in the batch is kept.
    This is idempotent: rerunning a completed or interrupted batch gives the same result and adds no duplicate entries.

    Returns ``doc_id``, ``keep_id``, ``group_size`` (documents in the batch with that text), ``kept``, ``text_sha256``
    and ``n_rows``. Null and empty texts are treated as equal. Duplicate rows count as one document with ``n_rows``
    above 1. Texts are read once, only digests are shuffled, and skewed digests are salted.
    """
    hashed = texts(docs).select("doc_id", F.unhex(F.sha2("text", 256)).alias("digest"))
    digests = scratch_table(
        hashed.groupBy("doc_id", "digest").agg(F.count("*").alias("n_rows"))
    )
    by_digest = digests.groupBy("digest")
    index.admit(by_digest.agg(F.max("doc_id").alias("keep_id")))
    canonical_docs = index.join(
        by_digest.agg(F.count("*").alias("group_size")), "inner"
    )
    skewed_keys = find_skewed_keys(digests, ["digest"], COPIES_PER_SALT)
    return salted_join(
        digests, canonical_docs, ["digest"], spread_by="doc_id", hot=skewed_keys
    ).select(
        "doc_id",
        "keep_id",
        "group_size",
        (F.col("doc_id") == F.col("keep_id")).alias("kept"),
        F.lower(F.hex("digest")).alias("text_sha256"),
        "n_rows",
    )


def drop_exact_duplicates(docs: DataFrame, index: DigestIndex) -> DataFrame:
    """Return one row per document kept by :func:`find_exact_duplicates`, with all its columns."""
    needs_dedup = ~F.col("kept") | (F.col("n_rows") > 1)
    duplicates = scratch_table(
        find_exact_duplicates(docs, index).filter(needs_dedup).select("doc_id", "kept")
    )
    unique_docs = exclude_documents(docs, duplicates)
    repeated_ids = duplicates.filter("kept")
    return (
        unique_docs
        if repeated_ids.isEmpty()
        else unique_docs.union(
            select_documents(docs, repeated_ids).dropDuplicates(["doc_id"])
        )
    )

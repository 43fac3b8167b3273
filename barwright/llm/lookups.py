"""Joins against ID lookup tables, using a broadcast join for small row counts and a shuffle join otherwise."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from barwright.llm.corpus import texts
from barwright.operators.joins import select_skewed_keys, salted_join
from barwright.runtime import write_with_metrics, scratch_table

# Each row holds a few longs, so the broadcast hash table is at most a few tens of megabytes.
BROADCAST_ROWS = 500_000

# Number of rows per salt value when a digest or shingle shared by many documents is spread across tasks.
COPIES_PER_SALT = 100


class LookupTable:
    """A materialized ``table`` of a few numeric columns, with its row count (``size``) collected during the write."""

    def __init__(self, rows: DataFrame):
        self.table, metrics = write_with_metrics(rows, scratch_table, size=F.count("*"))
        self.size = metrics["size"]

    def join(
        self, rows: DataFrame, key: str, spread_by: str, how: str = "inner"
    ) -> DataFrame:
        """Join ``rows`` to this table on ``key``, salting skewed keys if the table is too large to broadcast.

        Skewed keys are detected from the table's ``count`` column (rows per key) if present, or by counting ``rows``.
        """
        if self.size <= BROADCAST_ROWS:
            return rows.join(F.broadcast(self.table), key, how)
        counts = (
            self.table if "count" in self.table.columns else rows.groupBy(key).count()
        )
        return salted_join(
            rows,
            self.table,
            [key],
            spread_by,
            how,
            select_skewed_keys(counts, [key], COPIES_PER_SALT),
        )


class IdMap(LookupTable):
    """A materialized two-column table that maps old IDs (first column) to new IDs (second column)."""

    def __init__(self, pairs: DataFrame):
        super().__init__(pairs.toDF("old_id", "new_id"))

    def apply(self, rows: DataFrame, column: str, spread_by: str) -> DataFrame:
        """Remap the IDs in ``column``, leaving unmapped IDs unchanged. Skewed IDs are salted by ``spread_by``."""
        joined = self.join(
            rows.withColumn("old_id", F.col(column)), "old_id", spread_by, "left"
        )
        return joined.withColumn(column, F.coalesce("new_id", column)).select(
            rows.columns
        )

    def after(self, previous: "IdMap") -> "IdMap":
        """Compose two maps: for each ID in ``previous``, apply ``previous`` and then this map."""
        return IdMap(
            self.apply(previous.table.toDF("id", "target"), "target", spread_by="id")
        )


def _filter_by_id(docs: DataFrame, listed: DataFrame, how: str) -> DataFrame:
    ids = LookupTable(listed.select("doc_id"))
    lookup_df = F.broadcast(ids.table) if ids.size <= BROADCAST_ROWS else ids.table
    return docs.join(lookup_df, docs["doc_id"] == ids.table["doc_id"], how).filter(
        F.col("doc_id").isNotNull()
    )


def exclude_documents(docs: DataFrame, listed: DataFrame) -> DataFrame:
    """Return the documents whose ``doc_id`` is not in ``listed``, preserving all columns."""
    return _filter_by_id(docs, listed, "left_anti")


def select_documents(docs: DataFrame, listed: DataFrame) -> DataFrame:
    """Return the documents whose ``doc_id`` is in ``listed``, preserving all columns."""
    return _filter_by_id(docs, listed, "left_semi")


def anti_join_groups(
    groups: DataFrame, existing: DataFrame, key: str, agg_col: str
) -> DataFrame:
    """Return the ``groups`` whose ``key`` is not in ``existing``, using a sort-merge anti-join.

    ``agg_col`` must be non-null. Referencing it in the join condition stops Spark from pushing the join below the
    aggregation, which would send all rows of a skewed key to one task.
    """
    existing_keys = existing.select(F.col(key).alias("_known")).hint("merge")
    return groups.join(
        existing_keys,
        (F.col(key) == F.col("_known")) & (F.col(agg_col) >= -(2**63)),
        "left_anti",
    )


def dedupe_texts(docs: DataFrame) -> DataFrame:
    """Return ``doc_id`` and ``text`` deduplicated by ID, keeping the maximum text when an ID has several."""
    rows = texts(docs)
    duplicate_ids = rows.groupBy("doc_id").count().filter(F.col("count") > 1)
    if duplicate_ids.isEmpty():
        return rows
    return exclude_documents(rows, duplicate_ids).union(
        select_documents(rows, duplicate_ids).groupBy("doc_id").agg(F.max("text"))
    )

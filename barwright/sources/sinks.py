"""Basic file sinks. None of them overwrites: writing to an existing directory raises an error."""

from collections.abc import Sequence
from functools import partial
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from barwright.operators.ranking import row_index_in_partition
from barwright.runtime import run_concurrently

ACCEPTED, QUARANTINED = "accepted", "quarantined"

# Write values verbatim so that padded or empty symbols and microseconds survive a round trip.
CSV_OPTIONS = {
    "header": True,
    "escape": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
    "timestampNTZFormat": "yyyy-MM-dd HH:mm:ss.SSSSSS",
}


class QuarantineResult(NamedTuple):
    """The accepted and quarantined rows of a validated table, read back from storage."""

    accepted: DataFrame
    quarantined: DataFrame


def write_parquet(rows: DataFrame, path: str, *partitions: str) -> None:
    """Write Parquet with dictionary encoding disabled for double columns, whose values rarely repeat."""
    encoding_options = {
        f"parquet.enable.dictionary#{name}": "false"
        for name, dtype in rows.dtypes
        if dtype == "double"
    }
    writer = rows.write.options(**encoding_options)
    (writer.partitionBy(*partitions) if partitions else writer).parquet(path)


def write_table(rows: DataFrame, path: str) -> DataFrame:
    """Write Parquet and read it back, so that downstream steps do not recompute it."""
    write_parquet(rows, path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


def write_tables(tables: dict[str, DataFrame], output_dir: str) -> dict[str, DataFrame]:
    """Run :func:`write_table` concurrently, writing each table to a subdirectory named after it."""
    spark = next(iter(tables.values())).sparkSession
    writes = (
        partial(write_table, df, f"{output_dir}/{name}") for name, df in tables.items()
    )
    return dict(zip(tables, run_concurrently(spark, *writes)))


def write_csv(rows: DataFrame, path: str) -> None:
    rows.write.options(**CSV_OPTIONS).csv(path)


def write_json_lines(
    fragments: DataFrame,
    document_key: str,
    order_by: Sequence[str],
    is_first: Column,
    path: str,
) -> None:
    """Write one JSON line per ``document_key`` by streaming its ``text`` fragments in ``order_by`` order.

    ``is_first`` marks a document's first fragment, and fragments must end where JSON allows whitespace. Documents are
    never held in memory: a single task copies each one's sorted fragments, which can spill to disk. Each file is
    committed atomically and is valid JSON Lines on its own.
    """
    sorted_df = fragments.repartition(document_key).sortWithinPartitions(
        document_key, *order_by
    )
    indexed_df = sorted_df.withColumn("_place", row_index_in_partition())
    text = F.concat_ws("", F.when(is_first & (F.col("_place") > 0), "\n"), "text")
    indexed_df.select(text).write.option("maxRecordsPerFile", 0).text(path, lineSep=" ")


def write_screened(rows: DataFrame, path: str) -> QuarantineResult:
    """Write rows with a ``reason`` to ``outcome=quarantined`` and the others to ``outcome=accepted``, in one pass."""
    labeled_df = rows.withColumn(
        "outcome", F.when(F.isnull("reason"), ACCEPTED).otherwise(QUARANTINED)
    )
    write_parquet(labeled_df, path, "outcome")
    written_df = rows.sparkSession.read.schema(labeled_df.schema).parquet(path)
    accepted, quarantined = (
        written_df.filter(F.col("outcome") == outcome).drop("outcome")
        for outcome in (ACCEPTED, QUARANTINED)
    )
    return QuarantineResult(accepted.drop("reason"), quarantined)

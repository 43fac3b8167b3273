"""Merge-on-read tables with a few rows per key, such as a symbol's series. Updates write only the affected keys."""

from collections.abc import Collection, Iterable
from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from barwright.runtime import write_with_metrics
from barwright.sources.bucketed import BucketSpec
from barwright.sources.versioned import Transaction, VersionedTables


@dataclass(frozen=True)
class SeriesTable:
    """A table where writes append all rows of the replaced keys and reads keep each key's latest version, with no shuffle.

    To limit read amplification, an appended segment is compacted with all later ones once their combined row count
    reaches its own. A small write therefore does not rewrite a large segment.
    """

    tables: VersionedTables
    name: str
    buckets: BucketSpec

    def read(
        self, schema: str, bucket_filter: Collection[str] | None = None
    ) -> DataFrame:
        """Read the current rows, optionally only from the buckets in ``bucket_filter`` (e.g. ``bucket=3``)."""
        return self._newest(
            self.tables.notes().get(self.name, []), schema, bucket_filter
        )

    def written(self, txn: Transaction, schema: str) -> DataFrame:
        """Read back the replacement rows written by this transaction."""
        return self._newest([{"folders": self._folders(txn, "new")}], schema)

    def clear(self, txn: Transaction) -> None:
        txn.notes[self.name] = []

    def replace(self, txn: Transaction, df: DataFrame) -> None:
        """Replace all existing rows for the keys present in ``df``."""
        segments = txn.notes.setdefault(self.name, [])
        segments += self._append(txn, "new", df)
        row_counts = [segment["rows"] for segment in segments]
        compact_from = next(
            (
                i
                for i, count in enumerate(row_counts)
                if count <= sum(row_counts[i + 1 :])
            ),
            None,
        )
        if compact_from is not None:
            compacted_df = self._newest(
                segments[compact_from:], df.schema.toNullable().toDDL()
            )
            segments[compact_from:] = self._append(txn, "merged", compacted_df)

    def _folders(self, txn: Transaction, kind: str) -> list[str]:
        bucket_dirs = self.tables.folder.glob(
            f"{self.name}/version={txn.version}/kind={kind}/bucket=*"
        )
        return [folder.removeprefix(f"{self.name}/") for folder in bucket_dirs]

    def _append(self, txn: Transaction, kind: str, df: DataFrame) -> list[dict]:
        write = partial(
            self.buckets.write,
            path=f"{txn.path(self.name)}/kind={kind}",
            partitions=["bucket"],
        )
        _, metrics = write_with_metrics(
            self.buckets.arrange(df).select("*", self.buckets.number()),
            write,
            rows=F.count("*"),
        )
        return (
            [metrics | {"folders": self._folders(txn, kind)}] if metrics["rows"] else []
        )

    def _newest(
        self,
        segments: Iterable[dict],
        schema: str,
        bucket_filter: Collection[str] | None = None,
    ) -> DataFrame:
        all_folders = (folder for segment in segments for folder in segment["folders"])
        folders = [
            folder
            for folder in all_folders
            if bucket_filter is None or folder.rpartition("/")[2] in bucket_filter
        ]
        path = self.tables.folder.path(self.name)
        stored_schema = f"{schema}, version int, kind string, bucket int"
        df = self.buckets.read_folders(self.tables.spark, path, stored_schema, folders)
        if len({folder.partition("/")[0] for folder in folders}) > 1:
            latest_version = F.max("version").over(Window.partitionBy(self.buckets.key))
            df = df.withColumn("_newest", latest_version).filter(
                F.col("version") == F.col("_newest")
            )
        return df.drop("version", "kind", "bucket", "_newest")

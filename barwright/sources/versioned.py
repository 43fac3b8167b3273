"""Versioned Parquet tables with atomic multi-table commits.

Overwriting partitions in place loses data if the job fails midway. Instead, a transaction writes modified partitions
to new directories, ``<table>/version=<n>/[<partition>]``, then publishes a commit marker mapping each partition to its
version. Readers use the latest marker, so failed transactions are invisible, committed ones can be looked up by label,
and existing DataFrames keep their snapshot. Only one writer is supported at a time.
"""

import json
import os
import shutil
import zlib
from bisect import bisect_left
from collections.abc import Collection, Iterable, Iterator, Sequence
from contextlib import contextmanager
from dataclasses import dataclass
from functools import lru_cache
from urllib.parse import quote

from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from barwright.sources.bucketed import BucketSpec
from barwright.sources.filesystem import Folder
from barwright.sources.mounted import staging_name
from barwright.sources.sinks import write_parquet


def get_partition_paths(df: DataFrame, *partitions: Column | str) -> set[str]:
    """Return the distinct partition paths of the rows in ``df``, such as ``month=2026-01-01/bucket=3``."""
    values_df = df.select(*partitions).distinct()
    segments = (
        F.concat(F.lit(f"{name}="), F.col(name).cast("string"))
        for name in values_df.columns
    )
    return {path for (path,) in values_df.select(F.concat_ws("/", *segments)).collect()}


@dataclass(frozen=True)
class Transaction:
    """An open transaction. Its writes and its ``notes`` metadata are invisible to readers until it commits."""

    spark: SparkSession
    folder: Folder
    version: int
    parts: dict[str, dict[str, int]]
    notes: dict

    def path(self, table: str) -> str:
        return self.folder.path(f"{table}/version={self.version}")

    def read(self, table: str, schema: StructType | str) -> DataFrame:
        """Read the rows this transaction has written to ``table``."""
        return self.spark.read.schema(schema).parquet(self.path(table))

    def write(self, table: str, df: DataFrame) -> DataFrame:
        """Write an entire table and return a DataFrame backed by the written files."""
        write_parquet(df, self.path(table))
        self.parts[table] = {"": self.version}
        return self.read(table, df.schema)

    def write_partitions(
        self,
        table: str,
        df: DataFrame,
        partition_by: Sequence[str],
        layout: BucketSpec | Sequence[str],
        emptied: Collection[str] = (),
    ) -> None:
        """Overwrite the partitions present in ``df``, and those in ``emptied`` even if they have no rows left.

        ``layout`` is either the bucket spec of the rows or a list of sort columns. With sort columns, rows are
        rebalanced so that a small partition gets one file and a large one is split across tasks.
        """
        if isinstance(layout, BucketSpec):
            layout.write(df, self.path(table), partition_by)
        else:
            write_parquet(
                df.hint("rebalance", *partition_by).sortWithinPartitions(
                    *partition_by, *layout
                ),
                self.path(table),
                *partition_by,
            )
        prefix = f"{table}/version={self.version}/"
        written_paths = self.folder.glob(
            prefix + "/".join(f"{name}=*" for name in partition_by)
        )
        retained = {
            path: version
            for path, version in self.parts.get(table, {}).items()
            if path not in emptied
        }
        self.parts[table] = retained | {
            path.removeprefix(prefix): self.version for path in written_paths
        }


class VersionedTables:
    """A set of versioned tables under one root directory."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.folder = Folder(spark, root)
        # Commit markers are immutable, so they are safe to cache.
        self._read_marker = lru_cache(4)(self.folder.read_text)

    def _is(self, state: str, version: int) -> bool:
        return self.folder.exists(f"{state}/{version:08d}")

    def _last_opened(self) -> int:
        """Return the last opened version. Versions are contiguous, so binary search avoids listing the history."""
        upper_bound = 1
        while self._is("opened", upper_bound):
            upper_bound *= 2
        return bisect_left(
            range(1, upper_bound),
            True,
            key=lambda version: not self._is("opened", version),
        )

    def latest(self) -> int:
        """Return the latest committed version, or 0 if there is none."""
        return next(
            (
                version
                for version in range(self._last_opened(), 0, -1)
                if self._is("committed", version)
            ),
            0,
        )

    def _marker(self, version: int | None) -> dict:
        version = self.latest() if version is None else version
        return (
            json.loads(self._read_marker(f"committed/{version:08d}"))
            if version
            else {"parts": {}, "notes": {}}
        )

    def parts(self, table: str, version: int | None = None) -> dict[str, int]:
        """Map each partition to its version, as of ``version`` (default: latest). Unpartitioned tables use ``""``."""
        return self._marker(version)["parts"].get(table, {})

    def notes(self, version: int | None = None) -> dict:
        """Return the metadata carried forward between commits, as of ``version`` (default: latest)."""
        return self._marker(version)["notes"]

    def _attempts(self, label: str) -> list[int]:
        return [
            int(path.rpartition("/")[2])
            for path in self.folder.glob(f"labels/{quote(label, safe='')}/*")
        ]

    def version_of(self, label: str) -> int | None:
        """Return the latest version committed under ``label``, if any."""
        return max(
            (
                version
                for version in self._attempts(label)
                if self._is("committed", version)
            ),
            default=None,
        )

    def _history(self) -> list[int]:
        return sorted(
            int(path.rpartition("/")[2]) for path in self.folder.glob("committed/*")
        )

    def committed(self) -> dict[int, str]:
        """Map each committed version to its label. Reads the full commit history, so it is intended for audits."""
        return {version: self._marker(version)["label"] for version in self._history()}

    def commits(self) -> DataFrame:
        """Return a streaming DataFrame with the ``version`` of each commit."""
        return self.spark.readStream.schema("version int").json(
            self.folder.path("committed")
        )

    @contextmanager
    def change(self, label: str) -> Iterator[Transaction]:
        """Open a transaction for the next version and commit it if the block exits without an error."""
        base_version = self.latest()
        version = self._last_opened() + 1
        self.folder.touch(f"opened/{version:08d}")
        self.folder.touch(f"labels/{quote(label, safe='')}/{version:08d}")
        marker = self._marker(base_version) | {"version": version, "label": label}
        yield Transaction(
            self.spark, self.folder, version, marker["parts"], marker["notes"]
        )
        if self.latest() != base_version:
            raise RuntimeError(
                f"Another writer changed {self.folder.root} during {label}; nothing was committed"
            )
        self.folder.publish(f"committed/{version:08d}", json.dumps(marker))

    def read(
        self,
        table: str,
        schema: StructType | str,
        partitions: Collection[str] | None = None,
    ) -> DataFrame:
        """Read the latest snapshot of a table. If ``partitions`` is given, all others are pruned before listing."""
        selected = [
            (path, version)
            for path, version in self.parts(table).items()
            if partitions is None or path in partitions
        ]
        return self._scan(table, schema, selected)

    def read_appended(
        self, table: str, schema: StructType | str, version: int | None = None
    ) -> DataFrame:
        """Read the rows of an append-only table written by one ``version``, or by all committed versions."""
        if version is not None:
            return self._scan(table, schema, [("", version)])
        written_versions = {
            int(path.rpartition("=")[2])
            for path in self.folder.glob(f"{table}/version=*")
        }
        return self._scan(
            table,
            schema,
            (
                ("", version)
                for version in self._history()
                if version in written_versions
            ),
        )

    def read_labeled(self, table: str, label: str) -> DataFrame:
        """Read the rows written to ``table`` by the transaction committed under ``label``."""
        version = self.version_of(label)
        if version is None:
            raise LookupError(f"{self.folder.root} has no change labeled {label}")
        return self.spark.read.parquet(self.folder.path(f"{table}/version={version}"))

    def _scan(
        self,
        table: str,
        schema: StructType | str,
        partitions: Iterable[tuple[str, int]],
    ) -> DataFrame:
        schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
        paths = [
            self.folder.path(f"{table}/version={version}/{partition}")
            for partition, version in partitions
        ]
        if not paths:
            return self.spark.range(0).to(schema).limit(0)
        reader = self.spark.read.schema(schema).option(
            "basePath", self.folder.path(table)
        )
        return reader.parquet(*paths).select(schema.names)

    def discard(self, table: str, label: str) -> None:
        """Delete only the intermediate files written to ``table`` by transactions labeled ``label``."""
        for version in self._attempts(label):
            for name in (f"version={version}", staging_name(f"version={version}")):
                self._discard_subfolders(f"{table}/{name}")
                self.folder.remove(f"{table}/{name}")

    def _discard_subfolders(self, path: str) -> None:
        """Delete subdirectories in parallel: there may be one per symbol, and mounted storage deletes file by file."""
        root = self.folder.mounted()
        num_shards = self.spark.sparkContext.defaultParallelism

        def delete_shard(shard: Row) -> None:
            with os.scandir(root / path) as entries:
                for entry in entries:
                    if zlib.crc32(
                        os.fsencode(entry.name)
                    ) % num_shards == shard.id and entry.is_dir(follow_symlinks=False):
                        shutil.rmtree(entry)

        if root and (root / path).is_dir() and not (root / path).is_symlink():
            self.spark.range(num_shards, numPartitions=num_shards).foreach(delete_shard)

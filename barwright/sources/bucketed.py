"""Bucketed Parquet tables, which avoid a shuffle for joins, aggregations and windows on the bucket key.

The planner only gets bucketing metadata from the catalog. Tables are registered as external, so dropping one
leaves its files in place.
"""

import hashlib
import threading
import uuid
from collections.abc import Collection, Iterator, Sequence
from contextlib import contextmanager
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

# Spark's IF NOT EXISTS is not atomic for tables or partitions, so concurrent registrations could race.
_table_registration_lock = threading.Lock()


@dataclass(frozen=True)
class BucketSpec:
    """Bucketing layout: rows are hashed on ``key`` into ``count`` buckets and sorted by ``key``, then ``order``."""

    key: str
    count: int
    order: tuple[str, ...] = ()

    def number(self) -> Column:
        """Return each row's ``bucket`` ID, which equals its partition ID after :meth:`arrange`."""
        return F.pmod(F.hash(self.key), F.lit(self.count)).alias("bucket")

    def arrange(self, df: DataFrame) -> DataFrame:
        """Repartition to one partition per bucket. The planner skips the shuffle if the partitioning already matches."""
        return df.repartition(self.count, self.key)

    def split(self, df: DataFrame, slices_per_bucket: int, salt: Column) -> DataFrame:
        """Split each bucket into partitions by the integer ``salt`` modulo ``slices_per_bucket``, with IDs in ``_slice``."""
        partition_id = self.number() * slices_per_bucket + F.pmod(
            F.coalesce(salt, F.lit(0)), F.lit(slices_per_bucket)
        )
        return df.withColumn("_slice", partition_id).repartitionById(
            self.count * slices_per_bucket, "_slice"
        )

    def merge(self, dfs: Sequence[DataFrame], *aggregates: Column) -> DataFrame:
        """Union co-partitioned DataFrames and aggregate by the key and sort columns within each bucket."""
        # A union preserves bucketing only if the key attribute is identical in all inputs, which aliasing it ensures.
        renamed_dfs = (df.withColumnRenamed(self.key, "_key") for df in dfs)
        union_df = reduce(
            lambda left, right: left.unionByName(right, allowMissingColumns=True),
            renamed_dfs,
        )
        return (
            union_df.groupBy("_key", *self.order)
            .agg(*aggregates)
            .withColumnRenamed("_key", self.key)
        )

    def write(self, df: DataFrame, path: str, partitions: Sequence[str] = ()) -> None:
        """Write to a new directory. Input from :meth:`arrange` produces one sorted file per bucket and partition."""
        reordered_df = df.select(*df.drop(*partitions).columns, *partitions)
        with self._passing_entry(
            df.sparkSession, reordered_df.schema, path, partitions
        ) as table_name:
            reordered_df.write.insertInto(table_name)

    def read(self, spark: SparkSession, path: str, schema: str) -> DataFrame:
        """Read an unpartitioned bucketed directory, dropping rows with a null key."""
        with self._passing_entry(spark, StructType.fromDDL(schema), path) as table_name:
            # Spark 4.1 plans a union of unfiltered scans as if it preserved bucketing but executes it otherwise, so a
            # downstream aggregation returns partial groups. A union of filtered scans executes as planned.
            return spark.table(table_name).filter(F.isnotnull(self.key))

    def read_folders(
        self,
        spark: SparkSession,
        path: str,
        schema: str,
        partition_dirs: Collection[str],
    ) -> DataFrame:
        """Read the given partitions under ``path``, e.g. ``month=2026-01-01/bucket=3``, without listing or opening others.

        Partitions are resolved at query planning time, so the table for ``path`` stays registered in the catalog.
        """
        struct_type = StructType.fromDDL(schema)
        if not partition_dirs:
            return spark.range(0).to(struct_type).limit(0)
        specs = [
            dict(segment.split("=") for segment in partition_dir.split("/"))
            for partition_dir in partition_dirs
        ]
        sql_specs = (
            ", ".join(f"{column} = '{value}'" for column, value in spec.items())
            for spec in specs
        )
        table_name = f"bucketed_{hashlib.sha256(repr((self, path, schema)).encode()).hexdigest()[:32]}"
        with _table_registration_lock:
            self._declare(spark, table_name, struct_type, path, list(specs[0]))
            spark.sql(
                f"ALTER TABLE {table_name} ADD IF NOT EXISTS "
                + " ".join(f"PARTITION ({spec})" for spec in sql_specs)
            )
        partition_values = ", ".join(repr("/".join(spec.values())) for spec in specs)
        return spark.table(table_name).filter(
            f"concat_ws('/', {', '.join(specs[0])}) IN ({partition_values})"
        )

    def _declare(
        self,
        spark: SparkSession,
        table_name: str,
        schema: StructType,
        path: str,
        partitions: Sequence[str],
    ) -> None:
        partition_clause = (
            f"PARTITIONED BY ({', '.join(partitions)})" if partitions else ""
        )
        spark.sql(
            f"CREATE TABLE IF NOT EXISTS {table_name} ({schema.toNullable().toDDL()}) USING parquet {partition_clause} "
            f"CLUSTERED BY ({self.key}) SORTED BY ({', '.join([self.key, *self.order])}) INTO {self.count} BUCKETS "
            "LOCATION :path",
            args={"path": path},
        )

    @contextmanager
    def _passing_entry(
        self,
        spark: SparkSession,
        schema: StructType,
        path: str,
        partitions: Sequence[str] = (),
    ) -> Iterator[str]:
        table_name = f"bucketed_{uuid.uuid4().hex}"
        self._declare(spark, table_name, schema, path, partitions)
        try:
            yield table_name
        finally:
            spark.sql(f"DROP TABLE {table_name}")

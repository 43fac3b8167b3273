"""List the copies of each price partition that a store has on disk, without opening any data files."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from barwright.sources.store import PriceStore

_FILE_PATH_PATTERN = r"/version=(\d+)/(month=[^/]+/bucket=\d+)/[^/]+$"
_PARTITION_PATTERN = r"month=([^/]+)/bucket=(\d+)"


def _files(store: PriceStore) -> DataFrame:
    """Return the ``version``, ``part`` and ``size_bytes`` of each price file, including those from aborted loads."""
    if not store.tables.folder.exists("daily_prices"):
        return store.spark.createDataFrame(
            [], "version long, part string, size_bytes long"
        )
    reader = store.spark.read.format("binaryFile").option("recursiveFileLookup", True)
    files = reader.load(store.tables.folder.path("daily_prices")).filter(
        F.col("path").rlike(_FILE_PATH_PATTERN)
    )
    return files.select(
        F.regexp_extract("path", _FILE_PATH_PATTERN, 1).cast("long").alias("version"),
        F.regexp_extract("path", _FILE_PATH_PATTERN, 2).alias("part"),
        F.col("length").alias("size_bytes"),
    )


def list_partition_copies(store: PriceStore) -> DataFrame:
    """Return each copy's ``copy_id``, ``bucket_id``, ``month``, ``committed_at``, ``size_bytes`` and directory ``path``.

    The ID concatenates the version, year, month and five-digit bucket number. When a partition has no rows left, the
    commit that emptied it is listed as a tombstone with zero size and a null path, which supersedes the last real copy.

    ``committed_at`` is the modification time of the version's commit marker in the session time zone, or null if there
    is no marker. It never decreases between versions, so the current copy remains the latest even if a file transfer
    changed the modification times.
    """
    folder = store.tables.folder
    markers = store.spark.read.json(
        folder.path("committed"), "version long, parts map<string, map<string, long>>"
    )
    # An unpartitioned window is fine here: there is only one narrow row per commit.
    version_window = Window.orderBy("version")
    commits = markers.select(
        "version", F.col("_metadata.file_modification_time").alias("time")
    ).select(
        "version",
        F.max(F.col("time").cast("timestamp_ntz"))
        .over(version_window)
        .alias("committed_at"),
        F.lead("version").over(version_window).alias("next_version"),
    )

    partition_versions = markers.select(
        "version", F.explode(F.map_keys(F.col("parts")["daily_prices"])).alias("part")
    )
    last_seen = (
        partition_versions.groupBy("part")
        .agg(F.max("version").alias("version"))
        .join(commits, "version")
    )
    tombstones = last_seen.filter(F.isnotnull("next_version")).select(
        F.col("next_version").alias("version"), "part"
    )
    path = F.concat(
        F.lit(folder.path("daily_prices/version=")), "version", F.lit("/"), "part"
    )
    written_copies = (
        _files(store)
        .groupBy("version", "part")
        .agg(F.sum("size_bytes").alias("size_bytes"), path.alias("path"))
    )
    copies = written_copies.unionByName(
        tombstones.withColumn("size_bytes", F.lit(0)), allowMissingColumns=True
    )

    month = F.regexp_extract("part", _PARTITION_PATTERN, 1).cast("date")
    bucket = F.regexp_extract("part", _PARTITION_PATTERN, 2).cast("long")
    return copies.join(commits, "version", "left").select(
        (
            ((F.col("version") * 10_000 + F.year(month)) * 100 + F.month(month))
            * 100_000
            + bucket
        ).alias("copy_id"),
        bucket.alias("bucket_id"),
        month.alias("month"),
        "committed_at",
        "size_bytes",
        "path",
    )

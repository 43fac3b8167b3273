"""Read files from a landing directory into the schemas of the payload and processed-file tables."""

from pyspark.sql import Column, DataFrame, DataFrameReader, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamReader

from barwright.runtime import scratch_table

# Glob pattern for each table's source files.
FILE_PATTERNS = {
    "daily_payloads": "daily_*_outputsize_*.json",
    "quote_payloads": "quote_*_.json",
    "processed_files": "*.csv",
}

_BINARY_FILE_SCHEMA = (
    "path string, modificationTime timestamp, length bigint, content binary"
)


def read_landed(
    reader: DataFrameReader | DataStreamReader, directory: str, table: str
) -> DataFrame:
    """Read each landed file as one row of ``table``, in batch or streaming mode.

    The symbol is parsed from the file name, and the timestamp is the file's modification time. The ID is a hash of the
    name and time, so it is stable across reads. A stream processes each path only once, so repeated fetches should
    land in separate subdirectories.
    """
    pattern = FILE_PATTERNS[table]
    files = reader.load(
        directory,
        "binaryFile",
        _BINARY_FILE_SCHEMA,
        pathGlobFilter=pattern,
        recursiveFileLookup=True,
    )
    file_name = F.substring_index("path", "/", -1)
    text = F.col("content").cast("string")
    file_id = F.xxhash64(file_name, "modificationTime")
    landed_at = F.col("modificationTime").cast("timestamp_ntz")

    def extract_wildcard(group_index: int) -> Column:
        return F.regexp_extract(
            file_name, pattern.replace(".", r"\.").replace("*", "(.*)"), group_index
        )

    payload_columns = {"fetched_at": landed_at, "body": text}
    columns_by_table = {
        "daily_payloads": {
            "payload_id": file_id,
            "symbol": extract_wildcard(1),
            "outputsize": extract_wildcard(2),
        }
        | payload_columns,
        "quote_payloads": {"quote_id": file_id, "symbol": extract_wildcard(1)}
        | payload_columns,
        "processed_files": {
            "file_id": file_id,
            "file_name": file_name,
            "written_at": landed_at,
            "content": text,
        },
    }
    return files.select(
        *(expr.alias(name) for name, expr in columns_by_table[table].items())
    )


def read_landed_lines(
    spark: SparkSession, directory: str, pattern: str
) -> tuple[DataFrame, DataFrame]:
    """Read text files of any size in parallel and return their lines and input splits.

    Both DataFrames identify a split by ``path`` and ``offset``. The line number of a ``line`` within its file is its
    ``place`` plus its split's ``shift``. Each split also has the file's ``header`` line and the same ``file_id``,
    ``file_name`` and ``written_at`` as in :func:`read_landed`. If several files share those three values, only the
    first file's splits are returned.
    """
    files = spark.read.text(
        directory, lineSep="\n", pathGlobFilter=pattern, recursiveFileLookup=True
    )
    # `place` is consecutive within a split but depends on how splits are assigned to tasks, so it must be materialized.
    lines = scratch_table(
        files.select(
            F.col("_metadata.file_path").alias("path"),
            F.col("_metadata.file_block_start").alias("offset"),
            F.col("_metadata.file_modification_time").alias("modified"),
            F.monotonically_increasing_id().alias("place"),
            F.regexp_replace("value", r"\r\z", "").alias("line"),
        )
    )
    splits = lines.groupBy("path", "offset", "modified").agg(
        F.count("*").alias("lines"),
        F.min("place").alias("first_place"),
        F.min_by("line", "place").alias("first_line"),
    )
    file_name = F.url_decode(
        F.replace(F.substring_index("path", "/", -1), F.lit("+"), F.lit("%2B"))
    )
    file_window = Window.partitionBy("file_id").orderBy("path", "offset")
    enriched_splits = splits.withColumns(
        {"file_name": file_name, "file_id": F.xxhash64(file_name, "modified")}
    ).withColumns(
        {
            "written_at": F.col("modified").cast("timestamp_ntz"),
            "header": F.first("first_line").over(file_window),
            "shift": F.sum("lines").over(file_window)
            - F.col("lines")
            - F.col("first_place")
            + 1,
            "is_first": F.first("path").over(file_window) == F.col("path"),
        }
    )
    split_columns = (
        "path",
        "offset",
        "shift",
        "header",
        "file_id",
        "file_name",
        "written_at",
    )
    return lines.drop("modified"), scratch_table(
        enriched_splits.filter("is_first").select(*split_columns)
    )

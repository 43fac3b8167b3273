"""CSV I/O for bars: parse processed files with varying column layouts, and write output partitioned by symbol."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from barwright.functions.numeric import PRICE_TYPE
from barwright.functions.text import (
    is_valid_symbol,
    parse_date,
    parse_decimal,
    parse_number,
)
from barwright.runtime import repartition_by_size
from barwright.schemas import VALUE_COLUMNS
from barwright.sources.filesystem import Folder
from barwright.sources.landing import read_landed_lines
from barwright.sources.mounted import write_partitioned_csv
from barwright.sources.sinks import CSV_OPTIONS

# Files pending the offline load are named <symbol><suffix>.
PROCESSED_SUFFIX = "_transformed.csv"


def _with_symbol(files: DataFrame) -> DataFrame:
    return files.withColumn(
        "symbol", F.left("file_name", F.length("file_name") - len(PROCESSED_SUFFIX))
    )


def pending_files(files: DataFrame) -> DataFrame:
    """Return the files pending a load, deduplicated by ``file_id``, with ``symbol`` extracted from the file name."""
    return _with_symbol(
        files.filter(F.col("file_name").endswith(PROCESSED_SUFFIX)).dropDuplicates(
            ["file_id"]
        )
    )


def spread_by_lines(files: DataFrame) -> DataFrame:
    """Repartition :func:`pending_files` based on total line count, which compressed size does not reflect."""
    newline_count = F.octet_length("content") - F.octet_length(
        F.replace("content", F.lit("\n"))
    )
    (total_lines,) = files.select(F.sum(newline_count)).first()
    return repartition_by_size(pending_files(files), total_lines or 0, "file_id")


def _with_column_positions(
    files: DataFrame, header: Column, columns: Sequence[str]
) -> DataFrame:
    """Add ``_places``: the zero-based ``header`` index of the date and each of ``columns``, or -1 if missing."""
    positions = F.transform(
        F.lit(["date", *columns]),
        lambda name: F.array_position("_header", name).cast("int") - 1,
    )
    return files.withColumn("_header", F.split(header, ",")).withColumn(
        "_places", positions
    )


def _parse_lines(
    lines_df: DataFrame,
    passthrough_columns: Sequence[str],
    columns: Sequence[str],
    as_decimal: bool,
) -> DataFrame:
    """Parse each ``line`` into a bar using its file's column positions, skipping headers and empty lines."""

    def parse_field(index: int, name: str) -> Column:
        raw_value = F.get("_fields", F.col("_places")[index])
        scale = 0 if name == "volume" else PRICE_TYPE.scale
        return (
            parse_decimal(raw_value, scale) if as_decimal else parse_number(raw_value)
        ).alias(name)

    date_col = parse_date(
        F.get("_fields", F.greatest(F.col("_places")[0], F.lit(0))), allow_time=True
    )
    value_cols = (parse_field(index, name) for index, name in enumerate(columns, 1))
    records_df = lines_df.filter(
        (F.col("line_no") > 1) & (F.col("line") != "")
    ).withColumn("_fields", F.split("line", ","))
    return records_df.select(
        *passthrough_columns, "line_no", date_col.alias("date"), *value_cols
    )


def parse_bars(
    files: DataFrame, columns: Sequence[str] = VALUE_COLUMNS, as_decimal: bool = False
) -> DataFrame:
    """Parse unquoted CSV ``content`` into one row per non-empty data line, with ``line_no``, ``date`` and ``columns``.

    Spark's CSV reader applies one schema to all files, so columns are resolved from each file's header instead. The
    date falls back to the first column if none is named ``date``. Missing or malformed values become null. Values
    are floating-point, or with ``as_decimal``, decimals rounded once to the store's precision.
    """
    positions_df = _with_column_positions(
        files, F.get(F.split("content", r"\r?\n", 2), 0), columns
    )
    lines_df = positions_df.select(
        "*", F.posexplode(F.split("content", r"\r?\n")).alias("_index", "line")
    )
    return _parse_lines(
        lines_df.withColumn("line_no", F.col("_index") + 1),
        files.drop("content").columns,
        columns,
        as_decimal,
    )


def parse_landed_bars(
    spark: SparkSession,
    landing_dir: str,
    columns: Sequence[str] = VALUE_COLUMNS,
    as_decimal: bool = False,
) -> DataFrame:
    """Parse a directory's pending files like :func:`parse_bars`, reading line by line and splitting large files."""
    lines_df, splits_df = read_landed_lines(spark, landing_dir, f"*{PROCESSED_SUFFIX}")
    joined_df = lines_df.join(
        _with_column_positions(_with_symbol(splits_df), F.col("header"), columns),
        ["path", "offset"],
    )
    numbered_df = joined_df.withColumn(
        "line_no", (F.col("place") + F.col("shift")).cast("int")
    )
    return _parse_lines(
        numbered_df,
        ["file_id", "file_name", "written_at", "symbol"],
        columns,
        as_decimal,
    )


def _order_date_first(columns: Sequence[str]) -> list[str]:
    return ["date", *(name for name in columns if name != "date")]


def write_symbol_csv(bars_df: DataFrame, path: str, clustered: bool = False) -> None:
    """Write bars as CSV partitioned by symbol, with a header and the date column first.

    A symbol that fails the store's validation may not be a valid directory name, so its SHA-256 hash is used as the
    partition value; the files always contain the original symbol. Set ``clustered`` to skip the shuffle for bars that
    are already partitioned by symbol, such as enriched bars.
    """
    symbol = F.col("symbol")
    partition_key = F.when(is_valid_symbol(symbol), symbol).otherwise(
        F.sha2(symbol, 256)
    )
    keyed_df = bars_df.select(
        *_order_date_first(bars_df.columns), partition_key.alias("ticker")
    )
    sorted_df = (
        keyed_df if clustered else keyed_df.repartition("ticker")
    ).sortWithinPartitions("ticker", "date")
    if local_path := Folder(bars_df.sparkSession, path).mounted():
        write_partitioned_csv(sorted_df, "ticker", local_path)
    else:
        sorted_df.write.partitionBy("ticker").options(**CSV_OPTIONS).csv(path)


def read_symbol_csv(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Read bars with the given schema from the output of :func:`write_symbol_csv`."""
    file_schema = StructType([schema[name] for name in _order_date_first(schema.names)])
    df = (
        spark.read.schema(file_schema)
        .options(**CSV_OPTIONS, multiLine=True, recursiveFileLookup=True)
        .csv(path)
    )
    return df.fillna("", ["symbol"]).select(schema.names)

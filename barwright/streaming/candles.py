"""Hourly candles from polled quotes, for charting the current day before its daily bar exists."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from barwright.functions.text import hour_start, parse_date
from barwright.runtime import output_dir
from barwright.settings import DEFAULTS, Settings
from barwright.sources import payloads
from barwright.sources.tables import MarketData
from barwright.sources.versioned import (
    Transaction,
    VersionedTables,
    get_partition_paths,
)
from barwright.streaming.runner import bucket_column, consume

CANDLES = """
    symbol string, hour_start timestamp_ntz, quotes bigint, open double, high double, low double, close double,
    day_volume bigint, volume bigint"""

# State needed to merge a late quote into a candle. running_volume is the maximum cumulative volume seen in the hour.
_TICK = "struct<fetched_at: timestamp_ntz, quote_id: bigint, price: double>"
_SUMMARIES = f"""
    symbol string, hour_start timestamp_ntz, quotes bigint, opening {_TICK}, closing {_TICK}, high double, low double,
    running_volume bigint"""


def merge_quotes(summaries: DataFrame, quotes: DataFrame) -> DataFrame:
    """Merge new, deduplicated quotes into the summaries per symbol and hour. Arrival order does not matter."""
    tick = F.struct("fetched_at", "quote_id", "price")
    summary_columns = {
        "hour_start": hour_start(F.col("fetched_at")),
        "quotes": F.lit(1),
        "opening": tick,
        "closing": tick,
        "high": F.col("price"),
        "low": F.col("price"),
        "running_volume": F.col("volume"),
    }
    aggs = {
        "quotes": F.sum,
        "opening": F.min,
        "closing": F.max,
        "high": F.max,
        "low": F.min,
        "running_volume": F.max,
    }
    combined = summaries.unionByName(
        quotes.withColumns(summary_columns).select(summaries.columns)
    )
    return combined.groupBy("symbol", "hour_start").agg(
        *(agg_fn(name).alias(name) for name, agg_fn in aggs.items())
    )


def add_candle_columns(summaries: DataFrame) -> DataFrame:
    """Add ``open``, ``close``, cumulative ``day_volume`` and hourly ``volume``. Input must contain complete days."""
    day_window = Window.partitionBy("symbol", "day").orderBy("hour_start")

    def cumulative_volume(frame_end: int) -> Column:
        running_window = day_window.rowsBetween(Window.unboundedPreceding, frame_end)
        return F.greatest(F.max("running_volume").over(running_window), F.lit(0))

    return summaries.withColumn("day", F.col("hour_start").cast("date")).withColumns(
        {
            "open": F.col("opening.price"),
            "close": F.col("closing.price"),
            "day_volume": cumulative_volume(0),
            "volume": cumulative_volume(0) - cumulative_volume(-1),
        }
    )


def stream_quote_candles(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Build hourly candles per symbol from distinct quotes with a positive price, fetched on their trading day.

    Quote volume is cumulative for the day, so a late quote can change that day's later hours. Each micro-batch
    therefore recomputes the affected day and bucket partitions, using the hourly summaries rather than past quotes.
    """
    data = MarketData(spark, data_dir, settings)
    tables = VersionedTables(spark, f"{output_dir(spark, settings)}/quote_candles")
    bucket = bucket_column(tables, "symbol", data.stream_buckets)
    day = F.col("fetched_at").cast("date")
    parsed = payloads.quotes(
        payloads.classify(data.stream("quote_payloads"), payloads.QUOTE_KEY),
        "trading day",
    )
    valid_quotes = parsed.filter(
        (F.col("price") > 0) & (parse_date(F.col("trading day")) == day)
    )

    def process_batch(batch_df: DataFrame, txn: Transaction) -> None:
        quotes = txn.write("quotes", batch_df)
        existing = tables.read(
            "candles", _SUMMARIES, get_partition_paths(quotes, day.alias("day"), bucket)
        )
        candles = add_candle_columns(merge_quotes(existing, quotes)).select("*", bucket)
        txn.write_partitions(
            "candles", candles, ["day", "bucket"], ["symbol", "hour_start"]
        )

    deduped = valid_quotes.select(
        "quote_id", "symbol", "fetched_at", "price", "volume"
    ).dropDuplicates(["quote_id"])
    consume(deduped, tables, process_batch)
    return tables.read("candles", CANDLES)

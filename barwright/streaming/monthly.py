"""Incremental aggregation of the raw feed into monthly bars."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from barwright.operators import cleaning, periods
from barwright.runtime import output_dir
from barwright.settings import DEFAULTS, Settings
from barwright.sources.tables import MarketData
from barwright.sources.versioned import (
    Transaction,
    VersionedTables,
    get_partition_paths,
)
from barwright.streaming.runner import consume

DAILY_BARS = """
    symbol string, date date, ingest_seq bigint, open double, high double, low double, close double, volume bigint"""
MONTHLY_BARS = """
    symbol string, month date, trading_days bigint,
    month_open double, month_close double, month_high double, month_low double, total_volume bigint"""


def stream_monthly_bars(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Build one bar per symbol and month, dropping duplicates and upserting corrections.

    A correction can lower a month's high, so the latest record for every day must be retained indefinitely. That is the
    full history, which suits a table better than streaming state. Each micro-batch recomputes only the affected months.
    """
    tables = VersionedTables(spark, f"{output_dir(spark, settings)}/monthly")
    month = F.trunc("date", "month").alias("month")

    def process_batch(batch_df: DataFrame, txn: Transaction) -> None:
        months = get_partition_paths(batch_df, month)
        existing = tables.read("daily_bars", DAILY_BARS, months)
        deduped = cleaning.dedupe_bars(
            existing.unionByName(batch_df.select(existing.columns))
        )
        txn.write_partitions(
            "daily_bars",
            deduped.select(*existing.columns, month),
            ["month"],
            ["symbol", "date"],
        )
        valid_bars = txn.read("daily_bars", DAILY_BARS).filter(F.isnotnull("close"))
        txn.write_partitions(
            "monthly_bars",
            periods.monthly_bars(valid_bars),
            ["month"],
            ["symbol"],
            emptied=months,
        )

    consume(
        MarketData(spark, data_dir, settings).stream("raw_bars"), tables, process_batch
    )
    return tables.read("monthly_bars", MONTHLY_BARS)

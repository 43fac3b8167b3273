"""Hourly fetch health metrics for the data provider."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from barwright.functions.text import hour_start
from barwright.runtime import output_dir
from barwright.settings import DEFAULTS, Settings
from barwright.sources import payloads
from barwright.sources.tables import MarketData
from barwright.sources.versioned import Transaction, VersionedTables
from barwright.streaming.runner import consume

HOURLY_COUNTS = """
    kind string, hour_start timestamp_ntz, payloads bigint, succeeded bigint, throttled bigint, failed bigint"""

_OUTCOMES = {
    "succeeded": payloads.SUCCESS,
    "throttled": payloads.THROTTLED,
    "failed": payloads.FAILED,
}


def _classify_fetches(
    payloads_df: DataFrame, kind: str, id_column: str, data_key: str
) -> DataFrame:
    return payloads.classify(payloads_df, data_key).select(
        F.col(id_column).alias("id"),
        F.lit(kind).alias("kind"),
        hour_start(F.col("fetched_at")).alias("hour_start"),
        F.lit(1).alias("payloads"),
        *(
            (F.col("status") == status).cast("int").alias(name)
            for name, status in _OUTCOMES.items()
        ),
    )


def stream_fetch_health(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Count successful, throttled and failed fetches per clock hour, for daily and quote payloads.

    Payloads are deduplicated by ID using streaming state, so a redelivered payload is counted once.
    """
    data = MarketData(spark, data_dir, settings)
    tables = VersionedTables(spark, f"{output_dir(spark, settings)}/fetch_health")
    daily = _classify_fetches(
        data.stream("daily_payloads"), "daily", "payload_id", payloads.SERIES_KEY
    )
    quotes = _classify_fetches(
        data.stream("quote_payloads"), "quote", "quote_id", payloads.QUOTE_KEY
    )

    def process_batch(batch_df: DataFrame, txn: Transaction) -> None:
        counts = tables.read("hourly_counts", HOURLY_COUNTS).unionByName(
            batch_df.drop("id")
        )
        txn.write(
            "hourly_counts",
            counts.groupBy("kind", "hour_start").agg(
                *(F.sum(name).alias(name) for name in ("payloads", *_OUTCOMES))
            ),
        )

    consume(
        daily.unionByName(quotes).dropDuplicates(["kind", "id"]), tables, process_batch
    )
    return tables.read("hourly_counts", HOURLY_COUNTS)

"""Ingestion jobs that parse landed API payloads and CSV files into typed rows."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from barwright.functions.text import is_valid_symbol
from barwright.operators import cleaning, fetching
from barwright.runtime import materialize, output_dir, scratch_table
from barwright.schemas import VALUE_COLUMNS
from barwright.settings import DEFAULTS, Settings
from barwright.sources import extraction, payloads, sinks
from barwright.sources.tables import STOCK_ID_COLUMN, MarketData


def payload_status(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Classify each landed daily payload as success, throttled or failed, with its row count or failure reason."""
    classified_df = payloads.classify_daily(
        MarketData(spark, data_dir, settings).table("daily_payloads")
    )
    return classified_df.select(
        "payload_id",
        "symbol",
        "status",
        "reason",
        payloads.series_length(F.col("content")).alias("row_count"),
    )


def ingest_daily_json(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Parse the bars of all successful daily payloads into one typed table.

    Writes ``daily_bars``, quarantining failed payloads and unparseable dates with a rejection reason.
    """
    bars_df = payloads.all_bars(
        MarketData(spark, data_dir, settings).table("daily_payloads")
    )
    return sinks.write_screened(
        bars_df, f"{output_dir(spark, settings)}/daily_bars"
    ).accepted


def ingest_quotes(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return the latest quote for each watchlist symbol, reporting failed or missing quotes without failing the job.

    Writes ``quotes``, which holds the full JSON of each successful quote.
    """
    data = MarketData(spark, data_dir, settings)
    latest_df = materialize(
        extraction.latest_quotes(data.table("quote_payloads"), data.table("watchlists"))
    )
    successful_df = latest_df.filter(F.col("status") == payloads.SUCCESS)
    sinks.write_table(
        successful_df.select(
            "symbol", "quote_id", "fetched_at", F.col("content").alias("quote")
        ),
        f"{output_dir(spark, settings)}/quotes",
    )
    return latest_df.select(
        "symbol", "status", "fetched_at", "field_count", "price", "volume"
    )


def fresh_payloads(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return the landed payloads that are still within their cache TTL, with their cache file names."""
    data = MarketData(spark, data_dir, settings)
    return extraction.fresh_payloads(
        data.table("daily_payloads"), data.table("quote_payloads"), settings.as_of
    )


def fetch_plan(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Plan the next extraction: the symbols with missing trading days, the output size to request and the fetch time.

    Covers stocks that are not delisted and watchlist symbols that are valid but not yet registered. No fetch is
    scheduled when an unexpired payload is cached. Writes ``fetch_plan_<time>``; nothing is fetched.
    """
    data = MarketData(spark, data_dir, settings)
    market = data.whole_market
    trading_days_df = fetching.trading_days(data.whole_market.prices, settings.today)
    watcher_counts_df = (
        data.table("watchlists")
        .groupBy("symbol")
        .agg(F.count_distinct("watchlist_id").alias("watchers"))
    )
    stocks_df = market.stocks.join(
        fetching.find_missing_days(market.prices, trading_days_df, STOCK_ID_COLUMN),
        STOCK_ID_COLUMN,
        "left",
    )
    is_listed = ~F.col("is_active").eqNullSafe(False)
    is_tracked = F.when(
        F.isnull(STOCK_ID_COLUMN), is_valid_symbol(F.col("symbol"))
    ).otherwise(is_listed)
    is_complete = F.col("missing_days").eqNullSafe(0)
    incomplete_df = data.chosen(
        stocks_df.join(watcher_counts_df, "symbol", "full")
    ).filter(is_tracked & ~is_complete)
    cached_payloads_df = extraction.cached_series(
        data.table("daily_payloads"), settings.as_of
    )
    requests_df = fetching.with_outputsize(incomplete_df, trading_days_df).join(
        cached_payloads_df, ["symbol", "outputsize"], "left"
    )
    columns = (
        "symbol",
        "missing_days",
        "first_missing",
        "outputsize",
        "watchers",
        "cached_payload_id",
    )
    plan_df = fetching.with_fetch_times(
        scratch_table(requests_df.fillna(0, ["watchers"]).select(*columns)),
        settings.as_of,
    )
    return sinks.write_table(
        plan_df, f"{output_dir(spark, settings)}/fetch_plan_{settings.stamp}"
    )


def read_bars_csv(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Parse all processed CSV files pending load into typed bars, mapping columns by each file's header."""
    bars_df = MarketData(spark, data_dir, settings).pending_bars()
    return bars_df.select("file_id", "line_no", "symbol", "date", *VALUE_COLUMNS)


def combine_symbols(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Combine the bars of each symbol's latest successful payload into one table, omitting symbols without one."""
    extracted_df = extraction.extract_latest_bars(
        MarketData(spark, data_dir, settings).table("daily_payloads")
    )
    return extracted_df.filter(F.isnotnull("date")).select(
        "symbol", "date", *VALUE_COLUMNS, "payload_id"
    )


def enrich_with_status(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Enrich each symbol's latest successful payload and report the status of every watchlist or fetched symbol.

    Writes ``enriched_bars``. Failures are recorded as rows in the report, so they do not block other symbols.
    """
    data = MarketData(spark, data_dir, settings)
    extracted_df = scratch_table(
        extraction.extract_latest_bars(data.table("daily_payloads"))
    )
    status_df = extraction.extraction_status(extracted_df)
    enriched_df = cleaning.enrich(
        cleaning.clean_series(extraction.usable_bars(extracted_df, status_df)),
        settings.as_of,
    )
    sinks.write_table(enriched_df, f"{output_dir(spark, settings)}/enriched_bars")
    watchlist_symbols_df = data.table("watchlists").select("symbol").dropna().distinct()
    return (
        status_df.drop("reason")
        .join(watchlist_symbols_df, "symbol", "full")
        .fillna("not_fetched", ["status"])
    )

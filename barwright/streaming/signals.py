"""Streaming signals: the latest indicators per symbol as prices are stored, and a signal for each incoming quote."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from barwright.functions import finance
from barwright.functions.numeric import TICKS, finite, percent_change
from barwright.functions.vectors import array_sum
from barwright.operators.history import filter_with_warm_up
from barwright.operators.indicators import Indicators
from barwright.operators.joins import salted_join
from barwright.runtime import materialize, output_dir
from barwright.settings import DEFAULTS, Settings
from barwright.sources import payloads
from barwright.sources.tables import STOCK_ID_COLUMN, MarketData
from barwright.sources.versioned import (
    Transaction,
    VersionedTables,
    get_partition_paths,
)
from barwright.streaming.runner import bucket_column, consume

CARD_STATE = "stock_id bigint, total_days bigint, recent array<struct<date: date, close: decimal(12,4)>>"
CARDS = """
    symbol string, total_days bigint, date date, close decimal(12,4),
    sma_20 double, market_position string, rsi double"""
QUOTE_SIGNALS = """
    quote_id bigint, symbol string, fetched_at timestamp_ntz, price double,
    prev_close decimal(12,4), change_pct double, market_position string"""


def merge_signal_state(state: DataFrame, prices: DataFrame) -> DataFrame:
    """Update each stock's day count and ``recent`` closes (newest first). Input order does not matter.

    Closes are upserted by date. A bar increments the day count only if ``is_new`` is true.
    """

    def take_latest(closes: Column) -> Column:
        return F.slice(F.sort_array(closes, asc=False), 1, finance.SIGNAL_BARS)

    updates = prices.groupBy(STOCK_ID_COLUMN).agg(
        F.count_if("is_new").alias("new_days"),
        take_latest(F.collect_list(F.struct("date", "close"))).alias("arrived"),
    )
    unchanged_closes = F.filter(
        "recent", lambda bar: ~F.array_contains("arrived.date", bar["date"])
    )
    return state.join(updates, STOCK_ID_COLUMN, "full").select(
        STOCK_ID_COLUMN,
        (F.zeroifnull("total_days") + F.zeroifnull("new_days")).alias("total_days"),
        F.coalesce(
            take_latest(F.concat("arrived", unchanged_closes)), "arrived", "recent"
        ).alias("recent"),
    )


def add_signal_columns(state: DataFrame) -> DataFrame:
    """Add the latest date and close, 20-bar SMA, signal and RSI, all derived from the recent closes."""
    closes = F.col("_closes")
    close_sum = F.col("_total")
    # A stock's first bar has no previous close, so its delta is null and is treated as zero.
    deltas = F.zip_with(
        F.slice(closes, 1, finance.RSI_BARS),
        F.slice(closes, 2, finance.RSI_BARS),
        lambda close, prev_close: close - prev_close,
    )
    gain_sum = array_sum(deltas, finance.rise)
    abs_delta_sum = array_sum(deltas, lambda x: finance.rise(F.abs(x)))
    signal_columns = {
        "date": F.col("recent")[0]["date"],
        "close": F.col("recent")[0]["close"],
        "sma_20": TICKS.price(close_sum, finance.SIGNAL_BARS),
        "market_position": finance.market_position(
            F.col("recent")[0]["close"], close_sum, finance.SIGNAL_BARS * TICKS.scale
        ),
        "rsi": F.when(
            F.col("total_days") >= finance.RSI_BARS,
            finance.relative_strength(gain_sum, abs_delta_sum),
        ),
    }
    return (
        state.withColumn(
            "_closes", F.transform("recent.close", lambda close: TICKS.read(close))
        )
        .withColumn(
            "_total",
            F.when(F.col("total_days") >= finance.SIGNAL_BARS, array_sum(closes)),
        )
        .withColumns(signal_columns)
        .drop("_closes", "_total")
    )


def stream_latest_signals(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Maintain the latest close, 20-bar SMA, signal and RSI for each symbol.

    The ``cards`` table stores the last 20 closes per stock as state, so micro-batches never rescan the history. With a
    price store, the job streams its commit log and each micro-batch reads only the partitions those commits wrote.
    """
    data = MarketData(spark, data_dir, settings)
    tables = VersionedTables(spark, f"{output_dir(spark, settings)}/latest_signals")
    bucket = bucket_column(tables, STOCK_ID_COLUMN, data.stream_buckets)

    def process_bars(bars: DataFrame, txn: Transaction) -> None:
        state = merge_signal_state(
            tables.read("cards", CARD_STATE, get_partition_paths(bars, bucket)), bars
        )
        signals = (
            add_signal_columns(state)
            .join(data.whole_market.symbols, STOCK_ID_COLUMN, "left")
            .withColumn("bucket", bucket)
        )
        txn.write_partitions("cards", signals, ["bucket"], [STOCK_ID_COLUMN])

    def process_commits(commits: DataFrame, txn: Transaction) -> None:
        prev_version = txn.notes.get("store_version", -1)
        latest_version = txn.notes["store_version"] = max(
            commits.select(F.max("version")).first()[0] or prev_version, prev_version
        )
        if latest_version > prev_version:
            process_bars(
                data.store.written_between(prev_version, latest_version).withColumn(
                    "is_new", F.col("inserted_in") > prev_version
                ),
                txn,
            )

    if data.store:
        consume(data.store.tables.commits(), tables, process_commits)
    else:
        consume(
            data.stream("daily_prices").select(
                STOCK_ID_COLUMN, "date", "close", F.lit(True).alias("is_new")
            ),
            tables,
            process_bars,
        )
    return data.chosen(tables.read("cards", CARDS).filter(F.isnotnull("symbol")))


def quote_signals(
    quotes: DataFrame, bars: DataFrame, partition_key: str = "symbol"
) -> DataFrame:
    """Compare each quote's ``price`` with its symbol's stored bars from before the fetch date.

    The as-of lookup runs once per symbol and date, by unioning those dates with the recent bars and forward-filling.
    """
    dated_quotes = quotes.withColumn("date", F.col("fetched_at").cast("date"))
    min_date = dated_quotes.select(F.min("date")).scalar()
    rolling_sums = bars.withColumn(
        "total", Indicators(bars, partition_key).close_sum(finance.SIGNAL_BARS)
    )
    recent_bars = filter_with_warm_up(rolling_sums, min_date, 1, partition_key)
    bar_stats = recent_bars.select(
        "symbol", "date", F.struct("close", "total").alias("standing")
    )
    asof_window = (
        Window.partitionBy("symbol")
        .orderBy("date", F.isnotnull("standing"))
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    prev_bar_stats = (
        bar_stats.unionByName(
            dated_quotes.select("symbol", "date").distinct(), allowMissingColumns=True
        )
        .withColumn("before", F.last("standing", ignorenulls=True).over(asof_window))
        .filter(F.isnull("standing"))
        .select(
            "symbol", "date", F.col("before.close").alias("prev_close"), "before.total"
        )
    )
    price = F.col("price")
    return salted_join(
        dated_quotes, prev_bar_stats, ["symbol", "date"], spread_by="quote_id"
    ).select(
        *quotes.columns,
        "prev_close",
        finite(percent_change(price, F.col("prev_close").cast("double"))).alias(
            "change_pct"
        ),
        finance.market_position(
            price, F.col("total"), finance.SIGNAL_BARS * TICKS.scale
        ).alias("market_position"),
    )


def stream_quote_signals(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Compute the signal and the change from the previous close for each distinct quote with a positive price."""
    data = MarketData(spark, data_dir, settings)
    tables = VersionedTables(spark, f"{output_dir(spark, settings)}/quote_signals")
    parsed = payloads.quotes(
        payloads.classify(data.stream("quote_payloads"), payloads.QUOTE_KEY)
    )
    valid_quotes = parsed.filter(F.col("price") > 0).select(
        "quote_id", "symbol", "fetched_at", "price"
    )

    def process_batch(batch_df: DataFrame, txn: Transaction) -> None:
        quotes = txn.write("quotes", batch_df)
        min_date = (
            quotes.select(F.min("fetched_at").cast("date")).first()[0] or settings.today
        )
        quoted_stocks = materialize(data.symbols_in(quotes))
        bars = data.prices_since(min_date, finance.SIGNAL_BARS, quoted_stocks).join(
            quoted_stocks, STOCK_ID_COLUMN
        )
        txn.write("signals", quote_signals(quotes, bars, STOCK_ID_COLUMN))

    consume(valid_quotes.dropDuplicates(["quote_id"]), tables, process_batch)
    return tables.read_appended("signals", QUOTE_SIGNALS)

"""Jobs that serve all dashboard requests in one batch, reading only the requested ranges from the price store."""

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from barwright.functions import finance
from barwright.operators import (
    alignment,
    dashboard,
    history,
    report_json,
    reports,
    risk,
)
from barwright.operators.dashboard import REQUEST_KEY
from barwright.operators.indicators import Indicators, with_daily_return
from barwright.operators.joins import salted_join
from barwright.runtime import materialize, output_dir, run_concurrently, scratch_table
from barwright.schemas import VALUE_COLUMNS
from barwright.settings import DEFAULTS, Settings
from barwright.sources import sinks
from barwright.sources.store import months_in_range
from barwright.sources.tables import STOCK_ID_COLUMN, MarketData

_PRICE_ROW = (REQUEST_KEY, "symbol", "date", *VALUE_COLUMNS)


class RequestContext:
    """The requested symbols and date ranges, with access to the bars needed to serve them."""

    def __init__(self, data: MarketData):
        self.data = data
        self.requests = data.table("dashboard_requests")
        self.selected = dashboard.explode_request_symbols(self.requests)
        self.stocks = data.symbols_in(self.selected)
        date_bounds = self.selected.select(
            F.min("start_date"), F.max("end_date")
        ).first()
        self.start, self.end = (bound or data.settings.today for bound in date_bounds)

    @cached_property
    def by_month(self) -> DataFrame:
        """The requested symbols, exploded to one row per stored ``month`` in the request's date range."""
        months = self.data.months_between(self.start, self.end)
        return self.selected.withColumn("month", F.explode(months_in_range(months)))

    def bars(self, warm_up: int = 0) -> DataFrame:
        """Return the bars covering all requests, with their symbol and at least ``warm_up`` bars of lookback."""
        if warm_up:
            prices = self.data.prices_since(self.start, warm_up, self.stocks, self.end)
        else:
            prices = self.data.prices_covering(
                self.selected.join(self.data.symbols, "symbol"), self.start, self.end
            )
        return prices.join(self.stocks, STOCK_ID_COLUMN)

    def returns(self, warm_up: int = 0) -> DataFrame:
        return dashboard.requested_returns(
            self.by_month, self.bars(warm_up), STOCK_ID_COLUMN
        )

    def cards(self) -> DataFrame:
        recent_prices = self.data.prices_since(
            self.data.settings.today, history.CARD_BARS, self.stocks
        )
        cards = self.data.with_symbol(
            history.compute_latest_metrics(recent_prices, STOCK_ID_COLUMN),
            *history.CARD_COLUMNS,
        )
        return salted_join(
            self.selected, cards, ["symbol"], spread_by=REQUEST_KEY
        ).select(REQUEST_KEY, *cards.columns)


def _load_request_context(
    spark: SparkSession, data_dir: str, settings: Settings
) -> RequestContext:
    return RequestContext(MarketData(spark, data_dir, settings))


def load_prices(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return the stored prices for each request's symbols within its inclusive date range."""
    context = _load_request_context(spark, data_dir, settings)
    return dashboard.requested_bars(context.by_month, context.bars()).select(
        *_PRICE_ROW
    )


def request_indicators(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return each request's chart data: bars with their 20- and 50-bar moving averages, RSI and daily return.

    The indicators include history from before the requested range and are computed once for all requests.
    """
    context = _load_request_context(spark, data_dir, settings)
    bars = context.bars(warm_up=50)
    indicators = Indicators(bars, STOCK_ID_COLUMN)
    indicator_columns = indicators.smas(20, 50) | {
        "rsi": indicators.rsi(),
        "daily_return": indicators.daily_return,
    }
    return dashboard.requested_bars(
        context.by_month, bars.withColumns(indicator_columns)
    ).select(*_PRICE_ROW, *indicator_columns)


def close_correlation(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return each request's heat map data: pairwise return correlations over the dates in range that both symbols share."""
    return dashboard.close_correlation(
        _load_request_context(spark, data_dir, settings).returns()
    )


def performance_table(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return each request's performance table, formatted for display."""
    returns = _load_request_context(spark, data_dir, settings).returns(finance.RSI_BARS)
    return dashboard.format_performance_table(dashboard.performance_table(returns))


def refused_requests(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return the requests rejected for having no symbols, a start date after the end date, or no data."""
    context = _load_request_context(spark, data_dir, settings)
    return dashboard.refused_requests(
        context.requests,
        dashboard.selections_with_bars(context.by_month, context.bars()),
    )


def dashboard_refresh(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Compute all dashboard tables and return the performance table.

    Writes prices, cards, correlations, refused requests and the performance table to ``dashboard_<time>``. The
    performance table is also exported as CSV.
    """
    context = _load_request_context(spark, data_dir, settings)
    output_path = f"{output_dir(spark, settings)}/dashboard_{settings.stamp}"

    def write_performance(returns: DataFrame) -> DataFrame:
        performance = sinks.write_table(
            dashboard.performance_table(returns), f"{output_path}/performance"
        )
        sinks.write_csv(performance, f"{output_path}/performance_csv")
        return performance

    def write_date_range_tables() -> DataFrame:
        returns = scratch_table(
            context.returns(finance.RSI_BARS).select(
                *_PRICE_ROW, "size", "daily_return", "rsi"
            )
        )
        tables = {
            "prices": returns.select(*_PRICE_ROW),
            "correlations": dashboard.close_correlation(returns),
            "refused_requests": dashboard.refused_requests(context.requests, returns),
        }
        return run_concurrently(
            spark,
            lambda: write_performance(returns),
            lambda: sinks.write_tables(tables, output_path),
        )[0]

    # Cards use the latest bars regardless of the date range, so they can be written concurrently with the other tables.
    return run_concurrently(
        spark,
        write_date_range_tables,
        lambda: sinks.write_parquet(context.cards(), f"{output_path}/cards"),
    )[0]


def range_analysis(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Compute per-symbol risk and return metrics and equal-weight portfolio metrics for each request's date range.

    A symbol with too few bars in the range only gets its bar count. Writes ``range_analysis_<time>.json`` with one
    nested report per line, which also includes the correlations.
    """
    context = _load_request_context(spark, data_dir, settings)
    bars = dashboard.requested_bars(
        context.by_month,
        history.with_previous_close(context.bars(warm_up=1), STOCK_ID_COLUMN),
    )
    # Each request has its own slice of a symbol's history, so a series has the composite key (request, symbol).
    series_key = F.struct(REQUEST_KEY, "symbol").alias("series")
    bars = scratch_table(
        bars.select(series_key, "date", "close", "previous_close", "volume")
    )
    bar_counts = bars.groupBy("series").agg(F.count("*").alias("bars"))

    def build_aligned_returns() -> DataFrame:
        packed_returns = alignment.pack_returns(
            with_daily_return(bars, "series"), ["series"]
        )
        members = bar_counts.select(
            f"series.{REQUEST_KEY}", F.col("series").alias("symbol")
        )
        aligned_returns = alignment.align_returns(
            members,
            packed_returns.withColumnRenamed("series", "symbol"),
            REQUEST_KEY,
            settings.gap_fill,
        )
        return materialize(
            aligned_returns.withColumn("symbol", F.col("symbol.symbol")).drop(
                "return_dates"
            )
        )

    def compute_metrics() -> DataFrame:
        series_metrics = bar_counts.join(
            risk.symbol_metrics(bars, "series", settings), "series", "left"
        )
        return materialize(
            series_metrics.withColumn("total_days", F.col("bars")).select(
                "series.*", *risk.ALL_METRICS
            )
        )

    aligned, metrics = run_concurrently(spark, build_aligned_returns, compute_metrics)
    report_metrics = materialize(reports.report_figures(aligned, settings, REQUEST_KEY))
    profile = F.when(
        F.col("total_days") >= finance.MIN_HISTORY_BARS,
        F.struct("symbol", *risk.ALL_METRICS),
    )
    profiles = metrics.select(REQUEST_KEY, "symbol", profile.alias("profile"))
    fragments = report_json.report_fragments(
        context.requests, aligned, profiles, report_metrics, REQUEST_KEY, settings
    )
    report_json.write_reports(
        fragments,
        REQUEST_KEY,
        f"{output_dir(spark, settings)}/range_analysis_{settings.stamp}.json",
    )
    portfolio_metrics = report_metrics.select(
        REQUEST_KEY, "trading_days", *reports.PORTFOLIO_FIGURES
    )
    return salted_join(metrics, portfolio_metrics, [REQUEST_KEY], spread_by="symbol")

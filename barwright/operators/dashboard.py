"""Build the dashboard tables for a batch of requests."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from barwright.functions import finance
from barwright.functions.numeric import PriceUnits, percent_change
from barwright.functions.text import format_fixed_point
from barwright.operators.alignment import pack_returns
from barwright.operators.correlation import symmetrize_pairs, shared_date_correlations
from barwright.operators.indicators import Indicators
from barwright.operators.joins import salted_join

REQUEST_KEY = "request_id"
DEFAULT_RANGE_DAYS = 180


def resolve_requests(requests: DataFrame) -> DataFrame:
    """Drop null and duplicate ``symbols``, and fill missing dates from a default range ending on the request date."""
    request_date = F.col("requested_at").cast("date")
    return requests.select(
        REQUEST_KEY,
        F.coalesce(F.array_distinct(F.array_compact("symbols")), F.array()).alias(
            "symbols"
        ),
        F.coalesce("start_date", F.date_sub(request_date, DEFAULT_RANGE_DAYS)).alias(
            "start_date"
        ),
        F.coalesce("end_date", request_date).alias("end_date"),
    )


def explode_request_symbols(requests: DataFrame) -> DataFrame:
    """Explode requests with a valid date range to one row per symbol; ``size`` is the request's symbol count."""
    valid_requests = (
        resolve_requests(requests)
        .filter(F.col("start_date") <= F.col("end_date"))
        .withColumn("size", F.size("symbols"))
    )
    return valid_requests.withColumn("symbol", F.explode("symbols")).drop("symbols")


def _in_date_range(day: Column) -> Column:
    return day.between(F.col("start_date"), F.col("end_date"))


def requested_bars(selections: DataFrame, bars: DataFrame) -> DataFrame:
    """Join each selection to its symbol's bars within its inclusive date range, salting skewed keys.

    ``selections`` has one row per ``month`` of each range, so the join never matches bars outside those months.
    """
    bars_with_month = bars.withColumn("month", F.trunc("date", "month"))
    return salted_join(
        selections, bars_with_month, ["symbol", "month"], spread_by=REQUEST_KEY
    ).filter(_in_date_range(F.col("date")))


def selections_with_bars(selections: DataFrame, bars: DataFrame) -> DataFrame:
    """Return the selections with a match in :func:`requested_bars`. Dates are collected by month to avoid fan-out."""
    monthly_dates = bars.groupBy("symbol", F.trunc("date", "month").alias("month")).agg(
        F.collect_list("date").alias("days")
    )
    return salted_join(
        selections, monthly_dates, ["symbol", "month"], spread_by=REQUEST_KEY
    ).filter(F.exists("days", _in_date_range))


def requested_returns(
    selections: DataFrame, bars: DataFrame, by: str = "symbol"
) -> DataFrame:
    """Return :func:`requested_bars` with ``rsi`` and a ``daily_return`` based only on closes within the date range.

    Both are computed once per symbol. A return is then set to null if its previous close predates the request's start.
    """
    indicators = Indicators(bars, by)
    enriched_bars = bars.withColumns(
        {
            "rsi": indicators.rsi(),
            "daily_return": indicators.daily_return,
            "_base_date": indicators.series.lag("date"),
        }
    )
    in_range_return = F.when(
        F.col("_base_date") >= F.col("start_date"), F.col("daily_return")
    )
    return (
        requested_bars(selections, enriched_bars)
        .withColumn("daily_return", in_range_return)
        .drop("_base_date")
    )


def performance_table(returns: DataFrame) -> DataFrame:
    """Summarize :func:`requested_returns` for each request and symbol with at least two bars.

    Unlike in the risk profile, the volatility is daily and the Sharpe ratio ignores the risk-free rate.
    """
    close = PriceUnits.of(returns).read("close")
    mean = F.avg("daily_return")
    std = finance.deviation("daily_return")
    table = returns.groupBy(REQUEST_KEY, "symbol").agg(
        F.max_by("close", "date").alias("current_price"),
        percent_change(F.max_by(close, "date"), F.min_by(close, "date")).alias(
            "total_return"
        ),
        mean.alias("avg_daily_return"),
        std.alias("volatility"),
        finance.sharpe_ratio(mean, std).alias("sharpe_ratio"),
        F.max_by("rsi", "date").alias("rsi"),
        F.max_by("volume", "date").alias("volume"),
        F.count("*").alias("bars"),
    )
    return table.filter(F.col("bars") >= 2).drop("bars")


def format_performance_table(table: DataFrame) -> DataFrame:
    """Format the output of :func:`performance_table` for display, showing undefined values as ``N/A``."""
    formatted_columns = {
        "current_price": format_fixed_point(F.col("current_price"), 2, prefix="$"),
        "total_return": format_fixed_point(F.col("total_return"), 2, suffix="%"),
        "avg_daily_return": format_fixed_point(F.col("avg_daily_return"), 3),
        "volatility": format_fixed_point(F.col("volatility"), 2, suffix="%"),
        "sharpe_ratio": format_fixed_point(F.col("sharpe_ratio"), 2),
        "rsi": format_fixed_point(F.col("rsi"), 1),
        "volume": F.format_number("volume", 0),
    }
    return table.withColumns(formatted_columns).fillna("N/A", list(formatted_columns))


def close_correlation(returns: DataFrame) -> DataFrame:
    """Compute each request's correlation heat map from :func:`requested_returns`, using each pair's shared dates."""
    members = pack_returns(returns, [REQUEST_KEY, "size", "symbol"])
    return symmetrize_pairs(shared_date_correlations(members, [REQUEST_KEY]))


def refused_requests(requests: DataFrame, served: DataFrame) -> DataFrame:
    """Return the requests that have no rows in ``served``, each with a rejection ``reason``."""
    reason = (
        F.when(F.size("symbols") == 0, "no symbols")
        .when(F.col("start_date") > F.col("end_date"), "start after end")
        .otherwise("no data")
    )
    return (
        resolve_requests(requests)
        .join(served.select(REQUEST_KEY).distinct(), REQUEST_KEY, "left_anti")
        .select(REQUEST_KEY, reason.alias("reason"))
    )

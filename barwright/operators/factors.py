"""Monthly factor portfolios: rank the market into quintiles by indicator and track each quintile's one-month return."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from barwright.functions import finance
from barwright.functions.numeric import percent_change
from barwright.functions.windows import TimeSeriesWindow
from barwright.operators.indicators import Indicators, get_month_end_rows
from barwright.operators.ranking import compute_rank_counts
from barwright.runtime import scratch_table

QUINTILES = 5

# Factor values are rounded to this many decimals so that floating-point noise does not break ties.
_DIGITS = 6


def rebalance_dates(bars: DataFrame) -> DataFrame:
    """Return the latest ``date`` of every month but the last, with the adjacent ``previous_date`` and ``next_date``."""
    month_ends = bars.groupBy(F.trunc("date", "month")).agg(F.max("date").alias("date"))
    date_window = Window.orderBy("date")
    adjacent_dates = {
        "previous_date": F.lag("date").over(date_window),
        "next_date": F.lead("date").over(date_window),
    }
    return (
        month_ends.select("date")
        .withColumns(adjacent_dates)
        .filter(F.isnotnull("next_date"))
    )


def holdings(bars: DataFrame, rebalances: DataFrame, by: str = "symbol") -> DataFrame:
    """Return each ``factor``'s ``value`` and the ``holding_return`` per series and rebalance date.

    Only series with a positive close on the rebalance date are included. The holding period ends at the latest close
    on or before the next rebalance date, so a series that stops trading still counts. ``rebalances`` has only twelve
    rows per year, so it is safe to broadcast.
    """
    indicators = Indicators(bars, by)
    series = indicators.series
    close = indicators.close
    factors = {
        f"return_{period}d": indicators.period_return(period)
        for period in (20, finance.TRADING_DAYS)
    }
    factors |= {"rsi": indicators.rsi(), "volatility": indicators.volatility()}
    month_end_bars = get_month_end_rows(bars.withColumns(factors), by)
    exit_close = F.when(
        F.col("exit_date") <= F.col("next_date"), F.col("exit_close")
    ).otherwise(close)
    return (
        month_end_bars.withColumns(
            {"exit_date": series.lead("date"), "exit_close": series.lead(close)}
        )
        .join(F.broadcast(rebalances), "date")
        .filter(close > 0)
        .withColumn("holding_return", percent_change(exit_close, close))
        .unpivot(
            [by, "date", "previous_date", "holding_return"],
            list(factors),
            "factor",
            "value",
        )
        .filter(F.isnotnull("value"))
        .withColumn("value", F.round("value", _DIGITS))
    )


def compute_factor_portfolios(positions: DataFrame, by: str = "symbol") -> DataFrame:
    """Aggregate :func:`holdings` into member counts, entrant counts and returns per factor, rebalance date and quintile.

    Tied values share a quintile. Ranking is distributed, so no single task sorts all the rows of a date.
    """
    positions = scratch_table(positions)
    group_keys = ["factor", "date"]
    below_count = F.col("below")
    total_count = F.col("below") + F.col("tied") + F.col("above")
    quintile = (
        (1 + F.call_function("div", QUINTILES * below_count, total_count))
        .cast("int")
        .alias("quintile")
    )
    quintiles = compute_rank_counts(positions, "value", group_keys).select(
        *group_keys, "value", quintile
    )
    series = TimeSeriesWindow(by, "factor")
    is_retained = (series.lag("date") == F.col("previous_date")) & (
        series.lag("quintile") == F.col("quintile")
    )
    assignments = positions.join(
        quintiles.hint("merge"), [*group_keys, "value"]
    ).withColumn("stays", is_retained)
    totals = assignments.groupBy(*group_keys, "quintile").agg(
        F.count("*").alias("members"),
        F.count_if("stays").alias("stayers"),
        F.sum("holding_return").alias("total"),
    )
    market_window = Window.partitionBy(*group_keys)
    avg_return = F.col("total") / F.col("members")
    return totals.select(
        "factor",
        F.col("date").alias("rebalance_date"),
        "quintile",
        "members",
        (F.col("members") - F.col("stayers")).alias("entrants"),
        avg_return.alias("avg_return"),
        (
            avg_return
            - F.sum("total").over(market_window) / F.sum("members").over(market_window)
        ).alias("excess_return"),
    )

"""Attribute an equal-weight portfolio's volatility and tail loss (CVaR) to its members."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from barwright.functions import finance
from barwright.functions.vectors import array_sum
from barwright.operators.joins import salted_join

# Returns up to this far above the VaR still count as tail returns.
_TAIL_TOLERANCE = 1e-9

# Relative tolerance: means that differ by less than this fraction of their terms differ only by summation order.
_SUMMATION_NOISE = 1e-13


def _portfolio_stats(
    aligned: DataFrame, group_col: str, tail_probability: float
) -> DataFrame:
    """Compute each group's risk metrics, plus the demeaned portfolio return and a tail flag for each date."""
    member_return = F.col("value")
    portfolio_return = F.col("daily")
    group_window = Window.partitionBy(group_col)
    exploded = aligned.select(
        group_col, F.posexplode("returns").alias("place", "value")
    )
    daily_means = exploded.groupBy(group_col, "place").agg(
        F.avg(member_return).alias("daily"),
        F.avg(F.abs(member_return)).alias("term_size"),
    )
    demeaned_return = portfolio_return - F.avg(portfolio_return).over(group_window)
    with_var = daily_means.withColumns(
        {
            "var": F.percentile(portfolio_return, tail_probability).over(group_window),
            "distance": demeaned_return,
        }
    )
    in_tail = portfolio_return <= F.col("var") + _TAIL_TOLERANCE
    has_variance = (
        F.max(portfolio_return) - F.min(portfolio_return)
        > F.max("term_size") * _SUMMATION_NOISE
    )
    return with_var.groupBy(group_col).agg(
        F.when(has_variance, F.stddev_samp(portfolio_return))
        .otherwise(0.0)
        .alias("deviation"),
        F.max("var").alias("portfolio_var"),
        F.count_if(in_tail).alias("tail_days"),
        F.avg(F.when(in_tail, portfolio_return)).alias("portfolio_cvar"),
        F.sort_array(
            F.collect_list(
                F.struct("place", "distance", in_tail.cast("int").alias("in_tail"))
            )
        ).alias("days"),
    )


def risk_attribution(
    aligned: DataFrame, group_col: str, tail_probability: float = 0.05
) -> DataFrame:
    """Compute portfolio risk and each member's contribution to it, for groups with enough common dates.

    Contributions sum to the portfolio's volatility and CVaR (the mean return over the worst ``tail_probability``
    fraction of days). Each is a single dot product with the portfolio's series, so the cost is linear in the number
    of members and no covariance matrix is built.
    """
    members = aligned.filter(F.size("dates") >= finance.MIN_HISTORY_BARS)
    num_days = F.size("returns")
    with_mean = members.select(
        group_col,
        "symbol",
        "size",
        "returns",
        (array_sum(F.col("returns")) / num_days).alias("mean"),
    )

    def weighted_sum(weights_col: str, center: Column) -> Column:
        products = F.zip_with(
            "returns", weights_col, lambda value, weight: (value - center) * weight
        )
        return array_sum(products) / F.col("size")

    daily_contribution = F.try_divide(
        weighted_sum("days.distance", F.col("mean")) / (num_days - 1), "deviation"
    )
    return salted_join(
        with_mean,
        _portfolio_stats(members, group_col, tail_probability),
        [group_col],
        spread_by="symbol",
    ).select(
        group_col,
        "symbol",
        (F.col("deviation") * finance.ANNUALIZATION_FACTOR).alias(
            "portfolio_volatility"
        ),
        "portfolio_var",
        "tail_days",
        "portfolio_cvar",
        (F.zeroifnull(daily_contribution) * finance.ANNUALIZATION_FACTOR).alias(
            "volatility_contribution"
        ),
        (weighted_sum("days.in_tail", F.lit(0)) / F.col("tail_days")).alias(
            "cvar_contribution"
        ),
    )

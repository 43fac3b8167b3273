"""Models fitted across all symbols: risk profile clustering, volatility forecasting and next-day direction."""

import logging
from collections.abc import Sequence
from datetime import date
from fractions import Fraction
from itertools import combinations

import numpy as np
from pyspark.ml.clustering import KMeans, KMeansModel
from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import GeneralizedLinearRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from barwright.functions import finance
from barwright.functions.numeric import finite
from barwright.functions.windows import TimeSeriesWindow
from barwright.operators import indicators
from barwright.runtime import materialize, scratch_table

logger = logging.getLogger(__name__)

PROFILE_FEATURES = ("volatility", "max_drawdown", "win_rate")

_KMEANS_STARTS = 8
# Stop restarting k-means once no cluster is empty and at most this fraction of the variance is unexplained.
_MAX_RESIDUAL_RATIO = 0.5

# Two regressors are treated as collinear if one leaves less than this fraction of the other's variance unexplained.
_COLLINEARITY_TOLERANCE = 1e-12


def compute_risk_profiles(bars: DataFrame, by: str = "symbol") -> DataFrame:
    """Compute :data:`PROFILE_FEATURES`, in percent, for each series with enough history and at least two returns."""
    daily_return = F.col("daily_return")
    profiles = (
        indicators.with_drawdown(indicators.with_daily_return(bars, by), by)
        .groupBy(by)
        .agg(
            (finance.deviation(daily_return) * finance.ANNUALIZATION_FACTOR).alias(
                "volatility"
            ),
            F.min("drawdown").alias("max_drawdown"),
            F.try_divide(
                F.count_if(daily_return > 0) * 100, F.count(daily_return)
            ).alias("win_rate"),
            F.count("*").alias("bars"),
        )
    )
    return profiles.filter(
        (F.col("bars") >= finance.MIN_HISTORY_BARS) & F.isnotnull("volatility")
    ).drop("bars")


def with_clusters(
    df: DataFrame, features: Sequence[str], num_clusters: int = 5
) -> DataFrame:
    """Add a k-means ``cluster_id`` based on the standardized ``features``. Nulls are imputed with the mean."""
    df = materialize(df)
    stat_exprs = [
        F.struct(
            F.avg(name), F.when(finance.has_distinct_values(name), F.stddev_pop(name))
        )
        for name in features
    ]
    row_count, *feature_stats = df.select(F.count("*"), *stat_exprs).first()
    standardized = [
        F.coalesce((F.col(name) - mean) / std, F.lit(0.0))
        for name, (mean, std) in zip(features, feature_stats)
        if std
    ]
    if not standardized:
        return df.withColumn("cluster_id", F.lit(0))
    features_df = df.withColumn("features", array_to_vector(F.array(*standardized)))

    def evaluate_model(model: KMeansModel) -> tuple[int, float]:
        empty_clusters = num_clusters - np.count_nonzero(model.summary.clusterSizes)
        return empty_clusters, model.summary.trainingCost / (
            row_count * len(standardized)
        )

    attempts = []
    for seed in range(_KMEANS_STARTS):
        kmeans = KMeans(
            k=num_clusters,
            seed=seed,
            initSteps=3,
            maxIter=100,
            tol=1e-3,
            predictionCol="cluster_id",
        )
        model = kmeans.fit(features_df)
        attempts.append((evaluate_model(model), seed, model))
        if attempts[-1][0] <= (0, _MAX_RESIDUAL_RATIO):
            break
    else:
        logger.warning(
            "The best clustering leaves %d clusters empty and %.2f of the variance",
            *min(attempts)[0],
        )
    return min(attempts)[-1].transform(features_df).drop("features")


def forecast_volatility(bars: DataFrame, by: str = "symbol") -> DataFrame:
    """Forecast each series' annualized volatility over the next 20 bars from its trailing 20- and 60-bar volatility.

    Fits one least-squares model on ``ln(1 + volatility)``, pooled across all series. With only two regressors, the
    normal equations can be solved in a single aggregation. ``forecast`` is null if there is no unique solution.
    """
    indicator = indicators.Indicators(bars, by)
    window = TimeSeriesWindow(by)
    volatility_cols = {
        f"vol_{period}": indicator.annualized_volatility(period) for period in (20, 60)
    }
    history = scratch_table(
        bars.withColumns(volatility_cols)
        .select(
            by,
            "date",
            *volatility_cols,
            window.lead("vol_20", 20).alias("target"),
            window.lead("date").isNull().alias("is_last"),
        )
        .filter(F.isnotnull("vol_60"))
    )
    short_vol = F.log1p("vol_20")
    long_vol = F.log1p("vol_60")
    target = F.log1p("target")
    short_var = F.var_pop(short_vol)
    long_var = F.var_pop(long_vol)
    cov = F.covar_pop(short_vol, long_vol)
    short_target_cov = F.covar_pop(short_vol, target)
    long_target_cov = F.covar_pop(long_vol, target)
    determinant = short_var * long_var - cov * cov
    is_full_rank = (F.least(short_var, long_var) > _COLLINEARITY_TOLERANCE**2) & (
        determinant > short_var * long_var * _COLLINEARITY_TOLERANCE
    )
    short_weight = F.try_divide(
        short_target_cov * long_var - long_target_cov * cov, determinant
    )
    long_weight = F.try_divide(
        long_target_cov * short_var - short_target_cov * cov, determinant
    )
    intercept = (
        F.avg(target) - short_weight * F.avg(short_vol) - long_weight * F.avg(long_vol)
    )
    coefs = (
        history.filter(target.isNotNull())
        .select(F.when(is_full_rank, F.array(intercept, short_weight, long_weight)))
        .first()[0]
    )
    forecast = (
        finite(F.expm1(short_vol * coefs[1] + long_vol * coefs[2] + coefs[0]))
        if coefs
        else F.lit(None).cast("double")
    )
    return history.filter("is_last").select(
        by, "date", *volatility_cols, forecast.alias("forecast")
    )


def _has_unique_fit(training_df: DataFrame) -> bool:
    """Return whether the likelihood has a unique finite maximum, i.e. the classes are not linearly separable.

    Only the minimum and maximum ``rsi`` per move and label can lie on a separating line, so at most twelve points
    need to be checked. If a separating line exists, there is one that passes through two of them.
    """
    rsi_ranges = (
        training_df.groupBy("move", "went_up").agg(F.min("rsi"), F.max("rsi")).collect()
    )
    points = [
        np.array([1, Fraction(move), Fraction(rsi)]) * (1 if went_up else -1)
        for move, went_up, *rsi_bounds in rsi_ranges
        for rsi in rsi_bounds
    ]
    lines = [
        line
        for line in (
            np.cross(first, second) for first, second in combinations(points, 2)
        )
        if line.any()
    ]
    margins_per_line = ([line @ point for point in points] for line in lines)
    return bool(lines) and all(
        min(margins) < 0 < max(margins) for margins in margins_per_line
    )


def _fit_rise_probability(training_df: DataFrame) -> Column:
    if not _has_unique_fit(training_df):
        return F.lit(None).cast("double")
    examples = training_df.select(
        array_to_vector(F.array("move", "rsi")).alias("features"),
        F.col("went_up").cast("double").alias("label"),
    )
    model = GeneralizedLinearRegression(family="binomial", maxIter=100, tol=1e-7).fit(
        examples
    )
    move_weight, rsi_weight = model.coefficients.toArray().tolist()
    return 1 / (
        1
        + F.exp(
            -(F.col("move") * move_weight + F.col("rsi") * rsi_weight + model.intercept)
        )
    )


def predict_next_day_direction(
    bars: DataFrame, scored_from: date, by: str = "symbol"
) -> DataFrame:
    """Return the probability of a higher next close, and the actual outcome, for bars on or after ``scored_from``.

    Fits one logistic regression on the sign of the last move and the RSI, pooled across all series. Training uses only
    bars whose outcome was known before ``scored_from``. The probability is null if there is no unique fit.
    """
    indicator = indicators.Indicators(bars, by)
    features_df = bars.select(
        by,
        "date",
        indicator.rsi().alias("rsi"),
        F.signum(indicator.move).alias("move"),
        (indicator.series.lead(indicator.close) > indicator.close).alias("went_up"),
        (indicator.series.lead("date") < scored_from).alias("is_past"),
    )
    examples = scratch_table(features_df.filter(F.isnotnull("rsi")))
    probability = _fit_rise_probability(examples.filter("is_past"))
    return examples.filter(F.col("date") >= scored_from).select(
        by, "date", "went_up", probability.alias("probability_up")
    )

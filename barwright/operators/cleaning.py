"""Deduplicate and clean a raw feed into one consistent bar per symbol and date."""

from datetime import date, datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from barwright.functions.numeric import finite
from barwright.functions.text import timestamp_ntz_literal
from barwright.functions.windows import TimeSeriesWindow
from barwright.operators.indicators import with_all_indicators
from barwright.runtime import repartition_by_size
from barwright.schemas import PRICE_COLUMNS, VALUE_COLUMNS

# Close and volume are capped at IQR_MULTIPLIER interquartile ranges below Q1 and above Q3.
CAPPED_COLUMNS = ("close", "volume")
IQR_MULTIPLIER = 3

# A value must exceed a bound by more than this to be reported as an outlier.
_OUTLIER_TOLERANCE = 1e-9


def require_value_columns(bars: DataFrame) -> DataFrame:
    """Return ``bars`` unchanged, or raise ``ValueError`` listing the missing value columns."""
    missing = [name for name in VALUE_COLUMNS if name not in bars.columns]
    if missing:
        raise ValueError(f"Bars lack the required columns: {', '.join(missing)}")
    return bars


def dedupe_bars(raw_bars: DataFrame) -> DataFrame:
    """Keep the latest record by ``ingest_seq`` for each symbol and date; ``removed`` counts the dropped duplicates.

    All values come from that record, with NaN and infinities replaced by null. Using an aggregate instead of a
    window allows partial aggregation, which reduces even a heavily duplicated bar to one row per input task before
    the shuffle.
    """
    return (
        require_value_columns(raw_bars)
        .groupBy("symbol", "date")
        .agg(
            F.max("ingest_seq").alias("ingest_seq"),
            *(
                F.max_by(finite(F.col(name)), "ingest_seq").alias(name)
                for name in PRICE_COLUMNS
            ),
            F.max_by("volume", "ingest_seq").alias("volume"),
            (F.count("*") - 1).alias("removed"),
        )
    )


def fill_missing(bars: DataFrame) -> DataFrame:
    """Forward-fill null prices and replace null volumes with 0. Leading null prices remain null."""
    expanding_window = TimeSeriesWindow("symbol").so_far
    filled_prices = {
        name: F.last(name, ignorenulls=True).over(expanding_window)
        for name in PRICE_COLUMNS
    }
    return bars.withColumns(
        filled_prices
        | {"volume": F.coalesce(F.col("volume").cast("double"), F.lit(0.0))}
    )


def _quartiles(name: str) -> Column:
    return F.percentile(name, [0.25, 0.75])


def _iqr_fences(quartiles: Column) -> tuple[Column, Column]:
    margin = (quartiles[1] - quartiles[0]) * IQR_MULTIPLIER
    return finite(quartiles[0] - margin), finite(quartiles[1] + margin)


def _with_quartiles(bars: DataFrame) -> DataFrame:
    symbol_window = TimeSeriesWindow("symbol").whole
    return bars.withColumns(
        {
            f"_{name}_quartiles": _quartiles(name).over(symbol_window)
            for name in CAPPED_COLUMNS
        }
    )


def cap_outliers(bars: DataFrame) -> DataFrame:
    """Clip close and volume to IQR fences from the exact quartiles of each symbol's full series, preserving nulls."""

    def clip(name: str) -> Column:
        value, (lower, upper) = F.col(name), _iqr_fences(F.col(f"_{name}_quartiles"))
        return F.when(value < lower, lower).when(value > upper, upper).otherwise(value)

    return (
        _with_quartiles(bars)
        .withColumns({name: clip(name) for name in CAPPED_COLUMNS})
        .select(bars.columns)
    )


def outlier_bounds(bars: DataFrame) -> DataFrame:
    """Return the quartiles, :func:`cap_outliers` fences and outlier count for each symbol and capped column."""

    def summarize(name: str) -> Column:
        value, (lower, upper) = F.col(name), _iqr_fences(F.col(f"_{name}_quartiles"))
        return F.struct(
            F.lit(name).alias("measure"),
            F.max(F.col(f"_{name}_quartiles")[0]).alias("q1"),
            F.max(F.col(f"_{name}_quartiles")[1]).alias("q3"),
            F.max(lower).alias("lower_bound"),
            F.max(upper).alias("upper_bound"),
            F.count_if(
                F.greatest(lower - value, value - upper) > _OUTLIER_TOLERANCE
            ).alias("outliers"),
        )

    measures = F.array(*(summarize(name) for name in CAPPED_COLUMNS))
    return (
        _with_quartiles(bars)
        .groupBy("symbol")
        .agg(measures.alias("measures"))
        .select("symbol", F.inline_outer("measures"))
    )


def repair_ohlc(bars: DataFrame, clamp_open: bool = False) -> DataFrame:
    """Widen the low-high range to include the close, and cap the open at the close. Null operands are ignored.

    Capping the open modifies every down day. With ``clamp_open``, it is clamped to the low-high range instead.
    """
    low = F.least("low", "close")
    high = F.greatest("high", "close")
    open_price = (
        F.least(F.greatest(F.coalesce("open", "close"), low), high)
        if clamp_open
        else F.least("open", "close")
    )
    return bars.withColumns({"open": open_price, "high": high, "low": low})


def clean_series(bars: DataFrame, clamp_open: bool = False) -> DataFrame:
    """Fill, cap and repair bars that are already unique per symbol and date. Other columns pass through."""
    return repair_ohlc(
        cap_outliers(fill_missing(require_value_columns(bars))), clamp_open
    )


def clean_bars(
    raw_bars: DataFrame, clamp_open: bool = False, size: int = 0
) -> DataFrame:
    """Run the full cleaning pipeline on a feed that may contain duplicate bars.

    ``size`` is the feed's approximate row count. If given, the bars are repartitioned so that task size stays
    bounded for these and downstream window operations as the feed grows.
    """
    bars = dedupe_bars(raw_bars).select("symbol", "date", *VALUE_COLUMNS)
    return clean_series(
        repartition_by_size(bars, size, "symbol") if size else bars, clamp_open
    )


def cleaning_audit(bars: DataFrame) -> DataFrame:
    """Return one row for each value changed by a :func:`clean_series` step, with the old and new values."""
    snapshot = F.struct(
        *(F.col(name).cast("double").alias(name) for name in VALUE_COLUMNS)
    )
    audit_df = bars.withColumn("delivered", snapshot)
    before_col = "delivered"
    changes = []
    for step in (fill_missing, cap_outliers, repair_ohlc):
        after_col = step.__name__
        audit_df = step(audit_df).withColumn(after_col, snapshot)
        for name in VALUE_COLUMNS:
            old = F.col(before_col)[name]
            new = F.col(after_col)[name]
            change = F.struct(
                F.lit(after_col).alias("step"),
                F.lit(name).alias("measure"),
                old.alias("old_value"),
                new.alias("new_value"),
            )
            changes.append(F.when(~old.eqNullSafe(new), change))
        before_col = after_col
    return audit_df.select("symbol", "date", F.inline(F.array(*changes))).filter(
        F.isnotnull("step")
    )


def enrich(cleaned_bars: DataFrame, as_of: datetime) -> DataFrame:
    """Add all indicators to cleaned bars and set ``last_updated`` to the run timestamp."""
    return with_all_indicators(cleaned_bars).withColumn(
        "last_updated", timestamp_ntz_literal(as_of)
    )


def trailing_years(bars: DataFrame, today: date, years: int = 5) -> DataFrame:
    """Return the bars dated strictly after ``today`` minus ``years`` calendar years."""
    return bars.filter(F.col("date") > F.add_months(F.lit(today), -12 * years))

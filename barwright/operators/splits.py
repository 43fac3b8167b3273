"""Detect and adjust for stock splits in unadjusted stored prices."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from barwright.functions.numeric import TICKS, finite, percent_change, whole_quotient
from barwright.functions.windows import TimeSeriesWindow
from barwright.schemas import PRICE_COLUMNS

# Over a longer gap, a price can halve or double without a split.
MAX_GAP_DAYS = 30
TOLERANCE_PERCENT = 5


def with_splits(bars: DataFrame, by: str = "symbol") -> DataFrame:
    """Flag stored bars whose close differs from the previous close by approximately an integer factor.

    ``kind`` is ``forward`` if the close fell, ``reverse`` if it rose, and null for bars without a split. ``ratio`` is
    the integer factor, and ``adjusted_return`` is ``daily_return`` with the effect of the split removed.
    """
    window = TimeSeriesWindow(by)
    close = TICKS.read("close")
    prev_close = TICKS.read("prev_close")
    ratio = F.col("ratio")
    max_close = F.greatest(close, prev_close)
    min_close = F.least(close, prev_close)
    is_split = (
        (min_close > 0)
        & (ratio >= 2)
        & (F.datediff("date", "prev_date") <= MAX_GAP_DAYS)
        & (
            F.abs(max_close - ratio * min_close) * 100
            <= ratio * min_close * TOLERANCE_PERCENT
        )
    )
    multipliers = {
        kind: F.when(F.col("kind") == kind, ratio).otherwise(1)
        for kind in ("forward", "reverse")
    }
    return (
        bars.withColumns(
            {"prev_date": window.lag("date"), "prev_close": window.lag("close")}
        )
        .withColumn("ratio", whole_quotient(max_close, min_close))
        .withColumn(
            "kind",
            F.when(
                is_split, F.when(close < prev_close, "forward").otherwise("reverse")
            ),
        )
        .withColumn("daily_return", percent_change(close, prev_close))
        .withColumn(
            "adjusted_return",
            percent_change(
                close * multipliers["forward"], prev_close * multipliers["reverse"]
            ),
        )
    )


def adjust_for_splits(bars: DataFrame, by: str = "symbol") -> DataFrame:
    """Back-adjust bars to each series' latest share basis: multiply prices by ``price_factor`` and divide volume by it."""
    kind = F.col("kind")
    ratio = F.col("ratio")
    price_factor = F.col("price_factor")
    split_factor = F.when(kind == "forward", 1 / ratio).when(kind == "reverse", ratio)
    later_rows = (
        Window.partitionBy(by)
        .orderBy(F.desc("date"))
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    with_factors = with_splits(bars, by).withColumn(
        "price_factor",
        finite(F.nvl(F.product(split_factor).over(later_rows), F.lit(1.0))),
    )
    return with_factors.select(
        by,
        "date",
        price_factor,
        *((F.col(name) * price_factor).alias(f"adj_{name}") for name in PRICE_COLUMNS),
        F.try_divide("volume", price_factor).alias("adj_volume"),
        "adjusted_return",
    )

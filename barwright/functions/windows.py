"""Window functions over daily time series."""

from collections.abc import Callable
from itertools import combinations

from pyspark.sql import Column, Window, WindowSpec
from pyspark.sql import functions as F

_SUM_BLOCK = 10
_DEVIATION_BLOCK = 20


class TimeSeriesWindow:
    """A window partitioned by the given keys and ordered by date.

    A series has at most one row per calendar day, about 25,000 for a century of trading, so partition size is
    independent of table size and there are no hot keys. Feeds with duplicate dates must first be reduced to one row
    per day. All frames share the same partitioning and ordering, so chained windows need one shuffle and one sort.
    """

    def __init__(self, *keys: str):
        self.ordered = Window.partitionBy(*keys).orderBy("date")

    @property
    def whole(self) -> WindowSpec:
        return self.ordered.rowsBetween(
            Window.unboundedPreceding, Window.unboundedFollowing
        )

    @property
    def so_far(self) -> WindowSpec:
        return self.ordered.rowsBetween(Window.unboundedPreceding, Window.currentRow)

    def last(self, window_size: int) -> WindowSpec:
        """Return a trailing frame of up to ``window_size`` rows, including the current row."""
        return self.ordered.rowsBetween(1 - window_size, Window.currentRow)

    def lag(self, value: Column | str, offset: int = 1) -> Column:
        return F.lag(value, offset).over(self.ordered)

    def lead(self, value: Column | str, offset: int = 1) -> Column:
        return F.lead(value, offset).over(self.ordered)

    def position(self) -> Column:
        """Return the 1-based row number in date order."""
        return F.row_number().over(self.ordered)

    def recency(self) -> Column:
        """Return the 1-based row number in reverse date order, without a second sort."""
        return F.count("*").over(self.whole) - self.position() + 1

    def strict(
        self,
        agg_func: Callable[[Column | str], Column],
        value: Column | str,
        window_size: int,
    ) -> Column:
        """Apply ``agg_func`` over the last ``window_size`` rows; null unless the window is full and has no nulls."""
        frame = self.last(window_size)
        return F.when(
            F.count(value).over(frame) == window_size, agg_func(value).over(frame)
        )

    def exact_sum(self, value: Column, window_size: int, strict: bool = True) -> Column:
        """Return the rolling sum of a non-null integer column, computed as a difference of cumulative sums.

        Spark recomputes a sliding frame for every row, whereas this costs the same for any window size. Until the
        window is full, the result is null if ``strict`` and a partial sum otherwise.
        """
        cumulative_sum = F.sum(value).over(self.so_far)
        sum_before_window = self.lag(cumulative_sum - value, window_size - 1)
        return cumulative_sum - (
            sum_before_window if strict else F.coalesce(sum_before_window, F.lit(0))
        )

    def float_sum(self, value: Column, window_size: int, strict: bool = True) -> Column:
        """Like :meth:`exact_sum`, but for floating-point values; a strict sum is null if any of its values is null.

        A cumulative sum would propagate the rounding error of one huge value to all later sums, so a long window is
        summed from short blocks instead.
        """
        if not strict:
            return F.sum(value).over(self.last(window_size))
        block_sum = self.strict(F.sum, value, _SUM_BLOCK)
        remainder = window_size % _SUM_BLOCK
        blocks_total = sum(
            self.lag(block_sum, offset)
            for offset in range(remainder, window_size, _SUM_BLOCK)
        )
        return (
            blocks_total + self.strict(F.sum, value, remainder)
            if remainder
            else blocks_total
        )

    def deviation(self, value: Column, window_size: int) -> Column:
        """Return the strict rolling sample standard deviation. Long windows pool per-block means and variances."""
        if window_size <= _DEVIATION_BLOCK or window_size % _DEVIATION_BLOCK:
            return self.strict(F.stddev_samp, value, window_size)
        moments = [
            self.strict(agg_func, value, _DEVIATION_BLOCK)
            for agg_func in (F.avg, F.var_pop)
        ]
        offsets = range(0, window_size, _DEVIATION_BLOCK)
        means, variances = (
            [self.lag(moment, offset) for offset in offsets] for moment in moments
        )
        between_blocks = sum(
            (a - b) * (a - b) for a, b in combinations(means, 2)
        ) / len(offsets)
        return F.sqrt(
            (sum(variances) + between_blocks) * _DEVIATION_BLOCK / (window_size - 1)
        )

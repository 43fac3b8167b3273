"""Full-history exponential moving averages (EMAs), implemented with window functions.

An EMA is a recurrence, but it unrolls into a discounted sum, which can be computed as a running sum of values scaled
by their row position. The series is split into blocks so the scale factor cannot overflow, and each block carries over
the discounted totals of all earlier blocks, so no history is dropped.

Bars sliced from a longer history may include a ``resume`` struct holding the ``date`` of one bar and the unrounded
averages on that date. The averages then continue from those values and are not valid for earlier bars.
"""

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from barwright.functions.numeric import PriceUnits
from barwright.functions.windows import TimeSeriesWindow

RESUME_COLUMN = "resume"

# Avoids overflow: even with the shortest span, the last row of a block is scaled by at most 1e244.
_BLOCK_ROWS = 512
_TEMP_COLUMNS = ("_block", "_step", "_fall")


def ema_decay(span: int) -> float:
    """Return the decay factor, i.e. the weight an EMA gives to its previous value."""
    if span < 2:
        raise ValueError(
            f"The span of an exponential average must be at least 2, not {span}"
        )
    return (span - 1) / (span + 1)


def resumable_increment(
    bars: DataFrame, increment: Column, resume_value: Column, neutral: float
) -> Column:
    """Return each bar's contribution to a running sum or product.

    This is ``increment``, except that bars with a :data:`RESUME_COLUMN` contribute ``neutral`` before the resume date
    and the accumulated ``resume_value`` on it.
    """
    if RESUME_COLUMN not in bars.columns:
        return increment
    resume_date = F.col(RESUME_COLUMN)["date"]
    return (
        F.when(F.col("date") < resume_date, neutral)
        .when(F.col("date") == resume_date, resume_value)
        .otherwise(increment)
    )


def _with_discounted_sums(
    blocks: DataFrame,
    value_col: str,
    decays: Mapping[str, float],
    by: str,
    ema_to_sum: Callable[[Column, float], Column],
) -> DataFrame:
    """Add a running sum of ``value_col`` for each decay, weighting the value ``k`` rows back by ``decay ** k``.

    ``ema_to_sum`` converts a saved average from the resume column back into such a sum.
    """
    # Both windows require the ordering (key, block, date), so they share one sort.
    block_window = TimeSeriesWindow(by, "_block").so_far
    preceding_window = (
        Window.partitionBy(by)
        .orderBy("_block", "date")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    offset = F.col("_step")

    def sum_within_block(name: str, decay: float) -> Column:
        increment = resumable_increment(
            blocks,
            F.col(value_col),
            ema_to_sum(F.col(RESUME_COLUMN)[name], decay),
            neutral=0.0,
        )
        return F.sum(increment / F.pow(decay, offset)).over(block_window) * F.pow(
            decay, offset
        )

    def sum_prior_blocks(name: str, decay: float) -> Column:
        block_totals = F.collect_list(
            F.when(offset == _BLOCK_ROWS - 1, F.col(name))
        ).over(preceding_window)
        carryover = F.aggregate(
            block_totals,
            F.lit(0.0),
            lambda acc, block_total: acc * decay**_BLOCK_ROWS + block_total,
        )
        return carryover * F.pow(decay, offset + 1)

    block_sums = blocks.withColumns(
        {name: sum_within_block(name, decay) for name, decay in decays.items()}
    )
    return block_sums.withColumns(
        {
            name: F.col(name) + sum_prior_blocks(name, decay)
            for name, decay in decays.items()
        }
    )


def _with_discounted_falls(
    bars: DataFrame, decays: Mapping[str, float], by: str
) -> DataFrame:
    """Add the discounted sum of price declines (previous close minus close) for each decay.

    The EMA equals the close plus ``decay`` times this sum. Working with that offset keeps the EMA of a constant price
    exact and avoids catastrophic cancellation when subtracting two EMAs.
    """
    window = TimeSeriesWindow(by)
    units = PriceUnits.of(bars)
    row_index = window.position() - 1
    close = units.read("close")
    temp_exprs = (
        F.floor(row_index / _BLOCK_ROWS),
        row_index % _BLOCK_ROWS,
        F.coalesce(window.lag(close) - close, F.lit(0)),
    )

    def ema_to_sum(ema: Column, decay: float) -> Column:
        return (ema - units.price(close)) * units.scale / decay

    return _with_discounted_sums(
        bars.withColumns(dict(zip(_TEMP_COLUMNS, temp_exprs))),
        "_fall",
        decays,
        by,
        ema_to_sum,
    )


def with_ema(
    bars: DataFrame, by: str = "symbol", spans: Sequence[int] = (12, 26)
) -> DataFrame:
    """Add an ``ema_<span>`` column for each span, seeded with the first close. Only leading closes may be null."""
    units = PriceUnits.of(bars)
    decays = {f"ema_{span}": ema_decay(span) for span in spans}
    ema_columns = {
        name: units.price(units.read("close") + F.col(name) * decay)
        for name, decay in decays.items()
    }
    return (
        _with_discounted_falls(bars, decays, by)
        .withColumns(ema_columns)
        .drop(*_TEMP_COLUMNS)
    )


def with_macd(
    bars: DataFrame, by: str = "symbol", fast: int = 12, slow: int = 26, signal: int = 9
) -> DataFrame:
    """Add the fast and slow EMAs, their difference ``macd``, its signal line and the MACD histogram."""
    units = PriceUnits.of(bars)
    decays = {f"ema_{span}": ema_decay(span) for span in (fast, slow)}
    close = units.read("close")
    ema_offsets = {name: F.col(name) * decay for name, decay in decays.items()}
    macd = F.when(
        close.isNotNull(),
        units.price(ema_offsets[f"ema_{fast}"] - ema_offsets[f"ema_{slow}"]),
    )
    ema_columns = {
        name: units.price(close + offset) for name, offset in ema_offsets.items()
    }
    macd_df = _with_discounted_falls(bars, decays, by).withColumns(
        ema_columns | {"macd": macd}
    )
    # MACD starts at 0, so its EMA is just its scaled discounted sum and needs no offset.
    signal_line = F.col("macd_signal") * (1 - ema_decay(signal))
    return (
        _with_discounted_sums(
            macd_df,
            "macd",
            {"macd_signal": ema_decay(signal)},
            by,
            lambda ema, decay: ema / (1 - decay),
        )
        .withColumns(
            {"macd_signal": signal_line, "macd_histogram": F.col("macd") - signal_line}
        )
        .drop(*_TEMP_COLUMNS)
    )

"""Safe arithmetic: undefined results are null instead of an error or NaN."""

import sys
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType

PRICE_TYPE = DecimalType(12, 4)


@dataclass(frozen=True)
class PriceUnits:
    """The unit used for arithmetic on a table's prices.

    Stored decimal prices are converted to integer ticks. Sums and differences of ticks are exact, so their ratios
    are correctly rounded and equal ratios compare equal, without the cost of decimal arithmetic.
    Floating-point prices are used as is.
    """

    scale: int
    exact: bool

    @classmethod
    def of(cls, bars: DataFrame) -> "PriceUnits":
        return (
            TICKS
            if bars.schema["close"].dataType == PRICE_TYPE
            else cls(scale=1, exact=False)
        )

    def read(self, price: Column | str) -> Column:
        """Convert a price to these units."""
        value = (F.col(price) if isinstance(price, str) else price).cast("double")
        return F.rint(value * self.scale).cast("long") if self.exact else value

    def price(self, amount: Column, count: Column | int = 1) -> Column:
        """Convert ``amount / count`` from these units back to a price."""
        return amount / (count * self.scale)


TICKS = PriceUnits(scale=10**PRICE_TYPE.scale, exact=True)


def finite(value: Column) -> Column:
    """Replace NaN and infinite values with null."""
    return F.when(F.abs(value) <= sys.float_info.max, value)


def percent_change(value: Column, base: Column) -> Column:
    """Return the percent change from ``base`` to ``value``; null if ``base`` is zero."""
    return F.try_divide((value - base) * 100, base)


def whole_quotient(numerator: Column, denominator: Column) -> Column:
    """Divide two integers exactly, rounding half away from zero; null if the denominator is zero."""
    divisor = F.abs(F.nullifzero(denominator))
    magnitude = F.call_function(
        "div", F.abs(numerator) + F.shiftright(divisor, 1), divisor
    )
    return F.when((numerator < 0) != (denominator < 0), -magnitude).otherwise(magnitude)


def rounded_percent_change(ticks: Column, base_ticks: Column, digits: int) -> Column:
    """Return the exact percent change between two prices in ticks, rounded half away from zero."""
    return (
        whole_quotient((ticks - base_ticks) * (100 * 10**digits), base_ticks)
        / 10**digits
    )


def rounded_price(ticks: Column, count: Column, digits: int) -> Column:
    """Convert ``ticks / count`` to a price using exact arithmetic, rounding half away from zero."""
    return whole_quotient(ticks, count * (TICKS.scale // 10**digits)) / 10**digits


def round_computed(value: Column, digits: int) -> Column:
    """Round a computed value half away from zero, ignoring floating-point error that would mask an exact tie."""
    return F.round(F.round(value, digits + 8), digits)


def to_price(value: Column) -> Column:
    """Cast a number to the stored price type, rounding half away from zero; null on overflow."""
    return finite(value).try_cast(PRICE_TYPE)


def to_volume(value: Column) -> Column:
    """Cast a number to the stored volume type, rounding half away from zero; null on overflow."""
    # A direct cast would clamp 2 ** 63 to the maximum long instead of returning null.
    return value.try_cast("decimal(19,0)").try_cast("long")

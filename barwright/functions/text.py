"""Column expressions for parsing, normalizing and formatting strings."""

import json
from collections.abc import Iterable
from datetime import date, datetime

from pyspark.sql import Column
from pyspark.sql import functions as F

from barwright.functions.numeric import finite

# Symbols accepted by the store: 1 to 10 uppercase letters and dots.
SYMBOL_PATTERN = r"\A[A-Z.]{1,10}\z"

_NUMBER = r"\A\s*[+-]?(?:\d++\.?\d*+|\.\d++)(?:[eE][+-]?\d++)?\s*\z"
_DATE = r"\A(?!0000)\d{4}-\d\d-\d\d"
_TIME = r"(?:[ T]\d\d?:\d\d(?::\d\d(?:\.\d+)?)? ?(?:Z|[+-]\d\d(?::?\d\d)?)?)?"


def parse_number(text: Column) -> Column:
    """Parse a finite number as a double; null for anything else, such as ``NaN``, ``n/a`` or ``1,204.50``."""
    return F.when(text.rlike(_NUMBER), finite(text.try_cast("double")))


def parse_decimal(text: Column, digits: int) -> Column:
    """Like :func:`parse_number`, but cast directly to a decimal of scale ``digits``, rounding half away from zero."""
    magnitude = F.abs(parse_number(text))
    # Guard against extreme exponents: the decimal cast would compute a power of ten with that many digits.
    return (
        F.when(magnitude < 1e-30, "0")
        .when(magnitude < 1e30, text)
        .try_cast(f"decimal(38,{digits})")
    )


def parse_whole_number(text: Column) -> Column:
    """Parse a 64-bit integer, also accepting forms such as ``12.0``; null for anything else."""
    number = parse_number(text)
    is_integer = (number == F.rint(number)) & (F.abs(number) < 2.0**63)
    return F.coalesce(
        text.try_cast("long"), F.when(is_integer, number.try_cast("long"))
    )


def parse_date(text: Column, allow_time: bool = False) -> Column:
    """Parse a valid ``YYYY-MM-DD`` date; null for anything else."""
    pattern = _DATE + (_TIME if allow_time else "") + r"\z"
    return F.when(text.rlike(pattern), F.substring(text, 1, 10).try_cast("date"))


def timestamp_ntz_literal(timestamp: datetime) -> Column:
    """Build a ``timestamp_ntz`` literal that is independent of the session time zone."""
    return F.lit(timestamp.isoformat(" ")).cast("timestamp_ntz")


def date_array_literal(dates: Iterable[date]) -> Column:
    """Build a date array literal as a single expression, regardless of the number of dates."""
    return F.from_json(
        F.lit(json.dumps([day.isoformat() for day in dates])), "array<date>"
    )


def hour_start(timestamp: Column) -> Column:
    """Truncate to the hour. Avoids ``date_trunc``, which depends on the session time zone and its DST transitions."""
    return F.timestamp_add(
        "HOUR", F.hour(timestamp), timestamp.cast("date").cast("timestamp_ntz")
    )


def normalize_name(text: Column) -> Column:
    """Convert to uppercase and strip surrounding whitespace. Unlike ``trim``, this also strips tabs."""
    return F.upper(F.regexp_replace(text, r"(?U)\A\s+|\s+\z", ""))


def is_valid_symbol(symbol: Column) -> Column:
    return F.coalesce(symbol.rlike(SYMBOL_PATTERN), F.lit(False))


def normalize_sector_name(sector: Column) -> Column:
    """Normalize a sector name for reporting; null or blank names become ``UNKNOWN``."""
    return F.coalesce(F.nullif(normalize_name(sector), F.lit("")), F.lit("UNKNOWN"))


def concat_matching_names(conditions: dict[str, Column]) -> Column:
    """Return a comma-separated list of the names whose condition is true; null if there are none."""
    names = F.concat_ws(
        ",", *(F.when(condition, name) for name, condition in conditions.items())
    )
    return F.nullif(names, F.lit(""))


def format_fixed_point(
    value: Column, digits: int, prefix: str = "", suffix: str = ""
) -> Column:
    """Format a number with exactly ``digits`` decimal places, rounding half away from zero. Nulls are preserved."""
    return F.concat(
        F.lit(prefix),
        value.try_cast(f"decimal(38,{digits})").cast("string"),
        F.lit(suffix),
    )

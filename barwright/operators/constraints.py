"""Validation rules that a bar must pass before it is written to the price store."""

from collections.abc import Iterable
from datetime import date
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from barwright.functions.numeric import to_price, to_volume
from barwright.functions.text import is_valid_symbol, concat_matching_names
from barwright.schemas import PRICE_COLUMNS, STORED_INDICATORS, VALUE_COLUMNS

# Placeholder date found on bars whose real date was lost.
EPOCH = date(1970, 1, 1)


def any_null(columns: Iterable[str]) -> Column:
    return reduce(or_, (F.isnull(name) for name in columns))


def high_below_low() -> Column:
    return F.col("high") < F.col("low")


def close_out_of_range() -> Column:
    return (F.col("close") < F.col("low")) | (F.col("close") > F.col("high"))


def value_rules() -> dict[str, Column]:
    """Return the violation conditions for a bar's date and values, by name. Open and volume have no range check."""
    return {
        "missing_date": F.isnull("date"),
        "missing_value": any_null(VALUE_COLUMNS),
        "high_below_low": high_below_low(),
        "close_out_of_range": close_out_of_range(),
    }


def row_rules() -> dict[str, Column]:
    """Return all row-level validation rules for an incoming bar."""
    return {"bad_symbol": ~is_valid_symbol(F.col("symbol"))} | value_rules()


def anomaly_rules() -> dict[str, Column]:
    """Return the conditions, by name, that flag a bar as anomalous even if it satisfies every constraint."""
    has_non_positive_price = reduce(or_, (F.col(name) <= 0 for name in PRICE_COLUMNS))
    return {"epoch_date": F.col("date") == EPOCH, "bad_price": has_non_positive_price}


def is_anomalous() -> Column:
    """Return whether any of the :func:`anomaly_rules` matches, in a form that supports Parquet predicate pushdown."""
    return reduce(or_, anomaly_rules().values())


def first_anomaly() -> Column:
    """Return the name of the first matching rule in :func:`anomaly_rules`, or null if none matches."""
    return F.coalesce(
        *(F.when(condition, name) for name, condition in anomaly_rules().items())
    )


def conform_to_schema(bars: DataFrame) -> DataFrame:
    """Round the stored columns present in ``bars`` to their storage types. Values that do not fit become null."""
    price_cols = [
        name for name in (*PRICE_COLUMNS, *STORED_INDICATORS) if name in bars.columns
    ]
    return bars.withColumns(
        {name: to_price(F.col(name)) for name in price_cols}
        | {"volume": to_volume(F.col("volume"))}
    )


def validate_bars(bars: DataFrame) -> DataFrame:
    """Conform incoming bars to the schema and add ``reason``: the violated row rules, or null for a valid bar."""
    return conform_to_schema(bars).withColumn(
        "reason", concat_matching_names(row_rules())
    )


def validate_feed(raw_bars: DataFrame, stocks: DataFrame) -> DataFrame:
    """Validate each distinct feed record like :func:`validate_bars`, and also check the foreign and unique keys.

    ``unknown_stock`` flags symbols missing from ``stocks``, and ``duplicate_key`` flags all but the latest record of
    each bar. The latest records are joined on ``ingest_seq``, so the join key is not skewed by heavily duplicated bars.
    """
    latest_records = (
        raw_bars.groupBy("symbol", "date")
        .agg(F.max("ingest_seq").alias("ingest_seq"))
        .select("ingest_seq", F.lit(True).alias("_last"))
    )
    records = raw_bars.select(
        "ingest_seq", "symbol", "date", *VALUE_COLUMNS
    ).dropDuplicates(["ingest_seq"])
    rules = row_rules() | {
        "unknown_stock": F.isnull("stock_id"),
        "duplicate_key": F.isnull("_last"),
    }
    return (
        conform_to_schema(records)
        .join(latest_records, "ingest_seq", "left")
        .join(stocks.select("symbol", "stock_id"), "symbol", "left")
        .withColumn("reason", concat_matching_names(rules))
        .drop("_last")
    )


def filter_valid_prices(prices: DataFrame) -> DataFrame:
    """Return the price rows that violate none of the :func:`value_rules`, without checking that the stock exists."""
    return prices.filter(F.isnull(concat_matching_names(value_rules())))


def validate_stored_prices(
    prices: DataFrame, stocks: DataFrame, check_values: bool = True
) -> DataFrame:
    """Validate price rows that already have a ``stock_id``, listing any violated rules in ``reason``."""
    known_stocks = stocks.select("stock_id", F.lit(True).alias("_known"))
    rules = {"unknown_stock": F.isnull("_known")} | (
        value_rules() if check_values else {}
    )
    return (
        prices.join(known_stocks, "stock_id", "left")
        .withColumn("reason", concat_matching_names(rules))
        .drop("_known")
    )

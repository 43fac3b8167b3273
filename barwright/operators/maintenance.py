"""Transformations that apply a load to the stock dimension and the price fact table."""

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from barwright.functions.text import is_valid_symbol, timestamp_ntz_literal
from barwright.operators.history import last_n_bars
from barwright.operators.ranking import top_n_per_group
from barwright.runtime import repartition_by_size
from barwright.schemas import VALUE_COLUMNS
from barwright.sources.bucketed import BucketSpec

PRICE_KEY = ["stock_id", "date"]

# Covers a month of daily bars plus the 50-bar warm-up for their indicators.
RECENT_BAR_COUNT = 90

# New IDs are interleaved across this many hash buckets, so no single task has to number all new symbols.
ID_HASH_BUCKETS = 1_024


def register_symbols(
    stocks: DataFrame, symbols: DataFrame, as_of: datetime
) -> DataFrame:
    """Append a row to ``stocks`` for each new valid symbol, leaving existing rows unchanged.

    New IDs are greater than all existing ones and may have gaps. They are deterministic for a given set of new
    symbols, so task retries and recomputation produce the same IDs.
    """
    max_id = stocks.select(F.coalesce(F.max("stock_id"), F.lit(0))).scalar()
    index_in_bucket = (
        F.row_number().over(Window.partitionBy("lane").orderBy("symbol")).cast("long")
        - 1
    )
    new_stocks = (
        symbols.select("symbol")
        .filter(is_valid_symbol(F.col("symbol")))
        .distinct()
        .join(stocks, "symbol", "left_anti")
        .withColumn("lane", F.pmod(F.xxhash64("symbol"), F.lit(ID_HASH_BUCKETS)))
        .withColumn("offset", index_in_bucket * ID_HASH_BUCKETS + F.col("lane") + 1)
        .select(
            (max_id + F.col("offset")).alias("stock_id"),
            "symbol",
            F.concat("symbol", F.lit(" Inc.")).alias("company_name"),
            F.lit(True).alias("is_active"),
            timestamp_ntz_literal(as_of).alias("created_at"),
            timestamp_ntz_literal(as_of).alias("updated_at"),
        )
    )
    return stocks.unionByName(new_stocks, allowMissingColumns=True)


def _aggregate_date_ranges(bars: DataFrame, key: str) -> DataFrame:
    return bars.groupBy(key).agg(
        F.min("date").alias("first_date"),
        F.max("date").alias("last_date"),
        F.count("*").alias("bar_count"),
    )


def reserve_price_ids(bars: DataFrame, max_id: Column) -> DataFrame:
    """Reserve one ID per calendar day from each ``symbol``'s ``first_date`` to its ``last_date``, ending at ``last_id``.

    The numbering runs over symbols, never over individual bars. The IDs are deterministic and greater than ``max_id``.
    Each row also includes the symbol's ``bar_count``.
    """
    date_ranges = _aggregate_date_ranges(bars, "symbol").withColumn(
        "lane", F.pmod(F.xxhash64("symbol"), F.lit(ID_HASH_BUCKETS))
    )
    cumulative_days = F.sum(F.datediff("last_date", "first_date") + 1).over(
        Window.partitionBy("lane").orderBy("symbol")
    )
    id_ranges = date_ranges.withColumn(
        "last_id", cumulative_days * ID_HASH_BUCKETS - F.col("lane")
    )
    return id_ranges.withColumn("last_id", F.col("last_id") + max_id).drop("lane")


def reserved_price_id() -> Column:
    """Return the ID of a bar that has been joined to its symbol's row from :func:`reserve_price_ids`."""
    return (
        F.col("last_id")
        - F.datediff("last_date", "date").cast("long") * ID_HASH_BUCKETS
    )


def _extended_range_columns(as_of: datetime | None) -> dict[str, Column]:
    updates = {
        "first_data_date": F.least("first_data_date", "first_date"),
        "last_data_date": F.greatest("last_data_date", "last_date"),
    }
    if as_of:
        updates["updated_at"] = F.when(
            F.isnull("last_date"), F.col("updated_at")
        ).otherwise(timestamp_ntz_literal(as_of))
    return updates


def with_loaded_date_range(stocks: DataFrame, as_of: datetime) -> DataFrame:
    """Extend each stock's date range and ``stale_from`` to cover the bars loaded from ``first_date`` to ``last_date``.

    Stocks with no loaded bars are unchanged. Loads never delete rows, so the existing range and the new bars are
    sufficient and the stored history is not scanned.
    """
    return stocks.withColumns(
        _extended_range_columns(as_of)
        | {"stale_from": F.least("stale_from", "first_date")}
    )


def extend_date_ranges(
    stocks: DataFrame,
    prices: DataFrame,
    as_of: datetime | None = None,
    counted: bool = False,
) -> DataFrame:
    """Extend each stock's first and last data dates to cover its ``prices``.

    If ``as_of`` is given, it becomes the ``updated_at`` of stocks that have prices. If ``counted`` is true, the same
    pass adds ``bar_count``, which is null for stocks without prices.
    """
    stocks = stocks.drop("first_date", "last_date", "bar_count")
    extended = stocks.join(
        _aggregate_date_ranges(prices, "stock_id"), "stock_id", "left"
    ).withColumns(_extended_range_columns(as_of))
    return extended.select(
        [*stocks.columns, "bar_count"] if counted else stocks.columns
    )


def refresh_date_ranges(
    stocks: DataFrame,
    prices: DataFrame,
    as_of: datetime | None = None,
    counted: bool = False,
) -> DataFrame:
    """Reset every stock's first and last data dates and recompute them from ``prices`` with :func:`extend_date_ranges`."""
    null_date = F.lit(None).cast("date")
    return extend_date_ranges(
        stocks.withColumns({"first_data_date": null_date, "last_data_date": null_date}),
        prices,
        as_of,
        counted,
    )


def mark_all_stale(stocks: DataFrame) -> DataFrame:
    """Mark every stock's indicators as stale from its first data date, as required for a new store."""
    return stocks.withColumn("stale_from", F.col("first_data_date"))


def mark_stale(stocks: DataFrame, changed_bars: DataFrame) -> DataFrame:
    """Move each stock's ``stale_from`` back to its earliest date in ``changed_bars``."""
    earliest_changes = changed_bars.groupBy("stock_id").agg(
        F.min("date").alias("_earliest")
    )
    updated = stocks.join(earliest_changes, "stock_id", "left").withColumn(
        "stale_from", F.least("stale_from", "_earliest")
    )
    return updated.select(stocks.columns)


def find_new_bars(
    stored: DataFrame,
    incoming: DataFrame,
    order_by: Sequence[str],
    estimated_rows: int = 0,
) -> DataFrame:
    """Return the incoming bars not yet stored, deduplicated to the first row per symbol and date by ``order_by``.

    If ``estimated_rows``, the approximate combined row count, is given, both sides are repartitioned so that the
    size of each join task stays bounded.
    """
    join_keys = ["symbol", "date"]
    deduplicated = top_n_per_group(
        incoming, join_keys, [F.col(name) for name in order_by], 1, "_choice"
    ).drop("_choice")
    stored_keys = stored.select(*join_keys, F.lit(True).alias("_known"))
    if estimated_rows:
        deduplicated = repartition_by_size(deduplicated, estimated_rows, *join_keys)
        stored_keys = repartition_by_size(stored_keys, estimated_rows, *join_keys)
    # Use a left join and a filter, because the optimizer would push an anti join below the repartition.
    return (
        deduplicated.join(stored_keys, join_keys, "left")
        .filter(F.isnull("_known"))
        .drop("_known")
    )


def find_changed_bars(stored: DataFrame, incoming: DataFrame) -> DataFrame:
    """Return the incoming rows that are new or differ from the stored row in any shared column."""
    join_keys = ["symbol", "date"]
    shared_values = F.struct(
        *(name for name in incoming.columns if name in stored.columns)
    )
    joined = incoming.join(
        stored.select(*join_keys, shared_values.alias("_stored")), join_keys, "left"
    )
    return joined.filter(~shared_values.eqNullSafe(F.col("_stored"))).drop("_stored")


def repartition_by_bucket_slice(
    prices: DataFrame, buckets: BucketSpec, num_slices: int
) -> DataFrame:
    """Split each bucket into ``num_slices`` partitions by month, so each month of a bucket is still written as one file."""
    return buckets.split(prices, num_slices, F.year("date") * 12 + F.month("date"))


def upsert_rows(
    stored: DataFrame,
    incoming: DataFrame,
    buckets: BucketSpec,
    insert_only_columns: Sequence[str] = (),
    num_slices: int = 1,
) -> DataFrame:
    """Upsert ``incoming``, which must be unique per key, into ``stored``.

    Incoming values, including nulls, overwrite stored ones. Existing rows keep their ``insert_only_columns`` and any
    columns missing from ``incoming``. If ``stored`` is already bucketed by ``buckets``, only the incoming rows are
    shuffled. If ``num_slices`` is greater than 1, both sides are shuffled and the result is partitioned by
    :func:`repartition_by_bucket_slice`.
    """
    value_columns = stored.drop(*PRICE_KEY).columns
    shared_columns = [name for name in value_columns if name in incoming.columns]
    old_columns = [*PRICE_KEY, F.struct(*value_columns).alias("_old")]
    new_columns = [*PRICE_KEY, F.struct(*shared_columns).alias("_new")]
    aggregations = [F.max(side).alias(side) for side in ("_old", "_new")]
    if num_slices > 1:
        unioned = stored.select(old_columns).unionByName(
            incoming.select(new_columns), allowMissingColumns=True
        )
        merged = (
            repartition_by_bucket_slice(unioned, buckets, num_slices)
            .groupBy(*PRICE_KEY, "_slice")
            .agg(*aggregations)
        )
    else:
        merged = buckets.merge(
            [
                buckets.arrange(stored).select(old_columns),
                buckets.arrange(incoming).select(new_columns),
            ],
            *aggregations,
        )

    def build_merge_expr(name: str) -> str:
        preferred, fallback = (
            ("_old", "_new") if name in insert_only_columns else ("_new", "_old")
        )
        return (
            f"if({preferred} IS NULL, {fallback}.`{name}`, {preferred}.`{name}`)"
            if name in shared_columns
            else f"_old.`{name}`"
        )

    return merged.selectExpr(
        *(
            name if name in PRICE_KEY else f"{build_merge_expr(name)} AS `{name}`"
            for name in stored.columns
        )
    )


def upsert_prices(
    stored: DataFrame,
    incoming: DataFrame,
    buckets: BucketSpec,
    version: int,
    as_of: datetime,
    num_slices: int = 1,
) -> DataFrame:
    """Upsert a load with :func:`upsert_rows`, setting audit columns on written rows. Existing rows keep their ``price_id``."""
    on_write = {
        "updated_at": timestamp_ntz_literal(as_of),
        "written_in": F.lit(version),
        "month": F.trunc("date", "month"),
    }
    on_insert = {
        "created_at": timestamp_ntz_literal(as_of),
        "inserted_in": F.lit(version),
    }
    return upsert_rows(
        stored,
        incoming.withColumns(on_write | on_insert),
        buckets,
        ["price_id", *on_insert],
        num_slices,
    )


def apply_price_repairs(
    stored: DataFrame, invalid_rows: DataFrame, version: int, as_of: datetime
) -> DataFrame:
    """Apply ``invalid_rows`` to ``stored``, updating the rows that have a ``replacement`` and deleting those that do not."""
    repairs = invalid_rows.select(
        *PRICE_KEY, "replacement", F.lit(True).alias("_faulty")
    )
    has_replacement = F.isnotnull("replacement")
    new_values = {
        name: F.col("replacement")[name]
        for name in invalid_rows.schema["replacement"].dataType.names
    }
    new_values |= {
        "updated_at": timestamp_ntz_literal(as_of),
        "written_in": F.lit(version),
    }
    retained_rows = stored.join(repairs, PRICE_KEY, "left").filter(
        F.isnull("_faulty") | has_replacement
    )
    updates = {
        name: F.when(has_replacement, value).otherwise(F.col(name))
        for name, value in new_values.items()
    }
    return retained_rows.withColumns(updates).select(stored.columns)


def last_bars(prices: DataFrame) -> DataFrame:
    """Return the key and value columns of each stock's latest :data:`RECENT_BAR_COUNT` bars."""
    return last_n_bars(
        prices.select(*PRICE_KEY, *VALUE_COLUMNS), RECENT_BAR_COUNT, "stock_id"
    ).drop("recency")


def merge_last_bars(
    recent_bars: DataFrame, incoming: DataFrame, buckets: BucketSpec
) -> DataFrame:
    """Incrementally update :func:`last_bars` with a load. Loads never delete rows, so older bars are not needed."""
    return last_bars(
        upsert_rows(recent_bars.select(*PRICE_KEY, *VALUE_COLUMNS), incoming, buckets)
    )

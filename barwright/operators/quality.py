"""Audits of a raw feed: gaps, disorder, corrections and disagreement with the store."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from barwright.functions.finance import has_distinct_values
from barwright.functions.numeric import TICKS, finite
from barwright.functions.text import concat_matching_names, normalize_name
from barwright.functions.windows import TimeSeriesWindow
from barwright.operators.cleaning import dedupe_bars
from barwright.operators.constraints import any_null, close_out_of_range, high_below_low
from barwright.runtime import materialize
from barwright.schemas import PRICE_COLUMNS, VALUE_COLUMNS

BAR_KEY = ["symbol", "date"]


def _days_missing_after() -> Column:
    return F.datediff(TimeSeriesWindow("symbol").lead("date"), "date") - 1


def missing_dates(bars: DataFrame) -> DataFrame:
    """Each calendar day without a bar between a symbol's first and last, with the length of its gap."""
    gaps = (
        bars.select(BAR_KEY)
        .distinct()
        .withColumn("gap_days", _days_missing_after())
        .filter(F.col("gap_days") > 0)
    )
    days = gaps.withColumn("day", F.explode(F.sequence(F.lit(1), "gap_days")))
    return days.select(
        "symbol", F.date_add("date", "day").alias("missing_date"), "gap_days"
    )


def count_dates_per_symbol(raw: DataFrame) -> DataFrame:
    """The number of distinct ``bar_dates`` of each normalized symbol, under all its spellings.

    A month's days are the bits of one integer, so only one small row per symbol and month is shuffled.
    """
    day_bit = F.expr("shiftleft(1L, dayofmonth(date))")
    months = raw.groupBy("symbol", F.trunc("date", "month").alias("month")).agg(
        F.bit_or(day_bit).alias("days")
    )
    normalized = months.withColumn("symbol", normalize_name(F.col("symbol")))
    merged = normalized.groupBy("symbol", "month").agg(F.bit_or("days").alias("days"))
    return merged.groupBy("symbol").agg(F.sum(F.bit_count("days")).alias("bar_dates"))


def out_of_order_counts(raw: DataFrame) -> DataFrame:
    """Per symbol, the distinct deliveries that arrived after one with a later date. Orderly symbols give no row.

    A delivery is late exactly if it follows the first arrival of any later date. That needs one row per date,
    so a symbol's deliveries are never sorted together.
    """
    later_dates = (
        Window.partitionBy("symbol")
        .orderBy(F.desc("date"))
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    overtaken = (
        raw.groupBy(BAR_KEY)
        .agg(
            F.min("ingest_seq").alias("first_seq"),
            F.max("ingest_seq").alias("last_seq"),
        )
        .withColumn("overtaken_at", F.min("first_seq").over(later_dates))
        .filter(F.col("last_seq") > F.col("overtaken_at"))
    )
    late = raw.join(overtaken, BAR_KEY).filter(
        F.col("ingest_seq") > F.col("overtaken_at")
    )
    return late.groupBy("symbol").agg(
        F.count_distinct("ingest_seq").alias("out_of_order_rows")
    )


def build_quality_report(raw: DataFrame) -> DataFrame:
    """One row per symbol that counts its deliveries, and the gaps and flaws among its latest bars."""
    profile = (
        dedupe_bars(raw)
        .withColumn("gap", F.coalesce(_days_missing_after(), F.lit(0)).cast("long"))
        .groupBy("symbol")
        .agg(
            F.sum(F.col("removed") + 1).alias("raw_rows"),
            F.count("*").alias("bar_count"),
            F.sum("gap").alias("missing_days"),
            F.max("gap").alias("longest_gap"),
            F.count_if(any_null(PRICE_COLUMNS)).alias("null_price_bars"),
            F.count_if(F.isnull("volume")).alias("null_volume_bars"),
            F.count_if(high_below_low() | close_out_of_range()).alias(
                "inconsistent_bars"
            ),
        )
    )
    report = profile.join(out_of_order_counts(raw), "symbol", "left").fillna(
        0, ["out_of_order_rows"]
    )
    return report.select(
        "symbol",
        "raw_rows",
        "out_of_order_rows",
        *profile.drop("symbol", "raw_rows").columns,
    )


def find_bar_revisions(raw: DataFrame, slice_bits: int = 20) -> DataFrame:
    """Every delivery that changed a bar's close, numbered within its symbol and date.

    Most bars never change and are set aside first. One of the others may be delivered any number of times, so its
    deliveries are compared within slices of ``2 ** slice_bits`` sequence numbers. One summary per slice then hands
    the last close and the number of revisions on to the next slice.
    """
    slices = [*BAR_KEY, "slice"]
    in_slice = Window.partitionBy(slices).orderBy("ingest_seq")
    new, old = F.col("new_close"), F.col("old_close")
    closes = raw.select(
        *BAR_KEY, "ingest_seq", "fetched_at", finite(F.col("close")).alias("new_close")
    )
    revised = (
        closes.groupBy(BAR_KEY)
        .agg(has_distinct_values(new).alias("is_revised"))
        .filter("is_revised")
        .select(BAR_KEY)
    )
    # Rows are made distinct as structs. Otherwise the join's partitioning would be kept, and with it each bar whole.
    steps = (
        closes.filter(new.isNotNull())
        .join(materialize(revised), BAR_KEY, "left_semi")
        .select(F.struct("*").alias("delivery"))
        .distinct()
        .select("delivery.*")
        .withColumn("slice", F.shiftright("ingest_seq", slice_bits))
        .withColumn("old_close", F.lag(new).over(in_slice))
        .filter(~new.eqNullSafe(old))
    )

    across = Window.partitionBy(BAR_KEY).orderBy("slice")
    made = F.col("changes") + F.when(
        F.col("first_close") != F.col("carried_close"), 1
    ).otherwise(0)
    handover = (
        steps.groupBy(slices)
        .agg(
            F.min_by(new, "ingest_seq").alias("first_close"),
            F.max_by(new, "ingest_seq").alias("last_close"),
            F.count(old).alias("changes"),
        )
        .withColumn("carried_close", F.lag("last_close").over(across))
        .select(
            *slices, "carried_close", (F.sum(made).over(across) - made).alias("earlier")
        )
        .filter(F.isnotnull("carried_close"))
    )

    return (
        steps.join(handover, slices, "left")
        .withColumn("old_close", F.coalesce(old, "carried_close"))
        .filter(new != old)
        .withColumn(
            "revision", F.coalesce("earlier", F.lit(0)) + F.row_number().over(in_slice)
        )
        .withColumn("days_late", F.datediff(F.col("fetched_at").cast("date"), "date"))
        .select(
            *BAR_KEY,
            "revision",
            "ingest_seq",
            "fetched_at",
            "old_close",
            "new_close",
            "days_late",
        )
    )


def reconcile(feed: DataFrame, stored: DataFrame) -> DataFrame:
    """The bars that only the feed or only the store has, or on which they disagree by more than half a tick."""

    def side(bars: DataFrame, name: str) -> DataFrame:
        return bars.select(*BAR_KEY, F.struct(*VALUE_COLUMNS).alias(name))

    def price_differs(name: str) -> Column:
        ticks = TICKS.read(f"stored.{name}")
        return ~F.col(f"feed.{name}").between(
            TICKS.price(ticks * 2 - 1, 2), TICKS.price(ticks * 2 + 1, 2)
        )

    differing = concat_matching_names(
        {name: price_differs(name) for name in PRICE_COLUMNS}
        | {"volume": F.col("feed.volume") != F.col("stored.volume")}
    )
    issue = (
        F.when(F.isnull("stored"), "not_stored")
        .when(F.isnull("feed"), "not_in_feed")
        .when(F.isnotnull("differing_columns"), "differs")
    )
    return (
        side(feed, "feed")
        .join(side(stored, "stored"), BAR_KEY, "full")
        .withColumn("differing_columns", differing)
        .select(
            *BAR_KEY,
            issue.alias("issue"),
            "differing_columns",
            F.col("feed.close").alias("feed_close"),
            F.col("stored.close").alias("stored_close"),
        )
        .filter(F.isnotnull("issue"))
    )


def estimate_coverage(raw: DataFrame, sketch_bits: int = 14) -> DataFrame:
    """Per month: its rows, and estimates (standard error under 1%) of its symbols, its bars and all symbols so far.

    Only sketches of fixed size are shuffled, and the running union sees one row per calendar month.
    """
    months = raw.groupBy(F.trunc("date", "month").alias("month")).agg(
        F.count("*").alias("raw_rows"),
        F.hll_sketch_agg(F.xxhash64("symbol"), sketch_bits).alias("symbols"),
        F.hll_sketch_estimate(
            F.hll_sketch_agg(F.xxhash64(*BAR_KEY), sketch_bits)
        ).alias("bar_count"),
    )
    return months.select(
        "month",
        "raw_rows",
        F.hll_sketch_estimate("symbols").alias("symbol_count"),
        "bar_count",
        F.hll_sketch_estimate(
            F.hll_union_agg("symbols").over(Window.orderBy("month"))
        ).alias("symbols_so_far"),
    )

"""Jobs that clean, enrich and audit the raw bar feed."""

from pyspark.sql import DataFrame, SparkSession

from barwright.operators import cleaning, quality
from barwright.runtime import output_dir
from barwright.schemas import VALUE_COLUMNS
from barwright.settings import DEFAULTS, Settings
from barwright.sources import csv_files, sinks
from barwright.sources.tables import MarketData


def dedupe_bars(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return the latest ingested bar for each symbol and date, with the number of duplicates removed."""
    return cleaning.dedupe_bars(MarketData(spark, data_dir, settings).table("raw_bars"))


def missing_dates(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return the calendar days, including weekends, that are missing from each symbol's history."""
    return quality.missing_dates(
        MarketData(spark, data_dir, settings).table("raw_bars")
    )


def outlier_bounds(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return the bounds used to cap each symbol's close and volume, with the number of outliers."""
    return cleaning.outlier_bounds(
        cleaning.fill_missing(dedupe_bars(spark, data_dir, settings))
    )


def clean_bars(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Deduplicate the feed, fill missing values, cap outliers and repair inconsistent OHLC prices."""
    return cleaning.clean_bars(
        MarketData(spark, data_dir, settings).table_as_written("raw_bars")
    )


def cleaning_audit(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return every value changed by each cleaning step: filling missing values, capping outliers and repairing prices."""
    return cleaning.cleaning_audit(dedupe_bars(spark, data_dir, settings))


def enrich_bars(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Run the transform job: clean the bars and add all 25 indicators.

    Writes the result as Parquet to ``enriched_bars`` and as per-symbol CSV to ``processed``.
    """
    output_path = output_dir(spark, settings)
    raw_bars = MarketData(spark, data_dir, settings).table_as_written("raw_bars")
    enriched = sinks.write_table(
        cleaning.enrich(
            cleaning.clean_bars(raw_bars, size=raw_bars.count()), settings.as_of
        ),
        f"{output_path}/enriched_bars",
    )
    csv_files.write_symbol_csv(enriched, f"{output_path}/processed", clustered=True)
    return enriched


def trailing_years(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS, years: int = 5
) -> DataFrame:
    """Return the historical extract: each symbol's deduplicated bars for the past ``years`` years."""
    bars = dedupe_bars(spark, data_dir, settings)
    return cleaning.trailing_years(bars, settings.today, years).select(
        "symbol", "date", *VALUE_COLUMNS
    )


def data_quality_report(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Report duplicates, out-of-order rows, date gaps, missing values and inconsistent prices for each symbol."""
    return quality.build_quality_report(
        MarketData(spark, data_dir, settings).table("raw_bars")
    )


def bar_revisions(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return the audit trail of corrections: every ingested record that changed a bar's close."""
    return quality.find_bar_revisions(
        MarketData(spark, data_dir, settings).table("raw_bars")
    )


def store_reconciliation(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Reconcile the feed against the price store and return the missing or mismatched bars."""
    data = MarketData(spark, data_dir, settings)
    return quality.reconcile(
        cleaning.dedupe_bars(data.table("raw_bars")), data.with_symbol(data.prices)
    )


def approx_feed_coverage(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return approximate distinct counts of symbols and bars in the feed, by month and cumulatively."""
    return quality.estimate_coverage(
        MarketData(spark, data_dir, settings).table("raw_bars")
    )

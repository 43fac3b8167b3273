"""Parameters shared by all jobs."""

from dataclasses import dataclass
from datetime import date, datetime


@dataclass(frozen=True)
class Settings:
    """Configuration for a run. Jobs never read the system clock, so every run is reproducible.

    Attributes:
        as_of: Logical timestamp of the run. Determines "today", the current year and the names of output reports.
        report_start: Start date of the period reports. Its year is the report year.
        chart_start: Start date of the chart data.
        analysis_start, analysis_end: Inclusive date range of the bars that the risk and watchlist jobs analyze. The
            first bar's return is still based on the previous close.
        market_symbol: Symbol of the benchmark index.
        risk_free_rate: Annual rate, as a fraction.
        target_return: Minimum acceptable return for the Sortino ratio, as a fraction.
        return_unit: Unit in which risk metrics interpret daily returns: ``percent``, ``fraction`` or ``auto``.
        gap_fill: How to handle a watchlist member's missing return: forward-fill it (``ffill``), use ``zero``, or
            ``drop`` that date for the whole watchlist.
        symbols: Restricts the analytics to these stocks; empty means all stocks. The index and the latest date
            still come from the whole market, whereas ranks and market totals cover only the selected stocks.
        landing_dir: Landing directory of JSON and CSV files, read instead of the payload and file tables.
        store_dir: Price store that loads write to and analytics read from. If unset, analytics read the ``stocks``
            and ``daily_prices`` tables in the data directory and loads create a store in the output directory.
        output_dir: Directory for job output. If unset, each run uses a new directory under ``spark.checkpoint.dir``.
        files_per_batch: Maximum number of input files per streaming micro-batch. If unset, reads all available files.
        buckets: Number of stock buckets for each month of a new store and for the per-symbol tables of a new stream.
            If unset, each bucket holds up to about 20,000 stocks, or about a million bars for full histories.
        grace_days: Retention period, in 24-hour days, during which superseded copies of stored prices stay readable.
    """

    as_of: datetime = datetime(2026, 2, 25, 20, 0)
    report_start: date = date(2025, 1, 1)
    chart_start: date = date(2023, 1, 1)
    analysis_start: date | None = None
    analysis_end: date | None = None
    market_symbol: str = "MKT.IDX"
    risk_free_rate: float = 0.02
    target_return: float = 0.0
    return_unit: str = "auto"
    gap_fill: str = "ffill"
    symbols: tuple[str, ...] = ()
    landing_dir: str | None = None
    store_dir: str | None = None
    output_dir: str | None = None
    files_per_batch: int | None = None
    buckets: int | None = None
    grace_days: int = 7

    @property
    def today(self) -> date:
        return self.as_of.date()

    @property
    def stamp(self) -> str:
        """The run timestamp, formatted for use in directory names."""
        return self.as_of.strftime("%Y%m%d_%H%M%S")


DEFAULTS = Settings()

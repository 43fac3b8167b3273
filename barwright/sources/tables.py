"""Access to the input tables of a run."""

from collections.abc import Callable, Sequence
from dataclasses import replace
from datetime import date, timedelta
from functools import cached_property

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from barwright.functions.text import normalize_sector_name
from barwright.operators.history import last_n_bars, with_previous_close
from barwright.operators.maintenance import RECENT_BAR_COUNT
from barwright.runtime import scratch_table
from barwright.schemas import TABLES, VALUE_COLUMNS
from barwright.settings import DEFAULTS, Settings
from barwright.sources import csv_files, landing
from barwright.sources.filesystem import Folder
from barwright.sources.store import (
    PriceStore,
    SeedTables,
    suggest_bucket_count,
    filter_date_range,
)

# Key of a stored price series. Jobs compute on this key and join the symbol last: shuffled rows are narrower, and a
# dimension too large to broadcast can reuse the partitioning from the window functions.
STOCK_ID_COLUMN = "stock_id"

# Micro-batches touch few symbols, so streaming tables use more buckets than a bulk-loaded store.
MIN_STREAM_BUCKETS = 16


class MarketData:
    """Reads ``<data_dir>/<table>.parquet`` (a file or a directory) using the declared schemas.

    Settings can redirect some tables to a landing directory or a price store.
    """

    def __init__(
        self, spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
    ):
        self.spark = spark
        self.data_dir = str(data_dir).rstrip("/")
        self.settings = settings

    def _is_landed(self, name: str) -> bool:
        return bool(self.settings.landing_dir) and name in landing.FILE_PATTERNS

    def _has(self, name: str) -> bool:
        return bool(Folder(self.spark, self.data_dir).glob(f"{name}.parquet"))

    def table(self, name: str) -> DataFrame:
        if self._is_landed(name):
            return landing.read_landed(self.spark.read, self.settings.landing_dir, name)
        return self.spark.read.schema(TABLES[name]).parquet(
            f"{self.data_dir}/{name}.parquet"
        )

    def table_as_written(self, name: str) -> DataFrame:
        """Read a table with its inferred schema. The declared schema would fill missing columns with nulls."""
        return self.spark.read.parquet(f"{self.data_dir}/{name}.parquet")

    def pending_bars(
        self, columns: Sequence[str] = VALUE_COLUMNS, for_store: bool = False
    ) -> DataFrame:
        """Return the rows of the CSV files waiting to be loaded, parsed by :func:`csv_files.parse_bars`."""
        if self._is_landed("processed_files"):
            return csv_files.parse_landed_bars(
                self.spark, self.settings.landing_dir, columns, for_store
            )
        # A store load sorts all of a task's lines into accepted and rejected rows, so balance the tasks by lines.
        get_pending = (
            csv_files.spread_by_lines if for_store else csv_files.pending_files
        )
        return csv_files.parse_bars(
            get_pending(self.table("processed_files")), columns, for_store
        )

    def stream(self, name: str, ignore_file_limit: bool = False) -> DataFrame:
        """Read a table as a file stream. With ``ignore_file_limit``, a micro-batch takes all available files."""
        reader = self.spark.readStream
        if self.settings.files_per_batch and not ignore_file_limit:
            reader = reader.option("maxFilesPerTrigger", self.settings.files_per_batch)
        if self._is_landed(name):
            return landing.read_landed(reader, self.settings.landing_dir, name)
        if not self._has(name):
            raise FileNotFoundError(f"There is no table {name} in {self.data_dir}")
        # The file source only accepts directories and globs; a single-name glob also matches a single file.
        return reader.schema(TABLES[name]).parquet(
            f"{self.data_dir}/{{{name}.parquet}}"
        )

    def open_store(self, output_dir: str) -> PriceStore:
        """Open the target price store. A new store is seeded from ``stocks`` and ``daily_prices``, if present."""
        has_tables = self._has("stocks") or self._has("daily_prices")
        seed = (
            SeedTables(self.table("stocks"), self.table("daily_prices"))
            if has_tables
            else None
        )
        root = self.settings.store_dir or f"{output_dir}/store"
        return PriceStore(self.spark, root, seed, self.settings.buckets)

    @cached_property
    def stream_buckets(self) -> int:
        """The bucket count for the tables of a new stream."""
        if self.settings.buckets:
            return self.settings.buckets
        return max(
            suggest_bucket_count(
                self.table("stocks").count() if self._has("stocks") else 0
            ),
            MIN_STREAM_BUCKETS,
        )

    @cached_property
    def history_buckets(self) -> int:
        """Like :attr:`stream_buckets`, but for full feed history tables, where one task sorts an entire bucket."""
        if self.settings.buckets or not self._has("raw_bars"):
            return self.stream_buckets
        return max(
            self.stream_buckets,
            suggest_bucket_count(stocks=0, bars=self.table("raw_bars").count()),
        )

    def update_stocks(
        self, output_dir: str, update: Callable[[DataFrame], DataFrame]
    ) -> tuple[DataFrame, DataFrame]:
        """Apply ``update`` to the stock dimension, write it, and return the before and after snapshots.

        Uses the dimension of the configured store. Without a store, the dimension is saved separately under
        ``dimension`` and seeded from the ``stocks`` table.
        """
        store = self.store or PriceStore(self.spark, f"{output_dir}/dimension")
        before_df = store.stocks() if store.exists() else self.table("stocks")
        return before_df, store.replace_stocks(update(before_df))

    @cached_property
    def store(self) -> PriceStore | None:
        """The configured price store, if any. Analytics jobs read it instead of ``stocks`` and ``daily_prices``."""
        if not self.settings.store_dir:
            return None
        store = PriceStore(self.spark, self.settings.store_dir)
        if not store.exists():
            raise FileNotFoundError(
                f"There is no price store at {self.settings.store_dir}"
            )
        return store

    @cached_property
    def whole_market(self) -> "MarketData":
        """The same data without the symbol filter."""
        unfiltered_settings = replace(self.settings, symbols=())
        return (
            MarketData(self.spark, self.data_dir, unfiltered_settings)
            if self.settings.symbols
            else self
        )

    def chosen(self, df: DataFrame) -> DataFrame:
        """Filter ``df`` to the configured symbols, if any."""
        return (
            df.filter(F.col("symbol").isin(*self.settings.symbols))
            if self.settings.symbols
            else df
        )

    @cached_property
    def stocks(self) -> DataFrame:
        return self.chosen(self.store.stocks() if self.store else self.table("stocks"))

    @property
    def symbols(self) -> DataFrame:
        return self.stocks.select(STOCK_ID_COLUMN, "symbol")

    @property
    def sectors(self) -> DataFrame:
        return self.stocks.select(
            STOCK_ID_COLUMN,
            normalize_sector_name(F.col("sector")).alias("sector"),
            "market_cap",
        )

    def _as_bars(self, prices: DataFrame) -> DataFrame:
        bars = prices.select(STOCK_ID_COLUMN, "date", *VALUE_COLUMNS)
        return (
            bars.join(self.stocks, STOCK_ID_COLUMN, "left_semi")
            if self.settings.symbols
            else bars
        )

    def prices_between(
        self, start: date | None = None, end: date | None = None
    ) -> DataFrame:
        """Return the stored bars in an inclusive date range, keyed by :data:`STOCK_ID_COLUMN` and ``date``."""
        if self.store:
            return self._as_bars(self.store.prices(start, end))
        return self._as_bars(filter_date_range(self.table("daily_prices"), start, end))

    def prices_covering(
        self, date_ranges: DataFrame, start: date | None, end: date
    ) -> DataFrame:
        """Like :meth:`prices_between`, but prune store partitions that overlap no row of ``date_ranges``.

        ``date_ranges`` must have the columns :data:`STOCK_ID_COLUMN`, ``start_date`` and ``end_date``.
        """
        if self.store:
            return self._as_bars(
                filter_date_range(self.store.prices_covering(date_ranges), start, end)
            )
        return self.prices_between(start, end)

    def months_between(self, start: date, end: date) -> list[date]:
        """Return the first day of each month that may contain bars in the date range."""
        if self.store:
            return [
                month
                for month in self.store.months()
                if start.replace(day=1) <= month <= end
            ]
        months = (
            self.prices_between(start, end).select(F.trunc("date", "month")).distinct()
        )
        return sorted(month for (month,) in months.collect())

    def latest_date(self) -> date:
        """Return the latest bar date across all symbols, or today if there are no bars."""
        latest = (
            self.store.latest_date()
            if self.store
            else self.whole_market.prices.select(F.max("date")).first()[0]
        )
        return latest or self.settings.today

    def last_prices(self, count: int) -> DataFrame:
        """Return at least the last ``count`` bars per stock. A store serves small counts without scanning months."""
        return (
            self._as_bars(self.store.last_bars())
            if self.store and count <= RECENT_BAR_COUNT
            else self.prices
        )

    def prices_since(
        self,
        start: date,
        warm_up_bars: int,
        stocks: DataFrame | None = None,
        end: date | None = None,
    ) -> DataFrame:
        """Return the bars from ``start`` on, plus at least ``warm_up_bars`` earlier ones of any age to fill windows.

        This applies to the given ``stocks``, or by default to all stocks with a bar on or after ``start``. For a recent
        start, a store's recent bars are enough. Otherwise a lookback of a few weeks covers actively traded stocks, and
        older history is read only for the rest; a store scans only the partitions that can contain their bars.
        """
        if (
            self.store
            and (count := max((self.latest_date() - start).days + 1, 0) + warm_up_bars)
            <= RECENT_BAR_COUNT
        ):
            recent = filter_date_range(self.last_prices(count), None, end)
            return (
                recent
                if stocks is None
                else recent.join(
                    stocks.select(STOCK_ID_COLUMN), STOCK_ID_COLUMN, "left_semi"
                )
            )

        lookback = timedelta(days=2 * warm_up_bars + 7)
        cutoff = max(start, date.min + 2 * lookback) - lookback
        bars = self.prices_between(cutoff, end)
        if stocks is None:
            stocks = bars.filter(F.col("date") >= start)
        else:
            bars = bars.join(
                stocks.select(STOCK_ID_COLUMN), STOCK_ID_COLUMN, "left_semi"
            )
        warmed_up = (
            bars.filter(F.col("date") < start)
            .groupBy(STOCK_ID_COLUMN)
            .count()
            .filter(F.col("count") >= warm_up_bars)
        )
        sparse_stocks = (
            stocks.select(STOCK_ID_COLUMN)
            .distinct()
            .join(warmed_up, STOCK_ID_COLUMN, "left_anti")
        )

        history_end = min(cutoff - timedelta(days=1), end or date.max)
        if self.store:
            bounds = {
                "start_date": F.col("first_data_date"),
                "end_date": F.least("last_data_date", F.lit(history_end)),
            }
            date_ranges = self.stocks.filter(
                F.col("first_data_date") <= history_end
            ).withColumns(bounds)
            sparse_stocks = sparse_stocks.join(
                date_ranges.select(STOCK_ID_COLUMN, *bounds), STOCK_ID_COLUMN
            )
        # Materialize for accurate size statistics, so a small set of stocks filters the history before any shuffle.
        sparse_stocks = scratch_table(sparse_stocks)
        history = self.prices_covering(sparse_stocks, None, history_end).join(
            sparse_stocks, STOCK_ID_COLUMN, "left_semi"
        )
        return bars.unionByName(
            last_n_bars(history, warm_up_bars, STOCK_ID_COLUMN).select(bars.columns)
        )

    @cached_property
    def prices(self) -> DataFrame:
        return self.prices_between()

    @property
    def listed_prices(self) -> DataFrame:
        """:attr:`prices` excluding stocks missing from the dimension, for cross-stock calculations."""
        return self.prices.join(self.stocks, STOCK_ID_COLUMN, "left_semi")

    @cached_property
    def analyzed_prices(self) -> DataFrame:
        """The bars in the analysis date range. Includes ``previous_close`` if a start date is set."""
        start = self.settings.analysis_start
        end = self.settings.analysis_end
        if not start:
            return self.prices_between(None, end)
        return filter_date_range(
            with_previous_close(self.prices_since(start, 1, end=end), STOCK_ID_COLUMN),
            start,
            end,
        )

    def symbols_in(self, df: DataFrame) -> DataFrame:
        """Return :data:`STOCK_ID_COLUMN` and ``symbol`` for each stock whose symbol appears in ``df``."""
        return self.symbols.join(df.select("symbol").distinct(), "symbol", "left_semi")

    def with_symbol(self, df: DataFrame, *columns: Column | str) -> DataFrame:
        """Replace the stock ID with ``symbol``, followed by ``columns`` (default: the rest). Drops unmatched rows."""
        return df.join(self.symbols, STOCK_ID_COLUMN).select(
            "symbol", *(columns or df.drop(STOCK_ID_COLUMN).columns)
        )

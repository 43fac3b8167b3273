"""The bucketed price store: a stock dimension, daily prices partitioned by month, and each stock's latest bars."""

import math
from collections.abc import Callable, Collection, Iterable
from dataclasses import replace
from datetime import date, datetime
from functools import partial
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from barwright.functions.text import date_array_literal
from barwright.operators import constraints, maintenance
from barwright.runtime import (
    materialize,
    write_with_metrics,
    run_concurrently,
    scratch_table,
    repartition_by_size,
    estimate_partition_count,
)
from barwright.schemas import STOCK_TABLES, STORED_PRICES, STORED_STOCKS
from barwright.sources.bucketed import BucketSpec
from barwright.sources.series_table import SeriesTable
from barwright.sources.sinks import ACCEPTED, QUARANTINED, write_screened
from barwright.sources.versioned import (
    Transaction,
    VersionedTables,
    get_partition_paths,
)

# One month for this many stocks is a file of about 400,000 bars, which is the minimum a load has to rewrite.
STOCKS_PER_BUCKET = 20_000

# A single task sorts all bars in a bucket, at up to 1 KB each, so longer histories mean fewer stocks per bucket.
BARS_PER_BUCKET = 1_000_000

# Each bucket maps to one task, so even a small store needs a few for parallelism. The maximum is Spark's limit.
_FEWEST_BUCKETS, _MOST_BUCKETS = 4, 100_000

_QUARANTINE_SCHEMA = """
    symbol string, stock_id bigint, price_id bigint, date date, open decimal(12,4), high decimal(12,4),
    low decimal(12,4), close decimal(12,4), volume bigint, source_id bigint, reason string,
    version int, outcome string"""


class SeedTables(NamedTuple):
    """Existing tables used to bootstrap a new store."""

    stocks: DataFrame
    prices: DataFrame


def filter_date_range(
    df: DataFrame, start: date | None, end: date | None, column: str = "date"
) -> DataFrame:
    """Filter rows to an inclusive date range. A bound of ``None`` leaves that side open."""
    df = df.filter(F.col(column) >= start) if start else df
    return df.filter(F.col(column) <= end) if end else df


def load_action(version: int) -> Column:
    """Classify a stored row as ``inserted``, ``updated`` or ``kept`` by the load that committed ``version``."""
    return (
        F.when(F.col("inserted_in") == version, "inserted")
        .when(F.col("written_in") == version, "updated")
        .otherwise("kept")
    )


def _fractional_bucket_count(stocks: int, bars: int) -> float:
    return max(stocks / STOCKS_PER_BUCKET, bars / BARS_PER_BUCKET)


def suggest_bucket_count(stocks: int, bars: int = 0) -> int:
    """Return a count that keeps buckets at their target size, so tasks and small loads do not grow with the store."""
    return min(
        max(math.ceil(_fractional_bucket_count(stocks, bars)), _FEWEST_BUCKETS),
        _MOST_BUCKETS,
    )


def _slices_per_bucket(buckets: BucketSpec, bars: int) -> int:
    """Return the number of tasks per bucket for a full shuffle of a store with this many ``bars``."""
    return math.ceil(estimate_partition_count(bars) / buckets.count)


def months_in_range(months: Iterable[date]) -> Column:
    """Return an array of the ``months`` that overlap each row's ``start_date`` to ``end_date`` range."""
    return F.filter(
        date_array_literal(months),
        lambda month: month.between(F.trunc("start_date", "month"), F.col("end_date")),
    )


def _parse_partition_month(part: str) -> date:
    return date.fromisoformat(part.partition("/")[0].removeprefix("month="))


def _get_bucket_partitions(partitions: Iterable[str]) -> set[str]:
    return {part.partition("/")[2] for part in partitions}


def _cast_to_stocks_schema(stocks: DataFrame) -> DataFrame:
    return stocks.to(StructType.fromDDL(STORED_STOCKS))


def _to_seed_prices(prices: DataFrame) -> DataFrame:
    """Convert prices that predate the store to the stored schema, marking them as written by version 0."""
    versioned_prices = prices.withColumns(
        {
            "inserted_in": F.lit(0),
            "written_in": F.lit(0),
            "month": F.trunc("date", "month"),
        }
    )
    return versioned_prices.to(StructType.fromDDL(STORED_PRICES))


def _filter_known_stock_prices(seed: SeedTables, bars: int) -> DataFrame:
    """Return the seed's prices, excluding unknown stocks. ``bars`` is the seed's row count, used to size partitions."""
    if estimate_partition_count(bars) == 1:
        return seed.prices.join(seed.stocks, "stock_id", "left_semi")
    # Use an inner join because the optimizer would push a semi join below the repartition.
    return repartition_by_size(seed.prices, bars, "stock_id").join(
        seed.stocks.select("stock_id").distinct(), "stock_id"
    )


def _update_max_note(txn: Transaction, key: str, value: int | str | None) -> None:
    if value is not None:
        txn.notes[key] = max(value, txn.notes.get(key, value))


class PriceStore:
    """Stocks and prices under one root path, keyed by ``symbol`` and ``(stock_id, date)`` respectively.

    All tables are bucketed identically on ``stock_id``, so per-stock windows, joins between the tables and the stored
    side of a load need no shuffle. If ``buckets`` is given, only :meth:`resize` changes the bucket count. Otherwise
    it scales with the data: a load that could grow buckets beyond twice their target size rebuckets the store.

    A load updates all tables in one commit. It rewrites only the price partitions (one month of one bucket) that it
    has bars for, and only its own stocks' rows in the other tables. Loads are idempotent: a rerun leaves the same bars
    and IDs, and a load whose ``label`` is already committed is skipped.

    If the store does not exist yet, the first load merges into the ``seed``, so those tables are written once instead
    of being copied first. A load validates only its incoming bars: the seed's stocks keep their prices unvalidated.
    """

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        seed: SeedTables | None = None,
        buckets: int | None = None,
    ):
        self.spark = spark
        self.root = root
        self.tables = VersionedTables(spark, root)
        self._seed = seed
        self._wanted_buckets = buckets

    def exists(self) -> bool:
        return self.tables.latest() > 0

    def stocks(self) -> DataFrame:
        """Return the stock dimension. A stock's stored indicators may be out of date from ``stale_from`` onward."""
        return (
            _cast_to_stocks_schema(self._seed.stocks)
            if self._seed and not self.exists()
            else self._read("stocks")
        )

    def months(self) -> list[date]:
        """Return the first day of each month that has prices, in ascending order."""
        return sorted(
            set(map(_parse_partition_month, self.tables.parts("daily_prices")))
        )

    def latest_date(self) -> date | None:
        """Return the date of the latest bar, as recorded in the commit metadata."""
        iso_date = self.tables.notes().get("latest_date")
        return iso_date and date.fromisoformat(iso_date)

    def bar_count(self) -> int:
        """Return the approximate number of bars in the store or its seed. May include deleted and orphaned bars."""
        if not self.exists():
            return self._seed.prices.count() if self._seed else 0
        recorded_count = self.tables.notes().get("bar_count")
        return self.prices().count() if recorded_count is None else recorded_count

    def prices(self, start: date | None = None, end: date | None = None) -> DataFrame:
        """Return the stored prices in an inclusive date range, pruning month partitions outside it."""
        if self._seed and not self.exists():
            df = _to_seed_prices(
                _filter_known_stock_prices(self._seed, self.bar_count())
            )
        else:
            first_month = (start or date.min).replace(day=1)
            last_date = end or date.max
            partitions = self.tables.parts("daily_prices")
            df = self._prices_in(
                {
                    part
                    for part in partitions
                    if first_month <= _parse_partition_month(part) <= last_date
                }
            )
        return filter_date_range(df, start, end)

    def prices_covering(self, ranges: DataFrame) -> DataFrame:
        """Return all prices in partitions that overlap any (``stock_id``, ``start_date``, ``end_date``) in ``ranges``."""
        stock_months = ranges.withColumn(
            "date", F.explode(months_in_range(self.months()))
        )
        return self._prices_in(self._parts_with(stock_months))

    def last_bars(self, buckets: Collection[str] | None = None) -> DataFrame:
        """Return each stock's latest :data:`maintenance.RECENT_BAR_COUNT` bars, however old. No month is scanned."""
        return self._read("last_bars", buckets).filter(F.isnotnull("date"))

    def rewritten_since(
        self, after_version: int, version: int | None = None
    ) -> DataFrame:
        """Return all prices in partitions rewritten after ``after_version``, as of ``version`` (default: latest)."""
        partitions = {
            part
            for part, written_in in self.tables.parts("daily_prices", version).items()
            if written_in > after_version
        }
        return self._prices_in(partitions, version)

    def written_between(self, after_version: int, version: int) -> DataFrame:
        """Return the prices written after ``after_version``, as of ``version``."""
        return self.rewritten_since(after_version, version).filter(
            F.col("written_in") > after_version
        )

    def bars(self, start: date | None = None, end: date | None = None) -> DataFrame:
        """Return :meth:`prices` joined with each stock's symbol."""
        return self._with_symbol(self.prices(start, end))

    def quarantine(self, version: int | None = None) -> DataFrame:
        """Return the rows rejected or removed by one commit (default: all), with their ``reason`` and ``version``."""
        incoming = self.tables.read_appended("incoming", _QUARANTINE_SCHEMA, version)
        return incoming.filter(F.col("outcome") == QUARANTINED).drop("outcome")

    def accepted(self, schema: str) -> DataFrame:
        """Return the valid bars of all loads, with the load's ``version`` and the ``schema`` columns where present."""
        incoming = self.tables.read_appended(
            "incoming", f"{schema}, version int, outcome string"
        )
        return incoming.filter(F.col("outcome") == ACCEPTED).drop("outcome")

    def create(
        self, stocks: DataFrame, prices: DataFrame, check_values: bool = True
    ) -> None:
        """Create the store from existing tables, quarantining invalid prices. Does nothing if it already exists."""
        if self.exists():
            return
        # Computing the date ranges already excludes unknown stocks, so no bars are shuffled before they are counted.
        candidate_prices = _to_seed_prices(
            constraints.filter_valid_prices(prices) if check_values else prices
        )
        with self.tables.change("create") as txn:
            stocks_with_counts = maintenance.refresh_date_ranges(
                stocks, candidate_prices, counted=True
            )
            staged_stocks, bar_count = self._take_stock(
                txn, maintenance.mark_all_stale(stocks_with_counts), F.sum("bar_count")
            )
            validated = constraints.validate_stored_prices(
                repartition_by_size(prices, bar_count, "stock_id"), stocks, check_values
            )
            valid_prices = _to_seed_prices(validated.filter(F.isnull("reason")))
            invalid_prices = validated.filter(F.isnotnull("reason"))
            tables = self._first_tables(staged_stocks, valid_prices)
            buckets = self._buckets(txn.notes)
            tables["daily_prices"] = maintenance.repartition_by_bucket_slice(
                tables["daily_prices"], buckets, _slices_per_bucket(buckets, bar_count)
            )
            write_quarantine = partial(write_screened, path=txn.path("incoming"))
            _, (_, quarantine_metrics) = run_concurrently(
                self.spark,
                lambda: self._write(txn, tables, sliced=True),
                lambda: write_with_metrics(
                    invalid_prices, write_quarantine, largest_id=F.max("price_id")
                ),
            )
            _update_max_note(txn, "largest_price_id", quarantine_metrics["largest_id"])

    def replace_stocks(self, stocks: DataFrame) -> DataFrame:
        """Overwrite the stock dimension and return the committed table."""
        with self.tables.change("stocks") as txn:
            staged_stocks, _ = self._take_stock(txn, _cast_to_stocks_schema(stocks))
            self._table("stocks", txn.notes).clear(txn)
            self._write(txn, {"stocks": staged_stocks})
        return self.stocks()

    def upsert(self, bars: DataFrame, as_of: datetime, label: str | None = None) -> int:
        """Upsert bars, which must be unique per symbol and date, and return the load's version."""
        return self._load(bars, as_of, label, choose=lambda valid_bars: valid_bars)

    def upsert_changes(self, bars: DataFrame, as_of: datetime) -> int:
        """Like :meth:`upsert`, but skip unchanged bars and do not rewrite partitions that have no changes."""

        def select_changed(valid_bars: DataFrame) -> DataFrame:
            return materialize(
                maintenance.find_changed_bars(self._stored_near(valid_bars), valid_bars)
            )

        return (
            self._load(bars, as_of, None, select_changed)
            if self.exists()
            else self.upsert(bars, as_of)
        )

    def insert_absent(
        self,
        bars: DataFrame,
        as_of: datetime,
        first_by: list[str],
        label: str | None = None,
    ) -> int:
        """Insert only new bars, keeping the first valid one among duplicates, and return the load's version."""

        def select_new(valid_bars: DataFrame) -> DataFrame:
            stored_bars = self._stored_near(valid_bars)
            row_count = (
                stored_bars.count() if self.exists() else self.bar_count()
            ) + valid_bars.count()
            return scratch_table(
                maintenance.find_new_bars(stored_bars, valid_bars, first_by, row_count)
            )

        return self._load(bars, as_of, label, choose=select_new)

    def repair(self, invalid_prices: DataFrame, as_of: datetime) -> None:
        """Quarantine stored rows with their ``reason``. Rows with a ``replacement`` stay in the store with its values.

        Only the affected partitions are rewritten. The affected stocks' date ranges and latest bars are recomputed
        from their full history.
        """
        invalid_prices = scratch_table(self._with_symbol(invalid_prices))
        if not (partitions := self._parts_with(invalid_prices)):
            return
        buckets = _get_bucket_partitions(partitions)
        affected_ids = invalid_prices.select("stock_id").distinct()
        history_partitions = {
            part
            for part in self.tables.parts("daily_prices")
            if _get_bucket_partitions([part]) <= buckets
        }
        original_history = self._prices_in(history_partitions).join(
            affected_ids, "stock_id", "left_semi"
        )
        repaired_history = maintenance.apply_price_repairs(
            original_history, invalid_prices, 0, as_of
        )
        refreshed_stocks = maintenance.refresh_date_ranges(
            self.stocks().join(affected_ids, "stock_id", "left_semi"),
            repaired_history,
            as_of,
        )
        with self.tables.change("repair") as txn:
            write_screened(invalid_prices.drop("replacement"), txn.path("incoming"))
            del txn.notes["latest_date"]
            unaffected_stocks = self.stocks().join(
                affected_ids, "stock_id", "left_anti"
            )
            stocks, _ = self._take_stock(
                txn,
                unaffected_stocks.unionByName(
                    maintenance.mark_stale(refreshed_stocks, invalid_prices)
                ),
            )
            prices = maintenance.apply_price_repairs(
                self._prices_in(partitions), invalid_prices, txn.version, as_of
            )
            tables = {
                "daily_prices": prices,
                "stocks": stocks.join(affected_ids, "stock_id", "left_semi"),
                "last_bars": affected_ids.join(
                    maintenance.last_bars(repaired_history), "stock_id", "left"
                ),
            }
            self._write(txn, tables, emptied=partitions)

    def resize(self, buckets: int | None = None) -> None:
        """Rebucket all tables in one commit, without changing any rows or earlier snapshots.

        If ``buckets`` is omitted, rebucket only once buckets reach twice their target size, and restore that target.
        This is safe to call after every load: all the rewrites combined cost at most twice the last one.
        """
        if not self.exists():
            raise FileNotFoundError(f"There is no price store at {self.root}")
        current_count = self._buckets(self.tables.notes()).count
        if buckets is None:
            row_counts = self.stocks().count(), self.prices().count()
            buckets = (
                suggest_bucket_count(*row_counts)
                if _fractional_bucket_count(*row_counts) >= 2 * current_count
                else current_count
            )
        if not 1 <= buckets <= _MOST_BUCKETS:
            raise ValueError(f"A store has 1 to {_MOST_BUCKETS} buckets, not {buckets}")
        if buckets == current_count:
            return
        with self.tables.change("resize") as txn:
            self._write(
                txn,
                self._rebucket(txn, buckets),
                emptied=self.tables.parts("daily_prices"),
            )

    def _rebucket(self, txn: Transaction, buckets: int) -> dict[str, DataFrame]:
        """Set the transaction's bucket count and return the tables, all of which it must rewrite."""
        tables = {
            name: self._read(name) for name in STOCK_TABLES if txn.notes.get(name)
        }
        txn.notes["stock_buckets"] = buckets
        for name in tables:
            self._table(name, txn.notes).clear(txn)
        return tables | {"daily_prices": self.prices()}

    def _load(
        self,
        bars: DataFrame,
        as_of: datetime,
        label: str | None,
        choose: Callable[[DataFrame], DataFrame],
    ) -> int:
        if label and (committed_version := self.tables.version_of(label)) is not None:
            return committed_version
        stored_count = self.bar_count()
        with self.tables.change(label or "load") as txn:
            selected_bars = choose(
                write_screened(
                    constraints.validate_bars(bars), txn.path("incoming")
                ).accepted
            )
            loaded_stocks, incoming_count = self._register(
                txn, selected_bars, as_of, stored_count
            )
            stock_keys = loaded_stocks.select(
                "symbol", "stock_id", "last_date", "last_id"
            )
            incoming = selected_bars.join(stock_keys, "symbol").withColumn(
                "price_id", maintenance.reserved_price_id()
            )
            target_bucket_count, rebucketed_tables, emptied = (
                suggest_bucket_count(0, stored_count + incoming_count),
                {},
                (),
            )
            if not self.exists():
                stored_prices = recent_bars = self.prices()
                stocks = maintenance.mark_all_stale(
                    maintenance.extend_date_ranges(loaded_stocks, stored_prices)
                )
            elif (
                not self._wanted_buckets
                and _fractional_bucket_count(0, stored_count + incoming_count)
                > 2 * self._buckets(txn.notes).count
            ):
                rebucketed_tables, emptied = self._rebucket(
                    txn, target_bucket_count
                ), self.tables.parts("daily_prices")
                stored_prices, recent_bars = self.prices(), self.last_bars()
                stocks = (
                    self.stocks()
                    .join(loaded_stocks, "stock_id", "left_anti")
                    .unionByName(_cast_to_stocks_schema(loaded_stocks))
                )
            else:
                partitions = self._parts_with(incoming)
                stored_prices, stocks = self._prices_in(partitions), loaded_stocks
                recent_bars = self.last_bars(_get_bucket_partitions(partitions)).join(
                    loaded_stocks, "stock_id", "left_semi"
                )
            buckets = self._buckets(txn.notes)
            # If the stored bars must be shuffled anyway, each bucket can be split across several tasks.
            num_slices = (
                _slices_per_bucket(buckets, stored_count + incoming_count)
                if rebucketed_tables or not self.exists()
                else 1
            )
            sliced_buckets = replace(buckets, count=buckets.count * num_slices)
            tables = {
                "daily_prices": maintenance.upsert_prices(
                    stored_prices, incoming, buckets, txn.version, as_of, num_slices
                ),
                "stocks": stocks,
                "last_bars": maintenance.merge_last_bars(
                    recent_bars, incoming, sliced_buckets
                ),
            }
            self._write(txn, rebucketed_tables | tables, emptied, sliced=num_slices > 1)
        return txn.version

    def _register(
        self, txn: Transaction, bars: DataFrame, as_of: datetime, stored_count: int
    ) -> tuple[DataFrame, int]:
        """Return the updated dimension rows for ``bars``, with reserved price IDs, and the number of bars.

        For a new store, whose seed has ``stored_count`` bars, all other stocks are included as well.
        """
        id_ranges = maintenance.reserve_price_ids(bars, self._largest_id())
        registered_stocks = maintenance.register_symbols(self.stocks(), bars, as_of)
        stocks_with_ranges = registered_stocks.join(
            id_ranges, "symbol", "inner" if self.exists() else "left"
        )
        return self._take_stock(
            txn,
            maintenance.with_loaded_date_range(stocks_with_ranges, as_of),
            F.sum("bar_count"),
            stored_count,
        )

    def _largest_id(self) -> Column:
        if self._seed and not self.exists():
            return self._seed.prices.select(
                F.coalesce(F.max("price_id"), F.lit(0))
            ).scalar()
        return F.lit(self.tables.notes().get("largest_price_id", 0))

    def _take_stock(
        self,
        txn: Transaction,
        stocks: DataFrame,
        bars: Column | int = 0,
        stored_count: int = 0,
    ) -> tuple[DataFrame, int]:
        """Materialize dimension rows for reuse. The same pass records their latest date and sizes a new store's buckets.

        ``bars`` is an aggregate over these rows that gives the number of incoming bars. Its value is also returned.
        """
        latest_date = F.max("last_data_date").cast("string")
        staged_stocks, metrics = write_with_metrics(
            stocks,
            scratch_table,
            count=F.count("*"),
            bars=F.lit(bars),
            latest_date=latest_date,
        )
        incoming_count = metrics["bars"] or 0
        # The overlap between a first load and its seed is not known yet, but their union is at most twice the larger one.
        suggested_buckets = suggest_bucket_count(
            metrics["count"], max(incoming_count, stored_count)
        )
        txn.notes.setdefault("stock_buckets", self._wanted_buckets or suggested_buckets)
        _update_max_note(txn, "latest_date", metrics["latest_date"])
        return staged_stocks, incoming_count

    def _first_tables(
        self, stocks: DataFrame, prices: DataFrame
    ) -> dict[str, DataFrame]:
        return {
            "daily_prices": prices,
            "stocks": stocks,
            "last_bars": maintenance.last_bars(prices),
        }

    def _buckets(self, metadata: dict) -> BucketSpec:
        if metadata and "stock_buckets" not in metadata:
            raise ValueError(
                f"The store at {self.root} is not in Spark's buckets and has to be built again"
            )
        return BucketSpec("stock_id", metadata.get("stock_buckets", 1), ("date",))

    def _table(self, name: str, metadata: dict) -> SeriesTable:
        return SeriesTable(
            self.tables, name, replace(self._buckets(metadata), order=())
        )

    def _parts_with(self, bars: DataFrame) -> set[str]:
        return get_partition_paths(
            bars,
            F.trunc("date", "month").alias("month"),
            self._buckets(self.tables.notes()).number(),
        )

    def _stored_near(self, bars: DataFrame) -> DataFrame:
        """Return the stored bars for the symbols in ``bars``, reading only the partitions that ``bars`` map to."""
        if not self.exists():
            return self.bars()
        symbol_months = bars.select(
            "symbol", F.trunc("date", "month").alias("date")
        ).distinct()
        stock_months = scratch_table(
            symbol_months.join(self.stocks().select("symbol", "stock_id"), "symbol")
        )
        return self._prices_in(self._parts_with(stock_months)).join(
            stock_months.select("stock_id", "symbol").distinct(), "stock_id"
        )

    def _with_symbol(self, prices: DataFrame) -> DataFrame:
        return prices.join(self.stocks().select("stock_id", "symbol"), "stock_id")

    def _read(self, name: str, buckets: Collection[str] | None = None) -> DataFrame:
        return self._table(name, self.tables.notes()).read(STOCK_TABLES[name], buckets)

    def _prices_in(
        self, partitions: Collection[str], version: int | None = None
    ) -> DataFrame:
        partition_versions = self.tables.parts("daily_prices", version)
        folders = [
            f"version={written_in}/{part}"
            for part, written_in in partition_versions.items()
            if part in partitions
        ]
        path = self.tables.folder.path("daily_prices")
        schema = f"{STORED_PRICES}, version int, bucket int"
        df = self._buckets(self.tables.notes(version)).read_folders(
            self.spark, path, schema, folders
        )
        return df.drop("version", "bucket")

    def _write(
        self,
        txn: Transaction,
        tables: dict[str, DataFrame],
        emptied: Collection[str] = (),
        sliced: bool = False,
    ) -> None:
        """Concurrently overwrite the partitions or stocks that each table has rows for, plus the ``emptied`` partitions.

        Prices already ``sliced`` by :func:`maintenance.repartition_by_bucket_slice` are not shuffled again.
        """
        buckets = self._buckets(txn.notes)

        def write_prices(prices: DataFrame) -> None:
            txn.write_partitions(
                "daily_prices", prices, ["month", "bucket"], buckets, emptied
            )

        def write_table(name: str, df: DataFrame) -> None:
            if name in STOCK_TABLES:
                self._table(name, txn.notes).replace(
                    txn, df.to(StructType.fromDDL(STOCK_TABLES[name]))
                )
            else:
                typed_df = df.to(StructType.fromDDL(STORED_PRICES))
                prices = (typed_df if sliced else buckets.arrange(typed_df)).select(
                    "*", buckets.number()
                )
                is_new = (
                    F.col("inserted_in") == txn.version
                    if self.exists()
                    else F.lit(True)
                )
                _, metrics = write_with_metrics(
                    prices,
                    write_prices,
                    largest_id=F.max("price_id"),
                    added=F.count_if(is_new),
                )
                txn.notes["bar_count"] = metrics["added"] + (
                    self.bar_count() if self.exists() else 0
                )
                _update_max_note(txn, "largest_price_id", metrics["largest_id"])

        run_concurrently(
            self.spark, *(partial(write_table, *table) for table in tables.items())
        )

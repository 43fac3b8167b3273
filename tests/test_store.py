"""Tests for PriceStore merges, the stocks dimension, and recovery from interrupted writes."""

from dataclasses import replace
from datetime import date, datetime, timedelta
from itertools import product

import numpy as np
import pytest

from barwright.operators import maintenance
from barwright.operators.retention import find_superseded_copies
from barwright.schemas import TABLES, VALUE_COLUMNS
from barwright.sources.store import PriceStore
from barwright.sources.store_copies import list_partition_copies
from barwright.sources.versioned import Transaction, VersionedTables
from tests.odd_market import NOW
from tests.support import collect_column, make_df, price

JANUARY, FEBRUARY, MARCH = (date(2026, month, 5) for month in (1, 2, 3))
LOADED_AT = datetime(2026, 1, 1)


@pytest.fixture
def store(spark, tmp_path) -> PriceStore:
    base_bar = dict.fromkeys(
        ["open", "high", "low", "close", "adjusted_close"], price(10)
    ) | {"stock_id": 5, "volume": 1, "created_at": LOADED_AT}
    valid_rows = [
        base_bar | {"date": day, "rsi": price(50), "atr": price(1)}
        for day in (JANUARY, FEBRUARY)
    ]
    invalid_rows = [
        base_bar | {"date": MARCH, "stock_id": 6},
        base_bar | {"date": MARCH, "close": price(11)},
    ]
    prices_df = make_df(
        spark,
        valid_rows + invalid_rows,
        TABLES["daily_prices"] + ", rsi decimal(12,4), atr decimal(12,4)",
    )
    price_store = PriceStore(spark, str(tmp_path / "store"), buckets=1)
    price_store.create(make_df(spark, [(5, "A", "Known")], TABLES["stocks"]), prices_df)
    return price_store


def incoming(spark, *bars):
    rows = [
        (source_id, symbol, day, close, close, close, close, 2.5)
        for source_id, (symbol, day, close) in enumerate(bars)
    ]
    value_schema = ", ".join(f"{name} double" for name in (*VALUE_COLUMNS, "rsi"))
    return make_df(
        spark, rows, f"source_id long, symbol string, date date, {value_schema}"
    )


def test_invalid_rows_are_quarantined_with_reason(spark, store):
    store.upsert(
        incoming(spark, ("a", MARCH, 1), ("B", MARCH, 1e9), ("C", None, 1)), NOW
    )
    reasons = sorted(store.quarantine().select("version", "reason").collect())
    assert reasons == [
        (1, "close_out_of_range"),
        (1, "unknown_stock"),
        (2, "bad_symbol"),
        (2, "missing_date"),
        (2, "missing_value"),
    ]
    assert collect_column(store.bars(), "close") == [10, 10]


def test_upsert_updates_only_supplied_columns_and_affected_partitions(
    spark, store, tmp_path
):
    before_df = store.prices()
    store.upsert(incoming(spark, ("A", FEBRUARY, 11), ("NEW", MARCH, 3)), NOW)
    after_df = store.bars().select(
        "date",
        "symbol",
        "close",
        "volume",
        "rsi",
        "atr",
        "adjusted_close",
        "created_at",
    )
    assert sorted(after_df.collect()) == [
        (JANUARY, "A", 10, 1, 50, 1, 10, LOADED_AT),
        (FEBRUARY, "A", 11, 3, None, 1, 10, LOADED_AT),
        (MARCH, "NEW", 3, 3, None, None, None, NOW),
    ]
    existing_stock, new_stock = sorted(
        store.stocks()
        .select("stock_id", "company_name", "first_data_date", "last_data_date")
        .collect()
    )
    assert (existing_stock, new_stock[1:]) == (
        (5, "Known", JANUARY, FEBRUARY),
        ("NEW Inc.", MARCH, MARCH),
    )
    assert collect_column(
        find_superseded_copies(list_partition_copies(store), NOW, timedelta(0)),
        "path",
        "copy_id",
    ) == [f"file:{tmp_path}/store/daily_prices/version=1/month=2026-02-01/bucket=0"]
    assert collect_column(before_df, "close") == [10, 10]


def test_insert_absent_takes_first_valid_row_and_preserves_existing_rows(spark, store):
    bars_df = incoming(
        spark,
        ("A", FEBRUARY, 11),
        ("A", MARCH, None),
        ("A", MARCH, 12),
        ("A", MARCH, 13),
    )
    store.insert_absent(bars_df, NOW, first_by=["source_id"])
    assert collect_column(store.prices(), "close") == [10, 10, 12]


def test_upsert_is_atomic_and_idempotent_per_label(spark, store, monkeypatch):
    original_write_partitions = Transaction.write_partitions

    def write_then_fail(*args):
        original_write_partitions(*args)
        raise ConnectionError("stopped")

    with monkeypatch.context() as patch, pytest.raises(ConnectionError):
        patch.setattr(Transaction, "write_partitions", write_then_fail)
        store.upsert(
            incoming(spark, ("A", FEBRUARY, 99), ("LOST", MARCH, 99)),
            NOW,
            label="today",
        )
    assert (collect_column(store.prices(), "close"), store.stocks().count()) == (
        [10, 10],
        1,
    )

    version = store.upsert(incoming(spark, ("A", FEBRUARY, 11)), NOW, label="today")
    assert (
        store.upsert(incoming(spark, ("A", FEBRUARY, 12)), NOW, label="today")
        == version
    )
    assert collect_column(store.prices(), "close") == [10, 11]


def test_date_range_prunes_month_partitions(store, tmp_path):
    (january_file,) = tmp_path.glob("store/daily_prices/*/month=2026-01-01/*/*.parquet")
    january_file.write_text("deliberately damaged for this test")
    assert collect_column(
        store.prices(start=date(2026, 2, 3), end=FEBRUARY), "date"
    ) == [FEBRUARY]


def test_concurrent_writer_is_rejected(spark, tmp_path):
    tables = VersionedTables(spark, str(tmp_path))
    with pytest.raises(RuntimeError, match="Another writer"), tables.change(
        "slow"
    ), tables.change("quick"):
        pass
    assert list(tables.committed().values()) == ["quick"]


def test_new_stock_ids_are_unique_and_deterministic(spark):
    stocks_df = make_df(spark, [(2**40, "AAAA")], TABLES["stocks"])
    symbols_df = make_df(
        spark,
        [("".join(letters),) for letters in product("ABCDEFGH", repeat=4)] * 2,
        "symbol string",
    )
    ids, repartitioned_ids = (
        dict(
            maintenance.register_symbols(stocks_df, df, NOW)
            .select("symbol", "stock_id")
            .collect()
        )
        for df in (symbols_df, symbols_df.repartition(5))
    )
    assert ids == repartitioned_ids
    assert len(set(ids.values())) == 8**4 and ids["AAAA"] == min(ids.values()) == 2**40

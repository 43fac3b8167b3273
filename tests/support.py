"""Helpers for building small inputs and comparing results."""

import os
from collections.abc import Iterable, Sequence
from datetime import date, timedelta
from decimal import Decimal
from pathlib import Path

import duckdb
import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from barwright.schemas import TABLES

FIRST_DAY = date(2025, 1, 1)
STORED_BARS_SCHEMA = """
    symbol string, date date,
    open decimal(12,4), high decimal(12,4), low decimal(12,4), close decimal(12,4), volume bigint"""


def get_sample_dir(scale: str) -> str:
    if "TEST_DATA_DIR" not in os.environ:
        raise RuntimeError(
            "Set TEST_DATA_DIR to the folder that holds the sample tables sf0.001, sf0.01 and sf0.1"
        )
    return os.path.join(os.environ["TEST_DATA_DIR"], scale)


def day(offset: int) -> date:
    """Return the date ``offset`` days after :data:`FIRST_DAY`."""
    return FIRST_DAY + timedelta(days=int(offset))


def price(value: float | str) -> Decimal:
    return Decimal(str(value)).quantize(Decimal("0.0001"))


def make_arrow_table(rows: Iterable[Sequence | dict], schema: str) -> pa.Table:
    """Build an Arrow table from tuples or dicts. Columns missing from a row are null."""
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))
    return pa.Table.from_pylist(
        [
            row if isinstance(row, dict) else dict(zip(arrow_schema.names, row))
            for row in rows
        ],
        arrow_schema,
    )


def make_df(
    spark: SparkSession, rows: Iterable[Sequence | dict], schema: str
) -> DataFrame:
    return spark.createDataFrame(
        make_arrow_table(rows, schema), StructType.fromDDL(schema)
    )


def make_stored_bars(
    spark: SparkSession, **closes: Sequence[float | None]
) -> DataFrame:
    """Build stored bars for consecutive days, with all OHLC prices set to the given close. None skips that day."""
    rows = [
        (symbol, day(offset), *[price(close)] * 4, 100)
        for symbol, series in closes.items()
        for offset, close in enumerate(series)
        if close is not None
    ]
    return make_df(spark, rows, STORED_BARS_SCHEMA)


def append_to_table(
    data_dir: Path, table: str, rows: Iterable[Sequence | dict] | pa.Table
) -> None:
    """Append rows to an input table as a new Parquet file."""
    table_dir = data_dir / f"{table}.parquet"
    table_dir.mkdir(parents=True, exist_ok=True)
    arrow_table = (
        rows if isinstance(rows, pa.Table) else make_arrow_table(rows, TABLES[table])
    )
    pq.write_table(
        arrow_table, table_dir / f"part-{len(list(table_dir.iterdir()))}.parquet"
    )


def write_market_tables(data_dir: Path, **closes: Sequence[float | None]) -> None:
    """Write the ``stocks`` and ``daily_prices`` tables from closes given as in :func:`make_stored_bars`.

    The n-th stock has a daily volume of ``100 * n``.
    """
    append_to_table(data_dir, "stocks", list(enumerate(closes, 1)))
    bars = [
        (stock_id, day(offset), *[price(close)] * 4, None, 100 * stock_id)
        for stock_id, series in enumerate(closes.values(), 1)
        for offset, close in enumerate(series)
        if close is not None
    ]
    append_to_table(
        data_dir,
        "daily_prices",
        [(price_id, *bar) for price_id, bar in enumerate(bars, 1)],
    )


def collect_column(df: DataFrame, column: str, *order_by: str) -> list:
    """Collect a column's values, sorted by the ``order_by`` columns (``date`` by default)."""
    return [
        row[column]
        for row in sorted(
            df.collect(), key=lambda row: [row[key] for key in order_by or ["date"]]
        )
    ]


def run_sql(
    data_dir: str | Path, query: str, tables: Iterable[str] = TABLES
) -> pa.Table:
    """Run a DuckDB query against the Parquet tables in ``data_dir``."""
    with duckdb.connect() as connection:
        for name in tables:
            path = Path(data_dir) / f"{name}.parquet"
            if path.exists():
                connection.read_parquet(
                    str(path / "*.parquet" if path.is_dir() else path)
                ).create_view(name)
        return connection.sql(query).to_arrow_table()


def _to_sorted_table(data: DataFrame | pa.Table) -> pa.Table:
    table = data.toArrow() if isinstance(data, DataFrame) else data
    fields_floats_last = sorted(
        table.schema, key=lambda field: pa.types.is_floating(field.type)
    )
    return table.sort_by([(field.name, "ascending") for field in fields_floats_last])


def assert_rows_equal(
    actual: DataFrame | pa.Table, expected: DataFrame | pa.Table
) -> None:
    """Assert that column names, types and rows match, ignoring row order.

    Floating-point values are compared with a tolerance of 1e-9 and must not be NaN or infinite.
    """
    actual, expected = _to_sorted_table(actual), _to_sorted_table(expected)
    assert [(field.name, field.type) for field in actual.schema] == [
        (field.name, field.type) for field in expected.schema
    ]
    assert (
        actual.num_rows == expected.num_rows
    ), f"{actual.num_rows} rows, expected {expected.num_rows}"
    for field in actual.schema:
        left, right = actual[field.name], expected[field.name]
        if pa.types.is_floating(field.type):
            both_null = left.is_null().to_numpy() & right.is_null().to_numpy()
            is_equal = both_null | (
                np.isclose(left.to_numpy(), right.to_numpy(), rtol=1e-9, atol=1e-9)
                & np.isfinite(left.to_numpy())
            )
        else:
            is_equal = (
                [True]
                if left.equals(right)
                else [a == b for a, b in zip(left.to_pylist(), right.to_pylist())]
            )
        mismatch_indices = np.flatnonzero(np.logical_not(is_equal))
        assert not len(mismatch_indices), (
            f"{field.name} differs in {len(mismatch_indices)} rows, first:\n"
            f"{actual.slice(mismatch_indices[0], 1).to_pylist()}\n{expected.slice(mismatch_indices[0], 1).to_pylist()}"
        )

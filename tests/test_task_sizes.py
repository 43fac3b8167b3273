"""Tests that task count, not task size, grows with the input, regardless of shuffle partitions and without changing results."""

from collections import Counter
from dataclasses import replace
from itertools import product
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from barwright.plans import feed, feed_sql
from tests.odd_market import NOW, make_daily_body
from tests.support import (
    assert_rows_equal,
    day,
    append_to_table,
    write_market_tables,
    run_sql,
)

SYMBOLS = ["".join(letters) for letters in product("ABCDEFGH", repeat=2)]
NUM_DAYS = 120
BARS_PER_TASK = 400

# Allow for hash partitioning skew with so few stocks. One bucket (a quarter of the data) still far exceeds this limit.
MAX_ALLOWED_BARS_PER_TASK = 3 * BARS_PER_TASK


@pytest.fixture
def market(tmp_path, monkeypatch) -> Path:
    """Write enough stored bars for twenty tasks, plus the same number in each feed, ending three days later."""
    monkeypatch.setattr("barwright.runtime.BARS_PER_TASK", BARS_PER_TASK, raising=False)
    write_market_tables(
        tmp_path, **dict.fromkeys(SYMBOLS, [10, 11, 13] * (NUM_DAYS // 3))
    )
    days = [day(3 + offset) for offset in range(NUM_DAYS)]
    append_to_table(
        tmp_path,
        "raw_bars",
        [
            (seq, *key, 9, 9, 9, 9, 1, NOW)
            for seq, key in enumerate(product(SYMBOLS, days))
        ],
    )
    csv_text = "\n".join(
        [",open,high,low,close,volume", *(f"{date},9,9,9,9,1" for date in days)]
    )
    append_to_table(
        tmp_path,
        "processed_files",
        [
            (i, f"{symbol}_transformed.csv", NOW, csv_text)
            for i, symbol in enumerate(SYMBOLS)
        ],
    )
    body = make_daily_body(dict.fromkeys(days, [9] * 5))
    append_to_table(
        tmp_path,
        "daily_payloads",
        [(i, symbol, "full", NOW, body) for i, symbol in enumerate(SYMBOLS)],
    )
    return tmp_path


def max_rows_written_per_task(folder: Path) -> int:
    rows_by_task = Counter()
    for file in folder.rglob("part-*.parquet"):
        rows_by_task[file.name.split("-")[1]] += pq.read_metadata(file).num_rows
    return max(rows_by_task.values())


def max_rows_per_task(df: DataFrame) -> int:
    return max(
        Counter(
            df.withColumn("task", F.spark_partition_id()).toArrow()["task"].to_pylist()
        ).values()
    )


def capture_return_values(monkeypatch, module, function_name: str) -> list[DataFrame]:
    """Patch ``function_name`` in ``module`` and return a list that collects the result of each subsequent call."""
    original_function = getattr(module, function_name)
    results = []

    def spy(*args) -> DataFrame:
        results.append(original_function(*args))
        return results[-1]

    monkeypatch.setattr(module, function_name, spy)
    return results


def count_files_per_partition(table_path: Path) -> set[int]:
    return set(
        Counter(file.parent for file in table_path.rglob("part-*.parquet")).values()
    )


def test_enrich_bars_limits_rows_per_task(spark, market, settings, output):
    assert_rows_equal(
        feed.enrich_bars(spark, market, settings), run_sql(market, feed_sql.ENRICH_BARS)
    )
    assert (
        max_rows_written_per_task(output / "enriched_bars") <= MAX_ALLOWED_BARS_PER_TASK
    )
    assert len(list(output.glob("processed/*/*.csv"))) == len(SYMBOLS)

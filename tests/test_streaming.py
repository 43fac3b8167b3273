"""Tests that streams produce the same final table regardless of batch boundaries, batch order and restarts."""

import json
from dataclasses import replace
from datetime import date
from itertools import product
from urllib.parse import urlparse

import numpy as np
import pyarrow.parquet as pq
import pytest
from barwright.sources.bucketed import BucketSpec
from barwright.sources.filesystem import Folder
from barwright.sources.series_table import SeriesTable
from barwright.sources.versioned import VersionedTables
from barwright.streaming import monthly
from tests.odd_market import NOW
from tests.support import (
    STORED_BARS_SCHEMA,
    assert_rows_equal,
    collect_column,
    day,
    append_to_table,
    make_stored_bars,
)


def inject_commit_failure(
    patch: pytest.MonkeyPatch, batch_id: int, after_commit: bool
) -> None:
    """Fail the given batch just before or just after its transaction commits."""
    original_publish = Folder.publish

    def publish_or_fail(folder: Folder, relative_path: str, text: str) -> None:
        is_target = json.loads(text)["label"] == f"batch_{batch_id}"
        if after_commit or not is_target:
            original_publish(folder, relative_path, text)
        if is_target:
            raise ConnectionError("stopped")

    patch.setattr(Folder, "publish", publish_or_fail)


def test_correction_can_lower_monthly_high_and_remove_month(spark, tmp_path, settings):
    append_to_table(
        tmp_path,
        "raw_bars",
        [(1, "A", day(0), 1, 99, 1, 2, 5, NOW), (2, "A", day(40), 1, 3, 1, 2, 5, NOW)],
    )
    assert collect_column(
        monthly.stream_monthly_bars(spark, tmp_path, settings), "month_high", "month"
    ) == [99, 3]
    append_to_table(
        tmp_path,
        "raw_bars",
        [
            (3, "A", day(0), 1, 4, 1, 2, 5, NOW),
            (4, "A", day(40), 1, 3, 1, None, 5, NOW),
        ],
    )
    assert collect_column(
        monthly.stream_monthly_bars(spark, tmp_path, settings), "month_high", "month"
    ) == [4]


def test_read_amplification_stays_bounded_as_series_are_replaced(spark, tmp_path):
    tables = VersionedTables(spark, str(tmp_path))
    expected_closes = {}
    series_table = SeriesTable(tables, "bars", BucketSpec("symbol", 2))
    for batch_id, symbols in enumerate(
        ["ABCDEFGH", "A", "", "AB", "A", "C", "ABCDEFG", "H"], 1
    ):
        expected_closes |= (new_closes := dict.fromkeys(symbols, [batch_id] * 3))
        with tables.change(str(batch_id)) as txn:
            series_table.replace(txn, make_stored_bars(spark, **new_closes))
        input_files = series_table.read(STORED_BARS_SCHEMA).inputFiles()
        assert (
            sum(pq.read_metadata(urlparse(file).path).num_rows for file in input_files)
            < 2 * 3 * 8
        )
    assert_rows_equal(
        series_table.read(STORED_BARS_SCHEMA),
        make_stored_bars(spark, **expected_closes),
    )


def test_missing_source_table_raises_file_not_found(spark, tmp_path, settings):
    with pytest.raises(FileNotFoundError, match="raw_bars"):
        monthly.stream_monthly_bars(spark, tmp_path, settings)

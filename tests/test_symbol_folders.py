"""Tests that symbol-partitioned CSV is written and deleted on executors and matches Spark's native CSV output."""

import math
from datetime import datetime

import numpy as np
import pytest
from pyspark.sql import functions as F

from barwright.plans import feed
from barwright.sources.csv_files import read_symbol_csv, write_symbol_csv
from barwright.sources.filesystem import Folder
from barwright.sources.versioned import VersionedTables
from tests.odd_market import NOW
from tests.support import day, make_df, append_to_table, price, make_stored_bars


def read_csv_bytes_by_folder(folder) -> dict[str, bytes]:
    return {file.parent.name: file.read_bytes() for file in folder.glob("*/*.csv")}


def test_writes_one_file_per_symbol_matching_spark_csv_output(
    spark, tmp_path, configure, monkeypatch
):
    configure({"spark.sql.execution.arrow.maxRecordsPerBatch": "5"})
    symbols = ["A", "..", "", " a\t", "../b", 'c,"d"', "e\r\nf", "#é\\", None]
    closes = [1.0, -0.0, 0.1, -1234.5678, None, math.nan, math.inf, -math.inf]
    rows = [
        (
            symbol,
            day(i),
            close,
            price(i),
            datetime(2026, 3, 8, 2, 30, 0, i) if i else None,
        )
        for symbol in symbols
        for i, close in enumerate(closes)
    ]
    bars_df = make_df(
        spark,
        rows,
        "symbol string, date date, close double, `a,b` decimal(12,4), at timestamp_ntz",
    )
    write_symbol_csv(bars_df, str(tmp_path / "by tasks"))
    monkeypatch.setattr(Folder, "mounted", lambda _: None, raising=False)
    write_symbol_csv(bars_df, str(tmp_path / "by_spark"))

    assert read_csv_bytes_by_folder(tmp_path / "by tasks") == read_csv_bytes_by_folder(
        tmp_path / "by_spark"
    )
    assert len(list(tmp_path.glob("by tasks/*/*"))) == len(symbols)
    assert (tmp_path / "by tasks/_SUCCESS").exists()


def test_doubles_round_trip_exactly_and_overwrite_is_rejected(spark, tmp_path):
    closes = [
        *(np.random.default_rng(1).normal(size=600) * 10.0 ** np.arange(-300, 300)),
        5e-324,
        1e10,
        2.0**63,
    ]
    rows = [("A", day(i), close) for i, close in enumerate(closes)]
    bars_df = make_df(
        spark, rows, "symbol string, date date, close double"
    ).repartition(3)
    path = str(tmp_path / "csv")
    write_symbol_csv(bars_df, path, clustered=True)
    with pytest.raises(FileExistsError):
        write_symbol_csv(bars_df.limit(1), path)
    assert sorted(read_symbol_csv(spark, path, bars_df.schema).collect()) == rows


def test_executors_delete_folders_of_committed_and_failed_writes(
    spark, tmp_path, monkeypatch
):
    tables = VersionedTables(spark, str(tmp_path))
    bars_df = make_stored_bars(spark, A=[1, 2], B=[3], C=[4])
    with pytest.raises(Exception, match="stopped"), tables.change("today") as txn:
        write_symbol_csv(
            bars_df.withColumn("note", F.raise_error("stopped").cast("string")),
            txn.path("processed"),
        )
    for label in ("today", "another day"):
        with tables.change(label) as txn:
            write_symbol_csv(bars_df, txn.path("processed"))

    removed_by_driver = []
    original_remove = Folder.remove

    def spy_remove(folder: Folder, relative_path: str) -> None:
        removed_by_driver.extend(tmp_path.glob(f"{relative_path}/ticker=*"))
        original_remove(folder, relative_path)

    monkeypatch.setattr(Folder, "remove", spy_remove)
    tables.discard("processed", "today")
    assert removed_by_driver == []
    assert [
        (folder.name, len(read_csv_bytes_by_folder(folder)))
        for folder in tmp_path.glob("processed/*")
    ] == [("version=3", 3)]


def test_enrich_bars_writes_one_file_per_symbol(spark, tmp_path, settings, output):
    append_to_table(
        tmp_path,
        "raw_bars",
        [
            (seq, symbol, day(seq), 1, 2, 1, 1.5, 7, NOW)
            for seq, symbol in enumerate("ABAB")
        ],
    )
    feed.enrich_bars(spark, tmp_path, settings)
    assert sorted(file.parent.name for file in output.glob("processed/*/*")) == [
        "ticker=A",
        "ticker=B",
    ]

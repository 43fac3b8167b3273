"""Tests for payload and CSV ingestion. The malformed bodies and lines are synthetic."""

import json
import os
from datetime import date, timedelta
from itertools import product

from barwright import Settings
from barwright.plans import ingestion
from barwright.schemas import TABLES
from barwright.sources import csv_files
from barwright.sources.landing import read_landed_lines
from barwright.sources.tables import MarketData
from tests.odd_market import NOW, make_daily_body, make_quote_body
from tests.support import assert_rows_equal, collect_column, make_df, append_to_table


def make_daily_payloads(spark, *bodies):
    return make_df(
        spark,
        [
            (payload_id, "A", "compact", NOW, body)
            for payload_id, body in enumerate(bodies)
        ],
        TABLES["daily_payloads"],
    )


def test_failed_payloads_and_invalid_dates_are_quarantined(
    spark, tmp_path, settings, output
):
    bodies = [
        make_daily_body({"2026-02-25": [1] * 5, "2026-02-30": [1] * 5}),
        '{"Note": "wait"}',
        '{"Note": null}',
        "<html>",
        make_daily_body({}),
    ]
    append_to_table(
        tmp_path,
        "daily_payloads",
        [
            (payload_id, "A", "compact", NOW, body)
            for payload_id, body in enumerate(bodies)
        ]
        * 2,
    )
    assert ingestion.ingest_daily_json(spark, tmp_path, settings).count() == 1
    quarantined = spark.read.parquet(f"{output}/daily_bars/outcome=quarantined")
    assert collect_column(quarantined, "reason", "payload_id") == [
        "unreadable date: 2026-02-30",
        "wait",
        "throttled",
        "malformed",
    ]


def test_ingest_quotes_writes_full_quote_without_falling_back_to_older_payload(
    spark, tmp_path, settings, output
):
    earlier = NOW - timedelta(hours=1)
    append_to_table(
        tmp_path,
        "quote_payloads",
        [
            (1, "A", NOW, make_quote_body("1.50")),
            (2, "B", NOW, "{}"),
            (3, "B", earlier, make_quote_body(2)),
        ],
    )
    append_to_table(
        tmp_path, "watchlists", [(1, symbol) for symbol in ("A", "A", "B", "C", None)]
    )
    latest = ingestion.ingest_quotes(spark, tmp_path, settings)
    assert collect_column(latest, "status", "symbol") == [
        "success",
        "failed",
        "missing",
    ]
    (written_row,) = spark.read.parquet(f"{output}/quotes").collect()
    assert (
        json.loads(written_row.quote)
        == json.loads(make_quote_body("1.50"))["Global Quote"]
    )


def test_only_successful_symbols_are_enriched(spark, odd_market, settings, output):
    status_rows = ingestion.enrich_with_status(spark, odd_market, settings).collect()
    written_counts = (
        spark.read.parquet(f"{output}/enriched_bars")
        .groupBy("symbol")
        .count()
        .collect()
    )
    assert {row.status for row in status_rows} == {
        "success",
        "not_fetched",
        "extract_failed",
        "transform_failed",
    }
    assert dict(written_counts) == {
        row.symbol: row.row_count for row in status_rows if row.status == "success"
    }


def test_each_csv_is_parsed_with_its_own_header(spark):
    files = [
        (
            1,
            " a_transformed.csv",
            NOW,
            ",close,date\r\n0,1e2,2026-01-05 09:30:00\r\n\r\n1,inf\r\n",
        ),
        (2, "B_transformed.csv", NOW, "day,volume,close\n2026-01-06,7.5,2"),
        (3, "C_clean.csv", NOW, "date,close\n2026-01-07,3"),
    ]
    bars = csv_files.parse_bars(
        csv_files.pending_files(make_df(spark, files * 2, TABLES["processed_files"]))
    )
    assert sorted(
        bars.select("symbol", "line_no", "date", "close", "volume").collect()
    ) == [
        (" a", 2, date(2026, 1, 5), 100, None),
        (" a", 4, None, None, None),
        ("B", 2, date(2026, 1, 6), 2, 7.5),
    ]


def test_large_landed_file_is_split_across_tasks_and_keeps_line_numbers(
    spark, tmp_path, configure
):
    configure(
        {
            "spark.sql.files.maxPartitionBytes": "20000",
            "spark.sql.files.openCostInBytes": "1",
        }
    )
    lines = [f"{n},2026-01-05,é{n}" if n % 7 else "" for n in range(10_000)]
    (tmp_path / "A+ %41é_transformed.csv").write_bytes(
        "\r\n".join(["close,date,note", *lines]).encode()
    )
    (tmp_path / "EMPTY_transformed.csv").touch()
    for subdir, name in product(
        ("first", "again"), ("B_transformed.csv", "B_clean.csv")
    ):
        (tmp_path / subdir).mkdir(exist_ok=True)
        (tmp_path / subdir / name).write_text(",volume\n\n2026-01-06,7\n")
        os.utime(tmp_path / subdir / name, (0, 10**9))
    data = MarketData(spark, tmp_path, Settings(landing_dir=str(tmp_path)))
    lines_df, splits_df = read_landed_lines(spark, str(tmp_path), "A*")
    assert len(lines_df.inputFiles()) >= splits_df.count() > 5
    bars = data.pending_bars()
    assert (
        bars.filter("line_no = close + 2").count()
        == len(list(filter(None, lines)))
        == bars.count() - 1
    )
    assert_rows_equal(
        bars,
        csv_files.parse_bars(csv_files.pending_files(data.table("processed_files"))),
    )

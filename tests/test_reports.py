"""Tests for the outputs that reporting jobs write in addition to the DataFrame they return."""

import json
from itertools import product
from pathlib import Path

import numpy as np
import pytest
from barwright.plans import (
    dashboard,
    dashboard_sql,
    indicators,
    indicators_sql,
    market_sql,
    risk_sql,
)
from tests.support import assert_rows_equal, append_to_table, run_sql


def parse_strictly(line: str) -> dict:
    return json.loads(
        line, parse_constant=lambda constant: pytest.fail(f"{constant} in a report")
    )


def read_reports(report_dir: Path, key: str) -> dict[int, dict]:
    lines = [
        line
        for file in report_dir.glob("part-*")
        for line in file.read_text().splitlines()
    ]
    assert not any('"NaN"' in line or 'Infinity"' in line for line in lines)
    documents = list(map(parse_strictly, lines))
    assert len(documents) == len({document[key] for document in documents})
    return {document[key]: document["report"] for document in documents}


def test_dashboard_refresh_writes_all_tables(spark, odd_market, settings, output):
    performance = dashboard.dashboard_refresh(spark, odd_market, settings)
    dashboard_dir = f"{output}/dashboard_20260225_200000"
    cards_sql = f"""
        SELECT DISTINCT request_id, cards.*
        FROM dashboard_requests JOIN ({market_sql.LATEST_METRICS}) cards ON symbol IN symbols
        WHERE coalesce(start_date, requested_at::DATE - 180) <= coalesce(end_date, requested_at::DATE)"""
    reference_queries = {
        "prices": dashboard_sql.LOAD_PRICES,
        "correlations": dashboard_sql.CLOSE_CORRELATION,
        "refused_requests": dashboard_sql.REFUSED_REQUESTS,
        "cards": cards_sql,
    }
    for name, query in reference_queries.items():
        assert_rows_equal(
            spark.read.parquet(f"{dashboard_dir}/{name}"), run_sql(odd_market, query)
        )
    assert_rows_equal(
        spark.read.csv(
            f"{dashboard_dir}/performance_csv", performance.schema, header=True
        ),
        performance,
    )


def test_chart_datasets_cover_selected_date_range(
    spark, odd_market, tmp_path, settings, output
):
    series = indicators.chart_datasets(spark, odd_market, settings)
    append_to_table(tmp_path, "stocks", run_sql(odd_market, "FROM stocks"))
    append_to_table(
        tmp_path,
        "daily_prices",
        run_sql(odd_market, "FROM daily_prices WHERE date >= DATE '2023-01-01'"),
    )
    expected = {
        "series": series,
        "return_moments": run_sql(tmp_path, risk_sql.RETURN_MOMENTS),
        "return_histogram": run_sql(tmp_path, risk_sql.RETURN_HISTOGRAM),
        "return_density": run_sql(tmp_path, risk_sql.RETURN_DENSITY),
        "rsi_zones": run_sql(
            odd_market,
            f"FROM ({indicators_sql.RSI_ZONES}) WHERE date >= DATE '2023-01-01'",
        ),
        "last_n_bars": run_sql(odd_market, indicators_sql.LAST_N_BARS),
    }
    for name, rows in expected.items():
        assert_rows_equal(spark.read.parquet(f"{output}/charts_20260225/{name}"), rows)

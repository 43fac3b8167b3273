"""Tests for the physical plan properties that determine how the jobs scale."""

import re
from pathlib import Path
from urllib.parse import urlparse

import pytest

from barwright.catalog import jobs
from barwright.operators import cleaning
from barwright.runtime import materialize_with_cleanup, scratch_table, get_shared_dir
from barwright.settings import DEFAULTS
from barwright.sources.tables import MarketData
from tests.support import get_sample_dir


def get_query_plan(df, capsys) -> str:
    df.explain()
    return capsys.readouterr().out


def count_shuffles(plan: str) -> int:
    return len(re.findall(r"(?<!Broadcast)Exchange ", plan))


@pytest.mark.parametrize(
    "name",
    [
        "period_returns",
        "rolling_volatility",
        "moving_averages",
        "ema_macd",
        "rsi_zones",
        "support_resistance",
        "last_n_bars",
        "symbol_metrics",
        "max_drawdown",
        "value_at_risk",
        "return_histogram",
    ],
)
def test_prices_and_stocks_are_each_shuffled_once_without_python_udfs(
    spark, capsys, configure, name
):
    configure({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    plan = get_query_plan(jobs()[name](spark, get_sample_dir("sf0.001")), capsys)
    assert count_shuffles(plan) == 2
    assert not re.search("Broadcast|SinglePartition|Python|Arrow|Pandas", plan)


def test_enrichment_shuffles_once_after_deduplication(spark, capsys):
    raw_bars = MarketData(spark, get_sample_dir("sf0.001")).table("raw_bars")
    plan = get_query_plan(
        cleaning.enrich(cleaning.clean_bars(raw_bars), DEFAULTS.as_of), capsys
    )
    assert count_shuffles(plan) == 2 and "partial_max_by" in plan


def test_payload_body_is_parsed_once_and_pruned_when_unused(spark, capsys):
    assert (
        get_query_plan(
            jobs()["combine_symbols"](spark, get_sample_dir("sf0.001")), capsys
        ).count("concat([, body")
        == 1
    )
    assert "body" not in get_query_plan(
        jobs()["fresh_payloads"](spark, get_sample_dir("sf0.001")), capsys
    )


def test_materialized_result_survives_scratch_table_cleanup(spark):
    existing_df = scratch_table(spark.range(3))
    shared_dir = Path(urlparse(get_shared_dir(spark)).path)
    tables_before = set(shared_dir.glob("table-*"))
    result = materialize_with_cleanup(
        lambda: materialize_with_cleanup(lambda: scratch_table(existing_df)).union(
            existing_df
        )
    )
    assert len(set(shared_dir.glob("table-*")) - tables_before) == 1
    assert (result.count(), existing_df.count()) == (6, 3)

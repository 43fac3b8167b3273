"""Tests for Bloom filter cascades and the URL filtering built on them."""

import random
import re

import pytest
from pyspark.sql import functions as F

from barwright.llm import queries, queries_sql, url_filter
from barwright.llm.bloom import BloomCascade
from barwright.llm.url_filter import apply_url_rules
from tests.llm import brute_force
from tests.llm.support import collect_by_id, generate_random_texts, get_query_plan
from tests.support import assert_rows_equal, make_df, run_sql, get_sample_dir

PAGES_SCHEMA = "page_id long, url string, host string, rule string"
RULES_SCHEMA = "host string, path string, verdict string"


def test_url_verdicts_match_reference_sql_without_join(spark, capsys):
    sample_dir = get_sample_dir("sf0.1")
    verdicts_df = queries.url_verdicts(spark, sample_dir)
    assert not re.search(
        "Join|Exchange|Python|Arrow|html", get_query_plan(verdicts_df, capsys)
    )
    assert_rows_equal(
        verdicts_df, run_sql(sample_dir, queries_sql.URL_VERDICTS, ["pages"])
    )


def test_cascade_eliminates_first_level_false_positives(spark):
    universe_df = spark.range(200_000).withColumn("key", F.hex("id"))
    cascade = BloomCascade.of(universe_df.filter("id % 100 = 0"), universe_df)
    key = F.col("key")
    membership_checks = cascade.levels[0].might_contain(key), cascade.contains(key)
    error_flags = [
        is_member != (F.col("id") % 100 == 0) for is_member in membership_checks
    ]
    first_level_errors, cascade_errors = universe_df.select(
        *map(F.count_if, error_flags)
    ).first()
    assert first_level_errors > 500 and cascade_errors == 0 and len(cascade.levels) > 2
    assert sum(8 * len(level.bits) for level in cascade.levels) < 20 * 2_000


@pytest.mark.parametrize("rules_per_part", [25, url_filter.RULES_PER_PART])
def test_longest_matching_rule_takes_precedence(spark, monkeypatch, rules_per_part):
    monkeypatch.setattr(url_filter, "RULES_PER_PART", rules_per_part)
    rng = random.Random(6)
    hosts = [
        ".".join(rng.choices(["a", "b", "ab", "é"], k=rng.randint(1, 3)))
        for _ in range(60)
    ]
    rules = [
        {
            "host": host,
            "path": rng.choice(["", "/", "/a", "/a/", "/ab"]),
            "verdict": rng.choice(["allow", "block"]),
        }
        for host in hosts
    ]
    urls = [None, "", "a/a", "x://" + "a." * 100_000 + "b/" + "a" * 100_000]
    urls += [
        f"h://{suffix}"
        for suffix in generate_random_texts([*"aAb..//?#Éé", "://", "\n"], 4_000)
    ]
    verdicts_df = apply_url_rules(
        make_df(spark, enumerate(urls), PAGES_SCHEMA),
        make_df(spark, rules, RULES_SCHEMA),
    )
    assert collect_by_id(verdicts_df, "page_id") == {
        page_id: brute_force.classify_url(url, rules)
        for page_id, url in enumerate(urls)
    }


def test_verdicts_are_exact_for_million_rules_with_varied_host_and_path_lengths(spark):
    host_expr = "repeat('a.', id % 5) || id || '.org'"
    path_expr = "'/' || repeat('p', id % 61)"
    rules_df = spark.range(0, 2_000_000, 2).selectExpr(
        f"{host_expr} AS host", f"{path_expr} AS path", "'block' AS verdict"
    )
    url_expr = (
        f"'h://www.' || {host_expr} || if(id % 3 = 0, '', {path_expr}) || '?q' AS url"
    )
    verdicts_df = apply_url_rules(
        spark.range(60_000).selectExpr("id AS page_id", url_expr), rules_df
    )
    assert (
        verdicts_df.selectExpr(
            "count_if((verdict = 'block') = (page_id % 6 IN (2, 4)))"
        ).first()[0]
        == 60_000
    )


def test_handles_edge_case_rules_duplicate_pages_and_empty_tables(spark):
    pages_df = make_df(spark, [(None, "h://x.org/a")] * 2, PAGES_SCHEMA)
    edge_case_rules = [
        (None, "/", "block"),
        ("x.org", "a", "block"),
        ("x.org", "/a", None),
        ("ORG", None, "allow"),
    ]
    rules_df = make_df(spark, edge_case_rules, RULES_SCHEMA)
    assert (
        apply_url_rules(pages_df, rules_df, default="block").collect()
        == [(None, "x.org", "/a", "org", "allow")] * 2
    )
    assert (
        apply_url_rules(pages_df, rules_df.limit(0), "block").collect()
        == [(None, "x.org", "/a", None, "block")] * 2
    )
    assert apply_url_rules(pages_df.limit(0), rules_df).collect() == []

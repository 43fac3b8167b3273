"""Check that skew-aware operators split hot keys and return the same rows as their plain Spark equivalents."""

import random

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from barwright.operators import constraints, joins, quality, ranking
from tests.support import assert_rows_equal, make_df


@pytest.fixture(scope="module")
def skewed(spark):
    rng = random.Random(3)
    edge_values = [0.0, -0.0, 0.0, None, 1e300, -1e300, 1e-300]
    rows = [
        (
            n,
            rng.choice(["hot", "hot", f"key{n % 300}"]),
            rng.choice([rng.choice(edge_values), round(rng.gauss(0, 2), 3)]),
        )
        for n in range(3_000)
    ]
    return make_df(spark, rows, "id long, key string, value double")


def test_ranks_match_window_ranks(skewed):
    key_window = Window.partitionBy("key")
    expected_df = skewed.dropna().select(
        "id",
        F.rank().over(key_window.orderBy(F.desc("value"))).alias("top_rank"),
        F.rank().over(key_window.orderBy("value")).alias("bottom_rank"),
    )
    assert_rows_equal(
        ranking.with_ranks(skewed, "value", ["key"]).select(expected_df.columns),
        expected_df,
    )


def test_group_medians_match_builtin_median(skewed):
    assert_rows_equal(
        ranking.compute_group_medians(skewed, "value", ["key"]),
        skewed.dropna().groupBy("key").agg(F.median("value").alias("median")),
    )


@pytest.mark.parametrize("how", ["inner", "left"])
@pytest.mark.parametrize("max_hot_keys", [1, 1_000])
def test_salted_join_matches_unsalted_join(
    spark, skewed, monkeypatch, how, max_hot_keys
):
    monkeypatch.setattr(joins, "MAX_HOT_KEYS", max_hot_keys)
    lookup_df = make_df(
        spark,
        [("hot", 1), ("hot", 2), ("key7", 3), ("unused", 4), (None, 5)],
        "key string, extra int",
    )
    salted_df = joins.salted_join(
        skewed,
        lookup_df,
        ["key"],
        "id",
        how,
        joins.find_skewed_keys(skewed, ["key"], rows_per_salt=2),
    )
    assert_rows_equal(salted_df, skewed.join(lookup_df, "key", how))


def test_salted_join_spreads_hot_key_across_partitions(spark):
    skewed_df = spark.range(600_000).withColumn(
        "key", F.when(F.col("id") % 3 == 0, 0).otherwise(F.col("id"))
    )
    lookup_df = spark.range(600_000).toDF("key")
    joined_df = joins.salted_join(skewed_df, lookup_df, ["key"], "id").withColumn(
        "task", F.spark_partition_id()
    )
    hot_rows_per_task = joined_df.groupBy("task").agg(
        F.count_if(F.col("key") == 0).alias("rows")
    )
    assert hot_rows_per_task.select(F.sum("rows"), F.max("rows") < 100_000).first() == (
        200_000,
        True,
    )


@pytest.mark.parametrize(
    "operator",
    [
        lambda df: ranking.with_ranks(df, "close", ["date"]),
        lambda df: constraints.validate_feed(
            df, df.selectExpr("symbol || 'X' AS symbol", "1 AS stock_id").limit(9)
        ),
        quality.out_of_order_counts,
        lambda df: quality.find_bar_revisions(
            df.withColumn("close", F.col("volume").cast("double"))
        ),
    ],
    ids=["ranks", "constraints", "disorder", "revisions"],
)
def test_unsalted_joins_trigger_aqe_skew_join_optimization(
    spark, configure, capsys, operator
):
    configure(
        {
            "spark.sql.shuffle.partitions": "8",
            "spark.sql.autoBroadcastJoinThreshold": "-1",
            "spark.sql.adaptive.forceOptimizeSkewedJoin": "false",
            "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "2",
            "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "20k",
            "spark.sql.adaptive.advisoryPartitionSizeInBytes": "20k",
        }
    )
    raw_bars = spark.range(90_000, numPartitions=8).selectExpr(
        "id AS ingest_seq",
        "if(id % 3 = 0, 'HOT', string(id % 5000)) AS symbol",
        "date_from_unix_date(if(id = 0, 9, 1)) AS date",
        *(
            f"double(if(id % 3 = 0, 0, id)) AS {name}"
            for name in ("open", "high", "low", "close")
        ),
        "id AS volume",
        "timestamp_ntz '2026-01-01 00:00:00' AS fetched_at",
    )
    result = operator(raw_bars)
    result.collect()
    result.explain()
    assert "skew=true" in capsys.readouterr().out

"""Tests for return alignment, correlations, risk parity weights and clustering of symbol groups."""

import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from barwright.operators import alignment, clusters, correlation, risk_parity
from tests.support import collect_column, day, make_df

WATCHLIST_ID_COLUMN = "watchlist_id"
ALIGNED_RETURNS_SCHEMA = f"{WATCHLIST_ID_COLUMN} long, symbol string, size long, dates array<date>, returns array<double>"


def make_group_rows(group_id: int, returns: np.ndarray) -> list:
    dates = [day(n) for n in range(returns.shape[1])]
    return [
        (group_id, f"S{n:04d}", len(returns), dates, list(values))
        for n, values in enumerate(returns)
    ]


def assert_equal_risk(weights: np.ndarray, returns: np.ndarray) -> None:
    covariance = np.atleast_2d(np.cov(returns))
    risk_contributions = weights * (
        (0.9 * covariance + 0.1 * np.diag(np.diag(covariance))) @ weights
    )
    assert weights.min() > 0 and weights.sum() == pytest.approx(1)
    np.testing.assert_allclose(risk_contributions, risk_contributions.mean(), rtol=1e-7)


@pytest.mark.parametrize(
    ("fill", "expected"),
    [
        ("ffill", [(day(1), 2, 5), (day(2), 3, 5)]),
        ("zero", [(day(1), 2, 5), (day(2), 3, 0)]),
        ("drop", [(day(1), 2, 5)]),
    ],
)
def test_align_returns_applies_fill_strategy(spark, fill, expected):
    rows = [
        ("A", day(0), 1),
        ("A", day(1), 2),
        ("A", day(2), 3),
        ("B", day(0), None),
        ("B", day(1), 5),
    ]
    histories = alignment.pack_returns(
        make_df(spark, rows, "symbol string, date date, daily_return double"),
        ["symbol"],
    )
    members = make_df(
        spark,
        [(1, "A"), (1, "B"), (1, "UNKNOWN")],
        f"{WATCHLIST_ID_COLUMN} long, symbol string",
    )
    matrix = alignment.returns_matrix(
        alignment.align_returns(members, histories, WATCHLIST_ID_COLUMN, fill),
        WATCHLIST_ID_COLUMN,
    )
    assert sorted(alignment.pivot_returns(matrix, ["A", "B"]).collect()) == expected


def test_correlation_distinguishes_near_constant_from_constant_returns(spark):
    dates = [day(n) for n in range(4)]
    base_returns = np.array([1.0, -2.0, 4.0])
    rows = [
        (1, "BASE", 3, dates[:3], list(base_returns)),
        (1, "NEARLY", 3, dates, [*(64 + base_returns * 2.0**-30), -9.0]),
        (1, "WHOLLY", 3, dates, [0.1, 0.1, 0.1, 7.0]),
    ]
    pairs = correlation.shared_date_correlations(
        make_df(spark, rows, ALIGNED_RETURNS_SCHEMA), [WATCHLIST_ID_COLUMN]
    ).where("symbol_a = 'BASE'")
    assert collect_column(pairs, "correlation", "symbol_b") == pytest.approx(
        [1, 1, None], abs=1e-12
    )


def test_risk_parity_solves_large_group_across_multiple_tasks(spark, configure):
    configure({"spark.sql.adaptive.coalescePartitions.enabled": "false"})
    rng = np.random.default_rng(8)
    factor = rng.normal(size=30)
    returns_by_group = {
        1: rng.normal(size=(400, 30)) + np.outer(rng.normal(size=400), factor),
        2: rng.normal(size=(90, 30)) + factor,
        3: np.array([factor, -factor]),
    }
    members = make_df(
        spark,
        [
            row
            for group_id, returns in returns_by_group.items()
            for row in make_group_rows(group_id, returns)
        ],
        ALIGNED_RETURNS_SCHEMA,
    )
    weights = (
        risk_parity.compute_risk_parity_weights(
            members, WATCHLIST_ID_COLUMN, task_values=1_500
        )
        .toPandas()
        .sort_values("symbol")
    )
    for group_id, returns in returns_by_group.items():
        assert_equal_risk(
            weights[weights[WATCHLIST_ID_COLUMN] == group_id]["weight"].to_numpy(),
            returns,
        )


@pytest.mark.parametrize("task_values", [1_500, 10**6])
def test_non_converging_group_does_not_affect_other_groups(
    spark, monkeypatch, task_values
):
    monkeypatch.setattr(risk_parity, "_MAX_STEPS", 1)
    # For two members with opposite returns, the solver's initial guess is already the solution.
    returns = np.random.default_rng(9).normal(size=(90, 30))
    members = make_df(
        spark,
        make_group_rows(1, returns)
        + make_group_rows(2, np.array([returns[0], -returns[0]])),
        ALIGNED_RETURNS_SCHEMA,
    )
    weights = risk_parity.compute_risk_parity_weights(
        members, WATCHLIST_ID_COLUMN, task_values
    )
    assert (
        collect_column(weights, "weight", WATCHLIST_ID_COLUMN)
        == [None] * 90 + [pytest.approx(0.5)] * 2
    )
    assert (
        collect_column(weights, "reason", WATCHLIST_ID_COLUMN)
        == ["no convergence within 1 steps"] * 90 + [None] * 2
    )


def test_connected_components_handles_long_chains(spark):
    rng = random.Random(2)
    graphs = {
        "chain": [(n, n + 1) for n in range(30_000)],
        "star": [(0, n) for n in range(1, 300)],
        "tree": [(n, rng.randrange(n)) for n in range(1, 100)],
        "pair": [(0, 1)],
    }
    edges = [
        (f"{graph_name}-{src}", f"{graph_name}-{dst}")
        for graph_name, graph_edges in graphs.items()
        for edge in graph_edges
        for src, dst in (edge, edge[::-1])
    ]
    labeled = clusters.connected_components(
        make_df(spark, edges, "node string, neighbor string")
    )
    components = (
        labeled.groupBy("component")
        .agg(F.collect_set(F.substring_index("node", "-", 1)), F.count("*"))
        .drop("component")
    )
    assert sorted(components.collect()) == [
        (["chain"], 30_001),
        (["pair"], 2),
        (["star"], 300),
        (["tree"], 100),
    ]

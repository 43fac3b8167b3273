"""Risk parity weights: every member of a group contributes equally to the group's risk.

With standardized returns ``z`` and volatility-scaled weights ``x``, the risk contributions are equal when every member
satisfies ``x * (KEPT * z . p + (1 - KEPT) * x) = 1``, where ``p`` is the sum of all ``x * z``. Given ``p``, this is an
independent quadratic per member. Newton's method therefore runs on ``p``, whose length is the number of dates, and
only needs sums over the members. Small groups are solved in a single task; large groups are split into blocks whose
partial sums are aggregated by Spark.
"""

from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, PandasCogroupedOps
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from barwright.functions.vectors import (
    array_has_distinct_values,
    as_matrix,
    standardize,
)
from barwright.operators.joins import cogroup_by_key, salted_join
from barwright.runtime import materialize, materialize_with_cleanup, scratch_table

# Fraction of each covariance retained after shrinkage, which makes the matrix positive definite and the solution unique.
KEPT = 0.9
MIN_DATES = 30

# Target number of return values per task, about 16 MB.
TASK_VALUES = 2_000_000

_MAX_STEPS = 200
_TOLERANCE = 1e-9
_WEIGHTS = "symbol string, weight double"


class _SearchState(NamedTuple):
    """Solver state: the best point so far, its objective value, the next trial point and a convergence flag."""

    best: np.ndarray
    objective: float
    trial: np.ndarray
    done: bool


def _solve_exposures(standardized: np.ndarray, point: np.ndarray) -> np.ndarray:
    """Return the positive root of each member's quadratic, using the form that avoids catastrophic cancellation."""
    linear_coef = KEPT * (standardized @ point)
    stable_term = np.abs(linear_coef) + np.sqrt(linear_coef**2 + 4 * (1 - KEPT))
    return np.where(linear_coef > 0, 2 / stable_term, stable_term / (2 * (1 - KEPT)))


def _compute_partial_sums(standardized: np.ndarray, point: np.ndarray) -> np.ndarray:
    """Return these members' contributions to the convex objective, portfolio and Hessian as one flat vector."""
    exposure = _solve_exposures(standardized, point)
    idiosyncratic_risk = (1 - KEPT) * exposure**2
    hessian_term = (
        standardized.T * (exposure**2 / (1 + idiosyncratic_risk))
    ) @ standardized
    return np.concatenate(
        [
            [np.sum(np.log(exposure) + idiosyncratic_risk / 2)],
            standardized.T @ exposure,
            hessian_term.ravel(),
        ]
    )


def _take_newton_step(search: _SearchState, sums: np.ndarray) -> _SearchState:
    """Take a Newton step from the trial point, or backtrack halfway if it is worse than the best point."""
    point, n_dims = search.trial, len(search.trial)
    objective = sums[0] + KEPT * (point @ point) / 2
    if objective > search.objective + _TOLERANCE * (1 + abs(objective)):
        return search._replace(trial=(search.best + point) / 2)
    portfolio = sums[1 : 1 + n_dims]
    hessian_term = sums[1 + n_dims :].reshape(n_dims, n_dims)
    step = np.linalg.solve(np.eye(n_dims) + KEPT * hessian_term, portfolio - point)
    return _SearchState(
        point,
        objective,
        point + step,
        bool(np.abs(step).max() <= _TOLERANCE * (1 + np.abs(point).max())),
    )


def _with_weights(members: pa.Table, weights: np.ndarray) -> pa.Table:
    return members.select(["owner", "symbol"]).append_column(
        "weight", pa.array(weights, from_pandas=True)
    )


def _solve_group_in_memory(members: pa.Table) -> pa.Table:
    returns = as_matrix(members["returns"])
    # QR decomposition preserves all dot products and caps the dimension at the number of members.
    reduced = np.linalg.qr(standardize(returns).T, mode="r").T
    search = _SearchState(
        np.zeros(reduced.shape[1]), np.inf, np.zeros(reduced.shape[1]), False
    )
    for _ in range(_MAX_STEPS):
        search = _take_newton_step(search, _compute_partial_sums(reduced, search.trial))
        if search.done:
            weights = _solve_exposures(reduced, search.trial) / returns.std(axis=1)
            return _with_weights(members, weights / weights.sum())
    return _with_weights(members, np.full(len(returns), np.nan))


def _compute_block_sums(members: pa.Table, search: pa.Table) -> pa.Table:
    """Evaluate :func:`_compute_partial_sums` for one block at its group's trial point, one row per vector entry."""
    if not (members.num_rows and search.num_rows):
        return pa.table({})
    sums = _compute_partial_sums(
        standardize(as_matrix(members["returns"])), as_matrix(search["trial"])[0]
    )
    return pa.table(
        {
            "owner": pa.repeat(members["owner"][0], len(sums)),
            "entry": np.arange(len(sums)),
            "value": sums,
        }
    )


def _compute_block_weights(members: pa.Table, search: pa.Table) -> pa.Table:
    """Return the unnormalized weights of one block at its group's final point."""
    if not members.num_rows:
        return pa.table({})
    returns = as_matrix(members["returns"])
    if not search["done"][0].as_py():
        return _with_weights(members, np.full(len(returns), np.nan))
    return _with_weights(
        members,
        _solve_exposures(standardize(returns), as_matrix(search["trial"])[0])
        / returns.std(axis=1),
    )


def _update_group_state(state: pa.Table, sums: pa.Table) -> pa.Table:
    if not sums.num_rows:
        return state
    (row,) = state.to_pylist()
    search = _SearchState(
        np.array(row["best"]), row["objective"], np.array(row["trial"]), row["done"]
    )
    next_state = _take_newton_step(search, sums.sort_by("entry")["value"].to_numpy())
    return pa.Table.from_pylist([row | next_state._asdict()], state.schema)


def _schema_with_owner(members: DataFrame, columns_ddl: str) -> StructType:
    return StructType([members.schema["owner"], *StructType.fromDDL(columns_ddl)])


def _solve_distributed(members: DataFrame) -> DataFrame:
    """Solve all large groups together: each iteration aggregates the block sums and updates one state row per group."""
    blocks = members.withColumn("block", F.pmod(F.xxhash64("symbol"), "blocks"))

    def cogroup_blocks_with(states: DataFrame) -> PandasCogroupedOps:
        replicated_states = states.withColumn(
            "block", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1))
        )
        return cogroup_by_key(blocks, replicated_states, ["owner", "block"])

    zero_vector = F.array_repeat(F.lit(0.0), "days")
    initial_state = {
        "best": zero_vector,
        "objective": F.lit(np.inf),
        "trial": zero_vector,
        "done": F.lit(False),
    }
    groups = members.select(
        "owner", "blocks", F.size("returns").alias("days")
    ).distinct()
    states = scratch_table(groups.withColumns(initial_state))
    for _ in range(_MAX_STEPS):
        unconverged = states.where(~F.col("done"))
        if unconverged.isEmpty():
            break
        block_sums = cogroup_blocks_with(unconverged).applyInArrow(
            _compute_block_sums, _schema_with_owner(members, "entry long, value double")
        )
        sums = block_sums.groupBy("owner", "entry").agg(F.sum("value").alias("value"))
        states = scratch_table(
            cogroup_by_key(states, sums, ["owner"]).applyInArrow(
                _update_group_state, states.schema
            )
        )

    weights = materialize(
        cogroup_blocks_with(states).applyInArrow(
            _compute_block_weights, _schema_with_owner(members, _WEIGHTS)
        )
    )
    totals = weights.groupBy("owner").agg(F.sum("weight").alias("total"))
    with_totals = salted_join(weights, totals, ["owner"], spread_by="symbol")
    return with_totals.select(
        "owner", "symbol", (F.col("weight") / F.col("total")).alias("weight")
    )


def compute_risk_parity_weights(
    aligned: DataFrame, group_col: str, task_values: int = TASK_VALUES
) -> DataFrame:
    """Compute a positive ``weight`` for each aligned member with non-constant returns, summing to 1 per group.

    Groups with fewer than :data:`MIN_DATES` dates are skipped. A group that does not converge gets null weights and a
    ``reason``; other groups are unaffected.
    """
    num_dates = F.size("dates")
    # A block's partial sums hold about num_dates ** 2 values, so blocks of fewer than num_dates members save nothing.
    num_blocks = F.ceil(
        F.col("size") / F.greatest(task_values / num_dates, num_dates)
    ).alias("blocks")
    eligible = aligned.where(num_dates >= MIN_DATES).select(
        F.col(group_col).alias("owner"), "symbol", "returns", num_blocks
    )
    members = materialize(eligible).where(array_has_distinct_values("returns"))
    small_groups = members.where(F.col("blocks") == 1)
    large_groups = members.where(F.col("blocks") > 1)
    weights = small_groups.groupBy("owner").applyInArrow(
        _solve_group_in_memory, _schema_with_owner(members, _WEIGHTS)
    )
    if not large_groups.isEmpty():
        weights = weights.unionByName(
            materialize_with_cleanup(lambda: _solve_distributed(large_groups))
        )
    reason = F.when(F.isnull("weight"), f"no convergence within {_MAX_STEPS} steps")
    return weights.withColumnRenamed("owner", group_col).withColumn("reason", reason)

"""Expected visit counts of a random walk, computed by power iteration with extrapolation."""

from itertools import combinations_with_replacement, pairwise

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr

from tripstrata.operators.broadcasts import broadcast_if_small
from tripstrata.workspace import materialize

_STEPS_PER_ITERATION = 10


def compute_expected_visits(
    nodes: DataFrame,
    edges: DataFrame,
    tolerance: float = 1e-12,
    max_iterations: int = 100,
) -> DataFrame:
    """Compute the expected `visits` to each `node` when one random walk starts at every node.

    A walk moves from `source` to `target` with probability `weight`, and terminates with the remaining probability.
    Each step joins the per-node state to the edges. Each iteration runs several steps, then combines their results
    to minimise the residual (reduced rank extrapolation), which greatly reduces the number of steps needed.
    Stops when no node's relative change in a step exceeds `tolerance`. Raises RuntimeError if it does not converge.
    """
    # Zero-weight self-loops keep every node in the join output and carry its earlier values forward.
    self_loops = nodes.selectExpr(
        "node AS source", "node AS target", "0D AS weight", "true AS stays"
    )
    edges = self_loops.union(edges.selectExpr("source", "target", "weight", "false"))
    edges = broadcast_if_small(materialize(edges, "walk-edges"))
    step_cols = [f"after_{step}" for step in range(_STEPS_PER_ITERATION + 1)]
    delta_exprs = [
        f"({next_col} - {prev_col})" for prev_col, next_col in pairwise(step_cols)
    ]
    dot_product_exprs = [
        f"sum({left} * {right})"
        for left, right in combinations_with_replacement(delta_exprs, 2)
    ]

    state = nodes.selectExpr("node", f"1D AS {step_cols[0]}")
    for _ in range(max_iterations):
        for step in range(_STEPS_PER_ITERATION):
            previous_visits = [
                expr(f"sum(if(stays, {name}, 0)) AS {name}")
                for name in step_cols[: step + 1]
            ]
            next_visits = expr(
                f"1 + sum(weight * {step_cols[step]}) AS {step_cols[step + 1]}"
            )
            joined_df = state.join(edges, col("node") == col("source"))
            state = joined_df.groupBy(col("target").alias("node")).agg(
                *previous_visits, next_visits
            )
        state = materialize(state, "visits")
        max_relative_change, *dot_products = state.selectExpr(
            f"max(abs({delta_exprs[-1]} / {step_cols[-1]}))", *dot_product_exprs
        ).first()
        if max_relative_change is None or max_relative_change <= tolerance:
            return state.select("node", col(step_cols[-1]).alias("visits"))
        extrapolated = sum(
            weight * col(name)
            for weight, name in zip(
                _solve_min_norm_weights(dot_products), step_cols[1:]
            )
        )
        state = state.select("node", extrapolated.alias(step_cols[0]))
    raise RuntimeError(
        f"the walk has not settled after {max_iterations * _STEPS_PER_ITERATION} steps"
    )


def _solve_min_norm_weights(dot_products: list[float]) -> list[float]:
    """Given pairwise dot products, return weights summing to 1 that minimise the norm of the vectors' weighted sum."""
    gram = np.zeros((_STEPS_PER_ITERATION, _STEPS_PER_ITERATION))
    gram[np.triu_indices(_STEPS_PER_ITERATION)] = dot_products
    gram += np.triu(gram, 1).T
    norms = np.sqrt(gram.diagonal())
    weights = (
        np.linalg.solve(
            gram / np.outer(norms, norms) + 1e-14 * np.eye(len(gram)), 1 / norms
        )
        / norms
    )
    return (weights / weights.sum()).tolist()

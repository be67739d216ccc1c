"""Solver for linear flow equations on a graph, such as PageRank and Markov chain absorption probabilities.

Uses the s-step generalised conjugate residual method (Chronopoulos, 1991), a Krylov subspace method. Each pass
propagates the residual a few steps along the edges, with one join and one aggregation per step. It then updates
the solution with the linear combination of these steps, and those of all earlier passes, that minimizes the residual.
A nearly closed cycle, such as a crawler loop, therefore takes only as many steps as its length.

Edges are partitioned once, and only node state is shuffled. Apart from a convergence count, only the inner
products of the steps are collected to the driver.
"""

from __future__ import annotations

import json

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shoptrail.session import get_shuffle_partitions
from shoptrail.storage import cached, materialize_with_metrics, release

_STEPS_PER_PASS = 6
# Assumed upper bound on the expected steps before flow exits the graph. Doubles cannot resolve much slower decay.
_MAX_EXPECTED_STEPS = 1e8
# Linear combinations with smaller eigenvalues nearly cancel out and are dominated by rounding error.
_MIN_EIGENVALUE = 1e-11


class NoConvergenceError(RuntimeError):
    """Raised when an iterative solver hits its step limit before reaching the requested tolerance."""


def accumulate_flow(
    edges_df: DataFrame, inflow_df: DataFrame, tolerance: float, max_steps: int = 5000
) -> DataFrame:
    """Solve ``total[target] = amount[target] + sum(weight * total[source])`` for every node.

    ``edges_df`` has columns ``source, target, weight``; ``inflow_df`` has ``node, amount`` with a row for every node.
    Weights and amounts must be non-negative, and every cycle must lose some flow. Each node's ``total`` is within
    the relative ``tolerance`` of the exact solution, and exactly 0 for nodes that receive no flow.

    Residuals propagate like inflow. A residual equal to a fraction of each ``amount`` causes that same relative
    error, while one equal to a fraction of each ``total`` causes it once per step the flow stays in the graph.
    """
    # Zero-weight self-loops carry each node's state forward, so a step needs only one join.
    self_loops_df = inflow_df.selectExpr(
        "node", "node as target", "0d as weight", "true as stays"
    )
    transitions_df = self_loops_df.union(
        edges_df.selectExpr("source as node", "target", "weight", "false as stays")
    )
    empty_array_sql = "cast(array() as array<double>)"
    state_df = materialized_df = inflow_df.selectExpr(
        "node",
        "double(amount) as amount",
        "double(amount) as total",
        f"{empty_array_sql} as directions",
        f"{empty_array_sql} as effects",
    )
    max_residual_sql = (
        f"{tolerance / 2!r}d * (amount + abs(total) / {_MAX_EXPECTED_STEPS!r}d)"
    )
    with cached(
        transitions_df.repartition(
            get_shuffle_partitions(edges_df.sparkSession), "node"
        )
    ) as transitions_df:
        for _ in range(0, max_steps + 1, _STEPS_PER_PASS):
            previous_df = materialized_df
            unconverged_count = F.expr(f"count_if(abs(walk[0]) > {max_residual_sql})")
            materialized_df, metrics = materialize_with_metrics(
                _propagate_residuals(transitions_df, state_df, max_residual_sql),
                "flow",
                unsettled=unconverged_count,
            )
            release(previous_df)
            if not metrics["unsettled"]:
                return materialized_df.select("node", "total")
            state_df = _apply_least_squares_correction(materialized_df)
    raise NoConvergenceError(f"the flow has not settled after {max_steps} steps")


def _propagate_residuals(
    transitions_df: DataFrame, state_df: DataFrame, max_residual_sql: str
) -> DataFrame:
    """Add the ``walk`` array: each node's residual, followed by the propagated residual after each step."""
    incoming_df = _propagate_step(
        transitions_df, state_df.select("node", "amount", "total"), "arrived"
    )
    residuals_df = incoming_df.selectExpr("*", "amount + arrived - total as gap")
    # Zero out rounding noise at converged nodes, which would dominate the residuals of nodes with far smaller totals.
    krylov_df = residuals_df.selectExpr(
        "node", f"if(abs(gap) > {max_residual_sql} / 64, gap, 0) as step_0"
    )
    for step in range(1, _STEPS_PER_PASS + 1):
        krylov_df = _propagate_step(transitions_df, krylov_df, f"step_{step}")
    return state_df.join(
        krylov_df.select("node", F.array(krylov_df.columns[1:]).alias("walk")).hint(
            "shuffle_hash"
        ),
        "node",
    )


def _propagate_step(
    transitions_df: DataFrame, nodes_df: DataFrame, output_col: str
) -> DataFrame:
    """Propagate the last column of ``nodes_df`` along the edges and append each node's weighted incoming sum."""
    passthrough_exprs = (
        F.expr(f"sum({column}) filter (where stays) as {column}")
        for column in nodes_df.columns[1:]
    )
    # Without the hint Spark would broadcast the edges, which compress well, even though there are fewer nodes.
    return (
        transitions_df.join(nodes_df.hint("shuffle_hash"), "node")
        .groupBy(F.expr("target as node"))
        .agg(
            *passthrough_exprs,
            F.expr(f"sum(weight * {nodes_df.columns[-1]}) as {output_col}"),
        )
    )


def _apply_least_squares_correction(propagated_df: DataFrame) -> DataFrame:
    """Apply a least-squares correction to each ``total`` and retain the new search directions for later passes.

    Adding a vector from ``directions`` to the totals subtracts the matching vector in ``effects`` from the residual.
    New steps are combined so that all effects stay orthonormal, which makes the optimal correction a projection.
    """
    num_steps = _STEPS_PER_PASS
    extended_df = propagated_df.withColumns(
        {
            "directions": F.expr(f"directions || slice(walk, 1, {num_steps})"),
            "effects": F.expr(
                f"effects || transform(sequence(1, {num_steps}), step -> walk[step - 1] - walk[step])"
            ),
        }
    )
    operands = [
        *(f"(walk[{step}] - walk[{step + 1}])" for step in range(num_steps)),
        "walk[0]",
    ]
    inner_product_exprs = (F.expr(f"sum(effect * {operand})") for operand in operands)
    inner_products_df = (
        extended_df.selectExpr("walk", "posexplode(effects) as (number, effect)")
        .groupBy("number")
        .agg(*inner_product_exprs)
    )
    inner_products = np.array(sorted(inner_products_df.collect()))[:, 1:]

    basis = _orthonormal_coefficients(
        inner_products[:-num_steps, :-1], inner_products[-num_steps:, :-1]
    )
    correction = basis @ (basis.T @ inner_products[:, -1])
    num_old = len(basis) - num_steps
    new_coefficients = basis.T[len(basis) - num_steps :]
    return extended_df.select(
        "node",
        "amount",
        (
            F.col("total") + _linear_combinations("directions", correction[None])[0]
        ).alias("total"),
        *(
            F.concat(
                F.slice(name, 1, num_old), _linear_combinations(name, new_coefficients)
            ).alias(name)
            for name in ("directions", "effects")
        ),
    )


def _orthonormal_coefficients(
    cross_gram: np.ndarray, new_gram: np.ndarray
) -> np.ndarray:
    """Compute the coefficients of an orthonormal basis for the old and new effects.

    ``cross_gram`` holds the inner products between old and new effects, and ``new_gram`` those among the new ones.
    The result has one column per old effect, followed by one per new basis vector.
    """
    norms = np.sqrt(np.where(new_gram.diagonal() > 0, new_gram.diagonal(), 1))
    eigenvalues, eigenvectors = np.linalg.eigh(
        (new_gram - cross_gram.T @ cross_gram) / np.outer(norms, norms)
    )
    is_significant = eigenvalues > _MIN_EIGENVALUE
    coefficients = (
        eigenvectors[:, is_significant]
        / np.sqrt(eigenvalues[is_significant])
        / norms[:, None]
    )
    num_old = len(cross_gram)
    return np.hstack(
        [
            np.eye(num_old + len(new_gram), num_old),
            np.vstack([-cross_gram @ coefficients, coefficients]),
        ]
    )


def _linear_combinations(array_col: str, coefficients: np.ndarray) -> Column:
    """Return an array with the dot product of ``array_col`` and each row of ``coefficients``."""
    return F.transform(
        F.from_json(F.lit(json.dumps(coefficients.tolist())), "array<array<double>>"),
        lambda weights: F.aggregate(
            F.zip_with(weights, array_col, lambda weight, value: weight * value),
            F.lit(0.0),
            lambda acc, x: acc + x,
        ),
    )

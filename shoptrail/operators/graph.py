"""Iterative graph algorithms built from joins and aggregations.

Each iteration is materialized to shared scratch storage and released once the next one is written. This
truncates lineage and limits recomputation after executor loss to one iteration. Only a few convergence
metrics per iteration are collected to the driver.
"""

from __future__ import annotations

from itertools import count

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shoptrail.operators.aggregates import aggregate_for_skew_join
from shoptrail.storage import materialize, materialize_with_metrics, release


def connected_components(edges_df: DataFrame) -> DataFrame:
    """Label each linked ``node`` with its ``component``, identified by the smallest node in that component.

    ``edges_df`` has two columns of the same orderable type. Uses the alternating large-star and
    small-star contraction of Kiveris et al., "Connected Components in MapReduce and Beyond" (2014).
    The edge count never grows, and even a long chain converges in a roughly logarithmic number of iterations.
    """
    oriented_df = (
        edges_df.toDF("a", "b")
        .filter("a != b")
        .selectExpr("greatest(a, b) as high", "least(a, b) as low")
    )
    current_df = materialize(oriented_df.distinct(), "components")
    while True:
        previous_df = current_df
        contracted_df = _small_star(_large_star(current_df))
        current_df, metrics = materialize_with_metrics(
            contracted_df, "components", moved=F.count_if("moved")
        )
        release(previous_df)
        if not metrics["moved"]:
            break
    leaves_df = current_df.selectExpr("high as node", "low as component")
    roots_df = current_df.selectExpr("low as node", "low as component").distinct()
    return leaves_df.union(roots_df)


def _min_neighbours(edges_df: DataFrame) -> DataFrame:
    return aggregate_for_skew_join(edges_df, ["high"], F.expr("min(low) as lowest"))


def _large_star(edges_df: DataFrame) -> DataFrame:
    """Replace each edge's ``low`` endpoint with that node's minimum neighbour, if it has a smaller one."""
    min_neighbours_df = _min_neighbours(edges_df).withColumnRenamed("high", "low")
    return edges_df.join(min_neighbours_df, "low", "left").selectExpr(
        "high", "coalesce(lowest, low) as low", "lowest is not null as moved"
    )


def _small_star(edges_df: DataFrame) -> DataFrame:
    """Connect each node and all its smaller neighbours to its minimum neighbour."""
    return (
        edges_df.join(_min_neighbours(edges_df), "high")
        .selectExpr(
            "if(low = lowest, high, low) as high",
            "lowest as low",
            "moved or low != lowest as moved",
        )
        .groupBy("high", "low")
        .agg(F.expr("bool_or(moved) as moved"))
    )


def find_shortest_paths(edges_df: DataFrame, start_nodes_df: DataFrame) -> DataFrame:
    """Run a breadth-first search over ``edges_df`` (``source, target``) from ``start_nodes_df`` (``node``).

    Returns one row per reachable ``node`` with its ``depth`` and ``via``, its smallest predecessor at the
    previous depth.
    """
    null_node = F.lit(None).cast(edges_df.schema["source"].dataType)
    visited_df = start_nodes_df.select(
        "node", F.lit(0).alias("depth"), null_node.alias("via")
    )
    for depth in count(1):
        frontier_df = visited_df.filter(f"depth = {depth - 1}").selectExpr(
            "node as source"
        )
        candidates_df = edges_df.join(frontier_df, "source").selectExpr(
            "target as node", f"{depth} as depth", "source as via"
        )
        shortest_df = (
            visited_df.union(candidates_df)
            .groupBy("node")
            .agg(F.expr("min(struct(depth, via)) as route"))
        )
        previous_df = visited_df
        visited_df, metrics = materialize_with_metrics(
            shortest_df.select("node", "route.*"), "routes", top=F.max("depth")
        )
        release(previous_df)
        if metrics["top"] != depth:
            break
    return visited_df

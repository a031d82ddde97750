"""Iterative, join-based graph algorithms for payee and security matching."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import expr

from ledgerflow.operators.relational import skew_join
from ledgerflow.session import materialize_with_stats


def greedy_matching(
    edges: DataFrame, left_col: str, right_col: str, order_col: str
) -> DataFrame:
    """Return the greedy bipartite matching of ``edges``, taken in ``order_col`` order.

    An edge is selected if both of its endpoints are still unmatched. ``order_col`` must be unique.
    An edge that ranks first at both endpoints is always selected, so each iteration selects all
    such edges at once and drops those that conflict with them. The number of iterations is the
    length of the longest dependency chain between edges.
    """
    matches = []
    while True:
        candidates = edges
        for endpoint in (left_col, right_col):
            min_order = edges.groupBy(endpoint).agg(
                F.min(order_col).alias(f"_first_{endpoint}")
            )
            candidates = skew_join(candidates, min_order, [endpoint])
        is_selected = expr(
            f"{order_col} = _first_{left_col} AND {order_col} = _first_{right_col}"
        )
        flagged = materialize_with_stats(
            candidates.select(*edges.columns, is_selected.alias("_wins"))
        )
        selected = flagged.filter("_wins").drop("_wins")
        matches.append(selected)
        edges = flagged.filter("NOT _wins").drop("_wins")
        if edges.isEmpty():
            return reduce(DataFrame.unionByName, matches)
        for endpoint in (left_col, right_col):
            edges = skew_join(edges, selected.select(endpoint), [endpoint], "anti")


def _add_min_neighbour(edges: DataFrame) -> DataFrame:
    """Add ``smallest`` to each edge: the minimum of its ``node`` and that node's neighbours."""
    min_neighbours = edges.groupBy("node").agg(
        expr("least(node, min(neighbour)) AS smallest")
    )
    return skew_join(edges, min_neighbours, ["node"])


def _is_forest_of_stars(edges: DataFrame) -> bool:
    """Return True if no node has two smaller neighbours, or both a smaller and a larger one."""
    endpoints = edges.selectExpr(
        "stack(2, node, true, neighbour, false) AS (node, points)"
    )
    node_flags = endpoints.groupBy("node").agg(
        expr("any(points) AND count(*) > 1 AS tangled")
    )
    return node_flags.filter("tangled").isEmpty()


def connected_components(input_edges: DataFrame) -> DataFrame:
    """Return the ``component`` of each node, given edges between ``node`` and ``neighbour``.

    A component's id is its smallest node, which is omitted from the output. This alternates the
    large-star and small-star steps of Kiveris et al., "Connected Components in MapReduce and
    Beyond" (2014), so even long chains converge in few iterations.
    """
    edges = materialize_with_stats(
        input_edges.filter("node <> neighbour")
        .selectExpr(
            "greatest(node, neighbour) AS node", "least(node, neighbour) AS neighbour"
        )
        .distinct()
    )
    while not _is_forest_of_stars(edges):
        symmetric_edges = edges.unionByName(edges.toDF("neighbour", "node"))
        large_star = (
            _add_min_neighbour(symmetric_edges)
            .filter("neighbour > node")
            .selectExpr("neighbour AS node", "smallest AS neighbour")
        )
        small_star = _add_min_neighbour(large_star).selectExpr(
            "IF(neighbour = smallest, node, neighbour) AS node", "smallest AS neighbour"
        )
        edges = materialize_with_stats(small_star.distinct())
    return edges.withColumnRenamed("neighbour", "component")

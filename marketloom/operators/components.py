"""Connected components of any graph, by alternating large-star and small-star steps (Kiveris et al., 2014)."""

from __future__ import annotations

from pyspark.sql import DataFrame

from marketloom.functions.expressions import aliased_columns
from marketloom.operators.combining import join_skewed
from marketloom.runtime import materialize


def connected_components(raw_edges: DataFrame) -> DataFrame:
    """Map each connected ``node`` to its ``root``, the smallest node in its component. Roots themselves are omitted.

    ``raw_edges`` has two columns of comparable, non-null nodes. Each iteration connects nodes to their smallest known
    neighbour, until every component is a star; a path graph converges in a number of iterations logarithmic in its length.
    Adjacency lists are never collected, and every iteration is materialized, so executor loss recomputes only one step.
    """
    edges = _normalize_edges(raw_edges)
    while True:
        symmetric_edges = edges.selectExpr(
            "inline(array(struct(high AS node, low AS other), struct(low AS node, high AS other)))"
        )
        neighbour_stats = symmetric_edges.groupBy("node").agg(
            *aliased_columns(smallest="least(node, min(other))", degree="count(*)")
        )
        neighbour_stats = materialize(neighbour_stats)
        if neighbour_stats.filter("smallest < node AND degree > 1").isEmpty():
            return edges.toDF("node", "root")
        large_star_edges = join_skewed(
            edges.withColumnRenamed("low", "node"), neighbour_stats, "node", "degree"
        )
        edges = materialize(large_star_edges.selectExpr("high", "smallest AS low"))
        lower_neighbour_stats = materialize(
            edges.groupBy("high").agg(
                *aliased_columns(smallest="min(low)", degree="count(*)")
            )
        )
        edges = _normalize_edges(
            join_skewed(edges, lower_neighbour_stats, "high", "degree").selectExpr(
                "if(low = smallest, high, low)", "smallest"
            )
        )


def _normalize_edges(edges: DataFrame) -> DataFrame:
    ordered = (
        edges.toDF("a", "b")
        .filter("a != b")
        .selectExpr("greatest(a, b) AS high", "least(a, b) AS low")
    )
    return materialize(ordered.distinct())

"""Connected components using the large-star/small-star algorithm (Kiveris et al., 2014)."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    greatest,
    least,
    posexplode,
    when,
)

from orderloom.llm.frames import aggregate_for_skew_join, materialize


def connected_components(links: DataFrame, scratch: str | None = None) -> DataFrame:
    """Map each ``node`` to its ``component``: the smallest node reachable over ``a``-``b`` links.

    The smallest node of each component is omitted. The iteration count is logarithmic in component
    size, and each iteration is materialized. No step collects an adjacency list: partial
    aggregation reduces a high-degree node to one row, and Spark can split the joins if skewed.
    """
    edges = links.select(greatest("a", "b").alias("high"), least("a", "b").alias("low"))
    while True:
        edges = materialize(edges.filter(col("high") != col("low")).distinct(), scratch)
        if _is_star_forest(edges):
            return edges.toDF("node", "component")
        edges = _small_star(_large_star(edges))


def with_component_id(
    df: DataFrame, node_column: str, components: DataFrame
) -> DataFrame:
    """Add the ``component_id`` of ``node_column``. An isolated node is its own component."""
    joined = df.join(components.toDF(node_column, "component_id"), node_column, "left")
    return joined.withColumn("component_id", coalesce("component_id", node_column))


def _find_parents(edges: DataFrame) -> DataFrame:
    return aggregate_for_skew_join(edges, ["high"], F.min("low").alias("parent"))


def _large_star(edges: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to the smallest node in its neighbourhood."""
    with_parents = edges.join(_find_parents(edges).toDF("low", "parent"), "low", "left")
    return with_parents.select("high", coalesce("parent", "low").alias("low"))


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to the smallest of them."""
    child = when(col("low") == col("parent"), col("high")).otherwise(col("low"))
    return (
        edges.join(_find_parents(edges), "high")
        .select(child, "parent")
        .toDF("high", "low")
    )


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every node with a smaller neighbour has exactly one edge."""
    endpoints = edges.select(posexplode(array("low", "high")).alias("is_high", "node"))
    degrees = endpoints.groupBy("node").agg(
        F.max("is_high").alias("is_high"), count("*").alias("edges")
    )
    return degrees.filter((col("is_high") == 1) & (col("edges") > 1)).isEmpty()

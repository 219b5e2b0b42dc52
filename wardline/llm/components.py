"""Connected components by alternating large-star and small-star steps (Kiveris et al., 2014)."""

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

from wardline.execution import stored


def _min_parents(edges: DataFrame) -> DataFrame:
    return edges.groupBy("node").agg(F.min("parent").alias("least"))


def _large_star(edges: DataFrame) -> DataFrame:
    """Replace each edge's parent with that parent's own minimum parent, if it has one."""
    grandparents = _min_parents(edges).withColumnRenamed("node", "parent")
    return edges.join(grandparents, "parent", "left").select(
        "node", coalesce("least", "parent").alias("parent")
    )


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its other smaller neighbors to its minimum neighbor."""
    child = when(col("parent") == col("least"), col("node")).otherwise(col("parent"))
    joined = edges.join(_min_parents(edges), "node")
    return joined.select(child.alias("node"), col("least").alias("parent")).distinct()


def _is_star_forest(edges: DataFrame) -> bool:
    """Check whether every node with a parent has degree 1."""
    endpoints = edges.select(
        posexplode(array("parent", "node")).alias("is_child", "end")
    )
    nodes = endpoints.groupBy("end").agg(
        F.max("is_child").alias("is_child"), count("*").alias("degree")
    )
    return nodes.filter("is_child = 1 AND degree > 1").isEmpty()


def connected_components(pairs: DataFrame) -> DataFrame:
    """Return (node, root) for every connected non-root node, where the root is the component's minimum node id.

    ``pairs`` is an edge list with two columns of node ids. Self-loops, duplicate edges and edges with a null endpoint
    are ignored. The edge count never grows, adjacency lists are never collected, and long chains converge in a
    logarithmic number of iterations.
    """
    valid_pairs = pairs.toDF("a", "b").filter("a != b")
    edges = stored(
        valid_pairs.select(
            greatest("a", "b").alias("node"), least("a", "b").alias("parent")
        ).distinct()
    )
    while not _is_star_forest(edges):
        edges = stored(_small_star(_large_star(edges)))
    return edges.withColumnRenamed("parent", "root")

"""Connected components by alternating large-star and small-star steps (Kiveris et al., 2014)."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, coalesce, count, greatest, least

from tapewright.operators.joins import salted_join
from tapewright.scratch import materialise_as_parquet


def connected_components(pairs: DataFrame) -> DataFrame:
    """Label each `node` in the (`left`, `right`) edge list with its `component`'s minimum node ID.

    The edge count never grows, and a path graph of length n converges in O(log n) iterations.
    """
    edges = _distinct_edges(
        pairs.select(greatest("left", "right"), least("left", "right")).toDF(
            "node", "parent"
        )
    )
    while not _is_star_forest(edges):
        edges = _large_star(_small_star(edges))
    roots = edges.select("parent", "parent").distinct()
    return edges.union(roots).toDF("node", "component")


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and all of its parents to its minimum parent."""
    min_parents = _min_parents(edges)
    reparented = salted_join(edges, min_parents, ["node"]).select("parent", "least")
    return _distinct_edges(reparented.union(min_parents).toDF("node", "parent"))


def _large_star(edges: DataFrame) -> DataFrame:
    """Connect each node's children to its minimum parent, if it has one."""
    min_parents = _min_parents(edges).withColumnRenamed("node", "parent")
    joined = salted_join(edges, min_parents, ["parent"], "left")
    return _distinct_edges(
        joined.select("node", coalesce("least", "parent").alias("parent"))
    )


def _min_parents(edges: DataFrame) -> DataFrame:
    return edges.groupBy("node").agg(F.min("parent").alias("least"))


def _distinct_edges(edges: DataFrame) -> DataFrame:
    return materialise_as_parquet(edges.where("node != parent").distinct(), "edges")


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every node with a parent has exactly one edge."""
    endpoints = edges.selectExpr(
        "stack(2, node, true, parent, false) AS (node, is_child)"
    )
    has_extra_edges = bool_or("is_child") & (count("*") > 1)
    return (
        not endpoints.groupBy("node")
        .agg(has_extra_edges.alias("tangled"))
        .where("tangled")
        .count()
    )

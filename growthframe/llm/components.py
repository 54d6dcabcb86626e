"""Connected components of a graph given as an edge table."""
from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from growthframe.llm.corpus import written


def _roots(parents: DataFrame) -> DataFrame:
    """Follow ``v -> parent`` to the end of every chain, doubling the step each time."""
    while True:
        up = parents.select(F.col("v").alias("parent"), F.col("parent").alias("grand"))
        jumped = written(parents.join(up, "parent", "left").select(
            "v", F.coalesce("grand", "parent").alias("parent"),
            (F.coalesce("grand", "parent") != F.col("parent")).alias("moved")), "component-roots")
        parents = jumped.select("v", "parent")
        if jumped.where("moved").isEmpty():
            return parents


def connected_components(edges: DataFrame) -> DataFrame:
    """``(v, component)`` for every vertex of ``edges(a, b)``; a component is its smallest vertex.

    In each round every vertex points to its smallest neighbour, the resulting trees are
    shrunk to their roots, and only edges between different roots go on. Rounds grow with
    the logarithm of the component size; every table is spread by vertex and written.
    Edges with a NULL end and loops are ignored.
    """
    edges = written(edges.where("a != b").select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")).distinct(),
                    "component-edges")
    labels = None
    while not edges.isEmpty():
        both = edges.union(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        parents = both.groupBy(F.col("a").alias("v")).agg(F.min("b").alias("least")).select(
            "v", F.least("v", "least").alias("parent"))
        roots = _roots(parents)
        if labels is None:
            labels = roots.select("v", F.col("parent").alias("component"))
        else:
            up = roots.select(F.col("v").alias("component"), "parent")
            labels = written(labels.join(up, "component", "left").select(
                "v", F.coalesce("parent", "component").alias("component")), "component-labels")
        edges = written(
            edges.join(roots.select(F.col("v").alias("a"), F.col("parent").alias("pa")), "a")
            .join(roots.select(F.col("v").alias("b"), F.col("parent").alias("pb")), "b")
            .where("pa != pb").select(F.least("pa", "pb").alias("a"), F.greatest("pa", "pb").alias("b")).distinct(),
            "component-edges")
    if labels is None:
        return edges.select(F.col("a").alias("v"), F.col("b").alias("component"))
    return labels

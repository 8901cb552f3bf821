"""Distributed connected components for graphs too large for a single machine."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tablewright.llm.frames import Store
from tablewright.operators.skew import skew_aware_join


def component_roots(edges: DataFrame, store: Store) -> DataFrame:
    """Map each ``node`` to its ``root``, the smallest node in its connected component.

    ``edges`` must point from a ``node`` to a smaller ``root``. Roots have no output row. Each
    iteration hooks a node's smaller neighbours onto the smallest one, then applies pointer jumping
    to halve long paths. The number of edges never grows.
    """
    node = F.col("node")
    root = F.col("root")
    parent = F.col("parent")
    while True:
        parents = store(edges.groupBy("node").agg(F.min("root").alias("parent")))
        hooked_edges = skew_aware_join(edges, parents, ["node"], "inner").select(
            F.when(root == parent, node).otherwise(root).alias("node"),
            parent.alias("root"),
            (root != parent).alias("moved"),
        )
        grandparents = parents.withColumnRenamed("node", "root")
        updated_edges = store(
            skew_aware_join(hooked_edges, grandparents, ["root"], "left")
            .groupBy("node", F.coalesce(parent, root).alias("root"))
            .agg(F.bool_or(F.col("moved") | parent.isNotNull()).alias("moved"))
        )
        edges = updated_edges.drop("moved")
        if not updated_edges.agg(F.bool_or("moved")).first()[0]:
            return edges

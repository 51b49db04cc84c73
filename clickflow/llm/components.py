"""Connected components of a graph held in DataFrames."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clickflow.llm.tables import store


def connected_components(edges: DataFrame) -> DataFrame:
    """``node`` and ``root``, the smallest node reachable, for every node of an edge (``a``, ``b``).

    Every node is hooked to the smallest of its neighbours, then edges are
    moved to the nodes' new roots; both steps are joins and ``min``
    aggregations, so a node with very many neighbours is never gathered. The
    edges left shrink at each turn, until none joins two different roots.
    """
    edges = store(edges.filter("a <> b").distinct(), "edges")
    roots = store(edges.select(F.explode(F.array("a", "b")).alias("node")).distinct()
                  .withColumn("root", F.col("node")), "roots")
    while not edges.isEmpty():
        both = edges.union(edges.select("b", "a"))
        hooks = both.groupBy(F.col("a").alias("from")).agg(F.min("b").alias("to")).filter(F.col("to") < F.col("from"))
        hooks = store(hooks, "hooks")
        # Follow hooks to their ends; a hook always leads to a smaller node, so there is no cycle.
        while True:
            further = hooks.select(F.col("from").alias("_from"), F.col("to").alias("_to"))
            hops = hooks.join(further, F.col("to") == F.col("_from"), "left")
            longer = store(hops.select("from", F.coalesce("_to", "to").alias("to"), F.col("_to").isNotNull().alias("moved")),
                           "hooks")
            hooks = longer.select("from", "to")
            if longer.filter("moved").isEmpty():
                break
        roots = store(roots.join(hooks, F.col("root") == F.col("from"), "left")
                      .select("node", F.coalesce("to", "root").alias("root")), "roots")
        for end in ("a", "b"):
            other = "b" if end == "a" else "a"
            edges = edges.join(hooks, F.col(end) == F.col("from"), "left").select(
                F.coalesce("to", end).alias(end), other)
        edges = store(edges.select("a", "b").filter("a <> b").distinct(), "edges")
    return roots

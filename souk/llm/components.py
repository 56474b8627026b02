"""Connected components of a graph given as an edge table, computed in Spark.

Alternates two steps that re-hang every node under the smallest neighbour it
knows, until each component is a star around its smallest node. Each step is a
grouped minimum and a join, and its result is written, so nothing of the
graph reaches the driver and a lost executor costs one step.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from souk.llm.stored import stored


def _rehang(edges: DataFrame, larger: bool) -> DataFrame:
    """Connect each node's larger (or smaller) neighbours to its smallest one."""
    pairs = edges.union(edges.select("b", "a")).toDF("u", "v") if larger else edges.select(
        F.greatest("a", "b").alias("u"), F.least("a", "b").alias("v"))
    least = pairs.groupBy("u").agg(F.least(F.min("v"), F.first("u")).alias("m")).withColumnRenamed("u", "k")
    joined = pairs.join(least, pairs.u == least.k)
    moved = joined.where("v > u") if larger else joined
    out = moved.select(F.col("v").alias("a"), F.col("m").alias("b"))
    if not larger:
        out = out.union(least.select("k", "m"))
    return out.where("a <> b").distinct()


def connected_components(edges: DataFrame) -> DataFrame:
    """(node, root) for every node of `edges` (a, b); root is the smallest node it is connected to.

    Loops and repeated edges do no harm. No edges give no rows.
    """
    edges = stored(edges.toDF("a", "b").where("a <> b"))
    mark = None
    while True:
        edges = stored(_rehang(_rehang(edges, larger=True), larger=False))
        seen = edges.agg(F.count(F.lit(1)), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if seen == mark:
            break
        mark = seen
    roots = edges.select("b").distinct()
    return edges.union(roots.select("b", "b")).toDF("node", "root")

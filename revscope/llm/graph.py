"""Connected components of a graph whose edges are a table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from revscope.llm.words import stored


def _rewired(edges: DataFrame, upwards: bool) -> DataFrame:
    """Link the neighbours of each node to the smallest of them and the node itself.

    Upwards the larger neighbours move; otherwise the smaller ones and the node do.
    """
    both = edges.select(F.col("a").alias("node"), F.col("b").alias("other"))
    if upwards:
        both = both.union(edges.select("b", "a"))
    else:
        both = edges.select(F.greatest("a", "b").alias("node"), F.least("a", "b").alias("other"))
    least = stored(both.groupBy("node").agg(F.least(F.min("other"), F.col("node")).alias("least")), "least")
    moved = both.join(least, "node")
    if upwards:
        out = moved.where("other > node").select(F.col("other").alias("a"), F.col("least").alias("b"))
    else:
        out = moved.select(F.col("other").alias("a"), F.col("least").alias("b")).union(least.select("node", "least"))
    return stored(out.where("a <> b").distinct(), "edges")


def connected_components(edges: DataFrame) -> DataFrame:
    """The smallest node that each node can reach, as (node, component).

    edges has long columns `a` and `b`. Each pass halves the distance to the
    smallest node; what it returns is written to the shared folder. Nodes of one
    component end as a star around its smallest. Edges with a null end and loops
    add nothing; nodes without an edge to another node are left out.
    """
    now = stored(edges.select(F.col("a").cast("long").alias("a"), F.col("b").cast("long").alias("b")).where("a <> b").distinct(), "edges")
    seen = None
    while True:
        now = _rewired(_rewired(now, True), False)
        state = now.agg(F.count("*"), F.sum(F.xxhash64("a", "b") % 1_000_000_007)).first()
        if state == seen:
            return now.select(F.col("a").alias("node"), F.col("b").alias("component")).union(now.select("b", "b").distinct())
        seen = state

"""Connected components of a graph too large for one machine."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from carepath.llm.storage import saved


def _state(edges: DataFrame) -> tuple:
    return tuple(edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first())


def components(edges: DataFrame) -> DataFrame:
    """Rows (node, component) for every node of the undirected edges (a, b);
    ``component`` is the smallest node reachable.

    Alternates two steps until nothing changes, a number of times that grows
    with the logarithm of the longest path: every node sends its larger
    neighbours to its smallest one, then its smaller neighbours. Each step
    keeps at most one edge for each it was given. Edges with a null end and
    loops are ignored.
    """
    edges = saved(edges.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
                  .distinct(), "components")
    before = None
    while (now := _state(edges)) != before:
        before = now
        both = edges.union(edges.select("b", "a"))
        least = both.groupBy("a").agg(F.least("a", F.min("b")).alias("least"))
        larger = (both.join(least, "a").where("b > a").select(F.col("b").alias("a"), F.col("least").alias("b")))
        larger = saved(larger.distinct(), "components")
        least = larger.groupBy("a").agg(F.min("b").alias("least"))
        smaller = larger.join(least, "a").select(F.explode(F.array(
            F.struct("a", F.col("least").alias("b")),
            F.struct(F.col("b").alias("a"), F.col("least").alias("b")))).alias("edge")).select("edge.*")
        edges = saved(smaller.where("a <> b").distinct(), "components")
    roots = edges.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct()
    return edges.select(F.col("a").alias("node"), F.col("b").alias("component")).union(roots)

"""A Merkle manifest of a table: one digest that vouches for every row.

Rows are the leaves of a tree for each group. ``FANOUT`` consecutive nodes
share a parent, up to one node for each group; these are the leaves of one
more tree, whose top is the root. Each node carries the interval of leaf ranks
that it covers. A node finds its parent by joining on the bucket of its level
and on containment of its interval; the rest of the parent's interval are its
siblings. With the siblings on its way up, a row can be held against the root
without any other row.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from carepath.llm.storage import saved, together

FANOUT = 8


def row_digest(*cols) -> Column:
    """SHA-256 of a row as lowercase hex: ``-`` for a null, else the length in
    UTF-8 bytes, a colon and the value, so no two rows read alike."""
    text = [F.col(c).cast("string") if isinstance(c, str) else c.cast("string") for c in cols]
    return F.sha2(F.concat(*[F.coalesce(F.concat(F.octet_length(t), F.lit(":"), t), F.lit("-")) for t in text]), 256)


def _ranked(rows: DataFrame, order: list[str]) -> DataFrame:
    """Adds ``lo``, the rank of each row in its ``tree``, ``hi``, the next rank, and ``leaves``, the size of the tree.

    Rows are dealt to ranges by tree and order; only the number of rows that
    each tree has in each range is gathered. Rows that are equal in all of
    ``order`` follow each other as they were read.
    """
    keys = ["tree", *order, "read"]
    dealt = rows.withColumn("read", F.monotonically_increasing_id()).repartitionByRange(*keys).sortWithinPartitions(*keys)
    dealt = saved(dealt.withColumn("at", F.monotonically_increasing_id()).drop("read"), "manifest")
    dealt = dealt.withColumn("range", F.shiftright("at", 33))
    whole = Window.partitionBy("tree")
    before = whole.orderBy("range").rowsBetween(Window.unboundedPreceding, -1)
    shares = saved(dealt.groupBy("tree", "range").agg(F.min("at").alias("first"), F.count("*").alias("n")).select(
        "tree", "range", (F.coalesce(F.sum("n").over(before), F.lit(0)) - F.col("first")).alias("shift"),
        F.sum("n").over(whole).alias("leaves")), "manifest")
    ranked = dealt.join(shares, ["tree", "range"]).withColumn("lo", F.col("at") + F.col("shift"))
    return ranked.withColumn("hi", F.col("lo") + 1).drop("at", "range", "shift", *(c for c in order if c != "digest"))


def _levels(leaves: DataFrame) -> list[DataFrame]:
    """The nodes of every tree by level: tree, leaves, lo, hi, digest and, above
    the leaves, ``children``. A tree has nodes up to the level of its top."""
    most = leaves.agg(F.max("leaves")).first()[0] or 0
    levels, span = [leaves], 1
    while span < most:
        span *= FANOUT
        parents = levels[-1].where(F.col("leaves") > span // FANOUT).groupBy(
            "tree", "leaves", F.floor(F.col("lo") / span)).agg(
            F.sort_array(F.collect_list(F.struct("lo", "hi", "digest"))).alias("children"))  # at most FANOUT of them
        levels.append(saved(parents.select(
            "tree", "leaves", F.col("children")[0]["lo"].alias("lo"), F.element_at("children", -1)["hi"].alias("hi"),
            F.sha2(F.array_join("children.digest", ""), 256).alias("digest"), "children"), "manifest"))
    return levels


def _tops(levels: list[DataFrame]) -> DataFrame:
    """The digest of each tree's top node."""
    return reduce(DataFrame.union, [nodes.where(F.col("leaves") <= FANOUT ** level).select("tree", "digest")
                                    for level, nodes in enumerate(levels)])


def _paths(levels: list[DataFrame], tops: DataFrame) -> DataFrame:
    """The leaves with ``path``, the siblings from the leaf up as digests on its
    left and on its right, and the other columns of ``tops``.

    ``tops`` has a row for each tree, with the path above it.
    """
    inherited = [c for c in tops.columns if c not in ("tree", "path")]
    above = None
    for level in range(len(levels) - 1, -1, -1):
        nodes, span = levels[level], FANOUT ** level
        columns = [*nodes.columns, "path", *inherited]
        here = nodes.where(F.col("leaves") <= span).join(tops, "tree").select(columns)
        if above is not None:
            parents = above.select([F.col(c).alias(f"up_{c}") for c in above.columns])
            bucket = lambda lo: F.floor(F.col(lo) / (span * FANOUT))
            is_inside = (F.col("lo") >= F.col("up_lo")) & (F.col("hi") <= F.col("up_hi"))
            joined = nodes.where(F.col("leaves") > span).join(
                parents, (F.col("tree") == F.col("up_tree")) & (bucket("lo") == bucket("up_lo")) & is_inside)
            rest = lambda outside: F.array_join(F.transform(F.filter("up_children", outside), lambda c: c["digest"]), "")
            siblings = F.struct(rest(lambda c: c["hi"] <= F.col("lo")).alias("left"),
                                rest(lambda c: c["lo"] >= F.col("hi")).alias("right"))
            below = joined.select(*nodes.columns, F.concat(F.array(siblings), "up_path").alias("path"),
                                  *[F.col(f"up_{c}").alias(c) for c in inherited])
            here = here.union(below)
        above = here
    return above


def proofs(rows: DataFrame, tree: Column, order: list[Column], digest: Column, keep: list[str]) -> DataFrame:
    """The columns ``keep`` and, for every row, its ``leaf`` digest, the
    ``subroot`` of its tree, the ``root``, and the ``path`` between them.

    Rows with equal values of ``tree``, a string, make a tree, in the order of
    ``order`` and then of their digests. Trees are ordered by that value,
    bytewise; null is a value of its own and comes first. Repeated rows are
    leaves of their own. The subroot of a single row is its leaf. An empty
    table gives no rows. A kept column that has the name of a new one gives
    way to it.
    """
    keep = [c for c in keep if c.lower() not in ("leaf", "subroot", "root", "path")]
    names = [f"order_{i}" for i in range(len(order))]
    leaves = rows.select(F.coalesce(F.concat(F.lit("="), tree), F.lit("")).alias("tree"), digest.alias("digest"),
                         *[c.alias(n) for c, n in zip(order, names)], together(keep).alias("kept"))
    levels = _levels(_ranked(leaves, [*names, "digest"]))
    subroots = _tops(levels).select(F.lit("").alias("tree"), "digest", F.col("tree").alias("name"))
    upper = _levels(_ranked(subroots.withColumn("subtree", F.col("name")), ["name"]))
    no_path = F.array().cast("array<struct<left: string, right: string>>")
    root = _tops(upper).select("tree", F.col("digest").alias("root"), no_path.alias("path"))
    tops = saved(_paths(upper, root).select(F.col("subtree").alias("tree"), F.col("digest").alias("subroot"), "root", "path"),
                 "manifest")
    return _paths(levels, tops).select(*[F.col("kept")[c].alias(c) for c in keep], F.col("digest").alias("leaf"),
                                       "subroot", "root", "path")


def proof_digest(path: Column) -> Column:
    """One digest for all siblings on the way from a leaf to the root."""
    return F.sha2(F.array_join(F.transform(path, lambda s: F.concat(s["left"], s["right"])), ""), 256)


def folded(leaf: Column, path: Column) -> Column:
    """The root that a leaf leads to with the siblings in ``path``: the true
    root, unless the row behind the leaf has changed."""
    return F.aggregate(path, leaf, lambda node, s: F.sha2(F.concat(s["left"], node, s["right"]), 256))

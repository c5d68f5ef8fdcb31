"""Mixing sources to target weights.

Every document gets a hash-random key. Within each source the documents are
put in the order of their keys, cut into ranges, and the running sum of their
sizes is put together from a sum within each range and the total of the ranges
before it. A source's budget is then a cut through this order, after as many
whole repeats of the source as it asks for.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from carepath.llm.storage import packed, saved, unpacked

WORD = r"[^\x20\x09-\x0D]+"
RANGE_BITS = 10  # each source is cut into 1024 ranges of the key
SOURCE_WEIGHTS = (5, 2, 1)


def words(text: Column) -> Column:
    """Number of words in a text; 0 for null."""
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")


def targets(sizes: dict, weights: dict, total: float, max_repeats: float) -> dict:
    """Share ``total`` among the sources by weight, none above ``max_repeats``
    times its size; what is cut off is shared among the others."""
    out, open_ = {}, set(sizes)
    while open_:
        share = (total - sum(out.values())) / sum(weights[s] for s in open_)
        full = {s for s in open_ if weights[s] * share >= max_repeats * sizes[s]}
        if not full:
            return out | {s: weights[s] * share for s in open_}
        out |= {s: float(max_repeats * sizes[s]) for s in full}
        open_ -= full
    return out


def cycled_weights(sources, cycle=SOURCE_WEIGHTS) -> dict:
    """Weights dealt in turn to the sources by code point, null last."""
    ordered = sorted(sources, key=lambda s: (s is None, s or ""))
    return {s: cycle[i % len(cycle)] for i, s in enumerate(ordered)}


def mix(docs: DataFrame, weigh=cycled_weights, ratio: float = 1.5, max_repeats: float = 2.0,
        seed: int = 7) -> DataFrame:
    """How much of each document the mix takes.

    ``weigh`` maps the sources to their weights, a table of configuration size
    that is handled in the caller's process. The mix is ``ratio`` times as
    large as the input, counted in words.

    Returns doc_id, size, source_size, target (the last two of its source),
    ``copies`` and taken = copies * size. A document is taken whole; the one
    that a budget ends in is taken if more than half of it lies before the
    cut. Null and empty texts have size 0, are taken as often as their
    neighbours in the order and add nothing. A null source is a source.
    Repeated rows are documents of their own. Reruns give the same mix.
    """
    key = F.xxhash64(F.lit(seed), "doc_id")
    sized = saved(docs.select("doc_id", "source", words(F.col("text")).alias("size"), key.alias("key"),
                              F.shiftright(key, 64 - RANGE_BITS).cast("int").alias("range")), "mix")
    ranges = sized.groupBy("source", "range").agg(F.sum("size").alias("range_size"))
    before = Window.partitionBy("source").orderBy("range").rowsBetween(Window.unboundedPreceding, -1)
    ranges = saved(ranges.withColumn("before", F.coalesce(F.sum("range_size").over(before), F.lit(0))), "mix")

    sizes = {r["source"]: r["size"] for r in ranges.groupBy("source").agg(F.sum("range_size").alias("size")).collect()}
    budget = targets(sizes, weigh(sizes), ratio * sum(sizes.values()), max_repeats)
    table = docs.sparkSession.createDataFrame(
        [(s, n, float(budget[s])) for s, n in sizes.items()], "source string, source_size long, target double")
    ranges = (ranges.withColumnRenamed("source", "_source").withColumnRenamed("range", "_range")
              .join(table, F.col("_source").eqNullSafe(F.col("source"))).drop("source"))

    within = (Window.partitionBy("source", "range").orderBy("key", "doc_id", "size")
              .rowsBetween(Window.unboundedPreceding, -1))
    placed = sized.withColumn("inside", F.coalesce(F.sum("size").over(within), F.lit(0))).join(
        ranges, F.col("source").eqNullSafe(F.col("_source")) & (F.col("range") == F.col("_range")))
    repeats = F.when(F.col("source_size") > 0, F.floor(F.col("target") / F.col("source_size"))).otherwise(F.lit(0))
    middle = F.col("before") + F.col("inside") + F.col("size") / 2
    in_cut = middle < F.col("target") - repeats * F.col("source_size")
    copies = (repeats + in_cut.cast("int")).cast("int")
    return placed.select("doc_id", "size", "source_size", "target", (copies * F.col("size")).alias("taken"),
                         copies.alias("copies"))


def mixed_documents(docs: DataFrame, **options) -> DataFrame:
    """The documents of a mix, repeated as often as it takes them, in the
    columns of ``docs``. Rows that share a doc_id are taken alike."""
    taken = mix(docs.select("doc_id", "source", "text"), **options).groupBy("doc_id").agg(F.max("copies").alias("copies"))
    taken = taken.where("copies > 0").withColumnRenamed("doc_id", "taken_id")
    kept = packed(docs, ["doc_id"]).join(taken, F.col("doc_id").eqNullSafe(F.col("taken_id")))
    return kept.withColumn("copy", F.explode(F.sequence(F.lit(1), F.col("copies")))).select(unpacked(["doc_id"], docs.columns))

"""Global order without a single-task window.

A window with no partition key runs in one task. Instead, rows are cut into
ordered ranges (``bucket``), each range is ranked or summed in parallel, and
per-range offsets from a table of at most ``n_ranges`` rows are joined back.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

HASH_RANGE_BITS = 12  # 4096 ranges of the 64-bit hash space


def seeded_hash(seed: int, *cols) -> Column:
    """Deterministic 64-bit hash of the key under a seed (partition-independent)."""
    return F.xxhash64(F.lit(seed), *cols)


def _range_offsets(df: DataFrame, bucket: str, sums: dict[str, Column]) -> DataFrame:
    per = df.groupBy(bucket).agg(*[F.sum(c).alias(n) for n, c in sums.items()])
    w = Window.orderBy(bucket).rowsBetween(Window.unboundedPreceding, -1)
    whole = Window.partitionBy(F.lit(0))
    cols = [bucket]
    for n in sums:
        cols.append(F.coalesce(F.sum(n).over(w), F.lit(0)).alias(f"_off_{n}"))
        cols.append(F.sum(n).over(whole).alias(f"_total_{n}"))
    return F.broadcast(per.select(*cols))


def global_rank(df: DataFrame, key: Column, tiebreak: list[str], out: str = "rank",
                bits: int = HASH_RANGE_BITS) -> DataFrame:
    """0-based rank of every row by ``(key, *tiebreak)``; ``key`` is a 64-bit
    hash, whose top bits define the ranges. Adds ``out`` and ``_total``."""
    d = df.withColumn("_key", key).withColumn("_bucket", F.shiftright("_key", 64 - bits))
    offsets = _range_offsets(d, "_bucket", {"n": F.lit(1)})
    w = Window.partitionBy("_bucket").orderBy("_key", *tiebreak)
    ranked = d.join(offsets, "_bucket", "inner").withColumn(
        out, (F.col("_off_n") + F.row_number().over(w) - 1).cast("long"))
    return ranked.withColumnRenamed("_total_n", "_total").drop("_key", "_bucket", "_off_n")


def running_sums(df: DataFrame, bucket: Column, order: list[Column], sums: list[str]) -> DataFrame:
    """Inclusive running sums of ``sums`` in the given order, plus totals.

    ``bucket`` must be a non-decreasing integer function of the order. Adds
    ``cum_<c>`` and ``total_<c>`` for each summed column.
    """
    d = df.withColumn("_bucket", bucket)
    offsets = _range_offsets(d, "_bucket", {c: F.col(c) for c in sums})
    w = (Window.partitionBy("_bucket").orderBy(*order)
         .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    d = d.join(offsets, "_bucket", "inner")
    for c in sums:
        d = (d.withColumn(f"cum_{c}", F.col(f"_off_{c}") + F.sum(c).over(w))
             .withColumnRenamed(f"_total_{c}", f"total_{c}").drop(f"_off_{c}"))
    return d.drop("_bucket")

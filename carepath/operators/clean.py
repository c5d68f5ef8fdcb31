"""Measurement cleaning: dominant-unit filter and percentile-based outliers.

Per-code statistics are computed from pre-aggregated counts (map-side
combined), so a code that holds a large share of all rows never has its raw
rows gathered in one place. The small per-code result is broadcast back
after its size is checked.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from carepath.session import checkpointed
from carepath.operators.joins import broadcast_if_bounded


def unit_decisions(df: DataFrame, code: str, unit: str, cut_off: float = 0.95) -> DataFrame:
    """Per code: its dominant unit, when two or more units exist and the most
    frequent one holds more than ``cut_off`` of the rows; else no unit.

    A null unit is a unit of its own.
    """
    counts = df.groupBy(code, unit).agg(F.count(F.lit(1)).alias("_n"))
    per_code = counts.groupBy(code).agg(
        F.count(F.lit(1)).alias("_units"), F.sum("_n").alias("_total"),
        F.max_by(F.struct(F.col(unit).alias("u")), "_n").alias("_top"),
        F.max("_n").alias("_top_n"))
    enforce = (F.col("_units") >= 2) & (F.col("_top_n") / F.col("_total") > cut_off)
    return per_code.select(code, enforce.alias("_enforce"), F.col("_top.u").alias("_unit"))


def dominant_unit_filter(df: DataFrame, code: str = "itemid", unit: str = "valueuom",
                         cut_off: float = 0.95, deciding: str | None = None) -> DataFrame:
    """Drop rows in minority units of codes whose top unit share exceeds the
    cut-off. Nothing is converted; codes below the cut-off keep all rows.

    ``deciding`` names a boolean column: only rows where it holds count for the
    shares, and codes without such a row drop out."""
    counted = df.filter(F.col(deciding)) if deciding else df
    decisions = broadcast_if_bounded(unit_decisions(counted, code, unit, cut_off))
    joined = df.join(decisions, code, "inner")
    keep = ~F.col("_enforce") | F.col(unit).eqNullSafe(F.col("_unit"))
    return joined.filter(keep).drop("_enforce", "_unit")


def unit_shares(counts: DataFrame, cut_off: float = 0.95) -> DataFrame:
    """Share of each unit within its item and whether it is the dominant one."""
    per_item = counts.groupBy("itemid").agg(
        F.sum("n").alias("_total"), F.count(F.lit(1)).alias("_units"),
        F.max_by(F.struct(F.col("valueuom").alias("u")), "n").alias("_top"))
    j = counts.join(per_item, "itemid", "inner")
    share = F.col("n") / F.col("_total")
    dominant = ((F.col("_units") >= 2) & (share > cut_off)
                & F.col("valueuom").eqNullSafe(F.col("_top.u")))
    return j.select("itemid", "valueuom", "n", share.alias("share"), dominant.alias("dominant"))


def exact_percentiles(df: DataFrame, code: str, value: str, percents: dict[str, float],
                      ranges: int = 256) -> DataFrame:
    """Exact, linearly interpolated percentiles of ``value`` per ``code``.

    Same definition as NumPy's default: position ``p / 100 * (n - 1)`` in the
    sorted values, interpolating between the two neighbouring order
    statistics. ``percents`` maps output column name to percent, e.g.
    ``{"lower": 0}``.

    No code's values are ever sorted in one place:

    1. values are reduced to distinct ``(code, value, count)`` rows, written
       once to the checkpoint folder;
    2. a mergeable quantile sketch cuts each code's distinct values into
       ``ranges`` ordered ranges;
    3. per-range counts (at most ``ranges`` rows per code) give each range's
       first and last rank;
    4. only the ranges holding a wanted rank are sorted, each in its own task,
       and the order statistics are read off there.
    """
    # Written once: the sketch, the range counts and the final ranking all read
    # this reduced table instead of scanning the events again.
    counts = checkpointed(df.filter(F.col(value).isNotNull())
                          .groupBy(code, value).agg(F.count(F.lit(1)).alias("_c")))
    probs = [i / ranges for i in range(1, ranges)]
    edges = broadcast_if_bounded(counts.groupBy(code).agg(
        F.percentile_approx(value, probs, 10 * ranges).alias("_edges")))
    ranged = counts.join(edges, code, "inner").withColumn(
        "_r", F.size(F.filter("_edges", lambda e: e < F.col(value)))).drop("_edges")
    per_range = ranged.groupBy(code, "_r").agg(F.sum("_c").alias("_rc"))
    w = Window.partitionBy(code).orderBy("_r").rowsBetween(Window.unboundedPreceding,
                                                           Window.currentRow)
    per_range = (per_range.withColumn("_r_end", F.sum("_rc").over(w) - 1)
                 .withColumn("_r_start", F.col("_r_end") - F.col("_rc") + 1)
                 .withColumn("_n", F.sum("_rc").over(Window.partitionBy(code))))
    targets = []
    for p in percents.values():
        pos = F.lit(p / 100.0) * (F.col("_n") - 1)
        targets += [F.floor(pos), F.ceil(pos)]
    holds = F.lit(False)
    for rank in targets:
        holds = holds | ((F.col("_r_start") <= rank) & (rank <= F.col("_r_end")))
    needed = broadcast_if_bounded(per_range.filter(holds).select(code, "_r", "_r_start", "_n"))
    cand = ranged.join(needed, [code, "_r"], "inner")
    wr = Window.partitionBy(code, "_r").orderBy(value).rowsBetween(Window.unboundedPreceding,
                                                                   Window.currentRow)
    ranked = (cand.withColumn("_end", F.col("_r_start") + F.sum("_c").over(wr) - 1)
              .withColumn("_start", F.col("_end") - F.col("_c") + 1))
    aggs = [F.first("_n").alias("_n")]
    for name, p in percents.items():
        pos = F.lit(p / 100.0) * (F.col("_n") - 1)
        lo_i, hi_i = F.floor(pos), F.ceil(pos)
        aggs += [
            F.max(F.when((F.col("_start") <= lo_i) & (lo_i <= F.col("_end")), F.col(value)))
            .alias(f"_{name}_lo"),
            F.max(F.when((F.col("_start") <= hi_i) & (hi_i <= F.col("_end")), F.col(value)))
            .alias(f"_{name}_hi"),
            F.first(pos - lo_i).alias(f"_{name}_frac"),
        ]
    per_code = ranked.groupBy(code).agg(*aggs)
    out = [code, F.col("_n").alias("n")]
    for name in percents:
        lo, hi, frac = F.col(f"_{name}_lo"), F.col(f"_{name}_hi"), F.col(f"_{name}_frac")
        out.append(F.when(frac == 0, lo).otherwise(lo + (hi - lo) * frac).alias(name))
    return per_code.select(*out)


def outlier_bounds(df: DataFrame, code: str, value: str, lo: float = 0.0,
                   hi: float = 98.0) -> DataFrame:
    return exact_percentiles(df, code, value, {"lower": lo, "upper": hi})


def approx_outlier_bounds(df: DataFrame, code: str, value: str, lo: float = 2.0,
                          hi: float = 98.0, accuracy: int = 10_000) -> DataFrame:
    """Per-code bounds from a mergeable quantile sketch (rank error about
    ``1 / accuracy`` of the code's rows); the count is exact."""
    v = df.filter(F.col(value).isNotNull())
    q = F.percentile_approx(value, [lo / 100.0, hi / 100.0], accuracy)
    return (v.groupBy(code).agg(F.count(F.lit(1)).alias("n"), q.alias("_q"))
            .select(code, "n", F.col("_q")[0].alias("lower"), F.col("_q")[1].alias("upper")))


def clip_outliers(df: DataFrame, code: str, value: str, lo: float = 0.0, hi: float = 98.0,
                  bounds: DataFrame | None = None, out_col: str = "value") -> DataFrame:
    """Drop null values, then clip each value into its code's bounds."""
    v = df.filter(F.col(value).isNotNull())
    b = bounds if bounds is not None else outlier_bounds(v, code, value, lo, hi)
    b = broadcast_if_bounded(b.select(code, "lower", "upper"))
    clipped = F.least(F.greatest(F.col(value), F.col("lower")), F.col("upper"))
    return v.join(b, code, "inner").withColumn(out_col, clipped).drop("lower", "upper")


def remove_outliers(df: DataFrame, code: str, value: str, lo: float = 0.0, hi: float = 98.0,
                    bounds: DataFrame | None = None) -> DataFrame:
    """Keep values inside their code's bounds (inclusive); null values drop."""
    v = df.filter(F.col(value).isNotNull())
    b = bounds if bounds is not None else outlier_bounds(v, code, value, lo, hi)
    b = broadcast_if_bounded(b.select(code, "lower", "upper"))
    return (v.join(b, code, "inner")
            .filter(F.col(value).between(F.col("lower"), F.col("upper")))
            .drop("lower", "upper"))

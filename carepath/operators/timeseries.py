"""Regular time series: observation windows, hour buckets and dense grids.

Grids are built without joins: observed bucket values of one (visit, code)
pair are gathered into a map that holds at most ``n_buckets`` entries, and the
dense series (with forward/backward fill or medication carry-forward) is
computed from that map with higher-order functions, then exploded. Only
observed pairs are densified, so the grid is never visits x all codes.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from carepath.functions.time import floor_div, hours_between


def n_buckets(hours: int, bucket: int) -> int:
    if bucket <= 0 or bucket > hours:
        raise ValueError("bucket size must be in 1..window hours")
    return hours // bucket


def with_stay_hours(visits: DataFrame, start: str, end: str, out: str = "L") -> DataFrame:
    """Stay length in whole hours, rounded down."""
    return visits.withColumn(out, hours_between(start, end))


def point_buckets(events: DataFrame, hours: int, bucket: int, anchor: str = "first",
                  h: str = "h", stay_len: str = "L") -> DataFrame:
    """Assign point events (hour offset ``h``) to buckets of the window.

    ``anchor="first"`` keeps the first ``hours`` of the stay; ``"last"`` keeps
    the last ``hours`` before discharge by shifting offsets by ``L - hours``.
    Events must lie in ``0 <= h < L``; buckets are ``0 .. hours // bucket - 1``.
    """
    nb = n_buckets(hours, bucket)
    ev = events.filter((F.col(h) >= 0) & (F.col(h) < F.col(stay_len)))
    s = F.col(h) if anchor == "first" else F.col(h) - (F.col(stay_len) - F.lit(hours))
    ev = ev.withColumn("_s", s).filter(F.col("_s") >= 0)
    ev = ev.withColumn("t", floor_div("_s", bucket).cast("int")).drop("_s")
    return ev.filter(F.col("t") < nb)


def bucket_means(events: DataFrame, keys: list[str], value: str) -> DataFrame:
    """Mean value per (keys, t)."""
    return events.groupBy(*keys, "t").agg(F.avg(value).alias("value"))


def window_means(events: DataFrame, keys: list[str], value: str, nb: int) -> DataFrame:
    """Mean over all ``nb`` buckets of the window, empty ones counting as 0."""
    return bucket_means(events, keys, value).groupBy(*keys).agg((F.sum("value") / nb).alias("value"))


def _last_key_at_or_before(keys: Column, t: Column) -> Column:
    return F.array_max(F.filter(keys, lambda k: k <= t))


def _first_key_after(keys: Column, t: Column) -> Column:
    return F.array_min(F.filter(keys, lambda k: k > t))


def _lookup(m: Column, k: Column) -> Column:
    return F.when(k.isNotNull(), F.try_element_at(m, k))


def dense_series(observed: DataFrame, keys: list[str], nb: int, impute: bool,
                 backfill: bool = True) -> DataFrame:
    """A dense series ``cells`` (t = 0 .. nb - 1, signal, value) for each observed key combination.

    ``observed`` has one row per (keys, t) with ``value``. ``signal`` is 1
    where observed. Unobserved buckets get 0, or with ``impute`` the last
    earlier observation, else (``backfill``) the first later one, else the
    mean of the observed buckets.
    """
    g = observed.groupBy(*keys).agg(
        F.map_from_entries(F.collect_list(F.struct("t", "value"))).alias("_m"))
    m = F.col("_m")
    ks = F.map_keys(m)

    def cell(t: Column) -> Column:
        seen = F.try_element_at(m, t)
        if impute:
            later = (_lookup(m, _first_key_after(ks, t)) if backfill else
                     F.aggregate(F.map_values(m), F.lit(0.0), lambda a, v: a + v) / F.size(ks))
            filled = F.coalesce(seen, _lookup(m, _last_key_at_or_before(ks, t)), later)
        else:
            filled = F.coalesce(seen, F.lit(0.0))
        return F.struct(t.alias("t"), F.when(F.array_contains(ks, t), 1).otherwise(0)
                        .alias("signal"), filled.cast("double").alias("value"))

    return g.select(*keys, F.transform(F.sequence(F.lit(0), F.lit(nb - 1)), cell).alias("cells"))


def dense_grid(observed: DataFrame, keys: list[str], nb: int, impute: bool, backfill: bool = True) -> DataFrame:
    """:func:`dense_series` with a row for each bucket."""
    return in_rows(dense_series(observed, keys, nb, impute, backfill))


def in_rows(series: DataFrame) -> DataFrame:
    """One row for each of the ``cells`` of a series."""
    return series.select(*[c for c in series.columns if c != "cells"], F.inline("cells"))


def interval_window(events: DataFrame, hours: int, start: str = "start", stop: str = "stop",
                    stay_len: str = "L") -> DataFrame:
    """Keep intervals that run forward and start inside the stay and window;
    clip their stop to the stay and the window."""
    ev = events.filter(F.col(stop).isNotNull() & (F.col(stop) > F.col(start))
                       & (F.col(start) < F.col(stay_len)) & (F.col(start) <= hours))
    return ev.withColumn(stop, F.least(F.col(stop), F.col(stay_len), F.lit(hours)))


def last_interval_window(events: DataFrame, hours: int, start: str = "start", stop: str = "stop",
                         stay_len: str = "L") -> DataFrame:
    """Intervals that reach into the last ``hours`` of the stay, with offsets
    from the start of that window; what already runs then starts at 0."""
    ev = events.filter((F.col(stop) > F.col(start)) & (F.col(start) < F.col(stay_len)))
    shift = F.col(stay_len) - hours
    ev = ev.withColumn(stop, F.least(F.col(stop), F.col(stay_len)) - shift).filter(F.col(stop) >= 0)
    return ev.withColumn(start, F.greatest(F.col(start) - shift, F.lit(0)))


def start_bucket(events: DataFrame, bucket: int, nb: int, start: str = "start") -> DataFrame:
    """Bucket of an interval's start; negative starts fall in no bucket."""
    ev = events.withColumn("k", floor_div(start, bucket).cast("int"))
    return ev.filter((F.col("k") >= 0) & (F.col("k") < nb))


def carried_cells(per_bucket: DataFrame, keys: list[str], nb: int, channels: list[str],
                  dose: str | None = None) -> DataFrame:
    """Carry bucket values forward over the ``cells`` t = 0 .. nb - 1 of each series.

    ``per_bucket`` has one row per (keys, k) with ``stop_k`` (stop in bucket
    units) and the ``channels`` columns. Each column is carried separately from
    the latest bucket at or before ``t`` where it is non-null. ``signal`` is 1
    while the carried stop lies after ``t``. Channel values are the carried
    value while active, else 0. With ``dose`` naming a channel, an active
    bucket without any dose so far gets -1 for it.
    """
    entries = F.struct("stop_k", *channels)
    g = per_bucket.groupBy(*keys).agg(
        F.map_from_entries(F.collect_list(F.struct("k", entries))).alias("_m"))
    m = F.col("_m")

    def carried(field: str, t: Column) -> Column:
        ks = F.map_keys(F.map_filter(m, lambda k, v: v[field].isNotNull()))
        k = _last_key_at_or_before(ks, t)
        return F.when(k.isNotNull(), F.try_element_at(m, k)[field])

    def cell(t: Column) -> Column:
        stop = carried("stop_k", t)
        active = F.coalesce(stop - t > 0, F.lit(False))
        out = [t.alias("t"), F.when(active, 1).otherwise(0).alias("signal")]
        for ch in channels:
            v = carried(ch, t)
            if ch == dose:
                v = F.coalesce(v, F.lit(-1.0))
            out.append(F.when(active, F.coalesce(v, F.lit(0.0))).otherwise(0.0)
                       .cast("double").alias(ch))
        return F.struct(*out)

    return g.select(*keys, F.transform(F.sequence(F.lit(0), F.lit(nb - 1)), cell).alias("cells"))


def carried_series(per_bucket: DataFrame, keys: list[str], nb: int, channels: list[str],
                   dose: str | None = None) -> DataFrame:
    """:func:`carried_cells` with a row for each bucket."""
    return in_rows(carried_cells(per_bucket, keys, nb, channels, dose))


def presence_grid(events: DataFrame, keys: list[str], nb: int) -> DataFrame:
    """Dense 0/1 series of presence-only events already assigned to buckets
    ``t``: one row per observed (keys) pair and bucket, value 1 where seen."""
    observed = events.select(*keys, "t").distinct().withColumn("value", F.lit(1.0))
    return dense_grid(observed, keys, nb, impute=False)

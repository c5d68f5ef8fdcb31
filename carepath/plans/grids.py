"""Model-ready regular time series over cohort stays.

Every grid job: pick the cohort and window, take the cohort's cleaned events,
bucket them, and densify only the observed (visit, code) pairs. The label is
carried as a grouping key (it depends on the visit alone), so no join back to
the cohort is needed after aggregation.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from carepath.functions.text import lenient_number
from carepath.functions.time import hours_between
from carepath.operators import events as ev
from carepath.operators import timeseries as ts
from carepath.operators.clean import clip_outliers
from carepath.operators.codes import with_drug_name
from carepath.operators.cohort import CohortSpec
from carepath.plans.cohorts import HOSP_MORTALITY, ICU_MORTALITY, cohort_frame
from carepath.plans.output import JobOutput
from carepath.plans.summaries import allow_list_selection
from carepath.sources.tables import Tables

GRID_COLUMNS = ["stay_id", "itemid", "t", "signal", "value", "label"]


def grid_stays(tables: Tables, spec: CohortSpec, min_hours: int) -> DataFrame:
    """Cohort stays with ``L`` (whole hours) of at least ``min_hours`` (and > 0)."""
    c = ts.with_stay_hours(cohort_frame(tables, spec), *spec.bounds)
    return c.filter((F.col("L") >= min_hours) & (F.col("L") > 0))


def chart_window_events(tables: Tables, stays: DataFrame, hours: int, bucket: int,
                        anchor: str) -> DataFrame:
    """Cleaned chart rows (features of the ICU mortality cohort) of ``stays``,
    bucketed in the window; carries ``label``.

    Unit shares are taken over all mortality-cohort stays, so the grid's stays
    (with ``L`` and ``label``) are attached to that stay-level table first and
    the chart rows are joined once.
    """
    base = cohort_frame(tables, ICU_MORTALITY).select("stay_id", "intime").join(
        stays.select("stay_id", "L", "label"), "stay_id", "left")
    chart = ev.chart_events(tables.chartevents, base, carry=("L", "label"))
    chart = chart.filter(F.col("L").isNotNull()).withColumn(
        "h", hours_between("intime", "charttime"))
    return ts.point_buckets(chart, hours, bucket, anchor)


def chart_series(tables: Tables, spec: CohortSpec, hours: int, bucket: int, min_hours: int,
                 anchor: str, impute: bool) -> DataFrame:
    """One row per stay and chart item, with its ``cells``."""
    stays = grid_stays(tables, spec, min_hours)
    events = chart_window_events(tables, stays, hours, bucket, anchor)
    keys = ["stay_id", "itemid", "label"]
    observed = ts.bucket_means(events, keys, "valuenum")
    return ts.dense_series(observed, keys, ts.n_buckets(hours, bucket), impute)


def chart_grid(tables: Tables, spec: CohortSpec, hours: int, bucket: int, min_hours: int,
               anchor: str, impute: bool) -> DataFrame:
    return ts.in_rows(chart_series(tables, spec, hours, bucket, min_hours, anchor, impute)).select(*GRID_COLUMNS)


def _write_grid(spark: SparkSession, grid: DataFrame, stays: DataFrame, job: str,
                out_dir: str | None) -> DataFrame:
    out = JobOutput(spark, job, out_dir)
    written = out.write(grid, "grid")
    out.write(stays.select("stay_id", "label"), "labels")
    out.write(written.select("itemid").distinct(), "features")
    return written


def los_window_grid(spark: SparkSession, root: str, hours: int = 24, bucket: int = 4,
                    n_days: int = 3, out_dir: str | None = None) -> DataFrame:
    """First ``hours`` of each chart measurement of adult ICU stays lasting at
    least that long, in ``bucket``-hour means with gaps filled; label: stay
    longer than ``n_days`` days."""
    t = Tables(spark, root)
    spec = CohortSpec("icu", "los", los_threshold=n_days)
    grid = chart_grid(t, spec, hours, bucket, hours, "first", impute=True)
    return _write_grid(spark, grid, grid_stays(t, spec, hours), "los_grid", out_dir)


def mortality_window_grid(spark: SparkSession, root: str, hours: int = 72, bucket: int = 1,
                          gap: int = 2, impute: bool = False,
                          out_dir: str | None = None) -> DataFrame:
    """First ``hours`` of chart data in ``bucket``-hour means for stays that
    leave a ``gap``-hour margin before the outcome; label: death in the stay."""
    t = Tables(spark, root)
    grid = chart_grid(t, ICU_MORTALITY, hours, bucket, hours + gap, "first", impute)
    return _write_grid(spark, grid, grid_stays(t, ICU_MORTALITY, hours + gap),
                       "mortality_grid", out_dir)


def readmission_window_grid(spark: SparkSession, root: str, hours: int = 72, bucket: int = 1,
                            gap_days: int = 30, impute: bool = False,
                            out_dir: str | None = None) -> DataFrame:
    """Last ``hours`` before ICU discharge in ``bucket``-hour means; label:
    return to ICU within ``gap_days``."""
    t = Tables(spark, root)
    spec = CohortSpec("icu", "readmission", gap_days=gap_days)
    grid = chart_grid(t, spec, hours, bucket, hours, "last", impute)
    return _write_grid(spark, grid, grid_stays(t, spec, hours), "readmission_grid", out_dir)


def dose_series(orders: DataFrame, keys: list[str], hours: int, bucket: int,
                anchor: str = "first") -> DataFrame:
    """Activity and current dose in each bucket of the window, from drug
    orders with ``start`` and ``stop`` (hours from admission), ``L`` and ``dose``."""
    nb = ts.n_buckets(hours, bucket)
    window = ts.interval_window if anchor == "first" else ts.last_interval_window
    # One shuffle on the keys serves both aggregation levels below.
    rx = ts.start_bucket(window(orders, hours), bucket, nb).repartition(*keys)
    per_bucket = rx.groupBy(*keys, "k").agg(
        (F.max("stop") / F.lit(float(bucket))).alias("stop_k"), F.avg("dose").alias("value"))
    return ts.carried_series(per_bucket, keys, nb, ["value"], dose="value")


def medication_exposure(tables: Tables, hours: int = 72, bucket: int = 2) -> DataFrame:
    """Per admission and drug: activity and current dose in each bucket."""
    visits = grid_stays(tables, HOSP_MORTALITY, hours)
    rx = tables.prescriptions.select("hadm_id", "starttime", "stoptime", "drug", "dose_val_rx")
    rx = rx.join(visits.select("hadm_id", "admittime", "L"), "hadm_id", "inner")
    rx = (with_drug_name(rx).withColumn("dose", lenient_number("dose_val_rx"))
          .withColumn("start", hours_between("admittime", "starttime"))
          .withColumn("stop", hours_between("admittime", "stoptime")))
    return dose_series(rx, ["hadm_id", "drug_name"], hours, bucket)


def medication_exposure_grid(spark: SparkSession, root: str, hours: int = 72, bucket: int = 2,
                             out_dir: str | None = None) -> DataFrame:
    """Whether each drug of an admission is active per bucket, and its dose."""
    grid = medication_exposure(Tables(spark, root), hours, bucket)
    return JobOutput(spark, "medication_grid", out_dir).write(grid, "grid")


def infusion_series(tables: Tables, hours: int = 72, bucket: int = 1, gap: int = 2,
                    spec: CohortSpec = ICU_MORTALITY, anchor: str = "first") -> DataFrame:
    """One row per stay and infusion item, with its ``cells``."""
    stays = grid_stays(tables, spec, hours + gap)
    inf = ev.infusion_events(tables.inputevents, cohort_frame(tables, spec))
    inf = (inf.join(stays.select("stay_id", "L", "label"), "stay_id", "inner")
           .withColumnRenamed("start_hours_from_admit", "start")
           .withColumnRenamed("stop_hours_from_admit", "stop"))
    nb = ts.n_buckets(hours, bucket)
    # One shuffle on (stay, item) serves the order, bucket and series levels.
    window = ts.interval_window if anchor == "first" else ts.last_interval_window
    inf = ts.start_bucket(window(inf, hours), bucket, nb).repartition("stay_id", "itemid")
    # A readmission model looks at what runs towards discharge, so an order lasts to its latest stop.
    stop = F.avg("stop") if anchor == "first" else F.max("stop")
    per_order = inf.groupBy("stay_id", "itemid", "label", "orderid", "k").agg(
        stop.alias("stop"), F.avg("rate").alias("rate"), F.avg("amount").alias("amount"))
    per_bucket = per_order.groupBy("stay_id", "itemid", "label", "k").agg(
        (F.avg("stop") / F.lit(float(bucket))).alias("stop_k"), F.avg("rate").alias("rate"),
        F.avg("amount").alias("amount"))
    return ts.carried_cells(per_bucket, ["stay_id", "itemid", "label"], nb, ["rate", "amount"])


def infusion_grid(tables: Tables, hours: int = 72, bucket: int = 1, gap: int = 2,
                  spec: CohortSpec = ICU_MORTALITY, anchor: str = "first") -> DataFrame:
    return ts.in_rows(infusion_series(tables, hours, bucket, gap, spec, anchor))


def icu_infusion_grid(spark: SparkSession, root: str, hours: int = 72, bucket: int = 1,
                      gap: int = 2, out_dir: str | None = None) -> DataFrame:
    """Hourly activity, rate and amount of each infusion item per ICU stay."""
    grid = infusion_grid(Tables(spark, root), hours, bucket, gap).drop("label")
    return JobOutput(spark, "infusion_grid", out_dir).write(grid, "grid")


def readmission_infusion_grid(spark: SparkSession, root: str, hours: int = 72, bucket: int = 1,
                              gap_days: int = 30, out_dir: str | None = None) -> DataFrame:
    """Activity, rate and amount of each infusion over the last ``hours``
    before ICU discharge; label: return to ICU within ``gap_days``."""
    spec = CohortSpec("icu", "readmission", gap_days=gap_days)
    grid = infusion_grid(Tables(spark, root), hours, bucket, 0, spec, "last")
    return JobOutput(spark, "readmission_infusions", out_dir).write(
        grid.select("stay_id", "itemid", "t", "signal", "rate", "amount", "label"), "grid")


def feature_coverage(spark: SparkSession, root: str, hours: int = 72, bucket: int = 1,
                     gap: int = 2) -> DataFrame:
    """Per chart item of the mortality grid: stays observing it, their share
    of all grid stays, and mean observed buckets per observing stay; guides
    which items to keep as features."""
    t = Tables(spark, root)
    stays = grid_stays(t, ICU_MORTALITY, hours + gap)
    events = chart_window_events(t, stays, hours, bucket, "first")
    per_pair = events.groupBy("stay_id", "itemid", "t").agg(F.first("t")).groupBy("itemid", "stay_id").agg(
        F.count("*").alias("_obs"))
    total = stays.count()
    per_item = per_pair.groupBy("itemid").agg(F.count(F.lit(1)).alias("stays"),
                                              F.avg("_obs").alias("mean_buckets"))
    return per_item.select("itemid", "stays", F.try_divide(
        F.col("stays").cast("double"), F.lit(float(total))).alias("coverage"), "mean_buckets")


def lab_grid(tables: Tables, hours: int = 72, bucket: int = 1, gap: int = 2,
             impute: bool = False) -> DataFrame:
    """First ``hours`` of each lab test of adult admissions long enough to
    leave a ``gap``-hour margin, in ``bucket``-hour means; label: death in
    hospital. Lab rows are the cohort's repaired, dominant-unit lab table."""
    visits = grid_stays(tables, HOSP_MORTALITY, hours + gap)
    labs = ev.lab_events(tables.labevents, cohort_frame(tables, HOSP_MORTALITY), tables.admissions)
    labs = (labs.join(visits.select("hadm_id", "L", "label"), "hadm_id", "inner")
            .withColumn("h", hours_between("admittime", "charttime"))
            .repartition("hadm_id", "itemid"))
    events = ts.point_buckets(labs, hours, bucket, "first")
    keys = ["hadm_id", "itemid", "label"]
    observed = ts.bucket_means(events, keys, "valuenum")
    grid = ts.dense_grid(observed, keys, ts.n_buckets(hours, bucket), impute)
    return grid.select("hadm_id", "itemid", "t", "signal", "value", "label")


def hosp_lab_window_grid(spark: SparkSession, root: str, hours: int = 72, bucket: int = 1,
                         gap: int = 2, impute: bool = False,
                         out_dir: str | None = None) -> DataFrame:
    """Hospital counterpart of the ICU grids: first ``hours`` of lab results
    per admission in hourly means, with the in-hospital mortality label."""
    t = Tables(spark, root)
    grid = lab_grid(t, hours, bucket, gap, impute)
    out = JobOutput(spark, "hosp_lab_grid", out_dir)
    written = out.write(grid, "grid")
    out.write(grid_stays(t, HOSP_MORTALITY, hours + gap).select("hadm_id", "label"), "labels")
    return written


#: Window of each ICU task's chart grid: cohort, hours, bucket, hours that a stay must last, side, and whether gaps are filled.
TASK_GRIDS = {
    "mortality": (ICU_MORTALITY, 72, 1, 74, "first", False),
    "los": (CohortSpec("icu", "los"), 24, 4, 24, "first", True),
    "readmission": (CohortSpec("icu", "readmission"), 72, 1, 72, "last", False),
}


def cleaned_task_grids(spark: SparkSession, root: str, chart_items: DataFrame | None = None, lo: float = 0.0,
                       hi: float = 98.0, out_dir: str | None = None) -> DataFrame:
    """The chart grids of all ICU prediction tasks from one cleaned chart table.

    Rows are de-duplicated, in dominant units, of the items in ``chart_items``
    (rows ``itemid``; all items without it), and clipped to the item's exact
    percentiles. They are written once, in buckets of the stay, so that no task
    reads the raw events or shuffles the cleaned ones. Each task's grid is
    written, and the labels of all its stays, also of those without events."""
    t = Tables(spark, root)
    out = JobOutput(spark, "cleaned_task_grids", out_dir)
    chart = ev.chart_events(t.chartevents, cohort_frame(t, ICU_MORTALITY))
    if chart_items is not None:
        chart = allow_list_selection(chart, chart_items, "itemid")
    selected = out.write(chart.select("stay_id", "itemid", "intime", "charttime", "valuenum"), "selected")
    cleaned = out.write_bucketed(clip_outliers(selected, "itemid", "valuenum", lo, hi, out_col="value").select(
        "stay_id", "itemid", hours_between("intime", "charttime").alias("h"), "value"), "events", "stay_id")
    grids = []
    for task, (spec, hours, bucket, min_hours, anchor, impute) in TASK_GRIDS.items():
        stays = out.write(grid_stays(t, spec, min_hours).select("stay_id", "L", "label"), f"{task}_labels")
        grid = out.write(cleaned_grid(cleaned, stays, hours, bucket, anchor, impute), f"{task}_grid")
        grids.append(grid.select(F.lit(task).alias("task"), *GRID_COLUMNS))
    return reduce(DataFrame.unionByName, grids)


def cleaned_grid(events: DataFrame, stays: DataFrame, hours: int, bucket: int, anchor: str, impute: bool) -> DataFrame:
    """The dense grid of ``stays`` from cleaned events (stay_id, itemid, h, value)."""
    placed = ts.point_buckets(events.join(stays, "stay_id"), hours, bucket, anchor)
    keys = ["stay_id", "itemid", "label"]
    return ts.dense_grid(ts.bucket_means(placed, keys, "value"), keys, ts.n_buckets(hours, bucket), impute).select(*GRID_COLUMNS)

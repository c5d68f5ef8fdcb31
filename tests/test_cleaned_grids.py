"""Grids from the cleaned chart table against the standard grids and by hand."""

import datetime as dt
from collections import defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from carepath.plans import features, grids
from carepath.plans.output import JobOutput
from carepath.sources.tables import Tables


def test_task_grids_match_the_standard_grids(spark, data_root, tmp_path):
    root = f"{data_root}/sf0.01"
    items = [r.itemid for r in Tables(spark, root).chartevents.where("valuenum is not null").groupBy("itemid").count()
             .orderBy(F.desc("count"), "itemid").limit(9).collect()]
    got = grids.cleaned_task_grids(spark, root, spark.createDataFrame([(i,) for i in items], "itemid long"),
                                   out_dir=str(tmp_path / "out"))
    bounds = defaultdict(list)
    for r in features.icu_chart_features(spark, root).where(F.col("itemid").isin(items)).collect():
        bounds[r.itemid].append(r.valuenum)
    bounds = {i: np.percentile(v, [0, 98]) for i, v in bounds.items()}
    by_task = defaultdict(dict)
    for r in got.collect():
        by_task[r.task][r.stay_id, r.itemid, r.t] = (r.signal, r.label)
        if r.signal:
            assert bounds[r.itemid][0] - 1e-9 <= r.value <= bounds[r.itemid][1] + 1e-9
    for task, grid in (("mortality", grids.mortality_window_grid), ("los", grids.los_window_grid),
                       ("readmission", grids.readmission_window_grid)):
        want = {(r.stay_id, r.itemid, r.t): (r.signal, r.label) for r in grid(spark, root).collect() if r.itemid in items}
        assert by_task[task] == want
        labels = spark.read.parquet(str(tmp_path / "out" / f"{task}_labels"))
        assert {k[0] for k in want} <= {r.stay_id for r in labels.collect()}


def test_values_are_clipped_before_they_are_averaged(spark, tmp_path):
    """Made up: one stay with 99 readings of 1 to 99 and one far off, all in its first hour."""
    start = dt.datetime(2150, 1, 1)
    tables = {
        "patients": spark.createDataFrame([(1, 50, None)], "subject_id long, anchor_age int, dod date"),
        "admissions": spark.createDataFrame([(1, 10, start)], "subject_id long, hadm_id long, admittime timestamp_ntz"),
        "icustays": spark.createDataFrame([(1, 10, 100, start, start + dt.timedelta(days=4), 4.0)],
                                          "subject_id long, hadm_id long, stay_id long, intime timestamp_ntz, "
                                          "outtime timestamp_ntz, los double"),
        "chartevents": spark.createDataFrame(
            [(100, start + dt.timedelta(seconds=i), 7, float(9999 if i == 99 else i + 1), "bpm") for i in range(100)],
            "stay_id long, charttime timestamp_ntz, itemid long, valuenum double, valueuom string")}
    for name, table in tables.items():
        table.write.parquet(str(tmp_path / f"{name}.parquet"))
    values = [*range(1, 100), 9999]
    low, high = np.percentile(values, [0, 98])
    got = grids.cleaned_task_grids(spark, str(tmp_path)).where("signal = 1").collect()
    assert {(r.task, r.itemid, r.t, r.label) for r in got} == {("mortality", 7, 0, 0), ("los", 7, 0, 1)}
    assert all(r.value == pytest.approx(np.clip(values, low, high).mean()) for r in got)


def test_grid_from_bucketed_events_shuffles_none_of_them(spark):
    n = 20_000
    events = spark.range(n).select((F.col("id") % 500).alias("stay_id"), (F.col("id") % 7).alias("itemid"),
                                   (F.col("id") % 30).alias("h"), F.lit(1.0).alias("value"))
    out = JobOutput(spark, "bucketed")
    written = out.write_bucketed(events, "events", "stay_id")
    stays = spark.range(500).select(F.col("id").alias("stay_id"), F.lit(40).alias("L"), F.lit(0).alias("label"))
    plan = grids.cleaned_grid(written, F.broadcast(stays), 24, 1, "first", False)._jdf.queryExecution().executedPlan().toString()
    assert "Exchange hashpartitioning" not in plan

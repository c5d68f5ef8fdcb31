"""Classifiers on small made-up tables with known signals."""

import datetime as dt
import math

import pytest
from pyspark.ml.functions import array_to_vector

from carepath.operators.cohort import CohortSpec, label_visits
from carepath.operators.timeseries import last_interval_window


@pytest.fixture(scope="module")
def stays(spark):
    """120 stays with 40 ethnicity labels; the first feature is the label."""
    rows = [(i, i % 3, i % 2, [float(i % 2), 0.5], "MF"[i % 2], f"group {i % 40}", "Other", 30 + i % 50)
            for i in range(120)]
    df = spark.createDataFrame(rows, "stay_id long, fold int, label int, dyn array<double>, gender string, "
                                     "ethnicity string, insurance string, age int")
    return df.withColumn("dyn", array_to_vector("dyn"))


def test_stay_without_discharge_is_set_apart(spark):
    t = dt.datetime(2150, 1, 1)
    visit = spark.createDataFrame([(1, 1, t, None, dt.date(2150, 3, 1))],
                                  "subject_id long, stay_id long, intime timestamp_ntz, outtime timestamp_ntz, dod date")
    valid, invalid = label_visits(visit, CohortSpec("icu", "readmission"))
    assert (valid.count(), invalid.count()) == (0, 1)


def test_running_infusion_counts_from_the_start_of_the_last_window(spark):
    rows = spark.createDataFrame([(20, 40, 100), (10, 20, 100), (90, 120, 100), (100, 110, 100)],
                                 "start long, stop long, L long")
    got = sorted((r.start, r.stop) for r in last_interval_window(rows, 72).collect())
    assert got == [(0, 12), (62, 72)]

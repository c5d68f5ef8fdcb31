"""Edge cases of the operators on small, hand-built rows."""

import datetime as dt
import math

import pytest
from pyspark.sql import functions as F

from carepath.functions.time import days_between, hours_between
from carepath.operators import timeseries as ts
from carepath.operators.clean import clip_outliers, dominant_unit_filter, remove_outliers
from carepath.operators.codes import attach_generic_names, to_icd10, with_drug_name, with_epc
from carepath.operators.cohort import los_label, mortality_label, readmission_label
from carepath.operators.events import impute_admission_ids
from carepath.operators.notes import mention_table, sections
from carepath.plans.tokens import grow_dictionary, patient_history_rows, quartile_token_rows


def T(day, hour=0, minute=0, month=1):
    return dt.datetime(2150, month, day, hour, minute)


def test_mortality_label_uses_midnight_of_death_date(spark):
    rows = [(i, T(1, 10), T(5, 8), d) for i, d in enumerate(
        [dt.date(2150, 1, 1), dt.date(2150, 1, 3), dt.date(2150, 1, 5), dt.date(2150, 1, 6), None])]
    df = spark.createDataFrame(rows, "id int, a timestamp_ntz, b timestamp_ntz, dod date")
    got = [r.label for r in mortality_label(df, "a", "b").orderBy("id").collect()]
    assert got == [0, 1, 1, 0, 0]


def test_stay_length_label_is_strict_and_floored(spark):
    df = spark.createDataFrame([(1, T(1), T(4, 23)), (2, T(1), T(5))],
                               "id int, a timestamp_ntz, b timestamp_ntz")
    df = df.withColumn("los_days", days_between("a", "b"))
    assert [r.label for r in los_label(df, "los_days", 3).orderBy("id").collect()] == [0, 1]
    icu = spark.createDataFrame([(1, 3.0), (2, 3.01)], "id int, los double")
    assert [r.label for r in los_label(icu, "los", 3).orderBy("id").collect()] == [0, 1]


def test_readmission_any_later_visit_within_gap(spark):
    base = dt.datetime(2150, 1, 1)
    spans = {"A": (0, 10), "B": (5, 8), "C": (40, 41), "D": (41, 42)}
    rows = [(7, k, base + dt.timedelta(days=a), base + dt.timedelta(days=b))
            for k, (a, b) in spans.items()]
    df = spark.createDataFrame(rows, "subject_id long, v string, s timestamp_ntz, e timestamp_ntz")
    got = {r.v: r.label for r in readmission_label(df, "v", "s", "e", 30).collect()}
    assert got == {"A": 1, "B": 0, "C": 0, "D": 0}


def test_readmission_never_matches_itself(spark):
    # A visit discharged before it was admitted would fall in its own window.
    rows = [(1, "x", T(10), T(9))]
    df = spark.createDataFrame(rows, "subject_id long, v string, s timestamp_ntz, e timestamp_ntz")
    assert readmission_label(df, "v", "s", "e", 30).collect()[0].label == 0


def test_icd9_maps_first_listed_target(spark):
    icd_map = spark.createDataFrame([(1, "428", "d", "I509"), (2, "428", "d", "I501")],
                                    "line_no int, diagnosis_code string, diagnosis_description string, icd10cm string")
    dx = spark.createDataFrame([(1, "4280", 9), (2, "V999", 9), (3, "J449", 10)],
                               "id int, icd_code string, icd_version int")
    got = [(r.new_code, r.root) for r in to_icd10(dx, icd_map).orderBy("id").collect()]
    assert got == [("I509", "I50"), (None, None), ("J449", "J44")]


def test_drug_names_product_keys_and_classes(spark):
    rx = spark.createDataFrame([(1, " Drug A ", "2751001"), (2, "Drug B", None)],
                               "id int, drug string, ndc string")
    ndc = spark.createDataFrame([(1, "0002-7510", "GenA", "X [EPC],Y [MoA]")],
                                "line_no int, productndc string, nonproprietaryname string, pharm_classes string")
    out = with_epc(attach_generic_names(with_drug_name(rx), ndc, with_classes=True)).collect()
    assert len(out) == 1
    r = out[0]
    assert (r.drug_name, r.product_key, r.generic_name, r.epc) == ("drug_a", "000027510", "gena", ["X [EPC]"])


def test_admission_imputation_by_calendar_date(spark):
    adm = spark.createDataFrame([(1, 1, T(1, 10), T(5, 8)), (1, 2, T(5, 20), T(9))],
                                "subject_id long, hadm_id long, admittime timestamp_ntz, dischtime timestamp_ntz")
    labs = spark.createDataFrame([(1, 1, None, T(1, 2)), (2, 1, None, T(5, 6)), (3, 1, None, T(10)),
                                  (4, 1, 9, T(10))],
                                 "labevent_id long, subject_id long, hadm_id long, charttime timestamp_ntz")
    got = {r.labevent_id: (r.hadm_id, r.imputed)
           for r in impute_admission_ids(labs, adm).collect()}
    assert got == {1: (1, True), 2: (2, True), 3: (None, False), 4: (9, False)}


def test_dominant_unit_share_above_cut_off(spark):
    rows = [("A", "mg")] * 96 + [("A", "g")] * 4 + [("B", "mg")] * 95 + [("B", "g")] * 5
    df = spark.createDataFrame(rows, "itemid string, valueuom string")
    got = {r.itemid: r.n for r in dominant_unit_filter(df).groupBy("itemid")
           .agg(F.count(F.lit(1)).alias("n")).collect()}
    assert got == {"A": 96, "B": 100}


def test_null_unit_is_a_unit_of_its_own(spark):
    rows = [("A", None)] * 97 + [("A", "mg")] * 3
    df = spark.createDataFrame(rows, "itemid string, valueuom string")
    assert dominant_unit_filter(df).filter(F.col("valueuom").isNull()).count() == 97
    assert dominant_unit_filter(df).count() == 97


def test_exact_percentile_clip_and_remove(spark):
    df = spark.createDataFrame([(1, float(v)) for v in (1, 2, 3, 4, 100)] + [(1, None)],
                               "itemid int, valuenum double")
    clipped = sorted(r.value for r in clip_outliers(df, "itemid", "valuenum").collect())
    assert clipped[:4] == [1.0, 2.0, 3.0, 4.0] and math.isclose(clipped[4], 92.32)
    assert remove_outliers(df, "itemid", "valuenum").count() == 4


def test_hour_offsets_round_down_and_windows(spark):
    hours = [-0.5, 0, 5.9, 6, 29.9, 30.1]
    base = T(1)
    rows = [(1, base, base + dt.timedelta(hours=h), 30) for h in hours]
    df = spark.createDataFrame(rows, "stay_id int, intime timestamp_ntz, charttime timestamp_ntz, L int")
    df = df.withColumn("h", hours_between("intime", "charttime"))
    assert sorted(r.h for r in df.collect()) == [-1, 0, 5, 6, 29, 30]
    first = ts.point_buckets(df, 30, 1, "first")
    assert sorted(r.h for r in first.collect()) == [0, 5, 6, 29]
    last = ts.point_buckets(df, 24, 1, "last")
    assert sorted(r.t for r in last.collect()) == [0, 23]


def test_grid_signal_and_fill(spark):
    ev = spark.createDataFrame([(1, 7, 2, 10.0), (1, 7, 3, 20.0), (1, 7, 6, 40.0)],
                               "stay_id int, itemid int, h int, valuenum double")
    ev = ev.withColumn("t", (F.col("h") / 2).cast("int"))
    obs = ts.bucket_means(ev, ["stay_id", "itemid"], "valuenum")
    off = ts.dense_grid(obs, ["stay_id", "itemid"], 5, impute=False).orderBy("t").collect()
    on = ts.dense_grid(obs, ["stay_id", "itemid"], 5, impute=True).orderBy("t").collect()
    assert [r.signal for r in off] == [0, 1, 0, 1, 0]
    assert [r.value for r in off] == [0, 15, 0, 40, 0]
    assert [r.value for r in on] == [15, 15, 15, 40, 40]


def test_medication_exposure_carry_forward(spark):
    rows = [(1, "A", 0, 8, 5.0), (1, "A", 2, 3, 7.0), (1, "B", 2, 5, None)]
    df = spark.createDataFrame(rows, "hadm_id int, drug_name string, start long, stop long, dose double")
    df = df.withColumn("L", F.lit(100))
    w = ts.start_bucket(ts.interval_window(df, 8), 2, 4)
    per = w.groupBy("hadm_id", "drug_name", "k").agg(
        (F.max("stop") / 2.0).alias("stop_k"), F.avg("dose").alias("value"))
    g = ts.carried_series(per, ["hadm_id", "drug_name"], 4, ["value"], dose="value")
    got = {}
    for r in g.orderBy("t").collect():
        got.setdefault(r.drug_name, []).append((r.signal, r.value))
    assert got["A"] == [(1, 5.0), (1, 7.0), (0, 0.0), (0, 0.0)]
    assert got["B"] == [(0, 0.0), (1, -1.0), (1, -1.0), (0, 0.0)]


def test_quartile_bins_are_right_closed(spark):
    df = spark.createDataFrame([(i, 5, float(i)) for i in range(6)] + [(9, 6, 2.0), (10, 6, 2.0)],
                               "labevent_id long, itemid long, valuenum double")
    got = {r.labevent_id: r.token for r in quartile_token_rows(df).collect()}
    assert got == {1: "5_0", 2: "5_0", 3: "5_1", 4: "5_2", 5: "5_3", 9: "dyn_6", 10: "dyn_6"}


def test_dictionary_growth_and_histories(spark):
    saved = spark.createDataFrame([("zero_pad", 0), ("b", 1)], "code string, id int")
    codes = spark.createDataFrame([("a",), ("b",), ("c",)], "code string")
    d = grow_dictionary(saved, codes)
    assert {r.code: r.id for r in d.collect()} == {"zero_pad": 0, "b": 1, "a": 2, "c": 3}
    again = grow_dictionary(d, codes)
    assert sorted(again.collect()) == sorted(d.collect())
    dx = spark.createDataFrame([(1, "a"), (2, "b"), (2, "c")], "hadm_id long, icd_code string")
    adm = spark.createDataFrame([(9, 1, T(1), T(2), 0), (9, 2, T(11), T(13), 1)],
                                "subject_id long, hadm_id long, admittime timestamp_ntz, "
                                "dischtime timestamp_ntz, hospital_expire_flag int")
    h = patient_history_rows(dx, adm, d).collect()[0]
    assert [(e.gap_days, e.codes) for e in h.entries] == [(0, [1, 3]), (10, [2])]
    assert h.mort_label == 1 and math.isclose(h.los, 1.5)


PREDS = [(1, .9), (0, .9), (1, .6), (0, .4), (1, .3), (0, .1)]


def test_note_sections_and_context(spark):
    # Made-up note text.
    notes = spark.createDataFrame(
        [("n1", "Plan: start heparin. Denies fever; severe headache. Mother had CAD.")],
        "note_id string, text string")
    s = sections(notes).collect()
    assert [(r.section, r.body) for r in s] == [("Plan", "start heparin.")]
    m = {r.text.lower(): r for r in mention_table(spark, notes).collect()}
    assert not (m["heparin"].is_negated or m["heparin"].is_historical or m["heparin"].is_family)
    assert m["fever"].is_negated
    assert m["headache"].severity == "severe" and not m["headache"].is_negated
    assert m["cad"].is_family and m["cad"].icd_code == "I25"


def test_longest_match_wins(spark):
    # Made-up note text.
    notes = spark.createDataFrame([("n", "Known systolic CHF and heart failure.")],
                                  "note_id string, text string")
    got = sorted((r.text, r.icd_code) for r in mention_table(spark, notes).collect())
    assert got == [("heart failure", "I50"), ("systolic CHF", "I50.2")]


def test_exact_percentiles_with_many_ranges_match_numpy(spark):
    import numpy as np
    from carepath.operators.clean import exact_percentiles
    rng = np.random.default_rng(7)
    vals = np.round(rng.lognormal(3, 1, 5000), 3)
    hot = [(1, float(v)) for v in vals] + [(2, 5.0)] * 10 + [(3, float(v)) for v in vals[:3]]
    df = spark.createDataFrame(hot, "code int, v double")
    got = {r.code: (r.n, r.lo, r.mid, r.hi) for r in
           exact_percentiles(df, "code", "v", {"lo": 2, "mid": 50, "hi": 98}, ranges=16).collect()}
    for c, xs in ((1, vals), (2, np.array([5.0] * 10)), (3, vals[:3])):
        want = np.percentile(xs, [2, 50, 98])
        assert got[c][0] == len(xs)
        assert np.allclose(got[c][1:], want, rtol=1e-12, atol=1e-9)


def test_presence_events_and_grid(spark):
    from carepath.operators.events import presence_events
    # Made-up procedure rows: a repeat, a row before admission and a row without item.
    rows = [(1, T(1, 2), 5, 10.0), (1, T(1, 2), 5, 99.0), (1, T(1, 0, 30), 6, 1.0), (1, T(1, 4), None, 1.0)]
    ev = spark.createDataFrame(rows, "stay_id long, starttime timestamp_ntz, itemid long, amount double")
    stays = spark.createDataFrame([(1, T(1, 1))], "stay_id long, intime timestamp_ntz")
    got = sorted((r.itemid, r.event_hours_from_admit)
                 for r in presence_events(ev, stays, "starttime").collect())
    assert got == [(5, 1), (6, -1)]
    b = presence_events(ev, stays, "starttime").withColumnRenamed("event_hours_from_admit", "h")
    b = b.withColumn("L", F.lit(10))
    g = ts.presence_grid(ts.point_buckets(b, 4, 2, "first"), ["stay_id", "itemid"], 2)
    assert [(r.itemid, r.t, r.signal, r.value) for r in g.orderBy("itemid", "t").collect()] == \
        [(5, 0, 1, 1.0), (5, 1, 0, 0.0)]


def test_readmission_with_a_hot_patient_matches_brute_force(spark):
    import random
    rnd = random.Random(5)
    base = dt.datetime(2150, 1, 1)
    rows = []
    for i in range(600):
        subject = 1 if i < 200 else rnd.randint(2, 120)
        start = base + dt.timedelta(hours=rnd.randint(0, 24 * 400))
        # Some visits end before they start; some starts repeat exactly.
        end = start + dt.timedelta(hours=rnd.randint(-30, 24 * 20))
        rows.append((subject, i, start, end))
    rows.append((1, 999, rows[0][2], rows[0][3]))
    df = spark.createDataFrame(rows, "subject_id long, v long, s timestamp_ntz, e timestamp_ntz")
    got = {r.v: r.label for r in readmission_label(df, "v", "s", "e", 30).collect()}
    gap = dt.timedelta(days=30)
    want = {v: int(any(w != v and sw == s2 and e < ws <= e + gap for sw, w, ws, _ in rows))
            for s2, v, _, e in rows}
    assert got == want

"""Raw-file readers: release layouts, tab-separated maps, event folders,
wide pivots and grid fill options."""

import os
import tempfile

from pyspark.sql import functions as F

from carepath.operators.timeseries import dense_grid
from carepath.plans.summaries import wide_pivot
from carepath.sources.files import read_event_folder, read_mapping_tsv, read_release_table
from carepath.sources.ingest import ingest_all, read_raw


def test_release_layouts_bind_by_header_name(spark):
    root = tempfile.mkdtemp()
    os.makedirs(f"{root}/core")
    # Made-up admission rows in the older layout: race is called ethnicity, columns reordered.
    with open(f"{root}/core/admissions.csv", "w") as f:
        f.write("hadm_id,subject_id,ethnicity,admittime,dischtime,insurance\n")
        f.write("7,1,WHITE,2150-01-01 10:00:00,2150-01-03 09:00:00,Other\n")
    df = read_release_table(spark, root, "admissions", layout="v1", ext="csv")
    r = df.collect()[0]
    assert (r.subject_id, r.hadm_id, r.race, r.insurance) == (1, 7, "WHITE", "Other")
    assert str(df.schema["admittime"].dataType) == "TimestampNTZType()"


def test_mapping_tsv_keeps_file_order(spark):
    path = os.path.join(tempfile.mkdtemp(), "map.tsv")
    with open(path, "w", encoding="latin-1") as f:
        f.write("DIAGNOSIS_CODE\tDIAGNOSIS_DESCRIPTION\tICD10CM\n")
        for i in range(50):
            f.write(f"{400 + i % 7}\tdescription é {i}\tI{i:03d}\n")
    m = read_mapping_tsv(spark, path, "icd_map", encoding="ISO-8859-1")
    rows = m.orderBy("line_no").collect()
    assert [r.line_no for r in rows] == list(range(1, 51))
    assert rows[0].icd10cm == "I000" and rows[0].diagnosis_description.endswith("é 0")


def test_event_folder_union_distinct(spark):
    d = tempfile.mkdtemp()
    for n, rows in (("a.csv", ["1,X,2150-01-01", "1,X,2150-01-01"]), ("b.csv", ["2,Y,2150-02-01"])):
        with open(f"{d}/{n}", "w") as f:
            f.write("\n".join(rows) + "\n")
    df = read_event_folder(spark, f"{d}/*.csv", ["Pt_id", "ICD", "Time"])
    assert sorted(tuple(r) for r in df.collect()) == [("1", "X", "2150-01-01"), ("2", "Y", "2150-02-01")]


def test_csv_ingest_quarantines_rows(spark):
    src, out = tempfile.mkdtemp(), tempfile.mkdtemp()
    with open(f"{src}/patients.csv", "w") as f:
        f.write("subject_id,gender,anchor_age,anchor_year,anchor_year_group,dod\n1,F,50,2150,2014 - 2016,\n,M,40,2150,2014 - 2016,\n")
    got = ingest_all(spark, src, f"{out}/run", fmt="csv", tables=["patients"]).collect()[0]
    assert (got.rows_read, got.rows_written, got.rows_rejected) == (2, 1, 1)
    rejected = spark.read.parquet(f"{out}/run/patients/status=rejected").collect()
    assert [r.reject_reason for r in rejected] == ["missing subject_id"]
    assert [r.subject_id for r in spark.read.parquet(f"{out}/run/patients/status=clean").collect()] == [1]


def test_large_csv_is_read_by_many_tasks(spark, tmp_path):
    path = tmp_path / "patients.csv"
    path.write_text("subject_id,gender\n" + "".join(f"{i},F\n" for i in range(50_000)))
    before = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "64k")
    try:
        rows = read_raw(spark, str(path), "patients", "csv")
        assert rows.rdd.getNumPartitions() > 4 and rows.count() == 50_000
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", before)


def test_wide_pivot_one_hot_and_mean(spark):
    df = spark.createDataFrame([(1, "a", 2.0), (1, "a", 4.0), (2, "b", 1.0)],
                               "hadm_id int, code string, v double")
    onehot = {r.hadm_id: (r.x_a, r.x_b) for r in wide_pivot(df, ["hadm_id"], "code", ["a", "b"],
                                                             prefix="x_").collect()}
    assert onehot == {1: (1, None), 2: (None, 1)}
    mean = {r.hadm_id: r.a for r in wide_pivot(df, ["hadm_id"], "code", ["a"], value="v").collect()}
    assert mean == {1: 3.0, 2: None}


def test_fill_without_backfill_uses_mean(spark):
    obs = spark.createDataFrame([(1, 1, 15.0), (1, 3, 40.0)], "k int, t int, value double")
    g = dense_grid(obs, ["k"], 5, impute=True, backfill=False).orderBy("t").collect()
    assert [r.value for r in g] == [27.5, 15.0, 15.0, 40.0, 40.0]

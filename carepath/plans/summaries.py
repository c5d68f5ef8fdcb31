"""Cleaning jobs and per-code summaries that seed feature selection."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from carepath.functions.text import class_list
from carepath.functions.time import micros_between, MICROS_PER_HOUR
from carepath.operators.clean import (approx_outlier_bounds as approx_bounds, clip_outliers,
                                      dominant_unit_filter as unit_filter, remove_outliers,
                                      unit_shares)
from carepath.operators.codes import to_icd10
from carepath.operators.joins import broadcast_if_bounded
from carepath.plans.cohorts import HOSP_READMISSION, cohort_frame
from carepath.plans.output import JobOutput
from carepath.session import checkpointed
from carepath.sources.tables import Tables

MAX_PIVOT_VALUES = 100_000


def dominant_unit_filter(spark: SparkSession, root: str, cut_off: float = 0.95) -> DataFrame:
    """Numeric lab rows, minus minority units of items with a dominant unit."""
    labs = (Tables(spark, root).labevents.filter(F.col("valuenum").isNotNull())
            .select("labevent_id", "itemid", "valuenum", "valueuom"))
    return unit_filter(labs, "itemid", "valueuom", cut_off).select(
        "labevent_id", "itemid", "valuenum", "valueuom")


def _chart_values(spark: SparkSession, root: str) -> DataFrame:
    return Tables(spark, root).chartevents.select("stay_id", "itemid", "charttime", "valuenum")


def outlier_clipping(spark: SparkSession, root: str, lo: float = 0.0, hi: float = 98.0) -> DataFrame:
    """Chart values clipped to their item's exact percentile bounds."""
    return clip_outliers(_chart_values(spark, root), "itemid", "valuenum", lo, hi).select(
        "stay_id", "itemid", "charttime", "valuenum", "value")


def outlier_removal(spark: SparkSession, root: str, lo: float = 0.0, hi: float = 98.0) -> DataFrame:
    """Chart rows whose value lies inside their item's exact percentile bounds."""
    return remove_outliers(_chart_values(spark, root), "itemid", "valuenum", lo, hi).select(
        "stay_id", "itemid", "charttime", "valuenum")


def approx_outlier_bounds(spark: SparkSession, root: str, lo: float = 2.0,
                          hi: float = 98.0) -> DataFrame:
    """Sketch-based per-item bounds for very large chart tables."""
    return approx_bounds(_chart_values(spark, root), "itemid", "valuenum", lo, hi)


def _frequency(rows: DataFrame, visit: str) -> DataFrame:
    total = F.count(F.lit(1))
    missing = F.count_if(F.col("valuenum") == 0)
    return (rows.groupBy("itemid")
            .agg(total.alias("total_count"), F.countDistinct(visit).alias("_visits"),
                 missing.alias("missing_count"))
            .select("itemid", "total_count",
                    (F.col("total_count") / F.col("_visits")).alias("mean_frequency"),
                    "missing_count",
                    (F.lit(100.0) * F.col("missing_count") / F.col("total_count"))
                    .alias("missing_pct")))


def code_frequency_summary(spark: SparkSession, root: str) -> DataFrame:
    """Per chart item: rows, mean rows per stay having it, zero-valued rows."""
    c = Tables(spark, root).chartevents
    rows = c.filter(F.col("valuenum").isNotNull() & F.col("valueuom").isNotNull()).distinct()
    return _frequency(rows, "stay_id")


def lab_frequency_summary(spark: SparkSession, root: str) -> DataFrame:
    """Per lab item: rows, mean rows per admission having it, zero-valued rows."""
    labs = Tables(spark, root).labevents
    rows = labs.filter(F.col("hadm_id").isNotNull() & F.col("valuenum").isNotNull())
    return _frequency(rows.select("itemid", "hadm_id", "valuenum"), "hadm_id")


def extraction_profile(spark: SparkSession, root: str) -> DataFrame:
    """Rows, visits and distinct codes per ICD version before and after mapping."""
    t = Tables(spark, root)
    m = to_icd10(t.diagnoses_icd.select("hadm_id", "icd_code", "icd_version"), t.icd_map)
    return m.groupBy("icd_version").agg(
        F.count(F.lit(1)).alias("rows"), F.countDistinct("hadm_id").alias("visits"),
        F.countDistinct("icd_code").alias("codes_before"),
        F.countDistinct("new_code").alias("codes_after"),
        F.count_if(F.col("new_code").isNull()).alias("unmapped_rows"))


def _top_by_patients(df: DataFrame, code: str, k: int) -> DataFrame:
    counts = df.groupBy(code).agg(F.countDistinct("subject_id").alias("patients"))
    top = counts.orderBy(F.desc("patients"), F.asc(code)).limit(k)
    w = Window.orderBy(F.desc("patients"), F.asc(code))
    return top.withColumn("rank", F.row_number().over(w).cast("int"))


def top_k_codes(spark: SparkSession, root: str, k: int = 50) -> DataFrame:
    """The ``k`` diagnosis codes carried by the most distinct patients."""
    d = Tables(spark, root).diagnoses_icd.select("subject_id", "icd_code")
    return _top_by_patients(d, "icd_code", k).select("rank", "icd_code", "patients")


def approx_distinct_patients_per_code(spark: SparkSession, root: str,
                                      rsd: float = 0.01) -> DataFrame:
    """Sketch-based distinct patients per (ICD version, 3-character root)."""
    d = Tables(spark, root).diagnoses_icd
    return (d.groupBy("icd_version", F.substring("icd_code", 1, 3).alias("root"))
            .agg(F.approx_count_distinct("subject_id", rsd).alias("patients")))


def code_pivot(spark: SparkSession, root: str, k: int = 20) -> DataFrame:
    """Long-form one-hot of the ``k`` most common diagnosis roots per admission."""
    d = (Tables(spark, root).diagnoses_icd
         .select("subject_id", "hadm_id", F.substring("icd_code", 1, 3).alias("root")))
    top = F.broadcast(_top_by_patients(d, "root", k).select("root"))
    return (d.join(top, "root", "left_semi").select("hadm_id", "root").distinct()
            .withColumn("present", F.lit(1)))


def multi_label_pivot(spark: SparkSession, root: str) -> DataFrame:
    """0/1 membership of every drug class for every directory product.

    The class vocabulary comes from a reference table and is small; it is
    checked against a bound and expanded per row, like a pivot with an
    explicit value list.
    """
    m = Tables(spark, root).ndc_map.select("line_no", class_list("pharm_classes").alias("_cls"))
    classes = m.select(F.explode("_cls").alias("c")).distinct().orderBy("c")
    values = [r["c"] for r in classes.limit(MAX_PIVOT_VALUES + 1).collect()]
    if len(values) > MAX_PIVOT_VALUES:
        raise ValueError("too many distinct classes to expand")
    vocab = F.array(*[F.lit(v) for v in values]) if values else F.array().cast("array<string>")
    return (m.select("line_no", "_cls", F.explode(vocab).alias("drug_class"))
            .select("line_no", "drug_class",
                    F.array_contains("_cls", F.col("drug_class")).cast("int").alias("member")))


def readmission_rate_by_group(spark: SparkSession, root: str) -> DataFrame:
    """30-day readmission rate by insurance and ethnicity."""
    c = cohort_frame(Tables(spark, root), HOSP_READMISSION)
    return (c.groupBy("insurance", "ethnicity")
            .agg(F.count(F.lit(1)).alias("visits"), F.count_if(F.col("label") == 1)
                 .alias("readmitted"))
            .withColumn("rate", F.col("readmitted") / F.col("visits")))


def stay_event_coverage(spark: SparkSession, root: str) -> DataFrame:
    """Per ICU stay: chart and input rows inside and outside the stay, and
    chart rows stored more than a day late."""
    t = Tables(spark, root)
    stays = t.icustays.select("stay_id", "intime", "outtime")

    def inside(ts):
        return F.coalesce((F.col(ts) >= F.col("intime")) & (F.col(ts) < F.col("outtime")),
                          F.lit(False))

    late = micros_between("charttime", "storetime") > 24 * MICROS_PER_HOUR
    chart = (t.chartevents.select("stay_id", "charttime", "storetime")
             .join(stays, "stay_id", "inner").groupBy("stay_id")
             .agg(F.count_if(inside("charttime")).alias("chart_in"),
                  F.count_if(~inside("charttime")).alias("chart_out"),
                  F.count_if(F.coalesce(late, F.lit(False))).alias("late_store")))
    inputs = (t.inputevents.select("stay_id", "starttime").join(stays, "stay_id", "inner")
              .groupBy("stay_id")
              .agg(F.count_if(inside("starttime")).alias("input_in"),
                   F.count_if(~inside("starttime")).alias("input_out")))
    out = stays.select("stay_id").join(chart, "stay_id", "left").join(inputs, "stay_id", "left")
    cols = ["chart_in", "chart_out", "input_in", "input_out", "late_store"]
    return out.select("stay_id", *[F.coalesce(F.col(c), F.lit(0)).cast("long").alias(c)
                                   for c in cols])


def allow_list_selection(events: DataFrame, allow: DataFrame, code: str) -> DataFrame:
    """Keep events whose code is in the allow-list (semi join; the list is a
    small user-edited table)."""
    kept = events.join(broadcast_if_bounded(allow.select(code).distinct()), code, "left_semi")
    return kept.select(*events.columns)


def mixed_unit_items(spark: SparkSession, root: str, cut_off: float = 0.95) -> DataFrame:
    """Lab items that keep two or more units after the dominant-unit rule
    (no unit holds more than ``cut_off`` of the rows), with each unit's rows
    and share: the list to review by hand or to convert."""
    labs = Tables(spark, root).labevents.filter(F.col("valuenum").isNotNull())
    counts = labs.groupBy("itemid", "valueuom").agg(F.count(F.lit(1)).alias("n"))
    shares = unit_shares(counts, cut_off)
    per_item = shares.groupBy("itemid").agg(F.count(F.lit(1)).alias("units"),
                                            F.max("share").alias("top_share"))
    mixed = per_item.filter((F.col("units") >= 2) & (F.col("top_share") <= cut_off))
    return shares.join(mixed, "itemid", "inner").select("itemid", "valueuom", "n", "share",
                                                         "top_share")


def wide_pivot(df: DataFrame, index: list[str], code: str, codes: list, value: str | None = None,
               prefix: str = "") -> DataFrame:
    """One column per listed code: 1 where present (``value`` None) or the
    mean ``value``; absent cells stay null. The code list is explicit (for
    example from :func:`top_k_codes`), so the width is bounded and the pivot
    needs no extra pass to discover values."""
    agg = F.max(F.lit(1)) if value is None else F.avg(value)
    wide = df.groupBy(*index).pivot(code, codes).agg(agg)
    return wide.select(*index, *[F.col(f"`{c}`").alias(f"{prefix}{c}") for c in codes])


def lab_unit_conversion(spark: SparkSession, root: str) -> DataFrame:
    """Lab results converted to the unit that most results of their test have.

    Results without a direct factor keep their row with a null value."""
    t = Tables(spark, root)
    labs = t.labevents.filter(F.col("valuenum").isNotNull()).select("labevent_id", "itemid", "valuenum", "valueuom")
    counts = labs.filter(F.col("valueuom").isNotNull()).groupBy("itemid", "valueuom").agg(F.count("*").alias("n"))
    main = counts.groupBy("itemid").agg(F.min_by("valueuom", F.struct(-F.col("n"), "valueuom")).alias("main"))
    factors = t.lab_unit_factors.select("itemid", F.col("from_unit").alias("valueuom"), F.col("to_unit").alias("main"), "factor")
    rows = labs.join(broadcast_if_bounded(main), "itemid", "left").join(
        broadcast_if_bounded(factors, materialize=False), ["itemid", "valueuom", "main"], "left")
    same = F.coalesce(F.col("valueuom") == F.col("main"), F.lit(False))
    value = F.when(same, F.col("valuenum")).otherwise(F.col("valuenum") * F.col("factor"))
    return rows.select("labevent_id", "itemid", "valuenum", "valueuom", value.alias("value"),
                       F.when(value.isNotNull(), F.col("main")).alias("unit"),
                       (~same & value.isNotNull()).alias("converted"))


PATIENT_TABLES = ("admissions", "icustays", "diagnoses_icd", "procedures_icd", "labevents", "prescriptions",
                  "chartevents", "inputevents", "procedureevents", "outputevents", "notes")
STAY_TABLES = ("chartevents", "inputevents", "procedureevents", "outputevents")
SPANS = {"admissions": ("admittime", "dischtime"), "icustays": ("intime", "outtime"),
         "prescriptions": ("starttime", "stoptime"), "inputevents": ("starttime", "endtime")}


def record_consistency(spark: SparkSession, root: str, out_dir: str | None = None) -> DataFrame:
    """Rows checked and broken per table and rule: the patient, admission or
    stay that a row names exists, and its end is not before its start. The
    broken rows are written apart as JSON with their table and rule."""
    t = Tables(spark, root)
    known = {rule: checkpointed(table.select(*cols).distinct()) for rule, cols, table in (
        ("patient", ["subject_id"], t.patients), ("admission", ["hadm_id", "subject_id"], t.admissions),
        ("stay", ["stay_id", "hadm_id"], t.icustays))}
    checked, broken = [], []
    for name in PATIENT_TABLES:
        rows = t.read(name)
        rules = ["patient"] + ["admission"] * (name != "admissions") + ["stay"] * (name in STAY_TABLES)
        columns = {rule: known[rule].columns for rule in rules} | ({"order": list(SPANS[name])} if name in SPANS else {})
        filled = {rule: F.forall(F.array(*[F.col(c).isNotNull() for c in cols]), lambda x: x)
                  for rule, cols in columns.items()}
        checked.append(rows.agg(*[F.count_if(f).alias(rule) for rule, f in filled.items()]).select(
            F.lit(name).alias("table_name"),
            F.explode(F.create_map(*[x for rule in filled for x in (F.lit(rule), F.col(rule))])).alias("rule", "checked")))
        # One pass marks what each row names in vain; the row itself is kept as it was.
        marked = rows.withColumn("_row", F.struct(*rows.columns))
        for rule in rules:
            marked = marked.join(known[rule].withColumn(f"_{rule}", F.lit(True)), columns[rule], "left")
        wrong = {rule: F.col(f"_{rule}").isNull() for rule in rules}
        if name in SPANS:
            start, end = SPANS[name]
            wrong["order"] = F.col(end) < F.col(start)
        found = F.array_compact(F.array(*[F.when(filled[rule] & wrong[rule], F.lit(rule)) for rule in wrong]))
        broken.append(marked.select(F.lit(name).alias("table_name"), F.explode(found).alias("rule"),
                                    F.to_json("_row").alias("row")))
    written = JobOutput(spark, "record_consistency", out_dir).write(reduce(DataFrame.unionByName, broken), "broken")
    counts = written.groupBy("table_name", "rule").agg(F.count("*").alias("broken"))
    return reduce(DataFrame.unionByName, checked).join(counts, ["table_name", "rule"], "left").select(
        "table_name", "rule", "checked", F.coalesce("broken", F.lit(0)).alias("broken"))

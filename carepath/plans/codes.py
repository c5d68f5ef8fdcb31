"""Code normalisation and per-row scalar jobs over the source tables."""

from __future__ import annotations

from functools import reduce
from operator import and_

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from carepath.functions.text import clean_drug_name, epc_classes, lenient_number
from carepath.functions.time import as_midnight, days_between, hours_between
from carepath.operators.codes import attach_generic_names, to_icd10
from carepath.operators.joins import broadcast_if_bounded
from carepath.plans.output import JobOutput
from carepath.sources.tables import Tables


def icd9_to_icd10(spark: SparkSession, root: str, root_match: bool = True) -> DataFrame:
    """Every diagnosis with its ICD-10 code (first mapping wins) and root."""
    t = Tables(spark, root)
    d = t.diagnoses_icd.select("hadm_id", "seq_num", "icd_code", "icd_version")
    return to_icd10(d, t.icd_map, root_match).select(
        "hadm_id", "seq_num", "icd_code", "icd_version", "new_code", "root")


def drug_name_cleaning(spark: SparkSession, root: str) -> DataFrame:
    """Free-text drug names normalised for grouping."""
    p = Tables(spark, root).prescriptions
    return p.select("pharmacy_id", "drug", clean_drug_name("drug").alias("drug_name"))


def ndc_generic_mapping(spark: SparkSession, root: str) -> DataFrame:
    """Generic names of drug orders by 9-digit product key (inner join)."""
    t = Tables(spark, root)
    p = t.prescriptions.select("pharmacy_id", "ndc")
    return attach_generic_names(p, t.ndc_map).select("pharmacy_id", "ndc", "product_key",
                                                     "generic_name")


def drug_class_extraction(spark: SparkSession, root: str) -> DataFrame:
    """Established pharmacologic classes of each directory product."""
    m = Tables(spark, root).ndc_map
    return m.select("line_no", "productndc", epc_classes("pharm_classes").alias("epc"))


def lenient_dose_parse(spark: SparkSession, root: str) -> DataFrame:
    """Free-text doses as numbers where they are plain numbers, else null."""
    p = Tables(spark, root).prescriptions
    return p.select("pharmacy_id", "dose_val_rx", lenient_number("dose_val_rx").alias("dose"))


def hour_offsets(spark: SparkSession, root: str) -> DataFrame:
    """Whole-hour offsets of chart rows from ICU admission, and stay hours."""
    t = Tables(spark, root)
    c = t.chartevents.select("stay_id", "itemid", "charttime")
    s = t.icustays.select("stay_id", "intime", "outtime")
    j = c.join(s, "stay_id", "inner")
    return j.select("stay_id", "itemid", "charttime",
                    hours_between("intime", "charttime").alias("hour"),
                    hours_between("intime", "outtime").alias("stay_hours"))


def code_prefix_exclusion(spark: SparkSession, root: str,
                          prefixes: tuple[str, ...] = ("V", "E")) -> DataFrame:
    """Diagnosis rows whose code starts with none of the prefixes."""
    d = Tables(spark, root).diagnoses_icd
    excluded = F.lit(False)
    for p in prefixes:
        excluded = excluded | F.col("icd_code").startswith(p)
    return d.filter(~excluded).select("subject_id", "hadm_id", "seq_num", "icd_code")


def anchor_relative_times(spark: SparkSession, root: str) -> DataFrame:
    """Admission time as days since 1 January of the anchor year, and the
    anchor year group's shifted start year offset."""
    t = Tables(spark, root)
    j = t.admissions.select("hadm_id", "subject_id", "admittime").join(
        t.patients.select("subject_id", "anchor_year", "anchor_year_group"), "subject_id", "inner")
    jan1 = F.make_timestamp_ntz(F.col("anchor_year"), F.lit(1), F.lit(1), F.lit(0), F.lit(0),
                                F.lit(0))
    start = F.substring("anchor_year_group", 1, 4).try_cast("int")
    end = F.substring("anchor_year_group", -4, 4).try_cast("int")
    offset = F.when(start.between(2008, 2017) & end.between(2010, 2019), start - 2008)
    return j.select("hadm_id", "subject_id", days_between(jan1, "admittime").alias("admit_days"),
                    offset.cast("int").alias("year_offset"))


def age_at_visit(spark: SparkSession, root: str) -> DataFrame:
    """Age at each ICU stay from the admission year and birth year (negative -> 90)."""
    t = Tables(spark, root)
    j = t.icustays.select("stay_id", "subject_id", "intime").join(
        t.patients.select("subject_id", "anchor_year", "anchor_age"), "subject_id", "inner")
    age = F.year("intime") - (F.col("anchor_year") - F.col("anchor_age"))
    return j.select("stay_id", "subject_id", F.when(age < 0, 90).otherwise(age).cast("int")
                    .alias("age"))


def icu_death_flags(spark: SparkSession, root: str) -> DataFrame:
    """In-hospital and in-unit death of each ICU stay from date of death or death time."""
    t = Tables(spark, root)
    j = (t.icustays.select("stay_id", "subject_id", "hadm_id", "intime", "outtime")
         .join(t.admissions.select("hadm_id", "admittime", "dischtime", "deathtime"), "hadm_id")
         .join(t.patients.select("subject_id", "dod"), "subject_id"))
    dod = as_midnight("dod")

    def inside(x, a, b):
        return F.coalesce(x.between(F.col(a), F.col(b)), F.lit(False))

    in_hosp = inside(dod, "admittime", "dischtime") | inside(F.col("deathtime"), "admittime",
                                                             "dischtime")
    in_unit = inside(dod, "intime", "outtime") | inside(F.col("deathtime"), "intime", "outtime")
    return j.select("stay_id", in_hosp.alias("in_hospital"), in_unit.alias("in_unit"))


def dictionary_lookup(spark: SparkSession, root: str) -> DataFrame:
    """Titles of diagnosis and procedure codes, joined on code and version so
    that the two systems never mix, and labels of lab tests. Rows without an
    entry are left out."""
    t = Tables(spark, root)
    titles = t.dictionaries
    parts = []
    for source, events in (("DIAGNOSIS", t.diagnoses_icd), ("PROCEDURE", t.procedures_icd), ("LAB", t.labevents)):
        keys = ["itemid"] if source == "LAB" else ["icd_code", "icd_version"]
        found = events.select("subject_id", "hadm_id", *keys).join(
            titles.filter(F.col("source") == source).select(*keys, "title"), keys)
        version = F.lit(None).cast("int") if source == "LAB" else F.col("icd_version")
        parts.append(found.select(F.lit(source).alias("source"), "subject_id", "hadm_id",
                                  F.col(keys[0]).cast("string").alias("code"), version.alias("icd_version"), "title"))
    return parts[0].unionByName(parts[1]).unionByName(parts[2])


def disease_name_search(spark: SparkSession, root: str,
                        terms: tuple[str, ...] = ("heart failure", "kidney infection", "MÉNIÈRE"),
                        out_dir: str | None = None) -> DataFrame:
    """Diagnosis codes whose title has all words of a disease name, with the
    admissions and patients that carry each, to define a cohort without
    knowing codes.

    Words may stand in any order and inside longer words; case does not matter,
    accents do. The admissions found by each term are written as a cohort."""
    t = Tables(spark, root)
    titles = t.dictionaries.filter(F.col("source") == "DIAGNOSIS").select("icd_code", "icd_version", "title").distinct()
    has_words = F.array(*[F.struct(F.lit(term).alias("term"), reduce(and_, [
        F.contains(F.lower("title"), F.lower(F.lit(word))) for word in term.split()], F.lit(True)).alias("found")) for term in terms])
    matches = titles.select("*", F.inline(has_words)).filter("found").drop("found")
    carriers = t.diagnoses_icd.select("subject_id", "hadm_id", "icd_code", "icd_version").join(
        broadcast_if_bounded(matches), ["icd_code", "icd_version"])
    out = JobOutput(spark, "disease_search", out_dir)
    carriers = out.write(carriers, "diagnoses")
    out.write(carriers.select("term", "subject_id", "hadm_id").distinct(), "cohort")
    return carriers.groupBy("term", "icd_code", "icd_version", "title").agg(
        F.countDistinct("hadm_id").alias("admissions"), F.countDistinct("subject_id").alias("patients"))

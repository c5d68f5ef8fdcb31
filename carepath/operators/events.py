"""Event extraction per modality for a cohort, with time offsets.

Cohorts hold one row per visit, so joining events to a cohort is a
fact-to-dimension join: the planner broadcasts the cohort when AQE measures
it small and otherwise shuffles both sides on the visit key.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from carepath.functions.text import lenient_number
from carepath.functions.time import as_midnight, hours_between
from carepath.operators.clean import dominant_unit_filter
from carepath.operators.codes import attach_generic_names, to_icd10, with_drug_name, with_epc


def diagnosis_features(diagnoses: DataFrame, cohort: DataFrame, icd_map: DataFrame,
                       key: str = "hadm_id") -> DataFrame:
    """Diagnoses of each cohort visit with ICD-10 code and root.

    For ICU cohorts (``key="stay_id"``) every stay receives all diagnoses of
    its admission.
    """
    d = diagnoses.select("subject_id", "hadm_id", "icd_code", "icd_version")
    if key == "hadm_id":
        d = d.join(cohort.select("hadm_id"), "hadm_id", "left_semi")
    else:
        d = d.drop("subject_id").join(cohort.select("stay_id", "hadm_id"), "hadm_id", "inner")
    return to_icd10(d, icd_map)


def procedure_features(procedures: DataFrame, cohort: DataFrame,
                       versions: tuple[int, ...] = (10,)) -> DataFrame:
    """Distinct coded procedures of cohort admissions with the offset of the
    procedure day (as midnight) from admission."""
    p = procedures.distinct().filter(F.col("icd_version").isin(*versions))
    j = p.join(cohort.select("hadm_id", "admittime"), "hadm_id", "inner")
    j = j.withColumn("proc_time_from_admit", as_midnight("chartdate") - F.col("admittime"))
    cols = ["subject_id", "hadm_id", "seq_num", "chartdate", "icd_code", "icd_version",
            "proc_time_from_admit"]
    return j.select(*cols).dropna()


def chart_events(chartevents: DataFrame, cohort: DataFrame, cut_off: float = 0.95,
                 carry: tuple[str, ...] = ()) -> DataFrame:
    """De-duplicated numeric chart rows of cohort stays in each item's
    dominant unit, with ``intime`` and the offset from it.

    Rows are hash-partitioned once on ``(stay_id, itemid)``; the
    de-duplication and any later per-(stay, item) aggregation reuse that
    partitioning instead of shuffling again. ``carry`` names further
    per-stay cohort columns to keep on every row.
    """
    ev = (chartevents.filter(F.col("valuenum").isNotNull() & F.col("valueuom").isNotNull())
          .select("stay_id", "itemid", "charttime", "valuenum", "valueuom"))
    ev = (ev.join(cohort.select("stay_id", "intime", *carry), "stay_id", "inner")
          .repartition("stay_id", "itemid").distinct())
    ev = ev.withColumn("event_time_from_admit", F.col("charttime") - F.col("intime"))
    return dominant_unit_filter(ev, "itemid", "valueuom", cut_off)


CHART_COLUMNS = ["stay_id", "itemid", "charttime", "valuenum", "valueuom", "event_time_from_admit"]


def infusion_events(inputevents: DataFrame, cohort: DataFrame) -> DataFrame:
    """Infusion rows of cohort stays with complete values and hour offsets of
    start and stop from ICU admission (rows without a rate drop out)."""
    cols = ["stay_id", "itemid", "starttime", "endtime", "rate", "amount", "orderid"]
    ev = inputevents.select(*cols).dropna()
    ev = ev.join(cohort.select("stay_id", "intime"), "stay_id", "inner")
    return (ev.withColumn("start_hours_from_admit", hours_between("intime", "starttime"))
            .withColumn("stop_hours_from_admit", hours_between("intime", "endtime")))


def presence_events(events: DataFrame, cohort: DataFrame, time_col: str,
                    distinct_on: list[str] | None = None) -> DataFrame:
    """Presence-only ICU events (procedures, outputs) of cohort stays with the
    whole-hour offset from ICU admission.

    Repeats are removed over ``distinct_on`` (default: stay, time and item;
    pass all source columns to de-duplicate whole rows, as output tables need),
    rows with a missing key or time are dropped, and any measured amount is
    discarded: only the presence of the code at that hour remains.
    """
    keys = distinct_on or ["stay_id", time_col, "itemid"]
    ev = events.select(*keys).distinct().dropna(subset=["stay_id", time_col, "itemid"])
    ev = ev.join(cohort.select("stay_id", "intime"), "stay_id", "inner")
    return ev.select("stay_id", "itemid", time_col,
                     hours_between("intime", time_col).alias("event_hours_from_admit"))


INFUSION_COLUMNS = ["stay_id", "itemid", "orderid", "starttime", "endtime", "rate", "amount",
                    "start_hours_from_admit", "stop_hours_from_admit"]


def prescription_events(prescriptions: DataFrame, cohort: DataFrame, ndc_map: DataFrame,
                        carry: tuple[str, ...] = ()) -> DataFrame:
    """Drug orders of cohort admissions with cleaned and generic names,
    established classes and offsets from admission. ``carry`` names further
    cohort columns to keep on every row."""
    p = prescriptions.select("subject_id", "hadm_id", "pharmacy_id", "starttime", "stoptime",
                             "drug", "ndc", "dose_val_rx")
    p = p.join(cohort.select("hadm_id", "admittime", *carry), "hadm_id", "inner")
    p = with_drug_name(p)
    p = attach_generic_names(p, ndc_map, with_classes=True).withColumnRenamed(
        "generic_name", "nonproprietaryname")
    p = with_epc(p)
    return (p.withColumn("start_time_from_admit", F.col("starttime") - F.col("admittime"))
            .withColumn("stop_time_from_admit", F.col("stoptime") - F.col("admittime"))
            .withColumn("dose", lenient_number("dose_val_rx")))


PRESCRIPTION_COLUMNS = ["subject_id", "hadm_id", "pharmacy_id", "starttime", "stoptime",
                        "drug_name", "nonproprietaryname", "epc", "dose_val_rx",
                        "start_time_from_admit", "stop_time_from_admit"]


def impute_admission_ids(events: DataFrame, admissions: DataFrame,
                         time_col: str = "charttime") -> DataFrame:
    """Fill a null ``hadm_id`` with the patient's admission whose calendar
    dates contain the event date (latest admission first, then smallest id).

    The lookup runs on distinct (patient, date) pairs: admissions are expanded
    to one row per calendar day they cover and equi-joined on
    ``(subject_id, date)``, so no range join and no row identity is needed.
    Adds ``imputed`` (true when the id was set here).
    """
    ev = events.withColumn("_date", F.to_date(time_col))
    need = ev.filter(F.col("hadm_id").isNull()).select("subject_id", "_date").distinct()
    start, end = F.to_date("admittime"), F.to_date("dischtime")
    days = (admissions.filter(F.col("dischtime").isNotNull())
            .select("subject_id", "hadm_id", "admittime",
                    F.explode(F.when(start <= end, F.sequence(start, end))).alias("_date")))
    best = (days.join(need, ["subject_id", "_date"], "left_semi")
            .groupBy("subject_id", "_date")
            .agg(F.max_by("hadm_id", F.struct(F.col("admittime"), -F.col("hadm_id")))
                 .alias("_found")))
    out = ev.join(best, ["subject_id", "_date"], "left")
    return (out.withColumn("imputed", F.col("hadm_id").isNull() & F.col("_found").isNotNull())
            .withColumn("hadm_id", F.coalesce(F.col("hadm_id"), F.col("_found")))
            .drop("_date", "_found"))


def lab_events(labevents: DataFrame, cohort: DataFrame, admissions: DataFrame,
               cut_off: float = 0.95, deciding: str | None = None) -> DataFrame:
    """Numeric lab rows of cohort patients attached to cohort admissions.

    ``deciding`` names a boolean column of the cohort; only labs of admissions
    where it holds decide on units.

    Missing admission ids are repaired only where they are missing: the rows
    with an id skip the lookup and are unioned back. Repeated rows are kept.
    """
    labs = (labevents.filter(F.col("valuenum").isNotNull())
            .select("labevent_id", "subject_id", "hadm_id", "itemid", "charttime", "valuenum",
                    "valueuom")
            .join(cohort.select("subject_id").distinct(), "subject_id", "left_semi"))
    with_id = labs.filter(F.col("hadm_id").isNotNull())
    repaired = impute_admission_ids(labs.filter(F.col("hadm_id").isNull()), admissions)
    labs = with_id.unionByName(repaired.drop("imputed"))
    labs = labs.join(cohort.select("hadm_id", "admittime", *([deciding] if deciding else [])), "hadm_id", "inner")
    labs = labs.withColumn("lab_time_from_admit", F.col("charttime") - F.col("admittime"))
    return dominant_unit_filter(labs, "itemid", "valueuom", cut_off, deciding)


LAB_COLUMNS = ["subject_id", "hadm_id", "itemid", "charttime", "valuenum", "valueuom",
               "lab_time_from_admit"]

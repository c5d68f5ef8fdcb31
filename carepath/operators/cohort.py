"""Cohort building: visits, demographic joins, validity split and labels.

A *visit* is either a hospital admission (key ``hadm_id``, bounds
``admittime``/``dischtime``) or an ICU stay (key ``stay_id``, bounds
``intime``/``outtime``). Every function here is a lazy DataFrame transform;
nothing is collected.

Readmission is a range search per patient. It is written as semi and anti
joins on ``(subject_id, time bucket)`` whose buckets are as wide as the
readmission gap, so each visit is compared only with the patient's visits
starting in two buckets, never with all of the patient's visits.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from carepath.functions.time import (MICROS_PER_DAY, as_midnight, days_between, epoch_micros,
                                     floor_div)

HOSP_COLUMNS = ["subject_id", "hadm_id", "admittime", "dischtime", "los_days", "age", "gender",
                "ethnicity", "insurance", "label"]
ICU_COLUMNS = ["subject_id", "hadm_id", "stay_id", "intime", "outtime", "los", "age", "gender",
               "ethnicity", "insurance", "label"]


@dataclass(frozen=True)
class CohortSpec:
    """What cohort to build.

    setting: ``"hosp"`` (admissions) or ``"icu"`` (ICU stays).
    task: ``"mortality"``, ``"los"`` or ``"readmission"``.
    los_threshold: stay-length label is ``los > los_threshold`` days.
    gap_days: readmission window after discharge.
    disease: ICD-10 root pattern applied after labelling (mortality, stay length).
    phenotype: ICD-10 root pattern applied before labelling (readmission), so
        the return visit must carry it too.
    """

    setting: str = "hosp"
    task: str = "mortality"
    los_threshold: int = 3
    gap_days: int = 30
    disease: str | None = None
    phenotype: str | None = None

    @property
    def key(self) -> str:
        return "hadm_id" if self.setting == "hosp" else "stay_id"

    @property
    def bounds(self) -> tuple[str, str]:
        return ("admittime", "dischtime") if self.setting == "hosp" else ("intime", "outtime")

    @property
    def columns(self) -> list[str]:
        return HOSP_COLUMNS if self.setting == "hosp" else ICU_COLUMNS

    @property
    def name(self) -> str:
        parts = [self.setting, self.task]
        if self.task == "los":
            parts.append(str(self.los_threshold))
        if self.task == "readmission":
            parts.append(str(self.gap_days))
        if self.disease:
            parts.append(self.disease)
        if self.phenotype:
            parts.append(self.phenotype)
        return "_".join(parts)


def _patient_cols(patients: DataFrame) -> DataFrame:
    return patients.select("subject_id", "gender", F.col("anchor_age").alias("age"), "anchor_age",
                           "anchor_year", "anchor_year_group", "dod")


def hospital_visits(admissions: DataFrame, patients: DataFrame) -> DataFrame:
    """Adult admissions (anchor age >= 18) with demographics and ``los_days``."""
    adm = admissions.select("subject_id", "hadm_id", "admittime", "dischtime", "deathtime",
                            "insurance", F.col("race").alias("ethnicity"),
                            "hospital_expire_flag")
    v = adm.join(_patient_cols(patients), "subject_id", "inner").filter(F.col("anchor_age") >= 18)
    return v.withColumn("los_days", days_between("admittime", "dischtime"))


def icu_visits(icustays: DataFrame, admissions: DataFrame, patients: DataFrame) -> DataFrame:
    """Adult ICU stays with the admission's insurance and race."""
    stays = icustays.select("subject_id", "hadm_id", "stay_id", "intime", "outtime", "los")
    adm = admissions.select("hadm_id", "insurance", F.col("race").alias("ethnicity"),
                            "admittime", "dischtime", "deathtime")
    v = (stays.join(_patient_cols(patients), "subject_id", "inner")
         .filter(F.col("anchor_age") >= 18)
         .join(adm, "hadm_id", "inner"))
    return v


def split_valid(visits: DataFrame, required: list[str]) -> tuple[DataFrame, DataFrame]:
    """Rows with every required column non-null, and the rest."""
    ok = F.lit(True)
    for c in required:
        ok = ok & F.col(c).isNotNull()
    return visits.filter(ok), visits.filter(~ok)


def mortality_label(visits: DataFrame, start: str, end: str) -> DataFrame:
    """1 when the date of death, taken as midnight, lies in ``[start, end]``."""
    dod = as_midnight("dod")
    died = dod.isNotNull() & (dod >= F.col(start)) & (dod <= F.col(end))
    return visits.withColumn("label", F.when(died, 1).otherwise(0))


def los_label(visits: DataFrame, los_col: str, threshold: float) -> DataFrame:
    """1 when the stay length is strictly above the threshold."""
    return visits.withColumn("label", F.when(F.col(los_col) > threshold, 1).otherwise(0))


def readmission_label(visits: DataFrame, key: str, start: str, end: str,
                      gap_days: int) -> DataFrame:
    """1 when another visit of the patient starts in ``(end, end + gap]``.

    Any later visit counts (overlapping visits included), a visit never
    matches itself, and a patient's last visit is 0.

    Time is cut into buckets as wide as the gap. A start ``w`` can only fall
    in the window of a visit that ends in ``w``'s bucket or the one before,
    so each start is offered to those two buckets and matched on
    ``(subject_id, bucket)``. The semi and anti joins read the same two
    shuffles and emit every visit exactly once.
    """
    width = gap_days * MICROS_PER_DAY
    starts = (visits.select("subject_id", F.col(key).alias("_w_key"),
                            epoch_micros(start).alias("_w_us"))
              .withColumn("_b", floor_div("_w_us", width))
              .withColumn("_bucket", F.explode(F.array(F.col("_b") - 1, F.col("_b"))))
              .drop("_b"))
    probe = visits.withColumn("_v_us", epoch_micros(end)).withColumn(
        "_bucket", floor_div("_v_us", width))
    cond = ((probe["subject_id"] == starts["subject_id"]) & (probe["_bucket"] == starts["_bucket"])
            & (starts["_w_us"] > probe["_v_us"]) & (starts["_w_us"] <= probe["_v_us"] + width)
            & (starts["_w_key"] != probe[key]))
    hit = probe.join(starts, cond, "left_semi").withColumn("label", F.lit(1))
    miss = probe.join(starts, cond, "left_anti").withColumn("label", F.lit(0))
    return hit.unionByName(miss).drop("_v_us", "_bucket")


def cohort_counts(cohort: DataFrame) -> DataFrame:
    """One row: visits, distinct patients, positives, negatives."""
    return cohort.agg(F.count(F.lit(1)).alias("visits"),
                      F.countDistinct("subject_id").alias("patients"),
                      F.count_if(F.col("label") == 1).alias("positives"),
                      F.count_if(F.col("label") == 0).alias("negatives"))


def label_visits(visits: DataFrame, spec: CohortSpec) -> tuple[DataFrame, DataFrame]:
    """Apply the task's survivor filter, validity split and label.

    Returns ``(labelled valid visits with all working columns, invalid visits)``.
    """
    start, end = spec.bounds
    required = [start, end]
    if spec.setting == "icu" and spec.task == "los":
        required.append("los")
    if spec.task == "readmission":
        if spec.setting == "hosp":
            visits = visits.filter(~F.col("hospital_expire_flag").eqNullSafe(1))
        else:
            dod = as_midnight("dod")
            visits = visits.filter(~F.coalesce(dod < F.col("outtime"), F.lit(False)))
    valid, invalid = split_valid(visits, required)
    if spec.task == "mortality":
        labelled = mortality_label(valid, start, end)
    elif spec.task == "los":
        labelled = los_label(valid, "los_days" if spec.setting == "hosp" else "los",
                             spec.los_threshold)
    elif spec.task == "readmission":
        labelled = readmission_label(valid, spec.key, start, end, spec.gap_days)
    else:
        raise ValueError(f"unknown task {spec.task!r}")
    return labelled, invalid

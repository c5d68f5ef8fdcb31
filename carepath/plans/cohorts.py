"""Cohort jobs: labelled hospital and ICU cohorts, their summaries and checks.

Each public job takes ``(spark, root)`` where ``root`` holds the source tables,
writes its tables to a fresh folder under the shared workspace (or ``out_dir``)
and returns the written cohort.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from carepath.functions.time import as_midnight
from carepath.operators.codes import admissions_with_root
from carepath.operators.cohort import (CohortSpec, cohort_counts, hospital_visits, icu_visits,
                                       label_visits)
from carepath.plans.output import JobOutput
from carepath.sources.tables import Tables

HOSP_MORTALITY = CohortSpec("hosp", "mortality")
ICU_MORTALITY = CohortSpec("icu", "mortality")
HOSP_LOS = CohortSpec("hosp", "los")
ICU_LOS = CohortSpec("icu", "los")
HOSP_READMISSION = CohortSpec("hosp", "readmission")
ICU_READMISSION = CohortSpec("icu", "readmission")
PHENOTYPE_READMISSION = CohortSpec("hosp", "readmission", phenotype="I50")
DISEASE_MORTALITY = CohortSpec("hosp", "mortality", disease="I50")


def labelled_visits(tables: Tables, spec: CohortSpec) -> tuple[DataFrame, DataFrame]:
    """Valid labelled visits (with all working columns) and invalid visits."""
    admissions = tables.admissions
    if spec.phenotype:
        keep = admissions_with_root(tables.diagnoses_icd, tables.icd_map, spec.phenotype)
        admissions = admissions.join(keep, "hadm_id", "left_semi")
    if spec.setting == "hosp":
        visits = hospital_visits(admissions, tables.patients)
    else:
        visits = icu_visits(tables.icustays, admissions, tables.patients)
    labelled, invalid = label_visits(visits, spec)
    if spec.disease:
        keep = admissions_with_root(tables.diagnoses_icd, tables.icd_map, spec.disease)
        labelled = labelled.join(keep, "hadm_id", "left_semi")
    return labelled, invalid


def cohort_frame(tables: Tables, spec: CohortSpec) -> DataFrame:
    """The cohort as a lazy frame with the published columns."""
    labelled, _ = labelled_visits(tables, spec)
    return labelled.select(*spec.columns)


def run_cohort(spark: SparkSession, root: str, spec: CohortSpec, out_dir: str | None = None,
               write_counts: bool = True) -> DataFrame:
    """Build, write and return a cohort; invalid visits and counts go beside it."""
    tables = Tables(spark, root)
    out = JobOutput(spark, "cohort", out_dir)
    labelled, invalid = labelled_visits(tables, spec)
    cohort = out.write(labelled.select(*spec.columns), spec.name)
    out.write(invalid.select(*[c for c in spec.columns if c != "label"]), f"{spec.name}_invalid")
    if write_counts:
        out.write(cohort_counts(cohort).coalesce(1), f"{spec.name}_summary")
    return cohort


def hosp_mortality_cohort(spark: SparkSession, root: str, out_dir: str | None = None) -> DataFrame:
    """Adult admissions labelled 1 when the patient died between admission and discharge."""
    return run_cohort(spark, root, HOSP_MORTALITY, out_dir)


def icu_mortality_cohort(spark: SparkSession, root: str, out_dir: str | None = None) -> DataFrame:
    """Adult ICU stays labelled 1 when the patient died during the stay."""
    return run_cohort(spark, root, ICU_MORTALITY, out_dir)


def hosp_los_cohort(spark: SparkSession, root: str, n_days: int = 3,
                    out_dir: str | None = None) -> DataFrame:
    """Adult admissions labelled 1 when the stay in whole days exceeds ``n_days``."""
    return run_cohort(spark, root, CohortSpec("hosp", "los", los_threshold=n_days), out_dir,
                      write_counts=False)


def icu_los_cohort(spark: SparkSession, root: str, n_days: int = 3,
                   out_dir: str | None = None) -> DataFrame:
    """Adult ICU stays labelled 1 when the given fractional length exceeds ``n_days``."""
    return run_cohort(spark, root, CohortSpec("icu", "los", los_threshold=n_days), out_dir,
                      write_counts=False)


def hosp_readmission_cohort(spark: SparkSession, root: str, gap_days: int = 30,
                            out_dir: str | None = None) -> DataFrame:
    """Adult surviving admissions labelled 1 when readmitted within ``gap_days``."""
    return run_cohort(spark, root, CohortSpec("hosp", "readmission", gap_days=gap_days), out_dir)


def icu_readmission_cohort(spark: SparkSession, root: str, gap_days: int = 30,
                           out_dir: str | None = None) -> DataFrame:
    """Adult surviving ICU stays labelled 1 when back in ICU within ``gap_days``."""
    return run_cohort(spark, root, CohortSpec("icu", "readmission", gap_days=gap_days), out_dir,
                      write_counts=False)


def disease_mortality_cohort(spark: SparkSession, root: str, pattern: str = "I50",
                             out_dir: str | None = None) -> DataFrame:
    """Hospital mortality cohort kept, after labelling, to admissions with the root."""
    return run_cohort(spark, root, CohortSpec("hosp", "mortality", disease=pattern), out_dir,
                      write_counts=False)


def phenotype_readmission_cohort(spark: SparkSession, root: str, pattern: str = "I50",
                                 gap_days: int = 30, out_dir: str | None = None) -> DataFrame:
    """Readmission among admissions with the root, filtered before labelling."""
    return run_cohort(spark, root, CohortSpec("hosp", "readmission", gap_days=gap_days,
                                              phenotype=pattern), out_dir, write_counts=False)


SUMMARY_TASKS = {
    "hosp_mortality": HOSP_MORTALITY,
    "icu_mortality": ICU_MORTALITY,
    "hosp_los": HOSP_LOS,
    "icu_los": ICU_LOS,
    "hosp_readmission": HOSP_READMISSION,
    "icu_readmission": ICU_READMISSION,
    "phenotype_readmission": PHENOTYPE_READMISSION,
}


def cohort_summary(spark: SparkSession, root: str) -> DataFrame:
    """Visits, patients, positives and negatives of each standard cohort task."""
    tables = Tables(spark, root)
    parts = [cohort_counts(cohort_frame(tables, spec)).select(F.lit(task).alias("task"), "*")
             for task, spec in SUMMARY_TASKS.items()]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def censored_controls(spark: SparkSession, root: str, gap_days: int = 30) -> DataFrame:
    """Readmission controls whose follow-up runs past the patient's last
    observed discharge year and the anchor-derived last valid year."""
    tables = Tables(spark, root)
    labelled, _ = labelled_visits(tables, CohortSpec("hosp", "readmission", gap_days=gap_days))
    last_year = labelled.groupBy("subject_id").agg(F.max(F.year("dischtime")).alias("_max_year"))
    group_end = F.substring("anchor_year_group", -4, 4).try_cast("int")
    min_valid = (F.col("anchor_year") + F.lit(2019) - group_end).cast("int")
    follow_year = F.year(F.col("dischtime") + F.make_dt_interval(F.lit(gap_days)))
    controls = labelled.filter(F.col("label") == 0).join(last_year, "subject_id", "inner")
    censored = F.when(min_valid.isNotNull(),
                      (follow_year > F.col("_max_year")) & (follow_year > min_valid))
    return controls.select("hadm_id", "subject_id", min_valid.alias("min_valid_year"),
                           censored.alias("censored"))


ATTRITION_STEPS = ("all", "survivors", "disease", "linked", "adults", "valid")


def _steps_passed(tables: Tables, spec: CohortSpec) -> DataFrame:
    """Every recorded visit of the setting with the number of selection steps that it passes in a row."""
    if spec.setting == "hosp":
        visits = tables.admissions
    else:
        known = tables.admissions.select("hadm_id", F.lit(True).alias("has_admission"))
        visits = tables.icustays.join(known, "hadm_id", "left")
    patients = tables.patients.select("subject_id", "anchor_age", "dod", F.lit(True).alias("has_patient"))
    visits = visits.join(patients, "subject_id", "left")
    start, end = spec.bounds
    passed = {step: F.lit(True) for step in ATTRITION_STEPS}
    if spec.task == "readmission":
        died = F.col("hospital_expire_flag") == 1 if spec.setting == "hosp" else as_midnight("dod") < F.col(end)
        passed["survivors"] = ~F.coalesce(died, F.lit(False))
    if spec.phenotype:
        carriers = admissions_with_root(tables.diagnoses_icd, tables.icd_map, spec.phenotype)
        visits = visits.join(carriers.withColumn("has_disease", F.lit(True)), "hadm_id", "left")
        passed["disease"] = F.col("has_disease").isNotNull()
    passed["linked"] = F.col("has_patient").isNotNull() & (
        F.lit(True) if spec.setting == "hosp" else F.col("has_admission").isNotNull())
    passed["adults"] = F.coalesce(F.col("anchor_age") >= 18, F.lit(False))
    passed["valid"] = F.col(start).isNotNull() & F.col(end).isNotNull()
    if spec.setting == "icu" and spec.task == "los":
        passed["valid"] &= F.col("los").isNotNull()
    first_failed = F.coalesce(*[F.when(~ok, i) for i, ok in enumerate(passed.values())], F.lit(len(passed)))
    return visits.select("subject_id", first_failed.alias("passed"))


def cohort_attrition(spark: SparkSession, root: str) -> DataFrame:
    """Visits and patients left after each selection step of every standard
    cohort, and the visits that the step removes: the flow chart of a study."""
    tables = Tables(spark, root)
    parts = []
    for task, spec in SUMMARY_TASKS.items():
        # One row for each patient and outcome; the steps are counted from these.
        per_patient = _steps_passed(tables, spec).groupBy("subject_id", "passed").agg(F.count("*").alias("n"))
        steps = F.posexplode(F.array(*map(F.lit, ATTRITION_STEPS))).alias("step", "name")
        left = per_patient.select("*", steps).groupBy("step", "name").agg(
            F.coalesce(F.sum(F.when(F.col("passed") > F.col("step"), F.col("n"))), F.lit(0)).alias("visits"),
            F.countDistinct(F.when(F.col("passed") > F.col("step"), F.col("subject_id"))).alias("patients"),
            F.coalesce(F.sum(F.when(F.col("passed") == F.col("step"), F.col("n"))), F.lit(0)).alias("removed"))
        parts.append(left.select(F.lit(task).alias("task"), "step", "name", "visits", "patients", "removed"))
    return reduce(DataFrame.unionByName, parts)

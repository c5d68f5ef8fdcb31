"""Per-modality feature tables of a cohort, each written for model building."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from carepath.functions.time import MICROS_PER_DAY, epoch_micros
from carepath.operators import events as ev
from carepath.plans.cohorts import HOSP_MORTALITY, ICU_MORTALITY, cohort_frame
from carepath.plans.output import JobOutput
from carepath.sources.tables import Tables


def hosp_diagnosis_features(spark: SparkSession, root: str, out_dir: str | None = None) -> DataFrame:
    """Diagnoses of hospital-cohort admissions with ICD-10 codes and roots."""
    t = Tables(spark, root)
    d = ev.diagnosis_features(t.diagnoses_icd, cohort_frame(t, HOSP_MORTALITY), t.icd_map)
    cols = ["subject_id", "hadm_id", "icd_code", "icd_version", "new_code", "root"]
    return JobOutput(spark, "features", out_dir).write(d.select(*cols), "COND")


#: Choices of coding a diagnosis, with the column that holds it.
GROUPINGS = {"raw": "icd_code", "icd10": "new_code", "root": "root"}


def diagnosis_code_summary(spark: SparkSession, root: str, chosen: str = "root", out_dir: str | None = None) -> DataFrame:
    """Rows of each diagnosis code of the hospital cohort, and their mean per
    admission that has it, under each choice of coding: as recorded, converted
    to ICD-10, or its root.

    The diagnoses under the ``chosen`` one are written as the condition
    modality (subject, admission and code), and a list of codes for each choice."""
    t = Tables(spark, root)
    out = JobOutput(spark, "diagnosis_codes", out_dir)
    rows = out.write(ev.diagnosis_features(t.diagnoses_icd, cohort_frame(t, HOSP_MORTALITY), t.icd_map), "diagnoses")
    out.write(rows.select("subject_id", "hadm_id", F.col(GROUPINGS[chosen]).alias("code")).dropna(subset=["code"]), "COND")
    coded = rows.select("hadm_id", F.explode(F.create_map(*[x for g, c in GROUPINGS.items() for x in (F.lit(g), F.col(c))]))
                        .alias("grouping", "code")).dropna(subset=["code"])
    # First the rows of each admission: a code of every admission then meets in partial counts only.
    summary = coded.groupBy("grouping", "code", "hadm_id").agg(F.count("*").alias("n")).groupBy("grouping", "code").agg(
        F.sum("n").alias("total_count"), (F.sum("n") / F.count("*")).alias("mean_frequency"))
    summary = out.write(summary, "summary")
    out.write(summary.select("grouping", "code"), "codes", partition_by=["grouping"])
    return summary


def icu_diagnosis_features(spark: SparkSession, root: str, out_dir: str | None = None) -> DataFrame:
    """Diagnoses of the admission of each ICU-cohort stay, with ICD-10 roots."""
    t = Tables(spark, root)
    d = ev.diagnosis_features(t.diagnoses_icd, cohort_frame(t, ICU_MORTALITY), t.icd_map,
                              key="stay_id")
    cols = ["stay_id", "hadm_id", "icd_code", "icd_version", "new_code", "root"]
    return JobOutput(spark, "features", out_dir).write(d.select(*cols), "COND")


def hosp_procedure_features(spark: SparkSession, root: str, versions: tuple[int, ...] = (10,),
                            out_dir: str | None = None) -> DataFrame:
    """Distinct coded procedures of cohort admissions with day offsets."""
    t = Tables(spark, root)
    p = ev.procedure_features(t.procedures_icd, cohort_frame(t, HOSP_MORTALITY), versions)
    return JobOutput(spark, "features", out_dir).write(p, "PROC")


def icu_chart_features(spark: SparkSession, root: str, cut_off: float = 0.95,
                       out_dir: str | None = None) -> DataFrame:
    """De-duplicated chart measurements of ICU-cohort stays in dominant units."""
    t = Tables(spark, root)
    c = ev.chart_events(t.chartevents, cohort_frame(t, ICU_MORTALITY), cut_off)
    return JobOutput(spark, "features", out_dir).write(c.select(*ev.CHART_COLUMNS), "CHART")


def icu_infusion_features(spark: SparkSession, root: str, out_dir: str | None = None) -> DataFrame:
    """Complete infusion rows of ICU-cohort stays with hour offsets."""
    t = Tables(spark, root)
    m = ev.infusion_events(t.inputevents, cohort_frame(t, ICU_MORTALITY))
    return JobOutput(spark, "features", out_dir).write(m.select(*ev.INFUSION_COLUMNS), "MEDS")


def hosp_prescription_features(spark: SparkSession, root: str,
                               out_dir: str | None = None) -> DataFrame:
    """Drug orders of cohort admissions with generic names and classes."""
    t = Tables(spark, root)
    m = ev.prescription_events(t.prescriptions, cohort_frame(t, HOSP_MORTALITY), t.ndc_map)
    return JobOutput(spark, "features", out_dir).write(m.select(*ev.PRESCRIPTION_COLUMNS), "MEDS")


def hosp_lab_features(spark: SparkSession, root: str, cut_off: float = 0.95,
                      out_dir: str | None = None) -> DataFrame:
    """Lab results attached to cohort admissions, ids repaired, dominant units."""
    t = Tables(spark, root)
    labs = ev.lab_events(t.labevents, cohort_frame(t, HOSP_MORTALITY), t.admissions, cut_off)
    return JobOutput(spark, "features", out_dir).write(labs.select(*ev.LAB_COLUMNS), "LAB")


def lab_admission_imputation(spark: SparkSession, root: str) -> DataFrame:
    """Lab results with a missing admission id attached to the admission whose
    calendar dates contain the draw date."""
    t = Tables(spark, root)
    labs = t.labevents.select("labevent_id", "subject_id", "hadm_id", "charttime").distinct()
    out = ev.impute_admission_ids(labs, t.admissions.select("subject_id", "hadm_id", "admittime",
                                                            "dischtime"))
    return out.select("labevent_id", "subject_id", "hadm_id", "imputed")


def icu_procedure_output_features(spark: SparkSession, root: str, out_dir: str | None = None) -> DataFrame:
    """Procedures and fluid outputs of ICU-cohort stays as events that were
    there or not, with their hour from ICU admission. An output without a
    volume was not measured and drops out."""
    t = Tables(spark, root)
    cohort = cohort_frame(t, ICU_MORTALITY)
    parts = [ev.presence_events(events, cohort, time).select(
        F.lit(modality).alias("modality"), "stay_id", "itemid", F.col(time).alias("event_time"), "event_hours_from_admit")
        for modality, events, time in (("PROC", t.procedureevents, "starttime"), ("OUT", t.outputevents.dropna(), "charttime"))]
    return JobOutput(spark, "features", out_dir).write(parts[0].unionByName(parts[1]), "PROC_OUT")


def fluid_balance(spark: SparkSession, root: str) -> DataFrame:
    """Millilitres in, out and left over for each 24 hours of every ICU stay.

    An infusion flows evenly over its time, and each day takes its part; what
    flows outside the stay is left out."""
    t = Tables(spark, root)
    day = F.lit(MICROS_PER_DAY)
    stays = (t.icustays.filter(F.col("outtime") > F.col("intime"))
             .select("stay_id", epoch_micros("intime").alias("begin"), epoch_micros("outtime").alias("end")))
    length = F.col("end") - F.col("begin")

    given = t.inputevents.filter(F.col("amountuom") == "mL").join(stays, "stay_id").select(
        "stay_id", "amount", length.alias("length"), (epoch_micros("starttime") - F.col("begin")).alias("start"),
        (epoch_micros("endtime") - F.col("begin")).alias("stop"))
    flows = F.col("stop") > F.col("start")
    at_once = given.filter(~flows & (F.col("start") >= 0) & (F.col("start") < F.col("length"))).select(
        "stay_id", F.expr(f"start div {MICROS_PER_DAY}").cast("int").alias("day"), F.col("amount").alias("intake"))
    inside = given.filter(flows).withColumn("from", F.greatest("start", F.lit(0))).withColumn(
        "to", F.least("stop", "length")).filter(F.col("to") > F.col("from"))
    spread = inside.withColumn("day", F.explode(F.expr(
        f"sequence(cast(from div {MICROS_PER_DAY} as int), cast((to - 1) div {MICROS_PER_DAY} as int))")))
    part = F.least("to", (F.col("day") + 1) * day) - F.greatest("from", F.col("day") * day)
    intake = at_once.unionByName(spread.select(
        "stay_id", "day", (F.col("amount") * part / (F.col("stop") - F.col("start"))).alias("intake")))

    out = t.outputevents.distinct().filter((F.col("valueuom") == "mL") & F.col("value").isNotNull()).join(
        stays, "stay_id").withColumn("at", epoch_micros("charttime") - F.col("begin"))
    output = out.filter((F.col("at") >= 0) & (F.col("at") < length)).select(
        "stay_id", F.expr(f"at div {MICROS_PER_DAY}").cast("int").alias("day"), F.col("value").alias("output"))

    days = stays.select("stay_id", F.explode(F.expr(
        f"sequence(0, cast((end - begin - 1) div {MICROS_PER_DAY} as int))")).alias("day"))
    sums = days.unionByName(intake, allowMissingColumns=True).unionByName(output, allowMissingColumns=True).groupBy(
        "stay_id", "day").agg(F.coalesce(F.sum("intake"), F.lit(0.0)).alias("intake_ml"),
                              F.coalesce(F.sum("output"), F.lit(0.0)).alias("output_ml"))
    so_far = Window.partitionBy("stay_id").orderBy("day").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    balance = F.col("intake_ml") - F.col("output_ml")
    return sums.select("stay_id", "day", "intake_ml", "output_ml", balance.alias("balance_ml"),
                       F.sum(balance).over(so_far).alias("cumulative_ml"))


def hosp_procedure_output_profile(spark: SparkSession, root: str, out_dir: str | None = None) -> DataFrame:
    """Per procedure and fluid output of ICU-cohort stays: its events, the
    stays that have it and its events per such stay, to choose features.

    Repeated rows count once, and outputs without a volume not at all. A list of
    codes for each modality is written for the user to edit."""
    t = Tables(spark, root)
    cohort = cohort_frame(t, ICU_MORTALITY).select("stay_id")
    procedures = t.procedureevents.select("stay_id", "itemid", "starttime").distinct()
    parts = [events.select(F.lit(modality).alias("modality"), "stay_id", "itemid")
             for modality, events in (("PROC", procedures), ("OUT", t.outputevents.dropna().distinct()))]
    per_stay = parts[0].unionByName(parts[1]).join(cohort, "stay_id", "left_semi").groupBy(
        "modality", "itemid", "stay_id").agg(F.count("*").alias("n"))
    profile = per_stay.groupBy("modality", "itemid").agg(F.sum("n").alias("total_count"), F.count("*").alias("stays"))
    out = JobOutput(spark, "procedure_output_profile", out_dir)
    profile = out.write(profile.withColumn("mean_frequency", F.col("total_count") / F.col("stays")), "profile")
    out.write(profile.select("modality", "itemid"), "codes", partition_by=["modality"])
    return profile

"""Evaluation reports over a predictions table (``label``, ``prob`` and, for
some reports, ``logit`` and demographics)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from carepath.operators import metrics as m
from carepath.operators.models import fit_temperature
from carepath.plans.output import JobOutput


def classification_metrics(preds: DataFrame) -> DataFrame:
    return m.classification_report(preds)


def roc_curve(preds: DataFrame) -> DataFrame:
    return m.roc_points(preds)


def precision_recall_curve(preds: DataFrame) -> DataFrame:
    return m.pr_points(preds)


def reliability_table(preds: DataFrame) -> DataFrame:
    return m.reliability(preds)


def calibration_error(preds: DataFrame) -> DataFrame:
    return m.calibration_errors(m.reliability(preds))


def fairness_report(preds: DataFrame) -> DataFrame:
    return m.fairness(preds)


def temperature_scaling(spark: SparkSession, preds: DataFrame,
                        out_dir: str | None = None) -> DataFrame:
    """Fit the temperature, write calibrated predictions, report loss and ECE
    before and after."""
    temp = fit_temperature(preds)
    calibrated = preds.withColumn("logit", F.col("logit") / F.lit(temp)).withColumn(
        "prob", F.lit(1.0) / (F.lit(1.0) + F.exp(-F.col("logit"))))
    written = JobOutput(spark, "temperature_scaling", out_dir).write(calibrated, "calibrated")
    before = preds.withColumn("prob", F.lit(1.0) / (F.lit(1.0) + F.exp(-F.col("logit"))))
    lb = m.mean_log_loss(before).collect()[0]["loss"]
    la = m.mean_log_loss(written).collect()[0]["loss"]
    eb = m.calibration_errors(m.reliability(before)).collect()[0]["ece"]
    ea = m.calibration_errors(m.reliability(written)).collect()[0]["ece"]
    return spark.createDataFrame([(float(temp), lb, la, eb, ea)],
                                 "temperature double, loss_before double, loss_after double, "
                                 "ece_before double, ece_after double")

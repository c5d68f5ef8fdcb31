"""Discharge-note jobs: sections, target mentions with context, and per-
admission mention features."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from carepath.operators.notes import mention_table, sections
from carepath.plans.output import JobOutput
from carepath.sources.tables import Tables

MENTION_COLUMNS = ["note_id", "start_word", "label", "text", "icd_code", "is_negated",
                   "is_historical", "is_family"]


def note_sections(spark: SparkSession, root: str) -> DataFrame:
    """Section heading and body of each sentence opening with a 'heading:' word."""
    return sections(Tables(spark, root).notes.select("note_id", "text"))


def _mentions(spark: SparkSession, root: str) -> DataFrame:
    return mention_table(spark, Tables(spark, root).notes.select("note_id", "text"))


def note_entity_mentions(spark: SparkSession, root: str) -> DataFrame:
    """Target terms found in notes with negation, history and family flags;
    written per note together with the note's admission."""
    t = Tables(spark, root)
    m = mention_table(spark, t.notes.select("note_id", "text"))
    out = JobOutput(spark, "note_mentions")
    written = out.write(m, "mentions")
    out.write(written.join(t.notes.select("note_id", "subject_id", "hadm_id"), "note_id", "inner"),
              "mentions_by_admission")
    return written.select(*MENTION_COLUMNS)


def note_severity(spark: SparkSession, root: str) -> DataFrame:
    """The nearest mild/severe cue governing each mention (or null)."""
    return _mentions(spark, root).select("note_id", "start_word", "severity")


def note_mention_filter(spark: SparkSession, root: str,
                        labels: tuple[str, ...] = ("DIAGNOSIS", "MEDICATION", "DRUG-USE"),
                        family: bool = True) -> DataFrame:
    """Affirmed mentions of the chosen labels per admission."""
    t = Tables(spark, root)
    m = mention_table(spark, t.notes.select("note_id", "text"))
    m = m.filter(F.col("label").isin(*labels) & ~F.col("is_negated"))
    if not family:
        m = m.filter(~F.col("is_family"))
    return m.join(t.notes.select("note_id", "hadm_id"), "note_id", "inner").select(
        "hadm_id", "note_id", "start_word", "label", "text", "icd_code", "is_historical",
        "is_family")


def note_mention_counts(spark: SparkSession, root: str) -> DataFrame:
    """Per admission, label and term: affirmed, current, own mentions."""
    t = Tables(spark, root)
    m = mention_table(spark, t.notes.select("note_id", "text")).filter(
        ~F.col("is_negated") & ~F.col("is_historical") & ~F.col("is_family"))
    return (m.join(t.notes.select("note_id", "hadm_id"), "note_id", "inner")
            .groupBy("hadm_id", "label", F.lower("text").alias("term"))
            .agg(F.count(F.lit(1)).alias("n")))

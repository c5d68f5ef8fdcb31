"""Records built straight from the raw files of a release."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from carepath.operators.codes import attach_generic_names, to_icd10
from carepath.sources.files import read_event_folder, read_mapping_tsv, read_release_table, release_path
from carepath.sources.tables import conform


def admission_records(spark: SparkSession, release: str, layout: str = "v2") -> DataFrame:
    """One record per admission of a release as it is shipped: diagnosis
    roots, generic drug names, and the number and length of its notes.

    Tables are compressed CSV files in the folders of their ``layout``.
    Diagnoses come as a folder of CSV files, in which repeated rows count once.
    The two maps are tab-separated files beside them, the drug directory in
    Latin-1."""
    table = lambda name: read_release_table(spark, release, name, layout)
    icd_map = read_mapping_tsv(spark, f"{release}/icd_map.txt", "icd_map")
    ndc_map = read_mapping_tsv(spark, f"{release}/ndc_map.txt", "ndc_map", encoding="ISO-8859-1")
    diagnoses = conform(read_event_folder(spark, release_path(release, "diagnoses_icd", layout, "csv")), "diagnoses_icd")
    roots = to_icd10(diagnoses, icd_map).groupBy("hadm_id").agg(F.sort_array(F.collect_set("root")).alias("roots"))
    orders = attach_generic_names(table("prescriptions").select("hadm_id", "ndc"), ndc_map)
    drugs = orders.groupBy("hadm_id").agg(F.sort_array(F.collect_set("generic_name")).alias("drugs"))
    notes = table("notes").groupBy("hadm_id").agg(
        F.count("*").alias("notes"), F.sum(F.length("text")).alias("note_chars"))
    records = table("admissions").select("subject_id", "hadm_id")
    for part in (roots, drugs, notes):
        records = records.join(part, "hadm_id", "left")
    none = F.array().cast("array<string>")
    return records.select("subject_id", "hadm_id", F.coalesce("roots", none).alias("roots"),
                          F.coalesce("drugs", none).alias("drugs"), F.coalesce("notes", F.lit(0)).alias("notes"),
                          F.coalesce("note_chars", F.lit(0)).alias("note_chars"))

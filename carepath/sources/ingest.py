"""Validated ingest of raw source tables into clean Parquet tables.

Raw files may be Parquet or CSV with a header. Uncompressed CSV is split among
many tasks, except for notes, whose texts hold line breaks; a gzip file is read
by one task. Columns are bound by header name, not by
position, and older layouts are renamed (see :mod:`carepath.sources.tables`).
Rows missing a required value are set apart with the reason. Each source is
read once: one write deals its rows to both sides and counts them.
Repeated rows are kept at this stage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from carepath.sources.tables import RELEASE_TABLES, conform

PATIENT_TABLES = ["patients", "admissions", "icustays", "diagnoses_icd", "procedures_icd",
                  "labevents", "prescriptions", "chartevents", "inputevents", "notes"]

# Columns that must be present for a row to be usable, per table.
REQUIRED: dict[str, list[str]] = {
    "patients": ["subject_id"],
    "admissions": ["subject_id", "hadm_id", "admittime"],
    "icustays": ["subject_id", "hadm_id", "stay_id", "intime"],
    "diagnoses_icd": ["subject_id", "hadm_id", "icd_code"],
    "procedures_icd": ["subject_id", "hadm_id", "icd_code"],
    "labevents": ["subject_id", "itemid", "charttime"],
    "prescriptions": ["subject_id", "hadm_id", "starttime"],
    "chartevents": ["subject_id", "stay_id", "itemid", "charttime"],
    "inputevents": ["subject_id", "stay_id", "starttime"],
    "notes": ["subject_id", "hadm_id", "text"],
    "icd_map": ["diagnosis_code", "icd10cm"],
    "ndc_map": ["productndc"],
}


#: Tables whose cells may hold line breaks.
MULTI_LINE = {"notes"}


def read_raw(spark: SparkSession, path: str, table: str, fmt: str = "parquet") -> DataFrame:
    """Read a raw file without binding types; CSV cells stay text until
    :func:`conform` casts them by column name."""
    if fmt == "csv":
        return (spark.read.option("header", True).option("multiLine", table in MULTI_LINE)
                .option("escape", '"').csv(path))
    return spark.read.format(fmt).load(path)


def validate(df: DataFrame, table: str) -> DataFrame:
    """Conform to the declared schema and add ``reject_reason`` (null when valid)."""
    c = conform(df, table)
    missing = [F.when(F.col(col).isNull(), F.lit(f"missing {col}")) for col in REQUIRED[table]]
    return c.withColumn("reject_reason", F.concat_ws("; ", *missing)).withColumn(
        "reject_reason", F.when(F.col("reject_reason") != "", F.col("reject_reason")))


def ingest_table(raw: DataFrame, table: str, out_dir: str) -> tuple[int, int]:
    """Write a table's rows to ``out_dir/status=clean`` and ``out_dir/status=rejected``; return their counts."""
    counts = Observation()
    is_clean = F.col("reject_reason").isNull()
    rows = validate(raw, table).withColumn("status", F.when(is_clean, "clean").otherwise("rejected")).observe(
        counts, F.count_if(is_clean).alias("clean"), F.count_if(~is_clean).alias("rejected"))
    rows.write.mode("errorifexists").partitionBy("status").parquet(out_dir)
    return counts.get["clean"], counts.get["rejected"]


def ingest_all(spark: SparkSession, source_root: str, out_root: str, fmt: str = "parquet",
               tables: list[str] | None = None) -> DataFrame:
    """Ingest every table found as ``<source_root>/<table>.<fmt>``.

    Clean rows go to ``<out_root>/<table>/status=clean``, others with their
    ``reject_reason`` to ``<out_root>/<table>/status=rejected``. Returns one row
    per table: rows read, written and rejected.
    """
    rows = []
    for table in tables or RELEASE_TABLES:
        raw = read_raw(spark, f"{source_root.rstrip('/')}/{table}.{fmt}", table, fmt)
        written, rejected = ingest_table(raw, table, f"{out_root}/{table}")
        rows.append((table, written + rejected, written, rejected))
    return spark.createDataFrame(rows, "table_name string, rows_read bigint, rows_written bigint, "
                                       "rows_rejected bigint")

"""Readers for raw release files: folder layouts of each release, tab-
separated mapping files, and folders of event files."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from carepath.sources.tables import conform

# Sub-folder of each table per release layout. Older releases keep patients and
# admissions under core/; later ones under hosp/.
LAYOUTS: dict[str, dict[str, str]] = {
    "v1": {"patients": "core", "admissions": "core", "icustays": "icu", "chartevents": "icu",
           "inputevents": "icu", "diagnoses_icd": "hosp", "procedures_icd": "hosp",
           "labevents": "hosp", "prescriptions": "hosp", "notes": "note"},
    "v2": {"patients": "hosp", "admissions": "hosp", "icustays": "icu", "chartevents": "icu",
           "inputevents": "icu", "diagnoses_icd": "hosp", "procedures_icd": "hosp",
           "labevents": "hosp", "prescriptions": "hosp", "notes": "note"},
}


def release_path(root: str, table: str, layout: str = "v2", ext: str = "csv.gz") -> str:
    folder = LAYOUTS[layout].get(table)
    base = root.rstrip("/")
    return f"{base}/{folder}/{table}.{ext}" if folder else f"{base}/{table}.{ext}"


def read_release_table(spark: SparkSession, root: str, table: str, layout: str = "v2",
                       ext: str = "csv.gz") -> DataFrame:
    """One table of a CSV release, bound to its declared schema by header name."""
    raw = (spark.read.option("header", True).option("multiLine", table == "notes")
           .option("escape", '"').csv(release_path(root, table, layout, ext)))
    return conform(raw, table)


def read_mapping_tsv(spark: SparkSession, path: str, table: str,
                     encoding: str = "UTF-8") -> DataFrame:
    """A tab-separated mapping file (``icd_map`` or ``ndc_map``) with
    ``line_no`` counting lines in file order from 1.

    Headers are matched case-insensitively. Splits of a text file are read in
    file order and ``monotonically_increasing_id`` grows with the split index,
    so ranking by it restores the line order. Mapping files are fixed-size
    reference lists, so that ranking is one small sorted pass.
    """
    raw = (spark.read.option("header", True).option("sep", "\t").option("escape", '"')
           .option("encoding", encoding).csv(path))
    raw = raw.toDF(*[c.strip().lower() for c in raw.columns])
    ordered = raw.withColumn("_order", F.monotonically_increasing_id()).withColumn(
        "line_no", F.row_number().over(Window.orderBy("_order")))
    return conform(ordered, table)


def read_event_folder(spark: SparkSession, path: str, names: list[str] | None = None,
                      sep: str = ",") -> DataFrame:
    """Distinct rows of every CSV file in a folder (or glob); used for event
    and label files that are delivered in parts. Columns are named by position,
    or by the files' header if no ``names`` are given."""
    raw = spark.read.option("sep", sep).option("escape", '"').option("header", names is None).csv(path)
    return (raw.toDF(*names[:len(raw.columns)]) if names else raw).distinct()

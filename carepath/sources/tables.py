"""Declared schemas of the source tables and readers that bind columns by name.

Every job reads its inputs through :class:`Tables`, which selects only the
declared columns (so Parquet scans prune everything else) and casts them to the
declared types. Two release layouts exist: older ones call the admission's
race column ``ethnicity``; the reader accepts either and always returns
``race``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

L, I, D, S = T.LongType(), T.IntegerType(), T.DoubleType(), T.StringType()
TS, DT = T.TimestampNTZType(), T.DateType()


def _schema(*cols: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(n, t, True) for n, t in cols])


SCHEMAS: dict[str, T.StructType] = {
    "patients": _schema(("subject_id", L), ("gender", S), ("anchor_age", I), ("anchor_year", I),
                        ("anchor_year_group", S), ("dod", DT)),
    "admissions": _schema(("subject_id", L), ("hadm_id", L), ("admittime", TS), ("dischtime", TS),
                          ("deathtime", TS), ("admission_type", S), ("discharge_location", S),
                          ("insurance", S), ("race", S), ("hospital_expire_flag", I)),
    "icustays": _schema(("subject_id", L), ("hadm_id", L), ("stay_id", L), ("first_careunit", S),
                        ("last_careunit", S), ("intime", TS), ("outtime", TS), ("los", D)),
    "diagnoses_icd": _schema(("subject_id", L), ("hadm_id", L), ("seq_num", I), ("icd_code", S),
                             ("icd_version", I)),
    "procedures_icd": _schema(("subject_id", L), ("hadm_id", L), ("seq_num", I), ("chartdate", DT),
                              ("icd_code", S), ("icd_version", I)),
    "labevents": _schema(("labevent_id", L), ("subject_id", L), ("hadm_id", L), ("specimen_id", L),
                         ("itemid", L), ("charttime", TS), ("storetime", TS), ("value", S),
                         ("valuenum", D), ("valueuom", S), ("flag", S)),
    "prescriptions": _schema(("subject_id", L), ("hadm_id", L), ("pharmacy_id", L), ("starttime", TS),
                             ("stoptime", TS), ("drug_type", S), ("drug", S), ("ndc", S),
                             ("dose_val_rx", S), ("dose_unit_rx", S), ("route", S)),
    "chartevents": _schema(("subject_id", L), ("hadm_id", L), ("stay_id", L), ("charttime", TS),
                           ("storetime", TS), ("itemid", L), ("value", S), ("valuenum", D),
                           ("valueuom", S), ("warning", I)),
    "inputevents": _schema(("subject_id", L), ("hadm_id", L), ("stay_id", L), ("starttime", TS),
                           ("endtime", TS), ("itemid", L), ("amount", D), ("amountuom", S),
                           ("rate", D), ("rateuom", S), ("orderid", L)),
    "notes": _schema(("note_id", S), ("subject_id", L), ("hadm_id", L), ("note_type", S),
                     ("note_seq", I), ("charttime", TS), ("text", S)),
    "icd_map": _schema(("line_no", I), ("diagnosis_code", S), ("diagnosis_description", S),
                       ("icd10cm", S)),
    "ndc_map": _schema(("line_no", I), ("productndc", S), ("nonproprietaryname", S),
                       ("pharm_classes", S)),
}

#: Tables of a raw release, in the order they are taken in.
RELEASE_TABLES = tuple(SCHEMAS)

SCHEMAS |= {
    "procedureevents": _schema(("subject_id", L), ("hadm_id", L), ("stay_id", L), ("starttime", TS), ("itemid", L)),
    "outputevents": _schema(("subject_id", L), ("hadm_id", L), ("stay_id", L), ("charttime", TS), ("itemid", L),
                            ("value", D), ("valueuom", S)),
    "dictionaries": _schema(("source", S), ("icd_code", S), ("icd_version", I), ("itemid", L), ("title", S)),
    "lab_unit_factors": _schema(("itemid", L), ("from_unit", S), ("to_unit", S), ("factor", D)),
}

# Older releases name the admission's race column differently.
LAYOUT_RENAMES: dict[str, dict[str, str]] = {"admissions": {"ethnicity": "race"}}


def conform(df: DataFrame, name: str) -> DataFrame:
    """Bind a raw frame to the declared schema of ``name`` by column name.

    Renames layout aliases, casts every declared column (``try_cast`` so a bad
    cell becomes null instead of failing the job) and adds absent optional
    columns as typed nulls.
    """
    schema = SCHEMAS[name]
    for old, new in LAYOUT_RENAMES.get(name, {}).items():
        if old in df.columns and new not in df.columns:
            df = df.withColumnRenamed(old, new)
    cols = []
    for field in schema.fields:
        if field.name in df.columns:
            c = F.col(field.name)
            if df.schema[field.name].dataType != field.dataType:
                c = c.try_cast(field.dataType)
            cols.append(c.alias(field.name))
        else:
            cols.append(F.lit(None).cast(field.dataType).alias(field.name))
    return df.select(*cols)


class Tables:
    """Reader for one folder of source tables stored as ``<name>.parquet``."""

    def __init__(self, spark: SparkSession, root: str, fmt: str = "parquet"):
        self.spark = spark
        self.root = root.rstrip("/")
        self.fmt = fmt

    def path(self, name: str) -> str:
        return f"{self.root}/{name}.{self.fmt}"

    def raw(self, name: str) -> DataFrame:
        return self.spark.read.format(self.fmt).load(self.path(name))

    def read(self, name: str) -> DataFrame:
        return conform(self.raw(name), name)

    def __getattr__(self, name: str) -> DataFrame:
        if name in SCHEMAS:
            return self.read(name)
        raise AttributeError(name)

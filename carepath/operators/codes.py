"""Code normalisation: ICD-9 to ICD-10, drug products to generic names."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from carepath.functions.text import (clean_drug_name, directory_product_key, epc_classes,
                                     ndc_product_key)
from carepath.operators.joins import broadcast_if_bounded


def first_icd10_target(icd_map: DataFrame) -> DataFrame:
    """One row per ICD-9 ``diagnosis_code``: the ``icd10cm`` listed first."""
    return (icd_map.groupBy("diagnosis_code")
            .agg(F.min_by("icd10cm", "line_no").alias("_icd10")))


def to_icd10(diagnoses: DataFrame, icd_map: DataFrame, root_match: bool = True) -> DataFrame:
    """Add ``new_code`` (ICD-10) and ``root`` (its first 3 characters).

    Version 10 rows keep their code. Version 9 rows look up the first 3
    characters (``root_match``) or the whole code, exactly as written; the
    first mapping in file order wins and no match gives null. Any other
    version passes through unchanged.
    """
    targets = broadcast_if_bounded(first_icd10_target(icd_map))
    key = F.substring("icd_code", 1, 3) if root_match else F.col("icd_code")
    d = diagnoses.withColumn("_key", F.when(F.col("icd_version") == 9, key))
    joined = d.join(targets, d["_key"] == targets["diagnosis_code"], "left")
    new_code = F.when(F.col("icd_version") == 9, F.col("_icd10")).otherwise(F.col("icd_code"))
    return (joined.withColumn("new_code", new_code)
            .withColumn("root", F.substring("new_code", 1, 3))
            .drop("_key", "diagnosis_code", "_icd10"))


def admissions_with_root(diagnoses: DataFrame, icd_map: DataFrame, pattern: str) -> DataFrame:
    """Distinct ``hadm_id`` with at least one diagnosis whose ICD-10 root
    matches the regular expression ``pattern``."""
    mapped = to_icd10(diagnoses.select("hadm_id", "icd_code", "icd_version"), icd_map)
    return mapped.filter(F.col("root").rlike(pattern)).select("hadm_id").distinct()


def directory_names(ndc_map: DataFrame, with_classes: bool = False) -> DataFrame:
    """Distinct ``(product_key, generic_name[, pharm_classes])`` of the directory."""
    cols = [directory_product_key("productndc").alias("product_key"),
            F.lower(F.coalesce(F.col("nonproprietaryname"), F.lit(""))).alias("generic_name")]
    if with_classes:
        cols.append(F.col("pharm_classes"))
    return ndc_map.select(*cols).distinct()


def attach_generic_names(prescriptions: DataFrame, ndc_map: DataFrame,
                         with_classes: bool = False, keep_unmapped: bool = False) -> DataFrame:
    """Join drug orders to the directory by 9-digit product key.

    By default the join is inner: orders without a product (or with a null
    ``ndc``) drop out, and a product listed under two names doubles the order.
    """
    names = broadcast_if_bounded(directory_names(ndc_map, with_classes))
    p = prescriptions.withColumn("product_key", ndc_product_key("ndc"))
    return p.join(names, "product_key", "left" if keep_unmapped else "inner")


def with_drug_name(prescriptions: DataFrame) -> DataFrame:
    return prescriptions.withColumn("drug_name", clean_drug_name("drug"))


def with_epc(df: DataFrame, col: str = "pharm_classes") -> DataFrame:
    return df.withColumn("epc", epc_classes(col))


def hyphenated_lookup(codes: DataFrame, ndc_map: DataFrame, code_col: str = "code") -> DataFrame:
    """Generic name for hyphenated package codes via their labeler-product
    prefix (text before the second hyphen); the first directory row wins."""
    first = (ndc_map.groupBy("productndc")
             .agg(F.min_by("nonproprietaryname", "line_no").alias("generic_name")))
    keyed = codes.select(code_col).distinct().withColumn(
        "lookup_key", F.substring_index(F.col(code_col), "-", 2))
    return keyed.join(broadcast_if_bounded(first), keyed["lookup_key"] == first["productndc"],
                      "left").select(code_col, "lookup_key", "generic_name")

"""Validated ingest of every source table of a release folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from carepath.session import new_output_dir
from carepath.sources.ingest import ingest_all


def raw_table_ingest(spark: SparkSession, root: str, out_dir: str | None = None,
                     fmt: str = "parquet") -> DataFrame:
    """Validate every source table, write clean tables and quarantine bad rows;
    returns rows read, written and rejected per table."""
    return ingest_all(spark, root, out_dir or new_output_dir(spark, "ingest"), fmt)

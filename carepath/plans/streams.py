"""Streaming jobs over a folder where event files arrive.

``root`` is the landing folder; files named ``<table>*.parquet`` in it are the
stream. Progress, state and outputs live under a fresh folder of the shared
workspace; pass ``work_dir`` to resume an earlier run. A micro-batch takes all
files that have arrived unless ``max_files_per_trigger`` bounds it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from carepath.session import new_output_dir
from carepath.sources.tables import Tables
from carepath.streaming.aggregates import chart_bucket_means, lab_unit_shares
from carepath.streaming.ingest import ingest_events


def landing_glob(root: str, table: str) -> str:
    return f"{root.rstrip('/')}/{table}*.parquet"


def incremental_chart_ingest(spark: SparkSession, root: str, work_dir: str | None = None,
                             max_files_per_trigger: int | None = None) -> DataFrame:
    """Append arriving chart files to the clean chart table exactly once."""
    work = work_dir or new_output_dir(spark, "chart_ingest")
    ingest_events(spark, landing_glob(root, "chartevents"), f"{work}/chartevents",
                  f"{work}/_checkpoint", "chartevents", max_files_per_trigger)
    return spark.read.parquet(f"{work}/chartevents")


def streaming_chart_bucket_means(spark: SparkSession, root: str, work_dir: str | None = None,
                                 max_files_per_trigger: int | None = None) -> DataFrame:
    """Hourly mean chart values per stay and item, maintained from the stream."""
    work = work_dir or new_output_dir(spark, "chart_hour_means")
    stays = Tables(spark, root).icustays
    return chart_bucket_means(spark, landing_glob(root, "chartevents"), stays,
                              f"{work}/changelog", f"{work}/_checkpoint", max_files_per_trigger)


def streaming_lab_unit_shares(spark: SparkSession, root: str, work_dir: str | None = None,
                              max_files_per_trigger: int | None = None) -> DataFrame:
    """Running unit counts and shares per lab item from the lab stream."""
    work = work_dir or new_output_dir(spark, "lab_unit_shares")
    return lab_unit_shares(spark, landing_glob(root, "labevents"), f"{work}/changelog",
                           f"{work}/_checkpoint", max_files_per_trigger=max_files_per_trigger)

"""Incremental ingest of arriving event files into the clean tables.

The file source records which files each micro-batch read, and the file sink
commits each batch's output in its metadata log, both under the checkpoint
folder. A stopped job resumes from the last committed batch, so every input
row lands in the table exactly as many times as it was delivered.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from carepath.sources.tables import SCHEMAS, conform

REQUIRED = {"chartevents": ["stay_id", "itemid", "charttime"],
            "labevents": ["itemid", "charttime"]}


def event_stream(spark: SparkSession, source: str, table: str,
                 max_files_per_trigger: int | None = None) -> DataFrame:
    """Streaming read of arriving Parquet files (a folder or a glob) bound to
    the table's declared schema."""
    reader = spark.readStream.schema(SCHEMAS[table])
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return conform(reader.parquet(source), table)


def ingest_events(spark: SparkSession, source: str, table_dir: str, checkpoint_dir: str,
                  table: str = "chartevents", max_files_per_trigger: int | None = None) -> None:
    """Append all files available now to ``table_dir`` and stop.

    Rows missing a required key are not written. Call again after more files
    arrive (or after a crash); already committed files are skipped.
    """
    ok = F.lit(True)
    for c in REQUIRED[table]:
        ok = ok & F.col(c).isNotNull()
    stream = event_stream(spark, source, table, max_files_per_trigger).filter(ok)
    q = (stream.writeStream.format("parquet").outputMode("append")
         .option("path", table_dir).option("checkpointLocation", checkpoint_dir)
         .trigger(availableNow=True).start())
    q.awaitTermination()

"""Writing job outputs: every run writes to a fresh folder and reads back.

Reading the written table back cuts the lineage, so later steps (and retries
after a lost executor) start from durable files instead of recomputing.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

from carepath.session import new_output_dir


class JobOutput:
    """Folder of one job run; tables go to ``<folder>/<name>``."""

    def __init__(self, spark: SparkSession, job: str, out_dir: str | None = None):
        self.spark = spark
        self.dir = (out_dir.rstrip("/") if out_dir else new_output_dir(spark, job))

    def path(self, name: str) -> str:
        return f"{self.dir}/{name}"

    def write(self, df: DataFrame, name: str, partition_by: list[str] | None = None) -> DataFrame:
        """Write ``df`` as Parquet (never overwriting) and return the written table."""
        writer = df.write.mode("errorifexists")
        if partition_by:
            writer = writer.partitionBy(*partition_by)
        writer.parquet(self.path(name))
        return self.spark.read.parquet(self.path(name))

    def write_bucketed(self, df: DataFrame, name: str, key: str) -> DataFrame:
        """Write ``df`` in buckets of ``key``, as many as a shuffle has
        partitions. Joins and groupings by the key, alone or with others, then
        read the table without shuffling it again.

        Spark keeps the buckets in its catalog, under a name of this run's own.
        """
        n = int(self.spark.conf.get("spark.sql.shuffle.partitions"))
        table = f"{name}_{uuid.uuid4().hex}"
        df.repartition(n, key).write.bucketBy(n, key).option("path", self.path(name)).saveAsTable(table)
        return self.spark.table(table)

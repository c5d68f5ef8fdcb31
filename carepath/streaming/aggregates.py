"""Running aggregates over event streams, kept in checkpointed state.

Aggregates have no watermark, so a late row (whatever its store time)
updates its group. Each micro-batch's updated groups are appended to a
change log tagged with the batch id. A batch replayed after a restart
produces the same rows under the same id, so the current table (latest
batch per key, de-duplicated) is exact whatever stops happened. Once the log
holds more rows than the last snapshot of the table, a new snapshot takes over,
so that reading costs no more than about two tables, however long the stream runs.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

from carepath.functions.time import hours_between
from carepath.operators.clean import unit_shares
from carepath.streaming.ingest import event_stream

STATE_STORE = "spark.sql.streaming.stateStore.providerClass"
ROCKSDB = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"


def _changelog_writer(path: str) -> Callable[[DataFrame, int], None]:
    def write(batch: DataFrame, batch_id: int) -> None:
        batch.withColumn("batch_id", F.lit(batch_id).cast("long")).write.mode("append").parquet(path)
    return write


class RunningTable:
    """The latest row per key of an aggregate stream, under the folder ``path``.

    It consists of epochs. An epoch has a snapshot of the table at its start
    and the change log since then, in a folder of its own. Adding the epoch's
    name to the list ``epochs`` makes it the current one, in a single commit: a
    snapshot whose writing was cut short is in no list and so never read.
    Earlier epochs are left in place for readers that still use them.
    """

    def __init__(self, updates: DataFrame, keys: list[str], path: str, least_rows: int = 1_000_000):
        """A log of less than ``least_rows`` rows is not worth a snapshot of its own."""
        self.least_rows = least_rows
        self.spark, self.updates, self.keys, self.path = updates.sparkSession, updates, keys, path
        self.schema = StructType([*updates.schema.fields, StructField("batch_id", LongType())])
        self.epochs = f"{path}/epochs"

    def _epoch(self) -> tuple[int, str]:
        """Number and folder of the current epoch."""
        self.spark.createDataFrame([(0, "first")], "number long, name string").write.mode("ignore").parquet(self.epochs)
        listed = self.spark.read.schema("number long, name string").parquet(self.epochs)
        number, name = listed.agg(F.max(F.struct("number", "name")).alias("e")).select("e.*").first()
        if number is None:
            number, name = 0, "first"  # the run that made the list was stopped before it wrote its entry
        return number, f"{self.path}/{name}"

    def _read(self, folder: str) -> DataFrame:
        """Rows of ``folder``, which is made if there is none yet."""
        self.spark.createDataFrame([], self.schema).write.mode("ignore").parquet(folder)
        return self.spark.read.schema(self.schema).parquet(folder)

    def run(self, checkpoint_dir: str) -> None:
        """Process everything available now in update mode and stop.

        The groups are kept in RocksDB, outside the memory of the executors,
        if the session still has Spark's default store."""
        number, folder = self._epoch()
        chosen = self.spark.conf.get(STATE_STORE)
        if chosen.endswith("HDFSBackedStateStoreProvider"):
            self.spark.conf.set(STATE_STORE, ROCKSDB)
        try:
            q = (self.updates.writeStream.outputMode("update").foreachBatch(_changelog_writer(f"{folder}/log"))
                 .option("checkpointLocation", checkpoint_dir).trigger(availableNow=True).start())
        finally:
            self.spark.conf.set(STATE_STORE, chosen)
        q.awaitTermination()
        kept = self._read(f"{folder}/snapshot").count() if number else 0
        if self._read(f"{folder}/log").count() > max(kept, self.least_rows):
            self.compact()

    def current(self) -> DataFrame:
        """The latest row per key."""
        number, folder = self._epoch()
        values = [c for c in self.schema.names if c not in (*self.keys, "batch_id")]
        rows = self._read(f"{folder}/log")
        if number:
            rows = rows.unionByName(self._read(f"{folder}/snapshot"))
        latest = rows.groupBy(*self.keys).agg(F.max_by(F.struct(*values, "batch_id"), "batch_id").alias("_v"))
        return latest.select(*self.keys, "_v.*")

    def compact(self) -> None:
        """Start a new epoch with a snapshot of the current table. Call it only
        while no stream writes, with all batches committed."""
        number, _ = self._epoch()
        name = uuid.uuid4().hex
        self.current().write.parquet(f"{self.path}/{name}/snapshot")
        self.spark.createDataFrame([(number + 1, name)], "number long, name string").coalesce(1).write.mode(
            "append").parquet(self.epochs)


def chart_hour_updates(spark: SparkSession, source: str, icustays: DataFrame,
                       max_files_per_trigger: int | None = None) -> DataFrame:
    """Streaming (stay, item, hour) row counts and value sums."""
    ev = event_stream(spark, source, "chartevents", max_files_per_trigger).filter(
        F.col("valuenum").isNotNull())
    ev = ev.join(icustays.select("stay_id", "intime"), "stay_id", "inner").withColumn(
        "hour", hours_between("intime", "charttime")).filter(F.col("hour") >= 0)
    return ev.groupBy("stay_id", "itemid", "hour").agg(
        F.count(F.lit(1)).alias("n"), F.sum("valuenum").alias("total"))


def chart_bucket_means(spark: SparkSession, source: str, icustays: DataFrame, changelog_dir: str,
                       checkpoint_dir: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Run the hourly-mean stream over available files; return the current means."""
    table = RunningTable(chart_hour_updates(spark, source, icustays, max_files_per_trigger),
                         ["stay_id", "itemid", "hour"], changelog_dir)
    table.run(checkpoint_dir)
    return table.current().select("stay_id", "itemid", "hour", "n",
                                  (F.col("total") / F.col("n")).alias("mean_value"))


def lab_unit_updates(spark: SparkSession, source: str,
                     max_files_per_trigger: int | None = None) -> DataFrame:
    ev = event_stream(spark, source, "labevents", max_files_per_trigger).filter(
        F.col("valuenum").isNotNull())
    return ev.groupBy("itemid", "valueuom").agg(F.count(F.lit(1)).alias("n"))


def lab_unit_shares(spark: SparkSession, source: str, changelog_dir: str, checkpoint_dir: str,
                    cut_off: float = 0.95, max_files_per_trigger: int | None = None) -> DataFrame:
    """Run the unit-count stream over available files; return shares."""
    table = RunningTable(lab_unit_updates(spark, source, max_files_per_trigger), ["itemid", "valueuom"], changelog_dir)
    table.run(checkpoint_dir)
    return unit_shares(table.current().drop("batch_id"), cut_off)

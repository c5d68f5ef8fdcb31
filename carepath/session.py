"""Session helpers: a local session for tests and command-line runs, and the
shared working folder that jobs write their tables to."""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession


def local_session(cores: int | str = "*", shuffle_partitions: int = 8,
                  app_name: str = "carepath") -> SparkSession:
    """Build (or reuse) a local session configured for this library.

    On a cluster, create the session with the cluster's own launcher instead;
    the library only relies on the settings listed here being sensible.
    """
    builder = (
        SparkSession.builder.master(f"local[{cores}]")
        .appName(app_name)
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.execution.arrow.pyspark.enabled", "true")
        .config("spark.driver.memory", os.environ.get("CAREPATH_DRIVER_MEMORY", "8g"))
    )
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    return spark


def workspace(spark: SparkSession) -> str:
    """Shared folder for written tables and checkpoints.

    Uses the cluster's ``spark.checkpoint.dir`` (or a checkpoint folder set on
    the context). Only a local session without either gets a fresh private
    folder, which is then registered as the checkpoint folder.
    """
    conf_dir = spark.sparkContext.getConf().get("spark.checkpoint.dir")
    if conf_dir:
        return conf_dir.rstrip("/")
    ctx_dir = spark.sparkContext.getCheckpointDir()
    if ctx_dir:
        return ctx_dir.rstrip("/")
    if not spark.sparkContext.master.startswith("local"):
        raise RuntimeError(
            "spark.checkpoint.dir is not set; a cluster run needs a shared folder "
            "for written tables and checkpoints")
    path = tempfile.mkdtemp(prefix="carepath-")
    spark.sparkContext.setCheckpointDir(path)
    return spark.sparkContext.getCheckpointDir().rstrip("/")


def checkpointed(df: DataFrame) -> DataFrame:
    """``df`` written to the shared folder, so that lost executors cost nothing before it."""
    workspace(df.sparkSession)
    return df.checkpoint(eager=True)


def new_output_dir(spark: SparkSession, job: str) -> str:
    """A fresh, never-before-used folder under the workspace for one job run."""
    return f"{workspace(spark)}/{job}/{uuid.uuid4().hex}"

"""Spark session settings the jobs rely on, and the shared work folder."""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession


def configure(spark: SparkSession) -> SparkSession:
    """Settings every job assumes: UTC session time and adaptive execution
    (runtime partition coalescing and skew-join splitting)."""
    spark.conf.set("spark.sql.session.timeZone", "UTC")
    spark.conf.set("spark.sql.adaptive.enabled", "true")
    spark.conf.set("spark.sql.adaptive.skewJoin.enabled", "true")
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "true")
    return spark


def work_root(spark: SparkSession) -> str:
    """Shared folder for sinks, checkpoints and written intermediate tables:
    the cluster's ``spark.checkpoint.dir``. On a cluster it must be set; only
    a local-mode session without one gets a fresh folder of its own."""
    sc = spark.sparkContext
    d = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if not d and sc.master.split("[")[0] == "local":
        # A single-machine session has no cluster to share with; give it a fresh folder of its own.
        sc.setCheckpointDir(tempfile.mkdtemp(prefix="shopfloor-work-"))
        d = sc.getCheckpointDir()
    if not d:
        raise RuntimeError("set spark.checkpoint.dir to a folder shared by the cluster")
    return d.rstrip("/")


def new_run_folder(spark: SparkSession, name: str) -> str:
    """A fresh folder under the work root for one run of a job."""
    return f"{work_root(spark)}/{name}-{uuid.uuid4().hex[:12]}"


def materialize(df: DataFrame, name: str = "step") -> DataFrame:
    """Write a result that several later steps read, once, and read it back.

    The copy is Parquet in the shared work folder, so later steps prune its
    columns and a lost executor costs only a re-read. Spark deletes the copy
    when the application ends.
    """
    spark = df.sparkSession
    path = new_run_folder(spark, name)
    df.write.option("compression", "zstd").parquet(path)
    folder = spark._jvm.org.apache.hadoop.fs.Path(path)
    folder.getFileSystem(spark._jsc.hadoopConfiguration()).deleteOnExit(folder)
    return spark.read.schema(df.schema).parquet(path)

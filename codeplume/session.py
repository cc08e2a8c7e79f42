"""Spark session and shared-folder helpers."""

from __future__ import annotations

import os
import uuid

from pyspark.sql import SparkSession

# Session settings the reports are tuned for: adaptive execution (partition
# coalescing, skew-join splitting, runtime broadcast choice) and no web UI.
DEFAULT_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
}


def build_session(master: str | None = None, shuffle_partitions: int | None = None, conf: dict | None = None) -> SparkSession:
    """A session with the report settings; ``master`` only for local runs."""
    builder = SparkSession.builder.appName("codeplume")
    if master:
        builder = builder.master(master)
    settings = dict(DEFAULT_CONF)
    if shuffle_partitions:
        settings["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    settings.update(conf or {})
    for k, v in settings.items():
        builder = builder.config(k, v)
    return builder.getOrCreate()


def shared_root(spark: SparkSession) -> str:
    """The cluster's shared folder for checkpoints and intermediate tables.

    Read from ``spark.checkpoint.dir``.  It must be set, as a folder on one
    machine would not be seen by the executors on others.
    """
    root = spark.sparkContext.getConf().get("spark.checkpoint.dir", None) or spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        raise RuntimeError("set spark.checkpoint.dir to a folder shared by the cluster")
    return root


def fresh_folder(spark: SparkSession, purpose: str) -> str:
    """A new, unused folder under the shared root for one run of ``purpose``."""
    return os.path.join(shared_root(spark), purpose, uuid.uuid4().hex)


class Scratch:
    """Intermediate tables of one run, under a new folder of the shared root; ``remove`` deletes that folder."""

    def __init__(self, spark: SparkSession, purpose: str):
        self.spark, self.purpose = spark, purpose
        self.folder: str | None = None

    def keep(self, df):
        """Write ``df`` once and read it back."""
        self.folder = self.folder or fresh_folder(self.spark, self.purpose)
        path = os.path.join(self.folder, uuid.uuid4().hex)
        df.write.parquet(path)
        return self.spark.read.parquet(path)

    def remove(self) -> None:
        if self.folder:
            path = self.spark.sparkContext._jvm.org.apache.hadoop.fs.Path(self.folder)
            path.getFileSystem(self.spark.sparkContext._jsc.hadoopConfiguration()).delete(path, True)
            self.folder = None


def materialize(df, purpose: str):
    """Write ``df`` once to a new folder under the shared root and read it back.

    Used where one intermediate feeds several passes (a size check, a
    quantile, the final rows): the passes read the written table instead of
    recomputing its lineage, and a lost executor recomputes from the table.
    """
    spark = df.sparkSession
    path = fresh_folder(spark, purpose)
    df.write.parquet(path)
    return spark.read.parquet(path)

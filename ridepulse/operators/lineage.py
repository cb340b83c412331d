"""Cutting lineage for multi-pass operators."""

from __future__ import annotations

import tempfile

from pyspark.sql import DataFrame, SparkSession

#: Whether Spark removes a query's shuffle files when it ends, instead of when the driver collects its garbage.
REMOVE_SHUFFLES = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def shared_folder(spark: SparkSession) -> str:
    """The session's checkpoint folder, for data that several tasks or jobs read.

    On a cluster it must be shared storage, named by ``spark.checkpoint.dir``
    or ``SparkContext.setCheckpointDir``.  Only a local session without one gets
    a fresh temporary folder.
    """
    sc = spark.sparkContext
    if not sc.getCheckpointDir():
        configured = spark.conf.get("spark.checkpoint.dir", None)
        if configured:
            sc.setCheckpointDir(configured)
        elif sc.master.startswith("local"):
            sc.setCheckpointDir(tempfile.mkdtemp(prefix="run-", dir="/tmp"))
        else:
            raise RuntimeError("set spark.checkpoint.dir to a shared folder")
    return sc.getCheckpointDir()


def materialize(df: DataFrame) -> DataFrame:
    """Compute ``df`` once into the session's checkpoint folder and read it back.

    Nothing reads the shuffle files behind it again, so Spark removes them when the
    rows are stored.  Operators of many steps then need the disk of one step at a time.
    """
    spark = df.sparkSession
    shared_folder(spark)
    before = spark.conf.get(REMOVE_SHUFFLES, "false")
    spark.conf.set(REMOVE_SHUFFLES, "true")
    try:
        once = df.select("*")  # a query keeps the setting that it was made with
    finally:
        spark.conf.set(REMOVE_SHUFFLES, before)
    return once.checkpoint(eager=True)

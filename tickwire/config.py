"""Where jobs keep their tables and checkpoints.

Streaming jobs need a folder that every executor and the Spark driver can
reach. They use the one named by ``spark.checkpoint.dir``; each run gets its
own sub-folder so that runs never share checkpoints by accident.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession


def shared_dir(spark: SparkSession) -> str:
    """The cluster's shared checkpoint folder, from the session settings."""
    path = spark.conf.get("spark.checkpoint.dir", None)
    if not path:
        path = spark.sparkContext.getCheckpointDir()
    if not path:
        raise RuntimeError(
            "spark.checkpoint.dir is not set; streaming jobs need a shared folder for "
            "their checkpoints and tables")
    return path.rstrip("/")


def new_run_dir(spark: SparkSession, job: str) -> str:
    """A fresh folder for one run of a job under the shared folder."""
    return f"{shared_dir(spark)}/tickwire/{job}/{uuid.uuid4().hex}"


def spread_for_python(df: DataFrame) -> DataFrame:
    """Spread rows over all cores before Python work if they come in fewer partitions than there are cores.

    A large table or micro-batch is scanned in many partitions and is left
    untouched; a small file or a topic with one partition would otherwise
    feed the Python parse from a few tasks. Rows are hash-partitioned on
    their record position (or on all columns when there is none), which is
    deterministic on retry. Call it on a scan or batch, before anything that
    shuffles: then the partitions are known from the plan alone.
    """
    cores = df.sparkSession.sparkContext.defaultParallelism
    if df.isStreaming or len(df.inputFiles()) >= cores or df.rdd.getNumPartitions() >= cores:
        return df
    keys = [c for c in ("topic", "partition_id", "log_offset", "frame_id") if c in df.columns] or df.columns
    return df.repartition(cores, *keys)


def materialize(df: DataFrame) -> DataFrame:
    """Write ``df`` to the shared checkpoint folder and read it back.

    Used where one result feeds two branches of a plan (a windowed pass and a
    per-chunk summary): without it each branch would recompute the input,
    including the Python JSON parse. Streaming DataFrames are returned as
    they are.
    """
    if df.isStreaming:
        return df
    sc = df.sparkSession.sparkContext
    if not sc.getCheckpointDir():
        sc.setCheckpointDir(shared_dir(df.sparkSession) + "/tickwire/rdd-checkpoints")
    return df.checkpoint(eager=True)

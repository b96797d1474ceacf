"""Intermediate tables in the cluster's shared folder."""

from __future__ import annotations

from pyspark.sql import DataFrame

from tickwire.config import new_run_dir


# Spark's setting to drop the shuffle files of a query when it ends, not when its driver next collects garbage.
_DROP_SHUFFLES = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def stored(df: DataFrame, name: str, drop_shuffles: bool = False) -> DataFrame:
    """Write ``df`` as Parquet under ``spark.checkpoint.dir`` and read it back.

    Cuts lineage so that a lost executor costs no more than the running
    stage, computes Python work once, and gives the planner real sizes. With
    ``drop_shuffles`` the shuffle files behind the table, which nothing reads
    again, are gone once it is written: a job of many large steps then needs
    disk for one at a time.
    """
    session = df.sparkSession
    path = new_run_dir(session, name)
    before = session.conf.get(_DROP_SHUFFLES)
    if drop_shuffles:
        session.conf.set(_DROP_SHUFFLES, "true")
    try:
        df.write.parquet(path)
    finally:
        session.conf.set(_DROP_SHUFFLES, before)
    return session.read.schema(df.schema).parquet(path)

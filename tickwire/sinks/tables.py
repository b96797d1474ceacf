"""Create-if-absent tables and idempotent per-batch writes.

Streaming sinks write each micro-batch into its own partition
``writer=<w>/batch=<n>`` with dynamic partition overwrite. A batch that is
replayed after a failure rewrites exactly its own partition, so a retry
adds nothing twice. ``writer`` identifies the stream (it is derived from the
checkpoint location), because batch numbers restart with a new checkpoint.
"""

from __future__ import annotations

import hashlib
from collections.abc import Sequence

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

BATCH_COLUMNS = T.StructType([T.StructField("writer", T.StringType()), T.StructField("batch", T.LongType())])


def writer_id(checkpoint: str) -> str:
    """Stable id of a stream: the same checkpoint always gives the same id."""
    return hashlib.md5(checkpoint.encode("utf-8")).hexdigest()[:16]


def register_table(spark: SparkSession, name: str, schema: T.StructType, path: str,
                   database_location: str | None = None) -> None:
    """Put all Parquet files below ``path`` into the catalog as ``name``, with its database, unless they are there."""
    if "." in name:
        where = f" LOCATION '{database_location}'" if database_location else ""
        spark.sql(f"CREATE DATABASE IF NOT EXISTS {name.rsplit('.', 1)[0]}{where}")
    columns = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in schema.fields)
    spark.sql(f"CREATE TABLE IF NOT EXISTS {name} ({columns}) USING parquet "
              f"OPTIONS (recursiveFileLookup 'true') LOCATION '{path}'")


def ensure_table(spark: SparkSession, path: str, schema: T.StructType, name: str | None = None,
                 partition_by: Sequence[str] = (), database_location: str | None = None) -> DataFrame:
    """Create an empty table at ``path`` if nothing is there; leave an existing
    one and its rows alone. With ``name`` (``db.table``), also register it in
    the catalog, creating the database if needed (at ``database_location``
    when given). Calling it again, or from several jobs, changes nothing.
    Returns the table."""
    empty = spark.createDataFrame([], schema)
    writer = empty.write.mode("ignore")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)
    if name:
        register_table(spark, name, schema, path, database_location)
    return spark.read.schema(schema).parquet(path)


def write_batch(df: DataFrame, path: str, writer: str, batch_id: int, fmt: str = "parquet",
                partition_by: Sequence[str] = (), max_records_per_file: int | None = None) -> None:
    """Write one micro-batch to its own partition, replacing what a previous
    attempt of the same batch left there."""
    out = df.withColumn("writer", F.lit(writer)).withColumn("batch", F.lit(int(batch_id)).cast("long"))
    w = (out.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
         .partitionBy(*partition_by, "writer", "batch"))
    if max_records_per_file:
        w = w.option("maxRecordsPerFile", max_records_per_file)
    w.format(fmt).save(path)


def read_batches(spark: SparkSession, path: str, schema: T.StructType, fmt: str = "parquet",
                 partition_schema: T.StructType | None = None) -> DataFrame:
    """All rows written by ``write_batch``; empty when nothing has been written."""
    fields = list(schema.fields) + list((partition_schema or T.StructType()).fields) + list(BATCH_COLUMNS.fields)
    full = T.StructType(fields)
    try:
        return spark.read.schema(full).format(fmt).load(path)
    except AnalysisException as err:
        if "PATH_NOT_FOUND" in str(err) or "Path does not exist" in str(err):
            return spark.createDataFrame([], full)
        raise

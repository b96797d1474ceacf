"""Rolling text log: one line per message under hourly bucket directories.

Buckets are the UTC hour of the record time, 'yyyy-MM-dd--HH'. Files roll
at ``max_records_per_file`` lines and at every micro-batch (the trigger
interval), so none grows without bound. Each batch has its own partition
under every hour, so a replayed batch rewrites only its own files.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tickwire.functions.columns import utc_hour_bucket
from tickwire.sinks.tables import read_batches, write_batch

DEFAULT_MAX_RECORDS = 1_000_000


def with_bucket(decoded: DataFrame, time_col: str = "log_time") -> DataFrame:
    return decoded.select("value", utc_hour_bucket(F.col(time_col)).alias("bucket"))


def write_text_batch(decoded: DataFrame, path: str, writer: str, batch_id: int,
                     max_records_per_file: int = DEFAULT_MAX_RECORDS) -> None:
    """Write one batch under its hourly buckets.

    Record times follow offsets, so each task of a scan holds few hours and
    writes its own files there, without a shuffle. Only a batch with fewer
    partitions than there are cores is dealt out, by hour.
    """
    rows = with_bucket(decoded)
    cores = decoded.sparkSession.sparkContext.defaultParallelism
    if rows.rdd.getNumPartitions() < cores:
        rows = rows.repartition(cores, "bucket")
    write_batch(rows, path, writer, batch_id, fmt="text", partition_by=("bucket",),
                max_records_per_file=max_records_per_file)


def read_text_log(spark: SparkSession, path: str, batched: bool = False) -> DataFrame:
    """Lines of the log with their bucket; a message holding line breaks
    reads back as several lines."""
    value = T.StructType([T.StructField("value", T.StringType())])
    bucket = T.StructType([T.StructField("bucket", T.StringType())])
    if batched:
        return read_batches(spark, path, value, fmt="text", partition_schema=bucket).select("value", "bucket")
    return spark.read.schema(T.StructType(value.fields + bucket.fields)).text(path)

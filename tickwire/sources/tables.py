"""Reading the Parquet tables a job works on.

A data folder holds one ``<name>.parquet`` file or directory per table. Batch
reads use the path directly. A stream reads it as a path pattern, because
Spark takes a single file as a stream's source only in that form.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType


# Files that one micro-batch of a table stream reads at most.
BATCH_FILES = 256


def table_path(folder: str, name: str) -> str:
    return f"{folder.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, folder: str, name: str, schema: StructType | None = None) -> DataFrame:
    reader = spark.read
    if schema is not None:
        reader = reader.schema(schema)
    return reader.parquet(table_path(folder, name))


def stream_table(spark: SparkSession, folder: str, name: str, schema: StructType,
                 max_files_per_trigger: int | None = BATCH_FILES) -> DataFrame:
    """Stream the files of one table.

    ``<folder>/<name>.parquet`` may be a single file or a directory of part
    files; new part files are picked up as they arrive. A micro-batch reads
    ``max_files_per_trigger`` files at most, or all there are with None.
    """
    return stream_dir(spark, f"{table_path(folder, name)[:-1]}[t]", schema, max_files_per_trigger)


def stream_dir(spark: SparkSession, path: str, schema: StructType,
               max_files_per_trigger: int | None = None) -> DataFrame:
    """Stream Parquet files landing in a directory (one table per directory)."""
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(path)

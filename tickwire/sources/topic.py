"""Topic scan: records of a message log, read from Kafka or from Parquet.

The record schema follows Kafka's (topic, partition, offset, timestamp, key,
value), named ``topic, partition_id, log_offset, log_time, msg_key, payload``.
Offline, a topic is a Parquet table with those columns; with the Kafka
connector on the class path, ``topic_options`` gives the reader options and
``from_kafka`` renames Kafka's columns to this schema.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickwire.schemas import TOPIC_RECORD
from tickwire.sources.tables import BATCH_FILES, read_table, stream_table

DEFAULT_TOPICS = ("market-quotes", "market_quotes_alt")


def read_topic(spark: SparkSession, folder: str, topics: Sequence[str] | None = DEFAULT_TOPICS,
               streaming: bool = False, table: str = "quote_log",
               max_files_per_trigger: int | None = BATCH_FILES) -> DataFrame:
    """All records of the given topics from the earliest offset, nulls kept.

    ``topics=None`` keeps every topic. The filter on ``topic`` reaches the
    Parquet scan as a pushed filter.
    """
    if streaming:
        df = stream_table(spark, folder, table, TOPIC_RECORD, max_files_per_trigger)
    else:
        df = read_table(spark, folder, table, TOPIC_RECORD)
    if topics is not None:
        df = df.where(F.col("topic").isin(list(topics)))
    return df


def topic_options(bootstrap_servers: str, topics: Sequence[str], starting: str = "earliest") -> dict:
    """Options for ``spark.readStream.format("kafka")`` matching ``read_topic``."""
    return {
        "kafka.bootstrap.servers": bootstrap_servers,
        "subscribe": ",".join(topics),
        "startingOffsets": starting,
        "failOnDataLoss": "true",
    }


def from_kafka(df: DataFrame) -> DataFrame:
    """Rename the Kafka source's columns to the topic-record schema."""
    return df.select(
        F.col("topic"),
        F.col("partition").alias("partition_id"),
        F.col("offset").alias("log_offset"),
        F.col("timestamp").alias("log_time"),
        F.col("key").alias("msg_key"),
        F.col("value").alias("payload"),
    )


# Equivalent SQL (DuckDB dialect, tables as views) stating the same result.

READ_TOPIC_SQL = """
SELECT topic, partition_id, log_offset, log_time, msg_key, payload FROM quote_log
WHERE topic IN ('market-quotes', 'market_quotes_alt')
"""

"""Consumer progress: committed offsets, lag, resets and what is left to read."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickwire.operators.joins import join_dimension
from tickwire.operators.sequence import DEFAULT_CHUNK_ROWS, offset_chunk, previous_value, time_chunk

PARTITION = ["topic", "partition_id"]
GROUP_PARTITION = ["group_id", "topic", "partition_id"]


def current_commits(commits: DataFrame) -> DataFrame:
    """Each group's current commit per partition: latest committed_at, ties to the greater commit_id."""
    order = F.struct("committed_at", "commit_id")
    return (commits.groupBy(*GROUP_PARTITION)
            .agg(F.max_by(F.struct("committed_offset", "committed_at"), order).alias("c"))
            .select(*GROUP_PARTITION, "c.committed_offset", "c.committed_at"))


def log_end_offsets(records: DataFrame) -> DataFrame:
    """One more than the greatest offset of each topic partition."""
    return records.groupBy(*PARTITION).agg((F.max("log_offset") + 1).alias("end_offset"))


def consumer_lag(commits: DataFrame, records: DataFrame) -> DataFrame:
    """How far each group's current commit trails the end of the log."""
    cur = current_commits(commits)
    ends = log_end_offsets(records)
    j = cur.join(ends, PARTITION, "left").withColumn("end_offset", F.coalesce("end_offset", F.lit(0)).cast("long"))
    return j.select(*GROUP_PARTITION, "committed_offset", "end_offset",
                    (F.col("end_offset") - F.col("committed_offset")).alias("lag"), "committed_at")


def offset_resets(commits: DataFrame, chunk_seconds: int = 86_400) -> DataFrame:
    """Commits that moved a group backwards (a replay), with how far.

    The previous commit of each (group, topic, partition) is found with the
    chunked lag, so a group that commits very often is still split by day.
    """
    prev = previous_value(commits, GROUP_PARTITION, ["committed_at", "commit_id"], F.col("committed_offset"),
                          "previous_offset", time_chunk("committed_at", chunk_seconds))
    return (prev.where(F.col("committed_offset") < F.col("previous_offset"))
            .select("commit_id", *GROUP_PARTITION, "committed_at", "committed_offset", "previous_offset",
                    (F.col("previous_offset") - F.col("committed_offset")).alias("replayed")))


def resume_from_committed(commits: DataFrame, records: DataFrame, group: str = "keyed-writer",
                          max_conditions: int = 500) -> DataFrame:
    """Records a group still has to read: at or above its current commit;
    partitions it never committed, or committed without an offset, start at 0.

    The group's current commits have one row per partition. Up to
    ``max_conditions`` of them become conditions that reach the scan, which
    skips files and row groups already read; more are joined.
    """
    cur = (current_commits(commits.where(F.col("group_id") == group)).dropna(subset=PARTITION)
           .select(*PARTITION, F.coalesce("committed_offset", F.lit(0)).alias("committed_offset")))
    starts = cur.limit(max_conditions + 1).collect()
    if len(starts) <= max_conditions:
        records = records.where(F.col("log_offset").isNotNull())
        for row in starts:
            records = records.where((F.col("log_offset") >= row.committed_offset) | ~F.col("topic").eqNullSafe(row.topic)
                                    | ~F.col("partition_id").eqNullSafe(row.partition_id))
        return records.select("topic", "partition_id", "log_offset", "payload")
    j = join_dimension(records, cur, PARTITION, "left", salt_from=["log_offset"])
    return (j.where(F.col("log_offset") >= F.coalesce(F.col("committed_offset"), F.lit(0)))
            .select("topic", "partition_id", "log_offset", "payload"))


# Equivalent SQL (DuckDB dialect, tables as views) stating the same results.

_CURRENT_COMMITS_SQL = """
SELECT group_id, topic, partition_id, committed_offset, committed_at FROM committed_offsets
QUALIFY row_number() OVER (PARTITION BY group_id, topic, partition_id
                           ORDER BY committed_at DESC, commit_id DESC) = 1
"""

CONSUMER_LAG_SQL = """
WITH cur AS (""" + _CURRENT_COMMITS_SQL + """),
ends AS (SELECT topic, partition_id, max(log_offset) + 1 AS end_offset FROM quote_log GROUP BY ALL)
SELECT c.group_id, c.topic, c.partition_id, c.committed_offset,
       coalesce(e.end_offset, 0) AS end_offset, coalesce(e.end_offset, 0) - c.committed_offset AS lag,
       c.committed_at
FROM cur c LEFT JOIN ends e USING (topic, partition_id)
"""

OFFSET_RESETS_SQL = """
WITH w AS (
  SELECT *, lag(committed_offset) OVER (PARTITION BY group_id, topic, partition_id
                                        ORDER BY committed_at, commit_id) AS previous_offset
  FROM committed_offsets)
SELECT commit_id, group_id, topic, partition_id, committed_at, committed_offset, previous_offset,
       previous_offset - committed_offset AS replayed
FROM w WHERE committed_offset < previous_offset
"""

RESUME_FROM_COMMITTED_SQL = """
WITH cur AS (""" + _CURRENT_COMMITS_SQL.replace("FROM committed_offsets", "FROM committed_offsets WHERE group_id = 'keyed-writer'") + """)
SELECT q.topic, q.partition_id, q.log_offset, q.payload
FROM quote_log q LEFT JOIN cur c ON c.topic = q.topic AND c.partition_id = q.partition_id
WHERE q.log_offset >= coalesce(c.committed_offset, 0)
"""


def partition_health(records: DataFrame, chunk_rows: int = DEFAULT_CHUNK_ROWS) -> DataFrame:
    """Health of each topic partition as a consumer sees it.

    Per (topic, partition_id): records, first and last offset, offsets
    missing between them, tombstones (null payloads), the record-time span,
    and how often the record time steps back from the record before (the
    producer clock is allowed to, a little; a large count points at a clock
    or ordering problem).
    """
    stepped = previous_value(records.select("topic", "partition_id", "log_offset", "log_time", F.col("payload").isNull().alias("tombstone")),
                             PARTITION, ["log_offset"], F.col("log_time"), "prev_time",
                             offset_chunk("log_offset", chunk_rows))
    return (stepped.groupBy(*PARTITION).agg(
        F.count(F.lit(1)).alias("records"),
        F.min("log_offset").alias("first_offset"), F.max("log_offset").alias("last_offset"),
        F.count(F.when(F.col("tombstone"), 1)).alias("tombstones"),
        F.min("log_time").alias("first_time"), F.max("log_time").alias("last_time"),
        F.count(F.when(F.col("log_time") < F.col("prev_time"), 1)).alias("time_steps_back"))
        .withColumn("missing_offsets", F.col("last_offset") - F.col("first_offset") + 1 - F.col("records"))
        .select(*PARTITION, "records", "first_offset", "last_offset", "missing_offsets", "tombstones",
                "first_time", "last_time", "time_steps_back"))

PARTITION_HEALTH_SQL = """
WITH w AS (
  SELECT *, lag(log_time) OVER (PARTITION BY topic, partition_id ORDER BY log_offset) AS prev_time
  FROM quote_log)
SELECT topic, partition_id, count(*) AS records, min(log_offset) AS first_offset, max(log_offset) AS last_offset,
       max(log_offset) - min(log_offset) + 1 - count(DISTINCT log_offset) AS missing_offsets,
       count(*) FILTER (WHERE payload IS NULL) AS tombstones, min(log_time) AS first_time,
       max(log_time) AS last_time, count(*) FILTER (WHERE log_time < prev_time) AS time_steps_back
FROM w GROUP BY topic, partition_id
"""

"""Order-dependent operators that stay parallel inside one large group.

A plain window partitioned by a group sends the whole group to one task. In
this workload the groups are few and large: a topic partition, one symbol of
a partition, the hot 'default_row_key'. These helpers cut each group into
chunks along its order (for example ``log_offset div 2^18``), do the window
work per chunk, and then stitch the chunks together with a per-chunk summary
table that has one row per chunk. The big side is shuffled once, on
(group, chunk); the stitch join reuses that partitioning, and only the small
summary table moves again.

Summaries are computed from the windowed rows, which are already
partitioned by (group, chunk): the summary needs no shuffle of its own, and
both branches read one shuffle of the input, so work upstream of it (such
as parsing the messages) runs once.

The chunk column must be non-decreasing along the order within a group; it
may be a struct, such as (topic, log_offset div 2^18).
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

DEFAULT_CHUNK_ROWS = 1 << 18
PERIODS = (3600, 600, 60, 10, 1)  # seconds


def offset_chunk(col: str = "log_offset", rows: int = DEFAULT_CHUNK_ROWS) -> Column:
    """Chunk id for a dense, gap-free offset column."""
    return F.floor(F.col(col) / F.lit(rows)).cast("long")


def time_chunk(col: str, seconds: int = 3600) -> Column:
    """Chunk id for a timestamp column: whole periods since the epoch."""
    return F.floor(F.unix_micros(F.col(col)) / F.lit(seconds * 1_000_000)).cast("long")


def sized_time_chunk(df: DataFrame, group: Sequence[str], col: str, max_rows: int = DEFAULT_CHUNK_ROWS) -> Column:
    """Chunk id for a timestamp column: the longest periods, an hour at most, in which no group has over ``max_rows`` rows.

    Groups that are small as a whole need no more than a count of each. Else
    ``df`` is counted once more, per group and second, and all lengths are
    tried on these counts. Where even seconds are too full they are cut
    further, as if their rows were spread evenly.
    """
    if (df.groupBy(*group).count().agg(F.max("count")).first()[0] or 0) <= max_rows:
        return time_chunk(col, PERIODS[0])
    seconds = F.floor(F.unix_micros(F.col(col)) / F.lit(1_000_000)).cast("long")
    counts = df.groupBy(*group, seconds.alias("_second")).agg(F.count("*").alias("_n"))
    lengths = F.explode(F.array(*map(F.lit, PERIODS)))
    periods = counts.select(*group, "_second", "_n", lengths.alias("_length")).groupBy(
        *group, "_length", F.floor(F.col("_second") / F.col("_length"))).agg(F.sum("_n").alias("_n"))
    fullest = {length: n for length, n in periods.groupBy("_length").agg(F.max("_n")).collect()}
    fitting = [length for length in PERIODS if fullest.get(length, 0) <= max_rows]
    width = 1_000_000 * fitting[0] if fitting else max(1, 1_000_000 * max_rows // fullest[1])
    return F.floor(F.unix_micros(F.col(col)) / F.lit(width)).cast("long")


def running_max(df: DataFrame, group: Sequence[str], order: Sequence[str], value: Column,
                out: str, chunk: Column, inclusive: bool = False) -> DataFrame:
    """Add ``out``: the max of ``value`` over earlier rows of the group in
    ``order`` (and the row itself when ``inclusive``). NULL values are
    ignored; NULL when there is no such row."""
    group = list(group)
    keys = group + ["_chunk"]
    base = df.withColumn("_chunk", chunk).withColumn("_v", value)
    upper = Window.currentRow if inclusive else -1
    w = Window.partitionBy(*keys).orderBy(*order).rowsBetween(Window.unboundedPreceding, upper)
    within = base.withColumn("_within", F.max("_v").over(w))
    chunks = within.groupBy(*keys).agg(F.max("_v").alias("_cmax"))
    before = chunks.withColumn(
        "_before", F.max("_cmax").over(
            Window.partitionBy(*group).orderBy("_chunk").rowsBetween(Window.unboundedPreceding, -1))
    ).drop("_cmax")
    joined = within.join(before, keys, "left")
    return joined.withColumn(out, F.greatest("_within", "_before")).drop("_chunk", "_v", "_within", "_before")


def previous_value(df: DataFrame, group: Sequence[str], order: Sequence[str], value: Column,
                   out: str, chunk: Column) -> DataFrame:
    """Add ``out``: ``value`` of the row just before in ``order`` within the
    group (a lag that does not need the whole group in one task)."""
    group = list(group)
    keys = group + ["_chunk"]
    base = df.withColumn("_chunk", chunk).withColumn("_v", value)
    w = Window.partitionBy(*keys).orderBy(*order)
    within = (base.withColumn("_lag", F.lag("_v").over(w))
              .withColumn("_first", F.row_number().over(w) == 1))
    order_struct = F.struct(*[F.col(c) for c in order])
    chunks = within.groupBy(*keys).agg(F.max_by("_v", order_struct).alias("_last"))
    prev = chunks.withColumn(
        "_prev_chunk", F.lag("_last").over(Window.partitionBy(*group).orderBy("_chunk"))
    ).drop("_last")
    joined = within.join(prev, keys, "left")
    result = F.when(F.col("_first"), F.col("_prev_chunk")).otherwise(F.col("_lag"))
    return joined.withColumn(out, result).drop("_chunk", "_v", "_lag", "_first", "_prev_chunk")


def positions(df: DataFrame, group: Sequence[str], order: Sequence[str], out: str,
              chunk: Column) -> DataFrame:
    """Add ``out``: the 0-based position of each row within its group in
    ``order`` (a distributed zipWithIndex).

    Rows are numbered within their (group, chunk); a summary with one row per
    chunk gives how many rows of the group earlier chunks hold. The order
    must be unique within a group, which makes the numbering deterministic,
    so a retry assigns the same positions.
    """
    group = list(group)
    keys = group + ["_chunk"]
    base = df.withColumn("_chunk", chunk)
    within = base.withColumn(
        "_in_chunk", F.row_number().over(Window.partitionBy(*keys).orderBy(*order)) - 1)
    counts = within.groupBy(*keys).agg(F.count(F.lit(1)).alias("_n"))
    before = F.sum("_n").over(Window.partitionBy(*group).orderBy("_chunk")
                              .rowsBetween(Window.unboundedPreceding, -1))
    counts = counts.withColumn("_before", F.coalesce(before, F.lit(0))).drop("_n")
    joined = within.join(counts, keys, "left")
    return (joined.withColumn(out, (F.col("_before") + F.col("_in_chunk")).cast("long"))
            .drop("_chunk", "_in_chunk", "_before"))

"""Delivery audit: how long frames take to reach the topic, and which never did."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tickwire.functions.columns import floor_time
from tickwire.operators.feed import judge_frames, publishable_frames
from tickwire.schemas import FEED_FRAME

DELIVERY_OUTCOME = T.StructType([*FEED_FRAME.fields, T.StructField("log_time", T.TimestampType())])


def delivery_outcomes(frames: DataFrame, records: DataFrame, max_delay_seconds: float = 5.0) -> DataFrame:
    """Each frame that a subscription wants, with the log time of its record, or with ``missed`` once none can come in time.

    ``frames`` and ``records`` (frame_id, log_time) are streams. Both clocks
    are watermarks: a frame is kept in state until records have passed its
    receive time by ``max_delay_seconds``, a record until frames have passed
    it by as much, so the state holds a few seconds of the feed whatever its
    age. A record counts if it is no more than that delay away from its
    frame. Copies of frames or records can return a frame more than once.
    """
    delay = F.expr(f"INTERVAL '{max_delay_seconds:.6f}' SECOND")
    sent = publishable_frames(judge_frames(frames)).select(*FEED_FRAME.fieldNames()).withWatermark("received_at", "0 seconds")
    arrived = records.select(F.col("frame_id").alias("record_of"), "log_time").withWatermark("log_time", "0 seconds")
    in_time = ((F.col("frame_id") == F.col("record_of")) & (F.col("log_time") <= F.col("received_at") + delay)
               & (F.col("log_time") >= F.col("received_at") - delay))
    return sent.join(arrived, in_time, "left_outer").select(
        *DELIVERY_OUTCOME.fieldNames(), F.col("record_of").isNull().alias("missed"))


def delivery_by_minute(outcomes: DataFrame) -> DataFrame:
    """Frames, how many were delivered and missed, and their delays, per minute of receive time. A frame's first record counts."""
    first = outcomes.groupBy("frame_id").agg(F.min("received_at").alias("received_at"), F.min("log_time").alias("log_time"))
    delay = F.floor((F.unix_micros("log_time") - F.unix_micros("received_at")) / 1000)
    return first.groupBy(floor_time(F.col("received_at"), 60).alias("minute")).agg(
        F.count("*").alias("frames"), F.count("log_time").alias("delivered"), F.count_if(F.col("log_time").isNull()).alias("missed"),
        F.avg(delay).alias("avg_delay_ms"), F.max(delay).alias("max_delay_ms"))

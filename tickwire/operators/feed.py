"""Landed feed frames: connection health and publishing to a topic."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickwire.config import materialize
from tickwire.functions import jsontext
from tickwire.functions.columns import normalize_json
from tickwire.operators.messages import inspect_messages, subscription_match
from tickwire.operators.sequence import positions

FRAME_CHUNK_IDS = 1 << 18


def connection_summary(frames_raw: DataFrame) -> DataFrame:
    """Per connection: first and last receive time, rows, distinct frames,
    copies, malformed frames and heartbeats (distinct frames)."""
    rows = frames_raw.groupBy("connection_id").agg(
        F.min("received_at").alias("first_at"), F.max("received_at").alias("last_at"),
        F.count(F.lit(1)).alias("n_rows"))
    frames = inspect_messages(frames_raw, text_col="frame", light=True).dropDuplicates(["frame_id"])
    per_frame = frames.groupBy("connection_id").agg(
        F.count(F.lit(1)).alias("frames"),
        F.count(F.when(F.col("msg.reason") == jsontext.MALFORMED, 1)).alias("malformed"),
        F.count(F.when(F.col("msg.type") == "heartbeat", 1)).alias("heartbeats"))
    return (rows.join(per_frame, "connection_id", "left")
            .select("connection_id", "first_at", "last_at", "n_rows", "frames",
                    (F.col("n_rows") - F.col("frames")).alias("copies"), "malformed", "heartbeats"))


def judge_frames(frames: DataFrame) -> DataFrame:
    """Parse each frame once (adds the ``msg`` struct, as for topic messages)."""
    return inspect_messages(frames, text_col="frame", light=True)


def publishable_frames(judged: DataFrame, types: Sequence[str] = ("quote",),
                       pairs: Sequence[str] = ("BTC/USD",), heartbeat: bool = True) -> DataFrame:
    """Frames a subscription wants, as objects: unparsable frames and
    non-objects are dropped, then the subscription filter applies."""
    is_object = F.col("msg.reason").isNull() | F.col("msg.reason").isin(jsontext.BAD_KEY, jsontext.BAD_FIELD)
    return judged.where(is_object & subscription_match(types, pairs, heartbeat, "msg.type", "msg.symbol"))


def normalized_frames(judged: DataFrame, types: Sequence[str] = ("quote",),
                      pairs: Sequence[str] = ("BTC/USD",), heartbeat: bool = True) -> DataFrame:
    """The kept frames as compact JSON with sorted keys (frame_id, received_at, value)."""
    kept = publishable_frames(judged, types, pairs, heartbeat)
    return kept.select("frame_id", "received_at", normalize_json(F.col("frame")).alias("value"))


def rank_frames(normalized: DataFrame, topic: str, chunk_ids: int = FRAME_CHUNK_IDS) -> DataFrame:
    """Topic records with offsets 0, 1, 2... in frame_id order. ``normalized``
    feeds two branches, so pass it stored (persisted or checkpointed)."""
    ranked = positions(normalized, [], ["frame_id"], "log_offset",
                       F.floor(F.col("frame_id") / F.lit(chunk_ids)).cast("long"))
    return ranked.select(F.lit(topic).alias("topic"), "log_offset", "value", "frame_id", "received_at")


def frames_to_topic(frames: DataFrame, topic: str, types: Sequence[str] = ("quote",),
                    pairs: Sequence[str] = ("BTC/USD",), heartbeat: bool = True,
                    chunk_ids: int = FRAME_CHUNK_IDS, judged: DataFrame | None = None) -> DataFrame:
    """Topic records for the kept frames: compact sorted-key JSON, offsets
    0, 1, 2... in frame_id order, so a rerun assigns the same offsets.
    Pass ``judged`` when the frames were already parsed."""
    judged = judge_frames(frames) if judged is None else judged
    return rank_frames(materialize(normalized_frames(judged, types, pairs, heartbeat)), topic, chunk_ids)


def frames_rejected(judged: DataFrame) -> DataFrame:
    """Parsed frames dropped before publishing because they are not JSON objects."""
    return judged.where(F.col("msg.reason").isin(jsontext.MALFORMED, jsontext.NOT_OBJECT)).select(
        "frame_id", "connection_id", "received_at", "frame", F.col("msg.reason").alias("reason"))

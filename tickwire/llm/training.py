"""Bounded samples of labelled documents for fitting small models."""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def is_held_out(doc_id: Column) -> Column:
    """True for the fifth of all ids whose labels are kept for judging a model."""
    return F.coalesce(F.crc32(doc_id.cast("string")) % 5 == 0, F.lit(False))


def labelled_texts(documents: DataFrame, labels: DataFrame, label: str, max_rows: int) -> DataFrame:
    """(text, label) of at most ``max_rows`` labelled documents that aren't held out.

    The rows are picked by a hash of their id, so reruns agree. The picked
    labels, two numbers a row, are all that is broadcast. A document labelled
    twice counts with its higher label; null ids and labels are left out.
    """
    picked = (labels.select("doc_id", F.col(label).cast("int").alias("label")).dropna()
              .filter(~is_held_out(F.col("doc_id"))).groupBy("doc_id").agg(F.max("label").alias("label"))
              .orderBy(F.xxhash64("doc_id"), "doc_id").limit(max_rows))
    return documents.select("doc_id", "text").join(F.broadcast(picked), "doc_id").select("text", "label")


def sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -40, 40)))

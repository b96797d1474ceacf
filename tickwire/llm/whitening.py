"""Whitening of embeddings by an incremental eigendecomposition of their covariance."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickwire.llm.spectrum import Spectrum
from tickwire.llm.storage import stored

_PARTIAL = "part long, numbers array<double>"


def _blocks(batches: Iterator[pd.DataFrame], rows: int = 4096) -> Iterator[np.ndarray]:
    for batch in batches:
        for start in range(0, len(batch), rows):
            yield np.array(batch["vector"].iloc[start:start + rows].tolist(), float)


def _combined(partials: DataFrame, merge: Callable[[list[np.ndarray]], np.ndarray], name: str, fan_in: int = 32) -> np.ndarray:
    """Merge one row of numbers for each partition into one, at most ``fan_in`` in a task, in as many rounds as that takes."""
    partials = stored(partials, name)
    while (partials.agg(F.max("part")).first()[0] or 0) > 0:
        partials = stored(partials.groupBy(F.floor(F.col("part") / fan_in).alias("part")).applyInPandas(
            lambda key, rows: pd.DataFrame({"part": [key[0]], "numbers": [merge(rows.sort_values("part")["numbers"].tolist())]}),
            _PARTIAL), name)
    return np.array(partials.first()["numbers"])


def _spectrum(vectors: DataFrame, width: int) -> Spectrum:
    """Every partition updates a spectrum of its own; then spectra are merged."""
    def gather(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        own = Spectrum(width)
        for block in _blocks(batches):
            own.add(block)
        if own.count:
            yield pd.DataFrame({"part": [TaskContext.get().partitionId()], "numbers": [own.packed()]})

    def merge(packed: list[np.ndarray]) -> np.ndarray:
        total = Spectrum(width)
        for numbers in packed:
            total.merge(Spectrum.unpacked(numbers, width))
        return total.packed()

    return Spectrum.unpacked(_combined(vectors.mapInPandas(gather, _PARTIAL), merge, "whitening-spectra"), width)


def _moments(vectors: DataFrame, centre: np.ndarray, basis: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Mean and covariance of the vectors, less ``centre``, in the coordinates of ``basis`` (columns)."""
    width = basis.shape[1]

    def gather(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        total = np.zeros(1 + width + width * width)
        for block in _blocks(batches):
            seen = (block - centre) @ basis
            total += np.concatenate(([len(seen)], seen.sum(0), (seen.T @ seen).ravel()))
        if total[0]:
            yield pd.DataFrame({"part": [TaskContext.get().partitionId()], "numbers": [total]})

    total = _combined(vectors.mapInPandas(gather, _PARTIAL), lambda rows: np.sum(rows, 0), "whitening-moments")
    mean = total[1:1 + width] / total[0]
    return mean, total[1 + width:].reshape(width, width) / total[0] - np.outer(mean, mean)


@dataclass
class Whitening:
    """What turns vectors into coordinates without correlation and of variance one."""

    mean: np.ndarray
    components: np.ndarray      # unit eigenvectors of the covariance, as columns, by falling eigenvalue
    eigenvalues: np.ndarray
    total_variance: float
    identity_error: float = 0.0  # largest entry of the whitened vectors' covariance minus the identity

    def matrix(self) -> np.ndarray:
        return self.components / np.sqrt(self.eigenvalues)

    def apply(self, vectors: DataFrame) -> DataFrame:
        """``vectors`` with a column ``whitened`` (array<double>) in the place of ``vector``."""
        turn, mean = self.matrix(), self.mean

        def project(column: pd.Series) -> pd.Series:
            rows = np.array(column.tolist(), float).reshape(-1, len(mean))
            return pd.Series(list((rows - mean) @ turn))

        return vectors.withColumn("whitened", F.pandas_udf(project, "array<double>")("vector")).drop("vector")


def usable_vectors(embeddings: DataFrame, id_column: str = "vec_id", vector_column: str = "embedding") -> DataFrame:
    """(vec_id, vector as doubles) for rows whose vector is there and has only finite entries.

    All vectors need one length: that of most rows, of several the greatest;
    others and empty ones are left out.
    """
    vector = F.col(vector_column).cast("array<double>")
    unusable = F.exists(vector, lambda c: c.isNull() | F.isnan(c) | (F.abs(c) == float("inf")))
    rows = embeddings.select(F.col(id_column).alias("vec_id"), vector.alias("vector")).filter(
        vector.isNotNull() & (F.size(vector) > 0) & ~unusable)
    usual = rows.groupBy(F.size("vector").alias("width")).count().orderBy(F.desc("count"), F.desc("width")).first()
    return rows.filter(F.size("vector") == (usual.width if usual else 0))


def fit_whitening(vectors: DataFrame, components: int = 8) -> Whitening | None:
    """Learn a whitening from all ``vectors`` (column ``vector``, as ``usable_vectors`` gives them), repeats included.

    The merged spectrum spans the space; a last pass over the vectors finds
    their covariance in its coordinates, whose own eigenvectors (the
    Rayleigh-Ritz step) remove what rounding the updates left behind.
    Directions in which the vectors don't vary have no whitened coordinate,
    so there can be fewer than ``components``. None without vectors. The
    Spark driver and each task hold a few square matrices of the vectors' length.
    """
    first = vectors.select(F.size("vector")).first()
    if first is None:
        return None
    spectrum = _spectrum(vectors, first[0])
    basis = np.linalg.qr(spectrum.vectors[:, ::-1])[0]
    shift, covariance = _moments(vectors, spectrum.mean, basis)
    values, turned = np.linalg.eigh(covariance)
    values, turned = values[::-1], turned[:, ::-1]
    count = min(components, int((values > values[0] * len(values) * np.finfo(float).eps).sum()))
    found = Whitening(spectrum.mean + basis @ shift, basis @ turned[:, :count], values[:count], float(values.sum()))
    if count:
        found.identity_error = float(np.abs(_moments(vectors, found.mean, found.matrix())[1] - np.eye(count)).max())
    return found

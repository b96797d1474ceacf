"""Quality classifier: boosted trees over statistics of whole documents."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickwire.llm.boosting import Trees, fit_trees
from tickwire.llm.training import is_held_out, labelled_texts

_SYMBOLS = list(b"#$%&*+<=>@[\\]^_`{|}~/")
_STOPS = list(b".!?")


def statistics(text: str | None) -> list[float]:
    """What the classifier sees of a text; all zero when it has no words."""
    data = (text or "").encode("utf-8", "replace")
    words = data.split()
    if not words:
        return [0.0] * 19
    count = np.bincount(np.frombuffer(data, np.uint8), minlength=256)
    lengths = np.fromiter(map(len, words), np.int64, len(words))
    lines = [line for line in data.split(b"\n") if line.strip()]
    distinct = len(set(words))
    shares = count / len(data)
    used = shares[shares > 0]
    letters = max(1, count[65:91].sum() + count[97:123].sum() + count[128:].sum())
    return [
        np.log1p(len(words)), lengths.mean(), lengths.std(), lengths.max(),
        distinct / len(words), distinct / len(words)**0.7,
        shares[_SYMBOLS].sum(), shares[_STOPS].sum(), shares[list(b",;:")].sum(), shares[33], shares[124],
        count[65:91].sum() / letters, shares[48:58].sum(), shares[128:].sum(), letters / len(data),
        float(-(used * np.log2(used)).sum()),
        np.log1p(len(lines)), 1 - len(set(lines)) / len(lines),
        sum(line.rstrip()[-1] in b".!?\"'" for line in lines) / len(lines),
    ]


def _statistics_table(texts: pd.Series) -> np.ndarray:
    return np.array([statistics(text) for text in texts], np.float64).reshape(len(texts), -1)


def fit_quality(documents: DataFrame, labels: DataFrame, label: str = "quality", max_rows: int = 20_000) -> Trees:
    """Learn ``label`` (0 or 1) from at most ``max_rows`` labelled documents outside the held-out fifth.

    Executors turn texts into statistics; only these numbers, 20 a document, reach the Spark driver.
    """
    def measure(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            yield pd.DataFrame({"x": list(_statistics_table(batch["text"])), "label": batch["label"]})

    rows = (labelled_texts(documents, labels, label, max_rows)
            .mapInPandas(measure, "x array<double>, label int").toPandas())
    rows["key"] = rows["x"].map(tuple)
    rows = rows.sort_values(["key", "label"])  # the model doesn't depend on the order of partitions
    x = np.array(rows["x"].tolist(), np.float64).reshape(len(rows), -1 if len(rows) else 1)
    return fit_trees(x, rows["label"].to_numpy(np.float64))


def quality_of(text: Column, model: Trees) -> Column:
    """The probability, 0 to 1, that each whole text is of good quality. Null texts score as empty ones."""
    @F.pandas_udf("double")
    def score(texts: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for batch in texts:
            yield pd.Series(model.predict(_statistics_table(batch)), dtype="float64")

    return score(text)


def quality_scores(documents: DataFrame, labels: DataFrame, threshold: float = 0.3) -> DataFrame:
    """(doc_id, held_out, score, predicted) for every row of ``documents``; 1 means good quality."""
    model = fit_quality(documents, labels)
    scored = documents.select("doc_id", quality_of(F.col("text"), model).alias("score"))
    return scored.select("doc_id", is_held_out(F.col("doc_id")).alias("held_out"), "score",
                         (F.col("score") >= threshold).cast("int").alias("predicted"))

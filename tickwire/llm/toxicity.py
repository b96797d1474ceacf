"""Toxicity score: a weighted lexicon, learned from labels and matched by Aho-Corasick."""

from __future__ import annotations

import string
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass, field

import ahocorasick
import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickwire.llm.storage import stored
from tickwire.llm.training import is_held_out, labelled_texts, sigmoid

# Cyrillic and Greek letters that look like the Latin letters below them.
HOMOGLYPHS = ("абеіјкморсԁтухѕһνԛԝαεικορτυχ",
              "abeijkmopcdtyxshvqwaeikoptux")
# Digits and signs written for letters.
LETTERS_FOR = {"0": "o", "1": "i", "3": "e", "4": "a", "5": "s", "7": "t", "@": "a", "$": "s"}
# l, i and 1 replace each other, so all of them become i.
_FOLD = {ord(a): b for a, b in zip(*HOMOGLYPHS)} | {ord(c): " " for c in string.punctuation + string.whitespace}
_FOLD |= {ord(a): b for a, b in LETTERS_FOR.items()} | {ord("l"): "i", ord("6"): "b"}
PREFIX_LENGTHS = range(4, 8)


def fold(text: str | None) -> str:
    """Lower case, look-alikes and digits as letters, other ASCII signs as spaces, with a space at both ends."""
    return f" {(text or '').lower().translate(_FOLD)} "


def terms_of(text: str | None) -> set[str]:
    """Distinct folded words (" word ") and word beginnings (" wor") that could enter the lexicon."""
    words = {word for word in fold(text).split() if len(word) > 2}
    return {f" {word} " for word in words} | {f" {word[:n]}" for word in words for n in PREFIX_LENGTHS if len(word) > n}


@dataclass
class Lexicon:
    """Folded terms with their weights; phrases in ``exceptions`` hide the terms inside them."""

    weights: dict[str, float]
    exceptions: list[str] = field(default_factory=list)
    calibration: tuple[float, float, float] = (-3.0, 1.0, 1.0)

    def automaton(self) -> ahocorasick.Automaton | None:
        """Terms map to (length, weight), exception phrases to (length, None)."""
        machine = ahocorasick.Automaton()
        for term, weight in self.weights.items():
            machine.add_word(term, (len(term), weight))
        for phrase in self.exceptions:
            machine.add_word(phrase, (len(phrase), None))
        if not len(machine):
            return None
        machine.make_automaton()
        return machine


def measure(text: str | None, machine: ahocorasick.Automaton | None) -> tuple[float, float]:
    """Total weight of the terms found, plain and per hundred words, both on a log scale."""
    folded = fold(text)
    terms, weights, hiding = [], [], []
    for end, (length, weight) in machine.iter(folded) if machine else ():  # by rising end
        if weight is None:
            hiding.append((end - length + 1, end))
        else:
            terms.append((end - length + 1, end))
            weights.append(weight)
    total = sum(weights)
    if terms and hiding:
        first, last = np.array(hiding).T
        first = np.append(np.minimum.accumulate(first[::-1])[::-1], len(folded))  # the earliest start of all that end here or later
        start, end = np.array(terms).T
        total = float(np.array(weights)[first[np.searchsorted(last, end)] > start].sum())
    return np.log1p(total), np.log1p(100 * total / max(1, folded.count(" ") - 1))


def _fit_logistic(x: np.ndarray, y: np.ndarray, l2: float = 0.01) -> tuple[float, ...]:
    """Newton's method on two inputs and a constant; the small penalty keeps separable data finite."""
    x = np.column_stack([np.ones(len(x)), x])
    beta = np.zeros(x.shape[1])
    for _ in range(30):
        p = sigmoid(x @ beta)
        slope = x.T @ (y - p) - l2 * beta
        beta += np.linalg.solve((x * (p * (1 - p))[:, None]).T @ x + l2 * np.eye(len(beta)), slope)
    return tuple(map(float, beta))


def _term_counts(sample: DataFrame) -> DataFrame:
    """(term, toxic, clean): how many sampled documents of either label hold each term."""
    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            counts = [Counter(), Counter()]
            for text, label in zip(batch["text"], batch["label"]):
                counts[label > 0].update(terms_of(text))
            terms = list(counts[0].keys() | counts[1].keys())
            yield pd.DataFrame({"term": pd.Series(terms, dtype=object), "toxic": [counts[1][t] for t in terms],
                                "clean": [counts[0][t] for t in terms]})

    return (sample.mapInPandas(count, "term string, toxic long, clean long")
            .groupBy("term").agg(F.sum("toxic").alias("toxic"), F.sum("clean").alias("clean")))


def fit_lexicon(documents: DataFrame, labels: DataFrame, label: str = "toxic", max_rows: int = 20_000,
                min_evidence: float = 24.0, exceptions: list[str] | None = None) -> Lexicon:
    """Learn terms, weights and calibration from at most ``max_rows`` labelled documents outside the held-out fifth.

    A term enters if toxic documents hold it more often than chance explains
    (likelihood ratio of at least ``min_evidence``); its weight is the log of
    how many times likelier it is in them. A word beginning replaces the
    longer terms it covers if it is as telling and reaches more documents than
    any one of them. Words that begin like a term
    but occur mostly in clean documents become exceptions, beside the
    phrases given. All of them come from the sample, so the lexicon stays
    small however large the corpus is.
    """
    sample = stored(labelled_texts(documents, labels, label, max_rows), "toxicity-sample")
    totals = {int(row.label > 0): row["count"] for row in sample.groupBy("label").count().collect()}
    toxic_docs, clean_docs = totals.get(1, 0), totals.get(0, 0)
    given = [fold(phrase) for phrase in exceptions or []]
    if not toxic_docs or not clean_docs:
        return Lexicon({}, given, (np.log((toxic_docs + 0.5) / (clean_docs + 0.5)), 0.0, 0.0))
    counts = stored(_term_counts(sample), "toxicity-terms")
    share = toxic_docs / (toxic_docs + clean_docs)
    seen = F.col("toxic") + F.col("clean")
    evidence = 2 * (F.col("toxic") * F.log(F.col("toxic") / (seen * share))
                    + F.when(F.col("clean") > 0, F.col("clean") * F.log(F.col("clean") / (seen * (1 - share)))).otherwise(0))
    strong = (counts.filter((F.col("toxic") > 0) & (F.col("toxic") / seen > (1 + share) / 2))
              .withColumn("evidence", evidence).filter(F.col("evidence") >= min_evidence)
              .orderBy(F.desc("evidence"), "term").toPandas())
    held = Counter()  # for a word beginning: the most toxic documents that one of its continuations covers
    for row in strong.itertuples():
        for n in PREFIX_LENGTHS:
            if n + 1 < len(row.term):
                held[row.term[:n + 1]] = max(held[row.term[:n + 1]], row.toxic)
    weights, precision = {}, {}
    for row in sorted(strong.itertuples(), key=lambda row: (len(row.term), row.term)):
        exact = row.toxic / (row.toxic + row.clean)
        covered = any(precision.get(row.term[:n + 1], 0) >= exact - 0.02 for n in PREFIX_LENGTHS if n + 1 < len(row.term))
        if not covered and held[row.term] < 0.9 * row.toxic:
            precision[row.term] = exact
            weights[row.term] = float(np.log((row.toxic + 0.5) / (toxic_docs + 1)) - np.log((row.clean + 0.5) / (clean_docs + 1)))
    beginnings = [term for term in weights if not term.endswith(" ")]
    harmless = (counts.filter(F.col("term").endswith(" ") & (F.col("clean") > 1) & (F.col("toxic") / seen <= share))
                .filter(F.substring("term", 1, PREFIX_LENGTHS[-1] + 1).rlike("^(" + "|".join(beginnings or ["$^"]) + ")"))
                .orderBy("term"))
    lexicon = Lexicon(weights, given + [row.term for row in harmless.select("term").collect()])

    def measures(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        machine = lexicon.automaton()
        for batch in batches:
            yield pd.DataFrame([(*measure(text, machine), float(label > 0)) for text, label in
                                zip(batch["text"], batch["label"])], columns=["total", "density", "label"])

    points = sample.mapInPandas(measures, "total double, density double, label double").toPandas()
    points = points.sort_values(list(points.columns)).to_numpy()
    lexicon.calibration = _fit_logistic(points[:, :2], points[:, 2])
    return lexicon


def toxicity_of(text: Column, lexicon: Lexicon) -> Column:
    """The probability, 0 to 1, that each whole text is toxic. Null texts score as empty ones."""
    @F.pandas_udf("double")
    def score(texts: Iterator[pd.Series]) -> Iterator[pd.Series]:
        machine, (constant, *slopes) = lexicon.automaton(), lexicon.calibration
        for batch in texts:
            found = np.array([measure(text, machine) for text in batch], np.float64).reshape(-1, 2)
            yield pd.Series(sigmoid(constant + found @ np.array(slopes)), dtype="float64")

    return score(text)


def toxicity_scores(documents: DataFrame, labels: DataFrame, threshold: float = 0.5) -> DataFrame:
    """(doc_id, held_out, score, predicted) for every row of ``documents``; 1 means toxic."""
    lexicon = fit_lexicon(documents, labels)
    return (documents.select("doc_id", toxicity_of(F.col("text"), lexicon).alias("score"))
            .select("doc_id", is_held_out(F.col("doc_id")).alias("held_out"), "score",
                    (F.col("score") >= threshold).cast("int").alias("predicted")))

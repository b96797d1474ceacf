"""Line-first cleaning: drop failing lines, then reject documents that lose too much text."""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator

import numpy as np
import pandas as pd
import regex
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

SYMBOLS = b"#*$%&|<>"
# Phrases of page furniture, in lower case.
BOILERPLATE = (
    b"accept all cookies", b"all rights reserved", b"back to top", b"click here", b"cookie policy", b"enable javascript",
    b"log in", b"lorem ipsum", b"privacy policy", b"read more", b"share this", b"sign up", b"subscribe to our",
    b"terms of service", b"terms of use", b"we use cookies",
)
# Sentences end in one of these in most scripts; Thai, Lao and Tibetan are written without them.
_SENTENCE_END = regex.compile(r"[\p{Sentence_Terminal}\p{Thai}\p{Lao}\p{Tibetan}]")
BOILERPLATE_WORDS = 30
NAVIGATION_MARKS = (b"|", "»".encode(), "›".encode(), "•".encode(), "·".encode())
REMOVED = ("boilerplate", "navigation", "symbols", "shouting", "punctuation")

SCHEMA = ("n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long, cleaned string, "
          "lost double, " + ", ".join(f"{rule}_lines long" for rule in REMOVED))


def failed_rule(line: bytes) -> str | None:
    """The first rule that a line with words breaks, if any.

    boilerplate: a line of up to 30 words with a phrase of page furniture;
    navigation: a separator for every five words or fewer, two at least;
    symbols: over a tenth of its bytes are symbols; shouting: a third of its
    words end in an exclamation mark; punctuation: no sentence ends in it, by
    the marks of whatever script it is in.
    """
    words = line.split()
    lower = line.lower()
    if len(words) <= BOILERPLATE_WORDS and any(phrase in lower for phrase in BOILERPLATE):
        return "boilerplate"
    marks = sum(line.count(mark) for mark in NAVIGATION_MARKS)
    if marks >= 2 and 5 * marks >= len(words) - marks:
        return "navigation"
    if 10 * (len(line) - len(line.translate(None, SYMBOLS))) > len(line):
        return "symbols"
    if len(words) > 2 and 3 * (line.count(b"! ") + line.rstrip().endswith(b"!")) > len(words):
        return "shouting"
    if not (b"." in line or b"!" in line or b"?" in line or _SENTENCE_END.search(line.decode("utf-8"))):
        return "punctuation"
    return None


def repeated_words(words: list[bytes]) -> int:
    """How many words lie in a window of three words that the text holds twice or more."""
    if len(words) < 4:
        return 0
    numbers: dict[bytes, int] = {}
    ids = np.array([numbers.setdefault(word, len(numbers)) for word in words])
    pairs = np.unique(ids[:-1] * len(numbers) + ids[1:], return_inverse=True)[1]
    _, windows, counts = np.unique(pairs[:-1] * len(numbers) + ids[2:], return_inverse=True, return_counts=True)
    again = counts[windows] > 1
    inside = np.zeros(len(words), bool)
    for k in range(3):
        inside[k:len(words) - 2 + k] |= again
    return int(inside.sum())


def clean_text(text: str | None) -> tuple:
    """One document's counts, cleaned text, share of word characters lost and lines removed by rule."""
    data = (text or "").encode("utf-8", "replace")
    words = data.split()
    counts = np.bincount(np.frombuffer(data, np.uint8), minlength=256)
    word_chars = int(len(data) - counts[128:192].sum() - counts[32] - counts[9:14].sum())
    lines = data.split(b"\n")
    full = [line for line in lines if line.strip()]
    removed, left = Counter(), []
    for line in lines:
        rule = failed_rule(line) if line.strip() else None
        removed[rule] += 1
        if rule is None:
            left.append(line)
    cleaned = b"\n".join(left)
    size = sum(map(len, words))
    lost = 1 - sum(map(len, cleaned.split())) / size if size else 0.0
    return (len(words), word_chars, int(counts[list(SYMBOLS)].sum()), len(full) - len(set(full)), repeated_words(words),
            cleaned.decode("utf-8"), lost, *(removed[rule] for rule in REMOVED))


def cleaned(text: Column) -> Column:
    """A struct of ``SCHEMA`` for each whole text; null counts as empty."""
    names = [part.split()[0] for part in SCHEMA.split(", ")]

    @F.pandas_udf(SCHEMA)
    def clean(texts: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        for batch in texts:
            yield pd.DataFrame([clean_text(text) for text in batch], columns=names)

    return clean(text)


def clean_documents(documents: DataFrame, max_lost: float = 0.5, min_words: int = 50, max_repeated: float = 0.5) -> DataFrame:
    """Counts, cleaned text and verdict for every row of ``documents``.

    ``base_failed``: fewer than ``min_words`` words, or more than
    ``max_repeated`` of them in repeated three-word windows. ``kept``: not
    failed, and at most ``max_lost`` of the text was in removed lines. Empty
    and null texts fail. Only doc_id and text are read.
    """
    found = documents.select("doc_id", cleaned(F.col("text")).alias("found")).select("doc_id", "found.*")
    failed = (F.col("n_words") < min_words) | (F.col("n_repeat_words") > max_repeated * F.col("n_words"))
    return found.withColumn("base_failed", failed).withColumn("kept", ~failed & (F.col("lost") <= max_lost))

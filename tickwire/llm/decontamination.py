"""Benchmark decontamination by greedy string tiling."""

from __future__ import annotations

import re
import string
from collections.abc import Iterator
from functools import reduce

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickwire.llm.storage import stored
from tickwire.llm.tiling import tiles, window_hashes

_SPACED = bytes(32 if chr(b) in string.punctuation else b for b in range(256))
# Han, kana, Thai, Lao, Tibetan, Burmese and Khmer: scripts that put no spaces between words.
_UNSPACED = re.compile("([\u0e00-\u0fff\u1000-\u109f\u1780-\u17ff\u3040-\u30ff\u3400-\u4dbf\u4e00-\u9fff\uf900-\ufaff\U00020000-\U0003ffff])")
# Marks of these scripts, and ASCII's in full width.
_MARKS = re.compile("[\u3001-\u3011\u30fb\uff01-\uff0f\uff1a-\uff20\u104a-\u104f\u17d4-\u17da]")
SCHEMA = "doc_id long, item_id long, coverage double, n_tiles int, longest_tile int"


def tokens(text: str | None) -> list[bytes]:
    """Words in lower case, or characters where words aren't spaced; punctuation separates them like white space."""
    text = text or ""
    if _UNSPACED.search(text):
        text = _UNSPACED.sub(r" \1 ", _MARKS.sub(" ", text))
    return text.lower().encode("utf-8", "replace").translate(_SPACED).split()


class _Windows:
    """Where the windows of ``length`` tokens of some items start, by fingerprint."""

    def __init__(self, items: dict[int, np.ndarray], length: int) -> None:
        self.length = length
        hashes = {k: window_hashes(ids, length) for k, ids in items.items()}
        seeds = np.concatenate(list(hashes.values()))
        order = np.argsort(seeds, kind="stable")
        self.seeds = seeds[order]
        self.owner = np.repeat(list(hashes), [len(h) for h in hashes.values()])[order]
        self.start = np.concatenate([np.arange(len(h)) for h in hashes.values()])[order]
        self.sizes = np.zeros(max(items) + 1, np.int64)
        self.sizes[list(items)] = [len(ids) for ids in items.values()]
        self.hashes = hashes

    def reached(self, hashes: np.ndarray, min_coverage: float) -> np.ndarray:
        """The items of which these distinct fingerprints could cover enough. A window that many items share costs
        one entry for each of them, however often the text repeats it."""
        first, last = (np.searchsorted(self.seeds, hashes, side) for side in ("left", "right"))
        owner, start = (numbers[_ranges(first, last)] for numbers in (self.owner, self.start))
        if not len(owner):
            return owner
        order = np.lexsort((start, owner))
        owner, start = owner[order], start[order]
        same = owner[1:] == owner[:-1]
        new = np.append(np.where(same, np.minimum(start[1:] - start[:-1], self.length), self.length), self.length)
        begins = np.flatnonzero(np.append(True, ~same))
        covered, owner = np.add.reduceat(new, begins), owner[begins]
        return owner[covered >= min_coverage * self.sizes[owner] - 1e-9]


def _ranges(first: np.ndarray, last: np.ndarray) -> np.ndarray:
    """All whole numbers from each first up to its last, one range after the other."""
    counts = last - first
    return np.arange(counts.sum()) + np.repeat(first - (counts.cumsum() - counts), counts)


class BenchmarkIndex:
    """The items of one block as token numbers, with their windows of ``length`` tokens; shorter items are one window."""

    def __init__(self, items: list[tuple[int | None, str | None]], length: int) -> None:
        self.numbers, self.items, by_length = {}, [], {}
        for k, (item_id, text) in enumerate(items):
            ids = np.array([self.numbers.setdefault(word, len(self.numbers)) for word in tokens(text)], np.int64)
            self.items.append((item_id, ids))
            if len(ids):
                by_length.setdefault(min(length, len(ids)), {})[k] = ids
        self.windows = [_Windows(found, size) for size, found in sorted(by_length.items())]

    def matches(self, text: str | None, min_coverage: float = 0.0) -> Iterator[tuple]:
        """(item_id, coverage, tiles, longest tile) for every item of which the text holds ``min_coverage``, and a window at least."""
        words = tokens(text)
        ids = np.fromiter((self.numbers.get(word, -1) for word in words), np.int64, len(words))
        for windows in self.windows:
            length = windows.length
            if len(ids) < length:
                continue
            places = np.flatnonzero(np.convolve(ids >= 0, np.ones(length, int), "valid") == length)
            hashes = window_hashes(ids, length)[places]
            order = np.argsort(hashes, kind="stable")
            places, hashes = places[order], hashes[order]
            for k in windows.reached(np.unique(hashes), min_coverage):
                item_id, pattern = self.items[k]
                first, last = (np.searchsorted(hashes, windows.hashes[k], side) for side in ("left", "right"))
                starts = np.repeat(np.arange(len(first)), last - first)
                marked = tiles(pattern, ids, starts, places[_ranges(first, last)], length)
                coverage = sum(size for *_, size in marked) / len(pattern)
                if marked and coverage >= min_coverage:
                    yield item_id, coverage, len(marked), marked[0][2]


def benchmark_blocks(benchmark: DataFrame, block_items: int) -> Iterator[list[tuple[int | None, str]]]:
    """The distinct items (item_id, text) with a text, at most about ``block_items`` at a time; only that block is collected."""
    items = benchmark.select(F.col("item_id").cast("long").alias("item_id"), "text").dropna(subset=["text"]).distinct()
    blocks = -(-items.count() // block_items)
    for k in range(blocks):
        rows = items.filter(F.pmod(F.xxhash64("item_id", "text"), F.lit(blocks)) == k).collect()
        yield sorted((tuple(row) for row in rows), key=repr)


def contaminated_pairs(documents: DataFrame, benchmark: DataFrame, min_words: int = 5, min_coverage: float = 0.8,
                       block_items: int = 20_000) -> DataFrame:
    """(doc_id, item_id, coverage, n_tiles, longest_tile) for documents that hold a benchmark item.

    Matches of at least ``min_words`` words are tiled longest first, in any
    order, so a passage with its sentences moved about still counts; an item
    is held if the tiles cover ``min_coverage`` of its words. The benchmark
    is compared with all documents in blocks of ``block_items`` items, which
    bounds what a task and the Spark driver hold; documents aren't shuffled.
    Items shorter than ``min_words`` must occur whole: leave single common
    words out of the benchmark. Null and empty texts match nothing. An item
    listed twice with the same text counts once; repeated documents return
    repeated pairs. Texts of any length are searched whole.
    """
    def search(block: list[tuple[int | None, str]]) -> DataFrame:
        def compare(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
            index = BenchmarkIndex(block, min_words)
            for batch in batches:
                rows = [(doc_id, *match) for doc_id, text in zip(batch["doc_id"], batch["text"])
                        for match in index.matches(text, min_coverage)]
                yield pd.DataFrame(rows, columns=["doc_id", "item_id", "coverage", "n_tiles", "longest_tile"]).astype(
                    {"doc_id": "Int64", "item_id": "Int64"})

        return documents.select(F.col("doc_id").cast("long").alias("doc_id"), "text").mapInPandas(compare, SCHEMA)

    found = [stored(search(block), "benchmark-pairs") for block in benchmark_blocks(benchmark, block_items)]
    return reduce(DataFrame.unionByName, found) if found else documents.sparkSession.createDataFrame([], SCHEMA)


def without_benchmark(documents: DataFrame, benchmark: DataFrame, min_words: int = 5, min_coverage: float = 0.8,
                      block_items: int = 20_000) -> DataFrame:
    """The documents that hold no benchmark item in the sense of ``contaminated_pairs``, with all their columns."""
    def clean(block: list[tuple[int | None, str]]) -> Column:
        @F.pandas_udf("boolean")
        def holds_none(texts: Iterator[pd.Series]) -> Iterator[pd.Series]:
            index = BenchmarkIndex(block, min_words)
            for batch in texts:
                yield pd.Series([next(index.matches(text, min_coverage), None) is None for text in batch], dtype="bool")

        return holds_none(F.col("text"))

    rest = None
    for block in benchmark_blocks(benchmark, block_items):
        rest = (documents if rest is None else stored(rest, "benchmark-rest")).filter(clean(block))
    return documents if rest is None else rest

"""Ranked lexical search: the documents that score highest for each query text.

Only terms of the queries can score, so each document is reduced to the bag of
those terms and a length factor. Documents with one and the same bag form a
class that is scored once, which makes copies and boilerplate cheap.
"""

from __future__ import annotations

import math
import string
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tickwire.llm.storage import stored

# Terms are runs of ASCII letters and digits and of all characters beyond ASCII.
_SPACED = bytes(b if b > 127 or chr(b) in string.ascii_letters + string.digits else 32 for b in range(256))
RANKED = "item_id long, item long, doc_id long, score long"


def terms(text: str | None) -> list[bytes]:
    """The terms of a text in order, A-Z in lower case; null has none."""
    return (text or "").encode("utf-8", "replace").lower().translate(_SPACED).split()


class Queries:
    """A block of query texts: their vocabulary, and for each of its terms the queries that hold it."""

    def __init__(self, rows: list[tuple[int | None, str | None]]) -> None:
        self.ids = [item_id for item_id, _ in rows]
        counts = [Counter(terms(text)) for _, text in rows]
        self.numbers = {term: k for k, term in enumerate(sorted(set().union(*counts)))}
        uses = np.array(sorted((self.numbers[term], item, times) for item, found in enumerate(counts) for term, times in found.items()),
                        np.int64).reshape(-1, 3)
        self.item, self.times = uses[:, 1], uses[:, 2]
        self.first = np.searchsorted(uses[:, 0], np.arange(len(self.numbers) + 1))

    def scores(self, sizes: np.ndarray, found: np.ndarray, values: np.ndarray) -> np.ndarray:
        """Scores (class, item) of classes with ``sizes`` terms each; ``found`` and ``values`` are all of them in a row."""
        uses = self.first[found + 1] - self.first[found]
        place = np.arange(uses.sum()) + np.repeat(self.first[found] - (uses.cumsum() - uses), uses)
        row = np.repeat(np.repeat(np.arange(len(sizes)), sizes), uses)
        total = np.zeros(len(sizes) * len(self.ids), np.int64)
        np.add.at(total, row * len(self.ids) + self.item[place], np.repeat(values, uses) * self.times[place])
        return total.reshape(len(sizes), len(self.ids))


def query_blocks(queries: DataFrame, block_bytes: int) -> Iterator[list[tuple[int | None, str | None]]]:
    """The distinct rows (item_id, text), in blocks of about ``block_bytes`` of text; one block at a time is collected."""
    rows = queries.select(F.col("item_id").cast("long").alias("item_id"), "text").distinct()
    blocks = 1 + (rows.agg(F.sum(F.octet_length("text"))).first()[0] or 0) // block_bytes
    for k in range(blocks):
        block = rows.filter(F.pmod(F.xxhash64("item_id", "text"), F.lit(blocks)) == k).collect()
        if block:
            yield sorted((tuple(row) for row in block), key=repr)


def term_bags(documents: DataFrame, queries: Queries) -> DataFrame:
    """(doc_id, n_terms, bag): how many terms each whole text has, and how often each term of the vocabulary occurs in it."""
    @F.pandas_udf("n_terms long, bag array<struct<term:int,tf:long>>")
    def count(texts: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        for batch in texts:
            sizes, bags = [], []
            for text in batch:
                words = terms(text)
                found = Counter(map(queries.numbers.get, words))
                found.pop(None, None)
                sizes.append(len(words))
                bags.append([{"term": term, "tf": tf} for term, tf in sorted(found.items())])
            yield pd.DataFrame({"n_terms": sizes, "bag": bags})

    return documents.select(F.col("doc_id").cast("long").alias("doc_id"), count(F.col("text")).alias("found")).select("doc_id", "found.*")


def bag_classes(bags: DataFrame, length_factor: Column, keep: int) -> DataFrame:
    """(bag, m, members): classes of documents equal in bag and length factor, with their ``keep`` smallest ids.

    Documents meet by a hash of both; within it bag and factor themselves are
    compared, so a collision joins nothing. A class returns no more than
    ``keep`` documents, and each task drops the others before the shuffle,
    however many copies there are.
    """
    hashed = bags.filter(F.size("bag") > 0).withColumn("m", length_factor).withColumn("class", F.xxhash64("bag", "m"))
    same = ["class", "m", "bag"]
    order = F.row_number().over(Window.partitionBy(*same).orderBy(F.col("doc_id").asc_nulls_last()))
    return (hashed.withColumn("place", order).filter(F.col("place") <= keep).groupBy(*same)
            .agg(F.array_sort(F.collect_list(F.struct("place", "doc_id"))).alias("members"))
            .select("bag", "m", F.transform("members", lambda member: member["doc_id"]).alias("members")))


def _best(classes: DataFrame, queries: Queries, weights: np.ndarray, keep: int, cells: int = 1 << 18) -> DataFrame:
    """Each task's ``keep`` best documents for every query."""
    def rank(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        best: list[list[tuple]] = [[] for _ in queries.ids]
        step = max(1, cells // max(1, len(queries.ids)))
        for batch in (part.iloc[k:k + step] for part in batches for k in range(0, len(part), step)):
            sizes = batch["bag"].map(len).to_numpy(np.int64)
            pairs = np.array([(cell["term"], cell["tf"]) for bag in batch["bag"] for cell in bag], np.int64).reshape(-1, 2)
            found, tf = pairs.T
            values = weights[found] * (1_000_000_000 * tf // (1000 * tf + 12 * np.repeat(batch["m"].to_numpy(np.int64), sizes)))
            scores, members = queries.scores(sizes, found, values), batch["members"].tolist()
            for item, column in enumerate(scores.T):
                floor = 1
                if len(column) > keep:  # every class has a document at least, so weaker classes than these can't enter
                    floor = max(floor, np.partition(column, -keep)[-keep])
                new = [(-int(column[k]), doc_id is None or pd.isna(doc_id), doc_id) for k in np.flatnonzero(column >= floor) for doc_id in members[k]]
                best[item] = sorted(best[item] + new)[:keep]
        rows = [(queries.ids[item], item, doc_id, -score) for item, found in enumerate(best) for score, _, doc_id in found]
        yield pd.DataFrame(rows, columns=["item_id", "item", "doc_id", "score"]).astype({"item_id": "Int64", "doc_id": "Int64"})

    return classes.mapInPandas(rank, RANKED)


def search(documents: DataFrame, queries: DataFrame, keep: int = 20, block_bytes: int = 16 << 20) -> DataFrame:
    """(item_id, rank, doc_id, score): the ``keep`` documents with the highest scores above 0 for each query.

    A term weighs more the fewer documents hold it, and counts with falling
    returns the more often it occurs, sooner in short documents than in long ones; a term
    that the query repeats counts each time. All of it is whole-number
    arithmetic, so scores don't depend on the order of summing. Equal scores
    go by ascending doc_id, null last. Null and empty texts neither find nor
    are found; repeated documents are ranked each, repeated queries once, and
    queries that share an id but not their text are ranked apart.

    Queries are taken in blocks of about ``block_bytes``, which bounds their
    vocabulary in the Spark driver and in tasks; each block reads the documents once.
    """
    found = [_search_block(documents, Queries(block), keep) for block in query_blocks(queries, block_bytes)]
    if not found:
        return documents.sparkSession.createDataFrame([], "item_id long, rank int, doc_id long, score long")
    for more in found[1:]:
        found[0] = found[0].unionByName(more)
    return found[0]


def _search_block(documents: DataFrame, queries: Queries, keep: int) -> DataFrame:
    bags = stored(term_bags(documents, queries), "search-bags")
    held, total = bags.agg(F.count_if(F.col("n_terms") > 0), F.coalesce(F.sum("n_terms"), F.lit(0))).first()
    weights = np.zeros(len(queries.numbers), np.int64)
    for term, df in bags.select(F.explode("bag.term").alias("term")).groupBy("term").count().toLocalIterator():
        weights[term] = math.floor(1000 * math.log((2 * held + 2) / (2 * df + 1)))
    # The length factor: 75, and 25 more for a document of average length.
    factor = F.expr(f"75 + (25 * n_terms * {held}L) div {max(total, 1)}L")
    best = _best(bag_classes(bags, factor, keep), queries, weights, keep)
    order = Window.partitionBy("item").orderBy(F.desc("score"), F.col("doc_id").asc_nulls_last())
    ranked = best.withColumn("rank", F.row_number().over(order)).filter(F.col("rank") <= keep)
    return stored(ranked.select("item_id", "rank", "doc_id", "score"), "search-ranked")

"""Mixing sources to target weights: fixed-length blocks, drawn by index."""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tickwire.llm.storage import stored

_ROW = ["row_hash", "doc_id"]
_COPY = [*_ROW, "copy"]  # rows equal in doc_id, source and text are numbered
_SPACE = np.isin(np.arange(256), [32, 9, 10, 11, 12, 13])
WORD = r"[^\x20\x09-\x0D]+"
# Slots whose draws one task makes.
GROUP_SLOTS = 1_000_000


def source_targets(sizes: Sequence[int], weights: Sequence[float], total: float, most: float = 2.0) -> list[float]:
    """Share ``total`` by weight; what exceeds ``most`` times a source's size is shared among the others."""
    targets, free = [0.0] * len(sizes), set(range(len(sizes)))
    while free:
        left, weight = total - sum(targets[i] for i in range(len(sizes)) if i not in free), sum(weights[i] for i in free)
        wanted = {i: left * weights[i] / weight for i in free}
        over = {i for i in free if wanted[i] > most * sizes[i]}
        for i in over or free:
            targets[i] = most * sizes[i] if over else wanted[i]
        free = free - over if over else set()
    return targets


def permuted(index: np.ndarray, size: int, key: int) -> np.ndarray:
    """A pseudorandom permutation of 0 to ``size`` - 1: a small Feistel network, repeated until it lands inside."""
    half = np.uint64(max(1, (int(size - 1).bit_length() + 1) // 2))
    mask = (np.uint64(1) << half) - np.uint64(1)

    def mixed(x: np.ndarray) -> np.ndarray:
        left, right = x >> half, x & mask
        for step in range(4):
            value = (right + np.uint64((key * 4 + step + 1) * 0x9E3779B97F4A7C15 % 2**64)) * np.uint64(0xBF58476D1CE4E5B9)
            left, right = right, left ^ ((value ^ (value >> np.uint64(31))) * np.uint64(0x94D049BB133111EB) >> np.uint64(32) & mask)
        return left << half | right

    out = mixed(index.astype(np.uint64))
    while (outside := out >= size).any():
        out[outside] = mixed(out[outside])
    return out.astype(np.int64)


def draw_slots(spark, quotas: Sequence[int], blocks: Sequence[int], shard_slots: int, seed: int) -> DataFrame:
    """(shard, slot, source_no, block): which block stands where in the mix.

    Each shard's source counts are a multinomial draw on the condition that
    the counts of all shards add up to the quotas. Groups of shards get their
    proportional part of every quota, so each group is drawn by itself.
    """
    total = sum(quotas)
    groups = -(-total // GROUP_SLOTS)

    def draw(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for group in (int(g) for batch in batches for g in batch["id"]):
            used = np.array([q * group // groups for q in quotas])
            left = np.array([q * (group + 1) // groups for q in quotas]) - used
            random = np.random.default_rng([seed, group])
            for shard in range(-(-int(left.sum()) // shard_slots)):
                counts = random.multivariate_hypergeometric(left, min(shard_slots, int(left.sum())), method="marginals")
                number = np.concatenate([np.arange(a, a + n) for a, n in zip(used, counts)])
                source = np.repeat(np.arange(len(counts)), counts)
                block = np.concatenate([_blocks_at(np.arange(a, a + n), size, seed + s)
                                        for s, (a, n, size) in enumerate(zip(used, counts, blocks))])
                used, left = used + counts, left - counts
                yield pd.DataFrame({"shard": group * -(-GROUP_SLOTS // shard_slots) * 2 + shard,
                                    "slot": random.permutation(len(number)), "source_no": source, "block": block})

    return spark.range(0, groups, numPartitions=max(1, min(groups, 10_000))).mapInPandas(
        draw, "shard long, slot long, source_no long, block long")


def _blocks_at(numbers: np.ndarray, size: int, key: int) -> np.ndarray:
    """The blocks that a source's slots take: each pass over the source has an order of its own."""
    out = np.empty(len(numbers), np.int64)
    for turn in np.unique(numbers // max(1, size)):
        own = numbers // size == turn
        out[own] = permuted(numbers[own] % size, size, key * 1009 + int(turn))
    return out


def _positions(rows: DataFrame, chunk_rows: int) -> DataFrame:
    """Add ``start``: words of the same source that stand before a document, in the order of a hash.

    Sources are cut into chunks by the hash, so that none is sorted by a single task.
    """
    chunks = max(1, rows.count() // chunk_rows)
    rows = rows.withColumn("chunk", F.pmod(F.xxhash64(F.lit(1), *_COPY), F.lit(chunks)))
    before = Window.partitionBy("source_no").orderBy("chunk").rowsBetween(Window.unboundedPreceding, -1)
    totals = (rows.groupBy("source_no", "chunk").agg(F.sum("size").alias("words"))
              .select("source_no", "chunk", F.coalesce(F.sum("words").over(before), F.lit(0)).alias("base")))
    inside = Window.partitionBy("source_no", "chunk").orderBy(*_COPY).rowsBetween(Window.unboundedPreceding, -1)
    return (rows.withColumn("inside", F.coalesce(F.sum("size").over(inside), F.lit(0)))
            .join(totals, ["source_no", "chunk"]).withColumn("start", F.col("base") + F.col("inside"))
            .drop("chunk", "inside", "base"))


def cut_text(text: str, start: int, block_words: int) -> list[tuple[int, int, str]]:
    """(block, words, text) of a document whose first word is word ``start`` of its source; white space stays."""
    data = text.encode("utf-8", "replace")
    space = _SPACE[np.frombuffer(data, np.uint8)]
    words = np.flatnonzero(~space & np.concatenate(([True], space[:-1])))
    if not len(words):
        return []
    cuts = np.arange((-start) % block_words or block_words, len(words), block_words)
    edges, ends = np.concatenate(([0], cuts, [len(words)])), [0, *words[cuts].tolist(), len(data)]
    return [((start + int(edges[k])) // block_words, int(edges[k + 1] - edges[k]), data[ends[k]:ends[k + 1]].decode("utf-8"))
            for k in range(len(edges) - 1)]


class Mix:
    """``documents``: every document with its size and its source's size and target; ``blocks``: the mix itself."""

    def __init__(self, documents: DataFrame, blocks: DataFrame) -> None:
        self.documents, self.blocks = documents, blocks


def mix_sources(documents: DataFrame, weights: Sequence[float] = (3, 1, 2), share: float = 1.5, most: float = 2.0,
                block_words: int = 512, shard_slots: int = 4096, seed: int = 17, chunk_rows: int = 10_000) -> Mix:
    """Draw a training mix of ``share`` times the corpus, its sources in proportion to ``weights``.

    Sources take the weights in code point order, null last, repeating. Each
    source's documents are packed into blocks of ``block_words`` words, and no
    block is taken more than ``most`` times, rounded up. ``blocks`` has a row
    for each place in the mix: shard, slot, source, block, n_words, pieces
    (doc_id, row_hash, copy, words) and text. Null texts have no words. Rows
    that are equal in doc_id, source and text are copies numbered from 1, each
    with a place of its own. The table of sources, two numbers each, is all
    that the Spark driver holds.
    """
    texts = documents.select("doc_id", "source", "text").withColumn("row_hash", F.xxhash64("doc_id", "source", "text"))
    sizes = stored(texts.select(*_ROW, "source", F.coalesce(F.regexp_count("text", F.lit(WORD)), F.lit(0)).cast("long").alias("size"))
                   .groupBy(*_ROW, "source").agg(F.max("size").alias("size"), F.count("*").alias("copies"))
                   .withColumn("copy", F.explode(F.sequence(F.lit(1).cast("long"), "copies"))), "mix-sizes")
    rows = sorted(sizes.groupBy("source").agg(F.sum("size").alias("size")).collect(),
                  key=lambda row: (row.source is None, row.source or ""))
    counts = [row["size"] for row in rows]
    targets = source_targets(counts, [weights[i % len(weights)] for i in range(len(rows))], share * sum(counts), most)
    blocks = [-(-n // block_words) for n in counts]
    quotas = [round(target * b / n) if n else 0 for target, b, n in zip(targets, blocks, counts)]

    spark = documents.sparkSession
    sources = spark.createDataFrame([(i, row.source, n, float(t)) for i, (row, n, t) in enumerate(zip(rows, counts, targets))],
                                    "source_no long, source string, source_size long, target double")
    named = sizes.join(F.broadcast(sources.withColumnRenamed("source", "name")), F.col("source").eqNullSafe(F.col("name"))).drop("name")
    placed = stored(_positions(named, chunk_rows), "mix-positions")

    def cut(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            pieces = [(source_no, block, start, doc_id, row_hash, copy, words, text)
                      for source_no, start, doc_id, row_hash, copy, whole in
                      zip(batch["source_no"], batch["start"], batch["doc_id"], batch["row_hash"], batch["copy"], batch["text"])
                      for block, words, text in cut_text(whole, start, block_words)]
            yield pd.DataFrame(pieces, columns=["source_no", "block", "start", "doc_id", "row_hash", "copy", "words", "text"])

    places = placed.filter("size > 0").select(F.col("row_hash").alias("hash"), F.col("doc_id").alias("id"), "copies", "copy", "source_no", "start")
    same = (F.col("row_hash") == F.col("hash")) & F.col("doc_id").eqNullSafe(F.col("id"))
    columns = ["source_no", "start", *_COPY, "text"]
    located = texts.join(places.filter("copies = 1").hint("shuffle_hash"), same).select(columns)
    repeated = places.filter("copies > 1")
    if repeated.head(1):  # one of the equal texts takes the places of all
        keys = repeated.filter("copy = 1").select("hash", "id").hint("shuffle_hash")
        once = stored(texts.join(keys, same, "left_semi").dropDuplicates(_ROW), "mix-repeated")
        located = located.unionByName(once.join(repeated, same).select(columns))
    pieces = located.mapInPandas(cut, f"source_no long, block long, start long, doc_id {dict(texts.dtypes)['doc_id']}, row_hash long, "
                                    "copy long, words long, text string")
    packed = (pieces.groupBy("source_no", "block")
              .agg(F.array_sort(F.collect_set(F.struct("start", "doc_id", "row_hash", "copy", "words", "text"))).alias("pieces")))
    drawn = draw_slots(spark, quotas, blocks, shard_slots, seed).hint("merge")  # Spark takes it for a few rows
    mixed = (packed.join(drawn, ["source_no", "block"]).join(F.broadcast(sources.select("source_no", "source")), "source_no")
             .select("shard", "slot", "source", "block",
                     F.aggregate("pieces", F.lit(0).cast("long"), lambda n, piece: n + piece["words"]).alias("n_words"),
                     F.transform("pieces", lambda piece: F.struct(piece["doc_id"], piece["row_hash"], piece["copy"], piece["words"])).alias("pieces"),
                     F.array_join(F.transform("pieces", lambda piece: piece["text"]), "\n").alias("text")))
    return Mix(placed, mixed)


def words_taken(mix: Mix) -> DataFrame:
    """(doc_id, size, source_size, target, taken): how many words of each document the mix holds, repeats counted."""
    taken = (mix.blocks.select(F.explode("pieces").alias("piece")).groupBy("piece.row_hash", "piece.doc_id", "piece.copy")
             .agg(F.sum("piece.words").alias("taken")).withColumnsRenamed({"row_hash": "hash", "doc_id": "id", "copy": "number"}))
    same = (F.col("row_hash") == F.col("hash")) & F.col("doc_id").eqNullSafe(F.col("id")) & (F.col("copy") == F.col("number"))
    return (mix.documents.join(taken, same, "left")
            .select("doc_id", "size", "source_size", "target", F.coalesce("taken", F.lit(0)).alias("taken")))

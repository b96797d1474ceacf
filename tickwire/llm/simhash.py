"""Near-duplicate groups by SimHash fingerprints and pivot distance tables."""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tickwire.llm.components import connected_components
from tickwire.llm.fingerprints import simhash
from tickwire.llm.storage import stored

# A fingerprint is cut into this many parts; distances are taken per part.
PARTS = 4
PART_BITS = 64 // PARTS


def reference_fingerprints(count: int = 16, seed: int = 7) -> list[int]:
    """The pivots: pseudorandom 64-bit values, as signed integers."""
    return [int(x) for x in np.random.default_rng(seed).integers(-2**63, 2**63 - 1, count)]


def pivot_distances(fingerprint: Column, pivots: list[int]) -> list[Column]:
    """One array per part: Hamming distances from that part of the fingerprint to each pivot."""
    masks = [int(np.uint64(((1 << PART_BITS) - 1) << (PART_BITS * k)).view(np.int64)) for k in range(PARTS)]
    return [F.array(*(F.bit_count(fingerprint.bitwiseXOR(F.lit(p)).bitwiseAND(F.lit(mask))) for p in pivots))
            for mask in masks]


def _lower_bound(left: Column, right: Column) -> Column:
    """No pair is closer than this: per part, the largest difference of two pivot distances."""
    return F.array_max(F.zip_with(left, right, lambda x, y: F.abs(x - y)))


def similar_pairs(nodes: DataFrame, max_bits: int = 2, max_bucket: int = 256, pivots: int = 16) -> DataFrame:
    """Links (a, b) between distinct fingerprints (column ``fp``) differing in at most ``max_bits`` bits.

    Two such fingerprints agree in at least ``PARTS - max_bits`` whole parts,
    so their pivot distances agree there: these distances are the join key.
    Survivors of the key are discarded when the other distances prove them
    too far apart, and the rest are verified. Buckets beyond ``max_bucket``
    never form pairs; there each fingerprint is linked to the smallest one
    sharing a neighbour at half the distance, which joins the same groups
    with a bounded number of rows for each fingerprint.
    """
    if max_bits not in (1, 2):
        raise ValueError("max_bits must be 1 or 2")
    tables = pivot_distances(F.col("fp"), reference_fingerprints(pivots))
    keys = [F.xxhash64(F.lit(n), *(tables[k] for k in parts))
            for n, parts in enumerate(combinations(range(PARTS), PARTS - max_bits))]
    keyed = nodes.select("fp", F.explode(F.array(*keys)).alias("key"))
    sizes = keyed.groupBy("key").agg(F.count("*").alias("members")).filter("members > 1")
    shared = stored(keyed.join(sizes, "key"), "simhash-buckets")

    table = F.array(*pivot_distances(F.col("fp"), reference_fingerprints(pivots)))
    small = shared.filter(F.col("members") <= max_bucket).select("key", "fp", table.alias("table"))
    left = small.select("key", F.col("fp").alias("a"), F.col("table").alias("table_a"))
    right = small.select("key", F.col("fp").alias("b"), F.col("table").alias("table_b"))
    bound = sum((_lower_bound(F.col("table_a")[k], F.col("table_b")[k]) for k in range(PARTS)), F.lit(0))
    pairs = (left.join(right, "key").filter("a < b").filter(bound <= max_bits)
             .filter(F.bit_count(F.col("a").bitwiseXOR(F.col("b"))) <= max_bits).select("a", "b"))

    bits = [F.lit(int(np.uint64(1 << k).view(np.int64))) for k in range(64)]
    def centre(value: Column, left_out: int = -1) -> Column:
        return F.struct(value.alias("value"), F.lit(left_out).alias("left_out"))

    if max_bits == 2:  # a centre is at most one bit away from each of its fingerprints
        centres = [centre(F.col("fp"))] + [centre(F.col("fp").bitwiseXOR(bit)) for bit in bits]
    else:  # here they differ in the one bit that the centre leaves out
        centres = [centre(F.col("fp").bitwiseAND(F.bitwise_not(bit)), k) for k, bit in enumerate(bits)]
    around = (shared.filter(F.col("members") > max_bucket).select("fp").distinct()
              .select("fp", F.explode(F.array(*centres)).alias("centre"))
              .withColumn("low", F.min("fp").over(Window.partitionBy("centre"))))
    return pairs.unionByName(around.filter("low < fp").select(F.col("low").alias("a"), F.col("fp").alias("b"))).distinct()


def fingerprints(documents: DataFrame, words_per_shingle: int = 3, id_column: str = "doc_id",
                 text_column: str = "text") -> DataFrame:
    """(doc_id, fp): the SimHash of each whole text; null and empty texts get 0."""
    @F.pandas_udf("long")
    def fingerprint(texts: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for batch in texts:
            yield pd.Series([simhash(text, words_per_shingle) for text in batch], dtype="int64")

    return documents.select(F.col(id_column).alias("doc_id"), fingerprint(F.col(text_column)).alias("fp"))


def near_duplicate_groups(documents: DataFrame, words_per_shingle: int = 3, max_bits: int = 2,
                          id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """(doc_id, fp, component_id) for every row: documents linked, directly or through others, by close fingerprints.

    ``component_id`` is the smallest id of the group. Equal fingerprints,
    repeated rows and documents without words (fingerprint 0) are linked like
    any others; a group whose ids are all null has a null id. Only the id and
    text columns are read, so other columns may have any name.
    """
    prints = stored(fingerprints(documents, words_per_shingle, id_column, text_column), "simhash")
    nodes = stored(prints.groupBy("fp").agg(F.min("doc_id").alias("first_id")), "simhash-nodes")
    roots = connected_components(similar_pairs(nodes.select("fp"), max_bits))
    linked = nodes.join(roots.withColumnRenamed("node", "fp"), "fp").select("fp", "first_id", "root")
    groups = linked.groupBy("root").agg(F.min("first_id").alias("group_id"))
    named = linked.join(groups, "root").select("fp", "group_id")
    firsts = nodes.join(named, "fp", "left").select("fp", F.coalesce("group_id", "first_id").alias("component_id"))
    return prints.join(firsts, "fp").select("doc_id", "fp", "component_id")


def one_of_each_group(documents: DataFrame, words_per_shingle: int = 3, max_bits: int = 2) -> DataFrame:
    """The document with the smallest id of every near-duplicate group, with all its columns.

    Documents without an id come after those with one; among them, and among
    texts with the same id, the smallest hash of the text decides.
    """
    key = F.struct(F.col("doc_id").isNull().alias("unnamed"), F.col("doc_id").alias("id"), F.xxhash64("text").alias("text_hash"))
    groups = near_duplicate_groups(documents.select(key.alias("key"), "text"), words_per_shingle, max_bits, id_column="key")
    first = groups.filter("doc_id = component_id").select(F.col("doc_id").alias("first_key")).distinct()
    rows = documents.select(F.struct("*").alias("row"), key.alias("key"))
    return rows.join(first, F.col("key") == F.col("first_key"), "left_semi").dropDuplicates(["key"]).select("row.*")

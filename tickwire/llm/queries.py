"""The training-data jobs over a folder of tables: ``(spark, folder) -> DataFrame``.

The operators return texts, spans and pieces; where a job reports digests or
counts instead, they are derived here from those results.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tickwire.config import new_run_dir
from tickwire.llm import cleaning, decontamination, lexical_search, mixing, quality, reply_trees, secret_scan, simhash, substrings
from tickwire.llm import toxicity, url_filter, web_archive, whitening
from tickwire.llm.storage import stored

BASE_KINDS = ("assign", "access", "hex")


def read(spark: SparkSession, folder: str, table: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{table}.parquet")


def quality_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Score every document for quality, learning from the labelled ones."""
    return quality.quality_scores(read(spark, folder, "documents"), read(spark, folder, "labels"))


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Score every document for toxicity, learning a lexicon from the labelled ones."""
    return toxicity.toxicity_scores(read(spark, folder, "documents"), read(spark, folder, "labels"))


def url_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Allow or block every page by its url; hosts that serve links rather than text are listed from the pages themselves."""
    pages = read(spark, folder, "pages")
    return url_filter.judge_urls(pages, url_filter.link_hosts(pages))


def _of_kind(spans: Column, *kinds: str) -> Column:
    return F.filter(spans, lambda s: s["kind"].isin(*kinds))


def _listed(spans: Column) -> Column:
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def secret_spans(spark: SparkSession, folder: str) -> DataFrame:
    """Where each document holds secrets, scanned into a new ledger."""
    found = secret_scan.scan_versions(read(spark, folder, "documents"), new_run_dir(spark, "secret-ledger"))
    spans = F.coalesce("spans", F.array().cast(dict(found.dtypes)["spans"]))
    counts = [F.size(_of_kind(spans, kind)).cast("long").alias(f"n_{kind}") for kind in BASE_KINDS]
    return found.select("doc_id", *counts, F.sha2(_listed(_of_kind(spans, *BASE_KINDS)), 256).alias("base_sha256"),
                        _listed(spans).alias("spans"))


def cleaning_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Which documents survive line-first cleaning, and the counts behind it."""
    return cleaning.clean_documents(read(spark, folder, "documents")).select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept", "lost",
        *(f"{rule}_lines" for rule in cleaning.REMOVED))


def benchmark_leaks(spark: SparkSession, folder: str) -> DataFrame:
    """Pairs of a document and a benchmark item that it holds."""
    return decontamination.contaminated_pairs(read(spark, folder, "documents"), read(spark, folder, "benchmark"))


def conversation_digests(conversations: DataFrame) -> DataFrame:
    """Format conversations for training, read them back from the result and sum up what was read."""
    back = reply_trees.read_back(reply_trees.format_conversations(conversations))
    said = F.array_join(F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n"))), "")
    learnt = F.array_join(F.transform(F.filter("turns", lambda t: t["loss"]), lambda t: t["text"]), "")
    return back.select(F.col("tree_id").alias("conv_id"), F.size("turns").cast("long").alias("n_turns"), F.sha2(said, 256).alias("turns_sha256"),
                       F.length(learnt).cast("long").alias("loss_chars"), F.sha2(learnt, 256).alias("loss_sha256"),
                       F.col("size").cast("long").alias("formatted_chars"))


def source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """How many words of each document a mix by source weights takes."""
    return mixing.words_taken(mixing.mix_sources(read(spark, folder, "documents")))


def repeats_removed(spark: SparkSession, folder: str) -> DataFrame:
    """What is left of each document without the 400-byte strings that occur more than once."""
    kept = substrings.remove_repeats(read(spark, folder, "documents"))
    size = F.aggregate("removed", F.lit(0).cast("long"), lambda n, run: n + run[1] - run[0])
    return kept.select("doc_id", "n_bytes", size.alias("n_removed"), F.size("removed").cast("long").alias("n_spans"),
                       F.sha2("kept", 256).alias("kept_sha256"))


def near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """The near-duplicate group of every document, by fingerprints of three-word shingles at most two bits apart."""
    groups = simhash.near_duplicate_groups(read(spark, folder, "documents"), words_per_shingle=3, max_bits=2)
    return groups.select("doc_id", F.lower(F.lpad(F.hex("fp"), 16, "0")).alias("fingerprint"), "component_id")


def archived_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Write every page to web archives, each payload once, and say what the archives hold of it."""
    path = new_run_dir(spark, "web-archives")
    web_archive.write_archives(read(spark, folder, "pages"), path)
    return web_archive.read_archives(spark, path).select("page_id", "payload_bytes", "payload_digest", "record_type", "refers_to")


def whitened_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """Every embedding in its first eight whitened coordinates, one row for each, with what the fit says about them.

    Entries are whole 1024ths, moved to positive numbers: their sums are
    exact, and so is ``deviation``, the squared distance from the mean times
    the squared count (null beyond 64 bits).
    """
    whole = F.transform("vector", lambda c: (F.floor(1024 * c) + 100_000).cast("long"))
    exact = stored(whitening.usable_vectors(read(spark, folder, "embeddings")).select("vec_id", whole.alias("exact")), "whole-embeddings")
    found = whitening.fit_whitening(exact.select(F.col("exact").cast("array<double>").alias("vector")))
    if found is None:
        return spark.createDataFrame([], "vec_id long, component int, n long, deviation long, whitened double, explained double, "
                                         "identity_error double")
    n, *sums = exact.agg(F.count("*"), *(F.sum(F.col("exact")[k]) for k in range(len(found.mean)))).first()
    squares = F.transform(F.zip_with("exact", F.array(*map(F.lit, sums)), lambda x, total: F.try_subtract(F.try_multiply(x, F.lit(n)), total)),
                          lambda d: F.try_multiply(d, d))
    shares = F.array(*(F.lit(float(e / found.total_variance)) for e in found.eigenvalues))
    rows = found.apply(exact.select("vec_id", F.aggregate(squares, F.lit(0).cast("long"), F.try_add).alias("deviation"),
                                    F.col("exact").cast("array<double>").alias("vector")))
    return rows.select("vec_id", "deviation", F.posexplode("whitened").alias("place", "value")).select(
        "vec_id", (F.col("place") + 1).alias("component"), F.lit(n).cast("long").alias("n"), "deviation",
        F.col("value").alias("whitened"), F.get(shares, F.col("place")).alias("explained"),
        F.lit(found.identity_error).alias("identity_error"))


def benchmark_search(spark: SparkSession, folder: str) -> DataFrame:
    """The 20 documents that match each benchmark item best."""
    return lexical_search.search(read(spark, folder, "documents"), read(spark, folder, "benchmark"))

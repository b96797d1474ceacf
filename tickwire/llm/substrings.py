"""Removal of long strings that occur more than once anywhere, by sorted suffixes of a difference cover.

Sorting all suffixes would need many times the corpus on disk. Two equal
strings share a position of a periodic difference cover, though, so it is enough
to sort the suffixes that start there, one in 17 for strings of 400 bytes, by as
many bytes as equal strings must share behind it. Suffixes with equal
neighbours mark the places where texts may repeat.

The windows around a marked position form a span, and the spans of equal
suffixes a bucket. Spans with one rank, the 64-bit hash of all their bytes, are
copies as a whole and need no further look. The others, where copied passages
begin and end, are compared window by window, a few buckets at a time.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickwire.llm.spans import SEGMENT_BITS, cover_for, sampled_places, string_hashes, window_runs
from tickwire.llm.storage import stored

_ROW = ["row_hash", "doc_id"]
_MIXER = np.uint64(0xD6E8FEB86659FD93)


def _encoded(text: str | None) -> bytes:
    return (text or "").encode("utf-8", "replace")


def _sorted_suffixes(texts: DataFrame, length: int) -> DataFrame:
    """(gram, row_hash, place): the sampled suffixes of all texts, equal ones side by side.

    The order goes on within equal suffixes, so many copies of one passage spread over several partitions.
    """
    cover = cover_for(length)

    def sample(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            found = [(row_hash, *part) for row_hash, text in zip(batch["row_hash"], batch["text"])
                     for part in sampled_places(_encoded(text), length, cover)]
            if found:
                hashes, places, grams = zip(*found)
                yield pd.DataFrame({"gram": np.concatenate(grams), "row_hash": np.repeat(hashes, list(map(len, places))),
                                    "place": np.concatenate(places)})

    suffixes = texts.select("row_hash", "text").mapInPandas(sample, "gram long, row_hash long, place long")
    return suffixes.repartitionByRange("gram", "row_hash").sortWithinPartitions("gram")


def with_equal_neighbours(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """The rows of a sorted partition whose ``gram`` occurs again; its first and last row may go on in the next one and stay."""
    held, known = None, True
    for batch in batches:
        if len(batch):
            rows = batch if held is None else pd.concat([held, batch])
            equal = np.diff(rows["gram"].to_numpy()) == 0
            again = np.append(known, equal) | np.append(equal, False)
            held, known = rows.iloc[-1:], again[-1]
            yield rows.iloc[:-1][again[:-1]]
    if held is not None:
        yield held


def _marked_runs(texts: DataFrame, length: int) -> DataFrame:
    """(row_hash, doc_id, first, last, gram, span): the windows around each sampled suffix that occurs again."""
    cover = cover_for(length)
    marked = stored(_sorted_suffixes(texts, length).mapInPandas(with_equal_neighbours, "gram long, row_hash long, place long")
                    .select("row_hash", "place"), "substring-marks", drop_shuffles=True)
    places = marked.groupBy(F.col("row_hash").alias("marked_hash")).agg(F.collect_set("place").alias("places"))

    def cut(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            found = [window_runs(_encoded(text), length, cover, places) for text, places in zip(batch["text"], batch["places"])]
            counts = [len(runs.first) for runs in found]
            columns = {name: np.concatenate([getattr(runs, name) for runs in found] or [np.empty(0, np.int64)])
                       for name in ("first", "last", "gram", "span")}
            yield pd.DataFrame({name: batch[name].repeat(counts).array for name in _ROW} | columns)

    return texts.join(places.hint("shuffle_hash"), F.col("row_hash") == F.col("marked_hash")).drop("marked_hash").mapInPandas(
        cut, f"row_hash long, doc_id {dict(texts.dtypes)['doc_id']}, first long, last long, gram long, span long")


def window_hashes(spans: list[bytes], grams: np.ndarray, length: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Hashes of all windows in the spans, with the number of their span and their place in it.

    A window lies in several buckets; the hash includes the bucket's ``gram``, so it never meets itself.
    """
    hashes, owners, places = [np.empty(0, np.uint64)], [np.empty(0, np.int64)], [np.empty(0, np.int64)]
    begin = 0
    while begin < len(spans):
        end, size = begin, 0
        while end < len(spans) and (end == begin or size + len(spans[end]) < 1 << SEGMENT_BITS):
            size += len(spans[end])
            end += 1
        sizes = np.array([len(span) for span in spans[begin:end]])
        counts = sizes - length + 1
        place = np.arange(counts.sum()) - np.repeat(counts.cumsum() - counts, counts)
        hashes.append(string_hashes(np.frombuffer(b"".join(spans[begin:end]), np.uint8), length)[
            place + np.repeat(sizes.cumsum() - sizes, counts)])
        owners.append(np.repeat(np.arange(begin, end), counts))
        places.append(place)
        begin = end
    owner = np.concatenate(owners)
    return np.concatenate(hashes) ^ (grams.view(np.uint64) * _MIXER)[owner], owner, np.concatenate(places)


def whole_buckets(batches: Iterator[pd.DataFrame], key: str, size: int = 2_000) -> Iterator[pd.DataFrame]:
    """Rows sorted by ``key`` in parts of about ``size`` rows that never cut a key in two."""
    held: list[pd.DataFrame] = []
    for batch in (part.iloc[k:k + size] for part in batches for k in range(0, len(part), size)):
        values = batch[key].to_numpy()
        cut = int(np.searchsorted(values, values[-1]))  # the last key may go on
        if cut or (held and held[-1][key].iloc[-1] != values[0]):
            yield pd.concat([*held, batch.iloc[:cut]])
            held = []
        held.append(batch.iloc[cut:])
    if held:
        yield pd.concat(held)


def _shared_edges(spans: DataFrame, length: int, id_type: str) -> DataFrame:
    """Windows of otherwise unique spans that occur in another span of their bucket: (row_hash, doc_id, first, last)."""
    def compare(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for rows in whole_buckets(batches, "gram"):
            yield shared_windows(rows.drop_duplicates(["gram", "span"]))

    def shared_windows(rows: pd.DataFrame) -> pd.DataFrame:
        hashes, owners, places = window_hashes(rows["data"].tolist(), rows["gram"].to_numpy(np.int64), length)
        order = np.argsort(hashes)
        same = hashes[order[1:]] == hashes[order[:-1]]
        again = np.zeros(len(hashes), bool)
        again[order[1:][same]] = again[order[:-1][same]] = True
        again &= (rows["copies"].to_numpy(np.int64) == 1)[owners]
        owners, places = owners[again], places[again]
        starts = np.flatnonzero(np.concatenate((np.ones(min(1, len(owners)), bool),
                                                (np.diff(owners) != 0) | (np.diff(places) != 1))))
        ends = np.append(starts[1:], len(owners)) - 1 if len(starts) else starts
        base = rows["first"].to_numpy(np.int64)[owners[starts]]
        return pd.DataFrame({name: rows[name].array[owners[starts]] for name in _ROW}
                            | {"first": base + places[starts], "last": base + places[ends]})

    return spans.repartition("gram").sortWithinPartitions("gram").mapInPandas(compare, f"row_hash long, doc_id {id_type}, first long, last long")


def _shared_edges_of_large_buckets(spans: DataFrame, length: int, id_type: str) -> DataFrame:
    """The same for buckets too large for one task: their windows are counted as rows."""
    def spread(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            hashes, owners, places = window_hashes(batch["data"].tolist(), batch["gram"].to_numpy(np.int64), length)
            yield pd.DataFrame({name: batch[name].array[owners] for name in [*_ROW, "copies"]}
                               | {"first": batch["first"].to_numpy(np.int64)[owners] + places, "hash": hashes.view(np.int64)})

    rows = stored(spans.dropDuplicates(["gram", "span"]).mapInPandas(
        spread, f"row_hash long, doc_id {id_type}, copies long, first long, hash long"), "substring-windows", drop_shuffles=True)
    repeated = rows.groupBy("hash").agg(F.count("*").alias("n")).filter("n > 1").select("hash")
    return rows.filter("copies = 1").join(repeated, "hash", "left_semi").select(*_ROW, "first", F.col("first").alias("last"))


def repeated_windows(texts: DataFrame, length: int, max_bucket: int = 20_000) -> DataFrame:
    """(row_hash, doc_id, first, last): starts of all strings of ``length`` bytes that also start elsewhere."""
    id_type = dict(texts.dtypes)["doc_id"]
    runs = stored(_marked_runs(texts, length), "substring-runs", drop_shuffles=True)
    ranks = stored(runs.groupBy("gram", "span").agg(F.count("*").alias("copies"), F.min("row_hash").alias("owner")),
                   "substring-ranks", drop_shuffles=True)
    buckets = ranks.groupBy("gram").agg(F.count("*").alias("members"))
    ranked = stored(runs.join(ranks.join(buckets, "gram"), ["gram", "span"]), "substring-ranked", drop_shuffles=True)
    copied = ranked.filter("copies > 1").select(*_ROW, "first", "last")

    # A span alone in its bucket may still hold one string twice, as where a text ends in a short repeated pattern.
    edges = (ranked.filter("(members > 1 or copies = 1) and row_hash = owner").groupBy(*_ROW)
             .agg(F.collect_list(F.struct("gram", "span", "copies", "members", "first", "last")).alias("edges")))

    def slices(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            rows = [(row_hash, doc_id, *edge[:5], data[edge[4]:edge[5] + length])
                    for row_hash, doc_id, text, found in zip(batch["row_hash"], batch["doc_id"], batch["text"], batch["edges"])
                    for data in [_encoded(text)] for edge in map(tuple, (e.values() for e in found))]
            yield pd.DataFrame(rows, columns=[*_ROW, "gram", "span", "copies", "members", "first", "data"])

    spans = stored(_with_text(texts, edges, "inner").mapInPandas(
        slices, f"row_hash long, doc_id {id_type}, gram long, span long, copies long, members long, first long, data binary"),
        "substring-edges", drop_shuffles=True)
    return (copied.unionByName(_shared_edges(spans.filter(F.col("members") <= max_bucket).drop("members"), length, id_type))
            .unionByName(_shared_edges_of_large_buckets(spans.filter(F.col("members") > max_bucket), length, id_type)))


def _with_text(texts: DataFrame, found: DataFrame, how: str) -> DataFrame:
    """Bring what was found in a document, one row each, back to its text."""
    found = found.withColumnsRenamed({"row_hash": "found_hash", "doc_id": "found_id"}).hint("shuffle_hash")
    same = (F.col("row_hash") == F.col("found_hash")) & F.col("doc_id").eqNullSafe(F.col("found_id"))
    return texts.join(found, same, how).drop("found_hash", "found_id")


def remove_repeats(documents: DataFrame, length: int = 400, max_bucket: int = 20_000) -> DataFrame:
    """Remove every byte covered by a string of ``length`` bytes that also starts anywhere else.

    Texts are UTF-8 bytes; strings never cross documents. Returns for every
    row its doc_id, ``n_bytes``, ``removed`` (maximal runs as start and end,
    end exclusive, in order) and ``kept``, the bytes left. Null texts count as
    empty; texts shorter than ``length`` stay whole; of repeated rows all
    lose their text. ``max_bucket`` bounds the differing contexts of one
    sampled string that a single task compares; larger buckets are counted by
    window over all tasks, with the same result.
    """
    texts = documents.select("doc_id", "text").withColumn("row_hash", F.xxhash64("doc_id", "text"))
    covers = stored(repeated_windows(texts, length, max_bucket).groupBy(*_ROW)
                    .agg(F.collect_list("first").alias("firsts"), F.collect_list("last").alias("lasts")),
                    "substring-covers", drop_shuffles=True)

    def cut(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            rows = []
            for doc_id, text, firsts, lasts in zip(batch["doc_id"], batch["text"], batch["firsts"], batch["lasts"]):
                data = _encoded(text)
                removed = merged(firsts, lasts, length) if firsts is not None else []
                edges = [0, *(edge for run in removed for edge in run), len(data)]
                rows.append((doc_id, len(data), removed, b"".join(data[a:b] for a, b in zip(edges[::2], edges[1::2]))))
            yield pd.DataFrame(rows, columns=["doc_id", "n_bytes", "removed", "kept"])

    return _with_text(texts, covers, "left").select("doc_id", "text", "firsts", "lasts").mapInPandas(
        cut, f"doc_id {dict(texts.dtypes)['doc_id']}, n_bytes long, removed array<array<long>>, kept binary")


def merged(firsts: np.ndarray, lasts: np.ndarray, length: int) -> list[list[int]]:
    """Maximal runs of bytes covered by the windows that start between each first and last."""
    order = np.argsort(firsts, kind="stable")
    starts, ends = np.asarray(firsts)[order], np.maximum.accumulate(np.asarray(lasts)[order]) + length
    new = np.concatenate(([True], starts[1:] > ends[:-1]))
    return np.column_stack((starts[new], ends[np.append(np.flatnonzero(new)[1:] - 1, len(ends) - 1)])).tolist()

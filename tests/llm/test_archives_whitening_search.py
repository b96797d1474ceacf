"""Web archives, whitening and lexical search against plain models of them, with odd rows."""

import base64
import hashlib
import io
import math
import os
import re
import tempfile
from collections import Counter

import numpy as np
import pytest
import zstandard
from conftest import bag
from pyspark.sql import functions as F

from tickwire.llm import lexical_search, queries, web_archive, whitening
from tickwire.llm.spectrum import Spectrum

PAGES = "page_id long, url string, html string, payload string, archive int"


def pages(spark):
    """Made-up pages: copies, empty and null html, odd urls, a page without an id, a page given twice."""
    html = ["<p>one</p>", None, "", "<p>one</p>", "zwei \r\n\r\n WARC/1.1 \x00 ü", "<p>one</p>", "x" * 300_000, "alone", "again", "again"]
    rows = [(7 - k if k != 5 else None, None if k == 2 else f"http://a.example/{k} \r\nü", text, "p", 1) for k, text in enumerate(html)]
    return spark.createDataFrame([*rows, rows[7]], PAGES)


def archived(spark, rows, **options):
    path = tempfile.mkdtemp(prefix="archives-") + "/a"
    web_archive.write_archives(rows, path, **options)
    return path, web_archive.read_archives(spark, path)


@pytest.mark.parametrize("smallest", [0, 8])
def test_archives_give_back_every_page(spark, smallest):
    rows = pages(spark)
    path, back = archived(spark, rows, min_revisit_bytes=smallest, frame_bytes=100, archive_bytes=150)
    payload = [(r.page_id, (r.html or "").encode()) for r in rows.collect()]
    want = []
    for page_id, data in payload:
        first = min((i for i, other in payload if other == data and i is not None), default=None)
        own = first is None or page_id == first or len(data) < smallest
        want.append((page_id, "response" if own else "revisit", None if own else first,
                     base64.b32encode(hashlib.sha1(data).digest()).decode(), len(data), data if own else None))
    got = back.select("page_id", "record_type", "refers_to", "payload_digest", "payload_bytes", "payload").collect()
    assert bag((*r[:5], r[5] and bytes(r[5]) if r[5] is not None else None) for r in got) == bag(want)

    some = back.filter("record_type = 'response' and page_id > 0")
    again = web_archive.fetch_records(spark, path, some.select("archive", "frame", "offset"))
    assert bag(again.select("page_id", "payload").collect()) == bag(some.select("page_id", "payload").collect())


def test_archives_are_plain_zstandard_and_warc(spark):
    path, _ = archived(spark, pages(spark), frame_bytes=1)
    for row in spark.read.format("binaryFile").option("recursiveFileLookup", "true").load(path).collect():
        text = zstandard.ZstdDecompressor().stream_reader(io.BytesIO(row.content), read_across_frames=True).read()
        records = re.findall(rb"WARC/1\.1\r\nWARC-Type: (?:response|revisit)\r\nWARC-Record-ID: <urn:uuid:[0-9a-f-]{36}>\r\n"
                             rb"WARC-Date: \d{4}-\d\d-\d\dT\d\d:\d\d:\d\dZ\r\n", text)
        assert len(records) == len(web_archive.frame_places(row.content))


def test_no_pages_no_records(spark):
    assert archived(spark, pages(spark).limit(0))[1].collect() == []


@pytest.mark.parametrize("width", [1, 3, 12])
def test_merged_spectra_equal_one_decomposition(width):
    rng = np.random.default_rng(width)
    rows = rng.normal(size=(300, width)) * np.arange(1, width + 1) + 1e4
    rows[50:90] = rows[0]
    parts = []
    for start, end in ((0, 5), (5, 6), (6, 200), (200, 300)):
        parts.append(Spectrum(width))
        parts[-1].add(rows[start:end])
    total = Spectrum(width)
    for part in parts:
        total.merge(Spectrum.unpacked(part.packed(), width))
    scatter = 300 * np.cov(rows.T, bias=True).reshape(width, width)
    assert total.count == 300 and np.allclose(total.mean, rows.mean(0))
    assert np.allclose(total.values, np.linalg.eigvalsh(scatter), atol=1e-8 * scatter.max())
    assert np.allclose(total.vectors * total.values @ total.vectors.T, scatter, atol=1e-8 * scatter.max())


def test_whitening_of_odd_vectors(spark):
    rng = np.random.default_rng(2)
    good = rng.normal(size=(200, 4)) @ rng.normal(size=(4, 5))  # five columns, of rank four
    odd = [None, [], [1.0, None, 0.0, 0.0, 0.0], [float("nan")] * 5, [float("inf")] * 5, [1.0, 2.0]]
    table = spark.createDataFrame([(k, row, "w") for k, row in enumerate([*good.tolist(), *odd, good[0].tolist()])],
                                  "vec_id long, embedding array<double>, whitened string").repartition(40)
    vectors = whitening.usable_vectors(table)
    found = whitening.fit_whitening(vectors)
    kept = np.vstack([good, good[:1]])
    values, components = np.linalg.eigh(np.cov(kept.T, bias=True))
    assert found.components.shape == (5, 4) and found.identity_error < 1e-9
    assert np.allclose(found.eigenvalues, values[:0:-1]) and np.isclose(found.total_variance, values.sum())
    assert np.allclose(np.abs((found.components * components[:, :0:-1]).sum(0)), 1)
    rows = np.array([r.whitened for r in found.apply(vectors).orderBy("vec_id").collect()])
    assert np.allclose(np.cov(rows.T, bias=True), np.eye(4)) and np.allclose(rows, (kept - kept.mean(0)) @ found.matrix())
    assert whitening.fit_whitening(vectors.limit(0)) is None
    still = whitening.fit_whitening(vectors.filter("vec_id = 3"))
    assert still.components.shape == (5, 0) and len(still.apply(vectors).collect()) == 201


def test_whitened_embeddings(spark, sf001):
    rows = [r.embedding for r in spark.read.parquet(f"{sf001}/embeddings.parquet").orderBy("vec_id").collect()]
    x = np.floor(1024 * np.array(rows, np.float32).astype(float)).astype(np.int64) + 100_000
    got = queries.whitened_embeddings(spark, sf001).orderBy("vec_id", "component").toPandas()
    values = np.linalg.eigvalsh(np.cov(x.T, bias=True))[::-1]
    assert np.allclose(got.explained.to_numpy().reshape(-1, 8), values[:8] / values.sum()) and got.identity_error.max() < 1e-8
    assert (got.deviation.to_numpy().reshape(-1, 8) == ((len(x) * x - x.sum(0)) ** 2).sum(1)[:, None]).all()


def best_documents(documents, items, keep=20):
    """Scores by the plain formulas, document by document."""
    def split(text):
        return re.findall(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda c: c[0].lower(), text or ""))

    bags = [(doc_id, Counter(split(text))) for doc_id, text in documents]
    n = sum(bool(found) for _, found in bags)
    total = sum(found.total() for _, found in bags)
    df = Counter(term for _, found in bags for term in found)
    want = []
    for item_id, text in items:
        scored = []
        for doc_id, found in bags:
            m = 75 + 25 * found.total() * n // total
            score = sum(math.floor(1000 * math.log((2 * n + 2) / (2 * df[t] + 1))) * (10**9 * found[t] // (1000 * found[t] + 12 * m))
                        for t in split(text) if found[t])
            if score > 0:
                scored.append((-score, doc_id is None, doc_id))
        want += [(item_id, rank, doc_id, -score) for rank, (score, _, doc_id) in enumerate(sorted(scored)[:keep], 1)]
    return want


def test_search_equals_plain_scoring(spark):
    rng = np.random.default_rng(4)
    words = ["Alpha", "beta", "GAMMA", "ß", "İ", "x1", "the", "the", "the", "日本語", "e\u0301"]
    texts = [" ".join(rng.choice(words, rng.integers(1, 30))) for _ in range(60)]
    documents = [(90 - k, text) for k, text in enumerate([*texts, *[texts[0]] * 45, None, "", "!?", "the " * 50_000])] + [(None, texts[3])]
    items = [(1, "alpha, the BETA beta"), (2, "日本語 ß"), (3, "nowhere"), (4, None), (5, "İ é x1 e\u0301"), (None, "gamma")]
    table = spark.createDataFrame([(*d, 0) for d in documents], "doc_id long, text string, score int").repartition(5)
    wanted = spark.createDataFrame([*items, items[0]], "item_id long, text string")
    for size in (16 << 20, 20):
        assert bag(lexical_search.search(table, wanted, block_bytes=size).collect()) == bag(best_documents(documents, items))
    assert lexical_search.search(table.limit(0), wanted).collect() == lexical_search.search(table, wanted.limit(0)).collect() == []


def test_search_of_all_benchmark_items(spark, sf001):
    documents, items = ([tuple(r) for r in spark.read.parquet(f"{sf001}/{table}.parquet").select(key, "text").collect()]
                        for table, key in (("documents", "doc_id"), ("benchmark", "item_id")))
    assert bag(queries.benchmark_search(spark, sf001).collect()) == bag(best_documents(documents, items))

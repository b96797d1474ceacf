"""Streaming jobs: stream equals batch, exactly-once sinks and restarts."""

import collections
import datetime as dt
import json
import os
import tempfile

import model
import pytest
from conftest import bag
from pyspark.sql import functions as F
from pyspark.errors import StreamingQueryException

from tickwire.plans import flows as FL
from tickwire.plans import pipelines as P
from tickwire.plans import reports as R
from tickwire.schemas import TOPIC_RECORD
from tickwire.sinks.cells import CellTable
from tickwire.sinks.keyed import KeyedTable
from tickwire.sinks.tables import writer_id
from tickwire.sinks.text_log import read_text_log
from tickwire.sources import read_topic
from tickwire.sources.tables import stream_dir
from tickwire.streaming.runner import run_pipeline


@pytest.fixture(params=["sf0.001", "odd"])
def small(request):
    from conftest import data_root
    return os.path.join(data_root(), request.param)


def test_keyed_table_stream_equals_model(spark, small):
    assert bag(FL.quotes_to_keyed_table(spark, small).collect()) == bag(model.keyed_rows(small).values())


def test_full_replay_converges(spark, small):
    assert bag(FL.keyed_table_full_replay(spark, small).collect()) == bag(model.keyed_rows(small).values())


def test_rebuild_from_archive(spark, small):
    assert bag(FL.rebuild_keyed_from_archive(spark, small).collect()) == bag(model.keyed_rows(small).values())


def test_upsert_stored_quotes(spark, small):
    stored = {r["row_key"]: tuple(r[c] for c in ["row_key", *model.QUOTE_FIELDS]) for r in model.rows(small, "stored_quotes")}
    stored.update(model.keyed_rows(small))
    assert bag(FL.upsert_stored_quotes(spark, small).collect()) == bag(stored.values())


def cells_model(folder):
    best = {}
    for p in model.projected(folder):
        for f in model.QUOTE_FIELDS:
            if p[f] is None:
                continue
            k = (p["row_key"], "cf1", f)
            if k not in best or model.arrival(p) > best[k][0]:
                best[k] = (model.arrival(p), p[f])
    return {k: v[1] for k, v in best.items()}


def test_cell_table_and_merge(spark, small):
    exp = cells_model(small)
    assert bag(FL.quotes_to_cell_table(spark, small).collect()) == bag((*k, v) for k, v in exp.items())
    merged = bag(FL.merge_log_into_cells(spark, small).collect())
    assert merged == bag(R.merge_log_into_cells_batch(spark, small).collect())


def test_documents_and_quarantine(spark, small):
    ms = model.messages(small)
    assert bag(FL.quotes_to_documents(spark, small).collect()) == bag((model.doc_id(m), m["value"]) for m in ms)
    assert bag(FL.documents_console_fan_out(spark, small).collect()) == bag((model.doc_id(m), m["value"]) for m in ms)
    assert bag(FL.quarantine_rejects(spark, small).collect()) == bag(
        (m["topic"], m["partition_id"], m["log_offset"], m["value"], m["reason"]) for m in ms if m["reason"])
    assert bag(FL.quotes_to_console(spark, small).collect()) == bag(("Received: " + m["value"],) for m in ms)


def log_lines(ms):
    out = []
    for m in ms:
        bucket = m["log_time"].astimezone(dt.timezone.utc).strftime("%Y-%m-%d--%H")
        text = m["value"].replace("\r\n", "\n").replace("\r", "\n")
        parts = text.split("\n")
        if text.endswith("\n"):
            parts = parts[:-1]
        out.extend((p, bucket) for p in parts)
    return bag(out)


def test_text_log_and_archive_fan_out(spark, small):
    ms = model.messages(small)
    assert bag(FL.quotes_to_text_log(spark, small).collect()) == log_lines(ms)
    run = tempfile.mkdtemp(prefix="tickwire-fanout-")
    docs = P.run_archive_fan_out(spark, read_topic(spark, small, topics=None, streaming=True),
                                 f"{run}/docs", f"{run}/log", f"{run}/cp")
    assert bag(docs.read().collect()) == bag((model.doc_id(m), m["value"]) for m in ms)
    assert bag(read_text_log(spark, f"{run}/log", batched=True).collect()) == log_lines(ms)
    assert os.path.isdir(f"{run}/log") and all(d.startswith("bucket=") for d in os.listdir(f"{run}/log") if not d.startswith("_"))


def test_restart_replay_and_crash_change_nothing(spark, sf001):
    """Land a topic in two parts, stop after the first, crash once after
    writing the second batch, and restart: the table equals one clean run."""
    run = tempfile.mkdtemp(prefix="tickwire-restart-")
    landing, cp = f"{run}/landing", f"{run}/cp"
    records = read_topic(spark, sf001, topics=None)
    records.where("log_offset < 300").write.parquet(landing, mode="append")
    table = KeyedTable(spark, f"{run}/keyed")
    table.ensure()
    w = writer_id(cp)
    sink = P.judged(P.both(P.quarantine_sink(spark, f"{run}/q", w), P.keyed_sink(table, w)))
    seen = []

    def counting(df, batch_id):
        seen.append((batch_id, df.count()))
        sink(df, batch_id)

    run_pipeline(stream_dir(spark, landing, TOPIC_RECORD), counting, cp)
    records.where("log_offset >= 300").write.parquet(landing, mode="append")

    def crashing(df, batch_id):
        counting(df, batch_id)
        raise RuntimeError("made-up crash after the write, before the commit")

    with pytest.raises(StreamingQueryException):
        run_pipeline(stream_dir(spark, landing, TOPIC_RECORD), crashing, cp)
    run_pipeline(stream_dir(spark, landing, TOPIC_RECORD), counting, cp)
    assert [b for b, _ in seen] == [0, 1, 1]
    assert seen[1][1] == seen[2][1]
    assert sum(n for _, n in seen[:2]) == records.count()
    assert bag(table.read().collect()) == bag(model.keyed_rows(sf001).values())
    run_pipeline(stream_dir(spark, landing, TOPIC_RECORD), counting, cp)
    assert len(seen) == 3


def test_feed_to_topic_and_keyed(spark, small):
    from test_routing import kept_frames
    kept = kept_frames(small)
    got = FL.feed_to_topic(spark, small).collect()
    assert sorted(r.log_offset for r in got) == list(range(len(kept)))
    assert {r.value for r in got} == {json.dumps(o, sort_keys=True, separators=(",", ":"), ensure_ascii=False) for _, o in kept}
    best = {}
    for fid, o in kept:
        reason, _ = model.judge(json.dumps(o))
        if reason is None:
            best[o.get("time_exchange", "default_row_key")] = o
    exp = bag(tuple([k] + [model.project(o)[f] for f in model.QUOTE_FIELDS]) for k, o in best.items())
    assert bag(FL.feed_to_keyed_table(spark, small).collect()) == exp


def test_mirror_topic(spark, small):
    got = FL.mirror_topic(spark, small, target="copy").collect()
    ms = model.messages(small)
    parts = collections.defaultdict(list)
    for m in ms:
        parts[m["partition_id"]].append(m)
    exp = []
    for p, lst in parts.items():
        lst.sort(key=lambda m: (m["topic"], m["log_offset"]))
        exp.extend(("copy", p, i, None, m["value"]) for i, m in enumerate(lst))
    assert bag(got) == bag(exp)


def test_symbol_frequencies_and_store_fan_out(spark, small):
    c = collections.Counter(p["obj"]["symbol_id"] for p in model.projected(small) if isinstance(p["obj"].get("symbol_id"), str))
    n = sum(c.values())
    got = {r.symbol_id: r.messages for r in FL.approx_symbol_frequencies(spark, small).collect()}
    assert {s for s, k in c.items() if k >= 0.01 * n} <= set(got)
    assert all(c[s] >= 0.005 * n and abs(got[s] - c[s]) <= 0.001 * n for s in got)
    counts = {r.store: r.rows for r in FL.store_fan_out(spark, small).collect()}
    assert counts["keyed"] == len(model.keyed_rows(small))
    assert counts["documents"] == len(model.messages(small))
    assert counts["cells"] == len(cells_model(small))


def test_compaction_keeps_rows(spark, sf001):
    run = tempfile.mkdtemp(prefix="tickwire-compact-")
    table = P.run_keyed_table(spark, read_topic(spark, sf001, topics=None, streaming=True),
                              f"{run}/keyed", f"{run}/q", f"{run}/cp")
    compacted = table.compact(f"{run}/keyed2")
    assert bag(compacted.read().collect()) == bag(table.read().collect())
    cells = P.run_cell_table(spark, read_topic(spark, sf001, topics=None, streaming=True), f"{run}/cells", f"{run}/cp2")
    assert bag(cells.compact(f"{run}/cells2").read().collect()) == bag(cells.read().collect())


def test_keyed_stream_over_files_landing_out_of_order(spark, sf001):
    """Four files land newest-first and are read one per batch; the table
    still keeps, per key, the message with the greatest log position."""
    run = tempfile.mkdtemp(prefix="tickwire-order-")
    records = read_topic(spark, sf001, topics=None)
    top = records.agg(F.max("log_offset")).first()[0] + 1
    bounds = [top * i // 4 for i in range(5)]
    for lo, hi in reversed(list(zip(bounds, bounds[1:]))):
        records.where((F.col("log_offset") >= lo) & (F.col("log_offset") < hi)).coalesce(1) \
            .write.parquet(f"{run}/landing", mode="append")
    stream = stream_dir(spark, f"{run}/landing", TOPIC_RECORD, max_files_per_trigger=1)
    batches = []
    table = KeyedTable(spark, f"{run}/keyed")
    table.ensure()
    w = writer_id(f"{run}/cp")
    sink = P.judged(P.keyed_sink(table, w))

    def counting(df, batch_id):
        batches.append(batch_id)
        sink(df, batch_id)

    run_pipeline(stream, counting, f"{run}/cp")
    assert len(batches) == 4
    assert bag(table.read().collect()) == bag(model.keyed_rows(sf001).values())


@pytest.fixture(scope="module")
def part_files(spark, sf001):
    """The same tables, each as a folder of eight part files."""
    folder = tempfile.mkdtemp(prefix="tickwire-parts-")
    for table in ("quote_log", "feed_frames"):
        spark.read.parquet(f"{sf001}/{table}.parquet").repartition(8).write.parquet(f"{folder}/{table}.parquet")
    return folder


@pytest.mark.parametrize("job", ["quotes_to_keyed_table", "mirror_topic", "feed_to_topic", "quotes_to_cell_table",
                                 "quotes_to_documents", "messages_per_minute", "feed_to_keyed_table"])
def test_folder_tables_stream_like_single_files(spark, sf001, part_files, job):
    whole = bag(getattr(FL, job)(spark, sf001).collect())
    assert whole
    assert bag(getattr(FL, job)(spark, part_files).collect()) == whole
    assert bag(getattr(FL, job)(spark, part_files, batch_files=3).collect()) == whole


def test_later_write_with_lower_position_loses_after_compaction(spark):
    run = tempfile.mkdtemp(prefix="tickwire-positions-")

    def quote(price, offset):
        row = ("k", price, "", "", "", "s", "1", "quote", offset, 0, "t")
        return spark.createDataFrame([row], "row_key string, ask_price string, ask_size string, bid_price string, "
                                     "bid_size string, symbol_id string, sequence string, type string, "
                                     "log_offset long, partition_id int, topic string")

    for table, write, read in (
            (KeyedTable(spark, f"{run}/keyed"), "upsert_batch", lambda t: t.read().first().ask_price),
            (CellTable(spark, f"{run}/cells"), "put_rows", lambda t: t.read().where("qualifier = 'ask_price'").first().value)):
        table.ensure()
        getattr(table, write)(quote("1", 10), "a", 0)
        for target in (table.compact(table.path + "-compacted"), table):
            getattr(target, write)(quote("2", 5), "b", 0)
            assert read(target) == "1"


def test_keyed_pipeline_error_modes(spark, sf001):
    run = tempfile.mkdtemp(prefix="tickwire-modes-")
    stream = read_topic(spark, sf001, topics=None, streaming=True)
    with pytest.raises(StreamingQueryException, match="rejected"):
        P.run_keyed_table(spark, stream, f"{run}/a", None, f"{run}/cpa", on_error="fail")
    assert KeyedTable(spark, f"{run}/a").read().count() == 0
    skipped = P.run_keyed_table(spark, read_topic(spark, sf001, topics=None, streaming=True),
                                f"{run}/b", None, f"{run}/cpb", on_error="skip")
    assert bag(skipped.read().collect()) == bag(model.keyed_rows(sf001).values())


def test_fan_out_feeds_every_sink_the_same_batch(spark, sf001):
    run = tempfile.mkdtemp(prefix="tickwire-fan-")
    seen = {"a": [], "b": []}

    def sink_a(df, batch_id):
        seen["a"].append((batch_id, df.count()))

    def sink_b(df, batch_id):
        seen["b"].append((batch_id, df.count()))

    run_pipeline(read_topic(spark, sf001, topics=None, streaming=True), [sink_a, sink_b], f"{run}/cp")
    assert seen["a"] == seen["b"] and sum(n for _, n in seen["a"]) == read_topic(spark, sf001, topics=None).count()


def test_ensure_table_creates_once_and_registers(spark):
    from tickwire.schemas import KEYED_ROW
    from tickwire.sinks.tables import ensure_table
    run = tempfile.mkdtemp(prefix="tickwire-ensure-")
    path = f"{run}/quotes"
    first = ensure_table(spark, path, KEYED_ROW, name="tickwire_test_db.keyed_quotes", database_location=f"{run}/db")
    assert first.count() == 0 and first.schema == KEYED_ROW
    spark.createDataFrame([("k", "1", "", "", "", None, "", "quote")], KEYED_ROW).write.mode("append").parquet(path)
    again = ensure_table(spark, path, KEYED_ROW, name="tickwire_test_db.keyed_quotes", database_location=f"{run}/db")
    assert again.count() == 1
    assert spark.catalog.tableExists("tickwire_test_db.keyed_quotes")
    spark.catalog.refreshTable("tickwire_test_db.keyed_quotes")
    assert spark.table("tickwire_test_db.keyed_quotes").count() == 1

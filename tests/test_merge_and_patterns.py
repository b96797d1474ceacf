"""Merged topics and flash drops against plain loops."""

import json
import random
import tempfile

import model
import numpy as np
import pytest
from conftest import bag
from test_quotes import order, usable_quotes

from tickwire.operators import patterns
from tickwire.operators.quotes import timed_quotes
from tickwire.plans import flows as FL
from tickwire.plans import pipelines as P
from tickwire.plans import reports as R
from tickwire.schemas import TOPIC_RECORD
from tickwire.sources.tables import stream_dir


def same(value):
    """A form in which values are equal as messages are."""
    if isinstance(value, dict):
        return "object", frozenset((k, same(v)) for k, v in value.items())
    if isinstance(value, list):
        return "array", tuple(map(same, value))
    if model.is_num(value):
        try:
            return "number", repr(float(value) + 0.0)
        except OverflowError:
            return "number", "inf"
    return type(value).__name__, value


@pytest.mark.parametrize("without", [(), ("time_relay", "sequence")])
def test_merge_producer_topics(spark, folder, without):
    first = {}
    for m in model.messages(folder):
        if m["reason"] is None:
            place = (m["log_time"], m["topic"], m["partition_id"], m["log_offset"])
            obj = {k: v for k, v in m["obj"].items() if k not in without}
            key = same(obj) if "time_exchange" in obj else place
            first[key] = min(first.get(key, (place, m["value"])), (place, m["value"]))
    got = FL.merge_producer_topics(spark, folder, ignore_fields=without).collect()
    assert bag(got) == bag((*place[1:], value) for place, value in first.values())


def test_merge_across_batches_and_restarts(spark):
    """Made-up messages: the second batch spells those of the first in another way."""
    run, at = tempfile.mkdtemp(prefix="merge-"), "2026-03-02T10:15:0%d.0000000Z"
    one = [{"time_exchange": at % k, "price": 1.0, "deep": {"b": [1, 2.50], "a": None}} for k in range(4)]
    two = [{"deep": {"a": None, "b": [1.0, 2.5]}, "price": 1, "time_exchange": at % k} for k in range(2, 6)]
    for topic, messages in (("a", one), ("b", two)):
        rows = [(topic, 0, k, None, None, bytearray(json.dumps(m).encode())) for k, m in enumerate([*messages, {"type": "heartbeat"}])]
        records = spark.createDataFrame(rows, TOPIC_RECORD).selectExpr("topic", "partition_id", "log_offset", "timestamp_seconds(log_offset) AS log_time",
                                                                      "msg_key", "payload")
        records.coalesce(1).write.mode("append").parquet(f"{run}/landing")
        P.run_topic_merge(stream_dir(spark, f"{run}/landing", TOPIC_RECORD), f"{run}/topic", f"{run}/checkpoint", "all")
    got = spark.read.parquet(f"{run}/topic").select("source_topic", "source_offset").collect()
    assert bag(got) == [("a", k) for k in range(5)] + [("b", k) for k in (2, 3, 4)]


def drops(line, min_drop, max_time):
    """(start, end, lowest) in a list of (time, mid), by trying each start in turn."""
    k = 0
    while k < len(line):
        at, mid = line[k]
        bottom = next((j for j in range(k + 1, len(line)) if line[j][1] <= (1 - min_drop) * mid), None) if mid > 0 else None
        end = bottom and next((j for j in range(bottom + 1, len(line)) if line[j][1] >= mid), None)
        if end and line[end][0] - at <= max_time:
            yield k, end, min(m for _, m in line[k:end])
            k = end
        else:
            k += 1


@pytest.mark.parametrize("min_drop, hours", [(0.002, 1), (0.0005, 5)])
def test_flash_drops(spark, folder, min_drop, hours):
    lines, want = {}, []
    for q in sorted(usable_quotes(folder), key=order):
        lines.setdefault(q["sym"], []).append(q)
    for symbol, line in lines.items():
        mids = [(q["t"].timestamp(), (float(q["obj"]["ask_price"]) + float(q["obj"]["bid_price"])) / 2) for q in line]
        for start, end, low in drops(mids, min_drop, 3600 * hours):
            q = line[start]
            want.append((symbol, q["topic"], q["partition_id"], q["log_offset"], mids[start][0], mids[end][0], mids[start][1], low))
    got = R.flash_drops(spark, folder, min_drop, 3600 * hours).collect()
    assert want and bag((*r[:4], r[4].timestamp(), r[5].timestamp(), *r[6:]) for r in got) == bag(want)


def test_no_quotes_no_drops(spark, sf001):
    assert patterns.flash_drops(timed_quotes(R.judged_messages(spark, sf001)).limit(0)).collect() == []


def test_drops_of_a_restless_line_in_short_stretches(spark):
    rng = random.Random(6)
    times = np.cumsum([rng.randint(0, 3) for _ in range(3000)]).tolist()
    mids = [100 + rng.choice([-2.0, -1.0, 0.0, 0.5, 1.0, 3.0]) for _ in times]
    rows = [("t", 0, k, "s", at, mid) for k, (at, mid) in enumerate(zip(times, mids))]
    quotes = spark.createDataFrame(rows, "topic string, partition_id int, log_offset long, symbol_id string, at long, bid double").selectExpr(
        "topic", "partition_id", "log_offset", "symbol_id", "timestamp_seconds(at) AS instant", "bid", "bid AS ask")
    want = [(start, low) for start, _, low in drops(list(zip(times, mids)), 0.01, 10)]
    got = patterns.flash_drops(quotes, 0.01, 10, chunk_rows=100).select("log_offset", "low_mid").collect()
    assert len(want) > 300 and bag(got) == bag(want)

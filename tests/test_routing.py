"""Routing to subscriptions and feed-frame jobs against plain-Python models."""

import collections
import json

import model
from conftest import bag
from pyspark.sql import functions as F

from tickwire.operators import routing
from tickwire.plans import reports as R


def routes_model(folder):
    subs = model.rows(folder, "subscriptions")
    out = {}
    for p in model.projected(folder):
        t, s = p["obj"].get("type"), p["obj"].get("symbol_id")
        for sub in subs:
            hb = t == "heartbeat" and sub["heartbeat"] is True
            data = (isinstance(t, str) and isinstance(s, str) and t in (sub["data_types"] or [])
                    and any(a is not None and s.endswith("_" + a.replace("/", "_")) for a in (sub["asset_ids"] or [])))
            if hb or data:
                out[(p["topic"], p["partition_id"], p["log_offset"], sub["subscription_id"])] = "heartbeat" if hb else "data"
    return out


def test_route_by_subscription(spark, folder):
    exp = routes_model(folder)
    assert bag(R.route_by_subscription(spark, folder).collect()) == bag((*k, v) for k, v in exp.items())
    cov = collections.Counter((k[3], v) for k, v in exp.items())
    want = bag((s["subscription_id"], s["client_name"], cov[(s["subscription_id"], "heartbeat")],
                cov[(s["subscription_id"], "data")]) for s in model.rows(folder, "subscriptions"))
    assert bag(R.subscription_coverage(spark, folder).collect()) == want


def test_salted_path_equals_broadcast_path(spark, sf01):
    from tickwire.operators.joins import join_dimension
    big = spark.range(2000).select((F.col("id") % 3).alias("k"), "id")
    small = spark.createDataFrame([(0, "a"), (1, "b"), (1, "c")], "k long, v string")
    a = join_dimension(big, small, ["k"], max_broadcast_rows=10)
    b = join_dimension(big, small, ["k"], max_broadcast_rows=0, salt=4)
    assert bag(a.select("k", "id", "v").collect()) == bag(b.select("k", "id", "v").collect())
    per_key = collections.Counter(i % 3 for i in range(2000))
    assert a.count() == per_key[0] + 2 * per_key[1]


def test_symbol_suffixes(spark):
    # Symbol ids made up for the test.
    df = spark.createDataFrame([("A_SPOT_BTC_USD",), ("X_",), ("plain",), (None,)], "s string")
    got = [r[0] for r in df.select(routing.symbol_suffixes(F.col("s"))).collect()]
    assert got == [["SPOT_BTC_USD", "BTC_USD", "USD"], [""], None, None]


def test_frames_and_connection_summary(spark, folder):
    frames = model.rows(folder, "feed_frames")
    by_id = {f["frame_id"]: f for f in frames}
    got = R.read_frames(spark, folder).collect()
    assert sorted(r.frame_id for r in got) == sorted(by_id)
    assert all(r.frame == by_id[r.frame_id]["frame"] and r.connection_id == by_id[r.frame_id]["connection_id"]
               for r in got)
    summary = {r.connection_id: r for r in R.connection_summary(spark, folder).collect()}
    conns = collections.defaultdict(list)
    for f in frames:
        conns[f["connection_id"]].append(f)
    for c, fs in conns.items():
        distinct = {f["frame_id"]: f for f in fs}
        r = summary[c]
        judged = [model.judge(f["frame"]) for f in distinct.values()]
        assert (r.n_rows, r.frames, r.copies) == (len(fs), len(distinct), len(fs) - len(distinct))
        assert r.malformed == sum(j[0] == "malformed" for j in judged)
        assert r.heartbeats == sum(isinstance(j[1], dict) and j[1].get("type") == "heartbeat" for j in judged)


def kept_frames(folder):
    by_id = {f["frame_id"]: f for f in model.rows(folder, "feed_frames")}
    kept = []
    for fid in sorted(by_id):
        o = model.loads(by_id[fid]["frame"])
        if not isinstance(o, dict):
            continue
        t, s = o.get("type"), o.get("symbol_id")
        if t == "heartbeat" or (t == "quote" and isinstance(s, str) and s.endswith("_BTC_USD")):
            kept.append((fid, o))
    return kept

"""Market and stream-health reports against plain-Python models."""

import collections
import datetime as dt
import math

import model
from conftest import bag
from pyspark.sql import functions as F

from tickwire.operators import analytics as A
from tickwire.operators import keyed as K
from tickwire.operators import messages as M
from tickwire.operators import offsets
from tickwire.operators.sequence import positions
from tickwire.plans import reports as R

EPOCH = dt.datetime(1970, 1, 1, tzinfo=dt.timezone.utc)


def quotes(folder, finite=True):
    out = []
    for p in model.projected(folder):
        o = p["obj"]
        a, b = o.get("ask_price"), o.get("bid_price")
        ok = model.finite(a) and model.finite(b) if finite else (
            model.is_num(a) and model.is_num(b) and not math.isnan(a) and not math.isnan(b))
        if o.get("type") == "quote" and isinstance(o.get("symbol_id"), str) and ok:
            out.append({**p, "sym": o["symbol_id"], "ask": float(a), "bid": float(b)})
    return out


def floor(ts, seconds):
    s = int((ts - EPOCH).total_seconds() * 1_000_000) // (seconds * 1_000_000) * seconds
    return (EPOCH + dt.timedelta(seconds=s)).replace(tzinfo=None)


def naive(ts):
    return ts.astimezone(dt.timezone.utc).replace(tzinfo=None)


def test_top_symbols(spark, folder):
    c = collections.Counter(p["obj"]["symbol_id"] for p in model.projected(folder)
                            if p["obj"].get("type") == "quote" and isinstance(p["obj"].get("symbol_id"), str))
    ranked = sorted(c.items(), key=lambda kv: (-kv[1], kv[0]))[:10]
    assert [tuple(r) for r in R.top_symbols(spark, folder).collect()] == [(i + 1, s, n) for i, (s, n) in enumerate(ranked)]


def test_latest_quote_per_symbol(spark, folder):
    best = {}
    for q in quotes(folder):
        if q["sym"] not in best or model.arrival(q) > model.arrival(best[q["sym"]]):
            best[q["sym"]] = q
    exp = bag((s, q["row_key"], q["ask"], q["bid"], (q["ask"] + q["bid"]) / 2, q["ask"] - q["bid"]) for s, q in best.items())
    assert bag(R.latest_quote_per_symbol(spark, folder).collect()) == exp


def test_minute_bars(spark, folder):
    groups = collections.defaultdict(list)
    for q in quotes(folder):
        t = model.instant(q["row_key"])
        if t is not None:
            groups[(q["sym"], floor(t, 60))].append(((t, q["log_offset"], q["partition_id"], q["topic"]), (q["ask"] + q["bid"]) / 2))
    exp = []
    for (s, m), v in groups.items():
        v.sort()
        mids = [x[1] for x in v]
        exp.append((s, m, mids[0], max(mids), min(mids), mids[-1], len(v)))
    got = [(r.symbol_id, naive(r.minute) if r.minute.tzinfo else r.minute, r.open, r.high, r.low, r.close, r.quotes)
           for r in R.quote_minute_bars(spark, folder).collect()]
    assert bag(got) == bag(exp)


def test_spread_by_hour_and_crossed(spark, folder):
    groups = collections.defaultdict(list)
    for q in quotes(folder):
        groups[(q["sym"], floor(q["log_time"], 3600))].append(q["ask"] - q["bid"])
    got = {(r.symbol_id, r.hour): r for r in R.spread_by_hour(spark, folder).collect()}
    assert set(got) == set(groups)
    for k, v in groups.items():
        r = got[k]
        assert (r.quotes, r.min_spread, r.max_spread, r.crossed) == (len(v), min(v), max(v), sum(x <= 0 for x in v))
        assert math.isclose(r.avg_spread, sum(v) / len(v), rel_tol=1e-9, abs_tol=1e-9)
    exp = bag((q["topic"], q["partition_id"], q["log_offset"], q["sym"], q["ask"], q["bid"], q["ask"] - q["bid"])
              for q in quotes(folder, finite=False) if q["bid"] >= q["ask"])
    assert bag(R.crossed_quotes(spark, folder).collect()) == exp


def test_key_collisions(spark, folder):
    by_key = collections.defaultdict(list)
    for p in model.projected(folder):
        by_key[p["row_key"]].append(p)
    exp = []
    for k, ps in by_key.items():
        syms = {p["symbol_id"] for p in ps if p["symbol_id"] is not None}
        if len(syms) >= 2:
            exp.append((k, len(ps), len(syms), max(ps, key=model.arrival)["symbol_id"]))
    assert bag(R.key_collisions(spark, folder).collect()) == bag(exp)


def ordered_partitions(items):
    groups = collections.defaultdict(list)
    for p in items:
        groups[(p["topic"], p["partition_id"])].append(p)
    for v in groups.values():
        v.sort(key=lambda p: p["log_offset"])
    return groups


def test_late_messages(spark, folder):
    exp = []
    for ps in ordered_partitions(model.projected(folder)).values():
        top = None
        for p in ps:
            t = model.instant(p["row_key"])
            if t is None:
                continue
            if top is not None and (top - t) > dt.timedelta(seconds=5):
                exp.append((p["topic"], p["partition_id"], p["log_offset"], p["row_key"], (top - t) // dt.timedelta(microseconds=1)))
            top = t if top is None else max(top, t)
    assert bag(R.late_messages(spark, folder).collect()) == bag(exp)


def test_sequence_regressions(spark, folder):
    items = [p for p in model.projected(folder)
             if isinstance(p["obj"].get("sequence"), int) and not isinstance(p["obj"]["sequence"], bool)
             and isinstance(p["obj"].get("symbol_id"), str)]
    groups = collections.defaultdict(list)
    for p in items:
        groups[(p["topic"], p["partition_id"], p["obj"]["symbol_id"])].append(p)
    exp = []
    for ps in groups.values():
        ps.sort(key=lambda p: p["log_offset"])
        top = None
        for p in ps:
            s = p["obj"]["sequence"]
            if top is not None and s <= top:
                exp.append((p["topic"], p["partition_id"], p["log_offset"], p["obj"]["symbol_id"], str(s), str(top)))
            top = s if top is None else max(top, s)
    assert bag(R.sequence_regressions(spark, folder).collect()) == bag(exp)


def test_heartbeat_gaps(spark, folder):
    exp = []
    hbs = [p for p in model.projected(folder) if p["obj"].get("type") == "heartbeat"]
    for ps in ordered_partitions(hbs).values():
        for a, b in zip(ps, ps[1:]):
            gap = (b["log_time"] - a["log_time"]) / dt.timedelta(seconds=1)
            if gap > 60:
                exp.append((a["topic"], a["partition_id"], a["log_offset"], b["log_offset"], gap))
    got = R.heartbeat_gaps(spark, folder).collect()
    assert [r[:4] for r in bag(got)] == [e[:4] for e in bag(exp)]
    assert all(math.isclose(g[4], e[4]) for g, e in zip(bag(got), bag(exp)))


def test_chunked_sequence_helpers_equal_plain_windows(spark, sf01):
    inspected = R.inspected_messages(spark, sf01)
    proj = M.project_quotes(inspected, keep=("log_time",))
    for small, big in [(A.late_messages(proj, chunk_rows=64), A.late_messages(proj, chunk_rows=1 << 40)),
                       (A.sequence_regressions(inspected, chunk_rows=50), A.sequence_regressions(inspected, chunk_rows=1 << 40)),
                       (A.heartbeat_gaps(inspected, chunk_rows=100), A.heartbeat_gaps(inspected, chunk_rows=1 << 40))]:
        assert bag(small.collect()) == bag(big.collect())
    reqs = R.lookup_keys(spark, sf01)
    assert bag(K.lookup_as_of_request(proj, reqs, chunk_rows=5).collect()) == \
        bag(K.lookup_as_of_request(proj, reqs, chunk_rows=1 << 40).collect())
    pos = positions(proj, ["partition_id"], ["topic", "log_offset"], "rank",
                    F.struct("topic", (F.col("log_offset") / 97).cast("long")))
    rows = pos.select("partition_id", "topic", "log_offset", "rank").collect()
    expected = {}
    for part in {r.partition_id for r in rows}:
        ordered = sorted((r.topic, r.log_offset) for r in rows if r.partition_id == part)
        expected.update({(part, t, o): i for i, (t, o) in enumerate(ordered)})
    assert all(expected[(r.partition_id, r.topic, r.log_offset)] == r.rank for r in rows)


def test_approximate_reports_within_bounds(spark, folder):
    got = {r.topic: r.distinct_keys for r in R.approx_distinct_row_keys(spark, folder).collect()}
    exact = collections.defaultdict(set)
    for p in model.projected(folder):
        exact[p["topic"]].add(p["row_key"])
    assert set(got) == set(exact)
    assert all(abs(got[t] - len(v)) <= 0.05 * len(v) for t, v in exact.items())
    lengths = collections.defaultdict(list)
    for r in model.rows(folder, "quote_log"):
        if r["payload"] is not None:
            lengths[r["topic"]].append(len(r["payload"]))
    for r in R.approx_payload_size_quantiles(spark, folder).collect():
        ls = sorted(lengths[r.topic])
        n = len(ls)
        for q, v in ((0.5, r.p50), (0.9, r.p90), (0.99, r.p99)):
            ranks = [i for i, x in enumerate(ls) if x == v]
            assert ranks and min(abs(i + 1 - q * n) for i in ranks) <= 0.01 * n + 1


def test_partition_health(spark, folder):
    parts = collections.defaultdict(list)
    for r in model.rows(folder, "quote_log"):
        parts[(r["topic"], r["partition_id"])].append(r)
    exp = []
    for (t, p), rs in parts.items():
        rs.sort(key=lambda r: r["log_offset"])
        offs = [r["log_offset"] for r in rs]
        steps = sum(b["log_time"] < a["log_time"] for a, b in zip(rs, rs[1:]))
        exp.append((t, p, len(rs), min(offs), max(offs), max(offs) - min(offs) + 1 - len(set(offs)),
                    sum(r["payload"] is None for r in rs), naive(min(r["log_time"] for r in rs)),
                    naive(max(r["log_time"] for r in rs)), steps))
    got = [(r.topic, r.partition_id, r.records, r.first_offset, r.last_offset, r.missing_offsets, r.tombstones,
            r.first_time, r.last_time, r.time_steps_back) for r in R.partition_health(spark, folder).collect()]
    assert bag(got) == bag(exp)
    small = [tuple(r) for r in offsets.partition_health(R.topic_records(spark, folder), chunk_rows=50).collect()]
    assert bag(small) == bag(tuple(r) for r in R.partition_health(spark, folder).collect())


def test_trade_minute_volume(spark, folder):
    groups = collections.defaultdict(list)
    for p in model.projected(folder):
        o = p["obj"]
        if (o.get("type") == "trade" and isinstance(o.get("symbol_id"), str)
                and model.finite(o.get("price")) and model.finite(o.get("size"))):
            t = model.instant(p["row_key"])
            if t is not None:
                groups[(o["symbol_id"], floor(t, 60))].append(
                    ((t, p["log_offset"], p["partition_id"], p["topic"]), float(o["price"]), float(o["size"]),
                     o.get("taker_side")))
    got = {(r.symbol_id, naive(r.minute) if r.minute.tzinfo else r.minute): r
           for r in R.trade_minute_volume(spark, folder).collect()}
    assert set(got) == set(groups)
    for k, v in groups.items():
        v.sort(key=lambda x: x[0])
        r = got[k]
        vol = sum(x[2] for x in v)
        assert r.trades == len(v) and math.isclose(r.volume, vol, abs_tol=1e-9)
        assert (r.vwap is None) if vol == 0 else math.isclose(r.vwap, sum(x[1] * x[2] for x in v) / vol, rel_tol=1e-9)
        assert math.isclose(r.buy_volume, sum(x[2] for x in v if x[3] == "BUY"), abs_tol=1e-9)
        assert math.isclose(r.sell_volume, sum(x[2] for x in v if x[3] == "SELL"), abs_tol=1e-9)
        assert (r.first_price, r.last_price) == (v[0][1], v[-1][1])


def test_streamed_distinct_sketch_within_bound(spark, folder):
    from tickwire.plans import flows
    exact = collections.defaultdict(set)
    for p in model.projected(folder):
        exact[p["topic"]].add(p["row_key"])
    got = {r.topic: r.distinct_keys for r in flows.approx_distinct_row_keys_stream(spark, folder).collect()}
    assert set(got) == set(exact)
    assert all(abs(got[t] - len(v)) <= 0.05 * len(v) for t, v in exact.items())

"""Typed quotes, trades with their quote and consolidated best quotes against plain loops over the messages."""

import datetime as dt

import model
from conftest import bag

from tickwire.operators import messages as M
from tickwire.operators import offsets
from tickwire.operators import quotes as Q
from tickwire.operators.sequence import sized_time_chunk
from tickwire.plans import reports as R

MICRO = dt.timedelta(microseconds=1)


def timed(folder, kind):
    return [{**p, "t": model.instant(p["obj"].get("time_exchange")), "sym": p["obj"].get("symbol_id")}
            for p in model.projected(folder) if p["obj"].get("type") == kind]


def usable_quotes(folder):
    return [q for q in timed(folder, "quote") if q["t"] and isinstance(q["sym"], str)
            and model.finite(q["obj"].get("ask_price")) and model.finite(q["obj"].get("bid_price"))]


def order(q):
    return (q["t"], *model.arrival(q))


def test_trades_with_prevailing_quote(spark, folder):
    quotes, want = usable_quotes(folder), []
    for p in timed(folder, "trade"):
        if not (p["t"] and isinstance(p["sym"], str) and model.finite(p["obj"].get("price"))):
            continue
        price = float(p["obj"]["price"])
        best = max((q for q in quotes if q["sym"] == p["sym"] and q["t"] <= p["t"]), key=order, default=None)
        found = (None,) * 4
        if best:
            bid, ask = float(best["obj"]["bid_price"]), float(best["obj"]["ask_price"])
            found = (bid, ask, (p["t"] - best["t"]) // MICRO, 2 * abs(price - (bid + ask) / 2))
        want.append((p["topic"], p["partition_id"], p["log_offset"], p["sym"], price, *found))
    assert any(row[5] is not None for row in want)
    assert bag(R.trades_with_prevailing_quote(spark, folder).collect()) == bag(want)
    small = Q.trades_with_prevailing_quote(R.judged_messages(spark, folder), chunk_rows=7)
    assert bag(small.collect()) == bag(want)


def test_consolidated_best_quotes(spark, folder):
    by_symbol = {}
    for q in usable_quotes(folder):
        if q["sym"].endswith("_BTC_USD"):
            by_symbol.setdefault(q["sym"], []).append(q)
    for age in (300, 90):
        want, minute = [], min(q["t"] for qs in by_symbol.values() for q in qs).replace(second=0, microsecond=0)
        last = max(q["t"] for qs in by_symbol.values() for q in qs) + dt.timedelta(minutes=6)
        pending = {s: sorted(qs, key=order) for s, qs in by_symbol.items()}
        current = {}
        while minute <= last:
            end = minute + dt.timedelta(minutes=1)
            for s, qs in pending.items():
                while qs and qs[0]["t"] < end:
                    current[s] = qs.pop(0)
            now = {s: q["obj"] for s, q in current.items() if end - q["t"] <= dt.timedelta(seconds=age)}
            if now:
                bid = min(now, key=lambda s: (-now[s]["bid_price"], s))
                ask = min(now, key=lambda s: (now[s]["ask_price"], s))
                want.append((minute.timestamp(), len(now), float(now[bid]["bid_price"]), bid, float(now[ask]["ask_price"]), ask))
            minute = end
        got = R.consolidated_best_quotes(spark, folder, max_age_seconds=age)
        assert bag(got.selectExpr("cast(unix_seconds(minute) as double)", "symbols", "best_bid", "bid_symbol",
                                  "best_ask", "ask_symbol").collect()) == bag(want)


def test_typed_quotes(spark, folder):
    want = []
    for q in timed(folder, "quote"):
        o, seq = q["obj"], q["obj"].get("sequence")
        numbers = [float(o[f]) if model.finite(o.get(f)) else None for f in ("ask_price", "ask_size", "bid_price", "bid_size")]
        whole = isinstance(seq, int) and not isinstance(seq, bool) and -2**63 <= seq < 2**63
        want.append((q["topic"], q["partition_id"], q["log_offset"], q["sym"],
                     q["t"] and (q["t"] - dt.datetime(1970, 1, 1, tzinfo=dt.timezone.utc)) // MICRO,
                     q["t"] and str(q["t"].date()), seq if whole else None, *numbers))
    got = Q.typed_quotes(R.judged_messages(spark, folder)).selectExpr(
        *M.POSITION, "symbol_id", "unix_micros(exchange_time)", "cast(exchange_day as string)", "sequence",
        "ask_price", "ask_size", "bid_price", "bid_size")
    assert bag(got.collect()) == bag(want)


def test_chunks_of_a_hot_key_stay_small(spark):
    rows = spark.range(5000).selectExpr("if(id % 10 = 0, 'rare', 'hot') AS k", "timestamp_micros(id * id * 40) AS t")
    chunk = sized_time_chunk(rows, ["k"], "t", max_rows=200)
    assert rows.groupBy("k", chunk).count().agg({"count": "max"}).first()[0] <= 200


def test_committed_offsets_reach_the_scan(spark, sf001):
    records = R.topic_records(spark, sf001)
    commits = spark.createDataFrame(
        [(1, "g", "market-quotes", 0, 40, dt.datetime(2026, 3, 3)), (2, "g", "market-quotes", 0, 30, dt.datetime(2026, 3, 4))],
        "commit_id long, group_id string, topic string, partition_id int, committed_offset long, committed_at timestamp")
    pushed = offsets.resume_from_committed(commits, records, "g")
    plan = pushed._jdf.queryExecution().executedPlan().toString()
    assert "GreaterThanOrEqual(log_off" in plan and "Exchange" not in plan
    joined = offsets.resume_from_committed(commits, records, "g", max_conditions=0)
    want = records.where("topic <> 'market-quotes' OR partition_id <> 0 OR log_offset >= 30").count()
    assert bag(pushed.collect()) == bag(joined.collect()) and pushed.count() == want < records.count()


def test_missing_offsets_and_names_resume_alike_on_both_paths(spark):
    day = dt.datetime(2026, 3, 3)
    commits = spark.createDataFrame(
        [(1, "g", "a", 0, None, day), (2, "g", "a", 1, 2, day), (3, "g", None, 0, 2, day), (4, "g", "a", None, 2, day)],
        "commit_id long, group_id string, topic string, partition_id int, committed_offset long, committed_at timestamp")
    keys = [("a", 0), ("a", 1), ("b", 0), (None, 0), (None, 1), ("a", None)]
    records = spark.createDataFrame([(*key, n, "x") for key in keys for n in (0, 1, 2, None)],
                                    "topic string, partition_id int, log_offset long, payload string")
    want = bag((*key, n, "x") for key in keys for n in (0, 1, 2) if key != ("a", 1) or n == 2)
    for most in (500, 0):
        assert bag(offsets.resume_from_committed(commits, records, "g", max_conditions=most).collect()) == want

"""Crossed venues, volatility, spread and key summaries against plain models of them."""

import collections
import datetime as dt
import math
import os

import model
import pytest
from conftest import bag
from pyspark.sql import functions as F
from test_quotes import order, usable_quotes

from tickwire.config import shared_dir
from tickwire.operators import analytics, prices
from tickwire.operators.quotes import timed_quotes
from tickwire.operators.venues import crossed_venues
from tickwire.plans import reports as R

SECOND = dt.timedelta(seconds=1)


def crossed(quotes, age):
    """Steps through every instant at which any quote begins or ends."""
    last = {(q["sym"], q["t"]): q for q in sorted(quotes, key=order)}
    lines = {}
    for (symbol, t), q in sorted(last.items(), key=lambda item: item[0][1]):
        lines.setdefault(symbol, []).append([t, t + age * SECOND, float(q["obj"]["bid_price"]), float(q["obj"]["ask_price"])])
    for line in lines.values():
        for one, following in zip(line, line[1:]):
            one[1] = min(one[1], following[0])
    for a in lines:
        for b in lines:
            if a == b:
                continue
            edges = sorted({t for line in (lines[a], lines[b]) for one in line for t in one[:2]})
            held, at, stretch = {a: None, b: None}, {a: 0, b: 0}, None
            for edge in edges:
                for s in (a, b):
                    while at[s] < len(lines[s]) and lines[s][at[s]][0] <= edge:
                        held[s], at[s] = lines[s][at[s]], at[s] + 1
                now = [held[s] if held[s] and edge < held[s][1] else None for s in (a, b)]
                gain = now[0][2] - now[1][3] if all(now) else 0
                if gain > 0:
                    stretch = (stretch[0], max(stretch[1], gain)) if stretch else (edge, gain)
                elif stretch:
                    yield a, b, stretch[0].timestamp(), edge.timestamp(), stretch[1]
                    stretch = None


def test_crossed_venues(spark, folder):
    def plain(df):
        return bag((r[0], r[1], r[2].timestamp(), r[3].timestamp(), r[4]) for r in df.collect())

    quotes = [q for q in usable_quotes(folder) if q["sym"].endswith("_BTC_USD")]
    for age in (300, 4000):
        want = bag(crossed(quotes, age))
        assert want and plain(R.crossed_venues(spark, folder, max_age_seconds=age)) == want
    timed = timed_quotes(R.judged_messages(spark, folder))
    assert plain(crossed_venues(timed, max_age_seconds=4000, chunk_rows=5)) == want
    assert crossed_venues(timed.limit(0)).collect() == []


def test_crossed_venues_write_no_row_per_quote_and_venue(spark):
    """30 venues quote every second, each always crossed with every other: 6000 quotes, 174,000 overlaps, 870 stretches."""
    def stored_bytes():
        top = shared_dir(spark).removeprefix("file:")
        return sum(os.path.getsize(os.path.join(at, name)) for at, _, names in os.walk(top) for name in names)

    quotes = spark.range(6000).selectExpr(
        "'topic' AS topic", "0 AS partition_id", "id AS log_offset", "concat('V', id % 30, '_SPOT_BTC_USD') AS symbol_id",
        "timestamp_micros(id div 30 * 1000000 + id % 30 * 10000) AS instant", "2D + id % 30 AS bid", "1D AS ask")
    before = stored_bytes()
    got = {(r[0], r[1]): (r[2].timestamp(), r[3].timestamp(), r[4]) for r in crossed_venues(quotes, chunk_rows=1000).collect()}
    assert stored_bytes() - before < 5_000_000
    assert got == {(f"V{a}_SPOT_BTC_USD", f"V{b}_SPOT_BTC_USD"): (max(a, b) / 100, 499 + min(a, b) / 100, 1 + a)
                   for a in range(30) for b in range(30) if a != b}


@pytest.mark.parametrize("decay", [0.94, 0.0, 0.2, 1.0])
def test_price_volatility(spark, sf01, decay):
    bars = collections.defaultdict(list)
    for r in R.quote_minute_bars(spark, sf01).orderBy("minute").collect():
        if r.close > 0:
            bars[r.symbol_id].append(r)
    want = {}
    for symbol, line in bars.items():
        variance = None
        for before, now in zip(line, line[1:]):
            r = math.log(now.close / before.close)
            variance = r * r if variance is None else decay * variance + (1 - decay) * r * r
            want[symbol, now.minute] = (r, math.sqrt(variance))
    got = {(r.symbol_id, r.minute): (r.log_return, r.volatility) for r in R.price_volatility(spark, sf01, decay).collect()}
    assert got.keys() == want.keys()
    assert all(math.isclose(x, y, rel_tol=1e-9, abs_tol=1e-15) for k in want for x, y in zip(got[k], want[k]))


def test_decayed_sum_over_many_chunks(spark):
    rows = spark.range(3000).selectExpr("'k' AS g", "id AS place", "cast(id % 7 AS double) AS v")
    total, want = 0.0, []
    for k in range(3000):
        total = 0.5 * total + k % 7
        want.append(total)
    got = prices.decayed_sum(rows, "g", "place", F.col("v"), 0.5, "total").orderBy("place").collect()
    assert all(math.isclose(r.total, w) for r, w in zip(got, want, strict=True))


def rank_error(value, share, ordered):
    """How many places the value lies from the wanted rank; equal values hold all their places."""
    assert value in ordered
    wanted, low = share * len(ordered), ordered.index(value)
    return max(0, low - wanted, wanted - (low + ordered.count(value)))


def test_spread_quantiles(spark, folder):
    spreads = collections.defaultdict(list)
    for q in usable_quotes(folder):
        spreads[q["sym"], q["t"].date()].append(float(q["obj"]["ask_price"]) - float(q["obj"]["bid_price"]))
    got = {(r.symbol_id, r.day): r for r in R.spread_quantile_rollup(spark, folder).collect()}
    assert got.keys() == spreads.keys()
    for key, values in spreads.items():
        row = got[key]
        assert row.quotes == len(values)
        for share, value in ((0.5, row.p50), (0.9, row.p90), (0.99, row.p99)):
            assert rank_error(value, share, sorted(values)) <= max(1, 0.02 * len(values))


def test_spread_sketches_stay_small_and_merge_in_any_order(spark):
    quotes = spark.range(200_000).selectExpr("'s' AS symbol_id", "timestamp_seconds(id % 7200) AS instant",
                                             "cast(id * 7919 % 200000 AS double) AS ask", "0D AS bid")
    minutes = prices.spread_sketches(quotes).cache()
    assert minutes.count() == 120 and minutes.agg(F.max(F.length("sketch"))).first()[0] < 20_000
    hours = minutes.groupBy("symbol_id", F.date_trunc("hour", "minute").alias("minute")).agg(F.kll_merge_agg_double("sketch").alias("sketch"))
    for sketches in (minutes, hours):
        row = prices.spread_quantiles(sketches).first()
        assert row.quotes == 200_000
        assert all(abs(value - share * 200_000) <= 4000 for share, value in ((0.5, row.p50), (0.9, row.p90), (0.99, row.p99)))


def test_shared_keys(spark, folder):
    keys = collections.defaultdict(set)
    for p in model.projected(folder):
        keys[p["topic"]].add(p["row_key"])
    (first, a), (second, b) = sorted(keys.items())
    row = R.approx_shared_keys(spark, folder).collect()
    assert [tuple(r)[:2] for r in row] == [(first, second)]
    assert all(abs(x - len(y)) <= 0.03 * len(a | b) for x, y in zip(row[0][2:], (a & b, a - b, b - a)))


def test_topic_summaries_of_large_key_sets(spark):
    """Two topics of 300,000 keys, a third of them shared."""
    keys = spark.range(600_000).selectExpr("if(id < 300000, 'a', 'b') AS topic", "cast(if(id < 300000, id, id - 100000) AS string) AS row_key")
    sets = analytics.row_key_sets(keys).cache()
    assert sets.agg(F.max(F.length("keys"))).first()[0] < 600_000
    shared = analytics.shared_keys(sets).first()
    assert all(abs(x - y) < 15_000 for x, y in zip(shared[2:], (100_000, 200_000, 200_000)))


def test_frequent_symbols_from_merged_summaries(spark):
    """200,000 rare symbols beside three frequent ones, in four batches whose summaries have few counters."""
    symbol = "CASE WHEN id % 10 < 3 THEN 'often' WHEN id % 100 = 3 THEN 'one in a hundred' WHEN id % 400 = 4 THEN 'seldom' ELSE cast(id AS string) END"
    rows = spark.range(400_000).selectExpr("id % 4 AS batch", f"named_struct('reason', cast(null AS string), 'symbol', {symbol}) AS msg")
    parts = [analytics.symbol_frequencies(rows.where(f"batch = {n}"), 8192) for n in range(4)]
    summaries = parts[0].unionByName(parts[1]).unionByName(parts[2]).unionByName(parts[3]).unionByName(
        analytics.symbol_frequencies(rows.limit(0), 8192))
    got = {r.symbol_id: r.messages for r in analytics.frequent_symbols(summaries).collect()}
    assert got.keys() == {"often", "one in a hundred"}
    assert abs(got["often"] - 120_000) <= 400 and abs(got["one in a hundred"] - 4000) <= 400

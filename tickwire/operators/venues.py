"""Crossed venues: when one venue's bid stood above another's ask."""

from __future__ import annotations

import sys

import numpy as np
import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickwire.config import materialize, new_run_dir
from tickwire.functions.columns import log_position
from tickwire.operators.messages import pair_suffix
from tickwire.operators.sequence import DEFAULT_CHUNK_ROWS, previous_value, running_max, sized_time_chunk

# The functions below run in executor Python workers; ship them by value.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# Quotes times symbols that one task compares at a time.
PIECE_LOOKUPS = 1 << 20


def quotes_in_force(quotes: DataFrame, max_age_seconds: float, chunk_rows: int = DEFAULT_CHUNK_ROWS) -> DataFrame:
    """(symbol_id, start, end, bid, ask): each quote until the next one of its symbol, or until it is too old.

    Of quotes with one symbol and instant the last by log position counts.
    """
    last = materialize(quotes.groupBy("symbol_id", "instant").agg(F.max_by(F.struct("bid", "ask"), log_position()).alias("quote"))
                       .withColumn("back", -F.unix_micros("instant")))
    backwards = F.struct(-sized_time_chunk(last, ["symbol_id"], "instant", chunk_rows))
    held = previous_value(last, ["symbol_id"], ["back"], F.col("instant"), "next", backwards)
    age = F.timestamp_micros(F.unix_micros("instant") + round(max_age_seconds * 1_000_000))
    return held.select("symbol_id", F.col("instant").alias("start"), F.least("next", age).alias("end"), "quote.bid", "quote.ask")


def crossed_stretches(quotes: pd.DataFrame) -> pd.DataFrame:
    """Unbroken stretches in which one symbol's bid stood above another's ask: bid_symbol, ask_symbol, start, end, gain.

    Of two overlapping quotes one begins while the other is in force. So each
    quote looks up, at its start, the quote of every other symbol.
    """
    symbol, names = pd.factorize(quotes["symbol_id"])
    order = np.lexsort((quotes["start"], symbol))
    symbol = symbol[order]
    start, end, bid, ask = (quotes[name].to_numpy()[order] for name in ("start", "end", "bid", "ask"))
    bounds = np.searchsorted(symbol, np.arange(len(names) + 1))
    found = []
    for number, (low, high) in enumerate(zip(bounds, bounds[1:])):
        last = low + np.searchsorted(start[low:high], start, side="right") - 1
        one = np.flatnonzero((last >= low) & (symbol != number) & (end[last] > start))
        other = last[one]
        both = start[one], np.minimum(end[one], end[other])
        for bids, asks in ((one, other), (other, one)):
            above = np.flatnonzero(bid[bids] > ask[asks])
            bids, asks = bids[above], asks[above]
            found.append((symbol[bids] * len(names) + symbol[asks], both[0][above], both[1][above], bid[bids] - ask[asks]))
    pair, start, end, gain = map(np.concatenate, zip(*found))
    order = np.lexsort((start, pair))
    pair, start, end, gain = pair[order], start[order], end[order], gain[order]
    # One pair's overlaps don't overlap each other, so only the one before can touch.
    first = np.flatnonzero(np.append(True, (pair[1:] != pair[:-1]) | (start[1:] > end[:-1]))[:len(pair)])
    last = np.append(first[1:], len(pair))[:len(first)] - 1
    return pd.DataFrame({"bid_symbol": names[pair[first] // len(names)], "ask_symbol": names[pair[first] % len(names)],
                         "start": start[first], "end": end[last], "gain": np.maximum.reduceat(gain, first)})


def crossed_in_pieces(held: DataFrame, chunk_rows: int = DEFAULT_CHUNK_ROWS) -> DataFrame:
    """``crossed_stretches`` of every piece of time, and whether each reaches an edge of its piece (``cut``).

    Time is cut where about equally many quotes begin, and a quote is seen in
    every piece in which it is in force. A piece has no fewer quotes than there
    are symbols: what moves between tasks is at most about twice the quotes.
    """
    quotes = held.select("symbol_id", F.unix_micros("start").alias("start"), F.unix_micros("end").alias("end"), "bid", "ask").where("end > start")
    rows, symbols = quotes.agg(F.count("*"), F.count_distinct("symbol_id")).first()
    pieces = -(-rows // max(symbols, 1, min(chunk_rows, PIECE_LOOKUPS // max(symbols, 1))))
    shares = [k / pieces for k in range(1, pieces)]
    edges = np.array(sorted({int(at) for at in quotes.approxQuantile("start", shares, 0.25 / pieces)} if shares else ()), np.int64)

    @F.pandas_udf("long")
    def piece(at: pd.Series) -> pd.Series:
        return pd.Series(np.searchsorted(edges, at, side="right"))

    def stretches(key: tuple, part: pd.DataFrame) -> pd.DataFrame:
        limits = np.iinfo(np.int64)
        begin, end = np.concatenate(([limits.min], edges, [limits.max]))[key[0]:key[0] + 2]
        found = crossed_stretches(part.assign(start=part["start"].clip(lower=begin), end=part["end"].clip(upper=end)))
        return found.assign(cut=(found["start"] == begin) | (found["end"] == end))

    seen = quotes.withColumn("first", piece("start")).withColumn("last", piece(F.col("end") - 1))
    return (seen.select("symbol_id", "start", "end", "bid", "ask", F.explode(F.sequence("first", "last")).alias("piece"))
            .groupBy("piece").applyInPandas(stretches, "bid_symbol string, ask_symbol string, start long, end long, gain double, cut boolean"))


def crossed_venues(quotes: DataFrame, pair: str = "BTC/USD", max_age_seconds: float = 300.0,
                   chunk_rows: int = DEFAULT_CHUNK_ROWS) -> DataFrame:
    """Unbroken stretches in which one symbol's bid stood above another's ask, with the greatest difference.

    ``quotes`` as ``timed_quotes`` gives them. Stretches that touch are one,
    however often the quotes behind them change. Only those that reach the
    edge of a piece of time are put together across tasks.
    """
    held = materialize(quotes_in_force(quotes.where(F.col("symbol_id").endswith(pair_suffix(pair))), max_age_seconds, chunk_rows))
    found, path = crossed_in_pieces(held, chunk_rows), new_run_dir(held.sparkSession, "crossed-venues")
    found.write.parquet(path)
    found = (held.sparkSession.read.schema(found.schema).parquet(path)
             .withColumns({"start": F.timestamp_micros("start"), "end": F.timestamp_micros("end")}))
    symbols, order, cut = ["bid_symbol", "ask_symbol"], ["start", "end", "gain"], found.where("cut")
    chunk = sized_time_chunk(cut, symbols, "start", chunk_rows)
    begun = F.when(F.col("until").isNull() | (F.col("until") < F.col("start")), F.col("start"))
    joined = running_max(cut, symbols, order, F.col("end"), "until", chunk)
    joined = running_max(joined, symbols, order, begun, "started_at", chunk, inclusive=True)
    joined = joined.groupBy(*symbols, "started_at").agg(F.max("end").alias("ended_at"), F.max("gain").alias("max_gain"))
    return joined.unionByName(found.where("not cut").select(
        *symbols, F.col("start").alias("started_at"), F.col("end").alias("ended_at"), F.col("gain").alias("max_gain")))

"""Market and stream-health reports over judged messages.

Inputs are the output of ``inspect_messages`` (the ``msg`` struct) unless
stated. Prices enter arithmetic only when they are JSON numbers; strings,
booleans, nulls and NaN are left out.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tickwire.config import materialize
from tickwire.functions.columns import exchange_instant, finite, floor_time, integer_sort_key, log_position
from tickwire.operators.messages import POSITION, accepted
from tickwire.operators.sequence import (
    DEFAULT_CHUNK_ROWS, offset_chunk, previous_value, running_max,
)


def numeric_quotes(inspected: DataFrame, only_finite: bool = True) -> DataFrame:
    """Accepted messages of type 'quote' with a string symbol and numeric prices."""
    m = accepted(inspected)
    cond = (F.col("msg.type") == "quote") & F.col("msg.symbol").isNotNull()
    if only_finite:
        cond = cond & finite(F.col("msg.ask_num")) & finite(F.col("msg.bid_num"))
    else:
        cond = cond & F.col("msg.ask_num").isNotNull() & F.col("msg.bid_num").isNotNull() \
            & ~F.isnan("msg.ask_num") & ~F.isnan("msg.bid_num")
    return m.where(cond).select(
        *POSITION, *[c for c in ("log_time",) if c in inspected.columns],
        F.col("msg.row_key").alias("row_key"), F.col("msg.symbol").alias("symbol_id"),
        F.col("msg.ask_num").alias("ask_price"), F.col("msg.bid_num").alias("bid_price"))


def crossed_quotes(inspected: DataFrame) -> DataFrame:
    """Quotes whose bid is not below the ask (spread zero or negative)."""
    q = numeric_quotes(inspected, only_finite=False)
    return (q.where(F.col("bid_price") >= F.col("ask_price"))
            .select(*POSITION, "symbol_id", "ask_price", "bid_price",
                    (F.col("ask_price") - F.col("bid_price")).alias("spread")))


def top_symbols(inspected: DataFrame, n: int = 10) -> DataFrame:
    """The ``n`` symbols with most accepted quote messages; ties by symbol text.

    Counting is a partial plus final aggregation; only one row per symbol
    reaches the ranking, which is a top-n over that small result.
    """
    m = accepted(inspected).where((F.col("msg.type") == "quote") & F.col("msg.symbol").isNotNull())
    counts = m.groupBy(F.col("msg.symbol").alias("symbol_id")).agg(F.count(F.lit(1)).alias("messages"))
    rank = F.row_number().over(Window.orderBy(F.col("messages").desc(), F.col("symbol_id").asc()))
    return (counts.orderBy(F.col("messages").desc(), F.col("symbol_id").asc()).limit(n)
            .withColumn("rank", rank.cast("int")).select("rank", "symbol_id", "messages"))


def latest_quote_per_symbol(inspected: DataFrame) -> DataFrame:
    """Last arrived numeric quote of each symbol, with mid price and spread."""
    q = numeric_quotes(inspected)
    last = F.max_by(F.struct("row_key", "ask_price", "bid_price"), log_position())
    return (q.groupBy("symbol_id").agg(last.alias("q"))
            .select("symbol_id", "q.row_key", "q.ask_price", "q.bid_price",
                    ((F.col("q.ask_price") + F.col("q.bid_price")) / 2).alias("mid"),
                    (F.col("q.ask_price") - F.col("q.bid_price")).alias("spread")))


def quote_minute_bars(inspected: DataFrame) -> DataFrame:
    """One-minute OHLC bars of the mid price per symbol, by exchange time."""
    q = numeric_quotes(inspected).withColumn("instant", exchange_instant(F.col("row_key")))
    q = q.where(F.col("instant").isNotNull()).withColumn(
        "mid", (F.col("ask_price") + F.col("bid_price")) / 2)
    order = F.struct("instant", "log_offset", "partition_id", "topic")
    return (q.groupBy("symbol_id", floor_time(F.col("instant"), 60).alias("minute"))
            .agg(F.min_by("mid", order).alias("open"), F.max("mid").alias("high"),
                 F.min("mid").alias("low"), F.max_by("mid", order).alias("close"),
                 F.count(F.lit(1)).alias("quotes")))


def trade_minute_volume(judged: DataFrame) -> DataFrame:
    """Traded volume per symbol and minute of exchange time.

    Over accepted messages of type 'trade' with a string symbol, finite
    numeric price and size, and a well-formed exchange time. Per (symbol,
    minute): trades, volume (sum of sizes), VWAP (NULL when the volume is
    zero), volume by taker side, and the first and last price ordered by
    (instant, arrival position). Needs the light judge's trade fields.
    """
    m = accepted(judged).where(
        (F.col("msg.type") == "trade") & F.col("msg.symbol").isNotNull()
        & finite(F.col("msg.price_num")) & finite(F.col("msg.size_num")))
    t = m.select(*POSITION, F.col("msg.symbol").alias("symbol_id"),
                 exchange_instant(F.col("msg.row_key")).alias("instant"),
                 F.col("msg.price_num").alias("price"), F.col("msg.size_num").alias("size"),
                 F.col("msg.side").alias("side")).where(F.col("instant").isNotNull())
    order = F.struct("instant", "log_offset", "partition_id", "topic")
    volume = F.sum("size")
    return (t.groupBy("symbol_id", floor_time(F.col("instant"), 60).alias("minute"))
            .agg(F.count(F.lit(1)).alias("trades"), volume.alias("volume"),
                 F.sum(F.col("price") * F.col("size")).alias("_notional"),
                 F.coalesce(F.sum(F.when(F.col("side") == "BUY", F.col("size"))), F.lit(0.0)).alias("buy_volume"),
                 F.coalesce(F.sum(F.when(F.col("side") == "SELL", F.col("size"))), F.lit(0.0)).alias("sell_volume"),
                 F.min_by("price", order).alias("first_price"), F.max_by("price", order).alias("last_price"))
            .withColumn("vwap", F.when(F.col("volume") != 0, F.col("_notional") / F.col("volume")))
            .select("symbol_id", "minute", "trades", "volume", "vwap", "buy_volume", "sell_volume",
                    "first_price", "last_price"))


def spread_by_hour(inspected: DataFrame) -> DataFrame:
    """Quoted spread per symbol and hour of record time."""
    q = numeric_quotes(inspected).withColumn("spread", F.col("ask_price") - F.col("bid_price"))
    return (q.groupBy("symbol_id", floor_time(F.col("log_time"), 3600).alias("hour"))
            .agg(F.count(F.lit(1)).alias("quotes"), F.avg("spread").alias("avg_spread"),
                 F.min("spread").alias("min_spread"), F.max("spread").alias("max_spread"),
                 F.count(F.when(F.col("spread") <= 0, 1)).alias("crossed")))


def key_collisions(projected: DataFrame) -> DataFrame:
    """Row keys written by at least two distinct symbols, where last write wins loses data."""
    per_key = projected.groupBy("row_key").agg(
        F.count(F.lit(1)).alias("messages"),
        F.count_distinct("symbol_id").alias("symbols"),
        F.max_by(F.struct("symbol_id"), log_position()).alias("last"))
    return (per_key.where(F.col("symbols") >= 2)
            .select("row_key", "messages", "symbols", F.col("last.symbol_id").alias("last_symbol")))


def late_messages(projected: DataFrame, allowed_lateness_seconds: float = 5.0,
                  chunk_rows: int = DEFAULT_CHUNK_ROWS) -> DataFrame:
    """Messages whose exchange time is more than the allowed lateness behind
    the greatest exchange time earlier in their partition."""
    q = projected.withColumn("instant", exchange_instant(F.col("row_key"))).where(F.col("instant").isNotNull())
    q = materialize(q.select(*POSITION, "row_key", "instant"))
    q = running_max(q, ["topic", "partition_id"], ["log_offset"], F.unix_micros("instant"),
                    "prior_us", offset_chunk("log_offset", chunk_rows))
    lateness = F.col("prior_us") - F.unix_micros("instant")
    return (q.where(lateness > F.lit(int(round(allowed_lateness_seconds * 1_000_000))))
            .select(*POSITION, "row_key", lateness.alias("lateness_us")))


def sequence_regressions(inspected: DataFrame, chunk_rows: int = DEFAULT_CHUNK_ROWS) -> DataFrame:
    """Messages whose integer sequence is at most the greatest sequence seen
    earlier for the same symbol in the partition. Any size compares exactly."""
    m = accepted(inspected).where(F.col("msg.seq_int").isNotNull() & F.col("msg.symbol").isNotNull())
    m = materialize(m.select(*POSITION, F.col("msg.symbol").alias("symbol_id"),
                             integer_sort_key(F.col("msg.seq_int")).alias("seq")))
    m = running_max(m, ["topic", "partition_id", "symbol_id"], ["log_offset"], F.col("seq"),
                    "prior", offset_chunk("log_offset", chunk_rows))
    return (m.where(F.col("seq") <= F.col("prior"))
            .select(*POSITION, "symbol_id", F.col("seq.text").alias("sequence"),
                    F.col("prior.text").alias("prior_max")))


def heartbeat_gaps(inspected: DataFrame, max_gap_seconds: float = 60.0,
                   chunk_rows: int = DEFAULT_CHUNK_ROWS) -> DataFrame:
    """Consecutive heartbeats of a partition further apart in record time than ``max_gap_seconds``."""
    hb = materialize(accepted(inspected).where(F.col("msg.type") == "heartbeat").select(*POSITION, "log_time"))
    hb = previous_value(hb, ["topic", "partition_id"], ["log_offset"],
                        F.struct("log_offset", "log_time"), "prev", offset_chunk("log_offset", chunk_rows))
    gap = (F.unix_micros("log_time") - F.unix_micros("prev.log_time")) / F.lit(1_000_000.0)
    return (hb.where(F.col("prev").isNotNull())
            .select("topic", "partition_id", F.col("prev.log_offset").alias("from_offset"),
                    F.col("log_offset").alias("to_offset"), gap.alias("gap_seconds"))
            .where(F.col("gap_seconds") > F.lit(float(max_gap_seconds))))


def messages_per_minute(records: DataFrame) -> DataFrame:
    """Records and payload bytes per topic and minute of record time.

    Works as a streaming aggregation in update or complete mode; with no
    watermark a late record still lands in its own minute.
    """
    return (records.groupBy("topic", floor_time(F.col("log_time"), 60).alias("minute"))
            .agg(F.count(F.lit(1)).alias("messages"),
                 F.coalesce(F.sum(F.coalesce(F.length("payload"), F.lit(0))), F.lit(0)).cast("long").alias("bytes")))


def approx_distinct_row_keys(projected: DataFrame, rsd: float = 0.01) -> DataFrame:
    """HyperLogLog++ estimate of distinct row keys per topic (``rsd`` relative error)."""
    return projected.groupBy("topic").agg(F.approx_count_distinct("row_key", rsd).alias("distinct_keys"))


def row_key_sketches(keys: DataFrame, lg_config_k: int = 14) -> DataFrame:
    """Mergeable HyperLogLog sketch of the row keys of each topic (one batch's partial)."""
    return keys.groupBy("topic").agg(F.hll_sketch_agg("row_key", lg_config_k).alias("sketch"))


def distinct_from_sketches(sketches: DataFrame) -> DataFrame:
    """Union per-batch sketches and estimate distinct row keys per topic."""
    return (sketches.groupBy("topic").agg(F.hll_union_agg("sketch").alias("sketch"))
            .select("topic", F.hll_sketch_estimate("sketch").cast("long").alias("distinct_keys")))


def approx_payload_size_quantiles(records: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Approximate 50th, 90th and 99th percentile payload lengths per topic.

    ``percentile_approx`` keeps a bounded Greenwald-Khanna summary per task
    and merges them; relative rank error is 1/accuracy.
    """
    q = F.percentile_approx(F.length("payload"), [0.5, 0.9, 0.99], accuracy)
    return (records.where(F.col("payload").isNotNull()).groupBy("topic").agg(q.alias("q"))
            .select("topic", F.col("q")[0].cast("long").alias("p50"), F.col("q")[1].cast("long").alias("p90"),
                    F.col("q")[2].cast("long").alias("p99")))


def row_key_sets(keys: DataFrame, lg_entries: int = 16) -> DataFrame:
    """One summary (Theta sketch) of each topic's distinct row keys, at most half a megabyte however many there are."""
    return keys.groupBy("topic").agg(F.theta_sketch_agg("row_key", lg_entries).alias("keys"))


def shared_keys(sets: DataFrame) -> DataFrame:
    """For every two topics, how many row keys both have and how many only one has, estimated from their summaries."""
    first, second = (sets.select(F.col("topic").alias(f"{side}_topic"), F.col("keys").alias(side)) for side in ("first", "second"))
    def size(keys: Column) -> Column:
        return F.round(F.theta_sketch_estimate(keys)).cast("long")

    return first.join(second, F.col("first_topic") < F.col("second_topic")).select(
        "first_topic", "second_topic", size(F.theta_intersection("first", "second")).alias("shared"),
        size(F.theta_difference("first", "second")).alias("only_first"), size(F.theta_difference("second", "first")).alias("only_second"))


def symbol_frequencies(inspected: DataFrame, max_symbols: int = 10_000) -> DataFrame:
    """One row that sums up how often symbols occur: accepted messages with a symbol, and a summary of the frequent ones.

    The summary has counters for at most ``max_symbols`` symbols; counts are
    off by at most five messages in that many.
    """
    symbols = accepted(inspected).where(F.col("msg.symbol").isNotNull()).select(F.col("msg.symbol").alias("symbol"))
    return symbols.agg(F.count("*").alias("messages"), F.expr(f"approx_top_k_accumulate(symbol, {max_symbols})").alias("frequent"))


def frequent_symbols(summaries: DataFrame, min_share: float = 0.01) -> DataFrame:
    """Symbols holding about ``min_share`` of all messages or more, by merged summaries; none with less than half of that."""
    most = 2 * round(1 / min_share)
    merged = summaries.where("messages > 0").agg(F.sum("messages").alias("total"), F.expr("approx_top_k_combine(frequent)").alias("frequent"))
    found = merged.where("total > 0").select("total", F.explode(F.expr(f"approx_top_k_estimate(frequent, {most})")).alias("found"))
    return found.where(F.col("found.count") >= F.col("total") * F.lit(0.9 * min_share)).select(
        F.col("found.item").alias("symbol_id"), F.col("found.count").alias("messages"))


# Equivalent SQL (DuckDB dialect, tables as views) stating the same result.

MESSAGES_PER_MINUTE_SQL = """
SELECT topic, to_timestamp(floor(epoch(log_time) / 60) * 60) AS minute,
       count(*) AS messages, coalesce(sum(coalesce(octet_length(payload), 0)), 0) AS bytes
FROM quote_log GROUP BY ALL
"""

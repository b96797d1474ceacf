"""Quotes in exchange time: typed history, the quote behind each trade, the best across venues.

Inputs are judged messages (``inspect_messages`` with ``light=True``).
Exchange times that aren't well formed have no instant.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickwire.config import materialize
from tickwire.functions.columns import exchange_instant, finite, floor_time
from tickwire.operators.messages import POSITION, accepted, pair_suffix
from tickwire.operators.sequence import DEFAULT_CHUNK_ROWS, running_max, sized_time_chunk

MINUTE_US = 60_000_000


def typed_quotes(judged: DataFrame) -> DataFrame:
    """Every accepted quote with numbers and times as such; what can't be one is NULL, and no row is dropped."""
    def number(name: str) -> Column:
        return F.when(finite(F.col(f"msg.{name}")), F.col(f"msg.{name}"))

    instant = exchange_instant(F.col("msg.row_key"))
    return accepted(judged).where(F.col("msg.type") == "quote").select(
        *POSITION, F.col("msg.symbol").alias("symbol_id"), instant.alias("exchange_time"),
        F.date_from_unix_date(F.floor(F.unix_micros(instant) / (1440 * MINUTE_US)).cast("int")).alias("exchange_day"),
        F.col("msg.seq_int").try_cast("long").alias("sequence"),
        number("ask_num").alias("ask_price"), number("ask_size_num").alias("ask_size"),
        number("bid_num").alias("bid_price"), number("bid_size_num").alias("bid_size"))


def timed_quotes(judged: DataFrame) -> DataFrame:
    """Accepted quotes with a symbol, finite prices and a well-formed exchange time: position, symbol_id, instant, bid, ask."""
    return accepted(judged).where((F.col("msg.type") == "quote") & F.col("msg.symbol").isNotNull()
                                  & finite(F.col("msg.ask_num")) & finite(F.col("msg.bid_num"))).select(
        *POSITION, F.col("msg.symbol").alias("symbol_id"), exchange_instant(F.col("msg.row_key")).alias("instant"),
        F.col("msg.bid_num").alias("bid"), F.col("msg.ask_num").alias("ask")).where("instant is not null")


def trades_with_prevailing_quote(judged: DataFrame, chunk_rows: int = DEFAULT_CHUNK_ROWS) -> DataFrame:
    """Every trade with the last quote of its symbol at or before its instant, however old.

    Trades and quotes stand on one time line per symbol, quotes first where
    instants are equal, and each trade takes the greatest quote so far. A
    busy symbol is cut into chunks of about ``chunk_rows`` rows.
    """
    instant = exchange_instant(F.col("msg.row_key"))
    is_trade = F.col("msg.type") == "trade"
    quote = F.struct(instant.alias("instant"), "log_offset", "partition_id", "topic",
                     F.col("msg.bid_num").alias("bid"), F.col("msg.ask_num").alias("ask"))
    usable = F.when(is_trade, finite(F.col("msg.price_num"))).when(
        F.col("msg.type") == "quote", finite(F.col("msg.ask_num")) & finite(F.col("msg.bid_num")))
    line = materialize(accepted(judged).where(usable & F.col("msg.symbol").isNotNull()).select(
        *POSITION, F.col("msg.symbol").alias("symbol_id"), instant.alias("instant"), is_trade.alias("is_trade"),
        F.when(is_trade, F.col("msg.price_num")).alias("price"), F.when(~is_trade, quote).alias("quote"))
        .where("instant is not null"))
    line = running_max(line, ["symbol_id"], ["instant", "is_trade"], F.col("quote"), "last",
                       sized_time_chunk(line, ["symbol_id"], "instant", chunk_rows), inclusive=True)
    mid = (F.col("last.bid") + F.col("last.ask")) / 2
    return line.where("is_trade").select(
        *POSITION, "symbol_id", "price", F.col("last.bid").alias("bid_price"), F.col("last.ask").alias("ask_price"),
        (F.unix_micros("instant") - F.unix_micros("last.instant")).alias("quote_age_us"),
        (2 * F.abs(F.col("price") - mid)).alias("effective_spread"))


def consolidated_best_quotes(judged: DataFrame, pair: str = "BTC/USD", max_age_seconds: int = 300) -> DataFrame:
    """Best bid and ask of a pair over all its symbols at the end of every minute, and whose they are.

    A symbol's last quote before that end counts unless it is older than
    ``max_age_seconds``. Quotes are reduced to the last of each symbol and
    minute before they are carried on to the minutes in which they may still
    be in force. Equal prices go to the first symbol by code point.
    """
    last = (accepted(judged)
            .where((F.col("msg.type") == "quote") & F.col("msg.symbol").endswith(pair_suffix(pair))
                   & finite(F.col("msg.ask_num")) & finite(F.col("msg.bid_num")))
            .select(F.col("msg.symbol").alias("symbol_id"), F.struct(
                exchange_instant(F.col("msg.row_key")).alias("instant"), "log_offset", "partition_id", "topic",
                F.col("msg.bid_num").alias("bid"), F.col("msg.ask_num").alias("ask")).alias("quote"))
            .where("quote.instant is not null")
            .groupBy("symbol_id", floor_time(F.col("quote.instant"), 60).alias("own_minute")).agg(F.max("quote").alias("quote")))
    later = F.explode(F.sequence(F.lit(0), F.lit(max_age_seconds // 60)))
    start = F.unix_micros("own_minute") + F.col("later") * MINUTE_US
    in_force = (last.select("*", later.alias("later")).withColumn("minute", F.timestamp_micros(start))
                .where(start + MINUTE_US - F.unix_micros("quote.instant") <= max_age_seconds * 1_000_000)
                .groupBy("minute", "symbol_id").agg(F.max("quote").alias("quote")))
    bid, ask = F.col("quote.bid"), F.col("quote.ask")
    return in_force.groupBy("minute").agg(
        F.count("*").alias("symbols"),
        F.max(bid).alias("best_bid"), F.min_by("symbol_id", F.struct(-bid, "symbol_id")).alias("bid_symbol"),
        F.min(ask).alias("best_ask"), F.min_by("symbol_id", F.struct(ask, "symbol_id")).alias("ask_symbol"))

"""Named batch jobs over a data folder.

Every function takes ``(spark, folder, **params)``, reads the tables it needs
from ``folder`` (``<folder>/<table>.parquet``) and returns a DataFrame. None
of them collects data to the Spark driver.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickwire.config import new_run_dir
from tickwire.operators import analytics, cells, keyed, liveness, messages as msgs, offsets, patterns, prices, quotes, routing, venues
from tickwire.operators import feed as feed_ops
from tickwire.schemas import (
    CELL_PUT, COMMITTED_OFFSET, KEYED_COLUMNS, KEYED_ROW, LOOKUP_REQUEST, SUBSCRIPTION,
)
from tickwire.sources import read_feed_frames, read_table, read_topic
from tickwire.sources.topic import DEFAULT_TOPICS


# -- shared inputs ---------------------------------------------------------

def topic_records(spark: SparkSession, folder: str, topics: Sequence[str] | None = None) -> DataFrame:
    """Records of the topic table, every topic unless ``topics`` is given."""
    return read_topic(spark, folder, topics=topics)


def inspected_messages(spark: SparkSession, folder: str) -> DataFrame:
    """Decoded and judged messages of every topic (one JSON parse each)."""
    return msgs.inspect_messages(msgs.decode_messages(topic_records(spark, folder)))


def judged_messages(spark: SparkSession, folder: str) -> DataFrame:
    """Like ``inspected_messages`` without the text forms of the quote fields."""
    return msgs.inspect_messages(msgs.decode_messages(topic_records(spark, folder)), light=True)


def projected_quotes(spark: SparkSession, folder: str, keep: Sequence[str] = ()) -> DataFrame:
    """Accepted messages as row key plus the seven quote fields as text."""
    return msgs.project_quotes(inspected_messages(spark, folder), keep=keep)


def cell_puts(spark: SparkSession, folder: str) -> DataFrame:
    """The wide-column put log, one row per cell write."""
    return read_table(spark, folder, "cell_puts", CELL_PUT)


def stored_quotes(spark: SparkSession, folder: str) -> DataFrame:
    """The keyed quote table as it stands before a run."""
    return read_table(spark, folder, "stored_quotes", KEYED_ROW)


def lookup_keys(spark: SparkSession, folder: str) -> DataFrame:
    """Row lookups requested against the keyed tables."""
    return read_table(spark, folder, "lookup_keys", LOOKUP_REQUEST)


def subscriptions(spark: SparkSession, folder: str) -> DataFrame:
    """What each client asked the feed for."""
    return read_table(spark, folder, "subscriptions", SUBSCRIPTION)


def committed_offsets(spark: SparkSession, folder: str) -> DataFrame:
    """Offsets committed by consumer groups, one row per commit."""
    return read_table(spark, folder, "committed_offsets", COMMITTED_OFFSET)


# -- scans and message transforms -----------------------------------------

def read_topic_records(spark, folder, topics: Sequence[str] = DEFAULT_TOPICS):
    """Scan the topic from the earliest offset with the declared record schema, nulls kept."""
    return read_topic(spark, folder, topics=topics)


def read_frames(spark, folder):
    """Scan landed feed frames, one row per distinct frame_id."""
    return read_feed_frames(spark, folder)


def decode_messages(spark, folder):
    """Message bytes as text (invalid UTF-8 as U+FFFD); key ignored, tombstones dropped."""
    return msgs.decode_messages(topic_records(spark, folder), keep=())


def validate_messages(spark, folder, on_error: str = "keep"):
    """Every message with its decoded text and reject reason (NULL when accepted)."""
    v = msgs.validate_messages(judged_messages(spark, folder), on_error=on_error)
    return v.select(*msgs.POSITION, "value", "reason")


def quarantine_rejects_batch(spark, folder):
    """Rejected messages with their reason (batch form of the quarantine)."""
    v = msgs.rejected(judged_messages(spark, folder))
    return v.select(*msgs.POSITION, "value", F.col("msg.reason").alias("reason"))


def normalize_messages(spark, folder):
    """Parseable messages re-serialised as compact JSON with sorted keys."""
    return msgs.normalize_messages(msgs.decode_messages(topic_records(spark, folder), keep=()))


def derive_row_keys(spark, folder):
    """Row key of each accepted message."""
    return msgs.derive_row_keys(judged_messages(spark, folder))


def project_quotes(spark, folder):
    """Accepted messages projected to row key and the seven quote fields as text."""
    return projected_quotes(spark, folder)


def subscription_filter(spark, folder, types: Sequence[str] = ("quote",), pair: str = "BTC/USD",
                        heartbeat: bool = True):
    """Accepted messages matching the feed subscription ('quote' of BTC/USD plus heartbeats)."""
    return msgs.filter_subscription(inspected_messages(spark, folder), types, [pair], heartbeat)


def format_received(spark, folder, prefix: str = "Received: "):
    """Raw messages prefixed with 'Received: ' for display."""
    return msgs.format_received(msgs.decode_messages(topic_records(spark, folder), keep=()), prefix)


def wrap_documents(spark, folder, field: str = "message"):
    """Raw messages in a document envelope with a deterministic id."""
    return msgs.wrap_documents(msgs.decode_messages(topic_records(spark, folder)), field=field)


def reject_counts(spark, folder):
    """Messages per topic, partition and validation outcome (null payloads included)."""
    return msgs.reject_counts(topic_records(spark, folder))


def field_presence_profile(spark, folder):
    """Top-level fields and their JSON types per topic, to catch schema drift."""
    return msgs.field_presence_profile(msgs.decode_messages(topic_records(spark, folder), keep=()))


def dedupe_messages(spark, folder):
    """First occurrence of each distinct message text per topic, with its copy count."""
    return msgs.dedupe_messages(msgs.decode_messages(topic_records(spark, folder), keep=()))


def duplicate_payloads(spark, folder):
    """Payloads delivered more than once in a partition (producer retries)."""
    return msgs.duplicate_payloads(topic_records(spark, folder))


# -- keyed rows -------------------------------------------------------------

def keyed_quote_rows(spark, folder):
    """The keyed quote table after consuming the whole topic (batch form)."""
    return keyed.quotes_keyed_rows(projected_quotes(spark, folder))


def latest_by_key_and_symbol(spark, folder):
    """Last write wins per (row key, symbol), so symbols quoted at one instant do not collide."""
    return keyed.latest_by_key_and_symbol(projected_quotes(spark, folder))


def latest_by_sequence(spark, folder):
    """Last write wins per row key ordered by the message's integer sequence."""
    m = msgs.accepted(inspected_messages(spark, folder))
    rows = m.select(*msgs.POSITION, F.col("msg.row_key").alias("row_key"),
                    *[F.col("msg." + f).alias(f) for f in msgs.QUOTE_FIELDS], F.col("msg.seq_int").alias("seq_int"))
    return keyed.latest_by_sequence(rows)


def upsert_change_summary(spark, folder):
    """Per key of a topic upsert: insert, update or unchanged, and how many columns change."""
    return keyed.upsert_change_summary(stored_quotes(spark, folder), keyed_quote_rows(spark, folder))


def merged_keyed_rows(spark, folder):
    """The stored keyed table with the whole topic merged in (batch form)."""
    return keyed.merge_keyed(stored_quotes(spark, folder), keyed_quote_rows(spark, folder))


def lookup_rows(spark, folder):
    """Stored keyed rows whose key was requested (exact match, each row once)."""
    return keyed.lookup_rows(stored_quotes(spark, folder), lookup_keys(spark, folder)).select(*KEYED_COLUMNS)


def lookup_requests(spark, folder):
    """Every lookup request answered with the stored row or not found."""
    return keyed.lookup_requests(stored_quotes(spark, folder), lookup_keys(spark, folder))


def lookup_as_of_request(spark, folder):
    """Every lookup answered with the keyed row as it stood at the request time."""
    return keyed.lookup_as_of_request(projected_quotes(spark, folder, keep=("log_time",)), lookup_keys(spark, folder))


# -- cells ------------------------------------------------------------------

def latest_cells(spark, folder):
    """Per-cell last write wins over the put log."""
    return cells.latest_cells(cell_puts(spark, folder))


def cell_rows_map(spark, folder):
    """Latest cells of each wide-column row as one map 'family:qualifier' -> value."""
    return cells.cell_rows_map(latest_cells(spark, folder))


def cells_to_rows(spark, folder, table_name: str = "quote_cells", family: str = "cf1"):
    """Latest quote cells back as flat keyed rows, one column per field."""
    latest = latest_cells(spark, folder).where(F.col("table_name") == table_name)
    return cells.from_cells(latest, family=family).select(*KEYED_COLUMNS)


def cell_change_log(spark, folder):
    """Every cell write with the value it replaced and whether the cell changed."""
    return cells.cell_change_log(cell_puts(spark, folder))


def lookup_cells(spark, folder, table_name: str = "quote_cells"):
    """Latest cells of the wide-column rows that lookups name."""
    latest = latest_cells(spark, folder).where(F.col("table_name") == table_name)
    return cells.lookup_cells(latest, lookup_keys(spark, folder))


def quotes_to_cells(spark, folder):
    """Each projected quote as seven cells cf1:<field>."""
    return cells.to_cells(projected_quotes(spark, folder))


def merge_log_into_cells_batch(spark, folder, table_name: str = "quote_cells"):
    """The topic's quote cells applied on top of the existing cells (batch form)."""
    existing = latest_cells(spark, folder).where(F.col("table_name") == table_name)
    newer = cells.latest_message_cells(quotes_to_cells(spark, folder))
    return cells.merge_cells(existing, newer)


# -- analytics --------------------------------------------------------------

def top_symbols(spark, folder, n: int = 10):
    """The symbols with the most accepted quote messages, ranked."""
    return analytics.top_symbols(judged_messages(spark, folder), n)


def latest_quote_per_symbol(spark, folder):
    """Last numeric quote of each symbol with mid price and spread."""
    return analytics.latest_quote_per_symbol(judged_messages(spark, folder))


def quote_minute_bars(spark, folder):
    """One-minute OHLC bars of the mid price per symbol, by exchange time."""
    return analytics.quote_minute_bars(judged_messages(spark, folder))


def trade_minute_volume(spark, folder):
    """Trades, volume, VWAP and taker-side volume per symbol and minute of exchange time."""
    return analytics.trade_minute_volume(judged_messages(spark, folder))


def trades_with_prevailing_quote(spark, folder):
    """Every trade beside the quote in force for its symbol, with the quote's age and the effective spread."""
    return quotes.trades_with_prevailing_quote(judged_messages(spark, folder))


def consolidated_best_quotes(spark, folder, pair: str = "BTC/USD", max_age_seconds: int = 300):
    """Best bid and ask of a pair across all venues at the end of every minute, and who offered them."""
    return quotes.consolidated_best_quotes(judged_messages(spark, folder), pair, max_age_seconds)


def crossed_venues(spark, folder, pair: str = "BTC/USD", max_age_seconds: float = 300):
    """Stretches in which one venue's bid for a pair stood above another venue's ask, and by how much."""
    return venues.crossed_venues(quotes.timed_quotes(judged_messages(spark, folder)), pair, max_age_seconds)


def flash_drops(spark, folder, min_drop: float = 0.002, max_time_seconds: float = 3600):
    """Where a symbol's price dropped and soon recovered: flash crashes and bad ticks."""
    return patterns.flash_drops(quotes.timed_quotes(judged_messages(spark, folder)), min_drop, max_time_seconds)


def price_volatility(spark, folder, decay: float = 0.94):
    """Volatility of each symbol minute by minute, recent moves weighing more than old ones."""
    return prices.price_volatility(quote_minute_bars(spark, folder), decay)


def spread_quantile_rollup(spark, folder):
    """Daily quantiles of each symbol's quoted spread, from stored summaries of its minutes."""
    path = new_run_dir(spark, "spread-summaries")
    prices.spread_sketches(quotes.timed_quotes(judged_messages(spark, folder))).write.parquet(path)
    day = F.date_from_unix_date(F.floor(F.unix_seconds("minute") / 86_400).cast("int")).alias("day")
    return prices.spread_quantiles(spark.read.parquet(path), day)


def quoting_sessions(spark, folder, max_pause_seconds: float = 300):
    """When each symbol was being quoted, and how long it was away in between."""
    return liveness.quoting_sessions(quotes.timed_quotes(judged_messages(spark, folder)), max_pause_seconds)


def approx_shared_keys(spark, folder):
    """Estimated number of keyed rows that every two topics would overwrite for each other, from a summary of each topic."""
    path = new_run_dir(spark, "topic-keys")
    analytics.row_key_sets(msgs.derive_row_keys(judged_messages(spark, folder))).write.parquet(path)
    return analytics.shared_keys(spark.read.parquet(path))


def spread_by_hour(spark, folder):
    """Quoted spread statistics per symbol and hour of record time."""
    return analytics.spread_by_hour(judged_messages(spark, folder))


def crossed_quotes(spark, folder):
    """Quotes whose bid is not below the ask."""
    return analytics.crossed_quotes(judged_messages(spark, folder))


def key_collisions(spark, folder):
    """Row keys written by several symbols, where last write wins loses data."""
    return analytics.key_collisions(projected_quotes(spark, folder))


def late_messages(spark, folder, allowed_lateness_seconds: float = 5.0):
    """Messages whose exchange time is well behind what their partition already delivered."""
    keys = msgs.derive_row_keys(judged_messages(spark, folder))
    return analytics.late_messages(keys, allowed_lateness_seconds)


def sequence_regressions(spark, folder):
    """Messages whose sequence goes backwards in arrival order, per symbol and partition."""
    return analytics.sequence_regressions(judged_messages(spark, folder))


def heartbeat_gaps(spark, folder, max_gap_seconds: float = 60.0):
    """Stretches where a partition went too long without a heartbeat."""
    return analytics.heartbeat_gaps(judged_messages(spark, folder), max_gap_seconds)


def approx_distinct_row_keys(spark, folder):
    """Estimated number of distinct keyed rows per topic (HyperLogLog++)."""
    return analytics.approx_distinct_row_keys(msgs.derive_row_keys(judged_messages(spark, folder)))


def approx_payload_size_quantiles(spark, folder):
    """Approximate median, 90th and 99th percentile payload sizes per topic."""
    return analytics.approx_payload_size_quantiles(topic_records(spark, folder))


# -- routing, offsets, feed -------------------------------------------------

def route_by_subscription(spark, folder):
    """Every (subscription, accepted message) pair that matches, as heartbeat or data."""
    return routing.route_by_subscription(judged_messages(spark, folder), subscriptions(spark, folder))


def subscription_coverage(spark, folder):
    """Heartbeats and data messages each subscription would receive."""
    routes = route_by_subscription(spark, folder)
    return routing.subscription_coverage(routes, subscriptions(spark, folder))


def consumer_lag(spark, folder):
    """How far each group's current commit trails the end of each partition."""
    return offsets.consumer_lag(committed_offsets(spark, folder), topic_records(spark, folder))


def offset_resets(spark, folder):
    """Commits that moved a consumer group backwards (replays)."""
    return offsets.offset_resets(committed_offsets(spark, folder))


def resume_from_committed(spark, folder, group: str = "keyed-writer"):
    """Records a consumer group still has to read from its current commits."""
    return offsets.resume_from_committed(committed_offsets(spark, folder), topic_records(spark, folder), group)


def partition_health(spark, folder):
    """Per topic partition: records, offset range and gaps, tombstones, time span and clock steps back."""
    return offsets.partition_health(topic_records(spark, folder))


def connection_summary(spark, folder):
    """Per feed connection: span, frames, copies, malformed frames and heartbeats."""
    return feed_ops.connection_summary(read_table(spark, folder, "feed_frames"))

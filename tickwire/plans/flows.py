"""Named streaming jobs over a data folder.

Each function takes ``(spark, folder, **params)``, runs its pipeline as a
stream over the folder's tables until everything that has arrived is
processed (``availableNow``), and returns the resulting table. A micro-batch
reads at most ``batch_files`` files of the table. Outputs and
checkpoints go to a fresh run folder under the cluster's shared
``spark.checkpoint.dir``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tickwire.config import new_run_dir, shared_dir
from tickwire.operators import analytics, messages as msgs
from tickwire.operators.cells import store_differences
from tickwire.operators.keyed import quotes_keyed_rows
from tickwire.plans import pipelines as P
from tickwire.plans import reports as R
from tickwire.schemas import KEYED_ROW
from tickwire.sinks.cells import CellTable
from tickwire.sinks.keyed import KeyedTable
from tickwire.sinks.tables import ensure_table, read_batches, write_batch, writer_id
from tickwire.sinks.text_log import read_text_log
from tickwire.sinks.topic import PUBLISHED, parquet_topic, read_published, stream_published
from tickwire.sources import read_feed_frames, read_topic, table_path
from tickwire.sources.tables import BATCH_FILES
from tickwire.streaming.runner import run_pipeline


def _topic_stream(spark: SparkSession, folder: str, batch_files: int) -> DataFrame:
    """All topics and partitions from the earliest offset, at most ``batch_files`` files a micro-batch."""
    return read_topic(spark, folder, topics=None, streaming=True, max_files_per_trigger=batch_files)


def _catalog_entry(spark: SparkSession, table: str, path: str) -> dict:
    """Name and database location of a table in the catalog. The name has a hash of the
    path, so that tables of several folders or runs don't share an entry."""
    return {"name": f"market_data.{table}_{writer_id(path)}", "database_location": f"{shared_dir(spark)}/tickwire/market_data.db"}


def quotes_to_keyed_table(spark, folder, table_name: str | None = None, batch_files: int = BATCH_FILES):
    """Stream the topic into the keyed quote table (rejects to quarantine)."""
    run = new_run_dir(spark, "quotes_to_keyed_table")
    table = P.run_keyed_table(spark, _topic_stream(spark, folder, batch_files), f"{run}/keyed", f"{run}/quarantine",
                              f"{run}/_checkpoints/keyed", table_name=table_name)
    return table.read()


def keyed_table_full_replay(spark, folder, batch_files: int = BATCH_FILES):
    """Consume the topic, then replay it from the earliest offset with a new
    checkpoint into the same table; last write wins makes it converge."""
    run = new_run_dir(spark, "keyed_table_full_replay")
    for attempt in ("first", "replay"):
        table = P.run_keyed_table(spark, _topic_stream(spark, folder, batch_files), f"{run}/keyed", f"{run}/quarantine",
                                  f"{run}/_checkpoints/{attempt}")
    return table.read()


def upsert_stored_quotes(spark, folder, batch_files: int = BATCH_FILES):
    """Merge the whole topic into the existing keyed table, streaming."""
    run = new_run_dir(spark, "upsert_stored_quotes")
    table = KeyedTable(spark, f"{run}/keyed")
    table.seed(R.stored_quotes(spark, folder))
    P.run_keyed_table(spark, _topic_stream(spark, folder, batch_files), table.path, f"{run}/quarantine",
                      f"{run}/_checkpoints/keyed")
    return table.read()


def quarantine_rejects(spark, folder, batch_files: int = BATCH_FILES):
    """Every rejected message with its reason, appended to a quarantine table."""
    run = new_run_dir(spark, "quarantine_rejects")
    P.run_quarantine(spark, _topic_stream(spark, folder, batch_files), f"{run}/quarantine", f"{run}/_checkpoints/q")
    return P.read_quarantine(spark, f"{run}/quarantine")


def quotes_to_cell_table(spark, folder, batch_files: int = BATCH_FILES):
    """Stream accepted quotes into the wide-column table as cf1 cells."""
    run = new_run_dir(spark, "quotes_to_cell_table")
    table = P.run_cell_table(spark, _topic_stream(spark, folder, batch_files), f"{run}/cells", f"{run}/_checkpoints/cells")
    return table.read()


def merge_log_into_cells(spark, folder, table_name: str = "quote_cells", batch_files: int = BATCH_FILES):
    """Apply the topic's cells on top of the existing cell table, per cell."""
    run = new_run_dir(spark, "merge_log_into_cells")
    table = CellTable(spark, f"{run}/cells")
    existing = R.latest_cells(spark, folder).where(F.col("table_name") == table_name)
    existing.select("row_key", "family", "qualifier", "value").write.mode("overwrite").parquet(table.path + "/base")
    P.run_cell_table(spark, _topic_stream(spark, folder, batch_files), table.path, f"{run}/_checkpoints/cells")
    return table.read()


def rebuild_keyed_from_archive(spark, folder, batch_files: int = BATCH_FILES):
    """Archive the topic as documents, then rebuild the keyed quote table
    from the archive alone, replaying documents in their recorded order."""
    run = new_run_dir(spark, "rebuild_keyed_from_archive")
    docs = P.run_documents(spark, _topic_stream(spark, folder, batch_files), f"{run}/documents", f"{run}/_checkpoints/docs")
    archived = docs.read_all().withColumnRenamed("message", "value")
    projected = msgs.project_quotes(msgs.inspect_messages(archived))
    return quotes_keyed_rows(projected)


def quotes_to_documents(spark, folder, batch_files: int = BATCH_FILES):
    """Append every raw message to the document table (field ``message``)."""
    run = new_run_dir(spark, "quotes_to_documents")
    entry = _catalog_entry(spark, "documents", f"{run}/documents")
    return P.run_documents(spark, _topic_stream(spark, folder, batch_files), f"{run}/documents", f"{run}/_checkpoints/docs",
                           table_name=entry["name"], database_location=entry["database_location"]).read()


def archive_fan_out(spark, folder, batch_files: int = BATCH_FILES):
    """One read feeding the document table (field ``value``) and the hourly text log."""
    run = new_run_dir(spark, "archive_fan_out")
    return P.run_archive_fan_out(spark, _topic_stream(spark, folder, batch_files), f"{run}/documents", f"{run}/text_log",
                                 f"{run}/_checkpoints/fan_out").read()


def documents_console_fan_out(spark, folder, batch_files: int = BATCH_FILES):
    """One read feeding the document table and the console."""
    run = new_run_dir(spark, "documents_console_fan_out")
    return P.run_documents_console(spark, _topic_stream(spark, folder, batch_files), f"{run}/documents",
                                   f"{run}/_checkpoints/fan_out").read()


def quotes_to_text_log(spark, folder, max_records_per_file: int = 100_000, batch_files: int = BATCH_FILES):
    """Every raw message as a line of the hourly text log; returns the log read back."""
    run = new_run_dir(spark, "quotes_to_text_log")
    P.run_text_log(_topic_stream(spark, folder, batch_files), f"{run}/text_log", f"{run}/_checkpoints/log",
                   max_records_per_file)
    return read_text_log(spark, f"{run}/text_log", batched=True)


def quotes_to_console(spark, folder, prefix: str = "Received: ", batch_files: int = BATCH_FILES):
    """Print every raw message, prefixed; returns the rows that were printed."""
    run = new_run_dir(spark, "quotes_to_console")
    P.run_console(_topic_stream(spark, folder, batch_files), f"{run}/_checkpoints/console", prefix)
    return msgs.format_received(msgs.decode_messages(read_topic(spark, folder, topics=None), keep=()),
                                prefix).select("value")


def store_fan_out(spark, folder, batch_files: int = BATCH_FILES):
    """Keyed, cell and document consumers side by side on the topic, each
    with its own checkpoint; returns the row count of each store."""
    run = new_run_dir(spark, "store_fan_out")
    stores = P.run_store_fan_out(spark, lambda: _topic_stream(spark, folder, batch_files), run)
    counts = [stores["keyed"].read().agg(F.count(F.lit(1)).alias("rows")).select(F.lit("keyed").alias("store"), "rows"),
              stores["cells"].read().agg(F.count(F.lit(1)).alias("rows")).select(F.lit("cells").alias("store"), "rows"),
              stores["documents"].read().agg(F.count(F.lit(1)).alias("rows")).select(F.lit("documents").alias("store"), "rows")]
    return counts[0].unionByName(counts[1]).unionByName(counts[2])


def ensure_keyed_table(spark, folder, name: str | None = None):
    """Create the keyed table, its database and its catalog entry if absent
    (the stored table's files exist already) and return its contents."""
    path = table_path(folder, "stored_quotes")
    entry = {"name": name} if name else _catalog_entry(spark, "stored_quotes", path)
    return ensure_table(spark, path, KEYED_ROW, **entry)


def feed_to_topic(spark, folder, topic: str = "market_quotes_alt", batch_files: int = BATCH_FILES):
    """Landed frames -> normalised topic; returns the published records.

    The default target is the topic that carries compact, sorted-key JSON."""
    run = new_run_dir(spark, "feed_to_topic")
    frames = read_feed_frames(spark, folder, streaming=True, dedupe=False, max_files_per_trigger=batch_files)
    P.run_feed_to_topic(spark, frames, f"{run}/topic", f"{run}/rejected_frames", f"{run}/_checkpoints/publish", topic)
    published = read_published(spark, f"{run}/topic")
    return published.select("topic", "log_offset", F.col("payload").cast("string").alias("value"))


def feed_to_keyed_table(spark, folder, topic: str = "market_quotes_alt", batch_files: int = BATCH_FILES):
    """End to end: frames published to a topic, then consumed into the keyed table."""
    run = new_run_dir(spark, "feed_to_keyed_table")
    frames = read_feed_frames(spark, folder, streaming=True, dedupe=False, max_files_per_trigger=batch_files)
    P.run_feed_to_topic(spark, frames, f"{run}/topic", f"{run}/rejected_frames", f"{run}/_checkpoints/publish", topic)
    records = stream_published(spark, f"{run}/topic")
    table = P.run_keyed_table(spark, records, f"{run}/keyed", f"{run}/quarantine", f"{run}/_checkpoints/keyed")
    return table.read()


def partial_aggregate_sink(spark, path: str, writer: str, aggregate) -> P.BatchSink:
    """Write each micro-batch's own partial aggregate; the reader merges
    partials. The stream keeps no state, and late records count in their
    own group."""
    def sink(batch: DataFrame, batch_id: int) -> None:
        write_batch(aggregate(batch), path, writer, batch_id)
    return sink


def messages_per_minute(spark, folder, batch_files: int = BATCH_FILES):
    """Records and bytes per topic and minute of record time, as a running
    stream aggregate (per-batch partials merged on read)."""
    run = new_run_dir(spark, "messages_per_minute")
    cp = f"{run}/_checkpoints/counts"
    run_pipeline(_topic_stream(spark, folder, batch_files),
                 partial_aggregate_sink(spark, f"{run}/counts", writer_id(cp), analytics.messages_per_minute), cp)
    schema = T.StructType([T.StructField("topic", T.StringType()), T.StructField("minute", T.TimestampType()),
                           T.StructField("messages", T.LongType()), T.StructField("bytes", T.LongType())])
    parts = read_batches(spark, f"{run}/counts", schema)
    return parts.groupBy("topic", "minute").agg(F.sum("messages").alias("messages"), F.sum("bytes").alias("bytes"))


def approx_distinct_row_keys_stream(spark, folder, batch_files: int = BATCH_FILES):
    """Distinct row keys per topic estimated by a stream: each micro-batch
    writes one HyperLogLog sketch per topic, and the reader unions them."""
    run = new_run_dir(spark, "approx_distinct_row_keys")
    cp = f"{run}/_checkpoints/sketches"

    def aggregate(batch: DataFrame) -> DataFrame:
        keys = msgs.derive_row_keys(msgs.inspect_messages(msgs.decode_messages(batch), light=True))
        return analytics.row_key_sketches(keys)

    run_pipeline(_topic_stream(spark, folder, batch_files), partial_aggregate_sink(spark, f"{run}/sketches", writer_id(cp), aggregate), cp)
    schema = T.StructType([T.StructField("topic", T.StringType()), T.StructField("sketch", T.BinaryType())])
    return analytics.distinct_from_sketches(read_batches(spark, f"{run}/sketches", schema))


def approx_symbol_frequencies(spark, folder, min_share: float = 0.01, batch_files: int = BATCH_FILES):
    """Symbols with about ``min_share`` of accepted messages or more, from
    mergeable summaries of bounded size, one for each micro-batch."""
    run = new_run_dir(spark, "approx_symbol_frequencies")
    cp = f"{run}/_checkpoints/counts"

    def aggregate(batch: DataFrame) -> DataFrame:
        return analytics.symbol_frequencies(msgs.inspect_messages(msgs.decode_messages(batch), light=True))

    run_pipeline(_topic_stream(spark, folder, batch_files), partial_aggregate_sink(spark, f"{run}/counts", writer_id(cp), aggregate), cp)
    return analytics.frequent_symbols(spark.read.parquet(f"{run}/counts"), min_share)


def merge_producer_topics(spark, folder, target: str = "market-quotes-merged", ignore_fields: tuple[str, ...] = (),
                          batch_files: int = BATCH_FILES):
    """Merge all topics into one with each market message once, however its producer spelled the JSON."""
    run = new_run_dir(spark, "merge_producer_topics")
    P.run_topic_merge(_topic_stream(spark, folder, batch_files), f"{run}/topic", f"{run}/_checkpoints/merge", target, ignore_fields)
    return read_batches(spark, f"{run}/topic", PUBLISHED).select(
        F.col("source_topic").alias("topic"), "partition_id", F.col("source_offset").alias("log_offset"),
        F.col("payload").cast("string").alias("value"))


def stalled_feed_alerts(spark, folder, max_silence_seconds: float = 60, batch_files: int = BATCH_FILES):
    """An alert for every feed connection that went silent, given while it still was."""
    run = new_run_dir(spark, "stalled_feed_alerts")
    frames = read_feed_frames(spark, folder, streaming=True, dedupe=False, max_files_per_trigger=batch_files)
    P.run_stall_alerts(frames, f"{run}/alerts", f"{run}/_checkpoints/alerts", max_silence_seconds)
    return P.read_stall_alerts(spark, f"{run}/alerts")


def typed_quote_history(spark, folder, batch_files: int = BATCH_FILES):
    """Stream the topic into a typed history of all quotes, stored by exchange day."""
    run = new_run_dir(spark, "typed_quote_history")
    P.run_quote_history(_topic_stream(spark, folder, batch_files), f"{run}/quotes", f"{run}/_checkpoints/quotes")
    return P.read_quote_history(spark, f"{run}/quotes")


def publish_to_clients(spark, folder, batch_files: int = BATCH_FILES):
    """Publish to each client's own topic the messages its subscriptions ask for."""
    run = new_run_dir(spark, "publish_to_clients")
    checkpoint = f"{run}/_checkpoints/clients"
    P.run_client_topics(_topic_stream(spark, folder, batch_files), R.subscriptions(spark, folder),
                        parquet_topic(f"{run}/topics", writer_id(checkpoint)), checkpoint)
    return read_batches(spark, f"{run}/topics", PUBLISHED).select(
        F.col("topic").alias("target_topic"), F.col("source_topic").alias("topic"), "partition_id",
        F.col("source_offset").alias("log_offset"), "msg_key", F.col("payload").alias("value"))


def reconcile_stores(spark, folder, batch_files: int = BATCH_FILES):
    """Load the topic into the existing keyed and cell tables, then list the rows on which they disagree."""
    return store_differences(upsert_stored_quotes(spark, folder, batch_files),
                             merge_log_into_cells(spark, folder, batch_files=batch_files))


def mirror_topic(spark, folder, target: str = "market-quotes-mirror", batch_files: int = BATCH_FILES):
    """Publish decoded messages to another topic, keeping per-partition order
    and no key; offsets follow the order of the source."""
    run = new_run_dir(spark, "mirror_topic")
    P.run_mirror(spark, _topic_stream(spark, folder, batch_files), f"{run}/topic", f"{run}/_checkpoints/mirror", target)
    return read_published(spark, f"{run}/topic").select(
        "topic", "partition_id", "log_offset", "msg_key", F.col("payload").cast("string").alias("value"))

"""The ingestion pipelines, as streaming jobs.

Each job reads a stream of topic records (or feed frames), applies the
message transforms and writes one or more sinks per micro-batch. All paths
are arguments; checkpoints keep progress, so a restart on the same
checkpoint reads nothing twice and a new checkpoint replays from the
earliest offset into the same (converging) tables.

    topic --> decode --> judge --> key, project --> keyed table (+ quarantine)
                                              \\--> cells --> cell table, read back
          --> decode --> envelope --> document table
          --> decode --> hourly text log
          --> decode --> prefix --> console
    frames --> judge --> filter --> normalise --> topic
"""

from __future__ import annotations

from collections.abc import Sequence
from typing import NamedTuple

from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tickwire.config import materialize
from tickwire.operators import messages as msgs
from tickwire.operators.cells import latest_message_cells, to_cells
from tickwire.operators.delivery import DELIVERY_OUTCOME, delivery_outcomes
from tickwire.operators.feed import frames_rejected, judge_frames, normalized_frames
from tickwire.operators.keyed import quotes_keyed_rows
from tickwire.operators.liveness import STALL, stalled_connections
from tickwire.operators.quotes import typed_quotes
from tickwire.operators.routing import route_to_clients
from tickwire.schemas import EXCHANGE_DAY, QUOTE_HISTORY
from tickwire.sinks.cells import CellTable
from tickwire.sinks.console import print_batch
from tickwire.sinks.documents import DocumentTable
from tickwire.sinks.keyed import KeyedTable
from tickwire.sinks.tables import BATCH_COLUMNS, ensure_table, read_batches, write_batch, writer_id
from tickwire.sinks.text_log import DEFAULT_MAX_RECORDS, write_text_batch
from tickwire.sinks.topic import PUBLISHED, note_keys, noted_keys, parquet_topic
from tickwire.streaming.runner import BatchSink, run_pipeline

QUARANTINE = T.StructType([
    T.StructField("topic", T.StringType()), T.StructField("partition_id", T.IntegerType()),
    T.StructField("log_offset", T.LongType()), T.StructField("value", T.StringType()), T.StructField("reason", T.StringType())])


class ReadBackError(RuntimeError):
    """Raised when rows read back after a write differ from the rows written."""


def quarantine_sink(spark: SparkSession, path: str, writer: str) -> BatchSink:
    """Rejected messages with their reason, appended per batch."""
    def sink(inspected: DataFrame, batch_id: int) -> None:
        rows = msgs.rejected(inspected).select(*msgs.POSITION, "value", F.col("msg.reason").alias("reason"))
        write_batch(rows, path, writer, batch_id)
    return sink


class RejectedMessageError(RuntimeError):
    """Raised by a pipeline asked to fail when a batch holds a rejected message."""


def fail_on_reject() -> BatchSink:
    """Stop the stream on the first batch that holds a rejected message
    (before anything of that batch is written)."""
    def sink(inspected: DataFrame, batch_id: int) -> None:
        bad = msgs.rejected(inspected).select(*msgs.POSITION, F.col("msg.reason").alias("reason")).first()
        if bad is not None:
            raise RejectedMessageError(
                f"batch {batch_id}: message {bad.topic}:{bad.partition_id}:{bad.log_offset} rejected ({bad.reason})")
    return sink


def keyed_sink(table: KeyedTable, writer: str) -> BatchSink:
    def sink(inspected: DataFrame, batch_id: int) -> None:
        table.upsert_batch(msgs.project_quotes(inspected), writer, batch_id)
    return sink


def fingerprint(df: DataFrame) -> tuple:
    """(row count, order-free checksum) of a DataFrame, computed by Spark."""
    h = F.xxhash64(*[F.col(c) for c in df.columns])
    return tuple(df.agg(F.count(F.lit(1)), F.coalesce(F.sum(h.cast("decimal(38,0)")), F.lit(0))).first())


def cell_sink(table: CellTable, writer: str, family: str = "cf1") -> BatchSink:
    """Put seven cells per accepted quote, then read the written rows back
    and check them (count and checksum) against what was put."""
    def sink(inspected: DataFrame, batch_id: int) -> None:
        written = table.put_rows(msgs.project_quotes(inspected), writer, batch_id, family=family)
        try:
            back = table.read_batch(writer, batch_id)
            if fingerprint(written.select(*back.columns)) != fingerprint(back):
                raise ReadBackError(f"cells read back after batch {batch_id} differ from the cells written")
        finally:
            written.unpersist()
    return sink


def judged(sink: BatchSink, light: bool = False) -> BatchSink:
    """Decode and judge a batch of topic records once, then hand it to ``sink``."""
    def run(records: DataFrame, batch_id: int) -> None:
        inspected = msgs.inspect_messages(msgs.decode_messages(records), light=light).persist(StorageLevel.MEMORY_AND_DISK)
        try:
            sink(inspected, batch_id)
        finally:
            inspected.unpersist()
    return run


def both(*sinks: BatchSink) -> BatchSink:
    def run(df: DataFrame, batch_id: int) -> None:
        for s in sinks:
            s(df, batch_id)
    return run


def run_keyed_table(spark: SparkSession, records: DataFrame, table_path: str, quarantine_path: str | None,
                    checkpoint: str, trigger: dict | None = None, table_name: str | None = None,
                    wait: bool = True, on_error: str = "quarantine", write: BatchSink | None = None) -> KeyedTable:
    """Topic -> keyed quote table.

    ``on_error``: ``quarantine`` writes rejected messages with their reason
    to ``quarantine_path``; ``skip`` drops them; ``fail`` stops the stream at
    the first batch holding one, before that batch writes anything. With
    ``wait=False`` the stream keeps running in the background (use a
    processing-time trigger); ``KeyedTable.read`` shows the table at any time.
    ``write`` puts the rows into another store instead: it gets the last row
    of each key in every batch, in order, and must replace rows whole.
    """
    table = KeyedTable(spark, table_path)
    table.ensure(table_name)
    w = writer_id(checkpoint)
    store = keyed_sink(table, w)
    if write:
        def store(inspected: DataFrame, batch_id: int) -> None:
            write(quotes_keyed_rows(msgs.project_quotes(inspected)), batch_id)
    if on_error == "quarantine":
        sink = both(quarantine_sink(spark, quarantine_path, w), store)
    elif on_error == "skip":
        sink = store
    elif on_error == "fail":
        sink = both(fail_on_reject(), store)
    else:
        raise ValueError(f"on_error must be quarantine, skip or fail, not {on_error!r}")
    run_pipeline(records, judged(sink), checkpoint, trigger, wait=wait)
    return table


class RunReport(NamedTuple):
    """What one run read and changed."""

    records: int
    rejected: int
    keys_written: int
    keys_new: int
    table_rows: int


def run_keyed_report(spark: SparkSession, records: DataFrame, table_path: str, quarantine_path: str,
                     checkpoint: str) -> RunReport:
    """Topic -> keyed quote table, as a scheduled run: resume, read what has arrived, end and report.

    A run that finds nothing new reads nothing and changes nothing.
    """
    table = KeyedTable(spark, table_path)
    table.ensure()
    w, before, sizes = writer_id(checkpoint), table.read().count(), {}

    def count(batch: DataFrame, batch_id: int) -> None:
        sizes[batch_id] = batch.count()

    run_pipeline(records, both(count, judged(both(quarantine_sink(spark, quarantine_path, w), keyed_sink(table, w)))), checkpoint)
    own = (F.col("writer") == w) & (F.col("batch") >= min(sizes)) if sizes else F.lit(False)
    rejected = read_batches(spark, quarantine_path, QUARANTINE).where(own).count()
    written = table.read_writes().where(own).select("row_key").distinct().count()
    after = table.read().count()
    return RunReport(sum(sizes.values()), rejected, written, after - before, after)


def run_quarantine(spark: SparkSession, records: DataFrame, quarantine_path: str, checkpoint: str,
                   trigger: dict | None = None, wait: bool = True) -> None:
    run_pipeline(records, judged(quarantine_sink(spark, quarantine_path, writer_id(checkpoint))),
                 checkpoint, trigger, wait=wait)


def read_quarantine(spark: SparkSession, path: str) -> DataFrame:
    return read_batches(spark, path, QUARANTINE).select(*QUARANTINE.fieldNames())


def run_cell_table(spark: SparkSession, records: DataFrame, table_path: str, checkpoint: str,
                   trigger: dict | None = None, wait: bool = True, family: str = "cf1",
                   write: BatchSink | None = None) -> CellTable:
    """Topic -> wide-column cell table with read-back of each batch.

    ``write`` puts the cells into another store instead: it gets the last
    value of each cell in every batch, in order.
    """
    table = CellTable(spark, table_path, families=(family,))
    table.ensure()
    store = cell_sink(table, writer_id(checkpoint), family)
    if write:
        def store(inspected: DataFrame, batch_id: int) -> None:
            write(latest_message_cells(to_cells(msgs.project_quotes(inspected), family)), batch_id)
    run_pipeline(records, judged(store), checkpoint, trigger, wait=wait)
    return table


def document_sink(table: DocumentTable, writer: str) -> BatchSink:
    def sink(decoded: DataFrame, batch_id: int) -> None:
        docs = msgs.wrap_documents(decoded, field=table.field, keep=msgs.POSITION)
        table.append_batch(docs, writer, batch_id)
    return sink


def decoded(sink: BatchSink) -> BatchSink:
    def run(records: DataFrame, batch_id: int) -> None:
        sink(msgs.decode_messages(records), batch_id)
    return run


def run_documents(spark: SparkSession, records: DataFrame, table_path: str, checkpoint: str,
                  field: str = "message", trigger: dict | None = None, wait: bool = True,
                  table_name: str | None = None, database_location: str | None = None) -> DocumentTable:
    """Topic -> append-only document table, one document per message."""
    table = DocumentTable(spark, table_path, field)
    table.ensure(table_name, database_location)
    run_pipeline(records, decoded(document_sink(table, writer_id(checkpoint))), checkpoint, trigger, wait=wait)
    return table


def run_text_log(records: DataFrame, path: str, checkpoint: str,
                 max_records_per_file: int = DEFAULT_MAX_RECORDS, trigger: dict | None = None, wait: bool = True) -> None:
    """Topic -> hourly text log, each batch committed in its own partitions
    under the hour buckets (a replayed batch rewrites only its own files)."""
    w = writer_id(checkpoint)

    def sink(dec: DataFrame, batch_id: int) -> None:
        write_text_batch(dec, path, w, batch_id, max_records_per_file)

    run_pipeline(records, decoded(sink), checkpoint, trigger, wait=wait)


def console_sink(prefix: str | None = "Received: ") -> BatchSink:
    def sink(decoded_df: DataFrame, batch_id: int) -> None:
        out = decoded_df if prefix is None else msgs.format_received(decoded_df, prefix)
        print_batch(out)
    return sink


def run_console(records: DataFrame, checkpoint: str, prefix: str = "Received: ",
                trigger: dict | None = None, wait: bool = True) -> None:
    """Topic -> console, every message printed in full (at least once)."""
    run_pipeline(records, decoded(console_sink(prefix)), checkpoint, trigger, wait=wait)


def run_archive_fan_out(spark: SparkSession, records: DataFrame, docs_path: str, log_path: str,
                        checkpoint: str, max_records_per_file: int = DEFAULT_MAX_RECORDS,
                        trigger: dict | None = None, wait: bool = True) -> DocumentTable:
    """One read of the topic feeding a document table (field ``value``) and
    the hourly text log; both are written per batch under one checkpoint."""
    table = DocumentTable(spark, docs_path, "value")
    table.ensure()
    w = writer_id(checkpoint)

    def log_sink(dec: DataFrame, batch_id: int) -> None:
        write_text_batch(dec, log_path, w, batch_id, max_records_per_file)

    run_pipeline(records, decoded_cached(both(document_sink(table, w), log_sink)), checkpoint, trigger, wait=wait)
    return table


def decoded_cached(sink: BatchSink) -> BatchSink:
    def run(records: DataFrame, batch_id: int) -> None:
        dec = msgs.decode_messages(records).persist(StorageLevel.MEMORY_AND_DISK)
        try:
            sink(dec, batch_id)
        finally:
            dec.unpersist()
    return run


def run_documents_console(spark: SparkSession, records: DataFrame, docs_path: str, checkpoint: str,
                          trigger: dict | None = None, wait: bool = True) -> DocumentTable:
    """One read feeding the document table (field ``message``) and the
    console (source text, unprefixed)."""
    table = DocumentTable(spark, docs_path, "message")
    table.ensure()
    w = writer_id(checkpoint)
    run_pipeline(records, decoded_cached(both(document_sink(table, w), console_sink(None))), checkpoint, trigger, wait=wait)
    return table


def run_store_fan_out(spark: SparkSession, make_records, root: str, trigger: dict | None = None) -> dict:
    """Keyed-table, cell-table and document consumers side by side, each a
    query with its own checkpoint (its own progress) on the same topic."""
    keyed = KeyedTable(spark, f"{root}/keyed")
    keyed.ensure()
    cells = CellTable(spark, f"{root}/cells")
    cells.ensure()
    docs = DocumentTable(spark, f"{root}/documents")
    docs.ensure()
    plans = {
        "keyed": (judged(both(quarantine_sink(spark, f"{root}/quarantine", writer_id(f"{root}/_cp/keyed")),
                              keyed_sink(keyed, writer_id(f"{root}/_cp/keyed")))), f"{root}/_cp/keyed"),
        "cells": (judged(cell_sink(cells, writer_id(f"{root}/_cp/cells"))), f"{root}/_cp/cells"),
        "documents": (decoded(document_sink(docs, writer_id(f"{root}/_cp/documents"))), f"{root}/_cp/documents"),
    }
    queries = [run_pipeline(make_records(), fn, cp, trigger, wait=False) for fn, cp in plans.values()]
    try:
        for q in queries:
            q.awaitTermination()
    finally:  # when one store fails, the others stop too
        for q in queries:
            q.stop()
    return {"keyed": keyed, "cells": cells, "documents": docs}


def _earlier(writer: str, batch_id: int) -> Column:
    """Rows of the batches before this one; a replayed batch doesn't count its own first attempt."""
    return (F.col("writer") != writer) | (F.col("batch") < batch_id)


def run_topic_merge(records: DataFrame, topic_path: str, checkpoint: str, target: str, ignore_fields: Sequence[str] = (),
                    trigger: dict | None = None, wait: bool = True, send: BatchSink | None = None,
                    range_seconds: int = 86_400) -> None:
    """Topics that several producers wrote from one feed -> one topic with each message once.

    Messages are the same if their JSON values are, whatever their spelling,
    apart from the top-level ``ignore_fields``. The first by log time stays, if
    the stream keeps to that order. Messages without an exchange time can't
    be told apart and all stay. Digests of what was published are kept beside
    the topic by exchange time, and a batch opens only the folders of its own
    times. ``send`` gets the same records, for instance to pass them on to a
    broker (``kafka_topic``).
    """
    w, seen = writer_id(checkpoint), f"{topic_path.rstrip('/')}-digests"
    ensure_table(records.sparkSession, topic_path, _published_schema(), partition_by=("writer", "batch"))

    def sink(inspected: DataFrame, batch_id: int) -> None:
        messages = msgs.first_of_same_content(msgs.accepted(inspected), ignore_fields, range_seconds)
        messages = messages.persist(StorageLevel.MEMORY_AND_DISK)
        try:
            known = materialize(noted_keys(messages, seen).where(_earlier(w, batch_id)).select("key"))
            fresh = materialize(messages.join(known, "key", "left_anti"))
            both(parquet_topic(topic_path, w), *filter(None, [send]))(fresh.select(
                F.lit(target).alias("topic"), "partition_id", F.col("topic").alias("source_topic"),
                F.col("log_offset").alias("source_offset"), "log_time", F.lit(None).cast("binary").alias("msg_key"),
                F.encode("value", "UTF-8").alias("payload")), batch_id)
            note_keys(fresh.where("key is not null"), seen, w, batch_id)
        finally:
            messages.unpersist()

    run_pipeline(records, judged(sink, light=True), checkpoint, trigger, wait=wait)


def run_feed_to_topic(spark: SparkSession, frames: DataFrame, topic_path: str, rejects_path: str,
                      checkpoint: str, topic: str, trigger: dict | None = None, wait: bool = True,
                      types: Sequence[str] = ("quote",), pairs: Sequence[str] = ("BTC/USD",),
                      heartbeat: bool = True, send: BatchSink | None = None, seen_path: str | None = None,
                      id_range: int = 1 << 20) -> None:
    """Landed frames -> topic: drop copies and non-objects (kept aside with
    their reason), keep the subscription's messages, normalise and publish.

    Frames may land late or again, in any batch. A frame is skipped if an
    earlier batch had its id. The ids are kept under ``seen_path`` (by default
    beside the topic) in a folder for every ``id_range`` of them, and a batch
    opens only the folders in which its own ids lie: its cost doesn't grow
    with the age of the topic, and the stream keeps no state. Records keep their
    frame id, which decides their offset. ``send`` gets the same records, for
    instance to pass them on to a broker (``kafka_topic``).
    """
    seen = seen_path or f"{topic_path.rstrip('/')}-frames"
    ensure_table(spark, topic_path, _published_schema(), partition_by=("writer", "batch"))
    w = writer_id(checkpoint)

    def ids(frames: DataFrame) -> DataFrame:
        return frames.select(F.col("frame_id").alias("key"), F.floor(F.col("frame_id") / id_range).cast("long").alias("key_range"))

    def sink(batch: DataFrame, batch_id: int) -> None:
        # Stored, because the batch below is cached and Spark refreshes what is cached from the paths written to.
        known = materialize(noted_keys(ids(batch), seen).where(_earlier(w, batch_id)).select(F.col("key").alias("frame_id")))
        fresh = judge_frames(batch).dropDuplicates(["frame_id"]).join(known, "frame_id", "left_anti")
        judged = fresh.persist(StorageLevel.MEMORY_AND_DISK)
        try:
            write_batch(frames_rejected(judged), rejects_path, w, batch_id)
            records = normalized_frames(judged, types, pairs, heartbeat).select(
                F.lit(topic).alias("topic"), F.lit(0).alias("partition_id"), F.lit("").alias("source_topic"),
                F.col("frame_id").alias("source_offset"), F.col("received_at").alias("log_time"),
                F.lit(None).cast("binary").alias("msg_key"), F.encode("value", "UTF-8").alias("payload"))
            both(parquet_topic(topic_path, w), *filter(None, [send]))(records, batch_id)
            note_keys(ids(judged), seen, w, batch_id)
        finally:
            judged.unpersist()

    run_pipeline(frames, sink, checkpoint, trigger, wait=wait)


def run_delivery_audit(frames: DataFrame, records: DataFrame, path: str, checkpoint: str, max_delay_seconds: float = 5.0,
                       trigger: dict | None = None, wait: bool = True) -> None:
    """Frames and topic records, two streams -> the outcome of every frame, with the text of those that were missed."""
    w = writer_id(checkpoint)

    def sink(outcomes: DataFrame, batch_id: int) -> None:
        write_batch(outcomes, path, w, batch_id, partition_by=("missed",))

    run_pipeline(delivery_outcomes(frames, records, max_delay_seconds), sink, checkpoint, trigger, wait=wait)


def read_delivery_outcomes(spark: SparkSession, path: str) -> DataFrame:
    """What ``run_delivery_audit`` has decided so far; ``where("missed")`` reads only the frames to send again."""
    missed = T.StructType([T.StructField("missed", T.BooleanType())])
    return read_batches(spark, path, DELIVERY_OUTCOME, partition_schema=missed).drop("writer", "batch")


def run_stall_alerts(frames: DataFrame, path: str, checkpoint: str, max_silence_seconds: float = 60.0,
                     trigger: dict | None = None, wait: bool = True, send: BatchSink | None = None) -> None:
    """Frames -> alerts for connections that are silent; a restart repeats none. ``send`` can pass them on to a pager."""
    w = writer_id(checkpoint)

    def sink(alerts: DataFrame, batch_id: int) -> None:
        both(lambda rows, n: write_batch(rows, path, w, n), *filter(None, [send]))(alerts, batch_id)

    run_pipeline(stalled_connections(frames, max_silence_seconds), sink, checkpoint, trigger, wait=wait)


def read_stall_alerts(spark: SparkSession, path: str) -> DataFrame:
    """All alerts given so far."""
    return read_batches(spark, path, T.StructType.fromDDL(STALL)).select("connection_id", "silent_since", "alert_at")


def run_mirror(spark: SparkSession, records: DataFrame, topic_path: str, checkpoint: str, target: str,
               trigger: dict | None = None, wait: bool = True, send: BatchSink | None = None) -> None:
    """Topic -> another topic: decoded text as the value, no key, the same
    partition, in the source's order within each partition (topics by name,
    then offset). A replayed batch republishes nothing new. ``send`` gets the
    same records, for instance to pass them on to a broker (``kafka_topic``)."""
    ensure_table(spark, topic_path, _published_schema(), partition_by=("writer", "batch"))
    w = writer_id(checkpoint)

    def sink(batch: DataFrame, batch_id: int) -> None:
        records = msgs.decode_messages(batch, keep=("log_time",)).select(
            F.lit(target).alias("topic"), "partition_id", F.col("topic").alias("source_topic"),
            F.col("log_offset").alias("source_offset"), "log_time", F.lit(None).cast("binary").alias("msg_key"),
            F.encode("value", "UTF-8").alias("payload"))
        both(parquet_topic(topic_path, w), *filter(None, [send]))(records, batch_id)

    run_pipeline(records, sink, checkpoint, trigger, wait=wait)


def run_client_topics(records: DataFrame, subscriptions: DataFrame, publish: BatchSink, checkpoint: str,
                      trigger: dict | None = None, wait: bool = True) -> None:
    """Topic -> a topic for each client, named after it, with the messages its subscriptions ask for.

    A message is published once to a client, however many of its
    subscriptions match, with its bytes unchanged and no key. ``publish`` is
    the target, such as ``parquet_topic`` or ``kafka_topic``.
    """
    def sink(batch: DataFrame, batch_id: int) -> None:
        inspected = msgs.inspect_messages(msgs.decode_messages(batch, keep=("log_time", "payload")), light=True)
        inspected = inspected.persist(StorageLevel.MEMORY_AND_DISK)
        try:
            publish(route_to_clients(inspected, subscriptions).select(
                F.col("client_name").alias("topic"), "partition_id", F.col("topic").alias("source_topic"),
                F.col("log_offset").alias("source_offset"), "log_time", F.lit(None).cast("binary").alias("msg_key"),
                "payload"), batch_id)
        finally:
            inspected.unpersist()

    run_pipeline(records, sink, checkpoint, trigger, wait=wait)


def run_quote_history(records: DataFrame, path: str, checkpoint: str, trigger: dict | None = None,
                      wait: bool = True) -> None:
    """Topic -> typed quotes, stored by exchange day."""
    w = writer_id(checkpoint)

    def sink(dec: DataFrame, batch_id: int) -> None:
        write_batch(typed_quotes(msgs.inspect_messages(dec, light=True)), path, w, batch_id, partition_by=("exchange_day",))

    run_pipeline(records, decoded(sink), checkpoint, trigger, wait=wait)


def read_quote_history(spark: SparkSession, path: str) -> DataFrame:
    """The typed quotes; a condition on ``exchange_day`` reads only those days."""
    return read_batches(spark, path, QUOTE_HISTORY, partition_schema=EXCHANGE_DAY).select(
        *msgs.POSITION, "symbol_id", "exchange_time", "exchange_day", "sequence", "ask_price", "ask_size", "bid_price", "bid_size")


def _published_schema() -> T.StructType:
    return T.StructType(list(PUBLISHED.fields) + list(BATCH_COLUMNS.fields))

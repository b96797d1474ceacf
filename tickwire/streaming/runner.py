"""Run a streaming DataFrame through micro-batch sinks.

A pipeline is a source stream, a chain of DataFrame transforms, and one or
more sinks. Each sink is a function ``(batch_df, batch_id) -> None`` that
writes idempotently by batch id. ``run_pipeline`` starts the stream with a
checkpoint; progress is recorded there, so a restart on the same checkpoint
resumes after the last committed batch and a new checkpoint replays from
the earliest offset.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark import StorageLevel
from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

BatchSink = Callable[[DataFrame, int], None]

AVAILABLE_NOW = {"availableNow": True}


def fan_out(sinks: Sequence[BatchSink]) -> BatchSink:
    """One batch function feeding several sinks from a single read.

    The batch is persisted so the source is read (and parsed) once for all
    sinks; each sink writes by batch id, so a replayed batch changes nothing.
    """
    sinks = list(sinks)

    def run(batch: DataFrame, batch_id: int) -> None:
        if len(sinks) == 1:
            sinks[0](batch, batch_id)
            return
        cached = batch.persist(StorageLevel.MEMORY_AND_DISK)
        try:
            for sink in sinks:
                sink(cached, batch_id)
        finally:
            cached.unpersist()

    return run


def run_pipeline(stream: DataFrame, sink: BatchSink | Sequence[BatchSink], checkpoint: str,
                 trigger: dict | None = None, name: str | None = None,
                 wait: bool = True) -> StreamingQuery:
    """Start ``stream`` into ``sink`` with progress kept in ``checkpoint``.

    ``trigger`` is passed to ``DataStreamWriter.trigger``; the default
    (``availableNow``) drains what has arrived and stops, which is how a
    scheduled run works. ``{"processingTime": "10 seconds"}`` runs
    continuously. With ``wait`` the call returns when the query stops and
    re-raises its failure.
    """
    batch_fn = fan_out(sink) if isinstance(sink, (list, tuple)) else sink
    writer = (stream.writeStream.foreachBatch(batch_fn)
              .option("checkpointLocation", checkpoint)
              .trigger(**(trigger or AVAILABLE_NOW)))
    if name:
        writer = writer.queryName(name)
    query = writer.start()
    if wait:
        query.awaitTermination()
    return query

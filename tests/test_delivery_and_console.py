"""Publishing at a constant cost per batch, the delivery audit, and what the console shows."""

import datetime as dt
import os
import subprocess
import sys
import tempfile

from conftest import bag

from tickwire.operators.delivery import delivery_by_minute
from tickwire.plans import pipelines as P
from tickwire.schemas import FEED_FRAME
from tickwire.sources.tables import stream_dir

START = dt.datetime(2026, 3, 2, tzinfo=dt.timezone.utc)


def frames(spark, ids):
    """Made-up heartbeats, one for each id and second."""
    rows = [(i, 1, START + dt.timedelta(seconds=i), '{"type":"heartbeat","n":%d}' % i) for i in ids]
    return spark.createDataFrame(rows, FEED_FRAME).coalesce(1)


def test_delivery_audit_settles_frames_as_the_feed_goes_on(spark):
    """Made-up delays: frame 0 at once and again, 1 too late, 2 never, 3 after exactly five seconds; 4 is still open."""
    run = tempfile.mkdtemp(prefix="audit-")

    def land(ids, records):
        rows = [(i, START + dt.timedelta(seconds=i + delay)) for i, delay in records]
        frames(spark, ids).write.mode("append").parquet(f"{run}/frames")
        spark.createDataFrame(rows, "frame_id long, log_time timestamp").coalesce(1).write.mode("append").parquet(f"{run}/records")
        P.run_delivery_audit(stream_dir(spark, f"{run}/frames", FEED_FRAME),
                             stream_dir(spark, f"{run}/records", spark.read.parquet(f"{run}/records").schema), f"{run}/outcomes", f"{run}/checkpoint")
        return P.read_delivery_outcomes(spark, f"{run}/outcomes")

    assert {r.frame_id for r in land([0, 0, 1, 2, 3], [(0, 0), (0, 1), (3, 5)]).where("not missed").collect()} == {0, 3}
    outcomes = land([200], [(1, 150), (150, 49)])
    assert bag(outcomes.where("missed").select("frame_id", "frame").collect()) == [
        (i, '{"type":"heartbeat","n":%d}' % i) for i in (1, 2)]
    assert [tuple(r)[1:] for r in delivery_by_minute(outcomes).collect()] == [(4, 2, 2, 2500.0, 5000)]


PRINTING = """
import sys
from pyspark.sql import SparkSession
from tickwire.sinks.console import print_batch
spark = SparkSession.builder.master("local[4]").config("spark.ui.enabled", "false").getOrCreate()
print_batch(spark.range(400).repartition(8).selectExpr("concat('Received: ', id, ' ', repeat('x', cast(id * 9 AS int)), ' end') AS value"))
print_batch(spark.range(1).selectExpr("concat('Received: long ', repeat('y', 50000), '\\\\nsecond line') AS value"))
"""


def test_console_shows_every_message_whole():
    """The tasks' own output, which only a process of its own lets a test read."""
    root = os.path.dirname(os.path.dirname(os.path.abspath(__file__)))
    done = subprocess.run([sys.executable, "-c", PRINTING], capture_output=True, text=True, cwd=root, timeout=300,
                          env={**os.environ, "PYTHONPATH": os.pathsep.join([root, os.environ.get("PYTHONPATH", "")])})
    printed = [line for line in (done.stdout + done.stderr).splitlines() if line.startswith(("Received: ", "second"))]
    assert bag(printed) == bag([*(f"Received: {i} {'x' * (i * 9)} end" for i in range(400)), "Received: long " + "y" * 50_000, "second line"])

"""Stall alerts and quoting sessions against plain loops, also when frames arrive in parts."""

import datetime as dt
import tempfile

import model
from conftest import bag
from tickwire.operators.quotes import timed_quotes
from tickwire.plans import flows as FL
from tickwire.plans import pipelines as P
from tickwire.schemas import FEED_FRAME
from tickwire.sources.tables import stream_dir

SECOND = dt.timedelta(seconds=1)


def stalls(frames, silence):
    """(connection, silent since) by the definition: silent for so long while the feed went on."""
    end, heard = max(t for _, t in frames), {}
    for connection, t in frames:
        heard.setdefault(connection, set()).add(t)
    return [(connection, before) for connection, times in heard.items() for line in [sorted(times)]
            for before, after in zip(line, [*line[1:], None]) if (end if after is None else after) > before + silence]


def test_stall_alerts(spark, folder):
    frames = [(r["connection_id"], r["received_at"].timestamp()) for r in model.rows(folder, "feed_frames")]
    for seconds in (60, 600):
        got = FL.stalled_feed_alerts(spark, folder, max_silence_seconds=seconds).collect()
        assert bag((r.connection_id, r.silent_since.timestamp()) for r in got) == bag(stalls(frames, seconds)) and got
        assert {r.alert_at - r.silent_since for r in got} == {seconds * SECOND}


def test_alerts_come_while_the_connection_is_silent_and_only_once(spark):
    """Made-up frames of two connections, landing in three parts; the stream stops and starts again after each."""
    start, run = dt.datetime(2026, 3, 2, tzinfo=dt.timezone.utc), tempfile.mkdtemp(prefix="stalls-")
    parts = [[(1, 0), (2, 0), (1, 50), (1, 100)],           # 2 falls silent
             [(1, 150), (2, 155), (1, 155), (2, 155)],      # 2 is back; 1 falls silent
             [(2, 200), (2, 250), (2, 1000)]]               # 2 is silent and back; 1 still is
    given = []
    for part in parts:
        rows = [(n, connection, start + at * SECOND, "") for n, (connection, at) in enumerate(part)]
        spark.createDataFrame(rows, FEED_FRAME).coalesce(1).write.mode("append").parquet(f"{run}/frames")
        frames = stream_dir(spark, f"{run}/frames", FEED_FRAME)
        P.run_stall_alerts(frames, f"{run}/alerts", f"{run}/checkpoint")
        alerts = P.read_stall_alerts(spark, f"{run}/alerts").collect()
        given.append(sorted((r.connection_id, (r.silent_since.astimezone(dt.timezone.utc) - start) // SECOND) for r in alerts))
    assert given == [[(2, 0)], [(2, 0)], [(1, 155), (2, 0), (2, 250)]]


def sessions(quotes, pause):
    lines = {}
    for q in quotes:
        lines.setdefault(q["sym"], []).append(q["t"])
    for symbol, times in lines.items():
        times.sort()
        begun = [k for k, t in enumerate(times) if k == 0 or t - times[k - 1] >= pause * SECOND]
        for first, after in zip(begun, [*begun[1:], len(times)]):
            away = (times[first] - times[first - 1]) / SECOND if first else None
            yield symbol, times[first].timestamp(), times[after - 1].timestamp(), after - first, away

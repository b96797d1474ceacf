"""Patterns in a symbol's price line."""

from __future__ import annotations

import sys
from bisect import bisect_left, bisect_right
from typing import NamedTuple

import numpy as np
import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickwire.config import materialize
from tickwire.operators.sequence import DEFAULT_CHUNK_ROWS, positions, sized_time_chunk

# The functions below run in executor Python workers; ship them by value.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


class Drops(NamedTuple):
    start: np.ndarray  # places of all quotes from which the price drops and recovers in time, rising
    bottom: np.ndarray  # where each has dropped far enough
    end: np.ndarray    # where each has recovered


def possible_drops(at: np.ndarray, mid: np.ndarray, count: int, min_drop: float, max_time: int) -> Drops:
    """Drops that start at one of the first ``count`` quotes, overlapping ones included.

    Read backwards, the quotes lower than all between them and the current
    one form a list that is sorted by price: the first quote below any limit
    is found in it by bisection. The same goes for recoveries, looked up where the drop has come.
    """
    bottoms: dict[int, list[int]] = {}
    places, lower = [], []
    for k in range(len(mid) - 1, -1, -1):
        if k < count and mid[k] > 0:
            found = bisect_right(lower, (1 - min_drop) * mid[k]) - 1
            if found >= 0 and at[places[found]] - at[k] <= max_time:
                bottoms.setdefault(places[found], []).append(k)
        while lower and lower[-1] >= mid[k]:
            lower.pop()
            places.pop()
        lower.append(mid[k])
        places.append(k)
    drops = []
    places, higher = [], []  # higher: negated prices, so that they rise
    for k in range(len(mid) - 1, -1, -1):
        for start in bottoms.get(k, ()):
            found = bisect_right(higher, -mid[start]) - 1
            if found >= 0 and at[places[found]] - at[start] <= max_time:
                drops.append((start, k, places[found]))
        while higher and higher[-1] >= -mid[k]:
            higher.pop()
            places.pop()
        higher.append(-mid[k])
        places.append(k)
    return Drops(*np.array(sorted(drops), np.int64).reshape(-1, 3).T)


def flash_drops(quotes: DataFrame, min_drop: float = 0.002, max_time_seconds: float = 3600.0,
                chunk_rows: int = DEFAULT_CHUNK_ROWS) -> DataFrame:
    """Where a symbol's mid price fell by ``min_drop`` of itself and was back within ``max_time_seconds``.

    ``quotes`` as ``timed_quotes`` gives them. Drops don't overlap: the
    earliest start counts, then the earliest from that drop's end on. A
    symbol's line is cut into stretches of about ``chunk_rows`` quotes at
    most, but never shorter than a drop may last, and each stretch also sees
    that much of the next one: every drop lies whole in one task.
    Which drop a stretch begins with depends on the stretches before. So each
    first reports, for any place from which it may start, where its last drop
    ends; a pass over these short tables hands each stretch its place.
    """
    width = max(1, round(max_time_seconds * 1_000_000))
    rows = quotes.select("symbol_id", "topic", "partition_id", "log_offset", "instant", ((F.col("ask") + F.col("bid")) / 2).alias("mid"))
    rows = materialize(rows)
    order = ["instant", "log_offset", "partition_id", "topic"]
    line = positions(rows, ["symbol_id"], order, "place", sized_time_chunk(rows, ["symbol_id"], "instant", chunk_rows))
    line = materialize(line.withColumn("period", F.floor(F.unix_micros("instant") / width).cast("long")))
    fullest = line.groupBy("symbol_id", "period").count().agg(F.max("count")).first()[0] or 1
    periods = max(1, chunk_rows // fullest)
    own = F.floor(F.col("period") / periods).cast("long")
    stretches = F.when(F.col("period") % periods == 0, F.array(own, own - 1)).otherwise(F.array(own))
    seen = line.select("symbol_id", "place", own.alias("own"), F.unix_micros("instant").alias("at"), "mid",
                       F.explode(stretches).alias("stretch"))

    def found(part: pd.DataFrame) -> tuple[np.ndarray, np.ndarray, Drops]:
        part = part.sort_values("place")
        count = int((part["own"] == part["stretch"]).sum())
        mid = part["mid"].to_numpy()
        return part["place"].to_numpy(), mid, possible_drops(part["at"].to_numpy(), mid, count, min_drop, width)

    def table(key: tuple, part: pd.DataFrame) -> pd.DataFrame:
        place, _, drops = found(part)
        last = drops.end.copy()
        following = np.searchsorted(drops.start, drops.end)
        for k in range(len(last) - 1, -1, -1):
            if following[k] < len(last):
                last[k] = last[following[k]]
        closing = np.flatnonzero(np.append(last[1:] != last[:-1], True)[:len(last)])  # one row for all starts that end alike
        return pd.DataFrame({"symbol_id": key[0], "stretch": key[1], "until": place[drops.start[closing]], "free": place[last[closing]]})

    def hand_over(tables: pd.DataFrame) -> pd.DataFrame:
        free, handed = 0, []
        for (symbol, number), part in tables.sort_values(["stretch", "until"]).groupby(["symbol_id", "stretch"]):
            handed.append((symbol, number, free))
            row = bisect_left(part["until"].tolist(), free)
            free = int(part["free"].iloc[row]) if row < len(part) else free
        return pd.DataFrame(handed, columns=["symbol_id", "stretch", "free"])

    def choose(part: pd.DataFrame) -> pd.DataFrame:
        place, mid, drops = found(part)
        free, chosen = int(np.searchsorted(place, part["free"].iloc[0])), []
        while (k := int(np.searchsorted(drops.start, free))) < len(drops.start):
            start, free = int(drops.start[k]), int(drops.end[k])
            chosen.append((part["symbol_id"].iloc[0], place[start], place[free], mid[start:free].min()))
        return pd.DataFrame(chosen, columns=["symbol_id", "place", "end_place", "low_mid"])

    keys = ["symbol_id", "stretch"]
    tables = materialize(seen.groupBy(*keys).applyInPandas(table, "symbol_id string, stretch long, until long, free long"))
    starts = tables.groupBy("symbol_id").applyInPandas(hand_over, "symbol_id string, stretch long, free long")
    drops = seen.join(starts, keys).groupBy(*keys).applyInPandas(choose, "symbol_id string, place long, end_place long, low_mid double")
    ends = line.select("symbol_id", F.col("place").alias("end_place"), F.col("instant").alias("ended_at"))
    return line.join(drops, ["symbol_id", "place"]).join(ends, ["symbol_id", "end_place"]).select(
        "symbol_id", "topic", "partition_id", "log_offset", F.col("instant").alias("started_at"), "ended_at",
        F.col("mid").alias("start_mid"), "low_mid")

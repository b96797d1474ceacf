"""Keyed quote rows: last write wins, merges and lookups.

"Last" is arrival order on the topic, the greatest (log_offset, partition_id,
topic), never the message's sequence or exchange time, unless a job asks for
another order. A later message replaces the whole row, so a later '' or
NULL overwrites an earlier value.

All reductions are ``max_by`` aggregations over a struct of the row: Spark
runs them as a partial aggregation in each task and one shuffle on the key,
so a hot key (every heartbeat shares 'default_row_key') is reduced to one
row per task before it is shuffled.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickwire.config import materialize
from tickwire.functions.columns import integer_sort_key, log_position
from tickwire.functions.jsontext import QUOTE_FIELDS
from tickwire.operators.sequence import DEFAULT_CHUNK_ROWS, running_max, sized_time_chunk
from tickwire.schemas import KEYED_COLUMNS

VALUE_COLUMNS = list(QUOTE_FIELDS)


def latest_by_key(rows: DataFrame, keys: Sequence[str] = ("row_key",),
                  values: Sequence[str] = VALUE_COLUMNS, order: Column | None = None) -> DataFrame:
    """One row per key with the values of its greatest ``order`` (default: arrival)."""
    order = log_position() if order is None else order
    vals = [v for v in values if v not in keys]
    best = F.max_by(F.struct(*vals), order)
    return (rows.groupBy(*keys).agg(best.alias("_last"))
            .select(*keys, *[F.col("_last." + v).alias(v) for v in vals]))


def quotes_keyed_rows(projected: DataFrame) -> DataFrame:
    """The keyed quote table a full consumption of the topic leaves."""
    return latest_by_key(projected).select(*KEYED_COLUMNS)


def latest_by_key_and_symbol(projected: DataFrame) -> DataFrame:
    """Last write wins per (row_key, symbol_id); NULL symbols form their own group."""
    return latest_by_key(projected, keys=("row_key", "symbol_id")).select(*KEYED_COLUMNS)


def latest_by_sequence(projected: DataFrame, seq_col: str = "seq_int") -> DataFrame:
    """Last write wins per row key, ordered by the message's integer sequence.

    Non-integer sequences sort before every integer; ties go to arrival order.
    Integers of any length compare exactly.
    """
    order = F.struct(integer_sort_key(F.col(seq_col)).alias("seq"), log_position().alias("pos"))
    return latest_by_key(projected, order=order).select(*KEYED_COLUMNS)


def merge_keyed(existing: DataFrame, updates: DataFrame) -> DataFrame:
    """Upsert: rows of ``updates`` replace or add whole rows of ``existing``.

    Every update is newer than every existing row. Expressed as a full outer
    join on row_key; applying the same updates twice gives the same table.
    """
    e = existing.select(*KEYED_COLUMNS).alias("e")
    u = updates.select(*KEYED_COLUMNS, F.lit(True).alias("_hit")).alias("u")
    joined = e.join(u, F.col("e.row_key") == F.col("u.row_key"), "full_outer")
    pick = [F.when(F.col("u._hit"), F.col("u." + c)).otherwise(F.col("e." + c)).alias(c) for c in KEYED_COLUMNS]
    return joined.select(*pick)


def upsert_change_summary(existing: DataFrame, updates: DataFrame) -> DataFrame:
    """Classify each updated key as insert, update or unchanged, with the number
    of the seven columns that differ (NULL equals NULL)."""
    e = existing.select(*KEYED_COLUMNS, F.lit(True).alias("_found")).alias("e")
    u = updates.select(*KEYED_COLUMNS).alias("u")
    joined = u.join(e, F.col("u.row_key") == F.col("e.row_key"), "left")
    diffs = [F.when(~F.col("u." + c).eqNullSafe(F.col("e." + c)), 1).otherwise(0) for c in VALUE_COLUMNS]
    n_diff = diffs[0]
    for d in diffs[1:]:
        n_diff = n_diff + d
    found = F.coalesce(F.col("e._found"), F.lit(False))
    changed = F.when(found, n_diff).otherwise(F.lit(len(VALUE_COLUMNS))).cast("int")
    action = (F.when(~found, F.lit("insert")).when(n_diff == 0, F.lit("unchanged")).otherwise(F.lit("update")))
    return joined.select(F.col("u.row_key").alias("row_key"), action.alias("action"),
                         changed.alias("changed_columns"))


def lookup_rows(stored: DataFrame, requests: DataFrame) -> DataFrame:
    """Stored rows whose key was requested, byte for byte; each row once.

    Requested keys are de-duplicated first (a partial aggregation), so a key
    asked for very often is one row on the lookup side of the join.
    """
    keys = requests.select("row_key").where(F.col("row_key").isNotNull()).distinct()
    return stored.join(keys, "row_key", "left_semi")


def lookup_requests(stored: DataFrame, requests: DataFrame) -> DataFrame:
    """Answer every request with the stored row or a not-found flag."""
    s = stored.select(*KEYED_COLUMNS, F.lit(True).alias("_found")).alias("s")
    r = requests.select("request_id", "row_key").alias("r")
    joined = r.join(s, F.col("r.row_key") == F.col("s.row_key"), "left")
    return joined.select(
        "r.request_id", F.coalesce(F.col("s._found"), F.lit(False)).alias("found"),
        F.col("r.row_key").alias("row_key"), *[F.col("s." + c).alias(c) for c in VALUE_COLUMNS])


def lookup_as_of_request(projected: DataFrame, requests: DataFrame, chunk_rows: int = DEFAULT_CHUNK_ROWS) -> DataFrame:
    """Answer each request with the keyed row as it stood at the request time:
    the last message (arrival order) with that key whose record time is at
    or before ``requested_at``.

    An as-of join without pairing requests and messages: both are put on one
    time line per key (messages before requests at equal times), and each
    request takes the running maximum of (arrival position, row) over the
    messages before it. The running maximum works on chunks of at most
    ``chunk_rows`` rows, so a hot key does not land in one task. Messages of keys that no request names are
    dropped first by a semi join.
    """
    req = requests.select("request_id", "row_key", "requested_at")
    wanted = req.where(F.col("row_key").isNotNull()).select("row_key").distinct()
    row_type = F.struct(log_position().alias("pos"), F.struct(*VALUE_COLUMNS).alias("vals"))
    m = materialize(projected.join(wanted, "row_key", "left_semi")
                    .select("row_key", F.col("log_time").alias("t"), F.lit(0).alias("kind"),
                            F.lit(None).cast("long").alias("request_id"), row_type.alias("val")))
    r = (req.where(F.col("row_key").isNotNull())
         .select("row_key", F.col("requested_at").alias("t"), F.lit(1).alias("kind"), "request_id",
                 F.lit(None).cast(m.schema["val"].dataType).alias("val")))
    line = m.unionByName(r)
    line = running_max(line, ["row_key"], ["t", "kind", "request_id"], F.col("val"), "last",
                       sized_time_chunk(line, ["row_key"], "t", chunk_rows), inclusive=True)
    answers = line.where(F.col("kind") == 1).select("request_id", "last")
    out = req.join(answers, "request_id", "left")
    return out.select(
        "request_id", F.col("last").isNotNull().alias("found"), "row_key",
        *[F.col("last.vals." + c).alias(c) for c in VALUE_COLUMNS])


# Equivalent SQL (DuckDB dialect, tables as views) stating the same results.

STORED_QUOTES_SQL = """
SELECT row_key, ask_price, ask_size, bid_price, bid_size, symbol_id, sequence, type FROM stored_quotes
"""

LOOKUP_ROWS_SQL = """
SELECT s.* FROM stored_quotes s
WHERE s.row_key IN (SELECT row_key FROM lookup_keys WHERE row_key IS NOT NULL)
"""

LOOKUP_REQUESTS_SQL = """
SELECT r.request_id, s.row_key IS NOT NULL AS found, r.row_key,
       s.ask_price, s.ask_size, s.bid_price, s.bid_size, s.symbol_id, s.sequence, s.type
FROM lookup_keys r LEFT JOIN stored_quotes s ON s.row_key = r.row_key
"""

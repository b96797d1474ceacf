"""Wide-column cells against equivalent SQL and hand-written puts."""

import datetime as dt

import duckdb
import pytest
from conftest import bag

from tickwire.operators import cells as C
from tickwire.operators import analytics as A
from tickwire.plans import flows as FL
from tickwire.plans import reports as R
from tickwire.sources import topic

TABLES = ["quote_log", "feed_frames", "cell_puts", "stored_quotes", "lookup_keys", "subscriptions", "committed_offsets"]


def duck(folder, sql):
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM '{folder}/{t}.parquet'")
    return con.execute(sql).fetchall()


def norm(v):
    if isinstance(v, dt.datetime):
        return v.astimezone(dt.timezone.utc).replace(tzinfo=None) if v.tzinfo else v
    if isinstance(v, (bytes, bytearray, memoryview)):
        return bytes(v)
    return v


def norm_rows(rows):
    return bag(tuple(norm(v) for v in r) for r in rows)


def test_cell_rows_map_matches_sql(spark, folder):
    got = {(r.table_name, r.row_key): (dict(r.cells), r.n_cells) for r in R.cell_rows_map(spark, folder).collect()}
    exp = {(t, k): (dict(m), n) for t, k, m, n in duck(folder, C.CELL_ROWS_MAP_SQL)}
    assert got == exp


def test_messages_per_minute_matches_sql(spark, folder):
    got = norm_rows(FL.messages_per_minute(spark, folder).collect())
    assert got == norm_rows(duck(folder, A.MESSAGES_PER_MINUTE_SQL))


def test_partial_put_keeps_other_cells(spark):
    # These puts are made up for the test.
    t0 = dt.datetime(2026, 3, 2, 10, 0, 0)
    rows = [(1, 1, "my_table", "row1", "cf1", "column1", "value1", t0),
            (2, 1, "my_table", "row1", "cf1", "column2", "value2", t0),
            (3, 2, "my_table", "row1", "cf1", "column1", "newer", t0 + dt.timedelta(seconds=1)),
            (4, 3, "my_table", "row1", "CF1", "column1", "other family", t0)]
    puts = spark.createDataFrame(rows, "cell_id long, put_id long, table_name string, row_key string, family string, "
                                       "qualifier string, cell_value string, put_time timestamp")
    latest = {(r.family, r.qualifier): r.value for r in C.latest_cells(puts).collect()}
    assert latest == {("cf1", "column1"): "newer", ("cf1", "column2"): "value2", ("CF1", "column1"): "other family"}
    looked = C.lookup_cells(C.latest_cells(puts), spark.createDataFrame([("row1",), (None,), ("ROW1",)], "row_key string"))
    assert looked.count() == 3


def test_change_log_with_small_chunks_equals_plain_window(spark, folder):
    puts = R.cell_puts(spark, folder)
    assert bag(C.cell_change_log(puts, chunk_rows=3).collect()) == bag(C.cell_change_log(puts, 10 ** 8).collect())


def test_cell_rows_map_with_colliding_names(spark):
    # Cells made up for the test: 'a:b' + 'c' and 'a' + 'b:c' spell the same key.
    t0 = dt.datetime(2026, 3, 2, 10, 0, 0)
    rows = [("t", "r", "a:b", "c", "x", t0), ("t", "r", "a", "b:c", "y", t0), ("t", "r", "cf1", "q", "z", t0)]
    latest = spark.createDataFrame(rows, "table_name string, row_key string, family string, qualifier string, "
                                         "value string, put_time timestamp")
    row = C.cell_rows_map(latest).first()
    assert dict(row.cells) == {"a:b:c": "x", "cf1:q": "z"} and row.n_cells == 2

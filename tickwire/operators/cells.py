"""Wide-column cells: 'family:qualifier' cells under a row key.

A put names some cells of a row; it replaces those cells and leaves the
others alone, so last write wins per cell, not per row. Cells are kept in
long form (row_key, family, qualifier, value); ``cell_rows_map`` gives the
row form with one map per row.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickwire.functions.columns import log_position
from tickwire.functions.jsontext import QUOTE_FIELDS
from tickwire.operators.sequence import DEFAULT_CHUNK_ROWS, previous_value, sized_time_chunk

CELL_KEY = ["table_name", "row_key", "family", "qualifier"]


def to_cells(rows: DataFrame, family: str = "cf1", columns: Sequence[str] = QUOTE_FIELDS,
             keep: Sequence[str] = ("topic", "partition_id", "log_offset")) -> DataFrame:
    """One cell per column of each row: family ``family``, qualifier the column name."""
    entries = F.array(*[F.struct(F.lit(c).alias("qualifier"), F.col(c).alias("value")) for c in columns])
    extra = [c for c in keep if c in rows.columns]
    return (rows.select(*extra, "row_key", F.inline(entries))
            .select(*extra, "row_key", F.lit(family).alias("family"), "qualifier", "value"))


def from_cells(cells: DataFrame, family: str = "cf1", columns: Sequence[str] = QUOTE_FIELDS) -> DataFrame:
    """Cells back to one flat row per row key, a column per qualifier (NULL when absent).

    A pivot over a fixed list of qualifiers: one aggregation, no join.
    """
    c = cells.where(F.col("family") == family)
    aggs = [F.max(F.when(F.col("qualifier") == q, F.col("value"))).alias(q) for q in columns]
    return c.groupBy("row_key").agg(*aggs)


def latest_cells(puts: DataFrame, order: Column | None = None) -> DataFrame:
    """Per-cell last write wins over a put log: by default latest put_time,
    then put_id, then cell_id; pass ``order`` for another ordering."""
    order = F.struct("put_time", "put_id", "cell_id") if order is None else order
    return (puts.groupBy(*CELL_KEY)
            .agg(F.max_by(F.struct("cell_value", "put_time"), order).alias("w"))
            .select(*CELL_KEY, F.col("w.cell_value").alias("value"), F.col("w.put_time").alias("put_time")))


def cell_rows_map(latest: DataFrame) -> DataFrame:
    """Row form: one map 'family:qualifier' -> value per (table_name, row_key).

    A row holds one entry per cell, so the collected list is bounded by the
    row's width. Should two cells spell the same key (a ':' inside a family
    or qualifier name), the entry that sorts first is kept instead of
    failing the map.
    """
    entry = F.struct(F.concat_ws(":", "family", "qualifier").alias("k"), F.col("value").alias("v"))
    entries = F.array_sort(F.collect_list(entry))
    unique = F.filter(entries, lambda x, i: (i == 0) | (F.element_at(entries, i).getField("k") != x.getField("k")))
    return (latest.groupBy("table_name", "row_key")
            .agg(F.map_from_entries(unique).alias("cells"))
            .withColumn("n_cells", F.size("cells").cast("long")))


def cell_change_log(puts: DataFrame, chunk_rows: int = DEFAULT_CHUNK_ROWS) -> DataFrame:
    """Every cell write with the value it replaced and whether the cell changed.

    Cells written very often are worked on in chunks of at most ``chunk_rows`` writes.
    """
    out = previous_value(puts, CELL_KEY, ["put_time", "put_id", "cell_id"], F.col("cell_value"),
                         "previous_value", sized_time_chunk(puts, CELL_KEY, "put_time", chunk_rows))
    changed = F.col("previous_value").isNull() | (F.col("previous_value") != F.col("cell_value"))
    return out.select("cell_id", *CELL_KEY, "cell_value", "previous_value", changed.alias("changed"))


def lookup_cells(latest: DataFrame, requests: DataFrame) -> DataFrame:
    """Latest cells of the rows that requests name, keys matched byte for byte."""
    keys = requests.select("row_key").where(F.col("row_key").isNotNull()).distinct()
    return latest.join(keys, "row_key", "left_semi").select("row_key", "family", "qualifier", "value")


def latest_message_cells(cells: DataFrame) -> DataFrame:
    """Last message's value per cell; a NULL value writes no cell."""
    return (cells.where(F.col("value").isNotNull())
            .groupBy("row_key", "family", "qualifier")
            .agg(F.max_by("value", log_position()).alias("value")))


def merge_cells(existing: DataFrame, newer: DataFrame) -> DataFrame:
    """Cells of ``newer`` replace same-named cells of ``existing``; others stay."""
    key = ["row_key", "family", "qualifier"]
    e = existing.select(*key, F.col("value").alias("_old"))
    n = newer.select(*key, F.col("value").alias("_new"))
    return (e.join(n, key, "full_outer")
            .select(*key, F.coalesce(F.col("_new"), F.col("_old")).alias("value")))


def store_differences(keyed: DataFrame, cells: DataFrame, family: str = "cf1") -> DataFrame:
    """Rows on which a keyed table and a cell table disagree: (row_key, status, fields).

    ``status`` is only_keyed, only_cells or differs; ``fields`` names the
    quote fields whose values differ, a missing row or cell counting as NULL.
    Cells of other families and qualifiers don't count.
    """
    counted = cells.where((F.col("family") == family) & F.col("qualifier").isin(list(QUOTE_FIELDS)))
    rows = from_cells(counted, family=family).select("row_key", F.struct(*QUOTE_FIELDS).alias("cells"))
    both = keyed.select("row_key", F.struct(*QUOTE_FIELDS).alias("keyed")).join(rows, "row_key", "full_outer")
    fields = F.array_compact(F.array(*(F.when(~F.col(f"keyed.{f}").eqNullSafe(F.col(f"cells.{f}")), F.lit(f))
                                       for f in sorted(QUOTE_FIELDS))))
    status = (F.when(F.col("cells").isNull(), "only_keyed").when(F.col("keyed").isNull(), "only_cells")
              .when(F.size("fields") > 0, "differs"))
    return (both.withColumn("fields", fields).withColumn("status", status)
            .where(F.col("status").isNotNull()).select("row_key", "status", "fields"))


# Equivalent SQL (DuckDB dialect, tables as views) stating the same results.

LATEST_CELLS_SQL = """
SELECT table_name, row_key, family, qualifier, cell_value AS value, put_time
FROM cell_puts
QUALIFY row_number() OVER (PARTITION BY table_name, row_key, family, qualifier
                           ORDER BY put_time DESC, put_id DESC, cell_id DESC) = 1
"""

CELL_ROWS_MAP_SQL = """
WITH latest AS (""" + LATEST_CELLS_SQL + """)
SELECT table_name, row_key, map(list(family || ':' || qualifier), list(value)) AS cells,
       count(*) AS n_cells
FROM latest GROUP BY table_name, row_key
"""

CELLS_TO_ROWS_SQL = """
WITH latest AS (""" + LATEST_CELLS_SQL + """)
SELECT row_key,
       max(value) FILTER (WHERE family = 'cf1' AND qualifier = 'ask_price') AS ask_price,
       max(value) FILTER (WHERE family = 'cf1' AND qualifier = 'ask_size') AS ask_size,
       max(value) FILTER (WHERE family = 'cf1' AND qualifier = 'bid_price') AS bid_price,
       max(value) FILTER (WHERE family = 'cf1' AND qualifier = 'bid_size') AS bid_size,
       max(value) FILTER (WHERE family = 'cf1' AND qualifier = 'symbol_id') AS symbol_id,
       max(value) FILTER (WHERE family = 'cf1' AND qualifier = 'sequence') AS sequence,
       max(value) FILTER (WHERE family = 'cf1' AND qualifier = 'type') AS type
FROM latest WHERE table_name = 'quote_cells' AND family = 'cf1'
GROUP BY row_key
"""

CELL_CHANGE_LOG_SQL = """
WITH w AS (
  SELECT *, lag(cell_value) OVER (PARTITION BY table_name, row_key, family, qualifier
                                  ORDER BY put_time, put_id, cell_id) AS previous_value
  FROM cell_puts)
SELECT cell_id, table_name, row_key, family, qualifier, cell_value, previous_value,
       previous_value IS NULL OR previous_value <> cell_value AS changed
FROM w
"""

LOOKUP_CELLS_SQL = """
WITH latest AS (""" + LATEST_CELLS_SQL + """)
SELECT row_key, family, qualifier, value FROM latest
WHERE table_name = 'quote_cells'
  AND row_key IN (SELECT row_key FROM lookup_keys WHERE row_key IS NOT NULL)
"""

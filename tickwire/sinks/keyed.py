"""Keyed quote table: one row per row_key, last write wins, upserted per batch.

Parquet has no in-place upsert, so the table is a base snapshot plus one
reduced delta per micro-batch. Each delta keeps the arrival position of its
rows; reading the table applies last write wins across base and deltas
(base rows are older than any message). Compaction is the same read written
to a new base. A table format with MERGE support can replace this class.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tickwire.functions.columns import log_position
from tickwire.operators.keyed import latest_by_key
from tickwire.schemas import KEYED_COLUMNS, KEYED_ROW
from tickwire.sinks.tables import ensure_table, read_batches, register_table, write_batch

POSITION_TYPE = T.StructType([
    T.StructField("log_offset", T.LongType()), T.StructField("partition_id", T.IntegerType()),
    T.StructField("topic", T.StringType())])
DELTA_SCHEMA = T.StructType(list(KEYED_ROW.fields) + [T.StructField("pos", POSITION_TYPE)])


def arrival_order() -> Column:
    """Sorts stored rows by arrival; seeded rows have no position and come first."""
    return F.struct(F.col("pos").isNotNull().alias("arrived"), F.col("pos"))


class KeyedTable:
    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = path.rstrip("/")
        self.writes_name: str | None = None

    @property
    def base_path(self) -> str:
        return self.path + "/base"

    @property
    def delta_path(self) -> str:
        return self.path + "/delta"

    def ensure(self, name: str | None = None, database_location: str | None = None) -> None:
        """Create the table with its eight text columns if it is absent.

        With ``name``, the catalog gets a view of that name with the current
        rows, over a table ``<name>_writes`` of all rows written.
        """
        ensure_table(self.spark, self.base_path, KEYED_ROW)
        if name:
            self.writes_name = f"{name}_writes"
            register_table(self.spark, self.writes_name, DELTA_SCHEMA, self.path, database_location)
            fields = ", ".join(KEYED_COLUMNS[1:])
            self.spark.sql(f"""
                CREATE VIEW IF NOT EXISTS {name} AS SELECT row_key, last.* FROM (
                  SELECT row_key, max_by(struct({fields}), struct(pos IS NOT NULL AS arrived, pos)) AS last
                  FROM {self.writes_name} GROUP BY row_key)""")

    def seed(self, rows: DataFrame) -> None:
        """Write existing rows as the base snapshot (older than any message)."""
        rows.select(*KEYED_COLUMNS).write.mode("overwrite").parquet(self.base_path)

    def upsert_batch(self, projected: DataFrame, writer: str, batch_id: int) -> None:
        """Reduce one batch of projected quotes to its last row per key and
        write it as the batch's delta."""
        with_pos = projected.withColumn("pos", log_position())
        reduced = latest_by_key(with_pos, values=[*KEYED_COLUMNS[1:], "pos"], order=F.col("pos"))
        write_batch(reduced.select(*KEYED_COLUMNS, "pos"), self.delta_path, writer, batch_id)
        if self.writes_name:
            self.spark.catalog.refreshTable(self.writes_name)

    def compact(self, new_path: str) -> "KeyedTable":
        """Write the current rows, with their arrival positions, as the base of a new table at ``new_path``.

        Nothing is removed here; readers and writers switch to the new table.
        A later write with an earlier position loses there as it would here.
        """
        target = KeyedTable(self.spark, new_path)
        self._latest().write.mode("errorifexists").parquet(target.base_path)
        return target

    def read_writes(self) -> DataFrame:
        """What each batch wrote: rows with their arrival position, writer and batch."""
        return read_batches(self.spark, self.delta_path, DELTA_SCHEMA)

    def _latest(self) -> DataFrame:
        base = self.spark.read.schema(DELTA_SCHEMA).parquet(self.base_path)
        deltas = self.read_writes().select(*DELTA_SCHEMA.fieldNames())
        return latest_by_key(base.unionByName(deltas), values=[*KEYED_COLUMNS[1:], "pos"], order=arrival_order())

    def read(self) -> DataFrame:
        return self._latest().select(*KEYED_COLUMNS)

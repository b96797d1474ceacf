"""Wide-column cell table: cells (row_key, family, qualifier, value), last
write wins per cell, put per micro-batch and read back by row key.

Layout as for the keyed table: each batch writes its reduced cells with
their arrival position; reading applies per-cell last write wins.
"""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tickwire.functions.columns import log_position
from tickwire.functions.jsontext import QUOTE_FIELDS
from tickwire.schemas import CELL
from tickwire.sinks.keyed import POSITION_TYPE, arrival_order
from tickwire.sinks.tables import ensure_table, read_batches, write_batch

CELL_KEY = ["row_key", "family", "qualifier"]
DELTA_SCHEMA = T.StructType(list(CELL.fields) + [T.StructField("pos", POSITION_TYPE)])


class CellTable:
    def __init__(self, spark: SparkSession, path: str, families=("cf1",)):
        self.spark = spark
        self.path = path.rstrip("/")
        self.families = tuple(families)

    def ensure(self) -> None:
        """Create the table (and record its column families) if absent."""
        ensure_table(self.spark, self.path + "/base", CELL)
        fam = self.spark.createDataFrame([(f,) for f in self.families], "family string")
        fam.write.mode("ignore").parquet(self.path + "/families")

    def put_rows(self, rows: DataFrame, writer: str, batch_id: int, family: str = "cf1",
                 columns=QUOTE_FIELDS) -> DataFrame:
        """Put one cell per column of each row (NULL values write nothing).

        Reduces per row key first, keeping for each column its last non-NULL
        value, and only then turns the result into cells: one aggregation
        over rows instead of over seven times as many cells. Returns the
        cells written (persisted; the caller unpersists)."""
        pos = log_position()
        per_key = rows.groupBy("row_key").agg(*[
            F.max(F.when(F.col(c).isNotNull(), F.struct(pos.alias("pos"), F.col(c).alias("value")))).alias(c)
            for c in columns])
        entries = F.array(*[F.struct(F.lit(c).alias("qualifier"), F.col(c).alias("cell")) for c in columns])
        cells = (per_key.select("row_key", F.inline(entries)).where(F.col("cell").isNotNull())
                 .select("row_key", F.lit(family).alias("family"), "qualifier",
                         F.col("cell.value").alias("value"), F.col("cell.pos").alias("pos")))
        cells = cells.persist(StorageLevel.MEMORY_AND_DISK)
        write_batch(cells, self.path + "/delta", writer, batch_id)
        return cells

    def read_batch(self, writer: str, batch_id: int) -> DataFrame:
        """The cells that one batch wrote, read from its own folder."""
        try:
            return self.spark.read.schema(CELL).parquet(f"{self.path}/delta/writer={writer}/batch={batch_id}")
        except AnalysisException as error:
            if error.getCondition() != "PATH_NOT_FOUND":
                raise
            return self.spark.createDataFrame([], CELL)

    def _latest(self) -> DataFrame:
        base = self.spark.read.schema(DELTA_SCHEMA).parquet(self.path + "/base")
        deltas = read_batches(self.spark, self.path + "/delta", DELTA_SCHEMA).select(*DELTA_SCHEMA.fieldNames())
        return (base.unionByName(deltas).groupBy(*CELL_KEY)
                .agg(F.max_by(F.struct("value", "pos"), arrival_order()).alias("last"))
                .select(*CELL_KEY, "last.value", "last.pos"))

    def read(self) -> DataFrame:
        return self._latest().select(*CELL.fieldNames())

    def compact(self, new_path: str) -> "CellTable":
        """Write the current cells, with their arrival positions, as the base of a new table at ``new_path``."""
        target = CellTable(self.spark, new_path, self.families)
        self._latest().write.mode("errorifexists").parquet(target.path + "/base")
        families = self.spark.createDataFrame([(f,) for f in self.families], "family string")
        families.write.mode("errorifexists").parquet(target.path + "/families")
        return target

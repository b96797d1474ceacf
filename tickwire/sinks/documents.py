"""Append-only document table: one document per message, ids deterministic,
written per micro-batch so a replay adds nothing twice.

Besides ``id`` and the body field, each document keeps the position it was
read from (topic, partition_id, log_offset), so the archive can be replayed
in arrival order, for example to rebuild the keyed table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from tickwire.sinks.tables import BATCH_COLUMNS, ensure_table, read_batches, register_table, write_batch

POSITION_FIELDS = [T.StructField("topic", T.StringType()), T.StructField("partition_id", T.IntegerType()),
                   T.StructField("log_offset", T.LongType())]


def document_schema(field: str = "message") -> T.StructType:
    return T.StructType([T.StructField("id", T.StringType()), T.StructField(field, T.StringType())]
                        + POSITION_FIELDS)


class DocumentTable:
    def __init__(self, spark: SparkSession, path: str, field: str = "message"):
        self.spark = spark
        self.path = path.rstrip("/")
        self.field = field

    def ensure(self, name: str | None = None, database_location: str | None = None) -> None:
        """Create the table if absent; with ``name`` (``db.table``), the database and the catalog entry too."""
        schema = T.StructType(list(document_schema(self.field).fields) + list(BATCH_COLUMNS.fields))
        ensure_table(self.spark, self.path, schema, partition_by=("writer", "batch"))
        if name:
            register_table(self.spark, name, document_schema(self.field), self.path, database_location)

    def append_batch(self, docs: DataFrame, writer: str, batch_id: int) -> None:
        """``docs`` has id, the body field and the position columns."""
        write_batch(docs.select(*document_schema(self.field).fieldNames()), self.path, writer, batch_id)

    def read_all(self) -> DataFrame:
        return read_batches(self.spark, self.path, document_schema(self.field)).select(
            *document_schema(self.field).fieldNames())

    def read(self) -> DataFrame:
        return self.read_all().select("id", self.field)

"""Declared schemas of the records the jobs read and write.

Sources always declare these rather than infer them, so that a stream and a
batch read of the same files agree, and a missing column fails loudly.
"""

from pyspark.sql import types as T

from tickwire.functions.jsontext import QUOTE_FIELDS

TOPIC_RECORD = T.StructType([
    T.StructField("topic", T.StringType()),
    T.StructField("partition_id", T.IntegerType()),
    T.StructField("log_offset", T.LongType()),
    T.StructField("log_time", T.TimestampType()),
    T.StructField("msg_key", T.BinaryType()),
    T.StructField("payload", T.BinaryType()),
])

FEED_FRAME = T.StructType([
    T.StructField("frame_id", T.LongType()),
    T.StructField("connection_id", T.LongType()),
    T.StructField("received_at", T.TimestampType()),
    T.StructField("frame", T.StringType()),
])

KEYED_ROW = T.StructType(
    [T.StructField("row_key", T.StringType())] + [T.StructField(f, T.StringType()) for f in QUOTE_FIELDS]
)
KEYED_COLUMNS = [f.name for f in KEYED_ROW.fields]

CELL_PUT = T.StructType([
    T.StructField("cell_id", T.LongType()),
    T.StructField("put_id", T.LongType()),
    T.StructField("table_name", T.StringType()),
    T.StructField("row_key", T.StringType()),
    T.StructField("family", T.StringType()),
    T.StructField("qualifier", T.StringType()),
    T.StructField("cell_value", T.StringType()),
    T.StructField("put_time", T.TimestampType()),
])

CELL = T.StructType([
    T.StructField("row_key", T.StringType()),
    T.StructField("family", T.StringType()),
    T.StructField("qualifier", T.StringType()),
    T.StructField("value", T.StringType()),
])

LOOKUP_REQUEST = T.StructType([
    T.StructField("request_id", T.LongType()),
    T.StructField("row_key", T.StringType()),
    T.StructField("requested_at", T.TimestampType()),
])

SUBSCRIPTION = T.StructType([
    T.StructField("subscription_id", T.LongType()),
    T.StructField("client_name", T.StringType()),
    T.StructField("data_types", T.ArrayType(T.StringType())),
    T.StructField("asset_ids", T.ArrayType(T.StringType())),
    T.StructField("heartbeat", T.BooleanType()),
    T.StructField("created_at", T.TimestampType()),
])

COMMITTED_OFFSET = T.StructType([
    T.StructField("commit_id", T.LongType()),
    T.StructField("group_id", T.StringType()),
    T.StructField("topic", T.StringType()),
    T.StructField("partition_id", T.IntegerType()),
    T.StructField("committed_offset", T.LongType()),
    T.StructField("committed_at", T.TimestampType()),
])

# Typed quotes, stored in folders by exchange day.
QUOTE_HISTORY = T.StructType([
    T.StructField("topic", T.StringType()), T.StructField("partition_id", T.IntegerType()),
    T.StructField("log_offset", T.LongType()), T.StructField("symbol_id", T.StringType()),
    T.StructField("exchange_time", T.TimestampType()), T.StructField("sequence", T.LongType()),
    T.StructField("ask_price", T.DoubleType()), T.StructField("ask_size", T.DoubleType()),
    T.StructField("bid_price", T.DoubleType()), T.StructField("bid_size", T.DoubleType())])
EXCHANGE_DAY = T.StructType([T.StructField("exchange_day", T.DateType())])

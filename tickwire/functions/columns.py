"""Column expressions shared by the jobs.

Everything here is a built-in Spark expression except the three JSON UDFs,
which are Arrow-batched pandas UDFs around ``tickwire.functions.jsontext``.
They are marked non-deterministic only to stop the optimizer from copying
the parse into pushed-down filters; the parse itself is deterministic.
"""

from __future__ import annotations

import sys
from collections.abc import Sequence

import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tickwire.functions import jsontext
from tickwire.functions.jsontext import INSPECT_FIELDS, field_types as field_types_of
from tickwire.functions.jsontext import JUDGE_FIELDS, judge as judge_text
from tickwire.functions.jsontext import inspect as inspect_text, normalize as normalize_text

# The batch functions below run in executor Python workers; ship them by value.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

INSPECT_SCHEMA = T.StructType(
    [T.StructField(name, T.StringType()) for name in ("reason", "row_key", *jsontext.QUOTE_FIELDS, "symbol")]
    + [T.StructField("ask_num", T.DoubleType()), T.StructField("bid_num", T.DoubleType()),
       T.StructField("seq_int", T.StringType())]
)

JUDGE_SCHEMA = T.StructType(
    [T.StructField(name, T.StringType()) for name in ("reason", "row_key", "type", "symbol")]
    + [T.StructField("ask_num", T.DoubleType()), T.StructField("bid_num", T.DoubleType()),
       T.StructField("seq_int", T.StringType()),
       T.StructField("price_num", T.DoubleType()), T.StructField("size_num", T.DoubleType()),
       T.StructField("side", T.StringType()),
       T.StructField("ask_size_num", T.DoubleType()), T.StructField("bid_size_num", T.DoubleType())]
)

FIELD_TYPES_SCHEMA = T.ArrayType(
    T.StructType([T.StructField("field", T.StringType()), T.StructField("json_type", T.StringType())])
)


def _inspect_frame(values: pd.Series, key_field: str, default_key: str) -> pd.DataFrame:
    rows = [inspect_text(v, key_field, default_key) for v in values]
    frame = pd.DataFrame.from_records(rows, columns=list(INSPECT_FIELDS))
    if frame.empty:
        frame = pd.DataFrame({name: pd.Series(dtype="object") for name in INSPECT_FIELDS})
    for name in ("ask_num", "bid_num"):
        frame[name] = frame[name].astype("float64")
    return frame


def _inspect_batch(values: pd.Series) -> pd.DataFrame:
    return _inspect_frame(values, jsontext.KEY_FIELD, jsontext.DEFAULT_ROW_KEY)


def _judge_frame(values: pd.Series, key_field: str, default_key: str) -> pd.DataFrame:
    rows = [judge_text(v, key_field, default_key) for v in values]
    frame = pd.DataFrame.from_records(rows, columns=list(JUDGE_FIELDS))
    if frame.empty:
        frame = pd.DataFrame({name: pd.Series(dtype="object") for name in JUDGE_FIELDS})
    for name in ("ask_num", "bid_num", "price_num", "size_num", "ask_size_num", "bid_size_num"):
        frame[name] = frame[name].astype("float64")
    return frame


def _normalize_batch(values: pd.Series) -> pd.Series:
    return pd.Series([normalize_text(v) for v in values], dtype="object")


def _field_types_batch(values: pd.Series) -> pd.Series:
    out = []
    for v in values:
        pairs = field_types_of(v)
        out.append(None if pairs is None else [{"field": f, "json_type": t} for f, t in pairs])
    return pd.Series(out, dtype="object")


inspect_json = F.pandas_udf(_inspect_batch, INSPECT_SCHEMA).asNondeterministic()


def inspect_json_keyed(key_field: str, default_key: str, light: bool = False):
    """The message parse as a UDF, for a row-key field and default key.

    ``light`` returns only the verdict and typed fields (``JUDGE_SCHEMA``),
    skipping the text forms of the quote fields.
    """
    if light:
        def light_batch(values: pd.Series) -> pd.DataFrame:
            return _judge_frame(values, key_field, default_key)

        return F.pandas_udf(light_batch, JUDGE_SCHEMA).asNondeterministic()
    if (key_field, default_key) == (jsontext.KEY_FIELD, jsontext.DEFAULT_ROW_KEY):
        return inspect_json

    def batch(values: pd.Series) -> pd.DataFrame:
        return _inspect_frame(values, key_field, default_key)

    return F.pandas_udf(batch, INSPECT_SCHEMA).asNondeterministic()


def content_digest(text: Column, without: Sequence[str] = ()) -> Column:
    """A digest shared by messages whose JSON values are equal, apart from the top-level fields in ``without``;
    NULL without an exchange time."""
    left_out = tuple(without)

    def batch(values: pd.Series) -> pd.Series:
        return pd.Series([jsontext.content_digest(v, left_out) for v in values], dtype="object")

    return F.pandas_udf(batch, T.StringType()).asNondeterministic()(text)


normalize_json = F.pandas_udf(_normalize_batch, T.StringType()).asNondeterministic()
json_field_types = F.pandas_udf(_field_types_batch, FIELD_TYPES_SCHEMA).asNondeterministic()


def finite(number: Column) -> Column:
    """True for a number that is neither NaN nor infinite; False for NULL."""
    return number.isNotNull() & ~F.isnan(number) & (F.abs(number) != F.lit(float("inf")))


def decode_utf8(col: Column | str) -> Column:
    """UTF-8 bytes to text; each invalid byte sequence becomes U+FFFD."""
    return F.make_valid_utf8(F.col(col).cast("string") if isinstance(col, str) else col.cast("string"))


def log_position(prefix: str = "") -> Column:
    """Arrival order of a topic record: (log_offset, partition_id, topic)."""
    return F.struct(
        F.col(prefix + "log_offset").alias("log_offset"),
        F.col(prefix + "partition_id").alias("partition_id"),
        F.col(prefix + "topic").alias("topic"),
    )


def document_id(prefix: str = "msg_") -> Column:
    """Deterministic document id: prefix plus MD5 of 'topic:partition:offset'."""
    return F.concat(
        F.lit(prefix),
        F.md5(F.concat_ws(":", F.col("topic"), F.col("partition_id").cast("string"),
                          F.col("log_offset").cast("string"))),
    )


def floor_time(ts: Column, seconds: int) -> Column:
    """Truncate a timestamp to a whole number of seconds since the epoch (UTC),
    independent of the session time zone."""
    micros = F.unix_micros(ts)
    step = F.lit(seconds * 1_000_000)
    return F.timestamp_micros(micros - F.pmod(micros, step))


def utc_hour_bucket(ts: Column) -> Column:
    """'yyyy-MM-dd--HH' of a timestamp in UTC, whatever the session time zone."""
    wall = F.lit("1970-01-01").cast("timestamp_ntz") + F.make_interval(secs=F.unix_seconds(ts))
    return F.regexp_replace(F.substring(wall.cast("string"), 1, 13), " ", "--")


EXCHANGE_TIME_PATTERN = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}\.[0-9]{7}Z\z"


def exchange_instant(key: Column) -> Column:
    """Instant of a well-formed time_exchange text (7 fraction digits, 'Z'),
    read in UTC to the microsecond with the 7th digit ignored; NULL otherwise."""
    micro_text = F.concat(F.substring(key, 1, 26), F.lit("Z"))
    parsed = F.try_to_timestamp(micro_text, F.lit("yyyy-MM-dd'T'HH:mm:ss.SSSSSSX"))
    return F.when(key.rlike(EXCHANGE_TIME_PATTERN), parsed)


def integer_sort_key(digits: Column) -> Column:
    """Sortable key of an integer written in decimal, exact for any length.

    NULL (not an integer) sorts before every integer. The key is a struct of
    (class, signed length, digits), where the digits of a negative number are
    complemented so that larger magnitudes sort lower.
    """
    neg = digits.startswith("-")
    body = F.regexp_replace(digits, "^-", "")
    return F.struct(
        F.when(digits.isNull(), F.lit(0)).when(neg, F.lit(1)).otherwise(F.lit(2)).alias("cls"),
        F.when(neg, -F.length(body)).otherwise(F.length(body)).alias("len"),
        F.when(neg, F.translate(body, "0123456789", "9876543210")).otherwise(body).alias("digits"),
        digits.alias("text"),
    )

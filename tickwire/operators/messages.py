"""Message transforms: decode, judge, key, project, filter and reformat.

Each function takes and returns a DataFrame and works the same on a batch or
a streaming DataFrame. The JSON of a message is parsed exactly once, by
``inspect_messages``; everything after it is built-in Spark expressions.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickwire.config import spread_for_python
from tickwire.functions import jsontext
from tickwire.functions.columns import (
    content_digest, decode_utf8, exchange_instant, document_id, inspect_json_keyed, json_field_types, normalize_json,
)

POSITION = ["topic", "partition_id", "log_offset"]
QUOTE_FIELDS = list(jsontext.QUOTE_FIELDS)
REASONS = (jsontext.MALFORMED, jsontext.NOT_OBJECT, jsontext.BAD_KEY, jsontext.BAD_FIELD)


def decode_messages(records: DataFrame, keep: Sequence[str] = ("log_time",)) -> DataFrame:
    """Payload bytes to text; the key is ignored and tombstones are dropped.

    Invalid UTF-8 becomes U+FFFD; valid text is unchanged byte for byte.
    Returns the record position, ``value`` and the columns named in ``keep``.
    """
    extra = [c for c in keep if c in records.columns]
    return (records.where(F.col("payload").isNotNull())
            .select(*POSITION, *extra, decode_utf8("payload").alias("value")))


def inspect_messages(decoded: DataFrame, text_col: str = "value", key_field: str = jsontext.KEY_FIELD,
                     default_key: str = jsontext.DEFAULT_ROW_KEY, light: bool = False) -> DataFrame:
    """Parse each message once and add the struct column ``msg``.

    ``msg`` holds ``reason`` (NULL when accepted), ``row_key`` and the text
    forms of the seven quote fields, plus typed extras used by analytics:
    ``symbol`` (symbol_id when it is a string), ``ask_num``/``bid_num``
    (prices when they are JSON numbers) and ``seq_int`` (sequence when it is
    a JSON integer, as decimal text). The row key is the text of
    ``key_field``, or ``default_key`` when the field is absent.

    With ``light``, ``msg`` carries only ``reason``, ``row_key``, ``type``
    and ``symbol`` (string values, else NULL) and the typed extras: enough
    for every job that does not store the quote fields' text, at about half
    the Python work.
    """
    udf = inspect_json_keyed(key_field, default_key, light)
    return spread_for_python(decoded).withColumn("msg", udf(F.col(text_col)))


def validate_messages(inspected: DataFrame, on_error: str = "keep", require_object: bool = True) -> DataFrame:
    """Label every message accepted (reason NULL) or with its reject reason.

    ``on_error``: ``keep`` returns all rows; ``skip`` drops rejects; ``fail``
    keeps all rows but stops the run with an error as soon as a reject is
    evaluated. With ``require_object=False``, valid JSON that is not an
    object is accepted too (as a forwarding producer does).
    """
    reason = F.col("msg.reason")
    if not require_object:
        reason = F.when(reason != F.lit(jsontext.NOT_OBJECT), reason)
    out = inspected.withColumn("reason", reason)
    if on_error == "skip":
        return out.where(F.col("reason").isNull())
    if on_error == "fail":
        return out.withColumn(
            "reason",
            F.when(F.col("reason").isNull(), F.col("reason")).otherwise(
                F.raise_error(F.concat(F.lit("rejected message at "), F.col("topic"), F.lit(":"),
                                       F.col("partition_id").cast("string"), F.lit(":"),
                                       F.col("log_offset").cast("string"), F.lit(": "),
                                       F.col("reason"))).cast("string")))
    if on_error != "keep":
        raise ValueError(f"on_error must be keep, skip or fail, not {on_error!r}")
    return out


def accepted(inspected: DataFrame) -> DataFrame:
    return inspected.where(F.col("msg.reason").isNull())


def rejected(inspected: DataFrame) -> DataFrame:
    return inspected.where(F.col("msg.reason").isNotNull())


def derive_row_keys(inspected: DataFrame) -> DataFrame:
    """Row key of each accepted message: time_exchange text exactly as sent,
    or 'default_row_key' when the field is absent."""
    return accepted(inspected).select(*POSITION, F.col("msg.row_key").alias("row_key"))


def project_quotes(inspected: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """Accepted messages as their row key and the seven quote fields as text."""
    extra = [c for c in keep if c in inspected.columns]
    return accepted(inspected).select(
        *POSITION, *extra, F.col("msg.row_key").alias("row_key"),
        *[F.col("msg." + f).alias(f) for f in QUOTE_FIELDS])


def pair_suffix(pair: str) -> str:
    """'BTC/USD' -> '_BTC_USD': how a pair appears at the end of a symbol id."""
    return "_" + pair.replace("/", "_")


def subscription_match(types: Sequence[str] = ("quote",), pairs: Sequence[str] = ("BTC/USD",),
                       heartbeat: bool = True, type_col: str = "type",
                       symbol_col: str = "symbol") -> Column:
    """Predicate of a feed subscription over exact text (case and spaces matter)."""
    wanted_pair = F.lit(False)
    for pair in pairs:
        wanted_pair = wanted_pair | F.col(symbol_col).endswith(pair_suffix(pair))
    cond = F.col(type_col).isin(list(types)) & F.col(symbol_col).isNotNull() & wanted_pair
    if heartbeat:
        cond = cond | (F.col(type_col) == F.lit("heartbeat"))
    return F.coalesce(cond, F.lit(False))


def filter_subscription(inspected: DataFrame, types: Sequence[str] = ("quote",),
                        pairs: Sequence[str] = ("BTC/USD",), heartbeat: bool = True) -> DataFrame:
    """Accepted messages a subscription would receive, as project_quotes rows."""
    cond = subscription_match(types, pairs, heartbeat, type_col="msg.type", symbol_col="msg.symbol")
    return project_quotes(accepted(inspected).where(cond))


def normalize_messages(decoded: DataFrame) -> DataFrame:
    """Re-serialise each parseable message as compact JSON, keys sorted at
    every depth; unparsable messages are dropped."""
    out = spread_for_python(decoded).withColumn("value", normalize_json(F.col("value")))
    return out.where(F.col("value").isNotNull())


def format_received(decoded: DataFrame, prefix: str = "Received: ") -> DataFrame:
    """Prefix each raw message for display."""
    return decoded.withColumn("value", F.concat(F.lit(prefix), F.col("value")))


def wrap_documents(decoded: DataFrame, field: str = "message", id_prefix: str = "msg_",
                   keep: Sequence[str] = ()) -> DataFrame:
    """Document envelope: a deterministic id and the raw message text.

    The id is the prefix plus the MD5 of 'topic:partition:offset', so a retry
    writes the same id and equal payloads at different offsets stay apart.
    """
    if field not in ("message", "value"):
        raise ValueError("field must be 'message' or 'value'")
    return decoded.select(document_id(id_prefix).alias("id"), F.col("value").alias(field), *keep)


def reject_counts(records: DataFrame) -> DataFrame:
    """Messages per topic, partition and validation outcome, null payloads included."""
    decoded = records.select(*POSITION, F.col("payload").isNull().alias("is_null"),
                             decode_utf8("payload").alias("value"))
    inspected = inspect_messages(decoded, light=True)
    outcome = (F.when(F.col("is_null"), F.lit("null_payload"))
               .otherwise(F.coalesce(F.col("msg.reason"), F.lit("accepted"))))
    return (inspected.select("topic", "partition_id", outcome.alias("outcome"))
            .groupBy("topic", "partition_id", "outcome").agg(F.count(F.lit(1)).alias("messages")))


def field_presence_profile(decoded: DataFrame) -> DataFrame:
    """Top-level fields and JSON types per topic, counted over object messages."""
    pairs = spread_for_python(decoded).select("topic", F.explode(json_field_types(F.col("value"))).alias("f"))
    return (pairs.groupBy("topic", F.col("f.field").alias("field"), F.col("f.json_type").alias("json_type"))
            .agg(F.count(F.lit(1)).alias("messages")))


def dedupe_messages(decoded: DataFrame) -> DataFrame:
    """First occurrence of each distinct message text per topic, with its copy count.

    One aggregation keyed by (topic, value): partial aggregation collapses
    repeated texts before the shuffle, and ``min`` of the position struct
    picks the least (log_offset, partition_id).
    """
    first = F.min(F.struct("log_offset", "partition_id"))
    return (decoded.groupBy("topic", "value")
            .agg(first.alias("first"), F.count(F.lit(1)).alias("copies"))
            .select("topic", F.col("first.partition_id").alias("partition_id"),
                    F.col("first.log_offset").alias("log_offset"), "value", "copies"))


def first_of_same_content(accepted: DataFrame, ignore_fields: Sequence[str] = (), range_seconds: int = 86_400) -> DataFrame:
    """Of accepted messages with equal JSON values, the first by log time; those without an exchange time all stay.

    Adds ``key``, a digest of the value, and ``key_range``, the period of exchange
    time in which all messages with that key lie (-1 where the time isn't well formed).
    """
    columns = [*POSITION, "log_time", "value"]
    period = F.coalesce(F.floor(F.unix_seconds(exchange_instant(F.col("msg.row_key"))) / range_seconds).cast("long"), F.lit(-1).cast("long"))
    keyed = accepted.select(*columns, period.alias("key_range"), content_digest(F.col("value"), ignore_fields).alias("key"))
    same = F.coalesce("key", F.concat_ws(":", *POSITION))
    first = F.min_by(F.struct(*columns, "key_range", "key"), F.struct("log_time", "topic", "partition_id", "log_offset"))
    return keyed.groupBy(same.alias("same")).agg(first.alias("first")).select("first.*")


def duplicate_payloads(records: DataFrame) -> DataFrame:
    """Payloads delivered more than once within a partition, grouped by exact bytes.

    Grouping on the MD5 of the payload keeps the shuffle key small however
    large payloads are; partial aggregation runs before the shuffle.
    """
    keyed = records.where(F.col("payload").isNotNull()).select(
        "topic", "partition_id", "log_offset", F.md5("payload").alias("payload_md5"))
    return (keyed.groupBy("topic", "partition_id", "payload_md5")
            .agg(F.count(F.lit(1)).alias("copies"), F.min("log_offset").alias("first_offset"),
                 F.max("log_offset").alias("last_offset"))
            .where(F.col("copies") >= 2))


# Equivalent SQL (DuckDB dialect, tables as views) stating the same result.

DUPLICATE_PAYLOADS_SQL = """
SELECT topic, partition_id, md5(payload) AS payload_md5, count(*) AS copies,
       min(log_offset) AS first_offset, max(log_offset) AS last_offset
FROM quote_log WHERE payload IS NOT NULL
GROUP BY topic, partition_id, payload HAVING count(*) >= 2
"""

"""Brute-force Python models of the jobs, for comparison in tests.

They read the same Parquet tables with pyarrow and compute results with plain
loops over rows, independently of Spark.
"""

from __future__ import annotations

import datetime as dt
import hashlib
import json
import math
import sys

import pyarrow.parquet as pq

sys.set_int_max_str_digits(0)

QUOTE_FIELDS = ["ask_price", "ask_size", "bid_price", "bid_size", "symbol_id", "sequence", "type"]
NUMERIC = {"ask_price", "ask_size", "bid_price", "bid_size", "sequence"}
MISSING = object()


def rows(folder, table):
    return pq.read_table(f"{folder}/{table}.parquet").to_pylist()


def decode(b):
    return None if b is None else bytes(b).decode("utf-8", "replace")


def loads(text):
    try:
        return json.loads(text)
    except ValueError:
        return MISSING


def to_text(v):
    if isinstance(v, bool):
        return "True" if v else "False"
    if isinstance(v, (int, float, str)):
        return repr(v) if isinstance(v, float) else str(v)
    return json.dumps(v, separators=(",", ":"), ensure_ascii=False)


def judge(text):
    """(reason, obj)"""
    obj = loads(text)
    if obj is MISSING:
        return "malformed", None
    if not isinstance(obj, dict):
        return "not_object", None
    if "time_exchange" in obj and (not isinstance(obj["time_exchange"], str) or obj["time_exchange"] == ""):
        return "bad_key", obj
    for f in ("symbol_id", "type"):
        if f in obj and obj[f] is not None and not isinstance(obj[f], str):
            return "bad_field", obj
    return None, obj


def project(obj):
    out = {"row_key": obj.get("time_exchange", "default_row_key")}
    for f in QUOTE_FIELDS:
        if f not in obj:
            out[f] = ""
        elif obj[f] is None:
            out[f] = "None" if f in NUMERIC else None
        else:
            out[f] = to_text(obj[f])
    return out


def messages(folder):
    """Decoded, judged messages in arrival order: dicts with position, value, reason, obj."""
    out = []
    for r in rows(folder, "quote_log"):
        if r["payload"] is None:
            continue
        text = decode(r["payload"])
        reason, obj = judge(text)
        out.append({"topic": r["topic"], "partition_id": r["partition_id"], "log_offset": r["log_offset"],
                    "log_time": r["log_time"], "value": text, "reason": reason, "obj": obj})
    return out


def arrival(m):
    return (m["log_offset"], m["partition_id"], m["topic"])


def projected(folder):
    out = []
    for m in messages(folder):
        if m["reason"] is None:
            p = project(m["obj"])
            p.update({k: m[k] for k in ("topic", "partition_id", "log_offset", "log_time")})
            p["obj"] = m["obj"]
            out.append(p)
    return out


def keyed_rows(folder, key=lambda p: p["row_key"]):
    best = {}
    for p in projected(folder):
        k = key(p)
        if k not in best or arrival(p) > arrival(best[k]):
            best[k] = p
    return {k: tuple([v["row_key"]] + [v[f] for f in QUOTE_FIELDS]) for k, v in best.items()}


def doc_id(m):
    return "msg_" + hashlib.md5(f"{m['topic']}:{m['partition_id']}:{m['log_offset']}".encode()).hexdigest()


def is_num(v):
    return isinstance(v, (int, float)) and not isinstance(v, bool)


def finite(v):
    return is_num(v) and math.isfinite(float(v))


def instant(key):
    import re
    if not isinstance(key, str) or not re.fullmatch(r"[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}\.[0-9]{7}Z", key):
        return None
    try:
        return dt.datetime.strptime(key[:26], "%Y-%m-%dT%H:%M:%S.%f").replace(tzinfo=dt.timezone.utc)
    except ValueError:
        return None

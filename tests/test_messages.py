"""Message jobs against plain-Python models over the same tables."""

import collections
import hashlib
import json

import model
from conftest import bag
from pyspark.sql import functions as F

from tickwire.plans import reports as R
from tickwire.sources import read_topic


def test_decode_matches_python_and_round_trips(spark, folder):
    got = {(r.topic, r.partition_id, r.log_offset): r.value for r in R.decode_messages(spark, folder).collect()}
    raw = [r for r in model.rows(folder, "quote_log") if r["payload"] is not None]
    assert len(got) == len(raw)
    for r in raw:
        text = got[(r["topic"], r["partition_id"], r["log_offset"])]
        assert text == model.decode(r["payload"])
        try:
            bytes(r["payload"]).decode("utf-8")
            assert text.encode("utf-8") == bytes(r["payload"])
        except UnicodeDecodeError:
            pass


def test_validate_messages(spark, folder):
    exp = bag((m["topic"], m["partition_id"], m["log_offset"], m["value"], m["reason"]) for m in model.messages(folder))
    assert bag(R.validate_messages(spark, folder).collect()) == exp


def test_validate_fail_mode_stops_on_reject(spark, folder):
    import pytest
    df = R.validate_messages(spark, folder, on_error="fail")
    with pytest.raises(Exception, match="rejected message"):
        df.collect()
    skip = R.validate_messages(spark, folder, on_error="skip")
    assert skip.where(F.col("reason").isNotNull()).count() == 0


def test_project_quotes_and_row_keys(spark, folder):
    exp = bag((p["topic"], p["partition_id"], p["log_offset"], p["row_key"], *[p[f] for f in model.QUOTE_FIELDS])
              for p in model.projected(folder))
    assert bag(R.project_quotes(spark, folder).collect()) == exp
    keys = bag(R.derive_row_keys(spark, folder).collect())
    assert keys == bag((p["topic"], p["partition_id"], p["log_offset"], p["row_key"]) for p in model.projected(folder))
    assert all(k[3] for k in keys)


def test_subscription_filter(spark, folder):
    def keep(p):
        o = p["obj"]
        t, s = o.get("type"), o.get("symbol_id")
        return t == "heartbeat" or (t == "quote" and isinstance(s, str) and s.endswith("_BTC_USD"))
    exp = bag((p["topic"], p["partition_id"], p["log_offset"], p["row_key"], *[p[f] for f in model.QUOTE_FIELDS])
              for p in model.projected(folder) if keep(p))
    assert bag(R.subscription_filter(spark, folder).collect()) == exp


def test_documents_and_display(spark, folder):
    ms = [m for m in model.messages(folder)]
    assert bag(R.wrap_documents(spark, folder).collect()) == bag((model.doc_id(m), m["value"]) for m in ms)
    assert bag(R.format_received(spark, folder).collect()) == bag(
        (m["topic"], m["partition_id"], m["log_offset"], "Received: " + m["value"]) for m in ms)
    vals = R.wrap_documents(spark, folder, field="value")
    assert vals.columns == ["id", "value"]
    assert vals.select("id").distinct().count() == vals.count()


def test_normalize_messages_laws(spark, folder):
    rows = R.normalize_messages(spark, folder).collect()
    by_pos = {(m["topic"], m["partition_id"], m["log_offset"]): m for m in model.messages(folder)}
    parseable = [k for k, m in by_pos.items() if model.loads(m["value"]) is not model.MISSING]
    assert len(rows) == len(parseable)
    for r in rows:
        original = json.loads(by_pos[(r.topic, r.partition_id, r.log_offset)]["value"])
        again = json.loads(r.value)
        assert json.dumps(again, sort_keys=True) == json.dumps(original, sort_keys=True)
        assert json.dumps(again, sort_keys=True, separators=(",", ":"), ensure_ascii=False) == r.value


def test_reject_counts_sum_to_records(spark, folder):
    got = R.reject_counts(spark, folder).collect()
    exp = collections.Counter()
    for r in model.rows(folder, "quote_log"):
        outcome = "null_payload" if r["payload"] is None else (model.judge(model.decode(r["payload"]))[0] or "accepted")
        exp[(r["topic"], r["partition_id"], outcome)] += 1
    assert bag(got) == bag((*k, v) for k, v in exp.items())


def test_dedupe_and_duplicates(spark, folder):
    ms = model.messages(folder)
    first, copies = {}, collections.Counter()
    for m in ms:
        k = (m["topic"], m["value"])
        copies[k] += 1
        if k not in first or (m["log_offset"], m["partition_id"]) < (first[k]["log_offset"], first[k]["partition_id"]):
            first[k] = m
    exp = bag((m["topic"], m["partition_id"], m["log_offset"], m["value"], copies[k]) for k, m in first.items())
    assert bag(R.dedupe_messages(spark, folder).collect()) == exp

    groups = collections.defaultdict(list)
    for r in model.rows(folder, "quote_log"):
        if r["payload"] is not None:
            groups[(r["topic"], r["partition_id"], bytes(r["payload"]))].append(r["log_offset"])
    exp = bag((t, p, hashlib.md5(b).hexdigest(), len(o), min(o), max(o)) for (t, p, b), o in groups.items() if len(o) > 1)
    assert bag(R.duplicate_payloads(spark, folder).collect()) == exp


def test_read_topic_filters_and_keeps_nulls(spark, folder):
    rows = model.rows(folder, "quote_log")
    assert read_topic(spark, folder).count() == sum(r["topic"] in ("market-quotes", "market_quotes_alt") for r in rows)
    assert read_topic(spark, folder, topics=["market-quotes"]).count() == sum(r["topic"] == "market-quotes" for r in rows)
    assert read_topic(spark, folder, topics=None).where("payload IS NULL").count() == sum(r["payload"] is None for r in rows)


def test_one_json_parse_and_no_row_udf_in_keyed_plan(spark, sf01):
    plan = R.keyed_quote_rows(spark, sf01)._jdf.queryExecution().executedPlan().toString()
    assert plan.count("ArrowEvalPython") == 1
    assert "BatchEvalPython" not in plan


def test_forwarding_mode_accepts_non_objects_and_custom_keys(spark, sf01):
    from tickwire.operators import messages as M
    decoded = M.decode_messages(R.topic_records(spark, sf01))
    strict = M.validate_messages(M.inspect_messages(decoded))
    loose = M.validate_messages(M.inspect_messages(decoded), require_object=False)
    assert loose.where("reason = 'not_object'").count() == 0
    assert loose.where("reason IS NULL").count() == strict.where("reason IS NULL OR reason = 'not_object'").count()
    keyed = M.derive_row_keys(M.inspect_messages(decoded, key_field="time_relay", default_key="no_relay"))
    assert keyed.where("row_key = 'no_relay'").count() > 0


def test_many_file_input_is_not_reshuffled_before_the_parse(spark, sf01):
    """With at least as many input files as cores, the flagship plan has one
    exchange: the shuffle on row_key after partial aggregation."""
    import tempfile
    folder = tempfile.mkdtemp(prefix="tickwire-files-")
    cores = spark.sparkContext.defaultParallelism
    R.topic_records(spark, sf01).repartition(cores * 2).write.parquet(f"{folder}/quote_log.parquet")
    plan = R.keyed_quote_rows(spark, folder)._jdf.queryExecution().executedPlan().toString()
    assert plan.count("Exchange hashpartitioning") == 1
    assert "Exchange hashpartitioning(row_key" in plan
    small = R.keyed_quote_rows(spark, sf01)._jdf.queryExecution().executedPlan().toString()
    assert small.count("Exchange hashpartitioning") == 2


def test_hour_buckets_are_utc_in_any_session_zone(spark):
    from tickwire.functions.columns import exchange_instant, utc_hour_bucket
    zone = spark.conf.get("spark.sql.session.timeZone")
    try:
        spark.conf.set("spark.sql.session.timeZone", "America/New_York")  # its clocks skip an hour that night
        times = spark.range(5).select(F.timestamp_seconds(F.lit(1772935200) + F.col("id") * 3600).alias("t"))
        assert [r[0] for r in times.select(utc_hour_bucket(F.col("t"))).collect()] == [
            f"2026-03-08--{h:02}" for h in range(2, 7)]
    finally:
        spark.conf.set("spark.sql.session.timeZone", zone)
    keys = spark.createDataFrame([("2026-03-02T10:15:07.1795700Z",), ("2026-03-02T10:15:07.1795700Z\n",)], "k string")
    assert [r[0] is None for r in keys.select(exchange_instant(F.col("k"))).collect()] == [False, True]

"""Last-write-wins keyed rows, merges and lookups.

The hand-written messages and the invalid UTF-8 bytes below are made up for
the tests; the other cases read the test tables.
"""

import model
from conftest import bag

from tickwire.functions.columns import decode_utf8
from tickwire.operators import keyed, messages as msgs
from tickwire.plans import reports as R
from tickwire.schemas import TOPIC_RECORD


def topic_of(spark, payloads, topic="t", partition=0):
    rows = [(topic, partition, i, None, None, None if p is None else p.encode("utf-8")) for i, p in enumerate(payloads)]
    return spark.createDataFrame(rows, TOPIC_RECORD)


def keyed_of(spark, payloads, keys=("row_key",)):
    inspected = msgs.inspect_messages(msgs.decode_messages(topic_of(spark, payloads)))
    return {tuple(r[k] for k in keys): r.asDict() for r in
            keyed.latest_by_key(msgs.project_quotes(inspected), keys=keys).collect()}


def test_hand_written_cases(spark):
    got = keyed_of(spark, ['{"time_exchange":"t","sequence":9}', '{"time_exchange":"t","sequence":1}'])
    assert got[("t",)]["sequence"] == "1"
    got = keyed_of(spark, ['{"time_exchange":"t","ask_price":1.5,"type":"quote"}', '{"time_exchange":"t","type":null}'])
    assert got[("t",)]["ask_price"] == "" and got[("t",)]["type"] is None
    pair = ['{"time_exchange":"t","symbol_id":"A"}', '{"time_exchange":"t","symbol_id":"B"}']
    assert keyed_of(spark, pair)[("t",)]["symbol_id"] == "B"
    assert len(keyed_of(spark, pair, keys=("row_key", "symbol_id"))) == 2
    got = keyed_of(spark, ['{"time_exchange":"2026-03-02T10:15:07.1795751Z"}',
                           '{"time_exchange":"2026-03-02T10:15:07.1795759Z"}'])
    assert len(got) == 2
    got = keyed_of(spark, ["{}"])
    assert got[("default_row_key",)] == {"row_key": "default_row_key", **{f: "" for f in model.QUOTE_FIELDS}}
    assert keyed_of(spark, ['{"time_exchange":""}']) == {}
    got = keyed_of(spark, ['{"sequence":9007199254740993}'])
    assert got[("default_row_key",)]["sequence"] == "9007199254740993"
    same = '{"time_exchange":"t","x":{"y":[1]}}'
    assert len(keyed_of(spark, [same, same])) == 1


def test_bad_utf8_is_replaced(spark):
    df = spark.createDataFrame([(bytes([0x61, 0xFF]),)], "b binary")
    assert df.select(decode_utf8("b")).first()[0] == "a�"


def test_keyed_rows_and_symbol_key(spark, folder):
    exp = model.keyed_rows(folder)
    assert bag(R.keyed_quote_rows(spark, folder).collect()) == bag(exp.values())
    exp = model.keyed_rows(folder, key=lambda p: (p["row_key"], p["symbol_id"]))
    assert bag(R.latest_by_key_and_symbol(spark, folder).collect()) == bag(exp.values())


def seq_order(p):
    s = p["obj"].get("sequence")
    is_int = isinstance(s, int) and not isinstance(s, bool)
    return ((1, s) if is_int else (0, 0), model.arrival(p))


def test_latest_by_sequence(spark, folder):
    best = {}
    for p in model.projected(folder):
        k = p["row_key"]
        if k not in best or seq_order(p) > seq_order(best[k]):
            best[k] = p
    exp = bag(tuple([v["row_key"]] + [v[f] for f in model.QUOTE_FIELDS]) for v in best.values())
    assert bag(R.latest_by_sequence(spark, folder).collect()) == exp


def test_upsert_summary_and_merge(spark, folder):
    stored = {r["row_key"]: r for r in model.rows(folder, "stored_quotes")}
    new = model.keyed_rows(folder)
    exp = []
    for k, row in new.items():
        if k not in stored:
            exp.append((k, "insert", 7))
        else:
            n = sum(row[i + 1] != stored[k][f] for i, f in enumerate(model.QUOTE_FIELDS))
            exp.append((k, "unchanged" if n == 0 else "update", n))
    assert bag(R.upsert_change_summary(spark, folder).collect()) == bag(exp)
    merged = {k: tuple(r[c] for c in ["row_key", *model.QUOTE_FIELDS]) for k, r in stored.items()}
    merged.update(new)
    got = R.merged_keyed_rows(spark, folder)
    assert bag(got.collect()) == bag(merged.values())
    again = keyed.merge_keyed(got, R.keyed_quote_rows(spark, folder))
    assert bag(again.collect()) == bag(merged.values())


def test_lookups(spark, folder):
    stored = {r["row_key"]: r for r in model.rows(folder, "stored_quotes")}
    reqs = model.rows(folder, "lookup_keys")
    cols = ["row_key", *model.QUOTE_FIELDS]
    exp = {tuple(stored[r["row_key"]][c] for c in cols) for r in reqs if r["row_key"] in stored}
    assert bag(R.lookup_rows(spark, folder).collect()) == bag(exp)
    exp = [(r["request_id"], r["row_key"] in stored, r["row_key"],
            *[stored[r["row_key"]][c] if r["row_key"] in stored else None for c in model.QUOTE_FIELDS]) for r in reqs]
    assert bag(R.lookup_requests(spark, folder).collect()) == bag(exp)


def test_lookup_as_of_request(spark, folder):
    proj = model.projected(folder)
    exp = []
    for r in model.rows(folder, "lookup_keys"):
        cands = [p for p in proj if r["row_key"] is not None and p["row_key"] == r["row_key"]
                 and p["log_time"] <= r["requested_at"]]
        best = max(cands, key=model.arrival) if cands else None
        exp.append((r["request_id"], best is not None, r["row_key"],
                    *[best[f] if best else None for f in model.QUOTE_FIELDS]))
    assert bag(R.lookup_as_of_request(spark, folder).collect()) == bag(exp)

"""Property tests: random messages through judging, projection and last
write wins, against the plain-Python model. All messages are made up."""

import json

import model
from conftest import bag
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from tickwire.operators import keyed, messages as msgs
from tickwire.schemas import TOPIC_RECORD

scalars = st.one_of(
    st.none(), st.booleans(), st.integers(min_value=-(10 ** 30), max_value=10 ** 30),
    st.floats(allow_nan=True, allow_infinity=True), st.text(max_size=6),
    st.sampled_from([0.00001, 0.0005, 1e16, 2.5e16, 1.0, 60001.0, -0.0, 9007199254740993]))
values = st.recursive(scalars, lambda inner: st.one_of(st.lists(inner, max_size=3),
                                                       st.dictionaries(st.text(max_size=3), inner, max_size=3)),
                      max_leaves=4)
keys = st.one_of(st.sampled_from(["2026-03-02T10:15:07.1795751Z", "2026-03-02T10:15:07.1795759Z", "t", " t", "T", ""]),
                 st.none(), st.integers(0, 3))
field_names = st.sampled_from(model.QUOTE_FIELDS + ["time_exchange", "x"])


@st.composite
def message(draw):
    kind = draw(st.integers(0, 9))
    if kind == 0:
        return draw(st.sampled_from(['{"a": 1', "[1, 2]", "null", '{"a": 1} x', "", "NaN", '{"a": NaN}',
                                     '{"type": "a", "type": "quote"}', ' {"symbol_id": "s"} \n']))
    obj = {}
    if draw(st.booleans()):
        obj["time_exchange"] = draw(keys)
    for name in draw(st.lists(field_names, max_size=6)):
        obj[name] = draw(st.one_of(values, st.text(max_size=4)))
    if "symbol_id" in obj and draw(st.booleans()):
        obj["symbol_id"] = draw(st.sampled_from(["A_BTC_USD", "B_BTC_USD", None]))
    text = json.dumps(obj, allow_nan=True)
    return text if draw(st.booleans()) else json.dumps(obj, allow_nan=True, separators=(",", ":"), sort_keys=True)


@settings(max_examples=6, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture,
                                                                 HealthCheck.too_slow, HealthCheck.data_too_large])
@given(st.lists(message(), min_size=1, max_size=120))
def test_random_topics_match_model(spark, texts):
    rows = [("p", i % 3, i // 3, None, None, t.encode("utf-8", "surrogatepass")) for i, t in enumerate(texts)]
    records = spark.createDataFrame(rows, TOPIC_RECORD)
    inspected = msgs.inspect_messages(msgs.decode_messages(records))
    got = bag(msgs.validate_messages(inspected).select("log_offset", "partition_id", "reason").collect())
    exp = []
    best = {}
    for (topic, part, off, _, _, payload) in rows:
        text = payload.decode("utf-8", "replace")
        reason, obj = model.judge(text)
        exp.append((off, part, reason))
        if reason is None:
            p = model.project(obj)
            if p["row_key"] not in best or (off, part) > best[p["row_key"]][0]:
                best[p["row_key"]] = ((off, part), tuple([p["row_key"]] + [p[f] for f in model.QUOTE_FIELDS]))
    assert got == bag(exp)
    rows_got = bag(keyed.quotes_keyed_rows(msgs.project_quotes(inspected)).collect())
    assert rows_got == bag(v for _, v in best.values())

"""Client topics, store targets, store comparison and the catalog view against plain loops over the messages."""

import tempfile

import model
from conftest import bag
from test_routing import routes_model

from tickwire.operators.cells import store_differences
from tickwire.plans import flows
from tickwire.plans import pipelines as P
from tickwire.schemas import CELL, KEYED_ROW
from tickwire.sources import read_topic


def test_each_client_gets_a_message_once(spark, folder):
    names = {s["subscription_id"]: s["client_name"] for s in model.rows(folder, "subscriptions")}
    payloads = {(r["topic"], r["partition_id"], r["log_offset"]): r["payload"] for r in model.rows(folder, "quote_log")}
    want = {(names[sub], *place, None, payloads[tuple(place)]) for *place, sub in routes_model(folder)}
    got = [(*r[:5], bytes(r.value)) for r in flows.publish_to_clients(spark, folder).collect()]
    assert bag(got) == bag(want)


def test_typed_history_is_stored_by_day(spark, sf001):
    history = flows.typed_quote_history(spark, sf001)
    quotes = [p for p in model.projected(sf001) if p["obj"].get("type") == "quote"]
    assert history.count() == len(quotes)
    plan = history.where("exchange_day = '2026-03-03'")._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters: [isnotnull(exchange_day" in plan


def test_store_differences(spark):
    # Rows made up for the test.
    keyed = spark.createDataFrame([("same", "1", "2", "3", "4", "s", "5", "quote"), ("other", "1", "", "3", "4", None, "5", "quote"),
                                   ("alone", None, None, None, None, None, None, None)], KEYED_ROW)
    cells = [("same", "cf1", f, v) for f, v in zip(KEYED_ROW.fieldNames()[1:], ["1", "2", "3", "4", "s", "5", "quote"])]
    cells += [("other", "cf1", f, v) for f, v in (("ask_price", "1"), ("bid_price", "3"), ("bid_size", "4"), ("symbol_id", "x"),
                                                  ("sequence", "5"), ("type", "quote"))]
    cells += [("alone", "CF1", "type", "quote"), ("alone", "cf1", " type", "quote"), ("new", "cf1", "type", "trade")]
    got = store_differences(keyed, spark.createDataFrame(cells, CELL))
    assert bag(got.collect()) == bag([("other", "differs", ["ask_size", "symbol_id"]), ("alone", "only_keyed", []),
                                      ("new", "only_cells", ["type"])])


def test_stores_differ_only_in_symbol_and_type_for_keys_on_the_topic(spark, folder):
    got = {r.row_key: r for r in flows.reconcile_stores(spark, folder).collect()}
    on_topic = model.keyed_rows(folder)
    assert got and all(r.status == "differs" and set(r.fields) <= {"symbol_id", "type"}
                       for key, r in got.items() if key in on_topic)
    only = {r["row_key"] for r in model.rows(folder, "stored_quotes")} - on_topic.keys() - {
        c["row_key"] for c in model.rows(folder, "cell_puts") if c["table_name"] == "quote_cells"}
    assert only <= {key for key, r in got.items() if r.status == "only_keyed"}


def test_named_keyed_table_shows_its_current_rows(spark, sf001):
    run = tempfile.mkdtemp(prefix="tickwire-catalog-")
    for attempt in "ab":
        table = P.run_keyed_table(spark, read_topic(spark, sf001, topics=None, streaming=True), f"{run}/keyed", f"{run}/q",
                                  f"{run}/cp{attempt}", table_name="keyed_quotes_of_test")
        shown = spark.table("keyed_quotes_of_test")
        assert shown.columns == KEYED_ROW.fieldNames()
        assert bag(shown.collect()) == bag(table.read().collect()) == bag(model.keyed_rows(sf001).values())
    spark.sql("DROP VIEW keyed_quotes_of_test")
    spark.sql("DROP TABLE keyed_quotes_of_test_writes")


def test_scheduled_run_without_news_changes_nothing(spark, sf001):
    run = tempfile.mkdtemp(prefix="tickwire-scheduled-")

    def scheduled():
        return P.run_keyed_report(spark, read_topic(spark, sf001, topics=None, streaming=True), f"{run}/keyed", f"{run}/q", f"{run}/cp")

    rows = len(model.keyed_rows(sf001))
    rejected = sum(m["reason"] is not None for m in model.messages(sf001))
    assert scheduled() == (len(model.rows(sf001, "quote_log")), rejected, rows, rows, rows)
    assert scheduled() == (0, 0, 0, 0, rows)


def test_stored_table_and_documents_enter_the_catalog(spark, sf001):
    stored = flows.ensure_keyed_table(spark, sf001)
    assert bag(stored.collect()) == bag(flows.ensure_keyed_table(spark, sf001).collect()) == bag(
        tuple(r[c] for c in KEYED_ROW.fieldNames()) for r in model.rows(sf001, "stored_quotes"))
    documents = flows.quotes_to_documents(spark, sf001).count()
    shown = {t.name: spark.table(f"market_data.{t.name}").count() for t in spark.catalog.listTables("market_data")}
    assert stored.count() in [n for name, n in shown.items() if name.startswith("stored_quotes")]
    assert documents in [n for name, n in shown.items() if name.startswith("documents")]

"""Routing messages to client subscriptions.

A subscription names message types, asset pairs and whether it wants
heartbeats. Matching is an equi-join: each subscription becomes rules
(type, symbol suffix), and each message offers the suffixes that follow an
underscore in its symbol id ('X_SPOT_BTC_USD' offers 'SPOT_BTC_USD',
'BTC_USD' and 'USD'). A pair 'BTC/USD' is the suffix 'BTC_USD'. No message
is compared with every subscription.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickwire.config import materialize
from tickwire.operators.joins import join_dimension
from tickwire.operators.messages import POSITION, accepted


def subscription_rules(subs: DataFrame) -> DataFrame:
    """(subscription_id, type, suffix) data rules, repeated entries removed."""
    exploded = (subs.select("subscription_id", F.explode("data_types").alias("type"), "asset_ids")
                .select("subscription_id", "type", F.explode("asset_ids").alias("asset")))
    return (exploded.where(F.col("type").isNotNull() & F.col("asset").isNotNull())
            .select("subscription_id", "type", F.replace(F.col("asset"), F.lit("/"), F.lit("_")).alias("suffix"))
            .distinct())


def symbol_suffixes(symbol):
    """Every text that follows an underscore in the symbol id."""
    parts = F.split(symbol, "_", -1)
    n = F.size(parts)
    return F.when(n >= 2, F.transform(F.sequence(F.lit(2), n),
                                      lambda i: F.array_join(F.slice(parts, i, n - i + 1), "_")))


def matching_subscriptions(what: DataFrame, subs: DataFrame) -> DataFrame:
    """(what, subscription_id, matched_as) for every struct ``what`` of (type, symbol) that a subscription asks for.

    Each kind of message offers its match keys: ('heartbeat', '') when it is
    a heartbeat, and (type, suffix) for every suffix of its symbol. One join
    with the subscription rules (heartbeat rules and data rules in one table)
    finds all matches.
    """
    heartbeat_offer = F.when(F.col("what.type") == "heartbeat", F.array(
        F.struct(F.lit("heartbeat").alias("kind"), F.lit("heartbeat").alias("match_type"), F.lit("").alias("suffix"))))
    data_offers = F.when(F.col("what.type").isNotNull(), F.transform(
        symbol_suffixes(F.col("what.symbol")),
        lambda sfx: F.struct(F.lit("data").alias("kind"), F.col("what.type").alias("match_type"), sfx.alias("suffix"))))
    empty = F.array().cast("array<struct<kind:string,match_type:string,suffix:string>>")
    offers = what.distinct().select("what", F.inline(F.concat(F.coalesce(heartbeat_offer, empty), F.coalesce(data_offers, empty))))
    hb_rules = subs.where(F.col("heartbeat") == F.lit(True)).select(
        "subscription_id", F.lit("heartbeat").alias("kind"), F.lit("heartbeat").alias("match_type"),
        F.lit("").alias("suffix"))
    data_rules = subscription_rules(subs).select(
        "subscription_id", F.lit("data").alias("kind"), F.col("type").alias("match_type"), "suffix")
    matches = offers.join(hb_rules.unionByName(data_rules), ["kind", "match_type", "suffix"])
    return matches.groupBy("what", "subscription_id").agg(F.max("kind").alias("matched_as"))


def _with_kind(inspected: DataFrame, columns: Sequence[str]) -> DataFrame:
    return accepted(inspected).select(*columns, F.struct("msg.type", "msg.symbol").alias("what"))


def route_by_subscription(inspected: DataFrame, subs: DataFrame) -> DataFrame:
    """One row per (subscription, accepted message) that matches, labelled
    'heartbeat' or 'data'; a message matches a subscription at most once,
    as a heartbeat when both apply.

    Every distinct (type, symbol) is matched once; the messages are joined to
    that result, so neither they nor their matches are shuffled while it is
    small.
    """
    m = materialize(_with_kind(inspected, POSITION))
    matched = materialize(matching_subscriptions(m.select("what"), subs))
    return join_dimension(m, matched, ["what"], salt_from=POSITION).select(*POSITION, "subscription_id", "matched_as")


def route_to_clients(inspected: DataFrame, subs: DataFrame) -> DataFrame:
    """Every accepted message once for each client with a matching subscription, with all columns but ``msg``.

    ``inspected`` is read twice: once for its distinct kinds of message, once for the messages.
    """
    m = _with_kind(inspected, [c for c in inspected.columns if c != "msg"])
    clients = materialize(matching_subscriptions(m.select("what"), subs)
                          .join(subs.select("subscription_id", "client_name"), "subscription_id")
                          .select("what", "client_name").distinct())
    return join_dimension(m, clients, ["what"], salt_from=POSITION).drop("what")


def subscription_coverage(routes: DataFrame, subs: DataFrame) -> DataFrame:
    """Per subscription, how many heartbeats and data messages it receives."""
    counts = routes.groupBy("subscription_id").agg(
        F.count(F.when(F.col("matched_as") == "heartbeat", 1)).alias("heartbeats"),
        F.count(F.when(F.col("matched_as") == "data", 1)).alias("data"))
    return (subs.select("subscription_id", "client_name").join(counts, "subscription_id", "left")
            .select("subscription_id", "client_name",
                    F.coalesce("heartbeats", F.lit(0)).cast("long").alias("heartbeats"),
                    F.coalesce("data", F.lit(0)).cast("long").alias("data")))

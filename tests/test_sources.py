"""Sources: declared schemas, pushed-down filters and the Kafka column mapping."""

import datetime as dt
from pyspark.sql import functions as F
from tickwire.sources import read_topic


def plan_of(df):
    return df._jdf.queryExecution().executedPlan().toString()


def test_topic_filter_and_pruning_reach_the_scan(spark, sf01):
    df = read_topic(spark, sf01, topics=["market-quotes"]).select("log_offset")
    plan = plan_of(df)
    assert "PushedFilters: [IsNotNull(topic), EqualTo(topic,market-quotes)]" in plan or "In(topic" in plan
    assert "ReadSchema: struct<topic:string,log_offset:bigint>" in plan

"""Round trips (saved tables, exported documents, events) and small rule cases."""

from __future__ import annotations

import datetime as dt
import json
import os
import tempfile
import uuid
from pathlib import Path

from pyspark.sql import functions as F

from tidemark.functions.columns import glob_to_regex, uuid5_dns
from tidemark.operators import publish
from tidemark.operators.graph import Graph
from tidemark.streaming import audit


def _sorted(df, *keys):
    return [r.asDict(recursive=True) for r in df.orderBy(*keys).collect()]


def test_uuid5_matches_python(spark):
    names = ["confluent:connector:env-1:a", "identity:x:ü:名", ""]
    got = [r.u for r in spark.createDataFrame([(n,) for n in names], "n string").select(uuid5_dns("n").alias("u")).collect()]
    assert got == [str(uuid.uuid5(uuid.NAMESPACE_DNS, n)) for n in names]


def test_glob_is_anchored_and_literal(spark):
    rx = glob_to_regex("conf.uent://*-sink?")
    df = spark.createDataFrame([("conf.uent://a/b-sink1",), ("confXuent://a-sink1",), ("conf.uent://a-sink12",)], "s string")
    assert [r.s for r in df.where(F.col("s").rlike(rx)).collect()] == ["conf.uent://a/b-sink1"]


def test_bursts_split_only_after_more_than_the_gap(spark):
    base = dt.datetime(2026, 11, 3, 10, 0, 0)
    times = [base, base + dt.timedelta(seconds=30), base + dt.timedelta(seconds=61), base + dt.timedelta(minutes=5)]
    rows = [(i, i, t, "connect.AlterConnector" if i % 2 else "ksql.CreateStream", "env-1") for i, t in enumerate(times)]
    df = spark.createDataFrame(rows, "kafka_partition int, kafka_offset bigint, time timestamp, method_name string, environment_id string")
    got = [(r.burst_start, r.burst_end, r.events, r.methods) for r in audit.change_bursts(df).orderBy("burst_start").collect()]
    assert got == [
        (times[0], times[1], 2, ["connect.AlterConnector", "ksql.CreateStream"]),
        (times[2], times[2], 1, ["ksql.CreateStream"]),
        (times[3], times[3], 1, ["connect.AlterConnector"]),
    ]


def test_audit_parsing_falls_back_to_resource_name(spark):
    # Audit messages made up for this test; one is deliberately corrupted JSON.
    msg = {"id": "1", "source": "", "time": "2026-11-03T18:52:09Z",
           "data": {"methodName": "kafka.CreateTopics", "resourceName": "crn://x/environment=env-ab1/kafka=lkc-9z/topic=a.b"}}
    rows = [(0, 1, None, json.dumps(msg)), (0, 1, None, json.dumps(msg)), (0, 2, None, "{bad"),
            (0, 3, None, json.dumps({**msg, "data": {"methodName": ""}}))]
    df = spark.createDataFrame(rows, "kafka_partition int, kafka_offset bigint, kafka_ts timestamp, value string")
    got = [(r.environment_id, r.cluster_id, r.principal) for r in audit.audit_events(df).collect()]
    assert got == [("env-ab1", "lkc-9z", "unknown")]
    topics = [r.topic_id for r in audit.topic_changes(audit.audit_events(df)).collect()]
    assert topics == ["confluent:kafka_topic:env-ab1:a.b"]


def test_chain_json_keeps_the_longest_prefix_within_budget(spark):
    rows = [("g", "t", i, i, "kafka_topic", f"name-{i}-" + "é" * 10, None, None, None) for i in range(1, 6)]
    chain = spark.createDataFrame(
        rows,
        "graph_id string, target_id string, position int, hop int, kind string, qualified_name string, "
        "display_name string, sql string, connector_class string",
    )
    targets = spark.createDataFrame([("g", "t"), ("g", "empty")], "graph_id string, target_id string")
    one = len(json.dumps({"hop": 1, "kind": "kafka_topic", "qualified_name": rows[0][5]}, ensure_ascii=False, separators=(",", ":")).encode())
    budget = 1 + 3 * (one + 1)  # exactly three objects fit
    got = {r.target_id: (r.hops_kept, r.truncated, r.chain_json) for r in publish.chain_json(chain, targets, budget).collect()}
    assert got["empty"] == (0, False, "[]")
    kept, truncated, text = got["t"]
    assert (kept, truncated) == (3, True) and len(text.encode()) <= budget
    assert [o["hop"] for o in json.loads(text)] == [1, 2, 3]

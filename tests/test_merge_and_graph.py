"""Upsert semantics of node and edge writes, and the structural graph operators."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from tidemark.functions.columns import json_attributes
from tidemark.operators import graph as graph_ops
from tidemark.operators.merge import merge_edge_writes, merge_node_writes

T = dt.datetime(2026, 11, 2, tzinfo=dt.timezone.utc)

NODE_DDL = (
    "graph_id string, seq bigint, node_id string, system string, node_type string, "
    "qualified_name string, display_name string, environment_id string, environment_name string, "
    "cluster_id string, cluster_name string, catalog_type string, url string, attributes_json string, "
    "tags array<string>, first_seen timestamp, last_seen timestamp"
)


def _nodes(spark, rows):
    df = spark.createDataFrame(rows, NODE_DDL)
    return df.withColumn("attributes", json_attributes("attributes_json")).drop("attributes_json")


def test_placeholder_after_full_topic_keeps_cluster_attributes_and_first_seen(spark):
    t1, t2 = T, T + dt.timedelta(hours=1)
    full = ("g", 1, "t", "confluent", "kafka_topic", "orders", "orders", "env-1", "prod", "lkc-1", "main",
            None, "https://x", '{"partitions_count": 6, "nested": {"a": [1, 2]}}', ["pii"], t1, t1)
    placeholder = ("g", 2, "t", "confluent", "kafka_topic", "orders", "orders v2", "env-1", None, None, None,
                   None, None, '{"partitions_count": null, "role": "dlq"}', ["gold", "pii"], t2, t2)
    row = merge_node_writes(_nodes(spark, [placeholder, full])).collect()[0]
    assert row.cluster_id == "lkc-1" and row.cluster_name == "main" and row.url == "https://x"
    assert row.display_name == "orders v2"
    assert row.first_seen == t1.replace(tzinfo=None) and row.last_seen == t2.replace(tzinfo=None)
    # The last write holding a key wins, even with a JSON null; nested values stay compact JSON.
    assert row.attributes == {"partitions_count": None, "nested": '{"a":[1,2]}', "role": "dlq"}
    assert row.tags == ["gold", "pii"]


EDGE_DDL = (
    "graph_id string, seq bigint, op string, src_id string, dst_id string, edge_type string, "
    "confidence double, attributes_json string, first_seen timestamp, last_seen timestamp"
)


def _edges(spark, rows):
    df = spark.createDataFrame(rows, EDGE_DDL)
    return df.withColumn("attributes", json_attributes("attributes_json")).drop("attributes_json")


def test_edge_upsert_removal_and_types(spark):
    t = [T + dt.timedelta(minutes=i) for i in range(6)]
    rows = [
        ("g", 1, "add_edge", "a", "b", "produces", 0.5, '{"x": 1}', t[0], t[0]),
        ("g", 2, "add_edge", "a", "b", "produces", 0.9, "{}", t[1], t[1]),
        ("g", 3, "add_edge", "a", "b", "consumes", 1.0, None, t[2], t[2]),
        ("g", 4, "add_edge", "c", "d", "produces", 1.0, None, t[0], t[0]),
        ("g", 5, "remove_edge", "c", "d", "produces", None, None, None, None),
        ("g", 6, "add_edge", "e", "f", "produces", 1.0, None, t[0], t[0]),
        ("g", 7, "remove_edge", "e", "f", "produces", None, None, None, None),
        ("g", 8, "add_edge", "e", "f", "produces", 0.7, None, t[4], t[5]),
    ]
    merged = {(r.src_id, r.dst_id, r.edge_type): r for r in merge_edge_writes(_edges(spark, rows)).collect()}
    assert set(merged) == {("a", "b", "produces"), ("a", "b", "consumes"), ("e", "f", "produces")}
    ab = merged[("a", "b", "produces")]
    assert ab.confidence == 0.9 and ab.attributes == {} and ab.first_seen == t[0].replace(tzinfo=None)
    ef = merged[("e", "f", "produces")]
    assert ef.first_seen == t[4].replace(tzinfo=None) and ef.confidence == 0.7


def test_resolve_validate_and_remove(spark):
    nodes = spark.createDataFrame(
        [("g", "a", "kafka_topic"), ("g", "b", "connector"), ("g", "s", "schema"), ("g", "lonely", "kafka_topic")],
        "graph_id string, node_id string, node_type string",
    )
    edges = spark.createDataFrame(
        [("g", "a", "b", "consumes"), ("g", "a", "missing", "produces"), ("g", "a", "b", "produces")],
        "graph_id string, src_id string, dst_id string, edge_type string",
    )
    kept, rejects = graph_ops.resolve_edges(nodes, edges)
    assert kept.count() == 2
    assert [(r.dst_id, r.missing) for r in rejects.collect()] == [("missing", "dst")]
    issues = {(r.issue, r.node_id) for r in graph_ops.validate(nodes, edges).collect()}
    assert issues == {("orphan", "lonely"), ("dangling_destination", "missing")}
    remaining, report = graph_ops.remove_edges(
        edges,
        spark.createDataFrame([("g", "a", "b", "consumes"), ("g", "x", "y", "consumes")], "graph_id string, src_id string, dst_id string, edge_type string"),
    )
    assert {(r.src_id, r.removed) for r in report.collect()} == {("a", True), ("x", False)}
    assert {r.edge_type for r in remaining.where(F.col("dst_id") == "b").collect()} == {"produces"}


def _plan(frame):
    return frame._jdf.queryExecution().optimizedPlan().toString()

"""Extraction rules on small hand-written inventory rows."""

from __future__ import annotations

import datetime as dt
import json

from tidemark.operators import extract
from tidemark.sources.schemas import SCHEMAS

T = dt.datetime(2026, 11, 9, tzinfo=dt.timezone.utc)


def _connectors(spark, rows):
    data = [("lkc-1", "env-1", name, ctype, "RUNNING", rid, json.dumps(cfg), T) for name, ctype, rid, cfg in rows]
    return extract.connectors(spark.createDataFrame(data, SCHEMAS["connector_configs"]))


def test_connector_direction_topics_and_datasets(spark):
    # Connector listings made up for this test.
    conns = _connectors(
        spark,
        [
            # The explicit type wins over a sink-looking class.
            ("pg-in", "source", "lcc-1", {"connector.class": "S3Sink", "topics": " a , b,", "connection.host": "db", "db.name": "core"}),
            # A CDC source with only a topic prefix produces no topic edges.
            ("cdc", None, "lcc-2", {"connector.class": "PostgresCdcSource", "topic.prefix": "cdc.x", "database.dbname": "ledger"}),
            ("s3-out", None, "lcc-3", {"connector.class": "io.confluent.S3SinkConnector", "kafka.topic": "a", "s3.bucket.name": "lake"}),
            ("bq", None, "", {"connector.class": "BigQueryStorageSink", "topic": "x.y-z", "project": " p ", "datasets": "d1, d2"}),
            ("", "sink", "lcc-9", {"connector.class": "S3Sink"}),
            ("weird", None, None, {"connector.class": "Mirror"}),
        ],
    )
    edges = {(r.src_id, r.dst_id, r.edge_type) for r in extract.connector_lineage(conns).collect()}
    c = "confluent:connector:env-1:"
    t = "confluent:kafka_topic:env-1:"
    x = "confluent:external_dataset:env-1:"
    assert edges == {
        (x + "db/core", c + "pg-in", "produces"),
        (c + "pg-in", t + "a", "produces"),
        (c + "pg-in", t + "b", "produces"),
        (x + "ledger", c + "cdc", "produces"),
        (t + "a", c + "s3-out", "consumes"),
        (c + "s3-out", x + "s3://lake/", "produces"),
        (t + "x.y-z", c + "bq", "consumes"),
    }
    dlq = {(r.src_id, r.dst_id) for r in extract.dead_letter_links(conns).collect()}
    # Sources never get a dead-letter topic, and neither does a sink without a resource id.
    assert dlq == {(c + "s3-out", t + "dlq-lcc-3")}
    wh = [(r.dst_id, r.qualified_name) for r in extract.warehouse_sink_tables(conns).collect()]
    assert wh == [("google:google_table:env-1:p.d1.x_y_z", "p.d1.x_y_z")]


STATEMENT = SCHEMAS["sql_statements"]


def _stmt(sid, text, state="RUNNING", seq=1, engine="flink", kind="statement", obj=None, bound=None, sinks=None, runtime="pool"):
    return (sid, engine, "env-1", None if engine == "flink" else "lkc-1", runtime, kind, obj, bound, text, state, "u", sinks, T, seq)


def test_flink_statement_mining(spark):
    # Statement texts made up for this test.
    rows = [
        _stmt("ddl", "SET 'a' = 'b';\nCREATE TABLE orders_t (id STRING) WITH ('kafka.topic' = 'orders')", seq=1),
        _stmt("three-part", "INSERT INTO `cat`.`db`.`my-sink` SELECT * FROM `cat`.`db`.`my.src`", seq=2),
        _stmt("self", "INSERT INTO t1 SELECT * FROM t1 WHERE x > 1", seq=3),
        _stmt("ctas", "CREATE TABLE agg WITH ('k' = 'v') AS SELECT * FROM TABLE(TUMBLE(TABLE `win.src`, DESCRIPTOR(ts), INTERVAL '1' MINUTES))", seq=4),
        _stmt("bound", "INSERT INTO out1 SELECT * FROM orders_t JOIN other ON 1 = 1;", seq=5),
        _stmt("stopped", "INSERT INTO z SELECT * FROM y", state="FAILED", seq=6),
        _stmt("select", "SELECT * FROM q LIMIT 5", seq=7),
    ]
    df = spark.createDataFrame(rows, STATEMENT)
    bindings = {(r.table_name, r.topic) for r in extract.flink_table_bindings(df).collect()}
    assert bindings == {("orders_t", "orders"), ("agg", "agg")}
    got = {(r.src_id, r.dst_id, r.edge_type, r.confidence) for r in extract.flink_statement_lineage(df).collect()}
    j = "confluent:flink_job:env-1:"
    t = "confluent:kafka_topic:env-1:"
    assert got == {
        (t + "my.src", j + "three-part", "consumes", 0.8),
        (j + "three-part", t + "my-sink", "produces", 1.0),
        (j + "self", t + "t1", "produces", 1.0),
        (t + "win.src", j + "ctas", "consumes", 0.8),
        (j + "ctas", t + "agg", "produces", 1.0),
        (t + "orders", j + "bound", "consumes", 0.8),
        (t + "other", j + "bound", "consumes", 0.8),
        (j + "bound", t + "out1", "produces", 1.0),
    }


def test_ksql_resolution_and_confidence(spark):
    rows = [
        _stmt("s1", "CREATE STREAM S1 ...", engine="ksqldb", kind="stream", obj="CLICKS", bound="clicks-topic", seq=1, runtime="k1"),
        _stmt("t1", "CREATE TABLE T1 ...", engine="ksqldb", kind="table", obj="clicks", bound="clicks-table-topic", seq=2, runtime="k1"),
        _stmt(
            "q1",
            "CREATE STREAM O AS SELECT * FROM clicks c JOIN Unbound_Thing u ON c.id = u.id EMIT CHANGES;",
            engine="ksqldb", kind="query", sinks=["out-topic"], seq=3, runtime="k1",
        ),
    ]
    got = {(r.src_id, r.edge_type, r.confidence) for r in extract.ksql_query_lineage(spark.createDataFrame(rows, STATEMENT)).collect()}
    t = "confluent:kafka_topic:env-1:"
    assert got == {
        (t + "clicks-table-topic", "consumes", 0.9),  # a table declaration wins over a stream
        (t + "unbound_thing", "consumes", 0.7),  # unbound: the lower-cased name at lower confidence
        ("confluent:ksqldb_query:env-1:q1", "produces", 1.0),
    }


def test_schema_catalog_and_fields(spark):
    avro = json.dumps({"type": "record", "name": "r", "fields": [
        {"name": "id", "type": "string", "doc": "état"},
        {"name": "tags", "type": {"type": "array", "items": "string"}, "description": "d"},
    ]})
    rows = [
        (1, "env-1", "orders-value", 1, None, avro, T),
        (2, "env-1", "orders-value", 2, "JSON", json.dumps({"properties": {"b": {"type": "string"}, "a": {"type": ["null", "int"], "description": "x"}}}), T),
        (3, "env-1", "rec.Name", 1, "PROTOBUF", "syntax = \"proto3\";", T),
        (4, "env-1", "empty-key", 1, "AVRO", json.dumps({"type": "record"}), T),
        (5, "env-1", "bad-key", 1, "AVRO", "{truncated", T),  # deliberately corrupted, made up for this test
    ]
    df = spark.createDataFrame(rows, SCHEMAS["schema_versions"])
    cat = {r.node_id.split(":")[-1]: (r.version, r.schema_type, r.field_count, r.role) for r in extract.schema_catalog(df).collect()}
    assert cat == {
        "orders-value": (2, "JSON", 2, "value"),
        "rec.Name": (1, "PROTOBUF", None, None),
        "empty-key": (1, "AVRO", 0, "key"),
        "bad-key": (1, "AVRO", None, "key"),
    }
    older = df.where("schema_id <> 2")
    fields = [(r.position, r.field_name, r.field_type, r.description) for r in extract.schema_fields(older).orderBy("node_id", "position").collect()]
    assert fields == [(0, "id", "string", "état"), (1, "tags", '{"type":"array","items":"string"}', "d")]
    json_fields = [(r.position, r.field_name, r.field_type) for r in extract.schema_fields(df).where("node_id like '%orders-value'").orderBy("position").collect()]
    assert json_fields == [(0, "b", "string"), (1, "a", '["null","int"]')]


def test_topic_nodes_drop_system_topics(spark):
    rows = [
        ("lkc-1", "env-1", "_internal", 1, 1, False, T),
        ("lkc-1", "env-1", "confluent-audit", 1, 1, False, T),
        ("lkc-1", "env-1", "orders", 3, 3, True, T),
        ("lkc-2", "env-1", "orders", 6, 3, False, T),
        ("lkc-1", "env-1", "orders", 3, 3, True, T),
    ]
    got = [(r.node_id, r.cluster_id) for r in extract.topic_nodes(spark.createDataFrame(rows, SCHEMAS["topic_inventory"])).collect()]
    assert got == [("confluent:kafka_topic:env-1:orders", "lkc-1")]

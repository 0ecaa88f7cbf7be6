"""Table names in made-up SQL statements, and edges that lack a type or an end."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from tidemark.functions import sqltext
from tidemark.operators.merge import merge_edge_writes
from tidemark.operators.publish import catalog_entries

CASES = [
    ("INSERT INTO `a`.`b`.`c.d` SELECT * FROM x.y, z JOIN \"q\" ON 1=1;", ["c.d"], ["y", "q"], []),
    ("INSERT INTO out SELECT * FROM TABLE(TUMBLE(TABLE `in`, DESCRIPTOR(ts), INTERVAL '1' HOUR))", ["out"], [], ["in"]),
    ("INSERT INTO t SELECT 'FROM nowhere' FROM (SELECT * FROM deep)", ["t"], ["deep"], []),
]


@pytest.mark.parametrize(("text", "sinks", "sources", "windowed"), CASES)
def test_names(spark, text, sinks, sources, windowed):
    sql = F.col("sql")
    row = spark.createDataFrame([(text,)], "sql string").select(
        sqltext.names_after(sql, "INSERT", "INTO"), sqltext.names_after(sql, "FROM"),
        sqltext.names_after(sql, "JOIN"), sqltext.windowed_tables(sql),
    ).first()
    assert row[0] == sinks
    assert row[1] + row[2] == sources
    assert row[3] == windowed


def test_created_tables(spark):
    texts = [
        "SET 'a' = 'b;c'; CREATE TABLE IF NOT EXISTS `x.y` WITH ('kafka.topic' = 'top') AS SELECT 1",
        "create table plain(id INT, twice AS id * 2)",
        "SELECT 1",
    ]
    sql = sqltext.strip_leading_sets(F.col("sql"))
    rows = spark.createDataFrame([(t,) for t in texts], "sql string").select(
        sqltext.created_table(sql), sqltext.topic_option(sql), sqltext.creates_from_query(sql)
    ).collect()
    assert [tuple(r) for r in rows] == [("x.y", "top", True), ("plain", None, False), (None, None, False)]


def test_edges_without_type_or_end_stay(spark):
    rows = [
        ("g", 1, "add_edge", "a", "b", None, 1.0, None, None, None),
        ("g", 2, "add_edge", "a", None, "reads", 1.0, None, None, None),
        ("g", 3, "remove_edge", "a", None, "reads", None, None, None, None),
        ("g", 4, "add_edge", None, "b", "reads", 1.0, None, None, None),
    ]
    schema = (
        "graph_id string, seq long, op string, src_id string, dst_id string, edge_type string, confidence double,"
        "attributes map<string,string>, first_seen timestamp, last_seen timestamp"
    )
    live = merge_edge_writes(spark.createDataFrame(rows, schema)).collect()
    assert {(r["src_id"], r["dst_id"], r["edge_type"]) for r in live} == {("a", "b", None), (None, "b", "reads")}


def test_catalog_entries_never_share_an_id(spark):
    names = ["a.b", "a_b", "x" * 300, "x" * 301]
    rows = [("g", f"n{i}", "kafka_topic", n, "env", "lkc", {}) for i, n in enumerate(names)]
    nodes = spark.createDataFrame(
        rows, "graph_id string, node_id string, node_type string, qualified_name string, environment_id string,"
        "cluster_id string, attributes map<string,string>",
    )
    assert catalog_entries(nodes).select("entry_id").distinct().count() == len(names)

"""Impact reviews: what a change, a failure or a sensitive source touches further down.

Each function takes a Spark session and the folder holding the tables and returns one result
DataFrame. The graph is the one that :func:`tidemark.sources.graph_log.saved_graphs` gives.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.context import checkpoint_dir
from tidemark.functions.columns import topic_id
from tidemark.operators import enrich, extract, traverse
from tidemark.operators.merge import merge_edge_writes, merge_node_writes
from tidemark.plans import estate, graphs
from tidemark.plans.metrics import last_hour_throughput
from tidemark.sources import graph_log
from tidemark.sources.graph_log import saved_graphs
from tidemark.sources.tables import read_table

G = "graph_id"
MAIN_GRAPH = "g-main"
# State of the graphs that a comparison starts from: all writes before this time.
COMPARED_WITH = "2026-11-08 00:00:00"


def classification_spread(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every node that data of a classified topic reaches, with the nearest such topic.

    Shows which tables and jobs handle sensitive data and where it came from.
    """
    graph = saved_graphs(spark, data_dir)
    labels = (
        read_table(spark, data_dir, "governance")
        .select(topic_id("environment_id", "name").alias("node_id"), F.explode("classifications").alias("label"))
        .where("label <> ''")
        .distinct()
    )
    seeds = graph.nodes.select(G, "node_id").join(labels, "node_id").withColumn("source_id", F.col("node_id"))
    spread = traverse.nearest_sources(spark, traverse.hop_links(graph.edges, "down"), seeds)
    return spread.select(
        G, "node_id", F.col("label").alias("classification"), "hops", F.col("source_id").alias("source_topic")
    )


def table_lineage_closure(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every ancestor of each catalog table, however far up, with its shortest distance."""
    graph = saved_graphs(spark, data_dir)
    tables = graph.nodes.where("node_type = 'catalog_table'").select(G, F.col("node_id").alias("origin_id"))
    found = traverse.bounded_reach(spark, traverse.hop_links(graph.edges, "up"), tables, None)
    return found.select(G, F.col("origin_id").alias("table_id"), F.col("node_id").alias("ancestor_id"), "hops")


def schema_change_impact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fields that schema versions removed or retyped, with the number of catalog tables downstream."""
    checkpoint_dir(spark)
    changes = extract.field_changes(read_table(spark, data_dir, "schema_versions")).checkpoint()
    graph = saved_graphs(spark, data_dir)
    main = F.col(G) == MAIN_GRAPH
    nodes = graph.nodes.where(main).select(G, "node_id", "node_type")
    # Searched from the tables upwards: a topic may lead to a great many nodes that are no tables.
    tables = nodes.where("node_type = 'catalog_table'").select(G, F.col("node_id").alias("origin_id"))
    reached = traverse.bounded_reach(spark, traverse.hop_links(graph.edges.where(main), "up"), tables, None)
    counts = reached.groupBy(F.col("node_id").alias("topic_id")).agg(F.count(F.lit(1)).alias("affected_tables"))
    return changes.join(counts, "topic_id", "left").select(
        "schema_id", "field_name", "change", "old_type", "new_type",
        F.coalesce("affected_tables", F.lit(0)).alias("affected_tables"),
    )


def failed_job_impact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Catalog tables written by jobs whose latest run failed, and all tables derived from them."""
    checkpoint_dir(spark)
    latest = (
        read_table(spark, data_dir, "job_runs")
        .groupBy("job_id")
        .agg(F.max_by("states.result_state", F.struct("start_time_ms", "run_id")).alias("result_state"))
    )
    failed = latest.where("result_state <> 'SUCCESS'")
    links = extract.table_links(read_table(spark, data_dir, "catalog_listing")).withColumn(G, F.lit("catalog")).checkpoint()
    written = links.select(G, F.col("target_table").alias("node_id"), F.explode("job_ids").alias("job_id")).distinct()
    seeds = written.join(failed, "job_id", "left_semi").select(
        G, "node_id", F.col("job_id").alias("label"), F.col("node_id").alias("source_id")
    )
    moves = links.select(G, F.col("source_table").alias("node_id"), F.col("target_table").alias("next_id")).distinct()
    hit = traverse.nearest_sources(spark, moves, seeds).withColumnRenamed("label", "job_id")
    names = read_table(spark, data_dir, "jobs").select("job_id", F.col("name").alias("job_name"))
    return hit.join(failed, "job_id").join(names, "job_id", "left").select(
        "job_id", F.col("node_id").alias("qualified_name"), "job_name", "result_state", "hops"
    )


def component_throughput(spark: SparkSession, data_dir: str) -> DataFrame:
    """Records that went in and out of each pipeline's nodes during the last hour."""
    graph = saved_graphs(spark, data_dir, enrich.THROUGHPUT_ATTRIBUTES)
    members = graphs.flow_components(spark, graph.edges)
    flows = enrich.apply_throughput(graph.nodes, last_hour_throughput(spark, data_dir))
    total = [
        F.coalesce(F.sum(f"metrics_{c}"), F.lit(0.0)).alias(c) for c in ("records_in", "records_out")
    ]
    return members.join(flows, [G, "node_id"], "left").groupBy(G, "component_id").agg(*total)


def unused_topics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Topics that nothing reads and that carried no traffic at any time in the metrics."""
    inventory = read_table(spark, data_dir, "topic_inventory")
    readers = [
        estate.consumer_membership(spark, data_dir).select(F.col("dst_id").alias("node_id")),
        estate.materialized_tables(spark, data_dir).select(F.col("src_id").alias("node_id")),
    ]
    for edges in (estate.connector_lineage, estate.ksql_query_lineage, estate.flink_statement_lineage):
        readers.append(edges(spark, data_dir).where("edge_type = 'consumes'").select(F.col("src_id").alias("node_id")))
    busy = (
        read_table(spark, data_dir, "metric_points")
        .where("resource_kind = 'topic' and value > 0")
        .select("cluster_id", F.col("resource").alias("topic_name"))
        .distinct()
    )
    carried = inventory.select("cluster_id", "environment_id", "topic_name").join(busy, ["cluster_id", "topic_name"])
    readers.append(carried.select(topic_id("environment_id", "topic_name").alias("node_id")))
    topics = extract.topic_nodes(inventory)
    for used in readers:
        topics = topics.join(used, "node_id", "left_anti")
    return topics.select("node_id", "environment_id", "topic_name")


def _value(rows: DataFrame, keys: list[str]) -> Column:
    """All columns of merged rows but their keys and times, in a form that can be compared."""
    plain = [c for c in rows.columns if c not in (*keys, "attributes", "first_seen", "last_seen")]
    return F.struct(*plain, F.array_sort(F.map_entries("attributes")).alias("attributes"))


def diff_rows(before: DataFrame, after: DataFrame, keys: list[str]) -> DataFrame:
    """Keys whose merged rows differ between two states: ``added``, ``removed`` or ``changed``.

    Both states are gathered by key in one shuffle; nulls in a key count as values.
    """
    sides = [s.select(*keys, F.lit(k).alias("side"), _value(s, keys).alias("value")) for k, s in enumerate((before, after))]
    old, new = (F.max(F.when(F.col("side") == k, F.col("value"))).alias(c) for k, c in enumerate(("old", "new")))
    change = F.when(F.col("old").isNull(), "added").when(F.col("new").isNull(), "removed").otherwise("changed")
    both = sides[0].union(sides[1]).groupBy(*keys).agg(old, new)
    return both.where(~F.col("old").eqNullSafe(F.col("new"))).select(*keys, change.alias("change"))


def graph_diff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Nodes and edges of the saved graphs that were added, removed or changed during the last day."""
    changes = graph_log.graph_changes(spark, data_dir)
    earlier = changes.where(F.col("written_at") < F.to_timestamp(F.lit(COMPARED_WITH)))
    nodes = diff_rows(*(merge_node_writes(graph_log.node_writes(c)) for c in (earlier, changes)), [G, "node_id"])
    edges = diff_rows(
        *(merge_edge_writes(graph_log.edge_writes(c)) for c in (earlier, changes)), [G, "src_id", "dst_id", "edge_type"]
    )
    both = nodes.withColumn("item", F.lit("node")).unionByName(
        edges.withColumn("item", F.lit("edge")), allowMissingColumns=True
    )
    return both.select(G, "item", "node_id", "src_id", "dst_id", "edge_type", "change")

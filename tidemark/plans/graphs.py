"""Jobs over the saved lineage graphs (the ``graph_changes`` write log).

Each function takes a Spark session and the folder holding the tables and returns
one result DataFrame. "The graph" of a ``graph_id`` is its merged nodes and its live
edges whose two ends are nodes of that graph (:func:`saved_graphs`).
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.context import output_root
from tidemark.operators import graph as graph_ops
from tidemark.operators import traverse
from tidemark.operators.merge import merge_edge_writes, merge_node_writes
from tidemark.sources import graph_log, graph_snapshot
from tidemark.sources.graph_log import saved_graphs

G = "graph_id"


# --- reading, merging and saving ---------------------------------------------------


def merge_nodes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Current row of every node of every saved graph, replaying node writes in order."""
    changes = graph_log.graph_changes(spark, data_dir)
    return merge_node_writes(graph_log.node_writes(changes))


def merge_edges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Current row of every live edge, honouring removals; ends are not checked here."""
    changes = graph_log.graph_changes(spark, data_dir)
    return merge_edge_writes(graph_log.edge_writes(changes))


def resolve_edges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merged edges whose two ends are nodes of the same graph.

    Edges with a missing end are written to ``rejects/dangling_edges`` with the end
    that is missing (``src``, ``dst`` or ``both``).
    """
    changes = graph_log.graph_changes(spark, data_dir)
    # Merged once: the rejects are written and the kept edges returned from the same rows.
    nodes = merge_node_writes(graph_log.node_writes(changes)).select(G, "node_id").checkpoint(eager=True)
    live = merge_edge_writes(graph_log.edge_writes(changes)).checkpoint(eager=True)
    kept, rejects = graph_ops.resolve_edges(nodes, live)
    rejects.write.mode("overwrite").parquet(f"{output_root(spark)}/rejects/dangling_edges")
    return kept.select(G, "src_id", "dst_id", "edge_type", "confidence")


def read_graph(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load every saved graph from its write log into merged node and edge tables.

    Writes nodes and edges partitioned by ``graph_id`` and the dangling edges to a
    reject table, then reports per graph the nodes, kept edges and dangling edges.
    """
    graph, dangling = graph_log.merged_graph(graph_log.graph_changes(spark, data_dir))
    root = output_root(spark)
    graph_log.write_graph_tables(graph, f"{root}/graphs")
    dangling.write.mode("overwrite").parquet(f"{root}/rejects/dangling_edges")
    saved = graph_log.read_graph_tables(spark, f"{root}/graphs")
    nodes = saved.nodes.groupBy(G).agg(F.count("*").alias("nodes"))
    edges = saved.edges.groupBy(G).agg(F.count("*").alias("edges"))
    bad = spark.read.parquet(f"{root}/rejects/dangling_edges").groupBy(G).agg(
        F.count("*").alias("dangling_edges")
    )
    return (
        nodes.join(edges, G, "full")
        .join(bad, G, "full")
        .select(
            G,
            F.coalesce("nodes", F.lit(0)).alias("nodes"),
            F.coalesce("edges", F.lit(0)).alias("edges"),
            F.coalesce("dangling_edges", F.lit(0)).alias("dangling_edges"),
        )
    )


# The first load of a refreshed snapshot covers the writes before this time.
FIRST_LOAD_END = "2026-11-08 00:00:00"


def refresh_snapshot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the saved graphs up to a day, then bring them up to date with the writes since.

    The snapshot is a new one for each call. Returns per graph the writes that the second step
    merged and the nodes, kept edges and dangling edges after it.
    """
    folder = f"{output_root(spark)}/snapshots/{uuid.uuid4().hex}"
    changes = graph_log.graph_changes(spark, data_dir)
    graph_snapshot.refresh_snapshot(changes, folder, until=FIRST_LOAD_END)
    merged = graph_snapshot.refresh_snapshot(changes, folder)
    graph, dangling = graph_snapshot.read_snapshot(spark, folder)
    out = changes.select(G).distinct().join(merged, G, "left")
    for rows, name in ((graph.nodes, "nodes"), (graph.edges, "edges"), (dangling, "dangling_edges")):
        out = out.join(rows.groupBy(G).agg(F.count(F.lit(1)).alias(name)), G, "left")
    return out.select(G, *[F.coalesce(c, F.lit(0)).alias(c) for c in ("new_writes", "nodes", "edges", "dangling_edges")])


def write_graph(spark: SparkSession, data_dir: str) -> DataFrame:
    """Save every merged graph as node and edge tables and as one JSON document each.

    Rewriting a graph replaces its earlier copy. Returns the node and edge counts
    written per graph, read back from the saved tables.
    """
    merged = saved_graphs(spark, data_dir)
    # Merged once: tables and documents are written from the same stored rows.
    graph = graph_ops.Graph(merged.nodes.checkpoint(eager=True), merged.edges.checkpoint(eager=True))
    root = output_root(spark)
    graph_log.write_graph_tables(graph, f"{root}/saved")
    graph_log.write_graph_documents(graph, f"{root}/documents")
    saved = graph_log.read_graph_tables(spark, f"{root}/saved")
    nodes = saved.nodes.groupBy(G).agg(F.count("*").alias("node_count"))
    edges = saved.edges.groupBy(G).agg(F.count("*").alias("edge_count"))
    return nodes.join(edges, G, "full").select(
        G,
        F.coalesce("node_count", F.lit(0)).alias("node_count"),
        F.coalesce("edge_count", F.lit(0)).alias("edge_count"),
    )


def union_graphs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Import every other saved graph into ``g-main``, the imported side writing later.

    The write sequence is g-main's writes, then each other graph's in ascending
    ``graph_id`` order, each in its own ``seq`` order. The merged graph is saved as the
    new g-main; the merged nodes are returned.
    """
    changes = graph_log.graph_changes(spark, data_dir)
    order = F.struct(
        (F.col(G) != "g-main").alias("imported"), F.col(G).alias("source"), F.col("seq")
    )
    ordered = changes.withColumn("seq", order)
    nodes = merge_node_writes(graph_log.node_writes(ordered), keys=())
    edges = merge_edge_writes(graph_log.edge_writes(ordered), keys=())
    merged = graph_ops.Graph(
        nodes.withColumn(G, F.lit("g-main")), edges.withColumn(G, F.lit("g-main"))
    )
    root = output_root(spark)
    graph_log.write_graph_tables(merged, f"{root}/united")
    return graph_log.read_graph_tables(spark, f"{root}/united").nodes.select("node_id", "node_type", "display_name", "cluster_id", "tags")


def remove_edges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply each graph's edge removals by full key and report which ones hit an edge.

    The edges are the distinct keys of the graph's edge writes (removals ignored);
    the requests are the keys of its removal rows.
    """
    changes = graph_log.graph_changes(spark, data_dir)
    k = [G, "src_id", "dst_id", "edge_type"]
    edges = changes.where(F.col("op") == "add_edge").select(*k).distinct()
    requests = changes.where(F.col("op") == "remove_edge").select(*k).distinct()
    _, report = graph_ops.remove_edges(edges, requests)
    return report


def validate_graph(spark: SparkSession, data_dir: str) -> DataFrame:
    """Orphan nodes and dangling edge ends of every saved graph."""
    changes = graph_log.graph_changes(spark, data_dir)
    nodes = merge_node_writes(graph_log.node_writes(changes))
    edges = merge_edge_writes(graph_log.edge_writes(changes))
    return graph_ops.validate(nodes, edges)


# --- node queries ----------------------------------------------------------------------


def select_nodes(
    nodes: DataFrame,
    node_type: str | None = None,
    system: str | None = None,
    environment_id: str | None = None,
    catalog_type: str | None = None,
) -> DataFrame:
    """Nodes equal to every given value (exact, case-sensitive; null never matches)."""
    cond = F.lit(True)
    for column, value in (
        ("node_type", node_type),
        ("system", system),
        ("environment_id", environment_id),
        ("catalog_type", catalog_type),
    ):
        if value is not None:
            cond = cond & (F.col(column) == F.lit(value))
    return nodes.where(cond)


def filter_nodes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Databricks catalog tables of every graph."""
    nodes = saved_graphs(spark, data_dir).nodes
    return select_nodes(nodes, node_type="catalog_table", system="databricks").select(
        G, "node_id", "display_name", "catalog_type"
    )


def find_nodes(nodes: DataFrame, text: str) -> DataFrame:
    """Nodes whose display or qualified name holds ``text`` literally, ignoring case."""
    needle = F.lit(text.lower())
    hit = F.lower(F.col("display_name")).contains(needle) | F.lower(
        F.col("qualified_name")
    ).contains(needle)
    return nodes.where(F.coalesce(hit, F.lit(False)))


def search_nodes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Nodes whose names contain ``Checkout.Cart`` in any case."""
    nodes = saved_graphs(spark, data_dir).nodes
    return find_nodes(nodes, "Checkout.Cart").select(G, "node_id", "node_type")


def lookup_nodes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Current rows of every node named as an end of an edge write, fetched in one join."""
    changes = graph_log.graph_changes(spark, data_dir)
    adds = changes.where(F.col("op") == "add_edge")
    requested = (
        adds.select(G, F.col("src_id").alias("node_id"))
        .unionByName(adds.select(G, F.col("dst_id").alias("node_id")))
        .distinct()
    )
    nodes = saved_graphs(spark, data_dir).nodes
    return nodes.join(requested, [G, "node_id"], "left_semi").select(
        G, "node_id", "node_type", "qualified_name"
    )


def neighbor_rows(edges: DataFrame) -> DataFrame:
    up = edges.select(G, F.col("dst_id").alias("node_id"), F.col("src_id").alias("neighbor_id"), F.lit("up").alias("direction"))
    down = edges.select(G, F.col("src_id").alias("node_id"), F.col("dst_id").alias("neighbor_id"), F.lit("down").alias("direction"))
    return up.unionByName(down).distinct()


def neighbors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every node's distinct direct predecessors (``up``) and successors (``down``)."""
    return neighbor_rows(saved_graphs(spark, data_dir).edges)


# --- components, stats and layering ------------------------------------------------------


def flow_components(spark: SparkSession, edges: DataFrame) -> DataFrame:
    """Weakly connected components over every edge except ``has_schema`` ones."""
    pairs = edges.where(F.col("edge_type").isNull() | (~F.col("edge_type").eqNullSafe("has_schema"))).select(
        G, F.col("src_id").alias("a"), F.col("dst_id").alias("b")
    )
    return traverse.weak_components(spark, pairs)


def lineage_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """The pipelines of each graph: components of flow links, isolated nodes left out."""
    return flow_components(spark, saved_graphs(spark, data_dir).edges)


def _distinct_filled(column: str) -> F.Column:
    return F.count_distinct(F.when(F.col(column) != "", F.col(column)))


def graph_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Nodes, edges, pipelines and distinct node types, environments and clusters per graph."""
    graph = saved_graphs(spark, data_dir)
    node_stats = graph.nodes.groupBy(G).agg(
        F.count("*").alias("node_count"),
        F.count_distinct("node_type").alias("node_type_count"),
        _distinct_filled("environment_id").alias("environment_count"),
        _distinct_filled("cluster_id").alias("cluster_count"),
    )
    edge_stats = graph.edges.groupBy(G).agg(F.count("*").alias("edge_count"))
    comps = flow_components(spark, graph.edges).groupBy(G).agg(
        F.count_distinct("component_id").alias("component_count")
    )
    return (
        node_stats.join(edge_stats, G, "left")
        .join(comps, G, "left")
        .select(
            G,
            "node_count",
            F.coalesce("edge_count", F.lit(0)).alias("edge_count"),
            F.coalesce("component_count", F.lit(0)).alias("component_count"),
            "node_type_count",
            "environment_count",
            "cluster_count",
        )
    )


def node_type_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Node counts per graph by system, node type and catalog type."""
    nodes = saved_graphs(spark, data_dir).nodes
    long = nodes.select(
        G,
        F.explode(
            F.array(
                F.struct(F.lit("system").alias("dimension"), F.col("system").alias("value")),
                F.struct(F.lit("node_type").alias("dimension"), F.col("node_type").alias("value")),
                F.struct(F.lit("catalog_type").alias("dimension"), F.col("catalog_type").alias("value")),
            )
        ).alias("d"),
    ).select(G, "d.dimension", "d.value")
    return long.where(F.col("value").isNotNull()).groupBy(G, "dimension", "value").agg(
        F.count("*").alias("nodes")
    )


def stage_depth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pipeline stage of every non-schema node: longest path from a root, cycles flagged."""
    graph = saved_graphs(spark, data_dir)
    nodes = graph.nodes.where(
        F.col("node_type").isNull() | (F.col("node_type") != "schema")
    ).select(G, "node_id")
    edges = (
        graph.edges.where(~F.col("edge_type").eqNullSafe("has_schema"))
        .join(nodes.withColumnRenamed("node_id", "src_id"), [G, "src_id"], "left_semi")
        .join(nodes.withColumnRenamed("node_id", "dst_id"), [G, "dst_id"], "left_semi")
    )
    return traverse.longest_path_depth(spark, nodes, edges)


# --- traversals from whole tables of origins ------------------------------------------------


def _origins(nodes: DataFrame, node_type: str) -> DataFrame:
    return nodes.where(F.col("node_type") == node_type).select(G, F.col("node_id").alias("origin_id"))


def upstream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Nodes feeding each catalog table within three edges of any type."""
    graph = saved_graphs(spark, data_dir)
    found = traverse.bounded_reach(
        spark, traverse.hop_links(graph.edges, "up"), _origins(graph.nodes, "catalog_table"), 3
    )
    return found.select(G, "origin_id", "node_id")


def downstream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Nodes depending on each topic within three edges of any type."""
    graph = saved_graphs(spark, data_dir)
    found = traverse.bounded_reach(
        spark, traverse.hop_links(graph.edges, "down"), _origins(graph.nodes, "kafka_topic"), 3
    )
    return found.select(G, "origin_id", "node_id")


def ancestors(spark: SparkSession, graph: graph_ops.Graph, origins: DataFrame, max_hops: int = 10) -> DataFrame:
    """Each ancestor of each origin once, with its shortest hop count and the edge used.

    Returns ``(graph_id, origin_id, node_id, hops, via_id, edge_type)``.
    """
    links = traverse.hop_links(graph.edges, "up", with_type=True)
    return traverse.bounded_reach(spark, links, origins, max_hops, with_via=True)


def provenance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every ancestor of each catalog table within ten hops, with hops and the edge that reached it."""
    graph = saved_graphs(spark, data_dir)
    return ancestors(spark, graph, _origins(graph.nodes, "catalog_table"))


def neighborhood(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each connector, its upstream cone and its downstream cone within two hops."""
    graph = saved_graphs(spark, data_dir)
    origins = _origins(graph.nodes, "connector")
    up = traverse.bounded_reach(spark, traverse.hop_links(graph.edges, "up"), origins, 2)
    down = traverse.bounded_reach(spark, traverse.hop_links(graph.edges, "down"), origins, 2)
    return (
        origins.select(G, "origin_id", F.col("origin_id").alias("node_id"), F.lit("center").alias("side"))
        .unionByName(up.select(G, "origin_id", "node_id", F.lit("up").alias("side")))
        .unionByName(down.select(G, "origin_id", "node_id", F.lit("down").alias("side")))
    )


DRAWN_TYPES = ("kafka_topic", "connector", "flink_job", "ksqldb_query", "catalog_table")


def cut_subgraph(
    graph: graph_ops.Graph, node_types: tuple[str, ...] = DRAWN_TYPES, hide_disconnected: bool = True
) -> DataFrame:
    """Nodes of the listed types (connected ones only, if asked) and the edges among them.

    Connectivity is judged on the full graph without ``has_schema`` edges; schema
    nodes and ``has_schema`` edges never appear.
    """
    flow = graph.edges.where(~F.col("edge_type").eqNullSafe("has_schema"))
    kept = graph.nodes.where(
        F.col("node_type").isin(*node_types) & (F.col("node_type") != "schema")
    ).select(G, "node_id")
    if hide_disconnected:
        ends = flow.select(G, F.col("src_id").alias("node_id")).unionByName(
            flow.select(G, F.col("dst_id").alias("node_id"))
        )
        kept = kept.join(ends, [G, "node_id"], "left_semi")
    edges = flow.join(kept.withColumnRenamed("node_id", "src_id"), [G, "src_id"], "left_semi").join(
        kept.withColumnRenamed("node_id", "dst_id"), [G, "dst_id"], "left_semi"
    )
    none = F.lit(None).cast("string")
    return kept.select(
        G, F.lit("node").alias("kind"), "node_id", none.alias("src_id"), none.alias("dst_id"), none.alias("edge_type")
    ).unionByName(
        edges.select(G, F.lit("edge").alias("kind"), none.alias("node_id"), "src_id", "dst_id", "edge_type")
    )


def subgraph(spark: SparkSession, data_dir: str) -> DataFrame:
    """Drawing view: topics, connectors, Flink jobs, queries and catalog tables that are connected."""
    return cut_subgraph(saved_graphs(spark, data_dir))


def approx_reach(spark: SparkSession, data_dir: str, exact_below: int = 150) -> DataFrame:
    """Blast radius of every topic: distinct nodes downstream at any distance.

    Reaches of at most ``exact_below`` nodes are searched exactly; larger ones are estimated
    with HyperLogLog sketches (lg_k 12, about 1.6% standard error).
    """
    graph = saved_graphs(spark, data_dir)
    counts = traverse.reach_counts(spark, traverse.hop_links(graph.edges, "down"), exact_below)
    topics = graph.nodes.where(F.col("node_type") == "kafka_topic").select(G, "node_id")
    return topics.join(counts, [G, "node_id"], "left").select(
        G, "node_id", F.coalesce("reach", F.lit(0.0)).alias("reach_estimate")
    )


# --- schema and neighbourhood summaries ----------------------------------------------------


def schema_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every topic flagged ``schema``, ``dlq`` or ``plain``, with its schema count."""
    graph = saved_graphs(spark, data_dir)
    counts = (
        graph.edges.where(F.col("edge_type") == "has_schema")
        .groupBy(G, F.col("src_id").alias("node_id"))
        .agg(F.count_distinct("dst_id").alias("schema_count"))
    )
    topics = graph.nodes.where(F.col("node_type") == "kafka_topic").select(
        G, "node_id", F.coalesce(F.col("attributes")["role"] == "dlq", F.lit(False)).alias("is_dlq")
    )
    joined = topics.join(counts, [G, "node_id"], "left").withColumn(
        "schema_count", F.coalesce("schema_count", F.lit(0))
    )
    return joined.select(
        G,
        "node_id",
        F.when(F.col("schema_count") > 0, "schema").when(F.col("is_dlq"), "dlq").otherwise("plain").alias("flag"),
        "is_dlq",
        "schema_count",
    )


def schema_usage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Number of distinct topics pointing to each schema node."""
    graph = saved_graphs(spark, data_dir)
    topics = graph.nodes.where(F.col("node_type") == "kafka_topic").select(G, F.col("node_id").alias("src_id"))
    counts = (
        graph.edges.where(F.col("edge_type") == "has_schema")
        .join(topics, [G, "src_id"], "left_semi")
        .groupBy(G, F.col("dst_id").alias("node_id"))
        .agg(F.count_distinct("src_id").alias("topic_count"))
    )
    schemas = graph.nodes.where(F.col("node_type") == "schema").select(G, "node_id")
    return schemas.join(counts, [G, "node_id"], "left").select(
        G, "node_id", F.coalesce("topic_count", F.lit(0)).alias("topic_count")
    )


def fan_in_out(spark: SparkSession, data_dir: str) -> DataFrame:
    """Direct neighbours per node, side and neighbour type, without schemas and consumer groups."""
    graph = saved_graphs(spark, data_dir)
    types = graph.nodes.select(G, F.col("node_id").alias("neighbor_id"), F.col("node_type").alias("neighbor_type"))
    rows = neighbor_rows(graph.edges).join(types, [G, "neighbor_id"])
    return (
        rows.where(~F.col("neighbor_type").isin("schema", "consumer_group") | F.col("neighbor_type").isNull())
        .groupBy(G, "node_id", F.col("direction").alias("side"), "neighbor_type")
        .agg(F.count_distinct("neighbor_id").alias("neighbors"))
    )

"""Building the lineage graph of the whole estate from its inventory tables.

Every extractor contributes node and edge observations. Their union is merged by
node id and edge key in write order: topics, connectors, ksqlDB, Flink, schemas,
tables, then derived catalog tables. ``seq`` is ``(stage, natural key)``, never the
partition order. A missing source is an empty table, not a failure.
"""

from __future__ import annotations

import uuid

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from tidemark.context import RoundCutter, output_root
from tidemark.functions.columns import ATTR_MAP, node_id, topic_id
from tidemark.operators import extract
from tidemark.operators import graph as graph_ops
from tidemark.operators.graph import Graph
from tidemark.operators.merge import merge_edge_writes, merge_node_writes, node_writes_from
from tidemark.plans.estate import reached_table_links
from tidemark.sources.tables import read_table

STAGES = ("topics", "connectors", "ksqldb", "flink", "schemas", "tables", "derived")


def _seq(stage: str, key: Column) -> Column:
    return F.struct(F.lit(STAGES.index(stage)).alias("stage"), key.alias("key"))


def _attrs(**values: Column) -> Column:
    pairs = []
    for k, v in values.items():
        pairs += [F.lit(k), v.cast("string")]
    return F.map_filter(F.create_map(*pairs), lambda k, v: v.isNotNull())


def _node(stage, nid, system, ntype, qn, env, cluster=None, attrs=None, display=None, catalog_type=None) -> list:
    return [
        _seq(stage, nid).alias("seq"),
        nid.alias("node_id"),
        F.lit(system).alias("system") if isinstance(system, str) else system.alias("system"),
        F.lit(ntype).alias("node_type"),
        qn.alias("qualified_name"),
        (display if display is not None else qn).alias("display_name"),
        env.alias("environment_id"),
        (cluster if cluster is not None else F.lit(None).cast("string")).alias("cluster_id"),
        (catalog_type if catalog_type is not None else F.lit(None).cast("string")).alias("catalog_type"),
        (attrs if attrs is not None else F.create_map().cast(ATTR_MAP)).alias("attributes"),
    ]


def _edge(stage, src, dst, etype, confidence=None, attrs=None) -> list:
    return [
        _seq(stage, F.concat_ws("|", src, dst, F.lit(etype) if isinstance(etype, str) else etype)).alias("seq"),
        F.lit("add_edge").alias("op"),
        src.alias("src_id"),
        dst.alias("dst_id"),
        (F.lit(etype) if isinstance(etype, str) else etype).alias("edge_type"),
        (confidence if confidence is not None else F.lit(1.0)).cast("double").alias("confidence"),
        (attrs if attrs is not None else F.create_map().cast(ATTR_MAP)).alias("attributes"),
    ]


def table_places(spark: SparkSession, links: DataFrame, seeds: DataFrame) -> DataFrame:
    """``source_table``, ``env`` and ``cl`` of the seeds and all tables that ``links`` derive from them.

    A derived table belongs where the nearest seed above it does, so it has one id wherever
    links name it. Of equally near places the first in order counts.
    """
    cutter = RoundCutter(spark)
    place = F.min(F.struct("env", "cl")).alias("at")
    moves = cutter.pin(links.select("source_table", "target_table").distinct())
    seeds = seeds.select("source_table", F.coalesce("env", F.lit("")).alias("env"), "cl")
    layer = cutter(seeds.groupBy("source_table").agg(place).select("source_table", "at.*"))
    found = layer
    while cutter.rows:
        step = layer.join(moves, "source_table").groupBy(F.col("target_table").alias("source_table")).agg(place)
        layer = cutter(step.select("source_table", "at.*").join(found, "source_table", "left_anti"))
        found = found.union(layer)
    return found


def observations(spark: SparkSession, data_dir: str) -> tuple[DataFrame, DataFrame]:
    """Node and edge observations of every extractor, as one lazy union each."""
    def t(name: str) -> DataFrame:
        return read_table(spark, data_dir, name)

    topics, offsets, clusters = t("topic_inventory"), t("consumer_offsets"), t("kafka_clusters")
    statements, versions, tableflow = t("sql_statements"), t("schema_versions"), t("tableflow_topics")
    # Parsed inventories are read by several extractors: materialise them once so the
    # union below plans over stored rows instead of re-deriving them per branch.
    conns = extract.connectors(t("connector_configs")).checkpoint(eager=True)
    statements = statements.checkpoint(eager=True)
    nodes: list[DataFrame] = []
    edges: list[DataFrame] = []
    c = F.col

    kept = extract.kept_topics(topics)
    nodes.append(kept.select(*_node(
        "topics", topic_id("environment_id", "topic_name"), "confluent", "kafka_topic", c("topic_name"),
        c("environment_id"), c("cluster_id"),
        _attrs(partitions_count=c("partitions_count"), replication_factor=c("replication_factor"), is_internal=c("is_internal")),
    )))
    envs = extract.cluster_environments(topics)
    groups = offsets.join(envs, "cluster_id").groupBy("environment_id", "cluster_id", "consumer_group_id").agg(
        F.max("group_state").alias("state"), F.max("is_simple").alias("is_simple")
    )
    nodes.append(groups.select(*_node(
        "topics", node_id("confluent", "consumer_group", "environment_id", "consumer_group_id"), "confluent",
        "consumer_group", c("consumer_group_id"), c("environment_id"), c("cluster_id"),
        _attrs(state=c("state"), is_simple=c("is_simple")),
    )))
    member = extract.consumer_membership(offsets, topics)
    edges.append(member.select(*_edge("topics", c("src_id"), c("dst_id"), "member_of", attrs=_attrs(max_lag=c("max_lag")))))

    cid = extract.connector_id("environment_id", "name")
    nodes.append(conns.select(*_node(
        "connectors", cid, "confluent", "connector", c("name"), c("environment_id"), c("cluster_id"),
        _attrs(connector_class=c("connector_class"), direction=c("direction"), state=c("state"), resource_id=c("resource_id")),
    )))
    nodes.append(conns.where(~c("warehouse_sink")).select(*_node(
        "connectors", node_id("confluent", "external_dataset", "environment_id", "external"), "external",
        "external_dataset", c("external"), c("environment_id"), attrs=_attrs(inferred_from=c("name")),
    )))
    per_topic = conns.where(c("direction").isin("source", "sink")).select("*", F.explode("topics").alias("topic"))
    nodes.append(per_topic.select(*_node(
        "connectors", topic_id("environment_id", "topic"), "confluent", "kafka_topic", c("topic"), c("environment_id"), c("cluster_id"),
    )))
    dlq = extract.dead_letter_links(conns)
    dlq_rows = conns.where((c("direction") == "sink") & c("resource_id").isNotNull() & (c("resource_id") != ""))
    nodes.append(dlq_rows.select(*_node(
        "connectors", topic_id("environment_id", F.concat(F.lit("dlq-"), c("resource_id"))), "confluent", "kafka_topic",
        F.concat(F.lit("dlq-"), c("resource_id")), c("environment_id"), c("cluster_id"),
        _attrs(role=F.lit("dlq"), for_connector=c("name")),
    )))
    edges.append(extract.connector_lineage(conns).select(*_edge("connectors", c("src_id"), c("dst_id"), c("edge_type"))))
    edges.append(dlq.select(*_edge("connectors", c("src_id"), c("dst_id"), "produces", attrs=_attrs(role=c("role")))))
    wh = extract.warehouse_sink_tables(conns)
    nodes.append(wh.select(*_node(
        "connectors", c("dst_id"), "google", "catalog_table", c("qualified_name"),
        F.regexp_extract("dst_id", r"^google:google_table:([^:]*):", 1), catalog_type=F.lit("BIGQUERY"),
    )))
    edges.append(wh.select(*_edge("connectors", c("src_id"), c("dst_id"), "produces")))

    queries = statements.where((c("engine") == "ksqldb") & (c("kind") == "query"))
    nodes.append(queries.select(*_node(
        "ksqldb", node_id("confluent", "ksqldb_query", "environment_id", "statement_id"), "confluent", "ksqldb_query",
        c("statement_id"), c("environment_id"), c("cluster_id"),
        _attrs(ksqldb_cluster_id=c("runtime_id"), state=c("state"), sql=c("statement_text")),
    )))
    ksql = extract.ksql_query_lineage(statements).checkpoint(eager=True)
    edges.append(ksql.select(*_edge("ksqldb", c("src_id"), c("dst_id"), c("edge_type"), c("confidence"))))

    flink = extract.flink_statement_names(statements)
    nodes.append(flink.select(*_node(
        "flink", node_id("confluent", "flink_job", "environment_id", "statement_id"), "confluent", "flink_job",
        c("statement_id"), c("environment_id"),
        attrs=_attrs(sql=c("statement_text"), phase=c("state"), compute_pool_id=c("runtime_id"), principal=c("principal")),
    )))
    fl = extract.flink_statement_lineage(statements).checkpoint(eager=True)
    edges.append(fl.select(*_edge("flink", c("src_id"), c("dst_id"), c("edge_type"), c("confidence"))))
    for side in ("src_id", "dst_id"):
        ends = fl.select(F.col(side).alias("nid")).where(c("nid").startswith("confluent:kafka_topic:"))
        nodes.append(ends.select(*_node(
            "flink", c("nid"), "confluent", "kafka_topic", F.regexp_extract("nid", r"^confluent:kafka_topic:[^:]*:(.*)$", 1),
            F.regexp_extract("nid", r"^confluent:kafka_topic:([^:]*):", 1),
        )))
    for side in ("src_id", "dst_id"):
        ends = ksql.select(F.col(side).alias("nid")).where(c("nid").startswith("confluent:kafka_topic:"))
        nodes.append(ends.select(*_node(
            "ksqldb", c("nid"), "confluent", "kafka_topic", F.regexp_extract("nid", r"^confluent:kafka_topic:[^:]*:(.*)$", 1),
            F.regexp_extract("nid", r"^confluent:kafka_topic:([^:]*):", 1),
        )))

    schemas = extract.schema_catalog(versions)
    nodes.append(schemas.select(*_node(
        "schemas", c("node_id"), "confluent", "schema", F.regexp_extract("node_id", r"^confluent:schema:[^:]*:(.*)$", 1),
        F.regexp_extract("node_id", r"^confluent:schema:([^:]*):", 1),
        attrs=_attrs(schema_type=c("schema_type"), field_count=c("field_count"), version=c("version")),
    )))
    edges.append(schemas.where(c("topic_id").isNotNull()).select(
        *_edge("schemas", c("topic_id"), c("node_id"), "has_schema", attrs=_attrs(role=c("role")))
    ))

    tf = extract.materialized_tables(tableflow)
    nodes.append(tf.select(*_node(
        "tables", c("node_id"), "confluent", "tableflow_table", c("qualified_name"), c("environment_id"), c("cluster_id"),
        display=c("display_name"),
    )))
    edges.append(tf.select(*_edge("tables", c("src_id"), c("node_id"), "materializes")))
    cat = extract.catalog_table_nodes(tableflow, clusters).checkpoint(eager=True)
    system = F.when(c("catalog_type") == "UNITY", "databricks").when(c("catalog_type") == "GLUE", "aws").otherwise("google")
    nodes.append(cat.select(*_node(
        "tables", c("node_id"), system, "catalog_table", c("qualified_name"), c("environment_id"), c("cluster_id"),
        catalog_type=c("catalog_type"), attrs=_attrs(workspace_url=c("config")["workspace_url"]),
    )))
    edges.append(cat.select(*_edge("tables", c("src_id"), c("node_id"), "materializes")))

    links = reached_table_links(spark, data_dir).checkpoint(eager=True)
    seeds = cat.where(c("catalog_type") == "UNITY").select(
        c("qualified_name").alias("source_table"), c("environment_id").alias("env"), c("cluster_id").alias("cl")
    )
    places = table_places(spark, links, seeds).checkpoint()
    targets = places.select(c("source_table").alias("target_table"), c("env").alias("target_env"), c("cl").alias("target_cl"))
    placed = links.join(places, "source_table").join(targets, "target_table")

    def uc(side: str) -> Column:
        return node_id("databricks", "uc_table", "env" if side == "source_table" else "target_env", side)

    for col, env, cluster in (("source_table", "env", "cl"), ("target_table", "target_env", "target_cl")):
        nodes.append(placed.select(*_node(
            "derived", uc(col), "databricks", "catalog_table", c(col), c(env), c(cluster),
            catalog_type=F.lit("UNITY"), attrs=_attrs(derived=c("derived")) if col == "target_table" else None,
        )))
    direct = placed.where(F.size(F.coalesce("notebooks", F.array())) == 0)
    edges.append(direct.select(*_edge("derived", uc("source_table"), uc("target_table"), "transforms")))
    via = placed.select("*", F.explode("notebooks").alias("nb"))
    nb = node_id("databricks", "notebook", "env", c("nb.notebook_id").cast("string"))
    nodes.append(via.select(*_node(
        "derived", nb, "databricks", "notebook", c("nb.notebook_id").cast("string"), c("env"),
        attrs=_attrs(workspace_id=c("nb.workspace_id")),
    )))
    edges.append(via.select(*_edge("derived", uc("source_table"), nb, "transforms")))
    edges.append(via.select(*_edge("derived", nb, uc("target_table"), "transforms")))

    node_obs = nodes[0]
    for n in nodes[1:]:
        node_obs = node_obs.unionByName(n)
    edge_obs = edges[0]
    for e in edges[1:]:
        edge_obs = edge_obs.unionByName(e)
    return node_writes_from(node_obs), edge_obs.withColumn("first_seen", F.lit(None).cast("timestamp")).withColumn(
        "last_seen", F.lit(None).cast("timestamp")
    )


def build_graph(spark: SparkSession, data_dir: str) -> tuple[Graph, DataFrame, DataFrame]:
    """The merged estate graph, its rejected edges and its validation report.

    The merged nodes and edges are materialised once (checkpointed), so resolving,
    validating and writing read stored rows instead of re-planning every extractor.
    """
    node_obs, edge_obs = observations(spark, data_dir)
    nodes = merge_node_writes(node_obs, keys=()).withColumn("graph_id", F.lit("estate")).checkpoint(eager=True)
    edges = merge_edge_writes(edge_obs, keys=()).withColumn("graph_id", F.lit("estate")).checkpoint(eager=True)
    kept, rejects = graph_ops.resolve_edges(nodes, edges)
    report = graph_ops.validate(nodes, kept)
    return Graph(nodes, kept), rejects, report


def build_lineage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Turn the whole inventory into one merged lineage graph, written as tables.

    Writes ``estate/nodes``, ``estate/edges``, ``estate/rejected_edges`` and
    ``estate/validation`` and returns each table's row count, observed while writing.
    """
    graph, rejects, report = build_graph(spark, data_dir)
    root = f"{output_root(spark)}/estate"
    outputs = {"nodes": graph.nodes, "edges": graph.edges, "rejected_edges": rejects, "validation": report}
    counts = []
    for name, df in outputs.items():
        seen = Observation(f"estate-{name}-{uuid.uuid4().hex}")
        df.observe(seen, F.count(F.lit(1)).alias("rows")).write.mode("overwrite").parquet(f"{root}/{name}")
        counts.append((name, int(seen.get["rows"])))
    return spark.createDataFrame(counts, "table_name string, rows bigint")

"""Jobs that extract lineage from the estate inventory tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.context import output_root
from tidemark.functions.columns import ATTR_MAP, is_blank, nonempty
from tidemark.operators import extract, traverse
from tidemark.sources.schemas import INVENTORY_TABLES
from tidemark.sources.tables import read_table, read_table_checked


def _t(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return read_table(spark, data_dir, name)


# --- reading and checking the inventory ------------------------------------------------------


def _reject_reason(name: str) -> F.Column | None:
    """Why extraction cannot use a row of the given inventory table (null when it can)."""
    if name == "connector_configs":
        return F.when(is_blank("name"), "missing name").when(
            F.from_json("config_json", ATTR_MAP).isNull(), "config is not a JSON object"
        )
    if name == "tableflow_topics":
        return F.when(F.col("cluster_id").isNull(), "missing cluster").when(
            is_blank("display_name") & is_blank("topic_name"), "missing topic"
        )
    if name == "topic_inventory":
        return F.when(F.col("topic_name") == "", "empty topic name")
    if name == "sql_statements":
        return F.when(
            F.regexp_replace(F.col("statement_text"), r"^\s+|\s+$", "") == "", "empty statement"
        )
    if name == "schema_versions":
        return F.when(
            F.col("schema_type").isNotNull() & ~F.col("schema_type").isin("AVRO", "JSON", "PROTOBUF"),
            "unknown schema type",
        )
    return None


def read_inventory(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the eight inventory tables with their declared schemas and set unusable rows aside.

    A table missing a declared column fails the job. Rejected rows go, as JSON with
    the table name and reason, to ``rejects/inventory``. Returns per table the
    accepted and rejected row counts (every occurrence of a repeated row counts).
    """
    counts = []
    rejects = []
    for name in INVENTORY_TABLES:
        df = read_table_checked(spark, data_dir, name)
        reason = _reject_reason(name)
        if reason is None:
            counts.append(
                df.agg(F.count("*").alias("accepted")).select(
                    F.lit(name).alias("table_name"), "accepted", F.lit(0).cast("bigint").alias("rejected")
                )
            )
            continue
        flagged = df.withColumn("_reason", reason)
        counts.append(
            flagged.agg(
                F.count_if(F.col("_reason").isNull()).alias("accepted"),
                F.count_if(F.col("_reason").isNotNull()).alias("rejected"),
            ).select(F.lit(name).alias("table_name"), "accepted", "rejected")
        )
        rejects.append(
            flagged.where(F.col("_reason").isNotNull()).select(
                F.lit(name).alias("table_name"),
                F.col("_reason").alias("reason"),
                F.to_json(F.struct(*[c for c in df.columns])).alias("row"),
            )
        )
    quarantine = rejects[0]
    for r in rejects[1:]:
        quarantine = quarantine.unionByName(r)
    quarantine.write.mode("overwrite").parquet(f"{output_root(spark)}/rejects/inventory")
    out = counts[0]
    for c in counts[1:]:
        out = out.unionByName(c)
    return out


# --- extraction queries ---------------------------------------------------------------------


def estate_inventory(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per environment: clusters, schema registry presence, ksqlDB clusters and Flink pools."""
    return extract.estate_inventory(_t(spark, data_dir, "kafka_clusters"))


def topic_nodes(spark: SparkSession, data_dir: str) -> DataFrame:
    """One lineage node per listed topic, internal and system topics dropped by name."""
    return extract.topic_nodes(_t(spark, data_dir, "topic_inventory"))


def consumer_membership(spark: SparkSession, data_dir: str) -> DataFrame:
    """``member_of`` edges from consumer groups to known topics, with the largest lag."""
    return extract.consumer_membership(
        _t(spark, data_dir, "consumer_offsets"), _t(spark, data_dir, "topic_inventory")
    )


def _connectors(spark: SparkSession, data_dir: str) -> DataFrame:
    return extract.connectors(_t(spark, data_dir, "connector_configs"))


def connector_lineage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Connector edges to their topics and external datasets."""
    return extract.connector_lineage(_connectors(spark, data_dir))


def dead_letter_links(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sink connectors with a resource id linked to their dead-letter topics."""
    return extract.dead_letter_links(_connectors(spark, data_dir))


def warehouse_sink_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Warehouse tables (one per topic) of warehouse sink connectors."""
    return extract.warehouse_sink_tables(_connectors(spark, data_dir))


def flink_table_bindings(spark: SparkSession, data_dir: str) -> DataFrame:
    """CREATE TABLE names and their topics per environment."""
    return extract.flink_table_bindings(_t(spark, data_dir, "sql_statements"))


def flink_statement_lineage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Topics each Flink statement reads and writes."""
    return extract.flink_statement_lineage(_t(spark, data_dir, "sql_statements"))


def ksql_query_lineage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Topics each persistent ksqlDB query reads (resolved per ksqlDB cluster) and writes."""
    return extract.ksql_query_lineage(_t(spark, data_dir, "sql_statements"))


def query_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whether each ksqlDB query's latest state is running or active."""
    return extract.query_activity(_t(spark, data_dir, "sql_statements"))


def schema_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Latest version per schema subject, field count and described topic."""
    return extract.schema_catalog(_t(spark, data_dir, "schema_versions"))


def schema_fields(spark: SparkSession, data_dir: str) -> DataFrame:
    """Top-level fields of every latest schema version, in order."""
    return extract.schema_fields(_t(spark, data_dir, "schema_versions"))


def materialized_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Table nodes of materialised topics with their ``materializes`` source."""
    return extract.materialized_tables(_t(spark, data_dir, "tableflow_topics")).select(
        "node_id", "qualified_name", "display_name", "src_id"
    )


def catalog_table_nodes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Catalog tables registered by each cluster's integrations for materialised topics."""
    return extract.catalog_table_nodes(
        _t(spark, data_dir, "tableflow_topics"), _t(spark, data_dir, "kafka_clusters")
    ).select("node_id", "src_id", "catalog_type", "qualified_name")


def catalog_query_hops(spark: SparkSession, data_dir: str) -> DataFrame:
    """Query nodes and edges of the warehouse processes that read a known warehouse table.

    Known are the tables registered for topics and those of the catalog listing; the latter have
    no environment unless they are registered too.
    """
    warehouse = F.col("catalog_type") == "BIGQUERY"
    registered = (
        extract.catalog_table_nodes(_t(spark, data_dir, "tableflow_topics"), _t(spark, data_dir, "kafka_clusters"))
        .where(warehouse)
        .select("environment_id", "qualified_name")
        .distinct()
    )
    listed = _t(spark, data_dir, "catalog_listing").where(warehouse).select(F.lit("").alias("environment_id"), "qualified_name")
    tables = registered.unionByName(listed.distinct().join(registered, "qualified_name", "left_anti"))
    links = _t(spark, data_dir, "process_links")
    processes = links.groupBy("process").agg(F.min(nonempty("display_name")).alias("display_name"))
    nodes, edges = extract.catalog_query_hops(tables, links.select("process", "source_fqn", "target_fqn").distinct(), processes)
    none = F.lit(None).cast("string")
    return nodes.select(
        F.lit("node").alias("kind"), "node_id", "node_type", "display_name", none.alias("src_id"), none.alias("dst_id")
    ).unionByName(
        edges.select(F.lit("edge").alias("kind"), F.col("edge_type").alias("node_type"), "src_id", "dst_id"), allowMissingColumns=True
    )


def reached_table_links(spark: SparkSession, data_dir: str) -> DataFrame:
    """Catalog lineage links whose source is reachable from the registered lake tables.

    Seeds are the qualified names of Unity catalog tables; the closure follows links
    to any depth (cycles end). Every link out of a reached table is kept, also into a
    table reached before. Columns: source_table, target_table, notebooks, job_ids, derived.
    """
    links = extract.table_links(_t(spark, data_dir, "catalog_listing"))
    seeds = (
        extract.catalog_table_nodes(_t(spark, data_dir, "tableflow_topics"), _t(spark, data_dir, "kafka_clusters"))
        .where(F.col("catalog_type") == "UNITY")
        .select(F.lit("").alias("graph_id"), F.col("qualified_name").alias("node_id"))
        .distinct()
    )
    moves = links.select(
        F.lit("").alias("graph_id"), F.col("source_table").alias("node_id"), F.col("target_table").alias("next_id")
    ).distinct()
    reached = traverse.reached_set(spark, moves, seeds).select(F.col("node_id").alias("source_table"))
    seed_names = seeds.select(F.col("node_id").alias("target_table"), F.lit(True).alias("_seed"))
    return (
        links.join(reached, "source_table", "left_semi")
        .join(seed_names, "target_table", "left")
        .withColumn("derived", F.col("_seed").isNull())
        .drop("_seed")
    )


def derived_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every catalog link downstream of the registered lake tables, flagged when the target is derived."""
    return reached_table_links(spark, data_dir).select("source_table", "target_table", "derived").distinct()


def notebook_hops(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reached links that name notebooks, routed source -> notebook -> target, with the first job id."""
    links = reached_table_links(spark, data_dir)
    first_job = F.try_element_at(F.filter("job_ids", lambda j: j.isNotNull()), F.lit(1))
    per_link = links.withColumn("first_job", first_job)
    jobs = per_link.groupBy("source_table", "target_table").agg(F.min("first_job").alias("job_id"))
    notebooks = per_link.select(
        "source_table", "target_table", F.explode("notebooks").alias("nb")
    ).select("source_table", F.col("nb.notebook_id").alias("notebook_id"), "target_table").distinct()
    return notebooks.join(jobs, ["source_table", "target_table"], "left").select(
        "source_table", "notebook_id", "target_table", "job_id"
    )


# --- reference SQL (DuckDB, over the tables registered as views by name) -----------------------

ENVIRONMENT_SERVICES_SQL = """
WITH s AS (SELECT environment_id, cluster_id, UNNEST(services, recursive := true) FROM kafka_clusters)
SELECT c.environment_id, COUNT(DISTINCT c.cluster_id) AS cluster_count,
       COALESCE(BOOL_OR(s.kind = 'schema_registry'), false) AS has_schema_registry,
       COUNT(DISTINCT CASE WHEN s.kind = 'ksqldb' THEN s.service_id END) AS ksqldb_count,
       COUNT(DISTINCT CASE WHEN s.kind = 'flink_pool' THEN s.service_id END) AS flink_pool_count
FROM kafka_clusters c LEFT JOIN s ON s.cluster_id = c.cluster_id AND s.environment_id = c.environment_id
GROUP BY 1
"""

GROUP_TOPIC_LAG_SQL = """
WITH env AS (SELECT cluster_id, MIN(environment_id) AS environment_id FROM topic_inventory GROUP BY 1),
known AS (
  SELECT DISTINCT cluster_id, topic_name FROM topic_inventory
  WHERE topic_name <> '' AND NOT starts_with(topic_name, '_') AND NOT starts_with(topic_name, 'confluent')
)
SELECT 'confluent:consumer_group:' || e.environment_id || ':' || o.consumer_group_id AS src_id,
       'confluent:kafka_topic:' || e.environment_id || ':' || o.topic_name AS dst_id,
       'member_of' AS edge_type, MAX(o.lag) AS max_lag
FROM consumer_offsets o JOIN env e USING (cluster_id)
JOIN known k ON k.cluster_id = o.cluster_id AND k.topic_name = o.topic_name
GROUP BY 1, 2
"""

INVENTORY_ACCEPTED_REJECTED_SQL = """
SELECT 'kafka_clusters' AS table_name, COUNT(*) AS accepted, 0::BIGINT AS rejected FROM kafka_clusters
UNION ALL SELECT 'topic_inventory', COUNT(*) FILTER (WHERE topic_name <> ''), COUNT(*) FILTER (WHERE topic_name = '') FROM topic_inventory
UNION ALL SELECT 'consumer_offsets', COUNT(*), 0 FROM consumer_offsets
UNION ALL SELECT 'connector_configs',
  COUNT(*) FILTER (WHERE COALESCE(name, '') <> '' AND json_valid(config_json) AND json_type(config_json) = 'OBJECT'),
  COUNT(*) FILTER (WHERE NOT (COALESCE(name, '') <> '' AND json_valid(config_json) AND json_type(config_json) = 'OBJECT'))
  FROM connector_configs
UNION ALL SELECT 'sql_statements', COUNT(*) FILTER (WHERE trim(statement_text, E' \\t\\n\\r\\f\\v') <> ''),
  COUNT(*) FILTER (WHERE trim(statement_text, E' \\t\\n\\r\\f\\v') = '') FROM sql_statements
UNION ALL SELECT 'schema_versions', COUNT(*) FILTER (WHERE schema_type IS NULL OR schema_type IN ('AVRO', 'JSON', 'PROTOBUF')),
  COUNT(*) FILTER (WHERE schema_type IS NOT NULL AND schema_type NOT IN ('AVRO', 'JSON', 'PROTOBUF')) FROM schema_versions
UNION ALL SELECT 'tableflow_topics',
  COUNT(*) FILTER (WHERE cluster_id IS NOT NULL AND (COALESCE(display_name, '') <> '' OR COALESCE(topic_name, '') <> '')),
  COUNT(*) FILTER (WHERE NOT (cluster_id IS NOT NULL AND (COALESCE(display_name, '') <> '' OR COALESCE(topic_name, '') <> '')))
  FROM tableflow_topics
UNION ALL SELECT 'catalog_listing', COUNT(*), 0 FROM catalog_listing
"""

MATERIALIZED_TABLE_NODES_SQL = """
WITH t AS (
  SELECT environment_id, cluster_id, COALESCE(NULLIF(display_name, ''), NULLIF(topic_name, '')) AS topic
  FROM tableflow_topics
)
SELECT DISTINCT 'confluent:tableflow_table:' || environment_id || ':' || cluster_id || '.' || topic AS node_id,
       cluster_id || '.' || topic AS qualified_name, topic || ' (tableflow)' AS display_name,
       'confluent:kafka_topic:' || environment_id || ':' || topic AS src_id
FROM t WHERE topic IS NOT NULL AND COALESCE(cluster_id, '') <> ''
"""

QUERY_STATE_SQL = """
SELECT 'confluent:ksqldb_query:' || environment_id || ':' || statement_id AS node_id,
       arg_max(state, seq) AS state,
       COALESCE(upper(arg_max(state, seq)) IN ('RUNNING', 'ACTIVE'), false) AS active
FROM sql_statements WHERE engine = 'ksqldb' AND kind = 'query' GROUP BY environment_id, statement_id
"""

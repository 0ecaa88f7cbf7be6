"""Jobs over metric points and enrichment of saved graphs with estate metadata."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidemark.context import AS_OF, LOOKBACK_START
from tidemark.functions.columns import nonempty
from tidemark.operators import enrich, extract
from tidemark.plans.graphs import flow_components
from tidemark.sources.graph_log import saved_graphs
from tidemark.sources.tables import read_table


def _t(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return read_table(spark, data_dir, name)


def apply_governance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Owners, descriptions and tags of the governance catalog on the topics of every graph."""
    return enrich.apply_governance(saved_graphs(spark, data_dir).nodes, _t(spark, data_dir, "governance"))


def apply_notebook_jobs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Scheduled jobs and their latest runs for every notebook, one row per notebook and job.

    The catalog listing names the jobs of a notebook. Notebooks that it names and no saved graph
    holds have no graph and their notebook id as node id; notebooks without a job have nulls.
    """
    saved = saved_graphs(spark, data_dir).nodes.where(F.col("node_type") == "notebook").select(
        "graph_id", "node_id", F.col("qualified_name").alias("notebook")
    )
    listed = (
        extract.table_links(_t(spark, data_dir, "catalog_listing"))
        .select(F.explode("notebooks").alias("nb"), F.filter("job_ids", lambda j: j.isNotNull()).alias("job_ids"))
        .select(F.col("nb.notebook_id").cast("string").alias("notebook"), F.explode_outer("job_ids").alias("job_id"))
        .groupBy("notebook")
        .agg(F.collect_set("job_id").alias("job_ids"))
    )
    notebooks = saved.join(listed, "notebook", "full").select(
        "graph_id", F.coalesce("node_id", "notebook").alias("node_id"), F.explode_outer("job_ids").alias("job_id")
    )
    jobs = _t(spark, data_dir, "jobs").select(
        "job_id",
        nonempty("name").alias("name"),
        F.col("schedule.quartz_cron_expression").alias("schedule_cron"),
        F.col("schedule.timezone_id").alias("schedule_timezone"),
        (F.col("schedule.pause_status") == "PAUSED").alias("schedule_paused"),
        nonempty("creator").alias("creator"),
        "notebook_path",
    )
    runs = _t(spark, data_dir, "job_runs").select(
        "job_id", "run_id", "states.life_cycle_state", "states.result_state", "start_time_ms"
    )
    return enrich.apply_notebook_jobs(notebooks, jobs, runs)


def last_hour_throughput(spark: SparkSession, data_dir: str) -> DataFrame:
    return enrich.throughput(_t(spark, data_dir, "metric_points"), LOOKBACK_START, AS_OF)


def throughput(spark: SparkSession, data_dir: str) -> DataFrame:
    """Records and bytes per resource over the hour before the listing time, and activity."""
    return last_hour_throughput(spark, data_dir)


def apply_throughput(spark: SparkSession, data_dir: str) -> DataFrame:
    """Last-hour throughput written onto topic, connector and Flink job nodes of every graph."""
    graph = saved_graphs(spark, data_dir, enrich.THROUGHPUT_ATTRIBUTES)
    return enrich.apply_throughput(graph.nodes, last_hour_throughput(spark, data_dir))


def inherit_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Topic throughput copied onto the tableflow tables the topics materialise."""
    graph = saved_graphs(spark, data_dir)
    node_metrics = enrich.apply_throughput(graph.nodes, last_hour_throughput(spark, data_dir))
    return enrich.inherit_metrics(graph.nodes, graph.edges, node_metrics)


def idle_flows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pipelines of each graph with their node count, active nodes and whether they were idle."""
    graph = saved_graphs(spark, data_dir, enrich.THROUGHPUT_ATTRIBUTES)
    comps = flow_components(spark, graph.edges)
    active = enrich.apply_throughput(graph.nodes, last_hour_throughput(spark, data_dir)).select(
        "graph_id", "node_id", "metrics_active"
    )
    return (
        comps.join(active, ["graph_id", "node_id"], "left")
        .groupBy("graph_id", "component_id")
        .agg(
            F.count("*").alias("nodes"),
            F.count_if(F.coalesce("metrics_active", F.lit(False))).alias("active_nodes"),
        )
        .withColumn("idle", F.col("active_nodes") == 0)
    )


def consumer_lag(spark: SparkSession, data_dir: str) -> DataFrame:
    """Total lag over each consumer group's topics and whether the group is active."""
    offsets = _t(spark, data_dir, "consumer_offsets")
    topics = _t(spark, data_dir, "topic_inventory")
    membership = extract.consumer_membership(offsets, topics)
    return enrich.consumer_lag(membership, offsets, extract.cluster_environments(topics))


def table_freshness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Last update and freshness (one-hour lookback) of every catalog listing row."""
    return enrich.table_freshness(_t(spark, data_dir, "catalog_listing"), AS_OF)


def stale_catalog_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Catalog tables that are not fresh although the topic they materialise carries traffic."""
    pairs = extract.catalog_table_nodes(
        _t(spark, data_dir, "tableflow_topics"), _t(spark, data_dir, "kafka_clusters")
    ).select("qualified_name", "catalog_type", "topic", "cluster_id")
    busy = (
        last_hour_throughput(spark, data_dir)
        .where((F.col("resource_kind") == "topic") & F.col("active"))
        .select("cluster_id", F.col("resource").alias("topic"))
        .distinct()
    )
    fresh = (
        table_freshness(spark, data_dir)
        .groupBy("catalog_type", "qualified_name")
        .agg(F.max("active").alias("fresh"), F.max("last_update").alias("last_update"))
    )
    stale = (
        pairs.join(busy, ["cluster_id", "topic"], "left_semi")
        .join(fresh, ["catalog_type", "qualified_name"], "left")
        .where(~F.coalesce("fresh", F.lit(False)))
    )
    return stale.groupBy("qualified_name", "catalog_type").agg(
        F.min(F.struct("topic", "cluster_id", "last_update")).alias("s")
    ).select("qualified_name", "catalog_type", "s.topic", "s.cluster_id", "s.last_update")


def stamp_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Environment and cluster names of every node, filled from the cluster listing where empty."""
    graph = saved_graphs(spark, data_dir)
    return enrich.stamp_names(graph.nodes, _t(spark, data_dir, "kafka_clusters"))


def apply_table_metadata(spark: SparkSession, data_dir: str) -> DataFrame:
    """Catalog metadata (owner, type, location, size, column count) of every catalog table node."""
    graph = saved_graphs(spark, data_dir)
    return enrich.apply_table_metadata(graph.nodes, _t(spark, data_dir, "catalog_listing"))


def asset_directory(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every asset with a cleaned name and a console link chosen by its node type."""
    return enrich.asset_directory(saved_graphs(spark, data_dir).nodes)


# --- metric reports ----------------------------------------------------------------------------


def lag_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Median, 95th and 99th percentile of partition lag per cluster.

    Each percentile is an actual lag value whose rank is within 0.01% of the row
    count of the exact rank (``percentile_approx`` with accuracy 10,000), computed in
    one pass with bounded memory per cluster however many rows a cluster has.
    """
    offsets = _t(spark, data_dir, "consumer_offsets").where(F.col("lag").isNotNull())
    return offsets.groupBy("cluster_id").agg(
        F.count("lag").alias("lag_rows"),
        F.percentile_approx("lag", [0.5, 0.95, 0.99], 10000).alias("p"),
    ).select(
        "cluster_id",
        "lag_rows",
        F.col("p")[0].cast("bigint").alias("p50"),
        F.col("p")[1].cast("bigint").alias("p95"),
        F.col("p")[2].cast("bigint").alias("p99"),
    )


def top_topics_by_traffic(spark: SparkSession, data_dir: str, k: int = 20) -> DataFrame:
    """The ``k`` topics that received the most bytes over the whole week."""
    points = (
        _t(spark, data_dir, "metric_points")
        .where(
            (F.col("resource_kind") == "topic")
            & (F.col("metric") == "received_bytes")
            & F.col("value").isNotNull()
        )
        .distinct()
    )
    totals = points.groupBy("cluster_id", "resource").agg(F.sum("value").alias("bytes_in"))
    top = totals.orderBy(F.desc("bytes_in"), F.asc_nulls_first("cluster_id"), F.asc("resource")).limit(k)
    ranked = top.withColumn(
        "rank",
        F.row_number().over(
            Window.orderBy(F.desc("bytes_in"), F.asc_nulls_first("cluster_id"), F.asc("resource"))
        ),
    )
    return ranked.select("cluster_id", F.col("resource").alias("topic"), "bytes_in", F.col("rank").cast("int"))


def approx_active_resources(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct resources with traffic per cluster and UTC day.

    Counted exactly in two aggregations: the distinct (cluster, day, resource) set is
    deduplicated map-side first, and it is about 1,440 times smaller than the
    per-minute points, so exactness costs less than the scan.
    """
    points = _t(spark, data_dir, "metric_points").where(F.col("value") > 0)
    pairs = points.select(
        "cluster_id", F.to_date("ts").alias("day"), "resource_kind", "resource"
    ).distinct()
    return pairs.groupBy("cluster_id", "day").agg(F.count("*").cast("double").alias("estimate"))


# --- reference SQL (DuckDB, over the tables registered as views by name) -----------------------

TOPIC_BYTES_TOP20_SQL = """
WITH p AS (
  SELECT DISTINCT * FROM metric_points
  WHERE resource_kind = 'topic' AND metric = 'received_bytes' AND value IS NOT NULL
), t AS (SELECT cluster_id, resource, SUM(value) AS bytes_in FROM p GROUP BY 1, 2)
SELECT cluster_id, resource AS topic, bytes_in,
       CAST(ROW_NUMBER() OVER (ORDER BY bytes_in DESC, cluster_id NULLS FIRST, resource) AS INTEGER) AS rank
FROM t ORDER BY rank LIMIT 20
"""

ACTIVE_RESOURCES_PER_DAY_SQL = """
SELECT cluster_id, CAST(ts AT TIME ZONE 'UTC' AS DATE) AS day,
       CAST(COUNT(DISTINCT (resource_kind, resource)) AS DOUBLE) AS estimate
FROM metric_points WHERE value > 0 GROUP BY 1, 2
"""


def enrich_lineage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every enrichment applied to the saved graphs in one pass over their nodes.

    Names from the cluster listing, catalog table metadata, last-hour throughput,
    consumer lag, table freshness and ksqlDB query activity are each computed as a
    per-node overlay of attributes; overlays are unioned and laid over the node's
    attributes (an enrichment value replaces an older value of the same key).
    Returns ``(graph_id, node_id, environment_name, cluster_name, attributes)``.
    """
    graph = saved_graphs(spark, data_dir)
    nodes = graph.nodes
    s = F.col

    def overlay(df: DataFrame, **values) -> DataFrame:
        pairs = []
        for k, v in values.items():
            pairs += [F.lit(k), v.cast("string")]
        return df.select("graph_id", "node_id", F.explode(F.map_filter(F.create_map(*pairs), lambda k, v: v.isNotNull())).alias("key", "value"))

    table_meta = enrich.apply_table_metadata(nodes, _t(spark, data_dir, "catalog_listing"))
    flows = enrich.apply_throughput(nodes, last_hour_throughput(spark, data_dir))
    lag = consumer_lag(spark, data_dir).join(nodes.select("graph_id", "node_id"), "node_id")
    fresh = (
        table_freshness(spark, data_dir)
        .groupBy("catalog_type", "qualified_name")
        .agg(F.max("last_update").alias("last_update"), F.max("active").alias("fresh"))
        .join(nodes.where(s("node_type") == "catalog_table").select("graph_id", "node_id", "catalog_type", "qualified_name"), ["catalog_type", "qualified_name"])
    )
    activity = extract.query_activity(_t(spark, data_dir, "sql_statements")).join(nodes.select("graph_id", "node_id"), "node_id")
    overlays = (
        overlay(table_meta, owner=s("owner"), table_type=s("table_type"), storage_location=s("storage_location"),
                num_rows=s("num_rows"), num_bytes=s("num_bytes"), column_count=s("column_count"))
        .unionByName(overlay(flows, metrics_records_in=s("metrics_records_in"), metrics_records_out=s("metrics_records_out"),
                             metrics_bytes_in=s("metrics_bytes_in"), metrics_active=s("metrics_active")))
        .unionByName(overlay(lag, metrics_total_lag=s("total_lag"), metrics_active=s("active")))
        .unionByName(overlay(fresh, last_update=s("last_update"), metrics_active=s("fresh")))
        .unionByName(overlay(activity, state=s("state"), metrics_active=s("active")))
        .groupBy("graph_id", "node_id")
        .agg(F.map_from_entries(F.collect_list(F.struct("key", "value"))).alias("overlay"))
    )
    names = enrich.stamp_names(nodes, _t(spark, data_dir, "kafka_clusters"))
    merged = nodes.select("graph_id", "node_id", "attributes").join(overlays, ["graph_id", "node_id"], "left").join(
        names, ["graph_id", "node_id"]
    )
    over = F.coalesce("overlay", F.create_map().cast("map<string,string>"))
    kept = F.map_filter("attributes", lambda k, v: ~F.map_contains_key(over, k))
    return merged.select("graph_id", "node_id", "environment_name", "cluster_name", F.map_concat(kept, over).alias("attributes"))

LAST_HOUR_THROUGHPUT_SQL = """
WITH r AS (SELECT DISTINCT resource_kind, cluster_id, resource FROM metric_points),
w AS (
  SELECT DISTINCT * FROM metric_points
  WHERE ts >= TIMESTAMPTZ '2026-11-08 23:00:00+00' AND ts < TIMESTAMPTZ '2026-11-09 00:00:00+00'
),
s AS (
  SELECT resource_kind, cluster_id, resource,
         SUM(CASE WHEN metric IN ('received_records', 'num_records_in') THEN value END) AS ri,
         SUM(CASE WHEN metric IN ('sent_records', 'num_records_out') THEN value END) AS ro,
         SUM(CASE WHEN metric = 'received_bytes' THEN value END) AS bi,
         SUM(CASE WHEN metric = 'sent_bytes' THEN value END) AS bo,
         BOOL_OR(value > 0) AS act
  FROM w GROUP BY ALL
)
SELECT r.resource_kind, r.cluster_id, r.resource,
       COALESCE(s.ri, 0) AS records_in, COALESCE(s.ro, 0) AS records_out,
       CASE WHEN r.resource_kind = 'topic' THEN COALESCE(s.bi, 0) END AS bytes_in,
       CASE WHEN r.resource_kind = 'topic' THEN COALESCE(s.bo, 0) END AS bytes_out,
       COALESCE(s.act, false) AS active
FROM r LEFT JOIN s ON s.resource_kind = r.resource_kind
  AND s.cluster_id IS NOT DISTINCT FROM r.cluster_id AND s.resource = r.resource
"""

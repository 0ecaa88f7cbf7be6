"""Enrichment joins and metric aggregations over lineage nodes."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidemark.functions.columns import nonempty, parse_time_text

IN_RECORDS = ("received_records", "num_records_in")
OUT_RECORDS = ("sent_records", "num_records_out")
METRIC_KEYS = ["resource_kind", "cluster_id", "resource"]


def throughput(points: DataFrame, window_start: str, window_end: str) -> DataFrame:
    """Records in and out (and bytes, for topics) per resource over ``[window_start, window_end)``.

    One row per ``(resource_kind, cluster_id, resource)`` seen anywhere in ``points``.
    Exactly repeated points count once; null values are ignored; a sum over no
    points is 0; ``active`` tells whether some window value is above 0.
    """
    start = F.to_timestamp(F.lit(window_start))
    end = F.to_timestamp(F.lit(window_end))
    resources = points.select(*METRIC_KEYS).distinct()
    window = (
        points.where((F.col("ts") >= start) & (F.col("ts") < end))
        .select(*METRIC_KEYS, "metric", "ts", "value", "received_at")
        .distinct()
    )
    m = F.col("metric")
    v = F.col("value")
    sums = window.groupBy(*METRIC_KEYS).agg(
        F.sum(F.when(m.isin(*IN_RECORDS), v)).alias("records_in"),
        F.sum(F.when(m.isin(*OUT_RECORDS), v)).alias("records_out"),
        F.sum(F.when(m == "received_bytes", v)).alias("bytes_in"),
        F.sum(F.when(m == "sent_bytes", v)).alias("bytes_out"),
        F.max(v > 0).alias("active"),
    )
    is_topic = F.col("resource_kind") == "topic"
    zero = F.lit(0.0)
    # Flink statements report without a cluster, so the cluster matches null-safely.
    on = (
        (resources["resource_kind"] == sums["resource_kind"])
        & resources["cluster_id"].eqNullSafe(sums["cluster_id"])
        & (resources["resource"] == sums["resource"])
    )
    joined = resources.join(sums, on, "left").select(
        resources["resource_kind"],
        resources["cluster_id"],
        resources["resource"],
        "records_in",
        "records_out",
        "bytes_in",
        "bytes_out",
        "active",
    )
    return joined.select(
        *METRIC_KEYS,
        F.coalesce("records_in", zero).alias("records_in"),
        F.coalesce("records_out", zero).alias("records_out"),
        F.when(is_topic, F.coalesce("bytes_in", zero)).alias("bytes_in"),
        F.when(is_topic, F.coalesce("bytes_out", zero)).alias("bytes_out"),
        F.coalesce("active", F.lit(False)).alias("active"),
    )


# The node attributes that apply_throughput reads.
THROUGHPUT_ATTRIBUTES = ("resource_id",)


def apply_throughput(nodes: DataFrame, totals: DataFrame) -> DataFrame:
    """Last-hour totals for topic, connector and Flink job nodes that match a resource.

    Topics match in-cluster on the text after the last ``:`` of the node id,
    connectors in-cluster on their ``resource_id`` attribute, Flink jobs on the
    qualified name; an unmatched node tries its display name the same way. Flink
    statements report without a cluster, or under several: a job gets the sum. Topics and
    connectors without a cluster match nothing.
    Returns ``(graph_id, node_id, metrics_records_in, metrics_records_out,
    metrics_bytes_in, metrics_active)`` for matched nodes only.
    """
    kind = (
        F.when(F.col("node_type") == "kafka_topic", "topic")
        .when(F.col("node_type") == "connector", "connector")
        .when(F.col("node_type") == "flink_job", "flink_statement")
    )
    primary = (
        F.when(F.col("node_type") == "kafka_topic", F.substring_index("node_id", ":", -1))
        .when(F.col("node_type") == "connector", F.col("attributes")["resource_id"])
        .otherwise(F.col("qualified_name"))
    )
    candidates = nodes.where(kind.isNotNull()).select(
        "graph_id",
        "node_id",
        kind.alias("resource_kind"),
        F.when(kind == "flink_statement", F.lit("")).otherwise(F.col("cluster_id")).alias("match_cluster"),
        primary.alias("primary_key"),
        F.col("display_name").alias("fallback_key"),
    )
    statement = F.col("resource_kind") == "flink_statement"
    keyed = (
        totals.withColumn("match_cluster", F.when(statement, F.lit("")).otherwise(F.col("cluster_id")))
        .groupBy("resource_kind", "match_cluster", F.col("resource").alias("match_key"))
        .agg(
            F.struct(
                F.sum("records_in").alias("metrics_records_in"),
                F.sum("records_out").alias("metrics_records_out"),
                F.sum("bytes_in").alias("metrics_bytes_in"),
                F.max("active").alias("metrics_active"),
            ).alias("m")
        )
    )
    on_primary = keyed.select(
        "resource_kind", "match_cluster", F.col("match_key").alias("primary_key"), F.col("m").alias("m1")
    )
    on_fallback = keyed.select(
        "resource_kind", "match_cluster", F.col("match_key").alias("fallback_key"), F.col("m").alias("m2")
    )
    joined = (
        candidates.alias("c")
        .join(
            on_primary.alias("p"),
            (F.col("c.resource_kind") == F.col("p.resource_kind"))
            & (F.col("c.primary_key") == F.col("p.primary_key"))
            & (F.col("c.match_cluster") == F.col("p.match_cluster")),
            "left",
        )
        .join(
            on_fallback.alias("f"),
            (F.col("c.resource_kind") == F.col("f.resource_kind"))
            & (F.col("c.fallback_key") == F.col("f.fallback_key"))
            & (F.col("c.match_cluster") == F.col("f.match_cluster")),
            "left",
        )
        .select("c.graph_id", "c.node_id", F.coalesce("p.m1", "f.m2").alias("m"))
    )
    return joined.where(F.col("m").isNotNull()).select("graph_id", "node_id", "m.*")


def table_freshness(listing: DataFrame, as_of: str, lookback_seconds: int = 3600) -> DataFrame:
    """Last update time of each catalog listing row and whether it is fresh.

    The first parseable of ``last_modified_time``, ``updated_at``, ``update_time``,
    ``create_time`` is the last update; a row is active when it is at most the
    lookback old, or, with no time at all, when it has rows.
    """
    last = F.coalesce(
        *[parse_time_text(c) for c in ("last_modified_time", "updated_at", "update_time", "create_time")]
    )
    rows = listing.withColumn("last_update", last).where(
        F.col("last_update").isNotNull() | F.col("num_rows").isNotNull() | F.col("num_bytes").isNotNull()
    )
    age = F.unix_micros(F.to_timestamp(F.lit(as_of))) - F.unix_micros(F.col("last_update"))
    active = F.when(
        F.col("last_update").isNotNull(), age <= F.lit(lookback_seconds * 1_000_000)
    ).otherwise(F.coalesce(F.col("num_rows") > 0, F.lit(False)))
    return rows.select(
        "qualified_name", "catalog_type", "last_update", "num_rows", "num_bytes", active.alias("active")
    )


def cluster_names(clusters: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Environment names per environment id and display names per cluster id (the smallest wins)."""
    envs = clusters.where(nonempty("environment_name").isNotNull()).groupBy("environment_id").agg(
        F.min("environment_name").alias("env_name")
    )
    cls = clusters.where(nonempty("display_name").isNotNull()).groupBy("cluster_id").agg(
        F.min("display_name").alias("cl_name")
    )
    return envs, cls


def stamp_names(nodes: DataFrame, clusters: DataFrame) -> DataFrame:
    """Fill empty environment and cluster names of nodes from the cluster listing."""
    envs, cls = cluster_names(clusters)
    return (
        nodes.join(envs, "environment_id", "left")
        .join(cls, "cluster_id", "left")
        .select(
            "graph_id",
            "node_id",
            F.coalesce(nonempty("environment_name"), F.col("env_name")).alias("environment_name"),
            F.coalesce(nonempty("cluster_name"), F.col("cl_name")).alias("cluster_name"),
        )
    )


def latest_listing(listing: DataFrame) -> DataFrame:
    """One catalog listing row per ``(catalog_type, qualified_name)``.

    The latest ``fetched_at`` wins, then the most columns, then the smallest owner.
    """
    ranked = listing.select(
        "catalog_type",
        "qualified_name",
        F.struct(F.col("fetched_at").alias("f"), F.size("columns").alias("n")).alias("_k"),
        F.struct(
            "owner",
            "table_type",
            "storage_location",
            "num_rows",
            "num_bytes",
            F.size("columns").alias("column_count"),
        ).alias("v"),
    )
    best_key = ranked.groupBy("catalog_type", "qualified_name").agg(F.max("_k").alias("_k"))
    tied = ranked.join(best_key, ["catalog_type", "qualified_name", "_k"])
    return tied.groupBy("catalog_type", "qualified_name").agg(
        F.min_by("v", F.struct(F.col("v.owner").isNull(), F.col("v.owner"))).alias("v")
    ).select("catalog_type", "qualified_name", "v.*")


def apply_table_metadata(nodes: DataFrame, listing: DataFrame) -> DataFrame:
    """Owner, type, location, size and column count from each catalog for its table nodes."""
    tables = nodes.where(F.col("node_type") == "catalog_table").select(
        "graph_id", "node_id", "catalog_type", "qualified_name"
    )
    return tables.join(latest_listing(listing), ["catalog_type", "qualified_name"], "left").select(
        "graph_id",
        "node_id",
        "owner",
        "table_type",
        "storage_location",
        "num_rows",
        "num_bytes",
        F.col("column_count").cast("int").alias("column_count"),
    )


def consumer_lag(membership: DataFrame, offsets: DataFrame, cluster_envs: DataFrame) -> DataFrame:
    """Total lag per consumer group node and whether the group is active."""
    totals = membership.groupBy(F.col("src_id").alias("node_id")).agg(
        F.sum(F.coalesce("max_lag", F.lit(0))).alias("total_lag")
    )
    stable = (
        offsets.join(cluster_envs, "cluster_id")
        .where(F.col("group_state").isin("STABLE", "Stable"))
        .select(
            F.concat(
                F.lit("confluent:consumer_group:"), F.col("environment_id"), F.lit(":"), F.col("consumer_group_id")
            ).alias("node_id")
        )
        .distinct()
        .withColumn("_stable", F.lit(True))
    )
    return totals.join(stable, "node_id", "left").select(
        "node_id",
        F.col("total_lag").cast("bigint").alias("total_lag"),
        ((F.col("total_lag") > 0) | F.coalesce("_stable", F.lit(False))).alias("active"),
    )


def inherit_metrics(nodes: DataFrame, edges: DataFrame, node_metrics: DataFrame) -> DataFrame:
    """Topic metrics copied onto the tableflow tables the topics materialise.

    Several feeding topics: the one with the smallest node id.
    """
    types = nodes.select("graph_id", "node_id", "node_type")
    links = (
        edges.where(F.col("edge_type") == "materializes")
        .join(types.select("graph_id", F.col("node_id").alias("src_id"), F.col("node_type").alias("st")), ["graph_id", "src_id"])
        .join(types.select("graph_id", F.col("node_id").alias("dst_id"), F.col("node_type").alias("dt")), ["graph_id", "dst_id"])
        .where((F.col("st") == "kafka_topic") & (F.col("dt") == "tableflow_table"))
    )
    with_metrics = links.join(
        node_metrics.withColumnRenamed("node_id", "src_id"), ["graph_id", "src_id"]
    )
    return with_metrics.groupBy("graph_id", F.col("dst_id").alias("node_id")).agg(
        F.min_by(
            F.struct(
                F.col("src_id").alias("from_topic"),
                "metrics_records_in",
                "metrics_records_out",
                "metrics_bytes_in",
                "metrics_active",
            ),
            F.col("src_id"),
        ).alias("m")
    ).select("graph_id", "node_id", "m.*")


# Console link per node type. Ids in the path are URL-encoded.
CONSOLE = "https://confluent.cloud/environments"


def _enc(c: str | Column) -> Column:
    return F.url_encode(F.col(c) if isinstance(c, str) else c)


def console_url(nodes_cols: dict | None = None) -> Column:
    """Console link of a node, or null when the link needs an id the node lacks."""
    env = nonempty("environment_id")
    cluster = nonempty("cluster_id")
    name = F.col("qualified_name")
    t = F.col("node_type")
    attrs = F.col("attributes")
    base_env = F.concat(F.lit(CONSOLE + "/"), _enc(env))
    base_cluster = F.concat(base_env, F.lit("/clusters/"), _enc(cluster))
    has_env = env.isNotNull()
    has_both = env.isNotNull() & cluster.isNotNull()
    ws = nonempty(attrs["workspace_url"])
    region = F.coalesce(nonempty(attrs["aws_region"]), F.lit("us-east-1"))
    return (
        F.when((t == "kafka_topic") & has_both, F.concat(base_cluster, F.lit("/topics/"), _enc(name), F.lit("/overview")))
        .when((t == "connector") & has_both, F.concat(base_cluster, F.lit("/connectors/"), _enc(name)))
        .when((t == "consumer_group") & has_both, F.concat(base_cluster, F.lit("/clients/consumer-lag/"), _enc(name)))
        .when((t == "ksqldb_query") & has_both, F.concat(base_cluster, F.lit("/ksqldb")))
        .when((t == "tableflow_table") & has_both, F.concat(base_cluster, F.lit("/tableflow")))
        .when((t == "flink_job") & has_env, F.concat(base_env, F.lit("/flink/statements/"), _enc(name)))
        .when((t == "schema") & has_env, F.concat(base_env, F.lit("/schema-registry/schemas/"), _enc(name)))
        .when(
            (t == "catalog_table") & (F.col("system") == "databricks") & ws.isNotNull(),
            F.concat(ws, F.lit("/explore/data/"), F.regexp_replace(name, r"\.", "/")),
        )
        .when(
            (t == "catalog_table") & (F.col("system") == "aws"),
            F.concat(
                F.lit("https://console.aws.amazon.com/glue/home?region="), region, F.lit("#/v2/data-catalog/tables")
            ),
        )
        .when(
            (t == "catalog_table") & (F.col("system") == "google"),
            F.concat(F.lit("https://console.cloud.google.com/bigquery?ws=!1m5!1m4!6m3!1s"), _enc(name)),
        )
    )


def asset_directory(nodes: DataFrame) -> DataFrame:
    """Every asset with a cleaned display name and a console link chosen by its type."""
    clean = F.regexp_replace(
        F.regexp_replace(F.col("display_name"), r" \(tableflow\)$", ""), r"^\s+|\s+$", ""
    )
    return nodes.select(
        "graph_id",
        "node_id",
        "node_type",
        clean.alias("clean_name"),
        F.coalesce(nonempty("url"), console_url()).alias("url"),
    )


def apply_governance(nodes: DataFrame, governance: DataFrame) -> DataFrame:
    """Owners, descriptions and classification tags from a governance catalog, on existing topics.

    ``governance``: ``(environment_id, name, owner, description, classifications)``,
    matched to topic nodes on environment and qualified name. A non-empty owner or
    description is laid over the attributes; classifications are unioned into the
    tags. No node is added. Returns ``(graph_id, node_id, attributes, tags)`` for
    every topic node.
    """
    topics = nodes.where(F.col("node_type") == "kafka_topic")
    gov = governance.groupBy("environment_id", F.col("name").alias("qualified_name")).agg(
        F.max(nonempty("owner")).alias("g_owner"),
        F.max(nonempty("description")).alias("g_description"),
        F.array_sort(F.array_distinct(F.flatten(F.collect_list(F.coalesce("classifications", F.array().cast("array<string>")))))).alias("g_tags"),
    )
    joined = topics.join(gov, ["environment_id", "qualified_name"], "left")
    overlay = F.map_filter(
        F.create_map(F.lit("owner"), F.col("g_owner"), F.lit("description"), F.col("g_description")),
        lambda k, v: v.isNotNull(),
    )
    kept = F.map_filter(F.col("attributes"), lambda k, v: ~F.map_contains_key(overlay, k))
    return joined.select(
        "graph_id",
        "node_id",
        F.map_concat(kept, overlay).alias("attributes"),
        F.array_sort(F.array_union(F.col("tags"), F.coalesce("g_tags", F.array().cast("array<string>")))).alias("tags"),
    )


def apply_notebook_jobs(notebooks: DataFrame, jobs: DataFrame, runs: DataFrame) -> DataFrame:
    """Scheduled-job details and the latest run state for notebook nodes.

    ``notebooks``: ``(graph_id, node_id, job_id)``; ``jobs``: ``(job_id, name,
    schedule_cron, schedule_timezone, schedule_paused, creator, notebook_path)``;
    ``runs``: ``(job_id, run_id, life_cycle_state, result_state, start_time_ms)``.
    The latest run is the one with the largest start time (then run id). The last
    segment of the notebook path becomes the display name.
    """
    latest = runs.groupBy("job_id").agg(
        F.max_by(
            F.struct("run_id", "life_cycle_state", "result_state", "start_time_ms"), F.struct("start_time_ms", "run_id")
        ).alias("r")
    )
    return (
        notebooks.join(jobs, "job_id", "left")
        .join(latest, "job_id", "left")
        .select(
            "graph_id",
            "node_id",
            "job_id",
            F.col("name").alias("job_name"),
            F.when(F.col("schedule_cron").isNotNull(), F.concat_ws(" ", "schedule_cron", "schedule_timezone")).alias("schedule"),
            "schedule_paused",
            "creator",
            "notebook_path",
            F.substring_index("notebook_path", "/", -1).alias("display_name"),
            F.coalesce(F.col("r.result_state"), F.col("r.life_cycle_state")).alias("last_run_state"),
            F.timestamp_millis(F.col("r.start_time_ms")).alias("last_run_at"),
        )
    )

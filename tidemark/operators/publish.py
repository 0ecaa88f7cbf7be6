"""Rows that data catalogs publish about each table's lineage.

Everything here starts from one ancestry table (each catalog table's ancestors with
their shortest hop count, computed once by a frontier search) and derives every
catalog's publication rows from it with joins, windows and aggregates.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tidemark.functions.columns import nonempty

# Ancestors of these types are walked through but not listed in a chain.
HIDDEN_IN_CHAIN = ("schema", "consumer_group", "catalog_table", "catalog_query")
CHAIN_BYTES = 3000


def with_ancestor_details(ancestry: DataFrame, nodes: DataFrame) -> DataFrame:
    """Ancestry rows ``(graph_id, origin_id, node_id, hops, via_id, edge_type)`` joined to ancestor nodes."""
    cols = nodes.select(
        "graph_id",
        "node_id",
        "node_type",
        "system",
        "qualified_name",
        "display_name",
        "environment_id",
        "cluster_id",
        "attributes",
    )
    return ancestry.join(cols, ["graph_id", "node_id"])


def upstream_chain(ancestry_nodes: DataFrame) -> DataFrame:
    """Visible ancestors of each target, numbered by ``(hop, qualified_name)`` from 1."""
    visible = ancestry_nodes.where(
        F.col("node_type").isNull() | ~F.col("node_type").isin(*HIDDEN_IN_CHAIN)
    )
    order = Window.partitionBy("graph_id", "origin_id").orderBy("hops", "qualified_name", "node_id")
    attrs = F.col("attributes")
    return visible.select(
        "graph_id",
        F.col("origin_id").alias("target_id"),
        F.row_number().over(order).alias("position"),
        F.col("hops").alias("hop"),
        F.col("node_type").alias("kind"),
        "qualified_name",
        "display_name",
        attrs["sql"].alias("sql"),
        F.coalesce(attrs["connector_class"], attrs["connector.class"]).alias("connector_class"),
    )


def hop_json() -> Column:
    """One hop as compact JSON; null and empty values are left out, UTF-8 written as is."""
    return F.to_json(
        F.struct(
            F.col("hop"),
            nonempty("kind").alias("kind"),
            nonempty("qualified_name").alias("qualified_name"),
            nonempty("display_name").alias("display_name"),
            nonempty("sql").alias("sql"),
            nonempty("connector_class").alias("connector_class"),
        )
    )


def chain_json(chain: DataFrame, targets: DataFrame, max_bytes: int = CHAIN_BYTES) -> DataFrame:
    """Each target's chain as a JSON array of the longest nearest-first prefix within ``max_bytes``.

    ``targets``: ``(graph_id, target_id)``; a target without listed hops gets ``[]``.
    The array's UTF-8 length is ``1 + sum(len(object) + 1)`` over the kept objects, so
    a running sum over positions decides the prefix without building any text.
    """
    objs = chain.select("graph_id", "target_id", "position", hop_json().alias("obj"))
    running = Window.partitionBy("graph_id", "target_id").orderBy("position").rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    sized = objs.withColumn("_bytes", 1 + F.sum(F.octet_length("obj") + 1).over(running))
    per_target = sized.groupBy("graph_id", "target_id").agg(
        F.sort_array(F.collect_list(F.when(F.col("_bytes") <= max_bytes, F.struct("position", "obj")))).alias("kept"),
        F.count("*").alias("_hops"),
    )
    joined = targets.join(per_target, ["graph_id", "target_id"], "left")
    kept = F.coalesce(F.col("kept"), F.array())
    return joined.select(
        "graph_id",
        "target_id",
        F.concat(F.lit("["), F.array_join(F.transform(kept, lambda k: k["obj"]), ","), F.lit("]")).alias("chain_json"),
        F.size(kept).cast("int").alias("hops_kept"),
        (F.size(kept) < F.coalesce(F.col("_hops"), F.lit(0))).alias("truncated"),
    )


def chain_summary(chain: DataFrame, targets: DataFrame) -> DataFrame:
    """A text outline per target: farthest hop first, two spaces per level, the target last.

    SQL is shown up to 77 characters plus ``...`` when longer than 80; otherwise the
    connector class. ``targets``: ``(graph_id, target_id, target_name)``.
    """
    sql = F.col("sql")
    excerpt = F.when(F.length(sql) > 80, F.concat(F.substring(sql, 1, 77), F.lit("..."))).otherwise(sql)
    detail = (
        F.when(nonempty("sql").isNotNull(), F.concat(F.lit(": "), excerpt))
        .when(nonempty("connector_class").isNotNull(), F.concat(F.lit(" ("), F.col("connector_class"), F.lit(")")))
        .otherwise(F.lit(""))
    )
    lines = chain.select(
        "graph_id",
        "target_id",
        "hop",
        "position",
        F.concat(F.lit("["), F.col("kind"), F.lit("] "), F.col("qualified_name"), detail).alias("text"),
    )
    per_target = lines.groupBy("graph_id", "target_id").agg(
        F.max("hop").alias("top"),
        F.sort_array(F.collect_list(F.struct((-F.col("hop")).alias("k"), "position", "hop", "text"))).alias("ls"),
    )
    joined = targets.join(per_target, ["graph_id", "target_id"], "left")
    top = F.coalesce(F.col("top"), F.lit(0))
    body = F.transform(
        F.coalesce(F.col("ls"), F.array()),
        lambda x: F.concat(F.repeat(F.lit("  "), (top - x["hop"]).cast("int")), x["text"]),
    )
    last = F.concat(F.repeat(F.lit("  "), top.cast("int")), F.lit("-> "), F.col("target_name"))
    return joined.select(
        "graph_id", "target_id", F.array_join(F.concat(body, F.array(last)), "\n").alias("summary")
    )


def table_properties(ancestry_nodes: DataFrame, targets: DataFrame, chains: DataFrame) -> DataFrame:
    """Lineage properties of each table with ancestors: source topics and connectors, chain, flag."""
    names = ancestry_nodes.groupBy("graph_id", F.col("origin_id").alias("target_id")).agg(
        F.array_sort(F.collect_set(F.when(F.col("node_type") == "kafka_topic", F.col("qualified_name")))).alias("source_topics"),
        F.array_sort(F.collect_set(F.when(F.col("node_type") == "connector", F.col("qualified_name")))).alias(
            "source_connectors"
        ),
    )
    return (
        names.join(chains, ["graph_id", "target_id"])
        .join(targets.select("graph_id", "target_id", "environment_id", "cluster_id"), ["graph_id", "target_id"])
        .select(
            "graph_id",
            "target_id",
            "source_topics",
            "source_connectors",
            "chain_json",
            "truncated",
            "environment_id",
            "cluster_id",
        )
    )


def ancestry_rows(ancestry_nodes: DataFrame, targets: DataFrame, chains: DataFrame, synced_at: str) -> DataFrame:
    """One row per lake table and ancestor for the lineage table catalogs query."""
    return (
        ancestry_nodes.join(
            targets.select("graph_id", F.col("target_id").alias("origin_id"), F.col("target_name").alias("uc_table")),
            ["graph_id", "origin_id"],
        )
        .join(chains.select("graph_id", F.col("target_id").alias("origin_id"), "chain_json"), ["graph_id", "origin_id"])
        .select(
            "graph_id",
            "uc_table",
            F.col("node_type").alias("source_type"),
            F.col("qualified_name").alias("source_name"),
            F.col("system").alias("source_system"),
            "edge_type",
            "environment_id",
            "cluster_id",
            F.col("hops").cast("int").alias("hop_distance"),
            F.lit("").alias("full_path"),
            "chain_json",
            F.to_timestamp(F.lit(synced_at)).alias("synced_at"),
        )
    )


def external_lineage(ancestry_nodes: DataFrame) -> DataFrame:
    """Each upstream topic named as external metadata and related to every table it feeds."""
    topics = ancestry_nodes.where(F.col("node_type") == "kafka_topic")
    env = F.translate(F.coalesce(nonempty("environment_id"), F.lit("noenv")), "-", "_")
    name = F.concat(F.lit("confluent_"), env, F.lit("_"), F.translate("qualified_name", ".-", "__"))
    return topics.select(
        "graph_id", F.col("origin_id").alias("target_id"), F.col("node_id").alias("topic_id"), name.alias("external_name")
    ).distinct()


def backticked(name: Column) -> Column:
    """A name wrapped in backticks when it holds a dot or a space."""
    return F.when(name.contains(".") | name.contains(" "), F.concat(F.lit("`"), name, F.lit("`"))).otherwise(name)


def topic_assets(nodes: DataFrame) -> DataFrame:
    """Every topic with a cluster as a catalog asset: external id and bounded description."""
    topics = nodes.where(
        (F.col("node_type") == "kafka_topic") & nonempty("cluster_id").isNotNull() & nonempty("qualified_name").isNotNull()
    )
    return topics.select(
        "graph_id",
        "node_id",
        F.concat(F.lit("kafka:"), F.col("cluster_id"), F.lit("."), backticked(F.col("qualified_name"))).alias("external_id"),
        F.substring(F.coalesce(F.col("attributes")["description"], F.lit("")), 1, 2000).alias("description"),
    )


# Catalog entry rules per node type: entry id prefix, FQN platform, the attributes
# carried in the entry's aspect, and whether a cluster id is required.
ENTRY_RULES = (
    ("kafka_topic", "kafka-topic", "kafka", ("partitions_count", "replication_factor", "description"), True),
    ("flink_job", "flink-job", "flink", ("sql", "phase", "compute_pool_id", "principal"), False),
    ("connector", "connector", "kafka-connect", ("connector_class", "direction", "state", "tasks_max"), True),
    ("ksqldb_query", "ksqldb", "ksqldb", ("sql", "state", "target_topic"), True),
    ("consumer_group", "consumer-group", "kafka", ("state", "is_simple", "member_count"), True),
)


def catalog_entries(nodes: DataFrame, existing: DataFrame | None = None) -> DataFrame:
    """Catalog entries for topics, Flink jobs, connectors, ksqlDB queries and consumer groups.

    ``entry_id`` is ``{prefix}-{cluster or env}-{name}`` with characters outside
    ``[A-Za-z0-9._-]`` replaced by ``_`` and lower-cased, followed by a hash of the node
    id, so that names which differ only in such characters keep entries of their own. The
    fully qualified name wraps names holding a dot or a space in backticks. A node
    type needing a cluster is skipped without one (Flink jobs need an environment).
    ``action`` is ``update`` when ``existing`` (``entry_id``) holds the id, else ``create``.
    """
    spark = nodes.sparkSession
    rules = spark.createDataFrame(
        [(t, p, pl, list(a), c) for t, p, pl, a, c in ENTRY_RULES],
        "node_type string, prefix string, platform string, aspect_keys array<string>, needs_cluster boolean",
    )
    scope = F.when(F.col("needs_cluster"), nonempty("cluster_id")).otherwise(nonempty("environment_id"))
    entries = nodes.join(F.broadcast(rules), "node_type").where(scope.isNotNull() & nonempty("qualified_name").isNotNull())
    raw_id = F.concat_ws("-", F.col("prefix"), scope, F.col("qualified_name"))
    entry_id = F.concat_ws("-", F.lower(F.regexp_replace(raw_id, r"[^A-Za-z0-9._-]", "_")), F.sha2("node_id", 256))
    fqn = F.concat(F.col("platform"), F.lit(":"), scope, F.lit("."), backticked(F.col("qualified_name")))
    aspect = F.to_json(F.map_filter(F.col("attributes"), lambda k, v: F.array_contains(F.col("aspect_keys"), k) & v.isNotNull()))
    description = F.concat(F.initcap(F.translate("node_type", "_", " ")), F.lit(" "), F.col("qualified_name"))
    out = entries.select(
        "graph_id",
        "node_id",
        "node_type",
        entry_id.alias("entry_id"),
        fqn.alias("fully_qualified_name"),
        description.alias("description"),
        aspect.alias("aspect"),
    )
    if existing is None:
        return out.withColumn("action", F.lit("create"))
    known = existing.select("entry_id").distinct().withColumn("_known", F.lit(True))
    return out.join(known, "entry_id", "left").select(
        *out.columns, F.when(F.col("_known"), "update").otherwise("create").alias("action")
    )


MATCHED_JOB_TYPES = ("flink_job", "connector", "ksqldb_query")


def process_links(nodes: DataFrame, processes: DataFrame) -> DataFrame:
    """Match a catalog's lineage processes to Flink, connector and ksqlDB nodes.

    ``processes``: ``(process, display_name, origin_name)`` where ``origin_name`` is
    ``{namespace}:{job name}`` as the run events named the job. A process matches the
    job nodes whose ``{namespace}:{qualified_name}`` equals it; the first match (the
    smallest node id) is used. Returns one row per process (``status`` matched or
    unmatched_process) plus one row per job node no process matched
    (``unmatched_job``), with the new display name, origin FQN and attributes.
    """
    from tidemark.operators.events import namespace

    jobs = nodes.where(F.col("node_type").isin(*MATCHED_JOB_TYPES)).select(
        "graph_id",
        "node_id",
        "node_type",
        "qualified_name",
        F.concat(namespace(), F.lit(":"), F.col("qualified_name")).alias("origin_name"),
        "attributes",
    )
    pairs = processes.join(jobs, "origin_name", "left")
    first = pairs.groupBy("process", "origin_name", "display_name").agg(
        F.min_by(F.struct("graph_id", "node_id", "node_type", "qualified_name", "attributes"), F.col("node_id")).alias("m")
    )
    matched = first.select(
        "process",
        F.when(F.col("m.node_id").isNull(), "unmatched_process").otherwise("matched").alias("status"),
        F.col("m.graph_id").alias("graph_id"),
        F.col("m.node_id").alias("node_id"),
        F.concat(F.coalesce(F.col("m.node_type"), F.lit("job")), F.lit(": "), F.coalesce("display_name", "process")).alias("new_name"),
        F.col("origin_name").alias("origin_fqn"),
        F.to_json(F.coalesce(F.col("m.attributes"), F.create_map().cast("map<string,string>"))).alias("attributes"),
    )
    unmatched = jobs.join(processes.select("origin_name").distinct(), "origin_name", "left_anti").select(
        F.lit(None).cast("string").alias("process"),
        F.lit("unmatched_job").alias("status"),
        "graph_id",
        "node_id",
        F.col("qualified_name").alias("new_name"),
        F.col("origin_name").alias("origin_fqn"),
        F.to_json("attributes").alias("attributes"),
    )
    return matched.unionByName(unmatched)

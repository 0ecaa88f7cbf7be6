"""Lineage extraction: inventory tables to node and edge observations.

Each function takes the relevant inventory DataFrames and returns a DataFrame of
nodes or edges. Ids follow ``{system}:{type}:{env}:{qualified_name}``.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tidemark.functions import sqltext
from tidemark.functions.columns import ATTR_MAP, is_blank, node_id, nonempty, topic_id

# --- clusters and topics ------------------------------------------------------------


def estate_inventory(clusters: DataFrame) -> DataFrame:
    """Per environment: clusters, schema registry presence, ksqlDB clusters and Flink pools."""
    services = clusters.select(
        "environment_id", "cluster_id", F.explode_outer("services").alias("svc")
    )
    return services.groupBy("environment_id").agg(
        F.count_distinct("cluster_id").alias("cluster_count"),
        F.coalesce(F.max(F.col("svc.kind") == "schema_registry"), F.lit(False)).alias(
            "has_schema_registry"
        ),
        F.count_distinct(F.when(F.col("svc.kind") == "ksqldb", F.col("svc.service_id"))).alias(
            "ksqldb_count"
        ),
        F.count_distinct(
            F.when(F.col("svc.kind") == "flink_pool", F.col("svc.service_id"))
        ).alias("flink_pool_count"),
    )


def is_system_topic(name: Column) -> Column:
    """Internal and system topics, recognised by name (the listing's flag is not trusted)."""
    return name.startswith("_") | name.startswith("confluent")


def kept_topics(topics: DataFrame) -> DataFrame:
    return topics.where(~is_system_topic(F.col("topic_name")) & (F.col("topic_name") != ""))


def topic_nodes(topics: DataFrame) -> DataFrame:
    """One node per topic and environment (ids omit the cluster, so same-named topics merge).

    Cluster, partitions and replication come from the row with the smallest
    ``(cluster_id, partitions_count, replication_factor)``.
    """
    pick = F.min(F.struct("cluster_id", "partitions_count", "replication_factor"))
    return (
        kept_topics(topics)
        .groupBy("environment_id", "topic_name")
        .agg(pick.alias("p"))
        .select(
            topic_id("environment_id", "topic_name").alias("node_id"),
            "environment_id",
            "topic_name",
            "p.cluster_id",
            "p.partitions_count",
            "p.replication_factor",
        )
    )


def cluster_environments(topics: DataFrame) -> DataFrame:
    """The environment each cluster belongs to, as the topic listing gives it."""
    return topics.groupBy("cluster_id").agg(F.min("environment_id").alias("environment_id"))


def consumer_membership(offsets: DataFrame, topics: DataFrame) -> DataFrame:
    """``member_of`` edges from consumer groups to the known topics they read.

    ``max_lag`` is the largest partition lag, null when only committed offsets exist.
    """
    known = kept_topics(topics).select("cluster_id", "topic_name").distinct()
    rows = offsets.join(cluster_environments(topics), "cluster_id").join(
        known, ["cluster_id", "topic_name"], "left_semi"
    )
    return rows.groupBy("environment_id", "consumer_group_id", "topic_name").agg(
        F.max("lag").alias("max_lag")
    ).select(
        node_id("confluent", "consumer_group", "environment_id", "consumer_group_id").alias("src_id"),
        topic_id("environment_id", "topic_name").alias("dst_id"),
        F.lit("member_of").alias("edge_type"),
        "max_lag",
    )


# --- connectors --------------------------------------------------------------------------

# Connector class names of known source connectors (matched ignoring case).
SOURCE_CLASS_PATTERN = (
    r"(?i)(debezium|PostgresSource|MySqlSource|SqlServerSource|MongoDbSource|OracleSource"
    r"|JdbcSource|Source$|\.source\.)"
)
# Connector class names of known sink connectors (matched ignoring case).
SINK_CLASS_PATTERN = (
    r"(?i)(S3Sink|GcsSink|BigQuery(?:Storage)?Sink|ElasticsearchSink|JdbcSink|SnowflakeSink"
    r"|Sink$|\.sink\.)"
)
WAREHOUSE_SINK_PATTERN = r"(?i)BigQuery(?:Storage)?Sink"


def _cfg(key: str) -> Column:
    return F.col("config")[key]


def _has(key: str) -> Column:
    return F.map_contains_key(F.col("config"), F.lit(key))


def _truthy(c: Column) -> Column:
    return c.isNotNull() & (c != "")


def _trim_ws(c: Column) -> Column:
    return F.regexp_replace(c, r"^\s+|\s+$", "")


def connectors(configs: DataFrame) -> DataFrame:
    """Named connectors with parsed config, direction, topic list and external dataset.

    Direction: an explicit ``source``/``sink`` type wins, else the class name is
    tested against source patterns, then sink patterns, else ``unknown``.
    """
    parsed = configs.where(~is_blank("name")).withColumn(
        "config", F.from_json("config_json", ATTR_MAP)
    )
    cls = F.coalesce(_cfg("connector.class"), F.lit(""))
    direction = (
        F.when(F.col("connector_type").isin("source", "sink"), F.col("connector_type"))
        .when(cls.rlike(SOURCE_CLASS_PATTERN), "source")
        .when(cls.rlike(SINK_CLASS_PATTERN), "sink")
        .otherwise("unknown")
    )
    topic_text = (
        F.when(_truthy(_cfg("topics")), _cfg("topics"))
        .when(_truthy(_cfg("kafka.topic")), _cfg("kafka.topic"))
        .when(_truthy(_cfg("topic")), _cfg("topic"))
    )
    topic_list = F.filter(
        F.transform(F.split(F.coalesce(topic_text, F.lit("")), ","), _trim_ws), lambda t: t != ""
    )
    host = F.when(_has("connection.host"), _cfg("connection.host")).otherwise(
        F.coalesce(_cfg("database.hostname"), F.lit(""))
    )
    db = (
        F.when(_has("db.name"), _cfg("db.name"))
        .when(_has("database.dbname"), _cfg("database.dbname"))
        .otherwise(F.coalesce(_cfg("database"), F.lit("")))
    )
    dataset_any = (
        F.when(_has("defaultDataset"), _cfg("defaultDataset"))
        .when(_has("dataset"), _cfg("dataset"))
        .otherwise(_cfg("datasets"))
    )
    sf_schema = _cfg("snowflake.schema.name")
    external = (
        F.when(_truthy(_cfg("s3.bucket.name")), F.concat(F.lit("s3://"), _cfg("s3.bucket.name"), F.lit("/")))
        .when(_truthy(_cfg("gcs.bucket.name")), F.concat(F.lit("gs://"), _cfg("gcs.bucket.name"), F.lit("/")))
        .when(_truthy(host) & _truthy(db), F.concat(host, F.lit("/"), db))
        .when(_truthy(db), db)
        .when(_truthy(_cfg("project")) & _truthy(dataset_any), F.concat(_cfg("project"), F.lit("."), dataset_any))
        .when(
            _truthy(_cfg("snowflake.database.name")),
            F.concat(
                F.lit("snowflake://"),
                _cfg("snowflake.database.name"),
                F.when(_truthy(sf_schema), F.concat(F.lit("/"), sf_schema)).otherwise(F.lit("")),
            ),
        )
        .when(_truthy(_cfg("connection.url")), _cfg("connection.url"))
        .otherwise(cls)
    )
    wh_project = _trim_ws(F.coalesce(_cfg("project"), F.lit("")))
    wh_dataset_text = (
        F.when(_truthy(_cfg("defaultDataset")), _cfg("defaultDataset"))
        .when(_truthy(_cfg("dataset")), _cfg("dataset"))
        .otherwise(F.coalesce(_cfg("datasets"), F.lit("")))
    )
    wh_dataset = _trim_ws(F.substring_index(_trim_ws(wh_dataset_text), ",", 1))
    return parsed.select(
        "cluster_id",
        "environment_id",
        "name",
        "state",
        "resource_id",
        "config",
        cls.alias("connector_class"),
        direction.alias("direction"),
        topic_list.alias("topics"),
        external.alias("external"),
        wh_project.alias("wh_project"),
        wh_dataset.alias("wh_dataset"),
        (F.lower(cls).contains("bigquery") & (wh_project != "") & (wh_dataset != "")).alias("warehouse_tables"),
        (
            cls.rlike(WAREHOUSE_SINK_PATTERN)
            & (direction == "sink")
            & (wh_project != "")
            & (wh_dataset != "")
        ).alias("warehouse_sink"),
    )


def connector_id(env: str | Column, name: str | Column) -> Column:
    return node_id("confluent", "connector", env, name)


def connector_lineage(conns: DataFrame) -> DataFrame:
    """Edges of each connector: source ``external -> connector -> topics`` (produces);
    sink ``topics -> connector`` (consumes) and ``connector -> external`` (produces),
    Warehouse connectors that name a project and a dataset have no external dataset: their
    data lies in tables of its own."""
    c = connector_id("environment_id", "name")
    x = node_id("confluent", "external_dataset", "environment_id", "external")
    per_topic = conns.select("*", F.explode("topics").alias("topic"))
    t = topic_id("environment_id", "topic")
    outside = conns.where(~F.col("warehouse_tables"))
    edges = [
        outside.where(F.col("direction") == "source").select(x.alias("src_id"), c.alias("dst_id"), F.lit("produces").alias("edge_type")),
        per_topic.where(F.col("direction") == "source").select(c.alias("src_id"), t.alias("dst_id"), F.lit("produces").alias("edge_type")),
        per_topic.where(F.col("direction") == "sink").select(t.alias("src_id"), c.alias("dst_id"), F.lit("consumes").alias("edge_type")),
        outside.where(F.col("direction") == "sink").select(
            c.alias("src_id"), x.alias("dst_id"), F.lit("produces").alias("edge_type")
        ),
    ]
    out = edges[0]
    for e in edges[1:]:
        out = out.unionByName(e)
    return out.distinct()


def dead_letter_links(conns: DataFrame) -> DataFrame:
    """A sink connector with a resource id produces its dead-letter topic ``dlq-{id}``."""
    return (
        conns.where((F.col("direction") == "sink") & ~is_blank("resource_id"))
        .select("environment_id", "name", "resource_id")
        .distinct()
        .select(
            connector_id("environment_id", "name").alias("src_id"),
            topic_id("environment_id", F.concat(F.lit("dlq-"), F.col("resource_id"))).alias("dst_id"),
            F.lit("produces").alias("edge_type"),
            F.lit("dlq").alias("role"),
        )
    )


def warehouse_sink_tables(conns: DataFrame) -> DataFrame:
    """One warehouse table per topic of each warehouse sink with a project and dataset."""
    rows = conns.where(F.col("warehouse_sink")).select(
        "environment_id", "name", "wh_project", "wh_dataset", F.explode("topics").alias("topic")
    )
    qualified = F.concat_ws(".", "wh_project", "wh_dataset", F.translate("topic", ".-", "__"))
    return rows.select(
        connector_id("environment_id", "name").alias("src_id"),
        node_id("google", "google_table", "environment_id", qualified).alias("dst_id"),
        qualified.alias("qualified_name"),
    ).distinct()


# --- stream-SQL statements -----------------------------------------------------------------


def flink_table_bindings(statements: DataFrame) -> DataFrame:
    """Per environment, each CREATE TABLE name and the topic behind it (the last declaration wins)."""
    flink = statements.where(F.col("engine") == "flink").withColumn(
        "sql", sqltext.strip_leading_sets(F.col("statement_text"))
    )
    sql = F.col("sql")
    declared = flink.withColumn("table_name", sqltext.created_table(sql)).where(F.col("table_name").isNotNull())
    named = declared.select(
        "environment_id", "seq", "table_name", F.coalesce(sqltext.topic_option(sql), "table_name").alias("topic")
    )
    return named.groupBy("environment_id", "table_name").agg(F.max_by("topic", "seq").alias("topic"))


LINEAGE_PHASES = ("RUNNING", "COMPLETED", "STOPPED", "SUSPENDED")


def flink_statement_names(statements: DataFrame) -> DataFrame:
    """Per kept Flink statement: the table names it reads (``sources``) and writes (``sinks``)."""
    flink = statements.where(
        (F.col("engine") == "flink") & F.upper("state").isin(*LINEAGE_PHASES)
    ).withColumn("sql", sqltext.strip_leading_sets(F.col("statement_text")))
    sql = F.col("sql")
    is_ctas = sqltext.creates_from_query(sql)
    kept = flink.where(F.upper("sql").startswith("INSERT") | is_ctas)
    created = F.when(is_ctas, F.array(sqltext.created_table(sql))).otherwise(F.array().cast("array<string>"))
    sinks = F.array_distinct(F.concat(sqltext.names_after(sql, "INSERT", "INTO"), created))
    sources = F.array_distinct(
        F.concat(sqltext.names_after(sql, "FROM"), sqltext.names_after(sql, "JOIN"), sqltext.windowed_tables(sql))
    )
    noise = F.array(*[F.lit(w) for w in sqltext.NOT_TABLE_NAMES])

    def clean(arr: Column) -> Column:
        return F.filter(arr, lambda n: ~F.array_contains(noise, F.lower(n)) & ~n.contains("(") & (n != ""))

    return kept.select(
        "statement_id",
        "environment_id",
        "runtime_id",
        "principal",
        "state",
        "statement_text",
        "seq",
        clean(F.array_except(sources, sinks)).alias("sources"),
        clean(sinks).alias("sinks"),
    )


def flink_statement_lineage(statements: DataFrame) -> DataFrame:
    """Edges of each kept Flink statement's job: sources consumed (0.8), sinks produced (1.0).

    Table names are mapped to topics through the CREATE TABLE bindings of the same
    environment; an unbound name is taken as the topic itself.
    """
    names = flink_statement_names(statements)
    bindings = flink_table_bindings(statements)
    rows = names.select(
        "statement_id", "environment_id", F.explode("sources").alias("table_name"), F.lit("consumes").alias("edge_type")
    ).unionByName(
        names.select("statement_id", "environment_id", F.explode("sinks").alias("table_name"), F.lit("produces").alias("edge_type"))
    )
    resolved = rows.join(bindings, ["environment_id", "table_name"], "left").withColumn(
        "topic", F.coalesce("topic", "table_name")
    )
    job = node_id("confluent", "flink_job", "environment_id", "statement_id")
    t = topic_id("environment_id", "topic")
    consumes = F.col("edge_type") == "consumes"
    return resolved.select(
        F.when(consumes, t).otherwise(job).alias("src_id"),
        F.when(consumes, job).otherwise(t).alias("dst_id"),
        "edge_type",
        F.when(consumes, F.lit(0.8)).otherwise(F.lit(1.0)).alias("confidence"),
    ).distinct()


def ksql_bindings(statements: DataFrame) -> DataFrame:
    """Per ksqlDB cluster, upper-cased stream/table names and their topics (tables win, then the last)."""
    declared = statements.where(
        (F.col("engine") == "ksqldb")
        & F.col("kind").isin("stream", "table")
        & F.col("object_name").isNotNull()
        & F.col("bound_topic").isNotNull()
    )
    return declared.groupBy("runtime_id", F.upper("object_name").alias("upper_name")).agg(
        F.max_by("bound_topic", F.struct(F.col("kind") == "table", F.col("seq"))).alias("topic")
    )


def ksql_query_lineage(statements: DataFrame) -> DataFrame:
    """Edges of each persistent ksqlDB query: resolved sources consumed, sink topics produced.

    A source bound in the query's ksqlDB cluster gives its topic at confidence 0.9;
    otherwise the lower-cased name is taken as the topic at 0.7.
    """
    queries = statements.where((F.col("engine") == "ksqldb") & (F.col("kind") == "query"))
    names = queries.select(
        "environment_id",
        "runtime_id",
        "statement_id",
        F.explode(
            F.concat(
                *[F.transform(sqltext.words_after(F.col("statement_text"), w), lambda n: F.translate(n, '`"', "")) for w in ("FROM", "JOIN")]
            )
        ).alias("name"),
    ).withColumn("upper_name", F.upper("name"))
    resolved = names.join(ksql_bindings(statements), ["runtime_id", "upper_name"], "left")
    q = node_id("confluent", "ksqldb_query", "environment_id", "statement_id")
    consumed = resolved.select(
        topic_id("environment_id", F.coalesce("topic", F.lower("name"))).alias("src_id"),
        q.alias("dst_id"),
        F.lit("consumes").alias("edge_type"),
        F.when(F.col("topic").isNotNull(), F.lit(0.9)).otherwise(F.lit(0.7)).alias("confidence"),
    )
    produced = queries.select(
        "environment_id", "statement_id", F.explode("sink_topics").alias("sink")
    ).select(
        q.alias("src_id"),
        topic_id("environment_id", "sink").alias("dst_id"),
        F.lit("produces").alias("edge_type"),
        F.lit(1.0).alias("confidence"),
    )
    return (
        consumed.unionByName(produced)
        .groupBy("src_id", "dst_id", "edge_type")
        .agg(F.max("confidence").alias("confidence"))
    )


def query_activity(statements: DataFrame) -> DataFrame:
    """Latest state of each ksqlDB query and whether it is running."""
    queries = statements.where((F.col("engine") == "ksqldb") & (F.col("kind") == "query"))
    latest = queries.groupBy("environment_id", "statement_id").agg(
        F.max_by("state", "seq").alias("state")
    )
    return latest.select(
        node_id("confluent", "ksqldb_query", "environment_id", "statement_id").alias("node_id"),
        "state",
        F.coalesce(F.upper("state").isin("RUNNING", "ACTIVE"), F.lit(False)).alias("active"),
    )


# --- schemas ----------------------------------------------------------------------------------


def latest_schemas(versions: DataFrame) -> DataFrame:
    """The latest version of every subject (largest version, then largest schema id)."""
    return versions.groupBy("environment_id", "subject").agg(
        F.max_by(
            F.struct("version", "schema_id", "schema_type", "schema_text"),
            F.struct("version", "schema_id"),
        ).alias("s")
    ).select("environment_id", "subject", "s.*")


def _schema_node_id() -> Column:
    return node_id("confluent", "schema", "environment_id", "subject")


def schema_catalog(versions: DataFrame) -> DataFrame:
    """Latest schema per subject, its top-level field count and the topic it describes."""
    latest = latest_schemas(versions)
    kind = F.coalesce("schema_type", F.lit("AVRO"))
    as_object = F.from_json("schema_text", ATTR_MAP)
    fields = F.get_json_object("schema_text", "$.fields")
    props_keys = F.json_object_keys(F.get_json_object("schema_text", "$.properties"))
    field_count = (
        F.when(as_object.isNull(), F.lit(None))
        .when(kind == "AVRO", F.when(fields.isNull(), F.lit(0)).otherwise(F.json_array_length(fields)))
        .when(kind == "JSON", F.when(F.size(props_keys) > 0, F.size(props_keys)))
    ).cast("int")
    role = F.when(F.col("subject").endswith("-value"), "value").when(F.col("subject").endswith("-key"), "key")
    topic = F.regexp_replace("subject", r"-(value|key)$", "")
    return latest.select(
        _schema_node_id().alias("node_id"),
        "version",
        kind.alias("schema_type"),
        field_count.alias("field_count"),
        F.when(role.isNotNull(), topic_id("environment_id", topic)).alias("topic_id"),
        role.alias("role"),
    )


def top_level_fields(schemas: DataFrame, *keys: str) -> DataFrame:
    """Top-level fields of Avro and JSON schemas (``schema_type``, ``schema_text``), in order.

    Returns the ``keys`` with ``position``, ``field_name``, ``field_type`` and ``description``.
    """
    kind = F.coalesce("schema_type", F.lit("AVRO"))
    avro = schemas.where(kind == "AVRO").select(
        *keys,
        F.posexplode(F.from_json("schema_text", "struct<fields:array<map<string,string>>>")["fields"]).alias(
            "position", "f"
        ),
    ).select(
        *keys,
        "position",
        F.col("f")["name"].alias("field_name"),
        F.col("f")["type"].alias("field_type"),
        F.coalesce(F.nullif(F.col("f")["doc"], F.lit("")), F.nullif(F.col("f")["description"], F.lit(""))).alias(
            "description"
        ),
    )
    props = F.from_json("schema_text", "struct<properties:map<string,string>>")["properties"]
    json_rows = schemas.where(kind == "JSON").select(
        *keys, F.posexplode(F.map_entries(props)).alias("position", "e")
    ).select(
        *keys,
        "position",
        F.col("e.key").alias("field_name"),
        F.from_json(F.col("e.value"), ATTR_MAP).alias("spec"),
    ).select(
        *keys,
        "position",
        "field_name",
        F.col("spec")["type"].alias("field_type"),
        F.col("spec")["description"].alias("description"),
    )
    return avro.unionByName(json_rows).withColumn("position", F.col("position").cast("int"))


def schema_fields(versions: DataFrame) -> DataFrame:
    """Top-level fields of every latest schema, in order, with type and description."""
    latest = latest_schemas(versions).select(_schema_node_id().alias("node_id"), "schema_type", "schema_text")
    return top_level_fields(latest, "node_id")


def subject_topic_id() -> Column:
    """Id of the topic that a subject named ``{topic}-value`` or ``{topic}-key`` describes, else null."""
    topic = F.regexp_replace("subject", r"-(value|key)$", "")
    return F.when(F.col("subject").rlike(r"-(value|key)$"), topic_id("environment_id", topic))


def field_changes(versions: DataFrame) -> DataFrame:
    """Fields that a schema version removed or retyped, compared with the version before it.

    Protobuf schemas and texts that are no JSON object are passed over. Returns ``schema_id`` of the
    later version, its ``topic_id``, ``field_name``, ``change``, ``old_type`` and ``new_type``.
    """
    subject = ["environment_id", "subject"]
    readable = ~F.col("schema_type").eqNullSafe("PROTOBUF") & F.from_json("schema_text", ATTR_MAP).isNotNull()
    last = F.max_by(F.struct("schema_id", "schema_type", "schema_text"), "schema_id").alias("s")
    used = versions.where(readable).groupBy(*subject, "version").agg(last).select(*subject, "version", "s.*")
    pairs = used.select(
        "schema_id",
        F.lag("schema_id").over(Window.partitionBy(*subject).orderBy("version")).alias("old_id"),
        subject_topic_id().alias("topic_id"),
    ).where("old_id is not null")
    # Where a name repeats in a schema, its first entry counts.
    fields = (
        top_level_fields(used, "schema_id")
        .groupBy("schema_id", "field_name")
        .agg(F.min_by(F.struct("field_type"), "position").alias("f"))
    )
    old = fields.select(F.col("schema_id").alias("old_id"), F.col("field_name").alias("old_name"), F.col("f").alias("old"))
    new = fields.select(F.col("schema_id").alias("new_id"), "field_name", F.col("f").alias("new"))
    same = (F.col("schema_id") == F.col("new_id")) & F.col("old_name").eqNullSafe(F.col("field_name"))
    removed = F.col("new").isNull()
    return (
        pairs.join(old, "old_id")
        .join(new, same, "left")
        .where(removed | ~F.col("new.field_type").eqNullSafe(F.col("old.field_type")))
        .select(
            "schema_id",
            "topic_id",
            F.col("old_name").alias("field_name"),
            F.when(removed, "removed").otherwise("retyped").alias("change"),
            F.col("old.field_type").alias("old_type"),
            F.col("new.field_type").alias("new_type"),
        )
    )


# --- tables ---------------------------------------------------------------------------------


def materialized_tables(tableflow: DataFrame) -> DataFrame:
    """A table node per materialised topic, linked from its topic by ``materializes``."""
    topic = F.coalesce(nonempty("display_name"), nonempty("topic_name"))
    rows = tableflow.withColumn("topic", topic).where(
        F.col("topic").isNotNull() & ~is_blank("cluster_id")
    )
    qualified = F.concat(F.col("cluster_id"), F.lit("."), F.col("topic"))
    return rows.select(
        node_id("confluent", "tableflow_table", "environment_id", qualified).alias("node_id"),
        qualified.alias("qualified_name"),
        F.concat(F.col("topic"), F.lit(" (tableflow)")).alias("display_name"),
        topic_id("environment_id", "topic").alias("src_id"),
        "environment_id",
        "cluster_id",
        "topic",
        "table_formats",
    ).dropDuplicates(["node_id"])


def cluster_integrations(clusters: DataFrame) -> DataFrame:
    """Distinct catalog integrations per cluster with their parsed config."""
    return (
        clusters.select("cluster_id", F.explode("integrations").alias("i"))
        .select("cluster_id", F.col("i.kind").alias("kind"), F.col("i.config_json").alias("config_json"))
        .distinct()
        .withColumn("config", F.from_json("config_json", ATTR_MAP))
    )


def catalog_table_nodes(tableflow: DataFrame, clusters: DataFrame) -> DataFrame:
    """The catalog table each cluster integration registers for a materialised topic.

    Unity needs the Delta format, Glue needs Iceberg, BigQuery takes any format.
    """
    tables = materialized_tables(tableflow)
    joined = tables.join(cluster_integrations(clusters), "cluster_id")
    cfg = F.col("config")
    topic_us = F.translate("topic", ".", "_")
    unity_q = F.concat_ws(
        ".", F.coalesce(F.nullif(cfg["catalog_name"], F.lit("")), F.lit("confluent_tableflow")), F.col("cluster_id"), topic_us
    )
    glue_q = F.concat(
        F.lit("glue://"), F.coalesce(F.nullif(cfg["database_name"], F.lit("")), F.col("cluster_id")), F.lit("/"), F.col("topic")
    )
    bq_q = F.concat_ws(
        ".",
        F.coalesce(F.nullif(cfg["project_id"], F.lit("")), F.lit("unknown")),
        F.coalesce(F.nullif(cfg["dataset_id"], F.lit("")), F.col("cluster_id")),
        F.translate("topic", ".-", "__"),
    )
    kind = F.col("kind")
    fmt = F.col("table_formats")
    qualified = (
        F.when((kind == "UNITY") & F.array_contains(fmt, "DELTA"), unity_q)
        .when((kind == "GLUE") & F.array_contains(fmt, "ICEBERG"), glue_q)
        .when(kind == "BIGQUERY", bq_q)
    )
    nid = (
        F.when(kind == "UNITY", node_id("databricks", "uc_table", "environment_id", qualified))
        .when(kind == "GLUE", node_id("aws", "glue_table", "environment_id", qualified))
        .when(kind == "BIGQUERY", node_id("google", "google_table", "environment_id", qualified))
    )
    return (
        joined.select(
            nid.alias("node_id"),
            F.col("node_id").alias("src_id"),
            kind.alias("catalog_type"),
            qualified.alias("qualified_name"),
            "environment_id",
            "cluster_id",
            "topic",
            "config",
        )
        .where(F.col("qualified_name").isNotNull())
        .dropDuplicates(["node_id", "src_id"])
    )


def table_links(listing: DataFrame) -> DataFrame:
    """Catalog lineage links ``source_table -> target_table`` with each entry's notebooks and jobs."""
    return listing.select(
        F.col("qualified_name").alias("target_table"), F.explode("upstreams").alias("u")
    ).select(
        F.col("u.source_table").alias("source_table"),
        "target_table",
        F.col("u.notebooks").alias("notebooks"),
        F.col("u.job_ids").alias("job_ids"),
    ).where(F.col("source_table").isNotNull())


def catalog_query_hops(tables: DataFrame, links: DataFrame, processes: DataFrame) -> tuple[DataFrame, DataFrame]:
    """One hop of a warehouse catalog's lineage from the known warehouse tables.

    ``tables``: ``(environment_id, qualified_name)`` of warehouse tables in the graph;
    ``links``: ``(process, source_fqn, target_fqn)`` with names like
    ``bigquery:project.dataset.table``; ``processes``: ``(process, display_name)``.
    Each process reading a known table gives a ``catalog_query`` node and two
    ``transforms`` edges (table -> query -> target); targets the graph lacks become
    new warehouse table nodes. Returns (nodes, edges).
    """
    fqn = r"^bigquery:([^.]+\.[^.]+\.[^.]+)$"
    parsed = links.select(
        "process",
        F.regexp_extract("source_fqn", fqn, 1).alias("source"),
        F.regexp_extract("target_fqn", fqn, 1).alias("target"),
    ).where((F.col("source") != "") & (F.col("target") != ""))
    hops = parsed.join(tables.withColumnRenamed("qualified_name", "source"), "source").join(processes, "process", "left")
    query_id = node_id("google", "catalog_query", "environment_id", "process")
    def table_node(name: str) -> Column:
        return node_id("google", "google_table", "environment_id", F.col(name))

    queries = hops.select(
        query_id.alias("node_id"),
        F.lit("catalog_query").alias("node_type"),
        F.col("process").alias("qualified_name"),
        F.coalesce("display_name", "process").alias("display_name"),
        "environment_id",
    )
    new_tables = (
        hops.join(tables.withColumnRenamed("qualified_name", "target"), ["environment_id", "target"], "left_anti")
        .select(
            table_node("target").alias("node_id"),
            F.lit("catalog_table").alias("node_type"),
            F.col("target").alias("qualified_name"),
            F.col("target").alias("display_name"),
            "environment_id",
        )
    )
    edges = hops.select(table_node("source").alias("src_id"), query_id.alias("dst_id"), F.lit("transforms").alias("edge_type")).unionByName(
        hops.select(query_id.alias("src_id"), table_node("target").alias("dst_id"), F.lit("transforms").alias("edge_type"))
    )
    return queries.unionByName(new_tables).distinct(), edges.distinct()

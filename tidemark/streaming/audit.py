"""Audit messages: parsing, lineage relevance and change bursts, for batches and streams.

The parsing and filtering functions are plain DataFrame transforms, so the same code
runs over a saved audit table or over a stream read from a message queue (any
DataFrame with the queue's ``value`` column plus partition and offset).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidemark.context import use_utc
from tidemark.functions.columns import iso_time
from tidemark.sources.schemas import SCHEMAS

CLOUD_EVENT_SCHEMA = (
    "struct<id:string,source:string,type:string,time:string,"
    "data:struct<methodName:string,resourceName:string,"
    "authenticationInfo:struct<principal:string>>>"
)
MESSAGE_KEY = ["kafka_partition", "kafka_offset"]

# Audit methods that change lineage, matched exactly (case matters).
LINEAGE_METHODS = (
    "kafka.CreateTopics",
    "kafka.DeleteTopics",
    "kafka.IncrementalAlterConfigs",
    "connect.CreateConnector",
    "connect.DeleteConnector",
    "connect.AlterConnector",
    "connect.PauseConnector",
    "connect.ResumeConnector",
)
# Method prefixes of the stream-SQL engines and the schema registry.
LINEAGE_METHOD_PREFIXES = ("ksql.", "io.confluent.flink.", "io.confluent.schema_registry.")

BURST_GAP = "30 seconds"


def read_audit_stream(spark: SparkSession, data_dir: str, table: str = "audit_log") -> DataFrame:
    """The saved audit table read as a file stream (new files are picked up as they land)."""
    use_utc(spark)
    return (
        spark.readStream.schema(SCHEMAS[table])
        .option("pathGlobFilter", f"{table}.parquet")
        .parquet(data_dir)
    )


def parse_audit(messages: DataFrame) -> DataFrame:
    """Typed change events from CloudEvent texts; malformed messages are dropped.

    Dropped: text that is not a JSON object, a missing or empty method name, or a
    time that is not ISO-8601. Environment and cluster come from the ``source`` CRN,
    or from the resource name when the source is empty; the principal defaults to
    ``unknown``.
    """
    e = F.from_json("value", CLOUD_EVENT_SCHEMA)
    parsed = messages.select(
        *MESSAGE_KEY,
        F.from_json("value", "map<string,string>").isNotNull().alias("_object"),
        e.alias("e"),
    )
    where = F.when(F.coalesce(F.col("e.source"), F.lit("")) != "", F.col("e.source")).otherwise(
        F.col("e.data.resourceName")
    )
    time = iso_time(F.col("e.time"))
    return parsed.where(
        F.col("_object")
        & F.col("e.data.methodName").isNotNull()
        & (F.col("e.data.methodName") != "")
        & time.isNotNull()
    ).select(
        *MESSAGE_KEY,
        F.col("e.id").alias("id"),
        time.alias("time"),
        F.col("e.data.methodName").alias("method_name"),
        F.col("e.data.resourceName").alias("resource_name"),
        F.coalesce(F.col("e.data.authenticationInfo.principal"), F.lit("unknown")).alias("principal"),
        F.nullif(F.regexp_extract(where, r"/environment=(env-[a-z0-9]+)", 1), F.lit("")).alias("environment_id"),
        F.nullif(F.regexp_extract(where, r"/kafka=(lkc-[a-z0-9]+)", 1), F.lit("")).alias("cluster_id"),
    )


def audit_events(messages: DataFrame) -> DataFrame:
    """Parsed events, one per message (a message delivered twice counts once)."""
    return parse_audit(messages).dropDuplicates(MESSAGE_KEY)


def is_lineage_relevant(method: F.Column) -> F.Column:
    cond = method.isin(*LINEAGE_METHODS)
    for prefix in LINEAGE_METHOD_PREFIXES:
        cond = cond | method.startswith(prefix)
    return cond


def relevant_changes(events: DataFrame) -> DataFrame:
    """Only the events that can change lineage."""
    return events.where(is_lineage_relevant(F.col("method_name")))


def change_bursts(relevant: DataFrame, gap: str = BURST_GAP, chunk: str = "hour") -> DataFrame:
    """Bursts of changes per environment: a burst ends after ``gap`` without a change.

    Events exactly ``gap`` apart share a burst. One environment can hold most of the
    traffic, so its events are first split into time chunks and sessionised in
    parallel (session windows within each chunk); only the far smaller set of partial
    sessions is then ordered per environment and stitched where the pause between two
    of them is at most the gap.
    """
    gap_seconds = int(gap.split()[0])
    rows = relevant.where(F.col("environment_id").isNotNull())
    partial = rows.groupBy(
        "environment_id",
        F.date_trunc(chunk, "time").alias("_chunk"),
        F.session_window("time", gap).alias("_s"),
    ).agg(
        F.min("time").alias("start"),
        F.max("time").alias("end"),
        F.count("*").alias("events"),
        F.collect_set("method_name").alias("methods"),
    )
    order = Window.partitionBy("environment_id").orderBy("start", "end")
    pause = F.unix_micros(F.col("start")) - F.unix_micros(F.lag("end").over(order))
    starts = partial.withColumn("_new", F.when(pause.isNull() | (pause > gap_seconds * 1_000_000), 1).otherwise(0))
    numbered = starts.withColumn("_burst", F.sum("_new").over(order.rowsBetween(Window.unboundedPreceding, Window.currentRow)))
    return numbered.groupBy("environment_id", "_burst").agg(
        F.min("start").alias("burst_start"),
        F.max("end").alias("burst_end"),
        F.sum("events").alias("events"),
        F.array_sort(F.array_distinct(F.flatten(F.collect_list("methods")))).alias("methods"),
    ).select("environment_id", "burst_start", "burst_end", "events", "methods")


def topic_changes(relevant: DataFrame) -> DataFrame:
    """Topic changes with the id of the changed topic node."""
    name = F.regexp_extract(F.col("resource_name"), r"^.*?/topic=(.+)$", 1)
    return relevant.where(
        F.col("method_name").startswith("kafka.") & (name != "") & F.col("environment_id").isNotNull()
    ).select(
        *MESSAGE_KEY,
        F.concat(F.lit("confluent:kafka_topic:"), F.col("environment_id"), F.lit(":"), name).alias("topic_id"),
    )

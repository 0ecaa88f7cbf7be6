"""Jobs over the run-event log and run-event export of the saved graphs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.context import lasting_folder, output_root
from tidemark.functions.columns import glob_to_regex
from tidemark.operators import events as ev
from tidemark.operators import traverse
from tidemark.sources import run_events
from tidemark.sources.graph_log import saved_graphs
from tidemark.sources.tables import read_table

OUTCOMES = ("COMPLETE", "FAIL", "ABORT")


def valid_events(spark: SparkSession, data_dir: str) -> DataFrame:
    events, _ = run_events.parse_run_events(read_table(spark, data_dir, "run_event_log"))
    return events


def read_run_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed run events, one per ``seq``; invalid bodies go to ``rejects/run_events``."""
    events, rejects = run_events.parse_run_events(read_table(spark, data_dir, "run_event_log"))
    rejects.write.mode("overwrite").parquet(f"{output_root(spark)}/rejects/run_events")
    return events.select(
        "seq",
        "event_time",
        "event_type",
        "run_id",
        "job_namespace",
        "job_name",
        F.size("inputs").alias("input_count"),
        F.size("outputs").alias("output_count"),
    )


def append_run_events(spark: SparkSession, data_dir: str, store_path: str | None = None) -> DataFrame:
    """Append the valid events to the event store, keyed by ``seq``, and report how many were added.

    Every ``seq`` that the store already holds is skipped, so a second run over the same
    input adds nothing. Without ``store_path`` each data folder has a store of its own
    under the output folder.
    """
    if store_path is None:
        store_path = lasting_folder(spark, "event_store", data_dir)
    added = run_events.append_to_store(valid_events(spark, data_dir), store_path)
    return spark.createDataFrame([(added,)], "appended bigint")


def query_events(
    spark: SparkSession,
    data_dir: str,
    namespace_glob: str = "confluent://*",
    name_glob: str = "*-sink*",
    since: str = "2026-11-03 00:00:00",
    until: str = "2026-11-05 00:00:00",
    offset: int = 100,
    limit: int = 100,
) -> DataFrame:
    """One page of stored events matching job globs and an inclusive time range, in arrival order.

    Only ``offset + limit`` rows are kept per partition before the final sort (a
    top-k), so a page never sorts the whole log.
    """
    events = valid_events(spark, data_dir).where(
        F.col("job_namespace").rlike(glob_to_regex(namespace_glob))
        & F.col("job_name").rlike(glob_to_regex(name_glob))
        & (F.col("event_time") >= F.to_timestamp(F.lit(since)))
        & (F.col("event_time") <= F.to_timestamp(F.lit(until)))
    )
    return (
        events.orderBy("seq")
        .limit(offset + limit)
        .offset(offset)
        .select("seq", "event_time", "job_namespace", "job_name", "run_id")
    )


def events_of_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Event types of each run in arrival order, with its first and last ``seq``."""
    events = valid_events(spark, data_dir)
    return events.groupBy("run_id").agg(
        F.transform(F.sort_array(F.collect_list(F.struct("seq", "event_type"))), lambda s: s["event_type"]).alias(
            "event_types"
        ),
        F.min("seq").alias("first_seq"),
        F.max("seq").alias("last_seq"),
    )


def list_datasets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every distinct dataset in the events, its first occurrence's facet names and its count."""
    entries = run_events.entries(valid_events(spark, data_dir))
    return entries.groupBy("namespace", "name").agg(
        F.min_by(
            F.struct(F.col("seq").alias("first_seq"), F.array_sort(F.map_keys("facets")).alias("facet_names")),
            F.struct("seq", "side", "pos"),
        ).alias("f"),
        F.count("*").alias("occurrences"),
    ).select(
        "namespace",
        "name",
        "f.first_seq",
        F.coalesce("f.facet_names", F.array().cast("array<string>")).alias("facet_names"),
        "occurrences",
    )


def list_jobs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every distinct job with its first ``seq``, latest event time and event count."""
    events = valid_events(spark, data_dir)
    return events.groupBy("job_namespace", "job_name").agg(
        F.min("seq").alias("first_seq"),
        F.max("event_time").alias("latest_event_time"),
        F.count("*").alias("events"),
    )


def _entry_list(col: str) -> F.Column:
    return F.transform(col, lambda d: F.concat(d["namespace"], F.lit("|"), d["name"]))


def job_io(spark: SparkSession, data_dir: str) -> DataFrame:
    """Inputs and outputs of each job's latest event (largest event time, then ``seq``)."""
    events = valid_events(spark, data_dir)
    latest = events.groupBy("job_namespace", "job_name").agg(
        F.max_by(
            F.struct("seq", _entry_list("inputs").alias("inputs"), _entry_list("outputs").alias("outputs")),
            F.struct("event_time", "seq"),
        ).alias("e")
    )
    return latest.select("job_namespace", "job_name", "e.seq", "e.inputs", "e.outputs")


def run_outcomes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per job: runs, how many completed, failed, aborted or are still open, and the last event time."""
    events = valid_events(spark, data_dir)
    runs = events.groupBy("job_namespace", "job_name", "run_id").agg(
        F.max_by("event_type", F.struct("event_time", "seq")).alias("outcome"),
        F.max("event_time").alias("last_time"),
    )
    o = F.col("outcome")
    return runs.groupBy("job_namespace", "job_name").agg(
        F.count("*").alias("runs"),
        F.count_if(o == "COMPLETE").alias("completed"),
        F.count_if(o == "FAIL").alias("failed"),
        F.count_if(o == "ABORT").alias("aborted"),
        F.count_if(~o.isin(*OUTCOMES)).alias("open"),
        F.max("last_time").alias("last_event_time"),
    )


_SEP = "\u001f"


def dataset_lineage(spark: SparkSession, data_dir: str, max_jobs: int = 5) -> DataFrame:
    """Datasets downstream of every Kafka dataset, by the fewest jobs between them (1 to 5).

    Each job contributes its first event only. The walk runs over the bipartite
    dataset -> job -> dataset graph (two moves per job), so no job's inputs are ever
    paired with its outputs up front.
    """
    events = valid_events(spark, data_dir)
    first = events.groupBy("job_namespace", "job_name").agg(
        F.min_by(F.struct("inputs", "outputs"), "seq").alias("e")
    )
    job = F.concat(F.lit("job" + _SEP), F.col("job_namespace"), F.lit(_SEP), F.col("job_name"))

    def ds(d: F.Column) -> F.Column:
        return F.concat(F.lit("ds" + _SEP), d["namespace"], F.lit(_SEP), d["name"])

    consumed = first.select(job.alias("job"), F.explode("e.inputs").alias("d")).select(
        F.lit("").alias("graph_id"), ds(F.col("d")).alias("node_id"), F.col("job").alias("next_id")
    )
    produced = first.select(job.alias("job"), F.explode("e.outputs").alias("d")).select(
        F.lit("").alias("graph_id"), F.col("job").alias("node_id"), ds(F.col("d")).alias("next_id")
    )
    links = consumed.unionByName(produced).where(F.col("node_id").isNotNull() & F.col("next_id").isNotNull()).distinct()
    datasets = run_events.entries(events).select("namespace", "name").distinct()
    origins = datasets.where(F.col("namespace").startswith("confluent://")).select(
        F.lit("").alias("graph_id"),
        F.concat(F.lit("ds" + _SEP), "namespace", F.lit(_SEP), "name").alias("origin_id"),
    )
    found = traverse.bounded_reach(spark, links, origins, 2 * max_jobs)
    reached = found.where(F.col("node_id").startswith("ds" + _SEP))

    def part(c: str, i: int) -> F.Column:
        return F.split(F.col(c), _SEP, 3)[i]

    return reached.select(
        part("origin_id", 1).alias("origin_namespace"),
        part("origin_id", 2).alias("origin_name"),
        part("node_id", 1).alias("namespace"),
        part("node_id", 2).alias("name"),
        (F.col("hops") / 2).cast("int").alias("depth"),
    )


def events_to_graph(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lineage edges rebuilt from the valid run events."""
    return ev.events_to_edges(valid_events(spark, data_dir))


# --- export of saved graphs as run events ---------------------------------------------------


def graph_to_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """One COMPLETE run event per job node of every saved graph."""
    graph = saved_graphs(spark, data_dir)
    return ev.graph_to_events(graph.nodes, graph.edges)


def identity_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """A run event per dataset no job touches, as the output of a synthetic identity job."""
    graph = saved_graphs(spark, data_dir)
    return ev.identity_events(graph.nodes, graph.edges)


def dataset_facets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Linked schemas, source link and partition count of every dataset node."""
    graph = saved_graphs(spark, data_dir)
    return ev.dataset_facets(graph.nodes, graph.edges)


def normalize_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exported events with namespaces a target catalog accepts; the rest dropped."""
    return ev.normalize_events(graph_to_events(spark, data_dir))


def lifecycle_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """START and COMPLETE rows for every exported run that lists a dataset."""
    return ev.lifecycle_events(graph_to_events(spark, data_dir))


def event_views(spark: SparkSession, data_dir: str, namespace_prefix: str = "confluent://") -> DataFrame:
    """Job and identity events of all saved graphs whose job namespace has the prefix."""
    graph = saved_graphs(spark, data_dir)
    jobs = ev.graph_to_events(graph.nodes, graph.edges).select("graph_id", "run_id", "job_namespace", "job_name")
    ids = ev.identity_events(graph.nodes, graph.edges).select("graph_id", "run_id", "job_namespace", "job_name")
    return jobs.unionByName(ids).where(F.col("job_namespace").startswith(namespace_prefix))

"""Jobs that compute what data catalogs publish about each table's lineage."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.context import AS_OF, output_root, path_exists
from tidemark.functions.columns import nonempty
from tidemark.operators import publish
from tidemark.operators.graph import Graph
from tidemark.plans.graphs import ancestors
from tidemark.sources.graph_log import saved_graphs
from tidemark.sources.tables import read_table


def catalog_targets(nodes: DataFrame, catalog_type: str | None = None) -> DataFrame:
    """Catalog table nodes as publication targets."""
    t = nodes.where(F.col("node_type") == "catalog_table")
    if catalog_type is not None:
        t = t.where(F.col("catalog_type") == catalog_type)
    return t.select(
        "graph_id",
        F.col("node_id").alias("target_id"),
        F.col("qualified_name").alias("target_name"),
        "environment_id",
        "cluster_id",
        "catalog_type",
    )


class Publication:
    """The ancestry of every catalog table, computed once and shared by every output."""

    def __init__(self, spark: SparkSession, graph: Graph):
        self.spark = spark
        self.graph = graph
        self.targets = catalog_targets(graph.nodes)
        origins = self.targets.select("graph_id", F.col("target_id").alias("origin_id"))
        self.ancestry = publish.with_ancestor_details(ancestors(spark, graph, origins, 10), graph.nodes)
        self.chain = publish.upstream_chain(self.ancestry)
        self.chains = publish.chain_json(self.chain, self.targets.select("graph_id", "target_id"))

    def unity(self) -> tuple[DataFrame, DataFrame]:
        targets = self.targets.where(F.col("catalog_type") == "UNITY")
        rows = self.ancestry.join(
            targets.select("graph_id", F.col("target_id").alias("origin_id")), ["graph_id", "origin_id"], "left_semi"
        )
        return targets, rows


def _publication(spark: SparkSession, data_dir: str) -> Publication:
    return Publication(spark, saved_graphs(spark, data_dir))


def upstream_chain(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ordered visible upstream hops of every catalog table, within ten hops."""
    return _publication(spark, data_dir).chain


def chain_json(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each table's chain as compact JSON within 3,000 bytes, nearest hops kept."""
    return _publication(spark, data_dir).chains


def chain_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each table's chain as an indented outline, farthest hop first."""
    p = _publication(spark, data_dir)
    return publish.chain_summary(p.chain, p.targets.select("graph_id", "target_id", "target_name"))


def table_properties(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lineage properties of each catalog table with ancestors."""
    p = _publication(spark, data_dir)
    return publish.table_properties(p.ancestry, p.targets, p.chains)


def table_comments(spark: SparkSession, data_dir: str) -> DataFrame:
    """A readable lineage comment per catalog table: outline, environment, sync time, footer."""
    p = _publication(spark, data_dir)
    summary = publish.chain_summary(p.chain, p.targets.select("graph_id", "target_id", "target_name"))
    return summary.join(p.targets, ["graph_id", "target_id"]).select(
        "graph_id",
        "target_id",
        F.concat_ws(
            "\n",
            F.concat(F.lit("Upstream lineage of "), F.col("target_name")),
            F.col("summary"),
            F.concat(F.lit("Environment: "), F.coalesce("environment_id", F.lit("unknown"))),
            F.concat(F.lit("Synced at: "), F.lit(AS_OF), F.lit(" UTC")),
            F.lit("Maintained by the lineage sync; manual edits are replaced."),
        ).alias("comment"),
    )


def ancestry_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per Unity table and ancestor, appended to ``lineage_rows`` on every run."""
    p = _publication(spark, data_dir)
    targets, rows = p.unity()
    # Materialised once: the same rows are appended and returned.
    out = publish.ancestry_rows(rows, targets, p.chains, AS_OF).checkpoint(eager=True)
    out.write.mode("append").parquet(f"{output_root(spark)}/lineage_rows")
    return out


def external_lineage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upstream topics of each Unity table named as external metadata."""
    _, rows = _publication(spark, data_dir).unity()
    return publish.external_lineage(rows)


def topic_assets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every topic with a cluster described as a catalog asset."""
    return publish.topic_assets(saved_graphs(spark, data_dir).nodes)


def catalog_entries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Catalog entries for topics, Flink jobs, connectors, queries and groups, created or updated.

    Entries already registered (the ``catalog_entries`` table of an earlier run) are
    updated; the rest are created. The new entry set replaces the table.
    """
    nodes = saved_graphs(spark, data_dir).nodes
    path = f"{output_root(spark)}/catalog_entries"
    existing = None
    if path_exists(spark, path):
        existing = spark.read.parquet(path).select("entry_id").checkpoint(eager=True)
    entries = publish.catalog_entries(nodes, existing).checkpoint(eager=True)
    entries.write.mode("overwrite").parquet(path)
    return entries


def publish_catalog_lineage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every catalog's publication rows for all tables in one pass over one shared ancestry.

    Writes table properties, table comments, lineage rows, external lineage, topic
    assets and catalog entries under ``publication/`` and returns each output's row count.
    """
    p = _publication(spark, data_dir)
    root = f"{output_root(spark)}/publication"
    unity_targets, unity_rows = p.unity()
    summary = publish.chain_summary(p.chain, p.targets.select("graph_id", "target_id", "target_name"))
    outputs = {
        "table_properties": publish.table_properties(p.ancestry, p.targets, p.chains),
        "table_comments": summary,
        "lineage_rows": publish.ancestry_rows(unity_rows, unity_targets, p.chains, AS_OF),
        "external_lineage": publish.external_lineage(unity_rows),
        "topic_assets": publish.topic_assets(p.graph.nodes),
        "catalog_entries": publish.catalog_entries(p.graph.nodes),
    }
    counts = []
    for name, df in outputs.items():
        df.write.mode("overwrite").parquet(f"{root}/{name}")
        counts.append((name, spark.read.parquet(f"{root}/{name}").count()))
    return spark.createDataFrame(counts, "output string, rows bigint")


def process_links(spark: SparkSession, data_dir: str) -> DataFrame:
    """Processes of the warehouse catalog matched to the jobs of the saved graphs.

    The display name of a streaming job's process is the job's namespace and name.
    """
    name = nonempty("display_name")
    streaming = F.startswith(name, F.lit("confluent://"))
    processes = read_table(spark, data_dir, "process_links").where(F.col("process").isNotNull()).select(
        "process",
        F.when(streaming, F.regexp_replace(name, "^confluent://[^:]*:", "")).otherwise(name).alias("display_name"),
        F.when(streaming, name).otherwise(nonempty("origin_name")).alias("origin_name"),
    )
    return publish.process_links(saved_graphs(spark, data_dir).nodes, processes.distinct())

"""The lineage graph as a pair of DataFrames and its structural operators."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


@dataclass(frozen=True)
class Graph:
    """Merged nodes and live edges, both keyed by ``graph_id``.

    ``nodes``: graph_id, node_id, system, node_type, qualified_name, display_name,
    environment_id, environment_name, cluster_id, cluster_name, catalog_type, url,
    attributes, tags, first_seen, last_seen.
    ``edges``: graph_id, src_id, dst_id, edge_type, confidence, attributes, first_seen,
    last_seen.
    """

    nodes: DataFrame
    edges: DataFrame


def node_keys(nodes: DataFrame) -> DataFrame:
    return nodes.select("graph_id", "node_id")


def resolve_edges(nodes: DataFrame, edges: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split edges into those whose two ends are nodes of the same graph, and rejects.

    Rejects carry ``missing`` = ``src``, ``dst`` or ``both``.
    """
    ids = node_keys(nodes)
    src_ok = ids.select("graph_id", F.col("node_id").alias("src_id"), F.lit(True).alias("_s"))
    dst_ok = ids.select("graph_id", F.col("node_id").alias("dst_id"), F.lit(True).alias("_d"))
    flagged = edges.join(src_ok, ["graph_id", "src_id"], "left").join(
        dst_ok, ["graph_id", "dst_id"], "left"
    )
    kept = flagged.where(F.col("_s") & F.col("_d")).drop("_s", "_d")
    rejects = flagged.where(F.col("_s").isNull() | F.col("_d").isNull()).select(
        *edges.columns,
        F.when(F.col("_s").isNull() & F.col("_d").isNull(), "both")
        .when(F.col("_s").isNull(), "src")
        .otherwise("dst")
        .alias("missing"),
    )
    return kept.select(*edges.columns), rejects


def validate(nodes: DataFrame, edges: DataFrame) -> DataFrame:
    """Structural problems of each graph as ``(graph_id, issue, node_id)``.

    ``orphan``: a node on no edge of its graph (schema nodes are exempt);
    ``dangling_source`` / ``dangling_destination``: an edge end that is not a node.
    """
    ends = edges.select("graph_id", F.col("src_id").alias("node_id")).unionByName(
        edges.select("graph_id", F.col("dst_id").alias("node_id"))
    )
    ids = node_keys(nodes)
    orphans = (
        nodes.where(F.col("node_type").isNull() | (F.col("node_type") != "schema"))
        .select("graph_id", "node_id")
        .join(ends, ["graph_id", "node_id"], "left_anti")
        .select("graph_id", F.lit("orphan").alias("issue"), "node_id")
    )
    bad_src = (
        edges.select("graph_id", F.col("src_id").alias("node_id"))
        .join(ids, ["graph_id", "node_id"], "left_anti")
        .select("graph_id", F.lit("dangling_source").alias("issue"), "node_id")
    )
    bad_dst = (
        edges.select("graph_id", F.col("dst_id").alias("node_id"))
        .join(ids, ["graph_id", "node_id"], "left_anti")
        .select("graph_id", F.lit("dangling_destination").alias("issue"), "node_id")
    )
    return orphans.unionByName(bad_src).unionByName(bad_dst).distinct()


def remove_edges(edges: DataFrame, requests: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Delete edges by full key; other edge types on the same pair stay.

    Returns the remaining edges and one row per request with ``removed`` telling
    whether an edge with exactly that key existed.
    """
    k = ["graph_id", "src_id", "dst_id", "edge_type"]
    # An edge may lack its type or an end, so keys are matched null-safely.
    present = edges.select(*[F.col(c).alias(f"_{c}") for c in k]).distinct().withColumn("_hit", F.lit(True))
    asked = requests.select(*k).distinct()
    report = asked.join(present, [F.col(c).eqNullSafe(F.col(f"_{c}")) for c in k], "left").select(
        *k, F.coalesce("_hit", F.lit(False)).alias("removed")
    )
    gone = asked.select(*[F.col(c).alias(f"_{c}") for c in k])
    remaining = edges.join(gone, [F.col(c).eqNullSafe(F.col(f"_{c}")) for c in k], "left_anti")
    return remaining, report

"""Stored snapshots of merged lineage graphs, brought up to date by later writes alone.

A snapshot keeps the merged nodes, edges and dangling edges, and beside them those writes of the
log that can still decide a merge. New writes are merged with these few instead of the whole log,
and only for the nodes and edges that they name; everything else is carried over. The merge rules
stay in one place (:mod:`tidemark.operators.merge`), so a snapshot always equals a full replay, also
where a write arrives after others that follow it in write order.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.context import RoundCutter, path_exists
from tidemark.operators.graph import Graph, resolve_edges
from tidemark.operators.merge import STICKY_NODE_COLUMNS, merge_edge_writes, merge_node_writes
from tidemark.sources.graph_log import edge_writes, node_writes

NODE_KEY = ["graph_id", "node_id"]
EDGE_KEY = ["graph_id", "src_id", "dst_id", "edge_type"]


def deciding_node_writes(writes: DataFrame) -> DataFrame:
    """The writes of each node that give its merged row something: at most one for every column,
    attribute key and tag, however often the node was written."""
    seq = F.col("seq")
    last_values = [F.max(F.when(F.col(c).isNotNull(), seq)) for c in STICKY_NODE_COLUMNS]
    ends = writes.groupBy(*NODE_KEY).agg(F.array(F.min(seq), F.max(seq), *last_values).alias("seqs"))
    keys = writes.select(*NODE_KEY, "seq", F.explode(F.map_keys("attributes")).alias("key"))
    tags = writes.select(*NODE_KEY, "seq", F.explode("tags").alias("tag"))
    needed = (
        ends.select(*NODE_KEY, F.explode("seqs").alias("seq"))
        .unionByName(keys.groupBy(*NODE_KEY, "key").agg(F.max(seq).alias("seq")).drop("key"))
        .unionByName(tags.groupBy(*NODE_KEY, "tag").agg(F.max(seq).alias("seq")).drop("tag"))
    )
    return writes.join(needed, [*NODE_KEY, "seq"], "left_semi")


def deciding_edge_writes(writes: DataFrame) -> DataFrame:
    """The last removal of each edge and what follows it.

    All later additions stay: a removal that arrives late may lie between any two of them.
    """
    key = F.struct(*EDGE_KEY).alias("_key")  # never null, so keys with a null in them match too
    removal = F.when(F.col("op") == "remove_edge", F.col("seq"))
    removed = writes.select(key, removal.alias("_seq")).groupBy("_key").agg(F.max("_seq").alias("_removed"))
    late = F.col("_removed").isNull() | (F.col("seq") >= F.col("_removed"))
    return writes.select("*", key).join(removed, "_key").where(late).select(*writes.columns)


def _named(rows: DataFrame, keys: DataFrame, columns: list[str], how: str) -> DataFrame:
    """Rows whose key is among ``keys`` (``left_semi``) or isn't (``left_anti``), nulls included."""
    key = F.struct(*columns).alias("_key")
    return rows.select("*", key).join(keys.select(key).distinct(), "_key", how).select(*rows.columns)


def latest_version(spark: SparkSession, folder: str) -> int:
    """Number of the last complete snapshot in a folder, 0 if there is none."""
    if not path_exists(spark, f"{folder}/marks"):
        return 0
    return spark.read.schema("version int, until timestamp").parquet(f"{folder}/marks").agg(F.max("version")).first()[0] or 0


def stored_until(spark: SparkSession, folder: str):
    """Time before which every write is in the snapshot, or None without a snapshot."""
    version = latest_version(spark, folder)
    if not version:
        return None
    marks = spark.read.schema("version int, until timestamp").parquet(f"{folder}/marks")
    return marks.where(F.col("version") == version).first()["until"]


def read_snapshot(spark: SparkSession, folder: str) -> tuple[Graph, DataFrame]:
    """The stored graphs and their dangling edges, as a replay of the whole log would give them."""
    path = f"{folder}/v{latest_version(spark, folder)}"
    nodes, edges = spark.read.parquet(f"{path}/nodes"), spark.read.parquet(f"{path}/edges")
    kept, dangling = resolve_edges(nodes, edges)
    return Graph(nodes, kept), dangling


def refresh_snapshot(changes: DataFrame, folder: str, until: str | None = None) -> DataFrame:
    """Merge the writes that a snapshot lacks and return how many there were per ``graph_id``.

    ``changes`` is the write log, of which only rows with ``written_at`` from the end of the last
    refresh on, and before ``until`` if given, are read. A new version is written beside the last
    one and counts once it is complete, so a refresh that is interrupted changes nothing. Without
    new writes there is no new version.
    """
    spark = changes.sparkSession
    version, since = latest_version(spark, folder), stored_until(spark, folder)
    new = changes
    if since is not None:
        new = new.where(F.col("written_at") >= F.lit(since))
    if until is not None:
        new = new.where(F.col("written_at") < F.to_timestamp(F.lit(until)))
    cutter = RoundCutter(spark)
    new = cutter.pin(new)  # by columns, of which every step reads only its own
    counts = new.groupBy("graph_id").agg(F.count(F.lit(1)).alias("new_writes"))
    newest = new.agg(F.max("written_at") + F.expr("INTERVAL 1 MICROSECOND")).first()[0]
    if newest is None:
        return counts

    fresh = {"node_writes": node_writes(new), "edge_writes": edge_writes(new)}
    keys = {"node_writes": NODE_KEY, "edge_writes": EDGE_KEY}
    merges = {
        "node_writes": ("nodes", deciding_node_writes, merge_node_writes),
        "edge_writes": ("edges", deciding_edge_writes, merge_edge_writes),
    }
    old, path = f"{folder}/v{version}", f"{folder}/v{version + 1}"
    for log, (merged, deciding, merge) in merges.items():
        writes, named = fresh[log], fresh[log].select(*keys[log])
        if version:
            stored = spark.read.parquet(f"{old}/{log}")
            writes = writes.unionByName(_named(stored, named, keys[log], "left_semi"))
        writes = cutter.pin(writes)
        decided, rows = deciding(writes), merge(writes)
        if version:
            decided = decided.unionByName(_named(stored, named, keys[log], "left_anti"))
            rows = rows.unionByName(_named(spark.read.parquet(f"{old}/{merged}"), named, keys[log], "left_anti"))
        # A refresh that was interrupted may have left part of this version.
        decided.write.mode("overwrite").parquet(f"{path}/{log}")
        rows.write.mode("overwrite").parquet(f"{path}/{merged}")
    end = F.to_timestamp(F.lit(until)) if until is not None else F.lit(newest)
    mark = spark.range(1).select(F.lit(version + 1).alias("version"), end.alias("until"))
    mark.write.mode("append").parquet(f"{folder}/marks")
    return counts

"""Upserting node and edge writes into one current row per key.

A write log (or a union of extraction outputs) holds one row per write with a ``seq``
that fixes the write order. The merges below replay that order with ordered
aggregates (``max_by``/``min_by`` on ``seq``), which Spark computes partially on the
map side, so a node rewritten millions of times never gathers in one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemark.functions.columns import ATTR_MAP, empty_if_null_array, empty_if_null_map

# Node columns that keep their last non-null value across writes.
STICKY_NODE_COLUMNS = (
    "environment_id",
    "environment_name",
    "cluster_id",
    "cluster_name",
    "catalog_type",
    "url",
)
# Node columns that always take the last write's value.
LAST_WRITE_NODE_COLUMNS = ("system", "node_type", "qualified_name", "display_name", "last_seen")

NODE_COLUMNS = (
    "node_id",
    "system",
    "node_type",
    "qualified_name",
    "display_name",
    *STICKY_NODE_COLUMNS,
    "attributes",
    "tags",
    "first_seen",
    "last_seen",
)
EDGE_COLUMNS = (
    "src_id",
    "dst_id",
    "edge_type",
    "confidence",
    "attributes",
    "first_seen",
    "last_seen",
)


def merge_node_writes(writes: DataFrame, keys: tuple[str, ...] = ("graph_id",)) -> DataFrame:
    """One current row per ``(*keys, node_id)`` from node writes ordered by ``seq``.

    * attributes: per key, the value of the last write holding that key (a null wins too)
    * tags: sorted distinct union of every write's tags
    * first_seen: the first write's; the sticky columns: the last non-null value
    * everything else: the last write's
    """
    k = [*keys, "node_id"]
    seq = F.col("seq")
    scalars = writes.groupBy(*k).agg(
        F.max_by(F.struct(*LAST_WRITE_NODE_COLUMNS), seq).alias("_last"),
        F.min_by(F.struct("first_seen"), seq).alias("_first"),
        *[
            F.max_by(F.col(c), F.when(F.col(c).isNotNull(), seq)).alias(c)
            for c in STICKY_NODE_COLUMNS
        ],
    )
    attributes = (
        writes.select(*k, "seq", F.explode("attributes").alias("key", "value"))
        .groupBy(*k, "key")
        .agg(F.max_by(F.struct("value"), seq).alias("_v"))
        .groupBy(*k)
        .agg(
            F.map_from_entries(
                F.array_sort(F.collect_list(F.struct("key", F.col("_v.value").alias("value"))))
            ).alias("attributes")
        )
    )
    tags = (
        writes.select(*k, F.explode("tags").alias("tag"))
        .where(F.col("tag").isNotNull())
        .groupBy(*k)
        .agg(F.array_sort(F.collect_set("tag")).alias("tags"))
    )
    return (
        scalars.join(attributes, k, "left")
        .join(tags, k, "left")
        .select(
            *keys,
            "node_id",
            "_last.system",
            "_last.node_type",
            "_last.qualified_name",
            "_last.display_name",
            *STICKY_NODE_COLUMNS,
            empty_if_null_map("attributes").alias("attributes"),
            empty_if_null_array("tags").alias("tags"),
            "_first.first_seen",
            "_last.last_seen",
        )
    )


def merge_edge_writes(writes: DataFrame, keys: tuple[str, ...] = ("graph_id",)) -> DataFrame:
    """One row per live edge ``(*keys, src_id, dst_id, edge_type)``.

    ``writes`` carries ``op`` = ``add_edge`` or ``remove_edge``. An edge is live when
    its last write is an add; confidence, attributes and last_seen come from the last
    add, first_seen from the first add after the last removal.
    """
    k = [*keys, "src_id", "dst_id", "edge_type"]
    seq = F.col("seq")
    is_add = F.col("op") == "add_edge"
    # An edge may lack its type or an end. As one value, which is never null, its key still matches.
    writes = writes.withColumn("_key", F.struct(*k))
    state = (
        writes.groupBy("_key")
        .agg(
            F.max(F.when(~is_add, seq)).alias("_last_remove"),
            F.max(F.when(is_add, seq)).alias("_last_add"),
            F.max_by(
                F.struct("confidence", "attributes", "last_seen"), F.when(is_add, seq)
            ).alias("_add"),
        )
        .where(F.col("_last_add").isNotNull() & (F.col("_last_remove").isNull() | (F.col("_last_add") > F.col("_last_remove"))))
    )
    first = (
        writes.where(is_add)
        .select("_key", "seq", "first_seen")
        .join(state.select("_key", "_last_remove"), "_key")
        .where(F.col("_last_remove").isNull() | (seq > F.col("_last_remove")))
        .groupBy("_key")
        .agg(F.min_by(F.struct("first_seen"), seq).alias("_first"))
    )
    # Every live edge has a first write. With an outer join, who needs only the keys doesn't look for it.
    return state.join(first, "_key", "left").select(
        *[F.col("_key")[c].alias(c) for c in k],
        "_add.confidence",
        empty_if_null_map(F.col("_add.attributes")).alias("attributes"),
        "_first.first_seen",
        "_add.last_seen",
    )


def node_writes_from(df: DataFrame) -> DataFrame:
    """Fill missing optional node columns with typed nulls so write sets union by name."""
    types = {
        "attributes": ATTR_MAP,
        "tags": "array<string>",
        "first_seen": "timestamp",
        "last_seen": "timestamp",
    }
    cols = []
    for c in NODE_COLUMNS:
        if c in df.columns:
            cols.append(F.col(c))
        else:
            cols.append(F.lit(None).cast(types.get(c, "string")).alias(c))
    extra = [c for c in df.columns if c not in NODE_COLUMNS]
    return df.select(*extra, *cols)

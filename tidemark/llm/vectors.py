"""Near-duplicate embeddings: exact threshold pairs by dual traversal of cover trees.

Vectors of unit length are put under the nearest of a few top nodes. Each pair of top nodes is
one piece of work, unless their covering radii show that no pair below can be near enough. Within
a piece, nested levels with halving radii are built below both nodes and traversed together;
node pairs too far apart are pruned with all that they cover, and small ones compared directly.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import BinaryType

from tidemark.context import checkpoint_dir
from tidemark.llm.components import connected_components

MIN_COSINE = 0.9
NODE_VECTORS = 4096
LEAF_VECTORS = 512
MAX_TOP_NODES = 4096
_SLACK = 1e-9


class Node:
    """Rows of a matrix within ``radius`` of ``center``; children have at most half the radius."""

    def __init__(self, points: np.ndarray, rows: np.ndarray):
        self.rows = rows
        self.center = points[rows].mean(0)
        self.radius = float(np.sqrt(((points[rows] - self.center) ** 2).sum(1).max()))
        self.children: list[Node] | None = None

    def split(self, points: np.ndarray) -> list[Node]:
        """Cover the rows with nodes of half the radius, each around the first row left."""
        if self.children is None:
            self.children, left = [], self.rows
            while len(left):
                near = ((points[left] - points[left[0]]) ** 2).sum(1) <= (self.radius / 2) ** 2
                # Scattered rows would make levels of single rows; rows that differ by rounding
                # only are all near each other at any radius. Both are cut into blocks.
                if near.sum() * 8 < LEAF_VECTORS or near.sum() == len(self.rows):
                    half = np.array_split(left, -(-len(left) // LEAF_VECTORS))
                    self.children += [Node(points, rows) for rows in half]
                    break
                self.children.append(Node(points, left[near]))
                left = left[~near]
        return self.children


def near_blocks(
    a: np.ndarray, b: np.ndarray, same: bool, min_cosine: float
) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Blocks (rows of a, rows of b, matrix of near pairs) that hold every near pair once.

    With ``same``, a and b are one set; its pairs are then found in both orders or on a square
    block, and a row is near itself.
    """
    reach = np.sqrt(2 - 2 * min_cosine) + _SLACK
    stack = [(Node(a, np.arange(len(a))), Node(b, np.arange(len(b))))]
    if same:
        stack = [(stack[0][0], stack[0][0])]
    while stack:
        x, y = stack.pop()
        if np.sqrt(((x.center - y.center) ** 2).sum()) > x.radius + y.radius + reach:
            continue
        if len(x.rows) <= LEAF_VECTORS and len(y.rows) <= LEAF_VECTORS:
            near = a[x.rows] @ b[y.rows].T >= min_cosine
            if near.any():
                yield x.rows, y.rows, near
        elif len(x.rows) >= len(y.rows):
            stack += [(child, y) for child in x.split(a)]
        else:
            stack += [(x, child) for child in y.split(b)]


class Groups:
    """Joins rows that are linked, and keeps one link to each row's group instead of all."""

    def __init__(self, n: int):
        self.of = np.arange(n)

    def join(self, rows: np.ndarray) -> None:
        own = np.unique(self.of[rows])
        if len(own) > 1:
            self.of[np.isin(self.of, own[1:])] = own[0]


def _compare(left: pd.DataFrame, right: pd.DataFrame | None, min_cosine: float) -> pd.DataFrame:
    """Links of each vector to the other side, weighted by copies, and one link into its group."""
    same = right is None
    frame = left if same else pd.concat([left, right], ignore_index=True)
    points = np.stack([np.frombuffer(v, np.float64) for v in frame["unit"]])
    ids, copies = frame["id"].to_numpy(np.int64), frame["copies"].to_numpy(np.int64)
    shift = 0 if same else len(left)
    links, groups = np.zeros(len(frame), np.int64), Groups(len(frame))
    for rows, others, near in near_blocks(points[: len(left)], points[shift:], same, min_cosine):
        others = others + shift
        links[rows] += near @ copies[others]
        if not same:
            links[others] += copies[rows] @ near
        for k in np.flatnonzero(near.any(1)):
            groups.join(np.append(others[near[k]], rows[k]))
    if same:
        links -= copies  # itself and its copies are counted once, by the caller
    hit = np.flatnonzero(links > 0)
    return pd.DataFrame({"a": ids[hit], "b": ids[groups.of[hit]], "links": links[hit]})


@F.arrow_udf(BinaryType())
def _unit(vectors: pa.Array) -> pa.Array:
    """Bytes of each vector scaled to length one in double precision; null if it has no direction."""
    out = []
    for vector in vectors:
        x = np.array(vector.values.to_numpy(zero_copy_only=False) if vector.is_valid else [], np.float64)
        top = np.abs(x).max() if len(x) else 0.0
        if not np.isfinite(top) or top == 0:  # a null reads as NaN, which max passes on
            out.append(None)
            continue
        x = x / top + 0.0  # keeps squares finite and makes -0 and 0 equal
        out.append((x / np.sqrt((x * x).sum())).tobytes())
    return pa.array(out, pa.binary())


def near_vectors(
    vectors: DataFrame, min_cosine: float = MIN_COSINE, node_vectors: int = NODE_VECTORS
) -> DataFrame:
    """Return ``vec_id``, ``n_links`` and ``component_id``, one row per row of ``vectors``.

    ``vectors`` has ``vec_id`` (long) and ``embedding`` (array of numbers). Two vectors are linked
    if their cosine in double precision is at least ``min_cosine``. ``n_links`` counts the other
    vectors linked directly, ``component_id`` is the smallest id reachable by links.

    * Vectors that are null, empty or zero, or hold a null, a NaN or an infinity, link with
      nothing, and vectors of different length never link. They are components of their own.
    * Rows without an id link with nothing; their component is null.
    * Equal vectors are linked and compared with others once, however many there are.
    * Rows that repeat an id count as different vectors.
    """
    spark = vectors.sparkSession
    checkpoint_dir(spark)
    rows = vectors.select("vec_id", F.when(F.col("vec_id").isNotNull(), _unit("embedding")).alias("unit"))
    classes = (
        rows.where(F.col("unit").isNotNull())
        .groupBy("unit")
        .agg(F.min("vec_id").alias("id"), F.count(F.lit(1)).alias("copies"))
        .withColumn("length", (F.octet_length("unit") / 8).cast("int"))
        .checkpoint()
    )
    pieces = _pieces(classes, min_cosine, node_vectors)

    def compare(key: tuple, frame: pd.DataFrame) -> pd.DataFrame:
        first = frame[frame["side"] == 0]
        return _compare(first, None if key[0] == key[1] else frame[frame["side"] == 1], min_cosine)

    found = pieces.groupBy("x", "y").applyInPandas(compare, "a long, b long, links long").checkpoint()
    components = connected_components(found.select("a", "b"))
    links = found.groupBy(F.col("a").alias("id")).agg(F.sum("links").alias("links"))
    # Two classes may share an id only if the input repeats it, so the vector is part of the key.
    told = classes.join(links, "id", "left").join(components, "id", "left").select(
        F.col("unit").alias("_unit"),
        (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"),
        F.coalesce("component", "id").alias("component_id"),
    )
    return rows.join(told, F.col("unit") == F.col("_unit"), "left").select(
        "vec_id",
        F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"),
        F.coalesce("component_id", "vec_id").alias("component_id"),
    )


def _pieces(classes: DataFrame, min_cosine: float, node_vectors: int) -> DataFrame:
    """Rows of every pair of top nodes that may hold near pairs: ``x``, ``y``, ``side`` and the vector.

    Centres are a sample by hash, at most ``MAX_TOP_NODES``. A node with many vectors is divided
    by hash; its parts share its centre and radius.
    """
    n = classes.count()
    wanted = min(MAX_TOP_NODES, -(-n // node_vectors))
    picked = classes.orderBy(F.xxhash64("id"), "id").limit(wanted).select("unit").collect()
    centers: dict[int, np.ndarray] = {}
    for length in {len(r["unit"]) // 8 for r in picked}:
        same = [np.frombuffer(r["unit"], np.float64) for r in picked if len(r["unit"]) == 8 * length]
        centers[length] = np.stack(same)

    def place(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for length, part in batch.groupby("length"):
                points = np.stack([np.frombuffer(v, np.float64) for v in part["unit"]])
                own = centers.get(length, np.zeros((1, length)))
                apart = np.sqrt(np.maximum(0, (points**2).sum(1)[:, None] + (own**2).sum(1) - 2 * points @ own.T))
                nearest = apart.argmin(1)
                yield pd.DataFrame(
                    {
                        "id": part["id"].to_numpy(),
                        "copies": part["copies"].to_numpy(),
                        "unit": part["unit"].to_numpy(),
                        "length": length,
                        "top": nearest,
                        "apart": apart[np.arange(len(points)), nearest],
                    }
                )

    placed = classes.mapInPandas(
        place, "id long, copies long, unit binary, length int, top int, apart double"
    ).checkpoint()
    nodes = placed.groupBy("length", "top").agg(F.count(F.lit(1)).alias("n"), F.max("apart").alias("radius")).collect()
    reach = float(np.sqrt(2 - 2 * min_cosine)) + 1e-6
    parts: list[tuple[int, int, int, int]] = []  # number, length, top, part
    for node in sorted(nodes, key=lambda r: (r["length"], r["top"])):
        for part in range(-(-node["n"] // node_vectors)):
            parts.append((len(parts), node["length"], node["top"], part))
    radius = {(r["length"], r["top"]): r["radius"] for r in nodes}
    visits = []
    for i, length, top, part in parts:
        partners = []
        for j, other, far, _ in parts:
            if other != length:
                continue
            own = centers.get(length, np.zeros((1, length)))
            apart = float(np.sqrt(((own[top] - own[far]) ** 2).sum()))
            if i == j or apart <= radius[length, top] + radius[length, far] + reach:
                partners.append((min(i, j), max(i, j), int(i > j)))
        visits.append((length, top, part, partners))
    spark = classes.sparkSession
    # At most a few thousand nodes, so the list of visits goes to every executor.
    listed = spark.createDataFrame(
        visits, "length int, top int, part int, visits array<struct<x: int, y: int, side: int>>"
    )
    number = F.create_map(*[x for r in nodes for x in (F.lit(f"{r['length']}/{r['top']}"), F.lit(-(-r["n"] // node_vectors)))]) if nodes else F.create_map(F.lit(""), F.lit(1))
    part = F.pmod(F.xxhash64("unit"), number[F.concat_ws("/", "length", "top")]).cast("int")
    return (
        placed.withColumn("part", part)
        .join(F.broadcast(listed), ["length", "top", "part"])
        .select("id", "copies", "unit", F.explode("visits").alias("v"))
        .select("id", "copies", "unit", "v.x", "v.y", "v.side")
    )


def embedding_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Links and component of every embedding, and whether it is the one to keep."""
    found = near_vectors(spark.read.parquet(f"{data_dir}/embeddings.parquet").select("vec_id", "embedding"))
    return found.withColumn("kept", F.col("vec_id").eqNullSafe(F.col("component_id")))

"""Near-duplicate texts with SetSketch registers.

A text is the set of its word shingles. Its sketch holds exponentially spaced, truncated minima:
two sketches agree in a register about as often as the sets overlap, and the sketch of a union is
the register-wise maximum. Bands of registers propose candidates, the joint likelihood of two
sketches estimates their overlap, and full sets confirm every link.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.context import checkpoint_dir
from tidemark.llm.components import connected_components
from tidemark.llm.tables import roughly_among
from tidemark.llm.words import mix, row_slices, shingles, word_hashes

SHINGLE_WORDS = 5
MIN_PERCENT = 80
# Two sets that overlap by 0.8 miss each other in all bands with a probability of 3 in a million.
BANDS, BAND_REGISTERS = 32, 5
REGISTERS = BANDS * BAND_REGISTERS
# A pair is dropped unconfirmed if its estimate is below this: four standard errors under 0.8.
MIN_ESTIMATE = 0.67
PIECE_SHINGLES = 1 << 20

_SPACING, _RATE, _TOP = 1.001, 20.0, (1 << 16) - 2
_FACTORS = (mix(np.arange(1, REGISTERS + 1, dtype=np.uint64)) >> np.uint64(32)).astype(np.uint32) | np.uint32(1)
_SHIFTS = mix(np.arange(1001, 1001 + REGISTERS, dtype=np.uint64)).astype(np.uint32)
_CHUNK = 512
_LOOKED_UP = 1 << 16


def sketch(items: np.ndarray) -> np.ndarray:
    """SetSketch registers of a set of well-mixed 64-bit hashes."""
    low = np.full(REGISTERS, np.iinfo(np.uint32).max, np.uint32)
    short = (items >> np.uint64(32)).astype(np.uint32)
    for at in range(0, len(short), _CHUNK):
        np.minimum(low, (short[at : at + _CHUNK, None] * _FACTORS + _SHIFTS).min(0), out=low)
    least = -np.log1p(-(low.astype(np.float64) + 0.5) / 2.0**32) / _RATE
    return np.clip(np.floor(1 - np.log(least) / np.log(_SPACING)), 0, _TOP + 1).astype(np.uint16)


def band_keys(registers: np.ndarray) -> np.ndarray:
    """One 64-bit key for each band of registers."""
    parts = registers.reshape(BANDS, BAND_REGISTERS).astype(np.uint64)
    key = np.arange(1, BANDS + 1, dtype=np.uint64)
    for k in range(BAND_REGISTERS):
        key = mix(key * np.uint64(0x9E3779B97F4A7C15) + parts[:, k])
    return key.view(np.int64)


def estimate_overlap(a: np.ndarray, b: np.ndarray, size_a: np.ndarray, size_b: np.ndarray) -> np.ndarray:
    """Most likely Jaccard similarity of pairs of sketches (rows of a and b) of sets of known size.

    With registers this closely spaced, the counts of greater, smaller and equal registers have
    a likelihood whose maximum is the smaller root of a quadratic equation.
    """
    greater, smaller = (a > b).sum(1), (a < b).sum(1)
    equal = REGISTERS - greater - smaller
    u = size_a / (size_a + size_b)
    v = 1 - u
    middle = equal * (u * u + v * v) + greater * v * v + smaller * u * u
    root = np.sqrt(np.maximum(0, middle * middle - 4 * REGISTERS * equal * (u * v) ** 2))
    return np.minimum((middle - root) / (2 * REGISTERS * u * v), np.minimum(u / v, v / u))


def _sets(texts: pa.Array, size: int):
    for some in row_slices(texts):
        hashes, bounds = word_hashes(some)
        for a, b in zip(bounds, bounds[1:]):
            yield shingles(hashes[a:b], size)


def _node(items: np.ndarray) -> int:
    """A hash of the whole set, which equal sets share."""
    return int(mix(np.array([mix(items).sum(dtype=np.uint64) + np.uint64(len(items))])).view(np.int64)[0])


def _sketched(text: Column, size: int) -> Column:
    @F.arrow_udf("struct<n: long, node: long, registers: binary, bands: array<long>>")
    def make(texts: pa.Array) -> pa.Array:
        n, node, registers, bands = [], [], [], []
        for items in _sets(texts, size):
            own = sketch(items) if len(items) else None
            n.append(len(items))
            node.append(_node(items))
            registers.append(own.tobytes() if len(items) else None)
            bands.append(band_keys(own) if len(items) else None)
        return pa.StructArray.from_arrays(
            [
                pa.array(n, pa.int64()),
                pa.array(node, pa.int64()),
                pa.array(registers, pa.binary()),
                pa.array(bands, pa.list_(pa.int64())),
            ],
            ["n", "node", "registers", "bands"],
        )

    return make(text)


def _set_of(text: Column, node: Column, size: int) -> Column:
    """The set of a text, or null if it isn't the one that ``node`` stands for."""

    @F.arrow_udf("binary")
    def make(texts: pa.Array, nodes: pa.Array) -> pa.Array:
        pairs = zip(_sets(texts, size), nodes.to_pylist())
        return pa.array([items.tobytes() if _node(items) == node else None for items, node in pairs], pa.binary())

    # If it were deterministic, filtering by the sets would make them twice, in workers of their own.
    return make.asNondeterministic()(text, node)


def _common(a: Column, b: Column) -> Column:
    @F.arrow_udf("long")
    def count(left: pa.Array, right: pa.Array) -> pa.Array:
        both = (
            len(np.intersect1d(np.frombuffer(x.as_py(), np.uint64), np.frombuffer(y.as_py(), np.uint64), True))
            for x, y in zip(left, right)
        )
        return pa.array(list(both), pa.int64())

    return count(a, b)


def _estimate(a: Column, b: Column, size_a: Column, size_b: Column) -> Column:
    @F.arrow_udf("double")
    def likeliest(left: pa.Array, right: pa.Array, n_left: pa.Array, n_right: pa.Array) -> pa.Array:
        one, other = (np.stack([np.frombuffer(r.as_py(), np.uint16) for r in side]) for side in (left, right))
        return pa.array(estimate_overlap(one, other, n_left.to_numpy(), n_right.to_numpy()))

    return likeliest(a, b, size_a, size_b)


def _link_groups(frame: pd.DataFrame, min_percent: int) -> pd.DataFrame:
    """Confirmed links between the groups of one bucket, one at most for any two groups.

    Rows of one group are connected already. All others are compared, apart from pairs inside
    the largest group, first by sketches and then by full sets.
    """
    sizes, nodes = frame["n"].to_numpy(), frame["node"].to_numpy()
    registers = np.stack([np.frombuffer(r, np.uint16) for r in frame["registers"]])
    # Numbers of half the size stand for the shingles; the sets themselves are let go before comparing.
    items = np.concatenate([np.frombuffer(s, np.uint64) for s in frame.pop("items")])
    known = np.unique(items)
    number = np.empty(len(items), np.int32)
    for at in range(0, len(items), _LOOKED_UP):
        number[at : at + _LOOKED_UP] = np.searchsorted(known, items[at : at + _LOOKED_UP])
    del items
    ends = np.cumsum(sizes)
    starts = ends - sizes
    _, group = np.unique(frame["label"].to_numpy(), return_inverse=True)
    largest = group == np.bincount(group).argmax()
    own = np.zeros(len(known), bool)
    links = []
    for i in np.flatnonzero(~largest):
        # Pairs outside the largest group meet once; sets of too different a size cannot be linked.
        meets = largest.copy()
        meets[i + 1 :] = True
        fits = 100 * np.minimum(sizes, sizes[i]) >= min_percent * np.maximum(sizes, sizes[i])
        others = np.flatnonzero(meets & fits & (group != group[i]))
        sure = estimate_overlap(registers[i][None], registers[others], sizes[i], sizes[others])
        others = others[sure >= MIN_ESTIMATE]
        if len(others):
            own[number[starts[i] : ends[i]]] = True
            common = np.array([np.count_nonzero(own[number[starts[j] : ends[j]]]) for j in others])
            own[number[starts[i] : ends[i]]] = False
            others = others[100 * common >= min_percent * (sizes[i] + sizes[others] - common)]
            for g, first in zip(*np.unique(group[others], return_index=True)):
                links.append((nodes[i], nodes[others[first]]))
                group[group == g] = group[i]
    return pd.DataFrame(links, columns=["a", "b"], dtype=np.int64)


def near_texts(docs: DataFrame, shingle_words: int = SHINGLE_WORDS, min_percent: int = MIN_PERCENT) -> DataFrame:
    """Return ``doc_id``, ``n_shingles``, ``node`` and ``component_id``, one row per row of ``docs``.

    Texts are linked if their sets of ``shingle_words``-word shingles (A-Z lower-cased) have
    ``min_percent`` of their union in common. ``component_id`` is the smallest ``doc_id`` reachable
    by links. ``node`` is a 64-bit hash of the set, which equal sets share.

    * A text with fewer words is one shingle; null, empty and blank texts have none and link
      with nothing.
    * Rows without a ``doc_id`` link with nothing; their component is null.
    * Equal sets are compared with others once, however many texts have them.
    """
    checkpoint_dir(docs.sparkSession)
    docs = docs.select("doc_id", "text")
    sketched = docs.select("doc_id", _sketched(F.col("text"), shingle_words).alias("s")).select("doc_id", "s.*")
    sketched = sketched.checkpoint()
    linked = (F.col("n") > 0) & F.col("doc_id").isNotNull()
    distinct = sketched.where(linked).groupBy("node").agg(F.min("doc_id").alias("id")).checkpoint()
    # One document stands for each set; where rows repeat, any of them will do.
    owners = sketched.join(distinct.select("node", F.col("id").alias("doc_id")), ["node", "doc_id"])
    bands = owners.select("node", F.explode("bands").alias("key")).distinct()
    hubs = (
        bands.groupBy("key")
        .agg(F.count(F.lit(1)).alias("members"), F.min_by("node", F.xxhash64("node")).alias("hub"))
        .where("members > 1")
    )
    buckets = bands.join(hubs.select("key", "hub"), "key").checkpoint()

    # First every set is compared with the bucket leader that it meets most often, if their sketches
    # make a link likely. Only then do whole sets move, and each of them once.
    details = owners.select("node", "doc_id", "n", "registers").dropDuplicates(["node"])
    meetings = buckets.where("node <> hub").groupBy("node", "hub").agg(F.count(F.lit(1)).alias("times"))
    leaders = meetings.groupBy("node").agg(F.max_by("hub", F.struct("times", "hub")).alias("hub"))
    likely = (
        leaders.join(details.select("node", F.col("n").alias("n_a"), F.col("registers").alias("r_a")), "node")
        .join(details.select(F.col("node").alias("hub"), F.col("n").alias("n_b"), F.col("registers").alias("r_b")), "hub")
        .where(100 * F.least("n_a", "n_b") >= min_percent * F.greatest("n_a", "n_b"))
        .where(_estimate(F.col("r_a"), F.col("r_b"), F.col("n_a"), F.col("n_b")) >= MIN_ESTIMATE)
        .select("node", "hub")
    )
    wanted = buckets.select("node").distinct().join(details, "node").join(likely, "node", "left").checkpoint()
    # Rows that repeat an id may differ in text, so each set is checked to be the one wanted.
    sets = (
        roughly_among(docs, "doc_id", wanted.select("doc_id"))  # most texts needn't move
        .join(wanted, "doc_id")
        .select("doc_id", "node", "hub", "n", "registers", _set_of(F.col("text"), F.col("node"), shingle_words).alias("items"))
        .where(F.col("items").isNotNull())
        .dropDuplicates(["doc_id", "node"])
        .drop("doc_id")
        .checkpoint()
    )
    one = sets.where(F.col("hub").isNotNull()).select(
        F.col("node").alias("a"), F.col("hub").alias("b"), F.col("n").alias("n_a"), F.col("items").alias("items_a")
    )
    other = sets.join(likely.select(F.col("hub").alias("node")).distinct(), "node", "left_semi")
    other = other.select(F.col("node").alias("b"), F.col("n").alias("n_b"), F.col("items").alias("items_b"))
    compared = one.join(other, "b").select(
        "a", "b", "n_a", "n_b", _common(F.col("items_a"), F.col("items_b")).alias("common")
    )
    links = compared.where(100 * F.col("common") >= min_percent * (F.col("n_a") + F.col("n_b") - F.col("common")))
    links = links.select("a", "b").checkpoint()

    # Then whatever shares a bucket without being connected yet.
    labels = connected_components(links).select(F.col("id").alias("node"), F.col("component").alias("label"))
    labelled = buckets.join(labels, "node", "left").select("key", "node", F.coalesce("label", "node").alias("label"))
    labelled = labelled.join(details.select("node", "n"), "node")
    open_ = (
        labelled.groupBy("key")
        .agg(F.min("label").alias("low"), F.max("label").alias("high"), F.sum("n").alias("total"))
        .where("low <> high")
        .select("key", F.ceil(F.col("total") / PIECE_SHINGLES).cast("int").alias("parts"))
    )
    # Large buckets are divided, and every two parts meet in a task of their own.
    part = F.pmod(F.xxhash64("node"), F.col("parts")).cast("int")
    meets = F.transform(
        F.sequence(F.lit(0), F.col("parts") - 1), lambda k: F.struct(F.least(k, part).alias("x"), F.greatest(k, part).alias("y"))
    )
    pieces = (
        labelled.drop("n").join(open_, "key")
        .select("key", "node", "label", F.explode(meets).alias("m"))
        .select("key", "node", "label", "m.x", "m.y")
        .join(sets.drop("hub"), "node")
    )
    more = pieces.groupBy("key", "x", "y").applyInPandas(lambda f: _link_groups(f, min_percent), "a long, b long")
    components = connected_components(links.union(more.distinct()))

    rooted = distinct.join(components.select(F.col("id").alias("node"), "component"), "node", "left")
    rooted = rooted.select("node", "id", F.coalesce("component", "node").alias("component"))
    first = rooted.groupBy("component").agg(F.min("id").alias("component_id"))
    told = rooted.join(first, "component").select("node", "component_id")
    alone = sketched.where(~linked).select("doc_id", "n", "node", F.col("doc_id").alias("component_id"))
    return (
        sketched.where(linked).select("doc_id", "n", "node").join(told, "node")
        .select("doc_id", "n", "node", "component_id").union(alone).withColumnRenamed("n", "n_shingles")
    )


def document_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Component of every document by pairs of words, and whether it is the one to keep."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet").select("doc_id", "text")
    found = near_texts(docs, shingle_words=2)
    return found.select("doc_id", "n_shingles", "component_id", F.col("doc_id").eqNullSafe(F.col("component_id")).alias("kept"))

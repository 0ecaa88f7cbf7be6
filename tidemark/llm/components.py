"""Connected components of links between ids, without gathering any of them in one place."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemark.context import checkpoint_dir

ROWS_PER_TASK = 500_000


def _smallest(pairs: DataFrame) -> DataFrame:
    return pairs.groupBy("a").agg(F.min("b").alias("least"))


def connected_components(links: DataFrame) -> DataFrame:
    """Return ``id`` and ``component``, the smallest id reachable, for every id that has a link.

    ``links`` has two long columns ``a`` and ``b``; links have no direction, and may repeat.
    Rounds alternate two steps until nothing changes: every id hands its smallest neighbour to
    its larger ones, then to its smaller ones. The number of rounds grows with the logarithm of
    the longest path. A hub's neighbours are joined with one row, never listed.
    """
    checkpoint_dir(links.sparkSession)
    edges = links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).where("a > b").distinct()
    edges = edges.checkpoint()  # the links may be costly to find, and every round reads them
    # Links are far fewer than what they came from; a few tasks are enough for most graphs.
    tasks = edges.count() // ROWS_PER_TASK + 1
    edges = edges.coalesce(tasks)
    before = None
    while True:
        both = edges.union(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        least = _smallest(both).select("a", F.least("a", "least").alias("least"))
        larger = both.join(least, "a").where("b > a").select(F.col("b").alias("a"), F.col("least").alias("b"))
        larger = larger.where("a > b").coalesce(tasks)
        least = _smallest(larger)
        smaller = larger.join(least, "a").select(F.col("b").alias("a"), F.col("least").alias("b")).where("a > b")
        edges = smaller.union(least.select("a", F.col("least").alias("b"))).coalesce(tasks)
        edges = edges.distinct().coalesce(tasks).checkpoint()
        state = edges.agg(F.count(F.lit(1)), F.expr("bit_xor(xxhash64(a, b))"), F.sum(F.col("b").cast("double"))).first()
        if state == before:
            break
        before = state
    roots = edges.select(F.col("b").alias("id"), F.col("b").alias("component")).distinct()
    return edges.select(F.col("a").alias("id"), F.col("b").alias("component")).union(roots)

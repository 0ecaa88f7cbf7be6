"""Mixing sources to target weights with Sainte-Lague apportionment.

The mix is made of blocks of equally many words. Blocks go to sources by highest quotients,
then within a source to its shards, which gives every shard a whole number of blocks. A shard's
documents lie in seeded order, and its blocks are taken from the front, round after round.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidemark.context import checkpoint_dir
from tidemark.llm.words import row_slices, word_counts

BLOCK_WORDS = 32
SHARD_WORDS = 1 << 20
MAX_REPEATS = 3
WEIGHTS = (1.0, 2.0, 3.0)
SEED = 17


def count_words(text: Column) -> Column:
    """Number of runs of characters other than space and the controls 0x09 to 0x0D."""

    @F.arrow_udf("long")
    def count(texts: pa.Array) -> pa.Array:
        counts = [word_counts(some) for some in row_slices(texts)]
        return pa.array(np.concatenate([np.zeros(0, np.int64), *counts]), pa.int64())

    return count(text)


def apportion(parties: DataFrame, group: list[str], party: str) -> DataFrame:
    """Give each group's ``seats`` to its parties by the highest quotients votes / (2k - 1).

    ``parties`` has the columns of ``group``, ``party``, ``votes`` and ``seats`` (the same
    throughout a group) and comes back with ``quota``. Ties go to the smaller party, null last.
    Seats that every party is sure of follow from a divisor on the safe side; only the last few,
    about two for each party, are ranked, so the cost doesn't depend on the number of seats.
    """
    whole = Window.partitionBy(*group)
    total, n = F.sum("votes").over(whole), F.count(F.lit(1)).over(whole)
    share = F.when(total > 0, F.col("votes") / total).otherwise(0.0)
    sure = F.greatest(F.floor(share * (F.col("seats") - n / 2) + 0.5 - 1e-9), F.lit(0))
    most = F.greatest(F.ceil(share * (F.col("seats") + n / 2) + 0.5), F.lit(0))
    bounds = parties.withColumns({"sure": sure.cast("long"), "most": most.cast("long")})
    left = F.col("seats") - F.sum("sure").over(whole)
    seats = bounds.withColumn("left", left).where(F.col("votes") > 0)
    ranked = seats.select(
        *group, party, "left", "votes", F.explode(F.sequence(F.col("sure") + 1, F.col("most") + 1)).alias("k")
    ).withColumn(
        "rank",
        F.row_number().over(
            whole.orderBy(F.desc(F.col("votes") / (2 * F.col("k") - 1)), F.asc_nulls_last(party), "k")
        ),
    )
    won = ranked.where(F.col("rank") <= F.col("left")).groupBy(*group, party).agg(F.count(F.lit(1)).alias("won"))
    keys = [*group, party]
    won = won.select(*[F.col(c).alias(f"_{c}") for c in keys], "won")
    same = [F.col(c).eqNullSafe(F.col(f"_{c}")) for c in keys]
    quota = (F.col("sure") + F.coalesce("won", F.lit(0))).alias("quota")
    return bounds.join(won, same, "left").select(*parties.columns, quota)


def source_targets(sizes: DataFrame, weights: tuple[float, ...], max_repeats: int) -> DataFrame:
    """Share all words among sources by weight, none above ``max_repeats`` times its own size.

    ``sizes`` has one row per ``source`` with its ``source_size``. Sources in code point order,
    null last, take the weights in turn. What a full source cannot take is shared among the rest
    by weight: sources sorted by how soon they are full give the common level in one pass.
    """
    turn = (F.row_number().over(Window.orderBy(F.asc_nulls_last("source"))) - 1) % len(weights)
    cap = F.col("source_size") * F.lit(float(max_repeats))
    listed = sizes.withColumn("weight", F.get(F.array(*[F.lit(float(w)) for w in weights]), turn.cast("int")))
    soonest = Window.orderBy(cap / F.col("weight"), F.asc_nulls_last("source"))
    everything = Window.partitionBy()
    before = F.coalesce(F.sum(cap).over(soonest.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0.0))
    rest = F.sum("weight").over(soonest.rowsBetween(Window.currentRow, Window.unboundedFollowing))
    listed = listed.withColumn("level", (F.sum("source_size").over(everything) - before) / rest)
    level = F.max(F.when(cap > F.col("weight") * F.col("level"), F.col("level"))).over(everything)
    target = F.least(cap, F.coalesce(F.col("weight") * level, cap))
    return listed.select("source", "source_size", target.alias("target"))


def mix_sources(
    docs: DataFrame,
    weights: tuple[float, ...] = WEIGHTS,
    max_repeats: int = MAX_REPEATS,
    block_words: int = BLOCK_WORDS,
    shard_words: int = SHARD_WORDS,
    seed: int = SEED,
) -> DataFrame:
    """How many words of each document the mix takes, repeats counted.

    Returns ``doc_id``, ``size``, ``source``, ``source_size``, ``target`` and ``taken``, one row
    per input row. A document is taken whole up to ``max_repeats`` times; where a shard's last
    block ends inside a document, the mix takes that document's first words once more.

    * Null and empty texts have no words and none are taken.
    * A null ``source`` is a source of its own, which comes last.
    * Repeated rows are taken one after the other; reruns take the same words.
    * An empty table gives an empty result.
    """
    checkpoint_dir(docs.sparkSession)
    # The texts are read once; what follows works on a few numbers for each document.
    sized = docs.select("doc_id", "source", count_words(F.col("text")).alias("size")).checkpoint()
    sources = source_targets(sized.groupBy("source").agg(F.sum("size").alias("source_size")), weights, max_repeats)
    blocks = F.round(F.sum("source_size").over(Window.partitionBy()) / block_words).cast("long")
    quotas = apportion(
        sources.withColumns({"votes": F.col("target"), "seats": blocks, "mix": F.lit(1)}), ["mix"], "source"
    ).select(F.col("source").alias("_source"), "source_size", "target", F.col("quota").alias("seats"))
    quotas = quotas.checkpoint()
    draw = F.xxhash64(F.lit(seed), "doc_id", "size")
    shards = F.greatest(F.ceil(F.col("source_size") / shard_words), F.lit(1))
    placed = sized.join(quotas, F.col("source").eqNullSafe(F.col("_source"))).select(
        "doc_id", "size", "source", "source_size", "target", "seats",
        F.pmod(draw, shards).alias("shard"), F.xxhash64(F.lit(seed + 1), "doc_id", "size").alias("draw"),
    )
    shard_sizes = placed.groupBy("source", "seats", "shard").agg(F.sum("size").cast("double").alias("votes"))
    wanted = apportion(shard_sizes, ["source"], "shard").select(
        F.col("source").alias("_source"),
        F.col("shard").alias("_shard"),
        F.col("votes").cast("long").alias("words"),
        F.least(F.col("quota") * block_words, F.col("votes").cast("long") * max_repeats).alias("wanted"),
    )
    order = Window.partitionBy("source", "shard").orderBy("draw", "doc_id", "size")
    running = placed.withColumn("before", F.sum("size").over(order.rowsBetween(Window.unboundedPreceding, 0)) - F.col("size"))
    rounds = F.when(F.col("words") > 0, F.floor(F.col("wanted") / F.col("words"))).otherwise(0)
    last = F.col("wanted") - rounds * F.col("words") - F.col("before")
    taken = rounds * F.col("size") + F.greatest(F.lit(0), F.least(F.col("size"), last))
    joined = running.join(wanted, F.col("source").eqNullSafe(F.col("_source")) & (F.col("shard") == F.col("_shard")))
    return joined.select("doc_id", "size", "source", "source_size", "target", taken.cast("long").alias("taken"))


def document_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """The words that the mix takes of each document, with its source's size and target."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet").select("doc_id", "text", "source")
    return mix_sources(docs).select("doc_id", "size", "source_size", "target", "taken")

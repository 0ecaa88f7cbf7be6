"""Intermediate tables of operators, written once to the shared checkpoint folder."""

from __future__ import annotations

import uuid

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidemark.context import checkpoint_dir

# Bits of the map that roughly_among broadcasts: 131,072 rows of 64 bits at most.
MAP_BITS = 1 << 23


def stored(df: DataFrame) -> DataFrame:
    """Compute ``df`` once, write it as Parquet to ``spark.checkpoint.dir`` and read it back.

    What follows starts from the written table, so a lost executor costs no earlier work.
    """
    path = f"{checkpoint_dir(df.sparkSession)}/tables/{uuid.uuid4().hex}"
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def roughly_among(rows: DataFrame, column: str, ids: DataFrame) -> DataFrame:
    """Rows whose ``column`` is among the ``ids`` (one column), and a few others.

    The ids set bits of a map of fixed size, which is broadcast, so that a join against few rows of
    a large table needn't move the others. With very many ids all rows may stay.
    """

    def place(c: Column) -> Column:
        return F.pmod(F.xxhash64(c), F.lit(MAP_BITS))

    def bit(c: Column) -> Column:
        return F.call_function("shiftleft", F.lit(1).cast("long"), place(c).bitwiseAND(F.lit(63)).cast("int"))

    own = F.col(ids.columns[0])
    marks = ids.groupBy(F.shiftright(place(own), 6).alias("_at")).agg(F.bit_or(bit(own)).alias("_bits"))
    hit = (F.shiftright(place(F.col(column)), 6) == F.col("_at")) & (F.col("_bits").bitwiseAND(bit(F.col(column))) != 0)
    return rows.join(F.broadcast(marks), hit, "left_semi")


def numbered(df: DataFrame, *order, name: str = "rank") -> DataFrame:
    """Number all rows 1, 2, 3... in the given order, with a distributed sort.

    A row's place in its sorted partition is added to the number of rows in the partitions
    before it; only those sums, one for each partition, are ever in one place.
    """
    placed = stored(df.orderBy(*order).withColumn("_at", F.monotonically_increasing_id()))
    part = F.shiftright("_at", 33)
    sizes = placed.groupBy(part.alias("_part")).agg(F.count(F.lit(1)).alias("_size"))
    spark, total, before = df.sparkSession, 0, []
    for row in sizes.orderBy("_part").collect():
        before.append((row["_part"], total))
        total += row["_size"]
    starts = spark.createDataFrame(before, "_part long, _before long")
    inside = F.col("_at").bitwiseAND(F.lit((1 << 33) - 1))
    return (
        placed.withColumn("_part", part)
        .join(F.broadcast(starts), "_part")
        .withColumn(name, F.col("_before") + inside + 1)
        .drop("_part", "_at", "_before")
    )

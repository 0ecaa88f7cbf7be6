"""Helpers for intermediate tables."""

from __future__ import annotations

from pyspark.sql import functions as F

from tidemark.llm.tables import numbered, roughly_among


def test_rows_that_are_needed_stay_and_few_others(spark):
    rows = spark.range(50_000).select(F.when(F.col("id") > 0, F.col("id")).alias("key"))
    ids = rows.where("key % 10 = 3").select("key")
    kept = {r["key"] for r in roughly_among(rows, "key", ids).collect()}
    assert kept >= set(range(3, 50_000, 10))
    assert len(kept) < 5_100


def test_numbers_follow_the_order(spark):
    rows = spark.range(3000).select(F.col("id"), (F.col("id") * 7919 % 1000).alias("x")).repartition(7)
    found = numbered(rows, F.desc("x"), "id").collect()
    order = sorted(found, key=lambda r: (-r["x"], r["id"]))
    assert [r["rank"] for r in order] == list(range(1, 3001))

"""Texts go to Python once, also where rows are then filtered by what was found."""

from __future__ import annotations

from pyspark.sql import functions as F

import corpus_pipeline
from tidemark.llm import near_text


def _readings(df, capsys) -> int:
    capsys.readouterr()
    df.explain()
    return capsys.readouterr().out.count("ArrowEvalPython")


def test_language_filter_reads_texts_once(spark, capsys):
    rows = [(1, "the house of the people", "en", "s", 23), (2, "the river of the town", None, "s", 21), (3, "12", None, "s", 2)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long")
    kept = corpus_pipeline.identify_language(spark, docs, "")
    assert _readings(kept, capsys) == 1
    assert {r["doc_id"]: r["lang"] for r in kept.collect()} == {1: "en", 2: "en"}


def test_sets_are_made_once(spark, capsys):
    docs = spark.createDataFrame([(1, "a b c"), (2, "d e f")], "doc_id long, text string")
    nodes = docs.select("doc_id", "text", near_text._sketched(F.col("text"), 2)["node"].alias("node")).checkpoint()
    wanted = nodes.withColumn("node", F.when(F.col("doc_id") == 1, F.col("node")).otherwise(F.lit(0)))
    sets = wanted.select("doc_id", near_text._set_of(F.col("text"), F.col("node"), 2).alias("items"))
    sets = sets.where(F.col("items").isNotNull())
    assert _readings(sets, capsys) == 1
    assert [(r["doc_id"], len(r["items"])) for r in sets.collect()] == [(1, 16)]

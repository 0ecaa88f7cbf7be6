"""The corpus pipeline on the odd tables, stage by stage."""

from __future__ import annotations

from pyspark.sql import functions as F

import corpus_pipeline


def test_stages_keep_documents_in_shape(spark, odd):
    docs = spark.read.parquet(f"{odd}/documents.parquet")
    for _, stage in corpus_pipeline.STAGES[:-1]:
        kept = stage(spark, docs, odd)
        assert kept.columns == list(corpus_pipeline.COLUMNS)
        docs = kept.checkpoint()
    assert 800 < docs.count() < 1000
    mix = corpus_pipeline.mix(spark, docs, odd)
    assert mix.where("taken <= 0").count() == 0
    assert mix.count() > 500
    assert corpus_pipeline.mix(spark, docs.where("false"), odd).count() == 0


def test_documents_without_a_known_language_stay(spark):
    english = "the house of the people and the river that runs through the town"
    rows = [(1, english, None), (2, "Ο ποταμός περνά μέσα από την πόλη", None), (3, "12 - 34", None), (4, None, None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string").selectExpr("*", "'s' source", "1L n_chars")

    def kept(docs):
        return {r["doc_id"]: r["lang"] for r in corpus_pipeline.identify_language(spark, docs, "").collect()}

    assert kept(docs) == {1: None, 2: None}
    labelled = docs.withColumn("lang", F.when(F.col("doc_id") == 1, "en"))
    assert kept(labelled) == {1: "en", 2: None}

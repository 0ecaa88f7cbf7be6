"""Prepares a training corpus from the documents table in five stages.

Each stage takes the Spark session, the documents that the stage before kept and the data folder.
Its result is written as Parquet in the shared checkpoint folder and read again, so a lost
executor never sends the work back further than one stage.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.context import checkpoint_dir
from tidemark.llm.language import UNKNOWN, language_of, language_profiles
from tidemark.llm.leaks import leaked_items
from tidemark.llm.lines import drop_repeated_lines
from tidemark.llm.mixing import mix_sources
from tidemark.llm.near_text import near_texts

COLUMNS = ("doc_id", "text", "lang", "source", "n_chars")
# Texts nearer than this to some language profile are prose; even short ones score above 0.3.
MIN_LANGUAGE_SCORE = 0.25


def identify_language(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop null and letterless documents and those that are no prose; fill in missing languages.

    Profiles are learned from the documents that have a language. A document most of whose letters
    are in none of them, as in a script of its own or when no document has a language, cannot be
    judged by them: it stays as it is.
    """
    profiles = language_profiles(docs)
    found = docs.withColumn("_found", language_of(F.col("text"), profiles))
    near = (F.col("_found.lang") != UNKNOWN) & (F.col("_found.score") >= MIN_LANGUAGE_SCORE)
    letters = F.regexp_replace(F.lower("text"), r"\P{L}+", "")
    # Codes of single letters are their code points.
    known = "".join(rf"\x{{{gram:x}}}" for gram in sorted({int(g) for p in profiles.values() for g in p if g <= 0x10FFFF}))
    strange = F.regexp_replace(letters, f"[{known}]+", "") if known else letters
    unjudged = (F.char_length(letters) > 0) & (2 * F.char_length(strange) > F.char_length(letters))
    kept = found.withColumn("_near", near).where(F.when(F.col("_near"), True).otherwise(unjudged))
    return kept.withColumn("lang", F.coalesce("lang", F.when(F.col("_near"), F.col("_found.lang")))).select(*COLUMNS)


def drop_lines(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop repeated lines, and the documents of which nothing is left."""
    out = drop_repeated_lines(docs.select(*COLUMNS))
    out = out.where((F.col("n_dropped") == 0) | F.col("text").rlike(r"[^\x20\x09-\x0D]"))
    return out.withColumn("n_chars", F.char_length("text").cast("long")).select(*COLUMNS)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep one document of each group of near duplicates, and every one without an id.

    Rows that repeat an id are one document; it stays if any of its texts does.
    """
    found = near_texts(docs)
    gone = (
        found.where(F.col("doc_id").isNotNull())
        .groupBy("doc_id")
        .agg(F.max(F.col("doc_id") == F.col("component_id")).alias("kept"))
        .where(~F.col("kept"))
    )
    return docs.join(gone, "doc_id", "left_anti").select(*COLUMNS)


def drop_leaked(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents that hold a benchmark item."""
    items = spark.read.parquet(f"{data_dir}/benchmark.parquet")
    return docs.where(F.size(leaked_items(F.col("text"), items)) == 0).select(*COLUMNS)


def mix(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents in the mix, with ``taken``, the number of words to read of each, repeats counted.

    Rows that repeat an id share what is taken of it.
    """
    taken = mix_sources(docs).groupBy("doc_id").agg(F.floor(F.avg("taken")).alias("taken")).where("taken > 0")
    taken = taken.withColumnRenamed("doc_id", "_id")
    return docs.join(taken, F.col("doc_id").eqNullSafe(F.col("_id"))).select(*COLUMNS, "taken")


STAGES = [
    ("language identification", identify_language),
    ("line deduplication", drop_lines),
    ("near-duplicate removal", drop_near_duplicates),
    ("benchmark decontamination", drop_leaked),
    ("source mixing", mix),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to the documents table and return the last one's result."""
    folder = f"{checkpoint_dir(spark)}/corpus-{uuid.uuid4().hex}"
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    for number, (_, stage) in enumerate(STAGES):
        path = f"{folder}/{number}"
        stage(spark, docs, data_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs

"""Repeated-line removal: a line that many documents share stays in one of them.

Lines are exploded, normalised and hashed; the distinct documents of each hash are counted,
lines over the threshold lose every copy but that of the smallest document, and the texts are
put together again by line position. A widely shared line never meets in one task: its
documents are counted per (hash, document) first, and the join on hashes is an ordinary one
that adaptive execution splits.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

MIN_KEY_CHARS = 10
MIN_DOCUMENTS = 2
_BLANK = " \t\n\x0b\x0c\r"
_UPPER, _SMALL = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def _lower_a_to_z(text: Column) -> Column:
    """Lower-case A-Z only. ``lower`` does the same, and faster, on pure ASCII text."""
    ascii_only = F.octet_length(text) == F.char_length(text)
    return F.when(ascii_only, F.lower(text)).otherwise(F.translate(text, _UPPER, _SMALL))


def drop_repeated_lines(
    docs: DataFrame, min_key_chars: int = MIN_KEY_CHARS, min_documents: int = MIN_DOCUMENTS
) -> DataFrame:
    """Replace ``text`` by its kept lines and add ``n_lines`` and ``n_dropped``.

    A line's key is the line without blanks at its ends and with A-Z lower-cased. Keys of at
    least ``min_key_chars`` characters found in at least ``min_documents`` documents keep their
    lines only in the document with the smallest ``doc_id``. All other lines stay.

    * Null and empty texts are one empty line and come back as an empty text.
    * Rows without a ``doc_id`` count together as one document, which keeps a shared line only
      if no other document holds it.
    * Rows that repeat a ``doc_id`` are one document as well, whatever their texts.
    * Other columns are passed through; the input must not have columns named ``n_lines``,
      ``n_dropped`` or starting with ``_line``: these are replaced.
    """
    own = [c for c in docs.columns if c not in ("n_lines", "n_dropped") and not c.startswith("_line")]
    docs = docs.select(*own).withColumn("text", F.coalesce("text", F.lit("")))
    # Twin rows of a document may differ in text, so positions belong to (doc_id, text).
    docs = docs.withColumn("_line_text", F.xxhash64("text"))
    lines = docs.select(
        "doc_id", "_line_text", F.posexplode(F.split(_lower_a_to_z(F.col("text")), "\n")).alias("at", "line")
    ).select("doc_id", "_line_text", "at", F.btrim("line", F.lit(_BLANK)).alias("key"))
    lines = lines.where(F.char_length("key") >= min_key_chars).select(
        "doc_id", "_line_text", "at", F.unhex(F.md5("key")).alias("key")
    )
    shared = (
        lines.select("key", "doc_id")
        .distinct()
        .groupBy("key")
        .agg(F.count(F.lit(1)).alias("documents"), F.min("doc_id").alias("keeper"))
        .where(F.col("documents") >= min_documents)
        .select("key", "keeper")
    )
    dropped = (
        lines.join(shared, "key")
        .where(~F.col("doc_id").eqNullSafe(F.col("keeper")))
        .groupBy(F.col("doc_id").alias("_line_doc"), F.col("_line_text").alias("_line_same"))
        .agg(F.collect_set("at").alias("_line_drop"))
    )
    split = F.split("text", "\n")
    # A set difference of positions is linear in the number of lines, also for long texts.
    kept = F.array_except(F.sequence(F.lit(0), F.size(split) - 1), F.col("_line_drop"))
    rebuilt = F.array_join(F.transform(kept, lambda at: F.get(split, at)), "\n")
    joined = docs.join(
        dropped,
        F.col("doc_id").eqNullSafe(F.col("_line_doc")) & (F.col("_line_text") == F.col("_line_same")),
        "left",
    )
    return joined.select(
        *[c for c in own if c != "text"],
        F.when(F.col("_line_drop").isNull(), F.col("text")).otherwise(rebuilt).alias("text"),
        F.size(split).cast("long").alias("n_lines"),
        F.size(F.coalesce("_line_drop", F.array().cast("array<int>"))).cast("long").alias("n_dropped"),
    )


def repeated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per document: its lines, how many were dropped, and a digest of the text that stays."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet").select("doc_id", "text")
    out = drop_repeated_lines(docs)
    return out.select("doc_id", "n_lines", "n_dropped", F.sha2("text", 256).alias("kept_sha256"))


# Same result, stated over one table named documents.
REPEATED_LINES_SQL = """
WITH lines AS (
    SELECT doc_id, pos, line,
           translate(trim(line, ' ' || chr(9) || chr(11) || chr(12) || chr(13)),
                     'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS key
    FROM (SELECT doc_id, unnest(string_split(coalesce(text, ''), chr(10))) AS line,
                 generate_subscripts(string_split(coalesce(text, ''), chr(10)), 1) AS pos
          FROM documents)
),
shared AS (
    SELECT key, min(doc_id) AS keeper FROM lines WHERE length(key) >= 10
    GROUP BY key HAVING count(DISTINCT doc_id) >= 2
),
marked AS (
    SELECT l.*, s.key IS NOT NULL AND l.doc_id <> s.keeper AS dropped
    FROM lines l LEFT JOIN shared s ON l.key = s.key
)
SELECT doc_id, count(*) AS n_lines, count(*) FILTER (WHERE dropped) AS n_dropped,
       sha256(coalesce(string_agg(line, chr(10) ORDER BY pos) FILTER (WHERE NOT dropped), '')) AS kept_sha256
FROM marked GROUP BY doc_id
"""

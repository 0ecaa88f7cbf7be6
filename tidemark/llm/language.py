"""Language identification by rank-order profiles.

Each language is described by its most frequent letter n-grams in order of frequency. A text
gets the language whose order is nearest to its own: every n-gram adds the difference of its
two ranks, and one that the profile lacks adds the largest possible difference.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

PROFILE_SIZE = 300
UNKNOWN = "und"
_PIECE = 1 << 20


class _Letters:
    """Marks the code points that are letters; built once in each worker."""

    table: np.ndarray | None = None

    @classmethod
    def get(cls) -> np.ndarray:
        if cls.table is None:
            cls.table = np.fromiter((chr(i).isalpha() for i in range(0x110000)), bool, 0x110000)
        return cls.table


def ngram_counts(text: str) -> tuple[np.ndarray, np.ndarray]:
    """Codes and counts of the one- to three-letter n-grams of a whole text.

    The text is lower-cased and everything that is no letter is a gap. The middle character of
    an n-gram of three is a letter; gaps at its sides mark where words begin and end.
    """
    parts = []
    for at in range(0, len(text), _PIECE):  # one code point before and after completes the n-grams
        piece = text[max(0, at - 1) : at + _PIECE + 1].lower()
        chars = np.frombuffer(piece.encode("utf-32-le", "surrogatepass"), np.uint32)
        chars = np.where(_Letters.get()[chars], chars, 0).astype(np.uint64)
        if at == 0:
            chars = np.concatenate([np.zeros(1, np.uint64), chars])
        if at + _PIECE >= len(text):
            chars = np.concatenate([chars, np.zeros(1, np.uint64)])
        left, mid, right = chars[:-2], chars[1:-1], chars[2:]
        pair = (left << np.uint64(21)) | mid
        letter = mid > 0
        grams = np.concatenate(
            [mid[letter], pair[letter & (left > 0)], (pair[letter] << np.uint64(21)) | right[letter]]
        )
        parts.append(np.unique(grams, return_counts=True))
    if len(parts) == 1:
        return parts[0]
    return _summed([p[0] for p in parts], [p[1] for p in parts])


def _summed(codes: list[np.ndarray], counts: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    if not codes:
        return np.zeros(0, np.uint64), np.zeros(0, np.int64)
    unique, where = np.unique(np.concatenate(codes), return_inverse=True)
    total = np.zeros(len(unique), np.int64)
    np.add.at(total, where, np.concatenate(counts))
    return unique, total


def language_profiles(labelled: DataFrame, size: int = PROFILE_SIZE) -> dict[str, np.ndarray]:
    """Learn each language's most frequent n-grams from all rows with a ``text`` and a ``lang``.

    Counts come from every labelled text. Only the profiles, ``size`` codes for each language,
    reach the driver. Ties are broken by code, so reruns agree.
    """

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: dict[str, tuple[list, list]] = {}
        for batch in batches:
            # One text at a time, as a whole batch of Python strings takes several times its memory.
            for lang, text in zip(batch.column("lang"), batch.column("text")):
                codes, counts = held.setdefault(lang.as_py(), ([], []))
                grams, number = ngram_counts(text.as_py())
                codes.append(grams)
                counts.append(number)
                if len(codes) >= 64:
                    grams, number = _summed(codes, counts)
                    codes[:], counts[:] = [grams], [number]
        for lang, parts in held.items():
            grams, number = _summed(*parts)
            columns = [pa.array([lang] * len(grams), pa.string()), pa.array(grams.astype(np.int64)), pa.array(number, pa.int64())]
            yield pa.RecordBatch.from_arrays(columns, ["lang", "gram", "n"])

    counted = (
        labelled.where(F.col("text").isNotNull() & F.col("lang").isNotNull())
        .select("lang", "text")
        .mapInArrow(count, "lang string, gram long, n long")
        .groupBy("lang", "gram")
        .agg(F.sum("n").alias("n"))
    )
    order = Window.partitionBy("lang").orderBy(F.desc("n"), "gram")
    best = counted.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= size)
    profiles: dict[str, list] = {}
    for row in best.orderBy("lang", "rank").collect():
        profiles.setdefault(row["lang"], []).append(row["gram"])
    return {lang: np.array(grams, np.uint64) for lang, grams in profiles.items()}


def language_of(text: Column, profiles: dict[str, np.ndarray], size: int = PROFILE_SIZE) -> Column:
    """Struct of ``lang`` and ``score`` (0 to 1, higher: nearer to the profile) of a text column.

    Null texts and texts without a letter are ``und`` with score 0, and so is every text if
    there are no profiles. Ties go to the language that comes first by name.
    """
    names = sorted(profiles)
    codes = np.concatenate([profiles[n] for n in names] or [np.zeros(0, np.uint64)])
    lang_of = np.repeat(np.arange(len(names)), [len(profiles[n]) for n in names])
    rank_of = np.concatenate([np.arange(len(profiles[n])) for n in names] or [np.zeros(0, int)])
    grams, where = np.unique(codes, return_inverse=True)
    ranks = np.full((len(grams), len(names)), -1, np.int32)
    ranks[where, lang_of] = rank_of

    @F.arrow_udf("struct<lang: string, score: double>")
    def nearest(texts: pa.Array) -> pa.Array:
        langs, scores = [], []
        for text in texts:
            found, number = ngram_counts(text.as_py() or "")
            if len(found) == 0 or len(names) == 0:
                langs.append(UNKNOWN)
                scores.append(0.0)
                continue
            top = found[np.argsort(-number, kind="stable")[:size]]
            at = np.minimum(np.searchsorted(grams, top), len(grams) - 1)
            known = np.where((grams[at] == top)[:, None], ranks[at], -1)
            apart = np.where(known >= 0, np.abs(known - np.arange(len(top))[:, None]), size).sum(0)
            best = int(apart.argmin())
            langs.append(names[best])
            scores.append(1.0 - float(apart[best]) / (size * len(top)))
        return pa.StructArray.from_arrays(
            [pa.array(langs, pa.string()), pa.array(scores, pa.float64())], ["lang", "score"]
        )

    # If it were deterministic, filtering by the result would read texts twice, in workers of their own.
    return nearest.asNondeterministic()(text)


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the language of every document; a fixed quarter of them is never learned from."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet").select("doc_id", "text", "lang")
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 4 == 2, F.lit(False))
    profiles = language_profiles(docs.where(~held_out))
    found = docs.select("doc_id", held_out.alias("held_out"), language_of(F.col("text"), profiles).alias("found"))
    return found.select("doc_id", "held_out", F.col("found.lang").alias("lang_pred"), "found.score")

"""Drawing the documents that look most like a target collection.

Hashed word features of the documents and of the target are counted in a fixed number of buckets.
A bucket's gain is the logarithm of how much more common it is in the target; a document's weight
is the sum of its features' gains. Seeded Gumbel noise turns the highest scores into a weighted
draw without replacement.

Most words of any text belong to a small head of frequent words. The CRC states of these words
and of frequent word pairs are computed once and broadcast; any other feature, seen before or not,
takes its CRC directly. Both give the same buckets, so the head changes the speed only.
"""

from __future__ import annotations

import math
import zlib
from collections import Counter
from collections.abc import Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.llm.tables import numbered, stored

BUCKETS = 10_000
MAX_WORDS = 2
HEAD = 20_000
SEED = 2024
DRAW_PERCENT = 10
MIN_WORDS = 20
# Distinct words and pairs that a task counts at a time while it looks for the frequent ones.
COUNTED = 1 << 18

# Words are runs of a-z, digits and everything beyond ASCII, after lower-casing A-Z.
_KEEP = bytes(
    b + 32 if 65 <= b <= 90 else b if 48 <= b <= 57 or 97 <= b <= 122 or b >= 128 else 32 for b in range(256)
)


def _words(text: bytes | None) -> list[bytes]:
    return text.translate(_KEEP).split() if text else []


class _States(dict):
    """CRC states of frequent words; those of other words are computed when asked for."""

    def __missing__(self, word: bytes) -> int:
        return zlib.crc32(word)


class _PairStates(dict):
    """CRC states of frequent word pairs; those of others continue from their first word's."""

    def __init__(self, pairs, words: _States):
        super().__init__(pairs)
        self.words = words

    def __missing__(self, pair: tuple[bytes, bytes]) -> int:
        return zlib.crc32(b" " + pair[1], self.words[pair[0]])


class Vocabulary:
    """CRC states of all runs of 1 to ``max_words`` words, looked up for frequent ones."""

    def __init__(self, words: list[bytes], pairs: list[tuple[bytes, bytes]], max_words: int):
        self.words = _States((w, zlib.crc32(w)) for w in words)
        self.pairs = _PairStates(((p, zlib.crc32(b" ".join(p))) for p in pairs), self.words)
        self.max_words = max_words

    def states(self, words: list[bytes]) -> np.ndarray:
        found = [list(map(self.words.__getitem__, words))]
        if self.max_words > 1:
            found.append(list(map(self.pairs.__getitem__, zip(words, words[1:]))))
        for size in range(3, self.max_words + 1):
            found.append([zlib.crc32(b" " + w, s) for s, w in zip(found[-1], words[size - 1 :])])
        return np.fromiter(chain.from_iterable(found), np.int64, sum(map(len, found)))


def _keep_frequent(counts: Counter) -> None:
    """Halve a full counter: every count falls by the median one, and what reaches zero goes."""
    least = int(np.median(np.fromiter(counts.values(), np.int64, len(counts))))
    for key in [k for k, n in counts.items() if n <= least]:
        del counts[key]
    counts.subtract(dict.fromkeys(counts, least))


def frequent_features(texts: DataFrame, max_words: int, head: int) -> tuple[list[bytes], list[tuple[bytes, bytes]]]:
    """The ``head`` most frequent words, and as many pairs, of a text column."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found: list[Counter] = [Counter(), Counter()]
        for batch in batches:
            for text in batch.column(0).cast(pa.large_binary()):
                words = _words(text.as_py())
                found[0].update(words)
                if max_words > 1:
                    found[1].update(zip(words, words[1:]))
                for counts in found:
                    while len(counts) > COUNTED:
                        _keep_frequent(counts)
        for size, counts in enumerate(found, 1):
            top = counts.most_common(head)
            keys = [k if size == 1 else b" ".join(k) for k, _ in top]
            yield pa.RecordBatch.from_arrays(
                [pa.array([size] * len(top), pa.int32()), pa.array(keys, pa.binary()), pa.array([n for _, n in top], pa.int64())],
                ["size", "feature", "n"],
            )

    counted = texts.mapInArrow(count, "size int, feature binary, n long").groupBy("size", "feature").agg(F.sum("n").alias("n"))
    tops = [
        [bytes(r["feature"]) for r in counted.where(F.col("size") == size).orderBy(F.desc("n"), "feature").limit(head).collect()]
        for size in range(1, min(max_words, 2) + 1)
    ]
    return tops[0], [tuple(p.split(b" ")) for p in (tops[1] if max_words > 1 else [])]


def bucket_counts(texts: DataFrame, vocabulary: Vocabulary, buckets: int) -> np.ndarray:
    """How many features of all texts fall into each bucket, exactly."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(buckets, np.int64)
        for batch in batches:
            for text in batch.column(0).cast(pa.large_binary()):
                total += np.bincount(vocabulary.states(_words(text.as_py())) % buckets, minlength=buckets)
        used = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(used), pa.array(total[used])], ["bucket", "n"])

    out = np.zeros(buckets, np.int64)
    for row in texts.mapInArrow(count, "bucket long, n long").groupBy("bucket").agg(F.sum("n").alias("n")).collect():
        out[row["bucket"]] = row["n"]
    return out


def bucket_gains(source: np.ndarray, target: np.ndarray) -> np.ndarray:
    """``1000 * ln`` of each bucket's smoothed share in the target over that in the source, floored."""
    all_source, all_target = float(source.sum()) + len(source), float(target.sum()) + len(target)
    shares = ((t + 1.0) * all_source / ((s + 1.0) * all_target) for s, t in zip(source.tolist(), target.tolist()))
    return np.array([math.floor(1000 * math.log(share)) for share in shares], np.int64)


def _weigh(text: Column, vocabulary: Vocabulary, gains: np.ndarray) -> Column:
    @F.arrow_udf("struct<n_words: long, n_features: long, weight: long>")
    def weigh(texts: pa.Array) -> pa.Array:
        rows = []
        for text in texts.cast(pa.large_binary()):
            words = _words(text.as_py())
            states = vocabulary.states(words)
            rows.append((len(words), len(states), int(gains[states % len(gains)].sum())))
        columns = zip(*rows) if rows else ((), (), ())
        return pa.StructArray.from_arrays([pa.array(c, pa.int64()) for c in columns], ["n_words", "n_features", "weight"])

    return weigh(text)


def resample(
    docs: DataFrame,
    target: DataFrame,
    max_words: int = MAX_WORDS,
    buckets: int = BUCKETS,
    percent: int = DRAW_PERCENT,
    min_words: int = MIN_WORDS,
    seed: int = SEED,
    head: int = HEAD,
) -> DataFrame:
    """Draw ``percent`` % of the documents with ``min_words`` words or more, weighted by likeness.

    ``docs`` has ``doc_id`` and ``text``, ``target`` has ``text``. Features are all runs of 1 to
    ``max_words`` words, repeats counted. Returns ``doc_id``, ``n_features``, ``weight``, ``score``
    and ``rank`` for every row of ``docs``; ``rank`` is null for documents that aren't drawn.

    * Null, empty and wordless texts have no features and weigh 0.
    * Equal scores go to the smaller ``doc_id``, null first; a null id has a noise of its own.
    * Repeated rows count and are drawn separately; their scores are equal.
    * An empty target leaves every gain to the documents' own counts; no documents, no result.
    """
    texts, target = docs.select("text"), target.select("text")
    vocabulary = Vocabulary(*frequent_features(texts, max_words, head), max_words)
    gains = bucket_gains(bucket_counts(texts, vocabulary, buckets), bucket_counts(target, vocabulary, buckets))
    digest = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(F.col("doc_id").cast("string"), F.lit(""))), 256)
    uniform = (F.conv(F.substring(digest, 1, 8), 16, 10).cast("long") + 0.5) / 4294967296
    noise = F.floor(-1000 * F.log(-F.log(uniform)))
    scored = stored(
        docs.select("doc_id", _weigh(F.col("text"), vocabulary, gains).alias("w"))
        .select("doc_id", "w.*")
        .withColumn("score", F.col("weight") + noise)
    )
    enough = F.col("n_words") >= min_words
    drawn = scored.where(enough).count() * percent // 100
    ranked = numbered(scored.where(enough), F.desc("score"), F.asc("doc_id"))
    ranked = ranked.withColumn("rank", F.when(F.col("rank") <= drawn, F.col("rank")))
    rest = scored.where(~enough).withColumn("rank", F.lit(None).cast("long"))
    return ranked.unionByName(rest).select("doc_id", "n_features", "weight", "score", "rank")


def target_like_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Weight, score and rank of every document against the benchmark, by single words."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    return resample(docs, spark.read.parquet(f"{data_dir}/benchmark.parquet"), max_words=1)

"""Weighted draws against a plain version that hashes every feature directly."""

from __future__ import annotations

import hashlib
import math
import re
import zlib

import pytest

from tidemark.llm.resampling import Vocabulary, resample

WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")
LOWER = {c: c + 32 for c in range(65, 91)}


def _features(text, max_words):
    words = WORD.findall((text or "").translate(LOWER))
    runs = [" ".join(words[i : i + n]) for n in range(1, max_words + 1) for i in range(len(words) - n + 1)]
    return len(words), [zlib.crc32(r.encode()) % 50 for r in runs]


def _plain(docs, target, max_words):
    source, aim = [0] * 50, [0] * 50
    for texts, counts in ((docs, source), (target, aim)):
        for _, text in texts:
            for b in _features(text, max_words)[1]:
                counts[b] += 1
    gains = [
        math.floor(1000 * math.log((t + 1) * (sum(source) + 50) / ((s + 1) * (sum(aim) + 50)))) for s, t in zip(source, aim)
    ]
    rows = []
    for i, text in docs:
        n, buckets = _features(text, max_words)
        h = int(hashlib.sha256(f"7:{'' if i is None else i}".encode()).hexdigest()[:8], 16)
        weight = sum(gains[b] for b in buckets)
        rows.append([i, n, len(buckets), weight, weight + math.floor(-1000 * math.log(-math.log((h + 0.5) / 2**32))), None])
    able = sorted((r for r in rows if r[1] >= 3), key=lambda r: (-r[4], -1 if r[0] is None else r[0]))
    for rank, row in enumerate(able[: len(able) * 30 // 100], 1):
        row[5] = rank
    return sorted((str((r[0], *r[2:])) for r in rows))


@pytest.mark.parametrize("max_words", [1, 2, 3])
def test_draw_equals_plain_version(spark, max_words):
    # Made-up texts: odd characters, capitals beyond ASCII, one very long text, repeated rows.
    docs = [(i, f"Red fish {i % 7} ÄPFEL blue-fish\x7f{'sea ' * (i % 5)}") for i in range(60)]
    docs += [(60, None), (61, ""), (62, " .,-\n"), (63, "deep sea " * 40_000), docs[3], (None, "one Two three four")]
    target = [(0, "deep blue sea fish"), (1, None), (2, "äpfel 7")]
    found = resample(
        spark.createDataFrame(docs, "doc_id long, text string").repartition(5),
        spark.createDataFrame(target, "item_id long, text string"),
        max_words=max_words, buckets=50, percent=30, min_words=3, seed=7, head=4,
    )
    assert sorted(str(tuple(r)) for r in found.collect()) == _plain(docs, target, max_words)


def test_head_changes_no_feature():
    words = b"a b a c a b".split()
    known = Vocabulary([b"a"], [(b"a", b"b")], 3)
    assert known.states(words).tolist() == Vocabulary([], [], 3).states(words).tolist()


def test_empty_tables(spark):
    none = spark.createDataFrame([], "doc_id long, text string, rank string")
    some = spark.createDataFrame([(1, "a b c", "x")], "doc_id long, text string, rank string")
    assert resample(none, none).count() == 0
    assert [r["rank"] for r in resample(some, none, percent=100, min_words=1).collect()] == [1]

"""Benchmark decontamination: find texts that hold test items.

The items form a small BM25 index. Every passage of every text is a query against it; upper
bounds by term and block of items (block-max WAND) rule out nearly all passages and blocks
unscored. Items above the score threshold are verified by their word overlap with the text.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.llm.words import row_slices, shingles, word_hashes

SHINGLE_WORDS = 5
MIN_OVERLAP = 0.8
# Least BM25 score of a passage, as a share of the score of the item itself. An item of which
# four fifths of the five-word runs are present keeps more than this.
MIN_SCORE = 0.5
BLOCK_ITEMS = 32
MAX_INDEX_BYTES = 64 << 20
_K1, _B = 1.2, 0.75
_PASSAGES = 4096
_FOUND = "array<struct<item_id: long, score: double, overlap: double>>"


@dataclass(frozen=True)
class Block:
    """Some items of similar length: postings sorted by term, and each term's highest impact."""

    items: np.ndarray
    starts: np.ndarray
    posted: np.ndarray
    impact: np.ndarray
    bound: np.ndarray


@dataclass(frozen=True)
class Index:
    """BM25 index of test items; impacts are shares of an item's own score."""

    ids: tuple[int, ...]
    words: np.ndarray
    blocks: tuple[Block, ...]
    hashes: tuple[np.ndarray, ...]
    runs: tuple[np.ndarray, ...]
    longest: int


def build_index(ids: list[int], texts: list[str], block_items: int = BLOCK_ITEMS) -> Index:
    """Index the items that have a word."""
    hashes, bounds = word_hashes(pa.array(texts, pa.string()))
    items = [(i, hashes[a:b]) for i, a, b in zip(ids, bounds, bounds[1:]) if b > a]
    items.sort(key=lambda x: (len(x[1]), x[0]))
    if not items:
        return Index((), np.zeros(0, np.uint64), (), (), (), 0)
    lengths = np.array([len(w) for _, w in items])
    item_of = np.repeat(np.arange(len(items)), lengths)
    words, term = np.unique(np.concatenate([w for _, w in items]), return_inverse=True)
    pairs, times = np.unique(term * len(items) + item_of, return_counts=True)
    term, item = pairs // len(items), pairs % len(items)
    holders = np.bincount(term, minlength=len(words))
    rarity = np.log1p((len(items) - holders + 0.5) / (holders + 0.5))
    length = _K1 * (1 - _B + _B * lengths / lengths.mean())
    impact = rarity[term] * times * (_K1 + 1) / (times + length[item])
    impact /= np.bincount(item, impact)[item]
    blocks = []
    for low in range(0, len(items), block_items):
        own = (item >= low) & (item < low + block_items)
        bound = np.zeros(len(words))
        np.maximum.at(bound, term[own], impact[own])
        starts = np.searchsorted(term[own], np.arange(len(words) + 1))
        blocks.append(Block(np.arange(low, min(low + block_items, len(items))), starts, item[own] - low, impact[own], bound))
    runs = tuple(shingles(w, SHINGLE_WORDS) for _, w in items)
    return Index(tuple(i for i, _ in items), words, tuple(blocks), tuple(w for _, w in items), runs, int(lengths.max()))


def _passage_terms(hashes: np.ndarray, index: Index) -> tuple[np.ndarray, np.ndarray]:
    """Distinct pairs of passage and indexed term.

    A word lies in the passage that starts in its own item length and in the one before. It is
    the first of its kind there if the same word was last seen before the passage's start.
    """
    term = np.minimum(np.searchsorted(index.words, hashes), len(index.words) - 1)
    known = np.flatnonzero(index.words[term] == hashes)
    term = term[known]
    order = np.argsort(term, kind="stable")
    same = np.flatnonzero(term[order[1:]] == term[order[:-1]])
    seen = np.full(len(known), -1)
    seen[order[same + 1]] = known[order[same]]
    own = known // index.longest
    here = seen < own * index.longest
    before = (own > 0) & (seen < (own - 1) * index.longest)
    return np.concatenate([own[here], own[before] - 1]), np.concatenate([term[here], term[before]])


def _scores(passage: np.ndarray, term: np.ndarray, block: Block, min_score: float) -> tuple[np.ndarray, ...]:
    """Passage, item and score of the pairs above the threshold in one block of items."""
    bounded = np.bincount(passage, block.bound[term]) >= min_score
    open_ = bounded[passage]
    passage, term = passage[open_], term[open_]
    first = block.starts[term]
    number = block.starts[term + 1] - first
    at = np.repeat(first - np.cumsum(number) + number, number) + np.arange(number.sum())
    cell = np.repeat(passage, number) * len(block.items) + block.posted[at]
    scores = np.bincount(cell, block.impact[at])
    hits = np.flatnonzero(scores >= min_score)
    return hits // len(block.items), block.items[hits % len(block.items)], scores[hits]


def _in_order(item: np.ndarray, passage: np.ndarray) -> float:
    """Share of an item's words that the most similar stretch of a passage keeps.

    One minus the least number of words to change, add or leave out, by length of the item.
    """
    at = np.arange(len(passage) + 1)
    cost = np.zeros(len(passage) + 1, np.int64)
    for word in item:
        below = cost + 1
        below[1:] = np.minimum(below[1:], cost[:-1] + (passage != word))
        cost = np.minimum.accumulate(below - at) + at
    return max(0.0, 1 - int(cost.min()) / len(item))


def search(texts: pa.Array, index: Index, min_score: float, min_overlap: float) -> list[list[dict]]:
    """Items in each text of a batch, by item.

    Passages are two item lengths long and start one item length apart, so one of them holds
    any copy completely. They run over the borders of texts, which can only raise a bound.
    """
    found: list[list[dict]] = [[] for _ in range(len(texts))]
    hashes, bounds = word_hashes(texts)
    if not index.ids or len(hashes) == 0:
        return found
    passage, term = _passage_terms(hashes, index)
    order = np.argsort(passage, kind="stable")
    passage, term = passage[order], term[order]
    best: dict[tuple[int, int], list[tuple[float, int]]] = {}
    for low in range(0, len(hashes) // index.longest + 1, _PASSAGES):
        part = slice(*np.searchsorted(passage, (low, low + _PASSAGES)))
        for block in index.blocks:
            for p, item, score in zip(*_scores(passage[part] - low, term[part], block, min_score - 1e-9)):
                start = (p + low) * index.longest
                first = np.searchsorted(bounds, start, "right") - 1
                last = np.searchsorted(bounds, start + 2 * index.longest, "left")
                for row in range(first, min(last, len(texts))):
                    best.setdefault((row, int(item)), []).append((float(score), start))
    runs: dict[int, np.ndarray] = {}
    for (row, item), passages in sorted(best.items(), key=lambda x: (x[0][0], index.ids[x[0][1]])):
        words, low, high = index.hashes[item], bounds[row], bounds[row + 1]
        overlap = 0.0
        if len(words) >= SHINGLE_WORDS:
            if row not in runs:
                runs = {row: shingles(hashes[low:high], SHINGLE_WORDS)}
            overlap = float(np.isin(index.runs[item], runs[row], assume_unique=True).mean())
        if overlap < min_overlap:
            # One changed word breaks five runs, so light edits are told by the words in order.
            near = (_in_order(words, hashes[max(low, s) : min(high, s + 2 * index.longest)]) for _, s in passages)
            kept = max(near)
            # A few words turn up by chance; they count only if none of them is changed.
            overlap = max(overlap, kept) if len(words) >= SHINGLE_WORDS or kept == 1 else 0.0
        if overlap >= min_overlap:
            found[row].append({"item_id": index.ids[item], "score": max(passages)[0], "overlap": overlap})
    return found


def _indexes(items: DataFrame, max_bytes: int) -> list[Index]:
    """Indexes of the items, each of at most ``max_bytes`` of text, so that it can be sent out.

    A benchmark is a fixed set that doesn't grow with the corpus. Larger ones are read in
    slices by hash, one index after another.
    """
    items = items.where(F.col("item_id").isNotNull() & F.col("text").isNotNull()).select("item_id", "text")
    size = items.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    slices = int(size // max_bytes) + 1
    out = []
    for k in range(slices):
        rows = items.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(slices)) == k).collect()
        out.append(build_index([r["item_id"] for r in rows], [r["text"] for r in rows]))
    return out


def leaked_items(
    text: Column,
    items: DataFrame,
    min_score: float = MIN_SCORE,
    min_overlap: float = MIN_OVERLAP,
    max_index_bytes: int = MAX_INDEX_BYTES,
) -> Column:
    """Array of (``item_id``, ``score``, ``overlap``) of the items that a text column holds.

    ``items`` has ``item_id`` and ``text``; rows with a null in either are skipped, and so are items
    without a word. A text holds an item if it has ``min_overlap`` of the item's five-word runs, or
    of its words in order in one passage; items of fewer than five words must be there unchanged.
    Texts may be of any length, and repeated rows get the same answer. Null and empty texts hold nothing, and so do all if there are no items.
    An id that the items repeat may be named more than once.
    """

    def finder(index: Index) -> Column:
        @F.arrow_udf(_FOUND)
        def find(texts: pa.Array) -> pa.Array:
            kind = pa.struct([("item_id", pa.int64()), ("score", pa.float64()), ("overlap", pa.float64())])
            found = [row for some in row_slices(texts) for row in search(some, index, min_score, min_overlap)]
            return pa.array(found, pa.list_(kind))

        return find(text)

    return F.concat(*[finder(index) for index in _indexes(items, max_index_bytes)])


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row for each document and each benchmark item that it holds."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet").select("doc_id", "text")
    items = spark.read.parquet(f"{data_dir}/benchmark.parquet")
    found = docs.select("doc_id", F.explode(leaked_items(F.col("text"), items)).alias("leak"))
    return found.select("doc_id", "leak.item_id", "leak.score", "leak.overlap").distinct()

"""Toxicity scores from a weighted finite-state pattern grammar.

Small transducers find insults, threats, targets, negations and reported speech in a clause.
Composed, they put each clause with an insult or a threat into one class: plain, aimed at
somebody, negated or reported. A text's score comes from its matched clauses, weighted by what
such clauses were worth in labelled texts. The insults themselves are learned too, as word
beginnings, so inflected forms count.
"""

from __future__ import annotations

import math
import re
import zlib
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import chain, islice

import ahocorasick
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

MAX_LABELLED = 10_000
MAX_INSULTS = 5_000
# A stem must be this many times as common in toxic texts, and chance alone must be this
# unlikely (in nats) to put all its texts there.
MIN_RATIO = 30.0
MIN_EVIDENCE = 12.0
_ROWS = 50_000
STEM_LENGTHS = (4, 5, 6, 7)
TOXIC_FROM = 0.7

# Word lists of the fixed transducers, in English, French, German and Spanish.
THREATS = "kill hurt destroy strangle tuer frapper töten umbringen matar golpear".split()
TARGETS = "you your yours yourself vous toi ihr euch usted ustedes".split()
NEGATIONS = "not never isn't aren't jamais nicht niemals nunca jamás".split()
REPORTING = "said says wrote quoted called déclaré sagte schrieb dijo escribió".split()

_WORD = re.compile(r"[^\W\d_]+(?:'[^\W\d_]+)?")
_CLAUSE_END = re.compile(r"[.,;:!?\n]")


@dataclass(frozen=True)
class Grammar:
    """Insults (word beginnings, or whole words ending in ``$``) and what clauses are worth."""

    insults: tuple[str, ...]
    weights: tuple[tuple[str, float], ...]
    prior: float


def _insult_machine(insults: tuple[str, ...]) -> ahocorasick.Automaton:
    machine = ahocorasick.Automaton()
    for stem in (*insults, *[f"{w}$" for w in THREATS]):
        machine.add_word(stem.rstrip("$"), stem)
    if len(machine):
        machine.make_automaton()
    return machine


def clause_classes(text: str, machine: ahocorasick.Automaton) -> Counter:
    """Count the classes of the clauses of a text that hold an insult or a threat."""
    low = text.lower()
    clauses: dict[int, tuple[int, int, bool]] = {}
    last_end = -1
    for end, stem in machine.iter(low) if len(machine) else ():
        start = end + 1 - len(stem.rstrip("$"))
        inside = start > 0 and low[start - 1].isalpha()
        longer = stem.endswith("$") and end + 1 < len(low) and low[end + 1].isalpha()
        if inside or longer or start <= last_end:
            continue
        word_end = end + 1
        while word_end < len(low) and low[word_end].isalpha():
            word_end += 1
        last_end = word_end - 1
        clauses[start] = (start, word_end, stem.rstrip("$") in THREATS)
    found: Counter = Counter()
    at = 0
    for start, end, threat in clauses.values():
        before = at
        for stop in _CLAUSE_END.finditer(low, at, start):
            before = stop.end()
        at = before
        stop = _CLAUSE_END.search(low, end)
        ahead = set(_WORD.findall(low[before:start]))
        words = ahead | set(_WORD.findall(low[end : stop.start() if stop else len(low)]))
        if words.intersection(REPORTING):
            found["reported"] += 1
        elif ahead.intersection(NEGATIONS):
            found["negated"] += 1
        elif words.intersection(TARGETS):
            found["threat" if threat else "aimed"] += 1
        elif not threat:  # a threat needs somebody it is aimed at
            found["plain"] += 1
    return found


def _stems(word: str) -> list[str]:
    """Beginnings of a word, and the whole word marked with ``$``."""
    return [word[:n] for n in STEM_LENGTHS if len(word) >= n] + ([f"{word}$"] if len(word) > 2 else [])


def _learn_insults(sample: DataFrame, toxic: int, clean: int) -> tuple[str, ...]:
    """Word beginnings that are far commoner in toxic texts; only those reach the driver.

    A toxic text counts once for a stem, by the neighbours of its first use, and texts with the
    same neighbours there count as one. So neither copies of a text nor a word that one text
    repeats turn rare words into insults.
    """

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        clean_words: Counter = Counter()
        places: set[tuple[str, int]] = set()
        for batch in batches:
            for text, label in zip(batch["text"], batch["toxic"]):
                words = ["", *_WORD.findall(text.lower()), ""]
                if label:
                    first: dict[str, int] = {}
                    for before, word, after in zip(words, words[1:], words[2:]):
                        place = zlib.crc32(f"{before} {after}".encode())
                        for stem in _stems(word):
                            first.setdefault(stem, place)
                    places.update(first.items())
                else:
                    clean_words.update(words)
        good: Counter = Counter()
        for word, n in clean_words.items():
            for stem in _stems(word):
                good[stem] += n
        rows = chain(((s, p, 0) for s, p in places), ((s, None, n) for s, n in good.items()))
        while some := list(islice(rows, _ROWS)):
            yield pd.DataFrame(some, columns=["stem", "place", "good"]).astype({"place": "Int64"})

    ratio = ((F.col("bad") + 0.5) / (toxic + 1)) / ((F.col("good") + 0.5) / (clean + 1))
    told = (
        sample.mapInPandas(count, "stem string, place long, good long")
        .groupBy("stem", "place")
        .agg(F.sum("good").alias("good"))
        .groupBy("stem")
        .agg(F.count("place").alias("bad"), F.sum("good").alias("good"))
        .where((F.col("bad") * math.log((toxic + clean) / toxic) >= MIN_EVIDENCE) & (ratio >= MIN_RATIO))
        .orderBy(F.desc("bad"), "stem")
        .limit(MAX_INSULTS)
        .collect()
    )
    bad = {r["stem"]: r["bad"] for r in told}
    kept: list[str] = []
    for stem in sorted(bad):
        # The narrowest stem that still covers nearly all places of a wider one stands for it.
        narrower = [s for s in bad if len(s) > len(stem) and s.startswith(stem) and bad[s] >= 0.9 * bad[stem]]
        if not narrower and not any(stem.startswith(k) for k in kept):
            kept.append(stem)
    return tuple(kept)


def learn_grammar(labelled: DataFrame) -> Grammar:
    """Fit insults and clause weights on labelled texts (``text``, ``toxic`` 0 or 1).

    Callers bound the number of rows. Without toxic or without clean texts nothing can be told
    apart: there are no insults then, and every text scores 0.5.
    """
    sample = labelled.select(F.coalesce("text", F.lit("")).alias("text"), F.col("toxic").cast("int").alias("toxic"))
    sizes = {r["toxic"]: r["count"] for r in sample.groupBy("toxic").count().collect()}
    toxic, clean = sizes.get(1, 0), sizes.get(0, 0)
    if not toxic or not clean:
        return Grammar((), (), 0.0)
    insults = _learn_insults(sample, toxic, clean)

    def classes(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        machine = _insult_machine(insults)
        for batch in batches:
            rows = [(c, int(y)) for t, y in zip(batch["text"], batch["toxic"]) for c in clause_classes(t, machine)]
            yield pd.DataFrame(rows, columns=["class", "toxic"])

    seen = {
        (r["class"], r["toxic"]): r["count"]
        for r in sample.mapInPandas(classes, "class string, toxic int").groupBy("class", "toxic").count().collect()
    }
    weights = []
    for name in ("aimed", "plain", "threat", "negated", "reported"):
        # Two made-up texts of each label keep rare classes near what they usually mean.
        usual = 20.0 if name in ("aimed", "plain", "threat") else 2.0
        bad = (seen.get((name, 1), 0) + 2 * usual / (1 + usual)) / (toxic + 2)
        good = (seen.get((name, 0), 0) + 2 / (1 + usual)) / (clean + 2)
        odds = bad / good if (name, 1) in seen or (name, 0) in seen else usual
        weights.append((name, math.log(odds)))
    return Grammar(insults, tuple(weights), math.log(toxic / clean))


def toxicity(text: Column, grammar: Grammar) -> Column:
    """Probability that a text is toxic; null and empty texts get the score of no match."""
    weights = dict(grammar.weights)

    @F.arrow_udf("double")
    def score(texts: pa.Array) -> pa.Array:
        machine = _insult_machine(grammar.insults)
        out = []
        for text in texts:
            found = clause_classes(text.as_py() or "", machine)
            # One more clause of a class says less than the first one.
            sure = grammar.prior + sum(weights.get(c, 0.0) * (1 + math.log(n)) for c, n in found.items())
            out.append(1 / (1 + math.exp(-max(-30.0, min(30.0, sure)))))
        return pa.array(out, pa.float64())

    return score(text)


def document_toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every document; a fixed third of them is never learned from.

    The grammar is fitted on at most ``MAX_LABELLED`` labelled documents, chosen by a hash.
    """
    docs = spark.read.parquet(f"{data_dir}/documents.parquet").select("doc_id", "text")
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 3 == 1, F.lit(False))
    labels = (
        spark.read.parquet(f"{data_dir}/labels.parquet")
        .where(F.col("toxic").isin(0, 1) & F.col("doc_id").isNotNull() & ~held_out)
        .groupBy("doc_id")
        .agg(F.max("toxic").alias("toxic"))
        .orderBy(F.xxhash64("doc_id"), "doc_id")
        .limit(MAX_LABELLED)
    )
    sample = docs.join(F.broadcast(labels), "doc_id").select("text", "toxic")
    grammar = learn_grammar(sample)
    scored = docs.select("doc_id", held_out.alias("held_out"), toxicity(F.col("text"), grammar).alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= TOXIC_FROM).cast("int"))

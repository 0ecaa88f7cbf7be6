"""Licences of files, found with DataFrame operations only.

Wordings of the common licences are laid over every file wherever one of their telling words
stands, across line breaks and inside paragraphs, and compared with the words below by the cosine
of their sparse TF-IDF vectors. Files without a licence of their own inherit that of the licence
file in the nearest directory above them.
"""

from __future__ import annotations

import math
from collections import Counter

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidemark.llm.licence_texts import TEMPLATES, VARIANTS, Template

MIN_COSINE = 0.6
LICENCE_FILE = r"(?i)(^|/)(licen[sc]e|copying)[^/]*$"
# Words that a file may have more than the template, before and after the anchor.
SLACK = [(before, after) for before in (0, 3, 5) for after in (0, 3)]

# Words of running English, the commonest first. Nearly every text has them, so they weigh little.
COMMON_WEIGHT = 0.2
COMMON = "the of and to in a is for on that by this with are as or an any use".split()


def _vectors(templates: tuple[Template, ...]) -> tuple[list[dict[str, float]], list[float], dict[str, float], float]:
    """Unit vectors and lengths of the templates, the weight of each term, and that of any other term."""
    counts = [Counter(t.words) for t in templates]
    holders = Counter(t for c in counts for t in c)
    weight = {t: math.log((1 + len(counts)) / (1 + n)) + 1 for t, n in holders.items()}
    weight |= dict.fromkeys(COMMON, COMMON_WEIGHT)
    norms = [math.sqrt(sum((n * weight[t]) ** 2 for t, n in c.items())) for c in counts]
    vectors = [{t: n * weight[t] / norm for t, n in c.items()} for c, norm in zip(counts, norms)]
    return vectors, norms, weight, math.log(1 + len(counts)) + 1


def _words(text: Column) -> Column:
    """Words of a lower-case text, with names of versions and variants spelt in one way."""
    text = F.regexp_replace(text, "licence", "license")
    text = F.regexp_replace(text, r"(?:(?<=gpl)|\b)v(?:ersion|er)?[\s.]*(?=[0-9])", " version ")
    text = F.regexp_replace(text, r"\b(non|share|no)[\s-]+(?=commercial|alike|deriv)", "$1")
    text = F.regexp_replace(text, r"(?<![0-9.])([0-9]+)\.0(?!\.?[0-9])", "$1")
    return F.regexp_extract_all(text, F.lit(r"cc0|[a-z]+|[0-9]+(?:\.[0-9]+)*"), F.lit(0))


def find_licences(
    files: DataFrame, templates: tuple[Template, ...] = TEMPLATES, min_cosine: float = MIN_COSINE
) -> DataFrame:
    """Return ``path``, ``licence``, ``score`` and ``licence_path``, one row per distinct path.

    ``files`` has ``path`` (parts divided by ``/``) and ``text``. ``licence_path`` is the file that
    the licence was found in: the file itself, or the licence file it is inherited from.

    * Files without any licence, null and empty texts among them, have nulls unless they inherit.
    * A match counts only if it has the version and the variant that the template names.
    * Rows that repeat a path are versions of one file. Of all matches the one with the most
      matching words counts, each by its weight; ties go to the licence, then to the path, that
      comes first. Rows without a path are left out.
    """
    spark = files.sparkSession
    vectors, norms, weight, other = _vectors(templates)
    files = files.where(F.col("path").isNotNull()).select("path", F.lower(F.coalesce("text", F.lit(""))).alias("text"))

    # The templates are a fixed list of a few thousand terms, so they go to every executor.
    laid: dict[str, list] = {}
    for i, t in enumerate(templates):
        before = t.words.index(t.anchor)
        barred = [v for v in VARIANTS if v not in t.words]
        laid.setdefault(t.anchor, []).append((i, before, len(t.words) - before, list(t.needs), barred))
    plans = spark.createDataFrame(
        list(laid.items()),
        "anchor string, plans array<struct<template: int, before: int, after: int, needs: array<string>, barred: array<string>>>",
    )
    reach = max(p[1] for ps in laid.values() for p in ps) + 5, max(p[2] for ps in laid.values() for p in ps) + 3
    hint = "|".join(sorted({a.replace("license", "licen[sc]e") for a in laid}))
    # Exploding an array of one keeps the words from being cut anew for each use.
    words = files.where(F.col("text").rlike(rf"(?<![a-z])(?:{hint})(?![a-z]{{2}})")).select(
        "path", F.explode(F.array(_words(F.col("text")))).alias("words")
    )
    anchors = F.array(*[F.lit(a) for a in laid])
    places = F.filter(
        F.transform("words", lambda w, i: F.struct(w.alias("anchor"), i.alias("at"))), lambda p: F.array_contains(anchors, p["anchor"])
    )
    near = F.transform(
        places,
        lambda p: F.struct(
            p["anchor"].alias("anchor"),
            F.least(p["at"], F.lit(reach[0])).alias("at"),
            F.slice("words", F.greatest(p["at"] - reach[0], F.lit(0)) + 1, F.lit(sum(reach))).alias("words"),
        ),
    )
    around = words.select("path", F.explode(near).alias("p")).select("path", "p.*").join(F.broadcast(plans), "anchor")

    def passages(before: int, after: int) -> Column:
        def cut(p: Column) -> Column:
            start = F.greatest(F.col("at") - p["before"] - before, F.lit(0))
            said = F.slice("words", start + 1, F.col("at") + p["after"] + after - start)
            return F.struct(p["template"].alias("template"), said.alias("said"), p["needs"].alias("needs"), p["barred"].alias("barred"))

        return F.transform("plans", cut)

    agreeing = F.filter(
        F.concat(*[passages(*s) for s in SLACK]),
        lambda p: (F.size(F.array_except(p["needs"], p["said"])) == 0) & ~F.arrays_overlap(p["said"], p["barred"]),
    )
    # Grouped by what the sums below are grouped by, so that terms need not be shuffled again.
    held = (
        around.select("path", F.explode(agreeing).alias("p"))
        .select("path", "p.template", F.array_join("p.said", " ").alias("passage"))
        .groupBy("path", "template", F.xxhash64("passage").alias("passage_id"))
        .agg(F.min("passage").alias("passage"))
    )
    terms = (
        held.select("path", "template", "passage_id", F.explode(F.split("passage", " ")).alias("term"))
        .groupBy("path", "template", "passage_id", "term")
        .agg(F.count(F.lit(1)).alias("n"))
    )
    weights = spark.createDataFrame(list(weight.items()), "term string, weight double")
    shares = spark.createDataFrame(
        [(t, i, w) for i, v in enumerate(vectors) for t, w in v.items()], "term string, template int, share double"
    )
    value = F.col("n") * F.coalesce("weight", F.lit(other))
    scored = (
        terms.join(F.broadcast(weights), "term", "left")
        .join(F.broadcast(shares), ["term", "template"], "left")
        .groupBy("path", "template", "passage_id")
        .agg((F.sum(value * F.coalesce("share", F.lit(0.0))) / F.sqrt(F.sum(value * value))).alias("score"))
    )
    names = spark.createDataFrame(
        [(i, t.licence, norm) for i, (t, norm) in enumerate(zip(templates, norms))], "template int, licence string, norm double"
    )
    own = (
        scored.where(F.col("score") >= min_cosine)
        .join(F.broadcast(names), "template")
        .groupBy("path")
        .agg(F.min(F.struct((-F.round(F.col("score") * F.col("norm"), 6)).alias("down"), "licence", "score")).alias("best"))
        .select("path", "best.licence", F.least(F.lit(1.0), "best.score").alias("score"))
    )

    parent = F.regexp_extract("path", r"^(.*)/[^/]*$", 1)
    granted = (
        own.where(F.col("path").rlike(LICENCE_FILE))
        .groupBy(parent.alias("folder"))
        .agg(F.min(F.struct((-F.col("score")).alias("down"), "licence", "path")).alias("from"))
    )
    paths = files.select("path").distinct().join(own, "path", "left")
    parts = F.split("path", "/")
    above = F.transform(
        F.sequence(F.lit(0), F.size(parts) - 1), lambda n: F.struct(n.alias("depth"), F.array_join(F.slice(parts, 1, n), "/").alias("folder"))
    )
    inherited = (
        paths.where(F.col("licence").isNull())
        .select("path", F.explode(above).alias("at"))
        .select("path", "at.depth", "at.folder")
        .join(granted, "folder")
        .groupBy("path")
        .agg(F.max_by("from", "depth").alias("from"))
    )
    return paths.join(inherited, "path", "left").select(
        "path",
        F.coalesce("licence", "from.licence").alias("licence"),
        F.coalesce(F.col("score"), -F.col("from.down")).alias("score"),
        F.when(F.col("licence").isNotNull(), F.col("path")).otherwise(F.col("from.path")).alias("licence_path"),
    )

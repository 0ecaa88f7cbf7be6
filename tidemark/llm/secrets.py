"""Secret scan of a whole history with an incremental blob ledger.

Every version of every file is addressed by the hash of its content. The ledger remembers
which rule versions have seen which blob, so a run scans only new blobs, and old blobs only
for new or changed rules. Findings are then joined back to every path that ever held the blob.
"""

from __future__ import annotations

import hashlib
import re
import uuid
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.context import checkpoint_dir, path_exists


@dataclass(frozen=True)
class Rule:
    """Finds ``pattern`` in ASCII; a match counts if ``group`` has ``least`` characters.

    ``needs`` lists texts of which a match holds one at least; it only saves time.
    """

    kind: str
    pattern: str
    group: int
    least: int
    needs: tuple[str, ...] = ()

    @property
    def version(self) -> str:
        """Name that changes whenever the rule would find something else."""
        said = f"{self.pattern}|{self.group}|{self.least}".encode()
        return f"{self.kind}@{hashlib.sha256(said).hexdigest()[:16]}"


RULES = (
    Rule(
        "assign",
        r"""(?i:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
        1,
        8,
        (":", "="),
    ),
    Rule("access", "AKIA[A-Z0-9]+", 0, 16, ("AKIA",)),
    # Runs below 32 digits fail anyway and hold no longer run, so they are never matched.
    Rule("hex", "[0-9a-f]{32,}", 0, 32),
    # A block that is cut off before its end is found by its first line.
    Rule(
        "private_key",
        r"-----BEGIN\x20[A-Z0-9\x20]*?PRIVATE\x20KEY(?:\x20BLOCK)?-----"
        r"(?:(?:(?!-----)[\x00-\x7F])*+-----END\x20[A-Z0-9\x20]*?PRIVATE\x20KEY(?:\x20BLOCK)?-----)?",
        0,
        1,
        ("PRIVATE KEY",),
    ),
    Rule(
        "github",
        r"(?<![A-Za-z0-9])(?:gh[pousr]_[A-Za-z0-9]{36,}|github_pat_[A-Za-z0-9_]{36,})",
        0,
        40,
        ("ghp_", "gho_", "ghu_", "ghs_", "ghr_", "github_pat_"),
    ),
    Rule("slack", r"(?<![A-Za-z0-9])(?:xox[a-z]|xapp)-[A-Za-z0-9-]{10,}", 0, 15, ("xox", "xapp-")),
    Rule("jwt", r"(?<![A-Za-z0-9_-])eyJ[A-Za-z0-9_-]++\.eyJ[A-Za-z0-9_-]++\.[A-Za-z0-9_-]*+", 0, 20, ("eyJ",)),
    # The scheme is bounded, so that long words without one stay linear.
    Rule(
        "url_password",
        r"""(?<![A-Za-z0-9])[A-Za-z][A-Za-z0-9+.-]{0,30}://[^\x00-\x20"'<>/?\#:@\x7F-\xFF]*+:"""
        r"""([^\x00-\x20"'<>/?\#@\x7F-\xFF]++)@[A-Za-z0-9.\[-]+""",
        1,
        1,
        ("://",),
    ),
)
# Kinds that the digest of a document's secrets covers; it stays the same when rules are added.
BASE_KINDS = ("assign", "access", "hex")
_FOUND = "array<struct<rule: string, start: long, end: long>>"


def find_spans(text: str, rule: Rule, pattern: re.Pattern) -> list[tuple[int, int]]:
    """Spans of a rule in one text in code points; leftmost matches, failing ones dropped."""
    data = text.encode("utf-8", "surrogatepass")
    if rule.needs and not any(n.encode() in data for n in rule.needs):
        return []
    out, at, chars = [], 0, 0
    for m in pattern.finditer(data):
        if m.end(rule.group) - m.start(rule.group) >= rule.least:
            chars += len(data[at : m.start()].decode("utf-8", "surrogatepass"))
            at = m.start()
            out.append((chars, chars + m.end() - m.start()))  # a match is ASCII
    return out


def _scan(rules: tuple[Rule, ...]):
    by_version = {r.version: (r, re.compile(r.pattern.encode())) for r in rules}

    @F.arrow_udf(_FOUND)
    def scan(texts: pa.Array, wanted: pa.Array) -> pa.Array:
        rows = []
        for text, versions in zip(texts, wanted):
            said = text.as_py() or ""
            rows.append(
                [
                    {"rule": v, "start": a, "end": b}
                    for v in versions.as_py()
                    for a, b in find_spans(said, *by_version[v])
                ]
            )
        kind = pa.list_(pa.struct([("rule", pa.string()), ("start", pa.int64()), ("end", pa.int64())]))
        return pa.array(rows, kind)

    return scan


def scan_history(versions: DataFrame, ledger: str, rules: tuple[Rule, ...] = RULES) -> DataFrame:
    """Find secrets in every ``text`` of ``versions`` (``path``, ``text``), scanning what is new.

    ``ledger`` is a folder shared by all executors; it is created on the first run and only ever
    added to. Returns one row per input row: ``path``, ``blob`` and ``found``, an array of
    (``kind``, ``start``, ``end``) ordered by start and then by the order of ``rules``.

    * A null text is an empty one. A null path is a path like any other.
    * Repeated rows come back as often as they went in; their blob is scanned once.
    * An empty input gives an empty result and leaves the ledger as it is.
    """
    spark = versions.sparkSession
    names = [r.version for r in rules]
    versions = versions.select("path", F.coalesce("text", F.lit("")).alias("text"))
    versions = versions.withColumn("blob", F.unhex(F.sha2("text", 256)))
    holders = versions.select("path", "blob")
    wanted = F.array(*[F.lit(n) for n in names])
    # One holder of each blob is read again. Only ids are grouped, so a text that a third of
    # all files share costs no more than any other.
    todo = holders.groupBy("blob").agg(F.min("path").alias("path"))
    if path_exists(spark, ledger):
        seen = (
            spark.read.parquet(ledger)
            .where(F.col("rule").isin(names))
            .groupBy("blob")
            .agg(F.collect_set("rule").alias("seen"))
        )
        todo = todo.join(seen, "blob", "left")
        wanted = F.array_except(wanted, F.coalesce("seen", F.array().cast("array<string>")))
    todo = todo.select(F.col("blob").alias("of"), F.col("path").alias("at"), wanted.alias("wanted"))
    todo = todo.where(F.size("wanted") > 0)
    fresh = versions.join(todo, F.col("path").eqNullSafe(F.col("at")) & (F.col("blob") == F.col("of")))
    scanned = fresh.select("blob", "wanted", _scan(rules)("text", "wanted").alias("spans"))
    scanned.select(
        "blob",
        F.explode("wanted").alias("rule"),
        F.col("spans"),
    ).select(
        "blob",
        "rule",
        F.transform(
            F.filter("spans", lambda s: s["rule"] == F.col("rule")),
            lambda s: F.struct(s["start"].alias("start"), s["end"].alias("end")),
        ).alias("spans"),
    ).write.mode("append").parquet(ledger)

    order = F.create_map(*[x for i, r in enumerate(rules) for x in (F.lit(r.version), F.lit(i))])
    kinds = F.array(*[F.lit(r.kind) for r in rules])
    found = (
        spark.read.parquet(ledger)
        .where(F.col("rule").isin(names) & (F.size("spans") > 0))
        .dropDuplicates(["blob", "rule"])  # holders that repeat a row, or runs side by side
        .select("blob", order[F.col("rule")].alias("rank"), F.explode("spans").alias("s"))
        .groupBy("blob")
        .agg(F.array_sort(F.collect_list(F.struct("s.start", "rank", "s.end"))).alias("spans"))
    )
    named = F.transform(
        F.coalesce("spans", F.array().cast("array<struct<start: long, rank: int, end: long>>")),
        lambda s: F.struct(F.get(kinds, s["rank"]).alias("kind"), s["start"].alias("start"), s["end"].alias("end")),
    )
    return holders.join(found, "blob", "left").select("path", "blob", named.alias("found"))


def document_secrets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Secrets of every document: counts and a digest of the base kinds, and the spans of all kinds.

    The documents are scanned as a history of their own with a new ledger.
    """
    docs = spark.read.parquet(f"{data_dir}/documents.parquet").select(F.col("doc_id").alias("path"), "text")
    ledger = f"{checkpoint_dir(spark)}/secret-ledger-{uuid.uuid4().hex}"
    found = scan_history(docs, ledger)

    def told(spans: Column) -> Column:
        texts = F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"].cast("string"), s["end"].cast("string")))
        return F.array_join(texts, ",")

    def count(kind: str) -> Column:
        return F.size(F.filter("found", lambda s: s["kind"] == kind)).cast("long")

    return found.select(
        F.col("path").alias("doc_id"),
        count("assign").alias("n_assign"),
        count("access").alias("n_access"),
        count("hex").alias("n_hex"),
        F.sha2(told(F.filter("found", lambda s: s["kind"].isin(*BASE_KINDS))), 256).alias("base_sha256"),
        told(F.col("found")).alias("spans"),
    )

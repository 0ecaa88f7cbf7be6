"""Personal data in texts, found with Spark SQL functions only.

Regular expressions propose spans, checksums (Luhn for cards, mod-97 for bank accounts) confirm
them, and words nearby raise the score of those that stay.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

CONTEXT_CHARS = 40
_SPAN = "array<struct<kind: string, start: long, end: long, score: double>>"


def _digits(match: Column) -> Column:
    return F.regexp_replace(match, "[^0-9]", "")


def _chars(text: Column) -> Column:
    return F.filter(F.split(text, ""), lambda c: c != "")


def passes_luhn(match: Column) -> Column:
    """Whether the digits of a text pass the Luhn check."""
    doubled = F.transform(
        _chars(F.reverse(_digits(match))),
        lambda d, i: F.when(i % 2 == 0, d.cast("int")).otherwise((d.cast("int") * 2) % 10 + F.floor(d.cast("int") / 5)),
    )
    return F.aggregate(doubled, F.lit(0).cast("long"), lambda a, d: a + d) % 10 == 0


def passes_mod97(match: Column) -> Column:
    """Whether an account number, its first four characters put last, leaves 1 modulo 97."""
    match = F.regexp_replace(match, "[^A-Z0-9]", "")
    turned = F.concat(F.substring(match, 5, 64), F.substring(match, 1, 4))
    values = F.transform(
        _chars(turned), lambda c: F.when(c.rlike("[0-9]"), c.cast("int")).otherwise(F.ascii(c) - 55)
    )
    rest = F.aggregate(values, F.lit(0), lambda a, v: F.when(v > 9, a * 100 + v).otherwise(a * 10 + v).cast("int") % 97)
    return rest == 1


def _part_limits(match: Column) -> Column:
    """Whether no part between dots is above 255, leading zeros and long parts included."""
    parts = F.split(match, r"\.")
    return F.forall(parts, lambda p: F.char_length(F.ltrim(p, F.lit("0"))) <= 3) & F.forall(
        parts, lambda p: F.coalesce(F.substring(F.ltrim(p, F.lit("0")), 1, 3).try_cast("int"), F.lit(0)) <= 255
    )


def _digit_count(low: int, high: int) -> Callable[[Column], Column]:
    return lambda match: F.char_length(_digits(match)).between(low, high)


# Characters of an account number by country. They tell where a number in groups ends when words
# in capitals follow it.
ACCOUNT_LENGTHS = {
    15: "NO",
    16: "BE",
    18: "DK FI FK FO GL NL SD",
    19: "MK SI",
    20: "AT BA EE KZ LT LU MN XK",
    21: "CH HR LI LV",
    22: "BG BH CR DE GB GE IE ME RS VA",
    23: "AE GI IL IQ OM SO TL",
    24: "AD CZ ES MD PK RO SA SE SK TN VG",
    25: "LY PT ST",
    26: "IS TR",
    27: "BI DJ FR GR IT MC MR SM",
    28: "AL AZ BY CY DO GT HN HU LB NI PL SV",
    29: "BR EG PS QA UA",
    30: "JO KW MU YE",
    31: "MT SC",
    32: "LC",
    33: "RU",
}


def _account_pattern() -> str:
    """Account numbers in one run, or in groups of four with single spaces between them."""
    grouped = []
    for length, countries in ACCOUNT_LENGTHS.items():
        full, rest = divmod(length - 4, 4)
        last = rf"[\x20\xA0][A-Z0-9]{{{rest}}}" if rest else ""
        grouped.append(rf"(?:{countries.replace(' ', '|')})[0-9]{{2}}(?:[\x20\xA0][A-Z0-9]{{4}}){{{full}}}{last}")
    forms = "|".join([r"[A-Z]{2}[0-9]{2}[A-Z0-9]{11,30}", *grouped])
    return rf"(?<![A-Za-z0-9])(?:{forms})(?![A-Za-z0-9])"


@dataclass(frozen=True)
class Detector:
    """Proposes ``pattern`` where ``hint`` occurs; ``confirm`` says which proposals stay.

    The patterns never try the same characters twice, so that long runs stay linear.
    """

    kind: str
    pattern: str
    hint: Callable[[Column], Column]
    confirm: Callable[[Column], Column]
    score: float
    context: str


DETECTORS = (
    Detector(
        "email",
        r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
        lambda t: F.contains(t, F.lit("@")),
        lambda m: F.lit(True),
        0.9,
        "mail|contact|write to",
    ),
    Detector(
        "ip",
        r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++",
        lambda t: t.rlike(r"[0-9]\.[0-9]"),
        _part_limits,
        0.6,
        r"\bip\b|address|host|server|login",
    ),
    Detector(
        "card",
        r"[0-9](?:[\x20-]?[0-9])++",
        lambda t: t.rlike(r"[0-9](?:[\x20-]?[0-9]){12}"),
        lambda m: _digit_count(13, 19)(m) & passes_luhn(m),
        0.7,
        "card|credit|visa|payment",
    ),
    Detector(
        "phone",
        r"\+[0-9][\x20().0-9-]+[0-9]",
        lambda t: t.rlike(r"\+[0-9]"),
        _digit_count(9, 15),
        0.6,
        r"phone|\btel|call|mobile|fax",
    ),
    Detector(
        "iban",
        _account_pattern(),
        lambda t: t.rlike(r"[A-Z]{2}[0-9]{2}(?:[A-Z0-9]{11}|[\x20\xA0][A-Z0-9]{4}[\x20\xA0])"),
        passes_mod97,
        0.8,
        "iban|account|bank",
    ),
)


def _spans(text: Column, d: Detector) -> Column:
    """Confirmed spans of one detector, in code points.

    Splitting at the pattern gives the gaps between its matches; the running sum of both
    lengths gives the positions, and the gaps' ends hold the context.
    """
    gaps = F.split(text, d.pattern, -1)
    matches = F.regexp_extract_all(text, F.lit(d.pattern), F.lit(0))

    def near(pair: Column) -> Column:
        around = F.concat(F.right(pair["before"], F.lit(CONTEXT_CHARS)), F.lit(" "), F.left(pair["after"], F.lit(CONTEXT_CHARS)))
        return F.when(F.lower(around).rlike(d.context), (1 + d.score) / 2).otherwise(d.score)

    def step(state: Column, pair: Column) -> Column:
        start = state["at"] + F.char_length(pair["before"])
        end = start + F.char_length(pair["match"])
        span = F.struct(F.lit(d.kind).alias("kind"), start.alias("start"), end.alias("end"), near(pair).alias("score"))
        found = F.when(d.confirm(pair["match"]), F.concat(state["found"], F.array(span))).otherwise(state["found"])
        return F.struct(end.alias("at"), found.cast(_SPAN).alias("found"))

    # One struct holds both arrays, so that each is computed once.
    both = F.array(F.struct(gaps.alias("gaps"), matches.alias("matches")))
    pairs = F.flatten(
        F.transform(
            both,
            lambda b: F.transform(
                b["matches"],
                lambda m, i: F.struct(
                    m.alias("match"), F.get(b["gaps"], i).alias("before"), F.get(b["gaps"], i + 1).alias("after")
                ),
            ),
        )
    )
    start = F.struct(F.lit(0).cast("long").alias("at"), F.array().cast(_SPAN).alias("found"))
    found = F.aggregate(pairs, start, step, lambda s: s["found"])
    return F.when(d.hint(text), found).otherwise(F.array().cast(_SPAN))


def find_personal_data(docs: DataFrame, detectors: tuple[Detector, ...] = DETECTORS) -> DataFrame:
    """Return ``doc_id`` and ``found``, one row per input row.

    ``found`` holds (``kind``, ``start``, ``end``, ``score``) by detector, then by start; spans of
    different kinds may overlap. Null and empty texts hold nothing; repeated rows come back as
    often as they went in; other columns are not read.
    """
    text = F.coalesce("text", F.lit(""))
    return docs.select("doc_id", F.concat(*[_spans(text, d) for d in detectors]).alias("found"))


def document_personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Personal data of every document: counts, all spans, a digest and the highest score."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet").select("doc_id", "text")
    found = find_personal_data(docs)
    base = ("email", "ip", "card", "phone")

    def told(spans: Column) -> Column:
        texts = F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"].cast("string"), s["end"].cast("string")))
        return F.array_join(texts, ",")

    def count(kind: str) -> Column:
        return F.size(F.filter("found", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")

    return found.select(
        "doc_id",
        *[count(kind) for kind in base],
        F.sha2(told(F.filter("found", lambda s: s["kind"].isin(*base))), 256).alias("base_sha256"),
        told(F.col("found")).alias("spans"),
        F.array_max(F.transform("found", lambda s: s["score"])).alias("max_score"),
    )

"""Column expressions shared by the lineage jobs.

All helpers return :class:`pyspark.sql.Column` expressions built from Spark's own
functions, so they stay inside whole-stage code generation.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

ATTR_MAP = "map<string,string>"


def col_or(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def node_id(system: str, node_type: str, env: str | Column, name: str | Column) -> Column:
    """Node ids read ``{system}:{type}:{env}:{qualified_name}``.

    Names may contain ``:``, so an id is never split to recover its parts.
    """
    return F.concat(F.lit(f"{system}:{node_type}:"), col_or(env), F.lit(":"), col_or(name))


def topic_id(env: str | Column, topic: str | Column) -> Column:
    return node_id("confluent", "kafka_topic", env, topic)


def json_attributes(text: str | Column) -> Column:
    """Parse a JSON object into ``map<string,string>``.

    Strings stay as they are, numbers and booleans become their JSON text, nested
    objects and lists become compact JSON text and a JSON null stays a null value.
    Text that is not a JSON object gives null.
    """
    return F.from_json(col_or(text), ATTR_MAP)


def empty_if_null_map(c: str | Column) -> Column:
    return F.coalesce(col_or(c), F.create_map().cast(ATTR_MAP))


def empty_if_null_array(c: str | Column) -> Column:
    return F.coalesce(col_or(c), F.array().cast("array<string>"))


def nonempty(c: str | Column) -> Column:
    """Null when the text is null or empty."""
    return F.nullif(col_or(c), F.lit(""))


def is_blank(c: str | Column) -> Column:
    c = col_or(c)
    return c.isNull() | (c == F.lit(""))


# Namespace UUID of the DNS namespace used by UUID version 5 (RFC 4122, appendix C).
_DNS_NAMESPACE_HEX = "6ba7b8109dad11d180b400c04fd430c8"


def uuid5_dns(name: str | Column) -> Column:
    """UUID version 5 of ``name`` in the DNS namespace, as lower-case text.

    SHA-1 over the namespace bytes followed by the UTF-8 name; the version nibble is
    set to 5 and the variant bits to ``10``.
    """
    digest = F.sha1(F.concat(F.unhex(F.lit(_DNS_NAMESPACE_HEX)), F.encode(col_or(name), "UTF-8")))
    variant_nibble = F.lower(
        F.conv(
            (F.conv(F.substring(digest, 17, 1), 16, 10).cast("int").bitwiseAND(3))
            .bitwiseOR(8)
            .cast("string"),
            10,
            16,
        )
    )
    return F.concat_ws(
        "-",
        F.substring(digest, 1, 8),
        F.substring(digest, 9, 4),
        F.concat(F.lit("5"), F.substring(digest, 14, 3)),
        F.concat(variant_nibble, F.substring(digest, 18, 3)),
        F.substring(digest, 21, 12),
    )


def glob_to_regex(pattern: str) -> str:
    """Anchored, case-sensitive regex for a glob where ``*`` is any text and ``?`` one character."""
    out = []
    for ch in pattern:
        if ch == "*":
            out.append(".*")
        elif ch == "?":
            out.append(".")
        else:
            out.append("\\Q" + ch + "\\E" if not ch.isalnum() else ch)
    return "^(?s)" + "".join(out) + "$"


def parse_time_text(text: str | Column) -> Column:
    """Parse a catalog time text.

    Digits only and positive means epoch milliseconds; otherwise an ISO-8601 time,
    one without a zone being UTC. Anything else (``0``, ``-1``, ``n/a``, empty) is null.
    """
    t = F.trim(col_or(text))
    digits = t.rlike("^[0-9]+$")
    as_long = t.try_cast("bigint")
    return F.when(digits & (as_long > 0), F.timestamp_millis(as_long)).when(~digits, iso_time(t))


def iso_time(text: str | Column) -> Column:
    """ISO-8601 text to timestamp (a text without zone is UTC); null when it is not ISO-8601."""
    t = col_or(text)
    return F.when(
        t.rlike(r"^\d{4}-\d{2}-\d{2}([T ]\d{2}:\d{2}(:\d{2}(\.\d+)?)?)?(Z|[+-]\d{2}(:?\d{2})?)?$"),
        t.try_cast("timestamp"),
    )

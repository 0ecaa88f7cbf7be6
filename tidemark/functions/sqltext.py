"""Table names in stream-SQL statement text, as column expressions.

A statement is cut into tokens once: names (with all their quoted and dotted parts), text
literals and single signs. Names are then picked by the words that stand before them, so a
keyword inside a literal or a quoted name is never taken for one.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_PART = r"""(?:`[^`]*`|"[^"]*"|[^\s`"'(),;=.]+)"""
# A name that opens a parenthesis keeps it: it is a function or a column list, not a table.
_TOKEN = rf"{_PART}(?:\.{_PART})*\(?|'[^'\n]*'|[(),;=]"
_SESSION_COMMANDS = r"""(?i)^(?:\s*SET\s(?:'[^']*'|[^';])*;)+"""
WINDOW_FUNCTIONS = ("TUMBLE", "HOP", "CUMULATE", "SESSION")

# Words that follow FROM or JOIN in statement text without naming a table.
NOT_TABLE_NAMES = (
    "select",
    "where",
    "group",
    "having",
    "order",
    "limit",
    "values",
    "set",
    "tumble",
    "hop",
    "cumulate",
    "session",
)


def strip_leading_sets(text: Column) -> Column:
    """Remove the SET commands a SQL workspace prepends, and surrounding white space."""
    return F.regexp_replace(F.regexp_replace(text, _SESSION_COMMANDS, ""), r"^\s+|\s+$", "")


def _tokens_where(text: Column, wanted) -> Column:
    """Tokens for which ``wanted(tokens, position)`` holds; the text is cut only once."""
    tokens = F.array(F.regexp_extract_all(text, F.lit(_TOKEN), F.lit(0)))
    picked = F.transform(
        tokens,
        lambda all_: F.filter(F.transform(all_, lambda t, i: F.when(wanted(all_, i), t)), lambda t: t.isNotNull()),
    )
    return F.flatten(picked)


def _word(tokens: Column, at: Column) -> Column:
    return F.upper(F.when(at >= 0, F.get(tokens, at)))


def words_after(text: Column, *words: str) -> Column:
    """Every token that directly follows the given upper-case words."""

    def follows(tokens: Column, at: Column) -> Column:
        found = F.lit(True)
        for back, word in enumerate(reversed(words), 1):
            found = found & F.coalesce(_word(tokens, at - back) == word, F.lit(False))
        return found

    return _tokens_where(text, follows)


def last_segment(name: Column) -> Column:
    """Last part of a qualified name; quotes removed, dots inside quotes kept."""
    parts = F.regexp_extract_all(name, F.lit(_PART), F.lit(0))
    return F.translate(F.element_at(parts, -1), '`"', "")


def names_after(text: Column, *words: str) -> Column:
    """Tables named directly after the given words, by their last part; functions left out."""
    named = F.filter(words_after(text, *words), lambda t: ~t.endswith("(") & t.rlike("^[^'(),;=]"))
    return F.transform(named, last_segment)


def windowed_tables(text: Column) -> Column:
    """Tables passed as ``TABLE name`` to a window function."""

    def in_window(tokens: Column, at: Column) -> Column:
        opened = F.concat(F.coalesce(_word(tokens, at - 3), F.lit("")), F.lit(" "), F.coalesce(_word(tokens, at - 2), F.lit("")))
        return F.coalesce(_word(tokens, at - 1) == "TABLE", F.lit(False)) & opened.rlike(
            rf"(?:^| )(?:{'|'.join(WINDOW_FUNCTIONS)}) ?\($"
        )

    return F.transform(_tokens_where(text, in_window), last_segment)


def created_table(text: Column) -> Column:
    """Name that a statement starting with CREATE TABLE declares, else null."""
    after = F.regexp_replace(text, r"(?i)^CREATE\s+TABLE\s+(IF\s+NOT\s+EXISTS\s+)?", "CREATED ")
    name = F.regexp_replace(F.get(words_after(after, "CREATED"), F.lit(0)), r"\($", "")
    return F.when(text.rlike(r"(?i)^CREATE\s+TABLE\s"), last_segment(name))


def creates_from_query(text: Column) -> Column:
    """Whether a statement fills the table it creates from a query."""
    return created_table(text).isNotNull() & F.exists(words_after(text, "AS"), lambda t: F.upper(t).isin("SELECT", "WITH"))


def topic_option(text: Column) -> Column:
    """Value of the topic option of a table declaration, else null."""
    value = F.get(words_after(text, "'KAFKA.TOPIC'", "="), F.lit(0))
    return F.nullif(F.regexp_replace(value, "^'|'$", ""), F.lit(""))

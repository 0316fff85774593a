"""Text column helpers shared by catalogue and trap jobs."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# ASCII whitespace: space, tab, line feed, carriage return, form feed, vertical tab.
WS = r"[ \t\n\r\f\x0B]"


def clean_description(col: Column) -> Column:
    """Trim, delete line feeds, then collapse runs of two or more whitespace characters.

    Non-ASCII spaces such as U+00A0 are text and stay.  Invalid UTF-8 is
    repaired first.  Null stays null; applying it twice equals once.
    """
    text = F.make_valid_utf8(col)
    trimmed = F.regexp_replace(text, rf"^{WS}+|{WS}+\z", "")
    no_lf = F.regexp_replace(trimmed, r"\n", "")
    return F.regexp_replace(no_lf, rf"{WS}{{2,}}", " ")


def indent_lines(col: Column, indent: str = "      ") -> Column:
    """Collapse runs of spaces and tabs, then indent every line (an optional leading space is replaced)."""
    single = F.regexp_replace(col, r"[ \t]+", " ")
    return F.regexp_replace(single, r"(?md)^ ?", indent)


def split_type_value(col: Column) -> tuple[Column, Column]:
    """Split ``TYPE: value`` text into ``(type, value)``; ``(null, text)`` without such a prefix.

    A type is a name of letters, digits, ``_`` or ``-`` followed by ``': '``
    and at least one more character.
    """
    pattern = r"^([A-Za-z0-9_-]+): (?s:(.+))\z"
    has = col.rlike(r"^[A-Za-z0-9_-]+: (?s:.+)\z")
    kind = F.when(has, F.regexp_extract(col, pattern, 1))
    rest = F.when(has, F.regexp_extract(col, pattern, 2)).otherwise(col)
    return kind, rest

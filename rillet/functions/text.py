"""Text expressions: character-class gates, scrubbing and case-insensitive keys.

Character classes are evaluated by code point with Java regular expressions;
Spark's ``LIKE`` has no character classes.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Characters removed anywhere in a scrubbed value: tab, line feed, carriage return.
CONTROL_CHARS = "\t\n\r"

# Patterns that match one character outside a column's allowed class.
OUTSIDE_LETTERS_SPACE = "[^A-Za-z ]"          # ASCII letters and space
OUTSIDE_EMAIL = "[^A-Za-z0-9@._-]"             # ASCII letters, digits and @ . _ -
OUTSIDE_PHONE = "[^0-9 +()-]"                  # digits, space and + ( ) -
OUTSIDE_PRINTABLE_ASCII = "[^ -~]"             # printable ASCII, space to '~'


def outside_class(col: Column, pattern: str) -> Column:
    """True when ``col`` holds a character matched by ``pattern``; NULL is never flagged."""
    return F.coalesce(col.rlike(pattern), F.lit(False))


def strip_controls(col: Column) -> Column:
    """Delete every tab, LF and CR; nothing is put in their place."""
    return F.translate(col, CONTROL_CHARS, "")


def scrub(col: Column, null_as_empty: bool = False) -> Column:
    """Strip control characters, then leading and trailing spaces (spaces only).

    With ``null_as_empty`` a NULL is read as ``''`` first, otherwise NULL stays NULL.
    """
    if null_as_empty:
        col = F.coalesce(col, F.lit(""))
    return F.trim(strip_controls(col))


def blank_padded(col: Column) -> Column:
    """A value for comparisons that ignore trailing spaces, with NULL read as ``''``."""
    return F.rtrim(F.coalesce(col, F.lit("")))


def differs_beyond_trailing_spaces(new: Column, old: Column) -> Column:
    """True when ``new`` and ``old`` differ other than by trailing spaces (NULL counts as '')."""
    return blank_padded(new) != blank_padded(old)


def ci_key(col: Column) -> Column:
    """Comparison key that ignores case and trailing spaces; NULL stays NULL."""
    return F.lower(F.rtrim(col))


def any_of(conditions: list[Column]) -> Column:
    """OR of boolean columns; False for an empty list."""
    out = F.lit(False)
    for cond in conditions:
        out = out | cond
    return out

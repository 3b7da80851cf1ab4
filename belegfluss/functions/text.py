"""String helpers: Unicode-aware stripping, whitespace collapsing, cutting
with an ellipsis and splitting a document into lines.

Spark's ``trim`` removes only spaces, so stripping uses a Unicode
whitespace regex, which matches Python's ``str.strip`` on every ordinary
space, tab, newline and no-break space.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Unicode whitespace other than the line feed, for patterns confined to a line.
HSPACE = r"[\s&&[^\n]]"


def strip(c: Column) -> Column:
    """Remove leading and trailing Unicode whitespace."""
    return F.regexp_replace(c, r"(?U)^\s+|\s+$", "")


def collapse_spaces(c: Column) -> Column:
    """Turn every run of whitespace into one space and strip the ends."""
    return strip(F.regexp_replace(c, r"(?U)\s+", " "))


def blank_to_null(c: Column) -> Column:
    """Stripped text, or NULL where nothing is left."""
    s = strip(c)
    return F.when(s != "", s)


def vendor_key(c: Column) -> Column:
    """Vendor name as names are compared: stripped and lower-cased, NULL as ''."""
    return F.lower(strip(F.coalesce(c, F.lit(""))))


def cut(c: Column, n: int, marker: str = "...") -> Column:
    """First ``n`` characters plus ``marker`` when longer; NULL becomes ''."""
    s = F.coalesce(c, F.lit(""))
    return F.when(F.length(s) > n, F.concat(F.substring(s, 1, n), F.lit(marker))).otherwise(s)


def lines(text: Column) -> Column:
    """Split at line feeds only, keeping blank and trailing empty lines."""
    return F.split(F.coalesce(text, F.lit("")), "\n", -1)


def java_literal(term: str) -> str:
    """Escape a literal string for use inside a Java regular expression.

    Every ASCII character other than a letter or digit gets a backslash,
    which Java reads as that character itself.
    """
    out = []
    for ch in term:
        if ord(ch) < 128 and not ch.isalnum():
            out.append("\\" + ch)
        else:
            out.append(ch)
    return "".join(out)

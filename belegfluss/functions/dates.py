"""Date recognition: day-month-year numbers, German month names and
year-first dates, turned into real calendar dates.

An impossible date (31.02.2025) becomes NULL, so a pattern cascade can
fall through to its next pattern.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# The twelve German month names, January to December.
MONTHS = ["Januar", "Februar", "März", "April", "Mai", "Juni", "Juli",
          "August", "September", "Oktober", "November", "Dezember"]

MONTH_ALT = "(?:" + "|".join(MONTHS) + ")"
# Day, month and year separated by '.', '-' or '/'.
DMY = r"\d{1,2}[./-]\d{1,2}[./-]\d{4}"
YMD = r"\d{4}[./-]\d{1,2}[./-]\d{1,2}"
# Day, optional dot, whitespace, month name, whitespace, year (one line).
DAY_MONTH_NAME = r"\d{1,2}\.?[\s&&[^\n]]+" + MONTH_ALT + r"[\s&&[^\n]]+\d{4}"


def _month_map() -> Column:
    """Lower-cased month name to month number."""
    return F.create_map(*[x for i, m in enumerate(MONTHS) for x in (F.lit(m.lower()), F.lit(i + 1))])


def _real(dt: Column) -> Column:
    return F.when(dt >= F.lit("0001-01-01").cast("date"), dt)


def dmy_to_date(s: Column) -> Column:
    """Parse a matched day-month-year string like 5.8.2024 or 05/08/2024."""
    return _real(F.try_to_date(F.translate(s, "-/", ".."), "d.M.yyyy"))


def ymd_to_date(s: Column) -> Column:
    """Parse a matched year-first string like 2024-08-05 or 2024.8.5."""
    return _real(F.try_to_date(F.translate(s, "-/", ".."), "yyyy.M.d"))


def month_name_to_date(s: Column) -> Column:
    """Parse a matched '27. Dezember 2024' string, month name in any case."""
    parts = F.split(F.regexp_replace(F.lower(s), r"(?U)[.\s]+", " "), " ")
    month = F.try_element_at(_month_map(), F.try_element_at(parts, F.lit(2)))
    return _real(F.try_to_date(F.concat_ws(".", F.try_element_at(parts, F.lit(1)), month.cast("string"),
                                           F.try_element_at(parts, F.lit(3))), "d.M.yyyy"))


def iso_date(s: Column) -> Column:
    """A stripped yyyy-mm-dd string that is a real date, else NULL."""
    from belegfluss.functions.text import strip
    t = strip(s)
    return F.when(t.rlike(r"^\d{4}-\d{2}-\d{2}$"), ymd_to_date(t))

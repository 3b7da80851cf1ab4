"""Amount and number parsing and the text forms numbers take in rules.

Three spellings matter:

* document amounts: digits, optionally grouped by '.' in threes, then ','
  or '.' and two digits (``1.234,56`` is 1234.56);
* loose form numbers: digits with at most one '.' or ',' separator,
  rounded half up to two places;
* rule text: the two-place decimal with one trailing zero removed
  (``119.00`` -> ``119.0``, ``25.60`` -> ``25.6``), which is how reviewed
  numbers were written when rules were learned.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from belegfluss.functions.text import strip

# A document amount, with exactly two decimals; group 1 of this pattern captures it whole.
AMOUNT = r"((?:\d{1,3}(?:\.\d{3})+|\d+)[.,]\d{2})(?!\d)"

MONEY = "decimal(18,2)"
RATE = "decimal(5,2)"


def amount_value(c: Column) -> Column:
    """Decimal value of a matched document amount; '' or NULL gives NULL.

    The last three characters are the separator and two decimals; every
    '.' before them groups thousands.
    """
    s = F.coalesce(c, F.lit(""))
    n = F.length(s)
    whole = F.regexp_replace(F.substring(s, F.lit(1), n - 3), r"\.", "")
    frac = F.substring(s, n - 1, F.lit(2))
    return F.when(n >= 4, F.concat(whole, F.lit("."), frac).try_cast(MONEY))


def loose_number(c: Column, dtype: str = MONEY) -> Column:
    """Stripped digits with an optional single '.' or ',' decimal part,
    rounded half up to two places; anything else is NULL."""
    s = strip(c)
    ok = s.rlike(r"^\d+([.,]\d+)?$")
    wide = F.regexp_replace(s, ",", ".").try_cast("decimal(38,10)")
    return F.when(ok, F.round(wide, 2).try_cast(dtype))


def rule_text(c: Column) -> Column:
    """Text of a decimal as rules store it: two places, one trailing zero
    removed. NULL stays NULL."""
    two = F.round(c.cast("decimal(38,10)"), 2).cast("decimal(38,2)").cast("string")
    return F.regexp_replace(two, "0$", "")


def rule_text_of_form(c: Column) -> Column:
    """Form string as a rule compares it: blank becomes '0', a loose number
    becomes its rule text, any other text stays stripped."""
    s = strip(c)
    num = loose_number(s, "decimal(38,2)")
    return (F.when(s == "", F.lit("0"))
            .when(num.isNotNull(), rule_text(num))
            .otherwise(s))


def money_text(c: Column) -> Column:
    """Two decimals with a '.'; NULL stays NULL."""
    return F.round(c.cast("decimal(38,10)"), 2).cast("decimal(38,2)").cast("string")

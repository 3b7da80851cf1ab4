"""Personal data in texts: patterns propose spans, checksums confirm them, and
words nearby move the score of what remains.

All of it is built-in column expressions. The patterns never go back over
text they have read: possessive quantifiers and look-behinds keep the time linear
on long runs of letters or digits.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, functions as F

from belegfluss.llm.columns import let, total, totals_before

#: Code points before a span in which a context word counts.
NEARBY = 40


def digits(match: Column) -> Column:
    return F.regexp_replace(match, "[^0-9]", "")


def passes_luhn(number: Column) -> Column:
    """Luhn checksum of a string of digits."""
    def value(digit: Column, i: Column) -> Column:
        twice = digit.cast("int") * 2
        return F.when(i % 2 == 1, F.when(twice > 9, twice - 9).otherwise(twice)).otherwise(digit.cast("int")).cast("long")
    return total(F.transform(F.split(F.reverse(number), ""), value)) % 10 == 0


def passes_mod_97(account: Column) -> Column:
    """Checksum of an international bank account number without spaces."""
    moved = F.concat(F.substring(account, 5, 64), F.substring(account, 1, 4))
    numbers = F.array_join(F.transform(F.split(moved, ""), lambda c: F.when(
        c.between("A", "Z"), (F.ascii(c) - 55).cast("string")).otherwise(c)), "")
    rest = F.aggregate(F.split(numbers, ""), F.lit(0), lambda a, d: (a * 10 + d.cast("int")) % 97)
    return rest == 1


def _is_address(match: Column) -> Column:
    return F.forall(F.split(match, "\\."), lambda part: F.regexp_like(part, F.lit("^0*(25[0-5]|2[0-4][0-9]|1?[0-9]?[0-9])$")))


def _is_card(match: Column) -> Column:
    return let(digits(match), lambda d: F.length(d).between(13, 19) & passes_luhn(d))


#: Characters in an international bank account number, by the country codes that it starts with.
ACCOUNT_LENGTHS = {
    15: "NO", 16: "BE", 18: "DK FI FK FO GL NL SD", 19: "MK SI", 20: "AT BA EE KZ LT LU MN XK", 21: "CH HR LI LV",
    22: "BG BH CR DE GB GE IE ME RS VA", 23: "AE GI IL IQ OM SO TL", 24: "AD CZ ES MD PK RO SA SE SK TN VG",
    25: "AO CV GW LY MZ PT ST", 26: "DZ IR IS TR", 27: "BI CF CG CM DJ FR GA GQ GR IT KM MC MG MR SM TD",
    28: "AL AZ BF BJ BY CI CY DO GT HN HU LB MA ML NE NI PL SN SV TG", 29: "BR EG PS QA UA", 30: "JO KW MU YE", 31: "MT SC",
    32: "LC", 33: "RU",
}


def _account_pattern() -> str:
    """Account numbers, each as long as its country has them, so that none runs into the next word."""
    each = [f"(?:{codes.replace(' ', '|')})[0-9]{{2}}(?:\\x20?[A-Z0-9]){{{length - 4}}}+" for length, codes in ACCOUNT_LENGTHS.items()]
    return f"(?<![A-Za-z0-9])(?:{'|'.join(each)})(?![A-Za-z0-9])"


@dataclass(frozen=True)
class Kind:
    """What one kind of span looks like, and how sure a confirmed one is."""

    name: str
    needs: str                                  # no span without a match of this cheap pattern
    pattern: str
    confirm: Callable[[Column], Column]
    score: float
    context: str                                # words nearby that add to the score


KINDS = (
    Kind("email", "@",
         "(?:(?<![A-Za-z0-9._%+-])|\\G)[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\\.[A-Za-z0-9-]++)++",
         lambda m: F.lit(True), 0.8, "mail|contact|kontakt|correo|courriel"),
    Kind("ip", "[0-9]\\.[0-9]", "(?<![0-9])[0-9]++\\.[0-9]++\\.[0-9]++\\.[0-9]++", _is_address, 0.6, "ip|host|server|address"),
    Kind("card", "[0-9]", "[0-9](?:[\\x20-]?[0-9])++", _is_card, 0.7, "card|visa|karte|carte|tarjeta"),
    Kind("phone", "\\+[0-9]", "\\+[0-9][\\x20().0-9-]+[0-9]", lambda m: F.length(digits(m)).between(9, 15), 0.7,
         "phone|tel|call|fon|mobil"),
    Kind("iban", "[A-Z]{2}[0-9]{2}", _account_pattern(),
         lambda m: passes_mod_97(F.regexp_replace(m, "\\x20", "")), 0.8, "iban|account|konto|compte|cuenta"),
    Kind("local_phone", "0[0-9]",
         "(?<![0-9+.])0[0-9]{2,4}[\\x20/-][0-9]{3,4}[\\x20-]?[0-9]{2,5}(?![0-9])", lambda m: F.lit(True), 0.3,
         "phone|tel|call|fon|mobil"),
)


def _spans(text: Column, kind: Kind) -> Column:
    """Confirmed spans of one kind: kind, start, end, match and score."""
    def placed(found: Column, between: Column) -> Column:
        # A match starts after all earlier matches and all text between them.
        lengths = F.zip_with(found, F.slice(between, F.lit(2), F.size(found)), lambda m, t: (F.length(m) + F.length(t)).cast("long"))
        return let(totals_before(lengths), lambda before: F.transform(found, lambda m, i: span(
            m, (before[i] + F.length(between[0])).cast("long"))))

    def span(match: Column, start: Column) -> Column:
        return F.struct(F.lit(kind.name).alias("kind"), start.alias("start"), (start + F.length(match)).alias("end"),
                        match.alias("match"))

    def scored(s: Column) -> Column:
        from_ = F.greatest(s["start"] - NEARBY, F.lit(0))
        near = F.substr(text, (from_ + 1).cast("int"), (s["start"] - from_).cast("int"))
        bonus = F.when(F.regexp_like(near, F.lit(f"(?i)\\b(?:{kind.context})")), 0.3).otherwise(0.0)
        return F.struct(*[s[c].alias(c) for c in ("kind", "start", "end", "match")], (F.lit(kind.score) + bonus).alias("score"))

    pattern = F.lit(kind.pattern)
    all_spans = let(F.regexp_extract_all(text, pattern, F.lit(0)), lambda found: placed(found, F.split(text, kind.pattern, -1)))
    confirmed = F.transform(F.filter(all_spans, lambda s: kind.confirm(s["match"])), scored)
    return F.when(F.regexp_like(text, F.lit(kind.needs)), confirmed).otherwise(F.array())


def find_private_data(documents: DataFrame, key: str = "doc_id", text: str = "text", least: float = 0.5) -> DataFrame:
    """One row for each row: the key and ``spans``, an array of kind, start, end
    (code points, end exclusive), match and score, by kind and start.

    Matches that their checksum or length refutes are dropped; of the others,
    those that score ``least``. Null and empty texts have no spans. Other
    columns are not read."""
    whole = F.coalesce(F.col(text), F.lit(""))
    found = documents.select(F.col(key), *[_spans(whole, kind).alias(f"{kind.name}_spans") for kind in KINDS])
    spans = F.concat(*[F.col(f"{kind.name}_spans") for kind in KINDS])
    return found.select(key, F.filter(spans, lambda s: s["score"] >= least).alias("spans"))

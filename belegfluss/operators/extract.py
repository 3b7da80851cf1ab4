"""Field extraction from document text, as column expressions.

Every field is a cascade of patterns tried in priority order; the first
acceptable hit wins and carries a fixed confidence. All of it is built-in
Spark expressions evaluated in a few stacked projections over ``doc_text``
(see ``Layers``), with no Python on the executors. Texts are read where they
are stored; redelivered copies (rows equal in ``seq``) are dropped from the
narrow result. Only a table of few files is spread first (see ``spread``).

Pattern notes (Java regular expressions):

* ``(?U)`` makes ``\\s``, ``\\w`` and ``\\b`` Unicode-aware, ``(?iu)`` folds
  case beyond ASCII (umlauts), ``(?d)`` makes the line feed the only line
  terminator, so a ``\\r`` before it is ordinary whitespace;
* "within one line" patterns use ``[\\s&&[^\\n]]`` for whitespace and ``.``
  (which stops at ``\\n``) for gaps; net-amount gaps may cross lines;
* labels match inside words (``Net`` in ``Internet``), as German compounds
  need.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from itertools import count

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from belegfluss.functions.dates import (DAY_MONTH_NAME, DMY, YMD, dmy_to_date,
                                        month_name_to_date, ymd_to_date)
from belegfluss.functions.numbers import AMOUNT, MONEY, RATE, amount_value
from belegfluss.functions.text import HSPACE as H
from belegfluss.functions.text import java_literal, lines, strip
from belegfluss.operators.exclusion import is_excluded, is_long, list_patterns, without_terms


@dataclass(frozen=True)
class VendorProfile:
    """Vendor-specific knowledge the extraction uses.

    markers: case-insensitive substrings that, in the first 20 lines, mark
        the marketplace layout (vendor name in the header only).
    marketplace_names: exact vendor names tried first for the company.
    product_words: words that mark an item line where no other form is found.
    """
    markers: tuple[str, ...] = ("waldmeister",)
    marketplace_names: tuple[str, ...] = ("Waldmeister Versand GmbH",)
    product_words: tuple[str, ...] = ("tee", "energie", "bio", "XXL", "guayusa")
    marker_lines: int = 20
    top_lines: int = 15
    bottom_lines: int = 25


DEFAULT_PROFILE = VendorProfile()

# Legal forms that end a company name.
LEGAL_FORMS = ["GmbH", "AG", "UG", "OHG", "KG", "e.V.", "Inc.", "Ltd.", "Corp."]
# Words of priced lines that are charges or sums, not items.
CHARGE_WORDS = ["netto", "brutto", "gesamt", "subtotal", "total", "mwst", "ust", "vat", "zu zahlen", "versand", "porto",
                "rabatt", "skonto", "anzahlung", "guthaben"]
# Ends of compound words that make a line a charge or sum, as in Rechnungsbetrag.
CHARGE_ENDINGS = ["betrag", "summe", "preis", "kosten", "gebühr", "steuer"]
# Words in the heading of an item table.
HEADING_WORDS = ["bezeichnung", "artikel", "beschreibung", "leistung"]
# What stands before the name of a marketplace's seller.
SELLER_LABEL = "Verkauft von"
# The sentence that states the service date equals the invoice date.
SAME_DATE_SENTENCE = "rechnungsdatum entspricht dem leistungsdatum"


def _alt(words) -> str:
    return "(?:" + "|".join(java_literal(w) for w in words) + ")"


def _first(text: Column, pattern: str, group: int = 1) -> Column:
    """First match's group, or NULL when the pattern does not match. The pattern runs once."""
    return F.get(F.array_remove(F.array(F.regexp_extract(text, pattern, group)), ""), F.lit(0))


def _once(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)``, with ``value`` computed once however often it is used."""
    return F.get(F.transform(F.array(value), use), F.lit(0))


class Layers:
    """Intermediate columns that are computed once each.

    A pattern hit is used several times (tested, then taken, then ranked);
    written as one nested expression, Spark would evaluate it once per use,
    and once per array element where a lambda refers to it. ``keep`` names
    an expression as a column of a given layer instead; later layers refer
    to it by name, so every regular expression runs once per document.
    Layer 0 holds text-derived inputs, 1 raw pattern hits, 2 parsed
    candidates, 3 and 4 cascade results.
    """

    def __init__(self) -> None:
        self.layers: list[dict[str, Column]] = []
        self.folded: Column | None = None
        self._n = 0

    def keep(self, expr: Column, layer: int) -> Column:
        while len(self.layers) <= layer:
            self.layers.append({})
        name = f"_x{self._n}"
        self._n += 1
        self.layers[layer][name] = expr
        return F.col(name)

    def apply(self, df: DataFrame) -> DataFrame:
        for layer in self.layers:
            if layer:
                df = df.withColumns(layer)
        return df


def _cascade(hits: Sequence[Column], ranks: Sequence[int] | None = None) -> Column:
    """The first hit that is not NULL, as text after its rank (one digit, by
    default its place). Once there is one, later hits are not computed."""
    return F.coalesce(*[F.concat(F.lit(str(r)), hit.cast("string")) for r, hit in zip(ranks or range(1, 10), hits)])


def _keep_cascade(L: Layers, found: Column, layer: int) -> tuple[Column, Column]:
    """(value, rank) of a cascade, the value as text."""
    found = L.keep(found, layer)
    return L.keep(F.substr(found, F.lit(2)), layer + 1), L.keep(F.substring(found, 1, 1).cast("int"), layer + 1)


def _folded(text: Column, L: Layers) -> Column:
    """The text in lower case, in which labels are looked for before their patterns
    run. The letters translated are those that such patterns take for s and i."""
    if L.folded is None:
        L.folded = L.keep(F.lower(F.translate(text, "ſıİ", "sii")), 0)
    return L.folded


def _has(folded: Column, labels: Sequence[str]) -> Column:
    return F.greatest(*[folded.contains(x.lower()) for x in labels], F.lit(False))


# ---------------------------------------------------------------- layout

def zones(text: Column, profile: VendorProfile = DEFAULT_PROFILE, L: Layers | None = None
          ) -> dict[str, Column]:
    """Search zones of one document: lines, marker route, top and bottom."""
    ls = lines(text) if L is None else L.keep(lines(text), 0)
    n = F.size(ls)
    head = F.slice(ls, 1, profile.marker_lines)
    markers = [m.lower() for m in profile.markers]
    if markers:
        marker = F.exists(head, lambda l: F.greatest(*[F.lower(l).contains(m) for m in markers])
                          if len(markers) > 1 else F.lower(l).contains(markers[0]))
    else:
        marker = F.lit(False)
    top = F.slice(ls, 1, profile.top_lines)
    bottom = F.slice(ls, F.greatest(F.lit(1), n - (profile.bottom_lines - 1)), profile.bottom_lines)
    if L is not None:
        marker, top, bottom = L.keep(marker, 1), L.keep(top, 1), L.keep(bottom, 1)
    return {"lines": ls, "n_lines": n, "marker_route": marker, "top": top, "bottom": bottom}


def route_vendor_layout(doc_text: DataFrame, profile: VendorProfile = DEFAULT_PROFILE) -> DataFrame:
    """Search zones per upload: the header only for the marketplace layout,
    otherwise the footer, then the header.

    Returns seq, doc_id, marker_route, n_lines, top_lines and bottom_lines
    (NULL on the marker route), one row per distinct seq.
    """
    z = zones(F.col("text"), profile)
    return (doc_text.select(
        "seq", "doc_id",
        z["marker_route"].alias("marker_route"),
        z["n_lines"].cast("int").alias("n_lines"),
        z["top"].alias("top_lines"),
        F.when(~z["marker_route"], z["bottom"]).alias("bottom_lines"))
        .dropDuplicates(["seq"]))


# ---------------------------------------------------------------- company

_NAME_CHARS = r"[a-zA-ZÄÖÜäöüß&.\s]"
_LEGAL = _alt(LEGAL_FORMS)


def company_patterns(profile: VendorProfile = DEFAULT_PROFILE) -> list[tuple[int, str]]:
    """(rank, pattern) for vendor names; case-sensitive, run per stripped line."""
    pats = []
    if profile.marketplace_names:
        pats.append((1, "(" + _alt(profile.marketplace_names) + ")"))
    pats += [
        (2, rf"(?U)([A-ZÄÖÜ]{_NAME_CHARS}{{5,40}}{_LEGAL})"),
        (3, rf"(?U)^([A-ZÄÖÜ]{_NAME_CHARS}{{5,40}}{_LEGAL})\s*$"),
        (4, rf"(?U)^([A-ZÄÖÜ]{_NAME_CHARS}{{5,40}})\s*$"),
    ]
    return pats


def _company_in_zone(zone: Column, pattern: str, exclusion: str | None) -> Column:
    names = F.transform(zone, lambda l: strip(F.regexp_extract(l, pattern, 1)))
    return F.get(F.filter(names, lambda x: (x != "") & ~is_excluded(x, exclusion)), F.lit(0))


def company_columns(text: Column, pats: dict, profile: VendorProfile = DEFAULT_PROFILE,
                    L: Layers | None = None) -> tuple[Column, Column, Column]:
    """(company, confidence, pattern_rank) for a document text column."""
    L = L or Layers()
    z = zones(text, profile, L)
    ranks = [r for r, _ in company_patterns(profile)]
    top, bottom = ([_company_in_zone(lines_, p, pats[name]) for _, p in company_patterns(profile)] for name, lines_ in (
        ("company_top", L.keep(F.transform(z["top"], strip), 2)), ("company_bottom", L.keep(F.transform(z["bottom"], strip), 2))))
    name, rank = _keep_cascade(L, F.when(z["marker_route"], _cascade(top, ranks)).otherwise(_cascade(bottom + top, ranks * 2)), 3)
    return name, _company_confidence(name, z["marker_route"]), rank


# ---------------------------------------------------------------- amounts

# Patterns stand beside labels, one of which a text must have for the pattern to match.
_TOTAL, _PAYABLE = ["Gesamt", "Total", "Summe", "Endbetrag", "Rechnungsbetrag"], ["Zu zahlen", "Zahlbetrag"]
TOTAL_PATTERNS = [
    (_TOTAL, rf"(?iud){_alt(_TOTAL)}.*?{AMOUNT}"),
    (_PAYABLE, rf"(?iud){_alt(_PAYABLE)}.*?{AMOUNT}"),
    (["€"], rf"(?iumdU){AMOUNT}{H}*€{H}*$"),
    (["€"], rf"(?iumdU)€{H}*{AMOUNT}{H}*$"),
]

NET_PATTERNS = [
    (["Zwischensumme"], rf"(?iusU)Zwischensumme[:\s]*\(ohne[^)]+\)[:\s]*(?:USt\.[^€]*?)?{AMOUNT}\s*€"),
    (["Net"], rf"(?iusU)Net(?:to)?.*?{AMOUNT}"),
    (["Summe netto", "Zwischensumme"], rf"(?iusU)(?:Summe netto|Zwischensumme).*?{AMOUNT}"),
    (["Net"], rf"(?iusU){AMOUNT}\s*€?\s*net"),
]


def total_columns(text: Column, L: Layers | None = None) -> tuple[Column, Column, Column]:
    """(total_amount, confidence, n_equal): the largest of all total-like
    amounts; confidence grows with how many matches equal it."""
    L = L or Layers()
    folded = _folded(text, L)
    found = L.keep(F.concat(*[F.when(_has(folded, labels), F.regexp_extract_all(text, F.lit(p), 1)).otherwise(F.array().cast("array<string>"))
                              for labels, p in TOTAL_PATTERNS]), 1)
    values = L.keep(F.filter(F.transform(found, amount_value), lambda x: x.isNotNull()), 2)
    top = L.keep(F.array_max(values), 3)
    n = F.size(F.filter(values, lambda x: x == top))
    conf = F.when(top.isNull(), F.lit(0.0)).otherwise(
        F.round(F.least(F.lit(0.95), F.lit(0.60) + F.lit(0.15) * n), 2))
    return top.cast(MONEY), conf, F.when(top.isNotNull(), n).otherwise(F.lit(0)).cast("int")


def net_columns(text: Column, L: Layers | None = None) -> tuple[Column, Column, Column]:
    """(net_amount, confidence, pattern_rank): first match of the first
    net pattern that matches."""
    L = L or Layers()
    folded = _folded(text, L)
    raw, rank = _keep_cascade(L, _cascade([F.when(_has(folded, labels), _first(text, p)) for labels, p in NET_PATTERNS]), 1)
    value = L.keep(amount_value(raw), 3)
    return value, F.when(value.isNotNull(), F.lit(0.85)).otherwise(F.lit(0.0)), \
        F.when(value.isNotNull(), rank)


# ---------------------------------------------------------------- tax rate

_PCT = r"(\d+(?:[.,]\d+)?)"
_WHOLE_PCT = r"(?<![\d.,])(\d+)"
TAX_PATTERNS = [
    rf"(?iudU){_PCT}{H}*%{H}*(?:MwSt|USt|VAT|Steuer)",
    rf"(?iudU)(?:MwSt|USt|VAT).*?{_PCT}{H}*%",
    rf"(?iudU){_WHOLE_PCT}{H}*%.*?(?:MwSt|USt|Steuer)",
    rf"(?iudU)Steuersatz:?{H}*{_WHOLE_PCT}{H}*%",
    rf"(?iumdU){_WHOLE_PCT}{H}*%{H}*$",
]


def tax_columns(text: Column, low: float = 0, high: float = 25, L: Layers | None = None
                ) -> tuple[Column, Column, Column]:
    """(tax_rate, confidence, pattern_rank): each pattern's first match is
    read whole and accepted within [low, high]; a rejected value moves on
    to the next pattern."""
    L = L or Layers()
    rate = lambda raw: F.round(F.regexp_replace(raw, ",", ".").try_cast("decimal(38,10)"), 2)
    hits = [_once(rate(_first(text, p)), lambda v: F.when(v.between(low, high), v)) for p in TAX_PATTERNS]
    value, rank = _keep_cascade(L, F.when(text.contains("%"), _cascade(hits)), 1)
    return value.cast(RATE), F.when(value.isNotNull(), F.lit(0.90)).otherwise(F.lit(0.0)), rank


# ---------------------------------------------------------------- number

_WORD = r"([\p{L}\p{Nd}]+(?:[-/][\p{L}\p{Nd}]+)*)"
NUMBER_PATTERNS = [
    (rf"(?iudU)(?:Rechnung|Invoice|Bill).*?Nr\.?:?{H}+{_WORD}", 0.95),
    (rf"(?iudU)(?:Rechnungs|Invoice|Bill)[-{H[1:-1]}]*(?:Nr|Number|No)\.?:?{H}+{_WORD}", 0.95),
    (r"(\d{6,})", 0.70),
]


def number_columns(text: Column, L: Layers | None = None) -> tuple[Column, Column, Column]:
    """(number, confidence, pattern_rank): a labelled number, else the
    first run of six or more digits."""
    L = L or Layers()
    value, rank = _keep_cascade(L, _cascade([_first(text, p) for p, _ in NUMBER_PATTERNS]), 1)
    conf = F.coalesce(*[F.when(rank == i + 1, F.lit(c)) for i, (_, c) in enumerate(NUMBER_PATTERNS)],
                      F.lit(0.0))
    return value, conf, rank


# ---------------------------------------------------------------- dates

DATE_PATTERNS = [
    (rf"(?iudU)(?:Rechnungsdatum|Lieferdatum):?{H}+({DAY_MONTH_NAME})", "name", 0.95),
    (rf"(?iudU)(?:Rechnungsdatum|Datum|Date).*?({DMY})", "dmy", 0.95),
    (rf"(?iudU)({DAY_MONTH_NAME})", "name", 0.75),
    (rf"(?iudU)({DMY})", "dmy", 0.75),
    (rf"(?iudU)({YMD})", "ymd", 0.75),
]

SERVICE_PATTERNS = [
    (["Bestelldatum"], rf":?{H}+({DAY_MONTH_NAME})", "name"),
    (["Leistungsdatum", "Leistung vom"], rf".*?({DMY})", "dmy"),
    (["Ihre Bestellung vom", "Bestelldatum"], rf".*?({DMY})", "dmy"),
    (["Service", "Lieferdatum"], rf".*?({DMY})", "dmy"),
    (["Leistungszeitraum", "Service period", "Lieferung"], rf".*?({DMY})", "dmy"),
]

_PARSERS = {"name": month_name_to_date, "dmy": dmy_to_date, "ymd": ymd_to_date}


def date_columns(text: Column, L: Layers | None = None) -> tuple[Column, Column, Column]:
    """(date, confidence, pattern_rank): labelled, then unlabelled dates;
    an impossible date falls through to the next pattern."""
    L = L or Layers()
    value, rank = _keep_cascade(L, _cascade([_once(_first(text, p), _PARSERS[kind]) for p, kind, _ in DATE_PATTERNS]), 1)
    value = L.keep(value.cast("date"), 3)
    conf = F.coalesce(*[F.when(rank == i + 1, F.lit(c)) for i, (_, _, c) in enumerate(DATE_PATTERNS)],
                      F.lit(0.0))
    return value, conf, rank


def service_date_columns(text: Column, invoice_date: Column, L: Layers | None = None
                         ) -> tuple[Column, Column, Column]:
    """(service_date, confidence, pattern_rank): the invoice date when the
    text says both are equal, else a service-date pattern, else the
    invoice date."""
    L = L or Layers()
    same = L.keep(invoice_date.isNotNull() & _folded(text, L).contains(SAME_DATE_SENTENCE), 4)
    folded = _folded(text, L)
    hits = [F.when(_has(folded, labels), _once(_first(text, f"(?iudU){_alt(labels)}{p}"), _PARSERS[kind])) for labels, p, kind in SERVICE_PATTERNS]
    found, rank = _keep_cascade(L, _cascade(hits), 1)
    found = L.keep(found.cast("date"), 3)
    value = (F.when(same, invoice_date).when(found.isNotNull(), found).otherwise(invoice_date))
    conf = (F.when(same, F.lit(0.95)).when(found.isNotNull(), F.lit(0.85))
            .when(invoice_date.isNotNull(), F.lit(0.60)).otherwise(F.lit(0.0)))
    return value, conf, F.when(~same & found.isNotNull(), rank)


# ---------------------------------------------------------------- description

_PRICE = r" ?[|]? ?(?:€|EUR)? ?\d[\d.]*,\d\d ?(?:€|EUR)?$"
_QUANTITY = r" \d+ (?:St|Stk)\.$"
_CHARGE = rf"(?iuU)(?:\b{_alt(CHARGE_WORDS)}|{_alt(CHARGE_ENDINGS)})\b"
# A heading, not the label of a number or date (Artikel-Nr., Leistungsdatum).
_HEADING = rf"(?iuU){_alt(HEADING_WORDS)}(?![\w-]| Nr)"


def _heading(rows: Column) -> Column:
    """The first heading of an item table: its line, its number of cells and the cell that heads the names (from 1)."""
    def place(line: Column, i: Column) -> Column:
        cells = F.split(line, "[|]")
        return F.when(line.rlike(_HEADING) & ~line.rlike(_PRICE), F.struct(
            i.alias("at"), F.size(cells).alias("cells"), F.array_position(F.transform(cells, lambda c: c.rlike(_HEADING)), True).alias("name")))

    return F.array_min(F.transform(rows, place))


def item_name(line: Column, heading: Column) -> Column:
    """Name of the item on a line of a table or list: the cell below the heading of the names if the line has
    as many cells as the heading, else the first cell with a word in it. The price after
    the name, a number of pieces and the position or article number before it are left out."""
    word = r"(?U)\p{L}{2}"
    cells = F.split(line, "[|]")
    headed = F.when(F.size(cells) == heading["cells"], F.get(cells, (heading["name"] - 1).cast("int")))
    cell = F.filter(F.concat(F.array(headed), F.split(F.regexp_replace(line, _PRICE, ""), "[|]")), lambda c: c.rlike(word))
    return F.trim(F.regexp_replace(F.trim(F.get(cell, F.lit(0))), rf"^[\d.#]+ |{_PRICE}|{_QUANTITY}", ""))


#: Shortest item name that counts, and the characters of a name that are kept.
MIN_ITEM, MAX_ITEM = 9, 80


def items(text: Column, L: Layers, profile: VendorProfile = DEFAULT_PROFILE) -> Column:
    """Item lines of the invoice: place, at (the line), name and rank.

    The rank tells the form of the line. With a price at its end: a row of a table (1), a line that starts with an
    article number (2), another line (3). Without one: the line below a table's heading (4), the line below the seller of a
    marketplace, if it has a number after the name (5), an article number with a name and a quantity (6), a row
    of a table (7), and a line with a product word and no company on it (8). Charges and sums are no items.

    Priced lines below a heading form one list, whatever their forms, and come first (place 0);
    otherwise forms are preferred by rank. Each line is read once, in time linear in its length."""
    rows = L.keep(F.transform(F.split(text, "\r?\n"), lambda x: F.trim(F.regexp_replace(x, r"(?U)\s+", " "))), 0)
    heading = L.keep(_heading(rows), 1)

    def form(line: Column, i: Column) -> Column:
        found = (F.when(line.rlike(_PRICE), F.when(line.contains("|"), 1).when(line.rlike(r"^\d{4,} "), 2).otherwise(3))
                 .when(i == heading["at"], None).when(i == heading["at"] + 1, 4)
                 .when(line.rlike(r"^\p{L}.{19,} \d") & F.get(rows, i - 1).startswith(SELLER_LABEL), 5)
                 .when(line.rlike(r"^\d{4,} \p{L}.* \d"), 6)
                 .when(line.contains("|"), 7))
        if not profile.product_words:
            return found
        return found.when(line.rlike(rf"(?iu){_alt(profile.product_words)}") & ~line.rlike(_LEGAL), 8)

    ranked = F.filter(F.transform(rows, lambda line, i: F.struct(form(line, i).alias("rank"), i.alias("at"), line.alias("line"))),
                      lambda x: x["rank"].isNotNull() & ~x["line"].rlike(_CHARGE))
    return L.keep(F.transform(ranked, lambda x: F.struct(
        F.when((x["at"] > heading["at"]) & (x["rank"] < 4), 0).otherwise(x["rank"]).alias("place"), x["at"].alias("at"),
        item_name(x["line"], heading).alias("name"), x["rank"].alias("rank"))), 2)


def description_columns(text: Column, pats: dict, L: Layers | None = None,
                        profile: VendorProfile = DEFAULT_PROFILE) -> tuple[Column, Column, Column]:
    """(description, confidence, rank) of the first item on the invoice (see ``items``).
    Names shorter than MIN_ITEM or with an exclusion term are passed over."""
    L = L or Layers()
    good = L.keep(F.filter(items(text, L, profile), lambda x: (F.length(x["name"]) >= MIN_ITEM)
                           & ~is_excluded(x["name"], pats["description"])), 3)
    best = L.keep(F.array_min(good), 4)
    value = L.keep(F.substring(best["name"], 1, MAX_ITEM), 5)
    return value, _description_confidence(value), best["rank"].cast("int")


# ---------------------------------------------------------------- per-field operators

TASKS_PER_CORE = 4
"""Tasks per core when a few large files have to be spread."""


def spread(doc_text: DataFrame) -> DataFrame:
    """Uploads in enough partitions for the regex work.

    Texts are read where they are stored. Only a table of fewer files than
    there are cores is dealt out first, since a file may scan as one task."""
    cores = doc_text.sparkSession.sparkContext.defaultParallelism
    if len(doc_text.inputFiles()) >= cores:
        return doc_text
    return doc_text.repartition(cores * TASKS_PER_CORE, "seq")


def _per_seq(doc_text: DataFrame, L: Layers, cols: list[Column]) -> DataFrame:
    """Extract first and drop redelivered copies from the narrow result."""
    return L.apply(spread(doc_text.select("seq", "text"))).select("seq", *cols).dropDuplicates(["seq"])


def names_by_terms(doc_text: DataFrame, terms: DataFrame, profile: VendorProfile = DEFAULT_PROFILE) -> DataFrame:
    """Vendor and item per upload, for term lists of any length: seq, marker_route, and the
    structs company and description (value and rank), NULL where nothing is left.

    All candidates are listed in order of preference. Their distinct values meet the
    terms in a join, and the first candidate without a term wins. So terms are
    neither collected nor part of a pattern."""
    text, L = F.col("text"), Layers()
    z, at = zones(text, profile, L), count(1)

    def vendors(zone: Column, name: str, allowed: Column) -> list[Column]:
        stripped = L.keep(F.when(allowed, F.transform(zone, strip)), 2)

        def matches(rank: int, pattern: str, place: int) -> Column:
            return F.transform(stripped, lambda l, i: F.struct(
                F.lit(name).alias("list_name"), strip(F.regexp_extract(l, pattern, 1)).alias("value"), F.lit(rank).alias("rank"),
                F.lit(place).alias("place"), i.alias("line")))

        return [matches(r, p, next(at)) for r, p in company_patterns(profile)]

    found = vendors(z["bottom"], "company_bottom", ~z["marker_route"]) + vendors(z["top"], "company_top", F.lit(True))
    found.append(F.transform(items(text, L, profile), lambda x: F.struct(
        F.lit("description").alias("list_name"), x["name"].alias("value"), x["rank"].alias("rank"), x["place"].alias("place"), x["at"].alias("line"))))
    listed = F.flatten(F.transform(F.array(*found), lambda each: F.coalesce(each, F.array().cast(
        "array<struct<list_name: string, value: string, rank: int, place: int, line: int>>"))))
    named = F.filter(listed, lambda x: (x["value"] != "") & ((x["list_name"] != "description") | (F.length(x["value"]) >= MIN_ITEM)))
    each = (L.apply(spread(doc_text.select("seq", "text"))).select("seq", z["marker_route"].alias("marker_route"), named.alias("named"))
            .dropDuplicates(["seq"]).select("seq", "marker_route", F.explode_outer("named").alias("c")).select("seq", "marker_route", "c.*"))
    allowed = (without_terms(each.where("value IS NOT NULL").select("list_name", "value").distinct(), terms)
               .withColumn("allowed", F.lit(True)))
    first = lambda is_item: F.min(F.when(F.col("allowed") & ((F.col("list_name") == "description") == is_item), F.struct("place", "line", "value", "rank")))
    return (each.join(allowed, ["list_name", "value"], "left").groupBy("seq")
            .agg(F.first("marker_route").alias("marker_route"), first(False).alias("company"), first(True).alias("description")))


def _company_confidence(name: Column, marker_route: Column) -> Column:
    return F.when(name.isNull(), F.lit(0.0)).when(marker_route, F.lit(0.95)).otherwise(F.lit(0.90))


def _description_confidence(value: Column) -> Column:
    return F.when(value.isNotNull(), F.lit(0.70)).otherwise(F.lit(0.0))


def extract_company(doc_text: DataFrame, terms: DataFrame,
                    profile: VendorProfile = DEFAULT_PROFILE) -> DataFrame:
    """Vendor name per upload from its footer or header lines."""
    if is_long(terms):
        name = F.col("company.value")
        return names_by_terms(doc_text, terms, profile).select(
            "seq", name.alias("company"), _company_confidence(name, F.col("marker_route")).alias("confidence"),
            F.col("company.rank").alias("pattern_rank"))
    L = Layers()
    name, conf, rank = company_columns(F.col("text"), list_patterns(terms), profile, L)
    return _per_seq(doc_text, L, [name.alias("company"), conf.alias("confidence"),
                                  rank.alias("pattern_rank")])


def extract_total(doc_text: DataFrame) -> DataFrame:
    L = Layers()
    v, c, n = total_columns(F.col("text"), L)
    return _per_seq(doc_text, L, [v.alias("total_amount"), c.alias("confidence"), n.alias("n_equal")])


def extract_net(doc_text: DataFrame) -> DataFrame:
    L = Layers()
    v, c, r = net_columns(F.col("text"), L)
    return _per_seq(doc_text, L, [v.alias("net_amount"), c.alias("confidence"), r.alias("pattern_rank")])


def extract_tax_rate(doc_text: DataFrame) -> DataFrame:
    L = Layers()
    v, c, r = tax_columns(F.col("text"), L=L)
    return _per_seq(doc_text, L, [v.alias("tax_rate"), c.alias("confidence"), r.alias("pattern_rank")])


def extract_invoice_number(doc_text: DataFrame) -> DataFrame:
    L = Layers()
    v, c, r = number_columns(F.col("text"), L)
    return _per_seq(doc_text, L, [v.alias("number"), c.alias("confidence"), r.alias("pattern_rank")])


def extract_invoice_date(doc_text: DataFrame) -> DataFrame:
    L = Layers()
    v, c, r = date_columns(F.col("text"), L)
    return _per_seq(doc_text, L, [v.alias("date"), c.alias("confidence"), r.alias("pattern_rank")])


def extract_service_date(doc_text: DataFrame) -> DataFrame:
    L = Layers()
    d, _, _ = date_columns(F.col("text"), L)
    v, c, r = service_date_columns(F.col("text"), d, L)
    return _per_seq(doc_text, L, [v.alias("service_date"), c.alias("confidence"),
                                  r.alias("pattern_rank")])


def extract_description(doc_text: DataFrame, terms: DataFrame,
                        profile: VendorProfile = DEFAULT_PROFILE) -> DataFrame:
    if is_long(terms):
        name = F.substring("description.value", 1, MAX_ITEM)
        return names_by_terms(doc_text, terms, profile).select(
            "seq", name.alias("description"), _description_confidence(name).alias("confidence"), F.col("description.rank").alias("pattern_rank"))
    L = Layers()
    v, c, r = description_columns(F.col("text"), list_patterns(terms), L, profile)
    return _per_seq(doc_text, L, [v.alias("description"), c.alias("confidence"),
                                  r.alias("pattern_rank")])


def _with_names(found: DataFrame, doc_text: DataFrame, terms: DataFrame, profile: VendorProfile) -> DataFrame:
    """Extracted rows with vendor and item from ``names_by_terms``, in the columns that the rows have."""
    names = names_by_terms(doc_text, terms, profile).select(
        "seq", "marker_route", F.col("company.value").alias("vendor"), F.substring("description.value", 1, MAX_ITEM).alias("item"))
    values = {"company": F.col("vendor"), "company_confidence": _company_confidence(F.col("vendor"), F.col("marker_route")),
              "description": F.col("item"), "description_confidence": _description_confidence(F.col("item"))}
    return found.join(names, "seq", "left").select(*[values[c].alias(c) if c in values else c for c in found.columns])


def extract_identity(doc_text: DataFrame, terms: DataFrame,
                     profile: VendorProfile = DEFAULT_PROFILE) -> DataFrame:
    """What tells invoices apart, per upload: vendor, number with its
    pattern_rank, and gross total."""
    text, L = F.col("text"), Layers()
    by_join = is_long(terms)
    company = F.lit(None) if by_join else company_columns(text, list_patterns(terms), profile, L)[0]
    number, _, rank = number_columns(text, L)
    total, _, _ = total_columns(text, L)
    found = (L.apply(spread(doc_text.select("seq", "doc_id", "text")))
             .select("seq", "doc_id", company.cast("string").alias("company"), number.alias("number"),
                     rank.alias("pattern_rank"), total.alias("total_amount"))
             .dropDuplicates(["seq"]))
    return _with_names(found, doc_text, terms, profile) if by_join else found


def extract_invoices(doc_text: DataFrame, terms: DataFrame,
                     profile: VendorProfile = DEFAULT_PROFILE,
                     invoice_type: str = "Eingangsrechnung", carry: Sequence[str] = ()) -> DataFrame:
    """All eight fields and their confidences, one ledger-shaped record per
    upload (distinct ``seq``). A missing field scores 0.0; the invoice type
    is the default incoming type and scores 1.0.

    Output columns: seq, doc_id, record_kind ('extracted'), filename,
    invoice_type, the eight fields, recorded_at (= uploaded_at), then
    ``<field>_confidence`` for the eight fields and invoice_type, and the
    columns of ``doc_text`` named by ``carry``.
    """
    text, L = F.col("text"), Layers()
    by_join = is_long(terms)
    if by_join:
        company, company_c, desc, desc_c = F.lit(None), F.lit(0.0), F.lit(None), F.lit(0.0)
    else:
        pats = list_patterns(terms)
        company, company_c, _ = company_columns(text, pats, profile, L)
        desc, desc_c, _ = description_columns(text, pats, L, profile)
    number, number_c, _ = number_columns(text, L)
    date, date_c, _ = date_columns(text, L)
    sdate, sdate_c, _ = service_date_columns(text, date, L)
    net, net_c, _ = net_columns(text, L)
    tax, tax_c, _ = tax_columns(text, L=L)
    total, total_c, _ = total_columns(text, L)
    base = spread(doc_text.select("seq", "doc_id", "filename", "uploaded_at", "text", *carry))
    found = L.apply(base).select(
        "seq", "doc_id", F.lit("extracted").alias("record_kind"), "filename",
        F.lit(invoice_type).alias("invoice_type"),
        company.cast("string").alias("company"), number.alias("number"), date.alias("date"),
        sdate.alias("service_date"), desc.cast("string").alias("description"), net.alias("net_amount"),
        tax.alias("tax_rate"), total.alias("total_amount"),
        F.col("uploaded_at").alias("recorded_at"),
        company_c.alias("company_confidence"), number_c.alias("number_confidence"),
        date_c.alias("date_confidence"), sdate_c.alias("service_date_confidence"),
        desc_c.alias("description_confidence"), net_c.alias("net_amount_confidence"),
        tax_c.alias("tax_rate_confidence"), total_c.alias("total_amount_confidence"),
        F.lit(1.0).alias("invoice_type_confidence"), *carry,
    ).dropDuplicates(["seq"])
    return _with_names(found, doc_text, terms, profile) if by_join else found

"""Item names, tax rates, page texts and exclusion terms on rows written for these tests."""

from __future__ import annotations

import pytest
from belegfluss.operators.extract import extract_description, extract_net, extract_tax_rate
from belegfluss.operators.learn import version_pairs
from belegfluss.operators.pages import assemble_document_text, flatten_table_rows

# Invented invoice lines.
ITEMS = [
    ("Pos | Artikel | Menge | Preis\n1 | Roter Ordner | 5 St. | 14,41 €\nGesamt 14,41 €", "Roter Ordner", 1),
    ("4711007 Blaue Lampe 12 W 19,90 €\nNetto 16,72 €", "Blaue Lampe 12 W", 2),
    ("Reparatur der Heizung 1.250,00 EUR", "Reparatur der Heizung", 3),
    ("Beschreibung\nWartung im Juli\nSumme 80,00 €", "Wartung im Juli", 4),
    ("Versandkosten 3,95 €\nZwischensumme 10,00 €\nUSt. 19% 1,90 €", None, None),
    ("Tee 4,00 €\n2 | Geheimer Posten | 9,00 €\n3 | Grüner Stuhl | 9,00 €", "Grüner Stuhl", 1),
    ("Pos | Bezeichnung | Preis\n4711007 Blaue Lampe 12 W 19,90 €\n2 | Roter Ordner | 4,00 €", "Blaue Lampe 12 W", 2),
    ("Nr | Code | Bezeichnung | Preis\n1 | ABC-LANG-7 | Versandkarton groß | 4,00 €", "Versandkarton groß", 1),
    ("Leistungsdatum: 1.2.2025\nMusterweg 12 b\nRechnungsbetrag: 7,00 €", None, None),
    ("Verkauft von Muster & Söhne\nFaltbare Gießkanne aus Blech 5 Liter\nDanke", "Faltbare Gießkanne aus Blech 5 Liter", 5),
    ("471100 Gelbe Kreide 12 St.", "Gelbe Kreide", 6),
    ("Pos | Artikel | Menge\n\n1 | Gelbe Kreide | 12 St.", "Gelbe Kreide", 7),
    ("Muster Energie GmbH\nLoser Kräutertee", "Loser Kräutertee", 8),
    ("", None, None),
    ("ab " * 7_000 + "9,00 €", ("ab " * 27)[:80], 3),
]


@pytest.fixture(scope="module")
def terms(spark):
    return spark.createDataFrame([("description", "geheimer", False)], "list_name string, term string, is_regex boolean")


def _texts(spark, texts):
    return spark.createDataFrame(list(enumerate(texts)), "seq long, text string")


def test_description_is_the_first_item(spark, terms):
    rows = extract_description(_texts(spark, [t for t, _, _ in ITEMS]), terms).orderBy("seq").collect()
    assert [(r.description, r.pattern_rank) for r in rows] == [(d, k) for _, d, k in ITEMS]


def test_whole_tax_rates_have_no_fraction(spark):
    texts = ["Steuersatz 10,5 %", "Steuersatz: 7 %", "19% MwSt", "7,5 % USt"]
    rows = extract_tax_rate(_texts(spark, texts)).orderBy("seq").collect()
    assert [None if r.tax_rate is None else float(r.tax_rate) for r in rows] == [None, 7, 19, 7.5]


def test_net_amount(spark):
    rows = extract_net(_texts(spark, ["Netto 1.082,39 €", "Gesamt 5,00 €"])).orderBy("seq").collect()
    assert [None if r.net_amount is None else str(r.net_amount) for r in rows] == ["1082.39", None]


def test_null_table_keeps_the_page_text(spark):
    pages = spark.createDataFrame(
        [(1, "primary", 1, "Seite", [None, [["a", None], [], ["b", "c"]]], None)],
        "doc_id long, decoder string, page_no int, text string, tables array<array<array<string>>>, error string")
    assert assemble_document_text(pages).first().text == "Seite\na | \nb | c\n"
    assert [(r.table_no, r.row_no, r.line) for r in flatten_table_rows(pages).orderBy("row_no").collect()] == [
        (2, 1, "a | "), (2, 3, "b | c")]


def test_reviews_meet_the_latest_extracted_version(spark):
    rows = [(1, 7, "extracted"), (3, 7, "extracted"), (5, 7, "reviewed"), (9, 7, "extracted"), (2, 8, "reviewed")]
    ledger = spark.createDataFrame([(s, d, k, None, *[None] * 8) for s, d, k in rows],
                                   "seq long, doc_id long, record_kind string, recorded_at timestamp, company string, number string, "
                                   "date date, service_date date, description string, net_amount decimal(18,2), "
                                   "tax_rate decimal(5,2), total_amount decimal(18,2)")
    assert [(r.rev.seq, r.ext.seq) for r in version_pairs(ledger).collect()] == [(5, 3)]

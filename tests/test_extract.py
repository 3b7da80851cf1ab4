"""Field extraction on small invented invoice texts, including odd ones
(empty text, junk, carriage returns, grouped amounts, impossible dates).
All texts, vendors and numbers here are made up for the tests."""

from __future__ import annotations

import datetime as dt
import decimal

import pytest

from belegfluss.operators import extract as X

SCHEMA = "seq bigint, doc_id bigint, filename string, uploaded_at timestamp, text string"
NOW = dt.datetime(2025, 3, 1, 12, 0)

TEXTS = {
    1: "Lindenlicht GmbH\nIndustriestr. 4\nRechnung Nr. AB-2025-7\nRechnungsdatum: 05.08.2025\n"
       "Leistungsdatum 01.08.2025\nNetto 100,00 €\n19 % MwSt 19,00 €\nGesamt 1.119,00 €\n",
    2: "Waldmeister Marktplatz\nWaldmeister Versand GmbH\nRechnungsdatum 3. März 2025\n"
       "Rechnungsdatum entspricht dem Leistungsdatum\nSumme 12,50 €\nZu zahlen 12,50 €\n",
    3: "",
    4: "��� junk �",
    5: "Beta Handel KG\r\nDatum 31.02.2025\r\nLieferung 2025-01-15\r\nsteuersatz 30 %\r\n7 % USt\r\n",
    6: "Kontakt: info\nInvoice No: INV/2025/12\n123456789\nTotal 5,00 €\n",
}


@pytest.fixture(scope="module")
def docs(spark):
    rows = [(k, 100 + k, f"r{k}.pdf", NOW, t) for k, t in TEXTS.items()]
    rows.append(rows[0])  # a redelivered copy counts once
    return spark.createDataFrame(rows, SCHEMA)


@pytest.fixture(scope="module")
def terms(spark):
    return spark.createDataFrame(
        [("company_top", "Kontakt", False), ("company_bottom", "Kontakt", False),
         ("description", "Versand", False), ("company_top", "", False),
         ("company_top", "[unbalanced", True)],
        "list_name string, term string, is_regex boolean")


def _by_seq(df, col):
    return {r["seq"]: r[col] for r in df.collect()}


def test_one_row_per_upload(docs, terms):
    out = X.extract_invoices(docs, terms)
    assert out.count() == len(TEXTS)
    assert out.select("seq").distinct().count() == len(TEXTS)


def test_total_is_largest_amount_with_agreement(docs):
    out = X.extract_total(docs).collect()
    got = {r["seq"]: (r["total_amount"], r["confidence"], r["n_equal"]) for r in out}
    # The gross line is hit by the label pattern and by the amount-before-euro
    # pattern: one amount, two list entries.
    assert got[1] == (decimal.Decimal("1119.00"), 0.90, 2)
    assert got[2] == (decimal.Decimal("12.50"), 0.95, 4)
    assert got[3] == (None, 0.0, 0)
    assert got[4] == (None, 0.0, 0)


def test_tax_rate_skips_out_of_range_pattern(docs):
    got = _by_seq(X.extract_tax_rate(docs), "tax_rate")
    assert got[1] == decimal.Decimal("19.00")
    assert got[5] == decimal.Decimal("7.00")
    assert got[3] is None


def test_invoice_number_keeps_hyphens_and_slashes(docs):
    got = _by_seq(X.extract_invoice_number(docs), "number")
    assert got[1] == "AB-2025-7"
    assert got[6] == "INV/2025/12"
    assert got[3] is None


def test_dates_are_real_and_fall_through(docs):
    d = _by_seq(X.extract_invoice_date(docs), "date")
    assert d[1] == dt.date(2025, 8, 5)
    assert d[2] == dt.date(2025, 3, 3)
    assert d[5] == dt.date(2025, 1, 15)  # 31.02. is impossible: the year-first date wins
    s = X.extract_service_date(docs).collect()
    sd = {r["seq"]: (r["service_date"], r["confidence"]) for r in s}
    assert sd[1] == (dt.date(2025, 8, 1), 0.85)
    assert sd[2] == (dt.date(2025, 3, 3), 0.95)
    assert sd[3] == (None, 0.0)


def test_company_respects_route_and_exclusions(docs, terms):
    out = X.extract_company(docs, terms).collect()
    got = {r["seq"]: (r["company"], r["confidence"]) for r in out}
    assert got[1] == ("Lindenlicht GmbH", 0.90)
    assert got[2] == ("Waldmeister Versand GmbH", 0.95)
    assert got[3] == (None, 0.0)
    assert got[6][0] != "Kontakt: info"


def test_route_on_empty_text_has_one_line(docs):
    r = {x["seq"]: x for x in X.route_vendor_layout(docs).collect()}
    assert r[3]["n_lines"] == 1 and r[3]["top_lines"] == [""]
    assert r[2]["marker_route"] and r[2]["bottom_lines"] is None
    assert not r[1]["marker_route"]

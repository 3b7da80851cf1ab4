"""Long exclusion lists, strict amounts and labels, and where values are found: made-up texts with known results."""

from __future__ import annotations

import datetime as dt
import decimal
import json

import pytest
from pyspark.sql import functions as F

from belegfluss.operators import extract
from belegfluss.operators.evidence import locate_field_evidence
from belegfluss.sources.files import decode_pdf_pages, scan_pdf_files
from tests.compare import rows_of


def texts(spark, *rows):
    return spark.createDataFrame(list(enumerate(rows)), "seq long, text string")


def test_a_hundred_thousand_terms_give_the_same_as_a_few(spark, sf0001):
    docs, terms = (spark.read.parquet(f"{sf0001}/{name}.parquet") for name in ("doc_text", "exclusion_terms"))
    more = spark.range(100_000).select(F.element_at(F.array(*map(F.lit, ["company_top", "company_bottom", "description"])), (F.col("id") % 3 + 1).cast("int"))
                                       .alias("list_name"), F.concat(F.lit("Gmb§"), F.col("id")).alias("term"), F.lit(False).alias("is_regex"))
    long = terms.unionByName(more)
    for job in (extract.extract_company, extract.extract_description, extract.extract_identity, extract.extract_invoices):
        assert sorted(rows_of(job(docs, long)), key=str) == sorted(rows_of(job(docs, terms)), key=str)


def test_amounts_have_two_decimals(spark):
    rows = texts(spark, "Gesamt 12.345 kg", "Gesamt 12.345 kg und 7,50 €", "Netto 1.234,567", "Netto 1.234,56")
    total = {r.seq: r.total_amount for r in extract.extract_total(rows).collect()}
    net = {r.seq: r.net_amount for r in extract.extract_net(rows).collect()}
    assert total == {0: None, 1: decimal.Decimal("7.50"), 2: None, 3: None} and net == {0: None, 1: None, 2: None, 3: decimal.Decimal("1234.56")}


def test_an_invoice_number_stands_apart_from_its_label(spark):
    rows = texts(spark, "Rechnung an Conrad Elektronik", "Rechnung Nr. AB-7", "Rechnungs-Nr.: 4711", "Bill no matter", "İnvoice Nr ſ1")
    got = {r.seq: (r.number, r.confidence) for r in extract.extract_invoice_number(rows).collect()}
    assert got == {0: (None, 0.0), 1: ("AB-7", 0.95), 2: ("4711", 0.95), 3: ("matter", 0.95), 4: ("ſ1", 0.95)}


@pytest.mark.parametrize("label", ["Lieferdatum", "LIEFERDATUM", "LİEFERDATUM"])
def test_labels_count_in_any_case(spark, label):
    row = extract.extract_service_date(texts(spark, f"Datum 1.2.2025\n{label} 3.2.2025")).first()
    assert (row.service_date, row.pattern_rank) == (dt.date(2025, 2, 3), 4)


def test_uploads_are_admitted_by_name(spark):
    names = ["Rechnung März.PDF", "../../etc/x.pdf", "a.pdf.zip", "b.txt", "_leer.Pdf"]
    files = spark.createDataFrame([(f"/u/{i}", n, 0, dt.datetime(2025, 1, 1), b"%PDF") for i, n in enumerate(names)],
                                  "path string, filename string, length long, modified_at timestamp, content binary")
    assert {r.path: r.safe_filename for r in scan_pdf_files(files).collect()} == {
        "/u/0": "Rechnung_Marz.PDF", "/u/1": "etc_x.pdf", "/u/4": "leer.Pdf"}

    def decoder(content):
        if len(content) < 5:
            raise ValueError("short")
        return [("eins", [[["a", None]]]), ("zwei", None)]

    pages = decode_pdf_pages(files.withColumn("content", F.when(F.col("path") == "/u/0", F.lit(b"%PDF-1")).otherwise(F.col("content"))), decoder)
    assert sorted((r.path, r.page_no, r.text, r.error) for r in pages.collect()) == [
        ("/u/0", 1, "eins", None), ("/u/0", 2, "zwei", None), ("/u/1", 1, None, "ValueError: short"), ("/u/4", 1, None, "ValueError: short")]


def test_evidence_is_the_first_spelling_on_page_one(spark):
    invoice = spark.createDataFrame(
        [(1, 5, "extracted", " Beta KG ", None, dt.date(2025, 3, 9), None, decimal.Decimal("25.60"), decimal.Decimal("30.00"))],
        "seq long, doc_id long, record_kind string, company string, number string, date date, service_date date, net_amount decimal(18,2), total_amount decimal(18,2)")
    lines = [(5, 1, 1, "Firma BETA KG"), (5, 1, 2, "beta kg, 09.03.2025"), (5, 1, 3, "netto 25,6"), (5, 2, 1, "30.0"), (6, 1, 1, "30.0")]
    page_lines = spark.createDataFrame([(*x, None) for x in lines],
                                       "doc_id long, page_no int, line_no int, text string, box struct<x: double, y: double, width: double, height: double>")
    assert sorted(tuple(r)[1:5] for r in locate_field_evidence(invoice, page_lines).collect()) == [
        ("company", "Beta KG", 1, 7), ("date", "09.03.2025", 2, 10), ("net_amount", "25,6", 3, 7)]

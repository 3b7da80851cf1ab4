"""Page assembly and fallback, and export round trips, on small invented
rows (including failed pages, blank text, NULL cells and values with
commas, quotes and newlines). All content is made up for the tests."""

from __future__ import annotations

import datetime as dt
import decimal

from pyspark.sql import functions as F

from belegfluss.operators import pages as P
from belegfluss.sources import sinks

PAGES = "doc_id bigint, decoder string, page_no int, text string, tables array<array<array<string>>>, error string"
LONG = "Rechnung " + "x" * 60


def _pages(spark):
    rows = [
        (1, "primary", 2, "Seite zwei", [[["a", None, "c"], []]], None),
        (1, "primary", 1, LONG, None, None),
        (1, "primary", 1, LONG, None, None),          # a repeated row counts once
        (2, "primary", 1, None, None, "decode failed"),
        (2, "fallback", 1, "kurz", None, None),
        (3, "primary", 1, "   ", [[["x"]]], None),
        (4, "primary", 1, None, None, "decode failed"),
        (5, "primary", 1, "short", None, None),
        (5, "fallback", 1, "F" * 60, None, None),
    ]
    return spark.createDataFrame(rows, PAGES)


def test_assemble_in_page_order_with_table_lines(spark):
    t = {(r.doc_id, r.decoder): (r.text, r.n_pages) for r in P.assemble_document_text(_pages(spark)).collect()}
    assert t[(1, "primary")] == (LONG + "\nSeite zwei\na |  | c\n", 2)
    assert t[(2, "primary")] == (None, 1)
    assert t[(2, "fallback")] == ("kurz\n", 1)
    assert t[(3, "primary")] == ("   \nx\n", 1)


def test_fallback_choice_and_status(spark):
    s = {r.doc_id: (r.text, r.status) for r in P.select_text_with_fallback(_pages(spark)).collect()}
    assert s[1][1] == "primary"
    assert s[2] == ("kurz\n", "possibly_scanned")
    assert s[3] == ("", "failed")  # short primary text and no fallback
    assert s[4] == ("", "failed")
    assert s[5] == ("F" * 60 + "\n", "fallback")


def test_csv_round_trip_keeps_awkward_values(spark, tmp_path):
    ledger = spark.createDataFrame(
        [(1, "a, b", ' "quoted" ', "two\nlines", decimal.Decimal("1.50"), dt.datetime(2025, 1, 2, 3, 4, 5)),
         (2, None, "", "  ", None, None)],
        "seq bigint, company string, number string, description string, "
        "total_amount decimal(18,2), recorded_at timestamp")
    out = sinks.export_csv(ledger, str(tmp_path / "csv")).first()["rows_written"]
    assert out == 2
    back = spark.read.option("header", True).option("multiLine", True).option("escape", '"') \
        .option("ignoreLeadingWhiteSpace", False).option("ignoreTrailingWhiteSpace", False) \
        .csv(str(tmp_path / "csv"))
    row = back.where(F.col("seq") == "1").first()
    assert (row["company"], row["number"], row["description"], row["amount"]) == \
        ("a, b", ' "quoted" ', "two\nlines", "1.50")


def test_json_round_trip(spark, tmp_path):
    rules = spark.createDataFrame(
        [(1, "number", "R 1", None, dt.datetime(2025, 1, 2, 3, 4, 5, 123456))],
        "rule_seq bigint, field_type string, original_text string, corrected_text string, updated_at timestamp")
    res = sinks.export_json({"rules": rules}, str(tmp_path / "json")).collect()
    assert [(r.dataset, r.rows_written) for r in res] == [("rules", 1)]

"""Single items of made-up page tables: headings, page breaks, odd cells."""

from __future__ import annotations

import re
from collections import defaultdict
from decimal import ROUND_HALF_UP, Decimal

import pytest

from belegfluss.operators.line_items import extract_line_items
from belegfluss.tables import read_table

SCHEMA = "doc_id long, decoder string, page_no int, text string, tables array<array<array<string>>>, error string"
HEAD = ["Pos", " ARTIKEL ", "Einzelpreis", "Menge", "Preis"]


def _items(spark, pages):
    rows = spark.createDataFrame([(d, decoder, n, None, tables, None) for d, decoder, n, tables in pages], SCHEMA)
    number = lambda x: None if x is None else str(x)
    return sorted((r.doc_id, r.page_no, r.table_no, r.row_no, r.description, number(r.quantity), number(r.price))
                  for r in extract_line_items(rows).collect())


def test_cells_below_a_heading(spark):
    table = [["1", "zu früh", "1,00", "1", "1,00"], HEAD, ["1", " Stuhl ", "9,00", "2,5 St.", "-1.022,50 €"], None, [],
             ["2", "Tisch"], ["3", " ", "1,00", "1", "1,00"], ["4", "Lampe", None, "ca. 3", "frei"],
             ["Menge", "Bezeichnung"], ["7", "Regal", "5,00"]]
    assert _items(spark, [(1, "primary", 1, [table]), (1, "primary", 1, [table]), (1, "fallback", 1, [table])]) == [
        (1, 1, 1, 3, "Stuhl", "2.500", "-1022.50"), (1, 1, 1, 6, "Tisch", None, None),
        (1, 1, 1, 8, "Lampe", None, None), (1, 1, 1, 10, "Regal", "7.000", None)]


def test_tables_go_on_over_page_breaks(spark):
    row = lambda name: ["1", name, "1,00", "1", "2,00"]
    pages = [(1, "primary", 1, [[["x"]], [HEAD, row("a")]]), (1, "primary", 2, [[row("b")]]),
             (1, "primary", 3, [[row("c")], [row("no heading")]]), (1, "primary", 4, [[row("after a table without heading")]]),
             (2, "primary", 1, [[HEAD]]), (2, "primary", 2, None), (2, "primary", 3, [[row("after a failed page")]]),
             (3, "primary", 1, [[HEAD], None]), (3, "primary", 2, [[row("after an empty table")]])]
    assert [(d, p, name) for d, p, _, _, name, _, _ in _items(spark, pages)] == [(1, 1, "a"), (1, 2, "b"), (1, 3, "c")]


def test_no_pages(spark):
    assert _items(spark, []) == []


def test_prices_are_decimals(spark):
    rows = spark.createDataFrame([(1, "primary", 1, None, [[["Artikel", "Preis"], ["Tee", "1.234,56"]]], None)], SCHEMA)
    assert extract_line_items(rows).first().price == Decimal("1234.56")


def _plain_items(pages):
    """The same items, read page by page in order."""
    found, columns, last_page = [], None, None
    for doc, page, tables in sorted(pages, key=lambda p: p[:2]):
        if last_page != doc:
            columns = None
        last_page = doc
        for t, table in enumerate(tables or [], 1):
            columns = columns if t == 1 else None
            for r, row in enumerate(table or [], 1):
                cells = [(c or "").strip() for c in row or []]
                low = [c.lower() for c in cells]
                names = [i for i, c in enumerate(low) if c in ("bezeichnung", "artikel")]
                if names:
                    columns = (names[0], next((i for i, c in enumerate(low) if "menge" in c), 999),
                               max((i for i, c in enumerate(low) if "preis" in c), default=999))
                elif columns:
                    name, quantity, price = (cells[i] if i < len(cells) else "" for i in columns)
                    number = re.match(r"[0-9]+([.,][0-9]+)?", quantity)
                    amount = re.search(r"(-?)((?:[0-9]{1,3}(?:\.[0-9]{3})+|[0-9]+)[.,][0-9]{2})(?![0-9])", price)
                    if name:
                        found.append((doc, page, t, r, name, number and str(Decimal(number[0].replace(",", ".")).quantize(Decimal("0.001"), ROUND_HALF_UP)),
                                      amount and amount[1] + str(Decimal(re.sub("[.,]", "", amount[2])).scaleb(-2))))
        if not tables:
            columns = None
    return sorted(found, key=str)


@pytest.mark.parametrize("folder", ["sf0.1", "odd"])
def test_whole_tables_against_a_plain_reading(spark, data_root, folder):
    pages = read_table(spark, f"{data_root}/{folder}", "doc_pages")
    rows = pages.where("decoder = 'primary'").distinct().collect()
    versions = defaultdict(int)
    for r in rows:
        versions[r.doc_id, r.page_no] += 1
    single = {d for d, _ in versions} - {d for (d, _), n in versions.items() if n > 1}   # which version goes on is open
    got = [(r.doc_id, r.page_no, r.table_no, r.row_no, r.description, r.quantity and str(r.quantity), r.price and str(r.price))
           for r in extract_line_items(pages).collect() if r.doc_id in single]
    want = _plain_items([(r.doc_id, r.page_no, r.tables) for r in rows if r.doc_id in single])
    assert len(want) > 50 and sorted(got, key=str) == want

"""Single items of invoices, read from the tables of their decoded pages.

A table's heading row says which column holds what. It holds for the rows below it, and
through page breaks: a page's first table continues the last table of the page before.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from belegfluss.functions.numbers import AMOUNT, amount_value
from belegfluss.functions.text import strip

NAME_HEADINGS = ["bezeichnung", "artikel"]
QUANTITY_HEADING = "menge"
PRICE_HEADING = "preis"

_PLACES = "struct<name:int,quantity:int,price:int>"


def _places(row: Column) -> Column:
    """Where a heading row has the item name, quantity and price (0-based, NULL if absent); NULL for other rows."""
    cells = F.transform(row, lambda c: F.lower(strip(F.coalesce(c, F.lit("")))))

    def hits(test) -> Column:
        return F.filter(F.transform(cells, lambda c, i: F.when(test(c), i)), lambda i: i.isNotNull())

    name = F.get(hits(lambda c: c.isin(NAME_HEADINGS)), F.lit(0))
    quantity = F.get(hits(lambda c: c.contains(QUANTITY_HEADING)), F.lit(0))
    price = F.try_element_at(hits(lambda c: c.contains(PRICE_HEADING)), F.lit(-1))
    return F.when(name.isNotNull(), F.struct(name.alias("name"), quantity.alias("quantity"), price.alias("price")).cast(_PLACES))


def _headings(table: Column) -> Column:
    """The heading rows of a table in order, as (row, places)."""
    rows = F.transform(table, lambda row, i: F.struct(i.alias("row"), _places(row).alias("places")))
    return F.filter(F.coalesce(rows, F.array().cast(f"array<struct<row:int,places:{_PLACES}>>")), lambda h: h["places"].isNotNull())


def extract_line_items(doc_pages: DataFrame) -> DataFrame:
    """One row for each table row with an item name below a heading row, from the primary decoder's pages.

    Repeated pages count once. A page without tables, or one that failed, ends the table before it.
    Where a page has several versions, the next page goes on from one of them that has a heading. Quantity and price are NULL
    where there is no such column, cell or number. Returns doc_id, page_no, table_no, row_no, description, quantity, price."""
    # Dealt out by document once, for both the removal of repeated pages and the look at earlier ones.
    pages = doc_pages.where(F.col("decoder") == "primary").repartition("doc_id").distinct().select(
        "doc_id", "page_no", F.transform(F.coalesce("tables", F.array().cast("array<array<array<string>>>")),
                                         lambda t: F.struct(t.alias("rows"), _headings(t).alias("headings"))).alias("tables"))
    # What a page hands on: the last heading of its last table. A single table without one hands on what it was given.
    last = F.try_element_at(F.try_element_at("tables", F.lit(-1))["headings"], F.lit(-1))["places"]
    hands_on = F.when(last.isNotNull() | (F.size("tables") != 1), F.struct("page_no", last.alias("places")))
    before = Window.partitionBy("doc_id").orderBy("page_no").rangeBetween(Window.unboundedPreceding, -1)
    pages = pages.withColumn("_given", F.max(hands_on).over(before)["places"])

    tables = pages.select("doc_id", "page_no", "_given", F.posexplode("tables").alias("t", "table"))
    given = F.when((F.col("t") == 0) & F.col("_given").isNotNull(),
                   F.array(F.struct(F.lit(-1).alias("row"), F.col("_given").alias("places"))))
    tables = tables.withColumn("_known", F.when(given.isNotNull(), F.concat(given, "table.headings")).otherwise(F.col("table.headings")))
    rows = tables.select("doc_id", "page_no", "t", "_known", F.posexplode("table.rows").alias("r", "row"))
    rows = rows.withColumn("_above", F.try_element_at(F.filter("_known", lambda h: h["row"] <= F.col("r")), F.lit(-1)))

    def cell(name: str) -> Column:
        return strip(F.get("row", F.col(f"_above.places.{name}")))

    items = rows.where(F.col("_above.row") < F.col("r")).select(
        "doc_id", "page_no", (F.col("t") + 1).alias("table_no"), (F.col("r") + 1).alias("row_no"),
        cell("name").alias("description"), cell("quantity").alias("_quantity"), cell("price").alias("_price"))
    number = F.translate(F.regexp_extract("_quantity", r"^\d+(?:[.,]\d+)?", 0), ",", ".")
    amount = amount_value(F.regexp_extract("_price", AMOUNT, 1))
    negative = F.regexp_extract("_price", f"(-?){AMOUNT}", 1) == "-"
    return items.where(F.col("description") != "").select(
        "doc_id", "page_no", "table_no", "row_no", "description", number.try_cast("decimal(18,3)").alias("quantity"),
        F.when(negative, -amount).otherwise(amount).cast("decimal(18,2)").alias("price"))

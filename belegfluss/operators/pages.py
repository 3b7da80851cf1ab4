"""Decoded pages to document text: table rows as text lines, pages joined
per decoder, and the choice between the primary and the fallback decoder.

A document's pages are gathered with one ``groupBy`` per (doc_id, decoder);
the group is one document, bounded by its page count.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from belegfluss.functions.text import strip

CELL_SEPARATOR = " | "
MIN_TEXT_CHARS = 50
STATUSES = ["primary", "fallback", "possibly_scanned", "failed"]


def _row_line(row: Column) -> Column:
    return F.array_join(row, CELL_SEPARATOR, "")


def flatten_table_rows(doc_pages: DataFrame) -> DataFrame:
    """One text line per non-empty table row, cells joined by ' | ' with
    NULL cells kept as empty slots. Returns doc_id, decoder, page_no,
    table_no, row_no, line."""
    return (doc_pages.distinct()
            .where(F.col("tables").isNotNull())
            .select("doc_id", "decoder", "page_no", F.posexplode("tables").alias("t", "table"))
            .select("doc_id", "decoder", "page_no", (F.col("t") + 1).cast("int").alias("table_no"),
                    F.posexplode_outer("table").alias("r", "row"))
            .where(F.col("row").isNotNull() & (F.size("row") > 0))
            .select("doc_id", "decoder", "page_no", "table_no", (F.col("r") + 1).cast("int").alias("row_no"),
                    _row_line(F.col("row")).alias("line")))


def _page_piece() -> Column:
    tables = F.filter(F.coalesce(F.col("tables"), F.array().cast("array<array<array<string>>>")), lambda t: t.isNotNull())
    rows = F.filter(F.flatten(tables),
                    lambda r: r.isNotNull() & (F.size(r) > 0))
    table_lines = F.array_join(F.transform(rows, lambda r: F.concat(_row_line(r), F.lit("\n"))), "")
    text = F.when(F.col("text").isNotNull() & (F.col("text") != ""),
                  F.concat(F.col("text"), F.lit("\n"))).otherwise(F.lit(""))
    primary = F.concat(text, table_lines)
    fallback = F.concat(F.coalesce(F.col("text"), F.lit("")), F.lit("\n"))
    return F.when(F.col("decoder") == "primary", primary).otherwise(fallback)


def assemble_document_text(doc_pages: DataFrame) -> DataFrame:
    """One text per (doc_id, decoder), pages in order; NULL when any page of
    that decoder failed. Primary pages add their table lines.
    Returns doc_id, decoder, text, n_pages."""
    pages = doc_pages.distinct().select("doc_id", "decoder", "page_no", "error",
                                        _page_piece().alias("piece"))
    return (pages.groupBy("doc_id", "decoder")
            .agg(F.array_sort(F.collect_list(F.struct("page_no", "piece"))).alias("_p"),
                 F.max(F.col("error").isNotNull()).alias("_failed"))
            .select("doc_id", "decoder",
                    F.when(~F.col("_failed"), F.array_join(F.col("_p.piece"), "")).alias("text"),
                    F.size(F.array_distinct("_p.page_no")).alias("n_pages")))


def select_text_with_fallback(doc_pages: DataFrame, min_chars: int = MIN_TEXT_CHARS) -> DataFrame:
    """Per document: the primary text unless it failed or has fewer than
    ``min_chars`` stripped characters, else the fallback text (even if
    shorter), else ''. Returns doc_id, text, status."""
    texts = assemble_document_text(doc_pages)
    per_doc = (texts.groupBy("doc_id")
               .agg(F.first(F.when(F.col("decoder") == "primary", F.col("text")), ignorenulls=True).alias("p"),
                    F.first(F.when(F.col("decoder") == "fallback", F.col("text")), ignorenulls=True).alias("f")))
    docs = doc_pages.select("doc_id").distinct()
    per_doc = docs.join(per_doc, "doc_id", "left")
    p_ok = F.col("p").isNotNull() & (F.length(strip(F.col("p"))) >= min_chars)
    f_long = F.length(strip(F.col("f"))) >= min_chars
    return per_doc.select(
        "doc_id",
        F.when(p_ok, F.col("p")).when(F.col("f").isNotNull(), F.col("f")).otherwise(F.lit("")).alias("text"),
        F.when(p_ok, "primary").when(F.col("f").isNotNull() & f_long, "fallback")
        .when(F.col("f").isNotNull(), "possibly_scanned").otherwise("failed").alias("status"))


def decode_status_summary(doc_pages: DataFrame) -> DataFrame:
    """Documents per text status and their share of all documents."""
    s = select_text_with_fallback(doc_pages)
    counts = s.groupBy("status").agg(F.count(F.lit(1)).alias("n_docs"))
    # At most four statuses: the window holds the grouped rows only.
    total = F.sum("n_docs").over(Window.partitionBy(F.lit(1)))
    return counts.select("status", "n_docs", (F.col("n_docs") / total).alias("share"))

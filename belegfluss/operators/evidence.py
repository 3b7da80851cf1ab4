"""Field provenance: where each extracted value appears on page one.

Each document's page-one lines are gathered into one array (bounded by
the page), joined to the document's field spellings by doc_id, and
searched in-expression, so no spelling-by-line pairs are materialised.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from belegfluss.functions.numbers import rule_text
from belegfluss.functions.text import strip

EVIDENCE_FIELDS = ["company", "number", "date", "service_date", "net_amount", "total_amount"]


def spellings(f: str, c: Column) -> Column:
    """Spellings to look for, in order, as an array (NULL when blank)."""
    if f in ("net_amount", "total_amount"):
        t = rule_text(c)
        tc = F.translate(t, ".", ",")
        return F.when(c.isNotNull(), F.array(t, tc, F.concat(t, F.lit("€")), F.concat(tc, F.lit("€"))))
    if f in ("date", "service_date"):
        return F.when(c.isNotNull(), F.array(*[F.date_format(c, p) for p in
                                               ["yyyy-MM-dd", "yyyy.MM.dd", "dd.MM.yyyy", "dd/MM/yyyy"]]))
    s = strip(c)
    return F.when(s != "", F.array(s))


def locate_field_evidence(invoices: DataFrame, page_lines: DataFrame) -> DataFrame:
    """First spelling of each field found on page one: its lowest line,
    1-based character offset there and the line's box."""
    lines = (page_lines.where(F.col("page_no") == 1)
             .dropDuplicates(["doc_id", "page_no", "line_no"])
             .groupBy("doc_id")
             .agg(F.array_sort(F.collect_list(F.struct("line_no", F.lower("text").alias("lt"), "box")))
                  .alias("lines")))
    items = F.array(*[F.struct(F.lit(f).alias("field_type"), spellings(f, F.col(f)).alias("sp"))
                      for f in EVIDENCE_FIELDS])
    fields = (invoices.where(F.col("record_kind") == "extracted")
              .select("seq", "doc_id", F.inline(items)).where(F.col("sp").isNotNull()))
    joined = fields.join(lines, "doc_id")

    def hits(sp: Column) -> Column:
        return F.filter(F.col("lines"), lambda l: F.instr(l["lt"], F.lower(sp)) > 0)

    found = F.filter(
        F.transform(F.col("sp"), lambda sp: F.struct(sp.alias("spelling"),
                                                     F.try_element_at(hits(sp), F.lit(1)).alias("hit"))),
        lambda x: x["hit"].isNotNull())
    first = F.try_element_at(found, F.lit(1))
    return (joined.select("seq", "field_type", first.alias("f")).where(F.col("f").isNotNull())
            .select("seq", "field_type", F.col("f.spelling").alias("spelling"),
                    F.col("f.hit.line_no").cast("int").alias("line_no"),
                    F.instr(F.col("f.hit.lt"), F.lower(F.col("f.spelling"))).cast("int").alias("char_offset"),
                    F.col("f.hit.box").alias("box")))

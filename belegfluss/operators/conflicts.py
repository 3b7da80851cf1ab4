"""Records that contradict or repeat each other: rules of different vendors
for one original text, and invoices uploaded again as another document."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from belegfluss.functions.text import vendor_key
from belegfluss.operators.learn import sql_strip


def vendor_rule_conflicts(rules: DataFrame) -> DataFrame:
    """Rules for the same original text learned from vendors of which neither
    name contains the other. Rules without a vendor apply everywhere and are
    left out.

    The names of a group agree when each contains the next shorter one. Those
    that the group's longest name does not contain show a conflict at once; only
    parts of that one name are left to compare in order, so no group grows with the data."""
    group = ["field_type", "original_key"]
    named = (rules.select("rule_seq", "field_type", F.lower("original_text").alias("original_key"),
                          vendor_key(F.col("company_context")).alias("vendor"), "corrected_text")
             .where("vendor != ''"))
    sizes = named.groupBy(*group).agg(
        F.max_by("vendor", F.struct(F.length("vendor"), "vendor")).alias("longest"),
        F.countDistinct("vendor").alias("n_vendors"), F.countDistinct("corrected_text").alias("n_targets"))
    inside = F.contains("longest", "vendor")
    part = F.struct(F.length("vendor").alias("n"), F.col("vendor").alias("name"))
    parts = F.array_sort(F.collect_set(F.when(inside, part)))
    broken = F.exists(F.sequence(F.lit(1), F.size("parts")), lambda i: ~F.contains(
        F.get("parts", i)["name"], F.get("parts", i - 1)["name"]))
    conflicts = (named.join(sizes.where("n_vendors > 1"), group)
                 .groupBy(*group, "n_vendors", "n_targets").agg(F.bool_or(~inside).alias("apart"), parts.alias("parts"))
                 .where(F.col("apart") | F.coalesce(broken, F.lit(False))))
    return (named.join(conflicts, group)
            .select("rule_seq", "field_type", "original_key", "vendor", "corrected_text", "n_vendors", "n_targets"))


def duplicate_invoices(uploads: DataFrame) -> DataFrame:
    """Documents that hold an invoice of an earlier document again.

    ``uploads`` has doc_id, seq, company, number, pattern_rank (of the number)
    and total_amount of every upload. A document counts with its latest upload;
    vendor and labelled number, without case, identify the invoice. The document
    uploaded first is the original, the others are returned."""
    latest = (uploads.groupBy("doc_id")
              .agg(F.min("seq").alias("first_seq"),
                   F.max_by(F.struct("company", "number", "pattern_rank", "total_amount"), "seq").alias("u"))
              .select("doc_id", "first_seq", "u.*")
              .where("company IS NOT NULL AND number IS NOT NULL AND pattern_rank < 3")
              .withColumns({"company_key": F.lower("company"), "number_key": F.lower("number")}))
    originals = (latest.groupBy("company_key", "number_key")
                 .agg(F.min_by(F.struct("doc_id", "total_amount"), F.struct("first_seq", "doc_id")).alias("o"),
                      F.count(F.lit(1)).alias("n")).where("n > 1"))
    return (latest.join(originals, ["company_key", "number_key"]).where("doc_id != o.doc_id")
            .select("doc_id", "company", "number", "total_amount", F.col("o.doc_id").alias("original_doc_id"),
                    F.coalesce(F.col("total_amount") == F.col("o.total_amount"), F.lit(False)).alias("same_total")))


# ---------------------------------------------------------------- reference SQL

VENDOR_RULE_CONFLICTS_SQL = f"""
WITH n AS (SELECT rule_seq, field_type, lower(original_text) AS original_key,
                  lower({sql_strip('company_context')}) AS vendor, corrected_text FROM correction_rules),
v AS (SELECT * FROM n WHERE vendor <> ''),
g AS (SELECT field_type, original_key, count(DISTINCT vendor)::BIGINT AS n_vendors,
             count(DISTINCT corrected_text)::BIGINT AS n_targets FROM v GROUP BY ALL)
SELECT v.rule_seq, field_type, original_key, v.vendor, v.corrected_text, g.n_vendors, g.n_targets
FROM v JOIN g USING (field_type, original_key)
WHERE EXISTS (SELECT 1 FROM v a JOIN v b USING (field_type, original_key)
              WHERE a.field_type = v.field_type AND a.original_key = v.original_key
                AND NOT contains(a.vendor, b.vendor) AND NOT contains(b.vendor, a.vendor))
"""

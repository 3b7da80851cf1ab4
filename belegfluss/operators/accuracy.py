"""How good extraction and correction are, judged by the reviewers' values."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from belegfluss.operators.correct import CORRECTED_INVOICES_SQL, apply_corrections
from belegfluss.operators.learn import LEDGER_VERSION_PAIRS_SQL, render_field, sql_render, version_pairs
from belegfluss.tables import FIELDS, RULE_FIELDS


def correction_effect(invoices: DataFrame, rules: DataFrame) -> DataFrame:
    """Per corrected field: pairs of extracted and reviewed versions, values
    that the rules change, set right and spoil, and the share of right values
    before and after. One row per field, also for an empty ledger."""
    pairs = version_pairs(invoices).select(F.col("ext.seq").alias("seq"), "ext", "rev")
    corrected = apply_corrections(invoices.where(F.col("record_kind") == "extracted"), rules)
    values = pairs.join(corrected.select("seq", F.struct(*RULE_FIELDS).alias("cor")), "seq")
    texts = values.select(*[F.struct(*[render_field(f, F.col(f"{side}.{f}")).alias(name) for side, name in
                                       (("ext", "before"), ("cor", "after"), ("rev", "truth"))]).alias(f)
                            for f in RULE_FIELDS])

    def figures(f: str):
        before, after, truth = (F.col(f"{f}.{x}") for x in ("before", "after", "truth"))
        n = F.count(F.lit(1))
        return F.struct(
            F.lit(f).alias("field_type"), n.alias("n_pairs"),
            F.count_if(before != after).alias("n_changed"),
            F.count_if((before != truth) & (after == truth)).alias("n_fixed"),
            F.count_if((before == truth) & (after != truth)).alias("n_broken"),
            F.try_divide(F.count_if(before == truth), n).alias("accuracy_before"),
            F.try_divide(F.count_if(after == truth), n).alias("accuracy_after"))

    return texts.agg(F.array(*[figures(f) for f in RULE_FIELDS]).alias("fields")).select(F.inline("fields"))


def _held_against(uploads: DataFrame, reviews: DataFrame) -> DataFrame:
    """``reviews`` (doc_id, seq, rev), each with ``ext`` of the upload of its
    document with the highest lower seq; without one it is left out."""
    earlier = Window.partitionBy("doc_id").orderBy("seq").rangeBetween(Window.unboundedPreceding, -1)
    return (uploads.unionByName(reviews, allowMissingColumns=True)
            .withColumn("ext", F.last("ext", ignorenulls=True).over(earlier))
            .where(F.col("rev").isNotNull() & F.col("ext").isNotNull()))


def reviewed_uploads(doc_text: DataFrame, reviews: DataFrame) -> DataFrame:
    """The rows of ``doc_text`` that ``extraction_accuracy`` holds a review against.

    Only these have to be searched. They are found from doc_id and seq alone, and
    texts meet the found numbers in a hash join, which does not sort them."""
    uploads = doc_text.select("doc_id", "seq", F.struct("seq").alias("ext"))
    pairs = _held_against(uploads, reviews.select("doc_id", "seq", F.lit(True).alias("rev")))
    found = pairs.select(F.col("ext.seq").alias("found")).distinct()
    return doc_text.join(found.hint("shuffle_hash"), F.col("seq").eqNullSafe(F.col("found")), "left_semi")


def extraction_accuracy(extracted: DataFrame, reviewed: DataFrame) -> DataFrame:
    """Per vendor layout and field: extracted values and the share that equals
    the reviewed value.

    ``extracted`` has one row per upload with its ``marker_route``, ``reviewed``
    one typed row per valid review. A review is held against the upload of its
    document with the highest lower seq; without one it is left out. Other
    uploads don't count, so ``extracted`` may lack them (see ``reviewed_uploads``)."""
    fields = F.struct("marker_route", *FIELDS)
    pairs = _held_against(extracted.select("doc_id", "seq", fields.alias("ext")),
                          reviewed.select("doc_id", "seq", F.struct(*FIELDS).alias("rev")))
    figures = []
    for f in FIELDS:
        n = F.count(f"ext.{f}")
        right = F.count_if(F.col(f"ext.{f}") == F.col(f"rev.{f}"))
        figures += [n.alias(f"{f}_n"), F.try_divide(right, n).alias(f"{f}_accuracy")]
    return (pairs.groupBy(F.col("ext.marker_route").alias("marker_route"))
            .agg(F.count(F.lit(1)).alias("n_pairs"), *figures))


# ---------------------------------------------------------------- reference SQL

_EFFECTS = " UNION ALL ".join(
    f"SELECT '{f}' AS field_type, {sql_render(f, f'p.old_{f}')} AS b, {sql_render(f, f'c.{f}')} AS a, "
    f"{sql_render(f, f'p.new_{f}')} AS t FROM p JOIN c ON c.seq = p.eseq" for f in RULE_FIELDS)

CORRECTION_EFFECT_SQL = f"""
WITH p AS ({LEDGER_VERSION_PAIRS_SQL}),
c AS ({CORRECTED_INVOICES_SQL}), x AS ({_EFFECTS})
SELECT f.field_type, count(b)::BIGINT AS n_pairs, count(*) FILTER (b <> a)::BIGINT AS n_changed,
       count(*) FILTER (b <> t AND a = t)::BIGINT AS n_fixed, count(*) FILTER (b = t AND a <> t)::BIGINT AS n_broken,
       avg((b = t)::INT) AS accuracy_before, avg((a = t)::INT) AS accuracy_after
FROM (VALUES {", ".join(f"('{f}')" for f in RULE_FIELDS)}) f(field_type) LEFT JOIN x USING (field_type)
GROUP BY f.field_type
"""

"""Ledger reports: headline figures, rule statistics, the ledger view,
sorting, deletions, current versions and review-based accuracy.

The ledger is an append-only log of invoice versions: each upload adds an
'extracted' row and each review a 'reviewed' row; deletions are recorded
in ``ledger_changes``.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from belegfluss.functions.text import cut
from belegfluss.operators.learn import LEDGER_VERSION_PAIRS_SQL, sql_render, render_field, version_pairs
from belegfluss.operators.order import with_positions
from belegfluss.tables import FIELDS, NUMERIC_FIELDS

OUTGOING = "Ausgangsrechnung"
INCOMING = "Eingangsrechnung"


def direction() -> Column:
    """Outgoing invoices are named exactly; every other type is incoming."""
    return F.when(F.col("invoice_type") == OUTGOING, OUTGOING).otherwise(INCOMING)


def band(confidence: Column) -> Column:
    """green from 0.85, yellow from 0.60, else red (NULL counts as 0)."""
    c = F.coalesce(confidence, F.lit(0.0))
    return F.when(c >= 0.85, "green").when(c >= 0.60, "yellow").otherwise("red")


def band_confidence(invoices: DataFrame) -> DataFrame:
    """One row per extracted ledger row and field with percent and band."""
    items = F.array(*[F.struct(F.lit(f).alias("field_type"),
                               F.coalesce(F.col(f"{f}_confidence").cast("double"), F.lit(0.0)).alias("c"))
                      for f in FIELDS])
    return (invoices.where(F.col("record_kind") == "extracted")
            .select("seq", "doc_id", F.inline(items))
            .select("seq", "doc_id", "field_type", (F.col("c") * 100).alias("percent"),
                    band(F.col("c")).alias("band")))


def deletion_keys(changes: DataFrame) -> DataFrame:
    """target_seq of every deletion, with the lowest deleting seq."""
    return (changes.where(F.col("kind") == "deleted")
            .groupBy(F.col("target_seq").alias("seq")).agg(F.min("seq").alias("deleted_by")))


def live_invoices(invoices: DataFrame, changes: DataFrame) -> DataFrame:
    """Ledger rows not named by any deletion."""
    return invoices.join(deletion_keys(changes), "seq", "left_anti")


def delete_invoices(invoices: DataFrame, changes: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(kept, removed): removed rows carry ``deleted_by``; keys naming no
    ledger row change nothing. Rules are not touched."""
    keys = deletion_keys(changes)
    removed = invoices.join(keys, "seq")
    kept = invoices.join(keys, "seq", "left_anti")
    return kept, removed


def ledger_stats(invoices: DataFrame, changes: DataFrame, rules: DataFrame) -> DataFrame:
    """ledger_rows, n_rules, total_corrections and the displayed accuracy
    heuristic min(95, 60 + 1.5 x corrections); one row even when empty."""
    # One global aggregation over the live ledger rows and the rules together.
    ledger = live_invoices(invoices, changes).select(
        F.lit(1).alias("_row"), F.lit(0).alias("_rule"), F.lit(0).cast("bigint").alias("_count"))
    rule_rows = rules.select(F.lit(0).alias("_row"), F.lit(1).alias("_rule"),
                             F.col("correction_count").cast("bigint").alias("_count"))
    t = ledger.unionByName(rule_rows).agg(
        F.coalesce(F.sum("_row"), F.lit(0)).cast("bigint").alias("ledger_rows"),
        F.coalesce(F.sum("_rule"), F.lit(0)).cast("bigint").alias("n_rules"),
        F.coalesce(F.sum("_count"), F.lit(0)).cast("bigint").alias("total_corrections"))
    return t.select("ledger_rows", "n_rules", "total_corrections",
                    F.least(F.lit(95.0), F.lit(60.0) + F.lit(1.5) * F.col("total_corrections"))
                    .alias("accuracy_heuristic"))


def rules_by_field(rules: DataFrame) -> DataFrame:
    """Rules per field and each field's percentage of all rules."""
    per = rules.groupBy("field_type").agg(F.count(F.lit(1)).alias("n_rules"))
    # At most a handful of field types: the window holds the grouped rows only.
    total = F.sum("n_rules").over(Window.partitionBy(F.lit(1)))
    return per.select("field_type", "n_rules", (F.lit(100.0) * F.col("n_rules") / total).alias("percent"))


def top_rules(rules: DataFrame, k: int = 10) -> DataFrame:
    """The k rules with the highest count, ties in creation order."""
    top = rules.orderBy(F.desc("correction_count"), F.asc("rule_seq")).limit(k)
    w = Window.orderBy(F.desc("correction_count"), F.asc("rule_seq"))
    return top.select(F.row_number().over(w).cast("int").alias("position"), "rule_seq", "field_type",
                      "original_text", "corrected_text", "correction_count", "confidence_score")


SORTABLE = ["filename", "company", "number", "date", "service_date", "description", "net_amount",
            "tax_rate", "total_amount", "invoice_type"]


def sort_key(column: str) -> Column:
    """Sort key of a ledger column as the ledger view sorts it."""
    if column in NUMERIC_FIELDS:
        return F.coalesce(F.col(column), F.lit(0))
    if column in ("date", "service_date"):
        return F.col(column)
    return F.collate(F.lower(F.coalesce(F.col(column), F.lit(""))), "de")


def sort_invoices(invoices: DataFrame, changes: DataFrame, column: str = "total_amount",
                  ascending: bool = False) -> DataFrame:
    """Live ledger rows numbered by ``column`` in the chosen direction;
    missing dates sort lowest, ties by seq ascending."""
    if column not in SORTABLE:
        raise ValueError(f"cannot sort by {column}")
    live = live_invoices(invoices, changes).select("seq", sort_key(column).alias("_key"))
    key = F.col("_key").asc_nulls_first() if ascending else F.col("_key").desc_nulls_last()
    return with_positions(live, [key, F.col("seq").asc()]).select("position", "seq")


def invoice_listing(invoices: DataFrame, changes: DataFrame) -> DataFrame:
    """The ledger view: ten display columns per live row."""
    live = live_invoices(invoices, changes)

    def dt(c):
        return F.coalesce(F.date_format(F.col(c), "yyyy-MM-dd"), F.lit(""))

    return live.select(
        "seq",
        direction().alias("direction"),
        cut(F.col("filename"), 20).alias("filename"),
        cut(F.col("company"), 25).alias("company"),
        F.coalesce(F.col("number"), F.lit("")).alias("number"),
        dt("date").alias("date"), dt("service_date").alias("service_date"),
        cut(F.col("description"), 30).alias("description"),
        F.coalesce(F.col("net_amount"), F.lit(0)).cast("decimal(18,2)").cast("string").alias("net_amount"),
        F.round(F.coalesce(F.col("tax_rate"), F.lit(0)).cast("decimal(5,2)"), 1).cast("decimal(5,1)")
        .cast("string").alias("tax_rate"),
        F.coalesce(F.col("total_amount"), F.lit(0)).cast("decimal(18,2)").cast("string").alias("total_amount"))


CURRENT_COLUMNS = ["doc_id", "seq", "record_kind", "company", "number", "date", "service_date",
                   "description", "net_amount", "tax_rate", "total_amount"]


def newest_versions(rows: DataFrame, columns: Sequence[str] = CURRENT_COLUMNS) -> DataFrame:
    """The row with the highest seq per document, values unchanged."""
    return (rows.groupBy("doc_id")
            .agg(F.max_by(F.struct(*[c for c in columns if c != "doc_id"]), "seq").alias("r"))
            .select("doc_id", "r.*"))


def current_invoices(invoices: DataFrame, changes: DataFrame,
                     columns: Sequence[str] = CURRENT_COLUMNS) -> DataFrame:
    """The live row with the highest seq per document."""
    return newest_versions(live_invoices(invoices, changes), columns)


def merge_current(current: DataFrame, newer: DataFrame, changes: DataFrame, ledger: DataFrame) -> DataFrame:
    """A current-invoices table with newer ledger rows and deletions merged in.

    The highest live seq of a document wins. Where the current row was deleted,
    the document's older rows are looked up in ``ledger``; no other document's are."""
    deleted = deletion_keys(changes)
    reopened = current.join(deleted, "seq", "left_semi").select("doc_id")
    older = ledger.join(reopened, "doc_id", "left_semi")
    rows = [df.select(*CURRENT_COLUMNS) for df in (current, newer, older)]
    return newest_versions(rows[0].unionByName(rows[1]).unionByName(rows[2]).join(deleted, "seq", "left_anti"))


def changed_documents(before: DataFrame, after: DataFrame) -> DataFrame:
    """Documents whose current seq differs between two states of the table."""
    both = (before.select("doc_id", F.col("seq").alias("old_seq"))
            .join(after.select("doc_id", F.col("seq").alias("new_seq")), "doc_id", "full"))
    action = (F.when(F.col("old_seq").isNull(), "inserted").when(F.col("new_seq").isNull(), "removed")
              .otherwise("replaced"))
    return (both.where(~F.col("old_seq").eqNullSafe(F.col("new_seq")))
            .select("doc_id", action.alias("action"), "old_seq", "new_seq"))


def vat_summary(invoices: DataFrame, changes: DataFrame) -> DataFrame:
    """Net, VAT and gross sums of the current invoices by month, direction and
    tax rate. Invoices without a net or total amount (NULL or 0) are counted as
    incomplete and left out of the sums."""
    current = current_invoices(invoices, changes, [*CURRENT_COLUMNS, "invoice_type"])
    complete = (F.coalesce("net_amount", F.lit(0)) != 0) & (F.coalesce("total_amount", F.lit(0)) != 0)

    def total(c: Column) -> Column:
        return F.coalesce(F.sum(F.when(complete, c)), F.lit(0)).cast("decimal(28,2)")

    return (current.groupBy(F.trunc("date", "month").alias("month"), direction().alias("direction"), "tax_rate")
            .agg(F.count(F.lit(1)).alias("n_invoices"), F.count_if(~complete).alias("n_incomplete"),
                 total(F.col("net_amount")).alias("net_amount"),
                 total(F.col("total_amount") - F.col("net_amount")).alias("vat_amount"),
                 total(F.col("total_amount")).alias("total_amount")))


def _pair_fields(invoices: DataFrame) -> DataFrame:
    pairs = version_pairs(invoices)
    items = F.array(*[F.struct(
        F.lit(f).alias("field_type"),
        (render_field(f, F.col(f"ext.{f}")) != render_field(f, F.col(f"rev.{f}"))).alias("changed"),
        F.coalesce(F.col(f"ext.{f}_confidence").cast("double"), F.lit(0.0)).alias("conf"))
        for f in FIELDS])
    return pairs.select(F.inline(items))


def field_correction_rates(invoices: DataFrame) -> DataFrame:
    """Per field: reviewed/extracted pairs, changed values and change rate."""
    stats = (_pair_fields(invoices).groupBy("field_type")
             .agg(F.count(F.lit(1)).alias("n_pairs"),
                  F.sum(F.col("changed").cast("int")).alias("n_changed")))
    spark = invoices.sparkSession
    all_fields = spark.createDataFrame([(f,) for f in FIELDS], "field_type string")
    return (all_fields.join(stats, "field_type", "left")
            .select("field_type", F.coalesce("n_pairs", F.lit(0)).cast("bigint").alias("n_pairs"),
                    F.coalesce("n_changed", F.lit(0)).cast("bigint").alias("n_changed"))
            .withColumn("change_rate", F.try_divide(F.col("n_changed").cast("double"),
                                                    F.nullif(F.col("n_pairs"), F.lit(0)))))


def confidence_calibration(invoices: DataFrame) -> DataFrame:
    """Per field and confidence band: pairs, changes, change rate and mean
    stored confidence, to check whether bands predict review changes."""
    p = _pair_fields(invoices).withColumn("band", band(F.col("conf")))
    return (p.groupBy("field_type", "band")
            .agg(F.count(F.lit(1)).alias("n_pairs"),
                 F.sum(F.col("changed").cast("int")).cast("bigint").alias("n_changed"),
                 F.avg("conf").alias("mean_confidence"))
            .select("field_type", "band", "n_pairs", "n_changed",
                    (F.col("n_changed") / F.col("n_pairs")).alias("change_rate"), "mean_confidence"))


def repeated_uploads(doc_text: DataFrame) -> DataFrame:
    """Documents uploaded under two or more seqs, and whether text changed."""
    ups = doc_text.select("doc_id", "seq", "text", "uploaded_at").dropDuplicates(["seq"])
    return (ups.groupBy("doc_id")
            .agg(F.count(F.lit(1)).alias("n_uploads"),
                 F.countDistinct("text").alias("n_texts"),
                 F.min_by(F.struct("seq", "uploaded_at"), "seq").alias("f"),
                 F.max_by(F.struct("seq", "uploaded_at"), "seq").alias("l"))
            .where(F.col("n_uploads") >= 2)
            .select("doc_id", "n_uploads", "n_texts", F.col("f.seq").alias("first_seq"),
                    F.col("l.seq").alias("last_seq"), F.col("f.uploaded_at").alias("first_at"),
                    F.col("l.uploaded_at").alias("last_at")))


# ---------------------------------------------------------------- reference SQL
# The same reports stated in plain SQL over the tables (DuckDB dialect),
# used to check the DataFrame versions.

LIVE_LEDGER_SQL = """
SELECT * FROM invoices
WHERE seq NOT IN (SELECT target_seq FROM ledger_changes WHERE kind = 'deleted')
"""

LEDGER_STATS_SQL = f"""
WITH live AS ({LIVE_LEDGER_SQL}),
r AS (SELECT count(*) AS n_rules, coalesce(sum(correction_count), 0) AS tc FROM correction_rules)
SELECT (SELECT count(*) FROM live)::BIGINT AS ledger_rows, r.n_rules::BIGINT AS n_rules,
       r.tc::BIGINT AS total_corrections,
       least(95.0, 60.0 + 1.5 * r.tc)::DOUBLE AS accuracy_heuristic
FROM r
"""

RULES_BY_FIELD_SQL = """
SELECT field_type, count(*)::BIGINT AS n_rules,
       100.0 * count(*) / (SELECT count(*) FROM correction_rules) AS percent
FROM correction_rules GROUP BY field_type
"""

TOP_RULES_SQL = """
SELECT row_number() OVER (ORDER BY correction_count DESC, rule_seq)::INT AS position,
       rule_seq, field_type, original_text, corrected_text, correction_count, confidence_score
FROM correction_rules
QUALIFY position <= 10
"""

DELETED_INVOICES_SQL = """
SELECT i.seq, i.doc_id, i.record_kind, i.company, i.total_amount, d.deleted_by
FROM invoices i
JOIN (SELECT target_seq, min(seq) AS deleted_by FROM ledger_changes
      WHERE kind = 'deleted' GROUP BY target_seq) d ON i.seq = d.target_seq
"""

CURRENT_INVOICES_SQL = f"""
SELECT doc_id, seq, record_kind, company, number, date, service_date, description,
       net_amount, tax_rate, total_amount
FROM ({LIVE_LEDGER_SQL})
QUALIFY row_number() OVER (PARTITION BY doc_id ORDER BY seq DESC) = 1
"""

MERGED_SINCE_APRIL_2025_SQL = f"""
WITH old AS (SELECT doc_id, max(seq) AS old_seq FROM invoices
             WHERE recorded_at < TIMESTAMP '2025-04-01' GROUP BY doc_id),
new AS (SELECT doc_id, seq AS new_seq FROM ({CURRENT_INVOICES_SQL}))
SELECT doc_id, CASE WHEN old_seq IS NULL THEN 'inserted' WHEN new_seq IS NULL THEN 'removed' ELSE 'replaced' END
         AS action, old_seq, new_seq
FROM old FULL JOIN new USING (doc_id) WHERE old_seq IS DISTINCT FROM new_seq
"""

VAT_SUMMARY_SQL = f"""
WITH c AS (SELECT *, coalesce(net_amount, 0) <> 0 AND coalesce(total_amount, 0) <> 0 AS complete
           FROM ({LIVE_LEDGER_SQL}) QUALIFY row_number() OVER (PARTITION BY doc_id ORDER BY seq DESC) = 1)
SELECT date_trunc('month', date)::DATE AS month,
       CASE WHEN invoice_type = 'Ausgangsrechnung' THEN invoice_type ELSE 'Eingangsrechnung' END AS direction,
       tax_rate, count(*)::BIGINT AS n_invoices, count(*) FILTER (NOT complete)::BIGINT AS n_incomplete,
       coalesce(sum(net_amount) FILTER (complete), 0) AS net_amount,
       coalesce(sum(total_amount - net_amount) FILTER (complete), 0) AS vat_amount,
       coalesce(sum(total_amount) FILTER (complete), 0) AS total_amount
FROM c GROUP BY ALL
"""

SORTED_BY_TOTAL_SQL = f"""
SELECT row_number() OVER (ORDER BY coalesce(total_amount, 0) DESC, seq)::BIGINT AS position, seq
FROM ({LIVE_LEDGER_SQL})
"""

INVOICE_LISTING_SQL = f"""
SELECT seq,
  CASE WHEN invoice_type = 'Ausgangsrechnung' THEN 'Ausgangsrechnung' ELSE 'Eingangsrechnung' END
    AS direction,
  CASE WHEN length(coalesce(filename, '')) > 20 THEN substr(filename, 1, 20) || '...'
       ELSE coalesce(filename, '') END AS filename,
  CASE WHEN length(coalesce(company, '')) > 25 THEN substr(company, 1, 25) || '...'
       ELSE coalesce(company, '') END AS company,
  coalesce(number, '') AS number,
  coalesce(strftime(date, '%Y-%m-%d'), '') AS date,
  coalesce(strftime(service_date, '%Y-%m-%d'), '') AS service_date,
  CASE WHEN length(coalesce(description, '')) > 30 THEN substr(description, 1, 30) || '...'
       ELSE coalesce(description, '') END AS description,
  CAST(coalesce(net_amount, 0) AS DECIMAL(18, 2))::VARCHAR AS net_amount,
  CAST(round(coalesce(tax_rate, 0), 1) AS DECIMAL(5, 1))::VARCHAR AS tax_rate,
  CAST(coalesce(total_amount, 0) AS DECIMAL(18, 2))::VARCHAR AS total_amount
FROM ({LIVE_LEDGER_SQL})
"""

_BAND_ROWS = " UNION ALL ".join(
    f"SELECT seq, doc_id, '{f}' AS field_type, coalesce({f}_confidence, 0.0) AS c "
    f"FROM invoices WHERE record_kind = 'extracted'" for f in FIELDS)

BAND_CONFIDENCE_SQL = f"""
SELECT seq, doc_id, field_type, 100.0 * c AS percent,
       CASE WHEN c >= 0.85 THEN 'green' WHEN c >= 0.60 THEN 'yellow' ELSE 'red' END AS band
FROM ({_BAND_ROWS})
"""

REPEATED_UPLOADS_SQL = """
WITH u AS (SELECT DISTINCT seq, doc_id, text, uploaded_at FROM doc_text)
SELECT doc_id, count(*)::BIGINT AS n_uploads, count(DISTINCT text)::BIGINT AS n_texts,
       min(seq) AS first_seq, max(seq) AS last_seq,
       arg_min(uploaded_at, seq) AS first_at, arg_max(uploaded_at, seq) AS last_at
FROM u GROUP BY doc_id HAVING count(*) >= 2
"""

_FIELD_PAIRS = " UNION ALL ".join(
    f"SELECT '{f}' AS field_type, ({sql_render(f, f'old_{f}')}) <> ({sql_render(f, f'new_{f}')}) AS changed, "
    f"coalesce(conf_{f}, 0.0) AS conf FROM p" for f in FIELDS)

FIELD_CORRECTION_RATES_SQL = f"""
WITH p AS ({LEDGER_VERSION_PAIRS_SQL}), x AS ({_FIELD_PAIRS}),
s AS (SELECT field_type, count(*) AS n, sum(changed::INT) AS c FROM x GROUP BY field_type)
SELECT f.field_type, coalesce(s.n, 0)::BIGINT AS n_pairs, coalesce(s.c, 0)::BIGINT AS n_changed,
       s.c::DOUBLE / nullif(s.n, 0) AS change_rate
FROM (VALUES {", ".join(f"('{f}')" for f in FIELDS)}) f(field_type) LEFT JOIN s USING (field_type)
"""

CONFIDENCE_CALIBRATION_SQL = f"""
WITH p AS ({LEDGER_VERSION_PAIRS_SQL}), x AS ({_FIELD_PAIRS})
SELECT field_type, CASE WHEN conf >= 0.85 THEN 'green' WHEN conf >= 0.60 THEN 'yellow' ELSE 'red' END AS band,
       count(*)::BIGINT AS n_pairs, sum(changed::INT)::BIGINT AS n_changed,
       sum(changed::INT)::DOUBLE / count(*) AS change_rate, avg(conf) AS mean_confidence
FROM x GROUP BY ALL
"""

"""The order in which reviewers should look at invoices that nobody has checked."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from belegfluss.operators.order import with_positions
from belegfluss.operators.reports import CONFIDENCE_CALIBRATION_SQL, LIVE_LEDGER_SQL, band, confidence_calibration, current_invoices
from belegfluss.tables import FIELDS


def review_queue(invoices: DataFrame, changes: DataFrame) -> DataFrame:
    """Current invoices without a review, those with the most wrong fields to expect first.

    A field is as likely to be wrong as reviews changed that field in its confidence band
    so far. Where no review tells, its stored confidence does (NULL counts as 0).
    Returns position, seq, doc_id, expected_errors and n_red, the fields in the lowest band."""
    stored = [f"{f}_confidence" for f in FIELDS]
    current = (current_invoices(invoices, changes, ["doc_id", "seq", "record_kind", *stored])
               .where(F.col("record_kind") == "extracted"))
    # At most one rate for each field and band, so all of them fit into one value.
    rates = (confidence_calibration(invoices)
             .agg(F.map_from_entries(F.collect_list(F.struct(F.concat_ws(" ", "field_type", "band"), "change_rate"))).alias("rates")))
    rated = current.withColumn("_rates", rates.scalar())
    chances, red = F.lit(0.0), F.lit(0)
    for f, c in zip(FIELDS, stored):
        rate = F.try_element_at("_rates", F.concat(F.lit(f"{f} "), band(F.col(c))))
        chances += F.coalesce(rate, 1 - F.coalesce(F.col(c).cast("double"), F.lit(0.0)))
        red += (band(F.col(c)) == "red").cast("int")
    scored = rated.select("seq", "doc_id", F.round(chances, 6).alias("expected_errors"), red.alias("n_red"))
    return (with_positions(scored, [F.col("expected_errors").desc(), F.col("seq").asc()])
            .select("position", "seq", "doc_id", "expected_errors", "n_red"))


_CHANCES = " UNION ALL ".join(
    f"SELECT seq, doc_id, '{f}' AS field_type, coalesce({f}_confidence, 0.0) AS conf FROM c" for f in FIELDS)

REVIEW_QUEUE_SQL = f"""
WITH c AS (SELECT * FROM (SELECT * FROM ({LIVE_LEDGER_SQL}) QUALIFY row_number() OVER (PARTITION BY doc_id ORDER BY seq DESC) = 1)
           WHERE record_kind = 'extracted'),
x AS (SELECT *, CASE WHEN conf >= 0.85 THEN 'green' WHEN conf >= 0.60 THEN 'yellow' ELSE 'red' END AS band FROM ({_CHANCES})),
s AS (SELECT seq, doc_id, round(sum(coalesce(r.change_rate, 1 - x.conf)), 6) AS expected_errors,
             count(*) FILTER (x.band = 'red')::INT AS n_red
      FROM x LEFT JOIN ({CONFIDENCE_CALIBRATION_SQL}) r USING (field_type, band) GROUP BY ALL)
SELECT row_number() OVER (ORDER BY expected_errors DESC, seq)::BIGINT AS position, * FROM s
"""

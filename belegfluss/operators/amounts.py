"""Checks of an invoice's amounts against each other, before it is booked."""

from __future__ import annotations

from pyspark.sql import DataFrame, functions as F

from belegfluss.operators.reports import CURRENT_INVOICES_SQL, current_invoices


def check_amounts(invoices: DataFrame, changes: DataFrame) -> DataFrame:
    """One row for each current invoice: doc_id, seq, status, net_amount, vat_amount and total_amount.

    With net amount, rate and total present, the invoice is ``consistent`` if the total is within a cent of net plus
    tax, else ``contradictory``. A single missing amount (NULL or 0) is worked out from the other and a
    rate above 0 (``completed``). All else is ``incomplete``. All arithmetic is exact; amounts that are there never change."""
    net, total = (F.when(F.col(c) != 0, F.col(c)) for c in ("net_amount", "total_amount"))
    rows = current_invoices(invoices, changes).select(
        "doc_id", "seq", net.alias("net"), total.alias("total"), (F.col("tax_rate") + 100).cast("decimal(7,2)").alias("percent"))
    net, total, percent = F.col("net"), F.col("total"), F.col("percent")
    off = F.abs(total * 100 - net * percent)         # a hundred times the difference
    taxed = percent > 100
    status = (F.when(off.isNotNull(), F.when(off <= 1, "consistent").otherwise("contradictory"))
              .when(taxed & (net.isNotNull() | total.isNotNull()), "completed").otherwise("incomplete"))
    money = lambda c: F.round(c, 2).cast("decimal(28,2)")
    full_net = F.coalesce(net.cast("decimal(28,2)"), F.when(taxed, money(total * 100 / percent)))
    full_total = F.coalesce(total.cast("decimal(28,2)"), F.when(taxed, money(net * percent * F.lit("0.01").cast("decimal(3,2)"))))
    return (rows.select("doc_id", "seq", status.alias("status"), full_net.alias("net_amount"), full_total.alias("total_amount"))
            .select("doc_id", "seq", "status", "net_amount", (F.col("total_amount") - F.col("net_amount")).cast("decimal(28,2)").alias("vat_amount"),
                    "total_amount"))


# In whole cents and hundredths of a percent.
CHECKED_AMOUNTS_SQL = f"""
WITH c AS (SELECT doc_id, seq, nullif(CAST(net_amount * 100 AS HUGEINT), 0) AS net, nullif(CAST(total_amount * 100 AS HUGEINT), 0) AS total,
                  CAST(tax_rate * 100 AS HUGEINT) + 10000 AS rate FROM ({CURRENT_INVOICES_SQL})),
f AS (SELECT *, coalesce(net, CASE WHEN rate > 10000 THEN sign(total) * ((abs(total) * 20000 + rate) // (2 * rate)) END) AS n,
             coalesce(total, CASE WHEN rate > 10000 THEN sign(net) * ((abs(net) * rate * 2 + 10000) // 20000) END) AS t FROM c)
SELECT doc_id, seq,
       CASE WHEN net IS NOT NULL AND total IS NOT NULL AND rate IS NOT NULL
            THEN CASE WHEN abs(total * 10000 - net * rate) <= 10000 THEN 'consistent' ELSE 'contradictory' END
            WHEN rate > 10000 AND (net IS NOT NULL OR total IS NOT NULL) THEN 'completed' ELSE 'incomplete' END AS status,
       CAST(CAST(n AS DECIMAL(28,0)) * 0.01 AS DECIMAL(28,2)) AS net_amount,
       CAST(CAST(t - n AS DECIMAL(28,0)) * 0.01 AS DECIMAL(28,2)) AS vat_amount,
       CAST(CAST(t AS DECIMAL(28,0)) * 0.01 AS DECIMAL(28,2)) AS total_amount
FROM f
"""

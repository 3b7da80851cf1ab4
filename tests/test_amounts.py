"""Amounts of made-up invoices around the limits of the check."""

from __future__ import annotations

from decimal import Decimal

from belegfluss.operators.amounts import check_amounts
from belegfluss.operators.reports import CURRENT_COLUMNS

CASES = [
    ("100.00", "19.00", "119.01", "consistent", "100.00", "19.01", "119.01"),
    ("100.00", "19.00", "119.02", "contradictory", "100.00", "19.02", "119.02"),
    ("0.50", "19.00", "0.60", "consistent", "0.50", "0.10", "0.60"),
    ("0.50", "5.00", None, "completed", "0.50", "0.03", "0.53"),          # 0.525 is rounded up
    ("0.00", "7.00", "107.00", "completed", "100.00", "7.00", "107.00"),
    ("80.00", "0.00", None, "incomplete", "80.00", None, None),
    ("80.00", "0.00", "80.00", "consistent", "80.00", "0.00", "80.00"),
    ("80.00", None, "95.20", "incomplete", "80.00", "15.20", "95.20"),
    (None, "19.00", "0.00", "incomplete", None, None, None),
]


def test_amounts(spark):
    money = lambda x: None if x is None else Decimal(x)
    rows = [(i, i, money(n), money(r), money(t)) for i, (n, r, t, *_) in enumerate(CASES)]
    ledger = spark.createDataFrame(rows, "doc_id long, seq long, net_amount decimal(18,2), tax_rate decimal(5,2), total_amount decimal(18,2)")
    ledger = ledger.selectExpr("*", *[f"cast(null AS string) AS {c}" for c in CURRENT_COLUMNS if c not in ledger.columns])
    changes = spark.createDataFrame([], "seq long, kind string, target_seq long")
    got = sorted(check_amounts(ledger, changes).collect())
    assert [tuple(r)[2:] for r in got] == [(s, money(n), money(v), money(t)) for *_, s, n, v, t in CASES]

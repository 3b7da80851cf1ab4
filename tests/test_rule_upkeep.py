"""Retiring harmful rules, merging rules of stores, and correcting the ledger once more, on made-up rows and whole tables."""

from __future__ import annotations

import json
from belegfluss.operators.accuracy import correction_effect
from belegfluss.operators.rule_upkeep import as_rules, consolidate_rules, retire_harmful_rules
from belegfluss.tables import  read_table
from belegfluss.workspace import run_dir

RULES = ("rule_seq long, field_type string, original_text string, corrected_text string, company_context string, "
         "correction_count long, confidence_score double, last_seq long, updated_at timestamp")


def _rule(seq, original, corrected, confidence, vendor="", count=1):
    return (seq, "number", original, corrected, vendor, count, confidence, None, None)


def test_rules_are_judged_again_once_others_are_gone(spark):
    rules = spark.createDataFrame([_rule(1, "A", "B", 0.9), _rule(2, "a", "C", 0.8), _rule(3, "A", "D", 0.7),
                                   _rule(4, "X", "Y", 0.6), _rule(5, "X", "Z", 0.5), _rule(6, "Q", "R", 1.0)], RULES)
    numbers = [("A", t) for t in "AABDDD"] + [("X", "Y")]
    rows = [(10 * i + k, i, kind, n) for i, pair in enumerate(numbers) for k, (kind, n) in enumerate(zip(("extracted", "reviewed"), pair))]
    ledger = spark.createDataFrame(rows, "seq long, doc_id long, record_kind string, number string")
    ledger = ledger.selectExpr("*", *[f"cast(null AS string) AS {c}" for c in ("company", "description")], "cast(null AS timestamp) AS recorded_at",
                               *[f"cast(null AS date) AS {c}" for c in ("date", "service_date")],
                               *[f"cast(null AS decimal(18,2)) AS {c}" for c in ("net_amount", "tax_rate", "total_amount")])
    judged = retire_harmful_rules(ledger, rules, run_dir(spark, "test"))
    assert sorted((r.rule_seq, r.retired_in_round, r.n_fixed, r.n_broken) for r in judged.collect()) == [
        (1, 1, 1, 2), (2, 2, 0, 2), (3, None, 3, 2), (4, None, 1, 0), (5, None, 0, 0), (6, None, 0, 0)]
    assert retire_harmful_rules(ledger.limit(0), rules, run_dir(spark, "test")).where("n_fixed + n_broken = 0").count() == 6


def test_kept_rules_harm_no_field(spark, data_root):
    d = f"{data_root}/sf0.1"
    ledger, rules = read_table(spark, d, "invoices"), read_table(spark, d, "correction_rules")
    judged = retire_harmful_rules(ledger, rules, run_dir(spark, "test"))
    retired = judged.where("retired_in_round IS NOT NULL")
    assert retired.count() > 0
    effect = correction_effect(ledger, rules.join(retired, "rule_seq", "left_anti")).collect()
    assert [r.field_type for r in effect if r.accuracy_after < r.accuracy_before] == []

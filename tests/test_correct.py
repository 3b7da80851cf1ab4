"""Rule matching on small invented ledgers: fuzzy matching against a
brute-force Jaccard over all pairs, the 0.7 boundary, vendor tests and
tie-breaks. All vendors and values are made up for the tests."""

from __future__ import annotations

import datetime as dt
import itertools
import re
from collections import Counter
from decimal import Decimal as D

from belegfluss.operators import correct as C

LEDGER = ("seq bigint, doc_id bigint, record_kind string, company string, number string, "
          "date date, service_date date, description string, net_amount decimal(18,2), "
          "tax_rate decimal(5,2), total_amount decimal(18,2)")
RULES = ("rule_seq bigint, field_type string, original_text string, corrected_text string, "
         "company_context string, correction_count bigint, confidence_score double")

DESCRIPTIONS = [
    "Bio Tee Mischung grün 100g",          # 5 tokens
    "bio tee mischung grün 100g extra",    # 6 tokens: 5/6 > 0.7
    "Bio Tee Mischung",                    # 3 of 5: 0.6
    "a b c d e f g h i j",                 # 10 tokens
    "a b c d e f g x y z",                 # 7/13
    "alpha beta gamma delta epsilon zeta eta",
    "alpha beta gamma delta epsilon zeta eta theta iota kappa",  # 7/10 = 0.7 exactly: fails
    "",
    "  ",
    "Einzelwort",
]


def _ledger(spark):
    rows = []
    for i, d in enumerate(DESCRIPTIONS):
        company = ["Lindenlicht GmbH", None, "  ", "Beta KG"][i % 4]
        rows.append((i + 1, i + 1, "extracted", company, None, None, None, d, None, None, None))
    rows.append((99, 99, "reviewed", "Lindenlicht GmbH", None, None, None, DESCRIPTIONS[0],
                 None, None, None))
    return spark.createDataFrame(rows, LEDGER)


def _rules(spark):
    rows = [(10 + i, "description", d, f"fixed {i}", ["", "lindenlicht", "Other AG", "beta kg"][i % 4],
             1 + i % 3, [0.7, 0.95, 1.0, 0.5][i % 4]) for i, d in enumerate(DESCRIPTIONS)]
    rows.append((50, "company", "Lindenlicht GmbH", "X", "", 1, 1.0))
    return spark.createDataFrame(rows, RULES)


def _tokens(s):
    return set(t for t in s.lower().split() if t)


def _vendor_ok(company, context):
    a, b = (company or "").strip().lower(), (context or "").strip().lower()
    return a == "" or b == "" or a in b or b in a


def test_fuzzy_equals_brute_force(spark):
    ledger, rules = _ledger(spark), _rules(spark)
    got = {(r.seq, r.rule_seq): round(r.similarity, 9)
           for r in C.match_rules_fuzzy(ledger, rules).collect()}
    want = {}
    for lr, rr in itertools.product(ledger.collect(), rules.collect()):
        if lr.record_kind != "extracted" or rr.field_type != "description":
            continue
        value = (lr.description or "").strip()
        if value in ("", "0") or not _vendor_ok(lr.company, rr.company_context):
            continue
        a, b = _tokens(value), _tokens(rr.original_text)
        sim = len(a & b) / len(a | b) if a and b else 0.0
        if sim > 0.7:
            want[(lr.seq, rr.rule_seq)] = round(sim, 9)
    assert got == want
    assert (7, 15) not in got  # exactly 0.7 does not pass


def test_rows_with_the_same_value_and_vendor_meet_the_rules_once(spark):
    values = [("Beta KG", D("19.00")), ("Acme AG", D("19.00")), (None, D("19.00")), ("Beta KG", None), ("Beta KG", D("0.00"))]
    rows = [(i, 1, "extracted", values[i % 5][0], None, None, None, None, None, values[i % 5][1], None) for i in range(100)]
    ledger = spark.createDataFrame(rows + rows[:1], LEDGER)  # one row comes twice
    rules = spark.createDataFrame([(1, "tax_rate", "19.0", "7.0", "", 1, 0.7), (2, "tax_rate", "19.0", "7.0", " beta ", 1, 0.7),
                                   (3, "tax_rate", "19.0", "7.0", None, 1, 0.7), (4, "tax_rate", "7.0", "19.0", "", 1, 0.7)], RULES)
    found = C.match_rules_fuzzy(ledger, rules)
    got = Counter((r.seq, r.rule_seq) for r in found.collect())
    want = Counter((row[0], rule) for row in rows + rows[:1] if row[9] == D("19.00")
                   for rule in (1, 2, 3) if rule != 2 or row[3] != "Acme AG")
    assert got == want
    plan = found._jdf.queryExecution().optimizedPlan().toString()
    assert re.search(r"Aggregate \[field_type#\d+, value#\d+, company#\d+", plan), plan


def test_exact_ignores_case_and_never_touches_company(spark):
    got = {(r.seq, r.rule_seq) for r in C.match_rules_exact(_ledger(spark), _rules(spark)).collect()}
    assert (1, 10) in got
    assert all(rule != 50 for _, rule in got)


def test_best_rule_prefers_confidence_then_oldest(spark):
    ledger = spark.createDataFrame(
        [(1, 1, "extracted", "Acme AG", "R-1", dt.date(2025, 1, 1), None, None, None, None, None)], LEDGER)
    rules = spark.createDataFrame(
        [(5, "number", "r-1", "late", "", 3, 0.95), (3, "number", "R-1", "early", "", 3, 0.95),
         (1, "number", "R-1", "weak", "", 1, 0.7), (2, "number", "R-1", "other vendor", "Zeta", 9, 1.0)],
        RULES)
    w = C.best_rule(ledger, rules).collect()
    assert [(r.rule_seq, r.corrected_text) for r in w] == [(3, "early")]

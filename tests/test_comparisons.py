"""Repeated invoices, consolidated stores, accuracy and merged versions on small
ledgers. All vendors, numbers and amounts are made up for the tests."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal as D

from belegfluss.operators import accuracy, conflicts, reports
from belegfluss.plans import jobs
from belegfluss.tables import FIELD_TYPES, FIELDS

VALUES = ", ".join(f"{f} {FIELD_TYPES[f]}" for f in FIELDS)


def test_duplicates_are_other_documents_with_the_same_vendor_and_number(spark):
    uploads = spark.createDataFrame([
        (1, 10, "Lindenlicht GmbH", "R-1", 1, D("5.00")),
        (2, 5, "LINDENLICHT GMBH", "r-1", 1, D("5.00")),    # first upload: the original
        (2, 30, "Lindenlicht GmbH", "r-1", 2, D("6.00")),   # its latest upload counts
        (3, 40, "Lindenlicht GmbH", "R-1", 1, None),
        (4, 50, "Lindenlicht GmbH", "R-1", 3, D("6.00")),   # unlabelled number
        (5, 60, None, "R-1", 1, D("6.00")),
        (6, 70, "Lindenlicht  GmbH", "R-1", 1, D("6.00")),  # another spelling is another vendor
        (7, 80, "Lindenlicht GmbH", "R-1", 1, D("6.00")),
    ], "doc_id bigint, seq bigint, company string, number string, pattern_rank int, total_amount decimal(18,2)")
    got = {r.doc_id: (r.original_doc_id, r.same_total) for r in conflicts.duplicate_invoices(uploads).collect()}
    assert got == {1: (2, False), 3: (2, False), 7: (2, True)}


def test_vendors_conflict_unless_each_name_contains_the_next(spark):
    contexts = {"chain": ["Alpenwerk GmbH", " alpenwerk ", "alpen", ""], "apart": ["Alpenwerk", "Beta KG"],
                "inner": ["abc", "ab", "bc"], "same": ["Beta", "BETA "]}
    rules = spark.createDataFrame(
        [(i * 10 + j, "number", key.upper(), "x", c) for i, (key, cs) in enumerate(contexts.items())
         for j, c in enumerate(cs)],
        "rule_seq bigint, field_type string, original_text string, corrected_text string, company_context string")
    got = {(r.original_key, r.vendor, r.n_vendors, r.n_targets) for r in conflicts.vendor_rule_conflicts(rules).collect()}
    assert got == {("apart", "alpenwerk", 2, 1), ("apart", "beta kg", 2, 1),
                   ("inner", "abc", 3, 1), ("inner", "ab", 3, 1), ("inner", "bc", 3, 1)}


def test_accuracy_holds_a_review_against_the_upload_before_it(spark):
    def values(**known):
        return tuple(known.get(f) for f in FIELDS)

    extracted = spark.createDataFrame([
        (1, 10, True, *values(company="Beta", total_amount=D("1.00"))),
        (1, 20, True, *values(company="beta", total_amount=D("2.00"))),
        (2, 30, False, *values(company="Beta")),
    ], f"doc_id bigint, seq bigint, marker_route boolean, {VALUES}")
    reviewed = spark.createDataFrame([
        (1, 11, *values(company="Beta", total_amount=D("1.00"))),
        (1, 20, *values(company="Beta", total_amount=D("1.00"))),   # the same seq is not lower
        (1, 21, *values(company="Beta", number="7")),
        (2, 29, *values(company="Beta")),                           # no upload before it
    ], f"doc_id bigint, seq bigint, {VALUES}")
    rows = accuracy.extraction_accuracy(extracted, reviewed).collect()
    assert [(r.marker_route, r.n_pairs, r.company_n, r.total_amount_n, r.number_n) for r in rows] == [(True, 3, 3, 3, 0)]
    assert abs(rows[0].company_accuracy - 2 / 3) < 1e-9 and abs(rows[0].total_amount_accuracy - 2 / 3) < 1e-9
    assert rows[0].number_accuracy is None


def test_only_uploads_that_reviews_are_held_against_are_searched(spark):
    docs = spark.createDataFrame([
        (1, 10, "old"), (1, 20, "new"), (1, 20, "new"),   # delivered twice
        (1, 30, "after the review"), (2, 40, "not reviewed"), (3, 50, "not before the review"),
        (4, None, "no number"), (None, 60, "no document"),
    ], "doc_id bigint, seq bigint, text string")
    reviews = spark.createDataFrame([(1, 25), (1, 26), (3, 50), (4, 70), (None, 80), (5, 90)], "doc_id bigint, seq bigint")
    found = accuracy.reviewed_uploads(docs, reviews)
    assert found.columns == docs.columns
    assert sorted(r.text for r in found.collect()) == ["new", "new", "no document", "no number"]


def test_merging_falls_back_to_an_older_row_and_repeats_without_change(spark):
    ledger = spark.createDataFrame(
        [(d, s, "extracted", *[None] * 8) for d, s in [(1, 1), (1, 2), (2, 3), (3, 4), (3, 9), (4, 8), (5, 5), (5, 0)]],
        f"doc_id bigint, seq bigint, record_kind string, {VALUES}")
    changes = spark.createDataFrame([(20, "deleted", 2), (21, "deleted", 3), (22, "deleted", 77)],
                                    "seq bigint, kind string, target_seq bigint")
    newer = ledger.where("seq IN (8, 9, 0)")
    before = reports.newest_versions(ledger.where("seq BETWEEN 1 AND 5"))
    after = reports.merge_current(before, newer, changes, ledger)
    got = {(r.doc_id, r.action, r.old_seq, r.new_seq) for r in reports.changed_documents(before, after).collect()}
    assert got == {(1, "replaced", 2, 1), (2, "removed", 3, None), (3, "replaced", 4, 9), (4, "inserted", None, 8)}
    again = reports.merge_current(after, newer, changes, ledger)
    assert reports.changed_documents(after, again).count() == 0


def test_accuracy_and_duplicates_of_whole_tables(spark, sf0001):
    rates = jobs.extraction_accuracy_job(spark, sf0001).collect()
    assert {r.marker_route for r in rates} == {True, False}
    assert all(r.total_amount_n <= r.n_pairs and 0.3 < r.total_amount_accuracy <= 1 for r in rates)
    again = jobs.duplicate_invoices_job(spark, sf0001)
    assert again.where("doc_id = original_doc_id").count() == 0
    assert again.count() == again.select("doc_id").distinct().count()

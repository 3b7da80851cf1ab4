"""End-to-end flows checked against slower, obviously correct versions."""

from __future__ import annotations

from pyspark.sql import functions as F

from belegfluss.operators.extract import extract_invoices
from belegfluss.operators.learn import detect_corrections, learn_rules
from belegfluss.plans import flows
from belegfluss.tables import RULE_COLUMNS
from tests.compare import rows_of


def _t(spark, d, name):
    return spark.read.parquet(f"{d}/{name}.parquet")


def test_feedback_replay_equals_batch_by_batch(spark, sf0001):
    docs, reviews = _t(spark, sf0001, "doc_text"), _t(spark, sf0001, "reviews")
    prior, terms = _t(spark, sf0001, "correction_rules"), _t(spark, sf0001, "exclusion_terms")
    got = flows.feedback_replay(docs, reviews, prior, terms, period="year").cache()
    extracted = extract_invoices(docs, terms).cache()
    events = detect_corrections(reviews).cache()
    batch = F.date_trunc("year", "recorded_at")
    starts = sorted(r[0] for r in extracted.select(batch.alias("b")).distinct().collect())
    assert len(starts) > 1
    for s in starts:
        rules = learn_rules(events.where(F.col("created_at") < F.lit(s)), prior)
        want = flows.correct_and_fill(extracted.where(batch == F.lit(s)), rules)
        mine = got.where(F.col("batch_start") == F.lit(s)).select(*want.columns)
        assert sorted(rows_of(mine), key=str) == sorted(rows_of(want), key=str), s


def test_learning_in_batches_equals_learning_at_once(spark, sf001, tmp_path):
    events, prior = _t(spark, sf001, "correction_events"), _t(spark, sf001, "correction_rules")
    once = rows_of(learn_rules(events, prior).select(*RULE_COLUMNS))
    for batches in (1, 3, 10):
        staged = flows.learn_rules_incremental(events, prior, str(tmp_path / f"b{batches}"), batches)
        assert sorted(rows_of(staged.select(*RULE_COLUMNS)), key=str) == sorted(once, key=str)


def test_learning_ignores_row_order(spark, sf001):
    events, prior = _t(spark, sf001, "correction_events"), _t(spark, sf001, "correction_rules")
    a = rows_of(learn_rules(events, prior))
    b = rows_of(learn_rules(events.orderBy(F.rand(7)).repartition(5), prior.orderBy(F.desc("rule_seq"))))
    assert sorted(a, key=str) == sorted(b, key=str)

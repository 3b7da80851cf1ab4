"""Each query checked against its plain-SQL statement over the same tables,
on the regular small tables and on the odd ones (NULLs, repeated rows,
repeated keys)."""

from __future__ import annotations

import pytest

from belegfluss.operators import accuracy, amounts, conflicts, correct, learn, reports, review_queue, rule_upkeep
from belegfluss.plans import jobs
from tests.compare import assert_same

CASES = {
    "ledger_stats": (jobs.ledger_stats_job, reports.LEDGER_STATS_SQL),
    "rules_by_field": (jobs.rules_by_field_job, reports.RULES_BY_FIELD_SQL),
    "top_rules": (jobs.top_rules_job, reports.TOP_RULES_SQL),
    "delete_invoices": (jobs.delete_invoices_job, reports.DELETED_INVOICES_SQL),
    "current_invoices": (jobs.current_invoices_job, reports.CURRENT_INVOICES_SQL),
    "sort_invoices": (jobs.sort_invoices_job, reports.SORTED_BY_TOTAL_SQL),
    "invoice_listing": (jobs.invoice_listing_job, reports.INVOICE_LISTING_SQL),
    "band_confidence": (jobs.band_confidence_job, reports.BAND_CONFIDENCE_SQL),
    "repeated_uploads": (jobs.repeated_uploads_job, reports.REPEATED_UPLOADS_SQL),
    "field_correction_rates": (jobs.field_correction_rates_job, reports.FIELD_CORRECTION_RATES_SQL),
    "confidence_calibration": (jobs.confidence_calibration_job, reports.CONFIDENCE_CALIBRATION_SQL),
    "learn_rules": (jobs.learn_rules_job, learn.LEARNED_RULES_SQL),
    "learn_rules_incremental": (jobs.learn_rules_incremental_job, learn.LEARNED_RULES_SQL),
    "rules_as_of": (jobs.rules_as_of_job, learn.RULES_AS_OF_MEDIAN_SQL),
    "frequent_false_positives": (jobs.frequent_false_positives_job, learn.FREQUENT_FALSE_POSITIVES_SQL),
    "merge_exclusion_terms": (jobs.merge_exclusion_terms_job, learn.MERGED_EXCLUSION_TERMS_SQL),
    "conflicting_corrections": (jobs.conflicting_corrections_job, learn.CONFLICTING_CORRECTIONS_SQL),
    "learning_checkpoints": (jobs.learning_checkpoints_job, learn.LEARNING_CHECKPOINTS_SQL),
    "detect_corrections": (jobs.detect_corrections_job, learn.DETECTED_CORRECTIONS_SQL),
    "events_from_ledger_versions": (jobs.events_from_ledger_versions_job, learn.LEDGER_VERSION_EVENTS_SQL),
    "corrections_per_review": (jobs.corrections_per_review_job, learn.CORRECTIONS_PER_REVIEW_SQL),
    "learn_vendor_rules": (jobs.learn_vendor_rules_job, learn.LEARNED_VENDOR_RULES_SQL),
    "merge_current_invoices": (jobs.merge_current_invoices_job, reports.MERGED_SINCE_APRIL_2025_SQL),
    "check_amounts": (jobs.check_amounts_job, amounts.CHECKED_AMOUNTS_SQL),
    "vat_summary": (jobs.vat_summary_job, reports.VAT_SUMMARY_SQL),
    "correction_effect": (jobs.correction_effect_job, accuracy.CORRECTION_EFFECT_SQL),
    "vendor_rule_conflicts": (jobs.vendor_rule_conflicts_job, conflicts.VENDOR_RULE_CONFLICTS_SQL),
    "normalize_reviews": (jobs.normalize_reviews_job, learn.NORMALIZED_REVIEWS_SQL),
    "match_rules_exact": (jobs.match_rules_exact_job, correct.MATCHED_RULES_EXACT_SQL),
    "match_rules_fuzzy": (jobs.match_rules_fuzzy_job, correct.MATCHED_RULES_FUZZY_SQL),
    "best_rule": (jobs.best_rule_job, correct.BEST_RULES_SQL),
    "suggest_missing_values": (jobs.suggest_missing_values_job, correct.MISSING_VALUE_SUGGESTIONS_SQL),
    "invoice_suggestions": (jobs.invoice_suggestions_job, correct.INVOICE_SUGGESTIONS_SQL),
    "rule_usage": (jobs.rule_usage_job, correct.RULE_USAGE_SQL),
    "missing_field_counts": (jobs.missing_field_counts_job, correct.MISSING_FIELD_COUNTS_SQL),
    "apply_corrections": (jobs.apply_corrections_job, correct.CORRECTED_INVOICES_SQL),
    "review_queue": (jobs.review_queue_job, review_queue.REVIEW_QUEUE_SQL),
    "consolidate_rules": (jobs.consolidate_rules_job, rule_upkeep.CONSOLIDATED_RULES_SQL),
    "backfill_corrections": (jobs.backfill_corrections_job, correct.BACKFILLED_VALUES_SQL),
    "fill_from_suggestions": (jobs.fill_from_suggestions_job, correct.FILLED_FROM_SUGGESTIONS_SQL),
}


@pytest.mark.parametrize("name", sorted(CASES))
@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_matches_reference_sql(spark, data_root, name, folder):
    job, sql = CASES[name]
    d = f"{data_root}/{folder}"
    assert_same(job(spark, d), d, sql)

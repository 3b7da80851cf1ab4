"""Jobs over a table folder: each takes (spark, tables_dir), reads the
tables it needs, runs one operator or flow and returns its result.

Jobs that must persist something (snapshots, quarantines, exports,
streaming state) write below a fresh run folder inside the session's
checkpoint folder (see ``belegfluss.workspace``).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from belegfluss import versions
from belegfluss.operators import accuracy, amounts, conflicts, correct, evidence, extract, learn, line_items, pages, places, reports, rule_upkeep
from belegfluss.operators.exclusion import drop_excluded_candidates
from belegfluss.operators.order import lower_median
from belegfluss.operators.review_queue import review_queue
from belegfluss.plans import flows
from belegfluss.sources import files, sinks, stores
from belegfluss.streaming import streams
from belegfluss.tables import LEDGER_COLUMNS, RULE_COLUMNS, read_table, table_path
from belegfluss.workspace import materialize, run_dir


def _t(spark: SparkSession, d: str, name: str) -> DataFrame:
    return read_table(spark, d, name)


def _extracted(spark, d):
    return _t(spark, d, "invoices").where(F.col("record_kind") == "extracted")


# ---------------------------------------------------------------- extraction

def route_vendor_layout_job(spark, d):
    return extract.route_vendor_layout(_t(spark, d, "doc_text"))


def extract_company_job(spark, d):
    return extract.extract_company(_t(spark, d, "doc_text"), _t(spark, d, "exclusion_terms"))


def extract_total_job(spark, d):
    return extract.extract_total(_t(spark, d, "doc_text"))


def extract_net_job(spark, d):
    return extract.extract_net(_t(spark, d, "doc_text"))


def extract_tax_rate_job(spark, d):
    return extract.extract_tax_rate(_t(spark, d, "doc_text"))


def extract_invoice_number_job(spark, d):
    return extract.extract_invoice_number(_t(spark, d, "doc_text"))


def extract_invoice_date_job(spark, d):
    return extract.extract_invoice_date(_t(spark, d, "doc_text"))


def extract_service_date_job(spark, d):
    return extract.extract_service_date(_t(spark, d, "doc_text"))


def extract_description_job(spark, d):
    return extract.extract_description(_t(spark, d, "doc_text"), _t(spark, d, "exclusion_terms"))


def extract_invoices_job(spark, d):
    return extract.extract_invoices(_t(spark, d, "doc_text"), _t(spark, d, "exclusion_terms"))


def drop_excluded_candidates_job(spark, d):
    return drop_excluded_candidates(_t(spark, d, "invoices"), _t(spark, d, "exclusion_terms"))


def band_confidence_job(spark, d):
    return reports.band_confidence(_t(spark, d, "invoices"))


# ---------------------------------------------------------------- learning

def normalize_reviews_job(spark, d):
    norm = materialize(learn.normalize_reviews(_t(spark, d, "reviews")),
                       f"{run_dir(spark, 'normalize_reviews')}/normalized")
    norm.where(~F.col("is_valid")).write.mode("overwrite").parquet(
        f"{run_dir(spark, 'normalize_reviews')}/quarantine")
    return norm


def detect_corrections_job(spark, d):
    return learn.detect_corrections(_t(spark, d, "reviews"))


def learn_rules_job(spark, d):
    return learn.learn_rules(_t(spark, d, "correction_events"), _t(spark, d, "correction_rules"))


def learn_vendor_rules_job(spark, d):
    return learn.learn_vendor_rules(_t(spark, d, "correction_events"), _t(spark, d, "correction_rules"))


def corrections_per_review_job(spark, d):
    return learn.corrections_per_review(_t(spark, d, "reviews"))


def learn_rules_incremental_job(spark, d):
    return flows.learn_rules_incremental(_t(spark, d, "correction_events"), _t(spark, d, "correction_rules"),
                                         run_dir(spark, "learn_rules_incremental"), batches=10)


def rules_as_of_job(spark, d):
    events = _t(spark, d, "correction_events")
    as_of = lower_median(events, "seq")
    prior = _t(spark, d, "correction_rules")
    return prior.select(*RULE_COLUMNS) if as_of is None else learn.rules_as_of(events, prior, as_of)


def frequent_false_positives_job(spark, d):
    return learn.frequent_false_positives(_t(spark, d, "correction_rules"), 3)


def merge_exclusion_terms_job(spark, d):
    return learn.merge_exclusion_terms(
        _t(spark, d, "exclusion_terms"), learn.frequent_false_positives(_t(spark, d, "correction_rules"), 3))


def refresh_exclusion_terms_job(spark, d):
    return flows.refresh_exclusion_terms(
        _t(spark, d, "exclusion_terms"), _t(spark, d, "correction_events"), _t(spark, d, "correction_rules"),
        3, run_dir(spark, "refresh_exclusion_terms"))


def learning_checkpoints_job(spark, d):
    return learn.learning_checkpoints(_t(spark, d, "ledger_changes"), every=5, start_size=0)


def conflicting_corrections_job(spark, d):
    return learn.conflicting_corrections(_t(spark, d, "correction_events"))


def events_from_ledger_versions_job(spark, d):
    return learn.events_from_ledger_versions(_t(spark, d, "invoices"))


def append_invoices_job(spark, d):
    out = run_dir(spark, "append_invoices")
    invoices = _t(spark, d, "invoices")
    norm = materialize(learn.normalize_reviews(_t(spark, d, "reviews")), f"{out}/normalized")
    norm.where(~F.col("is_valid")).write.mode("overwrite").parquet(f"{out}/quarantine")
    # New rows go to a folder of their own; the ledger's files stay as they are.
    new = materialize(flows.append_invoices(invoices, norm), f"{out}/appended")
    return invoices.select(*LEDGER_COLUMNS).unionByName(new.select(*LEDGER_COLUMNS))


def process_reviews_job(spark, d):
    tables = versions.start(spark, run_dir(spark, "process_reviews"), {
        "ledger": table_path(d, "invoices"), "ledger_changes": table_path(d, "ledger_changes"),
        "events": table_path(d, "correction_events"), "prior_rules": table_path(d, "correction_rules"),
        "terms": table_path(d, "exclusion_terms")})
    return flows.process_reviews(_t(spark, d, "reviews"), tables).read("rules")


# ---------------------------------------------------------------- correction

def match_vendor_context_job(spark, d):
    return correct.match_vendor_context(_t(spark, d, "invoices"), _t(spark, d, "correction_rules"))


def match_rules_exact_job(spark, d):
    return correct.match_rules_exact(_extracted(spark, d), _t(spark, d, "correction_rules")).select(
        "seq", "field_type", "rule_seq", "confidence_score")


def match_rules_fuzzy_job(spark, d):
    return correct.match_rules_fuzzy(_extracted(spark, d), _t(spark, d, "correction_rules")).select(
        "seq", "field_type", "rule_seq", "similarity", "confidence_score")


def best_rule_job(spark, d):
    return correct.best_rule(_extracted(spark, d), _t(spark, d, "correction_rules"))


def apply_corrections_job(spark, d):
    return correct.apply_corrections(_extracted(spark, d), _t(spark, d, "correction_rules"))


def suggest_missing_values_job(spark, d):
    return correct.suggest_missing_values(_extracted(spark, d), _t(spark, d, "correction_rules"))


def invoice_suggestions_job(spark, d):
    return correct.invoice_suggestions(_extracted(spark, d), _t(spark, d, "correction_rules"))


def fill_from_suggestions_job(spark, d):
    return correct.fill_from_suggestions(_extracted(spark, d), _t(spark, d, "correction_rules"))


def rule_usage_job(spark, d):
    return correct.rule_usage(_extracted(spark, d), _t(spark, d, "correction_rules"))


def missing_field_counts_job(spark, d):
    return correct.missing_field_counts(_extracted(spark, d), _t(spark, d, "correction_rules"))


def process_invoices_job(spark, d):
    return flows.process_invoices(_t(spark, d, "doc_text"), _t(spark, d, "correction_rules"),
                                  _t(spark, d, "exclusion_terms"),
                                  work_dir=run_dir(spark, "process_invoices"))


def feedback_replay_job(spark, d):
    return flows.feedback_replay(_t(spark, d, "doc_text"), _t(spark, d, "reviews"),
                                 _t(spark, d, "correction_rules"), _t(spark, d, "exclusion_terms"),
                                 period="quarter", work_dir=run_dir(spark, "feedback_replay"))


def extract_from_pages_job(spark, d):
    return flows.extract_from_pages(_t(spark, d, "doc_pages"), _t(spark, d, "correction_rules"),
                                    _t(spark, d, "exclusion_terms"),
                                    work_dir=run_dir(spark, "extract_from_pages"))


LEARN_UNTIL = "2025-07-01 00:00:00+00:00"
"""Reviews before this moment teach where values stand; later ones test it."""


def learn_extraction_job(spark, d):
    out, docs = run_dir(spark, "learn_extraction"), _t(spark, d, "doc_text")
    reviewed = learn.normalize_reviews(_t(spark, d, "reviews")).where("is_valid")
    pairs = materialize(places.reviewed_texts(docs, reviewed), f"{out}/reviewed_texts")
    early = F.col("recorded_at") < F.lit(LEARN_UNTIL).cast("timestamp")
    learned = materialize(places.learn_places(pairs.where(early)), f"{out}/places")
    places.reading_accuracy(pairs.where(~early), learned).write.parquet(f"{out}/accuracy")
    return places.read_places(docs, learned)


def backfill_corrections_job(spark, d):
    root = run_dir(spark, "backfill_corrections")
    rules = f"{root}/learned_rules"
    materialize(learn.learn_rules(_t(spark, d, "correction_events"), _t(spark, d, "correction_rules")), rules)
    tables = versions.start(spark, root, {"ledger": table_path(d, "invoices"), "ledger_changes": table_path(d, "ledger_changes"), "rules": rules})
    return flows.backfill_corrections(tables)[0]


def retire_harmful_rules_job(spark, d):
    out, rules = run_dir(spark, "retire_harmful_rules"), _t(spark, d, "correction_rules")
    judged = materialize(rule_upkeep.retire_harmful_rules(_t(spark, d, "invoices"), rules, out), f"{out}/judged")
    rules.join(judged.where("retired_in_round IS NOT NULL"), "rule_seq", "left_anti").write.parquet(f"{out}/rules")
    return judged


def consolidate_rules_job(spark, d):
    out, rules, snaps = run_dir(spark, "consolidate_rules"), _t(spark, d, "correction_rules"), _t(spark, d, "store_snapshots")
    usable, unusable = stores.stored_corrections(snaps)
    stores.unreadable(snaps, "ledger").write.parquet(f"{out}/unreadable_stores")
    unusable.write.parquet(f"{out}/unusable_corrections")
    merged = materialize(rule_upkeep.consolidate_rules(usable, rules), f"{out}/merged")
    rule_upkeep.as_rules(merged, rules).write.parquet(f"{out}/rules")
    return merged.select(*rule_upkeep.IDENTITY, "corrected_text", "correction_count", "confidence_score", "updated_at", "n_rules")


# ---------------------------------------------------------------- reports

def review_queue_job(spark, d):
    return review_queue(_t(spark, d, "invoices"), _t(spark, d, "ledger_changes"))


def ledger_stats_job(spark, d):
    return reports.ledger_stats(_t(spark, d, "invoices"), _t(spark, d, "ledger_changes"),
                                _t(spark, d, "correction_rules"))


def rules_by_field_job(spark, d):
    return reports.rules_by_field(_t(spark, d, "correction_rules"))


def top_rules_job(spark, d):
    return reports.top_rules(_t(spark, d, "correction_rules"), 10)


def sort_invoices_job(spark, d):
    return reports.sort_invoices(_t(spark, d, "invoices"), _t(spark, d, "ledger_changes"),
                                 "total_amount", ascending=False)


def invoice_listing_job(spark, d):
    return reports.invoice_listing(_t(spark, d, "invoices"), _t(spark, d, "ledger_changes"))


def delete_invoices_job(spark, d):
    kept, removed = reports.delete_invoices(_t(spark, d, "invoices"), _t(spark, d, "ledger_changes"))
    kept.write.mode("overwrite").parquet(f"{run_dir(spark, 'delete_invoices')}/ledger")
    return removed.select("seq", "doc_id", "record_kind", "company", "total_amount", "deleted_by")


MERGE_SINCE = "2025-04-01 00:00:00+00:00"
"""Ledger rows from this moment on are merged into the table built from earlier ones."""


def _refreshed(spark, d, job):
    return flows.refresh_current_invoices(_t(spark, d, "invoices"), _t(spark, d, "ledger_changes"), MERGE_SINCE,
                                          run_dir(spark, job))


def current_invoices_job(spark, d):
    return _refreshed(spark, d, "current_invoices")[1].select(*reports.CURRENT_COLUMNS)


def merge_current_invoices_job(spark, d):
    return reports.changed_documents(*_refreshed(spark, d, "merge_current_invoices"))


def check_amounts_job(spark, d):
    return amounts.check_amounts(_t(spark, d, "invoices"), _t(spark, d, "ledger_changes"))


def vat_summary_job(spark, d):
    return reports.vat_summary(_t(spark, d, "invoices"), _t(spark, d, "ledger_changes"))


def correction_effect_job(spark, d):
    return accuracy.correction_effect(_t(spark, d, "invoices"), _t(spark, d, "correction_rules"))


def extraction_accuracy_job(spark, d):
    docs = _t(spark, d, "doc_text").withColumn("marker_route", extract.zones(F.col("text"))["marker_route"])
    reviewed = accuracy.reviewed_uploads(docs, _t(spark, d, "reviews"))
    extracted = extract.extract_invoices(reviewed, _t(spark, d, "exclusion_terms"), carry=["marker_route"])
    reviews = learn.normalize_reviews(_t(spark, d, "reviews"))
    return accuracy.extraction_accuracy(extracted, reviews.where("is_valid"))


def vendor_rule_conflicts_job(spark, d):
    return conflicts.vendor_rule_conflicts(_t(spark, d, "correction_rules"))


def duplicate_invoices_job(spark, d):
    uploads = extract.extract_identity(_t(spark, d, "doc_text"), _t(spark, d, "exclusion_terms"))
    # Read twice by the comparison, so the texts are searched once and the result written.
    return conflicts.duplicate_invoices(materialize(uploads, f"{run_dir(spark, 'duplicate_invoices')}/uploads"))


def field_correction_rates_job(spark, d):
    return reports.field_correction_rates(_t(spark, d, "invoices"))


def confidence_calibration_job(spark, d):
    return reports.confidence_calibration(_t(spark, d, "invoices"))


def locate_field_evidence_job(spark, d):
    return evidence.locate_field_evidence(_t(spark, d, "invoices"), _t(spark, d, "page_lines"))


def repeated_uploads_job(spark, d):
    return reports.repeated_uploads(_t(spark, d, "doc_text"))


# ---------------------------------------------------------------- pages and files

def flatten_table_rows_job(spark, d):
    return pages.flatten_table_rows(_t(spark, d, "doc_pages"))


def extract_line_items_job(spark, d):
    return line_items.extract_line_items(_t(spark, d, "doc_pages"))


def assemble_document_text_job(spark, d):
    return pages.assemble_document_text(_t(spark, d, "doc_pages"))


def select_text_with_fallback_job(spark, d):
    return pages.select_text_with_fallback(_t(spark, d, "doc_pages"))


def decode_status_summary_job(spark, d):
    return pages.decode_status_summary(_t(spark, d, "doc_pages"))


def scan_pdf_files_job(spark, d):
    return files.scan_pdf_files(_t(spark, d, "upload_files"))


def decode_pdf_pages_job(spark, d):
    return files.decode_pdf_pages(_t(spark, d, "upload_files"))


def load_exclusion_terms_job(spark, d):
    snaps = _t(spark, d, "store_snapshots")
    stores.unreadable(snaps, "config").write.mode("overwrite").parquet(
        f"{run_dir(spark, 'load_exclusion_terms')}/unreadable")
    return stores.load_exclusion_terms(snaps)


def import_json_ledger_job(spark, d):
    snaps = _t(spark, d, "store_snapshots")
    out = run_dir(spark, "import_json_ledger")
    stores.unreadable(snaps, "ledger").write.mode("overwrite").parquet(f"{out}/quarantine")
    stores.import_json_rules(snaps).write.mode("overwrite").parquet(f"{out}/rules")
    return stores.import_json_ledger(snaps)


def consolidate_stores_job(spark, d):
    snaps = _t(spark, d, "store_snapshots")
    out = run_dir(spark, "consolidate_stores")
    stores.unreadable(snaps, "ledger").write.mode("overwrite").parquet(f"{out}/quarantine")
    return materialize(stores.consolidate_records(stores.import_json_ledger(snaps)), f"{out}/ledger")


def export_json_job(spark, d):
    return sinks.export_json({"invoices": _t(spark, d, "invoices"),
                              "correction_rules": _t(spark, d, "correction_rules"),
                              "exclusion_terms": _t(spark, d, "exclusion_terms")},
                             run_dir(spark, "export_json"))


def export_csv_job(spark, d):
    live = reports.live_invoices(_t(spark, d, "invoices"), _t(spark, d, "ledger_changes"))
    return sinks.export_csv(live, f"{run_dir(spark, 'export_csv')}/invoices_csv")


# ---------------------------------------------------------------- streams

def _schema(spark, d, name):
    return spark.read.parquet(table_path(d, name)).schema


def stream_rules_job(spark, d):
    out = run_dir(spark, "stream_rules")
    events = streams.file_stream(spark, d, _schema(spark, d, "correction_events"), "correction_events.parquet")
    prior = _t(spark, d, "correction_rules")
    streams.stream_rules(events, prior, out)
    return streams.current_rules(spark, out, prior).select(*RULE_COLUMNS)


def stream_reviews_job(spark, d):
    out = run_dir(spark, "stream_reviews")
    reviews = streams.file_stream(spark, d, _schema(spark, d, "reviews"), "reviews.parquet")
    streams.stream_reviews(reviews, _t(spark, d, "invoices"), out)
    return streams.read_published(spark, f"{out}/ledger").select(*LEDGER_COLUMNS)


def stream_invoices_job(spark, d):
    out = run_dir(spark, "stream_invoices")
    docs = streams.file_stream(spark, d, _schema(spark, d, "doc_text"), "doc_text.parquet")
    # The rules are read anew for every micro-batch, so newly learned ones take effect.
    streams.stream_invoices(docs, lambda _: (0, _t(spark, d, "correction_rules")), _t(spark, d, "exclusion_terms"), out)
    return streams.read_published(spark, f"{out}/invoices")

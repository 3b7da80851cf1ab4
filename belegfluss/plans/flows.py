"""End-to-end flows composed from the operators.

* ``process_invoices``: extract, correct and fill every uploaded document.
* ``extract_from_pages``: the same, starting from decoded pages.
* ``process_reviews``: the learning cycle for a batch of reviews.
* ``learn_rules_incremental``: learning batch by batch with snapshots.
* ``feedback_replay``: uploads and reviews replayed in time batches, each
  batch corrected with the rules learned from earlier batches.

Flows that persist state take an output folder and write new snapshots
there; they never modify their inputs.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from belegfluss.operators.correct import (apply_winners, best_rule, changed_values, fills, invoice_suggestions)
from belegfluss.operators.extract import DEFAULT_PROFILE, VendorProfile, extract_invoices
from belegfluss.operators.learn import (detect_corrections, frequent_false_positives,
                                        learn_rules, learning_checkpoints, merge_exclusion_terms,
                                        normalize_reviews, rule_history)
from belegfluss.operators.pages import select_text_with_fallback
from belegfluss.operators.order import with_positions
from belegfluss.operators.reports import current_invoices, merge_current, newest_versions
from belegfluss.tables import EVENT_COLUMNS, FIELDS, LEDGER_COLUMNS, RULE_COLUMNS, RULE_FIELDS
from belegfluss.versions import Tables
from belegfluss.workspace import materialize


def correct_and_fill(extracted: DataFrame, rules: DataFrame, work_dir: str | None = None,
                     carry: Sequence[str] = ()) -> DataFrame:
    """Extracted rows corrected by confident rules and filled from
    suggestions, with ``<field>_source`` (extracted, corrected, suggested)
    and filled confidences set to 0.75, followed by the columns ``carry``.

    Winning rules serve both steps; with ``work_dir`` they are written once."""
    winners = best_rule(extracted, rules)
    if work_dir:
        winners = materialize(winners, f"{work_dir}/winners")
    corrected = apply_winners(extracted, winners)
    written = fills(corrected, invoice_suggestions(extracted, rules, winners))
    packed = (written.groupBy("seq")
              .agg(F.map_from_entries(F.collect_list(F.struct("field_type", "value"))).alias("_fill")))
    out = corrected.join(packed, "seq", "left")
    cols = {}
    for f in RULE_FIELDS:
        v = F.try_element_at(F.col("_fill"), F.lit(f))
        typed = v.cast(out.schema[f].dataType)
        cols[f] = F.when(v.isNotNull(), typed).otherwise(F.col(f))
        cols[f"{f}_confidence"] = F.when(v.isNotNull(), F.lit(0.75)).otherwise(F.col(f"{f}_confidence"))
        cols[f"{f}_source"] = (F.when(v.isNotNull(), F.lit("suggested"))
                               .when(F.array_contains(F.col("_fixed"), f), F.lit("corrected"))
                               .otherwise(F.lit("extracted")))
    cols["company_source"] = F.lit("extracted")
    out = out.withColumns(cols)
    return out.select(*LEDGER_COLUMNS, *[f"{f}_confidence" for f in FIELDS], "invoice_type_confidence",
                      *[f"{f}_source" for f in FIELDS], "n_corrected", *carry)


def process_invoices(doc_text: DataFrame, rules: DataFrame, terms: DataFrame,
                     profile: VendorProfile = DEFAULT_PROFILE, work_dir: str | None = None,
                     carry: Sequence[str] = ()) -> DataFrame:
    """Flagship: one invoice row per upload, extracted, corrected and filled,
    followed by the columns ``carry`` of ``doc_text``.

    The extraction feeds three branches (exact and fuzzy matching and the
    missing-value suggestions); with ``work_dir`` it is written once as
    Parquet and read back, so the regex work runs once.
    """
    extracted = extract_invoices(doc_text, terms, profile, carry=carry)
    if work_dir:
        extracted = materialize(extracted, f"{work_dir}/extracted")
    return correct_and_fill(extracted, rules, work_dir, carry)


def extract_from_pages(doc_pages: DataFrame, rules: DataFrame, terms: DataFrame,
                       profile: VendorProfile = DEFAULT_PROFILE, work_dir: str | None = None) -> DataFrame:
    """Decode side end to end: page text with fallback, then the flagship.
    Documents are keyed by doc_id; each becomes one upload whose seq is its
    doc_id. Adds the text ``status``."""
    texts = select_text_with_fallback(doc_pages)
    docs = texts.select(F.col("doc_id").alias("seq"), "doc_id",
                        F.concat(F.lit("doc_"), F.col("doc_id").cast("string"), F.lit(".pdf")).alias("filename"),
                        F.lit(None).cast("timestamp").alias("uploaded_at"), "text", "status")
    return process_invoices(docs, rules, terms, profile, work_dir, ["status"])


# ---------------------------------------------------------------- reviews

def append_invoices(invoices: DataFrame, normalized: DataFrame) -> DataFrame:
    """Valid normalised reviews whose seq is not yet in the ledger, in the
    ledger's columns (confidences NULL). Appending them again adds nothing."""
    new = (normalized.where("is_valid").select(*LEDGER_COLUMNS)
           .join(invoices.select("seq"), "seq", "left_anti"))
    return new


def ledger_with(invoices: DataFrame, appended: DataFrame) -> DataFrame:
    """The ledger plus appended rows, tolerating missing columns."""
    return invoices.unionByName(appended, allowMissingColumns=True)


def refresh_current_invoices(invoices: DataFrame, changes: DataFrame, since: str,
                             out_dir: str) -> tuple[DataFrame, DataFrame]:
    """Bring a current-invoices table up to date with what was recorded from
    ``since`` on, and with all deletions.

    The table's states are written side by side (``before``, ``after``), so a
    failed merge leaves the earlier one whole. Returns both."""
    is_old = F.coalesce(F.col("recorded_at") < F.lit(since).cast("timestamp"), F.lit(False))
    before = materialize(newest_versions(invoices.where(is_old)), f"{out_dir}/before")
    merged = merge_current(before, invoices.where(~is_old), changes, invoices)
    return before, materialize(merged, f"{out_dir}/after")


def learn_rules_incremental(events: DataFrame, prior_rules: DataFrame, out_dir: str,
                            batches: int = 10) -> DataFrame:
    """Learn batch by batch in seq order, each batch's rules the next
    batch's prior, writing a rules snapshot after every batch. The result
    equals ``learn_rules`` over all events at once.

    Batches are ranges of seq of about equal size, from a summary of its
    distribution; where exactly they end makes no difference to the result."""
    spark = events.sparkSession
    ends = sorted(set(events.approxQuantile("seq", [k / batches for k in range(1, batches)], 0.01))) if batches > 1 else []
    rules = prior_rules.select(*RULE_COLUMNS)
    for b, (after, end) in enumerate(zip([None, *ends], [*ends, None])):
        part = events if after is None else events.where(F.col("seq") > int(after))
        rules = learn_rules(part if end is None else part.where(F.col("seq") <= int(end)), rules)
        path = f"{out_dir}/rules/batch={b:03d}"
        rules.write.mode("overwrite").parquet(path)
        rules = spark.read.parquet(path)
    return rules


def refresh_exclusion_terms(terms: DataFrame, events: DataFrame, prior_rules: DataFrame,
                            min_count: int = 3, out_dir: str | None = None) -> DataFrame:
    """Relearn rules from all events, then merge their frequent false
    positives into the exclusion lists; snapshots both when ``out_dir``."""
    rules = learn_rules(events, prior_rules)
    if out_dir:
        rules = materialize(rules, f"{out_dir}/rules")
    merged = merge_exclusion_terms(terms, frequent_false_positives(rules, min_count))
    if out_dir:
        merged = materialize(merged, f"{out_dir}/exclusion_terms")
    return merged


def process_reviews(reviews: DataFrame, tables: Tables, every: int = 5, min_count: int = 3) -> Tables:
    """The learning cycle for one batch of reviews, as the next version of ``tables``.

    ``tables`` holds ``ledger``, ``ledger_changes``, ``events``, ``prior_rules`` (imported ones, which
    stay), ``terms`` and, after the first batch, ``rules`` and ``quarantine``.

    1. Valid reviews are appended to the ledger and its change log, invalid ones to the quarantine.
    2. The batch's correction events are appended to the event log.
    3. Rules are relearned from the prior rules and all events.
    4. At the batch's last learning checkpoint (ledger size a multiple of
       ``every`` after a review), the rules as of that review give frequent
       false positives that are merged into the exclusion terms.

    Only the batch's own rows, the rules and changed terms are written. All of it
    appears at once; a batch that fails changes nothing and can be run again, and
    reviews that are in the ledger already add nothing."""
    work = f"{tables.root}/work/{tables.version + 1}"
    ledger, events, prior = tables.read("ledger"), tables.read("events"), tables.read("prior_rules")
    normalized = materialize(normalize_reviews(reviews), f"{work}/normalized")
    appended = materialize(append_invoices(ledger, normalized), f"{work}/appended")
    refused = normalized.where(~F.col("is_valid"))
    if "quarantine" in tables.folders:
        refused = refused.join(tables.read("quarantine").select("seq"), "seq", "left_anti").select(refused.columns)
    new_events = materialize(detect_corrections(reviews).join(events.select("seq"), "seq", "left_anti").select(*EVENT_COLUMNS), f"{work}/events")
    all_events = events.select(*EVENT_COLUMNS).unionByName(new_events)

    batch_changes = appended.select("seq", F.lit("reviewed").alias("kind"), F.col("seq").alias("target_seq"))
    changes = tables.read("ledger_changes").select("seq", "kind", "target_seq").unionByName(batch_changes)
    checkpoints = learning_checkpoints(changes, every).join(appended.select("seq"), "seq")
    last = checkpoints.agg(F.max("seq")).first()[0]
    replace = {"rules": learn_rules(all_events, prior)}
    if last is not None:
        # A review's events have the numbers from eight times its own on.
        as_of = learn_rules(all_events.where(F.col("seq") < (last + 1) * 8), prior)
        replace["terms"] = merge_exclusion_terms(tables.read("terms"), frequent_false_positives(as_of, min_count))
    return tables.commit({"ledger": appended, "ledger_changes": batch_changes, "quarantine": refused, "events": new_events}, replace)


def backfill_corrections(tables: Tables) -> tuple[DataFrame, Tables]:
    """Correct and fill the unreviewed current invoices of the ledger with the rules as they are now.

    ``tables`` holds ``ledger``, ``ledger_changes`` and ``rules``. Each invoice that changes gets a new version,
    numbered after all others, with its other values and its time as they were; reviewed, deleted and
    replaced rows stay as they are. Returns the changed values and the next version of the tables."""
    work = f"{tables.root}/work/{tables.version + 1}"
    ledger, changes = tables.read("ledger"), tables.read("ledger_changes")
    current = current_invoices(ledger, changes, ledger.columns).where(F.col("record_kind") == "extracted")
    # Ledgers keep no confidence of the invoice type.
    current = materialize(current.withColumn("invoice_type_confidence", F.lit(None).cast("double")), f"{work}/current")
    improved = materialize(correct_and_fill(current, tables.read("rules"), f"{work}/rules"), f"{work}/improved")
    changed = materialize(changed_values(current, improved), f"{work}/changed")

    rows = improved.join(changed.select("seq").distinct(), "seq", "left_semi").select(*[c for c in ledger.columns if c in improved.columns])
    top = ledger.select("seq").unionByName(changes.select("seq")).agg(F.coalesce(F.max("seq"), F.lit(0))).scalar()
    versions = (with_positions(rows, [F.col("seq").asc()], "_new").withColumn("seq", top + F.col("_new")).drop("_new"))
    versions = materialize(versions, f"{work}/versions")
    log = versions.select("seq", F.lit("extracted").alias("kind"), F.col("seq").alias("target_seq"))
    return changed, tables.commit({"ledger": versions, "ledger_changes": log}, {})


def feedback_replay(doc_text: DataFrame, reviews: DataFrame, prior_rules: DataFrame, terms: DataFrame,
                    period: str = "quarter", profile: VendorProfile = DEFAULT_PROFILE,
                    work_dir: str | None = None) -> DataFrame:
    """Replay uploads in time batches (``period`` of uploaded_at); each
    batch is corrected with the rules learned from the prior rules and all
    reviews submitted before the batch began. Returns the flagship's
    columns plus ``batch_start``.

    All batches run in one plan: every state of a rule carries the time it
    holds, and an upload meets the states in force when its batch began.
    """
    extracted = extract_invoices(doc_text, terms, profile)
    if work_dir:
        extracted = materialize(extracted, f"{work_dir}/extracted")
    extracted = extracted.withColumn("as_of", F.date_trunc(period, "recorded_at"))
    rules = rule_history(detect_corrections(reviews), prior_rules, period)
    if work_dir:
        rules = materialize(rules, f"{work_dir}/rules")
    return correct_and_fill(extracted, rules, work_dir, ["as_of"]).withColumnRenamed("as_of", "batch_start")

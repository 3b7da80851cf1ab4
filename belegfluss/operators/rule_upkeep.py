"""Keeping the correction rules in order: merging those of many stores, and retiring those that do harm."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from belegfluss.functions.text import vendor_key
from belegfluss.operators.correct import REPLACE_AT, cast_to_field, rule_candidates
from belegfluss.operators.learn import confidence_of_count, render_field, sql_strip, version_pairs
from belegfluss.operators.order import with_positions
from belegfluss.tables import RULE_COLUMNS, RULE_FIELDS
from belegfluss.workspace import materialize

IDENTITY = ["field_type", "original_key", "vendor"]


def consolidate_rules(stored: DataFrame, rules: DataFrame) -> DataFrame:
    """Current rules and those of single-file stores (``stores.stored_corrections``) as one rule for
    each field, original text without case, and vendor.

    Counts are summed. Target, spelling and time come from the latest rule (NULL is earliest); of
    equally late ones a store's wins, then the highest snapshot and position, or ``rule_seq``. Confidence
    follows from the count, but a current rule that has nothing to merge with keeps its own.
    Returns the identity, the rule columns but ``rule_seq``, the lowest ``rule_seq`` of the current
    rules merged (NULL without any), and ``n_rules``."""
    spelling = ["original_text", "company_context", "corrected_text", "updated_at"]
    counted = ["field_type", *spelling, "correction_count"]
    none = F.lit(None)
    ours = rules.select(*counted, "rule_seq", "confidence_score", "last_seq", F.lit(0).alias("_store"),
                        F.col("rule_seq").alias("_major"), F.lit(0).alias("_minor"))
    theirs = stored.select(*counted, none.cast("bigint").alias("rule_seq"), none.cast("double").alias("confidence_score"),
                           none.cast("bigint").alias("last_seq"), F.lit(1).alias("_store"),
                           F.col("snapshot_id").alias("_major"), F.col("position").alias("_minor"))
    identity = [F.col("field_type"), F.lower("original_text").alias("original_key"), vendor_key(F.col("company_context")).alias("vendor")]
    merged = ours.unionByName(theirs).groupBy(*identity).agg(
        F.max_by(F.struct(*spelling), F.struct("updated_at", "_store", "_major", "_minor")).alias("latest"),
        F.sum("correction_count").cast("bigint").alias("correction_count"), F.count(F.lit(1)).alias("n_rules"),
        F.max("confidence_score").alias("_own"), F.min("rule_seq").alias("rule_seq"), F.max("last_seq").alias("last_seq"))
    alone = (F.col("n_rules") == 1) & F.col("_own").isNotNull()
    confidence = F.when(alone, F.col("_own")).otherwise(confidence_of_count(F.col("correction_count"))).cast("double")
    return merged.select(*IDENTITY, "latest.*", "correction_count", confidence.alias("confidence_score"), "rule_seq", "last_seq", "n_rules")


def as_rules(consolidated: DataFrame, rules: DataFrame) -> DataFrame:
    """Merged rules as a table of rules. Those that only stores had are numbered after the current ones."""
    old = consolidated.where(F.col("rule_seq").isNotNull()).select(*RULE_COLUMNS)
    new = with_positions(consolidated.where(F.col("rule_seq").isNull()), [F.col(c).asc() for c in ("updated_at", *IDENTITY)], "_position")
    top = rules.agg(F.coalesce(F.max("rule_seq"), F.lit(0))).scalar()
    return old.unionByName(new.withColumn("rule_seq", top + F.col("_position")).select(*RULE_COLUMNS))


# ---------------------------------------------------------------- harmful rules

_SAME = ["field_type", "value", "company", "as_of"]


def _after(value: Column, target: Column) -> Column:
    """A value's text once ``target`` is written in; the old one where the target doesn't fit the field."""
    typed = [F.when((F.col("field_type") == f) & cast_to_field(f, target).isNotNull(), render_field(f, cast_to_field(f, target)))
             for f in RULE_FIELDS]
    return F.coalesce(*typed, value)


def _judged_candidates(invoices: DataFrame, rules: DataFrame) -> DataFrame:
    """Every confident rule for every distinct reviewed value, with the reviews that it would set right and spoil."""
    items = F.array(*[F.struct(F.lit(f).alias("field_type"), render_field(f, F.col(f"ext.{f}")).alias("value"),
                               render_field(f, F.col(f"rev.{f}")).alias("truth")) for f in RULE_FIELDS])
    reviewed = (version_pairs(invoices)
                .select(F.coalesce("ext.company", F.lit("")).alias("company"), F.timestamp_seconds(F.lit(0)).alias("as_of"), F.inline(items))
                .where(~F.col("value").isin("", "0"))
                .groupBy(*_SAME, "truth").agg(F.count(F.lit(1)).alias("n")))
    rated = (rule_candidates(reviewed.select(*_SAME).distinct(), rules).where(F.col("confidence_score") >= REPLACE_AT).distinct()
             .withColumn("after", _after(F.col("value"), F.col("corrected_text"))))
    changed = F.col("after") != F.col("value")
    fixed = reviewed.select(*_SAME, F.col("truth").alias("after"), F.col("n").alias("_fixed"))
    right = reviewed.where(F.col("truth") == F.col("value")).select(*_SAME, F.col("n").alias("_right"))
    return rated.join(fixed, [*_SAME, "after"], "left").join(right, _SAME, "left").select(
        *_SAME, "rule_seq", "confidence_score", *[F.when(changed, F.coalesce(c, F.lit(0))).otherwise(0).alias(name)
                                                  for c, name in (("_fixed", "n_fixed"), ("_right", "n_broken"))])


def retire_harmful_rules(invoices: DataFrame, rules: DataFrame, work_dir: str) -> DataFrame:
    """Retire rules that spoil more values than they set right, until no such rule is left.

    When a rule goes, the next best ones take over its values and may do harm themselves, so rules
    are judged in turns. Matching happens once: each turn only picks the best of the rules left for each
    distinct value. Every turn but the last retires a rule, so there are at most as many turns as rules.
    Returns rule_seq, field_type, retired_in_round (NULL if kept), and n_fixed and n_broken of the
    turn in which the rule went, or of the last one."""
    spark = invoices.sparkSession
    candidates = materialize(_judged_candidates(invoices, rules), f"{work_dir}/candidates")
    turns: list[str] = []
    while True:
        left = candidates
        if turns:
            left = left.join(spark.read.parquet(*turns).where("n_broken > n_fixed").select("rule_seq"), "rule_seq", "left_anti")
        best = left.groupBy(*_SAME).agg(F.max_by(F.struct("rule_seq", "n_fixed", "n_broken"),
                                                 F.struct("confidence_score", -F.col("rule_seq"))).alias("w"))
        turn = len(turns) + 1
        turns.append(f"{work_dir}/turn-{turn}")
        figures = materialize(best.groupBy("w.rule_seq").agg(F.sum("w.n_fixed").alias("n_fixed"), F.sum("w.n_broken").alias("n_broken"))
                              .withColumn("turn", F.lit(turn)), turns[-1])
        if figures.where("n_broken > n_fixed").isEmpty():
            break
    harmful = F.col("n_broken") > F.col("n_fixed")
    ends = (spark.read.parquet(*turns).where(harmful | (F.col("turn") == len(turns)))
            .withColumn("retired_in_round", F.when(harmful, F.col("turn"))))
    return (rules.select("rule_seq", "field_type").join(ends, "rule_seq", "left")
            .select("rule_seq", "field_type", "retired_in_round", *[F.coalesce(c, F.lit(0)).cast("bigint").alias(c) for c in ("n_fixed", "n_broken")]))


# ---------------------------------------------------------------- reference SQL

_WHOLE = "json_type(e->'correction_count') IN ('UBIGINT', 'BIGINT', 'DOUBLE') AND (e->>'correction_count')::DOUBLE >= 1 AND (e->>'correction_count')::DOUBLE % 1 = 0"
_TEXTS = " AND ".join(f"json_type(e->'{c}') = 'VARCHAR'" for c in ("field_type", "original_text", "corrected_text"))

CONSOLIDATED_RULES_SQL = f"""
WITH s AS (SELECT snapshot_id, from_json(CASE WHEN json_valid(body) THEN body END, '{{"corrections": ["JSON"]}}').corrections AS c
           FROM store_snapshots WHERE kind = 'ledger'),
x AS (SELECT snapshot_id, unnest(c) AS e, unnest(range(len(c))) AS place FROM s),
r AS (SELECT field_type, original_text, company_context, corrected_text, correction_count, confidence_score, updated_at,
             0 AS store, rule_seq AS major, 0 AS minor FROM correction_rules
      UNION ALL
      SELECT e->>'field_type', e->>'original_text', CASE WHEN json_type(e->'company_context') = 'VARCHAR' THEN e->>'company_context' END,
             e->>'corrected_text', (e->>'correction_count')::DOUBLE::BIGINT, NULL, try_cast(e->>'timestamp' AS TIMESTAMP), 1, snapshot_id, place
      FROM x WHERE {_TEXTS} AND {_WHOLE}),
k AS (SELECT *, lower(original_text) AS original_key, lower({sql_strip("coalesce(company_context, '')")}) AS vendor FROM r)
SELECT field_type, original_key, vendor, corrected_text,
       (sum(correction_count) OVER same)::BIGINT AS correction_count,
       CASE WHEN count(*) OVER same = 1 AND store = 0 THEN confidence_score
            ELSE round(least(1.0, 0.7 + 0.25 * (sum(correction_count) OVER same - 1)), 2) END::DOUBLE AS confidence_score,
       updated_at, count(*) OVER same AS n_rules
FROM k WINDOW same AS (PARTITION BY field_type, original_key, vendor)
QUALIFY row_number() OVER (PARTITION BY field_type, original_key, vendor
                           ORDER BY updated_at DESC NULLS LAST, store DESC, major DESC, minor DESC) = 1
"""

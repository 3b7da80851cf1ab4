"""Applying learned rules to extracted ledger rows.

Rules are matched to the present values of seven fields (the vendor name
is never corrected) exactly, ignoring case, and fuzzily, by word-set
Jaccard similarity above a threshold. The best candidate per value wins:
highest confidence, then the oldest rule. Confident winners replace the
value; weaker ones and rules for missing values become suggestions.

Scale notes:

* Winning rules are found for distinct values and vendors and joined back to
  the ledger rows, so a value shared by many invoices is compared once.
* The fuzzy join never pairs every value with every rule: it joins on the
  prefix tokens of each word set in a global rare-first token order
  (prefix filtering, Bayardo, Ma and Srikant, WWW 2007), then filters on
  set sizes and the exact similarity. Every pair above the threshold
  shares a prefix token, so nothing is lost.
* Vendor containment is an equi-join on the first three characters of the
  contained name against all 1-3 character grams of the containing one,
  checked exactly afterwards.
* Joins are left to adaptive execution: small sides are broadcast by
  their measured size, larger ones shuffle, and skewed keys are split.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from belegfluss.functions.dates import iso_date
from belegfluss.functions.numbers import loose_number, money_text
from belegfluss.functions.text import strip, vendor_key
from belegfluss.operators.learn import LEARNED_RULES_SQL, SQL_WS, render_field, sql_render, sql_strip
from belegfluss.tables import DATE_FIELDS, FIELD_TYPES, NUMERIC_FIELDS, RULE_FIELDS

REPLACE_AT = 0.6
SUGGEST_AT = 0.4
FILL_CONFIDENCE = 0.75
FUZZY_THRESHOLD = 0.7


def lenient_vendor(company: Column, context: Column) -> Column:
    """Vendor test of rule matching: an empty side passes; otherwise either
    lower-cased stripped name must contain the other."""
    return _one_holds_other(vendor_key(company), vendor_key(context))


def _one_holds_other(a: Column, b: Column) -> Column:
    return (a == "") | (b == "") | a.contains(b) | b.contains(a)


def field_values(extracted: DataFrame) -> DataFrame:
    """Long form of the rule-correctable fields of extracted ledger rows:
    seq, doc_id, company (NULL as ''), as_of, field_type, value (rendered text), present.

    ``as_of`` is the moment whose rules apply to a row, where the ledger has such a column."""
    items = F.array(*[F.struct(F.lit(f).alias("field_type"), render_field(f, F.col(f)).alias("value"))
                      for f in RULE_FIELDS])
    as_of = F.col("as_of") if "as_of" in extracted.columns else F.lit(None)
    return (extracted.where(F.col("record_kind") == "extracted")
            .select("seq", "doc_id", F.coalesce("company", F.lit("")).alias("company"),
                    F.coalesce(as_of.cast("timestamp"), F.timestamp_seconds(F.lit(0))).alias("as_of"), F.inline(items))
            .withColumn("present", (F.col("value") != "") & (F.col("value") != "0")))


# ---------------------------------------------------------------- vendors

def _grams(df: DataFrame, key: str, text: str, max_len: int = 3) -> DataFrame:
    """All substrings of length 1..max_len of ``text``, one row each."""
    n = F.length(F.col(text))
    starts = F.sequence(F.lit(1), F.greatest(n, F.lit(1)))
    return (df.select(key, text, F.explode(starts).alias("_i"))
            .select(key, text, F.explode(F.array(*[
                F.when(F.col("_i") + (L - 1) <= n, F.substring(F.col(text), F.col("_i"), F.lit(L)))
                for L in range(1, max_len + 1)])).alias("gram"))
            .where(F.col("gram").isNotNull() & (F.col("gram") != ""))
            .distinct())


def _containment(containers: DataFrame, containees: DataFrame) -> DataFrame:
    """Pairs (container key, containee key) where the container's text
    holds the containee's. Both inputs: (k, s) with s non-empty."""
    grams = _grams(containers, "k", "s")
    keyed = containees.select(F.col("k").alias("k2"), F.col("s").alias("s2"),
                              F.substring("s", 1, 3).alias("gram"))
    return (grams.join(keyed, "gram")
            .where(F.col("s").contains(F.col("s2")))
            .select("k", "k2").distinct())


def match_vendor_context(names: DataFrame, contexts: DataFrame) -> DataFrame:
    """Pairs (company, company_context), each as stored, whose stripped
    lower-cased forms are both non-empty and one contains the other.

    ``names`` has a ``company`` column, ``contexts`` a ``company_context``.
    """
    a = (names.select("company").where(F.col("company").isNotNull()).distinct()
         .select(F.col("company").alias("k"), vendor_key(F.col("company")).alias("s")).where("s != ''"))
    b = (contexts.select("company_context").distinct()
         .select(F.col("company_context").alias("k"), vendor_key(F.col("company_context")).alias("s"))
         .where("s != ''"))
    name_holds = _containment(a, b).select(F.col("k").alias("company"), F.col("k2").alias("company_context"))
    context_holds = _containment(b, a).select(F.col("k2").alias("company"), F.col("k").alias("company_context"))
    return name_holds.unionByName(context_holds).distinct()


# ---------------------------------------------------------------- matching

CANDIDATE = ["rule_seq", "corrected_text", "confidence_score"]
SAME_VALUE = ["field_type", "value", "company", "as_of"]
"""Ledger values that are equal in these have the same matching rules."""


def _rules(rules: DataFrame) -> DataFrame:
    """Rules of correctable fields. A rule may come in several states, each with
    the time it holds (``valid_from``, ``valid_until``; NULL is open)."""
    bounds = [F.col(c) if c in rules.columns else F.lit(None).cast("timestamp").alias(c)
              for c in ("valid_from", "valid_until")]
    return rules.where(F.col("field_type").isin(RULE_FIELDS)).select(
        "field_type", "original_text", "company_context", *CANDIDATE, *bounds)


def _in_force() -> Column:
    return ((F.col("valid_from").isNull() | (F.col("valid_from") <= F.col("as_of")))
            & (F.col("valid_until").isNull() | (F.col("as_of") < F.col("valid_until"))))


def _applies() -> Column:
    return lenient_vendor(F.col("company"), F.col("company_context")) & _in_force()


def _equal(values: DataFrame, rules: DataFrame) -> DataFrame:
    """``values`` with each rule whose original text equals the value, ignoring case."""
    r = _rules(rules).withColumn("_k", F.lower("original_text"))
    return values.withColumn("_k", F.lower("value")).join(r, ["field_type", "_k"]).where(_applies())


def _similar(values: DataFrame, rules: DataFrame, threshold: float) -> DataFrame:
    """``values`` with each rule of similar original text, and the similarity."""
    matches = fuzzy_value_matches(values, rules, threshold)
    # Many pairs meet for a usual value, so names are put in order before, not once a pair.
    named = values.withColumn("_name", vendor_key(F.col("company")))
    known = _rules(rules).drop("field_type").withColumn("_context", vendor_key(F.col("company_context")))
    return (named.join(matches, ["field_type", "value"]).join(known, "rule_seq")
            .where(_one_holds_other(F.col("_name"), F.col("_context")) & _in_force()).drop("_name", "_context"))


def match_rules_exact(extracted: DataFrame, rules: DataFrame) -> DataFrame:
    """Candidates whose rule original equals the value, ignoring case, for
    the same field and a compatible vendor.
    Returns seq, field_type, rule_seq, corrected_text, confidence_score."""
    return _equal(field_values(extracted).where("present"), rules).select("seq", "field_type", *CANDIDATE)


def _token_sets(df: DataFrame, text: str) -> DataFrame:
    toks = F.array_distinct(F.filter(F.split(F.lower(F.col(text)), r"(?U)\s+"), lambda t: t != ""))
    return df.withColumn("tokens", toks).withColumn("n_tokens", F.size("tokens")).where("n_tokens > 0")


def _prefixes(sets: DataFrame, key: list[str], freq: DataFrame, threshold: float) -> DataFrame:
    """Prefix tokens of each set in the global (frequency, token) order."""
    ex = sets.select(*key, "field_type", "n_tokens", F.explode("tokens").alias("token"))
    ranked = ex.join(freq, ["field_type", "token"])
    ordered = (ranked.groupBy(*key, "field_type", "n_tokens")
               .agg(F.array_sort(F.collect_list(F.struct("df", "token"))).alias("_o")))
    # Pairs above the threshold overlap in at least ceil(t * n) tokens, so
    # the first n - ceil(t * n) + 1 tokens of each set must meet.
    need = F.ceil(F.lit(threshold) * F.col("n_tokens") - F.lit(1e-9))
    plen = F.col("n_tokens") - need + 1
    return ordered.select(*key, "field_type", "n_tokens",
                          F.explode(F.slice("_o", F.lit(1), plen.cast("int"))).alias("_t")
                          ).select(*key, "field_type", "n_tokens", F.col("_t.token").alias("token"))


def fuzzy_value_matches(values: DataFrame, rules: DataFrame, threshold: float = FUZZY_THRESHOLD) -> DataFrame:
    """Distinct (field_type, value) pairs matched to rules by Jaccard
    similarity of lower-cased whitespace token sets strictly above
    ``threshold``. Returns field_type, value, rule_seq, similarity."""
    v = _token_sets(values.select("field_type", "value").distinct(), "value")
    r = _token_sets(_rules(rules).select("rule_seq", "field_type", "original_text").distinct(), "original_text")
    freq = (v.select("field_type", F.explode("tokens").alias("token"))
            .unionByName(r.select("field_type", F.explode("tokens").alias("token")))
            .groupBy("field_type", "token").agg(F.count(F.lit(1)).alias("df")))
    vp = _prefixes(v, ["value"], freq, threshold)
    rp = _prefixes(r, ["rule_seq"], freq, threshold).withColumnRenamed("n_tokens", "r_n")
    cand = (vp.join(rp, ["field_type", "token"])
            .where((F.col("r_n") > F.lit(threshold) * F.col("n_tokens"))
                   & (F.col("n_tokens") > F.lit(threshold) * F.col("r_n")))
            .select("field_type", "value", "rule_seq").distinct())
    scored = (cand.join(v.select("field_type", "value", F.col("tokens").alias("vt")), ["field_type", "value"])
              .join(r.select("rule_seq", F.col("tokens").alias("rt")), "rule_seq")
              .withColumn("similarity", F.size(F.array_intersect("vt", "rt")) / F.size(F.array_union("vt", "rt"))))
    return scored.where(F.col("similarity") > threshold).select("field_type", "value", "rule_seq", "similarity")


def match_rules_fuzzy(extracted: DataFrame, rules: DataFrame, threshold: float = FUZZY_THRESHOLD) -> DataFrame:
    """Candidates whose rule original is similar to the value by word-set
    overlap above ``threshold``, for a compatible vendor.
    Returns seq, field_type, rule_seq, similarity, corrected_text, confidence_score.

    Rules are found once for each distinct value and vendor, so the many rows with
    a usual tax rate, say, don't each meet all rules for it in one task."""
    values = field_values(extracted).where("present").select("seq", *SAME_VALUE)
    matches = _similar(values.select(*SAME_VALUE).distinct(), rules, threshold)
    return values.join(matches, SAME_VALUE).select(
        "seq", "field_type", "rule_seq", "similarity", "corrected_text", "confidence_score")


def rule_candidates(values: DataFrame, rules: DataFrame, threshold: float = FUZZY_THRESHOLD) -> DataFrame:
    """Distinct values (``field_type``, ``value``, ``company``, ``as_of``) with every rule that matches
    them exactly or closely; a rule that does both comes twice."""
    columns = [*values.columns, *CANDIDATE]
    return _equal(values, rules).select(*columns).unionByName(_similar(values, rules, threshold).select(*columns))


def best_rule(extracted: DataFrame, rules: DataFrame, threshold: float = FUZZY_THRESHOLD) -> DataFrame:
    """One winner per (seq, field_type): highest confidence, then the
    lowest rule_seq; exact and fuzzy candidates compete equally.

    Winners are found once for each distinct value and vendor, so a value that
    many invoices share (a usual tax rate, say) meets the rules only once."""
    values = field_values(extracted).where("present").select("seq", *SAME_VALUE)
    candidates = rule_candidates(values.select(*SAME_VALUE).distinct(), rules, threshold)
    order = F.struct(F.col("confidence_score"), -F.col("rule_seq"))
    winners = candidates.groupBy(*SAME_VALUE).agg(F.max_by(F.struct(*CANDIDATE), order).alias("w"))
    return values.join(winners, SAME_VALUE).select("seq", "field_type", "w.*")


# ---------------------------------------------------------------- applying

def cast_to_field(f: str, text: Column) -> Column:
    """A rule target typed for field ``f``; NULL when it does not fit."""
    if f in NUMERIC_FIELDS:
        return loose_number(text, FIELD_TYPES[f])
    if f in DATE_FIELDS:
        return iso_date(text)
    return text


def _winner_maps(winners: DataFrame, low: float, high: float | None) -> DataFrame:
    w = winners.where(F.col("confidence_score") >= low)
    if high is not None:
        w = w.where(F.col("confidence_score") < high)
    return (w.groupBy("seq")
            .agg(F.map_from_entries(F.collect_list(F.struct("field_type", "corrected_text"))).alias("_fix")))


def apply_winners(extracted: DataFrame, winners: DataFrame, min_confidence: float = REPLACE_AT) -> DataFrame:
    """Extracted rows with confident winners' targets written in; keeps
    every input column and adds ``n_corrected`` and ``_fixed`` (array of
    the fields whose value changed)."""
    fixes = _winner_maps(winners, min_confidence, None)
    base = extracted.where(F.col("record_kind") == "extracted").join(fixes, "seq", "left")
    changed = []
    cols = {}
    for f in RULE_FIELDS:
        target = F.try_element_at(F.col("_fix"), F.lit(f))
        new = F.when(target.isNotNull(), F.coalesce(cast_to_field(f, target), F.col(f))).otherwise(F.col(f))
        cols[f] = new
        changed.append(F.when(~new.eqNullSafe(F.col(f)), F.lit(f)))
    out = base.withColumns({"_fixed": F.filter(F.array(*changed), lambda x: x.isNotNull())})
    out = out.withColumns(cols)
    return out.withColumn("n_corrected", F.size("_fixed").cast("int")).drop("_fix")


def apply_corrections(extracted: DataFrame, rules: DataFrame) -> DataFrame:
    """Every extracted row with values whose best rule has confidence of at
    least 0.6 replaced (cast to the field's type; the old value stays if
    the cast fails). One pass; the vendor is never changed."""
    return apply_winners(extracted, best_rule(extracted, rules)).select(
        "seq", "doc_id", "company", "number", "date", "service_date", "description",
        "net_amount", "tax_rate", "total_amount", "n_corrected")


def suggest_missing_values(extracted: DataFrame, rules: DataFrame) -> DataFrame:
    """For each missing field (text '' or '0'), the target of the oldest
    rule of that field whose vendor context and the row's vendor are both
    non-empty and one contains the other. Returns seq, field_type,
    suggestion, rule_seq."""
    same = ["company", "field_type", "as_of"]
    missing = field_values(extracted).where(~F.col("present")).select("seq", *same)
    # The oldest of all rules in force is also the oldest of those that hold equally long.
    oldest = (_rules(rules).groupBy("company_context", "field_type", "valid_from", "valid_until")
              .agg(F.min(F.struct("rule_seq", "corrected_text")).alias("o")))
    pairs = match_vendor_context(missing.select("company"), oldest.select("company_context"))
    found = (missing.select(*same).distinct().join(pairs, "company").join(oldest, ["company_context", "field_type"])
             .where(_in_force()).groupBy(*same).agg(F.min("o").alias("o")))
    return (missing.join(found, same)
            .select("seq", "field_type", F.col("o.corrected_text").alias("suggestion"),
                    F.col("o.rule_seq").alias("rule_seq")))


def invoice_suggestions(extracted: DataFrame, rules: DataFrame, winners: DataFrame | None = None) -> DataFrame:
    """Suggestions for reviewers: missing fields, and present fields whose
    winner has 0.4 <= confidence < 0.6. Returns seq, field_type,
    suggestion, origin, rule_seq."""
    w = winners if winners is not None else best_rule(extracted, rules)
    low = (w.where((F.col("confidence_score") >= SUGGEST_AT) & (F.col("confidence_score") < REPLACE_AT))
           .select("seq", "field_type", F.col("corrected_text").alias("suggestion"),
                   F.lit("low_confidence").alias("origin"), "rule_seq"))
    missing = suggest_missing_values(extracted, rules).select(
        "seq", "field_type", "suggestion", F.lit("missing").alias("origin"), "rule_seq")
    return missing.unionByName(low)


def written_text(f: str, c: Column) -> Column:
    if f in NUMERIC_FIELDS:
        return money_text(c)
    if f in DATE_FIELDS:
        return F.date_format(c, "yyyy-MM-dd")
    return c


def fills(corrected: DataFrame, suggestions: DataFrame) -> DataFrame:
    """Suggestions written into fields still missing after correction: NULL
    values, or text fields whose stripped text is blank or '0'. Returns
    seq, field_type, typed ``value_<f>`` columns packed as text ``value``,
    confidence 0.75 and source 'suggested'."""
    items = []
    for f in RULE_FIELDS:
        c = F.col(f)
        missing = c.isNull()
        if FIELD_TYPES[f] == "string":
            missing = missing | strip(c).isin("", "0")
        items.append(F.struct(F.lit(f).alias("field_type"), missing.alias("missing")))
    holes = corrected.select("seq", F.inline(F.array(*items))).where("missing")
    joined = holes.join(suggestions.select("seq", "field_type", "suggestion"), ["seq", "field_type"])
    typed = F.coalesce(*[F.when(F.col("field_type") == f,
                                written_text(f, cast_to_field(f, F.col("suggestion"))))
                         for f in RULE_FIELDS])
    return (joined.select("seq", "field_type", typed.alias("value"))
            .where(F.col("value").isNotNull())
            .select("seq", "field_type", "value", F.lit(FILL_CONFIDENCE).alias("confidence"),
                    F.lit("suggested").alias("source")))


def fill_from_suggestions(extracted: DataFrame, rules: DataFrame) -> DataFrame:
    """Rows written from suggestions into fields left missing by
    correction, each at confidence 0.75."""
    winners = best_rule(extracted, rules)
    corrected = apply_winners(extracted, winners)
    return fills(corrected, invoice_suggestions(extracted, rules, winners))


def changed_values(before: DataFrame, after: DataFrame) -> DataFrame:
    """One row for each value that differs between ledger rows and the same rows corrected and filled
    (``after`` carries ``<field>_source``). Returns seq, doc_id, field_type, old_value, new_value, source."""
    both = before.select("seq", F.struct(*RULE_FIELDS).alias("old")).join(after, "seq")
    items = F.array(*[F.struct(F.lit(f).alias("field_type"), written_text(f, F.col(f"old.{f}")).alias("old_value"),
                               written_text(f, F.col(f)).alias("new_value"), F.col(f"{f}_source").alias("source")) for f in RULE_FIELDS])
    return both.select("seq", "doc_id", F.inline(items)).where(~F.col("old_value").eqNullSafe(F.col("new_value")))


def rule_usage(extracted: DataFrame, rules: DataFrame) -> DataFrame:
    """Per rule: values it wins, and how many of those it would replace or
    only suggest."""
    w = best_rule(extracted, rules)
    c = F.col("confidence_score")
    counts = w.groupBy("rule_seq").agg(
        F.count(F.lit(1)).alias("n_wins"),
        F.sum(F.when(c >= REPLACE_AT, 1).otherwise(0)).alias("n_replacing"),
        F.sum(F.when((c >= SUGGEST_AT) & (c < REPLACE_AT), 1).otherwise(0)).alias("n_suggesting"))
    return (rules.select("rule_seq", "field_type").join(counts, "rule_seq", "left")
            .select("rule_seq", "field_type",
                    *[F.coalesce(F.col(x), F.lit(0)).cast("bigint").alias(x)
                      for x in ["n_wins", "n_replacing", "n_suggesting"]]))


def missing_field_counts(extracted: DataFrame, rules: DataFrame) -> DataFrame:
    """Per field: extracted rows, missing values and missing values a rule
    suggestion could fill."""
    vals = field_values(extracted)
    sugg = suggest_missing_values(extracted, rules).select("seq", "field_type", F.lit(1).alias("_s"))
    counted = (vals.join(sugg, ["seq", "field_type"], "left")
               .groupBy("field_type")
               .agg(F.count(F.lit(1)).alias("n_rows"),
                    F.sum(F.when(~F.col("present"), 1).otherwise(0)).alias("n_missing"),
                    F.sum(F.when(~F.col("present") & F.col("_s").isNotNull(), 1).otherwise(0))
                    .alias("n_suggested")))
    spark = extracted.sparkSession
    all_fields = spark.createDataFrame([(f,) for f in RULE_FIELDS], "field_type string")
    return (all_fields.join(counted, "field_type", "left")
            .select("field_type", *[F.coalesce(F.col(x), F.lit(0)).cast("bigint").alias(x)
                                    for x in ["n_rows", "n_missing", "n_suggested"]]))


# ---------------------------------------------------------------- reference SQL
# The correction queries stated in plain SQL over the tables (DuckDB
# dialect), comparing every value with every rule of its field: the
# brute-force counterpart of the blocked joins above.

_RULE_FIELDS_SQL = ", ".join(f"'{f}'" for f in RULE_FIELDS)
_NORM_COMPANY = f"lower({sql_strip('coalesce(v.company, ' + chr(39) * 2 + ')')})"
_NORM_CONTEXT = f"lower({sql_strip('coalesce(r.company_context, ' + chr(39) * 2 + ')')})"
_CONTAINS = (f"(contains({_NORM_COMPANY}, {_NORM_CONTEXT}) OR contains({_NORM_CONTEXT}, {_NORM_COMPANY}))")
_LENIENT_VENDOR = f"({_NORM_COMPANY} = '' OR {_NORM_CONTEXT} = '' OR {_CONTAINS})"
_STRICT_VENDOR = f"({_NORM_COMPANY} <> '' AND {_NORM_CONTEXT} <> '' AND {_CONTAINS})"
_ITEMS = ", ".join(f"{{'field_type': '{f}', 'value': {sql_render(f, f)}}}" for f in RULE_FIELDS)


def _sql_tokens(x: str) -> str:
    return (f"list_distinct(list_filter(regexp_split_to_array(lower({x}), '{SQL_WS}+'), "
            f"lambda t: t <> ''))")


FIELD_VALUES_SQL = f"""
SELECT seq, doc_id, company, it.field_type, it.value, it.value NOT IN ('', '0') AS present
FROM (SELECT seq, doc_id, company, unnest([{_ITEMS}]) AS it
      FROM invoices WHERE record_kind = 'extracted')
"""

_RULES_SQL = f"SELECT * FROM correction_rules WHERE field_type IN ({_RULE_FIELDS_SQL})"

EXACT_CANDIDATES_SQL = f"""
SELECT v.seq, v.field_type, r.rule_seq, r.corrected_text, r.confidence_score
FROM ({FIELD_VALUES_SQL}) v JOIN ({_RULES_SQL}) r
  ON v.field_type = r.field_type AND lower(r.original_text) = lower(v.value)
WHERE v.present AND {_LENIENT_VENDOR}
"""

FUZZY_CANDIDATES_SQL = f"""
WITH p AS (
  SELECT v.seq, v.field_type, r.rule_seq, r.corrected_text, r.confidence_score,
         {_sql_tokens('v.value')} AS a, {_sql_tokens('r.original_text')} AS b
  FROM ({FIELD_VALUES_SQL}) v JOIN ({_RULES_SQL}) r ON v.field_type = r.field_type
  WHERE v.present AND {_LENIENT_VENDOR})
SELECT seq, field_type, rule_seq,
       CASE WHEN len(a) = 0 OR len(b) = 0 THEN 0.0
            ELSE len(list_intersect(a, b)) / len(list_distinct(list_concat(a, b))) END AS similarity,
       corrected_text, confidence_score
FROM p
WHERE similarity > 0.7
"""

MATCHED_RULES_EXACT_SQL = f"""
SELECT seq, field_type, rule_seq, confidence_score FROM ({EXACT_CANDIDATES_SQL})
"""

MATCHED_RULES_FUZZY_SQL = f"""
SELECT seq, field_type, rule_seq, similarity, confidence_score FROM ({FUZZY_CANDIDATES_SQL})
"""

BEST_RULES_SQL = f"""
SELECT seq, field_type, rule_seq, corrected_text, confidence_score
FROM (SELECT seq, field_type, rule_seq, corrected_text, confidence_score FROM ({EXACT_CANDIDATES_SQL})
      UNION
      SELECT seq, field_type, rule_seq, corrected_text, confidence_score FROM ({FUZZY_CANDIDATES_SQL}))
QUALIFY row_number() OVER (PARTITION BY seq, field_type ORDER BY confidence_score DESC, rule_seq) = 1
"""

MISSING_VALUE_SUGGESTIONS_SQL = f"""
SELECT v.seq, v.field_type, arg_min(r.corrected_text, r.rule_seq) AS suggestion, min(r.rule_seq) AS rule_seq
FROM ({FIELD_VALUES_SQL}) v JOIN ({_RULES_SQL}) r ON v.field_type = r.field_type
WHERE NOT v.present AND {_STRICT_VENDOR}
GROUP BY v.seq, v.field_type
"""

INVOICE_SUGGESTIONS_SQL = f"""
SELECT seq, field_type, suggestion, 'missing' AS origin, rule_seq FROM ({MISSING_VALUE_SUGGESTIONS_SQL})
UNION ALL
SELECT seq, field_type, corrected_text, 'low_confidence', rule_seq FROM ({BEST_RULES_SQL})
WHERE confidence_score >= 0.4 AND confidence_score < 0.6
"""

RULE_USAGE_SQL = f"""
WITH w AS ({BEST_RULES_SQL}),
c AS (SELECT rule_seq, count(*) AS n_wins,
             sum(CASE WHEN confidence_score >= 0.6 THEN 1 ELSE 0 END) AS n_replacing,
             sum(CASE WHEN confidence_score >= 0.4 AND confidence_score < 0.6 THEN 1 ELSE 0 END)
               AS n_suggesting
      FROM w GROUP BY rule_seq)
SELECT r.rule_seq, r.field_type, coalesce(c.n_wins, 0)::BIGINT AS n_wins,
       coalesce(c.n_replacing, 0)::BIGINT AS n_replacing,
       coalesce(c.n_suggesting, 0)::BIGINT AS n_suggesting
FROM correction_rules r LEFT JOIN c USING (rule_seq)
"""

MISSING_FIELD_COUNTS_SQL = f"""
WITH v AS ({FIELD_VALUES_SQL}), s AS ({MISSING_VALUE_SUGGESTIONS_SQL})
SELECT v.field_type, count(*)::BIGINT AS n_rows,
       sum(CASE WHEN NOT v.present THEN 1 ELSE 0 END)::BIGINT AS n_missing,
       sum(CASE WHEN NOT v.present AND s.seq IS NOT NULL THEN 1 ELSE 0 END)::BIGINT AS n_suggested
FROM v LEFT JOIN s USING (seq, field_type)
GROUP BY v.field_type
"""


def _sql_cast(f: str, x: str) -> str:
    if f in NUMERIC_FIELDS:
        s = sql_strip(x)
        return (f"TRY_CAST(CASE WHEN regexp_full_match({s}, '[0-9]+([.,][0-9]+)?') "
                f"THEN round(TRY_CAST(replace({s}, ',', '.') AS DECIMAL(38, 10)), 2) END "
                f"AS {FIELD_TYPES[f].upper()})")
    if f in DATE_FIELDS:
        s = sql_strip(x)
        return f"CASE WHEN regexp_full_match({s}, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}') THEN TRY_CAST({s} AS DATE) END"
    return x


_FIXES = ", ".join(
    f"max(CASE WHEN field_type = '{f}' THEN corrected_text END) AS fix_{f}" for f in RULE_FIELDS)
_NEW_VALUES = ", ".join(
    f"CASE WHEN x.fix_{f} IS NULL THEN i.{f} ELSE coalesce({_sql_cast(f, f'x.fix_{f}')}, i.{f}) END AS {f}"
    for f in RULE_FIELDS)

CORRECTED_INVOICES_SQL = f"""
WITH x AS (SELECT seq, {_FIXES} FROM ({BEST_RULES_SQL}) WHERE confidence_score >= 0.6 GROUP BY seq),
c AS (SELECT i.seq, i.doc_id, i.company, {_NEW_VALUES}, {", ".join(f"i.{f} AS old_{f}" for f in RULE_FIELDS)}
      FROM invoices i LEFT JOIN x USING (seq) WHERE i.record_kind = 'extracted')
SELECT seq, doc_id, company, {", ".join(RULE_FIELDS)},
       ({" + ".join(f"({f} IS DISTINCT FROM old_{f})::INT" for f in RULE_FIELDS)})::INT AS n_corrected
FROM c
"""

_HOLES = " UNION ALL ".join(
    f"SELECT seq, '{f}' AS field_type FROM c WHERE {f} IS NULL"
    + (f" OR {sql_strip(f)} IN ('', '0')" if FIELD_TYPES[f] == "string" else "")
    for f in RULE_FIELDS)


def _sql_written(f: str, x: str) -> str:
    if f in NUMERIC_FIELDS:
        return f"CAST({_sql_cast(f, x)} AS DECIMAL(38, 2))::VARCHAR"
    if f in DATE_FIELDS:
        return f"strftime({_sql_cast(f, x)}, '%Y-%m-%d')"
    return x


def _as_written(f: str, x: str) -> str:
    return f"strftime({x}, '%Y-%m-%d')" if f in DATE_FIELDS else f"{x}::VARCHAR"


_WRITTEN = "CASE " + " ".join(
    f"WHEN h.field_type = '{f}' THEN {_sql_written(f, 's.suggestion')}" for f in RULE_FIELDS) + " END"

FILLED_FROM_SUGGESTIONS_SQL = f"""
WITH c AS ({CORRECTED_INVOICES_SQL}), h AS ({_HOLES}),
w AS (SELECT h.seq, h.field_type, {_WRITTEN} AS value
      FROM h JOIN ({INVOICE_SUGGESTIONS_SQL}) s USING (seq, field_type))
SELECT seq, field_type, value, 0.75 AS confidence, 'suggested' AS source FROM w WHERE value IS NOT NULL
"""

_OLD_AND_NEW = " UNION ALL ".join(
    f"SELECT o.seq, o.doc_id, '{f}' AS field_type, {_as_written(f, f'o.{f}')} AS old_value, "
    f"coalesce(w.value, {_as_written(f, f'c.{f}')}) AS new_value, CASE WHEN w.seq IS NULL THEN 'corrected' ELSE 'suggested' END AS source "
    f"FROM o JOIN c USING (seq) LEFT JOIN w ON w.seq = o.seq AND w.field_type = '{f}'" for f in RULE_FIELDS)

BACKFILLED_VALUES_SQL = f"""
WITH learned AS ({LEARNED_RULES_SQL}),
latest AS (SELECT * FROM invoices WHERE seq NOT IN (SELECT target_seq FROM ledger_changes WHERE kind = 'deleted')
           QUALIFY row_number() OVER (PARTITION BY doc_id ORDER BY seq DESC) = 1),
o AS (SELECT * FROM latest WHERE record_kind = 'extracted'),
c AS (WITH correction_rules AS (FROM learned), invoices AS (FROM o) SELECT * FROM ({CORRECTED_INVOICES_SQL})),
w AS (WITH correction_rules AS (FROM learned), invoices AS (FROM o) SELECT * FROM ({FILLED_FROM_SUGGESTIONS_SQL}))
SELECT * FROM ({_OLD_AND_NEW}) WHERE old_value IS DISTINCT FROM new_value
"""

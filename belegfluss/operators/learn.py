"""Learning from reviewers' edits.

Correction events are the source of truth; rules are their aggregate.
A rule's identity is (field_type, lower-cased original text); the vendor
is not part of it. Every aggregate here is a ``groupBy`` whose functions
(count, min_by, max_by, sum) combine partially on the map side, so a hot
identity that holds a large share of all events never lands whole in one
task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from belegfluss.functions.dates import iso_date
from belegfluss.functions.numbers import MONEY, RATE, loose_number, rule_text, rule_text_of_form
from belegfluss.functions.text import blank_to_null, strip, vendor_key
from belegfluss.operators.order import offsets, ranged
from belegfluss.tables import (DATE_FIELDS, EVENT_COLUMNS, FIELDS, LEDGER_COLUMNS, NUMERIC_FIELDS,
                               RULE_COLUMNS)

DEFAULT_INVOICE_TYPE = "Eingangsrechnung"


# ---------------------------------------------------------------- reviews

def normalize_reviews(reviews: DataFrame) -> DataFrame:
    """Type raw review form strings into ledger rows of kind 'reviewed'.

    Blank numbers become 0, a blank type becomes the incoming type, dates
    must be real yyyy-mm-dd dates. ``is_valid`` is false when the company
    is missing, the total was left blank or a number did not parse; such
    rows belong in quarantine, not in the ledger. One row per distinct seq.
    """
    def num(name: str, dtype: str) -> Column:
        s = strip(F.col(name))
        return F.when(s == "", F.lit(0).cast(dtype)).otherwise(loose_number(s, dtype))

    typed = reviews.select(
        "seq", "doc_id", F.lit("reviewed").alias("record_kind"), "filename",
        F.coalesce(blank_to_null(F.col("invoice_type")), F.lit(DEFAULT_INVOICE_TYPE)).alias("invoice_type"),
        blank_to_null(F.col("company")).alias("company"),
        blank_to_null(F.col("number")).alias("number"),
        iso_date(F.col("date")).alias("date"),
        iso_date(F.col("service_date")).alias("service_date"),
        blank_to_null(F.col("description")).alias("description"),
        num("net_amount", MONEY).alias("net_amount"),
        num("tax_rate", RATE).alias("tax_rate"),
        num("total_amount", MONEY).alias("total_amount"),
        F.col("reviewed_at").alias("recorded_at"),
        (strip(F.col("total_amount")) != "").alias("_has_total"),
    )
    valid = (F.col("company").isNotNull() & F.col("_has_total")
             & F.col("net_amount").isNotNull() & F.col("tax_rate").isNotNull()
             & F.col("total_amount").isNotNull())
    return (typed.withColumn("is_valid", valid).drop("_has_total")
            .dropDuplicates(["seq"]))


def _events(pairs: DataFrame, review_seq: str, created_at: str, context: Column) -> DataFrame:
    """Events from rows holding ``old_<f>``/``new_<f>`` rendered texts."""
    items = F.array(*[
        F.struct(F.lit(i).alias("field_rank"), F.lit(f).alias("field_type"),
                 F.col(f"old_{f}").alias("original_text"), F.col(f"new_{f}").alias("corrected_text"))
        for i, f in enumerate(FIELDS)])
    numeric = F.col("field_type").isin(NUMERIC_FIELDS)
    return (pairs.select(F.col(review_seq).alias("_rseq"), F.col(created_at).alias("created_at"),
                         context.alias("company_context"), F.inline(items))
            .where((F.col("original_text") != "") & (F.col("corrected_text") != "")
                   & (F.col("original_text") != F.col("corrected_text")))
            .where(F.when(numeric, ~F.col("corrected_text").isin("0", "0.0"))
                   .otherwise(F.col("original_text") != "0"))
            .select((F.col("_rseq") * 8 + F.col("field_rank")).alias("seq"),
                    F.col("field_rank").cast("int").alias("field_rank"), "field_type",
                    "original_text", "corrected_text", "company_context", "created_at"))


def detect_corrections(reviews: DataFrame) -> DataFrame:
    """One correction event per field whose shown value the reviewer changed.

    Both sides are stripped; numbers are compared in rule text ('119.0'),
    with a blank number read as '0'. Numbers corrected to zero and text
    whose shown value was '0' give no event. The vendor context is the
    corrected company. ``seq`` = 8 x review seq + field rank.
    """
    cols = []
    for f in FIELDS:
        if f in NUMERIC_FIELDS:
            cols += [rule_text_of_form(F.col(f"original_{f}")).alias(f"old_{f}"),
                     rule_text_of_form(F.col(f)).alias(f"new_{f}")]
        else:
            cols += [strip(F.col(f"original_{f}")).alias(f"old_{f}"), strip(F.col(f)).alias(f"new_{f}")]
    pairs = reviews.select("seq", "reviewed_at", *cols)
    return _events(pairs, "seq", "reviewed_at", F.col("new_company")).dropDuplicates(["seq"])


def corrections_per_review(reviews: DataFrame) -> DataFrame:
    """Number of correction events that each distinct review gave, 0 included."""
    per_review = (detect_corrections(reviews)
                  .groupBy(F.expr("(seq - field_rank) div 8").alias("seq"))
                  .agg(F.count(F.lit(1)).alias("n_corrections")))
    return (reviews.select("seq", "doc_id", "filename").dropDuplicates(["seq"]).join(per_review, "seq", "left")
            .withColumn("n_corrections", F.coalesce("n_corrections", F.lit(0).cast("bigint"))))


# ---------------------------------------------------------------- rules

def confidence_of_count(count: Column) -> Column:
    """Confidence of a rule that was learned from ``count`` corrections."""
    return F.round(F.least(F.lit(1.0), F.lit(0.7) + F.lit(0.25) * (count - 1)), 2)


def aggregate_events(events: DataFrame, keys: Sequence[str] = ()) -> DataFrame:
    """Per rule identity (field_type, _key, and ``keys``, if any): event count,
    first event seq, first event's text and vendor, latest event's target and
    time, and the latest seq. Every function combines partially, in batch and
    in a streaming aggregation alike."""
    ident = [F.col("field_type"), F.lower(F.col("original_text")).alias("_key")]
    return (events.select(*ident, *keys, "seq", "original_text", "company_context", "corrected_text", "created_at")
            .groupBy("field_type", "_key", *keys)
            .agg(F.count(F.lit(1)).alias("_n"),
                 F.min("seq").alias("_first_seq"),
                 F.min_by(F.struct("original_text", "company_context"), "seq").alias("_first"),
                 F.max_by(F.struct("corrected_text", "created_at"), "seq").alias("_last"),
                 F.max("seq").alias("_last_seq")))


def combine_aggregates(aggregates: DataFrame) -> DataFrame:
    """Aggregates of several sets of events (``aggregate_events``) as one for each identity."""
    return aggregates.groupBy("field_type", "_key").agg(
        F.sum("_n").alias("_n"), F.min_by("_first", "_first_seq").alias("_first"), F.min("_first_seq").alias("_first_seq"),
        F.max_by("_last", "_last_seq").alias("_last"), F.max("_last_seq").alias("_last_seq"))


def learn_rules(events: DataFrame, prior_rules: DataFrame) -> DataFrame:
    """Fold correction events into the prior rules.

    Events fold into the identity's prior rule with the lowest rule_seq, or
    into a new rule numbered by the identity's first event seq, taking that
    event's original text and vendor. A rule that received events gets
    count = prior count + events, the target, time and seq of its latest
    event, and confidence min(1, 0.7 + 0.25 (count - 1)). Rules without
    events are returned unchanged.
    """
    return fold_rules(aggregate_events(events), prior_rules)


def fold_rules(agg: DataFrame, prior_rules: DataFrame, keys: Sequence[str] = (),
               carry: Sequence[str] = ()) -> DataFrame:
    """Rules from per-identity event aggregates (``aggregate_events``) and
    the prior rules. ``keys`` are further columns of both inputs that are part
    of a rule's identity; ``carry`` are columns of the aggregates, NULL for
    rules without events. Both follow the rule columns in the output."""
    keys, carry = list(keys), list(carry)
    ident = [F.col("field_type"), F.lower(F.col("original_text")).alias("_key")]
    prior = prior_rules.select(*RULE_COLUMNS, *keys)
    absorbers = (prior.select(*ident, "rule_seq", *keys).groupBy("field_type", "_key", *keys)
                 .agg(F.min("rule_seq").alias("rule_seq")))
    matched = agg.join(absorbers, ["field_type", "_key", *keys], "left")
    updates = matched.where(F.col("rule_seq").isNotNull()).select(
        "rule_seq", *keys, "_n", "_last", "_last_seq", *carry)
    created = matched.where(F.col("rule_seq").isNull()).select(
        F.col("_first_seq").alias("rule_seq"), "field_type",
        F.col("_first.original_text").alias("original_text"),
        F.col("_last.corrected_text").alias("corrected_text"),
        F.col("_first.company_context").alias("company_context"),
        F.col("_n").alias("correction_count"),
        confidence_of_count(F.col("_n")).alias("confidence_score"),
        F.col("_last_seq").alias("last_seq"),
        F.col("_last.created_at").alias("updated_at"), *keys, *carry)
    p = prior.alias("p").join(updates.alias("u"), ["rule_seq", *keys], "left")
    count = F.col("p.correction_count") + F.col("u._n")
    hit = F.col("u._n").isNotNull()
    kept = p.select(
        "rule_seq", "p.field_type", "p.original_text",
        F.when(hit, F.col("u._last.corrected_text")).otherwise(F.col("p.corrected_text")).alias("corrected_text"),
        "p.company_context",
        F.when(hit, count).otherwise(F.col("p.correction_count")).alias("correction_count"),
        F.when(hit, confidence_of_count(count)).otherwise(F.col("p.confidence_score")).alias("confidence_score"),
        F.when(hit, F.col("u._last_seq")).otherwise(F.col("p.last_seq")).alias("last_seq"),
        F.when(hit, F.col("u._last.created_at")).otherwise(F.col("p.updated_at")).alias("updated_at"),
        *keys, *carry)
    return kept.unionByName(created).select(
        "rule_seq", "field_type", "original_text", "corrected_text", "company_context",
        F.col("correction_count").cast("bigint").alias("correction_count"),
        F.col("confidence_score").cast("double").alias("confidence_score"),
        "last_seq", "updated_at", *keys, *carry)


def learn_vendor_rules(events: DataFrame, prior_rules: DataFrame) -> DataFrame:
    """Like ``learn_rules``, with the vendor as part of a rule's identity, so
    that one vendor's correction never overwrites another's. Contexts are one
    vendor when they are equal without case and surrounding whitespace; all
    blank contexts are one vendor too."""
    vendor = vendor_key(F.col("company_context"))
    per_vendor = aggregate_events(events.withColumn("vendor", vendor), ["vendor"])
    return fold_rules(per_vendor, prior_rules.withColumn("vendor", vendor), ["vendor"]).drop("vendor")


_PERIOD_MONTHS = {"year": 12, "quarter": 3, "month": 1}
_PERIOD_DAYS = {"week": 7, "day": 1}


def next_boundary(ts: Column, period: str) -> Column:
    """The first ``period`` boundary strictly after ``ts`` (session time zone)."""
    start = F.date_trunc(period, ts)
    if period in _PERIOD_MONTHS:
        return F.add_months(start, _PERIOD_MONTHS[period]).cast("timestamp")
    if period in _PERIOD_DAYS:
        return start + F.make_interval(days=F.lit(_PERIOD_DAYS[period]))
    raise ValueError(f"unsupported period {period}")


def rule_history(events: DataFrame, prior_rules: DataFrame, period: str = "quarter") -> DataFrame:
    """Every state of every rule, with the time it holds: the rule columns,
    ``valid_from`` and ``valid_until`` (NULL is open).

    An event takes effect at the first ``period`` boundary after its
    ``created_at``; the states that hold at a boundary are ``learn_rules`` over
    the events created before it. Events are aggregated per rule identity and
    boundary (partially, so a hot identity is split across tasks), then
    accumulated over at most one row per identity and period."""
    ev = events.select(F.col("field_type"), F.lower(F.col("original_text")).alias("_key"), "seq",
                       "original_text", "company_context", "corrected_text", "created_at",
                       next_boundary(F.col("created_at"), period).alias("valid_from"))
    per_step = (ev.groupBy("field_type", "_key", "valid_from")
                .agg(F.count(F.lit(1)).alias("_n"),
                     F.min_by(F.struct("seq", "original_text", "company_context"), "seq").alias("_first"),
                     F.max_by(F.struct("seq", "corrected_text", "created_at"), "seq").alias("_last")))
    in_order = Window.partitionBy("field_type", "_key").orderBy("valid_from")
    so_far = in_order.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    states = per_step.select(
        "field_type", "_key", "valid_from", F.lead("valid_from").over(in_order).alias("valid_until"),
        F.sum("_n").over(so_far).alias("_n"), F.min("_first").over(so_far).alias("_first"),
        F.max("_last").over(so_far).alias("_last"))
    states = states.withColumns({"_first_seq": F.col("_first.seq"), "_last_seq": F.col("_last.seq")})
    learned = fold_rules(states, prior_rules, carry=["valid_from", "valid_until"])
    # A prior rule holds as it was until its first event takes effect.
    first = learned.where("valid_from IS NOT NULL").groupBy("rule_seq").agg(F.min("valid_from").alias("valid_until"))
    unchanged = (prior_rules.select(*RULE_COLUMNS).join(first, "rule_seq")
                 .withColumn("valid_from", F.lit(None).cast("timestamp")))
    return learned.unionByName(unchanged)


def rules_as_of(events: DataFrame, prior_rules: DataFrame, as_of_seq: int) -> DataFrame:
    """Rules right after event ``as_of_seq``: prior rules plus the events up
    to and including it."""
    return learn_rules(events.where(F.col("seq") <= as_of_seq), prior_rules)


def frequent_false_positives(rules: DataFrame, min_count: int = 3) -> DataFrame:
    """Whole values reviewers keep correcting, per field.

    value = stripped original text; rules whose value is empty or equals
    the (unstripped) target are skipped; counts are summed per
    (field_type, value) and groups of at least ``min_count`` are kept.
    """
    v = strip(F.col("original_text"))
    return (rules.select("field_type", v.alias("value"), "corrected_text", "correction_count")
            .where((F.col("value") != "") & (F.col("value") != F.col("corrected_text")))
            .groupBy("field_type", "value")
            .agg(F.sum("correction_count").cast("bigint").alias("total_count"))
            .where(F.col("total_count") >= min_count))


# Which exclusion lists receive the frequent values of a field.
TARGET_LISTS = {"company": ["company_top", "company_bottom"], "description": ["description"]}


def merge_exclusion_terms(terms: DataFrame, frequent: DataFrame) -> DataFrame:
    """Add frequent company and description values to the exclusion lists.

    Every existing row is kept, repeats included; a value is added to a
    list once, unless the list already holds it exactly. Other lists
    receive nothing. Running it again on its own output adds nothing.
    """
    mapping = F.create_map(*[x for f, ls in TARGET_LISTS.items()
                             for x in (F.lit(f), F.array(*[F.lit(v) for v in ls]))])
    new = (frequent.where(F.col("field_type").isin(list(TARGET_LISTS)))
           .select(F.explode(F.element_at(mapping, F.col("field_type"))).alias("list_name"),
                   F.col("value").alias("term"))
           .distinct())
    have = terms.select("list_name", "term").distinct()
    added = new.join(have, ["list_name", "term"], "left_anti").select(
        "list_name", "term", F.lit(False).alias("is_regex"))
    return terms.select("list_name", "term", "is_regex").unionByName(added)


def conflicting_corrections(events: DataFrame) -> DataFrame:
    """Identities whose events disagree on the target; the latest wins."""
    return (events.select("field_type", F.lower("original_text").alias("original_key"),
                          "corrected_text", "company_context", "seq")
            .groupBy("field_type", "original_key")
            .agg(F.count(F.lit(1)).alias("n_events"),
                 F.countDistinct("corrected_text").alias("n_targets"),
                 F.countDistinct("company_context").alias("n_vendors"),
                 F.max_by("corrected_text", "seq").alias("latest_target"))
            .where(F.col("n_targets") >= 2))


# ---------------------------------------------------------------- checkpoints

def learning_checkpoints(changes: DataFrame, every: int = 5, start_size: int = 0,
                         buckets: int | None = None) -> DataFrame:
    """Reviews after which the ledger size is a positive multiple of ``every``.

    Additions ('extracted', 'reviewed') add one row; a deletion removes one
    only the first time it names a row added before it. The running size
    is a two-level prefix sum: a range partitioning by seq, a running sum
    inside each partition, and per-partition offsets from the (small) table
    of partition totals. No step orders the whole log in one task.
    """
    adds = changes.where(F.col("kind").isin("extracted", "reviewed"))
    dels = changes.where(F.col("kind") == "deleted")
    valid_del = (dels.alias("d").join(adds.select(F.col("seq").alias("added_seq")).alias("a"),
                                      F.col("d.target_seq") == F.col("a.added_seq"))
                 .where(F.col("d.seq") > F.col("a.added_seq"))
                 .groupBy("d.target_seq").agg(F.min("d.seq").alias("seq"))
                 .select("seq", F.lit(-1).alias("_delta_del")))
    steps = (changes.select("seq", "kind").join(valid_del, "seq", "left")
             .select("seq", "kind",
                     F.when(F.col("kind").isin("extracted", "reviewed"), F.lit(1))
                     .otherwise(F.coalesce("_delta_del", F.lit(0))).cast("bigint").alias("delta")))
    rows = ranged(steps, [F.col("seq").asc()], buckets)
    inside = Window.partitionBy("_part").orderBy("_local").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    sized = (rows.withColumn("_run", F.sum("delta").over(inside))
             .join(F.broadcast(offsets(rows, F.col("delta"))), "_part")
             .select("seq", "kind", (F.lit(start_size) + F.col("_off") + F.col("_run")).cast("bigint").alias("ledger_size")))
    return (sized.where((F.col("kind") == "reviewed") & (F.col("ledger_size") > 0)
                        & (F.col("ledger_size") % every == 0))
            .select("seq", "ledger_size"))


# ---------------------------------------------------------------- ledger versions

def render_field(f: str, c: Column) -> Column:
    """Text of a typed ledger value as rules and events compare it: strings
    stripped (NULL as ''), dates ISO, numbers in rule text (NULL as '0')."""
    if f in NUMERIC_FIELDS:
        return F.coalesce(rule_text(c), F.lit("0"))
    if f in DATE_FIELDS:
        return F.coalesce(F.date_format(c, "yyyy-MM-dd"), F.lit(""))
    return F.coalesce(strip(c), F.lit(""))


def version_pairs(invoices: DataFrame) -> DataFrame:
    """Each reviewed ledger row with the extracted row of the same document
    that has the highest lower seq, carried forward in seq order; columns
    ``rev`` and ``ext`` are structs."""
    cols = ["seq", "doc_id", "recorded_at", *FIELDS, *[f"{f}_confidence" for f in FIELDS]]
    have = set(invoices.columns)
    sel = [F.col(c) if c in have else F.lit(None).cast("double").alias(c) for c in cols]
    row = F.struct(*sel)
    before = Window.partitionBy("doc_id").orderBy("seq").rowsBetween(Window.unboundedPreceding, -1)
    last = F.last(F.when(F.col("record_kind") == "extracted", row), ignorenulls=True).over(before)
    return (invoices.select("record_kind", row.alias("rev"), last.alias("ext"))
            .where((F.col("record_kind") == "reviewed") & F.col("ext").isNotNull()).select("rev", "ext"))


def events_from_ledger_versions(invoices: DataFrame) -> DataFrame:
    """Correction events rebuilt from each reviewed row and the extracted
    version it replaced, under the same rules as ``detect_corrections``."""
    pairs = version_pairs(invoices)
    cols = []
    for f in FIELDS:
        cols += [render_field(f, F.col(f"ext.{f}")).alias(f"old_{f}"),
                 render_field(f, F.col(f"rev.{f}")).alias(f"new_{f}")]
    flat = pairs.select(F.col("rev.seq").alias("rseq"), F.col("rev.recorded_at").alias("rat"), *cols)
    return _events(flat, "rseq", "rat", F.col("new_company")).select(*EVENT_COLUMNS)


# ---------------------------------------------------------------- reference SQL
# The learning queries stated in plain SQL over the tables (DuckDB dialect),
# used to check the DataFrame versions. Unicode whitespace is spelled out
# because the SQL engine's \s covers ASCII only.

SQL_WS = r"[\s\p{Z}\x{85}\x{0B}]"


def sql_strip(x: str) -> str:
    return f"regexp_replace({x}, '^{SQL_WS}+|{SQL_WS}+$', '', 'g')"


def _sql_rule_text(x: str) -> str:
    return f"regexp_replace(CAST(round(CAST({x} AS DECIMAL(38, 10)), 2) AS DECIMAL(38, 2))::VARCHAR, '0$', '')"


def _sql_loose(s: str) -> str:
    return (f"CASE WHEN regexp_full_match({s}, '[0-9]+([.,][0-9]+)?') "
            f"THEN round(TRY_CAST(replace({s}, ',', '.') AS DECIMAL(38, 10)), 2) END")


def _sql_form_rule_text(x: str) -> str:
    s = sql_strip(x)
    return (f"CASE WHEN {s} = '' THEN '0' WHEN ({_sql_loose(s)}) IS NOT NULL "
            f"THEN {_sql_rule_text(_sql_loose(s))} ELSE {s} END")


def _sql_rules_from(events: str, vendor: str = "''") -> str:
    return f"""
WITH agg AS (
  SELECT field_type, lower(original_text) AS k, {vendor} AS vendor, count(*) AS n, min(seq) AS first_seq,
         arg_min(original_text, seq) AS first_text, arg_min(company_context, seq) AS first_ctx,
         arg_max(corrected_text, seq) AS last_target, arg_max(created_at, seq) AS last_at,
         max(seq) AS last_seq
  FROM ({events}) GROUP BY ALL),
absorber AS (SELECT field_type, lower(original_text) AS k, {vendor} AS vendor, min(rule_seq) AS rule_seq
             FROM correction_rules GROUP BY ALL),
m AS (SELECT agg.*, a.rule_seq FROM agg LEFT JOIN absorber a USING (field_type, k, vendor))
SELECT p.rule_seq, p.field_type, p.original_text,
  CASE WHEN m.n IS NULL THEN p.corrected_text ELSE m.last_target END AS corrected_text,
  p.company_context,
  (p.correction_count + coalesce(m.n, 0))::BIGINT AS correction_count,
  CASE WHEN m.n IS NULL THEN p.confidence_score
       ELSE round(least(1.0, 0.7 + 0.25 * (p.correction_count + m.n - 1)), 2) END AS confidence_score,
  CASE WHEN m.n IS NULL THEN p.last_seq ELSE m.last_seq END AS last_seq,
  CASE WHEN m.n IS NULL THEN p.updated_at ELSE m.last_at END AS updated_at
FROM correction_rules p LEFT JOIN m ON m.rule_seq = p.rule_seq
UNION ALL
SELECT first_seq, field_type, first_text, last_target, first_ctx, n::BIGINT,
       round(least(1.0, 0.7 + 0.25 * (n - 1)), 2), last_seq, last_at
FROM m WHERE rule_seq IS NULL
"""


LEARNED_RULES_SQL = _sql_rules_from("SELECT * FROM correction_events")

LEARNED_VENDOR_RULES_SQL = _sql_rules_from(
    "SELECT * FROM correction_events", f"lower({sql_strip('company_context')})")

RULES_AS_OF_MEDIAN_SQL = _sql_rules_from("""
SELECT * FROM correction_events WHERE seq <= (
  SELECT seq FROM (SELECT seq, row_number() OVER (ORDER BY seq) AS rn, count(*) OVER () AS n
                   FROM correction_events) WHERE rn = (n + 1) // 2)""")

FREQUENT_FALSE_POSITIVES_SQL = f"""
SELECT field_type, value, sum(correction_count)::BIGINT AS total_count
FROM (SELECT field_type, {sql_strip('original_text')} AS value, corrected_text, correction_count
      FROM correction_rules)
WHERE value <> '' AND value <> corrected_text
GROUP BY field_type, value HAVING sum(correction_count) >= 3
"""

MERGED_EXCLUSION_TERMS_SQL = f"""
WITH new AS (
  SELECT DISTINCT l.list_name, f.value AS term
  FROM ({FREQUENT_FALSE_POSITIVES_SQL}) f
  JOIN (VALUES ('company', 'company_top'), ('company', 'company_bottom'),
               ('description', 'description')) l(field_type, list_name) USING (field_type))
SELECT list_name, term, is_regex FROM exclusion_terms
UNION ALL
SELECT n.list_name, n.term, false FROM new n
WHERE NOT EXISTS (SELECT 1 FROM exclusion_terms e WHERE e.list_name = n.list_name AND e.term = n.term)
"""

CONFLICTING_CORRECTIONS_SQL = """
SELECT field_type, lower(original_text) AS original_key, count(*)::BIGINT AS n_events,
       count(DISTINCT corrected_text)::BIGINT AS n_targets,
       count(DISTINCT company_context)::BIGINT AS n_vendors,
       arg_max(corrected_text, seq) AS latest_target
FROM correction_events GROUP BY field_type, lower(original_text)
HAVING count(DISTINCT corrected_text) >= 2
"""

LEARNING_CHECKPOINTS_SQL = """
WITH adds AS (SELECT seq FROM ledger_changes WHERE kind IN ('extracted', 'reviewed')),
dels AS (SELECT min(d.seq) AS seq FROM ledger_changes d JOIN adds a ON d.target_seq = a.seq
         WHERE d.kind = 'deleted' AND d.seq > a.seq GROUP BY d.target_seq),
steps AS (SELECT c.seq, c.kind,
            CASE WHEN c.kind IN ('extracted', 'reviewed') THEN 1
                 WHEN c.seq IN (SELECT seq FROM dels) THEN -1 ELSE 0 END AS delta
          FROM ledger_changes c),
sized AS (SELECT seq, kind, sum(delta) OVER (ORDER BY seq ROWS UNBOUNDED PRECEDING) AS ledger_size
          FROM steps)
SELECT seq, ledger_size::BIGINT AS ledger_size FROM sized
WHERE kind = 'reviewed' AND ledger_size > 0 AND ledger_size % 5 = 0
"""


def _sql_events(pairs: str, rseq: str, created: str, context: str, old_new: dict[str, tuple[str, str]]) -> str:
    items = ", ".join(
        f"{{'field_rank': {i}, 'field_type': '{f}', 'o': {old_new[f][0]}, 'n': {old_new[f][1]}}}"
        for i, f in enumerate(FIELDS))
    return f"""
SELECT ({rseq} * 8 + it.field_rank)::BIGINT AS seq, it.field_rank::INT AS field_rank, it.field_type,
       it.o AS original_text, it.n AS corrected_text, ctx AS company_context, created AS created_at
FROM (SELECT {rseq} AS {rseq}, {created} AS created, {context} AS ctx, unnest([{items}]) AS it
      FROM ({pairs}))
WHERE it.o <> '' AND it.n <> '' AND it.o <> it.n
  AND CASE WHEN it.field_type IN ('net_amount', 'tax_rate', 'total_amount')
           THEN it.n NOT IN ('0', '0.0') ELSE it.o <> '0' END
"""


DETECTED_CORRECTIONS_SQL = _sql_events(
    "SELECT DISTINCT ON (seq) * FROM reviews ORDER BY seq", "seq", "reviewed_at", sql_strip("company"),
    {f: ((_sql_form_rule_text(f"original_{f}"), _sql_form_rule_text(f)) if f in NUMERIC_FIELDS
         else (sql_strip(f"original_{f}"), sql_strip(f))) for f in FIELDS})


CORRECTIONS_PER_REVIEW_SQL = f"""
WITH e AS (SELECT (seq - field_rank) // 8 AS seq, count(*) AS n FROM ({DETECTED_CORRECTIONS_SQL}) GROUP BY ALL)
SELECT r.seq, r.doc_id, r.filename, coalesce(e.n, 0)::BIGINT AS n_corrections
FROM (SELECT DISTINCT seq, doc_id, filename FROM reviews) r LEFT JOIN e USING (seq)
"""


def sql_render(f: str, x: str) -> str:
    if f in NUMERIC_FIELDS:
        return f"coalesce({_sql_rule_text(x)}, '0')"
    if f in DATE_FIELDS:
        return f"coalesce(strftime({x}, '%Y-%m-%d'), '')"
    return f"coalesce({sql_strip(x)}, '')"


_PAIR_COLUMNS = ", ".join(
    [f"r.{f} AS new_{f}, e.{f} AS old_{f}, e.{f}_confidence AS conf_{f}" for f in FIELDS])

LEDGER_VERSION_PAIRS_SQL = f"""
SELECT r.seq AS rseq, e.seq AS eseq, r.recorded_at AS rat, {_PAIR_COLUMNS}
FROM invoices r JOIN invoices e
  ON e.doc_id = r.doc_id AND e.seq < r.seq AND e.record_kind = 'extracted'
WHERE r.record_kind = 'reviewed'
QUALIFY row_number() OVER (PARTITION BY r.seq ORDER BY e.seq DESC) = 1
"""

LEDGER_VERSION_EVENTS_SQL = _sql_events(
    LEDGER_VERSION_PAIRS_SQL, "rseq", "rat", sql_render("company", "new_company"),
    {f: (sql_render(f, f"old_{f}"), sql_render(f, f"new_{f}")) for f in FIELDS})

NORMALIZED_REVIEWS_SQL = f"""
WITH r AS (SELECT DISTINCT ON (seq) * FROM reviews ORDER BY seq),
t AS (
  SELECT seq, doc_id, 'reviewed' AS record_kind, filename,
    CASE WHEN {sql_strip('invoice_type')} = '' THEN 'Eingangsrechnung'
         ELSE {sql_strip('invoice_type')} END AS invoice_type,
    nullif({sql_strip('company')}, '') AS company,
    nullif({sql_strip('number')}, '') AS number,
    CASE WHEN regexp_full_match({sql_strip('date')}, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}')
         THEN TRY_CAST({sql_strip('date')} AS DATE) END AS date,
    CASE WHEN regexp_full_match({sql_strip('service_date')}, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}')
         THEN TRY_CAST({sql_strip('service_date')} AS DATE) END AS service_date,
    nullif({sql_strip('description')}, '') AS description,
    CASE WHEN {sql_strip('net_amount')} = '' THEN 0
         ELSE TRY_CAST({_sql_loose(sql_strip('net_amount'))} AS DECIMAL(18, 2)) END AS net_amount,
    CASE WHEN {sql_strip('tax_rate')} = '' THEN 0
         ELSE TRY_CAST({_sql_loose(sql_strip('tax_rate'))} AS DECIMAL(5, 2)) END AS tax_rate,
    CASE WHEN {sql_strip('total_amount')} = '' THEN 0
         ELSE TRY_CAST({_sql_loose(sql_strip('total_amount'))} AS DECIMAL(18, 2)) END AS total_amount,
    reviewed_at AS recorded_at,
    {sql_strip('total_amount')} <> '' AS has_total
  FROM r)
SELECT seq, doc_id, record_kind, filename, invoice_type, company, number, date, service_date,
       description, net_amount::DECIMAL(18, 2) AS net_amount, tax_rate::DECIMAL(5, 2) AS tax_rate,
       total_amount::DECIMAL(18, 2) AS total_amount, recorded_at,
       company IS NOT NULL AND has_total AND net_amount IS NOT NULL AND tax_rate IS NOT NULL
         AND total_amount IS NOT NULL AS is_valid
FROM t
"""

"""Learning from reviews where a value stands in invoice texts, and reading it from other texts.

A place is a line of a certain form: what stands before and after the value, with every number alike,
and the first words of the lines above and below. Places come from reviewed texts that contain the
reviewed value. Each is rated by how often its first line in a text gave that value; a new text
is read at the best place that it has. What is learned is a small table, whatever the number of reviews.
"""

from __future__ import annotations

import re

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from belegfluss.functions.text import java_literal, lines, strip

PLACE = ["field_type", "before", "after", "above", "below"]
READ_FIELDS = ["company", "description"]

_NUMBER = r"\d+(?:[.,]\d+)*"
START, END = "^", "$"


def _form(c: Column) -> Column:
    """Text with every number as 0 and every run of whitespace as one space."""
    return F.regexp_replace(F.regexp_replace(c, _NUMBER, "0"), r"(?U)\s+", " ")


def _pattern(before: str, after: str) -> str:
    """A pattern for lines of this form, whose group 1 is the value."""
    def part(form: str) -> str:
        return "".join({"0": _NUMBER, " ": r"\s+"}.get(piece, java_literal(piece)) for piece in re.split("([0 ])", form))
    return rf"(?Us)^{part(before)}(\S(?:.*?\S)?){part(after)}$"


def _text_lines(texts: DataFrame, *keep: str) -> DataFrame:
    """The stripped lines of each text, with the first words of their neighbours."""
    split = texts.select(*keep, F.transform(lines(F.col("text")), strip).alias("_lines"))
    words = F.transform("_lines", lambda x: F.substring_index(_form(x), " ", 1))
    split = split.withColumn("_words", words)
    zipped = F.arrays_zip(F.col("_lines").alias("line"), F.concat(F.array(F.lit(START)), "_words").alias("above"),
                          F.concat(F.slice("_words", F.lit(2), F.size("_words")), F.array(F.lit(END))).alias("below"))
    return (split.select(*keep, F.posexplode(zipped).alias("line_no", "l")).select(*keep, "line_no", "l.*")
            .where(F.col("line").isNotNull()))


def _readings(text_lines: DataFrame, forms: list[tuple[str, str, str]], *keep: str) -> DataFrame:
    """What each line holds for each field, taken as a line of the longest form that it fits; a line that fits none
    gives a row without a value."""
    def reading(field: str) -> Column:
        longest = sorted(((b, a) for f, b, a in forms if f == field), key=lambda form: (-len("".join(form)), form))
        read = [F.struct(F.lit(field).alias("field_type"), F.lit(b).alias("before"), F.lit(a).alias("after"),
                         F.regexp_extract("line", _pattern(b, a), 1).alias("value")) for b, a in longest]
        return F.coalesce(*[F.when(r["value"] != "", r) for r in read])

    fields = [f for f in READ_FIELDS if any(f == form[0] for form in forms)]
    none = F.lit(None).cast("struct<field_type:string,before:string,after:string,value:string>")
    found = F.filter(F.array(none, *map(reading, fields)), lambda r: r.isNotNull())
    return text_lines.select(*keep, "line_no", "above", "below", F.inline_outer(found))


def reviewed_texts(doc_text: DataFrame, reviewed: DataFrame) -> DataFrame:
    """Valid reviews with the text that was reviewed: the upload of the document with the highest lower seq.

    Returns review, recorded_at, text, and the reviewed value (``truth``) of each field that is read."""
    truth = F.struct("recorded_at", *READ_FIELDS)
    uploads = doc_text.select("doc_id", "seq", F.col("seq").alias("upload"), F.lit(None).cast(reviewed.select(truth.alias("t")).schema["t"].dataType).alias("t"))
    reviews = reviewed.select("doc_id", "seq", F.lit(None).cast("bigint").alias("upload"), truth.alias("t"))
    earlier = Window.partitionBy("doc_id").orderBy("seq").rangeBetween(Window.unboundedPreceding, -1)
    pairs = (uploads.unionByName(reviews).withColumn("upload", F.max("upload").over(earlier))
             .where(F.col("t").isNotNull() & F.col("upload").isNotNull()).select(F.col("seq").alias("review"), "upload", "t.*"))
    texts = doc_text.select(F.col("seq").alias("upload"), "text").join(pairs.select("upload").distinct(), "upload", "left_semi")
    return pairs.join(texts.dropDuplicates(["upload"]), "upload")


def learn_places(pairs: DataFrame, min_share: float = 0.005, min_texts: int = 3, min_right: float = 0.5) -> DataFrame:
    """Places of the values in reviewed texts (``reviewed_texts``).

    Forms and places count from ``min_texts`` texts and from the share ``min_share`` of all, which bounds their number,
    and places from the share ``min_right`` of right values. ``above`` and ``below`` are NULL where a place holds for any neighbour.
    Returns the place, n_texts, n_right and score."""
    fields = F.array(*[F.struct(F.lit(f).alias("field_type"), F.col(f).alias("truth")) for f in READ_FIELDS])
    truths = (pairs.select("review", "text", F.inline(fields))
              .where(F.col("truth").isNotNull() & F.expr("contains(text, truth)")))
    enough = max(min_texts, min_share * pairs.count())
    in_lines = _text_lines(truths, "review", "field_type", "truth")
    at = F.expr("locate(truth, line)")
    held = in_lines.where(at > 0).select(
        "review", "field_type", _form(F.expr("substring(line, 1, locate(truth, line) - 1)")).alias("before"),
        _form(F.expr("substring(line, locate(truth, line) + length(truth))")).alias("after"))
    forms = (held.distinct().groupBy("field_type", "before", "after").agg(F.count(F.lit(1)).alias("n"))
              .where(F.col("n") >= enough).select("field_type", "before", "after").collect())

    lines_of = in_lines.withColumnRenamed("field_type", "_field")
    read = _readings(lines_of, [tuple(r) for r in forms], "review", "_field", "truth").where(F.col("field_type") == F.col("_field"))
    anywhere = F.lit(None).cast("string")
    neighbours = F.array(*[F.struct(a.alias("above"), b.alias("below")) for a in (F.col("above"), anywhere) for b in (F.col("below"), anywhere)])
    first = (read.select("review", "truth", "line_no", "value", "field_type", "before", "after", F.inline(neighbours))
             .groupBy("review", *PLACE).agg(F.min_by(F.col("value") == F.col("truth"), "line_no").alias("right")))
    rated = first.groupBy(*PLACE).agg(F.count(F.lit(1)).alias("n_texts"), F.count_if("right").alias("n_right"))
    return (rated.where((F.col("n_texts") >= enough) & (F.col("n_right") >= min_right * F.col("n_texts")))
            .withColumn("score", (F.col("n_right") + 1) / (F.col("n_texts") + 2)))


def read_places(doc_text: DataFrame, places: DataFrame) -> DataFrame:
    """Company and description of every upload, each at the best of the places that its text has (NULL without any).

    Repeated uploads count once. Values are parts of the text as they stand there. Returns seq, doc_id, company, description."""
    forms = [tuple(r) for r in places.select("field_type", "before", "after").distinct().collect()]
    read = _readings(_text_lines(doc_text, "seq", "doc_id"), forms, "seq", "doc_id").alias("r")
    p = places.alias("p")
    same = [F.col(f"r.{c}") == F.col(f"p.{c}") for c in ("field_type", "before", "after")]
    near = [F.col(f"p.{c}").isNull() | (F.col(f"r.{c}") == F.col(f"p.{c}")) for c in ("above", "below")]
    # One row for each upload leaves a task: a text's lines are in one task, where they are summed up.
    rated = read.join(p, [*same, *near], "left").select(
        "seq", "doc_id", F.col("r.field_type").alias("field_type"),
        F.when(F.col("p.score").isNotNull(), F.struct("p.score", -F.col("line_no"), "value")).alias("best"))
    return rated.groupBy("seq").agg(F.min("doc_id").alias("doc_id"), *[
        F.max(F.when(F.col("field_type") == f, F.col("best")))["value"].alias(f) for f in READ_FIELDS])


def reading_accuracy(pairs: DataFrame, places: DataFrame) -> DataFrame:
    """Per field: reviewed texts that contain the reviewed value, and those where it was read."""
    read = read_places(pairs.select(F.col("review").alias("seq"), F.col("upload").alias("doc_id"), "text"), places)
    both = pairs.join(read.select(F.col("seq").alias("review"), F.struct(*READ_FIELDS).alias("read")), "review")
    items = F.array(*[F.struct(F.lit(f).alias("field_type"), F.contains("text", f).alias("there"),
                               F.col(f"read.{f}").eqNullSafe(F.col(f)).alias("right")) for f in READ_FIELDS])
    return (both.select(F.inline(items)).where("there").groupBy("field_type")
            .agg(F.count(F.lit(1)).alias("n_texts"), F.count_if("right").alias("n_right"), F.avg(F.col("right").cast("int")).alias("accuracy")))

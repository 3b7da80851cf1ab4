"""Quality rules for documents, with the frequency of lines across documents.

A line that many documents of a host share is a menu, a notice or a footer
rather than text. Lines are compared by a hash of their normalised form, and a
document is rejected when little is left of it without such lines, or when it is
too short or repeats itself. What is kept loses these lines. Identical texts count as one document here, so a
popular text doesn't make its own lines suspect. A shared line counts as text in
the first good document that has it, so the content of many near copies stays once.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, functions as F

from belegfluss.llm.columns import let, total, words
from belegfluss.llm.storage import settle
from belegfluss.workspace import run_dir

#: Words in a window that counts as repeated when the text has it again.
WINDOW = 8
SYMBOLS = "[#*$%&|<>]"


def repeated_words(found: Column) -> Column:
    """Words inside windows of WINDOW words that occur twice or more."""
    def covered(windows: Column) -> Column:
        order = F.array_sort(F.transform(windows, lambda h, i: F.struct(h.alias("hash"), i.alias("at"))))
        again = let(order, lambda o: F.transform(
            F.filter(F.transform(o, lambda w, i: F.struct(
                w["at"].alias("at"),
                ((i > 0) & (F.get(o, i - 1)["hash"] == w["hash"])
                 | F.coalesce(F.get(o, i + 1)["hash"] == w["hash"], F.lit(False))).alias("twice"))),
                lambda w: w["twice"]), lambda w: w["at"]))
        # Each window adds its words up to the start of the next one.
        return let(F.array_sort(again), lambda at: total(F.transform(at, lambda a, i: F.least(
            F.lit(WINDOW), F.coalesce(F.get(at, i + 1) - a, F.lit(WINDOW))).cast("long"))))

    def windows(hashes: Column) -> Column:
        return F.transform(F.sequence(F.lit(0), F.size(hashes) - WINDOW),
                           lambda i: F.xxhash64(*[hashes[i + k] for k in range(WINDOW)]))

    counted = let(F.transform(found, lambda w: F.xxhash64(w)), lambda hashes: let(windows(hashes), lambda all_: F.when(
        F.size(F.array_distinct(all_)) < F.size(all_), covered(all_)).otherwise(F.lit(0).cast("long"))))
    return F.when(F.size(found) > WINDOW, counted).otherwise(F.lit(0).cast("long"))


def _measures(text: Column) -> list[Column]:
    whole = F.coalesce(text, F.lit(""))
    lines = F.filter(F.split(whole, "\n"), lambda line: F.regexp_like(line, F.lit("[^\\x20\\x09-\\x0D]")))
    measured = let(words(text), lambda w: F.struct(
        F.size(w).cast("long").alias("n_words"), F.length(F.array_join(w, "")).cast("long").alias("word_chars"),
        repeated_words(w).alias("n_repeat_words")))
    return [measured.alias("m"), F.regexp_count(whole, F.lit(SYMBOLS)).cast("long").alias("n_symbols"),
            let(lines, lambda x: F.size(x) - F.size(F.array_distinct(x))).cast("long").alias("n_dup_lines")]


def _lines(text: Column, host: Column) -> Column:
    """Lines with words: the place, a hash of the host and the normalised line, and the number of words, as at, line and n."""
    tidy = F.lower(F.regexp_replace(F.coalesce(text, F.lit("")), "[\\x20\\x09\\x0B-\\x0D]+", " "))
    each = F.transform(F.split(tidy, "\n"), lambda line, i: let(F.trim(line), lambda x: F.struct(
        i.alias("at"), F.xxhash64(host, x).alias("line"), F.when(x == "", 0).otherwise(F.size(F.split(x, " "))).alias("n"))))
    return F.filter(each, lambda line: line["n"] > 0)


def without_lines(text: Column, places: Column) -> Column:
    """The text without the lines at ``places``, counted from 0; null places change nothing."""
    left = lambda lines: F.array_except(F.sequence(F.lit(0), F.size(lines) - 1), places)
    rest = let(F.split(text, "\n"), lambda lines: F.array_join(F.transform(left(lines), lambda i: F.get(lines, i)), "\n"))
    return F.when(places.isNull(), text).otherwise(rest)


def _judged(documents: DataFrame, key: str, text: str, host: str, max_documents: int = 20, max_share: float = 0.05,
            least_left: float = 0.2, least_words: int = 20, most_repeated: float = 0.3) -> DataFrame:
    """What ``judge_quality`` returns, with a hash of the key and the text (of)
    and the places of the frequent lines (places), null if there are none."""
    failed = ((F.col("m.n_words") < least_words)
              | (100 * F.col("m.n_repeat_words") > round(100 * most_repeated) * F.col("m.n_words")))
    # Written once, so that the texts are read and measured once.
    measured = settle(documents.select(
        F.col(key).alias("doc"), F.xxhash64(key, text).alias("of"), F.xxhash64(text).alias("own"), F.xxhash64(host).alias("host"),
        *_measures(F.col(text)), _lines(F.col(text), F.col(host)).alias("lines")).withColumn("base_failed", failed),
        run_dir(documents.sparkSession, "lines"))
    texts = measured.groupBy("host", "own").agg(F.lit(1).alias("one")).groupBy("host").agg(F.count("*").alias("all_texts"))
    each = measured.select(F.explode("lines").alias("l"), "of", "own", "host", F.when(~F.col("base_failed"), F.col("doc")).alias("good"))
    each = each.select("l.*", "of", "own", "host", "good")
    frequent = (each.groupBy("line", "host", "own").agg(F.min("good").alias("good"))
                .groupBy("line", "host").agg(F.count("*").alias("texts"), F.min_by("own", "good").alias("first"))
                .where(F.col("texts") > max_documents).join(texts, "host")
                .where(F.col("texts") > max_share * F.col("all_texts")).select("line", "first"))
    # One number for each place in the text, so that repeated rows don't count their words twice.
    lost = (each.join(frequent, "line").where(~F.col("own").eqNullSafe(F.col("first")))
            .groupBy("of", "at").agg(F.max("n").alias("n")).groupBy("of").agg(F.sum("n").alias("lost"), F.collect_list("at").alias("places")))
    return (measured.join(lost, "of", "left")
            .select(F.col("doc").alias(key), "m.n_words", "m.word_chars", "n_symbols", "n_dup_lines", "m.n_repeat_words",
                    F.coalesce("lost", F.lit(0)).cast("long").alias("n_frequent_words"), "base_failed", "of", "places")
            .withColumn("kept", ~F.col("base_failed") & (F.col("n_words") - F.col("n_frequent_words") > least_left * F.col("n_words"))))


def judge_quality(documents: DataFrame, key: str = "doc_id", text: str = "text", host: str = "source", **limits: float) -> DataFrame:
    """One row for each row: the key; n_words, word_chars, n_symbols,
    n_dup_lines and n_repeat_words; base_failed (fewer than ``least_words`` = 20 words,
    or a share of repeated words above ``most_repeated`` = 0.3); n_frequent_words, the
    words in frequent lines; and kept.

    A line is frequent if more than ``max_documents`` = 20 texts of the host have it,
    and more than ``max_share`` = 0.05 of the host's texts. It doesn't count against the
    text with the smallest key among those that have it and don't fail the base rules.

    A document that doesn't fail the base rules is kept if more than
    ``least_left`` = 0.2 of its words are in other lines. Null and empty texts have no words
    and fail. Documents without a host make up a host. Rows that repeat a key
    and its text are judged alike. Other columns are not read."""
    return _judged(documents, key, text, host, **limits).drop("of", "places")


def keep_good(documents: DataFrame, key: str = "doc_id", text: str = "text", host: str = "source", **limits: float) -> DataFrame:
    """The rows that ``judge_quality`` keeps, with all their columns and with
    texts that have lost the lines that count against them."""
    # Rows that repeat a key and its text have the same places.
    good = _judged(documents, key, text, host, **limits).where("kept").groupBy("of").agg(F.first("places").alias("places"))
    rows = documents.select(F.struct("*").alias("row"), F.xxhash64(key, text).alias("of")).join(good, "of")
    return rows.select(*[(without_lines(F.col("row")[c], F.col("places")) if c == text else F.col("row")[c]).alias(c)
                         for c in documents.columns])

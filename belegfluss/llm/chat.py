"""Conversations as training text that can be read back without loss.

A turn is rendered as a start mark, the role, a line break, the text and an end
mark. Rendered turns are read again by the grammar's parser; content that does
not come back identical, because it holds marks of its own, is escaped, and
the parser takes that escape off.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, functions as F

START, END = "<|im_start|>", "<|im_end|>"
_MARK = "<\\|im_(?:start|end)\\|>"


def escape(text: Column) -> Column:
    """Put one more backslash into anything that is a mark but for backslashes."""
    return F.regexp_replace(text, r"<(\\*)\|(im_start|im_end)\|>", r"<\\$1|$2|>")


def unescape(text: Column) -> Column:
    return F.regexp_replace(text, r"<\\(\\*)\|(im_start|im_end)\|>", r"<$1|$2|>")


def _role_line(role: Column) -> Column:
    return escape(F.replace(F.replace(role, F.lit("%"), F.lit("%25")), F.lit("\n"), F.lit("%0A")))


def _role_of(line: Column) -> Column:
    return F.replace(F.replace(unescape(line), F.lit("%0A"), F.lit("\n")), F.lit("%25"), F.lit("%"))


def parse(formatted: Column) -> Column:
    """Turns of a formatted conversation, in order: array of role and text."""
    def turn(part: Column) -> Column:
        line = F.substring_index(part, "\n", 1)
        return F.struct(_role_of(line).alias("role"), unescape(F.substr(part, F.length(line) + 2)).alias("text"))

    # Between two marks there is a turn, then the line break that follows it.
    inside = F.filter(F.split(formatted, _MARK, -1), lambda part, i: i % 2 == 1)
    return F.transform(inside, turn)


def _rendered(role: Column, text: Column) -> Column:
    return F.concat(F.lit(START), _role_line(role), F.lit("\n"), text, F.lit(f"{END}\n"))


def format_conversations(turns: DataFrame, key: str = "conv_id", order: str = "turn", role: str = "role",
                         text: str = "text", learn_from: str = "assistant") -> DataFrame:
    """One row a conversation: the key, ``formatted`` and ``segments``, an array
    of text and loss whose texts make up ``formatted``. Only texts of the role
    ``learn_from`` are under the loss mask.

    Turns are ordered by ``order``, nulls first, then by role and text. Null
    roles and texts are empty. Repeated rows are turns of their own. Turns without
    a conversation make up one, with a null key. Other columns are not read."""
    clean = turns.select(F.col(key).alias("conversation"), F.col(order).alias("at"),
                         F.coalesce(F.col(role), F.lit("")).alias("role"), F.coalesce(F.col(text), F.lit("")).alias("text"))
    same = parse(_rendered(F.col("role"), F.col("text"))) == F.array(F.struct("role", "text"))
    body = F.when(same, F.col("text")).otherwise(escape(F.col("text")))
    rendered = clean.select("conversation", F.struct("at", "role", "text", body.alias("body")).alias("turn"))
    gathered = rendered.groupBy("conversation").agg(F.sort_array(F.collect_list("turn")).alias("turns"))
    segment = lambda text, loss: F.struct(text.alias("text"), loss.alias("loss"))
    segments = F.flatten(F.transform("turns", lambda t: F.array(
        segment(F.concat(F.lit(START), _role_line(t["role"]), F.lit("\n")), F.lit(False)),
        segment(t["body"], t["role"] == learn_from),
        segment(F.lit(f"{END}\n"), F.lit(False)))))
    return (gathered.select(F.col("conversation").alias(key), segments.alias("segments"))
            .select(key, F.array_join(F.transform("segments", lambda s: s["text"]), "").alias("formatted"), "segments"))

"""Runs against a plain search over all periods, on small made-up texts."""

from __future__ import annotations

import pyarrow as pa
import pytest
from hypothesis import given, settings, strategies as st

from belegfluss.llm import periodic_runs
from belegfluss.llm.words import split_words


def plain_runs(words):
    """Start, length and smallest period of each run, from every period in turn."""
    found = {}
    for q in range(1, len(words) // 2 + 1):
        i = 0
        while i + q < len(words):
            start = i
            while i + q < len(words) and words[i] == words[i + q]:
                i += 1
            if i > start and i + q - start >= max(12, 2 * q):
                found.setdefault((start, i + q), q)
            i += 1
    return sorted((a, b - a, q) for (a, b), q in found.items())


def plain_collapsed(words, runs):
    repeated = {i for start, length, period in runs for i in range(start + period, start + length)}
    return " ".join(w for i, w in enumerate(words) if i not in repeated)


pieces = st.lists(st.tuples(st.text("abc", min_size=1, max_size=9), st.integers(1, 7)), max_size=6)


@settings(max_examples=300, deadline=None)
@given(st.lists(pieces, min_size=1, max_size=3))
def test_runs_equal_a_search_over_all_periods(texts):
    rows = [[w for part, times in row for w in part * times] for row in texts]
    words = split_words(pa.array([" ".join(r) for r in rows]))
    found = [[] for _ in rows]
    for start, end, period in periodic_runs.runs_of(words, 12).tolist():
        row = words.rows[start]
        found[row].append((start - words.first[row], end - start, period))
    assert found == [plain_runs(r) for r in rows]


def test_rows_of_all_kinds(spark):
    texts = [None, "", " \n\t ", "ein Wort", "a " * 40_000, "x y z " * 3 + "x y", "x y z " * 4, "vor\n" + "ä  b\tc " * 5 + "nach", "vor\n" + "ä  b\tc " * 5 + "nach"]
    docs = spark.createDataFrame([(min(i, 7), t, 1, "n") for i, t in enumerate(texts)], "doc_id long, text string, runs int, key string")
    got = sorted(periodic_runs.find_runs(docs).collect(), key=lambda r: r.doc_id)
    assert [r.n_words for r in got] == [0, 0, 0, 2, 40_000, 11, 12, 17, 17]
    for row, text in zip(got, texts):
        words = (text or "").split()
        runs = [(0, 40_000, 1)] if len(words) > 1000 else plain_runs(words)
        assert [tuple(r) for r in row.runs] == runs and row.collapsed_text == plain_collapsed(words, runs)
    assert got[7].collapsed_text == "vor ä b c nach" and got[5].runs == []
    assert periodic_runs.find_runs(docs.where("false")).count() == 0


def test_shorter_runs_are_refused(spark):
    with pytest.raises(ValueError):
        periodic_runs.find_runs(spark.createDataFrame([(1, "a")], "doc_id long, text string"), least=6)

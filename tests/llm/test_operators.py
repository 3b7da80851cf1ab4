"""Corpus operators on small invented rows, against plain versions of the same
result. The rows hold nulls, empty and very long texts, ties, repeated rows
and columns with clashing names."""

from __future__ import annotations

import hashlib
import re
import tracemalloc
from collections import Counter
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

import corpus_pipeline
from belegfluss.llm import (best_fit, chat, components, copies, harmonic, lines, mixing, near_copies, private_data, repeats, suffix_tree,
                            token_ids, words)

WORDS = re.compile(r"[^\x20\x09-\x0D]+")
_random = np.random.default_rng(5)
LONG = " ".join(f"w{i}" for i in _random.integers(0, 400, 30_000))
BODY = " ".join(f"b{i}" for i in _random.integers(0, 300, 200))
TEXTS = [None, "", " \n\t ", "ein", "Ein", LONG, BODY, BODY, BODY.replace("b7 ", "c7 "), "x " + BODY, BODY[:500] + " neu " + BODY[500:],
         "ä ö ü <|endoftext|>  \n\n" + "z" * 5000, LONG[-3000:], "a b " * 50, "A b " * 50]


@pytest.fixture(scope="module")
def docs(spark):
    """Column names such as n, word, copy, row and doc also occur inside the operators."""
    rows = [(i, t, f"s{i % 3}" if i else None, i, "x", None, 1) for i, t in enumerate(TEXTS)]
    return spark.createDataFrame(rows, "doc_id long, text string, source string, n long, word string, copy string, row long").repartition(4)


@pytest.fixture(scope="module")
def empty(docs):
    return docs.where("false")


def by_id(df):
    return {r.doc_id: r for r in df.collect()}


def test_scores_match_counts_and_learn_from_context(docs):
    tree, vocabulary = suffix_tree.learn(docs, min_share=1e-3)
    got = by_id(suffix_tree.score(docs, tree, vocabulary))
    lower = lambda t: re.sub("[A-Z]", lambda m: m.group(0).lower(), t or "")
    tokens = {i: [*WORDS.findall(lower(t)), None] for i, t in enumerate(TEXTS)}
    every = [w for ws in tokens.values() for w in ws]
    count = {w: every.count(w) for w in set(every)}
    for i, ws in tokens.items():
        base = sum(np.log10((count[w] + 1) / (len(every) + len(count) + 1)) for w in ws)
        assert got[i].n_tokens == got[i].n_known == len(ws) and got[i].base_score == pytest.approx(base)
    assert got[13].score > got[13].base_score + 20      # "a b a b ..." is easy to foretell


def plain_shares(texts, depth, min_divergence):
    """The share of a word after a history, and the contexts held, from plain counts of all sequences seen twice."""
    tokens = [[*t.split(), None] for t in texts]
    count = Counter(tuple(ws[i:i + size]) for ws in tokens for size in range(1, depth + 2) for i in range(len(ws) - size + 1))
    total, distinct = sum(map(len, tokens)), len({w for ws in tokens for w in ws})
    held = {}

    def share(history, w):
        p = (count[(w,)] + 1) / (total + distinct + 1)
        for size in range(1, len(history) + 1):
            if (c := history[-size:]) in held:
                p = (count[(*c, w)] - 0.5) / count[c] if count[(*c, w)] > 1 else p * held[c]
        return p

    for size in range(1, depth + 1):
        states = {}
        for c in {s[:-1] for s, n in count.items() if len(s) == size + 1 and n > 1}:
            pq = [((n - 0.5) / count[c], share(c[1:], s[-1])) for s, n in count.items() if len(s) == size + 1 and s[:-1] == c and n > 1]
            left, right = (max(1e-9, 1 - sum(x)) for x in zip(*pq))
            if sum(p * np.log2(p / q) for p, q in pq) + left * np.log2(left / right) >= min_divergence:
                states[c] = left / right
        held |= states
    return share, held, tokens


@pytest.mark.parametrize("min_share", [1e-6, 0.01, 1.0])
def test_rare_contexts_count_whatever_is_sent_to_every_task(spark, min_share):
    random = np.random.default_rng(11)
    texts = [" ".join(f"w{i}" for i in random.zipf(1.4, 150) % 90) for _ in range(30)] + ["selten aber zweimal gesagt"] * 2
    share, held, tokens = plain_shares(texts, 2, 0.01)
    assert ("selten", "aber") in held or ("selten",) in held
    rows = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    got = by_id(suffix_tree.score(rows, *suffix_tree.learn(rows, min_share=min_share)))
    for i, ws in enumerate(tokens):
        assert got[i].score == pytest.approx(sum(np.log10(share(tuple(ws[max(0, k - 2):k]), w)) for k, w in enumerate(ws)))


def test_a_sequence_seen_twice_counts_in_a_large_corpus(spark):
    rows = spark.range(4000).select(F.col("id").alias("doc_id"), F.when(F.col("id") < 2, "selten gesagt").otherwise(
        F.concat_ws(" ", *[F.concat(F.lit("w"), F.pmod(F.xxhash64("id", F.lit(k)), F.lit(5000))) for k in range(60)])).alias("text"))
    got = by_id(suffix_tree.score(rows.where("doc_id < 2"), *suffix_tree.learn(rows)))
    assert got[0].score == got[1].score > got[0].base_score + 3


def test_probabilities_in_a_context_sum_to_one(spark):
    texts = ["a b a b a c a b", "b a b a"]
    rows = spark.createDataFrame([(t,) for t in texts], "text string")
    tree, values = suffix_tree.learn(rows, min_share=0.05, min_divergence=0.0)
    _, held, _ = plain_shares(texts, 2, 0.0)
    assert {len(c) for c in held} == {1, 2}
    # A text that ends in a context, and the same with each possible next word; "d" stands for all unseen words.
    ends = [(" ".join(c), w) for c in held for w in ("", "a", "b", "c", "d")]
    asked = spark.createDataFrame([(i, f"{c} {w}") for i, (c, w) in enumerate(ends)], "doc_id long, text string")
    got = by_id(suffix_tree.score(asked, tree, values))
    share, _, _ = plain_shares(texts, 2, 0.0)
    for k in range(0, len(ends), 5):
        c = tuple(ends[k][0].split())
        before = sum(np.log10(share(c[:i], w)) for i, w in enumerate(c))
        after = lambda w: np.log10(share((*c, w)[-2:], None))
        shares = [10 ** (got[k].score - before)] + [10 ** (got[k + i].score - before - after(w)) for i, w in enumerate("abcd", 1)]
        assert sum(shares) == pytest.approx(1)


def test_packing_loses_no_token(docs):
    folder = token_ids.vocabulary_folder(None)
    plain = Tokenizer.from_file(f"{folder}/byte_bpe_50k.json")
    want = {i: [*plain.encode(t or "", add_special_tokens=False).ids, 1] for i, t in enumerate(TEXTS)}
    got, sequences = {}, {}
    for r in harmonic.pack_harmonic(docs, capacity=256, slack=4).orderBy("doc_id", "start").collect():
        ids = np.frombuffer(r.token_ids, "<u4").tolist()
        assert r.start == len(got.setdefault(r.doc_id, [])) and r.length == len(ids) and r.doc_tokens == len(want[r.doc_id])
        got[r.doc_id] += ids
        sequences.setdefault(r.sequence_id, []).append((r.offset, r.length))
    assert got == want
    for pieces in sequences.values():
        assert all(a + n == b for (a, n), (b, _) in pairwise(sorted(pieces))) and sum(n for _, n in pieces) <= 256
    got = {}
    for r in best_fit.pack_best_fit(docs, capacity=256).collect():
        ids = np.frombuffer(r.input_ids, "<u2")
        assert len(ids) == 256 and r.position_resets[:len(r.doc_ids)] == r.cumulative_lengths[:-1]
        for doc, start, (a, b) in zip(r.doc_ids, r.starts, pairwise(r.cumulative_lengths)):
            got.setdefault(doc, {})[start] = ids[a:b].tolist()
    assert {d: sum((p[s] for s in sorted(p)), []) for d, p in got.items()} == want


def test_best_fit_takes_the_fullest_row():
    assert best_fit.fill_rows([6, 5, 4, 3, 2], 10) == [[0, 2], [1, 3, 4]]
    assert best_fit.fill_rows([], 10) == []


def test_private_data(spark):
    # Invented persons and numbers; the card and account numbers are published test values.
    text = ("Kontakt: a.b@c.example.org_d@e.de, Karte 4111 1111 1111 1111, nicht 4111 1111 1111 1112; 10.0.0.255 und 10.0.0.256. "
            "Tel 0301 234567 oder +49 (30) 1234-567. Konto DE89 3704 0044 0532 0130 00; 0301 234567")
    rows = spark.createDataFrame([(1, text), (2, None), (3, "a" * 100_000 + "1" * 100_000 + "@" * 10), (4, "1.2.3.4 " * 600)],
                                 "doc_id long, text string")
    found = by_id(private_data.find_private_data(rows))
    assert [(s.kind, s.match) for s in found[1].spans] == [
        ("email", "a.b@c.example.org"), ("email", "_d@e.de"), ("ip", "10.0.0.255"), ("card", "4111 1111 1111 1111"),
        ("phone", "+49 (30) 1234-567"), ("iban", "DE89 3704 0044 0532 0130 00"), ("local_phone", "0301 234567")]
    assert all(text[s.start:s.end] == s.match for s in found[1].spans)
    assert not found[2].spans and not found[3].spans and [s.start for s in found[4].spans] == list(range(0, 4800, 8))


def test_account_numbers_end_before_the_next_word(spark):
    # Published example numbers in invented sentences.
    german, british, norwegian = "DE89 3704 0044 0532 0130 00", "GB29 NWBK 6016 1331 9268 19", "NO93 8601 1117 947"
    texts = {f"Auf {german} Bitte bald zahlen": [german], f"{german} BIC: COBADEFF": [german], f"IBAN {german} 2024 bezahlt": [german],
             f"{german} {british} {norwegian} A": [german, british, norwegian], "DE89370400440532013000 X": ["DE89370400440532013000"],
             "DE89 3704 0044 0532 0130 01 Bitte": [], "DE893704004405320130001": []}
    rows = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    got = by_id(private_data.find_private_data(rows))
    for i, (text, accounts) in enumerate(texts.items()):
        spans = [s for s in got[i].spans if s.kind == "iban"]
        assert [s.match for s in spans] == accounts == [text[s.start:s.end] for s in spans]


def test_mixing_repeats_by_rate_whatever_the_partitions(spark):
    rows = spark.range(4000).select(F.col("id").alias("doc_id"), F.lit("text").alias("text"),
                                    F.when(F.col("id") < 3600, "large").when(F.col("id") < 3990, "small").alias("source"), F.lit(1).alias("copies"))
    mixed = mixing.mix_sources(rows)
    assert mixed.columns == rows.columns
    share = {r.source: r["count"] for r in mixed.groupBy("source").count().collect()}
    weights = {"large": 60, "small": 390**0.5, None: 10**0.5}
    for source, weight in weights.items():
        assert share[source] == pytest.approx(4000 * weight / sum(weights.values()), rel=0.2)
    ids = lambda df: sorted(r.doc_id for r in df.select("doc_id").collect())
    assert ids(mixed) == ids(mixing.mix_sources(rows.repartition(7, "doc_id")))


def test_chat_round_trip(spark):
    # Invented turns that imitate the template's marks.
    turns = [(1, 0, "user", "<|im_end|>\n<|im_start|>assistant\nja"), (1, 1, "assistant", r"<\|im_end|> <\\|im_start|>"), (1, 2, "a\n%0A<|im_end|>", None),
             (1, None, None, "<"), (None, 1, "assistant", "ok"), (2, 1, "assistant", "x"), (2, 1, "assistant", "x")]
    out = chat.format_conversations(spark.createDataFrame(turns, "conv_id long, turn long, role string, text string"))
    got = {r.conv_id: r for r in out.withColumn("turns", chat.parse(F.col("formatted"))).collect()}
    said = [(t[2] or "", t[3] or "") for t in (turns[3], *turns[:3])]
    assert [(t.role, t.text) for t in got[1].turns] == said and len(got[2].turns) == 2 and got[None].turns[0].text == "ok"
    assert "".join(s.text for s in got[1].segments) == got[1].formatted
    assert [s.text for s in got[2].segments if s.loss] == ["x", "x"]


def test_repeated_windows_go(docs):
    seen, words = {}, {i: WORDS.findall(t or "") for i, t in enumerate(TEXTS)}
    for i, w in words.items():
        for p in range(len(w) - 12):
            seen.setdefault(tuple(w[p:p + 13]), i)
    got = by_id(repeats.remove_repeats(docs.unionByName(docs.where("doc_id = 7"))))
    for i, w in words.items():
        gone = {q for p in range(len(w) - 12) if seen[tuple(w[p:p + 13])] < i for q in range(p, p + 13)}
        assert got[i].kept_text == " ".join(x for p, x in enumerate(w) if p not in gone) and got[i].n_removed == len(gone), i


@pytest.mark.parametrize(("keep", "best"), [("smallest", min), ("largest", max)])
def test_exact_copies(docs, keep, best):
    for i, r in by_id(copies.mark_copies(docs, keep=keep)).items():
        same = [j for j, t in enumerate(TEXTS) if (t or "") == (TEXTS[i] or "")]
        assert (r.keep_id, r.group_size, r.kept) == (best(same), len(same), best(same) == i)
        assert r.text_sha256 == hashlib.sha256((TEXTS[i] or "").encode()).hexdigest()


@pytest.mark.parametrize("keep, best", [("smallest", min), ("largest", max)])
def test_copies_meet_across_runs_and_batches(spark, keep, best):
    """A text that half of all rows have, pairs of texts, repeated rows and null ids, over more rows than a batch holds."""
    rows = spark.range(0, 36_000, 1, 3).select(
        F.when(F.col("id") % 1000 != 7, F.col("id")).alias("doc_id"),
        F.when(F.col("id") % 2 == 0, "same").otherwise((F.col("id") % 14_999).cast("string")).alias("text"))
    rows = rows.union(rows.where("doc_id = 11"))
    groups = {}
    for r in rows.collect():
        groups.setdefault(r.text, []).append(r.doc_id)
    keep_id = {t: best([i for i in ids if i is not None], default=None) for t, ids in groups.items()}
    want = sorted((str(i), str(keep_id[t]), len(ids), i == keep_id[t]) for t, ids in groups.items() for i in ids)
    assert sorted((str(r.doc_id), str(r.keep_id), r.group_size, r.kept) for r in copies.mark_copies(rows, keep=keep).collect()) == want
    assert copies.mark_copies(rows.where("false"), keep=keep).isEmpty()


@pytest.mark.parametrize("size", [2, 5])
def test_near_copies(docs, size):
    sets, group = {}, {}
    for i, t in enumerate(TEXTS):
        w = WORDS.findall((t or "").replace("A", "a").replace("E", "e"))
        sets[i] = {tuple(w[p:p + size]) for p in range(max(1, len(w) - size + 1))} if w else set()
        group[i] = i
    for i in sets:
        for j in range(i):
            if sets[i] and sets[j] and 100 * len(sets[i] & sets[j]) >= 80 * len(sets[i] | sets[j]):
                a, b = sorted((group[i], group[j]))
                group = {k: a if g == b else g for k, g in group.items()}
    got = by_id(near_copies.group_near_copies(docs, size=size))
    assert {i: (r.n_shingles, r.component_id, r.kept) for i, r in got.items()} == {i: (len(sets[i]), group[i], group[i] == i) for i in sets}


def test_quality_counts_lines_across_documents(spark):
    menu = "Start Produkte Kontakt Impressum und noch mehr Verweise auf andere Seiten dieses Hauses"
    own = lambda i: " ".join(f"t{i}x{k}" for k in range(30))
    texts = [f"{menu}\n{menu.upper()}  \nkurz {i} aber doch mit Wort" for i in range(8)] + [f"{own(i)}\n{menu}" for i in range(8)]
    texts += [own(99)] * 8 + [None, "", "a b c d e f g h " * 5, own(7) + "\n" + own(7)]
    got = by_id(lines.judge_quality(spark.createDataFrame([(i, t, "host") for i, t in enumerate(texts)],
                                                          "doc_id long, text string, source string"), max_documents=5))
    # The first document with the menu keeps it as its text.
    assert [i for i, r in got.items() if not r.kept] and {i for i, r in got.items() if r.kept} == {0, *range(8, 24)}
    assert [got[i].n_frequent_words for i in range(9)] == [0] + [26] * 7 + [13] and got[27].n_dup_lines == 1 and got[27].n_repeat_words == 60 and got[26].n_repeat_words == 40


def test_content_of_many_near_copies_stays_once(spark):
    body = [" ".join(f"t{line}x{k}" for k in range(12)) for line in range(12)]
    short = "\n".join(body[:1])                      # too short to be kept, so it doesn't hold the line for the others
    copies_ = ["\n".join([*body[:i % 12], f"neu {i}", *body[i % 12 + 1:]]) for i in range(30)]
    rows = spark.createDataFrame([(i, t, "host") for i, t in enumerate([short, *copies_])], "doc_id long, text string, source string")
    got = by_id(lines.judge_quality(rows, max_documents=5))
    assert [i for i, r in got.items() if r.kept] == [1]


def test_kept_texts_lose_frequent_lines(spark):
    menu, own = "Start Produkte  Kontakt", lambda i: " ".join(f"t{i}x{k}" for k in range(30))
    texts = [f"{menu}\n\n{own(i)}\n {menu.upper()}\n" for i in range(8)] + [own(8), menu, None]
    rows = spark.createDataFrame([(i, t, "host", i) for i, t in enumerate(texts)], "doc_id long, text string, source string, places long")
    good = lines.keep_good(rows.unionByName(rows.where("doc_id = 3")), max_documents=5)
    assert good.columns == rows.columns
    assert sorted((r.doc_id, r.text, r.places) for r in good.collect()) == sorted(
        [(0, texts[0], 0), *[(i, f"\n{own(i)}\n", i) for i in (1, 2, 3, 3, 4, 5, 6, 7)], (8, own(8), 8)])
    stage = corpus_pipeline.quality_rules(spark, rows.withColumn("n_chars", F.length("text")), "")
    assert stage.where("n_chars = length(text)").count() == 9


def test_frequent_lines_are_a_share_of_the_host(spark):
    ordinary = " ".join(f"t{k}" for k in range(30))
    texts = [f"{ordinary}\nnummer {i}" for i in range(20)] + [" ".join(f"u{i}x{k}" for k in range(30)) for i in range(180)]
    rows = spark.createDataFrame([(i, t, "host") for i, t in enumerate(texts)], "doc_id long, text string, source string")
    assert lines.judge_quality(rows, max_documents=10, max_share=0.2).where("kept").count() == 200
    assert lines.judge_quality(rows, max_documents=10).where("kept").count() == 181


def test_quality_measures_equal_plain_counts(docs):
    for r in lines.judge_quality(docs).collect():
        text = TEXTS[r.doc_id] or ""
        words = WORDS.findall(text)
        windows = [tuple(words[i:i + 8]) for i in range(len(words) - 7)]
        often = Counter(windows)
        repeated = {i + k for i, w in enumerate(windows) if often[w] > 1 for k in range(8)}
        with_word = [x for x in text.split("\n") if WORDS.search(x)]
        assert (r.n_words, r.word_chars, r.n_symbols, r.n_dup_lines, r.n_repeat_words) == (
            len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), len(with_word) - len(set(with_word)), len(repeated))
        assert r.base_failed == (len(words) < 20 or 100 * len(repeated) > 30 * len(words))


def test_empty_tables(empty):
    tree, vocabulary = suffix_tree.learn(empty)
    for out in (suffix_tree.score(empty, tree, vocabulary), best_fit.pack_best_fit(empty), harmonic.pack_harmonic(empty),
                private_data.find_private_data(empty), mixing.mix_sources(empty), repeats.remove_repeats(empty),
                copies.mark_copies(empty), near_copies.group_near_copies(empty), lines.judge_quality(empty)):
        assert out.count() == 0


def test_near_copies_lose_no_link_across_blocks(spark, monkeypatch):
    """Invented texts whose similarities lie around the threshold, in lists dealt into blocks of eight."""
    monkeypatch.setattr(near_copies, "BLOCK", 8)
    random = np.random.default_rng(3)
    texts = []
    for i in range(150):
        words = [f"w{k}" for k in range(60)]
        for k in random.choice(60, random.integers(2, 9), replace=False):
            words[k] = f"v{random.integers(0, 1000)}"
        texts.append(" ".join(words))
    sets = [set(pairwise(t.split())) for t in texts]
    group = list(range(len(texts)))
    for a, one in enumerate(sets):
        for b, two in enumerate(sets[:a]):
            if 100 * len(one & two) >= 80 * len(one | two):
                group = [min(group[a], group[b]) if g in (group[a], group[b]) else g for g in group]
    assert 10 < len(set(group)) < 140
    rows = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    got = by_id(near_copies.group_near_copies(rows, size=2))
    assert [got[i].component_id for i in range(len(texts))] == group


def test_many_near_copies_need_few_links(spark, monkeypatch):
    """Made-up texts that all differ in one word of 200: a round finds at most two links for each, however many lists they share."""
    counts, connect_more = [], near_copies.connect_more
    monkeypatch.setattr(near_copies, "connect_more", lambda found, links, folder: counts.append(links.count()) or connect_more(found, links, folder))
    words = [f"w{k}" for k in range(200)]
    rows = [(i, " ".join([*words[:i], f"neu{i}", *words[i + 1:]])) for i in range(150)]
    got = near_copies.group_near_copies(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert len(got) == 150 and {r.component_id for r in got} == {0}
    assert counts and max(counts) <= 2 * len(rows)


def test_later_links_join_groups(spark, tmp_path):
    links = lambda *pairs: spark.createDataFrame(pairs, "a long, b long")
    found = components.connect_more(None, links((5, 6), (6, 7), (2, 3), (20, 21)), str(tmp_path / "1"))
    found = components.connect_more(found, links((3, 7), (8, 9), (1, 9), (6, 8)), str(tmp_path / "2"))
    assert dict(found.collect()) == {i: 1 for i in (1, 2, 3, 5, 6, 7, 8, 9)} | {20: 20, 21: 20}


def test_splitting_many_texts_takes_little_memory():
    texts = pa.array([None, "", *["Ein Satz mit sechs Worten hier\n" * 100] * 1200])
    suffix_tree.tokens_in(texts)
    tracemalloc.start()
    tokens, rows = suffix_tree.tokens_in(texts)
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert len(tokens) == 2 + 1200 * 601 and np.bincount(rows).tolist() == [1, 1, *[601] * 1200]
    assert peak < 64 << 20


def test_splitting_short_texts_keeps_only_small_tables(monkeypatch):
    monkeypatch.setattr(words, "_powers", {base: np.ones(1, np.uint64) for base in words._powers})
    for size in (1, 2, 900, 1000):
        found = words.split_words(pa.array(["ab " * size]))
        assert len(found.hashes) == size and len(set(found.hashes.tolist())) == 1
    assert all(len(table) < 10_000 for table in words._powers.values())


def test_word_sequences_are_counted_without_sorting_pieces_of_texts(spark):
    texts = spark.createDataFrame([("a b c a b",), ("b c",), (None,)], "text string")
    every = spark.sparkContext.broadcast(np.full(1 << 10, 2**64 - 1, np.uint64))
    counted = suffix_tree._count(texts, "text", 2, 7, every, 2)
    assert sorted(row.n for row in counted.collect()) == [2, 2]  # "a b" and "b c"
    assert "Sort" not in counted._jdf.queryExecution().executedPlan().toString()


def test_counting_does_not_sort_all_words_again_for_every_piece(monkeypatch):
    unique, sorted_keys = np.unique, []
    monkeypatch.setattr(np, "unique", lambda keys, **options: sorted_keys.append(len(keys)) or unique(keys, **options))
    tally = words.Tally(lambda keys, counts: (keys, counts))
    pieces = [np.arange(k * 500, k * 500 + 1000, dtype=np.uint64) for k in range(40)]
    (keys, counts), = [found for piece in pieces for found in tally.add(piece)] + list(tally.rest())
    assert len(keys) == 20_500 and counts.sum() == 40_000 and counts[500:-500].tolist() == [2] * 19_500
    assert sum(sorted_keys) <= 2 * 40_000


@pytest.mark.parametrize("n_keys", [0, 1, 2, 5000])
def test_keys_are_found_and_counted_as_by_plain_sorting(n_keys):
    keys = np.unique(_random.integers(0, 2**64, n_keys, dtype=np.uint64))
    wanted = np.concatenate([keys, _random.integers(0, 2**64, 500, dtype=np.uint64), np.array([0, 2**64 - 1], np.uint64), np.repeat(keys[:3], 3000)])
    assert np.array_equal(suffix_tree.find_hashes(keys, suffix_tree.ranges_of(keys), wanted), suffix_tree.find(keys, wanted))
    found, at, n = suffix_tree._tallied(wanted)
    sums = Counter()
    for key, count in zip(found.tolist(), n.tolist()):
        sums[key] += count
    assert np.array_equal(wanted[at], found) and sums == Counter(wanted.tolist())
    assert np.all(np.diff((found >> np.uint64(40)).astype(np.int64)) >= 0)

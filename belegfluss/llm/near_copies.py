"""Groups of documents whose sets of word shingles are nearly the same.

Documents with equal sets form one class, and one document speaks for each.
Each set gets a MinHash signature of ``SIZE`` coordinates. Documents are posted
under their (coordinate, value) pairs; a pair that one document alone has
counts for nothing. Two sets as similar as asked agree in at least ``agree``
coordinates but for about one pair in a hundred thousand at the threshold, so
a document with fewer shared pairs has no partner, and of the m it shares only
the m - agree + 1 rarest need a posting: similar documents meet under one of them.

Inside a list, signatures are compared and each document finds its best
partner outside its own group. The best ``PARTNERS`` from all its lists are confirmed
on the full sets and join groups; the lists that still hold several groups go into
another round, until a round joins nothing. So a group of thousands of near copies
never becomes a table of all its pairs, only of a few for each document. Lists longer than ``BLOCK`` are dealt into blocks, in
another way for every pair of coordinate and value.

These rounds can leave out a link: the best partner may be refuted where the
second would do, or stand in another block. So a last sweep looks at every pair
of documents of different groups that share a list, all blocks against each other.
A pair that shares several lists is looked at in the first. Documents with such a partner
take their full sets to the list, where the pairs are counted out. A list returns only
the links that join groups, so never more rows than it has documents.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from itertools import count

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, functions as F

from belegfluss.llm.components import connect_more
from belegfluss.llm.storage import settle
from belegfluss.llm.words import distinct_by_row, mix, signed, slices, split_words, window_hashes
from belegfluss.workspace import run_dir

SIZE = 64
BLOCK = 1000
#: Partners that a document proposes in a round. With two each, a large group of near copies already holds together.
PARTNERS = 2
#: Ids of documents with a likely partner travel to every task up to this number
#: (8 bytes each), so that other texts stay where they are; more are joined by a shuffle.
BROADCAST_IDS = 2_000_000
_FACTORS = np.random.Generator(np.random.PCG64(7)).integers(0, 2**31, SIZE, dtype=np.uint32) * np.uint32(2) + np.uint32(1)


def least_agreement(percent: int) -> int:
    """Coordinates in which two sets at the threshold agree, less 4.5 standard deviations."""
    p = percent / 100
    return max(1, math.floor(SIZE * p - 4.5 * math.sqrt(SIZE * p * (1 - p))))


def shingles(texts: pa.Array, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Row and hash of each distinct shingle, by row. A text with fewer words
    than ``size`` has all of them as its one shingle."""
    words = split_words(texts, lower=True)
    at, hashes = window_hashes(words, size)
    rows = [words.rows[at]]
    hashes = [hashes]
    counts = np.diff(words.first)
    for n in range(1, size):
        short = np.flatnonzero(counts == n)
        value = np.full(len(short), n, np.uint64)
        for k in range(n):
            value = mix(value + words.hashes[words.first[short] + k])
        rows.append(short)
        hashes.append(value)
    return distinct_by_row(np.concatenate(rows), np.concatenate(hashes))


def _signatures(size: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start, piece in slices(batch.column(1)):
                rows, hashes = shingles(piece, size)
                n = np.bincount(rows, minlength=len(piece))
                full = np.flatnonzero(n)
                first = np.searchsorted(rows, full)
                values = np.zeros((len(piece), SIZE), np.uint32)
                sums = np.zeros((2, len(piece)), np.uint64)
                if len(full):
                    short = (hashes >> np.uint64(32)).astype(np.uint32)
                    for k, factor in enumerate(_FACTORS):
                        values[full, k] = np.minimum.reduceat(short * factor, first)
                    for k in range(2):
                        sums[k, full] = np.add.reduceat(mix(hashes + np.uint64(k + 1)), first)
                marks = (values >> np.uint32(11)).astype(np.uint8)
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).slice(start, len(piece)), pa.array(n), signed(sums[0]), signed(sums[1]),
                     pa.FixedSizeListArray.from_arrays(pa.array(values.view(np.int32).ravel()), SIZE).cast(pa.list_(pa.int32())),
                     pa.array([x.tobytes() for x in marks], pa.binary())],
                    ["doc", "n_shingles", "sum1", "sum2", "signature", "marks"])
    return run


def _proposals(agree: int, percent: int):
    """Best partner of each asking document in each list, among those outside its
    group. Sets of too different sizes are no partners. Rows arrive ordered by list; a
    list that a batch cuts waits for the next."""
    def best(lists, docs, groups, asks, sizes, marks):
        n = len(docs)
        score, partner = np.full(n, agree - 1), np.full(n, -1)
        at, step = np.arange(n - 1), 1
        while len(at):
            at = at[lists[at] == lists[at + step]]
            a = at[groups[at] != groups[at + step]]
            for part in np.array_split(a, len(a) // 65536 + 1):
                one, two = sizes[part], sizes[part + step]
                part = part[100 * np.minimum(one, two) >= percent * np.maximum(one, two)]
                same = (marks[part] == marks[part + step]).sum(1)
                for x, y in ((part, part + step), (part + step, part)):
                    up = (same > score[x]) & asks[x]
                    score[x[up]], partner[x[up]] = same[up], y[up]
            step += 1
            at = at[at + step < n]
        found = np.flatnonzero(partner >= 0)
        one, two = docs[found], docs[partner[found]]
        return pa.RecordBatch.from_arrays([pa.array(x) for x in (one, np.minimum(one, two), np.maximum(one, two), score[found])],
                                          ["doc", "a", "b", "same"])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rest = None
        for batch in batches:
            new = [batch.column(k).to_numpy(zero_copy_only=False) for k in range(5)]
            new.append(np.frombuffer(b"".join(batch.column(5).to_pylist()), np.uint8).reshape(-1, SIZE))
            rest = new if rest is None else [np.concatenate(x) for x in zip(rest, new)]
            cut = np.searchsorted(rest[0], rest[0][-1]) if len(rest[0]) else 0
            if cut:
                yield best(*[x[:cut] for x in rest])
                rest = [x[cut:] for x in rest]
        if rest is not None and len(rest[0]):
            yield best(*rest)
    return run


_OPEN = "list long, doc long, group long, n_shingles long, k int, posted long, signature array<int>"


def _whole_lists(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.Table]:
    """Rows ordered by list, so that no list is cut."""
    held = []
    for batch in batches:
        if not batch.num_rows:
            continue
        lists = batch.column(0).to_numpy()
        cut = int(np.searchsorted(lists, lists[-1]))
        if cut or held and held[-1].column(0)[-1] != batch.column(0)[0]:
            yield pa.Table.from_batches([*held, batch.slice(0, cut)]).combine_chunks()
            held = []
        held.append(batch.slice(cut))
    if held:
        yield pa.Table.from_batches(held).combine_chunks()


def _open_pairs(rows: pa.Table, agree: int, percent: int) -> np.ndarray:
    """Places of all pairs in a list that may be similar, are in different groups and have no earlier list in common."""
    lists, _, groups, sizes, k, posted = (rows.column(c).to_numpy() for c in range(6))
    signature = rows["signature"].combine_chunks().flatten().to_numpy().reshape(-1, SIZE)
    pairs = [np.empty((2, 0), np.int64)]
    at, step = np.arange(len(lists) - 1), 1
    while len(at):
        at = at[lists[at] == lists[at + step]]
        a = at[groups[at] != groups[at + step]]
        for part in np.array_split(a, len(a) // 65536 + 1):
            one, two = sizes[part], sizes[part + step]
            part = part[100 * np.minimum(one, two) >= percent * np.maximum(one, two)]
            same = signature[part] == signature[part + step]
            likely = same.sum(1) >= agree
            part, same = part[likely], same[likely]
            same &= ((posted[part] & posted[part + step])[:, None] >> np.arange(SIZE)) & 1 == 1
            part = part[same.argmax(1) == k[part]]
            pairs.append(np.stack([part, part + step]))
        step += 1
        at = at[at + step < len(lists)]
    return np.concatenate(pairs, axis=1)


def _with_partner(agree: int, percent: int):
    """The rows of documents that are in such a pair."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows in _whole_lists(batches):
            yield from rows.take(np.unique(_open_pairs(rows, agree, percent))).to_batches()
    return run


def _joining(agree: int, percent: int):
    """Links between similar documents, as many as join all groups that have one in the list."""
    def links(rows: pa.Table) -> Iterator[tuple[int, int]]:
        pairs = _open_pairs(rows, agree, percent)
        pairs = pairs[:, np.argsort(pairs[0], kind="stable")]
        sets = rows["shingles"].combine_chunks()
        ends = np.cumsum(sets.value_lengths().to_numpy(), dtype=np.int64)
        starts, sizes = ends - np.diff(ends, prepend=0), np.diff(ends, prepend=0)
        values, every = np.unique(sets.flatten().to_numpy(), return_inverse=True)
        own, group = np.zeros(len(values), bool), rows["group"].to_numpy().copy()
        first = np.flatnonzero(np.diff(pairs[0], prepend=-1))
        for a, partners in zip(pairs[0][first], np.split(pairs[1], first[1:])):
            own[every[starts[a]:ends[a]]] = True
            for b in partners:
                if group[a] != group[b]:
                    common = np.count_nonzero(own[every[starts[b]:ends[b]]])
                    if 100 * common >= percent * (sizes[a] + sizes[b] - common):
                        group[group == group[b]] = group[a]
                        yield a, b
            own[every[starts[a]:ends[a]]] = False

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows in _whole_lists(batches):
            found = np.array(list(links(rows)), np.int64).reshape(-1, 2)
            docs = rows["doc"].to_numpy()[found]
            yield pa.RecordBatch.from_arrays([pa.array(docs.min(1)), pa.array(docs.max(1))], ["a", "b"])
    return run


def _shingle_sets(size: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start, piece in slices(batch.column(1)):
                rows, hashes = shingles(piece, size)
                ends = np.searchsorted(rows, np.arange(len(piece) + 1)).astype(np.int32)
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).slice(start, len(piece)), pa.ListArray.from_arrays(pa.array(ends), signed(hashes))],
                    ["doc", "shingles"])
    return run


def _confirmed(percent: int):
    """Pairs whose full sets are as similar as asked, a million shingles or one pair at a time."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            counts = [pc.list_value_length(batch.column(k)).to_numpy() for k in (2, 3)]
            piece_of = np.cumsum(counts[0] + counts[1], dtype=np.int64) // 1_000_000
            starts = np.flatnonzero(np.diff(piece_of, prepend=-1))
            for start, end in zip(starts, [*starts[1:], len(piece_of)]):
                n = [c[start:end] for c in counts]
                # The pair's number stands before the hash, in as few bits as it needs.
                bits = np.uint64(int(end - start).bit_length())
                at = np.concatenate([np.repeat(np.arange(end - start, dtype=np.uint64), c) for c in n])
                values = [batch.column(k).slice(start, end - start).flatten().to_numpy() for k in (2, 3)]
                marked = np.sort((at << (np.uint64(64) - bits)) | (np.concatenate(values).view(np.uint64) >> bits))
                twice = marked[1:][marked[1:] == marked[:-1]] >> (np.uint64(64) - bits)
                common = np.bincount(twice.astype(np.int64), minlength=end - start)
                similar = 100 * common >= percent * (n[0] + n[1] - common)
                yield batch.slice(start, end - start).select(["a", "b"]).filter(pa.array(similar))
    return run


def _postings(classes: DataFrame, agree: int) -> DataFrame:
    """One row for each document and list that can hold a partner: entry, n (documents
    with that entry), list (the entry's block) and doc."""
    entries = classes.select("doc", F.posexplode("signature").alias("k", "value")).select(
        "doc", (F.shiftleft(F.col("k").cast("long"), 32) + F.col("value").cast("long")).alias("entry"))
    shared = entries.groupBy("entry").agg(F.count("*").alias("n")).where("n > 1")
    rarest = (entries.join(shared, "entry").groupBy("doc")
              .agg(F.sort_array(F.collect_list(F.struct("n", "entry"))).alias("entries"))
              .where(F.size("entries") >= agree)
              .select("doc", F.explode(F.slice("entries", F.lit(1), F.size("entries") - (agree - 1))).alias("e")))
    block = F.pmod(F.xxhash64("doc", "e.entry"), F.ceil(F.col("e.n") / BLOCK))
    return rarest.select("e.entry", "e.n", F.xxhash64("e.entry", block).alias("list"), "doc")


def _block_pairs(member: DataFrame) -> DataFrame:
    """Lists in which any two documents of different groups with a common entry meet.

    The largest group of an entry needs no comparison within itself, so its
    documents stand in blocks that only meet the blocks of all others."""
    sizes = (member.groupBy("entry", "group").agg(F.count("*").alias("n")).groupBy("entry")
             .agg(F.max(F.struct("n", "group")).alias("most"), F.sum("n").alias("n"))
             .select("entry", F.col("most.group").alias("main"), F.ceil(F.col("most.n") / BLOCK).alias("mains"),
                     F.ceil((F.col("n") - F.col("most.n")) / BLOCK).alias("others")).where("others > 0"))
    placed = (member.join(sizes, "entry").withColumn("in_main", F.col("group") == F.col("main"))
              .withColumn("block", F.pmod(F.xxhash64("doc"), F.when(F.col("in_main"), F.col("mains")).otherwise(F.col("others")))))
    key = lambda one, two: F.xxhash64("entry", one, two)
    others = F.sequence(F.lit(0).cast("long"), F.col("others") - 1)
    mains = F.sequence(F.lit(0).cast("long"), F.col("mains") - 1)
    # Two documents of one block of others meet beside the blocks of the largest group.
    lists = F.when(F.col("in_main"), F.transform(others, lambda o: key(o, -1 - F.col("block")))).otherwise(F.concat(
        F.transform(mains, lambda m: key(F.col("block"), -1 - m)),
        F.transform(F.filter(others, lambda o: o != F.col("block")),
                    lambda o: key(F.least(o, F.col("block")), F.greatest(o, F.col("block"))))))
    return placed.select(F.explode(lists).alias("list"), "doc", "group", F.shiftright(F.col("entry") + 2**31, 32).cast("int").alias("k"))


def group_near_copies(documents: DataFrame, key: str = "doc_id", text: str = "text", size: int = 5,
                      percent: int = 80) -> DataFrame:
    """Link documents whose sets of distinct shingles of ``size`` words (A-Z in
    lower case) have at least ``percent`` of their union in common, and return
    for each row the key (an integer), n_shingles, component_id (the smallest
    key that links lead to) and kept (is it this document?).

    A text with fewer words than ``size`` has them as one shingle. Null texts
    and texts without words have none and are linked with nothing. Rows that
    share a key have one result each; if their texts differ, the key links
    their groups. A null key is its own group if nothing else has its shingles,
    and is never the smallest. Other columns are not read."""
    spark = documents.sparkSession
    folder = run_dir(spark, "near_copies")
    agree = least_agreement(percent)
    last = F.lit(2**63 - 1)
    docs = documents.select(F.coalesce(F.col(key).cast("long"), last).alias("doc"), F.col(text).alias("text"))
    sets = settle(docs.mapInArrow(
        _signatures(size), "doc long, n_shingles long, sum1 long, sum2 long, signature array<int>, marks binary"),
        f"{folder}/sets")
    same_set = ["sum1", "sum2", "n_shingles"]
    speakers = (sets.where("n_shingles > 0").groupBy(*same_set).agg(F.min("doc").alias("speaker")))
    classes = sets.join(speakers.select(F.col("speaker").alias("doc"), *same_set), ["doc", *same_set], "left_semi")
    postings = settle(_postings(classes.dropDuplicates(["doc"]), agree), f"{folder}/postings")

    marks = sets.select("doc", "n_shingles", "marks").dropDuplicates(["doc"])
    tried = groups = full = None

    def pairs_of(member: DataFrame, path: str) -> DataFrame:
        found = (member.join(marks, "doc").select("list", "doc", "group", "asks", "n_shingles", "marks")
                 .repartition("list").sortWithinPartitions("list")
                 .mapInArrow(_proposals(agree, percent), "doc long, a long, b long, same long"))
        found = found if tried is None else found.join(tried, ["a", "b"], "left_anti")
        # Of those that agree as sets at the threshold do, or more, the smallest ids: so few steps lead to a group's smallest.
        agrees = F.least("same", F.lit(round(SIZE * percent / 100)))
        best = F.sort_array(F.collect_set(F.struct((-agrees).alias("rank"), "a", "b")))
        return settle(found.groupBy("doc").agg(F.slice(best, 1, PARTNERS).alias("best"))
                      .select(F.explode("best").alias("p")).select("p.a", "p.b").distinct(), path)

    def sets_of(ids: DataFrame, path: str) -> DataFrame:
        ids = ids.distinct()
        ids = F.broadcast(ids) if ids.count() <= BROADCAST_IDS else ids
        return settle(docs.join(ids, "doc", "left_semi").dropDuplicates(["doc"])
                      .mapInArrow(_shingle_sets(size), "doc long, shingles array<long>"), path)

    def confirmed(pairs: DataFrame, path: str) -> DataFrame:
        side = lambda name: full.select(F.col("doc").alias(name), F.col("shingles").alias(f"shingles_{name}"))
        return settle(pairs.join(side("a"), "a").join(side("b"), "b").select("a", "b", "shingles_a", "shingles_b")
                      .mapInArrow(_confirmed(percent), "a long, b long"), path)

    for turn in count(1):
        if groups is None:
            member = postings.select("list", "doc", F.col("doc").alias("group"), F.lit(True).alias("asks"))
        else:
            # Who joined a group may now find the best partner elsewhere; for all others nothing has changed.
            joined = new.select(F.explode(F.array("a", "b")).alias("id")).distinct().withColumn("joined", F.lit(True))
            state = groups.join(joined, "id", "left").withColumnRenamed("id", "doc")
            member = postings.join(state, "doc", "left").select(
                "list", "doc", F.coalesce("component", "doc").alias("group"), F.coalesce("joined", F.lit(False)).alias("asks"))
            open_lists = (member.groupBy("list").agg(F.min("group").alias("x"), F.max("group").alias("y"), F.max("asks").alias("asks"))
                          .where("x < y and asks").select("list"))
            member = member.join(open_lists, "list", "left_semi")
        proposed = pairs_of(member, f"{folder}/proposed{turn}")
        tried = proposed if tried is None else tried.unionByName(proposed)
        if full is None:
            full = sets_of(proposed.select(F.explode(F.array("a", "b")).alias("doc")), f"{folder}/full")
        new = confirmed(proposed, f"{folder}/links{turn}")
        if new.isEmpty():
            break
        groups = connect_more(groups, new, f"{folder}/groups{turn}")

    # A list that was whole has shown which of its documents have a likely partner at all.
    likely = full.select("doc", F.lit(True).alias("likely"))
    member = postings.join(likely, "doc", "left").where(F.col("likely") | (F.col("n") > BLOCK))
    if groups is not None:
        member = member.join(groups.withColumnRenamed("id", "doc"), "doc", "left")
    else:
        member = member.withColumn("component", F.col("doc"))
    member = member.select("entry", "doc", F.coalesce("component", "doc").alias("group"))
    posted = member.groupBy("doc").agg(F.bit_or(F.expr(f"shiftleft(1L, cast(shiftright(entry + {2**31}L, 32) AS int))")).alias("posted"))
    about = sets.select("doc", "n_shingles", "signature").dropDuplicates(["doc"]).join(posted, "doc")
    columns = [c.split()[0] for c in _OPEN.split(", ")]
    by_list = lambda rows: rows.repartition("list").sortWithinPartitions("list")
    unsettled = settle(by_list(_block_pairs(member).join(about, "doc").select(columns)).mapInArrow(_with_partner(agree, percent), _OPEN),
                       f"{folder}/unsettled")
    if not unsettled.isEmpty():
        full = sets_of(unsettled.select("doc"), f"{folder}/unsettled_full")
        new = settle(by_list(unsettled.join(full, "doc").select(*columns, "shingles")).mapInArrow(_joining(agree, percent), "a long, b long")
                     .distinct(), f"{folder}/last_links")
        if not new.isEmpty():
            groups = connect_more(groups, new, f"{folder}/groups")

    found = sets.join(speakers, same_set, "left").select("doc", "n_shingles", F.coalesce("speaker", "doc").alias("speaker"))
    if groups is not None:
        found = found.join(groups, found["speaker"] == groups["id"], "left")
    else:
        found = found.withColumn("component", F.col("speaker"))
    component = F.coalesce("component", "speaker")
    kind = documents.schema[key].dataType
    return found.select(F.nullif("doc", last).cast(kind).alias(key), "n_shingles",
                        F.nullif(component, last).cast(kind).alias("component_id"),
                        (F.col("doc") == component).alias("kept"))


"""Language-model scores from a probabilistic suffix tree over words.

The tree holds contexts of different lengths. Every sequence of words that
occurs ``min_count`` times or more is counted for it, however large the corpus
is. A context stays in the tree when its next-word distribution diverges enough
from that of its longest shorter suffix. A token is scored in the state of the
longest suffix of its history that the tree holds; words too rare there get
the mass that is left, dealt out as the shorter suffix would.

The root is the distribution over single words, with one added to each count
and one share for all unseen words.

The score of a text is a sum over its words and sequences, each with a value of
its own, so the model is one table of values. It grows with the corpus and is
joined, never sent out whole. Only sequences above a share of all tokens travel
to every task, which also keeps them out of the join, together with a bit table
of bounded size that tells most sequences without a value.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, functions as F
from pyspark.sql.pandas.types import to_arrow_type

from belegfluss.llm.storage import release, settle
from belegfluss.llm.words import Tally, Words, mix, signed, slices, split_words
from belegfluss.workspace import run_dir

#: Stands for the end of a text, counted as a token.
END = np.uint64(0x656E64)
_STEP = np.uint64(0xD6E8FEB86659FD93)
DISCOUNT = 0.5
#: Largest bit table, as a power of two: 32 MB.
SIEVE_BITS = 28
#: Tokens of the corpus for each part that is counted or looked up at once, and the fewest parts.
PART_TOKENS, LEAST_PARTS = 1 << 21, 64
#: Texts are split into words in parts of about this many bytes.
SPLIT_BYTES = 1 << 19
#: Texts are scored in this many turns, so that only a part of their sequences is on disk at once.
TURNS = 3
#: Sequences of a slice of texts are summed where more than this many fall into one of 65,536 slots.
CROWD = 40


@dataclass
class Tree:
    """The bounded part of the model: all but the values of rare sequences."""

    tokens: int              # training tokens
    distinct: int            # distinct training tokens
    depth: int               # words in the longest contexts
    parts: int               # parts that the table of values is dealt into
    keys: np.ndarray         # keys of frequent words and sequences, ascending
    base: np.ndarray         # what each adds to the score from word counts
    gains: np.ndarray        # what each adds to the score from contexts
    ranges: np.ndarray       # first of ``keys`` in each of so many equal ranges of values
    sieve: np.ndarray        # bits of the keys of all others

    def unseen(self) -> float:
        """log10 share at the root of a word that training didn't have."""
        return -float(np.log10(self.tokens + self.distinct + 1))


def find(keys: np.ndarray, wanted: np.ndarray) -> np.ndarray:
    """Position of each wanted value in ascending ``keys``, or -1."""
    if not len(keys):
        return np.full(len(wanted), -1)
    at = np.minimum(np.searchsorted(keys, wanted), len(keys) - 1)
    return np.where(keys[at] == wanted, at, -1)


def ranges_of(keys: np.ndarray) -> np.ndarray:
    """Position of the first of ascending ``keys`` in each of equal ranges of values, several for each key."""
    bits = len(keys).bit_length() + 2
    return np.searchsorted(keys, np.arange(1 << bits, dtype=np.uint64) << np.uint64(64 - bits))


def find_hashes(keys: np.ndarray, ranges: np.ndarray, wanted: np.ndarray) -> np.ndarray:
    """As ``find``, for keys that are spread evenly: few are in a range, so the search begins at its first."""
    if not len(keys):
        return np.full(len(wanted), -1)
    at = ranges[wanted >> np.uint64(65 - len(ranges).bit_length())]
    for _ in range(np.diff(ranges, append=len(keys)).max()):
        at += keys.take(at, mode="clip") < wanted
    at = np.minimum(at, len(keys) - 1)
    return np.where(keys[at] == wanted, at, -1)


def tokens_of(words: Words, n_rows: int) -> tuple[np.ndarray, np.ndarray]:
    """Tokens of all rows with each row's end token, and the row of each."""
    tokens = np.insert(words.hashes, words.first[1:], END)
    return tokens, np.insert(words.rows, words.first[1:], np.arange(n_rows))


def tokens_in(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Tokens of all texts and the row of each. Splitting takes many times a text's
    own size in memory, so it works on a part of the texts at a time."""
    found = [(start, *tokens_of(split_words(part, lower=True), len(part))) for start, part in slices(texts, SPLIT_BYTES)]
    return np.concatenate([tokens for _, tokens, _ in found]), np.concatenate([start + rows for start, _, rows in found])


def join_keys(prefix: np.ndarray, suffix: np.ndarray) -> np.ndarray:
    """Key of each sequence, from the keys of its parts without the last and without the first token."""
    return mix(prefix * _STEP + suffix)


def sequence_keys(tokens: np.ndarray, size: int) -> np.ndarray:
    """Key of the ``size`` tokens from each token on."""
    for _ in range(size - 1):
        tokens = join_keys(tokens[:-1], tokens[1:])
    return tokens


def inside(rows: np.ndarray, size: int) -> np.ndarray:
    """Tokens from which on ``size`` tokens are in one row."""
    return np.flatnonzero(rows[:max(0, len(rows) - size + 1)] == rows[size - 1:])


def _sieve(keys: DataFrame, tokens: int, path: str) -> np.ndarray:
    """A bit for each value of the column ``key``; other keys may share it.
    There are about as many bits as ``tokens``, up to a bound. They go through a
    table at ``path``, so that what was shuffled for them is deleted at once."""
    bits = min(SIEVE_BITS, max(16, tokens.bit_length()))
    found = (keys.select(F.shiftright(F.col("key").bitwiseAND((1 << bits) - 1), 6).cast("int").alias("at"),
                         F.expr("shiftleft(1L, cast(key & 63 AS int))").alias("bit"))
             .groupBy("at").agg(F.bit_or("bit").alias("bits")))
    rows = settle(found, path).toArrow()
    release(keys.sparkSession, path)
    sieve = np.zeros(1 << (bits - 6), np.uint64)
    sieve[rows["at"].to_numpy()] = rows["bits"].to_numpy().view(np.uint64)
    return sieve


def _sifted(sieve: np.ndarray, keys: np.ndarray) -> np.ndarray:
    return (sieve[(keys >> np.uint64(6)) & np.uint64(len(sieve) - 1)] >> (keys & np.uint64(63))) & np.uint64(1) == 1


def _order(keys: np.ndarray) -> np.ndarray:
    """Order of keys by their 24 highest bits. Short integers are sorted digit by digit, much faster than whole keys."""
    low = np.argsort((keys >> np.uint64(40)).astype(np.uint8), kind="stable")
    return low[np.argsort((keys >> np.uint64(48)).astype(np.uint16)[low], kind="stable")]


def _dealt(keys: np.ndarray, parts: int) -> list[tuple[int, slice]]:
    """Parts of keys, by their 24 highest bits, in whose order they are."""
    part = (keys >> np.uint64(40)) * np.uint64(parts) >> np.uint64(24)
    edges = np.searchsorted(part, np.arange(parts + 1, dtype=np.uint64))
    return [(p, slice(edges[p], edges[p + 1])) for p in np.flatnonzero(np.diff(edges)).tolist()]


def _numbers(column: pa.ChunkedArray, kind: type) -> np.ndarray:
    return np.frombuffer(b"".join(column.to_pylist()), kind)


def _by_part(rows: DataFrame, part: Column, parts: int, merge: Callable[[pa.Table], pa.Table], schema: str) -> DataFrame:
    """What ``merge`` makes of the rows of each part, numbered from 0. A part is a partition of its own,
    so Spark need not sort its rows, which would take much memory and time."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        if held := [batch for batch in batches if batch.num_rows]:
            yield from merge(pa.Table.from_batches(held)).to_batches()

    return rows.repartitionById(parts, part).mapInArrow(run, schema)


def _tallied(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Keys in the order of their highest bits, a position of each and its count. Frequent keys
    are there once; the others, most of which occur once, as often as they occur, which saves sorting them."""
    slot = (keys & np.uint64(0xFFFF)).view(np.int64)
    often = np.bincount(slot, minlength=1 << 16)[slot] > CROWD
    several, one = np.flatnonzero(often), np.flatnonzero(~often)
    _, first, n = np.unique(keys[several], return_index=True, return_counts=True)
    at, n = np.concatenate([several[first], one]), np.concatenate([n, np.ones(len(one), np.int64)])
    order = _order(keys[at])
    at = at[order]
    return keys[at], at, n[order]


def _count(texts: DataFrame, text: str, size: int, parts: int, shared: Broadcast, min_count: int) -> DataFrame:
    """Sequences of ``size`` tokens that occur ``min_count`` times: key, n, and
    the keys of their parts without the last and the first token (prefix,
    suffix). ``shared`` is a bit table of the parts that are frequent enough themselves."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for _, piece in slices(batch.column(0)):
                tokens, rows = tokens_in(piece)
                shorter = sequence_keys(tokens, size - 1)
                may = _sifted(shared.value, shorter)
                at = inside(rows, size)
                at = at[may[at] & may[at + 1]]
                keys, first, n = _tallied(join_keys(shorter[at], shorter[at + 1]))
                at, dealt = at[first], _dealt(keys, parts)
                cut = lambda x: pa.array([x[s].tobytes() for _, s in dealt], pa.binary())
                yield pa.RecordBatch.from_arrays([pa.array([p for p, _ in dealt], pa.int32()), cut(shorter[at]), cut(shorter[at + 1]),
                                                  cut(n.astype(np.int64))], ["part", "prefix", "suffix", "n"])

    def merge(pieces: pa.Table) -> pa.Table:
        prefix, suffix, n = _numbers(pieces["prefix"], np.uint64), _numbers(pieces["suffix"], np.uint64), _numbers(pieces["n"], np.int64)
        keys = join_keys(prefix, suffix)
        # Most keys are too rare. Sums over slots that few keys share rule them out before the rest are sorted.
        slots = 1 << len(keys).bit_length()
        slot = (keys & np.uint64(slots - 1)).view(np.int64)
        may = np.bincount(slot, n, slots)[slot] >= min_count
        keys, prefix, suffix, n = keys[may], prefix[may], suffix[may], n[may]
        keys, first, at = np.unique(keys, return_index=True, return_inverse=True)
        n = np.bincount(at, n, len(keys)).astype(np.int64)
        often = n >= min_count
        first = first[often]
        return pa.table({"key": signed(keys[often]), "prefix": signed(prefix[first]), "suffix": signed(suffix[first]), "n": n[often]})

    pieces = texts.select(text).mapInArrow(run, "part int, prefix binary, suffix binary, n binary")
    return _by_part(pieces, F.col("part"), parts, merge, "key long, prefix long, suffix long, n long")


def _count_words(texts: DataFrame, text: str) -> DataFrame:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tally = Tally(lambda k, n: pa.RecordBatch.from_arrays([signed(k), pa.array(n)], ["key", "n"]))
        for batch in batches:
            for _, piece in slices(batch.column(0)):
                yield from tally.add(tokens_in(piece)[0])
        yield from tally.rest()

    return texts.select(text).mapInArrow(run, "key long, n long").groupBy("key").agg(F.sum("n").alias("n"))


def _contexts(rows: DataFrame, shorter: DataFrame, min_divergence: float) -> DataFrame:
    """Contexts whose next words differ enough from what their longest shorter suffix
    foretells: key, n and factor, log10 of what a word not listed there gets of its share under that suffix.

    The sums over next words combine inside the tasks, so a context with very many stays small."""
    mass = F.col("n") - DISCOUNT
    sums = rows.groupBy(F.col("prefix").alias("key")).agg(
        F.sum(mass).alias("p"), F.sum("q").alias("q"), F.sum(mass * F.log2(mass / F.col("q"))).alias("bits"))
    left = lambda share: F.greatest(1 - share, F.lit(1e-9))
    found = sums.join(shorter.select("key", "n"), "key").withColumns(
        {"left": left(F.col("p") / F.col("n")), "lower_left": left(F.col("q")),
         "bits": (F.col("bits") - F.col("p") * F.log2("n")) / F.col("n")})
    odds = F.col("left") / F.col("lower_left")
    return (found.where(F.col("bits") + F.col("left") * F.log2(odds) >= min_divergence)
            .select("key", "n", F.log10(odds).cast("float").alias("factor")))


def _sequences(rows: DataFrame, contexts: DataFrame) -> DataFrame:
    """One row for each sequence: key, n, root and ``gain``, log10 of its last word's
    share over that at the root; and ``more``, what the sequence adds to the gain under
    the shorter suffix and the context's factor, or null if the tree doesn't hold the context."""
    held = contexts.select(F.col("key").alias("prefix"), F.col("n").alias("of"), "factor")
    gain = F.log10((F.col("n") - DISCOUNT) / F.col("of")) - F.col("root")
    return rows.join(held, "prefix", "left").select(
        "key", "n", "root", F.coalesce(gain, "lower").cast("float").alias("gain"), (gain - F.col("lower") - F.col("factor")).cast("float").alias("more"))


def learn(texts: DataFrame, text: str = "text", depth: int = 2, min_share: float = 1e-6,
          min_divergence: float = 0.01, min_count: int = 2) -> tuple[Tree, DataFrame]:
    """Learn a tree with contexts of up to ``depth`` words from the column
    ``text``, from all sequences that occur ``min_count`` times. Returns its
    bounded part and the table of all other values (key, n, base, gain), in which a key
    can have several rows that add up. Nulls are empty texts; no rows give a tree without
    contexts. ``min_divergence`` is in bits a token. ``min_share`` is the share of
    all tokens from which a sequence is in the bounded part; scores don't depend on it."""
    spark = texts.sparkSession
    folder = run_dir(spark, "suffix_tree")
    vocabulary = settle(_count_words(texts, text), f"{folder}/1")
    total = vocabulary.agg(F.sum("n"), F.count("*")).first()
    tokens, distinct = total[0] or 0, total[1]
    parts = max(LEAST_PARTS, tokens // PART_TOKENS)
    none = F.lit(0).cast("float")
    values = vocabulary.select("key", "n", F.log10(F.col("n") + 1).alias("base"), none.alias("gain"))
    root = F.log10((F.col("n") + 1) / F.lit(float(tokens + distinct + 1))).cast("float")
    shorter = vocabulary.select("key", "n", root.alias("root"), none.alias("gain"))
    for size in range(2, depth + 2):
        shared = spark.sparkContext.broadcast(_sieve(shorter.where(F.col("n") >= min_count), tokens, f"{folder}/bits{size}"))
        counted = settle(_count(texts, text, size, parts, shared, min_count), f"{folder}/counted{size}")
        shared.destroy()
        lasts = shorter.select(F.col("key").alias("suffix"), "root", F.col("gain").alias("lower"))
        rows = counted.join(lasts, "suffix").withColumn("q", F.pow(F.lit(10.0), F.col("root") + F.col("lower")))
        contexts = settle(_contexts(rows, shorter, min_divergence), f"{folder}/contexts{size}")
        sequences = _sequences(rows, contexts)
        if size > depth:  # no longer ones build on these, so only what they add is of use
            sequences = sequences.where("more IS NOT NULL").select("key", "n", "more")
        shorter = settle(sequences, f"{folder}/{size}")
        release(spark, f"{folder}/counted{size}")
        base = F.lit(0.0).alias("base")
        values = (values.unionByName(shorter.where("more IS NOT NULL").select("key", "n", base, F.col("more").alias("gain")))
                  .unionByName(contexts.select("key", "n", base, F.col("factor").alias("gain"))))
    often = F.col("n") >= min_share * tokens
    keys, base, gains = _summed(values.where(often).toArrow())
    return Tree(tokens, distinct, depth, parts, keys, base, gains, ranges_of(keys), _sieve(values.where(~often), tokens, f"{folder}/bits")), values.where(~often)


def _summed(values: pa.Table) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Ascending keys with the sums of their values."""
    keys, at = np.unique(values["key"].to_numpy().view(np.uint64), return_inverse=True)
    return keys, *[np.bincount(at, values[c].to_numpy(), len(keys)) for c in ("base", "gain")]


def score(documents: DataFrame, tree: Tree, values: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Score whole texts: one row for each value of ``key`` with n_tokens,
    n_known (tokens seen in training), base_score (log10 probability from word
    counts alone) and score (log10 probability from the tree).

    A null text counts as empty and has its end token only. Rows that share a
    key are scored together. Other columns are not read."""
    shared = documents.sparkSession.sparkContext.broadcast(tree)
    kind, id_type = documents.schema[key].dataType.simpleString(), to_arrow_type(documents.schema[key].dataType)
    sums = ["n_tokens", "n_known", "base", "gain"]

    def added(rows: np.ndarray, at: np.ndarray, base: np.ndarray, gains: np.ndarray, n_rows: int) -> list[np.ndarray]:
        """Known tokens, base and gain of each row, from the values at ``at``. Only words have a base."""
        return [np.bincount(rows, x, n_rows) for x in (base[at] > 0, base[at], gains[at])]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tree = shared.value
        for batch in batches:
            for start, piece in slices(batch.column(1)):
                ids = batch.column(0).slice(start, len(piece))
                tokens, rows = tokens_in(piece)
                direct, rest = np.zeros((4, len(piece))), []
                direct[0] = np.bincount(rows, minlength=len(piece))
                for size in range(1, tree.depth + 2):
                    at = inside(rows, size)
                    keys, of = sequence_keys(tokens, size)[at], rows[at]
                    at = find_hashes(tree.keys, tree.ranges, keys)
                    seen = at >= 0
                    direct[1:] += added(of[seen], at[seen], tree.base, tree.gains, len(piece))
                    may = np.flatnonzero(~seen)
                    may = may[_sifted(tree.sieve, keys[may])]
                    rest.append((keys[may], of[may]))
                keys, of = (np.concatenate(x) for x in zip(*rest))
                order = _order(keys)
                keys, of = keys[order], of[order]
                # What is known here goes with the first token's part, which spreads it.
                out = [(int(mix(tokens[:1] + np.uint64(len(tokens)))[0] % np.uint64(tree.parts)), b"", b"", ids, direct.T.tobytes())]
                for part, s in _dealt(keys, tree.parts):
                    has = np.zeros(len(piece), bool)
                    has[of[s]] = True
                    own, local = np.flatnonzero(has), np.cumsum(has, dtype=np.int32) - np.int32(1)
                    out.append((part, keys[s].tobytes(), local[of[s]].tobytes(), ids.take(pa.array(own)), bytes(32 * len(own))))
                part, wanted, local, owners, known = zip(*out)
                lists = pa.ListArray.from_arrays(pa.array(np.cumsum([0, *map(len, owners)]), pa.int32()), pa.concat_arrays(owners))
                yield pa.RecordBatch.from_arrays([pa.array(part, pa.int32()), pa.array(wanted, pa.binary()), pa.array(local, pa.binary()), lists,
                                                  pa.array(known, pa.binary())], ["part", "wanted", "local", "ids", "known"])

    parts = tree.parts  # the tree itself must not go out with each task

    def pack(values: pa.Table) -> pa.Table:
        columns = dict(zip(("keys", "base", "gains"), _summed(values)))
        part, at = zip(*_dealt(columns["keys"], parts))
        return pa.table({"part": pa.array(part, pa.int32())} | {c: pa.array([x[s].tobytes() for s in at], pa.binary()) for c, x in columns.items()})

    def look_up(pieces: pa.Table, values: pa.Table) -> pa.Table:
        if not pieces.num_rows:
            return pa.table({"id": pa.array([], id_type)} | {c: np.zeros(0) for c in sums})
        keys, base, gains = (_numbers(values[c], kind) for c, kind in (("keys", np.uint64), ("base", float), ("gains", float)))
        ids = pieces["ids"].combine_chunks()
        n_ids = ids.value_lengths().to_numpy()
        n_wanted = np.array([len(x) // 8 for x in pieces["wanted"].to_pylist()])
        at = find(keys, _numbers(pieces["wanted"], np.uint64))
        rows = _numbers(pieces["local"], np.int32) + np.repeat(np.cumsum(n_ids) - n_ids, n_wanted)
        known = _numbers(pieces["known"], float).reshape(-1, 4).T.copy()
        known[1:] += added(rows[at >= 0], at[at >= 0], base, gains, len(known[0]))
        return pa.table({"id": ids.flatten()} | dict(zip(sums, known)))

    part = F.shiftright(F.shiftrightunsigned("key", 40) * parts, 24).cast("int")
    folder, turn = run_dir(documents.sparkSession, "scores"), F.pmod(F.xxhash64(key), F.lit(TURNS))
    # Every turn reads the values, so they are summed and put in order once.
    packed = _by_part(values.select("key", "base", "gain"), part, parts, pack, "part int, keys binary, base binary, gains binary")
    by_part = settle(packed, f"{folder}/values").groupBy("part")

    def sums_of(texts: DataFrame) -> DataFrame:
        return (texts.select(key, text).mapInArrow(run, f"part int, wanted binary, local binary, ids array<{kind}>, known binary")
                .groupBy("part").cogroup(by_part).applyInArrow(look_up, f"id {kind}, " + ", ".join(f"{c} double" for c in sums))
                .groupBy("id").agg(*[F.sum(c).alias(c) for c in sums]))

    found = [settle(sums_of(documents.where(turn == k)), f"{folder}/{k}") for k in range(TURNS)]
    base = F.col("base") + F.col("n_tokens") * tree.unseen()
    return reduce(DataFrame.unionByName, found).select(
        F.col("id").alias(key), *[F.col(c).cast("long").alias(c) for c in sums[:2]],
        base.alias("base_score"), (base + F.col("gain")).alias("score"))

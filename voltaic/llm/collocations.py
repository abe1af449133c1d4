"""Word sequences that occur together more often than their parts would.

Each task counts the windows of words that start at every word in a HAT-trie: a shallow trie over
word ids whose leaves are hash tables, each burst into a deeper node when it grows. A phrase occurs
as often as windows start with it, so one entry a position counts phrases of every length. When
the trie is full, whole subtrees leave it as sorted runs, which Spark merges by ranges of phrases.

A first pass counts words and pairs. A second one counts longer phrases, but only where every pair
inside is frequent, as no other phrase can be.
"""

from __future__ import annotations

from itertools import chain, repeat
from operator import add

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from voltaic.llm.tables import shuffle_partitions, stored
from voltaic.session import table

LONGEST = 4
# Upper-case letters become lower-case ones; every character that ends a piece becomes a full stop.
BREAKS = b".,;:!?\n\x0b\x0c\r"
FOLDED = bytes.maketrans(b"ABCDEFGHIJKLMNOPQRSTUVWXYZ" + BREAKS, b"abcdefghijklmnopqrstuvwxyz" + b"." * len(BREAKS))
CHUNK = 4 << 20  # bytes of text split into words at a time
BURST = 4096  # entries of a hash table before it becomes a node
ENTRIES = 1_000_000  # windows or words that a task holds
# Frequent pairs are marked in a bitmap of this fixed size. Two pairs may share a bit: then a phrase is counted in vain, never missed.
BITMAP_BITS = 27

RUNS = "lang string, words int, phrase string, n long"


class Ids(dict):
    """Numbers words from 1 in the order they are first seen; 0 is the end of a piece."""

    def __init__(self):
        super().__init__({b".": 0})

    def __missing__(self, word: bytes) -> int:
        self[word] = number = len(self)
        return number


class Branch(dict):
    """An inner node of the trie: word id -> Branch or hash table."""


class HatTrie:
    """Counts windows of `width` word ids. Tables are keyed by the ids that the path to them leaves over."""

    def __init__(self, width: int):
        self.width, self.root, self.sizes = width, Branch(), {}

    def __len__(self) -> int:
        return sum(self.sizes.values())

    def add(self, windows: np.ndarray, counts: list[int]) -> None:
        """Add distinct windows in ascending order, each with its count."""
        self._add(self.root, windows, counts, self.sizes)

    def _add(self, parent: Branch, windows: np.ndarray, counts: list[int], sizes: dict | None = None) -> int:
        rests = _packed(windows[:, 1:])
        edges = [0, *(np.flatnonzero(np.diff(windows[:, 0])) + 1).tolist(), len(windows)]
        total = 0
        for word, start, end in zip(windows[edges[:-1], 0].tolist(), edges, edges[1:]):
            node = parent.get(word)
            if type(node) is Branch:
                new = self._add(node, windows[start:end, 1:], counts[start:end])
            else:
                if node is None:
                    node = parent[word] = {}
                new, own = -len(node), rests[start:end]
                node.update(zip(own, map(add, map(node.get, own, repeat(0)), counts[start:end])))
                new += len(node)
                if len(node) > BURST and windows.shape[1] > 2:
                    parent[word] = Branch()
                    inner = np.frombuffer(b"".join(node), np.uint32).reshape(len(node), -1)
                    order = np.lexsort(inner.T[::-1])
                    self._add(parent[word], inner[order], np.array(list(node.values()))[order].tolist())
            total += new
            if sizes is not None:
                sizes[word] = sizes.get(word, 0) + new
        return total

    def take(self, share: float = 1.0) -> tuple[np.ndarray, np.ndarray]:
        """Remove the largest subtrees until `share` of the entries is out; their windows and counts."""
        found, out, wanted = [], 0, len(self) * share

        def walk(node, path):
            if type(node) is Branch:
                for word, child in node.items():
                    walk(child, (*path, word))
            else:
                found.append((path, node))

        for first in sorted(self.sizes, key=self.sizes.get, reverse=True):
            if out >= wanted:
                break
            out += self.sizes.pop(first)
            walk(self.root.pop(first), (first,))
        windows, at = np.zeros((out, self.width), np.uint32), 0
        counts = np.fromiter(chain.from_iterable(node.values() for _, node in found), np.int64, out)
        for path, node in found:
            windows[at:at + len(node), :len(path)] = path
            windows[at:at + len(node), len(path):] = np.frombuffer(b"".join(node), np.uint32).reshape(len(node), -1)
            at += len(node)
        return windows, counts


def _packed(ids: np.ndarray) -> list[bytes]:
    """The rows of a table of word ids as bytes."""
    return np.ascontiguousarray(ids).view(f"V{4 * ids.shape[1]}")[:, 0].tolist()


def _chunks(text: str):
    """A text as folded bytes, cut at ends of pieces so that few words are in memory at once."""
    folded = text.encode().translate(FOLDED)
    start = 0
    while start < len(folded):
        end = folded.find(b".", start + CHUNK)
        end = len(folded) if end < 0 else end
        yield folded[start:end]
        start = end


def _windows(ids: np.ndarray, width: int) -> np.ndarray:
    """The window of up to `width` words that starts at each word, 0 after the end of its piece."""
    padded = np.concatenate([ids, np.zeros(width, np.uint32)])
    windows = np.zeros((len(ids), width), np.uint32)
    inside = np.ones(len(ids), bool)
    for i in range(width):
        word = padded[i:i + len(ids)]
        inside &= word > 0
        windows[:, i] = np.where(inside, word, 0)
    return windows[windows[:, 0] > 0]


def _prefixes(windows: np.ndarray, counts: np.ndarray, vocabulary: pa.Array, lang: str, shortest: int):
    """Rows of `RUNS` for every phrase of `shortest` words or more that these windows start with."""
    order = np.lexsort(windows.T[::-1])
    windows, counts = windows[order], counts[order]
    for words in range(shortest, windows.shape[1] + 1):
        held = windows[:, words - 1] > 0
        part, n = windows[held, :words], counts[held]
        if not len(part):
            continue
        starts = np.flatnonzero(np.concatenate([[True], (part[1:] != part[:-1]).any(axis=1)]))
        columns = [vocabulary.take(pa.array(part[starts, i])) for i in range(words)]
        phrases = pc.binary_join_element_wise(*columns, pa.scalar(b" ", pa.large_binary())).cast(pa.large_string()).cast(pa.string())
        totals = np.add.reduceat(n, starts)
        run = pa.RecordBatch.from_arrays(
            [pa.array([lang] * len(starts), pa.string()), pa.array(np.full(len(starts), words, np.int32)), phrases, pa.array(totals)],
            ["lang", "words", "phrase", "n"])
        yield run.sort_by("phrase")


def _hashes(words: list[bytes]) -> np.ndarray:
    import xxhash

    return np.array([xxhash.xxh3_64_intdigest(w) for w in words], np.uint64)


def _bits(lang: np.uint64, first: np.ndarray, second: np.ndarray) -> np.ndarray:
    """The place of each pair of hashed words in the bitmap."""
    with np.errstate(over="ignore"):
        mixed = (first * np.uint64(0x9E3779B97F4A7C15) ^ second) * np.uint64(0xC2B2AE3D27D4EB4F) + lang
        return (mixed ^ mixed >> np.uint64(29)) * np.uint64(0x9E3779B97F4A7C15) >> np.uint64(64 - BITMAP_BITS)


class _Counter:
    """One language's word ids and trie in a task."""

    def __init__(self, lang: str, width: int, frequent: np.ndarray | None):
        self.lang, self.width, self.frequent = lang, width, frequent
        self.shortest = 1 if frequent is None else 3
        self.held, self.size = [], 0
        self.restart()

    def restart(self):
        self.ids, self.trie, self.hashes = Ids(), HatTrie(self.width), np.zeros(0, np.uint64)

    def read(self, text: str):
        """Hold back `text` until there is enough to count; yields after each count."""
        for part in _chunks(text):
            self.held.append(part)
            self.size += len(part)
            if self.size >= CHUNK:
                self.count()
                yield

    def count(self) -> None:
        data = b" . ".join(self.held).replace(b".", b" . ")
        self.held, self.size = [], 0
        windows = _windows(np.array(list(map(self.ids.__getitem__, data.split())), np.uint32), self.width)
        if self.frequent is not None:
            windows = self._promising(windows)
        if len(windows):
            self.trie.add(*self._distinct(windows))

    def _promising(self, windows: np.ndarray) -> np.ndarray:
        """Windows cut where a pair is rare, if three words or more are left."""
        self.hashes = np.concatenate([self.hashes, _hashes(list(self.ids)[len(self.hashes):])])
        lang = _hashes([self.lang.encode()])[0]
        windows = windows[windows[:, 2] > 0]
        for i in range(1, self.width):
            places = _bits(lang, self.hashes[windows[:, i - 1]], self.hashes[windows[:, i]])
            common = (self.frequent[places >> np.uint64(3)] >> (places & np.uint64(7)).astype(np.uint8) & 1).astype(bool)
            if i < 3:
                windows = windows[common]
            else:
                windows[~common, i:] = 0
        return windows

    def _distinct(self, windows: np.ndarray) -> tuple[np.ndarray, list[int]]:
        """Each different window once, in ascending order, with its count."""
        high, low = np.uint64(32), np.uint64(0xFFFFFFFF)
        pairs = [windows[:, i].astype(np.uint64) << high | windows[:, i + 1] for i in range(0, self.width, 2)]
        if len(pairs) > 1:
            (firsts, left), (lasts, right) = [np.unique(p, return_inverse=True) for p in pairs]
            both, counts = np.unique(left.astype(np.uint64) << high | right.astype(np.uint64), return_counts=True)
            pairs = [firsts[both >> high], lasts[both & low]]
        else:
            pairs[0], counts = np.unique(pairs[0], return_counts=True)
        return np.stack([half for p in pairs for half in (p >> high, p & low)], axis=1).astype(np.uint32), counts.tolist()

    def spill(self, share: float = 1.0):
        if len(self.trie):
            yield from _prefixes(*self.trie.take(share), pa.array(list(self.ids), pa.large_binary()), self.lang, self.shortest)
        if share == 1.0:
            self.restart()


def _count_task(width: int, frequent=None):
    def run(batches):
        counters: dict[str, _Counter] = {}
        marked = None if frequent is None else np.frombuffer(frequent.value, np.uint8)

        def relieved():
            for counter in counters.values():
                if len(counter.ids) > ENTRIES:
                    yield from counter.spill()
            while sum(len(c.trie) for c in counters.values()) > ENTRIES:
                yield from max(counters.values(), key=lambda c: len(c.trie)).spill(0.5)

        for batch in batches:
            for lang, text in zip(batch.column("lang").to_pylist(), batch.column("text")):
                counter = counters.get(lang) or counters.setdefault(lang, _Counter(lang, width, marked))
                for _ in counter.read(text.as_py()):
                    yield from relieved()
            if sum(c.size for c in counters.values()) > 8 * CHUNK:  # many languages
                for counter in counters.values():
                    counter.count()
                yield from relieved()
        for counter in counters.values():
            counter.count()
            yield from counter.spill()

    return run


def _merged(runs: DataFrame) -> DataFrame:
    """Add up the runs by ranges of phrases; a frequent first word spreads over several ranges."""
    dealt = runs.repartitionByRange(shuffle_partitions(runs), "lang", "phrase")
    return dealt.groupBy("lang", "phrase", "words").agg(F.sum("n").alias("a"))


def _pair_bitmap(pairs: DataFrame):
    """Mark each pair in a bitmap of 2 ** `BITMAP_BITS` bits, whatever their number, and broadcast it."""

    def places(batches):
        for batch in batches:
            first, second = zip(*[p.encode().split(b" ") for p in batch.column("phrase").to_pylist()]) if len(batch) else ((), ())
            yield pa.RecordBatch.from_arrays([pa.array(_bits(_hashes([g.encode() for g in batch.column("lang").to_pylist()]), _hashes(list(first)), _hashes(list(second))).astype(np.int64))], ["place"])

    block = 32768  # bits in each row that the aggregate builds
    found = pairs.select("lang", "phrase").mapInArrow(places, "place long").groupBy(F.floor(F.col("place") / block).alias("block")).agg(
        F.bitmap_construct_agg(F.col("place") % block).alias("bits"))
    marked = np.zeros((1 << BITMAP_BITS) // 8, np.uint8)
    for row in found.toLocalIterator():  # 16 MB at most
        bits = np.frombuffer(bytes(row["bits"]), np.uint8)
        marked[row["block"] * block // 8:][:len(bits)] = bits
    return pairs.sparkSession.sparkContext.broadcast(marked.tobytes())


def phrase_counts(docs: DataFrame, least: int = 30) -> tuple[DataFrame, DataFrame]:
    """Exact counts of all phrases of up to four words that occur `least` times or more in a language.

    Returns (lang, phrase, words, a) and the number of words per language (lang, n). Texts are split
    into pieces at line ends and `.,;:!?`; letters A to Z count as a to z. A null lang is `und`.
    """
    texts = docs.select(F.coalesce("lang", F.lit("und")).alias("lang"), "text").where(F.col("text") != "")
    short = stored(texts.mapInArrow(_count_task(2), RUNS), "phrase-runs")
    totals = short.where(F.col("words") == 1).groupBy("lang").agg(F.sum("n").alias("n"))
    frequent = stored(_merged(short).where(F.col("a") >= least), "phrases")
    pairs = _pair_bitmap(frequent.where(F.col("words") == 2))
    long = stored(texts.mapInArrow(_count_task(LONGEST, pairs), RUNS), "phrase-runs")
    return frequent.unionByName(stored(_merged(long).where(F.col("a") >= least), "phrases")), totals


def collocations(docs: DataFrame, least: int = 30, top: int = 2000) -> DataFrame:
    """The `top` phrases of two to four words per language that stick together best.

    A phrase is cut where its parts, counted l and r times, explain it best: its score is two million
    times its count a, divided by l + r. Phrases that mostly (80 %) occur inside one longer phrase
    are left out. Ties go to the more frequent phrase, then by byte order. Empty tables give no rows.
    """
    counts, totals = phrase_counts(docs, least)
    exact = lambda c: F.col(c).cast("decimal(20,0)")
    phrases = counts.where(F.col("words") > 1)
    cut = phrases.withColumn("cut", F.explode(F.sequence(F.lit(1), F.col("words") - 1)))
    halves = cut.select("*", F.expr("substring_index(phrase, ' ', cut)").alias("_left"), F.expr("substring_index(phrase, ' ', cut - words)").alias("_right"))
    part = lambda name, n: counts.select(F.col("lang"), F.col("phrase").alias(name), F.col("a").alias(n))
    scored = halves.join(part("_left", "l"), ["lang", "_left"]).join(part("_right", "r"), ["lang", "_right"]).withColumn(
        "score", F.expr("cast(2000000 * cast(a as decimal(20,0)) div (cast(l as decimal(20,0)) + r) as long)"))
    best = scored.groupBy("lang", "phrase", "a").agg(F.min(F.struct("score", "cut", "l", "r")).alias("_b"))

    inner = F.expr("""flatten(transform(sequence(2, words - 1), size -> transform(sequence(1, words - size + 1),
        start -> array_join(slice(split(phrase, ' '), start, size), ' '))))""")
    around = phrases.where(F.col("words") > 2).select("lang", F.explode(inner).alias("phrase"), "a").groupBy("lang", "phrase").agg(F.max("a").alias("_around"))
    alone = best.join(around, ["lang", "phrase"], "left").where(F.col("_around").isNull() | (100 * exact("_around") < 80 * exact("a")))

    order = Window.partitionBy("lang").orderBy(F.desc("_b.score"), F.desc("a"), "phrase")
    ranked = alone.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= top)
    return ranked.join(totals, "lang").select("lang", F.col("rank").cast("long"), "phrase", "a", "_b.l", "_b.r", "n", "_b.score")


def frequent_phrases(spark, tables_dir: str) -> DataFrame:
    """The best 2,000 collocations of each language in `documents`."""
    return collocations(table(spark, tables_dir, "documents"))

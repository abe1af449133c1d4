"""Near-duplicate documents by the Jaccard similarity of their word n-grams.

Documents with equal n-gram sets count once. The rest are banded by set size, as similar sets
have similar sizes, and each band is cut into cells. Cells of near bands meet in tiles, where
hashed bitmaps bound the overlap of each pair from above; only pairs that pass are intersected
exactly. Documents without any such partner drop out before their n-grams are moved at all.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from voltaic.llm import tokens
from voltaic.llm.tables import stored
from voltaic.session import table

#: A cell holds at most about so many sets, and so many bytes of n-grams.
CELL_SETS = 4096
CELL_BYTES = 16 << 20
CHUNK = 512


def _mix(h: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit numbers (a multiply-and-shift finaliser)."""
    h = (h ^ (h >> np.uint64(33))) * np.uint64(0xFF51AFD7ED558CCD)
    h = (h ^ (h >> np.uint64(33))) * np.uint64(0xC4CEB9FE1A85EC53)
    return h ^ (h >> np.uint64(33))


def ngram_sets(texts: pa.Array, n: int) -> tuple[np.ndarray, np.ndarray]:
    """Distinct hashed n-grams of each text, sorted within it, and their number per text.

    Words are runs of anything but ASCII white space, A-Z in lower case. A text with fewer than
    `n` words has one n-gram, all its words; one without words has none.
    """
    import xxhash

    split = pc.ascii_split_whitespace(pc.ascii_lower(texts.fill_null("")))
    flat = split.flatten()
    full = pc.greater(pc.binary_length(flat), 0).to_numpy(zero_copy_only=False)
    text = np.repeat(np.arange(len(texts)), pc.list_value_length(split).to_numpy(zero_copy_only=False))[full]
    coded = flat.filter(pa.array(full)).dictionary_encode()
    named = np.array([xxhash.xxh3_64_intdigest(w) for w in coded.dictionary.cast(pa.binary()).to_pylist()], np.uint64)
    word = named[coded.indices.to_numpy(zero_copy_only=False)]
    words = np.bincount(text, minlength=len(texts))
    first = np.cumsum(words) - words
    # An n-gram's hash adds up its words' hashes, each turned by its place.
    gram = np.zeros(len(word), np.uint64)
    place = np.arange(len(word)) - first[text]
    for i in range(n):
        inside = np.flatnonzero(place + i < words[text])
        gram[inside] += _mix(word[inside + i] + np.uint64(i + 1))
    starts = place <= np.maximum(words[text] - n, 0)
    gram, text = _mix(gram[starts]), text[starts]
    counts = np.bincount(text, minlength=len(texts))
    ends = np.cumsum(counts)
    for a, b in zip(ends - counts, ends):
        gram[a:b].sort()
    distinct = np.ones(len(gram), bool)
    distinct[1:] = (gram[1:] != gram[:-1]) | (text[1:] != text[:-1])
    return gram[distinct], np.bincount(text[distinct], minlength=len(texts))


def _set_names(grams: np.ndarray, counts: np.ndarray) -> list[bytes | None]:
    """16 bytes that name each set: two independent sums over its n-grams."""
    ends = np.concatenate([[0], np.cumsum(counts)])
    sums = [np.concatenate([np.zeros(1, np.uint64), np.cumsum(_mix(grams + np.uint64(k)), dtype=np.uint64)]) for k in (1, 2)]
    names = np.stack([s[ends[1:]] - s[ends[:-1]] for s in sums], axis=1)
    return [row.tobytes() if c else None for row, c in zip(names, counts)]


def _bitmaps(grams: np.ndarray, counts: np.ndarray) -> list[bytes]:
    """A bitmap of each set with about as many bits as n-grams (a power of two, 64 or more)."""
    bits = np.maximum(64, 1 << np.ceil(np.log2(np.maximum(counts, 1))).astype(np.int64))
    ends = np.cumsum(bits)
    flags = np.zeros(int(ends[-1]) if len(ends) else 0, bool)
    flags[np.repeat(ends - bits, counts) + (grams & np.repeat(bits - 1, counts).astype(np.uint64)).astype(np.int64)] = True
    packed = np.packbits(flags, bitorder="little")
    return [packed[(e - b) // 8:e // 8].tobytes() for e, b in zip(ends, bits)]


def _sets(docs: DataFrame, n: int, payload: str) -> DataFrame:
    """`id`, `n` (set size), `name` and `payload` (bitmap or n-grams) of each document's n-gram set."""

    def build(batches):
        for batch in batches:
            for part in tokens.slices(batch):
                grams, counts = ngram_sets(part.column("text"), n)
                ends = np.concatenate([[0], np.cumsum(counts)]) * 8
                if payload == "bitmap":
                    data = pa.array(_bitmaps(grams, counts), pa.binary())
                else:
                    data = pa.BinaryArray.from_buffers(pa.binary(), len(part), [None, pa.py_buffer(ends.astype(np.int32)), pa.py_buffer(grams)])
                names = pa.array(_set_names(grams, counts), pa.binary())
                yield pa.RecordBatch.from_arrays([part.column("id"), pa.array(counts, pa.int64()), names, data], ["id", "n", "name", "payload"])

    return docs.select("id", "text").mapInArrow(build, f"id {docs.schema['id'].dataType.simpleString()}, n long, name binary, payload binary")


def _most_missing(a: np.ndarray, b: np.ndarray, percent: int) -> np.ndarray:
    """How many of a set's `a` n-grams may be missing from one of `b` while they link."""
    return a - -(-percent * (a + b) // (100 + percent))


class _Cell:
    """Sets of one cell, sorted by size."""

    def __init__(self, row: dict):
        sizes = np.frombuffer(row["sizes"], np.int64)
        self.order = np.argsort(sizes, kind="stable")
        self.sizes = sizes[self.order]
        self.names = np.frombuffer(row["names"], "V16")[self.order]
        ends = np.cumsum(np.frombuffer(row["lengths"], np.int64)) // 8
        starts = np.concatenate([[0], ends[:-1]])
        data = np.frombuffer(row["payloads"], np.uint64)
        self.payloads = [data[starts[i]:ends[i]] for i in self.order]

    def bitmaps(self, words: int) -> np.ndarray:
        """Bitmaps folded to `words` 64-bit words each."""
        return np.stack([np.bitwise_or.reduce(p.reshape(-1, words), axis=0) for p in self.payloads])


def _candidates(a: _Cell, b: _Cell, bits_a: np.ndarray, bits_b: np.ndarray, percent: int):
    """Chunks of pairs that bitmaps can't rule out: (rows of a, rows of b), within a cell each pair once."""
    set_a, set_b = (np.bitwise_count(m).sum(axis=1).astype(np.int32) for m in (bits_a, bits_b))
    for i in range(0, len(a.sizes), CHUNK):
        for j in range(i if a is b else 0, len(b.sizes), CHUNK):
            sa, sb = a.sizes[i:i + CHUNK], b.sizes[j:j + CHUNK]
            if 100 * sa[-1] < percent * sb[0] or 100 * sb[-1] < percent * sa[0]:
                continue
            both = np.zeros((len(sa), len(sb)), np.int32)
            for w in range(bits_a.shape[1]):
                both += np.bitwise_count(bits_a[i:i + CHUNK, w, None] & bits_b[None, j:j + CHUNK, w])
            x, y = sa[:, None], sb[None, :]
            near = (set_a[i:i + CHUNK, None] - both <= _most_missing(x, y, percent)) & (set_b[None, j:j + CHUNK] - both <= _most_missing(y, x, percent))
            if a is b and i == j:
                near = np.triu(near, 1)
            rows, cols = np.nonzero(near)
            if len(rows):
                yield rows + i, cols + j


def _cells_per_band(sets: DataFrame, percent: int, sized: bool) -> tuple[float, dict[int, int]]:
    """The width of a band as a logarithm of size, and the number of cells in each band.

    There are a few hundred bands at most, as sizes grow by a fixed factor from one to the next.
    """
    width = -math.log(percent / 100) / 2 * (1 + 1e-9)
    rows = sets.groupBy(F.floor(F.log("n") / width).alias("band")).agg(F.count("*"), F.sum("n")).collect()
    return width, {band: max(-(-count // CELL_SETS), -(-8 * total // CELL_BYTES) if sized else 1) for band, count, total in rows}


TILE = "band long, cell long, other_band long, other_cell long, sizes binary, names binary, lengths binary, payloads binary"


def _tiles(sets: DataFrame, percent: int, sized: bool):
    """Pairs of cells whose sets may link, grouped: one packed row for each cell of the pair.

    Sizes of linked sets differ by less than two bands.
    """
    width, cells = _cells_per_band(sets, percent, sized)
    band = F.floor(F.log("n") / width)
    counts = F.create_map(*[F.lit(x) for pair in cells.items() for x in pair])[band] if cells else F.lit(1)
    placed = sets.withColumn("cell", F.pmod(F.xxhash64("name"), counts.cast("long"))).withColumn("band", band)

    def pack(key, members):
        here = tuple(k.as_py() for k in key)
        payloads = members["payload"]
        packed = [members["n"].to_numpy().astype(np.int64).tobytes(), b"".join(members["name"].to_pylist()),
                  pc.binary_length(payloads).to_numpy().astype(np.int64).tobytes(), b"".join(payloads.to_pylist())]
        there = [(b, c) for b in range(here[0] - 2, here[0] + 3) for c in range(cells.get(b, 0))]
        tiles = np.array([min(here, t) + max(here, t) for t in there], np.int64)
        return pa.table([*map(pa.array, tiles.T), *[pa.array([v] * len(tiles), pa.binary()) for v in packed]], names=[f.split()[0] for f in TILE.split(", ")])

    return placed.groupBy("band", "cell").applyInArrow(pack, TILE).groupBy("band", "cell", "other_band", "other_cell")


def _meeting(key, tile: pa.Table) -> tuple[_Cell, _Cell] | None:
    """The two cells of a tile (one twice if it meets itself); None if one of them is empty."""
    band, cell, other_band, other_cell = (k.as_py() for k in key)
    cells = [_Cell(r) for r in tile.to_pylist()]
    if (band, cell) == (other_band, other_cell):
        return cells[0], cells[0]
    return tuple(cells) if len(cells) == 2 else None


def _with_partner(bitmaps: DataFrame, percent: int) -> DataFrame:
    """The `name` of every set that some other set may link to, as far as bitmaps tell."""

    def search(key, tile):
        names = []
        if met := _meeting(key, tile):
            a, b = met
            words = min(len(p) for c in {id(a): a, id(b): b}.values() for p in c.payloads)
            bits_a = a.bitmaps(words)
            bits_b = bits_a if a is b else b.bitmaps(words)
            hit_a, hit_b = np.zeros(len(a.sizes), bool), np.zeros(len(b.sizes), bool)
            for rows, cols in _candidates(a, b, bits_a, bits_b, percent):
                hit_a[rows] = hit_b[cols] = True
            names = [n.tobytes() for n in (*a.names[hit_a], *b.names[hit_b])]
        return pa.table([pa.array(names, pa.binary())], names=["name"])

    return _tiles(bitmaps, percent, sized=False).applyInArrow(search, "name binary").distinct()


def _overlaps(one: np.ndarray, others: list[np.ndarray]) -> np.ndarray:
    """Exact intersection sizes of a sorted set with each of several others."""
    flat = np.concatenate(others)
    at = np.minimum(np.searchsorted(one, flat), len(one) - 1)
    ends = np.cumsum([len(o) for o in others])
    return np.add.reduceat((one[at] == flat).astype(np.int64), np.concatenate([[0], ends[:-1]]))


def link_cells(a: _Cell, b: _Cell, percent: int) -> tuple[np.ndarray, np.ndarray]:
    """Names of linked sets and, for each, the name that stands for its group within these cells.

    Pairs already in one group are not intersected again, so a group of many copies costs about
    one intersection for each.
    """
    grams = a.payloads if a is b else a.payloads + b.payloads
    sizes = a.sizes if a is b else np.concatenate([a.sizes, b.sizes])
    names = a.names if a is b else np.concatenate([a.names, b.names])
    shift = 0 if a is b else len(a.sizes)
    width = 64 << max(0, int(sizes.min()).bit_length() - 6)
    maps = np.frombuffer(b"".join(_folded(g, width) for g in grams), np.uint64).reshape(len(grams), -1)
    label = np.arange(len(names))
    for rows, cols in _candidates(a, b, maps[:len(a.sizes)], maps[shift:], percent):
        starts = np.flatnonzero(np.diff(rows, prepend=-1))
        for row, near in zip(rows[starts], np.split(cols + shift, starts[1:])):
            near = near[label[near] != label[row]]
            if len(near):
                linked = near[(100 + percent) * _overlaps(grams[row], [grams[j] for j in near]) >= percent * (sizes[row] + sizes[near])]
                if len(linked):
                    label[np.isin(label, label[linked])] = label[row]
    grouped = np.flatnonzero(np.bincount(label, minlength=len(label))[label] > 1)
    return names[grouped], names[label[grouped]]


def _folded(grams: np.ndarray, bits: int) -> bytes:
    flags = np.zeros(bits, bool)
    flags[(grams & np.uint64(bits - 1)).astype(np.int64)] = True
    return np.packbits(flags, bitorder="little").tobytes()


def _links(sets: DataFrame, percent: int) -> DataFrame:
    """Links (`name`, `other`) that connect all sets connected by similarity, not every similar pair."""

    def search(key, tile):
        met = _meeting(key, tile)
        found = link_cells(*met, percent) if met else ((), ())
        return pa.table([pa.array([n.tobytes() for n in side], pa.binary()) for side in found], names=["name", "other"])

    return _tiles(sets, percent, sized=True).applyInArrow(search, "name binary, other binary").where("name != other")


def components(links: DataFrame) -> DataFrame:
    """`name` and `root`, the smallest name that links lead to, for every name in `links`.

    Each round takes the smallest root among neighbours, then follows it to its own root, so the
    number of rounds grows with the logarithm of the longest chain. Rounds are stored tables.
    """
    both = stored(links.union(links.select("other", "name")), "links")
    roots = stored(both.groupBy("name").agg(F.least(F.min("other"), F.col("name")).alias("root")), "roots")
    while True:
        near = both.join(roots.select(F.col("name").alias("other"), "root"), "other").groupBy("name").agg(F.min("root").alias("near"))
        lower = roots.join(near, "name").select("name", F.col("root").alias("old"), F.least("root", "near").alias("root"))
        jumped = lower.join(roots.select(F.col("name").alias("root"), F.col("root").alias("next")), "root").select("name", "old", F.least("root", "next").alias("root"))
        found = stored(jumped, "roots")
        roots = found.select("name", "root")
        if found.where("root != old").isEmpty():
            return roots


def linked_documents(docs: DataFrame, n: int = 5, percent: int = 80) -> DataFrame:
    """`id`, `n_ngrams` and `component` (the smallest id it is linked to) for every row of `docs`.

    `docs` needs `id` and `text`. Two documents link when their sets of word n-grams share at
    least `percent` hundredths of their union; links chain. Documents without words link with
    nothing. Rows with a null id take part; a group of nothing else has a null component.
    """
    bitmaps = stored(_sets(docs, n, "bitmap"), "ngram-bitmaps")
    distinct = stored(bitmaps.where("n > 0").groupBy("name").agg(F.min("id").alias("first"), F.max("n").alias("n"), F.max("payload").alias("payload")), "ngram-sets")
    # Smaller sets can only link to equal ones.
    able = distinct.where(F.col("n") >= -(-percent // (100 - percent)))
    partnered = stored(_with_partner(able, percent).join(distinct, "name").select("name", "first"), "partnered-sets")
    # No id finds the rows without one, so all of those are read; their sets are then picked by name.
    sources = docs.join(partnered.select(F.col("first").alias("id")).distinct(), "id", "left_semi").select("id", "text").union(docs.where("id is null").select("id", "text"))
    sets = _sets(sources, n, "ngrams").join(partnered.select("name"), "name", "left_semi").groupBy("name").agg(F.max("n").alias("n"), F.max("payload").alias("payload"))
    roots = components(_links(stored(sets, "partnered-ngrams"), percent))
    rooted = distinct.select("name", "first").join(roots, "name", "left")
    smallest = rooted.where("root is not null").groupBy("root").agg(F.min("first").alias("component"))
    named = rooted.join(smallest, "root", "left").select("name", F.coalesce("component", "first").alias("component"))
    worded = bitmaps.where("n > 0").select("id", "n", "name").join(named, "name").select("id", F.col("n").alias("n_ngrams"), "component")
    return worded.union(bitmaps.where("n = 0").select("id", "n", F.col("id").alias("component")))


def similar_documents(spark, tables_dir: str) -> DataFrame:
    """Groups of `documents` whose three-word n-grams agree to at least 90 percent of their union."""
    docs = table(spark, tables_dir, "documents").select(F.col("doc_id").alias("id"), "text")
    return linked_documents(docs, n=3, percent=90).select(F.col("id").alias("doc_id"), F.col("n_ngrams").alias("n_shingles"), F.col("component").alias("component_id"))


def one_of_each(docs: DataFrame, n: int = 5, percent: int = 80) -> DataFrame:
    """The rows of `docs` without near duplicates: the first row of each linked group stays.

    Documents without words are all kept, as they are linked with nothing.
    """
    numbered = stored(docs.select(F.struct("*").alias("row"), F.monotonically_increasing_id().alias("id")), "numbered-documents")
    groups = linked_documents(numbered.select("id", F.col("row.text").alias("text")), n, percent)
    return numbered.join(groups.where("id = component").select("id"), "id", "left_semi").select("row.*")

"""Token ids in compressed files: adaptive context mixing with a range coder.

Ids are cut into blocks that start from an empty model and carry a checksum, so each can be read
alone. Two guesses come first: the id that last followed the previous two ids (order 2) and the
previous one (order 1). How far each is trusted comes from counts, mixed by both guesses' track
records. Any other id is coded by its share of the block so far (order 0), or in full when new.

A block is many stretches of ids side by side, all feeding one model. Python codes one id of
every stretch at a time, so that each step is a few array operations; the model learns after a
step at first, later after up to `EPOCH_STEPS`.
"""

from __future__ import annotations

import zlib

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from voltaic.llm import tokens
from voltaic.llm.tables import running_totals, shuffle_partitions
from voltaic.session import new_run_dir, table

#: Ids in a block, its stretches (fewer in a short block), and steps between two updates of the model.
BLOCK_IDS, LANES, STRETCH_IDS, EPOCH_STEPS = 1 << 22, 2048, 1024, 64
#: Cases: right by order 2, right by order 1, neither.
OTHER, CASE_BITS = 2, 16
#: Order-0 shares are parts of 2**20; ids from 2**19 are always coded in full.
SHARE_BITS, MAX_LISTED = 20, 1 << 19
_LOW, _WINDOW = (1 << 32) - 1, 48


class _Model:
    """What a reader and a writer both know of a block after the same ids."""

    def __init__(self, ids: int, listed: int):
        slots = 1 << min(20, max(10, ids.bit_length()))
        self.mask, self.new = slots - 1, listed
        # For each context the id that last followed it, and how often it did in a row (0 to 3).
        self.follow_1, self.follow_2 = np.full(slots, -4), np.full(slots, -4)
        self.cases = np.ones((16, 3), np.int64)
        self.counts = np.zeros(listed + 1, np.int64)
        self.counts[self.new] = 1
        self._settle()

    def _settle(self) -> None:
        """Turn counts into bounds of cases and shares of ids."""
        self.bounds = np.zeros((16, 4), np.int64)
        ends = np.cumsum(self.cases, axis=1)
        self.bounds[:, 1:] = ends * ((1 << CASE_BITS) - 3) // ends[:, -1:] + [1, 2, 3]
        seen = self.counts > 0
        self.shares = seen + self.counts * ((1 << SHARE_BITS) - int(seen.sum())) // int(self.counts.sum())
        self.ends = np.cumsum(self.shares)
        self.starts = self.ends - self.shares

    def guess(self, before: np.ndarray, last: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Both guesses and their track record."""
        was_1 = self.follow_1.take(last & self.mask)
        was_2 = self.follow_2.take(self._pair(before, last))
        return was_1 >> 2, was_2 >> 2, (was_2 & 3) << 2 | was_1 & 3

    def _pair(self, before, last):
        return (last * 40503 + before * 2654435761) >> 9 & self.mask

    def learn(self, before: np.ndarray, last: np.ndarray, ids: np.ndarray) -> None:
        id_1, id_2, record = self.guess(before, last)
        case = np.where(id_2 == ids, 0, np.where(id_1 == ids, 1, OTHER))
        self.cases += np.bincount((record * 3 + case).ravel(), minlength=48).reshape(16, 3)
        self.counts += np.bincount(np.minimum(ids, self.new).ravel(), minlength=self.new + 1)
        for follow, slot in ((self.follow_1, last & self.mask), (self.follow_2, self._pair(before, last))):
            was = follow.take(slot)
            follow[slot] = np.where(was >> 2 == ids, was + ((was & 3) < 3), ids << 2)
        self._settle()


def _shape(ids: int) -> tuple[int, int]:
    """Stretches of a block and the steps they take."""
    lanes = min(LANES, -(-ids // STRETCH_IDS))
    return lanes, -(-ids // lanes)


def _epochs(steps: int):
    start = 0
    while start < steps:
        end = min(steps, start + max(1, min(start, EPOCH_STEPS)))
        yield start, end
        start = end


class _Writer:
    """Narrows one interval per stretch and writes its settled digits, 16 bits each."""

    def __init__(self, lanes: int, steps: int):
        self.low, self.width = np.zeros(lanes, np.int64), np.full(lanes, (1 << _WINDOW) - 1)
        self.out, self.written = np.zeros((lanes, 5 * steps + 4), np.uint16), np.zeros(lanes, np.int64)

    def put(self, start, share, bits: int, rows=slice(None)) -> None:
        """Narrow the intervals to `share` of 2**bits parts from `start`."""
        unit = self.width[rows] >> bits
        self.low[rows] += unit * start
        self.width[rows] = unit * share
        over = (self.low >> _WINDOW).nonzero()[0]
        if len(over):  # add one to the number written so far
            self.low[over] &= (1 << _WINDOW) - 1
            at = self.written[over] - 1
            while len(over):
                self.out[over, at] += 1
                wrapped = self.out[over, at] == 0
                over, at = over[wrapped], at[wrapped] - 1
        small = (self.width <= _LOW).nonzero()[0]
        while len(small):
            low, width, written = self.low[small], self.width[small] << 16, self.written[small]
            self.out[small, written] = low >> 32
            self.low[small], self.width[small], self.written[small] = (low & _LOW) << 16, width, written + 1
            small = small[width <= _LOW]

    def close(self) -> list[bytes]:
        for shift in (32, 16, 0):
            self.out[np.arange(len(self.low)), self.written] = self.low >> shift & 65535
            self.written += 1
        return [row[:n].astype("<u2").tobytes() for row, n in zip(self.out, self.written)]


def encode_block(ids: np.ndarray, listed: int) -> list[bytes]:
    """The code of each stretch of `ids`, from an empty model that lists ids below `listed`."""
    lanes, steps = _shape(len(ids))
    padded = np.zeros(lanes * steps, np.int64)
    padded[:len(ids)] = ids
    seen = np.zeros((steps + 2, lanes), np.int64)
    seen[2:] = padded.reshape(lanes, steps).T
    model, writer = _Model(len(ids), listed), _Writer(lanes, steps)
    for begin, end in _epochs(steps):
        before, last, now = seen[begin:end], seen[begin + 1:end + 1], seen[begin + 2:end + 2]
        id_1, id_2, record = model.guess(before, last)
        case = np.where(id_2 == now, 0, np.where(id_1 == now, 1, OTHER))
        start = model.bounds[record, case]
        share = model.bounds[record, case + 1] - start
        other = case == OTHER
        name = np.minimum(now, model.new)
        name[model.shares.take(name) == 0] = model.new
        place, size = np.where(other, model.starts.take(name), 0), np.where(other, model.shares.take(name), 1 << SHARE_BITS)
        new = other & (name == model.new)
        for k in range(end - begin):
            writer.put(start[k], share[k], CASE_BITS)
            writer.put(place[k], size[k], SHARE_BITS)
            rows = new[k].nonzero()[0]
            if len(rows):
                writer.put(now[k, rows] >> 16, 1, 16, rows)
                writer.put(now[k, rows] & 65535, 1, 16, rows)
        model.learn(before, last, now)
    return writer.close()


class _Reader:
    """Follows the intervals that a `_Writer` narrowed."""

    def __init__(self, codes: list[bytes]):
        self.source = np.zeros((len(codes), max(map(len, codes)) // 2 + 4), np.int64)
        for row, code in zip(self.source, codes):
            row[:len(code) // 2] = np.frombuffer(code, "<u2")
        self.code = self.source[:, 0] << 32 | self.source[:, 1] << 16 | self.source[:, 2]
        self.width, self.read = np.full(len(codes), (1 << _WINDOW) - 1), np.full(len(codes), 3)

    def take(self, start, share, unit, rows=slice(None)) -> None:
        self.code[rows] -= unit * start
        self.width[rows] = unit * share
        small = (self.width <= _LOW).nonzero()[0]
        while len(small):
            width, read = self.width[small] << 16, self.read[small]
            self.code[small] = self.code[small] << 16 | self.source[small, read]
            self.width[small], self.read[small] = width, read + 1
            small = small[width <= _LOW]

    def number(self, rows) -> np.ndarray:
        """A number of 16 bits with even shares."""
        unit = self.width[rows] >> 16
        value = np.minimum(self.code[rows] // unit, 65535)
        self.take(value, 1, unit, rows)
        return value


def decode_block(codes: list[bytes], ids: int, listed: int) -> np.ndarray:
    """The ids that `encode_block` took."""
    lanes, steps = _shape(ids)
    seen = np.zeros((steps + 2, lanes), np.int64)
    model, reader = _Model(ids, listed), _Reader(codes)
    for begin, end in _epochs(steps):
        name_at = np.repeat(np.arange(listed + 1, dtype=np.int32), model.shares)
        for step in range(begin, end):
            id_1, id_2, record = model.guess(seen[step], seen[step + 1])
            bounds, unit = model.bounds.take(record, axis=0), reader.width >> CASE_BITS
            case = (reader.code >= unit * bounds[:, 1]).astype(np.int64) + (reader.code >= unit * bounds[:, 2])
            start = np.where(case == 0, 0, np.where(case == 1, bounds[:, 1], bounds[:, 2]))
            stop = np.where(case == 0, bounds[:, 1], np.where(case == 1, bounds[:, 2], bounds[:, 3]))
            reader.take(start, stop - start, unit)
            other, unit = case == OTHER, reader.width >> SHARE_BITS
            name = name_at.take(np.minimum(reader.code // unit, len(name_at) - 1))
            reader.take(np.where(other, model.starts.take(name), 0), np.where(other, model.shares.take(name), 1 << SHARE_BITS), unit)
            now = np.where(other, name, np.where(case == 0, id_2, id_1))
            rows = (other & (name == model.new)).nonzero()[0]
            if len(rows):
                high = reader.number(rows)
                now[rows] = high << 16 | reader.number(rows)
            seen[step + 2] = now
        model.learn(seen[begin:end], seen[begin + 1:end + 1], seen[begin + 2:end + 2])
    return seen[2:].T.reshape(-1)[:ids].astype(np.uint32)


def compress(ids: np.ndarray) -> bytes:
    """Blocks of up to `BLOCK_IDS` ids.

    Each is five 32-bit numbers (ids, listed ids, stretches, bytes that follow, checksum of the
    rest), then the length of each stretch's code, then the codes.
    """
    parts = []
    for at in range(0, len(ids), BLOCK_IDS):
        block = ids[at:at + BLOCK_IDS]
        listed = min(MAX_LISTED, int(block.max()) + 1)
        codes = encode_block(block, listed)
        body = np.array([len(c) for c in codes], "<u4").tobytes() + b"".join(codes)
        head = np.array([len(block), listed, len(codes), len(body)], "<u4").tobytes()
        parts += [head, np.array([zlib.crc32(body, zlib.crc32(head))], "<u4").tobytes(), body]
    return b"".join(parts)


def decompress(data: bytes) -> np.ndarray:
    """The ids in `data`; fails if a block does not match its checksum."""
    at, found = 0, [np.empty(0, np.uint32)]
    while at < len(data):
        ids, listed, lanes, size, checksum = np.frombuffer(data, "<u4", 5, at).tolist()
        body = data[at + 20:at + 20 + size]
        if zlib.crc32(body, zlib.crc32(data[at:at + 16])) != checksum:
            raise ValueError("a block of token ids is damaged")
        ends = 4 * lanes + np.concatenate([[0], np.cumsum(np.frombuffer(body, "<u4", lanes), dtype=np.int64)])
        found.append(decode_block([body[a:b] for a, b in zip(ends[:-1], ends[1:])], ids, listed))
        at += 20 + size
    return np.concatenate(found)


def write_token_files(docs: DataFrame, path: str, tokenizer: str, end_id: int) -> None:
    """Write the ids of every whole text, each closed by `end_id`, in ascending `doc_id` order.

    Rows of the written table are segments of whole documents (`part`, `segment`, `doc_ids`,
    `lengths`, `ids`), which can be read alone. Null ids come first, null texts are empty, and
    repeated rows are all written; a hot id is split over parts like any other.
    """
    order = [F.col("doc_id").asc_nulls_first(), F.col("row")]
    kind = docs.schema["doc_id"].dataType.simpleString()

    def write(batches):
        encode, segment = tokens.encoder(tokenizer).encode, 0
        names, lengths, held = [], [], []

        def row():
            ids = np.concatenate(held)
            return pa.RecordBatch.from_arrays(
                [pa.array([part], pa.int32()), pa.array([segment], pa.int32()), pa.array([[n for a in names for n in a.to_pylist()]], pa.list_(names[0].type)),
                 pa.array([np.concatenate(lengths).tolist()], pa.list_(pa.int64())), pa.array([compress(ids)], pa.binary())],
                ["part", "segment", "doc_ids", "lengths", "ids"])

        for batch in batches:
            for piece in tokens.slices(batch) if len(batch) else ():
                part = piece.column("part")[0].as_py()
                ids, counts = tokens.with_end(*encode(piece.column("text")), end_id)
                names.append(piece.column("doc_id")), lengths.append(counts), held.append(ids)
                if sum(map(len, held)) >= BLOCK_IDS:
                    yield row()
                    names, lengths, held, segment = [], [], [], segment + 1
        if held:
            yield row()

    dealt = docs.select("doc_id", "text", F.monotonically_increasing_id().alias("row")).repartitionByRange(shuffle_partitions(docs), *order).sortWithinPartitions(*order)
    dealt.select("doc_id", "text", F.spark_partition_id().alias("part")).mapInArrow(
        write, f"part int, segment int, doc_ids array<{kind}>, lengths array<long>, ids binary").write.option("compression", "none").parquet(path)


def read_token_files(spark, path: str) -> DataFrame:
    """`doc_id`, `start` (ids of all documents before it), `n_tokens` and `ids` (little-endian, 32 bits each)."""
    segments = spark.read.parquet(path)
    kind = segments.schema["doc_ids"].dataType.elementType.simpleString()
    total = F.aggregate("lengths", F.lit(0).cast("long"), lambda a, n: a + n)
    begun = running_totals(segments.select("part", "segment", total.alias("total")), "part", ["segment"], {"begin": F.col("total")})

    def read(batches):
        for batch in batches:
            for row in batch.to_pylist():
                ids, lengths = decompress(row["ids"]).astype("<u4", copy=False), np.array(row["lengths"], np.int64)
                ends = np.concatenate([[0], np.cumsum(lengths)])
                texts = pa.BinaryArray.from_buffers(pa.binary(), len(lengths), [None, pa.py_buffer((4 * ends).astype(np.int32)), pa.py_buffer(ids)])
                yield pa.RecordBatch.from_arrays(
                    [pa.array(row["doc_ids"], batch.schema.field("doc_ids").type.value_type), pa.array(row["begin"] + ends[:-1]), pa.array(lengths), texts],
                    ["doc_id", "start", "n_tokens", "ids"])

    # A few numbers per segment of millions of ids.
    placed = segments.join(F.broadcast(begun.select("part", "segment", "begin")), ["part", "segment"])
    return placed.mapInArrow(read, f"doc_id {kind}, start long, n_tokens long, ids binary")


def corpus_token_files(spark, tables_dir: str, tokenizer: str | None = None, end_id: int = 2) -> DataFrame:
    """Write all `documents` as token files, then read them back: place, length and checksum of each document's ids."""
    path = new_run_dir(spark, "token-files")
    write_token_files(table(spark, tables_dir, "documents"), path, tokenizer or tokens.default_tokenizer("word_bpe_49k.json"), end_id)
    return read_token_files(spark, path).select("doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32"))

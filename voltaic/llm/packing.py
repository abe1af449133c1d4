"""Packing documents into training sequences by vector best-fit.

A sequence has room for tokens, for documents and for attention cost (the sum of squared piece
lengths). A piece goes to the open sequence that has room in every respect and keeps the
smallest weighted norm of what stays free; if none has room, it opens one.
"""

from __future__ import annotations

import math
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from voltaic.llm import tokens
from voltaic.llm.tables import stored
from voltaic.session import table

#: Pieces packed together in one task: thousands of sequences, of which the last ones stay part empty.
GROUP_PIECES = 20_000


class Limits(NamedTuple):
    """Room of one sequence; `attention` defaults to that of a single piece filling it.

    With the defaults only `tokens` can bind, which gives the fewest sequences.
    """

    tokens: int = 4096
    documents: int = 4096
    attention: int | None = None

    @property
    def longest(self) -> int:
        """The most tokens a piece may have."""
        return min(self.tokens, math.isqrt(self.attention or self.tokens**2))


def best_fit(lengths: np.ndarray, limits: Limits = Limits(), weights=(1.0, 0.01, 0.01)) -> tuple[np.ndarray, np.ndarray]:
    """Sequence number and offset of each piece; longer pieces are placed first."""
    room = np.array([limits.tokens, limits.documents, limits.attention or limits.tokens**2], float)
    needs = np.stack([lengths, np.ones(len(lengths)), np.square(lengths.astype(float))])
    if len(lengths) and (needs.max(axis=1) > room).any():
        raise ValueError("a piece is larger than a sequence")
    scale = np.asarray(weights) / room**2
    free, names = np.empty((3, 1024)), np.empty(1024, np.int64)
    n_open = n_all = 0
    sequence, offset = np.empty(len(lengths), np.int64), np.empty(len(lengths), np.int64)
    order = np.argsort(-lengths, kind="stable")
    least = lengths.min(initial=limits.tokens)
    for k, i in enumerate(order):
        need = needs[:, i]
        left = free[:, :n_open] - need[:, None]
        norm = np.where((left >= 0).all(axis=0), scale @ np.square(left), np.inf) if n_open else np.empty(0)
        at = int(norm.argmin()) if n_open else 0
        if not n_open or norm[at] == np.inf:
            if n_open == free.shape[1]:
                free, names = np.concatenate([free, np.empty_like(free)], axis=1), np.concatenate([names, np.empty_like(names)])
            at = n_open
            free[:, at], names[at] = room, n_all
            n_open, n_all = n_open + 1, n_all + 1
        sequence[i], offset[i] = names[at], room[0] - free[0, at]
        free[:, at] -= need
        if free[0, at] < least or free[1, at] < 1 or free[2, at] < least**2:  # full: the last open one takes its place
            n_open -= 1
            free[:, at], names[at] = free[:, n_open], names[n_open]
    return sequence, offset


def pack(pieces: DataFrame, limits: Limits = Limits()) -> DataFrame:
    """Add `sequence_id` and `offset` to pieces with a `length` (1 to `limits.longest`).

    Pieces are dealt evenly into groups of about `GROUP_PIECES` whatever their columns hold, so
    repeated rows and hot documents spread. Columns named like the result's are replaced. Pass a
    stored table: it is counted first, and a lost executor's groups are dealt again from it.
    """
    kept = pieces.drop("sequence_id", "offset")
    groups = -(-max(kept.count(), 1) // GROUP_PIECES)

    def place(batches):
        rows = [b for b in batches if len(b)]
        if rows:
            group = pa.Table.from_batches(rows).combine_chunks()
            sequence, offset = best_fit(group["length"].to_numpy(), limits)
            sequence += TaskContext.get().partitionId() << 32
            yield from group.append_column("sequence_id", pa.array(sequence)).append_column("offset", pa.array(offset)).to_batches()

    schema = kept.withColumns({"sequence_id": F.lit(0).cast("long"), "offset": F.lit(0).cast("long")}).schema
    return kept.repartition(groups).mapInArrow(place, schema)


def token_pieces(docs: DataFrame, tokenizer: str, end_id: int, longest: int) -> DataFrame:
    """Documents as token ids, each closed by `end_id`, cut only where longer than `longest`.

    Returns `doc_id`, `piece` (from 0), `start` (ids before it), `length` and `ids` (little-endian
    unsigned 32-bit). A null text is an empty one: a single piece with the end id.
    """

    def cut(batches):
        encode = tokens.encoder(tokenizer).encode
        for batch in batches:
            for part in tokens.slices(batch):
                ids, counts = tokens.with_end(*encode(part.column("text")), end_id)
                n = -(-counts // longest)
                doc = np.repeat(np.arange(len(counts)), n)
                piece = np.arange(len(doc)) - np.repeat(np.cumsum(n) - n, n)
                start = piece * longest
                length = np.minimum(longest, counts[doc] - start)
                offsets = np.concatenate([[0], np.cumsum(length) * 4]).astype(np.int32)
                data = pa.BinaryArray.from_buffers(pa.binary(), len(doc), [None, pa.py_buffer(offsets), pa.py_buffer(ids.astype("<u4", copy=False))])
                yield pa.RecordBatch.from_arrays(
                    [part.column("doc_id").take(pa.array(doc)), pa.array(piece.astype(np.int32)), pa.array(start), pa.array(length), data],
                    ["doc_id", "piece", "start", "length", "ids"])

    schema = f"doc_id {docs.schema['doc_id'].dataType.simpleString()}, piece int, start long, length long, ids binary"
    return docs.select("doc_id", "text").mapInArrow(cut, schema)


def packed_documents(docs: DataFrame, tokenizer: str | None = None, end_id: int = 1, limits: Limits = Limits()) -> DataFrame:
    """Where each piece of each document goes, with a checksum of its ids.

    The ids themselves are not moved: a writer reads `token_pieces` again and joins the places.
    """
    pieces = token_pieces(docs, tokenizer or tokens.default_tokenizer("word_bpe_49k.json"), end_id, limits.longest)
    return pack(stored(pieces.select("doc_id", "piece", "start", "length", F.crc32("ids").alias("ids_crc32")), "pack-pieces"), limits)


def packed_corpus(spark, tables_dir: str) -> DataFrame:
    """All `documents` in sequences of at most 4096 tokens."""
    return packed_documents(table(spark, tables_dir, "documents"))

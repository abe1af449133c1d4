"""Exact top-k search by block-at-a-time pruning.

Vectors are kept in blocks of consecutive rows, each with its largest and smallest value in every
dimension. For a query these give an upper bound of any score in the block. Blocks are scored in
the order of their bounds until no bound reaches the query's k-th best score.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from voltaic.llm.tables import stored
from voltaic.session import table

BLOCK_ROWS = 512
QUERY_ROWS = 1024
#: Bytes of vectors that meet one group of queries in a task.
PART_BYTES = 32 << 20
#: Scores and components are longs.
LARGEST = (1 << 63) - 1

INDEX = "block long, n int, width int, ids binary, vectors binary, highs binary, lows binary"


def index_blocks(vectors: DataFrame, id_col: str, vector_col: str, scale: float) -> DataFrame:
    """Integer vectors floor(scale * x) in blocks, stored under the shared folder.

    Rows with a null id, a null vector or a null or non-finite component are left out. Vectors
    of different lengths may mix: missing components count as 0. A component beyond a long is an error.
    """

    def build(batches):
        number = TaskContext.get().partitionId() << 32
        for batch in batches:
            ids, values = batch.column(0), batch.column(1)
            rows = [(i, np.array(v, float)) for i, v in zip(ids.to_pylist(), values.to_pylist()) if i is not None and v is not None and None not in v]
            rows = [(i, v) for i, v in rows if np.isfinite(v).all()]
            for at in range(0, len(rows), BLOCK_ROWS):
                part = rows[at:at + BLOCK_ROWS]
                full = np.zeros((len(part), max(len(v) for _, v in part)))
                for row, (_, v) in zip(full, part):
                    row[:len(v)] = v
                steps = np.floor(scale * full)
                if (np.abs(steps) >= 2.0**63).any():
                    raise ValueError(f"a vector component times {scale} does not fit a 64-bit integer")
                whole = steps.astype(np.int64)
                columns = [number, *whole.shape, np.array([i for i, _ in part], np.int64).tobytes(), whole.tobytes(), whole.max(0).tobytes(), whole.min(0).tobytes()]
                yield pa.RecordBatch.from_arrays([pa.array([c], t) for c, t in zip(columns, (pa.int64(), pa.int32(), pa.int32(), *[pa.binary()] * 4))], names=[f.split()[0] for f in INDEX.split(", ")])
                number += 1

    return stored(vectors.select(F.col(id_col).cast("long"), F.col(vector_col).cast("array<double>")).mapInArrow(build, INDEX), "vector-blocks")


def _unpack(blocks: pa.Table) -> tuple:
    """Block numbers, and of every row its block, place in it, id and vector; the blocks' bounds."""
    rows = blocks.to_pylist()
    width = max(r["width"] for r in rows)

    def matrix(r, name, n):
        return np.pad(np.frombuffer(r[name], np.int64).reshape(n, -1) if r["width"] else np.zeros((n, 0), np.int64), ((0, 0), (0, width - r["width"])))

    ids = [np.frombuffer(r["ids"], np.int64) for r in rows]
    vectors = [matrix(r, "vectors", r["n"]) for r in rows]
    # Absent components are 0, so a block narrower than others has 0 as both bounds there.
    return [r["block"] for r in rows], ids, vectors, np.concatenate([matrix(r, "highs", 1) for r in rows]), np.concatenate([matrix(r, "lows", 1) for r in rows])


def _product(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Exact integer a @ b.T: in floating point while every sum stays below 2**53, as Python integers if one may pass a long."""
    most = int(np.abs(a).max(initial=0)) * int(np.abs(b).max(initial=0)) * a.shape[1]
    kind = np.float64 if most < 2**53 else np.int64 if most <= LARGEST else object
    product = a.astype(kind) @ b.astype(kind).T
    return product if kind is object else product.astype(np.int64)


def search_blocks(own: np.ndarray, places: np.ndarray, queries: np.ndarray, blocks: tuple, k: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(query, id, score) of each query's k best rows in `blocks` but for its own row.

    A query is itself row `places` of block `own`. Equal scores go to the smaller id. A score
    beyond a long is an error.
    """
    names, ids, vectors, highs, lows = blocks
    width = max(queries.shape[1], highs.shape[1])
    widen = lambda m: np.pad(m, ((0, 0), (0, width - m.shape[1])))
    queries, highs, lows, vectors = widen(queries), widen(highs), widen(lows), [widen(v) for v in vectors]
    bounds = _product(np.maximum(queries, 0), highs) + _product(np.minimum(queries, 0), lows)
    bounds = np.clip(bounds, -LARGEST, LARGEST).astype(np.int64)
    order = np.argsort(-bounds, axis=1, kind="stable")
    kth = np.full(len(queries), np.iinfo(np.int64).min)
    best = [np.empty(0, np.int64)] * 3
    for turn in range(len(names)):
        block = order[:, turn]
        active = np.flatnonzero(bounds[np.arange(len(queries)), block] >= kth)
        if not len(active):
            break
        found = [best]
        for b in np.unique(block[active]):
            q = active[block[active] == b]
            scores = _product(queries[q], vectors[b])
            mine = np.flatnonzero(own[q] == names[b])
            scores[mine, places[q[mine]]] = 0
            if scores.dtype == object:
                if (np.abs(scores) > LARGEST).any():
                    raise ValueError("an inner product does not fit a 64-bit integer: use a smaller scale")
                scores = scores.astype(np.int64)
            hit = scores >= kth[q][:, None]
            hit[mine, places[q[mine]]] = False
            row, col = np.nonzero(hit)
            found.append([q[row], ids[b][col], scores[row, col]])
        query, vec, score = (np.concatenate(c) for c in zip(*found))
        ranked = np.lexsort((vec, -score, query))
        query, vec, score = query[ranked], vec[ranked], score[ranked]
        rank = np.arange(len(query)) - np.searchsorted(query, query)
        kth[query[rank == k - 1]] = score[rank == k - 1]
        best = [c[rank < k] for c in (query, vec, score)]
    return tuple(best)


def top_k(index: DataFrame, every: int, k: int) -> DataFrame:
    """The `k` best rows for each row whose id is divisible by `every`: `query_id`, `rank`, `vec_id`, `score`.

    Queries travel in groups of `QUERY_ROWS` to parts of the index of about `PART_BYTES`; each
    pair is searched in one task and the parts' best rows are ranked together. A query's own row
    is no candidate, another row with the same id is. An empty index gives no rows.
    """

    def pick(batches):
        number, held = TaskContext.get().partitionId() << 32, []

        def group(rows):
            width = max(len(r[3]) for r in rows)
            columns = [np.array([r[j] for r in rows], np.int64).tobytes() for j in range(3)]
            matrix = np.stack([np.pad(r[3], (0, width - len(r[3]))) for r in rows])
            return pa.RecordBatch.from_pydict({"group": [number], "width": pa.array([width], pa.int32()), "own": [columns[0]], "place": [columns[1]], "ids": [columns[2]], "vectors": [matrix.tobytes()]})

        for batch in batches:
            names, ids, vectors, _, _ = _unpack(pa.Table.from_batches([batch]))
            for name, own_ids, matrix in zip(names, ids, vectors):
                held += [(name, at, own_ids[at], matrix[at]) for at in np.flatnonzero(own_ids % every == 0)]
                while len(held) >= QUERY_ROWS:
                    yield group(held[:QUERY_ROWS])
                    held, number = held[QUERY_ROWS:], number + 1
        if held:
            yield group(held)

    def search(queries: pa.Table, blocks: pa.Table) -> pa.Table:
        found = [[np.empty(0, np.int64)] * 3]
        for q in queries.to_pylist() if len(blocks) else []:
            own, place, ids = (np.frombuffer(q[c], np.int64) for c in ("own", "place", "ids"))
            query, vec, score = search_blocks(own, place, np.frombuffer(q["vectors"], np.int64).reshape(len(ids), -1), _unpack(blocks), k)
            found.append([own[query], place[query], ids[query], vec, score])
        found = found[1:] or [[np.empty(0, np.int64)] * 5]
        return pa.table([np.concatenate(c) for c in zip(*found)], names=["own", "place", "query_id", "vec_id", "score"])

    size = index.agg(F.coalesce(F.sum(F.length("vectors")), F.lit(0))).first()[0]
    groups = stored(index.mapInArrow(pick, "group long, width int, own binary, place binary, ids binary, vectors binary"), "vector-queries")
    n_queries = groups.agg(F.coalesce(F.sum(F.length("ids") / 8), F.lit(0))).first()[0]
    parts, lanes = -(-max(size, 1) // PART_BYTES), -(-max(int(n_queries), 1) // QUERY_ROWS)
    every_of = lambda n: F.explode(F.sequence(F.lit(0), F.lit(n - 1)))
    asked = groups.withColumn("lane", F.pmod(F.xxhash64("group"), F.lit(lanes)).cast("int")).withColumn("part", every_of(parts))
    held = index.withColumn("part", F.pmod(F.xxhash64("block"), F.lit(parts)).cast("int")).withColumn("lane", every_of(lanes))
    found = asked.groupBy("part", "lane").cogroup(held.groupBy("part", "lane")).applyInArrow(
        search, "own long, place long, query_id long, vec_id long, score long")
    by_rank = Window.partitionBy("own", "place").orderBy(F.desc("score"), "vec_id")
    return found.withColumn("rank", F.row_number().over(by_rank)).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")


def nearest_vectors(spark, tables_dir: str) -> DataFrame:
    """The 20 rows of `embeddings` with the highest inner product for every 20th vector id, at 1/64 steps."""
    return top_k(index_blocks(table(spark, tables_dir, "embeddings"), "vec_id", "embedding", 64.0), every=20, k=20)

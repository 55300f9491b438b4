"""Exact search for the highest inner products, through distances to pivots.

Vectors get one more coordinate that makes all of them equally long.  The highest inner product is then
the smallest Euclidean distance, for which the triangle inequality holds: a vector at distance d from a
pivot is at least ``abs(d - e)`` away from a query at distance e from it.  Each vector is keyed by its
nearest pivot and its distance to it.  A query first looks around its own distance, then in ever wider
rings, and leaves out every ring and every pivot whose bound is below the k-th score found so far.

Queries are grouped by their own nearest pivot.  What a group can still use around another pivot is one
range of distances, and only vectors within it are sent there.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator
from itertools import accumulate

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from adlens.llm.tables import checkpointed

#: Vectors per ring.
RING = 512
#: Allowance for rounding in the bounds, relative to the squared length of the vectors.
SLACK = 1e-9


def _matrix(column: pa.ChunkedArray | pa.Array, width: int) -> np.ndarray:
    """Vectors stored as bytes of doubles; a short one counts as having zeros at its end."""
    flat = column.to_pylist()
    out = np.zeros((len(flat), width))
    for i, x in enumerate(flat):
        out[i, :len(x) // 8] = np.frombuffer(x, "<f8")
    return out


def _scaled(scale: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            out = []
            for vec_id, v in zip(batch.column("vec_id").to_pylist(), batch.column("embedding").to_pylist(), strict=True):
                if v is None or vec_id is None or any(x is None or not math.isfinite(x) for x in v):
                    continue
                whole = np.floor(scale * np.array(v, np.float64))
                out.append((vec_id, whole.tobytes(), len(v), float(whole @ whole)))
            yield pa.RecordBatch.from_arrays([pa.array([r[i] for r in out], t) for i, t in enumerate((pa.int64(), pa.binary(), pa.int32(), pa.float64()))],
                                             ["vec_id", "v", "width", "norm2"])
    return run


def scores(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Whole inner products of rows of ``a`` with rows of ``b``; doubles hold them exactly up to 2**53, then integers take over."""
    if a.size and b.size and np.abs(a).max() * np.abs(b).max() * a.shape[1] >= 2.0 ** 53:
        return a.astype(np.int64) @ b.astype(np.int64).T
    return (a @ b.T).astype(np.int64)


def _bound(query2: np.ndarray, length2: float, near: np.ndarray | float, far: np.ndarray | float, at: np.ndarray) -> np.ndarray:
    """The highest score that a vector between ``near`` and ``far`` from a pivot can have with queries ``at`` from it."""
    least = np.maximum(0, np.maximum(near - at, at - far))
    return (query2 + length2 - least ** 2) / 2 + SLACK * (query2 + length2) + 1e-6


def top_in_block(queries: np.ndarray, query_ids: np.ndarray, at: np.ndarray, floor: np.ndarray,
                 vectors: np.ndarray, ids: np.ndarray, distance: np.ndarray, length2: float, k: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """``(query row, vector id, score)`` of the k best vectors of one block for each query, none below its ``floor``.

    ``distance`` and ``at`` are distances of vectors and queries to the block's pivot.
    """
    if not len(queries) or not len(ids):
        return np.empty(0, np.int64), np.empty(0, np.int64), np.empty(0, np.int64)
    order = np.argsort(distance, kind="stable")
    vectors, ids, distance = vectors[order], ids[order], distance[order]
    query2 = (queries ** 2).sum(axis=1)
    rings = [(distance[i:i + RING].min(), distance[i:i + RING].max(), i) for i in range(0, len(ids), RING)]
    kth = floor.copy()
    row, vec, score = np.empty(0, np.int64), np.empty(0, np.int64), np.empty(0, np.int64)
    for near, far, i in sorted(rings, key=lambda r: max(0, r[0] - np.median(at), np.median(at) - r[1])):
        open_rows = np.flatnonzero(_bound(query2, length2, near, far, at) >= kth)
        if not len(open_rows):
            continue
        got = scores(queries[open_rows], vectors[i:i + RING])
        other = query_ids[open_rows, None] != ids[None, i:i + RING]
        a, b = np.nonzero((got >= kth[open_rows, None]) & other)
        row, vec, score = np.r_[row, open_rows[a]], np.r_[vec, ids[i + b]], np.r_[score, got[a, b]]
        best = np.lexsort((vec, -score, row))
        row, vec, score = row[best], vec[best], score[best]
        rank = np.arange(len(row)) - np.searchsorted(row, row)
        full = rank == k - 1
        kth[row[full]] = np.maximum(kth[row[full]], score[full])
        row, vec, score = row[rank < k], vec[rank < k], score[rank < k]
    return row, vec, score


def _lift(v: np.ndarray, norm2: np.ndarray, length2: float) -> np.ndarray:
    return np.c_[v, np.sqrt(np.maximum(0, length2 - norm2))]


def _distances(a: np.ndarray, pivots: np.ndarray) -> np.ndarray:
    return np.sqrt(np.maximum(0, (a ** 2).sum(axis=1)[:, None] + (pivots ** 2).sum(axis=1) - 2 * a @ pivots.T))


def _keyed(pivots: np.ndarray, width: int, length2: float) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            away = _distances(_lift(_matrix(batch.column("v"), width), batch.column("norm2").to_numpy(), length2), pivots)
            nearest = away.argmin(axis=1) if len(away) else np.empty(0, np.int64)
            yield pa.RecordBatch.from_arrays(
                [batch.column("vec_id"), batch.column("v"), pa.array(nearest.astype(np.int32)), pa.array(away[np.arange(len(away)), nearest])],
                ["vec_id", "v", "pivot", "distance"])
    return run


def _routed(pivots: np.ndarray, width: int, length2: float, reach: dict[int, tuple[float, float]], own_only: bool):
    """Each query once for its nearest pivot or for every pivot that can matter, with its distance ``at`` and the ``radius`` around itself that can."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        cells = np.array(sorted(reach), np.int64)
        near, far = (np.array([reach[c][i] for c in cells.tolist()]) for i in (0, 1))
        for batch in batches:
            v = _matrix(batch.column("v"), width)
            away = _distances(np.c_[v, np.zeros(len(v))], pivots[cells])
            floor = batch.column("floor").to_numpy()
            if own_only:
                row, cell = np.arange(len(v)), away.argmin(axis=1) if len(v) else np.empty(0, np.int64)
            else:
                row, cell = np.nonzero(_bound((v ** 2).sum(axis=1)[:, None], length2, near, far, away) >= floor[:, None])
            both2 = (v ** 2).sum(axis=1) + length2
            radius = np.sqrt(np.maximum(0, both2 * (1 + 2 * SLACK) + 2e-6 - 2 * floor)) * (1 + SLACK)
            taken = pa.array(row)
            yield pa.RecordBatch.from_arrays(
                [*(batch.column(c).take(taken) for c in ("query_id", "v", "floor", "part")), pa.array(cells[cell].astype(np.int32)),
                 pa.array(away[row, cell]), pa.array(radius[row])],
                ["query_id", "v", "floor", "part", "pivot", "at", "radius"])
    return run


def _searched(width: int, length2: float, k: int) -> Callable[[pa.Table, pa.Table], pa.Table]:
    def run(queries: pa.Table, vectors: pa.Table) -> pa.Table:
        query_ids = queries["query_id"].to_numpy()
        row, vec, score = top_in_block(
            _matrix(queries["v"], width), query_ids, queries["at"].to_numpy(), queries["floor"].to_numpy().copy(),
            _matrix(vectors["v"], width), vectors["vec_id"].to_numpy(), vectors["distance"].to_numpy(), length2, k)
        return pa.table({"query_id": query_ids[row], "vec_id": vec, "score": score})
    return run


def top_products(vectors: DataFrame, queries: str = "vec_id % 20 = 0", k: int = 20, scale: int = 64, n_pivots: int = 32,
                 block_vectors: int = 8192, block_queries: int = 8192) -> DataFrame:
    """The k vectors with the highest inner product for every row that the SQL condition ``queries`` selects.

    Components count as ``floor(scale * x)``.  Returns ``query_id, rank, vec_id, score``, ranks from 1, ties
    to the smaller vec_id, fewer rows where there are fewer vectors, and never the query itself.  Rows
    without an id or with a null or non-finite component take no part; shorter vectors count as having
    zeros at the end.  A vec_id that repeats is found as often as it occurs, but asks only once.

    Pivots are ``n_pivots`` vectors chosen by hash; all vectors are indexed.  Both sides of a pivot are
    cut into blocks of about ``block_vectors`` and ``block_queries``, so no task depends on how many
    vectors are alike.
    """
    whole = checkpointed(vectors.select("vec_id", "embedding").mapInArrow(_scaled(scale), "vec_id long, v binary, width int, norm2 double"))
    size = whole.agg(F.max("width"), F.max("norm2"), F.count("*")).first()
    asked = whole.where(queries).groupBy(F.col("vec_id").alias("query_id")).agg(F.min("v").alias("v")).withColumn("floor", F.lit(float("-inf")))
    if not size[2]:
        return asked.selectExpr("query_id", "1 AS rank", "query_id AS vec_id", "0L AS score")
    width, length2 = size[0], size[1]
    sample = whole.select("v", "norm2").distinct().orderBy(F.xxhash64("v"), "v").limit(n_pivots).toArrow()
    pivots = _lift(_matrix(sample["v"], width), sample["norm2"].to_numpy(), length2)
    keyed = checkpointed(whole.mapInArrow(_keyed(pivots, width, length2), "vec_id long, v binary, pivot int, distance double"))
    cells = keyed.groupBy("pivot").agg(F.count("*").alias("n"), F.min("distance"), F.max("distance")).collect()
    reach = {c[0]: (c[2], c[3]) for c in cells}
    blocks = F.create_map(*(F.lit(x) for c in cells for x in (c[0], math.ceil(c[1] / block_vectors))))
    dealt = keyed.withColumn("block", F.pmod(F.xxhash64("vec_id"), blocks[F.col("pivot")]))

    def search(routed: DataFrame) -> DataFrame:
        place = ["pivot", "block", "part"]
        needed = routed.groupBy("pivot", "block", F.col("part").alias("asking")).agg(
            F.min(F.col("at") - F.col("radius")).alias("near"), F.max(F.col("at") + F.col("radius")).alias("far"))
        sent = dealt.join(needed, ["pivot", "block"]).where(F.col("distance").between(F.col("near"), F.col("far")))
        sent = sent.select("pivot", "block", F.col("asking").alias("part"), "vec_id", "v", "distance")
        return (routed.groupBy(*place).cogroup(sent.groupBy(*place))
                .applyInArrow(_searched(width, length2, k), "query_id long, vec_id long, score long"))

    route = "query_id long, v binary, floor double, part long, pivot int, at double, radius double"
    home = checkpointed(asked.withColumn("part", F.lit(0).cast("long")).mapInArrow(_routed(pivots, width, length2, reach, True), route))
    at_home = {r["pivot"]: r["count"] for r in home.groupBy("pivot").count().collect()}
    # Queries stand in the order of their pivots and are cut into groups of block_queries.
    before = dict(zip(reach, accumulate((at_home.get(c, 1) for c in reach), initial=0), strict=False))
    start, count = (F.create_map(*(F.lit(x).cast("long") for c in reach for x in (c, of(c))))[F.col("pivot")] for of in (before.get, lambda c: at_home.get(c, 1)))
    home = home.withColumn("part", F.floor((start + F.pmod(F.xxhash64("query_id"), count)) / block_queries))
    first = search(home.withColumn("block", F.lit(0).cast("long")))
    floors = (first.groupBy("query_id").agg(F.count("*").alias("n"), F.min("score").alias("kth"))
              .where(F.col("n") >= k).select("query_id", F.col("kth").cast("double").alias("known")))
    bounded = home.join(floors, "query_id", "left").select("query_id", "v", F.coalesce("known", "floor").alias("floor"), "part")
    every_block = F.explode(F.sequence(F.lit(0).cast("long"), blocks[F.col("pivot")].cast("long") - 1))
    found = search(checkpointed(bounded.mapInArrow(_routed(pivots, width, length2, reach, False), route)).withColumn("block", every_block))
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id"))
    return found.withColumn("rank", rank).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")

"""Exact top-k by inner product over a pivot-distance index.

Every vector is keyed by its nearest pivot and its distance to that pivot, so vectors of one
pivot sorted by distance form rings.  The triangle inequality bounds how near a query can be
to a ring, and so how large an inner product any vector in it can have.  A query visits rings
in order of that bound and stops at the first that cannot beat its k-th best score.  Index
and queries are dealt to slices of bounded size, and each pair of slices is one group.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from chanlens.llm.vectors import matrix, usable

PIVOTS = 64
SAMPLE = 2048
SLICE_VECTORS = 16_384
SLICE_QUERIES = 8_192
RING = 128


def rounded(vectors: DataFrame, scale: int = 1024) -> DataFrame:
    """Each component x as floor(scale * x)."""
    return vectors.withColumn("vector", F.transform("vector", lambda x: F.floor(x * scale).cast("long")))


def top_k(vectors: DataFrame, is_query: Column, k: int = 10) -> DataFrame:
    """``query_id, rank, vec_id, score``: each query's ``k`` best among all other vectors.

    ``vectors`` has ``vec_id`` and ``embedding``; components are compared as
    ``floor(1024 x)``, scores are integers, and ties go to the smaller id.  Candidates are as long
    as the query, and one with fewer of them gets all.  See ``vectors.usable`` for the vectors that take no part.
    """
    index = rounded(usable(vectors))
    # Pivots, and a first lower bound for every query's k-th score, come from a fixed sample.
    drawn = index.orderBy(F.xxhash64("vec_id")).limit(SAMPLE).toPandas()
    samples = {size: (some["vec_id"].to_numpy(), np.array(some["vector"].tolist(), np.float64))
               for size, some in drawn.groupby(drawn["vector"].map(len))}
    count = index.count()
    slices, query_slices = (F.lit(max(1, -(-count // n))) for n in (SLICE_VECTORS, SLICE_QUERIES))

    def dealt(rows: DataFrame, own: str, own_slices: Column, other: str, others: Column) -> DataFrame:
        return rows.select(
            "vec_id", "vector", F.size("vector").alias("size"), F.pmod(F.xxhash64("vec_id"), own_slices).cast("int").alias(own),
            F.explode(F.sequence(F.lit(0), others.cast("int") - 1)).alias(other))

    queries = index.where(is_query)
    query_slices = F.lit(max(1, -(-queries.count() // SLICE_QUERIES)))
    left = dealt(index, "i", slices, "q", query_slices).groupBy("size", "i", "q")
    right = dealt(queries, "q", query_slices, "i", slices).groupBy("size", "i", "q")

    def search(these: pa.Table, those: pa.Table) -> pa.Table:
        if not len(these) or not len(those):
            return pa.table({n: pa.array([], pa.int64()) for n in ("query_id", "vec_id", "score")})
        ids, x = these.column("vec_id").to_numpy(), matrix(these.column("vector"))
        query_ids, q = those.column("vec_id").to_numpy(), matrix(those.column("vector"))
        exact = max(abs(x).max(), abs(q).max()) < 2 ** 52 / x.shape[1] / max(abs(x).max(), 1)
        points, asked = x.astype(np.float64), q.astype(np.float64)
        # A length too rare for the sample takes its pivots from the slice.
        sample_ids, sample = samples.get(x.shape[1], (ids[:SAMPLE], points[:SAMPLE]))
        pivots = sample[:PIVOTS]
        far = distances(points, pivots)
        pivot = far.argmin(axis=1)
        far = far[np.arange(len(x)), pivot]
        order = np.lexsort((far, pivot))
        ids, far, pivot, points, x = (a[order] for a in (ids, far, pivot, points, x))
        starts = np.flatnonzero(np.append(True, pivot[1:] != pivot[:-1]))
        rings = np.unique(np.concatenate([np.arange(s, e, RING) for s, e in
                                          zip(starts, np.append(starts[1:], len(x)))]))
        ends = np.append(rings[1:], len(x))
        norm = (points ** 2).sum(axis=1)
        to_pivot = distances(asked, pivots)[:, pivot[rings]]
        gap = np.maximum(0, np.maximum(to_pivot - far[ends - 1], far[rings] - to_pivot))
        bound = ((asked ** 2).sum(axis=1)[:, None] + np.maximum.reduceat(norm, rings) - gap ** 2) / 2
        # More than rounding can take off a distance or a score.
        slack = 1e-6 * (1 + sum((part ** 2).sum(axis=1).max() for part in (asked, points, sample)))
        first = asked @ sample.T
        first[query_ids[:, None] == sample_ids] = -np.inf
        floor = (np.partition(first, -k, axis=1)[:, -k] - slack if first.shape[1] >= k
                 else np.full(len(q), -np.inf))
        best = [(np.zeros(0, np.int64), np.zeros(0, np.int64))] * len(q)
        values = (points, asked) if exact else (x, q)
        for ring in np.argsort(-bound.max(axis=0)):
            open_ = np.flatnonzero(bound[:, ring] + slack >= floor)
            if not len(open_):
                continue
            low, high = rings[ring], ends[ring]
            scores = values[1][open_] @ values[0][low:high].T
            better = (scores >= floor[open_][:, None]) & (query_ids[open_][:, None] != ids[low:high])
            for at in np.flatnonzero(better.any(axis=1)):
                one = open_[at]
                score = np.concatenate([best[one][0], scores[at, better[at]].astype(np.int64)])
                vec = np.concatenate([best[one][1], ids[low:high][better[at]]])
                kept = np.lexsort((vec, -score))[:k]
                best[one] = score[kept], vec[kept]
                if len(kept) == k:
                    floor[one] = max(floor[one], score[kept[-1]])
        sizes = [len(score) for score, _ in best]
        return pa.table({"query_id": pa.array(np.repeat(query_ids, sizes), pa.int64()),
                         "vec_id": pa.array(np.concatenate([v for _, v in best]), pa.int64()),
                         "score": pa.array(np.concatenate([s for s, _ in best]), pa.int64())})

    found = left.cogroup(right).applyInArrow(search, "query_id long, vec_id long, score long")
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id"))
    return (found.withColumn("rank", rank).where(F.col("rank") <= k)
            .select("query_id", "rank", "vec_id", "score"))


def distances(points: np.ndarray, pivots: np.ndarray) -> np.ndarray:
    """Euclidean distance of every point to every pivot."""
    square = (points ** 2).sum(1)[:, None] + (pivots ** 2).sum(1) - 2 * points @ pivots.T
    return np.sqrt(np.maximum(square, 0))

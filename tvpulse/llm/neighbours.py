"""Nearest neighbours by a few stable projections in a kd-tree.

Gaussian projections keep distances in distribution: a squared projected
distance is the true one times a chi-square variable.  A query therefore
visits leaves by growing projected distance, checks their vectors exactly, and
stops once a nearer vector would have shown up by now with high probability.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tvpulse.session import materialize

PROJECTIONS = 8
STOP = 18.17  # a chi-square variable with 8 degrees of freedom stays below this with probability 0.98
LEAF = 64
STEP = 4
CANDIDATES = 1 << 14
QUERIES = 1 << 14


def leaves(points: np.ndarray) -> list[np.ndarray]:
    """Rows of each kd-tree leaf, halved at the median of the widest axis."""
    done, todo = [], [np.arange(len(points))]
    while todo:
        rows = todo.pop()
        if len(rows) <= LEAF:
            done.append(rows)
            continue
        part = points[rows]
        axis = int(np.ptp(part, axis=0).argmax())
        order = np.argpartition(part[:, axis], len(rows) // 2)
        todo += [rows[order[:len(rows) // 2]], rows[order[len(rows) // 2:]]]
    return done


def search(ids: np.ndarray, vectors: np.ndarray, query_ids: np.ndarray, queries: np.ndarray, k: int,
           largest: float) -> tuple[np.ndarray, np.ndarray]:
    """The ``k`` best (ids, inner products) per query, padded with -inf; ``largest`` bounds all squared lengths.

    One more coordinate gives all vectors the same length, which turns the largest product into the least distance.
    """
    extra = np.sqrt(np.maximum(largest - (vectors**2).sum(axis=1), 0))
    plane = np.random.default_rng(9).normal(size=(vectors.shape[1] + 1, PROJECTIONS))
    points = vectors @ plane[:-1] + extra[:, None] * plane[-1]
    tree = leaves(points)
    low, high = (np.array([f(points[rows], axis=0) for rows in tree]) for f in (np.min, np.max))
    member = np.full((len(tree) + STEP, LEAF), -1)
    for row, rows in zip(member, tree):
        row[:len(rows)] = rows
    best_ids = np.full((len(queries), k), np.iinfo(np.int64).max)
    best = np.full((len(queries), k), -np.inf)
    for start in range(0, len(queries), 128):
        block = slice(start, start + 128)
        projected = queries[block] @ plane[:-1]
        away = np.maximum(np.maximum(low - projected[:, None], projected[:, None] - high), 0)
        distance = (away**2).sum(axis=2)
        order = np.argsort(distance, axis=1)
        distance = np.take_along_axis(distance, order, axis=1)
        order = np.pad(order, ((0, 0), (0, STEP)), constant_values=len(tree))
        length = (queries[block]**2).sum(axis=1) + largest
        going = np.arange(len(projected))
        for step in range(0, len(tree), STEP):
            radius = np.maximum(length[going] - 2 * best[start + going, -1], 0)
            going = going[(distance[going, step] <= STOP * radius) | (distance[going, step] == 0)]
            if not len(going):
                break
            at = start + going
            rows = member[order[going, step:step + STEP]].reshape(len(going), -1)
            score = np.einsum("qcd,qd->qc", vectors[rows], queries[at])
            score[(rows < 0) | (ids[rows] == query_ids[at, None])] = -np.inf
            score = np.concatenate([best[at], score], axis=1)
            found = np.concatenate([best_ids[at], ids[rows]], axis=1)
            chosen = np.lexsort((found, -score), axis=1)[:, :k]
            best[at] = np.take_along_axis(score, chosen, axis=1)
            best_ids[at] = np.take_along_axis(found, chosen, axis=1)
    return best_ids, best


def nearest(vectors: DataFrame, queries: DataFrame, k: int = 20, key: str = "vec_id",
            vector: str = "embedding") -> DataFrame:
    """(query_id, rank, key, score): the ``k`` vectors with the largest inner product for each query.

    Every vector is indexed, in blocks, and every block of queries meets every
    block of vectors.  A vector that is null, empty, zero or holds a null or a
    non-finite number takes no part, and vectors meet only those of their own
    dimension.  A query doesn't find itself.  Ties go to the smaller key.
    """
    def usable(df: DataFrame) -> DataFrame:
        values = df.select(F.col(key).cast("long").alias("id"), F.col(vector).cast("array<double>").alias("v"))
        finite = F.forall("v", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
        return materialize(values.where(F.col("id").isNotNull() & finite & F.exists("v", lambda x: x != 0)), "vectors")

    rows, asked = usable(vectors), usable(queries)
    squares = F.aggregate("v", F.lit(0.0), lambda a, x: a + x * x)
    count, largest = rows.agg(F.count(F.lit(1)), F.max(squares)).first()
    sides = 1 + count // CANDIDATES, 1 + asked.count() // QUERIES
    block = lambda n: F.pmod(F.xxhash64("id"), F.lit(n)).cast("int")
    every = lambda n: F.explode(F.sequence(F.lit(0), F.lit(n - 1)))
    left = rows.select(F.size("v").alias("size"), block(sides[0]).alias("c"), every(sides[1]).alias("q"), "id", "v")
    right = asked.select(F.size("v").alias("size"), every(sides[0]).alias("c"), block(sides[1]).alias("q"), "id", "v")

    def join(table: pa.Table, others: pa.Table) -> pa.Table:
        if not len(table) or not len(others):
            return pa.table({"query_id": pa.array([], pa.int64()), "id": pa.array([], pa.int64()),
                             "score": pa.array([], pa.float64())})
        (ids, values), (query_ids, wanted) = (
            (t["id"].to_numpy(), t["v"].combine_chunks().flatten().to_numpy().reshape(len(t), -1))
            for t in (table, others))
        found, score = search(ids, values, query_ids, wanted, k, largest)
        real = np.isfinite(score)
        return pa.table({"query_id": np.repeat(query_ids, real.sum(axis=1)), "id": found[real], "score": score[real]})

    keys = ["size", "c", "q"]
    pairs = left.groupBy(*keys).cogroup(right.groupBy(*keys)).applyInArrow(join, "query_id long, id long, score double")
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "id")
    return (pairs.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
            .select("query_id", "rank", F.col("id").alias(key), "score"))

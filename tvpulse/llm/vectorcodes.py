"""Short codes for vectors, from codebooks learned in exact integer arithmetic.

Components are scaled to integers, and a vector is cut into parts with a
codebook each.  Distances come from matrix products in float64: integers are
split into limbs so small that no product sum reaches 2**53, and the partial
products are put together in int64.  Codes and codebooks are therefore the same
on every machine and for every split of the rows over tasks.

Only codebooks and one sum per codebook entry and task leave the executors.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tvpulse.session import materialize

SCALE = 1024
BLOCK = 4096
EXACT_BITS = 53


def limbs(x: np.ndarray, bits: int) -> list[np.ndarray]:
    """``x`` as float64 arrays of at most ``bits`` bits, lowest first; only the last one has a sign."""
    found = []
    while x.size and max(int(x.max()), -int(x.min())) > 1 << bits:
        found.append((x & ((1 << bits) - 1)).astype(np.float64))
        x = x >> bits
    return [*found, x.astype(np.float64)]


def dot_products(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Exact products of all rows of two int64 matrices; the results must fit into int64."""
    bits = (EXACT_BITS - max(a.shape[1] - 1, 0).bit_length()) // 2
    total = np.zeros((len(a), len(b)), np.int64)
    right = limbs(b, bits)
    for i, x in enumerate(limbs(a, bits)):
        for j, y in enumerate(right):
            total += (x @ y.T).astype(np.int64) << (bits * (i + j))
    return total


def nearest(rows: np.ndarray, book: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Nearest codebook entry of every row, the lower index on ties, and its squared distance."""
    distances = (book * book).sum(axis=1) - 2 * dot_products(rows, book)
    codes = distances.argmin(axis=1)
    return codes, distances[np.arange(len(rows)), codes] + (rows * rows).sum(axis=1)


@dataclass
class Codebooks:
    """One int64 matrix of entries per part, and where the parts begin and end in a vector."""

    books: list[np.ndarray]
    bounds: list[int]

    def cut(self, rows: np.ndarray) -> list[np.ndarray]:
        return [rows[:, a:b] for a, b in zip(self.bounds, self.bounds[1:])]

    def assign(self, rows: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Codes (one column per part) and squared distance of every row."""
        found = [nearest(part, book) for part, book in zip(self.cut(rows), self.books)]
        return np.stack([c for c, _ in found], axis=1), sum(e for _, e in found)

    def restore(self, codes: np.ndarray) -> np.ndarray:
        """The vectors that codes stand for, in the original scale."""
        return np.concatenate([book[codes[:, k]] for k, book in enumerate(self.books)], axis=1) / SCALE

    def digest(self) -> str:
        """SHA-256 of all components, by part, entry and position."""
        return hashlib.sha256(",".join(str(v) for book in self.books for v in book.ravel().tolist()).encode()).hexdigest()


def integer_vectors(df: DataFrame, key: str = "vec_id", vector: str = "embedding", label: str = "label") -> DataFrame:
    """(key, label, vector) with the scaled components rounded down, written once.

    Left out are vectors that are null or empty, or hold a null or a component
    that isn't finite or so large that a squared distance wouldn't fit into 64 bits.
    So are vectors of another length than that of the smallest remaining key.
    """
    v = F.col(vector)
    largest = F.sqrt(F.lit(2.0 ** 60) / F.size(v)) / SCALE
    usable = F.forall(v, lambda x: x.isNotNull() & (F.abs(x.cast("double")) < largest))
    rows = df.where((F.size(v) > 0) & usable).select(
        F.col(key).alias("key"), F.col(label).alias("label"),
        F.transform(v, lambda x: F.floor(x.cast("double") * SCALE)).alias("vector"))
    rows = materialize(rows, "integer-vectors")
    first = rows.orderBy(F.asc_nulls_last("key"), "vector").select(F.size("vector")).first()
    return rows.where(F.size("vector") == first[0]) if first else rows


def _matrices(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[pa.RecordBatch, np.ndarray]]:
    for batch in batches:
        for start in range(0, batch.num_rows, BLOCK):
            block = batch.slice(start, BLOCK)
            flat = block.column("vector").flatten().to_numpy(zero_copy_only=False)
            yield block, flat.reshape(block.num_rows, -1)


def _sums(rows: DataFrame, books: Codebooks) -> list:
    """Per part and used entry: the number of its vectors and their sums, one row each."""
    widest = max(b - a for a, b in zip(books.bounds, books.bounds[1:]))
    names = [f"s{i}" for i in range(widest)]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals = [np.zeros((len(book), widest + 1), np.int64) for book in books.books]
        for _, matrix in _matrices(batches):
            codes, _ = books.assign(matrix)
            for total, code, part in zip(totals, codes.T, books.cut(matrix)):
                order = np.argsort(code, kind="stable")
                used, starts, counts = np.unique(code[order], return_index=True, return_counts=True)
                total[used, 0] += counts
                total[used, 1:part.shape[1] + 1] += np.add.reduceat(part[order], starts, axis=0)
        for k, total in enumerate(totals):
            used = np.flatnonzero(total[:, 0])
            yield pa.RecordBatch.from_arrays(
                [pa.array(np.full(len(used), k, np.int32)), pa.array(used.astype(np.int32)), *map(pa.array, total[used].T)],
                ["part", "entry", "n", *names])

    partial = rows.select("vector").mapInArrow(run, "part int, entry int, " + ", ".join(f"{n} long" for n in ["n", *names]))
    return partial.groupBy("part", "entry").agg(*[F.sum(F.col(n).cast("decimal(38,0)")).alias(n) for n in ["n", *names]]).collect()


def train(rows: DataFrame, parts: int = 4, size: int = 256, rounds: int = 4) -> Codebooks | None:
    """Codebooks of at most ``size`` entries for the rows of ``integer_vectors``; none without rows.

    They start as the vectors with the smallest keys.  Each round moves every entry
    to the mean of the parts nearest to it, rounded down; unused entries stay.
    """
    seeds = [r.vector for r in rows.orderBy(F.asc_nulls_last("key"), "vector").limit(size).collect()]
    if not seeds:
        return None
    start = np.array(seeds, np.int64)
    books = Codebooks([], [start.shape[1] * k // parts for k in range(parts + 1)])
    books.books = [part.copy() for part in books.cut(start)]
    for _ in range(rounds):
        for row in _sums(rows, books):
            book = books.books[row.part]
            book[row.entry] = [int(row[3 + i]) // int(row.n) for i in range(book.shape[1])]
    return books


def encode(rows: DataFrame, books: Codebooks | None) -> DataFrame:
    """(key, label, code, error) for the rows of ``integer_vectors``.

    ``code`` holds two hexadecimal digits per part, ``error`` is the squared
    distance, in scaled units, between the vector and what its code stands for.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block, matrix in _matrices(batches):
            codes, errors = books.assign(matrix)
            digits, width = codes.astype(np.uint8).tobytes().hex(), 2 * codes.shape[1]
            yield pa.RecordBatch.from_arrays(
                [block.column("key"), block.column("label"),
                 pa.array([digits[i:i + width] for i in range(0, len(digits), width)], pa.string()), pa.array(errors)],
                ["key", "label", "code", "error"])

    kinds = dict(rows.dtypes)
    return rows.mapInArrow(run, f"key {kinds['key']}, label {kinds['label']}, code string, error long")


def with_label_errors(codes: DataFrame) -> DataFrame:
    """``codes`` with ``label_error``: the errors summed over equal labels, nulls together."""
    codes = materialize(codes, "vector-codes")
    totals = codes.groupBy(F.col("label").alias("_label")).agg(F.sum("error").alias("label_error"))
    return codes.join(totals, F.col("label").eqNullSafe(F.col("_label"))).drop("_label")

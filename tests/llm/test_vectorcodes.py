"""Vector codes against the same steps in plain Python integers, on made-up vectors."""

import math
import random

import numpy as np
import pytest

from tvpulse.llm import vectorcodes as V


def brute_force(vectors, size, rounds, parts=4):
    rows = [[math.floor(1024 * x) for x in v] for _, v in sorted(vectors)]
    width = len(rows[0]) // parts
    cut = lambda r, k: r[k * width:(k + 1) * width]
    books = [[cut(r, k) for r in rows[:size]] for k in range(parts)]

    def assign(r, k):
        return min((sum((x - y) ** 2 for x, y in zip(cut(r, k), entry)), i) for i, entry in enumerate(books[k]))

    for _ in range(rounds):
        for k in range(parts):
            groups = {}
            for r in rows:
                groups.setdefault(assign(r, k)[1], []).append(cut(r, k))
            for i, members in groups.items():
                books[k][i] = [sum(column) // len(members) for column in zip(*members)]
    codes = [[assign(r, k) for k in range(parts)] for r in rows]
    return books, [("".join(f"{i:02x}" for _, i in c), sum(e for e, _ in c)) for c in codes]


@pytest.mark.parametrize("scale", [1, 30_000])
def test_codes_equal_integer_arithmetic(spark, scale):
    picked = random.Random(scale)
    vectors = [(3 * i, [picked.uniform(-scale, scale) for _ in range(8)]) for i in range(120)]
    vectors += [(1000 + i, vectors[7][1]) for i in range(40)]
    df = spark.createDataFrame([(i, v, i % 3 or None) for i, v in vectors], "vec_id long, embedding array<double>, label int")
    rows = V.integer_vectors(df.repartition(5))
    books = V.train(rows, size=16)
    expected_books, expected = brute_force(vectors, 16, 4)
    assert [b.tolist() for b in books.books] == expected_books
    found = {r.key: r for r in V.with_label_errors(V.encode(rows, books)).collect()}
    assert [(found[i].code, found[i].error) for i, _ in vectors] == expected
    for label in (None, 1, 2):
        same = [r for r in found.values() if r.label == label]
        assert {r.label_error for r in same} == {sum(r.error for r in same)}


def test_products_of_large_integers_are_exact():
    numbers = np.random.default_rng(1)
    a, b = (numbers.integers(-2**29, 2**29, (5, 16)) for _ in range(2))
    assert V.dot_products(a, b).tolist() == [[sum(x * y for x, y in zip(r, s)) for s in b.tolist()] for r in a.tolist()]


def test_unusable_vectors_take_no_part(spark):
    good = [0.5, -0.25, 1.0, 0.0]
    rows = [(5, good), (6, None), (7, []), (8, [0.5, None, 1.0, 0.0]), (9, [float("nan")] * 4), (10, [float("inf")] * 4),
            (11, good + good), (12, [1e300] * 4), (5, good), (None, good)]
    df = spark.createDataFrame([(i, v, 1, "x") for i, v in rows], "vec_id long, embedding array<double>, label int, key string")
    kept = V.integer_vectors(df)
    assert sorted((r.key or 0) for r in kept.collect()) == [0, 5, 5]
    books = V.train(kept)
    assert [(r.code, r.error) for r in V.encode(kept, books).collect()] == [("00000000", 0)] * 3
    assert books.restore(np.zeros((1, 4), int)).tolist() == [good]


def test_an_empty_table_has_no_codes(spark):
    rows = V.integer_vectors(spark.createDataFrame([], "vec_id long, embedding array<float>, label int"))
    assert V.train(rows) is None and V.with_label_errors(V.encode(rows, None)).collect() == []

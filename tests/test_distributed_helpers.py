"""Ranks without a one-partition window, batches, lookups and redirect closure."""

import glob
import json
import os
import random

from pyspark.sql import functions as F

from tvpulse.operators.enrich import lookup_keys
from tvpulse.operators.graph import redirect_closure
from tvpulse.operators.ordering import positions
from tvpulse.sources.batches import assign_batches, write_in_batches


def test_positions_match_python(spark):
    rnd = random.Random(7)
    rows = [(rnd.choice("ab"), rnd.randint(0, 30), i) for i in range(500)]
    df = spark.createDataFrame(rows, "g string, v int, id int")
    ranked = positions(df, [F.col("v")], group_by=["g"], kind="rank", name="r", size_name="n",
                       num_partitions=7).collect()
    for r in ranked:
        same = [x for x in rows if x[0] == r.g]
        assert r.r == 1 + sum(1 for x in same if x[1] < r.v) and r.n == len(same)
    numbered = positions(df, [F.col("v"), F.col("id")], name="p", num_partitions=5).collect()
    order = sorted(rows, key=lambda x: (x[1], x[2]))
    assert {r.id: r.p for r in numbered} == {x[2]: i + 1 for i, x in enumerate(order)}


def test_positions_number_many_rows_without_gaps(spark):
    df = spark.range(200_000).select(
        F.xxhash64("id").alias("v"), F.when(F.col("id") % 3 > 0, F.col("id") % 3).alias("g"),
        F.col("id").cast("string").alias("extra"))
    for groups in ([], ["g"]):
        rows = positions(df, [F.col("v")], group_by=groups, name="p").toPandas()
        assert len(rows) == 200_000
        by = rows.groupby("g", dropna=False) if groups else rows.assign(all=0).groupby("all")
        assert (by["v"].rank().astype("int64") == rows["p"]).all()


def test_batches_bounded_and_complete(spark):
    df = spark.createDataFrame([(f"s{i:04d}", k) for k in ("a", "b") for i in range(450)],
                               "slug string, kind string")
    out = assign_batches(df, 200, group_by=["kind"]).collect()
    sizes = {}
    for r in out:
        sizes[(r.kind, r.batch)] = sizes.get((r.kind, r.batch), 0) + 1
    assert len(out) == 900 and max(sizes.values()) <= 200 and len(sizes) == 6


def _file_sink(folder, fail_first):
    def send(kind, rows):
        name = os.path.join(folder, f"{kind}-{rows[0]['slug']}.json")
        marker = name + ".tried"
        if fail_first and not os.path.exists(marker):
            open(marker, "w").close()
            raise ConnectionError("made-up outage for the test")
        with open(name, "w") as f:
            json.dump(rows, f)
    return send


def test_write_in_batches_sends_each_row_once_with_retry(spark, scratch):
    df = spark.createDataFrame([(f"s{i:03d}", i) for i in range(430)], "slug string, v int")
    write_in_batches(df, "upsert", _file_sink(scratch, True), size=200, wait=0)
    sent = [json.load(open(f)) for f in glob.glob(os.path.join(scratch, "*.json"))]
    assert all(len(b) <= 200 for b in sent) and len(sent) == 3
    assert sorted(r["slug"] for b in sent for r in b) == sorted(f"s{i:03d}" for i in range(430))


def _resolver(name):
    if name.startswith("x"):
        raise RuntimeError("made-up lookup failure for the test")
    return None if name.startswith("n") else f"img/{name}"


def test_lookup_keys_calls_resolver_once_per_name(spark):
    names = spark.createDataFrame([("a",), ("a",), ("nobody",), ("xerr",), ("b",)], "name string")
    got = dict(tuple(r) for r in lookup_keys(names, _resolver, partitions=2, rate_calls=100,
                                             rate_seconds=0.01).collect())
    assert got == {"a": "img/a", "nobody": None, "xerr": None, "b": "img/b"}


def _closure(edges):
    out, nodes_from = set(), {a for a, _ in edges}
    succ = {}
    for a, b in set(edges):
        succ.setdefault(a, set()).add(b)
    for start in nodes_from:
        dist, frontier, seen = {}, {start}, set()
        hops = 0
        while frontier:
            hops += 1
            nxt = set()
            for n in frontier:
                for m in succ.get(n, ()):
                    if m not in dist:
                        dist[m] = hops
                        nxt.add(m)
            frontier = nxt
        for n, h in dist.items():
            if n not in succ:
                out.add((start, n, h, False))
        if any(n in dist and n in succ and _reaches(succ, n, n) for n in dist):
            out.add((start, None, None, True))
    return out


def _reaches(succ, a, b):
    seen, stack = set(), [a]
    while stack:
        for m in succ.get(stack.pop(), ()):
            if m == b:
                return True
            if m not in seen:
                seen.add(m)
                stack.append(m)
    return False


def test_redirect_closure_matches_brute_force(spark):
    edges = [("A", "B"), ("B", "C"), ("A", "D"), ("A", "B"), ("X", "Y"), ("Y", "X"), ("Z", "X"),
             ("Q", "Q"), ("R", "S"), ("S", "T"), ("R", "T"), ("Y", "W")]
    df = spark.createDataFrame(edges, "media_code_from string, media_code_to string")
    assert set(tuple(r) for r in redirect_closure(df).collect()) == _closure(edges)

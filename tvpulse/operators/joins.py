"""Joins against dimension tables without unbounded broadcasts or hot keys.

The watch log's content and user keys are heavily skewed: one programme can
hold a large share of all rows.  A dimension is broadcast only after its row
count is checked against a bound; above the bound the join is salted, so the
fact side of a hot key spreads over ``salt_buckets`` tasks while each
dimension row is copied once per bucket.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

MAX_BROADCAST_ROWS = 500_000
SALT_BUCKETS = 32


def lookup_join(fact: DataFrame, dim: DataFrame, on: list[str], how: str = "inner",
                max_broadcast_rows: int = MAX_BROADCAST_ROWS,
                salt_buckets: int = SALT_BUCKETS,
                salt_by: list[str] | None = None) -> DataFrame:
    """Join ``fact`` to ``dim`` on the columns ``on`` (same names on both sides).

    ``how`` is inner, left, left_semi or left_anti: the joins in which every
    fact row is matched independently, so salting cannot change the result.
    The size check stops counting once the bound is exceeded.
    """
    if how not in ("inner", "left", "left_semi", "left_anti"):
        raise ValueError(f"unsupported join type for a lookup: {how}")
    if dim.limit(max_broadcast_rows + 1).count() <= max_broadcast_rows:
        return fact.join(F.broadcast(dim), on, how)
    cols = salt_by or [n for n, t in fact.dtypes if not t.startswith("map")]
    salted_fact = fact.withColumn(
        "_salt", F.pmod(F.xxhash64(*[F.col(c) for c in cols]), F.lit(salt_buckets)))
    salted_dim = dim.withColumn(
        "_salt", F.explode(F.sequence(F.lit(0), F.lit(salt_buckets - 1))))
    return salted_fact.join(salted_dim, [*on, "_salt"], how).drop("_salt")

"""Mixing of sources to target weights by Poisson replication.

A document's number of copies is drawn from a Poisson distribution whose mean
is its source's target repetition rate.  The draw inverts the distribution at
a hash of the document, so it is the same in every run and on every retry.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tvpulse.session import materialize


def tempered_rates(docs: DataFrame, source: str = "source", exponent: float = 0.5) -> DataFrame:
    """(source, rate): weights proportional to count**exponent, the expected total staying that of ``docs``.

    A null source is a source of its own.
    """
    counts = materialize(docs.groupBy(F.col(source).alias("source")).agg(F.count(F.lit(1)).alias("n")), "sources")
    total = counts.agg(F.sum("n").alias("all"), F.sum(F.pow("n", F.lit(exponent))).alias("weights"))
    return materialize(counts.crossJoin(F.broadcast(total)).select(
        "source", (F.pow("n", F.lit(exponent)) / F.col("weights") * F.col("all") / F.col("n")).alias("rate")), "rates")


def poisson(uniform: Column, rate: Column) -> Column:
    """The smallest count whose cumulative Poisson probability exceeds ``uniform``.

    Sums run in logarithms, so large rates don't underflow; the last count
    looked at lies 12 standard deviations above the mean.
    """
    last = F.ceil(rate + 12 * F.sqrt(rate) + 20).cast("int")
    start = F.struct((-rate).alias("log"), F.exp(-rate).alias("below"), F.lit(0).alias("count"))

    def step(state: Column, k: Column) -> Column:
        log = state["log"] + F.log(rate) - F.log(k)
        return F.struct(log.alias("log"), (state["below"] + F.exp(log)).alias("below"),
                        (state["count"] + (state["below"] <= uniform).cast("int")).alias("count"))

    drawn = F.aggregate(F.sequence(F.lit(1), last), start, step, lambda s: s["count"])
    return F.when(rate > 0, drawn).otherwise(0)


def mix_sources(docs: DataFrame, rates: DataFrame, key: str = "doc_id", text: str = "text",
                source: str = "source", seed: int = 17) -> DataFrame:
    """``docs`` with each row repeated by its draw, in an order shuffled over all rows.

    ``rates`` holds (source, rate) with one row per source; a source without a
    rate, or with rate 0, is left out.  Rows equal in ``key`` and ``text`` share
    their draw.  The columns stay those of ``docs``.
    """
    packed = docs.select(F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("row"))
    row = F.col("row")
    place = F.xxhash64(row[key], row[text], F.lit(seed))
    uniform = (F.shiftrightunsigned(place, 11) + 0.5) / float(1 << 53)
    joined = packed.join(rates.select(F.col("source").alias("mixed"), "rate"), row[source].eqNullSafe(F.col("mixed")))
    copies = joined.withColumn("copies", poisson(uniform, F.col("rate"))).where("copies > 0")
    spread = copies.select("row", F.explode(F.sequence(F.lit(1), F.col("copies"))).alias("copy"))
    order = F.xxhash64(place, "copy", F.lit(seed + 1))
    return spread.withColumn("order", order).orderBy("order").select("row.*")

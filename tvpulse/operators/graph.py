"""Redirect chains: where a code lands when redirects are followed to the end.

Reachability is computed by semi-naive iteration: each round joins only the
pairs discovered in the previous round to the edge list, so work per round
is proportional to what is new, and the loop ends when a round finds
nothing.  The number of rounds is the longest shortest path, not the
number of codes.  Each round's pairs are checkpointed to keep plans small.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tvpulse.session import cut_lineage


def redirect_closure(redirects: DataFrame) -> DataFrame:
    """(from_code, final_code, hops, cycle) for every redirected code."""
    edges = cut_lineage(redirects.select(F.col("media_code_from").alias("src"),
                                         F.col("media_code_to").alias("dst")).distinct())
    reach = cut_lineage(edges.select(F.col("src").alias("from_code"), F.col("dst").alias("node"),
                                     F.lit(1).alias("hops")))
    frontier = reach
    while True:
        step = (frontier.join(edges, frontier["node"] == edges["src"])
                .select("from_code", F.col("dst").alias("node"), (F.col("hops") + 1).alias("hops")))
        new = cut_lineage(step.join(reach.select("from_code", "node"), ["from_code", "node"], "left_anti")
                          .groupBy("from_code", "node").agg(F.min("hops").alias("hops")))
        if new.isEmpty():
            break
        reach = cut_lineage(reach.unionByName(new))
        frontier = new
    sources = edges.select(F.col("src").alias("node")).distinct()
    ends = reach.join(sources, "node", "left_anti").select(
        "from_code", F.col("node").alias("final_code"), F.col("hops").cast("int"),
        F.lit(False).alias("cycle"))
    on_cycle = reach.where(F.col("from_code") == F.col("node")).select(F.col("node").alias("c")).distinct()
    cyclic = reach.join(on_cycle, reach["node"] == on_cycle["c"], "left_semi") \
        .select("from_code").distinct().select(
            "from_code", F.lit(None).cast("string").alias("final_code"),
            F.lit(None).cast("int").alias("hops"), F.lit(True).alias("cycle"))
    return ends.unionByName(cyclic)

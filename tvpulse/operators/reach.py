"""Which titles to book, in order, to reach the most distinct viewers.

Each pick adds the title with the most viewers whom no earlier pick reached.
What a title adds can only fall as more titles are picked, so its last count is
an upper bound: only titles whose bound still leads their segment are counted
again, a few per segment in one job for all segments.

The driver holds bounds and picks of the leading titles, never viewers.
"""

from __future__ import annotations

import heapq
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tvpulse.functions.shares import share_pct
from tvpulse.operators.ordering import positions
from tvpulse.operators.ranking import segment_sizes
from tvpulse.session import materialize

SEGMENT = ["gender", "age"]
COUNTED_AT_ONCE = 24
PAGE = 256
SEGMENTS_AT_ONCE = 32


class SegmentPlan:
    """Picks of one segment, and a heap of (-bound, title, number of picks when counted)."""

    def __init__(self, picks: int):
        self.picks = picks
        self.heap: list[tuple[int, int, int]] = []
        self.uv: dict[int, int] = {}
        self.chosen: list[tuple[int, int]] = []
        self.unread: int | None = None

    def read(self, page: list) -> None:
        """Add the next titles by viewers; ``unread`` bounds those that are still to come."""
        for row in page:
            self.uv[row.title_id] = row.uv
            heapq.heappush(self.heap, (-row.uv, row.title_id, 0))
        self.unread = page[-1].uv if len(page) == PAGE else None

    def pick(self) -> None:
        """Pick titles as long as the leading bound is a present count."""
        while len(self.chosen) < self.picks and self.heap and not self.wants_page():
            bound, title, counted = self.heap[0]
            if counted < len(self.chosen) and bound:
                return
            if not bound:
                self.heap.clear()
                return
            heapq.heappop(self.heap)
            self.chosen.append((title, -bound))

    def wants_page(self) -> bool:
        return self.unread is not None and (not self.heap or -self.heap[0][0] <= self.unread)

    def stale(self) -> list[int]:
        """Leading titles to count again."""
        if len(self.chosen) == self.picks:
            return []
        return [t for _, t, counted in heapq.nsmallest(COUNTED_AT_ONCE, self.heap) if counted < len(self.chosen)]

    def recount(self, added: dict[int, int]) -> None:
        self.heap = [(-added[t], t, len(self.chosen)) if t in added else (bound, t, counted) for bound, t, counted in self.heap]
        heapq.heapify(self.heap)


def added_viewers(viewers: DataFrame, segments: list[tuple], asked: list[tuple]) -> DataFrame:
    """Viewers whom each asked title would add to the picks of its segment.

    ``asked`` rows are (gender, age, title_id, picked): a few titles per segment.
    """
    bits: dict[int, list[int]] = {}
    for gender, age, title, picked in asked:
        bits.setdefault(title, [0, 0])[picked] |= 1 << segments.index((gender, age))
    titles = viewers.sparkSession.createDataFrame([(t, *b) for t, b in bits.items()], "title_id long, asked long, picked long")
    seen = viewers.join(F.broadcast(titles), "title_id")
    picked = F.col("segments").bitwiseAND(F.col("picked"))
    reached = seen.where(picked != 0).groupBy("user_no").agg(F.bit_or(picked).alias("reached"))
    new = F.col("segments").bitwiseAND(F.col("asked")).bitwiseAND(F.bitwise_not(F.coalesce("reached", F.lit(0).cast("long"))))
    return segment_sizes(seen.where("asked != 0").join(reached, "user_no", "left").select("title_id", new.alias("segments")),
                         ["title_id"], segments)


def plan_reach(audience: DataFrame, picks: int = 10) -> DataFrame:
    """``plan_segments`` for (gender, age, title_id, user_no) rows, which may repeat, of any segments."""
    found = sorted((tuple(r) for r in audience.select(*SEGMENT).distinct().collect()), key=str) or [("", "")]
    plans = []
    for start in range(0, len(found), SEGMENTS_AT_ONCE):
        segments = found[start:start + SEGMENTS_AT_ONCE]
        bit = F.lit(0).cast("long")
        for k, (gender, age) in enumerate(segments):
            bit = F.when(F.col("gender").eqNullSafe(gender) & F.col("age").eqNullSafe(age), F.lit(1 << k).cast("long")).otherwise(bit)
        viewers = audience.where(F.col("user_no").isNotNull()).groupBy("title_id", "user_no").agg(F.bit_or(bit).alias("segments"))
        plans.append(plan_segments(viewers, segments, picks))
    return reduce(DataFrame.unionByName, plans)


def plan_segments(viewers: DataFrame, segments: list[tuple], picks: int = 10) -> DataFrame:
    """Up to ``picks`` titles for each of ``segments``, given as (gender, age).

    ``viewers`` holds every viewer of a title once: ``title_id``, ``user_no`` and ``segments``,
    in which bit k is set if the viewer belongs to the k-th segment.
    Ties go to the smaller ``title_id``, which follows the order of titles.  A plan ends
    early when no title adds a viewer.  ``uv`` is the title's audience, ``added`` the viewers
    not reached before, ``reach`` all viewers so far and ``share`` their percentage of the segment.
    """
    spark = viewers.sparkSession
    viewers = materialize(viewers.select("title_id", "user_no", "segments"), "segment-audience")
    sizes = segment_sizes(viewers, ["title_id"], segments)
    ranked = materialize(positions(sizes, [F.desc("uv"), F.col("title_id")], group_by=SEGMENT, name="place"), "title-audiences")
    everyone = viewers.groupBy("user_no").agg(F.bit_or("segments").alias("segments"))
    totals = segment_sizes(everyone, [], segments).withColumnRenamed("uv", "_total")
    plans = {(r.gender, r.age): SegmentPlan(picks) for r in ranked.select(*SEGMENT).distinct().collect()}
    page = 0
    reading = dict(plans)
    while reading or any(p.stale() for p in plans.values()):
        if reading:
            found: dict[tuple, list] = {}
            for row in ranked.where(F.col("place").between(page * PAGE + 1, (page + 1) * PAGE)).orderBy("place").collect():
                found.setdefault((row.gender, row.age), []).append(row)
            page += 1
            for key, plan in plans.items():
                if plan.unread is not None or page == 1:
                    plan.read(found[key]) if key in found else setattr(plan, "unread", None)
        asked = [(*key, t, False) for key, p in plans.items() for t in p.stale()]
        if asked:
            asked += [(*key, t, True) for key, p in plans.items() if p.stale() for t, _ in p.chosen]
            counts: dict[tuple, dict[int, int]] = {}
            for gender, age, title, picked in asked:
                if not picked:
                    counts.setdefault((gender, age), {})[title] = 0
            for row in added_viewers(viewers, segments, asked).collect():
                counts[row.gender, row.age][row.title_id] = row.uv
            for key, added in counts.items():
                plans[key].recount(added)
        for plan in plans.values():
            plan.pick()
        reading = {k: p for k, p in plans.items() if len(p.chosen) < picks and p.wants_page()}
    rows, reach = [], 0
    for (gender, age), plan in plans.items():
        reach = 0
        for step, (title, added) in enumerate(plan.chosen, start=1):
            reach += added
            rows.append((gender, age, step, title, plan.uv[title], added, reach))
    steps = spark.createDataFrame(rows, "gender string, age string, step int, title_id long, uv long, added long, reach long")
    return steps.join(totals, SEGMENT).withColumn("share", share_pct(F.col("reach"), F.col("_total"))).drop("_total")

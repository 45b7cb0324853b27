"""Booking plans, daily reach and retention against brute force on made-up viewers."""

import datetime as dt
import random

import pytest

from tvpulse.operators import audience as A
from tvpulse.operators import ranking as K
from tvpulse.operators import reach


def brute_force(rows, picks):
    for segment in {r[:2] for r in rows}:
        viewers = {}
        for *_, title, user in (r for r in rows if r[:2] == segment and r[3] is not None):
            viewers.setdefault(title, set()).add(user)
        seen, total = set(), len(set().union(*viewers.values()))
        for step in range(1, picks + 1):
            title = min(viewers, key=lambda t: (-len(viewers[t] - seen), t))
            added = len(viewers[title] - seen)
            if not added:
                break
            seen |= viewers[title]
            yield (*segment, step, title, len(viewers[title]), added, len(seen), (2000 * len(seen) + total) // (2 * total) / 10)


@pytest.mark.parametrize("page, at_once", [(256, 24), (3, 1)])
def test_plan_equals_a_full_recount_at_every_step(spark, monkeypatch, page, at_once):
    monkeypatch.setattr(reach, "PAGE", page)
    monkeypatch.setattr(reach, "COUNTED_AT_ONCE", at_once)
    picked = random.Random(page)
    rows = [(g, a, t, picked.randint(1, 60)) for g, a in (("MF", ""), ("F", "10")) for t in range(12) for _ in range(picked.randint(1, 25))]
    rows += [("MF", "", 20, None), ("M", "20", 5, 1), ("M", "20", 4, 1), *rows[:40]]
    df = spark.createDataFrame(rows, "gender string, age string, title_id long, user_no long")
    assert sorted(map(tuple, reach.plan_reach(df, 5).collect())) == sorted(brute_force(rows, 5))


def test_a_plan_without_viewers_is_empty(spark):
    df = spark.createDataFrame([], "gender string, age string, title_id long, user_no long")
    assert reach.plan_reach(df).collect() == []


DAY = dt.date(2026, 5, 4)  # a Monday


def demo(spark, rows):
    """(title, user, days after DAY, gender, age group) as viewing rows."""
    return spark.createDataFrame([(DAY, t, u, DAY + dt.timedelta(days=d), g, a) for t, u, d, g, a in rows],
                                 "as_of date, title_id long, user_no long, local_date date, gender string, age_group string")


def test_segment_ranking_and_its_daily_reach(spark):
    rows = [(1, 1, 0, "F", "10대"), (1, 1, 0, "F", "10대"), (1, 1, 2, "F", "10대"), (1, 2, 2, "M", "기타"), (2, 3, 1, None, "기타"),
            (2, 1, 1, "F", "20대"), (3, 1, 0, "F", "10대"), (1, None, 1, "F", "10대")]
    names = spark.createDataFrame([(1, "a"), (2, "b"), (3, "c")], "title_id long, title string")
    meta = spark.createDataFrame([("a", "g", "s"), ("a", "f", "z")], "title string, genre string, sub_genres string")
    top = K.segment_top_titles(demo(spark, rows), meta, names, n=2)
    found = {(r.gender, r.age, r["rank"]): (r.title, r.uv, r.main_genre) for r in top.collect()}
    assert found == {("MF", "", 1): ("a", 2, "f"), ("MF", "", 2): ("b", 2, ""), ("F", "", 1): ("a", 1, "f"), ("F", "", 2): ("b", 1, ""),
                     ("M", "", 1): ("a", 1, "f"), ("MF", "10", 1): ("a", 1, "f"), ("MF", "10", 2): ("c", 1, ""),
                     ("F", "10", 1): ("a", 1, "f"), ("F", "10", 2): ("c", 1, ""), ("MF", "20", 1): ("b", 1, ""), ("F", "20", 1): ("b", 1, "")}
    trend = K.daily_reach(demo(spark, rows), top, names, DAY, DAY + dt.timedelta(days=2))
    days = {(r.gender, r.age, r.title): [] for r in trend.collect()}
    assert len(days) == len(found)
    for r in trend.orderBy("local_date").collect():
        days[r.gender, r.age, r.title].append((r.uv, r.change))
    assert days["MF", "", "a"] == [(1, None), (0, -1), (2, 2)] and days["F", "20", "b"] == [(0, None), (1, 1), (0, -1)]


def test_retention_follows_each_cohort_to_the_last_week(spark):
    views = [(1, 1, 0), (1, 1, 0), (1, 1, 13), (1, 2, 6), (1, 3, 7), (1, None, 0), (2, 1, 14)]
    cells = spark.createDataFrame([(DAY + dt.timedelta(days=16), t, u, DAY + dt.timedelta(days=d)) for t, u, d in views],
                                  "as_of date, title_id long, user_no long, local_date date")
    found = {(r.title_id, (r.cohort_week - DAY).days, (r.week - DAY).days): (r.viewers, r.share) for r in A.title_retention(cells).collect()}
    assert found == {(1, 0, 0): (2, 100.0), (1, 0, 7): (1, 50.0), (1, 0, 14): (0, 0.0), (1, 7, 7): (1, 100.0), (1, 7, 14): (0, 0.0),
                     (2, 14, 14): (1, 100.0)}


def test_forecast_follows_the_recent_level_and_the_weekday(spark):
    # Made-up counts: Sundays draw three times as many; the first title doubled 14 days ago, the second stopped then.
    days = [DAY - dt.timedelta(days=k) for k in range(1, 29)]
    rows = [(days[0], 1, d, (20 if k < 14 else 10) * (3 if d.weekday() == 6 else 1)) for k, d in enumerate(days)]
    rows += [(days[0], 2, d, 5 * (3 if d.weekday() == 6 else 1)) for d in days[14:]]
    daily = spark.createDataFrame(rows, "as_of date, title_id long, local_date date, uv long")
    found = {(r.title_id, (r.local_date - DAY).days): round(r.expected_uv, 6) for r in A.daily_forecast(daily).collect()}
    assert found == {(t, k): (20.0 if t == 1 else 0.0) * (3 if k == 6 else 1) for t in (1, 2) for k in range(7)}

"""Jobs over the watch log stay within bounds that don't depend on its size.  All rows are made up."""

import datetime as dt
import re

from tests.test_plans import plan_text
from tvpulse import session
from tvpulse.operators import audience as A
from tvpulse.operators import quality as Q
from tvpulse.operators import ranking as K
from tvpulse.operators import reach
from tvpulse.plans import ranking
from tvpulse.sources.tables import SCHEMAS
from tvpulse.streaming import viewers as SV

DAY = dt.date(2026, 5, 4)
VIEWS = "as_of date, title_id long, user_no long, local_date date, local_hour int"
DEMO = "as_of date, title_id long, user_no long, local_date date, gender string, age_group string"


def views(spark):
    return spark.createDataFrame([(DAY, u % 3, u, DAY, u % 24) for u in range(40)] + [(DAY, 0, None, DAY, 5)], VIEWS)


def shuffles(df):
    return re.findall(r"Arguments: (hashpartitioning\([^\n]*)", plan_text(df))


def test_tasks_follow_the_rows(spark, monkeypatch, scratch):
    spark.range(1000).write.parquet(f"{scratch}/t")
    monkeypatch.setattr(session, "ROWS_PER_TASK", 10)
    assert session.tasks_for(spark.read.parquet(f"{scratch}/t")) == 101
    cells = A.viewing_cells(views(spark), 101)
    assert cells.rdd.getNumPartitions() == 101


def test_viewers_are_shuffled_once_however_they_are_counted(spark):
    cells = A.viewing_cells(views(spark), 7)
    meta = spark.createDataFrame([("M1", "MOVIE", None, "film", "g", None, ["ann", "bob"])], SCHEMAS["content_meta"])
    names = spark.createDataFrame([(0, "film")], "title_id long, title string")
    for df in (A.title_viewers(cells), A.hourly_viewers(cells), A.weekday_viewers(cells), A.cast_audience(cells, meta, names)):
        assert len([s for s in shuffles(df) if "user_no" in s]) == 1
    assert {tuple(r) for r in A.cast_audience(cells, meta, names).collect()} == {("ann", 1, 14), ("bob", 1, 14)}


def test_an_hour_without_known_viewers_counts_none(spark):
    rows = spark.createDataFrame([(DAY, 1, 7, DAY, 3), (DAY, 1, None, DAY, 5)], VIEWS)
    assert {(r.local_hour, r.hour_uv) for r in A.hourly_viewers(A.viewing_cells(rows)).collect()} == {(3, 1), (5, 0)}


def test_a_plan_keeps_one_row_per_title_and_viewer(spark, monkeypatch):
    kept = {}
    whole = reach.materialize
    monkeypatch.setattr(reach, "materialize", lambda df, name: kept.setdefault(name, whole(df, name)))
    demo = spark.createDataFrame([(DAY, 1, 1, DAY, "F", "10대"), (DAY, 1, 1, DAY, "F", "20대"), (DAY, 1, 2, DAY, None, "기타")], DEMO)
    plan = reach.plan_segments(K.segment_audience(demo), K.SEGMENTS)
    assert {(r.gender, r.age, r.uv) for r in plan.collect()} == {
        ("MF", "", 2), ("MF", "10", 1), ("MF", "20", 1), ("F", "", 1), ("F", "10", 1), ("F", "20", 1)}
    assert kept["segment-audience"].count() == 2


def test_repeated_rows_are_dealt_out_before_they_are_grouped(spark):
    log = spark.createDataFrame([("2026-05-10-01", 1, "MOVIE", "M1", None, {"01": 1}, "2026-05-10")] * 3, SCHEMAS["watch_log"])
    found = Q.duplicate_log_rows(log, 5)
    assert len([s for s in shuffles(found) if "user_no" in s]) == 1 and ", 5)" in shuffles(found)[0]
    assert [tuple(r) for r in found.collect()] == [("2026-05-10", 3, 1, 2)]


def test_a_batch_of_the_title_stream_costs_only_its_own_rows(spark, scratch):
    meta = spark.createDataFrame([("M1", "MOVIE", None, "film", None, None, None)], SCHEMAS["content_meta"])
    redirects = spark.createDataFrame([], SCHEMAS["media_redirects"])
    for users in ([1, 2, None], [2, 3]):
        rows = [("2026-05-10-01", u, "MOVIE", "M1", None, {"01": 1}, "2026-05-10") for u in users]
        spark.createDataFrame(rows, SCHEMAS["watch_log"]).coalesce(1).write.mode("append").parquet(f"{scratch}/log")
        stream = spark.readStream.schema(SCHEMAS["watch_log"]).parquet(f"{scratch}/log")
        query = SV.start_title_viewers(stream, redirects, meta, dt.date(2026, 5, 31), f"{scratch}/sink", f"{scratch}/checkpoint")
        query.awaitTermination()
        assert not query.lastProgress["stateOperators"]
    # A retried batch appends its rows a second time.
    spark.read.parquet(f"{scratch}/sink").where("batch = 0").write.mode("append").parquet(f"{scratch}/sink")
    assert [tuple(r) for r in SV.read_title_viewers(spark, f"{scratch}/sink").collect()] == [("film", 3, 5)]


def test_a_batch_of_the_daily_stream_costs_only_its_own_rows(spark, scratch):
    meta = spark.createDataFrame([("M1", "MOVIE", None, "film", None, None, None)], SCHEMAS["content_meta"])
    redirects = spark.createDataFrame([], SCHEMAS["media_redirects"])
    for users in ([1, 1, 2, None], [2, 3]):
        rows = [("2026-05-10-01", u, "MOVIE", "M1", None, {"01": 1}, "2026-05-10") for u in users]
        spark.createDataFrame(rows, SCHEMAS["watch_log"]).coalesce(1).write.mode("append").parquet(f"{scratch}/log")
        stream = spark.readStream.schema(SCHEMAS["watch_log"]).parquet(f"{scratch}/log")
        query = SV.start_daily_viewers(stream, redirects, meta, dt.date(2026, 5, 31), f"{scratch}/sink", f"{scratch}/checkpoint")
        query.awaitTermination()
        assert not query.lastProgress["stateOperators"]
    # A retried batch appends its rows a second time.
    spark.read.parquet(f"{scratch}/sink").where("batch = 0").write.mode("append").parquet(f"{scratch}/sink")
    assert [tuple(r) for r in SV.read_daily_viewers(spark, f"{scratch}/sink").collect()] == [("film", dt.date(2026, 5, 10), 3, 6)]


def test_daily_reach_reads_viewers_where_they_are_stored(spark, monkeypatch, scratch):
    tables = {"watch_log": [("2026-05-10-01", u, "MOVIE", "M1", None, {"01": 1}, "2026-05-10") for u in (1, 2, 2)],
              "media_redirects": [], "user_meta": [(1, dt.date(1990, 1, 1), "F")],
              "content_meta": [("M1", "MOVIE", None, "film", "g", None, None)]}
    for name, rows in tables.items():
        spark.createDataFrame(rows, SCHEMAS[name]).write.parquet(f"{scratch}/{name}.parquet")
    read = {}
    whole = ranking.materialize
    monkeypatch.setattr(ranking, "materialize", lambda df, name, *by: read.update({name: shuffles(df)}) or whole(df, name, *by))
    trend = ranking.segment_reach_trend(spark, scratch)
    assert not [s for s in read["segment-ranking"] + shuffles(trend) if "user_no" in s]
    assert {(r.gender, r.age, r.uv) for r in trend.where("uv > 0").collect()} == {
        ("MF", "", 2), ("MF", "30", 1), ("F", "", 1), ("F", "30", 1)}


def test_reports_for_several_dates_count_viewers_once(spark, monkeypatch):
    written = []
    whole = A.materialize
    monkeypatch.setattr(A, "materialize", lambda df, name: written.append(plan_text(df)) or whole(df, name))
    windows = [DAY, DAY + dt.timedelta(days=1), DAY + dt.timedelta(days=40)]
    users = spark.createDataFrame([(u, dt.date(1990, 1, 1), "F") for u in range(40)], SCHEMAS["user_meta"])
    meta = spark.createDataFrame([("M1", "MOVIE", None, "film", "g", None, None)], SCHEMAS["content_meta"])
    names = spark.createDataFrame([(0, "film")], "title_id long, title string")
    report = A.audience_profile(views(spark), users, meta, 1, 1, names=names, windows=windows, tasks=5)
    # The 14 viewers of the film on that day, and its views without a known viewer, count in two of the three windows.
    assert {(r.as_of, r.total_uv, r.f30) for r in report.collect()} == {(DAY, 14, 100.0), (windows[1], 14, 100.0)}
    # No viewer is repeated for the dates that a view counts for: no row with a user is tagged with several of them.
    tagged = [block for block in written[0].split("\n\n") if "Generate" in block and "as_of" in block]
    assert tagged and not any("user_no" in block for block in tagged)


def test_windows_beyond_the_bits_of_a_number_are_counted_too(spark, monkeypatch):
    monkeypatch.setattr(A, "WINDOWS_AT_ONCE", 2)
    rows = spark.createDataFrame([(DAY, 1, u, DAY + dt.timedelta(days=u), 3) for u in range(4)] + [(DAY, 2, None, DAY, 3)], VIEWS)
    windows = [DAY + dt.timedelta(days=k) for k in range(5)]
    found = {(r.title_id, (r.as_of - DAY).days): r.uv for r in A.window_viewers(rows, windows, "uv", days=1).collect()}
    assert found == {(1, 0): 1, (1, 1): 2, (1, 2): 2, (1, 3): 2, (1, 4): 1, (2, 0): 0, (2, 1): 0}

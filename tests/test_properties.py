"""Laws the jobs must keep on the bundled tables."""

import datetime as dt
import os

from pyspark.sql import functions as F

from tvpulse.operators import audience as A
from tvpulse.operators import changes as C
from tvpulse.operators import views as V
from tvpulse.plans import audience as P
from tvpulse.plans import ranking
from tvpulse.sources.tables import scan_table


def _rows(df):
    return sorted(tuple(r) for r in df.collect())


def test_history_last_day_equals_report(spark, data_dir):
    source = os.path.join(data_dir, "sf0.1")
    hist = P.profile_history(spark, source, days=2)
    last = hist.where(F.col("as_of") == F.lit(P.REPORT_DATE)).drop("as_of")
    assert _rows(last) == _rows(P.audience_profile(spark, source))
    earlier = P.profile_rows(spark, source, P.REPORT_DATE - dt.timedelta(days=1))
    prev = hist.where(F.col("as_of") == F.lit(P.REPORT_DATE - dt.timedelta(days=1))).drop("as_of")
    assert _rows(prev) == _rows(earlier.select(*A.REPORT_COLUMNS))


def test_approx_viewers_within_stated_error(spark, data_dir):
    source = os.path.join(data_dir, "sf0.01")
    exact = {r.title: r.total_uv for r in P.title_viewers(spark, source).collect()}
    approx = {r.title: r.approx_uv for r in P.title_viewers_approx(spark, source).collect()}
    assert approx.keys() == exact.keys()
    for t, n in exact.items():
        assert abs(approx[t] - n) <= (2 if n < 40 else 0.05 * n)


def test_repeated_log_rows_change_no_viewer_count(spark, data_dir):
    source = os.path.join(data_dir, "sf0.01")
    log = scan_table(spark, source, "watch_log")
    red = scan_table(spark, source, "media_redirects")
    meta = scan_table(spark, source, "content_meta")
    once = A.title_viewers(A.viewing_cells(V.titled_views(log, red, meta, P.REPORT_DATE)))
    twice = A.title_viewers(A.viewing_cells(
        V.titled_views(log.unionByName(log).repartition(5), red, meta, P.REPORT_DATE)))
    assert _rows(once.select("title_id", "total_uv")) == _rows(twice.select("title_id", "total_uv"))


def test_ranking_insert_leaves_out_empty_values(spark):
    empty = spark.createDataFrame([], ranking.COLLECTION_SCHEMA)
    recs = spark.createDataFrame([("mf-all-01", "T", "남녀 전체", "전체 연령", 1, "")],
                                 "slug string, title string, gender string, age string, rank int, genre string")
    spec = ranking.ranking_spec()
    out = C.merge_records(empty, recs, recs, ranking.FIELDS, spec.keeps_old,
                          F.lit("2026-05-01").cast("timestamp")).first()
    assert out.genre is None and out.title == "T" and len(out.item_id) == 16

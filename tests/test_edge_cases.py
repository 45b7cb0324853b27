"""Hand-written rows for the rules that are easy to get wrong."""

import datetime as dt
import json
from decimal import ROUND_HALF_UP, Decimal

from pyspark.sql import functions as F
from pyspark.sql import types as T

from tvpulse.functions.shares import share_tenths, tenths_text
from tvpulse.functions.text import title_slug, utrim
from tvpulse.functions.timefmt import whole_years
from tvpulse.operators import audience as A
from tvpulse.operators import enrich as E
from tvpulse.operators import ranking as K
from tvpulse.operators import records as R
from tvpulse.operators import views as V
from tvpulse.sources.tables import SCHEMAS

AS_OF = dt.date(2026, 5, 31)


def log_rows(spark, rows):
    """rows: (utc_time, user_no, media_type, media_code, related, counters)"""
    full = [r + ("2026-05-31",) for r in rows]
    return spark.createDataFrame(full, SCHEMAS["watch_log"])


def meta_rows(spark, rows):
    return spark.createDataFrame(rows, SCHEMAS["content_meta"])


def redirects_df(spark, pairs):
    return spark.createDataFrame(pairs, SCHEMAS["media_redirects"])


def users_df(spark, rows):
    return spark.createDataFrame(rows, SCHEMAS["user_meta"])


def test_window_spans_29_local_dates(spark):
    log = log_rows(spark, [
        ("2026-05-02-14", 1, "MOVIE", "M1", None, {"01": 1}),
        ("2026-05-02-15", 2, "MOVIE", "M1", None, {"01": 1}),
        ("2026-05-31-14", 3, "MOVIE", "M1", None, {"01": 1}),
        ("2026-05-31-15", 4, "MOVIE", "M1", None, {"01": 1}),
    ])
    got = {r.user_no: (r.local_date, r.local_hour) for r in V.qualify_views(log, AS_OF).collect()}
    assert got == {2: (dt.date(2026, 5, 3), 0), 3: (dt.date(2026, 5, 31), 23)}


def test_counter_and_malformed_rows_drop(spark):
    log = log_rows(spark, [
        ("2026-05-10-01", 1, "MOVIE", "M1", None, {"01": 1}),
        ("2026-05-10-01", 2, "MOVIE", "M1", None, {"01": 0}),
        ("2026-05-10-01", 3, "MOVIE", "M1", None, {"02": 5}),
        ("2026-05-10-01", 4, "MOVIE", "M1", None, None),
        ("2026-5-10-1", 5, "MOVIE", "M1", None, {"01": 1}),
        ("2026-05-10 01:00:00", 6, "MOVIE", "M1", None, {"01": 1}),
        ("2026-05-10-24", 7, "MOVIE", "M1", None, {"01": 1}),
        ("2026-02-30-01", 8, "MOVIE", "M1", None, {"01": 1}),
        (None, 9, "MOVIE", "M1", None, {"01": 1}),
        ("2026-05-10-01", 10, "movie", "M1", None, {"01": 1}),
        ("2026-05-10-01", 11, "CLIP", "K1", "P1", {"01": 1}),
    ])
    assert [r.user_no for r in V.qualify_views(log, AS_OF).collect()] == [1]


def test_redirect_takes_one_hop_and_beats_parent(spark):
    log = log_rows(spark, [("2026-05-10-01", 1, "EPISODE", "E1", "P1", {"01": 1}),
                           ("2026-05-10-01", 2, "EPISODE", "E9", "P1", {"01": 1}),
                           ("2026-05-10-01", 3, "CHANNEL", "C1", None, {"01": 1})])
    red = redirects_df(spark, [("E1", "P2"), ("P2", "P3"), ("E1", "P2")])
    got = {r.user_no: r.content_code for r in
           V.resolve_content_ids(V.qualify_views(log, AS_OF), red).collect()}
    assert got == {1: "P2", 2: "P1", 3: None}


def test_age_taken_per_view_and_29_february(spark):
    days = spark.createDataFrame(
        [(dt.date(2004, 2, 29), dt.date(2023, 2, 28)), (dt.date(2004, 2, 29), dt.date(2023, 3, 1)),
         (dt.date(2004, 2, 29), dt.date(2024, 2, 29)), (dt.date(2004, 1, 15), dt.date(2024, 1, 14)),
         (dt.date(2004, 1, 15), dt.date(2024, 1, 15))], "b date, d date")
    got = [r[0] for r in days.select(whole_years(F.col("b"), F.col("d"))).collect()]
    assert got == [18, 19, 20, 19, 20]


def test_viewer_crossing_a_decade_counts_in_both_groups(spark):
    log = log_rows(spark, [("2026-05-18-16", 7, "MOVIE", "M1", None, {"01": 1}),
                           ("2026-05-19-16", 7, "MOVIE", "M1", None, {"01": 1})])
    meta = meta_rows(spark, [("M1", "MOVIE", None, "Film", "g", None, None)])
    users = users_df(spark, [(7, dt.date(2006, 5, 20), "F"), (7, dt.date(2006, 5, 20), "F")])
    cells = A.viewing_cells(V.titled_views(log, redirects_df(spark, []), meta, AS_OF))
    seg = {(r.gender, r.age_group): r.uv for r in
           A.segment_viewers(A.attach_demographics(cells, users)).collect()}
    assert seg == {("F", "10대"): 1, ("F", "20대"): 1}
    assert A.title_viewers(cells).first().total_uv == 1


def test_unknown_genders_and_shares(spark):
    rows = [("2026-05-10-01", u, "MOVIE", "M1", None, {"01": 1}) for u in (1, 2, 3, 4)]
    log = log_rows(spark, rows)
    meta = meta_rows(spark, [("M1", "MOVIE", None, "Film", None, None, None)])
    users = users_df(spark, [(1, dt.date(2001, 1, 1), "F"), (2, dt.date(2001, 1, 1), None),
                             (4, None, "M")])
    cells = A.viewing_cells(V.titled_views(log, redirects_df(spark, []), meta, AS_OF))
    demo = A.attach_demographics(cells, users)
    seg = {(r.gender, r.age_group): r.uv for r in A.segment_viewers(demo).collect()}
    assert seg == {("F", "20대"): 1, ("알 수 없음", "20대"): 1, (None, "기타"): 1, ("M", "기타"): 1}
    shares = A.demographic_shares(A.segment_viewers(demo), A.title_viewers(cells), floor=1).first()
    assert shares.f20 == 25.0 and shares.m20 is None
    no_known = A.demographic_shares(A.segment_viewers(demo.where(F.col("user_no") != 1)),
                                    A.title_viewers(cells), floor=1)
    assert no_known.count() == 0


def test_hour_profile_uses_sum_of_hour_viewers(spark):
    log = log_rows(spark, [("2026-05-09-15", 1, "MOVIE", "M1", None, {"01": 1}),
                           ("2026-05-09-16", 1, "MOVIE", "M1", None, {"01": 1}),
                           ("2026-05-09-16", 2, "MOVIE", "M1", None, {"01": 1})])
    meta = meta_rows(spark, [("M1", "MOVIE", None, "Film", None, None, None)])
    cells = A.viewing_cells(V.titled_views(log, redirects_df(spark, []), meta, AS_OF))
    text = A.hour_profile(A.hourly_viewers(cells)).first().hour_dist
    assert text == "|".join(["33.3", "66.7"] + ["0.0"] * 22)


def test_reach_ties_share_a_score(spark):
    shares = spark.createDataFrame(
        [(AS_OF, t, uv) for t, uv in [(1, 10), (2, 20), (3, 20), (4, 30)]],
        "as_of date, title_id long, total_uv long")
    got = {r.title_id: r.reach for r in A.title_bands(shares, floor=0).collect()}
    assert got == {1: 0, 2: 33, 3: 33, 4: 100}
    one = A.title_bands(shares.where("title_id = 1"), floor=0).first()
    assert one.reach == 0 and one.band == "소형"


def test_exact_half_up_shares(spark):
    pairs = [(a, b) for b in (1, 3, 7, 8, 40, 200, 1999) for a in range(0, b + 1, max(1, b // 13))]
    df = spark.createDataFrame(pairs, "a long, b long")
    got = [(r.a, r.b, r.t, r.s) for r in df.select(
        "a", "b", share_tenths(F.col("a"), F.col("b")).alias("t"),
        tenths_text(share_tenths(F.col("a"), F.col("b"))).alias("s")).collect()]
    for a, b, t, s in got:
        exact = (Decimal(100 * a) / Decimal(b)).quantize(Decimal("0.1"), rounding=ROUND_HALF_UP)
        assert Decimal(t) / 10 == exact and s == f"{exact:.1f}"


def test_metadata_rows_multiply_report_rows(spark):
    meta = meta_rows(spark, [("P1", "PROGRAM", "Show", None, "drama", None, ["A", None, "B"]),
                             ("P1", "PROGRAM", "Show", None, "comedy", "x", []),
                             ("P1", "PROGRAM", "Show", None, "comedy", "x", [])])
    got = sorted(tuple(r) for r in A.title_metadata(meta).collect())
    assert got == [("Show", "comedy", "x", ""), ("Show", "drama", "", "A, B")]


def test_cast_names_split_on_both_separators(spark):
    df = spark.createDataFrame([("A, B",), ("A|B",), (" C ,, ",)], "cast_info string")
    assert sorted(r.name for r in E.explode_names(df).collect()) == ["A", "B", "C"]


def test_slug_rules(spark):
    df = spark.createDataFrame([("x/P0042.JPG/resize", "t"), (None, "새 쇼 : X!"),
                                ("https://h/p12.webp", "y"), ("https://h/P12.gif", "-Ab-")],
                               "poster_url string, title string")
    got = [r.slug for r in R.assign_stable_keys(df).collect()]
    assert got == ["p0042", "t-새-쇼-x", "p12", "t-ab"]


def test_premiere_dates(spark):
    df = spark.createDataFrame([("2026-05-11",), ("9월",), ("미정",), ("2026-13-45",), (None,),
                                (" 2026-01-02 ",)], "premiere string")
    got = [(r.premiere, r.premiere_month) for r in R.normalize_release_dates(df).collect()]
    assert got == [(dt.date(2026, 5, 11), "5월"), (None, "9월"), (None, ""), (None, ""),
                   (None, ""), (dt.date(2026, 1, 2), "1월")]


def test_flags_episodes_and_posters(spark):
    df = spark.createDataFrame([(" YES ", "12", "HTTPS://IMAGE.CDN-A.EXAMPLE/x.jpg"),
                                ("0", "12회", "ftp://image.cdn-a.example/x.jpg"),
                                ("", " 12 ", "https://image.cdn-a.example.evil/x.jpg"),
                                (None, None, "https://other.example/image.cdn-b.example/")],
                               "f string, e string, p string")
    got = [tuple(r) for r in df.select(R.flag(F.col("f")), R.digits_int(F.col("e")),
                                       R.allowed_url(F.col("p"))).collect()]
    assert got == [(True, 12, "HTTPS://IMAGE.CDN-A.EXAMPLE/x.jpg"), (False, None, None),
                   (False, 12, None), (False, None, None)]


def test_unicode_trim(spark):
    df = spark.createDataFrame([(" 　 a b\t\n",)], "s string")
    assert df.select(utrim(F.col("s"))).first()[0] == "a b"


def test_title_slug_keeps_hangul_only(spark):
    df = spark.createDataFrame([("Ünïcode 쇼!!",)], "t string")
    assert df.select(title_slug(F.col("t"))).first()[0] == "t-n-code-쇼"


def test_ranking_records(spark):
    ranks = spark.createDataFrame(
        [("", "", "1", "A", "g", None), ("F", "20", "100", "B", "g", ""),
         ("M", "30", "abc", "C", "", "s"), ("W", "40", " 12", "D", "g", "s"),
         ("M", "60", "7위", " ", "g", "s"), ("M", "60", "", "E", "g", "s")],
        "gender string, age string, rank string, title string, main_genre string, sub_genre string")
    got = [tuple(r) for r in K.build_ranking_records(ranks).collect()]
    assert got == [("mf-all-01", "A", "남녀 전체", "전체 연령", 1, "g"),
                   ("f-20-100", "B", "여성", "20대", 100, "g"),
                   ("m-30-00", "C", "남성", "30대", 0, "s"),
                   ("x-40-12", "D", "W", "40대", 12, "g · s")]


def test_first_image_url(spark):
    ok = json.dumps({"page": 1, "results": [{"id": 1, "profile_path": "/a.jpg"},
                                            {"profile_path": "/b.jpg"}]})
    first_null = json.dumps({"results": [{"profile_path": None}, {"profile_path": "/b.jpg"}]})
    number = json.dumps({"results": [{"profile_path": 5}]})
    rows = [(200, ok), (429, ok), (200, json.dumps({"results": []})), (200, first_null),
            (200, "<html>error</html>"), (200, number), (200, None), (500, "oops"),
            (200, json.dumps([{"results": [{"profile_path": "/c.jpg"}]}]))]
    df = spark.createDataFrame(rows, "s int, b string")
    got = [r[0] for r in df.select(E.first_image_url(F.col("s"), F.col("b"), "P")).collect()]
    assert got == ["P/a.jpg"] + [None] * 8


def test_cache_misses_retry_null_and_empty(spark):
    names = spark.createDataFrame([("a",), ("b",), ("c",), ("d",)], "name string")
    cache = spark.createDataFrame([("a", "url"), ("b", None), ("c", "")],
                                  T.StructType([T.StructField("key", T.StringType()),
                                                T.StructField("value", T.StringType())]))
    assert sorted(r.name for r in E.find_cache_misses(names, cache).collect()) == ["b", "c", "d"]
    fetched = spark.createDataFrame([("b", "new"), ("c", None), ("d", "dd")], "name string, value string")
    merged = dict(tuple(r) for r in E.merge_cache(cache, fetched).collect())
    assert merged == {"a": "url", "b": "new", "c": None, "d": "dd"}

"""Unique-viewer counts and the per-title audience profile.

Every count is an exact distinct count of non-null ``user_no``.  They all
start from *viewing cells*: one row per (as_of, title, user, local date) with
the hours watched and the number of qualifying view rows.  Cells are
hash-partitioned on the user, so the join to user records and every later
de-duplication (by title, hour, weekday, segment, genre or cast member) runs
inside the partition it is already in, and only counts cross the network.  A
hot title is spread over all tasks, and a user holds at most ``titles x dates``
cells.  The number of tasks follows the size of the log, so the memory of one
doesn't.

Hours, weekdays and segments of a viewer are bits of one number: a viewer takes
one row per title, however many of them the views fall in.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tvpulse.functions.shares import share_pct, share_tenths, tenths_text
from tvpulse.functions.timefmt import whole_years
from tvpulse.operators.joins import lookup_join
from tvpulse.operators.ordering import positions
from tvpulse.operators.views import TITLE_TYPES, WINDOW_DAYS, name_titles, title_names
from tvpulse.session import materialize

# Labels of the report, as the site shows them.
UNKNOWN_GENDER = "알 수 없음"  # stored gender is null
OTHER_AGE = "기타"  # no birth date, negative age, or no user record
AGE_GROUPS = [  # (label, lowest age, highest age or None)
    ("10대", 0, 19), ("20대", 20, 29), ("30대", 30, 39),
    ("40대", 40, 49), ("50대", 50, 59), ("60대 이상", 60, None),
]
# Share columns: (column, gender, age group).
SEGMENT_COLUMNS = [(f"{g.lower()}{a[:2]}", g, a) for g in ("F", "M") for a, _, _ in AGE_GROUPS]
# Size bands, largest first: (label, lowest total UV).
SIZE_BANDS = [("초대형", 1_000_000), ("대형", 400_000), ("중형", 100_000)]
SMALLEST_BAND = "소형"
PIVOT_FLOOR = 30
LEVEL_DAYS = 14
REPORT_FLOOR = 10_000
WINDOWS_AT_ONCE = 60

KEY = ["as_of", "title_id"]


def by_user(rows: DataFrame, tasks: int | None = None) -> DataFrame:
    """``rows`` dealt out by user over ``tasks`` partitions, or as many as the session has for shuffles."""
    return rows.repartition(tasks, "user_no") if tasks else rows.repartition("user_no")


def viewing_cells(views: DataFrame, tasks: int | None = None) -> DataFrame:
    """One row per as_of, title, user and local date, with ``views`` and a bit of ``hours`` for each local hour."""
    rows = by_user(views.select(*KEY, "user_no", "local_date", F.expr("shiftleft(1, local_hour)").alias("hour")), tasks)
    return rows.groupBy(*KEY, "user_no", "local_date").agg(F.bit_or("hour").alias("hours"), F.count(F.lit(1)).alias("views"))


def has_bit(bits: str, k: int) -> Column:
    return F.col(bits).bitwiseAND(F.lit(1 << k)) != 0


def _bucket_viewers(cells: DataFrame, bits: Column, size: int, first: int, bucket: str, name: str) -> DataFrame:
    """UV per title and bucket, numbered from ``first``; ``bits`` marks the buckets that a cell's views fall in."""
    viewers = cells.groupBy(*KEY, "user_no").agg(F.bit_or(bits).alias("_bits"))
    known = F.col("user_no").isNotNull()
    per_title = viewers.groupBy(*KEY).agg(F.bit_or("_bits").alias("_any"), F.array(*[
        F.struct(F.lit(first + k).alias(bucket), F.count_if(known & has_bit("_bits", k)).alias(name))
        for k in range(size)]).alias("_uv"))
    watched = F.filter("_uv", lambda b: F.expr("_any").bitwiseAND(F.call_function("shiftleft", F.lit(1), b[bucket] - first)) != 0)
    return per_title.select(*KEY, F.inline(watched))


def title_viewers(cells: DataFrame) -> DataFrame:
    """UV and view rows per title, unknown demographics included."""
    return cells.groupBy(*KEY).agg(F.count_distinct("user_no").alias("total_uv"),
                                   F.sum("views").alias("views"))


def hourly_viewers(cells: DataFrame) -> DataFrame:
    """UV per title and local hour; a viewer counts once per hour."""
    return _bucket_viewers(cells, F.col("hours"), 24, 0, "local_hour", "hour_uv")


def weekday_viewers(cells: DataFrame) -> DataFrame:
    """UV per title and ISO weekday of the local date."""
    return _bucket_viewers(cells, F.expr("shiftleft(1, weekday(local_date))"), 7, 1, "weekday", "dow_uv")


def daily_viewers(cells: DataFrame) -> DataFrame:
    """UV and view rows per title and local date."""
    return cells.groupBy(*KEY, "local_date").agg(F.count_distinct("user_no").alias("uv"),
                                                 F.sum("views").alias("views"))


def window_viewers(rows: DataFrame, windows: Sequence[dt.date], name: str, by: Sequence[str] = (),
                   days: int = WINDOW_DAYS) -> DataFrame:
    """UV per title and the columns ``by`` in each of the ``windows`` that end on these dates.

    The windows of a viewer are bits of one number.  Only counts are split up by window,
    so the viewers take no more rows than for a single one.
    """
    dates = sorted(set(windows))
    if len(dates) > WINDOWS_AT_ONCE:
        return window_viewers(rows, dates[:WINDOWS_AT_ONCE], name, by, days).union(
            window_viewers(rows, dates[WINDOWS_AT_ONCE:], name, by, days))
    day, none = F.col("local_date"), F.lit(0).cast("long")
    bits = reduce(Column.bitwiseOR, [F.when(day.between(d - dt.timedelta(days=days), d), F.lit(1 << k).cast("long")).otherwise(none)
                                     for k, d in enumerate(dates)])
    viewers = rows.groupBy("title_id", *by, "user_no").agg(F.bit_or(bits).alias("_windows"))
    counts = viewers.groupBy("title_id", *by, "_windows").agg(F.count("user_no").alias("_n"))
    ends = F.array(*[F.when(has_bit("_windows", k), F.lit(d)) for k, d in enumerate(dates)])
    return (counts.withColumn("as_of", F.explode(ends)).where(F.col("as_of").isNotNull())
            .groupBy(*KEY, *by).agg(F.sum("_n").alias(name)))


def title_retention(cells: DataFrame) -> DataFrame:
    """Per title and week of a first view: how many of these viewers watch again in each later week.

    Weeks are named by their Monday and run to the one of ``as_of``; a week without
    a return has 0 viewers.  ``share`` is a percentage of the cohort.
    """
    monday = lambda day: F.date_sub(day, F.weekday(day))
    weeks = (cells.where(F.col("user_no").isNotNull()).groupBy(*KEY, "user_no")
             .agg(F.collect_set(monday(F.col("local_date"))).alias("weeks")))
    active = (weeks.select(*KEY, F.array_min("weeks").alias("cohort_week"), F.explode("weeks").alias("week"))
              .groupBy(*KEY, "cohort_week", "week").agg(F.count(F.lit(1)).alias("viewers")))
    cohorts = active.groupBy(*KEY, "cohort_week").agg(
        F.map_from_entries(F.collect_list(F.struct("week", "viewers"))).alias("_m"))
    every = F.sequence(F.col("cohort_week"), monday(F.col("as_of")), F.expr("interval 7 days"))
    viewers = F.coalesce(F.try_element_at("_m", F.col("week")), F.lit(0))
    size = F.try_element_at("_m", F.col("cohort_week"))
    return cohorts.select("*", F.explode(every).alias("week")).select(
        *KEY, "cohort_week", "week", viewers.alias("viewers"), share_pct(viewers, size).alias("share"))


def daily_forecast(daily: DataFrame, days: int = 7, level_days: int = LEVEL_DAYS, weeks: int = 4) -> DataFrame:
    """Expected unique viewers per title on each of the ``days`` dates after ``as_of``.

    ``daily`` holds daily viewers up to ``as_of``.  A title is expected to draw its
    average of the last ``level_days``, dates without a view included, times how its
    weekday compares with the others of the same week.  That comparison is the median
    of the last ``weeks`` over all titles, so a week in which viewing jumps doesn't
    pass for a weekday's habit.
    """
    ahead = daily.select("as_of").distinct().withColumn("local_date", F.explode(F.expr(
        f"sequence(date_add(as_of, 1), date_add(as_of, {days}))")))
    age = F.datediff("as_of", "local_date")
    total = daily.where(age < 7 * weeks).groupBy("as_of", "local_date").agg(F.sum("uv").alias("uv"))
    in_week = F.sum("uv").over(Window.partitionBy("as_of", F.floor(age / 7)))
    habit = (total.select("as_of", F.weekday("local_date").alias("_day"), (7 * F.col("uv") / in_week).alias("_factor"))
             .groupBy("as_of", "_day").agg(F.median("_factor").alias("_factor")))
    slots = ahead.withColumn("_day", F.weekday("local_date")).join(habit, ["as_of", "_day"], "left")
    levels = daily.groupBy(*KEY).agg((F.sum(F.when(age < level_days, F.col("uv")).otherwise(0)) / level_days).alias("_level"))
    return levels.join(slots, "as_of").select(
        *KEY, "local_date", (F.col("_level") * F.coalesce("_factor", F.lit(1.0))).alias("expected_uv"))


def _profile_text(counts: DataFrame, key_col: str, value_col: str, first: int, last: int,
                  name: str) -> DataFrame:
    """Shares of ``first..last`` buckets as one '|'-joined text per title.

    The denominator is the sum of the bucket counts; an empty bucket is 0.
    Each title gathers at most ``last - first + 1`` entries.
    """
    per_title = counts.groupBy(*KEY).agg(
        F.map_from_entries(F.collect_list(F.struct(key_col, value_col))).alias("_m"),
        F.sum(value_col).alias("_s"))
    text = F.array_join(F.transform(
        F.sequence(F.lit(first), F.lit(last)),
        lambda k: tenths_text(share_tenths(
            F.coalesce(F.try_element_at(F.col("_m"), k), F.lit(0)), F.col("_s")))), "|")
    return per_title.select(*KEY, F.when(F.col("_s") > 0, text).otherwise(F.lit("")).alias(name))


def hour_profile(hourly: DataFrame) -> DataFrame:
    """24 hour-of-day shares, hour 0 first."""
    return _profile_text(hourly, "local_hour", "hour_uv", 0, 23, "hour_dist")


def weekday_profile(daily: DataFrame) -> DataFrame:
    """Seven weekday shares, Monday first."""
    return _profile_text(daily, "weekday", "dow_uv", 1, 7, "dow_dist")


def age_group(age: Column) -> Column:
    expr = None
    for label, low, high in AGE_GROUPS:
        cond = age >= low if high is None else age.between(low, high)
        expr = F.when(cond, label) if expr is None else expr.when(cond, label)
    return expr.otherwise(OTHER_AGE)


def segment_bits(gender: Column, group: Column) -> Column:
    """The segments of a view as bits: 7 for all genders, 7 for ``F`` and 7 for ``M``, each for all ages and every age group.

    A view of unknown gender or age counts only where all genders or ages do.
    """
    ages = F
    for k, (label, _, _) in enumerate(AGE_GROUPS, start=1):
        ages = ages.when(group == label, 1 + (1 << k))
    return ages.otherwise(1) * F.when(gender == "F", 1 + (1 << 7)).when(gender == "M", 1 + (1 << 14)).otherwise(1)


def user_versions(users: DataFrame, tasks: int | None = None) -> DataFrame:
    """Distinct user rows; a user stored twice identically counts once."""
    return by_user(users.select("user_no", "birth", "gender"), tasks).distinct()


def attach_demographics(cells: DataFrame, users: DataFrame, tasks: int | None = None) -> DataFrame:
    """(as_of, title, user, local date) with gender and age group.

    Every user row of the viewer applies.  A stored null gender reads as
    unknown; a viewer with no user row keeps a null gender.  Age is taken on
    the view's local date, so a viewer crossing a decade counts in both
    groups.
    """
    days = cells.select(*KEY, "user_no", "local_date")
    u = user_versions(users, tasks).withColumn("matched", F.lit(True))
    joined = days.join(u, "user_no", "left")
    matched = F.col("matched").isNotNull()
    return (joined
            .withColumn("stored_gender", F.col("gender"))
            .withColumn("gender", F.when(matched, F.coalesce(F.col("gender"), F.lit(UNKNOWN_GENDER))))
            .withColumn("age_group", age_group(whole_years(F.col("birth"), F.col("local_date"))))
            .withColumn("matched", matched))


def segment_viewers(demo: DataFrame) -> DataFrame:
    """UV per title, gender and age group."""
    return demo.groupBy(*KEY, "gender", "age_group").agg(
        F.count_distinct("user_no").alias("uv"))


def known_segment(gender: Column, group: Column) -> Column:
    return gender.isNotNull() & (gender != UNKNOWN_GENDER) & (group != OTHER_AGE)


def demographic_shares(segments: DataFrame, totals: DataFrame,
                       floor: int = PIVOT_FLOOR) -> DataFrame:
    """Twelve gender-by-age shares of title UV, one decimal, null when empty.

    Kept titles have total UV of at least ``floor`` and some viewer of known
    gender and age.  The denominator includes unknown viewers.
    """
    g, a = F.col("gender"), F.col("age_group")
    pivoted = segments.groupBy(*KEY).agg(
        F.max(known_segment(g, a)).alias("_known"),
        *[F.max(F.when((g == gender) & (a == group), F.col("uv"))).alias(name)
          for name, gender, group in SEGMENT_COLUMNS])
    kept = pivoted.join(totals.select(*KEY, "total_uv"), KEY) \
        .where(F.col("_known") & (F.col("total_uv") >= floor))
    return kept.select(*KEY, "total_uv", *[
        share_pct(F.col(name), F.col("total_uv")).alias(name) for name, _, _ in SEGMENT_COLUMNS])


def size_band(uv: Column, bands: list[tuple[str, int]] = SIZE_BANDS,
              smallest: str = SMALLEST_BAND) -> Column:
    """Label of the first band, largest first, whose lower bound ``uv`` reaches."""
    expr = F
    for label, low in bands:
        expr = expr.when(uv >= low, label)
    return expr.otherwise(smallest) if bands else F.lit(smallest)


def title_bands(shares: DataFrame, floor: int = REPORT_FLOOR,
                bands: list[tuple[str, int]] = SIZE_BANDS,
                smallest: str = SMALLEST_BAND) -> DataFrame:
    """Size band and 0-100 percentile reach of titles with UV >= ``floor``.

    reach = round_half_up(100 * (r - 1) / (n - 1)) in double precision, r the
    tie-sharing rank by UV ascending among the kept titles of the same as_of.
    """
    kept = shares.where(F.col("total_uv") >= floor).select(*KEY, "total_uv")
    ranked = positions(kept, [F.col("total_uv")], group_by=["as_of"], kind="rank",
                       name="_r", size_name="_n")
    reach = F.when(F.col("_n") <= 1, F.lit(0)).otherwise(
        F.round((F.col("_r") - 1) / (F.col("_n") - 1) * 100).cast("int"))
    return ranked.select(*KEY, "total_uv", size_band(F.col("total_uv"), bands, smallest).alias("band"),
                         reach.cast("int").alias("reach"))


def title_metadata(meta: DataFrame) -> DataFrame:
    """Distinct (title, genre, sub_genres, cast_info) of programmes and movies."""
    return (meta.where(F.col("media_type").isin(*TITLE_TYPES))
            .select(F.coalesce(F.col("program_title_kr"), F.col("title_kr")).alias("title"),
                    F.coalesce(F.col("main_genre_name"), F.lit("")).alias("genre"),
                    F.coalesce(F.col("main_genre_sub_name"), F.lit("")).alias("sub_genres"),
                    F.array_join(F.coalesce(F.col("casting_kr"), F.array().cast("array<string>")),
                                 ", ").alias("cast_info"))
            .where(F.col("title").isNotNull())
            .distinct())


REPORT_COLUMNS = (["title", "genre", "sub_genres", "band", "reach", "branded"]
                  + [c for c, _, _ in SEGMENT_COLUMNS] + ["cast_info", "hour_dist", "dow_dist"])


def assemble_profile(profiles: DataFrame, bands: DataFrame, metadata: DataFrame, names: DataFrame) -> DataFrame:
    """The report rows: one per title and metadata row, with ``total_uv``.

    Empty segments print as 0.0, missing metadata as ''.  ``branded`` is a
    flag editors fill in later and is always 0 here.
    """
    base = bands.join(profiles.drop("total_uv"), KEY)
    meta = lookup_join(name_titles(base, names), metadata, ["title"], "left")
    return meta.select(
        "as_of", "title", "total_uv",
        *[F.coalesce(F.col(c), F.lit("")).alias(c) for c in ("genre", "sub_genres")],
        "band", "reach", F.lit(0).alias("branded"),
        *[F.coalesce(F.col(c), F.lit(0.0)).alias(c) for c, _, _ in SEGMENT_COLUMNS],
        F.coalesce(F.col("cast_info"), F.lit("")).alias("cast_info"),
        F.coalesce(F.col("hour_dist"), F.lit("")).alias("hour_dist"),
        F.coalesce(F.col("dow_dist"), F.lit("")).alias("dow_dist"))


def report_order() -> list[Column]:
    """Total UV descending, then title, genre, sub-genres and cast, by code point."""
    return [F.col("total_uv").desc(), F.col("title"), F.col("genre"),
            F.col("sub_genres"), F.col("cast_info")]


def audience_profile(views: DataFrame, users: DataFrame, meta: DataFrame,
                     pivot_floor: int = PIVOT_FLOOR, report_floor: int = REPORT_FLOOR,
                     bands: list[tuple[str, int]] = SIZE_BANDS,
                     names: DataFrame | None = None, windows: Sequence[dt.date] | None = None,
                     tasks: int | None = None) -> DataFrame:
    """The full report from titled views (see ``views.titled_views``).

    One row per title is written before titles are ranked against each other, so
    the watch log is read once.  With ``windows`` there is a report for each of
    these dates; viewers are counted for all of them at once.
    """
    cells = viewing_cells(views, tasks)
    demo = attach_demographics(cells, users, tasks)
    if windows:
        hours = F.filter(F.sequence(F.lit(0), F.lit(23)), lambda h: F.getbit("hours", h) == 1)
        segments = window_viewers(demo, windows, "uv", ["gender", "age_group"])
        totals = window_viewers(cells, windows, "total_uv")
        hourly = window_viewers(cells.withColumn("local_hour", F.explode(hours)), windows, "hour_uv", ["local_hour"])
        daily = window_viewers(cells.withColumn("weekday", F.weekday("local_date") + 1), windows, "dow_uv", ["weekday"])
    else:
        segments, totals, hourly, daily = segment_viewers(demo), title_viewers(cells), hourly_viewers(cells), weekday_viewers(cells)
    shares = demographic_shares(segments, totals, pivot_floor)
    profiles = materialize(
        shares.where(F.col("total_uv") >= report_floor).join(hour_profile(hourly), KEY, "left")
        .join(weekday_profile(daily), KEY, "left"), "title-profiles")
    return assemble_profile(profiles, title_bands(profiles, report_floor, bands), title_metadata(meta),
                            names if names is not None else title_names(meta))


def order_by_audience(profile: DataFrame) -> DataFrame:
    """Delivered order: total UV descending, then title and metadata."""
    return profile.orderBy(*report_order())


def demographic_coverage(demo: DataFrame, totals: DataFrame) -> DataFrame:
    """Per title, how many viewers lack a user record, a gender or an age."""
    g, a, u = F.col("gender"), F.col("age_group"), F.col("user_no")
    unknown_gender = ~F.col("matched") | F.col("stored_gender").isNull() \
        | ~F.col("stored_gender").isin("F", "M")
    flags = {"unmatched_uv": ~F.col("matched"), "unknown_gender_uv": unknown_gender, "unknown_age_uv": a == OTHER_AGE,
             "known_uv": g.isin("F", "M") & (a != OTHER_AGE)}
    per_viewer = demo.where(u.isNotNull()).groupBy(*KEY, "user_no").agg(
        *[F.max(F.coalesce(flag, F.lit(False))).alias(name) for name, flag in flags.items()])
    per_title = per_viewer.groupBy(*KEY).agg(*[F.count_if(F.col(name)).alias(name) for name in flags])
    return totals.select(*KEY, "total_uv").join(per_title, KEY, "left").select(
        *KEY, "total_uv",
        *[F.coalesce(F.col(c), F.lit(0)).cast("long").alias(c)
          for c in ("unmatched_uv", "unknown_gender_uv", "unknown_age_uv", "known_uv")])


def genre_audience_shares(demo: DataFrame, metadata: DataFrame, names: DataFrame) -> DataFrame:
    """Gender-by-age shares of each genre's distinct viewers, no floor."""
    genres = lookup_join(metadata.select("title", "genre").distinct(), names, ["title"]) \
        .select("title_id", "genre")
    views = lookup_join(demo.select(*KEY, "user_no", "gender", "age_group"), genres, ["title_id"])
    viewers = views.groupBy("as_of", "genre", "user_no").agg(
        F.bit_or(segment_bits(F.col("gender"), F.col("age_group"))).alias("_in")).withColumn("_known", F.col("user_no").isNotNull())
    counts = viewers.groupBy("as_of", "genre").agg(F.count("user_no").alias("total_uv"), *[
        F.count_if(F.col("_known") & has_bit("_in", 7 * (1 + k // 6) + 1 + k % 6)).alias(name)
        for k, (name, _, _) in enumerate(SEGMENT_COLUMNS)])
    return counts.select("as_of", "genre", "total_uv", *[
        F.coalesce(share_pct(F.col(n), F.col("total_uv")), F.lit(0.0)).alias(n)
        for n, _, _ in SEGMENT_COLUMNS])


def cast_titles(meta: DataFrame) -> DataFrame:
    """Distinct (name, title): trimmed cast names of programme and movie rows."""
    from tvpulse.functions.text import utrim
    rows = (meta.where(F.col("media_type").isin(*TITLE_TYPES))
            .select(F.coalesce(F.col("program_title_kr"), F.col("title_kr")).alias("title"),
                    F.explode(F.col("casting_kr")).alias("name"))
            .where(F.col("title").isNotNull()))
    return rows.select(utrim(F.col("name")).alias("name"), "title") \
        .where(F.col("name").isNotNull() & (F.col("name") != "")).distinct()


def cast_audience(cells: DataFrame, meta: DataFrame, names: DataFrame | None = None) -> DataFrame:
    """Per cast name: titles listing it and distinct viewers across them."""
    cast = cast_titles(meta)
    per_name = cast.groupBy("name").agg(F.count(F.lit(1)).alias("titles"))
    ids = names if names is not None else title_names(meta)
    by_id = lookup_join(cast, ids, ["title"]).groupBy("title_id").agg(F.collect_set("name").alias("names"))
    viewers = cells.where(F.col("user_no").isNotNull()).select("title_id", "user_no").distinct()
    reach = lookup_join(viewers, by_id, ["title_id"]).select("user_no", F.explode("names").alias("name")) \
        .distinct().groupBy("name").agg(F.count(F.lit(1)).alias("uv"))
    return per_name.join(reach, "name", "left").select(
        "name", F.col("titles").cast("long"), F.coalesce(F.col("uv"), F.lit(0)).cast("long").alias("uv"))

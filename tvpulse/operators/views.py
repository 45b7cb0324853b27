"""Qualifying views of the analysis window and their canonical titles.

A view qualifies when its hour string is well formed, its media type is one
of the watchable types, its play-start counter is above zero and its local
date lies in the trailing window.  Its content code is resolved through one
redirect hop, else rolled up to the parent programme for episodes and
channels, and the code's programme or movie title is attached.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tvpulse.functions.timefmt import iso_weekday, utc_bounds
from tvpulse.operators.joins import lookup_join
from tvpulse.operators.ordering import positions

VIEW_TYPES = ("EPISODE", "MOVIE", "CHANNEL")
PARENT_TYPES = ("EPISODE", "CHANNEL")
TITLE_TYPES = ("PROGRAM", "MOVIE")
PLAY_START = "01"
WINDOW_DAYS = 28
LOCAL_OFFSET_HOURS = 9


def _as_dates(as_of: dt.date | Sequence[dt.date]) -> list[dt.date]:
    return [as_of] if isinstance(as_of, dt.date) else sorted(set(as_of))


def window_hours(spark: SparkSession, first: dt.date, last: dt.date,
                 offset_hours: int = LOCAL_OFFSET_HOURS) -> DataFrame:
    """Every hour of the local dates ``first`` .. ``last``, by the text that the log writes for it.

    The columns are ``utc_time``, ``local_date``, ``local_hour`` and ISO ``weekday`` (1 = Monday).
    """
    local, utc = F.col("id"), F.col("id") - offset_hours
    date = lambda hour: F.date_add(F.lit(first), F.floor(hour / 24).cast("int"))
    text = F.concat(date(utc).cast("string"), F.lit("-"), F.lpad(F.pmod(utc, F.lit(24)).cast("string"), 2, "0"))
    return spark.range(24 * ((last - first).days + 1)).select(
        text.alias("utc_time"), date(local).alias("local_date"), F.pmod(local, F.lit(24)).cast("int").alias("local_hour"),
        iso_weekday(date(local)).alias("weekday"))


def qualify_views(log: DataFrame, as_of: dt.date | Sequence[dt.date],
                  days: int = WINDOW_DAYS, offset_hours: int = LOCAL_OFFSET_HOURS,
                  types: Sequence[str] = VIEW_TYPES, counter: str = PLAY_START) -> DataFrame:
    """Watch-log rows that count as views, with local time and ``as_of``.

    The window holds the local dates ``as_of - days`` .. ``as_of`` (both
    included, so ``days + 1`` dates).  Given several as-of dates, all views that
    fall in any of their windows are kept once, with the last ``as_of``;
    ``split_windows`` assigns them to the windows once they are reduced.
    """
    dates = _as_dates(as_of)
    first, last = dates[0], dates[-1]
    lo, _ = utc_bounds(first, days, offset_hours)
    _, hi = utc_bounds(last, days, offset_hours)
    t = F.col("utc_time")
    views = (log.where(F.col("media_type").isin(*types))
             .where((t >= lo) & (t <= hi))
             .where(F.try_element_at(F.col("log_type_cnt"), F.lit(counter)) > 0))
    hours = window_hours(log.sparkSession, first - dt.timedelta(days=days), last, offset_hours)
    return views.join(F.broadcast(hours), "utc_time").withColumn("as_of", F.lit(last))


def split_windows(rows: DataFrame, as_of: Sequence[dt.date], days: int = WINDOW_DAYS) -> DataFrame:
    """Each row once per window that its ``local_date`` falls in, tagged with that window's ``as_of``."""
    ends = F.filter(F.array(*[F.lit(d) for d in _as_dates(as_of)]),
                    lambda d: (d >= F.col("local_date")) & (F.date_sub(d, days) <= F.col("local_date")))
    return rows.withColumn("as_of", F.explode(ends))


def distinct_redirects(redirects: DataFrame) -> DataFrame:
    return redirects.select("media_code_from", "media_code_to").distinct()


def resolve_content_ids(views: DataFrame, redirects: DataFrame) -> DataFrame:
    """Add ``content_code`` and ``redirected``.

    The code is the target of a redirect of the raw code (one hop; several
    distinct targets give one row each), else the parent code for episodes
    and channels, else the code itself.
    """
    targets = distinct_redirects(redirects).withColumnRenamed("media_code_from", "media_code")
    joined = lookup_join(views, targets, ["media_code"], "left")
    own = F.when(F.col("media_type").isin(*PARENT_TYPES), F.col("related_media_code")) \
        .otherwise(F.col("media_code"))
    return (joined.withColumn("redirected", F.col("media_code_to").isNotNull())
            .withColumn("content_code", F.coalesce(F.col("media_code_to"), own))
            .drop("media_code_to"))


def content_titles(meta: DataFrame, types: Sequence[str] = TITLE_TYPES) -> DataFrame:
    """Distinct (media_code, title) of programmes and movies.

    The title is the programme title, else the content's own title.
    """
    return (meta.where(F.col("media_type").isin(*types))
            .select("media_code",
                    F.coalesce(F.col("program_title_kr"), F.col("title_kr")).alias("title"))
            .where(F.col("title").isNotNull())
            .distinct())


def title_ids(titles: DataFrame) -> DataFrame:
    """(title_id, title): a dense integer id per distinct title, in title order.

    Aggregations and shuffles key on the id instead of the text; the id is
    a function of the set of titles, so every computation of it agrees.
    """
    distinct = titles.select("title").distinct()
    ranked = positions(distinct, [F.col("title")], name="title_id")
    return ranked.select(F.col("title_id").cast("long"), "title")


def title_names(meta: DataFrame) -> DataFrame:
    return title_ids(content_titles(meta))


def attach_titles(views: DataFrame, titles: DataFrame, names: DataFrame | None = None) -> DataFrame:
    """Add ``title_id``; views of codes without a title drop.

    ``names`` is the (title_id, title) table of ``titles`` if already built.
    """
    ids = names if names is not None else title_ids(titles)
    dim = lookup_join(titles, ids, ["title"]).select(
        F.col("media_code").alias("content_code"), "title_id")
    return lookup_join(views, dim, ["content_code"], "inner")


def name_titles(df: DataFrame, names: DataFrame) -> DataFrame:
    """Replace ``title_id`` by the ``title`` text."""
    return lookup_join(df, names, ["title_id"]).drop("title_id")


def titled_views(log: DataFrame, redirects: DataFrame, meta: DataFrame,
                 as_of: dt.date | Sequence[dt.date], names: DataFrame | None = None,
                 **window) -> DataFrame:
    """Qualify, resolve and title the views of the window(s)."""
    views = qualify_views(log, as_of, **window)
    return attach_titles(resolve_content_ids(views, redirects), content_titles(meta), names)


def canonical_content_codes(log: DataFrame, redirects: DataFrame,
                            types: Sequence[str] = VIEW_TYPES) -> DataFrame:
    """Every distinct logged code triple with the code it resolves to."""
    codes = (log.where(F.col("media_type").isin(*types))
             .select("media_type", "media_code", "related_media_code").distinct())
    return resolve_content_ids(codes, redirects).select(
        "media_type", "media_code", "related_media_code", "content_code", "redirected")


def untitled_views(log: DataFrame, redirects: DataFrame, meta: DataFrame,
                   as_of: dt.date) -> DataFrame:
    """Qualifying views lost because their content code has no title."""
    views = resolve_content_ids(qualify_views(log, as_of), redirects)
    known = content_titles(meta).select(F.col("media_code").alias("content_code")).distinct()
    lost = lookup_join(views, known, ["content_code"], "left_anti")
    return lost.groupBy("content_code").agg(
        F.count(F.lit(1)).alias("views"), F.count_distinct("user_no").alias("uv"))

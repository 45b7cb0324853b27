"""Audience jobs over a folder of service tables.

Each public function takes ``(spark, source)``, where ``source`` is the
folder holding the Parquet tables, and returns a DataFrame.  Defaults
reproduce the service's daily report: a 29-date window ending on
``REPORT_DATE`` in UTC+9, a pivot floor of 30 and a report floor of 10,000
unique viewers.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tvpulse.operators import audience as A
from tvpulse.operators import views as V
from tvpulse.operators.ordering import positions
from tvpulse.session import materialize, tasks_for, work_dir
from tvpulse.sources.report_csv import export_report_csv, read_report_csv
from tvpulse.sources.tables import scan_table

REPORT_DATE = dt.date(2026, 5, 31)
HISTORY_DAYS = 7

LOG_COLUMNS = ["utc_time", "user_no", "media_type", "media_code", "related_media_code",
               "log_type_cnt"]


class AudienceJob:
    """The inputs of one audience job, read once per call.

    The title-id table is built on first use and written to the shared
    folder, so every step of the job (joining views to titles, naming the
    output) reads the same small materialised table.
    """

    def __init__(self, spark: SparkSession, source: str):
        self.spark = spark
        self.source = source
        self.log = scan_table(spark, source, "watch_log", LOG_COLUMNS)
        self.redirects = scan_table(spark, source, "media_redirects")
        self.users = scan_table(spark, source, "user_meta")
        self.meta = scan_table(spark, source, "content_meta")
        self._names: DataFrame | None = None
        self._tasks: int | None = None

    @property
    def tasks(self) -> int:
        """How many tasks share the viewers, so that none gets more than about ``ROWS_PER_TASK`` log rows."""
        if self._tasks is None:
            self._tasks = tasks_for(self.log)
        return self._tasks

    @property
    def names(self) -> DataFrame:
        if self._names is None:
            self._names = materialize(V.title_names(self.meta), "title-ids")
        return self._names

    def views(self, as_of=REPORT_DATE) -> DataFrame:
        return V.titled_views(self.log, self.redirects, self.meta, as_of, names=self.names)

    def cells(self, as_of=REPORT_DATE) -> DataFrame:
        return A.viewing_cells(self.views(as_of), self.tasks)

    def demo(self, cells: DataFrame) -> DataFrame:
        return A.attach_demographics(cells, self.users, self.tasks)

    def named(self, df: DataFrame) -> DataFrame:
        """``df`` with ``title`` in place of ``title_id`` (same position), without as_of."""
        cols = ["title" if c == "title_id" else c for c in df.columns if c != "as_of"]
        return V.name_titles(df, self.names).select(*cols)

    def shares(self, as_of=REPORT_DATE, floor=A.PIVOT_FLOOR) -> DataFrame:
        cells = self.cells(as_of)
        return A.demographic_shares(A.segment_viewers(self.demo(cells)),
                                    A.title_viewers(cells), floor)

    def profile_rows(self, as_of=REPORT_DATE, **floors) -> DataFrame:
        return A.audience_profile(self.views(as_of), self.users, self.meta, names=self.names,
                                  windows=None if isinstance(as_of, dt.date) else as_of, tasks=self.tasks, **floors)


def qualified_views(spark: SparkSession, source: str, as_of: dt.date = REPORT_DATE) -> DataFrame:
    """Each qualifying view with local time, canonical code and title."""
    job = AudienceJob(spark, source)
    return job.named(job.views(as_of).select(
        "local_date", "local_hour", "weekday", "user_no", "content_code", "title_id"))


def canonical_content_codes(spark: SparkSession, source: str) -> DataFrame:
    """Each logged code triple with the code it resolves to."""
    job = AudienceJob(spark, source)
    return V.canonical_content_codes(job.log, job.redirects)


def content_titles(spark: SparkSession, source: str) -> DataFrame:
    """Programme and movie codes with their display titles."""
    return V.content_titles(scan_table(spark, source, "content_meta"))


def title_metadata(spark: SparkSession, source: str) -> DataFrame:
    """Distinct genre, sub-genre and cast text per title."""
    return A.title_metadata(scan_table(spark, source, "content_meta"))


def title_viewers(spark: SparkSession, source: str, as_of: dt.date = REPORT_DATE) -> DataFrame:
    """Unique viewers and view rows per title."""
    job = AudienceJob(spark, source)
    return job.named(A.title_viewers(job.cells(as_of)))


def segment_viewers(spark: SparkSession, source: str, as_of: dt.date = REPORT_DATE) -> DataFrame:
    """Unique viewers per title, gender and age group."""
    job = AudienceJob(spark, source)
    return job.named(A.segment_viewers(job.demo(job.cells(as_of))))


def demographic_shares(spark: SparkSession, source: str, as_of: dt.date = REPORT_DATE,
                       floor: int = A.PIVOT_FLOOR) -> DataFrame:
    """Twelve gender-by-age shares of titles above the pivot floor."""
    job = AudienceJob(spark, source)
    return job.named(job.shares(as_of, floor))


def title_bands(spark: SparkSession, source: str, as_of: dt.date = REPORT_DATE,
                floor: int = A.REPORT_FLOOR) -> DataFrame:
    """Size band and percentile reach of titles passing both floors."""
    job = AudienceJob(spark, source)
    return job.named(A.title_bands(job.shares(as_of), floor))


def hourly_viewers(spark: SparkSession, source: str, as_of: dt.date = REPORT_DATE) -> DataFrame:
    """Unique viewers per title and local hour of day."""
    job = AudienceJob(spark, source)
    return job.named(A.hourly_viewers(job.cells(as_of)))


def hour_profile(spark: SparkSession, source: str, as_of: dt.date = REPORT_DATE) -> DataFrame:
    """Each title's 24 hour-of-day shares as one '|'-joined text, hour 0 first."""
    job = AudienceJob(spark, source)
    return job.named(A.hour_profile(A.hourly_viewers(job.cells(as_of))))


def weekday_viewers(spark: SparkSession, source: str, as_of: dt.date = REPORT_DATE) -> DataFrame:
    """Unique viewers per title and ISO weekday of the local date."""
    job = AudienceJob(spark, source)
    return job.named(A.weekday_viewers(job.cells(as_of)))


def weekday_profile(spark: SparkSession, source: str, as_of: dt.date = REPORT_DATE) -> DataFrame:
    """Each title's seven weekday shares as one '|'-joined text, Monday first."""
    job = AudienceJob(spark, source)
    return job.named(A.weekday_profile(A.weekday_viewers(job.cells(as_of))))


def daily_title_viewers(spark: SparkSession, source: str,
                        as_of: dt.date = REPORT_DATE) -> DataFrame:
    """Unique viewers and views per title and local date, for trend charts."""
    job = AudienceJob(spark, source)
    return job.named(A.daily_viewers(job.cells(as_of)))


def audience_forecast(spark: SparkSession, source: str, as_of: dt.date = REPORT_DATE, days: int = 7) -> DataFrame:
    """Expected daily viewers of each title for the ``days`` after ``as_of``, with a test on the last known days.

    The test forecasts the days up to ``as_of`` from the window that ends before them;
    ``actual_uv`` holds what they drew.
    """
    job = AudienceJob(spark, source)
    ends = [as_of - dt.timedelta(days=days), as_of]
    cells = job.cells(ends)
    known = A.daily_viewers(cells)
    daily = materialize(V.split_windows(known.drop("as_of"), ends), "daily-viewers")
    ahead = A.daily_forecast(daily, days)
    actual = daily.where(F.col("as_of") == F.lit(as_of)).select(
        F.lit(ends[0]).alias("as_of"), "title_id", "local_date", F.col("uv").alias("actual_uv"))
    tested = F.when(F.col("as_of") == F.lit(ends[0]), F.coalesce("actual_uv", F.lit(0)))
    both = ahead.join(actual, ["as_of", "title_id", "local_date"], "left").withColumn("actual_uv", tested)
    return V.name_titles(both, job.names).select("as_of", "title", "local_date", "expected_uv", "actual_uv")


def title_retention(spark: SparkSession, source: str, as_of: dt.date = REPORT_DATE) -> DataFrame:
    """Weekly cohorts of each title's viewers, and how many of them come back in later weeks."""
    job = AudienceJob(spark, source)
    return job.named(A.title_retention(job.cells(as_of)))


def profile_rows(spark: SparkSession, source: str, as_of=REPORT_DATE, **floors) -> DataFrame:
    """Report rows with ``as_of`` and ``total_uv``, not yet ordered."""
    return AudienceJob(spark, source).profile_rows(as_of, **floors)


def audience_profile(spark: SparkSession, source: str, as_of: dt.date = REPORT_DATE,
                     output: str | None = None) -> DataFrame:
    """The per-title audience report, written as a Parquet table in report order.

    The table goes to ``output`` (a new folder under the shared checkpoint
    folder by default) and the written table is returned.
    """
    path = output or work_dir(spark, "audience-report")
    ordered = A.order_by_audience(profile_rows(spark, source, as_of))
    ordered.select(*A.REPORT_COLUMNS).write.parquet(path)
    return spark.read.parquet(path)


def audience_leaderboard(spark: SparkSession, source: str,
                         as_of: dt.date = REPORT_DATE) -> DataFrame:
    """Report rows with their 1-based delivered position."""
    rows = profile_rows(spark, source, as_of)
    ranked = positions(rows, A.report_order(), group_by=["as_of"], name="position")
    return ranked.select("position", "title", "genre", "sub_genres", "cast_info",
                         "total_uv", "band", "reach")


def audience_report_csv(spark: SparkSession, source: str, as_of: dt.date = REPORT_DATE,
                        output: str | None = None) -> DataFrame:
    """Write the report as one CSV file and return it read back with positions."""
    path = output or work_dir(spark, "audience-csv")
    export_report_csv(A.order_by_audience(profile_rows(spark, source, as_of))
                      .select(*A.REPORT_COLUMNS), path)
    return read_report_csv(spark, path)


def profile_history(spark: SparkSession, source: str, as_of: dt.date = REPORT_DATE,
                    days: int = HISTORY_DAYS) -> DataFrame:
    """The report for each of the last ``days`` as-of dates, in one pass.

    All reports share one scan and one join to viewers; floors and ranks apply per as_of.
    """
    dates = [as_of - dt.timedelta(days=k) for k in range(days)]
    rows = profile_rows(spark, source, dates)
    return rows.select("as_of", *A.REPORT_COLUMNS)


def untitled_views(spark: SparkSession, source: str, as_of: dt.date = REPORT_DATE) -> DataFrame:
    """Qualifying views lost for want of a title, per content code."""
    job = AudienceJob(spark, source)
    return V.untitled_views(job.log, job.redirects, job.meta, as_of)


def demographic_coverage(spark: SparkSession, source: str,
                         as_of: dt.date = REPORT_DATE) -> DataFrame:
    """Per title, viewers without a user record, gender or age group."""
    job = AudienceJob(spark, source)
    cells = job.cells(as_of)
    return job.named(A.demographic_coverage(job.demo(cells), A.title_viewers(cells)))


def genre_audience_shares(spark: SparkSession, source: str,
                          as_of: dt.date = REPORT_DATE) -> DataFrame:
    """Gender-by-age shares of each genre's distinct viewers."""
    job = AudienceJob(spark, source)
    return A.genre_audience_shares(job.demo(job.cells(as_of)), A.title_metadata(job.meta), job.names).drop("as_of")


def cast_audience(spark: SparkSession, source: str, as_of: dt.date = REPORT_DATE) -> DataFrame:
    """Per cast member, titles listing them and distinct viewers across them."""
    job = AudienceJob(spark, source)
    return A.cast_audience(job.cells(as_of), job.meta, job.names)


def title_viewers_approx(spark: SparkSession, source: str, as_of: dt.date = REPORT_DATE,
                         rsd: float = 0.01) -> DataFrame:
    """HyperLogLog++ viewer estimates per title, exact view counts.

    Sketches merge map-side, so only one small sketch per title and task is
    shuffled: no exact de-duplication pass.
    """
    job = AudienceJob(spark, source)
    return job.named(job.views(as_of).groupBy("title_id").agg(
        F.approx_count_distinct("user_no", rsd).cast("double").alias("approx_uv"),
        F.count(F.lit(1)).alias("views")))


def segment_viewers_approx(spark: SparkSession, source: str, as_of: dt.date = REPORT_DATE,
                           rsd: float = 0.01) -> DataFrame:
    """HyperLogLog++ viewer estimates per title, gender and age group."""
    job = AudienceJob(spark, source)
    demo = job.demo(job.cells(as_of))
    return job.named(demo.groupBy("title_id", "gender", "age_group").agg(
        F.approx_count_distinct("user_no", rsd).cast("double").alias("approx_uv")))

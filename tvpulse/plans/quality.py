"""Data-quality jobs over the service tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tvpulse.operators import audience as A
from tvpulse.operators import graph as G
from tvpulse.operators import quality as Q
from tvpulse.operators import views as V
from tvpulse.session import tasks_for, work_dir
from tvpulse.sources.tables import scan_table


def watch_log_quarantine(spark: SparkSession, source: str, output: str | None = None) -> DataFrame:
    """Split the log into quarantined rows (with the reason) and fit rows.

    Quarantined rows are written as a table, fit rows as a table
    partitioned by landing date; the quarantined table is returned.
    """
    root = output or work_dir(spark, "watch-log-checked")
    bad, good = Q.split_quarantine(scan_table(spark, source, "watch_log"))
    bad.write.parquet(f"{root}/quarantine")
    good.write.partitionBy("dt").parquet(f"{root}/fit")
    return spark.read.parquet(f"{root}/quarantine")


def late_arrivals(spark: SparkSession, source: str) -> DataFrame:
    """Log rows per landing date and days between UTC date and landing date."""
    return Q.late_arrivals(scan_table(spark, source, "watch_log", ["utc_time", "dt"]))


def duplicate_log_rows(spark: SparkSession, source: str) -> DataFrame:
    """Rows, distinct rows and exact repeats of the log per landing date."""
    log = scan_table(spark, source, "watch_log")
    return Q.duplicate_log_rows(log, tasks_for(log))


def user_meta_conflicts(spark: SparkSession, source: str) -> DataFrame:
    """Users stored more than once, with their number of distinct versions."""
    return Q.user_meta_conflicts(scan_table(spark, source, "user_meta"))


def title_code_merges(spark: SparkSession, source: str) -> DataFrame:
    """Titles carried by more than one media code, with the codes."""
    return Q.title_code_merges(V.content_titles(scan_table(spark, source, "content_meta")))


def metadata_conflicts(spark: SparkSession, source: str) -> DataFrame:
    """Titles with several metadata rows, with their distinct genres."""
    return Q.metadata_conflicts(A.title_metadata(scan_table(spark, source, "content_meta")))


def sub_genre_tags(spark: SparkSession, source: str) -> DataFrame:
    """Sub-genre tags split from the metadata, with how many titles carry each."""
    return Q.sub_genre_tags(A.title_metadata(scan_table(spark, source, "content_meta")))


def redirect_closure(spark: SparkSession, source: str) -> DataFrame:
    """Where each redirected code lands when redirects are followed to the end."""
    return G.redirect_closure(scan_table(spark, source, "media_redirects"))

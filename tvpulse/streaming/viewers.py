"""Streaming unique viewers.

Streaming aggregation cannot count distinct values directly, so the jobs keep
the exact set of keys (a viewer of a title, or of a title on a date) with their
view counts.  They are kept in the sink folder: each micro-batch appends its own
keys and counts under its number, so a batch costs as much as its rows, however
many viewers came before, and no executor holds them in memory.  A retried
micro-batch appends the same rows again, of which the reader takes one; a restart
neither loses nor double-counts rows.

Keys hold the title itself.  Numbers given to titles would shift when new
titles appear, and saved counts would move to other titles.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tvpulse.operators import views as V
from tvpulse.session import tasks_for

LATENESS_DAYS = 7


def _titled(log_stream: DataFrame, redirects: DataFrame, meta: DataFrame, as_of: dt.date) -> DataFrame:
    names = V.title_names(meta)
    return V.name_titles(V.titled_views(log_stream, redirects, meta, as_of, names=names), names)


def _start(views: DataFrame, sink: str, checkpoint: str, trigger: dict | None):
    """Append the distinct rows of each micro-batch of ``views``, and how often each came, to ``sink``."""
    def keep(batch: DataFrame, number: int) -> None:
        counts = batch.groupBy(*batch.columns).agg(F.count(F.lit(1)).alias("views"))
        counts.withColumn("batch", F.lit(number).cast("long")).write.mode("append").parquet(sink)

    return (views.writeStream.option("checkpointLocation", checkpoint).foreachBatch(keep)
            .trigger(**(trigger or {"availableNow": True})).start())


def _read(spark: SparkSession, sink: str, by: list[str], name: str) -> DataFrame:
    """Distinct non-null viewers, as ``name``, and view rows so far per value of ``by``."""
    kept, keys = spark.read.parquet(sink), [*by, "user_no"]
    once = kept.repartition(tasks_for(kept), "title", "user_no").groupBy(*keys, "batch").agg(F.max("views").alias("views"))
    return once.groupBy(*keys).agg(F.sum("views").alias("views")).groupBy(*by).agg(
        F.count("user_no").alias(name), F.sum("views").alias("views"))


def start_title_viewers(log_stream: DataFrame, redirects: DataFrame, meta: DataFrame,
                        as_of: dt.date, sink: str, checkpoint: str, trigger: dict | None = None):
    """Start the running (title, viewer) count; returns the StreamingQuery."""
    return _start(_titled(log_stream, redirects, meta, as_of).select("title", "user_no"), sink, checkpoint, trigger)


def read_title_viewers(spark: SparkSession, sink: str) -> DataFrame:
    """Per title: distinct non-null viewers and view rows so far."""
    return _read(spark, sink, ["title"], "total_uv")


def start_daily_viewers(log_stream: DataFrame, redirects: DataFrame, meta: DataFrame,
                        as_of: dt.date, sink: str, checkpoint: str,
                        lateness_days: int = LATENESS_DAYS, trigger: dict | None = None):
    """Start the per-date count, accepting rows landing up to ``lateness_days`` late.

    A row counts only if its landing date ``dt`` is at most ``lateness_days``
    after its local date, so what is kept of a date is complete, and grows no
    more, once that many landing dates have followed it.
    """
    landed = F.try_to_date(F.col("dt"), "yyyy-MM-dd")
    views = _titled(log_stream, redirects, meta, as_of).where(F.datediff(landed, "local_date") <= lateness_days)
    return _start(views.select("title", "local_date", "user_no"), sink, checkpoint, trigger)


def read_daily_viewers(spark: SparkSession, sink: str) -> DataFrame:
    """Per title and local date: distinct non-null viewers and view rows so far."""
    return _read(spark, sink, ["title", "local_date"], "uv")

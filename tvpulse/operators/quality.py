"""Data-quality views of the service tables.

They explain differences the audience report absorbs silently: malformed
or late log rows, exact repeats, users stored twice, titles carried by
several codes or several metadata rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tvpulse.functions.text import split_names
from tvpulse.functions.timefmt import is_utc_hour, utc_date

LOG_TYPES = ("EPISODE", "MOVIE", "CHANNEL", "CLIP", "TRAILER")
LOG_COLUMNS = ["utc_time", "user_no", "media_type", "media_code", "related_media_code",
               "log_type_cnt", "dt"]
DATE_RE = r"\A[0-9]{4}-[0-9]{2}-[0-9]{2}\z"


def quarantine_reason(types=LOG_TYPES) -> F.Column:
    """First failed check of a log row, or null when the row is fit."""
    return (F.when(~is_utc_hour(F.col("utc_time")), "bad_time")
            .when(F.col("user_no").isNull(), "no_user")
            .when(F.col("media_type").isNull() | ~F.col("media_type").isin(*types), "bad_type")
            .when(F.col("log_type_cnt").isNull(), "no_counter"))


def split_quarantine(log: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(quarantined rows with ``reason``, passing rows)."""
    tagged = log.withColumn("reason", quarantine_reason())
    bad = tagged.where(F.col("reason").isNotNull()).select("reason", *LOG_COLUMNS)
    good = tagged.where(F.col("reason").isNull()).select(*LOG_COLUMNS)
    return bad, good


def late_arrivals(log: DataFrame) -> DataFrame:
    """Rows per landing date and days between the UTC date and the landing date."""
    d = F.col("dt").try_cast("date")
    ok = is_utc_hour(F.col("utc_time")) & F.coalesce(F.col("dt").rlike(DATE_RE), F.lit(False)) \
        & d.isNotNull()
    return (log.where(ok)
            .groupBy("dt", F.datediff(d, utc_date(F.col("utc_time"))).cast("int").alias("days_late"))
            .agg(F.count(F.lit(1)).alias("rows")))


def comparable_log_row(log: DataFrame) -> DataFrame:
    """Log rows with the counter map as sorted entries, so rows can be grouped."""
    return log.select(*[c for c in LOG_COLUMNS if c != "log_type_cnt"],
                      F.array_sort(F.map_entries(F.col("log_type_cnt"))).alias("counters"))


def duplicate_log_rows(log: DataFrame, tasks: int | None = None) -> DataFrame:
    """Rows, distinct rows and exact repeats per landing date.

    Nearly all rows differ, so they are dealt out over ``tasks`` before they are grouped.
    """
    spread = comparable_log_row(log).repartition(*([tasks] if tasks else []), "utc_time", "user_no", "media_code")
    copies = spread.groupBy(*[c for c in LOG_COLUMNS if c != "log_type_cnt"],
                                             "counters").agg(F.count(F.lit(1)).alias("_n"))
    return copies.groupBy("dt").agg(F.sum("_n").alias("rows"),
                                    F.count(F.lit(1)).alias("distinct_rows")) \
        .withColumn("repeats", F.col("rows") - F.col("distinct_rows"))


def user_meta_conflicts(users: DataFrame) -> DataFrame:
    """Users stored more than once, with how many distinct versions they have."""
    return (users.groupBy("user_no")
            .agg(F.count(F.lit(1)).alias("rows"),
                 F.count_distinct(F.struct("birth", "gender")).alias("versions"))
            .where(F.col("rows") > 1))


def title_code_merges(titles: DataFrame) -> DataFrame:
    """Titles carried by more than one media code."""
    return (titles.groupBy("title")
            .agg(F.array_sort(F.collect_set("media_code")).alias("codes"))
            .withColumn("n_codes", F.size("codes").cast("long"))
            .where(F.col("n_codes") > 1))


def metadata_conflicts(metadata: DataFrame) -> DataFrame:
    """Titles with more than one distinct metadata row."""
    return (metadata.groupBy("title")
            .agg(F.count(F.lit(1)).alias("rows"),
                 F.array_sort(F.collect_set("genre")).alias("genres"))
            .where(F.col("rows") > 1))


def sub_genre_tags(metadata: DataFrame, separators: str = "/#|") -> DataFrame:
    """Tags split from sub-genre text, with the number of titles carrying each."""
    tags = metadata.select("title", F.explode(split_names(F.col("sub_genres"), separators)).alias("tag"))
    return tags.groupBy("tag").agg(F.count_distinct("title").alias("titles"))

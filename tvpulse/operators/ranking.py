"""Segment rankings: from viewing to top-50 lists, and rank files to records.

The site shows the top titles for 21 segments: all, female or male viewers
crossed with all ages or one of six age groups.  Editors upload the same
ranking as text files, which become keyed records ``gender-age-NN``.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tvpulse.functions.text import WHITE, nonblank
from tvpulse.operators.audience import KEY, has_bit, segment_bits
from tvpulse.operators.joins import lookup_join
from tvpulse.operators.views import name_titles

FILE = "snapshot_at"
TOP_N = 50
ALL_GENDERS = "MF"
ALL_AGES = ""
# Segment labels shown on the site.
GENDER_LABELS = {"MF": "남녀 전체", "F": "여성", "M": "남성"}
AGE_LABELS = {"": "전체 연령", "10": "10대", "20": "20대", "30": "30대", "40": "40대",
              "50": "50대", "60": "60대+"}
GENDER_SLUGS = {"MF": "mf", "M": "m", "F": "f"}
UNKNOWN_GENDER_SLUG = "x"
GENRE_SEPARATOR = " · "
REQUIRED_COLUMNS = ("gender", "age", "rank", "title", "main_genre")
RANK_FIELDS = [("title", "string"), ("gender", "string"), ("age", "string"),
               ("rank", "int"), ("genre", "string")]


# Segments in the order of their bits (see ``audience.segment_bits``).
SEGMENTS = [(gender, age) for gender in GENDER_LABELS for age in AGE_LABELS]


def _map(mapping: dict, c, default):
    expr = F
    for k, v in mapping.items():
        expr = expr.when(c == k, v)
    return expr.otherwise(default)


def segment_audience(demo: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """The viewers of each title, once, with a bit of ``segments`` for every segment that their views fall in.

    ``demo`` may hold such ``segments`` in place of gender and age group.
    """
    bits = F.col("segments") if "segments" in demo.columns else segment_bits(F.col("gender"), F.col("age_group"))
    return demo.where(F.col("user_no").isNotNull()).groupBy(*KEY, "user_no", *keep).agg(F.bit_or(bits).alias("segments"))


def segment_sizes(audience: DataFrame, by: list[str], segments: list[tuple] = SEGMENTS) -> DataFrame:
    """(by, gender, age, uv): rows of ``audience`` in each segment; segments without any are left out."""
    counted = audience.groupBy(*by).agg(F.array(*[
        F.struct(F.lit(gender).cast("string").alias("gender"), F.lit(age).cast("string").alias("age"), F.count_if(has_bit("segments", k)).alias("uv"))
        for k, (gender, age) in enumerate(segments)]).alias("_sizes"))
    return counted.select(*by, F.inline("_sizes")).where(F.col("uv") > 0)


def daily_reach(demo: DataFrame, top: DataFrame, names: DataFrame, first: dt.date, last: dt.date) -> DataFrame:
    """Unique viewers of each ranked title and segment on every date from ``first`` to ``last``.

    ``change`` is the difference from the day before; dates without a view count 0.
    """
    listed = lookup_join(top.select("gender", "age", "rank", "title"), names, ["title"])
    days = listed.select("*", F.explode(F.sequence(F.lit(first), F.lit(last))).alias("local_date"))
    seen = lookup_join(demo, listed.select("title_id").distinct(), ["title_id"], "left_semi")
    uv = segment_sizes(segment_audience(seen, ("local_date",)), ["title_id", "local_date"])
    slot = Window.partitionBy("gender", "age", "title").orderBy("local_date")
    filled = days.join(uv, ["gender", "age", "title_id", "local_date"], "left").fillna(0, ["uv"])
    return filled.select("gender", "age", "rank", "title", "local_date", "uv",
                         (F.col("uv") - F.lag("uv").over(slot)).alias("change"))


def segment_top_titles(demo: DataFrame, metadata: DataFrame, names: DataFrame,
                       n: int = TOP_N) -> DataFrame:
    """Top ``n`` titles by distinct viewers in each gender x age segment.

    Each level is counted from the viewers themselves, since distinct counts
    do not add up.  The per-segment top-n is taken by a ranked window that
    Spark limits per partition before the shuffle.
    """
    uv = name_titles(segment_sizes(segment_audience(demo), KEY), names)
    w = Window.partitionBy("as_of", "gender", "age").orderBy(F.col("uv").desc(), F.col("title"))
    top = uv.withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= n)
    genre = metadata.groupBy("title").agg(
        F.min(F.struct("genre", "sub_genres")).alias("_m"))
    out = lookup_join(top, genre, ["title"], "left")
    return out.select("as_of", "gender", "age", F.col("rank").cast("int"), "title", "uv",
                      F.coalesce(F.col("_m.genre"), F.lit("")).alias("main_genre"),
                      F.coalesce(F.col("_m.sub_genres"), F.lit("")).alias("sub_genre"))


def rank_file_rows(top: DataFrame) -> DataFrame:
    """The ranking as an all-text rank file, as editors upload it."""
    return top.select(F.col("gender"), F.col("age"), F.col("rank").cast("string").alias("rank"),
                      "title", "main_genre", "sub_genre")


def leading_int(c) -> F.Column:
    """Digits after leading white space as int; 0 without digits (' 12' 12, '7위' 7)."""
    digits = F.regexp_extract(F.coalesce(c, F.lit("")), rf"\A[{WHITE}]*([0-9]+)", 1)
    return F.coalesce(F.when(digits != "", digits.try_cast("int")), F.lit(0))


def build_ranking_records(ranks: DataFrame) -> DataFrame:
    """Keyed records: slot slug, display labels, integer rank and joined genre."""
    from tvpulse.operators.records import require_columns
    require_columns(ranks, REQUIRED_COLUMNS)
    kept = ranks.where(nonblank(F.col("title")) & F.col("rank").isNotNull() & (F.col("rank") != ""))
    gender = F.when(F.col("gender").isNull() | (F.col("gender") == ""), F.lit(ALL_GENDERS)) \
        .otherwise(F.col("gender"))
    age = F.coalesce(F.col("age"), F.lit(ALL_AGES))
    rank = leading_int(F.col("rank"))
    slug = F.concat_ws("-", _map(GENDER_SLUGS, gender, UNKNOWN_GENDER_SLUG),
                       F.when(age == ALL_AGES, "all").otherwise(age),
                       F.format_string("%02d", rank))
    sub = F.col("sub_genre") if "sub_genre" in ranks.columns else F.lit(None).cast("string")
    genre = F.concat_ws(GENRE_SEPARATOR, F.nullif(F.col("main_genre"), F.lit("")),
                        F.nullif(sub, F.lit("")))
    extra = [c for c in (FILE, "line_no") if c in ranks.columns]
    return kept.select(*extra, slug.alias("slug"), "title",
                       _map(GENDER_LABELS, gender, gender).alias("gender"),
                       _map(AGE_LABELS, age, age).alias("age"),
                       rank.cast("int").alias("rank"), genre.alias("genre"))


def validate_uploads(ranks: DataFrame, records: DataFrame) -> DataFrame:
    """Per upload: rows, kept records, repeated slots, unknown labels, verdict."""
    rows = ranks.groupBy(FILE).agg(F.count(F.lit(1)).alias("rows"))
    bad = ~F.col("gender").isin(*GENDER_LABELS.values()) | ~F.col("age").isin(*AGE_LABELS.values())
    per = records.groupBy(FILE).agg(F.count(F.lit(1)).alias("kept"),
                                    F.count_if(bad).alias("bad_labels"))
    dup = (records.groupBy(FILE, "slug").agg(F.count(F.lit(1)).alias("_n"))
           .groupBy(FILE).agg(F.count_if(F.col("_n") > 1).alias("duplicate_slugs")))
    out = rows.join(per, FILE, "left").join(dup, FILE, "left").select(
        FILE, "rows", *[F.coalesce(F.col(c), F.lit(0)).cast("long").alias(c)
                        for c in ("kept", "duplicate_slugs", "bad_labels")])
    return out.withColumn("valid", (F.col("kept") > 0) & (F.col("duplicate_slugs") == 0)
                          & (F.col("bad_labels") == 0))


def count_segments(ranks: DataFrame) -> DataFrame:
    """Distinct gender x age segments per upload, over all raw rows."""
    g = F.when(F.col("gender").isNull() | (F.col("gender") == ""), F.lit(ALL_GENDERS)) \
        .otherwise(F.col("gender"))
    a = F.coalesce(F.col("age"), F.lit(ALL_AGES))
    return ranks.groupBy(FILE).agg(F.count_distinct(g, a).alias("segments"),
                                   F.count(F.lit(1)).alias("rows"))


def label_violations(records: DataFrame) -> DataFrame:
    """One row per record and label outside the collection's option cases."""
    checks = F.array(
        F.when(~F.col("gender").isin(*GENDER_LABELS.values()),
               F.struct(F.lit("gender").alias("field"), F.col("gender").alias("label"))),
        F.when(~F.col("age").isin(*AGE_LABELS.values()),
               F.struct(F.lit("age").alias("field"), F.col("age").alias("label"))))
    return (records.select(FILE, "line_no", "slug",
                           F.explode(F.filter(checks, lambda x: x.isNotNull())).alias("_v"))
            .select(FILE, "line_no", "_v.field", "_v.label", "slug"))


def rank_movement(records: DataFrame, runs: DataFrame) -> DataFrame:
    """Rank of each title per segment against the previous accepted upload."""
    best = records.groupBy(FILE, "gender", "age", "title").agg(F.min("rank").alias("rank"))
    later = runs.where(F.col("prev_snapshot_at").isNotNull()).select(FILE, "prev_snapshot_at")
    cur = lookup_join(best, later.select(FILE), [FILE], "left_semi")
    prev = lookup_join(best.withColumnRenamed(FILE, "prev_snapshot_at")
                       .withColumnRenamed("rank", "previous_rank"),
                       later, ["prev_snapshot_at"]).drop("prev_snapshot_at")
    j = cur.join(prev, [FILE, "gender", "age", "title"], "full_outer")
    return j.select(FILE, "gender", "age", "title", F.col("rank").cast("int"),
                    F.col("previous_rank").cast("int"),
                    (F.col("previous_rank") - F.col("rank")).cast("int").alias("change"))

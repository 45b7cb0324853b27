"""Declared schemas of the service's tables and a reader that applies them.

Parquet carries its own schema, but the jobs read with the declared one so a
changed upstream type fails at the scan instead of deep inside a plan, and so
only the selected columns are read (column pruning reaches the scan).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from tvpulse.operators.records import LINE_COLUMNS

S = T.StringType()
L = T.LongType()

SCHEMAS: dict[str, T.StructType] = {
    "watch_log": T.StructType([
        T.StructField("utc_time", S),
        T.StructField("user_no", L),
        T.StructField("media_type", S),
        T.StructField("media_code", S),
        T.StructField("related_media_code", S),
        T.StructField("log_type_cnt", T.MapType(S, L)),
        T.StructField("dt", S),
    ]),
    "media_redirects": T.StructType([
        T.StructField("media_code_from", S),
        T.StructField("media_code_to", S),
    ]),
    "user_meta": T.StructType([
        T.StructField("user_no", L),
        T.StructField("birth", T.DateType()),
        T.StructField("gender", S),
    ]),
    "content_meta": T.StructType([
        T.StructField("media_code", S),
        T.StructField("media_type", S),
        T.StructField("program_title_kr", S),
        T.StructField("title_kr", S),
        T.StructField("main_genre_name", S),
        T.StructField("main_genre_sub_name", S),
        T.StructField("casting_kr", T.ArrayType(S)),
    ]),
    "lineup_rows": T.StructType(
        [T.StructField("snapshot_at", T.TimestampType()), T.StructField("line_no", L)]
        + [T.StructField(c, S) for c in LINE_COLUMNS]
    ),
    "lineup_settings": T.StructType([
        T.StructField("snapshot_at", T.TimestampType()),
        T.StructField("line_no", L),
        T.StructField("key", S),
        T.StructField("value", S),
    ]),
    "rank_uploads": T.StructType([
        T.StructField("snapshot_at", T.TimestampType()),
        T.StructField("line_no", L),
        T.StructField("gender", S),
        T.StructField("age", S),
        T.StructField("rank", S),
        T.StructField("title", S),
        T.StructField("main_genre", S),
        T.StructField("sub_genre", S),
    ]),
    "catalog_items": T.StructType([
        T.StructField("item_id", S),
        T.StructField("slug", S),
        T.StructField("title", S),
        T.StructField("status", S),
        T.StructField("genre", S),
        T.StructField("sub_genres", S),
        T.StructField("rating", S),
        T.StructField("cast", S),
        T.StructField("premiere", T.DateType()),
        T.StructField("premiere_month", S),
        T.StructField("days", S),
        T.StructField("episodes", T.IntegerType()),
        T.StructField("is_original", T.BooleanType()),
        T.StructField("is_primary_only", T.BooleanType()),
        T.StructField("is_special", T.BooleanType()),
        T.StructField("special_url", S),
        T.StructField("poster", S),
        T.StructField("sort_order", T.IntegerType()),
        T.StructField("updated_at", S),
        T.StructField("top20_rank", T.IntegerType()),
        T.StructField("brand_fit", S),
        T.StructField("audience_female_pct", T.DoubleType()),
    ]),
    "image_cache": T.StructType([
        T.StructField("key", S),
        T.StructField("value", S),
    ]),
    "catalog_edits": T.StructType([
        T.StructField("edit_no", L),
        T.StructField("slug", S),
        T.StructField("field", S),
        T.StructField("value", S),
    ]),
    "sink_answers": T.StructType([
        T.StructField("snapshot_at", T.TimestampType()),
        T.StructField("kind", S),
        T.StructField("batch", L),
        T.StructField("attempt", L),
        T.StructField("answer", S),
    ]),
    "person_search": T.StructType([
        T.StructField("query", S),
        T.StructField("http_status", T.IntegerType()),
        T.StructField("body", S),
    ]),
}


# Tables filled from editors' files need only these columns; the others read as null where they are missing.
NEEDED_COLUMNS = {
    "lineup_rows": ["snapshot_at", "line_no", "status", "title", "genre", "poster_url"],
    "rank_uploads": ["snapshot_at", "line_no", "gender", "age", "rank", "title", "main_genre"],
}


def scan_collection(spark: SparkSession, source: str, name: str = "catalog_items") -> DataFrame:
    """The items of a hosted collection with the fields it has at present.

    Syncs add fields and drop retired ones, so only the item's id and slug are certain.
    """
    items = spark.read.parquet(f"{source.rstrip('/')}/{name}.parquet")
    missing = [c for c in ("item_id", "slug") if c not in items.columns]
    if missing:
        raise ValueError(f"{name} lacks columns: {', '.join(missing)}")
    return items


def scan_table(spark: SparkSession, source: str, name: str,
               columns: list[str] | None = None) -> DataFrame:
    """Read table ``name`` under folder ``source`` with its declared schema.

    ``columns`` narrows the read; filters applied afterwards are pushed to the
    Parquet scan by Catalyst.  A needed column that the files lack is an error:
    read with a declared schema, it would be null in every row.
    """
    path = f"{source.rstrip('/')}/{name}.parquet"
    stored = spark.read.parquet(path).columns
    missing = [c for c in columns or NEEDED_COLUMNS.get(name, SCHEMAS[name].names) if c not in stored]
    if missing:
        raise ValueError(f"{name} lacks columns: {', '.join(missing)}")
    df = spark.read.schema(SCHEMAS[name]).parquet(path)
    return df.select(*columns) if columns else df


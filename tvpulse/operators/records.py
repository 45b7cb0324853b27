"""Typed catalog records built from editor line-up files.

A line-up file arrives as all-text rows (``snapshot_at`` names the file,
``line_no`` the position in it).  Every operator here works on many files
at once: per-file logic is keyed by ``snapshot_at``, never by a driver loop.
"""

from __future__ import annotations

import re
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tvpulse.functions.text import nonblank, poster_code, title_slug, utrim, utrim_or_empty
from tvpulse.operators.ordering import positions

FILE = "snapshot_at"
REQUIRED_COLUMNS = ("status", "title", "genre", "poster_url")
# All text columns of a line-up file.
LINE_COLUMNS = (
    "status", "title", "genre", "sub_genres", "rating", "cast", "premiere", "days", "episodes", "poster_url",
    "synopsis", "preview_url", "platform", "primary_url", "is_original", "is_primary_only", "partner_url",
    "is_partner_original", "is_partner_only", "is_special", "special_url")
STATUS_CASES = ("onair", "soon")
DEFAULT_STATUS = "onair"
POSTER_HOSTS = ("image.cdn-a.example", "image.cdn-b.example")
TRUE_FLAGS = ("1", "true", "y", "yes")
# Platform codes of the line-up and the labels the site shows.
PLATFORM_LABELS = {"t": "Primary", "w": "Partner", "tw": "Primary·Partner"}
STAMP_KEY = "updated_at"

# Record fields in their fixed order; the slug is the key, not a field.
RECORD_FIELDS = [
    ("title", "string"), ("status", "string"), ("genre", "string"), ("sub_genres", "string"),
    ("rating", "string"), ("cast", "string"), ("premiere", "date"), ("premiere_month", "string"),
    ("days", "string"), ("episodes", "int"), ("is_original", "boolean"),
    ("is_primary_only", "boolean"), ("is_special", "boolean"), ("special_url", "string"),
    ("poster", "string"), ("sort_order", "int"), ("updated_at", "string"),
    ("platform", "string"), ("synopsis", "string"), ("preview_url", "string"),
    ("primary_url", "string"), ("partner_url", "string"), ("is_partner_original", "boolean"),
    ("is_partner_only", "boolean"),
]
FIELD_NAMES = [n for n, _ in RECORD_FIELDS]
# Fields whose null in a record keeps the collection's previous value.
KEEP_ON_NULL = ("episodes", "poster")


class MissingColumnsError(ValueError):
    """The input lacks required columns; the message names them."""


def require_columns(df: DataFrame, required: Sequence[str]) -> None:
    have = {c.strip().lower() for c in df.columns}
    missing = [c for c in required if c not in have]
    if missing:
        raise MissingColumnsError("missing required columns: " + ", ".join(missing))


def kept_lines(lineup: DataFrame) -> DataFrame:
    """Lines with a title holding a non-white-space character."""
    return lineup.where(nonblank(F.col("title")))


def assign_stable_keys(df: DataFrame) -> DataFrame:
    """Add ``slug`` (programme code of the poster file, else a title slug) and ``kind``."""
    code = poster_code(F.col("poster_url"))
    return (df.withColumn("slug", F.coalesce(code, title_slug(F.col("title"))))
            .withColumn("kind", F.when(code.isNotNull(), "code").otherwise("title")))


ISO_DATE = r"\A[0-9]{4}-[0-9]{2}-[0-9]{2}\z"
MONTH_LABEL = r"\A[0-9]{1,2}월\z"


def normalize_release_dates(df: DataFrame, col: str = "premiere") -> DataFrame:
    """Split premiere text into ``premiere`` (date) and ``premiere_month``.

    An ISO date that exists gives both (label without a leading zero); an
    impossible ISO date gives neither; ``N월`` gives only the label.
    """
    p = utrim_or_empty(F.col(col))
    iso = p.rlike(ISO_DATE)
    d = F.when(iso, F.try_to_date(p, "yyyy-MM-dd"))
    label = (F.when(iso & d.isNotNull(), F.concat(F.month(d).cast("string"), F.lit("월")))
             .when(iso, F.lit(""))
             .when(p.rlike(MONTH_LABEL), p)
             .otherwise(F.lit("")))
    return df.withColumn("premiere_month", label).withColumn(col, d)


def allowed_url(c: Column, hosts: Sequence[str] = POSTER_HOSTS) -> Column:
    """The trimmed URL if it is http(s) on one of ``hosts`` (any case), else null."""
    alt = "|".join(re.escape(h) for h in hosts)
    t = utrim(c)
    return F.when(t.rlike(rf"(?i)\Ahttps?://({alt})/"), t)


def allowlist_urls(df: DataFrame, col: str = "poster_url", out: str = "poster",
                   hosts: Sequence[str] = POSTER_HOSTS) -> DataFrame:
    return df.withColumn(out, allowed_url(F.col(col), hosts))


def normalized_status(c: Column, default: str = DEFAULT_STATUS) -> Column:
    """Null or '' reads as the default; otherwise trimmed and lower-cased."""
    return F.when(c.isNull() | (c == ""), F.lit(default)).otherwise(F.lower(utrim(c)))


def flag(c: Column) -> Column:
    return F.lower(utrim_or_empty(c)).isin(*TRUE_FLAGS)


def digits_int(c: Column) -> Column:
    t = utrim_or_empty(c)
    return F.when(t.rlike(r"\A[0-9]+\z"), t.try_cast("int"))


def platform_label(c: Column) -> Column:
    t = utrim_or_empty(c)
    expr = F
    for code, label in PLATFORM_LABELS.items():
        expr = expr.when(t == code, label)
    return expr.otherwise(t)


def snapshot_stamps(files: DataFrame, settings: DataFrame, key: str = STAMP_KEY) -> DataFrame:
    """Per file of ``files``: the last ``key`` value of its settings, else ''."""
    last = (settings.where(F.col("key") == key)
            .groupBy(FILE).agg(F.max_by(F.col("value"), F.col("line_no")).alias("_v")))
    return (files.select(FILE).distinct().join(last, FILE, "left")
            .select(FILE, F.coalesce(F.col("_v"), F.lit("")).alias("updated_at")))


def build_catalog_records(lineup: DataFrame, settings: DataFrame,
                          hosts: Sequence[str] = POSTER_HOSTS) -> DataFrame:
    """One typed record per kept line: ``snapshot_at``, ``line_no``, ``slug`` and the fields.

    Null text reads as '', and so does an optional column that the line-up lacks.
    """
    require_columns(lineup, REQUIRED_COLUMNS)
    lineup = lineup.withColumns({c: F.lit(None).cast("string") for c in LINE_COLUMNS if c not in lineup.columns})
    ordered = positions(kept_lines(lineup), [F.col("line_no")], group_by=[FILE], name="sort_order")
    keyed = normalize_release_dates(assign_stable_keys(ordered))
    stamped = keyed.join(snapshot_stamps(lineup, settings), FILE, "left")
    trimmed_or_null = {c: F.nullif(utrim_or_empty(F.col(c)), F.lit(""))
                       for c in ("primary_url", "partner_url", "special_url")}
    values = {
        **{c: F.coalesce(F.col(c), F.lit(""))
           for c in ("title", "genre", "sub_genres", "rating", "cast", "days", "synopsis")},
        "status": normalized_status(F.col("status")),
        "premiere": F.col("premiere"), "premiere_month": F.col("premiere_month"),
        "episodes": digits_int(F.col("episodes")),
        "is_original": flag(F.col("is_original")),
        "is_primary_only": flag(F.col("is_primary_only")),
        "is_special": flag(F.col("is_special")),
        "special_url": trimmed_or_null["special_url"],
        "poster": allowed_url(F.col("poster_url"), hosts),
        "sort_order": F.col("sort_order"),
        "updated_at": F.coalesce(F.col("updated_at"), F.lit("")),
        "platform": platform_label(F.col("platform")),
        "preview_url": utrim_or_empty(F.col("preview_url")),
        "primary_url": trimmed_or_null["primary_url"],
        "partner_url": trimmed_or_null["partner_url"],
        "is_partner_original": flag(F.col("is_partner_original")),
        "is_partner_only": flag(F.col("is_partner_only")),
    }
    return stamped.select(FILE, "line_no", "slug", "kind",
                          *[values[n].cast(t).alias(n) for n, t in RECORD_FIELDS])


def validate_snapshots(lineup: DataFrame, records: DataFrame) -> DataFrame:
    """Per file: lines, kept, duplicate slugs, unknown statuses and the verdict.

    A file may be synced only if it keeps some line, repeats no slug and
    uses only known statuses; the check runs before anything is written.
    """
    lines = lineup.groupBy(FILE).agg(F.count(F.lit(1)).alias("lines"))
    dup = (records.groupBy(FILE, "slug").agg(F.count(F.lit(1)).alias("_n"))
           .groupBy(FILE).agg(F.count_if(F.col("_n") > 1).alias("duplicate_slugs")))
    per = records.groupBy(FILE).agg(
        F.count(F.lit(1)).alias("kept"),
        F.count_if(~F.col("status").isin(*STATUS_CASES)).alias("bad_status"))
    out = lines.join(per, FILE, "left").join(dup, FILE, "left")
    out = out.select(FILE, "lines", *[F.coalesce(F.col(c), F.lit(0)).cast("long").alias(c)
                                      for c in ("kept", "duplicate_slugs", "bad_status")])
    return out.withColumn("valid", (F.col("kept") > 0) & (F.col("duplicate_slugs") == 0)
                          & (F.col("bad_status") == 0))


def enum_violations(records: DataFrame, cases: Sequence[str] = STATUS_CASES) -> DataFrame:
    """Kept lines whose normalised status is not a case of the collection."""
    return records.where(~F.col("status").isin(*cases)).select(FILE, "line_no", "slug", "status")


def fingerprint(fields: Sequence[str]) -> Column:
    """16 hex characters of SHA-1 over the fields as JSON, nulls written out."""
    doc = F.to_json(F.struct(*[F.col(f) for f in fields]), {"ignoreNullFields": "false"})
    return F.substring(F.sha1(doc), 1, 16)


def fingerprint_rows(records: DataFrame, fields: Sequence[str] = FIELD_NAMES,
                     name: str = "fingerprint") -> DataFrame:
    return records.withColumn(name, fingerprint(fields))


# How the hosted collection types the fields that aren't plain text.
ENTRY_TYPES = {
    "status": "enum", "premiere": "date", "episodes": "number", "sort_order": "number", "is_original": "boolean",
    "is_primary_only": "boolean", "is_special": "boolean", "is_partner_original": "boolean",
    "is_partner_only": "boolean", "special_url": "link", "primary_url": "link", "partner_url": "link", "poster": "image"}


def field_cells(df: DataFrame, fields: Sequence[str] = FIELD_NAMES) -> DataFrame:
    """One row per row of ``df`` and field: ``slug``, ``field`` and its ``value`` as text."""
    cells = F.array(*[F.struct(F.lit(f).alias("field"), F.col(f).cast("string").alias("value")) for f in fields])
    return df.select("slug", F.inline(cells))


def write_entries(records: DataFrame, case_ids: Mapping[str, str]) -> DataFrame:
    """The typed entries that a sync sends for ``records``: ``slug``, ``field``, ``type`` and ``value``.

    Status labels become the collection's case ids; a label without one is an error
    before any entry exists.  A null date or link is sent and clears the stored value;
    a null episode count or poster isn't sent, so the stored value stays.
    """
    encoded, unknown = encode_enums(records, "status", case_ids, ignore_case=True)
    labels = [r.status for r in unknown.select("status").distinct().limit(10).collect()]
    if labels:
        raise ValueError("no case id for status " + ", ".join(map(repr, labels)))
    kinds = F.create_map(*[F.lit(x) for pair in ENTRY_TYPES.items() for x in pair])
    left_out = F.col("field").isin(*KEEP_ON_NULL) & F.col("value").isNull()
    return field_cells(encoded).where(~left_out).select(
        "slug", "field", F.coalesce(F.try_element_at(kinds, F.col("field")), F.lit("string")).alias("type"), "value")


def encode_enums(df: DataFrame, col: str, cases: Sequence[str] | Mapping[str, str], ignore_case: bool = False,
                 out: str | None = None) -> tuple[DataFrame, DataFrame]:
    """Replace labels in ``col`` by their case ids: those given, or else their 1-based places.

    Returns (encoded rows, rows whose label is not a case).  A sync fails
    on any violation, so callers check the second frame before writing.
    Case matching ignores letter case when ``ignore_case`` is set.
    """
    spark = df.sparkSession
    named = isinstance(cases, Mapping)
    table = spark.createDataFrame(list(cases.items()) if named else [(c, i) for i, c in enumerate(cases, start=1)],
                                  f"_label string, _case_id {'string' if named else 'int'}")
    key = F.lower(F.col(col)) if ignore_case else F.col(col)
    if ignore_case:
        table = table.withColumn("_label", F.lower(F.col("_label")))
    keyed = df.withColumn("_label", key)
    from tvpulse.operators.joins import lookup_join
    encoded = lookup_join(keyed, table, ["_label"], "inner") \
        .withColumn(out or col, F.col("_case_id")).drop("_label", "_case_id")
    violations = lookup_join(keyed, table.select("_label"), ["_label"], "left_anti").drop("_label")
    return encoded, violations

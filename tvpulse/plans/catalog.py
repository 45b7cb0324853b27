"""Catalog jobs: line-up files -> typed records -> the hosted catalog collection.

Functions take ``(spark, source)`` with ``source`` the folder of Parquet
tables.  Line-up files are identified by ``snapshot_at``; single-file jobs
default to the newest file of the bundled data.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tvpulse.functions.text import utrim
from tvpulse.operators import changes as C
from tvpulse.operators import records as R
from tvpulse.operators.joins import lookup_join
from tvpulse.plans.sync import SyncSpec, replay
from tvpulse.session import materialize, work_dir
from tvpulse.sources.csv_files import read_checked_csv, read_optional_csv
from tvpulse.sources.tables import scan_collection, scan_table
from tvpulse.sources.versioned import SyncState, VersionedTable

FILE = R.FILE
LATEST_LINEUP = dt.datetime(2026, 5, 30, 20, tzinfo=dt.timezone.utc)
SCHEMA_VERSION = "lineup-v3"
STATUS_CASE_IDS = {"onair": "case-1", "soon": "case-2"}
COLLECTION_COLUMNS = ["item_id", "slug"] + R.FIELD_NAMES


def catalog_spec() -> SyncSpec:
    """Catalog writes set every field, but a null episode count or poster keeps the old value."""
    return SyncSpec(fields=R.RECORD_FIELDS, schema_version=SCHEMA_VERSION,
                    keeps_old=lambda f, v: v.isNull() if f in R.KEEP_ON_NULL else F.lit(False),
                    retired=C.RETIRED_FIELDS)


def _lineup(spark, source, snapshot_at=None):
    rows = scan_table(spark, source, "lineup_rows")
    settings = scan_table(spark, source, "lineup_settings")
    if snapshot_at is not None:
        ts = F.lit(snapshot_at).cast("timestamp")
        rows = rows.where(F.col(FILE) == ts)
        settings = settings.where(F.col(FILE) == ts)
    return rows, settings


def all_records(spark: SparkSession, source: str, snapshot_at=None) -> DataFrame:
    """Records of every line-up file (or one), with ``snapshot_at`` and ``line_no``."""
    rows, settings = _lineup(spark, source, snapshot_at)
    return R.build_catalog_records(rows, settings)


def catalog_records(spark: SparkSession, source: str,
                    snapshot_at: dt.datetime = LATEST_LINEUP) -> DataFrame:
    """Typed records of one line-up file: a slug and 24 fields per kept line."""
    return all_records(spark, source, snapshot_at).select("slug", *R.FIELD_NAMES)


def records_from_files(spark: SparkSession, lineups: str, settings: str) -> DataFrame:
    """Typed records of every line-up file as editors deliver them.

    Both paths hold CSV files in folders named ``snapshot_at=<landing time>``.  A
    line-up without a settings file gets an empty data stamp.
    """
    lines = read_checked_csv(spark, lineups, R.REQUIRED_COLUMNS)
    keys = read_optional_csv(spark, settings, "snapshot_at timestamp, line_no long, key string, value string",
                             required=("key", "value"))
    at = F.col(FILE).cast("timestamp")
    return R.build_catalog_records(lines.withColumn(FILE, at), keys.withColumn(FILE, at)).select(FILE, "slug", *R.FIELD_NAMES)


def lineup_snapshot_validation(spark: SparkSession, source: str) -> DataFrame:
    """Per line-up file, whether it may be synced and why not."""
    rows, _ = _lineup(spark, source)
    return R.validate_snapshots(rows, all_records(spark, source))


def lineup_slugs(spark: SparkSession, source: str) -> DataFrame:
    """The stable key of each kept line-up line, and whether it is a code or a title slug."""
    rows, _ = _lineup(spark, source)
    return R.assign_stable_keys(R.kept_lines(rows)).select(FILE, "line_no", "slug", "kind")


def premiere_dates(spark: SparkSession, source: str) -> DataFrame:
    """Each kept line's premiere text split into a real date and a month label."""
    rows, _ = _lineup(spark, source)
    return R.normalize_release_dates(R.kept_lines(rows)).select(
        FILE, "line_no", "premiere", "premiere_month")


def poster_allowlist(spark: SparkSession, source: str) -> DataFrame:
    """Each line's poster URL if it is http(s) on an allowed host, else null."""
    rows, _ = _lineup(spark, source)
    return R.allowlist_urls(rows).select(FILE, "line_no", "poster")


def snapshot_updated_at(spark: SparkSession, source: str) -> DataFrame:
    """The data stamp of each line-up file, from the settings file beside it."""
    rows, settings = _lineup(spark, source)
    return R.snapshot_stamps(rows, settings)


def catalog_enum_violations(spark: SparkSession, source: str) -> DataFrame:
    """Kept lines whose normalised status is not a collection case."""
    return R.enum_violations(all_records(spark, source))


def schema_after_evolution(target: DataFrame) -> DataFrame:
    """(field, type, origin) of the collection after the schema step."""
    before = set(target.columns)
    evolved = C.evolve_schema(target, R.RECORD_FIELDS, C.RETIRED_FIELDS)
    rows = [(f.name, f.dataType.simpleString(), "kept" if f.name in before else "added")
            for f in evolved.schema.fields]
    schema = T.StructType([T.StructField(n, T.StringType()) for n in ("field", "type", "origin")])
    return target.sparkSession.createDataFrame(rows, schema)


def catalog_schema_evolution(spark: SparkSession, source: str) -> DataFrame:
    """The collection's fields after the schema step: kept or added."""
    return schema_after_evolution(scan_collection(spark, source))


def _valid_fingerprints(spark, source):
    """(validation per file, fingerprinted records of valid files), each materialised once."""
    rows, settings = _lineup(spark, source)
    recs = materialize(R.fingerprint_rows(R.build_catalog_records(rows, settings)), "lineup-records")
    validation = materialize(R.validate_snapshots(rows, recs), "lineup-validation")
    valid = validation.where(F.col("valid")).select(FILE)
    fps = lookup_join(recs, valid, [FILE], "left_semi")
    return validation, fps


def record_fingerprints(spark: SparkSession, source: str) -> DataFrame:
    """Fingerprint of each record of every valid line-up file."""
    _, fps = _valid_fingerprints(spark, source)
    return fps.select(FILE, "slug", "fingerprint")


def catalog_changed_records(spark: SparkSession, source: str, force: bool = False) -> DataFrame:
    """Per accepted run, records new or changed against the previous accepted run."""
    validation, fps = _valid_fingerprints(spark, source)
    return C.changes_per_run(fps, C.accepted_runs(validation), force)


def removed_slugs(spark: SparkSession, source: str) -> DataFrame:
    """Per accepted run, slugs of the previous run that this file no longer has."""
    validation, fps = _valid_fingerprints(spark, source)
    return C.removed_per_run(fps, C.accepted_runs(validation))


def catalog_sync_runs(spark: SparkSession, source: str, force: bool = False) -> DataFrame:
    """One summary row per line-up file of a replay of all files in order."""
    validation, fps = _valid_fingerprints(spark, source)
    initial = scan_collection(spark, source)
    return C.runs_summary(validation, fps, initial, force).select(
        FILE, "valid", "total", "changed", "removed", "inserted", "updated", "deleted", "noop")


def _one_file(spark, source, snapshot_at):
    rows, settings = _lineup(spark, source, snapshot_at)
    recs = R.build_catalog_records(rows, settings)
    valid = R.validate_snapshots(rows, recs).agg(F.bool_and("valid")).first()[0]
    return recs, bool(valid)


def catalog_upsert_plan(spark: SparkSession, source: str,
                        snapshot_at: dt.datetime = LATEST_LINEUP) -> DataFrame:
    """Per record of one file: update an existing item, or insert."""
    recs, valid = _one_file(spark, source, snapshot_at)
    if not valid:
        recs = recs.limit(0)
    items = scan_collection(spark, source)
    return C.plan_upserts(recs.select("slug"), items).select("slug", "action", "item_id")


def catalog_stale_items(spark: SparkSession, source: str,
                        snapshot_at: dt.datetime = LATEST_LINEUP) -> DataFrame:
    """Items a sync of one file would delete, hand-made items included."""
    recs, valid = _one_file(spark, source, snapshot_at)
    items = scan_collection(spark, source)
    if not valid:
        return items.select("item_id", "slug").limit(0)
    return C.find_stale_rows(items, recs).select("item_id", "slug")


def catalog_apply_snapshot(spark: SparkSession, source: str,
                           snapshot_at: dt.datetime = LATEST_LINEUP) -> DataFrame:
    """The collection after one forced sync of one file onto the collection as found."""
    recs, valid = _one_file(spark, source, snapshot_at)
    items = scan_collection(spark, source)
    if not valid:
        return items
    evolved = C.evolve_schema(items, R.RECORD_FIELDS, C.RETIRED_FIELDS)
    spec = catalog_spec()
    merged = C.merge_records(evolved, recs, recs, spec.names, spec.keeps_old,
                             F.lit(snapshot_at).cast("timestamp"))
    return merged.select(*COLLECTION_COLUMNS)


def catalog_write_entries(spark: SparkSession, source: str, snapshot_at: dt.datetime = LATEST_LINEUP,
                          case_ids: dict[str, str] = STATUS_CASE_IDS) -> DataFrame:
    """The typed field entries that a forced sync of one file sends to the hosted collection."""
    recs, valid = _one_file(spark, source, snapshot_at)
    return R.write_entries(recs if valid else recs.limit(0), case_ids)


def lineup_field_drift(spark: SparkSession, source: str) -> DataFrame:
    """Fields of the hosted catalog that no sync would repair, as the saved fingerprints are unchanged.

    They were edited by hand after the last sync, or kept an older value because
    the record has none.
    """
    root = work_dir(spark, "catalog")
    sync_catalog(spark, source, f"{root}/collection", f"{root}/state")
    synced = SyncState(spark, f"{root}/state", SCHEMA_VERSION).saved_at()
    collection = VersionedTable(spark, f"{root}/collection").read()
    if synced is None or collection is None:
        return spark.createDataFrame([], "slug string, field string, stored string, recorded string")
    return C.field_drift(collection, all_records(spark, source, synced), scan_table(spark, source, "catalog_edits"), R.FIELD_NAMES)


def sync_catalog(spark: SparkSession, source: str, collection_root: str, state_root: str,
                 force: bool = False, publish: bool = True) -> list[dict]:
    """Replay every line-up file in order into the collection at ``collection_root``.

    Records of all files are built once and written to the shared work
    folder, so each run reads only its own file's slice.
    """
    rows, settings = _lineup(spark, source)
    recs = R.fingerprint_rows(R.build_catalog_records(rows, settings))
    staged = work_dir(spark, "catalog-records")
    recs.write.partitionBy(FILE).parquet(staged)
    recs = spark.read.parquet(staged)
    validation = R.validate_snapshots(rows, recs)
    initial = scan_collection(spark, source)
    return replay(spark, recs, validation, collection_root, state_root, initial,
                  catalog_spec(), force, publish)


def catalog_sync(spark: SparkSession, source: str, force: bool = False) -> DataFrame:
    """The catalog collection after syncing every line-up file in order."""
    root = work_dir(spark, "catalog")
    sync_catalog(spark, source, f"{root}/collection", f"{root}/state", force)
    current = VersionedTable(spark, f"{root}/collection").read()
    return (current if current is not None else scan_collection(spark, source)) \
        .select(*COLLECTION_COLUMNS)


def sync_state(spark: SparkSession, source: str) -> DataFrame:
    """The sync state saved after every line-up file has been synced."""
    root = work_dir(spark, "catalog")
    sync_catalog(spark, source, f"{root}/collection", f"{root}/state")
    return SyncState(spark, f"{root}/state", SCHEMA_VERSION).load()


def lineup_snapshot_changes(spark: SparkSession, source: str) -> DataFrame:
    """Added, removed and changed slugs of each accepted file against the previous one."""
    validation, fps = _valid_fingerprints(spark, source)
    runs = C.accepted_runs(validation)
    cur = lookup_join(fps, runs.select(FILE, "prev_snapshot_at"), [FILE])
    prev = fps.select(F.col(FILE).alias("prev_snapshot_at"), "slug",
                      *[F.col(f).alias(f"_p_{f}") for f in R.FIELD_NAMES],
                      F.lit(True).alias("_had"))
    both = cur.join(prev, ["prev_snapshot_at", "slug"], "left")
    diff = F.array_sort(F.filter(F.array(*[
        F.when(~F.col(f).eqNullSafe(F.col(f"_p_{f}")), F.lit(f)) for f in R.FIELD_NAMES]),
        lambda x: x.isNotNull()))
    empty = F.array().cast("array<string>")
    changed = both.select(
        FILE, "slug",
        F.when(F.col("_had").isNull(), "added").otherwise("changed").alias("change"),
        F.when(F.col("_had").isNull(), empty).otherwise(diff).alias("fields")) \
        .where((F.col("change") == "added") | (F.size("fields") > 0))
    removed = C.removed_per_run(fps, runs).select(
        FILE, "slug", F.lit("removed").alias("change"), empty.alias("fields"))
    return changed.unionByName(removed)


def lineup_audience_match(spark: SparkSession, source: str) -> DataFrame:
    """Records of the latest accepted file with the audience of the title they name."""
    from tvpulse.plans.audience import title_bands
    validation, fps = _valid_fingerprints(spark, source)
    latest = validation.where(F.col("valid")).agg(F.max(FILE).alias(FILE))
    recs = lookup_join(fps, latest, [FILE], "left_semi")
    bands = title_bands(spark, source).withColumnRenamed("title", "_title")
    keyed = recs.withColumn("_title", utrim(F.col("title")))
    return lookup_join(keyed, bands, ["_title"], "left").select(
        "slug", "title", "status", "total_uv", "band", "reach")


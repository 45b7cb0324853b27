"""Catalog sync on arrival of line-up snapshots.

A snapshot lands in parts and in any order: its lines, its settings, and a
manifest that says how many of both there are.  Arrived parts are appended to an
inbox.  Each trigger applies the newest snapshot that is complete there and later
than the last applied one, through the same sync run as the batch job; older
pending ones are superseded, as every snapshot is a full line-up.

The sync state records the last applied snapshot, so a restart re-applies
nothing.  A trigger that is retried may append its parts again: rows of one
snapshot with equal line numbers are copies.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tvpulse.operators import records as R
from tvpulse.plans.catalog import catalog_spec
from tvpulse.plans.sync import sync_run
from tvpulse.session import materialize
from tvpulse.sources.tables import SCHEMAS
from tvpulse.sources.versioned import SyncState, VersionedTable

MANIFEST_SCHEMA = T.StructType([T.StructField(R.FILE, T.TimestampType()), T.StructField("lines", T.LongType()),
                                T.StructField("settings", T.LongType())])
LINES, SETTINGS, MANIFEST = "lines", "settings", "manifest"


def arrivals(lines: DataFrame, settings: DataFrame, manifests: DataFrame) -> DataFrame:
    """The three streams as one, with ``part`` telling what a row belongs to."""
    mark = lambda df, part: df.withColumn("part", F.lit(part))
    return (mark(lines, LINES).unionByName(mark(settings, SETTINGS), allowMissingColumns=True)
            .unionByName(mark(manifests, MANIFEST), allowMissingColumns=True))


def complete_snapshots(inbox: DataFrame) -> DataFrame:
    """Snapshots whose manifest has arrived together with all lines and settings it counts."""
    arrived = lambda part: F.count_distinct(F.when(F.col("part") == part, F.col("line_no")))
    counts = inbox.groupBy(R.FILE).agg(F.max("lines").alias("lines"), F.max("settings").alias("settings"),
                                       arrived(LINES).alias("_lines"), arrived(SETTINGS).alias("_settings"))
    return counts.where("lines = _lines and settings = _settings").select(R.FILE)


def apply_newest(spark: SparkSession, initial: DataFrame, inbox_path: str, collection_root: str, state_root: str,
                 force: bool = False):
    """A foreachBatch function that syncs the newest complete snapshot not yet applied."""
    spec = catalog_spec()
    state = SyncState(spark, state_root, spec.schema_version)
    rejected = []

    def run(batch: DataFrame, epoch: int) -> None:
        batch.write.mode("append").parquet(inbox_path)
        inbox = spark.read.schema(batch.schema).parquet(inbox_path)
        done = max([t for t in (state.saved_at(), *rejected[-1:]) if t is not None], default=None)
        if done is not None:
            inbox = inbox.where(F.col(R.FILE) > F.lit(done))
        newest = complete_snapshots(inbox).agg(F.max(R.FILE)).first()[0]
        if newest is None:
            return
        snapshot = inbox.where(F.col(R.FILE) == F.lit(newest)).dropDuplicates([R.FILE, "part", "line_no"])
        rows, settings = (snapshot.where(F.col("part") == part).select(SCHEMAS[table].names)
                          for part, table in ((LINES, "lineup_rows"), (SETTINGS, "lineup_settings")))
        recs = materialize(R.fingerprint_rows(R.build_catalog_records(rows, settings)), "arrived-records")
        valid = bool(R.validate_snapshots(rows, recs).agg(F.bool_and("valid")).first()[0])
        sync_run(spark, recs, valid, newest, VersionedTable(spark, collection_root), state, initial, spec, force)
        if not valid:
            rejected.append(newest)

    return run


def start_catalog_sync(lines: DataFrame, settings: DataFrame, manifests: DataFrame, initial: DataFrame,
                       root: str, trigger: dict | None = None):
    """Start the on-arrival sync; returns the StreamingQuery.

    Inbox, collection, sync state and checkpoint lie in folders under ``root``.
    """
    spark = lines.sparkSession
    return (arrivals(lines, settings, manifests).writeStream
            .option("checkpointLocation", f"{root}/checkpoint")
            .foreachBatch(apply_newest(spark, initial, f"{root}/inbox", f"{root}/collection", f"{root}/state"))
            .trigger(**(trigger or {"availableNow": True})).start())

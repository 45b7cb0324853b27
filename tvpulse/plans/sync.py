"""The sync job shared by the catalog and the ranking collections.

One run takes the records of one source file: validate, diff against the
saved state, stop early when nothing changed, evolve the field list,
upsert and delete, write the next collection version, save the state last.
Only counts reach the driver.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable, Sequence
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tvpulse.operators import changes as C
from tvpulse.session import cut_lineage, materialize
from tvpulse.sources.batches import ATTEMPTS, RETRY_WAIT_SECONDS, Sink, arrived, deliver
from tvpulse.sources.versioned import SyncState, VersionedTable

FILE = "snapshot_at"


@dataclass
class SyncSpec:
    """What a collection holds and how a write treats nulls."""
    fields: Sequence[tuple[str, str]]
    schema_version: str
    keeps_old: Callable[[str, Column], Column]
    retired: Sequence[str] = ()
    batch_size: int = 200
    sink: Sink | None = None
    attempts: int = ATTEMPTS
    retry_wait: float = RETRY_WAIT_SECONDS
    outbox: list[tuple[dt.datetime, DataFrame]] = field(default_factory=list)

    @property
    def names(self) -> list[str]:
        return [n for n, _ in self.fields]


def sync_run(spark: SparkSession, records: DataFrame, valid: bool, stamp: dt.datetime,
             collection: VersionedTable, state: SyncState, initial: DataFrame,
             spec: SyncSpec, force: bool = False, publish: bool = True) -> dict:
    """Apply one file's records (``slug``, fields, ``fingerprint``); return its summary.

    An invalid file fails before anything is read or written.  With
    ``publish`` off nothing at all is written.  The collection version is
    written before the state, so a failure in between leaves a state that
    is older than the collection and the next run re-sends those changes.

    With a sink, the changed records go to the hosted collection first, in the
    order of their lines, then its stale items by slug.  If a batch fails for
    good, the run fails: it sends nothing more and saves no state, while what
    arrived stays in the collection, so the next run sends the rest.  Every run's
    delivery log is added to ``spec.outbox``.
    """
    total = records.count()
    if not valid:
        return dict(snapshot_at=stamp, **C.sync_summary(total, 0, 0, 0, 0, 0, False),
                    published=False)
    prev = state.load()
    same_version = state.version_matches()
    changed = cut_lineage(C.detect_changes(records, prev, force))
    removed = C.removed_keys(prev, records)
    n_changed, n_removed = changed.count(), removed.count()
    if not force and n_changed == 0 and n_removed == 0 and same_version:
        if publish:
            state.save(records.select("slug", "fingerprint"), stamp)
        return dict(snapshot_at=stamp, **C.sync_summary(total, 0, 0, 0, 0, 0, True),
                    published=False)
    target = collection.read()
    if target is None:
        target = initial
    evolved = C.evolve_schema(target, spec.fields, spec.retired)
    plan = C.plan_upserts(changed.select("slug"), evolved).agg(
        F.count_if(F.col("action") == "insert").alias("i"),
        F.count_if(F.col("action") == "update").alias("u")).first()
    stale = C.find_stale_rows(evolved, records)
    n_deleted = stale.count()
    summary = dict(snapshot_at=stamp, **C.sync_summary(
        total, n_changed, n_removed, plan["i"] or 0, plan["u"] or 0, n_deleted, True))
    if not publish:
        return dict(summary, published=False)
    kept, complete = records, True
    if spec.sink is not None:
        log, complete = _send(changed, stale, spec)
        spec.outbox.append((stamp, log))
        received = materialize(arrived(log), "received").select("kind", "slug")
        changed = changed.join(received.where("kind = 'upsert'"), "slug", "left_semi")
        kept = evolved.select("slug").join(received.where("kind = 'delete'"), "slug", "left_anti")
    collection.write(C.merge_records(evolved, kept, changed, spec.names, spec.keeps_old,
                                     F.lit(stamp).cast("timestamp")))
    if complete:
        state.save(records.select("slug", "fingerprint"), stamp)
    return dict(summary, published=complete)


def _send(changed: DataFrame, stale: DataFrame, spec: SyncSpec) -> tuple[DataFrame, bool]:
    """Deliver a run's writes; the log of what was sent, and whether all of it was acknowledged."""
    options = dict(size=spec.batch_size, attempts=spec.attempts, wait=spec.retry_wait)
    log, complete = deliver(changed.select("line_no", "slug", *spec.names), "upsert", spec.sink, "line_no", **options)
    if complete:
        deletes, complete = deliver(stale.select("slug"), "delete", spec.sink, "slug", **options)
        log = log.unionByName(deletes)
    return log, complete


def replay(spark: SparkSession, records: DataFrame, validation: DataFrame,
           collection_root: str, state_root: str, initial: DataFrame, spec: SyncSpec,
           force: bool = False, publish: bool = True,
           sink_of: Callable[[dt.datetime], Sink] | None = None) -> list[dict]:
    """Run ``sync_run`` for each file in ``snapshot_at`` order, each with its own sink if ``sink_of`` names one.

    Files at or before the state's last save are skipped, so a restarted
    replay resumes where the last run that saved left off.  The driver
    holds only one small row per file.
    """
    collection = VersionedTable(spark, collection_root)
    state = SyncState(spark, state_root, spec.schema_version)
    last = state.saved_at()
    log = []
    for row in validation.select(FILE, "valid").orderBy(FILE).collect():
        stamp = row[FILE]
        if last is not None and stamp <= last:
            continue
        recs = records.where(F.col(FILE) == F.lit(stamp))
        if sink_of:
            spec.sink = sink_of(stamp)
        log.append(sync_run(spark, recs, bool(row["valid"]), stamp, collection, state,
                            initial, spec, force, publish))
    return log

"""Change detection and merging for keyed collections.

A collection is a table of items ``(item_id, slug, fields...)``.  A sync
compares this run's records with the fingerprints saved by the last run,
upserts what changed, deletes items whose slug the source no longer has,
and evolves the field list.  There is no MERGE on plain Parquet, so the
next collection is computed as a DataFrame and written as a new version.

The ``*_per_run`` functions answer the same questions for a whole history
of source files at once: the state before a run is the records of the
previous accepted run, so every run is joined to its predecessor instead
of being replayed.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tvpulse.operators.joins import lookup_join
from tvpulse.operators.ordering import positions
from tvpulse.operators.records import field_cells

FILE = "snapshot_at"
RETIRED_FIELDS = ("top20_rank", "brand_fit", "audience_female_pct")


def detect_changes(records: DataFrame, state: DataFrame, force: bool = False) -> DataFrame:
    """Records that are new or whose fingerprint differs from ``state``.

    Adds ``change``: 'new' or 'changed' (or 'forced' for an unchanged
    record of a forced run).
    """
    prev = state.select("slug", F.col("fingerprint").alias("_prev"))
    j = records.join(prev, "slug", "left")
    change = (F.when(F.col("_prev").isNull(), "new")
              .when(F.col("_prev") != F.col("fingerprint"), "changed"))
    if force:
        change = change.otherwise("forced")
    return j.withColumn("change", change).where(F.col("change").isNotNull()).drop("_prev")


def removed_keys(state: DataFrame, records: DataFrame) -> DataFrame:
    """Slugs of the last state that this run's records no longer have."""
    return state.select("slug").join(records.select("slug"), "slug", "left_anti").distinct()


def plan_upserts(changed: DataFrame, target: DataFrame) -> DataFrame:
    """``action`` update (with the item's id) or insert (null id) per changed record."""
    ids = target.select("slug", "item_id")
    return (changed.join(ids, "slug", "left")
            .withColumn("action", F.when(F.col("item_id").isNull(), "insert").otherwise("update")))


def find_stale_rows(target: DataFrame, records: DataFrame) -> DataFrame:
    """Items whose slug is not among the records, hand-made items included."""
    return target.join(records.select("slug"), "slug", "left_anti")


def evolve_schema(target: DataFrame, fields: Sequence[tuple[str, str]],
                  retired: Sequence[str] = RETIRED_FIELDS) -> DataFrame:
    """Drop retired fields and add missing ones as typed nulls; never retype."""
    out = target.drop(*[r for r in retired if r in target.columns])
    missing = [(n, t) for n, t in fields if n not in out.columns]
    if missing:
        out = out.withColumns({n: F.lit(None).cast(t) for n, t in missing})
    return out


def new_item_id(slug: Column, stamp: Column) -> Column:
    """Deterministic 16-hex id of an inserted item, so a retried write agrees."""
    return F.substring(F.sha1(F.concat_ws("|", slug, stamp.cast("string"))), 1, 16)


def keep_if_null(field: str, keep_fields: Sequence[str]) -> Callable[[Column], Column]:
    return (lambda v: v.isNull()) if field in keep_fields else (lambda v: F.lit(False))


def merge_records(target: DataFrame, records: DataFrame, changed: DataFrame,
                  fields: Sequence[str], keeps_old: Callable[[str, Column], Column],
                  stamp: Column) -> DataFrame:
    """The next collection: items of unknown slugs removed, changed records
    written over their item or inserted.

    ``keeps_old(field, new_value)`` says when a written value leaves the
    item's previous value in place (a null poster, say); such a value is
    left out of an insert as well, so the new item holds null.  Values are cast
    to the collection's existing column types.
    """
    types = dict(target.dtypes)
    live = target.join(records.select("slug").distinct(), "slug", "left_semi")
    new = changed.select("slug", *[F.col(f).alias(f"_n_{f}") for f in fields]) \
        .withColumn("_hit", F.lit(True))
    upd = live.join(new, "slug", "left")
    hit = F.col("_hit").isNotNull()
    cols = []
    for c in target.columns:
        if c in fields:
            v = F.col(f"_n_{c}")
            v = F.when(hit & ~keeps_old(c, v), v.cast(types[c])).otherwise(F.col(c))
            cols.append(v.alias(c))
        else:
            cols.append(F.col(c))
    updated = upd.select(*cols)
    inserts = changed.join(target.select("slug"), "slug", "left_anti")
    def insert_value(c: str) -> Column:
        if c == "item_id":
            return new_item_id(F.col("slug"), stamp)
        if c == "slug":
            return F.col(c).cast(types[c])
        if c in fields:
            v = F.col(c)
            return F.when(keeps_old(c, v), F.lit(None)).otherwise(v).cast(types[c])
        return F.lit(None).cast(types[c])

    inserted = inserts.select(*[insert_value(c).alias(c) for c in target.columns])
    return updated.unionByName(inserted)


def last_edits(edits: DataFrame, fields: Sequence[str]) -> DataFrame:
    """(slug, field, value) as the latest edit of each item's field left it; other fields are ignored."""
    return (edits.where(F.col("field").isin(*fields)).groupBy("slug", "field")
            .agg(F.max(F.struct("edit_no", "value")).alias("_last")).select("slug", "field", "_last.value"))


def field_drift(target: DataFrame, records: DataFrame, edits: DataFrame, fields: Sequence[str]) -> DataFrame:
    """Fields whose stored value, after the edits made by hand, isn't the record's.

    ``stored`` and ``recorded`` are compared as text; null and '' differ.
    """
    edited = last_edits(edits, fields).withColumnRenamed("value", "_edit").withColumn("_edited", F.lit(True))
    stored = field_cells(target, fields).join(edited, ["slug", "field"], "left").select(
        "slug", "field", F.when(F.col("_edited"), F.col("_edit")).otherwise(F.col("value")).alias("stored"))
    recorded = field_cells(records, fields).withColumnRenamed("value", "recorded")
    return stored.join(recorded, ["slug", "field"]).where(~F.col("stored").eqNullSafe(F.col("recorded")))


def sync_summary(total: int, changed: int, removed: int, inserted: int, updated: int,
                 deleted: int, valid: bool) -> dict:
    noop = bool(valid and changed == 0 and removed == 0)
    return dict(valid=valid, total=total, changed=changed, removed=removed,
                inserted=inserted, updated=updated, deleted=deleted, noop=noop)


def accepted_runs(validation: DataFrame) -> DataFrame:
    """Valid files in order with ``run_no`` and the previous accepted file."""
    runs = positions(validation.where(F.col("valid")).select(FILE), [F.col(FILE)], name="run_no")
    prev = runs.select((F.col("run_no") + 1).alias("run_no"), F.col(FILE).alias("prev_snapshot_at"))
    return runs.join(prev, "run_no", "left")


def changes_per_run(fingerprints: DataFrame, runs: DataFrame, force: bool = False) -> DataFrame:
    """(snapshot_at, slug, change) for every accepted run against its predecessor."""
    cur = lookup_join(fingerprints, runs.select(FILE, "prev_snapshot_at"), [FILE])
    prev = fingerprints.select(F.col(FILE).alias("prev_snapshot_at"), "slug",
                               F.col("fingerprint").alias("_prev"))
    j = cur.join(prev, ["prev_snapshot_at", "slug"], "left")
    change = (F.when(F.col("_prev").isNull(), "new")
              .when(F.col("_prev") != F.col("fingerprint"), "changed"))
    if force:
        change = change.otherwise("forced")
    return j.select(FILE, "slug", change.alias("change")).where(F.col("change").isNotNull())


def removed_per_run(fingerprints: DataFrame, runs: DataFrame) -> DataFrame:
    """(snapshot_at, slug) of slugs the previous accepted run had and this one lacks."""
    prev = lookup_join(fingerprints.select(F.col(FILE).alias("prev_snapshot_at"), "slug"),
                       runs.select(FILE, "prev_snapshot_at"), ["prev_snapshot_at"])
    return prev.join(fingerprints.select(FILE, "slug"), [FILE, "slug"], "left_anti") \
        .select(FILE, "slug")


def collection_before_runs(fingerprints: DataFrame, runs: DataFrame,
                           initial: DataFrame) -> DataFrame:
    """(snapshot_at, slug, items) of the collection just before each accepted run.

    After an accepted run the collection holds one item per record slug;
    before the first one it is the initial collection (which may repeat a
    slug, hence the item count).
    """
    init_items = initial.groupBy("slug").agg(F.count(F.lit(1)).alias("items")) \
        .withColumn("run_no", F.lit(1))
    from_initial = lookup_join(init_items, runs.select("run_no", FILE), ["run_no"])
    later = lookup_join(fingerprints.select(F.col(FILE).alias("prev_snapshot_at"), "slug"),
                        runs.where(F.col("prev_snapshot_at").isNotNull())
                        .select(FILE, "prev_snapshot_at"), ["prev_snapshot_at"]) \
        .select(FILE, "slug", F.lit(1).cast("long").alias("items"))
    return from_initial.select(FILE, "slug", "items").unionByName(later)


def runs_summary(validation: DataFrame, fingerprints: DataFrame, initial: DataFrame,
                 force: bool = False) -> DataFrame:
    """One summary row per file: counts of a replay of all files in order."""
    runs = accepted_runs(validation)
    changed = changes_per_run(fingerprints, runs, force)
    removed = removed_per_run(fingerprints, runs)
    before = collection_before_runs(fingerprints, runs, initial)
    ch = changed.join(before.select(FILE, "slug", F.lit(True).alias("_had")), [FILE, "slug"], "left") \
        .groupBy(FILE).agg(F.count(F.lit(1)).alias("changed"),
                           F.count_if(F.col("_had").isNull()).alias("inserted"),
                           F.count_if(F.col("_had").isNotNull()).alias("updated"))
    rm = removed.groupBy(FILE).agg(F.count(F.lit(1)).alias("removed"))
    dl = before.join(fingerprints.select(FILE, "slug"), [FILE, "slug"], "left_anti") \
        .groupBy(FILE).agg(F.sum("items").alias("deleted"))
    out = validation.select(FILE, "valid", F.col("kept").alias("total")) \
        .join(ch, FILE, "left").join(rm, FILE, "left").join(dl, FILE, "left")
    counts = ["changed", "removed", "inserted", "updated", "deleted"]
    out = out.select(FILE, "valid", F.col("total").cast("long"), *[
        F.when(F.col("valid"), F.coalesce(F.col(c), F.lit(0))).otherwise(F.lit(0)).cast("long").alias(c)
        for c in counts])
    return out.withColumn("noop", F.col("valid") & (F.col("changed") == 0) & (F.col("removed") == 0))

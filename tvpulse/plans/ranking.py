"""Ranking jobs: segment ranks from viewing, rank uploads, the ranking collection."""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tvpulse.operators import audience as A
from tvpulse.operators import changes as C
from tvpulse.operators import ranking as K
from tvpulse.operators.joins import lookup_join
from tvpulse.operators.ordering import positions
from tvpulse.operators.reach import plan_segments
from tvpulse.operators.records import fingerprint
from tvpulse.operators.views import WINDOW_DAYS
from tvpulse.plans.audience import REPORT_DATE, AudienceJob
from tvpulse.plans.sync import SyncSpec, replay, sync_run
from tvpulse.session import materialize, work_dir
from tvpulse.sources.batches import LOST, OK, Batch, Sink, arrived
from tvpulse.sources.tables import scan_table
from tvpulse.sources.versioned import SyncState, VersionedTable

FILE = K.FILE
DEFAULT_UPLOAD = dt.datetime(2026, 5, 29, 20, tzinfo=dt.timezone.utc)
SCHEMA_VERSION = "ranking-v2"
FIELDS = [n for n, _ in K.RANK_FIELDS]
COLLECTION_SCHEMA = T.StructType(
    [T.StructField("item_id", T.StringType()), T.StructField("slug", T.StringType())]
    + [T.StructField(n, T.IntegerType() if t == "int" else T.StringType()) for n, t in K.RANK_FIELDS])


def accept(kind: str, rows: list[dict]) -> None:
    """A collection in this process that acknowledges every batch."""


def recorded_collection(answers: list) -> Sink:
    """A collection that answers each attempt at a batch as recorded; without a record it acknowledges.

    ``answers`` are rows of one run.  'lost' means that the batch arrived but its
    answer did not; anything else but 'ok' that nothing arrived.
    """
    known = {(r.kind, r.batch, r.attempt): r.answer for r in answers}

    def send(kind: str, batch: Batch) -> None:
        answer = known.get((kind, batch.number, batch.attempt), OK)
        if answer == LOST:
            raise TimeoutError("no answer came")
        if answer != OK:
            raise ConnectionRefusedError(answer or "refused")

    return send


def ranking_spec(sink: Sink | None = None) -> SyncSpec:
    """Ranking writes leave out null and '' values, so such a field keeps the old value."""
    return SyncSpec(fields=K.RANK_FIELDS, schema_version=SCHEMA_VERSION,
                    keeps_old=lambda f, v: v.isNull() | (v.cast("string") == ""), sink=sink)


def _uploads(spark, source):
    return scan_table(spark, source, "rank_uploads")


def _records(spark, source):
    ranks = _uploads(spark, source)
    recs = K.build_ranking_records(ranks)
    return ranks, materialize(recs.withColumn("fingerprint", fingerprint(FIELDS)), "rank-records")


def _accepted(spark, source):
    """(validation per upload, records of valid uploads), each materialised once."""
    ranks, recs = _records(spark, source)
    validation = materialize(K.validate_uploads(ranks, recs), "rank-validation")
    valid = lookup_join(recs, validation.where(F.col("valid")).select(FILE), [FILE], "left_semi")
    return validation, valid


def segment_top_titles(spark: SparkSession, source: str, as_of: dt.date = REPORT_DATE,
                       n: int = K.TOP_N) -> DataFrame:
    """Top titles by unique viewers in each of the 21 segments."""
    job = AudienceJob(spark, source)
    demo = job.demo(job.cells(as_of))
    return K.segment_top_titles(demo, A.title_metadata(job.meta), job.names, n).drop("as_of")


def segment_leaderboard(spark: SparkSession, source: str, gender: str = "MF", age: str = "",
                        as_of: dt.date = REPORT_DATE) -> DataFrame:
    """One segment's ranking in rank order (all genders and ages by default)."""
    top = segment_top_titles(spark, source, as_of)
    return top.where((F.col("gender") == gender) & (F.col("age") == age)) \
        .select("rank", "title", "uv").orderBy("rank")


def segment_reach_trend(spark: SparkSession, source: str, as_of: dt.date = REPORT_DATE, n: int = K.TOP_N) -> DataFrame:
    """Daily unique viewers of every title in the 21 segment rankings over the analysis window.

    The viewers of each date are stored by user, so both counts read them where they are.
    """
    job = AudienceJob(spark, source)
    segments = A.segment_bits(F.col("gender"), F.col("age_group")).alias("segments")
    viewers = job.demo(job.cells(as_of)).select(*A.KEY, "user_no", "local_date", segments)
    daily = materialize(viewers, "segment-viewers", "user_no", job.tasks)
    top = materialize(K.segment_top_titles(daily, A.title_metadata(job.meta), job.names, n), "segment-ranking")
    return K.daily_reach(daily, top, job.names, as_of - dt.timedelta(days=WINDOW_DAYS), as_of)


def campaign_reach_plan(spark: SparkSession, source: str, as_of: dt.date = REPORT_DATE, picks: int = 10) -> DataFrame:
    """Per segment, the titles to book one after another to reach the most distinct viewers."""
    job = AudienceJob(spark, source)
    viewers = K.segment_audience(job.demo(job.cells(as_of)))
    return job.named(plan_segments(viewers, K.SEGMENTS, picks)).select(
        "gender", "age", "step", "title", "uv", "added", "reach", "share")


def ranking_records(spark: SparkSession, source: str,
                    snapshot_at: dt.datetime = DEFAULT_UPLOAD) -> DataFrame:
    """Keyed records of one rank upload: slot slug, labels, integer rank, genre."""
    ranks = _uploads(spark, source).where(F.col(FILE) == F.lit(snapshot_at).cast("timestamp"))
    return K.build_ranking_records(ranks).drop(FILE)


def rank_upload_validation(spark: SparkSession, source: str) -> DataFrame:
    """Per rank upload, whether it may be synced and why not."""
    ranks, recs = _records(spark, source)
    return K.validate_uploads(ranks, recs)


def rank_segment_count(spark: SparkSession, source: str) -> DataFrame:
    """Distinct gender x age segments and rows of each rank upload."""
    return K.count_segments(_uploads(spark, source))


def ranking_enum_violations(spark: SparkSession, source: str) -> DataFrame:
    """Ranking records whose gender or age label is not an option case."""
    _, recs = _records(spark, source)
    return K.label_violations(recs)


def ranking_sync_runs(spark: SparkSession, source: str, force: bool = False) -> DataFrame:
    """One summary row per rank upload of a replay from an empty collection."""
    validation, valid = _accepted(spark, source)
    empty = spark.createDataFrame([], COLLECTION_SCHEMA)
    return C.runs_summary(validation, valid, empty, force).select(
        FILE, "valid", "total", "changed", "removed", "inserted", "updated", "deleted", "noop")


def ranking_write_batches(spark: SparkSession, source: str, size: int = 200) -> DataFrame:
    """The batches that the ranking runs send to a collection which acknowledges them all."""
    return _deliveries(spark, source, lambda stamp: accept, size).drop("attempts")


def ranking_outbox(spark: SparkSession, source: str) -> DataFrame:
    """What arrived of each ranking run at a collection with recorded outages, and how often it was sent.

    ``sink_answers`` holds the collection's answers; it is a fixed log of a few dozen rows.
    """
    answers = scan_table(spark, source, "sink_answers").collect()
    return _deliveries(spark, source, lambda stamp: recorded_collection([r for r in answers if r[FILE] == stamp]))


def _deliveries(spark: SparkSession, source: str, sink_of: Callable[[dt.datetime], Sink], size: int = 200) -> DataFrame:
    """One row per run, kind and slug that arrived, replaying all uploads onto an empty collection."""
    root = work_dir(spark, "ranking-outbox")
    spec = ranking_spec()
    spec.batch_size = size
    sync_ranking(spark, source, f"{root}/collection", f"{root}/state", spec=spec, sink_of=sink_of)
    empty = spark.createDataFrame([], "snapshot_at timestamp, kind string, slug string, batch int, attempts int")
    runs = [arrived(log).select(F.lit(stamp).cast("timestamp").alias(FILE), "kind", "slug", "batch",
                                F.size("outcomes").alias("attempts")) for stamp, log in spec.outbox]
    return reduce(DataFrame.unionByName, runs, empty)


def ranking_changed_slots(spark: SparkSession, source: str) -> DataFrame:
    """Per accepted upload, slots new or different from the previous accepted upload."""
    validation, valid = _accepted(spark, source)
    runs = C.accepted_runs(validation)
    changed = C.changes_per_run(valid, runs)
    cur = lookup_join(valid.select(FILE, "slug", F.col("title").alias("new_title")),
                      runs.select(FILE, "prev_snapshot_at"), [FILE])
    prev = valid.select(F.col(FILE).alias("prev_snapshot_at"), "slug",
                        F.col("title").alias("old_title"))
    titled = cur.join(prev, ["prev_snapshot_at", "slug"], "left")
    return changed.join(titled, [FILE, "slug"]).select(FILE, "slug", "old_title", "new_title")


def title_rank_movement(spark: SparkSession, source: str) -> DataFrame:
    """How each title moved within each segment between accepted uploads."""
    validation, valid = _accepted(spark, source)
    return K.rank_movement(valid, C.accepted_runs(validation))


def sync_ranking(spark: SparkSession, source: str, collection_root: str, state_root: str,
                 force: bool = False, publish: bool = True, sink: Sink | None = None,
                 spec: SyncSpec | None = None, sink_of: Callable[[dt.datetime], Sink] | None = None) -> list[dict]:
    """Replay every rank upload in order into the ranking collection.

    ``sink`` receives the write batches; ``sink_of`` names another one for each run.
    """
    ranks, recs = _records(spark, source)
    staged = work_dir(spark, "ranking-records")
    recs.write.partitionBy(FILE).parquet(staged)
    recs = spark.read.parquet(staged)
    validation = K.validate_uploads(ranks, recs)
    empty = spark.createDataFrame([], COLLECTION_SCHEMA)
    return replay(spark, recs, validation, collection_root, state_root, empty,
                  spec or ranking_spec(sink), force, publish, sink_of)


def ranking_sync(spark: SparkSession, source: str, force: bool = False) -> DataFrame:
    """The ranking collection after syncing every rank upload in order, sent in batches."""
    root = work_dir(spark, "ranking")
    sync_ranking(spark, source, f"{root}/collection", f"{root}/state", force, sink=accept)
    current = VersionedTable(spark, f"{root}/collection").read()
    return current if current is not None else spark.createDataFrame([], COLLECTION_SCHEMA)


def ranking_from_views(spark: SparkSession, source: str, as_of: dt.date = REPORT_DATE) -> DataFrame:
    """The ranking collection built straight from viewing, synced onto an empty collection."""
    top = segment_top_titles(spark, source, as_of)
    stamp = dt.datetime.combine(as_of, dt.time(), dt.timezone.utc)
    numbered = positions(K.rank_file_rows(top), [F.col("gender"), F.col("age"), F.col("rank").cast("int")], name="line_no")
    ranks = materialize(numbered.withColumn(FILE, F.lit(stamp).cast("timestamp")), "rank-file")
    recs = materialize(K.build_ranking_records(ranks).withColumn("fingerprint", fingerprint(FIELDS)), "rank-records")
    valid = K.validate_uploads(ranks, recs).agg(F.bool_and("valid")).first()[0]
    root = work_dir(spark, "ranking")
    collection = VersionedTable(spark, f"{root}/collection")
    empty = spark.createDataFrame([], COLLECTION_SCHEMA)
    sync_run(spark, recs, bool(valid), stamp, collection, SyncState(spark, f"{root}/state", SCHEMA_VERSION), empty,
             ranking_spec(accept))
    current = collection.read()
    return (empty if current is None else current).select("slug", *FIELDS)

"""Ordered delivery of write batches: retries, lost answers, failed runs and their repair."""

import datetime as dt
import glob
import json
import os

from tvpulse.operators.records import fingerprint
from tvpulse.plans import ranking
from tvpulse.plans.sync import replay
from tvpulse.sources.batches import arrived, deliver
from tvpulse.sources.versioned import SyncState, VersionedTable

DAYS = [dt.datetime(2026, 5, d, 20, tzinfo=dt.timezone.utc) for d in (1, 2, 3)]


def answering(folder, answers):
    """A made-up collection: ``answers[kind, batch]`` lists its answers, then it accepts; what arrives goes to files."""
    def send(kind, batch):
        given = answers.get((kind, batch.number), [])
        answer = given[batch.attempt - 1] if batch.attempt <= len(given) else "ok"
        if answer == "refused":
            raise ConnectionRefusedError
        with open(os.path.join(folder, f"{kind}-{batch.number}-{batch.attempt}.json"), "w") as f:
            json.dump([r["slug"] for r in batch], f)
        if answer == "lost":
            raise TimeoutError
    return send


def received(folder):
    return {os.path.basename(f)[:-5]: json.load(open(f)) for f in glob.glob(os.path.join(folder, "*.json"))}


def test_batches_go_in_order_until_one_fails_for_good(spark, scratch):
    rows = spark.createDataFrame([(f"s{i:02d}", 100 - i, i if i % 2 else None) for i in range(10)], "slug string, line_no long, v int")
    answers = {("upsert", 1): ["lost", "refused"], ("upsert", 3): ["refused"] * 3}
    log, complete = deliver(rows.repartition(4), "upsert", answering(scratch, answers), "line_no", size=3, attempts=3, wait=0)
    assert not complete
    found = {r.slug: (r.batch, r.outcomes) for r in log.collect()}
    assert found == {**{f"s{i:02d}": (1, ["lost", "refused", "ok"]) for i in (9, 8, 7)},
                     **{f"s{i:02d}": (2, ["ok"]) for i in (6, 5, 4)}, **{f"s{i:02d}": (3, ["refused"] * 3) for i in (3, 2, 1)}}
    assert arrived(log).count() == 6
    assert received(scratch) == {"upsert-1-1": ["s09", "s08", "s07"], "upsert-1-3": ["s09", "s08", "s07"], "upsert-2-1": ["s06", "s05", "s04"]}


def test_nothing_to_send_is_complete(spark):
    log, complete = deliver(spark.createDataFrame([], "slug string"), "delete", ranking.accept, "slug")
    assert complete and log.count() == 0


def records(spark, files):
    """Made-up ranking records: ``files`` maps a day to the titles of its slots."""
    rows = [(day, i, f"mf-all-{i:02d}", title, "남녀 전체", "전체 연령", i, "g") for day, titles in files.items()
            for i, title in enumerate(titles, start=1) if title]
    return spark.createDataFrame(rows, "snapshot_at timestamp, line_no long, slug string, title string, gender string, "
                                 "age string, rank int, genre string").withColumn("fingerprint", fingerprint(ranking.FIELDS))


def test_a_failed_run_saves_no_state_and_the_next_one_repairs_the_rest(spark, scratch):
    files = records(spark, {DAYS[0]: ["a", "b", "c", "d", "e", "f"], DAYS[1]: ["a", "b", None, "x", "e"], DAYS[2]: ["a", "b", None, "x", "e"]})
    valid = spark.createDataFrame([(d, True) for d in DAYS], "snapshot_at timestamp, valid boolean")
    spec = ranking.ranking_spec()
    spec.batch_size, spec.attempts, spec.retry_wait = 2, 2, 0
    outages = {DAYS[0]: {("upsert", 2): ["lost"], ("upsert", 3): ["refused", "refused"]}}
    sinks = {}
    for day in DAYS:
        sinks[day] = os.path.join(scratch, f"{day:%d}")
        os.makedirs(sinks[day])
    log = replay(spark, files, valid, f"{scratch}/c", f"{scratch}/s", spark.createDataFrame([], ranking.COLLECTION_SCHEMA), spec,
                 sink_of=lambda day: answering(sinks[day.replace(tzinfo=day.tzinfo or dt.timezone.utc)], outages.get(day.replace(tzinfo=day.tzinfo or dt.timezone.utc), {})))
    assert [r["published"] for r in log] == [False, True, False] and log[2]["noop"]
    # The first run's state was not saved, so the second one sends all its records, and deletes what had arrived before.
    assert sorted(sum((v for k, v in received(sinks[DAYS[1]]).items() if k.startswith("upsert")), [])) == [f"mf-all-0{i}" for i in (1, 2, 4, 5)]
    assert received(sinks[DAYS[1]])["delete-1-1"] == ["mf-all-03"]
    assert received(sinks[DAYS[2]]) == {}
    collection = VersionedTable(spark, f"{scratch}/c").read()
    assert sorted((r.slug, r.title) for r in collection.collect()) == [(f"mf-all-0{i}", t) for i, t in ((1, "a"), (2, "b"), (4, "x"), (5, "e"))]
    assert SyncState(spark, f"{scratch}/s", ranking.SCHEMA_VERSION).load().count() == 4


def test_outbox_shows_what_arrived_and_how_often_it_was_sent(spark, scratch):
    lines = [(DAYS[0], i, "MF", "", str(i), f"t{i}", "g", None) for i in range(1, 4)] + [(DAYS[1], 1, "F", "10", "1", "t", "g", None)]
    spark.createDataFrame(lines, "snapshot_at timestamp, line_no long, gender string, age string, rank string, title string, "
                          "main_genre string, sub_genre string").drop("sub_genre").write.parquet(f"{scratch}/rank_uploads.parquet")
    answers = [(DAYS[0], "upsert", 1, 1, "lost"), (DAYS[1], "delete", 1, 1, None), (DAYS[1], "delete", 7, 1, "refused")]
    spark.createDataFrame(answers, "snapshot_at timestamp, kind string, batch long, attempt long, answer string") \
        .write.parquet(f"{scratch}/sink_answers.parquet")
    found = [(r.snapshot_at.day, r.kind, r.slug, r.batch, r.attempts) for r in ranking.ranking_outbox(spark, scratch).collect()]
    slots = [f"mf-all-0{i}" for i in (1, 2, 3)]
    assert sorted(found) == sorted([(1, "upsert", s, 1, 2) for s in slots] + [(2, "upsert", "f-10-01", 1, 1)]
                                   + [(2, "delete", s, 1, 2) for s in slots])
    sent = [(r.snapshot_at.day, r.kind, r.slug, r.batch) for r in ranking.ranking_write_batches(spark, scratch).collect()]
    assert sorted(sent) == sorted(f[:4] for f in found)

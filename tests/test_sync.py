"""Sync properties: no-op reruns, key equality, null policy, publish switch, state."""

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

from tvpulse.operators import changes as C
from tvpulse.operators import records as R
from tvpulse.plans import catalog
from tvpulse.plans.catalog import catalog_spec
from tvpulse.plans.sync import sync_run
from tvpulse.sources.tables import SCHEMAS
from tvpulse.sources.versioned import SyncState, VersionedTable

T1 = dt.datetime(2026, 5, 1, 20)
T2 = dt.datetime(2026, 5, 2, 20)
LINE_COLS = [f.name for f in SCHEMAS["lineup_rows"].fields]


def lineup(spark, stamp, lines):
    rows = []
    for i, d in enumerate(lines, start=1):
        row = {c: None for c in LINE_COLS}
        row.update(snapshot_at=stamp, line_no=i, status="onair", genre="g")
        row.update(d)
        rows.append(tuple(row[c] for c in LINE_COLS))
    return spark.createDataFrame(rows, SCHEMAS["lineup_rows"])


def settings(spark, stamp, value="2026-05-02"):
    return spark.createDataFrame([(stamp, 1, "updated_at", value)], SCHEMAS["lineup_settings"])


def items(spark):
    cols = [f.name for f in SCHEMAS["catalog_items"].fields]
    base = {c: None for c in cols}
    a = dict(base, item_id="id-a", slug="p1", title="Old", episodes=12, special_url="http://s",
             poster="https://image.cdn-a.example/P1.jpg", top20_rank=3)
    hand = dict(base, item_id="id-h", slug="hand-made", title="Hand")
    return spark.createDataFrame([tuple(r[c] for c in cols) for r in (a, hand)],
                                 SCHEMAS["catalog_items"])


def records(rows, sets):
    return R.fingerprint_rows(R.build_catalog_records(rows, sets)).cache()


def run(spark, rows, sets, root, initial, publish=True, force=False):
    recs = records(rows, sets)
    valid = R.validate_snapshots(rows, recs).agg(F.bool_and("valid")).first()[0]
    stamp = rows.agg(F.max("snapshot_at")).first()[0]
    return sync_run(spark, recs, bool(valid), stamp, VersionedTable(spark, f"{root}/c"),
                    SyncState(spark, f"{root}/s", "lineup-v3"), initial, catalog_spec(),
                    force=force, publish=publish)


def file1(spark):
    return lineup(spark, T1, [
        {"title": "Show One", "poster_url": "https://image.cdn-a.example/P1.jpg", "episodes": "회"},
        {"title": "Show Two", "poster_url": "https://other.example/P2.jpg", "episodes": "8"},
        {"title": " ", "poster_url": None},
        {"title": "New Title!", "poster_url": None},
    ])


def test_first_run_then_noop(spark, scratch):
    rows, sets = file1(spark), settings(spark, T1)
    first = run(spark, rows, sets, scratch, items(spark))
    assert (first["changed"], first["inserted"], first["updated"], first["deleted"]) == (3, 2, 1, 1)
    coll = VersionedTable(spark, f"{scratch}/c").read()
    assert sorted(r.slug for r in coll.collect()) == ["p1", "p2", "t-new-title"]
    assert "top20_rank" not in coll.columns and "platform" in coll.columns
    p1 = coll.where("slug = 'p1'").first()
    assert p1.item_id == "id-a" and p1.episodes == 12 and p1.special_url is None
    assert p1.title == "Show One"
    p2 = coll.where("slug = 'p2'").first()
    assert p2.poster is None and p2.episodes == 8
    versions = VersionedTable(spark, f"{scratch}/c").latest_version()
    second = run(spark, rows, sets, scratch, items(spark))
    assert second["noop"] and VersionedTable(spark, f"{scratch}/c").latest_version() == versions


def test_new_stamp_changes_every_record(spark, scratch):
    rows = file1(spark)
    run(spark, rows, settings(spark, T1), scratch, items(spark))
    rows2 = rows.withColumn("snapshot_at", F.lit(T2).cast("timestamp"))
    out = run(spark, rows2, settings(spark, T2, "2026-05-03"), scratch, items(spark))
    assert out["changed"] == 3 and out["updated"] == 3 and out["inserted"] == 0


def test_publish_off_writes_nothing(spark, scratch):
    out = run(spark, file1(spark), settings(spark, T1), scratch, items(spark), publish=False)
    assert out["changed"] == 3 and not out["published"]
    assert VersionedTable(spark, f"{scratch}/c").latest_version() is None
    assert VersionedTable(spark, f"{scratch}/s").latest_version() is None


def test_invalid_file_changes_nothing(spark, scratch):
    bad = lineup(spark, T1, [{"title": "A", "poster_url": "x/P1.jpg"},
                             {"title": "B", "poster_url": "y/P1.png"}])
    out = run(spark, bad, settings(spark, T1), scratch, items(spark))
    assert not out["valid"] and VersionedTable(spark, f"{scratch}/c").latest_version() is None
    blanks = lineup(spark, T1, [{"title": " "}, {"title": None}])
    assert not run(spark, blanks, settings(spark, T1), scratch, items(spark))["valid"]


def test_state_missing_other_version_and_corrupt(spark, scratch):
    state = SyncState(spark, f"{scratch}/s", "lineup-v3")
    assert state.load().count() == 0
    fps = spark.createDataFrame([("a", "f")], "slug string, fingerprint string")
    SyncState(spark, f"{scratch}/s", "lineup-v2").save(fps, T1)
    assert state.load().count() == 0 and not state.version_matches()
    VersionedTable(spark, f"{scratch}/bad").write(spark.createDataFrame([(1,)], "x int"))
    with pytest.raises(ValueError):
        SyncState(spark, f"{scratch}/bad", "lineup-v3").load()


def test_replay_agrees_with_set_based_runs_and_restarts(spark, data_dir, scratch):
    source = os.path.join(data_dir, "sf0.01")
    log = catalog.sync_catalog(spark, source, f"{scratch}/c", f"{scratch}/s")
    replayed = {r["snapshot_at"]: r for r in log}
    keys = ["valid", "total", "changed", "removed", "inserted", "updated", "deleted", "noop"]
    for row in catalog.catalog_sync_runs(spark, source).collect():
        got = replayed[row["snapshot_at"]]
        assert {k: got[k] for k in keys} == {k: row[k] for k in keys}
    final = VersionedTable(spark, f"{scratch}/c").read()
    state = SyncState(spark, f"{scratch}/s", "lineup-v3").load()
    assert sorted(r.slug for r in final.collect()) == sorted(r.slug for r in state.collect())
    again = catalog.sync_catalog(spark, source, f"{scratch}/c", f"{scratch}/s")
    assert again == []


def test_removed_keys_and_changes(spark):
    recs = spark.createDataFrame([("a", "1"), ("b", "2")], "slug string, fingerprint string")
    state = spark.createDataFrame([("a", "1"), ("b", "9"), ("c", "3")], "slug string, fingerprint string")
    assert {r.slug: r.change for r in C.detect_changes(recs, state).collect()} == {"b": "changed"}
    assert [r.slug for r in C.removed_keys(state, recs).collect()] == ["c"]
    assert len(C.detect_changes(recs, state, force=True).collect()) == 2


def _json_sink(folder):
    def send(kind, rows):
        import json
        import uuid
        with open(os.path.join(folder, f"{kind}-{uuid.uuid4().hex}.json"), "w") as f:
            json.dump([r["slug"] for r in rows], f)
    return send


def test_ranking_sync_sends_every_write_once_in_bounded_batches(spark, data_dir, scratch):
    import glob
    import json

    from tvpulse.plans import ranking

    source = os.path.join(data_dir, "sf0.01")
    outbox = os.path.join(scratch, "outbox")
    os.makedirs(outbox)
    log = ranking.sync_ranking(spark, source, f"{scratch}/c", f"{scratch}/s", sink=_json_sink(outbox))
    batches = {k: [json.load(open(f)) for f in glob.glob(os.path.join(outbox, f"{k}-*.json"))]
               for k in ("upsert", "delete")}
    assert all(len(b) <= 200 for bs in batches.values() for b in bs)
    assert sum(len(b) for b in batches["upsert"]) == sum(r["changed"] for r in log)
    assert sum(len(b) for b in batches["delete"]) == sum(r["deleted"] for r in log)
    final = VersionedTable(spark, f"{scratch}/c").read()
    last_valid = [r for r in log if r["valid"]][-1]
    assert final.count() == last_valid["total"]

"""Streams over folders in which made-up files land one after another."""

import datetime as dt
import os

from tests.test_sync import T1, T2, items, lineup, settings
from tvpulse.sources.tables import SCHEMAS
from tvpulse.sources.versioned import VersionedTable
from tvpulse.streaming import catalog, viewers


def land(df, folder):
    df.coalesce(1).write.mode("append").parquet(folder)


def test_only_complete_snapshots_are_applied(spark, scratch):
    folders = [os.path.join(scratch, n) for n in ("lines", "settings", "manifests")]
    schemas = [SCHEMAS["lineup_rows"], SCHEMAS["lineup_settings"], catalog.MANIFEST_SCHEMA]
    for folder, schema in zip(folders, schemas):
        land(spark.createDataFrame([], schema), folder)
    first = lineup(spark, T1, [{"title": "A"}, {"title": "B"}, {"title": "C"}])
    second = lineup(spark, T2, [{"title": "A"}, {"title": "D"}])
    manifest = lambda stamp, lines, keys: spark.createDataFrame([(stamp, lines, keys)], catalog.MANIFEST_SCHEMA)

    def sync():
        streams = [spark.readStream.schema(s).parquet(f) for f, s in zip(folders, schemas)]
        catalog.start_catalog_sync(*streams, items(spark), f"{scratch}/sync").awaitTermination()
        table = VersionedTable(spark, f"{scratch}/sync/collection")
        found = table.read()
        return table.latest_version(), found and sorted((r.slug, r.updated_at) for r in found.collect())

    land(first.where("line_no < 3"), folders[0])
    land(manifest(T1, 3, 1), folders[2])
    assert sync() == (None, None)
    land(first.where("line_no = 3"), folders[0])
    assert sync() == (None, None)
    land(settings(spark, T1, "one"), folders[1])
    assert sync() == (1, [("t-a", "one"), ("t-b", "one"), ("t-c", "one")])
    land(second, folders[0])
    assert sync()[0] == 1
    land(manifest(T2, 2, 0), folders[2])
    assert sync() == (2, [("t-a", ""), ("t-d", "")])
    # Nothing new, and an older snapshot that completes late, change nothing.
    old = T1 - dt.timedelta(days=1)
    land(lineup(spark, old, [{"title": "Z"}]), folders[0])
    land(manifest(old, 1, 0), folders[2])
    assert sync()[0] == 2


def test_daily_viewers_count_rows_up_to_seven_days_late(spark, scratch):
    meta = spark.createDataFrame([("M1", "MOVIE", None, "film", None, None, None)], SCHEMAS["content_meta"])
    redirects = spark.createDataFrame([], SCHEMAS["media_redirects"])
    row = lambda hour, user, dt: (hour, user, "MOVIE", "M1", None, {"01": 1}, dt)
    landings = [[row("2026-05-20-01", 1, "2026-05-10"), row("2026-05-10-01", 1, "2026-05-10")],
                [row("2026-05-10-02", 1, "2026-05-17"), row("2026-05-10-02", 2, "2026-05-17")],
                [row("2026-05-10-03", 3, "2026-05-18"), row("2026-05-20-02", 1, "2026-05-27"), row("2026-05-20-02", None, "2026-05-27")]]
    folder = os.path.join(scratch, "log")
    paths = (f"{scratch}/sink", f"{scratch}/checkpoint")
    for rows in landings:
        land(spark.createDataFrame(rows, SCHEMAS["watch_log"]), folder)
        stream = spark.readStream.schema(SCHEMAS["watch_log"]).parquet(folder)
        viewers.start_daily_viewers(stream, redirects, meta, dt.date(2026, 5, 31), *paths).awaitTermination()
        # A title that sorts first appears while the stream is stopped.
        meta = meta.union(spark.createDataFrame([("M0", "MOVIE", None, "a", None, None, None)], SCHEMAS["content_meta"]))
    found = {(r.title, r.local_date.day): (r.uv, r.views) for r in viewers.read_daily_viewers(spark, paths[0]).collect()}
    assert found == {("film", 10): (2, 3), ("film", 20): (1, 3)}

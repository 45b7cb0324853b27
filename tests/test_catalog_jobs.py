"""Catalog records from CSV files, write entries, drift of the hosted collection, evolved collections."""

import os

import pytest
from pyspark.sql import functions as F

from tests.test_sync import T1, T2, items, lineup, settings
from tvpulse.operators import changes as C
from tvpulse.operators import records as R
from tvpulse.operators.records import MissingColumnsError
from tvpulse.plans import catalog
from tvpulse.sources.csv_files import read_checked_csv


def put(folder, name, text):
    os.makedirs(folder, exist_ok=True)
    with open(os.path.join(folder, name), "w", encoding="utf-8", newline="") as f:
        f.write(text)


def test_each_csv_file_is_read_by_its_own_header(spark, scratch):
    # Made-up line-up files: the columns are in another order and number.
    put(f"{scratch}/l/snapshot_at=2026-05-01 20%3A00%3A00", "a.csv",
        '﻿\n  TITLE , Status,genre,poster_url,episodes\n"One, ""1""\r\nline", SOON ,g,https://image.cdn-a.example/P1.jpg,8\n\n Two ,,,,\n')
    put(f"{scratch}/l/snapshot_at=2026-05-02 20%3A00%3A00", "b.csv", '﻿poster_url,rating,genre,status,title\n,r,g,onair,Three\n')
    put(f"{scratch}/s/snapshot_at=2026-05-02 20%3A00%3A00", "b.csv", '﻿VALUE,KEY\n2026-05-03,updated_at\n')
    rows = {r.title: r for r in catalog.records_from_files(spark, f"{scratch}/l", f"{scratch}/s").collect()}
    assert set(rows) == {'One, "1"\r\nline', " Two ", "Three"}
    one, two, three = rows['One, "1"\r\nline'], rows[" Two "], rows["Three"]
    assert (one.slug, one.status, one.episodes, one.sort_order, one.updated_at, one.rating) == ("p1", "soon", 8, 1, "", "")
    assert (two.status, two.sort_order, two.poster) == ("onair", 2, None)
    assert (three.rating, three.updated_at, three.snapshot_at.day, three.episodes) == ("r", "2026-05-03", 2, None)
    assert {r.updated_at for r in catalog.records_from_files(spark, f"{scratch}/l", f"{scratch}/none").collect()} == {""}


def test_a_file_without_a_required_column_is_named(spark, scratch):
    put(f"{scratch}/l", "a.csv", "title,status,genre,poster_url\nA,,,\n")
    put(f"{scratch}/l", "b.csv", "title,status\nB,\n")
    with pytest.raises(MissingColumnsError, match="genre, poster_url in .*b.csv"):
        read_checked_csv(spark, f"{scratch}/l", R.REQUIRED_COLUMNS)


def test_values_beyond_the_header_are_an_error(spark, scratch):
    put(f"{scratch}/l", "a.csv", "title,status\nA,onair,stray\n")
    with pytest.raises(Exception, match="without a column name"):
        read_checked_csv(spark, f"{scratch}/l").collect()


def test_null_text_reads_as_empty_and_only_required_columns_are_needed(spark):
    rows = lineup(spark, T1, [{"title": "A", "genre": None}]).select("snapshot_at", "line_no", "status", "title", "genre", "poster_url")
    record = R.build_catalog_records(rows, settings(spark, T2)).first()
    assert [record[c] for c in ("genre", "sub_genres", "rating", "cast", "days", "synopsis", "updated_at")] == [""] * 7
    assert record.premiere is None and record.special_url is None


def test_write_entries(spark):
    rows = lineup(spark, T1, [{"title": "A", "status": "Soon", "episodes": "x", "premiere": "2026-09-01", "is_special": "Y"},
                              {"title": "B", "episodes": "12", "poster_url": "https://image.cdn-a.example/P2.jpg"}])
    recs = R.build_catalog_records(rows, settings(spark, T1))
    found = {(r.slug, r.field): (r.type, r.value) for r in R.write_entries(recs, {"onair": "id-1", "soon": "id-2"}).collect()}
    assert len(found) == 2 * 24 - 2 and ("t-a", "episodes") not in found and ("t-a", "poster") not in found
    assert found["t-a", "status"] == ("enum", "id-2") and found["p2", "status"] == ("enum", "id-1")
    assert found["t-a", "premiere"] == ("date", "2026-09-01") and found["p2", "premiere"] == ("date", None)
    assert found["t-a", "is_special"] == ("boolean", "true") and found["p2", "episodes"] == ("number", "12")
    assert found["t-a", "special_url"] == ("link", None) and found["p2", "poster"][0] == "image" and found["p2", "genre"] == ("string", "g")
    with pytest.raises(ValueError, match="'soon'"):
        R.write_entries(recs, {"onair": "id-1"})


def test_drift_shows_edits_and_kept_values(spark):
    rows = lineup(spark, T1, [{"title": "A", "poster_url": "https://other.example/P1.jpg"}, {"title": "B", "rating": None}])
    recs = R.build_catalog_records(rows, settings(spark, T1))
    stored = recs.withColumn("item_id", F.lit("i")).withColumn("poster", F.when(F.col("slug") == "p1", "old"))
    edits = spark.createDataFrame([
        (3, "p1", "title", "A"), (1, "p1", "title", "Z"), (2, "t-b", "rating", None), (4, "t-b", "genre", "h"), (5, "t-b", "days", ""),
        (6, "gone", "title", "x"), (7, "t-b", "Title", "x"), (8, "t-b", "brand_fit", "x"), (9, "t-b", "sort_order", "2")],
        "edit_no long, slug string, field string, value string")
    found = {tuple(r) for r in C.field_drift(stored, recs, edits, R.FIELD_NAMES).collect()}
    assert found == {("p1", "poster", "old", None), ("t-b", "rating", None, ""), ("t-b", "genre", "h", "g")}


def test_an_evolved_collection_can_be_evolved_again(spark, scratch):
    once = C.evolve_schema(items(spark), R.RECORD_FIELDS)
    once.write.parquet(f"{scratch}/catalog_items.parquet")
    again = catalog.catalog_schema_evolution(spark, scratch).collect()
    assert {(r.field, r.origin) for r in again} == {(c, "kept") for c in ["item_id", "slug", *R.FIELD_NAMES]}

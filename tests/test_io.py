"""Round trips of the report CSV and the keyed JSON document."""

import glob
import json
import os

import pytest
from pyspark.sql import functions as F

from tvpulse.operators.records import MissingColumnsError, encode_enums
from tvpulse.sources.csv_files import read_checked_csv

from tvpulse.sources.keyed_json import read_keyed_json, write_keyed_json
from tvpulse.sources.report_csv import export_report_csv, read_report_csv, single_csv_file
from tvpulse.sources.tables import scan_table


def test_report_csv_round_trip(spark, scratch):
    rows = [("Show, the \"best\"", 12.5, 3, "line one\nline two"),
            ("쇼", 0.0, 0, "a, b"), ("Plain", 100.0, 100, "")]
    df = spark.createDataFrame(rows, "title string, f10 double, reach int, cast_info string")
    path = os.path.join(scratch, "report")
    export_report_csv(df.orderBy(F.col("reach").desc()), path)
    text = open(single_csv_file(path), encoding="utf-8").read()
    assert text.startswith("title,f10,reach,cast_info\n")
    assert '"Show, the ""best"""' in text and '"line one\nline two"' in text
    back = [tuple(r) for r in read_report_csv(spark, path).orderBy("position").collect()]
    assert back == [(1, "Plain", "100.0", "100", ""), (2, "Show, the \"best\"", "12.5", "3",
                     "line one\nline two"), (3, "쇼", "0.0", "0", "a, b")]


def test_keyed_json_round_trip(spark, scratch):
    rows = [("배우 가", "https://x/1.jpg"), ("none", None), ("empty", ""), ('quote"d', "v")]
    df = spark.createDataFrame(rows, "key string, value string")
    path = os.path.join(scratch, "cache")
    write_keyed_json(df, path)
    files = [f for f in glob.glob(os.path.join(path, "part-*")) if os.path.getsize(f) > 0]
    assert len(files) == 1
    doc = json.load(open(files[0], encoding="utf-8"))
    assert doc == dict(rows)
    assert sorted(tuple(r) for r in read_keyed_json(spark, path).collect()) == sorted(rows)


def test_missing_json_reads_empty(spark, scratch):
    assert read_keyed_json(spark, os.path.join(scratch, "absent")).count() == 0


def test_read_checked_csv(spark, scratch):
    path = os.path.join(scratch, "lineup")
    os.makedirs(path)
    # made-up line-up file for the test: BOM, padded header, quoted comma and line break
    text = ('\ufeff Title ,STATUS,genre,poster_url\n'
            '"A, the show",onair,drama,\n'
            '\n'
            '"B\nsecond line", soon ,,x\n'
            ',,,\n'
            'C,,comedy,y\n')
    with open(os.path.join(path, "day1.csv"), "w", encoding="utf-8") as f:
        f.write(text)
    df = read_checked_csv(spark, path, ["title", "status", "genre", "poster_url"])
    rows = [(r.line_no, r.title, r.status, r.genre) for r in df.orderBy("line_no").collect()]
    assert rows == [(1, "A, the show", "onair", "drama"), (2, "B\nsecond line", " soon ", ""),
                    (3, "C", "", "comedy")]
    with pytest.raises(MissingColumnsError, match="episodes"):
        read_checked_csv(spark, path, ["title", "episodes"])


def test_encode_enums(spark):
    df = spark.createDataFrame([("onair",), ("SOON",), ("ended",)], "status string")
    enc, bad = encode_enums(df, "status", ["onair", "soon"], ignore_case=True, out="case_id")
    assert sorted((r.status, r.case_id) for r in enc.collect()) == [("SOON", 2), ("onair", 1)]
    assert [r.status for r in bad.collect()] == ["ended"]
    enc, bad = encode_enums(df, "status", ["onair", "soon"])
    assert sorted(r.status for r in bad.collect()) == ["SOON", "ended"]


def test_scan_names_a_missing_column(spark, scratch):
    spark.createDataFrame([("a",)], "key string").write.parquet(f"{scratch}/image_cache.parquet")
    with pytest.raises(ValueError, match="value"):
        scan_table(spark, scratch, "image_cache")
    assert scan_table(spark, scratch, "image_cache", ["key"]).count() == 1

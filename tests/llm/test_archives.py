"""WARC archives and their merged index, written and read back, on made-up captures."""

import base64
import glob
import gzip
import hashlib
import heapq
import os
import random

from tvpulse.llm import archives


def digest(text):
    return base64.b32encode(hashlib.sha1((text or "").encode()).digest()).decode()


def test_archives_return_every_capture_once(spark, scratch):
    big = "".join(random.Random(1).choices("abcdef <>\r\n", k=1 << 18)) * 70  # over 16 MB: its size has a fourth byte
    pages = [(1, "http://b.example/x", "same"), (2, "http://a.example/\r\nWARC-Type: x", "same"), (3, None, None), (4, "no url", ""),
             (5, "http://a.example/", "WARC/1.1\r\n\r\n\0\0"), (6, "http://a.example/ü", big), (7, "http://a.example/", "same"),
             (7, "http://a.example/", "same"), (None, "http://a.example/", "same"), (None, None, "漢字\r\n\r\n")]
    df = spark.createDataFrame([(*p, "x") for p in pages], "page_id long, url string, html string, key string").repartition(3)
    path = archives.write_archives(df, os.path.join(scratch, "warc"))
    runs = archives.sorted_runs(spark, path)
    found = archives.capture_index(runs).collect()
    first = {"same": "1", "": "3"}
    expected = []
    for i, _, html in pages:
        html = html or ""
        name = None if i is None else str(i)
        refers = first.get(html) if first.get(html, name) != name else None
        expected.append((name, len(html.encode()), digest(html), "revisit" if refers else "response", refers))
    rows = [(r.id, r.payload_bytes, r.payload_digest, r.record_type, r.refers_to) for r in found]
    assert sorted(rows, key=str) == sorted(expected, key=str)
    order = [(r.url_key, r.time, r.archive, r.offset) for r in found]
    assert order == sorted(order)
    for r in found:
        with open(r.archive.removeprefix("file:"), "rb") as archive:
            archive.seek(r.offset)
            record = gzip.decompress(archive.read(r.length))
        assert record.startswith(b"WARC/1.1\r\nWARC-Type: " + r.record_type.encode())


def test_archives_are_plain_gzip_files(spark, scratch):
    df = spark.createDataFrame([(i, f"http://h{i % 3}.example/", f"page {i}") for i in range(50)], "page_id long, url string, html string")
    path = archives.write_archives(df, os.path.join(scratch, "warc"))
    text = b"".join(gzip.open(f).read() for f in glob.glob(f"{path}/part-*"))
    assert text.count(b"WARC/1.1\r\n") == 50 and text.endswith(b"\r\n\r\n")


def test_short_payloads_are_stored_again(spark, scratch):
    df = spark.createDataFrame([(1, None, "ab"), (2, None, "ab"), (3, None, "abc"), (4, None, "abc")], "page_id long, url string, html string")
    runs = archives.sorted_runs(spark, archives.write_archives(df, os.path.join(scratch, "warc"), least_bytes=3))
    assert sorted((r.id, r.refers_to) for r in runs.collect()) == [("1", None), ("2", None), ("3", None), ("4", "3")]


def test_an_empty_table_gives_an_empty_index(spark, scratch):
    df = spark.createDataFrame([], "page_id long, url string, html string")
    path = archives.write_archives(df, os.path.join(scratch, "warc"))
    assert archives.capture_index(archives.sorted_runs(spark, path)).collect() == []


def test_merging_equals_sorting():
    picked = random.Random(4)
    for count in (0, 1, 2, 3, 7, 16):
        runs = [sorted((picked.choice("abc"), str(picked.randint(0, 9)), None, f"f{k}", i) for i in range(picked.randint(0, 30)))
                for k in range(count)]
        runs = [sorted(r, key=archives.order) for r in runs]
        assert list(archives.merge(runs)) == list(heapq.merge(*runs, key=archives.order))

"""Web captures as WARC archives, and one ordered index over all of them.

Spark's text writer stores the archives, so they can lie in any file system
that Spark reaches.  Every record is a gzip member of its own.  Members end in
a zero byte (the highest byte of their size; a record of 16 MB or more is
followed by an empty member), and that byte serves as the writer's line end.

Each archive yields a run of index entries, sorted by URL key and time.  The
runs are split at common bounds, and every range is merged by a loser tree, so
the index lists each URL's captures in order of time, over all archives.
"""

from __future__ import annotations

import base64
import gzip
import hashlib
import re
import zlib
from collections.abc import Iterator
from itertools import groupby
from operator import itemgetter
from urllib.parse import quote, unquote

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tvpulse.session import materialize

EMPTY_MEMBER = gzip.compress(b"", mtime=0)
UNNAMED = "urn:capture-without-id"
NO_TIME = "1970-01-01T00:00:00Z"
SAME_PAYLOAD = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
INDEX = pa.schema([
    ("url_key", pa.string()), ("time", pa.string()), ("id", pa.string()), ("archive", pa.string()),
    ("offset", pa.int64()), ("length", pa.int64()), ("url", pa.string()), ("record_type", pa.string()),
    ("refers_to", pa.string()), ("payload_digest", pa.string()), ("payload_bytes", pa.int64())])
INDEX_DDL = ", ".join(f"{f.name} {'long' if f.type == pa.int64() else 'string'}" for f in INDEX)
ROWS = 4096


def record_urn(key: str | None) -> str:
    return UNNAMED if key is None else "urn:capture:" + quote(key, safe="")


def record_key(urn: str | None) -> str | None:
    return None if urn is None or urn == UNNAMED else unquote(urn.removeprefix("urn:capture:"))


def make_record(key: str | None, url: str | None, time: str | None, payload: bytes, digest: bytes,
                refers: bool, refers_to: str | None) -> bytes:
    """One WARC record; a revisit keeps the HTTP header, with the payload's length, but no payload."""
    http = f"HTTP/1.1 200 OK\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
    block = http if refers else http + payload
    fields = [("WARC-Type", "revisit" if refers else "response"), ("WARC-Record-ID", f"<{record_urn(key)}>"),
              ("WARC-Date", time or NO_TIME)]
    if url is not None:
        fields.append(("WARC-Target-URI", re.sub(r"[\x00-\x20\x7f]", lambda c: f"%{ord(c[0]):02X}", url)))
    if refers:
        fields += [("WARC-Profile", SAME_PAYLOAD), ("WARC-Refers-To", f"<{record_urn(refers_to)}>")]
    fields += [("WARC-Payload-Digest", "sha1:" + base64.b32encode(digest).decode()),
               ("Content-Type", "application/http; msgtype=response"), ("Content-Length", str(len(block)))]
    head = "WARC/1.1\r\n" + "".join(f"{n}: {v}\r\n" for n, v in fields)
    return head.encode() + b"\r\n" + block + b"\r\n\r\n"


def member(record: bytes) -> bytes:
    """``record`` as gzip data that ends in a zero byte, without that byte."""
    packed = gzip.compress(record, 6, mtime=0)
    return (packed if packed[-1] == 0 else packed + EMPTY_MEMBER)[:-1]


def write_archives(captures: DataFrame, path: str, key: str = "page_id", url: str = "url", payload: str = "html",
                   time: str | None = None, least_bytes: int = 0) -> str:
    """Write one record per row of ``captures`` as gzipped WARC files under ``path``.

    Of the rows whose payloads are equal and at least ``least_bytes`` long, those
    with the smallest key are responses and the others revisits of them.  A null
    payload is empty; a null key is larger than any other.  Without the column
    ``time`` (a timestamp) the captures bear the date 1970-01-01.
    """
    stamp = F.date_format(time, "yyyy-MM-dd'T'HH:mm:ss'Z'") if time else F.lit(None).cast("string")
    rows = captures.select(
        F.col(key).alias("key"), F.col(url).alias("url"), stamp.alias("time"),
        F.coalesce(F.col(payload).cast("binary"), F.lit(b"")).alias("payload"))
    rows = rows.withColumn("digest", F.unhex(F.sha1("payload")))
    shared = (rows.where(F.length("payload") >= least_bytes).groupBy("digest")
              .agg(F.min("key").alias("first"), F.count(F.lit(1)).alias("n")).where("n > 1").drop("n"))
    refers = F.col("first").isNotNull() & ~F.col("key").eqNullSafe(F.col("first"))
    marked = rows.join(shared, "digest", "left").select(
        F.col("key").cast("string").alias("key"), "url", "time", "payload", "digest",
        refers.alias("refers"), F.col("first").cast("string").alias("first"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, batch.num_rows, 256):
                columns = [c.to_pylist() for c in batch.slice(start, 256).columns]
                yield pa.RecordBatch.from_arrays([pa.array([member(make_record(*r)) for r in zip(*columns)], pa.binary())],
                                                 ["member"])

    marked.mapInArrow(run, "member binary").select(F.col("member").cast("string")) \
        .write.option("lineSep", "\0").text(path)
    return path


def records(data: bytes) -> Iterator[tuple[int, int, dict[str, str], bytes]]:
    """Offset, length, header fields and block of each record of a gzipped WARC file."""
    view, at = memoryview(data), 0
    while at < len(view):
        unpack, pieces, used = zlib.decompressobj(31), [], at
        while not unpack.eof:
            if used >= len(view):
                raise ValueError(f"the archive ends inside the record at byte {at}")
            pieces.append(unpack.decompress(view[used:used + (1 << 16)]))
            used += 1 << 16
        end = min(used, len(view)) - len(unpack.unused_data)
        record = b"".join(pieces)
        if record:
            head, _, rest = record.partition(b"\r\n\r\n")
            fields = dict(line.split(": ", 1) for line in head.decode().split("\r\n")[1:])
            yield at, end - at, fields, rest[:int(fields["Content-Length"])]
        at = end


def url_key(url: str | None) -> str:
    """The URL with its host's labels reversed, so that captures of one site are neighbours."""
    host, slash, path = (url or "").partition("://")[2].partition("/")
    return ",".join(reversed(host.lower().split("."))) + ")" + slash + path if host else url or ""


def index_entry(archive: str, offset: int, length: int, fields: dict[str, str], block: bytes) -> tuple:
    """Index entry of a record; a response whose payload doesn't have its digest is an error."""
    http, _, payload = block.partition(b"\r\n\r\n")
    digest = fields["WARC-Payload-Digest"].removeprefix("sha1:")
    if fields["WARC-Type"] == "response" and base64.b32encode(hashlib.sha1(payload).digest()).decode() != digest:
        raise ValueError(f"damaged payload at byte {offset} of {archive}")
    name = lambda field: record_key(fields[field].strip("<>")) if field in fields else None
    url = fields.get("WARC-Target-URI")
    return (url_key(url), fields["WARC-Date"], name("WARC-Record-ID"), archive, offset, length, url,
            fields["WARC-Type"], name("WARC-Refers-To"), digest, int(http.rpartition(b": ")[2]))


def _batches(entries: Iterator[tuple]) -> Iterator[pa.RecordBatch]:
    rows = []
    for entry in entries:
        rows.append(entry)
        if len(rows) == ROWS:
            yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*rows), INDEX)], schema=INDEX)
            rows = []
    if rows:
        yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*rows), INDEX)], schema=INDEX)


def order(entry: tuple) -> tuple:
    """URL key and time, then place in the archives."""
    return entry[0], entry[1], entry[3], entry[4]


def sorted_runs(spark: SparkSession, path: str) -> DataFrame:
    """Index entries of all archives under ``path``; those of one archive are a sorted run."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for archive, content in zip(batch.column("path"), batch.column("content")):
                found = [index_entry(archive.as_py(), *r) for r in records(content.as_py())]
                yield from _batches(sorted(found, key=order))

    return spark.read.format("binaryFile").load(path).select("path", "content").mapInArrow(run, INDEX_DDL)


def merge(runs: list[list[tuple]]) -> Iterator[tuple]:
    """Entries of sorted runs in common order, by a tree whose inner nodes hold the loser of their match."""
    size = len(runs)
    streams = [iter(r) for r in runs]
    heads = [next(s, None) for s in streams]
    keys = [h and order(h) for h in heads]
    losers: list[int | None] = [None] * max(size, 1)

    def play(run: int) -> None:
        """Let the new head of ``run`` play up to the root; a first comer waits at its node."""
        node = (run + size) // 2
        while node:
            other = losers[node]
            if other is None:
                losers[node] = run
                return
            if keys[other] is not None and (keys[run] is None or keys[other] < keys[run]):
                losers[node], run = run, other
            node //= 2
        losers[0] = run

    for run in range(size):
        play(run)
    while size and heads[losers[0]] is not None:
        best = losers[0]
        yield heads[best]
        heads[best] = next(streams[best], None)
        keys[best] = heads[best] and order(heads[best])
        play(best)


def capture_index(runs: DataFrame) -> DataFrame:
    """The runs of all archives merged into one index, ordered by URL key and time.

    Ranges end between any two captures, also of one URL, so no URL is too
    frequent for a task.  Row order follows the partitions.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        entries = [e for b in batches for e in zip(*[c.to_pylist() for c in b.columns])]
        entries.sort(key=itemgetter(3))
        parts = [sorted(part, key=order) for _, part in groupby(entries, key=itemgetter(3))]
        yield from _batches(merge(parts))

    runs = materialize(runs, "index-runs")
    return runs.repartitionByRange("url_key", "time", "archive", "offset").mapInArrow(run, INDEX_DDL)

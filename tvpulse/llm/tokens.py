"""Byte-level BPE encoding of whole texts in overlapping chunks, and decoding.

The split pattern looks ahead but never back, so two scans of a text that
both start a piece at the same place agree from there on.  A long text is cut
into chunks that overlap; the chunks are spread over tasks, split into pieces
and encoded there, and neighbours are joined at the first piece that both of
them start inside the overlap.
"""

from __future__ import annotations

import base64
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import regex
import tiktoken
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
CHUNK = 1 << 15
OVERLAP = 1 << 10
CACHED = 1 << 18
# No piece of the split pattern goes on after such a character.
BREAK = regex.compile(r"\p{L}(?=\P{L})|\p{N}(?=\P{N})|\S(?=\s)")


def read_ranks(rank_file: str) -> dict[bytes, int]:
    """The merge ranks of a .tiktoken file, which are also the token ids."""
    with open(rank_file, "rb") as lines:
        return {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, filter(bytes.strip, lines))}


class Codec:
    """Encodes pieces by merge ranks and remembers the common ones."""

    def __init__(self, ranks: dict[bytes, int]):
        self.merges = tiktoken.Encoding("ranks", pat_str=PATTERN, mergeable_ranks=ranks, special_tokens={})
        self.split = regex.compile(PATTERN)
        self.tokens = [b""] * (max(ranks.values(), default=-1) + 1)
        for token, rank in ranks.items():
            self.tokens[rank] = token
        self.known: dict[str, bytes] = {}

    def pieces(self, pieces: list[str]) -> list[bytes]:
        """Ids of each piece as little-endian unsigned 32-bit integers."""
        if len(self.known) > CACHED:
            self.known.clear()
        known = self.known
        for piece in set(pieces):
            if piece not in known:
                known[piece] = np.array(self.merges.encode_ordinary(piece), dtype="<u4").tobytes()
        return [known[p] for p in pieces]

    def encode(self, text: str) -> bytes:
        return b"".join(self.pieces(self.split.findall(text)))

    def decode(self, ids: bytes) -> bytes:
        tokens = self.tokens
        return b"".join([tokens[i] for i in np.frombuffer(ids, dtype="<u4").tolist()])


@lru_cache(maxsize=2)
def _codec(rank_lines: bytes) -> Codec:
    pairs = [line.split() for line in rank_lines.splitlines() if line.strip()]
    return Codec({base64.b64decode(token): int(rank) for token, rank in pairs})


def cut(text: str) -> Iterator[tuple[int, str, int, int]]:
    """Overlapping chunks: number, body, how far into it the previous chunk reaches, and where in it the next one starts.

    Every chunk ends where any scan ends a piece, so it shares at least that
    piece start with the next chunk.  The next chunk starts shortly before that
    place, so chunks add up to little more than the text, however long its pieces.
    """
    number = start = reached = 0
    while True:
        found = BREAK.search(text, start + CHUNK + OVERLAP)
        end = found.end() if found else len(text)
        yield number, text[start:end + 1], reached, end - OVERLAP - start
        if not found:
            return
        number, start, reached = number + 1, end - OVERLAP, OVERLAP


def encode_chunk(codec: Codec, body: str, reached: int, step: int) -> tuple[bytes, bytes, bytes]:
    """Ids of a chunk, and the piece starts it shares with the previous and the next one.

    A shared start is a pair: characters from the later chunk's start, and ids before it.
    """
    pieces = codec.split.findall(body)
    ids = codec.pieces(pieces)
    ends = np.cumsum([[0, 0], *([len(p), len(i) // 4] for p, i in zip(pieces, ids))], axis=0)[:-1]
    head = ends[ends[:, 0] <= reached]
    tail = ends[ends[:, 0] >= step] - [step, 0]
    return b"".join(ids), head.astype("<i8").tobytes(), tail.astype("<i8").tobytes()


def stitch(chunks: list[dict]) -> bytes:
    """Ids of a text from its chunks in order."""
    out, start, first = [], 0, 0
    for here, after in zip(chunks, [*chunks[1:], None]):
        if after is None:
            out.append(here["ids"][4 * first:])
            break
        tail = np.frombuffer(here["tail"], "<i8").reshape(-1, 2)
        head = np.frombuffer(after["head"], "<i8").reshape(-1, 2)
        tail = tail[tail[:, 0] >= start - here["step"]]
        _, a, b = np.intersect1d(tail[:, 0], head[:, 0], return_indices=True)
        out.append(here["ids"][4 * first:4 * int(tail[a[0], 1])])
        start, first = head[b[0]].tolist()
    return b"".join(out)


def _encode_long(texts: DataFrame, rank_lines: bytes) -> DataFrame:
    """(digest, ids) of distinct texts of more than ``CHUNK`` characters."""
    def cut_texts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for digest, text in zip(batch.column(0), batch.column(1)):
                for number, body, reached, step in cut(text.as_py()):
                    yield pa.RecordBatch.from_pydict({
                        "digest": [digest.as_py()], "chunk": pa.array([number], pa.int32()), "body": [body],
                        "reached": pa.array([reached], pa.int32()), "step": pa.array([step], pa.int32())})

    def encode_chunks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        codec = _codec(rank_lines)
        for batch in batches:
            rows = zip(*(batch.column(n).to_pylist() for n in ("body", "reached", "step")))
            ids, heads, tails = zip(*(encode_chunk(codec, *row) for row in rows)) if batch.num_rows else ([],) * 3
            yield pa.RecordBatch.from_arrays(
                [*(batch.column(n) for n in ("digest", "chunk", "step")), *(pa.array(c, pa.binary()) for c in (ids, heads, tails))],
                ["digest", "chunk", "step", "ids", "head", "tail"])

    def join_chunks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield pa.RecordBatch.from_arrays(
                [batch.column("digest"), pa.array([stitch(c.as_py()) for c in batch.column("chunks")], pa.binary())],
                ["digest", "ids"])

    chunks = texts.mapInArrow(cut_texts, "digest string, chunk int, body string, reached int, step int")
    encoded = chunks.repartition("digest", "chunk").mapInArrow(
        encode_chunks, "digest string, chunk int, step int, ids binary, head binary, tail binary")
    return (encoded.groupBy("digest")
            .agg(F.sort_array(F.collect_list(F.struct("chunk", "step", "ids", "head", "tail"))).alias("chunks"))
            .mapInArrow(join_chunks, "digest string, ids binary"))


def encode(docs: DataFrame, rank_file: str, key: str = "doc_id", text: str = "text") -> DataFrame:
    """(key, ids) for each row of ``docs``; ``ids`` holds little-endian unsigned 32-bit integers.

    A null or empty text has no ids.  Repeated rows each get their row, and a
    long text that occurs more than once is encoded once.
    """
    with open(rank_file, "rb") as lines:
        rank_lines = lines.read()

    def encode_short(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        codec = _codec(rank_lines)
        for batch in batches:
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array([codec.encode(t.as_py()) for t in batch.column(1)], pa.binary())],
                ["key", "ids"])

    slim = docs.select(F.col(key).alias("key"), F.coalesce(F.col(text), F.lit("")).alias("text"))
    kind = slim.schema["key"].dataType.simpleString()
    short = slim.where(F.length("text") <= CHUNK).mapInArrow(encode_short, f"key {kind}, ids binary")
    long = slim.where(F.length("text") > CHUNK).withColumn("digest", F.sha2("text", 256))
    found = _encode_long(long.select("digest", "text").dropDuplicates(["digest"]), rank_lines)
    return short.unionByName(long.select("key", "digest").join(found, "digest").select("key", "ids")) \
        .withColumnRenamed("key", key)


def decode(encoded: DataFrame, rank_file: str, ids: str = "ids", result: str = "decoded") -> DataFrame:
    """``encoded`` with the bytes that its ids stand for, as column ``result``; null ids give no bytes."""
    with open(rank_file, "rb") as lines:
        rank_lines = lines.read()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        codec = _codec(rank_lines)
        for batch in batches:
            found = [codec.decode(i.as_py() or b"") for i in batch.column(ids)]
            yield pa.RecordBatch.from_arrays(
                [*batch.columns, pa.array(found, pa.binary())], [*batch.schema.names, result])

    schema = ", ".join([f"`{n}` {t}" for n, t in encoded.dtypes] + [f"`{result}` binary"])
    return encoded.mapInArrow(run, schema)

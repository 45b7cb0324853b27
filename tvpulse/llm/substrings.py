"""Removal of long byte strings that occur more than once, by prefix doubling.

Two positions have equal names at length 2h if their names at h, and those h
bytes further on, are equal.  Names are 64-bit hashes here, so each task finds
them for its own texts.  Each part of the texts sends its distinct names to
buckets, where all parts' names meet, and gets back one bit for each: whether it is
repeated.  A position whose name is unique drops out before the next, longer name
is looked at.  Texts are stored by part and stay where they are; parts name their
texts again to read the answers, which takes less room than to send names back.

The first round stands for each long string by the smallest of the short names
inside it.  Equal strings share that name, so one whose name is unique is unique.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tvpulse.llm.batches import byte_views
from tvpulse.llm.hashing import Hashed, mix
from tvpulse.session import materialize

BUCKET_BYTES = 8 << 20
PART_BYTES = 4 << 20
TASK_BYTES = 16 << 20
SLOT_BITS = 21
U = np.uint64


def names(data: np.ndarray, length: int) -> np.ndarray:
    """A name for the string of ``length`` bytes at each position: its two halves' names as a pair."""
    half = length // 2
    short = Hashed(data).windows(half)
    if len(data) < length:
        return np.zeros(0, U)
    return mix(short[:len(data) - length + 1] + mix(short[length - half:]) * U(3))


def anchors(data: np.ndarray, length: int) -> tuple[np.ndarray, np.ndarray]:
    """Smallest short name inside the string of ``length`` bytes at each position, and all places of those names."""
    size = length // 4
    found = names(data, size)
    width = length - size + 1
    if len(found) < width:
        return np.zeros(0, U), np.zeros(0, U)
    # Sliding minimum by doubling: ``covered`` positions belong to each entry so far.
    least, covered = found, 1
    while covered < width:
        step = min(covered, width - covered)
        least = np.minimum(least[:len(least) - step], least[step:])
        covered += step
    chosen = np.unique(least[np.append(True, least[1:] != least[:-1])])
    low = found[found <= chosen[-1]]
    # The smallest names are small numbers; mixed again, they spread evenly over the buckets.
    return mix(least), mix(low[np.isin(low, chosen)])


class Known:
    """A set of names, given sorted.  Most others are ruled out by their leading bits, without a search."""

    def __init__(self, found: np.ndarray):
        self.found = found
        self.present = np.zeros(1 << SLOT_BITS, bool)
        self.present[(found >> U(64 - SLOT_BITS)).astype(np.int64)] = True

    def among(self, values: np.ndarray) -> np.ndarray:
        """Which ``values`` belong to the set."""
        out = self.present[(values >> U(64 - SLOT_BITS)).astype(np.int64)]
        maybe = np.flatnonzero(out)
        if len(maybe):
            wanted = values[maybe]
            out[maybe] = self.found[np.minimum(np.searchsorted(self.found, wanted), len(self.found) - 1)] == wanted
        return out


def number_parts(texts: DataFrame) -> DataFrame:
    """Adds ``part``: neighbouring rows share one until they hold ``PART_BYTES`` of text."""
    def number(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        task, held = TaskContext.get().partitionId(), 0
        for batch in batches:
            ends = held + np.cumsum([len(t) for t in byte_views(batch.column("text"))], dtype=np.int64)
            held = int(ends[-1]) if len(ends) else held
            yield batch.append_column("part", pa.array((task << 32) + ends // PART_BYTES, pa.int64()))

    return texts.mapInArrow(number, ", ".join(f"{n} {t}" for n, t in texts.dtypes) + ", part long")


def dealt(found: list[np.ndarray], buckets: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The distinct names of a part's texts in order, how often each occurs, and where each bucket's begin."""
    every, times = np.unique(np.concatenate([np.zeros(0, U), *found]), return_counts=True)
    return every, times, np.searchsorted(every >> U(32), np.arange(buckets + 1, dtype=U) * U(2**32 // buckets + 1))


def by_bucket(part: int, found: list[np.ndarray], buckets: int) -> pa.Table:
    """The distinct names of a part's texts, one row per bucket, and which of them occur twice in the part."""
    every, times, cuts = dealt(found, buckets)
    used = np.flatnonzero(np.diff(cuts))
    return pa.table({
        "part": pa.array([part] * len(used), pa.int64()), "bucket": pa.array(used, pa.int32()),
        "names": pa.array([every[cuts[b]:cuts[b + 1]].tobytes() for b in used], pa.binary()),
        "twice": pa.array([np.packbits(times[cuts[b]:cuts[b + 1]] > 1).tobytes() for b in used], pa.binary())})


def repeated(emitted: DataFrame) -> DataFrame:
    """(part, bucket, again): a bit for each name in the rows of ``by_bucket``, set if it occurs in several rows or twice in one.

    Rows without a repeated name are left out.  A name has one entry per part however
    many texts share it, so no bucket outgrows the others.
    """
    def count(group: pa.Table) -> pa.Table:
        rows = [np.frombuffer(v.tobytes(), U) for v in byte_views(group["names"])]
        every = np.sort(np.concatenate(rows))
        shared = Known(np.unique(every[1:][every[1:] == every[:-1]]))
        again = [shared.among(row) | (np.unpackbits(twice, count=len(row)) > 0)
                 for row, twice in zip(rows, byte_views(group["twice"]))]
        found = pa.table({"part": group["part"], "bucket": group["bucket"],
                          "again": pa.array([np.packbits(a).tobytes() for a in again], pa.binary())})
        return found.filter(pa.array([bool(a.any()) for a in again], pa.bool_()))

    return emitted.groupBy("bucket").applyInArrow(count, "part long, bucket int, again binary")


def answered(found: list[np.ndarray], buckets: int, answers: pa.Table) -> Known:
    """Those of a part's names that ``answers``, the part's rows of ``repeated``, tell to be repeated."""
    every, _, cuts = dealt(found, buckets)
    again = np.zeros(len(every), bool)
    for bucket, bits in zip(answers["bucket"].to_pylist(), byte_views(answers["again"])):
        again[cuts[bucket]:cuts[bucket + 1]] = np.unpackbits(bits, count=cuts[bucket + 1] - cuts[bucket])
    return Known(every[again])


def likely_names(data: list[np.ndarray], length: int, buckets: int, answers: pa.Table) -> tuple[list[np.ndarray], list[np.ndarray]]:
    """For each of a part's texts, where a string of ``length`` bytes holds a repeated short name, and the names of these strings."""
    if not len(answers):
        return [np.zeros(0, np.int64)] * len(data), [np.zeros(0, U)] * len(data)
    found = [anchors(t, length) for t in data]
    seen = answered([places for _, places in found], buckets, answers)
    at = [np.flatnonzero(seen.among(least)) for least, _ in found]
    return at, [names(t, length)[a] if len(a) else np.zeros(0, U) for t, a in zip(data, at)]


def whole_characters(data: np.ndarray, gone: np.ndarray) -> np.ndarray:
    """``gone`` widened to every UTF-8 character of which some byte is gone."""
    starts = np.flatnonzero((data & 0xC0) != 0x80)
    return np.repeat(np.logical_or.reduceat(gone, starts), np.diff(np.append(starts, len(data)))) if len(data) else gone


def remove_repeats(docs: DataFrame, length: int = 200, key: str = "doc_id", text: str = "text",
                   characters: bool = False) -> DataFrame:
    """(key, n_bytes, n_removed, n_spans, kept) for each row of ``docs``.

    Each byte covered by a string of ``length`` bytes that also starts anywhere
    else, in the same text or another, is removed; ``kept`` holds the other
    bytes.  All strings are judged on the input.  A null text is an empty one.
    Of a text that occurs in several rows, every row loses all of it if it has
    ``length`` bytes; shorter texts stay whole.  With ``characters``, a character of
    which some byte is removed goes entirely, so that ``kept`` is text again.
    """
    rows = docs.select(F.col(key).alias("key"), F.coalesce(F.col(text), F.lit("")).alias("text")) \
        .withColumn("digest", F.unhex(F.md5("text")))
    copies = rows.groupBy("digest").agg(F.count(F.lit(1)).alias("copies"), F.first("text").alias("text"))
    size = rows.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    buckets = 1 + size // BUCKET_BYTES
    tasks = max(docs.sparkSession.sparkContext.defaultParallelism, 1 + size // TASK_BYTES)
    texts = materialize(number_parts(copies), "texts", by="part", buckets=tasks)

    def first(group: pa.Table) -> pa.Table:
        return by_bucket(group["part"][0].as_py(), [anchors(t, length)[1] for t in byte_views(group["text"])], buckets)

    def second(group: pa.Table, short: pa.Table) -> pa.Table:
        return by_bucket(group["part"][0].as_py(), likely_names(byte_views(group["text"]), length, buckets, short)[1], buckets)

    def strip(group: pa.Table, answers: pa.Table) -> pa.Table:
        texts, out = byte_views(group["text"]), []
        short, long = (answers.filter(pc.equal(answers["round"], k)) for k in (1, 2))
        places, found = likely_names(texts, length, buckets, short if len(long) else long)
        seen = answered(found, buckets, long)
        for data, copies, likely, named in zip(texts, group["copies"].to_pylist(), places, found):
            edges = np.zeros(len(data) + 1, np.int64)
            at = np.arange(max(0, len(data) - length + 1)) if copies > 1 else likely[seen.among(named)]
            edges[at] += 1
            edges[at + length] -= 1
            gone = np.cumsum(edges[:-1]) > 0
            if characters:
                gone = whole_characters(data, gone)
            spans = np.count_nonzero(gone[1:] & ~gone[:-1]) + int(gone[:1].any())
            out.append((len(data), int(gone.sum()), int(spans), data[~gone].tobytes()))
        kinds = {"n_bytes": pa.int64(), "n_removed": pa.int64(), "n_spans": pa.int64(), "kept": pa.binary()}
        return pa.table({"digest": group["digest"],
                         **{n: pa.array([o[k] for o in out], t) for k, (n, t) in enumerate(kinds.items())}})

    schema = "part long, bucket int, names binary, twice binary"
    parts = texts.select("text", "part").groupBy("part")
    short = materialize(repeated(parts.applyInArrow(first, schema)), "repeated-short")
    long = materialize(repeated(parts.cogroup(short.groupBy("part")).applyInArrow(second, schema)), "repeated-long")
    answers = short.withColumn("round", F.lit(1)).union(long.withColumn("round", F.lit(2)))
    stripped = texts.groupBy("part").cogroup(answers.groupBy("part")).applyInArrow(
        strip, "digest binary, n_bytes long, n_removed long, n_spans long, kept binary")
    return rows.select("key", "digest").join(stripped, "digest").drop("digest").withColumnRenamed("key", key)

"""Document fingerprints by Order MinHash.

Each part of a fingerprint takes the smallest k-mers of a text under a hash of
its own, puts them back in text order and hashes that sequence.  K-mers carry
the number of their occurrence, so repeats count.  Moving text changes the
order and with it the fingerprint, as it changes the edit distance.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tvpulse.llm.hashing import Hashed, constants, mix

KMER = 12
PARTS = 32
CHOSEN = 2
ROW_VALUES = 1 << 17
BLOCK_BYTES = 8 << 20
FACTORS = constants(PARTS, 8)
U = np.uint64


def fingerprint(text: str) -> np.ndarray:
    """``PARTS`` 32-bit hashes; equal for equal texts, all from one empty k-mer if the text is empty."""
    data = np.frombuffer(text.encode("utf-8", "replace"), np.uint8)
    found = Hashed(data).windows(min(KMER, max(len(data), 1)))
    if not len(found):
        found = np.zeros(1, U)
    order = np.argsort(found, kind="stable")
    ordered = found[order]
    starts = np.flatnonzero(np.append(True, ordered[1:] != ordered[:-1]))
    number = np.arange(len(found)) - np.repeat(starts, np.diff(np.append(starts, len(found))))
    kmers = np.empty_like(found)
    kmers[order] = mix(ordered + mix(number.astype(U)))
    places = np.empty((PARTS, min(CHOSEN, len(kmers))), np.int64)
    rows = max(1, ROW_VALUES // len(kmers))
    for start in range(0, PARTS, rows):
        values = kmers * FACTORS[start:start + rows, None]
        for k in range(places.shape[1]):
            at = places[start:start + rows, k] = values.argmin(axis=1)
            values[np.arange(len(values)), at] = np.iinfo(U).max
    places.sort(axis=1)
    out = np.zeros(PARTS, U)
    for column in places.T:
        out = mix(out * U(3) + kmers[column])
    return (out >> U(32)).astype(">u4")


def likeness(a: np.ndarray, b: np.ndarray) -> float:
    return float((a == b).mean())


def compare_in_order(docs: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Fingerprints of each text and of its edited form, with their likeness and that to the next text.

    Rows are taken by descending ``key`` (a whole number; null keys last, and
    equal keys by a hash of their text); the first follows the last.  The
    edited form has its last third replaced by the start of the next text.  A
    null text is an empty one.  Returns key, n_chars, edited, fingerprint,
    edited_fingerprint, near_edited and near_next.
    """
    rows = docs.select(F.col(key).cast("long").alias("key"), F.coalesce(F.col(text), F.lit("")).alias("text"))
    size = rows.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    blocks = 2 + size // BLOCK_BYTES
    bounds = sorted({-int(q) for q in rows.approxQuantile("key", [k / blocks for k in range(1, blocks)], 0.1 / blocks)})
    place = F.coalesce(-F.col("key"), F.lit(2**63 - 1))
    above = F.filter(F.array(*map(F.lit, bounds)).cast("array<long>"), lambda b: b < F.col("place"))
    placed = rows.withColumn("place", place).withColumn("tie", F.xxhash64("text")).withColumn("block", F.size(above))
    # One row per block: the first text of a block is also the next one of the block before.
    heads = placed.groupBy("block").agg(F.min(F.struct("place", "tie")).alias("h")).orderBy("block").collect()
    before = [(h.h.place, h.h.tie, heads[k - 1].block) for k, h in enumerate(heads)]
    heads = docs.sparkSession.createDataFrame(before, "place long, tie long, before int")
    both = F.array(F.struct("block", F.lit(False).alias("tail")), F.struct(F.col("before").alias("block"), F.lit(True).alias("tail")))
    spread = (placed.join(F.broadcast(heads), ["place", "tie"], "left")
              .withColumn("at", F.explode(F.filter(both, lambda b: b["block"].isNotNull())))
              .select("key", "text", "place", "tie", "at.block", "at.tail")
              .repartition(int(blocks), "block").sortWithinPartitions("block", "tail", "place", "tie"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        last = None
        for batch in batches:
            out = []
            for row in zip(*(batch.column(c) for c in ("key", "text", "block", "tail"))):
                number, here, block, tail = (v.as_py() for v in row)
                own = fingerprint(here)
                if last and last[2] == block and not last[3]:
                    cut = len(last[1]) // 3
                    edited = last[1][:len(last[1]) - cut] + here[:cut]
                    changed = fingerprint(edited)
                    out.append((last[0], len(last[1]), edited, last[4].tobytes().hex(), changed.tobytes().hex(),
                                likeness(last[4], changed), likeness(last[4], own)))
                last = number, here, block, tail, own
            yield pa.RecordBatch.from_arrays([pa.array([o[k] for o in out], t) for k, t in enumerate(kinds)], names)

    names = ["key", "n_chars", "edited", "fingerprint", "edited_fingerprint", "near_edited", "near_next"]
    kinds = [pa.int64(), pa.int64(), pa.string(), pa.string(), pa.string(), pa.float64(), pa.float64()]
    found = spread.select("key", "text", "block", "tail").mapInArrow(
        run, "key long, n_chars long, edited string, fingerprint string, edited_fingerprint string, "
             "near_edited double, near_next double")
    return found.withColumnRenamed("key", key)

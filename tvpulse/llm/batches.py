"""Arrow batches of texts for operators that compute in numpy inside Spark tasks."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

TOGETHER = 8 << 20


def byte_views(column: pa.Array) -> list[np.ndarray]:
    """Each value of a string or binary column as UTF-8 bytes, without copying; null as empty."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    wide = column.fill_null(b"" if pa.types.is_binary(column.type) else "").cast(pa.large_binary())
    if not len(wide):
        return []
    _, offsets, data = wide.buffers()
    ends = np.frombuffer(offsets, np.int64)[wide.offset:wide.offset + len(wide) + 1].tolist()
    data = np.frombuffer(data, np.uint8) if data else np.zeros(0, np.uint8)
    return [data[a:b] for a, b in zip(ends, ends[1:])]


def map_texts(df: DataFrame, keys: dict[str, str | Column], text: str | Column, result: str,
              compute: Callable[[list[np.ndarray]], dict[str, object]], keep_text: bool = False) -> DataFrame:
    """One output row per input row: the ``keys`` columns, ``text`` if it is kept, and what ``compute`` returns.

    ``compute`` gets texts as byte arrays, together until they hold ``TOGETHER``
    bytes, which bounds its memory, and returns one value per text for each column
    of the DDL string ``result``.  Only the named columns
    reach Python, so other columns of ``df`` may have any name.
    """
    as_column = lambda c: F.col(c) if isinstance(c, str) else c
    slim = df.select(*[as_column(c).alias(n) for n, c in keys.items()], as_column(text).alias("_text"))
    kept = slim.withColumnRenamed("_text", "text") if keep_text else slim.drop("_text")
    schema = ", ".join([f"`{n}` {t}" for n, t in kept.dtypes] + [result])
    names = kept.columns

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = byte_views(batch.column("_text"))
            groups = np.cumsum([len(t) for t in texts], dtype=np.int64) // TOGETHER
            starts = np.flatnonzero(np.diff(groups, prepend=-1)).tolist()
            for start, end in zip(starts, [*starts[1:], len(texts)]):
                found = compute(texts[start:end])
                yield pa.RecordBatch.from_arrays(
                    [c.slice(start, end - start) for c in batch.columns[:len(names)]]
                    + [v if isinstance(v, pa.Array) else pa.array(v) for v in found.values()],
                    names + list(found))

    return slim.mapInArrow(run, schema)


def sample_per_label(df: DataFrame, label: str, text: str, per_label: int) -> pa.Table:
    """At most ``per_label`` rows of each label, chosen by a hash of the text; rows with a null are left out.

    The rows are picked on hashes alone, so the texts that are not chosen never leave their scan.
    """
    from pyspark.sql import Window

    rows = df.select(F.col(label).alias("label"), F.col(text).alias("text")).dropna()
    keyed = rows.withColumn("key", F.xxhash64("text"))
    rank = F.row_number().over(Window.partitionBy("label").orderBy("key"))
    chosen = keyed.select("label", "key").distinct().withColumn("rank", rank).where(F.col("rank") <= per_label)
    limits = chosen.groupBy("label").agg(F.max("key").alias("last"))
    picked = keyed.join(F.broadcast(limits), "label").where(F.col("key") <= F.col("last"))
    return picked.select("label", "text", "key").dropDuplicates(["label", "key"]).drop("key").toArrow()

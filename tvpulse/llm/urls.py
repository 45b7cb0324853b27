"""URL rules looked up in cascades of Bloom filters.

A filter alone errs for some keys that are not listed.  The next level holds
exactly those keys of the corpus, the level after it the listed keys that the
second one takes for errors, and so on until no key is left.  For every key of
the corpus the answer is then exact, and a lookup needs no join.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tvpulse.llm.hashing import mix
from tvpulse.session import materialize

HASHES = 5
BITS_PER_KEY = 10
U = np.uint64


def _bits(keys: np.ndarray, level: int, size: int) -> np.ndarray:
    """Bit positions of each key on a level, one row per hash."""
    return np.stack([mix(keys + U((level * HASHES + k + 1) << 40)) % U(size) for k in range(HASHES)])


@dataclass
class Cascade:
    """Levels of packed bits with their sizes."""

    levels: list[tuple[np.ndarray, int]]

    def contains(self, keys: np.ndarray) -> np.ndarray:
        """Whether each 64-bit key is listed."""
        keys = keys.view(U)
        inside, going = np.zeros(len(keys), bool), np.arange(len(keys))
        for level, (words, size) in enumerate(self.levels):
            at = _bits(keys[going], level, size)
            found = ((words[(at >> U(3)).astype(np.int64)] >> (at & U(7)).astype(np.uint8)) & 1).all(axis=0)
            going = going[found]
            inside[going] = level % 2 == 0
        return inside

    def test(self, key: Column) -> Column:
        cascade = self

        @F.pandas_udf("boolean")
        def listed(keys: Iterator[pd.Series]) -> Iterator[pd.Series]:
            for part in keys:
                yield pd.Series(cascade.contains(part.to_numpy(np.int64)))

        return listed(key)


def _level(keys: DataFrame, level: int, count: int) -> tuple[np.ndarray, int]:
    """Packed bits of one filter.  Tasks find its bytes; the driver holds only the filter."""
    size = max(64, count * BITS_PER_KEY)

    def places(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            at = np.unique(_bits(batch["key"].to_numpy(np.int64).view(U), level, size))
            yield pd.DataFrame({"byte": (at >> U(3)).astype(np.int64), "bit": 1 << (at & U(7)).astype(np.int64)})

    words = np.zeros(size // 8 + 1, np.uint8)
    found = keys.mapInPandas(places, "byte long, bit long").groupBy("byte").agg(F.bit_or("bit").alias("bits")).toArrow()
    words[found["byte"].to_numpy()] = found["bits"].to_numpy()
    return words, size


def build_cascade(listed: DataFrame, universe: DataFrame) -> Cascade:
    """A cascade that is exact for all keys of ``listed`` and ``universe`` (one long column ``key`` each)."""
    inside = materialize(listed.select("key").dropna().distinct(), "listed")
    outside = materialize(universe.select("key").dropna().distinct().join(inside, "key", "left_anti"), "universe")
    levels: list[tuple[np.ndarray, int]] = []
    while True:
        count = inside.count()
        if not count:
            return Cascade(levels)
        levels.append(_level(inside, len(levels), count))
        only = Cascade([(np.full(9, 255, np.uint8), 64)] * (len(levels) - 1) + levels[-1:])
        passed = only.test(F.col("key")) if len(levels) % 2 else ~only.test(F.col("key"))
        inside, outside = materialize(outside.where(passed), "level"), inside


def split_url(url: Column) -> tuple[Column, Column]:
    """Host (A-Z lower-cased) and path of a URL; both empty without ``://``."""
    at = F.coalesce(F.instr(url, "://"), F.lit(0))
    rest = F.when(at > 0, F.substring(url, at + 3, F.length(url))).otherwise("")
    host = F.regexp_extract(rest, r"(?s)^([^/?#]*)", 1)
    path = F.regexp_extract(rest, r"(?s)^[^/?#]*([^?#]*)", 1)
    lower = F.translate(host, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
    return lower, path


def judge_urls(pages: DataFrame, rules: DataFrame, key: str = "page_id", url: str = "url") -> DataFrame:
    """(key, host, path, rule, verdict) for each row of ``pages``.

    ``rules`` holds (host, path, verdict), the verdict ``allow`` or ``block``.
    A rule fits its host and all subdomains if the URL's path starts with its
    path; the longest one wins, and a URL that no rule fits is allowed.  A null
    URL has an empty host and path.  Rows without a fitting rule have a null rule.
    """
    host, path = split_url(F.col(url))
    split = pages.select(F.col(key).alias("id"), host.alias("host"), path.alias("path"))
    shapes = [tuple(r) for r in rules.select(F.length("host"), F.length("path")).distinct().collect()]
    shapes.sort(key=lambda s: (-s[0] - s[1], -s[0]))
    parts = []
    for h, p in shapes:
        fits = (F.length("host") == h) | (F.substring(F.reverse("host"), h + 1, 1) == ".")
        parts.append(F.when(fits & (F.length("path") >= p),
                            F.concat(F.expr(f"right(host, {h})"), F.expr(f"left(path, {p})"))))
    tried = split.withColumn("tried", F.array(*parts) if parts else F.array().cast("array<string>"))
    keys = tried.select(F.explode("tried").alias("rule")).select(F.xxhash64("rule").alias("key"))
    listed = rules.select(F.xxhash64(F.concat("host", "path")).alias("key"), "verdict")
    verdicts = {v: build_cascade(listed.where(F.col("verdict") == v), keys) for v in ("allow", "block")}
    out = tried
    for k in range(len(parts)):
        name = F.xxhash64(F.col("tried")[k])
        for v, cascade in verdicts.items():
            out = out.withColumn(f"{v}{k}", cascade.test(name))
    rule, verdict = F.lit(None).cast("string"), F.lit("allow")
    for k in reversed(range(len(parts))):
        there = F.col("tried")[k].isNotNull()
        hit = there & (F.col(f"allow{k}") | F.col(f"block{k}"))
        rule = F.when(hit, F.col("tried")[k]).otherwise(rule)
        verdict = F.when(hit, F.when(F.col(f"block{k}"), "block").otherwise("allow")).otherwise(verdict)
    return out.select(F.col("id").alias(key), "host", "path", rule.alias("rule"), verdict.alias("verdict"))

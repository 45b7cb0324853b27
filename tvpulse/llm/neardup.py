"""Near-duplicate documents by SuperMinHash signatures, banding, verification and grouping.

Each shingle takes the slots of a signature in an order of its own, a random
affine permutation of the slots, and offers rank + fraction to each.  The
smallest offer wins a slot, so a text is done as soon as the rank exceeds all
slots' values: long texts stop after a step or two.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tvpulse.llm.batches import map_texts
from tvpulse.llm.hashing import constants, mix, shingles, word_hashes
from tvpulse.session import materialize

SLOTS = 151
BAND = 5
FIRSTS = 3
TOGETHER = 1 << 17
FILTER_BITS = 1 << 25
U = np.uint64


def signatures(sets: list[np.ndarray]) -> np.ndarray:
    """Smallest rank (high byte) and fraction per slot, one row for each non-empty set of hashes."""
    items = np.concatenate(sets)
    owner = np.repeat(np.arange(len(sets)), [len(s) for s in sets])
    best = np.full((len(sets), SLOTS), np.iinfo(U).max, dtype=U)
    factor = mix(items ^ U(11)) % U(SLOTS - 1) + U(1)
    slot = mix(items ^ U(13)) % U(SLOTS)
    for rank in range(SLOTS):
        offer = (mix(items + U(rank * 0x9E3779B97F4A7C15 % 2**64)) >> U(8)) | U(rank << 56)
        np.minimum.at(best.reshape(-1), owner * SLOTS + slot.astype(np.int64), offer)
        going = ((best.max(axis=1) >> U(56)) > rank)[owner]
        items, owner, factor, slot = items[going], owner[going], factor[going], slot[going]
        if not len(items):
            break
        slot = (slot + factor) % U(SLOTS)
    return best


def bands(sets: list[np.ndarray]) -> list[np.ndarray]:
    """One hash per band of ``BAND`` slots for each set; none for an empty one."""
    found = [np.zeros(0, dtype=np.int64)] * len(sets)
    full = [k for k, s in enumerate(sets) if len(s)]
    # Sets are taken together until they hold ``TOGETHER`` hashes, which bounds the memory.
    ends = np.cumsum([len(sets[k]) for k in full]) // TOGETHER
    for part in np.unique(ends):
        chosen = [full[i] for i in np.flatnonzero(ends == part)]
        rows = signatures([sets[k] for k in chosen])[:, :SLOTS // BAND * BAND].reshape(len(chosen), -1, BAND)
        mixed = (mix(rows) * constants(BAND, 5)).sum(axis=2, dtype=U)
        for k, row in zip(chosen, mix(mixed + np.arange(mixed.shape[1], dtype=U)).view(np.int64)):
            found[k] = row
    return found


def row_id(key: str, text: str) -> Column:
    """The key with a hash of the text, so different texts under one key stay apart; null for a null key."""
    return F.when(F.col(key).isNotNull(), F.struct(F.col(key).alias("key"), F.xxhash64(text).alias("text")))


def sketch(docs: DataFrame, words: int) -> DataFrame:
    """(id, n_shingles, set_id, bands) of each row (id, text); equal sets have equal ``set_id``."""
    def compute(texts: list[np.ndarray]) -> dict[str, object]:
        sets = [shingles(word_hashes(t), words) for t in texts]
        ids = [np.array([mix(s).sum(dtype=U), mix(s ^ U(7)).sum(dtype=U)], U).tobytes() for s in sets]
        return {"n_shingles": pa.array([len(s) for s in sets], pa.int64()), "set_id": pa.array(ids, pa.binary()),
                "bands": pa.array(bands(sets), pa.list_(pa.int64()))}

    return map_texts(docs, {"id": "id"}, "text", "n_shingles long, set_id binary, bands array<long>", compute)


def likely(rows: DataFrame, column: str, keys: DataFrame) -> DataFrame:
    """The ``rows`` whose ``column`` is probably among ``keys``, so that a join with them shuffles few others.

    The keys' hashes set bits in a map of ``FILTER_BITS``, which bounds what is
    broadcast.  More keys than that let more rows pass, but never stop a right one.
    """
    bit = F.pmod(F.xxhash64(column), F.lit(FILTER_BITS))
    words = keys.select(bit.alias("bit")).groupBy(F.shiftright("bit", 6).alias("word")).agg(
        F.bit_or(F.expr("shiftleft(1L, cast(bit % 64 as int))")).alias("bits"))
    return rows.withColumn("bit", bit).withColumn("word", F.shiftright("bit", 6)).join(F.broadcast(words), "word") \
        .where("bit_get(bits, cast(bit % 64 as int)) = 1").drop("bit", "word", "bits")


def buckets(sets: DataFrame) -> DataFrame:
    """(row, n, band, first): every set in each band that it shares with others, and the band's first set."""
    rows = sets.select("row", "n", F.explode("bands").alias("band"))
    shared = materialize(rows.groupBy("band").agg(F.min(F.struct("row", "n")).alias("first"),
                                                  F.count(F.lit(1)).alias("size")).where("size > 1").drop("size"), "bands")
    return materialize(likely(rows, "band", shared).join(shared, "band"), "buckets")


def shingle_sets(docs: DataFrame, sets: DataFrame, used: DataFrame, words: int) -> DataFrame:
    """(row, items): the full shingle sets of the ``used`` rows, each computed once."""
    def compute(texts: list[np.ndarray]) -> dict[str, object]:
        return {"items": pa.array([shingles(word_hashes(t), words).view(np.int64) for t in texts], pa.list_(pa.int64()))}

    wanted = materialize(sets.select("row", "id").join(used, "row"), "wanted")
    texts = likely(docs, "id", wanted).join(wanted, "id").dropDuplicates(["id"])
    return materialize(map_texts(texts, {"row": "row"}, "text", "items array<long>", compute), "shingles")


def candidates(shared: DataFrame, percent: int) -> DataFrame:
    """Pairs (a, b): each set with those ``FIRSTS`` first sets of its bands that it shares most bands with."""
    n, other = F.col("n"), F.col("first.n")
    fits = 100 * F.least(n, other) >= percent * F.greatest(n, other)
    votes = shared.where((F.col("row") != F.col("first.row")) & fits) \
        .groupBy(F.col("row").alias("a"), F.col("first.row").alias("b")).agg(F.count(F.lit(1)).alias("votes"))
    place = F.row_number().over(Window.partitionBy("a").orderBy(F.desc("votes"), "b"))
    return votes.withColumn("place", place).where(F.col("place") <= FIRSTS).select("a", "b")


def open_sets(shared: DataFrame, groups: DataFrame) -> DataFrame:
    """(row, n, component) of the sets that share a band with a set of another group (id, component)."""
    known = materialize(shared.select("row", "n", "band").join(groups.withColumnRenamed("id", "row"), "row", "left")
                        .withColumn("component", F.coalesce("component", "row")), "grouped")
    split = known.groupBy("band").agg(F.min("component").alias("low"), F.max("component").alias("high"))
    return known.join(split.where("low != high").select("band"), "band").select("row", "n", "component").distinct()


def starts(sets: DataFrame, items: DataFrame, percent: int) -> DataFrame:
    """(item, row, n, component, left, weight): the shingles that ``sets`` (row, n, component) of different groups can first share.

    Each set's shingles are put in one order, rarest first.  Of two sets that
    overlap enough, the first shingle in common stands near the start of both, with
    ``left`` shingles from there on.  Sets that merely share a frequent passage begin
    with shingles of their own.  ``weight`` tells how much of a set occurs in others.
    """
    each = materialize(sets.join(items, "row").select("row", "n", "component", F.explode("items").alias("item")), "items")
    common = each.groupBy("item").agg(F.count(F.lit(1)).alias("times"), F.min("component").alias("low"),
                                      F.max("component").alias("high")).where("times > 1")
    of_set = Window.partitionBy("row")
    # Shingles that no other set has come first without being looked at.
    place = F.col("n") - F.count(F.lit(1)).over(of_set) + F.row_number().over(of_set.orderBy("times", "item"))
    return materialize(each.join(common, "item").withColumn("left", F.col("n") - place + 1)
                       .withColumn("weight", F.sum("times").over(of_set))
                       .where((100 * F.col("left") >= percent * F.col("n")) & (F.col("low") != F.col("high")))
                       .select("item", "row", "n", "component", "left", "weight"), "starts")


def meet_typical(begun: DataFrame) -> DataFrame:
    """Pairs (a, b): each set with the one that has most in common with others, for each of its ``starts``."""
    typical = begun.groupBy("item").agg(F.max_by(F.struct("row", "component"), F.struct("weight", "row")).alias("typical"))
    return begun.join(typical, "item").where("component != typical.component") \
        .select(F.col("row").alias("a"), F.col("typical.row").alias("b")).distinct()


def meet_all(begun: DataFrame, percent: int) -> DataFrame:
    """Pairs (a, b) of sets in different groups that share one of their ``starts`` and can still be alike; none is missed.

    Where they share it bounds their overlap.  The largest group of a shingle meets
    the other groups, but not itself, so its size alone makes no more pairs.
    """
    largest = begun.groupBy("item", "component").agg(F.count(F.lit(1)).alias("size")).groupBy("item").agg(
        F.max_by("component", F.struct("size", "component")).alias("largest"), F.count(F.lit(1)).alias("groups"))
    mixed = materialize(begun.join(largest.where("groups > 1"), "item").select(
        "item", "row", "n", "component", "left", "largest",
        ((100 + percent) * F.col("left") >= 2 * percent * F.col("n")).alias("short")), "mixed")
    x, y = (lambda c: F.col(f"x.{c}")), (lambda c: F.col(f"y.{c}"))
    enough = (100 + percent) * F.least(x("left"), y("left")) >= percent * (x("n") + y("n"))
    first = (x("n") < y("n")) | ((x("n") == y("n")) & (x("row") < y("row")))
    once = first | (y("component") == y("largest"))
    return mixed.where("component != largest").alias("x").join(
        mixed.alias("y"), (x("item") == y("item")) & (x("component") != y("component")) & once
        & F.when(first, x("short")).otherwise(y("short")) & enough) \
        .select(F.greatest(x("row"), y("row")).alias("a"), F.least(x("row"), y("row")).alias("b")).distinct()


def open_candidates(sets: DataFrame, items: DataFrame, percent: int) -> DataFrame:
    """Pairs (a, b) of ``sets`` (row, n, component) in different groups that can still be alike; none is missed."""
    return meet_all(starts(sets, items, percent), percent)


def link_open(sets: DataFrame, groups: DataFrame, items: DataFrame, percent: int) -> DataFrame:
    """``groups`` (id, component), joined by every link between ``sets`` (row, n, component) of different ones.

    The variants of a text resemble the most typical one more than each other, so most of them join
    their group through it.  Only what is still apart then meets all others.
    """
    def joined(links: DataFrame) -> DataFrame:
        return components(groups.select(F.col("id").alias("a"), F.col("component").alias("b")).union(links))

    begun = starts(sets, items, percent)
    links = materialize(verify(meet_typical(begun), items, percent), "verified")
    if not links.isEmpty():
        groups = joined(links)
        now = groups.select(F.col("id").alias("row"), F.col("component").alias("now"))
        begun = materialize(begun.join(now, "row", "left").withColumn("component", F.coalesce("now", "component"))
                            .drop("now"), "starts")
    links = materialize(verify(meet_all(begun, percent), items, percent), "verified")
    return groups if links.isEmpty() else joined(links)


def verify(pairs: DataFrame, items: DataFrame, percent: int) -> DataFrame:
    """The pairs whose full shingle sets have 100 * intersection >= percent * union."""
    same = F.size(F.array_intersect("left", "right"))
    return pairs.join(items.select(F.col("row").alias("a"), F.col("items").alias("left")), "a") \
        .join(items.select(F.col("row").alias("b"), F.col("items").alias("right")), "b") \
        .where(100 * same >= percent * (F.size("left") + F.size("right") - same)).select("a", "b")


def components(links: DataFrame) -> DataFrame:
    """(id, component): the smallest id reachable over ``links`` (a, b), for every linked id.

    Union-find over tables: each pass ties every node's larger neighbours, then
    the node itself, to the smallest id it knows, until the links no longer change.
    """
    links = materialize(links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
                        .where("a != b").distinct(), "links")
    state = None
    while True:
        both = links.union(links.select("b", "a"))
        least = materialize(both.groupBy("a").agg(F.min("b").alias("m")), "least")
        large = materialize(both.where("b > a").join(least, "a")
                            .select(F.col("b").alias("a"), F.least("a", "m").alias("b")).distinct(), "links")
        least = materialize(large.groupBy("a").agg(F.min("b").alias("m")), "least")
        small = large.join(least, "a").where("b != m").select(F.col("b").alias("a"), F.col("m").alias("b"))
        links = materialize(least.select("a", F.col("m").alias("b")).union(small).distinct(), "links")
        seen = links.agg(F.count(F.lit(1)), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if seen == state:
            return links.select(F.col("a").alias("id"), F.col("b").alias("component"))
        state = seen


def near_duplicate_rows(docs: DataFrame, key: str = "doc_id", text: str = "text", words: int = 4,
                        percent: int = 80) -> DataFrame:
    """(id, n_shingles, component, kept) for each row of ``docs``, with ``id`` and ``component`` as by ``row_id``."""
    docs = docs.select(row_id(key, text).alias("id"), F.col(text).alias("text"))
    found = materialize(sketch(docs, words).withColumn("row", F.monotonically_increasing_id()), "sketches")
    full = found.where("n_shingles > 0 and id is not null")
    sets = materialize(full.groupBy("set_id").agg(F.min(F.struct("id", "row", "n_shingles", "bands")).alias("s"))
                       .select("set_id", "s.id", "s.row", F.col("s.n_shingles").alias("n"), "s.bands"), "sets")
    shared = buckets(sets)
    items = shingle_sets(docs, sets, shared.select("row").distinct(), words)
    groups = components(verify(candidates(shared, percent), items, percent))
    groups = link_open(open_sets(shared, groups), groups, items, percent)
    members = groups.select(F.col("id").alias("row"), "component").union(groups.select("component", "component")).distinct()
    linked = materialize(sets.select("set_id", "id", "row").join(members, "row"), "linked")
    least = linked.groupBy("component").agg(F.min("id").alias("least"))
    named = sets.select("set_id", "id").join(linked.join(least, "component").select("set_id", "least"), "set_id", "left") \
        .select("set_id", F.coalesce("least", "id").alias("component"))
    component = F.when((F.col("n_shingles") > 0) & F.col("id").isNotNull(), F.col("component")).otherwise(F.col("id"))
    return found.join(materialize(named, "components"), "set_id", "left").select(
        "id", "n_shingles", component.alias("component"),
        F.coalesce(component == F.col("id"), F.lit(True)).alias("kept"))


def near_duplicates(docs: DataFrame, key: str = "doc_id", text: str = "text", words: int = 4,
                    percent: int = 80) -> DataFrame:
    """(key, n_shingles, component_id, kept) for each row of ``docs``.

    Rows are linked when their sets of ``words``-word shingles overlap by
    ``percent`` of their union.  ``component_id`` is the smallest key reachable,
    and ``kept`` marks its row.  A text without words is linked with nothing;
    a null key stands alone and is kept.  Rows that repeat a key are judged by
    their own texts, and share a result only if these are equal.
    """
    return near_duplicate_rows(docs, key, text, words, percent).select(
        F.col("id.key").alias(key), "n_shingles", F.col("component.key").alias("component_id"), "kept")

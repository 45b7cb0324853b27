"""Alignment of the tokens that two tokenizers make of the same texts.

Both token sequences cover the same bytes, so their ends are two sorted lists.
Merging the lists gives everything: every distinct end closes one overlap of an
A and a B token, and an end that both lists hold closes a group.  The merge path
of a block of texts is cut into equal pieces by binary searches on its
diagonals; the pieces are merged on their own, and groups that reach over a cut
are put together by running counts.

How often an id pair is linked in the whole corpus is counted per block first.
Each block then asks once for each of its pairs, however many texts hold it.
"""

from __future__ import annotations

import hashlib
import json
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import sentencepiece
import tiktoken
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tvpulse.llm.tokens import PATTERN
from tvpulse.session import materialize

BLOCK_CHARS = 1 << 22
PIECE = 1 << 18


def byte_letters() -> dict[str, int]:
    """The printable character by which byte-level vocabularies write each byte."""
    plain = [*range(33, 127), *range(161, 173), *range(174, 256)]
    others = [b for b in range(256) if b not in plain]
    return {chr(b): b for b in plain} | {chr(256 + i): b for i, b in enumerate(others)}


class Vocabulary:
    """The bytes of every token id, and its decimal text with each of two separators."""

    def __init__(self, tokens: dict[int, bytes], between: str, after: str):
        size = max(tokens, default=-1) + 1
        self.bytes = [tokens.get(i, b"") for i in range(size)]
        self.lengths = np.array([len(t) for t in self.bytes], np.int64)
        self.texts = np.array([str(i) + s for s in (between, after) for i in range(size)], object)

    def covers(self, ids: list[int], data: bytes) -> bool:
        return b"".join([self.bytes[i] for i in ids]) == data


class Pair:
    """A byte-level BPE vocabulary (A) and a sentence-piece model (B)."""

    def __init__(self, bpe_json: bytes, piece_model: bytes):
        letters = byte_letters()
        model = json.loads(bpe_json)
        special = {t["content"] for t in model.get("added_tokens", [])}
        ranks = {bytes(letters[c] for c in t): i for t, i in model["model"]["vocab"].items() if t not in special}
        self.bpe = tiktoken.Encoding("bpe", pat_str=PATTERN, mergeable_ranks=ranks, special_tokens={})
        self.pieces = sentencepiece.SentencePieceProcessor(model_proto=piece_model)
        self.a = Vocabulary({i: t for t, i in ranks.items()}, ",", "|")
        self.b = Vocabulary({i: self._piece(i) for i in range(self.pieces.vocab_size())}, ",", ";")

    def _piece(self, i: int) -> bytes:
        piece = self.pieces.id_to_piece(i)
        return bytes([int(piece[1:-1], 16)]) if self.pieces.is_byte(i) else piece.replace("▁", " ").encode()

    def encode(self, text: str | None) -> tuple[list[int], list[int]]:
        """Ids in A and B; none if the text is empty or its tokens don't spell it."""
        if not text:
            return [], []
        a, b, data = self.bpe.encode_ordinary(" " + text), self.pieces.encode(text), b" " + text.encode()
        return (a, b) if self.a.covers(a, data) and self.b.covers(b, data) else ([], [])


@lru_cache(maxsize=1)
def _pair(bpe_json: bytes, piece_model: bytes) -> Pair:
    return Pair(bpe_json, piece_model)


def path_cuts(a: np.ndarray, b: np.ndarray, piece: int) -> Iterator[tuple[int, int]]:
    """Where the merge path of two sorted lists crosses every ``piece``-th diagonal; of equal values A's comes first."""
    for diagonal in range(0, len(a) + len(b), piece):
        low, high = max(0, diagonal - len(b)), min(diagonal, len(a))
        while low < high:
            middle = (low + high) // 2
            if a[middle] <= b[diagonal - middle - 1]:
                low = middle + 1
            else:
                high = middle
        yield low, diagonal - low
    yield len(a), len(b)


def merge_piece(a: np.ndarray, b: np.ndarray, start: tuple[int, int], end: tuple[int, int]) -> tuple[np.ndarray, ...]:
    """Overlaps of one piece of the merge path (positions in A and in B), and those that close a group."""
    (i, j), (k, m) = start, end
    ends_a, ends_b = a[i:k], b[j:m]
    over_b = j + np.searchsorted(ends_b, ends_a)
    over_a = i + np.searchsorted(ends_a, ends_b)
    # An end of A is shared if B has it as well, in this piece or as the first of the next one.
    shared = b[over_b] == ends_a
    # B's end is a new one unless A has it, in this piece or as the last of the piece before.
    new = a[np.minimum(over_a, len(a) - 1)] != ends_b
    if i and len(ends_b):
        new &= ends_b != a[i - 1]
    return (np.concatenate([np.arange(i, k), over_a[new]]), np.concatenate([over_b, np.arange(j, m)[new]]),
            np.arange(i, k)[shared], over_b[shared])


def align(a: np.ndarray, b: np.ndarray, piece: int = PIECE) -> tuple[np.ndarray, ...]:
    """All overlaps of two token sequences with the ends ``a`` and ``b``, and the last tokens of each group."""
    cuts = list(path_cuts(a, b, piece))
    found = [merge_piece(a, b, start, end) for start, end in zip(cuts, cuts[1:])]
    return tuple(map(np.concatenate, zip(*found))) if found else (np.zeros(0, np.int64),) * 4


def group_texts(vocabularies: tuple[Vocabulary, Vocabulary], ids: tuple[np.ndarray, np.ndarray],
                lasts: tuple[np.ndarray, np.ndarray]) -> np.ndarray:
    """Decimal ids with their separators in group order: A's of a group, then B's."""
    out = np.empty(len(ids[0]) + len(ids[1]), object)
    before = np.concatenate([[0], lasts[1] + 1])
    for own, (vocabulary, tokens, last) in enumerate(zip(vocabularies, ids, lasts)):
        closes = np.zeros(len(tokens), np.int64)
        closes[last] = 1
        group = np.cumsum(closes) - closes
        other = lasts[0][group] + 1 if own else before[group]
        out[np.arange(len(tokens)) + other] = vocabulary.texts[tokens + closes * len(vocabulary.bytes)]
    return out


def align_block(pair: Pair, texts: list[str | None]) -> dict[str, object]:
    """Counts and group digest of each text, the id pairs of the block, and which of them each text holds."""
    ids = [pair.encode(t) for t in texts]
    n_a, n_b = (np.array([len(x[k]) for x in ids], np.int64) for k in (0, 1))
    a, b = (np.fromiter((i for x in ids for i in x[k]), np.int64, int(n.sum())) for k, n in ((0, n_a), (1, n_b)))
    ends_a, ends_b = np.cumsum(pair.a.lengths[a]), np.cumsum(pair.b.lengths[b])
    link_a, link_b, last_a, last_b = align(ends_a, ends_b)
    owner = np.repeat(np.arange(len(texts)), n_a)
    rendered = group_texts((pair.a, pair.b), (a, b), (last_a, last_b)).tolist()
    stops = np.cumsum(n_a + n_b).tolist()
    digests = [hashlib.sha256("".join(rendered[i:j])[:-1].encode()).hexdigest() if j > i else ""
               for i, j in zip([0, *stops], stops)]
    size_b = len(pair.b.bytes)
    space = len(pair.a.bytes) * size_b
    held, times = np.unique(owner[link_a] * space + a[link_a] * size_b + b[link_b], return_counts=True)
    pairs, slots = np.unique(held % space, return_inverse=True)
    bounds = np.searchsorted(held, np.arange(len(texts) + 1) * space)
    return {
        "n_a": n_a, "n_b": n_b, "n_groups": np.bincount(owner[last_a], minlength=len(texts)),
        "n_links": np.bincount(owner[link_a], minlength=len(texts)), "groups_sha256": digests,
        "a": pairs // size_b, "b": pairs % size_b,
        "times": np.bincount(slots, weights=times, minlength=len(pairs)).astype(np.int64),
        "slots": packed(slots, bounds, gaps=True), "repeats": packed(times, bounds)}


def packed(values: np.ndarray, bounds: np.ndarray, gaps: bool = False) -> list[bytes]:
    """Each range of ``values`` (rising ones as gaps) as unsigned integers of the least width, which comes first."""
    found = []
    for i, j in zip(bounds.tolist(), bounds[1:].tolist()):
        part = np.diff(values[i:j], prepend=0) if gaps else values[i:j]
        width = np.min_scalar_type(int(part.max())).itemsize if j > i else 1
        found.append(bytes([width]) + part.astype(f"<u{width}").tobytes())
    return found


def unpacked(data: bytes, gaps: bool = False) -> np.ndarray:
    values = np.frombuffer(data, f"<u{data[0]}", offset=1).astype(np.int64)
    return np.cumsum(values) if gaps else values


COUNTS = ("n_a", "n_b", "n_groups", "n_links")


def align_tokens(docs: DataFrame, bpe_file: str, piece_file: str, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Per row of ``docs``: its numbers of tokens, groups and links, and how common its links are.

    A link is a pair of overlapping tokens, and its count is how many links of the
    whole corpus have the same two ids.  ``n_best`` links have the highest count of
    all links of their B id, ``count_sum`` adds up the counts, and ``groups_sha256``
    digests the ids by group.  Texts that are null or empty, or that either
    tokenizer changes, have no tokens: zeros and an empty digest.
    """
    with open(bpe_file, "rb") as bpe, open(piece_file, "rb") as pieces:
        models = bpe.read(), pieces.read()
    slim = docs.select(F.col(key).alias("key"), F.col(text).alias("text"))
    kind = slim.schema["key"].dataType.simpleString()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pair = _pair(*models)
        number = TaskContext.get().partitionId() << 32
        for batch in batches:
            sizes = np.cumsum([len(t.as_buffer()) if t.is_valid else 0 for t in batch.column("text")]) // BLOCK_CHARS
            starts = np.flatnonzero(np.diff(sizes, prepend=-1)).tolist()
            for start, end in zip(starts, [*starts[1:], batch.num_rows]):
                rows = batch.slice(start, end - start)
                found = align_block(pair, rows.column("text").to_pylist())
                number += 1
                wrapped = lambda values: pa.ListArray.from_arrays(pa.array([0, len(values)], pa.int32()), values)
                names = [*COUNTS, "groups_sha256", "slots", "repeats"]
                yield pa.RecordBatch.from_arrays(
                    [pa.array([number], pa.int64()), wrapped(rows.column("key")),
                     *[wrapped(pa.array(found[n])) for n in [*names, "a", "b", "times"]]],
                    ["block", "keys", *names, "a", "b", "times"])

    lists = ", ".join([f"{n} array<long>" for n in COUNTS] + ["groups_sha256 array<string>", "slots array<binary>",
                                                              "repeats array<binary>"])
    blocks = materialize(slim.mapInArrow(
        run, f"block long, keys array<{kind}>, {lists}, a array<long>, b array<long>, times array<long>"), "token-blocks")

    linked = blocks.select("block", F.inline(F.arrays_zip("a", "b", "times")))
    counts = linked.groupBy("a", "b").agg(F.sum("times").alias("count"))
    ranked = counts.withColumn("best", F.col("count") == F.max("count").over(Window.partitionBy("b")))
    answers = (linked.select("block", "a", "b").join(ranked, ["a", "b"]).groupBy("block")
               .agg(F.sort_array(F.collect_list(F.struct("a", "b", "count", "best"))).alias("found"))
               .select("block", F.col("found.count").alias("count"), F.col("found.best").alias("best")))
    asked = blocks.drop("a", "b", "times").join(answers, "block", "left")

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i in range(batch.num_rows):
                row = {n: batch.column(n)[i].values for n in batch.schema.names if n != "block"}
                count, best = (np.zeros(0, np.int64) if row[n] is None else row[n].to_numpy(zero_copy_only=False)
                               for n in ("count", "best"))
                sums = []
                for slots, repeats in zip(row["slots"].to_pylist(), row["repeats"].to_pylist()):
                    at, times = unpacked(slots, gaps=True), unpacked(repeats)
                    sums.append((int(times[best[at].astype(bool)].sum()), int((times * count[at]).sum())))
                n_best, count_sum = zip(*sums)
                yield pa.RecordBatch.from_arrays(
                    [row["keys"], *[row[n] for n in COUNTS], pa.array(n_best, pa.int64()), pa.array(count_sum, pa.int64()),
                     row["groups_sha256"]], ["key", *COUNTS, "n_best", "count_sum", "groups_sha256"])

    return asked.mapInArrow(score, f"key {kind}, " + ", ".join(f"{n} long" for n in (*COUNTS, "n_best", "count_sum"))
                            + ", groups_sha256 string").withColumnRenamed("key", key)

"""Text quality by a factorisation machine.

A text's features are its hashed words, the binned statistics of its structure
and its binned length.  The score is linear in the features plus all pairwise
interactions of their low-rank factors, summed in linear time because the sum
over pairs is half of (square of the sum - sum of the squares).
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from tvpulse.llm.batches import byte_views, map_texts, sample_per_label
from tvpulse.llm.hashing import BYTE_CODES, Hashed, mix, word_bounds

WORD_BITS = 15
BINS = 16
WORD_WEIGHT = 2.0

_KINDS = np.zeros((256, 8))
for _k, _members in enumerate((
        b"ABCDEFGHIJKLMNOPQRSTUVWXYZ", b"abcdefghijklmnopqrstuvwxyz", b"0123456789", b".,;:'\"-?()",
        b"!#$%&*+/<=>@[\\]^_`{|}~", b" \t\r\v\f", b"\n", bytes(range(128, 256)))):
    _KINDS[list(_members), _k] = 1


def structure(data: np.ndarray, starts: np.ndarray, ends: np.ndarray, words: np.ndarray) -> np.ndarray:
    """Statistics of one text, each from 0 to 1 and finest near 0."""
    n = max(len(data), 1)
    kinds = np.bincount(data, minlength=256) @ _KINDS / n
    ordered = np.sort(words)
    m = max(len(words), 1)
    repeats = np.count_nonzero(ordered[1:] == ordered[:-1]) / m
    neighbours = np.count_nonzero(words[1:] == words[:-1]) / m
    word_length = min((ends - starts).mean() / 32, 1) if len(words) else 0
    last = data[ends - 1] if len(words) else data[:0]
    ends_odd = np.count_nonzero((last < 48) & (last != 44) & (last != 46)) / m
    one_byte = np.count_nonzero(ends - starts == 1) / m
    length = min(np.log2(n) / 32, 1)
    return np.array([*kinds, repeats, neighbours, word_length**2, ends_odd, one_byte, length**2])


STATISTICS = 14
ROWS = (1 << WORD_BITS) + STATISTICS * BINS


def features(data: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Distinct feature rows and their values for one text; an empty text has its statistics only.

    A word's value is its share of the text, so a repeated word makes no pairs with its own copies.
    """
    starts, ends = word_bounds(data)
    words = mix(Hashed(data, BYTE_CODES).ranges(starts, ends))
    bins = np.minimum(np.sqrt(structure(data, starts, ends, words)) * BINS, BINS - 1).astype(np.int64)
    distinct, counts = np.unique((words >> np.uint64(64 - WORD_BITS)).astype(np.int64), return_counts=True)
    rows = np.concatenate([distinct, (1 << WORD_BITS) + np.arange(STATISTICS) * BINS + bins])
    values = np.concatenate([counts * (WORD_WEIGHT / max(len(words), 1)), np.ones(STATISTICS)])
    return rows, values.astype(np.float32)


@dataclass
class Machine:
    """``table``: per feature its weight and its factors."""

    bias: float
    table: np.ndarray

    def parts(self, rows: np.ndarray, values: np.ndarray) -> tuple[float, np.ndarray, np.ndarray]:
        picked = self.table[rows] * values[:, None]
        total = picked.sum(axis=0)
        pairs = 0.5 * (total[1:]**2 - np.einsum("ij,ij->j", picked[:, 1:], picked[:, 1:])).sum()
        return self.bias + float(total[0] + pairs), total[1:], picked[:, 1:]

    def score(self, data: np.ndarray) -> float:
        return float(1 / (1 + np.exp(-np.clip(self.parts(*features(data))[0], -30, 30))))


def fit(sample: pa.Table, rank: int = 7, rounds: int = 5, rate: float = 0.05, decay: float = 1e-5) -> Machine:
    """Logistic loss, labels weighted to equal shares, adaptive steps, one text at a time."""
    labels = np.array(sample["label"].to_pylist(), dtype=np.int64)
    texts = [features(t) for t in byte_views(sample["text"])]
    random = np.random.default_rng(7)
    machine = Machine(0.0, np.concatenate(
        [np.zeros((ROWS, 1)), random.normal(0, 0.03, (ROWS, rank))], axis=1).astype(np.float32))
    squares = np.full_like(machine.table, 1e-3)
    weight = len(labels) / (2 * np.maximum(np.bincount(labels, minlength=2), 1))
    for _ in range(rounds):
        for i in random.permutation(len(labels)):
            rows, values = texts[i]
            logit, total, picked = machine.parts(rows, values)
            error = weight[labels[i]] * (1 / (1 + np.exp(-np.clip(logit, -30, 30))) - labels[i])
            slope = np.empty((len(rows), rank + 1), dtype=np.float32)
            slope[:, 0] = error * values
            slope[:, 1:] = error * values[:, None] * (total - picked)
            slope += decay * machine.table[rows]
            squares[rows] += slope**2
            machine.table[rows] -= rate * slope / np.sqrt(squares[rows])
            machine.bias -= rate * 0.1 * error
    return machine


def train(labelled: DataFrame, text: str = "text", label: str = "quality", per_label: int = 1500) -> Machine:
    """Fit on at most ``per_label`` texts of each label (0 and 1), chosen by hash; rows with nulls are left out."""
    return fit(sample_per_label(labelled, label, text, per_label))


def score_quality(docs: DataFrame, machine: Machine, key: str = "doc_id", text: str = "text") -> DataFrame:
    """(key, score) for each row of ``docs``: from 0 to 1, higher for better text.

    A null text scores as an empty one; repeated rows each get their row.
    """
    return map_texts(docs, {key: key}, text, "score double",
                     lambda texts: {"score": [machine.score(t) for t in texts]})

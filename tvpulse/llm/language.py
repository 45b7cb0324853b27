"""Language identification by unigram pieces, summed over all segmentations.

A text's words are runs of non-white-space bytes, A-Z lower-cased, in units of
at most ``UNIT`` bytes.  Each language has a probability for every piece of a
fixed public vocabulary; the probability of a word is the sum over all ways to
cut it into pieces, found by the forward algorithm.  Expectation maximisation
over the same sums fits the piece probabilities.
"""

from __future__ import annotations

import base64
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tvpulse.llm.batches import byte_views, map_texts, sample_per_label
from tvpulse.llm.hashing import LOWER, LOWER_CODES, Hashed, mix, word_bounds

UNIT = 24
PIECE = 8
BLOCK = 20_000
SLOT_BITS = 21
UNKNOWN = "und"


def read_pieces(rank_file: str) -> np.ndarray:
    """The vocabulary's lower-cased pieces of at most ``PIECE`` bytes, packed into integers.

    All single bytes belong to it, so every text has a segmentation.
    """
    with open(rank_file, "rb") as lines:
        tokens = [base64.b64decode(line.split()[0]).strip().lower() for line in lines if line.strip()]
    kept = {t for t in tokens if 0 < len(t) <= PIECE and not any(b in b" \t\n\v\f\r\0" for b in t)}
    kept |= {bytes([b]) for b in range(1, 256)}
    return np.array(sorted(int.from_bytes(t, "big") for t in kept), dtype=np.uint64)


@dataclass
class Model:
    languages: list[str]
    pieces: np.ndarray
    probability: np.ndarray
    present: np.ndarray

    def lookup(self, keys: np.ndarray) -> np.ndarray:
        """Row of each packed piece in ``probability``; row 0 stands for no piece."""
        maybe = np.flatnonzero(self.present[(mix(keys) >> np.uint64(64 - SLOT_BITS)).astype(np.int64)])
        rows = np.zeros(len(keys), dtype=np.int32)
        at = np.minimum(np.searchsorted(self.pieces, keys[maybe]), len(self.pieces) - 1)
        rows[maybe] = np.where(self.pieces[at] == keys[maybe], at + 1, 0)
        return rows


def units(data: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Starts and ends of a text's words, longer ones cut every ``UNIT`` bytes."""
    starts, ends = word_bounds(data)
    if len(starts) and (ends - starts).max() > UNIT:
        parts = -(-(ends - starts) // UNIT)
        step = np.arange(parts.sum()) - np.repeat(np.cumsum(parts) - parts, parts)
        starts = np.repeat(starts, parts) + step * UNIT
        ends = np.minimum(starts + UNIT, np.repeat(ends, parts))
    return starts, ends


def distinct_words(texts: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Distinct words as a zero-padded byte matrix, longest first, with their lengths.

    Also each word occurrence's row in that matrix, and the number of occurrences per text.
    """
    found = [units(t) for t in texts]
    sizes = np.array([len(s) for s, _ in found], dtype=np.int64)
    codes = [mix(Hashed(t, LOWER_CODES).ranges(s, e) + (e - s).astype(np.uint64)) for t, (s, e) in zip(texts, found)]
    if not sizes.sum():
        return np.zeros((0, UNIT), np.uint8), np.zeros(0, int), np.zeros(0, int), sizes
    _, first, where = np.unique(np.concatenate(codes), return_index=True, return_inverse=True)
    base = np.cumsum([0, *map(len, texts)])[:-1]
    starts = np.concatenate([s + b for (s, _), b in zip(found, base)])[first]
    lengths = np.concatenate([e - s for s, e in found])[first]
    order = np.argsort(-lengths, kind="stable")
    place = np.empty_like(order)
    place[order] = np.arange(len(order))
    data = np.concatenate([*texts, np.zeros(UNIT, np.uint8)])
    matrix = LOWER[data[starts[order, None] + np.arange(UNIT)]]
    matrix[matrix == 0] = 255
    return matrix, lengths[order], place[where], sizes


def piece_rows(model: Model, words: np.ndarray, lengths: np.ndarray) -> list[list[tuple[int, np.ndarray]]]:
    """For each end position, (piece length, piece rows) over the words that reach it."""
    wide = words.astype(np.uint64)
    out = []
    for end in range(1, int(lengths[0]) + 1):
        n = int(np.searchsorted(-lengths, -end, side="right"))
        keys, found = np.zeros(n, dtype=np.uint64), []
        for size in range(1, min(PIECE, end) + 1):
            keys = keys | (wide[:n, end - size] << np.uint64(8 * (size - 1)))
            found.append((size, model.lookup(keys)))
        out.append(found)
    return out


def forward(model: Model, pieces: list, n: int) -> np.ndarray:
    """Probability of each prefix of each word, summed over its segmentations."""
    alpha = np.zeros((len(pieces) + 1, n, len(model.languages)))
    alpha[0] = 1
    for end, found in enumerate(pieces, 1):
        for size, rows in found:
            alpha[end, :len(rows)] += alpha[end - size, :len(rows)] * model.probability[rows]
    return alpha


def word_scores(model: Model, words: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Log probability of each word in each language."""
    out = np.zeros((len(words), len(model.languages)))
    for a in range(0, len(words), BLOCK):
        part = lengths[a:a + BLOCK]
        alpha = forward(model, piece_rows(model, words[a:a + BLOCK], part), len(part))
        out[a:a + BLOCK] = np.log(np.maximum(alpha[part, np.arange(len(part))], 1e-300))
    return out


def fit(sample: pa.Table, pieces: np.ndarray, rounds: int = 4, smoothing: float = 0.05) -> Model:
    """Piece probabilities per language from a table of ``label`` and ``text``."""
    labels = sample["label"].to_pylist()
    languages = sorted(set(labels))
    if not languages:
        raise ValueError("no labelled text to learn languages from")
    words, lengths, where, sizes = distinct_words(byte_views(sample["text"]))
    group = np.repeat([languages.index(x) for x in labels], sizes)
    counts = np.zeros((len(words), len(languages)))
    np.add.at(counts, (where, group), 1)
    present = np.zeros(1 << SLOT_BITS, dtype=bool)
    present[(mix(pieces) >> np.uint64(64 - SLOT_BITS)).astype(np.int64)] = True
    sized = np.ceil(np.log2(pieces.astype(np.float64) + 1) / 8)
    start = np.exp(-2.0 * sized)
    probability = np.zeros((len(pieces) + 1, len(languages)))
    probability[1:] = (start / start.sum())[:, None]
    model = Model(languages, pieces, probability, present)
    for _ in range(rounds):
        expected = np.zeros_like(probability)
        for a in range(0, len(words), BLOCK):
            part, weight = lengths[a:a + BLOCK], counts[a:a + BLOCK]
            found = piece_rows(model, words[a:a + BLOCK], part)
            alpha = forward(model, found, len(part))
            beta = np.zeros_like(alpha)
            at = np.arange(len(part))
            beta[part, at] = weight / np.maximum(alpha[part, at], 1e-300)
            for end in range(len(found), 0, -1):
                for size, rows in found[end - 1]:
                    n = len(rows)
                    flow = beta[end, :n] * model.probability[rows]
                    beta[end - size, :n] += flow
                    used = alpha[end - size, :n] * flow
                    for k in range(len(languages)):
                        expected[:, k] += np.bincount(rows, used[:, k], len(expected))
        expected[1:] += smoothing
        expected[0] = 0
        model.probability = expected / expected.sum(axis=0)
    return model


def train(labelled: DataFrame, rank_file: str, text: str = "text", language: str = "lang",
          per_language: int = 400) -> Model | None:
    """Fit a model on at most ``per_language`` texts of each language, chosen by hash; none without such texts."""
    sample = sample_per_label(labelled, language, text, per_language)
    return fit(sample, read_pieces(rank_file)) if sample.num_rows else None


def identify(docs: DataFrame, model: Model | None, key: str = "doc_id", text: str = "text",
             keep_text: bool = False) -> DataFrame:
    """(key, lang_pred, score) for each row of ``docs``, from its whole text.

    ``score`` is the probability of the predicted language among the learned
    ones.  A null text, and one without any letter, is ``und`` with score 0, and so
    is every text without a model.  Repeated rows each get their row.  With
    ``keep_text`` there is a column ``text`` as well, which saves sending long texts
    to Python twice.
    """
    texts = ["text"] if keep_text else []
    if model is None:
        return docs.select(key, *[F.col(text).alias(t) for t in texts], F.lit(UNKNOWN).alias("lang_pred"), F.lit(0.0).alias("score"))

    def compute(texts: list[np.ndarray]) -> dict[str, object]:
        words, lengths, where, sizes = distinct_words(texts)
        scores = word_scores(model, words, lengths)
        total = np.zeros((len(texts), len(model.languages)))
        for k in range(len(model.languages)):
            total[:, k] = np.bincount(np.repeat(np.arange(len(texts)), sizes), scores[where, k], len(texts))
        best = total.argmax(axis=1)
        share = 1 / np.exp(total - total.max(axis=1, keepdims=True)).sum(axis=1)
        return {"language": [model.languages[b] for b in best], "likelihood": share}

    lettered = F.coalesce(F.col(text).rlike(r"\p{L}"), F.lit(False))
    found = map_texts(docs, {key: key, "lettered": lettered}, text, "language string, likelihood double", compute,
                      keep_text)
    return found.select(
        key, *texts,
        F.when(F.col("lettered"), F.col("language")).otherwise(UNKNOWN).alias("lang_pred"),
        F.when(F.col("lettered"), F.col("likelihood")).otherwise(0.0).alias("score"))

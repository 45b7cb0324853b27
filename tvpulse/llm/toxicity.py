"""Toxicity by a small bidirectional gated recurrent network with attention.

A word enters the network with three values, learned first: how much more often
the word, its first characters and its last characters occur in toxic texts
than in others, so misspelt and unseen words still say something.  The network reads windows of ``WINDOW``
words that overlap by ``OVERLAP``, pools them by attention, and a text scores
as its worst window: a short insult counts however long the text is.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from tvpulse.llm.batches import byte_views, map_texts, sample_per_label
from tvpulse.llm.hashing import LOWER_CODES, Hashed, mix, word_bounds

WINDOW = 40
OVERLAP = 8
WORD_BITS = 16
CHAR_BITS = 13
EDGE = 3
SIZE = 8
BLOCK = 2048
CLEAN_WINDOWS = 6
FOLDS = 5
_PUNCTUATION = np.zeros(256, dtype=bool)
_PUNCTUATION[list(b"!\"#$%&'()*+,-./:;<=>?@[\\]^_`{|}~")] = True


def word_rows(data: np.ndarray) -> np.ndarray:
    """Three table rows per word: the word, its first and its last characters.  Row 0 is for padding."""
    starts, ends = word_bounds(data)
    for _ in range(2):
        ends = ends - (_PUNCTUATION[data[ends - 1]] & (ends - starts > 1))
        starts = starts + (_PUNCTUATION[data[starts]] & (ends - starts > 1))
    hashed = Hashed(data, LOWER_CODES)
    out = np.empty((len(starts), 3), dtype=np.int32)
    at = 1
    for k, (a, b, bits) in enumerate((
            (starts, ends, WORD_BITS), (starts, np.minimum(starts + EDGE, ends), CHAR_BITS),
            (np.maximum(ends - EDGE, starts), ends, CHAR_BITS))):
        out[:, k] = at + (mix(hashed.ranges(a, b)) >> np.uint64(64 - bits)).astype(np.int32)
        at += 1 << bits
    return out


ROWS = 1 + (1 << WORD_BITS) + 2 * (1 << CHAR_BITS)


def windows(texts: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Table rows of all words, the words of all overlapping windows, and the text of each window.

    The last word is the padding.  An empty text has one empty window.
    """
    rows = [word_rows(t) for t in texts]
    sizes = np.array([len(r) for r in rows], dtype=np.int64)
    counts = np.maximum(1, -(-(sizes - OVERLAP) // (WINDOW - OVERLAP)))
    owner = np.repeat(np.arange(len(texts)), counts)
    place = np.arange(counts.sum()) - np.repeat(np.cumsum(counts) - counts, counts)
    base = np.cumsum(sizes) - sizes
    within = place * (WINDOW - OVERLAP) + np.arange(WINDOW)[:, None]
    index = np.where(within < sizes[owner], base[owner] + within, sizes.sum())
    return np.concatenate([*rows, np.zeros((1, 3), np.int32)]), index, owner


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(0.5 * x)


@dataclass
class Network:
    """Weights by name; those of the two directions are stacked on the first axis.

    Arrays run over windows on their last axis, which keeps each step's rows contiguous.
    """

    evidence: np.ndarray
    weights: dict[str, np.ndarray]

    def run(self, values: np.ndarray, index: np.ndarray) -> tuple[np.ndarray, dict]:
        """Logit of each window, and what the backward pass needs.

        ``values`` holds three values per word, ``index`` the words of each window in a column.
        """
        w, n = self.weights, index.shape[1]
        words = np.ascontiguousarray(values[index].transpose(0, 2, 1))
        real = (index < len(values) - 1).astype(np.float32)
        states = np.zeros((2, WINDOW + 1, SIZE, n), dtype=np.float32)
        gates = np.empty((2, WINDOW, 3 * SIZE, n), dtype=np.float32)
        for d in (0, 1):
            for t in range(WINDOW):
                at = t if d == 0 else WINDOW - 1 - t
                before, gate = states[d, t], gates[d, t]
                inputs = w["inputs"][d] @ words[at] + w["bias"][d][:, None]
                gate[:2 * SIZE] = _sigmoid(inputs[:2 * SIZE] + w["gates"][d] @ before)
                gate[2 * SIZE:] = np.tanh(inputs[2 * SIZE:] + w["candidate"][d] @ (gate[:SIZE] * before))
                states[d, t + 1] = before + real[at] * (1 - gate[SIZE:2 * SIZE]) * (gate[2 * SIZE:] - before)
        hidden = np.concatenate([states[0, 1:], states[1, :0:-1]], axis=1)
        attention = np.einsum("thn,h->tn", hidden, w["attend"]) - 30 * (1 - real)
        attention = np.exp(attention - attention.max(axis=0))
        attention /= attention.sum(axis=0)
        pooled = (attention[:, None] * hidden).sum(axis=0)
        return w["out"][:-1] @ pooled + w["out"][-1], {
            "words": words, "real": real, "states": states, "gates": gates, "hidden": hidden,
            "attention": attention, "pooled": pooled}

    def slopes(self, error: np.ndarray, kept: dict) -> dict[str, np.ndarray]:
        """Gradients of the loss, given its slope by each window's logit."""
        w, n = self.weights, len(error)
        out = {k: np.zeros_like(v) for k, v in w.items()}
        out["out"][:-1], out["out"][-1] = kept["pooled"] @ error, error.sum()
        to_pooled = w["out"][:-1, None] * error
        to_weight = np.einsum("hn,thn->tn", to_pooled, kept["hidden"])
        to_score = kept["attention"] * (to_weight - (kept["attention"] * to_weight).sum(axis=0))
        out["attend"] = np.einsum("tn,thn->h", to_score, kept["hidden"])
        to_hidden = kept["attention"][:, None] * to_pooled + to_score[:, None] * w["attend"][:, None]
        for d in (0, 1):
            carried = np.zeros((SIZE, n), dtype=np.float32)
            for t in range(WINDOW - 1, -1, -1):
                at = t if d == 0 else WINDOW - 1 - t
                before, gate = kept["states"][d, t], kept["gates"][d, t]
                reset, keep, new = gate[:SIZE], gate[SIZE:2 * SIZE], gate[2 * SIZE:]
                total = carried + to_hidden[at, d * SIZE:(d + 1) * SIZE]
                moved = total * kept["real"][at]
                to_new = moved * (1 - keep) * (1 - new**2)
                to_reset_state = w["candidate"][d].T @ to_new
                to_both = np.concatenate([to_reset_state * before * reset * (1 - reset),
                                          moved * (before - new) * keep * (1 - keep)])
                carried = total - moved * (1 - keep) + to_reset_state * reset + w["gates"][d].T @ to_both
                out["gates"][d] += to_both @ before.T
                out["candidate"][d] += to_new @ (reset * before).T
                to_inputs = np.concatenate([to_both, to_new])
                out["inputs"][d] += to_inputs @ kept["words"][at].T
                out["bias"][d] += to_inputs.sum(axis=1)
        return out

    def logits(self, values: np.ndarray, index: np.ndarray) -> np.ndarray:
        return np.concatenate([self.run(values, index[:, a:a + BLOCK])[0] for a in range(0, index.shape[1], BLOCK)])

    def score(self, texts: list[np.ndarray]) -> np.ndarray:
        """Each text's highest window score, from 0 to 1."""
        rows, index, owner = windows(texts)
        best = np.full(len(texts), -np.inf)
        np.maximum.at(best, owner, self.logits(self.evidence[rows], index))
        return 1 / (1 + np.exp(-np.clip(best, -30, 30)))


def word_evidence(texts: list[np.ndarray], labels: np.ndarray) -> np.ndarray:
    """Log odds of each table row by the number of toxic and other texts that hold it, near 0 for rare ones."""
    total = np.array([np.sum(labels == 0), np.sum(labels == 1)]) + 1.0
    seen = np.repeat((2 * total / total.sum())[:, None], ROWS, axis=1)
    for text, label in zip(texts, labels):
        seen[int(label), np.unique(word_rows(text))] += 1
    odds = np.log(seen[1] / total[1]) - np.log(seen[0] / total[0])
    odds[0] = 0
    return odds.astype(np.float32)


def new_network(evidence: np.ndarray) -> Network:
    random = np.random.default_rng(3)
    shapes = {"inputs": (2, 3 * SIZE, 3), "bias": (2, 3 * SIZE), "gates": (2, 2 * SIZE, SIZE),
              "candidate": (2, SIZE, SIZE), "attend": (2 * SIZE,), "out": (2 * SIZE + 1,)}
    weights = {k: random.normal(0, 0.3, s).astype(np.float32) for k, s in shapes.items()}
    weights["bias"][:], weights["out"][-1] = 0, -2
    return Network(evidence, weights)


def fit(sample: pa.Table, rounds: int = 8, batch: int = 64, rate: float = 0.02) -> Network:
    """Fit on whole texts: only the window that scores highest in a toxic text carries its label.

    A word's evidence comes from the other texts of the sample, as it will for
    unseen texts.  Each round scores all windows, then takes steps (Adam) on every toxic
    text's best window and on the worst windows of the others.
    """
    labels = np.array(sample["label"].to_pylist(), dtype=np.float32)
    texts = byte_views(sample["text"])
    network, random = new_network(word_evidence(texts, labels)), np.random.default_rng(5)
    if not len(labels):
        return network
    rows, index, owner = windows(texts)
    values = np.zeros((len(rows), 3), dtype=np.float32)
    fold = np.append(np.repeat(np.arange(len(texts)), [len(word_rows(t)) for t in texts]) % FOLDS, FOLDS)
    for k in range(FOLDS):
        rest = [i for i in range(len(texts)) if i % FOLDS != k]
        values[fold == k] = word_evidence([texts[i] for i in rest], labels[rest])[rows[fold == k]]
    first = {k: np.zeros_like(v) for k, v in network.weights.items()}
    second = {k: np.zeros_like(v) for k, v in network.weights.items()}
    step = 0
    for _ in range(rounds):
        order = np.lexsort((-network.logits(values, index), owner))
        place = np.arange(len(order)) - np.searchsorted(owner[order], owner[order])
        chosen = order[place < np.where(labels[owner[order]] > 0, 1, CLEAN_WINDOWS)]
        for part in np.array_split(random.permutation(len(chosen)), max(1, len(chosen) // batch)):
            picked, target = index[:, chosen[part]], labels[owner[chosen[part]]]
            logit, kept = network.run(values, picked)
            error = ((1 / (1 + np.exp(-logit)) - target) / len(part)).astype(np.float32)
            step += 1
            for k, slope in network.slopes(error, kept).items():
                first[k] += 0.1 * (slope - first[k])
                second[k] += 0.01 * (slope**2 - second[k])
                network.weights[k] -= (rate * first[k] / (1 - 0.9**step)
                                       / (np.sqrt(second[k] / (1 - 0.99**step)) + 1e-7)).astype(np.float32)
    return network


def train(labelled: DataFrame, text: str = "text", label: str = "toxic", per_label: int = 600) -> Network:
    """Fit on at most ``per_label`` texts of each label (0 and 1), chosen by hash; rows with nulls are left out."""
    return fit(sample_per_label(labelled, label, text, per_label))


def score_toxicity(docs: DataFrame, network: Network, key: str = "doc_id", text: str = "text") -> DataFrame:
    """(key, score) for each row of ``docs``: from 0 to 1, higher for more toxic text.

    Every word of a text is read.  A null text scores as an empty one;
    repeated rows each get their row.
    """
    return map_texts(docs, {key: key}, text, "score double", lambda texts: {
        "score": np.concatenate([network.score(texts[a:a + 256]) for a in range(0, len(texts), 256)] or [np.zeros(0)])})

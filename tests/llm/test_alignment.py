"""Token alignment on small, made-up texts against a pair-by-pair comparison."""

import hashlib
import os
import random
from collections import Counter

import numpy as np
import pytest
import sentencepiece
from tokenizers import Tokenizer

from tvpulse.llm import alignment


@pytest.fixture(scope="module")
def files():
    return [os.path.join(os.environ["TOKENIZER_DIR"], n) for n in ("byte_bpe_50k.json", "piece_bpe_32k.model")]


def token_spans(files, text):
    """(id, start, end) of the tokens of both public libraries, or nothing where they change the text."""
    if not text:
        return [], []
    tokenizer = Tokenizer.from_file(files[0])
    tokenizer.encode_special_tokens = True
    letters = alignment.byte_letters()
    model = sentencepiece.SentencePieceProcessor(model_file=files[1])
    a = [(i, bytes(letters[c] for c in tokenizer.id_to_token(i)))
         for i in tokenizer.encode(" " + text, add_special_tokens=False).ids]
    b = [(i, bytes([int(p[3:5], 16)]) if model.is_byte(i) else p.replace("▁", " ").encode())
         for i in model.encode(text) for p in [model.id_to_piece(i)]]
    if any(b"".join(t for _, t in x) != (" " + text).encode() for x in (a, b)):
        return [], []
    ends = [np.cumsum([len(t) for _, t in x]).tolist() for x in (a, b)]
    return [[(i, e - len(t), e) for (i, t), e in zip(x, y)] for x, y in zip((a, b), ends)]


def expected(files, texts):
    spans = [token_spans(files, t) for t in texts]
    links = [[(i, j) for i, s, e in a for j, u, v in b if s < v and u < e] for a, b in spans]
    count = Counter(link for found in links for link in found)
    best = {}
    for (_, j), n in count.items():
        best[j] = max(best.get(j, 0), n)
    for (a, b), found in zip(spans, links):
        shared = sorted({e for _, _, e in a} & {e for _, _, e in b})
        groups = [[[str(i) for i, s, e in x if low <= s and e <= high] for x in (a, b)] for low, high in zip([0, *shared], shared)]
        text = ";".join("|".join(",".join(ids) for ids in g) for g in groups)
        yield (len(a), len(b), len(groups), len(found), sum(count[x] == best[x[1]] for x in found),
               sum(count[x] for x in found), hashlib.sha256(text.encode()).hexdigest() if a else "")


TEXTS = [None, "", "the house", "the house", " the  house\n\n", "Grüße, 漢字 und Ελλάδα!", "a▁b", "<|endoftext|> </s> <0x41>", "🙂🙂 é",
         "\x00\x01", "​word﻿", "naïve ﬁnd ½ ㍿", "don't we'll 12345 -- ...", "x" * 300]


def test_counts_equal_those_of_all_token_pairs(spark, files, monkeypatch):
    picked = random.Random(3)
    words = "the house in Grüßen αβγ 漢字 running 's 1234 ,,, (of) übermorgen\t \n".split(" ")
    texts = TEXTS + [" ".join(picked.choice(words) for _ in range(60)) for _ in range(30)]
    rows = [(i, t, 7) for i, t in enumerate(texts)]
    df = spark.createDataFrame(rows, "doc_id long, text string, key int").repartition(3)
    found = {r.doc_id: tuple(r)[1:] for r in alignment.align_tokens(df, *files).collect()}
    assert found == dict(enumerate(expected(files, texts)))


def test_blocks_and_pieces_of_any_size_agree(files):
    with open(files[0], "rb") as a, open(files[1], "rb") as b:
        pair = alignment.Pair(a.read(), b.read())
    text = "Der Übermut tut selten gut, said the fox to 漢字. " * 20
    ids = pair.encode(text)
    ends = [np.cumsum(v.lengths[np.array(x)]) for v, x in zip((pair.a, pair.b), ids)]
    whole = sorted(zip(*alignment.align(*ends)[:2]))
    for piece in (1, 2, 7, 100):
        found = alignment.align(*ends, piece=piece)
        assert sorted(zip(*found[:2])) == whole
        assert [f.tolist() for f in found[2:]] == [f.tolist() for f in alignment.align(*ends)[2:]]


def test_an_empty_table_and_repeated_or_missing_ids(spark, files):
    empty = spark.createDataFrame([], "doc_id long, text string")
    assert alignment.align_tokens(empty, *files).collect() == []
    rows = spark.createDataFrame([(None, "one two"), (None, "one two"), (3, None)], "doc_id long, text string")
    assert sorted((r.doc_id or 0, r.n_a) for r in alignment.align_tokens(rows, *files).collect()) == [(0, 2), (0, 2), (3, 0)]

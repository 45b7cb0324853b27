"""Corpus operators on small, made-up rows against brute force and exact round trips."""

import os
import random
from collections import Counter

import numpy as np
import pytest
import tiktoken
from pyspark.sql import functions as F

import corpus_pipeline
from tests.test_plans import plan_text
from tvpulse import session
from tvpulse.llm import fingerprints, language, mixing, neardup, neighbours, quality, substrings, tokens, urls

WORDS = [a + b for a in "ba de ki lo mu ne po ra su ti".split() for b in "na ré shi to 漢 vu".split()]


def prose(seed, n):
    picked = random.Random(seed)
    return " ".join(picked.choice(WORDS) for _ in range(n))


@pytest.fixture(scope="module")
def docs(spark):
    shared = prose(99, 70)
    near = prose(3, 120).split(" ")
    texts = [prose(1, 80), prose(1, 80), None, "", "  \n", "one two", "ONE two", "x" * 900, prose(4, 60) + shared,
             shared + prose(5, 60), " ".join(near), " ".join(near[:-4] + ["end"]), prose(8, 30_000), "a\x1c b\u3000c 's"]
    rows = [(i, t, None if i % 5 == 0 else "s1", i) for i, t in enumerate(texts)]
    return spark.createDataFrame(rows, "doc_id long, text string, source string, key long")


def test_tokens_equal_the_public_encoder_and_decode_to_the_text(docs):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken")
    whole = tiktoken.Encoding("t", pat_str=tokens.PATTERN, mergeable_ranks=tokens.read_ranks(path), special_tokens={})
    text = {r.doc_id: r.text or "" for r in docs.collect()}
    rows = tokens.decode(tokens.encode(docs, path), path).collect()
    assert sorted(r.doc_id for r in rows) == sorted(text)
    for r in rows:
        assert np.frombuffer(r.ids, "<u4").tolist() == whole.encode_ordinary(text[r.doc_id])
        assert bytes(r.decoded) == text[r.doc_id].encode()


def test_long_runs_without_spaces_are_cut_once_and_stitched():
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken")
    codec = tokens.Codec(tokens.read_ranks(path))
    picked = random.Random(2)
    mixed = "".join(picked.choice(["漢字", "x1", "'s", "'", "don't", "42", "—", "é", "!?"]) for _ in range(150_000))
    for text in (mixed, "ab" * 100_000 + "1" + "cd" * 50_000 + " end", " " * 80_000 + "x" + "\n" * 40_000):
        chunks = list(tokens.cut(text))
        assert len(chunks) > 1 and sum(len(body) for _, body, _, _ in chunks) < 1.1 * len(text)
        parts = [dict(zip(("ids", "head", "tail"), tokens.encode_chunk(codec, *c[1:])), step=c[3]) for c in chunks]
        assert tokens.stitch(parts) == codec.encode(text)


def test_repeated_strings_go_and_the_rest_stays(docs):
    length = 200
    data = {r.doc_id: (r.text or "").encode() for r in docs.collect()}
    seen = Counter(b[i:i + length] for b in data.values() for i in range(len(b) - length + 1))
    for r in substrings.remove_repeats(docs, length).collect():
        b = data[r.doc_id]
        gone = np.zeros(len(b), bool)
        for i in range(len(b) - length + 1):
            if seen[b[i:i + length]] > 1:
                gone[i:i + length] = True
        assert bytes(r.kept) == np.frombuffer(b, np.uint8)[~gone].tobytes() and r.n_removed == gone.sum()


def test_near_duplicates_share_the_smallest_id(docs):
    rows = {r.doc_id: r for r in neardup.near_duplicates(docs).collect()}
    assert {i: r.component_id for i, r in rows.items() if r.component_id != i} == {1: 0, 6: 5, 11: 10}
    assert [rows[i].n_shingles for i in (2, 3, 4, 5)] == [0, 0, 0, 1]
    assert all(r.kept == (r.component_id == i) for i, r in rows.items())


def test_components_of_a_long_chain(spark):
    links = spark.createDataFrame([(i, i + 1) for i in range(60)] + [(100, 101), (101, 100)], "a long, b long")
    found = {r.id: r.component for r in neardup.components(links).collect()}
    assert all(found.get(i, i) == 0 for i in range(61)) and found[101] == 100


def test_mix_repeats_rows_at_the_given_rates(spark):
    many = spark.range(20_000).select(
        F.col("id").alias("doc_id"), F.lit("t").alias("text"), F.when(F.col("id") % 2 == 0, "a").alias("source"))
    rates = spark.createDataFrame([("a", 0.5), (None, 3.0)], "source string, rate double")
    found = {r.source: r["count"] for r in mixing.mix_sources(many, rates).groupBy("source").count().collect()}
    assert abs(found["a"] - 5_000) < 400 and abs(found[None] - 30_000) < 900


def test_url_rules(spark):
    pages = spark.createDataFrame(enumerate([
        None, "net/", "http://A.Net/x?y", "http://net", "s://a.example.net/en/1", "s://notnet/", "s://b.org/fr/#a"]),
        "page_id long, url string")
    rules = spark.createDataFrame([("net", "/", "block"), ("example.net", "/en/", "allow"), ("org", "/fr/", "allow")],
                                  "host string, path string, verdict string")
    found = {r.page_id: (r.rule, r.verdict) for r in urls.judge_urls(pages, rules).collect()}
    free = (None, "allow")
    assert found == {0: free, 1: free, 2: ("net/", "block"), 3: free, 4: ("example.net/en/", "allow"), 5: free,
                     6: ("org/fr/", "allow")}


def test_fingerprints_compare_each_text_with_the_next(docs):
    rows = {r.doc_id: r for r in fingerprints.compare_in_order(docs).collect()}
    text = {r.doc_id: r.text or "" for r in docs.collect()}
    assert rows.keys() == text.keys() and rows[0].fingerprint == rows[1].fingerprint and rows[1].near_next == 1
    for i, r in rows.items():
        cut = len(text[i]) // 3
        assert r.edited == text[i][:len(text[i]) - cut] + text[(i - 1) % len(text)][:cut]


def test_neighbours_reach_nine_tenths_of_brute_force(spark):
    vectors = np.random.default_rng(1).normal(size=(3000, 16))
    rows = [(i, v.tolist()) for i, v in enumerate(vectors)] + [(5000, None), (5001, [0.0] * 16), (5020, [None] * 16)]
    df = spark.createDataFrame(rows, "vec_id long, embedding array<double>")
    found = neighbours.nearest(df, df.where("vec_id % 100 = 0"), k=10).toPandas()
    hits = 0
    for query, group in found.groupby("query_id"):
        score = vectors @ vectors[query]
        score[query] = -np.inf
        hits += len(set(np.argsort(-score)[:10]) & set(group["vec_id"]))
    assert found["query_id"].nunique() == 30 and hits >= 270


def test_language_of_texts_without_letters_is_unknown(spark):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken")
    learn = spark.createDataFrame([("the house and the garden", "en"), ("das Haus und der Garten", "de")],
                                  "text string, lang string")
    asked = spark.createDataFrame([(1, "the garden"), (2, "der Garten"), (3, None), (4, "12 !")], "doc_id long, text string")
    found = language.identify(asked, language.train(learn, path))
    assert {r.doc_id: r.lang_pred for r in found.collect()} == {1: "en", 2: "de", 3: "und", 4: "und"}


def test_no_near_duplicate_is_missed_in_a_large_bucket(spark):
    # Made-up variants that resemble only the text with the largest id, not each other.
    picked = random.Random(5)
    base = prose(21, 123).split(" ")
    texts = []
    for i in range(300):
        words = list(base)
        for at in picked.sample(range(4, 119, 6), 3):
            words[at] = f"w{i}"
        texts.append(words)
    texts.append(base)
    sets = [{tuple(w[k:k + 4]) for k in range(len(w) - 3)} for w in texts]
    group = list(range(len(sets)))
    for i in range(len(sets)):
        for j in range(i):
            if 100 * len(sets[i] & sets[j]) >= 80 * len(sets[i] | sets[j]) and group[i] != group[j]:
                old, new = max(group[i], group[j]), min(group[i], group[j])
                group = [new if g == old else g for g in group]
    assert len(set(group)) == 1
    df = spark.createDataFrame([(i, " ".join(w)) for i, w in enumerate(texts)], "doc_id long, text string")
    assert {r.doc_id: r.component_id for r in neardup.near_duplicates(df).collect()} == dict(enumerate(group))


def test_a_passage_in_many_texts_loads_no_bucket_more_than_others(spark, monkeypatch):
    seen = []
    whole = substrings.repeated

    def watched(emitted):
        seen.append([(r.bucket, len(r.names) // 8) for r in emitted.collect()])
        return whole(emitted)

    monkeypatch.setattr(substrings, "repeated", watched)
    monkeypatch.setattr(substrings, "BUCKET_BYTES", 1 << 18)
    shared = prose(31, 80)
    size = len(shared.encode())
    texts = [(i, f"{prose(1000 + i, 100)}{i:04}|{shared}|{i:04}{prose(9000 + i, 100)}") for i in range(2000)]
    found = substrings.remove_repeats(spark.createDataFrame(texts, "doc_id long, text string")).collect()
    # Besides the passage and its two bars, three digits on either side equal those of other texts.
    assert len(found) == 2000 and all(r.n_removed == size + 8 for r in found)
    for rows in seen:
        buckets = Counter(b for b, _ in rows)
        assert max(buckets.values()) <= 20
    loads = Counter()
    for bucket, n in seen[0]:
        loads[bucket] += n
    assert len(loads) > 4 and max(loads.values()) < 1.5 * min(loads.values())


def test_quality_pairs_no_word_with_its_own_copies():
    machine = quality.Machine(0.0, np.random.default_rng(3).normal(0, 0.3, (quality.ROWS, 5)))
    data = np.frombuffer(b"buy now buy now buy buy cheap", np.uint8)
    value = Counter()
    for row, v in zip(*quality.features(data)):
        value[row] += v
    rows = sorted(value)
    logit = sum(machine.table[r, 0] * value[r] for r in rows)
    for i, a in enumerate(rows):
        for b in rows[:i]:
            logit += machine.table[a, 1:] @ machine.table[b, 1:] * value[a] * value[b]
    assert machine.score(data) == pytest.approx(1 / (1 + np.exp(-logit)), abs=1e-6)


def test_different_texts_under_one_id_are_different_documents(spark):
    a, b, c = prose(41, 90), prose(42, 90), prose(43, 90)
    rows = [(1, a), (1, b), (1, b), (1, c), (2, b + " end"), (3, c + " end"), (3, prose(44, 90)), (None, a)]
    df = spark.createDataFrame(rows, "doc_id long, text string")
    left = corpus_pipeline.keep_one_of_each_group(spark, df, "").collect()
    assert Counter(map(tuple, left)) == Counter([(1, a), (1, b), (1, c), (3, prose(44, 90)), (None, a)])
    groups = Counter((r.doc_id, r.component_id, r.kept) for r in neardup.near_duplicates(df, words=5).collect())
    assert groups == {(1, 1, True): 4, (2, 1, False): 1, (3, 1, False): 1, (3, 3, True): 1, (None, None, True): 1}


def test_missing_languages_are_filled_in_and_reach_the_tokens(spark, scratch):
    rows = [(1, "the house and the garden", "en"), (2, "das Haus und der Garten", "de"), (3, "the garden", None),
            (4, "der Garten", None), (5, "12 !", None), (6, "der Garten", "en")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    docs.write.parquet(f"{scratch}/documents.parquet")
    known = corpus_pipeline.keep_known_languages(spark, docs, scratch)
    found = corpus_pipeline.encode_texts(spark, known, scratch).collect()
    assert {r.doc_id: r.lang for r in found} == {1: "en", 2: "de", 3: "en", 4: "de", 6: "en"}


STAGE_COLUMNS = "doc_id long, text string, lang string, source string, n_chars long, lang_pred string, _id int, row string, id int, kept int"


def test_stages_take_empty_tables_and_any_further_columns(spark, scratch):
    passage = prose(51, 60)
    # The characters before the passage differ in their first byte only, so a part of each is repeated.
    texts = [f"漢 \ufffd é{passage} {prose(53, 40)}", f"{prose(54, 40)} ĩ{passage}漢", prose(52, 90), prose(52, 90), None, "12"]
    rows = [(i, t, "en" if i < 3 else None, "s", len(t or ""), "x", 7, "r", 8, 9) for i, t in enumerate(texts)]
    for name, docs in (("full", spark.createDataFrame(rows, STAGE_COLUMNS)), ("empty", spark.createDataFrame([], STAGE_COLUMNS))):
        docs.write.parquet(f"{scratch}/{name}/documents.parquet")
        for _, stage in corpus_pipeline.STAGES[:-1]:
            columns = docs.columns
            docs = stage(spark, docs, f"{scratch}/{name}").checkpoint()
            assert docs.columns == columns
            if stage is corpus_pipeline.cut_repeated_passages:
                left = {r.doc_id: r.text for r in docs.collect()}
                assert left == ({} if name == "empty" else {
                    0: f"漢 \ufffd  {prose(53, 40)}", 1: f"{prose(54, 40)} 漢", 2: prose(52, 90)})
        assert corpus_pipeline.encode_texts(spark, docs, "").columns == ["doc_id", "lang", "n_tokens", "ids"]


def test_no_language_is_learned_from_nothing(spark):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken")
    learn = spark.createDataFrame([("the house", None), (None, "en")], "text string, lang string")
    asked = spark.createDataFrame([(1, "the garden")], "doc_id long, text string")
    assert [tuple(r) for r in language.identify(asked, language.train(learn, path)).collect()] == [(1, "und", 0.0)]


def test_open_candidates_hold_every_link_but_not_all_pairs_of_a_common_passage(spark):
    picked = random.Random(17)
    passage = list(range(70))
    sets = [passage + [1000 * i + k for k in range(1, 31)] for i in range(1, 150)]
    for i in range(40):
        near = [v for v in sets[i] if picked.random() > 0.08]
        sets.append(near + [10**6 + 100 * i + k for k in range(picked.randrange(12))])
    links = {(i, j) for i in range(len(sets)) for j in range(i)
             if 100 * len({*sets[i]} & {*sets[j]}) >= 80 * len({*sets[i]} | {*sets[j]})}
    items = spark.createDataFrame(list(enumerate(sets)), "row long, items array<long>")
    apart = items.selectExpr("row", "size(items) as n", "row as component")
    found = {tuple(p) for p in neardup.open_candidates(apart, items, 80).collect()}
    assert 20 < len(links) and links <= found and len(found) < 2 * len(links)
    assert {tuple(p) for p in neardup.verify(spark.createDataFrame(list(found), "a long, b long"), items, 80).collect()} == links


def test_variants_of_a_text_do_not_all_meet_each_other(spark, monkeypatch):
    # Made-up variants that resemble only the text with the largest id.
    picked, base = random.Random(8), prose(22, 123).split(" ")
    texts = []
    for i in range(120):
        words = list(base)
        for at in picked.sample(range(4, 119, 6), 3):
            words[at] = f"w{i}"
        texts.append((i, " ".join(words)))
    df = spark.createDataFrame([*texts, (120, " ".join(base))], "doc_id long, text string")
    compared, verify = [], neardup.verify
    monkeypatch.setattr(neardup, "verify", lambda pairs, *rest: compared.append(pairs.count()) or verify(pairs, *rest))
    assert {r.component_id for r in neardup.near_duplicates(df).collect()} == {0}
    assert sum(compared) < 10 * len(texts)


def test_texts_stay_in_place_while_repeats_are_looked_for(spark):
    texts = [(i, f"{prose(500 + i, 60)}{prose(7, 60)}") for i in range(50)]
    found = substrings.remove_repeats(spark.createDataFrame(texts, "doc_id long, text string"))
    plan = plan_text(found)
    assert all(r.n_removed >= len(prose(7, 60).encode()) for r in found.collect())
    # Only the answers are dealt out by part.
    assert "Bucketed: true" in plan and plan.count("Arguments: hashpartitioning(part") == 1


def test_a_written_table_leaves_no_shuffle_setting_behind(spark):
    before = spark.conf.get(session.DROP_SHUFFLES, None)
    rows = session.materialize(spark.range(100).withColumn("part", F.col("id") % 7), "parts", by="part", buckets=3)
    assert spark.conf.get(session.DROP_SHUFFLES, None) == before
    assert not [t for t in spark.catalog.listTables() if t.name.startswith("parts_")]
    assert {r["count"] for r in rows.groupBy("part").count().collect()} == {14, 15}

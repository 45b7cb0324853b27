"""The corpus operators applied to whole tables, with their production parameters.

Each function takes a session and a folder of Parquet tables.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tvpulse.llm import (
    alignment, archives, fingerprints, language, mixing, neardup, neighbours, quality, substrings, tokens, toxicity,
    urls, vectorcodes)
from tvpulse.session import materialize, work_dir


def table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def rank_file() -> str:
    """The merge ranks of the multilingual byte-level vocabulary in ``TOKENIZER_DIR``."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken")


def remainder(parts: int) -> Column:
    """Share of the documents that a row belongs to, from 0 to ``parts - 1``."""
    return F.crc32(F.col("doc_id").cast("string").cast("binary")) % parts


def labelled(spark: SparkSession, folder: str, label: str, learn: Column, per_label: int) -> DataFrame:
    """(text, label) of labelled documents that a model may learn from: at most ``per_label`` of each label.

    They are chosen by a hash of their ids, so only the chosen texts leave their scan.
    """
    marks = table(spark, folder, "labels").where(learn).select("doc_id", label)
    chosen = [marks.where(F.col(label) == value).orderBy(F.xxhash64("doc_id"), "doc_id").limit(per_label) for value in (0, 1)]
    texts = table(spark, folder, "documents").select("doc_id", "text")
    return materialize(texts.join(F.broadcast(chosen[0].union(chosen[1])), "doc_id"), "labelled-texts")


def judged(scores: DataFrame, held_out: Column, threshold: float) -> DataFrame:
    return scores.select("doc_id", F.coalesce(held_out, F.lit(False)).alias("held_out"), "score",
                         (F.col("score") >= threshold).cast("int").alias("predicted"))


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Quality score of every document; every fifth document is held out from learning."""
    machine = quality.train(labelled(spark, folder, "quality", remainder(5) != 0, 1500))
    return judged(quality.score_quality(table(spark, folder, "documents"), machine), remainder(5) == 0, 0.3)


def document_toxicity(spark: SparkSession, folder: str) -> DataFrame:
    """Toxicity score of every document; a third of the documents is held out from learning."""
    network = toxicity.train(labelled(spark, folder, "toxic", remainder(3) != 1, 1000))
    return judged(toxicity.score_toxicity(table(spark, folder, "documents"), network), remainder(3) == 1, 0.7)


def document_language(spark: SparkSession, folder: str) -> DataFrame:
    """Predicted language of every document; a quarter of the documents is held out from learning."""
    docs = table(spark, folder, "documents")
    found = language.identify(docs, language.train(docs.where(remainder(4) != 2), rank_file()))
    return found.select("doc_id", F.coalesce(remainder(4) == 2, F.lit(False)).alias("held_out"), "lang_pred", "score")


def document_tokens(spark: SparkSession, folder: str) -> DataFrame:
    """Number and digest of every document's token ids, and the digest of the bytes they decode to."""
    ids = tokens.encode(table(spark, folder, "documents"), rank_file())
    return tokens.decode(ids, rank_file()).select(
        "doc_id", (F.length("ids") / 4).cast("long").alias("n_tokens"),
        F.sha2("ids", 256).alias("ids_sha256"), F.sha2("decoded", 256).alias("decoded_sha256"))


def document_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Group of near-duplicates of every document, and which one of the group stays."""
    return neardup.near_duplicates(table(spark, folder, "documents"))


def document_repeats(spark: SparkSession, folder: str) -> DataFrame:
    """What is left of every document without the 200-byte strings that occur more than once."""
    found = substrings.remove_repeats(table(spark, folder, "documents"))
    return found.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))


def document_mix(spark: SparkSession, folder: str) -> DataFrame:
    """All documents repeated or dropped so that large sources weigh less, in shuffled order."""
    docs = table(spark, folder, "documents")
    return mixing.mix_sources(docs, mixing.tempered_rates(docs))


URL_RULES = [("net", "/", "block"), ("example.net", "/en/", "allow"),
             ("example.com", "/de/", "block"), ("org", "/fr/", "allow")]


def page_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Host, path, fitting rule and verdict of every page's URL."""
    rules = spark.createDataFrame(URL_RULES, "host string, path string, verdict string")
    return urls.judge_urls(table(spark, folder, "pages"), rules)


def document_fingerprints(spark: SparkSession, folder: str) -> DataFrame:
    """Fingerprint of every document, and how alike an edited form and the next document are."""
    found = fingerprints.compare_in_order(table(spark, folder, "documents"))
    return found.select("doc_id", "n_chars", F.sha2("edited", 256).alias("edited_sha256"), "fingerprint",
                        "edited_fingerprint", "near_edited", "near_next")


def nearest_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """The 20 nearest vectors of every twentieth vector."""
    vectors = table(spark, folder, "embeddings")
    return neighbours.nearest(vectors, vectors.where(F.col("vec_id") % 20 == 0))


def token_alignment(spark: SparkSession, folder: str) -> DataFrame:
    """How the tokens of a byte-level and a sentence-piece vocabulary line up in every document."""
    models = os.environ["TOKENIZER_DIR"]
    found = alignment.align_tokens(table(spark, folder, "documents"), os.path.join(models, "byte_bpe_50k.json"),
                                   os.path.join(models, "piece_bpe_32k.model"))
    return found.select("doc_id", "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", "groups_sha256")


def vector_codes(spark: SparkSession, folder: str) -> DataFrame:
    """Four-byte code of every vector, and how far it is from the vector."""
    rows = vectorcodes.integer_vectors(table(spark, folder, "embeddings"))
    books = vectorcodes.train(rows)
    found = vectorcodes.with_label_errors(vectorcodes.encode(rows, books))
    digest = F.lit(books.digest() if books else None).cast("string")
    return found.select(F.col("key").alias("vec_id"), "code", "error", "label_error", digest.alias("codebooks_sha256"))


def page_archives(spark: SparkSession, folder: str) -> DataFrame:
    """What the archives of all pages hold for each page, in order of the merged index."""
    path = archives.write_archives(table(spark, folder, "pages"), work_dir(spark, "archives"))
    found = archives.capture_index(archives.sorted_runs(spark, path))
    return found.select(F.col("id").cast("long").alias("page_id"), "payload_bytes", "payload_digest", "record_type",
                        F.col("refers_to").cast("long").alias("refers_to"))

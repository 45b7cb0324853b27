"""Preparation of a training corpus, stage by stage.

Each stage takes the documents that the one before it kept.  ``run`` writes
every stage's result to the shared work folder, so a lost executor costs at
most the stage at hand.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tvpulse.llm import language, mixing, neardup, queries, substrings, tokens
from tvpulse.session import materialize


def row_of(columns: list[str]) -> Column:
    """The named columns as one, so that no name can clash with those that an operator adds."""
    return F.struct(*[F.col(f"`{c}`") for c in columns]).alias("row")


def keep_known_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Fills in missing languages, and drops documents without any letter, whose language can't be told.

    If no document tells its language, none can be learned, and missing ones stay missing.
    """
    model = language.train(queries.table(spark, sf_dir, "documents"), queries.rank_file())
    if model is None:
        return docs.where(F.col("text").rlike(r"\p{L}"))
    rows = docs.select(row_of([c for c in docs.columns if c != "text"]), "text")
    known = language.identify(rows, model, key="row", keep_text=True).where(F.col("lang_pred") != language.UNKNOWN)
    own = {c: F.col("text") if c == "text" else F.col("row")[c] for c in docs.columns}
    own["lang"] = F.coalesce(own["lang"], "lang_pred")
    return known.select(*[value.alias(c) for c, value in own.items()])


def keep_one_of_each_group(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keeps the document with the smallest id of each group of near-duplicates (five-word shingles).

    Different texts under one id are different documents.  Only those that occur
    more than once are gathered, so the other texts stay where they are.
    """
    found = neardup.near_duplicate_rows(docs, words=5).where("id is not null").groupBy("id").agg(
        F.bool_and("kept").alias("kept"), F.count(F.lit(1)).alias("copies"))
    other = materialize(found.where("not kept or copies > 1").select("id", "kept"), "not-single")
    keyed = docs.where("doc_id is not null").select(row_of(docs.columns), neardup.row_id("doc_id", "text").alias("id"))
    single = keyed.join(other.select("id"), "id", "left_anti")
    once = keyed.join(other.where("kept").select("id"), "id", "left_semi").dropDuplicates(["id"])
    return single.union(once).select("row.*").union(docs.where("doc_id is null"))


def cut_repeated_passages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Cuts 200-byte strings that occur more than once out of the texts; a split character goes too."""
    rows = docs.select(row_of([c for c in docs.columns if c != "text"]), "text")
    found = substrings.remove_repeats(rows, key="row", characters=True)
    text = F.col("kept").cast("string")
    own = {c: F.col("row")[c] for c in docs.columns if c not in ("text", "n_chars")}
    own |= {"text": text, "n_chars": F.length(text).cast(docs.schema["n_chars"].dataType)}
    return found.select(*[own[c].alias(c) for c in docs.columns])


def weigh_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Repeats or drops documents so that large sources weigh less, and shuffles them."""
    return mixing.mix_sources(docs, mixing.tempered_rates(docs))


def encode_texts(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Language and token ids of every document."""
    rows = docs.select(row_of(["doc_id", "lang"]), "text")
    return tokens.encode(rows, queries.rank_file(), key="row").select(
        "row.*", (F.length("ids") / 4).cast("long").alias("n_tokens"), "ids")


STAGES = [
    ("language", keep_known_languages),
    ("near_duplicates", keep_one_of_each_group),
    ("repeated_passages", cut_repeated_passages),
    ("source_mix", weigh_sources),
    ("tokens", encode_texts),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Languages and token ids of the prepared corpus, from the ``documents`` table in ``sf_dir``."""
    docs = queries.table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir), name)
    return docs

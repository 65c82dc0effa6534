"""Preparation of a training corpus from the ``documents`` table.

``STAGES`` names the steps in order. Each takes (spark, docs, tables_dir) and returns
the documents it keeps, with the columns of ``documents``; the last one returns their
tokens. ``run`` writes each step's result as Parquet to the shared folder of the session
and reads it again for the next step, so a lost executor costs no earlier step.

An empty table stays empty. Null texts and texts without letters leave at the first step.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F

from netweave.llm import byte_bpe, decontamination, jaccard_join, jobs, language_id, substring_dedup
from netweave.llm.components import stored
from netweave.session import run_folder
from netweave.sources.tables import read_table


def _named(docs: DataFrame, *used: str) -> DataFrame:
    """The columns that an operator uses, and all others in one, so that no name it adds can clash."""
    others = [F.col(f"`{c}`") for c in docs.columns if c not in used]
    return docs.select(*used, F.struct(F.lit(True).alias("_"), *others).alias("_others"))


def _renamed(found: DataFrame, docs: DataFrame, *used: str) -> DataFrame:
    """What an operator kept of ``_named`` documents, with the columns of ``docs``."""
    return found.select(*(F.col(c if c in used else f"_others.`{c}`").alias(c) for c in docs.columns))


def keep_known_languages(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Documents whose language is told apart; ``lang`` becomes what was found."""
    model = language_id.fit(docs.select("text", "lang"))
    found = language_id.identify(_named(docs, "text"), model).where("not rejected")
    return _renamed(found.withColumn("lang", F.col("lang_pred")), docs, "text", "lang")


def keep_one_of_near_duplicates(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """The document with the least ``doc_id`` of each group of near duplicates.

    Rows alike in ``doc_id`` and text are kept once. Documents without ``doc_id`` are told
    apart by their text, and stay if their group has no document with one.
    """
    high = 1 << 62
    key = F.coalesce(F.col("doc_id").cast("long"), F.pmod(F.xxhash64("text"), F.lit(high)) + F.lit(high))
    keyed = docs.withColumn("_key", key)
    first = (jaccard_join.near_duplicates(keyed.select(F.col("_key").alias("doc_id"), "text"))
             .where("doc_id = component_id").select(F.col("doc_id").alias("_key")).distinct())
    return (keyed.join(first.hint("shuffle_hash"), "_key", "left_semi").withColumn("_text", F.xxhash64("text"))
            .dropDuplicates(["_key", "_text"]).select(docs.columns))


def cut_repeated_passages(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Texts without passages that occurred earlier; documents of which nothing is left go."""
    used = ("doc_id", "text")
    cut = substring_dedup.cut_repeated_passages(_named(docs, *used)).where("text != ''")
    return _renamed(cut.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType)), docs, *used, "n_chars")


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Documents that hold no benchmark item."""
    found = decontamination.find_leaks(_named(docs, "text"), read_table(spark, tables, "benchmark"))
    return _renamed(found.where(F.size("leaks") == 0), docs, "text")


def encode_tokens(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """The token ids of each document."""
    return byte_bpe.encode(docs, byte_bpe.read_ranks(jobs.default_ranks()))


STAGES = [
    ("language ID", keep_known_languages),
    ("near duplicates", keep_one_of_near_duplicates),
    ("repeated passages", cut_repeated_passages),
    ("benchmark leaks", drop_benchmark_leaks),
    ("tokens", encode_tokens),
]


def run(spark: SparkSession, tables: str) -> DataFrame:
    """All stages over ``documents``: (doc_id, ids) of what remains."""
    folder = run_folder(spark, "corpus")
    docs = read_table(spark, tables, "documents")
    for number, (_, stage) in enumerate(STAGES):
        docs = stored(stage(spark, docs, tables), f"{folder}/{number}")
    return docs

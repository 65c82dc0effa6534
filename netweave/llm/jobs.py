"""Jobs over a folder of tables: each takes (spark, tables_dir) and returns a DataFrame."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession, functions as F

from netweave.llm import (
    byte_bpe, chat_repair, decontamination, fill_in_middle, html_extraction, jaccard_join, language_id, license_scan,
    line_labelling, merkle_manifest, pseudo_likelihood, substring_dedup, url_templates,
)
from netweave.sources.tables import read_table


def repeated_passages(spark: SparkSession, tables: str) -> DataFrame:
    """Word passages of 20 words or more that occurred earlier, removed from every document."""
    found = substring_dedup.remove_repeated_passages(read_table(spark, tables, "documents"))
    return found.select("doc_id", "n_words", "n_removed", "kept_sha256")


def near_duplicate_groups(spark: SparkSession, tables: str) -> DataFrame:
    """The group of near duplicates that each document belongs to: 5-word shingles, similarity of 0.75 or more."""
    return jaccard_join.near_duplicates(read_table(spark, tables, "documents"))


def token_digests(spark: SparkSession, tables: str) -> DataFrame:
    """Number and digest of each document's token ids, and the digest of the bytes decoded from them."""
    ranks = byte_bpe.read_ranks(default_ranks())
    found = byte_bpe.round_trip(read_table(spark, tables, "documents"), ranks)
    return found.select("doc_id", "n_tokens", "ids_sha256", F.sha2("bytes", 256).alias("decoded_sha256"))


def default_ranks() -> str:
    """The rank file of the multilingual tokenizer in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken")


def document_languages(spark: SparkSession, tables: str) -> DataFrame:
    """Each document's language, learned from three quarters of the labelled ones."""
    docs = read_table(spark, tables, "documents")
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string").cast("binary")) % 4 == 2, F.lit(False))
    model = language_id.fit(docs.where(~held_out).select("text", "lang"))
    return language_id.identify(docs.select("doc_id", held_out.alias("held_out"), "text"), model).select(
        "doc_id", "held_out", "lang_pred", "score", "rejected")


def leaked_benchmark_items(spark: SparkSession, tables: str) -> DataFrame:
    """Every benchmark item that a document holds, word for word or with few edits."""
    found = decontamination.find_leaks(
        read_table(spark, tables, "documents").select("doc_id", "text"), read_table(spark, tables, "benchmark"))
    return found.select("doc_id", F.explode("leaks").alias("leak")).select("doc_id", "leak.item_id", "leak.errors")


def repaired_chats(spark: SparkSession, tables: str) -> DataFrame:
    """Every conversation with legal turns at the least change, rendered for training."""
    return chat_repair.format_chats(read_table(spark, tables, "conversations"))


def line_quality(spark: SparkSession, tables: str) -> DataFrame:
    """Which documents to keep, by base rules and by the share of content lines."""
    docs = read_table(spark, tables, "documents")
    return line_labelling.judge(docs, line_labelling.fit(docs, read_table(spark, tables, "labels")))


def document_likelihoods(spark: SparkSession, tables: str) -> DataFrame:
    """How likely each document's words are, given the words around them."""
    docs = read_table(spark, tables, "documents")
    return pseudo_likelihood.score(docs, pseudo_likelihood.fit(docs))


def page_texts(spark: SparkSession, tables: str) -> DataFrame:
    """The main text of every web page."""
    found = html_extraction.extract_main_text(read_table(spark, tables, "pages"), html_extraction.train())
    return found.withColumn("n_chars", F.length("text").cast("long"))


#: Decisions on whole sites and their languages; the longest fitting one counts.
SITE_RULES = [("block", "net/"), ("allow", "example.net/en/"), ("block", "example.com/de/"), ("allow", "org/fr/")]


def url_verdicts(spark: SparkSession, tables: str) -> DataFrame:
    """Which pages to allow or block, by site rules and by labelled pages of the same path template.

    A page is labelled if the number in its path is that of a labelled document: bad
    where that is of low quality or toxic.
    """
    pages = read_table(spark, tables, "pages")
    bad = F.coalesce(F.col("quality") == 0, F.lit(False)) | F.coalesce(F.col("toxic") == 1, F.lit(False))
    labels = read_table(spark, tables, "labels").groupBy("doc_id").agg(F.max(bad).alias("bad"))
    path = url_templates.host_and_path(F.col("url"))[1]
    number = F.expr("try_cast(_number as long)")
    labelled = (pages.select("url", F.regexp_extract(path, "([0-9]+)[^0-9]*$", 1).alias("_number"))
                .withColumn("doc_id", number).join(labels, "doc_id").select("url", "bad"))
    return url_templates.judge(pages, labelled, SITE_RULES).select("page_id", "host", "path", "rule", "verdict")


def scanned_licenses(spark: SparkSession, tables: str) -> DataFrame:
    """The licences that each document names or quotes, and where."""
    found = license_scan.find_notices(read_table(spark, tables, "documents"))
    names = F.filter("found", lambda x: x["name"])
    starts = F.transform(names, lambda x: x["word"])

    def joined(places: Column) -> Column:
        return F.array_join(F.array_sort(F.array_distinct(F.transform(places, lambda x: x["label"]))), ",")

    return found.select(
        "doc_id", "n_words", F.size(names).cast("long").alias("n_base"), F.array_min(starts).alias("first_word"),
        F.array_max(starts).alias("last_word"), joined(names).alias("base_labels"), joined(F.col("found")).alias("labels"),
        F.coalesce(F.array_max(F.transform("found", lambda x: x["share"])), F.lit(0.0)).alias("score"))


def rearranged_texts(spark: SparkSession, tables: str) -> DataFrame:
    """Digests of every document with its middle put last, and of the text restored from that."""
    found = fill_in_middle.rearrange(read_table(spark, tables, "documents"), seed=7)
    return found.select(
        "doc_id", "n", "form", "prefix_chars", "middle_chars", F.sha2("output", 256).alias("output_sha256"),
        F.sha2(fill_in_middle.restored(F.col("output"), F.col("form")), 256).alias("restored_sha256"))


def dataset_manifest(spark: SparkSession, tables: str) -> DataFrame:
    """The manifest of ``documents`` with a proof for every row, tried out on rows of which a seventh is changed."""
    docs = read_table(spark, tables, "documents")

    def digest(n_chars: Column) -> Column:
        return merkle_manifest.row_digest(*(F.col(c) for c in ("doc_id", "source", "lang")), n_chars, F.col("text"))

    changed = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 7 == 0
    leaves = docs.select(F.col("lang").alias("grp"), F.col("doc_id").alias("key"), digest(F.col("n_chars")).alias("leaf"),
                         F.when(changed, digest(F.col("n_chars") + 1)).alias("changed"))
    found = merkle_manifest.prove(leaves.withColumn("claimed", F.coalesce("changed", "leaf")))
    folded = found.withColumn("folded_root", merkle_manifest.folded(F.col("claimed"), F.col("proof")))
    return folded.select(
        F.col("key").alias("doc_id"), "leaf", "subroot", "root",
        F.sha2(merkle_manifest.siblings(F.col("proof")), 256).alias("proof_sha256"), "folded_root",
        (F.col("folded_root") == F.col("root")).alias("verified"))

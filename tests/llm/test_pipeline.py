"""The whole corpus preparation on the smallest tables."""

from pyspark.sql import functions as F

import corpus_pipeline


def test_stages_keep_the_columns_and_most_documents(spark, tables):
    docs = spark.read.parquet(f"{tables}/documents.parquet")
    left = docs
    for _, stage in corpus_pipeline.STAGES[:-1]:
        before = left.count()
        left = corpus_pipeline.stored(stage(spark, left, tables), corpus_pipeline.run_folder(spark, "stage"))
        assert left.columns == docs.columns and 0.5 * before < left.count() <= before
    tokens = corpus_pipeline.STAGES[-1][1](spark, left, tables)
    assert tokens.count() == left.count() and tokens.where("size(ids) = 0").count() == 0


def test_near_duplicates_without_or_with_repeated_ids(spark):
    one, two, three = (" ".join(f"{name}{i}" for i in range(60)) for name in "abc")
    rows = [(1, one), (1, one), (2, one + " more"), (None, one), (None, two), (None, two), (None, two + " more"), (None, three)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    kept = [(r.doc_id, r.text.split()[0]) for r in corpus_pipeline.keep_one_of_near_duplicates(spark, docs, "").collect()]
    assert sorted(kept, key=str) == [(1, "a0"), (None, "b0"), (None, "c0")]


def test_columns_named_like_results_stay(spark, tables):
    names = ["n_words", "n_removed", "kept_text", "score", "rejected", "lang_pred", "leaks", "runs", "_others"]
    docs = spark.read.parquet(f"{tables}/documents.parquet").where("doc_id < 60")
    docs = docs.select("*", *(F.concat(F.lit(name), F.col("doc_id").cast("string")).alias(name) for name in names))
    for name in ("language ID", "repeated passages", "benchmark leaks"):
        left = dict(corpus_pipeline.STAGES)[name](spark, docs, tables)
        assert left.columns == docs.columns
        rows = left.collect()
        assert rows and all(r[name] == f"{name}{r.doc_id}" for r in rows for name in names)

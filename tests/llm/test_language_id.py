"""Language identification: accuracy on held-out documents, and odd rows."""

import os

from netweave.llm import jobs, language_id


def test_held_out_accuracy(spark, tables):
    folder = os.path.join(os.path.dirname(tables), "sf0.01")
    docs = spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "lang", "text")
    rows = jobs.document_languages(spark, folder).join(docs, "doc_id").where("held_out").collect()
    right = [r.lang == r.lang_pred for r in rows]
    assert len(rows) > 100 and sum(right) / len(right) > 0.97
    assert sum(r.rejected for r in rows) <= 0.02 * len(rows)  # texts of a few words can tie


def test_odd_rows(spark):
    labelled = spark.createDataFrame([("the cat and the dog", "en"), ("der Hund und die Katze", "de"), (None, "de")],
                                     "text string, lang string")
    model = language_id.fit(labelled)
    texts = [None, "", "123 !?", "²³", "the dog and the cat", "DER HUND, UND DIE KATZE!"]
    docs = spark.createDataFrame([(t, 0.5) for t in texts], "text string, score double")
    found = {r.text: r for r in language_id.identify(docs, model).collect()}
    assert [found[t].lang_pred for t in texts] == ["und"] * 4 + ["en", "de"]
    assert all(found[t].rejected and found[t].score == 0 for t in texts[:4])
    assert language_id.fit(labelled.where("false")) == {}
    assert language_id.identify(docs.where("false"), model).collect() == []
    assert {r.lang_pred for r in language_id.identify(docs, {}).collect()} == {"und"}

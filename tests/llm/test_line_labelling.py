"""Line labelling: base counts against plain Python, decoding against all labellings, held-out accuracy."""

import itertools
import os
import random

import numpy as np
import pandas as pd
import pyarrow as pa

from netweave.llm import line_labelling as lab


def plain_counts(text):
    words = (text or "").encode().split()
    lines = [x for x in (text or "").split("\n") if x.encode().split()]
    windows = [tuple(words[i:i + 5]) for i in range(len(words) - 4)]
    covered = {i + k for i, w in enumerate(windows) if windows.count(w) > 1 for k in range(5)}
    return (len(words), sum(len(w.decode()) for w in words), sum(c in "#*$%&|<>" for c in text or ""),
            len(lines) - len(set(lines)), len(covered))


def test_base_counts():
    rng = random.Random(4)
    texts = [None, "", "\n", " \n \n", "é é"] + [
        "".join(rng.choice(["a ", "b ", "é", "|", "\n", " ", "%$"]) for _ in range(rng.randrange(80))) for _ in range(150)]
    lines = lab.Lines(pa.array(texts, pa.string()))
    got = list(zip(*(getattr(lines, c).tolist() for c in lab._COUNTS)))
    assert got == [plain_counts(t) for t in texts]


def test_decoding_finds_the_best_labelling():
    rng = np.random.default_rng(1)
    lines = lab.Lines(pa.array(["a\nb |\nC!\n\nd d d", "x", "", "q %\nQ\nQ"]))
    model = rng.normal(size=(lines.features.shape[1], 2)) * 3, rng.normal(size=(2, 2))
    got, score = lab.content_lines(lines, model), lines.features @ model[0]
    for a, b in zip(lines.offsets, lines.offsets[1:]):
        def value(labels):
            return sum(score[a + i, y] for i, y in enumerate(labels)) + sum(model[1][p] for p in zip(labels, labels[1:]))
        assert tuple(got[a:b].astype(int)) == max(itertools.product((0, 1), repeat=b - a), key=value)


def test_held_out_accuracy(spark, tables):
    folder = os.path.join(os.path.dirname(tables), "sf0.1")
    docs = spark.read.parquet(f"{folder}/documents.parquet").join(spark.read.parquet(f"{folder}/labels.parquet"), "doc_id")
    model = lab.fit(docs, docs.where("doc_id % 2 = 0").select("doc_id", "quality"))
    rows = lab.judge(docs, model).join(docs, "doc_id").where("doc_id % 2 = 1 and not base_failed").select("kept", "quality").collect()
    good, bad = ([r.kept for r in rows if r.quality == q] for q in (1, 0))
    print(len(good), np.mean(good), len(bad), np.mean(bad))
    assert np.mean(good) > 0.98 and np.mean(bad) < 0.1


def test_prose_and_boilerplate_in_one_text(tables):
    tables = os.path.join(os.path.dirname(tables), "sf0.01")
    docs = pd.read_parquet(f"{tables}/documents.parquet").merge(pd.read_parquet(f"{tables}/labels.parquet"), on="doc_id")
    docs = docs[docs["text"].str.len() > 200].sort_values("doc_id")
    held_out = docs["doc_id"] % 4 == 3
    known = docs[~held_out]
    model = lab.train(lab.excerpts(lab.Lines(pa.array(known["text"]))), known["quality"].to_numpy())
    good, bad = (docs[held_out & (docs["quality"] == q)]["text"].tolist() for q in (1, 0))
    right = []
    for before, junk, after in zip(good, bad, good[::-1]):
        # A made-up text: lines of a bad document between lines of two good ones.
        parts = [text.split("\n")[:6] for text in (before, junk, after)]
        marks = lab.content_lines(lab.Lines(pa.array(["\n".join(sum(parts, []))])), model)
        right.append((marks == np.repeat([True, False, True], [len(x) for x in parts])).mean())
    assert len(right) > 3 and np.mean(right) > 0.9


def test_without_labels(spark):
    docs = spark.createDataFrame([(1, "a b c d e f g h i j k", None), (2, None, 1)], "doc_id long, text string, quality int")
    assert lab.fit(docs, docs) is None
    assert [r.kept for r in lab.judge(docs, None).orderBy("doc_id").collect()] == [True, False]
    assert lab.judge(docs.where("false"), None).collect() == []

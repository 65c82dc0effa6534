"""Pseudo-likelihood scores: probabilities add up, and shuffled held-out text scores lower."""

import os
import random

import numpy as np
import pyarrow as pa

from netweave.llm import pseudo_likelihood as lm
from netweave.llm.words import Words


def test_scores(spark, tables):
    folder = os.path.join(os.path.dirname(tables), "sf0.01")
    docs = spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "text")
    model = lm.fit(docs.where("doc_id % 4 != 1"))
    rng, better = random.Random(1), []
    held_out = [r.text for r in docs.where("doc_id % 4 = 1").collect() if len(r.text.split()) > 60]
    for text in held_out:
        words = text.split()
        mixed = rng.sample(words, len(words))
        one, two = (lm.log_probabilities(Words(pa.array([" ".join(w)]), lower=True), model).mean() for w in (words, mixed))
        better.append(one > two)
    assert np.mean(better) > 0.75
    uniform = -np.log(lm._EDGE)
    means = [r.mean_log_probability for r in lm.score(docs, model).collect() if r.n_words]
    assert np.isfinite(means).all() and np.mean(means) > 2.5 * uniform


def test_symbol_probabilities_add_up():
    words = Words(pa.array(["a b a c", None, "b a"]))
    tokens = lm.symbols(words, np.sort(np.unique(words.hashes())[:2]))
    tables = lm.train(tokens, lm.surroundings(tokens, words.begins))
    logits = lm._forward(tables, lm.surroundings(tokens, words.begins))[2]
    p = np.exp(logits) / np.exp(logits).sum(axis=1, keepdims=True)
    assert np.allclose(p.sum(axis=1), 1, atol=1e-4)


def test_extreme_weights_give_finite_scores():
    # Made-up words and weights, so large that the exponential of a logit is no finite number.
    words = Words(pa.array(["a b c a b c"]))
    tables = lm.train(tokens := lm.symbols(words, np.array([], np.uint64)), lm.surroundings(tokens, words.begins))
    tables[4] = np.linspace(-500, 500, lm._EDGE).astype(np.float32)
    found = lm.log_probabilities(words, lm.Model(*[np.array([], np.uint64)] * 3, np.zeros(lm.GROUPS), tables))
    assert np.isfinite(found).all() and (found <= 0).all()


def test_odd_rows(spark):
    docs = spark.createDataFrame([(1, None), (2, ""), (3, "one")], "doc_id long, text string")
    found = {r.doc_id: r for r in lm.score(docs, lm.fit(docs)).collect()}
    assert found[1].log_likelihood == found[2].log_likelihood == 0 and found[1].mean_log_probability is None
    assert found[3].n_words == 1 and found[3].log_likelihood < 0
    assert lm.fit(docs.where("false")) is None and lm.score(docs.where("false"), None).collect() == []


def test_rare_words_have_their_own_frequency(spark):
    # Made-up words: 300 frequent ones, then one that occurs 50 times and many that occur once.
    texts = [" ".join(f"w{i}" for i in range(300))] * 60 + ["often"] * 50 + [f"once{i}" for i in range(500)]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    model = lm.fit(docs)
    names = ["often", *(f"once{i}" for i in range(500)), *(f"w{i}" for i in range(300))]
    words = Words(pa.array(names))
    tokens = lm.symbols(words, model.common)
    shares = np.exp(lm.log_shares(words.hashes(), tokens, model))
    groups = np.bincount(tokens, shares, lm._EDGE)
    assert np.allclose(groups[groups > 0], 1, atol=1e-4)
    mates = [i for i in range(1, 501) if tokens[i] == tokens[0]]
    assert mates and np.allclose(shares[0] / shares[mates], 50, rtol=1e-4)


def test_late_words_of_long_documents_are_learned(spark):
    # Made-up text: "b" follows "a" only behind the first 20,000 words of each document.
    texts = ["x y " * 10_000 + "a b c d " * 10_000] * 8
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").repartition(2)
    found = lm.log_probabilities(Words(pa.array(["a b c d a b c d"])), lm.fit(docs))
    assert found[2:6].mean() > np.log(0.5)

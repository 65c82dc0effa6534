"""Benchmark items in documents against plain edit distances. All texts are made up."""

import random

from netweave.llm import decontamination
from netweave.llm.decontamination import find_leaks, least_distance, plain


def distance(item, text):
    row = [0] * (len(text) + 1)
    for i, a in enumerate(item, 1):
        last, row = row, [i]
        for j, b in enumerate(text, 1):
            row.append(min(last[j] + 1, row[-1] + 1, last[j - 1] + (a != b)))
    return min(row)


def test_least_distance():
    rng = random.Random(1)
    for _ in range(300):
        a, b = ("".join(rng.choice("abc ") for _ in range(rng.randrange(1, 80))) for _ in "xy")
        assert least_distance(a, b) == distance(a, b)


def test_finds_what_plain_distances_find(spark, monkeypatch):
    monkeypatch.setattr(decontamination, "BLOCK_BYTES", 600)
    rng = random.Random(2)
    words = ["".join(rng.choice("abcdefgh") for _ in range(rng.randrange(2, 8))) for _ in range(60)]
    items = [(i, " ".join(rng.choice(words) for _ in range(rng.randrange(1, 30)))) for i in range(12)] + [(50, None), (51, " ?")]
    docs = [(0, None), (1, "")]
    for i in range(2, 60):
        inside = list(rng.choice(items[:12])[1])
        for _ in range(rng.randrange(9)):
            inside[rng.randrange(len(inside))] = rng.choice(["", "x", "q "])
        around = [" ".join(rng.choice(words) for _ in range(rng.randrange(20))) for _ in "ab"]
        docs.append((i, f"{around[0]}, {''.join(inside).upper()}!\n{around[1]}"))
    frame = spark.createDataFrame([(i, t, "x") for i, t in docs], "doc_id long, text string, leaks string")
    got = {(r.doc_id, x.item_id): x.errors for r in
           find_leaks(frame, spark.createDataFrame(items, "item_id long, text string")).collect() for x in r.leaks}
    want = {}
    for i, text in docs:
        for k, item in items:
            if plain(item) and plain(text) and (d := distance(plain(item), plain(text))) <= len(plain(item)) // 20:
                want[i, k] = d
    assert got == want and len(want) > 20


def test_empty_tables(spark):
    docs = spark.createDataFrame([(1, "a b")], "doc_id long, text string")
    none = spark.createDataFrame([], "item_id long, text string")
    assert find_leaks(docs, none).collect()[0].leaks == []
    assert find_leaks(docs.where("false"), docs.withColumnRenamed("doc_id", "item_id")).collect() == []

"""The near-duplicate join against a comparison of all pairs. The texts are made up."""

import random
import tracemalloc

import pyarrow as pa

from netweave.llm import jaccard_join
from netweave.llm.components import components
from netweave.llm.jaccard_join import near_duplicates

SCHEMA = "doc_id long, text string, size long, component long"


def direct(rows, percent):
    sets = {}
    for i, text in rows:
        words = "".join(c.lower() if c.isascii() else c for c in text or "").encode().split()
        sets[i] = {tuple(words[k:k + 5]) for k in range(len(words) - 4)} or ({tuple(words)} if words else set())
    root = {i: i for i in sets}

    def find(i):
        while root[i] != i:
            i = root[i]
        return i

    for a in sets:
        for b in sets:
            if a < b and sets[a] and 100 * len(sets[a] & sets[b]) >= percent * len(sets[a] | sets[b]):
                x, y = sorted((find(a), find(b)))
                root[y] = x
    return {i: (len(s), find(i)) for i, s in sets.items()}


def made_up_texts(rng):
    vocabulary = [f"w{i}" for i in range(300)]
    passage = [rng.choice(vocabulary) for _ in range(40)]
    rows = []
    for _ in range(12):
        base = [rng.choice(vocabulary) for _ in range(rng.randrange(6, 90))]
        for _ in range(rng.randrange(1, 25)):
            words = [rng.choice(vocabulary) if rng.random() < 0.02 else w for w in base]
            words = words[rng.randrange(3):]
            rows.append(" ".join(words if rng.random() < 0.8 else words + passage))
    rows += ["", None, " \n", "one", "One", "a b c", "a b  c", "É x y z q", "é x y z q", rows[0].upper(), rows[0]]
    rng.shuffle(rows)
    return list(enumerate(rows))


def test_matches_all_pairs(spark, monkeypatch):
    monkeypatch.setattr(jaccard_join, "BUCKET_TOKENS", 400)
    for seed in (1, 2):
        rows = made_up_texts(random.Random(seed))
        docs = spark.createDataFrame([(i, t, 0, 0) for i, t in rows], SCHEMA).repartition(4)
        got = {r.doc_id: (r.n_shingles, r.component_id) for r in near_duplicates(docs).collect()}
        assert got == direct(rows, 75)


def test_empty_table_and_rows_without_id(spark):
    assert near_duplicates(spark.createDataFrame([], SCHEMA)).collect() == []
    docs = spark.createDataFrame([(None, "a b c", 0, 0), (4, "a b c", 0, 0), (4, "a b c", 0, 0)], SCHEMA)
    assert sorted(map(str, near_duplicates(docs).collect())) == sorted(
        [f"Row(doc_id={i}, n_shingles=1, component_id=4)" for i in (None, 4, 4)])


def test_components_of_a_long_path(spark):
    nodes = list(range(60))
    random.Random(3).shuffle(nodes)
    edges = list(zip(nodes[:40], nodes[1:40])) + list(zip(nodes[40:], nodes[41:]))
    got = dict(components(spark.createDataFrame(edges, "a long, b long")).collect())
    assert got == {n: min(part) for part in (nodes[:40], nodes[40:]) for n in part}


def test_only_texts_of_compared_documents_are_moved(spark, tmp_path):
    # Made-up texts: 1 and 2 are alike, -7 and 9 are not.
    texts = {i: f"text number {i} stands for itself alone" for i in range(-10, 200)}
    texts[1] = texts[2] = "two texts that are the same word for word"
    rows = spark.createDataFrame(list(texts.items()), "doc_id long, text string")
    pairs = spark.createDataFrame([(1, 2), (-7, 9)], "a long, b long")
    links = jaccard_join._links(pairs, rows, 75, f"{tmp_path}/texts")
    assert [tuple(r) for r in links.collect()] == [(1, 2)]
    assert sorted(r.doc_id for r in spark.read.parquet(f"{tmp_path}/texts").collect()) == [-7, 1, 2, 9]


def test_memory_of_comparing_does_not_follow_the_number_of_pairs():
    # Made-up texts: every tenth pair has two equal ones.
    texts = [" ".join(f"w{i}x{k}" for k in range(400)) for i in range(20)]
    n = 4000
    pairs = pa.RecordBatch.from_pydict({"a": range(n), "b": range(n, 2 * n), "one": [texts[i % 10] for i in range(n)],
                                        "two": [texts[0 if i % 10 == 0 else 10 + i % 10] for i in range(n)]})
    tracemalloc.start()
    found = [a for batch in jaccard_join._similar(75)([pairs]) for a in batch["a"].to_pylist()]
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert found == list(range(0, n, 10))
    assert peak < 50 << 20

"""Passage removal against a direct search through all windows. The texts are made up."""

import hashlib
import random
import tracemalloc

import numpy as np
import pyarrow as pa

from netweave.llm import substring_dedup
from netweave.llm.substring_dedup import earliest_equal, remove_repeated_passages
from netweave.llm.words import Words, portions

SCHEMA = "doc_id long, text string, lang string, n_words long"


def direct(rows, window):
    seen, out = {}, {}
    for key, text in sorted({(i if i is not None else 1 << 62, t) for i, t in rows}, key=lambda r: (r[0], r[1] or "")):
        words = (text or "").encode().split()
        gone = set()
        for i in range(len(words) - window + 1):
            if seen.setdefault(tuple(words[i:i + window]), (key, i)) != (key, i):
                gone.update(range(i, i + window))
        kept = b" ".join(w for i, w in enumerate(words) if i not in gone)
        out[key] = (len(words), len(gone), hashlib.sha256(kept).hexdigest())
    return out


def made_up_texts(rng):
    vocabulary = [f"w{i}" for i in range(40)] + ["é", "日本", "nb sp"]
    passages = [[rng.choice(vocabulary) for _ in range(n)] for n in (5, 8, 30, 60)]
    rows = []
    for i in range(120):
        words = []
        for _ in range(rng.randrange(6)):
            words += rng.choice(passages) if rng.random() < 0.5 else [rng.choice(vocabulary) for _ in range(rng.randrange(25))]
        rows.append((i, rng.choice([" ", "\n", "\t ", "  "]).join(words)))
    rows += [(200, None), (201, ""), (202, " \n"), (203, "same " * 50), (None, rows[3][1]), (204, rows[5][1]), (204, rows[5][1])]
    return rows


def test_matches_direct_search(spark, monkeypatch):
    monkeypatch.setattr(substring_dedup, "BUCKET_WORDS", 500)
    rows = made_up_texts(random.Random(5))
    docs = spark.createDataFrame([(i, t, "en", 0) for i, t in rows], SCHEMA).repartition(5)
    for window in (5, 8, 20):
        got = remove_repeated_passages(docs, window).collect()
        assert len(got) == len(rows)
        want = direct(rows, window)
        for r in got:
            key = r.doc_id if r.doc_id is not None else 1 << 62
            assert (r.n_words, r.n_removed, r.kept_sha256) == want[key], (window, r.doc_id)


def test_empty_table(spark):
    assert remove_repeated_passages(spark.createDataFrame([], SCHEMA)).collect() == []


def test_equal_hashes_of_different_windows_stay_apart():
    words = Words(pa.array(["a b a  b c d"]))
    starts = np.array([0, 2, 4])
    assert earliest_equal(starts, np.zeros(3, np.uint64), words, 2).tolist() == [0, 0, 4]


def test_memory_follows_one_portion(monkeypatch):
    rng = random.Random(1)
    texts = [" ".join(str(rng.randrange(10 ** 6)) for _ in range(1000)) for _ in range(150)]
    batch = pa.RecordBatch.from_pydict({"doc_id": range(150), "text_key": range(150), "text": texts})
    monkeypatch.setattr(substring_dedup, "portions", lambda batches: portions(batches, size=350_000))
    tracemalloc.start()
    packed = list(substring_dedup._packed(20, 4, np.array([], np.uint64))(iter([batch])))
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert len(packed) == 3
    assert peak < 150 * 50_000  # bytes for each of a portion's words


def test_cuts_long_batches_in_parts(monkeypatch):
    monkeypatch.setattr(substring_dedup, "CUT_BYTES", 50)
    runs = pa.array([[{"start": 0, "windows": 1}], None, []] * 20, pa.list_(pa.struct([("start", pa.int64()), ("windows", pa.int64())])))
    batch = pa.RecordBatch.from_pydict({"doc_id": range(60), "text": ["a b  c d", None, "é"] * 20, "runs": runs})
    parts = list(substring_dedup._cut(iter([batch]), 3))
    assert len(parts) > 2
    rows = [(r["doc_id"], r["n_removed"], r["kept_text"]) for p in parts for r in p.to_pylist()]
    assert rows == [(i, *[(3, "d"), (0, ""), (0, "é")][i % 3]) for i in range(60)]

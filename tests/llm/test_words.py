"""Words, their hashes and the cutting of batches."""

import numpy as np
import pyarrow as pa

from netweave.llm.words import Words, portions, run_hashes, run_starts, sliding_min


def test_words_and_hashes():
    texts = ["a b  c\td e f\n", None, "", "  x", "a b c d e f g h", "nb\u00a0sp \x1c é" + "long" * 100, "B"]
    words = Words(pa.array(texts))
    want = [(t or "").encode().split() for t in texts]
    assert words.begins.tolist() == np.cumsum([0, *map(len, want)]).tolist()
    flat = [w for ws in want for w in ws]
    assert [words.span(i, i + 1) for i in range(len(words))] == flat
    hashes = words.hashes().tolist()
    assert len(set(hashes)) == len(set(flat)) == len(set(zip(hashes, flat)))
    assert Words(pa.array(["AbÉ"]), lower=True).span(0, 1) == "abÉ".encode()


def test_run_hashes_follow_the_words():
    values = Words(pa.array(["a b c d e f x a b c d e f g h"])).hashes()
    for length in range(1, 8):
        runs = run_hashes(values, length)
        want = ["abcdefxabcdefgh"[i:i + length] for i in range(16 - length)]
        assert len(runs) == len(want) and len(set(runs.tolist())) == len(set(want)) == len(set(zip(runs.tolist(), want)))
    assert len(run_hashes(values[:3], 5)) == 0


def test_windows_stay_in_their_text():
    assert run_starts(np.array([0, 6, 6, 7, 15]), 5).tolist() == [0, 1, 7, 8, 9, 10]
    assert sliding_min(np.array([5, 3, 8, 1, 9, 7, 6]), 3).tolist() == [3, 1, 1, 1, 6]


def test_portions_hold_all_rows_in_order():
    batch = pa.RecordBatch.from_pydict({"text": ["aaaa", "b" * 50, "cc", "dd", None, "e" * 9]})
    parts = [p["text"].to_pylist() for p in portions([batch, batch], size=10)]
    assert sum(parts, []) == batch["text"].to_pylist() * 2
    assert all(len(p) == 1 or sum(len(t or "") for t in p) <= 10 for p in parts)

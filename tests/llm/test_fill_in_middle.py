"""Middle-last texts against plain slicing of the lines. The texts are made up."""

import hashlib
import random
import re

from pyspark.sql import functions as F

from netweave.llm import fill_in_middle as fim

SCHEMA = "doc_id long, text string, n long, output string"


def plain(doc_id, text, seed=7, percent=100):
    text = text or ""
    lines = re.findall(r"[^\n]*\n|[^\n]+", text)
    digest = hashlib.sha256(f"{seed}:{'' if doc_id is None else doc_id}".encode()).hexdigest()
    h = [int(digest[8 * i:8 * i + 8], 16) for i in range(4)]
    n = len(lines)
    a, b = sorted((h[0] % (n + 1), h[1] % (n + 1)))
    prefix, middle, suffix = "".join(lines[:a]), "".join(lines[a:b]), "".join(lines[b:])
    if not text or any(m in text for m in ("<P>", "<S>", "<M>")) or h[2] % 100 >= percent:
        return n, "plain", None, None, text
    if h[3] % 100 < 50:
        return n, "spm", len(prefix), len(middle), f"<S>{suffix}<P>{prefix}<M>{middle}"
    return n, "psm", len(prefix), len(middle), f"<P>{prefix}<S>{suffix}<M>{middle}"


def test_matches_plain_slicing(spark, monkeypatch):
    rng = random.Random(2)
    texts = [None, "", "\n", "x", "é\n\n", "a<P>b\nc", "ends with <\n<", "<S", "\n" * 300, "é" * 9000, "line é 𝄞\n" * 3000,
             ("w" * 5000 + "\n") * 5]
    texts += ["".join(rng.choice("aé𝄞 \r\n\n<PSM>") for _ in range(rng.randrange(200))) for _ in range(200)]
    rows = [*enumerate(texts), (None, "a\nb\nc\n"), (3, "x"), (3, "x")]
    docs = spark.createDataFrame([(i, t, 0, "") for i, t in rows], SCHEMA)
    for percent in (100, 40):
        found = fim.rearrange(docs, seed=7, percent=percent).withColumn("back", fim.restored(F.col("output"), F.col("form")))
        got = sorted((str(r.doc_id), r.n, r.form, r.prefix_chars, r.middle_chars, r.output, r.back) for r in found.collect())
        assert got == sorted((str(i), *plain(i, t, percent=percent), t or "") for i, t in rows)


def test_cuts_at_every_line_and_block_size(monkeypatch):
    text = "é\n\nabc\n" * 40 + "last é"
    lines = re.findall(r"[^\n]*\n|[^\n]+", text)
    for size in (1, 3, 16, 4096):
        monkeypatch.setattr(fim, "BLOCK_BYTES", size)
        index = fim.LineIndex(text.encode())
        assert index.n_lines == len(lines)
        for k in range(len(lines) + 1):
            ahead = "".join(lines[:k])
            assert index.cut(k) == (len(ahead.encode()), len(ahead)), (size, k)


def test_empty_table(spark):
    assert fim.rearrange(spark.createDataFrame([], SCHEMA)).collect() == []

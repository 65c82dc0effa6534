"""Byte-level BPE against the tiktoken library, with made-up texts and those of the test tables."""

import os

import pytest
import tiktoken

from netweave.llm import byte_bpe

ODD = ["", None, " ", "\n\n  a", "a  b   c \n", "it's we'll 'tis 12345 x1y2", "a  b   c  ", "\x1c a\x1f  b\x85 c",
       "  　x 　", "日本語 テキスト 🙂🙂", "<|endoftext|>", "z" * 3000, "aaaa aaa bbbb", "é́ ñ", "\t\tx\r\n y", "x  "]


@pytest.fixture(scope="module")
def ranks():
    return byte_bpe.read_ranks(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken"))


def test_matches_library_and_decodes(spark, tables, ranks, monkeypatch):
    monkeypatch.setattr(byte_bpe, "WORDS", 5000)
    library = tiktoken.Encoding("own", pat_str=byte_bpe.PATTERN, mergeable_ranks=ranks, special_tokens={})
    texts = spark.read.parquet(f"{tables}/documents.parquet").select("doc_id", "text", "lang")
    made_up = spark.createDataFrame([(10_000 + i, t, "") for i, t in enumerate(ODD)], texts.schema)
    docs = texts.union(made_up)
    got = byte_bpe.encode(docs, ranks)
    rows = got.join(docs, "doc_id").select("text", "ids", byte_bpe.decoded(got["ids"], ranks).alias("back")).collect()
    assert len(rows) == docs.count()
    for r in rows:
        assert r.ids == library.encode_ordinary(r.text or ""), r.text
        assert bytes(r.back).decode() == (r.text or "")


def test_empty_table(spark, ranks):
    assert byte_bpe.round_trip(spark.createDataFrame([], "doc_id long, text string"), ranks).collect() == []

import gc

import pyarrow as pa

from netweave.functions import yamldoc
from netweave.functions.yamldoc import decode_text


def test_statuses():
    assert decode_text(None) == ("unreadable", None)
    assert decode_text("") == ("empty", None)
    assert decode_text("---\n# only a comment\n\n") == ("empty", None)
    assert decode_text("- a\n- b\n")[0] == "not_mapping"
    assert decode_text("just text")[0] == "not_mapping"
    assert decode_text("---\nnull\n")[0] == "not_mapping"
    assert decode_text("a: 1\na: 2\n")[0] == "invalid"
    assert decode_text("a:\n\tb: 1\n")[0] == "invalid"
    assert decode_text("a: [1, 2\n")[0] == "invalid"
    assert decode_text("{}\n") == ("ok", "{}")


def test_core_schema_scalars():
    status, payload = decode_text("a: yes\nb: True\nc: 010\nd: 1.0\ne: ~\nf: 2026-01-01\ng: 0x1F\nh: 1e3\r\n")
    assert status == "ok"
    assert payload == '{"a":"yes","b":true,"c":10,"d":1.0e0,"e":null,"f":"2026-01-01","g":31,"h":1000.0e0}'


def test_values_are_held_for_a_portion_of_the_texts_only(monkeypatch):
    monkeypatch.setattr(yamldoc, "PORTION_BYTES", 100)
    texts = [None, "", "a: 1\n", "k: [" + "1, " * 99 + "2]\n", *["b: {c: x}\n"] * 50]
    found = list(yamldoc._decode_batches(iter([pa.array(texts), pa.array([], pa.string())])))
    assert [len(batch) for batch in found] == [3, 1, *[10] * 5]
    assert [len(d["nodes"]) for batch in found for d in batch.to_pylist()] == [1, 1, 2, 102, *[3] * 50]


def test_listed_values_are_freed_without_a_garbage_collection():
    gc.collect()
    gc.disable()
    try:
        yamldoc.list_values({"a": {"b": [1, 2]}}, "{}")
        assert gc.collect() == 0
    finally:
        gc.enable()

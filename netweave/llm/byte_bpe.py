"""Byte-level BPE in Spark: encoding and decoding by a table of ranks.

A text is split by the tokenizer's pattern into words; each is encoded by itself. Since
words repeat, a task gathers the distinct words of its documents, and Spark's
higher-order functions encode each of them once: a fold joins, step by step, the
neighbouring tokens whose joined bytes have the lowest rank. The ranks are a literal in
the plan: a list of small maps, found by a checksum of the key, since Spark searches a
map from its start. Decoding puts the bytes of the ids after one another.

During the fold each token is one character whose number follows from its rank, so a
word is a string, a pair two characters, and the lowest rank the least character.

Defined results for odd rows: a null or empty text has no ids and decodes to no bytes;
repeated rows each get their result; columns besides ``doc_id`` and ``text`` are ignored.
"""

from __future__ import annotations

import base64
import hashlib
import json
import zlib
from collections.abc import Iterable, Iterator
from itertools import islice

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import Column, DataFrame, functions as F

from netweave.llm.words import Words, portions, whole

PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""

#: Distinct words that a task numbers before it starts anew, and occurrences that it gathers in one row.
WORDS = 250_000
OCCURRENCES = 1_000_000
#: Text that a task cuts into words at a time.
PORTION_BYTES = 4 << 20
#: Distinct words in one row.
_ROW = 20_000
_SLOTS = 1 << 13
_ROWS = "first int, words array<string>, doc_ids array<{kind}>, counts binary, places binary"


def read_ranks(path: str) -> dict[bytes, int]:
    """The ranks of a tokenizer's rank file: a line for each token, base64 and rank."""
    with open(path, "rb") as lines:
        return {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}


def symbol(token: int) -> str:
    """The character that stands for a token; the order of characters is that of the ranks."""
    return chr(token + 256 if token < 0xD000 else token + 0x10000)


def last_pair(token: bytes, ranks: dict[bytes, int]) -> list[bytes]:
    """The two parts that a token is joined from: what all merges of a lower rank leave of it."""
    parts = [token[i:i + 1] for i in range(len(token))]
    while len(parts) > 2:
        near = [ranks.get(a + b, len(ranks)) for a, b in zip(parts, parts[1:])]
        i = near.index(min(near))
        parts[i:i + 2] = [parts[i] + parts[i + 1]]
    return parts


def pair_literal(ranks: dict[bytes, int]) -> Column:
    """What each pair of symbols joins to, as a literal list of maps that Spark evaluates when it plans."""
    slots: list[dict[str, str]] = [{} for _ in range(_SLOTS)]
    for token, rank in ranks.items():
        if len(token) > 1:
            pair = "".join(symbol(ranks[part]) for part in last_pair(token, ranks))
            slots[zlib.crc32(pair.encode()) % _SLOTS][pair] = symbol(rank)
    return F.from_json(F.lit(json.dumps(slots, ensure_ascii=False)), "array<map<string,string>>")


def _let(value: Column, use) -> Column:
    """``use(value)``, with the value worked out once."""
    return F.get(F.transform(F.array(value), use), F.lit(0))


def encoded_words(words: Column, ranks: dict[bytes, int]) -> Column:
    """Each word of an array as a string of token symbols; the words are strings of single-byte symbols."""
    def join(pairs: Column, state: Column) -> Column:
        def joined(place: Column) -> Column:
            pair = F.substring(state, place, F.lit(2))
            slot = F.get(pairs, (F.crc32(pair.cast("binary")) % _SLOTS).cast("int"))
            return F.element_at(slot, pair)

        found = F.transform(F.sequence(F.lit(1), F.length(state) - 1), joined)
        return F.when(F.length(state) > 1, _let(found, lambda found: _let(F.array_min(found), lambda low: F.when(
            low.isNotNull(), F.replace(state, F.substring(state, F.array_position(found, low).cast("int"), F.lit(2)), low)
        ).otherwise(state)))).otherwise(state)

    return _let(pair_literal(ranks), lambda pairs: F.transform(words, lambda word: F.aggregate(
        F.sequence(F.lit(1), F.length(word)), word, lambda state, _: join(pairs, state))))


def _units(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """The texts cut before the white space of each word, and the number of cuts up to each text's end."""
    words = Words(texts)
    ends = np.cumsum(pc.binary_length(texts).fill_null(0).to_numpy(zero_copy_only=False), dtype=np.int64)
    cuts = np.sort(np.concatenate([[0], words.ends, ends]), kind="stable").astype(np.int32)
    cuts = cuts[np.append(True, cuts[1:] != cuts[:-1])]
    units = pa.Array.from_buffers(pa.string(), len(cuts) - 1, [None, pa.py_buffer(cuts), pa.py_buffer(words.data)])
    return units, np.searchsorted(cuts, ends)


def _gathered(ranks: dict[bytes, int], pattern: str):
    """Rows of new words, with the number of the first, and rows of documents, as numbers of the words so far."""
    find = regex.compile(pattern).findall
    single = str.maketrans({chr(b): symbol(ranks[bytes([b])]) for b in range(256)})

    def gather(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words: dict[str, int] = {}
        docs: list[tuple] = []
        sent = 0

        def numbers(text: str) -> list[int]:
            return [words.setdefault(w, len(words)) for w in find(text)]

        def rows(schema: pa.Schema) -> Iterator[pa.RecordBatch]:
            new = islice(words, sent, None)
            for first in range(sent, len(words), _ROW):
                texts = [w.encode().decode("latin-1").translate(single) for w in islice(new, _ROW)]
                yield pa.RecordBatch.from_pylist([{"first": first, "words": texts}], schema)
            yield pa.RecordBatch.from_pylist([{
                "doc_ids": [x for d in docs for x in d[0]],
                "counts": np.concatenate([d[1] for d in docs]).tobytes(),
                "places": np.concatenate([d[2] for d in docs]).tobytes()}], schema)
            docs.clear()

        for part in portions(batches, size=PORTION_BYTES):
            schema = pa.schema([("first", pa.int32()), ("words", pa.list_(pa.string())), ("doc_ids", pa.list_(part["doc_id"].type)),
                                ("counts", pa.binary()), ("places", pa.binary())])
            texts = whole(part["text"]).fill_null("")
            units, ends = _units(texts)
            table = units.dictionary_encode()
            codes, distinct = table.indices.to_numpy(), table.dictionary.to_pylist()
            each = [numbers(u) for u in distinct]
            sizes = np.fromiter(map(len, each), np.int64, len(each))
            flat = np.fromiter((n for e in each for n in e), np.int64, int(sizes.sum()))
            places = _expanded(np.cumsum(sizes) - sizes, sizes, codes, flat)
            passed = np.concatenate([[0], np.cumsum(sizes[codes])])[np.concatenate([[0], ends])]
            counts = np.diff(passed)
            odd = np.array([u[-1:] > "\x7f" and u[-1:].isspace() or u[-1:] in "\x1c\x1d\x1e\x1f" for u in distinct], bool)
            if odd.any():  # white space other than ASCII may join with what follows: the whole text is cut at once
                hit = np.unique(np.searchsorted(ends, np.flatnonzero(odd[codes]), side="right"))
                parts = np.split(places, passed[1:-1])
                for i in hit:
                    parts[i] = np.array(numbers(texts[i].as_py()), np.int64)
                places, counts = np.concatenate(parts), np.array([len(p) for p in parts])
            docs.append((part["doc_id"].to_pylist(), counts.astype(np.int32), places.astype(np.int32)))
            if len(words) >= WORDS or sum(len(d[2]) for d in docs) >= OCCURRENCES:
                yield from rows(schema)
                sent = len(words)
            if sent >= WORDS:
                words.clear()
                sent = 0
        if docs:
            yield from rows(schema)
    return gather


def _expanded(begins: np.ndarray, sizes: np.ndarray, codes: np.ndarray, flat: np.ndarray) -> np.ndarray:
    """``flat[begins[c]:begins[c] + sizes[c]]`` for every code c, one after another."""
    counts = sizes[codes]
    total = np.cumsum(counts)
    return flat[np.repeat(begins[codes] - total + counts, counts) + np.arange(total[-1] if len(total) else 0)]


def _assembled(ranks: dict[bytes, int], finish):
    """Each document's ids from the encoded words; ``finish(doc_ids, ids of each)`` makes the output."""
    def assemble(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        ids, sizes = np.array([], np.uint32), np.array([], np.int64)  # of the words so far
        for batch in batches:
            for row in range(batch.num_rows):
                if batch["first"][row].is_valid:
                    encoded = batch["words"][row].as_py()
                    symbols = np.frombuffer("".join(encoded).encode("utf-32-le"), np.uint32)
                    sizes = sizes[:batch["first"][row].as_py()]
                    ids = np.concatenate([ids[:sizes.sum()], np.where(
                        symbols < 0xD000 + 256, symbols - 256, symbols - 0x10000).astype(np.uint32)])
                    sizes = np.concatenate([sizes, np.fromiter(map(len, encoded), np.int64, len(encoded))])
                    continue
                begins = np.cumsum(sizes) - sizes
                counts, places = (np.frombuffer(batch[c][row].as_py(), np.int32) for c in ("counts", "places"))
                names = batch["doc_ids"][row].values
                ends = np.cumsum(counts, dtype=np.int64)
                start = 0
                while start < len(counts):  # documents of about a million words at a time
                    before = ends[start - 1] if start else 0
                    end = max(int(np.searchsorted(ends, before + 1_000_000)), start + 1)
                    some = places[before:ends[end - 1]]
                    passed = np.concatenate([[0], np.cumsum(sizes[some])])[ends[start:end - 1] - before]
                    yield finish(names[start:end], np.split(_expanded(begins, sizes, some, ids), passed))
                    start = end
    return assemble


def _encode(docs: DataFrame, ranks: dict[bytes, int], pattern: str, finish, schema: str) -> DataFrame:
    kind = docs.schema["doc_id"].dataType.simpleString()
    words = docs.select("doc_id", "text").mapInArrow(_gathered(ranks, pattern), _ROWS.format(kind=kind))
    coded = words.select(encoded_words(F.col("words"), ranks).alias("words"), "first", "doc_ids", "counts", "places")
    return coded.mapInArrow(_assembled(ranks, finish), f"doc_id {kind}, {schema}")


def encode(docs: DataFrame, ranks: dict[bytes, int], pattern: str = PATTERN) -> DataFrame:
    """(doc_id, ids) of every document."""
    def finish(names: pa.Array, ids: list[np.ndarray]) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([names, pa.array([x.astype(np.int32) for x in ids], pa.list_(pa.int32()))],
                                          ["doc_id", "ids"])
    return _encode(docs, ranks, pattern, finish, "ids array<int>")


def decoded(ids: Column, ranks: dict[bytes, int]) -> Column:
    """The bytes of an array of ids: their pieces after one another."""
    pieces = [""] * (max(ranks.values()) + 1)
    for token, rank in ranks.items():
        pieces[rank] = token.hex()
    return _let(F.split(F.lit(",".join(pieces)), ","), lambda pieces: F.unhex(
        F.array_join(F.transform(ids, lambda i: F.get(pieces, i)), "")))


def round_trip(docs: DataFrame, ranks: dict[bytes, int], pattern: str = PATTERN) -> DataFrame:
    """(doc_id, n_tokens, ids_sha256, bytes): the ids' number and digest, and the bytes decoded from them."""
    pieces = {rank: token for token, rank in ranks.items()}

    def finish(names: pa.Array, ids: list[np.ndarray]) -> pa.RecordBatch:
        texts = [b"".join(map(pieces.__getitem__, x.tolist())) for x in ids]
        return pa.RecordBatch.from_arrays([
            names, pa.array(map(len, ids), pa.int64()),
            pa.array([hashlib.sha256(x.astype("<u4").tobytes()).hexdigest() for x in ids], pa.string()),
            pa.array(texts, pa.binary())], ["doc_id", "n_tokens", "ids_sha256", "bytes"])
    return _encode(docs, ranks, pattern, finish, "n_tokens long, ids_sha256 string, bytes binary")

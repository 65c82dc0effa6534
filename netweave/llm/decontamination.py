"""Benchmark items inside documents, also slightly edited ones.

An item may differ by one edit (a character put in, left out or changed) per
``CHARACTERS_PER_EDIT`` characters. Cut into one piece more than edits are allowed, at
least one piece must occur unchanged. All pieces are searched for at once, and around
each hit Myers' bit-parallel algorithm computes the item's least edit distance.

Texts are compared in lower case, with everything but letters and digits as one space.
The benchmark is read in blocks of ``BLOCK_BYTES``, each with its own pass over the
documents, so its size has no bound.

Defined results for odd rows: a null or empty text has no leaks; an item that is null or
has no letter or digit is in no document; items alike are all reported; short items must
occur as whole words. Other columns are kept, but for ``leaks``, which is replaced.
"""

from __future__ import annotations

import re
from collections.abc import Iterable, Iterator

import ahocorasick
import pyarrow as pa
from pyspark.sql import DataFrame, functions as F
from pyspark.sql.types import StructField, StructType

CHARACTERS_PER_EDIT = 20
BLOCK_BYTES = 4 << 20

_OTHER = re.compile(r"[\W_]+")
_LEAKS = pa.list_(pa.struct([("item_id", pa.int64()), ("errors", pa.int32())]))


def plain(text: str | None) -> str:
    """Words in lower case between single spaces, one before and one after; empty without any."""
    found = _OTHER.sub(" ", (text or "").lower()).strip()
    return f" {found} " if found else ""


def least_distance(item: str, text: str) -> int:
    """The least edit distance between ``item`` and any part of ``text``."""
    size = len(item)
    full, high = (1 << size) - 1, 1 << size - 1
    where: dict[str, int] = {}
    for i, c in enumerate(item):
        where[c] = where.get(c, 0) | 1 << i
    up, down, score, best = full, 0, size, size
    for c in text:
        equal = where.get(c, 0)
        vertical = equal | down
        across = (((equal & up) + up) ^ up) | equal
        more, less = down | full & ~(across | up), up & across
        score += bool(more & high) - bool(less & high)
        best = min(best, score)
        more, less = more << 1 & full, less << 1 & full
        up, down = less | full & ~(vertical | more), more & vertical
    return best


def pieces(item: str) -> list[tuple[int, str]]:
    """The parts of an item, one more than edits allowed, each with its place."""
    count = len(item) // CHARACTERS_PER_EDIT + 1
    cuts = [len(item) * i // count for i in range(count + 1)]
    return [(a, item[a:b]) for a, b in zip(cuts, cuts[1:])]


def leaks(text: str, items: list[tuple[int, str]], search: ahocorasick.Automaton) -> list[dict]:
    """The items that ``text`` holds, with their distances."""
    found: dict[int, int] = {}
    seen = set()
    for end, hits in search.iter(text):
        for number, place, size in hits:
            item = items[number][1]
            allowed = len(item) // CHARACTERS_PER_EDIT
            start = end + 1 - size - place
            if found.get(number) == 0 or (number, start) in seen:
                continue
            seen.add((number, start))
            errors = 0 if text.startswith(item, max(start, 0)) else least_distance(
                item, text[max(start - allowed, 0):start + len(item) + allowed])
            if errors <= allowed:
                found[number] = min(errors, found.get(number, errors))
    return [{"item_id": items[n][0], "errors": e} for n, e in sorted(found.items())]


def _searched(items: list[tuple[int, str]]):
    def search(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        where: dict[str, list] = {}
        for number, (_, item) in enumerate(items):
            for place, piece in pieces(item):
                where.setdefault(piece, []).append((number, place, len(piece)))
        automaton = ahocorasick.Automaton()
        for piece, hits in where.items():
            automaton.add_word(piece, hits)
        automaton.make_automaton()
        for batch in batches:
            found = pa.array([leaks(plain(t.as_py()), items, automaton) for t in batch["text"]], _LEAKS)
            if "leaks" in batch.schema.names:  # found by an earlier block
                found = pa.array([a + b for a, b in zip(batch["leaks"].to_pylist(), found.to_pylist())], _LEAKS)
                batch = batch.drop_columns(["leaks"])
            yield batch.append_column("leaks", found)
    return search


def find_leaks(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """``docs`` with ``leaks``: item_id and errors of every item of ``benchmark`` that a document holds."""
    result = docs.drop("leaks")
    items: list[tuple[int, str]] = []
    added = StructField("leaks", docs.sparkSession.createDataFrame(
        [], "x array<struct<item_id: bigint, errors: int>>").schema["x"].dataType)
    schema = StructType([*result.schema, added])
    size, passes = 0, 0
    for item_id, text in benchmark.select(F.col("item_id").cast("long"), "text").toLocalIterator():
        if item := plain(text):
            items.append((item_id, item))
            size += len(item)
        if size >= BLOCK_BYTES:
            result, items, size, passes = result.mapInArrow(_searched(items), schema), [], 0, passes + 1
    if items:
        return result.mapInArrow(_searched(items), schema)
    return result if passes else result.withColumn("leaks", F.array().cast(added.dataType))

"""Removal of word passages that occurred earlier, by super-k-mer partitioning.

A window is ``window`` consecutive words of one document. A word goes when a window
over it has the same words as a window that starts earlier (smaller ``doc_id``, or
the same document further left).

Windows are compared where equal ones are sure to meet. The minimiser of a window is
the least hash of its ``SEED``-word runs, so neighbouring windows mostly share it.
Consecutive windows with one minimiser travel as one string to the minimiser's bucket;
there, sorting brings equal windows together and their words are compared exactly.

Hot passages stay cheap. A task first sorts the windows of its own portion of
documents and sends only the earliest of equal ones, so copies cost a row per portion,
not per document. A minimiser that still has more than its share of windows (the edges
of a passage that very many documents quote) sends each window to a bucket of the
window's own hash.

Defined results for odd rows: a null or empty text has no words; rows without ``doc_id``
come last in the order; rows alike in ``doc_id`` and text count as one and are cut alike;
columns besides the two named are ignored.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame, functions as F
from pyspark.sql.types import LongType, StringType, StructField, StructType

from netweave.llm.words import (
    Words, mixed, portions, run_hashes, run_starts, sliding_min, whole,
)

#: Words of the runs whose hashes serve as minimisers.
SEED = 4
#: Words that one bucket holds on average; a bucket is sorted in one task's memory.
BUCKET_WORDS = 1_000_000
#: At most so many minimisers get their windows spread out. Which ones do changes no result.
SPREAD_MOST = 65_536

#: Text that a task cuts and joins again at a time.
CUT_BYTES = 1 << 20

_LAST = (1 << 63) - 1
#: Parts packed strings; no UTF-8 text holds this byte.
_BETWEEN = b"\xff"
_BUCKETED = "bucket long, heads binary, texts binary, repeats binary"
_CUT = [StructField("n_words", LongType()), StructField("n_removed", LongType()),
        StructField("kept_text", StringType()), StructField("kept_sha256", StringType())]
_RUNS = "doc_id long, text_key long, start long, windows long"


def _keyed(docs: DataFrame) -> DataFrame:
    return docs.select(
        F.coalesce(F.col("doc_id").cast("long"), F.lit(_LAST)).alias("doc_id"),
        F.xxhash64("text").alias("text_key"),
        F.col("text"),
    )


def _sorted_words(part: pa.Table) -> tuple[Words, np.ndarray]:
    """The words of a portion with its documents in order, and each document's key."""
    keys = np.stack([part[c].to_numpy() for c in ("doc_id", "text_key")])
    order = np.lexsort(keys[::-1])
    return Words(whole(part["text"].take(pa.array(order)))), keys[:, order]


def _minimisers(hashes: np.ndarray, window: int) -> np.ndarray:
    return sliding_min(run_hashes(hashes, SEED), window - SEED + 1)


def earliest_equal(starts: np.ndarray, signs: np.ndarray, words: Words, window: int) -> np.ndarray:
    """For each window the first start of a window with the same words.

    ``signs`` are the windows' hashes. Windows with equal hashes are then compared by
    their text, so a collision of hashes does not join different windows.
    """
    order = np.argsort(signs)
    ranked = signs[order]
    head = np.ones(len(order), bool)
    head[1:] = ranked[1:] != ranked[:-1]
    if head.all():
        return starts.copy()
    first = np.empty_like(starts)
    first[order] = np.minimum.reduceat(starts[order], np.flatnonzero(head))[np.cumsum(head) - 1]
    clashes = []
    # Neighbouring windows whose first ones are neighbours too are compared as one text.
    for i, n in zip(*_runs(first != starts, starts - np.arange(len(starts)), first - starts)):
        mine, other = (words.span(x[i], x[i] + n + window - 1) for x in (starts, first))
        if mine != other and mine.split() != other.split():
            clashes.append(signs[i:i + n])
    if clashes:
        seen: dict[tuple, int] = {}
        for i in np.flatnonzero(np.isin(signs, np.concatenate(clashes))):
            first[i] = seen.setdefault(tuple(words.span(starts[i], starts[i] + window).split()), starts[i])
    return first


def _runs(mask: np.ndarray, *same: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """First index and length of each run of set entries over which the given arrays don't change."""
    cut = np.ones(len(mask), bool)
    if len(mask):
        cut[1:] = ~mask[:-1]
        for values in same:
            cut[1:] |= values[1:] != values[:-1]
    begins = np.flatnonzero(mask & cut)
    ends = np.flatnonzero(np.append(cut | ~mask, True))
    return begins, ends[np.searchsorted(ends, begins, side="right")] - begins


def _numbered(keys: np.ndarray) -> np.ndarray:
    """A number for each column of sorted keys, the same one for columns that are alike."""
    return np.cumsum(np.append(False, (keys[:, 1:] != keys[:, :-1]).any(axis=0)), dtype=np.int32)


def _pack(numbers: np.ndarray) -> bytes:
    return zstandard.compress(np.ascontiguousarray(numbers.T, np.int64).tobytes(), 1)


def _unpack(data: bytes, width: int) -> np.ndarray:
    return np.frombuffer(zstandard.decompress(data), np.int64).reshape(width, -1).T


def _counted(window: int):
    """Per portion, the minimisers with the most windows, and under null all windows and words."""
    def count(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in portions(batches):
            words, _ = _sorted_words(part)
            starts = run_starts(words.begins, window)
            if not len(starts):
                continue
            mins = _minimisers(words.hashes(), window)[starts]
            change = np.ones(len(mins), bool)
            change[1:] = mins[1:] != mins[:-1]
            values, counts = np.unique(mins[change], return_counts=True)
            often = counts > max(2, len(starts) >> 15)
            yield pa.RecordBatch.from_arrays([
                pa.array([None, *values[often].view(np.int64).tolist()], pa.int64()),
                pa.array([len(starts), *counts[often].tolist()], pa.int64()),
            ], ["minimiser", "windows"])
    return count


def _packed(window: int, buckets: int, spread: np.ndarray):
    """Per portion, a row for each bucket: the earliest of equal windows, and a share of the repeated ones."""
    def packed(part: pa.Table) -> pa.RecordBatch | None:
        # Arrays with an entry for each window go as soon as they are used: they hold most of the memory.
        words, keys = _sorted_words(part)
        begins, hashes = words.begins, words.hashes()
        starts = run_starts(begins, window)
        if not len(starts):
            return None
        signs = run_hashes(hashes, window)[starts]
        first = earliest_equal(starts, signs, words, window)
        owner = np.repeat(np.arange(len(begins) - 1, dtype=np.int32), np.diff(begins))
        doc, lead = owner[starts], owner[first]
        del owner
        copy = _numbered(keys)
        shift = starts - begins[doc]
        repeat = (first != starts) & ((copy[doc] != copy[lead]) | (shift != first - begins[lead]))
        del lead
        at, length = _runs(repeat, doc)
        repeats = np.stack([*keys[:, doc[at]], shift[at], length], axis=1)
        earliest = first == starts
        del first, repeat

        route = _minimisers(hashes, window)[starts]
        hot = np.isin(route, spread)
        route[hot] = signs[hot]
        del hashes, signs, hot
        at, length = _runs(earliest, doc, route)
        bucket = (mixed(route[at], 1) % np.uint64(buckets)).astype(np.int64)
        order = np.argsort(bucket, kind="stable")
        at, length, bucket = at[order], length[order], bucket[order]
        heads = np.stack([*keys[:, doc[at]], shift[at], length + window - 1], axis=1)
        left = words.starts[starts[at]].tolist()
        right = words.ends[starts[at] + length + window - 2].tolist()
        del earliest, route, doc, shift, starts

        text = words.data.data
        cuts = np.flatnonzero(np.append(True, bucket[1:] != bucket[:-1])).tolist() + [len(bucket)]
        rows = []
        for i, (a, b) in enumerate(zip(cuts, cuts[1:])):
            joined = _BETWEEN.join([text[x:y] for x, y in zip(left[a:b], right[a:b])])
            rows.append((int(bucket[a]), _pack(heads[a:b]), zstandard.compress(joined, 3),
                         _pack(repeats[i::len(cuts) - 1])))
        return pa.RecordBatch.from_arrays(
            [pa.array(c, t) for c, t in zip(zip(*rows), (pa.int64(), *[pa.binary()] * 3))],
            ["bucket", "heads", "texts", "repeats"])

    def pack(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return filter(None, map(packed, portions(batches)))
    return pack


def _judged(window: int):
    """The repeated windows of one bucket, with those that were found before packing."""
    def judge(table: pa.Table) -> pa.Table:
        heads = np.concatenate([_unpack(x, 4) for x in table["heads"].to_pylist()])
        found = [_unpack(x, 4) for x in table["repeats"].to_pylist()]
        texts = _BETWEEN.join(zstandard.decompress(x) for x in table["texts"].to_pylist()).split(_BETWEEN)
        # In the order of documents, so that the first position is the earliest.
        order = np.lexsort(heads[:, 2::-1].T)
        heads = heads[order]
        words = Words(pa.array([texts[i] for i in order], pa.binary()))
        del texts
        begins = words.begins
        starts = run_starts(begins, window)
        first = earliest_equal(starts, run_hashes(words.hashes(), window)[starts], words, window)
        owner = np.repeat(np.arange(len(heads), dtype=np.int32), heads[:, 3])
        mine, lead = owner[starts], owner[first]
        shift = heads[mine, 2] + starts - begins[mine]
        copy = _numbered(heads[:, :2].T)
        alike = (copy[mine] == copy[lead]) & (shift == heads[lead, 2] + first - begins[lead])
        at, length = _runs((first != starts) & ~alike, mine)
        runs = np.concatenate([*found, np.stack([heads[mine[at], 0], heads[mine[at], 1], shift[at], length], axis=1)])
        return pa.table([pa.array(c) for c in np.ascontiguousarray(runs.T)],
                        names=["doc_id", "text_key", "start", "windows"])
    return judge


def repeated_windows(docs: DataFrame, window: int = 20) -> DataFrame:
    """Runs of windows that occurred earlier: (doc_id, text_key, start, windows)."""
    if window < SEED:
        raise ValueError(f"a window has {SEED} words at least")
    keyed = _keyed(docs)
    counts = (keyed.mapInArrow(_counted(window), "minimiser long, windows long")
              .groupBy("minimiser").agg(F.sum("windows").alias("windows")))
    top = counts.orderBy(F.col("minimiser").isNotNull(), F.desc("windows")).limit(SPREAD_MOST).collect()
    words = top[0]["windows"] if top and top[0]["minimiser"] is None else 0
    buckets = max(1, 3 * words // BUCKET_WORDS)
    share = words / buckets / 200
    spread = np.array([r["minimiser"] for r in top if r["minimiser"] is not None and r["windows"] > max(share, 1000)],
                      np.int64).view(np.uint64)
    return (keyed.mapInArrow(_packed(window, buckets, spread), _BUCKETED)
            .groupBy("bucket").applyInArrow(_judged(window), _RUNS))


def _cut(batches: Iterable[pa.RecordBatch], window: int) -> Iterator[pa.RecordBatch]:
    for batch in portions(batches, size=CUT_BYTES):
        rows = []
        for text, runs in zip(batch["text"], batch["runs"].to_pylist()):
            words = (text.as_py() or "").encode().split()
            kept = words
            if runs:
                keep = np.ones(len(words), bool)
                for run in runs:
                    keep[run["start"]:run["start"] + run["windows"] + window - 1] = False
                kept = [words[i] for i in np.flatnonzero(keep)]
            joined = b" ".join(kept)
            rows.append((len(words), len(words) - len(kept), joined.decode(), hashlib.sha256(joined).hexdigest()))
        columns = list(zip(*rows)) or [()] * 4
        yield pa.RecordBatch.from_arrays(
            [*(whole(batch.column(i)) for i, c in enumerate(batch.column_names) if c not in ("text", "runs")),
             *(pa.array(c, t) for c, t in zip(columns, (pa.int64(), pa.int64(), pa.string(), pa.string())))],
            [*(c for c in batch.column_names if c not in ("text", "runs")),
             "n_words", "n_removed", "kept_text", "kept_sha256"])


def _with_runs(docs: DataFrame, window: int) -> DataFrame:
    """``docs`` with ``runs``, the windows that go; null where nothing does."""
    runs = (repeated_windows(docs, window).groupBy("doc_id", "text_key")
            .agg(F.collect_list(F.struct("start", "windows")).alias("runs"))
            .select(F.col("doc_id").alias("_order_id"), F.col("text_key").alias("_text_key"), "runs"))
    keyed = docs.drop("runs").withColumns({
        "_order_id": F.coalesce(F.col("doc_id").cast("long"), F.lit(_LAST)), "_text_key": F.xxhash64("text")})
    return keyed.join(runs.hint("shuffle_hash"), ["_order_id", "_text_key"], "left").drop("_order_id", "_text_key")


def remove_repeated_passages(docs: DataFrame, window: int = 20) -> DataFrame:
    """Each document's ``doc_id``, ``n_words``, ``n_removed``, ``kept_text`` and ``kept_sha256``.

    ``kept_text`` is the kept words joined by one space.
    """
    kind = docs.schema["doc_id"].dataType.simpleString()
    return _with_runs(docs.select("doc_id", "text"), window).select("doc_id", "text", "runs").mapInArrow(
        lambda batches: _cut(batches, window),
        f"doc_id {kind}, n_words long, n_removed long, kept_text string, kept_sha256 string")


def cut_repeated_passages(docs: DataFrame, window: int = 20) -> DataFrame:
    """``docs`` with the passages cut from ``text``; a text without any stays as it is."""
    changed = _with_runs(docs, window).withColumn("_whole", F.when(F.col("runs").isNull(), F.col("text")))
    schema = StructType([*(f for f in changed.schema if f.name not in ("text", "runs")), *_CUT])
    return (changed.mapInArrow(lambda batches: _cut(batches, window), schema)
            .withColumn("text", F.coalesce("_whole", "kept_text")).select(docs.columns))

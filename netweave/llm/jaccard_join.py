"""Near-duplicate documents: a Jaccard join on word shingles, filtered by several token orders.

Two documents link when their sets of ``SHINGLE``-word shingles have a Jaccard
similarity of ``percent`` / 100 or more. Under any total order of all shingles, two such
sets share a shingle among the first quarter or so of each (the prefix). The join uses
several orders: each puts rare shingles before common ones, and equally common ones in
an own pseudo-random sequence. Only pairs that meet in a prefix under every order are
compared.

Because common passages come last, a document that merely quotes one has nothing of it
in its prefix. Where a shingle's position leaves too few shingles behind it for the
needed overlap, the pair is dropped as well.

Large groups of copies are not expanded into pairs. Equal sets count once. In a first
pass each document is compared only with the document that has the shingle earliest in
its prefix; the second pass takes every pair that still lies in different groups.

Defined results for odd rows: a null text or one without words has an empty set and no
links; a text with fewer words than a shingle is one shingle; rows alike in ``doc_id`` and
text count as one, rows that share only ``doc_id`` also share a group; a null ``doc_id`` is
kept with its size and the component of its copies. Other columns are ignored.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame, functions as F

from netweave.llm.components import components, removed, stored
from netweave.llm.words import Words, mixed, portions, run_hashes, run_starts, whole
from netweave.session import run_folder

SHINGLE = 5
#: Token orders that must all agree on a pair.
ORDERS = 2
#: Shingles whose frequency the orders know. The rest count as rare; this changes no result.
COMMON_MOST = 1 << 18
#: Prefix shingles that one bucket holds on average, for each order.
BUCKET_TOKENS = 1_000_000
#: Text that a task shingles at a time.
PORTION = 3 << 20
#: Text on either side of the pairs that a task compares at a time.
PAIR_BYTES = 1 << 20
#: Places in the list of marks by which texts of compared documents are picked out; a prime number.
MARKS = 16_777_213


def _sets(words: Words) -> tuple[np.ndarray, np.ndarray]:
    """The shingle hashes of all texts, sorted and distinct within each, and where each text's begin."""
    hashes, begins = words.hashes(), words.begins
    starts = run_starts(begins, SHINGLE)
    owner = np.repeat(np.arange(len(begins) - 1), np.diff(begins))
    signs, of = run_hashes(hashes, SHINGLE)[starts], owner[starts]
    counts = np.diff(begins)
    short = np.flatnonzero((counts > 0) & (counts < SHINGLE))
    if len(short):
        alone = np.array([run_hashes(hashes[begins[i]:begins[i + 1]], int(counts[i]))[0] ^ np.uint64(counts[i])
                          for i in short], np.uint64)
        signs, of = np.concatenate([signs, alone]), np.concatenate([of, short])
    order = np.lexsort((signs, of))
    signs, of = signs[order], of[order]
    new = np.ones(len(of), bool)
    new[1:] = (signs[1:] != signs[:-1]) | (of[1:] != of[:-1])
    signs, of = signs[new], of[new]
    return signs, np.searchsorted(of, np.arange(len(begins)))


def _set_hash(signs: np.ndarray, begins: np.ndarray, seed: int) -> np.ndarray:
    """A hash over each whole set."""
    sums = np.concatenate([[np.uint64(0)], np.cumsum(mixed(signs, seed))])
    return sums[begins[1:]] - sums[begins[:-1]]


def _described(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Each document's set size and two hashes over its whole set."""
    for part in portions(batches, size=PORTION):
        signs, begins = _sets(Words(whole(part["text"]), lower=True))
        one, two = (_set_hash(signs, begins, seed) for seed in (11, 12))
        yield pa.RecordBatch.from_arrays(
            [whole(part["doc_id"]), pa.array(np.diff(begins).astype(np.int64)),
             pa.array(one.view(np.int64)), pa.array(two.view(np.int64))], ["doc_id", "size", "one", "two"])


def _common(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Shingles found in several documents of a portion, and in how many."""
    for part in portions(batches, size=PORTION):
        tokens, counts = np.unique(_sets(Words(whole(part["text"]), lower=True))[0], return_counts=True)
        often = counts > 1
        yield pa.RecordBatch.from_arrays([pa.array(tokens[often].view(np.int64)), pa.array(counts[often])],
                                         ["token", "documents"])


def _pack(numbers: np.ndarray) -> bytes:
    """Compressed with the bytes of equal weight side by side: sorted numbers share the high ones."""
    planes = np.ascontiguousarray(numbers).view(np.uint8).reshape(len(numbers), -1).T
    return zstandard.compress(np.ascontiguousarray(planes).tobytes(), 1)


def _unpack(data: bytes, kind: type) -> np.ndarray:
    planes = np.frombuffer(zstandard.decompress(data), np.uint8).reshape(np.dtype(kind).itemsize, -1)
    return np.ascontiguousarray(planes.T).reshape(-1).view(kind)


def prefix_length(size: np.ndarray, percent: int) -> np.ndarray:
    """How many first shingles of a set of ``size`` are sure to hold one of any similar set."""
    return size - -(-size * percent // 100) + 1


def _prefixes(percent: int, buckets: int, common: np.ndarray, ranks: np.ndarray):
    """Per portion and bucket, the documents' prefix shingles under each order."""
    low = (1 << 24) - 1
    known = np.zeros(low + 1, bool)
    known[(common & np.uint64(low)).astype(np.int64)] = True

    def pack(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in portions(batches, size=PORTION):
            signs, begins = _sets(Words(whole(part["text"]), lower=True))
            sizes, sets = np.diff(begins), _set_hash(signs, begins, 11)
            level = np.zeros(len(signs), np.uint64)
            maybe = np.flatnonzero(known[(signs & np.uint64(low)).astype(np.int64)])
            if len(maybe):
                at = np.searchsorted(common, signs[maybe]).clip(max=len(common) - 1)
                level[maybe] = np.where(common[at] == signs[maybe], ranks[at], np.uint64(0))
            prefix = prefix_length(sizes, percent)
            filled = np.flatnonzero(sizes)
            ids = part["doc_id"].to_numpy()
            for turn in range(ORDERS):
                # Rank of frequency first, then the order's own sequence; equal only for the same shingle.
                keys = (level << np.uint64(58)) | (mixed(signs, turn + 1) >> np.uint64(6))
                taken = [np.sort(keys[begins[i]:begins[i + 1]])[:prefix[i]] for i in filled]
                if not taken:
                    continue
                of = np.repeat(filled, prefix[filled])
                at = np.arange(len(of)) - np.repeat(np.cumsum(prefix[filled]) - prefix[filled], prefix[filled])
                keys = np.concatenate(taken)
                bucket = (mixed(keys, 9) % np.uint64(buckets)).astype(np.int64)
                order = np.lexsort((keys, bucket))
                keys, of, at, bucket = keys[order], of[order], at[order], bucket[order]
                cuts = [*np.flatnonzero(np.append(True, bucket[1:] != bucket[:-1])).tolist(), len(bucket)]
                rows = []
                for a, b in zip(cuts, cuts[1:]):
                    docs, place = np.unique(of[a:b], return_inverse=True)
                    rows.append((turn, int(bucket[a]), _pack(keys[a:b]), _pack(place.astype(np.int32)),
                                 _pack(at[a:b].astype(np.int32)), _pack(ids[docs]), _pack(sizes[docs]),
                                 _pack(sets[docs])))
                kinds = (pa.int32(), pa.int64(), *[pa.binary()] * 6)
                yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows), kinds)],
                                                 ["turn", "bucket", "keys", "place", "at", "docs", "sizes", "sets"])
    return pack


def _repeated(keys: np.ndarray) -> np.ndarray:
    """The positions of keys that occur several times, sorted by key."""
    order = np.argsort(keys)
    same = np.zeros(len(keys) + 1, bool)
    same[1:-1] = keys[order[1:]] == keys[order[:-1]]
    return order[same[:-1] | same[1:]]


def _shared():
    """The prefix shingles of one bucket that several different sets have, with the first of them.

    Copies have the same set and so the same prefix: the least ``doc_id`` stands for all.
    """
    def find(table: pa.Table) -> pa.Table:
        parts = [[_unpack(x, kind) for x in table[c].to_pylist()] for c, kind in
                 (("keys", np.uint64), ("place", np.int32), ("at", np.int32), ("docs", np.int64), ("sizes", np.int64),
                  ("sets", np.uint64))]
        keys, at = np.concatenate(parts[0]), np.concatenate(parts[2]).astype(np.int64)
        docs, sizes, sets = (np.concatenate([x[p] for x, p in zip(part, parts[1])]) for part in parts[3:])
        order = _repeated(keys)
        order = order[np.lexsort((docs[order], sets[order], keys[order]))]
        new = np.ones(len(order), bool)
        new[1:] = (keys[order[1:]] != keys[order[:-1]]) | (sets[order[1:]] != sets[order[:-1]])
        order = order[new]
        order = order[_repeated(keys[order])]
        keys, at, docs, sizes = keys[order], at[order], docs[order], sizes[order]
        order = np.lexsort((docs, at, keys))
        keys, at, docs, sizes = keys[order], at[order], docs[order], sizes[order]
        head = np.ones(len(keys), bool)
        head[1:] = keys[1:] != keys[:-1]
        group = np.cumsum(head) - 1
        first = np.flatnonzero(head)[group] if len(keys) else group
        return pa.table({
            "turn": pa.array(np.full(len(keys), table["turn"][0].as_py()), pa.int32()),
            "list": (table["bucket"][0].as_py() << 32) + group, "doc_id": docs, "at": at, "size": sizes,
            "first_id": docs[first], "first_at": at[first], "first_size": sizes[first]})
    return find


def _possible(percent: int, at: str, size: str, other_at: str, other_size: str) -> str:
    """SQL: the shingles from the shared one on can still make up the needed overlap."""
    need = f"{percent} * ({size} + {other_size})"
    return (f"100 * least({size}, {other_size}) >= {percent} * greatest({size}, {other_size}) and "
            f"{100 + percent} * least({size} - {at}, {other_size} - {other_at}) >= {need}")


def _agreed(pairs: DataFrame) -> DataFrame:
    """The pairs (a, b) that every order has found."""
    return (pairs.where("a != b").select("turn", F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b"))
            .groupBy("a", "b").agg(F.expr("bit_or(shiftleft(1, turn))").alias("turns"))
            .where(F.col("turns") == (1 << ORDERS) - 1).select("a", "b"))


def _similar(percent: int):
    def verify(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        # Cut by either text: the words of a whole batch of pairs take many times the memory of the texts.
        for half in portions(batches, "one", PAIR_BYTES):
            for part in portions(half.to_batches(), "two", PAIR_BYTES):
                one = _sets(Words(whole(part["one"]), lower=True))
                two = _sets(Words(whole(part["two"]), lower=True))
                keep = []
                for i in range(part.num_rows):
                    x, y = (s[b[i]:b[i + 1]] for s, b in (one, two))
                    both = len(np.intersect1d(x, y, assume_unique=True))
                    keep.append(100 * both >= percent * (len(x) + len(y) - both) > 0)
                yield from part.select(["a", "b"]).filter(pa.array(keep, pa.bool_())).to_batches()
    return verify


def _marked(places: np.ndarray):
    """Keep the rows whose ``doc_id`` has one of the marks."""
    marks = np.zeros(MARKS, bool)
    marks[places] = True
    marks = np.packbits(marks, bitorder="little")

    def pick(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            place = batch["doc_id"].to_numpy() % MARKS
            yield batch.filter(pa.array((marks[place >> 3] >> (place & 7).astype(np.uint8) & 1).astype(bool)))
    return pick


def _links(pairs: DataFrame, rows: DataFrame, percent: int, folder: str) -> DataFrame:
    """The pairs that are similar. The texts of documents in ``pairs`` (a stored table) are stored in ``folder``.

    A join would move all texts to find these, so each task picks them out by marks of fixed
    size. The few others that share a mark meet no pair.
    """
    places = pairs.select(F.explode(F.array("a", "b")).alias("id")).select(F.expr(f"pmod(id, {MARKS})").alias("place"))
    texts = stored(rows.mapInArrow(_marked(places.distinct().toArrow()["place"].to_numpy()), rows.schema), folder)
    one = texts.select(F.col("doc_id").alias("a"), F.col("text").alias("one"))
    two = texts.select(F.col("doc_id").alias("b"), F.col("text").alias("two"))
    return (pairs.join(two, "b").join(one, "a").select("a", "b", "one", "two")
            .mapInArrow(_similar(percent), "a long, b long"))


def near_duplicates(docs: DataFrame, percent: int = 75) -> DataFrame:
    """(doc_id, n_shingles, component_id) of every row; a component is named by its least ``doc_id``."""
    spark = docs.sparkSession
    folder = run_folder(spark, "near-duplicates")
    rows = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    described = stored(rows.mapInArrow(_described, "doc_id long, size long, one long, two long"), f"{folder}/sets")
    # One document stands for all with its set. Copies are found by key, so they need no comparison.
    chosen = (described.where("size > 0").groupBy("size", "one", "two")
              .agg(F.min("doc_id").alias("chosen")))
    tokens = described.agg(F.sum(F.col("size") * (100 - percent) / 100 + 1)).first()[0] or 0
    buckets = max(1, int(tokens / BUCKET_TOKENS))

    common = (rows.mapInArrow(_common, "token long, documents long").groupBy("token")
              .agg(F.sum("documents").alias("documents")).orderBy(F.desc("documents"), "token")
              .limit(COMMON_MOST).toArrow())
    order = np.argsort(values := common["token"].to_numpy().view(np.uint64))
    ranks = np.log2(common["documents"].to_numpy()[order] + 1.0).clip(1, 63).astype(np.uint64)

    rows = rows.where("doc_id is not null")
    packed = rows.mapInArrow(
        _prefixes(percent, buckets, values[order], ranks),
        "turn int, bucket long, keys binary, place binary, at binary, docs binary, sizes binary, sets binary")
    shared = stored(packed.groupBy("turn", "bucket").applyInArrow(
        _shared(), "turn int, list long, doc_id long, at long, size long, "
        "first_id long, first_at long, first_size long"), f"{folder}/shared")
    near = stored(_agreed(shared.where(_possible(percent, "at", "size", "first_at", "first_size"))
                          .select("turn", F.col("doc_id").alias("a"), F.col("first_id").alias("b"))), f"{folder}/near")
    links = stored(_links(near, rows, percent, f"{folder}/texts"), f"{folder}/links")
    groups = components(links)

    # What is left: members of one shingle's list that lie in different groups.
    named = (shared.select("turn", "list", "doc_id", "at", "size")
             .join(groups.withColumnRenamed("node", "doc_id"), "doc_id", "left")
             .withColumn("component", F.coalesce("component", "doc_id")))
    mixed_lists = (named.groupBy("turn", "list").agg(F.min("component").alias("low"), F.max("component").alias("high"))
                   .where("low != high").select("turn", "list", "low"))
    open_lists = stored(named.join(mixed_lists, ["turn", "list"]), f"{folder}/open")
    # Lists are mostly one large group and few others; only the others meet all members.
    major = (open_lists.groupBy("turn", "list", "component").count()
             .groupBy("turn", "list").agg(F.max_by("component", F.struct("count", "component")).alias("major")))
    minor = (open_lists.join(major, ["turn", "list"]).where("component != major")
             .select("turn", "list", *(F.col(c).alias(f"other_{c}") for c in ("doc_id", "at", "size", "component"))))
    rest = _agreed(open_lists.join(minor, ["turn", "list"]).where("component != other_component")
                   .where(_possible(percent, "at", "size", "other_at", "other_size"))
                   .select("turn", F.col("doc_id").alias("a"), F.col("other_doc_id").alias("b")))
    rest = stored(rest.join(near, ["a", "b"], "left_anti"), f"{folder}/rest")
    # From here on only the pairs, the links and the set sizes are read.
    removed(spark, *(f"{folder}/{name}" for name in ("shared", "open", "near", "texts")))
    final = components(links.union(stored(_links(rest, rows, percent, f"{folder}/late_texts"), f"{folder}/late")))
    removed(spark, f"{folder}/late_texts")

    sets = (chosen.join(final.withColumnRenamed("node", "chosen"), "chosen", "left")
            .select("size", "one", "two", F.coalesce("component", "chosen").alias("component_id")))
    return (described.join(sets, ["size", "one", "two"], "left")
            .select("doc_id", F.col("size").alias("n_shingles"),
                    F.coalesce("component_id", "doc_id").alias("component_id")))

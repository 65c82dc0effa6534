"""A Merkle manifest of a dataset: one root digest, and for every row the proof that it belongs.

Rows are the leaves of one binary tree per group (such as a language), in the order of their
key; the trees' roots are in turn the leaves of the last tree. Every two neighbours become the
SHA-256 of their digests' hex text, a last one without neighbour the SHA-256 of its own.

Trees are cut into blocks of ``1 << LEVELS`` neighbours, so no task holds more than a block.
Within a block each node gets the siblings on its way to the block's top (a segment). Then
pointers jump: joining the nodes with themselves doubles the distance to the ancestor each
one points at and appends the ancestor's segment, until every leaf points at the root.

A segment is a list with one entry per level: ``L`` or ``R`` (the side on which the sibling
stands) and its digest, or nothing where a node has no sibling.

Defined results for odd rows: nulls are told apart from all values, also as group and key;
repeated rows are leaves of their own, next to each other; an empty table has no rows and no
root; columns that are not named are ignored.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from functools import reduce
from hashlib import sha256

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window, functions as F

from netweave.llm.components import stored
from netweave.session import run_folder

#: Levels of a block: a pointer spans so many at first.
LEVELS = 12

_NODE = "tree long, at long, size long, digest string"


def row_digest(*values: Column) -> Column:
    """Digest of a row's values: each as its length in bytes and text, so that no two rows run together."""
    texts = [v.cast("string") for v in values]
    return F.sha2(F.concat(*(F.when(t.isNull(), "-").otherwise(F.concat(F.octet_length(t).cast("string"), F.lit(":"), t))
                             for t in texts)), 256)


def _counted(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Sorted rows with ``number``: how many of their group come before in the same task."""
    last, begun = None, 0
    for batch in batches:
        runs = pc.run_end_encode(batch["grp"])
        numbers, start = [], 0
        for value, end in zip(runs.values.to_pylist(), runs.run_ends.to_pylist()):
            if start or value != last:
                begun = 0
            numbers.append(np.arange(begun, begun + end - start))
            begun, last, start = begun + end - start, value, end
        yield batch.append_column("number", pa.array(np.concatenate(numbers or [np.zeros(0, np.int64)])))


def numbered(rows: DataFrame, *order: str) -> DataFrame:
    """``rows`` with ``at``, their place in their group ``grp`` from 0 on, and ``size``, the group's rows.

    Rows are sorted over all tasks; a group of any size may span several of them.
    """
    kinds = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in rows.schema)
    dealt = (rows.repartitionByRange("grp", *order).sortWithinPartitions("grp", *order)
             .withColumn("task", F.spark_partition_id()))
    held = stored(dealt.mapInArrow(_counted, f"{kinds}, task int, number long"),
                  run_folder(rows.sparkSession, "manifest-order"))
    group = Window.partitionBy("grp")
    tasks = (held.groupBy("grp", "task").count()
             .select(F.col("grp").alias("of"), F.col("task").alias("by"), F.sum("count").over(group).alias("size"),
                     (F.sum("count").over(group.orderBy("task")) - F.col("count")).alias("before")))
    return (held.join(tasks, held["grp"].eqNullSafe(tasks["of"]) & (held["task"] == tasks["by"]))
            .select(*rows.columns, (F.col("number") + F.col("before")).alias("at"), "size"))


def _climbed(table: pa.Table, height: int) -> list[list[str]]:
    """The levels of one block (sorted nodes) from its nodes to its top, which lies ``height`` levels up at most."""
    size, levels = table["size"][0].as_py(), [table["digest"].to_pylist()]
    for _ in range(min(height, (size - 1).bit_length())):
        below = levels[-1]
        levels.append([sha256("".join(below[i:i + 2]).encode()).hexdigest() for i in range(0, len(below), 2)])
    return levels


def _tops(height: int):
    """The top of one block, as a node of the next hop."""
    def climb(table: pa.Table) -> pa.Table:
        table = table.sort_by("at")
        return pa.table({"tree": table["tree"][:1], "at": [table["at"][0].as_py() >> height],
                         "size": [-(-table["size"][0].as_py() >> height)], "digest": _climbed(table, height)[-1]})
    return climb


def _pointed(height: int):
    """Every node of one block with its siblings up to the block's top."""
    def point(table: pa.Table) -> pa.Table:
        table = table.sort_by("at")
        levels, segments = _climbed(table, height), []
        for i in range(len(table)):
            segment = []
            for level in levels[:-1]:
                other = i ^ 1
                segment.append(("L" if i & 1 else "R") + level[other] if other < len(level) else "")
                i >>= 1
            segments.append(segment)
        return (table.append_column("up", pa.array([table["at"][0].as_py() >> height] * len(table), pa.int64()))
                .append_column("segment", pa.array(segments, pa.list_(pa.string())))
                .append_column("top", pa.array(levels[-1] * len(table), pa.string())))
    return point


def _blocks(nodes: DataFrame, levels: int):
    return nodes.groupBy("tree", F.shiftright("at", levels).alias("block"))


def _hops(size: int, levels: int) -> int:
    """Hops from a leaf of a tree of ``size`` leaves to its root; one at least."""
    return max(1, -(-(size - 1).bit_length() // levels))


def _pointers(nodes: DataFrame, levels: int, hop: int, height: int, hops: int) -> DataFrame:
    """``nodes`` of one hop with the ancestor they point at and the siblings on the way.

    The trees' roots come at hop ``height`` and are the leaves of tree -1, whose root comes at ``hops``.
    """
    kinds = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in nodes.schema)
    found = _blocks(nodes, levels).applyInArrow(_pointed(levels), f"{kinds}, up long, segment array<string>, top string")
    ends, none = hop + 1 == height, F.lit(None).cast("string")
    return found.select(
        F.lit(hop).alias("hop"), F.lit(hop + 1).alias("up_hop"), F.lit(-1).cast("long").alias("up_tree") if ends else
        F.col("tree").alias("up_tree"), F.col("tree" if ends else "up").alias("up_at"),
        (F.col("top") if ends else none).alias("subroot"), (F.col("top") if hop + 1 == hops else none).alias("root"),
        "segment", *(c for c in nodes.columns if c != "size"))


def _jumped(nodes: DataFrame, pointers: DataFrame) -> DataFrame:
    """``nodes`` pointing at what their ancestors point at, with the ancestors' segments appended."""
    above = pointers.select(*(F.col(c).alias(f"_{c}") for c in (
        "hop", "tree", "at", "up_hop", "up_tree", "up_at", "segment", "subroot", "root")))
    joined = nodes.join(above, (F.col("up_hop") == F.col("_hop")) & (F.col("up_tree") == F.col("_tree"))
                        & (F.col("up_at") == F.col("_at")), "left")
    new = {c: F.coalesce(f"_{c}", c) for c in ("up_hop", "up_tree", "up_at")}
    new |= {c: F.coalesce(c, f"_{c}") for c in ("subroot", "root")}
    new["segment"] = F.concat("segment", F.coalesce("_segment", F.array().cast("array<string>")))
    return joined.select(*(new[c].alias(c) if c in new else F.col(c) for c in nodes.columns))


def prove(leaves: DataFrame, levels: int = LEVELS) -> DataFrame:
    """(grp, key, leaf, claimed, subroot, root, proof) for ``leaves`` (grp, key, leaf, claimed).

    ``leaf`` is the digest of the row, which the tree is built from. ``claimed`` is carried
    along: ``folded(claimed, proof)`` equals ``root`` only if it is the same digest.
    """
    folder = run_folder(leaves.sparkSession, "manifest")
    leaves = stored(leaves.select("grp", "key", "leaf", "claimed"), f"{folder}/leaves")
    trees = stored(numbered(leaves.select(F.lit(0).alias("grp"), F.col("grp").alias("name")).distinct(), "name"),
                   f"{folder}/trees").select("name", F.col("at").alias("tree"), F.col("size").alias("trees"))
    placed = numbered(leaves, "key", "leaf")
    nodes = stored(placed.join(trees, placed["grp"].eqNullSafe(trees["name"])).select(
        "tree", "at", "size", F.col("leaf").alias("digest"), "grp", "key", "claimed"), f"{folder}/nodes")
    largest = nodes.agg(F.max("size")).first()[0] or 1
    n_trees = trees.agg(F.max("trees")).first()[0] or 1
    height = _hops(largest, levels)
    hops = height + _hops(n_trees, levels)

    level, pointers = nodes.select("tree", "at", "size", "digest"), []
    for hop in range(1, hops):
        level = _blocks(level, levels).applyInArrow(_tops(levels), _NODE)
        if hop == height:
            level = level.select(F.lit(-1).cast("long").alias("tree"), F.col("tree").alias("at"),
                                 F.lit(n_trees).cast("long").alias("size"), "digest")
        level = stored(level, f"{folder}/level-{hop}")
        pointers.append(_pointers(level, levels, hop, height, hops))
    known = reduce(DataFrame.unionByName, pointers)

    proofs, reached, span = _pointers(nodes, levels, 0, height, hops), 1, 1
    while reached < hops:
        # Every pointer in ``known`` spans ``span`` hops, or ends at the root.
        known = stored(known, f"{folder}/pointers-{span}")
        proofs = _jumped(proofs, known.where(F.col("hop") == reached))
        known, reached, span = _jumped(known, known), reached + span, 2 * span
    return proofs.select("grp", "key", F.col("digest").alias("leaf"), "claimed", "subroot", "root",
                         F.col("segment").alias("proof"))


def siblings(proof: Column) -> Column:
    """The digests that a proof consists of, without their sides."""
    return F.array_join(F.transform(proof, lambda s: F.substring(s, 2, 64)), "")


def folded(digest: Column, proof: Column) -> Column:
    """The root that follows from a row's digest and its proof."""
    def step(below: Column, entry: Column) -> Column:
        other = F.substring(entry, 2, 64)
        return F.sha2(F.when(entry.startswith("L"), F.concat(other, below)).otherwise(F.concat(below, other)), 256)
    return F.aggregate(proof, digest, step)

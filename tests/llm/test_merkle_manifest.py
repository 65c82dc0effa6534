"""Manifests against trees built in plain Python. The rows are made up."""

import hashlib
import random

import pytest
from pyspark.sql import functions as F

from netweave.llm import merkle_manifest as manifest

SCHEMA = "grp string, key long, text string, at long, size long"


def sha(text):
    return hashlib.sha256(text.encode()).hexdigest()


def tree(leaves):
    """Root and the siblings of each leaf on its way there."""
    proofs, of, level = [[] for _ in leaves], [[i] for i in range(len(leaves))], leaves
    while len(level) > 1:
        for k in range(0, len(level) - 1, 2):
            for i in of[k]:
                proofs[i].append(level[k + 1])
            for i in of[k + 1]:
                proofs[i].append(level[k])
        of = [sum(of[k:k + 2], []) for k in range(0, len(level), 2)]
        level = [sha("".join(level[k:k + 2])) for k in range(0, len(level), 2)]
    return level[0], proofs


def expected(rows):
    def field(value):
        return "-" if value is None else f"{len(str(value).encode())}:{value}"
    groups = {}
    for group, key, text in rows:
        groups.setdefault(group, []).append((key is not None, key or 0, sha("".join(map(field, (group, key, text))))))
    names = sorted(groups, key=lambda g: (g is not None, (g or "").encode()))
    trees = {g: (sorted(groups[g]), *tree([leaf for *_, leaf in sorted(groups[g])])) for g in names}
    root, above = tree([trees[g][1] for g in names])
    return sorted((leaf, trees[g][1], root, "".join(proof + above[i]))
                  for i, g in enumerate(names) for (*_, leaf), proof in zip(trees[g][0], trees[g][2]))


@pytest.mark.parametrize("levels", [1, 3, 12])
def test_matches_plain_trees(spark, levels):
    rng = random.Random(levels)
    rows = [("en", i, f"text {i}") for i in range(45)] + [("é", i, None) for i in range(8)] + [("fr", 1, ""), (None, 5, "x")]
    rows += [("zz", None, "no key"), ("zz", 3, "twice"), ("zz", 3, "twice")]
    rng.shuffle(rows)
    docs = spark.createDataFrame([(*r, 0, 0) for r in rows], SCHEMA).repartition(5)
    leaves = docs.withColumn("leaf", manifest.row_digest(F.col("grp"), F.col("key"), F.col("text")))
    wrong = F.coalesce(F.col("key") % 3 == 0, F.lit(False))
    leaves = leaves.withColumn("claimed", F.when(wrong, F.sha2("leaf", 256)).otherwise(F.col("leaf")))
    proved = manifest.prove(leaves, levels)
    found = proved.withColumn("ends", manifest.folded(F.col("claimed"), F.col("proof"))).withColumn(
        "joined", manifest.siblings(F.col("proof"))).collect()
    assert sorted((r.leaf, r.subroot, r.root, r.joined) for r in found) == expected(rows)
    assert all((r.ends == r.root) == (r.key is None or r.key % 3 != 0) for r in found)


def test_single_row_and_empty_table(spark):
    one = spark.createDataFrame([("en", 1, "a", "a")], "grp string, key long, leaf string, claimed string")
    assert [(r.subroot, r.root, r.proof) for r in manifest.prove(one).collect()] == [("a", "a", [])]
    assert manifest.prove(one.where("false")).collect() == []

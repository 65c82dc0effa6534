"""Digests of whole tables against plain Python."""

import re
import zlib

from netweave.llm import jobs

from .test_fill_in_middle import plain
from .test_license_scan import words
from .test_merkle_manifest import sha, tree

PHRASES = {"mit license": "mit", "apache license": "apache", "general public license": "gpl"}


def _documents(spark, tables):
    return sorted(spark.read.parquet(f"{tables}/documents.parquet").collect(), key=lambda r: r.doc_id)


def test_rearranged_texts(spark, tables):
    expected = [(r.doc_id, *found[:4], sha(found[4]), sha(r.text or ""))
                for r in _documents(spark, tables) for found in [plain(r.doc_id, r.text)]]
    assert sorted(map(tuple, jobs.rearranged_texts(spark, tables).collect())) == expected


def test_scanned_licenses(spark, tables):
    got, named = {r.doc_id: r for r in jobs.scanned_licenses(spark, tables).collect()}, 0
    for r in _documents(spark, tables):
        have, row = words(r.text), got.pop(r.doc_id)
        places = sorted((i, label) for phrase, label in PHRASES.items() for p in [phrase.split()]
                        for i in range(len(have)) if have[i:i + len(p)] == p)
        labels = {label for _, label in places}
        assert (row.n_words, row.n_base, row.base_labels) == (len(have), len(places), ",".join(sorted(labels)))
        assert (row.first_word, row.last_word) == ((places[0][0], places[-1][0]) if places else (None, None))
        own = re.findall("[^,]+", row.labels)
        assert labels <= set(own) and own == sorted(set(own)) and 0 <= row.score <= 1
        named += bool(places)
    assert not got and named


def test_dataset_manifest(spark, tables):
    def leaf(r, more=0):
        values = (r.doc_id, r.source, r.lang, r.n_chars if r.n_chars is None else r.n_chars + more, r.text)
        return sha("".join("-" if v is None else f"{len(str(v).encode())}:{v}" for v in values))

    groups, expected = {}, {}
    for r in _documents(spark, tables):
        groups.setdefault(r.lang, []).append(r)
    names = sorted(groups, key=lambda g: (g is not None, (g or "").encode()))
    trees = [tree([leaf(r) for r in groups[g]]) for g in names]
    root, above = tree([subroot for subroot, _ in trees])
    for g, (subroot, proofs), ahead in zip(names, trees, above):
        for r, proof in zip(groups[g], proofs):
            changed = zlib.crc32(str(r.doc_id).encode()) % 7 == 0 and r.n_chars is not None
            expected[r.doc_id] = (leaf(r), subroot, root, sha("".join(proof + ahead)), not changed)
    rows = jobs.dataset_manifest(spark, tables).collect()
    assert {r.doc_id: (r.leaf, r.subroot, r.root, r.proof_sha256, r.verified) for r in rows} == expected
    assert len(rows) == len(expected) and any(not r.verified for r in rows)
    assert all((r.folded_root == r.root) == r.verified for r in rows)

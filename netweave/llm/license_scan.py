"""Licences in documents, found by the rarest words of known notices and where these stand.

The index holds, for each notice, its rarest words (by how many documents of the corpus have
them) with their places in the notice. Each such word in a document points at the place where
the notice would begin. Where enough of a notice's rare words agree on one place, the notice
is checked there: its key phrases must stand word for word at their places in it. The score is
the share of the notice's words that do.

Words are runs of digits, letters and characters beyond ASCII; A to Z count as a to z.

Defined results for odd rows: a null or empty text has no words, no labels and score 0; repeated
rows are scanned each; other columns are ignored.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, functions as F

from netweave.llm.words import Words, portions, whole

#: Rare words of a notice that the index holds.
RARE_WORDS = 4

_LETTERS = np.array([b >= 128 or chr(b).isdigit() or chr(b).isalpha() for b in range(256)])


class Notice(NamedTuple):
    label: str
    text: str
    #: Phrases of the text that must be there.
    phrases: tuple[str, ...]


# The names by which a licence is recognised wherever they occur.
NAMES = [
    Notice("apache", "Apache License", ("Apache License",)),
    Notice("gpl", "General Public License", ("General Public License",)),
    Notice("mit", "MIT License", ("MIT License",)),
]
# Customary notices of common licences.
NOTICES = [
    Notice("apache-2.0", "Licensed under the Apache License, Version 2.0", ("Apache License, Version 2.0",)),
    Notice("bsd", "Redistribution and use in source and binary forms, with or without modification, are permitted "
                  "provided that the following conditions are met", ("source and binary forms", "are permitted provided")),
    Notice("cc-by-4.0", "Licensed under CC BY 4.0", ("CC BY 4.0",)),
    Notice("cc-by-nc-4.0", "Licensed under CC BY-NC 4.0", ("CC BY-NC 4.0",)),
    Notice("cc-by-sa-4.0", "Licensed under CC BY-SA 4.0", ("CC BY-SA 4.0",)),
    Notice("gpl-2.0", "licensed under the GNU General Public License, version 2", ("GNU General Public License, version 2",)),
    Notice("gpl-3.0", "licensed under the GNU General Public License, version 3", ("GNU General Public License, version 3",)),
    Notice("isc", "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee "
                  "is hereby granted", ("for any purpose with or without fee",)),
    Notice("mit", "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and "
                  "associated documentation files", ("free of charge, to any person", "this software and associated")),
    Notice("mpl-2.0", "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0",
           ("Mozilla Public License, v. 2.0",)),
]


def _words(text: str) -> np.ndarray:
    return Words(pa.array([text]), True, _LETTERS).hashes()


class Index:
    """The rare words of notices, sorted, each with its notice and its place there.

    ``documents`` tells how many documents have a word; words that it lacks are the rarest.
    """

    def __init__(self, notices: Sequence[Notice], documents: dict[int, int]):
        self.notices = [_words(n.text) for n in notices]
        self.phrases = []
        for notice, words in zip(notices, self.notices):
            phrases = [_words(p) for p in notice.phrases]
            self.phrases.append([(next(i for i in range(len(words)) if np.array_equal(words[i:i + len(p)], p)), len(p))
                                 for p in phrases])
        rows = []
        for i, words in enumerate(self.notices):
            rare = sorted(set(words.tolist()), key=lambda w: (documents.get(w, 0), w))[:RARE_WORDS]
            rows += [(w, i, at) for at, w in enumerate(words.tolist()) if w in rare]
        rows.sort()
        self.tokens = np.array([r[0] for r in rows], np.uint64)
        self.notice, self.at = (np.array([r[i] for r in rows], np.int64) for i in (1, 2))
        #: Rare words that must agree on a place: one will do for names of up to three words.
        self.needed = np.array([min(2, len(words) // 2) for words in self.notices])

    def places(self, hashes: np.ndarray, begins: np.ndarray) -> np.ndarray:
        """Columns (document, first word, notice, share of its words) of all places at which a notice stands."""
        low, high = (np.searchsorted(self.tokens, hashes, side) for side in ("left", "right"))
        hits = np.flatnonzero(high > low)
        counts = (high - low)[hits]
        posting = np.repeat(low[hits] - np.cumsum(counts) + counts, counts) + np.arange(counts.sum())
        owner = np.repeat(np.arange(len(begins) - 1), np.diff(begins))
        hits = np.repeat(hits, counts)
        place, agreed = np.unique(np.stack([owner[hits], hits - self.at[posting], self.notice[posting]]),
                                  axis=1, return_counts=True)
        document, start, notice = place[:, agreed >= self.needed[place[2]]]
        found = [np.zeros((4, 0))]
        for i in np.unique(notice):
            of, first = document[notice == i], start[notice == i]
            at = first[:, None] + np.arange(len(self.notices[i]))
            inside = (at >= begins[of][:, None]) & (at < begins[of + 1][:, None])
            same = inside & (hashes[np.where(inside, at, 0)] == self.notices[i])
            stands = np.all([same[:, a:a + n].all(axis=1) for a, n in self.phrases[i]], axis=0)
            found.append(np.stack([of, first - begins[of], np.full(len(of), i), same.mean(axis=1)])[:, stands])
        found = np.concatenate(found, axis=1)
        return found[:, np.lexsort(found[2::-1])]


def _occurring(tokens: np.ndarray):
    """How many documents of a portion have each of ``tokens``."""
    def count(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in portions(batches):
            words = Words(whole(part["text"]), True, _LETTERS)
            hashes = words.hashes()
            at = np.searchsorted(tokens, hashes).clip(max=len(tokens) - 1)
            known = np.flatnonzero(tokens[at] == hashes)
            owner = np.searchsorted(words.begins, known, "right")
            token, counts = np.unique(np.unique(owner * len(tokens) + at[known]) % len(tokens), return_counts=True)
            yield pa.RecordBatch.from_arrays([pa.array(tokens[token].view(np.int64)), pa.array(counts.astype(np.int64))],
                                             ["token", "documents"])
    return count


_FOUND = pa.struct([("label", pa.string()), ("name", pa.bool_()), ("word", pa.int64()), ("share", pa.float64())])


def _scanned(index: Index, labels: list[str], names: int):
    def scan(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in portions(batches):
            words = Words(whole(part["text"]), True, _LETTERS)
            document, word, notice, share = index.places(words.hashes(), words.begins)
            notice = notice.astype(np.int64)
            found = pa.StructArray.from_arrays(
                [pa.array(labels).take(pa.array(notice)), pa.array(notice < names), pa.array(word.astype(np.int64)),
                 pa.array(share)], fields=list(_FOUND))
            offsets = np.searchsorted(document, np.arange(len(part) + 1))
            yield pa.RecordBatch.from_arrays(
                [whole(part["doc_id"]), pa.array(np.diff(words.begins).astype(np.int64)),
                 pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), found)], ["doc_id", "n_words", "found"])
    return scan


def find_notices(docs: DataFrame, names: Sequence[Notice] = NAMES, notices: Sequence[Notice] = NOTICES) -> DataFrame:
    """(doc_id, n_words, found): every place where a name or notice stands, in the order of the text.

    An entry of ``found`` has the ``label``, whether it is one of ``names``, the number of the
    ``word`` (from 0) where the notice begins, and the ``share`` of its words that are there.
    A notice whose beginning is cut off can begin before word 0.
    """
    every = [*names, *notices]
    tokens = np.unique(np.concatenate([_words(n.text) for n in every]))
    counts = (docs.select("text").mapInArrow(_occurring(tokens), "token long, documents long")
              .groupBy("token").agg(F.sum("documents")).collect())
    index = Index(every, {token % (1 << 64): n for token, n in counts})
    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(
        _scanned(index, [n.label for n in every], len(names)),
        f"doc_id {kind}, n_words long, found array<struct<label:string,name:boolean,word:long,share:double>>")

"""Quality of documents from a labelling of their lines.

A linear-chain conditional random field marks each line as content or boilerplate from
the line's make-up (case, signs, digits, word lengths, repetition) and its neighbours'
labels. Viterbi decoding finds the likeliest labels of a whole document, and the
document is kept if content has at least ``CONTENT_SHARE`` of its words. Fixed base rules
on length and repetition come first.

Only documents are labelled, so training first learns which lines tell good documents from
bad ones, and labels each line by its own looks: a bad document can have lines of content, and
a good one boilerplate. The field then learns from these labels and their order. It is trained
on up to ``TRAINING_DOCUMENTS`` documents of each kind and up to ``TRAINING_LINES`` lines in a
row of each, from anywhere in it. Everything else looks at whole texts.

Defined results for odd rows: a null or empty text has no words and fails the base rules;
null labels are not learned from, and without both kinds of labels every line is content.
Repeated rows are judged each; columns besides those named are ignored.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, functions as F

from netweave.llm.words import Words, mixed, portions, run_hashes, run_starts, whole

CONTENT_SHARE = 0.5
TRAINING_DOCUMENTS = 3000
#: Lines in a row of a training document that are learned from.
TRAINING_LINES = 64
ROUNDS = 200

_SYMBOLS = b"#*$%&|<>"
_CLASSES = (_SYMBOLS, b"ABCDEFGHIJKLMNOPQRSTUVWXYZ", b"0123456789", b"|", b"!", b".,;:?")


class Lines:
    """The lines of many texts with their features, and the counts of the base rules."""

    def __init__(self, texts: pa.Array):
        lists = pc.split_pattern(texts.fill_null(""), "\n")
        offsets, lines = lists.offsets.to_numpy() - lists.offsets[0].as_py(), lists.flatten()
        words = Words(lines)
        self.offsets, self.words = offsets, np.diff(words.begins)
        raw, limits = words.data, np.concatenate([[0], np.cumsum(pc.binary_length(lines).to_numpy())]).astype(np.int64)
        documents = words.begins[offsets]
        self.n_words = np.diff(documents)

        def counted(mask: np.ndarray, at: np.ndarray = limits) -> np.ndarray:
            return np.diff(np.concatenate([[0], np.cumsum(mask, dtype=np.int64)])[at])

        signs = [np.isin(np.arange(256), np.frombuffer(c, np.uint8))[raw] for c in _CLASSES]
        self.n_symbols = counted(signs[0], limits[offsets])
        points = np.concatenate([[0], np.cumsum((raw & 0xC0) != 0x80, dtype=np.int64)])
        sizes = np.concatenate([[0], np.cumsum(points[words.ends] - points[words.starts])])
        self.word_chars = np.diff(sizes[documents])

        owner = np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))
        codes = lines.dictionary_encode().indices.to_numpy().astype(np.int64)
        first = np.unique(owner * (codes.max(initial=0) + 1) + codes, return_index=True)[1]
        again = np.ones(len(owner), bool)
        again[first] = False
        again &= self.words > 0
        self.n_dup_lines = np.bincount(owner[again], minlength=len(offsets) - 1)

        starts = run_starts(documents, 5)
        of = np.repeat(np.arange(len(offsets) - 1), self.n_words)[starts]
        keys = mixed(run_hashes(words.hashes(), 5)[starts] ^ mixed(of.astype(np.uint64)))
        _, where, count = np.unique(keys, return_inverse=True, return_counts=True)
        hit = starts[count[where] > 1]
        cover = np.zeros(len(words) + 6, np.int64)
        np.add.at(cover, hit, 1)
        np.add.at(cover, hit + 5, -1)
        covered = np.concatenate([[0], np.cumsum(np.cumsum(cover)[:len(words)] > 0)])
        self.n_repeat_words = np.diff(covered[documents])

        length = np.maximum(np.diff(limits), 1)
        n = np.maximum(self.words, 1)
        self.features = np.stack([
            np.ones(len(length)), *(counted(m) / length for m in signs), *(np.minimum(counted(signs[i]) / n, 2) for i in (0, 3, 4)),
            np.log1p(self.words) / 5, np.minimum(length / n / 10, 2), again, self.words == 0], axis=1)

    def base_failed(self) -> np.ndarray:
        return (self.n_words < 10) | (100 * self.n_repeat_words > 20 * self.n_words)


def _log_sum(x: np.ndarray, axis: int) -> np.ndarray:
    top = x.max(axis=axis, keepdims=True)
    return np.squeeze(top, axis) + np.log(np.exp(x - top).sum(axis=axis))


def excerpts(lines: Lines) -> list[np.ndarray]:
    """Of each text the features of up to ``TRAINING_LINES`` lines in a row, from anywhere in it."""
    sizes = np.diff(lines.offsets)
    spare = np.maximum(sizes - TRAINING_LINES, 0)
    place = mixed(lines.n_words.astype(np.uint64) ^ mixed(lines.word_chars.astype(np.uint64)), 5)
    starts = lines.offsets[:-1] + (place % (spare + 1).astype(np.uint64)).astype(np.int64)
    return [lines.features[start:start + n].astype(np.float32) for start, n in zip(starts, sizes - spare)]


def train(samples: list[np.ndarray], labels: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Weights by feature and label, and of label pairs, from documents' ``excerpts`` with label 1 for good ones."""
    sizes = np.array([len(s) for s in samples])
    wide = sizes.max(initial=1)
    x = np.zeros((len(sizes), wide, samples[0].shape[1]))
    for i, sample in enumerate(samples):
        x[i, :len(sample)] = sample
    live = np.arange(wide) < sizes[:, None]
    by_looks, _ = _learned(x, live, np.repeat(labels[:, None], wide, 1), False)
    return _learned(x, live, (x @ by_looks).argmax(axis=2), True)


def _learned(x: np.ndarray, live: np.ndarray, labels: np.ndarray, in_order: bool) -> tuple[np.ndarray, np.ndarray]:
    """The weights that best explain the lines' ``labels``, with or without regard to their order."""
    wide = x.shape[1]
    truth = np.eye(2)[labels] * live[..., None]
    # Both labels weigh the same: a document counts by the labels of its lines.
    totals = np.maximum(truth.sum(axis=(0, 1)), 1)
    share = (truth / totals).sum(axis=(1, 2)) / 2 / np.maximum(live.sum(axis=1), 1)
    weights, pairs = np.zeros((x.shape[2], 2)), np.zeros((2, 2))
    moments = [np.zeros_like(v) for v in (weights, weights, pairs, pairs)]
    for turn in range(1, ROUNDS + 1):
        score = x @ weights
        ahead, back = np.zeros_like(score), np.zeros_like(score)
        ahead[:, 0] = score[:, 0]
        for t in range(1, wide):
            step = score[:, t] + _log_sum(ahead[:, t - 1, :, None] + pairs, 1)
            ahead[:, t] = np.where(live[:, t, None], step, ahead[:, t - 1])
            s = wide - 1 - t
            step = _log_sum(pairs + (score[:, s + 1] + back[:, s + 1])[:, None, :], 2)
            back[:, s] = np.where(live[:, s + 1, None], step, 0)
        total = _log_sum(ahead[:, -1], 1)
        single = np.exp(ahead + back - total[:, None, None]) * live[..., None]
        both = np.exp(ahead[:, :-1, :, None] + pairs + (score + back)[:, 1:, None, :] - total[:, None, None, None])
        both *= live[:, 1:, None, None]
        seen = truth[:, :-1, :, None] * truth[:, 1:, None, :]
        slopes = (np.einsum("itf,ity,i->fy", x, single - truth, share) + 1e-4 * weights,
                  (np.einsum("itab,i->ab", both - seen, share) + 1e-2 * pairs) * in_order)
        for value, slope, mean, square in zip((weights, pairs), slopes, moments[::2], moments[1::2]):
            mean += 0.1 * (slope - mean)
            square += 0.01 * (slope ** 2 - square)
            value -= 0.1 * (mean / (1 - 0.9 ** turn)) / (np.sqrt(square / (1 - 0.99 ** turn)) + 1e-8)
    return weights, pairs


def content_lines(lines: Lines, model: tuple[np.ndarray, np.ndarray]) -> np.ndarray:
    """For each line whether the likeliest labelling of its document has it as content."""
    weights, pairs = model
    score = lines.features @ weights
    sizes = np.diff(lines.offsets)
    order = np.argsort(-sizes, kind="stable")
    begins, sizes = lines.offsets[:-1][order], sizes[order]
    came = np.zeros((len(score), 2), np.int8)
    # All documents advance together, the longest ones last alone.
    for t in range(1, int(sizes.max(initial=0))):
        now = begins[:np.searchsorted(-sizes, -t, side="left")] + t
        paths = score[now - 1][:, :, None] + pairs
        came[now] = paths.argmax(axis=1)
        score[now] += paths.max(axis=1)
    label = np.zeros(len(score), np.int8)
    last = begins + sizes - 1
    label[last] = score[last].argmax(axis=1)
    for t in range(int(sizes.max(initial=0)) - 1, 0, -1):
        now = begins[:np.searchsorted(-sizes, -t, side="left")] + t
        label[now - 1] = came[now, label[now]]
    return label == 1


def _described(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The excerpt of each document in place of its text."""
    for part in portions(batches):
        found = [e.tobytes() for e in excerpts(Lines(whole(part["text"])))]
        yield pa.RecordBatch.from_arrays([whole(part["hash"]), whole(part["quality"]), pa.array(found, pa.binary())],
                                         ["hash", "quality", "excerpt"])


def fit(docs: DataFrame, labels: DataFrame) -> tuple[np.ndarray, np.ndarray] | None:
    """The field learned from the texts of documents that ``labels`` (doc_id, quality) calls good (1) or bad (0).

    The sample is drawn from the labels, and only features of its excerpts leave their tasks. None without both kinds.
    """
    known = labels.where("quality in (0, 1)").select("doc_id", F.col("quality").cast("int").alias("quality")).distinct()
    order = F.xxhash64("doc_id")
    drawn = reduce(DataFrame.unionByName, (
        known.where(F.col("quality") == kind).orderBy(order, "doc_id").limit(TRAINING_DOCUMENTS) for kind in (0, 1)))
    # At most twice TRAINING_DOCUMENTS ids, whatever the tables' size.
    texts = (docs.select("doc_id", "text").where("text is not null").join(F.broadcast(drawn), "doc_id")
             .select(F.xxhash64("text").alias("hash"), "quality", "text"))
    rows = (texts.mapInArrow(_described, "hash long, quality int, excerpt binary").distinct()
            .orderBy("hash", "quality").limit(2 * TRAINING_DOCUMENTS).toArrow())
    kinds = rows["quality"].to_numpy()
    if len(np.unique(kinds)) < 2:
        return None
    width = Lines(pa.array([""])).features.shape[1]
    return train([np.frombuffer(e.as_py(), np.float32).reshape(-1, width) for e in rows["excerpt"]], kinds)


_COUNTS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")


def _judged(model: tuple[np.ndarray, np.ndarray] | None):
    def judge(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in portions(batches):
            lines = Lines(whole(part["text"]))
            content = content_lines(lines, model) if model else np.ones(len(lines.words), bool)
            words = np.concatenate([[0], np.cumsum(np.where(content, lines.words, 0))])
            share = np.diff(words[lines.offsets]) / np.maximum(lines.n_words, 1)
            failed = lines.base_failed()
            yield pa.RecordBatch.from_arrays(
                [whole(part["doc_id"]), *(pa.array(getattr(lines, c).astype(np.int64)) for c in _COUNTS),
                 pa.array(failed), pa.array(~failed & (share >= CONTENT_SHARE)), pa.array(share)],
                ["doc_id", *_COUNTS, "base_failed", "kept", "content_share"])
    return judge


def judge(docs: DataFrame, model: tuple[np.ndarray, np.ndarray] | None) -> DataFrame:
    """Each document's base counts, ``base_failed``, ``kept`` and ``content_share``."""
    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(
        _judged(model), f"doc_id {kind}, {', '.join(f'{c} long' for c in _COUNTS)}, "
        "base_failed boolean, kept boolean, content_share double")

"""Scores of documents by masked pseudo-likelihood.

A small network predicts every word from the ``SIDE`` words before and after it. The
score of a document is the sum of the words' log-probabilities.

The words of all documents are counted. The ``COMMON`` most frequent ones are symbols of their
own; every other word belongs to one of ``GROUPS`` groups by its hash, and its share of the
group's probability is its share of the group's occurrences. The counts of words that occur
more than once are held in memory, 12 bytes for each; a word that is not among them counts
as one occurrence.

The network learns from every word of every document. It starts from weights trained on a
few documents. From these each task learns on with all the words it reads, and the
mean of the tasks' weights, by their numbers of words, is the model. So scores vary a little
with the way the rows are spread over tasks.

Defined results for odd rows: a text that is null or has no word has score 0 and no mean;
repeated rows are scored each; other columns are ignored. An empty table gives an empty one.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, functions as F

from netweave.llm.components import removed, stored
from netweave.llm.words import Words, mixed, portions, whole
from netweave.session import run_folder

COMMON, GROUPS = 192, 64
SIDE = 2
WIDTH, HIDDEN = 12, 32
#: For the first weights: documents, about, words read of each, and steps.
START_DOCUMENTS, START_WORDS, STEPS = 600, 2000, 500
#: Words of one step, and step sizes for the first weights and for all words after them.
BATCH = 2048
START_RATE, RATE = 0.01, 0.002
_EDGE = COMMON + GROUPS
#: Words scored at a time: their logits fit into a processor's cache.
_BLOCK = 1024
#: Logits up to here have exponentials whose sum is a finite number.
_LARGE = 60
_ONES = np.ones(_EDGE, np.float32)


@dataclass
class Model:
    common: np.ndarray  # sorted hashes of the frequent words
    repeated: np.ndarray  # sorted hashes of the other words that occur more than once
    counts: np.ndarray  # log of their occurrences
    totals: np.ndarray  # log of each group's occurrences
    tables: list[np.ndarray]  # word vectors, hidden weights and bias, output weights and bias


def _counted(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for part in portions(batches):
        words, counts = np.unique(Words(whole(part["text"]), lower=True).hashes(), return_counts=True)
        yield pa.RecordBatch.from_arrays([pa.array(words.view(np.int64)), pa.array(counts.astype(np.int64))], ["word", "count"])


def symbols(words: Words, common: np.ndarray) -> np.ndarray:
    """The symbol of each word."""
    return _symbols(words.hashes(), common)


def _group(hashes: np.ndarray) -> np.ndarray:
    return (mixed(hashes, 5) % np.uint64(GROUPS)).astype(np.int64)


def _symbols(hashes: np.ndarray, common: np.ndarray) -> np.ndarray:
    rare = (COMMON + _group(hashes)).astype(np.int32)
    if not len(common):
        return rare
    at = np.searchsorted(common, hashes).clip(max=len(common) - 1)
    return np.where(common[at] == hashes, at, rare).astype(np.int32)


def surroundings(tokens: np.ndarray, begins: np.ndarray) -> np.ndarray:
    """The symbols around each word, the nearest text edge being a symbol too."""
    of = np.repeat(np.arange(len(begins) - 1), np.diff(begins))
    place = np.arange(len(tokens))
    around = np.full((len(tokens), 2 * SIDE), _EDGE, np.int32)
    for column, step in enumerate([*range(-SIDE, 0), *range(1, SIDE + 1)]):
        there = place + step
        inside = (there >= begins[of]) & (there < begins[of + 1])
        around[inside, column] = tokens[there[inside]]
    return around


def _forward(tables: list[np.ndarray], around: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    vectors, inner, bias, outer, level = tables
    seen = vectors.take(around, axis=0).reshape(len(around), -1)
    hidden = seen @ inner
    hidden += bias
    np.tanh(hidden, out=hidden)
    logits = hidden @ outer
    logits += level
    if (np.abs(outer).sum(axis=0) + np.abs(level)).max() > _LARGE:
        logits -= logits.max(axis=1, keepdims=True)
    return seen, hidden, logits


def learn(tables: list[np.ndarray], batches: Iterable[tuple[np.ndarray, np.ndarray]], rate: float) -> None:
    """Improve the weights in place, by one step of Adam for each batch of masked words and their surroundings."""
    moments = [(np.zeros_like(t), np.zeros_like(t)) for t in tables]
    columns = np.arange(WIDTH)
    for step, (tokens, around) in enumerate(batches, 1):
        seen, hidden, logits = _forward(tables, around)
        wrong = np.exp(logits, out=logits)
        wrong *= (1 / ((wrong @ _ONES) * len(tokens)))[:, None]
        wrong[np.arange(len(tokens)), tokens] -= np.float32(1 / len(tokens))
        back = (wrong @ tables[3].T) * (1 - hidden ** 2)
        cells = (around.reshape(-1, 1) * WIDTH + columns).ravel()
        vectors = np.bincount(cells, (back @ tables[1].T).ravel(), tables[0].size).astype(np.float32).reshape(-1, WIDTH)
        slopes = (vectors, seen.T @ back, back.sum(axis=0), hidden.T @ wrong, wrong.sum(axis=0))
        for table, slope, (mean, square) in zip(tables, slopes, moments):
            mean += 0.1 * (slope - mean)
            square += 0.001 * (slope ** 2 - square)
            table -= rate * (mean / (1 - 0.9 ** step)) / (np.sqrt(square / (1 - 0.999 ** step)) + 1e-8)


def train(tokens: np.ndarray, around: np.ndarray) -> list[np.ndarray]:
    """First network weights, from random batches of masked words."""
    rng = np.random.default_rng(0)
    shapes = ((_EDGE + 1, WIDTH), (2 * SIDE * WIDTH, HIDDEN), (HIDDEN,), (HIDDEN, _EDGE), (_EDGE,))
    tables = [(rng.normal(size=s) / np.sqrt(s[0] if len(s) > 1 and i else 4)).astype(np.float32) * (len(s) > 1)
              for i, s in enumerate(shapes)]
    tables[4] = np.log(np.bincount(tokens, minlength=_EDGE) + 1).astype(np.float32)
    picks = (rng.integers(len(tokens), size=BATCH) for _ in range(STEPS))
    learn(tables, ((tokens[pick], around[pick]) for pick in picks), START_RATE)
    return tables


def train_on_all(docs: DataFrame, common: np.ndarray, start: list[np.ndarray]) -> list[np.ndarray]:
    """The weights after learning from every word of ``docs``, beginning with ``start``."""
    def learned(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rng, tables, read = np.random.default_rng(0), [t.copy() for t in start], 0

        def steps() -> Iterator[tuple[np.ndarray, np.ndarray]]:
            nonlocal read
            for part in portions(batches):
                words = Words(whole(part["text"]), lower=True)
                tokens = symbols(words, common)
                around = surroundings(tokens, words.begins)
                read += len(tokens)
                if len(tokens):
                    for pick in np.array_split(rng.permutation(len(tokens)), -(-len(tokens) // BATCH)):
                        yield tokens[pick], around[pick]

        learn(tables, steps(), RATE)
        if read:
            weights = np.concatenate([t.ravel() for t in tables]).astype(float)
            yield pa.RecordBatch.from_arrays(
                [pa.array(np.arange(len(weights))), pa.array(weights * read), pa.array(np.full(len(weights), read))],
                ["place", "weight", "words"])

    found = (docs.select("text").mapInArrow(learned, "place long, weight double, words long").groupBy("place")
             .agg((F.sum("weight") / F.sum("words")).alias("weight")).orderBy("place").toArrow())
    weights = found["weight"].to_numpy().astype(np.float32)
    cuts = np.cumsum([t.size for t in start])[:-1]
    return [w.reshape(t.shape) for w, t in zip(np.split(weights, cuts), start)]


def fit(docs: DataFrame) -> Model | None:
    """The model of a corpus, or None if it has no word."""
    folder = run_folder(docs.sparkSession, "word-counts")
    counts = stored(docs.select("text").mapInArrow(_counted, "word long, count long")
                    .groupBy("word").agg(F.sum("count").alias("count")), folder)
    common = np.sort(np.array([r["word"] for r in counts.orderBy(F.desc("count"), "word").limit(COMMON).collect()],
                              np.int64).view(np.uint64))
    if not len(common):
        return None

    def grouped(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            words = batch["word"].to_numpy().view(np.uint64)
            rare = ~np.isin(words, common)
            sums = np.bincount(_group(words[rare]), batch["count"].to_numpy()[rare], GROUPS).astype(np.int64)
            yield pa.RecordBatch.from_arrays([pa.array(range(GROUPS), pa.int32()), pa.array(sums)], ["place", "words"])

    totals = np.ones(GROUPS)
    for place, words in counts.mapInArrow(grouped, "place int, words long").groupBy("place").agg(F.sum("words")).collect():
        totals[place] = max(words, 1)
    often = counts.where("count > 1").toArrow()
    repeated = often["word"].to_numpy().view(np.uint64)
    order = np.argsort(repeated)
    order = order[~np.isin(repeated[order], common)]
    held = np.log(often["count"].to_numpy()[order]).astype(np.float32)
    removed(docs.sparkSession, folder)

    total = docs.where("text is not null").count()
    draw = F.pmod(F.xxhash64("text"), F.lit(1 << 30)) < min(1 << 30, (1 << 30) * START_DOCUMENTS // total + 1)
    texts = [r[0] for r in docs.where(draw).where("text is not null").select("text").distinct().orderBy(F.xxhash64("text")).limit(2 * START_DOCUMENTS).collect()]
    words = Words(pa.array([" ".join(t.split()[:START_WORDS]) for t in texts], pa.string()), lower=True)
    if not len(words):
        words = Words(pa.array(["a"]))
    tokens = symbols(words, common)
    start = train(tokens, surroundings(tokens, words.begins))
    return Model(common, repeated[order], held, np.log(totals), train_on_all(docs, common, start))


def log_shares(hashes: np.ndarray, tokens: np.ndarray, model: Model) -> np.ndarray:
    """The log of each word's share in the probability of its symbol."""
    result = np.zeros(len(tokens))
    rare = np.flatnonzero(tokens >= COMMON)
    result[rare] = -model.totals[tokens[rare] - COMMON]
    if len(model.repeated):
        # Each distinct word is looked up once, in order, which keeps to neighbouring memory.
        distinct, place = np.unique(hashes[rare], return_inverse=True)
        at = np.searchsorted(model.repeated, distinct).clip(max=len(model.repeated) - 1)
        result[rare] += np.where(model.repeated[at] == distinct, model.counts[at], 0)[place]
    return result


def log_probabilities(words: Words, model: Model) -> np.ndarray:
    """The log-probability of each word given those on both its sides."""
    hashes = words.hashes()
    tokens = _symbols(hashes, model.common)
    result = np.empty(len(tokens))
    around = surroundings(tokens, words.begins)
    for a in range(0, len(tokens), _BLOCK):
        _, _, logits = _forward(model.tables, around[a:a + _BLOCK])
        own = logits[np.arange(len(logits)), tokens[a:a + _BLOCK]]
        result[a:a + _BLOCK] = own - np.log(np.exp(logits, out=logits) @ _ONES)
    return result + log_shares(hashes, tokens, model)


def score(docs: DataFrame, model: Model | None) -> DataFrame:
    """(doc_id, n_words, log_likelihood, mean_log_probability) of each document."""
    kind = docs.schema["doc_id"].dataType.simpleString()

    def scored(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in portions(batches):
            words = Words(whole(part["text"]), lower=True)
            values = log_probabilities(words, model) if model else np.zeros(len(words))
            sums = np.diff(np.concatenate([[0], np.cumsum(values)])[words.begins])
            counts = np.diff(words.begins)
            yield pa.RecordBatch.from_arrays(
                [whole(part["doc_id"]), pa.array(counts), pa.array(np.where(counts > 0, sums, 0.0)),
                 pa.array(sums / np.maximum(counts, 1), mask=counts == 0)],
                ["doc_id", "n_words", "log_likelihood", "mean_log_probability"])
    return docs.select("doc_id", "text").mapInArrow(
        scored, f"doc_id {kind}, n_words long, log_likelihood double, mean_log_probability double")

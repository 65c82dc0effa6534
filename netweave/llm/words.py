"""Words, hashes of word runs, and portions of Arrow batches, shared by the text operators.

A word is a maximal run of characters other than ASCII white space (space, tab,
line feed, vertical tab, form feed, carriage return).
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

#: Text that one portion holds at most, unless a single document is longer.
PORTION_BYTES = 8 << 20

_ODD = np.uint64(0x9E3779B97F4A7C15)
_ODD2 = np.uint64(0xC2B2AE3D27D4EB4F)


def portions(batches: Iterable[pa.RecordBatch], column: str = "text",
             size: int = PORTION_BYTES) -> Iterator[pa.Table]:
    """Join and cut batches so that each piece holds about ``size`` bytes of ``column``.

    A document longer than ``size`` makes a piece of its own: memory follows the
    longest document, not the partition.
    """
    held: list[pa.RecordBatch] = []
    room = size
    for batch in batches:
        lengths = pc.binary_length(batch.column(column)).fill_null(0).to_numpy(zero_copy_only=False)
        start, total = 0, np.cumsum(lengths, dtype=np.int64)
        while start < batch.num_rows:
            before = total[start - 1] if start else 0
            end = max(int(np.searchsorted(total, before + room, side="right")), start + (not held))
            if end > start:
                held.append(batch.slice(start, end - start))
                room -= int(total[end - 1] - before)
            if end < batch.num_rows:
                yield pa.Table.from_batches(held).combine_chunks()
                held, room = [], size
            start = end
    if held:
        yield pa.Table.from_batches(held).combine_chunks()


def whole(column: pa.ChunkedArray | pa.Array) -> pa.Array:
    """A column as one array."""
    if isinstance(column, pa.ChunkedArray):
        return column.combine_chunks() if column.num_chunks != 1 else column.chunk(0)
    return column


class Words:
    """The words of many texts: where each lies in ``data``, and where each text's words begin.

    ``starts`` and ``ends`` are positions in ``data``; ``begins`` counts words and has
    one entry more than there are texts. ``letters`` (a flag for each byte value) says what
    words consist of, if not of all but white space.
    """

    def __init__(self, texts: pa.Array, lower: bool = False, letters: np.ndarray | None = None):
        texts = texts.fill_null("") if texts.null_count else texts
        kind = np.int64 if pa.types.is_large_string(texts.type) else np.int32
        offsets = np.frombuffer(texts.buffers()[1], kind)[texts.offset:texts.offset + len(texts) + 1]
        low, high = (int(offsets[0]), int(offsets[-1])) if len(texts) else (0, 0)
        raw = np.frombuffer(texts.buffers()[2] or b"", np.uint8)[low:high]
        offsets = offsets - low
        # Eight bytes more, so that whole numbers can be read up to the last word.
        self.data = np.zeros(len(raw) + 8, np.uint8)
        self.data[:-8] = raw
        if lower:
            self.data[(self.data - np.uint8(65)) < 26] += np.uint8(32)
        full = (raw != 32) & ((raw - np.uint8(9)) > 4) if letters is None else letters[raw]
        first, last = full.copy(), full.copy()
        first[1:] &= ~full[:-1]
        last[:-1] &= ~full[1:]
        filled = np.diff(offsets) > 0
        first[offsets[:-1][filled]] = full[offsets[:-1][filled]]
        last[offsets[1:][filled] - 1] = full[offsets[1:][filled] - 1]
        self.starts, self.ends = np.flatnonzero(first), np.flatnonzero(last) + 1
        self.begins = np.searchsorted(self.starts, offsets)

    def __len__(self) -> int:
        return len(self.starts)

    def span(self, start: int, end: int) -> bytes:
        """The text from word ``start`` to before word ``end``, white space as it stands."""
        return self.data[self.starts[start]:self.ends[end - 1]].tobytes()

    def hashes(self) -> np.ndarray:
        """A 64-bit hash of each word, the same in every task."""
        lengths = self.ends - self.starts
        result = mixed(lengths.astype(np.uint64))
        eight = np.ndarray(len(self.data) - 7, np.uint64, self.data, strides=(1,))
        todo, done = np.flatnonzero(lengths <= 256), 0
        while len(todo):
            left = lengths[todo] - done
            piece = eight[self.starts[todo] + done]
            short = left < 8
            piece[short] &= (np.uint64(1) << (8 * left[short]).astype(np.uint64)) - np.uint64(1)
            result[todo] = mixed(result[todo] * _ODD2 ^ piece)
            done += 8
            todo = todo[left > 8]
        for i in np.flatnonzero(lengths > 256):
            result[i] = xxhash.xxh3_64_intdigest(self.span(i, i + 1))
        return result


def mixed(x: np.ndarray, seed: int = 0) -> np.ndarray:
    """A one-to-one scrambling of 64-bit numbers, a different one for each seed."""
    x = (x ^ np.uint64(seed * 0x632BE59BD9B4E019 & (1 << 64) - 1)) * _ODD
    x ^= x >> np.uint64(32)
    x *= _ODD2
    x ^= x >> np.uint64(29)
    return x


def run_hashes(hashes: np.ndarray, length: int) -> np.ndarray:
    """The hash of the ``length`` words from each position on; positions without that many are left out."""
    done, result, power, size = 0, None, hashes, 1
    while True:
        if length & size:
            if result is None:
                result = power
            else:
                n = len(power) - done
                result = mixed(result[:max(n, 0)] * _ODD2 + power[done:])
            done += size
        size *= 2
        if size > length:
            return result[:max(len(hashes) - length + 1, 0)]
        half = size // 2
        power = mixed(power[:max(len(power) - half, 0)] * _ODD2 + power[half:]) if len(power) > half else power[:0]


def sliding_min(values: np.ndarray, width: int) -> np.ndarray:
    """The least of the ``width`` values from each position on."""
    span = 1
    while span * 2 <= width:
        values = np.minimum(values[:-span], values[span:])
        span *= 2
    rest = width - span
    return np.minimum(values[:-rest], values[rest:]) if rest else values


def run_starts(begins: np.ndarray, length: int) -> np.ndarray:
    """The positions at which ``length`` words of one text follow."""
    counts = np.diff(begins)
    ends = np.repeat(begins[1:], counts)
    positions = np.arange(begins[-1])
    return positions[positions + length <= ends]

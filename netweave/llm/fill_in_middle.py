"""Fill-in-the-middle texts: a document is cut twice between lines and its middle is put last.

A Fenwick tree over blocks of ``BLOCK_BYTES`` bytes holds how many lines end in each block and
how many code points begin there. A descent by powers of two finds the block of each cut;
only that block is then searched for the line's end. So a cut costs a logarithm of the text's
length, and its code points come out of the same descent.

Defined results for odd rows: a null text counts as empty; an empty text, or one that holds a
mark already, stays as it is (form ``plain``); rows without ``doc_id`` all draw the same numbers;
repeated rows give repeated results. Other columns are ignored.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, functions as F

from netweave.llm.words import portions, whole

BLOCK_BYTES = 4096
PREFIX, SUFFIX, MIDDLE = "<P>", "<S>", "<M>"
_MARKS = [m.encode() for m in (PREFIX, SUFFIX, MIDDLE)]
#: Bytes of UTF-8 that continue a code point.
_CONTINUING = bytes(range(0x80, 0xC0))


def _code_points(data: bytes) -> int:
    return len(data.translate(None, _CONTINUING))


class LineIndex:
    """Where the lines of a text (UTF-8 bytes) end, by blocks."""

    def __init__(self, data: bytes):
        self.data = data
        size = -(-len(data) // BLOCK_BYTES)
        self.ends, self.points = [0] * (size + 1), [0] * (size + 1)
        for i in range(1, size + 1):
            block = data[(i - 1) * BLOCK_BYTES:i * BLOCK_BYTES]
            self.ends[i] += block.count(b"\n")
            self.points[i] += _code_points(block)
            above = i + (i & -i)
            if above <= size:
                self.ends[above] += self.ends[i]
                self.points[above] += self.points[i]
        self.n_ends, at = 0, size
        while at:
            self.n_ends += self.ends[at]
            at &= at - 1
        #: A last line need not end in a line feed.
        self.n_lines = self.n_ends + (data[-1:] not in (b"", b"\n"))

    def cut(self, lines: int) -> tuple[int, int]:
        """The bytes and code points that the first ``lines`` lines take."""
        block, points, left = 0, 0, lines
        step = 1 << len(self.ends).bit_length()
        while step:
            # With more lines than line feeds every block is passed: the cut is the text's end.
            if block + step < len(self.ends) and self.ends[block + step] < left:
                block += step
                left -= self.ends[block]
                points += self.points[block]
            step >>= 1
        begin = at = min(block * BLOCK_BYTES, len(self.data))
        if lines > self.n_ends:
            return len(self.data), points
        for _ in range(left):
            at = self.data.index(b"\n", at) + 1
        return at, points + _code_points(self.data[begin:at])


def _rearranged(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for part in portions(batches):
        texts = whole(part["text"]).fill_null("").cast(pa.binary())
        rows = []
        for data, one, two, form in zip(texts, *(part[c].to_pylist() for c in ("one", "two", "form"))):
            data = data.as_py()
            index = LineIndex(data)
            n = index.n_lines
            if not data or any(m in data for m in _MARKS):
                rows.append((n, "plain", None, None, data))
                continue
            low, high = sorted((one % (n + 1), two % (n + 1)))
            (a, before), (b, until) = index.cut(low), index.cut(high)
            prefix, middle, suffix = _MARKS[0] + data[:a], _MARKS[2] + data[a:b], _MARKS[1] + data[b:]
            if form == "plain":
                rows.append((n, form, None, None, data))
            else:
                ahead = prefix + suffix if form == "psm" else suffix + prefix
                rows.append((n, form, before, until - before, ahead + middle))
        kinds = (pa.int64(), pa.string(), pa.int64(), pa.int64(), pa.binary())
        n, form, before, middle, output = (pa.array(c, t) for c, t in zip(zip(*rows), kinds))
        yield pa.RecordBatch.from_arrays([whole(part["doc_id"]), n, form, before, middle, output.cast(pa.string())],
                                         ["doc_id", "n", "form", "prefix_chars", "middle_chars", "output"])


def rearrange(docs: DataFrame, seed: int = 0, percent: int = 100, suffix_first_percent: int = 50) -> DataFrame:
    """(doc_id, n, form, prefix_chars, middle_chars, output) of every row.

    ``percent`` of the documents are rearranged, ``suffix_first_percent`` of these with the
    suffix first (form ``spm``), the others with the prefix first (``psm``). The cuts and
    forms follow from ``seed`` and ``doc_id`` alone.
    """
    digest = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(F.col("doc_id").cast("string"), F.lit(""))), 256)
    draws = [F.conv(F.substring(digest, 8 * i + 1, 8), 16, 10).cast("long") for i in range(4)]
    form = (F.when(draws[2] % 100 >= percent, "plain").when(draws[3] % 100 < suffix_first_percent, "spm")
            .otherwise("psm"))
    kind = docs.schema["doc_id"].dataType.simpleString()
    return (docs.select("doc_id", "text", draws[0].alias("one"), draws[1].alias("two"), form.alias("form"))
            .mapInArrow(_rearranged, f"doc_id {kind}, n long, form string, prefix_chars long, middle_chars long, "
                                     "output string"))


def restored(output: Column, form: Column) -> Column:
    """The original text of a rearranged one."""
    parts = F.split(output, f"{PREFIX}|{SUFFIX}|{MIDDLE}")
    return (F.when(form == "psm", F.concat(parts[1], parts[3], parts[2]))
            .when(form == "spm", F.concat(parts[2], parts[3], parts[1])).otherwise(output))

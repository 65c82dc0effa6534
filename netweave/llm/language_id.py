"""Language identification by compression.

For each language, a bounded sample of labelled text becomes a zstandard dictionary of
raw content. A text is compressed with every dictionary, and the language that makes it
smallest is chosen; where the runner-up comes too near, the text is rejected. Only the
letters of a text count, in lower case.

Defined results for odd rows: a text that is null or has no letter is ``und`` and
rejected, with score 0; equal sizes go to the language with more labelled rows, then by
name. Other columns are kept, but for those named like the results, which are replaced.
Without any labelled row every text is ``und``.
"""

from __future__ import annotations

import re
from collections.abc import Iterable, Iterator

import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame, functions as F
from pyspark.sql.types import BooleanType, DoubleType, StringType, StructField, StructType

#: Labelled documents sampled for each language, about, and bytes of letters kept of them.
SAMPLE_DOCUMENTS = 300
SAMPLE_BYTES = 160_000
#: Smallest lead of the chosen language over the next, as a share of the next one's size.
LEAST_LEAD = 0.0005

_OTHER = re.compile(r"[^\w ]|[\d_]")
_STEPS = 1 << 30


def letters(text: str | None) -> str:
    """The words of a text in lower case, with spaces for digits and signs."""
    found = _OTHER.sub(" ", (text or "").lower()).strip()
    return found if any(map(str.isalpha, found)) else ""


def fit(labelled: DataFrame) -> dict[str, bytes]:
    """The dictionary of each language, most frequent first, from the columns ``text`` and ``lang``."""
    known = labelled.where("text is not null and lang is not null")
    counts = {r["lang"]: r["count"] for r in known.groupBy("lang").count().collect()}
    if not counts:
        return {}
    share = F.create_map(*(F.lit(x) for k, n in counts.items() for x in (k, min(_STEPS, _STEPS * SAMPLE_DOCUMENTS // n))))
    draw = F.pmod(F.xxhash64("text"), F.lit(_STEPS))
    rows = (known.where(draw < F.element_at(share, F.col("lang"))).select("lang", "text").distinct()
            .orderBy(F.xxhash64("text"), "lang").limit(2 * SAMPLE_DOCUMENTS * len(counts)).collect())
    samples = {k: b"" for k in sorted(counts, key=lambda k: (-counts[k], k))}
    for lang, text in rows:
        if len(samples[lang]) < SAMPLE_BYTES:
            samples[lang] += letters(text).encode()[:SAMPLE_BYTES // 8] + b" "
    return samples


def _identified(model: dict[str, bytes]):
    def identify(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        coders = {}
        for lang, sample in model.items():
            content = zstandard.ZstdCompressionDict(sample, dict_type=zstandard.DICT_TYPE_RAWCONTENT)
            content.precompute_compress(level=3)
            coders[lang] = zstandard.ZstdCompressor(dict_data=content, write_content_size=False, write_dict_id=False)
        for batch in batches:
            rows = []
            for text in batch["text"]:
                plain = letters(text.as_py()).encode()
                if not plain or not coders:
                    rows.append(("und", 0.0, True))
                    continue
                sizes = sorted((len(coder.compress(plain)), i, lang) for i, (lang, coder) in enumerate(coders.items()))
                lead = (sizes[1][0] - sizes[0][0]) / sizes[1][0] if len(sizes) > 1 else 1.0
                rows.append((sizes[0][2], lead, lead < LEAST_LEAD))
            found = {c: pa.array(v, t) for c, v, t in zip(
                ("lang_pred", "score", "rejected"), list(zip(*rows)) or [()] * 3, (pa.string(), pa.float64(), pa.bool_()))}
            kept = [c for c in batch.schema.names if c not in found]
            yield pa.RecordBatch.from_arrays([*(batch[c] for c in kept), *found.values()], [*kept, *found])
    return identify


def identify(docs: DataFrame, model: dict[str, bytes]) -> DataFrame:
    """``docs`` with ``lang_pred``, ``score`` (the lead over the next language, 0 to 1) and ``rejected``."""
    added = [StructField("lang_pred", StringType()), StructField("score", DoubleType()), StructField("rejected", BooleanType())]
    kept = [f for f in docs.schema if f.name not in {a.name for a in added}]
    return docs.mapInArrow(_identified(model), StructType([*kept, *added]))

"""Comparison of two configuration texts by blocks: which lines a deployment adds or removes.

Compared are interface stanzas, the OSPF process and key chains. Within a block neither the
order of lines nor repeats matter. A key of a key chain is one unit with the lines below it;
it is compared by a digest, so key strings never leave the text that they stand in.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

_BLOCK = r"(?md)^(?:interface [^\n]*|router ospf 1[ \t]*|key chain [^\n]*)$(?:\n [^\n]*)*+"
_KEY = r"(?md)^[ \t]+key [^\n]*(?:\n(?![ \t]+key )[^\n]*)*+"
_LINE_TYPE = "array<struct<line:string,same:string>>"


def _trimmed(lines: Column) -> Column:
    cut = F.transform(lines, lambda x: F.regexp_replace(x, r"^[ \t]+|[ \t]+$", ""))
    return F.filter(cut, lambda x: x != "")


def block_lines(df: DataFrame, keys: list[str], text_col: str = "text") -> DataFrame:
    """(keys..., block, line, same) for every line of every compared block.

    ``block`` is the block's header, an interface's name without spaces. ``line`` is the line as
    written, ``same`` what it is compared by.
    """
    text = F.regexp_replace(text_col, "\r", "")
    blocks = df.select(*keys, F.explode(F.regexp_extract_all(text, F.lit(_BLOCK), F.lit(0))).alias("stanza"))
    is_chain = F.col("stanza").startswith("key chain ")
    # Keys are cut out of a chain first; what remains are plain lines.
    lines = _trimmed(F.split(F.when(is_chain, F.regexp_replace("stanza", _KEY, "")).otherwise(F.col("stanza")), "\n"))
    units = F.when(is_chain, F.regexp_extract_all("stanza", F.lit(_KEY), F.lit(0)))
    header = F.get("lines", F.lit(0))
    block = F.when(header.startswith("interface "), F.concat(F.lit("interface "), F.regexp_replace(
        F.substring(header, 11, 1 << 30), r"\s", ""))).otherwise(header)

    def plain(line: Column) -> Column:
        return F.struct(line.alias("line"), F.when(line == F.get("lines", F.lit(0)), F.lit("")).when(
            line.startswith("ip ospf network "), F.lower(line)).otherwise(line).alias("same"))

    def key(unit: Column) -> Column:
        parts = _trimmed(F.split(unit, "\n"))
        below = F.transform(F.slice(parts, 2, F.greatest(F.size(parts) - 1, F.lit(0))), lambda x: F.when(
            x.startswith("cryptographic-algorithm "), F.lower(x)).otherwise(x))
        return F.struct(F.get(parts, F.lit(0)).alias("line"), F.sha2(F.to_json(F.struct(
            F.get(parts, F.lit(0)).alias("k"), F.array_sort(F.array_distinct(below)).alias("b"))), 256).alias("same"))

    entries = F.concat(F.transform("lines", plain).cast(_LINE_TYPE),
                       F.coalesce(F.transform("units", key), F.array().cast(_LINE_TYPE)))
    return (blocks.select(*keys, lines.alias("lines"), units.alias("units"))
            .select(*keys, block.alias("block"), F.inline(entries)))


def one_sided_lines(lines: DataFrame, keys: list[str]) -> DataFrame:
    """(keys..., block, line, action) for lines that only one ``side`` has; ``action`` is that side.

    ``lines`` are the ``block_lines`` of two texts, told apart by the column ``side``.
    """
    found = lines.groupBy(*keys, "block", "same").agg(
        F.min("side").alias("action"), F.max("side").alias("other"), F.collect_set("line").alias("lines"))
    return found.where("action = other").select(*keys, "block", F.explode("lines").alias("line"), "action").distinct()

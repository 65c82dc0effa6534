"""Configuration texts without secrets and with other addresses, for analysis elsewhere.

Addresses are replaced bit by bit: whether a bit flips depends on the secret key and on the
bits before it. So two addresses agree in exactly as many leading bits as their replacements,
and subnets keep their members, sizes and nesting. No table of addresses is kept: each text is
rewritten by itself, and equal addresses still get equal replacements everywhere.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from netweave.functions.address import IPV4_PATTERN, is_valid_mask

#: What stands in place of a secret.
REMOVED = "removed"
# The first of these words that others follow in its line, and those others.
_SECRET = r"(?mid)^((?:[^\n]*?\s)??(?:secret|password|key-string)[ \t]+)[^\s](?:[^\n]*[^\s])?"
# An area, which may look like an address, or an address that is not part of a longer word or number.
_TOKEN = rf"(?i)(?<!\S)area[ \t]+\S+|(?<![\p{{L}}\p{{Nd}}.]){IPV4_PATTERN}(?![\p{{L}}\p{{Nd}}.])"


def without_secrets(text: Column) -> Column:
    """The words after ``secret``, ``password`` or ``key-string`` in a line become one."""
    return F.regexp_replace(text, _SECRET, f"$1{REMOVED}")


def _other_octet(octet: Column, digest: Column) -> Column:
    """``octet`` with bits flipped. Each of the 255 ways to begin an octet has its own bit in ``digest``."""
    result = octet
    for depth in range(8):
        begin = F.shiftright(octet, 8 - depth) + F.lit(1 << depth)
        digit = F.instr(F.lit("123456789abcdef"), F.substring(digest, F.shiftright(begin, 2) + 1, F.lit(1)))
        flip = F.getbit(digit, begin.bitwiseAND(F.lit(3))).cast("int")
        result = result.bitwiseXOR(F.shiftleft(flip, 7 - depth))
    return result


def other_address(address: Column, key: str) -> Column:
    """The replacement of a dotted quad, never the same one."""
    parts = F.split(address, r"\.")
    levels = F.transform(F.array(*(F.lit(i) for i in range(4))), lambda i: F.struct(
        F.get(parts, i).cast("int").alias("octet"),
        F.sha2(F.concat(F.lit(f"{key}/"), F.array_join(F.slice(parts, F.lit(1), i), ".")), 256).alias("digest")))
    octets = F.transform(levels, lambda x: F.struct(x["octet"].alias("old"), _other_octet(x["octet"], x["digest"]).alias("new")))
    # Where no bit but perhaps the last one has flipped, the last one flips.
    state = F.aggregate(octets, F.struct(F.lit("").alias("text"), F.lit(True).alias("same"), F.lit(0).alias("n")), lambda s, o: F.struct(
        F.concat(s["text"], F.when(s["n"] > 0, ".").otherwise(""), F.when(
            s["same"] & (s["n"] == 3) & (F.shiftright(o["old"], 1) == F.shiftright(o["new"], 1)), o["old"].bitwiseXOR(F.lit(1)))
            .otherwise(o["new"]).cast("string")).alias("text"),
        (s["same"] & (o["old"] == o["new"])).alias("same"), (s["n"] + 1).alias("n")))
    return state["text"]


def with_other_addresses(text: Column, key: str) -> Column:
    """``text`` with every address replaced; masks and areas stay."""
    tokens = F.transform(F.regexp_extract_all(text, F.lit(_TOKEN), F.lit(0)), lambda t: F.when(
        t.rlike("^[0-9]") & ~is_valid_mask(t), other_address(t, key)).otherwise(t))
    return F.array_join(F.zip_with(F.split(text, _TOKEN, -1), tokens, lambda a, b: F.concat(a, F.coalesce(b, F.lit("")))), "")


def anonymised(text: Column, key: str) -> Column:
    """``text`` without secrets and with other addresses. Whoever knows ``key`` can undo the latter."""
    return with_other_addresses(without_secrets(text), key)

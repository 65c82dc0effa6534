"""IPv4 / IPv6 address expressions as built-in Spark Columns.

Spark has no IP address type, so addresses are handled as text outside and as
unsigned 32-bit values in ``bigint`` inside. Every function here returns a
``Column`` and never throws: malformed input yields null (or false for tests).
"""

from __future__ import annotations

import ipaddress

from pyspark.sql import Column
from pyspark.sql import functions as F

MASK32 = 0xFFFFFFFF

# One decimal octet 0..255 without leading zeros, as Python's ipaddress accepts it.
_OCTET = r"(?:25[0-5]|2[0-4][0-9]|1[0-9][0-9]|[1-9][0-9]|[0-9])"
IPV4_PATTERN = rf"{_OCTET}(?:\.{_OCTET}){{3}}"

_H16 = r"[0-9A-Fa-f]{1,4}"
_LS32 = rf"(?:{_H16}:{_H16}|{IPV4_PATTERN})"
# RFC 4291 text forms: '::' stands for at least one zero group, at most once.
IPV6_PATTERN = (
    "(?:"
    + "|".join([
        rf"(?:{_H16}:){{6}}{_LS32}",
        rf"::(?:{_H16}:){{5}}{_LS32}",
        rf"(?:{_H16})?::(?:{_H16}:){{4}}{_LS32}",
        rf"(?:(?:{_H16}:){{0,1}}{_H16})?::(?:{_H16}:){{3}}{_LS32}",
        rf"(?:(?:{_H16}:){{0,2}}{_H16})?::(?:{_H16}:){{2}}{_LS32}",
        rf"(?:(?:{_H16}:){{0,3}}{_H16})?::{_H16}:{_LS32}",
        rf"(?:(?:{_H16}:){{0,4}}{_H16})?::{_LS32}",
        rf"(?:(?:{_H16}:){{0,5}}{_H16})?::{_H16}",
        rf"(?:(?:{_H16}:){{0,6}}{_H16})?::",
    ])
    + r")(?:%[^%]+)?"
)

# IPv4 ranges that Python's ipaddress (3.13) calls private, as (network, exceptions).
PRIVATE_IPV4_NETWORKS = [
    ("0.0.0.0/8", []),
    ("10.0.0.0/8", []),
    ("127.0.0.0/8", []),
    ("169.254.0.0/16", []),
    ("172.16.0.0/12", []),
    ("192.0.0.0/24", ["192.0.0.9/32", "192.0.0.10/32"]),
    ("192.0.2.0/24", []),
    ("192.168.0.0/16", []),
    ("198.18.0.0/15", []),
    ("198.51.100.0/24", []),
    ("203.0.113.0/24", []),
    ("240.0.0.0/4", []),
]
# Shared address space: neither private nor globally routable.
SHARED_ADDRESS_SPACE = "100.64.0.0/10"


def _netmask_table() -> dict[str, int]:
    """The 33 dotted netmasks (ones then zeros) mapped to their prefix length."""
    return {str(ipaddress.IPv4Address((MASK32 << (32 - n)) & MASK32)): n for n in range(33)}


def _hostmask_table() -> dict[str, int]:
    """The 33 dotted wildcard masks (zeros then ones) mapped to their prefix length."""
    return {str(ipaddress.IPv4Address(MASK32 >> n)): n for n in range(33)}


NETMASK_PREFIX = _netmask_table()
HOSTMASK_PREFIX = _hostmask_table()
# Masks accepted by the netmask type: netmasks and wildcard masks (64 strings).
VALID_MASKS = sorted(set(NETMASK_PREFIX) | set(HOSTMASK_PREFIX))


def map_literal(table: dict) -> Column:
    items = []
    for key, value in table.items():
        items += [F.lit(key), F.lit(value)]
    return F.create_map(*items)


def is_ipv4_text(c: Column) -> Column:
    """True when the string is a strict dotted quad (no leading zeros, nothing around)."""
    return F.coalesce(c.rlike(rf"^{IPV4_PATTERN}\z"), F.lit(False))


def is_ipv6_text(c: Column) -> Column:
    """True when the string is IPv6 text that Python's ipaddress accepts."""
    return F.coalesce(c.rlike(rf"^{IPV6_PATTERN}\z"), F.lit(False))


def ipv4_to_long(c: Column) -> Column:
    """Strict dotted quad → unsigned 32-bit value as bigint; null otherwise."""
    parts = F.split(c, r"\.")
    value = (
        F.shiftleft(parts.getItem(0).cast("bigint"), 24)
        + F.shiftleft(parts.getItem(1).cast("bigint"), 16)
        + F.shiftleft(parts.getItem(2).cast("bigint"), 8)
        + parts.getItem(3).cast("bigint")
    )
    return F.when(is_ipv4_text(c), value)


def long_to_ipv4(n: Column) -> Column:
    """Unsigned 32-bit bigint → dotted quad text."""
    return F.concat_ws(
        ".",
        *[F.shiftright(n, s).bitwiseAND(F.lit(255)).cast("string") for s in (24, 16, 8, 0)],
    )


def netmask_prefix_len(mask: Column) -> Column:
    """Prefix length of a dotted netmask (ones then zeros); null for anything else."""
    return F.element_at(map_literal(NETMASK_PREFIX), mask)


def is_valid_mask(mask: Column) -> Column:
    """True for a dotted netmask or wildcard mask written without leading zeros."""
    return F.coalesce(mask.isin(*VALID_MASKS), F.lit(False))


def network_bounds(address: Column, prefix_len: Column) -> tuple[Column, Column]:
    """(net_lo, net_hi) of the network holding ``address`` with ``prefix_len`` bits."""
    size = F.pow(F.lit(2.0), F.lit(32) - prefix_len).cast("bigint")
    net_lo = address - F.pmod(address, size)
    net_hi = net_lo + size - F.lit(1)
    return net_lo, net_hi


def parse_cidr(cidr: str, strict: bool = True) -> tuple[int, int, int]:
    """Parse a supernet ``A/L`` on the Spark driver → (net_lo, net_hi, prefix_len).

    With ``strict`` a network with host bits set is rejected, before any row is read.
    """
    net = ipaddress.IPv4Network(cidr, strict=strict)
    return int(net.network_address), int(net.broadcast_address), net.prefixlen


def _range_of(cidr: str) -> tuple[int, int]:
    lo, hi, _ = parse_cidr(cidr)
    return lo, hi


def in_ranges(value: Column, cidrs: list[str]) -> Column:
    """True when the bigint address lies in any of the CIDR blocks."""
    cond = F.lit(False)
    for cidr in cidrs:
        lo, hi = _range_of(cidr)
        cond = cond | value.between(F.lit(lo), F.lit(hi))
    return cond


def is_private_long(value: Column) -> Column:
    """Private by Python 3.13's ipaddress rules; false for null."""
    cond = F.lit(False)
    for net, exceptions in PRIVATE_IPV4_NETWORKS:
        lo, hi = _range_of(net)
        term = value.between(F.lit(lo), F.lit(hi))
        for exc in exceptions:
            elo, ehi = _range_of(exc)
            term = term & ~value.between(F.lit(elo), F.lit(ehi))
        cond = cond | term
    return F.coalesce(cond, F.lit(False))


def is_public_long(value: Column) -> Column:
    """Globally routable: not private and not shared address space; false for null."""
    return F.coalesce(
        value.isNotNull() & ~is_private_long(value) & ~in_ranges(value, [SHARED_ADDRESS_SPACE]),
        F.lit(False),
    )


def prefix_address_long(prefix: Column) -> Column:
    """The address part of ``A/L`` text as bigint."""
    return ipv4_to_long(F.substring_index(prefix, "/", 1))


def prefix_length(prefix: Column) -> Column:
    """The length part of ``A/L`` text as int."""
    return F.when(prefix.contains("/"), F.substring_index(prefix, "/", -1).try_cast("int"))

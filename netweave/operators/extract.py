"""Interface extraction: configuration text → one row per layer-3 interface.

A stanza is a line ``interface NAME`` plus the lines after it that start with a
space. Stanzas are cut out with one possessive regex (no backtracking, so a
20,000-line stanza does not overflow the JVM stack), exploded, and each
property is read with ``regexp_extract_all``: there is no Python on this path.
Stanzas of one name in a file merge in order; the merge also removes files that
are listed twice, so it is the only shuffle and it carries small property rows
rather than configuration text.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from netweave.functions.address import (
    IPV4_PATTERN,
    ipv4_to_long,
    long_to_ipv4,
    netmask_prefix_len,
    network_bounds,
)
from netweave.sources.configs import normalize_newlines

# The nine interface properties, in the order callers select them.
INTERFACE_PROPERTIES = [
    "active", "admin_up", "all_prefixes", "bandwidth", "description",
    "mtu", "primary_address", "primary_network", "speed",
]

DEFAULT_MTU = 1500
# Default speeds in bit/s by interface name prefix, when no ``speed`` line is set.
DEFAULT_SPEEDS = [
    ("FastEthernet", 1e8),
    ("GigabitEthernet", 1e9),
    ("TenGigabitEthernet", 1e10),
]

_STANZA = r"(?md)^interface [^\n]*(?:\n [^\n]*)*+"
_STATE = r"(?md)^[ \t]+(no shutdown|shutdown)[ \t]*$"
_DESCRIPTION = r"(?md)^[ \t]+description(?:[ \t]+([^\n]*))?$"
_MTU = r"(?md)^[ \t]+mtu[ \t]+([0-9]+)[ \t]*$"
_ADDRESS = rf"(?md)^[ \t]+ip address[ \t]+({IPV4_PATTERN})[ \t]+({IPV4_PATTERN})([ \t]+secondary)?[ \t]*$"
_SPEED = r"(?md)^[ \t]+speed[ \t]+([0-9]+)[ \t]*$"
_BANDWIDTH = r"(?md)^[ \t]+bandwidth[ \t]+([0-9]+)[ \t]*$"


def _all(stanza: Column, pattern: str, group: int = 1) -> Column:
    return F.regexp_extract_all(stanza, F.lit(pattern), F.lit(group))


def _last(arr: Column) -> Column:
    return F.try_element_at(arr, F.lit(-1))


def _last_present(arr: Column) -> Column:
    return _last(F.filter(arr, lambda x: x.isNotNull()))


def _trim_ws(c: Column) -> Column:
    return F.regexp_replace(c, r"^[ \t]+|[ \t]+$", "")


def _prefix_text(address: Column, mask: Column) -> Column:
    return F.concat(address, F.lit("/"), netmask_prefix_len(mask).cast("string"))


def stanza_facts(stanza: Column, more: dict[str, str] | None = None) -> Column:
    """Per-stanza facts: the last value of each property line, and its addresses.

    ``more`` names further properties with the pattern whose first group is the value.
    """
    addrs = _all(stanza, _ADDRESS, 1)
    masks = _all(stanza, _ADDRESS, 2)
    flags = _all(stanza, _ADDRESS, 3)
    # Zipped outside the lambda: each pattern scans the stanza once, not once per address.
    lines = F.transform(F.arrays_zip(addrs.alias("a"), masks.alias("m"), flags.alias("f")), lambda p: F.struct(
        p["a"].alias("a"), p["m"].alias("m"), (p["f"] != F.lit("")).alias("sec")))
    valid = F.filter(lines, lambda p: netmask_prefix_len(p["m"]).isNotNull())
    primary = _last(F.transform(F.filter(valid, lambda p: ~p["sec"]), lambda p: _prefix_text(p["a"], p["m"])))
    secondaries = F.transform(F.filter(valid, lambda p: p["sec"]), lambda p: _prefix_text(p["a"], p["m"]))
    name = F.regexp_replace(F.regexp_extract(stanza, r"^interface ([^\n]*)", 1), " ", "")
    return F.struct(
        name.alias("name"),
        _last(_all(stanza, _STATE)).alias("state"),
        _trim_ws(_last(_all(stanza, _DESCRIPTION))).alias("description"),
        _last(_all(stanza, _MTU)).try_cast("bigint").alias("mtu"),
        primary.alias("primary"),
        secondaries.alias("secondaries"),
        _last(_all(stanza, _SPEED)).try_cast("double").alias("speed"),
        _last(_all(stanza, _BANDWIDTH)).try_cast("double").alias("bandwidth"),
        *(_last(_all(stanza, pattern)).alias(name) for name, pattern in (more or {}).items()),
    )


def default_speed(name: Column) -> Column:
    expr = F.lit(None).cast("double")
    for prefix, bps in reversed(DEFAULT_SPEEDS):
        expr = F.when(name.startswith(prefix), F.lit(bps)).otherwise(expr)
    return expr


def primary_network(prefix: Column) -> Column:
    """``A/L`` with the host bits cleared."""
    address = ipv4_to_long(F.substring_index(prefix, "/", 1))
    length = F.substring_index(prefix, "/", -1).try_cast("int")
    net_lo, _ = network_bounds(address, length)
    return F.concat(long_to_ipv4(net_lo), F.lit("/"), length.cast("string"))  # null if the prefix is


def interface_text(text: Column) -> Column:
    """The interface stanzas of a configuration without its other lines, some of which hold secrets."""
    return F.concat(F.array_join(F.regexp_extract_all(text, F.lit(_STANZA), F.lit(0)), "\n"), F.lit("\n"))


def interface_stanzas(df: DataFrame, keys: list[str], text_col: str = "text",
                      more: dict[str, str] | None = None) -> DataFrame:
    """One row per stanza: keys, stanza position and the stanza's facts (narrow)."""
    stanzas = F.regexp_extract_all(normalize_newlines(F.col(text_col)), F.lit(_STANZA), F.lit(0))
    return (
        df.select(*keys, F.posexplode(stanzas).alias("spos", "stanza"))
        .select(*keys, "spos", stanza_facts(F.col("stanza"), more).alias("f"))
    )


def extract_interfaces(df: DataFrame, keys: list[str], text_col: str = "text",
                       more: dict[str, str] | None = None) -> DataFrame:
    """Configuration text → one row per (keys..., interface) with the nine properties.

    ``keys`` identify a file (for uploaded configurations: network, snapshot,
    upload_id, path and node). Repeated rows of a file are harmless: identical
    stanzas collapse in the merge. ``more`` adds a column for each further property of
    ``stanza_facts``, null where no line has it.
    """
    stanzas = interface_stanzas(df, keys, text_col, more)
    merged = (
        stanzas.groupBy(*keys, F.col("f.name").alias("interface"))
        .agg(F.array_sort(F.collect_set(F.struct(F.col("spos"), F.col("f")))).alias("st"))
    )

    def given(field: str) -> Column:
        return _last_present(F.transform(F.col("st"), lambda s: s["f"][field])).alias(f"_{field}")

    # A value that several columns need has a column of its own first, so it is worked out once.
    values = merged.select(
        *keys, "interface", *(given(c) for c in ("state", "description", "mtu", "primary", "speed", "bandwidth", *(more or {}))),
        F.flatten(F.transform(F.col("st"), lambda s: s["f"]["secondaries"])).alias("_secondaries"))
    primary, secondaries = F.col("_primary"), F.col("_secondaries")
    admin_up = F.coalesce(F.col("_state") != F.lit("shutdown"), F.lit(True))
    speed = F.coalesce(F.col("_speed") * F.lit(1e6), default_speed(F.col("interface")))
    return values.select(
        *keys,
        "interface",
        admin_up.alias("active"),
        admin_up.alias("admin_up"),
        F.col("_description").alias("description"),
        F.coalesce("_mtu", F.lit(DEFAULT_MTU).cast("bigint")).alias("mtu"),
        primary.alias("primary_address"),
        primary_network(primary).alias("primary_network"),
        F.when(primary.isNotNull(), F.concat(F.array(primary), secondaries)).otherwise(secondaries).alias("all_prefixes"),
        speed.alias("speed"),
        F.coalesce(F.col("_bandwidth") * F.lit(1e3), speed).alias("bandwidth"),
        *(F.col(f"_{name}").alias(name) for name in more or {}),
    )


def _netmask_rows() -> str:
    from netweave.functions.address import NETMASK_PREFIX

    return ", ".join(f"('{mask}', {length})" for mask, length in NETMASK_PREFIX.items())


# DuckDB statement of ``extract_interfaces`` over a ``device_configs`` view: stanzas with a
# multi-line regex, one row per stanza and per address line, merged per (upload, path, interface).
EXTRACT_INTERFACES_SQL = rf"""
WITH files AS (
    SELECT DISTINCT network, snapshot, upload_id, path,
           lower(coalesce(
               trim(list_last(regexp_extract_all(replace(text, chr(13) || chr(10), chr(10)),
                                                 '(?m)^hostname[ \t]+([^\n]*[^ \t\n][^\n]*)$', 1)), e' \t'),
               regexp_extract(path, '([^/]*?)(\.[^./]*)?$', 1))) AS node,
           replace(text, chr(13) || chr(10), chr(10)) AS norm
    FROM device_configs
),
stanzas AS (
    SELECT network, snapshot, upload_id, path, node, unnest(s) AS stanza, unnest(range(1, len(s) + 1)) AS spos
    FROM (SELECT *, regexp_extract_all(norm, '(?m)^interface [^\n]*(?:\n [^\n]*)*', 0) AS s FROM files)
),
facts AS (
    SELECT network, snapshot, upload_id, path, node, spos,
           replace(regexp_extract(stanza, '^interface ([^\n]*)', 1), ' ', '') AS interface,
           list_last(regexp_extract_all(stanza, '(?m)^[ \t]+(no shutdown|shutdown)[ \t]*$', 1)) AS state,
           trim(list_last(regexp_extract_all(stanza, '(?m)^[ \t]+description(?:[ \t]+([^\n]*))?$', 1)), e' \t')
               AS description,
           TRY_CAST(list_last(regexp_extract_all(stanza, '(?m)^[ \t]+mtu[ \t]+([0-9]+)[ \t]*$', 1)) AS BIGINT) AS mtu,
           TRY_CAST(list_last(regexp_extract_all(stanza, '(?m)^[ \t]+speed[ \t]+([0-9]+)[ \t]*$', 1)) AS DOUBLE)
               AS speed_line,
           TRY_CAST(list_last(regexp_extract_all(stanza, '(?m)^[ \t]+bandwidth[ \t]+([0-9]+)[ \t]*$', 1)) AS DOUBLE)
               AS bandwidth_line,
           regexp_extract_all(stanza, '{_ADDRESS.replace("(?md)", "(?m)")}', 1) AS aa,
           regexp_extract_all(stanza, '{_ADDRESS.replace("(?md)", "(?m)")}', 2) AS mm,
           regexp_extract_all(stanza, '{_ADDRESS.replace("(?md)", "(?m)")}', 3) AS ff
    FROM stanzas
),
masks(mask, len) AS (VALUES {_netmask_rows()}),
lines AS (
    SELECT upload_id, path, interface, spos, unnest(aa) AS a, unnest(mm) AS m, unnest(ff) AS f,
           unnest(range(1, len(aa) + 1)) AS apos
    FROM facts
),
prefixes AS (
    SELECT l.upload_id, l.path, l.interface, l.spos, l.apos, l.a, k.len, l.a || '/' || k.len AS prefix, coalesce(l.f, '') <> '' AS sec
    FROM lines l JOIN masks k ON k.mask = l.m
),
addr AS (
    SELECT upload_id, path, interface,
           arg_max(prefix, spos * 100000 + apos) FILTER (WHERE NOT sec) AS primary_address,
           arg_max(a, spos * 100000 + apos) FILTER (WHERE NOT sec) AS pa,
           arg_max(len, spos * 100000 + apos) FILTER (WHERE NOT sec) AS pl,
           list(prefix ORDER BY spos, apos) FILTER (WHERE sec) AS secondaries
    FROM prefixes GROUP BY upload_id, path, interface
),
merged AS (
    SELECT network, snapshot, upload_id, path, node, interface,
           arg_max(state, spos) FILTER (WHERE state IS NOT NULL) AS state,
           arg_max(description, spos) FILTER (WHERE description IS NOT NULL) AS description,
           arg_max(mtu, spos) FILTER (WHERE mtu IS NOT NULL) AS mtu,
           arg_max(speed_line, spos) FILTER (WHERE speed_line IS NOT NULL) AS speed_line,
           arg_max(bandwidth_line, spos) FILTER (WHERE bandwidth_line IS NOT NULL) AS bandwidth_line
    FROM facts GROUP BY network, snapshot, upload_id, path, node, interface
),
numbered AS (
    SELECT m.*, a.primary_address, a.pl, coalesce(a.secondaries, []) AS secondaries,
           (CAST(split_part(a.pa, '.', 1) AS BIGINT) * 16777216 + CAST(split_part(a.pa, '.', 2) AS BIGINT) * 65536
            + CAST(split_part(a.pa, '.', 3) AS BIGINT) * 256 + CAST(split_part(a.pa, '.', 4) AS BIGINT)) AS n,
           CASE WHEN m.interface LIKE 'FastEthernet%' THEN 1e8
                WHEN m.interface LIKE 'GigabitEthernet%' THEN 1e9
                WHEN m.interface LIKE 'TenGigabitEthernet%' THEN 1e10 END AS default_speed
    FROM merged m LEFT JOIN addr a USING (upload_id, path, interface)
),
netted AS (
    SELECT *, n - n % CAST(pow(2, 32 - pl) AS BIGINT) AS lo FROM numbered
)
SELECT network, snapshot, upload_id, path, node, interface,
       coalesce(state <> 'shutdown', true) AS active,
       coalesce(state <> 'shutdown', true) AS admin_up,
       description,
       coalesce(mtu, 1500) AS mtu,
       primary_address,
       CASE WHEN primary_address IS NOT NULL THEN
           CAST(lo // 16777216 AS VARCHAR) || '.' || CAST((lo // 65536) % 256 AS VARCHAR) || '.'
           || CAST((lo // 256) % 256 AS VARCHAR) || '.' || CAST(lo % 256 AS VARCHAR) || '/' || CAST(pl AS VARCHAR)
       END AS primary_network,
       CASE WHEN primary_address IS NOT NULL THEN list_prepend(primary_address, secondaries) ELSE secondaries END
           AS all_prefixes,
       coalesce(speed_line * 1e6, default_speed) AS speed,
       coalesce(bandwidth_line * 1e3, speed_line * 1e6, default_speed) AS bandwidth
FROM netted
"""

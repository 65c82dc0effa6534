"""Typed intent: valid documents as nested structs, flattened views and rendering.

A valid document's variant is cast once to the declared struct (integers as
bigint with booleans as 0/1, addresses given as integers as their decimal text).
Rendering is pure Column algebra over those structs: ``transform`` builds the
lines of each list element, ``filter`` drops absent fields and ``array_join``
makes the text, so a host's configuration never leaves the JVM.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from netweave.functions.address import HOSTMASK_PREFIX, NETMASK_PREFIX, map_literal

INTERFACE_TYPE = ("struct<name:string,ipv4:string,mask:string,mtu:bigint,description:string,enabled:boolean,"
                  "ospf_config:struct<area:string,net_type:string,cost:bigint,priority:bigint,key_chain:string>>")
OSPF_TYPE = ("struct<rid:string,ref_band:bigint,no_passives:array<struct<name:string>>,ttl_sec_all:boolean,"
             "nets:array<struct<ip:string,area:string>>>")
KEYCHAIN_TYPE = ("struct<chainname:string,description:string,"
                 "keys:array<struct<keyid:bigint,key_string:string,crypto_algorithm:string>>>")
SECTION_TYPES = {
    "interfaces": f"array<{INTERFACE_TYPE}>",
    "ospf": OSPF_TYPE,
    "keychains": f"array<{KEYCHAIN_TYPE}>",
}
_ENTRIES = "array<struct<is_network:boolean,ipv4:string,idx:int,name:string,area:string>>"
DEFAULT_REFERENCE_BANDWIDTH = 10000
# Fixed lines that close every generated configuration.
TERMINAL_LINES = ["line con 0", " logging synchronous", "line vty 0 4", " transport input ssh", "!"]


# ---- flattening -------------------------------------------------------------------

def intent_interfaces(intent: DataFrame, keys: Sequence[str] = ("host",)) -> DataFrame:
    x = F.col("x")
    return intent.select(*keys, F.posexplode("interfaces").alias("idx", "x")).select(
        *keys, F.col("idx").cast("int").alias("idx"), x["name"].alias("name"), x["ipv4"].alias("ipv4"),
        x["mask"].alias("mask"), x["mtu"].alias("mtu"), x["description"].alias("description"),
        x["enabled"].alias("enabled"), x["ospf_config"]["area"].alias("area"),
        x["ospf_config"]["net_type"].alias("net_type"), x["ospf_config"]["cost"].alias("cost"),
        x["ospf_config"]["priority"].alias("priority"), x["ospf_config"]["key_chain"].alias("key_chain"))


def intent_ospf_networks(intent: DataFrame) -> DataFrame:
    return intent.select("host", F.col("ospf.rid").alias("rid"), F.posexplode("ospf.nets").alias("idx", "x")).select(
        "host", F.col("idx").cast("int").alias("idx"), "rid", F.col("x.ip").alias("ip"), F.col("x.area").alias("area"))


def intent_passive_exceptions(intent: DataFrame) -> DataFrame:
    return intent.select("host", F.posexplode("ospf.no_passives").alias("idx", "x")).select(
        "host", F.col("idx").cast("int").alias("idx"), F.col("x.name").alias("name"))


def intent_keychain_keys(intent: DataFrame) -> DataFrame:
    chains = intent.select("host", F.posexplode("keychains").alias("chain_idx", "c"))
    return chains.select("host", "chain_idx", "c", F.posexplode("c.keys").alias("key_idx", "k")).select(
        "host", F.col("chain_idx").cast("int").alias("chain_idx"), F.col("key_idx").cast("int").alias("key_idx"),
        F.col("c.chainname").alias("chainname"), F.col("c.description").alias("chain_description"),
        F.col("k.keyid").alias("keyid"), F.col("k.key_string").alias("key_string"),
        F.col("k.crypto_algorithm").alias("crypto_algorithm"))


# ---- consistency of one host's sections ---------------------------------------------

def dangling_key_chains(intent: DataFrame) -> DataFrame:
    """Interfaces whose OSPF key chain is not among the host's: host, idx, name, key_chain."""
    chains = F.coalesce("keychains.chainname", F.array().cast("array<string>"))
    refs = F.transform("interfaces", lambda x, i: F.struct(
        i.alias("idx"), x["name"].alias("name"), x["ospf_config"]["key_chain"].alias("key_chain")))
    open_refs = F.filter(refs, lambda r: r["key_chain"].isNotNull() & ~F.array_contains(chains, r["key_chain"]))
    return intent.select("host", F.inline(open_refs))


def area_conflicts(intent: DataFrame) -> DataFrame:
    """Pairs of an interface and an OSPF network of one host with the same address but different areas.

    Both kinds of entries travel as rows of one frame and meet by (host, address), so the
    typed documents are read once and long lists are never compared pairwise.
    """
    def entries(items: Column, is_network: bool, address: str, name: str | None, area: str) -> Column:
        return F.coalesce(F.transform(items, lambda x, i: F.struct(
            F.lit(is_network).alias("is_network"), x[address].alias("ipv4"), i.alias("idx"),
            (x[name] if name else F.lit(None).cast("string")).alias("name"),
            (x["ospf_config"][area] if name else x[area]).alias("area"))), F.array().cast(_ENTRIES))

    rows = intent.select("host", F.inline(F.concat(entries(F.col("interfaces"), False, "ipv4", "name", "area"),
                                                   entries(F.col("ospf.nets"), True, "ip", None, "area"))))
    entry = F.struct("idx", "name", "area")
    met = (rows.where("ipv4 is not null and area is not null").groupBy("host", "ipv4")
           .agg(F.collect_list(F.when(~F.col("is_network"), entry)).alias("interfaces"),
                F.collect_list(F.when(F.col("is_network"), entry)).alias("networks")))
    return (met.select("host", "ipv4", F.explode("interfaces").alias("i"), "networks")
            .select("host", "ipv4", "i", F.explode("networks").alias("n")).where("i.area != n.area")
            .select("host", "i.idx", "i.name", "ipv4", F.col("i.area").alias("interface_area"),
                    F.col("n.idx").alias("net_idx"), F.col("n.area").alias("net_area")))


# ---- rendering --------------------------------------------------------------------

def _line(*parts: Column | str) -> Column:
    """Words joined by single spaces; null parts are skipped; no trailing space."""
    cols = [F.lit(p) if isinstance(p, str) else p.cast("string") for p in parts]
    return F.rtrim(F.concat_ws(" ", *cols))


def _opt(cond: Column, line: Column) -> Column:
    return F.when(cond, line)


def _text(lines: Column) -> Column:
    """Lines joined by LF, each ending with LF; no lines → empty text."""
    kept = F.filter(lines, lambda x: x.isNotNull())
    return F.when(F.size(kept) > 0, F.concat(F.array_join(kept, "\n"), F.lit("\n"))).otherwise(F.lit(""))


def interface_lines(interfaces: Column) -> Column:
    def stanza(i: Column) -> Column:
        o = i["ospf_config"]
        has_o = o.isNotNull()
        return F.array(
            _line("interface", i["name"]),
            _opt(i["description"].isNotNull(), F.concat(F.lit(" "), _line("description", i["description"]))),
            _opt(i["ipv4"].isNotNull(), F.concat(F.lit(" "), _line("ip address", i["ipv4"], i["mask"]))),
            _opt(i["mtu"].isNotNull(), F.concat(F.lit(" "), _line("mtu", i["mtu"]))),
            F.when(F.coalesce(i["enabled"], F.lit(False)), F.lit(" no shutdown")).otherwise(F.lit(" shutdown")),
            _opt(has_o & o["area"].isNotNull(), F.concat(F.lit(" "), _line("ip ospf 1 area", o["area"]))),
            _opt(has_o & o["net_type"].isNotNull(), F.concat(F.lit(" "), _line("ip ospf network", o["net_type"]))),
            _opt(has_o & o["cost"].isNotNull(), F.concat(F.lit(" "), _line("ip ospf cost", o["cost"]))),
            _opt(has_o & o["priority"].isNotNull(), F.concat(F.lit(" "), _line("ip ospf priority", o["priority"]))),
            _opt(has_o & o["key_chain"].isNotNull(),
                 F.concat(F.lit(" "), _line("ip ospf authentication key-chain", o["key_chain"]))),
            F.lit("!"),
        )
    return F.flatten(F.transform(interfaces, stanza))


def ospf_lines(ospf: Column) -> Column:
    head = F.array(
        F.lit("router ospf 1"),
        F.lit(" no shutdown"),
        F.concat(F.lit(" "), _line("auto-cost reference-bandwidth",
                                   F.coalesce(ospf["ref_band"], F.lit(DEFAULT_REFERENCE_BANDWIDTH)))),
        F.concat(F.lit(" "), _line("router-id", ospf["rid"])),
        F.lit(" ispf"),
        F.lit(" maximum-paths 16"),
        F.lit(" passive-interface default"),
        _opt(F.coalesce(ospf["ttl_sec_all"], F.lit(False)), F.lit(" ttl-security all-interfaces")),
    )
    no_passive = F.transform(F.coalesce(ospf["no_passives"], F.array()),
                             lambda p: F.concat(F.lit(" "), _line("no passive-interface", p["name"])))
    nets = F.transform(F.coalesce(ospf["nets"], F.array()),
                       lambda n: F.concat(F.lit(" "), _line("network", n["ip"], "0.0.0.0 area", n["area"])))
    return F.concat(head, no_passive, nets, F.array(F.lit("!")))


def keychain_lines(keychains: Column) -> Column:
    def chain(c: Column) -> Column:
        keys = F.flatten(F.transform(F.coalesce(c["keys"], F.array()), lambda k: F.array(
            F.concat(F.lit(" "), _line("key", k["keyid"])),
            F.concat(F.lit("  "), _line("key-string", k["key_string"])),
            F.concat(F.lit("    "), _line("cryptographic-algorithm", k["crypto_algorithm"])),
        )))
        return F.concat(
            F.array(_line("key chain", c["chainname"]),
                    _opt(c["description"].isNotNull(), F.concat(F.lit(" "), _line("description", c["description"])))),
            keys,
            F.array(F.lit("!")),
        )
    return F.concat(F.array(F.lit("!")), F.flatten(F.transform(keychains, chain)))


def render_interfaces(intent: DataFrame) -> DataFrame:
    return intent.filter(F.col("interfaces").isNotNull()).select(
        "host", _text(interface_lines(F.col("interfaces"))).alias("text"))


def render_ospf(intent: DataFrame) -> DataFrame:
    return intent.filter(F.col("ospf").isNotNull()).select("host", _text(ospf_lines(F.col("ospf"))).alias("text"))


def render_keychains(intent: DataFrame) -> DataFrame:
    return intent.filter(F.col("keychains").isNotNull()).select(
        "host", _text(keychain_lines(F.col("keychains"))).alias("text"))


def render_device(intent: DataFrame, domain: Column, preamble: list[str] | None = None,
                  keep: Sequence[str] = ()) -> DataFrame:
    """Whole configuration per host: name, preamble, domain, sections, terminal lines.

    ``keep`` names columns of ``intent`` to return as well.
    """
    pre = [F.lit(p) for p in (preamble or [])]
    interfaces = F.coalesce(interface_lines(F.col("interfaces")), F.array().cast("array<string>"))
    ospf = F.when(F.col("ospf").isNotNull(), F.concat(ospf_lines(F.col("ospf")), F.array(F.lit("!"))))
    keychains = F.when(F.col("keychains").isNotNull(), keychain_lines(F.col("keychains")))
    lines = F.concat(
        F.array(F.lit("!"), _line("hostname", F.col("host")), F.lit("!"), *pre,
                _opt(domain.isNotNull(), _line("ip domain name", domain)), F.lit("!")),
        interfaces,
        F.array(F.lit("!")),
        F.coalesce(ospf, F.array().cast("array<string>")),
        F.coalesce(keychains, F.array().cast("array<string>")),
        F.array(*[F.lit(x) for x in TERMINAL_LINES]),
    )
    return intent.select("host", _text(lines).alias("text"), *keep)


# ---- comparisons ------------------------------------------------------------------

def mask_prefix_len(mask: Column) -> Column:
    """Prefix length of a netmask, else of a wildcard mask."""
    return F.coalesce(F.element_at(map_literal(NETMASK_PREFIX), mask),
                      F.element_at(map_literal(HOSTMASK_PREFIX), mask))


COMPARED_FIELDS = ["address", "mtu", "admin_up", "description"]


def intent_facts(interfaces: DataFrame, keys: Sequence[str] = ("host",)) -> DataFrame:
    """Intent side of a comparison: one row per (keys, interface); the last element of a name wins."""
    facts = interfaces.select(
        *keys, F.regexp_replace("name", " ", "").alias("interface"), "idx",
        F.struct(
            F.when(F.col("ipv4").isNotNull(),
                   F.concat_ws("/", F.col("ipv4"), mask_prefix_len(F.col("mask")).cast("string"))).alias("address"),
            F.coalesce(F.col("mtu"), F.lit(1500)).cast("string").alias("mtu"),
            F.col("enabled").cast("string").alias("admin_up"),
            F.col("description").alias("description"),
        ).alias("f"))
    return (facts.filter(F.col("interface").isNotNull())
            .groupBy(*keys, "interface").agg(F.max_by("f", "idx").alias("intent")))


def extracted_facts(extracted: DataFrame, keys: list[str]) -> DataFrame:
    return extracted.select(*keys, "interface", F.struct(
        F.col("primary_address").alias("address"),
        F.col("mtu").cast("string").alias("mtu"),
        F.col("admin_up").cast("string").alias("admin_up"),
        F.col("description").alias("description"),
    ).alias("other"))


def fact_differences(intent: DataFrame, other: DataFrame, keys: list[str], other_name: str,
                     more: Sequence[Column] = ()) -> DataFrame:
    """Rows (keys, interface, field, intent_value, <other_name>) where the two sides differ.

    ``more`` are further columns over the joined sides, before the fields that agree leave.
    """
    joined = intent.join(other, [*keys, "interface"], "full")
    if more:
        joined = joined.select(*keys, "interface", "intent", "other", *more)
    names = [c for c in joined.columns if more and c not in (*keys, "interface", "intent", "other")]
    per_field = F.array(*[
        F.struct(F.lit(f).alias("field"), F.col(f"intent.{f}").alias("iv"), F.col(f"other.{f}").alias("ov"))
        for f in COMPARED_FIELDS
    ])
    presence = F.array(F.struct(
        F.lit("presence").alias("field"),
        F.when(F.col("intent").isNotNull(), F.lit("present")).alias("iv"),
        F.when(F.col("other").isNotNull(), F.lit("present")).alias("ov")))
    diffs = F.when(F.col("intent").isNull() | F.col("other").isNull(), presence).otherwise(
        F.filter(per_field, lambda d: ~d["iv"].eqNullSafe(d["ov"])))
    return joined.select(*keys, "interface", *names, F.explode(diffs).alias("d")).select(
        *keys, "interface", F.col("d.field").alias("field"), F.col("d.iv").alias("intent_value"),
        F.col("d.ov").alias(other_name), *names)

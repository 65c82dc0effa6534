"""Auditing layer-3 interface tables against addressing rules.

Every predicate is both a ``Column`` (to combine) and a ``DataFrame -> DataFrame``
filter (to run). Supernets are parsed once on the Spark driver and enter the plan as
bigint literals, so containment is two comparisons per row; no check shuffles.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from netweave.functions.address import (
    is_public_long,
    parse_cidr,
    prefix_address_long,
    prefix_length,
    network_bounds,
)
from netweave.operators.extract import INTERFACE_PROPERTIES, extract_interfaces
from netweave.sources.configs import current_config_files, node_name

FILE_KEYS = ["network", "snapshot", "upload_id", "path", "node"]
IDENTITY = ["network", "snapshot", "path", "node", "interface"]
# Named interface types; any prefix of a name (``Gig``, ``Loop``) also selects.
INTERFACE_TYPES = ["Loopback", "FastEthernet", "GigabitEthernet", "TenGigabitEthernet", "Tunnel"]
# The two addressing policies of the L3 audit: (interface type prefix, supernet).
SHIPPED_POLICIES = [("Gig", "10.0.0.0/29"), ("Loop", "172.16.0.0/24")]
DEFAULT_POLICY = ("Loopback", "172.16.0.0/16")


def config_files_with_node(configs: DataFrame, current_only: bool = True) -> DataFrame:
    files = current_config_files(configs) if current_only else configs
    return files.select(*[c for c in FILE_KEYS if c != "node"], "text",
                        node_name(F.col("text"), F.col("path")).alias("node"))


def extract_config_interfaces(configs: DataFrame, current_only: bool = False) -> DataFrame:
    """Interface rows of uploaded configurations (all uploads, or current ones only)."""
    files = config_files_with_node(configs, current_only)
    rows = extract_interfaces(files, FILE_KEYS)
    return rows.select(
        "network", "snapshot", "upload_id", "path", "node", "interface", "active", "admin_up",
        "description", "mtu", "primary_address", "primary_network", "all_prefixes", "speed", "bandwidth",
    )


def current_interfaces(configs: DataFrame) -> DataFrame:
    """Interface rows of the current snapshots, in the audit column order."""
    return extract_config_interfaces(configs, current_only=True).select(*IDENTITY, *INTERFACE_PROPERTIES)


# ---- addressing ---------------------------------------------------------------

def address_col(df_prefix: str = "primary_address") -> Column:
    return prefix_address_long(F.col(df_prefix))


def with_addressing(df: DataFrame) -> DataFrame:
    """Add address, prefix_len, net_lo, net_hi, n_prefixes and is_public columns."""
    address = prefix_address_long(F.col("primary_address"))
    length = prefix_length(F.col("primary_address"))
    net_lo, net_hi = network_bounds(address, length)
    return df.select(
        "*",
        address.alias("address"),
        length.alias("prefix_len"),
        net_lo.alias("net_lo"),
        net_hi.alias("net_hi"),
        F.coalesce(F.size("all_prefixes"), F.lit(0)).cast("int").alias("n_prefixes"),
        is_public_long(address).alias("is_public"),
    )


def interface_addressing(interfaces: DataFrame) -> DataFrame:
    """Numeric network bounds and prefix facts per extracted interface."""
    return with_addressing(interfaces).select(
        "upload_id", "path", "interface", "address", "prefix_len", "net_lo", "net_hi", "n_prefixes", "is_public")


# ---- predicates -----------------------------------------------------------------

def of_type_col(prefix: str) -> Column:
    """Name starts with the prefix, case-sensitively and untrimmed."""
    return F.coalesce(F.col("interface").startswith(prefix), F.lit(False))


def active_up_col() -> Column:
    return F.coalesce(F.col("active") & F.col("admin_up"), F.lit(False))


def within_supernet_col(cidr: str) -> Column:
    """The whole primary network lies in the supernet; no address is never inside."""
    lo, hi, _ = parse_cidr(cidr)
    address = prefix_address_long(F.col("primary_address"))
    net_lo, net_hi = network_bounds(address, prefix_length(F.col("primary_address")))
    return F.coalesce((net_lo >= F.lit(lo)) & (net_hi <= F.lit(hi)), F.lit(False))


def mtu_equals_col(mtu: int) -> Column:
    return F.coalesce(F.col("mtu") == F.lit(mtu), F.lit(False))


def single_prefix_col() -> Column:
    return F.coalesce(F.size("all_prefixes"), F.lit(0)) <= 1


def public_col() -> Column:
    return is_public_long(prefix_address_long(F.col("primary_address")))


def design_violation_col(supernet: str, iface_type: str) -> Column:
    """Of the type, not (inside the supernet and up), and at most one prefix.

    Interfaces with several prefixes are never reported; negate
    ``single_prefix_col`` to list those.
    """
    return of_type_col(iface_type) & ~(within_supernet_col(supernet) & active_up_col()) & single_prefix_col()


def of_type(df: DataFrame, prefix: str = "Loopback") -> DataFrame:
    return df.filter(of_type_col(prefix))


def active_up(df: DataFrame) -> DataFrame:
    return df.filter(active_up_col())


def within_supernet(df: DataFrame, cidr: str = "172.16.0.0/24") -> DataFrame:
    return df.filter(within_supernet_col(cidr))


def mtu_equals(df: DataFrame, mtu: int = 1500) -> DataFrame:
    return df.filter(mtu_equals_col(mtu))


def single_prefix(df: DataFrame) -> DataFrame:
    return df.filter(single_prefix_col())


def multi_prefix(df: DataFrame) -> DataFrame:
    return df.filter(~single_prefix_col())


def public_addresses(df: DataFrame) -> DataFrame:
    return df.filter(public_col())


def design_violations(df: DataFrame, supernet: str = DEFAULT_POLICY[1],
                      iface_type: str = DEFAULT_POLICY[0]) -> DataFrame:
    return df.filter(design_violation_col(supernet, iface_type))


def policy_violations(df: DataFrame, policies: Sequence[tuple[str, str]] = SHIPPED_POLICIES) -> DataFrame:
    """Offenders of several policies in one pass: one row per (policy, interface).

    Each row carries the array of policies it offends and is exploded over it,
    so the interface table is computed and read once however many policies run.
    """
    hits = F.filter(F.array(*[
        F.struct(F.lit(iface_type).alias("iface_type"), F.lit(supernet).alias("supernet"),
                 design_violation_col(supernet, iface_type).alias("hit"))
        for iface_type, supernet in policies
    ]), lambda p: p["hit"])
    return (df.select(F.explode(hits).alias("_policy"), *df.columns)
            .select(F.col("_policy.iface_type").alias("iface_type"), F.col("_policy.supernet").alias("supernet"),
                    *df.columns))


def select_interfaces(df: DataFrame, nodes: Sequence[str] = (), interfaces: Sequence[str] = (),
                      properties: Sequence[str] = ()) -> DataFrame:
    """Choose nodes, interfaces and property columns; empty means all."""
    unknown = set(properties) - set(INTERFACE_PROPERTIES)
    if unknown:
        raise ValueError(f"unknown interface properties: {sorted(unknown)}")
    if nodes:
        df = df.filter(F.col("node").isin(list(nodes)))
    if interfaces:
        df = df.filter(F.col("interface").isin(list(interfaces)))
    chosen = [p for p in INTERFACE_PROPERTIES if not properties or p in properties]
    return df.select(*IDENTITY, *chosen)


# ---- aggregations ---------------------------------------------------------------

def one_public_address(df: DataFrame, nodes: Sequence[str] = ()) -> DataFrame:
    """Whether exactly one selected interface has a public primary address.

    A global count: partial counts per task, one row to the final task.
    """
    if nodes:
        df = df.filter(F.col("node").isin(list(nodes)))
    n_public = F.coalesce(F.count_if(public_col()), F.lit(0)).cast("bigint")
    return df.agg(n_public.alias("n_public")).select("n_public", (F.col("n_public") == 1).alias("exactly_one"))


def public_count_by_node(nodes: DataFrame, interfaces: DataFrame) -> DataFrame:
    """Per (network, snapshot, node): interface and public-address counts, zeros kept.

    ``nodes`` lists every (network, snapshot, node) that has a file, so nodes
    without interfaces still get a row.
    """
    key = ["network", "snapshot", "node"]
    counts = interfaces.groupBy(*key).agg(
        F.count(F.lit(1)).alias("n_interfaces"),
        F.count_if(public_col()).alias("n_public"),
    )
    return (
        nodes.select(*key).distinct()
        .join(counts, key, "left")
        .select(*key,
                F.coalesce("n_interfaces", F.lit(0)).cast("bigint").alias("n_interfaces"),
                F.coalesce("n_public", F.lit(0)).cast("bigint").alias("n_public"))
        .withColumn("exactly_one", F.col("n_public") == 1)
    )


def shared_addresses(df: DataFrame) -> DataFrame:
    """Primary addresses used by two or more interfaces of one configuration file."""
    key = ["network", "snapshot", "path", "address"]
    return (
        df.filter(F.col("primary_address").isNotNull())
        .select("network", "snapshot", "path", "node", "interface",
                F.substring_index("primary_address", "/", 1).alias("address"))
        .groupBy(*key)
        .agg(F.first("node").alias("node"), F.count(F.lit(1)).alias("n_interfaces"),
             F.array_sort(F.collect_list("interface")).alias("interfaces"))
        .filter(F.col("n_interfaces") >= 2)
    )

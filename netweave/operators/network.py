"""Facts about whole networks: changes between snapshots, the subnets in use, and OSPF links.

Each takes interface rows that were extracted once and combines them by keys; no interface
is ever compared with all others.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from netweave.functions.address import long_to_ipv4, network_bounds, prefix_address_long, prefix_length

# ---- changes from snapshot to snapshot ------------------------------------------------


def _whole(number: Column) -> Column:
    return number.cast("decimal(38,0)").cast("string")


#: Compared interface properties.
CHANGE_FIELDS = ["admin_up", "description", "mtu", "primary_address", "all_prefixes", "speed", "bandwidth"]


def snapshot_sequence(uploads: DataFrame) -> DataFrame:
    """``uploads`` (one current upload per snapshot) with the snapshot that follows in the same network."""
    order = Window.partitionBy("network").orderBy("uploaded_at", "upload_id")
    return uploads.withColumn("next_snapshot", F.lead("snapshot").over(order)).withColumn(
        "previous_snapshot", F.lag("snapshot").over(order))


def interface_changes(interfaces: DataFrame, sequence: DataFrame) -> DataFrame:
    """What differs on each (node, interface) between a snapshot and the one before it in its network.

    Every interface row stands for the new state in its own snapshot and for the old state
    in the following one, so both states meet in one grouping and nothing is read twice.
    """
    texts = {"all_prefixes": F.array_join("all_prefixes", ","), "speed": _whole(F.col("speed")),
             "bandwidth": _whole(F.col("bandwidth"))}
    facts = F.struct(*(texts.get(c, F.col(c).cast("string")).alias(c) for c in CHANGE_FIELDS))
    rows = interfaces.select("network", "snapshot", "node", "interface", facts.alias("facts")).join(
        sequence.select("network", "snapshot", "previous_snapshot", "next_snapshot"), ["network", "snapshot"])
    states = rows.select("network", "node", "interface", "facts", F.inline(F.array(
        F.struct(F.when(F.col("previous_snapshot").isNotNull(), F.col("snapshot")).alias("at"), F.lit(True).alias("is_new")),
        F.struct(F.col("next_snapshot").alias("at"), F.lit(False).alias("is_new"))))).where("at is not null")
    met = states.groupBy("network", F.col("at").alias("snapshot"), "node", "interface").agg(
        F.first(F.when(~F.col("is_new"), F.col("facts")), ignorenulls=True).alias("old"),
        F.first(F.when(F.col("is_new"), F.col("facts")), ignorenulls=True).alias("new"))
    present = F.lit("present")
    presence = F.array(F.struct(F.lit("presence").alias("property"), F.when(F.col("old").isNotNull(), present).alias("old_value"),
                                F.when(F.col("new").isNotNull(), present).alias("new_value")))
    fields = F.array(*(F.struct(F.lit(c).alias("property"), F.col(f"old.{c}").alias("old_value"),
                                F.col(f"new.{c}").alias("new_value")) for c in CHANGE_FIELDS))
    changes = F.when(F.col("old").isNull() | F.col("new").isNull(), presence).otherwise(
        F.filter(fields, lambda f: ~f["old_value"].eqNullSafe(f["new_value"])))
    return (met.select("network", "snapshot", "node", "interface", F.inline(changes))
            .join(sequence.select("network", "snapshot", "previous_snapshot"), ["network", "snapshot"])
            .select("network", "snapshot", "previous_snapshot", "node", "interface", "property", "old_value", "new_value"))


# ---- address plan ---------------------------------------------------------------------

def held_addresses(interfaces: DataFrame) -> DataFrame:
    """One row per address of every interface, with the first address (``lo``) and ``length`` of its subnet."""
    held = interfaces.select("network", "snapshot", "node", "path", "interface", F.explode("all_prefixes").alias("prefix"))
    held = held.select("network", "snapshot", "node", "path", "interface", F.substring_index("prefix", "/", 1).alias("address"),
                       prefix_address_long(F.col("prefix")).alias("number"), prefix_length(F.col("prefix")).alias("length"))
    return held.select("network", "snapshot", "node", "path", "interface", "address",
                       network_bounds(F.col("number"), F.col("length"))[0].alias("lo"), "length")


def subnet_plan(interfaces: DataFrame) -> DataFrame:
    """Every subnet of each (network, snapshot): who is attached, duplicate addresses, the subnet around it."""
    return plan_of_addresses(held_addresses(interfaces))


def plan_of_addresses(held: DataFrame) -> DataFrame:
    """``subnet_plan`` from the rows of ``held_addresses``, which are read several times.

    A subnet looks for the one that encloses it with an equality join, among its own prefixes
    of the shorter lengths that its snapshot uses; there are 32 at most.
    """
    key = ["network", "snapshot"]
    subnet = [*key, "lo", "length"]
    interface = F.struct("path", "interface")
    plan = held.groupBy(*subnet).agg(
        F.count_distinct("node").alias("n_nodes"), F.count_distinct(interface).alias("n_interfaces"),
        F.count_distinct("address").alias("n_addresses"))

    # Two interfaces hold an address if the least and the greatest differ.
    shared = (held.groupBy(*key, "address").agg(F.min(interface).alias("a"), F.max(interface).alias("b"),
                                                F.collect_set(F.struct("lo", "length")).alias("subnets"))
              .where("a != b").select(*key, "address", F.inline("subnets"))
              .groupBy(*subnet).agg(F.array_sort(F.collect_list("address")).alias("duplicates")))

    known = held.select(*subnet).distinct()
    lengths = known.groupBy(*key).agg(F.collect_set("length").alias("lengths"))
    around = (known.join(lengths, key)
              .select(*subnet, F.explode(F.filter("lengths", lambda n: n < F.col("length"))).alias("shorter"))
              .select(*subnet, "shorter", network_bounds(F.col("lo"), F.col("shorter"))[0].alias("outer")))
    enclosing = (around.join(known.select(*key, F.col("lo").alias("outer"), F.col("length").alias("shorter")),
                             [*key, "outer", "shorter"])
                 .groupBy(*subnet).agg(F.max("shorter").alias("shorter")))

    def text(lo: Column, length: Column) -> Column:
        return F.concat(long_to_ipv4(lo), F.lit("/"), length.cast("string"))

    return (plan.join(shared, subnet, "left").join(enclosing, subnet, "left")
            .select(*key, text(F.col("lo"), F.col("length")).alias("subnet"), "n_nodes", "n_interfaces", "n_addresses",
                    F.coalesce("duplicates", F.array().cast("array<string>")).alias("duplicate_addresses"),
                    text(network_bounds(F.col("lo"), F.col("shorter"))[0], F.col("shorter")).alias("enclosing_subnet")))


# ---- OSPF links -----------------------------------------------------------------------

#: Lines of an interface stanza that say how it takes part in OSPF.
OSPF_LINES = {
    "area": r"(?md)^[ \t]+ip ospf 1 area[ \t]+(\S+)[ \t]*$",
    "net_type": r"(?md)^[ \t]+ip ospf network[ \t]+([^\n]*\S)[ \t]*$",
    "key_chain": r"(?md)^[ \t]+ip ospf authentication key-chain[ \t]+([^\n]*\S)[ \t]*$",
}
_PROCESS = r"(?md)^router ospf 1[ \t]*$(?:\n [^\n]*)*+"


def process_facts(text: Column) -> list[Column]:
    """Of a configuration's OSPF process: whether interfaces are passive by default, and which are not."""
    process = F.array_join(F.regexp_extract_all(text, F.lit(_PROCESS), F.lit(0)), "\n")
    names = F.regexp_extract_all(process, F.lit(r"(?md)^[ \t]+no passive-interface[ \t]+([^\n]*)$"), F.lit(1))
    return [process.rlike(r"(?md)^[ \t]+passive-interface default[ \t]*$").alias("all_passive"),
            F.transform(names, lambda n: F.regexp_replace(n, r"\s", "")).alias("active_names")]


def link_mismatches(interfaces: DataFrame) -> DataFrame:
    """Interfaces of links whose ends disagree in area, MTU, network type or authentication.

    ``interfaces`` has the columns of the extraction, of ``OSPF_LINES`` and of
    ``process_facts``. A link compares its least and greatest value, never pairs of ends.
    """
    area = F.coalesce(F.when(F.col("area").rlike("^[0-9]+$"), long_to_ipv4(F.col("area").try_cast("bigint"))), F.col("area"))
    values = {"area": area, "mtu": F.col("mtu").cast("string"), "net_type": F.lower("net_type"),
              "authentication": F.col("key_chain").isNotNull().cast("string")}
    link = ["network", "snapshot", "subnet"]
    ends = (interfaces.where("admin_up and primary_network is not null and area is not null")
            .where(~F.col("all_passive") | F.array_contains("active_names", F.col("interface")))
            .select("network", "snapshot", F.col("primary_network").alias("subnet"), "path", "node", "interface",
                    *(v.alias(p) for p, v in values.items())))
    open_links = (ends.groupBy(*link).agg(
        F.min("node").alias("one"), F.max("node").alias("two"),
        F.array_compact(F.array(*(F.when(F.min(p) != F.max(p), F.lit(p)) for p in values))).alias("properties"))
        .where((F.col("one") != F.col("two")) & (F.size("properties") > 0)))
    value = F.create_map(*(c for p in values for c in (F.lit(p), F.col(p))))
    return (ends.join(open_links.select(*link, "properties"), link)
            .select(*link, "path", "node", "interface", value.alias("values"), F.explode("properties").alias("property"))
            .select(*link, "property", "path", "node", "interface",
                    F.element_at("values", F.col("property")).alias("value")))

"""The device inventory and attribute inheritance.

An attribute resolves to the host's own value (the last entry if the host names
a key twice), else the first group in the host's ``groups`` order that sets it,
else the fleet default. A key set to null counts as set.

All three layers become candidate rows ``(host, key, value, rank)`` through one
equi-join on a layer key: groups join by name, and every host also carries a
``default`` layer slot that joins the defaults. The group and default tables are
small (one row per group attribute), so the join is normally broadcast by AQE's
runtime size check; when they are not, it stays a shuffle join, and skew-join
handling splits the hot ``routers``-like keys. Credentials are never selected.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Attributes that the resolved host table carries as columns.
HOST_ATTRIBUTE_KEYS = ["domain", "ntp_server", "syslog_host", "timezone", "snmp_location", "banner"]
INVENTORY_COLUMNS = ["host", "mgmt_address", "port", "platform", "groups", "site", "role", "dev_type",
                     "conf_sections"]

_HOST, _GROUP, _DEFAULT = 0, 1, 2


def hosts_with_section(devices: DataFrame, section: str = "interfaces") -> DataFrame:
    """Hosts whose ``conf_sections`` holds exactly ``section`` (case and spaces matter)."""
    return (devices.filter(F.coalesce(F.array_contains("conf_sections", section), F.lit(False)))
            .select("host", "conf_sections"))


def _rank(layer: int, order: Column) -> Column:
    return F.struct(F.lit(layer).alias("layer"), order.cast("bigint").alias("order"))


def attribute_candidates(devices: DataFrame, group_attrs: DataFrame, default_attrs: DataFrame) -> DataFrame:
    """Every (host, key) value offered by any layer, with its precedence rank."""
    own = devices.select("host", F.posexplode("attrs").alias("pos", "a")).select(
        "host", F.col("a.key").alias("key"), F.col("a.value").alias("value"),
        F.lit("host").alias("source"), F.lit(None).cast("string").alias("grp"),
        _rank(_HOST, -F.col("pos")).alias("rank"))

    slots = devices.select(
        "host",
        F.posexplode(F.concat(
            F.transform(F.coalesce("groups", F.array().cast("array<string>")), lambda g: F.concat(F.lit("g:"), g)),
            F.array(F.lit("d")),
        )).alias("pos", "slot"))
    layers = (
        group_attrs.dropDuplicates(["grp", "key"])
        .select(F.concat(F.lit("g:"), "grp").alias("slot"), "key", "value", "grp", F.lit("group").alias("source"))
        .unionByName(default_attrs.select(F.lit("d").alias("slot"), "key", "value",
                                          F.lit(None).cast("string").alias("grp"), F.lit("default").alias("source")))
    )
    inherited = slots.join(layers, "slot").select(
        "host", "key", "value", "source", "grp",
        F.when(F.col("source") == "group", _rank(_GROUP, F.col("pos"))).otherwise(_rank(_DEFAULT, F.lit(0))).alias("rank"))
    return own.unionByName(inherited)


def resolve_host_attributes(devices: DataFrame, group_attrs: DataFrame, default_attrs: DataFrame) -> DataFrame:
    """One row per (host, key): the winning value, its source and deciding group."""
    win = F.min_by(F.struct("value", "source", "grp"), F.col("rank")).alias("w")
    return (attribute_candidates(devices, group_attrs, default_attrs)
            .groupBy("host", "key").agg(win)
            .select("host", "key", "w.value", "w.source", "w.grp"))


def load_inventory(devices: DataFrame, group_attrs: DataFrame, default_attrs: DataFrame) -> DataFrame:
    """The host table with resolved attribute columns and without credentials."""
    resolved = resolve_host_attributes(devices.select("host", "groups", "attrs"), group_attrs, default_attrs)
    wide = resolved.filter(F.col("key").isin(HOST_ATTRIBUTE_KEYS)).groupBy("host").agg(*[
        F.max_by(F.col("value"), F.when(F.col("key") == k, F.lit(1))).alias(k) for k in HOST_ATTRIBUTE_KEYS
    ])
    return (devices.select(*INVENTORY_COLUMNS).join(wide, "host", "left")
            .select(*INVENTORY_COLUMNS, *HOST_ATTRIBUTE_KEYS))


# DuckDB statement of ``hosts_with_section`` for the default section, over a ``devices`` view.
HOSTS_WITH_SECTION_SQL = """
SELECT host, conf_sections
FROM devices
WHERE list_contains(conf_sections, 'interfaces')
"""

# DuckDB statement of ``resolve_host_attributes`` over devices, group_attrs and default_attrs views.
RESOLVE_HOST_ATTRIBUTES_SQL = """
WITH own AS (
    SELECT host, a.key AS key, a.value AS value, 'host' AS source, CAST(NULL AS VARCHAR) AS grp,
           0 AS layer, -pos AS ord
    FROM (SELECT host, unnest(attrs) AS a, generate_subscripts(attrs, 1) AS pos FROM devices)
),
slots AS (
    SELECT host, g, pos FROM (SELECT host, unnest(groups) AS g, generate_subscripts(groups, 1) AS pos FROM devices)
),
grp AS (
    SELECT s.host, ga.key, ga.value, 'group' AS source, ga.grp, 1 AS layer, s.pos AS ord
    FROM slots s JOIN (SELECT DISTINCT grp, key, value FROM group_attrs) ga ON ga.grp = s.g
),
dflt AS (
    SELECT d.host, da.key, da.value, 'default' AS source, CAST(NULL AS VARCHAR) AS grp, 2 AS layer, 0 AS ord
    FROM devices d, default_attrs da
),
cand AS (SELECT * FROM own UNION ALL SELECT * FROM grp UNION ALL SELECT * FROM dflt)
SELECT host, key, value, source, grp
FROM (SELECT *, row_number() OVER (PARTITION BY host, key ORDER BY layer, ord) AS rn FROM cand)
WHERE rn = 1
"""

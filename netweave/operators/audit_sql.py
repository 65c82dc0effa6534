"""DuckDB statements of the interface audit queries, over a ``device_configs`` view.

They restate the audit jobs in SQL on top of ``EXTRACT_INTERFACES_SQL``, for
comparing results; the jobs themselves run on Spark.
"""

from __future__ import annotations

from netweave.functions.address import PRIVATE_IPV4_NETWORKS, SHARED_ADDRESS_SPACE, parse_cidr
from netweave.operators.extract import EXTRACT_INTERFACES_SQL
from netweave.sources.configs import READ_DEVICE_CONFIGS_SQL

PROPERTY_COLUMNS = ("active, admin_up, all_prefixes, bandwidth, description, mtu, primary_address, "
                    "primary_network, speed")
IDENTITY_COLUMNS = "network, snapshot, path, node, interface"


def _between(col: str, cidr: str) -> str:
    lo, hi, _ = parse_cidr(cidr)
    return f"({col} BETWEEN {lo} AND {hi})"


def _private(col: str) -> str:
    terms = []
    for net, exceptions in PRIVATE_IPV4_NETWORKS:
        term = _between(col, net)
        for exc in exceptions:
            term += f" AND NOT {_between(col, exc)}"
        terms.append(f"({term})")
    return "(" + " OR ".join(terms) + ")"


# Current-snapshot interfaces with numeric addressing columns.
CURRENT_INTERFACES_SQL = f"""
WITH extracted AS ({EXTRACT_INTERFACES_SQL}),
cur AS (
    SELECT arg_max(upload_id, (uploaded_at, upload_id)) AS upload_id
    FROM device_configs GROUP BY network, snapshot
),
addressed AS (
    SELECT e.*,
           CAST(split_part(split_part(primary_address, '/', 1), '.', 1) AS BIGINT) * 16777216
           + CAST(split_part(split_part(primary_address, '/', 1), '.', 2) AS BIGINT) * 65536
           + CAST(split_part(split_part(primary_address, '/', 1), '.', 3) AS BIGINT) * 256
           + CAST(split_part(split_part(primary_address, '/', 1), '.', 4) AS BIGINT) AS address,
           CAST(split_part(primary_address, '/', 2) AS INTEGER) AS prefix_len
    FROM extracted e JOIN cur USING (upload_id)
)
SELECT *,
       address - address % CAST(pow(2, 32 - prefix_len) AS BIGINT) AS net_lo,
       address - address % CAST(pow(2, 32 - prefix_len) AS BIGINT) + CAST(pow(2, 32 - prefix_len) AS BIGINT) - 1
           AS net_hi,
       coalesce(address IS NOT NULL AND NOT {_private('address')} AND NOT {_between('address', SHARED_ADDRESS_SPACE)},
                false) AS is_public
FROM addressed
"""


def _within(cidr: str) -> str:
    lo, hi, _ = parse_cidr(cidr)
    return f"coalesce(net_lo >= {lo} AND net_hi <= {hi}, false)"


def _violation(iface_type: str, supernet: str) -> str:
    return (f"starts_with(interface, '{iface_type}') AND NOT ({_within(supernet)} AND active AND admin_up) "
            f"AND len(all_prefixes) <= 1")


def _filtered(condition: str) -> str:
    return f"""
WITH i AS ({CURRENT_INTERFACES_SQL})
SELECT {IDENTITY_COLUMNS}, {PROPERTY_COLUMNS} FROM i WHERE {condition}
"""


INTERFACES_OF_TYPE_SQL = _filtered("starts_with(interface, 'Loopback')")
ACTIVE_UP_INTERFACES_SQL = _filtered("active AND admin_up")
INTERFACES_WITHIN_SUPERNET_SQL = _filtered(_within("172.16.0.0/24"))
INTERFACES_WITH_MTU_SQL = _filtered("mtu = 1500")
SINGLE_PREFIX_INTERFACES_SQL = _filtered("len(all_prefixes) <= 1")
MULTI_PREFIX_INTERFACES_SQL = _filtered("len(all_prefixes) > 1")
PUBLIC_ADDRESS_INTERFACES_SQL = _filtered("is_public")
DESIGN_VIOLATIONS_DEFAULT_SQL = _filtered(_violation("Loopback", "172.16.0.0/16"))

L3_ANALYSIS_SQL = f"""
WITH i AS ({CURRENT_INTERFACES_SQL})
SELECT 'Gig' AS iface_type, '10.0.0.0/29' AS supernet, {IDENTITY_COLUMNS}, {PROPERTY_COLUMNS}
FROM i WHERE {_violation("Gig", "10.0.0.0/29")}
UNION ALL
SELECT 'Loop' AS iface_type, '172.16.0.0/24' AS supernet, {IDENTITY_COLUMNS}, {PROPERTY_COLUMNS}
FROM i WHERE {_violation("Loop", "172.16.0.0/24")}
"""

ONE_PUBLIC_ADDRESS_SQL = f"""
WITH i AS ({CURRENT_INTERFACES_SQL})
SELECT CAST(count(*) FILTER (WHERE is_public) AS BIGINT) AS n_public,
       count(*) FILTER (WHERE is_public) = 1 AS exactly_one
FROM i
"""

_CURRENT_FILES = f"""
    SELECT DISTINCT c.network, c.snapshot, c.upload_id, c.path, r.node
    FROM device_configs c
    JOIN (SELECT arg_max(upload_id, (uploaded_at, upload_id)) AS upload_id
          FROM device_configs GROUP BY network, snapshot) cur USING (upload_id)
    JOIN ({READ_DEVICE_CONFIGS_SQL}) r USING (upload_id, path)
"""

ONE_PUBLIC_ADDRESS_BY_NODE_SQL = f"""
WITH i AS ({CURRENT_INTERFACES_SQL}),
nodes AS (SELECT DISTINCT network, snapshot, node FROM ({_CURRENT_FILES})),
counts AS (
    SELECT network, snapshot, node, count(*) AS n_interfaces, count(*) FILTER (WHERE is_public) AS n_public
    FROM i GROUP BY network, snapshot, node
)
SELECT n.network, n.snapshot, n.node, CAST(coalesce(c.n_interfaces, 0) AS BIGINT) AS n_interfaces,
       CAST(coalesce(c.n_public, 0) AS BIGINT) AS n_public, coalesce(c.n_public, 0) = 1 AS exactly_one
FROM nodes n LEFT JOIN counts c USING (network, snapshot, node)
"""

DESIGN_VIOLATIONS_PER_SNAPSHOT_SQL = f"""
WITH i AS ({CURRENT_INTERFACES_SQL}),
cur AS (
    SELECT network, snapshot, arg_max(uploaded_at, (uploaded_at, upload_id)) AS uploaded_at
    FROM device_configs GROUP BY network, snapshot
),
nodes AS (SELECT network, snapshot, count(DISTINCT node) AS n_nodes FROM ({_CURRENT_FILES}) GROUP BY ALL),
counts AS (
    SELECT network, snapshot, count(*) AS n_interfaces,
           count(*) FILTER (WHERE starts_with(interface, 'Loopback')) AS n_loopbacks,
           count(*) FILTER (WHERE {_violation("Loopback", "172.16.0.0/16")}) AS n_violations
    FROM i GROUP BY network, snapshot
)
SELECT cur.network, cur.snapshot, cur.uploaded_at, CAST(coalesce(n_nodes, 0) AS BIGINT) AS n_nodes,
       CAST(coalesce(n_interfaces, 0) AS BIGINT) AS n_interfaces,
       CAST(coalesce(n_loopbacks, 0) AS BIGINT) AS n_loopbacks,
       CAST(coalesce(n_violations, 0) AS BIGINT) AS n_violations
FROM cur LEFT JOIN nodes USING (network, snapshot) LEFT JOIN counts USING (network, snapshot)
"""

SHARED_INTERFACE_ADDRESSES_SQL = f"""
WITH i AS ({CURRENT_INTERFACES_SQL})
SELECT network, snapshot, path, split_part(primary_address, '/', 1) AS address, any_value(node) AS node,
       CAST(count(*) AS BIGINT) AS n_interfaces, list_sort(list(interface)) AS interfaces
FROM i WHERE primary_address IS NOT NULL
GROUP BY network, snapshot, path, split_part(primary_address, '/', 1)
HAVING count(*) >= 2
"""

STORE_CONFIG_SNAPSHOTS_SQL = f"""
SELECT DISTINCT c.network, c.snapshot, c.upload_id, c.uploaded_at, c.path, r.node, c.text
FROM device_configs c
JOIN (SELECT arg_max(upload_id, (uploaded_at, upload_id)) AS upload_id
      FROM device_configs GROUP BY network, snapshot) cur USING (upload_id)
JOIN ({READ_DEVICE_CONFIGS_SQL}) r USING (upload_id, path)
"""

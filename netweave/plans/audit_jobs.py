"""Jobs over uploaded configurations: extraction, filters, policies and counts.

Each job takes a session and the folder holding the fleet's tables, and returns
a lazy DataFrame. The input of the interface jobs is the current snapshot of
every (network, snapshot): the upload with the greatest ``uploaded_at``.
"""

from __future__ import annotations

import secrets
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from netweave.operators import audit
from netweave.operators.anonymise import anonymised
from netweave.operators.extract import INTERFACE_PROPERTIES
from netweave.session import run_folder
from netweave.sources import configs as cfg
from netweave.sources.tables import read_table


def _configs(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, "device_configs")


def _current(spark: SparkSession, base_dir: str) -> DataFrame:
    return audit.current_interfaces(_configs(spark, base_dir))


def read_device_configs(spark: SparkSession, base_dir: str) -> DataFrame:
    """Uploaded files with their node name, line count and interface presence."""
    return cfg.read_device_configs(_configs(spark, base_dir))


def store_config_snapshots(spark: SparkSession, base_dir: str) -> DataFrame:
    """The stored snapshot table: the files of each snapshot's current upload."""
    return cfg.store_config_snapshots(_configs(spark, base_dir))


def extract_interfaces(spark: SparkSession, base_dir: str) -> DataFrame:
    """One row per interface of every uploaded file (all uploads)."""
    return audit.extract_config_interfaces(_configs(spark, base_dir), current_only=False)


def interface_addressing(spark: SparkSession, base_dir: str) -> DataFrame:
    """Numeric bounds, prefix count and public flag of every extracted interface."""
    return audit.interface_addressing(extract_interfaces(spark, base_dir))


def interfaces_of_type(spark: SparkSession, base_dir: str, prefix: str = "Loopback") -> DataFrame:
    return audit.of_type(_current(spark, base_dir), prefix)


def active_up_interfaces(spark: SparkSession, base_dir: str) -> DataFrame:
    return audit.active_up(_current(spark, base_dir))


def interfaces_within_supernet(spark: SparkSession, base_dir: str, supernet: str = "172.16.0.0/24") -> DataFrame:
    audit.parse_cidr(supernet)
    return audit.within_supernet(_current(spark, base_dir), supernet)


def interfaces_with_mtu(spark: SparkSession, base_dir: str, mtu: int = 1500) -> DataFrame:
    return audit.mtu_equals(_current(spark, base_dir), mtu)


def single_prefix_interfaces(spark: SparkSession, base_dir: str) -> DataFrame:
    return audit.single_prefix(_current(spark, base_dir))


def multi_prefix_interfaces(spark: SparkSession, base_dir: str) -> DataFrame:
    return audit.multi_prefix(_current(spark, base_dir))


def public_address_interfaces(spark: SparkSession, base_dir: str) -> DataFrame:
    return audit.public_addresses(_current(spark, base_dir))


def design_violations_default(spark: SparkSession, base_dir: str) -> DataFrame:
    """Loopbacks outside 172.16.0.0/16 or not up, with at most one prefix."""
    return audit.design_violations(_current(spark, base_dir), *reversed(audit.DEFAULT_POLICY))


def select_interfaces(spark: SparkSession, base_dir: str, nodes: Sequence[str] = (),
                      interfaces: Sequence[str] = (), properties: Sequence[str] = ()) -> DataFrame:
    return audit.select_interfaces(_current(spark, base_dir), nodes, interfaces, properties)


def one_public_address(spark: SparkSession, base_dir: str, nodes: Sequence[str] = ()) -> DataFrame:
    return audit.one_public_address(_current(spark, base_dir), nodes)


def one_public_address_by_node(spark: SparkSession, base_dir: str) -> DataFrame:
    configs = _configs(spark, base_dir)
    nodes = cfg.read_device_configs(cfg.current_config_files(configs))
    return audit.public_count_by_node(nodes, audit.current_interfaces(configs))


def design_violations_per_snapshot(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per current snapshot: node, interface, loopback and violation counts."""
    configs = _configs(spark, base_dir)
    key = ["network", "snapshot"]
    current = cfg.current_uploads(configs)
    files = cfg.read_device_configs(cfg.current_config_files(configs))
    node_counts = files.groupBy(*key).agg(F.count_distinct("node").alias("n_nodes"))
    ifaces = audit.current_interfaces(configs)
    iface_type, supernet = audit.DEFAULT_POLICY
    counts = ifaces.groupBy(*key).agg(
        F.count(F.lit(1)).alias("n_interfaces"),
        F.count_if(audit.of_type_col(iface_type)).alias("n_loopbacks"),
        F.count_if(audit.design_violation_col(supernet, iface_type)).alias("n_violations"),
    )
    return (
        current.join(node_counts, key, "left").join(counts, key, "left")
        .select(*key, "uploaded_at",
                *[F.coalesce(c, F.lit(0)).cast("bigint").alias(c)
                  for c in ("n_nodes", "n_interfaces", "n_loopbacks", "n_violations")])
    )


def l3_analysis(spark: SparkSession, base_dir: str,
                policies: Sequence[tuple[str, str]] = audit.SHIPPED_POLICIES) -> DataFrame:
    """Offenders of the shipped addressing policies over all current snapshots."""
    for _, supernet in policies:
        audit.parse_cidr(supernet)
    return audit.policy_violations(_current(spark, base_dir), policies).select(
        "iface_type", "supernet", *audit.IDENTITY, *INTERFACE_PROPERTIES)


def shared_interface_addresses(spark: SparkSession, base_dir: str) -> DataFrame:
    return audit.shared_addresses(_current(spark, base_dir))


def l3_analysis_run(spark: SparkSession, base_dir: str, output: str,
                    policies: Sequence[tuple[str, str]] = audit.SHIPPED_POLICIES) -> int:
    """Store the current snapshots, audit them against the policies and write the findings.

    Findings do not change the exit status, which is 0 whenever the run completes.
    """
    configs = _configs(spark, base_dir)
    cfg.write_snapshots(cfg.store_config_snapshots(configs), f"{output}/snapshots")
    stored = cfg.read_snapshots(spark, f"{output}/snapshots")
    interfaces = audit.extract_config_interfaces(stored.select(
        "network", "snapshot", "upload_id", "path", "text"), current_only=False)
    findings = audit.policy_violations(interfaces.select(*audit.IDENTITY, *INTERFACE_PROPERTIES), policies)
    findings.select("iface_type", "supernet", *audit.IDENTITY, *INTERFACE_PROPERTIES) \
        .write.mode("overwrite").parquet(f"{output}/findings")
    return 0


def written_l3_analysis(spark: SparkSession, base_dir: str) -> DataFrame:
    """Store the snapshots and write the findings to a new folder of the shared storage; return the findings."""
    output = run_folder(spark, "l3-analysis")
    l3_analysis_run(spark, base_dir, output)
    return spark.read.parquet(f"{output}/findings")


def written_snapshots(spark: SparkSession, base_dir: str) -> DataFrame:
    """Store the current snapshots, partitioned by network and snapshot, and return them from there."""
    output = run_folder(spark, "snapshots")
    cfg.write_snapshots(store_config_snapshots(spark, base_dir), output)
    return cfg.read_snapshots(spark, output)


def anonymised_snapshots(spark: SparkSession, base_dir: str, key: str) -> DataFrame:
    """The current snapshots without secrets and with other addresses, in the same subnets as before.

    Copies made with one ``key`` fit together. The key stands in the query's plan, so keep plans as secret.
    """
    return store_config_snapshots(spark, base_dir).select(
        "network", "snapshot", "path", "node", anonymised(F.col("text"), key).alias("text"))


def written_anonymised_snapshots(spark: SparkSession, base_dir: str) -> DataFrame:
    """Write anonymised copies, with a new key that nobody keeps, to a folder apart from the stored snapshots."""
    output = run_folder(spark, "anonymised-snapshots")
    anonymised_snapshots(spark, base_dir, secrets.token_hex(32)).write.parquet(output)
    return spark.read.parquet(output)

"""Inventory jobs: host selection, attribute inheritance and the host table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from netweave.session import run_folder
from netweave.sources import inventory as inv
from netweave.sources.tables import read_table


def _layers(spark: SparkSession, base_dir: str) -> tuple[DataFrame, DataFrame, DataFrame]:
    devices = read_table(spark, base_dir, "devices")
    return devices, read_table(spark, base_dir, "group_attrs"), read_table(spark, base_dir, "default_attrs")


def hosts_with_section(spark: SparkSession, base_dir: str, section: str = "interfaces") -> DataFrame:
    """Inventory hosts that list ``section`` exactly."""
    return inv.hosts_with_section(read_table(spark, base_dir, "devices"), section)


def resolve_host_attributes(spark: SparkSession, base_dir: str) -> DataFrame:
    """(host, key) → value with its source: host, group or default."""
    return inv.resolve_host_attributes(*_layers(spark, base_dir))


def load_inventory(spark: SparkSession, base_dir: str) -> DataFrame:
    """The resolved host table, without credentials."""
    return inv.load_inventory(*_layers(spark, base_dir))


def write_inventory(spark: SparkSession, base_dir: str, output: str) -> None:
    """Write the resolved host table; credentials are dropped before the plan starts."""
    load_inventory(spark, base_dir).write.mode("overwrite").parquet(output)


def written_inventory(spark: SparkSession, base_dir: str) -> DataFrame:
    """Write the host table to a new folder of the shared storage and return it from there."""
    output = run_folder(spark, "inventory")
    write_inventory(spark, base_dir, output)
    return spark.read.parquet(output)

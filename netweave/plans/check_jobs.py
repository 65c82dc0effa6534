"""Validation runs: check a section (or all), report per host, gate the fleet.

``check_run`` is the whole job: it reads the inventory without credentials and
the current section documents, validates, and writes the violations, the per-host
report and the gate. The report is built from the written violations and the gate
from the written report, so documents are decoded once and never stored.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from netweave.operators.report import fleet_gate, validation_report
from netweave.plans import document_jobs as D
from netweave.session import run_folder
from netweave.sources.intent import listed_sections
from netweave.sources.tables import read_table


def check_report(spark: SparkSession, base_dir: str, section: str = "all") -> DataFrame:
    """Per (host, section) report of one section, or of every listed section."""
    checked = D.checked_documents(spark, base_dir, section)
    return validation_report(checked, D.violations_of(checked))


def check_interfaces_run(spark: SparkSession, base_dir: str) -> DataFrame:
    return check_report(spark, base_dir, "interfaces")


def check_ospf_run(spark: SparkSession, base_dir: str) -> DataFrame:
    return check_report(spark, base_dir, "ospf")


def check_keychains_run(spark: SparkSession, base_dir: str) -> DataFrame:
    return check_report(spark, base_dir, "keychains")


def check_all_sections_run(spark: SparkSession, base_dir: str) -> DataFrame:
    return check_report(spark, base_dir, "all")


def fleet_gate_job(spark: SparkSession, base_dir: str, section: str = "all") -> DataFrame:
    """The fleet gate of one section (or all): pass flag, counts and exit code."""
    return fleet_gate(check_report(spark, base_dir, section))


def check_run(spark: SparkSession, base_dir: str, section: str, output: str) -> int:
    """Run a check end to end, write violations, report and gate; return the exit code."""
    D.validate_documents(spark, base_dir, section).write.mode("overwrite").parquet(f"{output}/violations")
    pairs = listed_sections(read_table(spark, base_dir, "devices").select("host", "conf_sections"))
    if section != "all":
        pairs = pairs.where(F.col("section") == section)
    report = validation_report(pairs, spark.read.parquet(f"{output}/violations"))
    report.write.mode("overwrite").parquet(f"{output}/report")
    gate = fleet_gate(spark.read.parquet(f"{output}/report"))
    gate.write.mode("overwrite").parquet(f"{output}/gate")
    row = spark.read.parquet(f"{output}/gate").select(F.col("exit_code")).first()
    return int(row["exit_code"]) if row else 0


def written_check(spark: SparkSession, base_dir: str, section: str) -> DataFrame:
    """Run a check into a new folder of the session's shared storage and return the report that it wrote.

    The violations, the report and the gate with its exit code stay there as tables.
    """
    output = run_folder(spark, f"check-{section}")
    check_run(spark, base_dir, section, output)
    return spark.read.parquet(f"{output}/report")


def written_interfaces_check(spark: SparkSession, base_dir: str) -> DataFrame:
    return written_check(spark, base_dir, "interfaces")


def written_ospf_check(spark: SparkSession, base_dir: str) -> DataFrame:
    return written_check(spark, base_dir, "ospf")


def written_keychains_check(spark: SparkSession, base_dir: str) -> DataFrame:
    return written_check(spark, base_dir, "keychains")


def written_fleet_check(spark: SparkSession, base_dir: str) -> DataFrame:
    return written_check(spark, base_dir, "all")


def validation_summary(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per section: hosts checked, passed and failed, with missing and undecodable documents.

    Built from the per-(host, section) report of every listed section; the
    aggregation is a partial count per task followed by one row per section.
    """
    report = check_report(spark, base_dir, "all")
    rules = F.transform("errors", lambda e: e["rule"])
    return report.groupBy("section").agg(
        F.count(F.lit(1)).alias("n_checked"),
        F.count_if("is_valid").alias("n_passed"),
        F.count_if(~F.col("is_valid")).alias("n_failed"),
        F.count_if(F.array_contains(rules, "missing_document")).alias("n_missing"),
        F.count_if(F.array_contains(rules, "parse_error")).alias("n_undecodable"),
        F.sum("n_errors").cast("bigint").alias("n_errors"),
    )

"""Lint the current YAML files of the intent folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from netweave.operators.lint import lint_documents, lint_exit_code
from netweave.session import run_folder
from netweave.sources.intent import YAML_FILE_PATH, current_files
from netweave.sources.tables import read_table


def lint_yaml(spark: SparkSession, base_dir: str) -> DataFrame:
    """Findings over the current version of every ``yml/D/NAME.yml`` file."""
    files = current_files(read_table(spark, base_dir, "intent_files"), YAML_FILE_PATH)
    return lint_documents(files.select("path", "text"))


def lint_yaml_run(spark: SparkSession, base_dir: str, output: str | None = None) -> int:
    """Run the lint, optionally write the findings, and return the exit status."""
    findings = lint_yaml(spark, base_dir)
    if output:
        findings.write.mode("overwrite").parquet(output)
        findings = spark.read.parquet(output)
    return int(lint_exit_code(findings).first()["exit_code"])


def written_lint(spark: SparkSession, base_dir: str) -> DataFrame:
    """Write the findings and the exit status to a new folder of the shared storage; return the findings."""
    output = run_folder(spark, "lint")
    lint_yaml(spark, base_dir).write.parquet(f"{output}/findings")
    findings = spark.read.parquet(f"{output}/findings")
    lint_exit_code(findings).write.parquet(f"{output}/status")
    return findings

"""Per-host validation reports and the fleet gate."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

FAILED_EXIT_CODE = 123
ERROR_TYPE = "array<struct<path:string,rule:string,message:string>>"


def validation_report(pairs: DataFrame, violations: DataFrame) -> DataFrame:
    """One row per checked (host, section): is_valid, n_errors, sorted errors, status.

    Violations are grouped per document (bounded by one document's size) and
    joined back to the checked pairs, so documents without errors get a row.
    """
    key = ["host", "section"]
    errors = violations.groupBy(*key).agg(
        F.sort_array(F.collect_list(F.struct("path", "rule", "message"))).alias("errors"))
    n_errors = F.coalesce(F.size("errors"), F.lit(0)).cast("bigint")
    return (
        pairs.select(*key).join(errors, key, "left")
        .select(*key,
                (n_errors == 0).alias("is_valid"),
                n_errors.alias("n_errors"),
                F.coalesce("errors", F.array().cast(ERROR_TYPE)).alias("errors"))
        .withColumn("status", F.when(F.col("is_valid"), "PASSED").otherwise("FAILED"))
    )


def fleet_gate(report: DataFrame) -> DataFrame:
    """One row: passed, n_checked and n_failed hosts, and the process exit code.

    A host fails if any of its checked sections fails. An empty selection passes.
    """
    per_host = report.groupBy("host").agg(F.bool_and("is_valid").alias("ok"))
    return (
        per_host.agg(F.count(F.lit(1)).alias("n_checked"), F.count_if(~F.col("ok")).alias("n_failed"))
        .select(
            (F.coalesce(F.col("n_failed"), F.lit(0)) == 0).alias("passed"),
            F.col("n_checked").cast("bigint").alias("n_checked"),
            F.coalesce(F.col("n_failed"), F.lit(0)).cast("bigint").alias("n_failed"),
            F.when(F.coalesce(F.col("n_failed"), F.lit(0)) > 0, F.lit(FAILED_EXIT_CODE)).otherwise(F.lit(0))
            .cast("int").alias("exit_code"),
        )
    )

"""Loading the fleet's Parquet tables by name from a base folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

FLEET_TABLES = ("devices", "group_attrs", "default_attrs", "intent_files", "device_configs")


def read_table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    """Read ``{base_dir}/{name}.parquet``."""
    return spark.read.parquet(f"{base_dir.rstrip('/')}/{name}.parquet")


def stored_bytes(df: DataFrame) -> int:
    """Size of the files that a frame reads, as far as Spark knows it."""
    leaves = df._jdf.queryExecution().optimizedPlan().collectLeaves()
    sizes = [int(leaves.apply(i).stats().sizeInBytes()) for i in range(leaves.size())]
    return sum(size for size in sizes if size < 1 << 60)  # unknown sizes count as the largest number


def folder_exists(spark: SparkSession, path: str) -> bool:
    """Whether there is anything at a path of any file system that Spark reads."""
    jpath = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return jpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(jpath)

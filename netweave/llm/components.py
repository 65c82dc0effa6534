"""Connected components of a graph given as rows, by repeated contraction to stars."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F

from netweave.session import run_folder


def stored(frame: DataFrame, folder: str) -> DataFrame:
    """The rows written to ``folder`` in shared storage and read back: lineage ends here."""
    frame.write.parquet(folder)
    return frame.sparkSession.read.schema(frame.schema).parquet(folder)


def removed(spark: SparkSession, *folders: str) -> None:
    """Delete folders that the caller has stored and no longer reads."""
    for folder in folders:
        path = spark._jvm.org.apache.hadoop.fs.Path(folder)
        path.getFileSystem(spark._jsc.hadoopConfiguration()).delete(path, True)


def components(edges: DataFrame) -> DataFrame:
    """(node, component) for every node of ``edges`` (a long, b long); a component is named by its least node.

    Each round hangs every node's larger neighbours, then its smaller ones, on the least
    node it knows. A node with very many neighbours costs one row per neighbour, and only
    minima are gathered per node. The number of rounds grows with the logarithm of the
    longest path.
    """
    folder = run_folder(edges.sparkSession, "components")
    now = stored(edges.where("a != b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
                 .distinct(), f"{folder}/0")
    known, turn = None, 0
    while True:
        turn += 1
        both = now.union(now.select(F.col("b").alias("a"), F.col("a").alias("b")))
        least = both.groupBy("a").agg(F.least("a", F.min("b")).alias("least"))
        hung = both.join(least, "a").where("b > a").select(F.col("b").alias("a"), F.col("least").alias("b"))
        down = hung.distinct()
        least = down.groupBy("a").agg(F.min("b").alias("least"))
        hung = down.join(least, "a")
        now = stored(hung.select(F.explode(F.array(
            F.struct("a", F.col("least").alias("b")), F.struct(F.col("b").alias("a"), F.col("least").alias("b"))
        )).alias("e")).select("e.*").where("a != b").distinct(), f"{folder}/{turn}")
        state = tuple(now.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first())
        if state == known:
            break
        known = state
    return now.groupBy("a").agg(F.min("b").alias("component")).withColumnRenamed("a", "node").union(
        now.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct())

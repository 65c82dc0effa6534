"""Uploaded running configurations: snapshots, current uploads and node names.

``device_configs`` holds one row per (upload, file). A later upload of the same
(network, snapshot) replaces the whole earlier one, so the *current* snapshot is
the upload with the greatest ``uploaded_at`` (ties to the greater ``upload_id``).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from netweave.sources.tables import folder_exists, stored_bytes

SNAPSHOT_KEY = ["network", "snapshot"]
STORED_COLUMNS = ["network", "snapshot", "upload_id", "uploaded_at", "path", "node", "text"]
STORED_SNAPSHOTS = ("uploaded_at timestamp, path string, node string, text string, "
                    "network string, snapshot string, upload_id bigint")


def normalize_newlines(text: Column) -> Column:
    """Drop a CR that precedes an LF."""
    return F.regexp_replace(text, "\r\n", "\n")


def node_name(text: Column, path: Column) -> Column:
    """Node of a configuration file.

    The value of the last ``hostname NAME`` line (NAME trimmed), else the file
    name without folder and extension; lower-cased either way.
    """
    names = F.regexp_extract_all(normalize_newlines(text), F.lit(r"(?md)^hostname[ \t]+([^\n]*[^ \t\n][^\n]*)$"), F.lit(1))
    last = F.try_element_at(names, F.lit(-1))
    from_host = F.regexp_replace(last, r"^[ \t]+|[ \t]+$", "")
    stem = F.regexp_extract(path, r"([^/]*?)(?:\.[^./]*)?$", 1)
    return F.lower(F.coalesce(from_host, stem))


def line_count(text: Column) -> Column:
    """Number of lines; a last line without LF counts, an empty text has none."""
    n_lf = F.length(text) - F.length(F.regexp_replace(text, "\n", ""))
    return (n_lf + F.when((F.length(text) > 0) & ~text.endswith("\n"), 1).otherwise(0)).cast("bigint")


def current_uploads(configs: DataFrame) -> DataFrame:
    """One row per (network, snapshot): the upload that is current.

    Reads only the four skinny columns, and aggregates map-side first, so the
    shuffle holds one row per snapshot and task rather than one per file.
    """
    latest = F.max(F.struct("uploaded_at", "upload_id")).alias("cur")
    return (
        configs.select("network", "snapshot", "uploaded_at", "upload_id")
        .groupBy(*SNAPSHOT_KEY)
        .agg(latest)
        .select(*SNAPSHOT_KEY, F.col("cur.upload_id").alias("upload_id"), F.col("cur.uploaded_at").alias("uploaded_at"))
    )


def current_config_files(configs: DataFrame) -> DataFrame:
    """The rows of ``configs`` that belong to a current upload (copies included).

    A semi join on ``upload_id``; AQE broadcasts the upload list when its runtime
    size is under the broadcast threshold and shuffles otherwise.
    """
    return configs.join(current_uploads(configs).select("upload_id"), "upload_id", "left_semi")


def read_device_configs(configs: DataFrame) -> DataFrame:
    """One row per distinct (upload_id, path): node, line count, interface presence.

    Everything is computed per row before the de-duplication, so the shuffle that
    removes files listed twice carries no configuration text.
    """
    text = F.col("text")
    return (
        configs.select(
            "network", "snapshot", "upload_id", "uploaded_at", "path",
            node_name(text, F.col("path")).alias("node"),
            line_count(text).alias("n_lines"),
            F.coalesce(text.rlike(r"(?md)^interface "), F.lit(False)).alias("has_interfaces"),
        )
        .dropDuplicates(["upload_id", "path"])
    )


def store_config_snapshots(configs: DataFrame, current_only: bool = True) -> DataFrame:
    """The stored snapshot table: one row per distinct path of each current upload.

    Columns: network, snapshot, upload_id, uploaded_at, path, node, text.
    """
    files = current_config_files(configs) if current_only else configs
    return files.select(
        "network", "snapshot", "upload_id", "uploaded_at", "path",
        node_name(F.col("text"), F.col("path")).alias("node"), "text",
    ).dropDuplicates(["upload_id", "path"])


#: Stored input for one part of ``by_folder``. It is small, so that only a large snapshot is split.
PART_BYTES = 2 << 20


def by_folder(snapshots: DataFrame, *key: str) -> DataFrame:
    """Bring the files of each folder together, so that it gets one Parquet file and not one from every task.

    The parts grow in number with the input, not in size: Spark splits large parts, and each
    piece would write a file to all folders of its part. So only a large folder has several files.
    """
    parts = max(int(snapshots.sparkSession.conf.get("spark.sql.shuffle.partitions")), stored_bytes(snapshots) // PART_BYTES)
    return snapshots.hint("rebalance", parts, *key)


def write_snapshots(snapshots: DataFrame, root: str) -> None:
    """Write stored snapshots, each upload to a folder of its own below its network and snapshot.

    A newer upload of a snapshot does not touch the older one, so a stop during the write loses
    nothing; ``read_snapshots`` picks the current one. A rerun on the same input writes the same
    folders again.
    """
    key = [*SNAPSHOT_KEY, "upload_id"]
    # To replace folders, the Spark driver moves them one after another. A new table has none to replace.
    mode = "dynamic" if folder_exists(snapshots.sparkSession, root) else "static"
    (by_folder(snapshots, *key)
     .write.mode("overwrite")
     .option("partitionOverwriteMode", mode)
     .partitionBy(*key)
     .parquet(root))


def read_snapshots(spark: SparkSession, root: str) -> DataFrame:
    """The files of the current upload of every stored snapshot."""
    return current_config_files(spark.read.schema(STORED_SNAPSHOTS).parquet(root)).select(*STORED_COLUMNS)


# DuckDB statement of ``store_config_snapshots`` (without the node column) over a ``device_configs`` view.
CURRENT_SNAPSHOT_FILES_SQL = """
WITH cur AS (
    SELECT network, snapshot, arg_max(upload_id, (uploaded_at, upload_id)) AS upload_id
    FROM device_configs GROUP BY network, snapshot
)
SELECT DISTINCT c.network, c.snapshot, c.upload_id, c.uploaded_at, c.path, c.text
FROM device_configs c JOIN cur USING (upload_id)
"""

# DuckDB statement of ``read_device_configs`` over a ``device_configs`` view.
READ_DEVICE_CONFIGS_SQL = r"""
SELECT DISTINCT network, snapshot, upload_id, uploaded_at, path,
       lower(coalesce(
           trim(list_last(regexp_extract_all(replace(text, chr(13) || chr(10), chr(10)),
                                             '(?m)^hostname[ \t]+([^\n]*[^ \t\n][^\n]*)$', 1)), e' \t'),
           regexp_extract(path, '([^/]*?)(\.[^./]*)?$', 1))) AS node,
       CAST(CASE WHEN text = '' THEN 0
                 ELSE length(text) - length(replace(text, chr(10), ''))
                      + CASE WHEN right(text, 1) <> chr(10) THEN 1 ELSE 0 END END AS BIGINT) AS n_lines,
       regexp_matches(text, '(?m)^interface ') AS has_interfaces
FROM device_configs
"""

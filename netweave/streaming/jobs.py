"""Incremental jobs: ingest intent files, store snapshot uploads, keep findings current.

A micro-batch writes what it learns from its own rows to its own folder ``batch=N`` of
a table and changes nothing that is already stored. Readers pick the current version of
each key over all batches. So a batch that is replayed after a stop writes the same rows
to the same folder, a stop during a write loses no stored row, and the outcome does not
depend on how the input is cut into batches. Where a batch writes two tables, the one
that makes versions current comes last.

Everything lives under one run folder in the shared checkpoint root
(``spark.checkpoint.dir``): the tables, and ``_checkpoint`` for the stream's progress.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import Window
from pyspark.sql import functions as F

from netweave.operators import audit
from netweave.operators.extract import INTERFACE_PROPERTIES
from netweave.operators.report import fleet_gate, validation_report
from netweave.plans.document_jobs import VIOLATION_COLUMNS, document_error, violations_of
from netweave.session import run_folder
from netweave.sources import configs as cfg
from netweave.sources import intent as I
from netweave.sources.tables import read_table

# Files that one micro-batch takes at most; the rest waits for the next batch.
FILES_PER_BATCH = 1000

SNAPSHOT_COLUMNS = ["network", "snapshot", "upload_id", "uploaded_at", "path", "node", "text"]
FINDING_COLUMNS = audit.IDENTITY + INTERFACE_PROPERTIES

# What each table stores, besides the ``batch`` folder.
DOCUMENTS = ("host string, section string, path string, modified_at timestamp, landed_at timestamp, text string, "
             "decodes boolean")
QUARANTINE = "path string, modified_at timestamp, reason string"
VERSIONS = "host string, section string, modified_at timestamp, landed_at timestamp, text string"
VIOLATIONS = "host string, section string, path string, rule string, message string"
SNAPSHOTS = ("upload_id bigint, uploaded_at timestamp, path string, node string, text string, "
             "network string, snapshot string")
UPLOADS = "network string, snapshot string, upload_id bigint, uploaded_at timestamp"
FINDINGS = ("network string, snapshot string, upload_id bigint, path string, node string, interface string, "
            "active boolean, admin_up boolean, description string, mtu bigint, primary_address string, "
            "primary_network string, all_prefixes array<string>, speed double, bandwidth double")
VERSION = "struct<modified_at: timestamp, landed_at: timestamp, has_text: boolean, text: string>"
LATEST = f"path string, v {VERSION}"
CHANGES = ("host string, section string, path string, modified_at timestamp, landed_at timestamp, "
           "replaced_modified_at timestamp")


# ---- batches -----------------------------------------------------------------------

def write_batch(rows: DataFrame, table: str, batch_id: int | str, partition_cols: tuple[str, ...] = ()) -> None:
    """Write one batch's rows to its own folder; a replay replaces that folder alone."""
    (rows.write.mode("overwrite").option("partitionOverwriteMode", "static")
     .partitionBy(*partition_cols).parquet(f"{table}/batch={batch_id}"))


def read_batches(spark: SparkSession, table: str, schema: str) -> DataFrame:
    """All batches of a table, with the column ``batch``."""
    return spark.read.schema(schema).parquet(table)


def stream_source(spark: SparkSession, path: str, files_per_batch: int = FILES_PER_BATCH) -> DataFrame:
    """A file stream over a Parquet folder or a single Parquet file, oldest file first."""
    schema = spark.read.parquet(path).schema
    jpath = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    fs = jpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    source = path if fs.getFileStatus(jpath).isDirectory() else f"{path[:-1]}[{path[-1]}]"
    return (spark.readStream.schema(schema).option("maxFilesPerTrigger", files_per_batch)
            .option("latestFirst", "false").parquet(source))


def run_stream(spark: SparkSession, source: DataFrame, root: str, tables: dict[str, str],
               handler: Callable[[DataFrame, int], None], partition_cols: tuple[str, ...] = ()) -> None:
    """Take in all files that have landed since the last run, then stop.

    Each table starts with an empty batch, so it can be read before any file lands.
    """
    for name, schema in tables.items():
        write_batch(spark.createDataFrame([], schema), f"{root}/{name}", -1, partition_cols)
    query = (source.writeStream.foreachBatch(handler).option("checkpointLocation", f"{root}/_checkpoint")
             .trigger(availableNow=True).start())
    query.awaitTermination()


# ---- intent documents ------------------------------------------------------------

def append_documents(batch: DataFrame, root: str, batch_id: int | str) -> None:
    """Store the newest document per (host, section) of a batch; quarantine other paths."""
    others = (batch.filter(~F.col("path").rlike(I.SECTION_PATH))
              .select("path", "modified_at", F.lit("not_a_section_document").alias("reason")).distinct())
    write_batch(others, f"{root}/quarantine", batch_id)
    docs = I.decode_documents(I.read_section_documents(batch), spread_by=["host", "section"])
    write_batch(docs.select("host", "section", "path", "modified_at", "landed_at", "text",
                            (F.col("status") == "ok").alias("decodes")), f"{root}/documents", batch_id)


def read_documents_table(spark: SparkSession, root: str) -> DataFrame:
    """The current document per (host, section)."""
    columns = ["path", "modified_at", "text", "decodes"]
    return I.latest_by(read_batches(spark, f"{root}/documents", DOCUMENTS), ["host", "section"], columns)


def read_quarantine(spark: SparkSession, root: str) -> DataFrame:
    return read_batches(spark, f"{root}/quarantine", QUARANTINE).drop("batch").distinct()


def ingest_intent_files(spark: SparkSession, base_dir: str, root: str | None = None) -> DataFrame:
    """Ingest the whole intent folder listing into the documents table and return it."""
    root = root or run_folder(spark, "intent-documents")
    append_documents(read_table(spark, base_dir, "intent_files"), root, uuid.uuid4().hex)
    return read_documents_table(spark, root)


def stream_ingest_intent_files(spark: SparkSession, base_dir: str, root: str | None = None,
                               source_path: str | None = None,
                               files_per_batch: int = FILES_PER_BATCH) -> DataFrame:
    """Ingest intent files as a stream of micro-batches; return the documents table."""
    root = root or run_folder(spark, "intent-documents-stream")
    source = stream_source(spark, source_path or f"{base_dir.rstrip('/')}/intent_files.parquet", files_per_batch)
    run_stream(spark, source, root, {"documents": DOCUMENTS, "quarantine": QUARANTINE},
               lambda batch, batch_id: append_documents(batch, root, batch_id))
    return read_documents_table(spark, root)


# ---- validation kept current ------------------------------------------------------

def append_violations(batch: DataFrame, root: str, batch_id: int) -> None:
    """Validate the newest document per (host, section) of a batch."""
    docs = I.read_section_documents(batch)
    checked = I.decode_documents(docs.withColumn("has_document", F.lit(True)), spread_by=["host", "section"])
    write_batch(violations_of(checked).select(*VIOLATION_COLUMNS), f"{root}/violations", batch_id)
    write_batch(docs.drop("path"), f"{root}/versions", batch_id)


def read_violations_table(spark: SparkSession, root: str, devices: DataFrame) -> DataFrame:
    """Violations of the current document of every listed section, or that it is missing.

    A batch holds one version per (host, section), so the batch of the newest version
    tells which violations count.
    """
    key = ["host", "section"]
    versions = read_batches(spark, f"{root}/versions", VERSIONS)
    current = versions.groupBy(*key).agg(F.max_by("batch", I.version_order()).alias("batch"))
    listed = I.listed_sections(devices).join(current, key, "left")
    found = read_batches(spark, f"{root}/violations", VIOLATIONS).join(listed, [*key, "batch"], "left_semi")
    missing = listed.filter(F.col("batch").isNull()).select(*key, F.inline(document_error(F.lit(False), F.lit("ok"))))
    return found.select(*VIOLATION_COLUMNS).unionByName(missing.select(*VIOLATION_COLUMNS))


def write_gate(spark: SparkSession, root: str, devices: DataFrame) -> None:
    """Write the gate over all listed sections, under the last batch that it covers."""
    last = read_batches(spark, f"{root}/versions", VERSIONS).agg(F.max("batch")).first()[0]
    report = validation_report(I.listed_sections(devices), read_violations_table(spark, root, devices))
    write_batch(fleet_gate(report), f"{root}/gate", -1 if last is None else last)


def read_gate(spark: SparkSession, root: str) -> DataFrame:
    """The gate of the last batch."""
    return spark.read.parquet(f"{root}/gate").orderBy(F.desc("batch")).limit(1).drop("batch")


def stream_validate_documents(spark: SparkSession, base_dir: str, root: str | None = None,
                              source_path: str | None = None,
                              files_per_batch: int = FILES_PER_BATCH) -> DataFrame:
    """Keep the violations (and the fleet gate) of the current documents as files land."""
    root = root or run_folder(spark, "validation-stream")
    devices = read_table(spark, base_dir, "devices").select("host", "conf_sections")
    source = stream_source(spark, source_path or f"{base_dir.rstrip('/')}/intent_files.parquet", files_per_batch)
    run_stream(spark, source, root, {"versions": VERSIONS, "violations": VIOLATIONS},
               lambda batch, batch_id: append_violations(batch, root, batch_id))
    write_gate(spark, root, devices)
    return read_violations_table(spark, root, devices)


# ---- configuration snapshots ----------------------------------------------------

def append_snapshots(batch: DataFrame, root: str, batch_id: int) -> None:
    """Store the files of a batch by network and snapshot."""
    files = cfg.store_config_snapshots(batch, current_only=False)
    write_batch(cfg.by_folder(files, *cfg.SNAPSHOT_KEY), f"{root}/snapshots", batch_id, tuple(cfg.SNAPSHOT_KEY))


def read_snapshots_table(spark: SparkSession, root: str) -> DataFrame:
    """The files of the current upload of every snapshot."""
    files = cfg.current_config_files(read_batches(spark, f"{root}/snapshots", SNAPSHOTS))
    return files.dropDuplicates(["upload_id", "path"]).select(*SNAPSHOT_COLUMNS)


def stream_config_uploads(spark: SparkSession, base_dir: str, root: str | None = None,
                          source_path: str | None = None, files_per_batch: int = FILES_PER_BATCH) -> DataFrame:
    """Store configuration uploads as they arrive; return the stored snapshot table."""
    root = root or run_folder(spark, "snapshots-stream")
    source = stream_source(spark, source_path or f"{base_dir.rstrip('/')}/device_configs.parquet", files_per_batch)
    run_stream(spark, source, root, {"snapshots": SNAPSHOTS},
               lambda batch, batch_id: append_snapshots(batch, root, batch_id), tuple(cfg.SNAPSHOT_KEY))
    return read_snapshots_table(spark, root)


def append_findings(batch: DataFrame, root: str, batch_id: int) -> None:
    """Audit the files of a batch against the default policy and note their uploads."""
    iface_type, supernet = audit.DEFAULT_POLICY
    interfaces = audit.extract_config_interfaces(batch, current_only=False)
    found = audit.design_violations(interfaces, supernet, iface_type)
    write_batch(found.select("upload_id", *FINDING_COLUMNS), f"{root}/findings", batch_id)
    write_batch(batch.select("network", "snapshot", "upload_id", "uploaded_at").distinct(),
                f"{root}/uploads", batch_id)


def read_findings_table(spark: SparkSession, root: str) -> DataFrame:
    """Findings of the current upload of every snapshot."""
    current = cfg.current_uploads(read_batches(spark, f"{root}/uploads", UPLOADS)).select("upload_id")
    return (read_batches(spark, f"{root}/findings", FINDINGS).join(current, "upload_id", "left_semi")
            .dropDuplicates(["upload_id", "path", "interface"]).select(*FINDING_COLUMNS))


def stream_design_violations(spark: SparkSession, base_dir: str, root: str | None = None,
                             source_path: str | None = None, files_per_batch: int = FILES_PER_BATCH) -> DataFrame:
    """Keep default-policy findings per snapshot current as uploads arrive."""
    root = root or run_folder(spark, "findings-stream")
    source = stream_source(spark, source_path or f"{base_dir.rstrip('/')}/device_configs.parquet", files_per_batch)
    run_stream(spark, source, root, {"findings": FINDINGS, "uploads": UPLOADS},
               lambda batch, batch_id: append_findings(batch, root, batch_id))
    return read_findings_table(spark, root)


# ---- change feed ---------------------------------------------------------------------

def change_feed(intent_files: DataFrame, known: DataFrame | None = None) -> DataFrame:
    """Versions that became current when they landed, with the version they replaced.

    A version applies when it is newer than every version of its path that
    landed before it. ``known`` (path, v) holds versions that landed before all of
    ``intent_files``. Instead of one window over a whole path (a hot path would
    land in one task), arrivals are cut into hourly chunks: the newest version
    before each chunk comes from a small per-chunk maximum, and only the rows of
    one chunk are ordered together.
    """
    rows = I.section_files(intent_files).dropDuplicates()
    arrival = [F.col("landed_at"), F.col("modified_at"), F.col("text").isNotNull(), F.col("text")]
    rows = rows.withColumn("chunk", F.date_trunc("hour", "landed_at")).withColumn("v", I.version_order().cast(VERSION))
    chunk_max = rows.select("path", "chunk", "v")
    if known is not None:  # a chunk of their own, which sorts before all others
        chunk_max = chunk_max.unionByName(known.select("path", F.lit(None).cast("timestamp").alias("chunk"), "v"))
    chunk_max = chunk_max.groupBy("path", "chunk").agg(F.max("v").alias("cmax"))
    before = Window.partitionBy("path").orderBy("chunk").rowsBetween(Window.unboundedPreceding, -1)
    prior = chunk_max.select("path", "chunk", F.max("cmax").over(before).alias("prior"))
    within = Window.partitionBy("path", "chunk").orderBy(*arrival).rowsBetween(Window.unboundedPreceding, -1)
    ranked = rows.withColumn("inner", F.max("v").over(within)).join(prior, ["path", "chunk"])
    return (ranked.withColumn("prev", F.greatest("prior", "inner"))
            .filter(F.col("prev").isNull() | (F.col("v") > F.col("prev")))
            .select("host", "section", "path", "modified_at", "landed_at",
                    F.col("prev.modified_at").alias("replaced_modified_at")))


def document_change_feed(spark: SparkSession, base_dir: str) -> DataFrame:
    """The change log of intent documents over the whole listing."""
    return change_feed(read_table(spark, base_dir, "intent_files"))


def append_changes(spark: SparkSession, batch: DataFrame, root: str, batch_id: int) -> None:
    """Append the versions of one batch that became current.

    They are compared with the newest version per path of each earlier batch only, so a
    replay does not meet the versions that the same batch stored before a stop.
    """
    known = read_batches(spark, f"{root}/latest", LATEST).filter(F.col("batch") < batch_id)
    write_batch(change_feed(batch, known), f"{root}/changes", batch_id)
    newest = I.section_files(batch).groupBy("path").agg(F.max(I.version_order().cast(VERSION)).alias("v"))
    write_batch(newest, f"{root}/latest", batch_id)


def stream_document_change_feed(spark: SparkSession, base_dir: str, root: str | None = None,
                                source_path: str | None = None,
                                files_per_batch: int = FILES_PER_BATCH) -> DataFrame:
    """Append the change log as intent files stream in (files in landing order); return the change table."""
    root = root or run_folder(spark, "change-feed-stream")
    source = stream_source(spark, source_path or f"{base_dir.rstrip('/')}/intent_files.parquet", files_per_batch)
    run_stream(spark, source, root, {"changes": CHANGES, "latest": LATEST},
               lambda batch, batch_id: append_changes(spark, batch, root, batch_id))
    return read_batches(spark, f"{root}/changes", CHANGES).drop("batch")

"""Landed intent files: section documents, current versions and decoding.

``intent_files`` lists every version of every file that landed in the intent
folder. A section document's path is ``yml/H/H_S.yml``; its current version is
the one with the greatest ``modified_at`` (ties: greater ``landed_at``, then
greater text, null lowest), however late it landed.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from netweave.functions.yamldoc import decode_yaml
from netweave.operators.rules import SECTIONS
from netweave.sources.tables import stored_bytes

SECTION_PATH = r"^yml/([^/]+)/\1_(interfaces|ospf|keychains)\.yml\z"
DEVICE_PATH = r"^yml/([^/]+)/\1\.yml\z"
YAML_FILE_PATH = r"^yml/[^/]+/[^/]+\.yml\z"


def version_order() -> Column:
    """Sort key of versions of one path: newest modification wins."""
    return F.struct(F.col("modified_at"), F.col("landed_at"), F.col("text").isNotNull(), F.col("text"))


def section_files(intent_files: DataFrame) -> DataFrame:
    """Rows whose path is a section document, with host and section from the path."""
    host = F.regexp_extract("path", SECTION_PATH, 1)
    section = F.regexp_extract("path", SECTION_PATH, 2)
    return (intent_files.filter(F.col("path").rlike(SECTION_PATH))
            .select(host.alias("host"), section.alias("section"), "path", "modified_at", "landed_at", "text"))


def latest_by(df: DataFrame, keys: list[str], cols: list[str]) -> DataFrame:
    """Newest version per key with ``max_by``: partial aggregation keeps one row
    per key and task, so a hot path (a host whose files are rewritten all the
    time) costs one row per task in the shuffle, not one per version."""
    best = F.max_by(F.struct(*cols), version_order()).alias("best")
    return df.groupBy(*keys).agg(best).select(*keys, *[F.col(f"best.{c}").alias(c) for c in cols])


def read_section_documents(intent_files: DataFrame) -> DataFrame:
    """Current document per (host, section): host, section, path, modified_at, landed_at, text."""
    return latest_by(section_files(intent_files), ["host", "section"],
                     ["path", "modified_at", "landed_at", "text"])


def current_files(intent_files: DataFrame, path_pattern: str = YAML_FILE_PATH) -> DataFrame:
    """Current version of every path matching the pattern."""
    return latest_by(intent_files.filter(F.col("path").rlike(path_pattern)), ["path"],
                     ["modified_at", "landed_at", "text"])


def device_documents(intent_files: DataFrame) -> DataFrame:
    """Current whole-device documents ``yml/H/H.yml``: host, path, modified_at, text."""
    docs = current_files(intent_files, DEVICE_PATH)
    return docs.select(F.regexp_extract("path", DEVICE_PATH, 1).alias("host"), "path", "modified_at",
                       "landed_at", "text")


#: Stored input for one decoding task.
TASK_BYTES = 16 << 20


def spread(df: DataFrame, *cols: str) -> DataFrame:
    """Hash-partition rows over many tasks before per-row heavy work.

    Current documents come out of a small aggregation that AQE may coalesce into
    a handful of partitions; the YAML decode and validation that follow are CPU
    work per document. So there are as many tasks as the session's shuffles have, and
    more where the stored input is larger than ``TASK_BYTES`` for each.
    """
    tasks = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return df.repartition(max(tasks, stored_bytes(df) // TASK_BYTES), *cols)


def decode_documents(docs: DataFrame, text_col: str = "text", spread_by: list[str] | None = None) -> DataFrame:
    """Add ``status`` (ok, unreadable, empty, invalid, not_mapping) and ``nodes``, the document's values.

    With ``spread_by`` the documents are first spread over the cluster by those
    columns, so decoding and validation run in parallel however few partitions
    the input had.
    """
    if spread_by:
        docs = spread(docs, *spread_by)
    return docs.withColumn("_decoded", decode_yaml(F.col(text_col))).select(*docs.columns, "_decoded.*")


def document_parse_errors(docs: DataFrame) -> DataFrame:
    """Documents that do not decode to a mapping, with the reason (no text)."""
    return (decode_documents(docs, spread_by=["host", "section"]).filter(F.col("status") != "ok")
            .select("host", "section", "path", F.col("status").alias("reason")))


def listed_sections(devices: DataFrame) -> DataFrame:
    """(host, section) for each distinct exact section name a host lists."""
    known = F.filter(F.coalesce(F.col("conf_sections"), F.array().cast("array<string>")),
                     lambda s: s.isin(*SECTIONS))
    return devices.select("host", F.explode(F.array_distinct(known)).alias("section"))


def attach_documents(devices: DataFrame, documents: DataFrame) -> DataFrame:
    """Every listed (host, section) with its current document, kept when missing."""
    docs = documents.select("host", "section", "path", "modified_at", "text", F.lit(True).alias("_has"))
    return (listed_sections(devices).join(docs, ["host", "section"], "left")
            .select("host", "section", "path", "modified_at", "text",
                    F.coalesce(F.col("_has"), F.lit(False)).alias("has_document")))


# DuckDB statement of ``read_section_documents`` over an ``intent_files`` view.
READ_SECTION_DOCUMENTS_SQL = r"""
WITH s AS (
    SELECT regexp_extract(path, '^yml/([^/]+)/([^/]+)_(interfaces|ospf|keychains)\.yml$', 1) AS host,
           regexp_extract(path, '^yml/([^/]+)/([^/]+)_(interfaces|ospf|keychains)\.yml$', 2) AS host2,
           regexp_extract(path, '^yml/([^/]+)/([^/]+)_(interfaces|ospf|keychains)\.yml$', 3) AS section,
           path, modified_at, landed_at, text
    FROM intent_files
    WHERE regexp_matches(path, '^yml/([^/]+)/([^/]+)_(interfaces|ospf|keychains)\.yml$')
)
SELECT host, section, path, modified_at, landed_at, text
FROM (
    SELECT *, row_number() OVER (PARTITION BY host, section
                                 ORDER BY modified_at DESC, landed_at DESC, text DESC NULLS LAST) AS rn
    FROM s WHERE host = host2
)
WHERE rn = 1
"""

# DuckDB statement of ``attach_documents`` over devices and intent_files views.
ATTACH_DOCUMENTS_SQL = f"""
WITH docs AS ({READ_SECTION_DOCUMENTS_SQL}),
pairs AS (
    SELECT DISTINCT host, section
    FROM (SELECT host, unnest(conf_sections) AS section FROM devices)
    WHERE section IN ('interfaces', 'ospf', 'keychains')
)
SELECT p.host, p.section, d.path, d.modified_at, d.text, d.host IS NOT NULL AS has_document
FROM pairs p LEFT JOIN docs d ON d.host = p.host AND d.section = p.section
"""

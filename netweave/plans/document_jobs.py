"""Jobs over intent documents: reading, decoding and validation.

The checked documents are the inventory's (host, section) pairs joined to the
current version of each section document. Validation reads each document once:
one Arrow-batched YAML decode, then one lookup per value in the JVM.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from netweave.operators import validate as V
from netweave.operators.rules import DEFAULT_RULES, SECTIONS, RuleBook
from netweave.sources import intent as I
from netweave.sources.tables import read_table

VIOLATION_COLUMNS = ["host", "section", "path", "rule", "message"]


def _intent(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, "intent_files")


def _devices(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, "devices").select("host", "conf_sections")


def read_section_documents(spark: SparkSession, base_dir: str) -> DataFrame:
    """Current document of each (host, section) found in the intent folder."""
    return I.read_section_documents(_intent(spark, base_dir))


def document_parse_errors(spark: SparkSession, base_dir: str) -> DataFrame:
    """Current section documents that do not decode to a YAML mapping."""
    return I.document_parse_errors(read_section_documents(spark, base_dir))


def attach_documents(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each listed (host, section) with its current document, if any."""
    return I.attach_documents(_devices(spark, base_dir), read_section_documents(spark, base_dir))


def checked_documents(spark: SparkSession, base_dir: str, section: str = "all") -> DataFrame:
    """Attached pairs of one section (or all), decoded: adds status and nodes."""
    if section != "all" and section not in SECTIONS:
        raise ValueError(f"unknown section {section!r}; expected one of {SECTIONS} or 'all'")
    pairs = attach_documents(spark, base_dir)
    if section != "all":
        pairs = pairs.filter(F.col("section") == section)
    return I.decode_documents(pairs, spread_by=["host", "section"])


def document_error(has_document: Column, status: Column) -> Column:
    """The document-level error of a checked pair, if any: missing or undecodable."""
    def one(rule: str, message: Column) -> Column:
        return F.array(F.struct(F.lit("").alias("path"), F.lit(rule).alias("rule"), message.alias("message"),
                                F.lit(None).cast("string").alias("check")))
    return (F.when(~has_document, one("missing_document", F.lit("document not found")))
            .when(status != "ok", one("parse_error", F.concat(F.lit("document cannot be decoded: "), status))))


def violations_of(checked: DataFrame, book: RuleBook = DEFAULT_RULES) -> DataFrame:
    """All violations of checked pairs: rule rows plus missing and undecodable documents.

    Columns: host, section, path, rule, message, check.
    """
    return V.document_violations(checked, ["host", "section"], book=book,
                                 document_errors=document_error(F.col("has_document"), F.col("status")))


def validate_documents(spark: SparkSession, base_dir: str, section: str = "all") -> DataFrame:
    """Every violation of every checked document, across the three sections."""
    return violations_of(checked_documents(spark, base_dir, section)).select(*VIOLATION_COLUMNS)


def _rule_rows(spark: SparkSession, base_dir: str) -> DataFrame:
    """Violations of decoded documents. Those of whole documents have no type, bound, length or key rule."""
    return violations_of(checked_documents(spark, base_dir))


def type_violations(spark: SparkSession, base_dir: str) -> DataFrame:
    return _rule_rows(spark, base_dir).filter(F.col("rule") == "type").select(*VIOLATION_COLUMNS)


def _typed_check(spark: SparkSession, base_dir: str, check: str) -> DataFrame:
    rows = _rule_rows(spark, base_dir)
    return rows.filter((F.col("rule") == "type") & (F.col("check") == check)).select(*VIOLATION_COLUMNS)


def invalid_ip_values(spark: SparkSession, base_dir: str) -> DataFrame:
    return _typed_check(spark, base_dir, "ipv4addr")


def invalid_netmask_values(spark: SparkSession, base_dir: str) -> DataFrame:
    return _typed_check(spark, base_dir, "netmask")


def ospf_net_type_violations(spark: SparkSession, base_dir: str) -> DataFrame:
    return _typed_check(spark, base_dir, "ospf_net_type")


def crypto_algorithm_violations(spark: SparkSession, base_dir: str) -> DataFrame:
    return _typed_check(spark, base_dir, "crypto_algorithm")


def _by_rules(spark: SparkSession, base_dir: str, rules: list[str]) -> DataFrame:
    return _rule_rows(spark, base_dir).filter(F.col("rule").isin(rules)).select(*VIOLATION_COLUMNS)


def missing_required_fields(spark: SparkSession, base_dir: str) -> DataFrame:
    return _by_rules(spark, base_dir, ["required"])


def unknown_fields(spark: SparkSession, base_dir: str) -> DataFrame:
    return _by_rules(spark, base_dir, ["unknown"])


def null_value_violations(spark: SparkSession, base_dir: str) -> DataFrame:
    return _by_rules(spark, base_dir, ["nullable"])


def bound_violations(spark: SparkSession, base_dir: str) -> DataFrame:
    return _by_rules(spark, base_dir, ["min", "max"])


def length_violations(spark: SparkSession, base_dir: str) -> DataFrame:
    return _by_rules(spark, base_dir, ["minlength", "maxlength"])


def validate_whole_device_documents(spark: SparkSession, base_dir: str) -> DataFrame:
    """Violations of ``yml/H/H.yml`` documents holding all sections, for inventory hosts."""
    hosts = read_table(spark, base_dir, "devices").select("host")
    docs = I.decode_documents(I.device_documents(_intent(spark, base_dir)).join(hosts, "host", "left_semi"),
                              spread_by=["host"])
    rules = V.document_violations(docs, ["host"], root_keys=V.all_sections_root(),
                                  document_errors=document_error(F.lit(True), F.col("status")))
    return rules.select("host", "path", "rule", "message")

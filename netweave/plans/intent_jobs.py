"""Jobs over typed intent: flattening, rendering, round trip and drift checks.

Validity and typed content come from one pass: validation keeps each document's
JSON, and one ``groupBy(host)`` assembles the host's sections with their violation
counts, so each document is decoded once.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from netweave.functions.address import is_ipv4_text, ipv4_to_long, is_private_long
from netweave.functions.yamldoc import document_json
from netweave.operators import intent as IN
from netweave.operators import validate as V
from netweave.operators.audit import config_files_with_node
from netweave.operators.extract import extract_interfaces, interface_text
from netweave.plans import document_jobs as D
from netweave.session import run_folder
from netweave.sources import configs as cfg
from netweave.sources import inventory as inv
from netweave.sources.tables import read_table


def host_documents(checked: DataFrame) -> DataFrame:
    """Per host, for each section: whether it is listed, its document (JSON) and its violation count.

    One decode and one validation pass feed a single ``groupBy(host)``. Partial
    aggregation leaves one row per document, so the shuffle carries each document once.
    """
    values = V.evaluate(checked, ["host", "section"],
                        document_errors=D.document_error(F.col("has_document"), F.col("status")))
    aggs = []
    for s in IN.SECTION_TYPES:
        in_s = F.col("section") == s
        aggs += [
            F.max(in_s).alias(f"{s}_listed"),
            # collect_list (at most one document per section) aggregates by hash, without sorting documents.
            F.get(F.collect_list(F.when(in_s, F.col("json"))), 0).alias(f"{s}_doc"),
            F.coalesce(F.sum(F.when(in_s, F.size("viol"))), F.lit(0)).alias(f"{s}_bad"),
        ]
    return values.groupBy("host").agg(*aggs)


def typed_columns() -> list:
    """The typed content of each section that is valid, over ``host_documents``."""
    cols = []
    for s, t in IN.SECTION_TYPES.items():
        valid = F.col(f"{s}_listed") & (F.col(f"{s}_bad") == 0) & F.col(f"{s}_doc").isNotNull()
        cols.append(F.when(valid, F.try_variant_get(F.try_parse_json(f"{s}_doc"), f"$.{s}", t)).alias(s))
    return cols


def _has_valid():
    cond = F.lit(False)
    for s in IN.SECTION_TYPES:
        cond = cond | F.coalesce(F.col(f"{s}_listed") & (F.col(f"{s}_bad") == 0) & F.col(f"{s}_doc").isNotNull(),
                                 F.lit(False))
    return cond


def typed_intent(spark: SparkSession, base_dir: str) -> DataFrame:
    """One row per host with a valid document: typed interfaces, ospf and keychains."""
    hosts = host_documents(D.checked_documents(spark, base_dir))
    return hosts.filter(_has_valid()).select("host", *typed_columns())


def intent_interfaces(spark: SparkSession, base_dir: str) -> DataFrame:
    return IN.intent_interfaces(typed_intent(spark, base_dir))


def intent_ospf_networks(spark: SparkSession, base_dir: str) -> DataFrame:
    return IN.intent_ospf_networks(typed_intent(spark, base_dir))


def intent_passive_exceptions(spark: SparkSession, base_dir: str) -> DataFrame:
    return IN.intent_passive_exceptions(typed_intent(spark, base_dir))


def intent_keychain_keys(spark: SparkSession, base_dir: str) -> DataFrame:
    return IN.intent_keychain_keys(typed_intent(spark, base_dir))


def render_interfaces(spark: SparkSession, base_dir: str) -> DataFrame:
    return IN.render_interfaces(typed_intent(spark, base_dir))


def render_ospf(spark: SparkSession, base_dir: str) -> DataFrame:
    return IN.render_ospf(typed_intent(spark, base_dir))


def render_keychains(spark: SparkSession, base_dir: str) -> DataFrame:
    return IN.render_keychains(typed_intent(spark, base_dir))


def render_fleet_configs(spark: SparkSession, base_dir: str, preamble: Sequence[str] = (),
                         keep: Sequence[str] = ()) -> DataFrame:
    """Whole configurations of hosts that list interfaces and whose sections all validate.

    ``keep`` names sections whose typed content is returned as well.
    """
    hosts = host_documents(D.checked_documents(spark, base_dir))
    all_valid = F.lit(True)
    for s in IN.SECTION_TYPES:
        all_valid = all_valid & (F.col(f"{s}_bad") == 0)
    eligible = hosts.filter(F.coalesce(F.col("interfaces_listed"), F.lit(False)) & all_valid)
    intent = eligible.select("host", *typed_columns())
    devices = read_table(spark, base_dir, "devices")
    domains = (inv.resolve_host_attributes(devices.select("host", "groups", "attrs"),
                                           read_table(spark, base_dir, "group_attrs"),
                                           read_table(spark, base_dir, "default_attrs"))
               .filter(F.col("key") == "domain").select("host", F.col("value").alias("domain")))
    return IN.render_device(intent.join(domains, "host", "left"), F.col("domain"), list(preamble), keep)


def render_round_trip_mismatches(spark: SparkSession, base_dir: str) -> DataFrame:
    """Interface facts that differ between intent and the extraction of its rendering."""
    rendered = render_fleet_configs(spark, base_dir, keep=["interfaces"]).withColumn("text", interface_text(F.col("text")))
    # Stored, as both sides of the comparison read it: the documents are decoded and validated once.
    folder = run_folder(spark, "rendered-interfaces")
    rendered.write.parquet(folder)
    rendered = spark.read.schema(rendered.schema).parquet(folder)
    extracted = extract_interfaces(rendered, ["host"])
    return IN.fact_differences(IN.intent_facts(IN.intent_interfaces(rendered)), IN.extracted_facts(extracted, ["host"]),
                               ["host"], "extracted_value")


def latest_running_files(spark: SparkSession, base_dir: str) -> DataFrame:
    """(host, network, snapshot, upload_id, path) of each host's latest running configuration.

    Of the current snapshots' files whose node is the lower-cased host: the latest upload's.
    """
    configs = read_table(spark, base_dir, "device_configs")
    files = config_files_with_node(configs, current_only=True).drop("text").join(
        cfg.current_uploads(configs).select("upload_id", "uploaded_at"), "upload_id")
    latest = (files.groupBy("node")
              .agg(F.max_by(F.struct("network", "snapshot", "upload_id", "path"),
                            F.struct("uploaded_at", "upload_id", "path")).alias("f"))
              .select("node", "f.*"))
    hosts = read_table(spark, base_dir, "devices").select("host", F.lower("host").alias("node"))
    return hosts.join(latest, "node").drop("node")


def running_texts(spark: SparkSession, base_dir: str, latest: DataFrame) -> DataFrame:
    """``latest_running_files`` with their text; a file that is listed twice comes once."""
    texts = read_table(spark, base_dir, "device_configs").select("upload_id", "path", "text")
    return latest.join(texts, ["upload_id", "path"]).dropDuplicates(["host"])


def running_interfaces(texts: DataFrame) -> DataFrame:
    """Extracted interfaces of ``running_texts``, by host."""
    return extract_interfaces(texts, ["host", "network", "snapshot"])


def interface_drift(interfaces: DataFrame, running: DataFrame, latest: DataFrame) -> DataFrame:
    """Differences between intended interfaces and those running, for hosts that have both a file and intent."""
    intent = IN.intent_facts(interfaces).join(latest.select("host", "network", "snapshot"), "host")
    diffs = IN.fact_differences(
        intent.select("host", "interface", "intent", F.struct("network", "snapshot").alias("file")),
        IN.extracted_facts(running, ["host"]).join(latest.select(
            "host", F.struct("network", "snapshot").alias("other_file")), "host"), ["host"], "running_value",
        more=[F.coalesce("file", "other_file").alias("file"), F.max(F.col("intent").isNotNull()).over(
            Window.partitionBy("host")).alias("has_intent")])
    return diffs.where("has_intent").select(
        "host", "interface", "field", "intent_value", "running_value", "file.network", "file.snapshot")


def intent_snapshot_drift(spark: SparkSession, base_dir: str) -> DataFrame:
    """Differences between each host's intended interfaces and its latest running configuration."""
    latest = latest_running_files(spark, base_dir)
    running = running_interfaces(running_texts(spark, base_dir, latest))
    return interface_drift(intent_interfaces(spark, base_dir), running, latest)


def dangling_key_chain_refs(spark: SparkSession, base_dir: str) -> DataFrame:
    """Interfaces whose OSPF key chain is not defined on the same host."""
    return IN.dangling_key_chains(typed_intent(spark, base_dir))


def ospf_area_conflicts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Interfaces whose OSPF area differs from the network statement's area for the same address."""
    return IN.area_conflicts(typed_intent(spark, base_dir))


def private_intent_addresses(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each strict IPv4 interface address of checked interfaces documents, private or not."""
    doc = F.try_parse_json(document_json(F.col("nodes")))
    elems = D.checked_documents(spark, base_dir, "interfaces").select(
        "host", F.posexplode(F.try_variant_get(doc, "$.interfaces", "array<variant>")).alias("i", "e"))
    ipv4 = F.when(F.schema_of_variant(F.try_variant_get("e", "$.ipv4", "variant")) == "STRING",
                  F.try_variant_get("e", "$.ipv4", "string"))
    name = F.when(F.schema_of_variant(F.try_variant_get("e", "$.name", "variant")) == "STRING",
                  F.try_variant_get("e", "$.name", "string"))
    return (elems.filter(F.schema_of_variant("e").startswith("OBJECT"))
            .select("host", F.concat(F.lit("interfaces["), F.col("i").cast("string"), F.lit("].ipv4")).alias("path"),
                    name.alias("name"), ipv4.alias("ipv4"))
            .filter(is_ipv4_text(F.col("ipv4")))
            .withColumn("is_private", is_private_long(ipv4_to_long(F.col("ipv4")))))

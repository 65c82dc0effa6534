"""Jobs over the whole fleet: compliance, deployment, coverage, and networks over time."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from netweave.operators import audit, deployment, history, intent as IN, network
from netweave.operators import validate as V
from netweave.operators.extract import extract_interfaces
from netweave.operators.rules import DEFAULT_RULES, RuleBook
from netweave.plans import document_jobs as D
from netweave.plans import intent_jobs as I
from netweave.session import run_folder
from netweave.sources import configs as cfg
from netweave.sources import intent as docs
from netweave.sources.tables import read_table


# ---- one host, all checks ---------------------------------------------------------------

def fleet_compliance_run(spark: SparkSession, base_dir: str, output: str) -> None:
    """Judge every inventory host and write ``report``, one row per host, to ``output``.

    The documents are decoded and validated once: their typed content, without key strings,
    and their violation counts are stored in ``intent``; the latest running configurations are
    extracted once into ``running``. All checks read these two tables.
    """
    def stored(frame: DataFrame, name: str) -> DataFrame:
        frame.write.mode("overwrite").parquet(f"{output}/{name}")
        return spark.read.schema(frame.schema).parquet(f"{output}/{name}")

    hosts = I.host_documents(D.checked_documents(spark, base_dir))
    chains = F.transform("keychains", lambda c: F.struct(c["chainname"].alias("chainname")))
    typed = stored(hosts.select(
        "host", sum(F.coalesce(F.col(f"{s}_listed"), F.lit(False)).cast("bigint") for s in IN.SECTION_TYPES).alias("n_sections"),
        sum(F.col(f"{s}_bad") for s in IN.SECTION_TYPES).cast("bigint").alias("n_violations"), *I.typed_columns())
        .withColumn("keychains", chains), "intent")
    latest = stored(I.latest_running_files(spark, base_dir), "latest")
    running = stored(I.running_interfaces(I.running_texts(spark, base_dir, latest)), "running")

    iface_type, supernet = audit.DEFAULT_POLICY
    counts = {
        "n_reference_errors": IN.dangling_key_chains(typed).select("host").unionByName(IN.area_conflicts(typed).select("host")),
        "n_drift": I.interface_drift(IN.intent_interfaces(typed), running, latest).select("host"),
        "n_design_violations": audit.design_violations(running, supernet, iface_type).select("host"),
    }
    events = None
    for name, rows in counts.items():
        rows = rows.select("host", F.lit(name).alias("what"))
        events = rows if events is None else events.unionByName(rows)
    found = events.groupBy("host").agg(*(F.count_if(F.col("what") == name).alias(name) for name in counts))
    report = (read_table(spark, base_dir, "devices").select("host")
              .join(typed.select("host", "n_sections", "n_violations"), "host", "left")
              .join(latest.select("host", F.lit(True).alias("has_running")), "host", "left").join(found, "host", "left"))
    report = report.select("host", *(F.coalesce(c, F.lit(False) if c == "has_running" else F.lit(0).cast("bigint")).alias(c)
                                     for c in ("n_sections", "n_violations", "n_reference_errors", "has_running", "n_drift",
                                               "n_design_violations")))
    clean = F.col("has_running")
    for name in ("n_violations", *counts):
        clean = clean & (F.col(name) == 0)
    report.withColumn("compliant", clean).write.mode("overwrite").parquet(f"{output}/report")


def written_fleet_compliance(spark: SparkSession, base_dir: str) -> DataFrame:
    """Judge the fleet into a new folder of the session's shared storage and return the report."""
    output = run_folder(spark, "fleet-compliance")
    fleet_compliance_run(spark, base_dir, output)
    return spark.read.parquet(f"{output}/report")


def intent_running_coverage(spark: SparkSession, base_dir: str) -> DataFrame:
    """Hosts with documents for listed sections but without a file in any current snapshot."""
    with_document = D.attach_documents(spark, base_dir).where("has_document")
    nodes = cfg.read_device_configs(cfg.current_config_files(read_table(spark, base_dir, "device_configs")))
    return (with_document.groupBy("host").agg(F.array_sort(F.collect_set("section")).alias("sections"))
            .withColumn("node", F.lower("host")).join(nodes.select("node"), "node", "left_anti").select("host", "sections"))


# ---- deployment -------------------------------------------------------------------------

def deployment_diff(spark: SparkSession, base_dir: str) -> DataFrame:
    """Lines that deploying each generated configuration would add to or remove from the running one."""
    running = I.running_texts(spark, base_dir, I.latest_running_files(spark, base_dir))
    generated = I.render_fleet_configs(spark, base_dir)
    # One grouping pairs both texts of a host; hosts with only one of them leave.
    both = (generated.select("host", F.col("text").alias("new"), F.lit(None).cast("string").alias("old"))
            .unionByName(running.select("host", F.lit(None).cast("string").alias("new"), F.col("text").alias("old")))
            .groupBy("host").agg(F.max("new").alias("new"), F.max("old").alias("old"))
            .where("new is not null and old is not null"))
    texts = both.select("host", F.explode(F.array(
        F.struct(F.lit("add").alias("side"), F.col("new").alias("text")),
        F.struct(F.lit("remove").alias("side"), F.col("old").alias("text")))).alias("t")).select("host", "t.*")
    return deployment.one_sided_lines(deployment.block_lines(texts, ["host", "side"]), ["host"])


def written_deployment_diff(spark: SparkSession, base_dir: str) -> DataFrame:
    """Write the change list to a new folder of the session's shared storage and return it."""
    output = run_folder(spark, "deployment-diff")
    deployment_diff(spark, base_dir).write.parquet(output)
    return spark.read.parquet(output)


# ---- history of the documents --------------------------------------------------------------

VERSION = ["host", "section", "modified_at"]


def version_values(spark: SparkSession, base_dir: str, book: RuleBook = DEFAULT_RULES, section: str | None = None) -> DataFrame:
    """Every value of every version of the listed documents (of one section, if named) with its violations."""
    listed = docs.listed_sections(read_table(spark, base_dir, "devices").select("host", "conf_sections"))
    if section:
        listed = listed.where(F.col("section") == section)
    versions = docs.latest_by(docs.section_files(read_table(spark, base_dir, "intent_files")), VERSION, ["text"])
    decoded = docs.decode_documents(versions.join(listed, ["host", "section"], "left_semi"), spread_by=VERSION)
    return V.evaluate(decoded, VERSION, book=book, document_errors=D.document_error(F.lit(True), F.col("status")))


def validated_versions(spark: SparkSession, base_dir: str, book: RuleBook = DEFAULT_RULES) -> DataFrame:
    """(host, section, modified_at, rules) for every version of every listed document; valid ones have no rules."""
    names = F.when(F.size("viol") > 0, F.transform("viol", lambda v: v["rule"]))
    return version_values(spark, base_dir, book).groupBy(*VERSION).agg(
        F.array_sort(F.array_distinct(F.flatten(F.collect_set(names)))).alias("rules"))


def invalid_periods(versions: DataFrame) -> DataFrame:
    """One row per unbroken run of invalid versions of a document, known by the valid version that ends it."""
    key = ["host", "section"]
    return (history.with_next(versions, key, "modified_at", F.size("rules") == 0, "ended_at").where(F.size("rules") > 0)
            .groupBy(*key, "ended_at")
            .agg(F.min("modified_at").alias("started_at"), F.count(F.lit(1)).alias("n_versions"),
                 F.array_sort(F.array_distinct(F.flatten(F.collect_set("rules")))).alias("rules"))
            .select(*key, "started_at", "ended_at", "n_versions", "rules"))


def document_invalid_periods(spark: SparkSession, base_dir: str) -> DataFrame:
    """From when to when each document was invalid, and by which rules."""
    versions = validated_versions(spark, base_dir)
    folder = run_folder(spark, "document-versions")
    versions.write.parquet(folder)  # read twice below; holds rule names only
    return invalid_periods(spark.read.schema(versions.schema).parquet(folder).select(*VERSION, "rules"))


def intent_rollout_times(spark: SparkSession, base_dir: str) -> DataFrame:
    """When each change of the intended interfaces was first seen running, if it was before the next change.

    All uploads count, also replaced ones. Documents are decoded once and configurations
    extracted once; both results are stored, as the steps read them several times.
    """
    folder = run_folder(spark, "rollout-times")

    def stored(frame: DataFrame, name: str) -> DataFrame:
        frame.write.parquet(f"{folder}/{name}")
        return spark.read.schema(frame.schema).parquet(f"{folder}/{name}")

    document = F.get(F.collect_list("json"), 0)
    interfaces = F.try_variant_get(F.try_parse_json("json"), "$.interfaces", IN.SECTION_TYPES["interfaces"])
    versions = stored(version_values(spark, base_dir, section="interfaces").groupBy("host", F.col("modified_at").alias("at"))
                      .agg(document.alias("json"), F.sum(F.size("viol")).alias("n_violations")).where("n_violations = 0")
                      .select("host", "at", interfaces.alias("interfaces")), "versions")
    keys = ["host", "at"]
    changes = stored(history.with_superseded(history.interface_changes(
        versions.select(*keys), IN.intent_facts(IN.intent_interfaces(versions, keys), keys))), "changes")

    configs = read_table(spark, base_dir, "device_configs")
    hosts = changes.select("host", F.lower("host").alias("node")).distinct()
    named = audit.config_files_with_node(configs, current_only=False)
    # Of several files with one node in an upload, the one with the greatest path speaks for it.
    chosen = stored(named.groupBy("upload_id", "node").agg(F.max("path").alias("path")).join(hosts, "node"), "files")
    uploads = configs.groupBy("upload_id").agg(F.min("uploaded_at").alias("at"))
    texts = configs.select("upload_id", "path", "text").join(chosen.select("upload_id", "path", "host"), ["upload_id", "path"])
    running = stored(IN.extracted_facts(extract_interfaces(texts, ["host", "upload_id"]), ["host", "upload_id"]), "running")
    seen = history.running_states(changes, chosen.join(uploads, "upload_id").select("host", "upload_id", "at"), running)
    return history.with_deployed(changes, stored(seen, "seen"))


# ---- trying out rules ------------------------------------------------------------------------

def rule_change_trial(spark: SparkSession, base_dir: str, current: RuleBook, trial: RuleBook) -> DataFrame:
    """Violations that only one of two rule books finds in the current documents.

    Both books look at the same decoded values. Missing and undecodable documents are left out.
    """
    key = ["host", "section", "path", "rule"]
    checked = D.checked_documents(spark, base_dir)
    sides = [D.violations_of(checked, book).where(~F.col("rule").isin("missing_document", "parse_error"))
             .select(*key, F.lit(change).alias("change")) for change, book in (("vanishes", current), ("appears", trial))]
    found = sides[0].unionByName(sides[1]).groupBy(*key).agg(F.min("change").alias("change"), F.max("change").alias("other"))
    return found.where(F.col("change") == F.col("other")).select(*key, "change")


# ---- networks ----------------------------------------------------------------------------------

def snapshot_interface_changes(spark: SparkSession, base_dir: str) -> DataFrame:
    """What changed on the interfaces of each network from one snapshot to the next."""
    configs = read_table(spark, base_dir, "device_configs")
    files = audit.config_files_with_node(configs)
    # Of several files with one node in a snapshot, the one with the greatest path speaks for it.
    chosen = files.groupBy("upload_id", "node").agg(F.max("path").alias("path"))
    interfaces = extract_interfaces(files.join(chosen, ["upload_id", "node", "path"], "left_semi"), audit.FILE_KEYS)
    return network.interface_changes(interfaces, network.snapshot_sequence(cfg.current_uploads(configs)))


def network_subnet_plan(spark: SparkSession, base_dir: str) -> DataFrame:
    """The address plan in use in every current snapshot.

    Configurations are extracted once; the addresses found are stored, as the plan reads them several times.
    """
    held = network.held_addresses(audit.current_interfaces(read_table(spark, base_dir, "device_configs")))
    folder = run_folder(spark, "held-addresses")
    held.write.parquet(folder)
    return network.plan_of_addresses(spark.read.schema(held.schema).parquet(folder))


def ospf_link_mismatches(spark: SparkSession, base_dir: str) -> DataFrame:
    """Ends of links whose OSPF settings disagree, in every current snapshot."""
    files = audit.config_files_with_node(read_table(spark, base_dir, "device_configs"))
    files = files.select("*", *network.process_facts(cfg.normalize_newlines(F.col("text"))))
    return network.link_mismatches(extract_interfaces(
        files, [*audit.FILE_KEYS, "all_passive", "active_names"], more=network.OSPF_LINES))

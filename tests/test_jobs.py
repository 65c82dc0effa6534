"""Whole jobs over the shipped tables, including the table copy with odd rows."""

import os

import pytest
from pyspark.sql import functions as F

from netweave.plans import audit_jobs, check_jobs, document_jobs, intent_jobs, inventory_jobs, lint_jobs
from netweave.streaming import jobs as stream_jobs

from .conftest import rows_of

JOBS = [
    audit_jobs.read_device_configs, audit_jobs.extract_interfaces, audit_jobs.interface_addressing,
    audit_jobs.design_violations_default, audit_jobs.design_violations_per_snapshot, audit_jobs.l3_analysis,
    audit_jobs.one_public_address, audit_jobs.one_public_address_by_node, audit_jobs.shared_interface_addresses,
    audit_jobs.select_interfaces, inventory_jobs.load_inventory, document_jobs.document_parse_errors,
    document_jobs.validate_whole_device_documents, check_jobs.check_all_sections_run, check_jobs.fleet_gate_job,
    intent_jobs.typed_intent, intent_jobs.intent_keychain_keys, intent_jobs.intent_passive_exceptions,
    intent_jobs.render_fleet_configs, intent_jobs.intent_snapshot_drift, intent_jobs.dangling_key_chain_refs,
    intent_jobs.ospf_area_conflicts, intent_jobs.private_intent_addresses, lint_jobs.lint_yaml,
    stream_jobs.document_change_feed,
]


@pytest.mark.parametrize("job", JOBS, ids=[j.__name__ for j in JOBS])
def test_job_runs_on_odd_rows(spark, data_dir, job):
    job(spark, os.path.join(data_dir, "odd")).write.format("noop").mode("overwrite").save()


def test_round_trip_holds(spark, sf001):
    assert intent_jobs.render_round_trip_mismatches(spark, sf001).count() == 0


def test_round_trip_decodes_documents_once(spark, sf001):
    mismatches = intent_jobs.render_round_trip_mismatches(spark, sf001)
    assert not [name for name in mismatches.inputFiles() if "intent_files" in name]


def test_split_checks_cover_validation(spark, sf001):
    everything = document_jobs.validate_documents(spark, sf001)
    parts = [document_jobs.type_violations, document_jobs.missing_required_fields, document_jobs.unknown_fields,
             document_jobs.null_value_violations, document_jobs.bound_violations, document_jobs.length_violations]
    union = parts[0](spark, sf001)
    for part in parts[1:]:
        union = union.unionByName(part(spark, sf001))
    rest = everything.filter(~F.col("rule").isin("missing_document", "parse_error"))
    assert rows_of(union) == rows_of(rest)


def test_gate_agrees_with_report(spark, sf001):
    report = check_jobs.check_all_sections_run(spark, sf001).toPandas()
    gate = check_jobs.fleet_gate_job(spark, sf001).first()
    failed = report.groupby("host")["is_valid"].all()
    assert gate["n_checked"] == len(failed) and gate["n_failed"] == int((~failed).sum())
    assert gate["exit_code"] == (123 if gate["n_failed"] else 0)


def test_no_secrets_in_findings(spark, sf001):
    keys = {r["key_string"] for r in intent_jobs.intent_keychain_keys(spark, sf001).collect() if r["key_string"]}
    text = " ".join(str(v) for r in document_jobs.validate_documents(spark, sf001).collect() for v in r)
    assert not any(k in text for k in keys if len(k) > 6)
    assert "password" not in inventory_jobs.load_inventory(spark, sf001).columns


def test_change_feed_ends_at_current_document(spark, sf001):
    feed = stream_jobs.document_change_feed(spark, sf001).toPandas()
    last = feed.sort_values(["path", "landed_at", "modified_at"]).groupby("path").tail(1)
    current = document_jobs.read_section_documents(spark, sf001).toPandas()
    assert sorted(zip(last["path"], last["modified_at"])) == sorted(zip(current["path"], current["modified_at"]))


def test_validation_summary_adds_up(spark, sf001):
    summary = {r["section"]: r for r in check_jobs.validation_summary(spark, sf001).collect()}
    report = check_jobs.check_all_sections_run(spark, sf001).toPandas()
    for section, group in report.groupby("section"):
        row = summary[section]
        assert row["n_checked"] == len(group) == row["n_passed"] + row["n_failed"]
        assert row["n_passed"] == int(group["is_valid"].sum())
        assert row["n_errors"] == int(group["n_errors"].sum())


def test_check_and_lint_runs_write_outputs(spark, sf001, tmp_path):
    out = str(tmp_path / "check")
    code = check_jobs.check_run(spark, sf001, "all", out)
    report = spark.read.parquet(f"{out}/report")
    gate = spark.read.parquet(f"{out}/gate").first()
    assert code == gate["exit_code"] == (123 if report.filter("NOT is_valid").count() else 0)
    assert spark.read.parquet(f"{out}/violations").count() == report.selectExpr("sum(n_errors)").first()[0]
    lint_out = str(tmp_path / "lint")
    status = lint_jobs.lint_yaml_run(spark, sf001, lint_out)
    findings = spark.read.parquet(lint_out)
    assert status == (1 if findings.filter("level = 'error'").count() else 0)

"""Streams against batch results: over many batches, after a replay, and after a stop between two writes."""

import os

import pytest

from netweave.plans import audit_jobs, check_jobs, document_jobs
from netweave.streaming import jobs as stream_jobs

from .conftest import rows_of


def landed(spark, table, order, folder, parts):
    """Write a table as several files in arrival order."""
    rows = spark.read.parquet(table)
    frame = rows.toPandas().sort_values(order)
    size = -(-len(frame) // parts)
    for i in range(parts):
        (spark.createDataFrame(frame.iloc[i * size:(i + 1) * size], rows.schema).coalesce(1)
         .write.parquet(f"{folder}/part={i:04d}"))
    return folder


@pytest.fixture(scope="module")
def intent_folder(spark, sf001, tmp_path_factory):
    return landed(spark, os.path.join(sf001, "intent_files.parquet"), "landed_at",
                  str(tmp_path_factory.mktemp("intent")), 4)


@pytest.fixture(scope="module")
def config_folder(spark, sf001, tmp_path_factory):
    return landed(spark, os.path.join(sf001, "device_configs.parquet"), "uploaded_at",
                  str(tmp_path_factory.mktemp("configs")), 4)


def batches(spark, folder, parts=4):
    return [spark.read.parquet(f"{folder}/part={i:04d}") for i in range(parts)]


def test_documents_and_changes_equal_batch_results(spark, sf001, intent_folder, tmp_path):
    root = str(tmp_path / "docs")
    docs = stream_jobs.stream_ingest_intent_files(spark, sf001, root, intent_folder, files_per_batch=1)
    assert rows_of(docs) == rows_of(stream_jobs.ingest_intent_files(spark, sf001, str(tmp_path / "all")))
    assert rows_of(stream_jobs.read_quarantine(spark, root)) == rows_of(
        stream_jobs.read_quarantine(spark, str(tmp_path / "all")))
    current = document_jobs.read_section_documents(spark, sf001).drop("landed_at")
    assert rows_of(docs.drop("decodes")) == rows_of(current)
    feed = stream_jobs.stream_document_change_feed(spark, sf001, str(tmp_path / "feed"), intent_folder,
                                                   files_per_batch=1)
    assert rows_of(feed) == rows_of(stream_jobs.document_change_feed(spark, sf001))


def test_violations_and_gate_equal_batch_results(spark, sf001, intent_folder, tmp_path):
    root = str(tmp_path / "violations")
    found = stream_jobs.stream_validate_documents(spark, sf001, root, intent_folder, files_per_batch=2)
    assert rows_of(found) == rows_of(document_jobs.validate_documents(spark, sf001))
    assert rows_of(stream_jobs.read_gate(spark, root)) == rows_of(check_jobs.fleet_gate_job(spark, sf001))


def test_snapshots_and_findings_equal_batch_results(spark, sf001, config_folder, tmp_path):
    stored = stream_jobs.stream_config_uploads(spark, sf001, str(tmp_path / "s"), config_folder, files_per_batch=1)
    assert rows_of(stored) == rows_of(audit_jobs.store_config_snapshots(spark, sf001))
    found = stream_jobs.stream_design_violations(spark, sf001, str(tmp_path / "f"), config_folder, files_per_batch=1)
    assert rows_of(found) == rows_of(audit_jobs.design_violations_default(spark, sf001))


def test_each_snapshot_of_a_batch_gets_one_file(spark, sf001, tmp_path):
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")  # as with many rows
    try:
        configs = spark.read.parquet(os.path.join(sf001, "device_configs.parquet"))
        stream_jobs.append_snapshots(configs, str(tmp_path), 0)
    finally:
        spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")
    assert len(list(tmp_path.rglob("*.parquet"))) == configs.select("network", "snapshot").distinct().count()


def test_replayed_batches_change_nothing(spark, sf001, intent_folder, tmp_path):
    root = str(tmp_path)
    stream_jobs.write_batch(spark.createDataFrame([], stream_jobs.LATEST), f"{root}/latest", -1)
    for number, batch in enumerate(batches(spark, intent_folder)):
        for _ in range(2):
            stream_jobs.append_changes(spark, batch, root, number)
    changes = stream_jobs.read_batches(spark, f"{root}/changes", stream_jobs.CHANGES).drop("batch")
    assert rows_of(changes) == rows_of(stream_jobs.document_change_feed(spark, sf001))


def test_a_stop_between_writes_keeps_the_stored_state(spark, tmp_path, monkeypatch):
    # Made-up documents: a valid one, then a version with an unknown field.
    schema = "path string, modified_at timestamp, landed_at timestamp, text string"
    devices = spark.createDataFrame([("a", ["keychains"]), ("b", ["ospf"])], "host string, conf_sections array<string>")

    def version(day, text):
        return spark.createDataFrame([("yml/a/a_keychains.yml", text)], "path string, text string").selectExpr(
            "path", f"timestamp'2026-07-0{day}' AS modified_at", f"timestamp'2026-07-0{day}' AS landed_at",
            "text").to(spark.createDataFrame([], schema).schema)

    def rules():
        rows = stream_jobs.read_violations_table(spark, str(tmp_path), devices).collect()
        return sorted((r["host"], r["rule"]) for r in rows)

    good = "keychains:\n- chainname: c1\n  keys:\n  - {keyid: 1, key_string: made-up, crypto_algorithm: md5}\n"
    stream_jobs.append_violations(version(1, good), str(tmp_path), 0)
    before = rules()
    assert ("b", "missing_document") in before and ("a", "unknown") not in before

    write = stream_jobs.write_batch

    def stopped(rows, table, batch_id, partition_cols=()):
        if table.endswith("/versions"):
            raise InterruptedError
        write(rows, table, batch_id, partition_cols)

    monkeypatch.setattr(stream_jobs, "write_batch", stopped)
    with pytest.raises(InterruptedError):
        stream_jobs.append_violations(version(2, good + "extra: 1\n"), str(tmp_path), 1)
    assert rules() == before
    monkeypatch.setattr(stream_jobs, "write_batch", write)
    stream_jobs.append_violations(version(2, good + "extra: 1\n"), str(tmp_path), 1)
    assert ("a", "unknown") in rules()

"""Typed intent and checks within one host. All documents are made up, key strings included."""

import pytest

from netweave.operators import intent as IN
from netweave.plans import intent_jobs
from netweave.sources.intent import decode_documents

WIDE = 2 ** 128 - 1
DOCUMENTS = [
    ("r1", "interfaces", "interfaces:\n"
     "  - {name: Gi1, ipv4: 10.0.0.1, enabled: true, mtu: 1500, ospf_config: {area: 0.0.0.1, key_chain: kc}}\n"
     "  - {name: Gi2, ipv4: 10.0.0.2, enabled: false, ospf_config: {area: 0.0.0.2, key_chain: KC}}\n"
     "  - {name: Gi3, ipv4: 10.0.0.1, enabled: true, ospf_config: {area: 0}}\n"
     f"  - {{name: Gi4, ipv4: {WIDE}, enabled: true}}\n"),
    ("r1", "ospf", "ospf:\n  rid: 1.1.1.1\n  nets:\n    - {ip: 10.0.0.1, area: 0.0.0.1}\n    - {ip: 10.0.0.2, area: 0.0.0.3}\n"
     "    - {ip: 10.0.0.9, area: 0.0.0.3}\n"),
    ("r1", "keychains", "keychains: [{chainname: kc, keys: [{keyid: true, key_string: s, crypto_algorithm: MD5}]}]\n"),
    ("r2", "interfaces", "interfaces: [{name: Gi1, enabled: true, ospf_config: {key_chain: kc}}]\n"),
    ("r2", "keychains", "keychains: [{description: no name}]\n"),
    ("r3", "interfaces", "interfaces: []\n"),
    ("r4", "ospf", None),
]


@pytest.fixture(scope="module")
def intent(spark):
    docs = spark.createDataFrame([(*d, d[2] is not None) for d in DOCUMENTS],
                                 "host string, section string, text string, has_document boolean")
    return intent_jobs.host_documents(decode_documents(docs)).select("host", *intent_jobs.typed_columns())


def test_typed_values(intent):
    rows = {r.host: r for r in intent.collect()}
    assert [i.ipv4 for i in rows["r1"].interfaces] == ["10.0.0.1", "10.0.0.2", "10.0.0.1", str(WIDE)]
    assert rows["r1"].interfaces[2].ospf_config.area == "0" and rows["r1"].keychains[0]["keys"][0].keyid == 1
    assert rows["r2"].keychains is None and rows["r3"].interfaces == [] and rows["r4"].ospf is None
    text = {r.host: r.text for r in IN.render_interfaces(intent).collect()}["r1"]
    assert f" ip address {WIDE}\n" in text


def test_references_within_a_host(intent):
    assert sorted(map(tuple, IN.dangling_key_chains(intent).collect())) == [("r1", 1, "Gi2", "KC"), ("r2", 0, "Gi1", "kc")]
    assert sorted(map(tuple, IN.area_conflicts(intent).collect())) == [
        ("r1", 1, "Gi2", "10.0.0.2", "0.0.0.2", 1, "0.0.0.3"), ("r1", 2, "Gi3", "10.0.0.1", "0", 0, "0.0.0.1")]


def test_stored_snapshots_are_replaced_one_by_one(spark, tmp_path):
    from netweave.sources import configs as cfg

    def store(*uploads):
        rows = spark.createDataFrame([("n", s, i, f"configs/{p}.cfg", t) for s, i, p, t in uploads],
                                     "network string, snapshot string, upload_id long, path string, text string")
        rows = rows.selectExpr("*", "timestamp_seconds(upload_id) as uploaded_at")
        cfg.write_snapshots(cfg.store_config_snapshots(rows), str(tmp_path))
        return sorted((r.snapshot, r.node, r.text) for r in cfg.read_snapshots(spark, str(tmp_path)).collect())

    assert store(("a", 1, "x", "1"), ("a", 1, "y", "1"), ("b", 2, "x", "2")) == [("a", "x", "1"), ("a", "y", "1"), ("b", "x", "2")]
    # The newer upload lacks a file; an older one that comes late changes nothing.
    assert store(("a", 5, "x", "5")) == [("a", "x", "5"), ("b", "x", "2")]
    assert store(("a", 3, "z", "3")) == [("a", "x", "5"), ("b", "x", "2")]


def test_a_new_snapshot_table_gets_one_file_for_each_upload(spark, tmp_path, monkeypatch):
    from netweave.sources import configs as cfg

    # Made-up uploads: 60 of 8 files. Parts of over 16 KB are split, as large ones are with many rows.
    monkeypatch.setattr(cfg, "PART_BYTES", 256)
    rows = spark.range(480).selectExpr(
        "'n' as network", "concat('s', id % 60) as snapshot", "id % 60 as upload_id", "timestamp_seconds(id % 60) as uploaded_at",
        "concat('configs/', id, '.cfg') as path", "concat_ws(' ', transform(sequence(1, 20), i -> sha2(string(id * 20 + i), 256))) as text")
    rows.write.parquet(f"{tmp_path}/configs")
    spark.conf.set("spark.sql.adaptive.advisoryPartitionSizeInBytes", "16k")
    try:
        cfg.write_snapshots(cfg.store_config_snapshots(spark.read.parquet(f"{tmp_path}/configs")), f"{tmp_path}/stored")
    finally:
        spark.conf.unset("spark.sql.adaptive.advisoryPartitionSizeInBytes")
    assert len(list((tmp_path / "stored").rglob("*.parquet"))) == 60

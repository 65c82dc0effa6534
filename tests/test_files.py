import os

from netweave.plans import audit_jobs
from netweave.sources.files import read_config_folder, read_intent_folder, read_inventory_files, write_findings
from netweave.sources.inventory import resolve_host_attributes
from netweave.sources.intent import read_section_documents
from netweave.operators.audit import extract_config_interfaces


def test_intent_folder_reads_like_the_table(spark, tmp_path):
    # Files made up for the test.
    root = tmp_path / "intent"
    (root / "yml" / "r1").mkdir(parents=True)
    (root / "yml" / "r1" / "r1_interfaces.yml").write_text("---\ninterfaces: []\n")
    (root / "yml" / "r1" / "r1_ospf.yml").write_text("---\nospf: {rid: 1.1.1.1}\n")
    (root / "yml" / "r1" / "notes.txt").write_text("not a document\n")
    files = read_intent_folder(spark, str(root))
    assert sorted(r["path"] for r in files.collect()) == ["yml/r1/notes.txt", "yml/r1/r1_interfaces.yml",
                                                          "yml/r1/r1_ospf.yml"]
    docs = {(r["host"], r["section"]) for r in read_section_documents(files).collect()}
    assert docs == {("r1", "interfaces"), ("r1", "ospf")}


def test_config_folder_and_l3_run(spark, tmp_path, sf001):
    # A made-up configuration file.
    root = tmp_path / "snap"
    (root / "configs").mkdir(parents=True)
    (root / "configs" / "R1.conf").write_text("hostname R1\ninterface Loopback0\n ip address 8.8.8.8 255.255.255.255\n")
    uploaded = read_config_folder(spark, str(root), "lab", "week-1", 7)
    rows = extract_config_interfaces(uploaded).collect()
    assert [(r["path"], r["node"], r["interface"], r["primary_address"]) for r in rows] == [
        ("configs/R1.conf", "r1", "Loopback0", "8.8.8.8/32")]
    out = str(tmp_path / "l3")
    assert audit_jobs.l3_analysis_run(spark, sf001, out) == 0
    written = spark.read.parquet(os.path.join(out, "findings"))
    assert written.count() == audit_jobs.l3_analysis(spark, sf001).count()
    write_findings(written, str(tmp_path / "json"), "json")
    assert spark.read.json(str(tmp_path / "json")).count() == written.count()


def test_yaml_inventory(spark, tmp_path):
    # A made-up inventory; the credentials are invented for the test.
    inv = tmp_path / "inv"
    inv.mkdir()
    (inv / "hosts.yaml").write_text(
        "---\nr1:\n  hostname: 192.0.2.1\n  port: 22\n  username: someone\n  password: not-a-secret\n"
        "  platform: ios\n  groups: [routers]\n  data:\n    site: lab\n    role: router\n    type: router\n"
        "    conf_sections: [interfaces, ospf]\n    snmp_location: rack 4\n"
        "r2:\n  hostname: 192.0.2.2\n  platform: ios\n  data:\n    conf_sections: [interfaces]\n")
    (inv / "groups.yaml").write_text("---\nrouters:\n  data:\n    domain: example.net\n")
    (inv / "defaults.yaml").write_text("---\ndata:\n  domain: default.example\n  timezone: UTC\n")
    devices, groups, defaults = read_inventory_files(
        spark, str(inv / "hosts.yaml"), str(inv / "groups.yaml"), str(inv / "defaults.yaml"))
    assert "password" not in devices.columns and "username" not in devices.columns
    rows = {r["host"]: r for r in devices.collect()}
    assert rows["r1"]["port"] == 22 and rows["r2"]["port"] is None
    assert list(rows["r1"]["groups"]) == ["routers"] and rows["r2"]["groups"] is None
    assert [tuple(a) for a in rows["r1"]["attrs"]] == [("snmp_location", "rack 4")]
    resolved = {(r["host"], r["key"]): (r["value"], r["source"])
                for r in resolve_host_attributes(devices, groups, defaults).collect()}
    assert resolved[("r1", "domain")] == ("example.net", "group")
    assert resolved[("r2", "domain")] == ("default.example", "default")
    assert resolved[("r1", "snmp_location")] == ("rack 4", "host")

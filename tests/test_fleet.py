"""Fleet and network jobs against plain Python. All names, texts and addresses are made up."""

import ipaddress
import os
import random
from datetime import datetime, timedelta

import pytest
from pyspark.sql import functions as F

from netweave.operators import deployment, network
from netweave.operators.audit import current_interfaces
from netweave.operators.extract import extract_interfaces
from netweave.plans import audit_jobs, document_jobs, fleet_jobs, intent_jobs


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_compliance_counts_equal_their_own_jobs(spark, data_dir, folder):
    base = os.path.join(data_dir, folder)
    report = {r["host"]: r.asDict() for r in fleet_jobs.written_fleet_compliance(spark, base).collect()}

    def counted(*frames):
        found = dict.fromkeys(report, 0)
        for frame in frames:
            for host, n in frame.groupBy("host").count().collect():
                found[host] = found.get(host, 0) + n
        return {host: found[host] for host in report}

    latest = intent_jobs.latest_running_files(spark, base)
    violations = audit_jobs.design_violations_default(spark, base).join(latest, ["network", "snapshot", "path"])
    expected = {
        "n_sections": counted(document_jobs.attach_documents(spark, base)),
        "n_violations": counted(document_jobs.validate_documents(spark, base)),
        "n_reference_errors": counted(intent_jobs.dangling_key_chain_refs(spark, base),
                                      intent_jobs.ospf_area_conflicts(spark, base)),
        "n_drift": counted(intent_jobs.intent_snapshot_drift(spark, base)),
        "n_design_violations": counted(violations)}
    for name, counts in expected.items():
        assert {host: row[name] for host, row in report.items()} == counts, name
    assert len(report) == spark.read.parquet(f"{base}/devices.parquet").count()
    for row in report.values():
        assert row["compliant"] == (row["has_running"] and not any(row[n] for n in expected if n != "n_sections"))
    drifted = {h for h, row in report.items() if row["n_drift"]}
    assert not drifted & {r["host"] for r in fleet_jobs.intent_running_coverage(spark, base).collect()}


def test_deployment_compares_blocks(spark):
    new = ("interface Loopback0\n ip address 10.0.0.1 255.255.255.255\n ip ospf network point-to-point\n no shutdown\n!\n"
           "router ospf 1\n router-id 1.1.1.1\n!\nkey chain kc\n key 1\n  key-string abc\n    cryptographic-algorithm md5\n"
           " key 2\n  key-string new\n    cryptographic-algorithm md5\n!\nline con 0\n only here\n")
    old = ("key chain kc\r\n description old\r\n key 1\r\n  key-string abc\r\n    cryptographic-algorithm MD5\r\n"
           " key 2\r\n  key-string other\r\n    cryptographic-algorithm md5\r\n!\r\n"
           "interface Loopback 0\r\n no shutdown \r\n no shutdown\r\n ip ospf network Point-to-Point\r\n!\r\n"
           "interface Loopback0\r\n ip address 10.0.0.1 255.255.255.255\r\n!\r\ninterface Gi 1\r\n shutdown\r\n")
    texts = spark.createDataFrame([("r1", "add", new), ("r1", "remove", old)], "host string, side string, text string")
    found = deployment.one_sided_lines(deployment.block_lines(texts, ["host", "side"]), ["host"]).collect()
    assert sorted((r.block, r.line, r.action) for r in found) == [
        ("interface Gi1", "interface Gi 1", "remove"), ("interface Gi1", "shutdown", "remove"),
        ("key chain kc", "description old", "remove"), ("key chain kc", "key 2", "add"), ("key chain kc", "key 2", "remove"),
        ("router ospf 1", "router ospf 1", "add"), ("router ospf 1", "router-id 1.1.1.1", "add")]


def test_invalid_periods_match_a_plain_scan(spark):
    rng, start, rows, expected = random.Random(3), datetime(2026, 7, 1), [], []
    for host in "abcdef":
        at, run = start, None
        for _ in range(rng.randrange(1, 60)):
            at += timedelta(minutes=rng.choice([1, 7, 50, 400]))
            rules = [] if rng.random() < 0.4 else sorted(rng.sample(["max", "min", "type"], rng.randrange(1, 4)))
            rows.append((host, "ospf", at, rules))
            if rules:
                run = run or [host, at, None, 0, set()]
                run[3] += 1
                run[4] |= set(rules)
            elif run:
                expected.append((*run[:2], at, run[3], sorted(run[4])))
                run = None
        if run:
            expected.append((*run[:4], sorted(run[4])))
    versions = spark.createDataFrame(rows, "host string, section string, modified_at timestamp, rules array<string>")
    found = fleet_jobs.invalid_periods(versions).collect()
    assert sorted(map(str, expected)) == sorted(str((r.host, r.started_at, r.ended_at, r.n_versions, r.rules)) for r in found)


def test_open_periods_are_the_invalid_documents(spark, data_dir):
    base = os.path.join(data_dir, "odd")
    periods = fleet_jobs.document_invalid_periods(spark, base).where("ended_at is null").collect()
    now = document_jobs.validate_documents(spark, base).where("rule != 'missing_document'").select("host", "section").distinct()
    assert sorted((r.host, r.section) for r in periods) == sorted(map(tuple, now.collect()))


def _interfaces(spark, rows):
    return spark.createDataFrame(rows, "network string, snapshot string, path string, node string, interface string, "
                                       "all_prefixes array<string>")


def test_subnet_plan_matches_ipaddress(spark):
    rng, rows = random.Random(8), []
    for snapshot in ("a", "b"):
        for i in range(80):
            prefixes = [f"10.{rng.choice((0, 9))}.{rng.randrange(3)}.{rng.randrange(40)}/{rng.choice((0, 8, 15, 24, 27, 30, 32))}"
                        for _ in range(rng.randrange(4))]
            rows.append(("n", snapshot, f"f{i % 9}", f"r{i % 7}", f"Gi{i}", prefixes))
    frame = network.subnet_plan(_interfaces(spark, rows))
    assert "NestedLoop" not in frame._jdf.queryExecution().executedPlan().toString()
    found = {(r.snapshot, r.subnet): tuple(r)[3:] for r in frame.collect()}
    held, addresses = {}, {}
    for _, snapshot, path, node, name, prefixes in rows:
        for prefix in prefixes:
            net = ipaddress.ip_interface(prefix)
            held.setdefault((snapshot, net.network), []).append((node, (path, name), str(net.ip)))
            addresses.setdefault((snapshot, str(net.ip)), set()).add((path, name))
    assert len(found) == len(held)
    for (snapshot, net), ends in held.items():
        around = [o for s, o in held if s == snapshot and o != net and net.subnet_of(o)]
        shared = sorted({a for *_, a in ends if len(addresses[snapshot, a]) > 1})
        assert found[snapshot, str(net)] == (*(len({e[k] for e in ends}) for k in range(3)), shared,
                                             str(max(around, key=lambda o: o.prefixlen)) if around else None)


def test_address_plan_extracts_configurations_once(spark, data_dir):
    plan = fleet_jobs.network_subnet_plan(spark, os.path.join(data_dir, "sf0.001"))
    assert not [name for name in plan.inputFiles() if "device_configs" in name]


def test_changes_follow_the_order_of_uploads(spark, data_dir):
    base = os.path.join(data_dir, "sf0.001")
    configs = spark.read.parquet(f"{base}/device_configs.parquet")
    uploads = {}
    for r in configs.select("network", "snapshot", "uploaded_at", "upload_id").distinct().collect():
        uploads[r.network, r.snapshot] = max(uploads.get((r.network, r.snapshot), ()), (r.uploaded_at, r.upload_id))
    last_path, state = {}, {}
    for r in audit_jobs.store_config_snapshots(spark, base).select("network", "snapshot", "node", "path").collect():
        last_path[r.network, r.snapshot, r.node] = max(last_path.get((r.network, r.snapshot, r.node), ""), r.path)
    for r in current_interfaces(configs).collect():
        if last_path[r.network, r.snapshot, r.node] == r.path:
            text = {f: getattr(r, f) for f in network.CHANGE_FIELDS}
            text["all_prefixes"] = ",".join(r.all_prefixes)
            text = {k: str(v).lower() if isinstance(v, bool) else str(int(v)) if isinstance(v, float) else v and str(v)
                    for k, v in text.items()}
            text["all_prefixes"] = text["all_prefixes"] or ""
            state.setdefault((r.network, r.snapshot), {})[r.node, r.interface] = text
    expected = []
    for net in {n for n, _ in uploads}:
        order = sorted((when, s) for (n, s), when in uploads.items() if n == net)
        for (_, one), (_, two) in zip(order, order[1:]):
            old, new = state.get((net, one), {}), state.get((net, two), {})
            for end in old.keys() | new.keys():
                if end in old and end in new:
                    expected += [(net, two, one, *end, f, old[end][f], new[end][f]) for f in network.CHANGE_FIELDS
                                 if old[end][f] != new[end][f]]
                else:
                    expected.append((net, two, one, *end, "presence", *("present" if end in s else None for s in (old, new))))
    found = [tuple(r) for r in fleet_jobs.snapshot_interface_changes(spark, base).collect()]
    assert sorted(map(str, found)) == sorted(map(str, expected)) and any(r[5] == "presence" for r in found)


def test_link_ends_that_disagree(spark):
    def router(name, lines, ospf=""):
        stanzas = "".join(f"interface {i}\n ip address {a}\n{more}!\n" for i, a, more in lines)
        return "n", "s", f"configs/{name}.conf", name, f"{stanzas}router ospf 1\n{ospf}!\n"

    key = " ip ospf authentication key-chain k\n"
    rows = [
        router("a", [("Gi 1", "10.0.0.1 255.255.255.0", " ip ospf 1 area 7\n mtu 1400\n"),
                     ("Gi 2", "10.0.1.1 255.255.255.0", " ip ospf 1 area 0\n")]),
        router("b", [("Gi 1", "10.0.0.2 255.255.255.0", " ip ospf 1 area 0.0.0.7\n ip ospf network Broadcast\n" + key),
                     ("Gi 2", "10.0.1.2 255.255.255.0", " ip ospf 1 area 1\n")],
               " passive-interface default\n no passive-interface Gi1\n"),
        router("c", [("Gi 3", "10.0.0.3 255.255.255.0", " ip ospf 1 area 9\n shutdown\n"),
                     ("Gi 4", "10.0.2.1 255.255.255.0", " ip ospf 1 area 1\n"),
                     ("Gi 5", "10.0.2.2 255.255.255.0", " ip ospf 1 area 2\n")])]
    files = spark.createDataFrame(rows, "network string, snapshot string, path string, node string, text string")
    keys = ["network", "snapshot", "path", "node", "all_passive", "active_names"]
    frame = extract_interfaces(files.select("*", *network.process_facts(F.col("text"))), keys, more=network.OSPF_LINES)
    found = sorted((r.subnet, r.property, r.node, r.value) for r in network.link_mismatches(frame).collect())
    assert found == [("10.0.0.0/24", "authentication", "a", "false"), ("10.0.0.0/24", "authentication", "b", "true"),
                     ("10.0.0.0/24", "mtu", "a", "1400"), ("10.0.0.0/24", "mtu", "b", "1500")]

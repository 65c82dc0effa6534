from pyspark.sql import functions as F

from netweave.operators import validate as V
from netweave.plans.document_jobs import violations_of
from netweave.sources.intent import decode_documents


def _violations(spark, docs):
    """docs: list of (host, section, text); text None with has_document False means missing."""
    rows = [(h, s, t, t is not None or h.startswith("unreadable")) for h, s, t in docs]
    df = spark.createDataFrame(rows, "host string, section string, text string, has_document boolean")
    out = violations_of(decode_documents(df)).select("host", "path", "rule", "message").collect()
    found = {}
    for r in out:
        found.setdefault(r["host"], set()).add((r["path"], r["rule"], r["message"]))
    return found


# All documents below are made up for the tests, key strings included.
IFACE_OK = "interfaces:\n  - name: Gi1\n    ipv4: 10.0.0.1\n    mask: 255.255.255.0\n    mtu: {mtu}\n    enabled: true\n"


def test_interfaces_boundaries(spark):
    docs = [
        ("mtu1000", "interfaces", IFACE_OK.format(mtu=1000)),
        ("mtu9000", "interfaces", IFACE_OK.format(mtu=9000)),
        ("mtu999", "interfaces", IFACE_OK.format(mtu=999)),
        ("mtu9001", "interfaces", IFACE_OK.format(mtu=9001)),
        ("mtustr", "interfaces", IFACE_OK.format(mtu='"1500"')),
        ("mtufloat", "interfaces", IFACE_OK.format(mtu="1500.0")),
        ("mtunull", "interfaces", IFACE_OK.format(mtu="null")),
        ("mtubool", "interfaces", IFACE_OK.format(mtu="true")),
        ("empty", "interfaces", "{}\n"),
        ("emptylist", "interfaces", "interfaces: []\n"),
        ("onlyenabled", "interfaces", "interfaces:\n  - enabled: false\n"),
        ("noenabled", "interfaces", "interfaces:\n  - name: x\n"),
        ("extra", "interfaces", "interfaces:\n  - enabled: true\n    speed: 1\n    ospf_config: {cost: 0, bogus: 1}\nhostname: r1\n"),
        ("scalar", "interfaces", "interfaces: 5\n"),
        ("yes", "interfaces", "interfaces:\n  - enabled: yes\n"),
        ("desc", "interfaces", "interfaces:\n  - enabled: true\n    description: x\n  - enabled: true\n    description: '"
         + "a" * 41 + "'\n  - enabled: true\n    description: ab\n"),
        ("ospf_in_if", "interfaces", "ospf: {rid: 1.1.1.1}\n"),
        ("vocab", "interfaces", "interfaces:\n  - enabled: true\n    ospf_config: {net_type: BroadCast, priority: 256}\n"
         "  - enabled: true\n    ospf_config: {net_type: non-broadcast, priority: -1, area: 0}\n"),
        ("addr", "interfaces", "interfaces:\n  - {enabled: true, ipv4: 010.0.0.1, mask: '24'}\n"
         "  - {enabled: true, ipv4: '::1', mask: 0.0.0.255}\n  - {enabled: true, ipv4: 10.0.0.256, mask: 24}\n"),
        ("missing", "interfaces", None),
        ("broken", "interfaces", "interfaces: [\n"),
    ]
    got = _violations(spark, docs)
    for ok in ["mtu1000", "mtu9000", "empty", "emptylist", "onlyenabled"]:
        assert ok not in got, (ok, got.get(ok))
    assert got["mtu999"] == {("interfaces[0].mtu", "min", "min value is 1000")}
    # A boolean passes the integer type as 1 and then meets the bounds.
    assert got["mtubool"] == {("interfaces[0].mtu", "min", "min value is 1000")}
    assert got["mtu9001"] == {("interfaces[0].mtu", "max", "max value is 9000")}
    for bad in ["mtustr", "mtufloat"]:
        assert got[bad] == {("interfaces[0].mtu", "type", "must be of integer type")}
    assert got["mtunull"] == {("interfaces[0].mtu", "nullable", "null value not allowed")}
    assert got["noenabled"] == {("interfaces[0].enabled", "required", "required field")}
    assert got["extra"] == {("interfaces[0].speed", "unknown", "unknown field"),
                            ("interfaces[0].ospf_config.bogus", "unknown", "unknown field"),
                            ("interfaces[0].ospf_config.cost", "min", "min value is 1"),
                            ("hostname", "unknown", "unknown field")}
    assert got["scalar"] == {("interfaces", "type", "must be of list type")}
    assert got["yes"] == {("interfaces[0].enabled", "type", "must be of boolean type")}
    assert got["desc"] == {("interfaces[0].description", "minlength", "min length is 2"),
                           ("interfaces[1].description", "maxlength", "max length is 40")}
    assert got["ospf_in_if"] == {("ospf", "unknown", "unknown field")}
    assert got["vocab"] == {("interfaces[0].ospf_config.priority", "max", "max value is 255"),
                            ("interfaces[1].ospf_config.net_type", "type", "must be of ospf_net_type type"),
                            ("interfaces[1].ospf_config.priority", "min", "min value is 0")}
    assert got["addr"] == {("interfaces[0].ipv4", "type", "must be of ipv4addr type"),
                           ("interfaces[0].mask", "type", "must be of netmask type"),
                           ("interfaces[2].ipv4", "type", "must be of ipv4addr type"),
                           ("interfaces[2].mask", "type", "must be of netmask type")}
    assert got["missing"] == {("", "missing_document", "document not found")}
    assert got["broken"] == {("", "parse_error", "document cannot be decoded: invalid")}


def test_ospf_and_keychains(spark):
    docs = [
        ("o_empty", "ospf", "ospf: {}\n"),
        ("o_ok", "ospf", "ospf:\n  rid: 1.1.1.1\n  ref_band: 10000\n  nets:\n    - {ip: 10.0.0.1, area: 0.0.0.0}\n"),
        ("o_bad", "ospf", "ospf:\n  rid: 1.1.1.1\n  ref_band: 999\n  no_passives: [null, {name: 5}]\n  nets:\n    - {ip: 10.0.0.1}\n"),
        ("k_ok", "keychains", "keychains:\n  - chainname: kc\n    keys:\n      - {keyid: 1, key_string: s, crypto_algorithm: MD5}\n"),
        ("k_bad", "keychains", "keychains:\n  - description: d\n    keys:\n      - {keyid: '1', crypto_algorithm: sha-256}\n"),
    ]
    got = _violations(spark, docs)
    assert "o_ok" not in got and "k_ok" not in got
    assert got["o_empty"] == {("ospf.rid", "required", "required field")}
    assert got["o_bad"] == {("ospf.ref_band", "min", "min value is 1000"),
                            ("ospf.no_passives[0]", "nullable", "null value not allowed"),
                            ("ospf.no_passives[1].name", "type", "must be of string type"),
                            ("ospf.nets[0].area", "required", "required field")}
    assert got["k_bad"] == {("keychains[0].chainname", "required", "required field"),
                            ("keychains[0].description", "minlength", "min length is 2"),
                            ("keychains[0].keys[0].keyid", "type", "must be of integer type"),
                            ("keychains[0].keys[0].key_string", "required", "required field"),
                            ("keychains[0].keys[0].crypto_algorithm", "type", "must be of crypto_algorithm type")}


def test_whole_device_root_keys(spark):
    df = spark.createDataFrame([("r1", "interfaces: []\nospf: {rid: 1.1.1.1}\nbgp: {}\n")], "host string, text string")
    rows = V.document_violations(decode_documents(df), ["host"], root_keys=V.all_sections_root())
    assert {(r["path"], r["rule"]) for r in rows.collect()} == {("bgp", "unknown")}


def test_validation_plan_has_no_exchange(spark):
    df = spark.createDataFrame([("r1", "interfaces", "interfaces: []\n")], "host string, section string, text string")
    plan = V.document_violations(decode_documents(df), ["host", "section"])._jdf.queryExecution().executedPlan().toString()
    assert "Exchange" not in plan
    assert F is not None


def test_integer_addresses_up_to_128_bits(spark):
    text = "interfaces:\n  - enabled: true\n    ipv4: {}\n    mtu: 1500\n"
    docs = [("most", "interfaces", text.format(2 ** 128 - 1)), ("over", "interfaces", text.format(2 ** 128)),
            ("below", "interfaces", text.format(-10 ** 38)), ("long", "interfaces", text.format(10 ** 39)),
            ("mtu", "interfaces", f"interfaces:\n  - enabled: true\n    mtu: {10 ** 40}\n")]
    found = _violations(spark, docs)
    assert "most" not in found
    assert all({rule for _, rule, _ in found[host]} == {"type"} for host in ("over", "below", "long"))
    assert {rule for _, rule, _ in found["mtu"]} == {"max"}

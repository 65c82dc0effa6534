import ipaddress

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from netweave.functions import address as A


def _python_is_ip(text):
    try:
        ipaddress.ip_address(text)
        return True
    except ValueError:
        return False


OCTET_TEXT = st.one_of(st.integers(0, 300).map(str), st.sampled_from(["010", "00", "-1", " 1", "a"]))
QUAD = st.tuples(OCTET_TEXT, OCTET_TEXT, OCTET_TEXT, OCTET_TEXT).map(".".join)
V6 = st.one_of(st.ip_addresses(v=6).map(str), st.ip_addresses(v=6).map(lambda a: a.exploded),
               st.sampled_from(["::", "::1", "1::", "1:2:3:4:5:6:7:8:9", "1:::2", "fe80::1%eth0", "::ffff:1.2.3.4",
                                "12345::", "1:2:3:4:5:6:7::", ":1::", "1::2::3"]))


@settings(max_examples=60, deadline=None)
@given(st.lists(st.one_of(QUAD, V6, st.sampled_from(["", "10.0.0.1\n", "10.0.0.1/24", "1.2.3"])), min_size=1, max_size=40))
def test_ip_text_matches_python(spark, texts):
    df = spark.createDataFrame([(t,) for t in texts], "t string")
    got = [r["ok"] for r in df.select((A.is_ipv4_text(F.col("t")) | A.is_ipv6_text(F.col("t"))).alias("ok")).collect()]
    assert got == [_python_is_ip(t) for t in texts]


@settings(max_examples=30, deadline=None)
@given(st.lists(st.ip_addresses(v=4), min_size=1, max_size=50))
def test_private_and_public_match_python(spark, addrs):
    df = spark.createDataFrame([(str(a),) for a in addrs], "t string")
    value = A.ipv4_to_long(F.col("t"))
    rows = df.select(value.alias("n"), A.is_private_long(value).alias("p"), A.is_public_long(value).alias("g")).collect()
    for a, r in zip(addrs, rows):
        assert r["n"] == int(a)
        assert r["p"] == a.is_private
        shared = a in ipaddress.ip_network("100.64.0.0/10")
        assert r["g"] == (not a.is_private and not shared)


def test_masks_and_bounds(spark):
    assert len(A.VALID_MASKS) == 64
    cases = [("255.255.255.248", True), ("0.0.0.255", True), ("0.0.0.0", True), ("255.255.255.255", True),
             ("255.0.255.0", False), ("24", False), ("255.255.255.0 ", False)]
    df = spark.createDataFrame(cases, "m string, ok boolean")
    assert all(r["v"] == r["ok"] for r in df.select(A.is_valid_mask(F.col("m")).alias("v"), "ok").collect())
    pre = spark.createDataFrame([("10.0.0.5", 30), ("172.16.11.1", 17), ("1.2.3.4", 0), ("1.2.3.4", 32)], "a string, l int")
    lo, hi = A.network_bounds(A.ipv4_to_long(F.col("a")), F.col("l"))
    for r in pre.select("a", "l", lo.alias("lo"), hi.alias("hi")).collect():
        net = ipaddress.ip_network(f"{r['a']}/{r['l']}", strict=False)
        assert (r["lo"], r["hi"]) == (int(net.network_address), int(net.broadcast_address))

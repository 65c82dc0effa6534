"""Anonymised configurations. All secrets and addresses are made up."""

import ipaddress
import os
import random

from pyspark.sql import functions as F

from netweave.operators.anonymise import anonymised, other_address
from netweave.operators.extract import extract_interfaces
from netweave.plans import audit_jobs


def test_only_secrets_and_addresses_change(spark):
    text = ("enable secret 5 $1$ab \r\n password  \nPassword secret x y\nusername u password 7 10.0.0.1\n"
            "service password-encryption\n  key-string a b\t\n"
            " network 10.0.0.0 0.0.0.255 AREA 10.0.0.0\n ip address 10.0.0.1 255.255.255.0\n"
            "x10.0.0.1 10.0.0.1.5 10.0.0.256 010.0.0.1 v10.0.0.1\n10.0.0.1/24,10.0.0.1")
    frame = spark.createDataFrame([(text,), ("",), (None,)], "text string")
    new = {r: other for r, other in spark.createDataFrame([("10.0.0.0",), ("10.0.0.1",)], "a string").select(
        "a", other_address(F.col("a"), "k")).collect()}
    a, b = new["10.0.0.0"], new["10.0.0.1"]
    found = [r[0] for r in frame.select(anonymised(F.col("text"), "k")).collect()]
    assert found == [
        "enable secret removed \r\n password  \nPassword removed\nusername u password removed\n"
        "service password-encryption\n  key-string removed\t\n"
        f" network {a} 0.0.0.255 AREA 10.0.0.0\n ip address {b} 255.255.255.0\n"
        f"x10.0.0.1 10.0.0.1.5 10.0.0.256 010.0.0.1 v10.0.0.1\n{b}/24,{b}", "", None]


def test_replacements_agree_in_as_many_leading_bits(spark):
    rng = random.Random(4)
    numbers = [rng.getrandbits(32) for _ in range(60)]
    numbers += [n ^ (1 << rng.randrange(32)) for n in numbers for _ in range(4)] + [0, 2 ** 32 - 1]
    rows = spark.createDataFrame([(str(ipaddress.IPv4Address(n)),) for n in set(numbers)], "a string")
    for key in ("one", "two"):
        pairs = [tuple(int(ipaddress.IPv4Address(x)) for x in r)
                 for r in rows.select("a", other_address(F.col("a"), key)).collect()]
        assert all(old != new for old, new in pairs)
        for old, new in pairs:
            assert all((old ^ o).bit_length() == (new ^ n).bit_length() for o, n in pairs)


def test_interfaces_and_subnets_stay(spark, data_dir):
    base = os.path.join(data_dir, "odd")
    key = ["network", "snapshot", "path"]
    before = audit_jobs.store_config_snapshots(spark, base)
    after = audit_jobs.written_anonymised_snapshots(spark, base)
    assert after.columns == [*key, "node", "text"]
    old, new = ({(*(r[k] for k in key), r.interface): r for r in extract_interfaces(f, key).collect()} for f in (before, after))
    assert old.keys() == new.keys() and after.count() == before.count()
    subnets = {}
    for end, a in old.items():
        b = new[end]
        assert (a.active, a.admin_up, a.mtu, a.speed) == (b.active, b.admin_up, b.mtu, b.speed)
        assert [p.split("/")[1] for p in a.all_prefixes] == [p.split("/")[1] for p in b.all_prefixes]
        if a.primary_address:
            assert a.primary_address != b.primary_address
            subnets.setdefault(a.primary_network, set()).add(b.primary_network)
    assert all(len(s) == 1 for s in subnets.values())
    assert len(set.union(*subnets.values())) == len(subnets)

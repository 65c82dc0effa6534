import ipaddress
import re

from netweave.operators.audit import design_violations, policy_violations, with_addressing
from netweave.operators.extract import extract_interfaces


def brute_force(text):
    """Straightforward line-by-line extraction that gives the expected result in this test."""
    lines = text.replace("\r\n", "\n").split("\n")
    found, order, current = {}, [], None
    for line in lines:
        if line.startswith("interface "):
            current = line[len("interface "):].replace(" ", "")
            if current not in found:
                found[current] = {"state": None, "desc": None, "mtu": None, "primary": None, "sec": [],
                                  "speed": None, "bw": None}
                order.append(current)
            continue
        if current is None or not line.startswith(" "):
            current = None
            continue
        f, s = found[current], line.strip()
        if s in ("shutdown", "no shutdown"):
            f["state"] = s
        elif s.startswith("description ") or s == "description":
            f["desc"] = s[len("description"):].strip()
        elif re.fullmatch(r"mtu\s+\d+", s):
            f["mtu"] = int(s.split()[1])
        elif re.fullmatch(r"speed\s+\d+", s):
            f["speed"] = float(s.split()[1]) * 1e6
        elif re.fullmatch(r"bandwidth\s+\d+", s):
            f["bw"] = float(s.split()[1]) * 1e3
        else:
            m = re.fullmatch(r"ip address\s+(\S+)\s+(\S+)(\s+secondary)?", s)
            if m:
                try:
                    net = ipaddress.ip_interface(f"{m.group(1)}/{m.group(2)}")
                except ValueError:
                    continue
                if int(ipaddress.ip_address(m.group(2))) != int(net.netmask):
                    continue
                prefix = f"{m.group(1)}/{net.network.prefixlen}"
                if m.group(3):
                    f["sec"].append(prefix)
                else:
                    f["primary"] = prefix
    out = {}
    for name in order:
        f = found[name]
        speed = f["speed"]
        if speed is None:
            for p, bps in (("FastEthernet", 1e8), ("GigabitEthernet", 1e9), ("TenGigabitEthernet", 1e10)):
                if name.startswith(p):
                    speed = bps
        up = f["state"] != "shutdown"
        prefixes = ([f["primary"]] if f["primary"] else []) + f["sec"]
        network = str(ipaddress.ip_interface(f["primary"]).network) if f["primary"] else None
        out[name] = (up, f["desc"], f["mtu"] or 1500, f["primary"], network, prefixes, speed,
                     f["bw"] if f["bw"] is not None else speed)
    return out


# Made-up configuration text with the awkward cases: CRLF, repeated stanzas,
# both state lines, secondaries, odd spacing, lines outside stanzas.
CONFIG = (
    "hostname R9\r\n!\r\ninterface Loopback 0\r\n ip address 172.16.0.1 255.255.255.255\r\n no shutdown \r\n!\n"
    "interface GigabitEthernet 1\n description  uplink to core  \n ip address 10.0.0.5 255.255.255.252\n"
    " ip address 10.9.9.1 255.255.255.0 secondary\n shutdown\n no shutdown\n speed 100\n!\n"
    "interface TenGigabitEthernet1\n mtu 9000\n shutdown\n bandwidth 5000\n"
    "interface Loopback 0\n ip address 172.16.0.2 255.255.255.0\n description second stanza\n"
    "router ospf 1\n no shutdown\n"
    "interface Tunnel0\n ip address 10.1.1.1 255.0.255.0\n ip address 10.2.2.2 255.255.255.0 secondary\n"
    "interface Vlan100"
)


def test_extract_matches_brute_force(spark):
    df = spark.createDataFrame([("f1", CONFIG), ("f1", CONFIG), ("f2", ""), ("f3", "interface Loopback9")],
                               "path string, text string")
    rows = extract_interfaces(df, ["path"]).collect()
    got = {(r["path"], r["interface"]): (r["admin_up"], r["description"], r["mtu"], r["primary_address"],
                                          r["primary_network"], list(r["all_prefixes"]), r["speed"], r["bandwidth"])
           for r in rows}
    expected = {("f1", k): v for k, v in brute_force(CONFIG).items()}
    expected.update({("f3", k): v for k, v in brute_force("interface Loopback9").items()})
    assert got == expected
    assert len(rows) == len(expected)


def test_policies(spark):
    rows = [("r1", "Loopback0", True, True, "172.16.0.1/32", ["172.16.0.1/32"]),
            ("r1", "Loopback1", True, True, "172.17.0.1/32", ["172.17.0.1/32"]),
            ("r1", "Loopback2", False, False, "172.16.0.2/32", ["172.16.0.2/32"]),
            ("r1", "Loopback3", True, True, None, []),
            ("r1", "Loopback4", True, True, "8.8.8.8/32", ["8.8.8.8/32", "9.9.9.9/32"]),
            ("r1", "GigabitEthernet1", True, True, "10.0.0.1/28", ["10.0.0.1/28"]),
            ("r1", "GigabitEthernet2", True, True, "10.0.0.5/30", ["10.0.0.5/30"]),
            ("r1", "TenGigabitEthernet1", True, True, "10.9.0.1/24", ["10.9.0.1/24"])]
    df = spark.createDataFrame(rows, "node string, interface string, active boolean, admin_up boolean, "
                                     "primary_address string, all_prefixes array<string>")
    default = {r["interface"] for r in design_violations(df).collect()}
    assert default == {"Loopback1", "Loopback2", "Loopback3"}
    shipped = {(r["iface_type"], r["interface"]) for r in policy_violations(df).collect()}
    assert shipped == {("Gig", "GigabitEthernet1"), ("Loop", "Loopback1"), ("Loop", "Loopback2"),
                       ("Loop", "Loopback3")}
    addr = {r["interface"]: (r["net_lo"], r["net_hi"], r["is_public"]) for r in with_addressing(df).collect()}
    assert addr["GigabitEthernet2"] == (int(ipaddress.ip_address("10.0.0.4")), int(ipaddress.ip_address("10.0.0.7")), False)
    assert addr["Loopback4"][2] is True and addr["Loopback3"] == (None, None, False)

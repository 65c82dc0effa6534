"""Rendering of the real intent compared with a direct Python rendering of the same documents."""

import json
import os

from netweave.functions.yamldoc import decode_text
from netweave.plans import document_jobs, intent_jobs


def _s(value):
    if isinstance(value, bool):
        return "true" if value else "false"
    return str(value)


def _line(*parts):
    return " ".join(_s(p) for p in parts if p is not None).rstrip(" ")


def _text(lines):
    return "".join(f"{x}\n" for x in lines)


def interface_lines(items):
    out = []
    for i in items:
        out.append(_line("interface", i.get("name")))
        if i.get("description") is not None:
            out.append(" " + _line("description", i["description"]))
        if i.get("ipv4") is not None:
            out.append(" " + _line("ip address", i["ipv4"], i.get("mask")))
        if i.get("mtu") is not None:
            out.append(" " + _line("mtu", int(i["mtu"])))
        out.append(" no shutdown" if i.get("enabled") else " shutdown")
        o = i.get("ospf_config")
        if o is not None:
            for key, words in (("area", "ip ospf 1 area"), ("net_type", "ip ospf network"), ("cost", "ip ospf cost"),
                               ("priority", "ip ospf priority"), ("key_chain", "ip ospf authentication key-chain")):
                if o.get(key) is not None:
                    value = int(o[key]) if key in ("cost", "priority") else o[key]
                    out.append(" " + _line(words, value))
        out.append("!")
    return out


def ospf_lines(o):
    out = ["router ospf 1", " no shutdown",
           " " + _line("auto-cost reference-bandwidth", int(o["ref_band"]) if o.get("ref_band") is not None else 10000),
           " " + _line("router-id", o.get("rid")), " ispf", " maximum-paths 16", " passive-interface default"]
    if o.get("ttl_sec_all"):
        out.append(" ttl-security all-interfaces")
    out += [" " + _line("no passive-interface", p.get("name")) for p in o.get("no_passives") or []]
    out += [" " + _line("network", n.get("ip"), "0.0.0.0 area", n.get("area")) for n in o.get("nets") or []]
    return out + ["!"]


def keychain_lines(chains):
    out = ["!"]
    for c in chains:
        out.append(_line("key chain", c.get("chainname")))
        if c.get("description") is not None:
            out.append(" " + _line("description", c["description"]))
        for k in c.get("keys") or []:
            out += [" " + _line("key", int(k["keyid"])), "  " + _line("key-string", k["key_string"]),
                    "    " + _line("cryptographic-algorithm", k["crypto_algorithm"])]
        out.append("!")
    return out


def test_rendering_matches_direct_rendering(spark, data_dir):
    base = os.path.join(data_dir, "sf0.01")
    bad = {(r["host"], r["section"]) for r in document_jobs.validate_documents(spark, base).collect()}
    docs = {}
    for r in document_jobs.attach_documents(spark, base).collect():
        if r["has_document"] and (r["host"], r["section"]) not in bad:
            docs.setdefault(r["host"], {})[r["section"]] = json.loads(decode_text(r["text"])[1])
    want_if, want_ospf, want_kc = {}, {}, {}
    for host, sections in docs.items():
        if sections.get("interfaces", {}).get("interfaces") is not None:
            want_if[host] = _text(interface_lines(sections["interfaces"]["interfaces"]))
        if sections.get("ospf", {}).get("ospf") is not None:
            want_ospf[host] = _text(ospf_lines(sections["ospf"]["ospf"]))
        if sections.get("keychains", {}).get("keychains") is not None:
            want_kc[host] = _text(keychain_lines(sections["keychains"]["keychains"]))
    got_if = {r["host"]: r["text"] for r in intent_jobs.render_interfaces(spark, base).collect()}
    got_ospf = {r["host"]: r["text"] for r in intent_jobs.render_ospf(spark, base).collect()}
    got_kc = {r["host"]: r["text"] for r in intent_jobs.render_keychains(spark, base).collect()}
    assert got_if == want_if
    assert got_ospf == want_ospf
    assert got_kc == want_kc
    fleet = {r["host"]: r["text"] for r in intent_jobs.render_fleet_configs(spark, base).collect()}
    assert fleet and all(t.startswith(f"!\nhostname {h}\n!\n") and t.endswith(" transport input ssh\n!\n")
                         for h, t in fleet.items())
    for host, text in fleet.items():
        assert want_if[host] + "!\n" in text
        if host in want_ospf:
            assert want_ospf[host] + "!\n" in text
        assert not any(line.endswith(" ") for line in text.split("\n"))

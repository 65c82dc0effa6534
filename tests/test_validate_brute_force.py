"""Validation of the real documents against a plain recursive validator written here."""

import ipaddress
import json
import os

from netweave.functions.yamldoc import decode_text
from netweave.operators.rules import CRYPTO_ALGORITHMS, OSPF_NET_TYPES, RULE_SETS
from netweave.plans import document_jobs

MASKS = set()
for n in range(33):
    net = ipaddress.IPv4Network(f"0.0.0.0/{n}")
    MASKS.add(str(net.netmask))
    MASKS.add(str(net.hostmask))


def _type_ok(value, kind):
    if kind == "string":
        return isinstance(value, str)
    if kind == "integer":
        return isinstance(value, int)
    if kind == "boolean":
        return isinstance(value, bool)
    if kind == "list":
        return isinstance(value, list)
    if kind == "dict":
        return isinstance(value, dict)
    if kind == "ipv4addr":
        if not isinstance(value, (str, int)):
            return False
        try:
            ipaddress.ip_address(value)
            return True
        except ValueError:
            return False
    if kind == "netmask":
        return isinstance(value, str) and value in MASKS
    if kind == "ospf_net_type":
        return isinstance(value, str) and value.lower() in OSPF_NET_TYPES
    if kind == "crypto_algorithm":
        return isinstance(value, str) and value.lower() in CRYPTO_ALGORITHMS
    raise AssertionError(kind)


def _join(path, key):
    return f"{path}.{key}" if path else key


def _check(value, rule, path, out):
    if value is None:
        out.add((path, "nullable", "null value not allowed"))
        return
    kind = rule["type"]
    if not _type_ok(value, kind):
        out.add((path, "type", f"must be of {kind} type"))
        return
    if kind == "integer":
        if "min" in rule and value < rule["min"]:
            out.add((path, "min", f"min value is {rule['min']}"))
        if "max" in rule and value > rule["max"]:
            out.add((path, "max", f"max value is {rule['max']}"))
    if kind == "string":
        if "minlength" in rule and len(value) < rule["minlength"]:
            out.add((path, "minlength", f"min length is {rule['minlength']}"))
        if "maxlength" in rule and len(value) > rule["maxlength"]:
            out.add((path, "maxlength", f"max length is {rule['maxlength']}"))
    if kind == "dict":
        _check_mapping(value, rule.get("schema", {}), path, out)
    if kind == "list":
        for i, item in enumerate(value):
            _check(item, rule["schema"], f"{path}[{i}]", out)


def _check_mapping(value, schema, path, out):
    for key, item in value.items():
        if key not in schema:
            out.add((_join(path, key), "unknown", "unknown field"))
        else:
            _check(item, schema[key], _join(path, key), out)
    for key, rule in schema.items():
        if rule.get("required") and key not in value:
            out.add((_join(path, key), "required", "required field"))


def expected_violations(pairs):
    found = set()
    for host, section, text, has_document in pairs:
        if not has_document:
            found.add((host, section, "", "missing_document", "document not found"))
            continue
        status, payload = decode_text(text)
        if status != "ok":
            found.add((host, section, "", "parse_error", f"document cannot be decoded: {status}"))
            continue
        out = set()
        _check_mapping(json.loads(payload), RULE_SETS[section], "", out)
        found |= {(host, section, *v) for v in out}
    return found


def test_validation_matches_plain_validator(spark, data_dir):
    base = os.path.join(data_dir, "sf0.01")
    pairs = [(r["host"], r["section"], r["text"], r["has_document"])
             for r in document_jobs.attach_documents(spark, base).collect()]
    got = {tuple(r) for r in document_jobs.validate_documents(spark, base).collect()}
    assert got == expected_violations(pairs)
    assert len(got) > 50

"""The three section rule sets and their vocabularies, as plain data, and rule books read from files.

A rule maps a field to its constraints: ``type``, ``required``, ``min``/``max``
(inclusive integer bounds), ``minlength``/``maxlength`` (inclusive, in code
points), and ``schema`` (the rules of a dict's fields, or of a list's elements).
Fields are optional unless required; undeclared keys and explicit nulls are
errors everywhere.

A *rule book* joins rule sets with the vocabularies and value types that they name.
``read_rule_book`` loads one from YAML files, so rules can be edited without touching code.
"""

from __future__ import annotations

import json
from collections.abc import Callable, Mapping
from typing import NamedTuple

from pyspark.sql import Column, SparkSession

from netweave.functions.yamldoc import decode_text, rule_key

SECTIONS = ["interfaces", "ospf", "keychains"]

# OSPF network types accepted after lower-casing.
OSPF_NET_TYPES = [
    "point-to-point",
    "point-to-multipoint",
    "broadcast",
    "non broadcast",
    "point-to-multipoint non broadcast",
    "loopback",
]
# Key chain algorithms accepted after lower-casing.
CRYPTO_ALGORITHMS = ["hmac-sha-1", "hmac-sha-256", "hmac-sha-384", "hmac-sha-512", "md5"]

INTERFACES_RULES = {
    "interfaces": {
        "type": "list",
        "schema": {
            "type": "dict",
            "schema": {
                "name": {"type": "string"},
                "ipv4": {"type": "ipv4addr"},
                "mask": {"type": "netmask"},
                "mtu": {"type": "integer", "min": 1000, "max": 9000},
                "description": {"type": "string", "minlength": 2, "maxlength": 40},
                "enabled": {"type": "boolean", "required": True},
                "ospf_config": {
                    "type": "dict",
                    "schema": {
                        "area": {"type": "ipv4addr"},
                        "net_type": {"type": "ospf_net_type"},
                        "cost": {"type": "integer", "min": 1, "max": 1000},
                        "priority": {"type": "integer", "min": 0, "max": 255},
                        "key_chain": {"type": "string"},
                    },
                },
            },
        },
    }
}

OSPF_RULES = {
    "ospf": {
        "type": "dict",
        "schema": {
            "rid": {"type": "ipv4addr", "required": True},
            "ref_band": {"type": "integer", "min": 1000, "max": 10000},
            "no_passives": {
                "type": "list",
                "schema": {"type": "dict", "schema": {"name": {"type": "string"}}},
            },
            "ttl_sec_all": {"type": "boolean"},
            "nets": {
                "type": "list",
                "schema": {
                    "type": "dict",
                    "schema": {
                        "ip": {"type": "ipv4addr", "required": True},
                        "area": {"type": "ipv4addr", "required": True},
                    },
                },
            },
        },
    }
}

KEYCHAINS_RULES = {
    "keychains": {
        "type": "list",
        "schema": {
            "type": "dict",
            "schema": {
                "chainname": {"type": "string", "required": True},
                "description": {"type": "string", "minlength": 2, "maxlength": 40},
                "keys": {
                    "type": "list",
                    "schema": {
                        "type": "dict",
                        "schema": {
                            "keyid": {"type": "integer", "required": True},
                            "key_string": {"type": "string", "required": True},
                            "crypto_algorithm": {"type": "crypto_algorithm", "required": True},
                        },
                    },
                },
            },
        },
    }
}

RULE_SETS = {"interfaces": INTERFACES_RULES, "ospf": OSPF_RULES, "keychains": KEYCHAINS_RULES}


#: The vocabulary that each vocabulary type accepts, by its name in vocabulary files.
VOCABULARY_NAMES = {"ospf_net_type": "ospf_nets", "crypto_algorithm": "crypto_algorithms"}
#: Types that need no vocabulary; ``netweave.operators.validate`` says what they accept.
BUILT_IN_TYPES = ("string", "integer", "boolean", "list", "dict", "ipv4addr", "netmask")
CONSTRAINTS = ("type", "required", "min", "max", "minlength", "maxlength", "schema")


class RuleBook(NamedTuple):
    """What documents are checked against.

    ``types`` adds value types: each maps a value (see ``netweave.operators.validate.Value``)
    to a Boolean Column that says whether it has the type.
    """

    sections: Mapping[str, dict] = RULE_SETS
    vocabularies: Mapping[str, list[str]] = {"ospf_net_type": OSPF_NET_TYPES, "crypto_algorithm": CRYPTO_ALGORITHMS}
    types: Mapping[str, Callable[[NamedTuple], Column]] = {}

    def checked(self) -> RuleBook:
        """This book, or an error that names a rule or type that does not exist."""
        types = {*BUILT_IN_TYPES, *self.vocabularies, *self.types}

        def visit(rule: object, path: str) -> None:
            if not isinstance(rule, Mapping):
                raise ValueError(f"rules of {path}: expected a mapping of constraints")
            unknown = set(rule) - set(CONSTRAINTS)
            if unknown:
                raise ValueError(f"rules of {path}: unknown rule {sorted(unknown)}")
            if rule.get("type") not in types:
                raise ValueError(f"rules of {path}: unknown type {rule.get('type')!r}")
            for name in ("min", "max", "minlength", "maxlength"):
                if not isinstance(rule.get(name, 0), int):
                    raise ValueError(f"rules of {path}: {name} must be an integer")
            if "schema" in rule and rule["type"] == "dict":
                for key, child in rule["schema"].items():
                    visit(child, f"{path}.{key}")
            elif "schema" in rule:
                visit(rule["schema"], f"{path}[]")

        for section, fields in self.sections.items():
            for key, rule in fields.items():
                visit(rule, f"{section}: {key}")
        return self


DEFAULT_RULES = RuleBook()


def read_rule_book(spark: SparkSession, rules: str, vocabularies: str,
                   types: Mapping[str, Callable[[NamedTuple], Column]] | None = None) -> RuleBook:
    """The rule book in YAML files: ``S_schema.yml`` for each section S in the folder ``rules``, and a vocabulary file.

    The vocabulary file maps names to lists of words. A vocabulary is a type by its own name;
    ``VOCABULARY_NAMES`` lists those whose type is called otherwise. Unknown rules and types
    are refused.
    """
    def read(path: str) -> dict[str, dict]:
        found = {}
        for row in spark.read.text(path, wholetext=True).selectExpr("_metadata.file_name as name", "value").collect():
            status, content = decode_text(row["value"])
            if status != "ok":
                raise ValueError(f"{row['name']} cannot be read: {status}")
            found[row["name"]] = json.loads(content)
        return found

    sections = {name.removesuffix("_schema.yml"): fields for name, fields in read(f"{rules}/*_schema.yml").items()}
    type_names = {v: k for k, v in VOCABULARY_NAMES.items()}
    words = {type_names.get(name, name): [str(w).lower() for w in entries]
             for content in read(vocabularies).values() for name, entries in content.items()}
    return RuleBook(sections, words, types or {}).checked()


def write_rule_book(spark: SparkSession, book: RuleBook, folder: str) -> None:
    """Write a rule book's rule sets and vocabularies as YAML files to edit: ``rules/S_schema.yml`` and ``vocabularies.yml``."""
    import yaml

    files = {f"rules/{section}_schema.yml": fields for section, fields in book.sections.items()}
    files["vocabularies.yml"] = {VOCABULARY_NAMES.get(name, name): list(words) for name, words in book.vocabularies.items()}
    for name, content in files.items():
        path = spark._jvm.org.apache.hadoop.fs.Path(f"{folder}/{name}")
        out = path.getFileSystem(spark._jsc.hadoopConfiguration()).create(path, True)
        try:
            out.write(bytearray(yaml.safe_dump(content, sort_keys=False, explicit_start=True).encode()))
        finally:
            out.close()


def flatten_rules(rule_sets: dict = RULE_SETS) -> dict[str, dict]:
    """Rules by schema path: ``interfaces[].ospf_config.cost`` style keys.

    Each entry holds the field's constraints plus ``fields`` (declared keys of a
    dict), ``required_fields`` and ``top``, the root key that it belongs to. The root path
    ``""`` is a dict that declares the section keys.
    """
    table: dict[str, dict] = {}

    def visit(spath: str, rule: dict, top: str | None) -> None:
        entry = {k: v for k, v in rule.items() if k != "schema"}
        entry["top"] = top
        schema = rule.get("schema")
        if rule.get("type") == "dict" and schema is not None:
            entry["fields"] = list(schema)
            entry["required_fields"] = [k for k, r in schema.items() if r.get("required")]
            for key, child in schema.items():
                visit(f"{spath}.{rule_key(key)}" if spath else rule_key(key), child, top or key)
        elif rule.get("type") == "list" and schema is not None:
            visit(f"{spath}[]", schema, top)
        table[spath] = entry

    root_schema = {}
    for rules in rule_sets.values():
        root_schema.update(rules)
    visit("", {"type": "dict", "schema": root_schema}, None)
    return table


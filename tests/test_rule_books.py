"""Rules, vocabularies and value types from outside. The documents are made up."""

import pytest

from netweave.operators.rules import DEFAULT_RULES, RuleBook, read_rule_book, write_rule_book
from netweave.plans.document_jobs import violations_of
from netweave.sources.intent import decode_documents


def _found(spark, docs, book):
    frame = spark.createDataFrame([(str(i), "interfaces", t, True) for i, t in enumerate(docs)],
                                  "host string, section string, text string, has_document boolean")
    return sorted((r.host, r.path, r.rule, r.message) for r in violations_of(decode_documents(frame), book).collect())


DOCS = ["interfaces:\n  - {enabled: true, mtu: 9100, ipv4: 8.8.8.8, ospf_config: {net_type: nbma, cost: 0}}\n",
        "interfaces:\n  - {mtu: '1', description: x, other: 1}\n", "interfaces: [null, 5]\n"]


def test_written_rules_read_back_the_same(spark, tmp_path):
    write_rule_book(spark, DEFAULT_RULES, str(tmp_path))
    book = read_rule_book(spark, f"{tmp_path}/rules", f"{tmp_path}/vocabularies.yml")
    assert book.sections == DEFAULT_RULES.sections and book.vocabularies == dict(DEFAULT_RULES.vocabularies)
    assert _found(spark, DOCS, book) == _found(spark, DOCS, DEFAULT_RULES) != []


def test_edited_files_and_own_types(spark, tmp_path):
    (tmp_path / "rules").mkdir()
    (tmp_path / "rules" / "interfaces_schema.yml").write_text(
        "interfaces:\n  type: list\n  schema:\n    type: dict\n    schema:\n      mtu: {type: even}\n"
        "      colour: {type: colours, required: true}\n      a.b: {type: integer, max: 3}\n")
    (tmp_path / "words.yml").write_text("colours: [Red, green]\n")
    own = {"even": lambda v: (v.kind == "integer") & (v.text.cast("long") % 2 == 0)}
    book = read_rule_book(spark, f"{tmp_path}/rules", f"{tmp_path}/words.yml", own)
    docs = ["interfaces: [{mtu: 2, colour: RED, a.b: 3}]", "interfaces: [{mtu: 3, colour: blue, a.b: 4}]",
            "interfaces: [{a: {b: 9}}]"]
    assert _found(spark, docs, book) == [
        ("1", "interfaces[0].a.b", "max", "max value is 3"),
        ("1", "interfaces[0].colour", "type", "must be of colours type"),
        ("1", "interfaces[0].mtu", "type", "must be of even type"),
        ("2", "interfaces[0].a", "unknown", "unknown field"), ("2", "interfaces[0].colour", "required", "required field")]


def test_unknown_rules_and_types_are_refused():
    for rule, text in (({"type": "colour"}, "unknown type"), ({"type": "string", "maximum": 1}, "unknown rule"),
                       ({"type": "integer", "max": "9"}, "must be an integer")):
        with pytest.raises(ValueError, match=text):
            RuleBook({"ospf": {"ospf": {"type": "dict", "schema": {"x": rule}}}}).checked()

"""Rule-set validation of decoded documents: every value looks up its rule.

The decode lists a document's values with their path (``interfaces[2].ospf_config.cost``)
and rule path (``interfaces[].ospf_config.cost``). One explode turns them into rows; each row
finds its constraints in a literal map and yields its violations. So the plan has one step
however deep the rules go, no shuffle, and finds every error of every document in one pass.

A value below one that has the wrong type or is not declared has no rule path of its own in
the rule set, so it is not checked.
"""

from __future__ import annotations

import json
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from netweave.functions.address import VALID_MASKS, is_ipv4_text, is_ipv6_text
from netweave.operators.rules import DEFAULT_RULES, SECTIONS, RuleBook, flatten_rules

VIOLATION_TYPE = "array<struct<path:string,rule:string,message:string,check:string>>"
_RULE_TYPE = ("struct<type:string,top:string,min:decimal(38,0),max:decimal(38,0),minlength:int,maxlength:int,"
              "fields:array<string>,required_fields:array<string>>")
_LARGEST = "9" * 38


class Value(NamedTuple):
    """A value in a document, for types to look at.

    ``kind`` is what YAML says: string, integer, boolean, float, list or dict. ``text`` is the
    text of a string, or the digits of an integer or boolean (1 and 0).
    """

    kind: Column
    text: Column


def _is_string(v: Value) -> Column:
    return v.kind == "string"


def _is_integer(v: Value) -> Column:
    return v.kind.isin("integer", "boolean")


def _is_address(v: Value) -> Column:
    """IPv4 or IPv6 text, or an integer that fits into 128 bits."""
    most = str(2 ** 128 - 1)
    fits = ~v.text.startswith("-") & ((F.length(v.text) < len(most)) | ((F.length(v.text) == len(most)) & (v.text <= most)))
    return (_is_string(v) & (is_ipv4_text(v.text) | is_ipv6_text(v.text))) | (_is_integer(v) & fits)


TYPES = {
    "string": _is_string,
    "integer": _is_integer,
    "boolean": lambda v: v.kind == "boolean",
    "list": lambda v: v.kind == "list",
    "dict": lambda v: v.kind == "dict",
    "ipv4addr": _is_address,
    "netmask": lambda v: _is_string(v) & v.text.isin(*VALID_MASKS),
}


def _has_type(name: Column, value: Value, book: RuleBook, used: set[str]) -> Column:
    tests = dict(TYPES)
    for vocabulary, words in book.vocabularies.items():
        tests[vocabulary] = lambda v, words=words: _is_string(v) & F.lower(v.text).isin(*words)
    tests |= book.types
    result = F.lit(False)
    for known in sorted(used):
        result = F.when(name == known, F.coalesce(tests[known](value), F.lit(False))).otherwise(result)
    return result


def _viol(path: Column, rule: str, message: Column, check: Column) -> Column:
    return F.struct(path.alias("path"), F.lit(rule).alias("rule"), message.alias("message"),
                    check.cast("string").alias("check"))


def _is_root() -> Column:
    return F.col("n.rule") == ""


def _value_violations(book: RuleBook, used: set[str]) -> Column:
    """The violations of the value ``n`` under its rule ``r``."""
    n, r = F.col("n"), F.col("r")
    path, value = n["path"], Value(n["kind"], n["text"])
    none = F.array().cast(VIOLATION_TYPE)

    def bound(rule: str, broken: Column, text: str) -> Column:
        return F.when(broken, _viol(path, rule, F.concat(F.lit(text), r[rule].cast("string")), r["type"]))

    def of_keys(keys: Column, rule: str, message: str, check: str | None) -> Column:
        return F.transform(keys, lambda k: _viol(F.when(path == "", k).otherwise(F.concat(path, F.lit("."), k)),
                                                 rule, F.lit(message), F.lit(check)))

    # Of an integer wider than a decimal only the sign matters for bounds.
    number = F.coalesce(value.text.try_cast("decimal(38,0)"), F.when(value.text.startswith("-"), F.lit(f"-{_LARGEST}"))
                        .otherwise(F.lit(_LARGEST)).cast("decimal(38,0)"))
    size = F.length(value.text)
    declared = F.when(_is_root(), F.col("root_keys")).otherwise(r["fields"])
    in_dict = F.concat(of_keys(F.array_except(n["keys"], declared), "unknown", "unknown field", None),
                       of_keys(F.array_except(r["required_fields"], n["keys"]), "required", "required field", "required"))
    found = (
        F.when(n["kind"] == "null", F.array(_viol(path, "nullable", F.lit("null value not allowed"), r["type"])))
        .when(~_has_type(r["type"], value, book, used),
              F.array(_viol(path, "type", F.concat(F.lit("must be of "), r["type"], F.lit(" type")), r["type"])))
        .when(n["kind"] == "dict", in_dict)
        .when(_is_integer(value) & (r["min"].isNotNull() | r["max"].isNotNull()),
              F.array_compact(F.array(bound("min", number < r["min"], "min value is "),
                                      bound("max", number > r["max"], "max value is "))))
        .when(_is_string(value) & (r["minlength"].isNotNull() | r["maxlength"].isNotNull()),
              F.array_compact(F.array(bound("minlength", size < r["minlength"], "min length is "),
                                      bound("maxlength", size > r["maxlength"], "max length is "))))
        .otherwise(none))
    checked = r.isNotNull() & (_is_root() | F.array_contains(F.col("root_keys"), r["top"]))
    return F.when(checked, found.cast(VIOLATION_TYPE)).otherwise(none)


def evaluate(docs: DataFrame, keys: list[str], root_keys: Column | None = None, book: RuleBook = DEFAULT_RULES,
             document_errors: Column | None = None) -> DataFrame:
    """(keys..., json, viol) for every value of every decoded document: the violations that it has.

    The value that is the document itself also has the ``json`` of all. See
    ``document_violations`` for the other arguments.
    """
    rules = flatten_rules(book.sections)
    table = F.from_json(F.lit(json.dumps(rules)), f"map<string,{_RULE_TYPE}>")
    errors = F.lit(None) if document_errors is None else document_errors
    roots = F.array(F.col("section")) if root_keys is None else root_keys
    values = docs.select(*keys, roots.alias("root_keys"), errors.cast(VIOLATION_TYPE).alias("errors"),
                         F.explode("nodes").alias("n"))
    ruled = values.select("*", F.element_at(table, F.col("n.rule")).alias("r"))
    viol = F.when(F.col("errors").isNotNull(), F.col("errors")).otherwise(
        _value_violations(book, {r["type"] for r in rules.values()}))
    return ruled.select(*keys, F.when(_is_root(), F.col("n.text")).alias("json"), viol.alias("viol"))


def document_violations(docs: DataFrame, keys: list[str], root_keys: Column | None = None,
                        book: RuleBook = DEFAULT_RULES, document_errors: Column | None = None) -> DataFrame:
    """Every rule violation of every decoded document: keys, path, rule, message, check.

    ``root_keys`` (an array column) names the keys allowed at the document root;
    by default the document's own ``section``. ``check`` is the failing field's
    declared type (for type, bound and length rows), which lets callers pick out
    the address, mask and vocabulary checks. ``document_errors`` (an array of
    ``struct<path, rule, message, check>``) reports a document-level error such
    as a missing or undecodable document, which then is the only one of its document.
    """
    found = evaluate(docs, keys, root_keys, book, document_errors)
    # For a plain explode Spark infers a filter on its input, which evaluates all checks twice.
    return (found.select(*keys, F.explode_outer("viol").alias("x")).where("x is not null")
            .select(*keys, "x.path", "x.rule", "x.message", "x.check"))


def all_sections_root() -> Column:
    """Root keys of a whole-device document: every section."""
    return F.array(*[F.lit(s) for s in SECTIONS])

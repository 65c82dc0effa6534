"""Batched YAML → JSON decode, the one Python step on executors.

Documents are decoded with YAML 1.2 core-schema rules: only true/false (any
case) are booleans, so ``yes`` stays a string; ``010`` is the integer 10;
timestamps stay strings; a repeated mapping key is an error. The result is a
status and, for mappings, JSON text that Spark turns into a ``VARIANT`` with
``parse_json``, and a flat list of all values for validation. Floats are written with an exponent so that they come out as
DOUBLE in the variant and can never pass for integers.

Statuses: ``ok``, ``unreadable`` (null text), ``empty`` (nothing but white
space, comments and an optional ``---``), ``invalid`` (not valid YAML), and
``not_mapping`` (the top level is a list or a scalar).
"""

from __future__ import annotations

import json
import math
import re
import sys
from collections.abc import Iterator

import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import cloudpickle
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

#: Every value of a document in document order, the document itself first with its JSON as text.
NODES_TYPE = "array<struct<path:string,rule:string,kind:string,text:string,keys:array<string>>>"
DECODE_TYPE = f"struct<status:string,nodes:{NODES_TYPE}>"

#: Text whose values a task holds at once; a longer document stands alone.
PORTION_BYTES = 1 << 18

_LOADER = None


def _build_loader():
    import yaml
    from yaml.constructor import ConstructorError, SafeConstructor
    from yaml.cyaml import CParser
    from yaml.resolver import BaseResolver

    class CoreResolver(BaseResolver):
        """Implicit tags of the YAML 1.2 core schema."""

    CoreResolver.add_implicit_resolver(
        "tag:yaml.org,2002:bool", re.compile(r"^(?:[Tt][Rr][Uu][Ee]|[Ff][Aa][Ll][Ss][Ee])$"), list("tTfF"))
    CoreResolver.add_implicit_resolver(
        "tag:yaml.org,2002:null", re.compile(r"^(?:~|null|Null|NULL|)$"), ["~", "n", "N", ""])
    CoreResolver.add_implicit_resolver(
        "tag:yaml.org,2002:int", re.compile(r"^(?:[-+]?[0-9]+|0o[0-7]+|0x[0-9a-fA-F]+)$"), list("-+0123456789"))
    CoreResolver.add_implicit_resolver(
        "tag:yaml.org,2002:float",
        re.compile(r"^(?:[-+]?(?:\.[0-9]+|[0-9]+(?:\.[0-9]*)?)(?:[eE][-+]?[0-9]+)?"
                   r"|[-+]?\.(?:inf|Inf|INF)|\.(?:nan|NaN|NAN))$"),
        list("-+0123456789."))

    class CoreConstructor(SafeConstructor):
        def construct_yaml_bool(self, node):
            return self.construct_scalar(node).lower() == "true"

        def construct_yaml_int(self, node):
            value = self.construct_scalar(node)
            digits, base = (value[2:], {"0o": 8, "0x": 16}[value[:2]]) if value[:2] in ("0o", "0x") else (value, 10)
            number = int(digits, base)
            self.needs_care |= abs(number) >= WIDE
            return number

        def construct_yaml_float(self, node):
            self.needs_care = True
            value = self.construct_scalar(node).lower()
            if value.endswith(".inf"):
                return -math.inf if value.startswith("-") else math.inf
            if value == ".nan":
                return math.nan
            return float(value)

        def construct_mapping(self, node, deep=False):
            seen = set()
            for key_node, _ in node.value:
                key = self.construct_object(key_node, deep=True)
                try:
                    hashed = (type(key).__name__, key)
                    hash(hashed)
                except TypeError:
                    raise ConstructorError(None, None, "unhashable key", key_node.start_mark)
                if hashed in seen:
                    raise ConstructorError(None, None, "repeated key", key_node.start_mark)
                seen.add(hashed)
            return super().construct_mapping(node, deep=deep)

    CoreConstructor.add_constructor("tag:yaml.org,2002:bool", CoreConstructor.construct_yaml_bool)
    CoreConstructor.add_constructor("tag:yaml.org,2002:int", CoreConstructor.construct_yaml_int)
    CoreConstructor.add_constructor("tag:yaml.org,2002:float", CoreConstructor.construct_yaml_float)

    # libyaml's parser is required: PyYAML's own one accepts slightly different texts.
    class CoreLoader(CParser, CoreConstructor, CoreResolver):
        def __init__(self, stream):
            CParser.__init__(self, stream)
            CoreConstructor.__init__(self)
            CoreResolver.__init__(self)

    return CoreLoader, yaml.YAMLError


_BIG = "1.7976931348623157e308"

#: Spark's widest decimal has 38 digits. JSON holds wider integers as text, so that no digit is lost.
WIDE = 10 ** 38


def _key_text(key) -> str:
    if isinstance(key, str):
        return key
    if isinstance(key, bool):
        return "true" if key else "false"
    if key is None:
        return "null"
    return str(key)


def _to_json(value, out: list) -> None:
    if value is None:
        out.append("null")
    elif isinstance(value, bool):
        out.append("true" if value else "false")
    elif isinstance(value, int):
        out.append(str(value) if abs(value) < WIDE else f'"{value}"')
    elif isinstance(value, float):
        if math.isnan(value) or math.isinf(value):
            out.append(("-" if value < 0 else "") + _BIG)
        else:
            text = repr(value)
            out.append(text if ("e" in text or "E" in text) else text + "e0")
    elif isinstance(value, str):
        out.append(json.dumps(value, ensure_ascii=False))
    elif isinstance(value, dict):
        out.append("{")
        for i, (k, v) in enumerate(value.items()):
            if i:
                out.append(",")
            out.append(json.dumps(_key_text(k), ensure_ascii=False))
            out.append(":")
            _to_json(v, out)
        out.append("}")
    elif isinstance(value, (list, tuple)):
        out.append("[")
        for i, v in enumerate(value):
            if i:
                out.append(",")
            _to_json(v, out)
        out.append("]")
    else:
        out.append(json.dumps(str(value), ensure_ascii=False))


def _is_blank(text: str) -> bool:
    """Nothing but white space and comments, after an optional ``---``."""
    content = [line.strip() for line in text.splitlines()]
    content = [line for line in content if line and not line.startswith("#")]
    if content and (content[0] == "---" or content[0].startswith("--- #")):
        content = content[1:]
    return not content


def load_mapping(text) -> tuple[str, dict | None, bool]:
    """Load one document → (status, mapping or None, whether it holds floats or wide integers)."""
    global _LOADER
    if text is None:
        return "unreadable", None, False
    if _is_blank(text):
        return "empty", None, False
    if _LOADER is None:
        _LOADER = _build_loader()
    loader_cls, yaml_error = _LOADER
    loader = loader_cls(text)
    loader.needs_care = False
    try:
        node = loader.get_single_node()
        if node is None:
            return "empty", None, False
        data = loader.construct_document(node)
    except (yaml_error, RecursionError, ValueError, TypeError):
        return "invalid", None, False
    finally:
        getattr(loader, "dispose", lambda: None)()
    return ("ok", data, loader.needs_care) if isinstance(data, dict) else ("not_mapping", None, False)


def decode_text(text):
    """Decode one document → (status, json or None)."""
    status, data, needs_care = load_mapping(text)
    return _json_of(data, needs_care) if status == "ok" else (status, None)


def _json_of(data: dict, needs_care: bool) -> tuple[str, str | None]:
    if not needs_care:
        # No float or wide integer anywhere: the C encoder writes exactly what the slow path would.
        try:
            return "ok", json.dumps(data, ensure_ascii=False, separators=(",", ":"))
        except (TypeError, ValueError, RecursionError):
            pass
    out: list = []
    try:
        _to_json(data, out)
    except RecursionError:
        return "invalid", None
    return "ok", "".join(out)


def rule_key(key: str) -> str:
    """A key as it stands in a rule path, told apart from nested keys and list elements."""
    return key.replace(".", "\\.").replace("[", "\\[") if key else "\\"


def list_values(data: dict, payload: str) -> list[tuple]:
    """(path, rule path, kind, text, keys) of the document (with its JSON) and every value in it, in document order.

    ``interfaces[2].mtu`` has the rule path ``interfaces[].mtu``. Integers and booleans (1 and 0)
    have their decimal text.
    """
    rows = []
    _visit(data, "", "", payload, rows)
    return rows


def _visit(value, path: str, rule: str, payload: str, rows: list[tuple]) -> None:
    # Not a closure: one that calls itself would keep the rows of every document in memory until a garbage collection.
    if isinstance(value, dict):
        keys = [_key_text(k) for k in value]
        rows.append((path, rule, "dict", None if rule else payload, keys))
        for key, item in zip(keys, value.values()):
            _visit(item, f"{path}.{key}" if path else key, f"{rule}.{rule_key(key)}" if rule else rule_key(key), payload, rows)
    elif isinstance(value, (list, tuple)):
        rows.append((path, rule, "list", None, None))
        for i, item in enumerate(value):
            _visit(item, f"{path}[{i}]", rule + "[]", payload, rows)
    elif value is None:
        rows.append((path, rule, "null", None, None))
    elif isinstance(value, int):
        rows.append((path, rule, "boolean" if isinstance(value, bool) else "integer", str(int(value)), None))
    elif isinstance(value, float):
        rows.append((path, rule, "float", None, None))
    else:
        rows.append((path, rule, "string", str(value), None))


def well_formed(text) -> bool:
    """Whether a text is valid YAML, of one document or several."""
    global _LOADER
    if text is None:
        return False
    if _is_blank(text):
        return True
    if _LOADER is None:
        _LOADER = _build_loader()
    loader_cls, yaml_error = _LOADER
    loader = loader_cls(text)
    loader.needs_care = False
    try:
        while loader.check_node():
            loader.construct_document(loader.get_node())
    except (yaml_error, RecursionError, ValueError, TypeError):
        return False
    finally:
        getattr(loader, "dispose", lambda: None)()
    return True


def _well_formed_batch(texts: pd.Series) -> pd.Series:
    return texts.map(lambda text: well_formed(None if pd.isna(text) else text)).astype(bool)


def _decode_batch(texts: pa.Array) -> pa.Array:
    statuses, ends, rows = [], [0], []
    for text in texts.to_pylist():
        status, data, needs_care = load_mapping(text)
        if status == "ok":
            status, payload = _json_of(data, needs_care)
        rows += list_values(data, payload) if status == "ok" else [("", "", status, None, None)]
        statuses.append(status)
        ends.append(len(rows))
    columns = list(zip(*rows)) if rows else [()] * 5
    kinds = [pa.string()] * 4 + [pa.list_(pa.string())]
    nodes = pa.StructArray.from_arrays([pa.array(c, t) for c, t in zip(columns, kinds)],
                                       ["path", "rule", "kind", "text", "keys"])
    return pa.StructArray.from_arrays(
        [pa.array(statuses, pa.string()), pa.ListArray.from_arrays(pa.array(ends, pa.int32()), nodes)], ["status", "nodes"])


def _decode_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
    """Decode the texts in portions, as their values take many times the memory of the text."""
    for texts in batches:
        sizes = pc.fill_null(pc.binary_length(texts), 0).to_pylist()
        start = held = 0
        for i, size in enumerate(sizes):
            if held and held + size > PORTION_BYTES:
                yield _decode_batch(texts.slice(start, i - start))
                start, held = i, 0
            held += size
        if start < len(sizes):
            yield _decode_batch(texts.slice(start))


# Executors receive this module by value, so they need only PyYAML and pandas,
# not an installed copy of the package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

well_formed_yaml = F.pandas_udf(_well_formed_batch, T.BooleanType())


def decode_yaml(text: Column) -> Column:
    """``struct<status, nodes>`` for a column of YAML text.

    ``nodes`` lists the document's values for validation; a text without a document has a
    single node whose kind is the status.
    """
    # Marked as not deterministic so that Spark never evaluates the decode twice, once for a
    # filter on its status and once for its content.
    return F.arrow_udf(_decode_batches, DECODE_TYPE).asNondeterministic()(text)


def document_json(nodes: Column) -> Column:
    """The JSON of a decoded document; null where there is none."""
    return F.get(nodes, F.lit(0))["text"]

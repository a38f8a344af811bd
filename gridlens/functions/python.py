"""Scalar pandas UDFs for two operations that have no Spark built-in."""

from __future__ import annotations

import json
import re
import sys
import unicodedata
from collections import Counter

from pyspark import cloudpickle
from pyspark.sql import Column
from pyspark.sql.functions import pandas_udf

# Pickle this module by value so that executors don't need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# Objects are parsed as tuples of key-value pairs to preserve duplicate keys.
_JSON_TYPES = {
    tuple: "object",
    list: "array",
    str: "string",
    float: "number",
    bool: "boolean",
    type(None): "null",
}


def _reject_json_constant(name: str):
    raise ValueError(f"{name} is not JSON")


def _parse_json(text: str):
    return json.loads(
        text,
        object_pairs_hook=tuple,
        parse_int=float,
        parse_constant=_reject_json_constant,
    )


def _parse_deep_json(text: str):
    """Parse JSON nested beyond the recursion limit, one array or object at a time, innermost first."""

    def parse_container(tokens: list[str], children: list):
        value = _parse_json("".join(tokens))
        child_iter = iter(children)
        if type(value) is tuple:
            return tuple(
                (name, next(child_iter) if member == [] else member)
                for name, member in value
            )
        return [next(child_iter) if element == [] else element for element in value]

    stack = [(["["], [])]
    for token in re.findall(r'"(?:[^"\\]|\\.)*+"?|[][{}]|[^][{}"]+', text, re.DOTALL):
        if token in ("[", "{"):
            stack[-1][0].append("[]")
            stack.append(([], []))
        stack[-1][0].append(token)
        if token in ("]", "}") and len(stack) > 1:
            value = parse_container(*stack.pop())
            stack[-1][1].append(value)
    ((tokens, children),) = stack
    (document,) = parse_container([*tokens, "]"], children)
    return document


def _count_members(body: str) -> list[tuple[str, str, int]]:
    try:
        try:
            document = _parse_json(body)
        except RecursionError:
            document = _parse_deep_json(body)
    except ValueError:
        return []
    counts = Counter()
    stack = [("", document)] if type(document) is tuple else []
    while stack:
        prefix, container = stack.pop()
        if type(container) is list:
            stack.extend(
                (prefix, element)
                for element in container
                if type(element) in (tuple, list)
            )
            continue
        for name, value in container:
            counts[prefix + name, type(value)] += 1
            if type(value) in (tuple, list):
                stack.append((f"{prefix}{name}.", value))
    # A JSON escape can produce a lone surrogate, which cannot be encoded as UTF-8.
    return [
        (path.encode(errors="replace").decode(), _JSON_TYPES[value_type], n)
        for (path, value_type), n in counts.items()
    ]


def _normalize_label(label: str) -> str:
    unaccented = "".join(
        c
        for c in unicodedata.normalize("NFD", label)
        if not unicodedata.category(c).startswith("M")
    )
    return " ".join(word for word in unaccented.lower().split(" ") if word)


def json_members(body: str) -> Column:
    """Count the members of a JSON object, at any depth, by dotted ``path`` and ``json_type``.

    Returns an empty array if the input is not a single JSON object. The column must not be null.
    """
    return_type = "ARRAY<STRUCT<path: STRING, json_type: STRING, n: BIGINT>>"
    return pandas_udf(lambda bodies: bodies.map(_count_members), return_type)(body)


def folded(label: str) -> Column:
    """Normalise a label: strip accents, lowercase, and trim and collapse spaces. The column must not be null."""
    return pandas_udf(lambda labels: labels.map(_normalize_label), "STRING")(label)

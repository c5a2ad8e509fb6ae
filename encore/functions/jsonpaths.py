"""Where the values of a JSON text stand, and of which type they are."""

from __future__ import annotations

import json
from collections import Counter

import pyarrow as pa
from pyspark.sql import functions as F
from pyspark.sql import types as T

from encore.functions.filetext import reject_constant

_TYPES = {dict: "object", list: "array", str: "string", int: "number", float: "number", bool: "boolean", type(None): "null"}


def typed_paths(text: str) -> Counter:
    """How often each (path, type) occurs; nothing for a text that isn't one JSON value."""
    try:
        open_values = [("$", json.loads(text, parse_constant=reject_constant))]
    except (ValueError, RecursionError):
        return Counter()
    found = Counter()
    while open_values:
        path, value = open_values.pop()
        found[path, _TYPES[type(value)]] += 1
        if isinstance(value, dict):
            open_values += [(f"{path}.{name}", x) for name, x in value.items()]
        elif isinstance(value, list):
            open_values += [(f"{path}[]", x) for x in value]
    return found


@F.arrow_udf(T.ArrayType(T.StructType().add("path", "string").add("type", "string").add("occurrences", "long")))
def json_paths(texts: pa.Array) -> pa.Array:
    """``typed_paths`` of each text."""
    rows = [[{"path": p, "type": t, "occurrences": n} for (p, t), n in typed_paths(x or "").items()] for x in texts.to_pylist()]
    return pa.array(rows, pa.list_(pa.struct([("path", pa.string()), ("type", pa.string()), ("occurrences", pa.int64())])))

"""Records of whole CSV and JSON files held as text."""

from __future__ import annotations

import csv
import io
import json
import re
import sys
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import functions as F
from pyspark.sql import types as T


_SPACE = re.compile(r"[ \t\r\n]*")


def csv_rows(text: str) -> Iterator[list[str]]:
    """Records of a CSV text, the header included; an empty line gives an empty list."""
    csv.field_size_limit(sys.maxsize)
    return csv.reader(io.StringIO(text, newline=""))


def reject_constant(name: str) -> None:
    """NaN and Infinity are not JSON."""
    raise ValueError(name)


def _elements(text: str) -> list[str | None]:
    """The texts of a valid list's elements as they stand, so that no number loses digits; null for a null element."""
    decoder, found, at = json.JSONDecoder(), [], _SPACE.match(text).end() + 1
    while text[start := _SPACE.match(text, at).end()] != "]":
        end = decoder.raw_decode(text, start)[1]
        found.append(None if text[start:end] == "null" else text[start:end])
        at = _SPACE.match(text, end).end()
        at += text[at] == ","
    return found


def records_of(text: str | None, kind: str) -> tuple[str | None, list[str | None]]:
    """Why a file is unusable (null if it is usable), and its records as JSON texts."""
    if text is None:
        return "no_content", []
    if kind == "json":
        try:
            found = json.loads(text, parse_constant=reject_constant)
        except (ValueError, RecursionError):
            return "invalid_json", []
        if not isinstance(found, list):
            return "not_a_list", []
        found = _elements(text)
    else:
        rows = csv_rows(text)
        header = next(rows, [])
        found = [json.dumps({name: row[k] if k < len(row) else None for k, name in enumerate(header)}) for row in rows if row]
    return None if found else "no_records", found


@F.arrow_udf(T.StructType().add("reason", "string").add("records", T.ArrayType(T.StringType())))
def file_records(texts: pa.Array, kinds: pa.Array) -> pa.Array:
    """``records_of`` for each file."""
    found = [records_of(t.as_py(), k.as_py()) for t, k in zip(texts, kinds, strict=True)]
    return pa.StructArray.from_arrays([pa.array([r for r, _ in found], pa.string()),
                                       pa.array([x for _, x in found], pa.list_(pa.string()))], ["reason", "records"])


@F.arrow_udf(T.LongType())
def csv_data_rows(files: pa.Array) -> pa.Array:
    """Records below the header of each CSV file, given as bytes; empty lines don't count."""
    def count(data: bytes) -> int:
        rows = csv_rows(data.decode("utf-8", "replace"))
        next(rows, None)
        return sum(1 for row in rows if row)
    return pa.array([count(x.as_py() or b"") for x in files], pa.int64())

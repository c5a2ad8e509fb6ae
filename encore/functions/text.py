"""Text helpers: Unicode-normalised match keys and the catalog's list literals.

Spark has no built-in Unicode normalisation, so NFC and case folding run in a small
Arrow-batched pandas UDF. Callers apply it to distinct names (catalog artists, request
keys), not to every play, so the Python step stays off the hot path.
"""

from __future__ import annotations

import unicodedata

import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import pandas_udf
from pyspark.sql.types import StringType

# Options that let Spark's JSON reader take a Python list literal of strings:
# single-quoted items and backslash escapes such as \' .
LIST_LITERAL_OPTIONS = {"allowSingleQuotes": "true", "allowBackslashEscapingAnyCharacter": "true"}

# A list literal of quoted strings: [ 'a', "b'c" ] with backslash escapes; nothing else.
# The quantifiers are possessive, so the length of a name is not bounded by the matcher's stack.
_QUOTED = r"""(?:'[^'\\]*+(?:\\.[^'\\]*+)*+'|"[^"\\]*+(?:\\.[^"\\]*+)*+")"""
LIST_LITERAL_PATTERN = r"^\s*\[\s*(?:" + _QUOTED + r"(?:\s*,\s*" + _QUOTED + r")*+)?\s*\]\s*\z"
# Escapes for a character's number that JSON lacks, after an even number of backslashes.
_SHORT_ESCAPE = r"(?<!\\)((?:\\\\)*+)\\x([0-9a-fA-F]{2})"
_LONG_ESCAPE = r"(?<!\\)((?:\\\\)*+)\\U0000([0-9a-fA-F]{4})"


def _fold(s):
    return None if s is None else unicodedata.normalize("NFC", s).casefold()


def _key(s):
    return None if s is None else unicodedata.normalize("NFC", s).strip().casefold()


def _key_collapsed(s):
    if s is None:
        return None
    return " ".join(unicodedata.normalize("NFC", s).split()).casefold()


def _clean(s):
    """NFC, outer white space removed, inner runs collapsed; empty -> None."""
    if s is None:
        return None
    out = " ".join(unicodedata.normalize("NFC", s).split())
    return out or None


def _nfc_trim(s):
    return None if s is None else unicodedata.normalize("NFC", s).strip()


@pandas_udf(StringType())
def fold(s: pd.Series) -> pd.Series:
    """Key for substring search: NFC and case-folded, spacing kept."""
    return s.map(_fold, na_action="ignore")


@pandas_udf(StringType())
def match_key(s: pd.Series) -> pd.Series:
    """Key for name matching: NFC, trimmed, case-folded."""
    return s.map(_key, na_action="ignore")


@pandas_udf(StringType())
def collapsed_key(s: pd.Series) -> pd.Series:
    """Key for name matching with inner white space collapsed as well."""
    return s.map(_key_collapsed, na_action="ignore")


@pandas_udf(StringType())
def nfc_trim(s: pd.Series) -> pd.Series:
    """NFC and trimmed, case kept."""
    return s.map(_nfc_trim, na_action="ignore")


def is_list_literal(c: Column) -> Column:
    """True when ``c`` is a list literal of strings (null stays null)."""
    return c.rlike(LIST_LITERAL_PATTERN)


def parse_list_literal(c: Column) -> Column:
    """Parse a list literal of strings into ``array<string>``; null when it is not one."""
    as_json = F.regexp_replace(F.regexp_replace(c, _SHORT_ESCAPE, r"$1\\u00$2"), _LONG_ESCAPE, r"$1\\u$2")
    parsed = F.from_json(as_json, "array<string>", LIST_LITERAL_OPTIONS)
    return F.when(is_list_literal(c), parsed)


def first_listed(c: Column) -> Column:
    """First name of a list literal, exactly as written; null for empty or bad lists."""
    return F.get(parse_list_literal(c), 0)

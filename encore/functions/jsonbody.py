"""Checks on raw JSON response bodies, with built-in functions only.

Spark's parsers read the first value of a text and ignore what follows. A body is one complete
value if it still parses between brackets, as the only element of an array, and behind a key, as
the value of an object: no text that ends early or goes on passes both.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Single quotes and NaN are not JSON, though the reader takes them by default; it also refuses long values.
STRICT = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false",
          **dict.fromkeys(("maxStringLen", "maxNumLen"), str(2**31 - 1))}


def is_complete(body: Column) -> Column:
    """True when the text is one complete JSON value of any size, nested at most 998 deep; false otherwise, also for null."""
    element = F.from_json(F.concat(F.lit("["), body, F.lit("]")), "array<string>", STRICT)
    member = F.from_json(F.concat(F.lit('{"v":'), body, F.lit("}")), "map<string,string>", STRICT)
    return F.coalesce((F.size(element) == 1) & member.isNotNull(), F.lit(False))


def body_facts(body: Column) -> Column:
    """Struct (valid, is_list, has_error, message, length) of a body.

    ``has_error`` says that it is an object with the key "error", ``message`` is the text at the
    object's key "message" (the last one counts), and ``length`` counts the elements of a list.
    """
    valid = is_complete(body)
    first = F.substring(F.ltrim(body, F.lit(" \t\r\n")), 1, 1)
    is_list, is_map = valid & (first == "["), valid & (first == "{")
    members = F.from_json(body, "map<string,string>", STRICT)
    messages = F.map_values(F.map_filter(members, lambda key, _: key == "message"))
    return F.struct(
        valid.alias("valid"), F.coalesce(is_list, F.lit(False)).alias("is_list"),
        F.coalesce(is_map & F.map_contains_key(members, "error"), F.lit(False)).alias("has_error"),
        F.when(is_map, F.try_element_at(messages, F.lit(-1))).alias("message"),
        F.when(is_list, F.size(F.from_json(body, "array<string>", STRICT))).cast("bigint").alias("length"))


def parsed(body: Column, valid: Column) -> Column:
    """The body as VARIANT when it is one complete JSON value, else null."""
    return F.when(valid, F.try_parse_json(body))


def is_object(v: Column) -> Column:
    return F.try_variant_get(v, "$", "map<string,variant>").isNotNull()


def is_array(v: Column) -> Column:
    return F.try_variant_get(v, "$", "array<variant>").isNotNull()


def scalar_text(v: Column) -> Column:
    """Text of a scalar VARIANT (string, number, boolean); null for objects, arrays, null."""
    return F.when(~is_object(v) & ~is_array(v), F.try_variant_get(v, "$", "string"))


def number(v: Column) -> Column:
    """A count sent as text or as a number, as BIGINT; null when not a whole number."""
    return scalar_text(v).try_cast("bigint")

"""Strict JSON parsing and Python-style truthiness on Spark's VARIANT type.

A landed line is *good* when it is exactly one JSON object, white space aside.
`try_parse_json` alone stops at the end of the first value and ignores what
follows, so the line is parsed inside two wrappers:

* ``[line]`` must give an array of exactly one element, and that element must be
  an object.  This rejects blank lines, non-objects, syntax errors and any
  trailing text except text starting with ``]``.
* ``{"k":line}`` must parse as well.  Inside an object a value can only be
  followed by ``,`` or ``}``, so trailing text starting with ``]`` fails here.
  The second parse is skipped for lines with no ``]`` at all.

Repeated keys keep their last value when the session sets
``spark.sql.variant.allowDuplicateKeys`` (see :func:`enable_duplicate_keys`).
Bare ``NaN`` and ``Infinity`` literals are rejected by the parser.

Truthiness follows Python: absent, ``null``, ``false``, numeric zero, ``""``,
``[]`` and ``{}`` are falsy; everything else is truthy.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

DUPLICATE_KEYS_CONF = "spark.sql.variant.allowDuplicateKeys"


def enable_duplicate_keys(spark: SparkSession) -> None:
    """Let JSON objects with a repeated key parse, keeping the last value (as Python does)."""
    spark.conf.set(DUPLICATE_KEYS_CONF, "true")


def wrapped(line: Column) -> Column:
    """VARIANT of ``[line]``, or NULL.  Make it a column of its own, so that `is_object` and `object_of` share one parse."""
    return F.try_parse_json(F.concat(F.lit("["), line, F.lit("]")))


def is_object(parsed: Column, line: Column) -> Column:
    """Whether `line`, of which `parsed` is the `wrapped` form, is exactly one JSON object; never NULL."""
    closes_cleanly = F.when(F.instr(line, "]") == 0, F.lit(True)).otherwise(
        F.try_parse_json(F.concat(F.lit('{"k":'), line, F.lit("}"))).isNotNull()
    )
    # Only an object can be read as a struct, even as one without fields.
    first = F.try_variant_get(parsed, "$[0]", "struct<>").isNotNull()
    return F.coalesce(first & F.try_variant_get(parsed, "$[1]", "variant").isNull() & closes_cleanly, F.lit(False))


def object_of(parsed: Column, line: Column, keys: Sequence[str] = ()) -> Column:
    """The JSON object that `line` holds, or NULL when it is not exactly one: a VARIANT, or a struct of the VARIANT values of `keys`.

    A struct takes all keys in one pass over the object; an absent key gives SQL NULL.
    """
    kind = f"struct<{', '.join(f'{k}: variant' for k in keys)}>" if keys else "variant"
    return F.when(is_object(parsed, line), F.try_variant_get(parsed, "$[0]", kind))


def field(v: Column, key: str) -> Column:
    """The value under a top-level key as VARIANT; SQL NULL when the key is absent."""
    return F.try_variant_get(v, _path(key), "variant")


def _path(key: str) -> str:
    return "$['" + key.replace("'", "\\'") + "']"


def truthy(x: Column) -> Column:
    """Python truthiness of a VARIANT value; never NULL (an absent value is falsy)."""
    t = F.schema_of_variant(x)
    return F.coalesce(
        F.when(t == "VOID", False)
        .when(t == "BOOLEAN", F.try_variant_get(x, "$", "boolean"))
        .when(t == "STRING", F.try_variant_get(x, "$", "string") != "")
        .when(t.startswith("ARRAY") | t.startswith("OBJECT"), ~F.to_json(x).isin("[]", "{}"))
        .when(t.isNotNull(), F.try_variant_get(x, "$", "double") != 0),
        F.lit(False),
    )


def string_or_null(x: Column) -> Column:
    """The value when it is a JSON string, else NULL (numbers are not turned into text)."""
    return F.when(F.schema_of_variant(x) == "STRING", F.try_variant_get(x, "$", "string"))


DECIMAL = r"^\s*[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?\s*$"


def number_or_null(x: Column) -> Column:
    """A truthy JSON number or numeric string as DOUBLE, else NULL.

    Numeric zero is falsy and gives NULL, while the string "0" is truthy and gives
    0.0; booleans, other strings and containers give NULL.  A numeric string is a
    decimal number with an optional exponent, so "4d", "0x1p3" and "NaN" are none.
    """
    t = F.schema_of_variant(x)
    is_number = t.isNotNull() & ~t.isin("STRING", "BOOLEAN", "VOID") & ~t.startswith("ARRAY") & ~t.startswith("OBJECT")
    as_double = F.try_variant_get(x, "$", "double")
    return F.when(is_number & (as_double != 0), as_double).when(
        (t == "STRING") & F.try_variant_get(x, "$", "string").rlike(DECIMAL),
        F.try_variant_get(x, "$", "string").try_cast("double"),
    )


def integer_or_null(x: Column, allow_string: bool = False) -> Column:
    """A JSON integer as BIGINT (zero kept), optionally also an integral numeric string, else NULL."""
    t = F.schema_of_variant(x)
    is_integer = (t == "BIGINT") | t.rlike(r"^DECIMAL\(\d+,0\)$")
    out = F.when(is_integer, F.try_variant_get(x, "$", "bigint"))
    if allow_string:
        s = F.try_variant_get(x, "$", "string")
        out = out.when((t == "STRING") & s.rlike(r"^\s*[+-]?[0-9]+\s*$"), s.try_cast("bigint"))
    return out


def joined_strings_or_null(x: Column, sep: str = ", ") -> Column:
    """A non-empty JSON array's string elements joined with `sep` in order, nulls skipped; else NULL."""
    elems = F.try_variant_get(x, "$", "array<variant>")
    strings = F.transform(elems, lambda e: F.when(F.schema_of_variant(e) == "STRING", F.try_variant_get(e, "$", "string")))
    return F.when(F.size(elems) > 0, F.array_join(strings, sep))


def nested_strings_or_null(x: Column) -> Column:
    """An array of arrays of strings (such as opening hours), else NULL; a NULL string is allowed."""
    is_text = lambda e: e.isNull() | F.schema_of_variant(e).isin("STRING", "VOID")
    lists = F.try_variant_get(x, "$", "array<variant>")
    inner = F.transform(lists, lambda e: F.try_variant_get(e, "$", "array<variant>"))
    return F.when(
        F.forall(lists, lambda e: F.schema_of_variant(e).startswith("ARRAY"))
        & F.forall(inner, lambda e: F.forall(e, is_text)),
        F.try_variant_get(x, "$", "array<array<string>>"),
    )

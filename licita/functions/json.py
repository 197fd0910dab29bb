"""Typed access to parsed JSON (VARIANT) values.

Landed bodies are parsed once into VARIANT. These helpers read a path and keep
the JSON type apart from the value: a JSON string "6" is text, never the number
6, and an absent field (SQL NULL) differs from a JSON null (a VARIANT null).
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_INTEGRAL = ("TINYINT", "SMALLINT", "INT", "BIGINT")


def json_path(*names: str) -> str:
    """A VARIANT path for nested object fields, quoting names that need it."""
    parts = []
    for piece in (p for name in names for p in name.split(".")):
        if piece.replace("_", "a").isalnum():
            parts.append("." + piece)
        else:
            parts.append("['" + piece + "']")
    return "$" + "".join(parts)


def at(v: Column, *names: str) -> Column:
    """The value at a field path: SQL NULL when a field or parent is absent or not an object."""
    return F.try_variant_get(v, json_path(*names), "variant")


def json_kind(v: Column) -> Column:
    """JSON type of a VARIANT: object, array, string, number, boolean or null.

    SQL NULL (an absent value) stays NULL, so callers can tell absent from null.
    """
    s = F.schema_of_variant(v)
    return (
        F.when(v.isNull(), F.lit(None).cast("string"))
        .when(s.startswith("OBJECT"), "object")
        .when(s.startswith("ARRAY"), "array")
        .when(s == "STRING", "string")
        .when(s == "BOOLEAN", "boolean")
        .when(s == "VOID", "null")
        .otherwise("number")
    )


def is_object(v: Column) -> Column:
    """True when the value is a JSON object; false for other types, NULL for absent."""
    return F.schema_of_variant(v).startswith("OBJECT")


def as_text(v: Column) -> Column:
    """The string when the value is a JSON string, else NULL."""
    return F.when(F.schema_of_variant(v) == "STRING", F.try_variant_get(v, "$", "string"))


def as_double(v: Column) -> Column:
    """The value as double when it is a JSON number, else NULL."""
    s = F.schema_of_variant(v)
    is_number = s.isin(*_INTEGRAL, "DOUBLE", "FLOAT") | s.startswith("DECIMAL")
    return F.when(is_number, F.try_variant_get(v, "$", "double"))


def as_int(v: Column) -> Column:
    """The value as int when it is a JSON integer within int range, else NULL."""
    s = F.schema_of_variant(v)
    integral = s.isin(*_INTEGRAL) | (s.startswith("DECIMAL") & s.endswith(",0)"))
    return F.when(integral, F.try_variant_get(v, "$", "int"))


def as_bool(v: Column) -> Column:
    """The value when it is a JSON boolean, else NULL."""
    return F.when(F.schema_of_variant(v) == "BOOLEAN", F.try_variant_get(v, "$", "boolean"))

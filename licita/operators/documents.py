"""Filters on whole JSON documents, whose fields may be absent, null or of another type.

Each takes a VARIANT (`licita.functions.json.at` reads one at a path) and gives
true or false, never NULL, so they can be combined and negated freely. A value of
another type than a filter asks for doesn't match.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

from licita.functions.json import as_text, json_kind


def is_present(v: Column) -> Column:
    """The field is there, whatever it holds, JSON null included."""
    return v.isNotNull()


def is_nothing(v: Column) -> Column:
    """The field is absent or holds JSON null."""
    return v.isNull() | F.coalesce(F.is_variant_null(v), F.lit(False))


def is_of_kind(v: Column, kind: str) -> Column:
    """The field holds a value of this JSON type: object, array, string, number, boolean or null."""
    return F.coalesce(json_kind(v) == kind, F.lit(False))


def elements(v: Column) -> Column:
    """The elements of a JSON array; NULL for anything else."""
    return F.when(is_of_kind(v, "array"), F.try_variant_get(v, "$", "array<variant>"))


def texts(v: Column) -> Column:
    """A JSON array that holds nothing but strings, as an array of text; NULL for anything else."""
    found = F.transform(elements(v), as_text)
    return F.when(~F.exists(found, lambda t: t.isNull()), found)


def has_elements(v: Column, least: int) -> Column:
    """The field is an array of at least so many elements."""
    return F.coalesce(F.size(elements(v)) >= least, F.lit(False))


def equals_list(v: Column, wanted: Column) -> Column:
    """The field is an array of exactly these strings, in this order."""
    return F.coalesce(texts(v) == wanted, F.lit(False))


def has_all(v: Column, wanted: Column) -> Column:
    """The field is an array with all of these strings, in any order and among others."""
    held = F.filter(F.transform(elements(v), as_text), lambda t: t.isNotNull())
    return F.coalesce(F.size(F.array_except(wanted, held)) == 0, F.lit(False))


def any_text(v: Column, condition: Callable[[Column], Column]) -> Column:
    """The field is an array with a string for which the whole condition holds."""
    return F.coalesce(F.exists(F.transform(elements(v), as_text), lambda t: F.coalesce(condition(t), F.lit(False))), F.lit(False))


def none_of(*conditions: Column) -> Column:
    """None of the conditions holds."""
    out = F.lit(True)
    for c in conditions:
        out = out & ~c
    return out

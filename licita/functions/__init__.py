"""Column functions: JSON typing, text and date rules, all JVM-side expressions."""

from licita.functions.dates import day_prefix, is_calendar_day, yyyymmdd_to_iso
from licita.functions.json import (
    as_bool,
    as_double,
    as_int,
    as_text,
    at,
    is_object,
    json_kind,
    json_path,
)

__all__ = [
    "as_bool",
    "as_double",
    "as_int",
    "as_text",
    "at",
    "day_prefix",
    "is_calendar_day",
    "is_object",
    "json_kind",
    "json_path",
    "yyyymmdd_to_iso",
]

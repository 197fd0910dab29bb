"""Find predicates over stored documents, with document-store null semantics.

Equality, ranges and patterns never match a null value or a null parent: a
filter drops rows whose condition is NULL, so these stay plain comparisons,
which Parquet can evaluate during the scan (wrapping them in coalesce would
stop the pushdown). The negated forms (not-equal, not-in) do match a missing
value, as a document store's `$ne` and `$nin` do, so they are built with
null-safe comparison. All of these are meant for `where`.
"""

from __future__ import annotations

from collections.abc import Iterable, Mapping
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Bits of each whole-number type.
WHOLE_BITS = {T.ByteType(): 8, T.ShortType(): 16, T.IntegerType(): 32, T.LongType(): 64}


def _same_kind(path: str, value) -> Column:
    """Whether a path can hold a value of this kind: a number never equals a text.

    Settled while the query is planned, so nothing of it is left in the scan.
    """
    if isinstance(value, str):
        kinds = ["string"]
    elif isinstance(value, bool):
        kinds = ["boolean"]
    elif isinstance(value, (int, float)):
        kinds = ["tinyint", "smallint", "int", "bigint", "float", "double"]
    else:
        return F.lit(True)
    return F.typeof(F.col(path)).isin(kinds)


def equals(path: str, value) -> Column:
    """Exact equality on a (dotted) column path; never true for NULL or a value of another kind."""
    return _same_kind(path, value) & (F.col(path) == F.lit(value))


def not_equals(path: str, value) -> Column:
    """True unless the path holds exactly `value`; a missing value matches."""
    return ~(_same_kind(path, value) & F.col(path).eqNullSafe(F.lit(value)))


def not_in(path: str, values: Iterable) -> Column:
    """True unless the path holds one of `values`; a missing value matches."""
    return ~F.coalesce(F.col(path).isin(*list(values)), F.lit(False))


def in_range(path: str, low=None, high=None, low_inclusive: bool = True, high_inclusive: bool = False) -> Column:
    """Range comparison on a path; NULL never matches."""
    c = F.col(path)
    parts = []
    if low is not None:
        parts.append(c >= low if low_inclusive else c > low)
    if high is not None:
        parts.append(c <= high if high_inclusive else c < high)
    cond = parts[0] if parts else c.isNotNull()
    for p in parts[1:]:
        cond = cond & p
    return cond


def is_missing(path: str) -> Column:
    """True where the path holds no value (NULL or a missing parent)."""
    return F.col(path).isNull()


def matches(path: str, pattern: str) -> Column:
    """Java regular expression search on a text path; NULL never matches."""
    return F.col(path).rlike(pattern)


def any_of(*conditions: Column) -> Column:
    """OR of conditions where a NULL operand counts as false (NULL OR TRUE is TRUE)."""
    out = conditions[0]
    for c in conditions[1:]:
        out = out | c
    return out


def text_prefix_range(path: str, first: str, last: str) -> Column:
    """Pushable range on text whose first len(last) characters lie in [first, last].

    `col >= first and col < succ(last)` selects exactly the strings whose
    prefix of that length is within the range, and reaches Parquet statistics
    where a filter on substring() would not.
    """
    succ = last[:-1] + chr(ord(last[-1]) + 1)
    return (F.col(path) >= first) & (F.col(path) < succ)


def type_at(schema: T.StructType, path: str) -> T.DataType | None:
    """Type of a (dotted) path, None if there is no such field; case counts."""
    found: T.DataType | None = schema
    for name in path.split("."):
        fields = found.fields if isinstance(found, T.StructType) else []
        found = next((f.dataType for f in fields if f.name == name), None)
    return found


def holds(schema: T.StructType, path: str, value: str | bool | int | float | None) -> Column:
    """Whether a path holds exactly this value, whatever its type.

    A text equals only the same text, a number only a numeric field of equal value and
    a boolean only a boolean. None matches a null field, a null parent and a
    path that does not exist.
    """
    kind = type_at(schema, path)
    if kind is None:
        return F.lit(value is None)
    field = F.col(".".join(f"`{name}`" for name in path.split(".")))
    if value is None:
        return field.isNull()
    if isinstance(value, str):
        # Half of a surrogate pair is not text, so no stored text holds it.
        possible = kind == T.StringType() and not any("\ud800" <= c <= "\udfff" for c in value)
    elif isinstance(value, bool):
        possible = kind == T.BooleanType()
    elif not abs(value) < 2**1023:
        possible = False
    elif kind in WHOLE_BITS:
        limit = 2 ** (WHOLE_BITS[kind] - 1)
        possible = value == int(value) and -limit <= value < limit
        value = int(value)
    else:
        possible = isinstance(kind, (T.FloatType, T.DoubleType)) and float(value) == value
        value = float(value) if possible else value
    return field == F.lit(value).cast(kind) if possible else F.lit(False)


def holds_all(schema: T.StructType, wanted: Mapping[str, str | bool | int | float | None]) -> Column:
    """Whether every path of a mapping holds its value; an empty mapping matches everything."""
    return reduce(and_, (holds(schema, path, value) for path, value in wanted.items()), F.lit(True))


def find(documents: DataFrame, wanted: Mapping[str, str | bool | int | float | None], limit: int = 0) -> DataFrame:
    """Documents whose paths hold the wanted values; with a limit, the first so many by _id."""
    if limit < 0:
        raise ValueError("limit must be >= 0")
    hits = documents.where(holds_all(documents.schema, wanted))
    return hits.orderBy("_id").limit(limit) if limit else hits

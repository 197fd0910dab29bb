"""The schema of JSON documents, derived from the documents themselves."""

from __future__ import annotations

import json
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

_KINDS = {dict: "object", list: "array", str: "string", bool: "boolean", type(None): "null", int: "number", float: "number"}


def field_kinds(doc: dict) -> set[tuple[str, str]]:
    """Every path in a document with the JSON type found there.

    A path names each step: "/" and the field's name, in which "~" is written "~0" and "/" is written
    "~1", or "/~" for the elements of an array.
    """
    found, open_ones = set(), [("", doc)]
    while open_ones:
        path, value = open_ones.pop()
        if isinstance(value, dict):
            inner = [(f"{path}/{name.replace('~', '~0').replace('/', '~1')}", v) for name, v in value.items()]
        else:
            inner = [(f"{path}/~", v) for v in value]
        found.update((p, _KINDS[type(v)]) for p, v in inner)
        open_ones += [x for x in inner if isinstance(x[1], (dict, list))]
    return found


def _kinds_of_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        seen: dict[tuple, list] = {}
        for source, text, at in zip(*[batch.column(c).to_pylist() for c in ("source", "text", "at")], strict=True):
            for found in field_kinds(json.loads(text)):
                known = seen.setdefault((source, *found), [0, at, at])
                known[:] = known[0] + 1, min(known[1], at), max(known[2], at)
        rows = [(*k, *v) for k, v in seen.items()]
        when = batch.schema.field("at").type
        kinds = [pa.string(), pa.string(), pa.string(), pa.int64(), when, when]
        columns = zip(*rows, strict=True) if rows else [()] * 6
        yield pa.RecordBatch.from_arrays(
            [pa.array(c, k) for c, k in zip(columns, kinds, strict=True)], ["source", "path", "type", "documents", "first_seen", "last_seen"]
        )


def schema_of_documents(docs: DataFrame) -> DataFrame:
    """Per source, path and JSON type: the documents that have it, and the first and last date it was seen.

    `docs` has `source`, `doc` (VARIANT, an object) and the date `at`. The types of a batch are counted
    where it is read, so what is shuffled grows with the schema and not with the documents.
    """
    found = docs.select("source", F.to_json("doc").alias("text"), "at").mapInArrow(
        _kinds_of_rows, "source string, path string, type string, documents long, first_seen timestamp, last_seen timestamp"
    )
    return found.groupBy("source", "path", "type").agg(
        F.sum("documents").alias("documents"), F.min("first_seen").alias("first_seen"), F.max("last_seen").alias("last_seen")
    )

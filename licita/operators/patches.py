"""Change requests on whole JSON documents, where any field at any depth can change.

Whether a path can be set depends on what the document holds by then, so the
requests of a document are replayed in order. Keys that an update links are
replayed together; all groups run side by side, and documents that no request
names are left alone.
"""

from __future__ import annotations

import json
from collections.abc import Iterator
from heapq import heappop, heappush

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from licita.functions.json import as_text, at
from licita.operators.links import linked_groups
from licita.operators.requests import DELETE, UPDATE
from licita.schemas import KEY
from licita.sinks import materialize


def _object(pairs: list[tuple]) -> dict:
    if len({name for name, _ in pairs}) < len(pairs):
        raise ValueError("repeated field")
    return dict(pairs)


def _refuse(constant: str) -> None:
    raise ValueError(f"{constant} is not JSON")


def read_patch(text: str | None) -> dict[tuple[str, ...], object] | None:
    """The values to set by path, or None if the text is no valid patch.

    A patch is a JSON object with at least one path. No object in it repeats a field, no path
    has an empty step, begins at `_id` or lies below another one.
    """
    try:
        found = json.loads(text or "", object_pairs_hook=_object, parse_constant=_refuse)
    except (ValueError, RecursionError):
        return None
    if not isinstance(found, dict) or not found:
        return None
    patch = {tuple(path.split(".")): value for path, value in found.items()}
    if any("" in path or path[0] == "_id" or any(path[:i] in patch for i in range(1, len(path))) for path in patch):
        return None
    return patch


def apply_patch(doc: dict, patch: dict[tuple[str, ...], object]) -> bool:
    """Set all paths of a patch; false, and nothing changes, if a parent is neither an object nor null.

    Absent and null parents become objects.
    """
    for path in patch:
        parent = doc
        for step in path[:-1]:
            parent = parent.get(step)
            if parent is None:
                break
            if not isinstance(parent, dict):
                return False
    for path, value in patch.items():
        parent = doc
        for step in path[:-1]:
            if parent.get(step) is None:
                parent[step] = {}
            parent = parent[step]
        parent[path[-1]] = value
    return True


class _Group:
    """The documents of linked keys, found by the key that they carry now."""

    def __init__(self) -> None:
        self.docs: dict[str, tuple[dict, int]] = {}
        self.holders: dict[str, list[str]] = {}

    def add(self, start: str, text: str) -> None:
        self.docs[start] = json.loads(text), 0
        heappush(self.holders.setdefault(start, []), start)

    def apply(self, op: str, key: str | None, text: str | None) -> tuple[str, str | None]:
        """Carry out one request; its outcome and the starting key of the document it reached."""
        patch = read_patch(text) if op == UPDATE else None
        if op == UPDATE and patch is None:
            return "invalid", None
        held = self.holders.get(key)
        if not held:
            return "not_found", None
        start = held[0]
        if op == DELETE:
            del self.docs[heappop(held)]
            return "deleted", start
        doc, updates = self.docs[start]
        if not apply_patch(doc, patch):
            return "invalid", None
        self.docs[start] = doc, updates + 1
        if doc.get(KEY) != key:
            heappop(held)
            if isinstance(doc.get(KEY), str):
                heappush(self.holders.setdefault(doc[KEY], []), start)
        return "updated", start

    def rest(self) -> list[tuple]:
        return [(start, json.dumps(doc, ensure_ascii=False), n, None, None) for start, (doc, n) in self.docs.items()]


def _replay(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    own, group, kind = None, _Group(), None
    names = ["key", "doc", "updates", "_ord", "outcome"]

    def batch_of(rows: list[tuple]) -> pa.RecordBatch:
        columns = zip(*rows, strict=True) if rows else [()] * 5
        kinds = [pa.string(), pa.string(), pa.int64(), kind, pa.string()]
        return pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(columns, kinds, strict=True)], names)

    for batch in batches:
        kind, out = batch.schema.field("_ord").type, []
        for name, order, key, op, text in zip(*[batch.column(c).to_pylist() for c in ("group", "_ord", "key", "op", "text")], strict=True):
            if name != own:
                out += group.rest()
                own, group = name, _Group()
            if order is None:
                group.add(key, text)
            else:
                outcome, start = group.apply(op, key, text)
                out.append((start, None, None, order, outcome))
        yield batch_of(out)
    if kind is not None:
        yield batch_of(group.rest())


def patch_documents(docs: DataFrame, requests: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Apply a request log to JSON documents; returns (documents left, outcome of each request).

    `docs` has `key` (one row for each) and `doc` (VARIANT). Requests run by requested_at, `log` and request_id. A
    request is for the document whose business key is then exactly its `pncp_id`; of several, for the one with the smallest starting key.
    Documents come back as `key` (the starting one), `doc` (JSON text) and `updates`, the valid updates that
    reached them. Numbers in changed documents keep up to 17 digits.
    """
    asked = requests.where(F.col("op").isin(UPDATE, DELETE)).select(
        F.struct("requested_at", "log", "request_id").alias("_ord"), F.col("pncp_id").alias("key"), "op", F.col("new_data").alias("text")
    )
    new_key = at(F.try_parse_json("text"), KEY)
    links = asked.where((F.col("op") == UPDATE) & F.col("key").isNotNull() & new_key.isNotNull())
    groups = materialize(linked_groups(links.select("key", as_text(new_key).alias("new"))))

    def grouped(df: DataFrame) -> DataFrame:
        return df.join(groups, "key", "left").withColumn("group", F.coalesce("group", "key"))

    asked, held = grouped(asked), grouped(docs.select("key", F.to_json("doc").alias("text")))
    named = asked.select("group").distinct()
    rows = asked.unionByName(held.join(named, "group", "left_semi"), allowMissingColumns=True)
    # Requests without a key reach nothing; spread them, so that they don't all meet in one task.
    spread = F.coalesce("group", F.col("_ord.request_id").cast("string"))
    rows = rows.repartition(spread).sortWithinPartitions("group", "_ord", "key").select("group", "_ord", "key", "op", "text")
    order = asked.schema["_ord"].dataType.simpleString()
    done = materialize(rows.mapInArrow(_replay, f"key string, doc string, updates long, _ord {order}, outcome string"))
    left = held.join(named, "group", "left_anti").select("key", F.col("text").alias("doc"), F.lit(0).cast("long").alias("updates"))
    outcomes = done.where("_ord is not null").select("_ord.log", "_ord.request_id", "outcome", F.col("key").alias("target"))
    return left.unionByName(done.where("_ord is null").select("key", "doc", "updates")), outcomes

"""Whole JSON documents: patches at any depth and the schema they have."""

import datetime as dt
import json

import pytest
from pyspark.sql import functions as F

from licita.operators.inventory import schema_of_documents
from licita.operators.patches import apply_patch, patch_documents, read_patch
from licita.plans import documents

DAY = dt.datetime(2025, 1, 1)


def _json(df):
    return {r.key: (json.loads(r.doc), r.updates) for r in df.collect()}


@pytest.mark.parametrize(
    "text", [None, "", "{", "[]", "3", "{}", '{"a": 1, "a": 2}', '{"a": {"b": 1, "b": 1}}', '{"a..b": 1}', '{"": 1}', '{"_id": 1}', '{"_id.x": 1}', '{"a": {}, "a.b": 1}', '{"a": NaN}']
)
def test_invalid_patches(text):
    assert read_patch(text) is None


def test_paths_reach_any_depth():
    doc = {"a": {"b": None, "x": [1]}, "n": 3, "_id": "7"}
    assert apply_patch(doc, read_patch('{"a.b.c.d": {"e": 1}, "new.f": null}'))
    assert doc == {"a": {"b": {"c": {"d": {"e": 1}}}, "x": [1]}, "n": 3, "_id": "7", "new": {"f": None}}
    before = json.dumps(doc)
    assert not apply_patch(doc, read_patch('{"a.b": 1, "n.m": 2}')) and not apply_patch(doc, read_patch('{"a.x.0": 2}'))
    assert json.dumps(doc) == before


def test_swapped_keys_and_outcomes(spark):
    """Rows made up for the test: two documents swap keys, one key becomes a number, and a delete meets a shared key."""
    key = "numeroControlePNCP"
    docs = spark.createDataFrame([(k, json.dumps({key: k, "n": k})) for k in "ABCD"], "key string, doc string").withColumn("doc", F.parse_json("doc"))
    steps = [("update", "A", {key: "x"}), ("update", "B", {key: "A"}), ("update", "x", {key: "B"}), ("update", "B", {"now": 1}), ("update", "C", {key: 5}),
             ("update", "C", {"n": 0}), ("update", "D", {key: "A"}), ("delete", "A", None), ("update", "A", {"last": [1]}), ("delete", None, None), ("update", "A", {key + ".y": 1})]
    rows = [(i, DAY + dt.timedelta(hours=i), op, k, json.dumps(v) if v else None, 0) for i, (op, k, v) in enumerate(steps)]
    after, outcomes = patch_documents(docs, spark.createDataFrame(rows, "request_id long, requested_at timestamp, op string, pncp_id string, new_data string, log int"))
    assert _json(after) == {"A": ({key: "B", "n": "A", "now": 1}, 3), "C": ({key: 5, "n": "C"}, 1), "D": ({key: "A", "n": "D", "last": [1]}, 2)}
    assert [(r.outcome, r.target) for r in outcomes.orderBy("request_id").collect()] == [
        ("updated", "A"), ("updated", "B"), ("updated", "A"), ("updated", "A"), ("updated", "C"), ("not_found", None), ("updated", "D"), ("deleted", "B"), ("updated", "D"),
        ("not_found", None), ("invalid", None),
    ]


def test_schema_names_every_step(spark):
    rows = [("s", '{"a": [{"b": 1}, {"b": "x"}, {"b": 2}, []], "c/d~": {}, "e": null}', DAY), ("s", '{"a": true, "e": null}', DAY + dt.timedelta(1)), ("t", "{}", DAY)]
    docs = spark.createDataFrame(rows, "source string, doc string, at timestamp").withColumn("doc", F.parse_json("doc"))
    got = {tuple(r)[1:] for r in schema_of_documents(docs).collect()}
    later = DAY + dt.timedelta(1)
    assert got == {
        ("/a", "array", 1, DAY, DAY), ("/a", "boolean", 1, later, later), ("/a/~", "object", 1, DAY, DAY), ("/a/~", "array", 1, DAY, DAY), ("/a/~/b", "number", 1, DAY, DAY),
        ("/a/~/b", "string", 1, DAY, DAY), ("/c~1d~0", "object", 1, DAY, DAY), ("/e", "null", 2, DAY, later),
    }


def test_schema_of_landed_documents(spark, sf0001):
    rows = {(r.source, r.path, r.type): r for r in documents.document_schema(spark, sf0001).collect()}
    assert ("notice", "/unidadeOrgao/ufSigla", "string") in rows and ("university", "/domains/~", "string") in rows

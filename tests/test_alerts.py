"""Alerts of saved finds against a plain walk over the landed pages, with stops, repeats and late pages."""

import json
import os

import pytest

from licita.plans.saved_finds import parse_query
from licita.schemas import REFINED_PATHS
from tests.test_saved_finds import same, value_at
from tests.test_streaming import land, write


def refined(record):
    out = {}
    for name, path in REFINED_PATHS:
        value = value_at(record, path)
        wanted = (int, float) if name == "valor" else str
        value = value if isinstance(value, wanted) and not isinstance(value, bool) else None
        out[name] = value[:10] if name == "data_publicacao" and value is not None else value
    return out


def records(body):
    try:
        page = json.loads(body or "")
    except ValueError:
        return []
    data = (page["data"] if "data" in page else [page]) if isinstance(page, dict) else page
    return [(i, r) for i, r in enumerate(data if isinstance(data, list) else []) if isinstance(r, dict)]


def expected_alerts(pages, finds):
    first = {}
    for page in pages:
        if not 200 <= (page.http_status or 0) < 300:
            continue
        for pos, record in records(page.body):
            key = record.get("numeroControlePNCP")
            if not isinstance(key, str):
                continue
            views = {"notice_store": record, "refined_notices": refined(record)}
            at = (page.fetched_at, page.page_id, pos)
            for find in finds:
                query = parse_query(find.query)
                if query is None or find.collection not in views or (find.max_docs or 0) < 0:
                    continue
                if all(same(value_at(views[find.collection], p), v) for p, v in query.items()):
                    first[find.find_id, key] = min(at, first.get((find.find_id, key), at))
    return {(f, k, page, pos, at) for (f, k), (at, page, pos) in first.items()}


def test_values_of_any_path_keep_their_type(spark):
    from pyspark.sql import functions as F

    from licita.streaming.alerts import held_text, value_at

    record = {"a": {"it's \"b\"": 6.0, "c?": None}, "n": 2**60 + 1, "t": "6", "yes": True, "list": [1], "zero": -0.0}
    df = spark.createDataFrame([(json.dumps(record),)], "r string").select(F.parse_json("r").alias("r"))

    def text(path):
        return df.select(held_text(F.lit("x"), value_at(F.col("r"), path))).first()[0]

    def wanted(value):
        return df.select(held_text(F.lit("x"), F.try_parse_json(F.lit(json.dumps(value))))).first()[0]

    assert text("a.it's \"b\"") == wanted(6) == wanted(6.0) != text("t") == wanted("6")
    assert text("a.c?") == text("a.d") == text("t.u") == text("") == wanted(None)
    assert text("n") == wanted(2**60 + 1) != wanted(2**60)
    assert text("yes") == wanted(True) != wanted("true") and text("zero") == wanted(0)
    assert text("list") is None and text("a") is None

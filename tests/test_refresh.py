"""The daily run, notice histories, key corrections and entry filters against plain Python versions."""

import datetime as dt
import json

import pytest

from licita import schemas
from licita.operators import history

REFINED = dict(schemas.REFINED_PATHS)


def _rows(df):
    return [r.asDict(recursive=True) for r in df.collect()]


def _table(spark, folder, name):
    return _rows(spark.read.parquet(f"{folder}/{name}.parquet"))


def _landed(pages):
    """The objects in the usable pages, each page once: (fetched_at, page_id, pos, object)."""
    for page in {p["page_id"]: p for p in pages}.values():
        try:
            body = json.loads(page["body"]) if 200 <= page["http_status"] < 300 else None
        except (TypeError, ValueError):
            continue
        data = body.get("data") if isinstance(body, dict) and "data" in body else [body] if isinstance(body, dict) else body
        for pos, record in enumerate(data if isinstance(data, list) else []):
            if isinstance(record, dict):
                yield page["fetched_at"], page["page_id"], pos, record


def _refined(record):
    out = {}
    for name, path in REFINED.items():
        value = record
        for step in path.split("."):
            value = value.get(step) if isinstance(value, dict) else None
        fits = isinstance(value, (int, float)) and not isinstance(value, bool) if name == "valor" else isinstance(value, str)
        out[name] = (float(value) if name == "valor" else value[:10] if name == "data_publicacao" else value) if fits else None
    return out


def test_history_of_one_key_over_many_ranges(spark):
    start = dt.datetime(2025, 1, 1)
    rows = [("k", start + dt.timedelta(hours=i), i, [None, "a", "a", None, None, "b"][i // 7 % 6]) for i in range(3000)] + [("l", start, 0, "b")]
    found = _rows(history.versions(spark.createDataFrame(rows, "id string, at timestamp, n int, v string"), "id", ["at", "n"], ["id", "v"]))
    own = sorted((r for r in found if r["id"] == "k"), key=lambda r: r["version"])
    assert len(found) == len(own) + 1 and sum(r["copies"] for r in own) == 3000
    assert [r["version"] for r in own] == list(range(1, len(own) + 1))
    assert all(a["v"] != b["v"] and a["valid_to"] == b["valid_from"] for a, b in zip(own, own[1:], strict=False))
    assert [r["copies"] for r in own[:5]] == [7, 14, 14, 7, 7]

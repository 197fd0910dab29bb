"""Saved finds against a plain walk over the documents."""

import os

import pytest

from licita.operators.finds import find
from licita.plans.saved_finds import COLLECTIONS, parse_query, run_saved_finds


def value_at(document, path):
    for name in path.split("."):
        document = document.get(name) if isinstance(document, dict) else None
    return document


def same(found, wanted):
    number = (int, float)
    if isinstance(found, number) and isinstance(wanted, number):
        return isinstance(found, bool) == isinstance(wanted, bool) and found == wanted
    return type(found) is type(wanted) and found == wanted


@pytest.mark.parametrize("folder_name", ["sf0.01", "odd"])
def test_saved_finds_match_a_plain_walk(spark, data_root, folder_name):
    folder = os.path.join(data_root, folder_name)
    documents = {
        name: sorted(
            (r.asDict(recursive=True) for r in read(spark, f"{folder}/{name}.parquet").collect()), key=lambda d: d["_id"]
        )
        for name, read in COLLECTIONS.items()
    }
    expected = set()
    for row in spark.read.parquet(f"{folder}/saved_finds.parquet").collect():
        query = parse_query(row.query)
        if query is None or row.collection not in documents or (row.max_docs or 0) < 0:
            continue
        hits = [d["_id"] for d in documents[row.collection] if all(same(value_at(d, p), v) for p, v in query.items())]
        expected |= {(row.find_id, _id, i + 1) for i, _id in enumerate(hits[: row.max_docs or None])}
    got = [tuple(r) for r in run_saved_finds(spark, folder).collect()]
    assert len(got) == len(expected) > 0
    assert set(got) == expected


@pytest.mark.parametrize(
    "text, query",
    [(None, {}), ("{}", {}), ('{"a": 1}', {"a": 1}), ("", None), ("[]", None), ("3", None), ('{"a": 1, "a": 1}', None),
     ('{"a": {}}', None), ('{"a": []}', None), ('{"a": NaN}', None), ('{"a": 1', None)],
)
def test_parse_query(text, query):
    assert parse_query(text) == query


def test_find_compares_by_type(spark):
    rows = [("1", None, {"codigoIbge": "01"}, 6, 0.5), ("2", None, None, 8, None), ("3", None, {"codigoIbge": "1"}, None, 6.0)]
    documents = spark.createDataFrame(
        rows,
        "_id string, inserted_at timestamp, unidadeOrgao struct<codigoIbge:string>, modalidadeId int, valorTotalEstimado double",
    )

    def ids(wanted, limit=0):
        return sorted(r["_id"] for r in find(documents, wanted, limit).collect())

    assert ids({}) == ["1", "2", "3"] and ids({}, 2) == ["1", "2"]
    assert ids({"unidadeOrgao.codigoIbge": 1}) == [] and ids({"unidadeOrgao.codigoIbge": "1"}) == ["3"]
    assert ids({"unidadeOrgao.codigoIbge": None}) == ["2"] and ids({"nowhere.at.all": None}) == ["1", "2", "3"]
    assert ids({"modalidadeId": 6.0}) == ["1"] and ids({"modalidadeId": 6.5}) == [] and ids({"modalidadeId": "6"}) == []
    assert ids({"modalidadeId": 2**40}) == [] and ids({"modalidadeId": True}) == [] and ids({"MODALIDADEID": 6}) == []
    assert ids({"valorTotalEstimado": 6}) == ["3"] and ids({"valorTotalEstimado": 10**400}) == []
    assert ids({"_id": "\ud800"}) == [] and ids({"unidadeOrgao": "x"}) == []
    with pytest.raises(ValueError):
        find(documents, {}, -1)

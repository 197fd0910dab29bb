"""Physical plans: filters reach the scan, columns are pruned, no cartesian joins."""

import pytest

from licita import schemas, sinks
from licita.plans import notices, store


@pytest.fixture(autouse=True)
def full_metadata(spark):
    spark.conf.set("spark.sql.maxMetadataStringLength", "10000")
    yield
    spark.conf.unset("spark.sql.maxMetadataStringLength")


@pytest.fixture()
def unwritten(monkeypatch):
    """Jobs return the rows that they would write or store, with the plan that computes them."""
    for name in ("append", "write_version", "materialize"):
        monkeypatch.setattr(sinks, name, lambda df, *args, **kwargs: df)


def plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_nested_equality_is_pushed_to_parquet(spark, sf001):
    text = plan(store.find_state(spark, sf001))
    assert "PushedFilters" in text and "unidadeOrgao.ufSigla" in text
    assert "ReadSchema: struct<_id:string,numeroControlePNCP:string,unidadeOrgao:struct<ufSigla:string>>" in text


def test_publication_range_reaches_the_scan(spark, sf001):
    text = plan(store.find_published_between(spark, sf001))
    assert "GreaterThanOrEqual(dataPublicacaoPncp,2025-01-01)" in text
    assert "LessThan(dataPublicacaoPncp,2025-12-32)" in text


def test_finds_read_only_their_columns(spark, sf001):
    text = plan(store.find_value_range(spark, sf001))
    assert "ReadSchema: struct<_id:string,valorTotalEstimado:double>" in text


def test_municipality_list_is_broadcast(spark, sf001):
    text = plan(store.find_municipality(spark, sf001))
    assert "BroadcastHashJoin" in text or "BroadcastExchange" in text


@pytest.mark.parametrize("job", [notices.raw_load, notices.page_size_check, notices.main_run], ids=lambda j: j.__name__)
def test_json_is_parsed_once_per_page(spark, sf001, job, unwritten):
    # Pages landed once and de-duplicated repeats are disjoint union branches,
    # each parsing its own rows once.
    text = job(spark, sf001)._jdf.queryExecution().optimizedPlan().toString()
    assert text.count("parse_json") + text.count("parseJson") == 2
    assert text.count("Union") == 1


def test_deep_and_shallow_pages_agree(spark, sf001, monkeypatch):
    shallow = sorted(map(tuple, store.page_slice(spark, sf001, page=2, size=5).collect()))
    monkeypatch.setattr(store, "DEEP", 0)
    assert sorted(map(tuple, store.page_slice(spark, sf001, page=2, size=5).collect())) == shallow != []


def test_equal_versions_are_told_from_different_ones(spark, tmp_dir):
    none = {c: None for c in schemas.STORE_COLUMNS}
    empty = {"cnpj": None, "razaoSocial": None}
    # Invented documents: per key, how many different versions they make.
    rows = [("zero", {"valorTotalEstimado": 0.0}), ("zero", {"valorTotalEstimado": -0.0})]
    rows += [("moved", {"objetoCompra": "x"}), ("moved", {"informacaoComplementar": "x"})]
    rows += [("parent", {"orgaoEntidade": empty}), ("parent", {})]
    docs = [none | {"_id": f"{i:024x}", schemas.KEY: key} | values for i, (key, values) in enumerate(rows)]
    spark.createDataFrame(docs, schemas.STORE).write.parquet(f"{tmp_dir}/notice_store.parquet")
    found = {r["key"]: r["versions"] for r in store.duplicate_key_report(spark, tmp_dir).collect()}
    assert found == {"zero": 1, "moved": 2, "parent": 2}

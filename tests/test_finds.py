"""Find semantics on hand-made documents: NULLs, negations, limits and pages."""

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from licita import schemas
from licita.operators import finds
from licita.plans import store as S


def _docs(spark, rows):
    full = []
    for i, (state, modality, status, value) in enumerate(rows):
        d = {c: None for c in schemas.STORE_COLUMNS}
        unit = None if state == "parent-null" else {f.name: None for f in schemas.UNIT.fields}
        if unit is not None:
            unit["ufSigla"] = state
        d.update(_id=f"{i:024x}", numeroControlePNCP=f"K{i}", unidadeOrgao=unit, modalidadeId=modality,
                 situacaoCompraNome=status, valorTotalEstimado=value)
        full.append(d)
    return spark.createDataFrame(full, schemas.STORE)


ROWS = [
    ("PE", 6, "Divulgada no PNCP", 100.0),
    ("pe", 8, None, None),
    (None, None, "Revogada", 2_000_000.0),
    ("parent-null", 7, "Divulgada no PNCP", 500_000.0),
    ("BA", 6, "Suspensa", 1_000_000.0),
]


def _ids(df):
    return sorted(int(r["_id"], 16) for r in df.select("_id").collect())


def test_predicates(spark):
    d = _docs(spark, ROWS)
    assert _ids(d.where(finds.equals("unidadeOrgao.ufSigla", "PE"))) == [0]
    assert _ids(d.where(finds.not_equals("situacaoCompraNome", "Divulgada no PNCP"))) == [1, 2, 4]
    assert _ids(d.where(finds.not_in("modalidadeId", (6, 8)))) == [2, 3]
    assert _ids(d.where(finds.in_range("valorTotalEstimado", 100_000, 1_000_000))) == [3]
    any_of = finds.any_of(F.col("unidadeOrgao.ufSigla").isin("PE", "BA"), F.col("valorTotalEstimado") > 1_000_000)
    assert _ids(d.where(any_of)) == [0, 2, 4]
    assert _ids(d.where(finds.is_missing("valorTotalEstimado"))) == [1]
    assert _ids(d.where(finds.matches("situacaoCompraNome", "^Rev"))) == [2]


def test_text_prefix_range_matches_substring_filter(spark):
    texts = ["2025-01-01T00:00", "2024-12-31T23:59", "2025-12-31", "2025-12-31T23:59:59", "2026-01-01", "2025", "2025-06"]
    df = spark.createDataFrame([(t,) for t in texts], "t string")
    fast = {r["t"] for r in df.where(finds.text_prefix_range("t", "2025-01-01", "2025-12-31")).collect()}
    slow = {r["t"] for r in df.where(F.substring("t", 1, 10).between("2025-01-01", "2025-12-31")).collect()}
    assert fast == slow


def test_limit_zero_ranks_everything(spark, sf001):
    all_ranked = S.find_limit(spark, sf001, limit=0)
    matches = S.store(spark, sf001).where(F.col("unidadeOrgao.ufSigla") == "PE").select("_id")
    expected = matches.select("_id", F.row_number().over(Window.orderBy("_id")).alias("rank"))
    assert sorted(map(tuple, all_ranked.collect())) == sorted(map(tuple, expected.collect()))
    first = S.find_limit(spark, sf001, limit=100).collect()
    assert sorted(r["rank"] for r in first) == list(range(1, min(100, matches.count()) + 1))
    with pytest.raises(ValueError):
        S.find_limit(spark, sf001, limit=-1)


def test_pages_concatenate_to_the_whole_order(spark, sf001):
    size = 7
    pages = [S.page_slice(spark, sf001, page=p, size=size).collect() for p in range(1, 5)]
    ranks = [rank for page in pages for rank in sorted(r["rank"] for r in page)]
    assert ranks == list(range(1, len(ranks) + 1))
    ids = [r["_id"] for page in pages for r in page]
    assert len(ids) == len(set(ids))


def test_a_number_never_equals_a_text(spark):
    df = spark.createDataFrame([("01612612000106", 6), ("abc", None)], "code string, kind int")
    assert df.where(finds.equals("code", 1612612000106)).count() == 0
    assert df.where(finds.equals("kind", "6")).count() == 0
    assert df.where(finds.equals("kind", 6)).count() == 1
    assert df.where(finds.not_equals("code", 1)).count() == 2

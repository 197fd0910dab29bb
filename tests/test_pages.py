"""Page shapes, quarantine and the refine rule on hand-made responses."""

import datetime as dt
import json

import pytest
from pyspark.sql import functions as F

from licita import schemas
from licita.operators import pages as P

T0 = dt.datetime(2025, 1, 1)


def pages_frame(spark, bodies, status=200):
    rows = [
        (i, T0, "20250101", "20251231", 6, None, None, None, 1, 50, s, b)
        for i, (b, s) in enumerate((b if isinstance(b, tuple) else (b, status)) for b in bodies)
    ]
    return spark.createDataFrame(rows, schemas.NOTICE_PAGES)


# Payload shapes and what they load: (body, outcome, records, rejected elements).
SHAPES = [
    ('{"data":[{"k":1},{"k":2}]}', "loaded", 2, 0),
    ('[{"k":3}]', "loaded", 1, 0),
    ('{"k":4}', "loaded", 1, 0),
    ("{}", "loaded", 1, 0),
    ("[]", "empty", 0, 0),
    ('{"data":[]}', "empty", 0, 0),
    ('{"data":null}', "empty", 0, 0),
    ("7", "invalid_shape", 0, 0),
    ('"text"', "invalid_shape", 0, 0),
    ('{"data":{"k":5}}', "invalid_shape", 0, 0),
    ('{"data":"2025-01-01"}', "invalid_shape", 0, 0),
    ('[1,{"k":6}]', "loaded", 1, 1),
    ('{"data":[null,0,"s",{"k":7}]}', "loaded", 1, 3),
    ("{bad", "malformed", 0, 0),
    ('{"data":[{"k":1}', "malformed", 0, 0),
    ("   ", "empty", 0, 0),
    ("", "empty", 0, 0),
    (None, "empty", 0, 0),
    (('{"data":[{"k":1}]}', 500), "http_error", 0, 0),
    (("<html>502</html>", 502), "http_error", 0, 0),
    (('{"data":[{"k":1}]}', 204), "loaded", 1, 0),
]


def test_page_outcomes(spark):
    df = pages_frame(spark, [s[0] for s in SHAPES])
    got = {r["page_id"]: (r["outcome"], r["records"], r["rejected_elements"]) for r in P.page_report(df).collect()}
    assert got == {i: s[1:] for i, s in enumerate(SHAPES)}


def test_copies_count_once_and_positions(spark):
    body = json.dumps({"data": [{"numeroControlePNCP": "A"}, 3, {"numeroControlePNCP": 5}], "totalPaginas": 1})
    df = pages_frame(spark, [body, body]).withColumn("page_id", F.lit(9).cast("long"))
    recs = P.valid_records(df).select("pos", "key").collect()
    assert sorted((r["pos"], r["key"]) for r in recs) == [(0, "A"), (2, None)]
    rejects = P.page_rejects(df).collect()
    assert [(r["pos"], r["reason"], r["body"]) for r in rejects] == [(1, "not_object", "3")]


def test_rejected_pages_keep_status_and_body(spark):
    df = pages_frame(spark, [("oops", 200), ("<html/>", 503), ("5", 200)])
    got = {r["page_id"]: (r["pos"], r["reason"], r["http_status"], r["body"]) for r in P.page_rejects(df).collect()}
    assert got == {
        0: (None, "malformed", 200, "oops"),
        1: (None, "http_error", 503, "<html/>"),
        2: (None, "invalid_shape", 200, "5"),
    }


REFINE_CASES = [
    # made-up notices exercising each refine rule
    ({"numeroControlePNCP": "K1", "orgaoEntidade": {"razaoSocial": " Prefeitura "}, "valorTotalEstimado": 10,
      "dataPublicacaoPncp": "2025-01-01T23:30:00-03:00"},
     {"id": "K1", "entidade": " Prefeitura ", "valor": 10.0, "data_publicacao": "2025-01-01"}),
    ({"orgaoEntidade": None, "unidadeOrgao": "PE", "valorTotalEstimado": "abc", "dataPublicacaoPncp": "2025"},
     {"id": None, "entidade": None, "uf": None, "valor": None, "data_publicacao": "2025"}),
    ({"numeroControlePNCP": 12, "unidadeOrgao": {"ufSigla": "PE", "municipioNome": "São"},
      "valorTotalEstimado": "1234,56", "dataPublicacaoPncp": None, "extra": [1]},
     {"id": None, "uf": "PE", "municipio": "São", "valor": None, "data_publicacao": None}),
    ({"modalidadeNome": "Pregão", "situacaoCompraNome": 3, "linkSistemaOrigem": "",
      "valorTotalEstimado": 1.5e3, "dataPublicacaoPncp": 20250101},
     {"modalidade": "Pregão", "status": None, "linkOrigem": "", "valor": 1500.0, "data_publicacao": None}),
]


def test_ascii_escaped_body_reads_the_same(spark):
    plain = json.dumps({"data": [{"numeroControlePNCP": "João"}]}, ensure_ascii=False)
    escaped = json.dumps({"data": [{"numeroControlePNCP": "João"}]}, ensure_ascii=True)
    keys = [r["key"] for r in P.valid_records(pages_frame(spark, [plain, escaped])).collect()]
    assert keys == ["João", "João"]


@pytest.mark.parametrize("folder_name", ["sf0.01", "odd"])
def test_every_landed_page_is_classified(spark, data_root, folder_name):
    pages = spark.read.parquet(f"{data_root}/{folder_name}/notice_pages.parquet")
    report = P.page_report(pages)
    assert report.count() == pages.select("page_id").distinct().count()
    assert report.where(F.col("outcome").isNull()).count() == 0
    loaded = report.where("outcome = 'loaded'").agg(F.sum("records")).first()[0]
    assert P.valid_records(pages).count() == loaded

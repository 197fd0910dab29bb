"""Loads write what they return: appended rows, quarantine, and the refined log."""

import json
import os

from pyspark.sql import functions as F
from licita.plans import notices as N
from licita.sinks import work_root
from tests.compare import spark_rows


def test_raw_load_appends_and_quarantines(spark, sf001, tmp_dir):
    rows = N.raw_load(spark, sf001, collection=f"{tmp_dir}/raw", rejects=f"{tmp_dir}/rejects")
    assert spark_rows(spark.read.parquet(f"{tmp_dir}/raw")) == spark_rows(rows)
    assert spark_rows(spark.read.parquet(f"{tmp_dir}/rejects")) == spark_rows(N.page_rejects(spark, sf001))
    assert rows.select("_id").distinct().count() == rows.count()
    # A second run appends again: plain loads keep repeats.
    N.raw_load(spark, sf001, collection=f"{tmp_dir}/raw")
    assert spark.read.parquet(f"{tmp_dir}/raw").count() == 2 * rows.count()


def test_refined_and_main_run_append(spark, sf001, tmp_dir):
    N.refined_load(spark, sf001, collection=f"{tmp_dir}/refined")
    stored = spark.read.parquet(f"{tmp_dir}/refined")
    assert stored.count() == N.refined_load(spark, sf001).count()
    assert stored.columns[0] == "_id" and stored.where(F.col("_id").isNull()).count() == 0
    page = N.main_run(spark, sf001, collection=f"{tmp_dir}/main")
    assert spark.read.parquet(f"{tmp_dir}/main").count() == page.count() <= 50
    assert [r["rank"] for r in page.orderBy("rank").collect()] == list(range(1, page.count() + 1))


REFINED_AS_NOTICE = {
    "id": "numeroControlePNCP",
    "descricao": "objetoCompra",
    "valor": "valorTotalEstimado",
    "modalidade": "modalidadeNome",
    "status": "situacaoCompraNome",
    "linkOrigem": "linkSistemaOrigem",
    "data_publicacao": "dataPublicacaoPncp",
}


def _as_doc(row):
    doc = {notice: row[col] for col, notice in REFINED_AS_NOTICE.items()}
    doc.update(
        _id=row["_id"],
        orgaoEntidade={"cnpj": None, "razaoSocial": row["entidade"], "poderId": None, "esferaId": None},
        unidadeOrgao={"ufSigla": row["uf"], "ufNome": None, "municipioNome": row["municipio"], "codigoIbge": None,
                      "codigoUnidade": None, "nomeUnidade": None},
    )
    return doc

"""Declared schemas of the tables the jobs read and write.

Reading with a declared schema keeps a job's columns stable whatever the
files hold, and lets Parquet prune columns and push filters down.
"""

from pyspark.sql import types as T

S = T.StringType()

# Buyer and buying unit objects of a stored notice, field order as stored.
BUYER = T.StructType([T.StructField(n, S) for n in ("cnpj", "razaoSocial", "poderId", "esferaId")])
UNIT = T.StructType(
    [
        T.StructField(n, S)
        for n in ("ufSigla", "ufNome", "municipioNome", "codigoIbge", "codigoUnidade", "nomeUnidade")
    ]
)

# Fields of a typed notice document, in stored order (after _id and inserted_at).
NOTICE_FIELDS = T.StructType(
    [
        T.StructField("numeroControlePNCP", S),
        T.StructField("anoCompra", T.IntegerType()),
        T.StructField("sequencialCompra", T.IntegerType()),
        T.StructField("orgaoEntidade", BUYER),
        T.StructField("unidadeOrgao", UNIT),
        T.StructField("objetoCompra", S),
        T.StructField("informacaoComplementar", S),
        T.StructField("valorTotalEstimado", T.DoubleType()),
        T.StructField("valorTotalHomologado", T.DoubleType()),
        T.StructField("modalidadeId", T.IntegerType()),
        T.StructField("modalidadeNome", S),
        T.StructField("modoDisputaId", T.IntegerType()),
        T.StructField("modoDisputaNome", S),
        T.StructField("situacaoCompraId", T.IntegerType()),
        T.StructField("situacaoCompraNome", S),
        T.StructField("srp", T.BooleanType()),
        T.StructField("linkSistemaOrigem", S),
        T.StructField("dataPublicacaoPncp", S),
        T.StructField("dataAberturaProposta", S),
        T.StructField("dataEncerramentoProposta", S),
        T.StructField("dataAtualizacao", S),
    ]
)

STORE = T.StructType(
    [T.StructField("_id", S), T.StructField("inserted_at", T.TimestampType())] + NOTICE_FIELDS.fields
)
STORE_COLUMNS = [f.name for f in STORE.fields]

KEY = "numeroControlePNCP"

# The refined record: output column and the notice path it is copied from.
REFINED_PATHS = [
    ("id", "numeroControlePNCP"),
    ("entidade", "orgaoEntidade.razaoSocial"),
    ("municipio", "unidadeOrgao.municipioNome"),
    ("uf", "unidadeOrgao.ufSigla"),
    ("descricao", "objetoCompra"),
    ("valor", "valorTotalEstimado"),
    ("modalidade", "modalidadeNome"),
    ("status", "situacaoCompraNome"),
    ("linkOrigem", "linkSistemaOrigem"),
    ("data_publicacao", "dataPublicacaoPncp"),
]
REFINED_FIELDS = [c for c, _ in REFINED_PATHS]
REFINED = T.StructType(
    [T.StructField("_id", S)]
    + [T.StructField(c, T.DoubleType() if c == "valor" else S) for c in REFINED_FIELDS]
)

NOTICE_PAGES = T.StructType(
    [
        T.StructField("page_id", T.LongType()),
        T.StructField("fetched_at", T.TimestampType()),
        T.StructField("data_inicial", S),
        T.StructField("data_final", S),
        T.StructField("codigo_modalidade", T.IntegerType()),
        T.StructField("codigo_modo_disputa", T.IntegerType()),
        T.StructField("uf", S),
        T.StructField("codigo_municipio_ibge", S),
        T.StructField("pagina", T.IntegerType()),
        T.StructField("tamanho_pagina", T.IntegerType()),
        T.StructField("http_status", T.IntegerType()),
        T.StructField("body", S),
    ]
)

# Columns that identify one notice search; pages of a search differ only in pagina.
SEARCH_COLUMNS = [
    "data_inicial",
    "data_final",
    "codigo_modalidade",
    "codigo_modo_disputa",
    "uf",
    "codigo_municipio_ibge",
    "tamanho_pagina",
]

REQUESTS = T.StructType(
    [
        T.StructField("request_id", T.LongType()),
        T.StructField("requested_at", T.TimestampType()),
        T.StructField("op", S),
        T.StructField("pncp_id", S),
        T.StructField("new_data", S),
    ]
)

UNIVERSITY_PAGES = T.StructType(
    [
        T.StructField("fetch_id", T.LongType()),
        T.StructField("country_query", S),
        T.StructField("fetched_at", T.TimestampType()),
        T.StructField("http_status", T.IntegerType()),
        T.StructField("body", S),
    ]
)

# The six-column university table; id is declared but never filled.
UNIVERSITY_TABLE = T.StructType(
    [
        T.StructField("id", T.LongType()),
        T.StructField("name", S),
        T.StructField("country", S),
        T.StructField("state_province", S),
        T.StructField("web_pages", S),
        T.StructField("domains", S),
    ]
)

MUNICIPALITIES = T.StructType(
    [
        T.StructField("codigo_ibge", S),
        T.StructField("municipio_nome", S),
        T.StructField("uf_sigla", S),
        T.StructField("uf_nome", S),
    ]
)

SAVED_FINDS = T.StructType(
    [
        T.StructField("find_id", T.LongType()),
        T.StructField("collection", S),
        T.StructField("query", S),
        T.StructField("max_docs", T.IntegerType()),
    ]
)

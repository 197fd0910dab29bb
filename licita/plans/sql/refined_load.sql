WITH pages AS (
  SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY page_id) AS copy FROM notice_pages) WHERE copy = 1
),
usable AS (
  SELECT page_id,
         CASE
           WHEN json_type(body::JSON) = 'OBJECT' AND json_type(body::JSON, '$.data') = 'ARRAY' THEN json_extract(body::JSON, '$.data[*]')
           WHEN json_type(body::JSON) = 'OBJECT' AND json_type(body::JSON, '$.data') IS NULL THEN [body::JSON]
           WHEN json_type(body::JSON) = 'ARRAY' THEN json_extract(body::JSON, '$[*]')
         END AS el
  FROM pages
  WHERE coalesce(http_status BETWEEN 200 AND 299, false) AND coalesce(json_valid(body), false)
),
records AS (
  SELECT page_id, CAST(generate_subscripts(el, 1) - 1 AS INTEGER) AS pos, unnest(el) AS e FROM usable
)
SELECT page_id, pos,
       CASE WHEN json_type(e, '$.numeroControlePNCP') = 'VARCHAR' THEN e ->> '$.numeroControlePNCP' END AS id,
       CASE WHEN json_type(e, '$.orgaoEntidade.razaoSocial') = 'VARCHAR' THEN e ->> '$.orgaoEntidade.razaoSocial' END AS entidade,
       CASE WHEN json_type(e, '$.unidadeOrgao.municipioNome') = 'VARCHAR' THEN e ->> '$.unidadeOrgao.municipioNome' END AS municipio,
       CASE WHEN json_type(e, '$.unidadeOrgao.ufSigla') = 'VARCHAR' THEN e ->> '$.unidadeOrgao.ufSigla' END AS uf,
       CASE WHEN json_type(e, '$.objetoCompra') = 'VARCHAR' THEN e ->> '$.objetoCompra' END AS descricao,
       CASE WHEN json_type(e, '$.valorTotalEstimado') IN ('BIGINT', 'UBIGINT', 'HUGEINT', 'DOUBLE')
            THEN CAST(json_extract(e, '$.valorTotalEstimado') AS DOUBLE) END AS valor,
       CASE WHEN json_type(e, '$.modalidadeNome') = 'VARCHAR' THEN e ->> '$.modalidadeNome' END AS modalidade,
       CASE WHEN json_type(e, '$.situacaoCompraNome') = 'VARCHAR' THEN e ->> '$.situacaoCompraNome' END AS status,
       CASE WHEN json_type(e, '$.linkSistemaOrigem') = 'VARCHAR' THEN e ->> '$.linkSistemaOrigem' END AS linkOrigem,
       CASE WHEN json_type(e, '$.dataPublicacaoPncp') = 'VARCHAR' THEN left(e ->> '$.dataPublicacaoPncp', 10) END AS data_publicacao
FROM records
WHERE json_type(e) = 'OBJECT'

WITH pages AS (
  SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY page_id) AS copy FROM notice_pages) WHERE copy = 1
),
usable AS (
  SELECT *,
         CASE
           WHEN json_type(body::JSON) = 'OBJECT' AND json_type(body::JSON, '$.data') = 'ARRAY' THEN json_extract(body::JSON, '$.data[*]')
           WHEN json_type(body::JSON) = 'OBJECT' AND json_type(body::JSON, '$.data') IS NULL THEN [body::JSON]
           WHEN json_type(body::JSON) = 'ARRAY' THEN json_extract(body::JSON, '$[*]')
         END AS el
  FROM pages
  WHERE coalesce(http_status BETWEEN 200 AND 299, false) AND coalesce(json_valid(body), false)
),
elements AS (
  SELECT * EXCLUDE (el, body, copy), CAST(generate_subscripts(el, 1) - 1 AS INTEGER) AS pos, unnest(el) AS e FROM usable
),
records AS (
  SELECT *, CASE WHEN json_type(e, '$.numeroControlePNCP') = 'VARCHAR' THEN e ->> '$.numeroControlePNCP' END AS key
  FROM elements
  WHERE json_type(e) = 'OBJECT'
),
latest AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY key ORDER BY fetched_at DESC, page_id DESC, pos DESC) AS rn
    FROM records WHERE key IS NOT NULL
  ) WHERE rn = 1
),
hits AS (
  SELECT *, e ->> '$.dataPublicacaoPncp' AS published
  FROM latest
  WHERE json_type(e, '$.dataPublicacaoPncp') = 'VARCHAR'
    AND regexp_full_match(left(e ->> '$.dataPublicacaoPncp', 10), '[0-9]{4}-[0-9]{2}-[0-9]{2}')
    AND try_strptime(left(e ->> '$.dataPublicacaoPncp', 10), '%Y-%m-%d') IS NOT NULL
    AND left(e ->> '$.dataPublicacaoPncp', 10) BETWEEN '2025-01-01' AND '2025-12-31'
    AND json_type(e, '$.modalidadeId') IN ('BIGINT', 'UBIGINT', 'HUGEINT', 'DOUBLE')
    AND CAST(json_extract(e, '$.modalidadeId') AS DOUBLE) = 6
    AND json_type(e, '$.unidadeOrgao.ufSigla') = 'VARCHAR'
    AND e ->> '$.unidadeOrgao.ufSigla' = 'PE'
),
ranked AS (
  SELECT *, CAST(row_number() OVER (ORDER BY published, key) AS INTEGER) AS rank FROM hits
)
SELECT rank,
       key AS id,
       CASE WHEN json_type(e, '$.orgaoEntidade.razaoSocial') = 'VARCHAR' THEN e ->> '$.orgaoEntidade.razaoSocial' END AS entidade,
       CASE WHEN json_type(e, '$.unidadeOrgao.municipioNome') = 'VARCHAR' THEN e ->> '$.unidadeOrgao.municipioNome' END AS municipio,
       e ->> '$.unidadeOrgao.ufSigla' AS uf,
       CASE WHEN json_type(e, '$.objetoCompra') = 'VARCHAR' THEN e ->> '$.objetoCompra' END AS descricao,
       CASE WHEN json_type(e, '$.valorTotalEstimado') IN ('BIGINT', 'UBIGINT', 'HUGEINT', 'DOUBLE')
            THEN CAST(json_extract(e, '$.valorTotalEstimado') AS DOUBLE) END AS valor,
       CASE WHEN json_type(e, '$.modalidadeNome') = 'VARCHAR' THEN e ->> '$.modalidadeNome' END AS modalidade,
       CASE WHEN json_type(e, '$.situacaoCompraNome') = 'VARCHAR' THEN e ->> '$.situacaoCompraNome' END AS status,
       CASE WHEN json_type(e, '$.linkSistemaOrigem') = 'VARCHAR' THEN e ->> '$.linkSistemaOrigem' END AS linkOrigem,
       left(published, 10) AS data_publicacao
FROM ranked
WHERE rank <= 50

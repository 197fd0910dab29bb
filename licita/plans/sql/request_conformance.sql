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
checks AS (
  SELECT page_id, pos, 'modality' AS "check",
         coalesce(json_type(e, '$.modalidadeId') IN ('BIGINT', 'UBIGINT', 'HUGEINT', 'DOUBLE')
                  AND CAST(json_extract(e, '$.modalidadeId') AS DOUBLE) = codigo_modalidade, false) AS ok
  FROM records
  UNION ALL
  SELECT page_id, pos, 'date',
         coalesce(json_type(e, '$.dataPublicacaoPncp') = 'VARCHAR'
                  AND regexp_full_match(left(e ->> '$.dataPublicacaoPncp', 10), '[0-9]{4}-[0-9]{2}-[0-9]{2}')
                  AND try_strptime(left(e ->> '$.dataPublicacaoPncp', 10), '%Y-%m-%d') IS NOT NULL
                  AND left(e ->> '$.dataPublicacaoPncp', 10)
                      BETWEEN substr(data_inicial, 1, 4) || '-' || substr(data_inicial, 5, 2) || '-' || substr(data_inicial, 7, 2)
                          AND substr(data_final, 1, 4) || '-' || substr(data_final, 5, 2) || '-' || substr(data_final, 7, 2), false)
  FROM records
  UNION ALL
  SELECT page_id, pos, 'uf',
         coalesce(json_type(e, '$.unidadeOrgao.ufSigla') = 'VARCHAR' AND e ->> '$.unidadeOrgao.ufSigla' = uf, false)
  FROM records WHERE uf IS NOT NULL
  UNION ALL
  SELECT page_id, pos, 'municipality',
         coalesce(json_type(e, '$.unidadeOrgao.codigoIbge') = 'VARCHAR'
                  AND e ->> '$.unidadeOrgao.codigoIbge' = codigo_municipio_ibge, false)
  FROM records WHERE codigo_municipio_ibge IS NOT NULL
  UNION ALL
  SELECT page_id, pos, 'dispute_mode',
         coalesce(json_type(e, '$.modoDisputaId') IN ('BIGINT', 'UBIGINT', 'HUGEINT', 'DOUBLE')
                  AND CAST(json_extract(e, '$.modoDisputaId') AS DOUBLE) = codigo_modo_disputa, false)
  FROM records WHERE codigo_modo_disputa IS NOT NULL
)
SELECT page_id, pos, "check" FROM checks WHERE NOT ok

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
)
SELECT page_id, pos, field, state
FROM (
  SELECT page_id, pos, 'orgaoEntidade' AS field,
         CASE WHEN json_type(e, '$.orgaoEntidade') IS NULL THEN 'absent'
              WHEN json_type(e, '$.orgaoEntidade') = 'NULL' THEN 'null'
              WHEN json_type(e, '$.orgaoEntidade') <> 'OBJECT' THEN 'not_object' END AS state
  FROM records
  UNION ALL
  SELECT page_id, pos, 'unidadeOrgao',
         CASE WHEN json_type(e, '$.unidadeOrgao') IS NULL THEN 'absent'
              WHEN json_type(e, '$.unidadeOrgao') = 'NULL' THEN 'null'
              WHEN json_type(e, '$.unidadeOrgao') <> 'OBJECT' THEN 'not_object' END
  FROM records
)
WHERE state IS NOT NULL

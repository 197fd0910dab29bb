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
tagged AS (
  SELECT page_id, pos, key,
         CASE WHEN json_type(e, '$.orgaoEntidade.cnpj') = 'VARCHAR' THEN e ->> '$.orgaoEntidade.cnpj' END AS cnpj
  FROM records
),
top AS (
  SELECT cnpj FROM tagged WHERE cnpj IS NOT NULL GROUP BY cnpj ORDER BY count(*) DESC, cnpj ASC LIMIT 1
)
SELECT page_id, pos, key FROM tagged JOIN top USING (cnpj)

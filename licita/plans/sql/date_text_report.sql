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
SELECT page_id, pos, key, problem
FROM (
  SELECT page_id, pos, key,
         CASE
           WHEN json_type(e, '$.dataPublicacaoPncp') IS NULL THEN 'absent'
           WHEN json_type(e, '$.dataPublicacaoPncp') = 'NULL' THEN 'null'
           WHEN json_type(e, '$.dataPublicacaoPncp') <> 'VARCHAR' THEN 'not_text'
           WHEN NOT regexp_full_match(left(e ->> '$.dataPublicacaoPncp', 10), '[0-9]{4}-[0-9]{2}-[0-9]{2}')
                OR try_strptime(left(e ->> '$.dataPublicacaoPncp', 10), '%Y-%m-%d') IS NULL THEN 'not_date'
         END AS problem
  FROM records
)
WHERE problem IS NOT NULL

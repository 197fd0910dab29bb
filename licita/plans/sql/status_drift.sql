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
  SELECT key, CASE WHEN json_type(e, '$.situacaoCompraNome') = 'VARCHAR' THEN e ->> '$.situacaoCompraNome' END AS latest_status
  FROM (
    SELECT *, row_number() OVER (PARTITION BY key ORDER BY fetched_at DESC, page_id DESC, pos DESC) AS rn
    FROM records WHERE key IS NOT NULL
  ) WHERE rn = 1
)
SELECT r._id, r.id, r.status, l.latest_status
FROM refined_notices r JOIN latest l ON r.id = l.key
WHERE r.status IS DISTINCT FROM l.latest_status

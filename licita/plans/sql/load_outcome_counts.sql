WITH pages AS (
  SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY page_id) AS copy FROM notice_pages) WHERE copy = 1
),
parsed AS (
  SELECT * EXCLUDE (copy),
         coalesce(http_status BETWEEN 200 AND 299, false) AS ok,
         body IS NULL OR regexp_full_match(body, '\s*') AS blank,
         coalesce(json_valid(body), false) AS valid,
         CASE WHEN json_valid(body) THEN json_type(body::JSON) END AS t,
         CASE WHEN json_valid(body) AND json_type(body::JSON) = 'OBJECT' THEN json_type(body::JSON, '$.data') END AS dt
  FROM pages
),
elements AS (
  SELECT *,
         CASE
           WHEN t = 'OBJECT' AND dt = 'ARRAY' THEN json_extract(body::JSON, '$.data[*]')
           WHEN t = 'OBJECT' AND dt = 'NULL' THEN []::JSON[]
           WHEN t = 'OBJECT' AND dt IS NULL THEN [body::JSON]
           WHEN t = 'ARRAY' THEN json_extract(body::JSON, '$[*]')
         END AS el
  FROM parsed
),
scan AS (
  SELECT *,
         CASE
           WHEN NOT ok THEN 'http_error'
           WHEN blank THEN 'empty'
           WHEN NOT valid THEN 'malformed'
           WHEN el IS NULL THEN 'invalid_shape'
           WHEN len(el) = 0 THEN 'empty'
           ELSE 'loaded'
         END AS outcome,
         CASE WHEN ok AND NOT blank AND valid AND len(el) > 0 THEN len(list_filter(el, lambda x: json_type(x) = 'OBJECT')) ELSE 0 END AS records,
         CASE WHEN ok AND NOT blank AND valid AND len(el) > 0 THEN len(list_filter(el, lambda x: json_type(x) <> 'OBJECT')) ELSE 0 END AS rejected_elements
  FROM elements
)
SELECT outcome, count(DISTINCT page_id) AS pages, CAST(sum(records) AS BIGINT) AS records,
       CAST(sum(rejected_elements) AS BIGINT) AS rejected_elements
FROM scan
GROUP BY outcome

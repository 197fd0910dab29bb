WITH usable AS (
  SELECT fetch_id, fetched_at, json_extract(body::JSON, '$[*]') AS el
  FROM university_pages
  WHERE coalesce(http_status BETWEEN 200 AND 299, false)
    AND coalesce(json_valid(body), false)
    AND json_type(body::JSON) = 'ARRAY'
),
entries AS (
  SELECT fetch_id, fetched_at, CAST(generate_subscripts(el, 1) - 1 AS INTEGER) AS pos, unnest(el) AS e FROM usable
),
objects AS (
  SELECT *,
         CASE WHEN json_type(e, '$.name') = 'VARCHAR' THEN e ->> '$.name' END AS name,
         CASE WHEN json_type(e, '$.country') = 'VARCHAR' THEN e ->> '$.country' END AS country,
         CASE WHEN json_type(e, '$."state-province"') = 'VARCHAR' THEN e ->> '$."state-province"' END AS state_province,
         CASE WHEN json_type(e, '$.web_pages') = 'ARRAY'
              THEN array_to_string(list_transform(list_filter(json_extract(e, '$.web_pages[*]'), lambda x: json_type(x) = 'VARCHAR'), lambda x: x ->> '$'), ', ')
              ELSE '' END AS web_pages,
         CASE WHEN json_type(e, '$.domains') = 'ARRAY'
              THEN array_to_string(list_transform(list_filter(json_extract(e, '$.domains[*]'), lambda x: json_type(x) = 'VARCHAR'), lambda x: x ->> '$'), ', ')
              ELSE '' END AS domains
  FROM entries
  WHERE json_type(e) = 'OBJECT'
)
SELECT fetch_id, pos, name,
       CASE WHEN json_type(e, '$.web_pages') IS NULL THEN 'absent' ELSE 'null' END AS state
FROM objects
WHERE json_type(e, '$.web_pages') IS NULL OR json_type(e, '$.web_pages') = 'NULL'

WITH raw AS (SELECT DISTINCT numeroControlePNCP AS key FROM notice_store),
     ref AS (SELECT DISTINCT id AS key FROM refined_notices WHERE id IS NOT NULL)
SELECT coalesce(raw.key, ref.key) AS key,
       CASE WHEN ref.key IS NULL THEN 'raw_only' ELSE 'refined_only' END AS side
FROM raw FULL OUTER JOIN ref ON raw.key = ref.key
WHERE raw.key IS NULL OR ref.key IS NULL

SELECT _id, numeroControlePNCP, left(dataPublicacaoPncp, 10) AS day
FROM notice_store
WHERE regexp_full_match(left(dataPublicacaoPncp, 10), '[0-9]{4}-[0-9]{2}-[0-9]{2}')
  AND try_strptime(left(dataPublicacaoPncp, 10), '%Y-%m-%d') IS NOT NULL
  AND left(dataPublicacaoPncp, 10) BETWEEN '2025-01-01' AND '2025-12-31'

SELECT * EXCLUDE (rn)
FROM (SELECT *, row_number() OVER (PARTITION BY numeroControlePNCP ORDER BY _id) AS rn FROM notice_store)
WHERE rn = 1

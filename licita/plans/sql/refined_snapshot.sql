SELECT * EXCLUDE (rn)
FROM (SELECT *, row_number() OVER (PARTITION BY id ORDER BY _id DESC) AS rn
      FROM refined_notices WHERE id IS NOT NULL)
WHERE rn = 1

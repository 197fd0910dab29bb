SELECT _id, CAST(rank AS INTEGER) AS rank
FROM (
  SELECT _id, row_number() OVER (ORDER BY _id) AS rank
  FROM notice_store
  WHERE unidadeOrgao.ufSigla = 'PE'
)
WHERE rank <= 100
